"""Values of the written rows and image tags, and reports over recaptured pages."""

from __future__ import annotations

import hashlib

import pandas as pd
import pytest

import brute
from conftest import SF001
from pagemill.functions.html import scan_page
from pagemill.plans import page_jobs, run_jobs


@pytest.fixture(scope="module")
def data():
    tables = brute.load(SF001)
    pages = brute.page_table(tables)
    return tables, pages, brute.inserted(tables, pages)


@pytest.fixture(scope="module")
def image_source():
    """A page's image source by its image url: the stored copy's address or the default image."""
    fetches = pd.read_parquet(f"{SF001}/image_fetches.parquet").sort_values(["fetched_at", "status", "final_url"])
    last = fetches.drop_duplicates("request_url", keep="last").set_index("request_url")

    def source(page) -> str:
        if page.prof["image_mode"] != "copy":
            return page.prof["default_image"] if page.img_src is None else page.img_src
        fetch = last.loc[page.img_src] if page.img_src in last.index else None
        if fetch is None or fetch.status >= page.prof["image_error_status"] or fetch.body is None:
            return page.prof["default_image"]
        return f"https://media.example/20240206/{hashlib.md5(fetch.final_url.encode()).hexdigest()}.jpg"

    return source


def _tag(page, source) -> str:
    return f'<img src="{source(page)}" alt="{page.keyword}" />'


def test_image_tags(spark, data, image_source):
    _, pages, _ = data
    cms = pages[pages.has_html & (pages.prof.map(lambda p: p["layout"]) == "cms")]
    expected = {page.page_id: _tag(page, image_source) for page in cms.itertuples()}
    assert any("media.example" in tag for tag in expected.values())
    assert {r.page_id: r.thumbid for r in run_jobs.render_image_tag(spark, SF001).collect()} == expected


def test_cms_rows(spark, data, image_source):
    expected = set()
    for a in data[2].itertuples():
        if a.prof["layout"] == "cms":
            tag = _tag(a, image_source)
            expected.add((
                a.page_id, a.title, f"{tag}\n{a.content}", a.author, a.release_time, a.keyword, a.description, a.keyword,
                a.url, tag, a.category, 1707220800.0, a.prof["be_from"],
            ))
    rows = run_jobs.to_cms_rows(spark, SF001)
    assert rows.columns == [
        "page_id", "title", "content", "author", "time", "keywords", "description", "tag", "PageUrl", "thumbid", "category", "create_time", "be_from",
    ]
    assert expected and {tuple(r) for r in rows.collect()} == expected


def test_plain_rows(spark, data):
    expected = {
        (a.page_id, a.title, a.content, a.author, a.release_time, a.keyword, a.description, a.url, a.img_src or "",
         a.category, 1707220800.0, a.prof["be_from"])
        for a in data[2].itertuples() if a.prof["layout"] == "plain"
    }
    rows = run_jobs.to_plain_rows(spark, SF001)
    assert rows.columns == [
        "page_id", "title", "content", "author", "release_time", "keyword", "description", "url", "img_src", "category", "create_time", "be_from",
    ]
    assert expected and {tuple(r) for r in rows.collect()} == expected


def test_selected_nodes(spark, data):
    tables, _, _ = data
    captures = tables["captures"].drop_duplicates("page_id").set_index("page_id")
    profiles = tables["site_profiles"].set_index("site")
    got = page_jobs.select_nodes(spark, SF001).collect()
    assert got
    for r in got:
        page = captures.loc[r.page_id]
        nodes = scan_page(page.html, profiles.body_class[page.site], profiles.time_class[page.site])
        assert r.body_nodes == nodes["body_nodes"]


def test_recaptured_pages(spark, data):
    _, pages, _ = data
    pages = pages[pages.has_html].assign(url_key=lambda p: p.url.map(brute.url_key))
    expected = set()
    for key, group in pages.groupby("url_key"):
        if len(group) > 1:
            titles, bodies = group.title.nunique(), group.content.nunique()
            expected.add((key, len(group), titles, bodies, titles > 1 or bodies > 1))
    assert expected and {tuple(r) for r in page_jobs.recapture_changes(spark, SF001).collect()} == expected
