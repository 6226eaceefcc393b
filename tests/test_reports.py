"""Report and clean-up jobs against pandas computations over the plain-Python page table."""

from __future__ import annotations

import re
import uuid

import pandas as pd
import pytest
from pyspark.sql import functions as F

import brute
from conftest import table_dirs
from pagemill.plans import page_jobs, run_jobs


@pytest.fixture(scope="module", params=table_dirs())
def data(request):
    root = request.param
    tables = brute.load(root)
    pages = brute.page_table(tables)
    cands = brute.candidates(tables, pages)
    ins = brute.inserted(tables, pages)
    return root, tables, pages, cands, ins


def _spark_rows(sdf, cols: list[str]) -> set[tuple]:
    return {tuple(r[c] for c in cols) for r in sdf.collect()}


def test_run_report(spark, data):
    root, tables, _, cands, ins = data
    won = set(ins.page_id)
    out = cands.assign(outcome=[
        "invalid" if not v else ("inserted" if pid in won else "duplicate")
        for v, pid in zip(cands.valid, cands.page_id)
    ])
    counts = out.groupby(["site", "outcome"]).size().unstack(fill_value=0)
    got = {r.site: (r.inserted, r.duplicate, r.invalid, r.total) for r in run_jobs.run_report(spark, root).collect()}
    assert set(got) == set(tables["site_profiles"].site)
    for site, (i, d, v, t) in got.items():
        row = counts.loc[site] if site in counts.index else pd.Series(dtype=int)
        assert (i, d, v) == (row.get("inserted", 0), row.get("duplicate", 0), row.get("invalid", 0)), site
        assert t == i + d + v


def test_merge_sites(spark, data):
    root, tables, _, cands, ins = data
    prof = tables["site_profiles"]
    feeders = prof.groupby("target_table").site.nunique()
    winner_site = {(r.target_table, r.title): r.site for r in ins.itertuples()}
    won = set(ins.page_id)
    fresh = cands[cands.valid & ~cands.known & ~cands.page_id.isin(won)]
    cross = fresh[[winner_site.get((r.target_table, r.title)) != r.site for r in fresh.itertuples()]]
    expected = {
        (tt, n, int((ins.target_table == tt).sum()), int((cross.target_table == tt).sum()))
        for tt, n in feeders.items() if n >= 2
    }
    got = _spark_rows(run_jobs.merge_sites(spark, root), ["target_table", "sites", "inserted", "cross_site_dupes"])
    assert got == expected


def test_articles_per_day(spark, data):
    root, _, _, _, ins = data
    g = ins.assign(day=pd.to_datetime(ins.fetched_at).dt.date).groupby(["target_table", "category", "day"]).size()
    expected = {(tt, c, d, n) for (tt, c, d), n in g.items()}
    got = _spark_rows(run_jobs.articles_per_day(spark, root), ["target_table", "category", "day", "articles"])
    assert got == expected


def test_keyword_counts(spark, data):
    root, _, _, _, ins = data
    counts: dict[tuple[str, str], int] = {}
    for r in ins.itertuples():
        for piece in {p.strip() for p in r.keyword.split(",")} - {""}:
            counts[(r.target_table, piece)] = counts.get((r.target_table, piece), 0) + 1
    got = {(r.target_table, r.keyword): r.articles for r in run_jobs.keyword_counts(spark, root).collect()}
    assert got == counts


def test_valid_page_reports(spark, data):
    root, _, pages, _, _ = data
    valid = pages[pages.valid]
    authors = {(s, a, n, a == h) for (s, a, h), n in valid.groupby(["site", "author", "house"]).size().items()}
    assert _spark_rows(page_jobs.author_counts(spark, root), ["site", "author", "pages", "is_house"]) == authors

    mix = valid.groupby(["site", "category"]).size()
    per_site = valid.groupby("site").size()
    got = {(r.site, r.category): (r.pages, r.share) for r in page_jobs.category_mix(spark, root).collect()}
    assert set(got) == set(mix.index)
    for (s, c), n in mix.items():
        assert got[(s, c)][0] == n and abs(got[(s, c)][1] - n / per_site[s]) < 1e-12

    profile = {r.site: r for r in page_jobs.content_length_profile(spark, root).collect()}
    for site, g in valid.groupby("site"):
        lens = sorted(len(c) for c in g.content)
        p = profile[site]
        assert (p.pages, p.min_len, p.max_len) == (len(lens), lens[0], lens[-1])
        assert abs(p.mean_len - sum(lens) / len(lens)) < 1e-9
        assert p.median_len in lens[max(0, (len(lens) - 1) // 2 - len(lens) // 100 - 1): (len(lens) // 2) + len(lens) // 100 + 2]

    groups = []
    for (tt, title), g in valid.groupby(["target_table", "title"]):
        if len(g) >= 2:
            first = g.sort_values(["fetched_at", "page_id"]).page_id.iloc[0]
            groups.append((tt, title, len(g), g.site.nunique(), first))
    got = _spark_rows(page_jobs.duplicate_title_groups(spark, root), ["target_table", "title", "pages", "sites", "first_page_id"])
    assert got == set(groups)


def test_image_reuse_and_time_fallbacks(spark, data):
    root, _, pages, _, _ = data
    html = pages[pages.has_html]
    with_img = html[html.img_src.notna()]
    reuse = {(u, len(g), g.site.nunique()) for u, g in with_img.groupby("img_src") if len(g) >= 2}
    assert _spark_rows(page_jobs.image_reuse(spark, root), ["img_src", "pages", "sites"]) == reuse

    fb = {(s, len(g), int(g.time_from_page.sum()), int((~g.time_from_page).sum())) for s, g in html.groupby("site")}
    assert _spark_rows(page_jobs.release_time_fallbacks(spark, root), ["site", "pages", "from_page", "fallback"]) == fb


def test_title_collation_collisions(spark, data):
    root, tables, _, _, ins = data
    known = tables["known_titles"].dropna(subset=["title"])

    def fold(s: str) -> str:
        return re.sub(" +$", "", s).lower()

    stored: dict[tuple[str, str], str] = {}
    for r in known.itertuples():
        k = (r.target_table, fold(r.title))
        stored[k] = min(stored.get(k, r.title), r.title)
    expected = {
        (r.page_id, r.target_table, r.title, stored[(r.target_table, fold(r.title))])
        for r in ins.itertuples() if (r.target_table, fold(r.title)) in stored
    }
    got = _spark_rows(run_jobs.title_collation_collisions(spark, root), ["page_id", "target_table", "title", "stored_title"])
    assert got == expected


def test_rule_term_hits(spark, data):
    root, tables, pages, _, _ = data
    body = pages[pages["mode"] == "body_rules"]
    rules = tables["category_rules"].drop_duplicates(["rule_set", "priority"])
    rules = rules[rules.rule_set.isin(set(body.rule_set))]
    expected = set()
    for r in rules.itertuples():
        in_set = body[body.rule_set == r.rule_set]
        decided = 0
        for content in in_set.content:
            for q in rules[rules.rule_set == r.rule_set].sort_values("priority").itertuples():
                if any(((" " + t + " ") if q.padded else t) in content for t in q.terms):
                    decided += int(q.priority == r.priority)
                    break
        for term in dict.fromkeys(r.terms):
            needle = (" " + term + " ") if r.padded else term
            expected.add((r.rule_set, r.priority, term, int(sum(needle in c for c in in_set.content)), decided))
    got = _spark_rows(page_jobs.rule_term_hits(spark, root), ["rule_set", "priority", "term", "pages", "decided"])
    assert got == expected


def test_rule_without_terms_hides_no_other(spark, data, scratch):
    root = data[0]
    folder = f"{scratch}/terms-{uuid.uuid4().hex[:8]}"
    for name in ("captures", "site_profiles", "listings", "url_rules"):
        spark.read.parquet(f"{root}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    rules = spark.read.parquet(f"{root}/category_rules.parquet")
    empty = rules.select("rule_set").distinct().join(rules.drop("rule_set").limit(1)).select(
        *(F.lit(None).cast(t).alias(c) if c == "terms" else F.lit(-1).cast(t).alias(c) if c == "priority" else F.col(c) for c, t in rules.dtypes)
    )
    rules.unionByName(empty).write.parquet(f"{folder}/category_rules.parquet")
    columns = ["rule_set", "priority", "term", "pages", "decided"]
    expected = _spark_rows(page_jobs.rule_term_hits(spark, root), columns)
    assert _spark_rows(page_jobs.rule_term_hits(spark, folder), columns) == expected and any(r[3] for r in expected)


def test_demojize_and_clean_nodes(spark, data):
    root, _, pages, _, _ = data
    names = pd.read_parquet(f"{root}/emoji_names.parquet")
    table = dict(zip(names.emoji, names.name))
    longest = max((len(e) for e in table), default=0)

    def demojize(s: str) -> tuple[str, int]:
        out, i, n = [], 0, 0
        while i < len(s):
            for size in range(min(longest, len(s) - i), 0, -1):
                if s[i:i + size] in table:
                    out.append(table[s[i:i + size]])
                    i += size
                    n += 1
                    break
            else:
                out.append(s[i])
                i += 1
        return "".join(out), n

    html = pages[pages.has_html]
    expected = {(pid, *demojize(c)) for pid, c in zip(html.page_id, html.content)}
    assert _spark_rows(page_jobs.demojize_bodies(spark, root), ["page_id", "content", "replaced"]) == expected
    assert any(n > 0 for _, _, n in expected) or "odd" in root

    def clean(nodes: list[str]) -> str:
        kept = [re.sub("[\n\u00a0\u3000]", "", x).strip() for x in nodes if "Advertisement" not in x]
        return "".join(x for x in kept if x)

    expected_text = {(pid, clean(list(n))) for pid, n in zip(html.page_id, html.body_nodes)}
    assert _spark_rows(page_jobs.clean_nodes(spark, root), ["page_id", "text"]) == expected_text


def test_stale_history_titles(spark, data):
    root, tables, pages, _, _ = data
    valid = set(zip(pages[pages.valid].target_table, pages[pages.valid].title))
    known = tables["known_titles"].dropna(subset=["title"])
    first = known.groupby(["target_table", "title"]).stored_at.min()
    expected = {(tt, ti) for (tt, ti) in first.index if (tt, ti) not in valid}
    got = _spark_rows(run_jobs.stale_history_titles(spark, root), ["target_table", "title"])
    assert got == expected
    assert len(got) > 0
