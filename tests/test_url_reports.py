"""URL keys, latest captures, distinct-url estimates, external hosts and image reasons
against pandas computations."""

from __future__ import annotations

import uuid

import pandas as pd
import pytest

import brute
from conftest import table_dirs
from pagemill.plans import run_jobs


@pytest.fixture(scope="module", params=table_dirs())
def caps(request):
    root = request.param
    df = pd.read_parquet(f"{root}/captures.parquet")
    df["html"] = df["html"].astype(object).where(df["html"].notna(), None)
    return root, df.drop_duplicates("page_id")


def test_broken_image_reasons(spark, caps):
    root, _ = caps
    tables = brute.load(root)
    pages = brute.page_table(tables)
    fetches = pd.read_parquet(f"{root}/image_fetches.parquet")
    fetches["has_body"] = fetches.body.notna()
    chosen = (
        fetches.sort_values(["fetched_at", "status", "final_url", "has_body"])
        .drop_duplicates("request_url", keep="last")
        .set_index("request_url")
    )
    reasons: dict[tuple[str, str], int] = {}
    for r in pages[pages.has_html].itertuples():
        prof = r.prof
        if prof["image_mode"] != "copy":
            continue
        if r.img_src is None:
            reason = "no_url"
        elif r.img_src not in chosen.index:
            reason = "not_fetched"
        elif prof["image_error_status"] is not None and chosen.loc[r.img_src, "status"] >= prof["image_error_status"]:
            reason = "error_status"
        elif not chosen.loc[r.img_src, "has_body"]:
            reason = "no_body"
        else:
            reason = "ok"
        reasons[(r.site, reason)] = reasons.get((r.site, reason), 0) + 1
    got = {(r.site, r.reason): r.pages for r in run_jobs.broken_images(spark, root).collect()}
    assert got == reasons
