"""Capture admission and quarantine against plain-Python statements of the rules."""

from __future__ import annotations

import os
import re
from collections import Counter

import pandas as pd
import pytest

import brute
from conftest import table_dirs
from pagemill.plans import page_jobs


def _reason(r, profiled: set[str]) -> str | None:
    if r.site not in profiled:
        return "unknown_site"
    if r.html is None or r.html == "":
        return "no_body"
    if not re.match(r"^https?://[^/?#]", r.url or "") or brute.host_of(r.url) is None:
        return "bad_url"
    status = 500 if r.timed_out else (None if pd.isna(r.status) else int(r.status))
    if status is None or not (200 <= status <= 299 or status in brute.ADMITTED):
        return "status_dropped"
    return None


@pytest.mark.parametrize("root", table_dirs())
def test_quarantine_reasons(spark, root, tmp_path_factory):
    caps = pd.read_parquet(f"{root}/captures.parquet")
    caps["html"] = caps["html"].astype(object).where(caps["html"].notna(), None)
    profiled = set(pd.read_parquet(f"{root}/site_profiles.parquet").site)
    expected = Counter()
    for pid, group in caps.groupby("page_id"):
        first = group.iloc[0]
        expected[(pid, _reason(first, profiled))] += 1
        expected[(pid, "repeat")] += len(group) - 1
    expected = +expected
    got = Counter((r.page_id, r.reason) for r in page_jobs.quarantine_captures(spark, root).collect())
    assert got == expected
    assert sum(got.values()) == len(caps)


def test_one_copy_is_first_however_rows_are_read(spark):
    from pyspark.sql import functions as F

    from pagemill.sources import captures as cap

    rows = [(f"p{i % 20}", "s", f"https://s.example/{i % 20}", 200, False, None, "<p>x</p>") for i in range(200)]
    caps = spark.createDataFrame(rows, "page_id string, site string, url string, status int, timed_out boolean, fetched_at timestamp, html string")
    # Each read holds other rows, so that numbers given anew would differ.
    chance = F.udf(lambda: int.from_bytes(os.urandom(4)), "long").asNondeterministic()
    marked = caps.withColumn("n", chance()).where(F.col("n") % 2 == 0).drop("n")
    found = cap.quarantine_captures(marked, spark.createDataFrame([("s",)], "site string")).collect()
    usable = Counter(r.page_id for r in found if not r.quarantined)
    assert usable == Counter({r.page_id for r in found})


def test_attempts_write_apart(tmp_path, monkeypatch):
    from pyarrow import fs

    from pagemill.operators.images import _store_batches

    used = []

    class Store:
        def __getattr__(self, name):
            return getattr(fs.LocalFileSystem(), name)

        def move(self, source, target):
            used.append(source)
            fs.LocalFileSystem().move(source, target)

    monkeypatch.setattr(fs, "FileSystem", type("Any", (), {"from_uri": staticmethod(lambda uri: (Store(), uri))}))
    batch = pd.DataFrame({"image_key": ["a/b.jpg"], "body": [b"bytes"]})
    for _ in range(2):
        assert next(_store_batches(str(tmp_path))([batch])).stored.all()
    assert len(set(used)) == 2 and [p.name for p in (tmp_path / "a").iterdir()] == ["b.jpg"]


def test_tables_read_from_json_as_from_parquet(spark, scratch):
    import uuid

    from conftest import SF0001
    from pagemill.plans.pages import page_fields
    from pagemill.sources.tables import Tables

    out = f"{scratch}/json-{uuid.uuid4().hex[:8]}"
    for name in ("captures", "site_profiles", "category_rules"):
        spark.read.parquet(f"{SF0001}/{name}.parquet").write.json(f"{out}/{name}.json")
    cols = ["page_id", "title", "content", "category", "valid"]
    a = {tuple(r) for r in page_fields(Tables(spark, SF0001)).select(*cols).collect()}
    b = {tuple(r) for r in page_fields(Tables(spark, out, "json")).select(*cols).collect()}
    assert a == b and len(a) > 0


def test_patterns_are_tested_where_they_lie(spark, monkeypatch):
    # Made-up rules, some with patterns that don't compile.
    rows = [("a", "/x.*", ["(", "ok"]), ("a", "", None), ("b", None, []), ("b", "[z", ["[z"])]
    rules = spark.createDataFrame(rows, "site string, allow string, deny array<string>")
    monkeypatch.setattr(type(rules), "toLocalIterator", None)
    found = page_jobs._invalid_patterns(rules)
    assert {tuple(r) for r in found.collect()} == {("a", "("), ("b", None), ("b", "[z")}


def test_validate_profiles_flags_planted_problems(spark, scratch):
    import uuid

    from pyspark.sql import functions as F

    from conftest import SF0001
    from pagemill.plans import page_jobs

    root = f"{scratch}/profiles-{uuid.uuid4().hex[:8]}"
    prof = spark.read.parquet(f"{SF0001}/site_profiles.parquet")
    first = sorted(r.site for r in prof.select("site").collect())[0]
    # Deliberately broken settings, made up for this test.
    prof = prof.withColumn("layout", F.when(F.col("site") == first, F.lit("columns")).otherwise(F.col("layout")))
    prof.write.parquet(f"{root}/site_profiles.parquet")
    rules = spark.read.parquet(f"{SF0001}/url_rules.parquet")
    extra = spark.createDataFrame(
        [("nowhere", 1, "/(unclosed", [], True, True), (first, 999, "[bad", [], False, True)],
        rules.schema,
    )
    rules.unionByName(extra).write.parquet(f"{root}/url_rules.parquet")
    seeds = spark.read.parquet(f"{SF0001}/seeds.parquet")
    seeds.unionByName(spark.createDataFrame([(first, "https://elsewhere.example/", 0)], seeds.schema)) \
        .write.parquet(f"{root}/seeds.parquet")
    spark.read.parquet(f"{SF0001}/category_rules.parquet").write.parquet(f"{root}/category_rules.parquet")

    baseline = {tuple(r) for r in page_jobs.validate_profiles(spark, SF0001).collect()}
    found = {tuple(r) for r in page_jobs.validate_profiles(spark, root).collect()} - baseline
    problems = {(scope, problem) for scope, _, _, problem in found}
    assert ("site_profiles", "unknown layout") in problems
    assert ("url_rules", "rule for an unknown site") in problems
    assert ("url_rules", "invalid regular expression") in problems
    assert ("seeds", "seed outside the allowed domains") in problems
