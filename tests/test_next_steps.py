"""Charset decoding, keyword suggestions and the next crawl's work list."""

from __future__ import annotations

import math
from collections import Counter

import regex
from pyspark.sql import functions as F

import brute
from conftest import SF001
from pagemill.plans import run_jobs
from pagemill.sources.responses import decode_body, decode_responses


def test_charset_declarations():
    # The bodies are made up, some deliberately corrupted.
    han = "\u4e2d\u6587"
    assert decode_body(han.encode("gbk"), 'text/html; Charset=" GB2312 "') == ("gb18030", False, han)
    assert decode_body(b"\xef\xbb\xbfa", "text/html; charset=gbk") == ("utf-8", False, "a")
    page = b'<!-- <meta charset=gbk> --><meta name="x" content="charset=gbk"><META http-equiv=a content="b; charset=latin1">\xe9'
    assert decode_body(page, "text/html; charset=x-unknown")[::2] == ("windows-1252", page.decode("latin-1"))
    assert decode_body(b"a\xff\xfeb", None) == ("utf-8", True, "a\ufffdb")


def test_responses_without_body_or_repeated(spark):
    rows = [(1, None, bytearray(b"a")), (1, None, bytearray(b"a")), (2, None, None), (3, "x", bytearray())]
    got = decode_responses(spark.createDataFrame(rows, "response_id long, content_type string, body binary"))
    assert [tuple(r) for r in got.collect()] == [(1, "utf-8", False, "a")]


def test_body_words(spark):
    text = "Ab-c1 \u4e2d\u6587\u5b57x \u4e2d \u00c9t\u00e9"
    words = spark.createDataFrame([(text,)], "t string").select(run_jobs.body_words(F.col("t")).alias("w")).first().w
    assert words == ["ab", "c1", "\u4e2d\u6587", "\u6587\u5b57", "x", "\u00e9t\u00e9"]


def _words(text: str) -> list[str]:
    found = []
    for run in regex.findall(r"(?V1)[\p{Han}&&[\p{L}\p{Nd}]]+|[[\p{L}\p{Nd}]--\p{Han}]+", text):
        found += [run[i : i + 2] for i in range(len(run) - 1)] if regex.match(r"\p{Han}", run) else [run.lower()]
    return found


def test_suggested_keywords_have_the_largest_weights(spark):
    got = run_jobs.suggest_keywords(spark, SF001).collect()
    _, _, outcomes = run_jobs._run(spark, SF001, texts=True)
    articles = outcomes.where("outcome = 'inserted'").collect()
    bodies = {a.page_id: Counter(_words(a.content)) for a in articles}
    expected = set()
    for a in articles:
        if a.keyword_from_title:
            peers = [bodies[b.page_id] for b in articles if b.target_table == a.target_table]
            weights = {w: round(n * math.log(len(peers) / sum(w in p for p in peers)), 6) for w, n in bodies[a.page_id].items()}
            best = sorted((-v, w) for w, v in weights.items() if v > 0)[:5]
            expected |= {(a.page_id, i, w, -v) for i, (v, w) in enumerate(best, 1)}
    assert {(r.page_id, r["rank"], r.word, r.weight) for r in got} == expected
