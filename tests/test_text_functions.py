"""Column helpers for text, time and URLs, checked against plain Python."""

from __future__ import annotations

import time
from datetime import datetime, timedelta, timezone
from urllib.parse import urlsplit

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pagemill.functions import text as tx

ODD_TEXT = [
    "  plain  ",
    "\t\ntabs and newlines\r\n",
    " nbsp ",
    "　wide　",
    "\x1cseparators\x1f",
    " line sep ",
    "",
    " ",
    "inner  \n  kept",
    "emoji \U0001F600 ",
]

URLS = [
    "https://Site.Example/Path?b=2&a=1#frag",
    "http://site.example/p?a=1&b=2",
    "HTTP://USER:pw@Host.Example:8080/x?z#y",
    "site.example/no/scheme",
    "//cdn.example/img.png",
    "https://site.example/a b|c?q=1",
    "https://site.example/x?",
    "https://site.example/#only",
    "",
]


def _py_key(u: str) -> str:
    u = u.split("#", 1)[0]
    if "?" in u:
        base, q = u.split("?", 1)
        u = base + "?" + "&".join(sorted(q.split("&")))
    scheme_sep = u.find("://")
    if scheme_sep > 0 and u[:scheme_sep].replace("+", "").replace(".", "").replace("-", "").isalnum() and u[0].isalpha():
        rest = u[scheme_sep + 3 :]
        cut = min([i for i in (rest.find("/"), rest.find("?"), rest.find("#")) if i >= 0], default=len(rest))
        u = u[: scheme_sep + 3].lower() + rest[:cut].lower() + rest[cut:]
    return u


def test_strip_matches_python(spark):
    df = spark.createDataFrame([(s,) for s in ODD_TEXT], "s string")
    got = [r[0] for r in df.select(tx.strip_ws(F.col("s"))).collect()]
    assert got == [s.strip() for s in ODD_TEXT]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list(" \t\n 　\x1cab.中")), max_size=12), min_size=1, max_size=8))
def test_strip_property(spark, texts):
    df = spark.createDataFrame([(s,) for s in texts], "s string")
    got = [r[0] for r in df.select(tx.strip_ws(F.col("s"))).collect()]
    assert got == [s.strip() for s in texts]


def test_break_sentences_after_every_full_stop(spark):
    df = spark.createDataFrame([("U.S. rates rose 3.5 points.",)], "s string")
    assert df.select(tx.break_sentences(F.col("s"))).first()[0] == "U.\nS.\n rates rose 3.\n5 points.\n"


def test_url_key_and_host(spark):
    df = spark.createDataFrame([(u,) for u in URLS], "u string")
    rows = df.select(tx.url_key(F.col("u")), tx.url_host(F.col("u"))).collect()
    for u, r in zip(URLS, rows):
        assert r[0] == _py_key(u), u
        parts = urlsplit(u)
        expected_host = parts.hostname if parts.netloc else None
        assert r[1] == (expected_host or None), u


def test_host_allowed_suffix_rule(spark):
    df = spark.createDataFrame(
        [("a.example.com",), ("example.com",), ("badexample.com",), ("EXAMPLE.com",), (None,)], "h string"
    )
    got = [r[0] for r in df.select(tx.host_allowed(F.lower("h"), F.array(F.lit("Example.com")))).collect()]
    assert got == [True, True, False, True, False]


def test_fallback_times():
    run_ts = datetime(2024, 2, 6, 12, 0, 0, tzinfo=timezone.utc)
    fb = tx.fallback_times(run_ts)
    assert fb["yesterday"] == time.asctime((run_ts - timedelta(days=1)).timetuple())
    assert fb["yesterday"] == "Mon Feb  5 12:00:00 2024"
    assert fb["now_dash"] == "2024-02-06 12:00:00"
    assert fb["now_dot"] == "2024.02.06 12:00:00"
    assert tx.epoch_seconds(run_ts) == 1707220800.0


def test_break_sentences_with_another_mark(spark):
    df = spark.createDataFrame([("第一句。第二句。",)], "s string")
    assert df.select(tx.break_sentences(F.col("s"), "。")).first()[0] == "第一句。\n第二句。\n"


def test_image_tag_raw_or_escaped(spark):
    from pagemill.operators.images import render_image_tag

    df = spark.createDataFrame([('/a.jpg?x=1&y="2"', "A<b>,C")], "src string, kw string")
    raw, escaped = df.select(
        render_image_tag(F.col("src"), F.col("kw")), render_image_tag(F.col("src"), F.col("kw"), escape=True)
    ).first()
    assert raw == '<img src="/a.jpg?x=1&y="2"" alt="A<b>,C" />'
    assert escaped == '<img src="/a.jpg?x=1&amp;y=&quot;2&quot;" alt="A&lt;b&gt;,C" />'
