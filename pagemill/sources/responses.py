"""Undecoded responses: find the declared charset and decode the bytes."""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagemill.session import broadcast_if_small, materialize

# Declared names and the charset each is decoded in; other names count as absent.
CHARSETS = {
    "utf-8": "utf-8", "utf8": "utf-8",
    "gb2312": "gb18030", "gbk": "gb18030", "gb18030": "gb18030",
    "iso-8859-1": "windows-1252", "latin1": "windows-1252", "windows-1252": "windows-1252",
}
UTF8_MARK = b"\xef\xbb\xbf"

_NAMED = re.compile(r"charset\s*=\s*[\"']?\s*([^\s\"';]+)", re.I)
# A meta tag; comments and text-only elements are matched first, so metas in them don't count.
_META = re.compile(
    rb"<!--.*?-->|<(script|style|title|textarea)\b.*?</\1|<meta\b((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>", re.I | re.S
)
_ATTRIBUTE = re.compile(r"([^\s=/\"']+)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+)")


def _named(text: str | None) -> str | None:
    found = _NAMED.search(text or "")
    return found and found[1]


def _meta_charset(body: bytes) -> str | None:
    """The name given by the first meta tag that declares a charset."""
    for tag in _META.finditer(body):
        pairs = _ATTRIBUTE.findall((tag[2] or b"").decode("latin-1"))
        attributes = {name.lower(): value.strip("\"'") for name, value in reversed(pairs)}
        name = attributes.get("charset")
        if name is None and "http-equiv" in attributes:
            name = _named(attributes.get("content"))
        if name:
            return name
    return None


def decode_body(body: bytes, content_type: str | None) -> tuple[str, bool, str]:
    """(charset, malformed, text) of one response body."""
    def known(name: str | None) -> str | None:
        return CHARSETS.get((name or "").strip().lower())

    if body.startswith(UTF8_MARK):
        charset = "utf-8"
    else:
        charset = known(_named(content_type)) or known(_meta_charset(body)) or "utf-8"
    try:
        text, malformed = body.decode(charset), False
    except UnicodeDecodeError:
        text, malformed = body.decode(charset, "replace"), True
    return charset, malformed, re.sub("\ufffd+", "\ufffd", text.removeprefix("\ufeff"))


def _decode_batch(bodies: pd.Series, content_types: pd.Series) -> pd.DataFrame:
    rows = [decode_body(b, c if isinstance(c, str) else None) for b, c in zip(bodies, content_types)]
    return pd.DataFrame(rows, columns=["charset", "malformed", "html"])


def decode_bodies(responses: DataFrame) -> DataFrame:
    """``responses`` with ``charset``, ``malformed`` and ``html`` in place of ``body``.

    The charset is the one of a UTF-8 byte order mark, else of the content
    type, else of the page's first meta declaration, else UTF-8.  Malformed
    bytes become U+FFFD, one for each run.  A missing body gives nulls.
    """
    decode = F.pandas_udf(_decode_batch, "charset string, malformed boolean, html string")
    body = F.coalesce("body", F.lit(b""))
    with_text = responses.withColumn("_d", decode(body, "content_type"))
    given = F.length("body") > 0
    return with_text.select(
        *(c for c in responses.columns if c != "body"),
        *(F.when(given, F.col(f"_d.{c}")).alias(c) for c in ("charset", "malformed", "html")),
    )


def decode_responses(responses: DataFrame) -> DataFrame:
    """(response_id, charset, malformed, html) of each distinct response with a body.

    Rows with one id are copies.  Ids that repeat are found first, from the ids
    alone, so only the bodies of those few rows are shuffled.
    """
    given = responses.where(F.length("body") > 0).select("response_id", "content_type", "body")
    repeated = given.groupBy("response_id").count().where("count > 1").select("response_id", F.lit(True).alias("_again"))
    marked = given.join(broadcast_if_small(materialize(repeated, "repeated-responses")), "response_id", "left")
    once = marked.where("_again IS NULL").drop("_again")
    again = marked.where("_again").drop("_again").dropDuplicates(["response_id"])
    return decode_bodies(once).unionByName(decode_bodies(again)).drop("content_type")
