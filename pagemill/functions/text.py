"""Column expressions for text, time and URL handling (all JVM-side)."""

from __future__ import annotations

import time
from collections.abc import Callable
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's str.strip() sees it: the White_Space property
# plus the four information separators U+001C..U+001F.
_WS = r"[\s\x{1c}-\x{1f}]"
_STRIP_RE = rf"(?U)^{_WS}+|{_WS}+\z"

# Scheme and authority of an absolute or protocol-relative URL.
_AUTHORITY_RE = r"^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//([^/?#]*)"
_PATH_RE = r"^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?(?://[^/?#]*)?([^?#]*)"
_SCHEME_HOST_RE = r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def strip_ws(c: Column) -> Column:
    """Trim Unicode white space at both ends."""
    return F.regexp_replace(c, _STRIP_RE, "")


def squeeze_ws(c: Column) -> Column:
    """One space for each run of Unicode white space, none at the ends."""
    return F.trim(F.regexp_replace(c, rf"(?U){_WS}+", " "))


def remove_newlines(c: Column) -> Column:
    return F.regexp_replace(c, "\n", "")


def break_sentences(c: Column, mark: str = ".") -> Column:
    """A newline after every ``mark`` (a full stop, or ``。`` for CJK text),
    as in ``U.S.`` -> ``U.\\nS.\\n``."""
    return F.replace(c, F.lit(mark), F.lit(mark + "\n"))


def url_host(url: Column) -> Column:
    """Lower-cased host of a URL: authority without user info and port; null if none."""
    auth = F.regexp_extract(url, _AUTHORITY_RE, 1)
    no_user = F.regexp_replace(auth, r"^.*@", "")
    host = F.lower(F.regexp_replace(no_user, r":[0-9]*$", ""))
    return let(host, lambda h: F.when(h != "", h))


def url_path(url: Column) -> Column:
    return F.regexp_extract(url, _PATH_RE, 1)


def url_key(url: Column) -> Column:
    """Canonical form of a URL so variants group together.

    The fragment (from the first ``#``) is removed, query parameters (split on
    ``&``) are sorted as strings and rejoined, and scheme and host are
    lower-cased.
    """
    no_frag = F.substring_index(url, "#", 1)
    base = F.substring_index(no_frag, "?", 1)
    site = F.regexp_extract(base, _SCHEME_HOST_RE, 0)
    path = F.substr(base, F.length(site) + 1)
    query = F.substr(no_frag, F.length(base) + 2)
    sorted_query = F.when(F.contains(query, F.lit("&")), F.array_join(F.array_sort(F.split(query, "&")), "&")).otherwise(query)
    has_query = F.contains(no_frag, F.lit("?"))
    return F.concat(F.lower(site), path, F.when(has_query, F.concat(F.lit("?"), sorted_query)).otherwise(""))


def host_allowed(host: Column, domains: Column) -> Column:
    """Host equals an allowed domain or lies under one (``a.x.com`` under ``x.com``)."""
    def within(host: Column) -> Column:
        return F.exists(domains, lambda d: (host == F.lower(d)) | host.endswith(F.concat(F.lit("."), F.lower(d))))

    return F.coalesce(let(host, within), F.lit(False))


def run_stamp(run_ts: datetime) -> datetime:
    if run_ts.tzinfo is None:
        run_ts = run_ts.replace(tzinfo=timezone.utc)
    return run_ts.astimezone(timezone.utc)


def ctime_yesterday(run_ts: datetime) -> str:
    """24 hours before ``run_ts`` in C ``ctime`` form: ``Mon Feb  5 12:00:00 2024``."""
    return time.asctime((run_stamp(run_ts) - timedelta(days=1)).timetuple())


def fallback_times(run_ts: datetime) -> dict[str, str]:
    """Release-time fallback texts by profile setting."""
    ts = run_stamp(run_ts)
    return {
        "empty": "",
        "yesterday": ctime_yesterday(ts),
        "now_dash": ts.strftime("%Y-%m-%d %H:%M:%S"),
        "now_dot": ts.strftime("%Y.%m.%d %H:%M:%S"),
    }


def epoch_seconds(run_ts: datetime) -> float:
    return run_stamp(run_ts).timestamp()
