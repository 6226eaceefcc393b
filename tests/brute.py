"""Plain-Python restatement of the article rules, used to cross-check the Spark jobs.

It reads the tables with pandas and applies the rules page by page with
ordinary Python code (``re`` for URL rules, ``str`` methods for the rest), so
the Spark column expressions are checked against an independent statement of
the same rules.  Only the HTML scan is shared.
"""

from __future__ import annotations

import json
import re
import time
from datetime import datetime, timedelta, timezone
from urllib.parse import urljoin

import pandas as pd

from pagemill.functions.html import scan_page

RUN_TS = datetime(2024, 2, 6, 12, 0, 0, tzinfo=timezone.utc)
ADMITTED = {403, 404, 429, 500, 502, 503, 504, 505}


def _none(v):
    if v is None:
        return None
    if isinstance(v, float) and v == v and v.is_integer():
        return int(v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def load(root: str) -> dict[str, pd.DataFrame]:
    names = ["captures", "site_profiles", "url_rules", "category_rules", "known_titles", "listings", "seeds"]
    return {n: pd.read_parquet(f"{root}/{n}.parquet") for n in names}


def strip(s: str) -> str:
    return s.strip()


def host_of(url: str | None):
    m = re.match(r"^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//([^/?#]*)", url or "")
    if not m or url is None:
        return None
    h = m.group(1).rsplit("@", 1)[-1]
    h = re.sub(r":[0-9]*$", "", h).lower()
    return h or None


def host_ok(host, domains) -> bool:
    if host is None:
        return False
    return any(host == d.lower() or host.endswith("." + d.lower()) for d in domains)


def fields(row: dict, prof: dict, rules: pd.DataFrame) -> dict:
    html = "" if row["timed_out"] else (row["html"] or "")
    n = scan_page(html, prof["body_class"], prof["time_class"])
    metas = dict(zip(n["meta_keys"], n["meta_values"]))

    tm = metas.get(prof["title_meta"])
    if tm is not None:
        title = tm.replace("\n", "")
        if prof["title_suffix"] is not None:
            title = title.replace(prof["title_suffix"], "")
    elif n["h1"] is not None:
        title = strip(n["h1"])
    else:
        title = ""

    k = metas.get(prof["keywords_meta"])
    tk = title.replace(" ", ",")
    if k is None or (prof["keywords_placeholder"] is not None and k == prof["keywords_placeholder"]):
        keyword = tk
    elif k == "":
        keyword = tk if prof["keywords_empty_fallback"] else ""
    else:
        keyword = k

    description = title
    for m in prof["description_metas"]:
        if m in metas:
            d = metas[m].replace("\n", "")
            description = d if len(d) >= (prof["description_min"] or 0) else title
            break

    cand = metas.get(prof["image_meta"]) if prof["image_meta"] is not None else n["body_img"]
    if cand is None or prof["image_reject"] in cand:
        img = None
    elif prof["image_cut"] is not None and prof["image_cut"] in cand:
        img = cand.split(prof["image_cut"], 1)[0]
    else:
        img = cand

    content = (prof["body_joiner"] or "").join(n["body_nodes"])
    for r in prof["body_remove"]:
        if r:
            content = content.replace(r, "")
    if prof["break_sentences"]:
        content = content.replace(".", ".\n")

    if prof["author_meta"] is None:
        author = prof["house_author"]
    else:
        m = metas.get(prof["author_meta"])
        author = prof["house_author"] if m is None or m == prof["author_placeholder"] else m

    src = metas.get(prof["time_meta"]) if prof["time_meta"] is not None else (
        n["time_text"] if prof["time_class"] is not None else None)
    fb = {
        "empty": "",
        "yesterday": time.asctime((RUN_TS - timedelta(days=1)).timetuple()),
        "now_dash": RUN_TS.strftime("%Y-%m-%d %H:%M:%S"),
        "now_dot": RUN_TS.strftime("%Y.%m.%d %H:%M:%S"),
    }[prof["time_fallback"]]
    from_page = False
    if src is None:
        release = fb
    else:
        c = strip(src.replace("\n", ""))
        if prof["time_cut"] is not None:
            c = c[: prof["time_cut"]]
        from_page = not (prof["time_fallback"] == "yesterday" and len(c) < 8)
        release = c if from_page else fb

    crumbs = [strip(c) for c in (n["crumbs"] or [])]
    mode = prof["category_mode"]
    if mode == "fixed":
        category = prof["category_fixed"] or ""
    else:
        text = content if mode == "body_rules" else (
            (crumbs[1] if len(crumbs) > 1 else "") if mode == "breadcrumb_first" else "/".join(crumbs))
        category = prof["category_default"]
        rs = rules[rules.rule_set == prof["rule_set"]].drop_duplicates(["rule_set", "priority"]).sort_values("priority")
        for _, r in rs.iterrows():
            terms = [(" " + t + " ") if r["padded"] else t for t in r["terms"]]
            if any(t in text for t in terms):
                category = r["label"]
                break

    valid = len(title) >= 1 and len(content) >= (prof["min_content"] or 0) and category != ""
    return dict(title=title, keyword=keyword, description=description, img_src=img, content=content,
                author=author, release_time=release, category=category, valid=valid,
                has_html=len(html) > 0, links=n["hrefs"], time_from_page=from_page,
                body_nodes=n["body_nodes"], house=prof["house_author"], mode=mode,
                rule_set=prof["rule_set"])


def page_table(tables: dict[str, pd.DataFrame]) -> pd.DataFrame:
    caps = tables["captures"].drop_duplicates("page_id")
    profs = {r["site"]: {k: _none(v) if not isinstance(v, (list, tuple)) and not hasattr(v, "tolist") else list(v)
                         for k, v in r.items()} for r in tables["site_profiles"].to_dict("records")}
    out = []
    for row in caps.to_dict("records"):
        row = {k: _none(v) for k, v in row.items()}
        prof = profs.get(row["site"])
        if prof is None:
            continue
        f = fields(row, prof, tables["category_rules"])
        status = 500 if row["timed_out"] else row["status"]
        f.update(page_id=row["page_id"], site=row["site"], url=row["url"], fetched_at=row["fetched_at"],
                 status=status, target_table=prof["target_table"],
                 admitted=status is not None and (200 <= status <= 299 or status in ADMITTED),
                 host_ok=host_ok(host_of(row["url"]), prof["allowed_domains"]),
                 listing=prof["listing_template"] is not None, prof=prof)
        out.append(f)
    return pd.DataFrame(out)


def route(site: str, url: str, rules: pd.DataFrame):
    rs = rules[rules.site == site].drop_duplicates(["site", "rule_no"]).sort_values("rule_no")
    for _, r in rs.iterrows():
        if re.search(r["allow"], url) and not any(re.search(d, url) for d in r["deny"]):
            return r
    return None


def listed_urls(tables) -> set[tuple[str, str]]:
    out = set()
    profs = tables["site_profiles"].set_index("site")
    for r in tables["listings"].to_dict("records"):
        site = r["site"]
        if site not in profs.index or _none(r["status"]) is None or r["status"] >= 400 or not r["body"]:
            continue
        p = profs.loc[site]
        if _none(p["listing_start"]) is None or not (p["listing_start"] <= r["page_no"] < p["listing_stop"]):
            continue
        try:
            body = json.loads(r["body"])
        except ValueError:
            continue
        if not isinstance(body, dict) or not isinstance(body.get("list"), list):
            continue
        for item in body["list"]:
            if isinstance(item, dict) and item.get("id") is not None and not isinstance(item["id"], (dict, list, bool)):
                out.add((site, p["detail_template"].replace("{id}", str(item["id"]))))
    return out


def candidates(tables, pages: pd.DataFrame) -> pd.DataFrame:
    """Pages handed to the article flow, with ``known`` (title already stored)."""
    rules = tables["url_rules"]
    ruled = set(rules.site)
    listed = listed_urls(tables)

    def is_cand(r):
        if not (r["admitted"] and r["host_ok"]):
            return False
        if r["site"] in ruled:
            hit = route(r["site"], r["url"], rules)
            return hit is not None and bool(hit["is_article"])
        return (r["site"], r["url"]) in listed

    cands = pages[pages.apply(is_cand, axis=1)].copy()
    known = set(zip(tables["known_titles"].target_table, tables["known_titles"].title))
    cands["known"] = cands.apply(lambda r: (r["target_table"], r["title"]) in known, axis=1)
    return cands


def inserted(tables, pages: pd.DataFrame) -> pd.DataFrame:
    cands = candidates(tables, pages)
    fresh = cands[cands.valid & ~cands.known]
    fresh = fresh.sort_values(["fetched_at", "page_id"])
    return fresh.drop_duplicates(["target_table", "title"], keep="first")


__all__ = ["load", "page_table", "inserted", "route", "urljoin"]


MEDIA = ("jpg", "jpeg", "png", "gif", "webp", "svg", "pdf", "mp3", "mp4", "zip")


def url_key(u: str) -> str:
    """Fragment dropped, query parameters sorted, scheme and host lower-cased."""
    u = u.split("#", 1)[0]
    if "?" in u:
        base, q = u.split("?", 1)
        u = base + "?" + "&".join(sorted(q.split("&")))
    m = re.match(r"^([A-Za-z][A-Za-z0-9+.\-]*://)([^/?#]*)(.*)$", u, re.S)
    if m:
        u = m.group(1).lower() + m.group(2).lower() + m.group(3)
    return u


def page_links(page_url: str, hrefs: list[str]) -> list[str]:
    """Absolute http(s) links of a page, media files dropped, first occurrence kept."""
    out: list[str] = []
    for h in hrefs:
        h = h.strip(" \t\n\r\f")
        if not h:
            continue
        try:
            u = urljoin(page_url or "", h)
        except ValueError:
            continue
        if not re.match(r"(?i)^https?://", u):
            continue
        path = re.match(r"^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?(?://[^/?#]*)?([^?#]*)", u).group(1)
        if re.search(r"(?i)\.(" + "|".join(MEDIA) + r")$", path):
            continue
        if u not in out:
            out.append(u)
    return out


def crawl_reach(tables, pages: pd.DataFrame) -> dict[tuple[str, str], tuple[int, bool]]:
    """Breadth-first reach from the seeds over links of the latest capture of each url.

    A reached key is routed as its smallest link url; a seed as its own url.
    Returns {(site, key): (depth, is_article)}.
    """
    rules = tables["url_rules"]
    profs = tables["site_profiles"].set_index("site")
    latest = pages.sort_values(["fetched_at", "page_id"]).drop_duplicates(["site", "url"], keep="last")
    edges: dict[tuple[str, str], set[str]] = {}
    rep: dict[tuple[str, str], str] = {}
    for r in latest.itertuples():
        if not r.has_html:
            continue
        doms = list(profs.loc[r.site, "allowed_domains"])
        for dst in page_links(r.url, r.links):
            if host_ok(host_of(dst), doms) and route(r.site, dst, rules) is not None:
                k = (r.site, url_key(dst))
                edges.setdefault((r.site, url_key(r.url)), set()).add(k[1])
                rep[k] = min(rep.get(k, dst), dst)
    seeds = tables["seeds"]
    seeds = seeds[seeds.site.isin(profs.index) & seeds.url.notna()]
    seed_url: dict[tuple[str, str], str] = {}
    for s in seeds.itertuples():
        k = (s.site, url_key(s.url))
        seed_url[k] = min(seed_url.get(k, s.url), s.url)
    out: dict[tuple[str, str], tuple[int, bool]] = {}
    follow: dict[tuple[str, str], bool] = {}
    for k, u in seed_url.items():
        hit = route(k[0], u, rules)
        out[k] = (0, hit is not None and bool(hit["is_article"]))
        follow[k] = True
    frontier = set(seed_url)
    d = 0
    while frontier:
        nxt = set()
        for site, key in frontier:
            limit = _none(profs.loc[site, "max_depth"])
            if (limit is not None and d >= limit) or not follow[(site, key)]:
                continue
            for dst in edges.get((site, key), ()):
                k = (site, dst)
                if k not in out:
                    hit = route(site, rep[k], rules)
                    out[k] = (d + 1, bool(hit["is_article"]))
                    follow[k] = bool(hit["follow"])
                    nxt.add(k)
        frontier = nxt
        d += 1
    return out
