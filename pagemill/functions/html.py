"""Single-pass HTML scanner used inside Spark tasks.

Captured pages are malformed on purpose (unclosed ``<p>``, tags inside script
text, stray ``<``), and no well-formed-XML reader copes with them.  This module
walks a page once with the standard library tokenizer and applies the HTML5
tree-building recovery rules that matter for article extraction: implied end
tags of ``<p>``, ``<li>`` and headings, void elements, ignored stray end tags,
raw text in ``<script>``/``<style>`` and attribute character references.

It returns only the raw nodes the extraction rules need; all field logic
(fallbacks, clean-ups, categories) runs as Spark column expressions.
"""

from __future__ import annotations

import html as _html
import re
from collections.abc import Iterable
from html.entities import html5 as _HTML5_ENTITIES
from html.parser import HTMLParser, attrfind_tolerant
from urllib.parse import urljoin

VOID = frozenset(
    "area base br col embed hr img input keygen link meta param source track wbr".split()
)
# Start tags that close an open <p> (HTML5 "close a p element in button scope").
P_CLOSERS = frozenset(
    (
        "address article aside blockquote center details dialog dir div dl fieldset "
        "figcaption figure footer header hgroup main menu nav ol p section summary ul "
        "h1 h2 h3 h4 h5 h6 pre listing form table hr xmp plaintext li dd dt"
    ).split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Scope boundaries used when looking for an open element to close.
SCOPE_STOP = frozenset("html table td th caption marquee object applet template button".split())
RAW_TEXT = frozenset(("script", "style"))
# Elements whose content is text, whatever tags it seems to hold.
TEXT_ONLY = frozenset(("title", "textarea"))
# Inline elements whose end tag takes effect even when a block inside them is still open.
FORMATTING = frozenset("a b big code em font i nobr s small strike strong tt u".split())

_TAG_HEAD = re.compile(r"<[a-zA-Z][^\t\n\r\f />\x00]*(?:\s|/(?!>))*")
_CHARREF = re.compile(r"&(#[0-9]+;?|#[xX][0-9a-fA-F]+;?|[A-Za-z][A-Za-z0-9]*;?)")


def _unescape_attr(value: str) -> str:
    """Decode character references in an attribute value the HTML5 way.

    A named reference without ``;`` followed by ``=`` or an alphanumeric is
    left alone, so query strings such as ``?a=1&not=2`` survive.
    """
    if "&" not in value:
        return value

    def repl(m: re.Match) -> str:
        ref = m.group(1)
        if ref.startswith("#") or ref.endswith(";"):
            return _html.unescape(m.group(0))
        nxt = value[m.end() : m.end() + 1]
        if ref + ";" in _HTML5_ENTITIES and ref in _HTML5_ENTITIES and nxt != "=":
            return _HTML5_ENTITIES[ref]
        return m.group(0)

    return _CHARREF.sub(repl, value)


class PagePart:
    """The text nodes of all elements with one tag and exact class.

    With ``inside`` only text within such an element in the container counts.
    Elements whose id is in ``skip_ids`` are left out with all they hold.
    """

    def __init__(self, tag: str, class_name: str, inside: str | None = None, skip_ids: Iterable[str] = ()):
        self.tag, self.class_name, self.inside, self.skip_ids = tag, class_name, inside, frozenset(skip_ids)
        self.nodes: list[str] = []
        # How many open elements are containers, wanted inner elements and skipped ones.
        self.open = {"container": 0, "inner": 0, "skipped": 0}

    def enter(self, tag: str, attributes: dict[str, str]) -> list[str]:
        """Count an opened element; returns the counts to give to :meth:`leave`."""
        roles = []
        if tag == self.inside and self.open["container"]:
            roles.append("inner")
        if tag == self.tag and attributes.get("class") == self.class_name:
            roles.append("container")
        if attributes.get("id") in self.skip_ids:
            roles.append("skipped")
        for role in roles:
            self.open[role] += 1
        return roles

    def leave(self, roles: list[str]) -> None:
        for role in roles:
            self.open[role] -= 1

    def add(self, text: str) -> None:
        wanted = self.open["container"] if self.inside is None else self.open["inner"]
        if wanted and not self.open["skipped"]:
            self.nodes.append(text)


class _Element:
    __slots__ = ("tag", "body_div", "body_p", "raw", "h1", "timed", "crumb_ol", "crumb_li", "parts")

    def __init__(self, tag: str):
        self.tag = tag
        self.body_div = False
        self.body_p = False
        self.raw = False
        self.h1 = False
        self.timed = False
        self.crumb_ol = False
        self.crumb_li = False
        self.parts: list[tuple[PagePart, list[str]]] = []


class PageScanner(HTMLParser):
    """Collects metas, first h1, body paragraphs, time text, breadcrumbs, links and page parts."""

    def __init__(self, body_class: str | None, time_class: str | None, parts: Iterable[PagePart] = ()):
        super().__init__(convert_charrefs=True)
        self.parts = list(parts)
        self.body_class = body_class
        self.time_class = time_class
        self.stack: list[_Element] = []
        self.pending: list[str] = []
        self.meta_keys: list[str] = []
        self.meta_values: list[str] = []
        self._meta_seen: set[str] = set()
        self.h1: str | None = None
        self._h1_parts: list[str] | None = None
        self._h1_done = False
        self.time_text: str | None = None
        self._time_parts: list[str] | None = None
        self._time_done = False
        self.crumbs: list[str] | None = None
        self._crumb_parts: list[str] | None = None
        self._crumbs_done = False
        self.body_nodes: list[str] = []
        self.body_img: str | None = None
        self._img_done = False
        self.hrefs: list[str] = []
        self._body_div_depth = 0
        self._body_p_open = 0
        self._raw_open = 0

    # -- text -----------------------------------------------------------------
    def handle_data(self, data: str) -> None:
        self.pending.append(data)

    def _flush(self) -> None:
        if not self.pending:
            return
        text = "".join(self.pending)
        self.pending = []
        if self._raw_open:
            return
        if self._body_p_open:
            self.body_nodes.append(text)
        if self._h1_parts is not None:
            self._h1_parts.append(text)
        if self._time_parts is not None:
            self._time_parts.append(text)
        if self._crumb_parts is not None:
            self._crumb_parts.append(text)
        for part in self.parts:
            part.add(text)

    def handle_comment(self, data: str) -> None:
        self._flush()

    # -- tree -----------------------------------------------------------------
    def _attrs(self, attrs: list[tuple[str, str | None]]) -> dict[str, str]:
        raw = self.get_starttag_text() or ""
        if "&" in raw:
            # Re-read attribute values so that HTML5 attribute reference rules apply.
            attrs = []
            m = _TAG_HEAD.match(raw)
            pos = m.end() if m else 0
            while True:
                am = attrfind_tolerant.match(raw, pos)
                if not am or am.end() == pos:
                    break
                name, rest, value = am.group(1, 2, 3)
                if not rest:
                    value = None
                elif value[:1] in ("'", '"') and value[:1] == value[-1:] and len(value) > 1:
                    value = value[1:-1]
                if value:
                    value = _unescape_attr(value)
                attrs.append((name.lower(), value))
                pos = am.end()
        out: dict[str, str] = {}
        for k, v in attrs:
            if k not in out:  # the first of repeated attributes wins
                out[k] = "" if v is None else v
        return out

    def _pop(self) -> None:
        self._leave(self.stack.pop())

    def _leave(self, el: _Element) -> None:
        if el.body_div:
            self._body_div_depth -= 1
        if el.body_p:
            self._body_p_open -= 1
        if el.raw:
            self._raw_open -= 1
        if el.h1:
            self.h1 = "".join(self._h1_parts or [])
            self._h1_parts = None
        if el.timed:
            self.time_text = "".join(self._time_parts or [])
            self._time_parts = None
        if el.crumb_li:
            self.crumbs.append("".join(self._crumb_parts or []))
            self._crumb_parts = None
        if el.crumb_ol:
            self._crumbs_done = True
        for part, roles in el.parts:
            part.leave(roles)

    def _pop_through(self, index: int) -> None:
        while len(self.stack) > index:
            self._pop()

    def _find_open(self, tag: str, extra_stops: frozenset = frozenset()) -> int:
        for i in range(len(self.stack) - 1, -1, -1):
            t = self.stack[i].tag
            if t == tag:
                return i
            if t in SCOPE_STOP or t in extra_stops:
                return -1
        return -1

    def handle_startendtag(self, tag, attrs):
        # HTML5 ignores the self-closing flag on non-void elements.
        self.handle_starttag(tag, attrs)

    def _in_text_only(self) -> bool:
        return bool(self.stack) and self.stack[-1].tag in TEXT_ONLY

    def set_cdata_mode(self, elem: str, **options) -> None:
        if not self._in_text_only():  # a script tag in a title starts no script
            super().set_cdata_mode(elem, **options)

    def handle_starttag(self, tag: str, attrs) -> None:
        if self._in_text_only():
            self.handle_data(self.get_starttag_text() or "")
            return
        self._flush()
        a = self._attrs(attrs)
        if tag in P_CLOSERS:
            i = self._find_open("p")
            if i >= 0:
                self._pop_through(i)
        if tag == "li":
            i = self._find_open("li", frozenset(("ol", "ul")))
            if i >= 0:
                self._pop_through(i)
        elif tag in ("dd", "dt"):
            for other in ("dd", "dt"):
                i = self._find_open(other, frozenset(("dl",)))
                if i >= 0:
                    self._pop_through(i)
        elif tag in HEADINGS and self.stack and self.stack[-1].tag in HEADINGS:
            self._pop()

        if tag == "meta":
            content = a.get("content", "")
            for key in (a.get("name"), a.get("property")):
                if key is not None and key not in self._meta_seen:
                    self._meta_seen.add(key)
                    self.meta_keys.append(key)
                    self.meta_values.append(content)
        elif tag in ("a", "area"):
            if "href" in a:
                self.hrefs.append(a["href"])
        elif tag == "img":
            if self._body_div_depth and not self._img_done:
                self._img_done = True
                self.body_img = a.get("src")

        if tag in VOID:
            return

        el = _Element(tag)
        cls = a.get("class")
        if tag == "div" and self.body_class is not None and cls == self.body_class:
            el.body_div = True
            self._body_div_depth += 1
        if tag == "p" and self._body_div_depth:
            el.body_p = True
            self._body_p_open += 1
        if tag in RAW_TEXT:
            el.raw = True
            self._raw_open += 1
        if tag == "h1" and not self._h1_done:
            self._h1_done = True
            el.h1 = True
            self._h1_parts = []
        if (
            self.time_class is not None
            and not self._time_done
            and cls == self.time_class
        ):
            self._time_done = True
            el.timed = True
            self._time_parts = []
        if tag == "ol" and self.crumbs is None and cls == "breadcrumb":
            el.crumb_ol = True
            self.crumbs = []
        if (
            tag == "li"
            and self.crumbs is not None
            and not self._crumbs_done
            and self.stack
            and self.stack[-1].crumb_ol
        ):
            el.crumb_li = True
            self._crumb_parts = []
        for part in self.parts:
            if roles := part.enter(tag, a):
                el.parts.append((part, roles))
        self.stack.append(el)

    def handle_endtag(self, tag: str) -> None:
        if self._in_text_only() and tag != self.stack[-1].tag:
            self.handle_data(f"</{tag}>")
            return
        if tag in ("html", "body", "br"):
            return
        i = self._find_open(tag) if tag == "p" else self._find_any(tag)
        if i < 0:
            return
        inline = tag not in P_CLOSERS and tag not in SCOPE_STOP
        if inline and any(el.tag in P_CLOSERS or el.tag in SCOPE_STOP for el in self.stack[i + 1 :]):
            # An inline end tag never closes a block that was opened inside.
            if tag in FORMATTING:
                self._flush()
                self._leave(self.stack.pop(i))
            return
        self._flush()
        self._pop_through(i)

    def _find_any(self, tag: str) -> int:
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i].tag == tag:
                return i
        return -1

    def finish(self) -> None:
        self.close()
        self._flush()
        self._pop_through(0)


def scan_page(
    html: str | None, body_class: str | None, time_class: str | None, parts: Iterable[PagePart] = ()
) -> dict:
    """Scan one page; returns the raw nodes the extraction rules read."""
    scanner = PageScanner(body_class, time_class, parts)
    if html:
        text = html.replace("\r\n", "\n").replace("\r", "\n")
        scanner.feed(text)
        scanner.finish()
    return {
        "meta_keys": scanner.meta_keys,
        "meta_values": scanner.meta_values,
        "h1": scanner.h1,
        "body_nodes": scanner.body_nodes,
        "body_img": scanner.body_img,
        "time_text": scanner.time_text,
        "crumbs": scanner.crumbs,
        "hrefs": scanner.hrefs,
        "parts": [part.nodes for part in scanner.parts],
    }


# Markup that reads the same however tolerant the reader is.  The quantifiers are
# possessive, so a page is read once and never gone back over.
_SPACE = r"[ \t\n\f]"
_ATTRIBUTES = rf"""(?:{_SPACE}++[^\s"'<>/=]++(?:=(?:"[^"]*+"|'[^']*+'|[^\s"'<>=`]++))?+)*+{_SPACE}*+"""
_ATTRIBUTE = re.compile(rf"""{_SPACE}++([^\s"'<>/=]++)(?:=("[^"]*+"|'[^']*+'|[^\s"'<>=`]++))?+""")
# Elements whose content is text: to every reader, and to some.
_TEXT_ELEMENTS = "title textarea iframe noembed noframes noscript xmp plaintext".split()
_NO_LINK = re.compile(
    "(?:"
    + "|".join(
        [
            r"[^<]++",
            r"<(?![a-zA-Z/!?])(?=.)",
            rf"</[a-zA-Z][a-zA-Z0-9]*+{_SPACE}*+>",
            rf"<(?!(?:a|area|{'|'.join([*RAW_TEXT, *_TEXT_ELEMENTS])})[^a-zA-Z0-9])[a-zA-Z][a-zA-Z0-9]*+{_ATTRIBUTES}/?+>",
            *(rf"<{tag}{_ATTRIBUTES}>(?:[^<]++|<(?![/!?a-zA-Z]))*+</{tag}>" for tag in _TEXT_ELEMENTS),
            *(rf"<{tag}{_ATTRIBUTES}>(?:[^<]++|<(?!/\s*{tag}|!--))*+</{tag}>" for tag in sorted(RAW_TEXT)),
            r"<!--(?!-?>)(?:[^-]++|-(?!-))*+-->",
            r"<!doctype[^<>]*+>",
        ]
    )
    + ")*+",
    re.I | re.S,
)
_LINK = re.compile(
    rf"""(?:[^<]++|<(?![a-zA-Z/!?])(?=.)
    |</[a-zA-Z][a-zA-Z0-9]*+{_SPACE}*+>
    |<(?!(?:a|area|{_TEXT_ELEMENTS})[^a-zA-Z0-9])[a-zA-Z][a-zA-Z0-9]*+{_ATTRIBUTES}/?+>
    |<({_TEXT_ELEMENTS}){_ATTRIBUTES}>[^<]*+(?:<(?![/!a-zA-Z])[^<]*+)*+</\1>
    |<(script|style){_ATTRIBUTES}>[^<]*+(?:<(?!/{_SPACE}*+(?:script|style)|!--)[^<]*+)*+</\2>
    |<!--(?!-?>)(?:[^-]++|-(?!-))*+-->
    |<!doctype[^<>]*+>)*+""".replace("\n    ", ""),
    re.I | re.S,
)
_LINK = re.compile(rf"<(?:a|area)({_ATTRIBUTES})/?+>", re.I)
# The usual form of a link, with an address that has no character references.
_PLAIN_LINK = re.compile(r'<a href="([^"&]*+)">')


def page_hrefs(html: str | None) -> list[str]:
    """The ``hrefs`` of :func:`scan_page`, for jobs that need nothing else of a page.

    Well-formed markup is passed over in one step from link to link.  A page with
    anything else, where recovery rules decide what is a link, is scanned in full.
    """
    if not html:
        return []
    text = html.replace("\r\n", "\n").replace("\r", "\n")
    hrefs = []
    at = _NO_LINK.match(text).end()
    while at < len(text):
        link = _PLAIN_LINK.match(text, at)
        if link:
            hrefs.append(link[1])
        else:
            link = _LINK.match(text, at)
            if not link:
                return scan_page(html, None, None)["hrefs"]
            for name, value in _ATTRIBUTE.findall(link[1]):
                if name.lower() == "href":
                    hrefs.append(_unescape_attr(value[1:-1] if value[:1] in ("'", '"') else value))
                    break
        at = _NO_LINK.match(text, link.end()).end()
    return hrefs


_ASCII_WS = " \t\n\r\f"
# A page's scheme and host, and references that resolve by putting these before them.
_ORIGIN = re.compile(r"https?://[a-z0-9.\-]+(?::[0-9]+)?(?=[/?#]|\Z)")
_FROM_ROOT = re.compile(r"(?:/(?![/.])[\w.~%+,\-]*)+(?:\?[\w.~%+,=&/\-]+)?(?:#.*)?", re.A | re.S)
# References that are whole URLs already.
_WHOLE = re.compile(r"https?://[a-z0-9.\-]+(?::[0-9]+)?(?:/[\w.~%+,\-]*)*(?:\?[\w.~%+,=&/\-]+)?(?:#.*)?", re.A | re.S)


def _resolve(base: str, href: str) -> str:
    """``urljoin`` that keeps an empty query or fragment, as RFC 3986 does."""
    ref, mark, fragment = href.partition("#")
    page = base.partition("#")[0]
    if ref == "?":
        page = page.partition("?")[0]
    found = urljoin(page, ref) if ref else page
    if ref.endswith("?") and not found.endswith("?"):
        found += "?"
    return found + mark + fragment


def resolve_links(base_url: str | None, hrefs: list[str]) -> list[str]:
    """Resolve hrefs against the page url (RFC 3986); empty hrefs are skipped."""
    out = []
    origin = _ORIGIN.match(base_url or "")
    for h in hrefs:
        h = h.strip(_ASCII_WS)
        if not h:
            continue
        if origin and _FROM_ROOT.fullmatch(h):
            out.append(origin[0] + h)
            continue
        if _WHOLE.fullmatch(h):
            out.append(h)
            continue
        try:
            out.append(_resolve(base_url or "", h))
        except ValueError:
            continue
    return out
