"""Golden cases for the single-pass HTML scanner, on small invented pages."""

from __future__ import annotations

from pagemill.functions.html import resolve_links, scan_page

BODY = "story body"


def scan(html: str, body_class: str | None = BODY, time_class: str | None = "stamp"):
    return scan_page(html, body_class, time_class)


def test_unclosed_paragraphs_end_at_next_p_and_parent_end():
    html = f'<div class="{BODY}"><p>one<p>two</div><p>outside'
    assert scan(html)["body_nodes"] == ["one", "two"]


def test_text_nodes_split_by_inline_tags_and_comments():
    html = f'<div class="{BODY}"><p>a<b>b</b>c<!-- note -->d</p></div>'
    assert scan(html)["body_nodes"] == ["a", "b", "c", "d"]


def test_script_and_style_text_is_not_text():
    html = (
        f'<div class="{BODY}"><p>keep<script>var s = "<p>no</p>";</script>'
        "<style>p { x: 1 }</style>end</p></div>"
    )
    assert scan(html)["body_nodes"] == ["keep", "end"]


def test_class_must_match_exactly_including_trailing_space():
    html = '<div class="story body "><p>spaced</p></div><div class="story body"><p>exact</p></div>'
    assert scan(html)["body_nodes"] == ["exact"]
    assert scan(html, body_class="story body ")["body_nodes"] == ["spaced"]


def test_tag_and_attribute_names_are_case_insensitive():
    html = f'<DIV CLASS="{BODY}"><P>upper</P></DIV><META NAME="k" CONTENT="v">'
    n = scan(html)
    assert n["body_nodes"] == ["upper"]
    assert dict(zip(n["meta_keys"], n["meta_values"]))["k"] == "v"


def test_entities_are_decoded_in_text_and_attributes():
    html = (
        '<meta name="d" content="a &amp; b &lt;c&gt; &#8212; &eacute;">'
        f'<div class="{BODY}"><p>x &amp; y&nbsp;z &#x4e2d;</p></div>'
        '<a href="/q?a=1&amp;b=2&copy=3">l</a>'
    )
    n = scan(html)
    metas = dict(zip(n["meta_keys"], n["meta_values"]))
    assert metas["d"] == "a & b <c> — é"
    assert n["body_nodes"] == ["x & y\u00a0z 中"]
    # A named reference followed by '=' in an attribute is left as written.
    assert n["hrefs"] == ["/q?a=1&b=2&copy=3"]


def test_first_meta_per_key_wins_and_missing_content_is_empty():
    html = (
        '<meta name="title" content="first"><meta name="title" content="second">'
        '<meta property="og:title"><meta name="x" property="y" content="both">'
    )
    n = scan(html)
    metas = dict(zip(n["meta_keys"], n["meta_values"]))
    assert metas == {"title": "first", "og:title": "", "x": "both", "y": "both"}


def test_first_h1_text_includes_nested_tags():
    html = "<h1> Big <em>new</em> thing </h1><h1>second</h1>"
    assert scan(html)["h1"] == " Big new thing "


def test_missing_h1_is_none_and_empty_h1_is_empty():
    assert scan("<p>no heading</p>")["h1"] is None
    assert scan("<h1></h1>")["h1"] == ""


def test_first_body_image_only():
    html = f'<img src="/outside.png"><div class="{BODY}"><img alt="no src"><img src="/second.png"></div>'
    assert scan(html)["body_img"] is None
    html2 = f'<div class="{BODY}"><p>t<img src="/a.png?fit=1"></p></div>'
    assert scan(html2)["body_img"] == "/a.png?fit=1"


def test_time_text_of_first_element_with_class():
    html = '<span class="stamp">\n 2024-01-02 <b>10:00</b>\n</span><span class="stamp">later</span>'
    assert scan(html)["time_text"] == "\n 2024-01-02 10:00\n"


def test_breadcrumb_items_of_first_ordered_list():
    html = (
        '<ol class="breadcrumb"><li> Home </li><li><a href="/m">Markets</a><li>Deep</ol>'
        '<ol class="breadcrumb"><li>Other</li></ol>'
    )
    assert scan(html)["crumbs"] == [" Home ", "Markets", "Deep"]
    assert scan("<ol class='crumbs'><li>x</li></ol>")["crumbs"] is None


def test_cjk_and_wide_spaces_are_kept():
    html = f'<div class="{BODY}"><p>　中文内容。 emoji \U0001F600</p></div>'
    assert scan(html)["body_nodes"] == ["　中文内容。 emoji \U0001F600"]


def test_empty_and_none_pages():
    for html in (None, ""):
        n = scan_page(html, BODY, None)
        assert n["body_nodes"] == [] and n["h1"] is None and n["meta_keys"] == []


def test_links_resolve_against_page_url():
    html = (
        '<a href="/a">1</a><area href="b/c"><a href=" //cdn.example/x ">2</a>'
        '<a href="">e</a><a>none</a><a href="mailto:x@y.example">m</a>'
    )
    n = scan(html)
    links = resolve_links("https://site.example/dir/page?q=1", n["hrefs"])
    assert links == [
        "https://site.example/a",
        "https://site.example/dir/b/c",
        "https://cdn.example/x",
        "mailto:x@y.example",
    ]


def test_repeated_pages_reuse_their_own_scan():
    import pandas as pd

    from pagemill.operators.nodes import _scan_batch

    a = f'<div class="{BODY}"><p>first</p></div><a href="/x">x</a>'
    b = f'<div class="{BODY}"><p>second</p></div>'
    html = pd.Series([a, b, a, None, a])
    url = pd.Series(["https://s.example/1", "https://s.example/2", "https://s.example/1", "https://s.example/3",
                     "https://t.example/1"])
    out = _scan_batch(html, url, pd.Series([BODY] * 5), pd.Series([None] * 5))
    assert list(out.body_nodes) == [["first"], ["second"], ["first"], [], ["first"]]
    assert list(out.links) == [["https://s.example/x"], [], ["https://s.example/x"], [], ["https://t.example/x"]]


def test_text_entities_follow_html5_rules():
    html = f'<div class="{BODY}"><p>AT&T &amp;amp; &copy 2024 &notanentity; &#169;</p></div>'
    assert scan(html)["body_nodes"] == ["AT&T &amp; © 2024 ¬anentity; ©"]


def test_line_breaks_and_stray_end_tags():
    html = f'<div class="{BODY}"><p>a<br>b</span>c</p></p><p>d</div>'
    # A stray end tag is ignored, so "b" and "c" form one text node, as in a DOM.
    assert scan(html)["body_nodes"] == ["a", "bc", "d"]


def test_doctype_and_void_tags_inside_paragraphs():
    html = f'<div class="{BODY}"><p>one<!DOCTYPE html>two<img src="/i.png">three<hr>four</p></div>'
    # <hr> closes the open <p>, so "four" is outside any paragraph.
    assert scan(html)["body_nodes"] == ["onetwo", "three"]
    assert scan(html)["body_img"] == "/i.png"


def test_headings_close_each_other_and_h1_text_is_first_only():
    html = "<h1>Top <h2>Sub</h2> tail"
    assert scan(html)["h1"] == "Top "


def test_links_keep_an_empty_query_or_fragment():
    hrefs = ["/x?", "/y#", "?", "#top", "/z?a=1#", "b"]
    assert resolve_links("https://site.example/dir/page?q=1#old", hrefs) == [
        "https://site.example/x?", "https://site.example/y#", "https://site.example/dir/page?",
        "https://site.example/dir/page?q=1#top", "https://site.example/z?a=1#", "https://site.example/dir/b",
    ]


def test_inline_end_tag_leaves_blocks_open():
    assert scan(f'<div class="{BODY}"><b><p>one</b>two</p></div><p>out')["body_nodes"] == ["one", "two"]
    assert scan(f'<div class="{BODY}"><span><p>one</span>two</p></div><p>out')["body_nodes"] == ["onetwo"]
    assert scan(f'<b><div class="{BODY}"></b><p>in</p></div><p>out')["body_nodes"] == ["in"]


def test_tags_in_title_and_textarea_are_text():
    found = scan("<title>a <h1>no</h1> <script> b</title><textarea><h1>no</h1></textarea><h1>yes</h1>")
    assert found["h1"] == "yes"


def test_links_alone_are_those_of_the_full_scan(monkeypatch):
    """Pieces of markup in random order, made up for the test."""
    import random

    from pagemill.functions import html

    pieces = [
        "<a href=x>", "<a href='y' HREF=z/>", "<A  href = q>", "<area href>", '<a class="a>b" href="?a=1&not=2&amp;c">', "<a", "</a>",
        "<title>", "</title>", "<title/>", "<script>", "</script>", "</ script>", "<style>", "</style >", "<textarea>", "</textarea>",
        "<iframe>", "</iframe>", "<noscript>", "</noscript>", "<!--", "-->", "--", "<!", "<?", "<!doctype html>", "<![CDATA[", "]]>",
        "<p", "<br/>", "<", ">", '"', "'", "/", "=", "&", " ", "\n", "\r", "t", "\x00", "\xa0",
    ]
    rng = random.Random(3)
    for _ in range(20_000):
        page = "".join(rng.choice(pieces) for _ in range(rng.randrange(9)))
        assert html.page_hrefs(page) == html.scan_page(page, None, None)["hrefs"], page
    page = "<!doctype html><title>a < b</title><script>if (a<b) '<a href=no>'</script><!-- <a href=no> --><p title='<a href=no>'><a href=/yes>t</a>"
    monkeypatch.setattr(html, "scan_page", None)  # well-formed pages go without it
    assert html.page_hrefs(page) == ["/yes"]


def test_quickly_resolved_links_are_those_of_the_standard_library():
    from itertools import product
    from urllib.parse import urljoin

    from pagemill.functions.html import resolve_links

    for base in ("https://a.example/x/y?z", "http://a.example:80", "HTTP://A.example/", "https://u@h/q", "https://h?x", "foo"):
        for parts in product(["/", "/a", "/..", "/.b"], ["", "/", "//", "b.html", ";c"], ["", "?d=1&e=/", "?f g"]):
            assert resolve_links(base, ["".join(parts)]) == [urljoin(base, "".join(parts))]


def test_whole_urls_are_kept_as_the_standard_library_does():
    from itertools import product
    from urllib.parse import urljoin

    from pagemill.functions.html import resolve_links

    for base in ("https://a.example/x/y?z", "http://a.example", "foo", ""):
        for parts in product(["http://b.example", "https://b.example:80", "HTTP://B.example"], ["", "/", "//", "/a/../b", "/c;d"], ["", "?d=1&e=/", "?f g"]):
            assert resolve_links(base, ["".join(parts)]) == [urljoin(base, "".join(parts))]
