"""The page parser keeps document structure the way a browser builds it."""

from __future__ import annotations

import time

from dirlens.sources import html_tree
from dirlens.sources.html_tree import parse_page, resolve_url


def tree(html, url="https://site.example/tool/a", final_url=None):
    text, elements = parse_page(html, url, final_url)
    return text, elements


def text_of(text: bytes, el) -> str:
    return text[el["ts"]:el["te"]].decode("utf-8")


def by_tag(elements, tag):
    return [e for e in elements if e["tag"] == tag]


def test_crlf_and_cr_become_line_feeds():
    text, _ = tree("<body>a\r\nb\rc</body>")
    assert text.decode() == "a\nb\nc"


def test_noscript_content_is_text_and_template_content_is_skipped():
    text, els = tree("<body><noscript><img src='x.png'></noscript><template><p>hidden</p></template><p>shown</p></body>")
    assert by_tag(els, "img") == []
    assert [text_of(text, p) for p in by_tag(els, "p")] == ["shown"]
    assert "<img src='x.png'>" in text.decode()
    assert "hidden" not in text.decode()


def test_script_text_counts_and_a_closing_p_inside_it_is_text():
    text, els = tree('<body><p>one</p><script>var s = "</p>";</script><p>two</p></body>')
    assert [text_of(text, p) for p in by_tag(els, "p")] == ["one", "two"]
    assert 'var s = "</p>";' in text.decode()


def test_void_elements_take_no_children_and_div_does_not_close_itself():
    text, els = tree("<body><img src=a><span>x</span><div/><em>y</em></body>")
    img, span, div, em = by_tag(els, "img")[0], by_tag(els, "span")[0], by_tag(els, "div")[0], by_tag(els, "em")[0]
    assert img["end_id"] == img["node_id"]
    assert span["parent_id"] == img["parent_id"]
    assert em["parent_id"] == div["node_id"]


def test_block_start_closes_an_open_paragraph_and_li_closes_li():
    text, els = tree("<body><p>a<div>b</div><ul><li>one<li>two</ul></body>")
    p = by_tag(els, "p")[0]
    assert text_of(text, p) == "a"
    items = by_tag(els, "li")
    assert [text_of(text, li) for li in items] == ["one", "two"]
    assert items[0]["next_id"] == items[1]["node_id"]
    assert items[1]["prev_id"] == items[0]["node_id"]


def test_entities_are_decoded_in_text_and_attributes():
    text, els = tree('<body><a href="/tool/x?a=1&amp;b=2">Tom &amp; Jerry&nbsp;&middot;&copy;</a></body>')
    a = by_tag(els, "a")[0]
    assert a["attrs"] == [("href", "/tool/x?a=1&b=2")]
    assert text_of(text, a) == "Tom & Jerry ·©"


def test_first_of_repeated_attributes_wins_and_a_bare_attribute_is_empty():
    _, els = tree('<body><div class="a" class="b" hidden>x</div></body>')
    assert dict(by_tag(els, "div")[0]["attrs"]) == {"class": "a", "hidden": ""}


def test_truncated_page_keeps_what_was_read():
    text, els = tree("<html><body><div><p>cut off here")
    assert text_of(text, by_tag(els, "p")[0]) == "cut off here"
    assert text_of(text, by_tag(els, "div")[0]) == "cut off here"


def test_nested_anchors_stay_nested():
    _, els = tree('<body><a href="/tool/x"><h3>X</h3><a href="/ai-tools/seo">#SEO</a></a></body>')
    outer, inner = by_tag(els, "a")
    assert outer["node_id"] < inner["node_id"] <= outer["end_id"]


def test_text_offsets_are_utf8_bytes():
    text, els = tree("<body><p>café \U0001f680</p><p>naïve</p></body>")
    assert [text_of(text, p) for p in by_tag(els, "p")] == ["café \U0001f680", "naïve"]


def test_comments_are_not_text():
    text, _ = tree("<body>a<!-- hidden -->b</body>")
    assert text.decode() == "ab"


def test_urls_resolve_against_base_href_then_final_url_then_url():
    _, els = tree('<head><base href="https://cdn.example/x/"></head><body><img src="i.png"></body>')
    assert by_tag(els, "img")[0]["abs_url"] == "https://cdn.example/x/i.png"
    _, els = tree('<body><a href="/tool/b">b</a></body>', final_url="https://www.site.example/tool/a")
    assert by_tag(els, "a")[0]["abs_url"] == "https://www.site.example/tool/b"
    _, els = tree('<body><a href="//h.example/p?q=1">b</a></body>')
    assert by_tag(els, "a")[0]["abs_url"] == "https://h.example/p?q=1"


def test_resolution_normalizes_like_a_browser():
    assert resolve_url("https://site.example/a/b", "../c d") == "https://site.example/c%20d"
    assert resolve_url("https://site.example/", "HTTPS://Example.COM:443") == "https://example.com/"
    assert resolve_url("https://site.example/", None) is None


def test_missing_html_gives_no_elements():
    assert parse_page(None, "https://site.example/") == (None, [])


def test_title_and_textarea_hold_text_with_references_decoded():
    text, els = tree("<head><title>a <b> &amp; c</title></head><body><textarea><p>x</p>&lt;</textarea></body>")
    assert by_tag(els, "b") == [] and by_tag(els, "p") == []
    assert text_of(text, by_tag(els, "title")[0]) == "a <b> & c"
    assert text_of(text, by_tag(els, "textarea")[0]) == "<p>x</p><"


def test_very_long_character_references_are_read_like_short_ones():
    text, elements = parse_page(f"<p title='&#{'9' * 5000};'>&#{'0' * 5000}65;&#{'9' * 5000};</p>", "https://site.example/")
    assert text.decode() == "A\ufffd" and dict(elements[-1]["attrs"]) == {"title": "\ufffd"}


def test_many_open_elements_and_stray_end_tags_take_linear_time():
    start = time.process_time()
    for tags in ("</i>", "</p>", "<li>", "<td>"):
        parse_page("<p><button>" + "<b>" * 20_000 + tags * 20_000, "https://site.example/")
    assert time.process_time() - start < 20


def test_plain_links_of_a_page_need_no_resolving_of_their_own(monkeypatch):
    resolved = []
    monkeypatch.setattr(html_tree, "resolve_url", lambda base, ref: resolved.append(ref) or resolve_url(base, ref))
    links = "".join(f'<a href="/tool/t{i}?page={i}">x</a><a href="https://other.example/{i}">y</a>' for i in range(500))
    _, elements = html_tree.parse_page(links, "https://tooldex.example/tool/a")
    assert len(resolved) < 5
    assert [e["abs_url"] for e in elements if e["tag"] == "a"][:2] == ["https://tooldex.example/tool/t0?page=0", "https://other.example/0"]


def test_page_links_resolve_like_single_urls():
    refs = [
        "/", "/a/b.html", "/a/../b", "/.a", "/a//b", "//x.example/z", "/a/?q=1&r=2", "/a?", "/a#f", "/a;p", "/é", " /a", "?q", "", "b",
        "https://x.example", "https://x.example/", "http://x.example/a/", "https://X.example/a", "https://x.example:443/a", "mailto:a@x.example",
    ]
    for base in ["https://tooldex.example/tool/a", "https://tooldex.example", "http://u@H.example:80/a?b#c", "ftp://x.example/a", "", None]:
        resolve = html_tree.url_resolver(base)
        assert [resolve(ref) for ref in refs] == [resolve_url(base, ref) for ref in refs]


def test_tags_read_alike_however_they_are_written():
    plain = '<div class="a" id="b&amp;c"><script type="x">1<2</script><p title="">t</p><br></div>'
    odd = "<DIV class='a'  id=b&amp;c ><SCRIPT type=x>1<2</SCRIPT ><P title=''>t</P ><BR></DIV >"
    assert html_tree.parse_page(plain, None) == html_tree.parse_page(odd, None)
