"""Turn one captured HTML page into a flat, document-ordered element list.

This is the only per-row Python in the pipeline. It records structure and nothing else:
which element encloses which, sibling links, attributes and where each element's text
lies inside the page text. Selection, matching and aggregation are Spark expressions over
the result (see ``dirlens.functions.elements``).

The page text is every text node of the document concatenated in document order with no
separator, kept as UTF-8 bytes. Because an element's descendants are contiguous in document
order, its text content is the byte slice ``text[ts:te]``. Byte offsets make that slice
constant-time to locate on the JVM, where a character offset into UTF-8 text would need a
scan from the start of the page for every element. Script and style text count, comments
do not.

Browser behaviour reproduced on top of the standard library tokenizer:
  * CR and CRLF are read as LF before parsing;
  * ``script``, ``style``, ``noscript``, ``xmp``, ``iframe``, ``noembed`` and ``noframes``
    content is raw text, ``title`` and ``textarea`` content is text with references
    decoded, and ``template`` content is skipped;
  * void elements never take children, and ``<div/>`` does not close itself;
  * ``</p>``, ``</li>``, ``</dt>``, ``</dd>`` and friends are implied where a browser implies them;
  * a page without a ``body`` tag gets one where its content starts;
  * a stray ``</p>`` makes an empty ``p``; other unmatched end tags are ignored;
  * ``</body>`` and ``</html>`` do not close anything, so trailing text stays in the body;
  * the first of two same-named attributes wins and a valueless attribute is ``""``;
  * tags and comments that the page's end cuts off are dropped, cut-off raw text is kept;
  * nested anchors stay nested as written (no adoption-agency reparenting).
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable
from html import unescape
from html.parser import HTMLParser
from urllib.parse import quote, urljoin, urlsplit, urlunsplit

VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr keygen".split()
)
# Start tags that close an open <p> (HTML "close a p element in button scope").
CLOSES_P = frozenset(
    (
        "address article aside blockquote center details dialog dir div dl fieldset figcaption "
        "figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr main menu nav ol p pre section "
        "summary table ul li dd dt listing plaintext search"
    ).split()
)
BUTTON_SCOPE = frozenset("applet caption html table td th marquee object template button".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that stop the search for an open <li>, <dd> or <dt> to close.
STOPS_LIST_ITEM = frozenset(
    (
        "applet area article aside base basefont bgsound blockquote body br button caption "
        "center col colgroup dd details dir dl dt embed fieldset figcaption figure footer form "
        "frame frameset h1 h2 h3 h4 h5 h6 head header hgroup hr html iframe img input keygen li link "
        "listing main marquee menu meta nav noembed noframes noscript object ol param plaintext pre "
        "script search section select source style summary table tbody td template textarea tfoot th "
        "thead title tr track ul wbr xmp"
    ).split()
)
TABLE_CELLS = frozenset(("td", "th"))
URL_ATTRS = ("href", "src")
SPECIAL_SCHEMES = frozenset(("http", "https", "ws", "wss", "ftp", "file"))
DEFAULT_PORTS = {"http": "80", "https": "443", "ws": "80", "wss": "443", "ftp": "21"}

# Characters a browser keeps as they are in each URL part (others are percent-encoded).
_PATH_SAFE = "!$&'()*+,-./:;=@[]\\^_|~%"
_QUERY_SAFE = "!$&()*+,-./:;=?@[]\\^_`{|}~%'"
_FRAGMENT_SAFE = "!#$&'()*+,-./:;=?@[]\\^_{|}~%"


# URLs that need no resolving but for their origin: clean path segments that don't start with a dot, and a clean query.
_PLAIN_PATH = r"/(?:[A-Za-z0-9_~\-][A-Za-z0-9_~\-.]*/)*(?:[A-Za-z0-9_~\-][A-Za-z0-9_~\-.]*)?(?:\?[A-Za-z0-9_~\-.=&]+)?"
PLAIN_PATH = re.compile(_PLAIN_PATH)
PLAIN_URL = re.compile(r"https?://[a-z0-9.\-]+" + _PLAIN_PATH)


def normalize_newlines(html: str) -> str:
    return html.replace("\r\n", "\n").replace("\r", "\n")


def resolve_url(base: str | None, ref: str | None) -> str | None:
    """Resolve ``ref`` against ``base`` close to how a browser's ``.href`` does."""
    if ref is None:
        return None
    ref = ref.strip(" \t\n\f\r\x00").replace("\t", "").replace("\n", "").replace("\r", "")
    try:
        joined = urljoin(base or "", ref)
        parts = urlsplit(joined)
    except ValueError:
        return ref
    scheme = parts.scheme.lower()
    if scheme not in SPECIAL_SCHEMES:
        return joined
    netloc = parts.netloc
    if "@" in netloc:
        userinfo, _, hostport = netloc.rpartition("@")
        userinfo += "@"
    else:
        userinfo, hostport = "", netloc
    host, sep, port = hostport.rpartition(":") if hostport.count(":") == 1 else (hostport, "", "")
    if not sep:
        host, port = hostport, ""
    host = host.lower()
    if port and DEFAULT_PORTS.get(scheme) == port:
        port = ""
    netloc = userinfo + host + (":" + port if port else "")
    path = quote(parts.path, safe=_PATH_SAFE) or "/"
    query = quote(parts.query, safe=_QUERY_SAFE)
    fragment = quote(parts.fragment, safe=_FRAGMENT_SAFE)
    out = urlunsplit((scheme, netloc, path, query, fragment))
    if joined.endswith("?") and not query:
        out += "?"
    if joined.endswith("#") and not fragment:
        out += "#"
    return out


def url_resolver(base: str | None) -> Callable[[str], str | None]:
    """``resolve_url`` against one base, which takes most links of a page without resolving them anew."""
    root = resolve_url(base, "/") if base and PLAIN_URL.fullmatch(base) else None

    def resolve(ref: str) -> str | None:
        if root and PLAIN_PATH.fullmatch(ref):
            return root + ref[1:]
        return ref if PLAIN_URL.fullmatch(ref) else resolve_url(base, ref)

    return resolve


# Elements whose content a browser reads as text: raw text (no markup, no references) and
# escapable raw text (references decoded, no markup).
RAW_TEXT = ("script", "style", "noscript", "xmp", "iframe", "noembed", "noframes")
ESCAPABLE_RAW_TEXT = ("title", "textarea")


# Elements that a browser leaves outside the body when the page hasn't started one.
BEFORE_BODY = frozenset(
    "html head base basefont bgsound link meta title noscript noframes style script template frameset frame".split()
)

COMMENT_END = re.compile("--!?>")

# Tags as most pages write them: lower case, each attribute with a value in double quotes.
PLAIN_START_TAG = re.compile(r'<([a-z][a-z0-9]*)((?: [a-z][a-z0-9\-]*="[^"]*")*)>')
PLAIN_ATTRIBUTE = re.compile(r' ([a-z][a-z0-9\-]*)="([^"]*)"')
PLAIN_END_TAG = re.compile(r"</([a-z][a-z0-9]*)>")

# Decimal character references too long for Python to read as a number.
LONG_REFERENCE = re.compile(r"&#[0-9]{1000,}")


def _short_reference(match: re.Match) -> str:
    """The same character in few digits; a number beyond all characters stands for U+FFFD, as in a browser."""
    digits = match[0][2:].lstrip("0") or "0"
    return f"&#{digits}" if len(digits) < 10 else "&#65533"


class _Builder(HTMLParser):
    CDATA_CONTENT_ELEMENTS = RAW_TEXT + ESCAPABLE_RAW_TEXT

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.elements: list[list] = []  # [node_id, end_id, parent_id, prev_id, next_id, depth, tag, attrs, ts, te]
        self.stack: list[int] = []
        # Where in the stack each tag is open, and where elements that stop the search for a list
        # item are, so that no lookup walks through all open elements.
        self.open_at: defaultdict[str, list[int]] = defaultdict(list)
        self.stops_at: list[int] = []
        self.last_child: dict[int, int] = {}  # parent node_id (-1 for the document) -> last child
        self.chunks: list[bytes] = []
        self._text_len = 0  # bytes of UTF-8 page text so far
        self.template_depth = 0
        self.has_body = False

    # -- tree construction -------------------------------------------------
    def _open(self, tag: str, attrs: list[tuple[str, str | None]], void: bool) -> None:
        parent = self.stack[-1] if self.stack else -1
        node_id = len(self.elements)
        prev = self.last_child.get(parent, -1)
        if prev >= 0:
            self.elements[prev][4] = node_id
        self.last_child[parent] = node_id
        seen: dict[str, str] = {}
        for name, value in attrs:
            if name not in seen:
                seen[name] = "" if value is None else value
        self.elements.append(
            [node_id, node_id, parent, prev, -1, len(self.stack), tag, seen, self._text_len, self._text_len]
        )
        if not void:
            self.open_at[tag].append(len(self.stack))
            if tag in STOPS_LIST_ITEM:
                self.stops_at.append(len(self.stack))
            self.stack.append(node_id)

    def _close_top(self) -> None:
        node_id = self.stack.pop()
        el = self.elements[node_id]
        self.open_at[el[6]].pop()
        if el[6] in STOPS_LIST_ITEM:
            self.stops_at.pop()
        el[1] = len(self.elements) - 1
        el[9] = self._text_len

    def _pop_through(self, index: int) -> None:
        while len(self.stack) > index:
            self._close_top()

    def _last_open(self, tag: str) -> int:
        places = self.open_at.get(tag)
        return places[-1] if places else -1

    def _find_open(self, tag: str, boundary: frozenset[str] = frozenset()) -> int:
        """Where in the stack the innermost ``tag`` is open; -1 if it isn't, or lies outside a ``boundary`` element."""
        at = self._last_open(tag)
        return -1 if at < 0 or any(self._last_open(b) > at for b in boundary) else at

    def _close_p(self) -> None:
        i = self._find_open("p", BUTTON_SCOPE)
        if i >= 0:
            self._pop_through(i)

    def _close_list_item(self, names: tuple[str, ...]) -> None:
        at = max(map(self._last_open, names))
        if at >= 0 and at == self.stops_at[-1]:
            self._pop_through(at)

    def _start_body(self, attrs: list[tuple[str, str | None]]) -> None:
        i = self._find_open("head")
        if i >= 0:
            self._pop_through(i)
        self._open("body", attrs, False)
        self.has_body = True

    # -- markup that the library's tokenizer reads unlike a browser ----------
    # The whole page is fed at once, so markup without an end is cut off by the page's end.
    def parse_comment(self, i, report=1):
        if self.rawdata.startswith((">", "->"), i + 4):
            return self.rawdata.index(">", i + 4) + 1
        end = COMMENT_END.search(self.rawdata, i + 4)
        return end.end() if end else len(self.rawdata)

    def parse_html_declaration(self, i):
        """Doctypes and unknown declarations, which are comments up to the next ``>``."""
        return self.rawdata.find(">", i) + 1 or len(self.rawdata)

    parse_pi = parse_html_declaration

    def updatepos(self, i, j):
        """Line numbers aren't kept, as nothing reads them."""
        return j

    def parse_starttag(self, i):
        plain = PLAIN_START_TAG.match(self.rawdata, i)
        if plain:
            tag, attrs = plain.groups()
            pairs = PLAIN_ATTRIBUTE.findall(attrs) if attrs else []
            self.handle_starttag(tag, [(name, unescape(value)) for name, value in pairs] if "&" in attrs else pairs)
            if tag in self.CDATA_CONTENT_ELEMENTS:
                self.set_cdata_mode(tag)
            return plain.end()
        end = super().parse_starttag(i)
        return end if end >= 0 else len(self.rawdata)

    def parse_endtag(self, i):
        plain = None if self.cdata_elem else PLAIN_END_TAG.match(self.rawdata, i)
        if plain:
            self.handle_endtag(plain[1])
            return plain.end()
        end = super().parse_endtag(i)
        return end if end >= 0 or self.cdata_elem or i + 2 == len(self.rawdata) else len(self.rawdata)

    # -- tokenizer callbacks -----------------------------------------------
    def handle_starttag(self, tag, attrs):
        if self.template_depth:
            if tag == "template":
                self.template_depth += 1
            return
        if tag in ("html", "body", "head") and self._find_open(tag) >= 0:
            return
        if tag == "body":
            self._start_body(attrs)
            return
        if not self.has_body and tag not in BEFORE_BODY:
            self._start_body([])
        if tag == "li":
            self._close_list_item(("li",))
        elif tag in ("dd", "dt"):
            self._close_list_item(("dd", "dt"))
        elif tag in TABLE_CELLS:
            i = max(self._find_open("td", frozenset(("table", "tr"))), self._find_open("th", frozenset(("table", "tr"))))
            if i >= 0:
                self._pop_through(i)
        elif tag == "tr":
            i = self._find_open("tr", frozenset(("table",)))
            if i >= 0:
                self._pop_through(i)
        elif tag == "option":
            if self.stack and self.elements[self.stack[-1]][6] == "option":
                self._close_top()
        if tag in CLOSES_P:
            self._close_p()
        if tag in HEADINGS and self.stack and self.elements[self.stack[-1]][6] in HEADINGS:
            self._close_top()
        self._open(tag, attrs, tag in VOID)
        if tag == "template":
            self.template_depth = 1

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if self.template_depth:
            if tag == "template":
                self.template_depth -= 1
                if self.template_depth == 0:
                    i = self._find_open("template")
                    if i >= 0:
                        self._pop_through(i)
            return
        if tag in ("body", "html") or tag in VOID:
            return
        if tag == "p" and self._find_open("p", BUTTON_SCOPE) < 0:
            self._open("p", [], True)
            return
        i = self._find_open(tag)
        if i >= 0:
            self._pop_through(i)

    def handle_data(self, data):
        if self.template_depth or not data:
            return
        if self.cdata_elem in ESCAPABLE_RAW_TEXT:
            data = unescape(data)
        if not self.has_body and data.strip(" \t\n\f") and (
            not self.stack or self.elements[self.stack[-1]][6] in ("html", "head")
        ):
            self._start_body([])
        # A character reference can decode to a lone surrogate, which UTF-8 cannot hold.
        chunk = data.encode("utf-8", "replace")
        self.chunks.append(chunk)
        self._text_len += len(chunk)

    def finish(self) -> tuple[bytes, list[list]]:
        self.close()
        if self.cdata_elem and self.rawdata:  # raw text that the page's end cuts off
            self.handle_data(self.rawdata)
        if self.elements and not self.has_body:
            for i, node_id in enumerate(self.stack):
                if self.elements[node_id][6] != "html":
                    self._pop_through(i)
                    break
            self._start_body([])
        self._pop_through(0)
        return b"".join(self.chunks), self.elements


class _StartTags(_Builder):
    """Reads a page's markup like the tree builder, but only notes which tags with which classes start."""

    def __init__(self) -> None:
        super().__init__()
        self.patterns: set[str] = set()

    def handle_starttag(self, tag, attrs):
        if not self.template_depth:
            classes = next((value for name, value in attrs if name == "class"), None) or ""
            self.patterns.add(".".join([tag, *sorted(set(re.split("[ \t\n\f]+", classes)) - {""})]))
        if tag == "template":
            self.template_depth += 1

    def handle_endtag(self, tag):
        if tag == "template" and self.template_depth:
            self.template_depth -= 1

    def handle_data(self, data):
        pass


def start_patterns(html: str) -> list[str]:
    """The distinct start tags of a page, each with its classes in order, as in ``div.card.new``."""
    reader = _StartTags()
    reader.feed(LONG_REFERENCE.sub(_short_reference, normalize_newlines(html)))
    reader.close()
    return sorted(reader.patterns)


RAW_FIELDS = ("node_id", "end_id", "parent_id", "prev_id", "next_id", "depth", "tag", "attrs", "ts", "te")


def parse_raw(html: str | None, url: str | None, final_url: str | None = None):
    """Parse one page into ``(text, raw, abs_urls)`` without building per-element objects.

    ``raw`` holds one list per element with the values of ``RAW_FIELDS`` (``attrs`` is a
    dict, first occurrence first) and ``abs_urls`` the element's resolved URL: its href, or
    else its src, resolved against ``<base href>``, else ``final_url``, else ``url``.
    """
    if html is None:
        return None, [], []
    builder = _Builder()
    builder.feed(LONG_REFERENCE.sub(_short_reference, normalize_newlines(html)))
    text, raw = builder.finish()
    document_url = final_url or url
    base = document_url
    for el in raw:
        if el[6] == "base" and "href" in el[7]:
            base = resolve_url(document_url, el[7]["href"])
            break
    abs_urls, resolve = [], url_resolver(base)
    for el in raw:
        attrs = el[7]
        ref = attrs.get("href")
        if ref is None:
            ref = attrs.get("src")
        abs_urls.append(resolve(ref) if ref is not None else None)
    return text, raw, abs_urls


def parse_page(html: str | None, url: str | None, final_url: str | None = None):
    """Parse one page into ``(text, elements)``; ``text`` is the page text as UTF-8 bytes.

    Each element is a dict with node_id, end_id (last descendant), parent_id, prev_id and
    next_id (element siblings, -1 when absent), depth, tag, attrs, ts/te (byte offsets of
    its text content in ``text``) and abs_url (see ``parse_raw``).
    """
    text, raw, abs_urls = parse_raw(html, url, final_url)
    elements = []
    for values, abs_url in zip(raw, abs_urls):
        el = dict(zip(RAW_FIELDS, values))
        el["attrs"] = list(el["attrs"].items())
        el["abs_url"] = abs_url
        elements.append(el)
    return text, elements
