"""HTML text helpers.

Flat lookups (table cells, the first search hit) are regular expressions on
the JVM, with entities decoded by commons-text's ``unescapeHtml4`` through
``reflect``.  Lookups that depend on DOM position (title pages, review
pages) use the standard library's ``html.parser`` inside ``mapInArrow``:
each Arrow batch of pages is parsed in one Python call and returns raw
strings; typing and defaults stay in column expressions.
"""

from __future__ import annotations

from html.parser import HTMLParser

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelsense.functions.tasks import ship_with_tasks

# Unicode white space at either end of a string (Java regex, Unicode classes).
EDGE_SPACE = r"(?U)^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$"


def unescape(col: Column) -> Column:
    """HTML entities decoded (``&amp;`` to ``&``, ``&nbsp;`` to U+00A0, numeric references)."""
    return F.call_function("reflect", F.lit("org.apache.commons.text.StringEscapeUtils"),
                           F.lit("unescapeHtml4"), F.replace(col, F.lit("&apos;"), F.lit("'")))


def strip_tags(col: Column) -> Column:
    return F.regexp_replace(col, r"<[^>]*>", "")


def text_of(col: Column) -> Column:
    """Text of an HTML fragment: tags removed, entities decoded."""
    return unescape(strip_tags(col))


def trim_unicode(col: Column) -> Column:
    """Leading and trailing Unicode white space removed (``trim`` only removes spaces)."""
    return F.regexp_replace(col, EDGE_SPACE, "")


def td_cells(html: Column) -> Column:
    """Inner HTML of every ``<td>`` cell in document order (``<th>`` cells are not cells)."""
    return F.regexp_extract_all(html, F.lit(r"(?is)<td\b[^>]*>(.*?)</td>"), 1)


def first_result_href(html: Column, cell_class: str = "result_text") -> Column:
    """``href`` of the first ``<a>`` in the first ``<td>`` whose class list has ``cell_class``; null if none."""
    cells = F.regexp_extract_all(html, F.lit(r"(?is)<td\b[^>]*>.*?</td>"), 0)
    class_re = r"(?is)^<td\b[^>]*?\bclass\s*=\s*[\"']([^\"']*)[\"']"
    matching = F.filter(cells, lambda c: F.regexp_extract(c, class_re, 1).rlike(rf"(^|\s){cell_class}(\s|$)"))
    first = F.get(matching, 0)
    a_tag = F.regexp_extract(first, r"(?is)<a\b[^>]*>", 0)
    value = r"(?is)\bhref\s*=\s*(?:\"([^\"]*)\"|'([^']*)')"
    href = F.concat(F.regexp_extract(a_tag, value, 1), F.regexp_extract(a_tag, value, 2))
    has_href = a_tag.rlike(r"(?is)\bhref\s*=")
    return F.when(first.isNotNull() & (a_tag != "") & has_href, unescape(href))


# --- DOM position lookups (Python, per Arrow batch) ------------------------------

VOID_ELEMENTS = frozenset(["area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta",
                           "param", "source", "track", "wbr"])


class Node:
    __slots__ = ("tag", "attrs", "parent", "children", "data", "index")

    def __init__(self, tag, attrs=None, parent=None, data=None):
        self.tag = tag
        self.attrs = attrs or {}
        self.parent = parent
        self.children = []
        self.data = data
        self.index = -1

    def text(self) -> str:
        if self.tag == "#text":
            return self.data
        out = []
        stack = list(reversed(self.children))
        while stack:
            n = stack.pop()
            if n.tag == "#text":
                out.append(n.data)
            else:
                stack.extend(reversed(n.children))
        return "".join(out)


class _TreeBuilder(HTMLParser):
    """Builds a node tree and the list of all nodes in document order."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#root")
        self.stack = [self.root]
        self.order: list[Node] = []

    def _add(self, node: Node) -> None:
        node.parent = self.stack[-1]
        node.parent.children.append(node)
        node.index = len(self.order)
        self.order.append(node)

    def handle_starttag(self, tag, attrs):
        node = Node(tag, dict(attrs))
        self._add(node)
        if tag not in VOID_ELEMENTS:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        self._add(Node(tag, dict(attrs)))

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        siblings = self.stack[-1].children
        if siblings and siblings[-1] is self.order[-1] and siblings[-1].tag == "#text":
            siblings[-1].data += data  # the parser hands over text around a bare "<" in pieces
        else:
            self._add(Node("#text", data=data))


def parse_tree(html: str | None) -> _TreeBuilder:
    builder = _TreeBuilder()
    if html:
        builder.feed(html)
        builder.close()
    return builder


def _spans(tree: _TreeBuilder, **attrs):
    for n in tree.order:
        if n.tag == "span" and all(n.attrs.get(k) == v for k, v in attrs.items()):
            yield n


def title_page_fields(html: str | None) -> dict:
    """Raw strings of a film title page; None where the element is missing."""
    tree = parse_tree(html)
    title = next((n for n in tree.order if n.tag == "title"), None)
    rating = next(_spans(tree, itemprop="ratingValue"), None)
    year = next(_spans(tree, id="titleYear"), None)
    director = next(_spans(tree, itemprop="director"), None)
    return {
        "title_text": title.text() if title is not None else None,
        "genres": [n.text() for n in _spans(tree, itemprop="genre")],
        "rating_text": rating.text() if rating is not None else None,
        "year_text": year.text() if year is not None else None,
        "director_text": director.text() if director is not None else None,
        "actors": [n.text() for n in _spans(tree, itemprop="actors")],
    }


def review_candidates(html: str | None) -> list[dict]:
    """Every ``<h2>`` whose third node after it is an element with an ``alt`` attribute.

    Nodes count in document order from the h2: its text child, white-space
    text between tags and elements each count one.  ``content`` is the text of
    the second sibling node after the h2's parent element.
    """
    tree = parse_tree(html)
    out = []
    for h2 in tree.order:
        if h2.tag != "h2":
            continue
        pos = h2.index + 3
        if pos >= len(tree.order):
            continue
        third = tree.order[pos]
        if third.tag == "#text" or "alt" not in third.attrs or third.attrs["alt"] is None:
            continue
        content = None
        parent = h2.parent
        if parent is not None and parent.parent is not None:
            siblings = parent.parent.children
            at = next(i for i, s in enumerate(siblings) if s is parent)
            if at + 2 < len(siblings):
                content = siblings[at + 2].text()
        out.append({"title": h2.text(), "alt": third.attrs["alt"], "content": content})
    return out


ship_with_tasks(__name__)
