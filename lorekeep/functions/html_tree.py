"""A small HTML tree walk used inside Spark tasks.

Spark's own ``xpath`` needs well-formed XML, and stored web pages are not: they
carry unclosed ``p`` and ``li`` tags, ``<br>`` without a slash and ``script``
text that contains markup.  This module tokenises a page with one regular
expression and names its elements and texts in document order, each with its
ancestors, which answers the structural questions the extraction jobs ask
(parents, classes, document order, raw inner HTML).  No tree is kept: an
element is freed once it is closed, unless the caller holds it, so a listing
page that grows with the site needs little more memory than its text.  The
walk follows the HTML5 rules that matter for those questions:

* void elements never take children;
* a ``p`` is closed by the next block-level start tag, by a ``</p>`` or by the
  end of its parent; a ``li`` is closed by the next ``li`` of the same list;
* a stray ``</p>`` creates an empty paragraph, as a browser does;
* ``script``, ``style``, ``textarea`` and ``title`` content is text, not markup.

Full HTML5 error recovery (adoption agency, foster parenting) is not a goal.
Everything here is plain per-page Python called from an Arrow batch.
"""

from __future__ import annotations

import html as _html
import re
from collections.abc import Iterator

# Elements that never have content.
VOID_TAGS = frozenset(
    "area base br col embed hr img input keygen link meta param source track wbr".split()
)
# Elements whose content is raw text up to the matching end tag.
RAW_TEXT_TAGS = frozenset("script style textarea title xmp iframe noembed noframes".split())
# Start tags that close an open paragraph (HTML5 "close a p element").
P_CLOSERS = frozenset(
    (
        "address article aside blockquote center details dialog dir div dl fieldset "
        "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr main menu nav "
        "ol p pre section summary table ul li dd dt"
    ).split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that bound the search for an open li / dd / dt.
LIST_SCOPE = frozenset("ul ol".split())
SCOPE_BOUNDARY = frozenset("html table td th caption marquee object applet template".split())

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"  # comment
    r"|<![^>]*>"  # doctype and the like
    r"|<\?[^>]*>"  # processing instruction (bogus comment)
    r"|</([A-Za-z][^\s/>]*)[^>]*>"  # end tag
    r"|<([A-Za-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>",  # start tag
    re.S,
)
_ATTR = re.compile(r"([^\s\"'>/=]+)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+))?")
_BR = re.compile(r"<br\s*/?\s*>", re.I)


class Element:
    """One element: tag, attributes, parent and source offsets.

    ``content_end`` is None while the element is open.  ``is_first`` tells
    whether it is its parent's first element child, ``text`` holds the offsets
    of its first direct text node so far.
    """

    __slots__ = ("tag", "attrs", "parent", "content_start", "content_end", "is_first", "has_elements", "text")

    def __init__(self, tag, attrs, parent, content_start):
        self.tag = tag
        self.attrs = attrs
        self.parent = parent
        self.content_start = content_start
        self.content_end = None
        self.is_first = parent is not None and not parent.has_elements
        self.has_elements = False
        self.text = None
        if parent is not None:
            parent.has_elements = True

    def get(self, name):
        return self.attrs.get(name)

    def classes(self):
        value = self.attrs.get("class")
        return value.split() if value else []

    def has_ancestor_class(self, cls):
        p = self.parent
        while p is not None:
            if cls in p.classes():
                return True
            p = p.parent
        return False


def _parse_attrs(raw):
    attrs = {}
    for m in _ATTR.finditer(raw):
        name = m.group(1).lower()
        if name in attrs:
            continue
        value = m.group(2)
        if value is None:
            value = ""
        elif value[:1] in ("'", '"'):
            value = value[1:-1]
        attrs[name] = _html.unescape(value)
    return attrs


def walk(src: str) -> Iterator[tuple[Element, tuple[int, int] | None]]:
    """Elements as they open, ``(element, None)``, and text nodes, ``(parent, (start, end))``, in document order.

    When an element opens, all others still open are its ancestors.
    """
    stack = [Element("#root", {}, None, 0)]
    pos = 0
    n = len(src)

    def close_until(index, at):
        while len(stack) > index:
            stack.pop().content_end = at

    def find_open(tag, boundary):
        for i in range(len(stack) - 1, 0, -1):
            t = stack[i].tag
            if t == tag:
                return i
            if t in boundary:
                return -1
        return -1

    def text_node(el, start, end):
        if el.text is None:
            el.text = (start, end)
        return el, (start, end)

    while pos < n:
        m = _TOKEN.search(src, pos)
        if m is None:
            yield text_node(stack[-1], pos, n)
            break
        if m.start() > pos:
            yield text_node(stack[-1], pos, m.start())
        pos = m.end()
        end_tag, start_tag = m.group(1), m.group(2)
        if start_tag:
            tag = start_tag.lower()
            if tag in P_CLOSERS:
                i = find_open("p", SCOPE_BOUNDARY)
                if i > 0:
                    close_until(i, m.start())
            if tag == "li":
                i = find_open("li", LIST_SCOPE | SCOPE_BOUNDARY)
                if i > 0:
                    close_until(i, m.start())
            elif tag in ("dd", "dt"):
                i = max(find_open("dd", SCOPE_BOUNDARY), find_open("dt", SCOPE_BOUNDARY))
                if i > 0:
                    close_until(i, m.start())
            elif tag in HEADINGS and stack[-1].tag in HEADINGS:
                close_until(len(stack) - 1, m.start())
            elif tag == "a":
                i = find_open("a", SCOPE_BOUNDARY)
                if i > 0:
                    close_until(i, m.start())
            el = Element(tag, _parse_attrs(m.group(3)), stack[-1], m.end())
            yield el, None
            if tag in VOID_TAGS:
                el.content_end = m.end()
                continue
            if tag in RAW_TEXT_TAGS:
                close = re.compile(r"</" + re.escape(tag) + r"[\s/>]", re.I).search(src, pos)
                stop = close.start() if close else n
                if stop > pos:
                    yield text_node(el, pos, stop)
                el.content_end = stop
                if close:
                    gt = src.find(">", close.start())
                    pos = n if gt < 0 else gt + 1
                else:
                    pos = n
                continue
            stack.append(el)
        elif end_tag:
            tag = end_tag.lower()
            if tag == "br":
                el = Element("br", {}, stack[-1], m.start())
                el.content_end = m.start()
                yield el, None
                continue
            i = find_open(tag, frozenset())
            if i > 0:
                close_until(i, m.start())
            elif tag == "p":
                el = Element("p", {}, stack[-1], m.start())
                el.content_end = m.start()
                yield el, None
        # comments, doctypes and processing instructions add nothing
    close_until(1, n)


def inner_html(src: str, el: Element) -> str:
    """The raw content of a closed element."""
    return _BR.sub("<br>", src[el.content_start : el.content_end])


def text_at(src: str, span: tuple[int, int]) -> str:
    """The decoded text node at these offsets."""
    return _html.unescape(src[span[0] : span[1]])
