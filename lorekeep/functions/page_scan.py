"""One structural pass over stored HTML pages, run inside Spark tasks.

``scan_pages`` adds a ``scan`` struct column computed by ``mapInArrow``: each
Arrow batch of ``(url, html)`` rows is parsed with :mod:`html_tree` and the
answers every extraction job needs are emitted together, so a page is parsed
once per job however many fields it feeds.  All field rules (regular
expressions, slugs, URL resolution, filtering) run afterwards as native Spark
expressions over these columns.

Fields of ``scan``:

``title``         inner HTML of the first ``h1`` (null without one)
``blocks``        inner HTML of ``.article-content > p``, or, if there are none,
                  of ``.article-content div:first-child > div > p`` followed by
                  ``.article-content > div > p``
``child_links``   one entry per ``li`` matched by ``.ogn-childpages ul > li``:
                  its position and the decoded ``href`` of its first
                  descendant anchor (null when that anchor has none; an li
                  without an anchor gives no entry but keeps its position)
``anchors``       every ``a`` element in document order: decoded ``href``
                  (null if absent), raw ``class`` attribute (null if absent),
                  and whether its parent is ``li class="page new parent"``
``is_hub``        a ``b`` element has a direct text node exactly ``Subpages``
``title_text``    first direct text node of any ``p class="title"``
``level_text``    first direct text node of a parent of ``span class="level"``
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from lorekeep.functions.batches import pieces
from lorekeep.functions.html_tree import Element, inner_html, text_at, walk

CHILD_LINK = T.StructType([T.StructField("pos", T.IntegerType()), T.StructField("href", T.StringType())])
ANCHOR = T.StructType(
    [
        T.StructField("href", T.StringType()),
        T.StructField("cls", T.StringType()),
        T.StructField("hub_link", T.BooleanType()),
    ]
)
SCAN = T.StructType(
    [
        T.StructField("title", T.StringType()),
        T.StructField("blocks", T.ArrayType(T.StringType())),
        T.StructField("child_links", T.ArrayType(CHILD_LINK)),
        T.StructField("anchors", T.ArrayType(ANCHOR)),
        T.StructField("is_hub", T.BooleanType()),
        T.StructField("title_text", T.StringType()),
        T.StructField("level_text", T.StringType()),
    ]
)

_ARROW_SCAN = pa.struct(
    [
        ("title", pa.string()),
        ("blocks", pa.list_(pa.string())),
        ("child_links", pa.list_(pa.struct([("pos", pa.int32()), ("href", pa.string())]))),
        ("anchors", pa.list_(pa.struct([("href", pa.string()), ("cls", pa.string()), ("hub_link", pa.bool_())]))),
        ("is_hub", pa.bool_()),
        ("title_text", pa.string()),
        ("level_text", pa.string()),
    ]
)


def _in_first_div(div: Element) -> bool:
    """True for a ``div`` that is the first child of its parent, somewhere inside the article."""
    return div.tag == "div" and div.is_first and div.has_ancestor_class("article-content")


def scan_html(html: str | None) -> dict | None:
    """Parse one page and return the ``scan`` fields (None for null html).

    Only what the answer needs is held, never the page's tree.
    """
    if html is None:
        return None
    h1 = title_text = None
    direct, first, second = [], [], []  # paragraphs, by their place in the article
    anchors, child_links = [], []
    n_children, unlinked = 0, []  # child-page items so far, and those that no anchor followed yet
    level_parents = []
    is_hub = False
    for el, text in walk(html):
        tag, parent = el.tag, el.parent
        if text is not None:
            if tag == "b":
                is_hub = is_hub or text_at(html, text) == "Subpages"
            elif tag == "p" and title_text is None and el.get("class") == "title":
                title_text = text_at(html, text)
        elif tag == "a":
            href = el.get("href")
            hub_link = parent.tag == "li" and parent.get("class") == "page new parent"
            anchors.append({"href": href, "cls": el.get("class"), "hub_link": hub_link})
            # An item still open is an ancestor, so this is its first anchor.
            child_links += [{"pos": pos, "href": href} for pos, li in unlinked if li.content_end is None]
            unlinked = []
        elif tag == "p":
            outer = parent.parent
            if "article-content" in parent.classes():
                direct.append(el)
            elif parent.tag == "div":
                if _in_first_div(outer):
                    first.append(el)
                if "article-content" in outer.classes():
                    second.append(el)
        elif tag == "li":
            if parent.tag == "ul" and parent.has_ancestor_class("ogn-childpages"):
                unlinked.append((n_children, el))
                n_children += 1
        elif tag == "h1":
            h1 = h1 or el
        elif tag == "span" and el.get("class") == "level" and parent.tag != "#root":
            level_parents.append(parent)
    level_text = min((p.text for p in level_parents if p.text), default=None)
    return {
        "title": None if h1 is None else inner_html(html, h1),
        "blocks": [inner_html(html, p) for p in direct or first + second],
        "child_links": child_links,
        "anchors": anchors,
        "is_hub": is_hub,
        "title_text": title_text,
        "level_text": None if level_text is None else text_at(html, level_text),
    }


def _scan_batches(html_at: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # What a scan returns takes several times the memory of its text, so a task holds few at once.
        for batch in pieces(batches, html_at):
            scans = pa.array([scan_html(h.as_py()) for h in batch.column(html_at)], type=_ARROW_SCAN)
            cols = [batch.column(i) for i in range(batch.num_columns) if i != html_at]
            names = [f.name for i, f in enumerate(batch.schema) if i != html_at]
            yield pa.RecordBatch.from_arrays(cols + [scans], names=names + ["scan"])

    return run


def scan_pages(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Replace ``html_col`` with the parsed ``scan`` struct, row for row.

    Select only the columns you need before calling: ``mapInArrow`` is opaque
    to column pruning, so every input column is shipped to Python.
    """
    out_fields = [f for f in pages.schema.fields if f.name != html_col]
    schema = T.StructType(out_fields + [T.StructField("scan", SCAN)])
    return pages.mapInArrow(_scan_batches(pages.columns.index(html_col)), schema)
