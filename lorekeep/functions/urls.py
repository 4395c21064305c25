"""URL expressions: resolving hrefs against the page they appear on."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCHEME = r"^[a-zA-Z][a-zA-Z0-9+.\-]*:"
_ORIGIN = r"^([a-zA-Z][a-zA-Z0-9+.\-]*://[^/?#]*)"


def origin(url: Column) -> Column:
    """``scheme://host[:port]`` of an absolute URL ('' when it has none)."""
    return F.regexp_extract(url, _ORIGIN, 1)


def url_path(url: Column) -> Column:
    """The path of an absolute URL, without query or fragment."""
    return F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.\-]*://[^/?#]*([^?#]*)", 1)


def strip_fragment(url: Column) -> Column:
    return F.regexp_replace(url, "#.*$", "")


def _without_dots(url: Column) -> Column:
    """``url`` with ``.`` and ``..`` path segments applied; ``..`` at the top has no effect."""
    path = url_path(url)
    before = F.length(origin(url))
    segments = F.slice(F.split(path, "/", -1), 2, 1_000_000)
    walk = lambda seen, s: (
        F.when(s == "..", F.slice(seen, 1, F.greatest(F.size(seen) - 1, F.lit(0)))).when(s == ".", seen).otherwise(F.array_append(seen, s))
    )
    kept = F.aggregate(segments, F.array().cast("array<string>"), walk)
    # A path that ends in a dot segment names a folder.
    ended = F.when(F.element_at(segments, -1).isin(".", ".."), F.array_append(kept, F.lit(""))).otherwise(kept)
    clean = F.concat(origin(url), F.lit("/"), F.array_join(ended, "/"), F.substr(url, before + F.length(path) + 1))
    return F.when(path.rlike(r"/\.\.?(/|$)"), clean).otherwise(url)


def resolve(href: Column, base: Column) -> Column:
    """Resolve ``href`` against the absolute ``base`` URL, as a browser does.

    Covers absolute, scheme-relative (``//host/x``), root-relative (``/x``),
    query-only, fragment-only and document-relative references.  Leading and
    trailing spaces and control characters are stripped first, and dot segments
    (``./``, ``../``) are collapsed.
    """
    h = F.regexp_replace(href, r"^[\x00-\x20]+|[\x00-\x20]+$", "")
    scheme = F.regexp_extract(base, r"^([a-zA-Z][a-zA-Z0-9+.\-]*):", 1)
    no_frag = strip_fragment(base)
    no_query = F.regexp_replace(base, r"[?#].*$", "")
    base_dir = F.regexp_extract(no_query, r"^(.*/)", 1)
    return _without_dots(
        F.when(h.isNull(), None)
        .when(h.rlike(_SCHEME), h)
        .when(h.startswith("//"), F.concat(scheme, F.lit(":"), h))
        .when(h.startswith("/"), F.concat(origin(base), h))
        .when(h == "", no_frag)
        .when(h.startswith("#"), F.concat(no_frag, h))
        .when(h.startswith("?"), F.concat(no_query, h))
        .otherwise(F.concat(base_dir, h))
    )
