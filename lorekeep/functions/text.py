"""String expressions shared by the jobs: native Spark Column code, plus one Arrow-batched entity decoder."""

from __future__ import annotations

import html

import pandas as pd

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The white space set of JavaScript's \s and String.prototype.trim, which the
# spell field rules were written against (Java's \s is ASCII only).
JS_SPACE_CHARS = (
    r"\t\n\x{0B}\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}"
)
JS_SPACE = "[" + JS_SPACE_CHARS + "]"

# The white space set of Python's str.strip(), used for creature names.
PY_SPACE_CHARS = (
    r"\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)

# Separators of an edge list line: space, tab, CR, LF, FF, VT.
EDGE_SPACE = r"[ \t\r\n\f\x{0B}]"
EDGE_NONSPACE = r"[^ \t\r\n\f\x{0B}]"


def js_trim(c: Column) -> Column:
    """JavaScript ``trim()``."""
    return F.regexp_replace(c, f"^{JS_SPACE}+|{JS_SPACE}+$", "")


def py_strip(c: Column) -> Column:
    """Python ``str.strip()`` with no argument."""
    return F.regexp_replace(c, f"^[{PY_SPACE_CHARS}]+|[{PY_SPACE_CHARS}]+$", "")


def title_runs(c: Column) -> Column:
    """Upper-case the first letter of each maximal run of letters, lower-case the rest.

    This is Python's ``str.title()`` (``bull's-2nd`` gives ``Bull'S-2Nd``),
    which differs from Spark's ``initcap``.
    """
    runs = F.regexp_extract_all(c, F.lit(r"(\p{L}+|\P{L}+)"), 1)
    cased = F.transform(
        runs,
        lambda r: F.when(
            r.rlike(r"^\p{L}"), F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30)))
        ).otherwise(r),
    )
    return F.when(c.isNull(), None).otherwise(F.array_join(cased, ""))


def slug_name(c: Column) -> Column:
    """Last ``/`` segment, hyphens to spaces, then :func:`title_runs`."""
    return title_runs(F.translate(F.substring_index(c, "/", -1), "-", " "))


def normal_form(c: Column) -> Column:
    """Lower-case, then keep only Unicode letters and digits."""
    return F.regexp_replace(F.lower(c), r"[^\p{L}\p{N}]", "")


def lower_words(c: Column) -> Column:
    """All runs of Unicode letters or digits in order, lower-cased."""
    return F.transform(F.regexp_extract_all(c, F.lit(r"([\p{L}\p{N}]+)"), 1), F.lower)


@F.pandas_udf(T.StringType())
def unescape_html(s: pd.Series) -> pd.Series:
    """Decode HTML character references, as a browser decodes text nodes."""
    return s.map(lambda v: None if v is None else html.unescape(v))
