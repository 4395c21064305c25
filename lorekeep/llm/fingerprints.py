"""Fingerprints of texts: threshold-scaled sketches of their word shingles.

A fingerprint keeps every shingle hash below a fixed fraction of all hash
values, so it grows with its text, and a short text can be found inside a very
long one.  Of a text that has few such hashes it keeps the ``LEAST_KEPT`` least
ones, so short texts are comparable too.  Both rules choose by hash value
alone: the fingerprint of two texts' joint shingles is made from their
fingerprints, without the texts.

Only Column functions are used.  A fingerprint is a string of eight hex digits
per hash, in ascending order; equal texts have equal fingerprints.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lorekeep.llm.words import computed, whole_text, words

SHINGLE_WORDS = 5
SCALE = 8  # one in so many shingle hashes is kept
LEAST_KEPT = 32

_BOUND = 2**32 // SCALE
_DIGITS = 8


def with_fingerprint(docs: DataFrame, text: str = "text", fingerprint: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of each whole text (case ignored; null: empty).

    A text of fewer than five words is one shingle; one without words has an
    empty fingerprint.  Repeated rows, other columns and empty tables pass
    through; a column already named ``fingerprint`` is replaced.
    """
    flat = {c: f"column{k}" for k, c in enumerate(docs.columns)}  # whatever the columns of `docs` are called
    others = [F.col(name).alias(c) for c, name in flat.items() if c != fingerprint]
    shingle = lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(SHINGLE_WORDS)])
    last = F.greatest(F.size("words") - SHINGLE_WORDS, F.lit(0))
    hashes = F.transform(F.sequence(F.lit(0), last), lambda i: F.shiftrightunsigned(shingle(i), 32))
    rows = computed(docs.toDF(*flat.values()), words=words(F.lower(whole_text(flat[text]))))
    rows = computed(rows, hashes=F.when(F.size("words") > 0, F.array_distinct(hashes)).otherwise(F.array().cast("array<bigint>")))
    rows = computed(rows, low=F.filter("hashes", lambda h: h < _BOUND))
    kept = F.when(F.size("low") >= LEAST_KEPT, F.sort_array("low")).otherwise(F.slice(F.sort_array("hashes"), 1, LEAST_KEPT))
    digits = F.transform(kept, lambda h: F.lower(F.lpad(F.hex(h), _DIGITS, "0")))
    return rows.select(*others, F.array_join(digits, "").alias(fingerprint))


def _hashes(fingerprint: str | Column) -> Column:
    return F.regexp_extract_all(fingerprint, F.lit(f".{{{_DIGITS}}}"), F.lit(0))


def _merged(a: Column, b: Column) -> Column:
    bound = f"{_BOUND:0{_DIGITS}x}"
    return F.filter(F.sort_array(F.array_union(a, b)), lambda h, i: (h < bound) | (i < LEAST_KEPT))


def merged(a: str | Column, b: str | Column) -> Column:
    """The fingerprint of the shingles of two texts together."""
    return F.array_join(_merged(_hashes(a), _hashes(b)), "")


def likeness(a: str | Column, b: str | Column) -> Column:
    """Estimated share of two texts' joint shingles that both have, from 0 to 1.

    Exact for two texts that have at most ``LEAST_KEPT`` shingles together; 1
    for two texts without words, 0 if only one has none.
    """
    both = F.array_intersect(_hashes(a), _hashes(b))
    joint = _merged(_hashes(a), _hashes(b))
    return F.coalesce(F.try_divide(F.size(F.array_intersect(joint, both)).cast("double"), F.size(joint)), F.lit(1.0))


def containment(a: str | Column, b: str | Column) -> Column:
    """Estimated share of the shingles of ``a`` that ``b`` has too, however much longer ``b`` is.

    Null if nothing of ``a`` is comparable: ``a`` has no words, or is so short
    that none of its hashes is among those kept of both.
    """
    joint = F.array_intersect(_merged(_hashes(a), _hashes(b)), _hashes(a))
    return F.try_divide(F.size(F.array_intersect(joint, _hashes(b))).cast("double"), F.size(joint))
