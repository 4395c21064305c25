"""Near-duplicate embeddings by spherical-cap filters.

A filter is a direction; it catches the vectors in the cap around it.  The
directions form a random product code: the (randomly rotated) space is halved,
each half has its own random unit codewords, and every pair of codewords is a
filter.  The filters that a vector exceeds are listed by decoding: only first
codewords that some second one can lift over the threshold are extended.
The more vectors there are, the narrower the caps and the more often a code
separates two similar vectors, so codes are added until few pairs are missed
by all of them.
Vectors that share a filter are compared exactly, in double precision.
Equal vectors are folded into one with a count first, so a large group of
copies costs no comparisons.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lorekeep.llm.components import components
from lorekeep.session import run_folder
from lorekeep.sources.store import write_table

SIMILAR = 0.95
# Share of the pairs at cosine SIMILAR, with no other vector near, that share a filter.
WANTED_RECALL = 0.999
# Mean number of filters of one code a vector exceeds, and of vectors a filter catches.
# Several codes of few filters miss less than one code of as many filters in all.
FILTERS_PER_VECTOR = 3
VECTORS_PER_FILTER = 200
LEAST_CODEWORDS = 48
# A filter's vectors are compared in squares of this many rows a side.
SIDE = 2000

_SIDE_SCHEMA = "node struct<no_id: boolean, vec_id: long, hash: long>"


def similar_pairs(n: int, width: int, random: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """``n`` random pairs of unit vectors at cosine ``SIMILAR``, as two arrays."""
    one, other = (v / np.linalg.norm(v, axis=1, keepdims=True) for v in random.normal(size=(2, n, width)))
    across = other - (one * other).sum(axis=1, keepdims=True) * one
    across /= np.maximum(np.linalg.norm(across, axis=1, keepdims=True), 1e-12)
    return one, SIMILAR * one + (1 - SIMILAR**2) ** 0.5 * across


class ProductCode:
    """One random product code for ``n`` vectors of ``width`` components."""

    def __init__(self, n: int, width: int, seed: int):
        random = np.random.default_rng([seed, width])
        self.codewords = max(LEAST_CODEWORDS, int(np.ceil((n * FILTERS_PER_VECTOR / VECTORS_PER_FILTER) ** 0.5)))
        self.rotation = np.linalg.qr(random.normal(size=(width, width)))[0]
        self.halves = (slice(0, (width + 1) // 2), slice((width + 1) // 2, width))
        self.codes = []
        for half in self.halves:
            code = random.normal(size=(self.codewords, half.stop - half.start))
            self.codes.append(code / np.maximum(np.linalg.norm(code, axis=1, keepdims=True), 1e-12))
        # The threshold that random directions exceed often enough.
        probe = random.normal(size=(2000, width))
        first, second = self._products(probe / np.linalg.norm(probe, axis=1, keepdims=True))
        sums = (first[:, :, None] + second[:, None, :]).ravel() if self.codewords <= 64 else (
            first[:, random.integers(0, self.codewords, 2000)] + second[:, random.integers(0, self.codewords, 2000)]
        ).ravel()
        self.threshold = np.quantile(sums, 1 - FILTERS_PER_VECTOR / self.codewords**2)
        pairs = zip(*map(self.decode, similar_pairs(2000, width, random)))
        self.missed = np.mean([not np.intersect1d(a, b, assume_unique=True).size for a, b in pairs])

    def _products(self, unit: np.ndarray) -> list[np.ndarray]:
        turned = unit @ self.rotation
        return [turned[:, half] @ code.T for half, code in zip(self.halves, self.codes)]

    def decode(self, unit: np.ndarray) -> list[np.ndarray]:
        """The numbers of all filters each unit vector exceeds, rising; its best filter always."""
        first, second = self._products(unit)
        best = second.max(axis=1)
        # The best pair is kept even where it falls short of the threshold.
        threshold = np.minimum(self.threshold, first.max(axis=1) + best)
        row, i = np.nonzero(first + best[:, None] >= threshold[:, None])
        at, j = np.nonzero(first[row, i][:, None] + second[row] >= threshold[row][:, None])
        return np.split(i[at] * self.codewords + j, np.searchsorted(row[at], np.arange(1, len(unit))))


class Filters:
    """As many independent product codes as the wanted recall takes."""

    def __init__(self, n: int, width: int, seed: int = 11):
        self.codes, missed = [], 1.0
        while missed > 1 - WANTED_RECALL:
            self.codes.append(ProductCode(n, width, seed + len(self.codes)))
            missed *= self.codes[-1].missed

    def decode(self, unit: np.ndarray) -> list[np.ndarray]:
        """The numbers of each unit vector's filters in all codes, rising."""
        found = [[f + k * code.codewords**2 for f in code.decode(unit)] for k, code in enumerate(self.codes)]
        return [np.concatenate(own) for own in zip(*found)]


@functools.lru_cache(maxsize=8)
def filters_for(n: int, width: int) -> Filters:
    """The filters, made once per Python worker."""
    return Filters(n, width)


def _usable(column: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """Rows whose vector has a direction, and their unit vectors in double precision."""
    rows, units = [], []
    for i, value in enumerate(column):
        if value.is_valid and not value.values.null_count:
            vector = value.values.to_numpy(zero_copy_only=False).astype(np.float64)
            largest = np.abs(vector).max(initial=0)
            if np.isfinite(largest) and largest > 0:
                vector = vector / largest
                rows.append(i)
                units.append(vector / np.linalg.norm(vector))
    return np.array(rows, np.int64), units


def caught(vectors: DataFrame, n: int) -> DataFrame:
    """(node, copies, same, width, filters, unit) of every (node, copies, same, embedding) that has a direction."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, units = _usable(batch.column(3))
            filters: list = [None] * len(rows)
            widths = np.array([len(u) for u in units])
            for width in np.unique(widths):
                code = filters_for(n, int(width))
                for at in np.array_split(own := np.flatnonzero(widths == width), -(-len(own) // 1000)):
                    for k, found in zip(at, code.decode(np.stack([units[k] for k in at]))):
                        filters[k] = found
            yield pa.RecordBatch.from_arrays(
                [
                    *[batch.column(k).take(pa.array(rows)) for k in range(3)],
                    pa.array(widths, pa.int32()), pa.array(filters, pa.list_(pa.int64())), pa.array([u.tobytes() for u in units], pa.binary()),
                ],
                names=["node", "copies", "same", "width", "filters", "unit"],
            )

    return vectors.mapInArrow(run, f"{_SIDE_SCHEMA}, copies long, same struct<hash1: long, hash2: long>, width int, filters array<long>, unit binary")


def _compare(group: pa.Table) -> pa.Table:
    """Links found in one square of one filter: per vector its new links, copies counted, and the least of its kin here.

    A pair that meets in several filters counts in the first only.
    """
    units = np.stack([np.frombuffer(u.as_buffer()) for u in group["unit"]])
    side = group["side"].to_numpy()
    linked = units @ units.T >= SIMILAR
    np.fill_diagonal(linked, False)
    if group["i"][0].as_py() != group["j"][0].as_py():
        linked &= side[:, None] != side[None, :]
    own = np.flatnonzero(linked.any(axis=1))
    linked = linked[np.ix_(own, own)]
    group = group.take(pa.array(own))
    here = group["filter"][0].as_py() if len(own) else 0
    lists = [np.array(f, np.int64) for f in group["filters"].to_pylist()]
    lists = [f[f < here] for f in lists]
    earlier = np.unique(np.concatenate(lists)) if lists else np.zeros(0)
    holds = np.zeros((len(own), len(earlier)), np.float32)
    for row, f in zip(holds, lists):
        row[np.searchsorted(earlier, f)] = 1
    new = linked & (holds @ holds.T == 0)
    kin = np.arange(len(own))
    while len(own):
        least = np.minimum(kin, np.where(linked, kin[None, :], len(own)).min(axis=1))
        if (least == kin).all():
            break
        kin = least
    nodes = group["node"].combine_chunks()
    return pa.table({"node": nodes, "links": pa.array(new @ group["copies"].to_numpy(), pa.int64()), "kin": nodes.take(pa.array(kin))})


def similar_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for each row of ``vectors`` (vec_id, embedding).

    Vectors are linked at a cosine of 0.95 or more.  Vectors that are null,
    all zero, or hold a null or non-finite component link with nothing, and
    neither do vectors of different lengths.  Rows equal in id and vector are
    one vector.  A null id names a component only if nothing else does.
    """
    spark = vectors.sparkSession
    # Hashes pass over null components, so the length counts as well.
    same = F.struct(*[F.xxhash64(F.lit(seed), F.size("embedding"), "embedding").alias(f"hash{seed}") for seed in (1, 2)])
    member = F.struct(F.col("vec_id").isNull().alias("no_id"), F.col("vec_id").cast("long").alias("vec_id"), F.col("same.hash1").alias("hash"))
    rows = vectors.select("vec_id", same.alias("same"), "embedding").withColumn("member", member)
    # Equal vectors are known by their least member.
    members = rows.select("same", "member").distinct().groupBy("same").agg(F.min("member").alias("node"), F.count("*").alias("copies"))
    distinct = rows.groupBy("same").agg(F.first("embedding").alias("embedding")).join(members, "same")
    found = write_table(caught(distinct.select("node", "copies", "same", "embedding"), vectors.count()), run_folder(spark, "vector-filters"))
    posted = found.select("width", F.explode("filters").alias("filter"), "node", "filters", "unit", "copies")
    sides = (
        posted.groupBy("width", "filter").agg(F.count("*").alias("n")).where("n > 1")
        .select("width", "filter", F.ceil(F.col("n") / SIDE).alias("sides"))
    )
    squares = (
        posted.join(sides, ["width", "filter"])
        .withColumn("side", F.pmod(F.xxhash64("node"), F.col("sides")))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("sides") - 1)))
        .withColumns({"i": F.least("side", "other"), "j": F.greatest("side", "other")})
        .select("width", "filter", "i", "j", "side", "node", "filters", "unit", "copies")
    )
    links = write_table(
        squares.groupBy("width", "filter", "i", "j").applyInArrow(_compare, f"{_SIDE_SCHEMA}, links long, {_SIDE_SCHEMA.replace('node', 'kin', 1)}"),
        run_folder(spark, "vector-links"),
    )
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    groups = components(links.select(F.col("node").alias("a"), F.col("kin").alias("b")))
    linked = (
        found.select("node", "copies", "same").join(counts, "node", "left").join(groups, "node", "left")
        .select(
            "same", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
            F.coalesce("component", "node")["vec_id"].alias("least"),
        )
    )
    component = F.coalesce("least", "vec_id")
    return (
        rows.select("vec_id", "same").join(linked, "same", "left")
        .select(
            "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
            F.col("vec_id").eqNullSafe(component).alias("kept"),
        )
    )
