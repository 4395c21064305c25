"""Supervised subword embeddings that score how good a document is.

A document is the average of learned vectors of its words, neighbouring word
pairs and character n-grams, each hashed to a bucket; a softmax layer over the
average gives the score.  The vectors are trained by stochastic gradient
descent on a bounded sample of labelled documents.  Since averaging and the
output layer are linear, a bucket's vector enters a score only through its
output value, so scoring carries one number per bucket to the executors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lorekeep.llm.text_bytes import SPACE, Texts, mixed, text_blocks, word_hashes

BUCKET_BITS = 16
GRAMS = (3, 4)
DIMENSIONS = 10
TRAINING_DOCUMENTS = 4000
EPOCHS = 12
RATE = 0.5


def _grams(texts: Texts, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the byte n-grams with no white space inside, and where each starts."""
    data = texts.data
    if len(data) < n:
        return np.zeros(0, np.uint16), np.zeros(0, np.int64)
    blank = SPACE[data]
    code = np.where(blank, np.uint8(0x20), data).astype(np.uint32)
    size = len(data) - n + 1
    value, broken = code[:size].copy(), np.zeros(size, bool)
    for k in range(1, n):
        value = value * np.uint32(0x01000193) ^ code[k : k + size]
        if k < n - 1:
            broken |= blank[k : k + size]
    value = (value ^ (value >> np.uint32(15))) * np.uint32(0x2C1B3C6D + 2 * n)
    ends = texts.starts[1:-1]
    for k in range(1, n):  # nor across two texts
        across = ends - k
        broken[across[(across >= 0) & (across < size)]] = True
    at = np.flatnonzero(~broken)
    return (value[at] >> np.uint32(32 - BUCKET_BITS)).astype(np.uint16), at


def features(texts: Texts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per kind of feature: the buckets, and each text's start among them."""
    shift = np.uint64(64 - BUCKET_BITS)
    hashes, starts = word_hashes(texts)
    yield (hashes >> shift).astype(np.uint16), starts
    # A pair is hashed by difference: all words that follow themselves share a bucket.
    pairs = mixed(hashes[1:] - hashes[:-1] + np.uint64(1))
    inside = np.ones(len(pairs), bool)
    edges = starts[1:-1] - 1
    inside[edges[(edges >= 0) & (edges < len(pairs))]] = False
    at = np.flatnonzero(inside)
    yield (pairs[at] >> shift).astype(np.uint16), np.searchsorted(at, starts)
    for n in GRAMS:
        buckets, at = _grams(texts, n)
        yield buckets, np.searchsorted(at, texts.starts)


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(label, text) to (label, buckets, shares): the distinct buckets and their shares of the average."""
    for batch in batches:
        bags = []
        for texts in text_blocks(batch.column(1)):
            kinds = list(features(texts))
            for i in range(len(texts.starts) - 1):
                own, counts = np.unique(np.concatenate([b[s[i] : s[i + 1]] for b, s in kinds]), return_counts=True)
                bags.append((own.tobytes(), (counts / max(1, counts.sum())).astype("<f4").tobytes()))
        columns = [batch.column(0), *(pa.array([b[k] for b in bags], pa.binary()) for k in (0, 1))]
        yield pa.RecordBatch.from_arrays(columns, names=["label", "buckets", "shares"])


def fit(bags: list[tuple[int, bytes, bytes]], seed: int = 7) -> tuple[np.ndarray, float]:
    """Train on (label, buckets, shares); returns each bucket's output value and the bias."""
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1, 1, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32) / DIMENSIONS
    output, bias = np.zeros((2, DIMENSIONS), np.float32), np.zeros(2, np.float32)
    docs = [(y, np.frombuffer(b, np.uint16), np.frombuffer(s, "<f4")) for y, b, s in bags if b]
    steps = EPOCHS * len(docs)
    for step in range(steps):
        if step % len(docs) == 0:
            order = random.permutation(len(docs))
        y, buckets, shares = docs[order[step % len(docs)]]
        rate = RATE * (1 - step / steps)
        own = vectors[buckets]
        hidden = shares @ own
        logits = output @ hidden + bias
        wrong = np.exp(logits - logits.max())
        wrong /= wrong.sum()
        wrong[y] -= 1
        # A share is small, so a bucket's step is scaled up to that of a text of few features.
        vectors[buckets] = own - (rate * len(buckets) ** 0.5) * np.outer(shares, wrong @ output)
        output -= rate * np.outer(wrong, hidden)
        bias -= 0.1 * rate * wrong
    return vectors @ (output[1] - output[0]), float(bias[1] - bias[0])


def train(labelled: DataFrame) -> tuple[np.ndarray, float]:
    """Fit on at most ``TRAINING_DOCUMENTS`` rows of (key, label, text), chosen by hash of the key.

    Rows without a label are left out.  Without any labelled row every text
    scores one half.
    """
    known = labelled.where("label IS NOT NULL")
    chosen = known.select(F.xxhash64("key").alias("h"), "key").distinct().orderBy("h", "key").limit(TRAINING_DOCUMENTS)
    sample = known.join(F.broadcast(chosen.select("key")), "key", "left_semi")
    bags = sample.select(F.col("label").cast("int"), "text").mapInArrow(_bags, "label int, buckets binary, shares binary")
    rows = sorted(tuple(r) for r in bags.collect())
    if not rows:
        return np.zeros(1 << BUCKET_BITS, np.float32), 0.0
    return fit([(y, bytes(b), bytes(s)) for y, b, s in rows])


def score(docs: DataFrame, model: tuple[np.ndarray, float]) -> DataFrame:
    """``docs`` (with a ``text`` column) plus ``score``: 0 to 1, higher for better texts.

    Null and empty texts get the score of an average of nothing: the bias
    alone.  Whole texts are read; other columns pass through unchanged.
    """
    values, bias = model
    context = docs.sparkSession.sparkContext.broadcast(values.astype(np.float32))
    at = docs.columns.index("text")
    names = [c for c in docs.columns if c != "text"] + ["score"]
    schema = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in names[:-1]) + ", score double"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = context.value
        for batch in batches:
            scores = np.empty(batch.num_rows)
            for texts in text_blocks(batch.column(at)):
                n = len(texts.starts) - 1
                total, count = np.zeros(n), np.zeros(n)
                for buckets, starts in features(texts):
                    sums = np.concatenate([[0], np.cumsum(values[buckets], dtype=np.float64)])
                    total += sums[starts[1:]] - sums[starts[:-1]]
                    count += np.diff(starts)
                scores[texts.first : texts.first + n] = 1 / (1 + np.exp(-total / np.maximum(count, 1) - bias))
            others = [c for i, c in enumerate(batch.columns) if i != at]
            yield pa.RecordBatch.from_arrays([*others, pa.array(scores)], names=names)

    return docs.mapInArrow(run, schema)
