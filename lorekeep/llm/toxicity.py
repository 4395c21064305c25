"""Toxicity scores from dense features, by calibrated gradient-boosted trees.

A lexicon of words and word stems that mark toxic texts is learned from
labelled documents.  A document's features are how dense lexicon words are, how many
stand near a second-person word, and its rates of capitals, punctuation and
obfuscated letters.  Boosted trees turn them into odds, and an isotonic
function into a probability.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lorekeep.llm.boosting import Tree, boost, isotonic, log_odds
from lorekeep.llm.text_bytes import SPACE, Texts, text_blocks

TRAINING_DOCUMENTS = 6000
LONGEST_TRAINING_TEXT = 50_000  # bytes; with the number of documents it bounds what the driver holds
FOLDS = 3
STEMS = (4, 6)  # letters that an entry for all words of a stem fixes
LEAST_LIFT = 2.5  # log-odds by which an entry must favour toxic documents
LEAST_DOCUMENTS = 3
NEAR = 4

# Second-person words of the languages covered.
SECOND_PERSON = frozenset(
    "you your yours yourself u tu te ti toi vous votre vos ton ta tes du dich dir dein deine ihr euch euer "
    "usted ustedes vosotros vuestro tú tus".split()
)

_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_CAPITAL = np.isin(np.arange(256), range(65, 91))
_SHOUT = np.isin(np.arange(256), list(b"!?"))
_MARK = np.isin(np.arange(256), list(b".,;:'\"()-"))
_DISGUISE = np.isin(np.arange(256), list(b"0123456789@$*#+"))


_PUNCTUATION = ".,;:!?'\"()[]|*#$%&<>-"


def _entries(word: str) -> tuple[str, ...]:
    """The lexicon entries a word can match: itself, marked by a final space, and its stems."""
    word = word.strip(_PUNCTUATION)
    return (word + " ", *(word[:n] for n in STEMS if len(word) >= n))


def learn_lexicon(texts: list[str], toxic: np.ndarray) -> dict[str, float]:
    """Entries found in toxic documents far more often than in others, with their log-odds."""
    seen: tuple[Counter, Counter] = (Counter(), Counter())
    for text, label in zip(texts, toxic):
        seen[int(label)].update({entry for word in set(text.lower().split()) for entry in _entries(word)})
    n = [len(toxic) - toxic.sum() + 1, toxic.sum() + 1]
    lift = {e: np.log((k + 0.5) / n[1]) - np.log((seen[0][e] + 0.5) / n[0]) for e, k in seen[1].items() if k >= LEAST_DOCUMENTS}
    return {e: float(x) for e, x in lift.items() if x >= LEAST_LIFT}


def _lexicon_features(text: str, lexicon: dict[str, float], strong: float) -> tuple[float, ...]:
    """Density, weighted density, number of strong hits, strongest hit, density near a second person."""
    words = text.lower().split()
    hits = {}
    for word in set(words):
        for entry in _entries(word):
            if entry in lexicon:
                hits[word] = max(hits.get(word, 0.0), lexicon[entry])
    if not hits:
        return 0.0, 0.0, 0.0, 0.0, 0.0
    places = [i for i, word in enumerate(words) if word in hits]
    near = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - NEAR) : i + NEAR + 1]) for i in places)
    sure = sum(hits[words[i]] >= strong for i in places)
    return len(places) / len(words), sum(hits[words[i]] for i in places) / len(words), float(sure), max(hits.values()), near / len(words)


def features(texts: Texts, strings: list[str], lexicon: dict[str, float]) -> np.ndarray:
    """One row of dense features per text; an empty text has all zeros."""
    data, starts = texts.data, texts.starts
    disguised = np.zeros(len(data), bool)
    if len(data) > 2:
        disguised[1:-1] = _LETTER[data[:-2]] & _DISGUISE[data[1:-1]] & _LETTER[data[2:]]
    rates = []
    for marked in (_CAPITAL[data], _SHOUT[data], _MARK[data], disguised, ~SPACE[data]):
        sums = np.concatenate([[0], np.cumsum(marked)])
        rates.append(sums[starts[1:]] - sums[starts[:-1]])
    rates = np.stack(rates, axis=1).astype(float)
    rates[:, :4] /= np.maximum(rates[:, 4:], 1)
    strong = np.quantile(list(lexicon.values()), 0.5) if lexicon else 0.0
    return np.hstack([np.array([_lexicon_features(s, lexicon, strong) for s in strings]), rates[:, :4]])


class Model(NamedTuple):
    lexicon: dict[str, float]
    trees: list[Tree]
    at: np.ndarray
    chance: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        return np.interp(log_odds(self.trees, x), self.at, self.chance)


def _feature_table(texts: list[str], lexicon: dict[str, float]) -> np.ndarray:
    column = pa.array(texts, pa.string())
    return np.vstack([features(t, texts[t.first : t.first + len(t.starts) - 1], lexicon) for t in text_blocks(column)])


def fit(texts: list[str], toxic: np.ndarray) -> Model:
    """Train on labelled texts.

    The texts are split into folds.  Each fold's lexicon features come from
    the other folds' lexicon, and the calibration uses odds from trees that
    have not seen the fold, so neither leans on what it was learned from.
    """
    fold = np.arange(len(texts)) % FOLDS
    rows = [np.flatnonzero(fold == k) for k in range(FOLDS)]
    x = np.zeros((len(texts), 9))
    for own in rows:
        others = np.setdiff1d(np.arange(len(texts)), own)
        x[own] = _feature_table([texts[i] for i in own], learn_lexicon([texts[i] for i in others], toxic[others]))
    odds = np.zeros(len(texts))
    for own in rows:
        others = np.setdiff1d(np.arange(len(texts)), own)
        odds[own] = log_odds(boost(x[others], toxic[others]), x[own])
    return Model(learn_lexicon(texts, toxic), boost(x, toxic), *isotonic(odds, toxic))


def train(labelled: DataFrame) -> Model | None:
    """Fit on at most ``TRAINING_DOCUMENTS`` rows of (key, label, text), chosen by hash of the key.

    Chosen texts of more than ``LONGEST_TRAINING_TEXT`` bytes are left out.
    None if there are fewer than ``FOLDS`` labelled rows.
    """
    known = labelled.where("label IS NOT NULL")
    keys = known.select(F.xxhash64("key").alias("h"), "key").distinct().orderBy("h", "key").limit(TRAINING_DOCUMENTS)
    # A semi-join, so the texts are narrowed down before they meet their labels.
    sample = (
        known.join(F.broadcast(keys.select("key")), "key", "left_semi")
        .select(F.xxhash64("key"), "label", F.coalesce("text", F.lit("")).alias("text"))
        .where(F.octet_length("text") <= LONGEST_TRAINING_TEXT)
    )
    rows = sorted(tuple(r) for r in sample.toLocalIterator())
    return fit([r[2] for r in rows], np.array([r[1] for r in rows])) if len(rows) >= FOLDS else None


def score(docs: DataFrame, model: Model | None) -> DataFrame:
    """``docs`` (with a ``text`` column) plus ``score``: the chance that a text is toxic.

    Null and empty texts are scored by features that are all zero.  Without a
    model every score is zero.  Other columns pass through unchanged.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index("text")
    names = [c for c in docs.columns if c != "text"] + ["score"]
    schema = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in names[:-1]) + ", score double"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            scores = np.zeros(batch.num_rows)
            for texts in text_blocks(batch.column(at)) if model else ():
                n = len(texts.starts) - 1
                strings = [s or "" for s in batch.column(at).slice(texts.first, n).to_pylist()]
                scores[texts.first : texts.first + n] = model.score(features(texts, strings, model.lexicon))
            others = [c for i, c in enumerate(batch.columns) if i != at]
            yield pa.RecordBatch.from_arrays([*others, pa.array(scores)], names=names)

    return docs.mapInArrow(run, schema)
