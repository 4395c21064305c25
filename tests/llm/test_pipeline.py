"""The corpus pipeline from documents to packed sequences, on made-up rows."""

import random
import zlib

import pytest

import corpus_pipeline
from lorekeep.llm import packing

# Names that the operators use themselves.
EXTRA = ["n_removed", "covered", "lines", "_words", "kept", "n_words", "kept_id", "_text_key", "key", "size", "words"]


@pytest.fixture(scope="module")
def table(spark):
    rng = random.Random(11)
    text = lambda n: " ".join("word%d" % rng.randrange(900) + "\n" * (rng.random() < 0.1) for _ in range(n))
    texts = [text(rng.randint(30, 300)) for _ in range(25)]
    passage = text(80)
    texts += [texts[0], texts[1] + " end", None, "", "too short", "again " * 90, text(40) + passage, text(50) + passage]
    rows = [(i, t, "en", "s%d" % (i % 3), len(t or ""), *[f"{c}{i}" for c in EXTRA]) for i, t in enumerate(texts)]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} string" for c in EXTRA)
    )


def test_stages_keep_all_columns(spark, table):
    docs = table
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, "")
        assert out.schema.simpleString() == docs.schema.simpleString(), name
        rows = out.collect()
        assert rows, name
        for r in rows:
            assert [r[c] for c in EXTRA] == [f"{c}{r.doc_id}" for c in EXTRA], name
            assert r.n_chars == len(r.text or ""), name


def test_a_whole_run_packs_what_the_rules_leave(spark, table, scratch):
    table.write.parquet(f"{scratch}/documents.parquet")
    pieces = corpus_pipeline.run(spark, scratch)
    rows = pieces.collect()
    ids = {r.doc_id for r in rows}
    # A copy, texts without words, a short one and a repetitive one.
    assert ids and not ids & {25, 27, 28, 29, 30}
    assert all(zlib.crc32(r.ids) == r.ids_crc32 for r in rows)
    assert all(r.length <= packing.WINDOW for r in packing.sequences(pieces).collect())


def test_a_run_over_no_documents_is_empty(spark, table, scratch):
    table.limit(0).write.parquet(f"{scratch}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
