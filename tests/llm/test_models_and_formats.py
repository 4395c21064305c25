"""Learned scores, packing, web archives and similar vectors, on small made-up rows."""

import gzip
import io
import os
import random
import zlib

import numpy as np

import corpus_pipeline
from lorekeep.llm import packing, quality_model, similar_vectors, tokens, toxicity, warc


def test_pieces_hold_every_id_once_and_windows_are_gapless(spark):
    from tokenizers import Tokenizer

    texts = ["", None, "one  two\n\n three ", "word " * 5000, "Ünïcode — it's fine", " lead", "tail \n x"] + ["a b c"] * 40
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    packed = packing.pack_ids(docs)
    rows = packed.collect()
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        assert np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist() == ids
        assert all(r.doc_tokens == len(ids) and r.ids_crc32 == zlib.crc32(r.ids) for r in own)
    for sequence in packing.sequences(packed).collect():
        assert len(sequence.ids) == 4 * sequence.length <= 4 * 2048
    assert packing.pack(docs.limit(0)).count() == 0


def test_pipeline_ends_in_token_ids(spark):
    # Made-up texts; a mixed corpus may hold an id several times with different texts.
    texts = ["one two", "three four five", "word " * 3000]
    docs = spark.createDataFrame([(7, t) for t in texts], "doc_id long, text string")
    packed = corpus_pipeline.pack_sequences(spark, docs, "").collect()
    assert all(zlib.crc32(r.ids) == r.ids_crc32 and len(r.ids) == 4 * r.length for r in packed)
    encode = tokens.encoder(tokens.tokenizer_folder(None)).encode
    assert sum(len(r.ids) for r in packed) == sum(len(encode(t)) + 4 for t in texts)


def test_best_fit_takes_the_tightest_window():
    assert packing.best_fit([7, 6, 3, 2, 2], 10) == [(0, 0), (1, 0), (0, 7), (1, 6), (1, 8)]


def test_archives_come_back_and_damage_costs_only_its_record(spark, scratch):
    pages = [(1, "u1", "same"), (2, "u 2", "same"), (3, None, None), (4, "u4", ""), (5, "u5", "WARC/1.1\r\ntrap"), (6, "é", "ü" * 999)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {r.page_id: (r.payload_bytes, r.record_type, r.refers_to) for r in warc.archived_pages(spark, table, scratch + "/a").collect()}
    assert got == {1: (4, "response", None), 2: (4, "revisit", 1), 3: (0, "response", None), 4: (0, "revisit", 3), 5: (14, "response", None), 6: (1998, "response", None)}
    data = b"".join(bytes(r.content) for r in spark.read.format("binaryFile").load(scratch + "/a").collect())
    records = list(warc.salvage(io.BytesIO(data)))
    assert sum(r.length for r in records) == len(data)
    # Deliberately corrupted for the test: one byte of the third record, then its gzip form.
    third = records[2]
    for whole in (data, b"".join(gzip.compress(data[r.start : r.start + r.length]) for r in records)):
        clean = list(warc.salvage(io.BytesIO(whole)))
        at = clean[2].start + clean[2].length - 8
        damaged = list(warc.salvage(io.BytesIO(whole[:at] + bytes([whole[at] ^ 255]) + whole[at + 1 :])))
        assert [r.record_id for r in damaged if r.type != "gap"] == [r.record_id for r in clean if r.record_id != third.record_id]
        assert sum(r.length for r in damaged) == len(whole)


def test_long_archives_are_read_by_path_piece_by_piece(spark, scratch):
    # Made-up pages; some are longer than the pieces that a reader looks at.
    pages = spark.range(40).selectExpr("id AS page_id", "concat('u', id) AS url", "repeat(concat(id, ' <p>'), cast(id * 900 AS int)) AS html")
    warc.write_archives(pages, scratch + "/a")
    whole = warc.read_archives(spark, scratch + "/a").drop("path")
    by_path = warc.read_archives(spark, scratch + "/a", held_bytes=0).drop("path")
    assert whole.count() == 40 and whole.exceptAll(by_path).count() == by_path.exceptAll(whole).count() == 0


def test_an_archive_over_two_gigabytes_takes_the_memory_of_a_record(scratch):
    page = b"WARC/1.1\r\nWARC-Type: resource\r\nContent-Length: 2\r\n\r\nok\r\n\r\n"
    gap = 5 << 29
    # Deliberately damaged for the test: a stretch of zeros, which takes no disk, with a false length before it.
    with open(scratch + "/long.warc", "wb") as file:
        file.write(page + page.replace(b": 2", b": 999999999999"))
        file.seek(gap)
        file.write(page)
    with open(scratch + "/long.warc", "rb") as file:
        found = [(r.start, r.length, r.type) for r in warc.salvage(file)]
    n = len(page)
    assert found == [(0, n, "resource"), (n, gap - n, "gap"), (gap, n, "resource")]


def test_similar_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(20, 16))
    vectors = [(i, (base[i % 20] + 0.02 * rng.normal(size=16) * (i % 3)).tolist()) for i in range(200)]
    odd = [(200, None), (201, [0.0] * 16), (202, [float("nan")] * 16), (203, [None] * 16), (204, [1.0, 2.0]), (205, [])]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>")
    unit = np.array([v for _, v in vectors], np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    expected = {i: (int(linked[i].sum()) - 1, int(np.flatnonzero(linked[i]).min())) for i in range(200)}
    got = {r.vec_id: (r.n_links, r.component_id) for r in similar_vectors.similar_vectors(table).collect()}
    assert got == expected | {i: (0, i) for i, _ in odd}


def test_isolated_similar_vectors_share_a_filter_in_tables_of_any_size():
    one, other = similar_vectors.similar_pairs(1000, 64, np.random.default_rng(5))
    for n in (20_000, 5_000_000):
        filters = similar_vectors.Filters(n, 64)
        shared = [bool(np.intersect1d(a, b).size) for a, b in zip(filters.decode(one), filters.decode(other))]
        assert np.mean(shared) > 0.99


def test_models_tell_held_out_texts_apart(spark):
    rng = random.Random(1)
    # Made-up texts: junk in capitals, and a few invented insults.
    plain = lambda: " ".join(rng.choice(["river", "stone", "light", "walks", "under", "green"]) for _ in range(40))
    table = [(i, i % 2, plain() if i % 2 else plain().upper() + " $$$") for i in range(300)]
    labelled = spark.createDataFrame(table, "key long, label int, text string")
    model = quality_model.train(labelled.where("key < 200"))
    scored = quality_model.score(labelled.where("key >= 200").union(spark.createDataFrame([(999, None, None)], labelled.schema)), model)
    for r in scored.collect():
        assert 0 <= r.score <= 1 and (r.label is None or (r.score > 0.7) == bool(r.label))
    table = [(i, i % 2, plain() + (" you zorgface" if i % 2 else "") + " " + plain()) for i in range(300)]
    labelled = spark.createDataFrame(table, "key long, label int, text string")
    model = toxicity.train(labelled.where("key < 200"))
    for r in toxicity.score(labelled.where("key >= 200"), model).collect():
        assert (r.score >= 0.5) == bool(r.label)
    assert toxicity.score(labelled, toxicity.train(labelled.limit(0))).where("score != 0").count() == 0
