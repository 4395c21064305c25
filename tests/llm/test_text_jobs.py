"""Corpus text operators against plain Python versions, on small made-up documents."""

import hashlib
import random
import re

import pytest

from lorekeep.llm import line_dedup, mixing, near_duplicates, quality_rules, repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {c: c + 32 for c in range(65, 91)}


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: fresh text, near copies, exact copies, shared passages, odd rows."""
    rng = random.Random(4)
    vocabulary = ["w%d" % i for i in range(400)] + ["Übung", "ÉTÉ", "x|y", "#tag"]
    text = lambda n: " ".join(rng.choice(vocabulary) + ("\n" if rng.random() < 0.1 else "") for _ in range(n))
    passage = text(60)
    out = [(i, text(rng.randint(5, 200)), "src%d" % (i % 4)) for i in range(30)]
    for i in range(30, 50):
        words = out[i % 7][1].split(" ")
        words[rng.randrange(len(words))] = "changed%d" % i
        out.append((i, " ".join(words), "src0"))
    out += [(i, text(20) + passage + text(30), "src1") for i in range(50, 56)]
    out += [(56, out[3][1], None), (57, None, "src2"), (58, "", "src2"), (59, "one two", "z"), (60, "ONE  two", "z")]
    out += [(61, "ab" * 400, "src3"), (62, " \n\t ", "src3"), (63, "again and " * 60, "src3")]
    return out


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(4)


def _shingles(text):
    words = WORD.findall((text or "").translate(LOWER))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicate_groups_match_all_pairs(docs, rows):
    sets = {i: _shingles(t) for i, t, _ in rows}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.duplicate_groups(docs).collect()}
    assert got == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}
    kept = near_duplicates.keep_one_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group.values()))


def test_repeated_strings_match_brute_force(docs, rows):
    texts = {i: (t or "").encode() for i, t, _ in rows}
    seen = {}
    for data in texts.values():
        for i in range(len(data) - 199):
            seen[data[i : i + 200]] = seen.get(data[i : i + 200], 0) + 1
    for r in repeats.remove_repeats(docs).collect():
        data = texts[r.doc_id]
        gone = set()
        for i in range(len(data) - 199):
            if seen[data[i : i + 200]] > 1:
                gone.update(range(i, i + 200))
        left = bytes(b for i, b in enumerate(data) if i not in gone)
        spans = sum(i in gone and i - 1 not in gone for i in range(len(data)))
        assert (r.n_bytes, r.n_removed, r.n_spans) == (len(data), len(gone), spans)
        assert r.kept == left and r.kept_sha256 == hashlib.sha256(left).hexdigest()


def test_anchors_with_many_texts_are_merged_over_shards(docs, monkeypatch):
    whole = {r.doc_id: r.kept_sha256 for r in repeats.remove_repeats(docs).collect()}
    monkeypatch.setattr(repeats, "TEXTS_PER_ANCHOR", 2)
    monkeypatch.setattr(repeats, "SHARD_BYTES", 2000)
    assert {r.doc_id: r.kept_sha256 for r in repeats.remove_repeats(docs).collect()} == whole


def test_quality_statistics_match_plain_counts(docs, rows):
    got = {r.doc_id: r for r in quality_rules.judge(docs).collect()}
    for i, text, _ in rows:
        text, r = text or "", got[i]
        words = WORD.findall(text)
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        repeated = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == expected
        assert not (failed and r.kept)


def test_the_cascade_keeps_what_the_verdicts_keep(docs):
    kept = {r.doc_id for r in quality_rules.judge(docs).where("kept").collect()}
    assert {r.doc_id for r in quality_rules.keep_good(docs).collect()} == kept
    assert 0 < len(kept) < docs.count()


def test_later_occurrences_of_three_lines_go(spark):
    passage = "first line\nsecond line\nthird line"
    table = [(2, "own\n" + passage + "\nend", 1), (1, passage + "\nmore", 2), (3, "second line\nthird line", 3), (4, None, 4), (4, None, 4), (5, "", 5)]
    docs = spark.createDataFrame(table, "doc_id long, text string, at long")
    got = sorted((r.doc_id, r.text or "", r.at, r.n_removed) for r in line_dedup.remove_repeated_lines(docs).collect())
    assert got == [
        (1, passage + "\nmore", 2, 0), (2, "own\nend", 1, 3), (3, "second line\nthird line", 3, 0), (4, "", 4, 0), (4, "", 4, 0), (5, "", 5, 0),
    ]
    assert line_dedup.remove_repeated_lines(docs.limit(0)).count() == 0


def test_line_removal_matches_brute_force(spark):
    rng = random.Random(6)
    lines = ["a", "b", "", " ", "c"]
    # Made-up documents of few different lines, so windows repeat and overlap.
    texts = ["\n".join(rng.choice(lines) for _ in range(rng.randint(1, 14))) for _ in range(40)] + ["x\n" * 5, "x\nx\nx"]
    places = {}
    windows = lambda text: [(k, tuple(w)) for s in [text.split("\n")] for k in range(len(s) - 2) if "".join(w := s[k : k + 3]).strip(" ")]
    for i, text in enumerate(texts):
        for k, window in windows(text):
            places.setdefault(window, (i, k))
    want = []
    for i, text in enumerate(texts):
        gone = {k + j for k, window in windows(text) if places[window] != (i, k) for j in range(3)}
        want.append((i, "\n".join(s for k, s in enumerate(text.split("\n")) if k not in gone), len(gone)))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    assert sorted(map(tuple, line_dedup.remove_repeated_lines(docs).collect())) == want


def test_mix_meets_targets_and_texts_agree_with_the_report(docs, rows):
    report = mixing.mix_report(docs).collect()
    sizes = {i: len(WORD.findall(t or "")) for i, t, _ in rows}
    assert {r.doc_id: r["size"] for r in report} == sizes
    by_source = {}
    for r in report:
        assert r.taken <= 2 * r["size"]
        by_source.setdefault(r.source, []).append(r)
    total = sum(sizes.values())
    for own in by_source.values():
        assert own[0].source_size == sum(r["size"] for r in own)
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1
    assert abs(sum(own[0].target for own in by_source.values()) - 1.5 * total) < 1e-6
    mixed = {}
    for r in mixing.mix_documents(docs).collect():
        mixed[r.doc_id] = mixed.get(r.doc_id, 0) + len(WORD.findall(r.text))
    assert mixed == {r.doc_id: r.taken for r in report if r.taken}


def test_documents_mixed_in_part_keep_their_white_space_and_passages(spark):
    # Made-up text: numbered words, a line each, indented by turns.
    text = "  " + "".join(f"w{i}\n" + "\t" * (i % 3) for i in range(20 * mixing.BLOCK_WORDS))
    docs = spark.createDataFrame([(1, text, "en", "a", len(text))], "doc_id long, text string, lang string, source string, n_chars long")
    rows = mixing.mix_documents(docs).collect()
    assert all((r.doc_id, r.lang, r.source, r.n_chars) == (1, "en", "a", len(r.text)) for r in rows)
    mixed = [r.text for r in rows]
    assert all(part in text for part in mixed)
    assert sum(len(WORD.findall(part)) for part in mixed) == 30 * mixing.BLOCK_WORDS
    # The whole document once, and half of its blocks in several runs that don't touch.
    runs = sorted((text.index(part), part) for part in mixed if part != text)
    assert len(runs) == len(mixed) - 1 > 1
    assert all(at + len(part) < after for (at, part), (after, _) in zip(runs, runs[1:]))


def test_empty_tables_give_empty_results(docs):
    none = docs.limit(0)
    for operator in (near_duplicates.duplicate_groups, repeats.remove_repeats, quality_rules.judge, mixing.mix_report, mixing.mix_documents):
        assert operator(none).count() == 0


def test_slots_of_the_mix_are_not_broadcast(spark):
    laid = spark.createDataFrame([(0, 0, 1000)], "nth int, offset long, size long")
    sources = spark.createDataFrame([(0, "a", 1000, 1500.0)], "nth int, source string, source_size long, target double")
    mixed = mixing.mixture(laid, sources)
    assert sum(r.to_word - r.from_word for r in mixed.collect()) == 1500
    assert "BroadcastHashJoin" not in mixed._jdf.queryExecution().executedPlan().toString()
