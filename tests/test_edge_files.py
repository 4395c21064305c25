"""Edge list text files: exact line numbers, however Spark splits the files."""

import os
import random
import re

import pytest

from lorekeep.plans import links


@pytest.fixture()
def files(scratch):
    rng = random.Random(5)
    texts = {}
    for name, n in (("big.txt", 120), ("small", 3), ("é 1", 40)):
        # Made-up lines: good, blank, too short, with further tokens, ended in all three ways.
        lines = [rng.choice(["a b", "", " ", "alone", "\tü  x y", "https://e.example/%d  z" % i]) for i in range(n)]
        texts[name] = "".join(line + rng.choice(["\n", "\r\n", "\r"]) for line in lines)
    texts["open end"] = "a b\nc d"
    texts["none"] = ""
    for name, text in texts.items():
        os.makedirs(f"{scratch}/in/file={name}")
        with open(f"{scratch}/in/file={name}/part", "w", newline="") as f:
            f.write(text)
    return f"{scratch}/in", texts


@pytest.mark.parametrize("split", ["61", "1000000"])
def test_line_numbers_do_not_depend_on_splits(spark, files, scratch, split):
    folder, texts = files
    good, bad = [], []
    for name, text in texts.items():
        lines = re.split("\r\n|\n|\r", text)
        for i, line in enumerate(lines if lines[-1] else lines[:-1], 1):
            tokens = line.split()
            (good if len(tokens) > 1 else bad).append((name, i, *(tokens[:2] if len(tokens) > 1 else [line])))
    settings = {"spark.sql.files.maxPartitionBytes": split, "spark.sql.files.openCostInBytes": "1"}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        edges = links.load_edge_files(spark, folder, f"{scratch}/out").collect()
    finally:
        for key in settings:
            spark.conf.unset(key)
    assert sorted(map(tuple, edges)) == sorted(good)
    assert sorted(map(tuple, spark.read.parquet(f"{scratch}/out/quarantine").collect())) == sorted(bad)
