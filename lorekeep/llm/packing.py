"""Packing tokenized documents into fixed-length training sequences.

Best-fit decreasing: documents longer than a window are cut into full windows
first; the remaining pieces, longest first, each go to the open window with
the least room that still holds them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lorekeep.llm.tokens import encoder, tokenizer_folder
from lorekeep.session import run_folder
from lorekeep.sources.store import write_table

WINDOW = 2048
END_OF_TEXT = 1
# Pieces packed together by one task.  The windows left half full by a task
# are a handful, so padding is negligible well below this number already.
PIECES_PER_TASK = 250_000

CHUNK_BYTES = 32_000_000  # ids packed together where they are made
ROWS_CUT_AT_ONCE = 1000

PLACE_SCHEMA = "sequence_id long, offset long"
PIECE_SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def _cut(batches: Iterator[pa.RecordBatch], folder: str, window: int, keep_ids: bool) -> Iterator[pa.RecordBatch]:
    names = [c.split()[0] for c in PIECE_SCHEMA.split(", ")] + ["ids"] * keep_ids
    types = [pa.int64()] * 5 + [pa.binary()] * keep_ids
    encode, end = encoder(folder).encode, END_OF_TEXT.to_bytes(4, "little")
    for batch in batches:
        rows: list[list] = [[] for _ in names]
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids = encode(text.as_py() or "") + end
            for at in range(0, len(ids), 4 * window):
                piece = ids[at : at + 4 * window]
                row = (doc_id, at // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4, piece)
                for column, value in zip(rows, row):
                    column.append(value)
        yield pa.RecordBatch.from_arrays([pa.array(r, t) for r, t in zip(rows, types)], names=names)


def cut_documents(docs: DataFrame, window: int = WINDOW, tokenizer_dir: str | None = None) -> DataFrame:
    """Token pieces of every document: full windows, then the remainder.

    Each document's ids are those of its whole text (null: empty) and a
    closing id, so an empty document is one piece of one id.  Repeated rows are
    cut once each.
    """
    folder = tokenizer_folder(tokenizer_dir)
    return docs.select("doc_id", "text").mapInArrow(lambda batches: _cut(batches, folder, window, False), PIECE_SCHEMA)


class OpenWindows:
    """Windows with room left, in a segment tree indexed by remaining room."""

    def __init__(self, window: int):
        self._leaves = 1 << window.bit_length()
        self._open = [0] * (2 * self._leaves)
        self._at: list[list[int]] = [[] for _ in range(window + 1)]

    def _count(self, room: int, by: int) -> None:
        node = room + self._leaves
        while node:
            self._open[node] += by
            node >>= 1

    def add(self, room: int, window: int) -> None:
        self._at[room].append(window)
        self._count(room, 1)

    def take_tightest(self, need: int) -> tuple[int, int] | None:
        """Remove and return the (room, window) with the least room of at least ``need``."""
        node = need + self._leaves
        while not self._open[node]:
            while node & 1:  # a right child: nothing roomier below its parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node *= 2
            node += not self._open[node]
        room = node - self._leaves
        self._count(room, -1)
        return room, self._at[room].pop()


def best_fit(lengths: list[int], window: int) -> list[tuple[int, int]]:
    """(window number, offset) of each piece; lengths must come longest first."""
    places, used, opened = [], 0, OpenWindows(window)
    for length in lengths:
        room, number = opened.take_tightest(length) or (window, used)
        used += number == used
        places.append((number, window - room))
        if room > length:
            opened.add(room - length, number)
    return places


def _placed(batches: list[pa.RecordBatch], window: int, first: int) -> Iterator[pa.RecordBatch]:
    """Pieces with their places in windows numbered from ``first``."""
    table = pa.Table.from_batches(batches).sort_by([("length", "descending"), ("doc_id", "ascending"), ("start", "ascending")])
    places = best_fit(table["length"].to_pylist(), window)
    table = table.append_column("sequence_id", pa.array([first + n for n, _ in places], pa.int64()))
    table = table.append_column("offset", pa.array([at for _, at in places], pa.int64()))
    yield from table.to_batches(max_chunksize=50_000)


def pack(docs: DataFrame, window: int = WINDOW, tokenizer_dir: str | None = None) -> DataFrame:
    """Every piece of every document with its place: ``sequence_id``, ``offset``.

    The pieces are written once to the run's shared folder (a lost executor
    costs a re-read, not a re-tokenization) and dealt evenly, whatever their
    document ids, to tasks that pack them independently.  An empty table gives
    no pieces; columns other than doc_id and text are ignored.
    """
    pieces = write_table(cut_documents(docs, window, tokenizer_dir), run_folder(docs.sparkSession, "packing"))
    tasks = -(-pieces.count() // PIECES_PER_TASK) or 1

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if own := [batch for batch in batches if batch.num_rows]:
            yield from _placed(own, window, TaskContext.get().partitionId() << 40)

    return pieces.repartition(tasks).mapInArrow(place, f"{PIECE_SCHEMA}, {PLACE_SCHEMA}")


def pack_ids(docs: DataFrame, window: int = WINDOW, tokenizer_dir: str | None = None) -> DataFrame:
    """Like ``pack``, with the token ids (little-endian unsigned 32-bit) of each piece in ``ids``.

    Every task packs the pieces it cuts, about ``CHUNK_BYTES`` of ids at a
    time, so ids never leave the task that made them.  A chunk fills thousands
    of windows and leaves few of them half empty.
    """
    folder = tokenizer_folder(tokenizer_dir)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, first = [], 0, TaskContext.get().partitionId() << 40
        for batch in _cut((part for b in batches for part in _parts(b)), folder, window, True):
            held.append(batch)
            size += batch.nbytes
            if size > CHUNK_BYTES:
                yield from _placed(held, window, first)
                first += sum(map(len, held))  # more than the windows used
                held, size = [], 0
        if size:
            yield from _placed(held, window, first)

    return docs.select("doc_id", "text").mapInArrow(run, f"{PIECE_SCHEMA}, ids binary, {PLACE_SCHEMA}")


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    return (batch.slice(at, ROWS_CUT_AT_ONCE) for at in range(0, batch.num_rows, ROWS_CUT_AT_ONCE))


def sequences(packed: DataFrame) -> DataFrame:
    """The packed sequences themselves: ``sequence_id``, ``length``, ``ids``.

    ``packed`` is the result of ``pack_ids``.  A sequence holds at most one window of ids, so
    each group is small.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.sum("length").alias("length"), parts.alias("parts")).select(
        "sequence_id", "length", F.aggregate("parts", F.lit(b"").cast("binary"), lambda a, p: F.concat(a, p.ids)).alias("ids")
    )
