import pyarrow as pa

from lorekeep.functions.batches import pieces
from lorekeep.functions.page_scan import _scan_batches


def test_pieces_keep_all_rows_in_order_and_bound_bytes():
    texts = ["abc", None, "", "x" * 50, "de", "f" * 9, "g"]
    batches = [pa.record_batch({"id": [1, 2, 3, 4, 5, 6, 7], "t": texts}), pa.record_batch({"id": pa.array([], pa.int64()), "t": pa.array([], pa.string())})]
    out = list(pieces(iter(batches), 1, 10))
    assert [t for piece in out for t in piece.column(1).to_pylist()] == texts
    assert [i for piece in out for i in piece.column(0).to_pylist()] == [1, 2, 3, 4, 5, 6, 7]
    assert all(piece.num_rows == 1 or sum(len(t or "") for t in piece.column(1).to_pylist()) <= 10 for piece in out)


def test_pages_are_parsed_a_few_at_a_time():
    page = "<h1>Made up</h1><p>" + "<a href='/x'>x</a>" * 10_000
    batch = pa.record_batch({"url": [str(k) for k in range(40)], "html": [page] * 40})
    out = list(_scan_batches(1)(iter([batch])))
    assert [u for b in out for u in b.column(0).to_pylist()] == [str(k) for k in range(40)]
    assert max(b.num_rows for b in out) <= 8
