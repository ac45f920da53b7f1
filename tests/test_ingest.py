"""Decoding and record splitting of raw bodies.  Bodies are made up."""

from __future__ import annotations

import tracemalloc

import pyarrow as pa

from civicsift.sources import ingest
from civicsift.sources.ingest import body_records, classify, decode_bodies, split_records

SJIS_TEXT = "prefecture,city\n東京都,港区\n"


def test_classify_encodings():
    assert classify(b"")[0] == "empty"
    assert classify(b"\xef\xbb\xbfa,b\n")[:2] == ("utf8_bom", True)
    assert classify(b"\xef\xbb\xbf\xff\xfe")[0] == "bad_bom"
    assert classify("a,東京\n".encode("utf-8"))[0] == "utf8"
    enc, _, _, text = classify(SJIS_TEXT.encode("cp932"))
    assert (enc, text) == ("cp932", SJIS_TEXT)
    assert classify(b"a\x00b")[2] is True
    assert classify(b"\x81 \x81 ")[0] == "unsupported"


def test_split_records_keeps_ragged_rows_and_blank_lines():
    recs = split_records('a,b,c\n1,"x, y",3\n\n4\n"multi\nline",2,3\r\n')
    assert recs == [["a", "b", "c"], ["1", "x, y", "3"], [], ["4"], ["multi\nline", "2", "3"]]


def test_split_records_rejects_bare_cr_and_open_quote():
    assert split_records("a,b\r1,2\r") is None
    assert split_records('a,b\n"1,2\n') is None


def test_decode_bodies_table(spark):
    rows = [("bom", b"\xef\xbb\xbfx\n"), ("sjis", SJIS_TEXT.encode("cp932")),
            ("nul", b"a\x00\n"), ("empty", b"")]
    df = spark.createDataFrame(rows, "file_id string, content binary")
    got = {r.file_id: r for r in decode_bodies(df).collect()}
    assert got["bom"].encoding == "utf8_bom" and got["bom"].text == "x\n"
    assert got["sjis"].encoding == "cp932" and got["sjis"].text == SJIS_TEXT
    assert got["nul"].has_nul and got["empty"].n_bytes == 0


def test_body_records_numbering_and_one_row_per_file(spark):
    rows = [("f1", b"h1,h2\na,b\nc\n"), ("f2", b""), ("f3", b"a\rb\rc"), ("f4", b"\x81 \x81 ")]
    df = spark.createDataFrame(rows, "file_id string, content binary")
    recs = body_records(df).collect()
    f1 = sorted((r.record_no, r.n_fields, tuple(r.fields)) for r in recs if r.file_id == "f1")
    assert f1 == [(1, 2, ("h1", "h2")), (2, 2, ("a", "b")), (3, 1, ("c",))]
    assert all(r.header == ["h1", "h2"] for r in recs if r.file_id == "f1")
    others = {r.file_id: r for r in recs if r.file_id != "f1"}
    assert others["f2"].record_no is None
    assert others["f3"].parse_error == "DECODE"
    assert others["f4"].encoding == "unsupported"


def _peak(run):
    tracemalloc.start()
    rows = max(batch.num_rows for batch in run())
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    return peak, rows


# Made-up bodies: 400 files of 100,000 bytes arrive in one batch.
_LARGE = pa.RecordBatch.from_pydict({"file_id": [str(i) for i in range(400)], "content": [b"a,b\n" * 25_000] * 400,
                                     "city": ["x"] * 400})


def test_decoding_holds_few_bodies_at_once():
    peak, rows = _peak(lambda: ingest._decode_batches([_LARGE]))
    assert peak < 10 << 20 and rows < 100


def test_long_records_of_many_files_pass_in_pieces():
    # Files of few but long records count together, not each for itself.
    long = pa.RecordBatch.from_pydict({"file_id": [str(i) for i in range(100)], "content": [b"a\n" + b"x" * 500_000] * 100})
    peak, rows = _peak(lambda: ingest._records_batches([long]))
    assert peak < 30 << 20 and rows < 20


def test_records_with_kept_columns_pass_in_pieces():
    part = _LARGE.slice(0, 3)
    schema = pa.schema([*ingest._RECORDS_ARROW, ("city", pa.string())])
    batches = list(ingest._records_batches([part], ("city",), schema))
    assert sum(b.num_rows for b in batches) == 75_000 and max(b.num_rows for b in batches) <= 8192
