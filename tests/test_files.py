"""Landed-folder listing, audit, union and previews on hand-made files."""

from __future__ import annotations

import datetime as dt
import io

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from accesslens.operators import files
from accesslens.schemas import LANDED_FILE_SCHEMA

FOLDER = "/data/raw-logs/"


def _parquet(table: pa.Table) -> bytes:
    sink = io.BytesIO()
    pq.write_table(table, sink)
    return sink.getvalue()


def _raw(n: int, extra: bool = False, first: int = 0) -> pa.Table:
    cols = {
        "timestamp": [f"2026-03-02T10:00:{first + i:02d}Z" for i in range(n)],
        "ip": [f"10.0.0.{first + i}" for i in range(n)],
        "endpoint": ["/"] * n,
        "user_agent": ["ua"] * n,
        "status_code": pa.array([200] * n, pa.int32()),
        "response_time": [0.5] * n,
        "bytes_sent": pa.array([100] * n, pa.int32()),
    }
    if extra:
        cols["trace_id"] = [f"t{i}" for i in range(n)]
    return pa.table(cols)


# A landed folder made up for the test: good, empty, text, zero-byte and
# truncated files, plus files that must not be listed.
FILES = {
    "part-0.parquet": _parquet(_raw(2)),
    "part-1.parquet": _parquet(_raw(0)),
    "part-2.parquet": b"timestamp,ip\n2026-03-02,10.0.0.1\n",
    "part-3.parquet": b"",
    "part-4.parquet": _parquet(_raw(1, extra=True, first=5)),
    "part-5.parquet": _parquet(_raw(9, first=10))[:-30],
    "part-6.parquet": _parquet(_raw(7, first=20)),
    ".part-0.parquet.crc": b"crc",
    "_spark_metadata/0": b"v1",
    "_temporary/0/part-9.parquet": _parquet(_raw(3)),
    "part-7.PARQUET": _parquet(_raw(3)),
    "data-8.parquet": _parquet(_raw(3)),
}
EXPECTED_STATUS = {
    "part-0.parquet": ("ok", 2),
    "part-1.parquet": ("empty", 0),
    "part-2.parquet": ("unreadable", None),
    "part-3.parquet": ("unreadable", None),
    "part-4.parquet": ("ok", 1),
    "part-5.parquet": ("unreadable", None),
    "part-6.parquet": ("ok", 7),
}


@pytest.fixture(scope="module")
def landed(spark):
    when = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    rows = [(FOLDER + name, when, len(content), content) for name, content in FILES.items()]
    return spark.createDataFrame(rows, LANDED_FILE_SCHEMA)


def test_listing_keeps_part_files_directly_inside(landed):
    got = {r["file_name"]: r["length"] for r in files.list_part_files(landed, FOLDER).collect()}
    assert got == {name: len(FILES[name]) for name in EXPECTED_STATUS}


def test_listing_an_empty_or_other_folder_gives_no_rows(landed):
    assert files.list_part_files(landed, "/elsewhere").count() == 0
    assert files.list_part_files(landed, "/data/raw-logs").count() == len(EXPECTED_STATUS)


def test_audit_reports_each_file_without_failing(landed):
    rows = files.audit_part_files(landed, FOLDER).collect()
    got = {r["file_name"]: (r["status"], r["n_rows"]) for r in rows}
    assert got == EXPECTED_STATUS
    for r in rows:
        assert (r["error"] is None) == (r["status"] != "unreadable")
        assert r["error"] is None or len(r["error"]) > 0


def test_union_aligns_columns_and_skips_unreadable_files(landed):
    union = files.union_part_files(landed, FOLDER)
    assert union.columns[-1] == "trace_id"
    rows = union.collect()
    assert len(rows) == 2 + 1 + 7
    assert sorted(r["trace_id"] for r in rows if r["trace_id"]) == ["t0"]
    assert sorted(r["ip"] for r in rows) == sorted(
        ["10.0.0.0", "10.0.0.1", "10.0.0.5"] + [f"10.0.0.{20 + i}" for i in range(7)]
    )


def test_preview_shows_first_rows_of_each_readable_file(landed):
    rows = files.preview_part_files(landed, FOLDER, n=5).collect()
    got = sorted((r["file_name"], r["row_index"], r["ip"]) for r in rows)
    want = (
        [("part-0.parquet", i, f"10.0.0.{i}") for i in range(2)]
        + [("part-4.parquet", 0, "10.0.0.5")]
        + [("part-6.parquet", i, f"10.0.0.{20 + i}") for i in range(5)]
    )
    assert got == want


def test_combined_preview_orders_by_path_then_position(landed):
    rows = files.preview_combined_files(landed, FOLDER, n=4).collect()
    assert [(r["file_name"], r["row_index"]) for r in rows] == [
        ("part-0.parquet", 0),
        ("part-0.parquet", 1),
        ("part-4.parquet", 0),
        ("part-6.parquet", 0),
    ]
    assert files.preview_combined_files(landed, FOLDER, n=0).count() == 0


def test_live_folder_union_matches_the_listing_union(spark, landed, tmp_path):
    folder = tmp_path / "raw-logs"
    (folder / "_temporary" / "0").mkdir(parents=True)
    (folder / "_spark_metadata").mkdir()
    for name, content in FILES.items():
        # The local file system would verify part-0 against the fake checksum.
        if not name.startswith("."):
            (folder / name).write_bytes(content)
    live = files.union_landed_folder(spark, str(folder))
    stored = files.union_part_files(landed, FOLDER)
    assert live.columns == stored.columns
    assert live.exceptAll(stored).count() == 0 and stored.exceptAll(live).count() == 0
    listing = files.read_landed_folder(spark, str(folder))
    audited = {r["file_name"]: r["status"] for r in files.audit_part_files(listing, str(folder)).collect()}
    assert audited == {k: v[0] for k, v in EXPECTED_STATUS.items() if k != "part-3.parquet"}


def test_live_folder_without_part_files_gives_no_rows(spark, tmp_path):
    (tmp_path / "empty").mkdir()
    listing = files.read_landed_folder(spark, str(tmp_path / "empty"))
    assert files.list_part_files(listing, str(tmp_path / "empty")).count() == 0
    assert files.audit_part_files(listing, str(tmp_path / "empty")).count() == 0
    assert files.union_landed_folder(spark, str(tmp_path / "empty")).count() == 0


def test_live_folder_preview_matches_the_listing_preview(spark, landed, tmp_path):
    folder = tmp_path / "raw-logs"
    folder.mkdir()
    for name, content in FILES.items():
        if name.startswith("part-") and "/" not in name:
            (folder / name).write_bytes(content)
    live = files.preview_landed_folder(spark, str(folder), n=5)
    stored = files.preview_part_files(landed, FOLDER, n=5)
    assert live.columns == stored.columns
    assert live.exceptAll(stored).count() == 0 and stored.exceptAll(live).count() == 0


def test_values_that_fit_no_column_leave_a_file_readable(spark):
    """Both files are made up: one has text in a number column, one a number over 32 bits."""
    tables = {
        "text": pa.table({"ip": ["a", "b"], "status_code": ["200", "teapot"]}),
        "wide": pa.table({"ip": ["c", "d"], "bytes_sent": [5, 3_000_000_000]}),
    }
    rows = [(f"{FOLDER}part-{n}.parquet", dt.datetime(2026, 3, 2), 1, _parquet(t)) for n, t in tables.items()]
    listing = spark.createDataFrame(rows, LANDED_FILE_SCHEMA)
    assert {r["status"] for r in files.audit_part_files(listing, FOLDER).collect()} == {"ok"}
    combined = {r["ip"]: (r["status_code"], r["bytes_sent"]) for r in files.union_part_files(listing, FOLDER).collect()}
    assert combined == {"a": (200, None), "b": (None, None), "c": (None, 5), "d": (None, None)}
    assert files.preview_part_files(listing, FOLDER, n=1).count() == 2
