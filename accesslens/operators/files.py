"""Landed-folder inspection: list, audit, combine and preview part files.

The input is a folder listing with each file's bytes, shaped like Spark's
``binaryFile`` source (``path``, ``modificationTime``, ``length``,
``content``), so the same code serves a live folder and a stored listing.

Listing is a filter on path text. The other steps decode Parquet bytes,
which no built-in expression can do, so they run Arrow inside the tasks
(``mapInArrow``): each task decodes the files of its own rows, one file at
a time and batch by batch, and a file that fails to decode is reported for
that file alone instead of failing the job. Spark caps each Arrow batch
sent to Python by bytes (``spark.sql.execution.arrow.maxBytesPerBatch``),
so a batch holds few large files rather than thousands; a single file must
stay under the 2 GiB limit of one binary value.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.errors import AnalysisException

from accesslens.schemas import LANDED_FILE_SCHEMA, PART_FILE_ROW_SCHEMA

DEFAULT_DIRECTORY = "/data/raw-logs/"
STATUS_OK = "ok"
STATUS_EMPTY = "empty"
STATUS_UNREADABLE = "unreadable"
DEFAULT_PREVIEW_ROWS = 5

# Arrow types of the combined part-file rows, matching PART_FILE_ROW_SCHEMA.
_ROW_ARROW_SCHEMA = pa.schema(
    [
        ("timestamp", pa.string()),
        ("ip", pa.string()),
        ("endpoint", pa.string()),
        ("user_agent", pa.string()),
        ("status_code", pa.int32()),
        ("response_time", pa.float64()),
        ("bytes_sent", pa.int32()),
        ("trace_id", pa.string()),
    ]
)
_READ_BATCH_ROWS = 65_536


def read_landed_folder(spark: SparkSession, directory: str) -> DataFrame:
    """List a live folder with file bytes, shaped like a stored listing.

    Only ``part-*.parquet`` names directly inside are read, matched by a
    pattern so that a streaming sink's commit log does not hide any.
    Spark's ``binaryFile`` source skips zero-byte files, so an audit of a
    live folder does not see them.
    """
    pattern = f"{_folder_prefix(directory)}part-*.parquet"
    try:
        return spark.read.format("binaryFile").load(pattern)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return spark.createDataFrame([], LANDED_FILE_SCHEMA)


def union_landed_folder(spark: SparkSession, directory: str) -> DataFrame:
    """Rows of the readable part files of a live folder, in one native scan.

    The scalable twin of ``union_part_files`` for a folder on storage: the
    vectorised Parquet reader splits files by row group, the declared schema
    aligns columns by name (``trace_id`` is NULL where a file lacks it), and
    ``ignoreCorruptFiles`` skips files that are not readable Parquet, which
    ``audit_part_files`` reports. Files are matched by a ``part-*.parquet``
    pattern, so a streaming sink's commit log does not hide files it has
    not committed; read the folder itself to see committed files only.
    """
    pattern = f"{_folder_prefix(directory)}part-*.parquet"
    try:
        return spark.read.schema(PART_FILE_ROW_SCHEMA).option("ignoreCorruptFiles", "true").parquet(pattern)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return spark.createDataFrame([], PART_FILE_ROW_SCHEMA)


def preview_landed_folder(
    spark: SparkSession, directory: str, n: int = DEFAULT_PREVIEW_ROWS
) -> DataFrame:
    """First ``n`` stored rows of each readable part file of a live folder.

    The native twin of ``preview_part_files``: Spark's reader exposes each
    row's file and 0-based position in it (``_metadata``), so the preview is
    a filter on the position, with no file decoded in Python. The filter
    cannot skip row groups, so every part file is read once, in parallel.
    """
    if n < 0:
        raise ValueError("n must be >= 0")
    rows = union_landed_folder(spark, directory)
    return rows.where(F.col("_metadata.row_index") < n).select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.row_index").alias("row_index"),
        *ROW_COLUMNS,
    )


def _folder_prefix(directory: str) -> str:
    return directory.rstrip("/") + "/"


def _base_name() -> F.Column:
    return F.substring_index(F.col("path"), "/", -1)


def _listed(files: DataFrame, directory: str) -> DataFrame:
    """Rows of part files directly inside ``directory``, with ``file_name``."""
    prefix = _folder_prefix(directory)
    name = _base_name()
    parent = F.expr("substring(path, 1, length(path) - length(substring_index(path, '/', -1)))")
    same_folder = parent == F.lit(prefix)
    if prefix.startswith("/"):
        # Spark lists local files as file:/... URIs.
        same_folder = same_folder | (parent == F.lit("file:" + prefix))
    matched = same_folder & name.startswith("part-") & name.endswith(".parquet")
    return files.where(matched).withColumn("file_name", name)


def list_part_files(files: DataFrame, directory: str = DEFAULT_DIRECTORY) -> DataFrame:
    """Parquet part files directly inside ``directory``, with their sizes.

    A file matches when its parent folder is exactly ``directory`` and its
    base name starts with ``part-`` and ends with ``.parquet`` (case
    sensitive). Checksums, metadata, commit logs and files in subfolders
    such as ``_temporary/`` do not match; zero-byte files do.
    """
    return _listed(files, directory).select("path", "file_name", "length")


def _open(content: bytes) -> pq.ParquetFile:
    return pq.ParquetFile(io.BytesIO(content))


def _fitted(column: pa.Array, kind: pa.DataType) -> pa.Array:
    """``column`` as ``kind``; single values that do not fit it become NULL."""
    try:
        return column.cast(kind)
    except (pa.ArrowInvalid, pa.ArrowNotImplementedError):
        return pa.array([_fitted_value(value, kind) for value in column], kind)


def _fitted_value(value: pa.Scalar, kind: pa.DataType):
    try:
        return value.cast(kind).as_py()
    except (pa.ArrowInvalid, pa.ArrowNotImplementedError):
        return None


def _aligned(batch: pa.RecordBatch) -> pa.RecordBatch:
    """A decoded batch with the combined columns, missing ones as NULL."""
    columns = []
    for field in _ROW_ARROW_SCHEMA:
        index = batch.schema.get_field_index(field.name)
        if index < 0:
            columns.append(pa.nulls(batch.num_rows, type=field.type))
        else:
            columns.append(_fitted(batch.column(index), field.type))
    return pa.RecordBatch.from_arrays(columns, schema=_ROW_ARROW_SCHEMA)


def _check_file(content: bytes) -> tuple[str, int | None, str | None]:
    """(status, n_rows, error) of one file, decoding every row of it."""
    try:
        handle = _open(content)
        n_rows = 0
        for batch in handle.iter_batches(batch_size=_READ_BATCH_ROWS):
            n_rows += batch.num_rows
    except Exception as exc:  # any failure to decode means unreadable
        message = f"{type(exc).__name__}: {exc}".strip()
        return STATUS_UNREADABLE, None, message or type(exc).__name__
    return (STATUS_OK if n_rows > 0 else STATUS_EMPTY), n_rows, None


def _audit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        paths = batch.column("path").to_pylist()
        names = batch.column("file_name").to_pylist()
        contents = batch.column("content").to_pylist()
        statuses, counts, errors = [], [], []
        for content in contents:
            status, n_rows, error = _check_file(content or b"")
            statuses.append(status)
            counts.append(n_rows)
            errors.append(error)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(paths, pa.string()),
                pa.array(names, pa.string()),
                pa.array(statuses, pa.string()),
                pa.array(counts, pa.int64()),
                pa.array(errors, pa.string()),
            ],
            names=["path", "file_name", "status", "n_rows", "error"],
        )


AUDIT_SCHEMA = "path STRING, file_name STRING, status STRING, n_rows BIGINT, error STRING"


def audit_part_files(files: DataFrame, directory: str = DEFAULT_DIRECTORY) -> DataFrame:
    """Status of every listed part file: ``ok``, ``empty`` or ``unreadable``.

    ``ok`` files decode and hold rows, ``empty`` files decode and hold none,
    anything else (zero bytes, text, truncated Parquet, undecodable pages)
    is ``unreadable`` with the decoder's message in ``error``.
    """
    listed = _listed(files, directory).select("path", "file_name", "content")
    return listed.mapInArrow(_audit_batches, AUDIT_SCHEMA)


def _row_batches(
    batches: Iterator[pa.RecordBatch], limit: int | None
) -> Iterator[pa.RecordBatch]:
    """Rows of every decodable file, tagged with path, name and position."""
    for batch in batches:
        paths = batch.column("path").to_pylist()
        names = batch.column("file_name").to_pylist()
        contents = batch.column("content").to_pylist()
        for path, name, content in zip(paths, names, contents):
            status, _, _ = _check_file(content or b"")
            if status == STATUS_UNREADABLE:
                continue
            position = 0
            read_size = _READ_BATCH_ROWS if limit is None else max(1, min(limit, _READ_BATCH_ROWS))
            for part in _open(content).iter_batches(batch_size=read_size):
                if limit is not None and position >= limit:
                    break
                if limit is not None:
                    part = part.slice(0, limit - position)
                if part.num_rows == 0:
                    continue
                aligned = _aligned(part)
                n = aligned.num_rows
                tags = [
                    pa.array([path] * n, pa.string()),
                    pa.array([name] * n, pa.string()),
                    pa.array(range(position, position + n), pa.int64()),
                ]
                yield pa.RecordBatch.from_arrays(
                    tags + list(aligned.columns),
                    names=["path", "file_name", "row_index"] + aligned.schema.names,
                )
                position += n


_TAGGED_ROW_SCHEMA = "path STRING, file_name STRING, row_index BIGINT, " + ", ".join(
    f"{f.name} {f.dataType.simpleString()}" for f in PART_FILE_ROW_SCHEMA.fields
)
ROW_COLUMNS = tuple(f.name for f in PART_FILE_ROW_SCHEMA.fields)


def _tagged_rows(files: DataFrame, directory: str, limit: int | None) -> DataFrame:
    listed = _listed(files, directory).select("path", "file_name", "content")
    return listed.mapInArrow(lambda it: _row_batches(it, limit), _TAGGED_ROW_SCHEMA)


def union_part_files(files: DataFrame, directory: str = DEFAULT_DIRECTORY) -> DataFrame:
    """All rows of every readable part file, columns aligned by name.

    Unreadable files are skipped (the audit reports them); rows keep their
    repeats and values, except that a value which does not fit its column's
    type, such as text in ``status_code``, becomes NULL; ``trace_id`` is NULL for files without it.
    """
    return _tagged_rows(files, directory, None).select(*ROW_COLUMNS)


def preview_part_files(
    files: DataFrame, directory: str = DEFAULT_DIRECTORY, n: int = DEFAULT_PREVIEW_ROWS
) -> DataFrame:
    """The first ``n`` stored rows of each readable, non-empty part file."""
    if n < 0:
        raise ValueError("n must be >= 0")
    return _tagged_rows(files, directory, n).select("file_name", "row_index", *ROW_COLUMNS)


def preview_combined_files(
    files: DataFrame, directory: str = DEFAULT_DIRECTORY, n: int = DEFAULT_PREVIEW_ROWS
) -> DataFrame:
    """The first ``n`` rows of all part files in (path, position) order.

    Only a file's first ``n`` rows can be among the first ``n`` overall, so
    each task decodes at most ``n`` rows per file and a top-k picks the
    result without sorting every row.
    """
    if n < 0:
        raise ValueError("n must be >= 0")
    firsts = _tagged_rows(files, directory, n)
    ordered = firsts.orderBy(F.col("path").asc(), F.col("row_index").asc()).limit(n)
    return ordered.select("file_name", "row_index", *ROW_COLUMNS)
