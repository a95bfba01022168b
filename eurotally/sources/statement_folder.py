"""Read and write folders of statement files, with one file per upload.

IDs are parsed from file names of the form ``statement-<statement_id>-upload-<file_id>.csv``. Any other
file is treated as a separate statement, with a hash of its name as both IDs. Upload times come from the
optional Parquet table ``_uploads/register``, falling back to modification times for unregistered files.
Files with a compression suffix such as ``.gz`` are decompressed.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession

from eurotally.functions.cells import BYTE_ORDER_MARK, strip_byte_order_mark
from eurotally.functions.records import split_terminated_lines
from eurotally.functions.text import literal, matches
from eurotally.operators.grouping import summarize
from eurotally.operators.latest import latest_per_key
from eurotally.operators.lookup import broadcast_if_small
from eurotally.session import get_shuffle_partitions
from eurotally.sources.files import Folder, get_input_files
from eurotally.sources.records import (
    split_files_into_records,
    assemble_multiline_records,
)
from eurotally.sources.scratch import checkpoint, stage_to_parquet

WHOLE_FILE_BYTES = 16 * 2**20

UPLOAD_KEY = ["statement_id", "file_id"]
# When a statement has multiple uploads, the one that ranks highest by these columns is the latest.
UPLOAD_ORDER_COLUMNS = ("uploaded_at", "file_id")

_REGISTRY_PATH = "_uploads/register"
_REGISTRY_SCHEMA = (
    "file_id bigint, statement_id bigint, file_name string, uploaded_at timestamp_ntz"
)
# File extensions that Spark's text reader uses to select a compression codec.
_COMPRESSION_SUFFIX_PATTERN = r"\.(?:gz|bz2|deflate|lz4|snappy|zst)"
_FILE_NAME_PATTERN = rf"\Astatement-(-?[0-9]+)-upload-(-?[0-9]+)\.csv(?:{_COMPRESSION_SUFFIX_PATTERN})?\z"
# Spark returns percent-encoded file names.
_URL_DECODE_TEMPLATE = "url_decode(replace({}, '+', '%2B'))"
_DECODED_FILE_NAME = _URL_DECODE_TEMPLATE.format("_metadata.file_name")
_IS_COMPRESSED = matches("_metadata.file_name", f".*{_COMPRESSION_SUFFIX_PATTERN}")


class StatementFolder:
    """Reader for the statement files in ``path``. Files larger than ``whole_file_bytes`` are read in splits."""

    def __init__(
        self, spark: SparkSession, path: str, whole_file_bytes: int = WHOLE_FILE_BYTES
    ) -> None:
        self._spark = spark
        self._path = path
        # Treat all compressed files as large, since their uncompressed size is unknown.
        self._is_large = (
            f"(_metadata.file_size > {whole_file_bytes} OR {_IS_COMPRESSED})"
        )
        self._files = spark.read.format("binaryFile").load(path)

    def uploads(self) -> DataFrame:
        """Return ``file_id``, ``statement_id``, ``file_name`` and ``uploaded_at`` per upload, including empty files."""
        scanned_files = self._files.selectExpr(
            *_ids(),
            f"{_DECODED_FILE_NAME} AS file_name",
            "unix_millis(modificationTime) AS modified",
        )
        file_names = get_input_files(self._files).selectExpr(
            _URL_DECODE_TEMPLATE.format("substring_index(uri, '/', -1)")
            + " AS file_name"
        )
        listed_files = file_names.selectExpr(*_ids("file_name"), "file_name")
        folder = Folder(self._spark, self._path)
        if not folder.has(_REGISTRY_PATH):
            return _with_modification_times(listed_files, scanned_files, folder)
        registry = self._spark.read.schema(_REGISTRY_SCHEMA).parquet(
            f"{self._path}/{_REGISTRY_PATH}"
        )
        unregistered = listed_files.join(registry, UPLOAD_KEY, "left_anti")
        return (
            registry
            if unregistered.isEmpty()
            else registry.unionByName(
                _with_modification_times(unregistered, scanned_files, folder)
            )
        )

    def latest_lines(self) -> DataFrame:
        """Return the ``lines`` of each statement's latest upload."""
        return self.lines(get_latest_uploads(self.uploads()))

    def lines(self, uploads: DataFrame | None = None) -> DataFrame:
        """Return the non-empty lines of all files, or of the given ``uploads``, with their IDs and ``line_no``."""
        small_file_lines = split_files_into_lines(self._small_files(uploads))
        large_file_lines = self._large_files(uploads, "value")
        return (
            small_file_lines
            if large_file_lines is None
            else small_file_lines.unionByName(
                _strip_line_endings(_number_lines_across_splits(large_file_lines))
            )
        )

    def records(self, uploads: DataFrame | None = None) -> DataFrame:
        """Like ``lines``, but quoted cells may contain line breaks; see ``eurotally.sources.records``.

        The result is independent of split boundaries. Files are split only after an LF, so a file
        with CR-only line endings is read by a single task.
        """
        small_file_records = split_files_into_records(self._small_files(uploads))
        large_file_lines = self._large_files(
            uploads, f"explode({split_terminated_lines('concat(value, chr(10))')})"
        )
        return (
            small_file_records
            if large_file_lines is None
            else small_file_records.unionByName(
                assemble_multiline_records(
                    _number_lines_across_splits(large_file_lines), UPLOAD_KEY
                )
            )
        )

    def _small_files(self, uploads: DataFrame | None) -> DataFrame:
        file_texts = self._files.filter(f"NOT {self._is_large}").selectExpr(
            *_ids(), "CAST(content AS string) AS file_text"
        )
        if uploads is None:
            return file_texts
        # The scan packs files by size, grouping the largest together. The join's shuffle rebalances the partitions.
        return file_texts.repartition(
            get_shuffle_partitions(self._spark), *UPLOAD_KEY
        ).join(uploads, UPLOAD_KEY, "left_semi")

    def _large_files(
        self, uploads: DataFrame | None, value_expr: str
    ) -> DataFrame | None:
        """Apply ``value_expr`` to each LF-delimited line, adding its ``split`` and its position in it (``place``)."""
        if self._files.filter(self._is_large).isEmpty():
            return None
        lines = (
            self._spark.read.text(self._path, lineSep="\n")
            .filter(self._is_large)
            .selectExpr(
                *_ids(),
                "value",
                f"if({_IS_COMPRESSED}, NULL, _metadata.file_size) AS file_size",
                "_metadata.file_block_start AS split",
            )
            .selectExpr("* EXCEPT (value)", f"{value_expr} AS value")
            .selectExpr("*", "monotonically_increasing_id() AS place")
        )
        return stage_to_parquet(
            lines if uploads is None else lines.join(uploads, UPLOAD_KEY, "left_semi"),
            "large-files",
        )


def get_latest_uploads(uploads: DataFrame) -> DataFrame:
    """Return each statement's latest upload, even if it is malformed, without ``file_text``."""
    return latest_per_key(
        uploads.drop("file_text"), ["statement_id"], UPLOAD_ORDER_COLUMNS
    )


def split_files_into_lines(files: DataFrame) -> DataFrame:
    """Explode each ``file_text`` into one row per line, with ``line_no`` and ``line_text``.

    Lines end in LF or CRLF and are numbered from 1. Empty lines are dropped but count toward the numbering.
    """
    text_expr = f"replace({strip_byte_order_mark('file_text')}, '\\r\\n', '\\n')"
    return (
        files.selectExpr(
            "* EXCEPT (file_text)",
            f"posexplode(split({text_expr}, '\\n')) AS (place, line_text)",
        )
        .filter("line_text != ''")
        .selectExpr("* EXCEPT (place, line_text)", "place + 1L AS line_no", "line_text")
    )


def write_statement_folder(files: DataFrame, path: str) -> str:
    """Write uploads to a statement folder at ``path``, one file per upload, and return ``path``.

    Executors write each file under a temporary name and rename it once complete, so task
    retries are safe.
    """
    spark = files.sparkSession
    folder = Folder(spark, path)
    folder.create()
    uri = folder.arrow_uri()

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = arrow_fs.FileSystem.from_uri(uri)
        for batch in batches:
            for name, text in zip(
                batch["name"].to_pylist(), batch["text"], strict=True
            ):
                temp_path = f"{root}/_draft-{uuid.uuid4().hex}"
                with file_system.open_output_stream(temp_path) as stream:
                    stream.write(text.as_buffer())
                file_system.move(temp_path, f"{root}/{name}")
            yield batch.drop_columns(["name", "text"])

    output_files = files.repartition(
        get_shuffle_partitions(spark), "file_id"
    ).selectExpr(
        "file_id",
        "statement_id",
        "file_name",
        "uploaded_at",
        "concat('statement-', statement_id, '-upload-', file_id, '.csv') AS name",
        "coalesce(file_text, '') AS text",
    )
    output_files.mapInArrow(
        write_files, output_files.drop("name", "text").schema
    ).write.parquet(f"{path}/{_REGISTRY_PATH}")
    return path


def _with_modification_times(
    listed_files: DataFrame, scanned_files: DataFrame, folder: Folder
) -> DataFrame:
    """Add each listed file's modification time as ``uploaded_at``. Empty files are looked up on the executors."""
    uri = folder.arrow_uri()

    def fetch_modification_times(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            file_system, root = arrow_fs.FileSystem.from_uri(uri)
            file_infos = file_system.get_file_info(
                [f"{root}/{name}" for name in batch["file_name"].to_pylist()]
            )
            yield batch.append_column(
                "modified",
                pa.array([info.mtime_ns // 10**6 for info in file_infos], pa.int64()),
            )

    files = listed_files.join(
        scanned_files.select("file_name", "modified"), "file_name", "left"
    )
    empty_files = (
        files.filter("modified IS NULL")
        .drop("modified")
        .mapInArrow(fetch_modification_times, files.schema)
    )
    uploaded_at_expr = (
        "timestampadd(MILLISECOND, modified, timestamp_ntz'1970-01-01') AS uploaded_at"
    )
    files_with_mtime = files.filter("modified IS NOT NULL").union(empty_files)
    return files_with_mtime.selectExpr(
        "file_id", "statement_id", "file_name", uploaded_at_expr
    )


def _ids(file_name_expr: str = _DECODED_FILE_NAME) -> list[str]:
    return [
        f"""coalesce(try_cast(regexp_extract({file_name_expr}, {literal(_FILE_NAME_PATTERN)}, {group}) AS bigint),
                     xxhash64({file_name_expr})) AS {column}"""
        for column, group in (("file_id", 2), ("statement_id", 1))
    ]


def _number_lines_across_splits(lines: DataFrame) -> DataFrame:
    """Add each line's ``line_no``, and its file's ``last_line_no`` and ``bytes_counted``."""
    split_key = [*UPLOAD_KEY, "split"]
    file_window = f"PARTITION BY {', '.join(UPLOAD_KEY)}"
    split_stats = summarize(
        lines,
        split_key,
        "max(place) AS last_place",
        "count(*) AS lines",
        "sum(octet_length(value) + 1) AS bytes",
    ).selectExpr(
        *split_key,
        f"sum(lines) OVER ({file_window} ORDER BY split) - last_place AS shift",
        f"sum(lines) OVER ({file_window}) AS last_line_no",
        f"sum(bytes) OVER ({file_window}) AS bytes_counted",
    )
    return lines.join(
        broadcast_if_small(checkpoint(split_stats)), split_key
    ).selectExpr("*", "place + shift AS line_no")


def _strip_line_endings(numbered_lines: DataFrame) -> DataFrame:
    """Strip the CR left over from CRLF line endings and drop empty lines.

    The text reader hides the byte-order mark and whether the last line ends in LF, so this is inferred
    from the file size: counting one LF per line overcounts by one byte if the final LF is missing.
    If the size is unknown, the last line is assumed to end in LF.
    """
    is_unterminated = f"line_no = last_line_no AND file_size - (bytes_counted - 1) IN (0, {len(BYTE_ORDER_MARK.encode())})"
    ends_with_crlf = f"endswith(value, '\\r') AND ({is_unterminated}) IS NOT TRUE"
    text_expr = (
        f"if({ends_with_crlf}, left(value, length(value) - 1), value) AS line_text"
    )
    return numbered_lines.selectExpr(*UPLOAD_KEY, "line_no", text_expr).filter(
        "line_text != ''"
    )
