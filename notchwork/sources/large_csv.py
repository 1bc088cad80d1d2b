"""Parallel reader for large CSV files with multiline quoted fields.

Spark can split such a file at any line, but a task cannot tell whether its first line is inside a quoted field. That
quote state depends on the preceding byte ranges, so the file is read in two passes. The first summarizes each range:
its byte and line counts, plus its final quote state and record count for both possible initial states. A prefix scan
over the summaries gives each range its initial state and offsets, and the second pass assembles lines into records.
Only the few records that cross a range or batch boundary are shuffled.

In a well-formed file the quote state is the parity of the preceding quotes. Here a quote counts only if it opens or
closes a field, so a stray quote, as in ``5" disk``, corrupts one record rather than the rest of the file.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import suppress
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from notchwork.functions.csv_fields import missing_to_null, split_record
from notchwork.sources.folders import materialize, temporary_folder_path
from notchwork.sources.source_files import list_source_files

PLACE = ["record_no", "byte_offset", "first_line"]
# Above this count the range size grows with the input, which bounds the size of the broadcast offsets table.
MAX_RANGES = 2**19
MIN_RANGE_BYTES = 2**16
# Longer records are assumed to be caused by an unclosed quote.
MAX_RECORD_BYTES = 2**28

_QUOTED_TEXT = '(?:[^"]++|"")*+'
_TO_AN_OPEN_FIELD = rf'(?:(?:"{_QUOTED_TEXT}"|(?!"))[^,]*+,)*+"{_QUOTED_TEXT}\z'
_SUMMARY = (
    "file string, start long, size long, n_bytes long, n_lines long, "
    "opens boolean, stays_open boolean, records_if_closed long, records_if_open long"
)
_PIECE = "file string, record_no long, byte_offset long, first_line long, record binary, is_whole boolean"
_AT_START = ("starts_open", "bytes_before", "lines_before", "records_before")
_BYTE_ORDER_MARK = 3


class MalformedCsvError(ValueError):
    """Raised when a CSV file cannot be split into records."""


def get_max_split_bytes(spark: SparkSession) -> int:
    """Return the maximum input split size in bytes (``spark.sql.files.maxPartitionBytes``)."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def read_records(
    spark: SparkSession, paths: Sequence[str], range_bytes: int | None = None
) -> DataFrame:
    """Read each raw ``record`` of UTF-8 files with its ``file`` and ``PLACE`` columns, regardless of range boundaries.

    ``record_no`` is 0 for a file's header. ``byte_offset`` is the record's offset in the file, and ``first_line`` is
    its 1-based starting line, counted by line feeds. Records end at LF or CRLF, which is stripped, or at end of file.
    """
    total_bytes = sum(
        file.size for path in paths for file in list_source_files(spark, path)
    )
    default_range_bytes = min(
        max(total_bytes // spark.sparkContext.defaultParallelism + 1, MIN_RANGE_BYTES),
        get_max_split_bytes(spark),
    )
    lines_df = _lines(
        _create_fixed_split_session(
            spark, max(range_bytes or default_range_bytes, total_bytes // MAX_RANGES)
        ),
        paths,
    )

    offsets_df = _compute_range_offsets(
        materialize(lines_df.drop("line").mapInArrow(_summarise_ranges, _SUMMARY))
    )
    assembled_df = (
        lines_df.drop("size")
        .join(F.broadcast(offsets_df), ["file", "start"], "left")
        .mapInArrow(_join_lines, _PIECE)
    )
    folder = temporary_folder_path(spark)
    assembled_df.write.partitionBy("is_whole").parquet(folder)
    fragments_df = (
        spark.read.schema(_PIECE)
        .parquet(folder)
        .withColumn("record", F.col("record").cast("string"))
    )

    records_df = (
        fragments_df.where("is_whole")
        .drop("is_whole")
        .unionByName(_merge_record_fragments(fragments_df.where("NOT is_whole")))
    )
    record = F.col("record")
    stripped_record = F.when(
        record.endswith("\r"), F.left(record, F.length(record) - 1)
    ).otherwise(record)
    return records_df.withColumn("record", stripped_record)


def read_string_columns(
    spark: SparkSession, paths: Sequence[str], names: Sequence[str]
) -> DataFrame:
    """Read files with the header ``names`` as string columns, plus ``_file`` and a ``_row`` that increases per file.

    Returns the same rows as Spark's CSV reader: blank lines are skipped, and any other malformed record fails the job.
    """
    fields = F.col("fields")
    is_header = F.col("record_no") == 0
    # Match by prefix because Spark generates names for blank and duplicate header fields.
    name_matches = F.zip_with(
        fields,
        F.lit(list(names)),
        lambda actual, expected: F.lower(expected).startswith(F.lower(actual)),
    )
    is_valid = (F.array_size(fields) == len(names)) & (
        ~is_header | F.forall(name_matches, lambda is_match: is_match)
    )
    error_message = F.format_string(
        "Line %d of %s does not fit the header", "first_line", "file"
    )
    return (
        read_records(spark, paths)
        .withColumn("fields", split_record(F.col("record"), stray_quotes=True))
        .where(
            F.when(F.col("record") == "", False)
            .when(is_valid, ~is_header)
            .otherwise(F.raise_error(error_message))
        )
        .select(
            *(missing_to_null(fields[i]).alias(name) for i, name in enumerate(names)),
            F.col("file").alias("_file"),
            F.col("record_no").alias("_row"),
        )
    )


def _create_fixed_split_session(spark: SparkSession, range_bytes: int) -> SparkSession:
    """Create an isolated session in which both passes get the same splits, even if the executor count changes."""
    session = spark.newSession()
    defaults = session.conf.getAll
    for key, value in spark.conf.getAll.items():
        if defaults.get(key) != value:
            # Application-level configs cannot be set per session and do not need to be copied.
            with suppress(AnalysisException):
                session.conf.set(key, value)
    for key in ("maxPartitionBytes", "openCostInBytes"):
        session.conf.set(f"spark.sql.files.{key}", range_bytes)
    return session


def _lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read lines and flag those ending inside quotes: ``opens`` if the line starts a record, else ``stays_open``."""
    line = F.col("value")
    has_quotes = line.contains('"')
    return spark.read.text(list(paths), lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("start"),
        F.col("_metadata.file_size").alias("size"),
        (F.octet_length(line).cast("long") + 1).alias("n_bytes"),
        (has_quotes & line.rlike(rf"\A{_TO_AN_OPEN_FIELD}")).alias("opens"),
        (
            ~has_quotes
            | line.rlike(rf'\A{_QUOTED_TEXT}(?:\z|"[^,]*+,{_TO_AN_OPEN_FIELD})')
        ).alias("stays_open"),
        line.cast("binary").alias("line"),
    )


def _group_by_range(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[str, int], Iterator[pa.RecordBatch]]]:
    """Group a task's lines by byte range, keyed by file and start offset."""

    def split_batches_by_range() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            file_ids = batch["file"].dictionary_encode().indices.to_numpy()
            starts = batch["start"].to_numpy()
            boundaries = np.flatnonzero(np.diff(file_ids) | np.diff(starts)) + 1
            yield from (
                batch[begin:end]
                for begin, end in pairwise([0, *boundaries, len(batch)])
            )

    return groupby(
        split_batches_by_range(),
        lambda lines: (lines["file"][0].as_py(), lines["start"][0].as_py()),
    )


def _quote_state_after_lines(lines: pa.RecordBatch, initial_state: bool) -> np.ndarray:
    """Return whether a quoted field is open after each line. A line preserves, toggles or resets the quote state."""
    opens, stays_open = (
        lines[name].to_numpy(zero_copy_only=False) for name in ("opens", "stays_open")
    )
    toggle_parity = np.logical_xor.accumulate(opens & ~stays_open)
    last_reset_index = np.maximum.accumulate(
        np.where(opens == stays_open, np.arange(len(lines)), -1)
    )
    return (
        np.where(
            last_reset_index >= 0,
            (opens ^ toggle_parity)[last_reset_index],
            initial_state,
        )
        ^ toggle_parity
    )


def _summarise_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for (file, start), range_batches in _group_by_range(batches):
        n_bytes, n_lines, is_open, n_records = 0, 0, [False, True], [0, 0]
        for lines in range_batches:
            n_bytes = n_bytes + pc.sum(lines["n_bytes"]).as_py()
            n_lines = n_lines + len(lines)
            open_after = [
                _quote_state_after_lines(lines, initial_state)
                for initial_state in is_open
            ]
            is_open = [bool(states[-1]) for states in open_after]
            n_records = [
                count + int((~states).sum())
                for count, states in zip(n_records, open_after, strict=True)
            ]
        summary = (
            file,
            start,
            lines["size"][0].as_py(),
            n_bytes,
            n_lines,
            *is_open,
            *n_records,
        )
        yield pa.record_batch(
            [[value] for value in summary],
            [field.split()[0] for field in _SUMMARY.split(",")],
        )


def _compute_range_offsets(summaries_df: DataFrame) -> DataFrame:
    """Compute each range's initial quote state (``starts_open``) and the bytes, lines and complete records before it."""
    file_window = Window.partitionBy("file")
    preceding_window = file_window.orderBy("start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    opens = F.col("opens")
    toggles = (F.col("opens") & ~F.col("stays_open")).cast("int")
    reset_state = F.when(
        opens == F.col("stays_open"), opens.cast("int") + F.col("flips_before")
    )
    n_records = F.when(F.col("starts_open"), F.col("records_if_open")).otherwise(
        F.col("records_if_closed")
    )
    # The line reader strips the byte order mark, and the last line's size includes a line feed even if it has none.
    unread_bytes = F.col("size") - F.sum("n_bytes").over(file_window)
    bom_bytes = F.when(
        unread_bytes.between(_BYTE_ORDER_MARK - 1, _BYTE_ORDER_MARK), _BYTE_ORDER_MARK
    ).otherwise(0)
    return (
        summaries_df.withColumn(
            "flips_before", F.zeroifnull(F.sum(toggles).over(preceding_window))
        )
        .withColumn(
            "starts_open",
            (
                F.zeroifnull(F.last(reset_state, True).over(preceding_window))
                + F.col("flips_before")
            )
            % 2
            == 1,
        )
        .select(
            "file",
            "start",
            "starts_open",
            (F.zeroifnull(F.sum("n_bytes").over(preceding_window)) + bom_bytes).alias(
                "bytes_before"
            ),
            F.zeroifnull(F.sum("n_lines").over(preceding_window)).alias("lines_before"),
            F.zeroifnull(F.sum(n_records).over(preceding_window)).alias(
                "records_before"
            ),
        )
    )


def _join_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate each record's lines within a batch. ``is_whole`` is false if the result is only a fragment."""
    for _, range_batches in _group_by_range(batches):
        running_state = None
        for lines in range_batches:
            initial_state = (lines[name][0].as_py() for name in _AT_START)
            is_open, n_bytes, n_lines, n_records = running_state or initial_state
            open_after = _quote_state_after_lines(lines, is_open)
            line_sizes = lines["n_bytes"].to_numpy()
            open_before = np.append(is_open, open_after[:-1])
            record_starts = np.flatnonzero(np.append(True, ~open_before[1:]))
            boundaries = np.append(record_starts, len(lines))
            yield pa.record_batch(
                {
                    "file": lines["file"].take(record_starts),
                    "record_no": n_records + np.arange(len(record_starts)),
                    "byte_offset": n_bytes
                    + (np.cumsum(line_sizes) - line_sizes)[record_starts],
                    "first_line": n_lines + record_starts + 1,
                    "record": pc.binary_join(
                        pa.ListArray.from_arrays(boundaries, lines["line"]), b"\n"
                    ),
                    "is_whole": ~open_before[record_starts]
                    & ~open_after[boundaries[1:] - 1],
                }
            )
            running_state = (
                open_after[-1],
                n_bytes + line_sizes.sum(),
                n_lines + len(lines),
                n_records + (~open_after).sum(),
            )


def _merge_record_fragments(fragments_df: DataFrame) -> DataFrame:
    grouped = fragments_df.groupBy("file", "record_no")
    position_aggs = [F.min(name).alias(name) for name in ("byte_offset", "first_line")]
    sizes_df = grouped.agg(
        *position_aggs, F.sum(F.octet_length("record")).alias("n_bytes")
    )
    if oversized_record := sizes_df.where(F.col("n_bytes") > MAX_RECORD_BYTES).first():
        location = f"line {oversized_record.first_line} of {oversized_record.file}"
        raise MalformedCsvError(
            f"The record at {location} has {oversized_record.n_bytes} bytes; is a quote left open?"
        )
    sorted_fragments = F.sort_array(F.collect_list(F.struct("byte_offset", "record")))[
        "record"
    ]
    return grouped.agg(
        *position_aggs, F.concat_ws("\n", sorted_fragments).alias("record")
    )
