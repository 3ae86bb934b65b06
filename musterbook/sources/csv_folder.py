"""Read a folder of UTF-8 CSV files into a DataFrame of file contents, splitting large files."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    greatest,
    lit,
    ltrim,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    struct,
    substr,
    url_decode,
    when,
)

from musterbook.functions.csv_text import can_close_quotes, ends_inside_quotes
from musterbook.operators.joins import lookup_join
from musterbook.operators.ordering import (
    RangePartitionedWindow,
    last_non_null_before,
    with_row_number,
    running_sum,
)
from musterbook.operators.rows import union_by_name
from musterbook.sources import files
from musterbook.workspace import materialize, store_sized

MAX_WHOLE_FILE_BYTES = 64 << 20
RECORDS_PER_PART = 10_000

# Number of records in the file that precede this part. Only present if some file was split.
RECORD_OFFSET_COLUMN = "records_before"

# A file's kind is its top-level subfolder, or its base name if it is directly under the root.
_KIND_PATTERN = r"^[^/]*(?=/|\.csv$)"
_LINE_PATTERN = r"[^\r\n]*+(?:\r\n?|\n)"


def _load_files(
    spark: SparkSession, folder: str, file_format: str, **options: str
) -> DataFrame:
    return spark.read.load(
        str(folder),
        file_format,
        pathGlobFilter="*.csv",
        recursiveFileLookup=True,
        **options,
    )


def _concat_lines(condition: Column) -> Column:
    lines = collect_list(when(condition, struct("position", "line")))
    return array_join(sort_array(lines)["line"], "")


def _read_lines(text_df: DataFrame, metadata_columns: list[Column]) -> DataFrame:
    """Return one row per ``line``, with ``metadata_columns`` and an ascending ``position``.

    Each line keeps its terminator: LF, CRLF or a lone CR.
    """
    read_order = struct("_metadata.file_block_start", monotonically_increasing_id())
    line_array = regexp_extract_all(concat("value", lit("\n")), lit(_LINE_PATTERN), 0)
    return (
        text_df.select(*metadata_columns, read_order.alias("arrival"), "value")
        .select("*", posexplode(line_array).alias("piece", "line"))
        .withColumn("position", struct("arrival", "piece"))
        .drop("arrival", "piece", "value")
    )


def _add_record_counts(lines_df: DataFrame) -> DataFrame:
    """Add ``begun``, the running count of records started per file, and drop empty lines.

    A line starts a record unless it begins inside a quoted field. Evaluating a line from both
    initial quote states shows whether it resets the state to a fixed value, preserves it or
    toggles it. The state at any line therefore follows from the last reset and the number of
    toggles since, so each task only needs one range partition of a file.
    """
    line = col("line")
    end_state_from_outside, end_state_from_inside = (
        ends_inside_quotes(line, in_quotes) for in_quotes in (False, True)
    )
    closing_lines_by_file = lines_df.filter(can_close_quotes(line)).groupBy("file_name")
    last_closing_df = store_sized(
        closing_lines_by_file.agg(F.max("position").alias("last_closing"))
    )
    transitions_df = lookup_join(
        lines_df, last_closing_df, "file_name", "left"
    ).withColumns(
        {
            "flips": (end_state_from_outside & ~end_state_from_inside).cast("int"),
            "settles": when(
                end_state_from_outside == end_state_from_inside,
                end_state_from_outside.cast("int"),
            ),
        }
    )
    window = RangePartitionedWindow(lines_df, ["file_name"], ["position"])
    toggle_counts_df = window.compute(
        transitions_df, keep_slices=True, all_flips=running_sum("flips")
    )
    reset_points_df = toggle_counts_df.withColumn(
        "anchor", col("settles") + col("all_flips")
    )
    parity = coalesce("last_anchor", lit(0)) + col("all_flips") - col("flips")
    # An unterminated quote does not open a field, so it cannot consume the rest of the file.
    has_closing_quote = coalesce(col("position") <= col("last_closing"), lit(False))
    is_record_start = ~((parity % 2 == 1) & has_closing_quote)
    flagged_df = (
        window.compute(
            reset_points_df,
            keep_slices=True,
            last_anchor=last_non_null_before("anchor"),
        )
        .filter(~(is_record_start & line.isin("\n", "\r\n", "\r")))
        .select(*lines_df.columns, is_record_start.cast("int").alias("begins"))
    )
    return window.compute(materialize(flagged_df), begun=running_sum("begins"))


def _split_into_parts(lines_df: DataFrame, records_per_part: int) -> DataFrame:
    """Group the lines of large files into parts of complete records, prepending the header to each."""
    numbered_df = materialize(_add_record_counts(lines_df))
    record_no = col("begun") - 1
    record_offset = greatest(record_no - 1, lit(0))
    part_offset = (record_offset - record_offset % records_per_part).alias(
        RECORD_OFFSET_COLUMN
    )
    headers_df = numbered_df.groupBy("file_name").agg(
        _concat_lines(record_no == 0).alias("header")
    )
    bodies_df = numbered_df.groupBy("file_name", "sent_at", part_offset).agg(
        _concat_lines(record_no > 0).alias("body")
    )
    return lookup_join(bodies_df, store_sized(headers_df), "file_name").select(
        "file_name",
        "sent_at",
        concat_ws("\n", "header", "body").alias("content"),
        RECORD_OFFSET_COLUMN,
    )


def _relative_file_name(uri_column: str, root: str) -> Column:
    uri_path = regexp_replace(uri_column, r"\A[^:/]+:(//[^/]*)?", "")
    path = url_decode(replace(uri_path, lit("+"), lit("%2B")))
    return substr(path, lit(len(root) + 2)).alias("file_name")


def _extract_kind() -> Column:
    return regexp_extract("file_name", _KIND_PATTERN, 0).alias("kind")


def _assign_file_ids(
    files_df: DataFrame, root: str, required_kinds: Iterable[str]
) -> DataFrame:
    """Return file_name and file_id for every input file, numbered from 1 in path order."""
    file_names_df = store_sized(
        files.input_paths(files_df).select(_relative_file_name("path", root))
    )
    if missing_kinds := set(required_kinds):
        kind_rows = (
            file_names_df.select(_extract_kind())
            .filter(col("kind").isin(*missing_kinds))
            .distinct()
            .collect()
        )
        if missing_kinds := missing_kinds.difference(row.kind for row in kind_rows):
            raise ValueError(
                f"{root} has no CSV file for {', '.join(sorted(missing_kinds))}"
            )
    return store_sized(
        with_row_number(file_names_df, [], ["file_name"], "file_id", like=file_names_df)
    )


def read_csv_folder(
    spark: SparkSession,
    folder: str,
    required_kinds: Iterable[str] = (),
    max_whole_bytes: int = MAX_WHOLE_FILE_BYTES,
    records_per_part: int = RECORDS_PER_PART,
) -> DataFrame:
    """Read ``<folder>/<kind>.csv`` and ``<folder>/<kind>/**/*.csv``, numbering files in path order.

    A file of up to ``max_whole_bytes`` becomes one row. A larger file is read in parallel and split
    into several rows, which together contain exactly the same records as the whole file.
    """
    files_df = _load_files(spark, folder, "binaryFile")
    root = files.absolute_path(spark, folder)
    file_ids_df = _assign_file_ids(files_df, root, required_kinds)
    metadata_columns = [
        _relative_file_name("_metadata.file_path", root),
        col("_metadata.file_modification_time").alias("sent_at"),
    ]

    is_large = col("_metadata.file_size") > max_whole_bytes
    text = ltrim(col("content").cast("string"), lit("\N{BYTE ORDER MARK}"))
    content_dfs = [
        files_df.filter(~is_large).select(*metadata_columns, text.alias("content")),
        # Spark lists zero-byte files but returns no rows for them.
        file_ids_df.select("file_name").join(
            files_df.select(*metadata_columns), "file_name", "left_anti"
        ),
    ]
    if not files_df.filter(is_large).isEmpty():
        lines_df = _read_lines(
            _load_files(spark, folder, "text", lineSep="\n").filter(is_large),
            metadata_columns,
        )
        content_dfs.append(_split_into_parts(materialize(lines_df), records_per_part))
    # The kind is derived from the path, so filtering on it prunes other files without opening them.
    numbered_df = lookup_join(
        union_by_name(content_dfs).select(_extract_kind(), "*"),
        file_ids_df,
        "file_name",
    )
    return numbered_df.select("file_id", *numbered_df.drop("file_id").columns).fillna(0)
