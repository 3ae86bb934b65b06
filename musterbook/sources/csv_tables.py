"""Write results as CSV, and read CSV tables whose files all share one header."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nullif

from musterbook.sources import files

# Quotes are escaped by doubling, backslashes are literal, and whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(
    df: DataFrame,
    folder: str,
    labels: Mapping[str, str] | None = None,
    null_text: str = "NULL",
) -> None:
    """Write ``df`` as CSV to a new folder, using ``labels`` to rename columns in the header.

    Each partition becomes one file with its own header, so sort order is preserved when the
    files are read in file name order.
    """
    renamed_df = df.withColumnsRenamed(dict(labels or {}))
    renamed_df.write.csv(str(folder), nullValue=null_text, lineSep="\n", **_CSV_OPTIONS)


def scan_csv(
    spark: SparkSession,
    path: str,
    headers: Sequence[str],
    quoted_line_breaks: bool = True,
    keep_empty_text: bool = False,
) -> DataFrame:
    """Read the columns named in ``headers`` as strings, in the order given.

    Other columns and empty lines are ignored. Empty fields are read as null, but with
    ``keep_empty_text`` a quoted empty field is read as an empty string, matching :func:`write_csv`.
    A missing column, a mismatched file header or a record with the wrong field count is an error.
    Disabling ``quoted_line_breaks`` lets Spark split a large file across tasks.
    """
    pattern = files.literal_pattern(path)
    df = spark.read.csv(
        pattern,
        # Read the schema separately: the multiline reader would glob the path twice to find the header.
        spark.read.csv(pattern, **_CSV_OPTIONS).schema,
        multiLine=quoted_line_breaks,
        enforceSchema=False,
        mode="FAILFAST",
        # Spark requires a null marker, so use a random sentinel that will not occur in the data.
        nullValue=uuid.uuid4().hex,
        **_CSV_OPTIONS,
    )
    if missing_columns := [header for header in headers if header not in df.columns]:
        raise ValueError(f"{path} has no column {', '.join(missing_columns)}")
    columns = [col("`" + header.replace("`", "``") + "`") for header in headers]
    if not keep_empty_text:
        columns = [nullif(column, lit("")) for column in columns]
    return df.select(*columns).toDF(*headers)
