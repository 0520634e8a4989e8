"""Text, CSV and Parquet sinks. A failed write always fails the job."""

import posixpath
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone
from typing import Any
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from tallygrove.sources.files import HadoopFolder
from tallygrove.sources.readers import CSV_OPTIONS, read_csv
from tallygrove.sources.workspace import checkpoint, materialize


def require_new_path(spark: SparkSession, path: str) -> None:
    """Fail fast if the output path already exists, before any work is done."""
    if HadoopFolder(spark, path).exists():
        raise FileExistsError(f"{path} already exists")


def write_lines(df: DataFrame, line_col: Column | str, path: str) -> None:
    """Write one text line per row, in parallel, to a directory that must not exist yet."""
    df.select(line_col).write.text(path)


def materialize_sorted_report(
    df: DataFrame, sort_cols: Sequence[Column | str]
) -> DataFrame:
    """Checkpoint a report as a single sorted partition for `write_report` or `write_csv_file`."""
    # Unlike coalesce(1), repartition(1) preserves upstream parallelism.
    return checkpoint(df.repartition(1).sortWithinPartitions(*sort_cols))


def write_report(report_df: DataFrame, line_col: Column | str, path: str) -> None:
    """Write `materialize_sorted_report` output as one text file in a new directory and print it."""
    write_lines(report_df, line_col, path)
    for (text,) in report_df.select(line_col).toLocalIterator():
        print(text)


def write_csv_file(report_df: DataFrame, path: str) -> None:
    """Write `materialize_sorted_report` output to `path` as a single CSV file with a header.

    An existing file is replaced only after the write completes.
    """
    spark = report_df.sparkSession
    parent, name = posixpath.split(path)
    folder = HadoopFolder(spark, parent or ".")
    with folder.staging() as staging_path:
        report_df.coalesce(1).write.options(**CSV_OPTIONS).csv(staging_path)
        (part_file,) = HadoopFolder(spark, staging_path).names()
        folder.adopt(f"{staging_path}/{part_file}", name, replace=True)


def export_csv(df: DataFrame, path: str) -> DataFrame:
    """Publish standard CSV files to `<path>/current` and return a DataFrame that reads them.

    The round trip is lossless: null is written as an empty field and the empty string as `""`. Once
    the new export is complete, the previous one moves to the hidden archive `<path>/_earlier`.
    """
    spark = df.sparkSession
    export_folder = HadoopFolder(df.sparkSession, path)
    with export_folder.staging() as staging_path:
        df.write.options(**CSV_OPTIONS, lineSep="\n").csv(staging_path)
        if "current" in export_folder.names():
            replaced_at = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}"
            HadoopFolder(spark, export_folder.child("_earlier")).adopt(
                export_folder.child("current"), replaced_at
            )
        export_folder.adopt(staging_path, "current")
    # Spark also reads `""` as null unless nullValue is a sentinel that never occurs in the data.
    read_options = {"nullValue": uuid4().hex, "multiLine": True, "lineSep": "\n"}
    return read_csv(spark, export_folder.child("current"), df.schema, **read_options)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table that must not exist yet and return a DataFrame that reads it."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent writes concurrently to use cores that would otherwise be idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def write_with_quarantine(
    parsed_df: DataFrame,
    table_path: str,
    quarantine_path: str,
    also_quarantine: Sequence[str] = (),
    place: Sequence[str] = ("line_id",),
) -> DataFrame:
    """Route parsed lines by `status` to a typed table or quarantine, and return the union of both.

    Rows with status `ok` go to the typed table. The rest are quarantined with their file name, raw
    text, status and any parsed columns listed in `also_quarantine`. `place` lists the key columns
    that identify a line in both tables.
    """
    raw_cols = [name for name in ("file_name", "line") if name not in place]
    parsed_cols = parsed_df.drop(*place, *raw_cols, "status").columns
    # Materialize so that lines are parsed only once, omitting the raw text of valid rows.
    parsed_df = materialize(
        parsed_df.withColumn("line", expr("if(status = 'ok', NULL, line)"))
    )
    valid_df = parsed_df.filter("status = 'ok'").select(*place, *parsed_cols)
    invalid_df = parsed_df.filter("status != 'ok'").select(
        *place, *raw_cols, "status", *also_quarantine
    )
    table_df, quarantine_df = run_concurrently(
        parsed_df.sparkSession,
        lambda: write_table(valid_df, table_path),
        lambda: write_table(invalid_df, quarantine_path),
    )
    return table_df.selectExpr(*place, "'ok' AS status", *parsed_cols).unionByName(
        quarantine_df.drop(*raw_cols), allowMissingColumns=True
    )


def print_rows(df: DataFrame, heading: str) -> None:
    """Print a heading and all rows without truncation, fetching one partition at a time."""
    print(heading, " | ".join(df.columns), sep="\n")
    for row in df.toLocalIterator():
        print(" | ".join("" if value is None else str(value) for value in row))


def preview(df: DataFrame, limit: int = 20) -> None:
    """Print the first `limit` rows as a table without truncating values."""
    df.show(limit, truncate=False)
