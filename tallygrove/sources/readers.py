"""Text and CSV readers. Paths can be files, directories or globs on any Spark file system."""

from collections.abc import Mapping, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    array_remove,
    col,
    count,
    expr,
    lit,
    min_by,
    monotonically_increasing_id,
    replace,
    size,
    struct,
    substring_index,
    transform,
    translate,
    trim,
    url_decode,
    when,
)
from pyspark.sql.types import StructType

from tallygrove.functions.csv_fields import csv_fields, unquote
from tallygrove.operators.joins import broadcast_if_small
from tallygrove.operators.ordering import sum_before
from tallygrove.operators.records import with_columns_once, split_records
from tallygrove.sources.workspace import materialize

# Standard CSV escapes quotes by doubling and treats backslashes literally. Spark's defaults differ.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read text files as rows of `line_id`, `file_name` and `line`, including empty lines.

    `line_id` is a struct that sorts by file path, then by position in the file. It adds no cost,
    but is only stable within one scan, since Spark may split the files differently on the next.
    """
    file_name = col("_metadata.file_path").alias("file_name")
    split_start = col("_metadata.file_block_start").alias("split")
    position = struct(
        file_name, split_start, monotonically_increasing_id().alias("row")
    )
    text_df = spark.read.text(path)
    return text_df.select(
        position.alias("line_id"), file_name, col("value").alias("line")
    )


def file_name_from_url(url: Column | str) -> Column:
    """Extract the decoded base name from a `read_lines` file URL, preserving plus signs."""
    return url_decode(replace(substring_index(url, "/", -1), lit("+"), lit("%2B")))


def read_numbered_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read lines with a stable global `line_id` and a per-file `line_no`, both 1-based.

    Lines are materialized as read and counted per file split, so large files are still read in
    parallel and the lines are not shuffled.
    """
    split_keys = ["file_name", "split"]
    lines_df = materialize(read_lines(spark, path).select("line_id.*", "line"))
    splits_df = lines_df.groupBy(split_keys).agg(
        count("*").alias("lines"), F.min("row").alias("first")
    )
    offsets_df = sum_before(splits_df, [], split_keys, "lines", "earlier").withColumn(
        "in_earlier_files", F.min("earlier").over(Window.partitionBy("file_name"))
    )
    return (
        lines_df.join(broadcast_if_small(offsets_df), split_keys)
        .withColumn("line_id", expr("earlier + row - first + 1"))
        .selectExpr(
            "line_id", "file_name", "line", "line_id - in_earlier_files AS line_no"
        )
    )


def read_first_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return each file's `file_name` and first `line`, reading only its first split."""
    first_splits_df = spark.read.text(path).filter(
        col("_metadata.file_block_start") == 0
    )
    lines_df = first_splits_df.selectExpr(
        "_metadata.file_path AS file_name",
        "value",
        "monotonically_increasing_id() AS row",
    )
    return lines_df.groupBy("file_name").agg(min_by("value", "row").alias("line"))


def drop_headers(lines_df: DataFrame) -> DataFrame:
    """Remove the first line of each file from a DataFrame of numbered lines."""
    if "line_no" in lines_df.columns:
        return lines_df.filter("line_no > 1")
    headers_df = (
        lines_df.groupBy("file_name")
        .agg(F.min("line_id").alias("line_id"))
        .select("line_id")
    )
    return lines_df.join(broadcast_if_small(headers_df), "line_id", "left_anti")


def read_delimited(
    spark: SparkSession,
    path: str | list[str],
    separator: str = ";",
    header: bool = False,
    numbered: bool = False,
) -> DataFrame:
    """Read lines and split them into `fields`. Quoting is unsupported; field counts may vary."""
    lines_df = (
        read_numbered_lines(spark, path)
        if header or numbered
        else read_lines(spark, path)
    )
    return split_records(drop_headers(lines_df) if header else lines_df, separator)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    **options: str | bool,
) -> DataFrame:
    """Read CSV files with a common header, failing on a mismatch rather than misaligning columns.

    If no schema is given, it is inferred in an extra pass.
    """
    reader = spark.read.options(**CSV_OPTIONS, **options, enforceSchema=False)
    return reader.csv(path, schema=schema, inferSchema=schema is None)


def extract_fields_by_header(
    lines_df: DataFrame,
    headers_df: DataFrame,
    header_map: Mapping[str, str],
    optional: Sequence[str] = (),
) -> DataFrame:
    """Extract unquoted CSV fields into new columns, locating them by each file's own header.

    `headers_df` holds each `file_name` and its first `line`. `header_map` maps output column names
    to header names, which are matched ignoring ASCII case and surrounding spaces. The added `fault`
    column is `header` if a required header is missing or a mapped header is duplicated, or `format`
    if the line is malformed or has the wrong field count. In both cases the extracted values are
    null. A missing `optional` column defaults to an empty string.
    """

    def normalize_header(field: Column) -> Column:
        return translate(trim(unquote(field)), ascii_uppercase, ascii_lowercase)

    def has_valid_header(name: str) -> Column:
        occurrences = size("titles") - size(
            array_remove("titles", header_map[name].lower())
        )
        return occurrences.between(int(name not in optional), 1)

    positions = (
        array_position("titles", header.lower()) for header in header_map.values()
    )
    layouts_df = headers_df.withColumn(
        "titles", transform(csv_fields(col("line")), normalize_header)
    ).select(
        "file_name",
        when(
            array_min(array(*map(has_valid_header, header_map))), size("titles")
        ).alias("width"),
        array(*positions).alias("at"),
    )
    is_valid = size("fields") == col("width")
    error_type = (
        when(is_valid, None).when(col("width").isNull(), "header").otherwise("format")
    )
    field_exprs = {
        name: when(
            is_valid, unquote(expr(f"coalesce(get(fields, int(at[{index}]) - 1), '')"))
        )
        for index, name in enumerate(header_map)
    }
    joined_df = lines_df.join(broadcast_if_small(layouts_df), "file_name")
    parsed_df = with_columns_once(joined_df, fields=csv_fields(col("line")))
    return with_columns_once(parsed_df, fault=error_type, **field_exprs).select(
        *lines_df.columns, "fault", *header_map
    )
