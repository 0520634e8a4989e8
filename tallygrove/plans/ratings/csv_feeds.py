"""CSV ingestion for ratings and movies, parsed line by line so that errors can be classified."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count,
    expr,
    get,
    lit,
    min_by,
    posexplode,
    size,
    trim,
    when,
    zeroifnull,
)

from tallygrove.functions.csv_fields import csv_fields, unquote
from tallygrove.functions.numbers import to_double, to_long, to_whole_number
from tallygrove.functions.strings import blank_to_null
from tallygrove.operators.joins import lookup
from tallygrove.operators.ranking import greatest_per_key
from tallygrove.operators.records import with_columns_once
from tallygrove.sources.readers import (
    drop_headers,
    extract_fields_by_header,
    read_first_lines,
    read_lines,
    read_numbered_lines,
)
from tallygrove.sources.workspace import materialize
from tallygrove.sources.writers import write_with_quarantine

# Column name to CSV header name for each feed, in the default column order.
RATING_HEADERS = {
    "user_id": "userId",
    "movie_id": "movieId",
    "rating": "rating",
    "epoch": "timestamp",
}
MOVIE_HEADERS = {"id": "movieId", "title": "title", "genres": "genres"}

RATING_PARSERS = {
    "user_id": to_long,
    "movie_id": to_long,
    "rating": to_double,
    "epoch": to_long,
}
LENIENT_PARSERS = {
    "user_id": to_whole_number,
    "movie_id": to_whole_number,
    "rating": to_double,
}

# From narrowest to widest: each type can hold the values of those before it.
COLUMN_TYPES = ["int", "bigint", "double", "string"]

_RAW_COLUMNS = ["line_id", "file_name", "line"]


def _fields_by_position(lines: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Extract fields like `extract_fields_by_header`, but by position, for fixed-schema files."""
    data_lines = drop_headers(lines).filter("line != ''")
    split_df = with_columns_once(data_lines, fields=csv_fields(col("line")))
    is_well_formed = size("fields") == len(columns)
    field_exprs = {
        name: when(is_well_formed, unquote(get("fields", i)))
        for i, name in enumerate(columns)
    }
    error_type = when(is_well_formed, None).otherwise("format")
    return with_columns_once(split_df, fault=error_type, **field_exprs).select(
        *_RAW_COLUMNS, "fault", *columns
    )


def _cast_ratings(raw_df: DataFrame, parsers: Mapping[str, Callable]) -> DataFrame:
    """Cast the string fields and replace `fault` with `status`. Only `ok` rows keep values."""
    trimmed = {name: trim(name) for name in parsers}
    cast_exprs = {
        f"typed_{name}": parse(trimmed[name]) for name, parse in parsers.items()
    }
    status = when(col("fault").isNotNull(), col("fault"))
    for name, text in trimmed.items():
        status = status.when(col(f"typed_{name}").isNull() & (text != ""), "value")
    passthrough_cols = raw_df.drop("fault", *parsers).columns
    typed_cols = [
        f"if(status = 'ok', typed_{name}, NULL) AS {name}" for name in parsers
    ]
    validated_df = with_columns_once(raw_df, **cast_exprs).withColumn(
        "status", status.otherwise("ok")
    )
    return validated_df.selectExpr(*passthrough_cols, "status", *typed_cols)


def _cast_movies(raw_df: DataFrame) -> DataFrame:
    """Cast and validate movie fields like `parse_movies`, without flagging duplicate ids."""
    parsed = with_columns_once(raw_df, movie_id=to_long(trim("id")))
    is_valid = col("movie_id").isNotNull()
    status = when(is_valid, "ok").otherwise(coalesce("fault", lit("value")))
    string_cols = [
        when(is_valid, blank_to_null(col(name))).alias(name)
        for name in ("title", "genres")
    ]
    return parsed.select(
        *_RAW_COLUMNS, status.alias("status"), "movie_id", *string_cols
    )


def _materialize_valid_ratings(parsed: DataFrame) -> DataFrame:
    return materialize(parsed.filter("status = 'ok'").select(*RATING_PARSERS))


def _deduplicate_movies(raw_df: DataFrame) -> DataFrame:
    valid_df = _cast_movies(raw_df).filter("status = 'ok'")
    valid_df = valid_df.select("movie_id", "title", "genres", "line_id")
    return greatest_per_key(valid_df, ["movie_id"], bitwise_not("line_id")).drop(
        "line_id"
    )


def parse_ratings(lines: DataFrame) -> DataFrame:
    """Parse each data line into a `status` (`ok`, `format` or `value`) and typed values if `ok`."""
    return _cast_ratings(_fields_by_position(lines, RATING_HEADERS), RATING_PARSERS)


def parse_movies(lines: DataFrame) -> DataFrame:
    """Parse each data line into a `status` (`ok`, `format`, `value` or `repeat`) and any values."""
    parsed = materialize(_cast_movies(_fields_by_position(lines, MOVIE_HEADERS)))
    first_occurrences = parsed.groupBy("movie_id").agg(
        F.min("line_id").alias("first_line"), count("*").alias("lines")
    )
    status = expr("if(status = 'ok' AND line_id > first_line, 'repeat', status)")
    joined_df = lookup(
        parsed, first_occurrences, ["movie_id"], size="lines", null_safe=True
    )
    return joined_df.withColumn("status", status).select(parsed.columns)


def accepted_ratings(lines: DataFrame) -> DataFrame:
    """Return the valid ratings, materialized so that later passes don't parse them again."""
    return _materialize_valid_ratings(parse_ratings(lines))


def accepted_movies(lines: DataFrame) -> DataFrame:
    """Return the deduplicated movie catalog, keeping the first valid line for each movie."""
    return _deduplicate_movies(_fields_by_position(lines, MOVIE_HEADERS))


def load_ratings(lines: DataFrame, output: str) -> DataFrame:
    """Write the `ratings` and `quarantine` tables under `output`. Return one row per data line."""
    return write_with_quarantine(
        parse_ratings(lines), f"{output}/ratings", f"{output}/quarantine"
    )


def load_movies(lines: DataFrame, output: str) -> DataFrame:
    """Write the `movies` and `quarantine` tables under `output`. Return one row per data line."""
    return write_with_quarantine(
        parse_movies(lines),
        f"{output}/movies",
        f"{output}/quarantine",
        also_quarantine=["movie_id", "title", "genres"],
    )


def load_ratings_by_header(lines: DataFrame, output: str) -> DataFrame:
    """Load ratings like `load_ratings`, from `read_numbered_lines` of files with varying schemas.

    The user, movie and rating columns are resolved from each file's header. If that fails, every
    line of the file gets the status `header`. Other columns are ignored, and ids formatted like
    `7.0` are accepted.
    """
    header_names = {name: RATING_HEADERS[name] for name in LENIENT_PARSERS}
    data_lines = drop_headers(lines).filter("line != ''")
    raw_df = extract_fields_by_header(
        data_lines.drop("line_id"), lines.filter("line_no = 1"), header_names
    )
    validated_df = _cast_ratings(raw_df, LENIENT_PARSERS)
    table_paths = f"{output}/ratings", f"{output}/quarantine"
    return write_with_quarantine(
        validated_df, *table_paths, place=["file_name", "line_no"]
    )


def read_ratings(spark: SparkSession, path: str) -> DataFrame:
    """Read and materialize valid CSV ratings, in any column order. Timestamps are optional."""
    headers = read_first_lines(spark, path)
    # No need to drop header lines: they fail to parse like any other non-numeric line.
    raw_df = extract_fields_by_header(
        read_lines(spark, path), headers, RATING_HEADERS, optional=["epoch"]
    )
    return _materialize_valid_ratings(
        _cast_ratings(_require_known_headers(raw_df), RATING_PARSERS)
    )


def read_movies(spark: SparkSession, path: str) -> DataFrame:
    """Read valid, deduplicated movies from CSV files, in any column order."""
    lines = read_numbered_lines(spark, path)
    raw_df = extract_fields_by_header(
        drop_headers(lines), lines.filter("line_no = 1"), MOVIE_HEADERS
    )
    return _deduplicate_movies(_require_known_headers(raw_df))


def _require_known_headers(raw_df: DataFrame) -> DataFrame:
    """Fail the job on an invalid header: with no quarantine, the file would be silently dropped."""
    error_expr = (
        "raise_error('Columns are missing or repeated in the header of ' || file_name)"
    )
    return with_columns_once(
        raw_df, fault=expr(f"if(fault = 'header', {error_expr}, fault)")
    )


def infer_types(lines: DataFrame) -> DataFrame:
    """Infer each file's schema: its column names and the narrowest type that fits each column.

    To avoid joining headers to lines, all values are counted by file, field count, column and type,
    and the header's own values are subtracted from those counts afterwards.
    """
    cells = with_columns_once(lines, fields=csv_fields(col("line"))).select(
        "file_name",
        "line_id",
        size("fields").alias("width"),
        posexplode("fields").alias("place", "field"),
    )
    value = col("value")
    long_value = to_long(value)
    narrowest_type = (
        when(long_value.between(-(2**31), 2**31 - 1), 0)
        .when(long_value.isNotNull(), 1)
        .when(to_double(value).isNotNull(), 2)
        .otherwise(3)
    )
    column_keys = ["file_name", "width", "place"]
    type_counts = (
        with_columns_once(cells, value=trim(unquote(col("field"))))
        .filter(value != "")
        .groupBy(*column_keys, narrowest_type.alias("type_no"))
        .agg(count("*").alias("n"), F.min("line_id").alias("first_line"))
    )
    headers = (
        lines.groupBy("file_name")
        .agg(
            F.min("line_id").alias("header_line"),
            min_by("line", "line_id").alias("line"),
        )
        .withColumn("fields", csv_fields(col("line")))
        .select(
            "*",
            size("fields").alias("width"),
            posexplode("fields").alias("place", "name"),
        )
    )
    non_header_count = expr("n - int(first_line = header_line)")
    widest_type = coalesce(
        F.max(when(non_header_count > 0, col("type_no"))), lit(len(COLUMN_TYPES) - 1)
    )
    return (
        headers.join(type_counts, column_keys, "left")
        .withColumns({"col_no": col("place") + 1, "col_name": unquote(col("name"))})
        .groupBy("file_name", "col_no", "col_name")
        .agg(
            lit(COLUMN_TYPES)[widest_type].alias("col_type"),
            zeroifnull(F.sum(non_header_count)).alias("n_values"),
        )
    )
