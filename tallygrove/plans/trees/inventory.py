"""Field layout and parsing of inventory lines. Each line records one visit to a tree."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, size, when

from tallygrove.functions.districts import district
from tallygrove.functions.geo import parse_position
from tallygrove.functions.numbers import to_date, to_double
from tallygrove.functions.strings import blank_to_null
from tallygrove.operators.records import (
    with_columns_once,
    drop_blank,
    field,
    keep_numeric,
    require_width,
    select_fields,
    split_records,
)
from tallygrove.sources.writers import write_with_quarantine

SEPARATOR = ";"

# Zero-based positions of the fields that the jobs read.
FIELD_POSITIONS = {
    "gps": 0,
    "tree_no": 1,
    "commune": 3,
    "address": 6,
    "circumference": 7,
    "height_m": 8,
    "genus": 11,
    "species": 12,
    "surveyed_on": 13,
}
HEADER_PREFIX = "position"


def parse_records(lines: DataFrame) -> DataFrame:
    """Split lines into a `fields` array and extract the named fields as trimmed string columns."""
    split_lines = (
        lines if "fields" in lines.columns else split_records(lines, SEPARATOR)
    )
    return select_fields(split_lines, FIELD_POSITIONS)


def too_short_for(field_name: str) -> Column:
    """Check whether a row from `parse_records` ends before the named field."""
    return size("fields") <= FIELD_POSITIONS[field_name]


def parse_measurements(lines: DataFrame, measure: str) -> DataFrame:
    """Parse `measure` (`height_m` or `circumference`), dropping records where it isn't numeric."""
    return keep_numeric(
        require_width(parse_records(lines), FIELD_POSITIONS[measure] + 1), measure
    )


def filter_with_district(records: DataFrame) -> DataFrame:
    """Add the `district` number parsed from the commune, dropping records without one."""
    return with_columns_once(records, district=district("commune")).filter(
        "district IS NOT NULL"
    )


def filter_with_species(records: DataFrame) -> DataFrame:
    """Keep records with a non-blank genus and species."""
    return drop_blank(records, "genus", "species")


def parse_inventory(lines: DataFrame) -> DataFrame:
    """Set each line's `status` to `ok`, `short` or `header`, and parse typed values if `ok`."""
    status = (
        when(too_short_for("circumference"), "short")
        .when(field(FIELD_POSITIONS["gps"]) == HEADER_PREFIX, "header")
        .otherwise("ok")
    )
    position = col("position")
    typed_columns = {
        "tree_no": blank_to_null(col("tree_no")),
        "district": district("commune"),
        "lat": position["lat"],
        "lon": position["lon"],
        "address": blank_to_null(col("address")),
        "circumference": to_double(col("circumference")),
        "height_m": to_double(col("height_m")),
        "genus": blank_to_null(col("genus")),
        "species": blank_to_null(col("species")),
        "surveyed_on": to_date(col("surveyed_on")),
    }
    classified = with_columns_once(split_records(lines, SEPARATOR), status=status)
    masked = classified.withColumn("fields", when(col("status") == "ok", col("fields")))
    return (
        select_fields(masked, FIELD_POSITIONS)
        .withColumn("position", parse_position(col("gps")))
        .withColumns(typed_columns)
        .select("line_id", "file_name", "line", "status", *typed_columns)
    )


def parse_valid_visits(lines: DataFrame) -> DataFrame:
    """Return the rows from `parse_inventory` with status `ok`."""
    return parse_inventory(lines).filter("status = 'ok'").drop("status")


def load_inventory(lines: DataFrame, output: str) -> DataFrame:
    """Write the `visits` and `quarantine` tables under `output`, and return all parsed rows."""
    return write_with_quarantine(
        parse_inventory(lines), f"{output}/visits", f"{output}/quarantine"
    )
