"""The three standard reports. Each reads raw lines and skips those that fail its validation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, format_string, row_number

from tallygrove.functions.districts import LAST_DISTRICT
from tallygrove.functions.strings import case_insensitive_sort_keys, join_list
from tallygrove.operators.grouping import sorted_set_by
from tallygrove.operators.ranking import argmax_row, top_k
from tallygrove.plans.trees.inventory import (
    filter_with_district,
    parse_measurements,
    filter_with_species,
    parse_records,
)
from tallygrove.sources.workspace import materialize
from tallygrove.sources.writers import (
    materialize_sorted_report,
    require_new_path,
    write_report,
)

# Format strings for report lines.
TALLEST_LINE_FORMAT = "GPS: %s | Hauteur (m): %s | Adresse: %s"
THICKEST_LINE_FORMAT = "Arrondissement %d: %s"
SPECIES_LINE_FORMAT = "%s: %s"


def tallest_tree(lines: DataFrame) -> DataFrame:
    """Return the tallest tree's position, height and address, breaking ties by lowest `line_id`."""
    tallest = argmax_row(parse_measurements(lines, "height_m"), "height_m", "line_id")
    output_columns = ["gps", "height_m", "address"]
    return tallest.select(
        *output_columns,
        format_string(TALLEST_LINE_FORMAT, *output_columns).alias("report_line")
    )


def filter_district_max(measurements: DataFrame) -> DataFrame:
    """Keep rows tied for their district's largest circumference, without shuffling the input."""
    join_keys = ["district", "circumference"]
    # Safe to broadcast: at most one row for each of the twenty districts.
    maxima = measurements.groupBy("district").agg(
        F.max("circumference").alias("circumference")
    )
    return measurements.join(broadcast(maxima), join_keys, "left_semi")


def thickest_by_district(lines: DataFrame) -> DataFrame:
    """List the positions of all trees tied for the largest circumference in each district."""
    measurements = filter_with_district(parse_measurements(lines, "circumference"))
    # Materialize so that the aggregation and the semi join don't each parse every line.
    thickest = filter_district_max(
        materialize(measurements.select("district", "circumference", "gps"))
    )
    positions = sorted_set_by(thickest, "district", "gps", "gps_list")
    report_line = format_string(THICKEST_LINE_FORMAT, "district", join_list("gps_list"))
    return top_k(positions, ["district"], LAST_DISTRICT).select(
        "district",
        col("rk").alias("line_no"),
        "gps_list",
        report_line.alias("report_line"),
    )


def species_by_genus(lines: DataFrame) -> DataFrame:
    """List the distinct species per genus. Deduplication is case-sensitive; sorting is not."""
    records = filter_with_species(parse_records(lines))
    species = sorted_set_by(
        records, "genus", "species", "species_list", ignore_case=True
    )
    report_line = format_string(SPECIES_LINE_FORMAT, "genus", join_list("species_list"))
    # An unpartitioned window is acceptable: the single-file report needs a global sort anyway.
    line_no = (
        row_number()
        .over(Window.orderBy(*case_insensitive_sort_keys("genus")))
        .alias("line_no")
    )
    return species.select(
        "genus", line_no, "species_list", report_line.alias("report_line")
    )


def publish_report(report: DataFrame, path: str) -> DataFrame:
    """Write a report as a single text file in a new directory, print it, and return its rows."""
    require_new_path(report.sparkSession, path)
    report = materialize_sorted_report(
        report, ["line_no" if "line_no" in report.columns else "report_line"]
    )
    write_report(report, "report_line", path)
    return report
