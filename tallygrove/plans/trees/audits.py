"""Data quality audits of the raw inventory files and of the lines each report rejects."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    length,
    posexplode,
    size,
    when,
)

from tallygrove.functions.districts import district, district_rule
from tallygrove.functions.numbers import to_double
from tallygrove.functions.strings import pad_code, strip
from tallygrove.operators.records import split_records
from tallygrove.plans.trees.inventory import SEPARATOR, parse_records, too_short_for


def audit_rejected_lines(lines: DataFrame) -> DataFrame:
    """Count used and rejected lines by file, report and rejection reason."""

    def add_numeric_checks(outcome: Column, field_name: str) -> Column:
        text = col(field_name)
        return outcome.when(text == "", "blank").when(
            to_double(text).isNull(), "not_number"
        )

    def reject_if_short(field_name: str) -> Column:
        return when(too_short_for(field_name), "short")

    district_rejection = reject_if_short("circumference").when(
        district("commune").isNull(), "no_district"
    )
    rejections = {
        "tallest": add_numeric_checks(reject_if_short("height_m"), "height_m"),
        "thickest": add_numeric_checks(district_rejection, "circumference"),
        "species": reject_if_short("species").when(
            expr("genus = '' OR species = ''"), "blank"
        ),
    }
    outcomes = {
        report: rejection.otherwise("used") for report, rejection in rejections.items()
    }
    return (
        parse_records(lines)
        .withColumns(outcomes)
        .unpivot(["file_name", "line_id"], list(outcomes), "report", "outcome")
        .groupBy("file_name", "report", "outcome")
        .agg(count("*").alias("n_lines"), F.min("line_id").alias("first_line_id"))
    )


def build_commune_map(lines: DataFrame) -> DataFrame:
    """Map each distinct commune value to its parsed district and the rule that matched."""
    commune_counts = (
        parse_records(lines)
        .filter(~too_short_for("commune"))
        .groupBy("commune")
        .count()
    )
    return commune_counts.withColumn("district", district("commune")).select(
        "commune",
        "district",
        pad_code(col("district")).alias("district_code"),
        district_rule("commune").alias("found_by"),
        col("count").alias("n_lines"),
    )


def profile_fields(lines: DataFrame, separator: str = SEPARATOR) -> DataFrame:
    """Profile each field position: present, last, blank, numeric, distinct counts; max length."""
    fields = split_records(lines, separator).select(
        size("fields").alias("width"), posexplode("fields").alias("field_no", "text")
    )
    value_counts = fields.groupBy("field_no", strip("text").alias("value")).agg(
        count("*").alias("n"),
        count_if(col("field_no") == col("width") - 1).alias("last"),
    )
    value = col("value")

    def count_lines_where(condition: Column) -> Column:
        return F.sum(when(condition, col("n")).otherwise(0))

    return value_counts.groupBy("field_no").agg(
        F.sum("n").alias("n_present"),
        F.sum("last").alias("n_last"),
        count_lines_where(value == "").alias("n_blank"),
        count_lines_where(to_double(value).isNotNull()).alias("n_numeric"),
        count_if(value != "").alias("n_distinct"),
        F.max(length(value)).alias("max_length"),
    )
