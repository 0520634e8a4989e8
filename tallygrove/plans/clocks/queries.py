"""Clock job entry points. Jobs read from `data_dir` and write to the shared working directory."""

from pyspark.sql import DataFrame, SparkSession

from tallygrove.plans.clocks import conversion, devices
from tallygrove.sources.tables import read_table
from tallygrove.sources.workspace import new_scratch_path


def _entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "clock_entries")


def clock_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entry's time of day in seconds, or the name of the failed validation check."""
    return conversion.clock_seconds(
        _entries(spark, data_dir).select("entry_id", "clock")
    )


def duration_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each entry as a duration, with and without allowing missing parts."""
    return conversion.with_duration_variants(
        _entries(spark, data_dir).select("entry_id", "clock")
    )


def clock_strict_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each device's daily batch only if all its entries are valid; return batch statuses."""
    return devices.strict_load(_entries(spark, data_dir), new_scratch_path(spark))


def clock_variant_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare strict and lenient parsing per device, with a sample string for each outcome."""
    return devices.variant_agreement(_entries(spark, data_dir))


def clock_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 24-hour histogram of the times that each device reports."""
    return devices.hour_profile(_entries(spark, data_dir))


def duration_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's monthly sum of reported durations, in seconds and as `h:mm:ss`."""
    return devices.duration_totals(_entries(spark, data_dir))
