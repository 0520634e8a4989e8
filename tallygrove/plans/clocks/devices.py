"""Per-device loading and aggregation of clock entries. Redelivered entries are deduplicated."""

from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    floor,
    min_by,
    posexplode,
    to_date,
    trunc,
    when,
    zeroifnull,
)

from tallygrove.functions.clock import format_duration
from tallygrove.operators.joins import lookup
from tallygrove.plans.clocks.conversion import (
    with_duration_variants,
    clock_seconds,
    duration_seconds,
)
from tallygrove.sources.stored import StoredTable
from tallygrove.sources.tables import CLOCK_ENTRIES_SCHEMA
from tallygrove.sources.workspace import checkpoint
from tallygrove.sources.writers import run_concurrently

ACCEPTED_SCHEMA = f"{CLOCK_ENTRIES_SCHEMA}, seconds bigint"
REJECTED_SCHEMA = f"{CLOCK_ENTRIES_SCHEMA}, error string"


def strict_load(entries: DataFrame, output_path: str) -> DataFrame:
    """Load or quarantine each device's daily batch as a whole, and return the status of each batch.

    The `entries` and `quarantine` tables under `output_path` are each replaced by a new version, so
    reruns are idempotent and a late-arriving invalid entry moves its batch to quarantine.
    """
    spark = entries.sparkSession
    batch_keys = ["device_id", "sent_on"]
    deduplicated = entries.distinct().withColumn("sent_on", to_date("sent_at"))
    validated = checkpoint(clock_seconds(deduplicated))
    invalid_entry_id = when(col("error").isNotNull(), col("entry_id"))
    batch_status = checkpoint(
        validated.groupBy(batch_keys).agg(
            count("*").alias("n_entries"),
            count("error").alias("n_bad"),
            (count("error") == 0).alias("accepted"),
            F.min(invalid_entry_id).alias("first_bad_entry"),
            min_by("error", invalid_entry_id).alias("first_error"),
        )
    )
    flagged = lookup(
        validated, batch_status, batch_keys, size="n_entries", null_safe=True
    )
    entries_table = StoredTable(spark, f"{output_path}/entries", ACCEPTED_SCHEMA)
    quarantine_table = StoredTable(
        spark, f"{output_path}/quarantine", f"{REJECTED_SCHEMA}, first_error string"
    )
    load_id = uuid4().hex
    run_concurrently(
        spark,
        lambda: entries_table.replace(flagged.filter("accepted"), load_id),
        lambda: quarantine_table.replace(flagged.filter("NOT accepted"), load_id),
    )
    return batch_status


def variant_agreement(entries: DataFrame) -> DataFrame:
    """Count each device's entries by which parsing modes accept them, with an example per group."""
    parsed = with_duration_variants(
        clock_seconds(entries.select("entry_id", "device_id", "clock").distinct())
    )
    partial_ok = col("seconds_partial").isNotNull()
    full_ok = col("seconds_full").isNotNull()
    category = (
        when(col("error").isNull(), "all")
        .when(partial_ok & full_ok, "both_lenient")
        .when(partial_ok, "partial_only")
        .when(full_ok, "full_only")
        .otherwise("none")
    )
    return parsed.groupBy("device_id", category.alias("verdict")).agg(
        count("*").alias("n_entries"),
        F.min("entry_id").alias("first_entry_id"),
        min_by("clock", "entry_id").alias("example"),
    )


def hour_profile(entries: DataFrame) -> DataFrame:
    """Count each device's valid clock values by hour of day, including hours with no entries."""
    hours = (
        clock_seconds(entries)
        .select("entry_id", "device_id", floor(col("seconds") / 3600).alias("hour"))
        .distinct()
    )
    histograms = hours.groupBy("device_id").agg(
        array(*(expr(f"count_if(hour = {hour})") for hour in range(24))).alias(
            "counts"
        ),
        count("hour").alias("total"),
    )
    running_count = expr(
        "aggregate(slice(counts, 1, hour_of_day + 1), 0L, (sum, n) -> sum + n)"
    )
    return (
        histograms.filter("total > 0")
        .select("*", posexplode("counts").alias("hour_of_day", "n_entries"))
        .withColumn("cumulative_share", running_count / col("total"))
        .drop("counts", "total")
    )


def duration_totals(entries: DataFrame, max_seconds: int = 1_000_000_000) -> DataFrame:
    """Sum durations per device and month, skipping negative values and those over `max_seconds`."""
    seconds = col("seconds")
    durations = duration_seconds(entries).select(
        "entry_id",
        "device_id",
        trunc("sent_at", "month").alias("month_start"),
        when(seconds.between(0, max_seconds), seconds).alias("seconds"),
    )
    totals = (
        durations.distinct()
        .groupBy("device_id", "month_start")
        .agg(
            count(seconds).alias("n_used"),
            count_if(seconds.isNull()).alias("n_skipped"),
            zeroifnull(F.sum(seconds)).alias("total_seconds"),
        )
    )
    return totals.withColumn("total_text", format_duration(col("total_seconds")))
