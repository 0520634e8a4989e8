"""Tests for clock string parsing and all-or-nothing batch loading."""

from datetime import datetime

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col

from tallygrove.functions.clock import format_duration
from tallygrove.plans.clocks.conversion import with_duration_variants, clock_seconds
from tallygrove.plans.clocks.devices import strict_load
from tallygrove.sources.stored import StoredTable
from tallygrove.sources.tables import CLOCK_ENTRIES_SCHEMA
from tests.helpers import assert_rows_equal

# Fields: clock string, strict seconds, error, lenient seconds with and without partial input allowed.
CLOCK_CASES = [
    ("8:19:22", 29_962, None, 29_962, 29_962),
    ("+8: 19 :022", 29_962, None, 29_962, 29_962),
    (None, None, "format", None, None),
    ("8:19", None, "format", 29_940, None),
    ("1:2:3:4", None, "format", 3_723, 3_723),
    ("1:2:3:x", None, "format", None, 3_723),
    ("8.0:0:0", None, "not_integer", None, None),
    ("99::0", None, "not_integer", None, None),
    ("25:61:61", None, "hour", 93_721, 93_721),
    ("-1:0:0", None, "hour", -3_600, -3_600),
    ("9" * 30 + ":0:0", None, "hour", None, None),
    ("0:60:0", None, "minute", 3_600, 3_600),
    ("0:0:60", None, "second", 60, 60),
]


def test_strict_and_lenient_parsing(spark):
    clocks_df = spark.createDataFrame(
        [case[:1] for case in CLOCK_CASES], "clock string"
    )
    assert_rows_equal(with_duration_variants(clock_seconds(clocks_df)), CLOCK_CASES)


def test_every_time_of_day_round_trips_in_all_modes(spark):
    clocks_df = spark.range(86_400).withColumn("clock", format_duration(col("id")))
    all_modes_match = "id = seconds AND id = seconds_partial AND id = seconds_full"
    assert (
        with_duration_variants(clock_seconds(clocks_df)).filter(all_modes_match).count()
        == 86_400
    )


def test_raise_mode_reports_invalid_value_and_reason(spark):
    def convert(clock):
        df = spark.createDataFrame([(clock,)], "time string")
        return clock_seconds(df, "time", on_error="raise").select("seconds").first()[0]

    assert convert("0:1:0") == 60
    with pytest.raises(SparkRuntimeException, match="Invalid clock '0:60:0': minute"):
        convert("0:60:0")
    with pytest.raises(ValueError, match="on_error"):
        clock_seconds(spark.range(1), on_error="ignore")


def test_late_arriving_invalid_entry_quarantines_entire_batch(spark, tmp_path):
    day = datetime(2024, 1, 1)
    entries = [(1, 1, day, "0:0:1"), (1, 1, day, "0:0:1"), (2, None, None, "0:0:2")]
    entries_table = StoredTable(
        spark, f"{tmp_path}/entries", "entry_id bigint, seconds bigint"
    )
    quarantine_table = StoredTable(
        spark, f"{tmp_path}/quarantine", "entry_id bigint, first_error string"
    )

    strict_load(spark.createDataFrame(entries, CLOCK_ENTRIES_SCHEMA), str(tmp_path))
    assert_rows_equal(entries_table.read(), [(1, 1), (2, 2)])
    entries.append((3, None, None, "24:0:0"))
    strict_load(spark.createDataFrame(entries, CLOCK_ENTRIES_SCHEMA), str(tmp_path))
    assert_rows_equal(entries_table.read(), [(1, 1)])
    assert_rows_equal(quarantine_table.read(), [(2, "hour"), (3, "hour")])
