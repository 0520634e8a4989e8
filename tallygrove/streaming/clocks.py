"""Streaming validation of clock entries."""

from pyspark.sql import DataFrame, SparkSession

from tallygrove.plans.clocks.conversion import clock_seconds
from tallygrove.plans.clocks.devices import ACCEPTED_SCHEMA, REJECTED_SCHEMA
from tallygrove.sources.tables import CLOCK_ENTRIES_SCHEMA
from tallygrove.sources.workspace import checkpoint
from tallygrove.sources.writers import run_concurrently
from tallygrove.streaming.job import StatefulJob, sum_by_keys


class ClockValidation(StatefulJob):
    """Deduplicates entries, routes them to a clean table or quarantine, and counts daily outcomes."""

    source_schema = CLOCK_ENTRIES_SCHEMA
    arrival_order = "entry_id"

    def __init__(
        self, spark: SparkSession, output: str, state_partitions: int | None = None
    ):
        super().__init__(spark, output, state_partitions)
        self.entries = self.table("entries", ACCEPTED_SCHEMA)
        self.quarantine = self.table("quarantine", REJECTED_SCHEMA)
        schema = "sent_on date, outcome string, n_entries bigint"
        self.outcomes = self.table(
            "outcomes", schema, "sent_on", sum_by_keys("sent_on", "outcome")
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return clock_seconds(self.first_arrivals(stream_df, stream_df.columns))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = checkpoint(batch_df)
        outcomes_df = parsed_df.selectExpr(
            "date(sent_at) AS sent_on",
            "coalesce(error, 'ok') AS outcome",
            "1 AS n_entries",
        )
        run_concurrently(
            self.spark,
            lambda: self.entries.append(parsed_df.filter("error IS NULL"), batch_id),
            lambda: self.quarantine.append(
                parsed_df.filter("error IS NOT NULL"), batch_id
            ),
            lambda: self.outcomes.merge(outcomes_df, batch_id),
        )

    def result(self) -> DataFrame:
        return self.outcomes.read()
