"""Base classes for streaming jobs, providing the file source, checkpointing and backfills."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, expr, lit, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from tallygrove.sources.files import HadoopFolder
from tallygrove.sources.stored import StoredTable

_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress reports would add a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """Streams Parquet files from a landing directory, storing tables and checkpoints in `output`.

    On restart, Spark replays the unfinished batch with the same ID. Stored tables skip committed
    batch IDs and jobs read the snapshot from before the batch, giving exactly-once results.
    """

    source_schema: str
    # An integer SQL expression that increases with row arrival order.
    arrival_order: str

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = output
        self.tables: list[StoredTable] = []

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Add the stateless or stateful streaming transformations that run before `apply`."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the stored tables with one micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result over all data processed so far."""

    def table(
        self,
        name: str,
        schema: str,
        key: str | None = None,
        combine: Callable[[DataFrame], DataFrame] | None = None,
    ) -> StoredTable:
        """Register and return a stored table for this job."""
        self.tables.append(
            StoredTable(self.spark, f"{self.output}/{name}", schema, key, combine)
        )
        return self.tables[-1]

    def start(self, landing_dir: str, **trigger_options) -> StreamingQuery:
        """Start the query with the given `DataStreamWriter.trigger` options (default: 1 minute)."""
        reader = self.spark.readStream.schema(self.source_schema)
        stream_df = reader.option("recursiveFileLookup", True).parquet(landing_dir)
        return (
            self.prepare(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(self._on_batch)
            .option("checkpointLocation", f"{self.output}/_checkpoint")
            .trigger(**(trigger_options or {"processingTime": "1 minute"}))
            .start()
        )

    def catch_up(self, landing_dir: str) -> None:
        """Process the files that arrived since the last run, then stop."""
        self.start(landing_dir, availableNow=True).awaitTermination()

    def backfill(
        self, backlog_df: DataFrame, landing_dir: str | None = None, num_chunks: int = 3
    ) -> DataFrame:
        """Replay historical rows through the job in arrival order and return its `result`.

        The backlog is split into chunks once, and each is moved to the landing directory after the
        previous one is processed. Calling this again therefore resumes without reprocessing.
        """
        output_folder = HadoopFolder(self.spark, self.output)
        if "backlog" not in output_folder.names():
            with output_folder.staging() as staging_path:
                chunked_df = backlog_df.withColumn(
                    "delivery", self._delivery_no(backlog_df, num_chunks)
                )
                chunked_df.write.partitionBy("delivery").parquet(staging_path)
                output_folder.adopt(staging_path, "backlog")
        backlog_folder = HadoopFolder(self.spark, output_folder.child("backlog"))
        landing_folder = HadoopFolder(
            self.spark, landing_dir or output_folder.child("landing")
        )
        if landing_folder.names():
            self.catch_up(landing_folder.path)
        for name in sorted(
            backlog_folder.names(), key=lambda name: int(name.split("=")[1])
        ):
            landing_folder.adopt(backlog_folder.child(name), name.replace("=", "-"))
            self.catch_up(landing_folder.path)
        return self.result()

    def _delivery_no(self, backlog_df: DataFrame, num_chunks: int) -> Column:
        order_col = expr(self.arrival_order)
        percentiles = [index / num_chunks for index in range(num_chunks)]
        bounds = (
            backlog_df.agg(
                percentile_approx(order_col, percentiles, accuracy=100)
            ).first()[0]
            or []
        )
        return sum(((order_col > bound).cast("int") for bound in bounds[1:]), lit(0))

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.apply(batch_df, batch_id)
        for table in self.tables:
            table.tidy()


class StatefulJob(StreamJob):
    """A job with a stateful `prepare` step. State never expires, so it is stored in RocksDB.

    The checkpoint permanently fixes `state_partitions`, and every batch commits each partition.
    The default of one per core assumes that the cluster is at its usual size on the first run.
    """

    def __init__(
        self, spark: SparkSession, output: str, state_partitions: int | None = None
    ):
        # Use a separate session to isolate these settings from the caller's other jobs.
        session = spark.newSession()
        num_partitions = state_partitions or spark.sparkContext.defaultParallelism
        overrides = {
            **_ROCKSDB_STATE_CONFIG,
            "spark.sql.shuffle.partitions": num_partitions,
        }
        for name, value in (spark.conf.getAll | overrides).items():
            if session.conf.isModifiable(name) or name in overrides:
                session.conf.set(name, value)
        super().__init__(session, output)

    @staticmethod
    def first_arrivals(
        stream_df: DataFrame, keys: Sequence[str], *agg_exprs: Column
    ) -> DataFrame:
        """Deduplicate a stream, emitting each key once with aggregates from its first batch.

        Unlike `dropDuplicates`, this pre-aggregates duplicates before the shuffle and lets the
        caller choose which record to keep.
        """
        # Spark fixes and logs the timestamp per batch, so a replayed batch gets the same value.
        timestamped_df = stream_df.withColumn("_batch_time", current_timestamp())
        is_new = (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new")
        return (
            timestamped_df.groupBy(*keys)
            .agg(is_new, *agg_exprs)
            .filter("_is_new")
            .drop("_is_new")
        )


def sum_by_keys(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Return a `StoredTable` combine function that groups by `keys` and sums all other columns."""

    def combine(df: DataFrame) -> DataFrame:
        sum_exprs = [F.sum(name).alias(name) for name in df.columns if name not in keys]
        return df.groupBy(*keys).agg(*sum_exprs)

    return combine
