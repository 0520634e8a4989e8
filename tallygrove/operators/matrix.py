"""A sparse matrix optimized for repeated joins with per-key vectors in iterative jobs."""

import math
from collections.abc import Callable
from contextlib import ExitStack
from functools import reduce

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

from tallygrove.operators import joins
from tallygrove.operators.partitioning import task_count
from tallygrove.sources.workspace import cached, checkpoint_with_metrics

ENTRIES_PER_TASK = 1_000_000
# Shards are hashed to tasks, and several small shards per task balance better than one large one.
SHARDS_PER_TASK = 16
# Depth is a task's minimum number of entries per matrix column. It amortizes the one row that the
# task exchanges per column it touches, when receiving a vector and when sending its wider sums.
RECEIVING_DEPTH = 2
SENDING_DEPTH = 8
# Above this many columns, aggregation is split into several scans, each over a subset of columns.
COLUMNS_PER_SCAN = 1_000_000
MAX_SCANS = 16
# Wide sums need more depth. Up to `MAX_TASK_GROUP_SIZE` tasks read the same entries, each for its
# own subset of columns, so the task group shuffles each column once without leaving cores idle.
WIDE_SENDING_DEPTH = 32
MAX_TASK_GROUP_SIZE = 4
# A task that receives a vector also sorts its partition, so raising this depth costs memory.
WIDE_RECEIVING_DEPTH = 4


class SparseMatrix(ExitStack):
    """Matrix entries keyed by row and column, cached so that iterations only transfer vectors.

    Entries are partitioned and sorted by row key. A vector keyed by column is broadcast if the
    column count is small enough; otherwise each partition receives only the values it needs. A row
    with too many entries for one task is split into shards, and its vector row is replicated to
    each. Set `wide` if vectors have many values per key, so that shuffling them costs more than
    rescanning the entries.

    Use as a context manager, and checkpoint any result before the `with` block exits.
    """

    def __init__(
        self, entries_df: DataFrame, row: str, column: str, wide: bool = False
    ):
        super().__init__()
        self.row, self.column = row, column
        self._row_type = entries_df.schema[row].dataType
        counts_df = entries_df.groupBy(column).count()
        self.size, num_columns = counts_df.agg(
            zeroifnull(F.sum("count")), count("*")
        ).first()

        def get_task_count(depth: int) -> int:
            entries_per_task = max(ENTRIES_PER_TASK, depth * num_columns)
            return task_count(entries_df.sparkSession, self.size // entries_per_task)

        needs_routing = num_columns > joins.MAX_BROADCAST_ROWS
        num_receivers = get_task_count(
            WIDE_RECEIVING_DEPTH if wide and needs_routing else RECEIVING_DEPTH
        )
        self._senders = get_task_count(SENDING_DEPTH)
        self._tasks = self._senders * math.ceil(num_receivers / self._senders)
        self._scans = min(math.ceil(num_columns / COLUMNS_PER_SCAN), MAX_SCANS)
        if wide and self.size > ENTRIES_PER_TASK:
            self._form_teams(num_columns)
        self._hot_rows = self._count_shards(entries_df)
        # Include the source partition ID in the salt so that duplicate entries are spread out too.
        salt = F.hash(row, column, spark_partition_id())
        partitioned_df = self._in_parts(
            entries_df, lambda num_shards: pmod(salt, num_shards)
        )
        self.entries = _cache_eagerly(
            partitioned_df.sortWithinPartitions("_part", row), self
        )
        self._routes = None
        if needs_routing:
            column_partitions = (
                self.entries.select("_part", column).distinct().groupBy(column)
            )
            self._routes = _cache_eagerly(
                column_partitions.agg(collect_list("_part").alias("_part")), self
            )
        self._last_vector = self.enter_context(ExitStack())

    def join(self, vector_df: DataFrame, key: str) -> DataFrame:
        """Join the entries to `vector_df`, which must have one row for each value of `key`."""
        join_keys = ["_part", key]
        if key == self.column:
            if self._routes is None:
                return self.entries.join(broadcast(vector_df), key)
            replicated_df = self._routes.join(vector_df, key).withColumn(
                "_part", explode("_part")
            )
            replicated_df = replicated_df.repartitionById(self._tasks, "_part")
            return self.entries.join(replicated_df.hint("shuffle_hash"), join_keys)
        if "_part" not in vector_df.columns:
            vector_df = self._in_parts(
                vector_df, lambda n: explode(sequence(lit(0), n - 1))
            )
        if self._senders < self._tasks:
            # Cache the vector, or it would be computed in the few coalesced tasks of `by_column`.
            self._last_vector.close()
            vector_df = _cache_eagerly(
                vector_df.sortWithinPartitions(*join_keys), self._last_vector
            )
        return self.entries.join(vector_df.hint("merge"), join_keys)

    def by_row(self, entries_df: DataFrame) -> GroupedData:
        """Group raw or joined entries by row, and by partition ID `_part` if no row is sharded."""
        return entries_df.groupBy(
            ["_part", self.row] if self._hot_rows is None else [self.row]
        )

    def by_column(self, entries_df: DataFrame) -> GroupedData:
        """Group raw or joined entries by column, coalescing for effective partial aggregation."""
        scan_dfs = [entries_df]
        if self._scans > 1:
            bucket = pmod(xxhash64(self.column), self._scans)
            scan_dfs = [
                entries_df.filter(bucket == scan_id) for scan_id in range(self._scans)
            ]
        coalesced_dfs = (df.coalesce(self._senders) for df in scan_dfs)
        return reduce(lambda acc, df: acc.union(df), coalesced_dfs).groupBy(self.column)

    def _form_teams(self, columns: int) -> None:
        """Form task groups by using more scans with fewer sending tasks each.

        Senders are not reduced below two: with only one, Spark runs all scans in a single task.
        """
        target_group_size = math.ceil(
            WIDE_SENDING_DEPTH * columns * self._senders / self.size
        )
        group_size = max(
            min(target_group_size, MAX_TASK_GROUP_SIZE, self._senders // 2), 1
        )
        self._senders = math.ceil(self._senders / group_size)
        self._scans = group_size * math.ceil(self._scans / group_size)

    def _in_parts(self, df: DataFrame, shard: Callable[[Column], Column]) -> DataFrame:
        """Repartition by row key, assigning a row's shards to consecutive partitions.

        This ensures that no partition receives two copies of the same vector row.
        """
        partition_hash = F.hash(col(self.row).try_cast(self._row_type))
        if self._hot_rows is not None:
            partition_hash += col("_shard")
            df = df.join(broadcast(self._hot_rows), self.row, "left")
            df = df.withColumn("_shard", shard(coalesce("_shards", lit(1))))
        with_partition_df = df.withColumn(
            "_part", pmod(partition_hash, self._tasks).cast("int")
        )
        return with_partition_df.drop("_shard", "_shards").repartitionById(
            self._tasks, "_part"
        )

    def _count_shards(self, entries_df: DataFrame) -> DataFrame | None:
        """Return the hot row keys with their shard counts (`_shards`), or None if there are none.

        There are always fewer than `SHARDS_PER_TASK` hot rows per task.
        """
        if self.size <= ENTRIES_PER_TASK:
            return None
        shard_size = self.size / (self._tasks * SHARDS_PER_TASK)
        counts_df = entries_df.groupBy(self.row).count()
        hot_rows_df = counts_df.filter(
            col("count") > max(joins.HOT_KEY_ROWS, shard_size)
        )
        num_shards = least(ceil(col("count") / shard_size), lit(self._tasks)).alias(
            "_shards"
        )
        hot_rows_df, metrics = checkpoint_with_metrics(
            hot_rows_df.select(self.row, num_shards), n=count("*")
        )
        return hot_rows_df if metrics["n"] else None


def _cache_eagerly(df: DataFrame, owner: ExitStack) -> DataFrame:
    """Cache `df` eagerly so that later query plans can use its partitioning and sort order."""
    df = owner.enter_context(cached(df))
    df.count()
    return df
