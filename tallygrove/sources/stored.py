"""Parquet tables with atomic, idempotent batch commits for incremental jobs."""

import math
import re
from collections import defaultdict
from collections.abc import Callable, Container
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    isnull,
    lit,
    pmod,
    xxhash64,
)
from pyspark.sql.types import StructType

from tallygrove.operators import joins
from tallygrove.operators.partitioning import MAX_TASKS_PER_CORE
from tallygrove.sources.files import HadoopFolder
from tallygrove.sources.workspace import checkpoint_with_metrics

ROWS_PER_TASK = 1_000_000

_PART_NAME_PATTERN = re.compile(r"([0-9]+)-(full|added)-(.+)")
# The tag in a bucket name identifies the hash function. New tables use Spark's shuffle hash.
_BUCKET_NAME_PATTERN = re.compile(r"[0-9]+(in|of)([0-9]+)")
_HASH_FUNCTIONS = {"in": F.hash, "of": xxhash64}


class _Part(NamedTuple):
    number: str
    kind: str
    batch: str

    @property
    def name(self) -> str:
        return "-".join(self)


class StoredTable:
    """A single-writer table with one Parquet subdirectory (a part) per committed batch.

    Each part is named after its batch and committed with a single rename, so an interruption leaves
    no partial writes and a replayed batch is skipped. An `added` part appends rows, and a `full`
    part supersedes earlier parts.

    A table with a `key` is hash-bucketed, with one bucket per core of the session that first writes
    it. Each part then contains, and supersedes, only the buckets affected by its batch.

    `combine` aggregates rows by key. It must give the same result however the rows are split
    across partial aggregations, as sum and max do.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: str | None = None,
        combine: Callable[[DataFrame], DataFrame] | None = None,
    ):
        self._spark = spark
        self._folder = HadoopFolder(spark, path)
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._key = key.split(", ") if key else []
        self._combine = combine
        self._buckets_of: dict[_Part, list[str]] = {}

    def batches(self) -> list[str]:
        """Return the committed batch IDs in commit order."""
        return [part.batch for part in self._parts()]

    def read(self, before: int | str | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot before the given batch."""
        return self._scan(self._parts(), before)

    def read_keys(
        self, keys_df: DataFrame, before: int | str | None = None
    ) -> DataFrame:
        """Read rows for the given keys without shuffling the table. May include false positives."""
        parts = self._parts()
        buckets = (
            keys_df.agg(collect_set(self._bucket(parts))).first()[0] if parts else []
        )
        return joins.prefilter(
            self._scan(parts, before, set(buckets)), keys_df, self._key
        )

    def append(self, df: DataFrame, batch_id: int | str) -> None:
        """Append a batch of rows."""
        self._commit(df, "added", batch_id, self._parts())

    def replace(self, df: DataFrame, batch_id: int | str) -> None:
        """Overwrite the contents of an unkeyed table."""
        self._commit(df, "full", batch_id, self._parts())

    def merge(
        self, df: DataFrame, batch_id: int | str, mostly_distinct: bool = False
    ) -> None:
        """Upsert a batch by rewriting the affected buckets.

        The batch is pre-aggregated with `combine` unless its keys are flagged as `mostly_distinct`.
        """
        parts = self._parts()
        if all(part.batch != str(batch_id) for part in parts):
            df = df.to(self._schema)
            updates_df, metrics = checkpoint_with_metrics(
                df if mostly_distinct else self._combine(df),
                buckets=array_join(collect_set(self._bucket(parts)), " "),
            )
            union_df = self._scan(
                parts, None, set(metrics["buckets"].split())
            ).unionByName(updates_df)
            if num_partitions := self._tasks_within_buckets(union_df, parts):
                union_df = union_df.repartition(num_partitions, *self._key)
            self._commit(
                self._combine(union_df),
                "full",
                batch_id,
                parts,
                num_partitions is not None,
            )

    def live_folders(self) -> list[str]:
        """Return the Parquet directories that form the current snapshot, for external readers."""
        return [
            self._path(*part_bucket) for part_bucket in self._live(self._parts(), None)
        ]

    def superseded(self) -> list[str]:
        """Return the names of parts that neither the current nor the previous snapshot uses."""
        parts = self._parts()
        referenced_parts = {
            part
            for snapshot in (parts, parts[:-1])
            for part, _ in self._live(snapshot, None)
        }
        return [part.name for part in parts if part not in referenced_parts]

    def tidy(self) -> None:
        """Delete the `superseded` parts written by this run. Parts from earlier runs are kept."""
        for name in self.superseded():
            self._folder.discard_own(name)

    def _parts(self) -> list[_Part]:
        matches = map(_PART_NAME_PATTERN.fullmatch, self._folder.names())
        return [_Part(*match.groups()) for match in matches if match]

    def _buckets(self, part: _Part) -> list[str]:
        """Return a part's bucket names, such as `3in8`. Cached because parts are immutable."""
        if part not in self._buckets_of:
            names = self._folder.names(part.name) if self._key else [""]
            self._buckets_of[part] = [name.removeprefix("bucket=") for name in names]
        return self._buckets_of[part]

    def _hashing(self, parts: list[_Part]) -> tuple[str, int]:
        """Return the table's `_HASH_FUNCTIONS` tag and bucket count."""
        matches = (
            _BUCKET_NAME_PATTERN.fullmatch(name)
            for part in parts
            for name in self._buckets(part)
        )
        default_spec = "in", self._spark.sparkContext.defaultParallelism
        return next(((match[1], int(match[2])) for match in matches), default_spec)

    def _bucket(self, parts: list[_Part]) -> Column:
        hash_tag, num_buckets = self._hashing(parts)
        key_cols = (col(name).cast(self._schema[name].dataType) for name in self._key)
        return concat(
            pmod(_HASH_FUNCTIONS[hash_tag](*key_cols), num_buckets).cast("string"),
            lit(f"{hash_tag}{num_buckets}"),
        )

    def _tasks_within_buckets(self, df: DataFrame, parts: list[_Part]) -> int | None:
        """Choose a partition count so that one shuffle by key serves aggregation and bucketing.

        Any multiple of the bucket count works. Returns None if a hot key would skew a partition,
        the input is empty, or the table does not use Spark's shuffle hash.
        """
        hash_tag, num_buckets = self._hashing(parts)
        if hash_tag != "in":
            return None
        max_partitions = num_buckets * MAX_TASKS_PER_CORE
        partition_sizes_df = df.groupBy(
            pmod(F.hash(*self._key), max_partitions)
        ).count()
        total_rows, max_rows = partition_sizes_df.agg(
            F.sum("count"), F.max("count")
        ).first()
        if not total_rows or max_rows > max(
            joins.HOT_KEY_ROWS, 2 * total_rows / max_partitions
        ):
            return None
        return min(
            num_buckets * math.ceil(total_rows / num_buckets / ROWS_PER_TASK),
            max_partitions,
        )

    def _live(
        self, parts: list[_Part], before: int | str | None
    ) -> list[tuple[_Part, str]]:
        parts_by_bucket = defaultdict(list)
        for part in parts:
            if before is not None and part.batch == str(before):
                break
            for bucket in self._buckets(part):
                if part.kind == "full":
                    parts_by_bucket[bucket].clear()
                parts_by_bucket[bucket].append(part)
        return [
            (part, bucket)
            for bucket, live_parts in parts_by_bucket.items()
            for part in live_parts
        ]

    def _path(self, part: _Part, bucket: str) -> str:
        return self._folder.child(
            f"{part.name}/bucket={bucket}" if bucket else part.name
        )

    def _scan(
        self,
        parts: list[_Part],
        before: int | str | None,
        buckets: Container[str] | None = None,
    ) -> DataFrame:
        snapshot = self._live(parts, before)
        paths = [
            self._path(*part_bucket)
            for part_bucket in snapshot
            if buckets is None or part_bucket[1] in buckets
        ]
        if not paths:
            null_cols = [
                lit(None).cast(field.dataType).alias(field.name)
                for field in self._schema
            ]
            return self._spark.range(1).select(null_cols).limit(0)
        return self._spark.read.schema(self._schema).parquet(*paths)

    def _commit(
        self,
        df: DataFrame,
        kind: str,
        batch_id: int | str,
        parts: list[_Part],
        prepartitioned: bool = False,
    ) -> None:
        if any(part.batch == str(batch_id) for part in parts):
            return
        df, partition_cols = df.to(self._schema), []
        if self._key:
            partition_cols = ["bucket"]
            df = df.withColumn("bucket", self._bucket(parts))
            df = df if prepartitioned else df.hint("rebalance", "bucket")
        part_number = 1 + max((int(part.number) for part in parts), default=0)
        with self._folder.staging() as staging_path:
            df.write.partitionBy(partition_cols).parquet(staging_path)
            self._folder.adopt(
                staging_path, _Part(f"{part_number:09d}", kind, str(batch_id)).name
            )


def content_fingerprint(df: DataFrame) -> Column:
    """Build an order-independent fingerprint aggregate from the row count and a checksum."""
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = xxhash64(*df.columns, *map(isnull, df.columns)).cast("decimal(20, 0)")
    return concat_ws("_", count("*"), F.hex(xxhash64(F.sum(row_hash))))


def compute_batch_names(df: DataFrame, batch_col: Column) -> dict[Any, str]:
    """Map each value of a non-null, low-cardinality column to a content-based batch name.

    Names are deterministic, so a `StoredTable` skips committed batches on a rerun. A batch with new
    or changed rows gets a new name and is applied.
    """
    fingerprints = df.groupBy(batch_col).agg(content_fingerprint(df)).collect()
    return {
        value: f"{value}_{fingerprint}" for value, fingerprint in sorted(fingerprints)
    }
