"""Skew-resistant joins and size-checked broadcasts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    expr,
    lit,
    pmod,
    shiftright,
    xxhash64,
    zeroifnull,
)

from tallygrove.operators.partitioning import task_count
from tallygrove.operators.records import all_present
from tallygrove.sources.workspace import checkpoint_with_metrics

HOT_KEY_ROWS = 200_000
ROWS_PER_TASK = 500_000
# Must be a power of two. Hashing keys into slots bounds the size of the shard count broadcast.
KEY_SLOTS = 2**20
MAX_BROADCAST_ROWS = 1_000_000
BITMAP_WORDS = 2**18


def broadcast_if_small(rows: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if it is small, counting its rows if needed."""
    if n_rows is None:
        rows, metrics = checkpoint_with_metrics(rows, n=count("*"))
        n_rows = metrics["n"]
    return broadcast(rows) if n_rows <= MAX_BROADCAST_ROWS else rows


def _key_hash(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the join keys, cast to their types in `rows` so that both sides hash consistently."""
    return xxhash64(*(col(key).try_cast(rows.schema[key].dataType) for key in keys))


def prefilter(rows: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Filter `rows` to the keys in `keys_df` without shuffling `rows`, allowing false positives.

    Only a bitmap of at most `BITMAP_WORDS` words is broadcast. The false positive rate grows with
    the number of keys, so follow this with an exact join.
    """
    key_hash = _key_hash(rows, keys)
    word_idx = pmod(shiftright(key_hash, 6), BITMAP_WORDS)
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap_df = keys_df.groupBy(word_idx.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    is_set = (word_idx == col("_word")) & (bit_mask.bitwiseAND(col("_bits")) != 0)
    return rows.join(broadcast(bitmap_df), is_set, "left_semi")


def _prefix_columns(rows: DataFrame, prefix: str) -> DataFrame:
    return rows.toDF(*(prefix + name for name in rows.columns))


def _join_condition(keys: Sequence[str], prefix: str, null_safe: bool) -> Column:
    operator = "<=>" if null_safe else "="
    return expr(" AND ".join(f"`{key}` {operator} `{prefix}{key}`" for key in keys))


def join_null_safe(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` with null-safe equality, so null matches null as it does in `groupBy`."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = _join_condition(keys, "_right_", null_safe=True)
    joined_df = left_df.join(right_df.withColumnsRenamed(aliases), condition, how)
    if how in ("full", "right"):
        joined_df = joined_df.withColumns(
            {key: coalesce(key, alias) for key, alias in aliases.items()}
        )
    return joined_df.drop(*aliases.values())


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    size: str | None = None,
    null_safe: bool = False,
    tasks: int | None = None,
) -> DataFrame:
    """Left-join `rows` to a narrow lookup table with one row per key, salting to handle skew.

    Each key with more than `HOT_KEY_ROWS` rows is split into shards of about that size, and its
    lookup row is replicated to each shard. Keys in the same hash slot use the largest of their
    shard counts, so there is no limit on the number of hot keys.

    `size` names a column of `table` holding each key's row count. If omitted, the counts take an
    extra pass over `rows`. `tasks` sets the number of join tasks, which Spark otherwise chooses.
    """
    keys = list(keys)
    value_cols = [name for name in table.columns if name not in keys]
    if not null_safe:
        table = table.filter(all_present(*keys))
    if size:
        # This always-true filter prevents column pruning, so Spark computes the table only once.
        counts_df = table = table.filter(xxhash64(*value_cols) >= -(2**63))
    else:
        counts_df = rows.groupBy(keys).agg(count("*").alias("_rows"))
        size = "_rows"

    slot = _key_hash(rows, keys).bitwiseAND(KEY_SLOTS - 1)
    hot_slots_df = (
        counts_df.filter(col(size) > HOT_KEY_ROWS)
        .groupBy(slot.alias("_slot"))
        .agg(expr(f"int(ceil(max(`{size}`) / {HOT_KEY_ROWS})) AS _shards"))
    )

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        with_shards_df = df.join(broadcast(hot_slots_df), slot == col("_slot"), "left")
        return with_shards_df.withColumn("_shard", expr(salt_expr)).drop(
            "_slot", "_shards"
        )

    # Unlike a random salt, the source partition ID is stable across task retries.
    probe_df = add_salt(rows, "spark_partition_id() % coalesce(_shards, 1)")
    lookup_df = add_salt(table, "explode(sequence(0, coalesce(_shards, 1) - 1))")
    if tasks:
        probe_df, lookup_df = (
            df.repartition(tasks, *keys, "_shard") for df in (probe_df, lookup_df)
        )
    condition = _join_condition([*keys, "_shard"], "_entry_", null_safe)
    lookup_cols = [col(f"_entry_{name}").alias(name) for name in value_cols]
    return probe_df.join(
        _prefix_columns(lookup_df, "_entry_"), condition, "left"
    ).select(*rows.columns, *lookup_cols)


def bounded_lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], size: str
) -> DataFrame:
    """Run `lookup` with about `ROWS_PER_TASK` rows per task, ahead of a high-cardinality `groupBy`.

    Spark sizes join tasks by compressed bytes, a poor estimate of the memory such an aggregation
    needs. Unless a key is hot, the result also stays partitioned by `keys`, so grouping within a
    key needs no further shuffle. `table` is evaluated eagerly.
    """
    table, metrics = checkpoint_with_metrics(
        table, total=zeroifnull(F.sum(size)), largest=zeroifnull(F.max(size))
    )
    num_tasks = task_count(rows.sparkSession, metrics["total"] / ROWS_PER_TASK)
    if metrics["largest"] > HOT_KEY_ROWS:
        return lookup(rows, table, keys, size, tasks=num_tasks)
    probe_df, lookup_df = (df.repartition(num_tasks, *keys) for df in (rows, table))
    value_cols = table.drop(*keys).columns
    return probe_df.join(lookup_df, list(keys), "left").select(
        *rows.columns, *value_cols
    )
