"""Helpers for building document keys and joining annotations back to corpus rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from tallygrove.operators.joins import lookup, prefilter
from tallygrove.operators.ordering import sum_before
from tallygrove.sources.workspace import materialize


def document_key() -> Column:
    """Build a document's composite key from its ID and text hash. Keys sort by ID, nulls last."""
    return struct(
        col("doc_id").isNull().alias("unnamed"),
        col("doc_id").alias("doc_id"),
        xxhash64("text").alias("digest"),
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it differs from every lowercased column name in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def evaluate_once(value: Column) -> Column:
    """Wrap a projected expression so it is evaluated once per row, not inlined into filters."""
    return explode(array(value))


def join_annotations(
    docs: DataFrame, annotations: DataFrame, key: Column | None = None
) -> DataFrame:
    """Left-join `annotations`, which must have at most one row per `key`, onto `docs`.

    The annotations are materialized first so Spark knows their size. If they are small, it
    broadcasts them and avoids shuffling the document text.
    """
    key_col = unique_column_name(docs, "key")
    struct_col = unique_column_name(docs, "found")
    keyed = docs.withColumn(key_col, document_key() if key is None else key)
    packed = materialize(annotations).select(struct("*").alias(struct_col))
    joined = keyed.join(packed, col(key_col) == col(struct_col)["key"], "left").drop(
        key_col
    )
    columns = {
        name: col(struct_col)[name] for name in annotations.columns if name != "key"
    }
    return joined.withColumns(columns).drop(struct_col)


def join_with_prefilter(
    df: DataFrame, lookup_df: DataFrame, key: str, size_col: str
) -> DataFrame:
    """Inner-join `df` to a lookup table that covers only a small subset of its keys.

    `lookup_df` must have one row per key, with that key's size in `size_col`. A bounded-size
    bitmap of its keys filters out most non-matching rows before the shuffle.
    """
    lookup_df = materialize(lookup_df)
    candidates = prefilter(df, lookup_df, [key])
    return lookup(candidates, lookup_df, [key], size=size_col).filter(
        col(size_col).isNotNull()
    )


def with_sampling_hash(
    docs: DataFrame, output_col: str, extra_keys: Sequence[Column], num_buckets: int
) -> DataFrame:
    """Add a deterministic 64-bit sampling hash of the document key and `extra_keys`.

    Rows with identical keys share a hash, unless they exceed `1 / num_buckets` of the table. Such
    rows are numbered and rehashed with that number as a salt, so no hash covers a large group.
    """
    sampling_hash = xxhash64(document_key(), *extra_keys)
    is_skewed = col("count") > max(1, docs.count() // num_buckets)
    if docs.groupBy("doc_id").count().filter(is_skewed).isEmpty():
        return docs.withColumn(output_col, sampling_hash)

    hashed = docs.select(struct("*").alias("row"), sampling_hash.alias("ticket"))
    hot_keys = broadcast(
        materialize(hashed.groupBy("ticket").count().filter(is_skewed))
    )
    skewed_rows = hashed.join(hot_keys, "ticket", "left_semi").withColumns(
        {"place": monotonically_increasing_id(), "one": lit(1)}
    )
    numbered = sum_before(
        materialize(skewed_rows), ["ticket"], ["place"], "one", "copy"
    )
    salted = numbered.select("row", xxhash64("ticket", "copy").alias("ticket"))
    combined = hashed.join(hot_keys, "ticket", "left_anti").unionByName(salted)
    return combined.select("row.*", col("ticket").alias(output_col))
