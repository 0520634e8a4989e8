"""Tests that source mixing is unbiased, shards are balanced, and neither depends on partitioning."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, floor, when

from tallygrove.llm.mixing import mix_sources, explode_copies
from tallygrove.llm.sharding import assign_shards, write_shards
from tests.helpers import assert_rows_equal
from tests.llm.brute_force import assert_balanced_shards


@pytest.fixture
def docs(spark):
    """Return documents of 1, 10 or 100 words. The last third of the rows are identical."""
    return (
        spark.range(0, 18_000, 1, 4)
        .selectExpr("least(id, 12000) AS doc_id")
        .selectExpr(
            "doc_id",
            "repeat('w ', int(pow(10, doc_id % 3))) AS text",
            "if(doc_id % 8 = 1, 'books', if(doc_id % 8 = 2, 'spam', 'web')) AS source",
            "date_add(DATE '2020-01-01', int(doc_id % 1000)) AS day",
        )
    )


def test_rounding_meets_targets_without_size_bias(spark, docs):
    weights_df = spark.createDataFrame(
        [("web", 0.5), ("books", 0.5)], ["source", "weight"]
    )
    mixed_df = mix_sources(docs, weights_df, share=0.45).cache()
    rows = mixed_df.collect()
    sampled_words = Counter()
    for row in rows:
        sampled_words[row.source, row.target] += row.size * row.copies
    target = 0.225 * sum(row.size for row in rows)
    assert dict(sampled_words.keys()) == pytest.approx(
        {"web": target, "books": target, "spam": 0}
    )
    assert all(
        abs(n_words - target) <= 50 for (_, target), n_words in sampled_words.items()
    )
    for size in (1, 10, 100):
        web_rows = [row for row in rows if (row.source, row.size) == ("web", size)]
        mean_copies = sum(row.copies for row in web_rows) / len(web_rows)
        assert mean_copies == pytest.approx(target / web_rows[0].source_size, abs=0.03)
    assert explode_copies(mixed_df).count() == sum(row.copies for row in rows)
    assert_rows_equal(mix_sources(docs.repartition(7), weights_df, share=0.45), rows)


def test_shards_meet_target_bytes_with_many_duplicate_rows(spark, docs, tmp_path):
    sharded_df = assign_shards(docs, ["source", "day"], target_bytes=140_000).cache()
    assert_balanced_shards([row.asDict() for row in sharded_df.collect()], 7)
    write_shards(
        assign_shards(docs.repartition(5), ["source", "day"], shards=7), f"{tmp_path}/s"
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/s").select(sharded_df.columns), sharded_df
    )


def test_sharding_splits_on_widest_dimension(spark):
    grid_df = spark.range(1_600).selectExpr(
        "id doc_id", "'' AS text", "id % 40 AS x", "id / 40 AS y"
    )
    constant_or_nan = when(col("x") == 0, float("nan")).otherwise(5.0)
    sharded_df = assign_shards(
        grid_df, [constant_or_nan, "x", floor("y") * 1_000], shards=16
    )
    counts_df = sharded_df.groupBy(
        "shard", floor(col("x") / 10), floor(col("y") / 10)
    ).count()
    assert_rows_equal(
        counts_df.select("shard", "count"), [(shard, 100) for shard in range(16)]
    )
