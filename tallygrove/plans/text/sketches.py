"""Approximate word statistics from fixed-size sketches, in one pass without shuffling raw words."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode_outer,
    expr,
    floor,
    hll_sketch_estimate,
    lit,
    spark_partition_id,
    zeroifnull,
)

from tallygrove.functions.aggregates import distinct_estimate, distinct_sketch
from tallygrove.functions.strings import words
from tallygrove.plans.text.vocabulary import tokenize_lines

MERGE_FAN_IN = 500


def approx_vocabulary_size(lines: DataFrame) -> DataFrame:
    """Count words and estimate distinct words per file; a null `file_name` marks the total row."""
    occurrences = lines.select("file_name", explode_outer(words("line")).alias("word"))
    sketches = occurrences.groupBy("file_name").agg(
        count("word").alias("n_words"), distinct_sketch("word").alias("sketch")
    )
    total_exprs = [
        zeroifnull(F.sum("n_words")).alias("n_words"),
        distinct_estimate("sketch").alias("est_distinct"),
    ]
    per_file = sketches.select(
        "file_name", "n_words", hll_sketch_estimate("sketch").alias("est_distinct")
    )
    return per_file.unionByName(sketches.agg(*total_exprs), allowMissingColumns=True)


def approx_frequent_words(lines: DataFrame, inverse_support: int = 1_000) -> DataFrame:
    """Find words making up at least 1 / `inverse_support` of the text with a frequent-items sketch.

    Counts are never underestimated, so no frequent word is missed. They are overestimated by less
    than half the threshold, so no word below half the threshold is reported.
    """
    max_tracked = 8 * inverse_support
    # Merge sketches in two stages so that no task has to receive one from every other task.
    merge_group = floor(spark_partition_id() / MERGE_FAN_IN)
    partial_sketches = (
        tokenize_lines(lines)
        .withColumn("bundle", merge_group)
        .groupBy("bundle")
        .agg(
            count("*").alias("n"),
            expr(f"approx_top_k_accumulate(word, {max_tracked}) sketch"),
        )
    )
    # Group by a constant so that empty input yields no rows; a global sketch aggregate would fail.
    merged = partial_sketches.groupBy(lit("all")).agg(
        F.sum("n").alias("n_words"),
        expr(f"approx_top_k_combine(sketch, {max_tracked}) sketch"),
    )
    return (
        merged.selectExpr(
            f"inline(approx_top_k_estimate(sketch, {2 * inverse_support}))", "n_words"
        )
        .filter(col("count") * inverse_support >= col("n_words"))
        .toDF("word", "est_count", "n_words")
    )
