"""Detect rare species names that are likely misspellings of common ones."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    explode,
    left,
    lit,
    lower,
    md5,
    right,
    sequence,
    struct,
    transform,
    unhex,
)

from tallygrove.operators.joins import lookup
from tallygrove.plans.trees.inventory import filter_with_species, parse_records
from tallygrove.sources.workspace import checkpoint


def _wildcard_blocking_keys(text: Column) -> Column:
    """Build hashed blocking keys by inserting or substituting a wildcard at each position.

    Two strings share a key if and only if their edit distance is at most one. The wildcard is a
    newline, which cannot occur within an input line.
    """
    length = F.length(text)

    def build_keys(width: int) -> Column:
        def hash_with_wildcard(start: Column) -> Column:
            parts = left(text, start), right(text, length - start - width)
            return unhex(md5(concat_ws("\n", *parts)))

        return transform(sequence(lit(0), length - width), hash_with_wildcard)

    return concat(build_keys(0), build_keys(1))


def find_spelling_variants(lines: DataFrame, min_ratio: int = 5) -> DataFrame:
    """For each name, suggest the most frequent name within one edit, ignoring case.

    A suggestion must be at least `min_ratio` times as frequent as the original. Blocking avoids
    pairwise comparison: find the most frequent name per key, then the best across each name's keys.
    """
    name_counts = checkpoint(
        filter_with_species(parse_records(lines))
        .groupBy(concat_ws(" ", "genus", "species").alias("name"))
        .agg(count("*").alias("n_lines"))
        .withColumn("form", lower("name"))
    )
    sort_key = struct((-col("n_lines")).alias("rarity"), "name", "form")
    normalized_names = name_counts.groupBy("form").agg(
        F.min(sort_key).alias("best"), count("*").alias("names")
    )
    # Names sharing a key differ by one character, so alphabet size bounds each window partition.
    best_matches = (
        normalized_names.withColumn(
            "key", explode(_wildcard_blocking_keys(col("form")))
        )
        .withColumn("best", F.min("best").over(Window.partitionBy("key")))
        .groupBy("form", "names")
        .agg(F.min("best").alias("best"))
    )
    suggestions = lookup(name_counts, best_matches, ["form"], size="names").selectExpr(
        "name",
        "n_lines",
        "best.name AS suggestion",
        "-best.rarity AS suggestion_lines",
        "int(best.form != form) AS distance",
    )
    meets_min_ratio = col("suggestion_lines") >= min_ratio * col("n_lines")
    return suggestions.filter(meets_min_ratio & (col("suggestion") != col("name")))
