"""Exact word counts. Matching is sensitive to case, punctuation and accents."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    concat_ws,
    count_if,
    desc,
    explode,
    inline,
    size,
)

from tallygrove.functions.strings import tokens, words
from tallygrove.operators.grouping import count_by
from tallygrove.operators.joins import join_null_safe, lookup
from tallygrove.operators.ranking import top_n_per_group
from tallygrove.operators.records import with_columns_once
from tallygrove.sources.workspace import checkpoint
from tallygrove.sources.writers import require_new_path, write_lines


def word_count(
    df: DataFrame,
    text_col: str = "line",
    min_count: int | None = None,
    multiline: bool = True,
) -> DataFrame:
    """Count tokens split on single spaces; empty tokens count as the word ''.

    Line endings are also delimiters. For single-line text, `multiline=False` is faster.
    """
    token_rows = df.select(explode(tokens(text_col, multiline)).alias("word"))
    return count_by(token_rows, ["word"], min_count)


def save_word_count(
    lines: DataFrame, path: str, min_count: int | None = None
) -> DataFrame:
    """Write tab-separated words and counts to a new directory, and return the counts."""
    require_new_path(lines.sparkSession, path)
    counts = checkpoint(word_count(lines, min_count=min_count, multiline=False))
    write_lines(counts, concat_ws("\t", "word", "count"), path)
    return counts


def word_pair_counts(lines: DataFrame, min_count: int = 5) -> DataFrame:
    """Count frequent bigrams, with each one's `share` of all bigrams with the same first word."""
    line_words = with_columns_once(lines.select("line"), words=words("line"))
    n_pairs = size("words") - 1
    bigram_array = arrays_zip(
        F.slice("words", 1, n_pairs).alias("first_word"),
        F.slice("words", 2, n_pairs).alias("second_word"),
    )
    bigrams = line_words.filter(n_pairs > 0).select(inline(bigram_array))
    counts = count_by(bigrams, ["first_word", "second_word"])
    is_frequent = col("count") >= min_count
    prefix_totals = counts.groupBy("first_word").agg(
        F.sum("count").alias("total"), count_if(is_frequent).alias("n_frequent")
    )
    joined = lookup(
        counts.filter(is_frequent),
        prefix_totals.filter("n_frequent > 0"),
        ["first_word"],
        size="n_frequent",
    )
    return joined.selectExpr(
        "first_word", "second_word", "count", "count / total AS share"
    )


def top_words_by(
    df: DataFrame, group_col: str, text_col: str, k: int = 100
) -> DataFrame:
    """Return each group's `k` most frequent words and their cumulative `coverage` of its text."""
    occurrences = df.select(
        group_col, explode(words(text_col, multiline=True)).alias("word")
    )
    counts = count_by(occurrences, [group_col, "word"])
    totals = counts.groupBy(group_col).agg(F.sum("count").alias("total"))
    top_words = top_n_per_group(counts, [group_col], [desc("count"), "word"], k)
    running_total = F.sum("count").over(Window.partitionBy(group_col).orderBy("rk"))
    return join_null_safe(
        top_words.withColumn("covered", running_total), totals, [group_col]
    ).selectExpr(group_col, "rk", "word", "count", "covered / total AS coverage")
