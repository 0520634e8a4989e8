"""Corpus-wide and per-file vocabulary statistics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count_if, explode, length, ln, when

from tallygrove.functions.numbers import round_for_comparison
from tallygrove.functions.strings import case_insensitive_sort_keys, tokens, words
from tallygrove.operators.grouping import count_by
from tallygrove.operators.joins import lookup
from tallygrove.operators.ordering import number_rows
from tallygrove.operators.ranking import top_n_per_group
from tallygrove.sources.writers import require_new_path, write_lines


def tokenize_lines(lines: DataFrame) -> DataFrame:
    """Return one (`file_name`, `word`) row per occurrence of a non-empty word."""
    return lines.select("file_name", explode(words("line")).alias("word"))


def build_sorted_vocabulary(lines: DataFrame) -> DataFrame:
    """Return each word's occurrence and file counts, numbered from 1 in case-insensitive order."""
    totals = (
        count_by(tokenize_lines(lines), ["word", "file_name"])
        .groupBy("word")
        .agg(F.sum("count").alias("count"), F.count("*").alias("n_files"))
    )
    numbered = number_rows(totals, case_insensitive_sort_keys("word"), "word_no")
    return numbered.select("word", "word_no", "count", "n_files")


def publish_vocabulary(lines: DataFrame, path: str) -> DataFrame:
    """Write and return the sorted vocabulary; reading the text files by name preserves its order.

    Fields are tab-separated: ID, count, file count and word. The word is last as it may contain tabs.
    """
    require_new_path(lines.sparkSession, path)
    vocabulary = build_sorted_vocabulary(lines)
    write_lines(
        vocabulary, concat_ws("\t", "word_no", "count", "n_files", "word"), path
    )
    return vocabulary


def compute_file_stats(lines: DataFrame) -> DataFrame:
    """Compute line, word and vocabulary counts for each file."""
    line_stats = lines.groupBy("file_name").agg(
        F.count("*").alias("n_lines"),
        count_if(col("line") == "").alias("n_empty_lines"),
        F.max(length("line")).alias("longest_line"),
    )
    token_rows = lines.select("file_name", explode(tokens("line")).alias("piece"))
    is_word = col("piece") != ""
    count = col("count")
    word_stats = (
        count_by(token_rows, ["file_name", "piece"])
        .groupBy("file_name")
        .agg(
            F.sum(when(is_word, count).otherwise(0)).alias("n_words"),
            F.sum(when(is_word, 0).otherwise(count)).alias("n_empty_pieces"),
            count_if(is_word).alias("n_distinct"),
            count_if(is_word & (count == 1)).alias("n_once"),
        )
    )
    return line_stats.join(word_stats, "file_name").select(
        "file_name", "n_lines", "n_empty_lines", *word_stats.columns[1:], "longest_line"
    )


def top_tfidf_words(lines: DataFrame, k: int = 10) -> DataFrame:
    """Return each file's top `k` words by TF-IDF score, excluding words found in every file."""
    total_files = lines.select("file_name").distinct().count()
    counts = count_by(tokenize_lines(lines), ["word", "file_name"])
    doc_freq = counts.groupBy("word").agg(count_if(col("count") > 0).alias("n_files"))
    scored = (
        lookup(counts, doc_freq, ["word"], size="n_files")
        .filter(col("n_files") < total_files)
        .withColumn("score", col("count") * ln(total_files / col("n_files")))
    )
    top_words = top_n_per_group(
        scored, ["file_name"], [round_for_comparison("score").desc(), "word"], k
    )
    return top_words.select("file_name", "rk", "word", "count", "n_files", "score")
