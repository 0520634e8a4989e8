"""Text jobs that read tables from a data directory and write files to the shared workspace."""

from pyspark.sql import DataFrame, SparkSession

from tallygrove.plans.text import counts, sketches, vocabulary
from tallygrove.sources.tables import read_table
from tallygrove.sources.workspace import new_scratch_path


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count space-delimited tokens and save the counts as text files."""
    return counts.save_word_count(
        read_table(spark, data_dir, "text_lines"), new_scratch_path(spark)
    )


def word_count_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and save only the words that occur at least five times."""
    lines = read_table(spark, data_dir, "text_lines")
    return counts.save_word_count(lines, new_scratch_path(spark), min_count=5)


def word_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count frequent bigrams, with the probability of the second word given the first."""
    return counts.word_pair_counts(read_table(spark, data_dir, "text_lines"))


def top_words_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's 100 most frequent words and their cumulative text coverage."""
    return counts.top_words_by(read_table(spark, data_dir, "documents"), "lang", "text")


def sorted_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each word a sequential ID and save the vocabulary as sorted text files."""
    return vocabulary.publish_vocabulary(
        read_table(spark, data_dir, "text_lines"), new_scratch_path(spark)
    )


def text_file_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's lines, words, distinct words and words that occur only once."""
    return vocabulary.compute_file_stats(read_table(spark, data_dir, "text_lines"))


def distinctive_words_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's top ten keywords by TF-IDF score."""
    return vocabulary.top_tfidf_words(read_table(spark, data_dir, "text_lines"))


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct word counts per file and overall from sketches built in a single scan."""
    return sketches.approx_vocabulary_size(read_table(spark, data_dir, "text_lines"))


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words that make up at least 0.1% of the text, using a fixed-size sketch."""
    return sketches.approx_frequent_words(read_table(spark, data_dir, "text_lines"))
