"""Streaming word counts over text files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit

from tallygrove.functions.strings import tokens
from tallygrove.sources.tables import LINES_SCHEMA
from tallygrove.streaming.job import StreamJob


def _merge_word_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("word").agg(
        F.sum("count").alias("count"), F.min("first_line_id").alias("first_line_id")
    )


class WordCounts(StreamJob):
    """Maintains each word's count and the ID of the first line containing it."""

    source_schema = LINES_SCHEMA
    arrival_order = "line_id"

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        schema = "word string, count bigint, first_line_id bigint"
        self.counts = self.table("counts", schema, "word", _merge_word_counts)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(
            explode(tokens("line")).alias("word"),
            lit(1).alias("count"),
            col("line_id").alias("first_line_id"),
        )

    def apply(self, rows: DataFrame, batch_id: int) -> None:
        self.counts.merge(rows, batch_id)

    def result(self) -> DataFrame:
        return self.counts.read()
