"""Tests that compare span merging and replacement with Python string operations."""

from itertools import groupby
from random import Random

from pyspark.sql.functions import col

from tallygrove.llm.spans import matches, replace_spans


def test_replace_spans_merges_overlapping_adjacent_and_nested_spans(spark):
    rng = Random(1)
    cases = [(None, [], None), ("untouched", None, "untouched")]
    for length in [1, 2, 5, 20, 20, 60, 3_000]:
        text = "".join(rng.choices("ab é😀\ufeff\ufffe\x00\n", k=length))
        starts = rng.choices(range(length), k=1 + length // 7)
        spans = [(start, min(length, start + rng.randint(1, 9))) for start in starts]
        covered = {pos for span in spans for pos in range(*span)}
        runs = groupby(range(length), key=covered.__contains__)
        segments = (
            "#" if in_span else "".join(text[i] for i in run) for in_span, run in runs
        )
        cases.append((text, spans, "".join(segments)))
    df = spark.createDataFrame(
        cases, "t string, s array<struct<start:int,end:int>>, e string"
    )
    for actual, expected in df.select(replace_spans(df.t, df.s, "#"), "e").collect():
        assert actual == expected


def test_finds_and_replaces_100k_matches_in_one_text(spark):
    df = spark.range(1).selectExpr("repeat('é 12 ', 100000 + int(id)) AS text")
    spans_df = df.withColumn("spans", matches(col("text"), "[0-9]+"))
    assert (
        spans_df.select(replace_spans(spans_df.text, spans_df.spans, "#")).first()[0]
        == "é # " * 100_000
    )
