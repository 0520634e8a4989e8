"""Tests for quality filter ordering and toxicity model training."""

from random import Random

from pyspark.sql.functions import avg, col

from tallygrove.llm import toxicity
from tallygrove.llm.quality import REPETITIVE, TOO_SHORT, evaluate_quality
from tallygrove.llm.queries import read_table


def test_rules_filter_low_quality_documents_without_shuffle(spark, sample_dir, capsys):
    quality_df = evaluate_quality(
        read_table(spark, sample_dir, "documents"), report=["n_words"]
    )
    quality_df.explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and "Python" not in plan
    labelled_df = quality_df.filter("n_words >= 50").join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    )
    pass_rates = dict(
        labelled_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.05
