"""Five-stage pipeline that turns raw documents into training shards.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but
the last return exactly their input columns, passing extra columns through regardless of name.
Handling of nulls, empty texts and duplicate rows follows each stage's operator. Empty input
produces empty output.
"""

from argparse import ArgumentParser
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from tallygrove.llm import queries
from tallygrove.llm.decontamination import find_contamination, remove_contamination
from tallygrove.llm.mixing import explode_copies
from tallygrove.llm.sharding import write_shards
from tallygrove.llm.simhash import drop_near_duplicates
from tallygrove.session import build_session
from tallygrove.sources.workspace import materialize
from tallygrove.sources.writers import require_new_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the `labels` table."""
    scored = queries.with_toxicity(
        _wrap_rows(docs), queries.read_table(spark, sf_dir, "labels")
    )
    return scored.filter(col("score") < queries.TOXICITY_THRESHOLD).select("row.*")


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document from each group of near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that match the `benchmark` table and drop heavily contaminated documents."""
    annotated = find_contamination(
        _wrap_rows(docs), queries.read_table(spark, sf_dir, "benchmark")
    )
    n_chars = when(col("n_hit") > 0, length("text")).otherwise(col("row.n_chars"))
    row = col("row").withField("text", col("text")).withField("n_chars", n_chars)
    return remove_contamination(annotated).select(row.alias("row")).select("row.*")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so each source has its target share of the word count."""
    return explode_copies(queries.with_copies(_wrap_rows(docs))).select("row.*")


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `size`, `shard` and `slot` columns, replacing any existing columns with those names."""
    return queries.with_shards(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing intermediate results as Parquet."""
    docs = queries.read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    for _, stage in upstream_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select the operator inputs plus a `row` struct that protects all columns from overwrites."""
    return docs.select("doc_id", "text", "source", struct("*").alias("row"))


def main() -> None:
    """Run the pipeline on a directory of tables and write one Parquet directory per shard."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "tables", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder")
    args = parser.parse_args()
    spark = build_session("tallygrove corpus pipeline")
    require_new_path(spark, args.output)
    write_shards(run(spark, args.tables), args.output)


if __name__ == "__main__":
    main()
