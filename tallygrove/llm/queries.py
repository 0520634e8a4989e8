"""Queries that run the corpus operators on a directory of tables, with production settings.

The directory contains `documents` (`doc_id`, `text`, `lang`, `source`, `n_chars`), `labels`
(`doc_id`, `toxic`) and `benchmark` (`item_id`, `text`). Every query returns one row per row of
`documents`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    expr,
    lit,
    log1p,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from tallygrove.llm import credentials, personal_data, quality
from tallygrove.llm.decontamination import find_contamination
from tallygrove.llm.line_templates import drop_template_lines
from tallygrove.llm.mixing import mix_sources, assign_cyclic_weights
from tallygrove.llm.repeated_spans import remove_repeated_spans
from tallygrove.llm.sharding import assign_shards
from tallygrove.llm.simhash import near_duplicate_classes
from tallygrove.llm.toxicity import fit_toxicity, score_toxicity

SHARDS = 16
SOURCE_WEIGHTS = (5, 2, 1)
TOXICITY_THRESHOLD = 0.7


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of `<data_dir>/<name>.parquet`, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out() -> Column:
    """Return whether a document is in the one-third holdout set used to measure accuracy."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)


def with_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add a toxicity `score` from a model trained on the labels outside the holdout set."""
    return score_toxicity(docs, fit_toxicity(docs, labels.filter(~held_out())))


def with_copies(docs: DataFrame) -> DataFrame:
    """Add the `copies` needed to mix the sources by `SOURCE_WEIGHTS`, preserving corpus size."""
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def with_shards(docs: DataFrame) -> DataFrame:
    """Add `shard` and `slot`, sharding by source, language and log document length."""
    return assign_shards(docs, ["source", "lang", log1p("n_chars")], shards=SHARDS)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of the strict format matches, and all seed and learned spans."""
    annotated = personal_data.find_personal_data(
        read_table(spark, data_dir, "documents")
    )
    learned = transform(
        "learned_spans", lambda span: span.dropFields("confidence", "pattern")
    )
    kinds = personal_data.KINDS
    sort_keys = ("rank", "start")
    return annotated.select(
        "doc_id",
        *_count_spans("seed_spans", kinds),
        sha2(_format_spans(col("seed_spans"), kinds, sort_keys), 256).alias(
            "base_sha256"
        ),
        _format_spans(concat("seed_spans", learned), kinds, sort_keys).alias("spans"),
    )


def template_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text without the lines whose template recurs across documents."""
    return drop_template_lines(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "text",
        size("dropped_lines").cast("bigint").alias("n_dropped"),
        array_join(col("dropped_lines").cast("array<string>"), ",").alias(
            "dropped_lines"
        ),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of known-format secrets, all spans, and live/example counts."""
    annotated = credentials.find_secrets(read_table(spark, data_dir, "documents"))
    known_kinds = [detector.kind for detector in credentials.KNOWN_FORMATS]
    sort_keys = ("start", "rank")
    known_spans = F.filter("secrets", lambda span: span["kind"].isin(known_kinds))
    return annotated.select(
        "doc_id",
        *_count_spans("secrets", known_kinds),
        sha2(_format_spans(known_spans, known_kinds, sort_keys), 256).alias(
            "base_sha256"
        ),
        _format_spans(col("secrets"), credentials.KINDS, sort_keys).alias("spans"),
        *_count_spans("secrets", ["live", "example"], field="verdict"),
    )


def repeated_span_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text without the sentence runs that occur earlier in the corpus."""
    return remove_repeated_spans(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "text",
        "aggregate(removed_spans, 0L, (n, span) -> n + span.end - span.start) AS removed_chars",
        "array_join(transform(removed_spans, s -> s.start || ':' || s.end), ',') AS removed_spans",
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of `SHARDS` shards of roughly equal byte size."""
    docs = read_table(spark, data_dir, "documents")
    with_crc = docs.withColumn(
        "text_crc32", crc32(coalesce("text", lit("")).cast("binary"))
    )
    balance_by = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return with_shards(with_crc).select(
        "doc_id", "size", "text_crc32", balance_by, "shard", "slot", grown_shard
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's basic metrics, whether it is too short or repetitive, and `kept`."""
    report = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    evaluated = quality.evaluate_quality(
        read_table(spark, data_dir, "documents"), report=report
    )
    metrics = {name: col(name) for name in report}
    base_failed = quality.TOO_SHORT.rejects(metrics) | quality.REPETITIVE.rejects(
        metrics
    )
    return evaluated.select("doc_id", *report, base_failed.alias("base_failed"), "kept")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count, along with its source's size and target."""
    return with_copies(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word overlap with the benchmark, and a digest of the matched items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the lowest id among its near duplicates."""
    components = near_duplicate_classes(read_table(spark, data_dir, "documents"))
    return components.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    scored = with_toxicity(docs, labels)
    return scored.select("doc_id", held_out().alias("held_out"), "score", predicted)


QUERIES = {
    query.__name__: query
    for query in (
        personal_data_spans,
        template_line_removal,
        secret_spans,
        repeated_span_removal,
        shard_assignment,
        quality_verdicts,
        source_mixture,
        benchmark_contamination,
        simhash_components,
        toxicity_scores,
    )
}


def _count_spans(
    spans: str, values: Sequence[str], field: str = "kind"
) -> list[Column]:
    """Build an `n_<value>` column for each value, counting the spans whose `field` equals it."""
    return [
        expr(
            f"bigint(size(filter({spans}, span -> span.{field} = '{value}'))) AS n_{value}"
        )
        for value in values
    ]


def _format_spans(
    spans: Column, kinds: Sequence[str], sort_keys: Sequence[str]
) -> Column:
    """Format spans as comma-separated `kind:start:end`, sorted by `start` and the kind's `rank`."""

    def to_sort_entry(span: Column) -> Column:
        keys = {
            "start": span["start"],
            "rank": array_position(lit(list(kinds)), span["kind"]),
        }
        label = concat_ws(":", span["kind"], span["start"], span["end"])
        return struct(
            *(keys[name].alias(name) for name in sort_keys), label.alias("label")
        )

    return array_join(sort_array(transform(spans, to_sort_entry))["label"], ",")
