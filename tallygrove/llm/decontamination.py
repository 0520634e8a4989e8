"""Detect benchmark contamination in training documents using a generalized suffix automaton.

The automaton accepts every contiguous word sequence in any benchmark item. A single pass over a
document finds the longest exact match ending at each word, without hashing. Words are sequences of
digits, letters and non-ASCII characters, with A to Z lowercased.
"""

import math
import re
from collections.abc import Callable, Iterable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, collect_set, expr, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StringType, StructType

from tallygrove.llm.corpus import (
    join_annotations,
    document_key,
    evaluate_once,
    unique_column_name,
)
from tallygrove.llm.spans import replace_spans
from tallygrove.llm.suffix_automaton import BenchmarkItem, SuffixAutomaton
from tallygrove.llm.window_filter import WindowFilter
from tallygrove.operators.ordering import sum_before
from tallygrove.sources.workspace import materialize

# Bytes of benchmark text per automaton. A block may exceed this by at most one item.
BLOCK_BYTES = 2**20
# The prefilter is sized to match the blocks it covers, up to this limit.
MAX_FILTER_BYTES = 2**26

_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_NORMALIZATION_TABLE = bytes(
    byte if _WORD.match(chr(byte)) else ord(" ") for byte in range(256)
).lower()
_SPANS_TYPE = ArrayType(StructType().add("start", "integer").add("end", "integer"))
_SCAN_SCHEMA = (
    StructType()
    .add("n_words", "long")
    .add("n_hit", "long")
    .add("item_ids", ArrayType(StringType()))
    .add("hit_spans", _SPANS_TYPE)
    .add("hit_words", _SPANS_TYPE)
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_words: int = 10,
    min_coverage: float = 1.0,
) -> DataFrame:
    """Add `n_words`, `n_hit` (matched word count), `hit_spans` and the matched `item_ids`.

    A match is a contiguous sequence of an item's words that is at least `min_words` long or covers
    at least `min_coverage` of the item. `benchmark` must have `item_id` and `text` columns. Matched
    IDs are returned as distinct, sorted strings.

    A benchmark of up to `BLOCK_BYTES` needs one scan and no shuffle. Larger benchmarks need two
    scans: the first materializes the candidate documents to check against the additional blocks.

    Null texts have no words, and items without words never match. Items with a null ID produce
    hits but are omitted from `item_ids`. Duplicate rows get identical results, and document IDs
    may be null. Output columns replace existing columns with the same name.
    """
    *other_blocks, last_block = _split_benchmark(benchmark)

    def build_item(item_id: str | None, text: str) -> BenchmarkItem:
        words = _tokenize(text.encode())
        return BenchmarkItem(
            item_id, words, max(1, min(min_words, math.ceil(min_coverage * len(words))))
        )

    def collect_items(block: DataFrame) -> list[BenchmarkItem]:
        return [build_item(row.item_id, row.text) for row in block.collect()]

    def scan_block(block: DataFrame, prior_scans: Column) -> Column:
        automaton = SuffixAutomaton.of(collect_items(block))
        return evaluate_once(
            _build_scan_udf(docs.sparkSession, automaton)(
                col("text").cast("binary"), prior_scans
            )
        )

    def find_block_hits(block: DataFrame, candidates: DataFrame) -> DataFrame:
        scanned = candidates.select("key", scan_block(block, null_scans).alias("scan"))
        return materialize(scanned.where("scan.n_hit > 0"))

    prior_scans = null_scans = lit(None).cast(ArrayType(_SCAN_SCHEMA))
    if other_blocks:
        filter_bytes = min(len(other_blocks) * BLOCK_BYTES, MAX_FILTER_BYTES)
        candidates = _find_candidate_docs(
            docs, map(collect_items, other_blocks), filter_bytes
        )
        hits = reduce(
            DataFrame.union,
            (find_block_hits(block, candidates) for block in other_blocks),
        )
        docs = join_annotations(
            docs, hits.groupBy("key").agg(collect_set("scan").alias("hit_spans"))
        )
        prior_scans = col("hit_spans")
    scan_col = unique_column_name(docs, "scan")
    outputs = {
        name: col(scan_col)[name]
        for name in ("n_words", "n_hit", "item_ids", "hit_spans")
    }
    return (
        docs.withColumn(scan_col, scan_block(last_block, prior_scans))
        .withColumns(outputs)
        .drop(scan_col)
    )


def remove_contamination(
    annotated: DataFrame, max_hit_fraction: float = 0.5
) -> DataFrame:
    """Replace each span found by `find_contamination` with an ellipsis.

    The ellipsis counts as a word, so the surrounding words can't form a new match. Documents with
    more than `max_hit_fraction` of their words matched are largely benchmark text and are dropped.
    """
    within_threshold = col("n_hit") <= max_hit_fraction * col("n_words")
    text = replace_spans(col("text"), col("hit_spans"), "\u2026")
    return annotated.where(within_threshold).withColumn("text", text)


def _split_benchmark(benchmark: DataFrame) -> list[DataFrame]:
    """Deduplicate the benchmark items and split them into one or more blocks of bounded size."""
    items = benchmark.where("text IS NOT NULL").selectExpr(
        "string(item_id) AS item_id", "text", "bigint(octet_length(text)) + 1 AS bytes"
    )
    items = materialize(
        sum_before(items.distinct(), [], ["item_id", "text"], "bytes", "offset")
    )
    block_expr = expr(f"offset div {BLOCK_BYTES}")
    block_ids = sorted(row[0] for row in items.select(block_expr).distinct().collect())
    return [items.where(block_expr == block_id) for block_id in block_ids or [0]]


def _tokenize(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


def _find_candidate_docs(
    docs: DataFrame, blocks: Iterable[list[BenchmarkItem]], filter_bytes: int
) -> DataFrame:
    """Return `key` and `text` for all documents matching the blocks, plus some false positives."""
    window_filter = WindowFilter(np.zeros(filter_bytes, np.uint8))
    for items in blocks:
        window_filter.add(items)
    broadcast_state = docs.sparkSession.sparkContext.broadcast(vars(window_filter))

    def prefilter_batch(texts: pa.Array) -> pa.Array:
        may_match = WindowFilter(**broadcast_state.value).may_match
        return pa.array(
            [may_match(_tokenize(text.as_py() or b"")) for text in texts], pa.bool_()
        )

    is_candidate = arrow_udf(prefilter_batch, "boolean")(col("text").cast("binary"))
    return materialize(
        docs.where(is_candidate).select(document_key().alias("key"), "text")
    )


def _build_scan_udf(
    spark: SparkSession, automaton: SuffixAutomaton
) -> Callable[..., Column]:
    # Broadcast plain lists and dicts so executors can unpickle them without this package.
    broadcast_state = spark.sparkContext.broadcast(vars(automaton))

    def scan_batch(texts: pa.Array, prior_scans: pa.Array) -> pa.Array:
        matcher = SuffixAutomaton(**broadcast_state.value)
        rows = zip(texts, prior_scans.to_pylist())
        scans = [
            _scan(matcher, text.as_py() or b"", prior or []) for text, prior in rows
        ]
        return pa.array(scans, to_arrow_type(_SCAN_SCHEMA))

    return arrow_udf(scan_batch, _SCAN_SCHEMA)


def _scan(automaton: SuffixAutomaton, text: bytes, prior_scans: list[dict]) -> tuple:
    """Find matches in one document and merge them with its matches from other blocks."""
    words = _tokenize(text)
    matched_ids = {item_id for scan in prior_scans for item_id in scan["item_ids"]}
    ranges = [
        (span["start"], span["end"])
        for scan in prior_scans
        for span in scan["hit_words"]
    ]
    for start, end, item_ids in automaton.matches(words):
        ranges.append((start, end))
        matched_ids.update(item_ids)
    if not ranges:
        return len(words), 0, [], [], []
    merged: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    word_offsets = [
        word.span() for word in _WORD.finditer(text.decode(errors="replace"))
    ]
    spans = [
        (word_offsets[start][0], word_offsets[end - 1][1]) for start, end in merged
    ]
    n_hit = sum(end - start for start, end in merged)
    return len(words), n_hit, sorted(matched_ids - {None}), spans, merged
