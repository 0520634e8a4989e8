"""Corpus-wide passage deduplication based on runs of consecutive sentences.

This follows C4's deduplication (Raffel et al., JMLR 2020), with two refinements. First, run length
depends on word count, since three short sentences can recur by chance while one long sentence
can't. Second, word runs serve as a fallback where sentences are long enough to hide a duplicate
passage. These are selected by winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003), so every
copy yields the same runs.
"""

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, collect_set, count, struct
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tallygrove.llm.corpus import join_annotations, document_key, join_with_prefilter
from tallygrove.llm.sentences import TextLayout, segment_texts
from tallygrove.llm.spans import merge_spans, replace_spans
from tallygrove.operators.joins import lookup
from tallygrove.sources.workspace import materialize

# Texts are segmented and hashed in chunks of this many bytes. A longer text is processed whole.
_BYTES_PER_STEP = 2**17
# The two halves of a run's hash, its span, and whether it is a within-document repeat (`echo`).
_RUN_SCHEMA = pa.schema(
    {
        "high": pa.int64(),
        "low": pa.int64(),
        "start": pa.int32(),
        "end": pa.int32(),
        "echo": pa.bool_(),
    }
)


@dataclass(frozen=True)
class RunThresholds:
    """Minimum run length: either `sentences` sentences and `words` words, or `ample_words` words.

    Every window of `passage_words` consecutive words contains a run, regardless of alignment.
    """

    sentences: int = 3
    words: int = 24
    ample_words: int = 32
    passage_words: int = 51

    def __post_init__(self) -> None:
        if not 0 < self.ample_words <= self.passage_words:
            raise ValueError("ample_words must lie between 1 and passage_words.")

    def runs(self, layout: TextLayout) -> np.ndarray:
        """Return the runs of all texts in order, as rows of [start, stop) word indices.

        Runs are built both forward and backward from each sentence, so that they cover a repeated
        passage from its first sentence to its last.
        """
        bounds = layout.sentences
        n_words = layout.sentences[-1]
        text_idx = layout.text_at(layout.words[:-1])

        def drop_cross_text(runs: np.ndarray) -> np.ndarray:
            return runs[text_idx[runs[:, 0]] == text_idx[runs[:, 1] - 1]]

        forward = drop_cross_text(self._sentence_runs(bounds))
        backward = drop_cross_text(
            n_words - self._sentence_runs(n_words - bounds[::-1])[:, ::-1]
        )
        end_text_idx = text_idx[self.passage_words - 1 :]
        passage_starts = np.flatnonzero(text_idx[: len(end_text_idx)] == end_text_idx)
        word_runs = self._word_runs(layout.plain.split(), passage_starts, forward)
        starts, stops = np.concatenate([forward, backward, word_runs]).T
        return np.column_stack(
            np.divmod(np.unique(starts * (n_words + 1) + stops), n_words + 1)
        )

    def _sentence_runs(self, bounds: np.ndarray) -> np.ndarray:
        """Return the shortest run starting at each sentence.

        `bounds` contains the word offset of each sentence, followed by the total word count.
        """
        starts = bounds[:-1]
        sentence_stops = np.arange(len(starts)) + self.sentences
        default_stops = np.maximum(
            sentence_stops, bounds.searchsorted(starts + self.words)
        )
        stops = np.minimum(
            default_stops, bounds.searchsorted(starts + self.ample_words)
        )
        in_range = stops < len(bounds)
        return np.column_stack([starts[in_range], bounds[stops[in_range]]])

    def _word_runs(
        self, words: list[bytes], passage_starts: np.ndarray, sentence_runs: np.ndarray
    ) -> np.ndarray:
        """Return a run of `ample_words` from the min-hash word of passages with no sentence run."""
        # Ignore runs that touch a passage's edge: a duplicate may have no sentence boundary there.
        next_run = sentence_runs[:, 0].searchsorted(passage_starts, side="right")
        uncovered = (
            np.append(sentence_runs[:, 1], len(words))[next_run]
            >= passage_starts + self.passage_words
        )
        if not uncovered.any():
            return np.empty((0, 2), int)
        hashes = np.fromiter(map(zlib.crc32, words), np.int64, len(words))
        ranks = hashes * len(words) + np.arange(len(words))
        windows = sliding_window_view(ranks, self.passage_words - self.ample_words + 1)
        starts = np.unique(
            reduce(np.minimum, windows.T)[passage_starts[uncovered]] % len(words)
        )
        return np.column_stack([starts, starts + self.ample_words])


def remove_repeated_spans(
    docs: DataFrame, length: RunThresholds = RunThresholds()
) -> DataFrame:
    """Remove every sentence in a previously seen run from `text`, and list the `removed_spans`.

    Sentences end at a line break, or at a period, question mark or exclamation mark followed by
    whitespace. Runs are compared with whitespace normalized. The earliest occurrence in the
    document with the lowest id is kept; null ids sort last, and ties are broken by a hash of the
    text. Span offsets refer to the original text.

    Every verbatim repeat of `length.passage_words` words is detected, even mid-sentence or in text
    without punctuation. In those cases only the repeated run is removed.

    Null texts and texts too short for a run are unchanged. Duplicate rows count as one document, so
    they are not deduplicated against each other. Any existing `removed_spans` is replaced.
    """
    keyed = docs.select(document_key().alias("key"), "text")
    schema = StructType([keyed.schema["key"], *from_arrow_schema(_RUN_SCHEMA)])
    runs = materialize(keyed.mapInArrow(partial(_hash_batches, length=length), schema))
    annotations = (
        _find_cross_document_repeats(runs.where("NOT echo"))
        .unionByName(runs.where("echo"))
        .groupBy("key")
        .agg(merge_spans(collect_set(struct("start", "end"))).alias("removed_spans"))
    )
    spans = coalesce("removed_spans", array())
    return join_annotations(docs, annotations).withColumns(
        {"text": replace_spans(col("text"), spans), "removed_spans": spans}
    )


def _find_cross_document_repeats(runs: DataFrame) -> DataFrame:
    """Return runs seen in an earlier document: prefilter on half the hash, then match it fully."""
    repeated = runs.groupBy("high").count().where("count > 1")
    candidates = materialize(
        join_with_prefilter(runs, repeated, "high", "count").drop("count")
    )
    hash_cols = ["high", "low"]
    first_seen = candidates.groupBy(hash_cols).agg(
        F.min("key").alias("first"), count("*").alias("n")
    )
    return (
        lookup(candidates, first_seen, hash_cols, size="n")
        .where("key != first")
        .select(runs.columns)
    )


def _hash_batches(
    batches: Iterable[pa.RecordBatch], length: RunThresholds
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy() + 1
        starts = np.unique(sizes.cumsum() // _BYTES_PER_STEP, return_index=True)[1]
        for start, stop in pairwise([*starts, len(batch)]):
            layout = segment_texts(
                [text or "" for text in batch["text"][start:stop].to_pylist()]
            )
            text_idx, *columns = _run_columns(layout, length.runs(layout))
            runs = pa.record_batch(columns, names=_RUN_SCHEMA.names).cast(_RUN_SCHEMA)
            yield runs.add_column(0, "key", batch["key"].take(start + text_idx))


def _run_columns(layout: TextLayout, runs: np.ndarray) -> list[np.ndarray]:
    """Return the text index and `_RUN_SCHEMA` columns for distinct runs and their merged repeats.

    Within-document repeats are flagged as `echo`, so they are removed without a corpus-wide lookup.
    """
    plain = layout.plain
    byte_ranges = zip(*layout.plain_words[runs.T].tolist())
    hashes = b"".join(
        [xxhash.xxh3_128_digest(plain[start:stop]) for start, stop in byte_ranges]
    )
    high, low = np.frombuffer(hashes, np.int64).reshape(-1, 2).T
    starts, ends = layout.words[runs.T]
    text_idx = layout.text_at(starts)
    ends = np.minimum(ends, layout.texts[text_idx + 1] - 1)

    order = np.lexsort((low, high))
    is_repeat = np.zeros(len(runs), bool)
    sorted_keys = np.stack([high, low, text_idx])[:, order]
    is_repeat[order[1:]] = (sorted_keys[:, 1:] == sorted_keys[:, :-1]).all(axis=0)

    # Merge overlapping repeats: emit only the first, extended to the end of the last.
    emit_mask = ~is_repeat
    repeats = np.flatnonzero(is_repeat)
    max_end = np.maximum.accumulate(ends[repeats])
    is_first = starts[repeats] > np.append(-1, max_end)[:-1]
    emit_mask[repeats[is_first]], ends[repeats[is_first]] = (
        True,
        max_end[np.roll(is_first, -1)],
    )
    offset = layout.texts[text_idx]
    return [
        column[emit_mask]
        for column in (text_idx, high, low, starts - offset, ends - offset, is_repeat)
    ]
