"""Toxicity scoring with a factorization machine over hashed terms (Rendle, ICDM 2010).

Each term has a linear weight and a latent vector, and each pair of terms in a document contributes
the dot product of their vectors. This captures interactions that a linear model cannot, such as a
harsh word and a group name that are harmless separately but toxic together.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    broadcast,
    col,
    count,
    explode,
    expr,
    flatten,
    lower,
    substring,
    transform,
    when,
    xxhash64,
)

from tallygrove.llm.spans import find_all
from tallygrove.sources.workspace import materialize

# Word prefixes of these lengths serve as stems, so that inflected forms share features.
STEM_LENGTHS = (4, 6)

_TRAINING_STEPS = 600
_BATCH_SIZE = 256
_LEARNING_RATE = 0.1
_DOCUMENTS_PER_MATRIX = 1_024


@dataclass
class FactorizationMachine:
    """A fitted model with one entry in `weights` and one row in `factors` per hash in `terms`."""

    terms: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Predict the toxicity probability for each row of a binary document-term matrix."""
        pairwise = ((features @ self.factors) ** 2).sum(1) - features @ (
            self.factors**2
        ).sum(1)
        logits = (
            self.bias
            + features @ self.weights
            + _interaction_scale(features) * pairwise / 2
        )
        return (1 + np.tanh(logits / 2)) / 2

    def gradients(self, features: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute the mean log loss gradients with respect to the bias, weights and factors."""
        errors = (self.scores(features) - labels) / len(labels)
        scaled_errors = errors * _interaction_scale(features)
        all_pairs_grad = features.T @ (
            scaled_errors[:, None] * (features @ self.factors)
        )
        self_pairs_grad = (scaled_errors @ features)[:, None] * self.factors
        return [
            errors.sum(keepdims=True),
            errors @ features,
            all_pairs_grad - self_pairs_grad,
        ]


def _interaction_scale(features: np.ndarray) -> np.ndarray:
    """Return a scale that keeps spurious pairs in long documents from dominating linear terms."""
    return np.maximum(features.sum(1), 1) ** -0.5


def hashed_terms(text: Column) -> Column:
    """Return the distinct 32-bit hashes of a text's lowercased words and their stems."""

    def hash_word_and_stems(word: Column) -> Column:
        # A word shorter than the stem length just repeats the full word's hash.
        stems = (
            F.hash(substring(word, 1, length), when(F.length(word) >= length, length))
            for length in STEM_LENGTHS
        )
        return array(F.hash(word), *stems)

    words = transform(find_all(text, r"[\p{L}\p{M}\p{N}]+"), lambda word: lower(word))
    return array_distinct(
        flatten(transform(array_distinct(words), hash_word_and_stems))
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    n_terms: int = 2_048,
    rank: int = 8,
    penalty: float = 0.01,
) -> FactorizationMachine:
    """Fit a model on the documents whose `toxic` value in `labels` is 1 or 0.

    Training uses a sample of at most `max_examples` labelled documents, up to half per class.
    Spark selects `n_terms` terms from the sample: half by chi-squared score and half by document
    frequency, since common terms may matter only in interactions. Classes are weighted equally.

    Null ids and other label values are ignored, and conflicting labels resolve to toxic. Duplicate
    texts count once. If either class has no examples, every text scores 0.5.
    """
    doc_labels = (
        labels.filter("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    sampled_labels = _balanced_sample(doc_labels, "doc_id", max_examples)
    examples = materialize(
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy(hashed_terms(col("text")).alias("terms"))
        .agg(F.max("toxic").cast("int").alias("toxic"))
    )
    counts = dict(examples.groupBy("toxic").count().collect())
    terms = (
        _select_vocabulary(examples, counts[0], counts[1], n_terms)
        if len(counts) == 2
        else []
    )
    terms = np.array(terms, np.int32)
    if not len(terms):
        return FactorizationMachine(
            terms, np.zeros(1), np.zeros(0), np.zeros((0, rank))
        )

    def pack_features(hashes: pa.Array) -> pa.Array:
        return pa.array(
            map(bytes, np.packbits(_presence_matrix(hashes, terms), axis=1)),
            pa.binary(),
        )

    packed = examples.select(
        arrow_udf(pack_features, "binary")("terms").alias("bits"), "toxic"
    )
    # One id can map to several texts, so apply the sample limit again.
    sample = sorted(
        _balanced_sample(materialize(packed), "bits", max_examples).collect()
    )
    bits = np.frombuffer(b"".join(row.bits for row in sample), np.uint8).reshape(
        len(sample), -1
    )
    features = np.unpackbits(bits, axis=1, count=len(terms))
    return _train(
        terms, features, np.array([row.toxic for row in sample]), rank, penalty
    )


def score_toxicity(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """Add a toxicity `score` from 0 to 1 that depends only on the document's full text.

    Null and empty texts are scored from the bias alone. Duplicate rows get the same score, ids may
    be null, and an existing `score` column is overwritten.
    """

    def score_batch(hashes: pa.Array) -> pa.Array:
        starts = range(0, len(hashes), _DOCUMENTS_PER_MATRIX)
        chunks = (hashes.slice(start, _DOCUMENTS_PER_MATRIX) for start in starts)
        scores = (
            model.scores(_presence_matrix(chunk, model.terms).astype(float))
            for chunk in chunks
        )
        return pa.array(np.concatenate([[], *scores]))

    # Round off floating-point noise, which can vary with a document's position in its batch.
    score = F.round(arrow_udf(score_batch, "double")(hashed_terms(col("text"))), 9)
    return docs.withColumn("score", score)


def _balanced_sample(df: DataFrame, key: str, limit: int) -> DataFrame:
    clean, toxic = (
        df.filter(col("toxic") == label)
        .orderBy(xxhash64(key))
        .limit(max(1, limit // 2))
        for label in (0, 1)
    )
    return clean.union(toxic)


def _select_vocabulary(
    examples: DataFrame, n_clean: int, n_toxic: int, n_terms: int
) -> list[int]:
    """Select the top terms by chi-squared statistic against the label and by document frequency."""
    total = n_clean + n_toxic
    counts = materialize(
        examples.select(explode("terms").alias("term"), "toxic")
        .groupBy("term")
        .agg(count("*").alias("n"), F.sum("toxic").alias("toxic"))
        .filter("n > 1")
    )
    chi2 = expr(
        f"try_divide(pow(toxic * {total} - n * {n_toxic}, 2), n * ({total} - n))"
    )
    top_by_chi2, top_by_frequency = (
        counts.orderBy(metric.desc(), "term").limit(n_terms // 2)
        for metric in (chi2, col("n"))
    )
    return sorted({row.term for row in top_by_chi2.union(top_by_frequency).collect()})


def _presence_matrix(hashes: pa.ListArray, terms: np.ndarray) -> np.ndarray:
    """Build a boolean document-term matrix."""
    columns = pc.index_in(hashes.flatten(), pa.array(terms))
    rows = hashes.value_parent_indices().filter(columns.is_valid())
    matrix = np.zeros((len(hashes), len(terms)), bool)
    matrix[rows.to_numpy(), columns.drop_null().to_numpy()] = True
    return matrix


def _train(
    terms: np.ndarray,
    features: np.ndarray,
    labels: np.ndarray,
    rank: int,
    penalty: float,
) -> FactorizationMachine:
    """Train with Adam on class-balanced mini-batches, using a lasso penalty for sparsity."""
    rng = np.random.default_rng(0)
    factors = rng.normal(0, 0.05, (len(terms), rank)).astype(np.float32)
    model = FactorizationMachine(
        terms, np.zeros(1, "f"), np.zeros(len(terms), "f"), factors
    )
    class_rows = [np.flatnonzero(labels == label) for label in (0, 1)]
    # Penalize terms that are common in non-toxic texts more, so they need stronger evidence.
    lasso = (
        penalty
        / len(labels) ** 0.5
        * (1 + 10 * np.sqrt(features[class_rows[0]].mean(0)))
    )
    # With few toxic examples, feature dropout keeps the model from relying on any single term.
    dropout = min(0.3, 30 / len(class_rows[1]))

    params = [model.bias, model.weights, model.factors]
    first_moments, second_moments = (
        [np.zeros_like(param) for param in params] for _ in range(2)
    )
    for step in range(1, _TRAINING_STEPS + 1):
        rows = np.concatenate(
            [rng.choice(indices, _BATCH_SIZE // 2) for indices in class_rows]
        )
        batch = features[rows] & (
            rng.random((len(rows), len(terms)), np.float32) >= dropout
        )
        grads = model.gradients(
            batch.astype(np.float32), labels[rows].astype(np.float32)
        )
        grads[1] += lasso * np.sign(model.weights)
        grads[2] += (lasso / (np.linalg.norm(factors, axis=1) + 1e-6))[
            :, None
        ] * factors
        lr = (
            _LEARNING_RATE
            * (1 - step / _TRAINING_STEPS)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for param, grad, m, v in zip(params, grads, first_moments, second_moments):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            param -= lr * m / (np.sqrt(v) + 1e-8)
    return model
