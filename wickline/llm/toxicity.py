"""Toxicity classifier using subword embeddings (Joulin et al., 2017; Bojanowski et al., 2017).

Each text is represented by the mean of its character n-gram embeddings, which a linear softmax
layer maps to a probability. The embeddings and softmax layer are trained jointly. An unseen
misspelling shares most n-grams with the original word, so it gets a similar embedding.

Toxic content is often one or two words among hundreds, so a model that updates every embedding
freely overfits its training texts. Each embedding's learning rate therefore scales with the
evidence that its n-gram is more frequent in one class. N-grams without such evidence stay at zero.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.llm import samples
from wickline.llm.batches import (
    BATCH_BYTES,
    Words,
    hash_char_ngrams,
    lengths_to_offsets,
    sum_segments,
    slice_texts,
    sanitize_text,
)
from wickline.llm.workers import release_free_memory, releases_memory

GRAM_SIZES = (3, 4, 5, 6)
THRESHOLD = 0.3

_BUCKET_BITS = 22
_LEAST_EVIDENCE = 0.5
# Pad every bag with zero vectors (about 20 words' worth) so no n-gram can dominate a short text.
_PADDING_GRAMS = 300
# Training shares memory with the Spark session, so process texts and buckets in small chunks.
_FIT_BYTES = 1 << 19
_FIT_BUCKETS = 1 << 16


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. ``max_texts`` and ``max_bytes`` cap the training sample size."""

    max_texts: int = 8_000
    max_bytes: int = 24 << 20
    max_vectors: int = 20_000
    dimensions: int = 16
    steps: int = 120
    learning_rate: float = 0.15
    weight_decay: float = 1e-5
    seed: int = 0


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class _Bags:
    """Bag-of-n-grams COO matrix: row ``text``, column ``vector``, relative frequency ``share``."""

    text: np.ndarray
    vector: np.ndarray
    share: np.ndarray
    n_texts: int

    @classmethod
    def of(
        cls, texts: pa.Array, buckets: np.ndarray, chunk_bytes: int = BATCH_BYTES
    ) -> "_Bags":
        """Build the matrix for ``texts``, mapping hash bucket ``buckets[i]`` to vector ``i``."""
        bucket_to_vector = np.full(1 << _BUCKET_BITS, -1, np.int32)
        bucket_to_vector[buckets] = np.arange(len(buckets))
        entries = [(np.empty(0, np.int64), np.empty(0, np.int32), np.empty(0))]
        for chunk in slice_texts(texts, chunk_bytes):
            text_ids, vector_ids, weights = _bag_entries(
                Words.split(texts[chunk]).folded(), bucket_to_vector
            )
            entries.append((text_ids + chunk.start, vector_ids, weights))
        return cls(*map(np.concatenate, zip(*entries)), len(texts))

    def mean_of(self, table: np.ndarray) -> np.ndarray:
        """Mean-pool the rows of ``table`` over each text's n-grams."""
        return self._sums_by(self.text, self.n_texts, table, self.vector)

    def spread(self, text_gradients: np.ndarray, n_vectors: int) -> np.ndarray:
        """Backpropagate gradients from texts to n-gram vectors (the transpose of ``mean_of``)."""
        return self._sums_by(self.vector, n_vectors, text_gradients, self.text)

    def _sums_by(
        self, group_ids: np.ndarray, n_groups: int, table: np.ndarray, row: np.ndarray
    ) -> np.ndarray:
        sums = [
            np.bincount(group_ids, column[row] * self.share, n_groups)
            for column in table.T
        ]
        return np.stack(sums, axis=1)


def _bag_entries(words: Words, bucket_to_vector: np.ndarray) -> tuple[np.ndarray, ...]:
    ngram_counts = np.zeros(len(words.vocabulary), np.int64)
    matches = []
    for ngrams in hash_char_ngrams(words.vocabulary, GRAM_SIZES, _BUCKET_BITS):
        ngram_counts += np.bincount(ngrams.word, minlength=len(ngram_counts))
        mapped_ids = bucket_to_vector[ngrams.bucket]
        matches.append((ngrams.word[mapped_ids >= 0], mapped_ids[mapped_ids >= 0]))
    word_ids, vector_ids = map(np.concatenate, zip(*matches))
    vectors_per_word = np.bincount(word_ids, minlength=len(ngram_counts))
    ids_by_word = pa.LargeListArray.from_arrays(
        lengths_to_offsets(vectors_per_word), vector_ids[word_ids.argsort(stable=True)]
    )
    text_ids = np.repeat(words.owners(), vectors_per_word[words.codes])
    bag_sizes = sum_segments(ngram_counts[words.codes], words.offsets) + _PADDING_GRAMS
    return (
        text_ids,
        ids_by_word.take(words.codes).flatten().to_numpy(),
        1 / bag_sizes[text_ids],
    )


@dataclass(frozen=True)
class ToxicityModel:
    """An embedding table with one row per hash bucket in ``buckets``, and a softmax layer."""

    buckets: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def embed(self, texts: pa.Array) -> np.ndarray:
        """Return the mean n-gram embedding of each text."""
        return _Bags.of(texts, self.buckets).mean_of(self.embeddings)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        # The linear projection commutes with the mean, and two columns are cheaper to average.
        logits = _Bags.of(texts, self.buckets).mean_of(self.embeddings @ self.weights)
        return _softmax(logits + self.bias)[:, 1]


def _count_ngrams(texts: pa.Array, labels: np.ndarray) -> np.ndarray:
    """Count n-gram occurrences by label and hash bucket, counting each word once per text."""
    counts = np.zeros((2, 1 << _BUCKET_BITS), np.float32)
    for chunk in slice_texts(texts, _FIT_BYTES):
        words = Words.split(texts[chunk]).folded()
        vocab_size = len(words.vocabulary)
        pairs = np.sort(words.owners() * vocab_size + words.codes)
        text_ids, word_ids = np.divmod(
            pairs[np.diff(pairs, prepend=-1) > 0], max(vocab_size, 1)
        )
        doc_freqs = np.bincount(
            labels[chunk][text_ids] * vocab_size + word_ids, minlength=2 * vocab_size
        ).astype(np.float32)
        for ngrams in hash_char_ngrams(words.vocabulary, GRAM_SIZES, _BUCKET_BITS):
            for label in (0, 1):
                np.add.at(
                    counts[label],
                    ngrams.bucket,
                    doc_freqs[label * vocab_size + ngrams.word],
                )
    return counts


def _select_features(counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the discriminative hash buckets and a conservative evidence score for each.

    The score is the absolute log rate ratio between the classes minus two standard errors.
    """
    totals = counts.sum(axis=1, keepdims=True, dtype=np.float64) + 1
    selected = []
    for start in range(0, counts.shape[1], _FIT_BUCKETS):
        buckets = start + np.flatnonzero(
            counts[:, start : start + _FIT_BUCKETS].any(axis=0)
        )
        smoothed = counts[:, buckets] + totals / totals.sum()
        clean_rate, toxic_rate = smoothed / totals
        std_error = np.sqrt((1 / (counts[:, buckets] + 0.5)).sum(axis=0))
        evidence = np.abs(np.log(toxic_rate / clean_rate)) - 2 * std_error
        is_discriminative = evidence > _LEAST_EVIDENCE
        selected.append((buckets[is_discriminative], evidence[is_discriminative]))
    return tuple(map(np.concatenate, zip(*selected)))


class _MomentumOptimizer:
    """Momentum gradient descent, normalized so each array's step size is about ``learning_rate``.

    Per-coordinate scaling would let an n-gram seen in one text learn as fast as a frequent one.
    """

    _MEMORY = 0.9

    def __init__(self, parameters: list[np.ndarray], learning_rate: float) -> None:
        self._parameters = parameters
        self._rate = learning_rate
        self._means = [np.zeros_like(parameter) for parameter in parameters]
        self._squares = [np.zeros(1) for _ in parameters]

    def step(self, *gradients: np.ndarray) -> None:
        state = zip(self._parameters, self._means, self._squares, gradients)
        for parameter, first_moment, second_moment, gradient in state:
            first_moment += (1 - self._MEMORY) * (gradient - first_moment)
            second_moment += (1 - self._MEMORY) * (np.sum(gradient**2) - second_moment)
            parameter -= self._rate * first_moment / (np.sqrt(second_moment) + 1e-12)


def train(
    texts: pa.Array, labels: np.ndarray, prior: float, config: TrainingConfig
) -> ToxicityModel:
    """Train on binary ``labels``, weighting the classes to match a positive rate of ``prior``."""
    buckets, evidence = _select_features(_count_ngrams(texts, labels))
    top_indices = np.argsort(-evidence, stable=True)[: config.max_vectors]
    top_indices = top_indices if 0 < labels.sum() < len(labels) else top_indices[:0]
    rng = np.random.default_rng(config.seed)
    vectors = np.zeros((len(top_indices), config.dimensions))
    weights = rng.normal(0, config.dimensions**-0.5, (config.dimensions, 2))
    bias = np.log([1 - prior, prior])
    if not len(top_indices):
        return ToxicityModel(buckets[top_indices], vectors, weights, bias)

    bags = _Bags.of(texts, buckets[top_indices], _FIT_BYTES)
    scales = evidence[top_indices, None] ** 3
    scales /= bags.mean_of(scales).mean()
    one_hot = np.eye(2)[labels]
    sample_weights = (np.array([1 - prior, prior]) / one_hot.sum(axis=0))[labels, None]
    optimizer = _MomentumOptimizer([vectors, weights, bias], config.learning_rate)
    for _ in range(config.steps):
        embeddings = scales * vectors
        errors = sample_weights * (
            _softmax(bags.mean_of(embeddings @ weights) + bias) - one_hot
        )
        ngram_errors = bags.spread(errors, len(vectors))
        vector_gradient = (
            scales * (ngram_errors @ weights.T) + config.weight_decay * vectors
        )
        weight_gradient = embeddings.T @ ngram_errors + config.weight_decay * weights
        optimizer.step(vector_gradient, weight_gradient, errors.sum(axis=0))
    return ToxicityModel(buckets[top_indices], scales * vectors, weights, bias)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit on a bounded sample of the documents labeled 0 or 1 in ``labels`` (doc_id, toxic).

    Both classes are sampled equally, then reweighted to their true proportions. Other labels and
    null ids are ignored, and texts are deduplicated. If either class has no examples, every text
    scores the smoothed fraction of toxic labels, which is 0.1 if there are no labels at all.
    """
    labels_df = labels.select("doc_id", F.col("toxic").cast("int").alias("label"))
    labels_df = labels_df.filter(
        F.col("doc_id").isNotNull() & F.col("label").isin(0, 1)
    ).distinct()
    class_counts = samples.label_counts(labels_df)
    sampled_df = samples.sample_balanced(
        labels_df, class_counts, "doc_id", config.max_texts
    )
    capped_df = F.broadcast(sampled_df.orderBy("draw").limit(config.max_texts))
    train_df = docs.select("doc_id", "text").join(capped_df, "doc_id")
    texts, train_labels = samples.collect_texts(
        train_df, config.max_texts, config.max_bytes
    )
    prior = (class_counts.get(1, 0) + 0.1) / (sum(class_counts.values()) + 1)
    release_free_memory()
    model = train(texts, train_labels.to_numpy().astype(np.int64), prior, config)
    # Release training memory, or the driver keeps its peak footprint through all later jobs.
    del texts, train_labels
    release_free_memory()
    return model


def toxicity_score(model: ToxicityModel) -> Column:
    """Return the probability that the full ``text`` is toxic. Null text is scored as empty."""

    @F.arrow_udf("double")
    @releases_memory
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in slice_texts(texts):
                yield pa.array(model.scores(texts[chunk]))

    return score(sanitize_text())


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score`` and ``predicted`` (1 if the score is at least ``threshold``, otherwise 0).

    Only the text is read, so null ids and duplicate rows are scored normally. A text with no words
    has a zero embedding, so its score depends only on the softmax bias. Added columns overwrite
    existing columns of the same name, and empty input produces an empty result.
    """
    scored_df = docs.withColumn("score", toxicity_score(model))
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, with the schema unchanged."""
    return docs.filter(toxicity_score(model) < threshold)
