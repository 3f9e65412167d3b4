"""Word-level language identification with a linear-chain conditional random field (CRF).

Word features come from prefixes, suffixes, inner character n-grams and a lexicon of frequent words.
Learned transitions propagate a language across ambiguous words and allow a switch where the
features support one. Corpora have only document-level labels, so the CRF is trained on passages
spliced together from documents in different languages.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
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
from wickline.llm.crf import forward_backward
from wickline.llm.documents import with_struct_fields

UNDETERMINED = "und"

_BUCKET_BITS = 17
_NGRAM_SIZES = (1, 2, 3, 4, 5)
# Longer n-grams are used only as prefix or suffix features.
_MAX_INNER_NGRAM_SIZE = 3
_RESULT_SCHEMA = (
    "lang_pred string, score double, spans array<struct<start:int,end:int,lang:string>>"
)


@dataclass(frozen=True)
class TrainingConfig:
    """CRF training settings. The sample is capped at ``max_texts`` texts and ``max_bytes``."""

    max_texts: int = 4_000
    max_bytes: int = 8 << 20
    lexicon_words_per_language: int = 500
    steps: int = 120
    passages_per_step: int = 192
    passage_words: int = 24
    switch_share: float = 0.5
    learning_rate: float = 0.1
    seed: int = 0


def _has_letter(vocabulary: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(vocabulary, r"\pL").to_numpy(zero_copy_only=False)


@dataclass(frozen=True)
class LanguageModel:
    """A language ID CRF. ``weights`` has one row per hash bucket, then one per language lexicon."""

    languages: list[str]
    lexicon: pa.Array
    lexicon_language: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def features(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return all features as parallel arrays of word indices and ``weights`` row indices."""
        lexicon_indices = (
            pc.index_in(vocabulary, value_set=self.lexicon).fill_null(-1).to_numpy()
        )
        matched_indices = np.flatnonzero(lexicon_indices >= 0)
        feature_groups = [
            (
                matched_indices,
                (1 << _BUCKET_BITS)
                + self.lexicon_language[lexicon_indices[matched_indices]],
            )
        ]
        for size, ngrams in zip(
            _NGRAM_SIZES, hash_char_ngrams(vocabulary, _NGRAM_SIZES, _BUCKET_BITS)
        ):
            selected = ngrams.is_affix if size > _MAX_INNER_NGRAM_SIZE else slice(None)
            feature_groups.append((ngrams.word[selected], ngrams.bucket[selected]))
        word_indices, feature_indices = map(np.concatenate, zip(*feature_groups))
        return word_indices, feature_indices

    def emissions(
        self, word_indices: np.ndarray, feature_indices: np.ndarray, n_words: int
    ) -> np.ndarray:
        """Compute the log potential of each language for each word from its ``features``."""
        columns = [
            np.bincount(word_indices, column[feature_indices], n_words)
            for column in self.weights.T
        ]
        return np.stack(columns, axis=1).astype(np.float32)

    def label(self, texts: pa.Array) -> pa.StructArray:
        """Predict each text's dominant language, that language's share, and the language spans."""
        words = Words.split(texts).folded()
        has_letter = _has_letter(words.vocabulary)[:, None]
        emissions = (
            self.emissions(*self.features(words.vocabulary), len(has_letter))
            * has_letter
        )
        posterior, _ = forward_backward(
            emissions[words.codes], self.transitions, words.offsets
        )
        expected_counts = sum_segments(
            posterior * has_letter[words.codes], words.offsets
        ).astype(np.float64)
        is_determined = (expected_counts.sum(axis=1) > 0) & (
            self.languages != [UNDETERMINED]
        )
        language_names = pa.array([*self.languages, UNDETERMINED])
        predictions = language_names.take(
            np.where(is_determined, expected_counts.argmax(axis=1), len(self.languages))
        )
        scores = (
            is_determined
            * expected_counts.max(axis=1)
            / np.where(is_determined, expected_counts.sum(axis=1), 1)
        )
        spans = _build_language_spans(
            words, posterior.argmax(axis=1), is_determined, language_names
        )
        return pa.StructArray.from_arrays(
            [predictions, scores, spans], ["lang_pred", "score", "spans"]
        )


def _build_language_spans(
    words: Words, labels: np.ndarray, text_mask: np.ndarray, language_names: pa.Array
) -> pa.ListArray:
    """Group consecutive words with the same label into spans, for the texts in ``text_mask``."""
    text_indices = words.owners()
    starts = np.flatnonzero(
        np.diff(labels, prepend=-1) | np.diff(text_indices, prepend=-1)
    )
    ends = np.append(starts, len(labels))[1:]
    starts, ends = (
        starts[text_mask[text_indices[starts]]],
        ends[text_mask[text_indices[starts]]],
    )
    text_offsets = words.offsets[text_indices[starts]]
    bounds = [(boundary - text_offsets).astype(np.int32) for boundary in (starts, ends)]
    spans = pa.StructArray.from_arrays(
        [*bounds, language_names.take(labels[starts])], ["start", "end", "lang"]
    )
    spans_per_text = np.bincount(text_indices[starts], minlength=len(text_mask))
    return pa.ListArray.from_arrays(lengths_to_offsets(spans_per_text), spans)


def _build_lexicon(
    token_streams: list[np.ndarray], vocab_size: int, words_per_language: int
) -> tuple[np.ndarray, ...]:
    """Return each language's top repeated words and the language where each is most frequent."""
    counts = [np.bincount(stream, minlength=vocab_size) for stream in token_streams]
    top_codes = [
        np.argsort(-count, stable=True)[:words_per_language] for count in counts
    ]
    codes = np.unique(
        np.concatenate([top[count[top] > 1] for top, count in zip(top_codes, counts)])
    )
    return codes, np.argmax([count[codes] / count.sum() for count in counts], axis=0)


def _generate_spliced_passages(
    token_streams: list[np.ndarray], config: TrainingConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield word codes and labels for each step's passages, some of which switch language once."""
    rng = np.random.default_rng(config.seed)
    sizes = np.array([len(stream) for stream in token_streams])
    codes = np.concatenate(token_streams)
    starts = lengths_to_offsets(sizes)
    shape = (config.passages_per_step, 1)
    position = np.arange(config.passage_words)
    for _ in range(config.steps):
        first_language, second_language = rng.integers(
            len(token_streams), size=(2, *shape)
        )
        has_switch = rng.random(shape) < config.switch_share
        is_after_switch = has_switch & (
            position >= rng.integers(1, config.passage_words, shape)
        )
        language = np.where(is_after_switch, second_language, first_language)
        stream_positions = (rng.integers(1 << 40, size=shape) + position) % sizes[
            language
        ]
        yield codes[starts[language] + stream_positions].ravel(), language.ravel()


def _likelihood_gradients(
    model: LanguageModel, words: pa.Array, true_labels: np.ndarray, passage_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return observed minus expected feature and transition counts for equal-length passages."""
    word_indices, feature_indices = model.features(words)
    offsets = np.arange(0, len(words) + 1, passage_length)
    emissions = model.emissions(word_indices, feature_indices, len(words))
    posterior, expected_transitions = forward_backward(
        emissions, model.transitions, offsets
    )
    residuals = np.eye(len(model.languages))[true_labels] - posterior
    weight_gradients = [
        np.bincount(feature_indices, column[word_indices], len(model.weights))
        for column in residuals.T
    ]
    passage_labels = true_labels.reshape(-1, passage_length)
    observed_transitions = np.zeros_like(model.transitions)
    np.add.at(observed_transitions, (passage_labels[:, :-1], passage_labels[:, 1:]), 1)
    return np.stack(weight_gradients).T, observed_transitions - expected_transitions


def train(texts: pa.Array, labels: pa.Array, config: TrainingConfig) -> LanguageModel:
    """Train the CRF with AdaGrad, maximizing the conditional likelihood of spliced passages."""
    words, labels = Words.split(texts).folded(), labels.dictionary_encode()
    has_letter = _has_letter(words.vocabulary)[words.codes]
    codes = words.codes[has_letter]
    word_labels = labels.indices.to_numpy()[words.owners()][has_letter]
    codes_by_language = {
        labels.dictionary[label_id].as_py(): codes[word_labels == label_id]
        for label_id in np.unique(word_labels)
    }
    languages = sorted(codes_by_language) or [UNDETERMINED]
    weights = np.zeros(
        ((1 << _BUCKET_BITS) + len(languages), len(languages)), np.float32, "F"
    )
    transitions = np.zeros((len(languages), len(languages)))
    if not codes_by_language:
        return LanguageModel(
            languages, words.vocabulary[:0], codes, weights, transitions
        )

    token_streams = [codes_by_language[language] for language in languages]
    lexicon_codes, lexicon_language = _build_lexicon(
        token_streams, len(words.vocabulary), config.lexicon_words_per_language
    )
    model = LanguageModel(
        languages,
        words.vocabulary.take(lexicon_codes),
        lexicon_language,
        weights,
        transitions,
    )
    # The few transition weights need larger updates than features, of which each word has dozens.
    param_groups = [
        (weights, config.learning_rate),
        (transitions, 10 * config.learning_rate),
    ]
    squared_grad_sums = [np.ones_like(parameter) for parameter, _ in param_groups]
    for passage_codes, true_labels in _generate_spliced_passages(token_streams, config):
        passages = words.vocabulary.take(passage_codes)
        gradients = _likelihood_gradients(
            model, passages, true_labels, config.passage_words
        )
        for (parameter, learning_rate), squared_grad_sum, gradient in zip(
            param_groups, squared_grad_sums, gradients
        ):
            squared_grad_sum += gradient**2
            parameter += learning_rate * gradient / np.sqrt(squared_grad_sum)
    return model


def fit_languages(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Fit a model on a bounded, language-balanced sample of documents with a non-null ``lang``.

    Duplicate texts count once. A language is learned only if its sample contains a letter. A model
    with no learned languages predicts ``und`` for every text.
    """
    labelled_df = docs.select("text", F.col("lang").alias("label"))
    sample_df = samples.sample_balanced(
        labelled_df, samples.label_counts(labelled_df), "text", config.max_texts
    )
    return train(
        *samples.collect_texts(sample_df, config.max_texts, config.max_bytes), config
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of every word, treating each text as one sequence.

    Adds ``lang_pred``, the language with the highest expected word count (ties broken by name);
    ``score``, its expected share of the words; and ``spans``, the ranges of consecutive words in
    one language (zero-based, end exclusive). Words without letters take their label from their
    neighbours and are excluded from the counts.

    Null text or text without letters gets ``und`` with score 0 and no spans. Only the text is read,
    so rows with null ids and duplicate rows are labelled like any other. Added columns overwrite
    existing ones of the same name, and empty input produces an empty result.
    """
    # Inference stores several values per word and language, so more languages need smaller batches.
    batch_bytes = BATCH_BYTES // max(1, len(model.languages) // 4)

    @F.arrow_udf(_RESULT_SCHEMA)
    def predict_languages(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for batch_slice in slice_texts(texts, batch_bytes):
                yield model.label(texts[batch_slice])

    return with_struct_fields(docs, predict_languages(sanitize_text()))
