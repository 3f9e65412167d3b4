"""Vectorized word and character n-gram extraction within a task, using flat NumPy arrays."""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Bytes of text a task processes per batch. The working arrays use about 20x as much memory.
BATCH_BYTES = 6 << 20
# Fibonacci hashing constant (2**64 / golden ratio): odd, and mixes every bit into the high bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_PUNCTUATION = string.punctuation + "¡¿«»‘’“”„…–—"


def sanitize_text() -> Column:
    """Sanitize ``text`` for Arrow: nulls become empty strings and invalid UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text"), F.lit("")))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the rows of ``values`` within each segment. Empty segments sum to zero."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], axis=0)
    return sums


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most ``max_size``; an oversized item gets its own."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def slice_texts(texts: pa.Array, max_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Return slices of about ``max_bytes`` each, without splitting any text."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), max_bytes)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words, where text ``i`` is ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``.

    Most words in a batch are duplicates, so per-word operations run once, on the vocabulary.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Tokenize texts on ASCII whitespace."""
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        is_word = pc.binary_length(tokens).to_numpy() > 0
        encoded = tokens.filter(is_word).dictionary_encode()
        offsets = lengths_to_offsets(is_word)[token_lists.offsets.to_numpy()]
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    def folded(self) -> "Words":
        """Return the words lowercased and stripped of leading and trailing punctuation."""
        normalized = pc.utf8_trim(
            pc.utf8_lower(self.vocabulary), _PUNCTUATION
        ).dictionary_encode()
        return Words(
            normalized.dictionary,
            normalized.indices.to_numpy()[self.codes],
            self.offsets,
        )

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


@dataclass(frozen=True)
class CharNgrams:
    """Character n-grams of one size, in word order, with their word indices and hash buckets."""

    word: np.ndarray
    bucket: np.ndarray
    is_affix: np.ndarray


def hash_char_ngrams(
    vocabulary: pa.Array, sizes: Sequence[int], bits: int
) -> Iterator[CharNgrams]:
    """Yield the n-grams of all words, hashed to ``bits`` bits, for each of the ascending ``sizes``.

    Words are padded with a space on each side to distinguish affixes from inner n-grams.
    """
    lengths = pc.utf8_length(vocabulary).to_numpy() + 2
    padded = (
        f" {'  '.join(vocabulary.to_numpy(zero_copy_only=False))} "
        if len(vocabulary)
        else ""
    )
    code_points = np.frombuffer(padded.encode("utf-32-le"), "<u4")
    word_indices = np.repeat(np.arange(len(vocabulary), dtype=np.int32), lengths)
    remaining_chars = np.repeat(np.cumsum(lengths), lengths) - np.arange(
        len(code_points)
    )
    hashes = np.zeros(len(code_points), np.uint64)
    for size in range(1, sizes[-1] + 1):
        last_chars = code_points[size - 1 :]
        hashes = (hashes[: len(last_chars)] + last_chars) * HASH_MULTIPLIER
        if size in sizes:
            starts = np.flatnonzero(remaining_chars >= size)
            buckets = (hashes[starts] >> np.uint64(64 - bits)).astype(np.int32)
            yield CharNgrams(
                word_indices[starts],
                buckets,
                (code_points[starts] == ord(" ")) | (remaining_chars[starts] == size),
            )
