"""Shingling, MinHash signatures and similarity grouping of a bounded number of sets in one task."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from wickline.llm.batches import (
    HASH_MULTIPLIER,
    Words,
    lengths_to_offsets,
    sum_segments,
)

SIGNATURE_TYPE = np.dtype("<u2")

# Small enough for a batch to stay in the CPU cache while every hash function is applied to it.
_SHINGLE_BATCH_SIZE = 1 << 15
_SIGNATURE_FALSE_NEGATIVE_RATE = 1e-7


@dataclass(frozen=True)
class SimilarityConfig:
    """MinHash LSH settings for near-duplicate detection.

    Texts match if their ``shingle_words``-word shingles have a Jaccard similarity of at least
    ``percent``. With the default bands, a pair exactly at the threshold shares no band with a
    probability of 6e-5 at 80 percent and 3e-7 at 85; more similar pairs are missed far less often.
    The last three settings limit the work per task and do not affect the resulting groups.
    """

    percent: int = 80
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 6
    seed: int = 0
    bucket_nodes: int = 512
    block_nodes: int = 256
    block_shingles: int = 200_000

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100:
            raise ValueError("the similarity must be above 0 and at most 100 percent")

    @property
    def n_hashes(self) -> int:
        return self.bands * self.band_rows

    @property
    def min_agreement(self) -> int:
        """Number of signature positions that must match, for a false negative rate within 1e-7."""
        n, p = self.n_hashes, self.percent / 100
        pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(cdf <= _SIGNATURE_FALSE_NEGATIVE_RATE for cdf in accumulate(pmf))


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``width``-word shingles.

    Texts are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``width`` words yields one shingle of all its words, and a text without words yields none.
    """
    words = Words.split(pc.ascii_lower(texts))
    vocab = words.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab)
    )
    # Zero-pad each text so shingles never cross text boundaries and short texts fill one shingle.
    padded = np.insert(
        word_hashes[words.codes], np.repeat(words.offsets[1:], width - 1), 0
    )
    hashes = np.zeros(max(len(padded) - width + 1, 0), np.uint64)
    for offset in range(width):
        hashes = (hashes ^ padded[offset : offset + len(hashes)]) * HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    lengths = np.diff(words.offsets)
    starts = words.offsets[:-1] + (width - 1) * np.arange(len(lengths))
    stops = starts + np.maximum(lengths - width + 1, lengths > 0)
    return [
        _sorted_unique(hashes[start:stop])
        for start, stop in zip(starts.tolist(), stops.tolist())
    ]


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]


def compute_signatures(
    sets: Sequence[np.ndarray], n_hashes: int, seed: int
) -> np.ndarray:
    """Return 16 bits of each set's minimum under each of ``n_hashes`` universal hash functions.

    Uses the multiply-add-shift family (Dietzfelbinger, 1996) on 32-bit keys. The probability that
    two signatures match at a position is the Jaccard similarity of their sets, plus 2**-16.
    """
    multipliers, addends = np.random.default_rng(seed).integers(
        1 << 64, size=(2, n_hashes), dtype="u8"
    )
    keys = np.concatenate([np.empty(0, np.uint64), *sets]) & np.uint64(0xFFFFFFFF)
    set_ids = np.repeat(np.arange(len(sets)), [len(shingles) for shingles in sets])
    minima = np.full((len(sets), n_hashes), np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(keys), _SHINGLE_BATCH_SIZE):
        batch = slice(start, start + _SHINGLE_BATCH_SIZE)
        set_starts = np.flatnonzero(np.diff(set_ids[batch], prepend=-1))
        hashes = np.empty_like(keys[batch])
        batch_minima = np.empty((n_hashes, len(set_starts)), np.uint64)
        for multiplier, addend, row in zip(multipliers, addends, batch_minima):
            np.multiply(keys[batch], multiplier, out=hashes)
            hashes += addend
            np.minimum.reduceat(hashes, set_starts, out=row)
        batch_set_ids = set_ids[batch][set_starts]
        minima[batch_set_ids] = np.minimum(minima[batch_set_ids], batch_minima.T)
    return ((minima * HASH_MULTIPLIER) >> np.uint64(48)).astype(SIGNATURE_TYPE)


def _label_components(
    n_items: int, is_adjacent: Callable[[int, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Label each item with the smallest index in its connected component.

    ``is_adjacent(item, others)`` returns a mask of the ``others`` that share an edge with ``item``.
    Only unvisited items are passed as ``others``, so a group of duplicates costs one call.
    """
    labels = np.arange(n_items)
    unvisited = np.arange(n_items)
    while len(unvisited):
        root, unvisited = unvisited[0], unvisited[1:]
        frontier = [root]
        while frontier and len(unvisited):
            mask = is_adjacent(frontier.pop(), unvisited)
            labels[unvisited[mask]] = root
            frontier.extend(unvisited[mask])
            unvisited = unvisited[~mask]
    return labels


def group_signatures(signatures: np.ndarray, min_agreement: int) -> np.ndarray:
    """Label connected components of signatures matching in at least ``min_agreement`` positions."""
    return _label_components(
        len(signatures),
        lambda item, others: (signatures[others] == signatures[item]).sum(axis=1)
        >= min_agreement,
    )


def group_sets(sets: Sequence[np.ndarray], percent: int) -> np.ndarray:
    """Label connected components of non-empty sets with Jaccard similarity at least ``percent``."""
    sizes = np.array([len(shingles) for shingles in sets], np.int64)
    unique_shingles, codes = np.unique(np.concatenate(sets), return_inverse=True)
    encoded_sets = pa.LargeListArray.from_arrays(lengths_to_offsets(sizes), codes)

    def is_similar(item: int, others: np.ndarray) -> np.ndarray:
        in_item = np.zeros(len(unique_shingles), bool)
        in_item[encoded_sets[item].values.to_numpy()] = True
        other_sets = encoded_sets.take(others)
        matches = in_item[other_sets.flatten().to_numpy()].astype(np.int64)
        overlap = sum_segments(matches, other_sets.offsets.to_numpy())
        return 100 * overlap >= percent * (sizes[item] + sizes[others] - overlap)

    return _label_components(len(sets), is_similar)


def select_prefix_shingles(
    shingles: np.ndarray, percent: int, common_shingles: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Return a rarest-first prefix of a set, long enough to overlap the prefix of any similar set.

    This is the prefix filter (Chaudhuri, Ganti and Kaushik, 2006), which is exact under any fixed
    shingle order. Here ``common_shingles``, which must be sorted, rank last by their ``counts``.
    """
    indices = np.searchsorted(common_shingles, shingles)
    is_common = np.searchsorted(common_shingles, shingles, "right") > indices
    frequency = np.zeros(len(shingles), np.int64)
    frequency[is_common] = counts[indices[is_common]]
    min_overlap = -(-len(shingles) * percent // 100)
    return shingles[
        np.argsort(frequency, stable=True)[: len(shingles) - min_overlap + 1]
    ]


def max_candidate_size(
    sizes: np.ndarray, ranks: np.ndarray, percent: int
) -> np.ndarray:
    """Return, per set, the maximum size of a similar set that lacks its ``ranks`` rarest shingles.

    This is the positional filter (Xiao et al., 2008).
    """
    return (sizes - ranks) * (100 + percent) // percent - sizes
