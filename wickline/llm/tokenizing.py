"""Encode batches of texts as token ids using the ``tokenizers`` library."""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from wickline.llm.batches import lengths_to_offsets

# Matches a piece that starts with whitespace and ends with a known non-whitespace character.
_SELF_CONTAINED = r"(?s)^[ \n].*[!-~\x{C0}-\x{7FF}]$"
_PIECES_PER_CALL = 256
_CACHE_BYTES = 48 << 20


def _supports_piecewise_encoding(tokenizer: Tokenizer) -> bool:
    """Return whether this is byte-level BPE whose tokens never span a ``_pretokenize`` split."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        isinstance(tokenizer.model, models.BPE)
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not (
            pre_tokenizer.add_prefix_space
            or tokenizer.normalizer
            or tokenizer.model.dropout
        )
        and not (
            tokenizer.model.continuing_subword_prefix
            or tokenizer.model.end_of_word_suffix
        )
        and all(
            tokenizer.token_to_id(byte) is not None for byte in pre_tokenizer.alphabet()
        )
        and all(
            re.fullmatch(r"[<|>/\w]+", token.content, re.ASCII)
            for token in added_tokens
        )
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
    )


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at guaranteed byte-level BPE boundaries; return the pieces and per-text offsets.

    Splits occur before whitespace that follows a visible character, and before a period or comma
    that follows a letter. Only characters below U+0800 are checked; others yield longer pieces.
    """
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset :][
        : len(texts) + 1
    ]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    is_visible_end = (data > ord(" ")) & (data <= ord("~"))
    is_visible_end[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_space = (data == ord(" ")) | (data == ord("\n"))
    is_letter = (data >= ord("a")) & (data <= ord("z"))
    is_punct = (data == ord(".")) | (data == ord(","))
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = (is_visible_end[:-1] & is_space[1:]) | (
        is_letter[:-1] & is_punct[1:]
    )
    is_split[offsets] = True
    splits = np.flatnonzero(is_split)
    pieces = pa.LargeStringArray.from_buffers(
        len(splits) - 1, pa.py_buffer(splits), pa.py_buffer(data)
    )
    return pieces, np.searchsorted(splits, offsets)


class TextEncoder:
    """Produces exactly the same ids as tokenizing each full text without adding special tokens.

    Byte-level BPE never merges across words, and most words repeat, so each distinct word is
    tokenized once and then served from a size-bounded cache. Other tokenizer types fall back to
    encoding full texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_piece = _supports_piecewise_encoding(self._tokenizer)
        vocabulary = self._tokenizer.get_vocab()
        # A byte-level vocabulary represents each byte as one character.
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if not self._by_piece:
            id_lists = self._encode_each(texts.to_pylist())
            return id_lists.flatten().to_numpy(), id_lists.offsets.to_numpy()
        pieces, text_offsets = _pretokenize(texts)
        dict_array = pieces.dictionary_encode()
        id_lists = self._look_up(dict_array.dictionary).take(dict_array.indices)
        return id_lists.flatten().to_numpy(), id_lists.offsets.to_numpy()[text_offsets]

    def _forget(self) -> None:
        self._known = pa.array([], pa.large_string())
        self._known_ids = self._encode_each([])

    def _look_up(self, pieces: pa.Array) -> pa.Array:
        if self._known.nbytes + self._known_ids.nbytes > _CACHE_BYTES:
            self._forget()
        cache_indices = (
            pc.index_in(pieces, value_set=self._known).fill_null(-1).to_numpy().copy()
        )
        misses = np.flatnonzero(cache_indices < 0)
        matches = pc.match_substring_regex(pieces.take(misses), _SELF_CONTAINED)
        is_joinable = matches.to_numpy(zero_copy_only=False)
        joinable = pieces.take(misses[is_joinable])
        unjoinable = pieces.take(misses[~is_joinable])
        new_indices = len(self._known) + np.arange(len(misses))
        cache_indices[np.concatenate([misses[is_joinable], misses[~is_joinable]])] = (
            new_indices
        )
        new_ids = self._encode_together(joinable), self._encode_each(
            unjoinable.to_pylist()
        )
        self._known = pa.concat_arrays([self._known, joinable, unjoinable])
        self._known_ids = pa.concat_arrays([self._known_ids, *new_ids])
        return self._known_ids.take(cache_indices)

    def _encode_each(self, texts: list[str]) -> pa.LargeListArray:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return pa.array(
            [encoding.ids for encoding in encodings], pa.large_list(pa.uint32())
        )

    def _encode_together(self, pieces: pa.Array) -> pa.LargeListArray:
        """Encode pieces in concatenated batches, then split the ids per piece by byte offset."""
        batch_offsets = np.append(
            np.arange(0, len(pieces), _PIECES_PER_CALL), len(pieces)
        )
        separator = pa.scalar("", pa.large_string())
        joined = pc.binary_join(
            pa.LargeListArray.from_arrays(batch_offsets, pieces), separator
        )
        ids = self._encode_each(joined.to_pylist()).flatten()
        token_offsets = lengths_to_offsets(self._token_bytes[ids.to_numpy()])
        piece_offsets = lengths_to_offsets(pc.binary_length(pieces).to_numpy())
        return pa.LargeListArray.from_arrays(
            np.searchsorted(token_offsets, piece_offsets), ids
        )
