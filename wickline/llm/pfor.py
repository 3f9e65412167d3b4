"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al., 2006).

Each block of 256 values stores its minimum and each value's offset from it, bit-packed to a width
that fits most offsets. The few that need more bits are exceptions, and are patched after
unpacking. All numbers are little-endian::

    header     u32 minimum, u8 width in bits, u8 number of exceptions, u8 bytes per patch
    packed     the low `width` bits of each offset, least significant bit first
    positions  u8 per exception: its index in the block
    patches    per exception: the bits of its offset above `width`

Encoding and decoding are vectorized, with one matrix row per block.
"""

import math

import numpy as np

BLOCK_SIZE = 256

_HEADER_DTYPE = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("patch", "u1")]
)
_WORD_BITS = 32


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1].astype(np.uint32)


def _pack(blocks: np.ndarray, width: int) -> np.ndarray:
    """Pack the low ``width`` bits of each value into bytes, using ``width`` words per 32 values."""
    lanes = np.ascontiguousarray(blocks.reshape(-1, _WORD_BITS).T) & np.uint32(
        (1 << width) - 1
    )
    words = np.zeros((width, lanes.shape[1]), "<u4")
    for lane, values in enumerate(lanes):
        word, shift = divmod(lane * width, _WORD_BITS)
        words[word] |= values << shift
        if shift + width > _WORD_BITS:
            words[word + 1] |= values >> (_WORD_BITS - shift)
    return np.ascontiguousarray(words.T).reshape(len(blocks), -1).view(np.uint8)


def _unpack(packed: np.ndarray, width: int) -> np.ndarray:
    words = np.ascontiguousarray(
        np.ascontiguousarray(packed).view("<u4").reshape(-1, width).T
    )
    lanes = np.empty((_WORD_BITS, words.shape[1]), np.uint32)
    for lane in range(_WORD_BITS):
        word, shift = divmod(lane * width, _WORD_BITS)
        lanes[lane] = words[word] >> shift
        if shift + width > _WORD_BITS:
            lanes[lane] |= words[word + 1] << (_WORD_BITS - shift)
    lanes &= np.uint32((1 << width) - 1)
    return lanes.T.reshape(len(packed), BLOCK_SIZE)


def _section_masks(headers: np.ndarray) -> list[np.ndarray]:
    """Return a mask per section of the bytes each block uses, padded to fit the longest block."""

    def prefix_mask(counts: np.ndarray, length: int) -> np.ndarray:
        return np.arange(length, dtype=np.int16) < counts[:, None]

    packed_bytes = headers["width"].astype(np.int16) * (BLOCK_SIZE // 8)
    position_mask = prefix_mask(headers["exceptions"], headers["exceptions"].max())
    patch_mask = (
        position_mask[:, :, None] & prefix_mask(headers["patch"], 4)[:, None, :]
    )
    header_mask = np.ones((len(headers), _HEADER_DTYPE.itemsize), bool)
    packed_mask = prefix_mask(packed_bytes, packed_bytes.max())
    return [
        header_mask,
        packed_mask,
        position_mask,
        patch_mask.reshape(len(headers), 4 * position_mask.shape[1]),
    ]


def _group_blocks_by_width(headers: np.ndarray) -> list[tuple[int, np.ndarray]]:
    widths = np.unique(headers["width"]).tolist()
    return [
        (width, np.flatnonzero(headers["width"] == width)) for width in widths if width
    ]


def encode(values: np.ndarray, percentile: float = 90) -> tuple[np.ndarray, np.ndarray]:
    """Encode ``values`` and return the encoded bytes and the size of each block.

    Each block's bit width fits ``percentile`` percent of its values. The last block is padded with
    the last value.
    """
    if not 0 < percentile <= 100:
        raise ValueError("the percentile must be above 0 and at most 100")
    if not len(values):
        return np.empty(0, np.uint8), np.empty(0, np.int64)
    blocks = np.pad(
        values.astype(np.uint32), (0, -len(values) % BLOCK_SIZE), "edge"
    ).reshape(-1, BLOCK_SIZE)
    headers = np.empty(len(blocks), _HEADER_DTYPE)
    headers["minimum"] = blocks.min(axis=1)
    blocks -= headers["minimum"][:, None]
    rank = math.ceil(BLOCK_SIZE * percentile / 100) - 1
    headers["width"] = widths = _bit_length(np.partition(blocks, rank, axis=1)[:, rank])
    high_bits = blocks >> widths[:, None]
    exceptions = np.flatnonzero(high_bits != 0)
    headers["exceptions"] = np.bincount(exceptions // BLOCK_SIZE, minlength=len(blocks))
    headers["patch"] = (_bit_length(high_bits.max(axis=1)) + 7) // 8

    _, packed_mask, position_mask, _ = masks = _section_masks(headers)
    packed = np.zeros(packed_mask.shape, np.uint8)
    for width, rows in _group_blocks_by_width(headers):
        packed[rows, : width * BLOCK_SIZE // 8] = _pack(blocks[rows], width)
    positions = np.zeros(position_mask.shape, np.uint8)
    patches = np.zeros(position_mask.shape, "<u4")
    positions[position_mask], patches[position_mask] = (
        exceptions % BLOCK_SIZE,
        high_bits.ravel()[exceptions],
    )
    header_bytes = headers.view(np.uint8).reshape(len(blocks), -1)
    padded = np.hstack([header_bytes, packed, positions, patches.view(np.uint8)])
    byte_mask = np.hstack(masks)
    return padded[byte_mask], np.count_nonzero(byte_mask, axis=1)


def decode(data: np.ndarray, block_offsets: np.ndarray) -> np.ndarray:
    """Decode the consecutive blocks in ``data``, which start at ``block_offsets``."""
    if not len(block_offsets):
        return np.empty(0, np.uint32)
    headers = (
        data[block_offsets[:, None] + np.arange(_HEADER_DTYPE.itemsize)]
        .view(_HEADER_DTYPE)
        .ravel()
    )
    _, _, position_mask, _ = masks = _section_masks(headers)
    byte_mask = np.hstack(masks)
    if np.count_nonzero(byte_mask) != len(data):
        raise ValueError("the block headers do not match the size of the data")
    padded = np.zeros(byte_mask.shape, np.uint8)
    padded[byte_mask] = data
    section_ends = np.cumsum([mask.shape[1] for mask in masks])
    _, packed, positions, patches = np.hsplit(padded, section_ends[:-1])

    blocks = np.zeros((len(headers), BLOCK_SIZE), np.uint32)
    for width, rows in _group_blocks_by_width(headers):
        blocks[rows] = _unpack(packed[rows, : width * BLOCK_SIZE // 8], width)
    rows = np.nonzero(position_mask)[0]
    high_bits = np.ascontiguousarray(patches).view("<u4")[position_mask]
    blocks[rows, positions[position_mask]] |= high_bits << headers["width"][rows]
    blocks += headers["minimum"][:, None]
    return blocks.ravel()
