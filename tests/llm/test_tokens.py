"""Tests that token files round-trip the tokenizer's IDs exactly and support random access."""

import os
import random
import struct
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    make_edge_case_rows,
    stored,
)
from tests.support import collect_records, values
from wickline.llm import pfor, queries
from wickline.llm.batches import lengths_to_offsets
from wickline.llm.token_files import (
    TokenReader,
    TokenWriter,
    read_tokens,
    resolve_tokenizer_path,
    write_tokens,
)
from wickline.llm.tokenizing import TextEncoder

needs_tokenizers = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ,
    reason="set TOKENIZER_DIR to the folder of the tokenizers",
)


def get_reference_token_ids(texts, tokenizer_name="byte_bpe_50k.json"):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def test_pfor_block_matches_documented_byte_layout():
    block = np.array([1000, 1001, 1002, 1003] * 64, np.uint32)
    block[5] = 1000 + (300 << 2) + 1
    data, sizes = pfor.encode(block)
    header = struct.pack("<IBBB", 1000, 2, 1, 2)
    assert data.tobytes() == header + bytes([0b11100100] * 64) + struct.pack(
        "<BH", 5, 300
    )
    assert sizes.tolist() == [len(data)]


@pytest.mark.parametrize("percentile", [0.1, 50, 90, 100])
@pytest.mark.parametrize("count", [0, 1, 255, 256, 257, 40 * 256 + 3])
def test_pfor_round_trips_all_bit_widths(count, percentile):
    rng = np.random.default_rng(count)
    bit_widths = np.where(rng.random(count) < 0.05, 32, np.arange(count) // 256 % 33)
    ids = rng.integers(1 << bit_widths).astype(np.uint32)
    data, sizes = pfor.encode(ids, percentile)
    assert np.array_equal(
        pfor.decode(data, lengths_to_offsets(sizes)[:-1])[:count], ids
    )


def test_pfor_bit_width_ignores_outliers_and_is_zero_for_constant_blocks():
    ids = np.arange(25_600, dtype=np.uint32) % 16
    ids[::100] = 2**32 - 1
    assert len(pfor.encode(ids, 90)[0]) < len(pfor.encode(ids, 100)[0]) / 6
    data, sizes = pfor.encode(np.full(512, 77, np.uint32))
    assert sizes.tolist() == [7, 7]
    assert pfor.decode(data, np.array([0, 7])).tolist() == [77] * 512


def test_reader_supports_range_reads_and_rejects_truncated_files():
    ids = np.random.default_rng(1).zipf(1.3, 600_000).clip(max=50_000).astype(np.uint32)
    stream = pa.BufferOutputStream()
    writer = TokenWriter(stream)
    writer.add(pa.array([4]), np.array([1001]), ids[:1001])
    writer.add(pa.array([5, None]), np.array([598_998, 1]), ids[1001:])
    assert writer.finish()["n_tokens"] == len(ids)
    content = stream.getvalue()
    reader = TokenReader(pa.BufferReader(content))
    for start, stop in [
        (0, 0),
        (0, 1),
        (255, 257),
        (512, 512),
        (262_000, 263_000),
        (9, 600_000),
    ]:
        assert np.array_equal(reader.ids(start, stop), ids[start:stop])
    with pytest.raises(IndexError):
        reader.ids(0, len(ids) + 1)
    with pytest.raises(ValueError, match="not a complete"):
        TokenReader(pa.BufferReader(content[:-1]))


@needs_tokenizers
@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_piecewise_encoding_matches_full_text_encoding(name):
    rng = random.Random(9)
    parts = [*"  \n\n\t\r..,,'aé1- \u0085 　日\x1f\x00", "the", "'s", "<|endoftext|>"]
    encoder = TextEncoder(Path(resolve_tokenizer_path(name)).read_text())
    for _ in range(3):
        texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(1500)]
        ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
        assert [
            doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])
        ] == get_reference_token_ids(texts, name)
    assert encoder.encode(pa.array(["", ""]))[1].tolist() == [0, 0, 0]


@needs_tokenizers
def test_sample_documents_round_trip_in_id_order(spark, sample_dir):
    doc_ids, texts = zip(*values(stored(sample_dir, "documents"), "doc_id", "text"))
    token_arrays = [
        np.array([*ids, 2], "<u4") for ids in get_reference_token_ids(texts)
    ]
    offsets = lengths_to_offsets(list(map(len, token_arrays)))
    result = queries.token_stream(spark, sample_dir)
    assert values(result, *result.columns) == [
        (doc_id, start, len(ids), zlib.crc32(ids))
        for doc_id, start, ids in zip(doc_ids, offsets, token_arrays)
    ]


@needs_tokenizers
def test_write_tokens_supports_custom_sort_order(spark, tmp_path):
    docs = documents(spark, [(1, "one", "c"), (2, "two", "b"), (1, "one", "a")])
    write_tokens(
        docs, f"{tmp_path}/tokens", resolve_tokenizer_path(), 2, order_by="lang"
    )
    result = read_tokens(spark, f"{tmp_path}/tokens")
    assert values(result, "start", "doc_id") == [(0, 1), (2, 2), (4, 1)]


@needs_tokenizers
def test_handles_edge_case_rows_and_ignores_orphan_files(spark, tmp_path):
    output_dir = tmp_path / "token files"
    write_tokens(
        make_edge_case_documents(spark),
        str(output_dir),
        resolve_tokenizer_path(),
        50_256,
    )
    (output_dir / "part-0000099.tokens").write_bytes(b"not in the manifest")
    result = sorted(
        collect_records(read_tokens(spark, str(output_dir))),
        key=lambda row: row["start"],
    )
    assert [row["doc_id"] for row in result] == [
        -8,
        1,
        2,
        3,
        4,
        5,
        5,
        6,
        7,
        7,
        None,
        None,
        None,
    ]
    lengths = [row["n_tokens"] for row in result]
    assert [row["start"] for row in result] == lengths_to_offsets(lengths)[:-1].tolist()
    doc_ids, texts = zip(*make_edge_case_rows())
    expected = [
        {"doc_id": doc_id, "ids": np.array([*ids, 50_256], "<u4").tobytes()}
        for doc_id, ids in zip(doc_ids, get_reference_token_ids(texts))
    ]
    assert values(result, "doc_id", "ids") == values(expected, "doc_id", "ids")
    with pytest.raises(FileExistsError):
        write_tokens(
            make_edge_case_documents(spark),
            str(output_dir),
            resolve_tokenizer_path(),
            2,
        )
