"""Store a corpus as a single stream of token ids in compressed, random-access files.

Each task writes one file for a range of documents. All numbers are little-endian::

    blocks     concatenated token ids of the file's documents; see ``wickline.llm.pfor``
    index      i64 start offset of each block, plus the end offset of the last block
    documents  per document: i64 doc_id, u8 null flag for doc_id, i64 token count
    footer     i64 token count, i64 document count, 8-byte magic number
"""

import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wickline.llm import pfor
from wickline.llm.batches import (
    slice_by_size,
    lengths_to_offsets,
    slice_texts,
    sanitize_text,
)
from wickline.llm.storage import (
    new_folder,
    open_file,
    published,
    task_file_name,
    repartition_by_file,
)
from wickline.llm.tokenizing import TextEncoder
from wickline.llm.workers import releases_memory
from wickline.runtime import get_shuffle_partitions
from wickline.sources.files import FileSystem, literal_path

_MAGIC = b"WLPFOR01"
_FOOTER_DTYPE = np.dtype([("n_tokens", "<i8"), ("n_documents", "<i8"), ("magic", "S8")])
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("is_null", "?"), ("n_tokens", "<i8")])
_MANIFEST_SCHEMA = "file string, n_documents long, n_tokens long, n_bytes long"
# Small enough for the codec's matrices to fit in the CPU cache.
_TOKEN_BATCH_SIZE = 1 << 18


def resolve_tokenizer_path(
    name: str = "byte_bpe_50k.json", directory: str | None = None
) -> str:
    """Return the path of a tokenizer in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class TokenWriter:
    """Streams documents into one file. Only the index and the document table stay in memory."""

    def __init__(self, stream: pa.NativeFile, percentile: float = 90) -> None:
        self._stream = stream
        self._percentile = percentile
        self._unwritten = np.empty(0, np.uint32)
        self._block_sizes: list[np.ndarray] = []
        self._documents = [np.empty(0, _DOCUMENT_DTYPE)]

    def add(
        self, doc_ids: pa.Array, lengths: np.ndarray, token_ids: np.ndarray
    ) -> None:
        """Append documents, given their ``lengths`` and concatenated ``token_ids``."""
        documents = np.empty(len(doc_ids), _DOCUMENT_DTYPE)
        documents["doc_id"], documents["n_tokens"] = (
            doc_ids.fill_null(0).to_numpy(),
            lengths,
        )
        documents["is_null"] = doc_ids.is_null().to_numpy(zero_copy_only=False)
        self._documents.append(documents)
        self._unwritten = np.concatenate([self._unwritten, token_ids])
        while len(self._unwritten) >= _TOKEN_BATCH_SIZE:
            self._write_blocks()

    def finish(self) -> dict[str, int]:
        """Flush buffered tokens, write the metadata, and return document, token and byte counts."""
        self._write_blocks()
        documents = np.concatenate(self._documents)
        n_tokens = int(documents["n_tokens"].sum())
        self._stream.write(
            lengths_to_offsets(np.concatenate(self._block_sizes))
            .astype("<i8")
            .tobytes()
        )
        self._stream.write(documents.tobytes())
        self._stream.write(
            np.array((n_tokens, len(documents), _MAGIC), _FOOTER_DTYPE).tobytes()
        )
        return {
            "n_documents": len(documents),
            "n_tokens": n_tokens,
            "n_bytes": self._stream.tell(),
        }

    def _write_blocks(self) -> None:
        token_ids, self._unwritten = np.split(self._unwritten, [_TOKEN_BATCH_SIZE])
        data, block_sizes = pfor.encode(token_ids, self._percentile)
        self._stream.write(data.tobytes())
        self._block_sizes.append(block_sizes)


class TokenReader:
    """Reads any token range from one file, decoding only the blocks that overlap it."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        footer_offset = file.size() - _FOOTER_DTYPE.itemsize
        footer = (
            file.read_at(_FOOTER_DTYPE.itemsize, footer_offset)
            if footer_offset >= 0
            else b""
        )
        if not footer.endswith(_MAGIC):
            raise ValueError("not a complete token file")
        self.n_tokens, n_documents, _ = np.frombuffer(footer, _FOOTER_DTYPE).item()
        table_bytes = n_documents * _DOCUMENT_DTYPE.itemsize
        index_bytes = 8 * (-(-self.n_tokens // pfor.BLOCK_SIZE) + 1)
        metadata = file.read_at(
            index_bytes + table_bytes, footer_offset - table_bytes - index_bytes
        )
        self._index = np.frombuffer(metadata[:index_bytes], "<i8")
        self._documents = np.frombuffer(metadata[index_bytes:], _DOCUMENT_DTYPE)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions ``[start, stop)`` of this file."""
        if not 0 <= start <= stop <= self.n_tokens:
            raise IndexError(
                f"{start}:{stop} is not within the file's {self.n_tokens} ids"
            )
        first_block, n_skipped = divmod(start, pfor.BLOCK_SIZE)
        offsets = self._index[first_block : -(-stop // pfor.BLOCK_SIZE) + 1]
        data = np.frombuffer(
            self._file.read_at(offsets[-1] - offsets[0], offsets[0]), np.uint8
        )
        return pfor.decode(data, offsets[:-1] - offsets[0])[
            n_skipped : n_skipped + stop - start
        ]

    def documents(self, base_offset: int = 0) -> Iterator[pa.RecordBatch]:
        """Yield all documents in order. ``base_offset`` is the token count before this file."""
        lengths = self._documents["n_tokens"]
        doc_offsets = lengths_to_offsets(lengths)
        for chunk in slice_by_size(lengths, _TOKEN_BATCH_SIZE):
            rows = self._documents[chunk]
            offsets = doc_offsets[chunk.start : chunk.stop + 1]
            token_ids = self.ids(offsets[0], offsets[-1]).astype("<u4", copy=False)
            byte_offsets = (token_ids.itemsize * (offsets - offsets[0])).astype(
                np.int32
            )
            buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(token_ids)]
            yield pa.record_batch(
                {
                    "doc_id": pa.array(
                        rows["doc_id"].copy(), mask=rows["is_null"].copy()
                    ),
                    "start": base_offset + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": pa.Array.from_buffers(pa.binary(), len(rows), buffers),
                }
            )


def write_tokens(
    docs: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    eos_token_id: int,
    *,
    order_by: str = "doc_id",
    percentile: float = 90,
) -> None:
    """Tokenize each text in full, append ``eos_token_id``, and write the result as token files.

    Documents are written in ascending ``order_by`` order, with nulls last and a hash of the text
    as the tiebreaker. ``output_dir`` must not exist. The tokenizer is read on the driver and sent
    to the executors.

    A null or empty text produces only the EOS token. Duplicate rows are kept. Other columns are not
    stored. Empty input produces no token files.
    """
    spark = docs.sparkSession
    output_dir, tokenizer_json = new_folder(spark, output_dir), Path(
        tokenizer_path
    ).read_text("utf-8")

    @releases_memory
    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches, None)
        if first_batch is None:
            return
        # Spark already runs a task on every core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = TextEncoder(tokenizer_json)
        file_name = task_file_name("tokens")
        with published(f"{output_dir}/{file_name}") as stream:
            writer = TokenWriter(stream, percentile)
            for batch in chain([first_batch], batches):
                for chunk in slice_texts(batch["text"]):
                    token_ids, offsets = encoder.encode(batch["text"][chunk])
                    ids_with_eos = np.insert(token_ids, offsets[1:], eos_token_id)
                    writer.add(
                        batch["doc_id"][chunk], np.diff(offsets) + 1, ids_with_eos
                    )
            file_stats = writer.finish()
        yield pa.RecordBatch.from_pylist([{"file": file_name, **file_stats}])

    sort_cols = F.col("place").asc_nulls_last(), F.xxhash64("text"), F.col("doc_id")
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    texts_df = docs.select(F.col(order_by).alias("place"), doc_id, "text")
    sorted_df = texts_df.repartitionByRange(
        get_shuffle_partitions(spark), *sort_cols
    ).sortWithinPartitions(*sort_cols)
    manifest_df = sorted_df.select("doc_id", sanitize_text().alias("text")).mapInArrow(
        write_partition, _MANIFEST_SCHEMA
    )
    manifest_df.write.parquet(f"{output_dir}/manifest")


def read_token_manifest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read each file's name and document, token and byte counts, adding token offset ``start``."""
    manifest_df = spark.read.schema(_MANIFEST_SCHEMA).parquet(
        literal_path(f"{input_dir}/manifest")
    )
    cumulative_tokens = F.sum("n_tokens").over(Window.orderBy("file"))
    return manifest_df.withColumn("start", cumulative_tokens - F.col("n_tokens"))


def read_tokens(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read one row per document: doc_id, start (stream offset), n_tokens and ids (binary u32)."""
    input_dir = FileSystem(spark, input_dir).absolute(input_dir)

    @releases_memory
    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(f"{input_dir}/{entry['file']}") as file:
                yield from TokenReader(file).documents(entry["start"])

    files_df = repartition_by_file(
        read_token_manifest(spark, input_dir).select("file", "start")
    )
    return files_df.mapInArrow(
        read_files, "doc_id long, start long, n_tokens long, ids binary"
    )
