"""Store a corpus as compressed token ids in binary files that a trainer can read block by block.

A corpus folder contains ``data/``, with one file per id range, and ``index/``, a Parquet table with
one row per block. The block layout is little-endian::

    "RHT1" | document count: u32 | body size in bytes: u64 | body CRC-32: u32
    for each document: doc_id: i64 | has_id: u8 | n_tokens: u32
    the token ids of those documents, compressed by ``range_coder``

Each task attempt writes a uniquely named file, and only files listed in the committed index are
part of the corpus, so failed or retried tasks cannot corrupt or duplicate data.
"""

import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, asc_nulls_last, col

from ratehouse.llm import range_coder
from ratehouse.llm.arrays import RaggedArray
from ratehouse.llm.documents import select_keyed_texts
from ratehouse.llm.joins import add_running_sums
from ratehouse.llm.tasks import (
    Batches,
    split_batches,
    resolve_filesystem,
    map_batches,
    limit_arrow_batch_size,
)
from ratehouse.llm.tokenization import Encoder, Vocabulary
from ratehouse.session import get_shuffle_partitions
from ratehouse.sources.files import qualify_path

_MAGIC = b"RHT1"
_HEADER = struct.Struct("<4sIQI")
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])

_INDEX_SCHEMA = "part int, file string, offset bigint, size bigint, n_documents int, n_tokens bigint"
_DOCUMENTS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"

_TEXT_BATCH_BYTES = 1 << 18


def write_tokens(
    docs: DataFrame, folder: str, vocabulary: Vocabulary, block_tokens: int = 1 << 21
) -> None:
    """Tokenize every row and write the token ids in ascending ``doc_id`` order, nulls last.

    A block is flushed after the document that brings it to at least ``block_tokens`` tokens. An
    empty text encodes to just the end-of-text id. Rows with the same ``doc_id`` are stored as
    separate, adjacent documents in a deterministic order. Fails if the folder already contains a
    corpus.
    """
    folder = qualify_path(docs.sparkSession, folder)
    sort_keys = [asc_nulls_last("doc_id"), asc("text_hash")]
    sorted_docs = select_keyed_texts(docs).orderBy(*sort_keys).select("doc_id", "text")
    write_fn = partial(
        _write_partition,
        folder=folder,
        vocabulary=vocabulary,
        block_tokens=block_tokens,
    )
    with limit_arrow_batch_size(docs.sparkSession):
        map_batches(sorted_docs, write_fn, _INDEX_SCHEMA).write.parquet(
            f"{folder}/index"
        )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return each block's location, counts and global token offset (``start``)."""
    blocks = spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")
    with_end_offsets = add_running_sums(
        blocks, [], ["offset"], col("part"), end=col("n_tokens")
    )
    return with_end_offsets.withColumn("start", col("end") - col("n_tokens")).drop(
        "end"
    )


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Decode a corpus. A block that fails a checksum raises an error.

    Returns each document's ``doc_id``, ``start``, ``n_tokens`` and ``ids``, a binary column of
    little-endian unsigned 32-bit integers.
    """
    blocks = read_index(spark, folder).repartition(
        get_shuffle_partitions(spark), "part", "offset"
    )
    return map_batches(
        blocks,
        partial(_read_blocks, folder=qualify_path(spark, folder)),
        _DOCUMENTS_SCHEMA,
    )


def pack_block(documents: np.ndarray, token_ids: np.ndarray) -> bytes:
    """Serialize a document table and its token ids into a block."""
    body = documents.tobytes() + range_coder.encode(token_ids)
    return _HEADER.pack(_MAGIC, len(documents), len(body), zlib.crc32(body)) + body


def unpack_block(block: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Validate a block and deserialize it into its document table and token ids."""
    body = block[_HEADER.size :]
    magic, n_documents, size, checksum = _HEADER.unpack_from(block.ljust(_HEADER.size))
    if (magic, size, checksum) != (_MAGIC, len(body), zlib.crc32(body)):
        raise range_coder.CorruptBlockError(
            "a block of token ids does not match its checksum"
        )
    documents = np.frombuffer(body, _DOCUMENT_DTYPE, n_documents)
    return documents, range_coder.decode(body[documents.nbytes :])


def _tokenize_into_blocks(
    batches: Batches, encoder: Encoder, block_tokens: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Tokenize rows and yield the document table and token ids of each block."""
    documents, token_ids, n_buffered = [], [], 0
    for batch in split_batches(batches, _TEXT_BATCH_BYTES):
        encoded = encoder.encode(RaggedArray.of_bytes(batch["text"]))
        for doc_id, doc_tokens in zip(batch["doc_id"].to_pylist(), encoded.rows()):
            documents.append((doc_id or 0, doc_id is not None, len(doc_tokens)))
            token_ids.append(doc_tokens)
            n_buffered += len(doc_tokens)
            if n_buffered >= block_tokens:
                yield np.array(documents, _DOCUMENT_DTYPE), np.concatenate(token_ids)
                documents, token_ids, n_buffered = [], [], 0
    if documents:
        yield np.array(documents, _DOCUMENT_DTYPE), np.concatenate(token_ids)


def _write_partition(
    batches: Batches, folder: str, vocabulary: Vocabulary, block_tokens: int
) -> Batches:
    if (first_batch := next(batches, None)) is None:
        return
    encoder = vocabulary.encoder()
    partition_id = TaskContext.get().partitionId()
    file_name = f"tokens-{partition_id:06d}-{uuid.uuid4().hex}.bin"
    filesystem, data_dir = resolve_filesystem(f"{folder}/data")
    filesystem.create_dir(data_dir)
    index_rows, offset = [], 0
    with filesystem.open_output_stream(f"{data_dir}/{file_name}") as file:
        for documents, token_ids in _tokenize_into_blocks(
            chain([first_batch], batches), encoder, block_tokens
        ):
            size = file.write(pack_block(documents, token_ids))
            index_rows.append(
                (partition_id, file_name, offset, size, len(documents), len(token_ids))
            )
            offset += size
    types = (pa.int32(), pa.string(), pa.int64(), pa.int64(), pa.int32(), pa.int64())
    names = [column.split()[0] for column in _INDEX_SCHEMA.split(", ")]
    yield pa.record_batch(list(map(pa.array, zip(*index_rows), types)), names)


def _read_blocks(batches: Batches, folder: str) -> Batches:
    filesystem, data_dir = resolve_filesystem(f"{folder}/data")
    for block in chain.from_iterable(batch.to_pylist() for batch in batches):
        with filesystem.open_input_file(f"{data_dir}/{block['file']}") as file:
            documents, token_ids = unpack_block(
                file.read_at(block["size"], block["offset"])
            )
        rows = RaggedArray.of_sizes(token_ids, documents["n_tokens"])
        buffers = [
            None,
            pa.py_buffer(rows.offsets * token_ids.itemsize),
            pa.py_buffer(token_ids),
        ]
        yield pa.record_batch(
            {
                "doc_id": pa.array(
                    documents["doc_id"].copy(), mask=~documents["has_id"]
                ),
                "start": block["start"] + rows.offsets[:-1],
                "n_tokens": rows.sizes,
                "ids": pa.Array.from_buffers(
                    pa.large_binary(), len(rows), buffers
                ).cast("binary"),
            }
        )
