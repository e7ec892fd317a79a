"""Tests that token files round-trip exactly and match the reference tokenizer."""

import os
import random
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ratehouse.llm import jobs, tokenization
from ratehouse.llm.arrays import RaggedArray
from ratehouse.llm.range_coder import CorruptBlockError
from ratehouse.llm.token_files import (
    read_index,
    read_tokens,
    unpack_block,
    write_tokens,
)
from ratehouse.llm.tokenization import Encoder, Vocabulary
from tests.helpers import assert_rows, settings
from tests.llm.corpus import edge_case_rows, generate_text, read_stored_rows, table

BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"


def reference_encode(
    texts: list[str | None], tokenizer_file: str = jobs.TOKENIZER_FILE
) -> list[bytes]:
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{tokenizer_file}")
    sequences = (
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    )
    return [np.array([*token_ids, 1], "<u4").tobytes() for token_ids in sequences]


def expected_report(rows: list[tuple]) -> list[tuple]:
    """Return the expected token export report for the given (doc_id, text) rows."""
    doc_ids, texts = zip(*sorted(rows))
    encoded = reference_encode(texts)
    token_counts = [len(token_bytes) // 4 for token_bytes in encoded]
    return list(
        zip(
            doc_ids,
            accumulate(token_counts, initial=0),
            token_counts,
            map(zlib.crc32, encoded),
        )
    )


@pytest.mark.parametrize(
    ("name", "by_word"), [(jobs.TOKENIZER_FILE, True), (BYTE_LEVEL_TOKENIZER, False)]
)
def test_encoder_matches_reference_with_small_cache(monkeypatch, name, by_word):
    monkeypatch.setattr(tokenization, "_CACHE_SLOT_BITS", 6)
    monkeypatch.setattr(tokenization, "_CACHE_IDS", 500)
    texts = [text for _, text in edge_case_rows() if len(text or "") < 5000]
    texts += ["a ́b c    \x85", "İ ǅ ß don't 'll x<|startoftext|>y", "1,234.5"]
    encoder = Encoder(Vocabulary.load(name, 1, by_word))
    for batch in (texts, texts[:2], texts[-3:], texts[-3:], texts[::-1]):
        encoded = encoder.encode(RaggedArray.of_bytes(pa.array(batch, pa.string())))
        assert [row.tobytes() for row in encoded.rows()] == reference_encode(
            batch, name
        )


def test_per_word_encoding_matches_reference_on_random_text():
    rng = random.Random(0)
    fragments = [
        *"abZé İßΣ.,!?&*'|<=7\n\u0301\u0338\u00a0\u2028漢",
        "'s",
        "'ll",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(3000)]
    encoder = Encoder(Vocabulary.load(jobs.TOKENIZER_FILE, 1, by_word=True))
    encoded = encoder.encode(RaggedArray.of_bytes(pa.array(texts)))
    assert [row.tobytes() for row in encoded.rows()] == reference_encode(texts)


def test_per_word_encoding_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError):
        Encoder(Vocabulary.load(BYTE_LEVEL_TOKENIZER, 1, by_word=True))


def test_multiple_files_and_blocks_round_trip_in_doc_id_order(spark, tmp_path):
    rows = [(n * 37 % 200, generate_text(n, n)) for n in range(200)] + edge_case_rows()
    vocabulary = Vocabulary.load(jobs.TOKENIZER_FILE, 1, by_word=True)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_tokens(table(spark, rows), str(tmp_path), vocabulary, block_tokens=4000)
    # Simulate an orphan file from a failed task, which the index does not reference.
    (tmp_path / "data" / "tokens-000000-lost.bin").write_bytes(b"half a block")

    index = read_index(spark, str(tmp_path)).collect()
    assert len(index) > len({block.file for block in index}) > 1
    token_rows = sorted(
        read_tokens(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )
    doc_ids = [doc_id for doc_id, _ in rows]
    assert [row.doc_id for row in token_rows] == sorted(
        doc_ids, key=lambda doc_id: (doc_id is None, doc_id)
    )
    assert [row.start for row in token_rows[1:]] == list(
        accumulate(row.n_tokens for row in token_rows[:-1])
    )
    expected = zip(doc_ids, reference_encode([text for _, text in rows]))
    assert {(row.doc_id, bytes(row.ids)) for row in token_rows} == set(expected)


def test_export_writes_compressed_files_with_corruption_detection(
    spark, small_dir, tmp_path
):
    expected = expected_report(
        read_stored_rows(small_dir, "documents", "doc_id", "text")
    )
    assert_rows(jobs.export_tokens(spark, small_dir, out=str(tmp_path)), expected)

    files = list(Path(tmp_path, "tokens", "data").iterdir())
    assert sum(file.stat().st_size for file in files) < 1.25 * sum(
        row[2] for row in expected
    )
    block = files[0].read_bytes()
    unpack_block(block)
    # Corrupt the block by flipping a bit in a document ID or the token IDs, or by truncating it.
    bit_flipped_blocks = (
        block[:offset] + bytes([block[offset] ^ 1]) + block[offset + 1 :]
        for offset in (21, len(block) - 99)
    )
    for corrupt_block in (*bit_flipped_blocks, block[:-1], block[:5]):
        with pytest.raises(CorruptBlockError):
            unpack_block(corrupt_block)
