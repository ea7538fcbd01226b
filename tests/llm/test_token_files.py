"""Tests for per-word tokenisation, the PFOR block format and token file round trips."""

import io
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings, strategies

from skyledger.llm import pfor, queries, tokens
from skyledger.llm.token_files import read_manifest, read_tokens, write_tokens
from skyledger.llm.tokens import Encoder, get_tokenizer_path
from tests.llm.corpus import EDGE_CASE_DOCS, documents, generate_text, token_ids


@pytest.fixture(scope="module")
def encoder():
    return Encoder(Path(get_tokenizer_path(queries.TOKENIZER)).read_text())


def encode_texts(encoder: Encoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:], 7)
    return [doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])]


def stored(ids: np.ndarray) -> bytes:
    return pfor.encode(np.zeros(0, pfor.DOCUMENT_DTYPE), ids)


@settings(deadline=None, database=None, derandomize=True)
@given(
    strategies.lists(
        strategies.text() | strategies.text(" \n\x0b\x85\u0301's^Σa1.<|>"), min_size=1
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, texts):
    assert encoder.by_word
    assert encode_texts(encoder, texts) == [[*token_ids(text), 7] for text in texts]


def test_encoding_is_correct_when_word_cache_overflows(encoder, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 300)
    for seed in range(5):
        text = generate_text(seed, 256, 600)
        assert encode_texts(encoder, [text]) == [[*token_ids(text), 7]]


def test_whitespace_preserving_tokenizer_encodes_full_texts():
    tokenizer_name = "byte_bpe_50k.json"
    texts = ["", "two  spaces\n and more "]
    encoder = Encoder(Path(get_tokenizer_path(tokenizer_name)).read_text())
    assert not encoder.by_word
    assert encode_texts(encoder, texts) == [
        [*token_ids(text, tokenizer_name), 7] for text in texts
    ]


@pytest.mark.parametrize("length", [1, 127, 128, 129, 5000])
@pytest.mark.parametrize("spread", [1, 2, 300, 2**32])
def test_range_reads_return_original_ids(length, spread):
    rng = np.random.default_rng(length)
    ids = rng.integers(spread, size=length).astype(np.uint32)
    ids[rng.random(length) < 0.03] = 2**32 - 1
    reader = pfor.Reader(io.BytesIO(stored(ids)))
    for start, stop in [
        (0, length),
        (length, length),
        *np.sort(rng.integers(length + 1, size=(20, 2))).tolist(),
    ]:
        assert reader.read(start, stop).tolist() == ids[start:stop].tolist()


def test_outliers_do_not_increase_block_bit_width():
    ids = 40_000 + np.arange(12_800, dtype=np.uint32) % 16
    ids[::50] = 3_000_000
    assert 8 * len(stored(ids)) / len(ids) < 6


def test_reader_rejects_corrupt_file():
    content = stored(np.arange(1000, dtype=np.uint32))
    with pytest.raises(ValueError, match="Not a token file"):
        pfor.Reader(io.BytesIO(content[1:]))
    with pytest.raises(ValueError, match="cut short"):
        pfor.Reader(io.BytesIO(content[:-1])).read(0, 1000)


def test_documents_round_trip_in_id_order(spark, many_tasks, tmp_path):
    rows = EDGE_CASE_DOCS + [(200 - n, generate_text(n, n), None) for n in range(60)]
    output_dir = tmp_path / "token files"
    write_tokens(
        documents(spark, rows),
        str(output_dir),
        get_tokenizer_path(queries.TOKENIZER),
        2,
    )
    (output_dir / "data" / "tokens-left-by-a-lost-executor.pfor").write_bytes(b"half")
    actual = sorted(
        read_tokens(spark, str(output_dir)).collect(), key=lambda row: row.start
    )

    rows.sort(key=lambda row: (row[0] is not None, row[0], row[1] or ""))
    expected = [(doc_id, [*token_ids(text), 2]) for doc_id, text, _ in rows]
    assert [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in actual
    ] == expected
    assert [row.start + row.n_tokens for row in actual] == np.cumsum(
        [len(ids) for _, ids in expected]
    ).tolist()
    assert read_manifest(spark, str(output_dir)).count() > 1


def test_empty_input_writes_no_tokens(spark, tmp_path):
    write_tokens(
        documents(spark, []), str(tmp_path), get_tokenizer_path(queries.TOKENIZER), 2
    )
    assert read_tokens(spark, str(tmp_path)).count() == 0


def test_query_reports_offset_and_checksum_per_document(spark, feed):
    expected, offset = [], 0
    for row in pq.read_table(f"{feed}/documents.parquet").sort_by("doc_id").to_pylist():
        ids = np.array([*token_ids(row["text"]), 2], "<u4")
        expected.append((row["doc_id"], offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert sorted(map(tuple, queries.token_stream(spark, feed).collect())) == expected
