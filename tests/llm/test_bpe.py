"""Test pre-tokenisation against the split regex and BPE encoding against tiktoken."""

import base64
import os
import struct
import tracemalloc
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import read_table_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_by_id,
    create_documents_df,
    sha256,
)
from tillhouse.llm import bpe, queries
from tillhouse.llm.pretokenize import piece_offsets, iter_piece_offsets
from tillhouse.llm.texts import unpack_binary_array

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.sampled_from([*"' stmdrvelS1.é中²\n\t \x1c🌿", "'re", "'ll", "  "]), max_size=12
).map("".join)


@pytest.fixture(scope="module")
def vocabulary():
    return queries.read_vocabulary()


@pytest.fixture(scope="module")
def library():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], queries.RANK_FILE).read_bytes().splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(texts=st.lists(EDGE_CASE_TEXT_STRATEGY, min_size=1, max_size=8))
def test_pieces_match_split_regex(texts):
    data, offsets = unpack_binary_array(pa.array(texts))
    pieces = [
        data[start:end].tobytes().decode()
        for start, end in pairwise(piece_offsets(data, offsets))
    ]
    assert pieces == [piece for text in texts for piece in regex.findall(PATTERN, text)]


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    texts=st.lists(EDGE_CASE_TEXT_STRATEGY, min_size=1, max_size=8),
    size=st.integers(1, 12),
)
def test_pieces_are_independent_of_chunk_size(texts, size):
    data, offsets = unpack_binary_array(pa.array(texts))
    spans = [
        span
        for chunk_offsets in iter_piece_offsets(data, offsets, size)
        for span in pairwise(chunk_offsets)
    ]
    assert spans == list(pairwise(piece_offsets(data, offsets)))


def test_encodes_long_text_with_bounded_memory(vocabulary, library):
    text = "It isn't far,  they'll say: 12 miles past the café.\n\n" * 150_000
    texts = pa.array(["", text, "", "end"])
    tracemalloc.start()
    encoded = vocabulary.encode(texts)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert encoded["token_ids"].to_pylist() == [
        [],
        library.encode_ordinary(text),
        [],
        library.encode_ordinary("end"),
    ]
    assert peak_bytes < 10 * len(text)


@settings(max_examples=40, deadline=None, database=None, derandomize=True)
@given(
    texts=st.lists(
        EDGE_CASE_TEXT_STRATEGY | st.text() | st.text("ab", max_size=150),
        min_size=1,
        max_size=30,
    )
)
def test_token_ids_match_tiktoken_and_round_trip(vocabulary, library, texts):
    ids = vocabulary.encode(pa.array(texts))["token_ids"]
    assert ids.to_pylist() == [library.encode_ordinary(text) for text in texts]
    assert vocabulary.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_full_cache_does_not_change_token_ids(vocabulary, library, monkeypatch):
    monkeypatch.setattr(bpe, "CACHED_PIECES", 50)
    for text in (TextGenerator(seed).prose(20) for seed in (1, 2, 1)):
        assert vocabulary.encode(pa.array([text]))["token_ids"].to_pylist() == [
            library.encode_ordinary(text)
        ]


def test_offsets_mark_token_starts(spark, vocabulary, library):
    texts = [*EDGE_CASE_TEXTS, "<|endoftext|> isn't special"]
    for doc_id, row in collect_by_id(
        bpe.encode(create_documents_df(spark, texts), vocabulary)
    ).items():
        data = (texts[doc_id] or "").encode()
        assert row.token_ids == library.encode_ordinary(data.decode())
        tokens = [
            data[start:end] for start, end in pairwise([*row.token_offsets, len(data)])
        ]
        assert tokens == library.decode_tokens_bytes(row.token_ids)


def test_invalid_utf8_becomes_replacement_character(spark, vocabulary):
    # The text is deliberately invalid UTF-8.
    invalid_df = spark.sql("SELECT 1L AS doc_id, string(x'61ff62') AS text")
    assert (
        bpe.decode(bpe.encode(invalid_df, vocabulary), vocabulary).first().decoded
        == "a�b".encode()
    )


def test_report_hashes_token_ids_and_bytes_per_document(spark, sample_shop, library):
    report = collect_by_id(queries.token_round_trip(spark, sample_shop))
    for doc_id, text in read_table_rows(sample_shop, "documents", "doc_id", "text"):
        ids = library.encode_ordinary(text)
        assert report[doc_id] == (
            doc_id,
            len(ids),
            sha256(struct.pack(f"<{len(ids)}I", *ids)),
            sha256(text),
        )


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError, match="every byte"):
        bpe.Vocabulary([b"a", b"b"])
