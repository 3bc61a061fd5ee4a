"""Tests for token encoding and decoding against the `tokenizers` library."""

import hashlib
import os
import random
import struct
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.prose import (
    EDGE_CASE_TEXTS,
    collect_column_by_id,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, get_physical_plan, make_df
from tunemill.llm.arrays import Lists
from tunemill.llm.byte_pairs import (
    Vocabulary,
    decode_tokens,
    encode_texts,
    forced_boundaries,
)
from tunemill.llm.corpus import read_table
from tunemill.llm.tokens import (
    DEFAULT_TOKENIZER,
    decode,
    document_tokens,
    encode,
    load_vocabulary,
)

EDGE_CASE_FRAGMENTS = [
    *"'  \n\t\r\x1c\x85\xa0　aesdSéß7²!😀日́\U00010d40՘",
    *("'s", "'ll", "'re", "the", "aaa", "<|endoftext|>", "<|endoftext", "|>"),
]
TEXTS = st.text(max_size=30) | st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=14
).map("".join)


def tokenizer_path(name: str = DEFAULT_TOKENIZER) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_json(tokenizer_path().read_text(encoding="utf-8"))


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(str(tokenizer_path()))


def expected_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@given(texts=st.lists(st.none() | TEXTS, max_size=6))
@settings(max_examples=1500, database=None, deadline=None)
def test_encoding_matches_reference_tokenizer(vocabulary, tokenizer, texts):
    tokens = encode_texts(vocabulary, pa.array(texts, pa.string()))
    actual_ids = [tokens.at(row).tolist() for row in range(len(texts))]
    assert actual_ids == [expected_ids(tokenizer, text) for text in texts]
    assert decode_tokens(vocabulary, tokens).to_pylist() == [
        text or "" for text in texts
    ]


@given(ids=st.lists(st.integers(0, 300) | st.integers(0, 50300), max_size=12))
@settings(max_examples=300, database=None, deadline=None)
def test_decoding_matches_reference_tokenizer(vocabulary, tokenizer, ids):
    text = decode_tokens(
        vocabulary, Lists(np.array(ids, np.int32), np.array([0, len(ids)]))
    )
    assert text.to_pylist() == [tokenizer.decode(ids, skip_special_tokens=False)]


@pytest.mark.parametrize(
    "alphabet", ["a", "acgt", "etaoinshr", "0123456789", "-=", " \n"]
)
def test_encodes_long_text_without_word_boundaries(vocabulary, tokenizer, alphabet):
    text = "".join(random.Random(0).choices(alphabet, k=20_001))
    tokens = encode_texts(vocabulary, pa.array([text]))
    assert tokens.at(0).tolist() == expected_ids(tokenizer, text)


def test_byte_pair_absent_from_all_tokens_forces_boundary(vocabulary):
    boundaries = forced_boundaries(vocabulary, np.frombuffer(b"theqzing", np.uint8))
    assert np.flatnonzero(boundaries).tolist() == [0, 4, 8]


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        load_vocabulary(spark, str(tokenizer_path("word_bpe_49k.json")))


def test_edge_case_rows_round_trip(spark, vocabulary):
    rows = [(None, "no id"), *enumerate(EDGE_CASE_TEXTS), (9, "twice"), (9, "twice")]
    docs = with_conflicting_columns(make_df(spark, "doc_id long, text string", rows))
    decoded = decode(encode(docs, vocabulary), vocabulary)
    assert decoded.columns == docs.columns
    assert collect_column_by_id(decoded, "decoded") == [text or "" for _, text in rows]
    assert decode(encode(docs.limit(0), vocabulary), vocabulary).collect() == []


def test_null_and_unknown_ids_are_skipped(spark, vocabulary):
    tokens_df = make_df(
        spark, "doc_id int, token_ids array<int>", enumerate([None, [64, None, -1, 65]])
    )
    assert collect_column_by_id(decode(tokens_df, vocabulary), "decoded") == ["", "ab"]


def test_sample_document_digests_match_reference(spark, sample_dir, tokenizer):
    expected = []
    for doc in read_table(spark, sample_dir, "documents").collect():
        ids = expected_ids(tokenizer, doc.text)
        contents = struct.pack(f"<{len(ids)}I", *ids), doc.text.encode()
        expected.append(
            (doc.doc_id, len(ids), *(hashlib.sha256(c).hexdigest() for c in contents))
        )
    result = document_tokens(spark, sample_dir)
    assert_rows_equal(result, expected)
    assert (
        "Exchange" not in get_physical_plan(result)
        and get_physical_plan(result).count("token_ids(") == 1
    )
