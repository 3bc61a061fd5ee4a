"""Shuffle-free encoding of documents to token ids and decoding back to text."""

import hashlib
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, sha2, size

from tunemill import files
from tunemill.llm.arrays import Lists, lengths_to_offsets
from tunemill.llm.byte_pairs import Vocabulary, decode_tokens, encode_texts
from tunemill.llm.corpus import read_table, prepare_text_column
from tunemill.llm.texts import chunk_slices, slices_by_size

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
CHUNK_TOKENS = 1 << 16


def load_vocabulary(spark: SparkSession, path: str | None = None) -> Vocabulary:
    """Load a tokenizer from any filesystem, by default `DEFAULT_TOKENIZER` in `$TOKENIZER_DIR`."""
    if path is None:
        default_path = Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        return Vocabulary.from_json(default_path.read_text(encoding="utf-8"))
    return Vocabulary.from_json(files.read_text(spark, path))


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize `text` into a `token_ids` column, matching `tokenizers` without added tokens.

    Null and empty texts produce no tokens. Rows are encoded independently, so duplicates and null
    ids are preserved. An existing `token_ids` column is overwritten; other columns are unchanged.
    Equal-rank BPE merges are applied leftmost first. There is no truncation or padding, and empty
    input produces empty output.
    """

    @arrow_udf("array<int>")
    def encode_batch(texts: pa.Array) -> pa.Array:
        encoded_chunks = (
            encode_texts(vocabulary, texts[chunk]) for chunk in chunk_slices(texts)
        )
        id_arrays = [
            pa.ListArray.from_arrays(ids.offsets, ids.values) for ids in encoded_chunks
        ]
        return pa.chunked_array(id_arrays, pa.list_(pa.int32())).combine_chunks()

    # Mark the UDF nondeterministic so Spark does not rerun it for every expression using the ids.
    return docs.withColumn(
        "token_ids", encode_batch.asNondeterministic()(prepare_text_column(docs))
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `token_ids`, including special tokens, into a `decoded` text column.

    A null array decodes to an empty string. Null and unknown ids are skipped, and invalid UTF-8
    bytes become U+FFFD. An existing `decoded` column is overwritten; other columns are unchanged.
    All rows are preserved, arrays are never truncated, and empty input produces empty output.
    """

    @arrow_udf("string")
    def decode_batch(token_ids: pa.Array) -> pa.Array:
        texts = [
            decode_tokens(vocabulary, chunk) for chunk in _iter_id_chunks(token_ids)
        ]
        return pa.chunked_array(texts, pa.string()).combine_chunks()

    return df.withColumn("decoded", decode_batch("token_ids"))


def hash_token_ids(token_ids: Column | str) -> Column:
    """Return the SHA-256 hex digest of the ids packed as little-endian unsigned 32-bit integers."""

    @arrow_udf("string")
    def hash_batch(batch: pa.Array) -> pa.Array:
        chunks = (
            np.split(ids.astype("<u4"), offsets[1:-1])
            for ids, offsets in _iter_id_chunks(batch)
        )
        digests = [hashlib.sha256(ids).hexdigest() for chunk in chunks for ids in chunk]
        return pa.array(digests, pa.string())

    return hash_batch(token_ids)


def _iter_id_chunks(token_ids: pa.Array) -> Iterator[Lists]:
    lengths = token_ids.value_lengths().fill_null(0).to_numpy()
    for chunk in slices_by_size(lengths, CHUNK_TOKENS):
        yield Lists(
            token_ids[chunk].flatten().fill_null(-1).to_numpy(),
            lengths_to_offsets(lengths[chunk]),
        )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the hashes of its token ids and decoded text."""
    vocabulary = load_vocabulary(spark)
    encoded = encode(read_table(spark, data_dir, "documents"), vocabulary)
    return decode(encoded, vocabulary).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        hash_token_ids("token_ids").alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
