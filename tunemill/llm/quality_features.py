"""Feature extraction for the quality classifier: hashed words and text structure statistics."""

import unicodedata

import numpy as np
import pyarrow as pa

from tunemill.llm.arrays import Lists, mix64, run_start_mask
from tunemill.llm.texts import code_points, map_characters, shingle_sets, word_hashes
from tunemill.llm.training import SparseRows

WORD_HASH_BITS = 17
CHARACTER_KINDS = "letters capitals digits stops commas breaks spaces symbols".split()
STATISTICS = (
    *CHARACTER_KINDS,
    "words",
    "word_length",
    "distinct_words",
    "commonest_word",
    "doubled_words",
    "repeated_triples",
)


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if category[0] in "LM":
        kind = "capitals" if category == "Lu" else "letters"
    elif category[0] == "N":
        kind = "digits"
    elif character.isspace():
        kind = "breaks" if character == "\n" else "spaces"
    else:
        kind = (
            "stops"
            if character in ".。"
            else "commas" if character in ",，、" else "symbols"
        )
    return CHARACTER_KINDS.index(kind)


def extract_text_features(texts: pa.Array) -> tuple[SparseRows, np.ndarray]:
    """Return an L2-normalised vector of hashed words and a row of `STATISTICS` for each text."""
    words = word_hashes(texts)
    buckets = (mix64(words.values) >> np.uint64(64 - WORD_HASH_BITS)).astype(np.int64)
    term_counts = SparseRows.counting([Lists(buckets, words.offsets)])
    word_count = np.maximum(words.lengths, 1)

    characters = code_points(texts)
    char_count = np.maximum(characters.lengths, 1)
    kinds = map_characters(characters.values, _classify_character, np.uint8)
    flat_indices = characters.owners() * len(CHARACTER_KINDS) + kinds
    kind_counts = np.bincount(flat_indices, minlength=len(texts) * len(CHARACTER_KINDS))

    is_consecutive_repeat = ~(
        run_start_mask(words.values) | run_start_mask(words.owners())
    )
    trigram_count = np.maximum(words.lengths - 2, 1)
    statistics = [
        np.sqrt(
            kind_counts.reshape(len(texts), len(CHARACTER_KINDS)) / char_count[:, None]
        ),
        np.log(word_count),
        np.log(char_count / word_count),
        term_counts.features.lengths / word_count,
        term_counts.features.reduce(term_counts.values - 1, np.maximum) / word_count,
        words.reduce(is_consecutive_repeat) / word_count,
        1 - shingle_sets(words, 3).lengths / trigram_count,
    ]
    return SparseRows(
        term_counts.features, np.sqrt(term_counts.shares().values)
    ), np.column_stack(statistics)
