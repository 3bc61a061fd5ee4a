"""Convert a batch of Arrow strings into arrays of bytes, code points, word hashes or shingles.

Null text is treated as empty. Texts are never truncated, so memory use scales with the larger of
`CHUNK_BYTES` and the longest single text.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tunemill.llm.arrays import (
    Lists,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
)

CHUNK_BYTES = 1 << 20


def slices_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split rows into contiguous slices whose sizes sum to about `target_size`."""
    starts = np.flatnonzero(
        run_start_mask(lengths_to_offsets(sizes)[:-1] // target_size)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Split rows into contiguous slices with about `chunk_bytes` of text each."""
    return slices_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), chunk_bytes)


def utf8_bytes(texts: pa.Array) -> Lists:
    """Return the UTF-8 bytes of each text."""
    binary = texts.fill_null("").cast(pa.large_binary())
    _, offset_buffer, data = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return Lists(
        np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]
    )


def code_points(texts: pa.Array) -> Lists:
    """Return the Unicode code points of each text."""
    joined = utf8_bytes(texts).values.tobytes().decode()
    lengths = pc.utf8_length(texts).fill_null(0).to_numpy()
    return Lists(
        np.frombuffer(joined.encode("utf-32-le"), "<u4"), lengths_to_offsets(lengths)
    )


def map_characters(
    codes: np.ndarray, function: Callable[[str], int], dtype: type
) -> np.ndarray:
    """Apply a function to every character via a lookup table, calling it once per distinct character."""
    lookup = np.zeros(codes.max(initial=127) + 1, dtype)
    for code in [*range(128), *np.unique(codes[codes > 127]).tolist()]:
        lookup[code] = function(chr(code))
    return lookup.take(codes)


def pad_with_spaces(texts: pa.Array) -> pa.Array:
    """Add a leading and a trailing space to each text so that words cannot span adjacent texts."""
    return pc.binary_join_element_wise(
        " ", texts.fill_null("").cast(pa.string()), " ", ""
    )


def word_hashes(texts: pa.Array) -> Lists:
    """Return a 64-bit hash of each word, splitting on ASCII whitespace and ignoring ASCII case."""
    data, text_offsets = utf8_bytes(pc.ascii_lower(pad_with_spaces(texts)))
    is_space = (data == 32) | ((data >= 9) & (data <= 13))
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
    starts, ends = boundaries[0::2], boundaries[1::2]

    # Read words in 8-byte blocks, shifting out any bytes past the end of the word.
    block_counts = (ends - starts + 7) >> 3
    block_indices = Lists(
        concat_ranges(0, block_counts), lengths_to_offsets(block_counts)
    )
    block_starts = np.repeat(starts, block_counts) + 8 * block_indices.values
    excess_bits = 8 * np.maximum(block_starts + 8 - np.repeat(ends, block_counts), 0)
    windows = np.ndarray(len(data), "<u8", data.tobytes() + bytes(8), strides=(1,))
    block_hashes = mix64(
        mix64(windows[block_starts] << excess_bits.view(np.uint64))
        + block_indices.values.view(np.uint64)
    )
    hashes = block_indices.reduce(block_hashes) + (ends - starts).view(np.uint64)
    return Lists(hashes, np.searchsorted(starts, text_offsets))


def shingle_sets(words: Lists, width: int) -> Lists:
    """Return the distinct `width`-word shingles of each text as sorted 64-bit hashes.

    A shorter text has a single shingle containing all its words; a text without words has none.
    """
    counts = np.where(words.lengths > 0, np.maximum(words.lengths - width + 1, 1), 0)
    starts = concat_ranges(words.offsets[:-1], counts)
    remaining_words = np.repeat(words.offsets[1:], counts) - starts
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(width):
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes += words.values.take(starts + offset, mode="clip") * (
            offset < remaining_words
        )
    shingles = Lists(mix64(hashes), lengths_to_offsets(counts))
    for text_index in np.flatnonzero(counts > 1):
        shingles.at(text_index).sort()
    return shingles.where(
        run_start_mask(shingles.values) | run_start_mask(shingles.owners())
    )
