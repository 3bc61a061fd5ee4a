"""Vectorised byte-level BPE for a batch of texts, pre-split at boundaries no token can span.

If two bytes are never adjacent within a vocabulary token, no merge can join them. The fragments
between these forced boundaries are independent, so they are deduplicated and encoded together,
and their tokens are reassembled in the original order.
"""

import json
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from tokenizers import Regex
from tokenizers.normalizers import Replace

from tunemill.llm.arrays import Lists, lengths_to_offsets, concat_ranges, run_start_mask
from tunemill.llm.texts import code_points, map_characters, utf8_bytes

OTHER, LETTER, NUMBER, SPACE = range(4)
KIND_PATTERNS = {LETTER: r"\p{L}", NUMBER: r"\p{N}", SPACE: r"\s"}
# Suffixes that byte-level pre-tokenizers split into separate words.
CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")
# Bytes that map to themselves in vocabulary files; the rest map to code points from 256 up.
PRINTABLE_BYTES = (*range(33, 127), *range(161, 173), *range(174, 256))
NO_MERGE = np.iinfo(np.int32).max


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's tokens and merge rules, stored as arrays."""

    spellings: Lists
    byte_ids: np.ndarray
    special_ids: dict[bytes, int]
    can_span: np.ndarray
    pairs: np.ndarray
    pair_ranks: np.ndarray
    merged_ids: np.ndarray

    @classmethod
    def from_json(cls, text: str) -> "Vocabulary":
        """Parse `tokenizers` JSON, raising `ValueError` unless it is plain byte-level BPE."""
        config = json.loads(text)
        _require_byte_level(config)
        non_printable = [byte for byte in range(256) if byte not in PRINTABLE_BYTES]
        byte_decoder = {256 + i: byte for i, byte in enumerate(non_printable)}
        ids = config["model"]["vocab"]
        token_to_id = {
            token.translate(byte_decoder).encode("latin-1"): id_
            for token, id_ in ids.items()
        }
        special_ids = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        id_to_token = {
            id_: token for token, id_ in [*token_to_id.items(), *special_ids.items()]
        }

        tokens = utf8_bytes(pa.array(list(token_to_id), pa.binary()))
        inner_positions = np.flatnonzero(~run_start_mask(tokens.owners()))
        can_span = np.zeros((256, 256), bool)
        can_span[tokens.values[inner_positions - 1], tokens.values[inner_positions]] = (
            True
        )

        merges = [
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        ]
        merge_triples = [
            (ids[left], ids[right], ids[left + right]) for left, right in merges
        ]
        left_ids, right_ids, merged_ids = (
            np.array(merge_triples, np.int64).reshape(-1, 3).T
        )
        rank_by_id = np.full(max(id_to_token) + 1, -1)
        np.maximum.at(rank_by_id, merged_ids, np.arange(len(merged_ids)))
        if (
            np.maximum(rank_by_id[left_ids], rank_by_id[right_ids])
            >= np.arange(len(merged_ids))
        ).any():
            raise ValueError("a merge comes before one that makes its parts")
        pairs = np.append(left_ids << 32 | right_ids, np.iinfo(np.int64).max)
        order = np.argsort(pairs)
        return cls(
            spellings=utf8_bytes(
                pa.array(map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary())
            ),
            byte_ids=np.array(
                [token_to_id[bytes([byte])] for byte in range(256)], np.int32
            ),
            special_ids=special_ids,
            can_span=can_span,
            pairs=pairs[order],
            pair_ranks=order.astype(np.int32),
            merged_ids=merged_ids.astype(np.int32),
        )

    def ranks(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return the merge rank of each token pair, or `NO_MERGE` if it has no merge rule."""
        encoded_pairs = pa.array(
            left_ids.astype(np.int64) << 32 | right_ids
        ).dictionary_encode()
        unique_pairs = encoded_pairs.dictionary.to_numpy()
        indices = np.searchsorted(self.pairs, unique_pairs)
        ranks = np.where(
            self.pairs[indices] == unique_pairs, self.pair_ranks[indices], NO_MERGE
        )
        return ranks.take(encoded_pairs.indices.to_numpy())


def _require_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in model_options)
        or any(
            token.get(option)
            for token in config["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError("only plain byte-level BPE without normalisation is supported")


def encode_texts(vocabulary: Vocabulary, texts: pa.Array) -> Lists:
    """Encode each text as token IDs. Special tokens appearing in the text map to their own IDs."""
    data = utf8_bytes(texts)
    starts, ends, special_ids = _find_special_tokens(data, vocabulary.special_ids)
    segments = Lists(
        data.values, np.unique(np.concatenate([data.offsets, starts, ends]))
    )
    is_boundary = word_boundaries(segments) | forced_boundaries(vocabulary, data.values)
    is_boundary[concat_ranges(starts + 1, ends - starts - 1)] = False
    offsets = np.flatnonzero(is_boundary)

    fragments = _to_binary_array(Lists(data.values, offsets)).dictionary_encode()
    encoded = _apply_merges(vocabulary, utf8_bytes(fragments.dictionary))
    indices = fragments.indices.to_numpy().astype(np.intp)
    indices[np.searchsorted(offsets, starts)] = len(fragments.dictionary) + np.arange(
        len(starts)
    )
    token_lookup = Lists(
        np.append(encoded.values, special_ids.astype(np.int32)),
        lengths_to_offsets(np.append(encoded.lengths, np.ones_like(starts))),
    )
    tokens = token_lookup.take(indices)
    return Lists(tokens.values, tokens.offsets[np.searchsorted(offsets, data.offsets)])


def decode_tokens(vocabulary: Vocabulary, tokens: Lists) -> pa.Array:
    """Decode each list of IDs to text. Unknown IDs are skipped; invalid UTF-8 becomes U+FFFD."""
    known_tokens = tokens.where(
        (tokens.values >= 0) & (tokens.values < len(vocabulary.spellings.lengths))
    )
    token_bytes = vocabulary.spellings.take(known_tokens.values.astype(np.intp))
    texts = _to_binary_array(
        Lists(token_bytes.values, token_bytes.offsets[known_tokens.offsets])
    )
    try:
        return texts.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array([text.decode(errors="replace") for text in texts.to_pylist()])


def _to_binary_array(data: Lists) -> pa.Array:
    buffers = [None, pa.py_buffer(data.offsets), pa.py_buffer(data.values)]
    return pa.Array.from_buffers(pa.large_binary(), len(data.offsets) - 1, buffers)


def _filter_matching_positions(
    data: Lists, positions: np.ndarray, pattern: bytes
) -> np.ndarray:
    """Return the `positions` where `pattern` matches without crossing a text boundary."""
    text_ends = data.offsets[np.searchsorted(data.offsets, positions, side="right")]
    positions = positions[positions + len(pattern) <= text_ends]
    for i, byte in enumerate(pattern):
        positions = positions[data.values[positions + i] == byte]
    return positions


def _find_special_tokens(data: Lists, special_ids: dict[bytes, int]) -> np.ndarray:
    """Return the starts, ends and IDs of special tokens, using leftmost-longest matching."""
    candidates = [
        (start, -len(token), id_)
        for token, id_ in special_ids.items()
        for start in _filter_matching_positions(
            data, np.flatnonzero(data.values == token[0]), token
        ).tolist()
    ]
    matches = []
    for start, neg_length, id_ in sorted(candidates):
        if not matches or start >= matches[-1][1]:
            matches.append((start, start - neg_length, id_))
    return np.array(matches, np.int64).reshape(-1, 3).T


def forced_boundaries(vocabulary: Vocabulary, data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets that no token can span, including both ends."""
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~vocabulary.can_span.take(
        data[:-1].astype(np.uint16) << 8 | data[1:]
    )
    return is_boundary


def word_boundaries(data: Lists) -> np.ndarray:
    """Return a mask of the byte offsets where the pre-tokenizer splits. Texts must be non-empty.

    Words are contractions or runs of letters, numbers, whitespace or other characters. The last
    whitespace character before a word is split from its run, and joins the word if it is a plain
    space.
    """
    codepoints, offsets = code_points(_to_binary_array(data).view(pa.large_string()))
    # Classify characters with the `tokenizers` regex engine, since its Unicode version may vary.
    matchers = {
        kind: Replace(Regex(pattern), "") for kind, pattern in KIND_PATTERNS.items()
    }

    def classify_character(character: str) -> int:
        matching = (
            kind
            for kind, matcher in matchers.items()
            if not matcher.normalize_str(character)
        )
        return next(matching, OTHER)

    kinds = map_characters(codepoints, classify_character, np.uint8)
    is_leading_space = np.append((kinds[:-1] == SPACE) & (kinds[1:] != SPACE), False)[
        : len(kinds)
    ]
    is_leading_space[offsets[1:] - 1] = False
    is_word_start = run_start_mask(kinds) | is_leading_space
    is_word_start[1:] &= ~(is_leading_space & (codepoints == ord(" ")))[:-1]

    is_boundary = np.zeros(len(data.values) + 1, bool)
    is_boundary[:-1][data.values & 0xC0 != 0x80] = is_word_start
    is_boundary[data.offsets] = True
    apostrophes = np.flatnonzero(is_boundary[:-1] & (data.values == ord("'")))
    for contraction in CONTRACTIONS:
        positions = _filter_matching_positions(data, apostrophes, contraction)
        is_boundary[positions + 1] = False
        is_boundary[positions + len(contraction)] = True
    return is_boundary


def _apply_merges(vocabulary: Vocabulary, fragments: Lists) -> Lists:
    """Encode non-empty fragments, applying each fragment's lowest-rank merge per iteration."""
    ids = vocabulary.byte_ids[fragments.values]
    is_token_start = np.ones(len(ids), bool)
    fragment_ids = fragments.owners()
    # `positions` holds the start offset of each token in the active fragments, and `ranks` the
    # merge rank of each such token with the next.
    positions = np.arange(len(ids))

    def get_pair_ranks(indices: np.ndarray) -> np.ndarray:
        left = positions[indices]
        right = positions.take(indices + 1, mode="clip")
        is_valid_pair = (fragment_ids[left] == fragment_ids[right]) & (left != right)
        return np.where(
            is_valid_pair, vocabulary.ranks(ids[left], ids[right]), NO_MERGE
        )

    ranks = get_pair_ranks(positions)
    while len(positions):
        starts = np.flatnonzero(run_start_mask(fragment_ids[positions]))
        min_ranks = np.repeat(
            np.minimum.reduceat(ranks, starts), np.diff(starts, append=len(ranks))
        )
        is_active = min_ranks != NO_MERGE
        left_indices = _select_non_overlapping_pairs(
            np.flatnonzero(is_active & (ranks == min_ranks))
        )
        merged_positions = positions[left_indices]
        ids[merged_positions] = vocabulary.merged_ids[ranks[left_indices]]
        is_token_start[positions[left_indices + 1]] = is_active[left_indices + 1] = (
            False
        )
        positions, ranks = positions[is_active], ranks[is_active]
        stale_indices = np.searchsorted(positions, merged_positions)
        stale_indices = np.concatenate(
            [np.maximum(stale_indices - 1, 0), stale_indices]
        )
        ranks[stale_indices] = get_pair_ranks(stale_indices)
    return Lists(ids, fragments.offsets).where(is_token_start)


def _select_non_overlapping_pairs(indices: np.ndarray) -> np.ndarray:
    """Keep every other index in each consecutive run: in "aaa", only the first pair can merge."""
    run_starts = np.maximum.accumulate(
        indices * run_start_mask(indices - np.arange(len(indices)))
    )
    return indices[(indices - run_starts) % 2 == 0]
