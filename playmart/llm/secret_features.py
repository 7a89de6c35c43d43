"""Tokenization and feature extraction for the secret tagger.

A token is an alphanumeric run or any other single non-whitespace character. Attributes that depend
only on the token string are computed once per distinct string in a batch.
"""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from playmart.llm.arrays import split_bytes, flatten_bytes
from playmart.llm.crf import Feature

_SPACE, _MARK, _DIGIT, _UPPER, _LOWER = range(5)

# Context words that make a nearby secret more or less likely, plus well-known key prefixes.
_VOCABULARY = [
    *string.punctuation,
    *"password passwd pwd pass passphrase secret token key apikey credential credentials".split(),
    *"api access auth authorization bearer basic private client session signature is".split(),
    *"id uuid name user host port url path file version commit order length type".split(),
    *"none null true false env environ getenv your http https www com".split(),
    *"ghp gho ghs glpat xoxb xoxp sk rk live test npm hf pypi sg".split(),
]
_JOINER_IDS = [1 + _VOCABULARY.index(char) for char in "+/_-"]
_ASSIGNMENT_OPERATOR_IDS = [1 + _VOCABULARY.index(char) for char in "=:"]

_LENGTH_BINS = (2, 4, 6, 8, 12, 16, 20, 24, 32, 48)
_SWITCH_BINS = (1, 2, 3, 5, 8, 12)
_PERCENT_BINS = (1, 5, 15)


def _build_byte_table(default: int, *entries: tuple[str, int]) -> np.ndarray:
    table = np.full(256, default, np.uint8)
    for characters, value in entries:
        table[list(characters.encode("latin-1"))] = value
    return table


_NON_ASCII = "".join(map(chr, range(128, 256)))
_BYTE_TO_CLASS = _build_byte_table(
    _MARK,
    (string.whitespace, _SPACE),
    (string.digits, _DIGIT),
    (string.ascii_uppercase, _UPPER),
    (string.ascii_lowercase + _NON_ASCII, _LOWER),
)
# Bit flags: digit, uppercase, lowercase, non-hex letter, non-ASCII, whitespace and newline.
_BYTE_TO_FLAGS = _build_byte_table(
    0,
    (string.digits, 1),
    (string.ascii_uppercase, 2 | 8),
    ("ABCDEF", 2),
    (string.ascii_lowercase, 4 | 8),
    ("abcdef", 4),
    (_NON_ASCII, 16),
    (string.whitespace, 32),
    ("\n", 32 | 64),
)
_ALPHABETS, _GAPS = 32, 4


class Tokens(NamedTuple):
    """A tokenized batch, where text i has the tokens `offsets[i]:offsets[i + 1]`.

    Token positions are byte offsets into the concatenated texts.
    """

    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray
    features: list[Feature]


def tokenize(texts: pa.Array) -> Tokens:
    """Tokenize non-null texts. A token's features do not depend on other texts in the batch."""
    data, text_offsets = flatten_bytes(texts)
    classes = _BYTE_TO_CLASS.take(data)
    is_start = np.ones(len(data) + 1, bool)
    is_start[1:-1] = (classes[1:] == _MARK) | (classes[:-1] <= _MARK)
    is_start[:-1] &= classes != _SPACE
    is_start[text_offsets] = True
    starts = np.flatnonzero(is_start[:-1])

    # A segment is a token with its trailing whitespace, or the leading whitespace of a text.
    segments = split_bytes(data, starts).dictionary_encode()
    is_token = classes[starts] != _SPACE
    starts = starts[is_token]
    segment_ids = segments.indices.to_numpy()[is_token].astype(np.intp)
    offsets = np.searchsorted(starts, text_offsets)
    attributes = [
        values.take(segment_ids)
        for values in _extract_token_attributes(segments.dictionary)
    ]
    return Tokens(starts, attributes[0], offsets, _build_features(offsets, *attributes))


def _bucketize(values: np.ndarray, bin_edges: tuple[int, ...]) -> Feature:
    """Map each count to its bucket index: the number of `bin_edges` at or below it."""
    table = np.searchsorted(
        bin_edges, np.arange(bin_edges[-1] + 1), side="right"
    ).astype(np.int16)
    return Feature(table.take(values, mode="clip"), len(bin_edges) + 1)


def _cross_features(first: Feature, second: Feature) -> Feature:
    return Feature(
        first.values * np.int16(second.size) + second.values, first.size * second.size
    )


def _extract_token_attributes(segments: pa.Array) -> tuple[np.ndarray, ...]:
    """Return the token attributes of each segment.

    These are its length, character class transition count, charset flags, vocabulary ID and
    trailing whitespace flags.
    """
    data, offsets = flatten_bytes(segments)
    classes = _BYTE_TO_CLASS.take(data)
    starts = offsets[:-1]
    is_transition = (classes != np.roll(classes, 1)) & (classes != _SPACE)
    is_transition[starts] = False
    flags = np.bitwise_or.reduceat(_BYTE_TO_FLAGS.take(data), starts).astype(np.int16)
    tokens = pc.ascii_rtrim_whitespace(segments.cast(pa.large_string()))
    vocab_indices = pc.index_in(
        pc.ascii_lower(tokens), pa.array(_VOCABULARY, pa.large_string())
    )
    return (
        pc.binary_length(tokens).to_numpy().astype(np.int32),
        np.add.reduceat(is_transition, starts, dtype=np.int32),
        flags % _ALPHABETS,
        (vocab_indices.fill_null(-1).to_numpy() + 1).astype(np.int16),
        flags // _ALPHABETS,
    )


def _build_features(
    offsets: np.ndarray,
    lengths: np.ndarray,
    transition_counts: np.ndarray,
    charset_flags: np.ndarray,
    word_ids: np.ndarray,
    whitespace_flags: np.ndarray,
) -> list[Feature]:
    text_starts = offsets[:-1][np.diff(offsets) > 0]
    token_counts = np.diff(np.unique(offsets))

    def shift_feature(feature: Feature, distance: int) -> Feature:
        """Return the feature `distance` tokens ahead, with a padding value outside the text."""
        values = np.roll(feature.values, -distance)
        for step in range(abs(distance)):
            pad_indices = text_starts + (
                step if distance < 0 else token_counts - 1 - step
            )
            values[pad_indices[token_counts > step]] = feature.size
        return Feature(values, feature.size + 1)

    def bucketize_density(flags: np.ndarray) -> Feature:
        density = _bucketize(
            100 * np.add.reduceat(flags, text_starts, dtype=np.int64) // token_counts,
            _PERCENT_BINS,
        )
        return Feature(np.repeat(density.values, token_counts), density.size)

    def is_word_in(target_ids: list[int]) -> np.ndarray:
        return np.isin(np.arange(len(_VOCABULARY) + 1), target_ids).take(word_ids)

    # Keys often span several adjacent tokens, so the whole run is more informative than its parts.
    in_run = (charset_flags > 0) | is_word_in(_JOINER_IDS)
    is_run_start = ~(in_run & np.roll(in_run & (whitespace_flags == 0), 1))
    is_run_start[text_starts] = True
    run_starts = np.flatnonzero(is_run_start)
    run_ids = np.cumsum(is_run_start) - 1
    run_shape = _cross_features(
        _bucketize(np.add.reduceat(lengths, run_starts), _LENGTH_BINS),
        _bucketize(np.add.reduceat(transition_counts, run_starts), _SWITCH_BINS),
    )
    run_shape = _cross_features(
        Feature(run_shape.values.take(run_ids), run_shape.size),
        Feature(is_run_start, 2),
    )

    charset = Feature(charset_flags, _ALPHABETS)
    transitions = _bucketize(transition_counts, _SWITCH_BINS)
    shape = _cross_features(charset, _bucketize(lengths, _LENGTH_BINS))
    word = Feature(word_ids, len(_VOCABULARY) + 1)
    word_with_spacing = _cross_features(word, Feature(whitespace_flags, _GAPS))
    text_profile = _cross_features(
        bucketize_density(is_word_in(_ASSIGNMENT_OPERATOR_IDS)),
        bucketize_density(charset_flags & 1),
    )
    return [
        shape,
        _cross_features(charset, transitions),
        run_shape,
        word_with_spacing,
        text_profile,
        *(shift_feature(shape, distance) for distance in (-1, 1)),
        *(shift_feature(word_with_spacing, distance) for distance in (-1, 1)),
        *(shift_feature(word, distance) for distance in (-4, -3, -2)),
    ]
