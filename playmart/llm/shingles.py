"""Word shingle sets and compact sketches for estimating their similarity.

A text's shingle set contains the 64-bit hashes of its distinct `width`-word n-grams, after ASCII
lowercasing. A text with fewer than `width` words has one shingle, or none if it has no words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from playmart.llm.arrays import (
    hash_words,
    lengths_to_offsets,
    splitmix64,
    text_batch_slices,
)
from playmart.llm.columns import sanitize_text

NUM_MINHASHES = 128

_PARITY_BITS = 2048
_PARITY_BYTES = _PARITY_BITS // 8
_HASH_BATCH_SIZE = 2048
# MinHash match tolerance in standard deviations: about one false negative per million similar pairs.
_MAX_STD_DEVS = 5


def are_similar(
    text: Column | str, other_text: Column | str, width: int, threshold_pct: int
) -> Column:
    """Check whether two texts' shingle sets have exact Jaccard similarity >= `threshold_pct`."""

    @F.arrow_udf("boolean")
    def meets_threshold(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        results = []
        for left, right in zip(
            _iter_shingle_sets(left_texts, width),
            _iter_shingle_sets(right_texts, width),
        ):
            n_common = len(np.intersect1d(left, right, assume_unique=True))
            results.append(
                100 * n_common
                >= threshold_pct * (len(left) + len(right) - n_common)
                > 0
            )
        return pa.array(results, pa.bool_())

    return meets_threshold(sanitize_text(text), sanitize_text(other_text))


def shingle_summary(text: Column | str, width: int, seed: int) -> Column:
    """Return a struct column summarizing a text's shingle set.

    The fields are `n_shingles`, a 128-bit `fingerprint` of the full set, the MinHash signature in
    `tokens`, and a `sketch` for `filter_candidate_pairs`. Two signatures match at each position
    with probability equal to the Jaccard similarity of their sets.
    """
    multipliers = (
        np.random.default_rng(seed).integers(
            2**32, size=(NUM_MINHASHES, 1), dtype=np.uint32
        )
        | 1
    )

    @F.arrow_udf(
        "struct<n_shingles: long, fingerprint: binary, tokens: binary, sketch: binary>"
    )
    def summarize(texts: pa.Array) -> pa.Array:
        rows = []
        for shingles in _iter_shingle_sets(texts, width):
            signature = _minwise_tokens(shingles, multipliers)
            fingerprint = np.array([shingles.sum(), splitmix64(shingles).sum()])
            bucket_counts = np.bincount(
                (shingles % _PARITY_BITS).view(np.int64), minlength=_PARITY_BITS
            )
            sketch = (
                np.packbits(bucket_counts & 1).tobytes()
                + signature.astype(np.uint8).tobytes()
            )
            rows.append(
                (len(shingles), fingerprint.tobytes(), signature.tobytes(), sketch)
            )
        names = ["n_shingles", "fingerprint", "tokens", "sketch"]
        return pa.StructArray.from_arrays(
            [pa.array(column) for column in zip(*rows)], names
        )

    return summarize.asNondeterministic()(sanitize_text(text))


def minwise_token(signature: Column | str, index: Column) -> Column:
    return F.substr(signature, (2 * index + 1).cast("int"), F.lit(2))


def filter_candidate_pairs(
    sketches: np.ndarray,
    sizes: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    threshold_pct: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row pairs whose similarity may reach `threshold_pct`, with their distances.

    The Hamming distance between two parity bitmaps is a lower bound on the size of their sets'
    symmetric difference (Mitzenmacher, Pagh and Pham, "Odd Sketches", 2014). That filter has no
    false negatives and is nearly exact up to about a thousand shingles. Pairs of longer texts are
    pruned by their MinHash match count.
    """
    sketches = sketches.reshape(-1, _PARITY_BYTES + NUM_MINHASHES)
    parity = sketches[:, :_PARITY_BYTES].view(np.uint64)
    signatures = sketches[:, _PARITY_BYTES:]

    def is_within_bound(differences: np.ndarray) -> np.ndarray:
        return (100 + threshold_pct) * differences <= (100 - threshold_pct) * (
            sizes[left] + sizes[right]
        )

    keep = is_within_bound(np.abs(sizes[left] - sizes[right]))
    left, right = left[keep], right[keep]
    hamming_distances = np.bitwise_count(parity[left] ^ parity[right]).sum(
        axis=1, dtype=np.int64
    )
    keep = is_within_bound(hamming_distances)
    left, right, hamming_distances = left[keep], right[keep], hamming_distances[keep]

    threshold = threshold_pct / 100
    min_matches = (
        NUM_MINHASHES * threshold
        - _MAX_STD_DEVS * (NUM_MINHASHES * threshold * (1 - threshold)) ** 0.5
    )
    keep = (
        np.count_nonzero(signatures[left] == signatures[right], axis=1) >= min_matches
    )
    left, right = left[keep], right[keep]
    return left, right, hamming_distances[keep] / (sizes[left] + sizes[right])


def _iter_shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    for batch_slice in text_batch_slices(texts):
        word_ids, offsets, word_hashes = hash_words(texts[batch_slice])
        lengths = np.diff(offsets)
        # Zero-pad each text so that shingles do not cross text boundaries.
        padded = np.insert(word_hashes[word_ids], np.repeat(offsets[1:], width), 0)
        shingles = np.zeros(len(padded) - width, np.uint64)
        for step in range(width):
            shingles = splitmix64(shingles + padded[step : step + len(shingles)])
        counts = np.maximum(lengths - width + 1, lengths > 0)
        for start, count in zip(
            lengths_to_offsets(lengths + width).tolist(), counts.tolist()
        ):
            sorted_hashes = np.sort(shingles[start : start + count])
            yield np.concatenate(
                [
                    sorted_hashes[:1],
                    sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
                ]
            )


def _minwise_tokens(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    keys = (shingles >> 32).astype(np.uint32)
    min_hashes = np.full(NUM_MINHASHES, 2**32 - 1, np.uint32)
    for start in range(0, len(keys), _HASH_BATCH_SIZE):
        np.minimum(
            min_hashes,
            (multipliers * keys[start : start + _HASH_BATCH_SIZE]).min(axis=1),
            out=min_hashes,
        )
    # Keep the low bits, which distinguish shingles; the high bits of a minimum are mostly zero.
    return min_hashes.astype(np.uint16)
