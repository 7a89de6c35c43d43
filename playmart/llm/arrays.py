"""Vectorized text processing utilities built on flat NumPy arrays."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words of a text batch: text i has `codes[offsets[i]:offsets[i + 1]]`."""

    codes: np.ndarray
    offsets: np.ndarray
    hash_of_code: np.ndarray


def hash_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace, lowercase A-Z, and hash each distinct word to 64 bits."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten()
    encoded = words.dictionary_encode()
    is_word = pc.binary_length(words).to_numpy() > 0
    distinct = encoded.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return TokenizedTexts(
        codes=encoded.indices.to_numpy()[is_word],
        offsets=lengths_to_offsets(is_word)[word_lists.offsets.to_numpy()],
        hash_of_code=np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
        ),
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit values that mixes every input bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def sorted_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return unsigned 64-bit hashes in ascending order, along with their original indices.

    Sorting values is several times faster than `argsort`, so each hash's low bits are replaced
    with its index. A second pass orders the few hashes that differ only in those bits.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    order = hashes & ~index_mask
    order |= np.arange(len(hashes), dtype=np.uint64)
    order.sort()
    order &= index_mask
    order = order.view(np.int64)
    sorted_values = hashes[order]
    if (sorted_values[1:] < sorted_values[:-1]).any():
        order = order[np.argsort(sorted_values, kind="stable")]
        sorted_values.sort(kind="stable")
    return sorted_values, order


def factorize_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct unsigned 64-bit hashes and each input's index into them."""
    sorted_values, order = sorted_hashes(hashes)
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    codes = np.empty(len(hashes), np.int64)
    codes[order] = np.cumsum(is_first) - 1
    return sorted_values.compress(is_first), codes


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, end)` into one array."""
    offsets = lengths_to_offsets(ends - starts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)


def run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal `keys`, followed by the end of the last run."""
    is_boundary = np.zeros(len(keys[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for key in keys:
        is_boundary[1:-1] |= key[1:] != key[:-1]
    return np.flatnonzero(is_boundary)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of `texts`, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_bytes(data: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Split `data` at `starts` into an Arrow binary array without copying the bytes."""
    offsets = np.append(starts, len(data)).astype(np.int64)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)


def batch_slices(sizes: pa.Array, limit: int) -> Iterator[slice]:
    """Slice rows into batches whose `sizes` sum to about `limit`, to bound task memory.

    Rows are never split, so a batch can exceed the limit by its last row.
    """
    starts = lengths_to_offsets(sizes.fill_null(0).to_numpy())[:-1]
    bounds = run_bounds(starts // limit).tolist()
    return (slice(start, end) for start, end in zip(bounds, bounds[1:]))


def text_batch_slices(texts: pa.Array, max_bytes: int = 2 << 20) -> Iterator[slice]:
    return batch_slices(pc.binary_length(texts), max_bytes)


def pack(values: np.ndarray) -> bytes:
    """Compress non-negative integers, using byte planes to store similar bytes together."""
    width = max((int(values.max(initial=0)).bit_length() + 7) // 8, 1)
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8).T[:width].copy()
    # Byte planes compress through entropy coding; searching for short matches only costs time.
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_FAST, min_match=7, hash_log=6, window_log=17
    )
    stream = zstandard.ZstdCompressor(compression_params=params).compressobj(
        planes.size
    )
    chunks = [bytes([width])]
    for plane in planes:
        chunks += stream.compress(plane), stream.flush(
            zstandard.COMPRESSOBJ_FLUSH_BLOCK
        )
    return b"".join([*chunks, stream.flush()])


def unpack(packed: bytes) -> np.ndarray:
    """Decompress the output of `pack` into signed 64-bit integers with the original bits."""
    width = packed[0]
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        width, -1
    )
    values = np.zeros((planes.shape[1], 1 << (width - 1).bit_length()), np.uint8)
    for byte_index, plane in enumerate(planes):
        values[:, byte_index] = plane
    return values.view(f"<u{values.shape[1]}").ravel().astype(np.int64)
