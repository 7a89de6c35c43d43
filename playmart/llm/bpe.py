"""Byte-level BPE with a longest-match backtracking encoder and an offset-table decoder.

A token sequence is the BPE encoding of its text if and only if each adjacent pair is the encoding
of its own text (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023), so merges do
not need to be replayed. The encoder takes the longest token at each position, checks it against
the previous token, and tries shorter tokens or backtracks on failure. Dead-end positions are
never revisited, so encoding time is linear in the text length.

Encoding and decoding both map over Arrow batches without a shuffle. The encoder deduplicates the
words in a batch first, so Python processes each distinct word only once.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers.pre_tokenizers import ByteLevel

from playmart.llm.arrays import (
    split_bytes,
    flatten_bytes,
    lengths_to_offsets,
    batch_slices,
    text_batch_slices,
)
from playmart.llm.columns import restore, stash_columns, get_stashed_name

# Byte-level pre-tokenization pattern. Tokens never cross a pre-token boundary.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Second-to-last bytes of the multibyte UTF-8 whitespace characters.
_MULTIBYTE_SPACE_BYTES = (0xC2, 0x9A, 0x80, 0x81)

_CACHE_ENTRIES = 400_000
_NO_MERGE_RANK = 1 << 62


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE model.

    `tokens` holds the bytes of each id, `merges` the (left, right, merged) ids in rank order,
    and `special` the ids of special tokens, which are never split or merged.
    """

    tokens: tuple[bytes, ...]
    merges: tuple[tuple[int, int, int], ...]
    special: dict[str, int]

    @classmethod
    def load(
        cls, name: str = "byte_bpe_50k.json", folder: str | None = None
    ) -> Vocabulary:
        """Load a `tokenizers` JSON file from `folder`, which defaults to `$TOKENIZER_DIR`."""
        path = os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        if not _is_plain_byte_level(config):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")

        ids = config["model"]["vocab"]
        char_to_byte = _build_unicode_to_byte_map()
        special = {token["content"]: token["id"] for token in config["added_tokens"]}
        id_to_bytes = {token_id: text.encode() for text, token_id in special.items()}
        for text, token_id in ids.items():
            id_to_bytes.setdefault(
                token_id, bytes(char_to_byte.get(char, 0) for char in text)
            )
        pairs = (
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        )
        return cls(
            tokens=tuple(
                id_to_bytes.get(token_id, b"")
                for token_id in range(max(id_to_bytes) + 1)
            ),
            merges=tuple(
                (ids[left], ids[right], ids[left + right]) for left, right in pairs
            ),
            special=special,
        )


def encode_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    *,
    packed: bool = False,
    decoded: bool = False,
) -> DataFrame:
    """Tokenize each row's full `text`, adding the `token_ids` and `n_tokens` columns.

    Special tokens in the text are recognized, but none are inserted. With `packed`, the ids are
    a binary value of little-endian 32-bit integers, the layout data loaders memory-map, instead
    of an array. With `decoded`, a `decoded` column holds the same result as calling `decode` on
    the ids, which avoids a second Python worker per task.

    Returns one row per input row, regardless of the other columns. Null or empty text has no
    tokens. Invalid UTF-8 is replaced with U+FFFD, including in the returned `text`.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _Encoder(vocabulary)
        decoder = _Decoder(vocabulary)
        for batch in batches:
            for chunk in text_batch_slices(batch[text_col]):
                ids = encoder.encode(batch[text_col][chunk].fill_null(""))
                added_cols = {
                    "n_tokens": ids.value_lengths().cast(pa.int64()),
                    "token_ids": ids,
                }
                if packed:
                    data = ids.values.to_numpy().astype("<u4").view(np.uint8)
                    starts = 4 * ids.offsets.to_numpy()[:-1].astype(np.int64)
                    added_cols["token_ids"] = split_bytes(data, starts).cast(
                        pa.binary()
                    )
                if decoded:
                    added_cols["spelled"] = decoder.spell(ids)
                names = [*batch.schema.names, *added_cols]
                yield pa.record_batch(
                    [*batch[chunk].columns, *added_cols.values()], names=names
                )

    text_col = get_stashed_name(documents, "text")
    df = stash_columns(documents).withColumn(text_col, F.make_valid_utf8(text_col))
    added_ddl = f"n_tokens long, token_ids {'binary' if packed else 'array<int>'}"
    added_fields = StructType.fromDDL(added_ddl + ", spelled binary" * decoded).fields
    df = df.mapInArrow(encode_batches, StructType([*df.schema.fields, *added_fields]))
    decoded_cols = {"decoded": _decode_utf8(F.col("spelled"))} if decoded else {}
    return restore(df, documents, "token_ids", "n_tokens", **decoded_cols)


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to text, including special tokens.

    A null array decodes to an empty string. Null and unknown ids are skipped, and invalid UTF-8
    is replaced with U+FFFD.
    """
    decoder = _Decoder(vocabulary)

    @F.arrow_udf("binary")
    def decode_to_bytes(id_lists: pa.Array) -> pa.Array:
        chunks = batch_slices(id_lists.value_lengths(), 1 << 20)
        return pa.concat_arrays([decoder.spell(id_lists[chunk]) for chunk in chunks])

    return _decode_utf8(decode_to_bytes(ids))


def _decode_utf8(raw_bytes: Column) -> Column:
    return F.make_valid_utf8(raw_bytes.cast("string"))


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        model.get("type") == "BPE"
        and not any(model.get(option) for option in model_options)
        and not config.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            token["single_word"] or token["lstrip"] or token["rstrip"]
            for token in config["added_tokens"]
        )
        and not any(
            regex.search(r"\s", token["content"]) for token in config["added_tokens"]
        )
    )


def _build_unicode_to_byte_map() -> dict[str, int]:
    """Map the characters used in vocabulary files to byte values.

    Visible Latin-1 bytes are stored as themselves, and the rest as code points from U+0100 up.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    remapped = sorted(set(range(256)) - set(visible))
    return {chr(byte): byte for byte in visible} | {
        chr(256 + index): byte for index, byte in enumerate(remapped)
    }


class _Decoder:
    """Decodes token ids using a buffer of concatenated token bytes and an offset table."""

    def __init__(self, vocabulary: Vocabulary):
        self._spellings = np.frombuffer(b"".join(vocabulary.tokens), np.uint8)
        self._offsets = lengths_to_offsets(
            np.array([len(token) for token in vocabulary.tokens])
        )

    def spell(self, id_lists: pa.Array) -> pa.Array:
        # Null and unknown ids map to the empty entry at the end of the lookup table.
        table = split_bytes(self._spellings, self._offsets)
        unk_id = len(self._offsets) - 1
        ids = id_lists.flatten().fill_null(unk_id).to_numpy()
        data, offsets = flatten_bytes(
            table.take(np.where((ids >= 0) & (ids < unk_id), ids, unk_id))
        )
        row_starts = lengths_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        )[:-1]
        return split_bytes(data, offsets[row_starts]).cast(pa.binary())


class _Encoder:
    """Per-task BPE encoder. Stores bytes as Latin-1 strings for the Aho-Corasick automaton."""

    def __init__(self, vocabulary: Vocabulary):
        self._lengths = [len(token) for token in vocabulary.tokens]
        self._rank_of_pair = {
            (left, right): rank
            for rank, (left, right, _) in enumerate(vocabulary.merges)
        }
        self._origins = [(-1, token, token) for token in range(len(vocabulary.tokens))]
        self._compatible: dict[int, bool] = {}
        self._known_pieces: dict[str, bytes] = {}

        # A token can only appear in an encoding if it is the encoding of its own text.
        special_ids = set(vocabulary.special.values())
        usable = {
            token for token, length in enumerate(self._lengths) if length == 1
        } - special_ids
        if len(usable) != 256:
            raise ValueError("the vocabulary must have one token for each byte")
        for rank, (left, right, merged) in enumerate(vocabulary.merges):
            if {left, right} <= usable and self._stay_apart(left, right, rank):
                self._origins[merged] = (rank, left, right)
                usable.add(merged)

        vocab = {vocabulary.tokens[token].decode("latin-1"): token for token in usable}
        self._automaton = ahocorasick.Automaton()
        self._next_shorter = [-1] * len(vocabulary.tokens)
        for text, token in vocab.items():
            self._automaton.add_word(text, (len(text) - 1, token))
            prefixes = (text[:length] for length in range(len(text) - 1, 0, -1))
            self._next_shorter[token] = next(
                (vocab[p] for p in prefixes if p in vocab), -1
            )
        self._automaton.make_automaton()

        self._special = {
            text: array("i", [n]).tobytes() for text, n in vocabulary.special.items()
        }
        longest_first = sorted(vocabulary.special, key=len, reverse=True)
        self._special_pattern = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first))})"
        )
        self._piece_pattern = regex.compile(_PRETOKENIZE_PATTERN)

    def encode(self, texts: pa.Array) -> pa.Array:
        for cache in (self._known_pieces, self._compatible):
            if len(cache) > _CACHE_ENTRIES:
                cache.clear()
        data, text_offsets = flatten_bytes(texts)
        starts = _find_word_starts(data, text_offsets)
        words = split_bytes(data, starts).dictionary_encode()
        distinct = words.dictionary.cast(pa.large_string())
        has_special = any(
            pc.any(pc.match_substring(distinct, s)).as_py() for s in self._special
        )
        encode_word = self._with_special if has_special else self._ordinary
        packed = [encode_word(word) for word in distinct.to_numpy(zero_copy_only=False)]
        ids, word_offsets = flatten_bytes(
            pa.array(packed, pa.large_binary()).take(words.indices)
        )
        offsets = word_offsets[np.searchsorted(starts, text_offsets)] // 4
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids.view(np.int32))

    def _with_special(self, text: str) -> bytes:
        parts = self._special_pattern.split(text)
        return b"".join(
            [self._special.get(part) or self._ordinary(part) for part in parts]
        )

    def _ordinary(self, text: str) -> bytes:
        cache = self._known_pieces
        if text[:1] == " " and text[1:].isalpha():
            return cache.get(text) or self._learn(text)
        return b"".join(
            [cache.get(piece) or self._learn(piece) for piece in self._pieces_of(text)]
        )

    def _pieces_of(self, text: str) -> list[str]:
        if text.isascii() or text.lstrip().isprintable():
            return self._piece_pattern.findall(text)
        # Fall back to `tokenizers`: whether a recently assigned character counts as a letter
        # depends on the Unicode version.
        pieces = ByteLevel(add_prefix_space=False).pre_tokenize_str(text)
        return [text[start:end] for _, (start, end) in pieces]

    def _learn(self, piece: str) -> bytes:
        packed = array("i", self._backtrack(piece.encode().decode("latin-1"))).tobytes()
        self._known_pieces[piece] = packed
        return packed

    def _backtrack(self, piece: str) -> list[int]:
        lengths = self._lengths
        next_shorter = self._next_shorter
        cache = self._compatible
        size, vocab_size = len(piece), len(lengths)
        # Matches are ordered by end position, so the last match for each start is the longest.
        longest_match = [-1] * (size + 1)
        for last_pos, (offset, token) in self._automaton.iter(piece):
            longest_match[last_pos - offset] = token

        tokens: list[int] = []
        dead_end = bytearray(size + 1)
        pos, token = 0, longest_match[0]
        while pos < size:
            end = pos + lengths[token]
            is_valid = not dead_end[end]
            if is_valid and tokens:
                pair_key = tokens[-1] * vocab_size + token
                is_valid = cache.get(pair_key)
                if is_valid is None:
                    is_valid = cache[pair_key] = self._stay_apart(
                        tokens[-1], token, _NO_MERGE_RANK
                    )
            if is_valid:
                tokens.append(token)
                pos, token = end, longest_match[end]
            elif next_shorter[token] >= 0:
                token = next_shorter[token]
            else:
                dead_end[pos] = True
                token = tokens.pop()
                pos -= lengths[token]
        return tokens

    def _stay_apart(self, left: int, right: int, rank_limit: int) -> bool:
        """Check whether BPE would produce both tokens without merging across their boundary.

        Undoes the tokens' merges in reverse rank order. At each step, the two tokens at the
        boundary must not form a merge that would have been applied first. The leftmost merge
        wins ties.
        """
        merge_ranks = self._rank_of_pair
        origins = self._origins
        while merge_ranks.get((left, right), _NO_MERGE_RANK) >= rank_limit:
            left_rank, _, left_suffix = origins[left]
            right_rank, right_prefix, _ = origins[right]
            if left_rank > right_rank:
                rank_limit, left = left_rank, left_suffix
            elif right_rank >= 0:
                rank_limit, right = right_rank + 1, right_prefix
            else:
                return True
        return False


def _find_word_starts(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Find guaranteed pre-token boundaries: text starts and whitespace after non-whitespace."""
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    is_start = np.zeros(len(data) + 1, bool)
    is_start[1:-1] = is_space[1:] & ~is_space[:-1]
    after_multibyte = np.flatnonzero(is_start[2:-1] & (data[1:-1] >= 0x80)) + 2
    is_start[
        after_multibyte[np.isin(data[after_multibyte - 2], _MULTIBYTE_SPACE_BYTES)]
    ] = False
    is_start[text_offsets] = True
    return np.flatnonzero(is_start[:-1])
