"""Score texts with a probabilistic suffix tree (Ron, Singer and Tishby, 1996).

The tree grows with the corpus, so it is never held in a single process. Texts are tokenized once
into packed blocks. Each block fetches its part of the tree in a few request/reply exchanges: it
sends its distinct keys and partial sums to shards partitioned by key hash, and receives corpus-wide
aggregates. A block sends each key at most once, so frequent words cause no skew. No shuffle has a
row per token.

The answers from the first and largest exchange are stored in the blocks, in text order. Later
exchanges cover only frequent contexts and are replayed from that state.

Throughout this module, a cell is an n-gram: a (context, next token) pair.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Generator, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.arrays import (
    factorize_hashes,
    hash_words,
    lengths_to_offsets,
    pack,
    run_bounds,
    splitmix64,
    sorted_hashes,
    text_batch_slices,
    unpack,
)
from playmart.llm.columns import sanitize_text
from playmart.scratch import materialize, release
from playmart.session import settings, shuffle_partitions

# End-of-text token. As the first token of a context, it marks the start of the text.
_END_TOKEN = np.uint64(1)
_ROOT_CONTEXT = np.uint64(0)
_ALL_KEYS = range(2**64)

_BLOCK_BYTES = 6 << 20
# The Parquet writer would otherwise buffer at least 100 rows, regardless of their size.
_BLOCK_WRITE_CONF = {"spark.sql.files.maxRecordsPerFile": "4"}
_TOKENS_PER_SHARD = 1 << 20
# Task startup can cost more than processing a shard. A task loads only one shard at a time.
_SHARDS_PER_TASK = 4
# Counting several depths at once saves exchanges, but also sends cells whose context proves rare.
_DEPTHS_PER_EXCHANGE = 3
# The first exchange is by far the largest. Only one pass of its requests is on disk at a time.
_FIRST_EXCHANGE_PASSES = 2


@dataclass(frozen=True)
class SuffixTreeOptions:
    """Tree growth and smoothing parameters.

    A context of up to `max_depth` tokens is a candidate if it precedes at least `min_count`
    training tokens, regardless of corpus size. It is retained, with its suffixes, if its count
    times the Kullback-Leibler divergence from its parent's distribution exceeds `min_gain` nats
    per distinct next token.

    Each state subtracts `discount` from every count and assigns that mass to its parent's
    distribution (absolute discounting). The root adds `pseudo_count` to each known token and to a
    single out-of-vocabulary token (additive smoothing).
    """

    max_depth: int = 4
    min_count: int = 8
    min_gain: float = 3.0
    discount: float = 0.9
    pseudo_count: float = 0.1


def score_texts(
    documents: DataFrame,
    is_training: Column,
    options: SuffixTreeOptions = SuffixTreeOptions(),
) -> DataFrame:
    """Train a tree on the (`doc_id`, `text`) rows where `is_training` is true, and score all rows.

    Text is split on ASCII whitespace, A-Z is lowercased, and an end token is appended. Tokens are
    identified by 64-bit hashes. Each is predicted from the longest retained context before it.

    Returns one row per input row: `doc_id`, `is_training`, `n_tokens`, `n_known` (tokens seen in
    training), `n_in_context` (tokens predicted by a state other than the root), `train_tokens`
    (corpus total), and the text's log10 probability under the root alone (`base_score`) and under
    the full tree (`score`).

    Null text is treated as empty and has only the end token. Rows with a null `is_training` are
    excluded from training. Duplicate rows are each trained on and scored, ids may be null, and
    other columns are ignored. If there are no training tokens, every probability is 1.
    """
    blocks = _tokenize(documents, is_training)
    n_tokens, n_training = (
        n or 0 for n in blocks.agg(F.sum("size"), F.sum("n_training")).first()
    )
    n_shards = max(
        shuffle_partitions(blocks.sparkSession), math.ceil(n_tokens / _TOKENS_PER_SHARD)
    )
    blocks = _count_first_cells(blocks, options, n_shards)
    answer_fns = [_answer_counts] * len(_depth_groups(options)[1:]) + [
        _answer_divergence
    ] * 2
    replies: list[DataFrame] = []

    def replay(block: _Block, received: list[np.ndarray]) -> _Request | dict:
        """Replay a block's steps, which is cheaper than persisting its state after each one."""
        steps = _learn_and_score(block, n_training, options)
        step = next(steps)
        for reply in received:
            step = steps.send(reply)
        return step()

    for answer_fn in answer_fns:
        replies.append(_exchange(blocks, replies, replay, answer_fn, n_shards))

    def score_block(block: pa.Table, received: list[np.ndarray]) -> pa.Table:
        scores = replay(_Block.read(block), received)
        return pa.table({"doc_id": block["doc_ids"][0].values, **scores})

    schema = (
        f"doc_id {documents.select('doc_id').dtypes[0][1]}, is_training boolean, n_tokens long,"
        " n_known long, n_in_context long, train_tokens long, base_score double, score double"
    )
    return _map_with_replies(blocks, replies, score_block, schema)


class _Block(NamedTuple):
    """Complete texts, dictionary-encoded as `codes` into `symbols` (distinct token hashes).

    The first exchange populates `answers`: one per symbol, followed at each depth by one per
    position with a candidate context.
    """

    symbols: np.ndarray
    codes: np.ndarray
    lengths: np.ndarray
    trains: np.ndarray
    answers: np.ndarray = np.empty(0, np.int64)

    @classmethod
    def of_texts(cls, texts: pa.Array, trains: np.ndarray) -> _Block:
        codes, offsets, hashes = hash_words(texts)
        terminated = np.insert(codes + 1, offsets[1:], 0)
        symbols = np.append(_END_TOKEN, hashes)
        # Give frequent symbols small codes, and break ties by hash to keep the deltas small.
        order = np.argsort(symbols)
        order = order[
            np.argsort(-np.bincount(terminated, None, len(order))[order], kind="stable")
        ]
        code_map = np.empty(len(order), np.int32)
        code_map[order] = np.arange(len(order))
        return cls(symbols[order], code_map[terminated], np.diff(offsets) + 1, trains)

    @classmethod
    def read(cls, row: pa.Table) -> _Block:
        block = cls(*(unpack(row[name][0].as_py()) for name in cls._fields))
        symbols = block.symbols.view(np.uint64).cumsum()
        return block._replace(symbols=symbols, trains=block.trains.astype(bool))

    def packed(self) -> dict[str, bytes]:
        delta_encoded = self._replace(
            symbols=np.diff(self.symbols, prepend=np.uint64(0))
        )
        return {name: pack(values) for name, values in delta_encoded._asdict().items()}

    @property
    def starts(self) -> np.ndarray:
        return lengths_to_offsets(self.lengths)[:-1]

    @property
    def is_training_token(self) -> np.ndarray:
        return np.repeat(self.trains, self.lengths)


class _Level(NamedTuple):
    """The token positions (`places`) in a block that follow a candidate context of a given depth.

    A context shares its key with the cell at the previous position and depth, which covers the
    same tokens. Each cell seen in training is owned by exactly one position in the corpus, flagged
    in `represents`.
    """

    places: np.ndarray
    contexts: np.ndarray
    represents: np.ndarray


class _Request(NamedTuple):
    """A block's distinct `keys` in ascending order, with their partial sums.

    `gains` has entries only for keys with an odd count.
    """

    keys: np.ndarray
    counts: np.ndarray
    gains: np.ndarray | None = None


def _tokenize(documents: DataFrame, is_training: Column) -> DataFrame:
    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in text_batch_slices(batch["text"], _BLOCK_BYTES):
                ids, texts, training_flags = batch[row_slice].columns
                block = _Block.of_texts(
                    texts, training_flags.to_numpy(zero_copy_only=False)
                )
                yield pa.record_batch(
                    {
                        "doc_ids": pa.ListArray.from_arrays(
                            [0, len(ids)], pa.concat_arrays([ids])
                        ),
                        "size": [len(block.codes)],
                        "n_training": [int(block.lengths[block.trains].sum())],
                        **{name: [packed] for name, packed in block.packed().items()},
                    }
                )

    input_df = documents.select(
        "doc_id",
        sanitize_text("text").alias("text"),
        F.coalesce(is_training, F.lit(False)).alias("fit"),
    )
    packed_ddl = ", ".join(f"{name} binary" for name in _Block._fields)
    schema = f"doc_ids array<{input_df.dtypes[0][1]}>, size long, n_training long, {packed_ddl}"
    return materialize(
        input_df.mapInArrow(build_blocks, schema).withColumn(
            "block", F.monotonically_increasing_id()
        )
    )


def _count_first_cells(
    blocks: DataFrame, options: SuffixTreeOptions, n_shards: int
) -> DataFrame:
    """Return blocks that include the first exchange's answers, and release the input `blocks`."""

    def run_pass(index: int) -> DataFrame:
        keys = range(
            2**64 * index // _FIRST_EXCHANGE_PASSES,
            2**64 * (index + 1) // _FIRST_EXCHANGE_PASSES,
        )
        return _exchange(
            blocks,
            [],
            lambda block, _: _build_first_request(block, options, keys),
            _answer_counts,
            math.ceil(n_shards / _FIRST_EXCHANGE_PASSES),
            keys,
        )

    def store_answers(row: pa.Table, received: list[np.ndarray]) -> pa.Table:
        block = _with_answers(_Block.read(row), np.concatenate(received), options)
        return row.drop_columns("answers").append_column(
            "answers", [[pack(block.answers)]]
        )

    replies = list(map(run_pass, range(_FIRST_EXCHANGE_PASSES)))
    with settings(blocks.sparkSession, _BLOCK_WRITE_CONF):
        counted = materialize(
            _map_with_replies(blocks, replies, store_answers, blocks.schema.toDDL())
        )
    release(blocks, *replies)
    return counted


def _map_with_replies(
    blocks: DataFrame, replies: list[DataFrame], map_fn: Callable, schema: str
) -> DataFrame:
    """Call `map_fn` with each block's row and, for each exchange, its answers in key order."""
    exchanges = range(len(replies))

    def map_block(block: pa.Table, received: pa.Table) -> pa.Table:
        received = received.sort_by("shard")
        answers = received["answers"]
        exchange = received["exchange"].to_numpy()
        return map_fn(
            block, [_unpack_all(answers.filter(exchange == n)) for n in exchanges]
        )

    tagged_replies = (replies[n].withColumn("exchange", F.lit(n)) for n in exchanges)
    received = reduce(DataFrame.union, tagged_replies)
    return (
        blocks.groupBy("block")
        .cogroup(received.groupBy("block"))
        .applyInArrow(map_block, schema)
    )


def _exchange(
    blocks: DataFrame,
    replies: list[DataFrame],
    request_fn: Callable,
    answer_fn: Callable,
    n_shards: int,
    key_range: range = _ALL_KEYS,
) -> DataFrame:
    """Run one exchange given the earlier `replies`, and return `answers` per (`shard`, `block`)."""
    shard_width = np.uint64((key_range[-1] - key_range[0]) // n_shards)

    def build_requests(block: pa.Table, received: list[np.ndarray]) -> pa.Table:
        keys, counts, gains = request_fn(_Block.read(block), received)
        shard_starts = np.arange(n_shards, dtype=np.uint64) * shard_width + np.uint64(
            key_range[0]
        )
        bounds = np.append(np.searchsorted(keys, shard_starts), len(keys))
        target_shards = np.flatnonzero(np.diff(bounds))
        parts = list(map(slice, bounds[target_shards], bounds[target_shards + 1]))
        packed = {
            "steps": [
                pack(np.diff(keys[part], prepend=keys[part][0])) for part in parts
            ],
            "counts": [pack(counts[part]) for part in parts],
            "gains": [None] * len(parts),
        }
        if gains is not None:
            by_shard = np.split(
                gains.view(np.uint64), lengths_to_offsets(counts & 1)[bounds[1:-1]]
            )
            packed["gains"] = [pack(by_shard[shard]) for shard in target_shards]
        return pa.table(
            {
                "shard": target_shards.astype(np.int32),
                "block": np.full(len(parts), block["block"][0].as_py()),
                "first_key": keys[bounds[target_shards]].view(np.int64),
                **{
                    name: pa.array(values, pa.binary())
                    for name, values in packed.items()
                },
            }
        )

    def build_initial_requests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                yield from build_requests(pa.table(batch.slice(i, 1)), []).to_batches()

    def answer_requests(requests: pa.Table) -> pa.Table:
        first_keys = requests["first_key"].to_numpy()
        deltas = requests["steps"].to_pylist()
        keys = [
            first + unpack(packed).cumsum() for first, packed in zip(first_keys, deltas)
        ]
        _, key_indices = factorize_hashes(np.concatenate(keys).view(np.uint64))
        parts = np.split(
            answer_fn(key_indices, requests), np.cumsum(list(map(len, keys)))[:-1]
        )
        packed = pa.array(map(pack, parts), pa.binary())
        return requests.select(["shard", "block"]).append_column("answers", packed)

    schema = "shard int, block long, first_key long, steps binary, counts binary, gains binary"
    blocks = blocks.select("block", *_Block._fields)
    if replies:
        requests = _map_with_replies(blocks, replies, build_requests, schema)
    else:
        requests = blocks.mapInArrow(build_initial_requests, schema)
    # Assign shards round-robin. Hash partitioning would leave many tasks idle and overload others.
    n_tasks = max(
        shuffle_partitions(blocks.sparkSession), math.ceil(n_shards / _SHARDS_PER_TASK)
    )
    by_shard = requests.repartitionById(min(n_tasks, n_shards), "shard").groupBy(
        "shard"
    )
    return materialize(
        by_shard.applyInArrow(answer_requests, "shard int, block long, answers binary")
    )


def _unpack_all(packed: pa.ChunkedArray) -> np.ndarray:
    return np.concatenate([np.empty(0, np.int64), *map(unpack, packed.to_pylist())])


def _sum_by_key(which: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum `counts` per distinct key, where `which` gives the key index of each count."""
    return np.bincount(which, counts).astype(np.int64)


def _answer_counts(which: np.ndarray, requests: pa.Table) -> np.ndarray:
    """Return twice each cell's total count, with the low bit set for the block that owns it."""
    counts = _sum_by_key(which, _unpack_all(requests["counts"]))
    answers = (2 * counts)[which]
    owners = np.empty(len(counts), np.intp)
    owners[which] = np.arange(len(which))
    answers[owners[counts > 0]] += 1
    return answers


def _answer_divergence(which: np.ndarray, requests: pa.Table) -> np.ndarray:
    """Return twice each context's distinct successor count, plus 1 if its net gain is positive."""
    counts = _unpack_all(requests["counts"])
    gains = _unpack_all(requests["gains"]).view(np.float64)
    n_successors = _sum_by_key(which, counts >> 1)
    gains = np.bincount(which.compress(counts & 1), gains, len(n_successors))
    return (2 * n_successors + (gains > 0))[which]


def _depth_groups(options: SuffixTreeOptions) -> list[range]:
    depths = range(options.max_depth + 1)
    return [
        depths[i : i + _DEPTHS_PER_EXCHANGE] for i in depths[::_DEPTHS_PER_EXCHANGE]
    ]


def _split_like(values: np.ndarray, parts: list[np.ndarray]) -> list[np.ndarray]:
    return np.split(values, np.cumsum(list(map(len, parts)), dtype=np.intp))[:-1]


def _scatter(values: np.ndarray, positions: np.ndarray, size: int) -> np.ndarray:
    """Return an array of length `size` with `values` at `positions` and zeros elsewhere."""
    dense = np.zeros(size, values.dtype)
    dense[positions] = values
    return dense


def _build_count_request(
    cells: list[np.ndarray], train_counts: list[np.ndarray]
) -> _Request:
    keys, key_indices = factorize_hashes(np.concatenate(cells))
    return _Request(keys, _sum_by_key(key_indices, np.concatenate(train_counts)))


def _map_reply_to_cells(cells: list[np.ndarray], reply: np.ndarray) -> list[np.ndarray]:
    """Expand the per-key `reply` to all `cells`, keeping the owner bit on only one occurrence."""
    sorted_keys, order = sorted_hashes(np.concatenate(cells))
    duplicates = np.flatnonzero(sorted_keys[1:] == sorted_keys[:-1])
    reply_indices = duplicates - np.arange(len(duplicates))
    reply = reply.astype(np.min_scalar_type(reply.max(initial=0)))
    answers = np.empty(len(order), reply.dtype)
    answers[order] = np.insert(reply, reply_indices + 1, reply[reply_indices] >> 1 << 1)
    return _split_like(answers, cells)


def _build_first_cells(
    block: _Block, options: SuffixTreeOptions
) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Return the first exchange's keys by depth, and masks of the positions that have a key.

    Masks start at depth 1. Depth 0 has one key per symbol.
    """
    tokens = block.symbols.take(block.codes)
    symbol_keys = splitmix64(block.symbols)
    has_cell = np.ones(len(tokens), bool)
    keys = symbol_keys.take(block.codes)
    cells, masks = [symbol_keys], []
    for depth in _depth_groups(options)[0][1:]:
        if depth > 1:
            has_cell = np.roll(has_cell & (tokens != _END_TOKEN), 1)
        keys = splitmix64(np.roll(keys, 1) + tokens)
        cells.append(keys[has_cell])
        masks.append(has_cell)
    return cells, masks


def _build_first_request(
    block: _Block, options: SuffixTreeOptions, keys: range = _ALL_KEYS
) -> _Request:
    (cells, masks), is_training = (
        _build_first_cells(block, options),
        block.is_training_token,
    )
    train_counts = [np.bincount(block.codes[is_training], minlength=len(block.symbols))]
    train_counts += [is_training[has_cell] for has_cell in masks]
    in_range = [
        np.flatnonzero((part >= keys[0]) & (part <= keys[-1])) for part in cells
    ]
    return _build_count_request(
        list(map(np.take, cells, in_range)), list(map(np.take, train_counts, in_range))
    )


def _with_answers(
    block: _Block, reply: np.ndarray, options: SuffixTreeOptions
) -> _Block:
    """Attach the parts of the first `reply` the tree may need, to avoid sorting its cells again."""
    (cells, masks), size = _build_first_cells(block, options), len(block.codes)
    by_symbol, *by_depth = _map_reply_to_cells(cells, reply)
    stored_answers = [by_symbol]
    counts = [(by_symbol >> 1).take(block.codes)]
    for has_cell, answers in zip(masks, by_depth):
        positions = _find_candidate_positions(block, counts, options)
        stored_answers.append(_scatter(answers, has_cell, size).take(positions))
        counts.append(_scatter(stored_answers[-1] >> 1, positions, size))
    return block._replace(answers=np.concatenate(stored_answers))


def _find_candidate_positions(
    block: _Block, counts: list[np.ndarray], options: SuffixTreeOptions
) -> np.ndarray:
    """Return positions whose next-depth context is a frequent cell of the last counted depth."""
    is_candidate = np.roll(counts[-1] >= max(options.min_count, 1), 1)
    if len(counts) > 1:
        is_candidate[block.starts] = False
    return np.flatnonzero(is_candidate)


def _count_deeper_cells(
    block: _Block,
    tokens: np.ndarray,
    positions: np.ndarray,
    contexts: np.ndarray,
    depths: range,
) -> Generator[Callable[[], _Request], np.ndarray, list[np.ndarray]]:
    """Request cell counts for `depths` and return the answers indexed by position.

    `positions` and `contexts` describe the first of these depths.
    """
    requested = [positions]
    cells = [splitmix64(contexts + tokens.take(positions))]
    for _ in depths[1:]:
        # A context cannot be more frequent than any n-gram it contains.
        extendable = np.flatnonzero(np.diff(requested[-1]) == 1)
        requested.append(requested[-1].take(extendable) + 1)
        cells.append(
            splitmix64(cells[-1].take(extendable) + tokens.take(requested[-1]))
        )
    reply = yield lambda: _build_count_request(
        cells, list(map(block.is_training_token.take, requested))
    )
    by_depth = zip(_map_reply_to_cells(cells, reply), requested)
    return [_scatter(answers, indices, len(tokens)) for answers, indices in by_depth]


def _count_cells(
    block: _Block, options: SuffixTreeOptions
) -> Generator[
    Callable[[], _Request], np.ndarray, tuple[list[np.ndarray], dict[int, _Level]]
]:
    """Return corpus-wide cell counts by depth and position, and a `_Level` per nonzero depth."""
    first_group, *later_groups = _depth_groups(options)
    tokens = block.symbols.take(block.codes)
    context_keys = np.full(len(block.codes), _ROOT_CONTEXT)
    stored_answers = block.answers.astype(np.min_scalar_type(block.answers.max()))
    by_symbol, stored_answers = np.split(stored_answers, [len(block.symbols)])
    counts = [(by_symbol >> 1).take(block.codes)]
    levels = {}
    prefetched = []
    for depth in range(1, options.max_depth + 1):
        positions = _find_candidate_positions(block, counts, options)
        context_keys += tokens
        context_keys[positions] = contexts = splitmix64(
            context_keys.take(positions - 1)
        )
        if depth in first_group:
            answers, stored_answers = np.split(stored_answers, [len(positions)])
        else:
            if not prefetched:
                depths = later_groups.pop(0)
                prefetched = yield from _count_deeper_cells(
                    block, tokens, positions, contexts, depths
                )
            answers = prefetched.pop(0).take(positions)
        counts.append(_scatter(answers >> 1, positions, len(tokens)))
        levels[depth] = _Level(positions, contexts, (answers & 1).astype(bool))
    return counts, levels


def _index_contexts(
    block: _Block, levels: dict[int, _Level]
) -> tuple[np.ndarray, int, dict[int, _Level]]:
    """Return context keys, the multi-token context count, and `levels` with indices for keys.

    Multi-token contexts come first, in key order, followed by the symbols and then the root.
    """
    multi_token = [level.contexts for depth, level in levels.items() if depth > 1]
    keys, key_indices = factorize_hashes(
        np.concatenate([np.empty(0, np.uint64), *multi_token])
    )
    indices = dict(enumerate(_split_like(key_indices, multi_token), start=2))
    if levels:
        indices[1] = block.codes.take(levels[1].places - 1) + len(keys)
    indexed = {
        depth: level._replace(contexts=indices[depth])
        for depth, level in levels.items()
    }
    return (
        np.concatenate([keys, splitmix64(block.symbols), [_ROOT_CONTEXT]]),
        len(keys),
        indexed,
    )


def _compute_owned_cell_gains(
    counts: list[np.ndarray], level: _Level, depth: int, n_training: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the context and gain of each cell that the block owns at this `depth`."""
    owned = np.flatnonzero(level.represents)
    positions = level.places.take(owned)
    prev_positions = positions - 1
    cell_counts = counts[depth].take(positions)
    parent_totals = (
        counts[depth - 2].take(prev_positions) if depth > 1 else float(n_training)
    )
    probs = cell_counts / counts[depth - 1].take(prev_positions)
    parent_probs = counts[depth - 1].take(positions) / parent_totals
    return level.contexts.take(owned), cell_counts * np.log(probs / parent_probs)


def _mark_divergent_suffixes(
    is_divergent: np.ndarray, levels: dict[int, _Level], size: int
) -> np.ndarray:
    """Return a mask of the contexts that are suffixes of a longer divergent one in the block."""
    is_suffix = np.zeros(len(is_divergent), bool)
    needs_suffix = np.zeros(size, bool)
    for depth, level in reversed(levels.items()):
        is_suffix[level.contexts.compress(needs_suffix.take(level.places))] = True
        if depth > 1:
            needs_suffix[level.places.compress(is_divergent.take(level.contexts))] = (
                True
            )
    return is_suffix


def _learn_and_score(
    block: _Block, n_training: int, options: SuffixTreeOptions
) -> Generator[Callable[[], _Request | dict], np.ndarray, None]:
    """Yield a builder for each remaining request and receive its reply, then yield a score builder.

    Builders are lazy, so a replay skips building requests that have already been answered.
    """
    if not len(block.answers):
        block = _with_answers(
            block, (yield partial(_build_first_request, block, options)), options
        )
    counts, levels = yield from _count_cells(block, options)
    keys, n_multi_token, levels = _index_contexts(block, levels)
    n_successors = np.zeros(len(keys), np.int64)
    retained = np.zeros(len(keys), bool)

    def build_gain_request(indices: np.ndarray | slice, depths: list[int]) -> _Request:
        """Encode twice each context's owned cell count, plus 1 if a net gain is attached."""
        n_owned = np.zeros(len(keys), np.int64)
        gains = np.zeros(len(keys))
        for depth in depths:
            contexts, cell_gains = _compute_owned_cell_gains(
                counts, levels[depth], depth, n_training
            )
            np.add.at(n_owned, contexts, 1)
            np.add.at(gains, contexts, cell_gains)
        gains -= float(options.min_gain) * n_owned
        if retained.any():
            gains[_mark_divergent_suffixes(retained, levels, len(block.codes))] = np.inf
        n_owned[-1] = np.count_nonzero(block.answers[: len(block.symbols)] & 1)
        gains = gains[indices]
        return _Request(
            keys[indices],
            2 * n_owned[indices] + (gains != 0),
            gains.compress(gains != 0),
        )

    reply = yield partial(build_gain_request, slice(n_multi_token), list(levels)[1:])
    n_successors[:n_multi_token], retained[:n_multi_token] = reply >> 1, reply & 1

    # A context is also retained as the suffix of a longer divergent one, which may occur only in
    # other blocks. Single-token contexts never cause others to be retained, so their divergence
    # test is deferred to this much smaller exchange.
    is_pending = np.arange(len(keys)) == len(keys) - 1
    for depth, level in levels.items():
        if depth == 1 or depth < options.max_depth:
            is_pending[level.contexts] = True
    undecided = np.flatnonzero(is_pending & ~retained)
    undecided = undecided.take(sorted_hashes(keys.take(undecided))[1])
    reply = yield partial(build_gain_request, undecided, list(levels)[:1])
    n_successors[undecided] += reply >> 1
    retained[undecided] = reply & 1

    discount = float(options.discount)
    pseudo_count = float(options.pseudo_count)
    root_total = n_training + pseudo_count * (n_successors[-1] + 1)
    starts = block.starts
    probs = (counts[0] + pseudo_count) / root_total
    in_context = np.zeros(len(block.codes), bool)
    base_score = np.add.reduceat(np.log10(probs), starts)
    backoff_mass = discount * n_successors
    for depth, level in levels.items():
        retained_indices = np.flatnonzero(retained.take(level.contexts))
        positions = level.places.take(retained_indices)
        backoff = backoff_mass.take(level.contexts.take(retained_indices)) * probs.take(
            positions
        )
        discounted_counts = np.maximum(counts[depth].take(positions) - discount, 0)
        probs[positions] = (discounted_counts + backoff) / counts[depth - 1].take(
            positions - 1
        )
        in_context[positions] = True
    yield lambda: {
        "is_training": block.trains,
        "n_tokens": block.lengths,
        "n_known": np.add.reduceat(counts[0] > 0, starts, dtype=np.int64),
        "n_in_context": np.add.reduceat(in_context, starts, dtype=np.int64),
        "train_tokens": np.full(len(starts), n_training),
        "base_score": base_score,
        "score": np.add.reduceat(np.log10(probs), starts),
    }
