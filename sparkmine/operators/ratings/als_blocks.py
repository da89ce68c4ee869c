"""Block-partitioned alternating least squares (ALS) that handles arbitrarily skewed rating counts per id.

The ratings are packed twice, into user blocks and business blocks, which stay in their partitions during a fit. In a
half-step each block receives the factor vectors its ratings reference, solves for its own ids, and sends each updated
vector to the blocks that need it. Only these messages are shuffled, and there are few of them because
``BlockAssignment`` co-locates users with the businesses they rate.

``pyspark.ml`` uses the same approach but keeps all ratings of an id in one block. Here the ratings of a heavy id (a
hot key) are stored with the ids on the opposite side. After solving for those ids, a block sends partial normal
equations to the heavy id's block instead of their vectors, and that block sums and solves them. This needs no extra
stage, and the model is the same regardless of which ids are treated as heavy.
"""

import math
import pickle
from collections.abc import Iterator
from types import SimpleNamespace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, struct
from pyspark.sql.pandas.types import from_arrow_schema

from sparkmine.kernels.factors import (
    build_normal_equations,
    compress_floats,
    solve_ridge,
    solve_normal_equations,
    decompress_floats,
)
from sparkmine.operators.ratings.matrix import (
    BUSINESS,
    KINDS,
    USER,
    Profiles,
    RatingMatrix,
)
from sparkmine.operators.ratings.placement import BlockAssignment
from sparkmine.parallelism import freeze_worker_heap, choose_num_partitions, share
from sparkmine.workspace import settle

# A Python worker holds one block plus two copies (incoming and outgoing) of up to one vector per rating in it.
RATINGS_PER_BLOCK = 250_000

# Below this many ratings, task startup takes longer than the solve itself.
MIN_RATINGS_PER_BLOCK = 25_000

# One set of partial equations is the size of about 40 vectors. The heavy-id threshold is therefore raised once per
# this many blocks, so the partial equations are never larger than the vectors they replace.
BLOCKS_PER_THRESHOLD = 2_000

# Spark re-plans the remaining query after each stage, so a short lineage is faster as well as safer.
HALF_STEPS_PER_CHECKPOINT = 7

_OPPOSITE_KIND = {USER: BUSINESS, BUSINESS: USER}

# A message holds either one vector or one set of partial normal equations per id, losslessly compressed.
_MESSAGE_ARROW_SCHEMA = pa.schema(
    {
        "block": pa.int32(),
        "ids": pa.binary(),
        "vectors": pa.binary(),
        "equations": pa.binary(),
    }
)
_MESSAGE_SPARK_SCHEMA = from_arrow_schema(_MESSAGE_ARROW_SCHEMA)
# Sentinel destination for messages that hold the final model factors.
_RESULT_BLOCK_ID = -1

Block = SimpleNamespace
Vectors = tuple[np.ndarray, np.ndarray]


class RatingBlocks:
    """Ratings packed into blocks once and reused across fits. ``ids`` maps each user and business to its ``no``.

    Used as a context manager, it caches the blocks in their partitions. Lost blocks are re-read from storage.
    Assigning ids to blocks ``by_community`` is only worth the cost when many half-steps follow.
    """

    def __init__(
        self, matrix: RatingMatrix, concurrent_fits: int = 1, by_community: bool = True
    ):
        num_partitions = choose_num_partitions(
            matrix.ratings.sparkSession,
            matrix.rating_count,
            RATINGS_PER_BLOCK,
            concurrent_fits,
        )
        self.count = min(
            num_partitions,
            1 + matrix.rating_count // min(MIN_RATINGS_PER_BLOCK, RATINGS_PER_BLOCK),
        )
        heavy_threshold = matrix.limits.solver_shard * math.ceil(
            self.count / BLOCKS_PER_THRESHOLD
        )
        assignment = BlockAssignment(matrix, self.count, by_community)
        self.ids = assignment.ids
        self._block_of = assignment.block_of
        encoded = Profiles(
            self.ids.drop("mean_stars"), matrix.means.size_bytes
        ).replace_ids(matrix.ratings)
        sides = encoded.select(
            inline(array(*(self._side(kind, heavy_threshold) for kind in KINDS)))
        )
        grouped = (
            sides.where("other_is_heavy OR NOT is_heavy")
            .repartitionById(2 * self.count, "slot")
            .groupBy("slot")
        )
        packed_blocks = settle(
            grouped.applyInArrow(_pack_block, "block int, user binary, business binary")
        )
        self._blocks = packed_blocks.repartitionById(
            self.count, "block"
        ).sortWithinPartitions("block")
        # Reused by dozens of half-steps; rebuilding these each time would take as long as a small half-step.
        self._groups = {
            kind: self._blocks.selectExpr("block", f"`{kind}` AS own").groupBy("block")
            for kind in KINDS
        }
        self._address = col("block")
        self._answer = share(packed_blocks.sparkSession, _answer)

    def __enter__(self) -> Self:
        self._blocks.persist().write.format("noop").mode("append").save()
        return self

    def __exit__(self, *_: object) -> None:
        self._blocks.unpersist()

    def alternate(
        self, user_factors: DataFrame, rank: int, reg: float, iterations: int
    ) -> DataFrame:
        """Run ALS from initial ``user_factors`` and return ``no`` and ``features`` per id. Users are solved last."""
        messages = self.announce(USER, user_factors, rank, reg)
        for step in range(1, 2 * iterations - 1):
            messages = self.half_step(
                BUSINESS if step % 2 else USER, messages, rank, reg
            )
            if step % HALF_STEPS_PER_CHECKPOINT == 0:
                messages = settle(messages)
        business_messages = settle(
            self.half_step(BUSINESS, messages, rank, reg, is_last=True)
        )
        user_messages = self.half_step(
            USER,
            business_messages.where(self._address != _RESULT_BLOCK_ID),
            rank,
            reg,
            is_last=True,
        )
        return _extract_factors(business_messages.union(user_messages), rank)

    def solve_users(
        self, business_factors: DataFrame, rank: int, reg: float
    ) -> DataFrame:
        """Return ``no`` and the optimal ``features`` of every user, given the factors of all businesses."""
        business_messages = self.announce(BUSINESS, business_factors, rank, reg)
        return _extract_factors(
            self.half_step(USER, business_messages, rank, reg, is_last=True), rank
        )

    def announce(
        self, kind: str, vectors: DataFrame, rank: int, reg: float
    ) -> DataFrame:
        """Build the outgoing messages for one kind's blocks from the given ``features`` per ``no``, without solving."""
        return self.half_step(
            kind,
            vectors.select(self._block_of("no").alias("block"), "no", "features"),
            rank,
            reg,
        )

    def half_step(
        self,
        kind: str,
        messages: DataFrame,
        rank: int,
        reg: float,
        is_last: bool = False,
    ) -> DataFrame:
        """Solve one kind's blocks and return their outgoing messages, including the final factors if ``is_last``."""
        shared_fn, block_count = self._answer, self.count
        inboxes = messages.repartitionById(block_count, self._address).groupBy(
            self._address
        )
        return (
            self._groups[kind]
            .cogroup(inboxes)
            .applyInArrow(
                lambda packed, inbox: shared_fn.value(
                    packed, inbox, block_count, rank, reg, is_last
                ),
                _MESSAGE_SPARK_SCHEMA,
            )
        )

    def _side(self, kind: str, bar: int) -> Column:
        """Build the rating struct for one kind's blocks. Ids with more than ``bar`` ratings are flagged as heavy."""
        other_kind = _OPPOSITE_KIND[kind]
        return struct(
            (2 * self._block_of(f"{kind}_no") + KINDS.index(kind)).alias("slot"),
            (col(f"{kind}_ratings") > bar).alias("is_heavy"),
            col(f"{kind}_no").alias("own"),
            col(f"{other_kind}_no").alias("other"),
            (col(f"{other_kind}_ratings") > bar).alias("other_is_heavy"),
            self._block_of(f"{other_kind}_no").alias("other_block"),
            col("stars"),
        )


def _pack_block(ratings: pa.Table) -> pa.Table:
    sorted_ratings = ratings.sort_by(
        [("is_heavy", "ascending"), ("own", "ascending"), ("other", "ascending")]
    )
    slots, *columns = (column.to_numpy() for column in sorted_ratings.columns)
    row = {
        "block": slots[0] // 2,
        KINDS[slots[0] % 2]: pickle.dumps(_build_block_layout(*columns)),
    }
    return pa.Table.from_pylist(
        [row], pa.schema({"block": pa.int32()} | dict.fromkeys(KINDS, pa.binary()))
    )


def _build_block_layout(
    is_heavy: np.ndarray,
    own: np.ndarray,
    other: np.ndarray,
    other_is_heavy: np.ndarray,
    other_block: np.ndarray,
    stars: np.ndarray,
) -> Block:
    """Build a block from sorted ratings: all ratings of its light ids, followed by those between two heavy ids."""
    is_first = np.diff(own, prepend=-1) != 0
    row_indices = (np.cumsum(is_first) - 1).astype(np.int32)
    referenced_ids, col_indices = np.unique(other, return_inverse=True)
    routes = np.unique(
        (other_block.astype(np.int64) << 32 | row_indices)[other_is_heavy == 0],
        return_counts=True,
    )[0]
    light_to_heavy = np.flatnonzero(other_is_heavy > is_heavy)
    light_to_heavy = light_to_heavy[np.argsort(other[light_to_heavy], kind="stable")]
    heavy_ids, offsets, heavy_degrees = np.unique(
        other[light_to_heavy], return_index=True, return_counts=True
    )
    return Block(
        # CSR-like layout: ids[i] owns the next degrees[i] entries of stars, and entry j references needed[columns[j]].
        ids=own[is_first],
        light=np.count_nonzero(is_first > is_heavy),
        degrees=np.bincount(row_indices),
        stars=stars,
        needed=referenced_ids,
        columns=col_indices.astype(np.int32),
        # Routing table: block receivers[r] needs the vector of ids[sent[r]].
        receivers=(routes >> 32).astype(np.int32),
        sent=routes.astype(np.int32),
        # A second copy of the ratings between light and heavy ids, grouped by heavy id, with that id's block.
        heavy=Block(
            ids=heavy_ids,
            blocks=other_block[light_to_heavy][offsets],
            degrees=heavy_degrees,
            rows=row_indices[light_to_heavy],
            stars=stars[light_to_heavy],
        ),
    )


def _answer(
    packed: pa.Table,
    inbox: pa.Table,
    block_count: int,
    rank: int,
    reg: float,
    is_last: bool,
) -> pa.Table:
    """Run one block's half-step. ``inbox`` holds messages or, on initialization, the ``features`` of its own ids."""
    freeze_worker_heap()
    serialized = packed["own"].drop_null()
    block = (
        pickle.loads(serialized[0].as_buffer())
        if len(serialized)
        else _build_block_layout(*np.empty((6, 0), np.int64))
    )
    ids, vectors = (
        _align_vectors(block, inbox, rank)
        if "features" in inbox.schema.names
        else _solve_block(block, inbox, rank, reg)
    )
    result_messages = (
        _build_messages(
            "vectors",
            np.full(len(ids), _RESULT_BLOCK_ID),
            np.arange(len(ids)),
            ids,
            vectors,
        )
        if is_last
        else []
    )
    return pa.Table.from_pylist(
        [*_route_vectors(block, ids, vectors, block_count, reg), *result_messages],
        _MESSAGE_ARROW_SCHEMA,
    )


def _align_vectors(block: Block, factors: pa.Table, rank: int) -> Vectors:
    """Reorder the given factors to match the output order of ``_solve_block``."""
    ids = factors["no"].to_numpy()
    light_ids = block.ids[: block.light]
    order = np.append(
        _find_indices(light_ids, ids), np.flatnonzero(~np.isin(ids, light_ids))
    )
    return (
        ids[order],
        factors["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, rank)[order],
    )


def _solve_block(block: Block, inbox: pa.Table, rank: int, reg: float) -> Vectors:
    """Solve the block and return its ids and updated vectors, with light ids before heavy ids."""
    fixed_ids, fixed_vectors = _read_messages(inbox, "vectors", np.float32, rank)
    fixed_indices = _find_indices(block.needed, fixed_ids)[block.columns]
    light_degrees, heavy_degrees = np.split(block.degrees, [block.light])
    vectors = solve_ridge(fixed_vectors, fixed_indices, block.stars, light_degrees, reg)

    partial_ids, partial_equations = _read_messages(
        inbox, "equations", np.float64, rank, rank + 1
    )
    heavy_ids = np.union1d(partial_ids, block.ids[block.light :])
    heavy_slice = slice(light_degrees.sum(), None)
    equation_sums = np.zeros((len(heavy_ids), rank, rank + 1))
    np.add.at(equation_sums, heavy_ids.searchsorted(partial_ids), partial_equations)
    for indices, equations in build_normal_equations(
        fixed_vectors,
        fixed_indices[heavy_slice],
        block.stars[heavy_slice],
        heavy_degrees,
        reg,
    ):
        equation_sums[
            heavy_ids.searchsorted(block.ids[block.light + indices])
        ] += equations
    return np.append(block.ids[: block.light], heavy_ids), np.vstack(
        [vectors, solve_normal_equations(equation_sums)], dtype=np.float32
    )


def _route_vectors(
    block: Block, ids: np.ndarray, vectors: np.ndarray, block_count: int, reg: float
) -> Iterator[dict]:
    """Yield a block's outgoing messages.

    Light vectors go to the blocks that need them, heavy vectors to all blocks, and partial equations only to the
    block of their heavy id.
    """
    all_blocks, heavy_indices = np.mgrid[:block_count, block.light : len(ids)].reshape(
        2, -1
    )
    indices = np.append(block.sent, heavy_indices)
    yield from _build_messages(
        "vectors", np.append(block.receivers, all_blocks), indices, ids, vectors
    )

    heavy, rank = block.heavy, vectors.shape[1]
    partial_equations = np.empty((len(heavy.ids), rank, rank + 1))
    for indices, equations in build_normal_equations(
        vectors, heavy.rows, heavy.stars, heavy.degrees, reg
    ):
        partial_equations[indices] = equations
    yield from _build_messages(
        "equations",
        heavy.blocks,
        np.arange(len(partial_equations)),
        heavy.ids,
        partial_equations,
    )


def _build_messages(
    payload_col: str,
    receivers: np.ndarray,
    places: np.ndarray,
    ids: np.ndarray,
    values: np.ndarray,
) -> Iterator[dict]:
    """Lazily yield one message per destination. Block ``receivers[r]`` gets the id and values at ``places[r]``."""
    order = np.argsort(receivers, kind="stable")
    blocks, offsets = np.unique(receivers[order], return_index=True)
    for block, indices in zip(blocks.tolist(), np.split(places[order], offsets[1:])):
        yield {
            "block": block,
            "ids": _pack_ids(ids[indices]),
            payload_col: compress_floats(values[indices]),
        }


def _read_messages(
    inbox: pa.Table | pa.RecordBatch, payload_col: str, dtype: type, *shape: int
) -> Vectors:
    """Decode the ids and values of all messages with ``payload_col`` set, directly into preallocated arrays."""
    raw_messages = zip(inbox["ids"], inbox[payload_col])
    messages = [
        (_unpack_ids(ids.as_py()), payload.as_buffer())
        for ids, payload in raw_messages
        if payload.is_valid
    ]
    offsets = np.cumsum([0, *(len(ids) for ids, _ in messages)])
    all_ids = np.empty(offsets[-1], np.int64)
    values = np.empty((offsets[-1], *shape), dtype)
    for (ids, payload), start, end in zip(messages, offsets, offsets[1:]):
        all_ids[start:end] = ids
        decompress_floats(payload, values[start:end])
    return all_ids, values


def _pack_ids(ids: np.ndarray) -> bytes:
    """Delta-encode and byte-transpose the ids. The high bytes form runs of zeros, which compress well in a shuffle."""
    return np.diff(ids, prepend=0).view(np.uint8).reshape(-1, 8).T.copy().tobytes()


def _unpack_ids(packed: bytes) -> np.ndarray:
    return (
        np.frombuffer(packed, np.uint8).reshape(8, -1).T.copy().view(np.int64).cumsum()
    )


def _find_indices(target_ids: np.ndarray, ids: np.ndarray) -> np.ndarray:
    sort_order = np.argsort(ids)
    return sort_order[ids[sort_order].searchsorted(target_ids)]


def _extract_factors(messages: DataFrame, rank: int) -> DataFrame:
    def decode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, vectors = _read_messages(batch, "vectors", np.float32, rank)
        features = pa.ListArray.from_arrays(
            np.arange(len(ids) + 1) * rank, vectors.ravel()
        )
        return pa.record_batch({"no": ids, "features": features})

    # Decoding in the same stage as the solve would start a second Python worker per core, which would stay alive.
    result_messages = settle(messages.where(f"block = {_RESULT_BLOCK_ID}"))
    return result_messages.mapInArrow(
        lambda batches: map(decode_batch, batches), "no bigint, features array<float>"
    )
