"""Remove passages that occur earlier in the corpus, using Rabin-Karp hashes of fixed-length sliding word windows.

A corpus has about as many windows as words, so windows are not shuffled as individual rows. Each task deduplicates its
windows locally and emits only the first occurrence of each, packed into one block per hash bucket at about ten bytes
per window. A very frequent passage therefore costs one hash entry per chunk of text. Spark shuffles the blocks by
bucket to complete the deduplication. Repeats are also shuffled in blocks, bucketed by document, and merged into
intervals. If more than ``max_fan_out`` buckets are needed, the shuffle runs in multiple rounds to keep blocks large.
Each shuffle uses at most ``max_partitions`` partitions. Beyond that, each partition is sorted by bucket and its task
processes one bucket at a time.

Windows are considered equal if they share a 64-bit hash and a first-round bucket derived from an independent hash.
Hash collisions are expected to wrongly remove about one window in 2 TB of text, and about 2,000 in 100 TB.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    expr,
    flatten,
    lit,
    pmod,
    spark_partition_id,
    transform,
)

from sparkmine.llm.frames import attach, with_derived_columns, fields, store
from sparkmine.llm.words import IS_SPACE, Words, chunks, text_or_empty
from sparkmine.operators.joins import materialize_lookup_table
from sparkmine.parallelism import choose_num_partitions, spread

TEXT_BYTES_PER_BUCKET = 8 << 20
MAX_FAN_OUT = 4_096
MAX_PARTITIONS = 65_536

# A block with null hashes holds windows already known to be repeats.
_BLOCK_SCHEMA = "bucket int, size int, hashes binary, places binary"
_POSITION_DTYPE = np.dtype([("doc_id", np.int64), ("start", np.int32)])
_INTERVALS_SCHEMA = "array<struct<start: int, end: int>>"

# 2**64 divided by the golden ratio. Multiplying by it spreads ids evenly over the high bits.
_FIBONACCI_HASH = 0x9E3779B97F4A7C15


def repeated_intervals(
    docs: DataFrame,
    window_words: int = 20,
    bucket_bytes: int = TEXT_BYTES_PER_BUCKET,
    max_fan_out: int = MAX_FAN_OUT,
    max_partitions: int = MAX_PARTITIONS,
) -> DataFrame:
    """Return each ``doc_id`` that has a repeated window, with the maximal word intervals to remove in ``removed``.

    A window is a repeat if the same words occur in a document with a smaller id, or start earlier in the same document.
    Each interval has a ``start`` and an exclusive ``end``, both 0-based word offsets. Intervals are keyed by id, so a
    ValueError is raised if different texts share an id.
    """
    if window_words < 1 or max_fan_out < 2:
        raise ValueError(
            "A window needs at least one word, and a round at least two buckets"
        )
    texts = docs.filter("doc_id IS NOT NULL").select(
        col("doc_id").cast("bigint"), text_or_empty().alias("text")
    )
    target_buckets = choose_num_partitions(
        docs.sparkSession, _validate_and_measure_texts(texts), bucket_bytes
    )
    fan_outs = [min(target_buckets, max_fan_out)]
    while math.prod(fan_outs) < target_buckets:
        fan_outs.append(
            min(math.ceil(target_buckets / math.prod(fan_outs)), max_fan_out)
        )

    # A retried task must route every window identically, so sort to make chunking independent of input order.
    sorted_texts = spread(texts, "doc_id").sortWithinPartitions("doc_id", "text")
    windows = sorted_texts.mapInArrow(
        partial(_hash_windows, window_words, fan_outs[0]), _BLOCK_SCHEMA
    )
    run_shuffle = partial(
        _run_shuffle_rounds, fan_outs, min(math.prod(fan_outs), max_partitions)
    )
    repeats = run_shuffle(
        windows,
        _repartition_windows,
        partial(_emit_repeated_windows, fan_outs[0]),
        _BLOCK_SCHEMA,
    )
    merge = partial(_merge_repeats, window_words)
    return run_shuffle(
        repeats,
        _repartition_repeats,
        merge,
        f"doc_id bigint, removed {_INTERVALS_SCHEMA}",
    )


def remove_repeated_passages(docs: DataFrame, window_words: int = 20) -> DataFrame:
    """Remove the ``repeated_intervals`` from ``text`` and add ``removed``, ``n_words`` and ``n_removed`` columns.

    Repeats are detected in the original input, not in the text left after removal. Each word is removed along with its
    trailing whitespace; everything else, including null text, is preserved. Texts shorter than one window are never
    modified. Rows with the same id and text count as one document and have the same intervals removed. Rows with a null
    id are excluded from matching and keep their text. If different texts share an id, a ValueError is raised before
    anything is removed.
    """
    intervals = materialize_lookup_table(
        store(repeated_intervals(docs, window_words), "repeated-intervals")
    )
    docs_with_intervals = attach(
        docs,
        intervals,
        {"doc_id": col("doc_id").cast("bigint")},
        lambda match: {
            "removed": coalesce(match["removed"], array().cast(_INTERVALS_SCHEMA))
        },
    )
    edges = flatten(
        transform("removed", lambda interval: array(interval["start"], interval["end"]))
    )
    removal_result = arrow_udf(
        _remove_intervals_batch, "rest binary, n_words bigint, n_removed bigint"
    )(text_or_empty().cast("binary"), edges)

    def build_output_columns(result: Column) -> dict[str, Column]:
        return {"text": coalesce(result["rest"].cast("string"), "text")} | fields(
            "n_words", "n_removed"
        )(result)

    return with_derived_columns(
        docs_with_intervals, removal_result, build_output_columns
    )


def _validate_and_measure_texts(texts: DataFrame) -> int:
    """Return the total text size in bytes, checking by hash in the same pass that each id has only one text."""
    doc_stats = texts.groupBy("doc_id").agg(
        expr("sum(octet_length(text)) AS bytes"),
        expr("min(xxhash64(text)) <> max(xxhash64(text)) AS is_ambiguous"),
    )
    total_bytes, ambiguous_id = doc_stats.selectExpr(
        "sum(bytes)", "min(if(is_ambiguous, doc_id, NULL))"
    ).first()
    if ambiguous_id is not None:
        raise ValueError(
            f"Different texts share the doc_id {ambiguous_id}; give each text an id of its own"
        )
    return total_bytes or 0


@dataclass(frozen=True)
class _ShuffleRound:
    """A radix partitioning round that splits each of the ``earlier`` buckets ``fan_out`` ways by one hash digit."""

    earlier: int
    fan_out: int

    def buckets(self, hashes: np.ndarray, parent_bucket: int = 0) -> np.ndarray:
        bucket_ids = (
            parent_bucket * self.fan_out + (hashes >> 24) // self.earlier % self.fan_out
        )
        return bucket_ids.astype(np.min_scalar_type(self.earlier * self.fan_out))

    def document_buckets(
        self, positions: np.ndarray, parent_bucket: int = 0
    ) -> np.ndarray:
        return self.buckets(
            positions["doc_id"].astype(np.uint64) * _FIBONACCI_HASH, parent_bucket
        )


@dataclass(frozen=True)
class _Count:
    """Deduplicated windows: ``hashes`` and positions (``places``) of first occurrences, and positions of ``repeats``."""

    hashes: np.ndarray
    places: np.ndarray
    repeats: np.ndarray
    is_first: np.ndarray

    @classmethod
    def of(
        cls, hashes: np.ndarray, positions: np.ndarray, *known_repeats: np.ndarray
    ) -> "_Count":
        _, group_ids, counts = np.unique(
            hashes, return_inverse=True, return_counts=True
        )
        is_first = counts[group_ids] == 1
        duplicate_indices = np.flatnonzero(~is_first)
        duplicate_indices = duplicate_indices[
            _argsort_positions(positions[duplicate_indices])
        ]
        min_rank = np.full(len(counts), len(duplicate_indices))
        np.minimum.at(
            min_rank, group_ids[duplicate_indices], np.arange(len(duplicate_indices))
        )
        first_indices = duplicate_indices[min_rank[group_ids[duplicate_indices]]]
        is_first[first_indices] = True
        repeats = np.concatenate(
            [
                positions[
                    duplicate_indices[
                        positions[duplicate_indices] != positions[first_indices]
                    ]
                ],
                *known_repeats,
            ]
        )
        return cls(hashes[is_first], positions[is_first], repeats, is_first)

    @classmethod
    def of_blocks(cls, blocks: list[dict]) -> "_Count":
        candidate_blocks = [block for block in blocks if block["hashes"]]
        hashes = np.frombuffer(
            b"".join(block["hashes"] for block in candidate_blocks), np.uint64
        )
        return cls.of(
            hashes,
            _read_positions(candidate_blocks),
            _read_positions([block for block in blocks if not block["hashes"]]),
        )

    def blocks(
        self, buckets: np.ndarray, deal: _ShuffleRound, parent_bucket: int = 0
    ) -> Iterator[pa.RecordBatch]:
        """Yield blocks of first occurrences grouped by ``buckets``, then blocks of repeats bucketed by document."""
        yield _blocks(buckets, self.places, self.hashes)
        yield _blocks(deal.document_buckets(self.repeats, parent_bucket), self.repeats)


def _run_shuffle_rounds(
    fan_outs: list[int],
    partitions: int,
    blocks: DataFrame,
    redeal: Callable,
    finish: Callable,
    schema: str,
) -> DataFrame:
    """Run the remaining shuffle rounds on first-round blocks using ``redeal``, then apply ``finish`` to each bucket.

    Before the last round, a bucket is too large for one task, so it is salted into as many groups (the ``pile`` column)
    as the number of final buckets it will be split into.
    """

    def apply_per_group(
        blocks: DataFrame, group_key: Column, func: Callable, schema: str
    ) -> DataFrame:
        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for _, group_rows in groupby(
                (row for batch in batches for row in batch.to_pylist()),
                lambda row: row["pile"],
            ):
                yield from func(list(group_rows))

        repartitioned = blocks.withColumn("pile", group_key).repartitionById(
            partitions, col("pile") % partitions
        )
        return repartitioned.sortWithinPartitions("pile").mapInArrow(
            process_partition, schema
        )

    for level, fan_out in enumerate(fan_outs[1:], 1):
        num_salts = math.prod(fan_outs[level:])
        salted_key = col("bucket") * num_salts + pmod(
            spark_partition_id(), lit(num_salts)
        )
        blocks = apply_per_group(
            blocks,
            salted_key,
            partial(redeal, _ShuffleRound(math.prod(fan_outs) // num_salts, fan_out)),
            _BLOCK_SCHEMA,
        )
    return apply_per_group(blocks, col("bucket"), finish, schema)


def _hash_windows(
    window_words: int, fan_out: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    first_round = _ShuffleRound(1, fan_out)
    for batch in batches:
        for chunk in chunks(batch["text"]):
            words = Words.of(batch["text"][chunk])
            starts = words.window_starts(window_words)
            positions = np.empty(len(starts), _POSITION_DTYPE)
            positions["doc_id"] = batch["doc_id"][chunk].to_numpy()[words.rows[starts]]
            positions["start"] = starts - words.bounds[words.rows[starts]]
            deduplicated = _Count.of(
                words.window_hashes(starts, window_words), positions
            )
            routing_hashes = words.window_hashes(
                starts[deduplicated.is_first], window_words, seed=1
            )
            yield from deduplicated.blocks(
                first_round.buckets(routing_hashes), first_round
            )


def _repartition_windows(
    deal: _ShuffleRound, blocks: list[dict]
) -> Iterator[pa.RecordBatch]:
    deduplicated = _Count.of_blocks(blocks)
    parent_bucket = blocks[0]["bucket"]
    yield from deduplicated.blocks(
        deal.buckets(deduplicated.hashes, parent_bucket), deal, parent_bucket
    )


def _emit_repeated_windows(
    fan_out: int, blocks: list[dict]
) -> Iterator[pa.RecordBatch]:
    repeats = _Count.of_blocks(blocks).repeats
    yield _blocks(_ShuffleRound(1, fan_out).document_buckets(repeats), repeats)


def _repartition_repeats(
    deal: _ShuffleRound, blocks: list[dict]
) -> Iterator[pa.RecordBatch]:
    repeats = _read_positions(blocks)
    yield _blocks(deal.document_buckets(repeats, blocks[0]["bucket"]), repeats)


def _merge_repeats(window_words: int, blocks: list[dict]) -> Iterator[pa.RecordBatch]:
    """Merge each document's overlapping or adjacent repeated windows into intervals."""
    repeats = _read_positions(blocks)
    repeats = repeats[_argsort_positions(repeats)]
    is_new_document = np.append(True, repeats["doc_id"][1:] != repeats["doc_id"][:-1])
    is_new_interval = is_new_document | np.append(
        True, np.diff(repeats["start"]) > window_words
    )
    bounds = [
        repeats["start"][is_new_interval],
        repeats["start"][np.roll(is_new_interval, -1)] + window_words,
    ]
    offsets = np.flatnonzero(np.append(is_new_document[is_new_interval], True))
    intervals = pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(bounds, ["start", "end"])
    )
    yield pa.record_batch(
        {"doc_id": repeats["doc_id"][is_new_document], "removed": intervals}
    )


def _argsort_positions(positions: np.ndarray) -> np.ndarray:
    return np.lexsort((positions["start"], positions["doc_id"]))


def _read_positions(blocks: list[dict]) -> np.ndarray:
    return np.concatenate(
        [np.empty(0, _POSITION_DTYPE), *map(_decode_positions, blocks)]
    )


def _blocks(
    buckets: np.ndarray, positions: np.ndarray, hashes: np.ndarray | None = None
) -> pa.RecordBatch:
    order = np.argsort(buckets, kind="stable")
    bucket_ids, offsets = np.unique(buckets[order], return_index=True)
    indices_by_bucket = np.split(order, offsets)[1:]
    return pa.record_batch(
        {
            "bucket": pa.array(bucket_ids, pa.int32()),
            "size": pa.array(map(len, indices_by_bucket), pa.int32()),
            "hashes": pa.array(
                [
                    None if hashes is None else hashes[indices].tobytes()
                    for indices in indices_by_bucket
                ],
                pa.binary(),
            ),
            "places": pa.array(
                [
                    _encode_positions(positions[indices])
                    for indices in indices_by_bucket
                ],
                pa.binary(),
            ),
        }
    )


def _encode_positions(positions: np.ndarray) -> bytes:
    """Delta-encode the ids and split into byte planes, which are mostly zeros and compress well with zstd."""
    deltas = positions.copy()
    deltas["doc_id"] = np.diff(positions["doc_id"], prepend=0)
    return pa.compress(
        deltas.view(np.uint8).reshape(-1, _POSITION_DTYPE.itemsize).T.tobytes(),
        "zstd",
        asbytes=True,
    )


def _decode_positions(block: dict) -> np.ndarray:
    byte_planes = np.frombuffer(
        pa.decompress(
            block["places"], block["size"] * _POSITION_DTYPE.itemsize, "zstd"
        ),
        np.uint8,
    )
    positions = (
        byte_planes.reshape(_POSITION_DTYPE.itemsize, -1)
        .T.flatten()
        .view(_POSITION_DTYPE)
    )
    positions["doc_id"] = np.cumsum(positions["doc_id"])
    return positions


def _remove_intervals_batch(texts: pa.Array, edges: pa.Array) -> pa.Array:
    results = [
        _remove_intervals(text.as_py(), doc_edges.values.to_numpy())
        for text, doc_edges in zip(texts, edges)
    ]
    return pa.array(
        results,
        pa.struct(
            {"rest": pa.binary(), "n_words": pa.int64(), "n_removed": pa.int64()}
        ),
    )


def _remove_intervals(text: bytes, edges: np.ndarray) -> tuple[bytes | None, int, int]:
    """Remove word intervals and return the remaining text, the original word count and the number of words removed.

    ``edges`` holds alternating interval starts and ends. If it is empty, the text is returned as None to avoid sending
    it back unchanged.
    """
    in_word = ~IS_SPACE[np.frombuffer(b" " + text, np.uint8)]
    word_starts = np.flatnonzero(in_word[1:] > in_word[:-1])
    if not len(edges):
        return None, len(word_starts), 0
    edges = np.minimum(edges, len(word_starts))
    retained_ranges = list(
        pairwise([0, *np.append(word_starts, len(text))[edges], len(text)])
    )[::2]
    return (
        b"".join(text[start:end] for start, end in retained_ranges),
        len(word_starts),
        int(np.diff(edges)[::2].sum()),
    )
