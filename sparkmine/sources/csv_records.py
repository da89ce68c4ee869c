"""Parallel reader for CSV files with line breaks in quoted fields, using multiple tasks per file.

A task cannot tell whether its file split starts inside quotes. The first pass therefore scans each split under both
assumptions and records boundary metadata for each: the final quote state, the head (text up to the first record
terminator) and the tail (text after the last one). A prefix scan over this metadata resolves the actual starting state
of each split. Records that span splits are reassembled from the heads and tails, and a second pass extracts all other
records within their own splits. Only the boundary metadata is materialized and shuffled.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_join,
    btrim,
    col,
    collect_list,
    concat,
    count,
    from_csv,
    lit,
    lower,
    octet_length,
    raise_error,
    replace,
    sort_array,
    struct,
    when,
    xxhash64,
)

from sparkmine.functions.text import has_unclosed_quote
from sparkmine.operators.joins import lookup_join, materialize_lookup_table
from sparkmine.sources.lines import scan_lines, with_fixed_splits
from sparkmine.workspace import materialize

MAX_RECORD_BYTES = 4 << 20

_SPLIT_KEY_COLUMNS = ["file", "split_start"]
_SPLIT_BOUNDARY_SCHEMA = "file bigint, split_start bigint, starts_inside boolean, ends_inside boolean, head binary, tail binary"


def read_multiline_csv(
    spark: SparkSession, path: str, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Read CSV files with a header, matching Spark's ``multiLine`` reader for LF or CRLF line endings.

    Raises an error if headers differ between files, or if a record exceeds ``max_record_bytes``, which usually
    indicates an unclosed quote.
    """
    column_names = spark.read.csv(path, header=True, escape='"', multiLine=True).columns
    if not column_names:
        raise ValueError(f"The files at {path} have no header")
    line = col("line")
    lines_df = with_fixed_splits(
        scan_lines(spark, path, "\n").select(
            xxhash64("file_name").alias("file"),
            "split_start",
            concat(line, lit("\n")).cast("binary").alias("text"),
            line.isin("", "\r").alias("is_blank"),
            has_unclosed_quote(line).alias("open_from_outside"),
            has_unclosed_quote(concat(lit('"'), line)).alias("open_from_inside"),
        )
    )
    boundaries_df = _resolve_split_boundaries(
        materialize(
            lines_df.mapInArrow(
                partial(_scan_split_boundaries, max_record_bytes),
                _SPLIT_BOUNDARY_SCHEMA,
            )
        )
    )
    cross_split_df = materialize(_assemble_cross_split_records(boundaries_df))
    record = col("record")
    headers_df = cross_split_df.filter("record_no = 0")
    normalized_record = replace(record, lit("\r\n"), lit("\n"))
    if (
        len(
            headers_df.select(
                _parse_csv_record(lower(normalized_record), len(column_names) + 1)
            )
            .distinct()
            .take(2)
        )
        > 1
    ):
        raise ValueError(f"The files at {path} have different headers")

    # Safe to collect: this set is no larger than the list of splits Spark already keeps for the scan.
    splits_in_quotes = spark.sparkContext.broadcast(
        set(
            map(
                tuple,
                boundaries_df.filter("starts_inside")
                .select(*_SPLIT_KEY_COLUMNS)
                .collect(),
            )
        )
    )
    inner_records_df = lines_df.mapInArrow(
        partial(_extract_inner_records, max_record_bytes, splits_in_quotes),
        "file bigint, record binary",
    )
    records_df = cross_split_df.filter("record_no > 0").select("file", "record")
    records_df = inner_records_df.withColumn("record", record.cast("string")).union(
        records_df
    )
    line_endings_df = materialize_lookup_table(
        headers_df.select("file", record.endswith("\r\n").alias("is_crlf"))
    )
    size_limit_error = raise_error(
        f"A record at {path} has more than {max_record_bytes} bytes; is a quote left open?"
    )
    record_text = (
        when(octet_length(record) > max_record_bytes, size_limit_error)
        .when(col("is_crlf"), normalized_record)
        .otherwise(record)
    )
    parsed_df = lookup_join(records_df, line_endings_df, "file").select(
        _parse_csv_record(record_text, len(column_names)).alias("fields")
    )
    return (
        parsed_df.select("fields.*")
        .toDF(*column_names)
        .coalesce(max(lines_df.rdd.getNumPartitions(), 1))
    )


def propagate_quote_states(
    inside: bool, open_from_outside: np.ndarray, open_from_inside: np.ndarray
) -> np.ndarray:
    """Return whether a quote is open after each consecutive text segment, given the initial state ``inside``.

    The arrays hold each segment's end state when it starts outside or inside quotes. Where they agree, the segment
    resets the state regardless of earlier input, so only the parity of the toggles since the last reset matters.
    """
    toggle_parity = np.logical_xor.accumulate(open_from_outside & ~open_from_inside)
    last_reset_index = np.maximum.accumulate(
        np.where(
            open_from_outside == open_from_inside, np.arange(len(toggle_parity)), -1
        )
    )
    return (
        np.append(open_from_outside ^ toggle_parity, inside)[last_reset_index]
        ^ toggle_parity
    )


class _RecordSplitter:
    """Groups the lines of one file split into CSV records. Blank lines are attached to the following record.

    Text up to the first record terminator is buffered in ``head``, and text after the last one in ``tail``.
    Both are truncated to ``max_bytes + 1`` bytes, which is enough to detect an oversized record.
    """

    def __init__(self, inside: bool, max_bytes: int):
        self.inside, self._kept = inside, max_bytes + 1
        self.head: bytes | None = None
        self.tail = b""

    def cut(self, batch: pa.RecordBatch) -> pa.Array:
        is_blank, *transitions = (
            flags.to_numpy(zero_copy_only=False) for flags in batch.columns[-3:]
        )
        in_quotes = propagate_quote_states(self.inside, *transitions)
        fragments = pa.concat_arrays(
            [pa.array([self.tail], pa.binary()), batch["text"].cast(pa.binary())]
        )
        offsets = np.concatenate(
            [[0], np.flatnonzero(~in_quotes & ~is_blank) + 2, [len(fragments)]]
        )
        records = pc.binary_join(pa.ListArray.from_arrays(offsets, fragments), b"")
        self.inside, self.tail, records = (
            bool(in_quotes[-1]),
            records[-1].as_py()[: self._kept],
            records[:-1],
        )
        if self.head is None and len(records):
            self.head, records = records[0].as_py()[: self._kept], records[1:]
        return records


def _group_by_split(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, int], Iterator[pa.RecordBatch]]]:
    def slice_batches_by_split() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.column_stack([batch[name] for name in _SPLIT_KEY_COLUMNS])
            key_change_indices = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            yield from (
                batch[start:stop]
                for start, stop in pairwise([0, *key_change_indices, len(batch)])
            )

    return groupby(
        slice_batches_by_split(),
        lambda batch: tuple(batch[name][0].as_py() for name in _SPLIT_KEY_COLUMNS),
    )


def _scan_split_boundaries(
    max_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for split_key, split_batches in _group_by_split(batches):
        splitters = [_RecordSplitter(inside, max_bytes) for inside in (False, True)]
        for batch in split_batches:
            for splitter in splitters:
                splitter.cut(batch)
        yield pa.record_batch(
            {name: [key, key] for name, key in zip(_SPLIT_KEY_COLUMNS, split_key)}
            | {
                "starts_inside": [False, True],
                "ends_inside": [splitter.inside for splitter in splitters],
            }
            | {"head": pa.array([splitter.head for splitter in splitters], pa.binary())}
            | {"tail": [splitter.tail for splitter in splitters]}
        )


def _resolve_split_boundaries(candidates_df: DataFrame) -> DataFrame:
    def resolve_quote_states(splits: pa.Table) -> pa.Table:
        splits = splits.sort_by(
            [("split_start", "ascending"), ("starts_inside", "ascending")]
        )
        end_states = propagate_quote_states(
            False, *splits["ends_inside"].to_numpy().reshape(-1, 2).T
        )
        return splits.take(
            2 * np.arange(len(end_states)) + np.append(False, end_states[:-1])
        )

    states_df = candidates_df.drop("head", "tail")
    return materialize(
        candidates_df.join(
            states_df.groupBy("file").applyInArrow(
                resolve_quote_states, states_df.schema
            ),
            states_df.columns,
        )
    )


def _assemble_cross_split_records(boundaries_df: DataFrame) -> DataFrame:
    """Reassemble each ``record`` that spans from a split's tail to the next head. ``record_no`` 0 is the file header."""
    running_head_count = count("head").over(
        Window.partitionBy("file").orderBy("split_start")
    )
    fragments = sort_array(
        collect_list(struct("split_start", col("piece").cast("string").alias("piece")))
    )
    return (
        boundaries_df.withColumn("ended", running_head_count)
        .selectExpr(
            *_SPLIT_KEY_COLUMNS,
            "stack(2, ended - 1, head, ended, tail) AS (record_no, piece)",
        )
        .groupBy("file", "record_no")
        .agg(array_join(fragments["piece"], "").alias("record"))
        .filter(btrim("record", lit("\r\n")) != "")
    )


def _extract_inner_records(
    max_bytes: int, inside: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for split_key, split_batches in _group_by_split(batches):
        for records in map(
            _RecordSplitter(split_key in inside.value, max_bytes).cut, split_batches
        ):
            yield pa.record_batch(
                {"file": np.full(len(records), split_key[0]), "record": records}
            )


def _parse_csv_record(record: Column, num_fields: int) -> Column:
    schema = ", ".join(f"field_{i} string" for i in range(num_fields))
    return from_csv(btrim(record, lit("\r\n")), schema, {"escape": '"'})
