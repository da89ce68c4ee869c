"""Write a corpus as binary token shards in training order.

Documents are tokenized and packed into fixed-length sequences, and a keyed Feistel permutation assigns each sequence a
global slot. Each slot range maps to one partition, which writes one file of raw little-endian token IDs. The stride is
fixed, so a trainer can read the files sequentially and resume from any slot with a single seek.

The output directory also contains an ``index`` table, which records each sequence's lineage, and ``manifest.json``.
The manifest is written last and serves as the commit marker.
"""

import json
import math
import uuid
import zlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from itertools import chain
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, FileType, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from sparkmine.llm.byte_bpe import ByteBpe, load_tokenizer
from sparkmine.llm.feistel import FeistelPermutation
from sparkmine.llm.frames import store, materialize_at
from sparkmine.llm.words import chunks, valid_utf8_text, text_or_empty
from sparkmine.operators.joins import lookup_join, materialize_lookup_table
from sparkmine.operators.ordering import running_total

# Documents are packed in independent streams. The stream count depends only on the corpus, not on the cluster.
TEXT_BYTES_PER_STREAM = 64 << 20
MIN_STREAMS = 16

MANIFEST_FILE = "manifest.json"
_SEQUENCES_PER_READ = 1_024
# URI schemes that differ between Spark and PyArrow.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_PACKED_SCHEMA = (
    "stream int, place bigint, n_tokens int, doc_ids array<bigint>, tokens binary"
)
_INDEX_SCHEMA = (
    "slot bigint, sequence bigint, n_tokens int, doc_ids array<bigint>, crc32 bigint"
)


@dataclass(frozen=True)
class TokenShards:
    """A directory of shards on any filesystem that PyArrow supports. Reading it does not require a Spark session."""

    path: str
    sequences: int
    sequence_length: int
    sequences_per_shard: int
    dtype: str
    separator_id: int
    key: str

    @classmethod
    def open(cls, path: str) -> "TokenShards":
        """Open a fully written shard directory at an absolute path or URI."""
        fs, base_dir = _resolve_filesystem(path)
        with fs.open_input_stream(f"{base_dir}/{MANIFEST_FILE}") as manifest:
            return cls(**json.loads(manifest.read()) | {"path": path})

    @property
    def stride(self) -> int:
        """Size of one sequence in bytes."""
        return self.sequence_length * np.dtype(self.dtype).itemsize

    @property
    def shard_count(self) -> int:
        """Number of shards. Only the last one may be partially filled."""
        return math.ceil(self.sequences / self.sequences_per_shard)

    def read(self, start: int = 0, stop: int | None = None) -> Iterator[np.ndarray]:
        """Yield the sequences in slots ``[start, stop)`` in order, batched as 2D arrays with one sequence per row."""
        stop = self.sequences if stop is None else min(stop, self.sequences)
        fs, base_dir = _resolve_filesystem(self.path)
        while start < stop:
            shard_id, offset = divmod(start, self.sequences_per_shard)
            shard_stop = min(stop, (shard_id + 1) * self.sequences_per_shard)
            with fs.open_input_file(f"{base_dir}/{_shard_file_name(shard_id)}") as file:
                file.seek(offset * self.stride)
                for slot in range(start, shard_stop, _SEQUENCES_PER_READ):
                    count = min(_SEQUENCES_PER_READ, shard_stop - slot)
                    yield np.frombuffer(
                        file.read(count * self.stride), self.dtype
                    ).reshape(count, self.sequence_length)
            start = shard_stop

    def index(self, spark: SparkSession) -> DataFrame:
        """Load each ``slot``'s ``sequence`` number, unpadded ``n_tokens``, ``doc_ids`` and ``crc32`` checksum."""
        return spark.read.schema(_INDEX_SCHEMA).parquet(
            f"{self.path}/index", recursiveFileLookup=True
        )

    def checksums(self, spark: SparkSession) -> DataFrame:
        """Read all shards on the cluster and return each ``slot`` with the ``crc32`` of its stored bytes."""

        def compute_checksums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for start in chain.from_iterable(
                batch["id"].to_pylist() for batch in batches
            ):
                crcs = list(
                    map(
                        zlib.crc32,
                        chain.from_iterable(
                            self.read(start, start + self.sequences_per_shard)
                        ),
                    )
                )
                yield pa.record_batch(
                    {"slot": start + np.arange(len(crcs)), "crc32": crcs}
                )

        shard_starts_df = spark.range(
            0, self.sequences, self.sequences_per_shard, max(self.shard_count, 1)
        )
        return shard_starts_df.mapInArrow(
            compute_checksums, "slot bigint, crc32 bigint"
        )


def write_token_shards(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    key: str = "epoch-0",
    sequence_length: int = 2_048,
    sequences_per_shard: int = 8_192,
    separator: str = "<|endoftext|>",
    id_columns: Sequence[str] = ("doc_id",),
    waves: int = 4,
) -> TokenShards:
    """Tokenize ``docs`` and write the shards to ``path``, an absolute path or URI that must not already exist.

    Each row produces its tokens followed by ``separator``, so a null or empty text produces only the separator. Special
    tokens that appear literally in a text are encoded as plain text, so they cannot be mistaken for a row boundary.
    Rows are ordered by a hash of their text and ``id_columns``. Duplicates are kept, and are adjacent unless they
    differ in an ID column. Documents may span sequences and are never truncated: the last sequence of each stream is
    padded with separators. Changing ``key`` produces the same sequences in a different order.

    Shards are written in ``waves`` so that shuffle files hold only one wave's tokens at a time. Task retries are
    idempotent, and each file is moved to its final name only after it is fully written.
    """
    spark = docs.sparkSession
    fs, base_dir = _resolve_filesystem(path)
    if fs.get_file_info(base_dir).type != FileType.NotFound:
        raise FileExistsError(path)
    tokenizer = load_tokenizer(tokenizer_path)
    if not any(
        token.special and token.content == separator
        for token in tokenizer.get_added_tokens_decoder().values()
    ):
        raise ValueError(f"The tokenizer has no special token {separator!r}")
    separator_id = tokenizer.token_to_id(separator)
    dtype = "<u2" if max(tokenizer.get_vocab().values()) < 1 << 16 else "<u4"

    pack_partition = partial(
        _pack_stream,
        ByteBpe.shared(spark, tokenizer),
        sequence_length,
        separator_id,
        dtype,
    )
    packed_df = store(
        _partition_into_streams(docs, id_columns).mapInArrow(
            pack_partition, _PACKED_SCHEMA
        ),
        "packed-sequences",
    )
    shards = TokenShards(
        path,
        packed_df.count(),
        sequence_length,
        sequences_per_shard,
        dtype,
        separator_id,
        key,
    )
    slotted_df = _assign_slots(packed_df, FeistelPermutation(shards.sequences, key))

    fs.create_dir(f"{base_dir}/index")
    shard_id = expr(f"int(slot DIV {sequences_per_shard})")
    wave_size = max(
        math.ceil(shards.shard_count / waves), spark.sparkContext.defaultParallelism
    )
    for first_shard in range(0, shards.shard_count, wave_size):
        n_shards = min(wave_size, shards.shard_count - first_shard)
        wave_df = slotted_df.filter(
            shard_id.between(first_shard, first_shard + n_shards - 1)
        ).repartitionById(n_shards, shard_id - first_shard)
        index_df = wave_df.sortWithinPartitions("slot").mapInArrow(
            partial(write_shard, shards), _INDEX_SCHEMA
        )
        materialize_at(index_df, f"{path}/index/from-{first_shard}")
    with fs.open_output_stream(f"{base_dir}/{MANIFEST_FILE}") as manifest:
        manifest.write(json.dumps(asdict(shards), indent=2).encode())
    return shards


def to_arrow_uri(spark_uri: str) -> str:
    """Convert a Spark URI for PyArrow, escaping the spaces and percent signs that Spark treats literally."""
    scheme, _, rest = spark_uri.partition(":")
    return f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    return (
        (LocalFileSystem(), path)
        if path.startswith("/")
        else FileSystem.from_uri(to_arrow_uri(path))
    )


def _shard_file_name(shard_id: int) -> str:
    return f"shard-{shard_id:07d}.bin"


def _partition_into_streams(docs: DataFrame, id_columns: Sequence[str]) -> DataFrame:
    """Repartition documents into one partition per ``stream``, sorted in a deterministic pseudorandom order."""
    text_bytes = docs.agg(F.sum(octet_length(text_or_empty()))).first()[0] or 0
    n_streams = max(MIN_STREAMS, math.ceil(text_bytes / TEXT_BYTES_PER_STREAM))
    sort_key = xxhash64(*id_columns, text_or_empty())
    return (
        docs.select(
            col("doc_id").cast("bigint"),
            valid_utf8_text().alias("text"),
            sort_key.alias("turn"),
        )
        .withColumn("stream", pmod("turn", lit(n_streams)).cast("int"))
        .repartitionById(n_streams, "stream")
        .sortWithinPartitions("turn", "doc_id", "text")
    )


def _pack_stream(
    new_encoder: Callable[[], ByteBpe],
    length: int,
    separator_id: int,
    dtype: str,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pack one stream into sequences, buffering only the partial sequence's tokens and documents between chunks."""
    bpe, stream_id, sequence_offset = new_encoder(), None, 0
    bpe.tokenizer.encode_special_tokens = True
    tokens, doc_ends, doc_ids = (
        np.zeros(0, dtype),
        np.zeros(0, np.int64),
        pa.array([], pa.int64()),
    )

    def build_sequence_batch(n_tokens: int) -> pa.RecordBatch:
        starts = np.arange(0, n_tokens, length)
        ends = np.minimum(starts + length, n_tokens)
        rows = np.pad(
            tokens[:n_tokens], (0, -n_tokens % length), constant_values=separator_id
        ).reshape(-1, length)
        doc_ranges = zip(
            doc_ends.searchsorted(starts, "right"), doc_ends.searchsorted(ends) + 1
        )
        return pa.record_batch(
            {
                "stream": np.full(len(rows), stream_id, np.int32),
                "place": sequence_offset + np.arange(len(rows)),
                "n_tokens": (ends - starts).astype(np.int32),
                "doc_ids": pa.array(
                    [doc_ids[start:stop].to_pylist() for start, stop in doc_ranges],
                    pa.list_(pa.int64()),
                ),
                "tokens": pa.array([row.tobytes() for row in rows], pa.binary()),
            }
        )

    for batch in batches:
        stream_id = batch["stream"][0].as_py()
        for chunk in chunks(batch["text"]):
            token_ids = bpe.encode(batch["text"][chunk])
            text_ends = token_ids.offsets.to_numpy()[1:]
            doc_ends = np.append(
                doc_ends, len(tokens) + text_ends + np.arange(1, len(token_ids) + 1)
            )
            doc_ids = pa.concat_arrays([doc_ids, batch["doc_id"][chunk]])
            tokens = np.append(
                tokens,
                np.insert(
                    token_ids.values.to_numpy().astype(dtype), text_ends, separator_id
                ),
            )
            flush_size = len(tokens) - len(tokens) % length
            yield build_sequence_batch(flush_size)
            n_flushed_docs = doc_ends.searchsorted(flush_size, "right")
            tokens, doc_ends, doc_ids = (
                tokens[flush_size:],
                doc_ends[n_flushed_docs:] - flush_size,
                doc_ids[n_flushed_docs:],
            )
            sequence_offset += flush_size // length
    if len(tokens):
        yield build_sequence_batch(len(tokens))


def _assign_slots(packed_df: DataFrame, permutation: FeistelPermutation) -> DataFrame:
    """Assign global sequence numbers in stream order, then permute them into slots."""

    def permute_to_slots(sequence_ids: pa.Array) -> pa.Array:
        return pa.array(permutation.forward(sequence_ids.to_numpy()))

    stream_ends_df = running_total(
        packed_df.groupBy("stream").count(), ["stream"], col("count"), "end"
    )
    numbered_df = lookup_join(
        packed_df, materialize_lookup_table(stream_ends_df), "stream"
    ).withColumn("sequence", expr("end - count + place"))
    slot = arrow_udf(permute_to_slots, "bigint").asNondeterministic()("sequence")
    return numbered_df.select(
        slot.alias("slot"), "sequence", "n_tokens", "doc_ids", "tokens"
    )


def write_shard(
    shards: TokenShards, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write the sorted sequences of one shard and yield their index rows.

    An interrupted task attempt deletes its temporary file, so it cannot overwrite another attempt's complete shard.
    """
    fs, base_dir = _resolve_filesystem(shards.path)
    first_batch = next(batches)
    shard_id = first_batch["slot"][0].as_py() // shards.sequences_per_shard
    n_remaining = min(
        shards.sequences_per_shard,
        shards.sequences - shard_id * shards.sequences_per_shard,
    )
    temp_path = f"{base_dir}/.unfinished-{uuid.uuid4().hex}"
    file = fs.open_output_stream(temp_path)
    try:
        with file:
            for batch in chain([first_batch], batches):
                sequences = batch["tokens"].to_pylist()
                file.writelines(sequences)
                n_remaining -= len(sequences)
                checksums = pa.array(map(zlib.crc32, sequences), pa.int64())
                yield batch.drop_columns("tokens").append_column("crc32", checksums)
        if n_remaining:
            raise OSError(f"Shard {shard_id} lacks {n_remaining} of its sequences")
    except BaseException:
        fs.delete_file(temp_path)
        raise
    fs.move(temp_path, f"{base_dir}/{_shard_file_name(shard_id)}")
