"""Word tokenization, as column expressions and as array operations within a task. Splits on ASCII whitespace."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_extract_all,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))

# Approximate amount of text a task processes at a time. Its intermediate arrays use about 20x as much memory.
CHUNK_BYTES = 4 << 20
SMALL_CHUNK_BYTES = 1 << 20


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def valid_utf8_text() -> Column:
    """Return ``text_or_empty`` with invalid UTF-8 sequences replaced by U+FFFD."""
    return make_valid_utf8(text_or_empty())


def split_words(text: Column) -> Column:
    """Split a text into an array of words, preserving order."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices that divide a batch into chunks of about ``chunk_bytes``, without splitting any text."""
    lengths = pc.binary_length(texts).to_numpy()
    chunk_ids = (np.cumsum(lengths, dtype=np.int64) - lengths) // chunk_bytes
    for start, stop in pairwise(
        [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(texts)]
    ):
        yield slice(start, stop)


def lean_chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield small chunks of whole texts, releasing unused memory to the OS after each one.

    A reused Python worker would otherwise retain its peak memory allocation through all later stages.
    """
    for chunk in chunks(texts, SMALL_CHUNK_BYTES):
        yield texts[chunk]
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()


@dataclass(frozen=True)
class Words:
    """The flattened, dictionary-encoded words of a batch of texts.

    Word ``i`` is ``vocabulary[codes[i]]`` and belongs to text ``rows[i]``. Text ``r`` spans the words from
    ``bounds[r]`` (inclusive) to ``bounds[r + 1]`` (exclusive).
    """

    vocabulary: pa.Array
    codes: np.ndarray
    rows: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize non-null texts into words."""
        return cls.from_pieces(pc.ascii_split_whitespace(texts))

    @classmethod
    def from_pieces(cls, token_lists: pa.ListArray) -> "Words":
        """Build from texts that are already tokenized, for example into lines. Blank tokens are dropped."""
        tokens = token_lists.flatten()
        is_non_blank = pc.and_not(pc.not_equal(tokens, ""), pc.ascii_is_space(tokens))
        rows = pc.list_parent_indices(token_lists).filter(is_non_blank).to_numpy()
        encoded = tokens.filter(is_non_blank).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            rows,
            rows.searchsorted(np.arange(len(token_lists) + 1)),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def sum_per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integer values within each text."""
        return np.diff(np.append(0, np.cumsum(values, dtype=np.int64))[self.bounds])

    def distinct_per_text(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row index, word code and term frequency of each distinct word in each text."""
        vocab_size = max(len(self.vocabulary), 1)
        pair_keys, frequencies = np.unique(
            self.rows * vocab_size + self.codes, return_counts=True
        )
        return pair_keys // vocab_size, pair_keys % vocab_size, frequencies

    def window_starts(self, window_size: int) -> np.ndarray:
        """Return the start index of every window of ``window_size`` words that lies within a single text."""
        end_rows = self.rows[window_size - 1 :]
        return np.flatnonzero(self.rows[: len(end_rows)] == end_rows)

    def window_hashes(
        self, starts: np.ndarray, window_size: int, seed: int = 0
    ) -> np.ndarray:
        """Return the Rabin-Karp hash of each window: a polynomial of its word hashes, modulo 2**64.

        The rolling hash uses prefix sums, so its cost does not depend on ``window_size``. Different seeds give
        independent hashes.
        """
        vocab_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        word_hashes = np.array(
            [xxhash.xxh3_64_intdigest(word, seed) for word in vocab_bytes], np.uint64
        )
        # A base congruent to 5 mod 8 is invertible modulo 2**64 and has the maximum period.
        base = xxhash.xxh3_64_intdigest(b"", seed) & ~7 | 5
        prefix_sums = np.zeros(len(self.codes) + 1, np.uint64)
        np.cumsum(
            word_hashes[self.codes] * _powers(base, len(self.codes)),
            out=prefix_sums[1:],
        )
        return (prefix_sums[starts + window_size] - prefix_sums[starts]) * _powers(
            pow(base, -1, 1 << 64), len(self.codes)
        )[starts]


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
