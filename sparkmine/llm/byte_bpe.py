"""Applies a byte-level BPE tokenizer from the ``tokenizers`` library to Arrow arrays within a Spark task."""

import os
from collections.abc import Callable
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, models, pre_tokenizers

from sparkmine.llm.words import IS_SPACE, chunks

# Bytes that byte-level vocabularies map to their own code point. The rest map to consecutive code points from 256.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# In UTF-8, the second-to-last byte of every non-ASCII whitespace character is one of these.
_MAY_PRECEDE_SPACE = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xC2])

_CACHED_WORDS = 750_000
_WORDS_PER_CALL = 256
_CALLS_PER_BATCH = 64


def load_tokenizer(path: str) -> Tokenizer:
    """Load a tokenizer file on the driver and validate that its encodings can be split and merged exactly."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    model = tokenizer.model
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if not (
        isinstance(model, models.BPE)
        and not (
            model.dropout
            or model.continuing_subword_prefix
            or model.end_of_word_suffix
            or tokenizer.normalizer
        )
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and all(
            tokenizer.token_to_id(char) is not None for char in pre_tokenizer.alphabet()
        )
        and not any(
            t.lstrip or t.rstrip or t.single_word or t.content.split() != [t.content]
            for t in added_tokens
        )
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return tokenizer


def get_token_bytes(tokenizer: Tokenizer) -> pa.Array:
    """Return the raw bytes of each token, indexed by token id."""
    non_printable = sorted(set(range(256)).difference(_PRINTABLE_BYTES))
    char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
        chr(256 + n): byte for n, byte in enumerate(non_printable)
    }
    vocabulary = tokenizer.get_vocab()
    token_bytes = [b""] * (max(vocabulary.values()) + 1)
    added_tokens = tokenizer.get_added_tokens_decoder()
    for token, token_id in vocabulary.items():
        token_bytes[token_id] = (
            token.encode()
            if token_id in added_tokens
            else bytes(map(char_to_byte.__getitem__, token))
        )
    return pa.array(token_bytes, pa.binary())


class ByteBpe:
    """Encodes and decodes exactly as the tokenizer does, without adding or skipping special tokens.

    No token spans a word and the whitespace after it, so texts are split at word ends and encodings are cached per
    word within the task. Only cache misses go to the tokenizer, which is several times slower than a lookup.
    """

    def __init__(
        self,
        tokenizer: Tokenizer,
        token_bytes: pa.Array,
        cached_words: int = _CACHED_WORDS,
    ) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = tokenizer
        self.spellings = token_bytes
        self._lengths = pc.binary_length(token_bytes).to_numpy()
        self._cached_words = cached_words
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], pa.list_(pa.int32()))

    @classmethod
    def shared(
        cls,
        spark: SparkSession,
        tokenizer: Tokenizer,
        cached_words: int = _CACHED_WORDS,
    ) -> Callable[[], "ByteBpe"]:
        """Broadcast a tokenizer and return a factory that each task calls to create its own encoder."""
        broadcast = spark.sparkContext.broadcast(
            (tokenizer, get_token_bytes(tokenizer))
        )
        return lambda: cls(*broadcast.value, cached_words)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts to token ids. The input must not contain nulls."""
        return pa.concat_arrays(
            [
                self._encode_chunk(texts[chunk].cast(pa.string()))
                for chunk in chunks(texts)
            ]
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode lists of token ids to text, replacing invalid UTF-8 with U+FFFD. Null and unknown ids are skipped."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        list_offsets = np.append(
            0, np.cumsum(ids.value_lengths().fill_null(0).to_numpy())
        )
        valid_ids = pa.array(
            flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self.spellings))
        )
        data, byte_offsets = get_bytes_and_offsets(self.spellings.take(valid_ids))
        return pa.array(
            [
                str(data[a:b], "utf-8", "replace")
                for a, b in pairwise(byte_offsets[list_offsets])
            ],
            pa.string(),
        )

    def reencode(self, ids: np.ndarray) -> np.ndarray:
        """Decode ``ids`` and re-encode the text as a single sequence. The ids must form complete UTF-8 characters."""
        text = str(get_bytes_and_offsets(self.spellings.take(ids))[0], "utf-8")
        return np.array(
            self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            np.int32,
        )

    def starts_character(self, token_id: int) -> bool:
        """Return whether the token starts on a UTF-8 character boundary."""
        return self.spellings[token_id].as_py()[0] & 0xC0 != 0x80

    def _encode_chunk(self, texts: pa.Array) -> pa.ListArray:
        data, text_offsets = get_bytes_and_offsets(texts)
        is_boundary = _word_end_mask(data)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
        ).dictionary_encode()
        ids_by_word = self._cached_ids(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(
            ids_by_word.offsets.take(word_offsets.searchsorted(text_offsets)),
            ids_by_word.values,
        )

    def _cached_ids(self, distinct_words: pa.Array) -> pa.ListArray:
        """Return each word's token ids, encoding only cache misses.

        The hash table is built on the input words and probed with the cache, which keeps it far smaller than the
        reverse would.
        """
        match_indices = pc.index_in(self._words, distinct_words)
        hits = match_indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(distinct_words)), hits)
        new_ids = self._encode_words(distinct_words.take(misses))
        all_ids = pa.concat_arrays(
            [self._word_ids.filter(match_indices.is_valid()), new_ids]
        )
        # Words seen first tend to be the most frequent, so nothing is evicted once the cache is full.
        if len(self._words) < self._cached_words:
            self._words = pa.concat_arrays([self._words, distinct_words.take(misses)])
            self._word_ids = pa.concat_arrays([self._word_ids, new_ids])
        return all_ids.take(np.argsort(np.append(hits, misses)))

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode many words per tokenizer call, concatenating them wherever that preserves the word boundary."""
        data, offsets = get_bytes_and_offsets(words)
        is_break = ~_word_end_mask(data)[offsets]
        is_break[::_WORDS_PER_CALL] = True
        segments = [
            str(data[start:end], "utf-8") for start, end in pairwise(offsets[is_break])
        ]
        encodings = chain.from_iterable(
            self.tokenizer.encode_batch_fast(
                segments[start : start + _CALLS_PER_BATCH], add_special_tokens=False
            )
            for start in range(0, len(segments), _CALLS_PER_BATCH)
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int32
        )
        return pa.ListArray.from_arrays(
            np.cumsum(self._lengths[ids]).searchsorted(offsets, "right"), ids
        )


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array, and the offsets that delimit its values."""
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(values) + 1, 4 * values.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _word_end_mask(data: np.ndarray) -> np.ndarray:
    """Flag each offset in ``[0, len(data)]`` where ASCII whitespace follows a character that cannot be whitespace."""
    is_space = IS_SPACE[data]
    may_be_space = data <= 0x20
    may_be_space[1:] |= _MAY_PRECEDE_SPACE[data[:-1]] & (data[1:] >= 0x80)
    is_word_end = np.zeros(len(data) + 1, bool)
    is_word_end[1:-1] = is_space[1:] & ~may_be_space[:-1]
    return is_word_end
