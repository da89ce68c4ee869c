"""The pre-tokens of a byte-level BPE tokenizer inside a task: cutting texts into them, and tables of their lengths.

A pre-token is a run of letters, of digits or of other signs with at most one space before it, a run of white space, or
an English contraction. No token reaches from one pre-token into the next.
"""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from sparkmine.llm.byte_bpe import get_bytes_and_offsets

# A key is two machine words: the bytes of a pre-token, and in the last byte their number.
MAX_KEY_BYTES = 15

_SLOT_BYTES = 17
# What Python spends on an entry of a dictionary besides its characters.
_ENTRY_BYTES = 100

# What the splitting pattern of byte-level BPE joins to an apostrophe before it.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
# A letter, a digit and another sign. A character that continues none of them is white space.
_CHAR_CLASS_EXAMPLES = "a1!"
_WHITE, _UNSEEN = len(_CHAR_CLASS_EXAMPLES), -1

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# Odd multipliers that spread the two words of a key over the high bits of its hash.
_HASH_MULTIPLIERS = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


class PreTokenSplitter:
    """Cuts many texts at once exactly where the tokenizer would.

    The tokenizer is asked once about each character that turns up, so the two cannot disagree on a Unicode version.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._kinds = np.full(sys.maxunicode + 1, _UNSEEN, np.int8)

    def split(self, texts: pa.Array) -> pa.ListArray:
        """The pre-tokens of valid texts that are not null and hold no special token. No bytes are copied."""
        data, bounds = get_bytes_and_offsets(texts)
        kinds = self._kinds_of_bytes(data)
        is_cut = np.ones(len(data) + 1, bool)
        is_cut[1:-1] = kinds[1:] != kinds[:-1]

        # White space gives up its last character if the text goes on. A space then joins what follows it.
        is_cut[bounds] = False
        last = np.flatnonzero(is_cut[1:] & (kinds == _WHITE))
        is_cut[last + 1] = data[last] != ord(" ")
        while (is_inner_byte := data[last] & 0xC0 == 0x80).any():
            last -= is_inner_byte
        is_cut[last] = is_cut[bounds] = True

        apostrophes = np.flatnonzero(is_cut[:-1] & (data == ord("'")))
        room = bounds[bounds.searchsorted(apostrophes, "right")] - apostrophes - 1
        for ending in _CONTRACTIONS:
            found = apostrophes[room >= len(ending)]
            for place, letter in enumerate(ending, 1):
                found = found[data[found + place] == letter]
            is_cut[found + 1], is_cut[found + 1 + len(ending)] = False, True

        cuts = np.flatnonzero(is_cut).astype(np.int32)
        pre_tokens = pa.StringArray.from_buffers(
            len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(data)
        )
        return pa.ListArray.from_arrays(cuts.searchsorted(bounds), pre_tokens)

    def _kinds_of_bytes(self, data: np.ndarray) -> np.ndarray:
        kinds = self._kinds_of(np.arange(0x100)).take(data)
        wide = np.flatnonzero(data >= 0x80)
        code_points = np.frombuffer(
            data[wide].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        kinds[wide] = self._kinds_of(code_points)[np.cumsum(data[wide] >= 0xC0) - 1]
        return kinds

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        split = self._tokenizer.pre_tokenizer.pre_tokenize_str
        for point in set(code_points[self._kinds[code_points] == _UNSEEN].tolist()):
            continued = (
                kind
                for kind, first in enumerate(_CHAR_CLASS_EXAMPLES)
                if len(split(first + chr(point))) == 1
            )
            self._kinds[point] = next(continued, _WHITE)
        return self._kinds[code_points]


class LengthTable:
    """A hash table with linear probing, from pre-tokens to their numbers of tokens, that is at most half full.

    A slot holds the pre-token itself and not a hash of it, so a lookup is never wrong. Length 0 marks a free slot.
    """

    def __init__(self, capacity: int) -> None:
        slots = 2 << max(capacity - 1, 0).bit_length()
        self.keys = np.zeros((2, slots), np.uint64)
        self.lengths = np.zeros(slots, np.uint8)
        self.capacity, self.size = capacity, 0

    @classmethod
    def of(cls, pre_tokens: pa.Array, lengths: np.ndarray) -> "LengthTable":
        """A table of just these pre-tokens."""
        table = cls(len(pre_tokens))
        table.add(pre_tokens, lengths)
        return table

    def add(self, pre_tokens: pa.Array, lengths: np.ndarray) -> None:
        """Add distinct new pre-tokens of up to ``MAX_KEY_BYTES``. The first get the slots that are probed first."""
        if self.size + len(pre_tokens) > self.capacity:
            raise ValueError(f"The table holds only {self.capacity} pre-tokens")
        keys = _pack_keys(pre_tokens)
        waiting = np.arange(len(pre_tokens))
        slots = self._home_slots(keys)
        while len(waiting):
            wanted, firsts = np.unique(slots, return_index=True)
            placed = firsts[self.lengths[wanted] == 0]
            self.keys[:, slots[placed]] = keys[:, waiting[placed]]
            self.lengths[slots[placed]] = lengths[waiting[placed]]
            waiting = np.delete(waiting, placed)
            slots = (np.delete(slots, placed) + 1) % len(self.lengths)
        self.size += len(pre_tokens)

    def get(self, pre_tokens: pa.Array) -> np.ndarray:
        """The number of tokens of each pre-token, or 0 if the table lacks it."""
        keys = _pack_keys(pre_tokens)
        found = np.zeros(len(pre_tokens), np.int64)
        waiting = np.arange(len(pre_tokens))
        slots = self._home_slots(keys)
        while len(waiting):
            lengths = self.lengths.take(slots)
            is_same = (self.keys[0].take(slots) == keys[0]) & (
                self.keys[1].take(slots) == keys[1]
            )
            found[waiting] = lengths * is_same
            again = np.flatnonzero(~is_same & (lengths > 0))
            waiting = waiting[again]
            keys = keys[:, again]
            slots = (slots[again] + 1) % len(self.lengths)
        return found

    def _home_slots(self, keys: np.ndarray) -> np.ndarray:
        hashes = keys[0] * _HASH_MULTIPLIERS[0] + keys[1] * _HASH_MULTIPLIERS[1]
        return (hashes >> (65 - len(self.lengths).bit_length())).astype(np.int64)


class LengthCache:
    """Remembers the lengths of pre-tokens in about ``max_bytes``, and starts afresh when these are used up.

    Three quarters go to a ``LengthTable``, and the rest to a dictionary of the pre-tokens that are too long for one.
    """

    def __init__(self, max_bytes: int) -> None:
        self._short = LengthTable(
            1 << (3 * max_bytes // (16 * _SLOT_BYTES)).bit_length()
        )
        self._long: dict[str, int] = {}
        self._long_bytes = 0
        self._max_long_bytes = max_bytes // 4

    def get(self, pre_tokens: pa.Array) -> np.ndarray:
        """The number of tokens of each pre-token, or 0 if it is not remembered."""
        found = self._short.get(pre_tokens)
        long = np.flatnonzero(~fits_key(pre_tokens))
        found[long] = [
            self._long.get(pre_token, 0)
            for pre_token in pre_tokens.take(long).to_pylist()
        ]
        return found

    def add(self, pre_tokens: pa.Array, lengths: np.ndarray) -> None:
        """Remember distinct pre-tokens that ``get`` did not know."""
        is_short = fits_key(pre_tokens)
        short = np.flatnonzero(is_short)[: self._short.capacity]
        long = pre_tokens.filter(~is_short)
        if self._short.size + len(short) > self._short.capacity:
            self._short = LengthTable(self._short.capacity)
        if self._long_bytes > self._max_long_bytes:
            self._long, self._long_bytes = {}, 0
        self._short.add(pre_tokens.take(short), lengths[short])
        self._long.update(zip(long.to_pylist(), lengths[~is_short].tolist()))
        self._long_bytes += long.nbytes + _ENTRY_BYTES * len(long)


def fits_key(pre_tokens: pa.Array) -> np.ndarray:
    """Whether each pre-token is short enough for a ``LengthTable``."""
    return pc.binary_length(pre_tokens).to_numpy() <= MAX_KEY_BYTES


def _pack_keys(pre_tokens: pa.Array) -> np.ndarray:
    """The two words of each key. A longer pre-token gets a size that no table holds."""
    data, bounds = get_bytes_and_offsets(pre_tokens)
    starts = bounds[:-1]
    sizes = np.minimum(np.diff(bounds), MAX_KEY_BYTES + 1)
    word_at = np.ndarray(
        len(data) + 9, "<u8", np.append(data, np.zeros(16, np.uint8)), strides=1
    )
    first = word_at[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
    rest = word_at[starts + 8] & _LOW_BYTE_MASKS[np.clip(sizes - 8, 0, 7)]
    return np.stack([first, rest | sizes.astype(np.uint64) << 56])
