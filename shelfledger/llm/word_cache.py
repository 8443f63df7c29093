"""Encode texts as numeric arrays, caching the expensive encoding step per distinct word."""

from collections.abc import Callable, Sequence
from functools import lru_cache
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfledger.llm.batches import lengths_to_offsets

# Punctuation that is split from the preceding word. Excludes characters used in special tokens.
PUNCTUATION = b',.;:!?")*#$%&/'

# UTF-8 lead bytes of non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_PIECES_PER_CALL = 512
# In scripts written without spaces, a piece can be an entire text, which is not worth caching.
_MAX_WORD_BYTES = 48

T = TypeVar("T")


@lru_cache(maxsize=1)
def kept_by_worker(make_encoder: Callable[..., T], *arguments: str) -> T:
    """Return an encoder cached across tasks in this worker process until another is requested."""
    return make_encoder(*arguments)


class WordCache:
    """Encoder that splits texts into pieces and caches up to ``capacity`` word-sized pieces.

    A piece is roughly a word with its leading space, or the punctuation after a word. ``encode``
    takes a list of pieces and returns a list of numeric codes for each.
    """

    def __init__(
        self, encode: Callable[[Sequence[str]], pa.ListArray], capacity: int = 1_000_000
    ):
        self._encode = encode
        self._capacity = capacity
        self._pieces = pa.array([], pa.string())
        self._codes = encode([])

    def encode_texts(
        self, texts: pa.Array, end_code: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened codes, with ``end_code`` after each text, and per-text offsets."""
        pieces, piece_offsets = _split_into_pieces(texts)
        dict_encoded = pieces.dictionary_encode()
        codes = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        offsets = codes.offsets.to_numpy()[piece_offsets]
        flat_codes = np.insert(codes.values.to_numpy(), offsets[1:], end_code)
        return flat_codes, offsets + np.arange(len(offsets))

    def _look_up(self, pieces: pa.Array) -> pa.ListArray:
        if len(self._pieces) > self._capacity:
            # Frequent pieces tend to be cached early, so evict the newer half.
            self._pieces = self._pieces[: self._capacity // 2]
            self._codes = self._codes[: self._capacity // 2]
        input_indices = (
            pc.index_in(self._pieces, value_set=pieces).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(input_indices >= 0)
        code_indices = np.full(len(pieces), -1)
        code_indices[input_indices[hits]] = hits

        misses = np.flatnonzero(code_indices < 0)
        is_cacheable = pc.binary_length(pieces).to_numpy()[misses] <= _MAX_WORD_BYTES
        misses = np.concatenate([misses[is_cacheable], misses[~is_cacheable]])
        code_indices[misses] = len(self._pieces) + np.arange(len(misses))
        uncached = pieces.take(misses)
        batches = (
            uncached.slice(i, _PIECES_PER_CALL)
            for i in range(0, len(uncached), _PIECES_PER_CALL)
        )
        new_codes = [
            self._encode(batch.to_numpy(zero_copy_only=False)) for batch in batches
        ]
        codes = pa.concat_arrays([self._codes, *new_codes])
        self._pieces = pa.concat_arrays([self._pieces, uncached[: is_cacheable.sum()]])
        self._codes = codes[: len(self._pieces)]
        return codes.take(code_indices)


def _split_into_pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all pieces in order, and each text's offset into them followed by the total count.

    Texts are split before a space followed by a visible character, on both sides of a newline
    followed by an ASCII letter, and between an ASCII letter and a ``PUNCTUATION`` character. Words,
    numbers and symbol runs stay intact; a whitespace run is split only before its last character.
    """
    texts = texts.cast(pa.string())
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    _, offsets_buffer, data_buffer = texts.buffers()
    start = np.frombuffer(offsets_buffer, np.int32)[texts.offset]
    data = np.frombuffer(data_buffer, np.uint8)[start : start + offsets[-1]]

    is_visible = data > ord(" ")
    for lead_byte in _UNICODE_SPACE_LEAD_BYTES:
        is_visible &= data != lead_byte
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_punctuation = np.zeros(len(data), bool)
    for byte in PUNCTUATION:
        is_punctuation |= data == byte
    is_line_boundary = (data[:-1] == ord("\n")) & is_letter[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = is_line_boundary | ((data[:-1] == ord(" ")) & is_visible[1:])
    is_boundary[1:-1] |= is_line_boundary | (is_letter[:-1] & is_punctuation[1:])
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary).astype(np.int32)
    pieces = pa.StringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)
    )
    return pieces, np.searchsorted(bounds, offsets.astype(np.int32))
