"""Normalise texts into lowercase templates with typed placeholders for numbers, units and names.

"Alice buys 3 kg of rice" and "Bob Lee buys twenty five lbs of rice" both become "NAME buys NUMBER
UNIT of rice". Names are detected only by capitalisation, which can differ between duplicates, so
every text has two variants: one with name placeholders and one that treats names as plain words.
A third, literal variant covers texts of mostly numbers and units, with too few words for either.
"""

import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from shelfledger.llm.word_cache import WordCache, kept_by_worker

# Spelled-out numbers.
NUMBER_WORDS = frozenset(
    """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen""".split()
)
# Units of currency, percentage, length, mass, volume, time, speed and angle.
UNITS = frozenset(
    """$ € £ ¥ ₹ dollar dollars euro euros cent cents rupee rupees yen % percent
    mm cm m km meter meters metre metres centimeter centimeters centimetre centimetres kilometer
    kilometers kilometre kilometres inch inches ft foot feet yard yards mile miles
    mg g kg gram grams kilogram kilograms oz ounce ounces lb lbs pound pounds ton tons
    ml l liter liters litre litres cup cups pint pints gallon gallons
    second seconds minute minutes hour hours day days week weeks month months year years
    mph kph ° degree degrees""".split()
)
# Gendered pronouns, which can change when a name is substituted.
PRONOUNS = frozenset("he she him her his hers himself herself".split())
# Common sentence starters, which are not treated as names when capitalised.
SENTENCE_STARTERS = frozenset(
    """a an the this that these those each every all some i we you it they there if when while after
    before then so but and or in on at to for of from with by as how what which who why where is are
    was were do does did find calculate compute solve suppose let given""".split()
)

# Hash seed for the literal variant, which uses no placeholders.
LITERAL = 2 << 32

_WORD, _NUMBER, _UNIT, _NAME, _BREAK = range(5)
_KIND_BITS = 7
# Matches a number, a single Chinese or Japanese character, a word, or any other non-space character.
_TOKEN = re.compile(r"\d+(?:[.,]\d+)*|[\u3040-\u9fff]|[^\W\d_\u3040-\u9fff]+|[^ \t]")
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class TemplateBatch:
    """Templates for a batch of texts; text ``i`` spans ``offsets[i]:offsets[i + 1]``.

    ``symbols`` holds each word's hash and each placeholder's type. ``values`` holds the hash of the
    token each placeholder replaced, and ``types`` distinguishes words from slots. In the literal
    variant, a slot's symbol is its value.
    """

    symbols: np.ndarray
    values: np.ndarray
    types: np.ndarray
    offsets: np.ndarray
    seed: int

    def window_keys(self, size: int) -> np.ndarray:
        """Hash each sliding window of ``size`` symbols."""
        n_windows = max(len(self.symbols) - size + 1, 0)
        keys = np.full(n_windows, self.seed, np.uint64)
        for offset in range(size):
            keys += self.symbols[offset : offset + n_windows]
            keys *= _MULTIPLIER
        return keys

    def windows(
        self, starts: np.ndarray, size: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each window's start, text index and slot values (0 for words).

        Windows that cross a text boundary are dropped.
        """
        text_indices = np.searchsorted(self.offsets, starts, "right") - 1
        in_bounds = starts + size <= self.offsets[text_indices + 1]
        positions = starts[in_bounds, None] + np.arange(size)
        slot_values = np.where(
            self.types[positions] != _WORD, self.values[positions], 0
        )
        return starts[in_bounds], text_indices[in_bounds], slot_values


def build_template_batches(
    texts: pa.Array, literal: bool = False
) -> Iterator[TemplateBatch]:
    """Yield both template variants, plus the literal variant if ``literal`` is set.

    Texts must be non-null. Punctuation is dropped from all variants.
    """
    codes, offsets = kept_by_worker(_get_word_cache).encode_texts(texts, _BREAK)
    kinds = codes.astype(np.uint8) & _KIND_BITS
    hashes = codes | _KIND_BITS
    kinds_without_names = kinds * (kinds != _NAME)
    for seed, variant_kinds in enumerate((kinds, kinds_without_names)):
        # Merge adjacent placeholders of the same type into one slot, e.g. "twenty five", "Bob Lee".
        keep_mask = variant_kinds != _BREAK
        keep_mask[:-1] &= (variant_kinds[:-1] == _WORD) | (
            variant_kinds[:-1] != variant_kinds[1:]
        )
        positions = np.flatnonzero(keep_mask)
        values = hashes[positions]
        types = variant_kinds[positions]
        symbols = np.where(types == _WORD, values, types)
        yield TemplateBatch(
            symbols, values, types, np.searchsorted(positions, offsets), seed << 32
        )
    if literal:
        positions = np.flatnonzero(kinds != _BREAK)
        values = hashes[positions]
        types = kinds_without_names[positions]
        yield TemplateBatch(
            values, values, types, np.searchsorted(positions, offsets), LITERAL
        )


def _get_word_cache() -> WordCache:
    return WordCache(
        lambda pieces: pa.array(map(_codes, pieces), pa.list_(pa.uint64()))
    )


def _codes(piece: str) -> list[int]:
    """Encode each token as a hash of its case-folded form, with its kind in the low bits."""
    codes = []
    for token in _TOKEN.findall(unicodedata.normalize("NFKC", piece)):
        word, kind = token.casefold(), _WORD
        if token[0].isdigit() or word in NUMBER_WORDS:
            kind = _NUMBER
        elif word in UNITS:
            kind = _UNIT
        elif not token.isalnum():
            kind = _BREAK
        elif word in PRONOUNS:
            word = "<pronoun>"
        elif token[0].isupper() and word not in SENTENCE_STARTERS:
            kind = _NAME
        codes.append(xxh3_64_intdigest(word.encode()) & ~_KIND_BITS | kind)
    return codes
