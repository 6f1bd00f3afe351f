"""Template extraction that replaces numbers, names and units with typed placeholders."""

from collections.abc import Collection, Iterator
from dataclasses import dataclass
from enum import IntEnum

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillstar.llm.batches import (
    Words,
    lengths_to_offsets,
    extend_hash,
    to_numpy_mask,
    hash_strings,
    concat_ranges,
)
from tillstar.llm.gazetteers import GIVEN_NAMES

NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()

# Units of currency, length, mass, volume, time, etc. Spelled-out units also match with a plural s.
UNIT_WORDS = """
    dollar cent euro pound yen rupee peso millimeter centimeter meter kilometer millimetre
    centimetre metre kilometre inch inches foot feet yard mile acre hectare milligram gram kilogram
    ton tonne ounce milliliter liter millilitre litre gallon quart pint cup second minute hour day
    week month year degree percent calorie joule watt volt
""".split()
UNIT_SYMBOLS = (
    "$ € £ ¥ % ° usd eur gbp mm cm m km ft mg g kg lb lbs oz ml l mph kph".split()
)

# Words that are capitalised at the start of a sentence and should not be mistaken for names.
SENTENCE_STARTERS = """
    a after all an and as at before but by calculate each every find for from given how i if in it
    of on so suppose that the then there these this to we what when where which while who why with
""".split()

# Changing a name often changes the pronouns too, so these are normalised to a single token.
PRONOUNS = "he she they him her them his hers their".split()

_UNITS = [*UNIT_SYMBOLS, *UNIT_WORDS, *(f"{word}s" for word in UNIT_WORDS)]
_TOKEN_OR_OTHER_PATTERN = r"(?s)(\pN+(?:[.,]\pN+)*|[\pL\pM]+|[\p{Sc}%°])|."
_WINDOW_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class SlotType(IntEnum):
    NONE = 0
    NUMBER = 1
    NAME = 2
    UNIT = 3


@dataclass(frozen=True)
class Tokens:
    """Flattened tokens for a batch of texts, stored as lowercased-token hashes and slot types."""

    values: np.ndarray
    slots: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Tokens":
        """Tokenize into letter runs, numbers and unit symbols. Other characters are delimiters."""
        words = Words.split(texts)
        tokens = Words.split(_separate_tokens(words.distinct))
        lowercased = pc.utf8_lower(tokens.distinct)
        hashes = hash_strings(lowercased)
        hashes[_is_in(lowercased, PRONOUNS)] = hash_strings(pa.array(PRONOUNS[:1]))
        token_counts = tokens.lengths[words.codes]
        codes = tokens.codes[concat_ranges(tokens.bounds[words.codes], token_counts)]
        slots = _classify_slots(tokens.distinct, lowercased)
        return cls(
            hashes[codes], slots[codes], lengths_to_offsets(token_counts)[words.bounds]
        )

    def windows(
        self, widths: Collection[int], templated: bool
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each width and its sliding-window hashes, including windows that span texts."""
        placeholders = extend_hash(0, np.arange(len(SlotType)))
        token_hashes = self.values.copy()
        if templated:
            slot_indices = np.flatnonzero(self.slots)
            token_hashes[slot_indices] = placeholders[self.slots[slot_indices]]
        window_hashes = np.full(len(token_hashes) + 1, 1 + templated, np.uint64)
        for width in range(1, max(widths, default=0) + 1):
            window_hashes = (
                window_hashes[:-1] * _WINDOW_HASH_MULTIPLIER + token_hashes[width - 1 :]
            )
            if width in widths:
                yield width, window_hashes


def _separate_tokens(words: pa.Array) -> pa.Array:
    """Insert spaces between tokens. Most words are purely alphabetic and skip the regex."""
    words = pc.ascii_trim(words, ".,;:!?")
    needs_split = pc.invert(pc.utf8_is_alpha(words))
    spaced = pc.replace_substring_regex(
        words.filter(needs_split), _TOKEN_OR_OTHER_PATTERN, r"\1 "
    )
    return pc.replace_with_mask(words, needs_split, spaced)


def _classify_slots(tokens: pa.Array, lowercased: pa.Array) -> np.ndarray:
    is_capitalised = to_numpy_mask(pc.utf8_is_title(tokens)) & ~_is_in(
        lowercased, SENTENCE_STARTERS + PRONOUNS
    )
    is_numeric = to_numpy_mask(
        pc.utf8_is_numeric(pc.utf8_slice_codeunits(tokens, 0, 1))
    )
    slot_masks = {
        SlotType.NUMBER: is_numeric | _is_in(lowercased, NUMBER_WORDS),
        SlotType.UNIT: _is_in(lowercased, _UNITS),
        SlotType.NAME: is_capitalised | _is_in(lowercased, GIVEN_NAMES),
    }
    return np.select(list(slot_masks.values()), list(slot_masks), SlotType.NONE).astype(
        np.int8
    )


def _is_in(words: pa.Array, vocabulary: list[str]) -> np.ndarray:
    return to_numpy_mask(pc.is_in(words, pa.array(vocabulary, words.type)))
