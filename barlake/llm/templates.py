"""Convert texts to templates: lowercase words, with typed placeholders for what differs between question variants.

"Tom drives 60 km. How far does he get?" and "Ana Lopez drives twenty five miles; how far does she get" both become
``NAME drives NUMBER UNIT how far does PRONOUN get``. Punctuation and whitespace are dropped.
"""

from enum import IntEnum
from typing import NamedTuple

import numpy as np

from barlake.llm.arrays import is_group_start, splitmix64, span_hashes, values_at
from barlake.llm.text import CharClass, TextBatch, Tokens


class SlotType(IntEnum):
    """The type of a placeholder, or ``NONE`` for a literal word."""

    NONE = 0
    NUMBER = 1
    UNIT = 2
    NAME = 3
    PRONOUN = 4


# Numbers written out in English.
_NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion
dozen"""

# Units of length, mass, volume, time, money, etc. Matched only after a number, with an optional plural "s".
_UNIT_WORDS = """mm cm m km millimeter centimeter meter kilometer millimetre centimetre metre kilometre inch inches foot
feet ft yard mile mg g kg gram kilogram ton tonne ounce oz pound lb ml l liter litre gallon cup second sec minute min
hour h hr day week month year cent dollar euro yen rupee percent degree mph kph volt watt joule"""

# Symbols treated as units in any position.
_UNIT_SYMBOLS = "$€£¥₹%°"

# Gendered pronouns, which vary with the person named.
_PRONOUNS = "he she him her his hers himself herself"

# Words that commonly start sentences and questions, so they are not treated as names even when capitalised.
_NAME_STOPWORDS = """a an the this that these those there it its they their we you your if then when while after before
since because but and or so in on at of for from to with by as each every all some both what which who whom whose
where why how is are was were do does did can will would should find compute calculate suppose let given assume"""


class Template(NamedTuple):
    """Tokens hashed as literals or placeholders, slot value hashes (zero for literals), and text start offsets."""

    tokens: Tokens
    values: np.ndarray
    offsets: np.ndarray


def build_templates(texts: TextBatch, names: bool = True) -> Template:
    """Canonicalise texts into templates. Capitalised words are treated as names unless ``names`` is false.

    Consecutive name or number tokens separated by a single space or hyphen are merged into one slot.
    """
    char_classes = texts.kinds()
    is_numeric = char_classes == CharClass.DIGIT
    is_numeric[1:-1] |= texts.among(".,:/")[1:-1] & is_numeric[:-2] & is_numeric[2:]
    token_classes = np.where(is_numeric, 2, char_classes >= CharClass.LOWER).astype(
        np.uint8
    )
    token_classes[texts.among(_UNIT_SYMBOLS)] = 3
    tokens = texts.tokens(token_classes, texts.lowered())

    vocab_types = values_at(*_vocabulary(), tokens.hashes)
    slots = np.zeros(len(vocab_types), np.uint8)
    if names:
        is_capitalised = (char_classes[tokens.starts] == CharClass.UPPER) & (
            char_classes[tokens.starts + 1] == CharClass.LOWER
        )
        slots[is_capitalised & (vocab_types == 0)] = SlotType.NAME
    slots[vocab_types == SlotType.PRONOUN] = SlotType.PRONOUN
    slots[(token_classes[tokens.starts] == 2) | (vocab_types == SlotType.NUMBER)] = (
        SlotType.NUMBER
    )

    gaps = tokens.starts - np.roll(tokens.ends, 1)
    prev_slots = np.roll(slots, 1)
    is_adjacent = (gaps == 0) | (gaps == 1) & np.isin(
        texts.codes[tokens.starts - 1], [ord(" "), ord("-")]
    )
    slots[
        (token_classes[tokens.starts] == 3)
        | (vocab_types == SlotType.UNIT) & (prev_slots == SlotType.NUMBER) & is_adjacent
    ] = SlotType.UNIT
    is_continuation = (
        is_adjacent
        & (slots == prev_slots)
        & ((slots == SlotType.NAME) | (slots == SlotType.NUMBER))
    )

    merged = tokens.subset(~is_continuation)
    slots = slots[~is_continuation]
    bounds = np.append(np.flatnonzero(~is_continuation), len(is_continuation))
    slot_indices = np.flatnonzero(slots)
    values = np.zeros(len(slots), np.uint64)
    values[slot_indices] = (
        span_hashes(tokens.hashes, bounds[slot_indices], bounds[slot_indices + 1]) | 1
    )
    merged.hashes[slot_indices] = splitmix64(slots[slot_indices].astype(np.uint64))
    return Template(
        merged._replace(ends=tokens.ends[bounds[1:] - 1]), values, texts.bounds
    )


def _vocabulary() -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of the vocabulary words and their slot types, with -1 for name stopwords."""
    units = " ".join(f"{unit} {unit}s" for unit in _UNIT_WORDS.split())
    words_by_type = {
        SlotType.NUMBER: _NUMBER_WORDS,
        SlotType.UNIT: units,
        SlotType.PRONOUN: _PRONOUNS,
        -1: _NAME_STOPWORDS,
    }
    words = TextBatch(
        [word_list.encode() for word_list in words_by_type.values()]
    ).words()
    order = np.argsort(words.hashes, kind="stable")
    order = order[is_group_start(words.hashes[order])]
    return (
        words.hashes[order],
        np.array(list(words_by_type), np.int8)[words.owners[order]],
    )
