"""Normalise texts into templates: token sequences with typed placeholders for numbers, names and units.

A token's type depends only on itself and adjacent tokens, so a passage has the same template regardless of position.
For that reason a capitalised word counts as a name even at the start of a sentence, unless it is a function word.
"""

from __future__ import annotations

import re
import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from askframe.llm.arrays import (
    hash_strings,
    mix64,
    lengths_to_offsets,
    owners,
    sum_segments,
    concat_ranges,
    split_words,
    to_numpy,
)

WORD, NUMBER, NAME, UNIT = range(4)

# English numerals, units of measure, and the words that are capitalised only because they begin a sentence.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()
UNIT_WORDS = """
    mm cm m km millimeter millimetre centimeter centimetre meter metre kilometer kilometre
    inch inches ft foot feet yd yard mi mile acre hectare mph kph
    mg g kg milligram gram kilogram ton tonne oz ounce lb pound
    ml l milliliter millilitre liter litre cup pint quart gal gallon
    ms s sec second min minute h hr hour day week month year
    cent dollar euro yen rupee usd eur gbp percent degree celsius fahrenheit kelvin
    joule calorie watt kw kwh volt amp hz byte kb mb gb tb
""".split()
UNIT_SYMBOLS = "$€£¥₹%°"
FUNCTION_WORDS = """
    a an the this that these those each every all some no and or but if then when while because after before
    at by for from in of on to with is are was were do does did there it how what which who why where
""".split()

# Kana and Han are written without spaces, so each character is a separate token.
_CJK_RANGES = "぀-ヿ㐀-鿿"
_TOKEN_PATTERN = re.compile(
    rf"[^\W\d_{_CJK_RANGES}]+|\n|\d+(?:[.,:/]\d+)*|[{_CJK_RANGES}{UNIT_SYMBOLS}]"
)


class Tokens(NamedTuple):
    """Flattened tokens for a batch of texts: each token's ``text`` index, ``kind`` and hashed ``value``."""

    text: np.ndarray
    kind: np.ndarray
    value: np.ndarray

    def template(self) -> np.ndarray:
        """Return the token hashes, with each non-word token replaced by the placeholder for its kind."""
        return np.where(
            self.kind == WORD,
            self.value,
            mix64(np.arange(UNIT + 1, dtype=np.uint64))[self.kind],
        )


def tokenize(texts: pa.Array) -> Tokens:
    """Split texts into typed tokens, lowercasing their values and dropping punctuation.

    A unit word counts as a unit only directly after a number. A unit symbol counts as a unit when adjacent to a number,
    and as punctuation otherwise.
    """
    words = split_words(texts)
    tokens, tokens_per_word = _pieces(words.distinct)
    lowercased = pc.utf8_lower(tokens)
    counts = tokens_per_word[words.ids]
    token_idx = concat_ranges(lengths_to_offsets(tokens_per_word)[words.ids], counts)
    text_idx = owners(sum_segments(counts, lengths_to_offsets(words.counts)))
    kinds = _kinds(tokens, lowercased)[token_idx]

    is_number = kinds == NUMBER
    has_previous = np.diff(text_idx, prepend=-1) == 0
    after_number = np.roll(is_number, 1) & has_previous
    before_number = np.roll(is_number & has_previous, -1)
    is_symbol = _is_in(lowercased, UNIT_SYMBOLS)[token_idx]
    is_unit_word = _is_in(
        lowercased, [unit + suffix for unit in UNIT_WORDS for suffix in ("", "s")]
    )[token_idx]
    kinds[is_symbol | (is_unit_word & after_number)] = UNIT
    keep_mask = ~is_symbol | after_number | before_number
    return Tokens(
        text_idx[keep_mask],
        kinds[keep_mask],
        hash_strings(lowercased)[token_idx[keep_mask]],
    )


def _pieces(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Normalise and split words, returning the flattened tokens and the token count per word."""
    normalized = unicodedata.normalize(
        "NFKC", "\n".join([*to_numpy(words), ""])
    ).replace("ß", "ss")
    matches = pa.array(_TOKEN_PATTERN.findall(normalized), pa.string())
    is_delimiter = to_numpy(pc.equal(matches, "\n"))
    return (
        matches.filter(~is_delimiter),
        np.diff(np.flatnonzero(is_delimiter), prepend=-1) - 1,
    )


def _kinds(tokens: pa.Array, lowercased: pa.Array) -> np.ndarray:
    is_number = to_numpy(
        pc.utf8_is_decimal(pc.utf8_slice_codeunits(tokens, 0, 1))
    ) | _is_in(lowercased, NUMBER_WORDS)
    is_name = to_numpy(pc.utf8_is_title(tokens)) & ~_is_in(lowercased, FUNCTION_WORDS)
    return np.select([is_number, is_name], [NUMBER, NAME], WORD).astype(np.int8)


def _is_in(strings: pa.Array, values: list[str] | str) -> np.ndarray:
    return to_numpy(pc.is_in(strings, pa.array(list(values))))
