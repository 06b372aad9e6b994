"""The Porter2 (Snowball) English stemmer, implemented as a chain of regex replacements.

Each step inserts a '|' marker before its longest matching suffix. The first rule that matches both the suffix and the
preceding stem replaces the marker and suffix. A trailing '.' protects a word from further changes and is removed last.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace

# Porter2 exceptions: irregular words with their stems, invariant words, and words invariant after plural removal.
_IRREGULAR = {
    "skis": "ski",
    "skies": "sky",
    "dying": "die",
    "lying": "lie",
    "tying": "tie",
    "idly": "idl",
    "gently": "gentl",
    "ugly": "ugli",
    "early": "earli",
    "only": "onli",
    "singly": "singl",
}
_INVARIANT = ("sky", "news", "howe", "atlas", "cosmos", "bias", "andes")
_INVARIANT_SINGULARS = (
    "inning",
    "outing",
    "canning",
    "herring",
    "earring",
    "proceed",
    "exceed",
    "succeed",
)

# Region R1 starts after one of these prefixes, or otherwise after the first vowel-consonant pair. Region R2 starts
# after the next vowel-consonant pair.
_R1_PREFIXES = ("gener", "commun", "arsen")
_VOWEL, _CONSONANT = "[aeiouy]", "[^aeiouy|]"
_MARKED_R1_PREFIX = "|".join(map(r"\|?".join, _R1_PREFIXES))
_BEFORE_R1 = (
    f"(?>{'|'.join(_R1_PREFIXES)}|(?!{_MARKED_R1_PREFIX}).*?{_VOWEL}{_CONSONANT})"
)

# Rule conditions on the stem preceding the suffix marker.
_IN_R1 = f"{_BEFORE_R1}.*"
_IN_R2 = f"{_BEFORE_R1}(?>.*?{_VOWEL}{_CONSONANT}).*"
_HAS_VOWEL = f"{_CONSONANT}*+{_VOWEL}.*"
_ENDS_IN_SHORT_SYLLABLE = (
    f"(?:.*{_CONSONANT}{_VOWEL}[^aeiouywxY|]|{_VOWEL}{_CONSONANT})"
)

# Rules for each Porter2 step, as (suffixes, stem pattern, replacement).
_PLURAL_RULES = [
    ("sses", ".*", "ss"),
    ("ied ies", "..+", "i"),
    ("ied ies", ".?", "ie"),
    ("s", f"{_HAS_VOWEL}[^us]", ""),
]
_TENSE_RULES = [
    ("eed eedly", _IN_R1, "ee"),
    ("ed edly ing ingly", f"{_HAS_VOWEL}(?<=at|bl|iz)", "e"),
    ("ed edly ing ingly", f"{_HAS_VOWEL}(?<=bb|dd|ff|gg|mm|nn|pp|rr|tt)", "<"),
    ("ed edly ing ingly", rf"(?={_BEFORE_R1}\|){_ENDS_IN_SHORT_SYLLABLE}", "e"),
    ("ed edly ing ingly", _HAS_VOWEL, ""),
]
_FINAL_Y_RULES = [("y Y", f".+{_CONSONANT}", "i")]
_DOUBLE_SUFFIX_RULES = [
    ("tional", _IN_R1, "tion"),
    ("enci", _IN_R1, "ence"),
    ("anci", _IN_R1, "ance"),
    ("abli", _IN_R1, "able"),
    ("entli", _IN_R1, "ent"),
    ("izer ization", _IN_R1, "ize"),
    ("ational ation ator", _IN_R1, "ate"),
    ("alism aliti alli", _IN_R1, "al"),
    ("fulness fulli", _IN_R1, "ful"),
    ("ousli ousness", _IN_R1, "ous"),
    ("iveness iviti", _IN_R1, "ive"),
    ("biliti bli", _IN_R1, "ble"),
    ("ogi", f"{_IN_R1}(?<=l)", "og"),
    ("lessli", _IN_R1, "less"),
    ("li", f"{_IN_R1}(?<=[cdeghkmnrt])", ""),
]
_OUTER_SUFFIX_RULES = [
    ("tional", _IN_R1, "tion"),
    ("ational", _IN_R1, "ate"),
    ("alize", _IN_R1, "al"),
    ("icate iciti ical", _IN_R1, "ic"),
    ("ful ness", _IN_R1, ""),
    ("ative", _IN_R2, ""),
]
_INNER_SUFFIX_RULES = [
    (
        "al ance ence er ic able ible ant ement ment ent ism ate iti ous ive ize",
        _IN_R2,
        "",
    ),
    ("ion", f"{_IN_R2}(?<=[st])", ""),
]
_FINAL_LETTER_RULES = [
    ("e", rf"{_IN_R2}|(?!{_ENDS_IN_SHORT_SYLLABLE}\|){_IN_R1}", ""),
    ("l", f"{_IN_R2}(?<=l)", ""),
]


def english_stem(word: Column | str) -> Column:
    """Return the stem of a lowercase alphanumeric word. This is expensive, so deduplicate words first."""
    return functools.reduce(
        lambda text, rewrite: regexp_replace(text, *rewrite), _iter_rewrites(), word
    )


def _iter_rewrites() -> Iterator[tuple[str, str]]:
    yield f"^(?:..?|{'|'.join(_INVARIANT)})$", "$0."
    yield from ((f"^{word}$", f"{stem}.") for word, stem in _IRREGULAR.items())
    # Uppercase Y marks a y that acts as a consonant.
    yield f"(^|{_VOWEL})y", "$1Y"
    yield from _iter_step_rewrites(_PLURAL_RULES)
    yield f"^(?:{'|'.join(_INVARIANT_SINGULARS)})$", "$0."
    for rules in (
        _TENSE_RULES,
        _FINAL_Y_RULES,
        _DOUBLE_SUFFIX_RULES,
        _OUTER_SUFFIX_RULES,
        _INNER_SUFFIX_RULES,
        _FINAL_LETTER_RULES,
    ):
        yield from _iter_step_rewrites(rules)
    yield "Y", "y"
    yield r"\.$", ""


def _iter_step_rewrites(rules: list[tuple[str, str, str]]) -> Iterator[tuple[str, str]]:
    """Yield the (pattern, replacement) pairs for one step. A '<' replacement also deletes the preceding letter."""
    yield f"(?:{'|'.join(suffix for suffixes, *_ in rules for suffix in suffixes.split())})$", "|$0"
    for suffixes, stem_pattern, replacement in rules:
        yield rf"^({stem_pattern})\|(?:{'|'.join(suffixes.split())})$", f"$1{replacement}"
    yield r"\||.<", ""
