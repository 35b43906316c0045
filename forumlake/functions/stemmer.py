"""The Snowball 2 English (Porter2) stemmer, for lowercase words without apostrophes."""

from __future__ import annotations

import re
from collections.abc import Container

# Word lists and suffix tables from the published algorithm.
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
_INVARIANT = {"sky", "news", "howe", "atlas", "cosmos", "bias", "andes"}
_POST_PLURAL_INVARIANTS = set(
    "inning outing canning herring earring proceed exceed succeed".split()
)
_VERB_SUFFIXES = {"eed", "eedly", "ed", "edly", "ing", "ingly"}
_DOUBLES = ("bb", "dd", "ff", "gg", "mm", "nn", "pp", "rr", "tt")
_COMPOUND_SUFFIXES = {
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "abli": "able",
    "entli": "ent",
    "izer": "ize",
    "ization": "ize",
    "ational": "ate",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "aliti": "al",
    "alli": "al",
    "fulness": "ful",
    "ousli": "ous",
    "ousness": "ous",
    "iveness": "ive",
    "iviti": "ive",
    "biliti": "ble",
    "bli": "ble",
    "ogi": "og",
    "fulli": "ful",
    "lessli": "less",
    "li": "",
}
_DERIVATIONAL_SUFFIXES = {
    "tional": "tion",
    "ational": "ate",
    "alize": "al",
    "icate": "ic",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
    "ative": "",
}
_RESIDUAL_SUFFIXES = dict.fromkeys(
    "al ance ence er ic able ible ant ement ment ent ism ate iti ous ive ize ion".split(),
    "",
)
_REQUIRED_PRECEDING_LETTERS = {"ogi": "l", "li": "cdeghkmnrt", "ion": "st"}
_MAX_SUFFIX_LENGTH = 7
_LAST_LETTERS_OF_SUFFIXES = "cdegilmnrsty"

# A `y` that acts as a consonant is marked as `Y` during stemming.
_CONSONANT_Y = re.compile(r"(^|[aeiouy])y")
_VOWEL = re.compile(r"[aeiouy]")
_FIRST_SYLLABLE = re.compile(r"^(?:gener|commun|arsen)|[aeiouy][^aeiouy]|$")
_NEXT_SYLLABLE = re.compile(r"[aeiouy][^aeiouy]|$")
_SHORT_SYLLABLE_END = re.compile(
    r"(?:[^aeiouy][aeiouy][^aeiouywxY]|^[aeiouy][^aeiouy])$"
)


def stem(word: str) -> str:
    """Return the stem of a word, e.g. `gardening` -> `garden`."""
    if (
        len(word) <= 2
        or word[-1] not in _LAST_LETTERS_OF_SUFFIXES
        or word in _INVARIANT
    ):
        return word
    if word in _IRREGULAR:
        return _IRREGULAR[word]

    word = _CONSONANT_Y.sub(r"\1Y", word)
    region1 = _FIRST_SYLLABLE.search(word).end()
    region2 = _NEXT_SYLLABLE.search(word, region1).end()

    word = _drop_plural(word)
    if word in _POST_PLURAL_INVARIANTS:
        return word
    word = _drop_verb_suffix(word, region1)
    if len(word) > 2 and word[-1] in "yY" and not _VOWEL.match(word[-2]):
        word = word[:-1] + "i"
    word = _replace_suffix(word, _COMPOUND_SUFFIXES, region1)
    word = _replace_suffix(
        word, _DERIVATIONAL_SUFFIXES, region2 if word.endswith("ative") else region1
    )
    word = _replace_suffix(word, _RESIDUAL_SUFFIXES, region2)
    return _drop_silent_letter(word, region1, region2).replace("Y", "y")


def _split_suffix(word: str, suffixes: Container[str]) -> tuple[str, str]:
    """Return `(base, suffix)` for the longest matching suffix, or `(word, "")` if none match."""
    for start in range(max(len(word) - _MAX_SUFFIX_LENGTH, 0), len(word)):
        if word[start:] in suffixes:
            return word[:start], word[start:]
    return word, ""


def _drop_plural(word: str) -> str:
    if word.endswith("sses"):
        return word[:-2]
    if word.endswith(("ied", "ies")):
        return word[:-2] if len(word) > 4 else word[:-1]
    if (
        word.endswith("s")
        and not word.endswith(("us", "ss"))
        and _VOWEL.search(word[:-2])
    ):
        return word[:-1]
    return word


def _drop_verb_suffix(word: str, region1: int) -> str:
    base, suffix = _split_suffix(word, _VERB_SUFFIXES)
    if suffix.startswith("eed"):
        return base + "ee" if len(base) >= region1 else word
    if not suffix or not _VOWEL.search(base):
        return word
    if base.endswith(_DOUBLES):
        return base[:-1]
    is_short = len(base) == region1 and _SHORT_SYLLABLE_END.search(base)
    return base + "e" if is_short or base.endswith(("at", "bl", "iz")) else base


def _replace_suffix(word: str, replacements: dict[str, str], region: int) -> str:
    base, suffix = _split_suffix(word, replacements)
    if not suffix or len(base) < region:
        return word
    if (
        suffix in _REQUIRED_PRECEDING_LETTERS
        and base[-1] not in _REQUIRED_PRECEDING_LETTERS[suffix]
    ):
        return word
    return base + replacements[suffix]


def _drop_silent_letter(word: str, region1: int, region2: int) -> str:
    base = word[:-1]
    if word.endswith(("e", "ll")) and len(base) >= region2:
        return base
    if (
        word.endswith("e")
        and len(base) >= region1
        and not _SHORT_SYLLABLE_END.search(base)
    ):
        return base
    return word
