"""Normalize obfuscated text so that ``1d10t``, ``IDIOT`` and Cyrillic homoglyph variants match."""

import re
import unicodedata

# Maps each Latin letter to its Cyrillic, Greek and other homoglyphs, in upper or lower case.
# Lowercase L, uppercase I and the digit 1 are confusable, so both letters normalize to "i".
_HOMOGLYPHS = {
    "a": "аαɑ",
    "b": "вьβ",
    "c": "с",
    "d": "ԁ",
    "e": "еε",
    "g": "ɡ",
    "h": "нһ",
    "i": "lіӏιı",
    "j": "ј",
    "k": "кκ",
    "m": "мμ",
    "n": "пη",
    "o": "оο",
    "p": "рρ",
    "q": "ԛ",
    "s": "ѕ",
    "t": "тτ",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хχ",
    "y": "уγ",
    "z": "ζ",
}
_HOMOGLYPH_TO_LATIN = {
    glyph: letter for letter, glyphs in _HOMOGLYPHS.items() for glyph in glyphs
}

# Maps leetspeak digits and symbols to letters.
_LEET_TRANSLATION = str.maketrans("01345789@$!|", "oieastbgasii")
_LEET_PATTERN = re.compile(r"[0-9@$!|]+")
_PUNCTUATION = "!|"


class _CharTranslationCache(dict):
    """Translation table that computes and caches each code point's replacement on first lookup."""

    def __missing__(self, code_point: int) -> str:
        character = chr(code_point)
        category = unicodedata.category(chr(code_point))
        if category[0] in "LMN":
            self[code_point] = _HOMOGLYPH_TO_LATIN.get(character, character)
        else:
            self[code_point] = "" if category == "Cf" else " "
        return self[code_point]


_CHAR_TRANSLATIONS = _CharTranslationCache()


def normalize_text(text: str | None) -> str:
    """Return the normalized words of a text joined by single spaces, or an empty string for null.

    Normalizes case, width and styled letters, and removes invisible characters. Accents are
    preserved. Leetspeak is decoded only next to a letter, so standalone numbers are unchanged.
    """
    padded = f" {unicodedata.normalize('NFKC', text or '').casefold()} "
    return " ".join(
        _LEET_PATTERN.sub(_decode_leetspeak, padded)
        .translate(_CHAR_TRANSLATIONS)
        .split()
    )


def _decode_leetspeak(match: re.Match) -> str:
    symbols, text = match[0], match.string
    letter_before = text[match.start() - 1].isalpha()
    letter_after = text[match.end()].isalpha()
    if not letter_after:
        symbols = symbols.rstrip(_PUNCTUATION)
    if not letter_before:
        symbols = symbols.lstrip(_PUNCTUATION)
    return (
        symbols.translate(_LEET_TRANSLATION)
        if letter_before or letter_after
        else match[0]
    )
