"""A weighted lexicon, matched with Aho-Corasick on text normalised to undo common obfuscations."""

import re
import unicodedata
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

import ahocorasick
import numpy as np

# Cyrillic, Greek and small-capital homoglyphs of each Latin letter.
HOMOGLYPHS = {
    "a": "аАαΑɑᴀ",
    "b": "ВвЬьΒβʙ",
    "c": "сСᴄ",
    "d": "ԁᴅ",
    "e": "еЕεΕᴇ",
    "f": "ꜰ",
    "g": "ɡɢ",
    "h": "һНнΗʜ",
    "i": "іІιΙıɪ",
    "j": "јЈϳᴊ",
    "k": "кКκΚᴋ",
    "l": "ӏӀʟ",
    "m": "мМΜᴍ",
    "n": "пηΝɴ",
    "o": "оОοΟᴏ",
    "p": "рРρΡᴘ",
    "q": "ԛ",
    "r": "гʀ",
    "s": "ѕЅꜱ",
    "t": "тТτΤᴛ",
    "u": "υᴜ",
    "v": "νѵᴠ",
    "w": "ԝωᴡ",
    "x": "хХχΧ",
    "y": "уУγΥʏ",
    "z": "Ζᴢ",
}
# Leetspeak substitutions. "1" can mean either "i" or "l", so both letters normalise to "i".
SUBSTITUTIONS = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "l": "i",
}

# English abuse and profanity by severity, for use before any labels exist. "*" matches any suffix.
_STARTER_TERMS = {
    2.0: (
        "clown",
        "crap",
        "creep",
        "damn",
        "disgusting",
        "dumb",
        "fool",
        "freak",
        "garbage",
        "jerk",
        "pathetic",
        "shut up",
        "trash",
        "ugly",
        "useless",
        "worthless",
    ),
    3.5: (
        "bastard*",
        "bullshit",
        "cretin*",
        "dumbass*",
        "go to hell",
        "hate you",
        "idiot*",
        "imbecile*",
        "jackass*",
        "loser*",
        "moron*",
        "piss off",
        "scum",
        "scumbag*",
        "shit",
        "shitty",
        "stupid",
    ),
    6.0: (
        "asshole*",
        "bitch*",
        "dickhead*",
        "fuck*",
        "hope you die",
        "kill yourself",
        "motherfuck*",
        "will kill you",
    ),
}
# Allowlist of benign phrases that contain one of the terms above.
_STARTER_EXCEPTIONS = (
    "april fool",
    "bastard sword*",
    "circus clown*",
    "clown fish",
    "dumb luck",
    "dumb terminal*",
    "freak accident*",
    "garbage can*",
    "garbage collect*",
    "garbage truck*",
    "idiot proof",
    "idiot savant*",
    "jerk chicken",
    "knee jerk",
    "pathetic fallacy",
    "pond scum",
    "scope creep",
    "soap scum",
    "trash bag*",
    "trash bin*",
    "trash can*",
    "ugly duckling*",
)

WILDCARD = "*"

_HOMOGLYPH_TO_LATIN = {
    glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
}
_COMBINING_DIACRITICS = range(0x300, 0x370)
_NUMBER_PATTERN = re.compile(r"[0-9](?<![\w@].)[0-9]*+(?![\w@$])")
_IN_WORD_SYMBOL_PATTERN = re.compile(r"[!|](?<=\w.)(?=\w)")


class _NormalizationTable(dict):
    """A `str.translate` table that lazily computes and caches the mapping for each character."""

    def __missing__(self, code_point: int) -> str:
        character = chr(code_point)
        category = unicodedata.category(character)
        if category == "Cf" or code_point in _COMBINING_DIACRITICS:
            self[code_point] = ""
        elif category[0] in "LMN" or character in SUBSTITUTIONS:
            letters = (
                _HOMOGLYPH_TO_LATIN.get(lower, lower)
                for lower in _HOMOGLYPH_TO_LATIN.get(character, character).lower()
            )
            self[code_point] = "".join(
                SUBSTITUTIONS.get(letter, letter) for letter in letters
            )
        else:
            self[code_point] = " "
        return self[code_point]


_NORMALIZATION_TABLE = _NormalizationTable()


def normalize_and_tokenize(text: str | None) -> list[str]:
    """Split text into lowercase words, removing invisible characters and normalising homoglyphs and leetspeak.

    Accents are preserved because they distinguish words in many languages. Standalone numbers are dropped.
    """
    text = unicodedata.normalize("NFKC", text or "")
    return (
        _NUMBER_PATTERN.sub(" ", _IN_WORD_SYMBOL_PATTERN.sub("i", text))
        .translate(_NORMALIZATION_TABLE)
        .split()
    )


def length_scale(n_words: np.ndarray) -> np.ndarray:
    """Return the divisor for a text's hit weights: 1 at 80 words, growing with the square root of the length.

    This keeps an isolated hit from flagging a long document, while a constant hit rate scores higher in longer texts.
    """
    return np.sqrt((n_words + 20) / 100)


def logistic(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return (1 + np.tanh(logits / 2)) / 2


class Matcher:
    """A single automaton for terms and exception phrases. Both match whole words unless they end in `WILDCARD`."""

    def __init__(self, terms: Iterable[str], exceptions: Iterable[str]):
        self._automaton = ahocorasick.Automaton()
        for term_idx, phrase in [
            *enumerate(terms),
            *((None, phrase) for phrase in exceptions),
        ]:
            if normalized := " ".join(normalize_and_tokenize(phrase)):
                key = (
                    f" {normalized}" if phrase.endswith(WILDCARD) else f" {normalized} "
                )
                self._automaton.add_word(key, (term_idx, len(key), len(normalized)))
        self._automaton.make_automaton()

    def hits(self, words: list[str]) -> list[int]:
        """Return the term index of each match that is not contained in an exception phrase."""
        if not len(self._automaton):
            return []
        matches = self._automaton.iter(f" {' '.join(words)} ")
        sorted_matches = sorted(
            (end - key_len, idx is not None, size, idx)
            for end, (idx, key_len, size) in matches
        )
        hits, exception_end = [], -1
        for start, is_term, size, term_idx in sorted_matches:
            if not is_term:
                exception_end = max(exception_end, start + size)
            elif start + size > exception_end:
                hits.append(term_idx)
        return hits


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms and exception phrases. A text's log-odds are `bias` + sum of hit weights / `length_scale`."""

    weights: Mapping[str, float]
    exceptions: tuple[str, ...] = ()
    bias: float = -4.0

    def matcher(self) -> Matcher:
        """Build a matcher whose term indices follow the order of `weights`."""
        return Matcher(self.weights, self.exceptions)


STARTER_LEXICON = Lexicon(
    {term: weight for weight, terms in _STARTER_TERMS.items() for term in terms},
    _STARTER_EXCEPTIONS,
)
