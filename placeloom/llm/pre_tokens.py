"""Split text into pre-tokens with a tokenizer's split pattern, pinned to Unicode 16.

Each character class in the pattern is expanded once into explicit code point ranges. This keeps
token ids stable across Unicode versions and lets the faster standard ``re`` module run the pattern.
"""

import re
import sys

import regex

# Letters and digits added after Unicode 16, which the public tokenizers treat as unassigned.
NEWER_UNICODE_LETTERS = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F
    12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA
    18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24
    1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED
    1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479""".split()

_UNASSIGNED = chr(0xFFFF)
_BMP_SIZE = 0x10000
# UTF-8 lead bytes of characters outside the Basic Multilingual Plane (BMP).
_FOUR_BYTE_LEADS = range(0xF0, 0xF5)
_CLASS_OR_ESCAPE = re.compile(r"(\\[pP]\{[^}]+\}|\\[sSdDwW]|\[(?:\\.|[^\]])+\])|\\.")


def _build_code_point_table() -> str:
    """Return a string indexed by code point, with post-Unicode 16 letters masked as unassigned."""
    characters = list(map(chr, range(sys.maxunicode + 1)))
    for span in NEWER_UNICODE_LETTERS:
        bounds = [int(bound, 16) for bound in span.split("-")]
        characters[bounds[0] : bounds[-1] + 1] = _UNASSIGNED * (
            bounds[-1] + 1 - bounds[0]
        )
    return "".join(characters)


def _expand_character_classes(pattern: str, code_points: str) -> re.Pattern:
    def expand_class(match: re.Match) -> str:
        if not match[1]:
            return match[0]
        runs = regex.finditer(f"{match[1]}+", code_points)
        ranges = "".join(rf"\U{run.start():08x}-\U{run.end() - 1:08x}" for run in runs)
        return f"[{ranges}]" if ranges else r"[^\s\S]"

    return re.compile(_CLASS_OR_ESCAPE.sub(expand_class, pattern))


class PreTokenizer:
    """A regex pre-tokenizer. The split pattern must not contain capturing groups.

    ``re`` looks up BMP characters in a bitmap but scans non-BMP ranges linearly, so BMP-only text
    is split with a faster copy of the pattern that omits those ranges.
    """

    def __init__(self, pattern: str):
        code_points = _build_code_point_table()
        self._narrow = _expand_character_classes(pattern, code_points[:_BMP_SIZE])
        self._wide = _expand_character_classes(pattern, code_points)

    def split(self, text: bytes) -> list[str]:
        """Split UTF-8 text into pre-tokens, decoding invalid bytes as surrogate escapes."""
        pattern = (
            self._wide
            if any(lead in text for lead in _FOUR_BYTE_LEADS)
            else self._narrow
        )
        return pattern.findall(text.decode(errors="surrogateescape"))
