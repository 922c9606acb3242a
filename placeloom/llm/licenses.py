"""Scan texts for license notices with an ordered table of regex rules.

Each text is tokenized into case-folded words. A rule's pattern runs only if the text contains one
of its keywords, so most texts skip regex matching entirely. Overlapping detections are resolved by
priority and containment, e.g. "GNU Lesser General Public License, version 3" is a single finding.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from placeloom.llm.frames import bytes_or_empty
from placeloom.llm.license_rules import RULES, TOP_PRIORITY, Rule
from placeloom.llm.words import folded_words, join_with_padding
from placeloom.llm.workers import append_arrow_columns

_RESULT_SCHEMA = """
    n_words bigint,
    detections array<struct<
        first_word: bigint, end_word: bigint, label: string, priority: int, pinned: boolean>>,
    licenses array<string>,
    license_score double"""


class Detection(NamedTuple):
    """A rule match, with zero-based word offsets and an exclusive end."""

    first_word: int
    end_word: int
    label: str
    priority: int
    pinned: bool


class RuleMatcher:
    """Compiled rule patterns with a keyword index for prefiltering."""

    def __init__(self, rules: Sequence[Rule]):
        self._rules = list(rules)
        self._patterns = [
            re.compile(f" (?:{rule.pattern})(?= )".encode()) for rule in rules
        ]
        self._gates = defaultdict(list)
        for rule_id, rule in enumerate(rules):
            for keyword in rule.keywords.encode().split():
                self._gates[keyword].append(rule_id)
        self._keywords = frozenset(self._gates)

    def detect(self, words: list[bytes]) -> Iterator[Detection]:
        """Yield the matches of every rule that passes the keyword prefilter, in rule order."""
        candidates = {
            i for word in self._keywords.intersection(words) for i in self._gates[word]
        }
        text = join_with_padding(words) if candidates else b""
        for rule_id in sorted(candidates):
            rule = self._rules[rule_id]
            first_word = 0
            offset = 0
            for match in self._patterns[rule_id].finditer(text):
                first_word += text.count(b" ", offset, match.start())
                offset = match.start()
                end_word = first_word + match[0].count(b" ")
                yield Detection(
                    first_word, end_word, rule.label, rule.priority, rule.pinned
                )


def resolve_overlaps(detections: Sequence[Detection]) -> list[Detection]:
    """Drop suppressed detections and return the rest in text order.

    Detections are processed by descending priority, then descending length, then input order. A
    detection is suppressed if an accepted one contains it, or overlaps it and has a higher
    priority. Pinned detections are always kept.
    """
    accepted, max_end_at, priority_at = [], {}, {}
    for detection in sorted(
        detections, key=lambda d: (-d.priority, d.first_word - d.end_word)
    ):
        span = range(detection.first_word, detection.end_word)
        is_contained = max_end_at.get(detection.first_word, 0) >= detection.end_word
        overlaps_higher_priority = any(
            priority_at.get(pos, 0) > detection.priority for pos in span
        )
        if detection.pinned or not (is_contained or overlaps_higher_priority):
            accepted.append(detection)
            for pos in span:
                max_end_at[pos] = max(max_end_at.get(pos, 0), detection.end_word)
                priority_at.setdefault(pos, detection.priority)
    return sorted(accepted)


def _detect_licenses(matcher: RuleMatcher, text: bytes) -> tuple:
    words = folded_words(text)
    detections = resolve_overlaps(list(matcher.detect(words)))
    score = min(max((d.priority for d in detections), default=0) / TOP_PRIORITY, 1.0)
    return (
        len(words),
        list(map(tuple, detections)),
        sorted({d.label for d in detections}),
        score,
    )


def scan_licenses(
    docs: DataFrame, rules: Sequence[Rule] = RULES, *, text_column: str = "text"
) -> DataFrame:
    """Append license detection columns to each document, without a shuffle.

    - ``n_words``: the number of case-folded words.
    - ``detections``: the unsuppressed ``(first_word, end_word, label, priority, pinned)`` matches.
    - ``licenses``: their distinct labels, sorted.
    - ``license_score``: their highest priority, normalized to [0, 1].

    A null or empty text, like any text without a notice, has no detections and scores 0.
    """
    matcher_bc = docs.sparkSession.sparkContext.broadcast(RuleMatcher(rules))

    def scan_texts(texts: pa.Array) -> list[tuple]:
        return list(
            zip(
                *[
                    _detect_licenses(matcher_bc.value, text)
                    for text in texts.to_pylist()
                ]
            )
        )

    return append_arrow_columns(
        docs, [bytes_or_empty(text_column)], scan_texts, _RESULT_SCHEMA
    )
