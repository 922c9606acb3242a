"""Test license rules, their keyword prefilters, and the resolution of overlapping detections."""

import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from placeloom.llm.license_rules import RULES, Rule
from placeloom.llm.licenses import (
    Detection,
    RuleMatcher,
    resolve_overlaps,
    scan_licenses,
)
from placeloom.llm.words import folded_words
from tests.helpers import assert_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    LONG_TEXT,
    collect_ordered_by_id,
    make_documents,
    make_numbered_documents,
)

RULE_BOOK = RuleMatcher(RULES)


def detect_labels(text: str) -> set[str]:
    return {
        detection.label
        for detection in resolve_overlaps(
            list(RULE_BOOK.detect(folded_words(text.encode())))
        )
    }


@pytest.mark.parametrize(
    ("notice", "labels"),
    [
        ("Released under the MIT License.", {"mit"}),
        ("// SPDX-License-Identifier: MIT-0", {"mit-0"}),
        ("Licensed under the Apache License, Version 2.0.", {"apache-2.0"}),
        ("SPDX-License-Identifier: GPL-2.0-or-later", {"gpl-2.0-or-later"}),
        ("the GNU General Public License, version 3", {"gpl", "gpl-3.0"}),
        ("GNU Lesser General Public Licence v2.1", {"lgpl-2.1"}),
        ("GNU Affero General Public License", {"agpl", "gpl"}),
        ("Licensed under CC BY-NC-SA 4.0.", {"cc-by", "cc-by-nc-sa"}),
        ("https://creativecommons.org/licenses/by-nc-nd/3.0/", {"cc-by-nc-nd"}),
        (
            "3-clause BSD license, or Mozilla Public\nLicense 2.0",
            {"bsd-3-clause", "mpl-2.0"},
        ),
        ("Tous droits réservés.", {"reserved"}),
        ("Er kam mit dem Zug. The general public liked the apache helicopter.", set()),
        ("a permit license, acc by, all rights reservedé", set()),
    ],
)
def test_detects_most_specific_labels(notice, labels):
    assert detect_labels(notice) == labels


def test_has_at_least_250_rules_with_unique_patterns():
    assert len({rule.pattern for rule in RULES}) == len(RULES) >= 250


@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(st.data())
@pytest.mark.parametrize("part", range(6))
def test_keyword_prefilter_has_no_false_negatives(part, data):
    for rule in RULES[part::6]:
        match = data.draw(st.from_regex(re.compile(rule.pattern), fullmatch=True))
        assert set(match.split(" ")) & set(rule.keywords.split()), rule


def test_skips_pattern_when_keyword_is_absent():
    matcher = RuleMatcher([Rule("gated", 50, "key", "some words")])
    assert not list(matcher.detect([b"some", b"words"]))
    assert list(matcher.detect([b"key", b"some", b"words"])) == [
        (1, 3, "gated", 50, False)
    ]


def test_suppresses_lower_priority_and_contained_detections_unless_pinned():
    highest_priority = Detection(10, 15, "strongest", 90, False)
    retained = [
        Detection(0, 3, "apart", 10, False),
        highest_priority,
        Detection(11, 12, "pinned", 10, True),
        Detection(13, 18, "equal, overlapping", 90, False),
    ]
    suppressed = [
        Detection(10, 15, "equal, listed later", 90, False),
        Detection(11, 14, "equal, contained", 90, False),
        Detection(8, 11, "weaker, overlapping", 50, False),
        Detection(5, 20, "weaker, containing", 50, False),
    ]
    assert resolve_overlaps([*retained, *suppressed]) == retained


def test_reports_word_offsets_for_notice_at_end_of_long_text(spark):
    [detections] = collect_ordered_by_id(
        scan_licenses(make_numbered_documents(spark, [LONG_TEXT + " CC-BY"])),
        "detections",
    )
    assert [(d.first_word, d.end_word, d.label) for d in detections] == [
        (40_000, 40_002, "cc-by")
    ]


def test_texts_without_notices_score_zero(spark):
    result_df = scan_licenses(make_documents(spark, EDGE_CASE_ROWS)).drop("text")
    word_counts = [
        (doc_id, len(brute_force.tokenize_lowercase(text)))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_rows(result_df, [(*row, [], [], 0.0) for row in word_counts])
