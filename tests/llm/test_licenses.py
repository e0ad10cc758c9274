import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import to_sorted_tuples, documents, edge_case_rows, random_text
from tillhouse.llm.license_rules import RULES, Rule
from tillhouse.llm.licenses import LicenseScanner, scan_licenses

SCANNER = LicenseScanner(RULES)
PHRASES = ["Under the MIT license", "cc-by_NC", "apache license version 2"]


def labels(text, scanner=SCANNER):
    _, detections = scanner.scan(text.encode())
    return sorted(
        {match.label for match in detections if match.label and not match.suppressed}
    )


@pytest.mark.parametrize(
    "text, expected",
    [
        ("Released under the MIT License.", ["mit"]),
        ("Licensed under the Apache License, Version 2.0.", ["apache-2"]),
        ("Licensed under CC BY-NC 4.0.", ["cc-by-nc", "cc-by-nc-4"]),
        ("CC-BY-SA-4.0", ["cc-by-sa-4"]),
        ("the GNU General Public License, version 3.", ["gpl-3"]),
        ("GNU Lesser General Public License v2.1", ["lgpl-2.1"]),
        ("GNU Lesser General Public License, version 2", ["lgpl-2"]),
        ("GNU Lesser General Public License 2.1 or later", ["lgpl-2.1-or-later"]),
        ("GNU Affero General Public License v3.0 or later", ["agpl-3-or-later"]),
        ("SPDX-License-Identifier: GPL-2.0-or-later", ["gpl-2-or-later"]),
        (
            "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0",
            ["cc-by-nc-nd-4"],
        ),
        ("See https://creativecommons.org/licenses/by-nc-sa/4.0/", ["cc-by-nc-sa"]),
        (
            "BSD 3-Clause License or MPL-2.0. Tous droits réservés.",
            ["all-rights-reserved", "bsd-3-clause", "mpl-2"],
        ),
        ("This is not licensed under the GNU General Public License, version 3.", []),
        ("It is not in the public domain. They took artistic license.", []),
        ("This is not released under the MIT license", ["mit"]),
        ("Er kam mit dem Zug; the apache helicopter; thunder the mit licenses", []),
    ],
)
def test_assigns_most_specific_license_label(text, expected):
    assert labels(text) == expected


def test_every_rule_is_triggered_by_its_keyword():
    assert len(RULES) > 250
    for rule in RULES:
        simplified = re.sub(
            r"\(\?![^()]*(\([^()]*\))?[^()]*\)", "", rule.pattern
        ).replace("[^ ]+", "x")
        while "(" in simplified or "<" in simplified:
            simplified = re.sub(
                r"(?:\(\?:|<)([^()<>|]*)[^()<>]*[)>](?:\?|\{[\d,]*\}\??)?",
                r"\1",
                simplified,
            )
        example = re.sub(r"\[(.)[^]]*]", r"\1", simplified).replace("?", "")
        assert LicenseScanner([rule]).scan(example.encode())[1], (rule, example)


def test_suppresses_only_matches_contained_in_equal_or_higher_priority_match():
    rules = [
        Rule("low", "a <b> c d", 1),
        Rule("high", "<b> c", 9),
        Rule("twin", "b <c>", 9),
        Rule("inner", "<d>", 1),
        Rule("across", "d <e>", 0),
    ]
    assert labels("a b c d e", LicenseScanner(rules)) == ["across", "high", "low"]
    with pytest.raises(ValueError, match="keyword"):
        LicenseScanner([Rule("ungated", "a b", 1)])


@settings(deadline=None)
@given(st.lists(st.sampled_from([*PHRASES, "cc", " ", ",\n", "é", "2"])))
def test_detects_every_occurrence_of_base_phrases(fragments):
    text = "".join(fragments)
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
    phrases = [
        re.sub("[<>]", "", rule.pattern).split() for rule in RULES if rule.pinned
    ]
    expected_offsets = [
        offset
        for offset in range(len(words))
        for phrase in phrases
        if words[offset : offset + len(phrase)] == phrase
    ]
    word_count, detections = SCANNER.scan(text.encode())
    assert word_count == len(words)
    assert [
        match.first_word for match in detections if match.pinned
    ] == expected_offsets


def test_handles_edge_case_rows_and_empty_table(spark):
    rows = [
        *edge_case_rows(),
        (20, random_text(0, 80_000) + " all rights reserved"),
        (21, "cc by nc " * 20_000),
    ]
    scanned_df = scan_licenses(documents(spark, rows))
    actual = scanned_df.select("doc_id", "n_words", "labels", "score").collect()
    assert len(actual) == len(rows) and (1, 0, [], 0.0) in to_sorted_tuples(actual)
    expected = [
        (20, 80_003, ["all-rights-reserved"], 0.5),
        (21, 60_000, ["cc-by-nc"], 0.8),
    ]
    assert to_sorted_tuples(row for row in actual if row.labels) == expected
    assert scan_licenses(documents(spark, [])).count() == 0
