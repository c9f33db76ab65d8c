import random
import re

from rollbook.llm.license_rules import RULES, Rule
from rollbook.llm.licenses import scan_licenses
from tests.llm.corpus import (
    to_multiset,
    bare_words,
    make_document,
    create_documents_df,
    make_edge_case_documents,
)

NOTICES = {
    "Released under the MIT License.": ["mit"],
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0+"],
    "the GNU Lesser General\nPublic License, version 2.1": ["lgpl-2.1"],
    "Apache License, Version 2.0 (http://www.apache.org/licenses/LICENSE-2.0)": [
        "apache-2.0"
    ]
    * 2,
    "Licensed under CC BY-NC-SA 4.0.": ["cc-by-nc-sa"],
    "Copyright (c) 2019 Nobody. All rights reserved.": [
        "copyright",
        "all-rights-reserved",
    ],
    "This file is NOT licensed under the MIT license.": [],
    "Please submit licenses to the summit license office, mit Lizenz.": [],
    "MİT LİCENSE": [],
}


def generate_matching_text(pattern, rng):
    """Generate text matching a rule's regex by expanding its groups, innermost first."""
    text = pattern.replace("([^ ]+ ){0,6}?", "and so ").replace("[0-9]{2}", "99")
    text = re.sub(r"\[(.)[^]]*\]", r"\1", text)

    def choose_alternative(match):
        return rng.choice(match[1].split("|") + [""] * len(match[2]))

    while "(" in text:
        text = re.sub(r"\(([^()]*)\)(\??)", choose_alternative, text)
    return rng.choice(text.replace("?", "").split("|"))


def detect_licenses_brute_force(text):
    """Apply every rule to the text and resolve overlapping matches by pairwise comparison."""
    padded_text = f" {' '.join(bare_words(text))} "
    matches = [
        (
            padded_text.count(" ", 0, match.start()),
            padded_text.count(" ", 0, match.end()),
            priority,
        )
        for priority, rule in enumerate(RULES)
        for match in re.finditer(f" (?:{rule.pattern})(?= )", padded_text)
    ]
    outermost_matches = [
        (a, b, p)
        for a, b, p in matches
        if not any(c <= a and b <= d and (a, b) != (c, d) for c, d, _ in matches)
    ]
    return sorted(
        (a, b, p)
        for a, b, p in outermost_matches
        if RULES[p].label
        and not any(c < b and a < d and q < p for c, d, q in outermost_matches)
    )


def test_detects_common_license_notices(spark):
    scanned = scan_licenses(
        create_documents_df(spark, [make_document(0, text) for text in NOTICES])
    ).collect()
    assert {
        row.text: [detection.label for detection in row.detections] for row in scanned
    } == NOTICES
    assert all((row.score > 0) == bool(row.detections) for row in scanned)
    (negated_row,) = (row for row in scanned if "NOT" in row.text)
    assert [
        (mention.first_word, mention.label) for mention in negated_row.mentions
    ] == [(7, "mit")]


def test_every_rule_match_contains_its_keyword():
    rng = random.Random(0)
    assert len(RULES) > 200
    for rule in RULES:
        for example in {generate_matching_text(rule.pattern, rng) for _ in range(20)}:
            assert re.fullmatch(rule.pattern, example)
            assert rule.keyword in bare_words(example) == example.split(" ")


def test_keyword_prefiltered_scan_matches_brute_force(spark):
    rng = random.Random(1)
    examples = [generate_matching_text(rule.pattern, rng).title() for rule in RULES]
    texts = examples + [", ".join(rng.choices(examples, k=12)) for _ in range(40)]
    rows = [
        make_document(i, text) for i, text in enumerate(texts)
    ] + make_edge_case_documents()
    scanned = scan_licenses(create_documents_df(spark, rows, clashing=True)).collect()
    actual = (
        (row.doc_id, row.n_words, *(detection[:3] for detection in row.detections))
        for row in scanned
    )
    expected = (
        (
            r["doc_id"],
            len(bare_words(r["text"])),
            *detect_licenses_brute_force(r["text"]),
        )
        for r in rows
    )
    assert to_multiset(actual) == to_multiset(expected)


def test_priority_resolves_partial_overlaps_in_text_with_many_matches(spark):
    rules = [Rule("first", "b", "b c", 0.5), Rule("second", "a", "a b", 0.9)]
    scanned_df = scan_licenses(
        create_documents_df(spark, [make_document(1, "a b c " * 20_000)]), rules
    )
    assert "Python" not in scanned_df._jdf.queryExecution().executedPlan().toString()
    summary_df = scanned_df.selectExpr(
        "size(detections)", "array_distinct(detections.label)", "score"
    )
    assert tuple(summary_df.first()) == (20_000, ["first"], 0.5)
