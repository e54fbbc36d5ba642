import random
import re

from reelmill.llm.license_rules import PINNED_PHRASES
from reelmill.llm.licenses import LicenseRule, load_default_rules, scan_licenses
from reelmill.llm.queries import license_findings
from tests.llm.corpora import ascii_lower, documents, edge_case_rows, write_corpus
from tests.support import assert_same_rows

LICENSE_NOTICE_CASES = {
    "Released under the MIT Licence.": ["mit"],
    "SPDX-License-Identifier: MIT-0": ["mit-0"],
    "This work is licensed under the GNU General Public License, version 3.": ["gpl-3"],
    "under the GNU Lesser General Public License v2.1": ["lgpl-2.1"],
    "GNU Affero General Public License as published by the Free Software Foundation, either version 3": [
        "agpl-3"
    ],
    "See the GNU General Public License for details.": ["gpl"],
    "Creative Commons Attribution-NonCommercial-ShareAlike 4.0": ["cc-by-nc-sa"],
    "Licensed under CC BY-NC-ND 4.0": ["cc-by-nc", "cc-by-nc-nd"],
    "https://www.apache.org/licenses/LICENSE-2.0 or BSD 3-Clause License": [
        "apache-2",
        "bsd-3-clause",
    ],
    "Tous droits réservés.": ["proprietary"],
    "Sie studiert mit Ruby am MIT; the general public reserved all seats on the Apache 2.0.64 server.": [],
}


def test_detects_most_specific_license(spark):
    rows = sorted(
        scan_licenses(documents(spark, list(enumerate(LICENSE_NOTICE_CASES)))).collect()
    )
    assert (
        dict(zip(LICENSE_NOTICE_CASES, (row.labels for row in rows)))
        == LICENSE_NOTICE_CASES
    )
    assert all((0 < row.score <= 1) == bool(row.labels) for row in rows)


def test_resolves_overlaps_by_containment_then_priority_then_rule_order(spark):
    rules = [
        LicenseRule("inner", "b", "b c", 9, 0.5),
        LicenseRule("outer", "a", "a b c", 1, 0.5),
        LicenseRule("same", "c", "a b c", 1, 0.5),
        LicenseRule("weaker", "d", "c d", 0, 0.5),
        LicenseRule("stronger", "e", "c e", 2, 0.5),
    ]
    rows = sorted(
        scan_licenses(
            documents(spark, list(enumerate(["a b c d", "a b c e", "b c", "c d"]))),
            rules,
        ).collect()
    )
    assert [row.labels for row in rows] == [
        ["outer"],
        ["stronger"],
        ["inner"],
        ["weaker"],
    ]


def test_every_rule_pattern_contains_its_keyword():
    assert len(load_default_rules()) > 200
    assert [
        rule
        for rule in load_default_rules()
        if not re.search(rf"\b{rule.keyword}\b", rule.pattern)
    ] == []


def test_base_findings_match_brute_force(spark, tmp_path):
    rng = random.Random(3)
    fragments = [
        *PINNED_PHRASES,
        "CC_BY\n-NC",
        "cc",
        "by",
        "écc by nc",
        "Apache License, Version 2.0",
        "cc by nc",
        "K",
    ]
    rows = [
        (n, rng.choice(" ,-").join(rng.choices(fragments, k=n % 9))) for n in range(80)
    ]
    rows += [(80, "word " * 100_000 + "Under the MIT license"), *edge_case_rows()]
    expected = []
    for doc_id, text, *_ in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
        matches = [
            (offset, label)
            for phrase, label in PINNED_PHRASES.items()
            for offset in range(len(words))
            if words[offset : offset + len(phrase.split())] == phrase.split()
        ]
        offsets = [offset for offset, _ in matches]
        labels = ",".join(sorted({label for _, label in matches}))
        expected.append(
            (
                doc_id,
                len(words),
                len(matches),
                min(offsets, default=None),
                max(offsets, default=None),
                labels,
            )
        )
    result = license_findings(spark, write_corpus(tmp_path, rows)).collect()
    assert_same_rows([row[:6] for row in result], expected)
    assert all(
        set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        for row in result
    )


def test_empty_input_returns_no_findings(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
