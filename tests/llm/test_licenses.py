import random
import re
import string
from collections import Counter

import pytest

from starledger.llm.license_rules import RULES, LicenseRule
from starledger.llm.licenses import scan_licenses
from starledger.llm.queries import license_findings
from tests.llm.corpus import EDGE_CASE_ROWS, documents
from tests.support import get_executed_plan

EXPECTED_LICENSES = {
    "Released under the MIT License.": ["mit"],
    "Licensed under the Apache License, Version 2.0.": ["apache-2"],
    "Licensed under CC BY-NC-SA 4.0": ["cc-by-nc-sa"],
    "the GNU Lesser General Public License, version 2.1": ["lgpl-2.1"],
    "GNU General Public License, version 3. All rights reserved.": [
        "all-rights-reserved",
        "gpl-3",
    ],
    "GNU General Public License as published by the Free Software Foundation; either version 2 of the License,\n"
    " * or (at your option) any later version.": ["gpl-2-or-later"],
    "// SPDX-License-Identifier: MIT-0": ["mit-0"],
    "with or without fee is hereby granted": [],
    "for any purpose with or without fee is hereby granted, provided that the above copyright notice": [
        "isc"
    ],
    "see https://creativecommons.org/licenses/by-nd/4.0/": ["cc-by-nd"],
    "Tous droits réservés": ["all-rights-reserved"],
    "Er kam mit dem Apache über die Commons": [],
    "thunder the admit licensee; Kcc by nc; under the MİT license": [],
}


def reference_words(text):
    lowercased = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def reference_detections(text):
    """Match every rule at every position, without prefiltering."""
    normalized, detections = " ".join(reference_words(text)), set()
    for index, rule in enumerate(RULES):
        spans_by_keyword = {}
        for match in re.finditer(f"(?=({rule.regex.replace('#', '()')}))", normalized):
            spans_by_keyword.setdefault(
                match.start(2),
                [normalized.count(" ", 0, offset) for offset in match.span(1)],
            )
        detections |= {
            (index, rule.priority, *span) for span in spans_by_keyword.values()
        }

    def suppresses(a, b):
        if a[2:] != b[2:] and (a[2] - b[2]) * (a[3] - b[3]) <= 0:
            return a[3] - a[2] > b[3] - b[2]
        return a[2] <= b[3] and b[2] <= a[3] and (a[1], -a[0]) > (b[1], -b[0])

    return {
        (*detection, any(suppresses(other, detection) for other in detections))
        for detection in detections
    }


def test_assigns_most_specific_license_label(spark):
    scanned_df = scan_licenses(documents(spark, list(enumerate(EXPECTED_LICENSES))))
    assert [row.labels for row in sorted(scanned_df.collect())] == list(
        EXPECTED_LICENSES.values()
    )
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(scanned_df))


def test_detections_match_brute_force_scan(spark):
    rng = random.Random(1)
    phrases = [
        *EXPECTED_LICENSES,
        "cc by",
        "cc by nc",
        "nd",
        "apache",
        "license",
        "new bsd",
        "3 clause",
        "gnu",
        "gpl v2",
    ]
    texts = [
        " ".join(rng.choices(phrases, k=rng.choice([3, 10, 90]))) for _ in range(25)
    ]
    for row in scan_licenses(documents(spark, list(enumerate(texts)))).collect():
        actual = [
            (d.rule, d.priority, d.first_word, d.last_word, d.suppressed)
            for d in row.detections
        ]
        assert sorted(actual) == sorted(reference_detections(texts[row.doc_id]))


def test_reports_common_licenses_even_if_suppressed_and_handles_edge_cases(
    spark, tmp_path
):
    rows = [
        (1, "x CC-BY-NC-SA y under the\nMIT license"),
        (2, "cc by nc " * 3000),
        *EDGE_CASE_ROWS,
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    expected = [
        (1, 10, 2, 1, 6, "cc-by-nc,mit", "cc-by-nc,cc-by-nc-sa,mit", 0.85),
        (2, 9000, 3000, 0, 8997, "cc-by-nc", "cc-by-nc", 0.85),
        *(
            (doc_id, len(reference_words(text)), 0, None, None, "", "", 0.0)
            for doc_id, text in EDGE_CASE_ROWS
        ),
    ]
    assert Counter(
        map(tuple, license_findings(spark, str(tmp_path)).collect())
    ) == Counter(expected)
    assert scan_licenses(documents(spark, [])).collect() == []


def test_rules_are_unique_and_sorted_by_priority():
    assert len(set(RULES)) == len(RULES) > 250
    assert [rule.priority for rule in RULES] == sorted(
        (rule.priority for rule in RULES), reverse=True
    )
    with pytest.raises(ValueError):
        LicenseRule("mit", "no keyword", 50)
