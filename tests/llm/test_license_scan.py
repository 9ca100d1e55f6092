"""License signatures.  All texts are made up; some are odd on purpose."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pitchside.llm import license_scan


def labels(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {r.doc_id: (r.n_words, [(p.start, p.label) for p in r.phrases], [(s.start, s.stop, s.label) for s in r.licenses]) for r in license_scan.scan(docs).collect()}


def test_inner_detections_go_unless_they_are_stronger(spark):
    found = labels(spark, ["This work is licensed under the GNU General Public License, version 2.", "SPDX-License-Identifier: BSD-3-Clause", "MIT License. MIT license!",
                           "GNU Lesser General Public License v2.1", "Licensed under CC BY-NC 4.0.", "the limits permit MIT\tLicense", "Permit License"])
    assert found[0] == (12, [(7, "gpl")], [(6, 11, "gpl-2.0")])
    assert found[1] == (6, [], [(0, 5, "bsd-3-clause")])
    assert found[2] == (4, [(0, "mit"), (2, "mit")], [(0, 1, "mit"), (2, 3, "mit")])
    assert [s[2] for s in found[3][2]] == ["lgpl-2.1"] and [p[1] for p in found[3][1]] == ["gpl"]
    assert [s[2] for s in found[4][2]] == ["cc-by-nc-4.0"]
    assert found[5][1] == [(3, "mit")] and found[6][1:] == ([], [])


def test_odd_texts(spark):
    found = labels(spark, [None, "", " .,;\n", "ﬁ İ é K ümit license", "mit license " * 3000])
    assert [found[i] for i in range(3)] == [(0, [], [])] * 3
    assert found[3][:2] == (6, [])
    assert len(found[4][1]) == len(found[4][2]) == 3000
    assert labels(spark, []) == {}


def test_every_match_of_a_rule_has_its_keyword_and_a_hint():
    for rule in license_scan.load_rules():
        @settings(max_examples=10, database=None, deadline=None, suppress_health_check=list(HealthCheck))
        @given(st.from_regex(re.compile(rule["pattern"], re.ASCII), fullmatch=True))
        def check(match):
            assert rule["keyword"] in match and any(hint in match for hint in license_scan.HINTS), rule

        check()
    assert len(license_scan.load_rules()) > 200
