import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfweld.llm.license_signatures import SIGNATURES
from shelfweld.llm.licenses import LicenseScanner, scan_licenses
from tests.llm import brute_force
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    count_rows_by_columns,
)

SCANNER = LicenseScanner(SIGNATURES)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("Released under the MIT License.", ["mit"]),
        ("Licensed under the Apache License, Version 2.0", ["apache-2.0"]),
        ("GNU Lesser General Public License, version 3", ["lgpl-3.0"]),
        ("GNU Lesser General Public License v2.1", ["lgpl-2.1"]),
        ("the GNU Affero General Public License", ["agpl"]),
        ("GPLv2 or later", ["gpl-2.0-or-later"]),
        ("// SPDX-License-Identifier: GPL-3.0-or-later", ["gpl-3.0-or-later"]),
        ("Licensed under CC BY-NC 4.0.", ["cc-by-nc-4.0"]),
        (
            "Creative Commons Attribution-NonCommercial-ShareAlike 4.0",
            ["cc-by-nc-sa-4.0"],
        ),
        ("https://creativecommons.org/licenses/by-sa/3.0/", ["cc-by-sa-3.0"]),
        (
            "This is free and unencumbered software released into the public domain.",
            ["unlicense"],
        ),
        ("Tous droits réservés. BSD-3-Clause", ["all-rights-reserved", "bsd-3-clause"]),
        ("It is not licensed under the GNU General Public License.", []),
        ("incompatible with the Apache License, but under the ISC license", ["isc"]),
        ("Please submit license plates; the summit licensed nobody.", []),
    ],
)
def test_overlapping_matches_resolve_to_expected_labels(text, expected):
    assert [match.label for match in SCANNER.scan(text.encode())[2]] == expected


def test_keyword_prefilter_has_no_false_negatives():
    def check_signature(signature):
        @settings(max_examples=6, deadline=None, database=None)
        @given(st.from_regex(re.sub(r"\(\?!.*", "", signature.pattern), fullmatch=True))
        def assert_contains_keyword(match):
            assert signature.keyword in match

        assert_contains_keyword()

    for signature in SIGNATURES:
        check_signature(signature)


def test_base_phrase_matches_are_preserved_with_word_offsets(spark):
    rows = [
        (
            1,
            "MIT\nlicense; not released under the Apache-License. Lesser General Public License",
        ),
        (2, f"{generate_text(1, 30_000)} distributed under the mit license"),
        (3, "émit license, mit licenses"),
        (4, "nothing"),
    ]
    assert sorted(
        count_rows_by_columns(
            scan_licenses(create_documents_df(spark, rows)),
            "doc_id",
            "base.start",
            "labels",
            "score",
        )
    ) == [
        (1, (0, 6, 9), ("apache", "gpl", "lgpl", "mit"), 0.5),
        (2, (30_003,), ("mit",), 0.95),
        (3, (), (), 0.0),
        (4, (), (), 0.0),
    ]


def test_handles_edge_case_rows_and_empty_input(spark):
    expected = Counter(
        (doc_id, len(brute_force.split_normalized_words(text)), ())
        for doc_id, text in make_edge_case_rows()
    )
    assert (
        count_rows_by_columns(
            scan_licenses(create_documents_df(spark, make_edge_case_rows())),
            "doc_id",
            "n_words",
            "labels",
        )
        == expected
    )
    assert scan_licenses(create_documents_df(spark, [])).collect() == []
