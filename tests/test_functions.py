import csv
import random
from itertools import product

import pytest
from pyspark.sql.functions import struct

from shelfweld.functions import values
from shelfweld.functions.cells import cell_count, parse_csv_cells
from shelfweld.functions.similarity import (
    is_similar,
    soundex_agreement,
    soundex_code,
    trigram_similarity,
    trigrams,
)
from shelfweld.functions.text import (
    WHITE_SPACE,
    alnum_key,
    contains_like,
    no_punct_key,
    shape_mask,
    strip,
)
from tests import brute_force
from tests.odd_tables import NBSP, generate_malformed_lines
from tests.support import create_df


def evaluate(spark, function, *columns):
    """Apply a column function to the given string columns and return its result for each row."""
    names = [f"c{i}" for i in range(len(columns))]
    df = create_df(
        spark,
        list(zip(*columns, strict=True)),
        ",".join(f"{name} string" for name in names),
    )
    return [row[0] for row in df.select(function(*names)).collect()]


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            strip,
            {
                f"{WHITE_SPACE}a b{WHITE_SPACE}": "a b",
                WHITE_SPACE: "",
                "\x1fa": "\x1fa",
                None: None,
            },
        ),
        (alnum_key, {"Café No. 5!": "cafno5", "Война": "", None: None}),
        (no_punct_key, {f" Dune ! {NBSP}": "dune ", "“É”": "“é”"}),
        (shape_mask, {"May 19９9 é": "aaa nnnn é", "": "", None: None}),
        (
            values.is_partial_date,
            {
                "1999-13": True,
                "１９９９": True,
                "1999\n": False,
                "199": False,
                None: False,
            },
        ),
        (
            values.is_date_or_missing,
            {" NaN ": True, "": True, " 1999": True, "nan": False, None: False},
        ),
        (values.first_year, {"ISBN 0312019": "2019", "1799": "", None: ""}),
        (
            values.is_list,
            {" [a\n] ": True, "[]": True, "[": False, '"[a]"': False, None: False},
        ),
        (values.list_contents, {"x[a] [b]": "a", "[]": "", "] [": None}),
        (values.with_semicolons, {" ['a,b',\t 'c'] ": "['a; b'; 'c']", None: ""}),
        (
            values.is_name,
            {
                "x" * 120: True,
                "x" * 121: False,
                "House ２": False,
                " ": False,
                None: False,
            },
        ),
        (
            values.numeric_value,
            {
                "08": 8.0,
                "7.5": 7.5,
                "8\n": None,
                "1e1": None,
                ".5": None,
                "-1": None,
                "８": None,
            },
        ),
        (values.plain_isbn, {"0-345 0x": "3450X", "000": None, "n/a": None}),
        (
            soundex_code,
            {
                "Ashcraft": "A261",
                "Pfister": "P236",
                "Tymczak": "T522",
                "['ann']": "A500",
                "éé": "",
            },
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_column_functions_return_expected_values(spark, function, cases):
    assert dict(zip(cases, evaluate(spark, function, cases), strict=True)) == cases


def test_soundex_agreement(spark):
    left = ["Anne", "Anne", "", "", None]
    right = ["Ann", "Andrew", "", "Ann", "Ann"]
    scores = evaluate(
        spark,
        lambda a, b: soundex_agreement(soundex_code(a), soundex_code(b)),
        left,
        right,
    )
    assert scores == [4, 2, 0, 0, None]


def test_trigram_similarity_scores_and_exclusive_threshold(spark):
    alphabet = "abcdefghijklmnopqrstuvwxyz0"
    cases = {
        ("word", "two words"): 4 / 11,
        ("['John Carey']", "Carey, John"): 1.0,
        ("johncarey", "careyjohn"): 5 / 15,
        (alphabet, alphabet + "s"): 0.9,
        (alphabet + "1", alphabet + "1s"): 28 / 31,
        ("", ""): 0.0,
        ("?", "?"): 0.0,
        ("a", None): None,
    }
    columns = list(zip(*cases, strict=True))
    assert evaluate(spark, trigram_similarity, *columns) == list(cases.values())
    above_threshold = evaluate(spark, lambda a, b: is_similar(a, b, 0.9), *columns)
    assert [bool(flag) for flag in above_threshold] == [
        (score or 0) > 0.9 for score in cases.values()
    ]


def test_trigrams_handle_unicode_and_any_length(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("abÉж𝐀９ -_📗\n", k=size)) for size in [*range(40), 200_000]
    ]
    actual = evaluate(spark, trigrams, texts)
    assert [sorted(grams) for grams in actual] == [
        sorted(brute_force.trigrams(text)) for text in texts
    ]


def test_contains_like_matches_reference_for_all_short_patterns(spark):
    patterns = [
        "".join(chars)
        for size in range(4)
        for chars in product("aE%_\\📗", repeat=size)
    ]
    pairs = list(
        product(
            ["", "a", "Ae", "e📗a", "a%", "a_e", "\\e\\", "a\ne", None],
            [*patterns, None],
        )
    )
    assert evaluate(spark, contains_like, *zip(*pairs, strict=True)) == [
        brute_force.contains_like(*p) for p in pairs
    ]


def test_contains_like_avoids_catastrophic_backtracking(spark):
    assert evaluate(spark, contains_like, ["a" * 5000], ["a%" * 50 + "b"]) == [False]


def test_csv_parsing_matches_stdlib_reader(spark):
    lines = [
        *generate_malformed_lines(random.Random(2), 3000),
        '"' + 'long ""quote"", ' * 7000 + '",end',
    ]
    actual = evaluate(
        spark, lambda line: struct(parse_csv_cells(line), cell_count(line)), lines
    )
    expected = [next(csv.reader([line]), []) for line in lines]
    assert [tuple(row) for row in actual] == [(cells, len(cells)) for cells in expected]
