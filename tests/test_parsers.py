"""Parser and repair tests. All malformed lines are synthetic."""

import random
import re
import time
from itertools import combinations

import pytest

from shelfweld.operators import parsers, repair
from shelfweld.sources.schemas import BOOK_FIELDS, L1_HEADER
from tests.odd_tables import generate_malformed_lines
from tests.support import create_df

DATE_PATTERN = r"\d{4}(-\d\d){0,2}"
DOUBLE_QUOTED_PATTERN = r'"([^"]|"")*"'
QUOTED_PATTERN = DOUBLE_QUOTED_PATTERN + r"|'([^']|'')*'"
LIST_FIELD_PATTERN = r"\[.*\]|NaN|"

ALL_PARSERS = [
    parsers.fit_width_merge,
    parsers.fit_width_truncate,
    parsers.parse_from_right,
    parsers.extract_by_landmarks,
    parsers.parse_by_brackets,
    parsers.parse_loose,
    parsers.parse_quoted,
    parsers.realign_by_anchors,
    repair.repair_records,
    repair.screen_records,
    repair.review_lines,
    repair.quote_leading_field,
]


def apply_operator(spark, operator, lines, *columns):
    result = operator(
        create_df(
            spark, list(enumerate(lines)), "line_no bigint, line string"
        ).coalesce(1)
    )
    return [
        tuple(row)[1:]
        for row in sorted(result.select("line_no", *(columns or BOOK_FIELDS)).collect())
    ]


def fits(pattern, text):
    return re.fullmatch(pattern, text, re.S) is not None


def enumerate_splits(line):
    """Yield every way to split a line on commas into six fields, leftmost split positions first."""
    for commas in combinations(
        [i for i, character in enumerate(line) if character == ","], 5
    ):
        yield [
            line[start + 1 : stop]
            for start, stop in zip((-1, *commas), (*commas, len(line)), strict=True)
        ]


@pytest.fixture(scope="module")
def records():
    return [
        line.strip()
        for line in generate_malformed_lines(random.Random(3), 4000)
        if line.strip()
    ]


def test_review_accepts_line_if_any_split_matches_grammar(spark, records):
    list_pattern = r'\s*(\[.*\]|"\[.*\]"|)'
    grammar = [
        f"{DOUBLE_QUOTED_PATTERN}|[^,]+",
        rf"\s*{DOUBLE_QUOTED_PATTERN}|[^,]*",
        list_pattern,
        "[^,]*",
        rf"\s*({DATE_PATTERN})?",
        list_pattern,
    ]
    expected = [
        (any(all(map(fits, grammar, fields)) for fields in enumerate_splits(line)),)
        for line in records
    ]
    assert apply_operator(spark, repair.review_lines, records, "correct") == expected
    assert expected.count((True,)) > 30


def test_loose_parser_uses_first_valid_split(spark, records):
    def parse(line):
        stripped = (
            tuple(field.strip() for field in fields)
            for fields in enumerate_splits(line)
        )
        return next(
            (
                fields
                for fields in stripped
                if fits(LIST_FIELD_PATTERN, fields[2])
                and fits(LIST_FIELD_PATTERN, fields[5])
            ),
            (None,) * 6,
        )

    assert apply_operator(spark, parsers.parse_loose, records) == [
        parse(line) for line in records
    ]


def test_quoted_parser_prefers_quoted_fields_then_leftmost_split(spark, records):
    grammar = [
        f"{QUOTED_PATTERN}|[^,]+",
        rf"{QUOTED_PATTERN}|[^,\[]*",
        LIST_FIELD_PATTERN,
        ".*",
        f"{DATE_PATTERN}|NaN|",
        LIST_FIELD_PATTERN,
    ]

    def parse(line):
        stripped = (
            [field.strip() for field in fields] for fields in enumerate_splits(line)
        )
        valid = [fields for fields in stripped if all(map(fits, grammar, fields))]
        if not valid:
            return (None,) * 6
        best = min(
            valid,
            key=lambda fields: [
                not fits(QUOTED_PATTERN, field) for field in fields[:2]
            ],
        )
        return (
            *(
                (field[1:-1] or None) if fits(QUOTED_PATTERN, field) else field
                for field in best[:2]
            ),
            *best[2:],
        )

    assert apply_operator(spark, parsers.parse_quoted, records) == [
        parse(line) for line in records
    ]


def test_review_and_repair_handle_common_malformed_lines(spark):
    cases = {
        "Dune,Epic,['F H'],Ace,1965-08-01,[b]": (
            True,
            "csv",
            "Dune",
            "Epic",
            "['F H']",
            "Ace",
            "1965-08-01",
            "[b]",
        ),
        '"A, B","Said ""hi""",,Ace,1999,': (
            True,
            "csv",
            "A, B",
            'Said "hi"',
            "",
            "Ace",
            "1999",
            "",
        ),
        'Dune,Epic,[a],"Ace, Inc",1965,[b]': (
            False,
            "csv",
            "Dune",
            "Epic",
            "[a]",
            "Ace, Inc",
            "1965",
            "[b]",
        ),
        "Dune,Sand, spice,[a],Ace,1965,[b]": (
            False,
            "realign",
            "Dune",
            "Sand, spice",
            "[a]",
            "Ace",
            "1965",
            "[b]",
        ),
        "Dune,Epic,['A', 'C'],Ace,1965,[b]": (
            True,
            "regex",
            "Dune",
            "Epic",
            "['A', 'C']",
            "Ace",
            "1965",
            "[b]",
        ),
        "Dune,Epic,[a],Ace,,1965": (
            False,
            "csv",
            "Dune",
            "Epic",
            "[a]",
            "Ace",
            "1965",
            "",
        ),
        "Dune,,[a],Ace, Inc,1965,[b]": (
            False,
            "realign",
            "Dune",
            None,
            "",
            "[a],Ace, Inc",
            "1965",
            "[b]",
        ),
        "Dune,Epic,[a],Ace,08/01/65": (False, "none", *[None] * 6),
        "garbage": (False, "none", *[None] * 6),
        "Dune,,,,,": (True, "csv", "Dune", "", "", "", "", ""),
    }
    columns = ("correct", "parse_stage", *BOOK_FIELDS)
    assert apply_operator(
        spark,
        lambda df: repair.repair_records(repair.review_lines(df)),
        cases,
        *columns,
    ) == [*cases.values()]


def test_reassignment_uses_only_field_content(spark):
    lines = ["1984,,['G O'],,1949,", "Dune,,\"['A', 'B']\",,,['X']"]
    assert apply_operator(
        spark, lambda df: repair.reassign_by_content(parsers.fit_width_merge(df)), lines
    ) == [
        ("1984", "", "", "", "1984", "['G O']"),
        ("Dune", "", "['A'; 'B']", "Dune", "", "['X']"),
    ]


def test_to_records_drops_only_blank_lines_and_exact_header(spark):
    lines = [L1_HEADER, f"\t{L1_HEADER}", " ", "", " Title of a book,x "]
    assert apply_operator(spark, repair.to_records, lines, "line") == [
        ("Title of a book,x",)
    ]


@pytest.mark.parametrize(
    "fix", [repair.quote_leading_field, repair.pad_trailing_delimiter]
)
def test_repair_is_idempotent(spark, records, fix):
    repaired = [line for (line,) in apply_operator(spark, fix, records, "repaired")]
    assert repaired != records
    assert apply_operator(spark, fix, repaired, "changed", "repaired") == [
        (False, line) for line in repaired
    ]


def test_long_field_is_not_truncated(spark):
    description = 'say "so", ' * 30_000
    escaped = description.replace('"', '""')
    lines = [
        f'Dune,"{escaped}",{authors},Ace,1965,' for authors in ("['A']", "['A', 'B']")
    ]
    repaired = apply_operator(
        spark, repair.repair_records, lines, "parse_stage", "description"
    )
    assert repaired == [("csv", description), ("regex", escaped)]
    assert apply_operator(spark, repair.review_lines, lines, "correct") == [
        (True,),
        (True,),
    ]


@pytest.mark.parametrize("parser", ALL_PARSERS)
def test_parsers_avoid_catastrophic_backtracking(spark, parser):
    fragments = [",", ",[", "],", "[],,,", '"', '",', " ", ", ", "],x,1999,[", "'"]
    lines = [
        f"a,b,[{fragment * (200_000 // len(fragment))}{suffix}"
        for fragment in fragments
        for suffix in ("x", "]", ",")
    ]
    df = create_df(spark, [(line,) for line in lines], "line string").repartition(8)
    start_time = time.monotonic()
    parser(df).write.format("noop").save(mode="append")
    assert time.monotonic() - start_time < 30


@pytest.mark.parametrize("parser", ALL_PARSERS)
def test_parsers_avoid_shuffles_and_python_udfs(spark, odd_data, parser, capsys):
    parser(spark.read.parquet(f"{odd_data}/l1_lines.parquet")).explain()
    assert not re.search("Exchange|Python|Arrow", capsys.readouterr().out)


CLEAN_LINE = "Dune,Epic,['F H'],Ace,1965-08-01,['Fiction']"
QUOTED_FIELDS_LINE = '"Cats, Dogs","Said ""hi""","[A B, C D]",Ace,1999,[Pets]'
UNQUOTED_COMMA_LINE = "Dune,Sand, spice,['F H'],Ace,1965,['Fiction']"
SLASH_DATE_LINE = "Dune,Epic,['F H'],Ace,08/01/65"


@pytest.mark.parametrize(
    ("parser", "line", "fields"),
    [
        (
            parsers.fit_width_merge,
            QUOTED_FIELDS_LINE,
            'Cats, Dogs|Said "hi"|[A B, C D]|Ace|1999|[Pets]',
        ),
        (
            parsers.fit_width_merge,
            UNQUOTED_COMMA_LINE,
            "Dune|Sand| spice|['F H']|Ace|1965,['Fiction']",
        ),
        (parsers.fit_width_merge, SLASH_DATE_LINE, "Dune|Epic|['F H']|Ace|08/01/65|"),
        (
            parsers.fit_width_truncate,
            UNQUOTED_COMMA_LINE,
            "Dune|Sand| spice|['F H']|Ace|1965",
        ),
        (parsers.fit_width_truncate, "garbage,", "garbage||null|null|null|null"),
        (
            parsers.parse_from_right,
            QUOTED_FIELDS_LINE,
            'Cats, Dogs|Said "hi"|[A B, C D]|Ace|1999|[Pets]',
        ),
        (
            parsers.parse_from_right,
            UNQUOTED_COMMA_LINE,
            "Dune,Sand| spice|['F H']|Ace|1965|['Fiction']",
        ),
        (parsers.parse_from_right, SLASH_DATE_LINE, "|Dune|Epic|['F H']|Ace|08/01/65"),
        (
            parsers.extract_by_landmarks,
            CLEAN_LINE,
            "Dune|Epic|'F H'|Ace|1965-08-01|'Fiction'",
        ),
        (
            parsers.extract_by_landmarks,
            UNQUOTED_COMMA_LINE,
            "Dune|Sand, spice|'F H'|Ace|1965|'Fiction'",
        ),
        (
            parsers.extract_by_landmarks,
            SLASH_DATE_LINE,
            "Dune|Epic|null|null|null|null",
        ),
        (
            parsers.parse_by_brackets,
            CLEAN_LINE,
            "Dune|Epic,|'F H'|Ace|1965-08-01|'Fiction'",
        ),
        (
            parsers.parse_by_brackets,
            UNQUOTED_COMMA_LINE,
            "Dune|Sand|spice|['F H']|Ace|1965,['Fiction']",
        ),
        (parsers.parse_by_brackets, '"A","B",[c],Ace,May 65,[d]', "A|B|c|Ace||d"),
    ],
)
def test_parsers_return_expected_fields(spark, parser, line, fields):
    assert apply_operator(spark, parser, [line]) == [
        tuple(None if field == "null" else field for field in fields.split("|"))
    ]
