"""Small tables of edge-case rows. All data, including the corrupted text, is synthetic."""

import random
from datetime import datetime, timedelta
from itertools import product
from string import ascii_lowercase

from shelfweld.sources.schemas import L1_HEADER

NBSP = "\xa0"
NEXT_LINE = "\x85"
LINE_SEPARATOR = chr(0x2028)
HUGE_ID = 2**62
PROSE_TEXT = "a sentence that is long enough to be prose"

LINE_FRAGMENTS = [
    *[","] * 9,
    *[
        '"',
        '"',
        '""',
        "'",
        "''",
        "[",
        "]",
        "],",
        ",[",
        '",',
        ',"',
        " ",
        "\t",
        NBSP,
        NEXT_LINE,
        LINE_SEPARATOR,
        "\\",
    ],
    *[
        "['A B']",
        "['A', 'B']",
        '"[x]"',
        "NaN",
        "1999",
        "1999-01",
        "2001-02-03",
        "１９９９",
        "08/01/65",
        "-",
        "$1",
    ],
    *["a", "Dune", "é", "📗", PROSE_TEXT],
]
FIELD_CHOICES = [
    [
        "Dune",
        '"Cats, Dogs"',
        "'It''s, so'",
        '""',
        '" "',
        "1984",
        "",
        "A, B",
        PROSE_TEXT.title(),
        '"x',
    ],
    [
        "Epic",
        "",
        '"Said ""hi"", twice"',
        "'a, b'",
        "Sand, spice",
        "[note]",
        PROSE_TEXT + "!",
        "''",
    ],
    [
        "['F H']",
        "['A B', 'C D']",
        "\"['A B', 'C D']\"",
        "",
        "NaN",
        " ['x'] ",
        "F H",
        "[open",
    ],
    ["Ace", "", '"Ace, Inc"', "Ace, Inc", "NaN", "House 21", f"{NBSP}Ace"],
    [
        "1965",
        "1965-08",
        "1965-08-01",
        "",
        "NaN",
        " 1965 ",
        "08/01/65",
        "１９６５",
        "196",
        " ",
    ],
    [
        "['Fiction']",
        "['A', 'B']",
        "\"['A', 'B']\"",
        "",
        "NaN",
        "1965",
        '" 1965-08"',
        "Fiction",
        "[x],",
    ],
]

LONG_TITLE = "The Quick Brown Fox Jumps Over Seven Lazy Dogs At Midnight"
TITLES = [
    *[
        LONG_TITLE,
        LONG_TITLE.upper(),
        LONG_TITLE + "s",
        LONG_TITLE + ", Volume 1",
        LONG_TITLE + ", Volume 2",
    ],
    *[
        "Midnight At The Quick Brown Fox Jumps Over Seven Lazy Dogs",
        "Poems",
        "POEMS!",
        " poems ",
        "Poems",
    ],
    *[
        "abcdefghijklmnopqrstuvwxyz0",
        "abcdefghijklmnopqrstuvwxyz0s",
        "abcdefghijklmnopqrstuvwxyz01",
    ],
    *[
        "abcdefghijklmnopqrstuvwxyz01s",
        "Война и мир",
        "мир и война",
        "カタカナ",
        "???",
        "",
        None,
        "1876",
        "Tea&reg",
        "NaN",
    ],
]
AUTHOR_LISTS = [
    *[
        "['John Carey']",
        "['John Carey']",
        "['John Carey', 'Ann Lee']",
        "['Ann Lee']",
        "['Anne Leigh']",
        "[]",
        "",
        None,
    ],
    *[
        "['Zoë Müller 📗']",
        "['100% Press']",
        "ends in 50%",
        "['A\\B']",
        "['Washington Hwang-Ashcraft']",
        "NaN",
    ],
    "['The Northern Committee for Weights and Measures']",
]
AUTHORS = [
    *[
        "John Carey",
        "John Carey",
        "JOHN CAREY",
        "Carey, John",
        "J. Carey",
        "John. Carey",
    ],
    *["Ann Lee", "A_n Lee", "Jo%rey", "Pfister", "Li"],
    *[
        "ZOË MÜLLER _",
        "zo_ müller 📗",
        "100\\%",
        "50\\",
        "A\\\\B",
        "\\Ann",
        "%",
        "_",
        "",
        " ",
        "?",
        None,
    ],
    "The Northern Committee for Weights and Measurez",
]
ISBNS = [
    "0345338219",
    "345338219",
    "034545104X",
    "034545104x",
    "0-345-45104-X",
    "978-0-345-33821-1",
]
INVALID_ISBNS = ["", " ", "000", None]
RATINGS = [
    "0",
    "0",
    "7",
    "10",
    "08",
    "7.5",
    "99",
    "-1",
    "1e1",
    ".5",
    "6.",
    " 8",
    "8\n",
    "８",
    "NaN",
    "n/a",
    "",
    None,
]
TEXTS = [
    *[
        None,
        "",
        " ",
        "NaN",
        "null",
        "plain",
        '"quoted"',
        'a "b", c',
        "back\\slash\\",
        '\\"',
    ],
    *["two\nlines", "cr\rlf\r\n", "📗" * 40, "x" * 200],
    *[
        f" padded{NBSP}",
        "#hash",
        "['A,  B', 'C']",
        " [x]\n[y] ",
        "1999",
        " 2001-02 ",
        "c1850?",
        "１９９９",
    ],
]


def generate_malformed_lines(rng, count):
    """Generate CSV lines: half are random fragments, half are records that may have missing or extra fields."""
    lines = []
    for _ in range(count // 2):
        lines.append("".join(rng.choices(LINE_FRAGMENTS, k=rng.randint(0, 16))))
        repeats = rng.choices((0, 1, 2), (1, 16, 1), k=len(FIELD_CHOICES))
        fields = [
            text
            for choices, n in zip(FIELD_CHOICES, repeats, strict=True)
            for text in rng.choices(choices, k=n)
        ]
        lines.append(rng.choice([",", ",", ",", ", "]).join(fields))
    return lines


def generate_edge_case_tables(seed=7, n_lines=4000, n_books=90, n_editions=120):
    rng = random.Random(seed)

    def sample_ids(count):
        return rng.sample(
            [*range(-20, 3 * count), HUGE_ID, HUGE_ID + 1, -HUGE_ID], count
        )

    def make_isbn():
        return (
            rng.choice(ISBNS + INVALID_ISBNS)
            if rng.random() < 0.3
            else f"{rng.randrange(150):010d}"
        )

    def make_rating():
        raw_isbn = rng.choice(
            [
                make_isbn(),
                make_isbn(),
                make_isbn(),
                f" {rng.randrange(150)}",
                "0 345 45104 x",
            ]
        )
        return rng.choice(["1", "2", "33", None]), raw_isbn, rng.choice(RATINGS)

    def make_file_lines(header, make_record):
        files = {
            f"part-{n}.csv": [
                header,
                *(make_record() for _ in range(rng.randint(0, 12))),
            ]
            for n in range(8)
        }
        files["part-1.csv"] += ["", "a,b"]
        files["part-2.csv"].append('1,"unclosed,3')
        files["part-3.csv"][0] = "a short header"
        files["part-4.csv"][0] = ""
        files["part-5.csv"] += ['"",,""', '"a""b"c, NA ,\\']
        interleaved = sorted(
            (i, name, line)
            for name, lines in files.items()
            for i, line in enumerate(lines)
        )
        return [(3 * i, name, line) for i, (_, name, line) in enumerate(interleaved)]

    def to_csv_line(*values):
        return ",".join(
            '"' + (value or "").replace("\n", "").replace('"', '""') + '"'
            for value in values
        )

    books = [
        (
            id_,
            rng.choice([True, False, None]),
            rng.choice(TITLES),
            rng.choice(TEXTS),
            rng.choice(AUTHOR_LISTS),
        )
        + tuple(rng.choices(TEXTS, k=3))
        for id_ in sample_ids(n_books)
    ]
    editions = [
        (id_, make_isbn(), rng.choice(TITLES), rng.choice(AUTHORS))
        for id_ in sample_ids(n_editions)
    ]
    # Cover every (author list, author) combination, each with a unique title to isolate it from other rows.
    for row_id, (authors, author) in enumerate(
        product(dict.fromkeys(AUTHOR_LISTS), dict.fromkeys(AUTHORS)), 1000
    ):
        title = "".join(rng.choices(ascii_lowercase, k=40))
        books.append(
            (row_id, True, title, "text", authors, "Ace", "1999", "['Fiction']")
        )
        editions.append((row_id, make_isbn(), title + rng.choice(["", "s"]), author))
    events = [
        (
            n,
            *make_rating(),
            datetime(2024, 3, 9, 23) + timedelta(hours=rng.randrange(60)),
        )
        for n in range(80)
    ]
    avg_ratings = [
        None,
        0.0,
        -0.0,
        2.5,
        2.5,
        10.0,
        1 / 3,
        1e-7,
        float("nan"),
        float("inf"),
        float("-inf"),
    ]
    entries = [
        (make_isbn(), *rng.choices(TEXTS, k=6), rng.choice(avg_ratings))
        for _ in range(150)
    ]
    lines = [
        L1_HEADER,
        *generate_malformed_lines(rng, n_lines),
        f" {L1_HEADER} ",
        "Title of a book,,,,,",
    ]
    book_ids, edition_ids = (
        [row[0] for row in rows] + [None, 10**6] for rows in (books, editions)
    )
    return {
        "l1_lines": list(zip(sample_ids(len(lines)), lines, strict=True)),
        "l2_book_lines": make_file_lines(
            "ISBN,Book-Title,Book-Author",
            lambda: to_csv_line(make_isbn(), rng.choice(TITLES), rng.choice(AUTHORS)),
        ),
        "l2_rating_lines": make_file_lines(
            "User-ID,ISBN,Book-Rating", lambda: to_csv_line(*make_rating())
        ),
        "l1_books": books,
        "l2_books": editions,
        "l2_ratings": [make_rating() for _ in range(300)]
        + [("1", ISBNS[0], "5")] * 150,
        "rating_feed": events + events[::3],
        "pair_reviews": [
            (
                n,
                rng.choice(book_ids),
                rng.choice(edition_ids),
                rng.choice([n < 60, False, None]),
            )
            for n in range(1500)
        ],
        "old_catalog": [
            (id_, *entry)
            for id_, entry in zip(sample_ids(161), entries + entries[:11], strict=True)
        ],
    }
