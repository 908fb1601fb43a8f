"""Small test corpora. All texts are synthetic."""

import random
from collections import Counter

from pyspark.sql.functions import lit

from tests.support import create_df

SYLLABLES = "ba ke di mo lu sa te ri no pu vé zö ña".split()

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "version salt n_rows anchor anchors spans kept host score block position document n_words".split()


def generate_text(seed, n_words):
    """Generate a deterministic sequence of synthetic words that varies with the seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def apply_random_edits(text, seed, n_edits):
    """Return the text with words randomly replaced, deleted or inserted."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = [
            f"x{rng.randrange(10**6)}"
        ] * rng.randint(0, 1)
    return " ".join(words)


def make_edge_case_texts():
    """Return ``doc_id, text`` rows with unique ids and empty, unusual, very long, duplicate and overlapping texts."""
    passage = generate_text("passage", 70)
    article = generate_text("article", 300)
    texts = [
        None,
        "",
        " \t\r\n\v\f ",
        "one",
        "ONE",
        "\x00",
        "a\x00 b c d \u0085 İ ß 😀",
        "w" * 30_000,
        "la " * 400,
        article,
        article,
        article.upper(),
        article.replace(" ", "\n\t"),
        apply_random_edits(article, 1, 3),
        apply_random_edits(article, 2, 30),
        passage,
        f"{generate_text(1, 33)} {passage} {generate_text(2, 41)}",
        f"{generate_text(3, 7)} {passage}\n{passage}\n{passage}\n",
        f"{generate_text(4, 30_000)} {passage}",
        generate_text(5, 120),
    ]
    return [(3 * index - 7, text) for index, text in enumerate(texts)] + [
        (2**62, generate_text(6, 60))
    ]


def make_edge_case_rows():
    """Return ``make_edge_case_texts`` plus a duplicate row, an id with two texts and rows with null ids."""
    duplicate = generate_text("twice", 90)
    shared = generate_text("other", 80)
    extra_rows = [
        (100, duplicate),
        (100, duplicate),
        (101, shared),
        (101, f"{generate_text(7, 9)} {shared}"),
        (102, shared),
    ]
    return [
        *make_edge_case_texts(),
        *extra_rows,
        (None, generate_text(5, 120)),
        (None, None),
    ]


def create_documents_df(spark, rows):
    """Create a DataFrame from ``doc_id, text[, source]`` rows, with extra columns to test for name collisions."""
    schema = "doc_id bigint, text string" + (
        ", source string" if rows and len(rows[0]) == 3 else ""
    )
    docs = create_df(spark, rows, schema).withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("mine"))
    )
    return docs if "source" in docs.columns else docs.withColumn("source", lit("web"))


def count_rows_by_columns(df, *columns):
    """Collect rows into a ``Counter``, converting lists to tuples so that they are hashable."""

    def to_hashable(value):
        if isinstance(value, bytearray):
            return bytes(value)
        return (
            tuple(map(to_hashable, value)) if isinstance(value, list | tuple) else value
        )

    return Counter(
        to_hashable(row) for row in df.select(*columns or df.columns).collect()
    )
