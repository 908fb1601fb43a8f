"""Schemas of the input tables.

Source L1 describes books and has no ISBN. Source L2 lists editions by ISBN, with user ratings.
Dates, ratings and ISBNs are strings: a numeric ISBN would lose its leading zeros.
"""

# The header of the raw L1 file, and the names of its six fields once loaded.
L1_HEADER = "Title,description,authors,publisher,publishedDate,categories"
BOOK_FIELDS = (
    "title",
    "description",
    "authors",
    "publisher",
    "publisheddate",
    "categories",
)

# The CSV record schema of each raw input, in column order.
REVIEWED_BOOK_SCHEMA = {"correct": "boolean", **dict.fromkeys(BOOK_FIELDS, "string")}
EDITION_SCHEMA = {"isbn": "string", "book_title": "string", "book_author": "string"}
RATING_SCHEMA = {"user_id": "string", "isbn": "string", "book_rating": "string"}

# The unified catalog schema, excluding the id column.
CATALOG_SCHEMA = {
    "isbn": "string",
    **dict.fromkeys(BOOK_FIELDS, "string"),
    "avg_rating": "double",
}

_RAW_LINE_SCHEMA = {"line_no": "bigint", "file_name": "string", "line": "string"}

TABLE_SCHEMAS = {
    "l1_lines": {"line_no": "bigint", "line": "string"},
    "l2_book_lines": _RAW_LINE_SCHEMA,
    "l2_rating_lines": _RAW_LINE_SCHEMA,
    "l1_books": {"id": "bigint", **REVIEWED_BOOK_SCHEMA},
    "l2_books": {"id": "bigint", **EDITION_SCHEMA},
    "l2_ratings": RATING_SCHEMA,
    "rating_feed": {"event_id": "bigint", **RATING_SCHEMA, "rated_at": "timestamp_ntz"},
    "pair_reviews": {
        "review_id": "bigint",
        "l1_id": "bigint",
        "l2_id": "bigint",
        "same_book": "boolean",
    },
    "old_catalog": {"id": "bigint", **CATALOG_SCHEMA},
}


def to_ddl(schema: dict[str, str]) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in schema.items())
