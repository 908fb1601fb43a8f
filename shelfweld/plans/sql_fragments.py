"""DuckDB SQL fragments shared by the ``*_sql`` modules.

They favor direct definitions over performance and reuse none of the Spark code, so the two
implementations can be validated independently against each other.
"""

SPACE_PATTERN = r"[\t-\r\x{85}\pZ]"
DATE_PATTERN = r"\p{Nd}{4}(?:-\p{Nd}{2}){0,2}"
YEAR_PATTERN = r"(?:18|19|20)\p{Nd}{2}"
FIELDS = ("title", "description", "authors", "publisher", "publisheddate", "categories")
FIELD_LIST = ", ".join(FIELDS)

NUMERIC_RATING = r"CASE WHEN regexp_full_match(book_rating, '[0-9]+(\.[0-9]+)?') THEN book_rating::DOUBLE END"


def strip(text: str) -> str:
    return f"regexp_replace({text}, '^{SPACE_PATTERN}+|{SPACE_PATTERN}+$', '', 'g')"


def is_date(text: str) -> str:
    return f"coalesce(regexp_full_match({text}, '{DATE_PATTERN}'), false)"


def is_list(text: str) -> str:
    return f"coalesce({strip(text)} LIKE '[%]', false)"


def is_name(text: str) -> str:
    has_digit = rf"regexp_matches({text}, '\p{{Nd}}')"
    return f"(length({strip(text)}) BETWEEN 1 AND 120 AND NOT {is_list(text)} AND NOT {has_digit})"


def commas_to_semicolons(text: str) -> str:
    return (
        f"coalesce(regexp_replace({strip(text)}, ',{SPACE_PATTERN}*', '; ', 'g'), '')"
    )


def shape(text: str) -> str:
    return rf"regexp_replace(regexp_replace({text}, '[A-Za-z]', 'a', 'g'), '\p{{Nd}}', 'n', 'g')"


def key(text: str) -> str:
    return f"lower(regexp_replace({text}, '[^A-Za-z0-9]', '', 'g'))"


def lower_trim(text: str) -> str:
    return strip(f"lower({text})")


def no_punct(text: str) -> str:
    return f"regexp_replace({lower_trim(text)}, '[[:punct:]]', '', 'g')"


def contains_author(authors: str, author: str) -> str:
    return rf"(lower({authors}) LIKE '%' || lower({author}) || '%' ESCAPE '\')"


def trigrams(text: str) -> str:
    words = rf"regexp_extract_all(lower({text}), '[\pL\p{{Nd}}]+')"
    word_trigrams = "list_transform(range(length(word) + 1), lambda i: substr('  ' || word || ' ', i + 1, 3))"
    return (
        f"list_distinct(flatten(list_transform({words}, lambda word: {word_trigrams})))"
    )


def similarity(left: str, right: str) -> str:
    intersection_size = f"len(list_intersect({trigrams(left)}, {trigrams(right)}))"
    union_size = f"len({trigrams(left)}) + len({trigrams(right)}) - {intersection_size}"
    return f"CASE WHEN {left} || {right} IS NOT NULL THEN {intersection_size} / greatest({union_size}, 1) END"


def verified(authors: str, author: str) -> str:
    return f"(contains({key(authors)}, {key(author)}) OR {similarity(key(authors), key(author))} > 0.9)"


def similar_pairs(
    left: str, left_text: str, right: str, right_text: str, threshold: float = 0.9
) -> str:
    """Build a trigram Jaccard similarity join of two tables with an ``id`` column, selecting ``l1_id, l2_id, sim``."""

    def explode_trigrams(table: str, text: str) -> str:
        trigram_sets = f"SELECT id, {trigrams(text)} AS grams FROM {table}"
        return (
            f"SELECT id, len(grams) AS n, unnest(grams) AS gram FROM ({trigram_sets})"
        )

    return f"""
    SELECT a.id AS l1_id, b.id AS l2_id, count(*) / (a.n + b.n - count(*)) AS sim
    FROM ({explode_trigrams(left, left_text)}) a JOIN ({explode_trigrams(right, right_text)}) b USING (gram)
    WHERE least(a.n, b.n) >= {threshold} * greatest(a.n, b.n)
    GROUP BY a.id, b.id, a.n, b.n
    HAVING sim > {threshold}"""


def split_cells(line: str) -> str:
    quoted_pattern = '"((?:[^"]|"")*)"?'
    raw_cells = f"regexp_extract_all(',' || {line}, ',((?:{quoted_pattern})?[^,]*)', 1)"
    unquoted = f"""replace(regexp_extract(raw, '^{quoted_pattern}', 1), '""', '"') || regexp_replace(raw, '^{quoted_pattern}', '')"""
    return f"CASE WHEN {line} = '' THEN [] ELSE list_transform({raw_cells}, lambda raw: {unquoted}) END"


def swap_dates(table: str) -> str:
    is_misplaced = f"{is_date(strip('categories'))} AND coalesce({strip('publisheddate')}, '') = ''"
    return f"""
    SELECT * REPLACE (if(swapped, categories, publisheddate) AS publisheddate,
                      if(swapped, publisheddate, categories) AS categories)
    FROM (SELECT *, {is_misplaced} AS swapped FROM {table})"""


def union_all(queries) -> str:
    return "\nUNION ALL\n".join(f"({query})" for query in queries)
