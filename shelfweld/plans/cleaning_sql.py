"""DuckDB SQL equivalents of the cleaning jobs."""

from shelfweld.plans import sql_fragments as sql
from shelfweld.plans.sql_fragments import (
    DATE_PATTERN,
    FIELD_LIST,
    FIELDS,
    SPACE_PATTERN,
    strip,
)

_L1_HEADER = "Title,description,authors,publisher,publishedDate,categories"
_STRIPPED_LINES = f"(SELECT line_no, {strip('line')} AS line FROM l1_lines)"
RECORDS = f"(SELECT *, {sql.split_cells('line')} AS cells FROM {_STRIPPED_LINES} WHERE line NOT IN ('', '{_L1_HEADER}'))"

_DOUBLE_QUOTED_PATTERN = '"(?:[^"]|"")*"'
_QUOTED_PATTERN = (
    _DOUBLE_QUOTED_PATTERN + "|" + _DOUBLE_QUOTED_PATTERN.replace('"', "''")
)
_ANY_LIST_PATTERN = r'(?:\[.*\]|"\[.*\]"|)'
_LIST_FIELD_PATTERN = rf"{SPACE_PATTERN}*(\[.*?\]|NaN|){SPACE_PATTERN}*"


def _select_fields(template: str) -> str:
    return ", ".join(
        f"{template.replace('#', str(position))} AS {field}"
        for position, field in enumerate(FIELDS, 1)
    )


_WELLFORMED_LINE_PATTERN = f",{SPACE_PATTERN}*".join(
    [
        f"(?:{_DOUBLE_QUOTED_PATTERN}|[^,]+)",
        f"(?:{_DOUBLE_QUOTED_PATTERN}|[^,]*)",
        _ANY_LIST_PATTERN,
        "[^,]*",
        f"(?:{DATE_PATTERN})?",
        _ANY_LIST_PATTERN,
    ]
)
REVIEWED_LINES = f"""
SELECT line_no, regexp_full_match(line, '{_WELLFORMED_LINE_PATTERN}') AS correct, if(correct, '1,', '0,') || line AS reviewed
FROM {_STRIPPED_LINES}"""

RAGGED_CELLS = f"SELECT line_no, generate_subscripts(cells, 1)::INT AS position, unnest(cells) AS cell FROM {RECORDS}"

CELL_COUNT_HISTOGRAM = f"""
SELECT n_cells, n_lines, fit, (sum(n_lines) OVER (PARTITION BY fit))::BIGINT AS fit_lines
FROM (SELECT n_cells, count(*) AS n_lines,
             CASE WHEN n_cells < 6 THEN 'fewer' WHEN n_cells = 6 THEN 'exact' ELSE 'more' END AS fit
      FROM (SELECT len({sql.split_cells("line")})::INT AS n_cells FROM l1_lines) GROUP BY n_cells)"""

LEADING_FIELD_QUOTED = f"""
SELECT line_no, line NOT LIKE '"%' AND contains(line, ',[') AND lead LIKE '%,%,%' AS changed,
       if(changed, '"' || {strip("lead")} || '"' || substr(line, length(lead) + 1), line) AS repaired
FROM (SELECT *, split_part(line, ',[', 1) AS lead FROM {RECORDS})"""

TRAILING_DELIMITER_PADDED = rf"""
SELECT line_no, regexp_matches(line, '/\p{{Nd}}{{2}}$') AS changed, line || if(changed, ',', '') AS repaired
FROM {RECORDS}"""

WIDTH_MERGED = f"""
SELECT line_no, len(cells)::INT AS n_cells,
       {_select_fields("coalesce(if(# < 6, cells[#], array_to_string(cells[6:], ',')), '')")}
FROM {RECORDS}"""

WIDTH_TRUNCATED = f"""
SELECT line_no, greatest(len(cells) - 6, 0)::INT AS dropped_cells, {_select_fields("cells[#]")} FROM {RECORDS}"""


def _reverse_text(text: str) -> str:
    return f"translate(array_to_string(list_reverse(string_split({text}, '')), ''), '[]', '][')"


PARSED_FROM_RIGHT = f"""
SELECT line_no, {_select_fields("coalesce(" + _reverse_text("if(# > 1, cells[7 - #], array_to_string(cells[6:], ','))") + ", '')")}
FROM (SELECT line_no, {sql.split_cells("mirrored")} AS cells
      FROM (SELECT line_no, {_reverse_text("line")} AS mirrored FROM {RECORDS}))"""

_LOOSE_LINE_PATTERN = (
    f"^(.*?),(.*?),{_LIST_FIELD_PATTERN},(.*?),(.*?),{_LIST_FIELD_PATTERN}$"
)
PARSED_LOOSELY = f"""
SELECT line_no, regexp_matches(line, '{_LOOSE_LINE_PATTERN}') AS parsed,
       {_select_fields("CASE WHEN parsed THEN " + strip(f"regexp_extract(line, '{_LOOSE_LINE_PATTERN}', #)") + " END")}
FROM {RECORDS}"""

_STRICT_LINE_PATTERN = (
    f"^((?:{_QUOTED_PATTERN}){SPACE_PATTERN}*|[^,]+),({SPACE_PATTERN}*(?:{_QUOTED_PATTERN}){SPACE_PATTERN}*|[^,[]*),"
    f"{_LIST_FIELD_PATTERN},(.*?),{SPACE_PATTERN}*({DATE_PATTERN}|NaN|){SPACE_PATTERN}*,{_LIST_FIELD_PATTERN}$"
)
PARSED_WITH_QUOTES = f"""
SELECT * REPLACE (
    if(regexp_full_match(title, '{_QUOTED_PATTERN}'), nullif(title[2:-2], ''), title) AS title,
    if(regexp_full_match(description, '{_QUOTED_PATTERN}'), nullif(description[2:-2], ''), description) AS description)
FROM (SELECT line_no, regexp_matches(line, '{_STRICT_LINE_PATTERN}') AS parsed,
             {_select_fields("CASE WHEN parsed THEN " + strip(f"regexp_extract(line, '{_STRICT_LINE_PATTERN}', #)") + " END")}
      FROM {RECORDS})"""


def _find_anchor_positions(after: str, predicate: str) -> str:
    return f"list_filter(range({after} + 1, len(cells) + 1), lambda i: {predicate} OR {strip('cells[i]')} IN ('', 'NaN'))"


def _join_cell_range(first: str, last: str) -> str:
    return "nullif(" + strip(f"array_to_string(cells[{first}:{last}], ',')") + ", '')"


REALIGNED_RECORDS = f"""
WITH with_authors AS (SELECT *, {_find_anchor_positions("1", sql.is_list("cells[i]"))}[1] AS a FROM {RECORDS}),
with_date AS (SELECT *, {_find_anchor_positions("a", sql.is_date(strip("cells[i]")))}[1] AS d FROM with_authors),
anchored AS (
    SELECT line_no, cells[1] AS title, {_join_cell_range("2", "a - 1")} AS description, cells[a] AS authors,
           {_join_cell_range("a + 1", "d - 1")} AS publisher, cells[d] AS publisheddate,
           {_join_cell_range("d + 1", f"coalesce({_find_anchor_positions('d', sql.is_list('cells[i]'))}[-1], d + 1)")} AS categories
    FROM with_date WHERE d IS NOT NULL)
SELECT line_no, d IS NOT NULL AS parsed, {FIELD_LIST} FROM with_date LEFT JOIN anchored USING (line_no)"""

_FIRST_SUCCESSFUL_PARSE = f"""(
SELECT * EXCLUDE (rank) FROM (
    SELECT 1 AS rank, line_no, 'csv' AS parse_stage, {_select_fields("cells[#]")} FROM {RECORDS}
    WHERE len(cells) = 6 AND regexp_full_match({strip("cells[5]")}, '{DATE_PATTERN}|NaN|')
    UNION ALL SELECT 2, line_no, 'realign', {FIELD_LIST} FROM ({REALIGNED_RECORDS}) WHERE parsed
    UNION ALL SELECT 3, line_no, 'regex', {FIELD_LIST} FROM ({PARSED_WITH_QUOTES}) WHERE parsed
    UNION ALL SELECT 4, line_no, 'none', {_select_fields("NULL")} FROM {RECORDS})
QUALIFY rank = min(rank) OVER (PARTITION BY line_no))"""
REPAIRED_LINES = f"SELECT line_no, parse_stage, swapped, {FIELD_LIST} FROM ({sql.swap_dates(_FIRST_SUCCESSFUL_PARSE)})"

_SCREENED_RECORDS = rf"""(
SELECT line_no,
       CASE WHEN regexp_matches(line, '\p{{Nd}}{{2}}$') THEN 'digit_end'
            WHEN len(cells) > 6 THEN 'too_wide' ELSE 'kept' END AS status,
       {_select_fields("CASE WHEN status = 'kept' AND cells[#] NOT IN ('', 'NaN') THEN cells[#] END")}
FROM {RECORDS})"""
SCREENED_LINES = (
    f"SELECT * EXCLUDE (swapped) FROM ({sql.swap_dates(_SCREENED_RECORDS)})"
)

CLEANED_LINES_WITH_EDITIONS = f"""
SELECT line_no, id AS l2_id,
       CASE WHEN title = book_title THEN 'raw'
            WHEN {sql.lower_trim("title")} = {sql.lower_trim("book_title")} THEN 'lower_trim'
            ELSE 'no_punct' END AS level,
       title, isbn, book_title
FROM ({SCREENED_LINES}) JOIN l2_books ON {sql.no_punct("title")} = {sql.no_punct("book_title")}"""

_TWO_LISTS_PATTERN = r"\[(.*?)\].*?\[(.*?)\]"
_PUBLISHER_AND_DATE_PATTERN = r"\],(.*?),(.*?),\["
_LIST_START_PATTERN = rf",{SPACE_PATTERN}*\["
_QUOTED_DESCRIPTION_PATTERN = f'^,{SPACE_PATTERN}*"([^"]*)"{_LIST_START_PATTERN}'
_DESCRIPTION_EXPR = f"""
    CASE WHEN regexp_matches(rest, '^{_LIST_START_PATTERN}') THEN ''
         WHEN regexp_matches(rest, '{_QUOTED_DESCRIPTION_PATTERN}') THEN regexp_extract(rest, '{_QUOTED_DESCRIPTION_PATTERN}', 1)
         ELSE regexp_replace(regexp_extract(rest, '^,{SPACE_PATTERN}*(.*?){_LIST_START_PATTERN}', 1), '^"|"$', '', 'g') END"""


def _found(pattern: str, group: int) -> str:
    return f"regexp_extract_all(line, '{pattern}', {group})[1]"


EXTRACTED_BY_ANCHORS = f"""
WITH cut AS (
    SELECT *, regexp_replace({strip("split_part(line, ',', 1)")}, '^"|"$', '', 'g') AS head,
           regexp_full_match(head, '[^"]+') AND regexp_matches(line, '{_LIST_START_PATTERN}') AS has_title,
           substr(line, strpos(line, ',')) AS rest
    FROM {RECORDS})
SELECT line_no, CASE WHEN has_title THEN {strip("head")} END AS title,
       CASE WHEN has_title THEN {strip(_DESCRIPTION_EXPR)} END AS description,
       {_found(_TWO_LISTS_PATTERN, 1)} AS authors, {strip(_found(_PUBLISHER_AND_DATE_PATTERN, 1))} AS publisher,
       {strip(_found(_PUBLISHER_AND_DATE_PATTERN, 2))} AS publisheddate, {_found(_TWO_LISTS_PATTERN, 2)} AS categories
FROM cut"""

PARSED_BY_BRACKETS = rf"""
WITH cut AS (
    SELECT *, string_split(line, ',') AS pieces, split_part(line, '[', 1) AS head,
           regexp_extract_all(head, '"(.*?)"', 1) AS quoted, regexp_extract_all(line, '\[(.*?)\]', 1) AS lists,
           string_split(regexp_extract(line, '\],(.*?),\[', 1), ',') AS middle,
           CASE WHEN len(middle) = 2 THEN {strip("middle[2]")}
                WHEN len(middle) > 2
                THEN regexp_extract(line, '\],{SPACE_PATTERN}*,{SPACE_PATTERN}*([\p{{Nd}}-]+){SPACE_PATTERN}*,{SPACE_PATTERN}*\[', 1)
                END AS dated
    FROM {RECORDS})
SELECT line_no, {_select_fields("trim(" + strip("if(# < 6, pieces[#], pieces[6] || ',' || pieces[7])") + ", '" + '"' + "')")}
FROM cut WHERE len(pieces) = 7
UNION ALL
SELECT line_no,
       CASE len(quoted) WHEN 0 THEN {strip("split_part(head, ',', 1)")}
                        WHEN 1 THEN {strip("replace(split_part(head, ',', 1), chr(34), '')")} ELSE quoted[1] END,
       CASE len(quoted) WHEN 0 THEN {strip("regexp_extract(head, ',(.*)', 1)")}
                        WHEN 1 THEN quoted[1] ELSE quoted[2] END,
       coalesce(lists[1], ''), if(len(middle) <= 2, {strip("middle[1]")}, ''),
       if({sql.is_date("dated")}, dated, ''), coalesce(lists[2], '')
FROM cut WHERE len(pieces) != 7"""

REASSIGNED_BY_CONTENT = f"""
WITH cell AS (
    SELECT *, {sql.is_list("text")} AS is_list, length({strip("text")}) AS size,
           regexp_extract(text, '{sql.YEAR_PATTERN}') AS year
    FROM (SELECT line_no, unnest(range(1, 7)) AS place, unnest([{FIELD_LIST}]) AS text FROM ({WIDTH_MERGED}))),
chosen AS (
    SELECT line_no,
           coalesce(any_value(text) FILTER (place = 1 AND size BETWEEN 1 AND 29),
                    first(text ORDER BY size, place) FILTER (place <= 2 AND NOT is_list AND year = ''),
                    any_value(text) FILTER (place = 1)) AS title,
           coalesce(first(text ORDER BY place != 4, place)
                        FILTER (place IN (4, 1, 2, 5) AND {sql.is_name("text")}), '') AS publisher,
           list(text ORDER BY place) FILTER (is_list) AS lists,
           coalesce(first(year ORDER BY place) FILTER (year != ''), '') AS first_year
    FROM cell GROUP BY line_no),
described AS (
    SELECT line_no,
           coalesce(first(text ORDER BY length(text) DESC, place)
                        FILTER (size >= 30 AND NOT is_list AND text NOT IN (title, publisher)),
                    any_value(text) FILTER (place = 2)) AS description
    FROM cell JOIN chosen USING (line_no) GROUP BY line_no)
SELECT line_no, {strip("title")} AS title, {strip("description")} AS description,
       {sql.commas_to_semicolons("CASE WHEN len(lists) > 1 THEN lists[1] END")} AS authors,
       {strip("publisher")} AS publisher,
       first_year AS publisheddate, {sql.commas_to_semicolons("lists[-1]")} AS categories
FROM chosen JOIN described USING (line_no)"""

DATE_SHAPES_PER_PARSER = sql.union_all(
    f"""SELECT '{parser}' AS parser, {sql.shape("publisheddate")} AS shape, count(*) AS n_records
        FROM ({query}) GROUP BY ALL"""
    for parser, query in {
        "fit_width_truncate": WIDTH_TRUNCATED,
        "parse_by_brackets": PARSED_BY_BRACKETS,
        "parse_regex_loose": PARSED_LOOSELY,
        "parse_regex_quoted": PARSED_WITH_QUOTES,
        "parse_from_right": PARSED_FROM_RIGHT,
        "repair_raw_lines": REPAIRED_LINES,
    }.items()
)
