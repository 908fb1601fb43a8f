"""Type detection and parsing for catalog values: dates, lists, names, prose, numbers and ISBNs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    concat_ws,
    get,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    transform,
    upper,
    when,
)
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField

from shelfweld.functions.text import (
    UNICODE_FLAGS,
    Text,
    as_column,
    contains_pattern,
    fully_matches,
    null_to_empty,
    strip,
)

# YYYY, YYYY-MM or YYYY-MM-DD. Checks the format only, not whether the date is valid.
PARTIAL_DATE_PATTERN = r"\d{4}(?:-\d\d){0,2}"
# A plausible publication year.
YEAR_PATTERN = r"(?:18|19|20)\d\d"
# Sentinel that the source files use for missing values, in addition to empty fields.
MISSING_MARKER = "NaN"

MAX_NAME_LENGTH = 120
MIN_PROSE_LENGTH = 30


def is_blank(text: Text) -> Column:
    """Check whether the text is null, empty or only whitespace."""
    return ~contains_pattern(text, r"\S")


def is_partial_date(text: Text) -> Column:
    return fully_matches(text, PARTIAL_DATE_PATTERN)


def is_date_or_missing(text: Text) -> Column:
    """Check whether the trimmed text is valid for a date field: a partial date, empty or ``NaN``."""
    return fully_matches(text, rf"\s*+(?:{PARTIAL_DATE_PATTERN}|{MISSING_MARKER})?\s*+")


def first_year(*texts: Text) -> Column:
    """Extract the first year found in ``texts``, even within a longer number, or an empty string if there is none."""
    return regexp_extract(concat_ws(" ", *texts), UNICODE_FLAGS + YEAR_PATTERN, 0)


def is_list(text: Text) -> Column:
    """Check whether the trimmed text starts with ``[`` and ends with ``]``."""
    return fully_matches(text, r"\s*+\[.*\]\s*+")


def is_list_or_missing(text: Text) -> Column:
    """Check whether the trimmed text is valid for a list field: a list, empty or ``NaN``."""
    return fully_matches(text, rf"\s*+(?:\[.*\]|{MISSING_MARKER})?\s*+")


def list_contents(text: Text) -> Column:
    """Extract the text between the first ``[`` and the next ``]``, or null if there is no such pair."""
    return get(regexp_extract_all(text, lit(r"\A[^\[]*+\[([^\]]*+)\]")), 0)


def parse_name_list(text: Text) -> Column:
    """Parse a list of single- or double-quoted names into a deduplicated array. Non-list text is one name.

    Names are trimmed. Empty names, ``NaN`` and everything after an unclosed quote are dropped.
    """
    quoted_names = regexp_extract_all(text, lit(r"""(?s)\G[^'"]*+(['"])(.*?)\1"""), 2)
    names = transform(
        when(is_list(text), quoted_names).otherwise(array(null_to_empty(text))), strip
    )
    return array_except(names, lit(["", MISSING_MARKER]))


def with_semicolons(text: Text) -> Column:
    """Trim the text and replace each comma with ``; `` so that a naive CSV reader does not split it."""
    return regexp_replace(strip(null_to_empty(text)), UNICODE_FLAGS + r",\s*", "; ")


def is_name(text: Text) -> Column:
    """Check whether the trimmed text is a plausible publisher name: short, without digits, and not a list."""
    has_valid_length = length(strip(null_to_empty(text))).between(1, MAX_NAME_LENGTH)
    return has_valid_length & fully_matches(text, r"\D*+") & ~is_list(text)


def is_prose(text: Text) -> Column:
    """Check whether the trimmed text is long enough to be a description."""
    return length(strip(null_to_empty(text))) >= MIN_PROSE_LENGTH


def is_numeric(text: Text) -> Column:
    """Check for an unsigned decimal in ASCII digits. Signs, exponents, spaces, ``.5`` and ``6.`` are rejected."""
    return fully_matches(text, r"[0-9]++(?:\.[0-9]++)?")


def numeric_value(text: Text) -> Column:
    """Cast the text to double if it passes ``is_numeric``; otherwise return null."""
    return when(is_numeric(text), as_column(text)).try_cast("double")


def plain_isbn(isbn: Text) -> Column:
    """Normalize an ISBN across sources by uppercasing it and removing separators and leading zeros.

    Return null if nothing remains.
    """
    return regexp_substr(upper(regexp_replace(isbn, "[^0-9xX]+", "")), lit("[^0].*"))


def missing_to_null(field: StructField) -> Column:
    """Return the field's column with empty strings and non-finite numbers replaced by null."""
    value = named(field.name)
    if isinstance(field.dataType, StringType):
        return when(value != "", value)
    if isinstance(field.dataType, (FloatType, DoubleType)):
        return when(F.abs(value) < float("inf"), value)
    return value


def named(name: str) -> Column:
    """Reference a column by its exact name, backtick-quoted because CSV headers may contain dots."""
    return col("`" + name.replace("`", "``") + "`")
