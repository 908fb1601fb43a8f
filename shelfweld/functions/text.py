"""Trimming, join key normalization, format masks and containment predicates for text columns."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    concat,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    struct,
    transform,
    when,
)

Text = Column | str
Key = Callable[[Text], Column]

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Inline regex flags: \s and \d are Unicode-aware, and the dot also matches line separators.
UNICODE_FLAGS = "(?sU)"


def as_column(column: Column | str) -> Column:
    return col(column) if isinstance(column, str) else column


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` references it repeatedly."""
    return get(transform(array(value), func), 0)


def strip(text: Text) -> Column:
    """Remove leading and trailing Unicode whitespace. Spark's ``trim`` only removes ASCII spaces."""
    return btrim(text, lit(WHITE_SPACE))


def null_to_empty(text: Text) -> Column:
    return coalesce(text, lit(""))


def contains_pattern(text: Text, pattern: str) -> Column:
    """Check whether the regex matches anywhere in the text. Null yields false."""
    return coalesce(regexp_like(text, lit(UNICODE_FLAGS + pattern)), lit(False))


def fully_matches(text: Text, pattern: str) -> Column:
    """Check whether the regex matches the entire text. Null yields false."""
    return contains_pattern(text, rf"\A(?:{pattern})\z")


def alnum_key(text: Text) -> Column:
    """Build a lowercase join key from ASCII letters and digits only, dropping spaces and accented letters too."""
    # Avoid [^A-Za-z0-9]: on Java 17 a negated union of ranges causes thread contention and runs ten times slower.
    return lower(regexp_replace(text, r"\P{Alnum}+", ""))


def lower_trim_key(text: Text) -> Column:
    return strip(lower(text))


def no_punct_key(text: Text) -> Column:
    """Apply ``lower_trim_key``, then remove ASCII punctuation. The result is not trimmed again."""
    return regexp_replace(lower_trim_key(text), r"\p{Punct}+", "")


def split_and_strip_words(text: Text) -> Column:
    """Lowercase, split on whitespace, trim ASCII punctuation from each token and drop empty tokens."""
    punctuation = r"[!-/:-@\[-`{-~]"
    word_char = rf"[\S&&[^{punctuation}]]"
    return regexp_extract_all(
        lower(text), lit(rf"{UNICODE_FLAGS}{word_char}(?:\S*{word_char})?"), 0
    )


def shape_mask(text: Text) -> Column:
    """Replace ASCII letters with ``a`` and digits with ``n``: ``May 1999`` becomes ``aaa nnnn``."""
    return regexp_replace(regexp_replace(text, r"\p{Alpha}", "a"), r"\p{Nd}", "n")


def digit_mask(text: Text) -> Column:
    """Replace ASCII digits with ``x``: ``May 1999`` becomes ``May xxxx``."""
    return regexp_replace(text, "[0-9]", "x")


def contains_like(text: Text, part: Text) -> Column:
    """Evaluate SQL's ``text ILIKE '%' || part || '%'``, where a backslash escapes any following character.

    Spark's built-in ``ilike`` fails on a backslash before an ordinary character, compiles a regex for
    every row and backtracks catastrophically on values with many ``%``. This version uses a regex only
    for the rare values that contain a special character, and never backtracks over a ``%``.
    """
    return matches_like(lower(text), prepare_like_pattern(lower(part)))


def prepare_like_pattern(part: Column) -> Column:
    """Prepare the pattern ``'%' || part || '%'`` for reuse across ``matches_like`` calls."""
    regex = when(
        part.rlike(r"[%_\\]"), _like_to_regex(concat(lit("%"), part, lit("%")))
    )
    return struct(part.alias("literal"), regex.alias("regex"))


def matches_like(text: Column, pattern: Column) -> Column:
    return coalesce(
        regexp_like(text, pattern["regex"]), text.contains(pattern["literal"])
    )


def _like_to_regex(pattern: Column) -> Column:
    """Convert a LIKE pattern to a regex, quoting literals and matching each ``%``-delimited segment atomically."""
    quoted = regexp_replace(pattern, r"(?s)\\(.)|([^%_])", r"\\Q$1$2\\E")
    with_dots = regexp_replace(quoted, r"_(?!\\E)", ".")
    with_atomic_groups = regexp_replace(with_dots, r"%(?!\\E)", ")(?>.*?")
    return concat(lit(r"(?s)\A(?>"), with_atomic_groups, lit(r"\z)"))
