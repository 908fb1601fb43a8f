"""Trigram and phonetic (Soundex) similarity measures for text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    array_size,
    array_union,
    concat,
    greatest,
    least,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    soundex,
    struct,
    substring,
    try_divide,
    when,
)

from shelfweld.functions.text import Text, as_column, bind_once

SOUNDEX_LENGTH = 4

_WORD_CHARACTERS = r"\p{L}\p{Nd}"


def tokenize_words(text: Text) -> Column:
    """Tokenize text into lowercase runs of Unicode letters and digits, preserving order."""
    return regexp_extract_all(lower(text), lit(f"[{_WORD_CHARACTERS}]++"), 0)


def word_set_key(text: Text) -> Column:
    """Build a key from the sorted distinct words. It preserves the trigram set while reducing cardinality."""
    return array_join(sort_array(array_distinct(tokenize_words(text))), " ")


def pad_words(text: Text) -> Column:
    """Return the ``tokenize_words`` tokens as a string, with at least two spaces before each and one after the last."""
    return concat(
        lit("  "),
        regexp_replace(lower(text), f"[^{_WORD_CHARACTERS}]++", "  "),
        lit(" "),
    )


def trigrams(text: Text) -> Column:
    """Return the distinct character trigrams of the words, each padded with two spaces before and one after.

    These are the three-character windows of ``pad_words`` that do not end in two spaces, so a single
    pass extracts them regardless of text length.
    """
    return array_distinct(
        regexp_extract_all(pad_words(text), lit("(?s)(?=(.(?!  )..))."))
    )


def jaccard(left: Column | str, right: Column | str) -> Column:
    """Return the Jaccard index of two sets: 0 if either is empty, null if either is null."""
    overlap = array_size(array_intersect(left, right))
    return bind_once(
        overlap,
        lambda n: n / greatest(array_size(left) + array_size(right) - n, lit(1)),
    )


def overlap_coefficient(left: Column | str, right: Column | str) -> Column:
    """Divide the intersection size by the smaller set's size. This tolerates a missing subtitle or co-author."""
    min_size = least(array_size(left), array_size(right))
    return array_size(array_intersect(left, right)) / greatest(min_size, lit(1))


def trigram_similarity(left: Text, right: Text) -> Column:
    """Return the Jaccard index of two texts' trigram sets.

    The score is a single correctly rounded division, so 9/10 equals the literal 0.9 and fails ``> 0.9``.
    """
    left, right = as_column(left), as_column(right)
    sets = struct(trigrams(left).alias("left"), trigrams(right).alias("right"))
    # Spark skips subexpression elimination inside conditional branches, so bind the two sets explicitly.
    similarity = bind_once(sets, lambda pair: jaccard(pair["left"], pair["right"]))
    return when((left == right) & left.rlike(f"[{_WORD_CHARACTERS}]"), 1.0).otherwise(
        similarity
    )


def is_similar(left: Text, right: Text, threshold: float) -> Column:
    """Build a join condition for ``trigram_similarity > threshold``.

    This does more work but avoids lambdas, which would disable whole-stage codegen for the join.
    """
    sets = trigrams(left), trigrams(right)
    return (
        try_divide(array_size(array_intersect(*sets)), array_size(array_union(*sets)))
        > threshold
    )


def soundex_code(text: Text) -> Column:
    """Return the American Soundex code starting at the first ASCII letter, or an empty string if there is none."""
    return soundex(regexp_replace(text, r"\A[^A-Za-z]+", ""))


def soundex_agreement(left_code: Text, right_code: Text) -> Column:
    """Count the matching positions (0 to 4) of two Soundex codes. An empty code scores 0."""
    n_matches = sum(
        (substring(left_code, pos, 1) == substring(right_code, pos, 1)).cast("int")
        for pos in range(1, SOUNDEX_LENGTH + 1)
    )
    return when(concat(left_code, right_code) == "", 0).otherwise(n_matches)
