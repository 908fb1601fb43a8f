"""Rules for matching an edition's author against a book's author list, and the join that applies them."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    isnotnull,
    lower,
    struct,
    when,
    xxhash64,
)

from shelfweld.functions.signatures import (
    anchor_token,
    container_tokens,
    fingerprint,
    may_exceed_threshold,
)
from shelfweld.functions.similarity import is_similar
from shelfweld.functions.text import (
    Key,
    alnum_key,
    as_column,
    matches_like,
    prepare_like_pattern,
)
from shelfweld.operators.skew import SkewedKeys, lookup_join, pair_join
from shelfweld.sources.scratch import materialize, materialize_all

# Books are the left side of every join and editions the right.
JOIN_SIDES = {"l1": "left", "l2": "right"}

# Titles that generate more pairs than this use token blocking on authors instead of an all-pairs comparison.
CROWDED_TITLE_PAIRS = 250_000


class AuthorRule(ABC):
    """A match predicate on ``l1_author`` (an author list as text) and ``l2_author`` (a single name).

    Expensive preprocessing runs once per row, so evaluating a pair takes nanoseconds.
    """

    @abstractmethod
    def form(self, side: str) -> Column:
        """Return the preprocessed author value that ``test`` needs for side ``l1`` or ``l2``."""

    @abstractmethod
    def test(self, left_form: Column, right_form: Column) -> Column:
        """Return whether the pair matches. Never true if either author is null."""

    @abstractmethod
    def tokens(self, side: str) -> Column:
        """Return blocking tokens as a bigint array. Every matching pair must share at least one token."""

    def prepare(self, rows: DataFrame, side: str) -> DataFrame:
        return rows.withColumn(f"_{side}_form", self.form(side))

    def holds(self) -> Column:
        """Return the match condition for pairs of prepared rows."""
        return self.test(col("_l1_form"), col("_l2_form"))

    def accepted(self, pairs: DataFrame) -> DataFrame:
        return pairs.filter(self.holds()).drop("_l1_form", "_l2_form")


@dataclass(frozen=True)
class ContainmentRule(AuthorRule):
    """Matches if the normalized list contains the normalized name. With ``wildcards``, the name is a LIKE pattern."""

    normalize: Key = lower
    wildcards: bool = True

    def form(self, side: str) -> Column:
        author = self.normalize(f"{side}_author")
        return (
            prepare_like_pattern(author) if self.wildcards and side == "l2" else author
        )

    def test(self, left_form: Column, right_form: Column) -> Column:
        return (
            matches_like(left_form, right_form)
            if self.wildcards
            else left_form.contains(right_form)
        )

    def tokens(self, side: str) -> Column:
        author = self.normalize(f"{side}_author")
        return (
            container_tokens(author)
            if side == "l1"
            else anchor_token(author, self.wildcards)
        )


@dataclass(frozen=True)
class SimilarityRule(AuthorRule):
    """Matches if the trigram similarity of the normalized list and name exceeds the threshold."""

    threshold: float
    normalize: Key = as_column

    def form(self, side: str) -> Column:
        author = self.normalize(f"{side}_author")
        return struct(author.alias("text"), fingerprint(author).alias("fingerprint"))

    def test(self, left_form: Column, right_form: Column) -> Column:
        passes_prefilter = may_exceed_threshold(
            self.threshold, left_form["fingerprint"], right_form["fingerprint"]
        )
        return when(
            passes_prefilter,
            is_similar(left_form["text"], right_form["text"], self.threshold),
        )

    def tokens(self, side: str) -> Column:
        author = self.normalize(f"{side}_author")
        return fingerprint(author, JOIN_SIDES[side], self.threshold)["signatures"]


@dataclass(frozen=True)
class OrRule(AuthorRule):
    first: AuthorRule
    second: AuthorRule

    def form(self, side: str) -> Column:
        return struct(
            self.first.form(side).alias("first"), self.second.form(side).alias("second")
        )

    def test(self, left_form: Column, right_form: Column) -> Column:
        matches_first = self.first.test(left_form["first"], right_form["first"])
        return matches_first | self.second.test(
            left_form["second"], right_form["second"]
        )

    def tokens(self, side: str) -> Column:
        return concat(self.first.tokens(side), self.second.tokens(side))


def verified(threshold: float) -> AuthorRule:
    """Build the rule that verifies a title-only match by containment or similarity of the author keys."""
    return OrRule(
        ContainmentRule(alnum_key, wildcards=False),
        SimilarityRule(threshold, alnum_key),
    )


def join_on_authors(
    left: DataFrame, right: DataFrame, rule: AuthorRule, skewed_titles: SkewedKeys
) -> DataFrame:
    """Join on the title key ``l2_key`` and the rule. Within a title, ``l1_group`` and ``l2_group`` are unique.

    Most titles have few authors, so all pairs are compared. A generic title such as "Poems" can have
    millions, few of which match, so for ``skewed_titles`` only authors that share a token are compared.
    """
    if not skewed_titles:
        return _join_all_pairs(left, right, rule)
    non_skewed_matches = _join_all_pairs(
        skewed_titles.light_rows(left), skewed_titles.light_rows(right), rule
    )
    return non_skewed_matches.unionByName(
        _join_by_tokens(
            skewed_titles.heavy_rows(left), skewed_titles.heavy_rows(right), rule
        )
    )


def _join_all_pairs(left: DataFrame, right: DataFrame, rule: AuthorRule) -> DataFrame:
    return rule.accepted(
        rule.prepare(left, "l1").join(rule.prepare(right, "l2"), "l2_key")
    )


def _join_by_tokens(left: DataFrame, right: DataFrame, rule: AuthorRule) -> DataFrame:
    def explode_tokens(rows: DataFrame, side: str) -> DataFrame:
        with_author = rows.filter(isnotnull(f"{side}_author"))
        exploded = with_author.select(
            "l2_key", f"{side}_group", explode(rule.tokens(side)).alias("token")
        )
        return exploded.select(
            f"{side}_group", xxhash64("l2_key", "token").alias("token")
        )

    token_matches = pair_join(
        *materialize_all(explode_tokens(left, "l1"), explode_tokens(right, "l2")),
        ["token"],
    )
    candidates = materialize(token_matches.select("l1_group", "l2_group").distinct())
    with_right = lookup_join(candidates, rule.prepare(right, "l2"), ["l2_group"])
    return rule.accepted(
        with_right.join(rule.prepare(left, "l1"), ["l1_group", "l2_key"])
    )
