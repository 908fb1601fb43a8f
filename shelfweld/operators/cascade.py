"""Cascading record linkage: exact matching, fuzzy title matching on the unmatched rows, then author verification."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit, when

from shelfweld.operators.author_rules import AuthorRule
from shelfweld.operators.matching import (
    BOOK_LINK_SPEC,
    LinkSpec,
    LinkSource,
    prepare_link_sources,
    exact_links,
    build_link_keys,
    link_by_author_rule,
    expand_links_to_rows,
    find_similar_titles,
)
from shelfweld.operators.skew import expand_pairs, lookup_join
from shelfweld.operators.updates import union_with_label
from shelfweld.session import run_concurrently
from shelfweld.sources.scratch import materialize_all

PAIR_COLUMNS = ("l1_id", "l2_id", "stage", "sim", "authors_match")


class MatchCascade:
    """Links two catalogs with no common join key. Links are many-to-many; no best match is selected.

    - Stage ``exact``: title keys are equal and the author list contains the edition's author. These pairs
      count as verified, and their rows as *matched*.
    - Stage ``fuzzy``: title keys are similar, considering only the unmatched rows of each side. These pairs
      are verified by containment or similarity of the author keys.

    Each step is computed lazily and cached. ``carry`` lists source columns to pass through to each side's
    rows. ``already_matched`` holds the ``l1_id`` of books that have an exact match outside these editions.
    To reuse the books across several cascades, pass them as a ``LinkSource``.
    """

    def __init__(
        self,
        books: DataFrame | LinkSource,
        editions: DataFrame,
        spec: LinkSpec = BOOK_LINK_SPEC,
        carry: Sequence[str] = (),
        already_matched: DataFrame | None = None,
    ):
        self.spec = spec
        if isinstance(books, LinkSource):
            self.left = books
            self.right = LinkSource.of(editions, "l2", spec, carry=carry)
        else:
            self.left, self.right = prepare_link_sources(books, editions, spec, carry)
        self._already_matched = already_matched

    @property
    def sides(self) -> tuple[LinkSource, LinkSource]:
        return self.left, self.right

    @cached_property
    def exact_links(self) -> DataFrame:
        return exact_links(self.left, self.right, self.spec)

    @cached_property
    def fuzzy_titles(self) -> DataFrame:
        """Similar title keys from the fuzzy stage, with the unmatched row count for each key."""
        return find_similar_titles(*self._unmatched_sides, self.spec.title_threshold)

    def fuzzy_links(self, rule: AuthorRule) -> DataFrame:
        """Return the fuzzy-stage links whose authors satisfy ``rule``."""
        return link_by_author_rule(self.fuzzy_titles, *self._unmatched_sides, rule)

    @cached_property
    def verified_links(self) -> DataFrame:
        """Verified links from both stages, labeled by ``stage``."""
        fuzzy = self.fuzzy_links(self.spec.verifies_author)
        return union_with_label("stage", {"exact": self.exact_links, "fuzzy": fuzzy})

    def pairs(self) -> DataFrame:
        """Return the row pairs of both stages. ``authors_match`` is true for verified pairs and null otherwise."""
        exact, fuzzy = run_concurrently(
            self.exact_links.sparkSession,
            lambda: self._verified_pairs(self.exact_links),
            self._fuzzy_pairs,
        )
        return union_with_label("stage", {"exact": exact, "fuzzy": fuzzy}).select(
            *PAIR_COLUMNS
        )

    def verified_pairs(self) -> DataFrame:
        """Return the verified subset of ``pairs`` without generating the unverified pairs."""
        return self._verified_pairs(self.verified_links).select(*PAIR_COLUMNS)

    def flag_source(self, source: DataFrame, side: LinkSource) -> DataFrame:
        """Add ``title_key`` and a ``matched`` flag to a side's source DataFrame."""
        id_column = getattr(self.spec, side.name).id
        matched = lookup_join(
            side.rows, self._matched_groups(side), side.identity, "semi"
        )
        with_title_key = source.withColumn(
            "title_key", build_link_keys(side.name, self.spec)[side.key]
        )
        joined = with_title_key.join(
            matched.select(col(side.id).alias(id_column), side.id), id_column, "left"
        )
        return joined.select(
            *with_title_key.columns, isnotnull(side.id).alias("matched")
        )

    def fuzzy_members(self, side: LinkSource) -> DataFrame:
        """Return the rows that appear in a fuzzy-stage pair."""
        return self._unmatched_rows(side, "semi")

    def unpaired_rows(self, side: LinkSource) -> DataFrame:
        """Return the rows that are not paired in either stage."""
        return self._unmatched_rows(side, "anti")

    @cached_property
    def _fuzzy_rows(self) -> list[DataFrame]:
        """Each side's rows that appear in a fuzzy pair, prepared for author verification."""
        rule = self.spec.verifies_author
        return materialize_all(
            *(rule.prepare(self.fuzzy_members(side), side.name) for side in self.sides)
        )

    def _unmatched_rows(self, side: LinkSource, how: str) -> DataFrame:
        """Return the unmatched rows with (``semi``) or without (``anti``) a fuzzy match on their title key."""
        filtered_by_title = lookup_join(side.rows, self.fuzzy_titles, [side.key], how)
        return lookup_join(
            filtered_by_title,
            self._matched_groups(side),
            side.identity,
            "anti",
            keys_of=side.rows,
        )

    @cached_property
    def _unmatched_sides(self) -> list[LinkSource]:
        return [side.without(self._matched_groups(side)) for side in self.sides]

    def _matched_groups(self, side: LinkSource) -> DataFrame:
        groups = self.exact_links.select(side.group, *side.identity)
        if side is self.left and self._already_matched is not None:
            matched_ids = self._already_matched.select(
                col("l1_id").alias(side.group)
            ).distinct()
            return groups.union(
                side.groups.join(matched_ids, side.group, "semi").select(
                    *groups.columns
                )
            )
        return groups

    def _verified_pairs(self, links: DataFrame) -> DataFrame:
        return expand_links_to_rows(links, *self.sides).withColumn(
            "authors_match", lit(True)
        )

    def _fuzzy_pairs(self) -> DataFrame:
        left, right = self._fuzzy_rows
        pairs = expand_pairs(self.fuzzy_titles, left, ["l1_key"], right, ["l2_key"])
        return pairs.withColumn(
            "authors_match", when(self.spec.verifies_author.holds(), True)
        )
