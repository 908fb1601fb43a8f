"""Match books (side ``l1``) to editions (side ``l2``) by title and author.

Rows with the same title key and author get the same result from every rule, so each side is first
deduplicated into *groups*, and rules produce *links* between groups. A link has the columns
``l1_key, l1_author, l1_group, n_left``, ``l2_key, l2_author, l2_group, n_right`` and the title similarity
``sim``. Each group is identified by its lowest row id. Links are expanded into row pairs only when a
caller requests them; best matches, counts and clusters do not need the expansion.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, nullif, when

from shelfweld.functions.text import Key, alnum_key
from shelfweld.operators import author_rules
from shelfweld.operators.author_rules import JOIN_SIDES, AuthorRule, join_on_authors
from shelfweld.operators.similarity_join import TrigramJoin
from shelfweld.operators.sizing import repartition_for_parallelism
from shelfweld.operators.skew import SkewedKeys, expand_pairs, lookup_join, anti_join
from shelfweld.session import run_concurrently
from shelfweld.sources.scratch import materialize, materialize_all


class SourceColumns(NamedTuple):
    """Names of a source's unique id, title and author (or author list) columns."""

    id: str
    title: str
    author: str


@dataclass(frozen=True)
class LinkSpec:
    """Columns and similarity thresholds used for matching.

    ``guarded`` prevents three kinds of false match: titles with no ASCII letters or digits share the same
    empty key, such authors are contained in every author list, and ``%`` and ``_`` act as LIKE wildcards.
    """

    l1: SourceColumns = SourceColumns("id", "title", "authors")
    l2: SourceColumns = SourceColumns("id", "book_title", "book_author")
    title_threshold: float = 0.9
    author_threshold: float = 0.9
    guarded: bool = False

    @property
    def names_author(self) -> AuthorRule:
        """Case-insensitive rule that checks whether the raw author list contains the raw author name."""
        return author_rules.ContainmentRule(wildcards=not self.guarded)

    @property
    def verifies_author(self) -> AuthorRule:
        return author_rules.verified(self.author_threshold)

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the spec as a single-row DataFrame, to be stored with the pairs it produced."""
        values = {
            name: list(value) if isinstance(value, SourceColumns) else value
            for name, value in asdict(self).items()
        }
        return spark.range(1, numPartitions=1).select(
            *(lit(value).alias(name) for name, value in values.items())
        )

    @classmethod
    def from_row(cls, row: Row) -> LinkSpec:
        return cls(
            **row.asDict() | {side: SourceColumns(*row[side]) for side in JOIN_SIDES}
        )


BOOK_LINK_SPEC = LinkSpec()


@dataclass(frozen=True)
class LinkSource:
    """One source, keyed and grouped for matching.

    ``rows`` has ``<name>_id``, ``<name>_key``, ``<name>_author`` and the passthrough columns listed in ``carry``.
    """

    name: str
    rows: DataFrame
    groups: DataFrame

    @classmethod
    def of(
        cls,
        source: DataFrame,
        name: str,
        spec: LinkSpec,
        title_key: Key = alnum_key,
        carry: Sequence[str] = (),
    ) -> LinkSource:
        """Compute and materialize a source's keys and groups, reading only the required columns."""
        columns: SourceColumns = getattr(spec, name)
        passthrough_cols = [column for column in carry if column in source.columns]
        projected_df = repartition_for_parallelism(
            source.select(*dict.fromkeys([*columns, *passthrough_cols])), columns.id
        )
        keys = build_link_keys(name, spec, title_key)
        rows = materialize(
            projected_df.withColumns(keys).select(
                col(columns.id).alias(f"{name}_id"), *keys, *passthrough_cols
            )
        )
        count_col = f"n_{JOIN_SIDES[name]}"
        groups = rows.groupBy(*keys).agg(
            F.min(f"{name}_id").alias(f"{name}_group"), count("*").alias(count_col)
        )
        return cls(name, rows, materialize(groups))

    @property
    def hand(self) -> str:
        return JOIN_SIDES[self.name]

    @property
    def id(self) -> str:
        return f"{self.name}_id"

    @property
    def key(self) -> str:
        return f"{self.name}_key"

    @property
    def group(self) -> str:
        return f"{self.name}_group"

    @property
    def identity(self) -> list[str]:
        """The grouping columns: title key and author."""
        return [self.key, f"{self.name}_author"]

    def members(self, links: DataFrame, how: str = "inner") -> DataFrame:
        """Return the rows of linked groups, replacing the ``identity`` columns with the group id."""
        linked_groups = links.select(*self.identity, self.group).distinct()
        return lookup_join(self.rows, linked_groups, self.identity, how).drop(
            *self.identity
        )

    def without(self, groups: DataFrame) -> LinkSource:
        """Return a copy of this source with the given groups excluded from matching."""
        return replace(self, groups=anti_join(self.groups, groups, self.group))


def build_link_keys(
    side: str, spec: LinkSpec, title_key: Key = alnum_key
) -> dict[str, Column]:
    """Build a source's ``<side>_key`` and ``<side>_author`` columns. Values that must not match become null."""
    columns: SourceColumns = getattr(spec, side)
    key = title_key(columns.title)
    author = col(columns.author)
    if spec.guarded:
        key = nullif(key, lit(""))
    if spec.guarded and side == "l2":
        author = when(author.rlike("[A-Za-z0-9]"), author)
    return {f"{side}_key": key, f"{side}_author": author}


def prepare_link_sources(
    books: DataFrame,
    editions: DataFrame,
    spec: LinkSpec = BOOK_LINK_SPEC,
    carry: Sequence[str] = (),
    title_key: Key = alnum_key,
) -> list[LinkSource]:
    return run_concurrently(
        books.sparkSession,
        lambda: LinkSource.of(books, "l1", spec, title_key, carry),
        lambda: LinkSource.of(editions, "l2", spec, title_key, carry),
    )


def exact_links(
    left: LinkSource, right: LinkSource, spec: LinkSpec = BOOK_LINK_SPEC
) -> DataFrame:
    """Link groups with equal title keys where the book's author list contains the edition's author."""
    left_groups = left.groups.dropna().withColumns(
        {"l2_key": col("l1_key"), "sim": lit(1.0)}
    )
    right_groups = right.groups.dropna()
    skewed_keys = SkewedKeys.between(
        left_groups, right_groups, ["l2_key"], author_rules.CROWDED_TITLE_PAIRS
    )
    return materialize(
        join_on_authors(left_groups, right_groups, spec.names_author, skewed_keys)
    )


def find_similar_titles(
    left: LinkSource, right: LinkSource, threshold: float
) -> DataFrame:
    """Return title key pairs with trigram similarity above the threshold, and the row count for each key."""
    return TrigramJoin(threshold).texts(left.groups, right.groups, "l1_key", "l2_key")


def link_by_author_rule(
    title_pairs: DataFrame, left: LinkSource, right: LinkSource, rule: AuthorRule
) -> DataFrame:
    """Link groups whose title keys were paired by ``find_similar_titles`` and whose authors satisfy the rule."""
    skewed_keys = SkewedKeys.between(
        title_pairs, right.rows, ["l2_key"], author_rules.CROWDED_TITLE_PAIRS, "n_left"
    )
    left_groups = lookup_join(
        left.groups,
        title_pairs.select("l1_key", "l2_key", "sim"),
        ["l1_key"],
        keys_of=left.rows,
    )
    right_groups = lookup_join(
        right.groups, title_pairs, ["l2_key"], "semi", keys_of=right.rows
    )
    if skewed_keys:
        left_groups, right_groups = materialize_all(left_groups, right_groups)
    return materialize(join_on_authors(left_groups, right_groups, rule, skewed_keys))


def expand_links_to_rows(
    links: DataFrame, left: LinkSource, right: LinkSource
) -> DataFrame:
    """Expand group-level links into all of their row-level pairs."""
    return expand_pairs(links, left.rows, left.identity, right.rows, right.identity)
