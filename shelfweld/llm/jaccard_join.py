"""Near-duplicate grouping using an exact Jaccard self-join on word shingles.

1. Documents with identical shingle sets are deduplicated into one set.
2. A shingle unique to one set cannot be in any intersection, so sets with too many unique shingles are pruned.
   A hash-based sample of one third of the shingles is enough to prune most sets; the rest are checked
   against all their shingles.
3. The remaining sets get ``partenum`` signatures. The *leader* of a signature is the set that has it with the
   highest ``typicality`` (mean shingle frequency). All sets with a signature assigned to one leader form its
   *block*. Similar sets always share a block.
4. Every member is compared with its leader. The resulting edges connect the sets into initial *clusters* (the
   ``family`` column). Only an edge between two clusters of one block can still change the result, and most blocks
   contain a single cluster, so they need no further work.
5. For a *large cluster*, one with many members in a block, other sets are first compared with its ``centre``, the
   member with the highest ``typicality``, and with the whole cluster only if they are close enough. Comparisons
   run in tiles of bounded size that return a spanning forest rather than all pairs.
6. The groups are the connected components.

There are no false negatives. Shingles are compared by their 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    max_by,
    size,
    struct,
)

from shelfweld.llm.arrays import (
    lookup_sorted,
    from_list_array,
    parent_indices,
    to_list_array,
)
from shelfweld.llm.partenum import PartEnum
from shelfweld.llm.steps import (
    find_hot_keys,
    select_id_and_text,
    filter_by_group,
    salted_join,
    store,
    stored,
    text_version,
)
from shelfweld.llm.texts import (
    LOWERCASE_TABLE,
    Columns,
    TextBatch,
    WordBatch,
    split_by_weight,
    map_batches,
    map_texts,
)
from shelfweld.operators.components import connected_components

# Approximate limits on the number of shingles and sets on each side of a tile.
SHINGLES_PER_TILE = 200_000
TILE_SETS = 500
# A cluster with more members than this in one block is treated as a large cluster.
CROWD_SETS = 200

_SIGNATURE_BATCH_SIZE = 200_000
_MATRIX_COLUMNS = 4096
_HASH_RANGE_THIRD = np.uint64((1 << 64) // 3)


def group_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per id: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its component.

    Two documents are connected if the Jaccard similarity of their shingle sets is at least ``threshold``. Words are
    split on ASCII whitespace, with A-Z lower-cased. A text shorter than a shingle is treated as one shingle.
    Null texts and texts without words match nothing. Rows with a null id are dropped. If several rows share an id,
    only the one with the highest text hash is used, and that hash is returned as ``version``.
    """
    scheme = PartEnum(Fraction(threshold).limit_denominator(10_000))
    version = text_version(docs[text_col]).alias("version")
    texts = select_id_and_text(docs, id_col, text_col, version).filter(
        "doc_id IS NOT NULL"
    )
    profiles = _profile_shingle_sets(texts, shingle_words, scheme.threshold)
    components = _find_components(texts, profiles, shingle_words, scheme)
    hot_keys = find_hot_keys(profiles.filter("doc_id = set_id"), ["set_id"], "n_copies")
    grouped = salted_join(profiles, components, ["set_id"], hot_keys, "left")
    return grouped.selectExpr(
        "doc_id",
        "size AS n_shingles",
        "coalesce(component, set_id) AS component_id",
        "version",
    )


def deduplicate_by_group(
    docs: DataFrame, groups: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Keep one row per ``group_near_duplicates`` group, the one with the smallest id, plus all rows with a null id."""
    canonical = groups.filter("doc_id = component_id").select("doc_id", "version")
    # A range predicate keeps version out of the join key, so the join and the deduplication share one shuffle by id.
    same_text = (
        text_version(docs[text_col]).cast("long") - canonical["version"]
    ).between(0, 0)
    deduplicated = docs.join(
        canonical, (docs[id_col] == canonical["doc_id"]) & same_text, "semi"
    ).dropDuplicates([id_col])
    return deduplicated.union(docs.filter(docs[id_col].isNull()))


def _meets_threshold(
    overlap: Column | np.ndarray, total_size: Column | np.ndarray, threshold: Fraction
) -> Column | np.ndarray:
    """Check whether two sets meet the Jaccard threshold, given their intersection size and the sum of their sizes."""
    return (
        overlap * (threshold.numerator + threshold.denominator)
        >= total_size * threshold.numerator
    )


@stored
def _profile_shingle_sets(
    texts: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return per id the set ``size``, ``set_id`` (smallest id with the same set) and ``may_link`` (false if pruned)."""

    def profile_batch(rows: pa.RecordBatch, batch: TextBatch) -> Columns:
        shingles, sizes = WordBatch(batch, LOWERCASE_TABLE).shingle_sets(width)
        is_sampled = shingles < _HASH_RANGE_THIRD
        n_sampled = np.bincount(parent_indices(sizes)[is_sampled], minlength=len(sizes))
        return {
            "doc_id": rows["doc_id"],
            "version": rows["version"],
            "size": sizes,
            "fingerprint": [
                xxhash.xxh3_128_digest(shingle_set)
                for shingle_set in np.split(shingles, sizes.cumsum()[:-1])
            ],
            "tried": to_list_array(shingles[is_sampled].view(np.int64), n_sampled),
        }

    schema = (
        "doc_id long, version int, size long, fingerprint binary, tried array<long>"
    )
    row_profiles = store(map_texts(texts, profile_batch, schema))
    unique_shingle_counts = (
        row_profiles.select("doc_id", explode("tried").alias("shingle"))
        .groupBy("shingle")
        .agg(count("*").alias("n_rows"), F.min("doc_id").alias("doc_id"))
        .filter("n_rows = 1")
        .groupBy("doc_id")
        .agg(count("*").alias("n_private"))
    )
    # When several texts share an id, unique shingles cannot be attributed to one text, so they are not used to prune.
    max_overlap = col("size") - expr("IF(n_texts = 1, coalesce(n_private, 0), 0)")
    doc_profiles = store(
        row_profiles.groupBy("doc_id")
        .agg(
            F.max(struct("version", "size", "fingerprint")).alias("chosen"),
            count("*").alias("n_texts"),
        )
        .select("doc_id", "chosen.*", "n_texts")
        .join(unique_shingle_counts, "doc_id", "left")
        .withColumn(
            "may_link",
            (col("size") > 0)
            & _meets_threshold(max_overlap, col("size") + max_overlap, threshold),
        )
    )
    return filter_by_group(
        doc_profiles, ["fingerprint"], F.min("doc_id").alias("first_id"), having="true"
    ).selectExpr(
        "doc_id",
        "version",
        "size",
        "IF(size > 0, first_id, doc_id) AS set_id",
        "n_rows AS n_copies",
        "may_link",
    )


@stored
def _find_components(
    texts: DataFrame, profiles: DataFrame, width: int, scheme: PartEnum
) -> DataFrame:
    sets = _filter_linkable_sets(
        texts, profiles.filter("may_link AND doc_id = set_id"), width, scheme.threshold
    )
    members = _compare_with_leaders(_build_blocks(sets, scheme), sets, scheme.threshold)
    clusters = store(
        connected_components(
            members.filter("is_linked").selectExpr("leader AS a", "set_id AS b")
        )
    )
    bridge_edges = _find_bridge_edges(
        members, clusters.toDF("set_id", "family"), sets, scheme.threshold
    )
    components = (
        clusters
        if bridge_edges.isEmpty()
        else connected_components(bridge_edges.union(clusters))
    )
    return components.toDF("set_id", "component")


@stored
def _filter_linkable_sets(
    texts: DataFrame, candidates: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return the sets that share enough shingles with other candidates to possibly meet the threshold.

    Only shared ``shingles`` are kept, with their ``frequencies``. ``typicality`` is the set's mean shingle frequency.
    """

    def explode_shingles(rows: pa.RecordBatch, batch: TextBatch) -> Columns:
        shingles, sizes = WordBatch(batch, LOWERCASE_TABLE).shingle_sets(width)
        return {
            "set_id": rows["doc_id"].take(parent_indices(sizes)),
            "shingle": shingles.view(np.int64),
        }

    join_keys = ["doc_id", "version"]
    candidate_texts = texts.join(candidates, join_keys, "semi").dropDuplicates(
        join_keys
    )
    shared_shingles = filter_by_group(
        store(
            map_texts(candidate_texts, explode_shingles, "set_id long, shingle long")
        ),
        ["shingle"],
    )
    n_shared = size("shared").cast("long")
    return (
        shared_shingles.groupBy("set_id")
        .agg(
            collect_list(struct("shingle", "n_rows")).alias("shared"),
            F.sum("n_rows").alias("total"),
        )
        .join(candidates.select("set_id", "size"), "set_id")
        .filter(_meets_threshold(n_shared, col("size") + n_shared, threshold))
        .withColumn("typicality", col("total") / col("size"))
        .selectExpr(
            "set_id",
            "size",
            "typicality",
            "shared.shingle AS shingles",
            "shared.n_rows AS frequencies",
        )
    )


@stored
def _build_blocks(sets: DataFrame, scheme: PartEnum) -> DataFrame:
    """Return ``leader, set_id`` for every block member. A signature's leader has the highest ``typicality``."""

    def compute_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for rows in (
            rows
            for batch in batches
            for rows in split_by_weight(batch, batch["size"], _SIGNATURE_BATCH_SIZE)
        ):
            ids = rows["set_id"].to_numpy()
            sizes = rows["size"].to_numpy()
            (shingles, n_shared), (frequencies, _) = from_list_array(
                rows["shingles"]
            ), from_list_array(rows["frequencies"])
            set_indices, signatures = scheme.sign(
                sizes, n_shared, shingles.view(np.uint64), frequencies
            )
            ranks = rows["typicality"].to_numpy().astype(np.float32)[set_indices]
            yield {
                "signature": signatures.view(np.int64),
                "set_id": ids[set_indices],
                "rank": ranks,
            }

    set_signatures = store(
        map_batches(sets, compute_signatures, "signature long, set_id long, rank float")
    )
    # Break ties consistently across signatures to keep the number of leaders small.
    leader = expr("max_by(set_id, rank * (1 + hash(set_id) * 1e-17)) AS leader")
    with_leaders = filter_by_group(set_signatures, ["signature"], leader)
    return with_leaders.filter("set_id != leader").select("leader", "set_id").distinct()


def _with_pivot_overlap(
    members: DataFrame, pivot_col: str, sets: DataFrame
) -> DataFrame:
    """Add each member's ``size``, ``typicality`` and ``n_shared``, and its ``overlap`` with the ``pivot_col`` set."""
    pivots = sets.selectExpr(
        f"set_id AS {pivot_col}", "size AS pivot_size", "shingles AS pivot_shingles"
    )
    hot_keys = find_hot_keys(members.groupBy(pivot_col).count(), [pivot_col], "count")
    pairs = salted_join(
        members.join(sets.drop("frequencies"), "set_id"), pivots, [pivot_col], hot_keys
    )
    return pairs.selectExpr(
        *(
            *members.columns,
            "size",
            "typicality",
            "pivot_size",
            "bigint(size(shingles)) AS n_shared",
        ),
        "bigint(size(array_intersect(shingles, pivot_shingles))) AS overlap",
    )


@stored
def _compare_with_leaders(
    blocks: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Compute each block member's overlap with its leader, setting ``is_linked`` if the pair meets the threshold."""
    is_linked = _meets_threshold(col("overlap"), expr("size + pivot_size"), threshold)
    return _with_pivot_overlap(blocks, "leader", sets).withColumn(
        "is_linked", is_linked
    )


@stored
def _find_bridge_edges(
    members: DataFrame, families: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return edges ``a, b`` between clusters that are connected by a similar pair within a block."""
    clustered = store(
        members.join(families, "set_id", "left").withColumn(
            "family", coalesce("family", "set_id")
        )
    )
    is_mixed = expr("min(family) < max(family) AS is_mixed")
    leader_cluster = expr("max(family) FILTER (WHERE is_linked) AS leading_family")
    mixed_blocks = filter_by_group(
        clustered, ["leader"], is_mixed, leader_cluster, having="is_mixed"
    ).drop("n_rows")
    keys = ["leader", "family"]
    cluster_sizes = mixed_blocks.groupBy(*keys).agg(
        count("*").alias("n_rows"), max_by("set_id", "typicality").alias("centre")
    )
    large_clusters = store(cluster_sizes.filter(col("n_rows") > CROWD_SETS))
    mixed_blocks = store(
        salted_join(
            mixed_blocks,
            large_clusters.drop("n_rows"),
            keys,
            find_hot_keys(large_clusters, keys),
            "left",
        )
    )
    # At least one of any two clusters is not the leader's, so the leader's cluster can be left off the query side.
    searches = mixed_blocks.filter("centre IS NULL").selectExpr(
        *(
            "leader",
            "leader AS centre",
            "set_id",
            "family",
            "size",
            "n_shared AS reach",
        ),
        *("family IS DISTINCT FROM leading_family AS seeks", "true AS is_sought"),
    )
    if not large_clusters.isEmpty():
        searches = searches.unionByName(
            _plan_cluster_searches(mixed_blocks, large_clusters, sets, threshold)
        )
    return _search_in_tiles(searches, sets, threshold)


@stored
def _plan_cluster_searches(
    members: DataFrame, crowds: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """For each large cluster in ``crowds``, return its members and the other sets in its block that could match one.

    Each pair of large clusters is compared once. No member has more than ``radius`` shared shingles that the centre
    lacks, so a set's overlap with any member is bounded by ``reach``: its overlap with the centre plus that radius.
    """
    hot_keys = find_hot_keys(members.groupBy("leader").count(), ["leader"], "count")
    candidates = members.selectExpr("leader", "set_id", "family", "centre AS home")
    centre_pairs = salted_join(
        candidates, crowds.select("leader", "centre"), ["leader"], hot_keys
    )
    centre_overlaps = store(
        _with_pivot_overlap(
            centre_pairs.filter("home IS NULL OR home <= centre"), "centre", sets
        )
    )
    radius = expr("max(n_shared - overlap) FILTER (WHERE home = centre) AS radius")
    searches = filter_by_group(
        centre_overlaps, ["leader", "centre"], radius
    ).selectExpr(
        *(
            "leader",
            "centre",
            "set_id",
            "family",
            "size",
            "least(n_shared, overlap + radius) AS reach",
        ),
        *("home IS DISTINCT FROM centre AS seeks", "home <=> centre AS is_sought"),
    )
    return searches.filter(
        _meets_threshold(col("reach"), expr("size + reach"), threshold)
    )


def _search_in_tiles(
    searches: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Compare every query set (``seeks``) with every target set (``is_sought``) per ``leader`` and ``centre``.

    ``reach`` is an upper bound on a set's overlap with any other set, which limits the size of a possible match.
    """
    max_match_size = f"reach * {threshold.numerator + threshold.denominator} DIV {threshold.numerator} - size"
    weight = f"least(greatest(size / {SHINGLES_PER_TILE}, 1 / {TILE_SETS}), 1)"
    candidates = filter_by_group(
        searches.withColumn("largest", expr(max_match_size)),
        ["leader", "centre"],
        expr("min(size) FILTER (WHERE is_sought) AS smallest_size"),
        expr("max(largest) FILTER (WHERE seeks) AS largest_sought"),
        expr(f"ceil(sum({weight}) FILTER (WHERE seeks)) AS tile_rows"),
        expr(f"ceil(sum({weight}) FILTER (WHERE is_sought)) AS tile_columns"),
        having="n_rows > 1 AND largest_sought >= smallest_size",
    ).join(sets.select("set_id", "shingles"), "set_id")

    def assign_tiles(
        side: DataFrame, hash_axis: str, replicated_axis: str
    ) -> DataFrame:
        return side.selectExpr(
            *(
                "leader",
                "centre",
                "family",
                "size",
                "shingles",
                f"{hash_axis == 'row'} AS seeks",
            ),
            f"pmod(xxhash64(set_id), tile_{hash_axis}s) AS tile_{hash_axis}",
            f"explode(sequence(0L, tile_{replicated_axis}s - 1)) AS tile_{replicated_axis}",
        )

    queries = assign_tiles(
        candidates.filter("seeks AND largest >= smallest_size"), "row", "column"
    )
    targets = assign_tiles(
        candidates.filter("is_sought AND size <= largest_sought"), "column", "row"
    )
    tiles = queries.unionByName(targets).groupBy(
        "leader", "centre", "tile_row", "tile_column"
    )
    return tiles.applyInArrow(
        lambda tile: _tile_component_edges(tile, threshold), "a long, b long"
    )


def _tile_component_edges(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Return edges joining each cluster to the smallest cluster id in its connected component within the tile."""
    is_query = tile["seeks"].to_numpy()
    queries = tile.filter(is_query)
    targets = tile.filter(~is_query)
    total_sizes = queries["size"].to_numpy()[:, None] + targets["size"].to_numpy()
    rows, columns = np.nonzero(
        _meets_threshold(
            _overlaps(queries["shingles"], targets["shingles"]), total_sizes, threshold
        )
    )
    ids, nodes = np.unique(tile["family"].to_numpy(), return_inverse=True)
    edges = np.stack([nodes[is_query][rows], nodes[~is_query][columns]])
    labels = np.arange(len(ids))
    while (labels[edges[0]] != labels[edges[1]]).any():
        np.minimum.at(labels, edges.ravel(), labels[edges[::-1]].ravel())
        labels = labels[labels]
    is_non_root = ids != ids[labels]
    return pa.table({"a": ids[labels][is_non_root], "b": ids[is_non_root]})


def _overlaps(left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying incidence matrices over the shingles common to both sides."""
    sides = from_list_array(left), from_list_array(right)
    common = np.intersect1d(sides[0][0], sides[1][0])
    entries = [
        (len(sizes), parent_indices(sizes), *lookup_sorted(common, shingles))
        for shingles, sizes in sides
    ]
    overlaps = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(common), _MATRIX_COLUMNS):
        matrices = []
        for n_sets, set_indices, hits, columns in entries:
            in_chunk = (columns >= start) & (columns < start + _MATRIX_COLUMNS)
            matrices.append(
                np.zeros(
                    (n_sets, min(len(common) - start, _MATRIX_COLUMNS)), np.float32
                )
            )
            matrices[-1][set_indices[hits[in_chunk]], columns[in_chunk] - start] = 1
        overlaps += (matrices[0] @ matrices[1].T).astype(np.int64)
    return overlaps
