"""Entity resolution: resolve many-to-many links into one cluster per work or a one-to-one crosswalk."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when

from shelfweld.operators.allocation import allocate
from shelfweld.operators.cascade import MatchCascade
from shelfweld.operators.components import connected_components, build_star_edges
from shelfweld.operators.skew import lookup_join, pair_join
from shelfweld.operators.updates import union_with_label
from shelfweld.sources.scratch import materialize


def cluster_records(cascade: MatchCascade, shared_key: str = "isbn") -> DataFrame:
    """Assign every book and edition to a cluster of records connected by verified pairs or the same ``shared_key``.

    Returns ``source, id, root_source, root_id, cluster_size``. The root is the book with the lowest id, or
    the edition with the lowest id if the cluster has no books. The cascade must include ``shared_key``.

    The graph is reduced before computing connected components: only editions are nodes, linked duplicates
    collapse into one node, and a book only contributes edges between its linked editions.
    """
    links = cascade.verified_links
    editions = materialize(
        cascade.right.members(links, how="left").select(
            col("l2_id").alias("id"),
            coalesce("l2_group", "l2_id").alias("node"),
            shared_key,
        )
    )
    edges = build_star_edges(links, "l1_group", "l2_group").union(
        build_star_edges(editions.filter(col(shared_key) != ""), shared_key, "node")
    )
    components = connected_components(edges)

    def with_component(nodes: DataFrame) -> DataFrame:
        joined = lookup_join(nodes, components, ["node"], "left")
        return joined.withColumn("component", coalesce("component", "node")).drop(
            "node"
        )

    book_groups = with_component(
        links.groupBy(*cascade.left.identity).agg(F.min("l2_group").alias("node"))
    )
    books = lookup_join(cascade.left.rows, book_groups, cascade.left.identity, "left")
    sources = {
        "l1": books.selectExpr("l1_id AS id", "component"),
        "l2": with_component(editions.drop(shared_key)),
    }
    members = materialize(union_with_label("source", sources))

    min_book_id = F.min(when(col("source") == "l1", col("id")))
    clustered_members = members.filter("component IS NOT NULL")
    clusters = clustered_members.groupBy("component").agg(
        when(min_book_id.isNotNull(), "l1").otherwise("l2").alias("root_source"),
        coalesce(min_book_id, F.min("id")).alias("root_id"),
        count("*").alias("cluster_size"),
    )
    unmatched_books = members.filter("component IS NULL").selectExpr(
        "source", "id", "source", "id", "1L"
    )
    return (
        lookup_join(clustered_members, clusters, ["component"])
        .drop("component")
        .union(unmatched_books)
    )


def match_one_to_one(cascade: MatchCascade) -> DataFrame:
    """Build a one-to-one crosswalk ``l1_id, l2_id, stage, sim`` by greedy matching.

    Verified pairs are processed by descending score, then by id, and accepted if both rows are still unmatched.
    The two stages cover disjoint rows, so their matches never conflict.
    """
    links = cascade.verified_links
    join_keys = cascade.left.identity
    candidates = pair_join(cascade.left.rows, links, join_keys).selectExpr(
        "l1_id AS bidder",
        "l2_group AS pool",
        "struct(-sim AS rank, l1_id) AS turn",
        "sim AS score",
    )
    matches = allocate(
        candidates,
        cascade.right.members(links).selectExpr("l2_group AS pool", "l2_id AS seat"),
    )
    stages = lookup_join(
        cascade.left.rows, links.select(*join_keys, "stage").distinct(), join_keys
    )
    return (
        matches.toDF("l1_id", "l2_id", "sim")
        .join(stages, "l1_id")
        .select("l1_id", "l2_id", "stage", "sim")
    )
