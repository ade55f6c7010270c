"""Jaccard similarity self-join on word n-grams, using MinHash locality-sensitive hashing (LSH).

1. Documents with identical n-gram sets are deduplicated into a single node.
2. Nodes are shuffled by band hash. Nodes that share an LSH bucket are candidates.
3. Candidate pairs are never materialized, as a bucket of near-duplicates produces too many. Instead each node is
   assigned to a bounded-size *block* with other members of its largest bucket, and routed to every block that may
   contain one of its candidates. Each block pair, or *tile*, is verified on the full n-gram sets.
4. A tile returns a link count and a local cluster per node. Connected components merge the local clusters.

Bucket size is not capped, and every candidate pair is resolved. Skewed groups of distinct but similar texts, which
span several blocks, are first pruned in linear time:

- An n-gram unique to one text is in no intersection. Texts of equal size that differ only in such n-grams are
  *equivalent*: they have the same similarity to every other text, so one can represent them all, whether or not
  they are linked to each other.
- A text with too many unique n-grams to match even an equivalent text is flagged ``aloof``. It shares too few
  n-grams with any text of equal or greater size, so two flagged texts are never linked and need no verification.
- The join compares each remaining member with the group's centroid. Members close to it provably form a clique.
  They are flagged ``united``, and the pairs among them need no verification.
- Deduplication needs no link counts, so it merges any nodes connected by the tiles of adjacent blocks.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendloom.llm.batches import map_texts, to_valid_utf8
from spendloom.llm.minhash import (
    SKETCH_TYPE,
    Banding,
    compute_similarity_lower_bounds,
    gram_lists,
    compute_jaccard_matrix,
    sketch,
)
from spendloom.llm.steps import Steps, document_key, unique_column_name
from spendloom.operators.components import connected_components
from spendloom.operators.relational import (
    aggregate,
    join_null_safe,
    get_shuffle_partitions,
)

# SQL expressions for the blocks of group ``h`` that a node can be routed to.
_ALL_BLOCKS = "sequence(0L, h.n_blocks - 1)"
_NEIGHBOURING_BLOCKS = (
    "filter(sequence(place - 1, place + 1), i -> i >= 0 AND i < h.n_blocks)"
)

# Number of members whose majority vote defines a group's centroid. A poor centroid affects runtime, not results.
_NUM_PIVOTS = 9


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking documents whose ``width``-word n-gram sets have a similarity of at least ``threshold``.

    ``recall`` is the probability of finding a link exactly at the threshold; it rises steeply above it. A block holds
    about ``block_grams`` n-grams or ``block_nodes`` texts, whichever limit is hit first, which bounds task memory.
    """

    threshold: float = 0.8
    width: int = 5
    recall: float = 0.9999
    max_hashes: int = 192
    block_grams: int = 2**18
    block_nodes: int = 768

    @property
    def banding(self) -> Banding:
        return Banding.for_recall(self.threshold, self.recall, self.max_hashes)


def jaccard_join(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster similar documents and return ``doc_id``, ``class_id`` and ``n_links`` for each row.

    ``n_links`` counts the other rows it is linked to, including duplicates. ``class_id`` is the smallest id in its
    connected component, and is null only if all those ids are. A text shorter than an n-gram counts as one n-gram.
    Null and empty texts have no n-grams and no links. Very long texts are compared in full, each as its own block.
    Duplicate rows are preserved and linked to each other. Other columns are ignored, and empty input returns an
    empty result.
    """
    clusters = _find_similarity_clusters(docs, similarity, count_links=True)
    return clusters.selectExpr("key.doc_id", "first.doc_id AS class_id", "n_links")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the row with the smallest id in each ``jaccard_join`` cluster, unchanged.

    Ties between rows with the same id and text are broken by a hash of the other columns.
    """
    key_col = unique_column_name(docs, "key")
    rank_col = unique_column_name(docs, "place")
    canonical_rows = _find_similarity_clusters(
        docs, similarity, count_links=False
    ).filter("key = first")
    canonical_keys = Steps(docs.sparkSession).materialize(
        canonical_rows.select(F.col("key").alias(key_col)).distinct()
    )
    dedup_window = Window.partitionBy(key_col).orderBy(
        F.xxhash64(F.to_json(F.struct(docs.drop("text")["*"])))
    )
    # Spark keeps only each task's first row per key before this window, so duplicate rows do not create a hot key.
    ranked = docs.withColumn(key_col, document_key()).withColumn(
        rank_col, F.row_number().over(dedup_window)
    )
    return (
        ranked.filter(F.col(rank_col) == 1)
        .join(canonical_keys.hint("shuffle_hash"), key_col, "left_semi")
        .drop(key_col, rank_col)
    )


def _find_similarity_clusters(
    docs: DataFrame, similarity: SimilarityConfig, count_links: bool
) -> DataFrame:
    """Return each row's ``key``, the smallest key in its cluster (``first``) and ``n_links``.

    ``n_links`` may be an undercount unless ``count_links`` is set.
    """
    texts = docs.select(document_key().alias("key"), to_valid_utf8().alias("text"))
    sketch_col = map_texts(
        partial(sketch, width=similarity.width, banding=similarity.banding),
        SKETCH_TYPE,
        texts.text,
    )
    with Steps(docs.sparkSession) as scratch:
        sketches = scratch.materialize(
            texts.select("key", sketch_col.alias("sketch")).select("key", "sketch.*")
        )
        nodes = scratch.materialize(
            aggregate(
                sketches.filter("n_grams > 0"),
                ["node", "n_grams"],
                "min(key) AS key",
                "count(*) AS copies",
                "any_value(bands) AS bands",
            )
        )
        verified = _verify_candidates(texts, nodes, similarity, count_links, scratch)
        roots = connected_components(verified.select("node", "local_class"), scratch)
        link_counts = aggregate(verified, ["node"], "sum(n_links) AS n_links")
        nodes_with_links = nodes.join(link_counts, "node", "left").join(
            roots, "node", "left"
        )
        members = scratch.materialize(
            nodes_with_links.selectExpr(
                "node",
                "key",
                "nvl(root, node) AS root",
                "copies - 1 + nvl(n_links, 0) AS n_links",
            )
        )
        labelled = join_null_safe(
            members.drop("key"),
            aggregate(members, ["root"], "min(key) AS first"),
            ["root"],
        )
        clusters = join_null_safe(
            sketches.select("key", "node"), labelled, ["node"], "left"
        )
        result = clusters.selectExpr(
            "key", "nvl(first, key) AS first", "nvl(n_links, 0) AS n_links"
        )
        return Steps(docs.sparkSession).materialize(result)


class _GroupAssignment(NamedTuple):
    """Bucket (``memberships``), group (``housed``) and block (``placed``) assignments for nodes with candidates.

    A node's group id, ``home``, is derived from its largest bucket. A bucket's members are assigned to buckets at
    least as large, so each bucket spans few groups: at most the square root of the number of band hashes.
    """

    memberships: DataFrame
    housed: DataFrame
    placed: DataFrame

    @classmethod
    def of(
        cls, band_hashes: DataFrame, nodes: DataFrame, scratch: Steps
    ) -> _GroupAssignment:
        buckets = aggregate(
            band_hashes, ["band"], "count(*) AS size", "max(xxhash64(node)) AS home"
        ).filter("size > 1")
        members = scratch.materialize(
            band_hashes.join(scratch.materialize(buckets).hint("shuffle_hash"), "band")
        )
        node_groups = aggregate(
            members, ["node"], "max(struct(size, home)).home AS home"
        )
        group_cols = {"home": F.xxhash64("home", "aloof"), "united": F.lit(False)}
        grouped_nodes = scratch.materialize(
            node_groups.join(nodes, "node").withColumns(group_cols)
        )
        return cls(
            members.select("band", "node"),
            grouped_nodes,
            scratch.materialize(_assign_blocks(grouped_nodes)),
        )

    def candidates_of(self, nodes: DataFrame) -> DataFrame:
        """Return the nodes that share a bucket with any of ``nodes``, including those nodes themselves."""
        bands = (
            self.memberships.join(nodes, "node", "left_semi").select("band").distinct()
        )
        return (
            join_null_safe(self.memberships, bands, ["band"], "left_semi")
            .select("node")
            .distinct()
        )


def _verify_candidates(
    texts: DataFrame,
    nodes: DataFrame,
    similarity: SimilarityConfig,
    count_links: bool,
    scratch: Steps,
) -> DataFrame:
    """Return one or more rows per linked ``node``, each with a partial ``n_links`` and a ``local_class`` node id."""
    min_grams = similarity.block_grams // similarity.block_nodes
    max_grams = similarity.block_grams
    load_expr = (
        f"least(greatest(n_grams, {min_grams}), {max_grams}) / {max_grams} AS load"
    )
    band_hashes = nodes.selectExpr("node", "explode(bands) AS band")
    assignment = _GroupAssignment.of(
        band_hashes,
        nodes.selectExpr("node", "key", "copies", load_expr, "false AS aloof"),
        scratch,
    )
    candidate_texts = texts.join(
        assignment.housed.select("key", "node").hint("shuffle_hash"), "key"
    )
    texts = scratch.materialize(
        candidate_texts.select("node", "text").dropDuplicates(["node"])
    )

    skewed_nodes = assignment.placed.filter("n_blocks > 1")
    if skewed_nodes.isEmpty():
        return _verify_grouped_nodes(
            texts, assignment, similarity, count_links, scratch
        )
    equivalents = scratch.materialize(
        _find_equivalent_nodes(texts, assignment, skewed_nodes, similarity, scratch)
    )
    proxy_bands = (
        assignment.memberships.join(equivalents, "node", "left")
        .selectExpr("nvl(proxy, node) AS node", "band")
        .distinct()
    )
    proxies = assignment.housed.join(equivalents, "node", "left").selectExpr(
        "node",
        "nvl(all_copies, copies) AS copies",
        "load",
        "twins_are_linked <=> false AS aloof",
    )
    verified = _verify_grouped_nodes(
        texts,
        _GroupAssignment.of(proxy_bands, proxies, scratch),
        similarity,
        count_links,
        scratch,
    )

    proxy_links = aggregate(
        verified, ["node"], "sum(n_links) AS outward"
    ).withColumnRenamed("node", "proxy")
    linked = join_null_safe(equivalents, proxy_links, ["proxy"], "left").filter(
        "inward > 0 OR outward > 0"
    )
    return verified.union(
        linked.selectExpr(
            "node", "inward + IF(node = proxy, 0, nvl(outward, 0))", "proxy"
        )
    )


def _find_equivalent_nodes(
    texts: DataFrame,
    assignment: _GroupAssignment,
    skewed_nodes: DataFrame,
    similarity: SimilarityConfig,
    scratch: Steps,
) -> DataFrame:
    """Group skewed nodes and their candidates into equivalence classes.

    Each ``node`` gets its class's representative (``proxy``), the class's row count (``all_copies``) and its link
    count within the class (``inward``).

    N-gram frequencies are counted over all candidates of these nodes. The digest of a node's shared n-grams is
    computed by XORing its unique n-grams out of the full digest, so frequent n-grams are never joined back.
    """
    candidates = scratch.materialize(assignment.candidates_of(skewed_nodes))
    grams_col = map_texts(
        partial(gram_lists, width=similarity.width), "array<bigint>", F.col("text")
    )
    gram_sets = scratch.materialize(
        _with_texts(assignment.candidates_of(candidates), texts).select(
            "node", grams_col.alias("grams")
        )
    )
    grams = gram_sets.selectExpr(
        "node", "explode(grams) AS gram", "false AS is_private"
    )
    unique_grams = aggregate(
        grams, ["gram"], "min(node) AS node", "count(*) = 1 AS is_private"
    ).filter("is_private")
    signatures = aggregate(
        grams.unionByName(unique_grams),
        ["node"],
        "count_if(NOT is_private) AS size",
        "count_if(is_private) AS n_private",
        "struct(bit_xor(gram) AS low, bit_xor(xxhash64(gram)) AS high) AS shared",
    )
    members = scratch.materialize(
        signatures.join(candidates, "node").join(
            assignment.housed.select("node", "copies"), "node"
        )
    )
    signature_cols = ["size", "n_private", "shared"]
    classes = aggregate(
        members, signature_cols, "min(node) AS proxy", "sum(copies) AS all_copies"
    )
    link_condition = (
        f"(size - n_private) / (size + n_private) >= {similarity.threshold}D"
    )
    link_exprs = (
        f"{link_condition} AS twins_are_linked",
        f"IF({link_condition}, all_copies - copies, 0) AS inward",
    )
    return join_null_safe(members, classes, signature_cols).selectExpr(
        "node", "proxy", "all_copies", *link_exprs
    )


def _verify_grouped_nodes(
    texts: DataFrame,
    assignment: _GroupAssignment,
    similarity: SimilarityConfig,
    count_links: bool,
    scratch: Steps,
) -> DataFrame:
    memberships, grouped_nodes, node_blocks = assignment

    def verify_blocks(node_blocks: DataFrame, target_blocks_expr: str) -> DataFrame:
        routes = scratch.materialize(
            _build_block_routes(memberships, node_blocks, target_blocks_expr)
        )
        return scratch.materialize(_verify(texts, routes, similarity))

    skewed_nodes = node_blocks.filter("n_blocks > 3")
    if skewed_nodes.isEmpty():
        return verify_blocks(node_blocks, _ALL_BLOCKS)
    if count_links:
        consolidated = scratch.materialize(
            grouped_nodes.drop("home").join(
                _choose_primary_groups(memberships, skewed_nodes), "node"
            )
        )
        initial_links = _find_cliques(
            texts,
            scratch.materialize(_assign_blocks(consolidated)),
            similarity,
            scratch,
        )
        cluster_members = initial_links.selectExpr("node", "local_class AS root")
    else:
        initial_links = verify_blocks(skewed_nodes, _NEIGHBOURING_BLOCKS)
        cluster_members = _find_large_clusters(
            grouped_nodes,
            connected_components(initial_links.select("node", "local_class"), scratch),
        )
    regrouped = scratch.materialize(_regroup_by_cluster(grouped_nodes, cluster_members))
    return initial_links.union(
        verify_blocks(scratch.materialize(_assign_blocks(regrouped)), _ALL_BLOCKS)
    )


def _assign_blocks(grouped_nodes: DataFrame) -> DataFrame:
    """Hash-partition each group into enough blocks for its load, adding each node's block index as ``place``."""
    block_counts = aggregate(grouped_nodes, ["home"], "ceil(sum(load)) AS n_blocks")
    return join_null_safe(grouped_nodes, block_counts, ["home"]).selectExpr(
        "*", "pmod(xxhash64(node, home), n_blocks) AS place"
    )


def _choose_primary_groups(
    memberships: DataFrame, skewed_nodes: DataFrame
) -> DataFrame:
    """Consolidate similar nodes that are split across several groups.

    Each bucket votes for its largest group, and each node takes the group with the most votes from its buckets.
    """
    bucket_groups = aggregate(
        memberships.join(skewed_nodes, "node"),
        ["band"],
        "max(struct(n_blocks, home)).home AS home",
    )
    votes = aggregate(
        join_null_safe(memberships, bucket_groups, ["band"]),
        ["node", "home"],
        "count(*) AS votes",
    )
    return aggregate(votes, ["node"], "max(struct(votes, home)).home AS home")


def _find_cliques(
    texts: DataFrame,
    skewed_nodes: DataFrame,
    similarity: SimilarityConfig,
    scratch: Steps,
) -> DataFrame:
    """Return the nodes near each group's centroid, with their ``n_links`` within that clique and a ``local_class``.

    Pivots are replicated to every block of their group, so all blocks compute the same centroid.
    """
    pivot_slots = skewed_nodes.selectExpr(
        "node", "home", f"pmod(xxhash64(node), {_NUM_PIVOTS}) AS seat"
    )
    pivots = aggregate(pivot_slots, ["home", "seat"], "min(node) AS node").drop("home")
    routes = skewed_nodes.join(pivots, "node", "left").withColumn(
        "is_witness", F.col("seat").isNotNull()
    )
    replicated = _with_texts(routes, texts).selectExpr(
        "*",
        "explode(IF(is_witness, sequence(0L, n_blocks - 1), array(place))) AS visit",
    )
    threshold = similarity.threshold
    width = similarity.width

    def filter_near_centroid(block: pa.Table) -> pa.Table:
        lower_bounds = compute_similarity_lower_bounds(
            block["text"].combine_chunks(), block["is_witness"].to_numpy(), width
        )
        return block.select(["node", "home", "copies"]).filter(
            (lower_bounds >= threshold) & block["resides"].to_numpy()
        )

    blocks = replicated.selectExpr(
        "home",
        "visit",
        "visit = place AS resides",
        "is_witness",
        "node",
        "copies",
        "text",
    )
    members = scratch.materialize(
        blocks.groupBy("home", "visit").applyInArrow(
            filter_near_centroid, "node binary, home bigint, copies bigint"
        )
    )
    cliques = aggregate(
        members, ["home"], "sum(copies) AS total", "min(node) AS local_class"
    )
    return scratch.materialize(
        join_null_safe(members, cliques, ["home"]).selectExpr(
            "node", "total - copies AS n_links", "local_class"
        )
    )


def _find_large_clusters(grouped_nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """Return ``node`` and ``root`` for the members of clusters larger than one block."""
    members = grouped_nodes.join(roots, "node")
    large_clusters = aggregate(members, ["root"], "sum(load) AS total").filter(
        "total > 1"
    )
    return join_null_safe(
        members.select("node", "root"), large_clusters, ["root"], "left_semi"
    )


def _regroup_by_cluster(grouped_nodes: DataFrame, united: DataFrame) -> DataFrame:
    """Move the nodes in ``united`` into one group per ``root``. Pairs within such a group need no verification."""
    is_clustered = F.col("root").isNotNull()
    group_id = F.expr("IF(root IS NULL, home, xxhash64(root, 'united'))")
    group_cols = {
        "home": group_id,
        "united": is_clustered,
        "aloof": F.col("aloof") & ~is_clustered,
    }
    return grouped_nodes.join(united, "node", "left").withColumns(group_cols)


def _build_block_routes(
    memberships: DataFrame, node_blocks: DataFrame, target_blocks_expr: str
) -> DataFrame:
    """Return each node's own ``block`` and its target blocks (``visits``) in the groups that its buckets span."""
    bucket_groups = aggregate(
        memberships.join(node_blocks, "node"),
        ["band"],
        "collect_set(struct(home, n_blocks, aloof)) AS homes",
    )
    node_group_pairs = join_null_safe(memberships, bucket_groups, ["band"]).selectExpr(
        "node", "explode(homes) AS sighting"
    )
    candidate_groups = aggregate(
        node_group_pairs, ["node"], "collect_set(sighting) AS homes"
    )
    unverified_expr = (
        "filter(homes, h -> NOT (united AND h.home = home OR aloof AND h.aloof))"
    )
    return node_blocks.join(candidate_groups, "node").selectExpr(
        "node",
        "copies",
        "xxhash64(home, place) AS block",
        f"flatten(transform({unverified_expr}, h -> transform({target_blocks_expr}, i -> xxhash64(h.home, i)))) AS visits",
    )


def _with_texts(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    return texts.join(nodes.hint("shuffle_hash"), "node")


def _verify(
    texts: DataFrame, routes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    routed_nodes = _with_texts(routes.filter("size(visits) > 0"), texts)
    replicated = routed_nodes.withColumn("visit", F.explode("visits")).selectExpr(
        "least(block, visit) AS low",
        "greatest(block, visit) AS high",
        "block",
        "node",
        "copies",
        "text",
    )
    threshold = similarity.threshold
    width = similarity.width

    def verify(tile: pa.Table) -> pa.Table:
        return _verify_tile(tile, threshold, width)

    # Tiles are expensive relative to their byte size, so fix the partition count instead of leaving it to AQE.
    tiles = replicated.repartition(
        get_shuffle_partitions(texts.sparkSession), "low", "high"
    ).groupBy("low", "high")
    return tiles.applyInArrow(verify, "node binary, n_links bigint, local_class binary")


def _verify_tile(tile: pa.Table, threshold: float, width: int) -> pa.Table:
    tile = tile.sort_by("node")
    join_sides = (
        np.arange(len(tile))
        if tile["low"][0] == tile["high"][0]
        else tile["block"].to_numpy()
    )
    adjacency = (
        compute_jaccard_matrix(tile["text"].combine_chunks(), width) >= threshold
    ) & (join_sides[:, None] != join_sides)
    n_links = adjacency @ tile["copies"].to_numpy()
    local_class = tile["node"].take(_label_connected_components(adjacency))
    return pa.table(
        {"node": tile["node"], "n_links": n_links, "local_class": local_class}
    ).filter(n_links > 0)


def _label_connected_components(adjacency: np.ndarray) -> np.ndarray:
    labels = np.arange(len(adjacency), dtype=np.int32)
    while True:
        min_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if np.array_equal(min_labels, labels):
            return labels
        np.minimum.at(min_labels, labels, min_labels.copy())
        labels = min_labels[min_labels]
