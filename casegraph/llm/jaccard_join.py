"""Similarity self-join of a corpus on the Jaccard similarity of word shingles, using an LSH forest.

Document pairs are never materialized as rows:

1. Exact duplicates are counted and collapsed into one text.
2. The leaves of each tree are found by counting the texts under each prefix. Most texts share no leaf with another
   text and need no further processing.
3. The remaining candidates are grouped by hub to colocate likely matches. In a large hub, each text is compared once
   with a pivot. This proves most links between near-duplicates, which are then counted without being enumerated.
4. Texts are partitioned into blocks of bounded size. Two blocks that share a leaf form a tile, unless the pivot has
   already proved all their links. This spreads a skewed leaf across many tasks.
5. Each tile verifies its candidates exactly and emits one row per text: its link count in the tile, and the smallest
   digest it is connected to. A pair is either proved or checked in one tile, never both, so counts can be summed.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    min_by,
    octet_length,
    pmod,
    posexplode,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from casegraph.folders import materialize
from casegraph.llm.batches import (
    flatten_bytes,
    select_id_and_text,
    make_record_udf,
    make_text_udf,
)
from casegraph.llm.keys import (
    prefilter,
    row_key,
    surely_absent,
    text_digest,
    unique_column_name,
)
from casegraph.llm.lsh_forest import DIGIT_DTYPE, OUTER_RING, NUM_RINGS, LSHForest
from casegraph.operators.components import connected_components
from casegraph.operators.joins import skew_safe_join

BLOCK_BYTES = 2 << 20
PIVOT_SAMPLE_SIZE = 15
_BYTES_PER_TEXT = (
    2 << 10
)  # Overhead added to each text's size, so the byte limit also bounds the texts per block.


def jaccard_join(
    documents: DataFrame,
    forest: LSHForest = LSHForest(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Cluster near-duplicate documents and return ``doc_id, class_id, n_links`` for each row.

    ``n_links`` is the number of other rows linked to the row, as defined by :class:`LSHForest`. Clusters are the
    connected components of these links, and ``class_id`` is the cluster's minimum ``doc_id``. Texts are lowercased
    and tokenized on whitespace.

    A text shorter than one shingle is linked only to texts with the same words, so null, empty and blank texts form
    one cluster. Duplicate rows count like any other copies. Rows with a null id are included, and a cluster of only
    such rows has a null ``class_id``. All shingles are compared regardless of text length. Empty input gives empty
    output. Other columns are ignored.
    """
    signatures_df = _compute_signatures(documents, forest)
    clusters_df = _cluster_texts(
        documents, signatures_df, forest, block_bytes, count_links=True
    ).filter("n_links > 0")
    return skew_safe_join(
        signatures_df.select("doc_id", "digest"), clusters_df, "digest", "left"
    ).selectExpr(
        "doc_id",
        "ifnull(class_id, doc_id) AS class_id",
        "ifnull(n_links, 0) AS n_links",
    )


def drop_near_duplicates(
    documents: DataFrame,
    forest: LSHForest = LSHForest(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Keep exactly one row per :func:`jaccard_join` cluster, one with the minimum ``doc_id``, with all its columns.

    Texts already known to be in the same cluster are not compared. Rows that a Bloom filter identifies as
    singletons bypass the shuffle.
    """
    signatures_df = _compute_signatures(documents, forest)
    clusters_df = materialize(
        _cluster_texts(documents, signatures_df, forest, block_bytes, count_links=False)
    )
    digest_col = unique_column_name(documents, "digest")
    key_col = unique_column_name(documents, "row_key")
    linked_df = clusters_df.filter("n_links > 0").select(
        col("digest").alias(digest_col)
    )
    representative_keys_df = clusters_df.filter("leads_class").select(
        row_key(col("class_id"), col("digest")).alias(key_col)
    )
    hashed_df = documents.withColumn(digest_col, text_digest())
    candidates_df = prefilter(hashed_df, linked_df, digest_col).withColumn(
        key_col, row_key(col("doc_id"), col(digest_col))
    )
    representatives_df = (
        candidates_df.dropDuplicates([key_col])
        .join(representative_keys_df, key_col, "left_semi")
        .drop(key_col)
    )
    return (
        surely_absent(hashed_df, linked_df, digest_col)
        .union(representatives_df)
        .drop(digest_col)
    )


def _compute_signatures(documents: DataFrame, forest: LSHForest) -> DataFrame:
    signature = make_text_udf(forest.signatures, pa.binary())("text")
    return materialize(
        select_id_and_text(documents).select(
            "doc_id",
            text_digest().alias("digest"),
            octet_length("text").alias("size"),
            signature.alias("signature"),
        )
    )


def _cluster_texts(
    documents: DataFrame,
    rows: DataFrame,
    forest: LSHForest,
    block_bytes: int,
    count_links: bool,
) -> DataFrame:
    """Return ``digest, class_id, n_links, leads_class`` for each distinct text.

    If ``count_links`` is false, ``n_links`` only indicates whether the text has any links (zero or positive).
    """
    passthrough_aggs = [any_value(name).alias(name) for name in ("size", "signature")]
    dedup_aggs = [F.min("doc_id").alias("first_id"), count("*").alias("copies")]
    texts_df = materialize(rows.groupBy("digest").agg(*dedup_aggs, *passthrough_aggs))
    candidates_df = _find_candidates(documents, texts_df, forest)
    assignments_df = materialize(
        _assign_blocks(
            _assign_rings(candidates_df, forest, block_bytes), block_bytes, count_links
        )
    )
    proved_df = assignments_df.filter("proved_links > 0").select(
        "digest", "proved_links", "centre"
    )
    edges_df = materialize(
        _check_tiles(_replicate_to_tiles(candidates_df, assignments_df), forest)
    ).union(proved_df)

    components_df = connected_components(
        edges_df.select("digest", "connected_to")
    ).toDF("digest", "component")
    link_counts_df = (
        edges_df.groupBy("digest")
        .agg(F.sum("links").alias("links"))
        .join(components_df, "digest", "left")
    )
    clustered_df = materialize(
        texts_df.join(link_counts_df, "digest", "left").selectExpr(
            "digest",
            "first_id",
            "ifnull(component, digest) AS component",
            "copies - 1 + ifnull(links, 0) AS n_links",
        )
    )
    representatives_df = clustered_df.groupBy("component").agg(
        expr("min(struct(isnull(first_id), first_id, digest)) AS leader")
    )
    return skew_safe_join(clustered_df, representatives_df, "component").selectExpr(
        "digest",
        "leader.first_id AS class_id",
        "n_links",
        "digest = leader.digest AS leads_class",
    )


def _find_shared_leaves(texts_df: DataFrame, forest: LSHForest) -> DataFrame:
    """Return ``depth, node, members, least_member`` for each text and tree where its leaf contains another text.

    A leaf is the shortest prefix shared by at most ``forest.sparse_texts`` texts, or otherwise the prefix at the
    maximum depth, which is determined by the target recall.
    """

    def hash_prefix(depth: Column | int) -> Column:
        first_byte = col("tree") * forest.depth * DIGIT_DTYPE.itemsize + 1
        return xxhash64(
            "tree",
            substring("signature", first_byte, lit(depth) * DIGIT_DTYPE.itemsize),
        )

    def explode_range(first: int, last: int) -> Column:
        return explode(sequence(lit(first), lit(last)))

    roots_df = texts_df.withColumn(
        "tree", explode_range(0, forest.trees - 1)
    ).withColumn("root", hash_prefix(forest.least_depth))
    shared_roots_df = materialize(
        roots_df.groupBy("root").count().filter("count > 1").select("root")
    )
    path = array(*map(hash_prefix, range(forest.least_depth, forest.depth + 1)))
    paths_df = prefilter(roots_df, shared_roots_df, "root").select(
        "digest", "size", "tree", "root", path.alias("path")
    )
    nodes_df = materialize(
        skew_safe_join(paths_df, shared_roots_df, "root", "left_semi")
    ).select("digest", "size", "tree", posexplode("path").alias("step", "node"))
    depth = (col("step") + forest.least_depth).alias("depth")
    min_member = F.min(xxhash64("digest")).alias("least_member")
    node_counts_df = nodes_df.groupBy("node", depth).agg(
        count("*").alias("members"), min_member
    )
    eligible_df = node_counts_df.filter(
        f"members > 1 AND (members <= {forest.sparse_texts} OR depth = {forest.depth})"
    )
    leaf_aggs = [
        min_by(name, "depth").alias(name)
        for name in ("depth", "node", "members", "least_member")
    ]
    return (
        skew_safe_join(nodes_df, eligible_df, "node")
        .groupBy("digest", "size", "tree")
        .agg(*leaf_aggs)
    )


def _find_candidates(
    documents: DataFrame, texts_df: DataFrame, forest: LSHForest
) -> DataFrame:
    """Return the texts that share a leaf, with their ``matches`` and ``hub`` (minimum hash in their largest leaves)."""
    leaves_by_digest = _find_shared_leaves(texts_df, forest).groupBy("digest")
    matches_df = leaves_by_digest.agg(
        collect_list(struct("tree", "depth", "node")).alias("matches"),
        collect_set(struct("members", "least_member")).alias("leaves"),
        F.max("members").alias("most"),
    )
    hub_expr = "array_min(filter(leaves, leaf -> 2 * leaf.members >= most).least_member) AS hub"
    matches_df = materialize(matches_df.selectExpr("digest", "matches", hub_expr))

    candidates_df = matches_df.join(texts_df, "digest").withColumn(
        "row_key", row_key(col("first_id"), col("digest"))
    )
    contents_df = prefilter(
        select_id_and_text(documents).withColumn("digest", text_digest()),
        matches_df,
        "digest",
    )
    join_key = row_key(col("doc_id"), col("digest")).alias("row_key")
    joined_df = candidates_df.join(
        contents_df.select(join_key, "text").dropDuplicates(["row_key"]), "row_key"
    )
    return materialize(
        joined_df.withColumn("size", col("size") + _BYTES_PER_TEXT).drop(
            "row_key", "first_id"
        )
    )


def _assign_rings(
    candidates_df: DataFrame, forest: LSHForest, block_bytes: int
) -> DataFrame:
    """Assign each candidate a ``ring`` by distance from its hub's pivot. Hubs that fit in one block need no pivot."""

    def compute_pivot(sample: pa.Table) -> pa.Table:
        return pa.table(
            {
                "hub": sample["hub"][:1],
                "pivot": [forest.pivot(sample["text"].combine_chunks())],
            }
        )

    output_cols = [
        "digest",
        "hub",
        "size",
        "copies",
        col("matches.node").alias("nodes"),
    ]
    large_hubs_df = materialize(
        candidates_df.groupBy("hub")
        .agg(F.sum("size").alias("bytes"))
        .filter(f"bytes > {block_bytes}")
    )
    small_hub_texts_df = skew_safe_join(
        candidates_df, large_hubs_df, "hub", "left_anti"
    ).select(*output_cols, lit(OUTER_RING).alias("ring"))
    sample_bucket = pmod(F.hash("digest"), PIVOT_SAMPLE_SIZE)
    texts_by_bucket = skew_safe_join(
        candidates_df, large_hubs_df, "hub", "left_semi"
    ).groupBy("hub", sample_bucket)
    samples_df = texts_by_bucket.agg(min_by("text", "digest").alias("text"))
    pivots_df = materialize(
        samples_df.groupBy("hub").applyInArrow(compute_pivot, "hub long, pivot binary")
    )
    ring = make_record_udf(forest.rings, pa.int32())(col("text"), col("pivot"))
    return small_hub_texts_df.union(
        skew_safe_join(candidates_df, pivots_df, "hub").select(*output_cols, ring)
    )


def _assign_blocks(
    texts_df: DataFrame, block_bytes: int, count_links: bool
) -> DataFrame:
    """Assign each text a ``zone``, a ``block`` within it, its ``proved_links`` and its hub's innermost text.

    A zone is a range of consecutive rings that fills roughly one block or more, identified by its outermost ring.
    All pairs across two zones of a hub are linked if the zone ids sum to at most ``NUM_RINGS``. When links are not
    counted, all texts proved to be linked to the ``centre`` can share one such zone.
    """
    ring_aggs = [
        F.sum("size").alias("bytes"),
        F.sum("copies").alias("rows"),
        F.min("digest").alias("first"),
    ]
    rings_df = texts_df.groupBy("hub", "ring").agg(*ring_aggs)
    hub_window = Window.partitionBy("hub")
    if count_links:
        size_bucket = floor(
            (F.sum("bytes").over(hub_window.orderBy("ring")) - col("bytes"))
            / block_bytes
        )
        rings_df = rings_df.withColumn("stretch", size_bucket)
        zone = F.max("ring").over(Window.partitionBy("hub", "stretch"))
    else:
        zone = when(
            col("ring") + F.min("ring").over(hub_window) <= NUM_RINGS, 0
        ).otherwise(OUTER_RING)
    linked_rows_expr = f"aggregate(zones, 0L, (total, it) -> total + if(it.zone + zone <= {NUM_RINGS}, it.rows, 0)) AS in_reach"
    zones_df = rings_df.withColumn("zone", zone).withColumns(
        {
            "zones": collect_list(struct("zone", "rows")).over(hub_window),
            "centre": min_by("first", "ring").over(hub_window),
            "parts": ceil(
                F.sum("bytes").over(Window.partitionBy("hub", "zone")) / block_bytes
            ),
        }
    )
    zones_df = zones_df.selectExpr(
        "hub", "ring", "zone", "centre", "parts", linked_rows_expr
    )
    zoned_texts_df = skew_safe_join(texts_df, zones_df, ["hub", "ring"])
    block_expr = "xxhash64(hub, zone, pmod(xxhash64(digest), parts)) AS block"
    proved_links_expr = (
        f"in_reach - if(2 * zone <= {NUM_RINGS}, copies, 0) AS proved_links"
    )
    return zoned_texts_df.selectExpr(
        "digest",
        "nodes",
        "struct(hub, zone) AS area",
        block_expr,
        proved_links_expr,
        "centre",
    )


def _replicate_to_tiles(
    candidates_df: DataFrame, assignments_df: DataFrame
) -> DataFrame:
    """Replicate each text to every tile (``low, high``) where it shares a leaf with a text not yet proved linked."""
    text_nodes_df = assignments_df.select(
        "digest", "area", "block", explode("nodes").alias("node")
    )
    node_blocks_df = materialize(text_nodes_df.drop("digest").distinct())
    neighbours_df = node_blocks_df.selectExpr("node", "area AS there", "block AS other")
    unproved_df = skew_safe_join(
        node_blocks_df.select("node", "area").distinct(), neighbours_df, "node"
    ).filter(f"area.hub != there.hub OR area.zone + there.zone > {NUM_RINGS}")
    block_pairs_df = (
        skew_safe_join(text_nodes_df, unproved_df, ["node", "area"])
        .select("digest", "block", "other")
        .distinct()
    )
    tile_cols = {"low": least("block", "other"), "high": greatest("block", "other")}
    members_df = candidates_df.join(block_pairs_df, "digest").withColumns(tile_cols)
    return members_df.select(
        *tile_cols,
        "block",
        "digest",
        "copies",
        "signature",
        "matches.tree",
        "matches.depth",
        "text",
    )


def _check_tiles(members: DataFrame, forest: LSHForest) -> DataFrame:
    """Verify candidate pairs and return ``digest, links, connected_to`` for each text and tile where it has links."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        (tile,) = tile.sort_by("digest").combine_chunks().to_batches()
        depths = np.full((len(tile), forest.trees), forest.depth)
        trees = tile["tree"]
        depths[trees.value_parent_indices().to_numpy(), trees.flatten().to_numpy()] = (
            tile["depth"].flatten()
        )
        leaves = forest.leaves(
            flatten_bytes(tile["signature"])[0].view(DIGIT_DTYPE), depths
        )
        join_sides = (
            np.arange(len(tile))
            if tile["low"][0] == tile["high"][0]
            else tile["block"].to_numpy()
        )

        copies = tile["copies"].to_numpy()
        link_counts = np.zeros(len(tile), np.int64)
        component_ids = np.arange(len(tile))
        for text_idx, neighbours in forest.links(tile["text"], leaves, join_sides):
            link_counts[text_idx] += copies[neighbours].sum()
            link_counts[neighbours] += copies[text_idx]
            if (component_ids[neighbours] != component_ids[text_idx]).any():
                ids_to_merge = np.append(
                    component_ids[neighbours], component_ids[text_idx]
                )
                component_ids[np.isin(component_ids, ids_to_merge)] = ids_to_merge.min()
        result = pa.table(
            {
                "digest": tile["digest"],
                "links": link_counts,
                "connected_to": tile["digest"].take(component_ids),
            }
        )
        return result.filter(link_counts > 0)

    return members.groupBy("low", "high").applyInArrow(
        verify_tile, "digest binary, links long, connected_to binary"
    )
