"""Compute link counts and connected components from the matches found in the tiles of a similarity join.

Exact duplicates are collapsed into one `node`, weighted by its number of `copies`. A tile returns one row per linked
node rather than one per pair, so the output for a dense group is linear in its size.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    posexplode,
    when,
)

from airtally.operators.lookup import salted_join
from airtally.storage.scratch import Materializer

TILE_SUMMARY_SCHEMA = "node long, root long, links long"


def group_exact_duplicates(records: DataFrame, *shared_columns: str) -> DataFrame:
    """Return one row per `fingerprint`, with its smallest `id`, number of `copies`, and first `row` as `node`."""
    grouped = records.filter(col("fingerprint").isNotNull()).groupBy(
        "fingerprint", *shared_columns
    )
    return grouped.agg(
        F.min("id").alias("id"), count("*").alias("copies"), F.min("row").alias("node")
    )


def summarize_tile(tile: pa.Table, left: np.ndarray, right: np.ndarray) -> pa.Table:
    """Aggregate the links between tile rows `left[i]` and `right[i]`, each listed once, into one row per linked node.

    `root` is the smallest node reachable within the tile, and `links` is the total `copies` of the node's neighbours.
    """
    nodes, node_indices = np.unique(tile["node"].to_numpy(), return_inverse=True)
    copies = tile["copies"].to_numpy()
    link_counts = np.bincount(
        node_indices[left], copies[right], len(nodes)
    ) + np.bincount(node_indices[right], copies[left], len(nodes))
    roots = _find_component_roots(len(nodes), node_indices[left], node_indices[right])
    has_links = link_counts > 0
    return pa.table(
        {
            "node": nodes[has_links],
            "root": nodes[roots[has_links]],
            "links": link_counts[has_links].astype(np.int64),
        }
    )


def assign_components(
    records: DataFrame,
    exact_groups: DataFrame,
    summaries: DataFrame,
    checkpoint: Materializer,
) -> DataFrame:
    """Add `component_id` (smallest reachable id) and `n_links` (number of direct matches) to every record.

    Exact duplicates match each other. A record without a fingerprint matches nothing.
    """
    roots = connected_components(summaries.select("node", "root"), checkpoint)
    link_counts = summaries.groupBy("node").agg(F.sum("links").alias("links"))
    linked_groups = checkpoint(
        exact_groups.join(link_counts, "node", "left")
        .join(roots, "node", "left")
        .select(
            "fingerprint",
            "id",
            coalesce("root", "node").alias("root"),
            (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
        )
        .filter(col("n_links") > 0)
    )
    component_ids = linked_groups.groupBy("root").agg(F.min("id").alias("component_id"))
    labels = salted_join(
        linked_groups.drop("id"), component_ids, ["root"], "fingerprint"
    ).drop("root")
    return salted_join(records, labels, ["fingerprint"], "row").withColumns(
        {
            "component_id": coalesce("component_id", "id"),
            "n_links": coalesce("n_links", lit(0)),
        }
    )


def connected_components(edges: DataFrame, checkpoint: Materializer) -> DataFrame:
    """Return the `root` (smallest reachable node) of every non-root `node` in a two-column edge list.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond",
    until every component is a star. The edge count never increases, and long chains shrink geometrically.
    """
    edges = checkpoint(_canonicalize_edges(edges))
    while not _is_star_forest(edges):
        large_star_edges = checkpoint(
            _with_parent(edges, "low", "high").select(
                "high", coalesce("parent", "low").alias("low")
            )
        )
        child = when(col("low") == col("parent"), col("high")).otherwise(col("low"))
        edges = checkpoint(
            _canonicalize_edges(
                _with_parent(large_star_edges, "high", "low").select(child, "parent")
            )
        )
    return edges.toDF("node", "root")


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.toDF("one", "other").filter(col("one") != col("other"))
    return non_loop_edges.select(
        greatest("one", "other").alias("high"), least("one", "other").alias("low")
    ).distinct()


def _with_parent(edges: DataFrame, endpoint: str, other_endpoint: str) -> DataFrame:
    """Add `parent` to each edge: the smallest lower-numbered neighbour of the given endpoint."""
    parents = edges.groupBy("high").agg(F.min("low")).toDF(endpoint, "parent")
    return salted_join(edges, parents, [endpoint], other_endpoint)


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has no other neighbours."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    nodes = endpoints.groupBy("node").agg(
        ((F.max("is_high") == 1) & (count("*") > 1)).alias("inner")
    )
    return nodes.filter("inner").count() == 0


def _find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        left, right = roots[left], roots[right]
        roots_differ = left != right
        left = left[roots_differ]
        right = right[roots_differ]
    return roots
