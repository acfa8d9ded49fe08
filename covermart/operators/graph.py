"""Graph connectivity operators for nodes linked by shared items.

Both operators take ``links``, a bipartite edge list with the columns ``node`` and ``item``; two
nodes are neighbours if they share an item. An item's node pairs are never enumerated, so work stays
linear in the number of links. Every iteration is materialized, so losing an executor means
recomputing at most part of one iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from covermart.operators.joins import lookup_join
from covermart.operators.rows import union_all
from covermart.operators.sizing import materialize_if_needed
from covermart.storage.scratch import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Assign each ``node`` a ``label`` that identifies its connected component.

    Each iteration contracts the graph using a new pseudo-random node ordering (Bögeholz, Brand and
    Todor, "In-database connected component analysis", 2020). The graph shrinks by a constant factor
    on average, so even a long chain takes a logarithmic number of iterations.
    """
    representatives = links.groupBy("item").agg(expr("min(node) AS other"))
    edges = materialize(
        _deduplicate_edges(lookup_join(links, representatives, ["item"], "inner"))
    )
    contractions = []
    while not edges.isEmpty():
        labels = materialize(_propagate_min_labels(edges, seed=len(contractions)))
        contractions.append(labels)
        edges = materialize(_deduplicate_edges(_relabel_edges(edges, labels)))

    nodes = links.select("node").distinct()
    if not contractions:
        return nodes.selectExpr("node", "node AS label")
    components = contractions.pop()
    for labels in reversed(contractions):
        root_labels = components.selectExpr("node AS label", "label AS onward")
        components = lookup_join(labels, root_labels, ["label"]).selectExpr(
            "node", "nvl(onward, label) AS label"
        )
    return nodes.join(components, "node", "left").selectExpr(
        "node", "nvl(label, node) AS label"
    )


def find_nearest_origins(links: DataFrame, origins: DataFrame) -> DataFrame:
    """Return the nearest ``origin`` and its distance in ``hops`` for each reachable ``node``.

    Runs a multi-source breadth-first search from ``origins``, which must be distinct, with one
    iteration per hop. Ties are broken by the smallest origin, and origins themselves are excluded.

    A layer's neighbours can only be in the same or an adjacent layer, so only the last two layers
    are checked for visited nodes. Duplicate links and single-node items are dropped up front, and
    the links of visited nodes are pruned whenever the depth doubles. Once the layers are small, an
    iteration scans the remaining links without shuffling them.
    """
    shared_items = (
        links.groupBy("item")
        .agg(expr("min(node) < max(node) AS shared"))
        .filter("shared")
    )
    links = materialize(
        lookup_join(
            links, shared_items.select("item"), ["item"], "left_semi"
        ).distinct()
    )
    layers = [materialize(origins.selectExpr("node", "0 AS hops", "node AS origin"))]
    pruned_depth = 0
    while not layers[-1].isEmpty():
        hops = len(layers)
        if hops - 1 > 2 * pruned_depth:
            visited = union_all(layers[pruned_depth:-1]).select("node")
            links = materialize(lookup_join(links, visited, ["node"], "left_anti"))
            pruned_depth = hops - 1
        frontier_by_item = lookup_join(links, layers[-1], ["node"], "inner").groupBy(
            "item"
        )
        item_origins = materialize_if_needed(
            frontier_by_item.agg(expr("min(origin) AS origin"))
        )
        neighbour_links = lookup_join(links, item_origins, ["item"], "inner")
        neighbours = neighbour_links.selectExpr("node", f"{hops} AS hops", "origin")
        layers.append(
            materialize(
                union_all([neighbours, *layers[-2:]])
                .groupBy("node")
                .agg(expr("min(hops) AS hops"), expr("min(origin) AS origin"))
                .filter(f"hops = {hops}")
            )
        )
    return union_all(layers).filter("hops > 0")


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and remove self-loops."""
    return (
        edges.filter("node != other")
        .selectExpr("least(node, other) AS node", "greatest(node, other) AS other")
        .distinct()
    )


def _propagate_min_labels(edges: DataFrame, seed: int) -> DataFrame:
    """Label each node with its minimum neighbour or that neighbour's minimum, whichever is lower.

    Nodes are ordered by a seeded hash. The second hop lets a star contract in a single iteration
    regardless of its hub's position in the ordering.
    """
    min_neighbours = (
        edges.selectExpr("stack(2, node, other, other, node) AS (node, other)")
        .groupBy("node")
        .agg(expr(f"min(struct(xxhash64({seed}, other), other)).other AS near"))
    )
    second_hop = min_neighbours.selectExpr("node AS near", "near AS far")
    return lookup_join(min_neighbours, second_hop, ["near"], "inner").selectExpr(
        "node",
        f"if(xxhash64({seed}, far) < xxhash64({seed}, near), far, near) AS label",
    )


def _relabel_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    dst_labels = labels.selectExpr("node AS other", "label AS other_label")
    src_labelled_edges = lookup_join(edges, labels, ["node"])
    labelled_edges = lookup_join(src_labelled_edges, dst_labels, ["other"], like=edges)
    return labelled_edges.selectExpr("label AS node", "other_label AS other")
