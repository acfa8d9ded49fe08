"""Connected components over candidate blocks of arbitrary size.

Nodes are 64-bit integers. A *roots* table maps each ``node`` to the ``root`` of its component and
omits nodes that are their own root. Implemented entirely in Spark SQL. Every pass is checkpointed
to shared storage, so losing an executor requires recomputing at most part of one pass.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from covermart.llm.passes import checkpoint
from covermart.operators.joins import lookup_join


def union_find(edges: DataFrame, roots: DataFrame | None = None) -> DataFrame:
    """Compute component roots from (``node``, ``other``) edges, extending any existing ``roots``.

    Each pass hooks every root to its smallest neighbor, flattens the new trees by pointer jumping,
    and contracts the edges onto the remaining roots. Both loops take O(log n) iterations.
    """
    edges = checkpoint(edges.select("node", "other"))
    if roots is None:
        roots = edges.selectExpr("node", "other AS root").limit(0)
        edges = _orient_edges(edges)
    else:
        edges = checkpoint(_contract_edges(edges, roots))
    while not edges.isEmpty():
        root_updates = _compress_paths(
            edges.groupBy("node").agg(F.min("other").alias("root"))
        )
        roots = checkpoint(
            with_root(roots, root_updates, "root", "root").unionByName(root_updates)
        )
        edges = checkpoint(_contract_edges(edges, root_updates))
    return roots


def with_root(
    df: DataFrame, roots: DataFrame, node_col: str = "node", output_col: str = "root"
) -> DataFrame:
    """Set ``output_col`` to the component root of each row's ``node_col``.

    Both sides of the join are materialized tables, which lets AQE split skewed join keys.
    """
    root_lookup = roots.selectExpr(f"node AS {node_col}", "root AS found_root")
    joined = df.join(root_lookup, node_col, "left")
    return joined.withColumn(output_col, coalesce("found_root", node_col)).drop(
        "found_root"
    )


def build_comparison_cells(
    members: DataFrame, roots: DataFrame, tile_rows: int
) -> DataFrame:
    """Partition the comparisons that could still merge two components into cells of bounded size.

    ``members`` lists the ``node`` values of each candidate ``block``. Nodes in a block's largest
    component need not be compared with each other, so a single-component block is skipped, and a
    huge block with few nodes outside that component takes linear work. Inner nodes (those in the
    largest component) and outer nodes are hashed into separate tiles of about ``tile_rows`` rows.
    Each cell pairs an outer tile with any tile.

    Returns:
        One row per member and cell it belongs to, with the member's ``root`` and ``tile``. A cell
        is identified by ``block``, ``low_tile`` and ``high_tile``.
    """
    members_with_roots = checkpoint(with_root(members, roots))
    unresolved_blocks = (
        members_with_roots.groupBy("block", "root")
        .count()
        .groupBy("block")
        .agg(
            expr("max_by(root, count) AS main_root"),
            expr(f"int(ceil((sum(count) - max(count)) / {tile_rows})) AS outer_tiles"),
            expr(f"int(ceil(max(count) / {tile_rows})) AS inner_tiles"),
        )
        .filter("outer_tiles > 0")
    )
    tile_sql = (
        "if(root = main_root, outer_tiles + pmod(hash(node), inner_tiles),"
        " pmod(hash(node), outer_tiles))"
    )
    partner_tiles_sql = (
        "sequence(0, outer_tiles + if(root = main_root, 0, inner_tiles) - 1)"
    )
    return (
        lookup_join(
            members_with_roots, checkpoint(unresolved_blocks), ["block"], "inner"
        )
        .selectExpr(
            *members_with_roots.columns,
            f"{tile_sql} AS tile",
            f"explode({partner_tiles_sql}) AS partner",
        )
        .selectExpr(
            "*",
            "least(tile, partner) AS low_tile",
            "greatest(tile, partner) AS high_tile",
        )
        .drop("partner")
    )


def with_pair_texts(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Join ``text`` and ``other_text`` onto checkpointed (``node``, ``other``) pairs.

    The result is repartitioned evenly, since comparing texts costs far more than shuffling them.
    """
    other_texts = texts.selectExpr("node AS other", "text AS other_text")
    return (
        pairs.join(other_texts, "other")
        .join(texts, "node")
        .repartition("node", "other")
    )


def _orient_edges(edges: DataFrame) -> DataFrame:
    return edges.filter("node != other").selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    )


def _contract_edges(edges: DataFrame, roots: DataFrame) -> DataFrame:
    return _orient_edges(
        with_root(with_root(edges, roots, "node", "node"), roots, "other", "other")
    )


def _compress_paths(parents: DataFrame) -> DataFrame:
    """Point every node in a forest directly at its root, using pointer jumping."""
    parents = checkpoint(parents)
    while True:
        grandparents = checkpoint(with_root(parents, parents, "root", "above"))
        parents = grandparents.selectExpr("node", "above AS root")
        if grandparents.filter("above != root").isEmpty():
            return parents
