from collections import defaultdict
from itertools import combinations, pairwise
from random import Random

from covermart.llm.linking import build_comparison_cells, union_find
from tests.llm.support import brute_force_components
from tests.support import rows_of


def test_incremental_union_find_matches_brute_force(spark):
    rng = Random(3)
    edges = [
        *pairwise(range(60)),
        *pairwise(rng.sample(range(100, 160), 60)),
        (7, 7),
        (8, 9),
    ]
    edges += [(rng.randrange(200, 280), rng.randrange(200, 280)) for _ in range(50)]
    rng.shuffle(edges)
    first_batch, second_batch = (
        spark.createDataFrame(edges[n::2], ["node", "other"]) for n in (0, 1)
    )
    edge_set = set(map(frozenset, edges))
    groups = brute_force_components(
        {node for edge in edges for node in edge}, lambda *pair: set(pair) in edge_set
    )
    expected = sorted(
        (node, min(group)) for node, group in groups.items() if node != min(group)
    )
    assert (
        rows_of(union_find(second_batch, union_find(first_batch)), "node", "root")
        == expected
    )


def test_cells_cover_unresolved_pairs_and_scale_linearly_for_large_components(spark):
    members = spark.range(1000).selectExpr(
        "if(id < 900, 1L, 2L) AS block", "id AS node"
    )
    roots = members.filter("node >= 25").selectExpr(
        "node", "if(block = 1, 25L, 900L) AS root"
    )
    cells = defaultdict(set)
    assignments = build_comparison_cells(members, roots, 20)
    for *cell, node in rows_of(assignments, "block", "low_tile", "high_tile", "node"):
        cells[tuple(cell)].add(node)
    covered_pairs = {
        pair for nodes in cells.values() for pair in combinations(sorted(nodes), 2)
    }
    assert all(
        (low, high) in covered_pairs
        for low in range(25)
        for high in range(low + 1, 900)
    )
    assert {block for block, _, _ in cells} == {1}
    assert max(map(len, cells.values())) < 60
    assert sum(map(len, cells.values())) < 4 * 900
