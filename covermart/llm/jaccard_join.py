"""Exact Jaccard similarity self-join of documents over word shingles.

Documents with identical shingle sets map to one node. A single tree over all nodes would prune
nothing, because the bitmaps of unrelated sets saturate quickly. Instead, prefix filtering assigns
each node to one block per prefix token, which misses no matches, and blocks are split into tiles
that fit in a task. Signature trees over the tiles generate candidate pairs, which are then verified
against their full shingle sets.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from covermart.llm.arrays import run_start_mask
from covermart.llm.documents import (
    document_key,
    threshold_as_fraction,
    with_document_key,
    read_table,
)
from covermart.llm.linking import (
    build_comparison_cells,
    union_find,
    with_pair_texts,
    with_root,
)
from covermart.llm.passes import checkpoint, stored_briefly, run_and_checkpoint
from covermart.llm.shingles import build_set_signatures, shingle_sets
from covermart.llm.signature_trees import find_candidate_pairs
from covermart.operators.joins import lookup_join


@dataclass(frozen=True)
class ShingleMatchConfig:
    """Document matching settings. ``tile_rows`` only controls how finely large blocks are split."""

    words: int = 5
    similarity: float = 0.8
    tile_rows: int = 256


class JaccardJoin:
    """Similarity self-join of ``docs``, using its ``doc_id`` and ``text`` columns.

    The similarity threshold is inclusive. A text with fewer words than a shingle becomes a single
    shingle; a null or blank text has an empty set and matches nothing. Long texts are not
    truncated. Every row is treated as a document, even if its id is null or duplicated. Empty input
    produces empty output. Shingles and sets are identified by 64-bit hashes.

    Attributes:
        membership: Each row's ``key``, with the ``node`` and ``size`` of its shingle set.
    """

    def __init__(
        self, docs: DataFrame, config: ShingleMatchConfig = ShingleMatchConfig()
    ):
        self._matching = config
        self._threshold = threshold_as_fraction(config.similarity)
        with stored_briefly(
            build_set_signatures(docs, config.words, self._threshold)
        ) as signatures:
            self.membership = checkpoint(signatures.select("key", "node", "size"))
            self._sets = checkpoint(
                signatures.filter("size > 0").dropDuplicates(["node"])
            )
        self._members = checkpoint(_find_candidate_blocks(self._sets))
        candidate_nodes = checkpoint(
            self._sets.select("key", "node").join(self._members, "node", "left_semi")
        )
        texts = docs.selectExpr(document_key(), "text").dropDuplicates(["key"])
        self._texts = checkpoint(
            texts.join(candidate_nodes, "key").select("node", "text")
        )

    def links(self) -> DataFrame:
        """Return each matching pair of ``node`` and a smaller ``other``, with its ``similarity``."""
        empty_roots = self._members.selectExpr("node", "node AS root").limit(0)
        return self._remaining_links(empty_roots)

    def components(self) -> DataFrame:
        """Return ``membership`` with a ``root`` column identifying each connected component.

        The first pass verifies only each node's best candidates, which merges a large cluster of
        near-duplicates in linear time; each tile is compared only with itself and its block's
        leader. The second pass is exhaustive, but skips pairs already in the same component.
        """
        num_tiles_sql = f"int(ceil(members / {self._matching.tile_rows}))"
        tile_ids_sql = f"if(node = leader, sequence(0, {num_tiles_sql} - 1), array(pmod(hash(node), {num_tiles_sql})))"
        cells = (
            self._members.withColumn("tile", expr(f"explode({tile_ids_sql})"))
            .withColumns(dict.fromkeys(["low_tile", "high_tile"], col("tile")))
            .withColumns(dict.fromkeys(["root", "previous"], col("node")))
        )
        best_candidates = (
            self._candidates(cells, best_only=True)
            .groupBy("node")
            .agg(
                expr(
                    "array_distinct(array(min(other), max_by(other, bound))) AS others"
                )
            )
            .selectExpr("node", "explode(others) AS other")
        )
        roots = union_find(self._verified(best_candidates))
        return with_root(
            self.membership, union_find(self._remaining_links(roots), roots)
        )

    def _remaining_links(self, roots: DataFrame) -> DataFrame:
        members = self._members.select("block", "node", "room", "previous")
        cells = build_comparison_cells(members, roots, self._matching.tile_rows)
        return self._verified(
            self._candidates(cells, best_only=False).drop("bound").distinct()
        )

    def _candidates(self, cells: DataFrame, best_only: bool) -> DataFrame:
        threshold = self._threshold

        def generate_candidates(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in _rebatch_by_cell(batches):
                candidates = find_candidate_pairs(batch, threshold)
                yield from (
                    _select_best_candidates(candidates) if best_only else candidates
                )

        return (
            cells.join(self._sets.select("node", "size", "bitmap"), "node")
            .selectExpr(
                "xxhash64(block, low_tile, high_tile) AS cell",
                "low_tile != high_tile AS crossed",
                *["tile", "node", "root", "previous", "size", "room", "bitmap"],
            )
            .repartition("cell")
            .sortWithinPartitions("cell", "tile", "size", "root")
            .mapInArrow(generate_candidates, "node bigint, other bigint, bound double")
        )

    def _verified(self, pairs: DataFrame) -> DataFrame:
        shingle_size = self._matching.words
        threshold = self._threshold

        def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                sets = (
                    shingle_sets(batch[column], shingle_size)
                    for column in ("text", "other_text")
                )
                intersection, union = np.array(
                    [
                        _intersection_and_union_sizes(*pair)
                        for pair in zip(*sets, strict=True)
                    ]
                ).T
                is_match = (
                    intersection * threshold.denominator >= union * threshold.numerator
                )
                pair_ids = batch.select(["node", "other"])
                yield pair_ids.append_column(
                    "similarity", pa.array(intersection / union)
                ).filter(is_match)

        return with_pair_texts(checkpoint(pairs), self._texts).mapInArrow(
            verify_pairs, "node bigint, other bigint, similarity double"
        )


def find_near_duplicate_groups(
    docs: DataFrame, config: ShingleMatchConfig = ShingleMatchConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (its group's smallest id).

    Edge cases are handled as in ``JaccardJoin``. A group whose ids are all null has a null id.
    """
    return _with_group_first_key(JaccardJoin(docs, config)).selectExpr(
        "key.doc_id", "size AS n_shingles", "first.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, config: ShingleMatchConfig = ShingleMatchConfig()
) -> DataFrame:
    """Deduplicate ``docs`` to exactly one row per group, keeping the row with the smallest id."""

    def find_first_keys() -> DataFrame:
        grouped = _with_group_first_key(JaccardJoin(docs, config))
        return grouped.filter("key = first").select("key").distinct()

    first_keys = run_and_checkpoint(docs.sparkSession, find_first_keys)
    return (
        with_document_key(docs)
        .dropDuplicates(["key"])
        .join(first_keys, "key", "left_semi")
        .select("doc.*")
    )


def shingle_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using four-word shingles and a Jaccard threshold of 0.85."""
    docs = read_table(spark, data_dir, "documents")
    return find_near_duplicate_groups(
        docs, ShingleMatchConfig(words=4, similarity=0.85)
    )


def _with_group_first_key(jaccard_join: JaccardJoin) -> DataFrame:
    """Return each row's ``key`` and ``size``, with its group's smallest key as ``first``."""
    components = checkpoint(jaccard_join.components())
    first_keys = checkpoint(
        components.filter("size > 0").groupBy("root").agg(F.min("key").alias("first"))
    )
    return lookup_join(components, first_keys, ["root"]).selectExpr(
        "key", "size", "nvl(first, key) AS first"
    )


def _find_candidate_blocks(signatures: DataFrame) -> DataFrame:
    """Return the nodes of each ``block`` with multiple ``members``; ``leader`` is the smallest.

    A pair only needs to be found in the block of its rarest shared token. In that block, the
    overlap is bounded by each set's ``room`` (the number of tokens from that token onward), and the
    two sets' ``previous`` tokens differ. For the same reason, blocks with identical members are
    deduplicated, keeping the one with the rarest token.
    """
    prefix_entries = signatures.selectExpr(
        "*", "posexplode(prefix) AS (rank, block)"
    ).selectExpr(
        "block",
        "node",
        "size - rank AS room",
        "nvl(get(prefix, rank - 1), node) AS previous",
    )
    blocks = (
        prefix_entries.groupBy("block")
        .agg(
            expr("count(*) AS members"),
            expr("min(node) AS leader"),
            expr("bit_xor(node) AS roster"),
            expr("sum(room) AS rarity"),
        )
        .filter("members > 1")
        .groupBy("roster", "members", "leader")
        .agg(expr("max_by(block, rarity) AS block"))
        .drop("roster")
    )
    return prefix_entries.join(checkpoint(blocks).hint("shuffle_hash"), "block")


def _rebatch_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``cell`` so that no cell spans two batches."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        cell_ids = combined["cell"].to_numpy()
        if last_cell_start := int(np.searchsorted(cell_ids, cell_ids[-1])):
            yield combined[:last_cell_start]
        pending = [combined[last_cell_start:]]
    yield from pending


def _select_best_candidates(
    candidates: Iterator[pa.RecordBatch],
) -> list[pa.RecordBatch]:
    """Keep each node's lowest-id candidate, which helps merge clusters, and its highest-bound one."""
    best = []
    for batch in candidates:
        pairs = pa.concat_batches([*best, batch])
        nodes, other_nodes, bounds = (column.to_numpy() for column in pairs.columns)
        sort_orders = np.lexsort([other_nodes, nodes]), np.lexsort([-bounds, nodes])
        best = [
            pairs.take(
                np.union1d(
                    *(order[run_start_mask(nodes[order])] for order in sort_orders)
                )
            )
        ]
    return best


def _intersection_and_union_sizes(
    tokens: np.ndarray, other_tokens: np.ndarray
) -> tuple[int, int]:
    intersection_size = len(np.intersect1d(tokens, other_tokens, assume_unique=True))
    return intersection_size, len(tokens) + len(other_tokens) - intersection_size
