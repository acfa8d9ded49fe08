import re
from collections import Counter
from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from covermart.llm.jaccard_join import (
    JaccardJoin,
    ShingleMatchConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
    shingle_components,
)
from covermart.llm.shingles import shingle_sets
from covermart.llm.signature_trees import build_bitmap, find_candidate_pairs
from tests.llm.support import (
    documents,
    replace_random_words,
    brute_force_components,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import rows_of


def make_shingles(text, width):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    starts = range(max(len(words) - width + 1, 1)) if words else ()
    return frozenset(tuple(words[n : n + width]) for n in starts)


def jaccard(left, right):
    return Fraction(len(left & right), len(left | right))


def brute_force_jaccard_matches(rows, width, threshold_pct):
    sets = [(doc_id, make_shingles(text, width)) for doc_id, text, *_ in rows]
    groups = brute_force_components(
        {s for _, s in sets if s}, lambda *pair: 100 * jaccard(*pair) >= threshold_pct
    )

    def get_min_doc_id(shingles):
        return min(
            (n for n, s in sets if s in groups[shingles] and n is not None),
            default=None,
        )

    return Counter(
        (n, len(shingles), get_min_doc_id(shingles) if shingles else n)
        for n, shingles in sets
    )


def make_near_duplicates():
    """Generate edited and truncated copies of varied lengths, from near-identical to dissimilar."""
    rng = Random(4)
    texts = ["a b", "A  B", "a b c", "b a"]
    for size in (20, 66, 70, 135, 270):
        base = prose(size, size)
        texts += [
            replace_random_words(base, (size, n), rng.randint(0, size // 25 + 1))
            for n in range(24)
        ]
        texts += [
            " ".join(base.split()[: size * percent // 100])
            for percent in range(70, 100, 4)
        ]
    rng.shuffle(texts)
    return texts


def test_groups_match_brute_force_with_blocks_split_into_tiles(spark):
    rows = [*enumerate(make_near_duplicates()), *make_edge_case_rows()]
    docs = with_conflicting_columns(documents(spark, rows))
    groups = find_near_duplicate_groups(docs, ShingleMatchConfig(4, 0.85, tile_rows=3))
    assert Counter(rows_of(groups)) == brute_force_jaccard_matches(rows, 4, 85)


def test_query_matches_brute_force(spark, corpus_dir):
    rows = rows_of(pq.read_table(f"{corpus_dir}/documents.parquet"), "doc_id", "text")
    assert Counter(
        rows_of(shingle_components(spark, corpus_dir))
    ) == brute_force_jaccard_matches(rows, 4, 85)


def test_links_include_all_pairs_at_or_above_threshold(spark):
    base = prose("tie", 104)
    texts = [
        base,
        " ".join(base.split()[:84]),
        " ".join(base.split()[21:]),
        *make_near_duplicates(),
    ]
    join = JaccardJoin(
        documents(spark, enumerate(texts)), ShingleMatchConfig(tile_rows=5)
    )
    members = rows_of(join.membership.select("node", "key.doc_id"))
    sets = {node: make_shingles(texts[n], 5) for node, n in members}
    scored_pairs = (
        (b, a, jaccard(sets[a], sets[b])) for a, b in combinations(sorted(sets), 2)
    )
    expected = sorted(
        (b, a, float(score)) for b, a, score in scored_pairs if score >= Fraction(4, 5)
    )
    assert 0.8 in [score for _, _, score in expected]
    assert rows_of(join.links()) == expected


def test_signature_trees_prune_dissimilar_pairs_without_false_negatives():
    sets = sorted(shingle_sets(pa.array(make_near_duplicates()), 4), key=len)
    cell = pa.RecordBatch.from_pylist(
        [
            {
                "cell": 0,
                "tile": 0,
                "crossed": False,
                "node": n,
                "root": n,
                "previous": n,
            }
            | {"size": len(tokens), "room": len(tokens), "bitmap": build_bitmap(tokens)}
            for n, tokens in enumerate(sets)
        ]
    )
    candidates = rows_of(
        pa.Table.from_batches(find_candidate_pairs(cell, Fraction(4, 5))),
        "other",
        "node",
    )
    scores = {
        (a, b): len(np.intersect1d(sets[a], sets[b]))
        / len(np.union1d(sets[a], sets[b]))
        for a, b in combinations(range(len(sets)), 2)
    }
    assert {pair for pair, score in scores.items() if score >= 0.8} <= set(candidates)
    assert min(scores[pair] for pair in candidates) > 0.65


def test_keeps_one_document_per_group(spark):
    docs = with_conflicting_columns(
        documents(spark, [(9900, prose("twin") + " more"), *make_edge_case_rows()])
    )
    deduped = drop_near_duplicates(docs)
    assert deduped.columns == docs.columns
    assert [n for (n,) in rows_of(deduped, "doc_id")] == [
        None,
        None,
        *range(9001, 9008),
        9007,
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(documents(spark)).collect() == []
