from itertools import pairwise
from random import Random

import pytest
from pyspark.sql.functions import expr

from covermart.llm.syncmers import (
    Syncmers,
    fingerprint_documents,
    fingerprint_similarity,
)
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import rows_of


@pytest.mark.parametrize(("k", "s"), [(40, 9), (9, 3), (4, 3), (5, 3)])
def test_anchors_are_exactly_the_closed_syncmers(spark, k, s):
    rng = Random(k)
    texts = [prose(n, 3 * n) for n in range(25)] + [
        "a" * 90,
        "ab" * 50,
        "漢😀é" * 20 + prose(1),
    ]
    texts += ["".join(rng.choices("ab", k=n)) for n in range(110)]
    smer_expr = f"encode(substr(text, n, {s}), 'UTF-32')"
    hashes_expr = f"transform(sequence(1, length(text)), n -> hash({smer_expr}))"
    anchors_df = documents(spark, enumerate(texts)).select(
        "text", expr(hashes_expr), Syncmers(k, s).anchors("text")
    )
    for text, hashes, anchors in anchors_df.collect():
        windows = [hashes[n : n + k - s + 1] for n in range(len(text) - k + 1)]
        closed = [(n, n + k) for n, w in enumerate(windows) if min(w) in (w[0], w[-1])]
        assert [anchor[:2] for anchor in anchors] == (
            closed or [(0, len(text))] * bool(text)
        )
        assert all(curr[0] - prev[0] <= k - s for prev, curr in pairwise(closed))


def test_shared_passages_are_located_in_both_texts(spark):
    first = prose("first", 80)
    second = prose("second", 50)
    prefix = prose("lead", 33)
    text = f"{prefix}|{first}|{prose(1)}|{second}"
    other = f"{second}/{prose(2, 7)}/{first}/"
    df = spark.createDataFrame([(text, other), (text, None)], ["text", "other"])
    (passages,), (null_result,) = df.select(
        Syncmers().shared_passages("text", "other")
    ).collect()
    assert null_result == []
    for (start, other_start, length), expected in zip(
        passages, (first, second), strict=True
    ):
        assert text[start : start + length] == other[other_start : other_start + length]
        assert len(expected) - 2 * 31 <= length <= len(expected)


def test_similarity_reflects_text_overlap(spark):
    text = prose("text", 2000)
    prefix_length = len(text) * 3 // 4
    others = [
        text,
        text[:prefix_length] + prose("tail", 500),
        prose("other", 2000),
        None,
    ]
    df = spark.createDataFrame(
        [*((text, other) for other in others), (None, "")], ["a", "b"]
    )
    fingerprints = df.select(
        *[Syncmers().fingerprint(column).alias(column) for column in "ab"]
    )
    scores = [
        score
        for (score,) in fingerprints.select(fingerprint_similarity("a", "b")).collect()
    ]
    assert scores == pytest.approx([1, 0.6, 0, 0, 1], abs=0.04)


def compute_similarities(spark, pairs):
    df = spark.createDataFrame(pairs, ["a", "b"])
    fingerprints = df.select(
        *[Syncmers().fingerprint(column).alias(column) for column in "ab"]
    )
    return [
        score
        for (score,) in fingerprints.select(fingerprint_similarity("a", "b")).collect()
    ]


def test_short_texts_are_more_similar_to_edited_copies_than_to_unrelated_texts(spark):
    pairs = []
    for length in range(4, 140):
        text = prose(length)[:length]
        other = prose(-length)[:length]
        edit_length = length // 4
        for pos in (0, length // 2, length - edit_length):
            pairs.append(
                (text, text[:pos] + "😀" * edit_length + text[pos + edit_length :])
            )
        pairs.append((text, other))
    scores = compute_similarities(spark, pairs)
    for n in range(0, len(scores), 4):
        *edit_scores, unrelated_score = scores[n : n + 4]
        # Worst case: a 4-character text has 7 shingles and 1 anchor, and an edit preserves 3.
        assert unrelated_score < 3 / 13 <= min(edit_scores) <= max(edit_scores) < 1


def test_short_and_long_texts_are_compared_by_anchors(spark):
    text = prose("text")
    assert compute_similarities(spark, [(text[:139], text[:140])])[0] >= 0.75


def test_fingerprints_edge_case_rows_without_python_udf_or_shuffle(spark):
    fingerprints = fingerprint_documents(
        with_conflicting_columns(documents(spark, make_edge_case_rows()))
    )
    plan = fingerprints._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan
    rows = rows_of(fingerprints, "text", "fingerprint")
    assert len(rows) == len(make_edge_case_rows())
    assert len(set(rows)) == len({text for text, _ in rows})
    assert all(bool(text) == bool(fingerprint) for text, fingerprint in rows)
    assert fingerprint_documents(documents(spark)).collect() == []
