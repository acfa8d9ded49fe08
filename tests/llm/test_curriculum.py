from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest

from covermart.llm.curriculum import apply_mix, plan_mix, rotating_weights, source_mix
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import rows_of

WEIGHTS_SCHEMA = "source string, weight double, schedule array<double>"


def redistribute_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: n % 3 + 1 for n, source in enumerate(sources)}
    capped = {}
    while True:
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(weights.values())
        over_cap = [
            source
            for source, weight in weights.items()
            if scale * weight > 3 * sizes[source]
        ]
        if not over_cap:
            return capped | {
                source: scale * weight for source, weight in weights.items()
            }
        for source in over_cap:
            capped[source] = 3 * sizes[source]
            del weights[source]


def test_query_meets_redistributed_targets_and_is_deterministic(
    spark, tmp_path, configure
):
    counts = {"hot": 150, "Zed": 2, "ärm": 12, "b": 9, "c": 30, "😀": 5, None: 20}
    texts = [
        (prose((s, n), 5 + n % 40), None, s) for s in counts for n in range(counts[s])
    ]
    rows = [
        (n, *row)
        for n, row in enumerate([*texts, (None, None, "blank"), ("", None, "hot")])
    ]
    pq.write_table(documents(spark, rows).toArrow(), tmp_path / "documents.parquet")
    sizes, sampled_words = Counter(), Counter()
    for _, text, _, source in rows:
        sizes[source] += len(split_words(text))
    targets = redistribute_targets(sizes)
    mixed = rows_of(source_mix(spark, str(tmp_path)))
    for (_, text, _, source), result in zip(rows, mixed, strict=True):
        _, size, total, target, words, positions = result
        assert (size, total) == (len(split_words(text)), sizes[source])
        assert target == pytest.approx(targets[source])
        assert words == size * len(positions) <= 3 * size
        sampled_words[source] += words
    assert all(abs(sampled_words[source] - targets[source]) <= 22 for source in sizes)
    configure("spark.sql.shuffle.partitions", "7")
    assert rows_of(source_mix(spark, str(tmp_path))) == mixed


def test_sampling_follows_source_schedules(spark):
    schedules = {"fading": [2.0, 0.0], "late": [0.0, 0.0, 1.0, 3.0], "flat": [1.0, 1.0]}
    rows = [
        (n, "ten words " * 5, None, s)
        for s in [*schedules, "unlisted"]
        for n in range(200)
    ]
    weights = spark.createDataFrame(
        [(s, 1.0, schedule) for s, schedule in schedules.items()], WEIGHTS_SCHEMA
    )
    mix = plan_mix(documents(spark, rows), weights, budget=1.5)
    samples = mix.order.orderBy("position").collect()
    assert [row.position for row in samples] == list(range(1, 1201))
    assert [row.moment for row in samples] == sorted(row.moment for row in samples)
    assert [row.first_word for row in samples[1:]] == list(
        accumulate(row.size for row in samples[:-1])
    )
    time = np.linspace(0, 1, 20_001)
    for source, schedule in schedules.items():
        cum_weights = np.cumsum(
            np.interp(time, np.linspace(0, 1, len(schedule)), schedule)
        )
        source_samples = [row for row in samples if row.origin.source == source]
        quantiles = np.interp(
            [row.moment for row in source_samples], time, cum_weights / cum_weights[-1]
        )
        assert quantiles == pytest.approx((np.arange(400) + 0.5) / 400, abs=1e-3)
        assert [row.epoch for row in source_samples] == [0] * 200 + [1] * 200


def test_edge_case_rows_appear_once_per_sample_in_planned_order(spark):
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    mix = plan_mix(docs, rotating_weights(docs))
    mixed = apply_mix(docs, mix)
    assert mixed.columns == docs.columns
    ids = [row.doc_id for row in mixed.collect()]
    assert ids == [row.key.doc_id for row in mix.order.orderBy("position").collect()]
    assert (ids.count(9007), ids.count(None), ids.count(9001), ids.count(9002)) == (
        9,
        6,
        0,
        0,
    )


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark)
    assert apply_mix(docs, plan_mix(docs, rotating_weights(docs))).collect() == []
