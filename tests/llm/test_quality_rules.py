import re
from collections import Counter
from random import Random

import pytest

from covermart.definitions import get_definition
from covermart.llm.quality_rules import drop_rejected, evaluate_documents, rule_verdicts
from covermart.llm.shrinkage import fit_prior_strength
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    prose,
    run_corpus_sql,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_table, rows_of

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[n : n + 5]) for n in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        n + m
        for n, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for m in range(5)
    }
    symbols = re.findall("[#*$%&|<>]", text or "")
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        len(symbols),
        n_dup_lines,
        len(repeated_positions),
    )


def test_counts_match_brute_force_on_edge_cases(spark):
    rng = Random(1)
    random_texts = [
        "".join(rng.choices("ab#  \n", k=rng.randrange(150))) for _ in range(60)
    ]
    rows = [
        *make_edge_case_rows(),
        *enumerate([*random_texts, "a " * 6, "a b c d e", "a\r\na\n\n\na"]),
    ]
    evaluated = evaluate_documents(with_conflicting_columns(documents(spark, rows)))
    expected = [(doc_id, *reference_counts(text)) for doc_id, text, *_ in rows]
    assert Counter(rows_of(evaluated, "doc_id", *COUNT_COLUMNS)) == Counter(expected)


def test_query_matches_reference_sql(spark, corpus_dir):
    expected = run_corpus_sql(corpus_dir, get_definition("base_rule_counts"))
    result = rule_verdicts(spark, corpus_dir)
    assert_same_table(result.select(expected.column_names), expected)
    assert result.filter("base_failed AND kept").isEmpty()


def test_each_rule_enforces_its_threshold(spark):
    passage = prose("passage", 5)
    cases = {
        prose(1, 10): True,
        prose(2, 9): False,
        f"{passage} {prose(3, 40)} {passage}": True,
        f"{passage} {prose(4, 39)} {passage}": False,
        prose(5, 50) + "#" * 5: True,
        prose(6, 50) + "#" * 6: False,
        prose(7).upper(): False,
        prose(8) + "\nmore" * 4: False,
    }
    evaluated = evaluate_documents(documents(spark, enumerate(cases)))
    assert rows_of(evaluated, "doc_id", "kept") == list(enumerate(cases.values()))


@pytest.mark.usefixtures("as_on_a_cluster")
def test_rejects_low_quality_host_but_keeps_host_with_few_samples(spark):
    sites = [("big", 300, 20), ("junk", 60, 55), ("small", 3, 2), (None, 40, 39)]
    sites += [(f"site{n}", 30, 3) for n in range(8)]
    texts = [
        ("too short" if n < failures else prose((host, n)), None, host)
        for host, size, failures in sites
        for n in range(size)
    ]
    evaluated = evaluate_documents(
        documents(spark, [(n, *row) for n, row in enumerate(texts)])
    )
    host_stats = {
        h: stats
        for h, *stats in rows_of(
            evaluated, "host", "host_failure_rate", "host_rejected"
        )
    }
    assert [host for host, (_, rejected) in host_stats.items() if rejected] == ["junk"]
    assert 0.17 < host_stats["small"][0] < 2 / 3
    kept_counts = Counter(host for (host,) in rows_of(evaluated.filter("kept"), "host"))
    assert (
        kept_counts["big"],
        kept_counts["junk"],
        kept_counts["small"],
        kept_counts[None],
    ) == (280, 0, 1, 1)


def test_prior_strength_recovers_beta_concentration(spark):
    rng, groups = Random(2), []
    for _ in range(1500):
        size, rate = rng.randint(1, 60), rng.betavariate(4, 16)
        failures = sum(rng.random() < rate for _ in range(size))
        groups.append((size, failures, failures, 0.2))
    group_stats = spark.createDataFrame(groups, ["n", "total", "squares", "prior"])
    assert 16 < fit_prior_strength(group_stats) < 25


def test_drop_rejected_preserves_duplicates_and_columns(spark):
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    filtered = drop_rejected(docs)
    assert filtered.columns == docs.columns
    ids = [doc_id for (doc_id,) in rows_of(filtered, "doc_id")]
    assert ids == [None, None, 9005, 9007, 9007, 9007, 9008]


def test_empty_input_returns_no_rows(spark):
    assert drop_rejected(documents(spark)).collect() == []
