import math
import zlib
from collections import Counter

import pyarrow as pa
import pytest

from covermart.llm.documents import read_table
from covermart.llm.kneser_ney import count_ngrams, cross_entropies, estimate_models
from covermart.llm.language_id import (
    fit_languages,
    identify_languages,
    predicted_languages,
)
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import rows_of

# Syllables for generating synthetic languages.
LANGUAGE_SYLLABLES = {
    "aa": "ka ti mo ra su".split(),
    "bb": "ker tin mor rau ße".split(),
}
UNKNOWN_SYLLABLES = "zy qu wj xo ph".split()


def reference_cross_entropy(corpus, text, order):
    def get_ngrams(doc):
        padded = "\n" * (order - 1) + doc.lower() + "\n" * (order - 1)
        return [padded[n : n + order] for n in range(len(padded) - order + 1)]

    counts = {order: Counter(ngram for doc in corpus for ngram in get_ngrams(doc))}
    for length in range(order - 1, 0, -1):
        counts[length] = Counter(ngram[1:] for ngram in counts[length + 1])

    def estimate_prob(ngram):
        if not ngram:
            return 1 / 0x110000
        seen = {
            other: n
            for other, n in counts[len(ngram)].items()
            if other[:-1] == ngram[:-1]
        }
        discounted = max(seen.get(ngram, 0) - 0.75, 0)
        backoff_prob = estimate_prob(ngram[1:])
        return (
            (discounted + 0.75 * len(seen) * backoff_prob) / sum(seen.values())
            if seen
            else backoff_prob
        )

    return -sum(math.log2(estimate_prob(ngram)) for ngram in get_ngrams(text)) / len(
        get_ngrams(text)
    )


@pytest.fixture(scope="module")
def fitted(spark):
    rows = [
        (n, prose(n, 40, LANGUAGE_SYLLABLES[lang]), lang)
        for lang in LANGUAGE_SYLLABLES
        for n in range(400)
    ]
    unlabelled = [(n, text, None) for n, text, *_ in make_edge_case_rows()]
    docs = documents(spark, [*rows, *unlabelled, (1, None, "cc"), (2, "12", "dd")])
    return fit_languages(with_conflicting_columns(docs), rejection_rate=0.05)


@pytest.mark.parametrize("order", [2, 4])
def test_cross_entropy_matches_reference(spark, monkeypatch, order):
    corpus = [prose(n, 20) + " Ünd\x00 😀" for n in range(8)]
    docs = spark.createDataFrame([("x", text) for text in corpus], ["lang", "text"])
    counts = count_ngrams(docs, order)
    texts = [corpus[0], prose("new", 10), "zzz 漢", ""]
    expected = pytest.approx(
        [reference_cross_entropy(corpus, text, order) for text in texts]
    )
    entropies = cross_entropies(
        pa.array(texts), estimate_models(counts, order, 10_000).loaded, order
    )
    assert entropies[:, 0] == expected
    oversized_models = estimate_models(counts, order, 60)
    assert oversized_models.loaded is None
    monkeypatch.setattr("covermart.llm.kneser_ney._BUCKET_BYTES", 1)
    docs = documents(spark, enumerate(texts))
    joined = oversized_models.measure(
        docs, lambda entropies: pa.array(entropies[:, 0]), "double"
    )
    assert [row.result for row in joined.orderBy("doc.doc_id").collect()] == expected


def test_max_entries_does_not_affect_predictions(spark):
    rows = [
        (n, prose(n, 10, LANGUAGE_SYLLABLES[lang]), lang)
        for lang in LANGUAGE_SYLLABLES
        for n in range(60)
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows[::9], *make_edge_case_rows()])
    )

    def fit_and_predict(max_entries):
        model = fit_languages(
            documents(spark, rows), max_entries=max_entries, rejection_rate=0.5
        )
        predictions = identify_languages(docs, model)
        return rows_of(
            predictions, "doc_id", "lang_pred", "score", "cross_entropy", "rejected"
        )

    assert fit_and_predict(60) == fit_and_predict(1_000_000)


def test_identifies_language_of_held_out_documents(spark, sample_dir):
    labels = read_table(spark, sample_dir, "documents").select("doc_id", "lang")
    rows = predicted_languages(spark, sample_dir).join(labels, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert sum(correct) >= 0.97 * len(correct)


def test_rejects_unknown_language_with_few_false_rejections(spark, fitted):
    syllables = {**LANGUAGE_SYLLABLES, "zz": UNKNOWN_SYLLABLES}
    rows = [
        (n, prose(-n, 40, syllables[lang]), lang)
        for lang in syllables
        for n in range(1, 101)
    ]
    predictions = identify_languages(documents(spark, rows), fitted)
    outcomes = Counter(rows_of(predictions, "lang", "lang_pred", "rejected"))
    assert min(outcomes["aa", "aa", False], outcomes["bb", "bb", False]) >= 80
    assert outcomes["zz", "aa", True] + outcomes["zz", "bb", True] == 100


def test_language_is_undetermined_only_for_text_without_letters(spark, fitted):
    docs = with_conflicting_columns(
        documents(spark, [(1, "12 + 3 😀"), *make_edge_case_rows()])
    )
    predictions = rows_of(
        identify_languages(docs, fitted), "text", "lang_pred", "score"
    )
    assert len(predictions) == 1 + len(make_edge_case_rows())
    for text, lang, score in predictions:
        if any(map(str.isalpha, text or "")):
            assert lang in LANGUAGE_SYLLABLES and 0.5 <= score <= 1
        else:
            assert (lang, score) == ("und", 0)


def test_ties_are_broken_alphabetically(spark):
    docs = documents(spark, [(1, "same words", "yy"), (2, "same words", "xx")])
    predictions = identify_languages(docs, fit_languages(docs))
    assert rows_of(predictions, "lang_pred", "score") == [("xx", 0.5)] * 2


def test_handles_empty_training_set_and_empty_input(spark, fitted):
    empty_model = fit_languages(documents(spark))
    predictions = identify_languages(documents(spark, [(1, "text")]), empty_model)
    assert rows_of(predictions, "lang_pred") == [("und",)]
    assert identify_languages(documents(spark), fitted).collect() == []
