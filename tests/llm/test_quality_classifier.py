from collections import Counter

import pytest

from covermart.llm.documents import read_table
from covermart.llm.quality_classifier import fit_classifier, score_quality
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import rows_of

LABELS_SCHEMA = "doc_id bigint, quality int"


def junk(seed):
    return prose(seed).replace(" ", "### ")


def doubtful(seed):
    return prose(seed, 6)


@pytest.fixture(scope="module")
def classifier(spark):
    """Train on prose (positive), symbol-heavy text (negative) and very short text (split evenly)."""
    cases = [(prose, 1), (junk, 0), (doubtful, 1), (doubtful, 0)] * 100
    docs = documents(
        spark,
        [(n, make_text(n)) for n, (make_text, _) in enumerate(cases)]
        + make_edge_case_rows(),
    )
    labels = [(n, label) for n, (_, label) in enumerate(cases)] + [
        (None, 1),
        (0, None),
        (9001, 0),
    ]
    return fit_classifier(
        with_conflicting_columns(docs), spark.createDataFrame(labels * 2, LABELS_SCHEMA)
    )


def test_predicts_held_out_labels(spark, sample_dir):
    docs, labels = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    model = fit_classifier(docs, labels.filter("doc_id % 3 != 0"), max_examples=250)
    scores = score_quality(docs, model, "source", "lang")
    outcomes = rows_of(
        scores.join(labels.filter("doc_id % 3 = 0"), "doc_id"), "kept", "quality"
    )
    assert sum(kept == quality for kept, quality in outcomes) >= 0.95 * len(outcomes)


def test_host_and_path_priors_determine_label_only_for_ambiguous_text(
    spark, classifier
):
    sections = {"good.example/a": prose, "bad.example/a": junk, "good.example/b": prose}
    sections |= {
        "mixed.example/docs": prose,
        "mixed.example/ads": junk,
        "bad.example/b": junk,
    }
    pages = [
        (prefix, make_text((prefix, n)))
        for prefix, make_text in sections.items()
        for n in range(40)
    ]
    test_pages = [
        (prefix, doubtful("probe"))
        for prefix in [*sections, "new.example/a", "sparse.example/a"]
    ]
    test_pages.append(("good.example/a", junk("clear")))
    rows = [*test_pages, ("sparse.example/b", junk("only")), *pages]
    docs = spark.createDataFrame(
        [(n, text, f"https://{prefix}/{n}") for n, (prefix, text) in enumerate(rows)],
        ["doc_id", "text", "url"],
    )
    predictions = (
        score_quality(docs, classifier).orderBy("doc_id").take(len(test_pages))
    )
    good_host, bad_host, _, docs_page, ads_page, _, new_host, sparse_host, junk_page = (
        predictions
    )
    assert good_host.text_score == bad_host.text_score
    assert (good_host.kept, bad_host.kept, docs_page.kept, ads_page.kept) == (
        True,
        False,
        True,
        False,
    )
    assert docs_page.host_prior == pytest.approx(ads_page.host_prior)
    assert new_host.path_prior == pytest.approx(0.5, abs=0.03)
    assert bad_host.host_prior < sparse_host.host_prior < new_host.host_prior
    assert junk_page.score < good_host.score / 2


def test_every_edge_case_row_gets_a_valid_probability(spark, classifier):
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    scores = rows_of(
        score_quality(docs, classifier, "source", "lang"), "doc_id", "score"
    )
    assert Counter(doc_id for doc_id, _ in scores) == Counter(
        row[0] for row in make_edge_case_rows()
    )
    assert all(0 <= score <= 1 for _, score in scores)


def test_untrained_classifier_returns_neutral_scores_and_handles_empty_input(spark):
    docs = documents(spark, make_edge_case_rows())
    empty_model = fit_classifier(docs, spark.createDataFrame([], LABELS_SCHEMA))
    assert set(
        rows_of(score_quality(docs, empty_model, "source", "lang"), "score")
    ) == {(0.5,)}
    assert (
        score_quality(documents(spark), empty_model, "source", "lang").collect() == []
    )
