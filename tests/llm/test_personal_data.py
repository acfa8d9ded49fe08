"""All names, addresses and numbers in these tests are synthetic."""

import re
from copy import deepcopy
from itertools import product
from random import Random

import numpy as np
import pytest

from covermart.llm.contact_patterns import find_pattern_spans
from covermart.llm.personal_data import (
    SPANS_SCHEMA,
    find_personal_data,
    fit_tagger,
    redact,
)
from covermart.llm.skip_chain import Graph, SkipChainField
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import rows_of

EXAMPLES_SCHEMA = f"text string, spans {SPANS_SCHEMA}"


def find_regex_matches(text):
    def get_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_valid_card(value):
        luhn_digits = "".join(
            str(d * (1 + n % 2)) for n, d in enumerate(reversed(get_digits(value)))
        )
        return (
            16 <= len(get_digits(value)) <= 19
            and sum(get_digits(luhn_digits)) % 10 == 0
        )

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        ("card", r"[0-9]([ -]?[0-9])+", is_valid_card),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(get_digits(value)) <= 15,
        ),
    ]
    return [
        (kind, *m.span())
        for kind, regex, is_valid in rules
        for m in re.finditer(regex, text)
        if is_valid(m[0])
    ]


def letter(seed):
    """Generate a text and its labelled name spans.

    The name appears once in a salutation and twice on its own. A place name appears
    equally often as a negative example.
    """
    person, place = (prose((seed, role), 2).replace(" ", "").title() for role in "ab")
    parts = [f"dear {person}", person, person.upper(), place, place, place.upper()]
    Random(seed).shuffle(parts)
    text = " ".join(f"{prose((seed, n), 6)} {part}" for n, part in enumerate(parts))
    mentions = re.finditer(f"{person}|{person.upper()}", text)
    return text, [("name", *mention.span()) for mention in mentions]


@pytest.fixture(scope="module")
def tagger(spark):
    rows = [
        *map(letter, range(200)),
        (None, None),
        ("", None),
        ("a b", [None, ("name", None, 1)]),
    ]
    return fit_tagger(spark.createDataFrame(rows, EXAMPLES_SCHEMA))


def test_pattern_spans_match_reference_regexes():
    rng = Random(7)
    fragments = [
        *"a_@@..- +(1",
        "25",
        "256",
        "007",
        "4111 ",
        "1111",
        "x.y",
        "é",
        "+49 ",
        "1.2",
        "b@c.d",
    ]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(3000)]
    texts += ["".join(rng.choices("0123456789 -", k=21)) for _ in range(500)]
    assert [find_pattern_spans(text) for text in texts] == [
        find_regex_matches(text) for text in texts
    ]
    assert len({kind for text in texts for kind, _, _ in find_pattern_spans(text)}) == 4


def test_long_digit_sequences_are_scanned_in_linear_time():
    text = "7" * 300_000 + " @ " + "0" * 5000 + ".1.1.1"
    assert find_pattern_spans(text) == [("ip", 300_003, 305_009)]


def test_message_passing_matches_exact_marginals():
    rng = np.random.default_rng(8)
    crf = SkipChainField(labels=3, edge_kinds=2)
    crf.node_weights[:, :6] = rng.normal(size=(3, 6))
    crf.edge_weights[:] = rng.normal(scale=0.6, size=(3, 3, 2))
    edges = np.array([[0, 1, 2, 3, 4, 0, 1], [1, 2, 3, 4, 5, 3, 5]])
    edge_kinds = np.arange(7) // 5
    for num_edges, tolerance in ((5, 1e-6), (7, 0.03)):
        graph = Graph(np.arange(6)[None], edges[:, :num_edges], edge_kinds[:num_edges])
        exact = np.zeros((3, 6))
        for labels in map(np.array, product(range(3), repeat=6)):
            heads, tails = labels[graph.edges]
            score = crf.node_weights[labels, range(6)].sum(dtype=float)
            score += crf.edge_weights[heads, tails, graph.edge_kinds].sum()
            exact[labels, range(6)] += np.exp(score)
        assert crf.marginals(graph) == pytest.approx(
            exact / exact.sum(axis=0), abs=tolerance
        )


def test_skip_edges_propagate_name_labels_to_repeated_mentions(tagger):
    texts, expected_spans = zip(*map(letter, range(1000, 1100)), strict=True)

    def count_correct(model):
        return sum(
            actual == expected
            for actual, expected in zip(model.spans(texts, 0.5), expected_spans)
        )

    chain_only = deepcopy(tagger)
    chain_only.field.edge_weights[:, :, 1:] = 0
    assert count_correct(tagger) >= 90
    assert count_correct(chain_only) <= 20


def test_labels_do_not_propagate_across_documents(tagger):
    with_salutation, without_salutation = tagger.spans(
        ["so dear Ostrava and Ostrava", "and Ostrava too"], 0.7
    )
    assert (with_salutation, without_salutation) == (
        [("name", 8, 15), ("name", 20, 27)],
        [],
    )


def test_redacts_pii_and_leaves_edge_case_rows_unchanged(spark, tagger):
    text = "😀 dear Velmar, a@b.example +1 234 567 8901, 4111 1111 1111 1111, 10.0.0.1 is Velmar"
    docs = with_conflicting_columns(
        documents(spark, [(1, text), *make_edge_case_rows()])
    )
    redacted = "😀 dear [name], [email] [phone], [card], [ip] is [name]"
    expected = documents(spark, [(1, redacted), *make_edge_case_rows()])
    result = redact(find_personal_data(docs, tagger))
    assert rows_of(result, "doc_id", "text") == rows_of(expected, "doc_id", "text")


def test_untrained_tagger_matches_patterns_and_handles_empty_input(spark):
    empty_model = fit_tagger(spark.createDataFrame([], EXAMPLES_SCHEMA))
    assert empty_model.spans(["dear Velmar a@b.example", ""], 0.7) == [
        [("email", 12, 23)],
        [],
    ]
    assert find_personal_data(documents(spark), empty_model).collect() == []
