"""Detect and redact personal data (PII) without a shuffle.

Patterns match entity types with a fixed format. A skip-chain conditional random field (CRF) detects
context-dependent types, such as names and secrets, and propagates the label of an unambiguous
mention ("Dear Ms Ostrava") to mentions elsewhere in the document that lack such context.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, xxhash64

from covermart.llm.arrays import run_start_mask, batch_texts
from covermart.llm.contact_patterns import Span, find_pattern_spans
from covermart.llm.skip_chain import SkipChainField
from covermart.llm.token_graph import EDGE_KINDS, Tokens

SPANS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint>>"
_ARROW_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
_BATCH_BYTES = 500_000


@dataclass(frozen=True)
class Tagger:
    """A fitted, fixed-size CRF and the entity ``kinds`` for its labels, starting at label 1.

    Every token is a node. A token inside a pattern match produces no span of its own but still
    propagates evidence to its other mentions, e.g. a name inside an email address.
    """

    kinds: Sequence[str]
    field: SkipChainField

    def spans(self, texts: Sequence[str], min_probability: float) -> list[list[Span]]:
        """Return each text's pattern matches, then its CRF spans ordered by kind and start."""
        spans_by_text = [find_pattern_spans(text) for text in texts]
        tokens = Tokens(texts)
        marginals = self.field.marginals(tokens.graph())
        pattern_mask = tokens.labels(
            [[(1, start, end) for _, start, end in spans] for spans in spans_by_text]
        )
        predicted_labels = np.where(pattern_mask, 0, marginals.argmax(axis=0))
        for label, kind in enumerate(self.kinds, start=1):
            indices = np.flatnonzero(
                (predicted_labels == label) & (marginals[label] >= min_probability)
            )
            is_start = run_start_mask(
                indices - np.arange(len(indices))
            ) | run_start_mask(tokens.owners[indices])
            for first, last in zip(
                indices[is_start], indices[np.roll(is_start, -1)], strict=True
            ):
                span = kind, int(tokens.starts[first]), int(tokens.ends[last])
                spans_by_text[tokens.owners[first]].append(span)
        return spans_by_text


def fit_tagger(
    examples: DataFrame, max_examples: int = 1000, max_chars: int = 10_000
) -> Tagger:
    """Train a tagger on rows of ``text`` and ``spans``, in the format of ``find_personal_data``.

    Samples up to ``max_examples`` texts by hash from those of at most ``max_chars`` characters.
    Null ``spans`` are treated as empty, and spans with a null field are ignored. If there are no
    labelled spans, the tagger only returns pattern matches.
    """
    sample = (
        examples.filter(f"length(text) <= {max_chars}")
        .orderBy(xxhash64("text"), "spans")
        .limit(max_examples)
        .select("text", "spans")
        .collect()
    )
    texts = [row.text for row in sample] or [""]
    annotations = [
        [s for s in row.spans or () if s and None not in tuple(s)] for row in sample
    ]
    pattern_spans = (set(find_pattern_spans(text)) for text in texts)
    annotations = [
        [s for s in spans if tuple(s) not in matches]
        for spans, matches in zip(annotations, pattern_spans)
    ]
    kinds = sorted({kind for spans in annotations for kind, _, _ in spans})
    tokens = Tokens(texts)
    labels = tokens.labels(
        [
            [(kinds.index(kind) + 1, *bounds) for kind, *bounds in spans]
            for spans in annotations or [[]]
        ]
    )
    crf = SkipChainField(len(kinds) + 1, len(EDGE_KINDS))
    crf.fit(tokens.graph(), labels)
    return Tagger(kinds, crf)


def find_personal_data(
    docs: DataFrame, tagger: Tagger, min_probability: float = 0.7
) -> DataFrame:
    """Add or replace a ``spans`` column with the personal data detected in each row's ``text``.

    Each span has a ``kind``, a ``start`` and an exclusive ``end``, with offsets in code points.
    Null or empty texts have no spans, and long texts are not truncated. Rows are processed
    independently, so duplicates and null ids pass through. Empty input returns no rows.
    """

    @arrow_udf(SPANS_SCHEMA)
    def find_spans(texts: pa.Array) -> pa.Array:
        batches = (batch.to_pylist() for batch in batch_texts(texts, _BATCH_BYTES))
        spans = [
            text_spans
            for batch in batches
            for text_spans in tagger.spans(batch, min_probability)
        ]
        return pa.array(spans, _ARROW_SPANS_TYPE)

    return docs.withColumn("spans", find_spans("text"))


def redact(tagged_docs: DataFrame) -> DataFrame:
    """Replace the ``spans`` in each ``text`` with their kind, e.g. ``[email]``. Nulls stay null."""

    @arrow_udf("string")
    def redact_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(_redact_text, texts.to_pylist(), spans.to_pylist()), pa.string()
        )

    return tagged_docs.withColumn("text", redact_batch("text", "spans"))


def _redact_text(text: str | None, spans: list[dict] | None) -> str | None:
    if not text or not spans:
        return text
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: span["start"]):
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"[{span['kind']}]"]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])
