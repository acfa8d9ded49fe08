"""Model-based document quality scoring with host and path priors.

A classifier maps each text to a log-likelihood ratio, its evidence. Text-only scores are then
aggregated by host and by path within each host. Host rates are shrunk toward the corpus rate and
path rates toward their host's rate, with the shrinkage strength fitted from the between-group
variance. The path rate is the prior that each document's own evidence updates.
"""

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, expr, lit, xxhash64

from covermart.llm.documents import read_table
from covermart.llm.passes import checkpoint
from covermart.llm.shrinkage import fit_prior_strength
from covermart.operators.joins import lookup_join

URL_HOST = "lower(try_parse_url(url, 'HOST'))"
URL_PATH = "regexp_extract(try_parse_url(url, 'PATH'), '^/([^/]*)/')"

# Byte classes whose proportions in a text are used as features: uppercase, lowercase, digits,
# punctuation, exclamation and question marks, markup symbols, newlines and non-ASCII bytes.
_BYTE_KINDS = (
    range(ord("A"), ord("Z") + 1),
    range(ord("a"), ord("z") + 1),
    b"0123456789",
    b".,;:",
    b"!?",
    b"#*$%&|<>{}[]=_\\",
    b"\n",
    range(128, 256),
)
_BYTE_KIND_MASKS = np.array(
    [[byte in kind for byte in range(256)] for kind in _BYTE_KINDS], float
)
_KNOT_QUANTILES = (0, 0.01, 0.03, 0.1, 0.3, 0.7, 0.9, 0.97, 0.99, 1)
_NEWTON_STEPS = 12
_RIDGE = 1.0


@dataclass(frozen=True)
class TextClassifier:
    """Logistic regression on piecewise linear features of document-level text statistics."""

    knots: np.ndarray
    weights: np.ndarray
    good_rate: float

    @classmethod
    def fit(cls, statistics: np.ndarray, labels: np.ndarray) -> "TextClassifier":
        """Fit with Newton's method, starting from the smoothed rate of positive examples."""
        good_rate = (labels.sum() + 1) / (len(labels) + 2)
        knot_samples = statistics if len(labels) else np.zeros((1, statistics.shape[1]))
        knots = np.quantile(knot_samples, _KNOT_QUANTILES, axis=0)
        features = _ramp_features(statistics, knots)
        weights = np.zeros(features.shape[1])
        for _ in range(_NEWTON_STEPS):
            logits = np.log(good_rate / (1 - good_rate)) + features @ weights
            probs = (1 + np.tanh(logits / 2)) / 2
            hessian = (features.T * np.maximum(probs * (1 - probs), 0.01)) @ features
            gradient = features.T @ (labels - probs) - _RIDGE * weights
            weights += np.linalg.solve(
                hessian + _RIDGE * np.eye(len(weights)), gradient
            )
        return cls(knots, weights, float(good_rate))

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Return each text's contribution to the log-odds of being high quality."""
        return _ramp_features(_compute_text_stats(texts), self.knots) @ self.weights


def fit_classifier(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> TextClassifier:
    """Train a classifier on up to ``max_examples`` labelled documents, sampled by hash.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad). Rows with a null in either are
    ignored, and multiple labels for an id are averaged. With no examples, all evidence is 0.
    """

    @arrow_udf("array<double>")
    def compute_stats(texts: pa.Array) -> pa.Array:
        return pa.array(list(_compute_text_stats(texts)), pa.list_(pa.float64()))

    sampled_labels = (
        labels.filter("doc_id IS NOT NULL AND quality IS NOT NULL")
        .groupBy("doc_id")
        .agg(avg("quality").alias("good"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    examples = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select(
            xxhash64("doc_id", "text").alias("draw"),
            compute_stats("text").alias("values"),
            "good",
        )
        .orderBy("draw")
        .limit(max_examples)
        .toArrow()
    )
    values = examples["values"].combine_chunks().flatten().to_numpy()
    return TextClassifier.fit(
        values.reshape(-1, len(_describe(b""))), examples["good"].to_numpy()
    )


def score_quality(
    docs: DataFrame,
    classifier: TextClassifier,
    host: str = URL_HOST,
    path: str = URL_PATH,
) -> DataFrame:
    """Estimate the probability that each document is high quality from its text, host and path.

    Args:
        docs: ``doc_id``, ``text`` and any columns referenced by ``host`` and ``path``.
        host: SQL expression for the site. Defaults to the host of ``url``.
        path: SQL expression for the site section. Defaults to the first directory of ``url``.

    Returns:
        One row per input row: ``doc_id``, ``text_score`` (from the text alone), ``host_prior``,
        ``path_prior``, ``score`` and ``kept`` (true if ``score`` is at least 0.5).

    Priors are leave-one-out, so a document's text counts only once; duplicate rows count as other
    documents in its group. Null text is treated as empty, and long texts are not truncated. A null
    host falls back to the corpus rate and a null path to the host rate. Empty input returns no
    rows.
    """

    @arrow_udf("double")
    def compute_evidence(texts: pa.Array) -> pa.Array:
        return pa.array(classifier.evidence(texts))

    scored = checkpoint(
        docs.selectExpr("doc_id", "text", f"{host} AS host", f"{path} AS path").select(
            "doc_id", "host", "path", compute_evidence("text").alias("evidence")
        )
    ).withColumn("text_score", expr(_posterior_sql(f"{classifier.good_rate}D")))
    path_stats = checkpoint(
        scored.selectExpr(
            "*", "1 AS n", "text_score AS total", "pow(text_score, 2) AS squares"
        ).transform(_sum_group_stats, "host", "path")
    )
    corpus_rate = path_stats.selectExpr("nvl(sum(total) / sum(n), 0.5D)").first()[0]
    host_stats = checkpoint(
        _sum_group_stats(path_stats.filter("host IS NOT NULL"), "host")
    )
    host_strength = fit_prior_strength(host_stats.withColumn("prior", lit(corpus_rate)))
    host_stats = host_stats.selectExpr(
        "host",
        f"n + {host_strength}D AS host_n",
        f"total + {host_strength * corpus_rate}D AS host_total",
    )
    path_stats = path_stats.filter("host IS NOT NULL AND path IS NOT NULL")
    path_strength = fit_prior_strength(
        lookup_join(path_stats, host_stats, ["host"]).withColumn(
            "prior", expr("(host_total - total) / (host_n - n)")
        )
    )
    host_prior_sql = f"nvl((host_total - text_score) / (host_n - 1), {corpus_rate}D)"
    path_total_sql = f"total - text_score + {path_strength}D * host_prior"
    path_prior_sql = f"({path_total_sql}) / (n - 1 + {path_strength}D)"
    return (
        lookup_join(
            lookup_join(scored, host_stats, ["host"]),
            path_stats,
            ["host", "path"],
            like=scored,
        )
        .withColumn("host_prior", expr(host_prior_sql))
        .withColumn("path_prior", expr(f"nvl({path_prior_sql}, host_prior)"))
        .withColumn("score", expr(_posterior_sql("path_prior")))
        .selectExpr(
            "doc_id",
            "score",
            "score >= 0.5 AS kept",
            "text_score",
            "host_prior",
            "path_prior",
        )
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents, using source as the host and language as the path, as they lack URLs."""
    docs = read_table(spark, data_dir, "documents")
    classifier = fit_classifier(docs, read_table(spark, data_dir, "labels"))
    return score_quality(docs, classifier, host="source", path="lang")


def _sum_group_stats(rows: DataFrame, *groups: str) -> DataFrame:
    return rows.groupBy(*groups).agg(
        *[F.sum(c).alias(c) for c in ("n", "total", "squares")]
    )


def _posterior_sql(prior: str) -> str:
    """Build SQL for Bayes' rule, clamping the prior so that text evidence can still override it."""
    prior = f"least(greatest({prior}, 0.001D), 0.999D)"
    return f"{prior} / ({prior} + (1 - {prior}) * exp(-evidence))"


def _compute_text_stats(texts: pa.Array) -> np.ndarray:
    rows = [
        _describe(text or b"") for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    return np.array(rows).reshape(len(rows), len(_describe(b"")))


def _describe(text: bytes) -> list[float]:
    """Compute word count and length, word and line diversity, and compression and byte ratios."""
    words = text.split()
    lines = text.split(b"\n")
    num_bytes = max(len(text), 1)
    word_count = max(len(words), 1)
    return [
        np.log(word_count),
        np.log(num_bytes / word_count),
        np.log1p(len(set(words))) / np.log1p(word_count),
        len(set(lines)) / len(lines),
        len(zlib.compress(text, 1)) / (num_bytes + 16),
        *_BYTE_KIND_MASKS
        @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        / num_bytes,
    ]


def _ramp_features(statistics: np.ndarray, knots: np.ndarray) -> np.ndarray:
    """Build the design matrix: an intercept and a 0-to-1 ramp for each pair of adjacent knots."""
    ramps = [
        np.clip((statistics - low) / np.where(high > low, high - low, np.inf), 0, 1)
        for low, high in zip(knots[:-1], knots[1:], strict=True)
    ]
    return np.hstack([np.ones((len(statistics), 1)), *ramps])
