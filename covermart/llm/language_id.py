"""Language identification by lowest cross-entropy under per-language character models."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    element_at,
    expr,
    lit,
    percentile_approx,
    when,
)

from covermart.llm.documents import read_table
from covermart.llm.kneser_ney import CharacterModels, count_ngrams, estimate_models
from covermart.llm.passes import checkpoint

UNDETERMINED = "und"
_HAS_LETTER = r"nvl(text RLIKE '\\p{L}', false)"
_PREDICTION_SCHEMA = (
    "struct<lang_pred: string, score: double, cross_entropy: double, rejected: boolean>"
)
_INVERSE_TEMPERATURES = (1.0, 2.0, 4.0, 8.0, 16.0, 32.0)


@dataclass(frozen=True)
class LanguageModels:
    """Per-language models, with calibration parameters fitted on held-out text.

    Attributes:
        limits: Each language's rejection threshold, as a maximum in bits per character.
        sharpness: The softmax inverse temperature that converts cross-entropies to probabilities.
    """

    models: CharacterModels
    limits: dict[str, float]
    sharpness: float


def fit_languages(
    docs: DataFrame,
    order: int = 4,
    max_entries: int = 1_000_000,
    rejection_rate: float = 0.01,
) -> LanguageModels:
    """Fit models on every ``text`` that contains a letter and has a non-null ``lang``.

    For calibration, 10% of the distinct texts are first scored by models trained on the rest. This
    sets the inverse temperature and each language's rejection threshold, chosen so that
    ``rejection_rate`` of its own texts exceed it. A language with too few texts has no threshold.

    N-grams are not pruned. Models with up to ``max_entries`` in total are sent to each task. Larger
    models are joined with the texts, which is slower but gives the same results.
    """
    if order < 2:
        raise ValueError("Kneser-Ney smoothing needs an order of at least 2.")
    examples = docs.filter(f"lang IS NOT NULL AND {_HAS_LETTER}").selectExpr(
        "lang", "pmod(xxhash64(text), 10) = 0 AS calibrating", "text"
    )
    counts = checkpoint(count_ngrams(examples, order))
    thresholds = {}
    inverse_temperature = _INVERSE_TEMPERATURES[0]
    calibration_models = estimate_models(
        counts.filter("NOT calibrating"), order, max_entries
    )
    if calibration_models.languages:
        thresholds, inverse_temperature = _calibrate(
            examples.filter("calibrating"), calibration_models, rejection_rate
        )
    return LanguageModels(
        estimate_models(counts, order, max_entries), thresholds, inverse_temperature
    )


def identify_languages(docs: DataFrame, fitted: LanguageModels) -> DataFrame:
    """Add language prediction columns for each ``text``, replacing columns with the same names.

    ``lang_pred`` is the language with the lowest ``cross_entropy`` in bits per character, with ties
    broken alphabetically. ``score`` is its probability among the trained languages, and
    ``rejected`` flags texts that are unlikely to be in any of them.

    A text that is null or has no letters is labeled ``und`` and rejected with a score of 0, as is
    every text if no languages were trained. Long texts are not truncated. Rows are scored
    independently, so duplicates and null ids pass through. Empty input produces empty output.
    """
    defaults = {
        "lang_pred": lit(UNDETERMINED),
        "score": lit(0.0),
        "cross_entropy": lit(None).cast("double"),
        "rejected": lit(True),
    }
    if not fitted.models.languages:
        return docs.withColumns(defaults)
    languages = pa.array(fitted.models.languages)
    inverse_temperature = fitted.sharpness
    thresholds = np.array(
        [fitted.limits.get(lang, np.inf) for lang in fitted.models.languages]
    )

    def predict(entropies: np.ndarray) -> pa.Array:
        best_index = entropies.argmin(axis=1)
        min_entropy = entropies.min(axis=1)
        score = 1 / np.exp(
            inverse_temperature * (min_entropy[:, None] - entropies)
        ).sum(axis=1)
        return pa.StructArray.from_arrays(
            [
                languages.take(best_index),
                score,
                min_entropy,
                min_entropy > thresholds[best_index],
            ],
            ["lang_pred", "score", "cross_entropy", "rejected"],
        )

    doc = col("doc")
    prediction = col("result")
    has_letter = expr(_HAS_LETTER)
    for name, default in defaults.items():
        doc = doc.withField(name, when(has_letter, prediction[name]).otherwise(default))
    scored_docs = fitted.models.measure(docs, predict, _PREDICTION_SCHEMA).select(
        "*", "doc.text"
    )
    return scored_docs.select(doc.alias("doc")).select("doc.*")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, excluding the 25% ``held_out`` split from training."""
    docs = read_table(spark, data_dir, "documents").selectExpr(
        "doc_id", "text", "lang", "crc32(string(doc_id)) % 4 <=> 2 AS held_out"
    )
    return identify_languages(docs, fit_languages(docs.filter("NOT held_out"))).drop(
        "text", "lang"
    )


def _calibrate(
    held_out_docs: DataFrame, models: CharacterModels, rejection_rate: float
) -> tuple[dict[str, float], float]:
    """Return the rejection thresholds and the inverse temperature that minimizes log loss."""

    def to_list_array(entropies: np.ndarray) -> pa.Array:
        return pa.array(list(entropies), pa.list_(pa.float64()))

    def log_loss(inverse_temperature: float) -> Column:
        return expr(
            f"sum(ln(aggregate(bits, 0D, (z, b) -> z + exp({inverse_temperature}D * (own - b)))))"
        )

    lang_position = array_position(lit(models.languages), col("lang")).cast("int")
    known_lang_docs = held_out_docs.filter(col("lang").isin(models.languages))
    entropies = models.measure(
        known_lang_docs, to_list_array, "array<double>"
    ).selectExpr("doc.lang", "result AS bits")
    scored_docs = checkpoint(entropies).withColumn(
        "own", element_at("bits", lang_position)
    )
    lang_stats = (
        scored_docs.groupBy("lang")
        .agg(
            count("*").alias("texts"),
            percentile_approx("own", 1 - rejection_rate).alias("limit"),
            array(*map(log_loss, _INVERSE_TEMPERATURES)).alias("losses"),
        )
        .collect()
    )
    thresholds = {
        row.lang: row.limit for row in lang_stats if row.texts * rejection_rate >= 1
    }
    return (
        thresholds,
        _INVERSE_TEMPERATURES[
            np.sum([row.losses for row in lang_stats], axis=0).argmin()
        ],
    )
