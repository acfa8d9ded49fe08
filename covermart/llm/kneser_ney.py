"""Interpolated Kneser-Ney character models, trained with Spark and evaluated with NumPy.

N-grams are encoded as four bytes per code point. Texts are lowercased and padded with line feeds so
that their first and last characters also have a context.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, expr

from covermart.llm.arrays import (
    SortedLookupTable,
    to_binary_array,
    code_points,
    extend_hash,
    flatten_bytes,
    batch_texts,
)
from covermart.llm.passes import checkpoint

_DISCOUNT = 0.75
_UNSEEN_CHAR_PROBABILITY = 1 / 0x110000
_BATCH_BYTES = 2_000_000
_BUCKET_BYTES = 8_000_000


class CharacterModel:
    """A single language's model, stored as two sorted hash lookup tables per n-gram length.

    The first holds each n-gram's discounted probability given its context. The second holds each
    context's backoff weight: the probability mass passed to the next lower order.
    """

    def __init__(self, entries: pa.Table, order: int):
        def build_lookup(column: str, length: int, default: float) -> SortedLookupTable:
            level = entries.filter(
                pc.equal(pc.binary_length(entries["gram"]), 4 * length)
            )
            gram_bytes, _ = flatten_bytes(level["gram"].combine_chunks())
            hashes = _row_hashes(gram_bytes.view(np.uint32).reshape(len(level), length))
            return SortedLookupTable(
                hashes, level[column].fill_null(default).to_numpy(), default
            )

        self.levels = [
            (build_lookup("share", n + 1, 0), build_lookup("left_over", n, 1))
            for n in range(order)
        ]

    def probabilities(
        self, hashes: Sequence[tuple[np.ndarray, np.ndarray]]
    ) -> np.ndarray:
        """Return the probability of each n-gram's last character, given its hashes at each order."""
        probs = _UNSEEN_CHAR_PROBABILITY
        for (discounted_probs, backoff_weights), (gram_hash, context_hash) in zip(
            self.levels, hashes, strict=True
        ):
            probs = discounted_probs[gram_hash] + backoff_weights[context_hash] * probs
        return probs


@dataclass(frozen=True)
class CharacterModels:
    """Unpruned character models, one for each of the sorted ``languages``.

    Attributes:
        entries: One row per ``lang`` and ``gram``, with its discounted probability (``share``) and
            its backoff weight as a context (``left_over``).
        loaded: The in-memory models, or None if they are too large to send to every task.
    """

    order: int
    languages: list[str]
    entries: DataFrame
    loaded: list[CharacterModel] | None

    def measure(
        self,
        docs: DataFrame,
        summarize: Callable[[np.ndarray], pa.Array],
        result_type: str,
    ) -> DataFrame:
        """Score each ``text``, returning the input row as the struct ``doc`` with its ``result``.

        ``summarize`` maps each row of ``cross_entropies`` to a value of ``result_type``.
        """
        order, models = self.order, self.loaded
        if models is None:
            return self._measure_by_join(docs, summarize, result_type)

        @arrow_udf(result_type)
        def score_texts(texts: pa.Array) -> pa.Array:
            return summarize(cross_entropies(texts, models, order))

        return docs.select(
            expr("struct(*) AS doc"), score_texts("text").alias("result")
        )

    def _measure_by_join(
        self,
        docs: DataFrame,
        summarize: Callable[[np.ndarray], pa.Array],
        result_type: str,
    ) -> DataFrame:
        """Score distinct texts in hash buckets, each cogrouped with the model entries it needs."""
        order, languages = self.order, self.languages

        def score_bucket(texts: pa.Table, entries: pa.Table) -> pa.Table:
            models = _load_models(entries, languages, order)
            entropies = cross_entropies(texts["text"].combine_chunks(), models, order)
            return pa.table({"digest": texts["digest"], "result": summarize(entropies)})

        digest_sql = "unhex(sha2(nvl(text, ''), 256)) AS digest"
        (total_bytes,) = docs.selectExpr("nvl(sum(octet_length(text)), 0)").first()
        # An n-gram may have an entry in every language, so more languages require smaller buckets.
        num_buckets = total_bytes * len(languages) // _BUCKET_BYTES + 1
        texts = checkpoint(
            docs.selectExpr("nvl(text, '') AS text")
            .distinct()
            .selectExpr(
                digest_sql, f"pmod(xxhash64(text), {num_buckets}) AS bucket", "text"
            )
            .repartition("bucket")
            .sortWithinPartitions("bucket")
        )
        # Each context is a suffix of the previous n-gram or, at the start, of the trailing padding.
        required_grams = checkpoint(
            count_ngrams(texts.drop("digest"), order)
            .selectExpr("bucket", f"{_suffixes_sql(order, shortest=0)} AS gram")
            .distinct()
        )
        scores = checkpoint(
            texts.groupBy("bucket")
            .cogroup(
                checkpoint(required_grams.join(self.entries, "gram")).groupBy("bucket")
            )
            .applyInArrow(score_bucket, f"digest binary, result {result_type}")
        )
        return (
            docs.selectExpr("struct(*) AS doc", digest_sql)
            .join(scores, "digest")
            .drop("digest")
        )


def count_ngrams(docs: DataFrame, order: int) -> DataFrame:
    """Return the ``count`` of each ``gram`` in ``text``, grouped by all other columns."""
    group_cols = [column for column in docs.columns if column != "text"]

    def count_batch_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch.select(group_cols)).append_column(
                "row", [np.arange(len(batch))]
            )
            for group in (
                indexed.group_by(group_cols).aggregate([("row", "list")]).to_pylist()
            ):
                for texts in batch_texts(
                    batch["text"].take(group["row_list"]), _BATCH_BYTES
                ):
                    grams, gram_indices, _ = _distinct_ngrams(texts, order)
                    offsets = np.arange(len(grams) + 1) * 4 * order
                    yield pa.record_batch(
                        {
                            name: pa.repeat(group[name], len(grams))
                            for name in group_cols
                        }
                        | {
                            "gram": to_binary_array(grams.ravel(), offsets).cast(
                                pa.binary()
                            )
                        }
                        | {"count": np.bincount(gram_indices)}
                    )

    schema = docs.selectExpr(
        *group_cols, "binary(NULL) AS gram", "bigint(NULL) AS count"
    ).schema
    partial_counts = docs.mapInArrow(count_batch_ngrams, schema)
    return partial_counts.groupBy(*group_cols, "gram").agg(
        F.sum("count").alias("count")
    )


def estimate_models(counts: DataFrame, order: int, max_entries: int) -> CharacterModels:
    """Estimate one model per ``lang``, loading them if they have at most ``max_entries`` in total.

    Lower-order n-grams use continuation counts: the number of distinct preceding characters. Each
    window partition holds at most one row per character of the alphabet.
    """
    highest_order_counts = counts.groupBy("lang", "gram").agg(
        F.sum("count").alias("count")
    )
    continuation_counts = (
        highest_order_counts.selectExpr(
            "lang", f"{_suffixes_sql(order, shortest=2)} AS gram"
        )
        .distinct()
        .groupBy("lang", expr("substring(gram, 5) AS gram"))
        .count()
    )
    context_total_sql = "sum(count) OVER (PARTITION BY lang, context)"
    entries = checkpoint(
        highest_order_counts.unionByName(continuation_counts)
        .withColumn("context", expr("substring(gram, 1, length(gram) - 4)"))
        .withColumn("total", expr(context_total_sql))
        .selectExpr(
            "lang",
            f"stack(2, gram, (count - {_DISCOUNT}D) / total, NULL, context, NULL, total)"
            " AS (gram, share, total)",
        )
        .groupBy("lang", "gram")
        .agg(
            expr("max(share) AS share"),
            expr(f"{_DISCOUNT}D * count(total) / max(total) AS left_over"),
        )
    )
    model_sizes = dict(entries.groupBy("lang").count().collect())
    languages = sorted(model_sizes)
    fits_in_memory = sum(model_sizes.values()) <= max_entries
    loaded_models = (
        _load_models(entries.toArrow(), languages, order) if fits_in_memory else None
    )
    return CharacterModels(order, languages, entries, loaded_models)


def cross_entropies(
    texts: pa.Array, models: Sequence[CharacterModel], order: int
) -> np.ndarray:
    """Return bits per character for each full text (row) under each model (column)."""
    results = [np.empty((0, len(models)))]
    for batch in batch_texts(texts, _BATCH_BYTES):
        grams, gram_indices, offsets = _distinct_ngrams(batch, order)
        hashes = [_gram_hashes(grams[:, -length:]) for length in range(1, order + 1)]
        total_bits = [
            np.add.reduceat(
                (-np.log2(model.probabilities(hashes)))[gram_indices], offsets[:-1]
            )
            for model in models
        ]
        results.append(np.transpose(total_bits / np.diff(offsets)))
    return np.concatenate(results)


def _load_models(
    entries: pa.Table, languages: Sequence[str], order: int
) -> list[CharacterModel]:
    return [
        CharacterModel(entries.filter(pc.field("lang") == lang), order)
        for lang in languages
    ]


def _suffixes_sql(order: int, shortest: int) -> str:
    """Build SQL that explodes ``gram`` into its suffixes of at least ``shortest`` characters."""
    starts_sql = f"sequence(1, {4 * (order - shortest) + 1}, 4)"
    return f"explode(transform({starts_sql}, at -> substring(gram, at)))"


def _distinct_ngrams(
    texts: pa.Array, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct n-grams, the n-gram index at each position, and each text's offsets."""
    padding = "\n" * (order - 1)
    points, offsets = code_points(
        [padding, *(text.lower() + padding for text in texts.to_pylist())]
    )
    windows = sliding_window_view(points, order)
    encoded = pa.array(_gram_hashes(windows)[0]).dictionary_encode()
    gram_indices = encoded.indices.to_numpy().astype(np.intp)
    gram_positions = np.empty(len(encoded.dictionary), np.intp)
    gram_positions[gram_indices] = np.arange(len(gram_indices))
    return (
        np.ascontiguousarray(windows[gram_positions]),
        gram_indices,
        offsets[1:] - len(padding),
    )


def _gram_hashes(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash each n-gram and its context (all but the last character)."""
    context_hashes = _row_hashes(grams[:, :-1])
    return extend_hash(context_hashes, grams[:, -1]), context_hashes


def _row_hashes(grams: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(grams), np.uint64)
    for column in grams.T:
        hashes = extend_hash(hashes, column)
    return hashes
