"""Rule-based quality filtering that also detects hosts with mostly low-quality documents.

Implemented entirely in Spark SQL. Texts are scanned once; only a few counts per document are
checkpointed, aggregated by host and joined with the host-level results.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from covermart.llm.documents import (
    WORD,
    WORDS,
    document_key,
    with_document_key,
    let,
    read_table,
)
from covermart.llm.passes import checkpoint
from covermart.llm.shrinkage import fit_prior_strength
from covermart.operators.joins import lookup_join

_WINDOW_WORDS = 5


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds for documents and for per-host failure rates.

    A host is rejected when its failure rate exceeds both ``max_host_failure_rate`` and the corpus
    rate by more than ``host_certainty`` posterior standard deviations.
    """

    min_words: int = 10
    max_repeated_word_percent: int = 20
    max_duplicate_line_percent: int = 50
    max_symbols_per_100_words: int = 10
    max_capital_percent: int = 40
    max_host_failure_rate: float = 0.5
    host_certainty: float = 2.0


def evaluate_documents(
    docs: DataFrame, host: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Evaluate every document and its host against the quality rules.

    Args:
        docs: ``doc_id``, ``text`` and any columns referenced by ``host``.
        host: SQL expression for the domain, such as ``try_parse_url(url, 'HOST')``.

    Returns:
        One row per input row: ``key``, ``doc_id``, ``host``, the counts used by the rules,
        ``base_failed`` (too short or repetitive), ``style_failed`` (too many symbols, uppercase
        letters or duplicate lines), the smoothed ``host_failure_rate``, ``host_rejected`` and
        ``kept`` (true if all checks pass).

    Null or empty texts have no words and fail; long texts are not truncated. A null host is never
    rejected. Duplicate rows are counted separately, and a value equal to a threshold passes. Empty
    input returns no rows.
    """
    metrics = checkpoint(_compute_metrics(docs, host)).selectExpr(
        "*",
        f"n_words < {rules.min_words}"
        f" OR 100 * n_repeat_words > {rules.max_repeated_word_percent} * n_words AS base_failed",
        f"100 * n_symbols > {rules.max_symbols_per_100_words} * n_words"
        f" OR 100 * n_capitals > {rules.max_capital_percent} * word_chars"
        f" OR 100 * n_dup_lines > {rules.max_duplicate_line_percent} * n_lines AS style_failed",
    )
    return (
        lookup_join(metrics, _evaluate_hosts(metrics, rules), ["host"])
        .fillna({"host_rejected": False})
        .selectExpr(
            "key.doc_id",
            "*",
            "NOT (base_failed OR style_failed OR host_rejected) AS kept",
        )
    )


def drop_rejected(
    docs: DataFrame, host: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Filter ``docs`` to the rows that pass ``evaluate_documents``, preserving all columns."""
    rejected_keys = (
        evaluate_documents(docs, host, rules)
        .filter("NOT kept")
        .select("key")
        .distinct()
    )
    return lookup_join(
        with_document_key(docs, host), checkpoint(rejected_keys), ["key"], "left_anti"
    ).select("doc.*")


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that fail a quality rule or come from a source with a high failure rate."""
    return evaluate_documents(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "style_failed",
        "host_failure_rate",
        "host_rejected",
    )


def _compute_metrics(docs: DataFrame, host: str) -> DataFrame:
    def char_count_sql(char_class: str) -> str:
        return f"bigint(regexp_count(text, '[{char_class}]'))"

    tokenized = docs.selectExpr(
        document_key(host),
        f"{host} AS host",
        "nvl(text, '') AS text",
        f"{WORDS} AS words",
        f"filter(split(nvl(text, ''), '\\n'), line -> line RLIKE {WORD}) AS lines",
    )
    uppercase_count_sql = char_count_sql(r"\\p{Lu}")
    return tokenized.selectExpr(
        "key",
        "host",
        "bigint(size(words)) AS n_words",
        "bigint(length(concat_ws('', words))) AS word_chars",
        f"{char_count_sql('#*$%&|<>')} AS n_symbols",
        f"{uppercase_count_sql} AS n_capitals",
        "bigint(size(lines)) AS n_lines",
        "bigint(size(lines) - size(array_distinct(transform(lines, line -> xxhash64(line)))))"
        " AS n_dup_lines",
        f"{_repeated_words_sql()} AS n_repeat_words",
    )


def _repeated_words_sql() -> str:
    """Build SQL that counts the ``words`` covered by an n-gram occurring more than once.

    Sorting the n-gram hashes makes duplicates adjacent. Most texts have none and skip the sort.
    """
    ngram_sql = ", ".join(f"words[i + {n}]" for n in range(_WINDOW_WORDS))
    starts_sql = f"slice(sequence(0, size(words)), 1, greatest(size(words) - {_WINDOW_WORDS - 1}, 0))"
    covered_count_sql = let(
        "aggregate(gains, 0L, (total, gain) -> total + gain)",
        ranked="sort_array(transform(windows, (digest, i) -> struct(digest AS digest, i AS at)))",
        twins="filter(ranked, (one, i) ->"
        " one.digest = get(ranked, i - 1).digest OR one.digest = get(ranked, i + 1).digest)",
        places="sort_array(twins.at)",
        gains=f"transform(places, (place, i) -> least(place - get(places, i - 1), {_WINDOW_WORDS}))",
    )
    return let(
        f"if(size(array_distinct(windows)) = size(windows), 0L, {covered_count_sql})",
        windows=f"transform({starts_sql}, i -> xxhash64({ngram_sql}))",
    )


def _evaluate_hosts(metrics: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute posterior failure rates and rejection flags with a beta prior fitted to all hosts."""
    host_stats = checkpoint(
        metrics.filter("host IS NOT NULL")
        .groupBy("host")
        .agg(
            expr("count(*) AS n"),
            expr("count_if(base_failed OR style_failed) AS total"),
        )
    )
    corpus_rate = host_stats.selectExpr("nvl(sum(total) / sum(n), 0D)").first()[0]
    prior_strength = fit_prior_strength(
        host_stats.selectExpr("*", "total AS squares", f"{corpus_rate}D AS prior")
    )
    threshold = max(rules.max_host_failure_rate, corpus_rate)
    stddev_sql = f"sqrt(rate * (1 - rate) / (n + {prior_strength}D + 1))"
    return host_stats.withColumn(
        "rate",
        expr(f"(total + {prior_strength * corpus_rate}D) / (n + {prior_strength}D)"),
    ).selectExpr(
        "host",
        "rate AS host_failure_rate",
        f"rate - {rules.host_certainty}D * {stddev_sql} > {threshold}D AS host_rejected",
    )
