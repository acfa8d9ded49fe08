"""Spark SQL helpers for reading corpus tables, building document keys and tokenizing text."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

WORD = r"'[^\\x20\\x09-\\x0D]+'"
WORDS = f"regexp_extract_all(nvl(text, ''), {WORD}, 0)"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_key(*extra_exprs: str) -> str:
    """Return SQL for a compact join ``key`` that handles null or duplicate document IDs.

    Rows share a key if they match on ``doc_id``, ``text`` and ``extra_exprs``. Keys sort by
    ``doc_id``, nulls last.
    """
    fields = ["doc_id IS NULL AS unnumbered", "doc_id", "xxhash64(text) AS digest"]
    fields += [f"{expr} AS detail_{i}" for i, expr in enumerate(extra_exprs)]
    return f"struct({', '.join(fields)}) AS key"


def with_document_key(docs: DataFrame, *extra_exprs: str) -> DataFrame:
    """Add a ``key`` and nest the input columns in a ``doc`` struct to avoid name collisions."""
    return docs.selectExpr(document_key(*extra_exprs), "struct(*) AS doc")


def let(result: str, **bindings: str) -> str:
    """Return SQL for ``result`` with each of the named ``bindings`` evaluated once per row.

    A binding may reference earlier ones. A regular column is not enough: the optimizer may inline
    its expression into a lambda, where it is re-evaluated for every array element.
    """
    for name, expr in reversed(bindings.items()):
        result = f"transform(array({expr}), {name} -> {result})[0]"
    return result


def fixed_width_sql(text_expr: str) -> str:
    """Return SQL that encodes text as four bytes per code point, for constant-time slicing."""
    return f"encode({text_expr}, 'UTF-32')"


def threshold_as_fraction(similarity: float) -> Fraction:
    """Convert a threshold to a fraction so rounding never drops pairs exactly at the threshold."""
    if not 0 < similarity <= 1:
        raise ValueError("The similarity must be above 0 and at most 1.")
    return Fraction(similarity).limit_denominator(10_000)
