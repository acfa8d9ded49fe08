"""Small synthetic corpora and brute-force reference helpers shared across tests."""

import re
from collections.abc import Callable, Hashable, Iterable, Sequence
from itertools import combinations
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

_DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)
_SYLLABLES = "ba ke li mo nu ra se ti vo wu dra fle gri plo stu an el in or um".split()
# Names that the operators use for output or intermediate columns.
_CONFLICTING_COLUMNS = (
    *(
        "key",
        "doc",
        "node",
        "root",
        "size",
        "count",
        "host",
        "path",
        "words",
        "lines",
        "kept",
    ),
    *(
        "score",
        "spans",
        "position",
        "origin",
        "removed",
        "wide",
        "gram",
        "first",
        "i",
        "a.b",
    ),
    *(
        "fingerprint",
        "token_ids",
        "lang_pred",
        "digest",
        "payload",
        "n",
        "total",
        "chars",
    ),
)


def prose(seed: object, words: int = 60, syllables: Sequence[str] = _SYLLABLES) -> str:
    """Generate deterministic synthetic text, with a different word sequence for each seed."""
    rng = Random(str(seed))
    word_syllables = (rng.choices(syllables, k=rng.randint(1, 4)) for _ in range(words))
    return " ".join(map("".join, word_syllables))


def replace_random_words(text: str, seed: object, changes: int = 1) -> str:
    """Return the text with randomly chosen words replaced by synthetic ones."""
    rng, words = Random(str(seed)), text.split(" ")
    for n in range(changes):
        words[rng.randrange(len(words))] = prose((seed, n), 1)
    return " ".join(words)


def make_edge_case_rows() -> list[tuple]:
    """Return rows with nulls, blank, unusual and very long texts, ties, and duplicate rows and IDs."""
    return [
        (9001, None, "en", "web"),
        (9002, "", None, "web"),
        (9003, " \t\r\n\x0b\x0c ", "en", None),
        (9004, "Äpfel ÄPFEL äpfel 😀😀 漢字\x00 x\x1cy", "de", "Web"),
        (9005, "\n".join(prose(("long", n), 400) for n in range(40)), "en", "web"),
        (9006, "x" * 3000, "en", "web"),
        (9007, prose("twin"), "en", "news"),
        (9007, prose("twin"), "en", "news"),
        (9007, prose("same id"), "en", "news"),
        (9008, prose("twin"), "en", None),
        (None, prose("twin"), "en", "news"),
        (None, prose("no id"), None, None),
        (None, None, None, None),
    ]


def documents(spark: SparkSession, rows: Iterable[tuple] = ()) -> DataFrame:
    """Build a two-partition documents DataFrame from ``(doc_id, text[, lang, source])`` tuples."""
    table = pa.Table.from_pylist(
        [dict(zip(_DOCUMENT_SCHEMA.names, row)) for row in rows], _DOCUMENT_SCHEMA
    )
    return spark.createDataFrame(table).coalesce(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns to check that operators handle collisions with their own column names."""
    return df.withColumns(
        {name: create_map(lit("extra"), lit(1)) for name in _CONFLICTING_COLUMNS}
    )


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_force_components(
    items: Iterable[Hashable], is_linked: Callable[..., bool]
) -> dict[Hashable, set]:
    """Map each item to its connected component by checking every pair."""
    components = {item: {item} for item in items}
    for left, right in combinations(components, 2):
        if components[left] is not components[right] and is_linked(left, right):
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def run_corpus_sql(corpus_dir: str, sql: str) -> pa.Table:
    """Run DuckDB SQL over the corpus tables in a directory."""
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.read_parquet(f"{corpus_dir}/{table}.parquet").create_view(table)
        return connection.sql(sql).to_arrow_table()
