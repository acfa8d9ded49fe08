"""Convert raw documents to token ids in training order: filter, deduplicate, mix and encode.

Each stage takes ``(spark, docs, sf_dir)``. All but the last return the columns of the documents
table and drop any others. See each stage's operator for how it handles null, empty, very long
and duplicate rows. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from covermart.llm.curriculum import apply_mix, plan_mix, rotating_weights
from covermart.llm.documents import WORD, read_table
from covermart.llm.jaccard_join import drop_near_duplicates
from covermart.llm.line_dedup import dedup_lines
from covermart.llm.passes import checkpoint
from covermart.llm.quality_rules import drop_rejected
from covermart.llm.sentence_pieces import PieceModel, encode_documents

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule or come from a source where most documents fail."""
    return drop_rejected(docs.select(*COLUMNS))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar lines, keeping the first, and drop documents this leaves with no words."""
    return (
        dedup_lines(docs.select(*COLUMNS))
        .filter(f"size(removed_lines) = 0 OR text RLIKE {WORD}")
        .selectExpr(
            "doc.doc_id",
            "text",
            "doc.lang",
            "doc.source",
            "if(size(removed_lines) = 0, doc.n_chars, length(text)) AS n_chars",
        )
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (80% similarity on five-word shingles)."""
    return drop_near_duplicates(docs.select(*COLUMNS))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents in training order, each repeated as often as the source mix requires."""
    docs = docs.select(*COLUMNS)
    return apply_mix(docs, plan_mix(docs, rotating_weights(docs)))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each document's text with its token ids."""
    return encode_documents(docs.select(*COLUMNS), PieceModel()).selectExpr(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        "bigint(nvl(array_size(token_ids), 0)) AS n_tokens",
    )


STAGES = [
    ("quality_rules", filter_by_rules),
    ("line_dedup", remove_repeated_lines),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``<sf_dir>/documents.parquet``, storing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint(stage(spark, docs, sf_dir))
    return docs
