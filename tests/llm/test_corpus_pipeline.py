import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from covermart.llm.passes import checkpoint
from covermart.llm.sentence_pieces import PieceModel
from covermart.storage import scratch
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import rows_of


def test_each_stage_processes_previous_stage_output(spark):
    footer = prose("footer", 12)
    story = prose("story", 120)
    rows = [
        (1, f"{prose(1)}\n{footer}", "en", "blog"),
        (2, f"{prose(2)}\n{footer}", "en", "blog"),
        (3, "buy now " * 30, "en", "blog"),
        (4, story, "en", "blog"),
        (5, story.replace(" ", "\n", 40).replace("\n", " ", 39), "en", "blog"),
    ]
    docs = documents(spark, [*rows, *make_edge_case_rows()])
    results = []
    for _, stage in corpus_pipeline.STAGES:
        docs = checkpoint(stage(spark, with_conflicting_columns(docs), "unused"))
        results.append(docs.toArrow())
    filtered, line_deduped, doc_deduped, mixed, encoded = results
    assert all(
        table.column_names == list(corpus_pipeline.COLUMNS) for table in results[:-1]
    )

    def get_ids(table):
        return [doc_id for (doc_id,) in rows_of(table, "doc_id")]

    assert get_ids(filtered) == [None, None, 1, 2, 4, 5, 9005, 9007, 9007, 9007, 9008]
    assert get_ids(line_deduped) == [None, 1, 2, 4, 5, 9005, 9007, 9007, 9007]
    assert (2, prose(2), len(prose(2))) in rows_of(
        line_deduped, "doc_id", "text", "n_chars"
    )
    assert get_ids(doc_deduped) == [None, 1, 2, 4, 9005, 9007, 9007]
    assert (
        get_ids(mixed) == [None] * 3 + [1] * 3 + [2] * 3 + [4] * 3 + [9005] + [9007] * 6
    )
    decoded = PieceModel().decode(encoded["token_ids"].combine_chunks())
    assert rows_of(pa.table({"text": decoded})) == rows_of(mixed, "text")


@pytest.mark.parametrize("name", ["line_dedup", "ngram_jaccard_join"])
def test_stage_removes_unreferenced_scratch_files(spark, tmp_path, monkeypatch, name):
    monkeypatch.setattr(scratch, "_shared_folder", lambda _: str(tmp_path))
    docs = documents(spark, [(n, prose(n // 2)) for n in range(4)])
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, "unused")
    assert rows_of(result, "doc_id") == [(0,), (2,)]
    input_files = {path.rpartition("/")[2] for path in result.inputFiles()}
    assert {path.name for path in tmp_path.rglob("*.parquet")} == input_files


def test_empty_input_returns_no_rows(spark, tmp_path):
    pq.write_table(documents(spark).toArrow(), tmp_path / "documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
