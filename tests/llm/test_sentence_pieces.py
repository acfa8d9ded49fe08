import os
from collections import Counter
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from covermart.llm.sentence_pieces import (
    PieceModel,
    decode_documents,
    encode_documents,
    encoded_documents,
)
from tests.llm.support import documents, make_edge_case_rows, with_conflicting_columns
from tests.support import rows_of


@pytest.fixture(scope="module")
def model_file():
    return f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"


@pytest.fixture(scope="module")
def model(model_file):
    return PieceModel(model_file)


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=model_file)


def make_random_concatenations(processor, count):
    """Concatenate random vocabulary pieces into texts with many possible segmentations."""
    rng = Random(5)
    pieces = [
        processor.id_to_piece(n).replace("▁", " ") for n in range(259, len(processor))
    ]
    pools = [
        pieces,
        pieces[:400],
        [" ", "  ", "\n", "-", "=", "a", "aa", "*", "é", "😀", "𓀀"],
    ]
    return ["".join(rng.choices(rng.choice(pools), k=n % 24)) for n in range(count)]


def test_bpe_token_ids_match_sentencepiece(model, library):
    texts = make_random_concatenations(library, 6000) + [
        char * n for char in " -=*.a/" for n in range(1, 70)
    ]
    ids = model.encode(pa.array(texts))
    assert ids.to_pylist() == library.encode(texts)
    assert model.decode(ids).to_pylist() == texts


def test_unigram_token_ids_match_sentencepiece(model_file, tmp_path):
    unigram = ModelProto.FromString(Path(model_file).read_bytes())
    rng = Random(6)
    unigram.trainer_spec.model_type = unigram.trainer_spec.UNIGRAM
    for piece in unigram.pieces[259:]:
        piece.score = -rng.uniform(2, 14)
    (path := tmp_path / "unigram.model").write_bytes(unigram.SerializeToString())
    processor = SentencePieceProcessor(model_file=str(path))
    texts = make_random_concatenations(processor, 1500)
    actual = PieceModel(str(path)).encode(pa.array(texts)).to_pylist()
    # Ignore token order: within a run of one character, reordered pieces have the same score.
    assert list(map(sorted, actual)) == list(map(sorted, processor.encode(texts)))
    assert [processor.decode(ids) for ids in actual if ids] == [
        text for text in texts if text
    ]


def test_edge_case_rows_round_trip(spark, model, library):
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    result = decode_documents(encode_documents(docs, model), model).toArrow()
    assert Counter(rows_of(result, "doc_id", "decoded")) == Counter(
        row[:2] for row in make_edge_case_rows()
    )
    for text, ids in rows_of(result, "text", "token_ids"):
        assert ids == (None if text is None else library.encode(text))


def test_handles_empty_text_and_special_or_invalid_token_ids(model):
    assert model.encode(pa.array(["", None])).to_pylist() == [[], None]
    ids = pa.array([[1, 2], [32_000], [-1], [3 + 0xFF], []], pa.list_(pa.int32()))
    assert model.decode(ids).to_pylist() == ["", "⁇ ", "⁇ ", "�", ""]
    assert model.decode(model.encode(pa.array(["a▁b"]))).to_pylist() == ["a b"]


def test_query_matches_sentencepiece(spark, corpus_dir, library):
    texts = rows_of(pq.read_table(f"{corpus_dir}/documents.parquet"), "doc_id", "text")
    expected = [
        (doc_id, ids := library.encode(text), len(ids), True) for doc_id, text in texts
    ]
    assert rows_of(encoded_documents(spark, corpus_dir)) == expected


def test_empty_input_returns_no_rows(spark, model):
    assert (
        decode_documents(encode_documents(documents(spark), model), model).collect()
        == []
    )
