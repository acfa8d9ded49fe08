"""Encode documents to SentencePiece token ids and decode them, without a shuffle.

Each task splits a batch of texts into words, runs the lattice search once per distinct word and
gathers the ids. The ``sentencepiece`` package is used only for the vocabulary and normalization.
"""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as model_format

from covermart.llm.arrays import (
    to_binary_array,
    code_points,
    flatten_bytes,
    sizes_to_offsets,
    batch_slices,
    batch_texts,
)
from covermart.llm.documents import read_table
from covermart.llm.piece_lattice import NO_PIECE, PieceLattice

_DEFAULT_MODEL = "piece_bpe_32k.model"
_SPACE_MARK = "▁"
_BATCH_BYTES = 6_000_000
_BATCH_IDS = 1_000_000


class PieceModel:
    """A unigram or BPE model loaded from ``path`` or, by default, from ``$TOKENIZER_DIR``.

    Its size depends only on the vocabulary, so it can be serialized with every task.
    """

    def __init__(self, path: str | None = None):
        serialized = Path(
            path or f"{os.environ['TOKENIZER_DIR']}/{_DEFAULT_MODEL}"
        ).read_bytes()
        model = model_format.ModelProto.FromString(serialized)
        spec = model.trainer_spec
        piece_types = model.SentencePiece
        if (
            spec.model_type not in (spec.UNIGRAM, spec.BPE)
            or spec.treat_whitespace_as_suffix
            or any(
                entry.type in (piece_types.USER_DEFINED, piece_types.UNUSED)
                for entry in model.pieces
            )
        ):
            raise ValueError(
                "Only unigram and BPE models with ordinary pieces are supported."
            )
        ids = {
            entry.piece: i
            for i, entry in enumerate(model.pieces)
            if entry.type == piece_types.NORMAL
        }
        self._processor = SentencePieceProcessor(model_proto=serialized)
        self._lattice = PieceLattice(
            ids,
            [entry.score for entry in model.pieces],
            self._processor.unk_id(),
            merging=spec.model_type == spec.BPE,
        )
        self._adds_space = model.normalizer_spec.add_dummy_prefix
        self._inside_piece = np.zeros((256, 256), bool)
        id_to_bytes = [b""] * len(model.pieces)
        id_to_bytes[self._processor.unk_id()] = spec.unk_surface.encode()
        for piece, piece_id in ids.items():
            id_to_bytes[piece_id] = piece.replace(_SPACE_MARK, " ").encode()
            piece_bytes = list(piece.encode())
            self._inside_piece[piece_bytes[:-1], piece_bytes[1:]] = True
        self._inside_piece[:, 0x80:0xC0] = True
        self._byte_ids = None
        if spec.byte_fallback:
            byte_tokens = [f"<0x{byte:02X}>" for byte in range(256)]
            self._byte_ids = np.array(
                self._processor.piece_to_id(byte_tokens), np.int32
            )
            for byte, piece_id in enumerate(self._byte_ids):
                id_to_bytes[piece_id] = bytes([byte])
        self._spellings = pa.array(id_to_bytes, pa.binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        encoded_batches = [
            self._encode_portion(batch) for batch in batch_texts(texts, _BATCH_BYTES)
        ]
        ids = pa.chunked_array(encoded_batches, pa.list_(pa.int32())).combine_chunks()
        return pa.ListArray.from_arrays(ids.offsets, ids.values, mask=texts.is_null())

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        texts = []
        dummy_prefix = b" " if self._adds_space else b""
        for batch_slice in batch_slices(
            pc.list_value_length(ids).fill_null(0).to_numpy(), _BATCH_IDS
        ):
            texts += [
                (
                    None
                    if raw is None
                    else raw.removeprefix(dummy_prefix).decode(errors="replace")
                )
                for raw in self._spell(ids[batch_slice]).to_pylist()
            ]
        return pa.array(texts, pa.string())

    def _spell(self, ids: pa.Array) -> pa.Array:
        flat_ids = ids.flatten().fill_null(NO_PIECE).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self._spellings)),
            flat_ids,
            self._lattice.unknown,
        )
        offsets = sizes_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        pieces = pa.ListArray.from_arrays(
            offsets, self._spellings.take(flat_ids), mask=ids.is_null()
        )
        return pc.binary_join(pieces, b"")

    def _encode_portion(self, texts: pa.Array) -> pa.Array:
        """Encode a batch, splitting words between bytes that are never adjacent within a piece."""
        normalized = [self._processor.normalize(text) for text in texts.to_pylist()]
        data, text_offsets = flatten_bytes(pa.array(normalized, pa.string()))
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._inside_piece[data[:-1], data[1:]]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        ids = self._encode_words(words.dictionary).take(words.indices)
        first_word_indices = np.searchsorted(word_offsets, text_offsets)
        return pa.ListArray.from_arrays(
            ids.offsets.take(first_word_indices), ids.values
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words by aligning ids to bytes. Byte fallback emits one id per unknown byte."""
        data, offsets = flatten_bytes(words)
        is_char_start = data & 0xC0 != 0x80
        char_offsets = sizes_to_offsets(is_char_start)
        chars, _ = code_points([data.tobytes().decode()])
        end_ids = self._lattice.piece_ends(chars, char_offsets[offsets])
        ids = end_ids[char_offsets[1:] - 1]
        emit_mask = is_char_start & (ids != NO_PIECE)
        if self._byte_ids is not None:
            is_unknown = ids == self._lattice.unknown
            ids[is_unknown] = self._byte_ids[data[is_unknown]]
            emit_mask |= is_unknown
        return pa.ListArray.from_arrays(
            sizes_to_offsets(emit_mask)[offsets], ids[emit_mask]
        )


def encode_documents(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add or replace a ``token_ids`` column by encoding each row's ``text``.

    Null text encodes to null and empty text to an empty array. Texts and words are never truncated.
    Without byte fallback, each out-of-vocabulary character gets one unknown id. Rows are processed
    independently, so duplicates and null ids pass through. Empty input returns no rows.
    """

    @arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return model.encode(texts)

    return docs.withColumn("token_ids", encode("text"))


def decode_documents(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add or replace a ``decoded`` column by decoding each row's ``token_ids``.

    Nulls stay null. Control ids are skipped, out-of-range ids decode as the unknown token, and
    invalid UTF-8 becomes U+FFFD. SentencePiece represents spaces as U+2581, so a literal U+2581
    decodes as a space.
    """

    @arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return model.decode(ids)

    return docs.withColumn("decoded", decode("token_ids"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents and check whether the token ids round-trip to the original text."""
    model = PieceModel()
    encoded = encode_documents(read_table(spark, data_dir, "documents"), model)
    return decode_documents(encoded, model).selectExpr(
        "doc_id",
        "token_ids",
        "bigint(nvl(array_size(token_ids), 0)) AS n_tokens",
        "decoded <=> text AS round_trip",
    )
