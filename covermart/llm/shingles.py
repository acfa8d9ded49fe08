"""Build hashed word-shingle sets from documents, and their signatures for similarity joins."""

from collections.abc import Iterator
from fractions import Fraction
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from covermart.llm.arrays import (
    run_start_mask,
    extend_hash,
    sizes_to_offsets,
    batch_texts,
)
from covermart.llm.documents import document_key
from covermart.llm.signature_trees import build_bitmap

_BATCH_BYTES = 4_000_000
_LENGTH_BITS = 6
_SKETCH_CELLS = 1 << 22
_SKETCH_SLICES = 512
_NOISE_DEVIATIONS = 4


def shingle_sets(texts: pa.Array, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles as sorted 64-bit tokens.

    Text is ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``shingle_size``
    words yields one shingle. A token's high bits sort long shingles first, as they tend to be the
    rarest.
    """
    max_length = (1 << _LENGTH_BITS) - 1
    for batch in batch_texts(texts, _BATCH_BYTES):
        word_hashes, word_lengths, offsets = _words(batch, padding=shingle_size)
        total_words = offsets[-1]
        hashes = np.zeros(total_words, np.uint64)
        lengths = np.zeros(total_words, np.uint64)
        tokens = []
        for n in range(shingle_size):
            hashes = extend_hash(hashes, word_hashes[n : n + total_words])
            lengths += word_lengths[n : n + total_words]
            rank = max_length - np.minimum(lengths, max_length)
            tokens.append(rank << 64 - _LENGTH_BITS | hashes >> _LENGTH_BITS)
        for start, num_words in zip(
            offsets[:-1].tolist(), np.diff(offsets).tolist(), strict=True
        ):
            width = min(max(num_words, 1), shingle_size)
            sorted_tokens = np.sort(
                tokens[width - 1][start : start + num_words - width + 1]
            )
            yield sorted_tokens[run_start_mask(sorted_tokens)]


def build_set_signatures(
    docs: DataFrame, shingle_size: int, threshold: Fraction
) -> DataFrame:
    """Return each document's ``key``, set hash (``node``), ``size``, ``bitmap`` and ``prefix``.

    For prefix filtering, the prefix holds enough of a set's rarest tokens that any two sets meeting
    the threshold must share one (Chaudhuri, Ganti and Kaushik, "A primitive operator for similarity
    joins in data cleaning", 2006). This holds for any fixed token order, so approximate frequencies
    are sufficient.
    """
    keyed_docs = docs.selectExpr(document_key(), "text")
    frequencies = docs.sparkSession.sparkContext.broadcast(
        _estimate_token_frequencies(keyed_docs.select("text"), shingle_size)
    )

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            set_hashes = []
            sizes = []
            bitmaps = []
            prefixes = []
            for tokens in shingle_sets(batch["text"], shingle_size):
                frequency_order = np.argsort(
                    frequencies.value[_sketch_indices(tokens)], kind="stable"
                )
                prefix_length = len(tokens) - ceil(threshold * len(tokens)) + 1
                set_hashes.append(xxh3_64_intdigest(tokens))
                sizes.append(len(tokens))
                bitmaps.append(build_bitmap(tokens))
                prefixes.append(tokens[frequency_order[:prefix_length]].view(np.int64))
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "node": np.array(set_hashes, np.uint64).view(np.int64),
                    "size": pa.array(sizes, pa.int64()),
                    "bitmap": pa.array(bitmaps, pa.binary()),
                    "prefix": pa.array(prefixes, pa.list_(pa.int64())),
                }
            )

    key_type = keyed_docs.schema["key"].dataType.simpleString()
    return keyed_docs.mapInArrow(
        compute_signatures,
        f"key {key_type}, node bigint, size bigint, bitmap binary, prefix array<bigint>",
    )


def _words(texts: pa.Array, padding: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return zero-padded arrays of word hashes and lengths, and each text's offsets into them."""
    words = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    encoded = words.flatten().cast(pa.binary()).dictionary_encode()
    indices = encoded.indices.to_numpy()
    lengths = pc.binary_length(encoded.dictionary).to_numpy().astype(np.uint64)[indices]
    hashes = np.fromiter(
        map(xxh3_64_intdigest, encoded.dictionary.to_pylist()), np.uint64
    )[indices]
    is_nonempty = lengths > 0
    offsets = sizes_to_offsets(is_nonempty)[words.offsets.to_numpy()]
    return (
        np.pad(hashes[is_nonempty], (0, padding)),
        np.pad(lengths[is_nonempty], (0, padding)),
        offsets,
    )


def _sketch_indices(tokens: np.ndarray) -> np.ndarray:
    return (tokens >> 32 & _SKETCH_CELLS - 1).view(np.int64)


def _estimate_token_frequencies(texts: DataFrame, shingle_size: int) -> np.ndarray:
    """Return log2 of the count above the noise floor for each cell of a fixed-size count sketch.

    Most values are 0. Every token of every document is counted. Partial sketches are shuffled in
    slices and summed incrementally, so no process holds more than one sketch at a time.
    """

    def split_sketch(counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        slices = counts.reshape(_SKETCH_SLICES, -1)
        if len(nonempty_ids := np.flatnonzero(slices.any(axis=1))):
            yield pa.record_batch(
                {
                    "slice": nonempty_ids,
                    "counts": [slices[i].tobytes() for i in nonempty_ids],
                }
            )

    def merge_slices(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        slices = np.zeros(_SKETCH_CELLS, np.float32).reshape(_SKETCH_SLICES, -1)
        for row in (row for batch in batches for row in batch.to_pylist()):
            slices[row["slice"]] += np.frombuffer(row["counts"], np.float32)
        return slices.ravel()

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_SKETCH_CELLS, np.float32)
        for batch in batches:
            for tokens in shingle_sets(batch["text"], shingle_size):
                counts[_sketch_indices(tokens)] += 1
        return split_sketch(counts)

    schema = "slice bigint, counts binary"
    partial_counts = texts.mapInArrow(count_tokens, schema).repartition("slice")
    merged_counts = partial_counts.mapInArrow(
        lambda batches: split_sketch(merge_slices(batches)), schema
    )
    counts = merge_slices(merged_counts.toArrow().to_batches())
    median_count = np.median(counts)
    excess = counts - median_count - _NOISE_DEVIATIONS * np.sqrt(median_count)
    return np.log2(np.maximum(excess, 1)).astype(np.uint8)
