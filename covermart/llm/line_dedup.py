"""Corpus-wide removal of exact and near-duplicate lines.

Lines are compared as sets of character shingles. MinHash LSH generates candidate pairs, exact
Jaccard similarity verifies them, and union-find merges the matches into connected components. Only
the first line of each component is kept. Implemented entirely in Spark SQL. Identical lines map to
one node, identified by a 64-bit hash of their text.
"""

from dataclasses import dataclass
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    collect_set,
    desc,
    expr,
    first,
    xxhash64,
)

from covermart.llm.documents import (
    WORD,
    document_key,
    threshold_as_fraction,
    fixed_width_sql,
    with_document_key,
    let,
    read_table,
)
from covermart.llm.linking import (
    build_comparison_cells,
    union_find,
    with_pair_texts,
    with_root,
)
from covermart.llm.passes import checkpoint, run_and_checkpoint, allow_integer_overflow

_SHINGLES_PER_ROW = 32
_TILE_ROWS = 256
_BITMAP_WORDS = 64
_LINES_PER_PROBE = 256
_SPREAD_BLOCKS = 10_000


@dataclass(frozen=True)
class LineMatchConfig:
    """Similarity and MinHash LSH settings for matching lines.

    A pair with similarity ``s`` shares a band with probability ``1 - (1 - s^band_rows)^bands``: by
    default, 99.5% at the threshold and over 99.99% at 0.9 or above.
    """

    shingle_chars: int = 8
    similarity: float = 0.8
    bands: int = 10
    band_rows: int = 4


def dedup_lines(
    docs: DataFrame, config: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Deduplicate similar lines, keeping each component's first by ``doc_id``, then line number.

    Returns:
        One row per input row: the original columns as the struct ``doc``, the deduplicated
        ``text``, and the zero-based line numbers of the ``removed_lines``.

    Lines are split on line feeds and never truncated. Blank lines are kept, and a line shorter than
    a shingle matches only exact duplicates. A null text stays null, and a text with all its lines
    removed becomes empty. Null ids sort last, and ties on id are broken by a hash of the text. Rows
    with the same id and text are treated as one document and get the same result. Empty input
    produces empty output.
    """
    removals = run_and_checkpoint(
        docs.sparkSession, lambda: _find_lines_to_remove(docs, config)
    )
    deduped_text_sql = let(
        "array_join(transform(staying, n -> lines[n]), '\\n')",
        lines="split(doc.text, '\\n')",
        staying="array_except(sequence(0, size(lines) - 1), removed)",
    )
    return (
        with_document_key(docs)
        .join(removals, "key", "left")
        .selectExpr(
            "doc",
            f"if(removed IS NULL, doc.text, {deduped_text_sql}) AS text",
            "nvl(removed, array()) AS removed_lines",
        )
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document, removing lines that duplicate an earlier line in the corpus."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return dedup_lines(docs).selectExpr(
        "doc.doc_id", "text", "bigint(size(removed_lines)) AS n_removed_lines"
    )


def _find_lines_to_remove(docs: DataFrame, config: LineMatchConfig) -> DataFrame:
    """Return the ``key`` and ``removed`` line numbers of each document with lines to remove."""
    lines = (
        docs.selectExpr(document_key(), "split(text, '\\n') AS lines")
        .selectExpr("key", "posexplode_outer(lines) AS (line_no, text)")
        .filter(f"ascii(text) > 32 OR text RLIKE {WORD}")
        .withColumn("node", xxhash64("text"))
    )
    with allow_integer_overflow(docs.sparkSession):
        signatures = checkpoint(_band_signatures(lines, config))
    members = checkpoint(_find_candidate_blocks(signatures))
    candidate_nodes = checkpoint(_find_candidate_nodes(signatures, members))
    # Checkpointing the small side lets AQE split a skewed key (a very common line) across tasks.
    occurrences = checkpoint(
        lines.join(candidate_nodes.hint("shuffle_hash"), "node").selectExpr(
            "key", "line_no", "node", "if(peers > 0, text, NULL) AS text"
        )
    )
    texts = (
        occurrences.filter("text IS NOT NULL")
        .select("node", "text")
        .dropDuplicates(["node"])
    )
    roots = _find_components(members, candidate_nodes, checkpoint(texts), config)
    return _find_duplicate_occurrences(with_root(occurrences.drop("text"), roots))


def _explode_shingle_chunks(
    texts: DataFrame, config: LineMatchConfig
) -> tuple[DataFrame, list[str]]:
    """Return one row per chunk of shingles in each ``text``, and SQL to extract those shingles.

    Spark generates code for expressions over exploded rows, but would interpret a lambda over an
    array. Each row holds several shingles to amortize the cost of updating its group's aggregates.
    The final chunk is padded by repeating the text's last shingle.
    """
    width = 4 * config.shingle_chars
    step = 4 * _SHINGLES_PER_ROW
    chunks = (
        texts.selectExpr("*", f"nvl({fixed_width_sql('text')}, X'') AS wide")
        .selectExpr("*", f"greatest(length(wide) - {width - 1}, 1) AS last")
        .selectExpr("*", f"explode(sequence(1, last, {step})) AS start")
    )
    return chunks, [
        f"substring(wide, least(start + {n}, last), {width})" for n in range(0, step, 4)
    ]


def _band_signatures(lines: DataFrame, config: LineMatchConfig) -> DataFrame:
    """Return each distinct line's ``node``, number of ``copies`` and LSH band hashes (``blocks``).

    Exact duplicates are aggregated first, so each line's shingles are hashed once. Each MinHash
    function then applies its own permutation to those hashes. Hashes are packed two per column,
    which halves the arguments of each aggregate. Flipping a hash's sign bit makes its 32-bit
    products compare as unsigned.
    """
    distinct_lines = lines.groupBy("node").agg(
        F.count("*").alias("copies"), first("text").alias("text")
    )
    chunks, shingles = _explode_shingle_chunks(distinct_lines, config)
    hashes = [f"bigint(hash({shingle}) ^ {-(2**31)})" for shingle in shingles]
    packed = {
        f"pair_{n}": f"shiftleft({hashes[n]}, 32) | ({hashes[n + 1]} & {2**32 - 1})"
        for n in range(0, len(hashes), 2)
    }
    unpacked = [
        f"int({half})" for pair in packed for half in (pair, f"shiftright({pair}, 32)")
    ]
    minhashes = [
        expr(f"min(least({', '.join(map(permutation.format, unpacked))})) AS min_{n}")
        for n, permutation in enumerate(_permutations(config.bands * config.band_rows))
    ]
    minhash_cols = [f"min_{n}" for n in range(len(minhashes))]
    num_bands = config.bands
    band_hashes = [
        f"xxhash64({band}, {', '.join(minhash_cols[band::num_bands])})"
        for band in range(num_bands)
    ]
    return (
        chunks.selectExpr(
            "node", "copies", *[f"{sql} AS {name}" for name, sql in packed.items()]
        )
        .groupBy("node")
        .agg(F.max("copies").alias("copies"), *minhashes)
        .selectExpr("node", "copies", f"array({', '.join(band_hashes)}) AS blocks")
    )


def _permutations(count: int) -> list[str]:
    """Build SQL templates that each multiply a 32-bit hash by a different odd number, modulo 2^32.

    Bands miss matches independently only if the permutations are uncorrelated, even over the few
    shingles of a short line. The products must wrap on overflow.
    """
    rng = Random(0)
    return [f"{{}} * {rng.randrange(1, 2**31, 2)}" for _ in range(count)]


def _find_candidate_blocks(signatures: DataFrame) -> DataFrame:
    """Return the ``node`` values of each ``block`` with multiple nodes, and the block's ``count``.

    A single shuffle colocates each block. Skewed blocks are already known to have multiple nodes,
    so they are salted across all tasks instead. Their counts, used only to rank leaders, are
    estimates.
    """
    return (
        _explode_bands(signatures)
        .join(broadcast(_find_skewed_blocks(signatures)), "block", "left")
        .selectExpr("*", "if(crowd IS NULL, block, xxhash64(block, node)) AS slot")
        .selectExpr(
            "block", "node", "nvl(crowd, count(*) OVER (PARTITION BY slot)) AS count"
        )
        .filter("count > 1")
    )


def _find_skewed_blocks(signatures: DataFrame) -> DataFrame:
    """Return the largest blocks in a sample of lines, with their estimated size as ``crowd``."""
    return (
        _explode_bands(signatures.filter(f"node % {_LINES_PER_PROBE} = 0"))
        .groupBy("block")
        .count()
        .filter("count > 1")
        .orderBy(desc("count"), "block")
        .limit(_SPREAD_BLOCKS)
        .selectExpr("block", f"count * {_LINES_PER_PROBE} AS crowd")
    )


def _explode_bands(signatures: DataFrame) -> DataFrame:
    return signatures.selectExpr("node", "explode(blocks) AS block")


def _find_candidate_nodes(signatures: DataFrame, members: DataFrame) -> DataFrame:
    """Count extra ``copies`` and ``peers`` across all bands for each ``node`` that has either."""
    return (
        signatures.filter("copies > 1")
        .selectExpr("node", "copies - 1 AS copies", "0L AS peers")
        .union(members.selectExpr("node", "0L", "count - 1"))
        .groupBy("node")
        .agg(F.sum("copies").alias("copies"), F.sum("peers").alias("peers"))
    )


def _find_components(
    members: DataFrame,
    candidate_nodes: DataFrame,
    texts: DataFrame,
    config: LineMatchConfig,
) -> DataFrame:
    """Compute component roots, with the same result as verifying every pair in each block.

    Each line is first compared with one leader per block, which merges a large cluster of
    near-duplicates in linear time. The leader is the line with the most copies, then the most
    peers, since that tends to be the original. Only lines that are still in different components
    are then compared pairwise.
    """
    leaders = members.join(candidate_nodes, "node").groupBy("block")
    leaders = checkpoint(
        leaders.agg(expr("max(struct(copies, peers, node)).node AS other"))
    )
    leader_pairs = checkpoint(members.join(leaders, "block").filter("node != other"))
    roots = union_find(_verify_pairs(leader_pairs, texts, config))
    cells = checkpoint(
        build_comparison_cells(leader_pairs.select("block", "node"), roots, _TILE_ROWS)
    )
    return union_find(
        _verify_pairs(_find_candidate_pairs(cells, texts, config), texts, config), roots
    )


def _find_candidate_pairs(
    cells: DataFrame, texts: DataFrame, config: LineMatchConfig
) -> DataFrame:
    """Return the pairs in each cell, pruning those whose bitmaps rule out a match.

    Each bit that differs between two bitmaps implies a shingle found in only one of the lines. A
    pair that shares multiple blocks is emitted only for the first.
    """
    threshold = threshold_as_fraction(config.similarity)
    blocks = cells.groupBy("node").agg(collect_set("block").alias("blocks"))
    bitmaps = checkpoint(
        _build_bitmaps(texts.join(blocks, "node"), config).join(blocks, "node")
    )
    cells_with_bitmaps = cells.join(bitmaps, "node")
    right_aliases = {"node": "other"} | {
        c: f"its_{c}" for c in ("root", "bits", "size", "blocks")
    }
    # Spark unpacks an array once if it is a common subexpression, but a bare column on every use.
    hamming_terms = [
        f"bit_count(nvl(bits, array())[{n}] ^ nvl(its_bits, array())[{n}])"
        for n in range(_BITMAP_WORDS)
    ]
    half_bitmap_filter, full_bitmap_filter = (
        f"({' + '.join(hamming_terms[:num_words])}) * {threshold.denominator + threshold.numerator}L"
        f" <= (size + its_size) * {threshold.denominator - threshold.numerator}L"
        for num_words in (_BITMAP_WORDS // 2, _BITMAP_WORDS)
    )
    return (
        cells_with_bitmaps.filter("tile = low_tile")
        .join(
            cells_with_bitmaps.filter("tile = high_tile").withColumnsRenamed(
                right_aliases
            ),
            ["block", "low_tile", "high_tile"],
        )
        .filter("root != its_root AND (low_tile < high_tile OR node < other)")
        .filter(f"{half_bitmap_filter} AND {full_bitmap_filter}")
        .filter("block = array_min(array_intersect(blocks, its_blocks))")
    )


def _build_bitmaps(texts: DataFrame, config: LineMatchConfig) -> DataFrame:
    """Return each line's shingle bitmap (``bits``) and distinct shingle count (``size``)."""
    return (
        _hash_shingle_chunks(texts.repartition("node"), config)
        .groupBy("node")
        .agg(expr("array_distinct(flatten(collect_list(run))) AS shingles"))
        .selectExpr("node", "explode_outer(shingles) AS shingle")
        .groupBy("node", expr(f"pmod(shiftright(shingle, 6), {_BITMAP_WORDS}) AS word"))
        .agg(
            expr("bit_or(shiftleft(1L, int(shingle & 63))) AS bits"),
            expr("count(*) AS size"),
        )
        .groupBy("node")
        .agg(
            expr("sum(size) AS size"),
            array(
                [
                    expr(f"bit_or(if(word = {n}, bits, 0L))")
                    for n in range(_BITMAP_WORDS)
                ]
            ),
        )
        .toDF("node", "size", "bits")
    )


def _hash_shingle_chunks(texts: DataFrame, config: LineMatchConfig) -> DataFrame:
    """Explode each ``text`` into one row per chunk of 64-bit shingle hashes (``run``)."""
    chunks, shingles = _explode_shingle_chunks(texts, config)
    return chunks.withColumn(
        "run", array([xxhash64(expr(shingle)) for shingle in shingles])
    )


def _verify_pairs(
    candidates: DataFrame, texts: DataFrame, config: LineMatchConfig
) -> DataFrame:
    """Return the (``node``, ``other``) pairs whose exact Jaccard similarity meets the threshold."""
    threshold = threshold_as_fraction(config.similarity)
    pairs = candidates.filter("node != other").selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    )
    pair_texts = with_pair_texts(checkpoint(pairs.distinct()), texts).selectExpr(
        "node", "other", "posexplode(array(text, other_text)) AS (side, text)"
    )
    overlap_counts = (
        _hash_shingle_chunks(pair_texts, config)
        .groupBy("node", "other")
        .agg(
            expr("flatten(collect_list(run) FILTER (WHERE side = 0)) AS ours"),
            expr("flatten(collect_list(run) FILTER (WHERE side = 1)) AS theirs"),
        )
        .selectExpr(
            "node",
            "other",
            "size(array_intersect(ours, theirs)) AS in_both",
            "size(array_union(ours, theirs)) AS in_either",
        )
    )
    return checkpoint(overlap_counts).filter(
        f"in_both * {threshold.denominator}L >= in_either * {threshold.numerator}L"
    )


def _find_duplicate_occurrences(occurrences: DataFrame) -> DataFrame:
    """For each document ``key``, list as ``removed`` the lines whose ``root`` occurs earlier."""
    positions = checkpoint(
        occurrences.selectExpr("root", "struct(key, line_no) AS place")
    )
    first_positions = checkpoint(
        positions.groupBy("root").agg(F.min("place").alias("first"))
    )
    return (
        positions.join(first_positions, "root")
        .filter("place != first")
        .groupBy("place.key")
        .agg(expr("sort_array(collect_set(place.line_no)) AS removed"))
    )
