from collections import Counter
from functools import cache
from random import Random
from string import ascii_lowercase

from pyspark.sql import DataFrameWriter

from covermart.llm import line_dedup
from covermart.llm.line_dedup import (
    LineMatchConfig,
    _band_signatures,
    _permutations,
    _find_candidate_blocks,
    dedup_lines,
)
from covermart.llm.passes import allow_integer_overflow
from tests.llm.support import (
    documents,
    replace_random_words,
    brute_force_components,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import rows_of


@cache
def shingles(line):
    return {line[n : n + 8] for n in range(max(len(line) - 7, 1))}


def similar(first, second):
    left, right = shingles(first), shingles(second)
    return 5 * len(left & right) >= 4 * len(left | right)


def brute_force_dedup_lines(rows):
    lines = {
        line
        for _, text, *_ in rows
        for line in (text or "").split("\n")
        if split_words(line)
    }
    groups = brute_force_components(lines, similar)
    seen = set()
    results = {}
    for doc_id, text in sorted(
        {row[:2] for row in rows}, key=lambda r: (r[0] is None, r[0] or 0)
    ):
        kept_lines = []
        for line in (text or "").split("\n"):
            kept_lines += [] if line in seen else [line]
            seen |= groups.get(line, set())
        results[doc_id, text] = text and "\n".join(kept_lines)
    return Counter((row[0], results[row[:2]]) for row in rows)


def run_dedup_lines(docs, *args):
    return Counter(rows_of(dedup_lines(docs, *args).select("doc.doc_id", "text")))


def test_matches_brute_force_on_chains_large_clusters_and_edge_cases(spark):
    chain = [prose("chain", 70)]
    for step in range(25):
        chain.append(replace_random_words(chain[-1], step))
    cluster = [replace_random_words(prose("crowd", 90), n) for n in range(60)]
    texts = [
        f"{prose(n, 12)}\n\n{line}\nMenu\n \nMenu"
        for n, line in enumerate(chain + cluster)
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    assert not similar(chain[0], chain[-1])
    assert run_dedup_lines(
        with_conflicting_columns(documents(spark, rows))
    ) == brute_force_dedup_lines(rows)


def test_compares_lines_when_block_representative_is_dissimilar(spark):
    """With one hash per band, every block is full of lines that overlap but fall below the threshold."""
    prefix = prose("stem", 40)
    variants = [f"{prefix} {prose(n, 9)}" for n in range(30)]
    rows = list(
        enumerate([*variants, *(f"{line} {prose('end', 4)}" for line in variants[::2])])
    )
    actual = run_dedup_lines(
        documents(spark, rows), LineMatchConfig(bands=4, band_rows=1)
    )
    assert actual == brute_force_dedup_lines(rows)


def test_recall_is_high_near_threshold_with_no_false_positives(spark):
    pairs = [
        (prose(n, 40), replace_random_words(prose(n, 40), n, changes=2 + n % 2))
        for n in range(400)
    ]
    result = dedup_lines(documents(spark, enumerate("\n".join(pair) for pair in pairs)))
    actual = {
        n
        for (n,) in rows_of(
            result.filter("removed_lines = array(1)").select("doc.doc_id")
        )
    }
    expected = {n for n, pair in enumerate(pairs) if similar(*pair)}
    assert 100 < len(expected) < 350
    assert actual <= expected
    assert len(actual) >= 0.98 * len(expected)


def test_recall_is_high_for_short_lines(spark):
    """Use synthetic lines of 12 to 45 characters, each followed by a slightly truncated copy."""
    rng, pairs_per_case = Random(0), 1000
    cases = [(12, 1), (15, 1), (17, 2), (22, 3), (32, 5), (42, 7), (45, 1)]
    pairs = []
    for length, trim_length in cases:
        lines = (
            "".join(rng.choices(ascii_lowercase, k=length))
            for _ in range(pairs_per_case)
        )
        pairs += [(line, line[:-trim_length]) for line in lines]
    assert all(similar(*pair) for pair in pairs)
    result = dedup_lines(documents(spark, enumerate("\n".join(pair) for pair in pairs)))
    removed = rows_of(result.filter("removed_lines = array(1)").select("doc.doc_id"))
    match_counts = Counter(cases[n // pairs_per_case] for (n,) in removed)
    assert (
        min(match_counts[case] for case in cases) >= 0.985 * pairs_per_case
    ), match_counts


def test_permutations_fit_in_32_bits_and_preserve_unsigned_order(spark):
    templates = _permutations(40)
    with allow_integer_overflow(spark):
        hashes = spark.range(50).selectExpr(
            "hash(id) AS plain", f"plain ^ {-(2**31)} AS flipped"
        )
        permuted = hashes.selectExpr(
            "plain", *[sql.format("flipped") for sql in templates]
        )
        rows = permuted.collect()
    assert spark.conf.get("spark.sql.ansi.enabled") == "true"
    assert {dtype for _, dtype in permuted.dtypes} == {"int"}
    factors = [int(sql.split()[-1]) for sql in templates]
    for raw_hash, *products in rows:
        assert products == [raw_hash * factor % 2**32 - 2**31 for factor in factors]


def get_optimized_plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_duplicate_lines_are_hashed_once_using_all_shingles(spark):
    """Use synthetic lines with lengths near the boundaries of one shingle and of full shingle rows."""
    rng = Random(0)
    lengths = [1, 7, 8, 9, 38, 39, 40, 41, 71, 72, 300]
    texts = ["".join(rng.choices("abc é語😀", k=length)) for length in lengths]
    lines = spark.createDataFrame(3 * list(enumerate(texts)), "node long, text string")
    hashes_expr = (
        "transform(sequence(1, greatest(length(text) - 7, 1)),"
        f" n -> hash(encode(substring(text, n, 8), 'UTF-32')) ^ {-(2**31)}) AS hashes"
    )
    minhashes = [
        f"array_min(transform(hashes, h -> {sql.format('h')}))"
        for sql in _permutations(40)
    ]
    bands = ", ".join(
        f"xxhash64({n}, {', '.join(minhashes[n::10])})" for n in range(10)
    )
    with allow_integer_overflow(spark):
        signatures = _band_signatures(lines, LineMatchConfig())
        hashed_lines = lines.distinct().selectExpr("node", hashes_expr)
        expected = hashed_lines.selectExpr("node", "3L", f"array({bands})")
        assert sorted(signatures.collect()) == sorted(expected.collect())
    assert "Aggregate" in get_optimized_plan(signatures).rpartition("Generate")[2]


def test_skewed_blocks_are_split_across_partitions_without_losing_lines(
    spark, configure, monkeypatch
):
    configure("spark.sql.shuffle.partitions", "8")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    monkeypatch.setattr(line_dedup, "_SPREAD_BLOCKS", 1)
    rows = [(n, [-1, -2 - n % 3, n // 2, 10_000 + n]) for n in range(3001)]
    members = _find_candidate_blocks(
        spark.createDataFrame(rows, "node long, blocks array<long>")
    )
    actual = members.selectExpr(
        "block", "node", "spark_partition_id() AS task"
    ).collect()
    block_sizes = Counter(block for _, blocks in rows for block in blocks)
    expected = [
        (block, node)
        for node, blocks in rows
        for block in blocks
        if block_sizes[block] > 1
    ]
    assert sorted((row.block, row.node) for row in actual) == sorted(expected)
    assert max(Counter(row.task for row in actual if row.block == -1).values()) < 500


def test_query_plans_avoid_interpreted_lambdas(spark, monkeypatch):
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, *args, **kwargs):
        plans.append(get_optimized_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    rows = list(
        enumerate([prose("pair", 70), replace_random_words(prose("pair", 70), 0)])
    )
    assert run_dedup_lines(documents(spark, rows)) == brute_force_dedup_lines(rows)
    assert plans
    assert not any("lambdafunction" in plan for plan in plans)


def test_empty_input_returns_no_rows(spark):
    assert not run_dedup_lines(documents(spark))
