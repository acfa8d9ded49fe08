"""Equi-joins that salt hot keys, such as a corporate client or a house agent, to mitigate skew.

In a lookup join, Spark broadcasts a small right side based on its own size estimate. Otherwise the
join key is sampled to detect hot values, their rows are spread across salt buckets, and matching
rows on the other side are replicated to every bucket. A many-to-many join counts the output rows
per key instead, even for small inputs. Samples and counts affect only partitioning, never results.

Spark's AQE skew join optimization is not enough: it skips joins that read from an aggregate or
share their shuffle with the next operator, and it cannot split the right side of a left join.
"""

import math
import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from threading import Lock
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

from covermart.operators.screening import screen, split_by_key_membership
from covermart.operators.sizing import (
    computed_once,
    is_broadcastable,
    is_small,
    materialize_if_needed,
    get_shuffle_partitions,
    estimate_num_tasks,
)
from covermart.storage.scratch import materialize
from covermart.threads import run_in_parallel

_SAMPLE_FRACTION = 0.01
_MIN_SAMPLED_ROWS = 10
_MIN_HOT_PAIRS = 1000
_SALT_BUCKETS_PER_TASK = 16

# Above this row count, pairs are counted only for keys that appear several times in a sample. That
# covers nearly every key with a thousand rows, and smaller keys cannot overload a task.
_MAX_ROWS_COUNTED = 500_000
_MIN_KEY_OCCURRENCES = 3

# The book's join keys. Those present in a table are all checked for skew from a single sample.
_COMMON_JOIN_KEYS = ("pol_num", "cli_num", "agt_code", "wa_cd_1", "plan_code_base")

# Columns that distinguish rows within a hot key. Hashing only one lets Spark prune other columns.
_ROW_IDENTIFIERS = ("pol_num", "cli_num")


@dataclass(frozen=True)
class HotKeys:
    """The number of salt buckets for each hot value of ``columns``, keyed by the value's hash."""

    columns: Sequence[str]
    pieces: dict[int, int]

    @classmethod
    def measure(
        cls, rows: DataFrame, columns: Sequence[str], num_tasks: int | None = None
    ) -> "HotKeys | None":
        """Detect key values with at least half an average task's rows (at most two per task).

        ``num_tasks`` defaults to the number of shuffle partitions.
        """
        return cls.measure_each(rows, [columns], num_tasks)[0]

    @classmethod
    def measure_each(
        cls,
        rows: DataFrame,
        keys: Sequence[Sequence[str]],
        num_tasks: int | None = None,
    ) -> "list[HotKeys | None]":
        """Like ``measure``, but for several keys using a single sample."""
        num_tasks = num_tasks or get_shuffle_partitions(rows)
        hashes = ", ".join(_hash_sql(columns) for columns in keys)
        counts = [{} for _ in keys]
        for key_index, key_hash, count in (
            rows.selectExpr(f"array({hashes}) AS hashes")
            .sample(_SAMPLE_FRACTION, seed=0)
            .selectExpr("posexplode(hashes) AS (number, value)")
            .groupingSets([["number", "value"], ["number"]], "number", "value")
            .count()
            .orderBy(desc("count"))
            .take(len(keys) * (2 * num_tasks + 1))
        ):
            counts[key_index][key_hash] = count

        def find_hot(
            columns: Sequence[str], histogram: dict[int | None, int]
        ) -> "HotKeys | None":
            rows_per_task = histogram.pop(None, 0) / num_tasks
            bucket_counts = {
                key_hash: min(
                    math.ceil(_SALT_BUCKETS_PER_TASK * count / rows_per_task), count
                )
                for key_hash, count in histogram.items()
                if count >= max(rows_per_task / 2, _MIN_SAMPLED_ROWS)
            }
            return cls(columns, bucket_counts) if bucket_counts else None

        return list(map(find_hot, keys, counts))

    @classmethod
    def measure_pairs(
        cls, left: DataFrame, right: DataFrame, columns: Sequence[str]
    ) -> "list[HotKeys | None]":
        """Size each side's salt buckets for keys producing at least half a task's join output.

        The right side is salted only where a single left row would match too many rows.
        """
        pairs_per_task, key_stats = _estimate_join_skew(left, right, columns)
        bucket_size = max(pairs_per_task / _SALT_BUCKETS_PER_TASK, 1)
        hot_keys = [key for key in key_stats if key.pairs >= pairs_per_task / 2]
        bucket_counts = (
            {
                key.value: min(math.ceil(key.pairs / bucket_size), key.lefts)
                for key in hot_keys
            },
            {key.value: int(key.rights / bucket_size) for key in hot_keys},
        )
        salted = (
            {key_hash: n for key_hash, n in side.items() if n > 1}
            for side in bucket_counts
        )
        return [cls(columns, counts) if counts else None for counts in salted]

    def split(self, rows: DataFrame, salt_col: str) -> DataFrame:
        """Assign each row to one of its key's salt buckets.

        The salt is a hash of the row and its input partition ID. This spreads even duplicate rows
        and, unlike a random salt, is deterministic when a task is retried.
        """
        id_cols = [
            c for c in _ROW_IDENTIFIERS if c in rows.columns and c not in self.columns
        ]
        hashable = [
            f"`{c}`"
            for c, dtype in rows.dtypes
            if not re.search(r"map<|\bvariant", dtype)
        ]
        hash_args = ", ".join(id_cols[:1] or hashable)
        salt_sql = (
            f"pmod(hash(spark_partition_id(), {hash_args}), {self._piece_count()})"
        )
        return rows.withColumn(salt_col, expr(salt_sql))

    def copy(self, rows: DataFrame, salt_col: str) -> DataFrame:
        """Replicate each row to all of its key's salt buckets."""
        return rows.withColumn(
            salt_col, expr(f"explode(sequence(0, {self._piece_count()} - 1))")
        )

    def _piece_count(self) -> str:
        hash_sql = _hash_sql(self.columns)
        hot_hashes = ", ".join(f"{key_hash}L" for key_hash in self.pieces)
        map_entries = ", ".join(
            f"{key_hash}L, {count}" for key_hash, count in self.pieces.items()
        )
        return f"if({hash_sql} IN ({hot_hashes}), map({map_entries})[{hash_sql}], 1)"


# A table used by several joins in a job is sampled once. Entries are evicted when their DataFrame
# is garbage collected.
_hot_key_cache: WeakKeyDictionary[DataFrame, dict[tuple, HotKeys | None]] = (
    WeakKeyDictionary()
)
_hot_key_cache_lock = Lock()


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    condition: Column | None = None,
    like: DataFrame | None = None,
) -> DataFrame:
    """Join potentially skewed ``rows`` to a lookup ``table`` that has few rows per key.

    Args:
        on: Join key columns, with the same names on both sides.
        how: ``left``, ``inner``, ``left_semi`` or ``left_anti``.
        condition: An additional join predicate.
        like: A stored table with a key distribution similar to that of ``rows``. Sampling it
            avoids materializing ``rows`` just to detect skew.
    """
    if _can_broadcast_join(rows, table, how):
        return _salted_join(rows, table, on, how, condition)
    if like is None:
        rows = materialize_if_needed(rows)
    hot = (
        _get_hot_keys(rows, on)
        if like is None
        else _get_hot_keys(like, on, _COMMON_JOIN_KEYS)
    )
    return _salted_join(rows, table, on, how, condition, hot)


def many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
    condition_reads: Sequence[str] = (),
    like: DataFrame | None = None,
) -> DataFrame:
    """Perform an ``inner`` or ``left`` join where either or both sides may be skewed.

    Arguments are as for ``lookup_join``; ``condition_reads`` lists the columns of ``right`` that
    ``condition`` references.
    """
    if left.isStreaming or right.isStreaming:
        return _salted_join(left, right, on, how, condition)
    right = right.dropna(subset=list(on))
    if like is None:
        left, right = run_in_parallel(left.sparkSession, computed_once, [left, right])
    else:
        right = computed_once(right)
    left_hot, right_hot = HotKeys.measure_pairs(
        left if like is None else like, right, on
    )
    if how == "inner" or not right_hot:
        return _salted_join(
            left, right, on, how, condition, left_hot, right_hot, multiplies=True
        )
    # With a salted right side, a left row unmatched in one bucket may still match in another, so
    # unmatched rows need a separate anti join.
    right_keys = right.select(*on, *condition_reads).distinct()
    unmatched = _salted_join(left, right_keys, on, "left_anti", condition, left_hot)
    joined = _salted_join(
        left, right, on, "inner", condition, left_hot, right_hot, multiplies=True
    )
    return joined.unionByName(unmatched, allowMissingColumns=True)


def build_hot_key_predicate(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> Column | None:
    """Build a predicate for the hottest join keys (at most two per task); None if none are hot."""
    _, key_stats = _estimate_join_skew(left, right, on)
    return _hash_isin(on, [key.value for key in key_stats]) if key_stats else None


def prefilter(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter a large table at scan time to a superset of the ``keys`` that a later join needs."""
    return (
        rows if is_small(rows) or keys.isStreaming else materialize(screen(rows, keys))
    )


def semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return rows whose key is in ``keys``, shuffling few of the non-matching rows."""
    if is_small(rows) and is_small(keys):
        return lookup_join(rows, keys, keys.columns, "left_semi")
    keys = materialize(keys.distinct())
    candidates = rows if is_broadcastable(keys) else screen(rows, keys)
    return lookup_join(candidates, keys, keys.columns, "left_semi", like=rows)


def anti_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return rows whose key is not in ``keys``, shuffling few of them.

    ``keys`` must already be deduplicated and materialized.
    """
    if is_broadcastable(keys):
        return lookup_join(rows, keys, keys.columns, "left_anti")
    candidates, misses = split_by_key_membership(rows, keys)
    return lookup_join(
        candidates, keys, keys.columns, "left_anti", like=rows
    ).unionByName(misses)


def deduplicate_for_join(
    rows: DataFrame, on: Sequence[str], like: DataFrame
) -> DataFrame:
    """Deduplicate rows, sharing the shuffle with a later join on ``on`` unless a key is hot."""
    if is_small(rows) or _get_hot_keys(like, on, _COMMON_JOIN_KEYS):
        return rows.distinct()
    return rows.repartition(*on).distinct()


def split_for_aggregation(
    rows: DataFrame, on: Sequence[str], rows_per_task: int
) -> list[DataFrame]:
    """Split a table into DataFrames with disjoint keys, partitioned for aggregation by ``on``.

    The task count scales with the row count to bound memory per task. Hot keys go in a separate
    DataFrame that is not repartitioned, so Spark can partially aggregate them before the shuffle.
    """
    if (row_count := rows.count()) <= rows_per_task:
        return [rows]
    num_tasks = estimate_num_tasks(rows.sparkSession, row_count, rows_per_task)
    if not (hot_keys := HotKeys.measure(rows, on, num_tasks)):
        return [rows.repartition(num_tasks, *on)]
    is_hot = _hash_isin(on, hot_keys.pieces)
    return [rows.filter(~is_hot).repartition(num_tasks, *on), rows.filter(is_hot)]


def _can_broadcast_join(left: DataFrame, right: DataFrame, how: str) -> bool:
    if is_small(right) and is_small(left):
        return True
    return is_broadcastable(right) or (how == "inner" and is_broadcastable(left))


def _hash_sql(columns: Sequence[str]) -> str:
    return f"xxhash64({', '.join(columns)})"


def _hash_isin(columns: Sequence[str], hashes: Iterable[int]) -> Column:
    return expr(
        f"{_hash_sql(columns)} IN ({', '.join(f'{value}L' for value in hashes)})"
    )


def _estimate_join_skew(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> tuple[float, list[Row]]:
    """Return average output rows per task, and ``lefts``, ``rights`` and ``pairs`` per top key."""
    num_tasks = get_shuffle_partitions(left)
    hash_sql = f"{_hash_sql(on)} AS value"
    all_keys = left.selectExpr(hash_sql, "1 AS lefts", "0 AS rights").union(
        right.selectExpr(hash_sql, "0", "1")
    )
    uncounted_pairs = 0
    if not is_small(all_keys) and (row_count := all_keys.count()) > _MAX_ROWS_COUNTED:
        histogram = all_keys.sample(_SAMPLE_FRACTION, seed=0).groupBy("value").count()
        frequent = materialize(
            histogram.filter(f"count >= {_MIN_KEY_OCCURRENCES}").select("value")
        )
        all_keys = screen(all_keys, frequent)
        uncounted_pairs = row_count / 2
    sums = [F.sum(name).alias(name) for name in ("lefts", "rights")]
    counts = (
        all_keys.groupBy("value")
        .agg(*sums)
        .withColumn("pairs", expr("greatest(lefts, 1D) * greatest(rights, 1D)"))
        .withColumn("value", expr("explode(array(NULL, value))"))
        .filter(f"value IS NULL OR pairs >= {_MIN_HOT_PAIRS}")
        .groupBy("value")
        .agg(*sums, F.sum("pairs").alias("pairs"))
        .orderBy(desc("pairs"), "value")
        .take(2 * num_tasks + 1)
    )
    return (
        ((counts[0].pairs + uncounted_pairs) / num_tasks, counts[1:])
        if counts
        else (0, [])
    )


def _get_hot_keys(
    rows: DataFrame, on: Sequence[str], extra: Sequence[str] = ()
) -> HotKeys | None:
    # A stream cannot be sampled in advance; its micro-batch size bounds the task size instead.
    if rows.isStreaming:
        return None
    columns = tuple(key for key in on if key in rows.columns)
    with _hot_key_cache_lock:
        cache = _hot_key_cache.setdefault(rows, {})
        if columns not in cache:
            keys = list(
                {columns, *((key,) for key in extra if key in rows.columns)}
                - cache.keys()
            )
            cache.update(zip(keys, HotKeys.measure_each(rows, keys), strict=True))
    return cache[columns]


def _salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    condition: Column | None,
    left_hot: HotKeys | None = None,
    right_hot: HotKeys | None = None,
    multiplies: bool = False,
) -> DataFrame:
    temp_cols = []
    if left_hot:
        left, right = left_hot.split(left, "_left_piece"), left_hot.copy(
            right, "_left_piece"
        )
        temp_cols.append("_left_piece")
    if right_hot:
        left, right = right_hot.copy(left, "_right_piece"), right_hot.split(
            right, "_right_piece"
        )
        temp_cols.append("_right_piece")
    keys = [*on, *temp_cols]
    if multiplies and temp_cols:
        # Repartition explicitly, or AQE would coalesce the salt buckets based on input size.
        left, right = (
            side.repartition(get_shuffle_partitions(side), *keys)
            for side in (left, right)
        )
    if condition is None:
        joined = left.join(right, keys, how)
    else:
        aliases = {key: f"_other_{key}" for key in keys}
        keys_match = expr(
            " AND ".join(f"{key} = {alias}" for key, alias in aliases.items())
        )
        joined = left.join(
            right.withColumnsRenamed(aliases), keys_match & condition, how
        )
        temp_cols.extend(aliases.values())
    return joined.drop(*temp_cols) if temp_cols else joined
