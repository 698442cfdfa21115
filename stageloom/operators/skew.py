"""Skew-aware joins and window functions that stay parallel when one key dominates the data.

Shared accounts, placeholder values and nulls make hot keys common. They are detected from a small
sample of bounded size; when there are none, the plan is a plain join or window.
Sampling only affects how the work is partitioned, never the result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from copy import copy
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from stageloom.columns import COPIES, ROW_ID, column, quoted, quote_identifiers

# One in this many rows is sampled, so a key needs a few times this many rows before it is split.
SAMPLE_STRIDE = "spark.stageloom.sampleStride"
_DEFAULT_SAMPLE_STRIDE = 20_000

# Lowers the limit on the rows per key that an operator collects into an array.
MAX_ROWS_PER_ARRAY = "spark.stageloom.maxRowsPerArray"

_SAMPLES_PER_PARTITION = 16
_MAX_SAMPLES = 2**16
_HOT_KEY_MIN_SAMPLES = 4
_MAX_BROADCAST_KEYS = 2**16
_COPIES_PER_TASK = 100_000

_SALT = "__salt"
_CUTS = "__cuts"
_PIECE = "__piece"


def _sample_by_hash(df: DataFrame, row_hash: Column) -> DataFrame:
    """Take a uniform, deterministic sample of bounded size, keeping the smallest hashes."""
    conf = df.sparkSession.conf
    stride = int(conf.get(SAMPLE_STRIDE, str(_DEFAULT_SAMPLE_STRIDE)))
    n_partitions = int(conf.get("spark.sql.shuffle.partitions"))
    sample_size = min(_MAX_SAMPLES, _SAMPLES_PER_PARTITION * n_partitions)
    return df.filter(row_hash % stride == 0).orderBy(row_hash).limit(sample_size)


class HotKeys:
    """Skewed keys, detected by sampling rows on a hash of the ``spread_by`` columns.

    Sampling evaluates ``df``. To skip it, pass the hot keys of its source as ``known``.
    """

    def __init__(
        self,
        df: DataFrame,
        join_keys: Sequence[str],
        spread_by: Sequence[str],
        known: HotKeys | None = None,
    ) -> None:
        self._identity = F.xxhash64(*quote_identifiers(spread_by))
        key_hash = F.xxhash64(*quote_identifiers(join_keys))
        if known is None:
            sample = _sample_by_hash(df, self._identity).select(key_hash).collect()
            self._counts = Counter(row[0] for row in sample)
        else:
            self._counts = known._counts
        hot_hashes = [
            value for value, n in self._counts.items() if n >= _HOT_KEY_MIN_SAMPLES
        ]
        self._n_salts = max(self._counts.values(), default=1)
        self.exist = bool(hot_hashes)
        self.is_hot = key_hash.isin(hot_hashes)

    def salt(self) -> Column:
        """Return a deterministic, hash-based salt so task retries partition rows identically."""
        return (
            F.when(self.is_hot, F.pmod(self._identity, self._n_salts))
            .otherwise(0)
            .cast("int")
        )

    def all_salts(self) -> Column:
        return F.sequence(F.lit(0), F.when(self.is_hot, self._n_salts - 1).otherwise(0))


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
    spread_by: Sequence[str] | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join ``df`` (many rows per key) to ``lookup_df`` (few rows per key), salting the hot keys.

    Adaptive query execution cannot split a join whose other side was just aggregated by the same
    key, as lookups usually are. ``spread_by`` names the columns that distinguish rows.
    ``df`` is sampled unless its ``hot`` keys are provided.
    """
    if spread_by is None:
        spread_by = [ROW_ID] if ROW_ID in df.columns else df.columns
    hot = HotKeys(df, join_keys, spread_by, known=hot)
    if not hot.exist:
        return df.join(lookup_df, list(join_keys), how)

    # Equal keys only produce the same hash if their types match.
    schema = df.schema.toNullable()
    lookup_df = lookup_df.withColumns(
        {name: column(name).cast(schema[name].dataType) for name in join_keys}
    )
    return (
        df.withColumn(_SALT, hot.salt())
        .join(
            lookup_df.withColumn(_SALT, F.explode(hot.all_salts())),
            [*join_keys, _SALT],
            how,
        )
        .drop(_SALT)
    )


class KeySet:
    """Distinct keys from a single-column DataFrame, used to filter rows on that column name.

    The keys are counted up front. Small sets are broadcast to avoid shuffling the rows.
    """

    def __init__(self, keys_df: DataFrame) -> None:
        arrow_keys = keys_df.limit(_MAX_BROADCAST_KEYS + 1).toArrow()
        (self.name,) = keys_df.columns
        self.exist = len(arrow_keys) > 0
        self.are_few = len(arrow_keys) <= _MAX_BROADCAST_KEYS
        self.n_seen = len(arrow_keys)
        self._keys = (
            keys_df.sparkSession.createDataFrame(arrow_keys, keys_df.schema)
            if self.are_few
            else keys_df
        )
        self.hot: HotKeys | None = None

    def sampled_on(self, df: DataFrame, spread_by: Sequence[str]) -> KeySet:
        """Return a copy that reuses a single hot-key sample of ``df`` across all joins.

        Use it on ``df`` and DataFrames derived from it. Broadcast key sets skip sampling.
        """
        sampled = copy(self)
        sampled.hot = None if self.are_few else HotKeys(df, [self.name], spread_by)
        return sampled

    def within(self, df: DataFrame) -> DataFrame:
        return self._join(df, self._keys, "left_semi")

    def outside(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is null or not in this set."""
        return self._join(df, self._keys, "left_anti")

    def mark(self, df: DataFrame, name: str) -> DataFrame:
        """Add a flag column that is true where the key is in this set and null otherwise."""
        return self._join(df, self._keys.withColumn(name, F.lit(True)), "left", name)

    def _join(
        self, df: DataFrame, keys_df: DataFrame, how: str, *extra_columns: str
    ) -> DataFrame:
        if self.are_few:
            joined_df = df.join(F.broadcast(keys_df), self.name, how)
        else:
            joined_df = salted_join(df, keys_df, [self.name], how, hot=self.hot)
        return joined_df.selectExpr(*quote_identifiers([*df.columns, *extra_columns]))


def build_key_set(key: str, *dfs: DataFrame) -> KeySet:
    """Build a ``KeySet`` of the non-null keys that occur in any of the DataFrames."""
    keys_df = reduce(DataFrame.union, (df.select(column(key)) for df in dfs))
    return KeySet(keys_df.filter(column(key).isNotNull()).distinct())


class OversizedKeys(KeySet):
    """Keys with more than ``max_rows`` rows, based on an exact count.

    All other keys have a bounded row count, so their rows are safe to collect into an array.
    """

    def __init__(self, df: DataFrame, key: str, max_rows: int) -> None:
        max_rows = min(
            max_rows, int(df.sparkSession.conf.get(MAX_ROWS_PER_ARRAY, str(max_rows)))
        )
        counts_df = df.groupBy(quoted(key)).agg(F.count("*").alias("__n"))
        super().__init__(counts_df.filter(F.col("__n") > max_rows).drop("__n"))

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows with regular keys and rows with oversized keys, in that order."""
        return self.outside(df), self.within(df)


def repeat_rows(df: DataFrame) -> DataFrame:
    """Replicate each row by its copy count, splitting very large counts across tasks."""
    copies, offset = F.col(COPIES), F.col("__first")
    chunks_df = df.filter(copies > 0).withColumn(
        "__first", F.explode(F.sequence(F.lit(0), copies - 1, F.lit(_COPIES_PER_TASK)))
    )
    chunk_size = F.least(copies - offset, F.lit(_COPIES_PER_TASK))
    return (
        chunks_df.repartition(
            _get_shuffle_partitions(df.sparkSession),
            *quote_identifiers(chunks_df.columns),
        )
        .withColumn("__first", F.explode(F.sequence(F.lit(1), chunk_size)))
        .drop("__first", COPIES)
    )


def repartition_across_cores(df: DataFrame, by: str) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores, by) if df.rdd.getNumPartitions() <= n_cores else df


def _get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


class SkewAwareWindow:
    """An ordered per-key window for computing lag, lead and running sums on skewed data.

    A plain window processes a hot key in one task. Here, hot keys are split into range buckets at
    sampled boundaries. Each bucket gets its own window, and values carry across buckets through
    one summary row per bucket. ``order`` must be unique within a key, and keys must not be null.
    """

    def __init__(
        self, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> None:
        self._keys, self._order = list(keys), list(order)
        bounds_df = (
            _sample_by_hash(df.select(*keys, *order), F.xxhash64(*keys, *order))
            .groupBy(*keys)
            .agg(F.sort_array(F.collect_set(F.struct(*order))).alias(_CUTS))
            .filter(F.size(_CUTS) >= _HOT_KEY_MIN_SAMPLES)
        )
        bounds = bounds_df.toArrow()
        self._cuts = (
            df.sparkSession.createDataFrame(bounds, bounds_df.schema)
            if len(bounds)
            else None
        )
        self._max_cuts = max(map(len, bounds[_CUTS]), default=0)

    def scan(
        self,
        df: DataFrame,
        *,
        previous: Mapping[str, Column] | None = None,
        following: Mapping[str, Column] | None = None,
        running: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Add window columns to ``df``, which need not be the DataFrame the window was built from.

        ``previous`` and ``following`` give the nearest non-null value of an expression among the
        key's earlier and later rows. ``running`` gives a cumulative sum including the current row.
        """
        previous, following, running = previous or {}, following or {}, running or {}
        df = df.withColumns({**previous, **following, **running})

        def build_window_exprs(
            window: WindowSpec, sum_frame_end: int
        ) -> dict[str, Column]:
            lag_window = window.rowsBetween(Window.unboundedPreceding, -1)
            sum_window = window.rowsBetween(Window.unboundedPreceding, sum_frame_end)
            return {
                **{
                    name: F.last(name, ignorenulls=True).over(lag_window)
                    for name in previous
                },
                **{
                    name: F.expr(f"lead({name}) IGNORE NULLS").over(window)
                    for name in following
                },
                **{name: F.sum(name).over(sum_window) for name in running},
            }

        key_window = Window.partitionBy(*self._keys)
        if self._cuts is None:
            return df.withColumns(
                build_window_exprs(key_window.orderBy(*self._order), 0)
            )

        def sort_key_if_not_null(name: str) -> Column:
            return F.when(F.col(name).isNotNull(), F.struct(*self._order))

        # Both broadcasts hold at most one row per sampled row.
        bucketed_df = self._with_piece(df)
        carry_df = (
            bucketed_df.filter(F.col(_PIECE).isNotNull())
            .groupBy(*self._keys, _PIECE)
            .agg(
                *(
                    F.max_by(name, sort_key_if_not_null(name)).alias(name)
                    for name in previous
                ),
                *(
                    F.min_by(name, sort_key_if_not_null(name)).alias(name)
                    for name in following
                ),
                *(F.sum(name).alias(name) for name in running),
            )
            .withColumns(build_window_exprs(key_window.orderBy(_PIECE), -1))
            .select(
                *self._keys,
                _PIECE,
                F.struct(*previous, *following, *running).alias("__carry"),
            )
        )
        carry = F.col("__carry")
        bucket_window = Window.partitionBy(*self._keys, _PIECE).orderBy(*self._order)
        return (
            bucketed_df.withColumns(build_window_exprs(bucket_window, 0))
            .join(F.broadcast(carry_df), [*self._keys, _PIECE], "left")
            .withColumns(
                {
                    name: F.coalesce(name, carry[name])
                    for name in [*previous, *following]
                }
                | {
                    name: F.coalesce(carry[name] + F.col(name), name, carry[name])
                    for name in running
                }
            )
            .select(*quote_identifiers(df.columns))
        )

    def _with_piece(self, df: DataFrame) -> DataFrame:
        """Add a bucket ID by binary search of each hot key's boundaries; null for other keys."""
        steps = F.lit([2**bit for bit in reversed(range(self._max_cuts.bit_length()))])

        def advance(index: Column, step: Column) -> Column:
            reached_bound = F.try_element_at(_CUTS, index + step) <= F.struct(
                *self._order
            )
            return F.when(reached_bound, index + step).otherwise(index)

        bucket_id = F.when(
            F.col(_CUTS).isNotNull(), F.aggregate(steps, F.lit(0), advance)
        )
        with_bounds_df = df.join(F.broadcast(self._cuts), self._keys, "left")
        return with_bounds_df.withColumn(_PIECE, bucket_id).drop(_CUTS)
