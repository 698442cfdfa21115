"""Sketch-based approximations for queries whose exact result would require a full shuffle."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stageloom.functions.numbers import is_finite
from stageloom.operators.profiling import unpivot_columns
from stageloom.sources.small import collect_distinct_values
from stageloom.sources.table import Table

# 2**14 HyperLogLog buckets give a standard error of 0.8 percent.
_HLL_BITS = 14

# Each key sets 5 bits in a 64-bit word shared with about 2 other keys: 0.3 percent false positives.
_KEYS_PER_WORD = 3
_BITS_PER_KEY = 5


def store_hll_sketches(
    sketch_table: Table, df: DataFrame, file_column: str, columns: Sequence[str]
) -> Table:
    """Append a HyperLogLog sketch per column for each file not already in the table."""
    if sketch_table.exists:
        df = df.filter(
            ~F.col(file_column).isin(
                collect_distinct_values(sketch_table.read(), file_column)
            )
        )

    # Hash the values first, because hll_sketch_agg ignores empty strings.
    def build_sketch(name: str) -> Column:
        hashed = F.when(F.col(name).isNotNull(), F.xxhash64(name))
        return F.hll_sketch_agg(hashed, _HLL_BITS).alias(name)

    wide_df = df.groupBy(file_column).agg(*map(build_sketch, columns))
    return sketch_table.append(
        wide_df.unpivot(file_column, list(columns), "column_name", "sketch")
    )


def estimate_distinct_counts(sketches_df: DataFrame, file_column: str) -> DataFrame:
    """Estimate per-file and cumulative distinct counts using only the stored sketches."""
    merged = F.hll_union_agg("sketch").over(
        Window.partitionBy("column_name").orderBy(file_column)
    )
    return sketches_df.select(
        file_column,
        "column_name",
        F.hll_sketch_estimate("sketch").alias("distinct_in_file"),
        F.hll_sketch_estimate(merged).alias("distinct_so_far"),
    )


def estimate_quantiles(
    df: DataFrame,
    group_columns: Sequence[str],
    column_name: str,
    percentiles: Sequence[int],
    accuracy: int = 2000,
) -> DataFrame:
    """Return the count (``n_values``) and percentiles (``pNN``) of each group's finite values.

    Each estimate is an input value with a rank error of at most ``n_values / accuracy``.
    """
    estimates = F.percentile_approx(
        column_name, [pct / 100 for pct in percentiles], accuracy
    )
    return (
        df.filter(is_finite(F.col(column_name)))
        .groupBy(*group_columns)
        .agg(F.count("*").alias("n_values"), estimates.alias("estimates"))
        .select(
            *group_columns,
            "n_values",
            *(
                F.col("estimates")[i].alias(f"p{pct:02d}")
                for i, pct in enumerate(percentiles)
            ),
        )
    )


def find_frequent_values(
    df: DataFrame, values: Mapping[str, Column], support: float
) -> DataFrame:
    """Find all non-empty values that occur in at least a ``support`` fraction of the rows.

    Values at or below half that frequency are never returned. A frequent-items sketch per task
    avoids a full shuffle. It tracks enough items to keep the error in ``estimated_rows`` within
    ``support / 10`` of the total row count.
    """
    top_k = int(2 / support) + 2
    n_tracked = int(50 / support)

    def approx_top_k(value: Column) -> Column:
        return F.call_function(
            "approx_top_k", value.cast("string"), F.lit(top_k), F.lit(n_tracked)
        )

    top_k_df = df.agg(
        F.count("*").alias("n"),
        *(approx_top_k(v).alias(name) for name, v in values.items()),
    )
    return (
        unpivot_columns(top_k_df, ["n"], {name: F.col(name) for name in values})
        .select(
            "column_name", "n", F.inline("value").alias("key_value", "estimated_rows")
        )
        .filter(
            (F.col("key_value") != "")
            & (F.col("estimated_rows") >= 0.75 * support * F.col("n"))
        )
        .drop("n")
    )


def store_bloom_filter(bloom_table: Table, df: DataFrame, key: str) -> Table:
    """Store a Bloom filter of the keys, using about 21 bits per key.

    The filter is a table of 64-bit words rather than one bit array, so it is built, stored and
    probed in parallel and does not have to fit on a single machine.
    """
    keys_df = df.select(key).dropna()
    n_words = (
        keys_df.agg(F.approx_count_distinct(key)).collect()[0][0] // _KEYS_PER_WORD + 64
    )
    word_index, mask = _bloom_word_and_mask(key, n_words)
    words_df = keys_df.groupBy(word_index.alias("word_no")).agg(
        F.bit_or(mask).alias("word")
    )
    return bloom_table.replace(
        words_df.sortWithinPartitions("word_no"), notes={"n_words": n_words}
    )


def probe_bloom_filter(df: DataFrame, key: str, bloom_table: Table) -> DataFrame:
    """Add a ``maybe_known`` flag to distinct keys. False means the key is definitely new."""
    word_index, mask = _bloom_word_and_mask(key, bloom_table.notes["n_words"])
    return (
        df.withColumn("word_no", word_index)
        .join(bloom_table.read(), "word_no", "left")
        .select(
            *df.columns,
            F.col("word").bitwiseAND(mask).eqNullSafe(mask).alias("maybe_known"),
        )
    )


def _bloom_word_and_mask(key: str, n_words: int) -> tuple[Column, Column]:
    """Return a key's word index and bit mask. Each bit offset uses six bits of a second hash."""
    offsets = (
        f"int(shiftright(xxhash64({key}, 1), {6 * i}) & 63)"
        for i in range(_BITS_PER_KEY)
    )
    mask_sql = " | ".join(f"shiftleft(1L, {offset})" for offset in offsets)
    return F.pmod(F.xxhash64(key), n_words), F.expr(mask_sql)
