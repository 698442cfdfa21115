"""File- and batch-level reports on pending loads, load order and duplicate deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stageloom.functions.text import file_stem, parent_dir, is_blank
from stageloom.sources.landing import is_pending
from stageloom.sources.small import broadcast_if_small

_HEX_DIGITS_PER_SUM = 15


def find_pending_files(jobs: DataFrame, listing: DataFrame) -> DataFrame:
    """Join each job to its pending files in ``listing`` and number them in ``load_order``."""
    path = F.col("file_path")
    prefix = F.col("source_prefix")
    # A pending file is in the same directory as its prefix, which allows an equi-join.
    join_condition = (parent_dir(path) == parent_dir(prefix)) & is_pending(path, prefix)
    staged_name = F.concat("target_name", F.lit("_"), file_stem(path), F.lit(".csv"))
    load_order_window = Window.partitionBy("job_name").orderBy(
        "staged_name", "file_path"
    )
    return (
        jobs.join(listing, join_condition)
        .select(
            "job_name",
            path,
            file_stem(path).alias("created_by"),
            staged_name.alias("staged_name"),
        )
        .withColumn("load_order", F.row_number().over(load_order_window).cast("bigint"))
    )


def with_file_sizes(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Add ``n_lines`` and ``n_bytes``, counting one byte per line terminator."""
    sizes = lines.groupBy("file_path").agg(
        F.count("*").alias("n_lines"),
        F.sum(F.octet_length("line_text") + 1).alias("n_bytes"),
    )
    with_sizes = files.join(sizes, "file_path", "left").fillna(
        0, ["n_lines", "n_bytes"]
    )
    return with_sizes.select(*files.columns, "n_lines", "n_bytes")


def redelivered_files(listing: DataFrame, lines: DataFrame) -> DataFrame:
    """Count each file's previously delivered lines and find the earliest file it duplicates.

    Lines are shuffled as SHA-256 digests. Summing a file's digests gives an order-independent
    checksum. Equal checksums are treated as equal content, which avoids line-by-line comparison.
    """
    count, arrival = F.col("n"), F.col("arrival")
    arrivals = listing.select(
        "file_path", F.struct("modified_at", "file_path").alias("arrival")
    )
    line_counts = (
        lines.filter(~is_blank(F.col("line_text")))
        .groupBy("file_path", F.sha2("line_text", 256).alias("digest"))
        .agg(F.count("*").alias("n"))
        .join(broadcast_if_small(arrivals), "file_path")
    )
    first_seen = (
        line_counts.groupBy("digest")
        .agg(F.min(F.struct(arrival, count)).alias("first"))
        .groupBy("first.arrival")
        .agg(F.sum("first.n").alias("n_first_seen"))
    )
    chunks = (
        F.conv(
            F.substring("digest", 1 + i * _HEX_DIGITS_PER_SUM, _HEX_DIGITS_PER_SUM),
            16,
            10,
        )
        for i in range(64 // _HEX_DIGITS_PER_SUM)
    )
    checksum = F.array(
        *(
            F.sum(chunk.cast("decimal(19,0)") * count.cast("decimal(18,0)"))
            for chunk in chunks
        )
    )
    files = line_counts.groupBy(arrival).agg(
        F.sum(count).alias("n_lines"), checksum.alias("content")
    )
    first_arrival = F.min(arrival).over(Window.partitionBy("n_lines", "content"))
    return files.join(first_seen, "arrival", "left").select(
        "arrival.file_path",
        "n_lines",
        (F.col("n_lines") - F.coalesce("n_first_seen", F.lit(0))).alias(
            "n_seen_before"
        ),
        F.when(first_arrival != arrival, first_arrival.file_path).alias("copy_of"),
    )


def find_unconsumed_batches(batches: DataFrame, ledger_entries: DataFrame) -> DataFrame:
    """Return the batches that have no 'done' entry in their target's ``ledger_entries``.

    ``out_of_order`` flags a batch that was staged after one whose name sorts later. Loading in
    name order would treat its rows as stale.
    """
    status = F.col("load_status")
    attempts = (
        ledger_entries.distinct()
        .groupBy("created_by")
        .agg(
            F.bool_or(status == "done").alias("done"),
            F.count_if(status == "started").alias("n_attempts"),
            F.min_by(status, F.struct(-F.unix_micros("logged_at"), status)).alias(
                "last_status"
            ),
        )
    )
    # Unpartitioned windows are acceptable here because there is only one row per batch.
    name_window = Window.orderBy("created_by")
    later_names = Window.orderBy(F.desc("created_by")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    is_out_of_order = F.min("staged_at").over(later_names) < F.col("staged_at")
    return (
        batches.groupBy("created_by")
        .agg(F.count("*").alias("n_rows"), F.max("etl_datetime").alias("staged_at"))
        .withColumn("out_of_order", is_out_of_order.eqNullSafe(True))
        .join(attempts, "created_by", "left")
        .filter(~F.col("done").eqNullSafe(True))
        .select(
            "created_by",
            F.row_number().over(name_window).cast("bigint").alias("load_order"),
            "n_rows",
            "staged_at",
            F.coalesce("n_attempts", F.lit(0)).alias("n_attempts"),
            "last_status",
            "out_of_order",
        )
    )
