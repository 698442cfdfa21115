"""Tests for atomic table writes and materializing intermediate results in the shared folder."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from stageloom.plans.merge import get_loaded_sources, build_loaded_note
from stageloom.session import materialized, get_shared_folder
from stageloom.sources import register
from stageloom.sources.quarantine import Destination, append_with_quarantine
from tests.helpers import collect_sorted_tuples


def test_partition_is_read_and_replaced_independently(spark, workspace):
    parity = F.col("id") % 2
    table = workspace.table("t").replace(spark.range(4), by=parity)
    even_folders = table.folders(["0"])
    odd_folders = table.folders(["1"])
    table.replace_partitions(spark.range(7, 8), by=parity)
    assert collect_sorted_tuples(table.read(["1"])) == [(7,)]
    assert table.folders(["0"]) == even_folders
    assert table.obsolete_folders() == odd_folders


def test_consolidate_compacts_to_one_folder_and_preserves_rows(spark, workspace):
    table = (
        workspace.table("t").append(spark.range(2)).append(spark.range(1)).consolidate()
    )
    assert collect_sorted_tuples(table.read()) == [(0,), (0,), (1,)]
    assert (len(table.folders()), len(table.obsolete_folders())) == (1, 2)


def test_external_data_is_never_modified_or_listed_as_obsolete(
    spark, workspace, tmp_path
):
    external_path = str(tmp_path / "given")
    spark.range(3).write.parquet(external_path)
    table = workspace.table("t").adopt(external_path, spark.range(0).schema)
    table.replace(table.read().filter("id > 1"))
    assert (table.read().count(), spark.read.parquet(external_path).count()) == (1, 3)
    assert table.obsolete_folders() == []


def test_reclaim_deletes_only_obsolete_folders_from_current_run(
    spark, workspace, tmp_path
):
    external_path = str(tmp_path / "given")
    spark.range(3).write.parquet(external_path)
    table = workspace.table("t").adopt(external_path, spark.range(0).schema)
    previous_run_path = f"{table.path}/from-an-earlier-run"
    spark.range(1).write.parquet(previous_run_path)
    table.replace(table.read(), by=F.col("id")).replace_partitions(
        spark.range(1), F.col("id")
    )
    assert len(table.obsolete_folders()) == 2
    assert table.reclaim() == table.obsolete_folders() == [previous_run_path]
    assert table.read().count() == spark.read.parquet(external_path).count() == 3


def test_repeated_appends_keep_folder_count_and_commit_size_bounded(
    spark, workspace, monkeypatch
):
    monkeypatch.setattr(register, "_MAX_RECENT_ENTRIES", 4)
    table = workspace.table("t").append(spark.range(100_000))
    [large_folder] = table.folders()
    for index in range(20):
        table.append(
            spark.range(1).coalesce(1),
            notes=build_loaded_note(table, [f"file {index}"]),
        ).tidy()
        assert workspace.table("t").version == table.version
    assert table.read().count() == 100_020
    assert table.folders()[0] == large_folder and len(table.folders()) < 8
    assert list(get_loaded_sources(table)) == [f"file {index}" for index in range(20)]
    assert str(table.notes).count("file ") <= 4


def test_append_with_quarantine_splits_rows_even_if_one_output_is_empty(
    spark, workspace
):
    valid_table = workspace.table("good")
    quarantine_table = workspace.table("bad")
    for batch_df in (spark.range(2), spark.range(2, 4)):
        validated_df = batch_df.withColumn("reason", F.when(F.col("id") == 3, "odd"))
        destinations = Destination(valid_table, ["id"]), Destination(
            quarantine_table, ["id", "reason"]
        )
        append_with_quarantine(validated_df, F.col("reason") == "odd", *destinations)
    assert collect_sorted_tuples(valid_table.read()) == [(0,), (1,), (2,)]
    assert collect_sorted_tuples(quarantine_table.read()) == [(3, "odd")]
    assert valid_table.obsolete_folders() == []


def test_intermediate_results_are_written_to_shared_folder_and_cleaned_up(spark):
    folder = get_shared_folder(spark)
    assert folder == spark.conf.get("spark.checkpoint.dir")
    entries_before = set(os.listdir(folder))
    with materialized(spark.range(3)) as df:
        assert all(folder in path for path in df.inputFiles())
        assert df.count() == 3
    assert set(os.listdir(folder)) == entries_before
