"""Queries that inspect, validate and stage landing and staged files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stageloom.columns import FILE, LINE, PROBLEM, ROW_ID
from stageloom.functions.compare import any_of
from stageloom.operators import csv_types, deliveries
from stageloom.plans.dry_run import check_pending_files, validate_jobs
from stageloom.plans.job import RAW_TO_STAGING, build_schema
from stageloom.plans.load import append_by_name
from stageloom.plans.settings import jobs_from_table
from stageloom.queries.shop import CUSTOMER_JOB, WIDENED_TYPES, ShopDataset
from stageloom.sources.json_lines import infer_fields, parse_records
from stageloom.sources.quarantine import Destination, append_with_quarantine

_CUSTOMER_FOLDERS = ("/landing/customer/", "/landing/lead/")


def discover_pending_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each job's pending files with their version name, load order and size."""
    shop = ShopDataset(spark, data_dir)
    jobs = shop.read("job_configs").filter(F.col("job_type") == RAW_TO_STAGING)
    pending = deliveries.find_pending_files(jobs, shop.read("landing_files"))
    return deliveries.with_file_sizes(pending, shop.read("landing_lines"))


def find_redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate files delivered under a new name, which name-based tracking misses."""
    shop = ShopDataset(spark, data_dir)
    return deliveries.redelivered_files(
        shop.read("landing_files"), shop.read("landing_lines")
    )


def unconsumed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the customer batches not recorded as loaded in the ledger, in load order."""
    shop = ShopDataset(spark, data_dir)
    entries = shop.read("load_ledger").filter(
        F.col("target_name") == CUSTOMER_JOB.target
    )
    return deliveries.find_unconsumed_batches(shop.read("customer_batches"), entries)


def validate_job_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unknown job types, unknown steps and required fields missing from pending files."""
    shop = ShopDataset(spark, data_dir)
    return validate_jobs(jobs_from_table(shop.read("job_configs")), shop.lines())


def configured_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each job's configured data quality checks on each of its pending files."""
    shop = ShopDataset(spark, data_dir)
    return check_pending_files(jobs_from_table(shop.read("job_configs")), shop.lines())


def infer_json_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each landing file's fields, their JSON value types and the required target type."""
    return infer_fields(ShopDataset(spark, data_dir).lines()).withColumnRenamed(
        FILE, "file_path"
    )


def read_json_lines_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse customer and lead JSON lines, quarantine invalid ones and return all with a status."""
    shop = ShopDataset(spark, data_dir)
    lines = shop.lines().filter(
        any_of([F.col(FILE).startswith(path) for path in _CUSTOMER_FOLDERS])
    )
    field_mapping = {name: name.lower() for name in CUSTOMER_JOB.fields}
    parsed = (
        parse_records(lines, CUSTOMER_JOB.schema)
        .withColumn(LINE, F.when(F.col(PROBLEM).isNotNull(), F.col(LINE)))
        .withColumnsRenamed(
            {FILE: "file_path", PROBLEM: "reason", LINE: "line_text", **field_mapping}
        )
    )
    lineage_columns = ("line_id", "file_path")
    records = shop.workspace.table("records")
    quarantine = shop.workspace.quarantine("records")
    append_with_quarantine(
        parsed,
        F.col("reason").isNotNull(),
        good=Destination(records, [*lineage_columns, *field_mapping.values()]),
        bad=Destination(quarantine, [*lineage_columns, "reason", "line_text"]),
    )
    invalid = quarantine.read().select(
        *lineage_columns, F.col("reason").alias("line_status")
    )
    valid = records.read().withColumn("line_status", F.lit("ok"))
    return invalid.unionByName(valid, allowMissingColumns=True)


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report added columns, dropped columns and type changes between consecutive staged files."""
    shop = ShopDataset(spark, data_dir)
    return csv_types.detect_schema_drift(
        shop.read("staged_files"), shop.read("staged_lines")
    )


def preload_type_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged customer records and values that would fail the bulk load."""
    shop = ShopDataset(spark, data_dir)
    staged_files = shop.read("staged_files").filter(
        F.col("target_name") == CUSTOMER_JOB.target
    )
    cells = csv_types.split_cells(staged_files, shop.read("staged_lines"))
    invalid_cells = csv_types.find_invalid_cells(cells, WIDENED_TYPES)
    return invalid_cells.select(
        "line_id", "column_name", "file_name", "problem", "field_text"
    )


def append_staged_csv_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append staged customer files to a typed table by column name, tolerating header drift."""
    shop = ShopDataset(spark, data_dir)
    shop.restore_staging(CUSTOMER_JOB.target)
    staging = shop.workspace.staging(CUSTOMER_JOB.target)
    table = shop.workspace.table("records")
    append_by_name(
        table,
        shop.workspace.quarantine("records"),
        staging,
        staging.files(),
        WIDENED_TYPES,
    )
    schema = build_schema({"file_name": "string", **WIDENED_TYPES})
    table.add_columns(schema.fields)
    return table.read().select(*schema.names)


def write_staged_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pending batches as CSV for bulk loading and return each record's raw text."""
    shop = ShopDataset(spark, data_dir)
    staging = shop.workspace.staging(CUSTOMER_JOB.target)
    file_name = F.concat(F.lit(f"{CUSTOMER_JOB.target}_"), "created_by", F.lit(".csv"))
    staging.write(
        shop.read("customer_batches").drop(ROW_ID).withColumn(FILE, file_name)
    )
    return staging.read_verbatim(staging.files()).toDF("file_name", "record_text")
