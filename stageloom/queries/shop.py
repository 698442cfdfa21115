"""Table schemas, feeds and job definitions of the shop dataset, shared by the queries."""

from __future__ import annotations

import posixpath
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stageloom.columns import AUDIT_TYPES, FILE, LINE, ROW_ID
from stageloom.operators.checks import CHECK_DUPLICATE, CHECK_NULL, Check
from stageloom.operators.skew import repartition_across_cores
from stageloom.operators.staging import to_target_types
from stageloom.operators.transformations import (
    DROP_COLUMN,
    EXTRACT_DOMAIN,
    REMOVE_DUPLICATES,
    Step,
    apply_steps,
)
from stageloom.plans.job import GUARDED, Job, build_schema
from stageloom.plans.workspace import Workspace
from stageloom.session import configure, new_folder_path
from stageloom.sources.replay import LandingReplay, restore_staged_files
from stageloom.sources.table import REMARK, Table

KEY = "c_customer_id"
GUEST_ID = "C000000000000"

# Load timestamp that jobs write to their rows, fixed so that results are reproducible.
RUN_TIME = datetime(2025, 1, 1, tzinfo=UTC)

EXPORTED_TYPES = {
    KEY: "string",
    "c_customer_sk": "bigint",
    "c_current_addr_sk": "bigint",
    "c_salutation": "string",
    "c_first_name": "string",
    "c_last_name": "string",
    "c_preferred_cust_flag": "string",
    "c_birth_year": "bigint",
    "c_birth_country": "string",
    "c_email_address": "string",
    "c_mktsegment": "string",
    "c_acctbal": "double",
    "c_opt_in": "boolean",
    "c_comment": "string",
}
PERSONAL_COLUMNS = ("c_first_name", "c_last_name", "c_email_address")

CUSTOMER_TYPES = {
    **{
        name: dtype
        for name, dtype in EXPORTED_TYPES.items()
        if name not in PERSONAL_COLUMNS
    },
    "c_acctbal": "bigint",
    "c_email_domain": "string",
}
CUSTOMER_COLUMNS = tuple(CUSTOMER_TYPES)
HISTORY_COLUMNS = (*CUSTOMER_COLUMNS, *AUDIT_TYPES)

# Schema evolution: later files add a column that the stored history does not have yet.
WIDENED_TYPES = {**CUSTOMER_TYPES, "c_loyalty_tier": "string", **AUDIT_TYPES}

_CUSTOMER_VERSIONS = {ROW_ID: "bigint", **CUSTOMER_TYPES, **AUDIT_TYPES}

TABLE_TYPES = {
    "customer_exports": {
        ROW_ID: "bigint",
        "file_stem": "string",
        "received_at": "timestamp",
        **EXPORTED_TYPES,
    },
    "customer_history": _CUSTOMER_VERSIONS,
    "customer_batches": _CUSTOMER_VERSIONS,
    "address_history": {
        ROW_ID: "bigint",
        "ca_address_sk": "bigint",
        "ca_city": "string",
        "ca_zip": "string",
        "ca_country": "string",
        "ca_gmt_offset": "bigint",
        **AUDIT_TYPES,
    },
    "web_orders": {
        "order_id": "bigint",
        KEY: "string",
        "ordered_at": "timestamp",
        "received_at": "timestamp",
        "net_paid": "decimal(12,2)",
    },
    "landing_files": {"file_path": "string", "modified_at": "timestamp"},
    "landing_lines": {
        "line_id": "bigint",
        "file_path": "string",
        "line_text": "string",
    },
    "staged_files": {
        "file_name": "string",
        "target_name": "string",
        "header_text": "string",
    },
    "staged_lines": {
        "line_id": "bigint",
        "file_name": "string",
        "record_text": "string",
    },
    "load_ledger": {
        "target_name": "string",
        "created_by": "string",
        "load_status": "string",
        "logged_at": "timestamp",
    },
    "job_configs": {
        "job_name": "string",
        "job_type": "string",
        "source_prefix": "string",
        "source_type": "string",
        "key_column": "string",
        "target_name": "string",
        "transformation": (
            "array<struct<kind:string,input_column:string,output_column:string,"
            "drop_columns:array<string>>>"
        ),
        "data_quality": "array<struct<kind:string,input_column:string>>",
    },
}

# Maps each target populated by previous loads to the dataset table that holds its rows.
EXISTING_TARGETS = {"customer": "customer_history", "address": "address_history"}

ANONYMIZE = (
    Step(EXTRACT_DOMAIN, "c_email_address", "c_email_domain"),
    Step(DROP_COLUMN, drop_columns=PERSONAL_COLUMNS),
)

CUSTOMER_JOB = Job(
    name="customer_feed",
    source="/landing/customer/",
    key_column="C_CUSTOMER_ID",
    target="customer",
    fields={name.upper(): dtype for name, dtype in EXPORTED_TYPES.items()}
    | {"C_LOYALTY_TIER": "string"},
    transformations=(
        Step(EXTRACT_DOMAIN, "C_EMAIL_ADDRESS", "C_EMAIL_DOMAIN"),
        Step(
            DROP_COLUMN, drop_columns=("C_FIRST_NAME", "C_LAST_NAME", "C_EMAIL_ADDRESS")
        ),
        Step(REMOVE_DUPLICATES),
    ),
    checks=(Check(CHECK_NULL, "C_CUSTOMER_ID"), Check(CHECK_DUPLICATE)),
)

GUARDED_CUSTOMER_JOB = replace(
    CUSTOMER_JOB, mode=GUARDED, max_lengths={"C_COMMENT": 1000}
)

ADDRESS_JOB = Job(
    name="address_feed",
    source="/landing/address/",
    key_column="CA_ADDRESS_SK",
    target="address",
    fields={
        "CA_ADDRESS_SK": "bigint",
        "CA_CITY": "string",
        "CA_ZIP": "string",
        "CA_COUNTRY": "string",
        "CA_GMT_OFFSET": "double",
        "CA_STREET": "string",
        "CA_SUITE": "string",
    },
    transformations=(
        Step(DROP_COLUMN, drop_columns=("CA_STREET",)),
        Step(REMOVE_DUPLICATES),
    ),
    checks=(Check(CHECK_NULL, "CA_ADDRESS_SK"), Check(CHECK_DUPLICATE)),
)

PRODUCT_JOB = Job(
    name="product_feed",
    source="/landing/catalog/product_",
    key_column="I_ITEM_ID",
    target="product",
    fields={
        "I_ITEM_ID": "string",
        "I_PRODUCT_NAME": "string",
        "I_CURRENT_PRICE": "double",
        "I_BRAND_ID": "bigint",
        "I_ACTIVE": "boolean",
        "I_TAGS": "array<string>",
        "I_SIZE": "struct<HEIGHT:bigint,UNIT:string,WIDTH:bigint>",
        "I_CONTACT_NAME": "string",
        "I_CONTACT_EMAIL": "string",
        "I_FORMULATION": "bigint",
    },
    transformations=(
        Step(REMOVE_DUPLICATES),
        Step(EXTRACT_DOMAIN, "I_CONTACT_EMAIL", "I_CONTACT_EMAIL"),
        Step(DROP_COLUMN, drop_columns=("I_CONTACT_NAME",)),
    ),
    checks=(Check(CHECK_NULL, "I_ITEM_ID"), Check(CHECK_DUPLICATE)),
)


class ShopDataset:
    """Access to the shop tables in a data directory, with a fresh workspace for query output."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = configure(spark)
        self._data_dir = data_dir
        root = new_folder_path(spark, "workspace")
        namespace = posixpath.basename(root).replace("workspace-", "staging_")
        self.workspace = Workspace(spark, root, f"{root}/inbox", namespace)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(build_schema(TABLE_TYPES[name])).parquet(
            self._path(name)
        )

    def stored(self, name: str, table: Table | None = None) -> Table:
        """Initialize a workspace table from a dataset table without copying its data."""
        table = table or self.workspace.table(name)
        return table.adopt(self._path(name), build_schema(TABLE_TYPES[name]))

    def target(self, name: str = "customer") -> Table:
        """Return a workspace target table initialized with the data from previous loads."""
        return self.stored(EXISTING_TARGETS[name], self.workspace.target(name))

    def write(self, name: str, df: DataFrame, by: str | None = None) -> DataFrame:
        """Overwrite a table with ``df``, optionally partitioned on ``by``, and read it back."""
        return self.workspace.table(name).replace(df, F.col(by) if by else None).read()

    def rewrite_target(self, df: DataFrame, remark_column: str) -> DataFrame:
        """Overwrite the customer history with ``df`` and read it back with ``remark_column``.

        That column is for reporting only. It is excluded from the history, where it would be
        treated as an attribute.
        """
        target = self.target().replace(df.withColumnRenamed(remark_column, REMARK))
        return target.read_remarks(remark_column, df.schema[remark_column].dataType)

    def staged_exports(self) -> DataFrame:
        """Return the exports with PII removed, cast to the target types, with ``created_by``."""
        exports = self.read("customer_exports").withColumnRenamed("file_stem", FILE)
        staged = to_target_types(apply_steps(exports, ANONYMIZE, [FILE]))
        return staged.withColumnRenamed(FILE, "created_by")

    def lines(self) -> DataFrame:
        """Return landing lines as ``line_id``, ``FILE`` and ``LINE``, repartitioned for parsing."""
        lines = repartition_across_cores(self.read("landing_lines"), "line_id")
        return lines.withColumnsRenamed({"file_path": FILE, "line_text": LINE})

    def hold_landing(self, job: Job | None = None) -> LandingReplay:
        """Prepare a replay of landing files into the workspace inbox, optionally for one job."""
        lines = self.read("landing_lines")
        landing_root = self.workspace.landing_root
        if job is None:
            return LandingReplay(lines, landing_root)
        job_lines = lines.filter(F.col("file_path").startswith(job.source))
        return LandingReplay(job_lines, landing_root, keep_order=job.needs_line_order)

    def land(self, job: Job | None = None) -> None:
        replay = self.hold_landing(job)
        replay.deliver(replay.paths)

    def restore_staging(
        self, target: str | None = None, keep_order: bool = False
    ) -> None:
        """Restore the staged files to the workspace, optionally for a single target."""
        staged_files = self.read("staged_files")
        if target:
            staged_files = staged_files.filter(F.col("target_name") == target)
        records = self.read("staged_lines")
        restore_staged_files(
            staged_files, records, self.workspace.staging_root, keep_order
        )

    def _path(self, name: str) -> str:
        return f"{self._data_dir}/{name}.parquet"
