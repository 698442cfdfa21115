"""Handle schema drift in staged files by widening target column types instead of rejecting files.

Only the key is declared. Each column gets the narrowest type that round-trips all its stored
values: bigint, boolean or text. A file with incompatible values widens the column to text,
including existing versions, so no value is ever altered. Versioning follows the guarded rules.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stageloom.columns import AUDIT_TYPES, FILE, LINE, POSITION, PROBLEM, ROW_ID, column
from stageloom.functions.csv import is_boolean, to_csv_field
from stageloom.operators.history.guarded import apply_versions, new_versions
from stageloom.operators.profiling import unpivot_columns
from stageloom.operators.staging import with_audit_columns
from stageloom.plans.job import build_schema
from stageloom.plans.load import readable_staged_files
from stageloom.plans.merge import (
    CLOSED,
    current_or_closed_partition,
    build_loaded_note,
    with_row_ids,
)
from stageloom.plans.workspace import LOADED, Outcome, Workspace
from stageloom.session import ScratchSpace
from stageloom.sources.small import collect_small
from stageloom.sources.table import Table

WIDENED = "widened"

_STAGE = "load"
_METADATA_TYPES = {ROW_ID: "bigint", **AUDIT_TYPES}


def load_with_type_widening(
    name: str,
    key: str,
    workspace: Workspace,
    run_time: datetime,
    max_files: int | None = None,
) -> list[Outcome]:
    """Load a target's pending staged files in name order, up to ``max_files`` if given.

    Records with the wrong field count or a null key are skipped and counted. Within a file, the
    last record per key is kept. ``created_by`` is set to the file name; audit columns and row ids
    in the files are ignored. A column is added on its first non-null value. Type changes, new
    versions and load markers are committed atomically, and each widened column is reported with
    the file that caused it.
    """
    target = workspace.target(name)
    staging = workspace.staging(name)
    key = key.lower()
    files, outcomes = readable_staged_files(name, target, staging)
    if not (files := files[:max_files]):
        return workspace.report(outcomes, run_time)

    target.add_columns(build_schema(_METADATA_TYPES).fields)
    raw_df = staging.read(files, positions=True).drop(LINE, *_METADATA_TYPES)
    if key not in raw_df.columns:
        raw_df = raw_df.withColumn(key, F.lit(None).cast("string"))
    with ScratchSpace() as scratch:
        records = scratch.materialize(raw_df)
        counts = records.groupBy(FILE).agg(
            F.count("*"), F.count(PROBLEM), F.count(column(key))
        )
        counts_by_file = {
            file: file_counts for file, *file_counts in collect_small(counts)
        }
        batches = with_audit_columns(
            records.drop(PROBLEM), F.col(FILE), F.lit(run_time)
        )
        type_changes = _merge(
            target, batches, key, [file.name for file in files], scratch
        )

    for file in files:
        n_records, n_malformed, n_with_key = counts_by_file.get(file.name, (0, 0, 0))
        skip_message = f"skipped {n_malformed} ragged records, {n_records - n_malformed - n_with_key} without key"
        reason = skip_message if n_with_key < n_records else None
        outcomes.append(
            Outcome(name, _STAGE, file.name, LOADED, reason, n_records, n_with_key)
        )
    outcomes += [
        Outcome(name, "schema", file, WIDENED, change) for file, change in type_changes
    ]
    return workspace.report(outcomes, run_time)


def _merge(
    target: Table,
    batches: DataFrame,
    key: str,
    file_names: list[str],
    scratch: ScratchSpace,
) -> list[tuple[str, str]]:
    """Merge string-typed records and return each type change with the file that caused it."""
    stored_types = {
        name: dtype
        for name, dtype in target.types.items()
        if name not in _METADATA_TYPES
    }

    def cast_to_text(df: DataFrame) -> DataFrame:
        df = df.withColumns(
            {
                name: to_csv_field(column(name), stored_types[name])
                for name in stored_types
            }
        )
        return df.unionByName(
            batches.drop(FILE, POSITION).limit(0), allowMissingColumns=True
        )

    history = cast_to_text(target.read())
    versions = new_versions(history, batches, key, position=POSITION)
    versions, notes = with_row_ids(
        target, versions, scratch, build_loaded_note(target, file_names)
    )

    value_columns = {
        name: column(name) for name in history.columns if name not in _METADATA_TYPES
    }
    cells = unpivot_columns(versions, ["created_by"], value_columns).dropna(
        subset="value"
    )
    inferred_types = cells.select(
        "created_by", "column_name", _narrowest_type(F.col("value"))
    ).distinct()
    types, type_changes = dict(stored_types), []
    # "string" sorts last among the type names, so the reverse sort puts a file's widest type first.
    for file, name, dtype in sorted(
        sorted(collect_small(inferred_types), reverse=True), key=lambda r: r[0]
    ):
        if types.setdefault(name, dtype) not in (dtype, "string"):
            type_changes.append((file, f"{name} from {types[name]} to text"))
            types[name] = "string"

    if all(types[name] == stored_types[name] for name in stored_types):
        mutable_versions = cast_to_text(target.read(set(target.partitions) - {CLOSED}))
        merged = _cast_columns(apply_versions(mutable_versions, versions, key), types)
        target.replace(merged, current_or_closed_partition(), notes, keep=[CLOSED])
    else:
        target.retype(
            _cast_columns(apply_versions(history, versions, key), types),
            current_or_closed_partition(),
            notes,
        )
    return type_changes


def _narrowest_type(text: Column) -> Column:
    is_bigint = (
        text.rlike(r"\A(?:0|-?[1-9][0-9]{0,18})\z")
        & text.try_cast("bigint").isNotNull()
    )
    return (
        F.when(is_bigint, "bigint")
        .when(is_boolean(text), "boolean")
        .otherwise("string")
    )


def _cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    return df.select(
        *_METADATA_TYPES,
        *(column(n).cast(dtype).alias(n) for n, dtype in types.items()),
    )


def unpivot_history_as_text(target: Table, key: str) -> DataFrame:
    """Return one row per non-null history value, with its original text, version and type."""
    types = {
        name: dtype
        for name, dtype in target.types.items()
        if name not in _METADATA_TYPES
    }
    cells = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit("text" if dtype == "string" else dtype).alias("sql_type"),
            to_csv_field(column(name), dtype).alias("cell_text"),
        )
        for name, dtype in types.items()
    )
    version_columns = to_csv_field(column(key), types[key]).alias("key_text"), F.col(
        "created_by"
    )
    unpivoted = target.read().select(
        *version_columns, F.inline(F.array(*cells)), "is_current"
    )
    return unpivoted.dropna(subset="cell_text")
