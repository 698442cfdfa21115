"""Expose tables to SQL users as views in the Spark catalog."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Collection

from stageloom.columns import quoted, sql_string_literal
from stageloom.sources.storage import literal_path
from stageloom.sources.table import PATCH, Table


def register_view(table: Table, namespace: str, name: str, location: str) -> None:
    """Register a view over the table's current snapshot, creating the namespace if needed.

    Replacing a view is atomic, so SQL users never see a partial load.
    """
    query = _build_select_sql(table, set(table.partitions) - {PATCH})
    if table.patch_key:
        join_key = quoted(table.patch_key)
        patch_query = _build_select_sql(table, [PATCH])
        query = f"""
            SELECT * FROM ({query}) stored LEFT ANTI JOIN ({patch_query}) patch
            ON stored.{join_key} = patch.{join_key} UNION ALL {patch_query}"""
    spark = table.spark
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {quoted(namespace)} LOCATION {sql_string_literal(location)}"
    )
    spark.sql(f"CREATE OR REPLACE VIEW {quoted(namespace)}.{quoted(name)} AS {query}")


def _build_select_sql(table: Table, partitions: Collection[str]) -> str:
    """Build a query over the given partitions, combining scans that share a projection and root."""
    null_exprs = {
        name: f"CAST(NULL AS {sql_type})" for name, sql_type in table.types.items()
    }

    def build_projection(overrides: dict[str, str]) -> str:
        return ", ".join(
            f"{overrides.get(name, quoted(name))} AS {quoted(name)}"
            for name in null_exprs
        )

    scans: dict[tuple[str, str], list[str]] = defaultdict(list)
    for partition in sorted(partitions):
        for folder in table.folders([partition]):
            missing_columns = {
                name: null_exprs[name] for name in table.lacking_in(folder)
            }
            projection = build_projection(
                {**missing_columns, **table.constants.get(partition, {})}
            )
            if subpath_match := re.fullmatch(
                rf"{re.escape(table.path)}/([\w=/-]+)", folder
            ):
                scans[projection, table.path].append(subpath_match[1])
            else:
                scans[projection, folder] = []
    selects = [
        f"SELECT {projection} FROM parquet.{quoted(_build_glob(parent, names))}"
        for (projection, parent), names in scans.items()
    ]
    return (
        " UNION ALL ".join(selects)
        or f"SELECT {build_projection(null_exprs)} WHERE false"
    )


def _build_glob(parent: str, names: list[str]) -> str:
    return literal_path(parent) + ("/{" + ",".join(names) + "}" if names else "")
