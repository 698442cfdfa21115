"""Read and write the staged CSV files passed from the ingest step to the load step.

The format can be bulk loaded into a database losslessly. Each staged file is written as a folder
of part files, each with a header; single files from external writers can also be read. Spark's CSV
parser tolerates malformed quoting, so external records are validated against their raw text.
"""

from __future__ import annotations

import csv
import uuid
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from stageloom.columns import (
    FILE,
    LINE,
    POSITION,
    PROBLEM,
    column,
    data_columns,
    quote_identifiers,
)
from stageloom.functions.csv import quote_field, split_record, to_csv_field
from stageloom.sources.landing import list_delivered_files, scanned_split, with_position
from stageloom.sources.storage import Storage, is_ignored_by_spark, literal_path

RAGGED = "ragged"

# Empty marker file for folders written by this library, whose quoting is known to be valid.
_WELL_QUOTED_MARKER = "_WELL_QUOTED"

# Up to this many files are written without a shuffle; every task writes one part of each file.
_MAX_FILES_PER_TASK = 16

_DIALECT = {"header": True, "encoding": "UTF-8", "lineSep": "\n", "escape": '"'}

_WRITE_OPTIONS = {
    **_DIALECT,
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    # Override the comment character so that fields starting with # are not quoted.
    "comment": '"',
    # Cap the part size: multiline CSV is not splittable, so one task reads a whole part file.
    "maxRecordsPerFile": 1_000_000,
}

_READ_OPTIONS = {
    **_DIALECT,
    "multiLine": True,
    "charToEscapeQuoteEscaping": '"',
    "columnNameOfCorruptRecord": LINE,
}


@dataclass(frozen=True)
class StagedFile:
    name: str
    columns: tuple[str, ...]
    is_own: bool = False


def staged_file_name(target: str, source_stem: str) -> str:
    return f"{target}_{source_stem}.csv"


class StagingFolder:
    """Reads and writes the staged files for a single target."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._storage = Storage(spark)

    def files(self, skip: Collection[str] = ()) -> list[StagedFile]:
        """List the staged files in bytewise name order, with lowercase column names."""
        names = list_delivered_files(self._storage, self.path, skip)
        headers = ((name, self._header(name)) for name in names)
        return [
            StagedFile(
                name, tuple(next(csv.reader([header.lower()]))), self._is_own(name)
            )
            for name, header in headers
            if header
        ]

    def names(self) -> list[str]:
        return [entry.name for entry in self._storage.entries(self.path)]

    def is_readable(self, name: str) -> bool:
        return not is_ignored_by_spark(name) or self._storage.is_folder(
            f"{self.path}/{name}"
        )

    def _is_own(self, name: str) -> bool:
        path = f"{self.path}/{name}"
        return self._storage.is_folder(path) and self._storage.exists(
            f"{path}/{_WELL_QUOTED_MARKER}"
        )

    def _header(self, name: str) -> str | None:
        path = f"{self.path}/{name}"
        return self._storage.first_line(self._storage.first_part(path) or path)

    def write(self, df: DataFrame, names: Mapping[str, str] | None = None) -> list[str]:
        """Write one file per ``FILE`` value, named after the value or its entry in ``names``.

        Files are published only once complete. An existing file with the same name is moved to a
        hidden folder; other files are left untouched. Returns the names of the files written.
        """
        types = dict(df.dtypes)
        fields = (
            to_csv_field(column(n), types[n]).alias(n.upper()) for n in data_columns(df)
        )
        csv_df = df.select(FILE, *fields)
        if names is None or len(names) > _MAX_FILES_PER_TASK:
            # Rebalance to avoid many small part files while still splitting large files.
            csv_df = csv_df.hint("rebalance", FILE)
        with self._storage.draft_folder(self.path) as temp_dir:
            csv_df.write.partitionBy(FILE).options(**_WRITE_OPTIONS).csv(temp_dir)
            folders = self._storage.partition_folders(temp_dir)
            folders_by_name = {
                names[value] if names else value: folders[value]
                for value in sorted(folders)
            }
            for name, folder in folders_by_name.items():
                self._publish(f"{temp_dir}/{folder}", name)
        return list(folders_by_name)

    def _publish(self, folder: str, name: str) -> None:
        if "/" in name:
            raise ValueError(f"{name!r} is no file name")
        self._storage.create(f"{folder}/{_WELL_QUOTED_MARKER}")
        path = f"{self.path}/{name}"
        if self._storage.exists(path):
            self._storage.move(path, f"{self.path}/.replaced/{uuid.uuid4().hex}/{name}")
        self._storage.move(folder, path)

    def read(
        self, files: Sequence[StagedFile], *, positions: bool = False
    ) -> DataFrame:
        """Read the files as string columns, unioned by name, with each record's source ``FILE``.

        Empty or missing fields are null. Records with malformed quoting or the wrong field count
        have ``PROBLEM`` set to 'ragged' and their raw text in ``LINE``. Record boundaries are
        ambiguous after an unclosed quote, so the affected text becomes a single ragged record.
        If ``positions`` is set, a ``POSITION`` column orders the records within each file.
        """

        def get_scan_key(file: StagedFile) -> tuple[tuple[str, ...], bool]:
            return file.columns, file.is_own and not positions

        scans = [
            (self._scan if is_trusted else self._scan_strictly)(
                list(file_group), header
            )
            for (header, is_trusted), file_group in groupby(
                sorted(files, key=get_scan_key), key=get_scan_key
            )
        ]
        records_df = reduce(
            lambda a, b: a.unionByName(b, allowMissingColumns=True), scans
        )
        column_names = dict.fromkeys(name for file in files for name in file.columns)
        return records_df.selectExpr(
            FILE,
            *([POSITION] if positions else []),
            LINE,
            f"IF({LINE} IS NULL, NULL, '{RAGGED}') AS {PROBLEM}",
            *(
                f"nullif({name}, '') AS {name}"
                for name in quote_identifiers(column_names)
            ),
        )

    def read_verbatim(self, files: Sequence[StagedFile]) -> DataFrame:
        """Read the raw, unparsed text of each record into ``LINE``."""
        return self._scan_verbatim(files).select(FILE, LINE)

    def _scan_verbatim(self, files: Sequence[StagedFile]) -> DataFrame:
        # An extra column makes Spark treat well-formed records as corrupt and keep their raw text.
        max_columns = max((len(file.columns) for file in files), default=0)
        column_names = [f"_{i}" for i in range(max_columns + 1)]
        # A record with exactly one extra field matches that schema, so rebuild it from its fields.
        fields = F.expr(f"array({', '.join(column_names)})")
        fields = F.transform(
            fields, lambda field: quote_field(F.coalesce(field, F.lit("")))
        )
        line = F.coalesce(LINE, F.concat_ws(",", fields)).alias(LINE)
        return self._scan(files, column_names).select(FILE, scanned_split(), line)

    def _scan_strictly(
        self, files: Sequence[StagedFile], column_names: Sequence[str]
    ) -> DataFrame:
        # Wrap in explode so that downstream filters do not parse each record again.
        parsed_df = with_position(self._scan_verbatim(files)).withColumn(
            "__fields", F.explode(F.array(split_record(F.col(LINE))))
        )
        is_well_formed = f"size(__fields) <=> {len(column_names)}"
        indexed_columns = enumerate(quote_identifiers(column_names))
        return parsed_df.selectExpr(
            FILE,
            POSITION,
            f"IF({is_well_formed}, NULL, {LINE}) AS {LINE}",
            *(
                f"IF({is_well_formed}, __fields[{i}], NULL) AS {name}"
                for i, name in indexed_columns
            ),
        )

    def _scan(
        self, files: Sequence[StagedFile], column_names: Sequence[str]
    ) -> DataFrame:
        schema = StructType(
            [StructField(name, StringType()) for name in (*column_names, LINE)]
        )
        paths = [literal_path(f"{self.path}/{file.name}") for file in files]
        scan_df = self.spark.read.schema(schema).options(**_READ_OPTIONS).csv(paths)
        return scan_df.withColumn(FILE, self._storage.scanned_entry(self.path))
