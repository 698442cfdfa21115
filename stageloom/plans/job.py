"""Job configuration and validation."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql.types import AtomicType, StructType

from stageloom.columns import AUDIT_TYPES, ROW_ID, quoted
from stageloom.operators.checks import CHECK_DUPLICATE, Check
from stageloom.operators.staging import target_type
from stageloom.operators.transformations import ENCRYPT, Step, trace_columns

RAW_TO_STAGING = "raw_to_staging"
JSON_LINES = "jsonlines"

CLASSIC, GUARDED = "classic", "guarded"
REPORT, REFUSE = "report", "refuse"
BYTEWISE, NATURAL = "bytewise", "natural"


@dataclass(frozen=True)
class Job:
    """Configuration for loading one feed from its landing files into an SCD Type 2 target.

    Attributes:
        source: The path prefix of the feed's files.
        fields: The type of each JSON field, in Spark DDL. If omitted, fields are discovered from
            the files and the types of new target columns are inferred.
        mode: 'classic' stages CSV, rejects invalid files entirely and uses the classic merge rules.
            'guarded' quarantines invalid lines and loads the rest using the guarded merge rules.
        max_lengths: In guarded mode, the maximum length per field. Longer values are quarantined.
        on_failed_check: In classic mode, whether a failed check is only reported or also rejects
            the file. In guarded mode, each check specifies whether to quarantine failing records.
        version_order: In guarded mode, 'natural' sorts files by stem in natural sort order, so
            ``_10`` follows ``_9``. Files with the same stem then form one batch.
        keep_fractions: In guarded mode, store fractional numbers instead of rounding them.
        ignored_settings: Settings in the job's config file that have no effect. Reported each run.
    """

    name: str
    source: str
    key_column: str | None
    target: str
    transformations: tuple[Step, ...] = ()
    checks: tuple[Check, ...] = ()
    fields: Mapping[str, str] = field(default_factory=dict)
    mode: str = CLASSIC
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    on_failed_check: str = REPORT
    job_type: str = RAW_TO_STAGING
    source_type: str | None = JSON_LINES
    version_order: str = BYTEWISE
    keep_fractions: bool = False
    ignored_settings: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if error := self._fault():
            raise ValueError(f"{self.name}: {error}")

    def _fault(self) -> str | None:
        choices = {
            "mode": (CLASSIC, GUARDED),
            "on_failed_check": (REPORT, REFUSE),
            "version_order": (BYTEWISE, NATURAL),
            "keep_fractions": (False, True),
        }
        for name, values in choices.items():
            if getattr(self, name) not in values:
                return f"unknown {name} {getattr(self, name)!r}"
        if ROW_ID in map(
            str.lower, trace_columns(self.fields, self.transformations)[0]
        ):
            return f"the name {ROW_ID} is reserved for the ids of versions"
        return self._guarded_fault() if self.mode == GUARDED else self._classic_fault()

    def _guarded_fault(self) -> str | None:
        if not (self.fields and self.key):
            return "guarded mode needs declared fields and a key"
        if self.on_failed_check == REFUSE:
            return "guarded mode quarantines lines and refuses no file"
        for entry in (*self.transformations, *self.checks):
            if not entry.is_known:
                return f"the kind {entry.kind!r} is unknown or lacks its options"
        output_columns, _ = trace_columns(self.fields, self.transformations)
        for check in self.checks:
            if check.quarantine and check.kind == CHECK_DUPLICATE:
                return "only a check of a column can quarantine"
            if missing := set(check.needs) - set(output_columns):
                return f"{check.kind} names {missing.pop()}, which the records will not have"
        return None

    def _classic_fault(self) -> str | None:
        guarded_only = {
            "natural version order": self.version_order == NATURAL,
            "keeping fractions": self.keep_fractions,
            "encrypting": self.cipher_columns,
            "a quarantine": any(check.quarantine for check in self.checks),
        }
        return next(
            (
                f"{feature} needs guarded mode"
                for feature, enabled in guarded_only.items()
                if enabled
            ),
            None,
        )

    @property
    def is_supported(self) -> bool:
        return (self.job_type, self.source_type) == (RAW_TO_STAGING, JSON_LINES)

    @property
    def key(self) -> str | None:
        """The key column's name in the target. Without a key, files can be staged but not loaded."""
        return self.key_column and self.key_column.lower()

    @property
    def schema(self) -> StructType:
        return build_schema(self.fields)

    @property
    def needs_line_order(self) -> bool:
        """Whether the last record per key is kept, or equal values can be serialized differently."""
        is_flat = self.fields and all(
            isinstance(f.dataType, AtomicType) for f in self.schema
        )
        return self.mode == GUARDED or not is_flat

    @property
    def cipher_columns(self) -> list[str]:
        """The encrypted columns. Encryption is non-deterministic, so they are never compared."""
        output_columns, _ = trace_columns(self.fields, self.transformations)
        encrypted = (step.adds for step in self.transformations if step.kind == ENCRYPT)
        return [name for names in encrypted for name in names if name in output_columns]

    @property
    def staged_types(self) -> dict[str, str]:
        """The target types of the staged columns, where the configuration determines them."""
        types = {
            f.name: target_type(f.dataType, self.keep_fractions) for f in self.schema
        }
        types |= {name: "string" for step in self.transformations for name in step.adds}
        types |= dict.fromkeys(self.cipher_columns, "binary")
        output_columns, _ = trace_columns(self.fields, self.transformations)
        return {name.lower(): types[name] for name in output_columns} | AUDIT_TYPES

    def spelt_for(self, fields: Iterable[str]) -> Job:
        """Return a copy with the column names in its steps and checks resolved against ``fields``.

        Fields that differ only in case are read into one column, named after the first. Steps that
        use another casing must resolve to that column too, or a drop would leak its values.
        """
        canonical_names: dict[str, str] = {}
        renames = {
            name: canonical_names.setdefault(name.lower(), name) for name in fields
        }
        checks = (
            replace(
                check, input_column=renames.get(check.input_column, check.input_column)
            )
            for check in self.checks
        )
        steps = (step.renamed(renames) for step in self.transformations)
        return replace(self, transformations=tuple(steps), checks=tuple(checks))


def build_schema(types: Mapping[str, str]) -> StructType:
    columns = ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in types.items()
    )
    return StructType.fromDDL(columns) if types else StructType()
