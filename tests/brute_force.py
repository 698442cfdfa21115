"""Row-by-row reference implementations, in plain Python, of jobs that SQL cannot express.

They share no logic with the library. Each function in ``EXPECTED`` takes the table directory
and returns the expected rows for the query of the same name.
"""

from __future__ import annotations

import json
import re
from collections import Counter, defaultdict
from datetime import UTC, datetime
from hashlib import sha256

from stageloom.queries.shop import (
    ADDRESS_JOB,
    CUSTOMER_COLUMNS,
    CUSTOMER_JOB,
    GUEST_ID,
    HISTORY_COLUMNS,
    KEY,
    PRODUCT_JOB,
    RUN_TIME,
    TABLE_TYPES,
    WIDENED_TYPES,
)
from tests.helpers import read_table

AUDIT_COLUMNS = ("is_current", "etl_datetime", "created_by", "deactivated_date")
SQL_TYPE_NAMES = {"string": "varchar(1000)", "timestamp": "timestamptz"}

EXPECTED = {}


def expected(function):
    EXPECTED[function.__name__] = function
    return function


def classic_load(
    history: list[dict], batch: list[dict], key: str, load_time: datetime
) -> list[dict]:
    existing_keys = {version[key] for version in history} - {None}
    history = history + [dict(row) for row in batch if row[key] not in existing_keys]

    open_versions = defaultdict(list)
    for version in history:
        if version[key] is not None and version["deactivated_date"] is None:
            open_versions[version[key]].append(version)
    for row in batch:
        for version in open_versions.get(row[key], ()):
            pairs = [
                (row[name], version.get(name))
                for name in row
                if name not in AUDIT_COLUMNS
            ]
            has_changed = any(None not in pair and pair[0] != pair[1] for pair in pairs)
            if has_changed and version["created_by"] <= row["created_by"]:
                history.append(dict(row))

    seen, superseded = set(), set()
    for version in sorted(
        history, key=lambda version: version["created_by"], reverse=True
    ):
        if (version[key], version["is_current"]) in seen and version[key] is not None:
            superseded.add((version[key], version["created_by"]))
        seen.add((version[key], version["is_current"]))
    expiry_values = {"is_current": "N", "deactivated_date": load_time}
    return [
        v | expiry_values if (v[key], v["created_by"]) in superseded else v
        for v in history
    ]


def guarded_load(history: list[dict], batch: list[dict], key: str) -> list[dict]:
    """Merge the last row per key in ``batch`` into ``history``, which must be sorted by ``row_id``."""
    history = [dict(version) for version in history]
    versions = defaultdict(list)
    for version in history:
        versions[version[key]].append(version)
    for row in {row[key]: row for row in batch if row[key] is not None}.values():
        if key_versions := versions[row[key]]:
            latest = max(
                reversed(key_versions), key=lambda version: version["created_by"]
            )
            unchanged = all(
                row[name] == latest.get(name)
                for name in row
                if name not in AUDIT_COLUMNS
            )
            if row["created_by"] <= latest["created_by"] or (
                unchanged and latest["is_current"] == "Y"
            ):
                continue
        for version in key_versions:
            if version["is_current"] == "Y":
                version |= {"is_current": "N", "deactivated_date": row["etl_datetime"]}
        history.append(dict(row))
    return history


def read_stored_history(folder: str) -> list[dict]:
    versions = sorted(
        read_table(folder, "customer_history"), key=lambda row: row["row_id"]
    )
    return [{name: version.get(name) for name in WIDENED_TYPES} for version in versions]


def decode(line: str) -> dict | None:
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(line, parse_constant=reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def matches_type(value, data_type: str) -> bool:
    if value is None:
        return True
    if data_type.startswith("array"):
        return isinstance(value, list) and all(
            matches_type(element, data_type[6:-1]) for element in value
        )
    if data_type.startswith("struct"):
        fields = re.findall(r"(\w+):(\w+)", data_type)
        return isinstance(value, dict) and all(
            matches_type(value.get(n), dtype) for n, dtype in fields
        )
    python_types = {
        "string": [str],
        "boolean": [bool],
        "bigint": [int],
        "double": [int, float],
    }[data_type]
    return type(value) in python_types and (
        int not in python_types or -(2**63) <= value < 2**63
    )


def classify_line(line: str, fields: dict[str, str]) -> str:
    record = decode(line)
    if record is None:
        return "malformed"
    return (
        "ok"
        if all(matches_type(record.get(name), dtype) for name, dtype in fields.items())
        else "mistyped"
    )


def read_landed_files(folder: str) -> dict[str, dict[int, str]]:
    """Return each file's non-blank lines keyed by ``line_id``, sorted by path and ``line_id``."""
    files = defaultdict(dict)
    for row in sorted(
        read_table(folder, "landing_lines"),
        key=lambda r: (r["file_path"], r["line_id"]),
    ):
        if row["line_text"].strip(" "):
            files[row["file_path"]][row["line_id"]] = row["line_text"]
    return files


def is_pending(path: str, prefix: str) -> bool:
    is_hidden = path.split("/")[-1].startswith(".")
    is_direct_child = path.startswith(prefix) and "/" not in path[len(prefix) :]
    return is_direct_child and not is_hidden and "processed_by_staging" not in path


def read_pending_files(folder: str, prefix: str) -> dict[str, dict[int, str]]:
    return {
        path: lines
        for path, lines in read_landed_files(folder).items()
        if is_pending(path, prefix)
    }


def stem(path: str) -> str:
    return path.split("/")[-1].rsplit(".", 1)[0]


def domain(email) -> str | None:
    return email.split("@")[1] if isinstance(email, str) and "@" in email else None


def identity(value):
    """Return a hashable deduplication key for a JSON value: 1 equals 1.0, but not true."""
    if isinstance(value, dict):
        return frozenset((name, identity(member)) for name, member in value.items())
    if isinstance(value, list):
        return tuple(map(identity, value))
    return (isinstance(value, bool), value)


def distinct(records: dict[int, dict]) -> dict[int, dict]:
    first_line_ids = {}
    for line_id, record in records.items():
        first_line_ids.setdefault(
            identity({k: v for k, v in record.items() if v is not None}), line_id
        )
    return {line_id: records[line_id] for line_id in first_line_ids.values()}


def to_staged_value(value):
    if isinstance(value, (list, dict)):
        return json.dumps(value, ensure_ascii=False, separators=(",", ":"))
    return round(value) if isinstance(value, float) else None if value == "" else value


def to_staged_row(record: dict, path: str) -> dict:
    row = {name.lower(): to_staged_value(value) for name, value in record.items()}
    return row | dict(zip(AUDIT_COLUMNS, ("Y", RUN_TIME, stem(path), None)))


def parse_valid_records(
    lines: dict[int, str], fields: dict[str, str]
) -> dict[int, dict]:
    valid_records = {
        line_id: decode(line)
        for line_id, line in lines.items()
        if classify_line(line, fields) == "ok"
    }
    return {
        line_id: {name: record.get(name) for name in fields}
        for line_id, record in valid_records.items()
    }


def anonymize_customers(lines: dict[int, str]) -> dict[int, dict]:
    records = parse_valid_records(lines, CUSTOMER_JOB.fields)
    for record in records.values():
        record["C_EMAIL_DOMAIN"] = domain(record.pop("C_EMAIL_ADDRESS"))
        del record["C_FIRST_NAME"], record["C_LAST_NAME"]
    return records


def stage_customer_files(folder: str) -> dict[str, list[dict]]:
    return {
        path: [to_staged_row(record, path) for record in distinct(records).values()]
        for path, lines in read_pending_files(folder, CUSTOMER_JOB.source).items()
        if len(records := anonymize_customers(lines)) == len(lines)
    }


def load_all(history: list[dict], batches, key: str) -> list[dict]:
    for batch in batches:
        if all(
            len(value) <= 1000
            for row in batch
            for value in row.values()
            if isinstance(value, str)
        ):
            history = classic_load(history, batch, key, RUN_TIME)
    return history


@expected
def ingest_customer_files(folder):
    return [row for rows in stage_customer_files(folder).values() for row in rows]


@expected
def customer_staging_job(folder):
    return load_all(
        read_stored_history(folder), stage_customer_files(folder).values(), KEY
    )


@expected
def customer_staging_job_guarded(folder):
    history = read_stored_history(folder)
    for path, lines in read_pending_files(folder, CUSTOMER_JOB.source).items():
        rows = [
            to_staged_row(record, path)
            for record in anonymize_customers(lines).values()
        ]
        history = guarded_load(
            history, [r for r in rows if len(r["c_comment"] or "") <= 1000], KEY
        )
    return history


EXPECTED["stream_landing_to_history"] = customer_staging_job_guarded


@expected
def address_staging_job(folder):
    batches = []
    for path, lines in read_pending_files(folder, ADDRESS_JOB.source).items():
        if len(records := parse_valid_records(lines, ADDRESS_JOB.fields)) == len(lines):
            for record in records.values():
                del record["CA_STREET"]
            batches.append(
                [to_staged_row(record, path) for record in distinct(records).values()]
            )
    history = [
        version | {"ca_suite": None}
        for version in read_table(folder, "address_history")
    ]
    for version in history:
        del version["row_id"]
    return load_all(history, batches, "ca_address_sk")


@expected
def compare_load_rules(folder):
    def get_current_versions(history: list[dict]) -> dict[str, dict]:
        sorted_history = sorted(history, key=lambda version: version["created_by"])
        return {
            v[KEY]: v
            for v in sorted_history
            if v["is_current"] == "Y" and v[KEY] is not None
        }

    batches = defaultdict(list)
    for row in sorted(
        read_table(folder, "customer_batches"), key=lambda row: row.pop("row_id")
    ):
        batches[row["created_by"]].append(row)
    classic = guarded = read_stored_history(folder)
    for _, batch in sorted(batches.items()):
        classic = classic_load(
            classic, batch, KEY, max(row["etl_datetime"] for row in batch)
        )
        guarded = guarded_load(guarded, batch, KEY)

    classic_rows = get_current_versions(classic)
    guarded_rows = get_current_versions(guarded)
    diffs = [
        (key, "only_classic", None) for key in classic_rows.keys() - guarded_rows.keys()
    ]
    diffs += [
        (key, "only_guarded", None) for key in guarded_rows.keys() - classic_rows.keys()
    ]
    for key in classic_rows.keys() & guarded_rows.keys():
        if names := sorted(
            name
            for name in CUSTOMER_COLUMNS
            if classic_rows[key][name] != guarded_rows[key][name]
        ):
            diffs.append((key, "differs", ",".join(names)))
    return [dict(zip((KEY, "outcome", "differing_columns"), row)) for row in diffs]


@expected
def first_load_new_target(folder):
    batches = []
    for path, lines in read_pending_files(folder, PRODUCT_JOB.source).items():
        if len(records := parse_valid_records(lines, PRODUCT_JOB.fields)) == len(lines):
            unique_records = distinct(records).values()
            for record in unique_records:
                record["I_CONTACT_EMAIL"] = domain(record["I_CONTACT_EMAIL"])
                del record["I_CONTACT_NAME"]
            batches.append([to_staged_row(record, path) for record in unique_records])
    return load_all([], batches, "i_item_id")


@expected
def stream_ingest_lines(folder):
    return [
        {
            name: value
            for name, value in to_staged_row(record, path).items()
            if name not in AUDIT_COLUMNS
        }
        | {"file_path": path, "created_by": stem(path)}
        for path, lines in read_pending_files(folder, CUSTOMER_JOB.source).items()
        for record in distinct(anonymize_customers(lines)).values()
    ]


@expected
def ingest_only_new_files(folder):
    lines = read_landed_files(folder)
    staged = stage_customer_files(folder)
    pending_files = [
        f
        for f in read_table(folder, "landing_files")
        if is_pending(f["file_path"], CUSTOMER_JOB.source)
    ]
    run_times = (
        datetime(2024, 11, 4, tzinfo=UTC),
        datetime(2024, 12, 2, tzinfo=UTC),
        RUN_TIME,
    )
    rows = []
    for run_no, run_time in enumerate(run_times, 1):
        for file in [file for file in pending_files if file["modified_at"] <= run_time]:
            path = file["file_path"]
            counts = {
                "n_lines": len(lines[path]),
                "n_staged": len(staged.get(path, ())),
            }
            rows.append(
                {
                    "run_no": run_no,
                    "file_path": path,
                    "outcome": "staged" if path in staged else "refused",
                }
                | counts
            )
            if path in staged:
                pending_files.remove(file)
    return rows


@expected
def read_json_lines_with_quarantine(folder):
    rows = []
    for path, lines in read_landed_files(folder).items():
        if path.startswith(("/landing/customer/", "/landing/lead/")):
            for line_id, line in lines.items():
                line_status = classify_line(line, CUSTOMER_JOB.fields)
                record = decode(line) if line_status == "ok" else {}
                values = {
                    name.lower(): record.get(name) for name in CUSTOMER_JOB.fields
                }
                if values["c_acctbal"] is not None:
                    values["c_acctbal"] = float(values["c_acctbal"])
                rows.append(
                    {"line_id": line_id, "file_path": path, "line_status": line_status}
                    | values
                )
    return rows


@expected
def infer_json_schema(folder):
    type_names = {
        type(None): "null",
        str: "text",
        int: "integer",
        float: "fraction",
        bool: "boolean",
        list: "nested",
        dict: "nested",
    }
    rows = []
    for path, lines in read_landed_files(folder).items():
        records = [
            record for record in map(decode, lines.values()) if record is not None
        ]
        for name in {name for record in records for name in record}:
            counts = Counter(
                type_names[type(r[name])] if name in r else "absent" for r in records
            )
            observed_types = set(counts) - {"absent", "null"}
            sql_type = (
                "bigint"
                if observed_types <= {"integer", "fraction"}
                else "boolean" if observed_types == {"boolean"} else "varchar(1000)"
            )
            type_counts = {
                f"n_{kind}": counts[kind] for kind in ("absent", *type_names.values())
            }
            rows.append(
                {"file_path": path, "field_name": name, "sql_type": sql_type}
                | type_counts
            )
    return rows


def iter_job_files(folder: str):
    """Yield (job, path, records, is_well_formed) for runnable jobs' pending files with records."""
    for job in read_table(folder, "job_configs"):
        if (job["job_type"], job["source_type"]) == ("raw_to_staging", "jsonlines"):
            for path, lines in read_pending_files(folder, job["source_prefix"]).items():
                records = {
                    i: record
                    for i, line in lines.items()
                    if (record := decode(line)) is not None
                }
                if records:
                    yield job, path, records, len(records) == len(lines)


def transform(
    records: dict[int, dict], steps
) -> tuple[dict[int, dict], set[str], list[str]]:
    """Apply ``steps`` and return the records, their field names and any missing input fields."""
    names = {name for record in records.values() for name in record}
    missing = []
    for step in steps or ():
        if step["kind"] == "extract_domain_from_email":
            missing += {step["input_column"]} - names
            names.add(step["output_column"])
            for record in records.values():
                record[step["output_column"]] = domain(record.get(step["input_column"]))
        elif step["kind"] == "drop_column":
            dropped = set(step["drop_columns"] or ())
            missing += dropped - names
            names -= dropped
            records = {
                i: {k: v for k, v in r.items() if k not in dropped}
                for i, r in records.items()
            }
        elif step["kind"] == "remove_duplicates":
            records = distinct(records)
    return records, names, missing


@expected
def ingest_configured_feeds(folder):
    rows = []
    for job, path, records, is_well_formed in iter_job_files(folder):
        records, _, missing = transform(records, job["transformation"])
        rows += [
            {
                "job_name": job["job_name"],
                "line_id": line_id,
                "column_name": name.lower(),
            }
            | {"created_by": stem(path), "cell_text": str(to_staged_value(value))}
            for line_id, record in records.items()
            for name, value in record.items()
            if is_well_formed and not missing and to_staged_value(value) is not None
        ]
    return rows


@expected
def configured_quality_checks(folder):
    rows = []
    for job, path, records, _ in iter_job_files(folder):
        records, _, _ = transform(records, job["transformation"])
        for check_no, check in enumerate(job["data_quality"] or (), 1):
            if check["kind"] == "check_column_null":
                n_bad = sum(
                    record.get(check["input_column"]) is None
                    for record in records.values()
                )
            elif check["kind"] == "check_duplicate":
                n_bad = len(records) - len(distinct(records))
            else:
                continue
            rows.append(
                {
                    "job_name": job["job_name"],
                    "file_path": path,
                    "check_no": check_no,
                    "check_name": check["kind"],
                }
                | {"n_rows": len(records), "n_bad": n_bad, "passed": n_bad == 0}
            )
    return rows


@expected
def validate_job_configs(folder):
    supported = {
        "transformation": (
            "extract_domain_from_email",
            "drop_column",
            "remove_duplicates",
        ),
        "data_quality": ("check_column_null", "check_duplicate"),
    }
    findings = set()
    for job in read_table(folder, "job_configs"):
        if job["job_type"] != "raw_to_staging":
            findings.add((job["job_name"], "job_type", job["job_type"], None))
        elif job["source_type"] != "jsonlines":
            findings.add((job["job_name"], "source_type", job["source_type"], None))
        else:
            unknown = [
                e["kind"]
                for name in supported
                for e in job[name] or ()
                if e["kind"] not in supported[name]
            ]
            findings |= {
                (job["job_name"], "unknown_kind", kind, None) for kind in unknown
            }
    for job, path, records, _ in iter_job_files(folder):
        _, names, missing = transform(records, job["transformation"])
        checked_columns = [
            c["input_column"]
            for c in job["data_quality"] or ()
            if c["kind"] == "check_column_null"
        ]
        missing += {*checked_columns, job["key_column"]} - names
        findings |= {
            (job["job_name"], "missing_column", name, path) for name in missing
        }
    return [
        dict(zip(("job_name", "problem", "detail", "file_path"), finding))
        for finding in findings
    ]


def split_record(text: str) -> list[str] | None:
    """Split a CSV record into fields, character by character. Return None on malformed quoting."""
    fields, state = [""], "start"
    for character in text:
        if state == "quoted":
            state = "closed" if character == '"' else state
            fields[-1] += "" if character == '"' else character
        elif character == ",":
            fields.append("")
            state = "start"
        elif character == '"' and state != "plain":
            fields[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif state == "closed" or character in '"\n':
            return None
        else:
            fields[-1] += character
            state = "plain"
    return None if state == "quoted" else fields


def staged_files(folder: str, target: str | None = None):
    """Yield each staged file, its column names and its records by ``line_id`` (None if malformed)."""
    lines = read_table(folder, "staged_lines")
    for file in sorted(
        read_table(folder, "staged_files"), key=lambda file: file["file_name"]
    ):
        if target in (None, file["target_name"]):
            names = file["header_text"].lower().split(",")
            fields_by_line = {
                r["line_id"]: split_record(r["record_text"])
                for r in lines
                if r["file_name"] == file["file_name"]
            }
            yield file, names, {
                i: dict(zip(names, f)) if f and len(f) == len(names) else None
                for i, f in fields_by_line.items()
            }


def parse_field(text: str, data_type: str):
    """Parse a field as ``data_type``. Raise ValueError naming the violation if it is invalid."""
    if text == "":
        return None
    if data_type == "string":
        if len(text) > 1000:
            raise ValueError("length")
        return text
    if data_type == "boolean" and text in ("True", "False"):
        return text == "True"
    if (
        data_type == "bigint"
        and re.fullmatch("-?[0-9]+", text)
        and matches_type(int(text), "bigint")
    ):
        return int(text)
    if data_type == "timestamp" and re.fullmatch(
        r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", text, re.ASCII
    ):
        try:
            return datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=UTC)
        except ValueError:
            pass
    raise ValueError("type")


def problems(record: dict | None) -> list[dict]:
    if record is None:
        return [{"column_name": None, "problem": "ragged", "field_text": None}]
    violations = []
    for name, text in record.items():
        try:
            parse_field(text, WIDENED_TYPES.get(name, "string"))
        except ValueError as error:
            violations.append(
                {"column_name": name, "problem": str(error), "field_text": text}
            )
    return violations


def cast_record(record: dict) -> dict:
    return {
        name: parse_field(record.get(name, ""), dtype)
        for name, dtype in WIDENED_TYPES.items()
    }


@expected
def preload_type_check(folder):
    return [
        {"line_id": line_id, "file_name": file["file_name"]} | violation
        for file, _, records in staged_files(folder, "customer")
        for line_id, record in records.items()
        for violation in problems(record)
    ]


@expected
def append_staged_csv_by_name(folder):
    return [
        cast_record(record) | {"file_name": file["file_name"]}
        for file, _, records in staged_files(folder, "customer")
        for record in records.values()
        if not problems(record)
    ]


@expected
def load_staged_files(folder):
    batches = [
        [cast_record(record) for record in records.values()]
        for file, _, records in staged_files(folder, "customer")
        if "processed_by_staging" not in file["file_name"]
        and not any(map(problems, records.values()))
    ]
    return load_all(read_stored_history(folder), batches, KEY)


def infer_types(names: list[str], records: dict) -> dict[str, str]:
    def infer_column_type(name: str) -> str:
        values = {record[name] for record in records.values() if record} - {""}
        if name in ("etl_datetime", "deactivated_date"):
            return "timestamptz"
        if all(re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", value) for value in values):
            return "bigint"
        return "boolean" if values <= {"True", "False"} else "varchar(1000)"

    return {name: infer_column_type(name) for name in names}


@expected
def schema_drift_report(folder):
    rows, latest_schemas = [], {}
    for file, names, records in staged_files(folder):
        schema = infer_types(names, records)
        previous_schema = latest_schemas.get(file["target_name"])
        for name in {*schema, *(previous_schema or ())}:
            current_type = schema.get(name)
            previous_type = (previous_schema or {}).get(name)
            drift = (
                "added"
                if not previous_type
                else (
                    "missing"
                    if not current_type
                    else "same" if current_type == previous_type else "retyped"
                )
            )
            rows.append(
                {
                    "file_name": file["file_name"],
                    "column_name": name,
                    "target_name": file["target_name"],
                }
                | {
                    "sql_type": current_type,
                    "previous_type": previous_type,
                    "drift": drift if previous_schema else "first",
                }
            )
        latest_schemas[file["target_name"]] = schema
    return rows


@expected
def validate_target_schema(folder):
    columns = {
        (target, name): (SQL_TYPE_NAMES.get(dtype, dtype), None)
        for target in ("customer", "address")
        for name, dtype in TABLE_TYPES[f"{target}_history"].items()
        if name != "row_id"
    }
    for file, names, records in staged_files(folder):
        for name, sql_type in infer_types(names, records).items():
            columns.setdefault(
                (file["target_name"], name), (sql_type, file["file_name"])
            )
    return [
        dict(zip(("target_name", "column_name", "sql_type", "added_by"), (*k, *v)))
        for k, v in columns.items()
    ]


@expected
def write_staged_csv(folder):
    def format_field(value) -> str:
        text = (
            f"{value:%Y-%m-%d %H:%M:%S}"
            if isinstance(value, datetime)
            else "" if value is None else str(value)
        )
        return (
            '"' + text.replace('"', '""') + '"' if set(text) & set(',"\n\r') else text
        )

    return [
        {
            "file_name": f"customer_{row['created_by']}.csv",
            "record_text": ",".join(format_field(row[n]) for n in HISTORY_COLUMNS),
        }
        for row in read_table(folder, "customer_batches")
    ]


@expected
def link_rekeyed_customers(folder):
    groups, ids_by_match_key = {}, defaultdict(set)
    for record in read_table(folder, "customer_exports"):
        if record[KEY] not in (None, "", GUEST_ID):
            groups[record[KEY]] = {record[KEY]}
            email = (record["c_email_address"] or "").strip(" ").encode().lower()
            if re.fullmatch(b"[^@]+@[^@]+", email):
                ids_by_match_key[email].add(record[KEY])
            if record["c_customer_sk"] is not None:
                ids_by_match_key[record["c_customer_sk"]].add(record[KEY])
    for linked_ids in ids_by_match_key.values():
        merged = set().union(*(groups[member] for member in linked_ids))
        groups |= dict.fromkeys(merged, merged)
    return [
        {KEY: member, "group_id": min(group), "group_size": len(group)}
        for member, group in groups.items()
    ]


@expected
def replay_quarantined_lines(folder):
    def repair_line(line: str) -> str:
        parsed = decode(line) or {}
        record = {
            n: parsed.get(n)
            for n, t in CUSTOMER_JOB.fields.items()
            if matches_type(parsed.get(n), t)
        }
        return json.dumps(
            record | {"C_COMMENT": (record.get("C_COMMENT") or "")[:1000]}
        )

    history = read_stored_history(folder)
    for path, lines in read_pending_files(folder, CUSTOMER_JOB.source).items():
        records = anonymize_customers(
            {line_id: repair_line(line) for line_id, line in lines.items()}
        )
        history = guarded_load(
            history, [to_staged_row(r, path) for r in records.values()], KEY
        )
    return history


EMAIL_PATTERN = r"[A-Za-z0-9._%+-]+@([A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)"


@expected
def protected_job_from_settings(folder):
    """Return the expected history, with the plaintext email in place of its ciphertext."""
    batches, emails = defaultdict(list), {}
    for path, lines in read_pending_files(folder, CUSTOMER_JOB.source).items():
        for record in parse_valid_records(lines, CUSTOMER_JOB.fields).values():
            email = record.pop("C_EMAIL_ADDRESS")
            balance = record["C_ACCTBAL"]
            normalized = (email or "").strip(" ").encode().lower()
            del record["C_FIRST_NAME"], record["C_LAST_NAME"]
            record["C_EMAIL_DOMAIN"] = domain(email)
            record["EMAIL_TOKEN"] = (
                sha256(b"demo-salt:" + normalized).hexdigest() if normalized else None
            )
            record["C_COMMENT"] = re.sub(
                EMAIL_PATTERN, r"***@\1", record["C_COMMENT"] or ""
            )
            row = to_staged_row(record, path)
            row["c_acctbal"] = None if balance is None else float(balance)
            year = row["c_birth_year"]
            if len(record["C_COMMENT"]) <= 1000 and (
                year is None or 1900 <= year <= 2024
            ):
                batches[stem(path)].append(row)
                emails[row[KEY], stem(path)] = email
    history, latest = [], {}
    for name in sorted(
        batches, key=lambda n: (re.sub("[0-9]+", lambda m: m[0].zfill(20), n), n)
    ):
        for key, row in {row[KEY]: row for row in batches[name] if row[KEY]}.items():
            previous = latest.get(key, {})
            if any(
                previous.get(column) != row[column]
                for column in row
                if column not in AUDIT_COLUMNS
            ):
                previous |= {"is_current": "N", "deactivated_date": RUN_TIME}
                latest[key] = row | {"email_cipher": emails[key, name]}
                history.append(latest[key])
    return history


@expected
def merge_with_column_policies(folder):
    volatile = ("c_acctbal", "c_comment")
    corrected = ("c_birth_year", "c_birth_country")
    tracked = set(CUSTOMER_COLUMNS) - {*volatile, *corrected}
    versions, last_rows = defaultdict(list), {}
    for version in read_stored_history(folder):
        versions[version[KEY]].append({name: version[name] for name in HISTORY_COLUMNS})
    for row in sorted(
        read_table(folder, "customer_batches"), key=lambda row: row.pop("row_id")
    ):
        if row[KEY] is not None:
            last_rows[row["created_by"], row[KEY]] = row
    for (source, key), row in sorted(last_rows.items()):
        key_versions = versions[key]
        if any(version["created_by"] >= source for version in key_versions):
            continue
        latest = max(
            reversed(key_versions),
            key=lambda version: version["created_by"],
            default=None,
        )
        if (
            not latest
            or latest["is_current"] != "Y"
            or any(latest[n] != row[n] for n in tracked)
        ):
            for version in key_versions:
                if version["is_current"] == "Y":
                    version |= {
                        "is_current": "N",
                        "deactivated_date": row["etl_datetime"],
                    }
            key_versions.append(latest := dict(row))
        latest |= {name: row[name] for name in volatile}
        for version in key_versions:
            version |= {name: row[name] for name in corrected}
    return [version for key_versions in versions.values() for version in key_versions]


@expected
def load_with_type_widening(folder):
    def infer_sql_type(values: set[str]) -> str:
        numbers = [
            v
            for v in values
            if re.fullmatch("-?[0-9]+", v) and matches_type(int(v), "bigint")
        ]
        if {str(int(number)) for number in numbers} == values:
            return "bigint"
        return "boolean" if values <= {"True", "False"} else "text"

    rows = []
    for job in (CUSTOMER_JOB, ADDRESS_JOB, PRODUCT_JOB):
        versions, values = defaultdict(list), defaultdict(set)
        for file, _, records in staged_files(folder, job.target):
            valid_records = [
                records[line_id] for line_id in sorted(records) if records[line_id]
            ]
            for key, record in {
                record.get(job.key): record for record in valid_records
            }.items():
                cells = {
                    name: text
                    for name, text in record.items()
                    if text and name not in AUDIT_COLUMNS
                }
                should_load = key and "processed_by_staging" not in file["file_name"]
                if should_load and (not versions[key] or versions[key][-1][1] != cells):
                    versions[key].append((file["file_name"], cells))
                    for name, text in cells.items():
                        values[name].add(text)
        types = {name: infer_sql_type(values[name]) for name in values}
        rows += [
            {
                "target_name": job.target,
                "key_text": key,
                "file_name": file,
                "column_name": name,
            }
            | {
                "sql_type": types[name],
                "cell_text": text,
                "is_current": "NY"[file == key_versions[-1][0]],
            }
            for key, key_versions in versions.items()
            for file, cells in key_versions
            for name, text in cells.items()
        ]
    return rows


@expected
def find_personal_data(folder):
    exports = read_table(folder, "customer_exports")
    customer_names = {
        row[name] for row in exports for name in ("c_first_name", "c_last_name")
    }
    records = [
        ("landing", path, decode(line))
        for path, lines in read_landed_files(folder).items()
        for line in lines.values()
    ]
    for file, _, file_records in staged_files(folder):
        records += [
            ("staging", file["file_name"], record) for record in file_records.values()
        ]
    for table in ("customer_history", "address_history"):
        records += [("target", table, version) for version in read_table(folder, table)]
    counts = defaultdict(Counter)
    for stage, source, record in records:
        for name, value in (record or {}).items():
            if value and isinstance(value, str):
                column_counts = counts[stage, source, name.lower()]
                column_counts["n_values"] += 1
                column_counts["n_emails"] += "@" in value and bool(
                    re.search(EMAIL_PATTERN, value)
                )
                column_counts["n_names"] += value in customer_names
    return [
        dict(zip(("stage", "source_name", "column_name"), key)) | counts[key]
        for key in counts
    ]


@expected
def build_order_mart(folder):
    """Return the expected order mart rows, excluding surrogate keys."""
    defaults = dict.fromkeys(
        ["valid_from", "valid_to", "c_mktsegment", "c_email_domain"]
    )
    defaults |= {"version_no": 0, "n_orders": 0, "revenue": 0}
    versions = defaultdict(list)
    placeholders = {None: defaults | {KEY: None}}
    history = [
        row for row in read_table(folder, "customer_history") if row[KEY] is not None
    ]
    for row in sorted(history, key=lambda row: (row["etl_datetime"], row["row_id"])):
        if key_versions := versions[row[KEY]]:
            key_versions[-1]["valid_to"] = row["etl_datetime"]
        attributes = {
            name: row[name] for name in (KEY, "c_mktsegment", "c_email_domain")
        }
        key_versions.append(
            defaults
            | attributes
            | {"version_no": len(key_versions) + 1, "valid_from": row["etl_datetime"]}
        )
    for order in {
        order["order_id"]: order for order in read_table(folder, "web_orders")
    }.values():
        key = order[KEY] if order["ordered_at"] else None
        if candidates := [
            v for v in versions[key] if v["valid_from"] <= order["ordered_at"]
        ]:
            member = candidates[-1]
        else:
            valid_to = versions[key][0]["valid_from"] if versions[key] else None
            member = placeholders.setdefault(
                key, defaults | {KEY: key, "valid_to": valid_to}
            )
        member["n_orders"] += 1
        member["revenue"] += order["net_paid"] or 0
    return [
        *placeholders.values(),
        *(member for key_versions in versions.values() for member in key_versions),
    ]
