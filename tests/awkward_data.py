"""Generate small test tables that follow the shop schema and cover many edge cases.

All names, addresses and malformed lines are synthetic. Values are drawn from short lists so that
ties, duplicates and reverted changes are frequent. One customer ID is a hot key throughout.
"""

from __future__ import annotations

import json
import random
from datetime import UTC, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from stageloom.queries.shop import (
    CUSTOMER_TYPES,
    EXPORTED_TYPES,
    GUEST_ID,
    KEY,
    TABLE_TYPES,
    WIDENED_TYPES,
)

_START = datetime(2023, 12, 20, tzinfo=UTC)
_IDS = [f"C{number:012d}" for number in range(1, 40)] + [
    "c000000000001",
    " C000000000002",
    "",
    None,
]
_COMMENTS = [
    None,
    "",
    " ",
    "plain",
    'say "hi", then\nleave\\',
    "cr\r\nlf\r",
    "#hash",
    "é📦語",
    '"',
    '\\"',
    "a@b.c_d@e.f x@y @z A.b+c@Ex-1.ORG. q@r..s",
    "📦" * 1000,
]
_VALUES = {
    "c_customer_sk": [None, 1, 2, -(2**63), 2**63 - 1],
    "c_current_addr_sk": [None, 1, 1, 1, 2, 3, 4, 99],
    "c_salutation": [None, "", "Mr.", "mr."],
    "c_first_name": [None, "", "Ana", "Ána"],
    "c_last_name": [None, "Bo"],
    "c_preferred_cust_flag": [None, "Y", "N", "y"],
    "c_birth_year": [None, 1899, 1900, 2024, 2025],
    "c_birth_country": [None, "", "Ａ", "📦", "X"],
    "c_email_address": [
        None,
        "",
        "a@x.test",
        " A@X.test ",
        "b@x.test",
        "a@",
        "@y",
        "a@b@c",
        "no",
        "é@É.test",
    ],
    "c_email_domain": [
        None,
        "",
        " ",
        "x.test",
        "X.Test ",
        "y.test",
        "É.test",
        "é.test",
    ],
    "c_mktsegment": [None, "", "HOME", "home", "007"],
    "c_opt_in": [None, True, False],
    "c_comment": _COMMENTS,
    "c_loyalty_tier": [None, "", "gold"],
}
_BALANCES = [None, 0.0, -0.0, 0.5, 1.5, 2.5, -3.5, -0.4, 2.25, 1e15 + 0.5, 7.0]
_UNREPRESENTABLE_BALANCES = [
    float("nan"),
    float("inf"),
    -float("inf"),
    2.0**63,
    -(2.0**63),
    1e300,
]
_INTEGER_BALANCES = [None, 0, 2, -4, 100, 2**63 - 1, -(2**63)]

_HISTORY_SOURCES = [
    "customer_20240107",
    "customer_20240303",
    "customer_20240526",
    "customer_20240602",
    "customer_7_08",
]
_BATCH_SOURCES = [
    "customer_20240201_late",
    "customer_20240602",
    "customer_20240707",
    "customer_7_10",
    "customer_7_8",
    "customer_7_9:00",
    "customer_z%3D é+[x]",
]

_MALFORMED_LINES = [
    "null",
    "[1]",
    "7",
    "}",
    '{"C_CUSTOMER_ID":"cut',
    '{"C_CUSTOMER_ID":"a"} tail',
    "{} {}",
    "{},{}",
    "{}]",
    '{}],"values":[{}',
    '{},{"end":"."}]} tail',
    '{"C_COMMENT":"raw tab\t,"C_OPT_IN":true}',
    '{"X":"\\q"}',
    '""',
    "{'C_CUSTOMER_ID':'a'}",
    '{"C_ACCTBAL":NaN}',
    '{"C_BIRTH_YEAR":01}',
    "\t",
]
_MISTYPED_LINES = [
    '{"C_CUSTOMER_ID":7}',
    '{"C_BIRTH_YEAR":1.0}',
    '{"C_BIRTH_YEAR":1e3}',
    '{"C_BIRTH_YEAR":"1970"}',
    '{"C_CUSTOMER_SK":9223372036854775808}',
    '{"C_ACCTBAL":"1"}',
    '{"C_ACCTBAL":1e19}',
    '{"C_OPT_IN":1}',
    '{"C_OPT_IN":""}',
    '{"C_COMMENT":[]}',
    '{"C_COMMENT":"ok","C_COMMENT":{}}',
]
_REPAIRABLE_LINES = [
    '{"C_CUSTOMER_ID":"C000000000031","C_SALUTATION":"displaced"}',
    '{"C_CUSTOMER_ID":"C000000000031","C_OPT_IN":"yes"}',
    '{"C_CUSTOMER_ID":"C000000000032","C_BIRTH_YEAR":"1970","C_SALUTATION":"outranked"}',
    '{"C_CUSTOMER_ID":"C000000000032"}',
    '{"C_CUSTOMER_ID":"mended","C_ACCTBAL":"1","C_COMMENT":"of c000000000077"}',
]
_EDGE_CASE_RECORDS = [
    "",
    "   ",
    "{}",
    ' {"C_CUSTOMER_ID":1,"C_CUSTOMER_ID":"twice","C_ACCTBAL":1e2}\r',
    '{"C_ACCTBAL":100,"C_CUSTOMER_ID":"tw\\u0069ce"}',
    '{"C_CUSTOMER_ID":"twice","C_ACCTBAL":100.0,"C_COMMENT":null}',
]

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(12,2)": pa.decimal128(12, 2),
}
_CHECK_FIELDS = [("kind", pa.string()), ("input_column", pa.string())]
_STEP_FIELDS = [
    *_CHECK_FIELDS,
    ("output_column", pa.string()),
    ("drop_columns", pa.list_(pa.string())),
]
_LIST_TYPES = {
    "transformation": pa.list_(pa.struct(_STEP_FIELDS)),
    "data_quality": pa.list_(pa.struct(_CHECK_FIELDS)),
}


def write_tables(folder, tables: dict[str, list[dict]]) -> None:
    """Write every shop table as Parquet. Tables missing from ``tables`` are written empty."""
    for name, types in TABLE_TYPES.items():
        schema = pa.schema(
            (c, _LIST_TYPES.get(c) or _ARROW_TYPES[t]) for c, t in types.items()
        )
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            f"{folder}/{name}.parquet",
        )


def write_edge_case_tables(folder, seed: int) -> None:
    write_tables(folder, _EdgeCaseGenerator(seed).tables())


class _EdgeCaseGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.usual: dict[tuple, object] = {}

    def tables(self) -> dict[str, list[dict]]:
        landing, staged = self.landing(), self.staged()
        file_paths = [*landing, "/landing/customer/empty.txt"]
        return {
            "customer_exports": self.numbered(self.exports(), "row_id"),
            "customer_history": self.numbered(self.history(), "row_id"),
            "customer_batches": self.numbered(self.batches(), "row_id"),
            "address_history": self.numbered(self.addresses(), "row_id"),
            "web_orders": self.orders(),
            "landing_files": [
                {"file_path": p, "modified_at": self.arrival()} for p in file_paths
            ],
            "landing_lines": self.numbered(
                [
                    {"file_path": p, "line_text": text}
                    for p in landing
                    for text in landing[p]
                ],
                "line_id",
            ),
            "staged_files": [
                {
                    "file_name": name,
                    "target_name": name.split("_")[0],
                    "header_text": ",".join(header).upper(),
                }
                for name, (header, _) in staged.items()
            ],
            "staged_lines": self.numbered(
                [
                    {"file_name": name, "record_text": text}
                    for name in staged
                    for text in staged[name][1]
                ]
                + [{"file_name": "customer_unlisted.csv", "record_text": "x"}],
                "line_id",
            ),
            "load_ledger": self.ledger(),
            "job_configs": _JOB_CONFIGS,
        }

    def numbered(self, rows: list[dict], id_column: str) -> list[dict]:
        row_ids = self.random.sample(range(-50, 10 * len(rows)), len(rows))
        return [{**row, id_column: row_id} for row, row_id in zip(rows, row_ids)]

    def customer_id(self) -> str | None:
        return GUEST_ID if self.random.random() < 0.25 else self.pick(_IDS)

    def time(self) -> datetime:
        days = self.pick([0, 12, 43, 72, 72, 117, 133, 134, 160, 193, 194])
        return _START + timedelta(days=days, microseconds=self.pick([0, 0, 0, -1, 1]))

    def arrival(self) -> datetime:
        return datetime(2024, 11, 4, tzinfo=UTC) + timedelta(
            days=self.pick([-1, 0, 9, 28, 40, 70])
        )

    def customer(self, types, balances, customer_id=...) -> dict:
        """Generate a row that mostly reuses the customer's values, so many updates are no-ops."""
        row = {KEY: self.customer_id() if customer_id is ... else customer_id}
        for name in [name for name in types if name.startswith("c_") and name != KEY]:
            values = balances if name == "c_acctbal" else _VALUES[name]
            row[name] = self.usual.setdefault(
                (row[KEY], name, types[name]), self.pick(values)
            )
            if self.random.random() < 0.06:
                row[name] = self.pick([None, *values])
        return row

    def exports(self) -> list[dict]:
        rows = []
        for _ in range(500):
            row = self.customer(EXPORTED_TYPES, _BALANCES)
            if self.random.random() < 0.05:
                row["c_acctbal"] = self.pick(_UNREPRESENTABLE_BALANCES)
            if self.random.random() < 0.03:
                row[self.pick(["c_comment", "c_last_name"])] = "x" * 1001
            if self.random.random() < 0.8:
                row["c_customer_sk"] = (
                    row[KEY]
                    and row[KEY].strip("Cc ")
                    and int(row[KEY][-2:]) // 2
                    or None
                )
                row["c_email_address"] = self.pick([None, f"{row[KEY]}@z.test"])
            stem = self.pick(["e_1", "e_10", "e_2", "e_3 =%/é", "e_5", ""])
            rows.append({**row, "file_stem": stem, "received_at": self.time()})
        # A long chain of customer IDs, linked only by surrogate keys shared between adjacent IDs.
        chain = self.random.sample(range(40), 40)
        for index, number in enumerate(chain):
            for customer_sk in (1000 + index, 1001 + index):
                link = {KEY: f"L{number}", "c_customer_sk": customer_sk}
                rows.append({**link, "file_stem": "e_1", "received_at": self.time()})
        return [*rows, {"file_stem": "e_4", "received_at": self.time()}]

    def history(self) -> list[dict]:
        rows = []
        for index in range(220):
            row = self.customer(CUSTOMER_TYPES, _INTEGER_BALANCES)
            if row[KEY] in _IDS[:8] or (row[KEY] in _IDS[8:30] and index > 60):
                continue
            is_closed = self.random.random() < 0.4
            flag = (
                self.pick(["Y", "N", "y"])
                if self.random.random() < 0.15
                else "YN"[is_closed]
            )
            audit = {
                "is_current": flag,
                "etl_datetime": self.time(),
                "created_by": self.pick(_HISTORY_SOURCES),
            }
            rows.append(
                {**row, **audit, "deactivated_date": self.time() if is_closed else None}
            )
        return [*rows, rows[0] | {KEY: "C000000000077", "c_opt_in": None}]

    def batches(self) -> list[dict]:
        audit = {"is_current": "Y", "deactivated_date": None}
        rows = [
            {**self.customer(CUSTOMER_TYPES, _INTEGER_BALANCES), **audit}
            | {"etl_datetime": self.time(), "created_by": self.pick(_BATCH_SOURCES)}
            for _ in range(220)
        ]
        # A new customer with the same row duplicated in each batch, so its version stays open.
        base_row = (
            self.customer(CUSTOMER_TYPES, _INTEGER_BALANCES, "steady")
            | audit
            | {"etl_datetime": self.time()}
        )
        for index, source in enumerate(_BATCH_SOURCES):
            batch_row = base_row | {"created_by": source, "c_acctbal": index // 2}
            rows += [batch_row] + [batch_row | {"c_acctbal": None}] * (
                8 if index else 0
            )
        return rows

    def addresses(self) -> list[dict]:
        return [
            {
                "ca_address_sk": self.pick([None, 1, 1, 1, 2, 3, 5]),
                "ca_city": self.pick([None, "A", "B"]),
            }
            | {
                "ca_zip": "007",
                "is_current": "Y",
                "etl_datetime": self.time(),
                "created_by": "address_1",
            }
            for _ in range(25)
        ]

    def orders(self) -> list[dict]:
        orders = [
            {
                "order_id": order_id,
                KEY: self.customer_id(),
                "ordered_at": self.pick([None, *[self.time()] * 9]),
            }
            | {
                "net_paid": self.pick(
                    [None, Decimal("-1.05"), Decimal("9999999999.99")]
                ),
                "received_at": self.time(),
            }
            for order_id in range(250)
        ]
        return orders + self.random.sample(orders, 30) + orders[:1] * 40

    def ledger(self) -> list[dict]:
        entries = [
            {
                "target_name": self.pick(["customer", "other"]),
                "created_by": self.pick(_BATCH_SOURCES),
            }
            | {
                "load_status": self.pick(["started", "failed"]),
                "logged_at": self.pick([_START, self.time()]),
            }
            for _ in range(25)
        ]
        completed_load = {
            "target_name": "customer",
            "created_by": "customer_20240707",
            "load_status": "done",
        }
        return [*entries, *entries[:5], completed_load | {"logged_at": _START}]

    def json_line(self, record: dict) -> str:
        fields = [(name.upper(), value) for name, value in record.items()]
        fields = [
            field
            for field in fields
            if field[1] is not None or self.random.random() < 0.7
        ]
        self.random.shuffle(fields)
        return json.dumps(
            dict(fields),
            ensure_ascii=self.pick([True, False]),
            separators=self.pick([(",", ":"), None]),
        )

    def customer_lines(self, count: int) -> list[str]:
        types = {**EXPORTED_TYPES, "c_loyalty_tier": "string"}
        records = [self.customer(types, _BALANCES) for _ in range(count)]
        return [self.json_line(record) for record in records + records[:3]]

    def product_lines(self, count: int) -> list[str]:
        sizes = [
            None,
            {},
            {"WIDTH": 1, "UNIT": "📦\\u\n"},
            {"UNIT": "📦\\u\n", "WIDTH": 1},
            {"HEIGHT": None},
        ]
        return [
            self.json_line(
                {
                    "I_ITEM_ID": self.pick([None, "", "P1", "P2", "P3", "P4", "P5"]),
                    "I_CONTACT_NAME": self.pick("AB"),
                }
                | {
                    "I_CONTACT_EMAIL": self.pick([None, "a@b", "c"]),
                    "I_CURRENT_PRICE": self.pick([0.5, 0.4, 2]),
                }
                | {
                    "I_SIZE": self.pick(sizes),
                    "I_TAGS": self.pick([[], ["é", 'q"']]),
                    "I_FORMULATION": None,
                }
            )
            for _ in range(count)
        ]

    def landing(self) -> dict[str, list[str]]:
        redelivered_lines = self.customer_lines(12)
        schemaless_lines = [
            '{"K":1,"a.b`c":12345678901234567890123,"_v":1.50,"M":"x@y",'
            '"N":[1,{"z":true,"a":null}]}',
            '{"K":1.0,"a.b`c":12345678901234567890123,"_v":15e-1,"M":"x@y",'
            '"N":[1.0,{"a":null,"z":true}]}',
            '{"K":-0.2,"a.b`c":"007","_v":false,"M":5,"N":""}',
            '{"K":2,"a.b`c":1e20,"_v":2.5,"M":{"a":"b@c"},"N":null,"O":1e2}',
        ]
        size_template = (
            '{"I_ITEM_ID":"P9","I_CONTACT_NAME":"A","I_CONTACT_EMAIL":null,"I_SIZE":%s}'
        )
        return {
            "/landing/customer/customer_20240301.txt": self.customer_lines(25)
            + _EDGE_CASE_RECORDS,
            "/landing/customer/customer_8.json.txt": self.customer_lines(25),
            "/landing/customer/customer_8.txt": self.customer_lines(25),
            "/landing/customer/customer_8.zip": self.customer_lines(10),
            "/landing/customer/customer_9 [é+%41]=*": redelivered_lines,
            "/landing/customer/customer_91.txt": self.customer_lines(9)
            + _MALFORMED_LINES,
            "/landing/customer/customer_92.txt": self.customer_lines(9)
            + _MISTYPED_LINES,
            "/landing/customer/customer_92a.txt": _REPAIRABLE_LINES,
            "/landing/customer/customer_92b.txt": _REPAIRABLE_LINES[::-1][:3],
            "/landing/customer/customer_93T00:00.txt": self.customer_lines(9)
            + [self.json_line({KEY: "long", "c_comment": "x" * 1001})],
            "/landing/customer/customer_94.txt": redelivered_lines[::-1] + [" "],
            "/landing/customer/customer_95.txt": redelivered_lines
            + redelivered_lines[:1],
            "/landing/customer/customer_96.txt": ['{"C_CUSTOMER_ID":"no names"}'],
            "/landing/customer/.hidden.txt": self.customer_lines(3),
            "/landing/customer/a_processed_by_staging.txt": self.customer_lines(3),
            "/landing/customer/old/customer_1.txt": self.customer_lines(3),
            "/landing/lead/lead_1.txt": self.customer_lines(9) + ['{"OTHER":[1.5,-0]}'],
            "/landing/catalog/product_1.txt": self.product_lines(6)
            + [
                size_template % '{"WIDTH":1,"HEIGHT":2}',
                size_template % '{"HEIGHT":2,"WIDTH":1}',
            ],
            "/landing/catalog/product_2.txt": self.product_lines(30),
            "/landing/catalog/product_3.txt": self.product_lines(3)
            + [size_template % "[]"],
            "/landing/catalog/draft_1.txt": self.product_lines(3),
            "/landing/address/address_2": [
                '{"CA_ADDRESS_SK":1,"CA_ZIP":"007","CA_CITY":"C","CA_GMT_OFFSET":-3.5}',
                '{"CA_ADDRESS_SK":7,"CA_STREET":"a","CA_SUITE":"01"}',
                '{"CA_ADDRESS_SK":7,"CA_STREET":"b","CA_SUITE":"01"}',
                '{"CA_CITY":""}',
            ],
            "/landing/address/address_3": ['{"CA_ADDRESS_SK":"8"}'],
            "/landing/loose/one": schemaless_lines + schemaless_lines[::-1],
            "/landing/loose/two": ["{}", '{"M":null}'],
            "/landing/loose/three": ["{}"],
        }

    def staged_records(self, header: list[str], source: str, count: int) -> list[str]:
        def format_csv_field(value) -> str:
            text = "" if value is None else str(value)
            needs_quotes = (
                any(character in text for character in ',"\n')
                or self.random.random() < 0.1
            )
            return '"' + text.replace('"', '""') + '"' if needs_quotes else text

        def generate_csv_record() -> str:
            row = self.customer(WIDENED_TYPES, _INTEGER_BALANCES)
            row |= {
                "is_current": self.pick([*"YYYYYYYYN", None]),
                "etl_datetime": "2024-08-01 02:03:04",
            }
            row |= {"created_by": self.pick([source] * 9 + ["customer_0"])}
            row |= {"deactivated_date": self.pick([None] * 9 + ["2024-02-29 23:59:59"])}
            return ",".join(format_csv_field(row.get(name)) for name in header)

        return [generate_csv_record() for _ in range(count)]

    def staged(self) -> dict[str, tuple[list[str], list[str]]]:
        full_header = list(WIDENED_TYPES)
        narrow_header = [
            name
            for name in reversed(full_header)
            if name not in ("c_loyalty_tier", "c_salutation")
        ]
        short_header = [
            KEY,
            "c_birth_year",
            "c_opt_in",
            "c_comment",
            "etl_datetime",
            "created_by",
        ]
        edge_case_records = [
            "",
            " ",
            "a,1,True,x,2024-01-01 00:00:00",
            "a,1,True,x,2024-01-01 00:00:00,s,",
            'a,1,True,"open,,s',
            'a,1,True,st"ray,,s',
            'a,1,True,"x"y,,s',
            "a,1,True,two\nlines,,s",
            "a,+1,true,x,2024-02-30 00:00:00,s",
            "a,1.0,1,x,2024-01-01T00:00:00,s",
            "a, 1,True ,x,2024-01-01 24:00:00,s",
            "a,١,,x,2024-1-1 00:00:00,s",
            f"a,9223372036854775808,,{'x' * 1001},2024-01-01 00:00:00.5,s",
            'a,"1\n",,,,s',
            'ok,-007,"False","",,s',
        ]
        return {
            "customer_a_processed_by_staging.csv": (
                narrow_header,
                self.staged_records(narrow_header, "customer_8", 5),
            ),
            "customer_b.csv": (
                full_header,
                self.staged_records(full_header, "customer_8", 40),
            ),
            "customer_c [é+%41].csv": (
                narrow_header,
                self.staged_records(narrow_header, "customer_9", 40),
            ),
            "customer_d.csv": (short_header, edge_case_records),
            "customer_e.csv": (
                full_header,
                self.staged_records(full_header, "customer_20240602", 30),
            ),
            "customer_f_empty.csv": (full_header, []),
            "product_1.csv": (
                ["k", "n", "b", "e", "etl_datetime"],
                ["a,-1.50,True,,x", "b,2,False,,", "ragged,x"],
            ),
            "product_2.csv": (["n", "e", "mixed", "dot"], ["x,text,True,1.", "1,,1,2"]),
            "address_1.csv": (["ca_address_sk", "ca_suite"], []),
        }


def _job_config(
    name,
    prefix,
    key,
    target,
    steps=None,
    checks=None,
    job_type="raw_to_staging",
    source_type="jsonlines",
):
    return {
        "job_name": name,
        "job_type": job_type,
        "source_prefix": prefix,
        "source_type": source_type,
        "key_column": key,
        "target_name": target,
        "transformation": steps,
        "data_quality": checks,
    }


def _extract_domain_step(input_column, output_column):
    return {
        "kind": "extract_domain_from_email",
        "input_column": input_column,
        "output_column": output_column,
    }


def _drop_columns_step(*columns):
    return {"kind": "drop_column", "drop_columns": list(columns)}


def _not_null_check(column):
    return {"kind": "check_column_null", "input_column": column}


_DISTINCT = {"kind": "remove_duplicates"}
_NO_DUPLICATES = {"kind": "check_duplicate"}
_ANONYMIZE = [
    _extract_domain_step("C_EMAIL_ADDRESS", "C_EMAIL_DOMAIN"),
    _drop_columns_step("C_FIRST_NAME", "C_LAST_NAME", "C_EMAIL_ADDRESS"),
]

_JOB_CONFIGS = [
    _job_config(
        "customers",
        "/landing/customer/",
        "C_CUSTOMER_ID",
        "customer",
        [*_ANONYMIZE, _DISTINCT],
        [_not_null_check("C_CUSTOMER_ID"), _NO_DUPLICATES],
    ),
    _job_config(
        "leads",
        "/landing/lead/",
        "C_FIRST_NAME",
        "lead",
        [*_ANONYMIZE, {"kind": "drop_column"}],
        [
            _not_null_check("c_customer_id"),
            {"kind": None},
            _NO_DUPLICATES,
            _not_null_check("C_LAST_NAME"),
        ],
    ),
    _job_config(
        "products",
        "/landing/catalog/product_",
        "I_ITEM_ID",
        "product",
        [
            _DISTINCT,
            {"kind": "trim"},
            _extract_domain_step("I_CONTACT_EMAIL", "I_CONTACT_EMAIL"),
            _drop_columns_step("I_CONTACT_NAME"),
        ],
        [_NO_DUPLICATES, {"kind": "trim"}, _not_null_check("I_CONTACT_EMAIL")],
    ),
    _job_config(
        "loose",
        "/landing/loose/",
        "K",
        "loose",
        [_extract_domain_step("M", "D"), _DISTINCT],
        [_not_null_check("D"), _NO_DUPLICATES],
    ),
    _job_config(
        "untouched", "/landing/loose/", None, "untouched", None, [_NO_DUPLICATES]
    ),
    _job_config(
        "dropped_twice",
        "/landing/loose/o",
        "K",
        "twice",
        [_drop_columns_step("M"), _drop_columns_step("M")],
        [{"kind": "check_range"}],
    ),
    _job_config("no_files", "/landing/none/", "K", "none", [], []),
    _job_config("other_source", "/landing/customer/", "K", "other", source_type=None),
    _job_config(
        "other_type", "/landing/customer/", None, "mart", job_type="staging_to_mart"
    ),
]
