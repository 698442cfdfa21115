"""Edge case tests for column expressions. All addresses are synthetic."""

from __future__ import annotations

from pyspark.sql import functions as F

from stageloom.functions import csv, text
from stageloom.functions.numbers import round_to_bigint
from stageloom.sources.landing import stem
from stageloom.sources.small import create_literal_df


def assert_maps_values(
    spark, column_fn, cases: dict, data_type: str = "string"
) -> None:
    df = create_literal_df(spark, ([value] for value in cases), f"value {data_type}")
    assert dict(df.select("value", column_fn(F.col("value"))).collect()) == cases


def test_email_domain_returns_segment_after_first_at_sign(spark):
    cases = {
        "a@B.test": "B.test",
        "a@b@c": "b",
        "a@": "",
        "none": None,
        "": None,
        None: None,
    }
    assert_maps_values(spark, text.email_domain, cases)


def test_file_stem_strips_only_last_extension(spark):
    cases = {"/in/a.json.txt": "a.json", "/in.d/a": "a", "/in/.hidden": ".hidden"}
    assert_maps_values(spark, text.file_stem, cases)
    assert {path: stem(path) for path in cases} == cases


def test_round_to_bigint_rounds_half_to_even_and_returns_null_on_overflow(spark):
    cases = {
        2.5: 2,
        -3.5: -4,
        0.49: 0,
        2.0**63: None,
        -(2.0**63): -(2**63),
        float("inf"): None,
    }
    assert_maps_values(
        spark, lambda _: F.expr(round_to_bigint("value")), cases, "double"
    )


def test_natural_order_sorts_embedded_numbers_by_value(spark):
    names = ["f_08", "f_8", "f_9", "f_9_1", "f_10", "g_1"]
    df = create_literal_df(spark, ([name] for name in reversed(names)), "value string")
    assert [
        row.value for row in df.orderBy(text.natural_order(df.value)).collect()
    ] == names


def test_redaction_preserves_domains_and_other_text(spark):
    cases = {
        "ask a.b+c@Ex-1.test.": "ask ***@Ex-1.test.",
        "a@b.c_d@e.f": "***@b.c***@e.f",
        "@word x@host\né": "@word x@host\né",
    }
    assert_maps_values(spark, text.redact_addresses, cases)


def test_split_record_parses_csv_and_returns_null_on_malformed_quotes(spark):
    cases = {
        "a,, b\\": ["a", "", " b\\"],
        '"a,""b""\n",': ['a,"b"\n', ""],
        '"open': None,
        'st"ray': None,
    }
    assert_maps_values(spark, csv.split_record, cases)
