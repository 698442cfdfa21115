"""PII protection for cases where dropping columns is insufficient or loses too much data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stageloom.functions.text import (
    count_emails,
    empty_to_null,
    contains_email,
    redact_addresses,
)
from stageloom.operators.skew import build_key_set

_AES_256_KEY_BYTES = 32


def pseudonymize(value: Column, salt: str) -> Column:
    """Return a salted SHA-256 hash as a deterministic pseudonym, or null for null or empty input."""
    return F.sha2(F.concat(F.lit(salt), empty_to_null(value)), 256)


def encrypt(value: Column, key: bytes) -> Column:
    """Encrypt with AES-256-GCM, using a fresh nonce per value.

    The output is a 12-byte nonce, the ciphertext and a 16-byte tag. The key appears as a literal
    in the query plan, so treat plans and event logs as secrets too.
    """
    return F.aes_encrypt(value, _key(key), F.lit("GCM"))


def decrypt(ciphertext: Column, key: bytes) -> Column:
    """Decrypt ``encrypt`` output to a string. Fails on a wrong key or modified ciphertext."""
    return F.aes_decrypt(ciphertext, _key(key), F.lit("GCM")).cast("string")


def _key(key: bytes) -> Column:
    if len(key) != _AES_256_KEY_BYTES:
        raise ValueError(f"the key must have {_AES_256_KEY_BYTES} bytes")
    return F.lit(key)


def redact_free_text(df: DataFrame, column: str) -> DataFrame:
    """Redact email addresses in ``column``, keeping the domain, and count them in ``n_redacted``."""
    return df.withColumns(
        {"n_redacted": count_emails(column), column: redact_addresses(column)}
    )


def count_pii_values(df: DataFrame, column: str, names: DataFrame) -> DataFrame:
    """Count PII among the non-empty values of ``column``, grouped by all other columns.

    Of the ``n_values`` in each group, ``n_emails`` contain an email address and ``n_names`` exactly
    match an entry in the single-column DataFrame ``names``.
    """
    group_columns = [name for name in df.columns if name != column]
    flagged = build_key_set(column, names.toDF(column)).mark(
        df.filter(F.col(column) != ""), "__is_name"
    )
    return flagged.groupBy(*group_columns).agg(
        F.count("*").alias("n_values"),
        F.count_if(contains_email(F.col(column))).alias("n_emails"),
        F.count("__is_name").alias("n_names"),
    )


def flag_small_groups(
    people: DataFrame, quasi_identifiers: Sequence[str], min_size: int
) -> DataFrame:
    """Check k-anonymity: count ``n_people`` per group and flag those below ``min_size`` as ``at_risk``."""
    group_sizes = people.groupBy(*quasi_identifiers).agg(F.count("*").alias("n_people"))
    return group_sizes.withColumn("at_risk", F.col("n_people") < min_size)


def sample_keys(df: DataFrame, key: str, keys_per_256: int) -> DataFrame:
    """Sample about ``keys_per_256`` of every 256 keys, keeping all rows for each sampled key.

    Sampling is based on the key's hash, so the same keys are selected across tables and runs.
    """
    first_byte = F.conv(F.substring(F.sha2(key, 256), 1, 2), 16, 10).cast("int")
    return df.filter(first_byte < keys_per_256)
