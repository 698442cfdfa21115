"""Entity resolution, rule learning, change prediction and anomaly detection on customer data."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stageloom.functions.text import trim_and_lower_ascii, is_email
from stageloom.operators import learning, unusual_changes
from stageloom.operators.linking import link_keys
from stageloom.queries.shop import GUEST_ID, KEY, ShopDataset
from stageloom.session import ScratchSpace

_PREDICTION_CUTOFF = datetime(2024, 5, 1, tzinfo=UTC)


def link_rekeyed_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link the IDs of re-registered customers by shared ``c_customer_sk`` or email address."""
    shop = ShopDataset(spark, data_dir)
    records = shop.read("customer_exports").filter(~F.col(KEY).isin("", GUEST_ID))
    email = trim_and_lower_ascii("c_email_address")
    identifiers = [F.col("c_customer_sk"), F.when(is_email(email), email)]
    with ScratchSpace() as scratch:
        return shop.write("people", link_keys(records, KEY, identifiers, scratch))


def learn_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn range and category rules from the history and count violations per pending batch."""
    shop = ShopDataset(spark, data_dir)
    history = shop.read("customer_history")
    rules = [
        *learning.learn_ranges(history, ["c_acctbal", "c_birth_year"]),
        *learning.learn_categories(
            history, ["c_salutation", "c_preferred_cust_flag", "c_mktsegment"]
        ),
    ]
    return learning.count_unusual_values(
        shop.read("customer_batches"), "created_by", rules
    )


def predict_customer_change(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = _PREDICTION_CUTOFF,
    days: int = 61,
) -> DataFrame:
    """Estimate the probability that each customer changes within ``days`` days after ``cutoff``.

    Useful for planning refreshes and forecasting the growth of the history table.
    """
    history = ShopDataset(spark, data_dir).read("customer_history")
    return learning.estimate_change_probabilities(history, KEY, cutoff, days)


def score_unusual_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each pending row's change to catch bad exports before loading.

    ``score`` is the surprisal in bits. ``is_unusual`` flags a change type that is historically
    rare for its column, or that occurs in the row's batch at ``batch_excess`` times the
    historical rate. ``column_name`` and ``change_kind`` identify the change. All such rows are
    flagged; ``is_alarm`` is set only on the last one per customer and batch.
    """
    shop = ShopDataset(spark, data_dir)
    history = shop.read("customer_history")
    model = unusual_changes.fit_change_model(history, KEY)
    return unusual_changes.score_changes(
        shop.read("customer_batches"), history, KEY, model
    )
