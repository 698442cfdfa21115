"""Point-in-time analytics on the customer history and customer orders."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stageloom.columns import ROW_ID
from stageloom.functions.text import empty_to_null, trim_and_lower_ascii
from stageloom.operators.history import timeline
from stageloom.operators.history.joins import as_of_join, overlap_join
from stageloom.operators.history.snapshots import build_monthly_snapshots
from stageloom.operators.latest import latest_per
from stageloom.plans.mart import StarSchema, publish_star_schema
from stageloom.queries.shop import CUSTOMER_COLUMNS, KEY, ShopDataset

ORDER_COLUMNS = ("order_id", KEY, "ordered_at", "net_paid")

_AS_OF = datetime(2024, 4, 15, tzinfo=UTC)


def current_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's current version and version count."""
    current = timeline.get_current_versions(
        ShopDataset(spark, data_dir).read("customer_history"), KEY
    )
    return current.select(
        *CUSTOMER_COLUMNS, "etl_datetime", "created_by", "n_current", "n_versions"
    )


def customers_as_of(
    spark: SparkSession, data_dir: str, time: datetime = _AS_OF
) -> DataFrame:
    """Return the version of each customer that was valid in the warehouse at ``time``."""
    versions = timeline.get_versions_as_of(
        ShopDataset(spark, data_dir).read("customer_history"), KEY, time
    )
    return versions.select(*CUSTOMER_COLUMNS, "created_by", "valid_from", "valid_to")


def history_to_monthly_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write month-end customer snapshots, partitioned by month."""
    shop = ShopDataset(spark, data_dir)
    snapshots = build_monthly_snapshots(shop.read("customer_history"), KEY)
    return shop.write(
        "months",
        snapshots.select("snapshot_month", *CUSTOMER_COLUMNS, "created_by"),
        by="snapshot_month",
    )


def attribute_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an audit log of attribute changes, flagging those that revert the previous change."""
    changes = timeline.find_attribute_changes(
        ShopDataset(spark, data_dir).read("customer_history"), KEY
    )
    return changes.select(
        ROW_ID, "column_name", KEY, "changed_at", "old_value", "new_value", "is_revert"
    )


def email_domain_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and share of customer transitions between email domains."""
    domain = empty_to_null(trim_and_lower_ascii("c_email_domain"))
    transitions = timeline.compute_value_transitions(
        ShopDataset(spark, data_dir).read("customer_history"), KEY, domain
    )
    return transitions.toDF(
        "from_domain", "to_domain", "n_moves", "n_customers", "share"
    )


def daily_customers_by_segment(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 1, 1),
    last_day: date = date(2024, 6, 30),
) -> DataFrame:
    """Compute the daily customer count and total balance per segment over a date range."""
    history = ShopDataset(spark, data_dir).read("customer_history")
    totals = timeline.compute_daily_totals(
        history, KEY, "c_mktsegment", "c_acctbal", first_day, last_day
    )
    return totals.withColumnsRenamed(
        {"n_keys": "n_customers", "total": "total_balance"}
    )


def orders_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order to the customer version that was valid at order time."""
    shop = ShopDataset(spark, data_dir)
    orders = shop.read("web_orders").select(*ORDER_COLUMNS).distinct()
    attributes = ("c_mktsegment", "c_email_domain", "c_preferred_cust_flag")
    joined = as_of_join(
        orders,
        shop.read("customer_history"),
        KEY,
        "ordered_at",
        "order_id",
        [ROW_ID, *attributes],
    )
    version = F.col("version")
    return joined.select(
        *ORDER_COLUMNS,
        version[ROW_ID].alias("version_row_id"),
        *(version[name].alias(name) for name in attributes),
        "match_status",
    )


def revenue_as_was_as_is(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly revenue by the customer's segment at order time and current segment."""
    shop = ShopDataset(spark, data_dir)
    history = shop.read("customer_history").select(
        KEY, *timeline.TIME_ORDER, "c_mktsegment"
    )
    orders = (
        shop.read("web_orders")
        .select(*ORDER_COLUMNS)
        .dropna(subset="ordered_at")
        .distinct()
    )
    latest = latest_per(history, [KEY], timeline.TIME_ORDER)
    month = F.trunc(F.to_date("ordered_at"), "month").alias("order_month")
    # Pre-aggregate by customer so that hot keys do not skew the second join.
    return (
        as_of_join(orders, history, KEY, "ordered_at", "order_id", ["c_mktsegment"])
        .groupBy(KEY, month, F.col("version.c_mktsegment").alias("segment_then"))
        .agg(F.count("*").alias("n_orders"), F.sum("net_paid").alias("revenue"))
        .join(
            latest.select(KEY, F.col("c_mktsegment").alias("segment_now")), KEY, "left"
        )
        .groupBy("order_month", "segment_then", "segment_now")
        .agg(
            F.sum("n_orders").alias("n_orders"),
            F.coalesce(F.sum("revenue"), F.lit(0))
            .cast("decimal(22,2)")
            .alias("revenue"),
        )
    )


def customer_address_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the customer and address histories on address key and overlapping validity periods."""
    shop = ShopDataset(spark, data_dir)
    address_columns = ("ca_address_sk", "ca_city", "ca_zip", "ca_country")
    customers = shop.read("customer_history").select(
        KEY, *timeline.TIME_ORDER, "c_current_addr_sk"
    )
    addresses = shop.read("address_history").select(
        *timeline.TIME_ORDER, *address_columns
    )
    return overlap_join(
        customers, KEY, "c_current_addr_sk", addresses, "ca_address_sk"
    ).select(
        F.col("left")[ROW_ID].alias("customer_row_id"),
        F.col("right")[ROW_ID].alias("address_row_id"),
        f"left.{KEY}",
        *(f"right.{name}" for name in address_columns),
        "valid_from",
        "valid_to",
    )


def build_order_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the order star schema and return order count and revenue per dimension row."""
    shop = ShopDataset(spark, data_dir)
    customers = shop.workspace.table("mart/customer")
    orders = shop.workspace.table("mart/order")
    star = StarSchema(KEY, "customer_key", "order_id", "ordered_at", ["net_paid"])
    publish_star_schema(
        star, shop.read("customer_history"), shop.read("web_orders"), customers, orders
    )

    aggregations = F.count("*").alias("n_orders"), F.sum("net_paid").alias("revenue")
    sales = orders.read().groupBy(star.surrogate).agg(*aggregations)
    version_columns = ("version_no", star.surrogate, "valid_from", "valid_to")
    measures = (
        F.coalesce(name, F.lit(0)).alias(name) for name in ("n_orders", "revenue")
    )
    customer_sales = customers.read().join(sales, star.surrogate, "left")
    return customer_sales.select(
        KEY, *version_columns, "c_mktsegment", "c_email_domain", *measures
    )
