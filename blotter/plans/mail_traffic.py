"""Mail volume by sender and recipient, based on the extracted Date, From and To headers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, isnotnull

from blotter.functions.messages import addresses, first_address, sent_at
from blotter.operators import rolling
from blotter.operators.columns import with_columns_once
from blotter.operators.components import connected_components
from blotter.operators.skew import join_lookup
from blotter.sources.tables import read_table
from blotter.workspace import materialize


def count_address_pairs(messages: DataFrame) -> DataFrame:
    """Return ``n_messages`` per ``sender`` and ``recipient``. Duplicate addresses within a header count once."""
    return (
        with_columns_once(messages, sender=first_address(col("from_header")))
        .filter(isnotnull("sender"))
        .select("sender", explode(addresses(col("to_header"))).alias("recipient"))
        .groupBy("sender", "recipient")
        .agg(count("*").alias("n_messages"))
    )


def sender_recipient_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per sender-recipient pair."""
    return count_address_pairs(read_table(spark, data_dir, "mail_messages"))


def correspondent_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the sender-recipient graph, each identified by its minimum address."""
    edges = sender_recipient_counts(spark, data_dir).select("sender", "recipient")
    members = materialize(connected_components(edges), "correspondents")
    groups = members.groupBy("component").agg(
        F.min("node").alias("group_address"), count("*").alias("group_size")
    )
    return join_lookup(members, groups, "component").selectExpr(
        "node AS address", "group_address", "group_size"
    )


def top_sender_series(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return daily (UTC) message counts and rolling averages for the top ``k`` senders of the latest 30 days."""
    messages = with_columns_once(
        read_table(spark, data_dir, "mail_messages"),
        sent_at=sent_at(col("date_header")),
        sender=first_address(col("from_header")),
    ).filter(isnotnull("sender"))
    recent_messages = rolling.filter_trailing_days(
        messages, "sent_at", rolling.DEFAULT_REPORT_WINDOW.lookback_days
    )
    series = rolling.top_series(
        rolling.daily_counts(recent_messages, "sent_at", "sender"), "sender", k
    )
    return series.selectExpr(
        "day AS mail_date", "sender", "daily_count", "rolling_avg AS rolling_avg_7d"
    )
