"""Messenger analyses: circles of correspondents, and the daily summary kept in a warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, greatest, least

from tallywell.operators.components import connected_components
from tallywell.operators.joins import with_group_totals
from tallywell.session import materialize
from tallywell.sources.warehouse import JdbcPartitioning, Warehouse

# For a catalog warehouse. A database behind JDBC needs the same query in its own dialect.
DAILY_SUMMARY_QUERY = """
    SELECT date_from_unix_date(int(floor(unix_seconds(time) / 86400))) AS day,
           count(*) AS messages,
           count(DISTINCT user_id) AS senders,
           count(DISTINCT receiver_id) AS receivers
    FROM message_actions
    GROUP BY 1
"""


def mutual_contact_components(messages: DataFrame) -> DataFrame:
    """Each user's circle: everyone they reach through pairs who have written to each other."""
    ends = ("user_id", "receiver_id")
    pairs = messages.groupBy(least(*ends).alias("a"), greatest(*ends).alias("b"))
    pairs = materialize(pairs.agg(expr("min(user_id) < max(user_id) AS is_mutual")))
    users = (
        pairs.selectExpr("explode(array(a, b)) AS user_id", "is_mutual")
        .groupBy("user_id")
        .agg(count_if("is_mutual").alias("mutual_contacts"))
    )
    components = connected_components(pairs.filter("is_mutual").select("a", "b"))
    members = with_group_totals(
        components.toDF("user_id", "component"),
        ["component"],
        {"circle_id": F.min("user_id"), "circle_size": count("*")},
        salted=True,
    )
    return users.join(members, "user_id", "left").selectExpr(
        "user_id",
        "coalesce(circle_id, user_id) AS circle_id",
        "coalesce(circle_size, 1) AS circle_size",
        "mutual_contacts",
    )


def run_warehouse_load(
    warehouse: Warehouse,
    query: str,
    table: str,
    day: str = "day",
    split: JdbcPartitioning | None = None,
) -> DataFrame:
    """Load a warehouse query's result into ``table``, replacing its days, and read it back."""
    rows = warehouse.read_query(query, split)
    warehouse.load_days(rows, table, day)
    return warehouse.read_query(f"SELECT * FROM {table}", split).select(*rows.columns)
