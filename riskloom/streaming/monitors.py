"""Monitoring tables updated incrementally from the payments stream.

Spark's state store holds the running aggregates, and each micro-batch is versioned by its batch ID,
so replays after a restart are idempotent. Payments can arrive weeks late and must still be counted,
so there are no watermarks: the state has one row per customer, day or category.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskloom import storage
from riskloom.functions.frames import aggregate, assign, unpivot_columns
from riskloom.functions.sql import ident, literal
from riskloom.functions.times import to_local_timestamp
from riskloom.operators.binning import add_class_indicators
from riskloom.operators.customers import amount_aggregate_exprs, aggregate_by_customer
from riskloom.operators.metrics import default_rate
from riskloom.operators.woe import add_woe
from riskloom.schema import AGGREGATE_COLUMNS, ROLES, Roles
from riskloom.sources.keyed_table import KeyedTable
from riskloom.streaming.runner import AVAILABLE_NOW_TRIGGER, cached, start


def customer_table(
    spark: SparkSession, output_dir: str, roles: Roles = ROLES
) -> KeyedTable:
    """Return the table of amount aggregates and latest payment time per customer."""
    metric_schema = dict.fromkeys(AGGREGATE_COLUMNS, "double") | {
        "transaction_count": "bigint",
        "last_time": "timestamp",
    }
    schema = {roles.customer: "string", **metric_schema}
    return KeyedTable(
        spark, storage.join(output_dir, "customers"), schema, [roles.customer]
    )


def start_customer_aggregates(
    payments_df: DataFrame,
    output_dir: str,
    roles: Roles = ROLES,
    trigger: Mapping = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Upsert each micro-batch's updated customer aggregates into :func:`customer_table`."""
    spark = payments_df.sparkSession
    agg_exprs = amount_aggregate_exprs(ident(roles.amount)) | {
        "last_time": f"max({ident(roles.time)})"
    }
    update_writer = aggregate_by_customer(
        payments_df, agg_exprs, roles
    ).writeStream.outputMode("update")
    writer = update_writer.foreachBatch(customer_table(spark, output_dir, roles).upsert)
    return start(spark, writer, output_dir, trigger, large_state=True)


def daily_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table of default rates per local calendar day."""
    count_schema = dict.fromkeys(
        ("payment_count", "labelled_count", "fraud_count"), "bigint"
    )
    schema = {"local_date": "date", **count_schema, "default_rate": "double"}
    return KeyedTable(spark, storage.join(output_dir, "days"), schema, ["local_date"])


def start_default_rate(
    payments_df: DataFrame,
    output_dir: str,
    roles: Roles = ROLES,
    trigger: Mapping = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Upsert each micro-batch's updated default rates into :func:`daily_table`, keyed by payment start date."""
    spark = payments_df.sparkSession
    dated_df = assign(
        payments_df,
        {"local_date": f"date({to_local_timestamp(ident(roles.time), roles.zone)})"},
    )
    update_writer = default_rate(
        dated_df, roles.target, ["local_date"]
    ).writeStream.outputMode("update")
    return start(
        spark,
        update_writer.foreachBatch(daily_table(spark, output_dir).upsert),
        output_dir,
        trigger,
    )


def woe_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table of weight of evidence (WoE) and information value (IV) per category."""
    key_schema = {"feature": "string", "category": "string"}
    metric_schema = {"good": "bigint", "bad": "bigint", "woe": "double", "iv": "double"}
    return KeyedTable(
        spark,
        storage.join(output_dir, "woe"),
        key_schema | metric_schema,
        list(key_schema),
    )


def start_woe(
    payments_df: DataFrame,
    output_dir: str,
    roles: Roles = ROLES,
    trigger: Mapping = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Overwrite :func:`woe_table` after each micro-batch, since new totals change every WoE value."""
    table = woe_table(payments_df.sparkSession, output_dir)
    indicators_df = add_class_indicators(payments_df, roles.target)
    unpivoted_df = unpivot_columns(
        indicators_df,
        roles.categories,
        "string",
        ["good", "bad"],
        ("feature", "category"),
    )
    counts_df = aggregate(
        unpivoted_df, ["feature", "category"], {"good": "sum(good)", "bad": "sum(bad)"}
    )

    def write_snapshot(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            # Any single feature covers every labelled payment when its null category is included.
            population_df = batch_df.filter(f"feature = {literal(roles.categories[0])}")
            table.replace(
                add_woe(batch_df.filter("category IS NOT NULL"), population_df),
                batch_id,
            )

    writer = counts_df.writeStream.outputMode("complete").foreachBatch(write_snapshot)
    return start(payments_df.sparkSession, writer, output_dir, trigger)
