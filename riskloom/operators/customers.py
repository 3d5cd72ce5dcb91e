"""Per-customer metrics: amount aggregates and RFMS (recency, frequency, monetary value, severity).

All support partial aggregation, so even a skewed customer with a third of the payments shuffles
only one row per input partition.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from riskloom.concurrency import run_concurrently
from riskloom.functions.frames import aggregate, assign, project
from riskloom.functions.sql import ident
from riskloom.functions.times import whole_days_between
from riskloom.operators.boxplots import compute_box_statistics
from riskloom.operators.joins import join_lookup
from riskloom.operators.scaling import Scaler, fit_clipped_scaler, fit_scaler
from riskloom.schema import AGGREGATE_COLUMNS, RFMS_COLUMNS, ROLES, Roles
from riskloom.storage import materialize


def amount_aggregate_exprs(amount: str, over: str = "") -> dict[str, str]:
    """Return sum, mean, count and sample stddev expressions for amounts, per group or window clause ``over``.

    Identical amounts have a standard deviation of exactly 0, regardless of how partial aggregates are merged.
    """
    varies = f"min({amount}) {over} < max({amount}) {over}"
    return {
        "total_transaction_amount": f"coalesce(sum({amount}) {over}, 0D)",
        "avg_transaction_amount": f"avg({amount}) {over}",
        "transaction_count": f"count({amount}) {over}",
        "std_transaction_amount": f"if({varies}, stddev_samp({amount}) {over}, 0D)",
    }


def activity_aggregate_exprs(
    time: str, amount: str, value: str, over: str = ""
) -> dict[str, str]:
    """Return expressions for frequency, monetary value, severity and the ``last_time`` used to derive recency."""
    return {
        "last_time": f"max({time}) {over}",
        "frequency": f"count(*) {over}",
        "monetary": f"coalesce(sum({amount}) {over}, 0D)",
        "severity": f"avg({value}) {over}",
    }


def aggregate_by_customer(
    payments: DataFrame, aggs: Mapping[str, str], roles: Roles = ROLES
) -> DataFrame:
    """Compute the aggregates and ``payment_count`` per customer, excluding payments with a null customer key."""
    valid_df = payments.filter(f"{ident(roles.customer)} IS NOT NULL")
    return aggregate(valid_df, [roles.customer], {**aggs, "payment_count": "count(*)"})


def add_recency(customers: DataFrame, source_df: DataFrame, time_col: str) -> DataFrame:
    """Replace ``last_time`` with ``recency``: whole days from it to the latest ``time_col`` in ``source_df``."""
    latest_time = aggregate(
        source_df, [], {"latest": f"max({ident(time_col)})"}
    ).scalar()
    with_latest = customers.withColumn("_latest", latest_time)
    return assign(
        with_latest, {"recency": whole_days_between("last_time", "_latest")}
    ).drop("last_time", "_latest")


def compute_customer_aggregates(payments: DataFrame, roles: Roles = ROLES) -> DataFrame:
    """Compute the sum, mean, count and standard deviation of each customer's amounts."""
    return aggregate_by_customer(
        payments, amount_aggregate_exprs(ident(roles.amount)), roles
    )


def compute_customer_rfms(
    payments: DataFrame, roles: Roles = ROLES, extra: Mapping[str, str] | None = None
) -> DataFrame:
    """Compute recency, frequency, monetary value and severity per customer, plus any ``extra`` aggregates."""
    extra = extra or {}
    aggs = activity_aggregate_exprs(
        ident(roles.time), ident(roles.amount), ident(roles.value)
    )
    customers = add_recency(
        aggregate_by_customer(payments, {**aggs, **extra}, roles), payments, roles.time
    )
    return project(customers, [roles.customer, *RFMS_COLUMNS, *extra, "payment_count"])


def compute_normalized_rfms(
    payments: DataFrame, roles: Roles = ROLES, mode: str = "standard"
) -> tuple[DataFrame, Scaler]:
    """Clip, scale and re-clip the RFMS metrics across customers. Return the result and the fitted scaler."""
    customers = materialize(compute_customer_rfms(payments, roles))
    scaler = fit_clipped_scaler(customers, RFMS_COLUMNS, mode)
    return scaler.transform(customers), scaler


def compute_rfms_box_statistics(payments: DataFrame, roles: Roles = ROLES) -> DataFrame:
    """Compute box plot statistics per RFMS metric across customers, at the ``measured`` and ``normalized`` stages."""
    customers = materialize(compute_customer_rfms(payments, roles))
    scaler = fit_clipped_scaler(customers, RFMS_COLUMNS)
    stage_exprs = {f"measured {name}": name for name in RFMS_COLUMNS}
    stage_exprs |= {
        f"normalized {name}": scaler[name].expression(name) for name in RFMS_COLUMNS
    }
    box_stats = compute_box_statistics(
        project(customers, [], stage_exprs), list(stage_exprs)
    )
    label_exprs = [
        "split(column_name, ' ')[0] AS stage",
        "split(column_name, ' ')[1] AS measure",
    ]
    return box_stats.selectExpr(*label_exprs, *box_stats.columns[1:])


def get_row_key_columns(payments: DataFrame, roles: Roles = ROLES) -> list[str]:
    """Return the columns that identify a payment, so that hashing a row can avoid reading every column."""
    if roles.key not in payments.columns:
        return payments.columns
    return [name for name in (roles.key, roles.time) if name in payments.columns]


def join_customers(
    payments: DataFrame, customers: DataFrame, roles: Roles = ROLES
) -> DataFrame:
    """Join a materialized :func:`aggregate_by_customer` table onto every payment."""
    row_key_cols = get_row_key_columns(payments, roles)
    return join_lookup(
        payments,
        customers,
        [roles.customer],
        fact_count="payment_count",
        salt_by=row_key_cols,
    )


def fit_feature_scaler(
    payments: DataFrame,
    customers: DataFrame,
    roles: Roles = ROLES,
    mode: str = "standard",
    weight: str = "payment_count",
) -> Scaler:
    """Fit a scaler on the numeric payment columns and the customer aggregates, both at payment grain.

    The aggregates are weighted on the customer table, so fitting needs no join.
    """
    payment_scaler, customer_scaler = run_concurrently(
        payments.sparkSession,
        [
            partial(fit_scaler, payments, roles.numbers, mode),
            partial(fit_scaler, customers, AGGREGATE_COLUMNS, mode, weight),
        ],
    )
    return payment_scaler | customer_scaler
