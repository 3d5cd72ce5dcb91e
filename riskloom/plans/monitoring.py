"""Monitor a saved model over time with point-in-time backtests and feature drift reports."""

from functools import partial

from pyspark.sql import DataFrame

from riskloom import storage
from riskloom.concurrency import run_concurrently
from riskloom.functions.frames import (
    aggregate,
    assign,
    collect_bounded,
    unpivot_columns,
    project,
)
from riskloom.functions.sql import ident, literal
from riskloom.functions.times import MICROS_PER_DAY, utc_month
from riskloom.modeling.features import FeatureEncoder
from riskloom.modeling.scoring import load_bins, load_model
from riskloom.operators.cleaning import standardize_categories
from riskloom.operators.customers import compute_customer_aggregates
from riskloom.operators.joins import join_lookup
from riskloom.operators.metrics import CONFUSION_COLUMNS, RATE_EXPRS, evaluate
from riskloom.operators.ordering import running_aggregates
from riskloom.operators.woe import EPSILON
from riskloom.schema import AGGREGATE_COLUMNS, ARRIVAL_TIME_COLUMN, require_columns
from riskloom.sources.sinks import publish_table, write_report

_POINT_IN_TIME_COLUMNS = ("known_payments", "known_recency")
# Timestamps span the years 1 to 9999.
_MAX_MONTHS = 12 * 9999


def backtest(
    payments: DataFrame,
    model_dir: str,
    output_dir: str,
    arrival_column: str = ARRIVAL_TIME_COLUMN,
) -> DataFrame:
    """Score each payment into ``scores.parquet`` as if the ledger ended with its arrival.

    Scoring a whole ledger lets a customer's later payments shape the features of earlier ones,
    which flatters the model. Here only payments that arrived no later count. ``quality.parquet``
    has the metrics for each UTC month of arrival, and over all under a null ``month_start``.
    """
    model = load_model(payments.sparkSession, model_dir)
    roles = model.roles
    require_columns(payments, roles.key, roles.target, arrival_column)
    profiles = _build_point_in_time_profiles(payments, model.encoder, arrival_column)
    scored = model.score_payments(
        payments, profiles, on=[arrival_column], keep=_POINT_IN_TIME_COLUMNS
    )
    columns = [
        roles.key,
        roles.customer,
        roles.target,
        *_POINT_IN_TIME_COLUMNS,
        "probability",
        "prediction",
    ]
    with_month = project(
        scored, columns, {"month_start": utc_month(ident(arrival_column))}
    )
    scores = publish_table(with_month, storage.join(output_dir, "scores.parquet"))

    evaluations = [
        partial(evaluate, scores, "probability", roles.target, group_by)
        for group_by in (["month_start"], [])
    ]
    monthly_metrics, overall_metrics = run_concurrently(
        payments.sparkSession, evaluations
    )
    all_months = (
        scores.select("month_start")
        .distinct()
        .join(monthly_metrics, "month_start", "left")
    )
    report = all_months.fillna(0, [*CONFUSION_COLUMNS, *RATE_EXPRS]).unionByName(
        overall_metrics, allowMissingColumns=True
    )
    write_report(
        report.orderBy("month_start"), storage.join(output_dir, "quality.parquet")
    )
    return project(scores, columns)


def write_drift_report(
    payments: DataFrame, model_dir: str, output_dir: str
) -> DataFrame:
    """Write the population stability index (PSI) per encoded feature and UTC month to ``drift.parquet``.

    Each month's distribution over the model's bins is compared with a baseline of all earlier months,
    so the first month has no row. Null and unmatched values share one extra bin. A PSI above about
    0.25 is a common threshold for retraining.
    """
    bin_counts = storage.materialize(_compute_bin_counts(payments, model_dir))
    months = sorted(
        row.month
        for row in collect_bounded(
            bin_counts.select("month").distinct(), _MAX_MONTHS, "months"
        )
    )
    report_month_expr = f"explode(filter(cast({literal(months[1:])} AS array<date>), start -> start >= month))"
    comparison_counts = aggregate(
        assign(bin_counts, {"month_start": report_month_expr}),
        ["feature", "month_start", "bin"],
        {
            "own": "sum(if(month = month_start, n, 0))",
            "earlier": "sum(if(month < month_start, n, 0))",
        },
    )
    window = "OVER (PARTITION BY feature, month_start)"
    report = aggregate(
        assign(
            comparison_counts,
            {"p": f"own / sum(own) {window}", "q": f"earlier / sum(earlier) {window}"},
        ),
        ["feature", "month_start"],
        {
            "payment_count": "sum(own)",
            "baseline_count": "sum(earlier)",
            "unmatched_count": "sum(if(bin = 0, own, 0))",
            "stability_index": f"sum((p - q) * ln((p + {literal(EPSILON)}) / (q + {literal(EPSILON)})))",
        },
    )
    return publish_table(report, storage.join(output_dir, "drift.parquet"))


def _build_point_in_time_profiles(
    payments: DataFrame, encoder: FeatureEncoder, arrival_column: str
) -> DataFrame:
    """Compute each customer's encoded features as of each of their payment arrival times.

    Running aggregates are range-partitioned, so neither a skewed customer key nor the global running
    maximum of event time is processed in a single task.
    """
    roles = encoder.roles
    amount = ident(roles.amount)
    max_time_expr = f"unix_micros(max({ident(roles.time)}))"
    scaled_amount, scaled_value = (
        encoder.scaler[name].expression(ident(name))
        for name in (roles.amount, roles.value)
    )
    sum_exprs = {
        "frequency": "count(*)",
        "amounts": f"count({amount})",
        "total": f"sum(double({amount}))",
        "squares": f"sum(pow({amount}, 2))",
        "scaled_total": f"sum({scaled_amount})",
        "scaled_values": f"count({scaled_value})",
        "scaled_value_total": f"sum({scaled_value})",
    }
    min_max_exprs = {
        "lowest": f"min({amount})",
        "highest": f"max({amount})",
        "last_time": max_time_expr,
    }
    agg_functions = dict.fromkeys(sum_exprs, "sum") | {
        "lowest": "min",
        "highest": "max",
        "last_time": "max",
    }
    arrivals = aggregate(
        payments,
        [roles.customer, arrival_column],
        sum_exprs | min_max_exprs | {"payment_count": "count(*)"},
    )
    arrivals = storage.stage_parquet(arrivals, "arrivals")

    with_customer = arrivals.filter(f"{ident(roles.customer)} IS NOT NULL")
    max_event_times = aggregate(
        arrivals, [arrival_column], {"clock": "max(last_time)", "_rows": "count(*)"}
    )
    histories, reference_times = run_concurrently(
        payments.sparkSession,
        [
            partial(
                running_aggregates,
                with_customer,
                [roles.customer],
                [arrival_column],
                agg_functions,
            ),
            lambda: storage.materialize(
                running_aggregates(
                    max_event_times, [], [arrival_column], {"clock": "max"}
                )
            ),
        ],
    )
    recency = f"(clock - last_time) DIV {MICROS_PER_DAY}"
    variance = "greatest(squares - total * total / amounts, 0D) / (amounts - 1)"
    feature_exprs = {
        "total_transaction_amount": "coalesce(total, 0D)",
        "avg_transaction_amount": "try_divide(total, amounts)",
        "transaction_count": "amounts",
        "std_transaction_amount": f"if(lowest < highest, sqrt({variance}), 0D)",
        "recency": recency,
        "monetary": "coalesce(scaled_total, 0D)",
        "severity": "try_divide(scaled_value_total, scaled_values)",
        "known_payments": "frequency",
        "known_recency": recency,
    }
    joined = join_lookup(
        histories,
        reference_times,
        [arrival_column],
        fact_count="_rows",
        salt_by=[roles.customer],
    )
    features = project(
        joined,
        [roles.customer, arrival_column, "payment_count", "frequency"],
        feature_exprs,
    )
    return storage.stage_parquet(encoder.encode_measures(features), "known-profiles")


def _compute_bin_counts(payments: DataFrame, model_dir: str) -> DataFrame:
    """Count payments by feature, month and bin (0 for null or unmatched), avoiding a payment-level customer join."""
    roles, scaler, woe = load_bins(payments.sparkSession, model_dir)
    bin_indexer = woe.numbering()
    with_month = assign(
        standardize_categories(payments, roles.categories),
        {"month": utc_month(ident(roles.time))},
    )
    with_month = with_month.filter("month IS NOT NULL")
    payment_bins = assign(
        bin_indexer.transform(scaler.transform(with_month)), {"n": "1L"}
    )
    customer_bins = bin_indexer.transform(
        scaler.transform(compute_customer_aggregates(payments, roles))
    )
    monthly_bins = aggregate(
        with_month, [roles.customer, "month"], {"n": "count(*)"}
    ).join(customer_bins, roles.customer, "left")
    by_payment, by_customer = (
        unpivot_columns(df, features, "bigint", ["month", "n"], ("feature", "bin"))
        for df, features in (
            (payment_bins, roles.categories + roles.numbers),
            (monthly_bins, AGGREGATE_COLUMNS),
        )
    )
    binned = by_payment.union(by_customer.fillna(0, ["bin"]))
    return aggregate(binned, ["feature", "month", "bin"], {"n": "sum(n)"})
