"""Queries for feature binning and weight-of-evidence (WoE) encoding."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.frames import measure, project
from riskloom.functions.sql import literal
from riskloom.functions.times import MICROS_PER_DAY, utc_month
from riskloom.modeling.features import (
    build_binning_tables,
    aggregate_customer_class_counts,
    fit_woe,
)
from riskloom.modeling.scoring import load_deployed_woe
from riskloom.operators import binning, woe
from riskloom.operators.cleaning import standardize_categories
from riskloom.operators.customers import join_customers
from riskloom.operators.partitioning import spread
from riskloom.operators.woe import WoeEncoder
from riskloom.schema import ROLES
from riskloom.sources.sinks import write_table
from riskloom.sources.tables import load_table
from riskloom.storage import join, materialize, new_folder, stage_parquet


def _load_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "payments")


def woe_iv_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the WoE and information value of every category in the payments table."""
    return woe.compute_woe_iv(
        _load_payments(spark, data_dir), ROLES.categories, ROLES.target
    )


def supervised_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit up to five bins per numeric feature against the fraud label, evaluating every split point."""
    payments_df = _load_payments(spark, data_dir)
    return binning.fit_supervised_bins(
        build_binning_tables(payments_df, aggregate_customer_class_counts(payments_df)),
        ROLES.numeric_features,
    )


def approx_supervised_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit approximate supervised bins per numeric feature from a bounded set of candidate splits."""
    payments_df = _load_payments(spark, data_dir)
    binning_tables = build_binning_tables(
        payments_df, materialize(aggregate_customer_class_counts(payments_df))
    )
    return binning.fit_approximate_bins(binning_tables, ROLES.numeric_features)


def woe_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the WoE encoder for all thirteen features, and return its bins."""
    payments_df = _load_payments(spark, data_dir)
    encoder = fit_woe(payments_df, aggregate_customer_class_counts(payments_df))
    encoder.save(new_folder(spark, "encoder"))
    return encoder.describe()


def information_value_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the thirteen WoE-encoded features by information value."""
    payments_df = _load_payments(spark, data_dir)
    return woe.rank_by_information_value(
        fit_woe(payments_df, aggregate_customer_class_counts(payments_df)).bins
    )


def woe_binning(spark: SparkSession, data_dir: str) -> DataFrame:
    """WoE-encode each payment's thirteen features, write the result to CSV and return it."""
    required_columns = [
        ROLES.key,
        ROLES.customer,
        *ROLES.categories,
        *ROLES.numbers,
        ROLES.target,
    ]
    payments_df = _load_payments(spark, data_dir).select(*required_columns)
    customers_df = materialize(aggregate_customer_class_counts(payments_df))
    enriched_df = join_customers(
        spread(payments_df, [ROLES.key]), customers_df.drop("good", "bad")
    )
    encoded_df = fit_woe(payments_df, customers_df).transform(enriched_df)
    staged_df = stage_parquet(
        encoded_df.select(ROLES.key, *ROLES.woe_features, ROLES.target), "woe-columns"
    )
    write_table(staged_df, join(new_folder(spark, "woe"), "woe_columns.csv"))
    return staged_df


def woe_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment's categorical features with a ``_woe`` column added for each."""
    payments_df = _load_payments(spark, data_dir)
    encoder = WoeEncoder(ROLES.categories).fit(payments_df, ROLES.target)
    return encoder.transform(
        payments_df.select(ROLES.key, *ROLES.categories), suffix="_woe"
    )


def woe_out_of_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """WoE-encode all payments with an encoder fitted only on those before the latest UTC month."""
    payments_df = _load_payments(spark, data_dir)
    cutoff_micros_expr = (
        f"unix_date({utc_month(f'max({ROLES.time})')}) * {MICROS_PER_DAY}"
    )
    train_filter = f"{ROLES.time} < timestamp_micros({literal(measure(payments_df, {'month': cutoff_micros_expr})['month'])})"
    encoder = WoeEncoder(ROLES.categories, ROLES.numbers).fit(
        payments_df.filter(train_filter), ROLES.target
    )
    feature_exprs = {name: name for name in (*ROLES.categories, *ROLES.numbers)}
    return encoder.transform(
        project(payments_df, [ROLES.key], {"in_fit": train_filter, **feature_exprs})
    )


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the categories missing from the deployed encoder, with payment counts and first-seen times."""
    payments_df = standardize_categories(
        _load_payments(spark, data_dir), ROLES.categories
    )
    agg_exprs = {"payment_count": "count(*)", "first_seen": f"min({ROLES.time})"}
    return load_deployed_woe(spark, data_dir).unseen(
        payments_df, agg_exprs, keep=[ROLES.time]
    )
