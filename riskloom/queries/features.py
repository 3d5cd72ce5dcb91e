"""Queries that derive customer and payment features."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.frames import assign
from riskloom.functions.sql import literal
from riskloom.operators import customers
from riskloom.operators.cleaning import add_date_parts
from riskloom.operators.encoding import LabelEncoder, OneHotEncoder
from riskloom.operators.scaling import fit_winsorizer
from riskloom.plans.features import build_features
from riskloom.plans.refresh import RfmsStore
from riskloom.schema import CALENDAR_COLUMNS, CLEAN_TRANSACTION_SCHEMA, ROLES
from riskloom.sources.sinks import write_table
from riskloom.sources.tables import load_table
from riskloom.storage import join, materialize, new_folder

REFRESH_HOURS = 168


def _load_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "payments")


def customer_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sum, mean, count and standard deviation of amounts per customer, and write them as CSV."""
    aggregates = materialize(
        customers.compute_customer_aggregates(_load_payments(spark, data_dir)).drop(
            "payment_count"
        )
    )
    write_table(
        aggregates, join(new_folder(spark, "customers"), "customer_aggregates.csv")
    )
    return aggregates


def attach_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each payment to its customer's aggregates."""
    payments = _load_payments(spark, data_dir).select(
        ROLES.key, ROLES.customer, ROLES.amount
    )
    return customers.join_customers(
        payments, materialize(customers.compute_customer_aggregates(payments))
    )


def temporal_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the local hour, day, month and year of every raw row; invalid timestamps yield nulls."""
    return add_date_parts(
        load_table(spark, data_dir, "raw_transactions"), ROLES.time
    ).select(ROLES.key, *CALENDAR_COLUMNS)


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode product category and channel, and save the encoder for reuse."""
    payments = _load_payments(spark, data_dir).select(ROLES.key, *ROLES.one_hot)
    encoder = OneHotEncoder.fit(payments, ROLES.one_hot)
    encoder.save(new_folder(spark, "encoder"))
    return encoder.add_flags(payments).drop(*ROLES.one_hot)


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode currency, country and provider as consecutive integers, and save the encoder for reuse."""
    payments = _load_payments(spark, data_dir).select(ROLES.key, *ROLES.label_coded)
    encoder = LabelEncoder.fit(payments, ROLES.label_coded)
    encoder.save(new_folder(spark, "encoder"))
    return encoder.transform(payments)


def winsorize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip the numeric payment columns to their exact 1st and 99th percentiles."""
    payments = _load_payments(spark, data_dir).select(ROLES.key, *ROLES.numbers)
    return fit_winsorizer(payments, ROLES.numbers).transform(payments)


def approx_winsorize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip amounts and values to their approximate 1st and 99th percentiles, and add the bounds as columns."""
    columns = (ROLES.amount, ROLES.value)
    payments = _load_payments(spark, data_dir).select(ROLES.key, *columns)
    winsorizer = fit_winsorizer(payments, columns, approximate=True)
    bounds = {}
    for name in columns:
        bounds[f"{name}_low"] = f"double({literal(winsorizer[name].clip_low)})"
        bounds[f"{name}_high"] = f"double({literal(winsorizer[name].clip_high)})"
    return assign(winsorizer.transform(payments), bounds)


def _scale(spark: SparkSession, data_dir: str, mode: str) -> DataFrame:
    payments = _load_payments(spark, data_dir).select(
        ROLES.key, ROLES.customer, *ROLES.numbers
    )
    aggregates = materialize(customers.compute_customer_aggregates(payments))
    scaler = customers.fit_feature_scaler(payments, aggregates, mode=mode)
    scaler.save(spark, join(new_folder(spark, "scaler"), f"{mode}.json"))
    return scaler.transform(
        customers.join_customers(payments, aggregates).drop(ROLES.customer)
    )


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the seven numeric features to zero mean and unit variance, and save the scaler for reuse."""
    return _scale(spark, data_dir, "standard")


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the seven numeric features to [0, 1], and save the scaler for reuse."""
    return _scale(spark, data_dir, "minmax")


def customer_rfms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency, frequency, monetary value and severity (RFMS) for each customer."""
    return customers.compute_customer_rfms(_load_payments(spark, data_dir)).drop(
        "payment_count"
    )


def normalize_rfms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the RFMS metrics for clustering, and save the scaler for reuse."""
    normalized, scaler = customers.compute_normalized_rfms(
        _load_payments(spark, data_dir)
    )
    scaler.save(spark, join(new_folder(spark, "scaler"), "rfms.json"))
    return normalized.drop("payment_count")


def rfms_box_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics, including outliers, for each RFMS metric before and after normalization."""
    return customers.compute_rfms_box_statistics(_load_payments(spark, data_dir))


def attach_rfms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each payment to its customer's normalized RFMS metrics."""
    payments = _load_payments(spark, data_dir)
    normalized, _ = customers.compute_normalized_rfms(payments)
    return customers.join_customers(
        payments.select(ROLES.key, ROLES.customer, ROLES.target), normalized
    )


def refresh_rfms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize an RFMS store from older payments, then incrementally merge those recorded in the last week."""
    payments = _load_payments(spark, data_dir)
    (cutoff,) = payments.selectExpr(
        f"unix_micros(max(recorded_at)) - {REFRESH_HOURS * 3_600_000_000}"
    ).first()
    is_new = f"recorded_at > timestamp_micros({literal(cutoff)})"
    store = RfmsStore(spark, new_folder(spark, "rfms"))
    store.merge(payments.filter(f"NOT {is_new}"))
    store.merge(payments.filter(is_new))
    return store.read()


def feature_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish the 30-column feature table with its auxiliary tables, and return it."""
    payments = _load_payments(spark, data_dir).select(*CLEAN_TRANSACTION_SCHEMA)
    return build_features(payments, new_folder(spark, "features")).table
