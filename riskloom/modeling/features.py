"""The feature pipeline for payments, shared by training and all scoring modes."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from riskloom import storage
from riskloom.concurrency import job_pool
from riskloom.functions.frames import assign, project
from riskloom.functions.sql import ident, idents, literal
from riskloom.functions.times import whole_days_between
from riskloom.operators.binning import add_class_indicators
from riskloom.operators.cleaning import add_date_parts
from riskloom.operators.clustering import Candidate
from riskloom.operators.customers import (
    activity_aggregate_exprs,
    add_recency,
    amount_aggregate_exprs,
    compute_customer_rfms,
    fit_feature_scaler,
    aggregate_by_customer,
    get_row_key_columns,
)
from riskloom.operators.imputation import Imputer, medians
from riskloom.operators.joins import join_lookup
from riskloom.operators.partitioning import spread
from riskloom.operators.scaling import Scaler, fit_clipped_scaler
from riskloom.operators.segments import (
    GOOD,
    Segments,
    build_customer_points,
    fit_segments,
)
from riskloom.operators.woe import WoeEncoder
from riskloom.schema import (
    AGGREGATE_COLUMNS,
    RFMS_COLUMNS,
    ROLES,
    SEGMENT_COLUMNS,
    Roles,
    require_columns,
)

# Multiplying by 2^12 + 1 and subtracting twice drops a double's 12 low-order bits (Veltkamp splitting).
_NOISE_SPLIT = 2.0**12 + 1


@dataclass(frozen=True)
class FeatureEncoder:
    """The fitted transformers that convert payments to features. Applying them never refits.

    ``scaler`` standardizes the numeric columns and customer aggregates, which ``woe`` then encodes along
    with the categorical columns. RFMS metrics are computed from the scaled amounts and values,
    normalized by ``rfms_scaler`` and assigned to one of the ``segments``.
    """

    roles: Roles
    scaler: Scaler
    rfms_scaler: Scaler
    woe: WoeEncoder
    segments: Segments

    def transform(
        self,
        payments: DataFrame,
        profiles: DataFrame | None = None,
        on: Sequence[str] = (),
        keep: Sequence[str] = (),
    ) -> DataFrame:
        """Encode the payment columns and join customer ``profiles``, computed from ``payments`` by default.

        The join keys are the customer column and ``on``. ``keep`` lists additional profile columns to include.
        """
        if profiles is None:
            profiles = self.profile_customers(payments)
        join_keys = [self.roles.customer, *on]
        row_keys = get_row_key_columns(payments, self.roles)
        lookup_df = project(
            profiles,
            [
                *join_keys,
                *AGGREGATE_COLUMNS,
                *RFMS_COLUMNS,
                *SEGMENT_COLUMNS,
                *keep,
                "payment_count",
            ],
        )
        joined_df = join_lookup(
            self._weigh(spread(payments, row_keys)),
            lookup_df,
            join_keys,
            "payment_count",
            row_keys,
        )
        filled_df = assign(
            joined_df, {name: f"coalesce({name}, 0D)" for name in AGGREGATE_COLUMNS}
        )
        return self._with_calendar(filled_df)

    def transform_within(self, records: DataFrame, group_col: str) -> DataFrame:
        """Encode the records of each ``group_col`` group independently of all other groups.

        Intended for groups that are known to be small, such as the records of one payload.
        """
        customer_window = (
            f"OVER (PARTITION BY {idents([group_col, self.roles.customer])})"
        )
        latest_time = (
            f"max({ident(self.roles.time)}) OVER (PARTITION BY {ident(group_col)})"
        )
        metric_exprs = self._measures(customer_window)
        metric_exprs["recency"] = whole_days_between(
            metric_exprs.pop("last_time"), latest_time
        )
        return self._with_calendar(self.encode_measures(assign(records, metric_exprs)))

    def profile_customers(
        self, payments: DataFrame, extra_aggs: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Compute each customer's features and ``extra_aggs``, encoding the features before any join."""
        customers = aggregate_by_customer(
            payments, self._measures() | dict(extra_aggs or {}), self.roles
        )
        return storage.materialize(
            self.encode_measures(add_recency(customers, payments, self.roles.time))
        )

    def encode_measures(self, df: DataFrame) -> DataFrame:
        """Encode a DataFrame containing the unscaled customer aggregates and RFMS metrics."""
        return self.segments.transform(self.rfms_scaler.transform(self._weigh(df)))

    def save(self, folder: str) -> None:
        spark = self.woe.bins.sparkSession
        self.woe.save(storage.join(folder, "woe"))
        self.scaler.save(spark, storage.join(folder, "scaler.json"))
        self.rfms_scaler.save(spark, storage.join(folder, "rfms_scaler.json"))
        self.segments.save(spark, storage.join(folder, "segments.json"))
        storage.save_json(spark, storage.join(folder, "roles.json"), asdict(self.roles))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "FeatureEncoder":
        return cls(
            cls.load_roles(spark, folder),
            Scaler.load(spark, storage.join(folder, "scaler.json")),
            Scaler.load(spark, storage.join(folder, "rfms_scaler.json")),
            WoeEncoder.load(spark, storage.join(folder, "woe")),
            Segments.load(spark, storage.join(folder, "segments.json")),
        )

    @staticmethod
    def load_roles(spark: SparkSession, folder: str) -> Roles:
        return Roles(**storage.load_json(spark, storage.join(folder, "roles.json")))

    def _weigh(self, df: DataFrame) -> DataFrame:
        return self.woe.transform(self.scaler.transform(df))

    def _with_calendar(self, df: DataFrame) -> DataFrame:
        return add_date_parts(df, self.roles.time, self.roles.zone)

    def _measures(self, over_clause: str = "") -> dict[str, str]:
        amount, value = (
            self.scaler[name].expression(ident(name))
            for name in (self.roles.amount, self.roles.value)
        )
        return amount_aggregate_exprs(
            ident(self.roles.amount), over_clause
        ) | activity_aggregate_exprs(ident(self.roles.time), amount, value, over_clause)


class FittedFeatures(NamedTuple):
    """A fitted encoder and the intermediate results of fitting it.

    ``customers`` holds the unscaled aggregates and a ``learning_count``, and ``candidates`` holds the
    segment counts that were evaluated.
    """

    encoder: FeatureEncoder
    customers: DataFrame
    candidates: list[Candidate]

    @property
    def profiles(self) -> DataFrame:
        """The encoded customer features, computed without re-aggregating the payments."""
        return self.encoder.encode_measures(self.customers)


def class_totals(roles: Roles = ROLES, learn: str = "true") -> dict[str, str]:
    """Build aggregate expressions counting a customer's ``good`` and ``bad`` payments that match ``learn``."""
    target = ident(roles.target)
    return {
        "good": f"count_if(({learn}) AND {target} = 0)",
        "bad": f"count_if(({learn}) AND {target} = 1)",
    }


def aggregate_customer_class_counts(
    payments: DataFrame, roles: Roles = ROLES
) -> DataFrame:
    """Compute the customer aggregates and the class counts needed for supervised binning."""
    return aggregate_by_customer(
        payments,
        amount_aggregate_exprs(ident(roles.amount)) | class_totals(roles),
        roles,
    )


def build_binning_tables(
    payments: DataFrame, customers: DataFrame, roles: Roles = ROLES
) -> list[DataFrame]:
    """Build the payment-level and customer-level tables of WoE features and class counts.

    Aggregates are rounded to drop their low-order bits, which depend on summation order, so that
    floating-point noise cannot put a bin boundary between customers with equal values.
    """
    factor = literal(_NOISE_SPLIT)
    rounded_df = assign(
        customers,
        {
            name: f"{name} * {factor} - ({name} * {factor} - {name})"
            for name in AGGREGATE_COLUMNS
        },
    )
    return [add_class_indicators(payments, roles.target), rounded_df]


def fit_woe(
    payments: DataFrame, customers: DataFrame, roles: Roles = ROLES
) -> WoeEncoder:
    """Fit the WoE encoder on the categorical columns, unscaled numeric columns and customer aggregates."""
    return WoeEncoder(roles.categories, roles.numeric_features).fit_counted(
        build_binning_tables(payments, customers, roles)
    )


def fit_features(
    payments: DataFrame,
    roles: Roles = ROLES,
    learn: str = "true",
    segment_count: int | None = None,
) -> FittedFeatures:
    """Fit both scalers, the bins and the segments on the rows matching the ``learn`` predicate.

    All rows contribute to customer histories. Payments are shuffled once, as partial aggregates
    per customer, and never joined. If ``segment_count`` is omitted, the best value is found by search.
    """
    require_columns(
        payments,
        roles.customer,
        roles.time,
        roles.target,
        *roles.categories,
        *roles.numbers,
    )
    count_exprs = class_totals(roles, learn) | {"learning_count": f"count_if({learn})"}
    customers = storage.materialize(
        compute_customer_rfms(
            payments, roles, amount_aggregate_exprs(ident(roles.amount)) | count_exprs
        )
    )
    train_df = payments.filter(learn)

    with job_pool(payments.sparkSession) as submit:
        woe_future = submit(fit_woe, train_df, customers, roles)
        scaler = fit_feature_scaler(train_df, customers, roles, weight="learning_count")
        # Standardization is linear, so metrics of the scaled values can be derived from the raw metrics.
        amount_scale = scaler[roles.amount]
        rescale_exprs = {
            "monetary": f"(monetary - transaction_count * {literal(amount_scale.centre)}) / {literal(amount_scale.spread)}",
            "severity": scaler[roles.value].expression("severity"),
        }
        rfms_df = assign(customers, rescale_exprs)
        rfms_scaler = fit_clipped_scaler(
            rfms_df.filter("learning_count > 0"), RFMS_COLUMNS
        )
        points = build_customer_points(rfms_scaler.transform(rfms_df), "learning_count")
        segments, candidates = fit_segments(points, segment_count)
        encoder = FeatureEncoder(
            roles,
            scaler,
            rfms_scaler,
            woe_future.result().after_scaling(scaler),
            segments,
        )
    return FittedFeatures(encoder, rfms_df, candidates)


def fit_median_imputer(profiles: DataFrame, weight_col: str) -> Imputer:
    """Fit a median imputer for the nullable features, weighted by the payment counts in ``weight_col``.

    All nullable features are customer-level, so the medians come from the much smaller customer table.
    """
    return Imputer(medians(profiles, [*RFMS_COLUMNS, "cluster_no"], weight_col))


def encode_rfms_label(df: DataFrame) -> DataFrame:
    """Encode ``rfms_label`` as 1 for Good and 0 for anything else, including null."""
    return assign(df, {"rfms_label": f"int(rfms_label <=> {literal(GOOD)})"})


def prepare_model_input(
    df: DataFrame, imputer: Imputer, roles: Roles = ROLES, dtype: str = "float"
) -> DataFrame:
    """Impute nulls and cast all features to ``dtype``. Nulls without a fill value become 0."""
    imputed_df = imputer.transform(encode_rfms_label(df))
    return assign(
        imputed_df,
        {
            name: f"cast(coalesce({ident(name)}, 0) AS {dtype})"
            for name in roles.model_features
        },
    )


def assemble_feature_vector(df: DataFrame, feature_cols: Iterable[str]) -> DataFrame:
    """Assemble ``feature_cols``, in order, into the MLlib vector column ``features``."""
    return df.withColumn(
        "features",
        array_to_vector(expr(f"cast(array({idents(feature_cols)}) AS array<float>)")),
    )
