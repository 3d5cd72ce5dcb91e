"""Column names and types of a transaction, and the roles that the columns play."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from riskloom.functions.sql import ident

SEED = 42
LOCAL_TIME_ZONE = "Africa/Addis_Ababa"
# The column that tells when a payment reached the ledger.
ARRIVAL_TIME_COLUMN = "recorded_at"

# A column type for the JSON and workbook readers: every value, whatever its kind, as text.
ANY_TEXT = "any"

# A transaction as files and requests carry it: the country code and the time are text.
TRANSACTION_SCHEMA = {
    "transaction_id": "string",
    "batch_id": "string",
    "account_id": "string",
    "subscription_id": "string",
    "customer_id": "string",
    "currency_code": "string",
    "country_code": "string",
    "provider_id": "string",
    "product_id": "string",
    "product_category": "string",
    "channel_id": "string",
    "amount": "double",
    "txn_value": "double",
    "transaction_start_time": "string",
    "pricing_strategy": "double",
    "fraud_result": "int",
}
REQUEST_RECORD_SCHEMA = {
    name: kind for name, kind in TRANSACTION_SCHEMA.items() if name != "fraud_result"
}
CLEAN_TRANSACTION_SCHEMA = TRANSACTION_SCHEMA | {"transaction_start_time": "timestamp"}

# Spreadsheets hold the country code as a number and have two margin columns without a header.
UNNAMED_COLUMNS = ("unnamed_16", "unnamed_17")
SHEET_TRANSACTION_SCHEMA = (
    TRANSACTION_SCHEMA
    | {"country_code": "double"}
    | dict.fromkeys(UNNAMED_COLUMNS, "string")
)

# Derived columns.
AGGREGATE_COLUMNS = (
    "total_transaction_amount",
    "avg_transaction_amount",
    "transaction_count",
    "std_transaction_amount",
)
CALENDAR_COLUMNS = (
    "transaction_hour",
    "transaction_day",
    "transaction_month",
    "transaction_year",
)
RFMS_COLUMNS = ("recency", "frequency", "monetary", "severity")
SEGMENT_COLUMNS = ("cluster_no", "rfms_label")


@dataclass(frozen=True)
class Roles:
    """Which column of a payment table means what to the feature, training and scoring jobs."""

    key: str = "transaction_id"
    customer: str = "customer_id"
    time: str = "transaction_start_time"
    amount: str = "amount"
    value: str = "txn_value"
    target: str = "fraud_result"
    categories: tuple[str, ...] = (
        "currency_code",
        "country_code",
        "provider_id",
        "product_id",
        "product_category",
        "channel_id",
    )
    numbers: tuple[str, ...] = ("amount", "txn_value", "pricing_strategy")
    one_hot: tuple[str, ...] = ("product_category", "channel_id")
    label_coded: tuple[str, ...] = ("currency_code", "country_code", "provider_id")
    zone: str = LOCAL_TIME_ZONE

    def __post_init__(self) -> None:
        for name in ("categories", "numbers", "one_hot", "label_coded"):
            object.__setattr__(self, name, tuple(getattr(self, name)))
        if not {self.amount, self.value} <= set(self.numbers):
            raise ValueError(
                "The amount and value columns must be listed among the numbers"
            )

    @property
    def numeric_features(self) -> tuple[str, ...]:
        """The features that are scaled and then cut into intervals."""
        return self.numbers + AGGREGATE_COLUMNS

    @property
    def woe_features(self) -> tuple[str, ...]:
        """The features that a model sees as their weight of evidence."""
        return self.categories + self.numeric_features

    @property
    def model_features(self) -> tuple[str, ...]:
        """All inputs of a model, in the order of its feature vector."""
        return self.woe_features + CALENDAR_COLUMNS + RFMS_COLUMNS + SEGMENT_COLUMNS


ROLES = Roles()


def to_ddl(columns: Mapping[str, str]) -> str:
    """The schema string for a mapping of column names to type names."""
    return ", ".join(f"{ident(name)} {kind}" for name, kind in columns.items())


def numeric_columns(frame: DataFrame, *excluded: str) -> list[str]:
    """Names of the frame's numeric columns, less the excluded keys or targets."""
    return [
        field.name
        for field in frame.schema
        if isinstance(field.dataType, NumericType) and field.name not in excluded
    ]


def require_columns(frame: DataFrame, *names: str) -> None:
    """Fail before any job starts if the frame lacks a column, naming all that are absent."""
    absent = [name for name in names if name not in frame.columns]
    if absent:
        raise ValueError(f"The input lacks required columns: {', '.join(absent)}")
