"""Incrementally update customer RFMS metrics by merging in new payments, without rereading old ones."""

from pyspark.sql import DataFrame, SparkSession

from riskloom import storage
from riskloom.functions.frames import aggregate, measure, project
from riskloom.functions.sql import case, ident, literal
from riskloom.operators.customers import add_recency
from riskloom.schema import ARRIVAL_TIME_COLUMN, RFMS_COLUMNS, ROLES, Roles
from riskloom.sources.keyed_table import KeyedTable
from riskloom.sources.sinks import write_table

# Per-customer state: each column's data type and the function that merges its partial aggregates.
_STATE = {
    "last_time": ("timestamp", "max"),
    "frequency": ("bigint", "sum"),
    "amount_sum": ("double", "sum"),
    "value_sum": ("double", "sum"),
    "value_count": ("bigint", "sum"),
    "first_version": ("bigint", "min"),
    "last_version": ("bigint", "max"),
}


class RfmsStore:
    """A persistent table of per-customer sums, counts and latest timestamps, used to derive RFMS.

    Recency is computed on read, so a merge updates only customers with new payments. Payments without
    a customer are kept under a null key, because they may hold the latest timestamp in the dataset.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        roles: Roles = ROLES,
        arrival: str = ARRIVAL_TIME_COLUMN,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.roles = roles
        self.arrival = arrival
        schema = {roles.customer: "string"} | {
            name: data_type for name, (data_type, _) in _STATE.items()
        }
        merge_exprs = {
            name: f"{agg_function}({name})"
            for name, (_, agg_function) in _STATE.items()
        }
        self.table = KeyedTable(
            spark,
            storage.join(folder, "customers"),
            schema,
            [roles.customer],
            merge_exprs,
        )

    def merge(self, payments: DataFrame) -> None:
        """Upsert aggregates for payments that have not been merged yet, including late arrivals.

        A redelivered payment has the same key and arrival time, and is skipped. The merge is atomic:
        an interruption leaves the table unchanged.
        """
        roles = self.roles
        version = self.table.version() + 1
        batch = project(
            payments,
            [
                roles.key,
                self.arrival,
                roles.customer,
                roles.time,
                roles.amount,
                roles.value,
            ],
        )
        new_payments = storage.stage_parquet(
            self._not_merged(batch.dropDuplicates([roles.key]), version), "new-payments"
        )
        if new_payments.isEmpty():
            return
        # These keys are treated as merged only after the table commits this version.
        write_table(
            project(new_payments, [roles.key, self.arrival]), self._keys_path(version)
        )
        state_exprs = {
            "last_time": f"max({ident(roles.time)})",
            "frequency": "count(*)",
            "amount_sum": f"sum({ident(roles.amount)})",
            "value_sum": f"sum({ident(roles.value)})",
            "value_count": f"count({ident(roles.value)})",
            "first_version": literal(version),
            "last_version": literal(version),
        }
        self.table.upsert(
            aggregate(new_payments, [roles.customer], state_exprs), version
        )

    def read(self) -> DataFrame:
        """Return each customer's RFMS metrics and their ``change_kind`` in the latest merge."""
        customer_column = self.roles.customer
        version = self.table.version()
        change_cases = [
            (f"first_version = {version}", "'inserted'"),
            (f"last_version = {version}", "'updated'"),
        ]
        metrics = project(
            self.table.read().filter(f"{ident(customer_column)} IS NOT NULL"),
            [customer_column, "last_time", "frequency"],
            {
                "monetary": "coalesce(amount_sum, 0D)",
                "severity": "try_divide(value_sum, value_count)",
                "change_kind": case(change_cases, "'untouched'"),
            },
        )
        return project(
            add_recency(metrics, self.table.unmerged(), "last_time"),
            [customer_column, *RFMS_COLUMNS, "change_kind"],
        )

    def _keys_path(self, version: int) -> str:
        return storage.join(self.folder, "merged", f"{version:012d}.parquet")

    def _not_merged(self, payments: DataFrame, version_count: int) -> DataFrame:
        """Anti-join payments against merged keys. Parquet statistics prune keys outside the batch's arrival range."""
        if not version_count:
            return payments
        arrival, key = ident(self.arrival), self.roles.key
        bounds = measure(
            payments, {agg: f"unix_micros({agg}({arrival}))" for agg in ("min", "max")}
        )
        start, end = (
            f"timestamp_micros({literal(micros)})" for micros in bounds.values()
        )
        reader = self.spark.read.schema(project(payments, [key, self.arrival]).schema)
        merged_keys = reader.parquet(*map(self._keys_path, range(version_count)))
        return payments.join(
            merged_keys.filter(
                f"{arrival} BETWEEN {start} AND {end} OR {arrival} IS NULL"
            ),
            key,
            "anti",
        )
