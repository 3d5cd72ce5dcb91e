"""Clean raw transactions as they arrive, with the same result as cleaning them in one batch."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskloom import storage
from riskloom.functions.frames import assign
from riskloom.functions.sql import ident, struct
from riskloom.operators.cleaning import RULES, Cleaner, CleaningRules
from riskloom.operators.imputation import Imputer
from riskloom.schema import CLEAN_TRANSACTION_SCHEMA, to_ddl, numeric_columns
from riskloom.streaming.runner import AVAILABLE_NOW_TRIGGER, deduplicate_stream, start


def load_or_fit_cleaner(
    history_df: DataFrame, output_dir: str, rules: CleaningRules = RULES
) -> Cleaner:
    """Fit and save imputation values from ``history_df`` on the first run; reuse them after a restart."""
    spark = history_df.sparkSession
    path = storage.join(output_dir, "fill_values.json")
    if storage.try_load_json(spark, path) is None:
        Cleaner.fit(history_df, rules).imputer.save(spark, path)
    return Cleaner(rules, Imputer.load(spark, path)).checked_on(history_df)


def start_cleaning(
    raw_df: DataFrame,
    cleaner: Cleaner,
    output_dir: str,
    trigger: Mapping = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Append each distinct clean row exactly once to ``clean/``.

    Duplicates can arrive arbitrarily late, so there is no watermark. The state store holds a 32-byte
    digest per distinct row instead of the full row.
    """
    imputed_df = cleaner.fill(raw_df)
    numeric_cols = numeric_columns(imputed_df)
    # Adding zero normalizes -0.0 to 0.0, matching batch deduplication, which treats them as equal.
    fields = {
        str(i): ident(name) + (" + 0" if name in numeric_cols else "")
        for i, name in enumerate(imputed_df.columns)
    }
    hashed_df = assign(
        imputed_df, {"_digest": f"unhex(sha2(to_json({struct(fields)}), 256))"}
    )
    clean_df = cleaner.finish(deduplicate_stream(hashed_df, "_digest").drop("_digest"))
    writer = clean_df.writeStream.format("parquet").option(
        "path", storage.join(output_dir, "clean")
    )
    return start(raw_df.sparkSession, writer, output_dir, trigger, large_state=True)


def read_clean(
    spark: SparkSession,
    output_dir: str,
    schema: Mapping[str, str] = CLEAN_TRANSACTION_SCHEMA,
) -> DataFrame:
    """Read the clean rows from all committed micro-batches."""
    return spark.read.schema(to_ddl(schema)).parquet(storage.join(output_dir, "clean"))
