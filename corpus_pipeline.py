"""Turn raw documents into token ids for training: filter, deduplicate, decontaminate, redact, encode.

Each stage takes the output of the previous stage and the directory containing the corpus tables.
All stages except the last preserve their input columns, regardless of name. Every stage returns
an empty DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.frames import assign
from riskloom.llm import bpe
from riskloom.llm.decontamination import remove_contaminated
from riskloom.llm.near_duplicates import Similarity, remove_near_duplicates
from riskloom.llm.quality import remove_low_quality
from riskloom.llm.secrets import redact_secrets
from riskloom.llm.tables import (
    default_encoding,
    load_corpus_table,
    load_trusted_documents,
)
from riskloom.session import start_session
from riskloom.sources.sinks import publish_table
from riskloom.storage import join, save_json, stage_parquet


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, blank or have a much lower likelihood than trusted text in their language."""
    return remove_low_quality(docs, load_trusted_documents(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the lowest id per near-duplicate cluster. Rows with no words or no id are not clustered."""
    return remove_near_duplicates(docs, Similarity(shingle_words=5, threshold=0.8))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Documents with no words are kept."""
    return remove_contaminated(docs, load_corpus_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and update ``n_chars`` if present. Preserves all rows and null texts."""
    redacted_df = redact_secrets(docs)
    return (
        assign(redacted_df, {"n_chars": "bigint(length(text))"})
        if "n_chars" in docs.columns
        else redacted_df
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document into ``(doc_id, token_ids, n_tokens)``. Null or empty text yields no tokens."""
    return assign(
        bpe.encode(docs, default_encoding()), {"n_tokens": "bigint(size(token_ids))"}
    )


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secrets", redact),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in shared storage."""
    docs = load_corpus_table(spark, sf_dir, "documents")
    for name, stage_fn in STAGES:
        docs = stage_parquet(stage_fn(spark, docs, sf_dir), f"corpus-{name}")
    return docs


def run_and_save_stages(
    spark: SparkSession, sf_dir: str, output_dir: str
) -> dict[str, int]:
    """Run all stages as in :func:`run`, saving each result as ``<stage>.parquet`` in ``output_dir``.

    Returns row counts for the input and each stage's output, and also writes them to ``rows.json``.
    """
    docs = load_corpus_table(spark, sf_dir, "documents")
    row_counts = {"documents": docs.count()}
    for name, stage_fn in STAGES:
        docs = publish_table(
            stage_fn(spark, docs, sf_dir), join(output_dir, f"{name}.parquet")
        )
        row_counts[name] = docs.count()
    save_json(spark, join(output_dir, "rows.json"), row_counts)
    return row_counts


def main() -> None:
    """Call :func:`run_and_save_stages` with the directories given on the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output_dir", help="folder for the result of each stage")
    args = parser.parse_args()
    with start_session("corpus pipeline") as spark:
        for name, count in run_and_save_stages(
            spark, args.data_dir, args.output_dir
        ).items():
            print(f"{name}: {count} rows")


if __name__ == "__main__":
    main()
