"""Loaders for a corpus's Parquet tables and tokenizer files."""

import os

from pyspark.sql import DataFrame, SparkSession

from riskloom.llm.bpe import BytePairEncoding
from riskloom.llm.corpus import filter_by_ids
from riskloom.llm.token_counts import TokenCounter
from riskloom.sources.tables import table_path


def load_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load the ``documents``, ``labels``, ``benchmark`` or ``embeddings`` table."""
    return spark.read.parquet(table_path(data_dir, name))


def load_trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the documents labelled as high quality."""
    labels = load_corpus_table(spark, data_dir, "labels")
    return filter_by_ids(
        load_corpus_table(spark, data_dir, "documents"), labels.filter("quality = 1")
    )


def default_encoding(tokenizer_dir: str | None = None) -> BytePairEncoding:
    """Load the 50,000-merge byte-level BPE encoding from ``tokenizer_dir`` or ``TOKENIZER_DIR``."""
    return BytePairEncoding.load(
        _tokenizer_file(tokenizer_dir, "byte_bpe_50k.tiktoken")
    )


def default_counter(tokenizer_dir: str | None = None) -> TokenCounter:
    """Load a counter for the default vocabulary and its special token from ``tokenizer_dir`` or ``TOKENIZER_DIR``."""
    return TokenCounter.load(_tokenizer_file(tokenizer_dir, "byte_bpe_50k.json"))


def _tokenizer_file(tokenizer_dir: str | None, filename: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
