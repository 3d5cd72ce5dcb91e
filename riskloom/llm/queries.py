"""Predefined reports that run each corpus operator on a directory of tables.

Reports that train a model hold out one fold of the documents, assigned by a checksum of ``doc_id``,
so they also show how the model performs on unseen text.
"""

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.frames import assign, measure, project
from riskloom.functions.sql import literal
from riskloom.llm import bpe, secrets
from riskloom.llm.context_mixing import ContextMixer
from riskloom.llm.corpus import IDENTITY_COLUMNS, filter_by_ids
from riskloom.llm.decontamination import find_contamination
from riskloom.llm.language import LanguageIdentifier
from riskloom.llm.near_duplicates import Similarity, find_near_duplicates
from riskloom.llm.quality import classify_quality
from riskloom.llm.tables import (
    default_counter,
    default_encoding,
    load_corpus_table,
    load_trusted_documents,
)
from riskloom.llm.token_counts import count_tokens
from riskloom.llm.top_k import quantize, top_k
from riskloom.llm.toxicity import ToxicityModel
from riskloom.llm.unigrams import UnigramModel

TOXIC_FROM = 0.7


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. Labels supply only the positive examples and the class prior."""
    held_out = _in_fold(1, of=3)
    documents = _load_documents(spark, data_dir)
    labels = load_corpus_table(spark, data_dir, "labels").filter(f"NOT {held_out}")
    prior = measure(labels, {"prior": "avg(int(toxic = 1))"})["prior"] or 0.0
    model = ToxicityModel.fit(
        filter_by_ids(documents, labels.filter("toxic = 1")),
        documents.filter(f"NOT {held_out}"),
        prior,
    )
    columns = {
        "held_out": held_out,
        "score": "score",
        "predicted": f"int(score >= {literal(TOXIC_FROM)})",
    }
    return project(model.score(documents), ["doc_id"], columns)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's primary language and its language spans as ``lang:start:end``."""
    held_out = _in_fold(2, of=4)
    documents = _load_documents(spark, data_dir)
    predictions = LanguageIdentifier.fit(documents.filter(f"NOT {held_out}")).identify(
        documents
    )
    columns = {
        "held_out": held_out,
        "lang_pred": "lang_pred",
        "score": "score",
        "spans": _format_spans("spans", "lang"),
    }
    return project(predictions, ["doc_id"], columns)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    digests = {
        "n_tokens": "bigint(size(token_ids))",
        "ids_sha256": "sha2(array_join(cast(token_ids AS array<string>), ' '), 256)",
        "decoded_sha256": "sha2(decoded, 256)",
    }
    return project(
        bpe.round_trip(_load_documents(spark, data_dir), default_encoding()),
        ["doc_id"],
        digests,
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed a 512-token context window."""
    return count_tokens(_load_documents(spark, data_dir), default_counter(), limit=512)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents by linking those whose word bigrams have a Jaccard similarity of at least 0.8."""
    groups = find_near_duplicates(
        _load_documents(spark, data_dir), Similarity(shingle_words=2, threshold=0.8)
    )
    return groups.drop("text_hash")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of the pattern-matched secret spans, plus all spans as ``kind:start:end``."""
    counts = {
        f"n_{kind}": f"bigint(size(filter(spans, s -> s.kind = {literal(kind)})))"
        for kind in secrets.SECRET_PATTERNS
    }
    pattern_spans = _format_spans(
        f"filter(spans, s -> s.kind != {literal(secrets.RANDOM)})", "kind"
    )
    digests = {
        "base_sha256": f"sha2({pattern_spans}, 256)",
        "spans": _format_spans("spans", "kind"),
    }
    return project(
        secrets.find_secrets(_load_documents(spark, data_dir)),
        ["doc_id"],
        counts | digests,
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity under a model trained on those labelled good, and whether it is kept."""
    return classify_quality(
        _load_documents(spark, data_dir), load_trusted_documents(spark, data_dir)
    ).drop("text_hash")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap, matching benchmark items and longest verbatim match."""
    contamination = find_contamination(
        _load_documents(spark, data_dir),
        load_corpus_table(spark, data_dir, "benchmark"),
    )
    columns = {
        "n_items": "bigint(size(item_ids))",
        "items_sha256": "sha2(array_join(item_ids, ','), 256)",
        "contaminated": "contaminated",
        "match_words": "coalesce(longest_match.n_words, 0)",
        "match_first_word": "longest_match.first_word",
        "match_item_id": "longest_match.item_id",
    }
    return project(contamination, ["doc_id", "n_words", "n_hit"], columns)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours of every fiftieth embedding, by maximum inner product."""
    vectors = quantize(load_corpus_table(spark, data_dir, "embeddings"), scale=256)
    return top_k(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a context-mixing model and an add-one unigram baseline."""
    held_out = _in_fold(2, of=7)
    documents = _load_documents(spark, data_dir)
    training = documents.filter(f"NOT {held_out}")
    unigrams = UnigramModel.fit(training)
    mixer = ContextMixer.fit(training)

    baseline_scores = unigrams.score(documents, IDENTITY_COLUMNS).withColumnRenamed(
        "score", "base_score"
    )
    mixer_scores = (
        mixer.score(documents, IDENTITY_COLUMNS)
        .dropDuplicates(list(IDENTITY_COLUMNS))
        .toDF("id", "hash", "score", "bits_per_byte")
    )
    joined = baseline_scores.join(
        mixer_scores,
        baseline_scores["doc_id"].eqNullSafe(mixer_scores["id"])
        & (baseline_scores["text_hash"] == mixer_scores["hash"]),
    )
    columns = [
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "bits_per_byte",
    ]
    return assign(
        joined, {"held_out": held_out, "train_tokens": literal(unigrams.tokens)}
    ).select(columns)


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_corpus_table(spark, data_dir, "documents")


def _in_fold(fold: int, of: int) -> str:
    """Build a SQL predicate that selects one fold out of ``of``. Rows with a null id belong to no fold."""
    return f"(crc32(binary(string(doc_id))) % {of} <=> {fold})"


def _format_spans(spans: str, label: str) -> str:
    return f"array_join(transform({spans}, s -> concat_ws(':', s.{label}, s.start, s.end)), ',')"
