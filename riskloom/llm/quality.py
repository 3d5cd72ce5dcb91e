"""Filter low-quality documents by perplexity under a language model trained on trusted text.

Typical perplexity varies by language, so each language gets its own threshold, calibrated as a quantile
over held-out trusted documents. Calibrating on trusted text instead of the corpus avoids dropping a
fixed fraction: a clean corpus is preserved, while a noisy one is filtered heavily.
"""

from pyspark.sql import DataFrame

from riskloom.functions.frames import aggregate, assign, measure, project
from riskloom.functions.sql import literal
from riskloom.llm.corpus import IDENTITY_COLUMNS, anti_join_documents
from riskloom.llm.kneser_ney import KneserNeyModel
from riskloom.operators.joins import join_lookup
from riskloom.storage import materialize, release_buckets, stage_parquet

# Hold out a quarter of the trusted texts for calibration. Hashing the text keeps duplicates in the same split.
_IS_CALIBRATION_ROW = "pmod(xxhash64(string(text)), 4) = 0"
_BINS_PER_OCTAVE = 64
# Threshold column -> (perplexity column it bounds, approximate cost of a very rare word in nats).
_THRESHOLD_SPECS = {
    "threshold": ("perplexity", 14),
    "shape_threshold": ("shape_perplexity", 8),
}
# Discount one rare word per trusted text so that very short texts do not inflate the threshold, and three per
# classified text so that very short texts do not exceed it by chance. The effect on long texts is negligible.
_FORGIVEN_TRUSTED, _FORGIVEN_JUDGED = 1, 3


def classify_quality(
    documents: DataFrame,
    trusted: DataFrame,
    quantile: float = 0.99,
    margin: float = 1.0,
    min_examples: int = 50,
) -> DataFrame:
    """Classify the quality of every input row, including duplicates.

    The columns are ``doc_id``, ``text_hash``, ``lang``, ``n_words``, ``perplexity``, ``shape_perplexity``,
    ``threshold``, ``shape_threshold`` and ``kept``.

    A document is kept if it has words and each perplexity, after discounting three rare words, is at
    most ``margin`` times the ``quantile`` for its ``lang``. Quantiles come from a histogram of all
    held-out trusted documents and are accurate to about 1%. A null language, or one with fewer than
    ``min_examples`` such documents, falls back to the quantile over all languages. With no calibration
    documents, the threshold is null and only null or blank texts are rejected.
    """
    model = KneserNeyModel.fit(trusted.filter(f"NOT {_IS_CALIBRATION_ROW}"))
    inputs = [
        _flag_calibration_rows(documents, "false"),
        _flag_calibration_rows(trusted.filter(_IS_CALIBRATION_ROW), "true"),
    ]
    scored = stage_parquet(
        model.perplexity(inputs, [*IDENTITY_COLUMNS, "lang", "calibrates"]),
        "perplexities",
    )
    # The counts use nearly as much disk space as the corpus, so free it for downstream stages.
    release_buckets(model.counts.pieces)

    calibration_scores = scored.filter("calibrates AND n_words > 0")
    document_scores = scored.filter("NOT calibrates").drop("calibrates")
    for name in _THRESHOLD_SPECS:
        thresholds = materialize(
            _compute_thresholds(
                calibration_scores,
                _adjusted_perplexity(name, _FORGIVEN_TRUSTED),
                quantile,
                margin,
            )
        )
        pooled_threshold = measure(
            thresholds.filter("pooled"), {"threshold": "max(threshold)"}
        )["threshold"]
        lang_thresholds = thresholds.filter(
            f"NOT pooled AND lang IS NOT NULL AND examples >= {int(min_examples)}"
        )
        document_scores = join_lookup(
            document_scores,
            project(lang_thresholds, ["lang"], {name: "threshold"}),
            ["lang"],
        )
        document_scores = assign(
            document_scores, {name: f"coalesce({name}, {literal(pooled_threshold)})"}
        )
    threshold_checks = [
        f"coalesce({_adjusted_perplexity(name, _FORGIVEN_JUDGED)} <= {name}, true)"
        for name in _THRESHOLD_SPECS
    ]
    return assign(
        document_scores, {"kept": " AND ".join(["n_words > 0", *threshold_checks])}
    )


def remove_low_quality(
    documents: DataFrame, trusted: DataFrame, **settings: float
) -> DataFrame:
    """Return the rows that :func:`classify_quality` keeps with these settings, preserving all columns."""
    return anti_join_documents(
        documents, classify_quality(documents, trusted, **settings).filter("NOT kept")
    )


def _adjusted_perplexity(threshold_name: str, n_rare_words: int) -> str:
    """Build SQL for the perplexity that a threshold bounds, discounting the cost of ``n_rare_words`` rare words."""
    perplexity_column, nats_per_word = _THRESHOLD_SPECS[threshold_name]
    return f"{perplexity_column} * exp(-{n_rare_words * nats_per_word} / (n_words + 1))"


def _flag_calibration_rows(documents: DataFrame, flag_expr: str) -> DataFrame:
    columns = {
        "doc_id": "bigint(doc_id)",
        "text": "string(text)",
        "lang": "string(lang)",
        "calibrates": flag_expr,
    }
    return project(documents, [], columns)


def _compute_thresholds(
    calibration_scores: DataFrame, perplexity_expr: str, quantile: float, margin: float
) -> DataFrame:
    """Compute a threshold and example count per language, plus a ``pooled`` row over all languages."""
    bin_expr = f"ceil({_BINS_PER_OCTAVE} * log2({perplexity_expr}))"
    exploded = assign(
        calibration_scores, {"cell": bin_expr, "pooled": "explode(array(false, true))"}
    )
    cumulative_counts = assign(
        aggregate(
            assign(exploded, {"lang": "if(pooled, NULL, lang)"}),
            ["pooled", "lang", "cell"],
            {"n": "count(*)"},
        ),
        {
            "reached": "sum(n) OVER (PARTITION BY pooled, lang ORDER BY cell)",
            "examples": "sum(n) OVER (PARTITION BY pooled, lang)",
        },
    )
    threshold_expr = (
        f"{literal(float(margin))} * pow(2, min(cell) / {_BINS_PER_OCTAVE})"
    )
    tail_bins = cumulative_counts.filter(
        f"reached >= {literal(float(quantile))} * examples"
    )
    return aggregate(
        tail_bins, ["pooled", "lang", "examples"], {"threshold": threshold_expr}
    )
