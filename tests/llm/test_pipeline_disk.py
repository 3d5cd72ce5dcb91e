"""Test the shared-storage and shuffle disk usage of the corpus pipeline stages."""

import random

import corpus_pipeline
from riskloom import storage
from riskloom.llm.corpus import filter_by_ids
from riskloom.llm.quality import classify_quality
from riskloom.shipping import ship_package
from tests.llm.support import documents, generate_text
from tests.support import column


def test_quality_stage_disk_usage_is_under_four_times_text_size(
    spark, tmp_path, monkeypatch
):
    # Synthetic texts generated from random numbers.
    rng = random.Random(0)
    texts = [" ".join(map(str, rng.choices(range(5000), k=500))) for _ in range(300)]
    docs_df = documents(spark, texts).selectExpr("*", "'xx' AS lang").coalesce(2)
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    docs_df.selectExpr("doc_id", "1 AS quality").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    scratch_dirs = (str(tmp_path / "shared" / str(i)) for i in range(1000))
    ship_package(spark)
    monkeypatch.setattr(storage, "new_folder", lambda *_: next(scratch_dirs))

    assert corpus_pipeline.filter_quality(spark, docs_df, str(tmp_path)).count() == len(
        texts
    )
    assert (
        0
        < sum(size for *_, size in storage.walk_files(spark, str(tmp_path / "shared")))
        < 4 * sum(map(len, texts))
    )


def test_classify_quality_leaves_no_ngram_counts_on_disk(spark, tmp_path, monkeypatch):
    docs_df = (
        documents(spark, [generate_text(seed, 40) for seed in range(20)])
        .selectExpr("*", "'xx' AS lang")
        .coalesce(2)
    )
    suffixes = iter(range(1000))
    ship_package(spark)
    monkeypatch.setattr(
        storage,
        "new_folder",
        lambda _, purpose: str(tmp_path / f"{purpose}-{next(suffixes)}"),
    )

    assert classify_quality(docs_df, docs_df).count() == 20
    assert list(tmp_path.glob("perplexities-*")) and not list(tmp_path.glob("counts-*"))


def test_filter_by_large_id_set_shuffles_only_matching_texts(
    spark, tmp_path, as_if_large
):
    def get_shuffle_bytes_by_stage():
        sc = spark.sparkContext._jsc.sc()
        sc.listenerBus().waitUntilEmpty(30_000)
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stages = sc.statusStore().stageList(None, False, False, no_quantiles, None)
        recent_stages = map(stages.apply, range(min(stages.size(), 50)))
        return {stage.stageId(): stage.shuffleWriteBytes() for stage in recent_stages}

    # Synthetic texts built from hashes so that they do not compress.
    text_expr = "array_join(transform(sequence(1, 32), word -> sha2(concat(id, ' ', word), 256)), ' ')"
    spark.range(2000).selectExpr("id AS doc_id", f"{text_expr} AS text").write.parquet(
        path := str(tmp_path / "documents")
    )
    ids_df = spark.range(0, 4000, 20).selectExpr(
        "explode(array(id, id, NULL)) AS doc_id"
    )
    last_stage_id = max(get_shuffle_bytes_by_stage())
    matched_rows = filter_by_ids(spark.read.parquet(path), ids_df).collect()

    assert sorted(row.doc_id for row in matched_rows) == list(range(0, 2000, 20))
    assert (
        0
        < sum(
            size
            for stage_id, size in get_shuffle_bytes_by_stage().items()
            if stage_id > last_stage_id
        )
        < 2 * 2080 * len(matched_rows)
    )


def test_filter_by_large_id_set_handles_mismatched_key_types(spark, as_if_large):
    result_df = filter_by_ids(
        spark.range(50).toDF("doc_id"),
        spark.range(0, 50, 7).selectExpr("int(id) AS doc_id"),
    )
    assert sorted(column(result_df, "doc_id")) == list(range(0, 50, 7))
