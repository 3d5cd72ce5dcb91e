"""Test each pipeline stage on injected cases and edge-case rows. All credentials are fake."""

import json
import re

import pyarrow as pa
import pytest

import corpus_pipeline
from riskloom.functions.frames import create_local_dataframe
from riskloom.llm.tables import default_encoding, load_corpus_table
from tests.llm.support import make_edge_case_rows, generate_text
from tests.support import assert_same_rows, column, collect_rows

# Indices (not doc_id values) of the edge-case rows that each stage retains.
EXPECTED_RETAINED_IDS = {
    "quality": [0, 1, 2, 6, 8, 10, 11],
    "near_duplicates": [0, *range(3, 12)],
    "decontamination": range(12),
    "secrets": range(12),
}


@pytest.fixture(scope="module")
def odd_tables(spark, small_tables, tmp_path_factory):
    """Write tables whose trusted documents use the same synthetic languages as the edge-case rows."""
    tables_dir = tmp_path_factory.mktemp("tables")
    rows = [
        (seed, generate_text(seed, 20 + seed % 80, lang), lang)
        for seed, lang in enumerate(["xx", "yy"] * 300, 100)
    ]
    trusted_df = create_local_dataframe(
        spark, rows, "doc_id bigint, text string, lang string"
    )
    inputs = {
        "documents": trusted_df,
        "labels": trusted_df.selectExpr("doc_id", "1 AS quality"),
    }
    for name, table in (
        inputs | {"benchmark": load_corpus_table(spark, small_tables, "benchmark")}
    ).items():
        table.coalesce(1).write.parquet(str(tables_dir / f"{name}.parquet"))
    return str(tables_dir)


@pytest.mark.parametrize("name", EXPECTED_RETAINED_IDS)
def test_stage_preserves_columns_of_edge_case_rows(
    spark, odd_tables, odd, nothing, name
):
    run_stage = dict(corpus_pipeline.STAGES)[name]
    rows = make_edge_case_rows()
    result_df = run_stage(spark, odd, odd_tables)
    assert result_df.dtypes == odd.dtypes
    assert_same_rows(
        result_df.drop("n_chars"),
        [rows[i][:4] + rows[i][5:] for i in EXPECTED_RETAINED_IDS[name]],
    )
    assert run_stage(spark, nothing, odd_tables).count() == 0


def test_encodes_all_edge_case_rows(spark, small_tables, odd, nothing):
    encoded_df = corpus_pipeline.encode(spark, odd, small_tables)
    assert_same_rows(
        encoded_df.selectExpr("doc_id", "n_tokens > 0"),
        [(row[0], bool(row[1])) for row in make_edge_case_rows()],
    )
    assert corpus_pipeline.encode(spark, nothing, small_tables).count() == 0


def test_pipeline_catches_injected_defects_and_retains_clean_documents(
    spark, small_tables, tmp_path
):
    inputs = {
        name: load_corpus_table(spark, small_tables, name)
        for name in ("documents", "labels", "benchmark")
    }
    clean_df = (
        inputs["documents"]
        .join(inputs["labels"].filter("quality = 1"), "doc_id")
        .filter("lang = 'en'")
    )
    sentences = re.findall(
        r"\b[A-Z][a-z, ]+\.", " ".join(column(clean_df.orderBy("doc_id"), "text"))
    )
    first, second, third, fourth = (
        " ".join(sentences[start::20][:35]) for start in range(4)
    )
    injected_texts = {
        1000: first,
        1001: first,
        1002: first + " and more",
        1003: second.upper().replace(" ", "!! "),
        1004: f"{third} {max(column(inputs['benchmark'], 'text'), key=len)}",
        1005: f"{fourth} password=made-up-123",
    }
    rows = [
        (doc_id, text, "en", "planted", len(text))
        for doc_id, text in injected_texts.items()
    ]
    inputs["documents"] = inputs["documents"].union(
        create_local_dataframe(spark, rows, inputs["documents"].schema.toDDL())
    )
    for name, table in inputs.items():
        table.coalesce(1).write.parquet(str(tmp_path / f"{name}.parquet"))

    token_ids_by_doc = dict(
        collect_rows(
            corpus_pipeline.run(spark, str(tmp_path)).select("doc_id", "token_ids")
        )
    )
    decoded = (
        default_encoding()
        .decode(pa.array(token_ids_by_doc.values(), pa.list_(pa.int32())))
        .cast(pa.string())
        .to_pylist()
    )
    retained_texts = {
        doc_id: text
        for doc_id, text in zip(token_ids_by_doc, decoded, strict=True)
        if doc_id in injected_texts
    }
    assert retained_texts == {1000: first, 1005: f"{fourth} [SECRET]"}
    assert len(token_ids_by_doc) > 0.6 * inputs["documents"].count()


def test_saved_stages_are_chained_and_record_row_counts(
    spark, small_tables, tmp_path, monkeypatch
):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[2::2])
    row_counts = corpus_pipeline.run_and_save_stages(spark, small_tables, str(tmp_path))
    assert row_counts["documents"] > row_counts["decontamination"] == row_counts["bpe"]
    assert (
        spark.read.parquet(str(tmp_path / "bpe.parquet"))
        .filter("size(token_ids) = n_tokens")
        .count()
        == row_counts["bpe"]
    )
    assert json.loads((tmp_path / "rows.json").read_text()) == row_counts
