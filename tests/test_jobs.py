"""End-to-end tests for the batch jobs and their output files."""

import gzip
import json
from dataclasses import asdict, replace
from datetime import UTC, datetime

import numpy as np
import pytest

from riskloom import cli
from riskloom.functions.frames import assign, create_local_dataframe
from riskloom.modeling.classifiers import LOGISTIC, TREE
from riskloom.modeling.features import FeatureEncoder
from riskloom.modeling.scoring import load_model
from riskloom.operators.cleaning import Cleaner, CleaningRules
from riskloom.operators.customers import compute_customer_rfms
from riskloom.operators.encoding import OneHotEncoder
from riskloom.plans import serving, training
from riskloom.plans.explore import explore_raw
from riskloom.plans.features import build_features
from riskloom.plans.preprocess import preprocess
from riskloom.plans.refresh import RfmsStore
from riskloom.queries import features_sql, profiling_sql, scoring_sql, woe_sql
from riskloom.queries.cleaning import preprocess_workbooks_job
from riskloom.queries.features import feature_job
from riskloom.queries.files import read_workbooks
from riskloom.queries.scoring import train_and_serve_job
from riskloom.schema import RFMS_COLUMNS, ROLES, TRANSACTION_SCHEMA, Roles
from riskloom.sources.csv_files import read_csv
from riskloom.sources.sinks import publish_table, read_table
from riskloom.sources.tables import load_table, table_path
from tests.support import (
    assert_same_rows,
    assert_same_table,
    brute_force_auc,
    column,
    run_duckdb_sql,
)
from tests.workbook_builder import build_workbook

SMALL_GRIDS = {LOGISTIC: {"c": [0.01]}, TREE: {"max_depth": [2]}}


@pytest.fixture(scope="module")
def feature_run(payments, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("features")
    return build_features(payments, output_dir), output_dir


@pytest.fixture(scope="module")
def trained(payments, tmp_path_factory):
    return training.train(
        payments, tmp_path_factory.mktemp("training"), grids=SMALL_GRIDS
    )


def assert_gzipped_to_under_half(table_dir):
    parts = [part.read_bytes() for part in table_dir.glob("part-*")]
    assert (
        0 < 2 * sum(map(len, parts)) < sum(len(gzip.decompress(part)) for part in parts)
    )


def test_exploration_reports_match_reference_sql(spark, small_tables, raw, tmp_path):
    explore_raw(
        raw, read_csv(load_table(spark, small_tables, "csv_files")).rows, tmp_path
    )
    reports = [path for path in tmp_path.iterdir() if path.stem != "overview"]
    assert len(reports) == 8
    for path in reports:
        expected = run_duckdb_sql(
            getattr(profiling_sql, path.stem.upper()), small_tables
        )
        assert_same_table(read_table(spark, path).toArrow(), expected)


def test_preprocess_rerun_overwrites_csv_and_json_outputs(spark, raw, tmp_path):
    preprocess(raw, tmp_path)
    subset_df = raw.distinct().where("amount > 20000")
    run = preprocess(
        subset_df.union(subset_df).drop("account_id", "unnamed_17"), tmp_path
    )
    assert run.report["repeated_rows_removed"] >= subset_df.count()
    assert json.loads((tmp_path / "cleaning.json").read_text()) == run.report
    for name in ("clean.csv", "clean.json"):
        assert_same_rows(
            read_table(spark, tmp_path / name, run.table.schema), run.table
        )


def test_preprocess_compresses_outputs_unless_disabled(spark, tmp_path):
    df = spark.range(5000).selectExpr("id", "'a remark' AS note")
    rules = CleaningRules(time=None)
    preprocess(df, tmp_path / "packed", rules)
    preprocess(df, tmp_path / "plain", rules, compress=False)
    assert not list((tmp_path / "plain").rglob("*.gz"))
    for name in ("clean.csv", "clean.json"):
        assert_gzipped_to_under_half(tmp_path / "packed" / name)
        for subdir in ("packed", "plain"):
            assert_same_rows(read_table(spark, tmp_path / subdir / name, df.schema), df)


def test_workbooks_are_cleaned_as_one_table(spark, raw, tmp_path, capsys):
    rows = [
        tuple(None if value == "" else value for value in row) for row in raw.take(200)
    ]
    (tmp_path / "in").mkdir()
    for name, file_rows in (("a.xlsx", rows[:120]), ("b.xlsx", rows[120:] + rows[:5])):
        (tmp_path / "in" / name).write_bytes(
            build_workbook({"ledger": [list(TRANSACTION_SCHEMA), *file_rows]})
        )
    # Simulate a corrupt upload.
    (tmp_path / "in" / "c.xlsx").write_bytes(b"PK broken")
    (tmp_path / "in" / "d.xlsx").touch()

    cli.main(
        [
            "preprocess-workbooks",
            str(tmp_path / "in"),
            str(tmp_path / "out"),
            "--sheet",
            "ledger",
        ]
    )
    combined_df = spark.createDataFrame(rows + rows[:5], raw.schema)
    expected = Cleaner.fit(combined_df).transform(combined_df)
    assert_same_rows(
        read_table(spark, tmp_path / "out" / "clean.json", expected.schema), expected
    )
    assert json.loads(capsys.readouterr().out)["rows_loaded"] == 205
    rejected_files = column(
        read_table(spark, tmp_path / "out" / "rejected.parquet"), "file_name"
    )
    assert sorted(name.rpartition("/")[2] for name in rejected_files) == [
        "c.xlsx",
        "d.xlsx",
    ]


def test_preprocess_workbooks_job_matches_cleaner_output(spark, small_tables):
    df = read_workbooks(spark, small_tables).drop("file_id", "row_no")
    assert_same_rows(
        preprocess_workbooks_job(spark, small_tables), Cleaner.fit(df).transform(df)
    )


def test_feature_job_woe_and_rfms_match_reference_sql(spark, small_tables):
    features_df = feature_job(spark, small_tables)
    assert len(features_df.columns) == 30
    woe_df = features_df.select(ROLES.key, *ROLES.woe_features, ROLES.target)
    assert_same_table(
        woe_df.toArrow(), run_duckdb_sql(woe_sql.WOE_BINNING, small_tables)
    )
    scaled_sql = f"""
        SELECT transaction_id, customer_id, transaction_start_time, fraud_result, s.amount, s.txn_value
        FROM main.payments JOIN ({features_sql.STANDARD_SCALE}) s USING (transaction_id)"""
    expected = run_duckdb_sql(
        f"WITH payments AS ({scaled_sql}) {features_sql.ATTACH_RFMS}", small_tables
    )
    assert_same_table(
        features_df.select(
            ROLES.key, ROLES.customer, ROLES.target, *RFMS_COLUMNS
        ).toArrow(),
        expected,
    )


def test_build_features_writes_auxiliary_tables_and_reloadable_encoder(
    spark, feature_run, payments, small_tables
):
    run, output_dir = feature_run
    reference_queries = {
        "customer_aggregates.csv": features_sql.CUSTOMER_AGGREGATES,
        "scaled_columns.parquet": features_sql.STANDARD_SCALE,
    }
    for name, sql in reference_queries.items():
        assert_same_table(
            read_table(spark, output_dir / name).toArrow(),
            run_duckdb_sql(sql, small_tables),
        )
    for name in (
        "calendar_columns.parquet",
        "encoded_columns.parquet",
        "woe_columns.csv",
    ):
        assert read_table(spark, output_dir / name).count() == payments.count()
    for name in ("classified.csv", "classified.json"):
        assert_same_rows(
            read_table(spark, output_dir / name, run.table.schema), run.table
        )
    encoded_df = FeatureEncoder.load(spark, str(output_dir / "encoder")).transform(
        payments
    )
    assert_same_rows(encoded_df.select(*run.table.columns), run.table)


def test_feature_csv_and_json_outputs_are_compressed(feature_run):
    _, output_dir = feature_run
    for name in ("classified.csv", "classified.json", "woe_columns.csv"):
        assert_gzipped_to_under_half(output_dir / name)


def test_encoded_table_schema_is_independent_of_cardinality(
    spark, feature_run, payments, tmp_path
):
    replicated_df = assign(payments, {"copy": "explode(sequence(1, 3))"})
    input_df = assign(
        replicated_df,
        {
            name: f"concat({ROLES.key}, '/', copy)"
            for name in (ROLES.key, "product_category")
        },
    )
    build_features(
        input_df.drop("copy"),
        tmp_path,
        replace(ROLES, categories=["channel_id"]),
        segment_count=2,
    )
    low_cardinality_df, high_cardinality_df = (
        read_table(spark, output_dir / "encoded_columns.parquet")
        for output_dir in (feature_run[1], tmp_path)
    )
    assert high_cardinality_df.dtypes == low_cardinality_df.dtypes
    flags = high_cardinality_df.first().product_category_flags
    levels_df = OneHotEncoder.load(spark, tmp_path / "encoder" / "one_hot").levels
    assert (
        (len(flags), sum(flags))
        == (levels_df.where("feature = 'product_category'").count(), 1)
        == (3000, 1)
    )


def test_features_and_training_support_custom_column_names(
    spark, feature_run, payments, tmp_path
):
    def rename_columns(names):
        return (
            f"my {names}.v2"
            if isinstance(names, str)
            else list(map(rename_columns, names))
        )

    roles = Roles(
        **{
            role: rename_columns(names)
            for role, names in asdict(ROLES).items()
            if role != "zone"
        }
    )
    renamed_df = payments.toDF(*rename_columns(payments.columns))
    assert_same_rows(
        build_features(renamed_df, tmp_path / "features", roles).table,
        feature_run[0].table,
    )

    run = training.train(
        renamed_df,
        tmp_path / "training",
        roles,
        {TREE: {"max_depth": [2]}},
        segment_count=3,
    )
    assert (
        load_model(spark, run.model_dir)
        .score_payments(renamed_df)
        .select("probability")
        .distinct()
        .count()
        > 1
    )


def test_best_tuned_model_is_saved_and_evaluated_on_test_split(
    spark, trained, payments
):
    leaderboard = trained.leaderboard().toPandas()
    scores = trained.scores().toPandas()
    report = trained.report()
    assert list(leaderboard.model_name) == [LOGISTIC, LOGISTIC, TREE, TREE]
    assert list(leaderboard.tuned) == [False, True] * 2
    (best,) = leaderboard[leaderboard.is_best].itertuples()
    assert (best.tuned, best.model_name, best.roc_auc) == (
        True,
        report["best_model"],
        leaderboard[leaderboard.tuned].roc_auc.max(),
    )
    assert list(leaderboard.test_roc_auc.notna()) == list(leaderboard.is_best)
    assert report["winning_settings"] == {LOGISTIC: {"c": 0.01}, TREE: {"max_depth": 2}}

    validation = scores[scores.split_name == "validation"]
    test = scores[scores.split_name == "test"]
    assert set(leaderboard.tp + leaderboard.fn) == {validation.fraud_result.sum()}
    assert best.roc_auc == pytest.approx(
        brute_force_auc(validation.probability, validation.fraud_result)
    )
    assert best.test_roc_auc == pytest.approx(
        brute_force_auc(test.probability, test.fraud_result)
    )
    assert report["test_metrics"]["accuracy"] == pytest.approx(
        (test.prediction == test.fraud_result).mean()
    )

    serving_scores = (
        load_model(spark, trained.model_dir)
        .score_payments(payments)
        .toPandas()
        .set_index(ROLES.key)
    )
    assert list(serving_scores.probability[test[ROLES.key]]) == pytest.approx(
        list(test.probability), rel=1e-4
    )


def test_raw_scoring_reports_missing_columns_and_skips_invalid_fill_values(
    spark, raw, small_tables, tmp_path
):
    with pytest.raises(ValueError, match="batch_id, amount"):
        serving.score_raw(raw.drop("amount", "batch_id"), small_tables, tmp_path)
    df = create_local_dataframe(
        spark,
        [("n/a", 2.0, None)],
        "country_code string, txn_value double, account_id string",
    )
    serving.fit_fill_values(df, tmp_path / "fills.json")
    assert json.loads((tmp_path / "fills.json").read_text()) == {"txn_value": 2.0}


def test_reloaded_scorecard_matches_original_request_scores(spark, tables):
    scores = train_and_serve_job(spark, tables).toPandas()
    assert list(scores.probability) == pytest.approx(
        list(scores.probability_before_save), abs=1e-12
    )
    join_keys = ["request_id", "record_no", ROLES.key]
    expected = run_duckdb_sql(scoring_sql.SCORE_REQUESTS, tables).to_pandas()
    assert sorted(scores[join_keys].values.tolist()) == sorted(
        expected[join_keys].values.tolist()
    )
    records = scores.merge(
        run_duckdb_sql(scoring_sql.PARSE_REQUESTS, tables).to_pandas(), on=join_keys
    )
    is_top_decile = records.txn_value > records.txn_value.quantile(0.9)
    assert (
        records.probability[is_top_decile].mean()
        > records.probability[~is_top_decile].mean()
    )


def test_serving_quarantines_invalid_records(spark, small_tables, tmp_path, capsys):
    cli.main(
        [
            "serve",
            table_path(small_tables, "scoring_requests"),
            str(tmp_path),
            "--model",
            small_tables,
        ]
    )
    invalid_records_sql = f"SELECT request_id, record_no, bad_fields FROM ({scoring_sql.VALIDATE_REQUESTS}) WHERE NOT is_valid"
    rejected_df = read_table(spark, tmp_path / "rejected.parquet").where(
        "reason IS NOT NULL"
    )
    actual = rejected_df.select("request_id", "record_no", "bad_fields")
    assert_same_table(
        actual.toArrow(), run_duckdb_sql(invalid_records_sql, small_tables)
    )
    assert (
        sum(json.loads(capsys.readouterr().out).values())
        == read_table(spark, tmp_path / "replies.parquet").count()
    )


def test_serving_fails_before_writing_when_model_is_missing(
    spark, small_tables, tmp_path
):
    with pytest.raises(FileNotFoundError):
        serving.serve_requests(
            load_table(spark, small_tables, "scoring_requests"),
            tmp_path / "model",
            tmp_path,
        )
    assert not list(tmp_path.iterdir())


def make_payment_batch(spark, *payments):
    """Build a DataFrame from ``(customer, amount, value, event day, recorded day)`` tuples, keyed by their repr."""
    rows = [
        (
            repr(payment),
            *payment[:3],
            *(datetime(2025, 1, day, tzinfo=UTC) for day in payment[3:]),
        )
        for payment in payments
    ]
    columns = f"customer_id string, amount double, txn_value double, {ROLES.time} timestamp, recorded_at timestamp"
    return create_local_dataframe(spark, rows, f"{ROLES.key} string, {columns}")


def test_merge_counts_late_arriving_payments_exactly_once(spark, tmp_path):
    old_df = make_payment_batch(spark, ("a", 1.0, 1.0, 5, 5))
    new_df = make_payment_batch(
        spark, ("b", 1.0, 1.0, 5, 5), ("c", 1.0, 1.0, 4, 4), ("d", 1.0, 1.0, 6, 6)
    )
    store = RfmsStore(spark, tmp_path)
    for payments in (old_df, new_df.union(new_df), old_df.union(new_df)):
        store.merge(payments)
    assert_same_rows(
        store.read().drop("change_kind"),
        compute_customer_rfms(old_df.union(new_df)).drop("payment_count"),
    )


def test_merge_is_idempotent_and_atomic(spark, tmp_path):
    old_df = make_payment_batch(spark, ("a", 1.0, 1.0, 5, 5), ("b", None, None, 1, 1))
    new_df = make_payment_batch(
        spark, ("a", 3.0, 5.0, 2, 8), ("c", 2.0, 2.0, 8, 8), (None, 1.0, 1.0, 9, 9)
    )
    store = RfmsStore(spark, tmp_path)
    store.merge(old_df)

    with pytest.raises(Exception, match="stopped"):
        store.merge(
            assign(new_df.repartition(2), {"amount": "double(raise_error('stopped'))"})
        )
    assert_same_rows(
        store.read().drop("change_kind"),
        compute_customer_rfms(old_df).drop("payment_count"),
    )

    expected = [
        ("a", 4, 2, 4.0, 3.0, "updated"),
        ("b", 8, 1, 0.0, None, "untouched"),
        ("c", 1, 1, 2.0, 2.0, "inserted"),
    ]
    for payments in (new_df, old_df.union(new_df)):
        store.merge(payments)
        assert_same_rows(store.read(), expected)


def test_cli_scores_preprocessed_csv_output(spark, small_tables, tmp_path):
    (tmp_path / "settings.json").write_text(
        json.dumps({"cleaning": {"fills": {"amount": "constant"}}})
    )
    raw_path = table_path(small_tables, "raw_transactions")
    settings_path = str(tmp_path / "settings.json")
    cli.main(["preprocess", raw_path, str(tmp_path), "--settings", settings_path])
    cli.main(
        ["score", str(tmp_path / "clean.csv"), str(tmp_path), "--model", small_tables]
    )
    clean_df, scores_df = (
        read_table(spark, tmp_path / name) for name in ("clean.csv", "scores.parquet")
    )
    assert clean_df.where("amount IS NULL").isEmpty()
    assert scores_df.where("probability BETWEEN 0 AND 1").count() == clean_df.count()


def test_clean_files_applies_custom_rules_and_skips_failed_casts(
    spark, tmp_path, capsys
):
    conversions = {"n": "bigint", "m": "bigint"}
    rules = {
        "time": None,
        "fills": {"n": "median"},
        "categories": ["kind"],
        "conversions": conversions,
    }
    (tmp_path / "settings.json").write_text(
        json.dumps({"reader": {"delimiter": "|"}, "cleaning": rules})
    )
    (tmp_path / "in.csv").write_bytes(
        b"kind|n|m\r\n a|1.0|1\r\n a|1.0|1\r\nb||x\r\nc|4.5|\r\nd|9|2\r\n"
    )
    cli.main(
        [
            "clean-files",
            str(tmp_path / "in.csv"),
            str(tmp_path),
            "--settings",
            str(tmp_path / "settings.json"),
        ]
    )
    report = json.loads(capsys.readouterr().out)
    assert (report["repeated_rows_removed"], report["converted"]) == (
        1,
        {"n": "bigint"},
    )
    expected = [("A", 1, "1"), ("B", 2, "x"), ("C", 4, None), ("D", 9, "2")]
    assert_same_rows(read_table(spark, tmp_path / "clean.csv"), expected)


def test_segment_command_preserves_leading_zeros_and_accepts_segment_count(
    spark, tmp_path
):
    lines = [
        f"customer_id,{ROLES.time},amount,txn_value",
        "007,2025-01-01,1,1",
        "7,2025-01-02,9,9",
        "8,2025-01-03,8,8",
    ]
    (tmp_path / "in.csv").write_bytes("\r\n".join(lines).encode())
    cli.main(["segment", str(tmp_path / "in.csv"), str(tmp_path), "--segments", "2"])
    labels_df = read_table(spark, tmp_path / "customers.parquet").select(
        "customer_id", "rfms_label"
    )
    assert_same_rows(labels_df, [("007", "Bad"), ("7", "Good"), ("8", "Good")])


def test_unknown_settings_section_raises(spark, tmp_path):
    (tmp_path / "settings.json").write_text(json.dumps({"grid": {}}))
    with pytest.raises(ValueError, match="Unknown sections .*: grid"):
        cli.main(
            [
                "train",
                "ledger.parquet",
                str(tmp_path),
                "--settings",
                str(tmp_path / "settings.json"),
            ]
        )
