"""Tests for data splits, the four classifiers and their hyperparameters."""

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.ml.functions import vector_to_array

from riskloom.functions.frames import assign
from riskloom.modeling import classifiers
from riskloom.modeling.classifiers import (
    BOOSTING,
    FOREST,
    LOGISTIC,
    TREE,
    fit_classifier,
    sample_training_rows,
)
from riskloom.modeling.features import assemble_feature_vector
from riskloom.modeling.scoring import load_model, build_training_table
from riskloom.schema import ROLES
from riskloom.storage import stage_parquet
from tests.support import assert_same_rows, column


@pytest.fixture(scope="module")
def rows(spark, small_tables, payments):
    return sample_training_rows(
        stage_parquet(
            build_training_table(payments, load_model(spark, small_tables)), "inputs"
        )
    )


def sigmoid(margins):
    return 1 / (1 + np.exp(-margins))


def make_training_data(spark, num_rows, fraud_condition):
    """Build synthetic training data whose only varying features are ``amount`` and ``txn_value``."""
    features = dict.fromkeys(ROLES.model_features, "0F") | {
        "amount": "float(id)",
        "txn_value": "float(hash(id) % 50)",
    }
    return assign(
        assign(spark.range(num_rows), features | {ROLES.key: "string(id)"}),
        {ROLES.target: f"int({fraud_condition})"},
    )


def test_feature_vector_follows_model_feature_order(rows):
    row = assemble_feature_vector(rows, ROLES.model_features).first()
    assert list(row.features) == [row[name] for name in ROLES.model_features]


def test_boosting_stage_fits_residuals_of_previous_stages(spark):
    train_df = sample_training_rows(
        make_training_data(spark, 400, "(id < 150) = (txn_value < 10)")
    )
    model = fit_classifier(
        train_df, BOOSTING, {"trees": 3, "max_depth": 1, "learning_rate": 0.5}
    ).model
    signed_labels = 2 * np.array(column(train_df, ROLES.target)) - 1
    features_df = assemble_feature_vector(train_df, ROLES.model_features)
    first_preds, second_preds, third_preds = (
        np.array(column(tree.transform(features_df), "prediction"))
        for tree in model.trees
    )
    residuals = (
        4
        * signed_labels
        * sigmoid(-2 * signed_labels * (first_preds + 0.5 * second_preds))
    )
    assert list(third_preds) == pytest.approx(
        [residuals[third_preds == leaf_value].mean() for leaf_value in third_preds]
    )


def test_high_max_bins_allows_splits_in_distribution_tail(spark):
    train_df = sample_training_rows(make_training_data(spark, 1000, "id >= 997"))
    model = fit_classifier(train_df, BOOSTING, {"trees": 2, "max_bins": 1000})
    assert column(classifiers.predict(model, train_df), "prediction") == column(
        train_df, ROLES.target
    )


def test_seeded_forest_is_independent_of_parallelism_and_partitioning(
    spark, monkeypatch
):
    input_df = make_training_data(spark, 61_000, "hash(id, 1) % 3 = 0")
    scored_dfs = []
    for parallelism in (2, 4):
        monkeypatch.setattr(SparkContext, "defaultParallelism", parallelism)
        forest = fit_classifier(
            sample_training_rows(input_df.repartition(parallelism)),
            FOREST,
            {"trees": 3, "max_depth": 3},
        )
        scored_dfs.append(
            forest.add_probability(input_df.filter("id % 500 = 0")).select(
                "id", "probability"
            )
        )
    assert_same_rows(*scored_dfs, tolerance=0)


def test_forest_batch_scoring_exactly_matches_mllib(spark):
    input_df = make_training_data(spark, 3000, "hash(id, 1) % 3 = 0")
    forest = fit_classifier(
        sample_training_rows(input_df.filter("id % 2 = 0")),
        FOREST,
        {"trees": 7, "max_depth": 14},
    )
    input_df = assign(input_df, {"amount": "if(id % 100 = 1, float('nan'), amount)"})
    scored_df = forest.add_probability(input_df)
    expected_df = forest.model.transform(
        assemble_feature_vector(input_df, ROLES.model_features)
    )
    expected_df = expected_df.select(
        "id", vector_to_array("probability")[1].alias("probability")
    )
    assert_same_rows(scored_df.select("id", "probability"), expected_df, tolerance=0)
    assert (
        "ArrowEvalPython" in scored_df._jdf.queryExecution().executedPlan().toString()
    )


@pytest.mark.parametrize(
    ("model_name", "settings"),
    [
        (LOGISTIC, {"c": 0.01}),
        (FOREST, {"trees": 3, "max_depth": 3}),
        (BOOSTING, {"trees": 2}),
        (TREE, {"max_depth": 3}),
    ],
)
def test_save_and_load_preserve_predictions(
    spark, rows, tmp_path, model_name, settings
):
    fitted = fit_classifier(rows, model_name, settings)
    classifiers.save_classifier(spark, str(tmp_path), fitted)
    loaded = classifiers.load_classifier(spark, str(tmp_path))
    assert_same_rows(
        classifiers.predict(loaded, rows),
        classifiers.predict(fitted, rows),
        tolerance=0,
    )


def test_save_overwrites_tree_model_without_deleting_existing_files(
    spark, rows, tmp_path
):
    classifiers.save_classifier(
        spark, str(tmp_path), fit_classifier(rows, TREE, {"max_depth": 1})
    )
    (tmp_path / "trees" / "remarks.txt").write_text("approved")
    refitted = fit_classifier(rows, TREE, {"max_depth": 2})
    classifiers.save_classifier(spark, str(tmp_path), refitted)
    assert (
        classifiers.load_classifier(spark, str(tmp_path)).model.numNodes
        == refitted.model.numNodes
        > 3
    )
    assert [path.read_text() for path in tmp_path.rglob("remarks.txt")] == ["approved"]


def test_model_trained_on_single_class_predicts_that_class(rows):
    model = fit_classifier(rows.filter("fraud_result = 1"), FOREST)
    assert set(column(classifiers.predict(model, rows), "prediction")) == {1}


def test_unknown_model_or_hyperparameter_raises(rows):
    with pytest.raises(ValueError, match="Unknown model"):
        fit_classifier(rows, "perceptron")
    with pytest.raises(ValueError, match="has no setting trees"):
        fit_classifier(rows, TREE, {"trees": 3})


def test_forest_nodes_are_exported_once_across_save_load_and_scoring(
    spark, tmp_path, monkeypatch
):
    train_df = sample_training_rows(make_training_data(spark, 300, "id % 3 = 0"))
    export_calls = []
    original_export = classifiers.TreeNodes.of
    monkeypatch.setattr(
        classifiers.TreeNodes,
        "of",
        lambda *args: export_calls.append(args) or original_export(*args),
    )
    forest = fit_classifier(train_df, FOREST, {"trees": 3, "max_depth": 3})
    classifiers.save_classifier(spark, str(tmp_path), forest)
    loaded = classifiers.load_classifier(spark, str(tmp_path))
    first_scores, *subsequent_scores = (
        column(model.add_probability(train_df), "probability")
        for model in (forest, forest, loaded)
    )
    assert subsequent_scores == [first_scores, first_scores]
    assert len(export_calls) == 1
