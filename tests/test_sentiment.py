"""Tests for the sentiment classifier against MLlib and worked examples, using synthetic texts."""

import json

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IDF, HashingTF, StopWordsRemover, Tokenizer

from aftertaste.models.export import export_classifier
from aftertaste.models.features import Featurizer, labelled, train_test_split
from aftertaste.models.sentiment import SentimentModel
from aftertaste.plans.sentiment import predict_texts, train_from_files
from aftertaste.sources.files import from_texts
from aftertaste.sources.tables import Tables
from tests.support import assert_rows_equal, get_physical_plan, collect_sorted_rows

BASIC_FEATURIZER = Featurizer(stop_words=())
TRAINING_EXAMPLES = [
    ("fresh fresh soup", 1),
    ("friendly soup", 1),
    ("fresh bread", 1),
    ("cold soup", 0),
    ("cold rude", 0),
]


def create_examples_df(spark, rows):
    return spark.createDataFrame(rows, "text string, label int").coalesce(1)


def predictions(model, spark, texts):
    return [row.prediction for row in model.predict(from_texts(spark, texts)).collect()]


@pytest.fixture(scope="module")
def halves(spark, sample_dir):
    return train_test_split(labelled(Tables(spark, sample_dir).reviews))


@pytest.fixture(scope="module")
def mllib_model(halves):
    stages = [
        Tokenizer(inputCol="text", outputCol="tokens"),
        StopWordsRemover(inputCol="tokens", outputCol="terms"),
        HashingTF(inputCol="terms", outputCol="counts"),
        IDF(inputCol="counts", outputCol="features"),
        NaiveBayes(),
    ]
    return Pipeline(stages=stages).fit(halves[0])


def test_scores_match_mllib(halves, mllib_model):
    train_df, test_df = halves
    scored_df = SentimentModel.fit(train_df, Featurizer.with_stop_words()).predict(
        test_df
    )
    comparison_df = mllib_model.transform(
        scored_df.withColumnRenamed("prediction", "ours")
    )
    rows = comparison_df.select(
        "margin", "ours", "rawPrediction", "prediction", "label"
    ).collect()
    for row in rows:
        assert row.margin == pytest.approx(
            row.rawPrediction[1] - row.rawPrediction[0], abs=1e-6
        )
        assert row.ours == row.prediction
    assert sum(row.ours == row.label for row in rows) > sum(row.label for row in rows)


def test_predicts_with_saved_mllib_model(spark, mllib_model, tmp_path):
    mllib_model.save(str(tmp_path / "model"))
    texts = ["Horrible, the worst.", "A great little gem!"]
    expected = [
        row.prediction
        for row in mllib_model.transform(from_texts(spark, texts)).collect()
    ]
    scored_df = predict_texts(spark, str(tmp_path / "model"), [*texts, None])
    assert [row[-1] for row in collect_sorted_rows(scored_df)] == [*expected, None]


def test_predictions_and_margins_match_worked_example(spark):
    model = SentimentModel.fit(
        create_examples_df(spark, TRAINING_EXAMPLES), BASIC_FEATURIZER
    )
    rows = model.predict(
        from_texts(spark, ["FRESH", "cold rude", "unseen", " ", None])
    ).collect()
    assert [row.prediction for row in rows] == [1.0, 0.0, 1.0, 1.0, None]
    expected_margins = [1.067293, -1.129567, 0.287667, 0.287682, None]
    assert [row.margin for row in rows] == pytest.approx(expected_margins, abs=2e-6)


@pytest.mark.parametrize(
    ("training", "expected"),
    [
        ([("hot", 1), ("cold", 0)], [1.0, 0.0, 0.0]),
        ([("hot", 1)], [1.0, 1.0, 1.0]),
        ([("cold", 0)], [0.0, 0.0, 0.0]),
        ([], [0.0, 0.0, 0.0]),
    ],
)
def test_ties_and_missing_labels(spark, training, expected):
    model = SentimentModel.fit(create_examples_df(spark, training), BASIC_FEATURIZER)
    assert predictions(model, spark, ["hot", "hot cold", "other"]) == expected


def test_save_overwrites_model_and_preserves_featurizer(spark, tmp_path):
    SentimentModel.fit(create_examples_df(spark, [("cold", 1)]), BASIC_FEATURIZER).save(
        tmp_path
    )
    model = SentimentModel.fit(
        create_examples_df(spark, TRAINING_EXAMPLES),
        Featurizer(("rude", "it's"), 64),
        0.5,
    )
    model.save(tmp_path)
    loaded_model = SentimentModel.load(spark, tmp_path)
    assert (loaded_model.featurizer, loaded_model.smoothing) == (model.featurizer, 0.5)
    texts_df = from_texts(spark, ["cold", "RUDE", "fresh soup"])
    assert_rows_equal(loaded_model.predict(texts_df), model.predict(texts_df).collect())


def test_missing_model_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        predict_texts(spark, str(tmp_path), ["fresh"])


def test_incremental_update_with_removed_rows_matches_full_refit(spark):
    removed = [("stale bread", 0), ("fresh soup", 0)]
    model = SentimentModel.fit(
        create_examples_df(spark, TRAINING_EXAMPLES[:3] + removed), BASIC_FEATURIZER
    )
    updated = model.updated(
        create_examples_df(spark, TRAINING_EXAMPLES[3:]),
        create_examples_df(spark, removed),
    )
    refitted = SentimentModel.fit(
        create_examples_df(spark, TRAINING_EXAMPLES), BASIC_FEATURIZER
    )
    assert collect_sorted_rows(updated.statistics) == collect_sorted_rows(
        refitted.statistics
    )


def test_scoring_does_not_shuffle(spark, odd_dir):
    model = SentimentModel.fit(
        create_examples_df(spark, TRAINING_EXAMPLES), BASIC_FEATURIZER
    )
    assert "Exchange" not in get_physical_plan(
        model.predict(Tables(spark, odd_dir).unrated_texts)
    )


@pytest.mark.parametrize("key", ["key", None])
def test_train_test_split_is_disjoint_and_complete(spark, key):
    df = spark.range(400).selectExpr("cast(id AS string) AS key")
    train_rows, test_rows = (
        collect_sorted_rows(split) for split in train_test_split(df, key)
    )
    assert sorted(train_rows + test_rows) == collect_sorted_rows(df)
    assert 160 < len(train_rows) < 240


def test_trains_on_reviews_without_ids(spark, tmp_path):
    examples = [(5, "good"), (1, "awful")] * 20
    records = [
        {"stars": stars, "text": f"{word} {i}"}
        for i, (stars, word) in enumerate(examples)
    ]
    (tmp_path / "reviews.json").write_text(
        "\n".join(map(json.dumps, [*records, {"stars": 3}]))
    )
    model_path = str(tmp_path / "model")
    report = train_from_files(spark, str(tmp_path / "reviews.json"), model_path).first()
    assert report.train_rows > 0 and report.train_rows + report.test_rows == 40
    assert report.skipped_rows == 1
    scored_df = predict_texts(spark, model_path, ["good", "awful"])
    assert [row[-1] for row in collect_sorted_rows(scored_df)] == [1.0, 0.0]


def test_export_overwrites_previous_model_and_loads_as_pipeline_model(spark, tmp_path):
    def export(path, first, second):
        rows = [
            (stars, f"{word} {i}") for i in range(9) for stars, word in (first, second)
        ]
        reviews_df = spark.createDataFrame(rows, "stars int, text string").coalesce(1)
        return export_classifier(reviews_df, path, Featurizer((), 1024))

    single_class_df = export(tmp_path / "model", (5, "hot"), (4, "cold"))
    assert {row.prediction for row in single_class_df.collect()} == {None}
    assert not (tmp_path / "model").exists()
    export(tmp_path / "model", (5, "hot"), (1, "cold"))
    export(tmp_path / "model", (5, "cold"), (1, "hot"))
    scored_df = PipelineModel.load(str(tmp_path / "model")).transform(
        from_texts(spark, ["COLD"])
    )
    assert scored_df.first().prediction == 1.0
    with pytest.raises(FileExistsError):
        export(tmp_path, (5, "cold"), (1, "hot"))
