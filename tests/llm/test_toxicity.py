"""Test toxicity scoring on texts with injected insults. All data, including the insults, is synthetic."""

import random

import pytest

from aftertaste.llm.jobs import read_table, toxicity_scores
from aftertaste.llm.toxicity import drop_toxic, fit_toxicity, sample_labels
from tests.llm.support import (
    LABELS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    make_df,
    random_text,
)
from tests.support import get_physical_plan

INSULTS = ("numbskull", "dimwit", "blockhead", "dolt")


def scores(spark, model, texts):
    scores_df = documents(spark, enumerate(texts)).select(model.assess("text")["score"])
    return [score for (score,) in scores_df.collect()]


@pytest.fixture(scope="module")
def model(spark):
    rng, rows, labels = random.Random(4), [], []
    for doc_id in range(600):
        is_toxic = doc_id % 6 == 0
        injected_words = (
            rng.choices(INSULTS, k=3) if is_toxic else ["bolt"] * (doc_id % 5 == 0)
        )
        rows.append(
            (
                doc_id,
                " ".join(
                    f"{random_text(rng, 12)} {word}"
                    for word in [*injected_words, "end"]
                ),
            )
        )
        labels.append((doc_id, None, int(is_toxic)))
    for doc_id in range(600, 660):
        rows.append((doc_id, "a dimwit saw the zeppelin and a numbskull did not"))
        labels.append((doc_id, None, 1))
    rows += [(700 + i, text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    labels += [(700 + i, None, 0) for i in range(len(EDGE_CASE_TEXTS))]
    labels += [(None, None, 1), (1, None, None), (0, None, 0), labels[2]]
    return fit_toxicity(documents(spark, rows), make_df(spark, LABELS_SCHEMA, labels))


def test_lexicon_learns_insults_but_not_words_unique_to_duplicated_text(model):
    assert (
        set(INSULTS) <= set(model.lexicon.terms)
        and "zeppelin" not in model.lexicon.terms
    )


def test_flags_misspelled_insults_but_not_quotations(spark, model):
    toxic_texts = [
        "what a dimwit, what a NUMBSKULL!",
        "what a d1mwit, what a numskul, what a bl*ckhead",
        "you dimwit",
        f'a stray " mark, {"filler " * 30} dimwit dolt blockhead {"filler " * 30} and " one more',
        "filler " * 5000 + "dolt dimwit filler " * 40,
    ]
    benign_texts = [
        'the review read "you dimwit, you numbskull" in full',
        "the word dimwit, like the term blockhead",
        "a bolt, a bolt and one more bolt",
        "zeppelin zeppelin zeppelin",
        *EDGE_CASE_TEXTS,
    ]
    actual_scores = scores(spark, model, toxic_texts + benign_texts)
    assert [score >= 0.7 for score in actual_scores] == [True] * len(toxic_texts) + [
        False
    ] * len(benign_texts)
    assert all(0 <= score <= 1 for score in actual_scores)


def test_filtering_preserves_columns_and_avoids_shuffle(spark, model):
    corpus_df = documents(
        spark, [(1, "you dolt, you dimwit"), (2, None), (3, "fine"), (3, "fine")]
    )
    filtered_df = drop_toxic(corpus_df, model, 0.7)
    assert (
        filtered_df.columns == corpus_df.columns
        and "Exchange" not in get_physical_plan(filtered_df)
    )
    assert [row.doc_id for row in filtered_df.collect()] == [2, 3, 3]


def test_seed_terms_work_without_labels(spark):
    seeded_model = fit_toxicity(
        documents(spark, []), make_df(spark, LABELS_SCHEMA, []), seed_terms=["Dimwit"]
    )
    toxic_score, benign_score = scores(
        spark, seeded_model, ["you dimwitt", "you there"]
    )
    assert toxic_score >= 0.7 > benign_score


def test_label_sample_is_bounded_and_independent_of_partitioning(spark):
    def sample_doc_ids(num_labels, num_partitions):
        labels_df = spark.range(num_labels, numPartitions=num_partitions).toDF("doc_id")
        return {row.doc_id for row in sample_labels(labels_df, 1000).collect()}

    assert sample_doc_ids(1000, 3) == set(range(1000)) and sample_doc_ids(0, 1) == set()
    sampled_ids = sample_doc_ids(50_000, 1)
    assert 900 < len(sampled_ids) <= 1000 and sampled_ids == sample_doc_ids(50_000, 7)


def test_recall_and_false_positive_rate_on_held_out_sample(spark, sample_dir):
    labels_df = read_table(spark, sample_dir, "labels")
    held_out_df = toxicity_scores(spark, sample_dir).where("held_out")
    held_out_df = held_out_df.join(labels_df, "doc_id").toPandas()
    assert held_out_df.predicted[held_out_df.toxic == 1].mean() > 0.5
    assert held_out_df.predicted[held_out_df.toxic == 0].mean() < 0.02
