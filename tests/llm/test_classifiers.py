"""Test the quality and toxicity classifiers on held-out documents."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from meterhouse.llm import queries
from meterhouse.llm.quality_classifier import score_quality, train_quality_classifier
from meterhouse.llm.toxicity import score_toxicity, train_toxicity_classifier
from meterhouse.llm.training import (
    TrainingSchedule,
    fit_on_sample,
    load_weights,
    save_weights,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    prose,
    with_conflicting_columns,
)
from tests.support.trips import make_df

CLASSIFIERS = pytest.mark.parametrize(
    ("train", "score"),
    [
        (train_quality_classifier, score_quality),
        (train_toxicity_classifier, score_toxicity),
    ],
)


def make_labels(spark, pairs):
    return make_df(spark, "doc_id bigint, label int", pairs)


def compute_scores(spark, score_fn, weights, texts) -> np.ndarray:
    rows = collect_by_id(score_fn(make_documents(spark, texts), weights))
    return np.array([rows[i].score for i in range(len(texts))])


def test_subword_features_generalize_to_unseen_words(spark):
    texts = [
        prose(n, 30) if n % 2 else prose(n, 30).replace(" ", "zzq ") for n in range(100)
    ]
    labels = make_labels(spark, [(n, n % 2) for n in range(100)])
    weights = train_quality_classifier(make_documents(spark, texts), labels)
    good, bad = compute_scores(
        spark, score_quality, weights, ["badofigukale", "yxyzzq ychzzq"]
    )
    assert good > 0.7 and bad < 0.3


def test_skip_grams_capture_word_order_with_sparse_weights(spark):
    # The synthetic toxic pattern is "you <any word> turnip". The reverse order is non-toxic.
    def make_text(n: int) -> str:
        first, last = ("you", "turnip") if n % 2 else ("turnip", "you")
        return f"{prose(n, 10)} {first} x{n} {last} {prose(1000 + n, 10)}"

    labels = make_labels(spark, [(n, n % 2) for n in range(300)])
    weights = train_toxicity_classifier(
        make_documents(spark, [*map(make_text, range(300))]), labels
    )
    held_out = [make_text(n).upper() for n in range(300, 400)]
    is_toxic = compute_scores(spark, score_toxicity, weights, held_out) > 0.5
    assert (is_toxic == np.arange(100) % 2).mean() > 0.95
    assert len(weights["buckets"]) < 2000 and weights["values"].all()


@CLASSIFIERS
def test_reloaded_model_scores_edge_case_rows(spark, tmp_path, train, score):
    texts = [*EDGE_CASE_TEXTS, "one", "unnamed"]
    ids = [*range(len(EDGE_CASE_TEXTS)), 3, None]
    documents = with_conflicting_columns(make_documents(spark, texts, ids))
    pairs = [(n, n % 2) for n in range(len(EDGE_CASE_TEXTS))] + [
        (3, 0),
        (None, 1),
        (4, None),
        (77, 1),
    ]
    weights = train(documents, make_labels(spark, pairs), TrainingSchedule(100, 20, 2))
    save_weights(spark, weights, str(tmp_path / "model"))

    scored_df = score(documents, load_weights(spark, str(tmp_path / "model")))
    assert scored_df.columns == documents.columns
    scores = [(row.text, row.score) for row in scored_df.collect()]
    assert len(scores) == len(texts) and all(0 <= value <= 1 for _, value in scores)
    assert len({value for text, value in scores if not (text or "").strip()}) == 1
    assert len({value for text, value in scores if text == "one"}) == 1


@CLASSIFIERS
def test_handles_empty_training_and_scoring_input(spark, train, score):
    weights = train(make_documents(spark, []), make_labels(spark, [(1, 1)]))
    assert (
        list(compute_scores(spark, score, weights, ["a text", None, ""])) == [0.5] * 3
    )
    assert score(make_documents(spark, []), weights).collect() == []
    null_text_weights = train(
        make_documents(spark, [None]), make_labels(spark, [(0, 1)])
    )
    assert compute_scores(spark, score, null_text_weights, [""])[0] > 0.5


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    def record_examples(examples, n_examples):
        seen = [text for texts, _ in examples for text in texts.to_pylist()]
        return {"seen": np.array(seen), "announced": np.array(n_examples)}

    documents = make_documents(spark, [str(n) for n in range(50)])
    labels = make_labels(spark, [(n, 1) for n in range(500)])
    first, second = (
        fit_on_sample(
            documents.repartition(n_partitions),
            labels,
            record_examples,
            TrainingSchedule(10, 30, 5),
        )
        for n_partitions in (1, 7)
    )
    assert list(first["seen"]) == list(second["seen"])
    assert (len(first["seen"]), len(set(first["seen"])), first["announced"]) == (
        30,
        10,
        30,
    )


@pytest.mark.parametrize(
    ("query", "label", "least_recall"),
    [
        (queries.quality_scores, "quality", 0.9),
        (queries.toxicity_scores, "toxic", 0.65),
    ],
)
def test_predicts_held_out_labels_without_leakage(
    spark, sample_dir, tmp_path, query, label, least_recall
):
    scored = (
        query(spark, sample_dir).toPandas().sort_values("doc_id", ignore_index=True)
    )
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pandas()
    held_out = scored[scored.held_out].merge(labels)
    for _, class_rows in held_out.groupby(label):
        assert (class_rows.predicted == class_rows[label]).mean() >= least_recall

    labels.loc[labels.doc_id.isin(held_out.doc_id), label] ^= 1
    labels.to_parquet(tmp_path / "labels.parquet")
    documents = spark.read.parquet(f"{sample_dir}/documents.parquet")
    masked_df = documents.withColumns({"lang": lit("?"), "source": lit("?")})
    masked_df.write.parquet(str(tmp_path / "documents.parquet"))
    rescored = (
        query(spark, str(tmp_path)).toPandas().sort_values("doc_id", ignore_index=True)
    )
    assert rescored.equals(scored)
