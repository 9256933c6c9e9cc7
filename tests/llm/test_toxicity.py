"""Tests for ordinal regression on known parameters and toxicity scoring on held-out labels. Insults are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, concat_ws, lit

from shoptrail.llm import queries
from shoptrail.llm.corpus import Corpus
from shoptrail.llm.ordinal import SparseMatrix, fit_ordinal
from shoptrail.llm.toxicity import drop_toxic, train_severity_model, with_toxicity
from tests.helpers import rows
from tests.llm.samples import EDGE_CASE_DOCUMENTS, make_numbered_documents, prose

INSULTS = ["", "grumbly snorkish", "grumbly blarghwit vexmonger"]
LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def graded_model(spark):
    rng = random.Random(0)
    grades = rng.choices(range(3), [6, 2, 2], k=400)
    docs = make_numbered_documents(
        spark,
        (
            f"{prose(doc_id, 60)} {INSULTS[grade]}"
            for doc_id, grade in enumerate(grades)
        ),
    )
    edge_case_labels = [(None, 2), (1, None), (2, -1), (10**6, 2), (3, grades[3])]
    return train_severity_model(
        docs,
        spark.createDataFrame([*enumerate(grades), *edge_case_labels], LABEL_SCHEMA),
    )


def test_fit_ordinal_recovers_shared_weights_and_ordered_thresholds():
    rng = np.random.default_rng(0)
    features = rng.random((8000, 4)) < 0.3
    weights = np.array([3, 1.5, 0, -1])
    thresholds = np.array([0.5, 1.5, 3.5])
    grades = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    model = fit_ordinal(
        SparseMatrix(features.shape, *np.nonzero(features), np.ones(features.sum())),
        grades,
        lasso=0.5,
    )
    assert model.weights == pytest.approx(weights, abs=0.15)
    assert model.thresholds == pytest.approx(thresholds, abs=0.15)


def test_expected_severity_tracks_grade_and_stemming_matches_inflections(
    spark, graded_model
):
    insults = [*INSULTS, "“GRUMBLYish” blarghwits—vexmongering!"]
    scored_df = with_toxicity(
        make_numbered_documents(
            spark, (f"{prose(999, 60)} {insult}" for insult in insults)
        ),
        graded_model,
    )
    assert rows(scored_df, "doc_id", "grade", "toxic") == [
        (0, 0, False),
        (1, 1, True),
        (2, 2, True),
        (3, 2, True),
    ]
    *base_severities, inflected_severity = (
        severity for _, severity in rows(scored_df, "doc_id", "severity")
    )
    assert (
        base_severities == pytest.approx([0, 1, 2], abs=0.1)
        and inflected_severity > 1.5
    )


def test_high_recall_and_low_false_positive_rate_on_held_out_documents(
    spark, large_dir
):
    corpus = Corpus(spark, large_dir)
    docs = corpus.documents()
    labels = corpus.labels()
    is_held_out = col("doc_id") % 5 == 1
    model = train_severity_model(docs, labels.filter(~is_held_out))
    scored_df = with_toxicity(docs, model).join(
        labels.filter(is_held_out).selectExpr("doc_id", "toxic AS label"), "doc_id"
    )
    flag_rate_by_label = dict(
        scored_df.groupBy("label").agg(avg(col("toxic").cast("int"))).collect()
    )
    assert flag_rate_by_label[1] > 0.9 and flag_rate_by_label[0] < 0.01
    assert set(rows(scored_df, "grade")) == {(0,), (1,), (2,)}


def test_toxicity_query_scores_every_document(spark, sample_dir):
    scored_df = queries.toxicity_scores(spark, sample_dir)
    assert rows(scored_df.dropna(), "doc_id") == rows(
        Corpus(spark, sample_dir).documents(), "doc_id"
    )


def test_edge_case_rows_are_not_flagged_and_long_text_is_not_truncated(
    odd_docs, no_docs, graded_model
):
    assert rows(with_toxicity(odd_docs, graded_model), "toxic") == [(False,)] * len(
        EDGE_CASE_DOCUMENTS
    )
    assert rows(drop_toxic(odd_docs, graded_model)) == rows(odd_docs)
    toxic_docs = odd_docs.withColumn(
        "text", concat_ws(" ", "text", lit(f"{INSULTS[2]} " * 100))
    )
    assert (
        drop_toxic(toxic_docs, graded_model).isEmpty()
        and drop_toxic(no_docs, graded_model).isEmpty()
    )


@pytest.mark.parametrize(
    "labels", [[], [(1, 0), (5, 0), (8, 0)], [(1, 0), (5, 0), (5, 1), (6, 0), (8, 0)]]
)
def test_model_trained_on_uninformative_labels_drops_no_documents(
    spark, odd_docs, labels
):
    model = train_severity_model(odd_docs, spark.createDataFrame(labels, LABEL_SCHEMA))
    assert drop_toxic(odd_docs, model).count() == len(EDGE_CASE_DOCUMENTS)
