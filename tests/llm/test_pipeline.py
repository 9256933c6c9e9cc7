"""Tests for each stage of the corpus pipeline."""

from collections import Counter

import pytest

import corpus_pipeline
from shoptrail.llm.corpus import Corpus
from shoptrail.sources.storage import materialize
from tests.helpers import column, rows


def test_each_stage_transforms_previous_stage_output(spark, sample_dir):
    corpus = Corpus(spark, sample_dir)
    stage_dfs = [corpus.documents()]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], sample_dir)))
    docs_df, non_toxic_df, deduplicated_df, mixed_df, packed_df = stage_dfs
    assert (
        docs_df.dtypes
        == non_toxic_df.dtypes
        == deduplicated_df.dtypes
        == mixed_df.dtypes
    )
    assert (
        set(rows(docs_df))
        > set(rows(non_toxic_df))
        > set(rows(deduplicated_df))
        >= set(rows(mixed_df))
    )

    retained_ids = set(column(non_toxic_df, "doc_id"))
    confusion_matrix = Counter(
        (toxic, doc_id in retained_ids)
        for doc_id, toxic in rows(corpus.labels(), "doc_id", "toxic")
    )
    assert (
        confusion_matrix[1, False] > 4 * confusion_matrix[1, True]
        and confusion_matrix[0, True] > 99 * confusion_matrix[0, False]
    )
    assert (
        len(set(column(deduplicated_df, "text")))
        == deduplicated_df.count()
        > 0.8 * non_toxic_df.count()
    )
    words_before, words_after = (
        sum(len(text.split()) for text in column(df, "text"))
        for df in (deduplicated_df, mixed_df)
    )
    assert words_after == pytest.approx(1.5 * words_before, rel=0.02)
    assert column(packed_df.filter("start = 0"), "doc_id") == column(mixed_df, "doc_id")


@pytest.mark.parametrize("table", ["odd_docs", "no_docs"])
def test_handles_edge_case_and_empty_corpora(spark, request, table, tmp_path):
    docs_df = request.getfixturevalue(table)
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    labels_df = spark.createDataFrame(
        [(4, 0), (5, 0), (None, None)], "doc_id long, toxic int"
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    packed_ids = set(column(corpus_pipeline.run(spark, str(tmp_path)), "doc_id"))
    assert packed_ids == set(column(docs_df, "doc_id")) - {2, 3}
