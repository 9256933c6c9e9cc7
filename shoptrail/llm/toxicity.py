"""Toxicity scoring as expected severity, using ordinal regression on sparse word features.

The features are a text's words and their byte prefixes, which approximate stemming. Spark counts them over a
labelled sample and selects those associated with toxicity. The regression is fitted to the selected features, and
the resulting small model scores every document without a shuffle.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    desc,
    greatest,
    lit,
    log,
    when,
    xxhash64,
)

from shoptrail.functions.runs import run_offsets, run_ids
from shoptrail.llm.batches import (
    rebatch_by_text_size,
    map_batches,
    map_texts,
    sanitize_text,
)
from shoptrail.llm.hashing import WHITE_SPACE, Words, count_per_text, mix64
from shoptrail.llm.ordinal import OrdinalModel, SparseMatrix, fit_ordinal
from shoptrail.operators.ranking import first_per_key
from shoptrail.sources.storage import materialize, temporary_steps

_SEPARATORS = WHITE_SPACE + string.punctuation.encode()
_NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7F\p{L}\p{M}\p{N}]"
_STEM_BYTES = (4, 5, 6, 7)

# A feature is a candidate if it doubles the odds of toxicity, and its G statistic is significant at the 0.1% level.
_MIN_ODDS_RATIO = 2
_MIN_G_STATISTIC = 10.83


@dataclass(frozen=True)
class SeverityModel:
    """The selected feature hashes and the ordinal regression fitted to them."""

    features: np.ndarray
    regression: OrdinalModel

    def assess(self, text: Column | str) -> Column:
        """Predict a text's expected ``severity``, median ``grade`` and ``toxic_probability``, i.e. P(grade > 0)."""

        def predict_batch(texts: pa.Array) -> pa.Array:
            exceedance = self.regression.exceedance(
                _build_design_matrix(texts, self.features)
            )
            fields = [
                exceedance.sum(axis=1),
                (exceedance > 0.5).sum(axis=1, dtype=np.int32),
                exceedance[:, 0],
            ]
            return pa.StructArray.from_arrays(
                fields, ["severity", "grade", "toxic_probability"]
            )

        return map_texts(
            text,
            predict_batch,
            "struct<severity: double, grade: int, toxic_probability: double>",
        )


def with_toxicity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Add ``severity``, ``grade``, ``toxic_probability`` and a ``toxic`` flag, computed over each full ``text``.

    A null or empty text is scored like any text with none of the model's features. A grade counts as exceeded only
    if the probability is strictly above 0.5. Rows are scored independently, without a shuffle: duplicate rows get
    equal scores, nulls in other columns have no effect, and empty input gives empty output. Existing columns with
    the same names are replaced.
    """
    scored = docs.withColumn("severity", model.assess("text"))
    fields = {
        name: col("severity")[name]
        for name in ("severity", "grade", "toxic_probability")
    }
    return scored.withColumns({**fields, "toxic": fields["grade"] > 0})


def drop_toxic(docs: DataFrame, model: SeverityModel, max_grade: int = 0) -> DataFrame:
    """Drop the rows that `with_toxicity` would grade above ``max_grade``, leaving the rest unchanged."""
    return docs.where(model.assess("text")["grade"] <= max_grade)


def train_severity_model(
    docs: DataFrame,
    labels: DataFrame,
    grade_col: str = "toxic",
    split_binary: bool = True,
    sample_size: int = 30_000,
    max_features: int = 2048,
    l1_penalty: float = 0.5,
) -> SeverityModel:
    """Train a model on ``labels``, which map ``doc_id`` to a grade in ``grade_col``, from 0 (non-toxic) upwards.

    If there are only grades 0 and 1, ``split_binary`` relabels the half of the toxic documents that an initial fit
    scores highest as grade 2. At most ``sample_size`` labelled documents are sampled by hash, and only their values
    for at most ``max_features`` features are collected to the driver.

    Labels with a null or negative grade, a null id or no matching document are ignored. Labels are deduplicated by id
    and by text, keeping the highest grade. With no toxic examples, the model predicts non-toxic for everything.
    """
    with temporary_steps(docs.sparkSession):
        sample = _sample_labelled_docs(
            docs,
            labels.select("doc_id", col(grade_col).cast("int").alias("grade")),
            sample_size,
        )
        candidate_features = _select_features(sample, max_features)
        design_matrix, grades = _collect_design_matrix(sample, candidate_features)
    regression = fit_ordinal(design_matrix, grades, l1_penalty)
    if split_binary and grades.max(initial=0) == 1:
        scores = design_matrix.times(regression.weights)
        regression = fit_ordinal(
            design_matrix,
            grades * (1 + (scores > np.median(scores[grades == 1]))),
            l1_penalty,
        )
    is_nonzero = regression.weights != 0
    return SeverityModel(
        candidate_features[is_nonzero],
        OrdinalModel(regression.weights[is_nonzero], regression.thresholds),
    )


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, sample_size: int
) -> DataFrame:
    valid_labels = labels.where(col("doc_id").isNotNull() & (col("grade") >= 0))
    sampled_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("grade").alias("grade"))
        .orderBy(xxhash64("doc_id"))
        .limit(sample_size)
    )
    labelled_docs = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .withColumn("text", sanitize_text("text"))
    )
    deduped_by_id = first_per_key(
        labelled_docs.withColumn("digest", xxhash64("text")), ["doc_id"], ["digest"]
    )
    return materialize(
        first_per_key(deduped_by_id, ["digest"], [desc("grade")]).drop("doc_id")
    )


def _select_features(sample: DataFrame, max_features: int) -> np.ndarray:
    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            rows, features, _ = _extract_features(batch["text"])
            codes, distinct_features = pd.factorize(features)
            toxic_counts = np.bincount(
                codes[batch["grade"].to_numpy()[rows] > 0],
                minlength=len(distinct_features),
            )
            yield pa.record_batch(
                {
                    "feature": distinct_features,
                    "texts": np.bincount(codes),
                    "toxic": toxic_counts,
                }
            )

    (toxic_rate,) = sample.agg(
        (count_if(col("grade") > 0) + 0.5) / (count("*") + 1)
    ).first()
    partial_counts = map_batches(
        sample.select("text", "grade"),
        count_features,
        "feature long, texts long, toxic long",
    )
    toxic_count = F.sum("toxic")
    non_toxic_count = F.sum("texts") - F.sum("toxic")
    cells = ((toxic_count, toxic_rate), (non_toxic_count, 1 - toxic_rate))
    g_statistic = 2 * sum(
        observed * log(greatest(observed, lit(1)) / (F.sum("texts") * rate))
        for observed, rate in cells
    )
    meets_odds_ratio = (
        toxic_count * (1 - toxic_rate) >= _MIN_ODDS_RATIO * non_toxic_count * toxic_rate
    )
    significant = (
        partial_counts.groupBy("feature")
        .agg(when(meets_odds_ratio, g_statistic).alias("g"))
        .where(col("g") >= _MIN_G_STATISTIC)
    )
    return np.array(
        [
            row.feature
            for row in significant.orderBy(desc("g"), "feature").take(max_features)
        ],
        np.int64,
    )


def _collect_design_matrix(
    sample: DataFrame, features: np.ndarray
) -> tuple[SparseMatrix, np.ndarray]:
    def build_sparse_rows(texts: pa.Array) -> pa.Array:
        design_matrix = _build_design_matrix(texts, features)
        offsets = run_offsets(np.bincount(design_matrix.rows, minlength=len(texts)))
        fields = [
            pa.ListArray.from_arrays(offsets, array)
            for array in (design_matrix.columns.astype(np.int32), design_matrix.values)
        ]
        return pa.StructArray.from_arrays(fields, ["columns", "values"])

    sparse_row = map_texts(
        "text", build_sparse_rows, "struct<columns: array<int>, values: array<float>>"
    ).alias("row")
    table = (
        sample.select("digest", "grade", sparse_row)
        .select("digest", "grade", "row.*")
        .toArrow()
        .sort_by("digest")
    )
    columns, values = (
        pc.list_flatten(table[name]).to_numpy() for name in ("columns", "values")
    )
    rows = run_ids(pc.list_value_length(table["columns"]).to_numpy())
    return (
        SparseMatrix((len(table), len(features)), rows, columns, values),
        table["grade"].to_numpy(),
    )


def _build_design_matrix(texts: pa.Array, features: np.ndarray) -> SparseMatrix:
    rows, hashes, values = _extract_features(texts)
    columns = pd.Index(features).get_indexer(hashes)
    in_vocabulary = columns >= 0
    return SparseMatrix(
        (len(texts), len(features)),
        rows[in_vocabulary],
        columns[in_vocabulary],
        values[in_vocabulary],
    )


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each feature's row index, hash and value: log-scaled term frequency with mild length normalization."""
    words = Words.of(
        pc.replace_substring_regex(
            pc.utf8_lower(texts), _NON_ASCII_SEPARATOR_PATTERN, " "
        ),
        _SEPARATORS,
    )
    word_rows = run_ids(words.counts)
    stems = [(words.lengths > size, words.prefixes(size)) for size in _STEM_BYTES]
    rows, features, counts = count_per_text(
        np.concatenate(
            [word_rows, *(word_rows[has_suffix] for has_suffix, _ in stems)]
        ),
        np.concatenate(
            [words.hashes(), *(mix64(stem[has_suffix]) for has_suffix, stem in stems)]
        ),
    )
    length_norm = (300 / (words.counts + 30)) ** 0.25
    return rows, features, (np.log2(1 + counts) * length_norm[rows]).astype(np.float32)
