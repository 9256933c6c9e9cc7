"""From raw documents to packed training sequences: toxicity filtering, near-deduplication, mixing and packing.

Each stage takes the Spark session, the previous stage's output and the corpus directory. Its result is checkpointed
as Parquet under ``spark.checkpoint.dir``, so losing an executor recomputes at most part of one stage.

Every stage treats null text as empty, processes text without truncation, preserves nulls in other columns and returns
empty output for empty input. All stages but the last preserve the input columns, regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.llm.corpus import Corpus
from shoptrail.llm.mixing import mix_sources
from shoptrail.llm.near_duplicates import drop_near_duplicates
from shoptrail.llm.queries import RECIPE, packed_pieces
from shoptrail.llm.toxicity import drop_toxic, train_severity_model
from shoptrail.sources.storage import materialize, temporary_steps


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the corpus labels. Duplicate rows are all kept or all dropped."""
    corpus = Corpus(spark, sf_dir)
    return drop_toxic(docs, train_severity_model(corpus.documents(), corpus.labels()))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document per near-duplicate cluster. Also deduplicates empty texts and identical rows."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice, preserving its id, so each source (including null) approaches its target."""
    return mix_sources(docs, RECIPE)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and return its chunks with their ids and sequence positions."""
    return packed_pieces(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents. Only the final stage's output table is retained."""
    docs = Corpus(spark, sf_dir).documents()
    *intermediate_stages, final_stage = (stage for _, stage in STAGES)
    with temporary_steps(spark) as persist_result:
        for stage in intermediate_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return persist_result(final_stage(spark, docs, sf_dir))
