"""Reader for a corpus stored as a directory with one ``<table>.parquet`` file or subdirectory per table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Corpus:
    """Reads corpus tables through Spark, so the directory can be on any Hadoop-compatible file system."""

    spark: SparkSession
    folder: str

    def documents(self) -> DataFrame:
        """Read the documents: ``doc_id``, ``text``, ``source`` and any additional columns."""
        return self._read("documents")

    def labels(self) -> DataFrame:
        """Read the labels for a subset of documents: ``doc_id`` and ``toxic`` (0 means non-toxic)."""
        return self._read("labels")

    def pages(self) -> DataFrame:
        """Read the raw web pages: ``page_id``, ``url`` and ``html``."""
        return self._read("pages")

    def embeddings(self) -> DataFrame:
        """Read the embedding vectors: ``vec_id`` and ``embedding``."""
        return self._read("embeddings")

    def _read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{table}.parquet")
