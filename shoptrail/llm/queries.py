"""Queries that run the corpus operators with production settings, given a Spark session and a corpus directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, lit, octet_length

from shoptrail.llm.columns import null_to_empty, word_count
from shoptrail.llm.corpus import Corpus
from shoptrail.llm.extraction import extract_main_text
from shoptrail.llm.language_model import score_documents, train_language_model
from shoptrail.llm.mixing import Recipe, plan_mix
from shoptrail.llm.near_duplicates import find_duplicate_classes
from shoptrail.llm.packing import pack_documents
from shoptrail.llm.sharding import assign_shards, build_uniform_tree, locate_shard
from shoptrail.llm.token_counts import with_token_counts
from shoptrail.llm.tokenizing import resolve_tokenizer_path
from shoptrail.llm.top_k import quantize, top_k_search
from shoptrail.llm.toxicity import train_severity_model, with_toxicity
from shoptrail.sources.storage import materialize

RECIPE = Recipe(weights=(3, 1, 2), budget=1.5, max_epochs=2)
COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024
PACKING_TOKENIZER = "word_bpe_49k.json"
END_ID = 2
SEQUENCE_TOKENS = 4096
SHARDS, RECORD_HEADER_BYTES = 40, 16
FOLDS, HELD_OUT_FOLD = 7, 2
VECTOR_SCALE = 256
QUERY_STRIDE = 50
NEIGHBOURS = 5


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's sampled word count (``taken``, including repeats) and its source's target."""
    doc_sizes = materialize(
        Corpus(spark, corpus_dir)
        .documents()
        .select("doc_id", "source", word_count("text").alias("size"))
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    plan = plan_mix(doc_sizes, RECIPE, col("size"))
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def token_counts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    counts = with_token_counts(
        Corpus(spark, corpus_dir).documents(),
        resolve_tokenizer_path(COUNTING_TOKENIZER),
    )
    n_bytes = octet_length(null_to_empty("text")).cast("long").alias("n_bytes")
    return counts.select(
        "doc_id",
        n_bytes,
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def shard_manifest(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's stored size, checksum, shard and slot, plus its shard if one more shard were added."""
    content = null_to_empty("text").cast("binary")
    size = (octet_length(content).cast("long") + RECORD_HEADER_BYTES).alias("size")
    records = (
        Corpus(spark, corpus_dir)
        .documents()
        .select("doc_id", size, crc32(content).alias("text_crc32"))
    )
    sharded = assign_shards(
        materialize(records), build_uniform_tree(SHARDS), ties=["text_crc32"]
    )
    shard_after_resize = locate_shard("doc_id", build_uniform_tree(SHARDS + 1))[
        "shard"
    ].alias("grown_shard")
    return sharded.select(
        *records.columns,
        lit("key").alias("law"),
        "shard",
        "slot",
        shard_after_resize,
        "region",
        "rack"
    )


def packing_manifest(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum instead of its token ids."""
    return packed_pieces(Corpus(spark, corpus_dir).documents()).drop("ids")


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Pack the documents and return the pieces with their checksums, sequence positions and token ids."""
    pieces = pack_documents(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), END_ID, SEQUENCE_TOKENS
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def nearest_vectors(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the top 5 neighbours of every 50th embedding by quantized inner product, excluding self-matches."""
    vectors = (
        Corpus(spark, corpus_dir)
        .embeddings()
        .select("vec_id", quantize("embedding", VECTOR_SCALE).alias("vector"))
    )
    return top_k_search(
        vectors.filter(col("vec_id") % QUERY_STRIDE == 0), vectors, NEIGHBOURS
    )


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document's toxicity and severity with a model trained on the corpus labels."""
    corpus = Corpus(spark, corpus_dir)
    docs = corpus.documents()
    scored = with_toxicity(docs, train_severity_model(docs, corpus.labels()))
    return scored.select("doc_id", "toxic", "severity", "grade", "toxic_probability")


def main_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the main text of each web page and its length in code points."""
    return extract_main_text(Corpus(spark, corpus_dir).pages()).withColumn(
        "n_chars", length("text").cast("long")
    )


def language_model_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's log10 probability under a language model trained with one fold held out."""
    docs = Corpus(spark, corpus_dir).documents()
    is_held_out = (
        crc32(col("doc_id").cast("string").cast("binary")) % FOLDS
    ).eqNullSafe(HELD_OUT_FOLD)
    model = train_language_model(docs.filter(~is_held_out))
    train_tokens = lit(model.train_tokens).cast("long").alias("train_tokens")
    scores = score_documents(docs, model).withColumn("held_out", is_held_out)
    return scores.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def near_duplicate_classes(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's class of exact and near duplicates, identified by the minimum id in the class."""
    return find_duplicate_classes(Corpus(spark, corpus_dir).documents())
