"""Exact token counts, computed by an Arrow UDF that returns only the counts to Spark."""

import pyarrow as pa
from pyspark.sql import DataFrame

from shoptrail.llm.batches import map_texts
from shoptrail.llm.tokenizing import LOOKUP_BYTES, Encoder


def with_token_counts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add or overwrite ``n_tokens`` with the token count of each full ``text``.

    No special tokens are added, and special-token strings within a text follow the tokenizer's default handling.
    Null or empty texts have 0 tokens, and very long texts are encoded in chunks without affecting the count. Rows
    are processed independently with no shuffle: duplicate rows get equal counts, nulls in other columns have no
    effect, and empty input produces empty output.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(Encoder(tokenizer_path))
    counts = map_texts(
        "text", lambda texts: pa.array(encoder.value.count(texts)), "long", LOOKUP_BYTES
    )
    return docs.withColumn("n_tokens", counts)
