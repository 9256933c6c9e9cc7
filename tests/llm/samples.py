"""Small synthetic corpora for the tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = "doc_id long, text string, source string"

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = """size copies target shard slot severity toxic grade n_tokens fingerprint digest node key count group ids
start score row _block _plan _digest __digest _draw _spot _word""".split()


def prose(seed: int, num_words: int) -> str:
    """Generate random words. Texts with different seeds have no word sequences in common."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("aeiounrstl", k=rng.randint(2, 6)))
        for _ in range(num_words)
    )


EDGE_CASE_DOCUMENTS = [
    (1, None, "a"),
    (2, "", "a"),
    (3, " \n\t ", None),
    (4, "word", None),
    (5, prose(5, 40), "b"),
    (5, prose(5, 40), "b"),
    (6, prose(6, 40), "b"),
    (6, prose(7, 40), "é"),
    (None, prose(8, 30), "a"),
    (None, None, None),
    (7, "Ünï 東京 😀 a\x00b <|endoftext|> it's\xa0 x \n\ny  ", "B"),
    (8, prose(9, 250_000), "long"),
    (9, "x" * 20_000, "long"),
]


def documents(spark: SparkSession, records: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(list(records), DOCUMENT_SCHEMA).coalesce(3)


def make_numbered_documents(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    return documents(
        spark, ((doc_id, text, "source") for doc_id, text in enumerate(texts))
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("the caller's") for name in CONFLICTING_COLUMNS})
