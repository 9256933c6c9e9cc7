"""Event deduplication. The queue has at-least-once delivery, so only the earliest delivery of each event is kept."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    count,
    expr,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from shoptrail import schemas
from shoptrail.operators.joins import lookup
from shoptrail.operators.ranking import first_per_key
from shoptrail.sources.storage import materialize

# Size of the duplicate-ID Bloom filter in 64-bit words. Small enough to broadcast regardless of the silver table's size.
_FILTER_WORDS = 1 << 18


def deduplicate_bronze(bronze: DataFrame) -> DataFrame:
    """Return the earliest row per ``event_id``. Duplicates with the same ingest time may differ in content."""
    return first_per_key(bronze, ["event_id"], _get_arrival_order_columns(bronze))


def deduplicate_silver(
    silver: DataFrame, where: Column | None = None, prescan: bool = False
) -> DataFrame:
    """Return the earliest silver row per ``event_id``, assuming duplicates with the same ingest time are identical.

    ``where`` filters the result (for example, to purchases) and is pushed down to the scan. A later duplicate that
    matches the predicate must not replace an original that does not, so the IDs and ingest times of non-matching rows
    are also read, and any candidate with an earlier duplicate among them is dropped.

    With ``prescan``, an initial job scans only the IDs so that only possible duplicates are shuffled. This is
    worthwhile when most columns are needed.
    """
    if where is None and prescan:
        unique_rows, possible_duplicates = _split_possible_duplicates(silver)
        return unique_rows.unionByName(deduplicate_silver(possible_duplicates))
    if where is None:
        return first_per_key(silver, ["event_id"], ["ingest_time_ts"])
    candidates = silver.filter(where)
    excluded = silver.filter(~where.eqNullSafe(True))
    earliest = excluded.groupBy("event_id").agg(F.min("ingest_time_ts"))
    duplicates = earliest.join(
        candidates.select("event_id").distinct(), "event_id", "left_semi"
    ).toDF("rival_id", "came")
    has_earlier_duplicate = (col("rival_id") == col("event_id")) & (
        col("came") < col("ingest_time_ts")
    )
    return deduplicate_silver(candidates, prescan=prescan).join(
        duplicates, has_earlier_duplicate, "left_anti"
    )


def deduplicate_events(bronze: DataFrame) -> DataFrame:
    """Deduplicate like `deduplicate_bronze`, but drop null IDs and add ``deliveries`` and ``last_ingest_time`` per ID."""
    order_cols = _get_arrival_order_columns(bronze)
    other_cols = [
        name for name in bronze.columns if name not in (*order_cols, "event_id")
    ]
    events = (
        bronze.filter(col("event_id").isNotNull())
        .groupBy("event_id")
        .agg(
            F.min(struct(*order_cols, *other_cols)).alias("first"),
            count("*").alias("deliveries"),
            F.max("ingest_time").alias("last_ingest_time"),
        )
    )
    return events.select("*", "first.*").select(
        *bronze.columns, "deliveries", "last_ingest_time"
    )


def _split_possible_duplicates(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split events into rows with a unique ID and possible duplicates, using a Bloom filter.

    A saturated filter is still correct: false positives only add rows to the possible duplicates.
    """
    digest = col("_digest")
    word_index = pmod(shiftright(digest, 18), lit(_FILTER_WORDS)).alias("_word")
    mask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(_digest, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )
    hashed = events.withColumn("_digest", xxhash64("event_id"))
    duplicate_hashes = hashed.groupBy(digest).count().filter("count > 1")
    bloom_filter = materialize(
        duplicate_hashes.groupBy(word_index).agg(bit_or(mask).alias("_bits"))
    )
    probed = lookup(hashed.select("*", word_index), bloom_filter, "_word")
    maybe_duplicate = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return probed.filter(~maybe_duplicate).select(*events.columns), probed.filter(
        maybe_duplicate
    ).select(*events.columns)


def _get_arrival_order_columns(bronze: DataFrame) -> list[str]:
    """Return sort columns for deterministic deduplication: ingest time, delivery ID if present, then message fields."""
    candidates = ("ingest_time", "delivery_id", *schemas.MESSAGE)
    return [
        name for name in candidates if name in bronze.columns and name != "event_id"
    ]
