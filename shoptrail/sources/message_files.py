"""Read and write events as JSON Lines, for replay into a queue or another lake."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators.messages import decode_events, encode_events
from shoptrail.schemas import MESSAGE


def export_messages(
    events: DataFrame, path: str, segment_rows: int | None = None
) -> None:
    """Write one UTF-8 line per event into a new folder. With ``segment_rows``, the folder can serve as a queue."""
    encode_events(events).write.option("maxRecordsPerFile", segment_rows or 0).text(
        path, lineSep="\n"
    )


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Read and decode each line, keeping the raw text in ``message``."""
    lines_df = spark.read.text(path, lineSep="\n").withColumnRenamed("value", "message")
    return decode_events(lines_df, body="message").select(*MESSAGE, "message")
