"""Stream sources and sinks.

Tables are read as file streams with their fixed schema. Results are appended to
a Parquet sink, whose metadata log makes the output exactly-once across restarts
from the checkpoint. Windowed results are appended once their window is closed;
``open_groups`` reads the windows still open from the stream's state, and
``waiting_rows`` the rows still waiting for a partner, so that a report at the
end of the input misses none and the sink never revises a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storewarden.sources import files
from storewarden.sources.tables import SCHEMAS, table_path


def table_stream(spark: SparkSession, root: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """A table under ``root`` read as a file stream with its fixed schema.

    The table may be a folder of Parquet files or a single Parquet file; a
    single file is streamed through its folder with a file-name filter.
    """
    path = table_path(root, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if files.is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", path.rsplit("/", 1)[1]).parquet(root.rstrip("/"))


def start_append(df: DataFrame, sink: str, checkpoint: str, once: bool = True, name: str | None = None) -> StreamingQuery:
    """Append a stream to a Parquet sink with exactly-once output."""
    writer = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    return writer.start(sink)


def open_groups(spark: SparkSession, checkpoint: str, key: str, value: str) -> DataFrame:
    """The groups that a windowed aggregation has not emitted yet, as struct columns ``key`` and ``value``.

    ``key`` and ``value`` are the struct types of the grouping columns and of the
    aggregates, in their order.
    """
    if not files.exists(spark, f"{checkpoint}/state"):
        return spark.createDataFrame([], f"key {key}, value {value}")
    # The aggregation is the last stateful operator, which Spark numbers first.
    state = spark.read.format("statestore").option("operatorId", 0).load(checkpoint)
    return state.select(F.col("key").cast(key).alias("key"), F.col("value").cast(value).alias("value"))


def waiting_rows(spark: SparkSession, checkpoint: str, schema: str) -> DataFrame:
    """The left rows of a stream-to-stream join that have found no partner and may still find one, as columns of ``schema``."""
    if not files.exists(spark, f"{checkpoint}/state"):
        return spark.createDataFrame([], schema)
    # The join is the last stateful operator, which Spark numbers first.
    options = {"operatorId": 0, "storeName": "left-keyWithIndexToValue"}
    state = spark.read.format("statestore").options(**options).load(checkpoint).filter(~F.col("value.matched"))
    return state.select("value.*").select(*spark.createDataFrame([], schema).columns)
