"""Purchase intent per customer and category, kept current from a stream of web events.

Events come late, out of order and more than once. Each micro-batch is therefore reduced to
facts that can be merged in any order: the latest view and purchase, and the carts by event
id. They are stored under the batch's number, so a batch that runs again replaces itself,
and the current intent is a query over the stored facts, also while the stream runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.session import run_folder
from tessera.sources.sinks import read_partitioned
from tessera.sources.tables import table_path
from tessera.streaming.ingest import run_until_caught_up

KEY = ["id", "category"]
CART = "add_to_cart"
LATEST = {"last_view": "view", "last_cart": CART, "last_purchase": "purchase"}
FACTS = "id string, category string, action string, event_ts timestamp, event_id bigint"


def intent_facts(events: DataFrame) -> DataFrame:
    """Events of known customers and categories, reduced to what intent depends on."""
    rows = events.select(*KEY, F.lower(F.trim("action")).alias("action"), "event_ts", "event_id").filter(
        F.col("id").isNotNull() & F.col("category").isNotNull() & F.col("action").isin(*LATEST.values()))
    # Only carts are counted, so only they are told apart.
    event = F.when(F.col("action") == CART, F.col("event_id"))
    return rows.groupBy(*KEY, "action", event.alias("event_id")).agg(F.max("event_ts").alias("event_ts")).select(
        *KEY, "action", "event_ts", "event_id")


def current_intent(facts: DataFrame) -> DataFrame:
    """Last view, cart and purchase per customer and category, and the carts since the last purchase."""
    last = facts.groupBy(KEY).agg(*[F.max(F.when(F.col("action") == action, F.col("event_ts"))).alias(name)
                                    for name, action in LATEST.items()])
    carts = facts.filter(F.col("action") == CART).select(*KEY, "event_id", "event_ts").distinct()
    still_open = carts.join(last.select(*KEY, "last_purchase"), KEY).filter(
        F.col("last_purchase").isNull() | (F.col("event_ts") > F.col("last_purchase")))
    return last.join(still_open.groupBy(KEY).agg(F.count("*").alias("open_carts")), KEY, "left").fillna(0, ["open_carts"])


def read_intent(spark: SparkSession, path: str) -> DataFrame:
    """The current intent from the facts stored under ``path``; empty before the first batch."""
    facts = spark.createDataFrame([], f"{FACTS}, batch bigint").schema
    return current_intent(read_partitioned(spark, path, facts).drop("batch"))


def intent_stream(events: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Starts storing the facts of a stream of events; a restart resumes from ``checkpoint``."""
    def store(batch: DataFrame, number: int) -> None:
        intent_facts(batch).write.mode("overwrite").parquet(f"{path}/batch={number}")

    return events.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint).trigger(
        availableNow=True).start()


def live_intent_stream(spark: SparkSession, root: str, files_per_batch: int = 1000, path: str | None = None) -> DataFrame:
    """The intent of every customer and category once all landed event files have been streamed."""
    source, target = table_path(root, "browse_events"), path or run_folder(spark, "live_intent")
    # Given as a pattern, the table may be one file or a folder of them.
    events = spark.readStream.schema(spark.read.parquet(source).schema).option(
        "maxFilesPerTrigger", files_per_batch).parquet(f"{source}*")
    run_until_caught_up(intent_stream(events, f"{target}/facts", f"{target}/checkpoint"))
    return read_intent(spark, f"{target}/facts")
