"""Order intake as a stream: requests in, priced sale lines in the sales tables, exactly once.

The sales tables lie in a history store (`sources.history`). Each micro-batch is priced
with the batch order-entry rules and appended with one commit that covers everything it
writes: the lines of both sales tables, which request each line came from, the refused
requests, the ids of all requests taken in, and the sale ids it used up. A batch that
stops before its commit has changed nothing. One that is replayed after its commit finds
all its requests taken in and adds nothing, as do repeated deliveries, however late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerspark.functions.ranking import with_position
from ledgerspark.operators import orders
from ledgerspark.sources import history
from ledgerspark.sources.tables import SCHEMAS
from ledgerspark.streaming.sources import stream_table

SALES = {"offline": "offline_sales", "online": "online_sales"}
# Tables that the intake keeps in the store beside the sales tables.
INTAKE_TABLES = {
    "taken_requests": "request_id bigint",
    "order_lines": "channel string, request_id bigint, pos int, id bigint",
    "rejected_requests": "channel string, request_id bigint, received_at timestamp_ntz, reason string",
    "used_ids": "name string, last bigint",
}


def create_store(spark: SparkSession, store: str, sales: dict[str, DataFrame | str]) -> None:
    """Begin a history of both sales tables, given as rows or as paths of files to take as they are."""
    empty = {name: spark.createDataFrame([], schema) for name, schema in INTAKE_TABLES.items()}
    history.replace_tables(spark, store, dict(sales) | empty)
    tops = [
        history.read_version(spark, store, name).select(F.lit(name).alias("name"), F.coalesce(F.max("id"), F.lit(0)).alias("last"))
        for name in SALES.values()
    ]
    history.append_rows(spark, store, {"used_ids": tops[0].union(tops[1])})


def take_orders(requests: DataFrame, books: DataFrame, buyers: DataFrame, store: str) -> None:
    """Append the lines of all `requests` that the store has not taken in yet, with new sale ids."""
    spark = requests.sparkSession
    requests = requests.dropDuplicates(["request_id"])
    # Ids rise with time, so a range of them leaves most files of older requests unread.
    low, high = requests.agg(F.min("request_id"), F.max("request_id")).first()
    taken = history.read_version(spark, store, "taken_requests").where(F.col("request_id").between(F.lit(low), F.lit(high)))
    # The rest feeds every output, so it is read and checked once.
    fresh = requests.join(taken, "request_id", "left_anti").persist()
    try:
        if fresh.isEmpty():
            return
        last = {r.name: r.last for r in history.read_version(spark, store, "used_ids").groupBy("name").agg(F.max("last").alias("last")).collect()}
        accepted, rejected = {}, {}
        accepted["offline"], rejected["offline"] = orders.price_offline_orders(fresh, books, buyers)
        accepted["online"], rejected["online"] = orders.price_online_orders(fresh, books)
        added, links, used, refused = {}, [], [], []
        for channel, name in SALES.items():
            order = [F.col("received_at"), F.col("request_id"), F.col("pos")]
            lines = with_position(accepted[channel], order, name="id").withColumn("id", F.col("id") + last[name])
            added[name] = _as_table(lines, SCHEMAS[name])
            links.append(_as_table(lines.withColumn("channel", F.lit(channel)), INTAKE_TABLES["order_lines"]))
            used.append(lines.select(F.lit(name).alias("name"), F.coalesce(F.max("id"), F.lit(last[name])).alias("last")))
            refused.append(_as_table(rejected[channel].withColumn("channel", F.lit(channel)), INTAKE_TABLES["rejected_requests"]))
        added["taken_requests"] = fresh.select("request_id")
        added["order_lines"], added["used_ids"], added["rejected_requests"] = (a.union(b) for a, b in (links, used, refused))
        history.append_rows(spark, store, added)
    finally:
        fresh.unpersist()


def _as_table(rows: DataFrame, schema: str) -> DataFrame:
    """`rows` with the columns and types of a table."""
    return rows.select(*[F.col(f.name).cast(f.dataType) for f in rows.sparkSession.createDataFrame([], schema).schema])


def start_order_intake(spark: SparkSession, requests_root: str, books: DataFrame, buyers: DataFrame, store: str,
                       checkpoint: str, available_now: bool = True,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the stream of order requests into the sales tables of `store`, made with `create_store`.

    While it runs, nothing else may write to the store. `history.compact` merges the small
    files of many batches between runs.
    """
    stream = stream_table(spark, requests_root, "order_requests", max_files_per_trigger)
    writer = stream.writeStream.option("checkpointLocation", checkpoint).queryName("order_intake")
    writer = writer.foreachBatch(lambda batch, _: take_orders(batch, books, buyers, store))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_intake_lines(spark: SparkSession, store: str) -> DataFrame:
    """(channel, request_id, pos, book_id, quantity, shipping_cost, total_price) of every line that
    order requests added to the sales tables, as it stands there now."""
    links = history.read_version(spark, store, "order_lines")
    first = {r.channel: r.id for r in links.groupBy("channel").agg(F.min("id").alias("id")).collect()}
    parts = []
    for channel, name in SALES.items():
        # The least id goes to the scan, so older sales stay unread.
        sales = history.read_version(spark, store, name).where(F.col("id") >= first.get(channel, 0))
        if channel == "offline":
            sales = sales.withColumn("shipping_cost", F.lit(None).cast("decimal(10,2)"))
        parts.append(links.where(F.col("channel") == channel).join(sales, "id").select(
            "channel", "request_id", "pos", "book_id", "quantity", "shipping_cost", "total_price"
        ))
    return parts[0].union(parts[1])
