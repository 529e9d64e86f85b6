"""Applying batches of add, edit and delete requests to the business tables.

Plain Parquet tables take no UPDATE or DELETE, so a batch yields a new
snapshot plus one outcome per change: ``applied``, ``rejected``, ``blocked`` /
``refused`` or ``not_found``.

Changes apply one by one in (submitted_at, change_id) order. Per record that
order is a window over the record's own changes: the first effective delete
ends it, updates before that replace its values, and the last applied update
wins. Names of books and buyers must stay unique ignoring case and accents,
which links records: whether a rename is accepted depends on the names other
records hold at that moment. So changes are grouped by the records and names
that tie them together, and each group is replayed in order. Ids of new rows
depend on how many inserts before them were accepted, over all groups: they
are first given as if all were, and the replay is repeated with the right ids
until the rejected set no longer changes. In practice two rounds settle a batch.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.functions.dates import parse_iso_date
from ledgerspark.functions.numbers import line_total, read_decimal, read_id, read_int
from ledgerspark.functions.ranking import with_position
from ledgerspark.functions.text import ci_ai
from ledgerspark.operators.components import components
from ledgerspark.session import ensure_checkpoint_dir, ship_package, work_dir

PAYMENT_STATUSES = ("Lunas", "Belum Lunas")
CASH_TYPES = ("debit", "kredit")
BOOK_LINKS = ("link_ig", "link_wa", "link_shopee", "link_tiktok")


def change_log(changes: DataFrame, target: str) -> DataFrame:
    """Distinct changes of one table in apply order, with parsed ids and bodies.

    ``o`` is the 1-based position in (submitted_at, change_id) order; the
    table's existing rows count as ordinal 0.
    """
    log = changes.where(F.col("target") == target).dropDuplicates(["change_id"])
    log = log.select(
        "change_id",
        "submitted_at",
        "action",
        read_id("target_ref").alias("ref"),
        F.try_parse_json(F.col("body")).alias("_v"),
    )
    return with_position(log, [F.col("submitted_at"), F.col("change_id")], name="o")


def body(name: str, type_: str = "string") -> Column:
    return F.try_variant_get(F.col("_v"), f"$.{name}", type_)


@dataclass
class Resolved:
    table: DataFrame
    outcomes: DataFrame
    applied: DataFrame  # the applied changes in order o, with the id and the new values of their row


def _resolve(
    table: DataFrame,
    log: DataFrame,
    values: list[str],
    delete_guard: DataFrame | None = None,
    unique_name: bool = False,
    kept: list[str] = (),
) -> Resolved:
    """Apply a prepared change log to ``table``.

    ``log`` has change_id, o, action, ref, ``valid`` (form checks for inserts
    and updates) and the new ``values`` columns; ``kept`` columns are never
    changed by an edit and come from the original row or from the insert.
    ``delete_guard`` lists ids whose deletion is refused, with a ``guard_count``.
    """
    spark = table.sparkSession
    ensure_checkpoint_dir(spark)
    ship_package(spark)
    kept = list(kept)
    base = table.select("id", *values)
    # Inputs every round reads: the largest id, the change log and the delete guard
    # (one row per guarded id) are materialized once instead of recomputed per round.
    top = table.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_top")).checkpoint()
    log = log.checkpoint()
    if delete_guard is None:
        delete_guard = spark.createDataFrame([], "id bigint, guard_count bigint")
    delete_guard = delete_guard.checkpoint()

    conflicts = spark.createDataFrame([], "change_id bigint")
    # Round k settles at least the first k changes, so changes + 1 rounds always reach the
    # fixed point; the loop stops as soon as the rejected set repeats.
    rounds = log.count() + 1 if unique_name else 1
    for round_no in range(1, rounds + 1):
        # One materialized status per round: it is small (one row per change) and read several times.
        status = _evaluate(base, log, top, values, delete_guard, conflicts, unique_name).checkpoint()
        if not unique_name:
            break
        found = status.where("conflict").select("change_id")
        changed = found.join(conflicts, "change_id", "left_anti").count() + conflicts.join(found, "change_id", "left_anti").count()
        if changed == 0:
            break
        if round_no == rounds:
            raise RuntimeError("name conflicts did not settle; the change order is not total")
        # Written and read back, so that no round's plan carries anything over from the one
        # before; with a checkpoint here, planning stalls after a few rounds.
        settled = work_dir(spark, "name-conflicts")
        found.write.parquet(settled)
        conflicts = spark.read.schema("change_id bigint").parquet(settled)

    outcome = (
        F.when(F.col("action") == "insert", F.when(F.col("valid") & ~F.col("conflict"), "applied").otherwise("rejected"))
        .when(~F.col("exists_at"), "not_found")
        .when(F.col("action") == "delete", F.when(F.col("guard_count").isNotNull(), "blocked").otherwise("applied"))
        .when(F.col("action") != "update", "rejected")
        .when(~F.col("valid") | F.col("conflict"), "rejected")
        .otherwise("applied")
    )
    outcomes = status.select("change_id", "o", "action", "id", outcome.alias("outcome"), "guard_count")

    applied = outcomes.where(F.col("outcome") == "applied")
    done = status.join(applied.select("change_id"), "change_id", "left_semi")
    deletes = F.col("action") == "delete"
    edits = done.groupBy("id").agg(F.max_by(F.struct(*values), F.when(~deletes, F.col("o"))).alias("_new"), F.max(deletes).alias("_gone"))
    stays = ~F.coalesce("_gone", F.lit(False))
    inserted = done.where(F.col("action") == "insert").select("id", *kept)
    # The table is read once and meets all its edits in one join by id. The hint keeps its rows spread by id: with a
    # broadcast chosen while the job runs, one task reads all that one input file or row group gave.
    merged = table.select("id", *values, *kept).join(edits.hint("shuffle_hash"), "id", "left").where(stays).select(
        "id",
        *[F.when(F.col("_new").isNotNull(), F.col(f"_new.{v}")).otherwise(F.col(v)).alias(v) for v in values],
        *kept,
    )
    new_rows = edits.where(stays).join(inserted, "id").select("id", *[F.col(f"_new.{v}").alias(v) for v in values], *kept)
    result = merged.unionByName(new_rows).select(*table.columns)
    return Resolved(result, outcomes, done.select("change_id", "o", "action", "id", *values))


def _evaluate(base, log, top, values, guard, conflicts, unique_name) -> DataFrame:
    """Outcome inputs of every change given the set of changes rejected for a name conflict."""
    marked = log.join(conflicts.withColumn("_c", F.lit(True)), "change_id", "left").withColumn(
        "_c", F.coalesce("_c", F.lit(False))
    )
    ok_inserts = marked.where((F.col("action") == "insert") & F.col("valid") & ~F.col("_c"))
    new_ids = with_position(ok_inserts.select("change_id", "o"), [F.col("o")], name="_k").crossJoin(F.broadcast(top)).select(
        "change_id", (F.col("_top") + F.col("_k")).alias("_new_id")
    )
    events = marked.join(new_ids, "change_id", "left").withColumn("id", F.coalesce("_new_id", "ref"))
    # Of the table only the ids that the batch names take part.
    named = base.select("id").join(log.select(F.col("ref").alias("id")).distinct(), "id", "left_semi")
    created = named.withColumn("created_o", F.lit(0).cast("bigint")).unionByName(
        events.where(F.col("_new_id").isNotNull()).select("id", F.col("o").alias("created_o"))
    )
    ev = events.join(created, "id", "left").join(guard, "id", "left")
    alive_delete = (F.col("action") == "delete") & F.col("created_o").isNotNull() & (F.col("o") > F.col("created_o")) & F.col(
        "guard_count"
    ).isNull()
    # First effective delete per record, as a grouped minimum (combined map-side) joined
    # back: a record with very many changes, or the rejected inserts that share a NULL id,
    # never gather in one window partition; AQE splits a skewed side of the join.
    first_kill = ev.where(alive_delete).groupBy("id").agg(F.min("o").alias("_kill"))
    ev = ev.join(first_kill, "id", "left")
    exists_at = (
        F.col("created_o").isNotNull()
        & (F.col("o") > F.col("created_o"))
        & (F.col("_kill").isNull() | (F.col("o") <= F.col("_kill")))
    )
    ev = ev.withColumn("exists_at", F.coalesce(exists_at, F.lit(False)) | (F.col("action") == "insert"))
    if not unique_name:
        return ev.withColumn("conflict", F.lit(False))
    # One row per change, read by the result and by three branches below: materialize it
    # once so the joins and windows above are not rerun for each branch.
    ev = ev.checkpoint()

    sets_name = F.col("action").isin("insert", "update") & F.col("valid") & F.col("exists_at")
    # A rejected insert has no id yet; a negative stand-in keeps it distinct from every record.
    candidates = ev.where(sets_name).select(
        "change_id", F.coalesce(F.col("id"), -F.col("change_id")).alias("id"), "o", ci_ai("name").alias("key")
    )
    hits = _name_conflicts(base, candidates, ev.where(F.col("_kill").isNotNull()).select("id", F.col("_kill").alias("o")).distinct())
    return ev.join(hits.withColumn("conflict", F.lit(True)), "change_id", "left").withColumn("conflict", F.coalesce("conflict", F.lit(False)))


def _name_conflicts(base: DataFrame, candidates: DataFrame, deleted: DataFrame) -> DataFrame:
    """change_id of each candidate (change_id, id, o, key) whose name another record holds at ``o``.

    Whether a name is free depends on the renames before. Records and names that requests
    tie together form a group, and each group's requests are replayed in order, so a chain
    of renames that wait for each other is settled at once. Only names that some request
    asks for matter, so this costs the batch's size and not the table's.
    """
    names = candidates.groupBy("key").agg(F.min("change_id").alias("name"))
    asked = candidates.join(names, "key").select("change_id", "id", "o", "name")
    none = F.lit(None).cast("bigint")
    held = base.select("id", ci_ai("name").alias("key")).join(names, "key").select(none.alias("change_id"), "id", F.lit(0).cast("bigint").alias("o"), "name")
    events = asked.union(held).checkpoint()
    # Records have even numbers and names odd ones.
    record = F.col("id") * 2
    groups = components(events.select(record, F.col("name") * 2 + 1))
    events = events.union(deleted.select(none, "id", "o", none))
    return events.join(groups, record == F.col("node")).groupBy("component").applyInPandas(_taken_names, "change_id long")


def _taken_names(events: pd.DataFrame) -> pd.DataFrame:
    """Replay one group: a request is refused if another record has the name, else the record takes it."""
    holders, name_of, refused = defaultdict(set), {}, []
    events = events.sort_values("o", kind="stable")
    columns = (events[c].astype("Int64").astype(object) for c in ("change_id", "id", "name"))
    for change, record, name in zip(*columns):
        if name is not pd.NA and change is not pd.NA and holders[name] - {record}:
            refused.append(change)
            continue
        holders[name_of.pop(record, None)].discard(record)
        if name is not pd.NA:
            holders[name].add(record)
            name_of[record] = name
    return pd.DataFrame({"change_id": pd.Series(refused, dtype="int64")})


# Per-table rules


def apply_book_changes(books: DataFrame, changes: DataFrame, offline: DataFrame, online: DataFrame) -> Resolved:
    """Catalog after its change batch: inserts, edits, and deletes blocked by sales."""
    log = change_log(changes, "books")
    price = read_decimal(body("price"))
    valid = body("name").isNotNull() & price.isNotNull() & body("availability").isNotNull()
    links = [F.coalesce(body(c), F.lit("")).alias(c) for c in BOOK_LINKS]
    image = F.when(F.col("action") == "update", F.lit("")).otherwise(F.lit(None).cast("string"))
    prepared = log.select(
        "change_id", "o", "action", "ref", valid.alias("valid"),
        body("name").alias("name"), price.alias("price"), body("availability").alias("availability"), *links,
        image.alias("image_filename"),
    )
    used = offline.select("book_id").unionByName(online.select("book_id")).groupBy("book_id").agg(
        F.count(F.lit(1)).alias("guard_count")
    ).withColumnRenamed("book_id", "id")
    values = ["name", "price", "availability", *BOOK_LINKS, "image_filename"]
    return _resolve(books, prepared, values, used, unique_name=True)


def apply_buyer_changes(buyers: DataFrame, changes: DataFrame, offline: DataFrame) -> Resolved:
    """Buyers after their change batch: edits keep the dormitory; buyers with sales are not deleted."""
    log = change_log(changes, "offline_buyers")
    valid = body("name").isNotNull() & body("address").isNotNull() & (F.col("action") == "update")
    prepared = log.select(
        "change_id", "o", "action", "ref", valid.alias("valid"),
        body("name").alias("name"), body("address").alias("address"), F.lit(None).cast("string").alias("dormitory"),
    )
    sales = offline.groupBy(F.col("buyer_id").alias("id")).agg(F.count(F.lit(1)).alias("guard_count"))
    resolved = _resolve(buyers, prepared, ["name", "address"], sales, unique_name=True, kept=["dormitory"])
    outcomes = resolved.outcomes.withColumn(
        "outcome", F.when(F.col("outcome") == "blocked", F.lit("refused")).otherwise(F.col("outcome"))
    )
    return Resolved(resolved.table, outcomes, resolved.applied)


def apply_offline_sale_changes(sales: DataFrame, changes: DataFrame, books: DataFrame, buyers: DataFrame) -> Resolved:
    """In-store sales after edits and deletes; every edit reprices at today's book price."""
    log = change_log(changes, "offline_sales")
    qty = read_int(body("quantity"))
    prepared = log.select(
        "change_id", "o", "action", "ref",
        read_id(body("buyer_id")).alias("buyer_id"), read_id(body("book_id")).alias("book_id"), qty.alias("quantity"),
        body("payment_status").alias("payment_status"),
    )
    price = books.select(F.col("id").alias("book_id"), "price")
    known = buyers.select(F.col("id").alias("buyer_id"), F.lit(True).alias("_buyer_ok"))
    prepared = prepared.join(price, "book_id", "left").join(known, "buyer_id", "left")
    total = line_total(F.col("price"), F.col("quantity"))
    valid = (
        F.col("buyer_id").isNotNull() & F.col("book_id").isNotNull() & F.col("quantity").isNotNull()
        & F.col("payment_status").isin(*PAYMENT_STATUSES) & F.col("price").isNotNull() & F.col("_buyer_ok").isNotNull()
        & total.isNotNull() & (F.col("action") == "update")
    )
    prepared = prepared.select(
        "change_id", "o", "action", "ref", F.coalesce(valid, F.lit(False)).alias("valid"),
        "buyer_id", "book_id", "quantity", total.alias("total_price"), "payment_status",
        F.lit(None).cast("timestamp_ntz").alias("sale_date"),
    )
    values = ["buyer_id", "book_id", "quantity", "total_price", "payment_status"]
    return _resolve(sales, prepared, values, kept=["sale_date"])


def apply_online_sale_changes(sales: DataFrame, changes: DataFrame, books: DataFrame) -> Resolved:
    """Shipped sales after edits and deletes; each edit is repriced with its own shipping."""
    log = change_log(changes, "online_sales")
    prepared = log.select(
        "change_id", "o", "action", "ref",
        body("buyer_name").alias("buyer_name"), body("buyer_address").alias("buyer_address"),
        read_id(body("book_id")).alias("book_id"), read_int(body("quantity")).alias("quantity"),
        read_decimal(body("shipping_cost")).alias("shipping_cost"), parse_iso_date(body("transfer_date")).alias("transfer_date"),
    )
    price = books.select(F.col("id").alias("book_id"), "price")
    prepared = prepared.join(price, "book_id", "left")
    total = line_total(F.col("price"), F.col("quantity"), F.col("shipping_cost"))
    valid = (
        F.col("buyer_name").isNotNull() & F.col("buyer_address").isNotNull() & F.col("quantity").isNotNull()
        & F.col("shipping_cost").isNotNull() & F.col("transfer_date").isNotNull() & F.col("price").isNotNull()
        & total.isNotNull() & (F.col("action") == "update")
    )
    prepared = prepared.select(
        "change_id", "o", "action", "ref", F.coalesce(valid, F.lit(False)).alias("valid"),
        "buyer_name", "buyer_address", "book_id", "quantity", "shipping_cost", total.alias("total_price"),
        "transfer_date", F.lit(None).cast("timestamp_ntz").alias("sale_date"),
    )
    values = ["buyer_name", "buyer_address", "book_id", "quantity", "shipping_cost", "total_price", "transfer_date"]
    return _resolve(sales, prepared, values, kept=["sale_date"])


def apply_cash_changes(cash: DataFrame, changes: DataFrame) -> Resolved:
    """Ledger after additions, edits and deletions; edits keep created_at."""
    log = change_log(changes, "cash_records")
    amount = read_decimal(body("amount"))
    rdate = parse_iso_date(body("record_date"))
    valid = body("type").isin(*CASH_TYPES) & amount.isNotNull() & rdate.isNotNull()
    prepared = log.select(
        "change_id", "o", "action", "ref", F.coalesce(valid, F.lit(False)).alias("valid"),
        body("type").alias("type"), F.coalesce(body("description"), F.lit("")).alias("description"), amount.alias("amount"),
        F.coalesce(body("category"), F.lit("")).alias("category"), rdate.alias("record_date"),
        F.col("submitted_at").alias("created_at"),
    )
    values = ["type", "description", "amount", "category", "record_date"]
    return _resolve(cash, prepared, values, kept=["created_at"])


def assign_ids(books: DataFrame, changes: DataFrame) -> DataFrame:
    """New catalog ids for insert requests, rising in arrival order after the largest id."""
    inserts = changes.where((F.col("target") == "books") & (F.col("action") == "insert")).dropDuplicates(["change_id"])
    top = books.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_top"))
    positioned = with_position(inserts.select("change_id", "submitted_at"), [F.col("submitted_at"), F.col("change_id")], name="_k")
    return positioned.crossJoin(F.broadcast(top)).select("change_id", (F.col("_top") + F.col("_k")).cast("bigint").alias("new_id"))


PURGE_TOKEN = "DELETE_ALL_BUYERS"


def purge_buyers(buyers: DataFrame, sales: DataFrame, confirm: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Given the exact confirmation token, empty in-store sales and buyers.

    Returns the report row and the new sales and buyers snapshots (empty when
    confirmed, unchanged otherwise).
    """
    ok = confirm == PURGE_TOKEN
    if ok:
        report = sales.agg(F.count(F.lit(1)).alias("removed_sales")).crossJoin(
            buyers.agg(F.count(F.lit(1)).alias("removed_buyers"))
        ).select(F.lit(True).alias("confirmed"), "removed_sales", "removed_buyers")
        return report, sales.limit(0), buyers.limit(0)
    spark = buyers.sparkSession
    report = spark.createDataFrame([(False, 0, 0)], "confirmed boolean, removed_sales bigint, removed_buyers bigint")
    return report, sales, buyers
