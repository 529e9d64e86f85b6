"""Change batches against a plain sequential loop over the same tables.

The loop applies one change at a time to Python dictionaries, exactly as the
rules read; the Spark jobs must reach the same tables and outcomes.
"""

import datetime as dt
import json
import os
import re
import unicodedata
from decimal import ROUND_HALF_UP, Decimal

import duckdb
import pytest

from ledgerspark.plans import maintenance

NUMBER = re.compile(r"^[+-]?[0-9]+(\.[0-9]+)?$")
INTEGER = re.compile(r"^[+-]?[0-9]+$")
ISO = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")


def fold(s):
    return "".join(c for c in unicodedata.normalize("NFKD", s) if not unicodedata.combining(c)).casefold()


def text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    return v if isinstance(v, str) else json.dumps(v)


def dec(v):
    s = text(v)
    if s is None or not NUMBER.match(s.strip()):
        return None
    d = Decimal(s.strip()).quantize(Decimal("0.01"), ROUND_HALF_UP)
    return d if abs(d) < Decimal("100000000") else None


def integer(v, bits=31):
    s = text(v)
    if s is None or not INTEGER.match(s.strip()):
        return None
    n = int(s.strip())
    return n if -(2**bits) <= n < 2**bits else None


def iso(v):
    s = text(v)
    if s is None or not ISO.match(s.strip()):
        return None
    try:
        return dt.date.fromisoformat(s.strip())
    except ValueError:
        return None


def load(root, name):
    con = duckdb.connect()
    cur = con.execute(f"SELECT * FROM read_parquet('{root}/{name}.parquet')")
    cols = [d[0] for d in cur.description]
    rows = [dict(zip(cols, r)) for r in cur.fetchall()]
    con.close()
    return rows


def change_list(root, target):
    seen, out = set(), []
    for c in sorted(load(root, "record_changes"), key=lambda c: (c["submitted_at"], c["change_id"])):
        if c["target"] != target or c["change_id"] in seen:
            continue
        seen.add(c["change_id"])
        c["ref"] = integer(c["target_ref"], 63)
        try:
            body = json.loads(c["body"]) if c["body"] is not None else None
        except ValueError:
            body = None
        c["b"] = body if isinstance(body, dict) else {}
        out.append(c)
    return out


def run(rows, changes, build, guard=None, unique=False):
    """Sequential apply: ``build(change, row)`` gives new values or None when rejected."""
    state = {r["id"]: dict(r) for r in rows}
    top = max(state) if state else 0
    outcomes = {}
    for c in changes:
        cid, action, ref = c["change_id"], c["action"], c["ref"]
        if action == "insert":
            new = build(c, None)
            if new is not None and unique and any(fold(r["name"]) == fold(new["name"]) for r in state.values() if r["name"]):
                new = None
            if new is None:
                outcomes[cid] = "rejected"
            else:
                top += 1
                state[top] = {"id": top, **new}
                outcomes[cid] = "applied"
            continue
        if ref not in state:
            outcomes[cid] = "not_found"
            continue
        if action == "delete":
            if guard and guard.get(ref):
                outcomes[cid] = "blocked"
            else:
                del state[ref]
                outcomes[cid] = "applied"
            continue
        new = build(c, state[ref]) if action == "update" else None
        if new is not None and unique and any(
            i != ref and r["name"] and fold(r["name"]) == fold(new["name"]) for i, r in state.items()
        ):
            new = None
        if new is None:
            outcomes[cid] = "rejected"
        else:
            state[ref].update(new)
            outcomes[cid] = "applied"
    return state, outcomes


def compare(df, expected, outcomes_df=None, expected_outcomes=None, rename=None):
    got = {r["id"]: r.asDict() for r in df.collect()}
    assert set(got) == set(expected)
    for i, row in expected.items():
        for k, v in row.items():
            assert got[i][k] == v, (i, k, got[i][k], v)
    if outcomes_df is not None:
        o = {r.change_id: r.outcome for r in outcomes_df.collect()}
        exp = {k: (rename or {}).get(v, v) for k, v in expected_outcomes.items()}
        assert o == exp


SCALES = ["sf0.001", "sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_book_changes(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    used = {}
    for t in ("offline_sales", "online_sales"):
        for r in load(root, t):
            used[r["book_id"]] = used.get(r["book_id"], 0) + 1

    def build(c, row):
        b = c["b"]
        name, price, avail = text(b.get("name")), dec(b.get("price")), text(b.get("availability"))
        if name is None or price is None or avail is None:
            return None
        links = {k: text(b.get(k)) if b.get(k) is not None else "" for k in ("link_ig", "link_wa", "link_shopee", "link_tiktok")}
        return {"name": name, "price": price, "availability": avail, **links, "image_filename": "" if row is not None else None}

    state, outcomes = run(load(root, "books"), change_list(root, "books"), build, used, unique=True)
    compare(maintenance.apply_book_changes(spark, root), state, maintenance.apply_book_changes_outcomes(spark, root), outcomes)


@pytest.mark.parametrize("scale", SCALES)
def test_buyer_changes(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    sales = {}
    for r in load(root, "offline_sales"):
        sales[r["buyer_id"]] = sales.get(r["buyer_id"], 0) + 1

    def build(c, row):
        b = c["b"]
        name, address = text(b.get("name")), text(b.get("address"))
        if row is None or name is None or address is None:
            return None
        return {"name": name, "address": address}

    state, outcomes = run(load(root, "offline_buyers"), change_list(root, "offline_buyers"), build, sales, unique=True)
    compare(
        maintenance.apply_buyer_changes(spark, root), state,
        maintenance.apply_buyer_changes_outcomes(spark, root), outcomes, {"blocked": "refused"},
    )


@pytest.mark.parametrize("scale", SCALES)
def test_offline_sale_changes(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    price = {r["id"]: r["price"] for r in load(root, "books")}
    buyers = {r["id"] for r in load(root, "offline_buyers")}

    def build(c, row):
        b = c["b"]
        buyer, book, qty, status = integer(b.get("buyer_id"), 63), integer(b.get("book_id"), 63), integer(b.get("quantity")), text(b.get("payment_status"))
        if row is None or None in (buyer, book, qty) or status not in ("Lunas", "Belum Lunas") or book not in price or buyer not in buyers:
            return None
        total = (price[book] * qty).quantize(Decimal("0.01"))
        if abs(total) >= Decimal("100000000"):
            return None
        return {"buyer_id": buyer, "book_id": book, "quantity": qty, "total_price": total, "payment_status": status}

    state, _ = run(load(root, "offline_sales"), change_list(root, "offline_sales"), build)
    compare(maintenance.apply_offline_sale_changes(spark, root), state)


@pytest.mark.parametrize("scale", SCALES)
def test_online_sale_changes(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    price = {r["id"]: r["price"] for r in load(root, "books")}

    def build(c, row):
        b = c["b"]
        name, addr = text(b.get("buyer_name")), text(b.get("buyer_address"))
        book, qty, ship, tdate = integer(b.get("book_id"), 63), integer(b.get("quantity")), dec(b.get("shipping_cost")), iso(b.get("transfer_date"))
        if row is None or None in (name, addr, book, qty, ship, tdate) or book not in price:
            return None
        total = (price[book] * qty + ship).quantize(Decimal("0.01"))
        if abs(total) >= Decimal("100000000"):
            return None
        return {"buyer_name": name, "buyer_address": addr, "book_id": book, "quantity": qty, "shipping_cost": ship,
                "total_price": total, "transfer_date": tdate}

    state, _ = run(load(root, "online_sales"), change_list(root, "online_sales"), build)
    compare(maintenance.apply_online_sale_changes(spark, root), state)


@pytest.mark.parametrize("scale", SCALES)
def test_cash_changes(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)

    def build(c, row):
        b = c["b"]
        typ, amount, rdate = text(b.get("type")), dec(b.get("amount")), iso(b.get("record_date"))
        if typ not in ("debit", "kredit") or amount is None or rdate is None:
            return None
        new = {"type": typ, "amount": amount, "record_date": rdate,
               "description": text(b.get("description")) if b.get("description") is not None else "",
               "category": text(b.get("category")) if b.get("category") is not None else ""}
        if row is None:
            new["created_at"] = c["submitted_at"]
        return new

    state, _ = run(load(root, "cash_records"), change_list(root, "cash_records"), build)
    compare(maintenance.apply_cash_changes(spark, root), state)
