"""Jobs that follow a posting, and the whole warehouse build, against plain one-at-a-time models."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import defaultdict, deque
from decimal import Decimal as D

import pytest

from conftest import data_root, duck, rows_of
from posting_model import sequential_posting
from stockflow.operators import tracing
from stockflow.operators.ledger import monthly_statement, movement_legs, stock_from_ledger
from stockflow.operators.validity import opening_balances
from stockflow.plans import statements, warehouse
from stockflow.sources.monthly_ledger import stock_at, write_monthly_ledger
from stockflow.sources.tables import load_warehouse

OPENING_SQL = """
SELECT goods_id, sum(quantity) FROM goods_locations gl
WHERE quantity >= 0 AND location_id IN (SELECT id FROM locations) AND goods_id IN (SELECT id FROM goods)
  AND (SELECT count(*) FROM goods_locations g2 WHERE g2.location_id = gl.location_id AND g2.goods_id = gl.goods_id) = 1
GROUP BY goods_id
"""
FEED_SQL = """
SELECT DISTINCT id, goods_id, type, quantity, goods_receipt_id, packing_list_id, transaction_datetime
FROM inventory_transactions ORDER BY id
"""


def queue_model(opening, movements):
    """Parts taken from first-in-first-out queues, and what is left in them."""
    queues, taken = defaultdict(deque), []
    for goods, quantity in opening:
        queues[goods].append([None, None, quantity])
    for id_, goods, type_, quantity, receipt, packing_list in movements:
        if type_ == "IN":
            queues[goods].append([id_, receipt, quantity])
        while type_ == "OUT" and quantity:
            oldest = next(d for d in queues[goods] if d[2])
            part = min(quantity, oldest[2])
            taken.append((id_, oldest[0], packing_list, oldest[1], goods, part))
            oldest[2] -= part
            quantity -= part
    return taken, {(goods, d[0]): d[2] for goods, queue in queues.items() for d in queue}


def by_ids(rows):
    return sorted(map(tuple, rows), key=lambda r: (r[0], r[1] or 0))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def posted(request):
    """The folder, its accepted movements and its opening stock by item."""
    root = data_root(request.param)
    decisions = sequential_posting(root)[0]
    accepted = {d[0] for d in decisions if d[3] == "accepted"}
    con = duck(root)
    feed = [r for r in con.execute(FEED_SQL).fetchall() if r[0] in accepted]
    return root, decisions, feed, con.execute(OPENING_SQL).fetchall()


def test_shipments_are_traced_first_in_first_out(spark, posted, tmp_path):
    root, _, feed, opening = posted
    taken, left = queue_model([o for o in opening if o[1]], [r[:6] for r in feed])
    out = str(tmp_path / "out")
    assert by_ids(statements.trace_shipments(spark, root, out).collect()) == by_ids(taken)
    written = spark.read.parquet(f"{out}/stock_left").collect()
    assert {(r["goods_id"], r["in_id"]): r["quantity_left"] for r in written} == left


@pytest.mark.parametrize("pieces", [1, 3, 40])
def test_busy_items_are_traced_in_pieces(spark, pieces):
    rng, stock, rows = random.Random(pieces), 50, []
    for i in range(1, 301):
        ships = stock > 20 and rng.random() < 0.55
        quantity = rng.randint(1, min(stock, 30) if ships else 25)
        stock += -quantity if ships else quantity
        rows.append((i, 7, "OUT" if ships else "IN", D(quantity), 1000 + i, 2000 + i))
    rows += [(400 + i, i, "IN", D(5), 1, None) for i in range(20, 30)] + [(500, 20, "OUT", D(5), None, 2), (501, 21, "OUT", D("0.5"), None, 2)]
    schema = "id long, goods_id long, type string, quantity decimal(18,3), goods_receipt_id long, packing_list_id long"
    opening = spark.createDataFrame([(7, D(30)), (7, D(20)), (9, D(0))], "goods_id long, quantity decimal(18,3)")
    parts = tracing.match_flows(opening, spark.createDataFrame(rows, schema), pieces)
    taken, left = queue_model([(7, D(50))], rows)
    assert by_ids(tracing.shipment_sources(parts).collect()) == by_ids(taken)
    assert {(r["goods_id"], r["in_id"]): r["quantity_left"] for r in tracing.stock_left(parts).collect()} == left


def statement_model(goods, opening, feed, months):
    change, stock, want = defaultdict(lambda: [D(0), D(0)]), defaultdict(D, opening), {}
    for _, item, type_, quantity, *_, at in feed:
        if type_ != "MOVE" and at.date() < months[0]:
            stock[item] += quantity if type_ == "IN" else -quantity
        elif type_ != "MOVE":
            change[item, at.date().replace(day=1)][type_ == "OUT"] += quantity
    for item, owner in goods:
        for month in months:
            before, (received, shipped) = stock[item], change[item, month]
            stock[item] += received - shipped
            if any((before, received, shipped)):
                want[item, month] = (owner, before, received, shipped, stock[item])
    return want


def test_monthly_statement_matches_a_plain_model(spark, posted):
    root, _, feed, opening = posted
    months = [dt.date(y, m, 1) for y in (2023, 2024, 2025) for m in range(1, 13)]
    goods = duck(root).execute("SELECT id, customer_id FROM goods").fetchall()
    got = {tuple(r[:2]): tuple(r[2:]) for r in statements.monthly_stock_statement(spark, root).collect()}
    assert got == statement_model(goods, opening, feed, months)


def test_statement_carries_stock_over_quiet_months_and_the_period_start(spark):
    goods = spark.createDataFrame([(1, 5), (2, 5), (3, None)], "id long, customer_id long")
    opening = spark.createDataFrame([(1, D(10))], "goods_id long, quantity decimal(18,3)")
    at = dt.datetime(2024, 3, 31, 23, 59)
    rows = [(1, "OUT", D(4), dt.datetime(2023, 12, 31)), (1, "IN", D(1), at), (1, "MOVE", D(9), at), (2, "OUT", D(3), at), (2, "IN", D(3), dt.datetime(2024, 5, 1))]
    ledger = spark.createDataFrame(rows, "goods_id long, type string, quantity decimal(18,3), transaction_datetime timestamp_ntz")
    got = monthly_statement(goods, opening, ledger, "2024-01-15", "2024-04-01").orderBy("goods_id", "month").collect()
    assert [(r["goods_id"], r["month"].month, *map(int, r[3:])) for r in got] == [
        (1, 1, 6, 0, 0, 6), (1, 2, 6, 0, 0, 6), (1, 3, 6, 1, 0, 7), (1, 4, 7, 0, 0, 7),
        (2, 3, 0, 0, 3, -3), (2, 4, -3, 0, 0, -3),
    ]


def test_acceptance_around_the_first_overdraft(spark, posted):
    root, decisions, _, _ = posted
    items = defaultdict(list)
    for id_, goods, _, status, reason in decisions:
        if reason != "invalid":
            items[goods].append((id_, status == "accepted"))
    want = {}
    for goods, rows in items.items():
        first = min((i for i, ok in rows if not ok), default=None)
        before = sum(ok and (first is None or i < first) for i, ok in rows)
        accepted = sum(ok for _, ok in rows)
        want[goods] = (first, before, accepted - before, len(rows) - accepted)
    got = {r[0]: tuple(r[1:]) for r in statements.overdraft_prefix_acceptance(spark, root).collect()}
    assert got == want


# Rows that a load accepts, given the tables accepted before.
ACCEPTED = {
    "customers": """length(contact_phone_number) >= 10 AND address IS NOT NULL AND create_date IS NOT NULL
        AND active_flag IN (0, 1) AND name IN (SELECT name FROM raw GROUP BY name HAVING count(*) = 1)""",
    "employees": """first_name IS NOT NULL AND last_name IS NOT NULL AND job_title IS NOT NULL
        AND create_date IS NOT NULL AND active_flag IN (0, 1)""",
    "locations": """create_date IS NOT NULL AND active_flag IN (0, 1)
        AND name IN (SELECT name FROM raw GROUP BY name HAVING count(*) = 1)""",
    "goods": """customer_id IN (SELECT id FROM customers) AND total_quantity >= 0 AND weight > 0 AND active_flag IN (0, 1)
        AND stock_um IN ('PCS', 'KG', 'MTR', 'LTR', 'BOX') AND create_date IS NOT NULL AND modify_date IS NOT NULL
        AND name IN (SELECT name FROM raw GROUP BY name HAVING count(*) = 1)""",
    "goods_receipts": """customer_id IN (SELECT id FROM customers) AND inspector_id IN (SELECT id FROM employees)
        AND pallet_count IS NOT NULL AND receive_date IS NOT NULL""",
    "packing_lists": "customer_id IN (SELECT id FROM customers) AND pallet_count IS NOT NULL AND ship_date IS NOT NULL",
}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_rejected_rows_take_their_dependents_with_them(spark, tmp_path, name):
    root, folder = data_root(name), tmp_path / "accepted"
    os.mkdir(folder)
    con = duck(root)
    for table, rule in ACCEPTED.items():
        con.execute(f"CREATE TEMP TABLE kept AS WITH raw AS (FROM {table}) SELECT * FROM raw WHERE {rule}")
        con.execute(f"COPY kept TO '{folder}/{table}.parquet'")
        con.execute(f"DROP TABLE kept; CREATE OR REPLACE VIEW {table} AS FROM read_parquet('{folder}/{table}.parquet')")
    for table in ("goods_locations", "inventory_transactions"):
        con.execute(f"COPY {table} TO '{folder}/{table}.parquet'")
    decisions, bins, totals = sequential_posting(str(folder))
    owners = dict(con.execute("SELECT id, customer_id FROM goods").fetchall())

    out = str(tmp_path / "out")
    got = {(r["location_id"], r["goods_id"]): (r["customer_id"], r["quantity"]) for r in warehouse.build_warehouse(spark, root, out).collect()}
    assert got == {k: (owners[k[1]], q) for k, q in bins.items()}

    def written(table: str) -> list:
        return spark.read.parquet(f"{out}/{table}").collect()

    raw = duck(root)
    for table in ACCEPTED:
        kept = {r["id"] for r in written(table)}
        assert kept == {r[0] for r in con.execute(f"SELECT id FROM {table}").fetchall()}
        rejects = written(f"{table}_rejects")
        assert all(r["rules"] for r in rejects)
        assert len(kept) + len(rejects) == raw.execute(f"SELECT count(*) FROM {table}").fetchone()[0]
    assert len(written("goods_locations")) + len(written("goods_locations_rejects")) == spark.read.parquet(f"{root}/goods_locations.parquet").count()
    assert {r["id"] for r in written("posting/ledger")} == {d[0] for d in decisions if d[3] == "accepted"}
    assert {r["id"]: r["total_quantity"] for r in written("posting/totals")} == totals
    sums = defaultdict(D)
    for (_, goods), quantity in bins.items():
        sums[goods] += quantity
    stocked = {goods for _, goods in bins}
    assert {r["id"]: r["matches"] for r in written("reconciliation")} == {g: g in stocked and sums[g] == t for g, t in totals.items()}


def test_stock_from_snapshots_equals_a_full_rebuild(spark, tmp_path):
    root, out = data_root("sf0.001"), str(tmp_path / "out")
    statements.posted_stock_as_of(spark, root, out)
    ledger, opening = spark.read.parquet(f"{out}/posting/ledger"), opening_balances(load_warehouse(spark, root))
    for as_of in ("2020-01-01 00:00:00", "2023-01-01 12:00:00", "2024-06-30 23:59:59", "2024-07-15 00:00:00", "2031-01-01 00:00:00"):
        whole = stock_from_ledger(opening, movement_legs(ledger), as_of)
        assert rows_of(stock_at(spark, out, as_of)) == rows_of(whole), as_of
    plan = stock_at(spark, out, "2024-07-15 00:00:00")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month" in plan
    write_monthly_ledger(opening.limit(0), ledger.limit(0), f"{out}/empty")


def test_monthly_ledger_is_written_without_a_shuffle(spark, tmp_path):
    wh = load_warehouse(spark, data_root("sf0.001"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_monthly_ledger(opening_balances(wh), wh.inventory_transactions.where("type = 'IN'").coalesce(1), str(tmp_path))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    months = [list(folder.glob("*.parquet")) for folder in (tmp_path / "ledger_by_month").glob("month=*")]
    assert len(months) >= 36
    assert all(len(files) == 1 for files in months)
