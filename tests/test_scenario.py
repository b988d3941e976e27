"""A small hand-traced warehouse: receipts, transfers, shipments and edge cases.

All names, phone numbers and addresses below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from conftest import rows_of, write_warehouse
from stockflow.plans import changes, posting, reports
from stockflow.sources.tables import load_warehouse

T0 = dt.datetime(2024, 1, 1, 8, 0, 0)


def t(minutes: int) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


# Each item stands for one case; its name says which.
CUSTOMERS = [
    (12, "Quince & Daughters", None, None, "0000 111 2222", "Pier 9", T0, 0),
    (15, "Bramble Freight", "Uma", "Okoye", "0000 111 3333", "Dock 4", T0, 1),
]
EMPLOYEES = [
    (21, "Noa", "Lind", "Inspector", T0, 1),
    (22, "Noa", "Lind", "Manager", T0, 1),
    (23, "Pia", "Idle", "Manager", T0, 0),
]
LOCATIONS = [(31, "hall", "ground floor", T0, 1), (32, "attic", "light goods", T0, 1), (33, "yard", "under a roof", T0, 0), (34, "unused", None, T0, 1)]
GOODS = [
    (41, 15, "later-covered", None, D("12.5"), "KG", D("1"), T0, T0, 1),
    (42, 15, "down-to-zero", "arrives during the test", D("0"), "LTR", D("0.9"), T0, T0, 1),
    (43, 12, "moved-in-place", None, D("7"), "BOX", D("3.25"), T0, T0, 1),
    (44, 12, "total-too-low", "its total misses 4 of 5 boxes", D("1"), "BOX", D("3.25"), T0, T0, 0),
    (45, 15, "never-stocked", None, D("0"), "LTR", D("0.9"), T0, T0, 1),
]
BALANCES = [(31, 41, D("12.5")), (32, 43, D("7")), (33, 44, D("2")), (31, 44, D("3"))]
RECEIPTS = [(51, 15, 21, 1, T0, None)]
PACKING_LISTS = [(61, 12, 1, T0, None)]


def mv(id_, type_, goods, emp, frm, to, qty, receipt=None, plist=None):
    return (id_, type_, receipt, plist, goods, emp, frm, to, D(qty), None, t(id_))


MOVEMENTS = [
    mv(101, "OUT", 41, 21, 31, None, "13", plist=61),  # rejected: the hall has 12.5
    mv(102, "IN", 41, 22, None, 33, "2.25", receipt=51),  # yard 2.25, total 14.75
    mv(103, "MOVE", 41, 21, 33, 31, "0.5"),  # yard 1.75, hall 13
    mv(104, "OUT", 41, 21, 31, None, "13", plist=61),  # the same shipment, now covered: hall 0, total 1.75
    mv(105, "MOVE", 41, 21, 31, 33, "1"),  # rejected: the hall is empty
    mv(106, "OUT", 41, 21, 32, None, "0.001", plist=61),  # rejected: never in the attic
    mv(107, "IN", 42, 22, 33, 32, "0.3", receipt=51),  # an IN with a from-bin debits nothing
    mv(108, "OUT", 42, 21, 32, None, "0.1", plist=61),
    mv(109, "OUT", 42, 21, 32, None, "0.1", plist=61),
    mv(110, "OUT", 42, 21, 32, None, "0.1", plist=61),  # attic exactly 0
    mv(111, "MOVE", 43, 21, 32, 32, "7"),  # in place, with the stock: accepted
    mv(112, "MOVE", 43, 21, 32, 32, "7.001"),  # in place, without it: rejected
    mv(113, "OUT", 44, 21, 31, None, "2", plist=61),  # the bin has 3, the total only 1
    mv(114, "OUT", 44, 21, 31, None, "1", plist=61),
    mv(115, "OUT", 43, 99, 32, None, "1", plist=61),  # unknown employee: invalid
    mv(116, "out", 43, 21, 32, None, "5", plist=61),  # unknown type: invalid
    mv(117, "MOVE", 43, 21, 32, 31, "0"),  # nothing moved: invalid
    mv(103, "MOVE", 41, 21, 33, 31, "0.5"),  # delivered again
]

STOCK, TOTAL, INVALID = "insufficient_stock", "insufficient_total", "invalid"
REFUSED = {101: STOCK, 105: STOCK, 106: STOCK, 112: STOCK, 113: TOTAL, 115: INVALID, 116: INVALID, 117: INVALID}
EXPECTED_DECISIONS = {i: ("rejected", REFUSED[i]) if i in REFUSED else ("accepted", None) for i in range(101, 118)}
EXPECTED_BALANCES = {
    (31, 41): D("0"),
    (33, 41): D("1.75"),
    (32, 42): D("0"),
    (32, 43): D("7"),
    (33, 44): D("2"),
    (31, 44): D("2"),
}
EXPECTED_TOTALS = {41: D("1.75"), 42: D("0"), 43: D("7"), 44: D("0"), 45: D("0")}


@pytest.fixture(scope="module")
def root(spark):
    return write_warehouse(
        spark,
        {
            "customers": CUSTOMERS,
            "employees": EMPLOYEES,
            "locations": LOCATIONS,
            "goods": GOODS,
            "goods_locations": BALANCES,
            "goods_receipts": RECEIPTS,
            "packing_lists": PACKING_LISTS,
            "inventory_transactions": MOVEMENTS,
            "customer_updates": [
                (1, "Quince & Daughters", "Ida", None, "0000 111 2299", "Pier 9", 1, t(30)),
                (2, "Gannet Boats", None, None, "0000 111 4444", "Slip 1", 1, t(31)),
            ],
            "delete_requests": [
                (1, "customers", 15, "soft", t(20)),
                (2, "locations", 31, "hard", t(21)),
                (3, "locations", 34, "hard", t(22)),
                (4, "goods", 45, "hard", t(23)),
                (5, "goods", 45, "hard", t(24)),
                (6, "widgets", 1, "hard", t(25)),
            ],
        },
    )


def test_decisions(spark, root):
    got = {r["id"]: (r["status"], r["reason"]) for r in posting.post_movements_lazy(spark, root).collect()}
    assert got == EXPECTED_DECISIONS


def test_closing_balances_keep_zero_rows(spark, root):
    got = {(r["location_id"], r["goods_id"]): r["quantity"] for r in posting.post_closing_balances(spark, root).collect()}
    assert got == EXPECTED_BALANCES


def test_item_totals(spark, root):
    got = {r["id"]: r["total_quantity"] for r in posting.post_item_totals(spark, root).collect()}
    assert got == EXPECTED_TOTALS


def test_post_and_reconcile(spark, root):
    got = {r["id"]: (r["calculated_total"], r["matches"]) for r in posting.post_and_reconcile(spark, root).collect()}
    assert got[41] == (D("1.75"), True)
    assert got[45] == (None, False)
    assert got[44] == (D("4"), False)


def test_single_type_posting(spark, root):
    outs = {r["id"]: (r["status"], r["reason"]) for r in posting.post_shipments(spark, root).collect()}
    # Nothing arrives, so shipments 104 and 108 find too little.
    assert outs[104] == outs[108] == ("rejected", STOCK)
    assert outs[113] == ("rejected", TOTAL) and outs[114] == ("accepted", None)
    moves = {r["id"]: r["status"] for r in posting.post_transfers(spark, root).collect()}
    # Nothing leaves, so transfer 105 finds enough; nothing arrives, so 103 doesn't.
    assert moves == {103: "rejected", 105: "accepted", 111: "accepted", 112: "rejected", 117: "rejected"}


def test_zero_balance_rows(spark, root):
    got = set(rows_of(posting.zero_balance_rows(spark, root)))
    assert got == {(31, 41, True), (32, 42, False)}


def test_rejected_summary(spark, root):
    got = set(rows_of(posting.rejected_movement_summary(spark, root)))
    assert (41, STOCK, 3, D("14.001").normalize()) in got
    assert (43, INVALID, 3, D("6")) in got


def test_batches_equal_whole_feed(spark, root):
    whole = rows_of(posting.post_movements_lazy(spark, root).drop("type"))
    for n in (1, 3, 7):
        out = f"{root}/batches-{n}"
        assert rows_of(posting.post_in_batches(spark, load_warehouse(spark, root), out, batches=n)) == whole


def test_batches_pause_resume_and_take_new_movements(spark, root):
    wh, out = load_warehouse(spark, root), f"{root}/batches-growing"
    whole = rows_of(posting.post_movements_lazy(spark, root).drop("type"))
    early = wh.with_table("inventory_transactions", wh.inventory_transactions.filter("id <= 108"))
    # A run that stopped half-way left files that are in no list.
    wh.goods.write.parquet(f"{out}/attempts/0-stopped/decisions")
    assert posting.post_in_batches(spark, early, out, batches=3, stop_after=1) is None
    assert posting.post_in_batches(spark, early, out, batches=3).count() == 8
    assert rows_of(posting.post_in_batches(spark, wh, out, batches=2)) == whole
    assert rows_of(posting.post_in_batches(spark, wh, out)) == whole


def test_written_receipts(spark, root):
    out = f"{root}/receipts"
    posting.post_receipts(spark, root, out)
    assert {r["id"] for r in spark.read.parquet(f"{out}/ledger").collect()} == {102, 107}
    assert spark.read.parquet(f"{out}/rejects").count() == 0
    totals = {r["id"]: r["total_quantity"] for r in spark.read.parquet(f"{out}/totals").collect()}
    assert totals == {41: D("14.75"), 42: D("0.3"), 43: D("7"), 44: D("1"), 45: D("0")}


def test_written_posting_tables(spark, root):
    out = f"{root}/posted"
    posting.post_movements(spark, root, out)
    read = {name: spark.read.parquet(f"{out}/{name}").collect() for name in ("ledger", "balances", "totals", "rejects", "quarantine")}
    assert {r["id"] for r in read["ledger"]} == set(EXPECTED_DECISIONS) - set(REFUSED)
    assert {(r["location_id"], r["goods_id"]): r["quantity"] for r in read["balances"]} == EXPECTED_BALANCES
    assert {r["id"]: r["total_quantity"] for r in read["totals"]} == EXPECTED_TOTALS
    assert {r["id"]: r["reason"] for r in read["rejects"]} == REFUSED
    assert {r["id"] for r in read["quarantine"]} == {115, 116, 117}


def test_reports_over_hand_built_rows(spark, root):
    count = rows_of(reports.employee_transaction_count(spark, root))
    assert ("Noa", "Lind", 16) in count
    assert not any(r[0] == "Pia" for r in count)
    assert set(rows_of(reports.location_contents(spark, root))) == set()


def test_delete_requests_in_order(spark, root):
    got = {r["request_id"]: r["outcome"] for r in changes.apply_delete_requests(spark, root).collect()}
    assert got == {1: "soft_deleted", 2: "blocked", 3: "deleted", 4: "deleted", 5: "not_found", 6: "invalid"}


def test_upsert_reactivates_and_inserts(spark, root):
    rows = {r["id"]: r for r in changes.upsert_customers(spark, root).collect()}
    assert rows[12]["contact_first_name"] == "Ida" and rows[12]["active_flag"] == 1 and rows[12]["create_date"] == T0
    assert rows[16]["name"] == "Gannet Boats" and rows[16]["create_date"] == t(31)
    assert rows[16]["contact_last_name"] is None


def test_lookups_and_soft_delete_by_predicate(spark, root):
    from pyspark.sql import functions as F

    from stockflow.operators import changes as M
    from stockflow.operators import reports as R

    wh = load_warehouse(spark, root)
    assert [r["id"] for r in R.customer_by_name(wh, "Quince & Daughters").collect()] == [12]
    assert R.customer_contact(wh, "Bramble Freight").collect()[0]["contact_first_name"] == "Uma"
    assert {r["goods_name"] for r in R.customer_goods(wh, "Quince & Daughters").collect()} == {"moved-in-place", "total-too-low"}
    goods = M.soft_delete_where(wh, "goods", F.col("customer_name") == "Quince & Daughters")
    flags = {r["id"]: r["active_flag"] for r in goods.collect()}
    assert flags == {41: 1, 42: 1, 43: 0, 44: 0, 45: 1}
    customers = M.soft_delete_where(wh, "customers", F.col("name") == "Bramble Freight")
    assert {r["id"]: r["active_flag"] for r in customers.collect()} == {12: 0, 15: 0}


def test_rename_then_reconcile(spark, root):
    """Renaming an item keeps its totals in agreement with its balances."""
    import datetime as dt

    from stockflow.operators import changes as M
    from stockflow.operators import reports as R

    wh = load_warehouse(spark, root)
    now = dt.datetime(2024, 2, 1)
    rename = spark.createDataFrame([(43, "renamed")], "id bigint, name string")
    renamed, ambiguous = M.update_rows(wh.goods, rename, ["id"], now)
    assert ambiguous.count() == 0
    after = R.stock_reconciliation(wh.with_table("goods", renamed))
    rec = {r["name"]: (r["total_quantity"], r["calculated_total"]) for r in after.collect()}
    assert rec["renamed"] == (D("7"), D("7"))
    assert rec["later-covered"] == (D("12.5"), D("12.5"))
    assert rec["never-stocked"] == (D("0"), None)
    assert "moved-in-place" not in rec
