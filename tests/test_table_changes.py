"""Generic table changes: validated inserts, id assignment, updates, upserts.

Company names, phones and addresses are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from stockflow.model import TABLES
from stockflow.operators import changes as M
from stockflow.operators.checks import split_valid
from stockflow.sources.tables import load_warehouse
from test_scenario import CUSTOMERS, GOODS, T0

NOW = dt.datetime(2025, 5, 1, 12, 0, 0)


@pytest.fixture(scope="module")
def wh(spark):
    from conftest import write_warehouse
    from test_scenario import BALANCES, EMPLOYEES, LOCATIONS, MOVEMENTS, PACKING_LISTS, RECEIPTS

    root = write_warehouse(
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
        },
    )
    return load_warehouse(spark, root)


def _customers(spark, rows):
    return spark.createDataFrame(rows, TABLES["customers"].ddl)


def test_split_valid_checks_against_stored_rows(spark, wh):
    incoming = _customers(
        spark,
        [
            (10, "Brand New Ltd.", None, None, "070 1111 2222", "5 Quay", T0, 1),
            (11, "Bramble Freight", None, None, "070 1111 2223", "6 Quay", T0, 1),  # stored name
            (17, "Short Phone Co.", None, None, "070 11", "7 Quay", T0, 1),
            (13, "No Address Co.", None, None, "070 1111 2224", None, T0, 2),
            (12, "Taken Id Co.", None, None, "070 1111 2225", "8 Quay", T0, 1),  # stored id
            (14, "Twin Co.", None, None, "070 1111 2226", "9 Quay", T0, 1),
            (18, "Twin Co.", None, None, "070 1111 2227", "9 Quay", T0, 1),
        ],
    )
    valid, rejects = split_valid(wh, "customers", incoming)
    assert [r["id"] for r in valid.collect()] == [10]
    got = {r["id"]: r["rules"] for r in rejects.collect()}
    assert got == {
        11: ["unique_name"],
        17: ["phone_length"],
        13: ["not_null", "domain"],
        12: ["primary_key"],
        14: ["unique_name"],
        18: ["unique_name"],
    }


def test_replace_does_not_conflict_with_own_row(spark, wh):
    changed = _customers(spark, [(15, "Bramble Freight", "Ann", "Lee", "0000 111 3333", "Dock 5", T0, 1)])
    valid, rejects = split_valid(wh, "customers", changed, replace=True)
    assert valid.count() == 1 and rejects.count() == 0


def test_append_rows_defaults_ids_and_quarantine(spark, wh):
    columns = "line int, name string, contact_phone_number string, address string, active_flag int, id long"
    lines = [
        (1, "Bad Flag Ltd.", "070 2222 3334", "2 Quay", 7, None),
        (2, "Quay Traders", "070", "1 Quay", 1, None),  # rejected, so it doesn't hold the name
        (3, "Quay Traders", "070 2222 3333", "1 Quay", 1, None),
        (4, "Quay Traders", "070 2222 3335", "3 Quay", 1, None),
        (5, "Bramble Freight", "070 2222 3336", "4 Quay", 1, None),
        (6, "Own Id Ltd.", "070 2222 3337", "5 Quay", 1, 20),
        (7, "Same Id Ltd.", "070 2222 3338", "6 Quay", 1, 20),
        (8, "Stored Id Ltd.", "070 2222 3339", "7 Quay", 1, 12),
        (9, "Last Ltd.", "070 2222 3340", "8 Quay", 1, None),
        (10, None, "070 2222 3341", "9 Quay", 1, None),
        (11, None, "070 2222 3342", "9 Quay", 1, None),
    ]
    rows = spark.createDataFrame(lines, columns)
    new_wh, rejects = M.append_rows(wh, "customers", rows, NOW, order_by=["contact_phone_number"])
    added = {r["name"]: r for r in new_wh.customers.filter("id > 15").collect()}
    assert {name: r["id"] for name, r in added.items()} == {"Own Id Ltd.": 20, "Quay Traders": 21, "Last Ltd.": 22}
    assert added["Quay Traders"]["create_date"] == NOW and added["Quay Traders"]["contact_phone_number"] == "070 2222 3333"
    assert sorted((r["name"] or "", r["address"], r["rules"]) for r in rejects.collect()) == [
        ("", "9 Quay", ["not_null"]),
        ("", "9 Quay", ["not_null"]),
        ("Bad Flag Ltd.", "2 Quay", ["domain"]),
        ("Bramble Freight", "4 Quay", ["unique_name"]),
        ("Quay Traders", "1 Quay", ["phone_length"]),
        ("Quay Traders", "3 Quay", ["unique_name"]),
        ("Same Id Ltd.", "6 Quay", ["primary_key"]),
        ("Stored Id Ltd.", "7 Quay", ["primary_key"]),
    ]
    with pytest.raises(ValueError):
        M.append_rows(wh, "customers", rows, NOW, on_error="fail")


def test_appended_rows_are_checked_against_their_parents(spark, wh):
    """Rows without ids don't share each other's faults."""
    rows = spark.createDataFrame(
        [("known", 12), ("unknown", 99)], "name string, customer_id long"
    ).selectExpr("*", "0.0BD AS total_quantity", "1.0BD AS weight", "1 AS active_flag")
    new_wh, rejects = M.append_rows(wh, "goods", rows, NOW)
    assert [(r["name"], r["id"]) for r in new_wh.goods.where("id > 45").collect()] == [("known", 46)]
    assert [(r["name"], r["rules"]) for r in rejects.collect()] == [("unknown", ["foreign_key"])]


def test_goods_unit_default_only_when_omitted(spark, wh):
    rows = spark.createDataFrame(
        [(12, "OMIT-1", D("0"), D("1"), 1)],
        "customer_id bigint, name string, total_quantity decimal(18,3), weight decimal(18,3), active_flag int",
    )
    out = M.apply_defaults(rows, "goods", NOW).collect()[0]
    assert out["stock_um"] == "PCS" and out["create_date"] == NOW and out["modify_date"] == NOW
    explicit = spark.createDataFrame(
        [(12, "NULL-1", D("0"), None, D("1"), 1)],
        "customer_id bigint, name string, total_quantity decimal(18,3), stock_um string, weight decimal(18,3), active_flag int",
    )
    assert M.apply_defaults(explicit, "goods", NOW).collect()[0]["stock_um"] is None


def test_assign_ids_keeps_supplied_ids(spark):
    existing = spark.createDataFrame([(3,), (9,)], "id bigint")
    rows = spark.createDataFrame([(None, "b"), (20, "x"), (None, "a"), (None, "c")], "id bigint, name string")
    got = {r["name"]: r["id"] for r in M.assign_ids(existing, rows, ["name"]).collect()}
    assert got == {"x": 20, "a": 21, "b": 22, "c": 23}


def test_update_rows_stamps_and_skips_ambiguous_keys(spark, wh):
    changes = spark.createDataFrame(
        [(43, "renamed"), (42, "TWO-A"), (42, "TWO-B"), (99, "NOBODY")], "id bigint, name string"
    )
    updated, ambiguous = M.update_rows(wh.goods, changes, ["id"], NOW)
    rows = {r["id"]: r for r in updated.collect()}
    assert rows[43]["name"] == "renamed" and rows[43]["modify_date"] == NOW
    assert rows[42]["name"] == "down-to-zero" and rows[42]["modify_date"] == T0
    assert len(rows) == len(GOODS)
    assert ambiguous.count() == 2


def test_upsert_rows_overwrites_with_nulls_and_inserts(spark, wh):
    rows = spark.createDataFrame(
        [
            (1, "Bramble Freight", "Joan", "Reed", 0),
            (2, "Bramble Freight", None, None, 1),
            (3, "Newcomer Ltd.", "Kim", "Ng", 1),
        ],
        "seq bigint, name string, contact_first_name string, contact_last_name string, active_flag int",
    )
    out = M.upsert_rows(
        wh.customers,
        rows,
        ["name"],
        "seq",
        ["contact_first_name", "contact_last_name", "active_flag"],
        table="customers",
        now=NOW,
    )
    got = {r["name"]: r for r in out.collect()}
    known = got["Bramble Freight"]
    assert known["id"] == 15 and known["contact_first_name"] is None and known["active_flag"] == 1
    assert got["Newcomer Ltd."]["id"] == 16 and got["Newcomer Ltd."]["create_date"] == NOW


def test_insert_missing_first_row_wins(spark, wh):
    rows = spark.createDataFrame(
        [(34, 41, D("0"), 2), (34, 41, D("7"), 1), (31, 41, D("0"), 1)],
        "location_id bigint, goods_id bigint, quantity decimal(18,3), seq int",
    )
    out = M.insert_missing(wh.goods_locations, rows, ["location_id", "goods_id"], "seq")
    got = {(r["location_id"], r["goods_id"]): r["quantity"] for r in out.collect()}
    assert got[(34, 41)] == D("7") and got[(31, 41)] == D("12.5")


def test_number_rows_is_gapless_across_partitions(spark):
    import random

    keys = list(range(1, 2001))
    random.Random(7).shuffle(keys)
    df = spark.createDataFrame([(k, f"n{k}") for k in keys], "k bigint, name string").repartition(5)
    spark.conf.set("spark.sql.shuffle.partitions", "7")
    try:
        got = M.number_rows(df, ["k"], 100).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert sorted((r["k"], r["id"]) for r in got) == [(k, 100 + k) for k in range(1, 2001)]


def test_stored_balances_can_be_replaced(spark, wh):
    valid, rejects = split_valid(wh, "goods_locations", wh.goods_locations, replace=True)
    assert valid.count() == wh.goods_locations.count() and rejects.count() == 0


def test_batch_time_is_the_same_in_every_time_zone(spark, wh):
    zone = spark.conf.get("spark.sql.session.timeZone")
    row = spark.createDataFrame([("Zone Co.",)], "name string")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert M.apply_defaults(row, "customers", NOW).selectExpr("string(create_date)").first()[0] == str(NOW)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
