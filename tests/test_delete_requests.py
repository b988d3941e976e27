"""Delete requests compared with a one-request-at-a-time model of the tables."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from conftest import data_root, duck
from stockflow.plans import changes

MASTERS = ("customers", "employees", "locations", "goods")

# Every (child table, column) pointing at each master table.
REFERENCES = {
    "customers": [("goods", "customer_id"), ("goods_receipts", "customer_id"), ("packing_lists", "customer_id")],
    "employees": [("goods_receipts", "inspector_id"), ("inventory_transactions", "employee_id")],
    "locations": [
        ("goods_locations", "location_id"),
        ("inventory_transactions", "from_location_id"),
        ("inventory_transactions", "to_location_id"),
    ],
    "goods": [("goods_locations", "goods_id"), ("inventory_transactions", "goods_id")],
}


def sequential_outcomes(root: str) -> dict:
    con = duck(root)
    rows = {t: {r[0] for r in con.execute(f"SELECT id FROM {t}").fetchall()} for t in MASTERS}
    owner = dict(con.execute("SELECT id, customer_id FROM goods").fetchall())
    static = {}
    for table, refs in REFERENCES.items():
        ids = set()
        for child, col in refs:
            if child == "goods":
                continue
            ids |= {r[0] for r in con.execute(f"SELECT {col} FROM {child} WHERE {col} IS NOT NULL").fetchall()}
        static[table] = ids
    requests = con.execute("SELECT request_id, table_name, row_id, mode FROM delete_requests ORDER BY request_id").fetchall()
    out = {}
    for rid, table, row_id, mode in requests:
        if table not in MASTERS or mode not in ("soft", "hard"):
            out[rid] = "invalid"
        elif row_id not in rows[table]:
            out[rid] = "not_found"
        elif mode == "soft":
            out[rid] = "soft_deleted"
        else:
            referenced = row_id in static[table]
            if table == "customers":
                referenced = referenced or any(owner.get(g) == row_id for g in rows["goods"])
            if referenced:
                out[rid] = "blocked"
            else:
                rows[table].discard(row_id)
                out[rid] = "deleted"
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_delete_requests_match_model(spark, scale):
    root = data_root(scale)
    got = {r["request_id"]: r["outcome"] for r in changes.apply_delete_requests(spark, root).collect()}
    assert got == sequential_outcomes(root)


def test_owner_becomes_deletable_after_its_items(spark):
    import datetime as dt
    from decimal import Decimal as D

    from conftest import write_warehouse

    t0 = dt.datetime(2024, 1, 1)
    # Made-up rows: customer 9 owns only item 9, which nothing references.
    root = write_warehouse(
        spark,
        {
            "customers": [(9, "Solo Owner Ltd.", None, None, "070 9999 9999", "9 Lane", t0, 1)],
            "goods": [(9, 9, "ONLY-9", None, D("0"), "PCS", D("1"), t0, t0, 1)],
            "delete_requests": [
                (1, "customers", 9, "hard", t0),
                (2, "goods", 9, "soft", t0),
                (3, "goods", 9, "hard", t0),
                (4, "goods", 9, "soft", t0),
                (5, "customers", 9, "hard", t0),
                (6, "customers", 9, "SOFT", t0),
            ],
        },
    )
    got = {r["request_id"]: r["outcome"] for r in changes.apply_delete_requests(spark, root).collect()}
    assert got == {1: "blocked", 2: "soft_deleted", 3: "deleted", 4: "not_found", 5: "deleted", 6: "invalid"}
    assert got == sequential_outcomes(root)


request = st.tuples(
    st.sampled_from(["customers", "goods", "employees", "locations", "widgets"]),
    st.integers(1, 6),
    st.sampled_from(["soft", "hard", "hard", "SOFT"]),
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(requests=st.lists(request, min_size=1, max_size=14))
def test_random_request_sequences_match_model(spark, requests):
    import datetime as dt
    from decimal import Decimal as D

    from conftest import write_warehouse
    from stockflow.operators.changes import delete_request_outcomes
    from stockflow.sources.tables import load_warehouse

    t0 = dt.datetime(2024, 1, 1)
    # Made-up rows: owners 1-4; items 1-5 (items 1 and 2 have stock, so stay
    # referenced); employee 1 moved stock; location 1 holds it.
    tables = {
        "customers": [(i, f"Owner {i}", None, None, "070 0000 0000", "1 Road", t0, 1) for i in range(1, 5)],
        "employees": [(i, "Emp", str(i), "Operator", t0, 1) for i in range(1, 4)],
        "locations": [(i, f"L{i}", None, t0, 1) for i in range(1, 4)],
        "goods": [
            (g, o, f"G{g}", None, D("0"), "PCS", D("1"), t0, t0, 1)
            for g, o in [(1, 1), (2, 2), (3, 2), (4, 3), (5, 3)]
        ],
        "goods_locations": [(1, 1, D("5")), (1, 2, D("1"))],
        "goods_receipts": [(1, 4, 2, 1, t0, None)],
        "inventory_transactions": [(1, "IN", 1, None, 1, 1, None, 1, D("5"), None, t0)],
        "delete_requests": [(i + 1, t, r, m, t0) for i, (t, r, m) in enumerate(requests)],
    }
    root = write_warehouse(spark, tables)
    wh = load_warehouse(spark, root)
    got = {r["request_id"]: r["outcome"] for r in delete_request_outcomes(wh, wh.delete_requests).collect()}
    assert got == sequential_outcomes(root)
