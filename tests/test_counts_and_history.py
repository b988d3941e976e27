"""Stock counts among movements, and versions of customers, against one-at-a-time models."""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal as D

import pytest

from conftest import data_root, duck
from posting_model import VALID_SQL_FILTER
from stockflow.plans import edits, posting

STEPS_SQL = f"""
SELECT m.id, 0 AS kind, goods_id, type, from_location_id, to_location_id, quantity, ({VALID_SQL_FILTER}) AS ok
FROM (SELECT DISTINCT * FROM inventory_transactions) m
UNION ALL
SELECT id, 1, goods_id, NULL, location_id, NULL, quantity, coalesce(quantity >= 0 AND location_id IN (SELECT id FROM locations)
  AND goods_id IN (SELECT id FROM goods) AND employee_id IN (SELECT id FROM employees), false)
FROM stock_counts ORDER BY 1, 2
"""
OPENING_SQL = """
SELECT location_id, goods_id, quantity FROM goods_locations gl
WHERE quantity >= 0 AND location_id IN (SELECT id FROM locations) AND goods_id IN (SELECT id FROM goods)
  AND (SELECT count(*) FROM goods_locations g2 WHERE g2.location_id = gl.location_id AND g2.goods_id = gl.goods_id) = 1
"""


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01", "odd"])
def test_counts_are_taken_among_the_movements(spark, tmp_path, name):
    root, out = data_root(name), str(tmp_path / "out")
    con = duck(root)
    con.execute(f"CREATE VIEW stock_counts AS FROM read_parquet('{root}/stock_counts.parquet')")
    bins = defaultdict(dict)
    for place, goods, quantity in con.execute(OPENING_SQL).fetchall():
        bins[goods][place] = quantity
    totals = dict(con.execute("SELECT id, total_quantity FROM goods").fetchall())
    counted, accepted = [], set()
    for id_, kind, goods, type_, source, target, quantity, ok in con.execute(STEPS_SQL).fetchall():
        have = bins[goods].get(source, D(0)) if ok else None
        if kind:
            counted.append((id_, source, goods, quantity, have, None if have is None else quantity - have))
            if ok:
                bins[goods][source] = quantity
                totals[goods] = sum(bins[goods].values())
        elif ok and (type_ == "IN" or have >= quantity) and (type_ != "OUT" or totals[goods] >= quantity):
            accepted.add(id_)
            if type_ != "IN":
                bins[goods][source] = have - quantity
            if type_ != "OUT":
                bins[goods][target] = bins[goods].get(target, D(0)) + quantity
            totals[goods] += {"IN": quantity, "OUT": -quantity, "MOVE": 0}[type_]
    got = posting.post_stock_counts(spark, root, out).collect()
    assert sorted(map(tuple, got)) == sorted(counted) and any(r["difference"] for r in got)

    def written(table: str) -> list:
        return spark.read.parquet(f"{out}/{table}").collect()

    assert {r["id"] for r in written("ledger")} == accepted
    assert {r["id"]: r["total_quantity"] for r in written("totals")} == totals
    assert {(r["goods_id"], r["location_id"]): r["quantity"] for r in written("balances")} == {(g, p): q for g, b in bins.items() for p, q in b.items()}
    assert {r["id"] for r in written("invalid_counts")} == {c[0] for c in counted if c[4] is None}
    assert all(r["rules"] for r in written("invalid_counts"))


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01", "odd"])
def test_customer_versions_match_a_replay(spark, name):
    root = data_root(name)
    con = duck(root)
    fields = "contact_first_name, contact_last_name, contact_phone_number, address, active_flag"
    names, state, versions = defaultdict(list), {}, defaultdict(list)
    for id_, company, *values in con.execute(f"SELECT id, name, {fields} FROM customers").fetchall():
        names[company].append(id_)
        state[id_] = values
        versions[id_].append((company, *values, None))
    top = max(state)
    new = con.execute("SELECT name FROM customer_updates WHERE name IS NOT NULL GROUP BY name ORDER BY min(change_id)").fetchall()
    for (company,) in new:
        if company not in names:
            top += 1
            names[company].append(top)
    company_of = {i: company for company, ids in names.items() for i in ids}
    changes = [
        (at, 0, change, company, values)
        for at, change, company, *values in con.execute(f"SELECT changed_at, change_id, name, {fields} FROM customer_updates WHERE name IS NOT NULL").fetchall()
    ]
    asked = "SELECT requested_at, request_id, row_id FROM delete_requests WHERE table_name = 'customers' AND mode = 'soft'"
    changes += [(at, 1, request, row, None) for at, request, row in con.execute(asked).fetchall()]
    changes.sort(key=lambda c: c[:3])
    for k, (at, kind, _, who, values) in enumerate(changes):
        for id_ in [who] if kind else names[who]:
            if not kind:
                state[id_] = list(values)
            elif id_ in state and state[id_][-1] == 1:
                state[id_][-1] = 0
        if k + 1 < len(changes) and changes[k + 1][0] == at:
            continue
        moment = [c for c in changes[max(0, k - 50) : k + 1] if c[0] == at]
        for id_ in {i for c in moment for i in ([c[3]] if c[1] else names[c[3]]) if i in state}:
            version = (company_of[id_], *state[id_])
            if not versions[id_] or versions[id_][-1][:-1] != version:
                versions[id_].append((*version, at))
    want = [
        (id_, n, *version, after[-1] if after else None)
        for id_, rows in versions.items()
        for n, (version, after) in enumerate(zip(rows, [*rows[1:], None], strict=True), 1)
    ]
    got = edits.customer_history(spark, root).collect()
    assert sorted(map(tuple, got), key=lambda r: r[:2]) == sorted(want, key=lambda r: r[:2])
