"""A plain sequential model of posting, used as the yardstick in tests.

It reads the raw tables with DuckDB and applies movements one at a time, in
ascending id, exactly as the posting rules describe.
"""

from __future__ import annotations

from decimal import Decimal

from conftest import duck

VALID_SQL_FILTER = """
  m.type IN ('IN', 'MOVE', 'OUT')
  AND m.quantity > 0
  AND m.goods_id IN (SELECT id FROM goods)
  AND m.employee_id IN (SELECT id FROM employees)
  AND (m.type <> 'IN' OR (m.goods_receipt_id IS NOT NULL AND m.to_location_id IS NOT NULL))
  AND (m.type <> 'OUT' OR (m.packing_list_id IS NOT NULL AND m.from_location_id IS NOT NULL))
  AND (m.type <> 'MOVE' OR (m.from_location_id IS NOT NULL AND m.to_location_id IS NOT NULL))
  AND (m.goods_receipt_id IS NULL OR m.goods_receipt_id IN (SELECT id FROM goods_receipts))
  AND (m.packing_list_id IS NULL OR m.packing_list_id IN (SELECT id FROM packing_lists))
  AND (m.from_location_id IS NULL OR m.from_location_id IN (SELECT id FROM locations))
  AND (m.to_location_id IS NULL OR m.to_location_id IN (SELECT id FROM locations))
"""


def sequential_posting(root: str, types=None):
    """Return (decisions, balances, totals) from a one-at-a-time fold."""
    con = duck(root)
    type_filter = ""
    if types:
        type_filter = " WHERE type IN (" + ", ".join(f"'{t}'" for t in types) + ")"
    con.execute(f"CREATE TEMP VIEW feed AS SELECT DISTINCT * FROM inventory_transactions{type_filter}")
    rows = con.execute(
        f"""SELECT m.id, m.goods_id, m.type, m.from_location_id, m.to_location_id, m.quantity,
                   ({VALID_SQL_FILTER}) AS ok
            FROM feed m ORDER BY m.id"""
    ).fetchall()
    opening = con.execute(
        """SELECT location_id, goods_id, quantity FROM goods_locations gl
           WHERE quantity >= 0 AND location_id IN (SELECT id FROM locations)
             AND goods_id IN (SELECT id FROM goods)
             AND (SELECT count(*) FROM goods_locations g2
                  WHERE g2.location_id = gl.location_id AND g2.goods_id = gl.goods_id) = 1"""
    ).fetchall()
    bins: dict = {}
    for loc, g, q in opening:
        bins[(loc, g)] = bins.get((loc, g), Decimal(0)) + q
    totals = {gid: t for gid, t in con.execute("SELECT id, total_quantity FROM goods").fetchall()}
    decisions = []
    for mid, g, t, frm, to, q, ok in rows:
        if not ok:
            decisions.append((mid, g, t, "rejected", "invalid"))
            continue
        if t == "IN":
            bins[(to, g)] = bins.get((to, g), Decimal(0)) + q
            totals[g] += q
            decisions.append((mid, g, t, "accepted", None))
            continue
        have = bins.get((frm, g), Decimal(0))
        if have < q:
            decisions.append((mid, g, t, "rejected", "insufficient_stock"))
            continue
        if t == "MOVE":
            bins[(frm, g)] = have - q
            bins[(to, g)] = bins.get((to, g), Decimal(0)) + q
            decisions.append((mid, g, t, "accepted", None))
            continue
        if totals[g] < q:
            decisions.append((mid, g, t, "rejected", "insufficient_total"))
            continue
        bins[(frm, g)] = have - q
        totals[g] -= q
        decisions.append((mid, g, t, "accepted", None))
    return decisions, bins, totals
