"""Ledger jobs: movement legs, rebuilt balances and totals, overdraft scans.

Each function takes a session and the folder holding the warehouse tables and
returns a lazy DataFrame.  The ``*_SQL`` constants state the same results in
plain SQL over the tables, for testing.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from stockflow.functions.prefix import id_chunks
from stockflow.operators import ledger as L
from stockflow.operators.validity import opening_balances, valid_movements
from stockflow.sources.tables import load_warehouse

# Business time of the stock-as-of report.
STOCK_AS_OF = _dt.datetime(2024, 7, 1, 0, 0, 0)

# --- Shared SQL building blocks (DuckDB dialect) ------------------------------

VALID_MOVEMENTS_SQL = """
WITH m AS (SELECT DISTINCT * FROM inventory_transactions)
SELECT m.* FROM m
WHERE m.type IN ('IN', 'MOVE', 'OUT')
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

OPENING_SQL = """
SELECT gl.location_id, gl.goods_id, gl.quantity FROM goods_locations gl
WHERE gl.quantity >= 0
  AND gl.location_id IN (SELECT id FROM locations)
  AND gl.goods_id IN (SELECT id FROM goods)
  AND (SELECT count(*) FROM goods_locations g2
       WHERE g2.location_id = gl.location_id AND g2.goods_id = gl.goods_id) = 1
"""

LEGS_SQL = f"""
WITH v AS ({VALID_MOVEMENTS_SQL})
SELECT id, 0 AS leg, goods_id, to_location_id AS location_id, quantity AS delta, transaction_datetime, type
FROM v WHERE type = 'IN'
UNION ALL
SELECT id, 0, goods_id, from_location_id, -quantity, transaction_datetime, type FROM v WHERE type = 'OUT'
UNION ALL
SELECT id, 0, goods_id, from_location_id, -quantity, transaction_datetime, type FROM v WHERE type = 'MOVE'
UNION ALL
SELECT id, 1, goods_id, to_location_id, quantity, transaction_datetime, type FROM v WHERE type = 'MOVE'
"""

MOVEMENT_LEGS_SQL = f"""
SELECT id, CAST(leg AS INTEGER) AS leg, goods_id, location_id, CAST(delta AS DECIMAL(18,3)) AS delta,
       transaction_datetime
FROM ({LEGS_SQL})
"""

STOCK_FROM_LEDGER_SQL = f"""
SELECT location_id, goods_id, CAST(sum(d) AS DECIMAL(18,3)) AS quantity FROM (
  SELECT location_id, goods_id, quantity AS d FROM ({OPENING_SQL})
  UNION ALL SELECT location_id, goods_id, delta FROM ({LEGS_SQL})
) GROUP BY location_id, goods_id
"""

STOCK_AS_OF_SQL = f"""
SELECT location_id, goods_id, CAST(sum(d) AS DECIMAL(18,3)) AS quantity FROM (
  SELECT location_id, goods_id, quantity AS d FROM ({OPENING_SQL})
  UNION ALL SELECT location_id, goods_id, delta FROM ({LEGS_SQL})
  WHERE transaction_datetime <= TIMESTAMP '2024-07-01 00:00:00'
) GROUP BY location_id, goods_id
"""

TOTALS_FROM_LEDGER_SQL = f"""
WITH o AS (SELECT goods_id, sum(quantity) AS t FROM ({OPENING_SQL}) GROUP BY goods_id),
     f AS (SELECT goods_id,
                  sum(CASE WHEN type = 'IN' THEN quantity ELSE 0 END) AS i,
                  sum(CASE WHEN type = 'OUT' THEN quantity ELSE 0 END) AS o
           FROM ({VALID_MOVEMENTS_SQL}) GROUP BY goods_id)
SELECT g.id AS goods_id,
       CAST(g.total_quantity AS DECIMAL(18,3)) AS stored_total,
       CAST(coalesce(o.t, 0) AS DECIMAL(18,3)) AS opening_total,
       CAST(coalesce(o.t, 0) + coalesce(f.i, 0) - coalesce(f.o, 0) AS DECIMAL(18,3)) AS rebuilt_total
FROM goods g LEFT JOIN o ON o.goods_id = g.id LEFT JOIN f ON f.goods_id = g.id
"""

RUNNING_BALANCE_SQL = f"""
WITH o AS (SELECT location_id, goods_id, sum(quantity) AS q FROM ({OPENING_SQL}) GROUP BY 1, 2)
SELECT l.id, CAST(l.leg AS INTEGER) AS leg, l.location_id, l.goods_id, CAST(l.delta AS DECIMAL(18,3)) AS delta,
       CAST(coalesce(o.q, 0) + sum(l.delta) OVER (PARTITION BY l.location_id, l.goods_id ORDER BY l.id, l.leg
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(18,3)) AS balance_after
FROM ({LEGS_SQL}) l LEFT JOIN o ON o.location_id = l.location_id AND o.goods_id = l.goods_id
"""

FIRST_OVERDRAFT_SQL = f"""
WITH rb AS ({RUNNING_BALANCE_SQL}),
v AS ({VALID_MOVEMENTS_SQL}),
rt AS (
  SELECT v.id, v.goods_id,
         g.total_quantity + sum(CASE WHEN v.type = 'IN' THEN v.quantity WHEN v.type = 'OUT' THEN -v.quantity ELSE 0 END)
           OVER (PARTITION BY v.goods_id ORDER BY v.id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS total_after
  FROM v JOIN goods g ON g.id = v.goods_id
),
flags AS (
  SELECT goods_id, id, 0 AS r FROM rb WHERE balance_after < 0
  UNION ALL SELECT goods_id, id, 1 FROM rt WHERE total_after < 0
),
firsts AS (SELECT goods_id, min(id) AS id FROM flags GROUP BY goods_id)
SELECT f.goods_id, f.id,
       CASE WHEN min(fl.r) = 0 THEN 'insufficient_stock' ELSE 'insufficient_total' END AS reason
FROM firsts f JOIN flags fl ON fl.goods_id = f.goods_id AND fl.id = f.id
GROUP BY f.goods_id, f.id
"""

DAILY_BIN_BALANCES_SQL = f"""
WITH o AS (SELECT location_id, goods_id, sum(quantity) AS q FROM ({OPENING_SQL}) GROUP BY 1, 2),
d AS (
  SELECT location_id, goods_id, CAST(transaction_datetime AS DATE) AS day, sum(delta) AS s
  FROM ({LEGS_SQL}) GROUP BY 1, 2, 3
)
SELECT d.location_id, d.goods_id, d.day,
       CAST(coalesce(o.q, 0) + sum(d.s) OVER (PARTITION BY d.location_id, d.goods_id ORDER BY d.day
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(18,3)) AS quantity
FROM d LEFT JOIN o ON o.location_id = d.location_id AND o.goods_id = d.goods_id
"""


def _wh(spark: SparkSession, root: str):
    return load_warehouse(spark, root)


def movement_legs(spark: SparkSession, root: str) -> DataFrame:
    """Signed bin changes of every distinct, statically valid movement."""
    wh = _wh(spark, root)
    return L.movement_legs(valid_movements(wh)).drop("type")


def stock_from_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Every bin balance rebuilt from valid opening stock plus valid movements."""
    wh = _wh(spark, root)
    return L.stock_from_ledger(opening_balances(wh), L.movement_legs(valid_movements(wh)))


def stock_as_of(spark: SparkSession, root: str, as_of: _dt.datetime = STOCK_AS_OF) -> DataFrame:
    """Bin balances as they stood at a business time (late rows by their own time)."""
    wh = _wh(spark, root)
    return L.stock_from_ledger(opening_balances(wh), L.movement_legs(valid_movements(wh)), as_of=as_of)


def totals_from_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Item totals rebuilt as opening stock plus IN minus OUT."""
    wh = _wh(spark, root)
    return L.totals_from_ledger(wh.goods, opening_balances(wh), valid_movements(wh))


def running_balance(spark: SparkSession, root: str) -> DataFrame:
    """Balance of each bin after every leg, in ledger order."""
    wh = _wh(spark, root)
    chunk = id_chunks(wh.inventory_transactions, hot_key="goods_id")
    return L.running_balance(opening_balances(wh), L.movement_legs(valid_movements(wh)), chunk)


def first_overdraft(spark: SparkSession, root: str) -> DataFrame:
    """Per item, the first movement that would overdraw a bin or the total."""
    wh = _wh(spark, root)
    chunk = id_chunks(wh.inventory_transactions, hot_key="goods_id")
    return L.first_overdraft(wh.goods, opening_balances(wh), valid_movements(wh), chunk)



def daily_bin_balances(spark: SparkSession, root: str) -> DataFrame:
    """Each bin's closing balance at the end of every business day it moved."""
    wh = _wh(spark, root)
    return L.daily_bin_balances(opening_balances(wh), L.movement_legs(valid_movements(wh)))
