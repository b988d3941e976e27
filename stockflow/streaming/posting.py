"""Posting one micro-batch of movements onto the stock that the last one left.

Each micro-batch is decided by the batch posting, which spreads a very busy
item over id ranges, and writes the stock it leaves: every bin balance, and
each item's total and last decided id.  A replayed micro-batch starts from the
same stock and comes to the same decisions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.operators import posting as P
from stockflow.operators.validity import check_movements, dedupe_movements, opening_balances
from stockflow.sources.parts import finished_parts, last_part, write_part
from stockflow.sources.tables import Warehouse

DECISIONS = "id bigint, goods_id bigint, type string, status string, reason string"
BALANCES = "location_id bigint, goods_id bigint, quantity decimal(18,3)"
ITEMS = "goods_id bigint, total_quantity decimal(18,3), last_id bigint"
BEFORE_ALL = -1


def write_start(wh: Warehouse, out: str) -> None:
    """Write the stock before the first micro-batch, unless a run has done so."""
    total = F.coalesce("total_quantity", F.lit(0)).cast("decimal(18,3)").alias("total_quantity")
    write_part(opening_balances(wh), f"{out}/balances", BEFORE_ALL)
    write_part(wh.goods.select(F.col("id").alias("goods_id"), total, F.lit(None).cast("long").alias("last_id")), f"{out}/items", BEFORE_ALL)


def post_batch(wh: Warehouse, rows: DataFrame, batch_id: int, out: str, reject_out_of_order: bool) -> None:
    """Decide new movements in id order per item; write decisions, balances and items as parts.

    With ``reject_out_of_order`` a movement whose id is below the last one that
    an earlier micro-batch decided for its item is refused.
    """
    spark = rows.sparkSession
    balances = last_part(spark, f"{out}/balances", BALANCES, batch_id)
    items = last_part(spark, f"{out}/items", ITEMS, batch_id)

    checked, late = check_movements(wh, rows), F.lit(False)
    # Nothing is late in the first micro-batch, nor where any order is taken.
    if reject_out_of_order and any(BEFORE_ALL < part < batch_id for part in finished_parts(spark, f"{out}/items")):
        checked = checked.join(items.where("last_id IS NOT NULL").select("goods_id", "last_id"), "goods_id", "left")
        late = F.coalesce(F.col("id") < F.col("last_id"), F.lit(False))
    checked = checked.select("id", "goods_id", "type", "from_location_id", "to_location_id", "quantity", "valid", late.alias("late"))
    write_part(checked, f"{out}/checked", batch_id)
    checked = last_part(spark, f"{out}/checked", checked.schema, batch_id + 1)

    valid = checked.where("valid AND NOT late")
    moved = valid.select("goods_id").distinct()
    size = checked.count()
    passed = P.posting_pass(
        balances.join(moved, "goods_id", "left_semi"), items.join(moved, "goods_id", "left_semi"), valid, P.busy_items(valid, size), size=size
    )
    write_part(passed, f"{out}/pass", batch_id)
    passed = last_part(spark, f"{out}/pass", P.PASS_SCHEMA, batch_id + 1)

    columns = ["id", "goods_id", "type", "status", "reason"]
    reason = F.when(F.col("late"), "out_of_order").otherwise("invalid").alias("reason")
    refused = checked.where("late OR NOT valid").select("id", "goods_id", "type", F.lit("rejected").alias("status"), reason)
    write_part(P.pass_decisions(passed).select(columns).unionByName(dedupe_movements(refused)), f"{out}/decisions", batch_id)

    idle = balances.join(moved, "goods_id", "left_anti").select("location_id", "goods_id", "quantity")
    write_part(idle.unionByName(P.pass_balances(passed)), f"{out}/balances", batch_id)
    decided = checked.where("NOT late").groupBy("goods_id").agg(F.max("id").alias("newest"))
    totals = P.pass_totals(passed).toDF("goods_id", "new_total")
    after = items.join(decided, "goods_id", "left").join(totals, "goods_id", "left")
    total = F.coalesce("new_total", "total_quantity").alias("total_quantity")
    write_part(after.select("goods_id", total, F.greatest("last_id", "newest").alias("last_id")), f"{out}/items", batch_id)
