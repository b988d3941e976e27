"""Balances rebuilt from opening stock and the movement ledger.

A movement becomes one or two *legs*, each a signed change to one bin
balance: IN credits its to-bin, OUT debits its from-bin, and MOVE debits the
from-bin (leg 0) and credits the to-bin (leg 1).  Every rebuild here is a
union of opening rows and legs followed by a grouped sum, so Spark aggregates
partially on the map side before the shuffle.  None of these apply overdraft
rules; see :mod:`stockflow.operators.posting` for that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.functions.columns import to_qty, wall_time
from stockflow.functions.prefix import id_chunks, running_sum
from stockflow.model import QTY


def movement_legs(valid: DataFrame) -> DataFrame:
    """Signed balance changes of valid movements, one row per touched bin.

    Columns: id, leg, goods_id, location_id, delta, transaction_datetime,
    type.  A from-location on an IN is ignored; a MOVE with equal ends still
    gives a debit and a credit.
    """
    t = F.col("type")
    q = F.col("quantity")
    debit = F.struct(F.lit(0).alias("leg"), F.col("from_location_id").alias("location_id"), (-q).cast(QTY).alias("delta"))
    credit_first = F.struct(F.lit(0).alias("leg"), F.col("to_location_id").alias("location_id"), q.cast(QTY).alias("delta"))
    credit_second = F.struct(F.lit(1).alias("leg"), F.col("to_location_id").alias("location_id"), q.cast(QTY).alias("delta"))
    legs = (
        F.when(t == "IN", F.array(credit_first))
        .when(t == "OUT", F.array(debit))
        .when(t == "MOVE", F.array(debit, credit_second))
    )
    return valid.select(
        "id", "goods_id", "transaction_datetime", "type", F.inline(legs)
    ).select("id", "leg", "goods_id", "location_id", "delta", "transaction_datetime", "type")


def stock_from_ledger(opening: DataFrame, legs: DataFrame, as_of=None) -> DataFrame:
    """Every bin balance: opening (absent 0) plus the sum of its legs.

    One row per (location_id, goods_id) with an opening row or at least one
    leg; zero and negative results are kept.  With ``as_of`` only legs whose
    business time is at or before it count, whatever their recording order.
    """
    if as_of is not None:
        legs = legs.filter(F.col("transaction_datetime") <= wall_time(as_of))
    rows = opening.select("location_id", "goods_id", F.col("quantity").alias("delta")).unionByName(
        legs.select("location_id", "goods_id", "delta")
    )
    return rows.groupBy("location_id", "goods_id").agg(to_qty(F.sum("delta")).alias("quantity"))


def item_flows(valid: DataFrame) -> DataFrame:
    """Per item, the IN and OUT quantities of the given movements."""
    q = F.col("quantity")
    return valid.groupBy("goods_id").agg(
        F.sum(F.when(F.col("type") == "IN", q).otherwise(F.lit(0))).alias("in_qty"),
        F.sum(F.when(F.col("type") == "OUT", q).otherwise(F.lit(0))).alias("out_qty"),
    )


def totals_from_ledger(goods: DataFrame, opening: DataFrame, valid: DataFrame) -> DataFrame:
    """Item totals rebuilt as opening stock plus IN minus OUT.

    One row per goods row: stored_total, opening_total (0 without opening
    rows) and rebuilt_total.  MOVEs do not change a total.
    """
    open_tot = opening.groupBy("goods_id").agg(F.sum("quantity").alias("opening_total"))
    flows = item_flows(valid)
    g = goods.select(F.col("id").alias("goods_id"), F.col("total_quantity").alias("stored_total"))
    out = g.join(open_tot, "goods_id", "left").join(flows, "goods_id", "left")
    opening_total = F.coalesce(F.col("opening_total"), F.lit(0))
    rebuilt = opening_total + F.coalesce(F.col("in_qty"), F.lit(0)) - F.coalesce(F.col("out_qty"), F.lit(0))
    return out.select(
        "goods_id",
        to_qty(F.col("stored_total")).alias("stored_total"),
        to_qty(opening_total).alias("opening_total"),
        to_qty(rebuilt).alias("rebuilt_total"),
    )


def running_balance(opening: DataFrame, legs: DataFrame, chunk: Column | None = None) -> DataFrame:
    """The balance of a bin after each leg, in ledger order.

    Legs of a bin are ordered by movement id, and a self-move's debit (leg 0)
    precedes its credit (leg 1).  The running sum is split into id-range
    chunks (see :mod:`stockflow.functions.prefix`), so a very busy bin is
    summed by many tasks; the opening balance is added per bin.  Pass
    ``chunk`` (from :func:`id_chunks` over the raw feed) to avoid computing
    the legs once just to find their id range.
    """
    open_bal = opening.groupBy("location_id", "goods_id").agg(F.sum("quantity").alias("_open"))
    chunk = id_chunks(legs) if chunk is None else chunk
    summed = running_sum(legs, ["location_id", "goods_id"], ["id", "leg"], "delta", "_run", chunk)
    return (
        summed.join(open_bal, ["location_id", "goods_id"], "left")
        .withColumn("balance_after", to_qty(F.coalesce(F.col("_open"), F.lit(0)) + F.col("_run")))
        .select("id", "leg", "location_id", "goods_id", "delta", "balance_after")
    )


def running_total(goods: DataFrame, valid: DataFrame, chunk: Column | None = None) -> DataFrame:
    """The item total after each movement, in id order, with no overdraft check.

    Starts at the stored total and changes by +IN and -OUT; split into
    id-range chunks like :func:`running_balance`.
    """
    q = F.col("quantity")
    change = F.when(F.col("type") == "IN", q).when(F.col("type") == "OUT", -q).otherwise(F.lit(0))
    totals = goods.select(F.col("id").alias("goods_id"), F.col("total_quantity").alias("_stored"))
    moves = valid.select("id", "goods_id", "type", change.alias("change"))
    chunk = id_chunks(moves) if chunk is None else chunk
    summed = running_sum(moves, ["goods_id"], ["id"], "change", "_run", chunk)
    return (
        summed.join(totals, "goods_id", "left")
        .withColumn("total_after", to_qty(F.coalesce(F.col("_stored"), F.lit(0)) + F.col("_run")))
        .select("id", "goods_id", "type", "total_after")
    )


def first_overdraft(goods: DataFrame, opening: DataFrame, valid: DataFrame, chunk: Column | None = None) -> DataFrame:
    """Per item, the first movement that would overdraw if every valid one applied.

    A movement overdraws when one of its legs leaves its bin below zero or it
    leaves the item total below zero.  The reason is insufficient_stock when
    a bin goes negative there, else insufficient_total.
    """
    legs = movement_legs(valid)
    bins = (
        running_balance(opening, legs, chunk)
        .filter(F.col("balance_after") < 0)
        .select("goods_id", "id", F.lit(0).alias("_rank"))
    )
    totals = (
        running_total(goods, valid, chunk)
        .filter(F.col("total_after") < 0)
        .select("goods_id", "id", F.lit(1).alias("_rank"))
    )
    first = bins.unionByName(totals).groupBy("goods_id").agg(F.min(F.struct("id", "_rank")).alias("_f"))
    return first.select(
        "goods_id",
        F.col("_f.id").alias("id"),
        F.when(F.col("_f._rank") == 0, F.lit("insufficient_stock")).otherwise(F.lit("insufficient_total")).alias("reason"),
    )


def daily_bin_balances(opening: DataFrame, legs: DataFrame, days_per_chunk: int = 31) -> DataFrame:
    """Closing balance of each bin at the end of every business day it moved.

    Legs are summed per bin and business day, then accumulated over days in
    day order; a late-recorded movement counts on its own business day.  The
    running sum over days is split into runs of ``days_per_chunk`` days, so a
    bin that moves every day is spread over several tasks.
    """
    per_day = legs.groupBy("location_id", "goods_id", F.to_date("transaction_datetime").alias("day")).agg(
        F.sum("delta").alias("_d")
    )
    chunk = F.floor(F.datediff(F.col("day"), F.lit("1970-01-01").cast("date")) / F.lit(days_per_chunk)).cast("int")
    summed = running_sum(per_day, ["location_id", "goods_id"], ["day"], "_d", "_run", chunk)
    open_bal = opening.groupBy("location_id", "goods_id").agg(F.sum("quantity").alias("_open"))
    return summed.join(open_bal, ["location_id", "goods_id"], "left").select(
        "location_id",
        "goods_id",
        "day",
        to_qty(F.coalesce(F.col("_open"), F.lit(0)) + F.col("_run")).alias("quantity"),
    )


def ledger_reconciliation(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Bins whose stored balance differs from the rebuilt one.

    A full outer join on the bin key, with an absent side meaning 0.
    difference = stored minus rebuilt.
    """
    s = stored.groupBy("location_id", "goods_id").agg(F.sum("quantity").alias("_s"))
    r = rebuilt.groupBy("location_id", "goods_id").agg(F.sum("quantity").alias("_r"))
    j = s.join(r, ["location_id", "goods_id"], "full")
    sq = F.coalesce(F.col("_s"), F.lit(0))
    rq = F.coalesce(F.col("_r"), F.lit(0))
    return j.filter(sq != rq).select(
        "location_id",
        "goods_id",
        to_qty(sq).alias("stored_quantity"),
        to_qty(rq).alias("rebuilt_quantity"),
        to_qty(sq - rq).alias("difference"),
    )


def monthly_statement(goods: DataFrame, opening: DataFrame, ledger: DataFrame, first: str, last: str) -> DataFrame:
    """Opening stock, receipts, shipments and closing stock of each item in each month.

    ``first`` and ``last`` are days of the period's first and last month.
    Movements count in the month of their business time; those before the
    period are part of the first opening.  One row per item and month unless
    all four quantities are 0.  The grid of items and months is 36 rows an
    item for three years, and everything is summed in one shuffle by item.
    """
    first, last = (F.trunc(F.lit(day).cast("date"), "month") for day in (first, last))
    before = F.add_months(first, -1)
    zero = F.lit(0).cast(QTY)
    grid = goods.select(
        F.col("id").alias("goods_id"), "customer_id", F.explode(F.sequence(before, last, F.expr("interval 1 month"))).alias("month")
    )
    month = F.greatest(F.trunc("transaction_datetime", "month"), before)
    received, shipped = (F.when(F.col("type") == t, F.col("quantity")).otherwise(zero) for t in ("IN", "OUT"))
    flows = ledger.where("type IN ('IN', 'OUT')").select("goods_id", month.alias("month"), received.alias("received"), shipped.alias("shipped"))
    flows = flows.unionByName(opening.select("goods_id", before.alias("month"), F.col("quantity").alias("received"), zero.alias("shipped")))
    flows = flows.groupBy("goods_id", "month").agg(F.sum("received").alias("received"), F.sum("shipped").alias("shipped"))
    flows = grid.join(flows, ["goods_id", "month"], "left").fillna(0, ["received", "shipped"])
    upto = Window.partitionBy("goods_id").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    closing = F.sum(F.col("received") - F.col("shipped")).over(upto)
    return (
        flows.withColumn("closing", closing)
        .where((F.col("month") >= first) & ((F.col("received") != 0) | (F.col("shipped") != 0) | (F.col("closing") != 0)))
        .select(
            "goods_id",
            "month",
            "customer_id",
            to_qty(F.col("closing") - F.col("received") + F.col("shipped")).alias("opening"),
            *(to_qty(F.col(c)).alias(c) for c in ("received", "shipped", "closing")),
        )
    )
