"""Correct or remove ledger movements, keeping bins and item totals in line.

A correction replaces a movement's effect on its bins and on the item's total
by that of the corrected movement, as one net change.  If the change would
lower a bin or the total below zero, it is refused whole.  Whether a correction
stands depends on those before it, so each item's corrections are taken one by
one in movement order: one shuffle by item, a sort, and a pass whose memory is
one item's bins.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions.columns import scaled, unscaled
from stockflow.functions.lookup import split_by_ids

# The pass runs on workers, which needn't have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PASS_SCHEMA = "kind int, goods_id long, id long, location_id long, amount long, applied boolean"
# Rows of the pass, in the order in which an item's rows arrive.
BIN, TOTAL, CORRECTION = range(3)


def _correct(batches):
    """Fold (item, kind, id) rows; emit each correction's fate and each item's closing bins and total."""
    import pyarrow as pa

    types = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.bool_()]
    names = ["kind", "goods_id", "id", "location_id", "amount", "applied"]
    item, bins, total, out = None, {}, None, []

    def close():
        out.extend((BIN, item, None, place, amount, None) for place, amount in bins.items())
        if total is not None:
            out.append((TOTAL, item, None, None, total, None))

    def flush():
        columns = zip(*out, strict=True) if out else [[]] * len(names)
        batch = pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)
        out.clear()
        return batch

    for batch in batches:
        rows = (batch[c].to_pylist() for c in ("goods_id", "kind", "id", "source", "target", "amount"))
        for goods, kind, id_, source, target, amount in zip(*rows, strict=True):
            if goods != item:
                close()
                item, bins, total = goods, {}, None
            if kind == BIN:
                bins[source] = bins.get(source, 0) + amount
                continue
            if kind == TOTAL:
                total = amount
                continue
            changes = {}
            for place, change in ((source, -amount), (target, amount)):
                if place is not None:
                    changes[place] = changes.get(place, 0) + change
            on_total = (amount if target is not None else 0) - (amount if source is not None else 0)
            lowered = any(change < 0 and bins.get(place, 0) + change < 0 for place, change in changes.items())
            applied = not lowered and not (on_total < 0 and (total or 0) + on_total < 0)
            if applied:
                for place, change in changes.items():
                    bins[place] = bins.get(place, 0) + change
                total = (total or 0) + on_total
            out.append((CORRECTION, goods, id_, None, amount, applied))
        yield flush()
    close()
    yield flush()


def correct_movements(balances: DataFrame, totals: DataFrame, ledger: DataFrame, corrections: DataFrame) -> DataFrame:
    """Decide ``corrections`` (id, quantity) of accepted movements in ascending id.

    A null quantity removes the movement.  ``balances`` (location_id, goods_id,
    quantity) and ``totals`` (id, total_quantity) stand as the ``ledger`` left
    them.  Ids that aren't in the ledger are ignored, and of several
    corrections of one movement the one with the least quantity counts, a
    removal first.  A missing total counts as 0.

    Returns the rows of the pass; see :func:`corrected_balances`,
    :func:`corrected_totals`, :func:`correction_outcomes`.
    """
    source, target = (F.when(F.col("type") != t, F.col(c)) for t, c in (("IN", "from_location_id"), ("OUT", "to_location_id")))
    new = corrections.groupBy("id").agg(F.min(F.struct("quantity")).alias("new"))
    change = (scaled(F.coalesce("new.quantity", F.lit(0))) - scaled("quantity")).alias("amount")
    none = F.lit(None).cast("long")
    changes = split_by_ids(ledger, new)[0].join(new, "id").select("goods_id", F.lit(CORRECTION).alias("kind"), "id", source.alias("source"), target.alias("target"), change)
    rows = (
        balances.select("goods_id", F.lit(BIN).alias("kind"), none.alias("id"), F.col("location_id").alias("source"), none.alias("target"), scaled("quantity").alias("amount"))
        .unionByName(totals.select(F.col("id").alias("goods_id"), F.lit(TOTAL).alias("kind"), none.alias("id"), none.alias("source"), none.alias("target"), scaled("total_quantity").alias("amount")))
        .unionByName(changes)
    )
    parts = int(ledger.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(parts, "goods_id").sortWithinPartitions("goods_id", "kind", "id").mapInArrow(_correct, PASS_SCHEMA)


def corrected_balances(passed: DataFrame) -> DataFrame:
    return passed.where(F.col("kind") == BIN).select("location_id", "goods_id", unscaled("amount").alias("quantity"))


def corrected_totals(passed: DataFrame) -> DataFrame:
    return passed.where(F.col("kind") == TOTAL).select(F.col("goods_id").alias("id"), unscaled("amount").alias("total_quantity"))


def correction_outcomes(passed: DataFrame) -> DataFrame:
    """``id, goods_id, change`` of the movement's quantity, and whether it was ``applied``."""
    return passed.where(F.col("kind") == CORRECTION).select("id", "goods_id", unscaled("amount").alias("change"), "applied")


def corrected_ledger(ledger: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The ledger with applied corrections: new quantities, and removed movements gone.

    Movements without a correction are passed on without a shuffle.
    """
    applied = outcomes.where("applied").select("id", "change")
    quantity = (F.col("quantity") + F.coalesce("change", F.lit(0))).cast(ledger.schema["quantity"].dataType)
    some, others = split_by_ids(ledger, applied)
    corrected = some.join(applied, "id", "left").withColumn("quantity", quantity).select(ledger.columns)
    return corrected.unionByName(others).where("quantity != 0")
