"""Match what leaves an item's stock with the deliveries it came from.

Stock leaves in the order it came.  Added up in that order, deliveries cut an
item's quantity into consecutive spans, and so do shipments.  All ends of
both, sorted, cut it into the parts that one shipment takes from one delivery:
a part belongs to the next delivery end and to the next shipment end.  One
sorted pass finds both, without pairing shipments with deliveries.

An item with a large share of the feed is cut into pieces of its quantity, and
each piece goes through the pass on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.functions.columns import scaled, to_qty, unscaled
from stockflow.functions.prefix import chunk_count, id_chunks, running_sum


def match_flows(opening: DataFrame, ledger: DataFrame, pieces: int | None = None) -> DataFrame:
    """Parts of each item's stock, first in first out.

    ``opening`` (goods_id, quantity) came before every delivery; ``ledger``
    holds accepted movements, of which IN and OUT count.  Returns ``goods_id,
    delivery, shipment, quantity``: the structs hold a movement's id and its
    document, ``delivery.id`` is null for opening stock, and ``shipment`` is
    null for what is left.  Shipments beyond all stock have a null
    ``delivery``.  An item whose rows would fill more than one of ``pieces``
    (default: a few per shuffle partition) is cut into that many.
    """
    pieces = pieces or chunk_count(ledger)
    flows = ledger.where("type IN ('IN', 'OUT') AND quantity > 0")
    document = F.when(F.col("type") == "IN", F.col("goods_receipt_id")).otherwise(F.col("packing_list_id"))
    first = opening.groupBy("goods_id").agg(F.sum("quantity").alias("quantity")).where("quantity > 0")
    # Thousandths as plain integers, which add up and sort faster than decimals.
    rows = flows.select("goods_id", "type", scaled("quantity").alias("quantity"), "id", document.alias("document")).unionByName(
        first.select("goods_id", F.lit("IN").alias("type"), scaled("quantity").alias("quantity"), *(F.lit(None).cast("long").alias(c) for c in ("id", "document")))
    )
    # Opening stock has no id; it comes first, before all chunks of a busy item's ids.
    chunk = F.coalesce(id_chunks(flows, hot_key="goods_id"), F.lit(-1))
    ends = running_sum(rows, ["goods_id", "type"], ["id"], "quantity", "upto", chunk)

    sizes = rows.groupBy("goods_id").agg(F.count("*").alias("n"), F.sum("quantity").alias("size"))
    every = rows.count()
    # Fewer items than pieces can hold more rows than a piece.
    large = sizes.where(F.col("n") * pieces > every).select("goods_id", "size")
    piece = F.least(F.floor(F.col("upto") / F.col("size") * pieces), F.lit(pieces - 1))
    flow = F.struct("id", "document")
    ends = ends.join(F.broadcast(large), "goods_id", "left").select(
        "goods_id",
        F.coalesce(piece, F.lit(0)).alias("piece"),
        "upto",
        F.when(F.col("type") == "IN", flow).alias("delivery"),
        F.when(F.col("type") == "OUT", flow).alias("shipment"),
    )
    ends = ends.repartition("goods_id", "piece")

    # From the last end to the first: the latest flow of each kind, and the end that follows downwards.
    whole, inside = Window.partitionBy("goods_id"), Window.partitionBy("goods_id", "piece")
    order = [F.desc("upto"), F.col("delivery").isNull(), F.desc("delivery.id"), F.desc("shipment.id")]
    later = whole.orderBy(F.desc("piece")).rowsBetween(Window.unboundedPreceding, -1)
    kinds = ("delivery", "shipment")
    edges = ends.groupBy("goods_id", "piece").agg(
        *(F.min_by(k, F.when(F.col(k).isNotNull(), F.col("upto"))).alias(k) for k in kinds), F.max("upto").alias("upto")
    )
    edges = edges.select(
        "goods_id",
        "piece",
        *(F.last(k, ignorenulls=True).over(later).alias(f"later_{k}") for k in kinds),
        F.lead("upto", 1, 0).over(whole.orderBy(F.desc("piece"))).alias("before"),
    )
    so_far = inside.orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    below = F.coalesce(F.lead("upto").over(inside.orderBy(*order)), F.col("before"))
    return (
        ends.join(edges, ["goods_id", "piece"])
        .select(
            "goods_id",
            *(F.coalesce(F.last(k, ignorenulls=True).over(so_far), F.col(f"later_{k}")).alias(k) for k in kinds),
            unscaled(F.col("upto") - below).alias("quantity"),
        )
        .where("quantity > 0")
    )


def shipment_sources(parts: DataFrame) -> DataFrame:
    """One row per shipment and delivery that it takes from."""
    return parts.where("shipment IS NOT NULL").select(
        F.col("shipment.id").alias("out_id"),
        F.col("delivery.id").alias("in_id"),
        F.col("shipment.document").alias("packing_list_id"),
        F.col("delivery.document").alias("goods_receipt_id"),
        "goods_id",
        "quantity",
    )


def stock_left(parts: DataFrame) -> DataFrame:
    """What is left of each delivery and of each item's opening stock, zeros included."""
    left = F.when(F.col("shipment").isNull(), F.col("quantity")).otherwise(0)
    return (
        parts.where("delivery IS NOT NULL")
        .groupBy("goods_id", F.col("delivery.id").alias("in_id"), F.col("delivery.document").alias("goods_receipt_id"))
        .agg(to_qty(F.sum(left)).alias("quantity_left"))
    )
