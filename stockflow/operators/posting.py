"""Posting movements with overdraft rejection.

Rules, per item, in ascending movement id:

* IN adds its quantity to the to-bin and to the item total; it is never
  rejected.
* MOVE needs the from-bin balance (an absent bin is 0) to cover the
  quantity, else ``insufficient_stock``; it then shifts the quantity to the
  to-bin (a self-move nets zero).
* OUT needs the from-bin to cover it (``insufficient_stock``), then the item
  total (``insufficient_total``); it lowers both.
* A rejected movement changes nothing, so later movements see the stock it
  would have used.

Whether a movement is accepted depends on every earlier decision for the same
item, so a running sum cannot decide it: with 10 in stock, shipments of 8, 5
and 2 give accept, reject, accept, while a running sum would reject the last.
A movement touches exactly one item, so items are independent and the item is
the unit of parallelism.  The plan is one shuffle by item, a sort by (item,
kind, id) inside each partition, and one streaming pass (``mapInArrow``) that
carries only the current item's bin balances and total.  Memory per task is
bounded by one item's bins, however many movements an item has.  The pass
emits the decisions and each item's closing bins and total, so no second
join of decisions back onto the ledger is needed.

A very busy item would keep its task at work long after the others.  Its movements are cut into id ranges, and for each range
and bin Spark computes the net change and the least stock with which every
movement passes.  The pass then walks these few summaries: a range that the
stock covers is accepted whole, and only the others are replayed row by row,
a few ranges at a time.
"""

from __future__ import annotations

import sys
from functools import reduce

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.functions.columns import scaled, to_qty, unscaled
from stockflow.operators.validity import PARTITION_ROWS
from stockflow.session import fresh_dir

# The posting pass runs in Python workers; ship this module's code with the
# task instead of requiring the package to be installed on every executor.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Codes used inside the posting pass.
_COUNT = 3
_KIND_OPENING, _KIND_TOTAL, _KIND_MOVE, _KIND_RANGE = 0, 1, 2, 3
_TYPE_NAMES = {0: "IN", 1: "MOVE", 2: "OUT"}
# What becomes of a movement: its status and reason.
_FATES = [("accepted", None), ("rejected", "insufficient_stock"), ("rejected", "insufficient_total")]
_ACCEPTED, _NO_STOCK, _NO_TOTAL = range(3)

# Output record kinds of the posting pass.
REC_DECISION, REC_BIN, REC_TOTAL = "decision", "bin", "total"
# A physical count: ``amount`` was found where the books had ``net``.
REC_COUNT = "count"
# An item stopped before the range in ``id``, which its stock doesn't cover.
REC_STOP = "stop"
# A redelivered copy of the movement in ``id``.
REC_COPY = "copy"

PASS_SCHEMA = (
    "rec string, id long, goods_id long, location_id long, type string, "
    "status string, reason string, amount long, net long"
)

# Id ranges per busy item, and how many of them one task replays at most.
RANGES, MOST_REPLAYED = 64, 8
# One task posts this many movements in a few seconds, which is what the jobs for ranges take themselves.
SPLIT_FROM = 1_000_000


def _posting_pass(batches):
    """Fold sorted (item, kind, id) rows; state is one item's bins and total."""
    import pyarrow as pa

    types = {"id": pa.int64(), "goods_id": pa.int64(), "location_id": pa.int64(), "amount": pa.int64(), "net": pa.int64()}
    schema = pa.schema([(c, types.get(c, pa.string())) for c in ("rec", "id", "goods_id", "location_id", "type", "status", "reason", "amount", "net")])
    names, statuses, reasons = (pa.array(c, pa.string()) for c in ([_TYPE_NAMES[t] for t in sorted(_TYPE_NAMES)], *zip(*_FATES, strict=True)))

    item = None
    bins: dict = {}
    stored = None
    net = 0
    seen_total = False
    # The range being read, its (bin, net change, least stock) rows, and whether an earlier one wasn't covered.
    at, summary, stopped = None, [], False
    last = None

    # Records other than decisions: rec, id, item, bin, amount and net.
    out: list[tuple] = []

    def close_range():
        """Accept the range whole if stock covers it, else stop the item there."""
        nonlocal net, stopped
        if stopped or not summary:
            return
        for loc, _, least in summary:
            have = (stored or 0) + net if loc is None else bins.get(loc, 0)
            if least is not None and have < least:
                stopped = True
                out.append((REC_STOP, at, item, None, None, None))
                return
        for loc, change, _ in summary:
            if loc is None:
                net += change
            else:
                bins[loc] = bins.get(loc, 0) + change

    def close_item():
        if item is None:
            return
        close_range()
        for loc, qty in bins.items():
            out.append((REC_BIN, None, item, loc, qty, None))
        if seen_total:
            out.append((REC_TOTAL, None, item, None, None if stored is None else stored + net, net))

    def flush():
        given = dict(zip(("rec", "id", "goods_id", "location_id", "amount", "net"), zip(*out, strict=True), strict=True))
        batch = pa.record_batch([pa.array(given[f.name], f.type) if f.name in given else pa.nulls(len(out), f.type) for f in schema], schema=schema)
        out.clear()
        return batch

    def decisions(rb, fates):
        """The batch's movements with their fates; rows without one are dropped."""
        fate = pa.array(fates, pa.int8())
        rows, fate = rb.filter(fate.is_valid()), fate.drop_null()
        given = {
            "rec": pa.repeat(REC_DECISION, len(fate)),
            "type": names.take(rows["tcode"]),
            "status": statuses.take(fate),
            "reason": reasons.take(fate),
            **{c: rows[of] for c, of in (("id", "id"), ("goods_id", "goods_id"), ("amount", "q"))},
        }
        return pa.record_batch([given[f.name] if f.name in given else pa.nulls(len(fate), f.type) for f in schema], schema=schema)

    for rb in batches:
        columns = (rb[c].to_pandas(integer_object_nulls=True).tolist() for c in ("goods_id", "kind", "id", "tcode", "src", "dst", "q", "extra"))
        fates: list[int | None] = []
        for g, k, id_, t, src, dst, q, extra in zip(*columns, strict=True):
            if g != item:
                close_item()
                item, bins, stored, net, seen_total = g, {}, None, 0, False
                at, summary, stopped = None, [], False
                last = None
            fate = None
            if k == _KIND_OPENING:
                bins[src] = bins.get(src, 0) + q
            elif k == _KIND_TOTAL:
                # An item without a stored total carries its net change from one pass to the next.
                stored, net, seen_total = q, (extra or 0) if q is None else 0, True
            elif k == _KIND_RANGE:
                if id_ != at:
                    close_range()
                    at, summary = id_, []
                if not stopped:
                    summary.append((src, q, extra))
            elif t == _COUNT:
                out.append((REC_COUNT, id_, g, src, q, bins.get(src, 0)))
                bins[src] = q
                stored, net, seen_total = sum(bins.values()), 0, True
            elif id_ is None or id_ != last:
                # Copies of a movement follow it at once and are passed over.
                last = id_
                if t == 0:
                    fate = _ACCEPTED
                    bins[dst] = bins.get(dst, 0) + q
                    net += q
                elif (have := bins.get(src, 0)) < q:
                    fate = _NO_STOCK
                elif t == 1:
                    fate = _ACCEPTED
                    bins[src] = have - q
                    bins[dst] = bins.get(dst, 0) + q
                elif (stored or 0) + net < q:
                    fate = _NO_TOTAL
                else:
                    fate = _ACCEPTED
                    bins[src] = have - q
                    net -= q
            else:
                out.append((REC_COPY, id_, g, None, None, None))
            fates.append(fate)
        yield decisions(rb, fates)
        if out:
            yield flush()
    close_item()
    if out:
        yield flush()


def _pass_rows(df: DataFrame, kind: int, **columns) -> DataFrame:
    """Rows of one kind for the pass; columns that aren't given are null."""
    types = {"id": "long", "tcode": "int", "src": "long", "dst": "long", "q": "long", "extra": "long"}
    return df.select(
        "goods_id", F.lit(kind).alias("kind"), *(columns.get(c, F.lit(None)).cast(t).alias(c) for c, t in types.items())
    )


def _movement_rows(moves: DataFrame) -> DataFrame:
    columns = {c: F.col(c) for c in ("id", "tcode", "src", "dst", "q")}
    return _pass_rows(moves, _KIND_MOVE, **columns)


def _run_pass(rows: DataFrame, size: int = 0) -> DataFrame:
    # A fixed partition count keeps adaptive execution from merging the
    # shuffle into a few large partitions: the Python pass is the costly part
    # and should run on every core.  It grows with the ``size`` of a long feed,
    # so that a partition is sorted in memory.
    parts = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // PARTITION_ROWS))
    return (
        rows.repartition(parts, "goods_id")
        .sortWithinPartitions("goods_id", "kind", "id", "tcode")
        .mapInArrow(_posting_pass, PASS_SCHEMA)
    )


def busy_items(moves: DataFrame, size: int | None = None) -> list[int]:
    """Items to post in id ranges: from ``SPLIT_FROM`` movements on, if they fill half a shuffle partition.

    Fewer than twice as many items as shuffle partitions can pass that bar.
    ``size`` is the number of movements, where the caller knows it.
    """
    size = moves.count() if size is None else size
    if size < SPLIT_FROM:
        return []
    parts = 2 * int(moves.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = moves.where("goods_id IS NOT NULL").groupBy("goods_id").agg(F.count(F.lit(1)).alias("n"))
    return [r.goods_id for r in counts.where(F.col("n") >= max(SPLIT_FROM, size / parts)).collect()]


def posting_pass(
    opening: DataFrame,
    totals: DataFrame,
    valid: DataFrame,
    busy: list[int] | None = None,
    ranges: int = RANGES,
    counts: DataFrame | None = None,
    size: int = 0,
) -> DataFrame:
    """Run the sequential per-item posting over all items in parallel.

    ``opening``: (location_id, goods_id, quantity) starting bin balances;
    ``totals``: (goods_id, total_quantity) starting item totals;
    ``valid``: statically valid movements (id, type, goods_id,
    from_location_id, to_location_id, quantity); redelivered copies count once.

    The ``busy`` items (see :func:`busy_items`) are posted at once, in
    ``ranges`` id ranges; all others when the result is read.

    ``counts`` (id, location_id, goods_id, quantity) are valid physical counts,
    taken among the movements by id, after the movement with an equal one.  A
    count sets its bin to what was found, and the item's total to the sum of
    its bins.  What a range of ids does to stock can't be summed up across
    counts, so with counts no item is cut into ranges.

    ``size``, the number of movements or a bound on it, sets how many
    partitions a long feed is cut into.

    Returns records of three kinds (column ``rec``): one ``decision`` per
    movement, one ``bin`` per closing bin balance and one ``total`` per item
    total, with quantities as exact thousandths in ``amount``; one ``count``
    per physical count; and a ``copy`` for each movement with redelivered copies.
    """
    tcode = F.when(F.col("type") == "IN", 0).when(F.col("type") == "MOVE", 1).when(F.col("type") == "OUT", 2)
    moves = valid.select(
        "goods_id",
        "id",
        tcode.alias("tcode"),
        F.when(F.col("type") != "IN", F.col("from_location_id")).alias("src"),
        F.when(F.col("type") != "OUT", F.col("to_location_id")).alias("dst"),
        scaled("quantity").alias("q"),
    )
    state = _pass_rows(opening, _KIND_OPENING, src=F.col("location_id"), q=scaled("quantity")).unionByName(
        _pass_rows(totals, _KIND_TOTAL, q=scaled("total_quantity"))
    )
    if counts is not None:
        found = {"id": F.col("id"), "tcode": F.lit(_COUNT), "src": F.col("location_id"), "q": scaled("quantity")}
        return _run_pass(state.unionByName(_movement_rows(moves)).unionByName(_pass_rows(counts, _KIND_MOVE, **found)), size)
    if not busy:
        return _run_pass(state.unionByName(_movement_rows(moves)), size)
    is_busy = F.coalesce(F.col("goods_id").isin(*busy), F.lit(False))
    others = _run_pass(state.where(~is_busy).unionByName(_movement_rows(moves.where(~is_busy))), size)
    return others.unionByName(_post_in_ranges(state.where(is_busy), moves.where(is_busy), ranges))


def _range_summaries(moves: DataFrame) -> DataFrame:
    """Net change and least sufficient stock per item, range and bin; a null bin is the item's total."""
    q, t = F.col("q"), F.col("tcode")

    def leg(bin_, step: int, delta):
        return F.struct(bin_.cast("long").alias("bin"), F.lit(step).alias("step"), delta.alias("delta"))

    legs = F.array_compact(
        F.array(
            F.when(t != 0, leg(F.col("src"), 0, -q)),
            F.when(t != 2, leg(F.col("dst"), 1, q)),
            F.when(t != 1, leg(F.lit(None), 0, F.when(t == 0, q).otherwise(-q))),
        )
    )
    key = ["goods_id", "range", "bin"]
    so_far = F.sum("delta").over(Window.partitionBy(*key).orderBy("id", "step"))
    rows = moves.select("goods_id", "range", "id", F.explode(legs).alias("leg")).select("goods_id", "range", "id", "leg.*")
    return rows.withColumn("so_far", so_far).groupBy(*key).agg(
        F.sum("delta").alias("net"), F.max(F.when(F.col("delta") < 0, -F.col("so_far"))).alias("least")
    )


def _post_in_ranges(state: DataFrame, moves: DataFrame, ranges: int) -> DataFrame:
    """Post the movements of busy items range by range; same records as the plain pass.

    Each step goes on from the last one's stock: it replays the ranges at which
    items stopped and walks the summaries after them.  Where an item stops
    again at once, twice as many ranges are replayed next, up to
    ``MOST_REPLAYED``.  Every step is written before the next one begins.
    """
    spark = moves.sparkSession
    out = fresh_dir(spark, "posting-ranges")
    cuts = moves.groupBy("goods_id").agg(F.percentile_approx("id", [i / ranges for i in range(1, ranges)] or [1.0]).alias("cuts"))
    place = F.size(F.filter("cuts", lambda cut: cut < F.col("id"))).alias("range")
    ranged = moves.join(F.broadcast(cuts), "goods_id").select(*moves.columns, place)
    once = ranged.repartition("goods_id", "range").groupBy(*ranged.columns).agg(F.count(F.lit(1)).alias("copies"))
    once.write.partitionBy("range").parquet(f"{out}/moves")
    moves = spark.read.schema(once.schema).parquet(f"{out}/moves")
    found = _range_summaries(moves)
    found.write.parquet(f"{out}/summaries")
    summaries = _pass_rows(
        spark.read.schema(found.schema).parquet(f"{out}/summaries"), _KIND_RANGE, id=F.col("range"), src=F.col("bin"), q=F.col("net"), extra=F.col("least")
    )

    rows, results, replayed, last = state.unionByName(summaries), [], [], {}
    while True:
        _run_pass(rows).write.parquet(f"{out}/step-{len(results)}")
        step = spark.read.schema(PASS_SCHEMA).parquet(f"{out}/step-{len(results)}")
        # At most one row per busy item, of which there are fewer than twice the shuffle partitions.
        stops = {r.goods_id: r.id for r in step.where(F.col("rec") == REC_STOP).select("goods_id", "id").collect()}
        going_on = F.col("goods_id").isin(*stops)
        results.append(step.where((F.col("rec") == REC_DECISION) | ~going_on))
        if not stops:
            break
        widths = {g: min(MOST_REPLAYED, 2 * last[g][1]) if g in last and sum(last[g]) == at else 1 for g, at in stops.items()}
        last = {g: (at, widths[g]) for g, at in stops.items()}
        again = [(g, r) for g, (at, width) in last.items() for r in range(at, at + width)]
        replayed += again
        bounds = spark.createDataFrame([(g, at, at + width) for g, (at, width) in last.items()], "goods_id long, begin long, end long")
        stock = step.where(going_on)
        rows = reduce(
            DataFrame.unionByName,
            [
                _pass_rows(stock.where(F.col("rec") == REC_BIN), _KIND_OPENING, src=F.col("location_id"), q=F.col("amount")),
                _pass_rows(stock.where(F.col("rec") == REC_TOTAL), _KIND_TOTAL, q=F.col("amount"), extra=F.col("net")),
                _movement_rows(
                    moves.where(F.col("range").isin(*{r for _, r in again}))
                    .join(F.broadcast(bounds), "goods_id")
                    .where("range >= begin AND range < end")
                ),
                summaries.join(F.broadcast(bounds), "goods_id").where("id >= end").select(summaries.columns),
            ],
        )

    done = spark.createDataFrame(replayed, "goods_id long, range int")
    names = F.element_at(F.array(*(F.lit(_TYPE_NAMES[t]) for t in sorted(_TYPE_NAMES))), F.col("tcode") + 1)
    whole = moves.join(F.broadcast(done), ["goods_id", "range"], "left_anti").select(
        F.lit(REC_DECISION).alias("rec"),
        "id",
        "goods_id",
        F.lit(None).cast("long").alias("location_id"),
        names.alias("type"),
        F.lit("accepted").alias("status"),
        F.lit(None).cast("string").alias("reason"),
        F.col("q").alias("amount"),
        F.lit(None).cast("long").alias("net"),
    )
    copied = moves.where("copies > 1").select(F.lit(REC_COPY).alias("rec"), "id", "goods_id")
    return reduce(DataFrame.unionByName, results, whole).unionByName(copied, allowMissingColumns=True)


def pass_decisions(passed: DataFrame) -> DataFrame:
    """Decisions with the movement's quantity (for rejected-quantity reports)."""
    return passed.filter(F.col("rec") == REC_DECISION).select(
        "id", "goods_id", "type", "status", "reason", unscaled("amount").alias("quantity")
    )


def pass_copied(passed: DataFrame) -> DataFrame:
    """Ids of movements that came more than once."""
    return passed.filter(F.col("rec") == REC_COPY).select("id")


def pass_balances(passed: DataFrame) -> DataFrame:
    return passed.filter(F.col("rec") == REC_BIN).select(
        "location_id", "goods_id", unscaled("amount").alias("quantity")
    )


def pass_totals(passed: DataFrame) -> DataFrame:
    return passed.filter(F.col("rec") == REC_TOTAL).select(
        F.col("goods_id").alias("id"), unscaled("amount").alias("total_quantity")
    )


def pass_counts(passed: DataFrame) -> DataFrame:
    """Physical counts beside what the books had."""
    return passed.filter(F.col("rec") == REC_COUNT).select(
        "id", "location_id", "goods_id", unscaled("amount").alias("counted_quantity"), unscaled("net").alias("book_quantity")
    )


def invalid_decisions(invalid: DataFrame) -> DataFrame:
    """Rejections for statically invalid movements, reason ``invalid``."""
    return invalid.select(
        "id",
        "goods_id",
        "type",
        F.lit("rejected").alias("status"),
        F.lit("invalid").alias("reason"),
        "quantity",
    )


def item_totals_after(goods: DataFrame, accepted: DataFrame) -> DataFrame:
    """Stored totals plus accepted IN minus accepted OUT (built-in form).

    Equivalent to the totals the posting pass emits; used where only the
    accepted ledger is at hand, such as rebuilding from a written ledger.
    """
    q = F.col("quantity")
    flows = accepted.groupBy("goods_id").agg(
        F.sum(F.when(F.col("type") == "IN", q).when(F.col("type") == "OUT", -q).otherwise(F.lit(0))).alias("_net")
    )
    return goods.join(flows, goods["id"] == flows["goods_id"], "left").select(
        goods["id"], goods["name"], to_qty(goods["total_quantity"] + F.coalesce(F.col("_net"), F.lit(0))).alias("total_quantity")
    )
