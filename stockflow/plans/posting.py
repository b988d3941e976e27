"""Posting jobs: the whole feed, one movement type, or id-range batches.

``write_posting`` is the end-of-day job: it decides every movement once,
writes the pass output to a shared folder (cutting the lineage), and derives
the accepted ledger, closing balances, item totals and rejects from that one
materialized table with built-in operators.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.functions.columns import any_null, rule_list, to_qty
from stockflow.functions.lookup import split_by_ids
from stockflow.model import INVENTORY_TRANSACTIONS, STOCK_COUNTS
from stockflow.operators import ledger as L
from stockflow.operators import posting as P
from stockflow.operators.validity import (
    MOVEMENT_COLUMNS,
    check_movements,
    dedupe_movements,
    missing_references,
    movement_rules,
    opening_balances,
    unknown_references,
)
from stockflow.plans.ledger import OPENING_SQL, VALID_MOVEMENTS_SQL
from stockflow.session import fresh_dir
from stockflow.sources.parts import finish_part, finished_parts, new_attempt
from stockflow.sources.tables import Warehouse, load_warehouse, scan_table

# Receipts never debit, so posting them is a grouped sum.
POST_RECEIPTS_SQL = f"""
SELECT location_id, goods_id, CAST(sum(d) AS DECIMAL(18,3)) AS quantity FROM (
  SELECT location_id, goods_id, quantity AS d FROM ({OPENING_SQL})
  UNION ALL
  SELECT to_location_id, goods_id, quantity FROM ({VALID_MOVEMENTS_SQL}) WHERE type = 'IN'
) GROUP BY location_id, goods_id
"""


@dataclass(frozen=True)
class Posting:
    """Results of one posting run."""

    checked: DataFrame  # every row of the feed with its static rules
    passed: DataFrame  # raw output of the posting pass
    opening: DataFrame  # valid opening balances

    @property
    def decisions(self) -> DataFrame:
        """One row per distinct id: id, goods_id, type, status, reason, quantity."""
        invalid = dedupe_movements(self.checked.filter("NOT valid"))
        return P.pass_decisions(self.passed).unionByName(P.invalid_decisions(invalid))

    @property
    def balances(self) -> DataFrame:
        return P.pass_balances(self.passed)

    @property
    def totals(self) -> DataFrame:
        return P.pass_totals(self.passed)


def post(wh: Warehouse, types: tuple[str, ...] | None = None) -> Posting:
    """Decide the feed (optionally only movements of the given exact types)."""
    moves = wh.inventory_transactions.drop("comment")
    if types:
        moves = moves.filter(F.col("type").isin(*types))
    checked = check_movements(wh, moves)
    opening = opening_balances(wh)
    totals = wh.goods.select(F.col("id").alias("goods_id"), "total_quantity")
    rows = moves.count()
    passed = P.posting_pass(opening, totals, checked.filter("valid"), P.busy_items(moves, rows), size=rows)
    return Posting(checked, passed, opening)


def _decisions_out(posting: Posting) -> DataFrame:
    return posting.decisions.select("id", "goods_id", "type", "status", "reason")


def post_movements_lazy(spark: SparkSession, root: str) -> DataFrame:
    """Decisions for the whole feed; no ledger, balances or totals are written."""
    return _decisions_out(post(load_warehouse(spark, root)))


@dataclass(frozen=True)
class PostingOutputs:
    folder: str
    decisions: DataFrame
    ledger: DataFrame
    balances: DataFrame
    totals: DataFrame
    rejects: DataFrame


def write_posting(
    spark: SparkSession,
    wh: Warehouse,
    out: str,
    types=None,
    moves: DataFrame | None = None,
    opening: DataFrame | None = None,
    totals: DataFrame | None = None,
    counts: DataFrame | None = None,
) -> PostingOutputs:
    """Post the feed and write every output below ``out``.

    The pass output is written once and every other table is derived from it,
    so the Python pass never runs twice.  Most movements go into the ledger as
    they are read.  Only those that may be invalid, refused or redelivered are
    looked at again and shuffled with their comments.
    ``moves``, ``opening`` and ``totals`` default to the whole feed, the valid
    opening stock and the stored item totals.  Valid physical ``counts`` are
    taken among the movements.
    """
    moves = wh.inventory_transactions if moves is None else moves
    if types:
        moves = moves.filter(F.col("type").isin(*types))
    unknown = unknown_references(moves, INVENTORY_TRANSACTIONS.references, wh)
    checked = check_movements(wh, moves, unknown)
    valid = checked.filter("valid").select(*MOVEMENT_COLUMNS)
    opening = opening_balances(wh) if opening is None else opening
    if totals is None:
        totals = wh.goods.select(F.col("id").alias("goods_id"), "total_quantity")
    # The size of the feed bounds every part of it, so that none has to be worked out just to be counted.
    rows = moves.count()
    _write_all(
        {
            f"{out}/quarantine": dedupe_movements(checked.filter("NOT valid").select(*MOVEMENT_COLUMNS, "rules"), rows=rows),
            f"{out}/pass": P.posting_pass(
                opening, totals, valid, None if counts is not None else P.busy_items(moves, rows), counts=counts, size=rows
            ),
        }
    )
    passed = spark.read.parquet(f"{out}/pass")
    quarantine = spark.read.parquet(f"{out}/quarantine")
    decisions = P.pass_decisions(passed).unionByName(P.invalid_decisions(quarantine))
    # Hashing the refused ids spares a sort of the whole movements.
    refused = P.pass_decisions(passed).filter("status = 'rejected'").select("id").hint("shuffle_hash")
    in_doubt, accepted = split_by_ids(
        moves.select(*MOVEMENT_COLUMNS), refused.unionByName(P.pass_copied(passed)).unionByName(quarantine.select("id"))
    )
    in_doubt = check_movements(wh, in_doubt, unknown).filter("valid").select(*MOVEMENT_COLUMNS)
    item_totals = P.pass_totals(passed).join(wh.goods.select("id", "name"), "id").select("id", "name", "total_quantity")
    _write_all(
        {
            f"{out}/ledger": accepted.unionByName(dedupe_movements(in_doubt, rows=rows).join(refused, "id", "left_anti")),
            f"{out}/decisions": decisions,
            f"{out}/balances": P.pass_balances(passed),
            f"{out}/totals": item_totals,
            f"{out}/rejects": decisions.filter("status = 'rejected'"),
        }
    )
    decisions = spark.read.parquet(f"{out}/decisions")
    return PostingOutputs(
        out,
        decisions.select("id", "goods_id", "type", "status", "reason"),
        spark.read.parquet(f"{out}/ledger"),
        spark.read.parquet(f"{out}/balances"),
        spark.read.parquet(f"{out}/totals"),
        spark.read.parquet(f"{out}/rejects"),
    )


def _write_all(outputs: dict[str, DataFrame]) -> None:
    """Write independent outputs as concurrent Spark jobs; fail if any fails."""
    with ThreadPoolExecutor(max_workers=len(outputs)) as pool:
        futures = [pool.submit(df.write.parquet, path) for path, df in outputs.items()]
        for f in futures:
            f.result()


def post_in_batches(
    spark: SparkSession, wh: Warehouse, out: str, batches: int = 4, stop_after: int | None = None
) -> DataFrame | None:
    """Post the feed as consecutive id-range batches, carrying state between runs.

    What lies beyond the last finished id is cut into ``batches`` ranges.  Each
    is posted onto the closing balances and totals of the one before, in a new
    folder, and is entered as finished, with its last id, after all of its
    outputs are written.  A rerun with the same ``out`` therefore resumes after
    the last finished batch and posts movements that have arrived since.
    ``stop_after`` ends the run after that many batches (to pause a long
    backlog).  Returns all decisions so far, or None if paused.
    """
    done = finished_parts(spark, out)
    runs = [path for path, _ in done.values()]
    last = max((note for _, note in done.values()), default=None)
    feed = wh.inventory_transactions
    rest = feed if last is None else feed.filter(F.col("id") > last)
    top = rest.agg(F.max("id")).first()[0]
    shares = [i / batches for i in range(1, batches)]
    inner = rest.agg(F.percentile_approx("id", shares)).first()[0] if shares and top is not None else []
    for k, bound in enumerate(sorted({*inner, top}) if top is not None else []):
        if stop_after is not None and k >= stop_after:
            return None
        moves = rest.filter(F.col("id") <= bound)
        if last is not None:
            moves = moves.filter(F.col("id") > last)
        opening, totals = None, None
        if runs:
            opening = spark.read.parquet(f"{runs[-1]}/balances")
            totals = spark.read.parquet(f"{runs[-1]}/totals").select(F.col("id").alias("goods_id"), "total_quantity")
        run = new_attempt(out, len(runs))
        write_posting(spark, wh, run, moves=moves, opening=opening, totals=totals)
        finish_part(spark, out, len(runs), run, bound)
        runs.append(run)
        last = bound
    schema = "id bigint, goods_id bigint, status string, reason string"
    return spark.read.schema(schema).parquet(*(f"{run}/decisions" for run in runs)) if runs else spark.createDataFrame([], schema)


def post_movements(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Post the whole feed in id order per item; every output is written.

    Returns one decision per distinct movement id.
    """
    wh = load_warehouse(spark, root)
    return write_posting(spark, wh, out or fresh_dir(spark, "posting")).decisions


def post_closing_balances(spark: SparkSession, root: str) -> DataFrame:
    """Closing stock per bin and item after posting the whole feed."""
    return post(load_warehouse(spark, root)).balances.select(
        "location_id", "goods_id", to_qty(F.col("quantity")).alias("quantity")
    )


def post_item_totals(spark: SparkSession, root: str) -> DataFrame:
    """Item totals after posting: stored total plus accepted IN minus accepted OUT."""
    wh = load_warehouse(spark, root)
    totals = post(wh).totals
    return wh.goods.select("id", "name").join(totals, "id", "left").select("id", "name", "total_quantity")


def post_receipts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Receive goods: balances after posting only the valid IN movements.

    A receipt never debits, so its order does not matter and the results are
    grouped sums.  Writes the accepted receipts (``ledger``), the balances, the
    raised item totals and the rejected receipts with their rules below ``out``.
    """
    wh = load_warehouse(spark, root)
    out = out or fresh_dir(spark, "receipts")
    movement_rules(wh, wh.inventory_transactions.filter(F.col("type") == "IN")).write.parquet(f"{out}/movements")
    checked = spark.read.parquet(f"{out}/movements")
    valid = checked.filter("valid").select(*MOVEMENT_COLUMNS)
    received = valid.groupBy(F.col("goods_id").alias("id")).agg(F.sum("quantity").alias("received"))
    raised = to_qty(F.col("total_quantity") + F.coalesce("received", F.lit(0))).alias("total_quantity")
    _write_all(
        {
            f"{out}/ledger": valid,
            f"{out}/rejects": checked.filter("NOT valid").select(*MOVEMENT_COLUMNS, "rules"),
            f"{out}/balances": L.stock_from_ledger(opening_balances(wh), L.movement_legs(valid)),
            f"{out}/totals": wh.goods.join(received, "id", "left").select("id", "name", raised),
        }
    )
    return spark.read.parquet(f"{out}/balances")


def post_transfers(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Move stock between bins: post only the MOVE movements, in id order per item.

    Writes the accepted transfers and the updated balances (totals do not
    change) below ``out`` and returns one decision per MOVE id.
    """
    wh = load_warehouse(spark, root)
    res = write_posting(spark, wh, out or fresh_dir(spark, "transfers"), types=("MOVE",))
    return res.decisions.drop("type")


def post_shipments(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Ship goods: post only the OUT movements, in id order per item.

    Writes the accepted shipments, updated balances and item totals below
    ``out`` and returns one decision per OUT id.
    """
    wh = load_warehouse(spark, root)
    res = write_posting(spark, wh, out or fresh_dir(spark, "shipments"), types=("OUT",))
    return res.decisions.drop("type")


def rejected_movement_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rejected movements per item and reason, with their summed quantity."""
    d = post(load_warehouse(spark, root)).decisions.filter(F.col("status") == "rejected")
    return d.groupBy("goods_id", "reason").agg(
        F.count(F.lit(1)).alias("rejected"), to_qty(F.sum("quantity")).alias("quantity")
    )


def zero_balance_rows(spark: SparkSession, root: str) -> DataFrame:
    """Bins whose closing balance is exactly zero, and whether they had opening stock."""
    posting = post(load_warehouse(spark, root))
    zero = posting.balances.filter(F.col("quantity") == 0).select("location_id", "goods_id")
    opened = posting.opening.select("location_id", "goods_id").distinct().withColumn("had_opening", F.lit(True))
    return zero.join(opened, ["location_id", "goods_id"], "left").select(
        "location_id", "goods_id", F.coalesce(F.col("had_opening"), F.lit(False)).alias("had_opening")
    )


def reconcile_totals(posted: PostingOutputs) -> DataFrame:
    """Each item's new total beside the sum of its closing balances."""
    sums = posted.balances.groupBy("goods_id").agg(F.sum("quantity").alias("_calc"))
    return posted.totals.join(sums, posted.totals["id"] == sums["goods_id"], "left").select(
        "id",
        "name",
        to_qty(F.col("total_quantity")).alias("total_quantity"),
        to_qty(F.col("_calc")).alias("calculated_total"),
        F.coalesce(F.col("total_quantity") == F.col("_calc"), F.lit(False)).alias("matches"),
    )


def post_and_reconcile(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """End-of-day close: post, then compare new totals with closing balances.

    Writes the posting outputs and the reconciliation table below ``out``.
    """
    wh = load_warehouse(spark, root)
    out = out or fresh_dir(spark, "close")
    res = write_posting(spark, wh, out)
    reconcile_totals(res).write.parquet(f"{out}/reconciliation")
    return spark.read.parquet(f"{out}/reconciliation")


def reconcile_ledger(stored: DataFrame, opening: DataFrame, ledger: DataFrame) -> DataFrame:
    """Bins whose stored balance drifted from opening stock plus the ledger.

    ``ledger`` holds the accepted movements as they now stand (for example
    after some rows were deleted); ``stored`` the balances kept by posting.
    """
    rebuilt = L.stock_from_ledger(opening, L.movement_legs(ledger))
    return L.ledger_reconciliation(stored, rebuilt)


def post_movements_in_batches(spark: SparkSession, root: str, out: str | None = None, batches: int = 4) -> DataFrame:
    """Post the feed in consecutive id-range batches; equals posting it whole."""
    wh = load_warehouse(spark, root)
    return post_in_batches(spark, wh, out or fresh_dir(spark, "posting-batches"), batches)


def post_stock_counts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Bring the books in line with physical counts: post the feed with the counts among it.

    Each valid count shows what the books had just before it.  Writes the
    posting's tables and ``invalid_counts`` with the rules they break.
    """
    wh = load_warehouse(spark, root)
    out = out or fresh_dir(spark, "stock-counts")
    counts = scan_table(spark, root, "stock_counts").drop("comment")
    unknown = missing_references(counts, "id", STOCK_COUNTS.references, wh).select("id").distinct().withColumn("_unknown", F.lit(True))
    rules = rule_list(
        ("not_null", any_null(*STOCK_COUNTS.required)), ("range", F.col("quantity") < 0), ("foreign_key", F.col("_unknown"))
    )
    counts.join(unknown, "id", "left").withColumn("rules", rules).drop("_unknown").write.parquet(f"{out}/counts")
    checked = spark.read.parquet(f"{out}/counts")
    valid, invalid = checked.where("size(rules) = 0"), checked.where("size(rules) > 0")
    invalid.write.parquet(f"{out}/invalid_counts")
    write_posting(spark, wh, out, counts=valid)
    booked = P.pass_counts(spark.read.parquet(f"{out}/pass"))
    none = F.lit(None).cast("decimal(18,3)")
    return booked.withColumn("difference", to_qty(F.col("counted_quantity") - F.col("book_quantity"))).unionByName(
        invalid.select(
            "id", "location_id", "goods_id", F.col("quantity").alias("counted_quantity"), none.alias("book_quantity"), none.alias("difference")
        )
    )
