"""Jobs that follow a posting: shipment traces, statements and corrections.

Each posts the feed below ``out`` (a new folder under the checkpoint root by
default) and writes its own tables beside the posting's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.operators import corrections as C
from stockflow.operators import tracing
from stockflow.operators.ledger import monthly_statement
from stockflow.operators.validity import opening_balances
from stockflow.plans.posting import PostingOutputs, post, write_posting
from stockflow.session import fresh_dir
from stockflow.sources.monthly_ledger import stock_at, write_monthly_ledger
from stockflow.sources.tables import load_warehouse

PERIOD = "2023-01-01", "2025-12-31"
AS_OF = "2024-07-01 00:00:00"


def trace_shipments(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Trace shipped goods back to the deliveries they came from, for recalls and damage claims.

    An item's stock leaves in the order it came, whatever the bin: opening
    stock first, then deliveries by id.  One row per shipment and delivery that
    it takes from.  Writes ``shipment_sources`` and ``stock_left``, what is
    left of each delivery.
    """
    wh = load_warehouse(spark, root)
    out = out or fresh_dir(spark, "traces")
    posted = write_posting(spark, wh, out)
    tracing.match_flows(opening_balances(wh), posted.ledger).write.parquet(f"{out}/parts")
    parts = spark.read.parquet(f"{out}/parts")
    tracing.stock_left(parts).write.parquet(f"{out}/stock_left")
    tracing.shipment_sources(parts).write.parquet(f"{out}/shipment_sources")
    return spark.read.parquet(f"{out}/shipment_sources")


def monthly_stock_statement(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Each item's stock and movements by month, for the owners of stored goods; quiet months included."""
    wh = load_warehouse(spark, root)
    posted = write_posting(spark, wh, out or fresh_dir(spark, "statements"))
    return monthly_statement(wh.goods, opening_balances(wh), posted.ledger, *PERIOD)


def posted_stock_as_of(spark: SparkSession, root: str, out: str | None = None, as_of: str = AS_OF) -> DataFrame:
    """Bin balances at a business time as posting left them, rejected movements excluded.

    Writes the posted ledger by month with balance snapshots, from which stock
    at any other time is read without going through the whole ledger
    (:func:`stockflow.sources.monthly_ledger.stock_at`).
    """
    wh = load_warehouse(spark, root)
    out = out or fresh_dir(spark, "monthly-ledger")
    posted = write_posting(spark, wh, f"{out}/posting")
    write_monthly_ledger(opening_balances(wh), posted.ledger, out)
    return stock_at(spark, out, as_of)


def overdraft_prefix_acceptance(spark: SparkSession, root: str) -> DataFrame:
    """Per item, the movements accepted before and after its first overdraft, and its overdrafts.

    Tells which share of the feed a plain running sum could decide.
    """
    decided = post(load_warehouse(spark, root)).decisions.where("reason IS NULL OR reason != 'invalid'")
    refused, accepted = F.col("status") == "rejected", F.col("status") == "accepted"
    # An item's first overdraft is known only after all of its decisions, which are counted by id meanwhile.
    first = decided.groupBy("goods_id").agg(F.min(F.when(refused, F.col("id"))).alias("first_overdraft_id"))
    before = F.coalesce(F.col("id") < F.col("first_overdraft_id"), F.lit(True))
    return (
        decided.join(first, "goods_id")
        .groupBy("goods_id", "first_overdraft_id")
        .agg(
            F.count_if(accepted & before).alias("accepted_before"),
            F.count_if(accepted & ~before).alias("accepted_after"),
            F.count_if(refused).alias("rejected"),
        )
    )


def correct_posted(spark: SparkSession, posted: PostingOutputs, corrections: DataFrame, out: str) -> DataFrame:
    """Apply ``corrections`` (id, quantity; null removes) to a posted ledger.

    They are taken in ascending movement id; one that would take a bin or an
    item total below zero is refused and changes nothing.  Writes the corrected
    ``ledger``, ``balances`` and ``totals`` and the ``refused`` corrections
    below ``out``, and returns the balances.
    """
    C.correct_movements(posted.balances, posted.totals, posted.ledger, corrections).write.parquet(f"{out}/pass")
    passed = spark.read.parquet(f"{out}/pass")
    outcomes = C.correction_outcomes(passed)
    outcomes.where("NOT applied").write.parquet(f"{out}/refused")
    C.corrected_ledger(posted.ledger, outcomes).write.parquet(f"{out}/ledger")
    C.corrected_totals(passed).write.parquet(f"{out}/totals")
    C.corrected_balances(passed).write.parquet(f"{out}/balances")
    return spark.read.parquet(f"{out}/balances")
