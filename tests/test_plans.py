"""Physical plans: filters reach the scan, scans read only needed columns,
no query pairs rows without a key, and posting shuffles once by item."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from stockflow.operators import validity
from stockflow.plans import changes, checks, ledger, posting, reports
from stockflow.sources.tables import load_warehouse


def plan_text(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.fixture(scope="module")
def root():
    return data_root("sf0.001")


def test_bin_filter_reaches_the_scan(spark, root, capsys):
    text = plan_text(reports.location_contents(spark, root), capsys)
    assert re.search(r"PushedFilters: \[[^\]]*In\(name", text)


def test_report_reads_only_needed_columns(spark, root, capsys):
    text = plan_text(reports.employee_activity(spark, root), capsys)
    scans = [line for line in text.splitlines() if "ReadSchema" in line and "employee_id" in line]
    assert scans and all("comment" not in line and "quantity" not in line for line in scans)


@pytest.mark.parametrize(
    "fn",
    [
        ledger.stock_from_ledger,
        ledger.first_overdraft,
        reports.transaction_history,
        reports.customer_stock_positions,
        reports.inactive_master_activity,
        checks.check_foreign_keys,
        changes.insert_missing_balances,
        posting.post_closing_balances,
    ],
)
def test_no_cartesian_products(spark, root, capsys, fn):
    text = plan_text(fn(spark, root), capsys)
    assert "CartesianProduct" not in text
    assert "BroadcastNestedLoopJoin" not in text


def test_running_balance_window_is_partitioned_by_bin(spark, root, capsys):
    text = plan_text(ledger.running_balance(spark, root), capsys)
    assert re.search(r"Window .*partitionBy|\[location_id.*goods_id", text)
    assert "SinglePartition" not in text


def test_posting_pass_shuffles_by_item(spark, root, capsys):
    text = plan_text(posting.post_closing_balances(spark, root), capsys)
    assert "MapInArrow" in text
    assert re.search(r"hashpartitioning\(goods_id", text)


def test_tables_and_views_answer_sql(spark, root):
    from stockflow.operators.reports import register_current_views
    from stockflow.sources.tables import load_warehouse

    wh = load_warehouse(spark, root)
    wh.register_views()
    register_current_views(wh)
    via_sql = spark.sql(
        "SELECT count(*) FROM current_goods g JOIN goods_locations b ON b.goods_id = g.id"
    ).first()[0]
    via_api = reports.current_goods(spark, root).join(wh.goods_locations, F.col("id") == F.col("goods_id")).count()
    assert via_sql == via_api > 0


def test_copies_are_dropped_in_partitions_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(validity, "PARTITION_ROWS", 50, raising=False)
    moves = spark.range(2000).select((F.col("id") % 1500).alias("id"), F.lit("IN").alias("type"))
    once = validity.dedupe_movements(moves)
    assert once.rdd.getNumPartitions() >= 40
    assert once.count() == 1500


def test_participation_joins_each_named_id_once(spark, root, capsys):
    """Otherwise all movements of a busy item are sorted in one task."""
    text = plan_text(checks.check_participation(spark, root), capsys)
    assert len(re.findall(r"^\(\d+\) HashAggregate", text, re.M)) >= 4


def test_checked_movements_are_shuffled_once(spark, root, monkeypatch, capsys):
    """Joining the broken references must not shuffle whole movements again."""
    monkeypatch.setattr(validity, "PARTITION_ROWS", 1000)
    text = plan_text(validity.movement_rules(load_warehouse(spark, root)), capsys)
    assert len(re.findall(r"hashpartitioning\(id", text)) == 1
