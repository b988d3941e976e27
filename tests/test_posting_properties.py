"""Posting equals a one-at-a-time fold, on real feeds and on random ones.

The random feeds are made up for the test: a few items and bins, with
shipments and transfers that often overdraw.
"""

from __future__ import annotations

from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from conftest import _norm, data_root, rows_of
from posting_model import sequential_posting
from stockflow.functions.columns import scaled, unscaled
from stockflow.operators import posting as operator
from stockflow.operators.posting import pass_balances, pass_copied, pass_decisions, posting_pass
from stockflow.plans import posting
from stockflow.sources.tables import load_warehouse


def test_feed_matches_sequential_model(spark):
    root = data_root("sf0.001")
    decisions, bins, totals = sequential_posting(root)
    got = rows_of(posting.post_movements_lazy(spark, root))
    assert got == sorted((tuple(_norm(v) for v in r) for r in decisions), key=repr)
    got_bins = rows_of(posting.post_closing_balances(spark, root))
    assert got_bins == sorted(((loc, g, _norm(q)) for (loc, g), q in bins.items()), key=repr)
    got_totals = {r[0]: r[2] for r in rows_of(posting.post_item_totals(spark, root))}
    assert got_totals == {g: _norm(t) for g, t in totals.items()}


def test_busy_items_match_sequential_model(spark, monkeypatch):
    monkeypatch.setattr(operator, "SPLIT_FROM", 1)
    root = data_root("sf0.001")
    decisions, bins, totals = sequential_posting(root)
    posted = posting.post(load_warehouse(spark, root))
    assert operator.busy_items(load_warehouse(spark, root).inventory_transactions)
    got = rows_of(posted.decisions.select("id", "goods_id", "type", "status", "reason"))
    assert got == sorted((tuple(_norm(v) for v in r) for r in decisions), key=repr)
    assert rows_of(posted.balances) == sorted(((loc, g, _norm(q)) for (loc, g), q in bins.items()), key=repr)
    assert dict(rows_of(posted.totals)) == {g: _norm(t) for g, t in totals.items()}


def test_odd_rows_match_sequential_model(spark):
    root = data_root("odd")
    decisions, _, _ = sequential_posting(root)
    got = rows_of(posting.post_movements_lazy(spark, root))
    assert got == sorted((tuple(_norm(v) for v in r) for r in decisions), key=repr)


def test_single_type_feeds_match_model(spark):
    root = data_root("sf0.001")
    for types, fn in ((("OUT",), posting.post_shipments), (("MOVE",), posting.post_transfers)):
        decisions, _, _ = sequential_posting(root, types)
        want = sorted(((d[0], d[1], d[3], d[4]) for d in decisions), key=repr)
        assert rows_of(fn(spark, root)) == want


def _fold(opening, totals, moves):
    bins = dict(opening)
    tot = dict(totals)
    out = {}
    for mid, g, t, src, dst, q in sorted(moves):
        if t == "IN":
            bins[(dst, g)] = bins.get((dst, g), 0) + q
            tot[g] += q
            out[mid] = ("accepted", None)
            continue
        have = bins.get((src, g), 0)
        if have < q:
            out[mid] = ("rejected", "insufficient_stock")
            continue
        if t == "MOVE":
            bins[(src, g)] = have - q
            bins[(dst, g)] = bins.get((dst, g), 0) + q
            out[mid] = ("accepted", None)
            continue
        if tot[g] < q:
            out[mid] = ("rejected", "insufficient_total")
            continue
        bins[(src, g)] = have - q
        tot[g] -= q
        out[mid] = ("accepted", None)
    return out, bins


movement = st.tuples(
    st.sampled_from(["IN", "MOVE", "OUT"]),
    st.integers(1, 3),  # item
    st.integers(1, 4),  # from bin
    st.integers(1, 4),  # to bin
    st.integers(1, 20),  # quantity in thousandths steps of 500
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    moves=st.lists(movement, min_size=1, max_size=40),
    opening=st.dictionaries(st.tuples(st.integers(1, 4), st.integers(1, 3)), st.integers(0, 15), max_size=6),
    partitions=st.sampled_from([1, 3, 8]),
    busy=st.sampled_from([[], [1], [1, 2, 3]]),
    ranges=st.sampled_from([1, 2, 5]),
)
def test_random_feeds_match_fold(spark, moves, opening, partitions, busy, ranges):
    rows = [
        (i + 1, g, t, src if t != "IN" else None, dst if t != "OUT" else None, Decimal(q) / 2)
        for i, (t, g, src, dst, q) in enumerate(moves)
    ]
    open_rows = [(loc, g, Decimal(q)) for (loc, g), q in opening.items()]
    total_rows = [(g, Decimal(sum(q for (_, gg), q in opening.items() if gg == g))) for g in (1, 2, 3)]
    want, want_bins = _fold(
        {(loc, g): q for loc, g, q in open_rows},
        dict(total_rows),
        [(i, g, t, s, d, q) for i, g, t, s, d, q in rows],
    )
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        valid = spark.createDataFrame(
            rows, "id bigint, goods_id bigint, type string, from_location_id bigint, to_location_id bigint, quantity decimal(18,3)"
        )
        op = spark.createDataFrame(open_rows, "location_id bigint, goods_id bigint, quantity decimal(18,3)")
        tot = spark.createDataFrame(total_rows, "goods_id bigint, total_quantity decimal(18,3)")
        passed = posting_pass(op, tot, valid, busy, ranges).cache()
        got = {r["id"]: (r["status"], r["reason"]) for r in pass_decisions(passed).collect()}
        got_bins = {(r["location_id"], r["goods_id"]): r["quantity"] for r in pass_balances(passed).collect()}
        passed.unpersist()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert got == want
    assert got_bins == want_bins
    assert all(q >= 0 for q in got_bins.values())


def test_redelivered_copies_are_posted_once(spark):
    moves = [(1, 1, "IN", None, 1, Decimal(5)), (2, 1, "OUT", 1, None, Decimal(3)), (3, 1, "OUT", 1, None, Decimal(3))]
    valid = spark.createDataFrame(
        moves * 2, "id bigint, goods_id bigint, type string, from_location_id bigint, to_location_id bigint, quantity decimal(18,3)"
    )
    opening = spark.createDataFrame([], "location_id bigint, goods_id bigint, quantity decimal(18,3)")
    totals = spark.createDataFrame([(1, Decimal(0))], "goods_id bigint, total_quantity decimal(18,3)")
    for busy in ([], [1]):
        passed = posting_pass(opening, totals, valid, busy, 2)
        assert sorted((r["id"], r["status"]) for r in pass_decisions(passed).collect()) == [(1, "accepted"), (2, "accepted"), (3, "rejected")]
        assert [r["quantity"] for r in pass_balances(passed).collect()] == [2]
        assert sorted(r["id"] for r in pass_copied(passed).collect()) == [1, 2, 3]


def test_long_feeds_are_posted_in_more_partitions(spark):
    valid = spark.createDataFrame(
        [(1, 1, "IN", None, 1, Decimal(5))], "id bigint, goods_id bigint, type string, from_location_id bigint, to_location_id bigint, quantity decimal(18,3)"
    )
    opening = spark.createDataFrame([], "location_id bigint, goods_id bigint, quantity decimal(18,3)")
    totals = spark.createDataFrame([(1, Decimal(0))], "goods_id bigint, total_quantity decimal(18,3)")
    assert posting_pass(opening, totals, valid, size=20 * operator.PARTITION_ROWS).rdd.getNumPartitions() == 20
    assert posting_pass(opening, totals, valid).rdd.getNumPartitions() == 8


def test_quantities_become_thousandths_exactly(spark):
    texts = ["0.001", "-0.001", "0.007", "999999999.999", "1000000000.001", "-999999999999999.999", "999999999999999.999", None]
    rows = spark.createDataFrame([(t and Decimal(t),) for t in texts], "q decimal(18,3)")
    got = rows.select("q", scaled("q").alias("n")).select("q", "n", unscaled("n").alias("back")).collect()
    assert [r["n"] for r in got] == [t and int(t.replace(".", "")) for t in texts]
    assert [r["back"] for r in got] == [r["q"] for r in got]
