"""Shards of even size through fixed virtual slots.

A record's id hashes it into one of a fixed number of slots, and a small
versioned map says which shard holds each slot.  Rebalancing edits the map:
it moves whole slots and writes a new version, so records never need hashing
anew and most stay where they are.
"""

from __future__ import annotations

import numpy as np
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.llm.storage import saved
from stockflow.session import fresh_dir

SLOTS = 8192
MAP_SCHEMA = "version int, virtual_slot int, shard int"


def first_map(shards: int, slots: int = SLOTS) -> np.ndarray:
    """Deal slots to shards in turn."""
    return np.arange(slots) % shards


def rebalance(shard_of: np.ndarray, sizes: np.ndarray, shards: int) -> np.ndarray:
    """Edit a slot-to-shard map until no full shard can be evened out with the emptiest.

    Each step takes the fullest and the emptiest shard and makes the move or
    swap of slots that brings them closest together; a full shard that none
    improves is settled.  ``shards`` may exceed those in use, which fills the
    new ones.
    """
    shard_of = shard_of.copy()
    loads = np.bincount(shard_of, sizes, shards)
    settled = np.zeros(shards, bool)
    for _ in range(20 * len(sizes)):
        full, empty = int(np.where(settled, -1, loads).argmax()), int(loads.argmin())
        if settled[full] or full == empty:
            break
        half = (loads[full] - loads[empty]) / 2
        here = np.flatnonzero((shard_of == full) & (sizes > 0))
        there = np.flatnonzero((shard_of == empty) & (sizes > 0))
        there = there[np.argsort(sizes[there], kind="stable")]
        # The partner of each slot whose size makes the difference closest to half the gap; -1 stands for none.
        partners = np.concatenate([[-1], there])
        partner_sizes = np.concatenate([[0], sizes[there]])
        at = np.searchsorted(partner_sizes, sizes[here] - half)
        best, gain = None, 0.0
        for nearby in (np.maximum(at - 1, 0), np.minimum(at, len(partners) - 1)):
            moved = sizes[here] - partner_sizes[nearby]
            gains = np.where((moved > 0) & (moved < 2 * half), half - np.abs(moved - half), 0)
            if len(gains) and gains.max() > gain:
                k = int(gains.argmax())
                best, gain = (here[k], partners[nearby[k]], moved[k]), float(gains[k])
        if best is None or gain < 1:
            settled[full] = True
            continue
        slot, partner, moved = best
        shard_of[slot] = empty
        if partner >= 0:
            shard_of[partner] = full
        loads[full] -= moved
        loads[empty] += moved
    return shard_of


def read_map(spark: SparkSession, path: str) -> tuple[int, np.ndarray | None]:
    """The newest version of a stored map and its number; 0 and None if nothing is stored."""
    try:
        stored = spark.read.schema(MAP_SCHEMA).parquet(path)
    except AnalysisException:
        return 0, None
    version = stored.agg(F.max("version")).first()[0]
    if version is None:
        return 0, None
    rows = stored.where(F.col("version") == version).select("virtual_slot", "shard").distinct().orderBy("virtual_slot").collect()
    return version, np.array([r["shard"] for r in rows])


def add_version(spark: SparkSession, path: str, version: int, shard_of: np.ndarray) -> None:
    """Store one more version of a map: ``version, virtual_slot, shard``."""
    rows = [(version, slot, int(shard)) for slot, shard in enumerate(shard_of)]
    spark.createDataFrame(rows, MAP_SCHEMA).coalesce(1).write.mode("append").parquet(path)


def shard_by_bytes(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text", slots: int = SLOTS, map_path: str | None = None) -> DataFrame:
    """Put every document into one of ``shards`` shards of nearly equal bytes.

    A document weighs its UTF-8 bytes plus 16; a null text weighs 16.  Returns
    ``id_col, size, text_crc32, virtual_slot, shard, map_version`` and
    ``slot``, the document's place in its shard, gapless from 0 in order of
    virtual slot, id and checksum.  Documents without an id are hashed by
    their text.  Equal rows get places of their own.

    The slot-to-shard map is stored in ``map_path`` (a new folder by default).
    If it is there already, its newest version is evened out, which leaves most
    documents where they are, for more or fewer shards too; the result is added
    as the next version.  The stored map's number of slots holds then.  Only one row per virtual
    slot, at most ``slots``, passes through the driver.
    """
    spark = docs.sparkSession
    path = map_path or fresh_dir(spark, "slot-map")
    version, stored = read_map(spark, path)
    slots = slots if stored is None else len(stored)
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    key = F.coalesce(F.xxhash64(F.col(f"`{id_col}`").cast("string")), F.lit(0))
    key = F.when(F.col(f"`{id_col}`").isNull(), F.xxhash64(text)).otherwise(key)
    rows = docs.select(
        F.col(f"`{id_col}`").alias(id_col),
        (F.octet_length(text).cast("long") + 16).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.pmod(key, F.lit(slots)).cast("int").alias("virtual_slot"),
    )
    rows = saved(rows, "sizes")
    totals = rows.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).toPandas()
    sizes, counts = np.zeros(slots, np.int64), np.zeros(slots, np.int64)
    sizes[totals["virtual_slot"]], counts[totals["virtual_slot"]] = totals["bytes"], totals["rows"]

    if stored is None:
        version, stored = 1, first_map(shards, slots)
        add_version(spark, path, version, stored)
    # Slots of shards that are gone are dealt to the others in turn.
    shard_of = rebalance(np.where(stored < shards, stored, first_map(shards, slots)), sizes, shards)
    add_version(spark, path, version + 1, shard_of)
    order = np.lexsort([np.arange(slots), shard_of])
    before = np.cumsum(counts[order]) - counts[order]
    before -= before[np.searchsorted(shard_of[order], shard_of[order])]
    latest = F.broadcast(
        spark.createDataFrame(
            [(int(slot), int(shard_of[slot]), int(n), version + 1) for slot, n in zip(order, before, strict=True)],
            "virtual_slot int, shard int, before long, version int",
        )
    )
    # Numbered by virtual slot, so that no task sorts a whole shard.
    return rows.join(latest, "virtual_slot").selectExpr(
        f"`{id_col}`",
        "size",
        "text_crc32",
        "shard",
        f"before + row_number() over (partition by virtual_slot order by `{id_col}`, text_crc32, size) - 1 as slot",
        "virtual_slot",
        "version as map_version",
    )
