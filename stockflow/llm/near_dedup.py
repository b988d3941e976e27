"""Near-duplicate documents by MinHash.

1. Each text becomes the set of its word shingles, and the set a signature of
   universal hash minima.  Equal sets are one class from here on, so exact
   copies cost one row.
2. Signatures are cut into bands.  Classes that share a band are candidates;
   each joins the least id of its band, and connected components of these
   links are the families within which every similar pair must lie.
3. Families are compared in blocks of bounded size.  A pair whose signatures
   nearly reach the threshold is confirmed on the full sets.  Blocks return a
   spanning forest, never all pairs.
4. Connected components of the confirmed links are the groups.

Two sets of similarity 0.8 miss each other in all bands less than once in a
million times; everything after that is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.llm.components import connected_components
from stockflow.llm.storage import saved
from stockflow.llm.text import gram_starts, sequence_hashes, split_words, text_slices

BANDS, ROWS = 36, 5
# One block at most: about 4 MB of hashes, and few enough sets to compare each with each.
BLOCK_SHINGLES, BLOCK_DOCUMENTS = 500_000, 4_000
_rng = np.random.default_rng(23)
_FACTORS = _rng.integers(0, 2**63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_TERMS = _rng.integers(0, 2**63, BANDS * ROWS, dtype=np.uint64)


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A text with fewer than ``size`` words has its whole sequence as its only
    shingle; one without words has none.
    """
    for _, _, texts in text_slices(column):
        words = split_words(texts, lower=True)
        starts, first = gram_starts(words, size)
        grams = sequence_hashes(words, starts, starts + size)
        whole = sequence_hashes(words, words.first[:-1], words.first[1:])
        for i, (a, b) in enumerate(zip(first[:-1], first[1:], strict=True)):
            if b > a:
                yield np.unique(grams[a:b])
            else:
                yield whole[i : i + 1] if words.first[i + 1] > words.first[i] else grams[:0]


def signature(shingles: np.ndarray) -> np.ndarray:
    """The least value of each universal hash over a non-empty set."""
    least = np.full(len(_FACTORS), np.iinfo(np.uint64).max)
    narrow = shingles >> np.uint64(32)
    for at in range(0, len(narrow), 512):
        hashed = narrow[at : at + 512, None] * _FACTORS + _TERMS
        np.minimum(least, hashed.min(axis=0), out=least)
    return (least >> np.uint64(32)).astype(np.uint32)


def _band_keys(minima: np.ndarray) -> list[int]:
    bands = minima.reshape(BANDS, ROWS).astype(np.uint64)
    keys = bands @ _FACTORS[:ROWS] + np.arange(BANDS, dtype=np.uint64) * _FACTORS[ROWS]
    return keys.view(np.int64)


def _describe(size: int):
    schema = pa.schema([("id", pa.int64()), ("n_shingles", pa.int64()), ("set_key", pa.binary()), ("bands", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from hashlib import blake2b

        for batch in batches:
            sizes, keys, bands = [], [], []
            for shingles in shingle_sets(batch.column(1), size):
                sizes.append(len(shingles))
                keys.append(blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None)
                bands.append(_band_keys(signature(shingles)) if len(shingles) else None)
            yield pa.record_batch([batch.column(0), sizes, keys, pa.array(bands, pa.list_(pa.int64()))], schema=schema)

    return run


def link_block(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """A spanning forest of all pairs of sets that are similar enough.

    ``percent`` is the least similarity: 100 * intersection >= percent * union.
    """
    signatures = np.stack([signature(s) for s in sets])
    sizes = np.array([len(s) for s in sets])
    group, links = np.arange(len(ids)), []
    # Six standard deviations of an estimate from this many minima.
    share = percent / 100
    enough = signatures.shape[1] * (share - 6 * np.sqrt(share * (1 - share) / signatures.shape[1]))
    for i in range(len(ids) - 1):
        others = i + 1 + np.flatnonzero(group[i + 1 :] != group[i])
        if not len(others):
            if (group == group[0]).all():
                break
            continue
        others = others[(signatures[others] == signatures[i]).sum(axis=1) >= enough]
        for at in range(0, len(others), 256):
            some = others[at : at + 256]
            joined = np.concatenate([sets[j] for j in some])
            found = sets[i][np.minimum(np.searchsorted(sets[i], joined), sizes[i] - 1)] == joined
            shared = np.add.reduceat(found, np.concatenate([[0], np.cumsum(sizes[some])[:-1]]), dtype=np.int64)
            for j in some[100 * shared >= percent * (sizes[i] + sizes[some] - shared)]:
                if group[j] != group[i]:
                    links.append((int(ids[i]), int(ids[j])))
                    group[group == group[j]] = group[i]
    return links


def _link_blocks(size: int, percent: int):
    """Link the rows (block, id, text) of each block; a partition holds whole blocks, one after another."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, ids, sets = None, [], []

        def links() -> Iterator[pa.RecordBatch]:
            pairs = link_block(np.array(ids), sets, percent) if len(ids) > 1 else []
            if pairs:
                yield pa.record_batch([pa.array(x, pa.int64()) for x in zip(*pairs, strict=True)], names=["a", "b"])

        for batch in batches:
            rows = zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), shingle_sets(batch.column(2), size), strict=True)
            for key, doc, shingles in rows:
                if key != block:
                    yield from links()
                    block, ids, sets = key, [], []
                if len(shingles):
                    ids.append(doc)
                    sets.append(shingles)
        yield from links()

    return run


def _similar_in_blocks(members: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Confirmed links (a, b) among ``members`` (block, id) of each block."""
    texts = texts.join(members.hint("merge"), "id").select("block", "id", "text")
    return texts.repartition("block").sortWithinPartitions("block", "id").mapInArrow(_link_blocks(size, percent), "a long, b long")


def _block(*parts: str) -> Column:
    """A key for one block of a family."""
    return F.concat_ws("/", *parts)


def _confirmed_links(families: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Links that connect exactly the similar members of each family (id, family, n_shingles)."""
    needed = F.ceil(F.greatest(F.sum("n_shingles") / BLOCK_SHINGLES, F.count("*") / BLOCK_DOCUMENTS))
    blocks = families.groupBy("family").agg(needed.alias("blocks"))
    dealt = families.join(blocks, "family").withColumn("part", F.pmod(F.xxhash64("id"), "blocks"))
    dealt = saved(dealt.select("id", "family", "part", "blocks"), "families")
    # The corpus is shuffled once; what follows reads the members' texts only.  They grow with it, so they aren't broadcast.
    texts = saved(docs.join(dealt.select("id").hint("merge"), "id", "left_semi"), "member-texts")
    # The least id of a family stands in all of its blocks and ties them together.
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    heads = dealt.where("id = family and blocks > 1").select("id", "family", every.alias("part"))
    members = dealt.select("id", "family", "part").unionByName(heads).distinct()
    links = saved(_similar_in_blocks(members.select(_block("family", "part").alias("block"), "id"), texts, size, percent), "links")

    # What a large family's blocks have left apart from its head is compared with the other blocks.
    large = dealt.where("blocks > 1")
    if large.isEmpty():
        return links
    groups = connected_components(links).withColumnRenamed("node", "id")
    large = large.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    apart = saved(large.where("component != family"), "apart")
    if apart.isEmpty():
        return links
    asking = apart.groupBy("family", "part").count().select("family", F.col("part").alias("asks"))
    asked = large.join(asking, "family").select(_block("family", "asks", "part").alias("block"), "id")
    askers = apart.withColumn("other", every).select(_block("family", "part", "other").alias("block"), "id")
    more = _similar_in_blocks(asked.unionByName(askers).distinct(), texts, size, percent)
    return links.unionByName(more)


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Group documents linked by chains of similar texts.

    Two texts are linked if their sets of lower-cased word shingles have a
    Jaccard similarity of at least ``percent`` / 100.  Returns one row per
    document: ``id_col``, ``n_shingles`` and ``component_id``, the least id of
    its group.  Documents without words are linked with nothing.  Rows with
    the same id are one node.  Rows without an id are linked with nothing and
    have no component.  An empty table gives an empty result.
    """
    docs = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").alias("text"))
    described = saved(
        docs.mapInArrow(_describe(shingle_words), "id long, n_shingles long, set_key binary, bands array<long>"), "shingles"
    )
    with_id = described.where("id is not null and n_shingles > 0")
    classes = with_id.groupBy("set_key").agg(
        F.min("id").alias("first_id"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands")
    )
    classes = saved(classes, "classes")

    banded = classes.select("first_id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("first_id").alias("head"), F.max("first_id").alias("last")).where("head < last")
    candidates = banded.join(shared, "band").where("first_id != head").select("first_id", "head").distinct()
    families = connected_components(candidates).toDF("first_id", "family")
    members = classes.groupBy("first_id").agg(F.max("n_shingles").alias("n_shingles")).join(families, "first_id")
    links = _confirmed_links(members.withColumnRenamed("first_id", "id"), docs, shingle_words, percent)

    # An id with several texts ties their classes together.
    repeated = with_id.groupBy("id").count().where("count > 1").select("id")
    ties = with_id.join(repeated, "id").join(classes.select("set_key", "first_id"), "set_key").select("id", "first_id")
    groups = connected_components(links.union(ties)).toDF("first_id", "component")
    result = classes.select("set_key", "first_id").join(groups, "first_id", "left")
    result = result.select("set_key", F.coalesce("component", "first_id").alias("component"))
    return (
        described.drop("bands")
        .join(result, "set_key", "left")
        .select(
            F.col("id").alias(id_col),
            "n_shingles",
            F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"),
        )
    )
