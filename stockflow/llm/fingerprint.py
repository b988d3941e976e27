"""Document fingerprints that stay close when a text is edited.

The digest counts hashed byte triplets in buckets and keeps, for each bucket,
only the quartile that its count falls in, next to a code for the length.
Triplets take bytes a few places apart, which tells texts of one language
apart better than adjacent letters do.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1024
GAPS = (0, 3, 7)
# Documents of a range at least; more than a few ranges for each shuffle partition would gain nothing.
RANGE_DOCUMENTS, RANGES_PER_PARTITION = 2048, 4
_VALUES = np.random.default_rng(7).integers(0, BUCKETS, (3, 256), dtype=np.uint16)
# The steps between a length's codes, as a ratio; a quarter of the length scale counts as much as all buckets.
LENGTH_STEP = 1.15


def fingerprint(text: str) -> str:
    """A digest in hexadecimal: one byte for the length, then two bits per bucket."""
    data = np.frombuffer(text.encode(), np.uint8)
    length = min(255, int(np.log1p(len(data)) / np.log(LENGTH_STEP)))
    data = np.pad(data, (0, max(0, GAPS[-1] + 1 - len(data)))) if len(data) else data
    n = max(len(data) - GAPS[-1], 0)
    hashed = np.zeros(n, np.uint16)
    for values, gap in zip(_VALUES, GAPS, strict=True):
        hashed ^= values[data[gap : gap + n]]
    counts = np.bincount(hashed, minlength=BUCKETS)
    cuts = [BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]
    quartiles = np.partition(counts, cuts)[cuts]
    codes = (counts[:, None] > quartiles).sum(axis=1)
    pairs = np.stack([codes >> 1, codes & 1], axis=1).astype(bool)
    return f"{length:02x}{np.packbits(pairs).tobytes().hex()}"


def likeness(a: str, b: str) -> float:
    """How alike two fingerprints are: 1 for equal ones, 0 for the greatest difference."""
    if a == b:
        return 1.0
    codes = []
    for digest in (a, b):
        bits = np.unpackbits(np.frombuffer(bytes.fromhex(digest[2:]), np.uint8)).reshape(-1, 2)
        codes.append(2 * bits[:, 0].astype(np.int64) + bits[:, 1])
    apart = np.abs(codes[0] - codes[1]).sum() / (3 * BUCKETS)
    lengths = min(abs(int(a[:2], 16) - int(b[:2], 16)) / 255, 1.0)
    return float(max(0.0, 1 - apart - lengths / 4))


def edited_text(text: str, following: str) -> str:
    """``text`` with its second half replaced by as much of the start of ``following``."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def _compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (part, visits, id, text) in order: each is compared with the next of its part; visitors only serve as next."""
    names = ["id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    before = None
    for batch in batches:
        rows = []
        for part, visits, doc, text in zip(*(c.to_pylist() if i < 3 else c for i, c in enumerate(batch.columns)), strict=True):
            text = text.as_py() or ""
            own = fingerprint(text)
            if before and before[0] == part and not before[1]:
                _, _, last_doc, last_text, last = before
                edited = edited_text(last_text, text)
                changed = fingerprint(edited)
                sha = sha256(edited.encode()).hexdigest()
                rows.append((last_doc, len(last_text), sha, last, changed, likeness(last, changed), likeness(last, own)))
            before = (part, visits, doc, text, own)
        if rows:
            columns = [pa.array(c) for c in zip(*rows, strict=True)]
            columns[0] = columns[0].cast(pa.int64())
            yield pa.record_batch(columns, names=names)


def compare_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint each document, an edited version of it, and its neighbour.

    The neighbour is the next document in descending id; the last one's is the
    first.  The edited version has its second half replaced by as much of the
    neighbour's start.  Returns per document ``id_col, n_chars,
    edited_sha256, fingerprint, edited_fingerprint`` and the likeness of its
    own fingerprint to the edited text's (``near_edited``) and to the
    neighbour's (``near_next``).  A null text counts as empty.  Rows without an
    id come last, and rows with equal ids in order of their texts.  A lone
    document is its own neighbour.
    """
    key = F.coalesce(F.col(f"`{id_col}`").cast("long"), F.lit(-(2**63)))
    keys = docs.select(key.alias("key"))
    count, top = keys.agg(F.count("*"), F.max("key")).first()
    most = RANGES_PER_PARTITION * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = min(-(-count // RANGE_DOCUMENTS), most) or 1
    # Ids that part the documents into ranges; each is the highest of its range.
    shares = [i / parts for i in range(1, parts)]
    tops = keys.agg(F.percentile_approx("key", shares, 20 * most)).first()[0] if parts > 1 else []
    tops = np.unique(np.array(tops, np.int64))

    @F.pandas_udf("array<struct<part: int, visits: int>>")
    def places(keys: pd.Series) -> pd.Series:
        """The range of each document, and those where it follows the last one."""
        own = np.searchsorted(tops, keys.to_numpy(), "left")
        visits = np.searchsorted(tops, keys.to_numpy(), "right")
        out = []
        for key, part, after in zip(keys, own, visits, strict=True):
            here = [{"part": part, "visits": 0}]
            if after > part:
                here.append({"part": after, "visits": 1})
            if key == top:
                here.append({"part": 0, "visits": 2})
            out.append(here)
        return pd.Series(out)

    rows = docs.select(key.alias("key"), F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").alias("text"))
    placed = rows.select(F.inline(places("key")), "key", "id", "text").repartition("part")
    ordered = placed.sortWithinPartitions("part", "visits", F.desc("key"), "text").select("part", "visits", "id", "text")
    schema = (
        "id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double"
    )
    return ordered.mapInArrow(_compare_neighbours, schema).withColumnRenamed("id", id_col)
