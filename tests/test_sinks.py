"""Name-ordered rewrites: each file covers its own range of lookup names."""

from __future__ import annotations

import glob
import os
import tempfile

import pyarrow.parquet as pq

from conftest import data_root, rows_of
from stockflow.sources.sinks import read_back, write_clustered
from stockflow.sources.tables import scan_table


def _name_ranges(folder: str, column: str) -> list[tuple[str, str]]:
    ranges = []
    for path in sorted(glob.glob(os.path.join(folder, "part-*.parquet"))):
        meta = pq.ParquetFile(path).metadata
        if meta.num_rows == 0:
            continue
        idx = meta.schema.to_arrow_schema().get_field_index(column)
        stats = [meta.row_group(i).column(idx).statistics for i in range(meta.num_row_groups)]
        ranges.append((min(s.min for s in stats), max(s.max for s in stats)))
    return ranges


def test_write_clustered_gives_disjoint_name_ranges(spark):
    goods = scan_table(spark, data_root("sf0.01"), "goods")
    out = os.path.join(tempfile.mkdtemp(prefix="stockflow-sorted-"), "goods")
    write_clustered(goods.filter("name IS NOT NULL"), out, ["name"], partitions=4)
    ranges = _name_ranges(out, "name")
    assert len(ranges) >= 2
    for (lo1, hi1), (lo2, hi2) in zip(ranges, ranges[1:]):
        assert lo1 <= hi1 < lo2 <= hi2
    back = read_back(spark, out, "goods")
    assert rows_of(back) == rows_of(goods.filter("name IS NOT NULL"))
