"""Running results checked against a sequential replay, for several block sizes.

Results must not depend on how a topic is cut into blocks: tiny blocks exercise the carries
and the two-level prefix merge of the running top-k; large blocks put a topic in one block.
"""

from __future__ import annotations

import pytest

import model
from conftest import plain_rows
from msglens.operators import lateness
from msglens.sources.tables import read_table


@pytest.fixture(scope="module")
def replay(data_dir):
    records = model.load(data_dir, "records")
    return model.running(records, 5)


@pytest.mark.parametrize("block_rows", [4, 1 << 20])
def test_late_records(spark, data_dir, block_rows):
    records = model.distinct_records(model.load(data_dir, "records"))
    by_part = {}
    for r in records:
        if r["timestamp"] is not None:
            by_part.setdefault((r["topic"], r["partition"]), []).append(r)
    expected = []
    for (t, p), rs in by_part.items():
        best = None
        for r in sorted(rs, key=lambda r: r["offset"]):
            ts = model.micros(r["timestamp"])
            if best is not None:
                wm = best - 5_000_000
                start = model.minute_start(ts)
                end = start + 60_000_000
                if end <= wm:
                    expected.append((t, p, r["offset"], ts, start, wm, (wm - end) // 1000))
            best = ts if best is None else max(best, ts)
    got = lateness.late_records(read_table(spark, data_dir, "records"), block_rows=block_rows)
    assert sorted(plain_rows(got)) == sorted(expected)
