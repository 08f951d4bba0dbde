"""Gap-completion texts: exact cuts and round trips. All texts are made up."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from msglens.llm import infill

TEXTS = [
    None, "", "\n", "one line", "one line\n", "\n\nblank lines\n\n", "zwei\nZeilen ü\n日本語\n😀 end", "a <P> mark\nin it", "<S>", "x<M",
    "<\nS>\n<M\n>", *["\n".join("w" * (k % 7) for k in range(n)) for n in (7, 8, 9, 64, 65, 700, 30_000)],
]


def _expected(doc_id: int | None, text: str, percent: int) -> tuple:
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    a, b, share, order = (int(digest[k : k + 8], 16) for k in (0, 8, 16, 24))
    low, high = sorted((a % (len(lines) + 1), b % (len(lines) + 1)))
    prefix, middle, suffix = "".join(lines[:low]), "".join(lines[low:high]), "".join(lines[high:])
    if not text or re.search("<[PSM]>", text) or share % 100 >= percent:
        return len(lines), "plain", None, None, text
    if order % 100 < 50:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_cuts_and_round_trips_are_exact(spark):
    rows = [(None if k % 23 == 22 else k // 2 * 7, TEXTS[k % len(TEXTS)], "clash", 1) for k in range(90)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, whole string, n int").repartition(3)
    for percent in (100, 40):
        found = infill.rearrange(docs, percent=percent).withColumn("again", infill.restored(F.col("output"), F.col("form"))).collect()
        assert len(found) == len(rows)
        for r in found:
            text = r.text or ""
            assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == _expected(r.doc_id, text, percent)
            assert (r.again, r.whole) == (text, "clash")
    assert infill.rearrange(docs.where("false")).count() == 0


def test_skip_list_offsets_equal_running_sums():
    rng = random.Random(3)
    for n in (0, 1, 7, 8, 9, 63, 64, 65, 513, 5000):
        widths = [rng.randint(1, 90) for _ in range(n)]
        lanes = infill.UnitList(widths)
        for rank in {0, n, n // 2, *[rng.randint(0, n) for _ in range(20)]}:
            assert lanes.offset(rank) == sum(widths[:rank])
    assert len(infill.UnitList([1] * 5000).lanes) == 5
