"""Corpus-wide line removal against brute force. All texts are made up."""

from __future__ import annotations

import pytest

from msglens.llm import line_dedup

SPACES = " \t\n\x0b\f\r"
LOWER = {i: i + 32 for i in range(65, 91)}
SHARED = "All rights reserved by nobody."
ROWS = [
    (5, f"first own line\n{SHARED}\nÉtude number one"),
    (2, f"\t {SHARED.upper()} \r\nétude number one\n\nshort\n{SHARED}"),
    (2, f"\t {SHARED.upper()} \r\nétude number one\n\nshort\n{SHARED}"),
    (9, f"short\n{SHARED}\n{SHARED}\nshort\n   \n"),
    (9, "another text of a repeated id\nfirst own line"),
    (None, f"{SHARED}\nfirst own line"),
    (7, SHARED),
    (1, None),
    (3, ""),
    (4, "ten chars!\nnine char"),
    (6, "TEN CHARS!\nnine char\n" + "x\n" * 3000 + SHARED),
    (8, "a line twice in one text\na line twice in one text"),
]


def _expected(rows: list[tuple]) -> list[tuple]:
    def key(line: str) -> str:
        return line.strip(SPACES).translate(LOWER)

    held: dict[str, set[int]] = {}
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if doc_id is not None:
                held.setdefault(key(line), set()).add(doc_id)
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if doc_id is None or len(key(x)) < 10 or min(held[key(x)]) == doc_id]
        out.append((doc_id, "\n".join(kept) if text else text, len(lines), len(lines) - len(kept)))
    return sorted(out, key=str)


@pytest.mark.parametrize("frequent", [1, 1000])
def test_lines_stay_only_where_the_first_document_has_them(spark, monkeypatch, frequent):
    monkeypatch.setattr(line_dedup, "FREQUENT_KEYS", frequent)
    docs = spark.createDataFrame([(*r, "kept", 7) for r in ROWS], "doc_id long, text string, line string, n_lines int").repartition(4)
    found = line_dedup.drop_repeated_lines(docs)
    assert found.columns == ["doc_id", "line", "text", "n_lines", "n_dropped"]
    assert sorted([(r.doc_id, r.text, r.n_lines, r.n_dropped) for r in found.collect()], key=str) == _expected(ROWS)


def test_more_documents_can_be_asked_for(spark):
    rows = [(1, "a common line\na rarer line"), (2, "a common line\na rarer line"), (3, "a common line")]
    found = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"), least_docs=3)
    assert {r.doc_id: r.text for r in found.collect()} == {1: rows[0][1], 2: "a rarer line", 3: ""}


def test_no_documents(spark):
    assert line_dedup.drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
