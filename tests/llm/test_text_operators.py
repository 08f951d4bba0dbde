"""Text operators against brute force, exact round trips and the tokenizers library.

All texts, names and credentials here are made up for the tests.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from msglens.llm import lines, mixing, neighbours, quality, secrets, sharding, similar, token_files, warc, word_bpe
from msglens.llm.pieces import PieceIds, part_marks
from msglens.llm.tables import text_slices

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, source string, ids string, score string, n string, token string"


def _prose(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(1, 6))) for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(5)
    base = _prose(rng, 120)
    near = [base.replace(" ", "  ", k).replace(base.split()[10 * k], "changed", 1) for k in range(1, 6)]
    odd = [None, "", " \n\t ", "one", "ONE", "two words", "three little words", "Σίσυφος ΟΔΟΣ é İ　x", "a\x1cb . , ,.", "x" * 5000,
           "<|endoftext|> it's <|startoftext|>", " lead  and trail \n", "\x00 zero\n\nline", _prose(rng, 20_000)]
    return [*odd, base, base, base.upper(), *near, *[_prose(rng, rng.randint(1, 60)) for _ in range(40)]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Ids rise against the order of the rows; the other columns have names that operators use."""
    rows = [(1000 - i, t, (None, "b", "a", "b")[i % 4], "x", "y", "z", "w") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("doc_id < 0")


@pytest.fixture(scope="module")
def by_id(texts) -> dict[int, str]:
    return {1000 - i: t or "" for i, t in enumerate(texts)}


def _file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_word_tokens_equal_the_library(docs, empty, by_id):
    path = _file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    rows = word_bpe.decode(word_bpe.encode(docs, path), path).collect()
    assert len(rows) == len(by_id)
    for row in rows:
        ids = library.encode(by_id[row.doc_id], add_special_tokens=False).ids
        assert row.ids == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)
    assert word_bpe.encode(empty, path).count() == 0


def test_packing_is_exact_for_any_width():
    rng = np.random.default_rng(1)
    for ids in (
        np.zeros(0), np.zeros(500), np.array([2**64 - 1, 2**60, 2**60 - 1, 0, 1], dtype=np.uint64),
        (rng.integers(0, 2**63, 5000, dtype=np.uint64) >> rng.integers(0, 63, 5000).astype(np.uint64)),
    ):
        packed = token_files.pack(ids)
        assert np.array_equal(token_files.unpack(packed), ids.astype(np.uint64))
    assert len(token_files.pack(np.zeros(600)).words) == 10


def test_token_files_give_back_every_id(docs, empty, by_id):
    path = _file("byte_bpe_50k.json")
    library, start = Tokenizer.from_file(path), 0
    found = {r.doc_id: r for r in token_files.read_token_files(token_files.write_token_files(docs, path, end_id=2)).collect()}
    for doc_id in sorted(by_id):
        ids = [*library.encode(by_id[doc_id], add_special_tokens=False).ids, 2]
        row = found[doc_id]
        assert (row.start, row.n_tokens) == (start, len(ids))
        assert np.frombuffer(row.token_bytes, "<u4").tolist() == ids
        start += len(ids)
    assert token_files.read_token_files(token_files.write_token_files(empty, path, end_id=2)).count() == 0


def test_archives_are_read_alike_in_ranges_of_any_size(spark, docs, empty, by_id):
    pages = docs.select(F.col("doc_id").alias("page_id"), F.concat(F.lit("http://made.up/ä?\r\n"), "source").alias("url"), F.col("text").alias("html"))
    archives = warc.write_archives(pages)
    whole = sorted(map(tuple, warc.read_archives(archives).collect()), key=str)
    assert whole == sorted(map(tuple, warc.read_archives(archives, range_bytes=700).collect()), key=str)
    first: dict[str, int] = {}
    for page_id, text in by_id.items():
        first[text] = min(page_id, first.get(text, page_id))
    assert len(whole) == len(by_id)
    for page_id, _, kind, refers_to, size, digest, payload in whole:
        data = by_id[page_id].encode()
        original = first[by_id[page_id]]
        assert (size, digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert (kind, refers_to) == (("response", None) if original == page_id else ("revisit", original))
        assert payload is None if refers_to else bytes(payload) == data
    assert warc.read_archives(warc.write_archives(pages.where("page_id < 0"))).count() == 0


def test_a_damaged_record_costs_only_itself():
    members = [gzip.compress(f"WARC/1.1\r\n{k}".encode() * 50, mtime=0) for k in range(4)]
    members[1] = members[1][:20] + b"\x00" * 9 + members[1][29:]
    file = pa.PythonFile(pa.BufferReader(b"".join(members) + b"\x1f\x8b\x08junk"))
    records = list(warc.read_range(file, 0, file.size()))
    assert [r[10:11] for r in records] == [b"0", b"2", b"3"]


def test_quality_scores_on_held_out_texts(spark, docs, empty):
    rng = random.Random(3)
    make = {1: lambda: _prose(rng, 80).capitalize() + ".", 0: lambda: " ".join(f"{w}###" for w in _prose(rng, 80).split())}
    model = quality.fit(*[[make[k]() for _ in range(150)] for k in (1, 0)], good_share=0.5)
    scorer = quality.Scorer(model)
    assert sum((scorer.score(make[k]()) >= 0.5) == bool(k) for k in (0, 1) for _ in range(50)) >= 95
    rows = quality.score(docs, model).collect()
    assert len(rows) == docs.count() and all(0 <= r.score <= 1 for r in rows)
    assert quality.Scorer(quality.fit([], ["x"])).score("any") == 0.5
    labels = spark.createDataFrame([(997, 1), (996, 0), (1000, 1), (999, 0), (995, None), (5, 1)], "doc_id long, label int")
    assert quality.sample_texts(docs, labels) == (["one"], ["ONE"], 0.5)
    assert quality.sample_texts(empty, labels) == ([], [], 0.0)


def _shingles(by_id: dict[int, str], size: int) -> dict[int, set[tuple[str, ...]]]:
    upper = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    sets = {}
    for doc_id, text in by_id.items():
        words = WORD.findall(text.translate(upper))
        sets[doc_id] = {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
    return sets


def _groups(by_id: dict[int, str], size: int = 3, percent: int = 90) -> dict[int, tuple[int, int]]:
    sets = _shingles(by_id, size)
    group = {d: d for d in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[d]] == group[d] for d in sets):
            break
    return {d: (len(sets[d]), group[d]) for d in sets}


def test_similar_groups_equal_brute_force(docs, empty, by_id):
    rows = similar.similar_groups(docs.union(docs.where("doc_id > 990"))).distinct().collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == _groups(by_id)
    assert similar.similar_groups(empty).count() == 0


def test_chains_of_near_copies_are_one_group(spark):
    """Each text shares nine tenths with the next one, but the ends are far apart."""
    words = _prose(random.Random(9), 400).split()
    rows = [(k, " ".join(words[3 * k : 3 * k + 150])) for k in range(60)]
    found = similar.similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {d: g for d, (_, g) in _groups(dict(rows)).items()}
    assert {r.component_id for r in found} == {0}


def test_links_are_counted_once_for_every_similar_set(spark, monkeypatch):
    """Near copies of one made-up text: some pairs are similar, others only through a third."""
    monkeypatch.setattr(similar, "BLOCK_MEMBERS", 9)
    monkeypatch.setattr(similar, "BLOCK_SHINGLES", 16)
    rng = random.Random(6)
    base, rows = _prose(rng, 300).split(), []
    for k in range(60):
        words = list(base)
        for at in rng.sample(range(0, 300, 10), k % 6):
            words[at] = f"changed{k % 2}"
        rows.append((k, " ".join(words)))
    sets = _shingles(dict(rows), 3)
    different = set(map(frozenset, sets.values()))
    expected = {d: sum(s != o and 10 * len(s & o) >= 9 * len(s | o) for o in different) for d, s in sets.items()}
    found = similar.similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.n_links for r in found} == expected
    assert 0 < min(expected.values()) < max(expected.values()) == len(different) - 1


def test_copies_with_a_few_changed_words_leave_the_corpus(spark):
    """Copies of made-up texts, with one to twelve of 200 words changed."""
    rng = random.Random(8)
    rows = []
    for k in range(12):
        words = _prose(rng, 200).split()
        rows.append((2 * k, " ".join(words)))
        for at in rng.sample(range(200), k + 1):
            words[at] = "changed"
        rows.append((2 * k + 1, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    expected = _groups(dict(rows), 5, 80)
    found = similar.similar_groups(docs, words=5, similarity=0.8).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected
    kept = {r.doc_id for r in corpus_pipeline.keep_one_of_similar(spark, docs, "").collect()}
    assert kept == {g for _, g in expected.values()}
    assert len(kept) < len({g for _, g in _groups(dict(rows)).values()})


def test_secrets_and_their_owners(spark, empty):
    key, rare = "0123456789abcdef" * 2, "Zx9-Qw8_Er7Ty6Ui5Op4As3"
    rows = [(k, f"é token = '{key}' AKIA{'B' * 14}", f"owner{k}") for k in range(6)]
    rows += [(6, f"key {rare} and PASSWORD:short api_key=abcdefghijkl", None), (7, None, "x"), (8, "", "x"), (9, f"{'e' * 15} {'e' * 16}", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = secrets.find_secrets(docs, ["doc_id"], F.col("source"), F.col("doc_id"))
    got = {r.doc_id: [(s.kind, s.start, s.end, s.owners, s.live) for s in r.secrets] for r in found.collect()}
    assert got[0] == [("assign", 2, 43, 6, False), ("hex", 11, 43, 6, False), ("access", 45, 63, 6, False)]
    assert got[6] == [("opaque", 4, 27, 1, True), ("assign", 47, 67, 1, True)]
    assert (got[7], got[8], got[9]) == ([], [], [("hex", 16, 32, 1, True)])
    masked = {r.doc_id: r.text for r in secrets.mask_live(docs, found).collect()}
    assert masked[0] == rows[0][1] and masked[7] is None
    assert masked[6] == "key [removed] and PASSWORD:short api_key=[removed]"
    assert secrets.find_secrets(empty, ["doc_id"], F.col("source"), F.col("doc_id")).count() == 0


def test_mix_meets_its_targets(docs, empty, by_id):
    rows = mixing.mix(docs, ["doc_id", "source"], source="source", block_words=64).collect()
    assert {r.doc_id: r["size"] for r in rows} == {d: len(WORD.findall(t)) for d, t in by_id.items()}
    taken: dict[str | None, int] = {}
    for r in rows:
        assert 0 <= r.taken <= 3 * r["size"]
        taken[r.source] = taken.get(r.source, 0) + r.taken
    for r in rows:
        assert taken[r.source] == int(r.target) and r.target <= 3 * r.source_size
    assert abs(sum(taken.values()) - sum(r["size"] for r in rows)) <= len(taken)
    assert sorted(rows) == sorted(mixing.mix(docs.repartition(5), ["doc_id", "source"], source="source", block_words=64).collect())
    assert mixing.mix(empty, ["doc_id"]).count() == 0


def test_shards_are_balanced_and_gapless(docs, empty, by_id):
    rows = sharding.balance(docs.where("doc_id <> 987"), shards=4).collect()
    sizes, slots = [0] * 4, [[] for _ in range(4)]
    for r in rows:
        data = by_id[r.doc_id].encode()
        assert (r["size"], r.text_crc32) == (len(data) + 8, zlib.crc32(data))
        sizes[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots)
    assert max(sizes) - min(sizes) <= 2 * max(r["size"] for r in rows)
    assert sharding.balance(empty, shards=4).count() == 0


def test_line_figures_equal_brute_force(docs, empty, by_id):
    model = lines.fit(["A good line.\nAnd another one here."] * 3, ["### | ###\n### | ###"] * 3)
    for row in lines.apply_rules(lines.judge(docs, model)).collect():
        text = by_id[row.doc_id]
        words = WORD.findall(text)
        runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        again = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(8)} if len(words) < 2000 else set()
        used = [line for line in text.split("\n") if WORD.search(line)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(used) - len(set(used)), len(again))
        assert tuple(row.lines)[:5] == expected
        assert not (row.kept and len(words) < 20)
    assert lines.judge(empty, model).count() == 0


def test_viterbi_equals_trying_every_labelling():
    rng = np.random.default_rng(2)
    text = np.repeat([0, 1, 2], [5, 1, 3])
    features = rng.normal(size=(len(text), lines.FEATURES))
    model = lines.Model(rng.normal(size=lines.FEATURES), rng.normal(size=(2, 2)))
    found = lines.decode(lines.Lines(text, np.ones(9), np.zeros(9), np.zeros(9), features), model)
    for t in range(3):
        rows = np.flatnonzero(text == t)
        options = [[(code >> k) & 1 for k in range(len(rows))] for code in range(2 ** len(rows))]

        def value(labels: list[int], rows: np.ndarray = rows) -> float:
            own = sum(features[r] @ model.weights * label for r, label in zip(rows, labels, strict=True))
            return own + sum(model.steps[a, b] for a, b in zip(labels, labels[1:], strict=False))

        assert list(found[rows]) == max(options, key=value)


def test_nearest_vectors_reach_high_recall(spark):
    rng = np.random.default_rng(4)
    points = rng.normal(size=(3000, 16)).astype(np.float32)
    points[:400] = points[0]  # a large group of equal vectors
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    bad = [(3000, None), (3001, [0.0] * 16), (3002, [None] * 16), (3003, [float("nan")] * 16), (3004, [1.0]), (None, [1.0] * 16), (3020, [])]
    table = spark.createDataFrame([*rows, *bad], "vec_id long, embedding array<float>")
    found: dict[int, list] = {}
    for r in neighbours.nearest(table, F.col("vec_id") % 20 == 0, k=10).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    exact, hits = points.astype(np.float64), 0
    assert sorted(found) == list(range(0, 3000, 20))
    for query, near in found.items():
        scores = (exact * exact[query]).sum(axis=1)
        order = [i for i in np.lexsort((np.arange(3000), -scores)) if i != query][:10]
        hits += len({i for i, _ in near} & set(order))
        assert all(score == pytest.approx(scores[i], abs=1e-12) for i, score in near)
    assert hits >= 0.9 * 10 * len(found)
    assert neighbours.nearest(table.where("vec_id < 0"), F.col("vec_id") % 20 == 0, k=10).count() == 0
    few = neighbours.nearest(table.where("vec_id < 5"), F.col("vec_id") == 0, k=10).collect()
    assert [r.vec_id for r in few] == [1, 2, 3, 4]


def test_random_changes_to_one_text_are_not_compared_pair_by_pair(spark, monkeypatch):
    """Copies of one made-up text, each with other words changed: near to each other, yet not linked."""
    rng = random.Random(12)
    base = _prose(rng, 400).split()
    rows = []
    for k in range(300):
        words = list(base)
        for at in rng.sample(range(400), 6):
            words[at] = f"changed{k}x{at}"
        rows.append((k, " ".join(words)))
    rows += [(1000, rows[7][1] + " end"), (1001, " ".join(base))]
    asked = []
    distances = similar.distances

    def counted(docs, pairs, *args, **kinds):
        asked.append(pairs.select("a", "b").distinct().count())
        return distances(docs, pairs, *args, **kinds)

    monkeypatch.setattr(similar, "distances", counted)
    found = {r.doc_id: r for r in similar.similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert sum(asked) < 12 * len(rows)
    sets = {k: {tuple(words[i : i + 3]) for i in range(len(words) - 2)} for k, words in ((k, t.split()) for k, t in rows)}
    degree = {k: sum(100 * len(s & o) >= 90 * len(s | o) for j, o in sets.items() if j != k) for k, s in sets.items()}
    assert {k: r.n_links for k, r in found.items()} == degree
    assert degree[1001] > 100 and found[1000].component_id == found[7].component_id


def test_known_pieces_are_looked_up_one_by_one():
    """A text costs the pieces it holds, however many are remembered from earlier texts."""

    class Remembered(dict):
        def __iter__(self):
            raise AssertionError("went through all remembered pieces")

    asked = []
    pieces = PieceIds(lambda new: asked.extend(new) or [p.encode() for p in new], most_chars=4)
    assert pieces.join(["ab", "cd"]) == pieces.join(["ab"]) + pieces.join(["cd"])
    pieces.learn({"ef"})
    pieces._older = Remembered(pieces._older)
    assert pieces.join(["ab", "gh"]) == b"abgh"
    assert sorted(asked) == ["ab", "cd", "ef", "gh"]


def test_long_texts_are_scanned_one_megabyte_at_a_time():
    batch = pa.RecordBatch.from_pydict({"text": ["x" * 600_000] * 3})
    assert [rows.num_rows for rows in text_slices(batch, "text")] == [1, 1, 1]


def test_the_slots_of_a_mix_are_drawn_once(spark):
    docs = spark.createDataFrame([(1, "a", "some made-up words"), (2, "b", "and more")], "doc_id long, source string, text string")
    plan = mixing.mix(docs, ["doc_id"])._jdf.queryExecution().executedPlan().toString()
    assert "Range (" not in plan and plan.count("Window [") <= 2


def test_short_words_merge_as_long_ones_do(monkeypatch):
    with open(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", encoding="utf-8") as file:
        tokenizer = word_bpe.WordBpe(file.read())
    words = [w.encode() for w in ("a", "banana", "tattletale", "aaaaaaaa", "übergrößenträger", "mississippi" * 4)]
    short = [tokenizer.merge_word(w) for w in words]
    monkeypatch.setattr(word_bpe, "_SHORT", 0)
    assert short == [tokenizer.merge_word(w) for w in words]


def test_marks_are_parted_where_all_follow_a_letter_or_digit():
    assert part_marks("one, two 3.", "|") == "one|, two 3|."
    assert part_marks(".start, end", "|") == "|.start|, end"
    for clustered in ("one ...", "a_.", "what?.", "a, b ,c", "\n."):
        assert part_marks(clustered, "|") == clustered
