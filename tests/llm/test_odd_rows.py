"""Missing and repeated ids, large groups of copies, and the digests that whole-table queries return.

All texts, names and credentials here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from msglens.llm import neighbours, quality, queries, sharding


def _words(rng: random.Random, letters: str, n: int) -> str:
    return " ".join("".join(rng.choices(letters, k=5)) for _ in range(n))


def test_the_end_of_a_labelled_text_is_learnt():
    rng = random.Random(2)
    phrases = {1: [_words(rng, "abcdef", 6) for _ in range(40)], 0: [_words(rng, "uvwxyz", 6) for _ in range(40)]}

    def ending(label: int) -> str:
        return " ".join(rng.choices(phrases[label], k=20))

    def labelled(label: int) -> str:  # the first 6,000 characters tell nothing
        return _words(rng, "mnop", 1000) + " " + ending(label)

    model = quality.fit(*[[labelled(k) for _ in range(60)] for k in (1, 0)])
    scorer = quality.Scorer(model)
    assert all((scorer.score(ending(k)) > 0.5) == bool(k) for k in (0, 1) for _ in range(30))


def test_neighbours_count_repeated_rows_once(spark):
    points = np.random.default_rng(6).normal(size=(200, 8))
    rows = [(i, p.tolist()) for i, p in enumerate(points) for _ in range(12)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(4)
    found = defaultdict(list)
    for r in neighbours.nearest(table, F.col("vec_id") % 20 == 0, k=10, searched=1.0).orderBy("query_id", "rank").collect():
        found[r.query_id].append(r.vec_id)
    for query in range(0, 200, 20):
        order = np.lexsort((np.arange(200), -(points @ points[query])))
        assert found[query] == [i for i in order if i != query][:10]


def test_shards_say_which_texts_they_split(spark):
    rng = random.Random(9)
    texts = [_words(rng, "abcdefgh", 20) for _ in range(300)]
    texts += [f"few copies {k}" for k in range(60) for _ in range(4)] + ["many copies of one text"] * 900
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    rows = sharding.balance(docs, shards=6).collect()
    shards, sizes, marks = defaultdict(set), Counter(), {}
    for r in rows:
        shards[texts[r.doc_id]].add(r.shard)
        sizes[r.shard] += r["size"]
        marks[texts[r.doc_id]] = r.split
    assert {t for t, held in shards.items() if len(held) > 1} == {t for t, split in marks.items() if split} == {texts[-1]}
    assert max(sizes.values()) - min(sizes.values()) <= 0.1 * sum(sizes.values()) / 6


DOCUMENT = "doc_id long, text string, source string, lang string, n_chars long"


def test_documents_without_or_with_repeated_ids_pass_the_stages(spark):
    secret = "password=Zx9Qw8Er7Ty6Ui5O"
    texts = [(None, f"a {secret}"), (None, "b c d"), (1, f"b {secret}"), (1, f"b {secret}"), (1, "other words"), (2, None), (3, "")]
    docs = spark.createDataFrame([(i, t, "web", "en", len(t or "")) for i, t in texts], DOCUMENT)
    masked = corpus_pipeline.mask_secrets(spark, docs, "")
    assert masked.columns == docs.columns
    want = [(i, t and t.replace(secret.split("=")[1], "[removed]")) for i, t in texts]
    assert Counter((r.doc_id, r.text) for r in masked.collect()) == Counter(want)
    mixed = corpus_pipeline.mix_sources(spark, docs, "")  # one source: every document with words once
    assert mixed.columns == docs.columns
    assert Counter((r.doc_id, r.text) for r in mixed.collect()) == Counter(t for t in texts if t[1])


def test_secret_digests_equal_brute_force(spark, tmp_path):
    rng = random.Random(12)
    parts = ["api_key", "apikey", "TOKEN", "ſecret", "secret", "passwd", ":", "=", " ", "'", '"', "é", "AKIA", "\n", "A1B2C3D4E5F6G7", "0f9e8d7c6b5a4321", "abc", "/x+y."]
    texts = [None, "", *["".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(400)]]
    rows = [(i, t, f"s{i % 7}") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    name = "(?:" + "|".join("".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in word) for word in ("password", "passwd", "secret", "token", "api_key", "apikey")) + ")"
    assign = re.compile(name + r"""["']?[ ]*[:=][ ]*["']?([A-Za-z0-9+/_.=-]+)""")
    got = {r.doc_id: r for r in queries.secret_spans(spark, str(tmp_path)).collect()}
    assert len(got) == len(rows)
    for i, text, _ in rows:
        spans = [(m.start(), 0, m.end(), "assign") for m in assign.finditer(text or "") if len(m[1]) >= 12]
        spans += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 18]
        spans += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 16]
        listed = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(spans))
        assert got[i].base_sha256 == hashlib.sha256(listed.encode()).hexdigest(), text
        assert [got[i].n_assign, got[i].n_access, got[i].n_hex] == [sum(s[1] == k for s in spans) for k in range(3)]
