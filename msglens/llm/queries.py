"""The text operators applied to whole tables, each a function of ``(spark, data_dir)``.

They read ``<table>.parquet`` in ``data_dir`` through Spark. Tokenizer files come from the
folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from msglens.llm import hard_negatives as hard_negative_search
from msglens.llm import (
    infill,
    line_dedup,
    lines,
    mixing,
    neighbours,
    quality,
    secrets,
    sharding,
    similar,
    token_files,
    warc,
    word_bpe,
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_and_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's number of word-level BPE tokens and digests of its ids and decoded text."""
    tokenizer = _tokenizer("word_bpe_49k.json")
    tokens = word_bpe.encode(_table(spark, data_dir, "documents"), tokenizer).select("doc_id", "ids")
    return word_bpe.decode(tokens, tokenizer).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's place, length and checksum in the token files of the whole corpus."""
    files = token_files.write_token_files(
        _table(spark, data_dir, "documents"), _tokenizer("byte_bpe_50k.json"), end_id=2
    )
    return token_files.read_token_files(files).select(
        "doc_id", "start", "n_tokens", F.crc32("token_bytes").alias("ids_crc32")
    )


def held_out() -> Column:
    """A quarter of the documents, whose labels are never learnt from."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def labelled_texts(documents: DataFrame, data_dir: str) -> tuple[list[str], list[str], float]:
    """A bounded sample of good and bad texts, and the share of good ones."""
    labels = _table(documents.sparkSession, data_dir, "labels").where(~held_out())
    return quality.sample_texts(documents, labels.select("doc_id", F.col("quality").alias("label")))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learnt from three quarters of the labelled ones."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    model = quality.fit(*labelled_texts(documents, data_dir))
    return quality.score(documents, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each page's record as read back from the archives of all pages."""
    archives = warc.write_archives(_table(spark, data_dir, "pages"))
    return warc.read_archives(archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's credentials by kind; a source is an owner and a document a repository."""
    documents = _table(spark, data_dir, "documents")
    found = secrets.find_secrets(documents, ["doc_id"], owner=F.col("source"), repository=F.col("doc_id"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"] != "opaque")), 256).alias("base_sha256"),
        listed("secrets").alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix takes in which sources weigh 5, 2, 1 in turn."""
    return mixing.mix(_table(spark, data_dir, "documents"), ["doc_id"])


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 contiguous shards of nearly equal size."""
    placed = sharding.balance(_table(spark, data_dir, "documents"), shards=24)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "split"
    )


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's line and word figures, and whether its content share keeps it."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    good, bad, _ = labelled_texts(documents, data_dir)
    judged = lines.apply_rules(lines.judge(documents, lines.fit(good, bad)))
    return judged.select("doc_id", "lines.*", "base_failed", "kept")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth one, by inner product."""
    return neighbours.nearest(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's shingle count and group of documents that share nine tenths of theirs."""
    return similar.similar_groups(_table(spark, data_dir, "documents"))


def unrepeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's line counts and a digest of the lines that no earlier document holds."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(documents).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    )


def infilling_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each document is cut for gap completion, with digests of the new and the restored text."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    return infill.rearrange(documents).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(infill.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of another label that score nearly as high as each hundredth row's positives.

    Every seventh row's label is moved on by one, so that labels don't follow the vectors alone.
    """
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = _table(spark, data_dir, "embeddings").withColumn("label", moved)
    return hard_negative_search.mine(vectors, F.col("vec_id") % 100 == 0)
