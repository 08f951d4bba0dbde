"""From raw documents to training tokens, stage by stage.

Each stage is a function of ``(spark, docs, data_dir)``. All but the last return the columns of
``docs``; the last returns token ids. ``run`` writes every stage's result as Parquet under
``spark.checkpoint.dir`` and reads it back for the next one, so a lost executor never repeats an
earlier stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msglens.llm import mixing, quality, secrets, similar, word_bpe
from msglens.llm.queries import labelled_texts
from msglens.llm.tables import stored


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that compress like bad labelled ones; without labels all stay."""
    model = quality.fit(*labelled_texts(docs, data_dir))
    if not model.good:
        return docs
    return quality.score(docs, model, into="_quality").where(F.col("_quality") >= 0.7).select(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of similar ones.

    Similar documents share four fifths of their five-word shingles, so copies with a few changed
    words are found too. Rows that repeat an id are one document; rows without an id stay.
    """
    found = similar.similar_groups(docs, words=5, similarity=0.8, count_links=False)
    groups = stored(found.where("doc_id IS NOT NULL").select("doc_id", "component_id"), "similar-groups")
    first = groups.where("component_id = doc_id").select("doc_id")
    repeated = first.groupBy("doc_id").count().where("count > 1")
    others = groups.where("component_id <> doc_id").select(F.col("doc_id").alias("id")).union(repeated.select("doc_id"))
    # Only rows that may have to go take part in the join; all other texts stay where they are.
    marked = docs.withColumn("_in_group", similar.may_be_in("doc_id", others) & F.col("doc_id").isNotNull())
    once = marked.where("_in_group").join(first.distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return marked.where("NOT _in_group").unionByName(once).select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace live-looking credentials in the texts; copied examples and all documents stay."""
    marked = docs.withColumn("_text_hash", F.xxhash64("text"))
    keys = ("doc_id", "_text_hash")
    found = secrets.find_secrets(marked, list(keys), owner=F.col("source"), repository=F.col("doc_id"))
    masked = secrets.mask_live(marked, found, keys)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Bring the sources to their target weights: each document as often as the mix takes it.

    A document of which the mix takes less than half goes. Rows with the same id and text stay
    equally often, as often as the mix takes them on average.
    """
    marked = docs.withColumn("_text_hash", F.xxhash64("text"))
    taken = mixing.mix(marked, ["doc_id", "_text_hash"]).where("size > 0").groupBy("doc_id", "_text_hash").agg(
        F.round(F.avg(F.col("taken") / F.col("size"))).cast("int").alias("_times")
    )
    times = taken.where("_times > 0").select(F.col("doc_id").alias("_id"), F.col("_text_hash").alias("_hash"), "_times")
    mixed = marked.join(times, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text_hash") == F.col("_hash")))
    return mixed.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_times"))).select(*docs.columns)


def encode_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every text, in the folder's word-level vocabulary."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokens = word_bpe.encode(docs.select("doc_id", "source", "lang", "text"), tokenizer)
    return tokens.select("doc_id", "source", "lang", F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("quality", keep_good_text),
    ("near duplicates", keep_one_of_similar),
    ("secrets", mask_secrets),
    ("source mix", mix_sources),
    ("tokens", encode_text),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` in ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
