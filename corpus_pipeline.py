"""A training corpus from raw documents: filter, deduplicate, decontaminate and pack.

Each stage takes the documents that the stage before it kept. All but the last return
documents with their columns as they came; the last returns the pieces of every
remaining document and their places in training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.llm.decontaminate import contamination
from streamtally.llm.neardup import near_duplicates
from streamtally.llm.packing import packed_documents
from streamtally.llm.quality import learn_quality, measured, quality_score, text_statistics
from streamtally.llm.toxicity import TOXIC_SCORE, learn_toxicity, toxicity
from streamtally.session import saved
from streamtally.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is below the threshold."""
    model = learn_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(toxicity(model, docs["text"])["score"] < TOXIC_SCORE)


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely good than poor prose."""
    model = learn_quality(measured(docs), read_table(spark, sf_dir, "labels"))
    return docs.where(quality_score(model, text_statistics(docs["text"])) >= 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id.

    Of rows that repeat an id, one stays; rows without an id all stay.
    """
    gone = near_duplicates(docs).where(~F.col("kept")).select("doc_id").distinct()
    left = docs.join(gone, "doc_id", "left_anti")
    return left.where("doc_id is not null").dropDuplicates(["doc_id"]).unionByName(left.where("doc_id is null")).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any passage of the benchmark. Texts decide, so rows without an id are judged too."""
    keyed = docs.withColumn("text_key", F.xxhash64(F.coalesce("text", F.lit(""))))
    found = contamination(keyed, read_table(spark, sf_dir, "benchmark"), id_col="text_key")
    return keyed.join(found.where("n_hit > 0").select("text_key").distinct(), "text_key", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents in training sequences."""
    return packed_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality classifier", drop_poor),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``, each written before the next reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
