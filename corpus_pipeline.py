"""From raw documents to token ids: drop bad, toxic, repeated and leaked texts, then encode.

Each stage takes the documents that the one before it kept. ``run`` writes every stage's result as
Parquet under the shared checkpoint folder, so a later stage never repeats an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.llm import corpus_reports as reports
from meteolake.llm.decontamination import find_passages
from meteolake.llm.quality import fit_quality, quality_score
from meteolake.llm.simhash import near_duplicate_groups
from meteolake.llm.toxicity import fit_toxicity, toxicity_score
from meteolake.session import work_dir


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents of good quality, by a machine fitted on labelled ones."""
    model = fit_quality(docs, reports.quality_labels(spark, sf_dir))
    return docs.where(quality_score(model) >= reports.GOOD_QUALITY)


def keep_civil(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that aren't toxic, by a machine fitted on labelled ones."""
    model = fit_toxicity(docs, reports.toxicity_labels(spark, sf_dir))
    return docs.where(toxicity_score(model) < reports.TOXIC)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group.

    Rows that share an id are one document and stay together; rows without an id stay.
    """
    groups = near_duplicate_groups(docs, reports.SHINGLE_WORDS, reports.MAX_BITS)
    repeats = groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id")
    return docs.join(repeats, "doc_id", "left_anti").select(docs.columns)


def keep_unleaked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents without any benchmark passage."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    found = find_passages(docs.withColumn("given", F.struct("*")), items, reports.PASSAGE_WORDS)
    return found.where(F.size("found.spans") == 0).select("given.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode what is left."""
    return reports.encoded_documents(docs)


STAGES = [
    ("quality", keep_good),
    ("toxicity", keep_civil),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", keep_unleaked),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    folder = work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
