"""Each stage of the corpus pipeline on odd rows; all texts are made up for the test."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

PASSAGE = "which of these nine small rivers flows north past the old mill"
STORY = "one grey morning the baker found a letter under the door and read it twice"
ROWS = [
    (1, None), (2, ""), (3, STORY), (3, STORY), (4, STORY), (5, f"Question: {PASSAGE}? Nobody knew."),
    (6, "a walk by the sea " * 20_000), (None, "no id but a text of its own"),
]
KEPT = {
    "quality": [None, 1, 2, 3, 3, 4, 5, 6],
    "toxicity": [None, 1, 2, 3, 3, 4, 5, 6],
    "near_duplicates": [None, 1, 3, 3, 5, 6],
    "decontamination": [None, 1, 2, 3, 3, 4, 6],
    "encoding": [None, 1, 2, 3, 3, 4, 5, 6],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([("q1", PASSAGE), ("q2", None)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES, ids=[name for name, _ in corpus_pipeline.STAGES])
def test_stage_on_odd_rows(spark, folder, name, stage):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string").select(
        "doc_id", F.lit("web").alias("source"), F.lit(None).cast("string").alias("lang"), F.length("text").alias("n_chars"), "text",
        F.lit("extra").alias("label"), F.lit("extra").alias("component_id"),
    )
    found = stage(spark, docs, folder)
    assert sorted((r.doc_id for r in found.select("doc_id").collect()), key=lambda k: k or 0) == KEPT[name]
    if name != "encoding":
        assert found.columns == docs.columns
    assert stage(spark, docs.limit(0), folder).count() == 0
