"""Ready-made corpus jobs over a table folder, each with the settings meant for production."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.llm.decontamination import find_passages, hit_words
from meteolake.llm.fertility import quality_verdicts
from meteolake.llm.host_reputation import judge_urls
from meteolake.llm.html_text import visible_text
from meteolake.llm.lattice_neighbours import near_duplicate_vectors
from meteolake.llm.quality import fit_quality, quality_score
from meteolake.llm.sentencepiece_codec import decode_pieces, encode_pieces
from meteolake.llm.simhash import near_duplicate_groups
from meteolake.llm.token_blocks import read_token_files, write_token_files
from meteolake.llm.token_counts import token_count
from meteolake.llm.toxicity import fit_toxicity, toxicity_score
from meteolake.session import work_dir

GOOD_QUALITY = 0.3
TOXIC = 0.7
SHINGLE_WORDS, MAX_BITS = 3, 2
PASSAGE_WORDS = 10
CONTEXT_TOKENS = 4096
END_OF_DOCUMENT = 2
URL_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(folds: int) -> Column:
    """A document's fold, from a checksum of its id, for keeping rows out of a fit."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def quality_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Quality labels for fitting: a fifth is held out."""
    return _table(spark, folder, "labels").where(fold(5) != 0)


def toxicity_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity labels for fitting: a third is held out."""
    return _table(spark, folder, "labels").where(fold(3) != 1)


def run_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, from a machine fitted on the labels not held out."""
    docs = _table(spark, folder, "documents")
    model = fit_quality(docs, quality_labels(spark, folder))
    scored = docs.select("doc_id", (fold(5) == 0).alias("held_out"), quality_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_QUALITY).cast("int"))


def run_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by rules, else by the reputation of its host."""
    return judge_urls(_table(spark, folder, "pages"), URL_RULES)


def run_vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return near_duplicate_vectors(_table(spark, folder, "embeddings"))


def run_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context window."""
    tokens = token_count("text", tokenizer_path("piece_bpe_32k.model"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    counted = _table(spark, folder, "documents").select("doc_id", size.alias("n_bytes"), tokens.alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def encoded_documents(docs: DataFrame) -> DataFrame:
    """The piece ids of whole documents, and whether they decode to the same text."""
    model = tokenizer_path("piece_bpe_32k.model")
    text = F.coalesce("text", F.lit(""))
    encoded = docs.select("doc_id", text.alias("text"), encode_pieces(text, model).alias("ids"))
    same = decode_pieces("ids", model) == F.col("text")
    return encoded.select("doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"), same.alias("round_trip"))


def run_encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document."""
    return encoded_documents(_table(spark, folder, "documents"))


def run_page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of every page."""
    return _table(spark, folder, "pages").select("page_id", visible_text("html").alias("text"))


def run_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents to files and describe each document as read back."""
    docs = _table(spark, folder, "documents")
    target = work_dir(spark, "token-files")
    files = write_token_files(docs, target, tokenizer_path("word_bpe_49k.json"), END_OF_DOCUMENT, by_word=True)
    return read_token_files(spark, files)


def run_toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, from a machine fitted on the labels not held out."""
    docs = _table(spark, folder, "documents")
    model = fit_toxicity(docs, toxicity_labels(spark, folder))
    scored = docs.select("doc_id", (fold(3) == 1).alias("held_out"), toxicity_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC).cast("int"))


def run_text_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents by fingerprint."""
    return near_duplicate_groups(_table(spark, folder, "documents"), SHINGLE_WORDS, MAX_BITS)


def run_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document consists of benchmark passages, and of which items."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = find_passages(docs, _table(spark, folder, "benchmark"), PASSAGE_WORDS).select("doc_id", "found", hit_words().alias("n_hit"))
    return found.select(
        "doc_id",
        "found.n_words",
        "n_hit",
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "found.items").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def run_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether rules on them and on its tokens keep it."""
    judged = quality_verdicts(_table(spark, folder, "documents"), tokenizer_path("piece_bpe_32k.model"))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select("doc_id", *counts, "base_failed", "kept")
