"""Jobs that apply the operators to the tables of a data folder.

Each takes (spark, data_dir) and reads whole tables.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicspark.llm import byte_pair, language_id, toxicity, transducer
from civicspark.llm.archive import read_archive, record_index, write_archive
from civicspark.llm.decontamination import benchmark_hits
from civicspark.llm.main_text import extract_main_text, learn_weights
from civicspark.llm.near_dedup import near_duplicates
from civicspark.llm.quality_rules import quality_rules
from civicspark.llm.sharding import shard_documents
from civicspark.llm.vector_codes import vector_codes
from civicspark.session import run_folder


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def held_out(id_col: str = "doc_id") -> Column:
    """The quarter of the documents that no model learns from."""
    return F.crc32(F.col(id_col).cast("string")) % 4 == 2


def tokenizer_path() -> str:
    """The byte-level BPE definition in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict for every document."""
    return quality_rules(_table(spark, data_dir, "documents"))


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component of near copies for every document: 3-word shingles, 85 % similarity."""
    return near_duplicates(_table(spark, data_dir, "documents"), shingle_words=3, percent=85)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    return byte_pair.round_trip(_table(spark, data_dir, "documents"), tokenizer_path())


def document_rank_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids by a rank file, and of the text they decode to."""
    ranks = transducer.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return transducer.round_trip(_table(spark, data_dir, "documents"), ranks)


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code of every embedding: one of 64 codebook entries for each of 16 parts."""
    return vector_codes(_table(spark, data_dir, "embeddings"))


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.FactorizationMachine:
    """The toxicity model learned from the labels outside the held-out quarter."""
    return toxicity.train(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels").where(~held_out()))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and verdict for every document."""
    scored = toxicity.score_toxicity(_table(spark, data_dir, "documents").select("doc_id", "text"),
                                     toxicity_model(spark, data_dir))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main language of every document, and its languages with their shares."""
    docs = _table(spark, data_dir, "documents")
    found = language_id.identify_languages(docs.select("doc_id", "text"), language_id.train(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "lang_mix")


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that lie in passages of benchmark items."""
    hits = benchmark_hits(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return hits.select("doc_id", "n_words", "n_hit", "n_items",
                       F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard of every document, none above the byte limit."""
    return shard_documents(_table(spark, data_dir, "documents"))


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page as a WARC record and index what reads back."""
    folder = run_folder(spark, "page_archive")
    write_archive(_table(spark, data_dir, "pages"), folder)
    return record_index(read_archive(spark, folder))


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = _table(spark, data_dir, "pages")
    found = extract_main_text(pages.select("page_id", "url", "html"), learn_weights(pages))
    return found.select("page_id", "url", "text", F.char_length("text").cast("bigint").alias("n_chars"))
