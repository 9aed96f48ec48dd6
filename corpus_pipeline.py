"""Training-corpus pipeline: filter, deduplicate, decontaminate and tokenize documents.

Each stage takes (spark, docs, data_dir) and returns a DataFrame; ``run`` writes
each stage's result as Parquet and reads it back for the next one.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicspark.llm import byte_pair, decontamination, jobs, near_dedup, quality_rules, toxicity
from civicspark.llm.tables import settled, sized
from civicspark.session import run_folder

#: Tells rows apart within a stage, as ids can be null or repeated.
KEY = "__row_key"
SCORE = "__toxicity_score"


def _with_keys(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents with a key of its own for each row.

    A row read from files is known by its place there.  Other rows are numbered and
    written out, so that their numbers stay the same.
    """
    try:
        return docs.withColumn(KEY, F.struct("_metadata.file_path", "_metadata.row_index"))
    except AnalysisException:
        path = f"{run_folder(spark, 'corpus_keys')}/documents"
        docs.withColumn(KEY, F.monotonically_increasing_id()).write.parquet(path)
        return spark.read.parquet(path)


def _passing(keyed: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows with these keys, without their key."""
    return keyed.join(sized(settled(keys)), KEY, "left_semi").drop(KEY)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model scores below its threshold."""
    scored = toxicity.score_toxicity(docs, jobs.toxicity_model(spark, data_dir), score_col=SCORE)
    return scored.where(F.col(SCORE) < toxicity.THRESHOLD).select(*docs.columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    keyed = _with_keys(spark, docs)
    return _passing(keyed, quality_rules.quality_rules(keyed, id_col=KEY).where("kept").select(KEY))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies: that with the smallest id, or any if none has an id."""
    keyed = _with_keys(spark, docs)
    ordered = keyed.select(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", KEY).alias("place"), "text")
    found = near_dedup.near_duplicates(ordered, id_col="place", shingle_words=5, percent=80)
    return _passing(keyed, found.where("kept").select(f"place.{KEY}"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    benchmark = spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")
    keyed = _with_keys(spark, docs)
    found = decontamination.benchmark_hits(keyed, benchmark, id_col=KEY)
    return _passing(keyed, found.where("not contaminated").select(KEY))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' token ids, with their number."""
    encoded = byte_pair.encode_documents(docs, jobs.tokenizer_path(), special=False)
    return encoded.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("bigint")).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_low_quality),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    folder = run_folder(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for place, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{place}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
