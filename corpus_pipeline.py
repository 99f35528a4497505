"""From raw documents to shards of training text.

Each stage takes all documents that the one before it kept and returns what goes on,
with the columns of ``documents``; the last adds each document's place in its shard.
Every stage's result is written as Parquet and read again, so a lost executor never
costs more than the stage that runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorlens.llm.benchmark_overlap import mark_contaminated
from sectorlens.llm.language import held_out, identify, train
from sectorlens.llm.mixing import mix_sources, take_spans
from sectorlens.llm.near_copies import group_near_copies
from sectorlens.llm.sharding import shard_by_bytes
from sectorlens.llm.staging import staged


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language; ``lang`` becomes the one found."""
    model = train(docs.where(~held_out(F.col("doc_id"))).select("doc_id", "text", "lang"))
    found = identify(docs, model).where("lang_pred != 'und'")
    return found.withColumn("lang", F.col("lang_pred")).select(docs.columns)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares at least 80 % of its five-word shingles."""
    return group_near_copies(docs).where("kept").select(docs.columns).dropDuplicates(["doc_id", "text"])


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more lies in benchmark items."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return mark_contaminated(docs, items).where("not contaminated").select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source's share of words: documents recur, end early or go as the mix needs."""
    return take_spans(mix_sources(docs)).withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def byte_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every document its place in one of 16 shards of near equal bytes."""
    return shard_by_bytes(docs, 16)


STAGES = [
    ("language", known_language),
    ("near_copies", one_of_near_copies),
    ("benchmarks", without_benchmarks),
    ("mixing", mixed_sources),
    ("sharding", byte_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
