"""From crawled documents to training sequences.

Each stage takes the documents that the one before it kept, as written to
storage, and drops what should not be trained on; the last packs the rest into
sequences.  ``run`` applies them all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamload.llm.benchmark import leaked_items
from streamload.llm.exact import exact_copies
from streamload.llm.frames import free_name, without
from streamload.llm.language import UNDETERMINED, identified
from streamload.llm.packing import pack, read_vocabulary
from streamload.llm.simhash import simhash_components
from streamload.sources.tables import read_table
from streamload.workspace import run_folder


def in_a_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which no language can be told: NULL or empty text, or no letter in it."""
    found = free_name(docs, "language")
    return identified(docs, into=found).where(F.col(found)["lang"] != UNDETERMINED).select(*docs.columns)


def one_of_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents with the same text, keep the one with the smallest id."""
    return exact_copies(docs, carry=docs.columns).where("kept").select("row.*")


def one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents linked by SimHash fingerprints, keep the one with the smallest id."""
    groups = simhash_components(docs, shingle=3, distance=2)
    return without(docs, groups.where("doc_id != component_id"), "doc_id")


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return without(docs, leaked_items(docs, read_table(spark, sf_dir, "benchmark")), "doc_id")


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the documents into full training sequences, similar ones side by side."""
    return pack(docs, read_vocabulary("word_bpe_49k.json"))


STAGES = [
    ("language", in_a_language),
    ("exact copies", one_of_exact_copies),
    ("near copies", one_of_near_copies),
    ("benchmarks", free_of_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of ``documents``; what each stage keeps is written under the checkpoint folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        stored = run_folder(spark, f"pipeline-{name.replace(' ', '-')}")
        stage(spark, docs, sf_dir).write.parquet(stored)
        docs = spark.read.parquet(stored)
    return STAGES[-1][1](spark, docs, sf_dir)
