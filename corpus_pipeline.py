"""A training corpus from raw documents: filter, deduplicate, decontaminate, pseudonymise, pack.

Each stage takes the session, the documents that the stage before kept, and the
folder with the other tables. All but the last return the columns of
``documents``; the last returns packed token sequences.

Documents without text don't pass the quality rules, rows of one ``doc_id`` stay
or go together until packing, which needs ids that tell rows apart, and an empty
table gives an empty result.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pnlcube.llm.decontamination import benchmark_matches
from pnlcube.llm.near_duplicates import near_duplicates
from pnlcube.llm.packing import pack_documents
from pnlcube.llm.pseudonyms import OPEN_KEY, pseudonymised
from pnlcube.llm.quality import text_quality
from pnlcube.llm.text import stored_result
from pnlcube.llm.tokens import WORD_LEVEL, tokenizer_file


KEY_SETTING = "spark.pnlcube.pseudonyms.key"


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return docs.join(text_quality(docs).where("kept").select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return docs.join(near_duplicates(docs).where("kept").select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def clean_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a benchmark item."""
    benchmark = spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet")
    return docs.join(benchmark_matches(docs, benchmark).select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def private_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with pseudonyms in place of personal data.

    Set ``KEY_SETTING`` in the session to a secret key: with the open one,
    anyone who knows this library can trace pseudonyms back.
    """
    return pseudonymised(docs, spark.conf.get(KEY_SETTING, OPEN_KEY)).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def packed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents as token sequences of 2048 ids, similar documents side by side."""
    return pack_documents(docs, tokenizer_file(WORD_LEVEL))


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", distinct_documents),
    ("benchmark decontamination", clean_documents),
    ("pseudonyms", private_documents),
    ("packing", packed_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, storing what each returns."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored_result(spark, partial(stage, spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
