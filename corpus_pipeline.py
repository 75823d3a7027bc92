"""From raw documents to packed training sequences, one written table after each stage."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from pathlytics.llm.exact_dedup import drop_copies
from pathlytics.llm.near_dedup import drop_near_copies
from pathlytics.llm.packing import pack_documents
from pathlytics.llm.quality import keep_good_documents
from pathlytics.llm.secrets import mask_documents
from pathlytics.llm.tables import StageTables, keep, read_documents

working_tables = StageTables()


@working_tables
def quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the rules for themselves and their host."""
    return keep_good_documents(docs)


@working_tables
def exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document for each text."""
    return drop_copies(docs)


@working_tables
def near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document for each group of near-duplicates."""
    return drop_near_copies(docs)


@working_tables
def secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, credentials masked."""
    return mask_documents(docs)


@working_tables
def packing(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Where each piece of the tokenized documents lies in the training sequences."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")) as file:
        return pack_documents(docs, file.read())


STAGES = [("quality rules", quality), ("exact copies", exact_copies), ("near copies", near_copies), ("secrets", secrets),
          ("packing", packing)]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents in ``root``."""
    docs = read_documents(spark, root)
    for name, stage in STAGES:
        # Written before the next stage starts, as every stage expects.
        docs = keep(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
