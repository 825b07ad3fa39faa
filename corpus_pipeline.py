"""From raw documents to encoded training texts, in five stages.

Each stage takes the documents that the one before it kept and returns documents
again; the last returns their pieces.  ``run`` writes every stage's result to
the folder that all machines share and reads it back for the next stage, so a
lost executor never costs more than the stage it was working on.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cumulus.llm import exact_dedup, mixing, pieces, quality_classifier, simhash
from cumulus.llm.common import read_table, stored


def select_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents unlike those labelled good."""
    return quality_classifier.select_documents(docs, read_table(spark, data_dir, "labels"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents until sources meet their weights."""
    return mixing.take_documents(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode each document to pieces and decode them again, as digests."""
    model = pieces.read_model(os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE))
    return pieces.round_trip_digests(docs, model)


STAGES = [
    ("quality classifier", select_quality),
    ("exact dedup", drop_exact_copies),
    ("near-duplicates", drop_near_copies),
    ("source mix", mix_sources),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
