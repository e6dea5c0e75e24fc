"""Preparation of a document corpus for training, stage by stage.

Each stage takes the documents that the one before it kept.  Its result is
written as Parquet in the cluster's shared folder and read again, so a lost
executor never costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fxtally.llm.common import documents, stored
from fxtally.llm.decontamination import drop_contaminated, read_benchmark
from fxtally.llm.packing import pack_documents, word_tokenizer
from fxtally.llm.personal_data import redact_documents
from fxtally.llm.quality import drop_low_quality, fit_quality, read_labels
from fxtally.llm.simhash import drop_near_duplicates


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return drop_low_quality(docs, fit_quality(docs, read_labels(spark, sf_dir)))


def keep_one_of_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near-duplicates: 3-word shingles, 2 bits."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data and secrets replaced by their kind."""
    return redact_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, placed in sequences of 2048."""
    return pack_documents(docs, word_tokenizer(), size=2048)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_copies),
    ("decontamination", keep_uncontaminated),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; returns the packed pieces."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
