"""Turns a table of raw documents into packed training sequences, stage by stage.

    from corpus_pipeline import run
    packed = run(spark, "/data/tables")

Every stage works on all rows that the stage before it kept, and its result is written as Parquet below the
cluster's checkpoint folder before the next one reads it, so a lost executor costs no more than a part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession

from tessera.llm.decontamination import drop_contaminated
from tessera.llm.packing import pack_documents
from tessera.llm.personal_data import mask_documents
from tessera.llm.simhash import drop_near_duplicates
from tessera.llm.toxicity import drop_toxic
from tessera.session import scratch_path
from tessera.tables import read_table

STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", mask_documents),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents of the tables in ``sf_dir`` through all stages: the pieces of the kept texts and their places
    in sequences of 2048 tokens."""
    documents = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, f"pipeline-{name.replace(' ', '-')}")
        stage(spark, documents, sf_dir).write.parquet(path)
        documents = spark.read.parquet(path)
    return documents
