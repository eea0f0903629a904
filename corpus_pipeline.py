"""Pipeline that filters, deduplicates, mixes and packs raw documents into training sequences.

Each stage takes the SparkSession, the previous stage's output, and the input table directory.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tickloom import scratch
from tickloom.llm.classifiers import filter_by_prediction
from tickloom.llm.jobs import plan_packing, read_corpus_table
from tickloom.llm.mixing import replicate
from tickloom.llm.quality import fit_quality_model
from tickloom.llm.simhash import drop_near_duplicates
from tickloom.llm.toxicity import fit_toxicity_model


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the quality labels and drop documents predicted to be low quality."""
    return filter_by_prediction(
        docs,
        fit_quality_model(docs, read_corpus_table(spark, sf_dir, "labels")),
        label=1,
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the toxicity labels and drop documents predicted to be toxic."""
    return filter_by_prediction(
        docs,
        fit_toxicity_model(docs, read_corpus_table(spark, sf_dir, "labels")),
        label=0,
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest ID in each group."""
    return drop_near_duplicates(docs)


def mix_evenly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to weight all sources equally, then shuffle. Replicated rows keep their ID."""
    return replicate(docs).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Chunk every row, including replicated rows, and assign each chunk a position in a sequence."""
    return plan_packing(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", keep_one_per_group),
    ("mixing", mix_evenly),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result to the shared directory for the next stage."""
    df = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        df = scratch.materialize_and_clean_up(
            spark, name, partial(stage, spark, df, sf_dir)
        )
    return df
