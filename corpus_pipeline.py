"""Turn raw documents into packed training sequences: `spark-submit corpus_pipeline.py <data folder> <output folder>`.

Each stage takes the session, the previous stage's output and the data directory. Its result is checkpointed as
Parquet under `spark.checkpoint.dir`, so losing an executor recomputes at most part of one stage.
Every stage accepts an empty DataFrame, and all but the last preserve any extra input columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatlake.llm import mixing, packing, personal_data, recipe, simhash, toxicity
from threatlake.llm.tables import read_documents, read_labels
from threatlake.scratch import as_table
from threatlake.session import build_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labels in `sf_dir` and drop flagged documents. Without labels, nothing is dropped.

    Null and empty texts are scored normally, long texts are scored by their most toxic passage, and duplicate rows
    get the same score.
    """
    return toxicity.drop_toxic(
        docs, recipe.train_toxicity_model(docs, read_labels(spark, sf_dir))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash of three-word shingles (Hamming distance <= 2), keeping the smallest id in each cluster.

    Null and empty texts form one cluster, duplicate rows collapse to one, and rows with a null id pass through.
    Long texts are fingerprinted in full.
    """
    return simhash.drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags and adjust `n_chars` by the change in text length. No rows are dropped.

    A null text or `n_chars` stays null, and long texts are scanned in full.
    """
    text_length = F.zeroifnull(F.length("text"))
    masked_df = personal_data.redact(
        docs.withColumn("n_chars", F.col("n_chars") - text_length)
    )
    return masked_df.withColumn("n_chars", F.col("n_chars") + text_length)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target size. Copies keep their `doc_id`.

    Null is treated as a separate source, null texts count as zero words, long texts are copied in full, and
    duplicate rows are counted individually.
    """
    return mixing.resample_documents(docs, recipe.compute_mix_rates(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack every row, including copies, returning each piece's sequence position and token `ids`.

    A null or empty text yields only the EOS token, and long texts are split into several pieces.
    Use `packing.assemble_sequences` to concatenate the pieces into sequences.
    """
    packed_df = packing.pack(recipe.pieces(docs))
    return packed_df.select(*packed_df.drop("ids").columns, "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii", mask_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Filter, deduplicate, mask, mix and pack the documents of a data folder."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = as_table(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=run.__doc__)
    parser.add_argument(
        "data_dir", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces as Parquet")
    options = parser.parse_args()
    run(build_session(), options.data_dir).write.parquet(options.output)
