"""Production settings shared by the standalone jobs and the corpus pipeline."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threatlake.llm import mixing, packing, toxicity

NUM_FOLDS = 5
SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_REPETITION = 2
PACKING_TOKENIZER = "word_bpe_49k.json"
END_ID = 1


def is_held_out() -> Column:
    """Return whether a document is in the holdout fold, which is excluded from training. False for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS).eqNullSafe(0)


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    return toxicity.train(docs, labels.where(~is_held_out()))


def compute_mix_rates(docs: DataFrame) -> DataFrame:
    sources = mixing.assign_cyclic_weights(
        mixing.compute_source_sizes(docs), SOURCE_WEIGHTS
    )
    return mixing.compute_repetition_rates(sources, MIX_BUDGET, MAX_REPETITION)


def pieces(docs: DataFrame) -> DataFrame:
    """Tokenize documents into chunks for packing, each with a CRC-32 of its token ids for data loaders to verify."""
    chunks = packing.tokenize_and_split(docs, PACKING_TOKENIZER, END_ID)
    return chunks.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "ids",
        "group",
    )
