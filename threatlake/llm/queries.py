"""Ready-to-run jobs, each applying one operator with production settings to a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threatlake.llm import (
    cap_filters,
    collocations,
    identifiers,
    licenses,
    mixing,
    neighbours,
    packing,
    personal_data,
    recipe,
    repeats,
    simhash,
    token_counts,
    token_files,
    toxicity,
    vector_codes,
)
from threatlake.llm.tables import read_documents, read_embeddings, read_labels
from threatlake.scratch import resolve_work_dir

NEIGHBOURS = 20
QUERY_EVERY = 20
COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses declared in each document, to determine what can be used for training."""
    return licenses.scan(read_documents(spark, data_dir))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for each vector whose id is divisible by 20."""
    vectors = read_embeddings(spark, data_dir)
    return neighbours.nearest_neighbours(
        vectors, vectors.where(F.col("vec_id") % QUERY_EVERY == 0), NEIGHBOURS
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate vectors within each label (cosine threshold 0.98) and flag the one to keep per group."""
    return cap_filters.find_near_duplicates(
        read_embeddings(spark, data_dir), within="label"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag whether it was held out for model evaluation."""
    docs = read_documents(spark, data_dir)
    model = recipe.train_toxicity_model(docs, read_labels(spark, data_dir))
    scored = docs.select(
        "doc_id", recipe.is_held_out().alias("held_out"), model.score().alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 2,048-token sequences and return each chunk's position and token id checksum."""
    chunks = recipe.pieces(read_documents(spark, data_dir))
    return packing.pack(chunks.drop("ids"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and digest of validated identifiers, plus all PII spans including discovered ones."""

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    return personal_data.with_pii_spans(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in identifiers.PII_KINDS
        ),
        F.sha2(format_spans(filter_spans(*identifiers.PII_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans("spans").alias("spans"),
    )


def repeats_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate lines and passages from each document, and report the removed spans and their origin."""
    deduplicated = repeats.remove_duplicate_spans(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    return deduplicated.withColumns(
        {
            "removed_words": F.aggregate(
                "removed.words", F.lit(0), lambda total, words: total + words
            ),
            "longest_removed_words": F.zeroifnull(F.array_max("removed.words")),
        }
    )


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component (Hamming distance <= 2)."""
    components = simhash.near_duplicates(read_documents(spark, data_dir))
    return components.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, with its source's size and target."""
    docs = read_documents(spark, data_dir)
    copy_counts = mixing.with_copy_counts(
        docs.withColumn("size", mixing.word_count()), recipe.compute_mix_rates(docs)
    )
    return copy_counts.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes and tokens in each document and flag documents over 512 tokens."""
    tokenized = token_counts.with_prefix_tokens(
        read_documents(spark, data_dir), COUNTING_TOKENIZER
    )
    n_tokens = token_counts.token_count(F.col("prefix_tokens")).cast("bigint")
    n_bytes = F.zeroifnull(F.octet_length("text")).cast("bigint")
    counts = tokenized.select(
        "doc_id", n_bytes.alias("n_bytes"), n_tokens.alias("n_tokens")
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def written_token_files(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write all token ids as Arrow files to a new `work_dir`, then read back each document's offset and checksum."""
    output_dir = resolve_work_dir(spark, work_dir, "token-files")
    token_files.write(
        read_documents(spark, data_dir),
        recipe.PACKING_TOKENIZER,
        recipe.END_ID,
        output_dir,
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return token_files.read(spark, output_dir).select(
        "doc_id", "start", "n_tokens", checksum
    )


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize each vector to a 16-byte code, with per-vector and per-label errors and the codebook digest."""
    vectors = read_embeddings(spark, data_dir)
    codebooks = vector_codes.train(vectors)
    encoded = vector_codes.with_label_errors(vector_codes.encode(vectors, codebooks))
    digest = F.lit(codebooks.sha256()).alias("codebooks_sha256")
    return encoded.select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", digest
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 collocations of two to five words per language, among phrases with at least 100 occurrences."""
    return collocations.mine_collocations(read_documents(spark, data_dir))
