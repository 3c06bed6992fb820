"""Queries that run the corpus operators with production settings on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waferline.llm.chat import format_conversations
from waferline.llm.embedding_dedup import find_embedding_components
from waferline.llm.mixing import mix_sources
from waferline.llm.packing import pack_documents
from waferline.llm.quality_classifier import classify_documents
from waferline.llm.quality_rules import evaluate_documents
from waferline.llm.rows import as_text, read_corpus_table
from waferline.llm.simhash import cluster_near_duplicates
from waferline.llm.token_counts import count_tokens, token_count
from waferline.llm.token_files import read_token_files, write_token_files
from waferline.llm.warc_reader import read_warc, resolve_revisits
from waferline.llm.warc_writer import PAGE_ID_FIELD, sha1_base32, write_warc
from waferline.scratch import materialize, resolve_output_dir

TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024
END_ID = 0


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster."""
    return cluster_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def warc_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, then summarise each page using only those files."""
    output_dir = resolve_output_dir(spark, output, "archives")
    write_warc(read_corpus_table(spark, data_dir, "pages"), output_dir)
    records = read_warc(spark, output_dir).filter(
        F.col("record_type").isin("response", "revisit")
    )
    summary_columns = {
        "page_id": F.col("headers")[PAGE_ID_FIELD.lower()].cast("bigint"),
        "payload_bytes": F.length("payload").cast("bigint"),
        "payload_digest": sha1_base32(F.col("payload")),
    }
    summaries = materialize(records.withColumns(summary_columns).drop("payload"))
    return resolve_revisits(summaries, *summary_columns).select(
        "page_id",
        "original.payload_bytes",
        "original.payload_digest",
        "record_type",
        F.when(F.col("record_type") == "revisit", F.col("original.page_id")).alias(
            "refers_to"
        ),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign document tokens to training sequences, keeping duplicate texts separate."""
    return pack_documents(
        build_packing_items(read_corpus_table(spark, data_dir, "documents"))
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text counts and results for quality rules calibrated per language."""
    docs, labels = [
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    ]
    return evaluate_documents(docs, labels)


def temperature_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a corpus-sized sample, using temperature sampling to rebalance the sources."""
    docs = read_corpus_table(spark, data_dir, "documents")
    n_tokens = token_count(spark, F.col("text"), TOKENIZER).alias("n_tokens")
    return mix_sources(materialize(docs.select("doc_id", "source", n_tokens)))


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count and cluster."""
    return find_embedding_components(read_corpus_table(spark, data_dir, "embeddings"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    return count_tokens(
        read_corpus_table(spark, data_dir, "documents"), TOKENIZER, CONTEXT_TOKENS
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being good, excluding holdout labels from training."""
    docs, labels = [
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    ]
    return classify_documents(docs, labels)


def token_file_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all documents to token files, then read back each one's offset and checksum its ids."""
    output_dir = resolve_output_dir(spark, output, "tokens")
    write_token_files(
        read_corpus_table(spark, data_dir, "documents"),
        output_dir,
        TOKENIZER,
        end_id=END_ID,
    )
    tokenized_docs = read_token_files(spark, output_dir)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations as training texts, with the span and loss mask of each turn."""
    return format_conversations(read_corpus_table(spark, data_dir, "conversations"))


def build_packing_items(docs: DataFrame) -> DataFrame:
    """Build the input for sequence packing. Identical texts share a duplicate cluster."""
    n_tokens = token_count(docs.sparkSession, F.col("text"), TOKENIZER).alias(
        "n_tokens"
    )
    return docs.select(
        "doc_id", "source", F.xxhash64(as_text("text")).alias("cluster"), n_tokens
    )
