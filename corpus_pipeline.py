"""From raw documents to a plan of training sequences: filter, deduplicate, mix and pack.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage takes the Spark session, the previous stage's output and the corpus data directory.
All but the last return documents with their input columns preserved. Nulls, empty or long texts,
ties and duplicate rows are handled by the underlying operator. Empty input yields empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waferline.llm.mixing import mix_sources
from waferline.llm.packing import pack_documents
from waferline.llm.quality_classifier import filter_by_classifier
from waferline.llm.quality_rules import filter_by_rules
from waferline.llm.queries import TOKENIZER, build_packing_items
from waferline.llm.rows import wrap_rows, read_corpus_table, unwrap_rows
from waferline.llm.simhash import drop_near_duplicates
from waferline.llm.token_counts import token_count
from waferline.scratch import IterationCheckpointer, materialize, releasing_copies
from waferline.session import build_session


def classify_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled subset of `docs`."""
    return filter_by_classifier(docs, read_corpus_table(spark, sf_dir, "labels"))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules (e.g. null or empty text) or per-language cutoffs."""
    return filter_by_rules(docs, read_corpus_table(spark, sf_dir, "labels"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash near-duplicate cluster, choosing the smallest doc_id."""
    return drop_near_duplicates(docs)


def mix_by_temperature(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones. A document sampled twice appears twice."""
    n_tokens = token_count(spark, F.col("text"), TOKENIZER).alias("n_tokens")
    docs_with_counts = materialize(
        wrap_rows(docs, F.col("doc_id"), F.col("source"), n_tokens)
    )
    return unwrap_rows(mix_sources(docs_with_counts))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into sequences, placing copies of a document in separate sequences."""
    return pack_documents(build_packing_items(docs))


STAGES = [
    ("quality_classifier", classify_quality),
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_by_temperature),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, checkpointing each stage's output to Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    checkpointer = IterationCheckpointer()
    for _, stage in STAGES:
        with releasing_copies(spark):
            docs = checkpointer.store(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output_dir", help="new Parquet folder for the plan of sequences"
    )
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.data_dir).write.parquet(
        arguments.output_dir
    )
