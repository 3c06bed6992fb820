"""Helpers for building and checking small test corpora. All text here is synthetic."""

import os
import random
from collections import Counter
from collections.abc import Hashable, Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.comparison import assert_rows_equal, collect_rows
from waferline.llm.queries import TOKENIZER
from waferline.schemas import BIGINT, INT, TEXT, struct
from waferline.sources.tables import create_small_df

DOCUMENTS = struct(doc_id=BIGINT, text=TEXT, lang=TEXT, source=TEXT, n_chars=BIGINT)
LABELS = struct(doc_id=BIGINT, quality=INT)
SYLLABLES = "ba de fi go hu ja ke li mo nu pa ré si to vü wa".split()
# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "row count digest root fingerprint component_id mask stays score predicted held_out kept "
    "n_words stratum text_hash is_good features origin size lot rank weight Epoch position "
    "shard piece length part key start payload content node vector cell a.b"
).split()


def generate_text(seed: int, words: int = 120) -> str:
    """Generate sentences of random pseudo-words, with minimal overlap between seeds."""
    rng = random.Random(seed)
    random_words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(words)
    ]
    sentences = [
        " ".join(random_words[i : i + 9]).capitalize() + "." for i in range(0, words, 9)
    ]
    return "".join(sentence + rng.choice("   \n") for sentence in sentences).strip()


def junk(seed: int) -> str:
    """Generate low-quality text using one of three corruption patterns."""
    words = generate_text(seed).split()
    variants = [
        [word + "###" for word in words],
        words[:5] * 24,
        [w.upper() + "|!" for w in words],
    ]
    return " ".join(variants[seed % 3])


def make_doc(doc_id: int | None, text: str | None, lang="en", source="web") -> tuple:
    return doc_id, text, lang, source, None if text is None else len(text)


def make_edge_case_docs() -> list[tuple]:
    """Build rows covering nulls in every column, blank or long text, and duplicate rows and IDs."""
    return [
        make_doc(1, generate_text(1)),
        make_doc(1, generate_text(1)),
        make_doc(2, generate_text(2), lang=None),
        make_doc(2, generate_text(3), source=None),
        make_doc(3, None),
        make_doc(4, ""),
        make_doc(5, " \t\r\n\x0b\x0c"),
        make_doc(6, "One"),
        make_doc(7, "two WORDS"),
        make_doc(8, generate_text(8, words=180_000)),
        make_doc(9, "x" * 30_000),
        make_doc(
            10, "Ünï\u00a0cödé 😀 \x00 中文\u2028 <|endoftext|> it's  \n\n don't\r\n"
        ),
        make_doc(-11, generate_text(2)),
        make_doc(None, generate_text(12)),
        (None, None, None, None, None),
    ]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_small_df(spark, rows, DOCUMENTS)


def make_labels_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_small_df(spark, rows, LABELS)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit(f"my {name}") for name in CONFLICTING_COLUMN_NAMES}
    )


def own_rows(kept: DataFrame) -> Counter:
    """Assert the columns from `with_conflicting_columns` are intact and count each document row."""
    assert kept.columns == [*DOCUMENTS.names, *CONFLICTING_COLUMN_NAMES]
    rows = collect_rows(kept)
    n_doc_cols = len(DOCUMENTS)
    assert all(
        row[n_doc_cols:] == tuple(f"my {name}" for name in CONFLICTING_COLUMN_NAMES)
        for row in rows
    )
    return Counter(row[:n_doc_cols] for row in rows)


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def read_sample_rows(sample_dir: str, table: str) -> list[tuple]:
    rows = pq.read_table(Path(sample_dir, f"{table}.parquet")).to_pylist()
    return [tuple(row.values()) for row in rows]


def assert_matches_corpus_sql(
    result: DataFrame, sample_dir: str, table: str, sql: str
) -> None:
    """Assert that the leading columns of `result` match the DuckDB query's columns and rows."""
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{sample_dir}/{table}.parquet'"
        )
        expected = connection.sql(sql)
        assert result.columns[: len(expected.columns)] == list(expected.columns)
        assert_rows_equal(result.select(*expected.columns), expected.fetchall())


def library_tokenizer(name: str = TOKENIZER) -> Tokenizer:
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], name)))


def reference_component_ids(
    ids: Sequence[Hashable], edges: Iterable[tuple[int, int]]
) -> list:
    """Return the smallest non-null ID in each node's connected component. Edges index into `ids`."""
    components = [{node} for node in range(len(ids))]
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            for node in merged:
                components[node] = merged
    return [
        min((ids[i] for i in nodes if ids[i] is not None), default=None)
        for nodes in components
    ]
