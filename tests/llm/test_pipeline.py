from collections import Counter

import pytest

import corpus_pipeline
from tests.comparison import assert_rows_equal, collect_rows
from tests.llm import corpus
from tests.llm.corpus import make_doc, documents, junk, make_labels_df, generate_text
from tests.llm.test_packing import validate_and_group_sequences
from waferline.llm.packing import PackingConfig
from waferline.scratch import materialize

CLEAN = [
    make_doc(n, generate_text(n, 60 + n), source="big" if n % 5 else "small")
    for n in range(100, 300)
]
JUNK = [make_doc(doc_id, junk(doc_id)) for doc_id in range(300, 360)]
SHORT = make_doc(400, generate_text(400, 45))
DUPLICATE = make_doc(401, CLEAN[0][1])


def write_corpus(spark, output_dir, rows: list[tuple]) -> str:
    labels = [(row[0], int(row in CLEAN)) for row in CLEAN + JUNK if row in rows]
    make_labels_df(spark, labels).write.parquet(f"{output_dir}/labels.parquet")
    docs = corpus.with_conflicting_columns(documents(spark, rows))
    docs.write.parquet(f"{output_dir}/documents.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    rows = [*CLEAN, *JUNK, SHORT, DUPLICATE, *corpus.make_edge_case_docs()]
    return write_corpus(spark, tmp_path_factory.mktemp("corpus"), rows)


def test_each_stage_consumes_previous_stage_output(spark, corpus_dir):
    results = [spark.read.parquet(f"{corpus_dir}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], corpus_dir)))
    raw, classified, rule_filtered, deduplicated, mixed = map(
        corpus.own_rows, results[:-1]
    )

    assert raw >= classified >= rule_filtered >= deduplicated >= Counter(CLEAN)
    assert not set(JUNK) & set(classified)
    assert SHORT in classified and SHORT not in rule_filtered
    assert (
        DUPLICATE in rule_filtered
        and DUPLICATE not in deduplicated
        and set(deduplicated.values()) == {1}
    )
    assert set(mixed) < set(deduplicated)
    assert (
        sum(count for row, count in mixed.items() if row[3] == "small") > len(CLEAN) / 5
    )

    pieces = corpus.records(results[-1])
    validate_and_group_sequences(pieces, PackingConfig())
    packed = Counter(piece["doc_id"] for piece in pieces if piece["doc_offset"] == 0)
    assert packed == Counter(row[0] for row in mixed.elements())
    assert_rows_equal(corpus_pipeline.run(spark, corpus_dir), collect_rows(results[-1]))


def test_mixing_and_packing_handle_edge_case_documents(spark, corpus_dir):
    rows = corpus.make_edge_case_docs()
    docs = corpus.with_conflicting_columns(documents(spark, rows))
    mixed = corpus.own_rows(corpus_pipeline.mix_by_temperature(spark, docs, corpus_dir))
    assert mixed and set(mixed) <= set(rows)
    packed = corpus_pipeline.pack_sequences(spark, docs, corpus_dir)
    assert_rows_equal(
        packed.filter("doc_offset = 0").select("doc_id"), [row[:1] for row in rows]
    )


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).isEmpty()
