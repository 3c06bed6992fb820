import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_rows_equal, collect_rows
from tests.llm import corpus
from tests.llm.corpus import make_doc, documents, make_labels_df, generate_text
from waferline.llm import duckdb_sql, quality_rules, queries
from waferline.llm.quality_rules import COUNT_COLUMNS, RiskLimit
from waferline.schemas import BIGINT, struct
from waferline.sources.tables import create_small_df


def reference_quality_counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(quality_rules.WORD_PATTERN, text)
    lines = [
        line for line in text.split("\n") if re.search(quality_rules.WORD_PATTERN, line)
    ]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbols = sum(character in "#*$%&|<>" for character in text)
    base_failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    duplicate_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        symbols,
        duplicate_lines,
        len(repeated_positions),
        base_failed,
    )


def binomial_cdf(failures: int, trials: int, rate: float) -> float:
    log_probs = [
        math.log(math.comb(trials, k))
        + k * math.log(rate)
        + (trials - k) * math.log1p(-rate)
        for k in range(failures + 1)
    ]
    return sum(map(math.exp, log_probs))


def generate_text_with_symbols(seed: int, num_noisy_words: int) -> str:
    """Generate synthetic text with symbols appended to the first `num_noisy_words` words."""
    return generate_text(seed, 60).replace(" ", "### ", num_noisy_words)


def test_sample_document_counts_match_sql(spark, sample_dir):
    verdicts = queries.quality_rule_verdicts(spark, sample_dir)
    sql = duckdb_sql.BASE_QUALITY_COUNTS
    corpus.assert_matches_corpus_sql(verdicts, sample_dir, "documents", sql)
    label_by_id = {
        row[0]: row[1] for row in corpus.read_sample_rows(sample_dir, "labels")
    }
    base_passed_rows = collect_rows(
        verdicts.filter("NOT base_failed").select("doc_id", "kept")
    )
    outcomes = Counter(
        (label_by_id.get(doc_id), kept) for doc_id, kept in base_passed_rows
    )
    assert outcomes[1, False] <= 0.02 * outcomes[1, True] and outcomes[0, False] > 0


def test_only_base_rules_apply_without_valid_labels(spark):
    distinct_words = [f"w{i}" for i in range(60)]
    texts = ["a a a", "a a a a", "a b c x a b c", "x\n\n\nx\nx \n \n \nx\r\nx", "<#>&|"]
    texts += [" ".join(distinct_words[:size]) for size in (49, 50)]
    texts += [
        " ".join(distinct_words[:size] + distinct_words[:15]) for size in (44, 45)
    ]
    rows = corpus.make_edge_case_docs() + [
        make_doc(100 + i, text) for i, text in enumerate(texts)
    ]
    docs = corpus.with_conflicting_columns(documents(spark, rows))
    labels = make_labels_df(spark, [(None, 1), (1, None), (2, 0), (2, 1)])

    expected_counts = [reference_quality_counts(row[1]) for row in rows]
    assert [counts[-1] for counts in expected_counts[-4:]] == [True, False, True, False]
    expected = [
        (row[0], *counts, not counts[-1])
        for row, counts in zip(rows, expected_counts, strict=True)
    ]
    verdicts = quality_rules.evaluate_documents(docs, labels)
    assert_rows_equal(
        verdicts.select("doc_id", *COUNT_COLUMNS, "base_failed", "kept"), expected
    )
    passing_rows = Counter(
        row for row, counts in zip(rows, expected_counts, strict=True) if not counts[-1]
    )
    assert corpus.own_rows(quality_rules.filter_by_rules(docs, labels)) == passing_rows


def test_binomial_upper_bound_matches_exact_cdf(spark):
    cases = [(0, 1), (0, 100), (3, 100), (40, 1000), (900, 2_000_000), (5, 5)]
    cases_df = create_small_df(spark, cases, struct(failures=BIGINT, trials=BIGINT))
    bound = quality_rules.binomial_upper_bound(F.col("failures"), F.col("trials"), 0.01)
    for failures, trials, rate in collect_rows(cases_df.withColumn("bound", bound)):
        if failures == trials:
            assert rate == 1
        else:
            assert 0.00999 < binomial_cdf(failures, trials, rate) <= 0.0100001


def test_selects_strictest_cutoff_within_holdout_risk_limit_per_stratum(spark):
    """Good code has many symbols and needs a looser cutoff. Strata with too few labels get none."""
    good = (
        [(None, 0)] * 900 + [("code", i % 40) for i in range(500)] + [("rare", 0)] * 20
    )
    bad = [(None, 20)] * 600 + [("code", 55)] * 40 + [("rare", 55)] * 4
    rows = [
        make_doc(i, generate_text_with_symbols(i, num_noisy_words), lang)
        for i, (lang, num_noisy_words) in enumerate(good + bad)
    ]
    labels = make_labels_df(
        spark, [(i, int(i < len(good))) for i in range(len(rows)) if i % 3]
    )
    docs = documents(spark, rows)
    limit = RiskLimit(max_false_rejection=0.1, confidence=0.9)

    calibrations = corpus.records(quality_rules.calibrate_cutoffs(docs, labels, limit))
    strata = {record["stratum"]: record for record in calibrations}
    assert set(strata) == {None, "code"}
    assert strata[None]["cutoffs"]["symbols"] < strata["code"]["cutoffs"]["symbols"]
    for record in calibrations:
        tail_prob = binomial_cdf(
            record["n_rejected"], record["n_good"], record["risk_bound"]
        )
        assert record["risk_bound"] <= 0.1 and tail_prob == pytest.approx(
            0.1 / 3, rel=1e-4
        )

    verdicts = quality_rules.evaluate_documents(docs, labels, limit)
    kept_by_id = dict(collect_rows(verdicts.select("doc_id", "kept")))
    unlabeled_outcomes = Counter(
        (row[2], row[0] < len(good), kept_by_id[row[0]]) for row in rows[::3]
    )
    assert (
        unlabeled_outcomes["code", True, False]
        <= 0.1 * unlabeled_outcomes["code", True, True]
    )
    assert unlabeled_outcomes[None, True, False] == 0
    assert (
        unlabeled_outcomes[None, False, True]
        < 0.05 * unlabeled_outcomes[None, False, False]
    )
    assert (
        unlabeled_outcomes["code", False, True]
        < unlabeled_outcomes["code", False, False]
    )
    assert unlabeled_outcomes["rare", False, False] == 0


def test_calibration_counts_duplicate_texts_once(spark):
    docs = documents(
        spark, [make_doc(doc_id, generate_text(doc_id % 8)) for doc_id in range(800)]
    )
    labels = make_labels_df(spark, [(doc_id, 1) for doc_id in range(800)])
    assert quality_rules.calibrate_cutoffs(docs, labels).isEmpty()


def test_empty_tables(spark):
    assert quality_rules.evaluate_documents(
        documents(spark, []), make_labels_df(spark, [])
    ).isEmpty()
