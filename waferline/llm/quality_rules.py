"""Rule-based quality filtering whose cutoffs come with a guarantee, in built-in functions only.

Two fixed base rules reject very short and very repetitive texts. The cutoffs of the other rules
are chosen from labelled documents by split fixed-sequence testing (Angelopoulos et al., "Learn
then Test", 2021):

1. A quarter of the labelled texts proposes the cutoffs at which the rules best separate bad from
   good. Loosening all proposals step by step gives a ladder of nested rule sets.
2. The other labelled texts are the holdout. For each stratum and rung, the good texts that the
   rules reject give an exact binomial upper bound on the rate of false rejection.
3. Each stratum takes the strictest rung whose bound is within the limit. The rungs are nested, so
   trying them in order costs no confidence; Bonferroni's correction pays for the many strata.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waferline.llm.rows import (
    as_id,
    as_text,
    wrap_rows,
    clean_quality_labels,
    unwrap_rows,
)
from waferline.operators.joins import join_aggregates
from waferline.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]+"
NGRAM_SIZE = 3
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
PROPOSAL_FOLDS = 4
GRID_STEPS = 200
STRICTNESS_LEVELS = 20
BISECTION_ITERATIONS = 30


@dataclass(frozen=True)
class RiskLimit:
    """With probability `confidence`, no stratum loses over `max_false_rejection` of its good texts.

    This concerns the calibrated rules, and distinct texts that pass the base rules. It holds as
    far as the labelled texts are a random sample of their stratum. `stratum` names a column.
    """

    max_false_rejection: float = 0.05
    confidence: float = 0.95
    stratum: str = "lang"

    def __post_init__(self) -> None:
        if not (0 < self.max_false_rejection < 1 and 0.5 <= self.confidence < 1):
            raise ValueError(
                "max_false_rejection must lie within 0..1, confidence within 0.5..1"
            )


def evaluate_documents(
    docs: DataFrame, labels: DataFrame, limit: RiskLimit = RiskLimit()
) -> DataFrame:
    """For each row of `docs`: doc_id, the counts, base_failed, kept, failed_rules and risk_bound.

    `failed_rules` lists the calibrated rules that the text breaks, and `risk_bound` is its
    stratum's certified bound. A stratum with too few good labelled texts has no bound, and only
    the base rules apply there. A null stratum is one of its own. Null and empty texts have no
    words and fail the base rules; long texts are measured whole. A value equal to its cutoff
    passes. Every row is judged, whether its doc_id is null or repeated, but copies of a text count
    once in the calibration. Other columns are ignored, and an empty table gives an empty result.
    """
    measured = materialize(_compute_text_metrics(docs.select(*_input_columns(limit))))
    return _apply_rules(measured, labels, limit).select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "kept", "failed_rules", "risk_bound"
    )


def filter_by_rules(
    docs: DataFrame, labels: DataFrame, limit: RiskLimit = RiskLimit()
) -> DataFrame:
    """The rows that `judge_documents` keeps, with all of their columns as they are."""
    measured = materialize(
        _compute_text_metrics(wrap_rows(docs, *_input_columns(limit)))
    )
    return unwrap_rows(_apply_rules(measured, labels, limit).filter("kept"))


def calibrate_cutoffs(
    docs: DataFrame, labels: DataFrame, limit: RiskLimit = RiskLimit()
) -> DataFrame:
    """The certified strata: their holdout's n_good and n_rejected, risk_bound and `cutoffs`."""
    return _calibrate(
        materialize(_compute_text_metrics(docs.select(*_input_columns(limit)))),
        labels,
        limit,
    )


def binomial_upper_bound(failures: Column, trials: Column, error: float) -> Column:
    """The Clopper-Pearson bound: the rate at which so few failures have the probability `error`.

    It is found by bisection and rounded upwards, so it is never too low.
    """

    def halve(bounds: Column, _: Column) -> Column:
        low, high = bounds["low"], bounds["high"]
        middle = (low + high) / 2
        is_plausible = _log_binomial_cdf(failures, trials, middle) > F.log(F.lit(error))
        return F.when(is_plausible, _named_struct(low=middle, high=high)).otherwise(
            _named_struct(low=low, high=middle)
        )

    widest = _named_struct(low=F.lit(0.0), high=F.lit(1.0))
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(BISECTION_ITERATIONS)), widest, halve
    )["high"]


def _log_binomial_cdf(failures: Column, trials: Column, rate: Column) -> Column:
    """Sums the terms as logarithms, since the first ones underflow when there are many trials."""

    def add_term(state: Column, count: Column) -> Column:
        term, total = state["term"], state["total"]
        return _named_struct(
            term=term
            + F.log(F.greatest(trials - count, F.lit(1)) / (count + 1) * odds),
            total=F.greatest(total, term) + F.log1p(F.exp(-F.abs(total - term))),
        )

    odds = rate / (1 - rate)
    start = _named_struct(term=trials * F.log1p(-rate), total=F.lit(float("-inf")))
    return F.aggregate(F.sequence(F.lit(0), failures), start, add_term)["total"]


def _quality_signals() -> dict[str, Column]:
    """What each calibrated rule looks at: a share from 0 to 1, where higher is worse."""

    def share(part: Column | str, whole: str) -> Column:
        return F.coalesce(F.try_divide(part, whole), F.lit(0.0))

    return {
        "symbols": share("n_symbols", "word_chars"),
        "duplicate_lines": share("n_dup_lines", "n_lines"),
        "repeated_words": share("n_repeat_words", "n_words"),
        "short_words": share("n_words", "word_chars"),
        "long_words": share(F.col("word_chars") - F.col("n_words"), "word_chars"),
    }


def _input_columns(limit: RiskLimit) -> list[Column]:
    return [
        as_id("doc_id"),
        F.col(limit.stratum).cast("string").alias("stratum"),
        as_text("text"),
    ]


def _compute_text_metrics(rows: DataFrame) -> DataFrame:
    """Replace `text` by its hash, its counts and the verdict of the base rules."""
    text = F.col("text")
    words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    symbols = F.octet_length(text) - F.octet_length(
        F.regexp_replace(text, SYMBOL_PATTERN, "")
    )
    kept = [name for name in rows.columns if name != "text"]
    counted = rows.select(
        *kept,
        F.xxhash64(text).alias("text_hash"),
        symbols.cast("bigint").alias("n_symbols"),
        _let(words, _word_counts).alias("words"),
        _let(lines, _line_counts).alias("lines"),
    ).select(*kept, "text_hash", "n_symbols", "words.*", "lines.*")
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return counted.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | is_repetitive
    )


def _word_counts(words: Column) -> Column:
    repeated = F.when(
        F.size(words) > NGRAM_SIZE, _let(_sorted_ngrams(words), _count_repeated_words)
    )
    return _named_struct(
        n_words=F.size(words).cast("bigint"),
        word_chars=F.length(F.array_join(words, "")).cast("bigint"),
        n_repeat_words=repeated.otherwise(0).cast("bigint"),
    )


def _sorted_ngrams(words: Column) -> Column:
    def window(start: Column) -> Column:
        phrase = F.concat_ws(" ", *[words[start + step] for step in range(NGRAM_SIZE)])
        return _named_struct(phrase=phrase, start=start)

    return F.sort_array(
        F.transform(F.sequence(F.lit(0), F.size(words) - NGRAM_SIZE), window)
    )


def _count_repeated_words(windows: Column) -> Column:
    """Sorting has made equal windows neighbours, so a long text takes no quadratic time."""

    def recurs(window: Column, at: Column) -> Column:
        before = F.get(windows, at - 1)
        after = F.get(windows, at + 1)
        return (window["phrase"] == before["phrase"]) | (
            window["phrase"] == after["phrase"]
        )

    def positions(window: Column) -> Column:
        return F.array(*[window["start"] + step for step in range(NGRAM_SIZE)])

    return F.size(
        F.array_distinct(F.flatten(F.transform(F.filter(windows, recurs), positions)))
    )


def _line_counts(lines: Column) -> Column:
    count = F.size(lines).cast("bigint")
    return _named_struct(
        n_lines=count, n_dup_lines=count - F.size(F.array_distinct(lines))
    )


def _apply_rules(measured: DataFrame, labels: DataFrame, limit: RiskLimit) -> DataFrame:
    broken = [
        F.when(signal > F.col("cutoffs")[rule], rule)
        for rule, signal in _quality_signals().items()
    ]
    judged = join_aggregates(measured, _calibrate(measured, labels, limit), ["stratum"])
    return judged.withColumn("failed_rules", F.concat_ws(",", *broken)).withColumn(
        "kept", ~F.col("base_failed") & (F.col("failed_rules") == "")
    )


def _calibrate(measured: DataFrame, labels: DataFrame, limit: RiskLimit) -> DataFrame:
    signals = [signal.alias(rule) for rule, signal in _quality_signals().items()]
    labelled = materialize(
        measured.filter(~F.col("base_failed"))
        .join(clean_quality_labels(labels), "doc_id")
        .select("stratum", "text_hash", "is_good", *signals)
        .distinct()
    )
    proposes = F.pmod("text_hash", PROPOSAL_FOLDS) == 0
    proposals = _propose_cutoffs(labelled.filter(proposes))
    return materialize(
        _certify_cutoffs(
            labelled.filter(~proposes & F.col("is_good")), proposals, limit
        )
    )


def _propose_cutoffs(labelled: DataFrame) -> dict[str, float]:
    """Fix the rules one by one, the most useful first, each on the texts that are still left.

    A rule that only finds what another has already rejected thus costs no good text.
    """
    proposals: dict[str, float] = {}
    while open_rules := [rule for rule in _quality_signals() if rule not in proposals]:
        options = dict(_best_cutoffs(labelled, open_rules).collect())
        best = max(sorted(options), key=options.get, default=None)
        if best is None or options[best].gain == 0:
            proposals |= {rule: option.cutoff for rule, option in options.items()}
            break
        proposals[best] = options[best].cutoff
        labelled = labelled.filter(F.col(best) <= proposals[best])
    return dict.fromkeys(_quality_signals(), 1.0) | proposals


def _best_cutoffs(labelled: DataFrame, rules: list[str]) -> DataFrame:
    """For each rule, the cutoff that rejects the most bad texts net of good ones, and that gain.

    It lies in the middle of the gap between the nearest texts on either side. A rule that
    separates nothing gets a cutoff half-way between the worst text and the end of its scale.
    """
    steps = (
        labelled.unpivot("is_good", rules, "rule", "signal")
        .groupBy("rule", F.ceil(F.col("signal") * GRID_STEPS).alias("step"))
        .agg(F.sum(F.when(F.col("is_good"), -1).otherwise(1)).alias("gain"))
    )
    ascending = Window.partitionBy("rule").orderBy("step")
    gain = F.sum("gain").over(ascending.rowsBetween(1, Window.unboundedFollowing))
    gap_end = F.coalesce(F.lead("step").over(ascending) - 1, F.lit(GRID_STEPS))
    option = _named_struct(
        gain=F.zeroifnull(gain), cutoff=(F.col("step") + gap_end) / (2 * GRID_STEPS)
    )
    return (
        steps.select("rule", option.alias("option"))
        .groupBy("rule")
        .agg(F.max("option"))
    )


def _certify_cutoffs(
    holdout: DataFrame, proposals: Mapping[str, float], limit: RiskLimit
) -> DataFrame:
    """The strictest rung of each stratum at which the good texts of `holdout` meet the limit."""

    def cutoffs(rung: Column) -> dict[str, Column]:
        return {
            rule: first + (1 - first) * rung / STRICTNESS_LEVELS
            for rule, first in proposals.items()
        }

    def rejected(rung: int) -> Column:
        breaks = [F.col(rule) > cutoff for rule, cutoff in cutoffs(F.lit(rung)).items()]
        return F.count_if(F.array_contains(F.array(*breaks), True))

    ladders = materialize(
        holdout.groupBy("stratum").agg(
            F.count("*").alias("n_good"),
            F.array(*map(rejected, range(STRICTNESS_LEVELS))).alias("ladder"),
        )
    )
    error = (1 - limit.confidence) / max(1, ladders.count())
    failures = F.col("n_rejected")
    trials = F.col("n_good")
    certified = (
        ladders.select(
            "stratum", trials, F.posexplode("ladder").alias("rung", "n_rejected")
        )
        .filter(failures <= limit.max_false_rejection * trials)
        .withColumn("risk_bound", binomial_upper_bound(failures, trials, error))
        .filter(F.col("risk_bound") <= limit.max_false_rejection)
    )
    strictest = F.min(F.struct("rung", trials, failures, "risk_bound")).alias(
        "strictest"
    )
    chosen = (
        certified.groupBy("stratum").agg(strictest).select("stratum", "strictest.*")
    )
    return chosen.withColumn("cutoffs", _named_struct(**cutoffs(F.col("rung")))).drop(
        "rung"
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)`, with the value computed once however often the body refers to it."""
    return F.transform(F.array(value), body)[0]


def _named_struct(**fields: Column) -> Column:
    return F.struct(*[value.alias(name) for name, value in fields.items()])
