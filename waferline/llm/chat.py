"""Format conversations with any chat template and locate each turn in the output.

The template is an opaque function from turns to text, called on successively longer prefixes of
the conversation. If every output extends the previous one, the appended text is that turn's span.
Otherwise the template rewrites history (e.g. drops earlier reasoning or moves a closing marker)
and the conversation is flagged. A turn's text is located by rendering a probe string in its place.
"""

from collections.abc import Callable, Collection, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType

from waferline.functions.numbers import integer_divide
from waferline.llm.chat_template import Turn, render
from waferline.llm.rows import as_id, as_text
from waferline.llm.tasks import Batches, to_record_batches, iter_records
from waferline.operators.joins import join_aggregates
from waferline.operators.running import with_running_columns
from waferline.schemas import BIGINT, BOOLEAN, INT, TEXT, struct
from waferline.scratch import materialize

Template = Callable[[Sequence[Turn]], str]
Span = tuple[int, int] | tuple[None, None]

NOT_FOUND = (None, None)
# Digits are unaffected by templates that trim, escape or change the case of text.
PROBE_TEXT = "7305918264"
CONTEXT_TURNS = 2
TURN_ORDER = ["lacks_turn", "turn", "role", "text"]

TURN_SPAN = struct(
    turn=BIGINT,
    role=TEXT,
    start=INT,
    end=INT,
    text_start=INT,
    text_end=INT,
    in_loss=BOOLEAN,
)
FORMATTED = struct(
    conv_id=BIGINT,
    part=BIGINT,
    n_parts=BIGINT,
    text=TEXT,
    spans=ArrayType(TURN_SPAN),
    rewrites_history=BOOLEAN,
)


@dataclass(frozen=True)
class ChatFormat:
    """Formatting options: the template, roles included in the loss mask, and turns per output row."""

    template: Template = render
    loss_roles: Collection[str] = ("assistant",)
    part_turns: int = 64

    def __post_init__(self) -> None:
        if self.part_turns < CONTEXT_TURNS:
            raise ValueError(f"A part must hold at least {CONTEXT_TURNS} turns")


class Rendering(NamedTuple):
    text: str
    turn_spans: list[Span]
    text_spans: list[Span]
    rewrites_history: bool


def format_conversations(
    turns_df: DataFrame, chat: ChatFormat = ChatFormat()
) -> DataFrame:
    """Render (conv_id, turn, role, text) rows into the `FORMATTED` schema.

    Each span holds the code point offsets in `text` of the whole turn and of its content. The
    content is included in the loss mask if `in_loss` is true. If the template rewrites history,
    only content offsets are available; dropped content has no offsets and is excluded from the loss.

    Conversations longer than `part_turns` turns are split across tasks and rows. Each later part
    is rendered with the previous two turns as context, and their output is then stripped, so the
    parts concatenate to the full rendering unless the template needs more context. If the template
    rewrites history, each part is rendered independently.

    Null roles and texts become empty strings, and long texts are not truncated. Null turn numbers
    sort last, and ties are broken by role and text. Rows are not deduplicated. Rows with a null
    conv_id form one conversation. Other columns are ignored, and empty input gives empty output.
    """
    df = turns_df.select(
        as_id("conv_id"), as_id("turn"), as_text("role"), as_text("text")
    )
    return (
        _split_into_parts(
            df.withColumn("lacks_turn", F.col("turn").isNull()), chat.part_turns
        )
        .repartition("conv_id", "part")
        .sortWithinPartitions("conv_id", "part", *TURN_ORDER)
        .mapInArrow(partial(_format_parts, chat), FORMATTED)
    )


def render_incrementally(
    template: Template, turns: Sequence[Turn], n_context: int = 0
) -> Rendering:
    """Render turns and compute their spans, using the first `n_context` turns only as context."""
    text = template(turns[:n_context]) if n_context else ""
    offset = len(text)
    turn_spans, text_spans = [], []
    for index in range(n_context, len(turns)):
        previous_text = text
        text = template(turns[: index + 1])
        if not text.startswith(previous_text):
            return _render_rewritten(template, turns[n_context:])
        start, end = _locate_text(template, turns[: index + 1], index, text)
        turn_spans.append((len(previous_text) - offset, len(text) - offset))
        text_spans.append(
            NOT_FOUND if start is None else (start - offset, end - offset)
        )
    return Rendering(text[offset:], turn_spans, text_spans, False)


def _render_rewritten(template: Template, turns: Sequence[Turn]) -> Rendering:
    """Locate every turn's text in the final output, since rewrites invalidate earlier offsets."""
    text = template(turns)
    text_spans = [
        _locate_text(template, turns, index, text) for index in range(len(turns))
    ]
    return Rendering(text, [NOT_FOUND] * len(turns), text_spans, True)


def _locate_text(
    template: Template, turns: Sequence[Turn], index: int, text: str
) -> Span:
    """Locate a turn's text by substituting a probe; the prefix and suffix must match `text`."""
    probe = PROBE_TEXT
    while probe in text:
        probe += "0" * len(probe)
    probe_turns = [*turns[:index], Turn(turns[index].role, probe), *turns[index + 1 :]]
    prefix, found, suffix = template(probe_turns).partition(probe)
    start, end = len(prefix), len(text) - len(suffix)
    is_match = (
        found and start <= end and text.startswith(prefix) and text.endswith(suffix)
    )
    return (start, end) if is_match else NOT_FOUND


def _split_into_parts(df: DataFrame, part_turns: int) -> DataFrame:
    """Add `part` and `n_parts`, copying the last turns of each part into the next as context."""
    n_parts = integer_divide(F.count("*") + part_turns - 1, part_turns).alias("n_parts")
    long_convs_df = materialize(
        df.groupBy("conv_id").agg(n_parts).where(F.col("n_parts") > 1)
    )
    single_part_columns = {
        "part": F.lit(0).cast("bigint"),
        "n_parts": F.lit(1).cast("bigint"),
    }
    if long_convs_df.isEmpty():
        return df.withColumns(single_part_columns)

    multi_part_df = join_aggregates(df, long_convs_df, ["conv_id"], "inner").withColumn(
        "key", F.struct("conv_id")
    )
    numbered_df = with_running_columns(
        multi_part_df, ["key"], TURN_ORDER, totals={"number": F.lit(1)}
    )
    index = F.col("number") - 1
    last_part = F.least(
        integer_divide(index + CONTEXT_TURNS, part_turns), F.col("n_parts") - 1
    )
    first_part = integer_divide(index, part_turns)
    parts_df = numbered_df.withColumn(
        "part", F.explode(F.sequence(first_part, last_part))
    )
    single_part_df = join_aggregates(
        df, long_convs_df, ["conv_id"], "left_anti"
    ).withColumns(single_part_columns)
    return single_part_df.unionByName(parts_df.drop("key", "number"))


def _format_parts(chat: ChatFormat, batches: Batches) -> Batches:
    def iter_formatted_rows() -> Iterator[dict]:
        group_key = itemgetter("conv_id", "part", "n_parts")
        for (conv_id, part, n_parts), group in groupby(
            iter_records(batches), group_key
        ):
            rows, n_context = list(group), CONTEXT_TURNS if part else 0
            turns = [Turn(row["role"], row["text"]) for row in rows]
            rendering = render_incrementally(chat.template, turns, n_context)
            rows_with_spans = zip(
                rows[n_context:],
                rendering.turn_spans,
                rendering.text_spans,
                strict=True,
            )
            yield {
                "conv_id": conv_id,
                "part": part,
                "n_parts": n_parts,
                "text": rendering.text,
                "spans": [_turn_span(chat, *item) for item in rows_with_spans],
                "rewrites_history": rendering.rewrites_history,
            }

    return to_record_batches(
        iter_formatted_rows(), to_arrow_schema(FORMATTED), lambda row: len(row["text"])
    )


def _turn_span(chat: ChatFormat, row: dict, turn_span: Span, text_span: Span) -> tuple:
    in_loss = row["role"] in chat.loss_roles and text_span != NOT_FOUND
    return row["turn"], row["role"], *turn_span, *text_span, in_loss
