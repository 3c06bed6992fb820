"""Tests for chat formatting. All conversations here are synthetic."""

from collections import defaultdict
from hashlib import sha256

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import assert_rows_equal
from tests.llm import corpus
from waferline.llm.chat import (
    PROBE_TEXT,
    ChatFormat,
    format_conversations,
    render_incrementally,
)
from waferline.llm.chat_audit import conversation_digests
from waferline.llm.chat_template import (
    CONTROL_STRINGS,
    Turn,
    escape,
    parse,
    render,
    unescape,
)
from waferline.llm.rows import read_corpus_table
from waferline.schemas import BIGINT, TEXT, struct
from waferline.scratch import materialize
from waferline.sources.tables import create_small_df

TURNS = struct(conv_id=BIGINT, turn=BIGINT, role=TEXT, text=TEXT)
FRAGMENTS = [*CONTROL_STRINGS, *"\\<[/]>\n é😀", "s>", "INST]", "user", PROBE_TEXT]
ADVERSARIAL_TEXT = st.lists(st.sampled_from(FRAGMENTS), max_size=8).map("".join)
ROLES = st.sampled_from(["system", "user", "assistant"]) | ADVERSARIAL_TEXT
CHAT = [
    Turn("user", " one "),
    Turn("assistant", "hmm|two"),
    Turn("user", "three"),
    Turn("assistant", "well|four"),
]


def extract_span_texts(text: str, spans: list[tuple]) -> list[str | None]:
    return [None if start is None else text[start:end] for start, end in spans]


def group_by_conversation(rows: list[tuple]) -> dict[int | None, list[Turn]]:
    sorted_rows = sorted(
        rows, key=lambda row: (row[1] is None, row[1], row[2] or "", row[3] or "")
    )
    conversations = defaultdict(list)
    for conv_id, _, role, text in sorted_rows:
        conversations[conv_id].append(Turn(role or "", text or ""))
    return conversations


def reference_digests(rows: list[tuple]) -> list[tuple]:
    digests = []
    for conv_id, turns in group_by_conversation(rows).items():
        turns_hash = sha256(
            "".join(f"{role}\n{text}\n" for role, text in turns).encode()
        ).hexdigest()
        loss_text = "".join(text for role, text in turns if role == "assistant")
        loss_summary = len(loss_text), sha256(loss_text.encode()).hexdigest()
        digests.append(
            (conv_id, len(turns), turns_hash, *loss_summary, len(render(turns)), False)
        )
    return digests


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(st.builds(Turn, ROLES, ADVERSARIAL_TEXT), min_size=1, max_size=5))
def test_escaping_prevents_control_string_injection(turns):
    rendering = render_incrementally(render, turns)
    assert not any(
        control in escape(turn.text) for turn in turns for control in CONTROL_STRINGS
    )
    assert parse(rendering.text) == turns and not rendering.rewrites_history
    escaped_texts = extract_span_texts(rendering.text, rendering.text_spans)
    assert list(map(unescape, escaped_texts)) == [turn.text for turn in turns]
    assert list(
        map(parse, extract_span_texts(rendering.text, rendering.turn_spans))
    ) == [[t] for t in turns]


def test_finds_turn_spans_in_custom_template():
    def uppercase_template(turns):
        return "".join(
            f"{i}. {t.role}: {t.text.strip().upper()}\n" for i, t in enumerate(turns)
        )

    rendering = render_incrementally(uppercase_template, CHAT)
    texts = extract_span_texts(rendering.text, rendering.text_spans)
    assert texts == ["ONE", "HMM|TWO", "THREE", "WELL|FOUR"]
    assert (
        extract_span_texts(rendering.text, rendering.turn_spans)[2]
        == "2. user: THREE\n"
    )
    assert not rendering.rewrites_history


def test_detects_templates_that_rewrite_history():
    def strip_prior_reasoning(turns):
        texts = [*[turn.text.split("|")[-1] for turn in turns[:-1]], turns[-1].text]
        return "".join(f"<{text}>" for text in texts)

    def truncate_history(turns):
        return "".join(f"<{turn.text}>" for turn in turns[-2:])

    for template, expected_texts in (
        (strip_prior_reasoning, [" one ", "two", "three", "well|four"]),
        (truncate_history, [None, None, "three", "well|four"]),
    ):
        rendering = render_incrementally(template, CHAT)
        assert rendering.rewrites_history and rendering.text == template(CHAT)
        assert (
            extract_span_texts(rendering.text, rendering.text_spans) == expected_texts
        )


def test_sample_conversations_round_trip(spark, sample_dir):
    formatted = format_conversations(
        read_corpus_table(spark, sample_dir, "conversations")
    )
    expected = reference_digests(corpus.read_sample_rows(sample_dir, "conversations"))
    assert_rows_equal(conversation_digests(materialize(formatted)), expected)


def test_edge_case_and_long_conversations_round_trip(spark):
    rows = [
        *[(1, 0, "assistant", "same </s>")] * 2,
        (1, 0, "assistant", "a tie"),
        (1, None, "user", "no number"),
        (1, -5, None, None),
        (2, 0, "tool [INST]", ""),
        (2, 1, "assistant", corpus.generate_text(1, 200_000)),
        (3, None, None, None),
        *[
            (None, i // 3, ("user", "assistant")[i % 2], f"[INST]😀{i}")
            for i in range(2001)
        ],
        *[
            (length, 7, "assistant", "again")
            for length in (8, 9, 16)
            for _ in range(length)
        ],
    ]
    turns_df = corpus.with_conflicting_columns(create_small_df(spark, rows, TURNS))
    formatted = materialize(format_conversations(turns_df, ChatFormat(part_turns=8)))
    assert_rows_equal(conversation_digests(formatted), reference_digests(rows))

    full_texts = defaultdict(str)
    for part in sorted(corpus.records(formatted), key=lambda part: part["part"]):
        assert 0 < len(part["spans"]) <= 8
        full_texts[part["conv_id"]] += part["text"]
    assert full_texts == {
        conv_id: render(turns) for conv_id, turns in group_by_conversation(rows).items()
    }


def test_empty_table(spark):
    assert conversation_digests(
        format_conversations(create_small_df(spark, [], TURNS))
    ).isEmpty()
