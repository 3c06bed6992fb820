"""Round-trip validation of formatted conversations, to detect lost text or incorrect loss masks."""

from collections.abc import Iterable
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from waferline.llm.chat_template import parse, unescape
from waferline.llm.tasks import Batches, to_record_batches, iter_records
from waferline.schemas import BIGINT, BOOLEAN, TEXT, struct

DIGESTS = struct(
    conv_id=BIGINT,
    n_turns=BIGINT,
    turns_sha256=TEXT,
    loss_chars=BIGINT,
    loss_sha256=TEXT,
    formatted_chars=BIGINT,
    rewrites_history=BOOLEAN,
)


def conversation_digests(formatted_df: DataFrame) -> DataFrame:
    """Return one `DIGESTS` row per conversation. The input must use the default template.

    turns_sha256 covers the role and text of every parsed turn, each followed by a line feed.
    loss_chars and loss_sha256 cover the unescaped text included in the loss mask. Partial digests
    cannot be merged, so the parts of a long conversation stream through a single task, in order.
    `formatted_df` is scanned twice.
    """
    single_part_df = formatted_df.where("n_parts = 1")
    multi_part_df = formatted_df.where("n_parts > 1")
    multi_part_df = multi_part_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    return single_part_df.mapInArrow(_digest_all, DIGESTS).union(
        multi_part_df.mapInArrow(_digest_all, DIGESTS)
    )


def _digest_all(batches: Batches) -> Batches:
    conversations = groupby(iter_records(batches), itemgetter("conv_id"))
    return to_record_batches(
        (_digest(*group) for group in conversations), to_arrow_schema(DIGESTS)
    )


def _digest(conv_id: int | None, parts: Iterable[dict]) -> dict:
    turns_hash, loss_hash = sha256(), sha256()
    n_turns = loss_chars = formatted_chars = 0
    rewrites_history = False
    for part in parts:
        formatted_chars += len(part["text"])
        rewrites_history |= part["rewrites_history"]
        for role, text in parse(part["text"]):
            n_turns += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
        for span in filter(itemgetter("in_loss"), part["spans"]):
            text = unescape(part["text"][span["text_start"] : span["text_end"]])
            loss_chars += len(text)
            loss_hash.update(text.encode())
    return {
        "conv_id": conv_id,
        "n_turns": n_turns,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
        "rewrites_history": rewrites_history,
    }
