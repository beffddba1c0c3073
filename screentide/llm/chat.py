"""Deduplicate chat logs by prefix and render them as training text.

Loggers that store the full history with each request produce conversations that are prefixes of
longer ones. Each turn gets a rolling hash of the conversation up to that turn. A conversation whose
final hash matches a non-final hash of another is such a prefix, and an anti-join removes it before
rendering. All transformations use SQL expressions.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame

from screentide.functions.expressions import literal, named
from screentide.operators.combining import join_lookup
from screentide.operators.ordering import with_running_total, with_range_blocks
from screentide.workspace import Store, materialize, scratch, shuffles_released

TURNS_PER_PART = 1024

_MESSAGE_ORDER = ("unnumbered", "turn", "digest")
_MESSAGE_KEY = ("conv_id", *_MESSAGE_ORDER)


class ChatTemplate(NamedTuple):
    """Turn delimiters (ChatML by default) and the role whose turns the model is trained on."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    learned_role: str = "assistant"


def _normalise_messages(turns: DataFrame) -> DataFrame:
    normalised = turns.where("conv_id IS NOT NULL").selectExpr(
        "conv_id",
        "turn IS NULL AS unnumbered",
        "coalesce(turn, 0) AS turn",
        "coalesce(role, 'unknown') AS role",
        "coalesce(text, '') AS text",
    )
    digest = "unhex(left(sha2(length(role) || ':' || role || text, 256), 32))"
    return normalised.selectExpr("*", f"{digest} AS digest")


def _compute_prefix_hashes(messages: DataFrame, store: Store) -> DataFrame:
    """Return each distinct message's key, `position`, `n_turns` and inclusive `prefix_hash`.

    The prefix hash is a running sum of 96-bit hashes of position and content. The sum is computed
    in blocks, so no single task has to process an entire conversation.
    """
    window_kwargs = {"order": _MESSAGE_ORDER, "block": "block", "within": ["conv_id"]}
    blocks = with_range_blocks(
        messages.select(*_MESSAGE_KEY).distinct(), _MESSAGE_KEY, store
    )
    high_bits, low_bits = (
        f"cast(conv(substr(mark, {pos}, 12), 16, 10) AS decimal(15))" for pos in (1, 13)
    )
    message_hashes = store(
        with_running_total(blocks, "1", "position", **window_kwargs)
        .selectExpr("*", "sha2(digest || binary(string(position)), 256) AS mark")
        .selectExpr(
            *blocks.columns,
            "position",
            "out_of AS n_turns",
            f"{high_bits} * {1 << 48} + {low_bits} AS term",
        )
    )
    prefix_hashes = with_running_total(
        message_hashes, "term", "prefix_hash", **window_kwargs
    )
    return store(
        prefix_hashes.select(*_MESSAGE_KEY, "position", "n_turns", "prefix_hash")
    )


def _filter_maximal_conversations(hashes: DataFrame) -> DataFrame:
    distinct_conversations = (
        hashes.where("position = n_turns")
        .groupBy("position", "prefix_hash")
        .agg(*named(conv_id="min(conv_id)", n_copies="count(*)"))
    )
    prefixes = (
        hashes.where("position < n_turns").select("position", "prefix_hash").distinct()
    )
    return distinct_conversations.join(
        prefixes, ["position", "prefix_hash"], "anti"
    ).selectExpr("conv_id", "position AS n_turns", "n_copies")


def _deduplicate_conversations(
    messages: DataFrame, turns_per_part: int
) -> tuple[DataFrame, DataFrame]:
    """Return the maximal conversations and the `later_part` index of each message after part 0.

    Only these two results outlive the call, so the intermediate hashes are deleted from disk before
    any text is shuffled.
    """
    spark = messages.sparkSession
    with shuffles_released(spark), scratch(spark) as store:
        hashes = _compute_prefix_hashes(messages, store)
        part_lookup = hashes.where(f"position > {turns_per_part}").selectExpr(
            *_MESSAGE_KEY, f"(position - 1) DIV {turns_per_part} AS later_part"
        )
        return materialize(_filter_maximal_conversations(hashes)), materialize(
            part_lookup
        )


def find_maximal_conversations(turns: DataFrame) -> DataFrame:
    """Return `conv_id`, `n_turns` and `n_copies` for the conversations `format_chats` renders."""
    return _deduplicate_conversations(_normalise_messages(turns), TURNS_PER_PART)[0]


def _render_chat_sql(template: ChatTemplate) -> list[str]:
    """Build SQL expressions for `text` and `learned_spans` from a sorted `messages` array."""
    before_role, after_role, after_text, learned_role = map(literal, template)
    header = f"{before_role} || message.role || {after_role}"
    turn = f"{header} || message.text || {after_text}"
    start, end = (f"done.chars + length({text})" for text in (header, turn))
    span = f"array(named_struct('start', {start}, 'end', {end}))"
    spans = f"""aggregate(
        messages,
        named_struct('chars', 0, 'spans', cast(array() AS array<struct<start: int, end: int>>)),
        (done, message) -> named_struct(
            'chars', {end},
            'spans', if(message.role = {learned_role}, done.spans || {span}, done.spans)),
        done -> done.spans)"""
    text = f"array_join(transform(messages, message -> {turn}), '')"
    return [f"{text} AS text", f"{spans} AS learned_spans"]


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render (conv_id, turn, role, text) rows as conversations, dropping prefixes of longer ones.

    Returns `conv_id`, `part`, `n_turns`, `n_copies`, `text` and `learned_spans`. The spans are
    zero-based, end-exclusive character ranges covering each `learned_role` message and its closing
    delimiter. Conversations longer than `turns_per_part` turns continue in parts 1, 2 and so on.

    Conversations are compared by their sequence of roles and texts, not by turn numbers. Among
    duplicates, the smallest id is kept and `n_copies` holds the count. Duplicate rows count once.
    Distinct messages with the same turn number are all kept, ordered by hash; null turn numbers
    sort last. A null role becomes `unknown` and null text becomes an empty string. Rows with a null
    `conv_id` are dropped.
    """
    messages = _normalise_messages(turns)
    conversations, part_lookup = _deduplicate_conversations(messages, turns_per_part)
    last_part = f"(n_turns - 1) DIV {turns_per_part}"
    output_parts = conversations.selectExpr(
        "*", f"explode(sequence(0, {last_part})) AS part"
    )
    # Hex-encode the digest because collect_set compares nested byte arrays by identity.
    message_struct = "struct(unnumbered, turn, hex(digest) AS digest, role, text)"
    return (
        join_lookup(messages, part_lookup, _MESSAGE_KEY)
        .groupBy("conv_id", *named(part="coalesce(later_part, 0)"))
        .agg(*named(messages=f"sort_array(collect_set({message_struct}))"))
        .join(output_parts, ["conv_id", "part"])
        .selectExpr(
            "conv_id", "part", "n_turns", "n_copies", *_render_chat_sql(template)
        )
    )
