"""Test chat snapshot deduplication against a brute-force reference. All turns are synthetic."""

import random
import re

from screentide.llm.chat import ChatTemplate, format_chats
from screentide.llm.queries import formatted_chats
from tests.comparing import make_df
from tests.llm.samples import to_multiset, read_table_rows

SCHEMA = "conv_id long, turn long, role string, text string"
PLAIN_TEMPLATE = ChatTemplate("[", "]", ";")


def _brute_force_dedup(turns: list[tuple]) -> dict[int, list[tuple]]:
    chats = {}
    for conv_id, _, *message in sorted(set(turns)):
        chats.setdefault(conv_id, []).append(tuple(message))
    return {
        conv_id: chat
        for conv_id, chat in chats.items()
        if not any(
            other[: len(chat)] == chat
            and (len(other) > len(chat) or other_id < conv_id)
            for other_id, other in chats.items()
        )
    }


def test_drops_prefix_duplicates_and_renders_conversations_in_parts(spark):
    rng = random.Random(0)
    turns = [
        (
            conv_id,
            conv_id + 3 * turn,
            ("user", "assistant")[turn % 2],
            rng.choice("aab"),
        )
        for conv_id in range(150)
        for turn in range(rng.randint(1, 7))
    ]
    df = make_df(spark, turns + turns[:40], SCHEMA).selectExpr(
        "*", "1 AS digest", "2 AS part"
    )
    result = format_chats(df.repartition(5), PLAIN_TEMPLATE, turns_per_part=3)
    expected = [
        (
            conv_id,
            start // 3,
            len(chat),
            "".join(f"[{r}]{t};" for r, t in chat[start : start + 3]),
        )
        for conv_id, chat in _brute_force_dedup(turns).items()
        for start in range(0, len(chat), 3)
    ]
    assert to_multiset(
        result.select("conv_id", "part", "n_turns", "text")
    ) == to_multiset(expected)


def test_handles_edge_case_turns(spark):
    long_text = "word " * 200_000
    turns = [
        *((conv_id, 0, "user", "🙂?") for conv_id in (1, 2, 3)),
        *((conv_id, None, "assistant", "é") for conv_id in (2, 3)),
        (4, 0, None, None),
        (5, 0, "a", "bc"),
        (6, 0, "ab", "c"),
        (7, 0, "user", "tie"),
        (7, 0, "user", "draw"),
        (8, 0, "user", long_text),
        (None, 0, "user", "lost"),
    ]
    rows = {
        row.conv_id: row
        for row in format_chats(make_df(spark, turns, SCHEMA), PLAIN_TEMPLATE).collect()
    }
    assert rows.keys() == {2, 4, 5, 6, 7, 8}
    assert rows[2][2:] == (2, 2, "[user]🙂?;[assistant]é;", [(20, 22)])
    assert rows[4].text == "[unknown];"
    assert sorted(rows[7].text.split(";")) == ["", "[user]draw", "[user]tie"]
    assert rows[8].text == f"[user]{long_text};"


def test_query_renders_chatml_without_python_udfs(spark, small_dir, capsys):
    result = formatted_chats(spark, small_dir)
    result.explain()
    assert not re.search("Python|Arrow", capsys.readouterr().out)
    chats = _brute_force_dedup(
        read_table_rows(small_dir, "conversations", "conv_id", "turn", "role", "text")
    )
    rows = result.collect()
    assert sorted(row.conv_id for row in rows) == sorted(chats)
    for row in rows:
        chat = chats[row.conv_id]
        assert row.text == "".join(
            f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in chat
        )
        responses = [
            f"{text}<|im_end|>\n" for role, text in chat if role == "assistant"
        ]
        assert [row.text[start:end] for start, end in row.learned_spans] == responses


def test_empty_input_returns_no_rows(spark):
    assert format_chats(make_df(spark, [], SCHEMA)).isEmpty()
