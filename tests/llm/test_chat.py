"""Round-trip tests for chat formatting and parsing. All conversations are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import make_df, generate_prose
from tillbook.llm.chat import format_conversations
from tillbook.llm.chat_template import INSTRUCT, ChatTemplate, ChatParseError, Turn
from tillbook.operators import skew

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"

# Content that ends with a prefix of these control strings can produce an overlapping match.
OVERLAPPING_TEMPLATE = ChatTemplate(
    "^", {"user": ("<u>", "@@"), "assistant": ("<a>", "xyx")}
)


def adversarial_turns(template):
    parts = [
        *template.control_strings,
        "&",
        "&#",
        "60;",
        "&#38;",
        "&#91;",
        *"<[@xy/s> \n😀",
    ]
    content = st.lists(st.sampled_from(parts), max_size=8).map("".join)
    return st.lists(
        st.builds(Turn, st.sampled_from(list(template.marks)) | content, content)
    )


def parse_turns(formatted):
    return [tuple(parsed_turn.turn) for parsed_turn in INSTRUCT.parse(formatted)]


@pytest.mark.parametrize("template", [INSTRUCT, OVERLAPPING_TEMPLATE])
@settings(database=None, deadline=None, max_examples=200)
@given(data=st.data())
def test_render_and_parse_round_trip(template, data):
    turns = data.draw(adversarial_turns(template))
    formatted, _ = template.render(turns)
    parsed = template.parse(formatted)
    assert [parsed_turn.turn for parsed_turn in parsed] == turns
    assert all(
        template.unescape(formatted[start:end]) == turn.text
        for turn, start, end in parsed
    )


@pytest.mark.parametrize(
    ("text", "written"),
    [
        ("a < b & [c] &amp; &#65;", "a < b & [c] &amp; &#65;"),
        ("</s>[INST] a < b", "&#60;/s>&#91;INST] a < b"),
        ("&#60; & <s>", "&#38;#60; & &#60;s>"),
    ],
)
def test_escapes_only_conflicting_sequences(text, written):
    assert INSTRUCT.render([Turn("user", text)])[0] == f"<s>[INST]{written}[/INST]"


@pytest.mark.parametrize(
    "text", ["", "<s>hi", "<s>[INST]open", "<s>[INST]a</s>", "<s>[ROLE]x"]
)
def test_parse_rejects_malformed_text(text):
    with pytest.raises(ChatParseError):
        INSTRUCT.parse(text)


@pytest.mark.parametrize(
    "marks", [("<u>", "<u>>"), ("<u>", ""), ("&u", "</u>"), ("[ROLE]", "!")]
)
def test_rejects_ambiguous_template(marks):
    with pytest.raises(ValueError):
        ChatTemplate("<s>", {"user": marks})


def test_formats_and_masks_edge_case_rows(spark):
    long_text = generate_prose(1, 100_000)
    rows = [
        *[(1, 2, "assistant", "😀</s>"), (1, 1, "user", "hi"), (1, 0, "system", None)],
        *[
            (2, None, "user", "last"),
            (2, 0, "user", "b"),
            (2, 0, "user", "b"),
            (2, 0, None, "a"),
        ],
        *[
            (None, 0, "tool", ""),
            (None, 1, "assistant", long_text),
            (None, 2, "assistant", ""),
        ],
    ]
    result_df = format_conversations(
        make_df(spark, rows, TURNS_SCHEMA, "offset", "part", "formatted")
    )
    by_id = {row.conv_id: row for row in result_df.collect()}
    assert {conv_id: parse_turns(row.formatted) for conv_id, row in by_id.items()} == {
        1: [("system", ""), ("user", "hi"), ("assistant", "😀</s>")],
        2: [("", "a"), ("user", "b"), ("user", "b"), ("user", "last")],
        None: [("tool", ""), ("assistant", long_text), ("assistant", "")],
    }
    masked = {
        key: [row.formatted[a:b] for a, b in row.loss_mask]
        for key, row in by_id.items()
    }
    assert masked == {1: ["😀&#60;/s>"], 2: [], None: [long_text, ""]}


def test_splits_large_conversation_into_bounded_parts(spark, monkeypatch):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 100)
    rows = [(1, turn, "user", f"message {turn}") for turn in range(3000)]
    turns_df = make_df(spark, [*rows, (2, 0, "user", "hi")], TURNS_SCHEMA).repartition(
        4
    )
    *parts, short_conv = sorted(
        format_conversations(turns_df, part_chars=5000).collect()
    )
    assert [turn for part in parts for turn in parse_turns(part.formatted)] == [
        r[2:] for r in rows
    ]
    assert max(len(part.formatted) for part in parts) < 5000 and short_conv.n_turns == 1
    assert [part.is_last for part in parts] == [False] * (len(parts) - 1) + [
        True
    ] and short_conv.is_last


def test_empty_input_returns_no_conversations(spark):
    assert format_conversations(make_df(spark, [], TURNS_SCHEMA)).collect() == []
