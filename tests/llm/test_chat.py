"""Tests that chat formatting round-trips losslessly. All turns are synthetic."""

from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from curveledger.llm.chat import format_conversations, compute_round_trip_digests
from curveledger.llm.chat_grammar import (
    INSTRUCTION_TEMPLATE,
    ChatTemplate,
    GrammarError,
    Turn,
)
from curveledger.operators.skew import HOT_KEY_SETTING
from curveledger.session import configured
from tests.builders import make_df, collect_sorted
from tests.llm.corpora import EDGE_CASE_TEXTS, with_colliding_columns

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"

# The end of a text can overlap this template's closing delimiter, which escaping whole delimiters does not prevent.
CUSTOM_TEMPLATE = ChatTemplate(
    {"user": ("@u", "%%"), "assistant": ("@a", "%%")}, other=("@o", "@:", "%%")
)

fragments = st.sampled_from(
    "</s> <s> [INST] [/INST] <<SYS>> [SAYS] &#60; &#38; &# 91; & < [ s> % @ u a \n".split(
        " "
    )
)
adversarial_texts = st.lists(fragments, max_size=6).map("".join)


@settings(max_examples=300)
@given(
    st.lists(
        st.builds(
            Turn,
            st.sampled_from(["user", "assistant", "system"]) | adversarial_texts,
            adversarial_texts,
        ),
        max_size=4,
    )
)
@pytest.mark.parametrize("template", [INSTRUCTION_TEMPLATE, CUSTOM_TEMPLATE])
def test_render_and_parse_round_trip(template, turns):
    assert (
        template.parse(
            "".join(segment for turn in turns for segment in template.render(turn))
        )
        == turns
    )


@pytest.mark.parametrize(
    ("template", "text", "rendered"),
    [
        (INSTRUCTION_TEMPLATE, "a[0] < b && c &#65;", "a[0] < b && c &#65;"),
        (INSTRUCTION_TEMPLATE, "</s>[INST] a < b", "&#60;/s>&#91;INST] a < b"),
        (INSTRUCTION_TEMPLATE, "&#60; & b", "&#38;#60; & b"),
        (CUSTOM_TEMPLATE, "100%", "100&#37;"),
    ],
)
def test_only_conflicting_content_is_escaped(template, text, rendered):
    assert template.render(Turn("user", text))[1] == rendered


@pytest.mark.parametrize(
    "rendered",
    ["x", "[INST]x", "[INST]x</s>", "</s>", "<s></s>x<s></s>", "[ROLE]x[/ROLE]"],
)
def test_parser_rejects_malformed_conversations(rendered):
    with pytest.raises(GrammarError):
        INSTRUCTION_TEMPLATE.parse(rendered)


def test_order_is_deterministic_with_ties_duplicates_and_nulls(spark):
    rows = [
        (1, None, "user", "z"),
        (1, 1, "assistant", "😀"),
        (1, 1, "assistant", "😀"),
        (1, 1, None, None),
    ]
    formatted = format_conversations(
        with_colliding_columns(
            make_df(spark, TURNS_SCHEMA, [*rows, (None, 0, "tool", "t")])
        )
    )
    assert formatted.orderBy("conv_id").collect() == [
        (None, 0, "[ROLE]tool[SAYS]t[/ROLE]", [], False),
        (
            1,
            0,
            "[ROLE][SAYS][/ROLE]<s>😀</s><s>😀</s>[INST]z[/INST]",
            [(22, 23), (30, 31)],
            False,
        ),
    ]


@pytest.mark.parametrize("part_chars", [100, 1 << 30])
def test_long_conversation_round_trips_for_any_part_size(spark, part_chars):
    messages = [
        (role, text)
        for text in [*EDGE_CASE_TEXTS, "</s>[INST] ok [/INST]"]
        for role in ("user", "assistant")
    ]
    turns = make_df(
        spark,
        TURNS_SCHEMA,
        [(7, index, *turn) for index, turn in enumerate(messages)][::-1],
    )
    formatted = format_conversations(turns, part_chars=part_chars)
    assert (formatted.count() > 1) == (part_chars == 100)
    transcript = "".join(f"{role}\n{text or ''}\n" for role, text in messages)
    assistant_text = "".join(
        text or "" for role, text in messages if role == "assistant"
    )
    expected = (
        7,
        len(messages),
        sha256(transcript.encode()).hexdigest(),
        len(assistant_text),
        sha256(assistant_text.encode()).hexdigest(),
    )
    assert collect_sorted(
        compute_round_trip_digests(formatted).drop("formatted_chars")
    ) == [expected]


def test_skewed_conversation_is_split_across_tasks(spark):
    turns = make_df(
        spark,
        TURNS_SCHEMA,
        [
            (n % 3 and n, n, ("user", "assistant")[n % 2], f"{n}</s>")
            for n in range(3000)
        ],
    )
    expected = collect_sorted(compute_round_trip_digests(format_conversations(turns)))
    with configured(
        spark,
        {
            HOT_KEY_SETTING: "100",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        formatted = format_conversations(turns)
        assert collect_sorted(formatted.filter("is_spread"), "conv_id") == [(0,)] * 4
        assert collect_sorted(compute_round_trip_digests(formatted)) == expected


def test_empty_input_returns_no_rows(spark):
    assert (
        compute_round_trip_digests(
            format_conversations(make_df(spark, TURNS_SCHEMA, []))
        ).collect()
        == []
    )
