"""Tests for building chat training examples and parsing them back. All turns are synthetic."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows, rows
from tests.llm.corpus import with_conflicting_columns
from tests.samples import make_df
from tillhouse.llm.chat import (
    ChatTemplate,
    audit_examples,
    expand_replies,
    trained_text,
)

DDL = "conv_id bigint, turn bigint, role string, text string"
SHORT_TEMPLATE = ChatTemplate("<o>", "<s>", "<c>", reserved=())


def expected_digests(turns: list[tuple]) -> list[tuple]:
    """Compute the expected audit rows directly from the input turns."""
    sorted_turns = sorted(
        (conv_id, turn is None, turn or 0, role or "", text or "")
        for conv_id, turn, role, text in turns
    )
    conversations = {}
    for conv_id, _, _, role, text in sorted_turns:
        conversations.setdefault(conv_id, []).append((role, text))
    expected = []
    for conv_id, messages in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        replies = "".join(text for role, text in messages if role == "assistant")
        hashes = [sha256(text.encode()).hexdigest() for text in (transcript, replies)]
        expected.append((conv_id, len(messages), hashes[0], len(replies), hashes[1]))
    return expected


def test_each_reply_yields_one_example_with_full_context(spark):
    messages = [
        ("user", "¿1?"),
        ("assistant", "😀"),
        ("user", "<c>"),
        ("assistant", "<o>"),
    ]
    messages.append(("user", ""))
    turns = make_df(
        spark, [(7, i, *message) for i, message in enumerate(messages)][::-1], DDL
    )
    first_text = "<o>user<s>¿1?<c><o>assistant<s>😀<c>"
    second_text = first_text + r"<o>user<s><\c><c><o>assistant<s><\o><c>"
    examples = expand_replies(turns, SHORT_TEMPLATE)
    assert_rows(
        examples,
        [(7, 0, False, 2, first_text, 31, 32), (7, 1, True, 4, second_text, 67, 71)],
    )
    assert_rows(examples.select(trained_text(SHORT_TEMPLATE)), [("😀",), ("<o>",)])
    last_example = expand_replies(turns, SHORT_TEMPLATE, keep_unanswered=True).filter(
        "is_last"
    )
    assert_rows(last_example, [(7, 2, True, 5, second_text + "<o>user<s><c>", 84, 84)])


def test_escaping_neutralizes_control_strings_and_round_trips(spark):
    rng, template = random.Random(10), ChatTemplate()
    controls = template.control_strings
    fragments = [
        *controls,
        *[control[1:] for control in controls],
        "<",
        "[",
        "\\",
        "\\",
        "$1",
        "\n",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(7))) for _ in range(3000)]
    escaped_col = template.escape(F.col("text"))
    df = make_df(spark, list(zip([*texts, r"a\b <b> [1]"])), "text string")
    actual = rows(df.select("text", escaped_col, template.unescape(escaped_col)))
    assert all(text == unescaped for text, _, unescaped in actual)
    assert not any(
        control in escaped for _, escaped, _ in actual for control in controls
    )
    assert (r"a\b <b> [1]",) * 3 in actual


def test_edge_case_and_long_conversations_round_trip(spark):
    rng = random.Random(11)
    roles = ["user", "assistant", "assistant", "system", None, "a<|im_sep|>\n"]
    texts = [
        None,
        "",
        "<|im_end|>",
        "<",
        "</s>[INST] ok [/INST]",
        "ñ\n😀",
        "\\",
        "x" * 3000,
    ]
    turns = [
        (conv_id, *map(rng.choice, ([None, *range(num_turns)], roles, texts)))
        for conv_id, num_turns in enumerate([1, 1, 2, 3, 5, 8, 32, 33, 400])
        for _ in range(num_turns)
    ]
    turns += [*turns[:20], (99, 0, "user", "alone"), *[(64, 0, "assistant", "a")] * 64]
    input_df = with_conflicting_columns(
        make_df(spark, [*turns, (None, 0, "assistant", "lost")], DDL)
    )
    examples = expand_replies(input_df, keep_unanswered=True)
    assert_rows(
        audit_examples(examples).drop("formatted_chars"), expected_digests(turns)
    )
    assert expand_replies(input_df).count() == sum(
        role == "assistant" for *_, role, _ in turns
    )


def test_empty_input_yields_no_examples(spark):
    assert audit_examples(expand_replies(make_df(spark, [], DDL))).collect() == []


@pytest.mark.parametrize("reserved", ["<<SYS>>", "x", "a\\b"])
def test_rejects_template_with_irreversible_escaping(reserved):
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(reserved=(reserved,))
