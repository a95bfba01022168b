"""Tests for preference pair prompts, completions and loss masks, using synthetic chat turns."""

from __future__ import annotations

import random
from itertools import compress, takewhile

import pytest
from tokenizers import Tokenizer

from eurotally.llm.preferences import (
    ChatTemplate,
    format_preferences,
    tokenize_preferences,
)
from eurotally.llm.tokenizing import broadcast_vocabulary
from tests.llm.support import make_df

TURN_SCHEMA = "pair_id bigint, side string, turn bigint, role string, text string"
MINIMAL_TEMPLATE = ChatTemplate("[", "]", "$", "|", trained_role="bot")


def make_pair_rows(pair_id, chosen, rejected):
    sides = {"chosen": chosen, "rejected": rejected}
    return [
        (pair_id, side, n, *turn.split(":"))
        for side, turns in sides.items()
        for n, turn in enumerate(turns)
    ]


def get_trained_spans(row, side):
    return [row[side][span.start : span.end] for span in row[f"{side}_mask"]]


@pytest.fixture(scope="module")
def formatted(strained_spark):
    rows = [
        *make_pair_rows(
            1,
            ["me:hi", "bot:é😀", "me:more", "bot:yes"],
            ["me:hi", "bot:é😀", "me:more", "bot:no$|[me]"],
        )
        * 2,
        *make_pair_rows(
            2, ["me:hi", "bot:😀", "me:same", "bot:end"], ["me:hi", "bot:b", "me:same"]
        ),
        *make_pair_rows(3, ["me:hi", "bot:a"], ["me:hi", "bot:a"]),
        *make_pair_rows(4, ["me:hi", "bot:a"], ["me:hi"]),
        *make_pair_rows(5, ["bot:" + "long " * 50_000], ["me:hi", "bot:a"]),
        *[(6, "chosen", None, "bot", "last"), (6, "rejected", 7, "bot", None)],
        *[(6, side, 0, None, "") for side in ("chosen", "rejected")],
        *[
            (None, "chosen", 0, "me", "lost"),
            (7, None, 0, "me", "lost"),
            (1, "other", 0, "me", "lost"),
        ],
    ]
    turns = make_df(strained_spark, rows, TURN_SCHEMA).selectExpr(
        "*", "1 AS chosen", "2 AS fork"
    )
    return {
        row.pair_id: row
        for row in format_preferences(turns, MINIMAL_TEMPLATE).collect()
    }


@pytest.mark.parametrize(
    ("pair_id", "status", "prompt", "chosen", "rejected"),
    [
        (1, "ok", "[me]hi$|[bot]é😀$|[me]more$|", "[bot]yes$|", "[bot]no$|[me]$|"),
        (2, "ok", "[me]hi$|", "[bot]😀$|[me]same$|[bot]end$|", "[bot]b$|[me]same$|"),
        (3, "identical", "[me]hi$|[bot]a$|", "", ""),
        (4, "untrainable", "[me]hi$|", "[bot]a$|", ""),
        (6, "ok", "[]$|", "[bot]last$|", "[bot]$|"),
    ],
)
def test_common_prefix_becomes_prompt(
    formatted, pair_id, status, prompt, chosen, rejected
):
    row = formatted[pair_id]
    assert (row.status, row.prompt, row.chosen, row.rejected) == (
        status,
        prompt,
        chosen,
        rejected,
    )


def test_masks_cover_responses_after_prompt(formatted):
    assert sorted(formatted) == [1, 2, 3, 4, 5, 6]
    assert get_trained_spans(formatted[1], "rejected") == ["no$|[me]$"]
    assert (
        get_trained_spans(formatted[2], "chosen"),
        get_trained_spans(formatted[2], "rejected"),
    ) == (["😀$", "end$"], ["b$"])
    assert (formatted[5].n_prompt_turns, get_trained_spans(formatted[5], "chosen")) == (
        0,
        ["long " * 50_000 + "$"],
    )


def test_each_pair_yields_one_row_split_by_position_regardless_of_turn_numbering(spark):
    rng = random.Random(1)
    rows = []
    conversations = {}
    messages = [("me", "a"), ("bot", "a"), ("bot", "é😀"), ("bot", "")]
    for pair_id in range(80):
        common_prefix = rng.choices(
            messages, k=5000 if pair_id == 0 else rng.randint(1, 3)
        )
        for side in ("chosen", "rejected"):
            conversations[pair_id, side] = turns = common_prefix + rng.choices(
                messages, k=rng.randint(0, 3)
            )
            start, step = rng.choice([0, 1, -7, 4095, 2**40]), rng.choice([1, 2, 5000])
            rows += [
                (pair_id, side, start + step * index, *turn)
                for index, turn in enumerate(turns)
            ]

    def render(turns):
        return "".join(f"[{role}]{text}$|" for role, text in turns)

    actual = format_preferences(
        make_df(spark, rows, TURN_SCHEMA), MINIMAL_TEMPLATE
    ).collect()
    assert sorted(row.pair_id for row in actual) == list(range(80))
    for row in actual:
        turn_pairs = zip(
            conversations[row.pair_id, "chosen"], conversations[row.pair_id, "rejected"]
        )
        prompt = [
            turn for turn, _ in takewhile(lambda pair: pair[0] == pair[1], turn_pairs)
        ]
        assert (row.n_prompt_turns, row.prompt) == (len(prompt), render(prompt))
        for side in ("chosen", "rejected"):
            completion = conversations[row.pair_id, side][len(prompt) :]
            assert row[side] == render(completion)
            assert get_trained_spans(row, side) == [
                f"{text}$" for role, text in completion if role == "bot"
            ]


def test_special_tokens_come_only_from_template(spark):
    special_token = "<|endoftext|>"
    tokenizer = Tokenizer.from_str(broadcast_vocabulary(spark).value["json"])
    turns = make_df(
        spark,
        make_pair_rows(
            1,
            [f"{special_token}:a{special_token}b", f"assistant:{special_token}"],
            [f"{special_token}:a{special_token}b"],
        ),
        TURN_SCHEMA,
    )
    (row,) = tokenize_preferences(
        format_preferences(turns, ChatTemplate(end_of_turn=special_token))
    ).collect()
    for column in ("prompt", "chosen"):
        assert row[f"{column}_ids"].count(tokenizer.token_to_id(special_token)) == 1
        assert (
            tokenizer.decode(row[f"{column}_ids"], skip_special_tokens=False)
            == row[column]
        )


def test_token_loss_masks_match_character_spans(spark):
    rows = make_pair_rows(
        1,
        ["user:Hi there", "assistant:Grüß dich", "user:?"],
        ["user:Hi there", "assistant:\nGo away."],
    )
    turns = make_df(
        spark, rows + make_pair_rows(2, ["user:a"], ["user:a"]), TURN_SCHEMA
    )
    tokenizer = Tokenizer.from_str(broadcast_vocabulary(spark).value["json"])
    for row in tokenize_preferences(format_preferences(turns)).collect():
        assert tokenizer.decode(row.prompt_ids) == row.prompt
        for side in ("chosen", "rejected"):
            ids = row[f"{side}_ids"]
            assert tokenizer.decode(ids) == row[side]
            assert tokenizer.decode(
                list(compress(ids, row[f"{side}_loss"]))
            ) == "".join(get_trained_spans(row, side))
    assert tokenize_preferences(format_preferences(turns.limit(0))).collect() == []
