"""Format conversation pairs for preference training as a shared prompt and two completions with loss masks."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    arrow_udf,
    col,
    expr,
    flatten,
    lit,
    size,
    struct,
    transform,
    when,
)

from eurotally.llm.frames import unpack_row_struct, pack_row_struct
from eurotally.llm.tokenizing import broadcast_vocabulary, get_worker_tokenizer
from eurotally.llm.words import lengths_to_offsets, to_list_array, slices
from eurotally.operators.grouping import summarize

SIDES = ("chosen", "rejected")

_SEGMENT_COLUMNS = ("prompt", *SIDES)
_MAX_TURN = 2**63 - 1


@dataclass(frozen=True)
class ChatTemplate:
    """The format of a turn: ``before_role``, the role, ``after_role``, the text, ``end_of_turn``, ``between_turns``.

    The loss covers the text and the end-of-turn marker of each ``trained_role`` turn.
    """

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    end_of_turn: str = "<|im_end|>"
    between_turns: str = "\n"
    trained_role: str = "assistant"

    def segments(self, turns: Column, trainable: bool) -> Column:
        """Convert an array of turns to an array of ``(text, trained, is_mark)`` segments, six per turn."""

        def build_segment(text: Column | str, trained: Column | bool = False) -> Column:
            fields = {
                "text": text,
                "trained": trained,
                "is_mark": isinstance(text, str),
            }
            return struct(*(lit(value).alias(name) for name, value in fields.items()))

        def build_turn_segments(turn: Column) -> Column:
            trained = (turn.role == self.trained_role) & trainable
            header = map(build_segment, (self.before_role, turn.role, self.after_role))
            body = build_segment(turn.text, trained), build_segment(
                self.end_of_turn, trained
            )
            return array(*header, *body, build_segment(self.between_turns))

        return flatten(transform(turns, build_turn_segments))


def format_preferences(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Render each pair's longest common prefix of turns as the prompt, and the rest of each side as its completion.

    ``turns`` has ``pair_id, side, turn, role, text``, where ``side`` is ``chosen`` or ``rejected``.
    Turn numbers are only used for ordering. The sides diverge at the first position where role or text differs.

    The result has one row per pair: ``pair_id``, the ``prompt`` and ``n_prompt_turns``, and per side its
    text, its ``_segments`` and its ``_mask``: the ``(start, end)`` character spans that the loss covers.
    Masks are derived from the turns, so template markers inside a text cannot shift them. ``status`` is
    ``ok``, ``identical`` if the sides never diverge, or ``untrainable`` if either completion has no trained turn.

    Rows with a null pair id or an unknown side are ignored, as are other columns. A null role or text is
    treated as empty, and a null turn sorts last. Distinct messages with the same turn number are all kept,
    ordered by role and text. Rows are deduplicated before the only shuffle, so a task collects no more data
    for a pair than its output row holds, regardless of text length. Empty input gives empty output.
    """
    turn_expr = f"""named_struct('turn', coalesce(bigint(turn), {_MAX_TURN}),
                            'role', coalesce(string(role), ''), 'text', coalesce(string(text), ''))"""
    pairs = summarize(
        turns.filter(col("pair_id").isNotNull() & col("side").isin(*SIDES)),
        ["pair_id"],
        *(
            f"sort_array(collect_set({turn_expr}) FILTER (WHERE side = '{side}')) AS {side}"
            for side in SIDES
        ),
    )
    turns_match_expr = "zip_with(chosen, rejected, (one, other) -> one.role <=> other.role AND one.text <=> other.text)"
    split_pairs = pairs.selectExpr(
        "*",
        f"int(array_position(array_append({turns_match_expr}, false), false)) AS fork",
    ).selectExpr(
        "pair_id",
        "slice(chosen, 1, fork - 1) AS prompt",
        *(f"slice({side}, fork, size({side})) AS {side}" for side in SIDES),
    )
    has_trained_turn = [
        array_contains(f"{side}.role", template.trained_role) for side in SIDES
    ]
    status = (
        when(size("chosen") + size("rejected") == 0, "identical")
        .when(has_trained_turn[0] & has_trained_turn[1], "ok")
        .otherwise("untrainable")
    )
    segmented = split_pairs.select(
        "pair_id",
        status.alias("status"),
        size("prompt").alias("n_prompt_turns"),
        *(
            template.segments(col(name), trainable=name in SIDES).alias(
                f"{name}_segments"
            )
            for name in _SEGMENT_COLUMNS
        ),
    )
    return segmented.select(
        "pair_id",
        "status",
        "n_prompt_turns",
        *(
            array_join(f"{name}_segments.text", "").alias(name)
            for name in _SEGMENT_COLUMNS
        ),
        *(_loss_spans(f"{side}_segments").alias(f"{side}_mask") for side in SIDES),
        *(f"{name}_segments" for name in _SEGMENT_COLUMNS),
    )


def tokenize_preferences(
    formatted: DataFrame, vocabulary_path: str | None = None
) -> DataFrame:
    """Replace the segments from ``format_preferences`` with ``prompt_ids`` and, per side, ``_ids`` and ``_loss``.

    ``_loss`` is the per-token loss mask. Segments are tokenized separately, so no token crosses a mask
    boundary and both sides share the same prompt ids. Only the template's markers can become control
    tokens; the same characters in a role or a message are encoded as plain text.
    """
    vocabulary = broadcast_vocabulary(formatted.sparkSession, vocabulary_path)

    def tokenize(pairs: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            [_tokenize_segments(segments, vocabulary) for segments in pairs.flatten()],
            _SEGMENT_COLUMNS,
        )

    return_type = ", ".join(
        f"{name} struct<ids: array<int>, loss: array<boolean>>"
        for name in _SEGMENT_COLUMNS
    )
    segment_cols = [f"{name}_segments" for name in _SEGMENT_COLUMNS]
    rows = pack_row_struct(
        formatted, tokens=arrow_udf(tokenize, return_type)(struct(*segment_cols))
    )
    token_cols = {f"{name}_ids": f"tokens.{name}.ids" for name in _SEGMENT_COLUMNS} | {
        f"{side}_loss": f"tokens.{side}.loss" for side in SIDES
    }
    return unpack_row_struct(
        rows.withColumns({name: col(path) for name, path in token_cols.items()}),
        *token_cols,
    ).drop(*segment_cols)


def _loss_spans(segments_col: str) -> Column:
    """Return the span of each trained text and its end marker. The UDF receives lengths and flags, not the text."""

    def compute_spans(segment_info: pa.Array) -> pa.Array:
        lengths, is_span_start = (
            field.to_numpy(zero_copy_only=False)
            for field in segment_info.flatten().flatten()
        )
        offsets = lengths_to_offsets(lengths)
        start_indices = np.flatnonzero(is_span_start)
        row_bounds = lengths_to_offsets(segment_info.value_lengths().to_numpy())
        span_bounds = np.searchsorted(start_indices, row_bounds)
        char_offsets = offsets[
            np.stack([start_indices, start_indices + 2])
        ] - np.repeat(offsets[row_bounds[:-1]], np.diff(span_bounds))
        return to_list_array(
            pa.StructArray.from_arrays(
                list(char_offsets.astype(np.int32)), ["start", "end"]
            ),
            span_bounds,
        )

    segment_info_col = expr(
        f"transform({segments_col}, one -> struct(length(one.text), one.trained AND NOT one.is_mark))"
    )
    return arrow_udf(compute_spans, "array<struct<start: int, end: int>>")(
        segment_info_col
    )


def _tokenize_segments(segments: pa.Array, vocabulary: Broadcast) -> pa.Array:
    texts, *flags = segments.flatten().flatten()
    trained, is_marker = (flag.to_numpy(zero_copy_only=False) for flag in flags)
    lengths = np.zeros(len(texts), np.int64)
    ids_by_marker_flag = {}
    for marker_flag in (False, True):
        tokenizer, selected_texts = get_worker_tokenizer(
            vocabulary, plain=not marker_flag
        ), texts.filter(is_marker == marker_flag)
        encoded = [
            tokenizer.encode(selected_texts[batch_slice])
            for batch_slice in slices(selected_texts)
        ]
        lengths[is_marker == marker_flag] = np.concatenate(
            [np.diff(bounds) for _, bounds in encoded]
        )
        ids_by_marker_flag[marker_flag] = np.concatenate([ids for ids, _ in encoded])
    ids = np.empty(lengths.sum(), np.int32)
    is_marker_token = np.repeat(is_marker, lengths)
    ids[~is_marker_token], ids[is_marker_token] = (
        ids_by_marker_flag[False],
        ids_by_marker_flag[True],
    )
    row_bounds = lengths_to_offsets(lengths)[
        lengths_to_offsets(segments.value_lengths().to_numpy())
    ]
    loss_mask = np.repeat(trained, lengths)
    return pa.StructArray.from_arrays(
        [to_list_array(ids, row_bounds), to_list_array(loss_mask, row_bounds)],
        ["ids", "loss"],
    )
