"""The fill-in-the-middle (FIM) transformation: move the middle of a text to its end so a model learns to infill.

Based on Bavarian et al., "Efficient training of language models to fill in the middle" (2022). Only the two split
points are computed in Python. Sampling, splitting and concatenation use SQL functions, and there is no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    conv,
    left,
    lit,
    sha2,
    substr,
    substring,
    substring_index,
    when,
)

from eurotally.llm.boundary_set import BoundarySet
from eurotally.llm.frames import unpack_row_struct, pack_row_struct
from eurotally.llm.words import pack_utf8

PLAIN = "plain"
PREFIX_FIRST = "psm"
SUFFIX_FIRST = "spm"

_DRAW_DIGITS = 8


@dataclass(frozen=True)
class SentinelTokens:
    """The sentinel tokens that precede each segment.

    No sentinel may contain another, or overlap another or itself, since concatenation could then create a false match.
    """

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self) -> None:
        marks = self.prefix, self.suffix, self.middle
        proper_suffixes = tuple(
            mark[start:] for mark in marks for start in range(1, len(mark))
        )
        if any(
            mark.startswith(proper_suffixes)
            or sum(other in mark for other in marks) > 1
            for mark in marks
        ):
            raise ValueError(f"The marks {marks} cannot be told apart in every text.")


def fill_in_middle(
    docs: DataFrame,
    seed: int = 1,
    percent: int = 90,
    suffix_first_percent: int = 20,
    marks: SentinelTokens = SentinelTokens(),
) -> DataFrame:
    """Add ``n_tokens, form, prefix_chars, middle_chars, output`` from ``text``, replacing columns of those names.

    A token is a run of ASCII letters or any other single code point. Two of the ``n_tokens + 1`` boundaries,
    sampled with replacement, split the text into prefix, middle and suffix. Form ``psm`` outputs them in the
    order prefix, suffix, middle, each preceded by its sentinel; ``spm`` puts the suffix first. Form ``plain``
    is the unchanged text, with null lengths. A text that is empty or contains a sentinel is always plain.

    All random draws derive from the SHA-256 of ``seed`` and ``doc_id`` (or the text, if the id is null), so results
    are deterministic across reruns and duplicate rows. Null text is treated as empty. Texts are never truncated, and
    need about twenty bytes of working memory per input byte. Empty input produces empty output.

    Args:
        percent: Percentage of documents to transform.
        suffix_first_percent: Percentage of transformed documents that use form ``spm``.
    """
    text = coalesce(col("text").cast("string"), lit(""))
    hash_key = coalesce(col("doc_id").cast("string"), text)
    packed_df = pack_row_struct(
        docs, text=text, digest=sha2(concat(lit(f"{seed}:"), hash_key), 256)
    )
    text, (split_draw, other_split_draw, apply_draw, form_draw) = col("text"), map(
        _draw, range(4)
    )
    has_sentinel = (
        text.contains(marks.prefix)
        | text.contains(marks.suffix)
        | text.contains(marks.middle)
    )
    form = (
        when((text == "") | has_sentinel | (apply_draw % 100 >= percent), PLAIN)
        .when(form_draw % 100 < suffix_first_percent, SUFFIX_FIRST)
        .otherwise(PREFIX_FIRST)
    )
    split_points = arrow_udf(
        _compute_split_points, "n_tokens bigint, first bigint, second bigint"
    )(text, split_draw, other_split_draw)
    split_df = packed_df.withColumns({"form": form, "cuts": split_points}).select(
        "row", "text", "form", "cuts.*"
    )

    is_split = col("form") != PLAIN
    middle_start = col("first")
    middle_end = col("second")
    prefix = concat(lit(marks.prefix), left(text, middle_start))
    middle = concat(
        lit(marks.middle), substr(text, middle_start + 1, middle_end - middle_start)
    )
    suffix = concat(lit(marks.suffix), substr(text, middle_end + 1))
    new_columns = {
        "prefix_chars": when(is_split, middle_start),
        "middle_chars": when(is_split, middle_end - middle_start),
        "output": _select_by_form(
            col("form"),
            text,
            concat(prefix, suffix, middle),
            concat(suffix, prefix, middle),
        ),
    }
    return unpack_row_struct(
        split_df.withColumns(new_columns), "n_tokens", "form", *new_columns
    )


def restore_original_text(
    output: Column, form: Column, marks: SentinelTokens = SentinelTokens()
) -> Column:
    """Reconstruct the original text from the ``output`` and ``form`` produced by ``fill_in_middle``."""

    def extract_between(start_mark: str, end_mark: str) -> Column:
        return substring_index(substring_index(output, end_mark, 1), start_mark, -1)

    middle = substring_index(output, marks.middle, -1)
    return _select_by_form(
        form,
        output,
        concat(
            extract_between(marks.prefix, marks.suffix),
            middle,
            extract_between(marks.suffix, marks.middle),
        ),
        concat(
            extract_between(marks.prefix, marks.middle),
            middle,
            extract_between(marks.suffix, marks.prefix),
        ),
    )


def _select_by_form(
    form: Column, plain: Column, prefix_first: Column, suffix_first: Column
) -> Column:
    return (
        when(form == PREFIX_FIRST, prefix_first)
        .when(form == SUFFIX_FIRST, suffix_first)
        .otherwise(plain)
    )


def _draw(number: int) -> Column:
    return conv(
        substring("digest", number * _DRAW_DIGITS + 1, _DRAW_DIGITS), 16, 10
    ).cast("bigint")


def _compute_split_points(
    texts: pa.Array, draws: pa.Array, other_draws: pa.Array
) -> pa.Array:
    utf8_bytes, offsets = pack_utf8(texts)
    results = np.empty((3, len(texts)), np.int64)
    for row, ((start, end), *row_draws) in enumerate(
        zip(pairwise(offsets), draws.to_pylist(), other_draws.to_pylist())
    ):
        boundaries = BoundarySet(_token_boundaries(utf8_bytes[start:end]))
        ranks = sorted(draw % len(boundaries) for draw in row_draws)
        results[:, row] = len(boundaries) - 1, *map(boundaries.select, ranks)
    return pa.StructArray.from_arrays(list(results), ["n_tokens", "first", "second"])


def _token_boundaries(utf8_bytes: np.ndarray) -> np.ndarray:
    """Return the start offset of each token and the end offset of the last, in code points."""
    case_folded = utf8_bytes[utf8_bytes & 0xC0 != 0x80] | 0x20
    is_letter = (case_folded >= ord("a")) & (case_folded <= ord("z"))
    is_boundary = np.ones(len(case_folded) + 1, bool)
    is_boundary[1:-1] = ~(is_letter[:-1] & is_letter[1:])
    return is_boundary.nonzero()[0]
