"""A quality classifier: logistic regression on hashed word n-grams.

Training uses iterative parameter mixing (McDonald, Hall and Mann, 2010). In each epoch, every task starts from
the same optimizer state and trains on its own shard, and Spark averages the state deltas. Only that state,
whose size is fixed by the number of features, ever leaves the executors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr

from eurotally.llm.frames import unpack_row_struct, pack_row_struct
from eurotally.llm.ftrl import FtrlOptimizer, sigmoid
from eurotally.llm.word_grams import word_grams
from eurotally.llm.words import SLICE_BYTES, slices, pack_utf8
from eurotally.operators.skew import skew_join
from eurotally.sources.scratch import checkpoint, stage_to_parquet

THRESHOLD = 0.3
MAX_EXAMPLES = 50_000

# At 16 bytes per feature, this caps the broadcast state at 64 MiB.
_MAX_BITS = 22
# State deltas are split into this many blocks for aggregation.
_NUM_BLOCKS = 64
_STATE_DELTA_SCHEMA = "block bigint, change binary"
# Use smaller slices than other operators: several n-grams per word make for larger arrays.
_SLICE_BYTES = SLICE_BYTES // 4


class QualityModel(NamedTuple):
    """Feature weights and the maximum n-gram length in words."""

    weights: np.ndarray
    max_words: int


def with_sampled_labels(
    docs: DataFrame, labels: DataFrame, max_labels: int = MAX_EXAMPLES
) -> DataFrame:
    """Join ``docs`` to a ``doc_id, label`` table and return ``text, label``.

    Labels are downsampled by id hash to about ``max_labels`` if there are more. Sampling before the join
    keeps them small enough to broadcast, which avoids shuffling the text.
    """
    distinct_labels = labels.select("doc_id", "label").dropna().distinct()
    sampled_labels = stage_to_parquet(
        distinct_labels.filter(
            _hash_to_unit_interval("doc_id") * distinct_labels.count() < max_labels
        ),
        "labels",
    )
    return skew_join(
        docs.select("doc_id", "text"), sampled_labels, ["doc_id"], stored=True
    ).drop("doc_id")


def fit_quality_model(
    labelled_docs: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    epochs: int = 4,
    shard_examples: int = 4000,
    max_words: int = 2,
    bits: int = 19,
    learner: FtrlOptimizer = FtrlOptimizer(),
) -> QualityModel:
    """Train a binary classifier that predicts the probability of ``label`` 1 from the full ``text`` alone.

    Rows whose label is null or not 0 or 1 are skipped. Null text is treated as empty. Examples are deduplicated
    on text and label. With no examples, every text scores 0.5. The model does not depend on row order
    or partitioning.

    Args:
        max_examples: Approximate cap on distinct examples. Larger inputs are downsampled by hash.
        shard_examples: Approximate number of examples per task in each epoch.
        bits: Feature hash width, giving ``2 ** bits`` features.
    """
    if not 1 <= bits <= _MAX_BITS:
        raise ValueError(f"A model has from 2 to 2 ** {_MAX_BITS} features.")
    examples = labelled_docs.selectExpr(
        "coalesce(string(text), '') AS text", "try_cast(label AS double) AS label"
    )
    examples = examples.filter("label IN (0, 1)")
    n_distinct = examples.selectExpr("count(DISTINCT xxhash64(text, label))").first()[0]
    n_shards = math.ceil(min(n_distinct, max_examples) / shard_examples) or 1
    shards = checkpoint(
        _shuffle_into_shards(
            examples.filter(
                _hash_to_unit_interval("text") * n_distinct < max_examples
            ).distinct(),
            n_shards,
        )
    )

    state = np.zeros((2, 2**bits))
    for _ in range(epochs):
        broadcast_state = labelled_docs.sparkSession.sparkContext.broadcast(state)
        train_fn = partial(
            _train_shard,
            start=broadcast_state,
            learner=learner,
            max_words=max_words,
            bits=bits,
        )
        summed_deltas = (
            shards.mapInArrow(train_fn, _STATE_DELTA_SCHEMA)
            .groupBy("block")
            .applyInArrow(_sum_state_deltas, _STATE_DELTA_SCHEMA)
            .collect()
        )
        blocks = np.array_split(state.ravel(), _NUM_BLOCKS)
        for block_id, delta in summed_deltas:
            blocks[block_id] += np.frombuffer(delta, np.float32) / n_shards
        broadcast_state.destroy()
    return QualityModel(learner.weights(*state).astype(np.float32), max_words)


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add or replace the columns ``score`` (0 to 1) and ``predicted`` (1 if ``score >= threshold``, else 0).

    Scoring takes one scan and no shuffle. It depends only on the full ``text``, so duplicates get the same
    score. Null or blank text is scored from the model's bias alone. Working memory is about 50 bytes per
    byte of text, at any text length. Empty input gives an empty result.
    """
    scored_docs = pack_row_struct(docs, score=_predict_quality(docs, model))
    return unpack_row_struct(
        scored_docs.withColumn("predicted", (col("score") >= threshold).cast("int")),
        "score",
        "predicted",
    )


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows, unchanged, whose ``score_quality`` score is at least ``threshold``."""
    return unpack_row_struct(
        pack_row_struct(docs, score=_predict_quality(docs, model)).filter(
            col("score") >= threshold
        )
    )


def _hash_to_unit_interval(column: str) -> Column:
    """Hash a column deterministically to a number in [0, 1)."""
    return expr(f"shiftrightunsigned(xxhash64({column}), 11) / {2**53}")


def _shuffle_into_shards(examples: DataFrame, n_shards: int) -> DataFrame:
    """Repartition into one partition per shard, in a pseudorandom order that is stable across task retries."""
    hashed_examples = examples.selectExpr("*", "xxhash64(label, text) AS draw")
    return hashed_examples.repartitionById(
        n_shards, expr(f"int(pmod(draw, {n_shards}))")
    ).sortWithinPartitions("draw")


def _train_shard(
    batches: Iterator[pa.RecordBatch],
    start: Broadcast,
    learner: FtrlOptimizer,
    max_words: int,
    bits: int,
) -> Iterator[pa.RecordBatch]:
    state = start.value.copy()
    for batch in batches:
        for row_slice in slices(batch["text"], _SLICE_BYTES):
            learner.learn(
                *state,
                word_grams(batch["text"][row_slice], max_words, bits),
                batch["label"][row_slice].to_numpy(),
            )
    blocks = np.array_split(
        (state - start.value).astype(np.float32).ravel(), _NUM_BLOCKS
    )
    yield pa.record_batch(
        {"block": range(_NUM_BLOCKS), "change": [block.tobytes() for block in blocks]}
    )


def _sum_state_deltas(changes: pa.Table) -> pa.Table:
    shard_deltas = np.split(
        pack_utf8(changes["change"].combine_chunks()).units.view(np.float32),
        len(changes),
    )
    total_delta = np.sum(shard_deltas, axis=0, dtype=np.float64).astype(np.float32)
    return pa.table({"block": changes["block"][:1], "change": [total_delta.tobytes()]})


def _predict_quality(docs: DataFrame, model: QualityModel) -> Column:
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(model.weights)
    extract_features = partial(
        word_grams,
        max_words=int(model.max_words),
        bits=len(model.weights).bit_length() - 1,
    )

    def score(texts: pa.Array) -> pa.Array:
        log_odds = [
            extract_features(texts[row_slice]).dot(broadcast_weights.value)
            for row_slice in slices(texts, _SLICE_BYTES)
        ]
        return pa.array(sigmoid(np.concatenate(log_odds)))

    # Mark the UDF nondeterministic so the optimizer does not evaluate it in both a filter and a projection.
    return arrow_udf(score, "double").asNondeterministic()(col("text").cast("string"))
