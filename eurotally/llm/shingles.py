"""Word n-gram (shingle) sets per document, compressed into weighted tokens for a similarity join.

A shingle unique to one document never contributes to an intersection, so it only counts toward the
set size. Shingles that occur in exactly the same documents are merged into one token, weighted by
their count. A near-duplicate of a long text thus needs only a few tokens, and overlaps stay exact.

Texts are never shuffled. They are shingled twice: once to count shingles and once to look them up.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col, expr

from eurotally.llm.bloom import BlockedBloomFilter
from eurotally.llm.words import (
    ascii_lower,
    to_binary_array,
    lengths_to_offsets,
    find_words,
    to_list_array,
    concat_ranges,
    slices,
    pack_utf8,
)
from eurotally.operators.grouping import summarize
from eurotally.operators.skew import skew_join
from eurotally.session import get_shuffle_partitions
from eurotally.sources.scratch import stage_to_parquet

# Amount of text whose shingles are aggregated together in one task's memory.
_TEXT_BYTES_PER_GROUP = 10 * 2**20
# Maximum buckets per split, so that each packed row still holds the stats of dozens of shingles.
_MAX_FAN_OUT = 4096
_SHINGLE_STATS_COLUMNS = ("shingle", "frequency", "holders")
_PACKED_STATS_SCHEMA = "bucket int, shingle binary, frequency binary, holders binary"


class ShingleSets(NamedTuple):
    """The distinct shingle sets of a corpus. Each ``set_id`` is the smallest ``doc_id`` with that set.

    Attributes:
        members: ``doc_id, n_shingles, set_id`` per input row. A row with an empty set uses its own id.
        sets: ``set_id, n_shingles, tokens`` per set with at least one shared shingle. Tokens are
            ``(frequency, token, weight)`` structs in a consistent global order, least frequent first.
    """

    members: DataFrame
    sets: DataFrame


def build_shingle_sets(docs: DataFrame, width: int) -> ShingleSets:
    """Build the sets of ``width``-word shingles from the ``text`` column of ``docs``."""
    tokens = stage_to_parquet(_build_shared_tokens(docs, width), "tokens")
    hashed = docs.selectExpr("CAST(doc_id AS bigint) AS doc_id", "text").mapInArrow(
        partial(_list_shingles, width=width),
        "doc_id bigint, digest binary, n_shingles bigint, shingles array<bigint>",
    )
    exploded = hashed.selectExpr(
        "doc_id", "digest", "n_shingles", "posexplode_outer(shingles) AS (place, token)"
    )
    flagged = BlockedBloomFilter.of(tokens, "token").mark(exploded, "token")
    flagged = flagged.withColumn("leads", expr("coalesce(place, 0) = 0")).drop("place")
    staged_shingles = stage_to_parquet(flagged.where("leads OR possible"), "shingles")

    doc_digests = staged_shingles.where("leads").select(
        "doc_id", "digest", "n_shingles"
    )
    digest_counts = summarize(
        doc_digests.where("n_shingles > 0"),
        ["digest"],
        "min(doc_id) AS first_id",
        "count(*) AS copies",
    )
    members = skew_join(
        doc_digests,
        digest_counts.where("copies > 1"),
        ["digest"],
        "left",
        size=math.inf,
        stored=True,
    )
    sets = summarize(
        skew_join(
            staged_shingles.where("possible AND doc_id IS NOT NULL"),
            tokens,
            ["token"],
            size=math.inf,
            stored=True,
        ),
        ["digest", "n_shingles"],
        "min(doc_id) AS set_id",
        "sort_array(collect_set(struct(frequency, token, weight))) AS tokens",
    )
    return ShingleSets(
        members.selectExpr(
            "doc_id", "n_shingles", "coalesce(first_id, doc_id) AS set_id"
        ),
        sets.select("set_id", "n_shingles", "tokens"),
    )


def hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes as one flat array, with per-text offsets."""
    lowered = ascii_lower(pack_utf8(texts))
    units = lowered.units
    words, word_strings = find_words(
        lowered, (units != 0x20) & ((units < 0x09) | (units > 0x0D))
    )
    vocabulary = word_strings.dictionary_encode()
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary.dictionary.to_numpy(False)), np.uint64
    )

    # Zero-pad each text so that one with fewer than `width` words still yields a single shingle.
    n_words = np.diff(words.bounds)
    padded_offsets = lengths_to_offsets(n_words + width)
    padded = np.zeros(padded_offsets[-1] + width, np.uint64)
    padded[concat_ranges(padded_offsets[:-1], n_words)] = word_hashes[
        vocabulary.indices.to_numpy()
    ]
    window_hashes = np.zeros(padded_offsets[-1], np.uint64)
    for position in range(width):
        window_hashes *= np.uint64(0x9E3779B97F4A7C15)
        window_hashes += padded[position : position + len(window_hashes)]

    counts = np.maximum(n_words - width + 1, n_words > 0)
    shingles = window_hashes[concat_ranges(padded_offsets[:-1], counts)].view(np.int64)
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    return shingles[is_first[:-1]], offsets - np.searchsorted(
        np.flatnonzero(~is_first), offsets
    )


def _build_shared_tokens(docs: DataFrame, width: int) -> DataFrame:
    """Return ``token, frequency, weight`` for each group of shingles shared by the same two or more documents.

    Groups are keyed by ``holders``, the sum of those documents' hashes. Like the frequency, it can
    be merged from partial sums. The token is the group's smallest shingle.

    If the bucket count exceeds the maximum fan-out, aggregation runs in several levels. At each level,
    a group merges one bucket's packed rows from one pool of input partitions and splits them into finer
    buckets for a larger pool. This limits each group to a few thousand packed rows, even for a shingle
    that occurs in every document.
    """
    n_partitions = get_shuffle_partitions(docs.sparkSession)
    text_bytes = docs.selectExpr("coalesce(sum(octet_length(text)), 0)").first()[0]
    bucket_counts = _bucket_counts_by_level(
        n_partitions * (text_bytes // (n_partitions * _TEXT_BYTES_PER_GROUP) + 1)
    )
    packed_stats = (
        docs.selectExpr("xxhash64(text) AS holder", "text")
        .mapInArrow(
            partial(_compute_partial_stats, width=width, n_buckets=bucket_counts[0]),
            _PACKED_STATS_SCHEMA,
        )
        .selectExpr("*", "spark_partition_id() AS pool")
    )
    for n_coarse, n_fine in pairwise(bucket_counts):
        packed_stats = _split_buckets(
            _group_packed_stats(packed_stats, bucket_counts[-1] // n_coarse), n_fine
        )
    shared = _group_packed_stats(packed_stats, 1).applyInArrow(
        _find_shared_shingles, "shingle bigint, frequency bigint, holders bigint"
    )
    return summarize(
        shared, ["holders", "frequency"], "min(shingle) AS token", "count(*) AS weight"
    ).drop("holders")


def _bucket_counts_by_level(n_groups: int) -> list[int]:
    """Return the bucket count per level, growing by a constant, bounded fan-out to at least ``n_groups``."""
    n_levels = next(n for n in count(1) if _MAX_FAN_OUT**n >= n_groups)
    fan_out = math.ceil(n_groups ** (1 / n_levels))
    return [fan_out**level for level in range(1, n_levels + 1)]


def _group_packed_stats(parcels: DataFrame, n_pools: int) -> GroupedData:
    pooled = parcels.withColumn("pool", col("pool") % n_pools).selectExpr(
        "*", f"bucket * {n_pools} + pool AS slot"
    )
    return pooled.repartitionById(
        get_shuffle_partitions(parcels.sparkSession), "slot"
    ).groupBy("slot")


def _split_buckets(groups: GroupedData, n_buckets: int) -> DataFrame:
    def repack(parcels: pa.Table) -> pa.Table:
        rebucketed = pa.table(
            _pack_shingle_stats(
                *(_unpack_column(parcels, name) for name in _SHINGLE_STATS_COLUMNS),
                n_buckets,
            )
        )
        return rebucketed.append_column(
            "pool", pa.repeat(parcels["pool"][0], len(rebucketed))
        )

    return groups.applyInArrow(repack, f"{_PACKED_STATS_SCHEMA}, pool int")


def _compute_partial_stats(
    batches: Iterator[pa.RecordBatch], width: int, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slices(batch["text"]):
            shingles, offsets = hash_shingles(batch["text"][row_slice], width)
            yield _pack_shingle_stats(
                shingles,
                1,
                np.repeat(batch["holder"][row_slice].to_numpy(), np.diff(offsets)),
                n_buckets,
            )


def _pack_shingle_stats(
    shingles: np.ndarray,
    frequency: np.ndarray | int,
    doc_hashes: np.ndarray,
    n_buckets: int,
) -> pa.RecordBatch:
    """Sum stats by shingle and pack them into one row per bucket; a row per shingle would double the shuffle size."""
    codes, unique_shingles = pd.factorize(shingles)
    sums = np.zeros((2, len(unique_shingles)), np.int64)
    np.add.at(sums[0], codes, frequency)
    np.add.at(sums[1], codes, doc_hashes)
    buckets = ((unique_shingles >> 16) % n_buckets).astype(
        np.min_scalar_type(n_buckets)
    )
    # A stable sort keeps each text's shingles adjacent, so their repeated document hashes compress well.
    order = np.argsort(buckets, kind="stable")
    # Process only non-empty buckets, since the total bucket count grows with the corpus.
    bucket_runs = pc.run_end_encode(pa.array(buckets[order]))
    offsets = np.append(0, bucket_runs.run_ends)
    packed = [
        to_binary_array(column[order], offsets).cast(pa.binary())
        for column in (unique_shingles, *sums)
    ]
    return pa.record_batch(
        [bucket_runs.values.cast(pa.int32()), *packed],
        ["bucket", *_SHINGLE_STATS_COLUMNS],
    )


def _unpack_column(parcels: pa.Table, name: str) -> np.ndarray:
    return np.concatenate(
        [pack_utf8(chunk).units for chunk in parcels[name].chunks]
    ).view(np.int64)


def _find_shared_shingles(parcels: pa.Table) -> pa.Table:
    unpack = partial(_unpack_column, parcels)
    shingles = unpack("shingle")
    order = np.argsort(shingles)
    shingles = shingles[order]
    is_duplicate = shingles[1:] == shingles[:-1]
    is_shared = (unpack("frequency") > 1)[order]
    is_shared[1:] |= is_duplicate
    is_shared[:-1] |= is_duplicate
    unique_shingles, starts = np.unique(shingles[is_shared], return_index=True)
    sums = {
        name: np.add.reduceat(unpack(name)[order[is_shared]], starts)
        for name in ("frequency", "holders")
    }
    return pa.table({"shingle": unique_shingles, **sums})


def _list_shingles(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slices(batch["text"]):
            shingles, offsets = hash_shingles(batch["text"][row_slice], width)
            digests = [
                xxhash.xxh3_128_digest(shingles[start:end])
                for start, end in pairwise(offsets.tolist())
            ]
            yield pa.record_batch(
                [
                    batch["doc_id"][row_slice],
                    pa.array(digests, pa.binary()),
                    np.diff(offsets),
                    to_list_array(shingles, offsets),
                ],
                ["doc_id", "digest", "n_shingles", "shingles"],
            )
