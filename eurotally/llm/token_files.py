"""Write a corpus to compressed token id files and read them back."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import chain, count, islice

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from eurotally.llm.shards import create_output_dir, open_shard, publishing, shard_path
from eurotally.llm.token_format import Block, CorruptBlockError, pack_block, read_blocks
from eurotally.llm.tokenizing import broadcast_vocabulary, get_worker_tokenizer
from eurotally.llm.words import to_binary_array, lengths_to_offsets, slices
from eurotally.session import get_shuffle_partitions
from eurotally.sources.files import Folder

_SUFFIX = ".tok"
_INDEX_FOLDER = "index"
_WRITE_STATS_SCHEMA = "name string, n_docs bigint, n_ids bigint, n_bytes bigint"
# The last key is only a tiebreaker, so that a heavily duplicated row can span several range partitions.
_SORT_COLUMNS = ("doc_id", "text_hash", "copy")


def write_token_files(
    docs: DataFrame,
    folder: str,
    end_id: int,
    vocabulary_path: str | None = None,
    block_ids: int = 2**20,
    blocks_per_file: int = 128,
) -> None:
    """Tokenize each ``text`` in full, append ``end_id``, and write the token ids in ascending ``doc_id`` order.

    A null or empty text produces only ``end_id``. Null document ids sort first. Rows with the same
    ``doc_id`` are all written, ordered by text hash. Other columns are ignored, and empty input
    produces no token files.

    ``folder`` must be empty. Its ``index`` table is written last and lists each file with its global
    token offset. Each task writes one range of documents, and retries are idempotent.

    Args:
        vocabulary_path: A ``tokenizers`` JSON file; see ``broadcast_vocabulary``.
        block_ids: Approximate number of token ids per block. The compression model resets for each block.
    """
    spark = docs.sparkSession
    write = partial(
        _write_partition,
        folder=create_output_dir(spark, folder),
        vocabulary=broadcast_vocabulary(spark, vocabulary_path),
        end_id=end_id,
        block_ids=block_ids,
        blocks_per_file=blocks_per_file,
    )
    keyed_docs = docs.selectExpr(
        "CAST(doc_id AS bigint) AS doc_id",
        "CAST(text AS string) AS text",
        "xxhash64(text) AS text_hash",
        "spark_partition_id() AS copy",
    )
    sorted_docs = _range_partition(
        keyed_docs, get_shuffle_partitions(spark)
    ).sortWithinPartitions(*_SORT_COLUMNS)
    file_stats = sorted_docs.select("doc_id", "text").mapInArrow(
        write, _WRITE_STATS_SCHEMA
    )
    index = file_stats.selectExpr(
        "*",
        "row_number() OVER (ORDER BY name) - 1 AS number",
        "sum(n_ids) OVER (ORDER BY name) - n_ids AS start",
    )
    index.write.parquet(f"{folder}/{_INDEX_FOLDER}")


def read_token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read a completed write's file index: ``name, n_docs, n_ids, n_bytes, number`` and ``start`` (token offset)."""
    return spark.read.schema(
        f"{_WRITE_STATS_SCHEMA}, number int, start bigint"
    ).parquet(f"{folder}/{_INDEX_FOLDER}")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    The ids are little-endian unsigned 32-bit integers, ready for ``numpy.frombuffer``. A corrupt or
    truncated file fails the job.
    """
    index = read_token_file_index(spark, folder)
    return index.repartitionById(max(index.count(), 1), "number").mapInArrow(
        partial(_read_files, folder=Folder(spark, folder).arrow_uri()),
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )


def _range_partition(df: DataFrame, n_partitions: int) -> DataFrame:
    """Range-partition ``df`` into ascending partitions of roughly equal size.

    Spark's range sampler would read and hash every text again. Quantiles of ``doc_id`` work just as well,
    unless a skewed id fills a whole partition and has to be split by the other sort keys.
    """
    percentiles = ", ".join(f"{i / n_partitions}D" for i in range(n_partitions + 1))
    quantiles_sql = f"percentile_approx(coalesce(doc_id, {-(2**63)}L), array({percentiles}), {20 * n_partitions})"
    boundaries = df.selectExpr(quantiles_sql).first()[0] or []
    if n_partitions == 1 or len(set(boundaries)) <= n_partitions:
        return df.repartitionByRange(n_partitions, *_SORT_COLUMNS)
    split_points = ", ".join(f"{boundary}L" for boundary in boundaries[1:-1])
    strides = ", ".join(
        str(2**bit) for bit in reversed(range(n_partitions.bit_length()))
    )
    bisect_sql = f"(below, stride) -> if(get(array({split_points}), below + stride - 1) < doc_id, below + stride, below)"
    return df.repartitionById(
        n_partitions, expr(f"aggregate(array({strides}), 0, {bisect_sql})")
    )


def _raise_malloc_trim_threshold() -> None:
    """Let each block's temporary arrays reuse the previous block's pages instead of requesting more from the kernel.

    glibc retains free memory up to twice the size of the largest freed allocation under 32 MiB. This
    array is never accessed, so it costs nothing with any allocator.
    """
    np.empty(31 * 2**20, np.uint8)


def _write_partition(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    vocabulary: Broadcast,
    end_id: int,
    block_ids: int,
    blocks_per_file: int,
) -> Iterator[pa.RecordBatch]:
    _raise_malloc_trim_threshold()
    blocks = _rebatch_blocks(_tokenize_batches(batches, vocabulary, end_id), block_ids)
    for file_number, first_block in zip(count(), blocks):
        path = shard_path(folder, file_number, _SUFFIX)
        stats = {"name": path.rpartition("/")[2], "n_docs": 0, "n_ids": 0, "n_bytes": 0}
        with publishing(path) as file:
            for block in chain([first_block], islice(blocks, blocks_per_file - 1)):
                stats["n_docs"] += len(block.doc_ids)
                stats["n_ids"] += len(block.ids)
                stats["n_bytes"] += file.write(pack_block(block))
        yield pa.RecordBatch.from_pylist([stats])


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch], vocabulary: Broadcast, end_id: int
) -> Iterator[Block]:
    for batch in batches:
        for row_slice in slices(batch["text"]):
            ids, offsets = get_worker_tokenizer(vocabulary).encode(
                batch["text"][row_slice]
            )
            yield Block(
                batch["doc_id"][row_slice],
                np.insert(ids, offsets[1:], end_id),
                offsets + np.arange(len(offsets)),
            )


def _rebatch_blocks(blocks: Iterator[Block], block_ids: int) -> Iterator[Block]:
    """Regroup whole documents into blocks, flushing each once it holds at least ``block_ids`` token ids."""
    doc_ids = pa.array([], pa.int64())
    ids = np.empty(0, np.uint32)
    lengths = np.empty(0, np.int64)
    for block in blocks:
        doc_ids = pa.concat_arrays([doc_ids, block.doc_ids])
        ids = np.concatenate([ids, block.ids])
        lengths = np.concatenate([lengths, np.diff(block.bounds)])
        while len(ids) >= block_ids:
            offsets = lengths_to_offsets(lengths)
            n_docs = int(np.searchsorted(offsets, block_ids))
            yield Block(doc_ids[:n_docs], ids[: offsets[n_docs]], offsets[: n_docs + 1])
            doc_ids = doc_ids[n_docs:]
            ids = ids[offsets[n_docs] :]
            lengths = lengths[n_docs:]
    if len(doc_ids):
        yield Block(doc_ids, ids, lengths_to_offsets(lengths))


def _read_files(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    _raise_malloc_trim_threshold()
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        try:
            yield from _read_file(
                f"{folder}/{entry['name']}",
                entry["start"],
                entry["start"] + entry["n_ids"],
            )
        except CorruptBlockError as error:
            raise OSError(f"{entry['name']} is damaged: {error}.") from error


def _read_file(path: str, start: int, end: int) -> Iterator[pa.RecordBatch]:
    with open_shard(path) as file:
        for doc_ids, ids, offsets in read_blocks(file):
            yield pa.record_batch(
                [
                    doc_ids,
                    start + offsets[:-1],
                    np.diff(offsets),
                    to_binary_array(ids, offsets).cast(pa.binary()),
                ],
                ["doc_id", "start", "n_tokens", "ids"],
            )
            start += len(ids)
    if start != end:
        raise CorruptBlockError("it doesn't hold the ids that the index lists")
