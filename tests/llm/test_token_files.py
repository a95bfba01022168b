"""Tests for token files against the reference tokenizer, range coder round trips and corruption detection."""

from __future__ import annotations

import io
import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from eurotally.llm.range_coder import decode, encode
from eurotally.llm.token_files import (
    read_token_files,
    read_token_file_index,
    write_token_files,
)
from eurotally.llm.token_format import Block, CorruptBlockError, pack_block, read_blocks
from eurotally.llm.tokenizing import DEFAULT_VOCABULARY, BatchTokenizer
from tests.llm.support import DOC_SCHEMA, make_df, generate_text, collect_sorted_tuples

EDGE_CASE_STRINGS = [
    *" \n\t\r,.'sdAé×÷ɿя9²_<中😀\x00\x1c\x85\xa0́ ",
    "'ll",
    " the",
    "\n\n",
    "<|endoftext|>",
]


def vocabulary(filename=DEFAULT_VOCABULARY):
    return Path(os.environ["TOKENIZER_DIR"], filename).read_text(encoding="utf-8")


@pytest.fixture(scope="module", params=[DEFAULT_VOCABULARY, "word_bpe_49k.json"])
def tokenizers(request):
    return BatchTokenizer(vocabulary(request.param)), Tokenizer.from_str(
        vocabulary(request.param)
    )


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.none()
        | st.text()
        | st.lists(st.sampled_from(EDGE_CASE_STRINGS), max_size=30).map("".join),
        max_size=5,
    )
)
def test_batch_tokenizer_matches_reference_tokenizer(tokenizers, texts):
    batch_tokenizer, reference_tokenizer = tokenizers
    ids, offsets = batch_tokenizer.encode(pa.array(texts, pa.string()))
    actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [
        reference_tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in texts
    ]


@pytest.mark.parametrize("n_ids", [0, 1, 2, 1023, 1025, 300_000])
@pytest.mark.parametrize("n_distinct", [1, 3, 400_000])
def test_range_coder_round_trip(n_ids, n_distinct):
    ids = np.random.default_rng(n_ids).integers(7, 7 + n_distinct, n_ids, np.uint32)
    assert np.array_equal(decode(encode(ids)), ids)


@pytest.mark.parametrize("n_ids", [32_000, 400_000])
def test_order_2_markov_sequence_compresses_well(n_ids):
    rng, ids = random.Random(1), [0, 1]
    for _ in range(n_ids):
        ids.append(rng.randrange(4) if rng.random() < 0.02 else (ids[-1] + ids[-2]) % 4)
    assert 8 * len(encode(np.array(ids, np.uint32))) < 0.35 * len(ids)


def test_order_2_context_predicts_rare_ids():
    # Each triple starts with one of 1,000 ids, which costs ten bits. The id after the 0 costs another ten
    # unless the order-2 context predicts it from the leading id.
    leading_ids = np.random.default_rng(1).integers(1, 1001, 20_000, np.uint32)
    ids = np.column_stack(
        [leading_ids, np.zeros_like(leading_ids), leading_ids + 1000]
    ).ravel()
    assert np.array_equal(decode(encode(ids)), ids)
    assert 8 * (len(encode(ids)) - 4 * len(set(ids))) < 15 * len(leading_ids)


def test_blocks_decode_independently_and_corruption_is_detected():
    packed = pack_block(
        Block(pa.array([5, None]), np.array([9, 2, 2], np.uint32), np.array([0, 2, 3]))
    )
    for block in read_blocks(io.BytesIO(packed * 2)):
        assert block.doc_ids.to_pylist() == [5, None]
        assert (block.ids.tolist(), block.bounds.tolist()) == ([9, 2, 2], [0, 2, 3])
    bit_flipped = [
        packed[:i] + bytes([packed[i] ^ 1]) + packed[i + 1 :]
        for i in range(len(packed))
    ]
    for corrupted in (*bit_flipped, packed[:-1], packed[:3]):
        with pytest.raises(CorruptBlockError):
            list(read_blocks(io.BytesIO(corrupted)))


def test_round_trip_orders_documents_across_blocks_files_and_tasks(spark, tmp_path):
    rng = random.Random(2)
    reference_tokenizer = Tokenizer.from_str(vocabulary())
    rows = [
        (None, "first"),
        (-3, None),
        (0, ""),
        *[(1, "again")] * 40,
        (2, generate_text(rng, 30_000, "bb")),
    ]
    rows += [
        (2**40 + n, generate_text(rng, rng.randint(1, 40), "cc")) for n in range(60)
    ]
    docs = make_df(spark, rng.sample(rows, len(rows)), DOC_SCHEMA).selectExpr(
        "*", "1 AS copy", "2 AS start"
    )
    output_dir = str(tmp_path / "new tokens")
    write_token_files(docs, output_dir, end_id=2, block_ids=200, blocks_per_file=2)

    expected, offset = [], 0
    for doc_id, text in rows:
        ids = np.array(
            [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 2],
            "<u4",
        )
        expected.append((doc_id, offset, len(ids), ids.tobytes()))
        offset += len(ids)
    assert collect_sorted_tuples(read_token_files(spark, output_dir)) == expected
    assert read_token_file_index(spark, output_dir).count() > 8

    min(tmp_path.glob("*/*.tok")).write_bytes(b"")
    with pytest.raises(PythonException, match="is damaged"):
        read_token_files(spark, output_dir).collect()


@pytest.mark.parametrize(
    "doc_id",
    ["xxhash64(id)", "if(id = 7, NULL, id * id * id)", "if(id % 3 = 0, NULL, id)"],
)
def test_files_are_balanced_and_sorted_regardless_of_doc_id_skew(
    spark, tmp_path, doc_id
):
    docs = spark.range(0, 2400, numPartitions=8).selectExpr(
        f"{doc_id} AS doc_id", "'a' AS text"
    )
    write_token_files(docs, str(tmp_path), end_id=2)
    doc_counts = [
        n_docs
        for (n_docs,) in collect_sorted_tuples(
            read_token_file_index(spark, str(tmp_path)), "n_docs"
        )
    ]
    assert sum(doc_counts) == 2400 and max(doc_counts) <= 450
    actual = collect_sorted_tuples(
        read_token_files(spark, str(tmp_path)), "doc_id", "start"
    )
    assert actual == [
        (*row, 2 * index)
        for index, row in enumerate(collect_sorted_tuples(docs, "doc_id"))
    ]


def test_empty_input_round_trip(spark, tmp_path):
    write_token_files(make_df(spark, [], DOC_SCHEMA), str(tmp_path), end_id=2)
    assert collect_sorted_tuples(read_token_files(spark, str(tmp_path))) == []
