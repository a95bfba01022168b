"""A blocked Bloom filter, built and probed with SQL functions alone."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from eurotally.operators.grouping import summarize

_WORDS_PER_BLOCK = 8
_BLOCK_BITS = 64 * _WORDS_PER_BLOCK
_MAX_BLOCKS = 2**19


@dataclass(frozen=True)
class BlockedBloomFilter:
    """A key picks one block of eight 64-bit words and sets a bit in each, so a probe reads one cache line.

    The filter never exceeds 32 MiB, which makes it safe to broadcast. Where eight bits a key would
    fill it up, a key sets one in only every ``stride``-th word. It then lets more absent keys
    through, but it never stops a present one.
    """

    blocks: DataFrame
    n_blocks: int
    stride: int

    @classmethod
    def of(
        cls, rows: DataFrame, key: str, bits_per_key: float = 16
    ) -> BlockedBloomFilter:
        """The filter of column ``key``. At 16 bits a key, about one absent key in a thousand passes."""
        n_keys = rows.count()
        n_blocks = min(int(n_keys * bits_per_key) // _BLOCK_BITS + 1, _MAX_BLOCKS)
        stride = _optimal_stride(n_keys / (n_blocks * _BLOCK_BITS))
        words = (
            f"bit_or({_bit_mask(word, stride)}) AS _word{word}"
            for word in range(_WORDS_PER_BLOCK)
        )
        return cls(
            summarize(_with_hash_and_block(rows, key, n_blocks), ["_block"], *words),
            n_blocks,
            stride,
        )

    def mark(self, rows: DataFrame, key: str) -> DataFrame:
        """Add ``possible``, which is false only if ``key``, of the type that built the filter, is not in it."""
        all_set = " AND ".join(
            f"(~_word{word} & {_bit_mask(word, self.stride)}) = 0"
            for word in range(_WORDS_PER_BLOCK)
        )
        probed = _with_hash_and_block(rows, key, self.n_blocks).join(
            broadcast(self.blocks), "_block", "left"
        )
        return probed.selectExpr(
            *rows.columns, f"coalesce({all_set}, false) AS possible"
        )


def _with_hash_and_block(rows: DataFrame, key: str, n_blocks: int) -> DataFrame:
    hashed = rows.selectExpr("*", f"xxhash64({key}) AS _hash")
    return hashed.selectExpr("*", f"pmod(xxhash64(_hash), {n_blocks}) AS _block")


def _optimal_stride(keys_per_bit: float) -> int:
    """The stride that lets the fewest absent keys through."""
    return _WORDS_PER_BLOCK // min(
        (8, 4, 2, 1),
        key=lambda n_bits: (1 - math.exp(-n_bits * keys_per_bit)) ** n_bits,
    )


def _bit_mask(word: int, stride: int) -> str:
    """The key's bit in this word, or 0 if the key skips the word."""
    is_used = (
        f"bigint((shiftright(_hash, {6 * _WORDS_PER_BLOCK}) & {stride - 1}) = {word % stride})"
        if stride > 1
        else "1L"
    )
    return f"shiftleft({is_used}, CAST(shiftright(_hash, {6 * word}) & 63 AS int))"
