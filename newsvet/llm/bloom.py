"""A blocked Bloom filter (Putze, Sanders and Singler, 2007), built and probed with DataFrame functions."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WORDS = [f"_word_{i}" for i in range(8)]
_BLOCK_BITS = 64 * len(_WORDS)


def _block_index(key_col: str, n_blocks: int) -> Column:
    return F.pmod(F.xxhash64(key_col), F.lit(n_blocks))


def _bit_mask(word_idx: int) -> Column:
    """Return a key's single-bit mask for one word of its block, derived from six bits of its hash."""
    return F.expr(f"shiftleft(1L, int(shiftrightunsigned(_hash, {6 * word_idx}) & 63))")


def _add_hash_columns(df: DataFrame, key_col: str, n_blocks: int) -> DataFrame:
    return df.withColumns(
        {
            "_block": _block_index(key_col, n_blocks),
            "_hash": F.xxhash64(F.lit(1), key_col),
        }
    )


@dataclass(frozen=True)
class BlockedBloomFilter:
    """A Bloom filter that maps each key to one 512-bit block, so a probe is a single lookup in ``blocks``."""

    blocks: DataFrame
    n_blocks: int

    @classmethod
    def build(
        cls,
        keys_df: DataFrame,
        key_col: str,
        bits_per_key: int = 16,
        max_blocks: int = 2**20,
    ) -> BlockedBloomFilter:
        """Build a filter. ``max_blocks`` caps the broadcast (64 MiB of bits by default); excess keys add false positives."""
        n_blocks = min(
            max_blocks, max(1, math.ceil(keys_df.count() * bits_per_key / _BLOCK_BITS))
        )
        word_aggs = [
            F.bit_or(_bit_mask(i)).alias(name) for i, name in enumerate(_WORDS)
        ]
        return cls(
            _add_hash_columns(keys_df, key_col, n_blocks)
            .groupBy("_block")
            .agg(*word_aggs),
            n_blocks,
        )

    def probe(self, df: DataFrame, key_col: str, output_col: str) -> DataFrame:
        """Add a boolean ``output_col`` that is true for every key in the filter, with occasional false positives."""
        bit_checks = [
            F.col(name).bitwiseAND(_bit_mask(i)) != 0 for i, name in enumerate(_WORDS)
        ]
        might_contain = F.coalesce(
            reduce(lambda a, b: a & b, bit_checks, F.isnotnull(key_col)), F.lit(False)
        )
        joined_df = _add_hash_columns(df, key_col, self.n_blocks).join(
            F.broadcast(self.blocks), "_block", "left"
        )
        return joined_df.select(*df.columns, might_contain.alias(output_col))
