"""Score search queries (``asks``) against the postings of their keys (``holders``) in bounded-size tiles.

Each key's queries are hash-partitioned into ``lanes`` and its postings into ``slices``; each lane and
slice pair is one tile. If one side fits in a single tile, splitting the other at most doubles the row
count regardless of skew, and scoring stays linear in the rows. A key is hot (``crowded``) if neither side fits.

Hot keys are extended with more terms, which can fan out a query with r remaining terms into 2^r queries.
Beyond the first few terms, this is only done while those queries would cost less than the key's tiles.
The number of postings scored per query therefore depends only on title length, not on table size.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsvet.kernels.tiles import score_tiles
from newsvet.operators.ordering import top_rows_by_key
from newsvet.operators.partitioning import skew_join
from newsvet.scratch import materialize

_MIN_GROUPS_PER_CORE = 4
# Scoring a query against a full tile costs about as much as shuffling this many extended queries.
_FREE_CHILD_KEYS = 64
# Maximum size of the query key Bloom filter in 64-bit words, regardless of the number of keys.
_BLOOM_FILTER_WORDS = 1 << 19


@dataclass(frozen=True)
class TilingConfig:
    """Partitioning settings for a search. They affect performance, never results."""

    side: int = 2_048
    """Approximate maximum number of queries, and of documents, per tile."""
    rows_per_group: int = 50_000
    """Target number of rows in each group of tiles scored together."""
    eager_key_terms: int = 3
    """Keys with up to this many terms are treated as hot whenever neither side fits in a tile."""
    crowd: int | None = None
    """A key with more rows than this (default ``side``) on both sides is hot if extending it reduces cost."""
    max_terms: int = 256
    """Titles with more terms fall back to a postings join, because tiling replicates a title's terms per key."""

    def is_crowded(self, key_terms: int) -> str:
        """Build the hot key SQL predicate over ``n_asks``, ``n_holders`` and the per-query fan-out (``offspring``)."""
        limit = (
            f"{self.crowd or self.side} * greatest(1, offspring / {_FREE_CHILD_KEYS})"
        )
        if key_terms <= self.eager_key_terms:
            limit = f"least({self.side}, {limit})"
        return f"least(n_asks, n_holders) > {limit}"


def _apply_bloom_filter(holders: DataFrame, asks: DataFrame) -> DataFrame:
    """Filter postings to the queried keys with a blocked Bloom filter.

    This avoids shuffling the postings, at the cost of a few false positives.
    """

    def bit_mask(shift: int) -> Column:
        return F.expr(
            f"shiftleft(1L, int(shiftrightunsigned(xxhash64(key), {shift}) & 63))"
        )

    word = F.pmod(F.xxhash64("key"), F.lit(_BLOOM_FILTER_WORDS))
    mask = bit_mask(52).bitwiseOR(bit_mask(58))
    bloom = materialize(
        asks.groupBy(word.alias("word")).agg(F.bit_or(mask).alias("bits"))
    )
    return holders.join(
        F.broadcast(bloom),
        (word == F.col("word")) & (F.col("bits").bitwiseAND(mask) == mask),
        "semi",
    )


class TileGrid:
    """Tile layout for all keys of one length. Only hot keys and keys too large for one tile are tracked.

    ``asks`` holds the queries: ``key``, an ``ask`` id shared by identical queries, ``terms``, ``boosts`` and ``floor``.
    ``holders`` holds the postings: ``key``, an integer ``doc_id``, ``seq``, ``terms``, ``shares``, and a ``shape``
    shared by postings that score the same on the key alone.
    """

    def __init__(
        self, asks: DataFrame, holders: DataFrame, tiling: TilingConfig, key_terms: int
    ):
        tile_size = tiling.side
        holders = _apply_bloom_filter(holders, asks)
        distinct_queries = asks.selectExpr(
            "key", "ask", f"pow(2, size(terms) - {key_terms}) AS offspring"
        ).distinct()
        combined = distinct_queries.unionByName(
            holders.select("key"), allowMissingColumns=True
        )
        agg_exprs = (
            "count(ask) AS n_asks",
            "count_if(ask IS NULL) AS n_holders",
            "avg(offspring) AS offspring",
        )
        key_stats = combined.groupBy("key").agg(*map(F.expr, agg_exprs))
        keys = key_stats.selectExpr(
            f"{tiling.is_crowded(key_terms)} AS crowded",
            f"if(crowded OR greatest(n_asks, n_holders) > {tile_size}, key, NULL) AS key",
            f"int(ceil(n_asks / {tile_size})) AS lanes",
            f"if(crowded, 1, int(ceil(n_holders / {tile_size}))) AS slices",
            f"if(crowded, least({tile_size}, n_holders), n_holders) AS n_scored",
            "n_asks * greatest(slices, 1) + n_scored * greatest(lanes, 1) AS n_rows",
        )
        # Row counts for untracked keys are aggregated under the null key, which never matches in a join.
        self._keys = materialize(
            keys.groupBy("key", "crowded", "lanes", "slices").agg(
                F.sum("n_rows").alias("n_rows")
            )
        )
        self._asks = asks
        self._holders = holders
        n_rows, self.n_crowded = self._keys.selectExpr(
            "coalesce(sum(n_rows), 0)", "count_if(crowded)"
        ).first()
        cores = asks.sparkSession.sparkContext.defaultParallelism
        self._n_groups = max(
            math.ceil(n_rows / tiling.rows_per_group), _MIN_GROUPS_PER_CORE * cores
        )

    def crowded(self, df: DataFrame) -> DataFrame:
        """Filter queries or postings to those with a hot key."""
        return skew_join(df, self._keys.where("crowded"), "key", "left_semi")

    def answers(self, selector: Callable, n_per_shape: int) -> DataFrame:
        """Return the hits chosen by ``selector`` for every distinct query in each of its tiles; see ``score_tiles``.

        For hot keys, only the first ``n_per_shape`` postings of each ``shape`` are scored.
        """
        tile_sql = "concat_ws(' ', lane, slice, key) AS tile"
        group_sql = f"pmod(xxhash64(lane, slice, key), {self._n_groups}) AS tiles"

        distinct_queries = self._asks.groupBy("ask", "key", "terms", "boosts").agg(
            F.min("floor").alias("floor")
        )
        queries = (
            self._with_cuts(distinct_queries)
            .selectExpr(
                "*",
                "pmod(hash(ask), lanes) AS lane",
                "explode(sequence(0, slices - 1)) AS slice",
            )
            .selectExpr(tile_sql, group_sql, "ask", "terms", "boosts", "floor")
        )
        postings = (
            self._scored_holders(n_per_shape)
            .selectExpr(
                "*",
                "pmod(hash(doc_id), slices) AS slice",
                "explode(sequence(0, lanes - 1)) AS lane",
            )
            .selectExpr(tile_sql, group_sql, "doc_id", "seq", "terms", "shares")
        )
        schema = f"ask binary, doc_id bigint, seq {postings.schema['seq'].dataType.simpleString()}, score double"
        groups = queries.groupBy("tiles").cogroup(postings.groupBy("tiles"))
        return groups.applyInArrow(
            lambda left, right: score_tiles(left, right, selector), schema
        )

    def _with_cuts(self, df: DataFrame) -> DataFrame:
        """Add the tile layout for each row's key, dropping tracked keys that have no queries or no postings."""
        with_layout = skew_join(df, self._keys, "key").fillna(
            {"crowded": False, "lanes": 1, "slices": 1}
        )
        return with_layout.where("lanes > 0 AND slices > 0")

    def _scored_holders(self, n_per_shape: int) -> DataFrame:
        postings = self._with_cuts(self._holders)
        if not self.n_crowded:
            return postings
        top_postings = top_rows_by_key(
            postings.where("crowded"), ["key", "shape"], ["seq", "doc_id"], n_per_shape
        )
        return postings.where("NOT crowded").unionByName(top_postings.drop("rank"))
