"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Exact duplicates are reduced to one representative.
2. Texts with too many unshared shingles cannot match and are pruned, which eliminates most of a corpus.
3. The rest are partitioned into *tiles* of bounded size, with similar texts usually co-located. Each task
   builds the inverted index for one tile and runs T-occurrence searches with DivideSkip.
4. Each text probes its own tile, and probes another only if it shares a *prefix* shingle with a text
   there. For a required overlap of ``T``, the prefix is the set without its ``T - 1`` most frequent
   shingles; the prefixes of two matching sets always intersect.

Connected components are found without enumerating all pairs in a cluster. In the first pass, each text
probes just one extra tile, that of its least edited variant, which is enough to connect a cluster of
near-duplicates. The second pass probes only across components, so the cost is linear in cluster size.

A tile's ``residents`` are the texts it indexes (build side); its ``visitors`` query that index (probe side).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsvet.llm.divide_skip import InvertedIndex
from newsvet.llm.frames import (
    IdTable,
    drop_null_ids,
    lookup_table,
    shard_count,
    store,
    materialize_result,
    select_text_columns,
)
from newsvet.llm.ragged import Ragged, offsets_of
from newsvet.llm.shingles import count_unshared_shingles, shingle_sets
from newsvet.llm.words import text_batches
from newsvet.operators.graphs import connected_components
from newsvet.operators.partitioning import skew_join

_MAX_TEXTS_PER_TILE = 2_000
_PROBE_COLUMNS = ("text_id", "n_shingles", "tile")
_TILE_SIZE_BOUNDS = ("min(n_shingles) AS smallest", "max(reach) AS widest")
_LENGTH_FILTER = "smallest <= reach AND n_shingles <= widest"

TileSearch = Callable[[pa.Table, pa.Table, int], pa.Table]


def _to_shingle_sets(table: pa.Table) -> Ragged:
    shingles = table["shingles"].combine_chunks()
    return Ragged(
        shingles.flatten().to_numpy(), offsets_of(shingles.value_lengths().to_numpy())
    )


def _spanning_links(residents: pa.Table, visitors: pa.Table, percent: int) -> pa.Table:
    """Return edges ``(a, b)`` between labels that give the same connectivity as all matching pairs in the tile."""
    index = InvertedIndex(_to_shingle_sets(residents))
    queries = _to_shingle_sets(visitors)
    initial_labels = np.concatenate(
        [residents["label"].to_numpy(), visitors["label"].to_numpy()]
    )
    labels = initial_labels.copy()
    index_labels, query_labels = np.split(labels, [len(residents)])
    for query_idx in range(len(visitors)):
        query_label = query_labels[query_idx]
        matches = index.similar(
            queries.row(query_idx), percent, index_labels != query_label
        )
        if len(matches):
            labels_to_merge = np.append(index_labels[matches], query_label)
            labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
    a, b = np.unique(
        np.stack([initial_labels, labels])[:, initial_labels != labels], axis=1
    )
    return pa.table({"a": a, "b": b})


def _count_links(residents: pa.Table, visitors: pa.Table, percent: int) -> pa.Table:
    """For each query text, sum the document counts (``copies``) of the other texts it matches in this tile."""
    index = InvertedIndex(_to_shingle_sets(residents))
    queries = _to_shingle_sets(visitors)
    text_ids = residents["text_id"].to_numpy()
    copies = residents["copies"].to_numpy()
    counts = [
        copies[
            index.similar(queries.row(query_idx), percent, text_ids != query_text_id)
        ].sum()
        for query_idx, query_text_id in enumerate(visitors["text_id"].to_numpy())
    ]
    return pa.table(
        {"text_id": visitors["text_id"], "n_links": pa.array(counts, pa.int64())}
    )


def _salted_partition(n_partitions: Column, salt: str) -> Column:
    return F.pmod(F.xxhash64("text_id", F.lit(salt)), n_partitions)


def _tile_load(tile_size: int) -> Column:
    """Return the fraction of tile capacity a text uses: its share of the shingle limit plus a fixed per-text cost."""
    return F.col("n_shingles") / tile_size + 1 / _MAX_TEXTS_PER_TILE


def _build_prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """Compute each text's shared ``prefix`` shingles and an ``anchor`` key that similar texts usually share.

    Texts with no shared prefix shingles are dropped. The overlap of two texts is at most the rank of
    their rarest shared shingle, in descending frequency order. This gives each prefix shingle a
    ``reach``: an upper bound on the other text's shingle count.
    """
    postings = sets.select(
        "text_id", "n_shingles", F.explode("shingles").alias("shingle")
    )
    shared_shingles = postings.groupBy("shingle").count().where("count > 1")
    # Bucket posting list lengths by log2 so that near-duplicates order their shingles consistently.
    length_buckets = store(
        shared_shingles.selectExpr("shingle", "int(log2(count)) AS length")
    )
    rank = F.row_number().over(
        Window.partitionBy("text_id").orderBy(F.desc("length"), "shingle")
    )
    ranked = postings.join(length_buckets.hint("shuffle_hash"), "shingle").withColumn(
        "rank", rank.cast("bigint")
    )
    reach = f"rank * {100 + percent} div {percent} - n_shingles AS reach"
    prefix = F.expr(
        f"collect_list(if(100 * rank >= {percent} * n_shingles, struct(shingle, {reach}), NULL))"
    )
    prefixes = ranked.groupBy("text_id", "n_shingles").agg(
        F.min("shingle").alias("anchor"), prefix.alias("prefix")
    )
    return store(prefixes.where(F.size("prefix") > 0))


def _relabel(labels: DataFrame, components: DataFrame) -> DataFrame:
    merged = skew_join(labels, components.withColumnRenamed("node", "label"), "label")
    return merged.select("text_id", F.coalesce("component", "label").alias("label"))


@dataclass(frozen=True)
class _Tiles:
    """Texts partitioned into tiles for similarity search.

    ``sets`` holds each text's ``shingles`` and ``tile``; ``homes`` holds its ``prefix`` and ``tile``.
    ``filled`` is an aggregate expression for a group's total load, measured in average tiles.
    """

    sets: DataFrame
    homes: DataFrame
    percent: int
    filled: Column

    @classmethod
    def deal(cls, sets: DataFrame, percent: int, tile_size: int) -> _Tiles:
        """Hash-partition texts into tiles by anchor, salting skewed anchors into groups of about half a tile."""
        texts = _build_prefixes(sets, percent)
        total_load = texts.agg(F.sum(_tile_load(tile_size))).first()[0] or 1
        n_tiles = shard_count(sets.sparkSession, total_load, 1)
        group_load = F.sum(_tile_load(tile_size)) * (n_tiles / total_load)
        salt_counts = texts.groupBy("anchor").agg(
            F.ceil(2 * group_load).alias("n_parts")
        )
        tile = F.pmod(
            F.xxhash64("anchor", _salted_partition(F.col("n_parts"), "home")),
            F.lit(n_tiles),
        )
        assignments = store(
            skew_join(texts, salt_counts, "anchor").select(
                "text_id", "n_shingles", "prefix", tile.alias("tile")
            )
        )
        return cls(
            sets.join(lookup_table(assignments.select("text_id", "tile")), "text_id"),
            assignments,
            percent,
            group_load,
        )

    @property
    def _postings(self) -> DataFrame:
        return self.homes.select(*_PROBE_COLUMNS, F.inline("prefix"))

    def _search(
        self, sets: DataFrame, probes: DataFrame, search_fn: TileSearch, schema: str
    ) -> DataFrame:
        """Run ``search_fn`` on each probed tile. Hot tiles are replicated across salt buckets (``lane``)."""
        probes = lookup_table(probes.select(*_PROBE_COLUMNS).distinct())
        salt_counts = lookup_table(
            probes.groupBy("tile").agg(F.ceil(self.filled / 2).alias("n_lanes"))
        )
        build_df = sets.join(salt_counts, "tile").withColumn(
            "lane", F.expr("explode(sequence(0, n_lanes - 1))")
        )
        probe_df = (
            sets.drop("tile")
            .join(probes.drop("n_shingles"), "text_id")
            .join(salt_counts, "tile")
        )
        probe_df = probe_df.withColumn(
            "lane", _salted_partition(F.col("n_lanes"), "lane")
        )
        combined = build_df.withColumn("visits", F.lit(False)).unionByName(
            probe_df.withColumn("visits", F.lit(True))
        )
        percent = self.percent

        def search_tile(table: pa.Table) -> pa.Table:
            return search_fn(
                table.filter(pc.invert(table["visits"])),
                table.filter(table["visits"]),
                percent,
            )

        return combined.groupBy("tile", "lane").applyInArrow(search_tile, schema)

    def _connect(self, sets: DataFrame, probes: DataFrame) -> DataFrame:
        return connected_components(
            self._search(sets, probes, _spanning_links, "a bigint, b bigint")
        )

    def _first_visits(self) -> DataFrame:
        """Return the first-pass probes: each text's own tile and the hub tile of its most shared prefix shingle.

        A shingle's *hub* is the text with the highest ratio of ``reach`` to ``n_shingles``.
        """
        hub_tile = F.max(F.struct(F.col("reach") / F.col("n_shingles"), "tile"))[
            "tile"
        ].alias("tile")
        hubs = self._postings.groupBy("shingle").agg(
            F.struct(F.count("*"), hub_tile).alias("hub")
        )
        hubs_by_text = skew_join(self._postings, hubs, "shingle").groupBy(
            "text_id", "n_shingles"
        )
        return hubs_by_text.agg(F.max("hub")["tile"].alias("tile")).union(
            self.homes.select(*_PROBE_COLUMNS)
        )

    def _remaining_visits(self, labels: DataFrame) -> DataFrame:
        """Return the second-pass probes.

        When two components share a prefix shingle, texts in the smaller one probe the tiles of the larger.
        """
        sizes = skew_join(labels, labels.groupBy("label").count(), "label")
        postings = store(
            self._postings.join(
                sizes.selectExpr("text_id", "struct(count, label) AS guest"), "text_id"
            )
        )
        aggs = [F.max("guest").alias("host"), *map(F.expr, _TILE_SIZE_BOUNDS)]
        needs_probe = f"guest < host AND {_LENGTH_FILTER}"
        # Prefilter on per-shingle aggregates to avoid joining an already connected cluster with each of its tiles.
        candidates = skew_join(
            postings, postings.groupBy("shingle").agg(*aggs), "shingle", "inner"
        ).where(needs_probe)
        tile_stats = postings.groupBy("shingle", "tile").agg(*aggs)
        return (
            store(candidates.select(*postings.columns).drop("tile"))
            .join(tile_stats, "shingle")
            .where(needs_probe)
        )

    def components(self) -> DataFrame:
        """Return ``(text_id, label)``, where ``label`` is the smallest id in the text's connected component."""
        initial_components = self._connect(
            self.sets.withColumn("label", F.col("text_id")), self._first_visits()
        )
        labels = store(
            _relabel(
                self.homes.selectExpr("text_id", "text_id AS label"), initial_components
            )
        )
        labeled_sets = self.sets.join(lookup_table(labels), "text_id")
        return _relabel(
            labels, self._connect(labeled_sets, self._remaining_visits(labels))
        )

    def link_counts(self, copies: DataFrame) -> DataFrame:
        """Return ``(text_id, n_links)``, where ``n_links`` sums the ``copies`` of all other matching texts."""
        tile_stats = self._postings.groupBy("shingle", "tile").agg(
            *map(F.expr, _TILE_SIZE_BOUNDS)
        )
        probes = (
            self._postings.drop("tile")
            .join(tile_stats, "shingle")
            .where(_LENGTH_FILTER)
        )
        sets = self.sets.join(lookup_table(copies), "text_id")
        counts = self._search(
            sets, probes, _count_links, "text_id bigint, n_links bigint"
        )
        return counts.groupBy("text_id").agg(F.sum("n_links").alias("n_links"))


def _deduplicate_texts(docs: DataFrame) -> tuple[DataFrame, DataFrame, int, int]:
    """Deduplicate identical texts by MD5 digest.

    Return the ``(doc_id, text_id, copies)`` mapping, the representative rows, the number of distinct
    texts, and their total size in bytes.
    """
    texts = drop_null_ids(select_text_columns(docs))
    digest = F.unhex(F.md5("text"))
    hashed = texts.select(
        "doc_id", digest.alias("digest"), F.octet_length("text").alias("n_bytes")
    ).repartition("doc_id")
    aggs = map(
        F.expr,
        ("min(digest) AS digest", "max(n_bytes) AS n_bytes", "count(*) AS n_rows"),
    )
    doc_digests = store(hashed.groupBy("doc_id").agg(*aggs))
    distinct_texts = doc_digests.groupBy("digest").agg(
        F.min("doc_id").alias("text_id"), F.count("*").alias("copies")
    )
    members = store(skew_join(doc_digests, distinct_texts, "digest"))
    n_texts, n_bytes = (
        members.where("doc_id = text_id")
        .agg(F.count("*"), F.zeroifnull(F.sum("n_bytes")))
        .first()
    )

    # Most rows are their own representative. Among duplicates, keep only rows with the expected digest.
    duplicates = members.where("doc_id != text_id OR n_rows > 1")
    expected_digests = IdTable.of(
        duplicates.selectExpr("doc_id", "if(doc_id = text_id, digest, X'') AS wanted")
    )
    representatives = expected_digests.join(texts, "left").where(
        F.isnull("wanted") | (digest == F.col("wanted"))
    )
    return (
        members.select("doc_id", "text_id", "copies"),
        representatives.select("doc_id", "text"),
        n_texts,
        n_bytes,
    )


def _prefilter_shingle_sets(
    texts: DataFrame, unshared_counts: DataFrame, size: int, percent: int
) -> DataFrame:
    """Return ``(text_id, n_shingles, shingles)``, with empty ``shingles`` for texts that cannot match any other."""

    def prefilter_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            sets = shingle_sets(batch["text"], size)
            is_candidate = (
                100 * (sets.lengths - batch["n_private"].to_numpy())
                >= percent * sets.lengths
            )
            candidate_sets = sets.where(np.repeat(is_candidate, sets.lengths))
            shingles = pa.ListArray.from_arrays(
                candidate_sets.offsets.astype(np.int32), candidate_sets.values
            )
            yield pa.record_batch(
                {
                    "text_id": batch["doc_id"],
                    "n_shingles": sets.lengths,
                    "shingles": shingles,
                }
            )

    texts_with_counts = texts.join(
        lookup_table(unshared_counts), "doc_id", "left"
    ).fillna(0)
    return texts_with_counts.mapInArrow(
        prefilter_batches, "text_id bigint, n_shingles bigint, shingles array<bigint>"
    )


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    count_links: bool = False,
    tile_size: int = 400_000,
) -> DataFrame:
    """Cluster near-duplicate documents and return ``(doc_id, n_shingles, component_id)``.

    Two documents are linked if the Jaccard similarity of their ``shingle_sets`` is at least ``percent``.
    ``component_id`` is the smallest id in the document's connected component.

    ``count_links`` adds ``n_links``, the number of directly linked documents. Its cost grows with the
    number of near-duplicate pairs, but not exact duplicate pairs. ``tile_size``, in shingles, only
    bounds per-task memory.

    Texts that are null or contain no words have no links. Rows that share an id are treated as one
    document, using the text with the smallest MD5. Rows with a null id are dropped.
    """
    if shingle_words < 1 or not 0 < percent <= 100:
        raise ValueError(
            "shingle_words must be positive, and percent between 1 and 100."
        )
    spark = docs.sparkSession

    def compute_join() -> DataFrame:
        members, texts, n_texts, n_bytes = _deduplicate_texts(docs)
        unshared_counts = count_unshared_shingles(
            texts, shingle_words, n_texts, n_bytes
        )
        sets = store(
            _prefilter_shingle_sets(
                texts, unshared_counts, shingle_words, percent
            ).dropDuplicates(["text_id"])
        )
        tiles = _Tiles.deal(sets.where(F.size("shingles") > 0), percent, tile_size)

        stats = sets.select("text_id", "n_shingles").join(
            tiles.components(), "text_id", "left"
        )
        has_shingles = F.col("n_shingles") > 0
        output_cols = {
            "component_id": F.when(
                has_shingles, F.coalesce("label", "text_id")
            ).otherwise(F.col("doc_id"))
        }
        if count_links:
            stats = stats.join(
                tiles.link_counts(members.select("text_id", "copies").distinct()),
                "text_id",
                "left",
            )
            output_cols["n_links"] = F.when(
                has_shingles, F.zeroifnull("n_links") + F.col("copies") - 1
            ).otherwise(0)
        return (
            skew_join(members, stats, "text_id")
            .withColumns(output_cols)
            .select("doc_id", "n_shingles", *output_cols)
        )

    return materialize_result(spark, compute_join)
