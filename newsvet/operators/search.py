"""Exact top-k BM25 search for a batch of titles, without joining every pair that shares a term.

Joining the input titles (probes) to documents on their terms is quadratic, because "the" is in a
tenth of both. Instead, a document is looked up only under the rarest term it shares with a probe:

1. Each probe generates one query (``ask``) per term. The query retrieves the top documents for that
   join key, scored on the key and the probe's more frequent terms. Identical queries are deduplicated.
2. Each probe has a score threshold (``floor``) that k documents are known to reach. Queries that
   cannot reach it are pruned, which eliminates nearly all queries for common terms.
3. Queries are scored against the postings of their keys in tiles of bounded size; see ``tiling``.
4. For a hot key, with very many queries and postings, only the postings that could win on the key
   alone are scored. Any other winner shares an additional term, so queries that can still reach the
   updated threshold return to step 1 with their keys extended by one term.

Queries and postings replicate a title once per key, so their rows are kept small: probes, documents
and terms are encoded as integers, and both sides drop the terms that are rarer than the key.

A document is pruned only if it provably cannot be a hit. The rare pasted text of hundreds of words
is scored by a plain postings join, whose cost is proportional to the text's length.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsvet.functions import bm25
from newsvet.functions.arrays import array_sum
from newsvet.functions.text import digest
from newsvet.kernels.tiles import pick_best, pick_records
from newsvet.operators.ordering import top_rows_by_key, with_position
from newsvet.operators.partitioning import skew_join
from newsvet.operators.tiling import TileGrid, TilingConfig
from newsvet.operators.title_index import TitleIndex, count_terms, explode_terms
from newsvet.parallel import run_concurrently
from newsvet.scratch import materialize

# Scores within this margin may tie after quantization, in which case the earlier document wins.
_TIE_MARGIN = 2 / bm25.SCORE_SCALE

_EXTENDED_KEY_SQL = "concat_ws(' ', terms[next - 1], key) AS key"
# With ids of this length, the collision probability across a trillion queries is about 1e-15.
_QUERY_ID_BYTES = 16


def _drop_skipped_terms_sql(column: str, key_terms: int) -> str:
    """Build SQL that drops the array elements between the key prefix and its new term at position ``next``."""
    suffix = f"slice({column}, next, size({column}))"
    return (
        f"concat(slice({column}, 1, {key_terms - 1}), {suffix})"
        if key_terms > 1
        else suffix
    )


@dataclass(frozen=True)
class TitleSearch:
    """Batch search for the top ``k`` indexed documents per title."""

    index: TitleIndex
    k: int = 1
    scope: str | None = None
    """String column on both documents and probes; a probe only matches documents with the same value."""
    earlier_only: bool = False
    """Only match documents whose ``seq`` is less than the probe's ``before`` column. Requires k = 1."""
    quality: float = 1.0
    """Approximation factor. Below 1, hits are only guaranteed to reach this fraction of the best scores."""
    tiling: TilingConfig = TilingConfig()

    def __post_init__(self) -> None:
        if self.k < 1 or not 0 < self.quality <= 1:
            raise ValueError("k must be at least 1, and quality above 0 and at most 1.")
        if self.earlier_only and self.k > 1:
            raise ValueError(
                "A search among earlier documents finds only the best one."
            )

    def hits(self, probes: DataFrame, probe_id: str = "title") -> DataFrame:
        """Search each probe's ``title`` and return one row per hit: ``probe_id``, ``rank``, ``doc_id``, ``score``.

        ``probe_id`` must name a unique column. Ties are broken by the smallest document ``seq``.
        """
        documents = self._documents()
        is_long = F.size("terms") > self.tiling.max_terms
        (terms, plans), numbered_docs = run_concurrently(
            lambda: self._numbered_plans(probes.withColumn("probe", F.col(probe_id))),
            lambda: self._numbered_documents(self.index.documents.where(~is_long)),
        )
        hits, key_terms = self._by_tiles(
            plans.where(~is_long), self._in_order_of_rarity(numbered_docs, terms)
        )
        hits = self._named(hits, plans, numbered_docs)
        if self.quality < 1 and key_terms > 1:
            hits = self._best(self._in_full(hits, plans, documents))
        extras = []
        if self.index.max_dl > self.tiling.max_terms:
            hits = materialize(hits)
            extras.append(
                self._by_postings(
                    self._raise_floors(plans.where(~is_long), hits),
                    documents.where(is_long),
                )
            )
        if not plans.where(is_long).isEmpty():
            extras.append(self._by_postings(plans.where(is_long), documents))
        if extras:
            hits = self._best(reduce(DataFrame.unionByName, extras, hits.drop("rank")))
        return hits.select(F.col("probe").alias(probe_id), "rank", "doc_id", "score")

    def _numbered_plans(self, probes: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the index terms numbered rarest first (``term_no``) and the search plans with a ``probe_no``."""
        terms = materialize(with_position(self.index.terms, ["df", "term"], "term_no"))
        return terms, materialize(
            self._plan(probes, terms).withColumn(
                "probe_no", F.monotonically_increasing_id()
            )
        )

    def _numbered_documents(self, documents: DataFrame) -> DataFrame:
        """Add a unique ``row_no`` and ``doc_no``, an order-preserving surrogate key for (``seq``, ``doc_id``)."""
        order = ["seq", "doc_id"]
        df = with_position(
            documents.select(self._empty_key(), *order, "terms", "tfs", "dl"),
            order,
            "row_no",
        )
        return materialize(
            df.withColumn("doc_no", F.min("row_no").over(Window.partitionBy(*order)))
        )

    @staticmethod
    def _named(
        hits: DataFrame, plans: DataFrame, numbered_docs: DataFrame
    ) -> DataFrame:
        """Map the surrogate keys in ``hits`` back to the original probe and document ids."""
        encoded = hits.selectExpr(
            "probe AS probe_no", "doc_id AS doc_no", "rank", "score"
        )
        doc_lookup = numbered_docs.where("row_no = doc_no").select(
            "doc_no", "doc_id", "seq"
        )
        decoded = skew_join(encoded, doc_lookup, "doc_no").join(
            plans.select("probe_no", "probe"), "probe_no"
        )
        return decoded.select("probe", "doc_id", "seq", "score", "rank")

    def _by_tiles(
        self, plans: DataFrame, documents: DataFrame
    ) -> tuple[DataFrame, int]:
        """Run the tiled search and return the hits, with surrogate keys, and the maximum key length in terms."""
        queries = plans.selectExpr(
            "probe_no AS probe",
            "term_nos AS terms",
            "key",
            "before",
            "floor",
            "cutoff",
            "boosts",
            "caps",
        )
        queries = self._lengthen_asks(queries, 1)
        postings = self._lengthen_holders(documents, 1)
        hits = None
        for key_terms in count(1):
            grid = TileGrid(queries, postings, self.tiling, key_terms)
            candidates = (
                self._answer(queries, grid)
                .where("score >= floor")
                .select("probe", "doc_id", "seq", "score")
            )
            hits = self._best(
                candidates
                if hits is None
                else candidates.unionByName(hits.drop("rank"))
            )
            if not grid.n_crowded:
                return hits, key_terms
            hits = materialize(hits)
            postings = materialize(grid.crowded(postings))
            queries = materialize(
                self._lengthen_asks(
                    self._raise_floors(grid.crowded(queries), hits), key_terms + 1
                )
            )
            postings = self._lengthen_holders(postings, key_terms + 1)

    def _by_postings(self, plans: DataFrame, documents: DataFrame) -> DataFrame:
        """Find the top hits by joining on terms. Ids may be full titles, so only their hashes are replicated."""
        documents = documents.withColumn("holder", digest("doc_id"))
        queries = plans.selectExpr(
            "asker", "key", "before", "floor", "inline(arrays_zip(terms, boosts))"
        )
        postings = documents.selectExpr(
            "holder", "key", "seq", "inline(arrays_zip(terms, shares))"
        )
        peaks = postings.groupBy("key", "terms").agg(F.max("shares").alias("peak"))
        caps = (
            queries.join(peaks, ["key", "terms"])
            .groupBy("asker", "floor")
            .agg(F.expr("sum(boosts * peak) AS cap"))
        )
        matches = queries.join(caps.where("cap >= floor"), "asker", "left_semi").join(
            postings, ["key", "terms"]
        )
        eligible = matches.where("seq < before") if self.earlier_only else matches
        scored = eligible.groupBy("asker", "holder", "seq").agg(
            F.expr("sum(boosts * shares) AS score")
        )
        rank = F.rank().over(
            Window.partitionBy("asker").orderBy(
                bm25.quantize_score(F.col("score")).desc(), "seq"
            )
        )
        top_k = scored.withColumn("rank", rank).where(F.col("rank") <= self.k)
        hits = top_k.join(plans.select("asker", "probe"), "asker").join(
            documents.select("holder", "doc_id"), "holder"
        )
        return hits.select("probe", "doc_id", "seq", "score")

    def _empty_key(self) -> Column:
        return (F.col(self.scope) if self.scope else F.lit("")).alias("key")

    def _shares(self) -> Column:
        """Return each document term's BM25 saturation, the factor applied to its IDF."""
        return F.transform(
            "tfs", lambda tf: bm25.saturation(tf, F.col("dl"), self.index.avgdl)
        ).alias("shares")

    def _documents(self) -> DataFrame:
        return self.index.documents.select(
            self._empty_key(), "doc_id", "seq", "terms", self._shares()
        )

    def _sure_share(self) -> str:
        """Build SQL for a lower bound on a term's k-th highest saturation, valid for every probe.

        Postings ranked k or later are bounded by the k-th value, and the first k - 1 by ``peak``.
        """
        if self.scope or self.earlier_only:
            return "0D"
        n_above = self.k - 1
        return (
            f"if(df > {n_above}, (total_share - {n_above} * peak) / (df - {n_above}), 0D)"
            if n_above
            else "peak"
        )

    def _plan(self, probes: DataFrame, terms: DataFrame) -> DataFrame:
        """Build each probe's search plan: its indexed ``terms``, rarest first, and initial threshold (``floor``).

        ``boosts`` holds each term's IDF times its frequency in the probe, and ``caps`` its maximum score contribution.
        Queries that cannot reach ``cutoff`` are pruned; it is capped to retain the query that guarantees ``floor``.
        """
        before = F.col("before") if self.earlier_only else F.lit(None).cast("bigint")
        counts = count_terms(probes, self.index.stop_words).withColumn(
            "asker", digest(F.col("probe").cast("string"))
        )
        exploded_terms = F.expr(
            "posexplode(arrays_zip(terms, tfs)) AS (place, counted)"
        )
        term_rows = counts.select(
            "asker", "probe", self._empty_key(), before.alias("before"), exploded_terms
        )
        # A probe id may be the full title, so keep it only on the first term's row.
        probe = "if(place = 0, probe, NULL) AS probe"
        term_rows = term_rows.selectExpr(
            "asker",
            probe,
            "key",
            "before",
            "counted.terms AS term",
            "counted.tfs AS tf",
        )
        weighted = skew_join(term_rows, terms, "term").selectExpr(
            "*",
            "tf * idf AS boost",
            "boost * peak AS cap",
            f"boost * {self._sure_share()} AS sure",
        )
        steps_sql = "sort_array(collect_list(if(df IS NULL, NULL, struct(term_no, term, boost, cap, sure)))) AS steps"
        suffix_caps = F.expr(
            "slice(caps, int(array_position(steps.sure, array_max(steps.sure))), size(caps))"
        )
        return (
            weighted.groupBy("asker", "key", "before")
            .agg(F.max("probe").alias("probe"), F.expr(steps_sql))
            .where(F.size("steps") > 0)
            .selectExpr(
                "*", "steps.term AS terms", "steps.boost AS boosts", "steps.cap AS caps"
            )
            .withColumn("term_nos", F.col("steps.term_no"))
            .withColumn("floor", F.array_max("steps.sure") - _TIE_MARGIN)
            .withColumn(
                "cutoff", F.least(F.col("floor") / self.quality, array_sum(suffix_caps))
            )
            .drop("steps")
        )

    @staticmethod
    def _lengthen_asks(queries: DataFrame, key_terms: int) -> DataFrame:
        """Extend each query key by every more frequent term with which it can still reach ``cutoff``.

        ``terms`` starts with the terms of the key.
        """
        max_score_sql = f"aggregate({_drop_skipped_terms_sql('caps', key_terms)}, 0D, (total, cap) -> total + cap)"
        positions_sql = f"filter(sequence({key_terms}, size(caps)), next -> {max_score_sql} >= cutoff)"
        extended = (
            queries.where(F.size("terms") >= key_terms)
            .selectExpr("*", f"explode({positions_sql}) AS next")
            .selectExpr(
                "probe",
                "before",
                "floor",
                _EXTENDED_KEY_SQL,
                *(
                    f"{_drop_skipped_terms_sql(name, key_terms)} AS {name}"
                    for name in ("terms", "boosts", "caps")
                ),
            )
        )
        signature = F.expr(
            "concat_ws(' ', string(xxhash64(boosts)), string(terms), key)"
        )
        return extended.withColumn(
            "ask", F.substring(digest(signature), 1, _QUERY_ID_BYTES)
        )

    @staticmethod
    def _lengthen_holders(postings: DataFrame, key_terms: int) -> DataFrame:
        """Extend each posting key by every more frequent term. Postings with equal ``shape`` tie on the key alone."""
        return (
            postings.where(F.size("terms") >= key_terms)
            .selectExpr("*", f"explode(sequence({key_terms}, size(terms))) AS next")
            .selectExpr(
                "doc_id",
                "seq",
                _EXTENDED_KEY_SQL,
                "concat_ws(' ', tfs[next - 1], shape) AS shape",
                *(
                    f"{_drop_skipped_terms_sql(name, key_terms)} AS {name}"
                    for name in ("terms", "tfs", "shares")
                ),
            )
        )

    def _in_order_of_rarity(
        self, numbered_docs: DataFrame, terms: DataFrame
    ) -> DataFrame:
        """Build the postings for the empty key, with integer ``doc_id`` and ``terms``, rarest first as in a plan.

        The integer id also breaks ties, so ``seq`` is kept only when probes filter on it.
        """
        group_cols = [
            "row_no",
            "doc_no",
            "key",
            "dl",
            *(["seq"] if self.earlier_only else []),
        ]
        postings = numbered_docs.select(*group_cols, explode_terms())
        grouped = skew_join(postings, terms.select("term", "term_no"), "term").groupBy(
            *group_cols
        )
        sorted_terms = grouped.agg(
            F.expr("sort_array(collect_list(struct(term_no, tf))) AS held")
        )
        encoded = sorted_terms.selectExpr(
            "*", "held.term_no AS terms", "held.tf AS tfs", "string(dl) AS shape"
        )
        id_cols = F.col("doc_no").alias("doc_id"), (
            F.col("seq") if self.earlier_only else F.lit(0)
        ).alias("seq")
        return materialize(
            encoded.select(*id_cols, "key", "shape", "terms", "tfs", self._shares())
        )

    def _answer(self, queries: DataFrame, grid: TileGrid) -> DataFrame:
        """Join each query to its top documents, merged across all its tiles.

        With ``earlier_only``, probes with different ``before`` values still share a query. Its result is
        every document that sets a new running maximum, and each probe takes the latest one preceding it.
        """
        if not self.earlier_only:
            top_k = self._top(grid.answers(partial(pick_best, k=self.k), self.k), "ask")
            return skew_join(queries, top_k, "ask", "inner")
        score_window = Window.partitionBy("ask").orderBy(
            bm25.quantize_score(F.col("score")).desc(), "doc_id"
        )
        scored = grid.answers(pick_records, self.k).withColumn(
            "earliest", F.min("doc_id").over(score_window)
        )
        maxima = scored.where("doc_id = earliest").withColumn(
            "beaten_at", F.lag("seq").over(score_window)
        )
        return skew_join(queries, maxima, "ask", "inner").where(
            "seq < before AND coalesce(before <= beaten_at, true)"
        )

    def _top(self, scored: DataFrame, key_col: str) -> DataFrame:
        return top_rows_by_key(
            scored,
            [key_col],
            [bm25.quantize_score(F.col("score")).desc(), "seq", "doc_id"],
            self.k,
        )

    def _best(self, candidates: DataFrame) -> DataFrame:
        """Deduplicate candidates by maximum score and return the top k for each probe.

        A document matched under several keys has its full score under the rarest one.
        """
        scored = (
            candidates.repartition("probe")
            .groupBy("probe", "doc_id", "seq")
            .agg(F.max("score").alias("score"))
        )
        return self._top(scored, "probe")

    def _raise_floors(self, queries: DataFrame, hits: DataFrame) -> DataFrame:
        kth_hits = hits.where(F.col("rank") == self.k).select("probe", "score")
        threshold = F.col("score") - _TIE_MARGIN
        updates = {
            "floor": F.greatest("floor", threshold),
            "cutoff": F.greatest("floor", threshold / self.quality),
        }
        return queries.join(kth_hits, "probe", "left").withColumns(updates)

    @staticmethod
    def _in_full(hits: DataFrame, plans: DataFrame, documents: DataFrame) -> DataFrame:
        """Rescore hits on all terms, since approximate search may prune the query that yields the full score."""
        saturations = documents.select(
            "doc_id", F.map_from_arrays("terms", "shares").alias("shares")
        )
        term_scores = F.expr(
            "zip_with(terms, boosts, (term, boost) -> boost * coalesce(shares[term], 0D))"
        )
        joined = skew_join(hits.join(plans, "probe"), saturations, "doc_id")
        return joined.select(
            "probe", "doc_id", "seq", array_sum(term_scores).alias("score")
        )
