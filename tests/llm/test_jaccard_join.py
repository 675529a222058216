import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from newsvet.llm import divide_skip, parcels, queries, shingles
from newsvet.llm import jaccard_join as join_module
from newsvet.llm.divide_skip import InvertedIndex, merge_skip
from newsvet.llm.frames import store, select_text_columns
from newsvet.llm.jaccard_join import jaccard_join
from newsvet.llm.queries_sql import SIMILAR_DOCUMENTS
from newsvet.llm.ragged import Ragged
from newsvet.parallel import run_concurrently
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    read_column_by_id,
    documents,
    generate_text,
    run_duckdb_query,
)
from tests.support import collect_sorted_rows, write_table
from tests.test_lost_executors import losing_executors

SETS = st.sets(st.integers(0, 14), min_size=1)


def get_shingles(text: str | None, shingle_size: int) -> set[tuple]:
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    return {
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def brute_force_components(
    texts: dict[int, str | None], shingle_size: int, threshold_percent: int
) -> list[tuple]:
    """Compute ``(doc_id, n_shingles, component_id, n_links)`` by comparing all document pairs."""
    shingle_sets, neighbors = {}, defaultdict(set)
    for doc_id, text in texts.items():
        doc_set = get_shingles(text, shingle_size)
        for other_id, other_set in shingle_sets.items():
            passes_size_filter = 100 * min(
                len(doc_set), len(other_set)
            ) >= threshold_percent * max(len(doc_set), len(other_set), 1)
            if passes_size_filter and 100 * len(
                doc_set & other_set
            ) >= threshold_percent * len(doc_set | other_set):
                neighbors[doc_id].add(other_id)
                neighbors[other_id].add(doc_id)
        shingle_sets[doc_id] = doc_set
    components = {}
    for root in sorted(shingle_sets):
        queue = [root]
        for doc_id in queue:
            if doc_id not in components:
                components[doc_id] = root
                queue += neighbors[doc_id]
    return [
        (doc_id, len(shingle_sets[doc_id]), components[doc_id], len(neighbors[doc_id]))
        for doc_id in sorted(shingle_sets)
    ]


@given(st.lists(SETS.map(sorted), max_size=10), st.integers(1, 8))
def test_merge_skip_drops_only_ids_below_threshold(posting_lists, threshold):
    counts = Counter(set_id for ids in posting_lists for set_id in ids)
    assert list(zip(*merge_skip(posting_lists, threshold))) == sorted(
        item for item in counts.items() if item[1] >= threshold
    )


@pytest.mark.parametrize("crowded", [False, True])
def test_divide_skip_matches_brute_force(monkeypatch, crowded):
    if crowded:
        monkeypatch.setattr(divide_skip, "_MAX_HEAP_POSTINGS", 0)
        monkeypatch.setattr(divide_skip, "_MAX_PROBES", 3)

    @settings(max_examples=200, deadline=None)
    @given(st.lists(SETS, min_size=1, max_size=25), SETS, st.integers(1, 100))
    def assert_matches_brute_force(sets, query, threshold_percent):
        index = InvertedIndex(Ragged.from_rows(sets, np.int64))
        actual = index.similar(
            np.array(sorted(query)), threshold_percent, np.arange(len(sets)) != 1
        )
        expected = [
            i
            for i, candidate in enumerate(sets)
            if i != 1
            and 100 * len(candidate & query)
            >= threshold_percent * len(candidate | query)
        ]
        assert sorted(actual) == expected

    assert_matches_brute_force()


def generate_near_duplicate_texts() -> dict[int, str | None]:
    """Generate exact and near-duplicate clusters, a chain of small edits, shared passages and threshold pairs."""
    rng = random.Random(3)

    def replace_random_words(text: str, n_edits: int) -> str:
        words = text.split()
        for _ in range(n_edits):
            words[rng.randrange(len(words))] = generate_text(rng.random(), 1)
        return " ".join(words)

    chain = [generate_text(1, 90)]
    for _ in range(40):
        chain.append(replace_random_words(chain[-1], 1))
    unique_words = [f"w{i}" for i in range(12)]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *chain,
        *[generate_text(2, 50)] * 60,
        *(
            replace_random_words(generate_text(3, 100), rng.randint(1, 4))
            for _ in range(120)
        ),
        *(
            f"{generate_text(4, 60)} {generate_text(seed, rng.randint(1, 25))}"
            for seed in range(10, 50)
        ),
        *(" ".join(unique_words[:n]) for n in (12, 11, 9)),
        *("Two  WORDS", "two\nwords", "words two", "É", "é", "a b", "a b"),
    ]
    return dict(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))


def test_jaccard_join_matches_brute_force_regardless_of_tile_size(spark):
    texts = generate_near_duplicate_texts()
    # Deduplication keeps "a" for document 7 because it has the smaller MD5.
    docs = documents(
        spark,
        [
            *texts.items(),
            *list(texts.items())[::7],
            (7, generate_text(2, 50)),
            (7, "a"),
            (None, "no id"),
        ],
    )
    small_tile_result, default_result, empty_result = run_concurrently(
        lambda: collect_sorted_rows(
            jaccard_join(docs, 3, 90, count_links=True, tile_size=500)
        ),
        lambda: collect_sorted_rows(jaccard_join(docs)),
        lambda: collect_sorted_rows(
            jaccard_join(documents(spark, []), count_links=True)
        ),
    )
    assert small_tile_result == brute_force_components(texts | {7: "a"}, 3, 90)
    assert default_result == [
        row[:3] for row in brute_force_components(texts | {7: "a"}, 5, 80)
    ]
    assert empty_result == []


@pytest.mark.parametrize(("bits_per_hop", "n_relays"), [(11, 0), (3, 1), (2, 2)])
def test_unshared_shingle_counts_are_independent_of_shuffle_hops(
    spark, monkeypatch, bits_per_hop, n_relays
):
    monkeypatch.setattr(shingles, "_BITS_PER_HOP", bits_per_hop)
    monkeypatch.setattr(parcels, "_BUFFERED_KEYS", 100)
    texts = generate_near_duplicate_texts()
    shingle_sets = {doc_id: get_shingles(text, 3) for doc_id, text in texts.items()}
    doc_frequency = Counter(
        shingle for doc_set in shingle_sets.values() for shingle in doc_set
    )
    expected = Counter(
        doc_id
        for doc_id, doc_set in shingle_sets.items()
        for shingle in doc_set
        if doc_frequency[shingle] == 1
    )

    docs = select_text_columns(documents(spark, texts.items())).repartition(5)
    n_bytes = 19 * shingles._TEXT_BYTES_PER_SHARD
    counts = shingles.count_unshared_shingles(docs, 3, len(texts), n_bytes)
    assert (
        counts._jdf.queryExecution().analyzed().toString().count("forward(") == n_relays
    )
    with losing_executors(spark):
        materialized_df = store(counts)
    assert collect_sorted_rows(materialized_df.where("n_private > 0")) == sorted(
        expected.items()
    )


def test_connects_near_duplicate_cluster_within_two_visits_per_document(
    spark, monkeypatch
):
    """Each near-duplicate matches the original, but almost none match each other."""
    visits = spark.sparkContext.accumulator(0)
    original_spanning_links = join_module._spanning_links
    monkeypatch.setattr(
        join_module,
        "_spanning_links",
        lambda *args: visits.add(len(args[1])) or original_spanning_links(*args),
    )
    rng = random.Random(4)
    words = generate_text(5, 200).split()
    rows = [(2_000, " ".join(words))]
    for doc_id in range(2_000):
        edit_positions = rng.sample(range(200), 3)
        rows.append(
            (
                doc_id,
                " ".join(
                    f"{word}{doc_id}" if n in edit_positions else word
                    for n, word in enumerate(words)
                ),
            )
        )
    components = jaccard_join(documents(spark, rows), 3, 90, tile_size=10_000)
    assert collect_sorted_rows(components.groupBy("component_id").count()) == [
        (0, len(rows))
    ]
    assert visits.value <= 2 * len(rows)


def test_sample_corpus_components_match_brute_force_and_sql(spark, sample_dir):
    expected = brute_force_components(
        read_column_by_id(sample_dir, "documents", "text"), 3, 90
    )
    components = collect_sorted_rows(queries.similar_documents(spark, sample_dir))
    assert components == [row[:3] for row in expected]
    assert components == collect_sorted_rows(
        run_duckdb_query(sample_dir, "documents", SIMILAR_DOCUMENTS)
    )


def test_sql_query_matches_brute_force_on_edge_case_rows(tmp_path):
    texts = generate_near_duplicate_texts() | {7: "a"}
    rows = [*texts.items(), (7, generate_text(2, 50)), (None, "no id")]
    write_table(tmp_path / "documents.parquet", "doc_id bigint, text string", rows)
    expected = [row[:3] for row in brute_force_components(texts, 3, 90)]
    assert (
        collect_sorted_rows(
            run_duckdb_query(str(tmp_path), "documents", SIMILAR_DOCUMENTS)
        )
        == expected
    )
