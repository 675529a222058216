import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from newsvet.llm import queries
from newsvet.llm.decontamination import ItemMatcher, find_leaks
from newsvet.llm.myers import closest_end
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    read_column_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted_rows

# Synthetic benchmark items.
QUESTION = (
    "Which of these rivers flows through the most countries on its way to the sea?"
)
FRENCH_QUESTION = "Trois chats mangent trois souris en trois minutes."


def reference_edit_distances(pattern: str, text: str) -> list[int]:
    row = [0] * (len(text) + 1)
    for i, pattern_char in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    row[j] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (pattern_char != text_char),
                )
            )
    return row


@given(st.text("abc", min_size=1, max_size=90), st.text("abcd", max_size=120))
def test_bit_parallel_distance_matches_dynamic_programming(pattern, text):
    distances = reference_edit_distances(pattern, text)
    assert closest_end(pattern, text) == (
        min(distances),
        distances.index(min(distances)),
    )


@settings(max_examples=150, deadline=None)
@given(st.randoms(use_true_random=True), st.sampled_from([0, 1, 5, 10, 25]))
def test_pigeonhole_search_finds_all_matches_within_max_edit_distance(
    rng, max_edit_percent
):
    def random_chars(n: int) -> list[str]:
        return rng.choices("abcé", k=n)

    items = ["".join(random_chars(rng.randint(8, 150))) for _ in range(2)]
    texts = []
    for item in items * 2:
        edited = list(item)
        for _ in range(len(item) * max_edit_percent // 100 + rng.randint(0, 1)):
            position = rng.randrange(len(edited))
            edited[position : position + rng.randint(0, 1)] = random_chars(
                rng.randint(0, 1)
            )
        texts.append(
            "".join(
                random_chars(rng.randint(0, 9))
                + edited
                + random_chars(rng.randint(0, 9))
            )
        )
    min_distances = {
        (t, i): min(reference_edit_distances(items[i], texts[t]))
        for t in range(4)
        for i in range(2)
    }
    expected = {
        (t, i, d)
        for (t, i), d in min_distances.items()
        if d <= len(items[i]) * max_edit_percent // 100
    }
    assert {
        match[:3]
        for match in ItemMatcher(items, max_edit_percent, 1).find(pa.array(texts))
    } == expected


def test_locates_edited_items_in_edge_case_rows_regardless_of_pass_size(spark):
    uppercased = QUESTION.upper().replace(" ", " \n ")
    edited = QUESTION.replace("rivers", "river").replace("sea", "bay")
    long_text = generate_text(1, 60_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(20, f"  😀   {uppercased}  end")] * 2,
        (21, f"{long_text} {edited} and {FRENCH_QUESTION}"),
        (22, QUESTION[:40]),
        (23, QUESTION[40:]),
        (None, FRENCH_QUESTION + FRENCH_QUESTION),
    ]
    items = [
        (1, QUESTION),
        (1, QUESTION),
        (2, f" {FRENCH_QUESTION}\n"),
        (3, None),
        (4, ""),
        (5, "same text"),
    ]
    benchmark = with_conflicting_columns(
        make_df(spark, "item_id bigint, text string", items)
    )
    edited_start = len(long_text) + 1
    french_start = len(rows[-4][1]) - len(FRENCH_QUESTION)
    for chars_per_pass in (10**6, 60):
        leaks = collect_sorted_rows(
            find_leaks(documents(spark, rows), benchmark, chars_per_pass=chars_per_pass)
        )
        assert leaks == [
            (None, 2, 0, 0, len(FRENCH_QUESTION)),
            *[(20, 1, 0, 6, 6 + len(uppercased))] * 2,
            (21, 1, 4, edited_start, edited_start + len(edited) - len("y?")),
            (21, 2, 0, french_start, french_start + len(FRENCH_QUESTION)),
        ]
    assert find_leaks(documents(spark, []), benchmark).count() == 0
    assert find_leaks(documents(spark, rows), benchmark.limit(0)).count() == 0


def test_finds_sample_corpus_leaks_without_false_positives(spark, sample_dir):
    texts = read_column_by_id(sample_dir, "documents", "text")
    items = read_column_by_id(sample_dir, "benchmark", "text")
    normalized_texts = {
        doc_id: " ".join(text.lower().split()) for doc_id, text in texts.items()
    }
    normalized_items = {
        item_id: " ".join(item.lower().split()) for item_id, item in items.items()
    }
    leaks = queries.benchmark_leaks(spark, sample_dir).collect()
    exact_matches = {
        (doc_id, item_id)
        for doc_id, text in normalized_texts.items()
        for item_id, item in normalized_items.items()
        if item in text
    }
    assert (
        exact_matches
        and {(leak.doc_id, leak.item_id) for leak in leaks if leak.distance == 0}
        == exact_matches
    )
    for leak in leaks:
        passage = " ".join(texts[leak.doc_id][leak.start : leak.end].lower().split())
        assert (
            reference_edit_distances(normalized_items[leak.item_id], passage)[-1]
            == leak.distance
        )
