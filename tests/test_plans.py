"""Tests for the physical plan properties that queries need in order to scale."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from newsvet.operators.dashboard import build_all_panels
from newsvet.operators.requests import distinct_titles
from newsvet.plans import files, ratings, requests, search, stores, text
from newsvet.sources.batch_table import Batch, BatchTable
from newsvet.sources.channels import FileChannel
from newsvet.sources.factcheck import RatingCache
from newsvet.sources.stores import RatingsStore, append_loaded_topics, open_topics_store
from newsvet.sources.tables import SCHEMAS
from newsvet.streaming.dashboard import LiveDashboard
from newsvet.streaming.intake import start_forwarding
from newsvet.streaming.runner import StreamOptions, await_all
from tests.support import make_df, collect_sorted_rows


@pytest.fixture
def plan_of(spark, awkward_dir, capsys, monkeypatch):
    """Return a function that captures the plans of a query's Parquet writes, followed by the plan of its result."""
    original_parquet = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **kwargs):
        writer._df.explain("formatted")
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)

    def explain(query) -> str:
        query(spark, awkward_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        search.title_search,
        ratings.enrich_requests,
        ratings.rating_as_of_request,
        text.content_bigrams,
        stores.rating_share,
    ],
    ids=lambda query: query.__name__,
)
def test_plan_has_no_cross_join_or_row_wise_python_udf(plan_of, query):
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan_of(query)
    )


@pytest.mark.parametrize(
    "query",
    [
        requests.decode_requests,
        requests.latest_requests,
        ratings.flatten_claims,
        text.lemma_gaps,
        files.export_audit,
    ],
    ids=lambda query: query.__name__,
)
def test_json_is_parsed_once_across_projections_and_filters(plan_of, query):
    # Only the full-message parser sets this option. Other parsers just extract the raw text of rare values.
    assert plan_of(query).count("columnNameOfCorruptRecord") == 1


def test_text_is_tokenized_and_lemmatized_once(plan_of):
    plan = plan_of(text.content_lemmas)
    assert plan.count("regexp_extract_all(") == 1
    assert len(re.findall(r"^\(\d+\) ArrowEvalPython", plan, re.MULTILINE)) == 1


def test_forwarded_messages_are_shuffled_decoded_and_written_once(
    spark, awkward, plan_of, tmp_path
):
    def forward_messages(spark, data_dir):
        channel = FileChannel(spark, str(tmp_path / "requests"))
        options = StreamOptions(str(tmp_path / "progress"))
        await_all(
            start_forwarding(awkward.channel("request_messages"), channel, options)
        )
        return spark.range(0)

    plan = plan_of(forward_messages)
    # The second plan belongs to the empty DataFrame returned above.
    assert plan.count("== Physical Plan ==") == 2
    assert (
        plan.count("rangepartitioning(") == plan.count("columnNameOfCorruptRecord") == 1
    )
    assert plan.index("rangepartitioning(") < plan.index("columnNameOfCorruptRecord")
    forwarded = FileChannel(spark, str(tmp_path / "requests")).read()
    sent, received = (
        df.orderBy("seq").select("value")
        for df in (awkward.read("request_messages"), forwarded)
    )
    assert received.collect() == sent.collect()


def test_panel_uses_column_pruning_and_predicate_pushdown(plan_of):
    plan = plan_of(stores.top_titles)
    assert "ReadSchema: struct<title:string>" in plan
    assert "Not(EqualTo(title,))" in plan
    assert "TakeOrderedAndProject" in plan


def test_replies_are_semi_joined_to_batch_titles_before_aggregation(awkward, capsys):
    awkward.checker()(awkward.read("submissions").select("title")).explain()
    plan = capsys.readouterr().out
    assert plan.rindex("Aggregate") < plan.index("LeftSemi")


def test_rating_cache_is_read_once_per_batch(spark, awkward, tmp_path, monkeypatch):
    read_calls, original_read = [], BatchTable.read
    monkeypatch.setattr(
        BatchTable,
        "read",
        lambda table, **kwargs: read_calls.append(table)
        or original_read(table, **kwargs),
    )
    headlines = distinct_titles(awkward.read("submissions"))
    assert (
        RatingCache(spark, str(tmp_path))
        .ratings(headlines, awkward.checker(), Batch("feed"))
        .count()
        > 0
    )
    assert len(read_calls) == 1


def test_live_rankings_sort_only_candidates_and_join_only_small_batches(
    spark, plan_of, tmp_path
):
    store = RatingsStore(spark, str(tmp_path / "ratings"))
    topics = open_topics_store(spark, str(tmp_path / "topics"))
    dashboard = LiveDashboard(spark, str(tmp_path / "dashboard"), store, topics)

    def process_batch(batch_id: int, labels: list[int]) -> str:
        rows = [
            (f"{batch_id}-{i}", f"title {n}", "text", f"a {n}, {n} b", [1.0])
            for i, n in enumerate(labels)
        ]
        append_loaded_topics(
            topics,
            make_df(spark, SCHEMAS["topic_articles"], rows),
            Batch("feed", batch_id),
        )
        plan = plan_of(lambda *_: dashboard.catch_up() or dashboard.read())
        assert collect_sorted_rows(dashboard.read()) == collect_sorted_rows(
            build_all_panels(store.read(), topics.read())
        )
        return plan

    large_batch_plan = process_batch(0, [*range(120), 7, 7])
    small_batch_plan = process_batch(1, [7, 99, 99, 99, 99, 500])
    label_join_pattern = r"Left keys \[2\]: \[panel#\d+, label#"
    assert "WindowGroupLimit" not in large_batch_plan + small_batch_plan
    assert not re.search(label_join_pattern, large_batch_plan) and re.search(
        label_join_pattern, small_batch_plan
    )
