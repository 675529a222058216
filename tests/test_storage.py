from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from newsvet.jobs.upkeep import read_dashboard, refresh_dashboard, refresh_ratings
from newsvet.locations import Location
from newsvet.parallel import run_concurrently
from newsvet.scratch import materialize, scratch_scope
from newsvet.sources import batch_table
from newsvet.sources.batch_table import Batch, BatchTable
from newsvet.sources.channels import (
    KafkaChannel,
    from_kafka_records,
    open_channel,
    to_kafka_records,
)
from newsvet.sources.outputs import VersionedOutput
from newsvet.sources.stores import RatingsStore
from tests.support import timestamp_at, make_df, collect_sorted_rows

WRITE_SCHEMA = "doc_id string, seq bigint, version bigint, title string, content string, fake_news_rating string"


def _make_writes_df(spark, *rows):
    return make_df(
        spark,
        WRITE_SCHEMA,
        [(doc_id, seq, 1, doc_id, content, "False") for doc_id, seq, content in rows],
    )


def test_batch_append_is_atomic_and_idempotent(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "id bigint")
    failing_df = spark.range(0, 10, 1, 2).selectExpr(
        "if(id < 9, id, raise_error('disk full')) AS id"
    )
    with pytest.raises(PySparkException, match="disk full"):
        table.append(failing_df, Batch("feed", 0))
    assert table.read().isEmpty()
    for batch in (Batch("feed", 0), Batch("feed", 0), Batch("other", 0)):
        table.append(spark.range(1), batch)
    assert collect_sorted_rows(table.read()) == [(0, "feed", 0), (0, "other", 0)]


def test_concurrent_appends_do_not_lose_batches(spark, tmp_path):
    def append_batches(feed: int) -> None:
        for batch_id in range(3):
            BatchTable(spark, str(tmp_path), "id bigint").append(
                spark.range(0, 1, 1, 1), Batch(str(feed), batch_id)
            )

    run_concurrently(*(partial(append_batches, feed) for feed in (0, 1, 2, 3, 3)))
    table = BatchTable.open(spark, str(tmp_path))
    assert collect_sorted_rows(table.read(), "feed", "batch_id") == [
        (str(feed), n) for feed in range(4) for n in range(3)
    ]


def test_small_batches_are_compacted_and_remain_readable_by_position(
    spark, tmp_path, monkeypatch
):
    def count_input_dirs(df) -> int:
        return len({uri.rpartition("/")[0] for uri in df.inputFiles()})

    monkeypatch.setattr(batch_table, "_MERGED_AT_ONCE", 3)
    table = BatchTable(spark, str(tmp_path), "id bigint")
    for batch_id in range(13):
        table.append(spark.range(batch_id, batch_id + 1, 1, 1), Batch("feed", batch_id))
    assert count_input_dirs(table.read()) == 3
    for compacted in (False, True):
        if compacted:
            table.compact()
            assert count_input_dirs(table.read()) == 1
        for after, through in ((0, 13), (0, 8), (2, 12)):
            assert collect_sorted_rows(table.read_between(after, through), "id") == [
                (n,) for n in range(after, through)
            ]
        assert collect_sorted_rows(table.read_batch(Batch("feed", 4)), "id") == [(4,)]


def test_current_version_lookup_does_not_list_version_directories(
    spark, tmp_path, monkeypatch
):
    for version_number in range(5_000, 10_000):
        (tmp_path / f"version-{version_number:06d}").mkdir()
    with VersionedOutput(spark, str(tmp_path)).replace() as version:
        version.make_folder()
    listed, child_names = [], Location.child_names
    monkeypatch.setattr(
        Location,
        "child_names",
        lambda self: listed.extend(child_names(self)) or child_names(self),
    )
    assert (
        VersionedOutput(spark, str(tmp_path)).current().path.endswith("version-010000")
    )
    assert len(listed) == 1


def test_failed_run_preserves_previous_output(spark, tmp_path):
    output = VersionedOutput(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        output.read("rows")
    with output.replace() as version:
        spark.range(1).write.parquet(f"{version.path}/rows")
    with pytest.raises(RuntimeError), output.replace() as version:
        spark.range(5).write.parquet(f"{version.path}/rows")
        raise RuntimeError
    assert collect_sorted_rows(output.read("rows")) == [(0,)]


def test_upsert_keeps_highest_seq_within_feed_and_last_write_across_feeds(
    spark, tmp_path
):
    store = RatingsStore(spark, str(tmp_path))
    store.seed(
        _make_writes_df(spark, ("a", 99, "seed"), ("b", 98, "seed"), ("c", 97, "seed"))
    )
    store.upsert(
        _make_writes_df(spark, ("a", 7, None), ("b", 8, "first feed")), Batch("1", 0)
    )
    store.upsert(_make_writes_df(spark, ("a", 6, "delivered late")), Batch("1", 1))
    store.upsert(_make_writes_df(spark, ("b", 1, "second feed")), Batch("2", 0))
    expected = [("a", None, 3), ("b", "second feed", 3), ("c", "seed", 1)]
    assert collect_sorted_rows(store.read(), "doc_id", "content", "version") == expected
    assert [
        doc_id for _, doc_id in collect_sorted_rows(store.articles(), "seq", "doc_id")
    ] == ["c", "a", "b"]

    store.compact()
    store.upsert(_make_writes_df(spark, ("a", 6, "delivered late")), Batch("1", 1))
    assert collect_sorted_rows(store.read(), "doc_id", "content", "version") == expected
    store.upsert(
        _make_writes_df(spark, ("a", 5, "later still"), ("c", 9, "new")), Batch("1", 2)
    )
    assert collect_sorted_rows(store.read(), "doc_id", "content", "version") == [
        ("a", None, 4),
        expected[1],
        ("c", "new", 2),
    ]


def test_refresh_ratings_is_idempotent_and_preserves_text(spark, awkward, tmp_path):
    articles = awkward.read("rated_articles")
    store = RatingsStore(spark, str(tmp_path)).seed(articles)
    snapshots = []
    for _ in range(2):
        refresh_ratings(store, awkward.read("factcheck_responses"))
        snapshots.append(
            collect_sorted_rows(store.read(), "doc_id", "fake_news_rating", "version")
        )
    assert snapshots[0] == snapshots[1] and ("Failing", "False", 2) in snapshots[0]
    assert collect_sorted_rows(
        store.read(), "doc_id", "title", "content"
    ) == collect_sorted_rows(articles, "doc_id", "title", "content")


def test_refresh_dashboard_replaces_output_and_partitions_by_panel(
    spark, awkward, tmp_path
):
    rated = awkward.read("rated_articles")
    topics = awkward.read("topic_articles")
    refresh_dashboard(rated, topics, str(tmp_path))
    refresh_dashboard(rated.where("doc_id = '...'"), topics, str(tmp_path))
    verdicts = read_dashboard(spark, str(tmp_path)).where("panel = 'verdict_counts'")
    assert collect_sorted_rows(verdicts, "label", "n") == [("false", 1)]
    assert collect_sorted_rows(
        VersionedOutput(spark, str(tmp_path)).read("panels/panel=rating_share")
    ) == [("False ", 0, 1)]


def test_scratch_scope_deletes_only_its_own_tables_across_threads(spark):
    def get_input_paths(df):
        return [Path(uri.removeprefix("file://")) for uri in df.inputFiles()]

    outer_paths = get_input_paths(materialize(spark.range(1)))
    with scratch_scope(spark):
        (inner_paths,) = run_concurrently(
            lambda: get_input_paths(materialize(spark.range(1)))
        )
        assert inner_paths and all(map(Path.exists, inner_paths))
    assert all(map(Path.exists, outer_paths)) and not any(map(Path.exists, inner_paths))


def test_kafka_records_preserve_order_within_partition(spark):
    records = [
        (part, offset, timestamp_at(0), f"{part}:{offset}".encode())
        for offset in (1, 2**40)
        for part in (0, 9)
    ]
    schema = "partition int, offset bigint, timestamp timestamp, value binary"
    messages = from_kafka_records(make_df(spark, schema, records))
    assert list(dict(collect_sorted_rows(messages, "seq", "value")).values()) == [
        record[3] for record in records
    ]
    outgoing = to_kafka_records(
        make_df(spark, "seq bigint, key binary, value binary", [(7, b"k", b"v")])
    )
    assert collect_sorted_rows(outgoing) == [
        (b"k", b"v", [{"key": "seq", "value": b"7"}])
    ]


def test_open_channel_parses_kafka_uri_and_requires_topic(spark):
    assert open_channel(spark, "kafka://a:1,b:2/requests") == KafkaChannel(
        spark, "a:1,b:2", "requests"
    )
    with pytest.raises(ValueError, match="<topic>"):
        open_channel(spark, "kafka://a:1")
