import pytest
from pyspark.sql import functions as F

from newsvet.llm import frames
from newsvet.llm.frames import IdTable, has_low_hash, deduplicate_by_id, store
from tests.support import make_df, collect_sorted_rows, settings

LIMITS_BY_JOIN_STRATEGY = {
    "BroadcastHashJoin": {},
    "ShuffledHashJoin": {"MAX_BROADCAST_ROWS": -1},
    "SortMergeJoin": {
        "MAX_BROADCAST_ROWS": -1,
        "MAX_SCREENED_ROWS": -1,
        "_MAX_HASHED_ROWS_PER_TASK": -1,
    },
}
NO_AUTO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.mark.parametrize("n_keys", [0, 30, 1_000, 1_000_000])
def test_has_low_hash_selects_small_superset_of_lowest_hash_keys(spark, n_keys):
    keys = spark.range(n_keys)
    sampled = collect_sorted_rows(keys.where(has_low_hash("id", 100, F.lit(n_keys))))
    assert set(collect_sorted_rows(keys.orderBy(F.xxhash64("id")).limit(100))) <= set(
        sampled
    )
    assert len(sampled) < 600


@pytest.mark.parametrize("strategy", LIMITS_BY_JOIN_STRATEGY)
def test_id_table_join_matches_standard_join_for_each_strategy(
    spark, monkeypatch, strategy
):
    for name, limit in LIMITS_BY_JOIN_STRATEGY[strategy].items():
        monkeypatch.setattr(frames, name, limit)
    matched = [("x", 1, "a"), ("x", 1, "a"), (None, 2, None)]
    unmatched = [("y", 3, "b"), ("z", None, "c")]
    docs = make_df(
        spark, "_block string, doc_id int, row.possible string", matched + unmatched
    )
    lookup_df = make_df(
        spark, "doc_id bigint, mark string", [(1, "m"), (2, "m"), (4, "m"), (None, "m")]
    )
    inner_rows = [(*row, "m") for row in matched]
    expected = {
        "inner": inner_rows,
        "left": inner_rows + [(*row, None) for row in unmatched],
        "left_semi": matched,
        "left_anti": unmatched,
    }
    with settings(spark, NO_AUTO_BROADCAST_CONF):
        table = IdTable.of(lookup_df)
        for how, rows in expected.items():
            joined = table.join(docs, how)
            assert joined.dtypes[:3] == docs.dtypes
            assert sorted(map(tuple, joined.collect()), key=repr) == sorted(
                rows, key=repr
            ), how
            assert strategy in joined._jdf.queryExecution().executedPlan().toString()
        assert IdTable.of(lookup_df.limit(0)).join(docs, "left_anti").count() == len(
            matched + unmatched
        )


@pytest.mark.parametrize(
    ("how", "n_rows"), [("left_semi", 1_000), ("left_anti", 99_000)]
)
def test_join_above_broadcast_limit_avoids_shuffling_unmatched_rows(
    spark, monkeypatch, how, n_rows
):
    def count_shuffled_rows(node) -> int:
        n_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return n_written + sum(
            count_shuffled_rows(node.children().apply(i))
            for i in range(node.children().size())
        )

    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 999)
    docs = store(
        spark.range(100_000).selectExpr("id AS doc_id", "md5(string(id)) AS text")
    )
    with settings(
        spark, NO_AUTO_BROADCAST_CONF | {"spark.sql.adaptive.enabled": "false"}
    ):
        joined = IdTable.of(docs.where("doc_id % 100 = 7").select("doc_id")).join(
            docs, how
        )
        assert len(joined.toArrow()) == n_rows
        assert (
            2_000
            <= count_shuffled_rows(joined._jdf.queryExecution().executedPlan())
            < 2_500
        )


def test_deduplicate_by_id_is_independent_of_row_order(spark):
    rows = [
        (1, "b", "first"),
        (1, "a", "second"),
        (1, "a", None),
        (1, "a", "fourth"),
        (2, None, "alone"),
    ]
    forward, backward = (
        collect_sorted_rows(
            deduplicate_by_id(
                make_df(
                    spark, "doc_id bigint, text string, source string", input_rows
                ).coalesce(1)
            )
        )
        for input_rows in (rows, rows[::-1])
    )
    assert forward == backward
    assert [row[:2] for row in forward] == [(1, "a"), (2, None)]
