import pytest

import corpus_pipeline
from newsvet.llm import frames
from newsvet.llm.frames import store
from newsvet.llm.queries import BYTE_TOKENIZER
from newsvet.locations import Location
from newsvet.parallel import run_concurrently
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    generate_text,
)
from tests.support import collect_sorted_rows, settings, write_table
from tests.test_lost_executors import losing_executors

# The insults, low-quality text and benchmark item are synthetic test data.
BENCHMARK_ITEM = generate_text(-1, 25)
CLEAN = {doc_id: generate_text(doc_id, 150) for doc_id in range(100, 180)}
TOXIC = {
    doc_id: f"grubworm {generate_text(doc_id, 150)} snotgoblin"
    for doc_id in range(200, 225)
}
LOW_QUALITY = {
    300: generate_text(300, 90).upper().replace(" ", "!! "),
    301: None,
    302: "",
}
DUPLICATES = {400: CLEAN[100], 401: f"{CLEAN[101]} lomi nupe"}
CONTAMINATED = {
    500: f"{generate_text(500, 80)} {BENCHMARK_ITEM[:40]}{BENCHMARK_ITEM[42:]} {generate_text(501, 80)}"
}
TEXTS = CLEAN | TOXIC | LOW_QUALITY | DUPLICATES | CONTAMINATED


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    labels = [
        (doc_id, 1, int(doc_id in TOXIC))
        for doc_id in (*range(100, 160), *range(200, 220))
    ]
    rows = [(doc_id, text, "en") for doc_id, text in TEXTS.items()]
    write_table(
        path / "documents.parquet", "doc_id bigint, text string, lang string", rows
    )
    write_table(
        path / "labels.parquet",
        "doc_id bigint, quality int, toxic int",
        [*labels, (301, None, None)],
    )
    write_table(
        path / "benchmark.parquet",
        "item_id bigint, text string",
        [(1, BENCHMARK_ITEM), (2, None)],
    )
    return str(path)


def test_each_filter_drops_expected_rows_and_leaves_others_unchanged(spark, folder):
    edge_case_rows = [
        (doc_id, text, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    docs_df = documents(
        spark,
        [
            *TEXTS.items(),
            *edge_case_rows,
            (50, generate_text(50, 150), None),
            (102, CLEAN[102]),
            (None, generate_text(7, 150)),
        ],
    )
    rows = [row for row in collect_sorted_rows(docs_df) if row[0] is not None]
    expected = {
        "quality": [
            row
            for row in rows
            if row[0] not in (*LOW_QUALITY, *range(len(EDGE_CASE_TEXTS)))
        ],
        "toxicity": [row for row in rows if row[0] not in TOXIC],
        "near_duplicates": [
            row for row in dict.fromkeys(rows) if row[0] not in (*DUPLICATES, 7)
        ],
        "decontamination": [row for row in rows if row[0] not in CONTAMINATED],
    }
    filters = corpus_pipeline.STAGES[:-1]
    results = run_concurrently(
        *(
            lambda stage=stage: store(stage(spark, docs_df, folder))
            for _, stage in filters
        )
    )
    for (name, _), filtered_df in zip(filters, results):
        assert filtered_df.columns == docs_df.columns
        assert collect_sorted_rows(filtered_df) == expected[name], name


def test_every_stage_handles_empty_input(spark, folder):
    docs_df = documents(spark, [])
    count_tasks = (
        lambda stage=stage: stage(spark, docs_df, folder).count()
        for _, stage in corpus_pipeline.STAGES
    )
    assert run_concurrently(*count_tasks) == [0] * 5


def test_pipeline_packs_only_clean_documents_despite_executor_loss(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", -1)
    no_broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    with settings(spark, no_broadcast_conf), losing_executors(spark) as executor_losses:
        packed_lengths = collect_sorted_rows(
            corpus_pipeline.run(spark, folder).groupBy("doc_id").sum("length")
        )
    assert executor_losses
    assert packed_lengths == [
        (doc_id, len(reference_token_ids(BYTE_TOKENIZER, text)) + 1)
        for doc_id, text in CLEAN.items()
    ]


def test_deletes_stage_output_after_next_stage_is_written(spark, folder, monkeypatch):
    input_files, exists_by_stage = [], []

    def passthrough_stage(spark, docs, sf_dir):
        input_files.append(Location(spark, docs.inputFiles()[0]))
        exists_by_stage.append([file.exists() for file in input_files])
        return docs

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("copy", passthrough_stage)] * 3)
    assert corpus_pipeline.run(spark, folder).count() == len(TEXTS)
    assert exists_by_stage == [[True], [True, True], [True, False, True]]
    assert [file.exists() for file in input_files] == [True, False, False]


def test_failed_run_resumes_after_last_completed_stage(
    spark, folder, tmp_path, monkeypatch
):
    calls = []

    def make_filter_stage(name: str, condition: str):
        return name, lambda spark, docs, sf_dir: calls.append(name) or docs.where(
            condition
        )

    first = make_filter_stage("first", "doc_id < 200")
    last = make_filter_stage("last", "false")
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [first, make_filter_stage("second", "1 / (doc_id - 150) > 0"), last],
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        corpus_pipeline.run_and_save_stages(spark, folder, str(tmp_path))
    assert [path.name for path in tmp_path.glob("[0-9]*")] == ["1-first"]

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [first, make_filter_stage("second", "doc_id > 150"), last],
    )
    for _ in range(2):
        outputs = corpus_pipeline.run_and_save_stages(spark, folder, str(tmp_path))
        assert {name: df.count() for name, df in outputs.items()} == {
            "first": len(CLEAN),
            "second": 29,
            "last": 0,
        }
    assert calls == ["first", "second", "second", "last"]
