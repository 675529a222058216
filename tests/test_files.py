import bz2
import gzip
import json
import random
import time
from pathlib import Path

import pytest
from pyspark.sql import DataFrameReader

from newsvet.jobs import transfer
from newsvet.operators.exports import CONVERTERS, parse_exports
from newsvet.plans import files_sql
from newsvet.sources.files import read_bulk_pairs, write_bulk_files
from newsvet.sources.outputs import VersionedOutput
from tests.awkward_rows import TABLES
from tests.support import (
    assert_same_rows,
    make_df,
    collect_sorted_rows,
    run_sql,
    settings,
)


def _write_files(folder: Path, files: dict[str, str | None]) -> str:
    folder.mkdir()
    for name, body in files.items():
        (folder / name).write_bytes((body or "").encode())
    return str(folder)


def _read_json_lines(folder: str) -> list:
    texts = [path.read_text() for path in sorted(Path(folder).glob("part-*"))]
    assert all(
        text.endswith("\n") and text.count("\n") % 2 == 0 for text in texts if text
    )
    return [json.loads(line) for text in texts for line in text.split("\n")[:-1]]


@pytest.mark.parametrize(
    ("kind", "statement", "last_fields"),
    [
        ("ratings", files_sql.CONVERTED_RATING_EXPORTS, ["fake_news_rating"]),
        ("topics", files_sql.CONVERTED_TOPIC_EXPORTS, ["bigrams", "topicDistribution"]),
        ("mixed", files_sql.CONVERTED_MIXED_EXPORTS, ["bigrams", "topicDistribution"]),
    ],
    ids=["ratings", "topics", "mixed"],
)
def test_converts_exports_to_ordered_bulk_files(
    spark, awkward_dir, tmp_path, kind, statement, last_fields
):
    bodies = {
        file_id: body
        for file_id, file_kind, body in TABLES["export_files"]
        if file_kind == kind
    }
    folder = _write_files(
        tmp_path / "exports",
        {f"{file_id}.json": body for file_id, body in bodies.items()},
    )
    expected = collect_sorted_rows(run_sql(awkward_dir, statement))

    assert (
        collect_sorted_rows(
            transfer.convert_exports(spark, folder, kind, str(tmp_path / "out"))
        )
        == expected
    )

    output = VersionedOutput(spark, str(tmp_path / "out"))
    expected_lines = []
    for _, _, index_name, doc_id, *values in expected:
        expected_lines.append({"index": {"_index": index_name, "_id": doc_id}})
        expected_lines.append(dict(zip(["title", "content", *last_fields], values)))
    assert _read_json_lines(output.path("bulk")) == expected_lines
    no_key_rejects = [
        (0, hit_no, "no_key") for hit_no in (8, 9, 10, 11) if kind == "topics"
    ]
    malformed_rejects = [
        (4, None, "bad_hits"),
        *((n, None, "invalid") for n in (6, 7, 8, 9)),
    ]
    assert [
        (file_id - min(bodies), *rest)
        for file_id, *rest in collect_sorted_rows(output.read("rejects"))
    ] == no_key_rejects + malformed_rejects


def test_rerun_with_fewer_exports_has_no_stale_output(spark, tmp_path):
    for run, doc_ids in enumerate([["a", "b"], ["c"]]):
        bodies = {
            f"site {key}.json": json.dumps(
                {"response": {"hits": {"hits": [{"_id": key}]}}}
            )
            for key in doc_ids
        }
        transfer.convert_exports(
            spark,
            _write_files(tmp_path / str(run), bodies),
            "ratings",
            str(tmp_path / "out"),
        )
    output = VersionedOutput(spark, str(tmp_path / "out"))
    assert _read_json_lines(output.path("bulk")) == [
        {"index": {"_index": "unknown_index", "_id": "c"}},
        {"title": "No Title", "content": "No Content", "fake_news_rating": "Unknown"},
    ]
    assert output.read("rejects").isEmpty()


def test_bulk_load_supports_per_index_reads_and_preserves_rejected_lines(
    spark, awkward_dir, tmp_path
):
    folder = _write_files(
        tmp_path / "bulk",
        {f"{file_id}.ndjson": body for file_id, body in TABLES["bulk_files"]},
    )
    for _ in range(2):
        loaded = transfer.load_bulk(spark, folder, str(tmp_path / "out"))
    assert_same_rows(
        loaded.read().drop("seq"), run_sql(awkward_dir, files_sql.LOADED_DOCUMENTS)
    )
    assert collect_sorted_rows(loaded.read("topic_articles"), "doc_id") == [("t1",)]
    assert collect_sorted_rows(loaded.read(""), "doc_id") == [("",)]
    rejects = VersionedOutput(spark, str(tmp_path / "out")).read("rejected_pairs")
    assert_same_rows(
        rejects.drop("action_line", "document_line"),
        run_sql(awkward_dir, files_sql.BULK_REJECTS),
    )
    assert ('{"delete": {"_index": "a", "_id": "b"}}', "{}") in collect_sorted_rows(
        rejects, "action_line", "document_line"
    )


def test_bulk_files_load_in_natural_sort_order(spark, tmp_path):
    bodies = {
        f"day-{n}.ndjson": f'{{"index": {{"_index": "i", "_id": "d"}}}}\n{{"title": "{n}"}}'
        for n in (2, 9, 10)
    }
    loaded = transfer.load_bulk(
        spark, _write_files(tmp_path / "bulk", bodies), str(tmp_path / "out")
    )
    assert collect_sorted_rows(loaded.read(), "title", "version") == [("10", 3)]


def test_split_and_whole_file_reads_return_same_pairs(spark, tmp_path):
    rng = random.Random(5)
    lines = [
        rng.choice([f"line {n}", f"line {n}\r", f"long {n} " * 40, "", " \t\r"])
        for n in range(401)
    ]
    body = "\n".join(lines[:200] + [""] * 2_500 + lines[200:] + ["last"])
    folder = _write_files(
        tmp_path / "bulk",
        {"1.ndjson": body, "2.ndjson": f"first\n{body}\n", "3.ndjson": "a\nb\n"},
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        split_pairs = collect_sorted_rows(
            read_bulk_pairs(spark, folder, max_whole_bytes=100)
        )
    assert split_pairs == collect_sorted_rows(read_bulk_pairs(spark, folder))


def test_only_compressed_bulk_files_use_text_reader(spark, tmp_path, monkeypatch):
    body = "é\n \nb\r\nc"
    reader_calls = []
    original_text = DataFrameReader.text
    monkeypatch.setattr(
        DataFrameReader,
        "text",
        lambda *args, **kwargs: reader_calls.append(1)
        or original_text(*args, **kwargs),
    )
    folder = _write_files(tmp_path / "bulk", {"1.ndjson": body, "4.ndjson": None})
    pairs = [(1, 1, "é", "b\r"), (2, 4, "c", None)]
    assert collect_sorted_rows(read_bulk_pairs(spark, folder)) == [
        (1, *pair) for pair in pairs
    ]
    assert not reader_calls

    Path(folder, "2.ndjson.gz").write_bytes(gzip.compress(body.encode()))
    Path(folder, "3.ndjson.bz2").write_bytes(bz2.compress(body.encode()))
    assert collect_sorted_rows(read_bulk_pairs(spark, folder)) == [
        (file_id, *pair) for file_id in (1, 2, 3) for pair in pairs
    ]


def test_action_and_document_are_written_to_same_file(spark, tmp_path):
    records = make_df(
        spark, "record string", [(f"{n}\n{-n}",) for n in range(1, 8)]
    ).coalesce(1)
    write_bulk_files(records, str(tmp_path / "bulk"), documents_per_file=3)
    assert len(list((tmp_path / "bulk").glob("part-*"))) == 3
    assert _read_json_lines(str(tmp_path / "bulk")) == [
        line for n in range(1, 8) for line in (n, -n)
    ]


def test_export_with_many_numbers_converts_in_linear_time(spark):
    def time_conversion(rating: str) -> float:
        fields = f'"title": ["{"word " * 40}"], "fake_news_rating": ["overruled"], "fake_news_rating": [{rating}]'
        hit = f'{{"_id": "a", "fields": {{{fields}}}}}'
        body = f'{{"response": {{"hits": {{"hits": [{", ".join([hit] * 20_000)}]}}}}}}'
        start_time = time.perf_counter()
        converted = CONVERTERS["ratings"].convert(
            parse_exports(make_df(spark, "file_id int, body string", [(1, body)]))
        )
        assert collect_sorted_rows(
            converted.groupBy("document.fake_news_rating").count()
        ) == [("2.0", 20_000)]
        return time.perf_counter() - start_time

    assert time_conversion('"2.0"') * 4 > time_conversion("2.0")
