"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the data directory containing the
labels and the benchmark. The four filter stages return retained rows unchanged, with all their
columns. All four drop rows with a null ``doc_id``, since those cannot be traced. See each operator
for how it handles other nulls, empty text and duplicate rows. Empty input produces empty output.

Run with ``spark-submit corpus_pipeline.py <data folder> <output folder>``; rerun to resume.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from newsvet.llm.corpus import (
    read_table,
    toxicity_examples,
    trusted_ids,
    with_corpus_settings,
)
from newsvet.llm.decontamination import find_leaks
from newsvet.llm.encoding import tokenizer_file
from newsvet.llm.frames import (
    drop_null_ids,
    deduplicate_by_id,
    store,
    materialize_result,
    exclude_documents,
)
from newsvet.llm.jaccard_join import jaccard_join
from newsvet.llm.packing import pack_documents, explode_pieces
from newsvet.llm.quality import classify_quality
from newsvet.llm.queries import BYTE_TOKENIZER, PACKING_END_ID, TOXICITY_THRESHOLD
from newsvet.llm.toxicity import fit_toxicity, toxicity
from newsvet.locations import Location
from newsvet.scratch import scratch_scope
from newsvet.session import build_session

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no words, or with far higher perplexity than trusted documents in the same language."""
    return exclude_documents(
        docs, classify_quality(docs, trusted_ids(spark, sf_dir)).where("NOT keep")
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on all labelled documents."""
    return drop_null_ids(docs).where(
        toxicity(fit_toxicity(toxicity_examples(spark, sf_dir))) < TOXICITY_THRESHOLD
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% Jaccard similarity on five-word shingles, keeping the smallest id in each cluster."""
    with_corpus_settings(spark)
    clusters = jaccard_join(docs, shingle_words=5, percent=80)
    return deduplicate_by_id(
        exclude_documents(docs, clusters.where("doc_id != component_id"))
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an exact or near match of a benchmark item."""
    return exclude_documents(
        docs, find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack the documents, returning one row per piece with its ids and position in a sequence."""
    with_corpus_settings(spark)
    return explode_pieces(
        pack_documents(docs, tokenizer_file(BYTE_TOKENIZER), PACKING_END_ID)
    )


STAGES = [
    ("quality", drop_low_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def _run_stages(
    stages: Sequence[tuple[str, Stage]], spark: SparkSession, sf_dir: str
) -> DataFrame:
    """Run ``stages`` and return the final output. Each stage's input is freed when its scratch scope exits."""
    if not stages:
        return read_table(spark, sf_dir, "documents")
    *upstream, (_, last_stage) = stages
    return materialize_result(
        spark, lambda: last_stage(spark, _run_stages(upstream, spark, sf_dir), sf_dir)
    )


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet.

    At most two stage outputs are held in scratch space at a time.
    """
    return _run_stages(STAGES, spark, sf_dir)


def run_and_save_stages(
    spark: SparkSession, sf_dir: str, output: str
) -> dict[str, DataFrame]:
    """Like ``run``, but save each stage's output to ``<output>/<number>-<name>`` and return the outputs by name.

    Each directory is committed with a single rename once its stage completes. Committed stages are
    skipped, so rerunning after a failure resumes from the first incomplete stage.
    """
    output_dir = Location(spark, output)
    docs = read_table(spark, sf_dir, "documents")
    stage_outputs = {}
    for number, (name, stage) in enumerate(STAGES, 1):
        stage_dir = f"{number}-{name}"
        if not (output_dir / stage_dir).exists():
            with scratch_scope(spark), output_dir.committed_child(
                stage_dir
            ) as temp_dir:
                store(stage(spark, docs, sf_dir), temp_dir.path)
        docs = stage_outputs[name] = spark.read.parquet((output_dir / stage_dir).path)
    return stage_outputs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, tokenise and pack a corpus."
    )
    parser.add_argument(
        "data",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "output",
        help="folder for the rows of each stage; a stage that it already holds is skipped",
    )
    args = parser.parse_args()
    for name, df in run_and_save_stages(
        build_session("corpus pipeline"), args.data, args.output
    ).items():
        print(f"{name}: {df.count()} rows")


if __name__ == "__main__":
    main()
