"""Corpus operators with their production settings. Each query takes a SparkSession and a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsvet.llm.corpus import read_table, toxicity_examples, trusted_ids
from newsvet.llm.decontamination import find_leaks
from newsvet.llm.encoding import tokenizer_file
from newsvet.llm.jaccard_join import jaccard_join
from newsvet.llm.language_id import fit_language_crf, identify_languages
from newsvet.llm.neighbours import fit_hash_family, nearest_neighbours
from newsvet.llm.packing import pack_documents, explode_pieces
from newsvet.llm.quality import classify_quality
from newsvet.llm.token_counts import count_tokens
from newsvet.llm.token_files import read_token_files, write_token_files
from newsvet.llm.toxicity import fit_toxicity, score_toxicity
from newsvet.scratch import scratch_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
FILE_END_ID = 2
PACKING_END_ID = 1
CONTEXT_TOKENS = 2048
TOXICITY_THRESHOLD = 0.3


def _in_fold(fold: int, n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds == fold


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the bytes and tokens in each document and flag those that exceed the context length."""
    counts = count_tokens(
        read_table(spark, sf_dir, "documents"), tokenizer_file(WORD_TOKENIZER)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's perplexity under a model trained on trusted documents, and whether to keep it."""
    return classify_quality(
        read_table(spark, sf_dir, "documents"), trusted_ids(spark, sf_dir)
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out one of four folds from training."""
    held_out = _in_fold(2, 4)
    model = fit_toxicity(toxicity_examples(spark, sf_dir).where(~held_out))
    scores = score_toxicity(read_table(spark, sf_dir, "documents"), model)
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard similarity threshold of 90% over three-word shingles."""
    return jaccard_join(
        read_table(spark, sf_dir, "documents"), shingle_words=3, percent=90
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language and count its language switches, holding out one of five folds from training."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = _in_fold(0, 5)
    return identify_languages(docs, fit_language_crf(docs.where(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("lang").alias("lang_pred"),
        "score",
        F.greatest(F.size("spans") - 1, F.lit(0)).alias("n_switches"),
    )


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each vector whose id is divisible by 100."""
    vectors = read_table(spark, sf_dir, "embeddings")
    neighbours = nearest_neighbours(
        vectors, vectors.where(F.col("vec_id") % 100 == 0), fit_hash_family(vectors)
    )
    return neighbours.withColumnRenamed("distance", "score")


def token_file_contents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents to token files, read them back and return each document's offset and checksum."""
    output_dir = scratch_path(spark, "tokens")
    write_token_files(
        read_table(spark, sf_dir, "documents"),
        output_dir,
        tokenizer_file(WORD_TOKENIZER),
        FILE_END_ID,
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the benchmark items contained in each document, with each match's position and how much it was edited."""
    return find_leaks(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )


def packing_plan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into training sequences and return each piece's position and checksum."""
    sequences = pack_documents(
        read_table(spark, sf_dir, "documents"),
        tokenizer_file(BYTE_TOKENIZER),
        PACKING_END_ID,
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return explode_pieces(sequences).select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )
