"""Queries on search exports and bulk files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsvet.jobs import transfer
from newsvet.operators import bulk, exports
from newsvet.operators.ordering import latest_by_key
from newsvet.operators.store_audits import reconcile, diff_store_snapshots
from newsvet.scratch import scratch_path
from newsvet.sources.batch_table import Batch
from newsvet.sources.stores import RatingsStore
from newsvet.sources.tables import RATINGS_INDEX, TOPICS_INDEX, Tables
from newsvet.streaming.intake import bulk_quarantine_table, start_bulk_merge_job
from newsvet.streaming.runner import StreamOptions, await_all


def _read_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return exports.parse_exports(Tables(spark, data_dir).read_files("export_files"))


def _read_bulk_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return bulk.parse_pairs(
        bulk.pair_lines(Tables(spark, data_dir).read_files("bulk_files"))
    )


def export_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit exports before conversion for invalid, empty or incomplete files and missing or duplicate keys."""
    audited = exports.audit_exports(_read_exports(spark, data_dir))
    return audited.select(
        "file_id",
        "kind",
        "status",
        "n_hits",
        "n_unkeyed",
        "n_repeats",
        "incomplete",
        "started_at",
    )


def export_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all export hits, flagging the latest version of each document."""
    return exports.flag_latest_versions(
        exports.explode_hits(_read_exports(spark, data_dir))
    )


def export_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile export fields by value shape to show where taking the first value loses data."""
    return exports.profile_fields(exports.explode_hits(_read_exports(spark, data_dir)))


def bulk_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine bulk records that cannot be loaded, and return their locations and rejection reasons."""
    quarantine = bulk_quarantine_table(spark, scratch_path(spark, "quarantine"))
    quarantine.append(
        bulk.rejected_pairs(_read_bulk_pairs(spark, data_dir)), Batch.single()
    )
    return quarantine.read().select("file_id", "pair_no", "line_no", "reason")


def reconcile_exports_with_bulk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile ratings documents between exports and bulk files, reporting missing, matching and differing ones."""
    is_rating = F.col("index_name") == RATINGS_INDEX
    converted = exports.CONVERTERS["ratings"].convert(
        _read_exports(spark, data_dir).where(F.col("kind") == "ratings")
    )
    hits = converted.where(is_rating & F.isnull("reason")).select(
        "doc_id", "file_id", "hit_no", "document.*"
    )
    bulk_documents = bulk.load_documents(
        _read_bulk_pairs(spark, data_dir).where(is_rating)
    )
    return reconcile(
        latest_by_key(hits, ["doc_id"], ["file_id", "hit_no"]), bulk_documents
    )


def restore_stores_from_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the stores from exports via bulk files, and return their documents."""
    files = Tables(spark, data_dir).read_files("export_files")
    restored = transfer.restore_stores(files, scratch_path(spark, "restore"))
    return restored.select(
        "index_name",
        "doc_id",
        "version",
        "file_id",
        *bulk.TEXT_FIELDS,
        "topic_distribution",
    )


def dump_stores_to_bulk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up both stores as bulk files, and return the contents of the backup."""
    tables = Tables(spark, data_dir)
    stores = {name: tables.read_spread(name) for name in (RATINGS_INDEX, TOPICS_INDEX)}
    return transfer.read_dump(
        spark,
        transfer.dump_stores(spark, stores, scratch_path(spark, "dump")).path("bulk"),
    )


def bulk_merge_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed bulk files into a copy of the ratings store, and return each document with its change type."""
    tables = Tables(spark, data_dir)
    run_dir = scratch_path(spark, "merge")
    articles = tables.read(RATINGS_INDEX)
    store = RatingsStore(spark, f"{run_dir}/ratings").seed(articles)
    options = StreamOptions(f"{run_dir}/progress")
    await_all(
        start_bulk_merge_job(
            tables.channel("bulk_files"), store, f"{run_dir}/rejects", options
        )
    )
    changes = diff_store_snapshots(articles, store.read())
    return changes.select(
        "doc_id", "title", "content", "fake_news_rating", "version", "change"
    )
