"""Batch commands. Rerunning a command overwrites its previous ``output``."""

from __future__ import annotations

from pyspark.sql import SparkSession

from newsvet.cli.inputs import (
    open_articles,
    open_checker,
    open_followers,
    open_index,
    open_service,
    open_table,
)
from newsvet.cli.queries import QUERIES
from newsvet.jobs import headlines, transfer, upkeep
from newsvet.operators.requests import decode_requests, distinct_titles
from newsvet.operators.search import TitleSearch
from newsvet.operators.text import TextPreparation
from newsvet.sources.batch_table import BatchTable
from newsvet.sources.channels import open_channel
from newsvet.sources.outputs import VersionedOutput
from newsvet.sources.stores import IndexedDocuments, RatingsStore, open_topics_store
from newsvet.sources.tables import RATINGS_INDEX, TOPICS_INDEX
from newsvet.sources.word_lists import default_stop_words, read_lemma_list
from newsvet.streaming.store_index import StoreIndex


def submit(
    spark: SparkSession,
    submissions: str,
    articles: str,
    factchecks: str,
    requests: str,
    output: str,
    index: str | None = None,
) -> None:
    """Enrich submitted headlines with body text and publish them as check requests."""
    submissions_df = open_table(spark, submissions, "submissions")
    articles_df = open_articles(spark, articles)
    checker = open_checker(spark, factchecks)
    channel = open_channel(spark, requests)
    headlines.submit(
        submissions_df, articles_df, checker, channel, output, open_index(spark, index)
    )


def report(
    spark: SparkSession,
    submissions: str,
    articles: str,
    factchecks: str,
    output: str,
    index: str | None = None,
) -> None:
    """Write the best-matching stored article and the fact-check claims for each submitted headline."""
    submissions_df = open_table(spark, submissions, "submissions")
    articles_df = open_articles(spark, articles)
    headlines.report(
        submissions_df,
        articles_df,
        open_checker(spark, factchecks),
        output,
        open_index(spark, index),
    )


def serve(
    spark: SparkSession,
    submissions: str,
    store: str,
    kept_index: str,
    factchecks: str,
    requests: str,
    output: str,
) -> None:
    """Publish submitted headlines and write their reports, using a single search of an incremental index."""
    submissions_df = open_table(spark, submissions, "submissions")
    store_index = StoreIndex(spark, kept_index)
    checker = open_checker(spark, factchecks)
    channel = open_channel(spark, requests)
    headlines.serve(
        submissions_df,
        RatingsStore(spark, store),
        store_index,
        checker,
        channel,
        output,
    )


def check(
    spark: SparkSession, submissions: str, articles: str, factchecks: str, output: str
) -> None:
    """Publish, rate and store submitted headlines in a copy of the store, then look each one up."""
    submissions_df = open_table(spark, submissions, "submissions")
    articles_df = open_articles(spark, articles)
    headlines.check_end_to_end(
        submissions_df, articles_df, open_checker(spark, factchecks), output
    )


def republish(spark: SparkSession, articles: str, requests: str) -> None:
    """Republish the stored articles as check requests."""
    headlines.republish(open_articles(spark, articles), open_channel(spark, requests))


def index_titles(spark: SparkSession, articles: str, output: str) -> None:
    """Build the full-text index over the stored headlines."""
    upkeep.index_titles(open_articles(spark, articles), output)


def search(
    spark: SparkSession, submissions: str, index: str, output: str, k: int = 10
) -> None:
    """Retrieve the top-k documents from a saved index for each submitted headline."""
    searcher = TitleSearch(open_index(spark, index), k)
    hits = searcher.hits(distinct_titles(open_table(spark, submissions, "submissions")))
    with VersionedOutput(spark, output).replace() as version:
        hits.write.parquet(f"{version.path}/hits")


def seed_store(spark: SparkSession, articles: str, store: str) -> None:
    """Seed a ratings store from a table of existing articles."""
    RatingsStore(spark, store).seed(open_table(spark, articles, RATINGS_INDEX))


def compact_store(spark: SparkSession, store: str) -> None:
    """Compact the ratings store's batches into one table to keep reads fast."""
    RatingsStore(spark, store).compact()


def compact_table(spark: SparkSession, table: str) -> None:
    """Compact any other batch table, such as the topics store or the archive, into a single batch."""
    BatchTable.open(spark, table).compact()


def follow_store(
    spark: SparkSession,
    store: str,
    panel: str | None = None,
    kept_index: str | None = None,
) -> None:
    """Sync a rating-share panel and an incremental search index with the ratings store."""
    for catch_up in open_followers(spark, store, panel, kept_index):
        catch_up()


def fetch_replies(
    spark: SparkSession, requests: str, endpoint: str, replies: str
) -> None:
    """Query the fact-check service for each headline in a directory of requests and record the responses."""
    requests_df = decode_requests(open_table(spark, requests, "request_messages"))
    upkeep.record_replies(
        requests_df, open_service(endpoint), upkeep.reply_log(spark, replies)
    )


def refresh_ratings(spark: SparkSession, store: str, replies: str) -> None:
    """Merge newer fact-check ratings into the ratings store."""
    upkeep.refresh_ratings(
        RatingsStore(spark, store), open_table(spark, replies, "factcheck_responses")
    )


def prepare_words(
    spark: SparkSession, lemmas: str, words: str, language: str = "english"
) -> None:
    """Create a word-list directory from a lemma list and Spark's default stop words."""
    TextPreparation(
        default_stop_words(spark, language), read_lemma_list(spark, lemmas)
    ).save(words)


def backfill_topics(spark: SparkSession, topics: str, output: str) -> None:
    """Fit one topic model on the topics store, save it, and rescore every article with it."""
    upkeep.backfill_topics(open_table(spark, topics, TOPICS_INDEX), output)


def train_classifier(
    spark: SparkSession, labeled: str, words: str, output: str
) -> None:
    """Train, evaluate and save the false-story classifier."""
    text_prep = TextPreparation.load(spark, words)
    upkeep.train_classifier(
        open_table(spark, labeled, "labeled_articles"), text_prep, output
    )


def refresh_dashboard(
    spark: SparkSession, articles: str, topics: str, output: str
) -> None:
    """Compute the six dashboard panels."""
    upkeep.refresh_dashboard(
        open_articles(spark, articles), open_table(spark, topics, TOPICS_INDEX), output
    )


def convert_exports(spark: SparkSession, folder: str, kind: str, output: str) -> None:
    """Convert a directory of search exports into bulk files."""
    transfer.convert_exports(spark, folder, kind, output)


def _initialize_stores(
    spark: SparkSession, output: str, store: str | None, topics: str | None
) -> None:
    docs = IndexedDocuments(spark, VersionedOutput(spark, output).path("stores"))
    transfer.initialize_stores(
        docs,
        store and RatingsStore(spark, store),
        topics and open_topics_store(spark, topics),
    )


def load_bulk(
    spark: SparkSession,
    folder: str,
    output: str,
    store: str | None = None,
    topics: str | None = None,
) -> None:
    """Load a directory of bulk files into one table per index, and initialize the given stores from them."""
    transfer.load_bulk(spark, folder, output)
    _initialize_stores(spark, output, store, topics)


def restore_stores(
    spark: SparkSession,
    exports: str,
    output: str,
    store: str | None = None,
    topics: str | None = None,
) -> None:
    """Convert all export types, load the resulting bulk files, and initialize the given stores from them."""
    transfer.restore_stores(open_table(spark, exports, "export_files"), output)
    _initialize_stores(spark, output, store, topics)


def dump_stores(spark: SparkSession, articles: str, topics: str, output: str) -> None:
    """Back up both stores as bulk files."""
    stores = {
        RATINGS_INDEX: open_articles(spark, articles),
        TOPICS_INDEX: open_table(spark, topics, TOPICS_INDEX),
    }
    transfer.dump_stores(spark, stores, output)


def query(spark: SparkSession, name: str, data: str, output: str | None = None) -> None:
    """Run a predefined query and write the result, or print the first rows if no output is given."""
    result_df = QUERIES[name](spark, data)
    if output is None:
        result_df.show(truncate=60)
        return
    with VersionedOutput(spark, output).replace() as version:
        result_df.write.parquet(f"{version.path}/rows")


COMMANDS = (
    submit,
    report,
    serve,
    check,
    republish,
    index_titles,
    search,
    seed_store,
    compact_store,
    compact_table,
    follow_store,
    fetch_replies,
    refresh_ratings,
    prepare_words,
    backfill_topics,
    train_classifier,
    refresh_dashboard,
    convert_exports,
    load_bulk,
    restore_stores,
    dump_stores,
    query,
)
