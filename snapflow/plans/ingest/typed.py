"""Parse JSON documents from mixed feeds into one typed, nested table per feed kind."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapflow.functions.documents import (
    as_document,
    diagnostic_sample,
    list_length,
    array_sum,
)
from snapflow.operators.rows import (
    prefilter_by_batch_time,
    deduplicate_by_key,
    evaluate_once,
    anti_join_stored,
)
from snapflow.plans.ingest.bronze import BRONZE, PUBLICATION_KEY, update_day
from snapflow.schemas import (
    FEED_KINDS,
    SERVICE_ALERTS,
    TRIP_UPDATES,
    VEHICLE_POSITIONS,
    document_schema,
)
from snapflow.session import cached
from snapflow.sources.recordings import read_table
from snapflow.sources.registry import filter_feeds_by_kind
from snapflow.sources.store import Store, append

REJECTED_DOCUMENTS = "rejected_documents"

_TABLES = (*FEED_KINDS, REJECTED_DOCUMENTS)

# Each entity's contribution to a document's `detail_count`, by feed kind.
_DETAIL_COUNT_EXPRS = {
    VEHICLE_POSITIONS: lambda e: e.vehicle.position.latitude.isNotNull().cast("int"),
    TRIP_UPDATES: lambda e: F.array_size(
        F.array_compact(e.tripUpdate.stopTimeUpdate.stopSequence)
    ),
    SERVICE_ALERTS: lambda e: F.array_size(e.alert.informedEntity),
}


def parse_documents(df: DataFrame, json_col: str, kind: str) -> DataFrame:
    """Replace `json_col` (a JSON string or VARIANT) with parsed `header` and `entity` columns.

    Rows that cannot be parsed are dropped.
    """
    parsed = evaluate_once(
        df, document=as_document(df, json_col, document_schema(kind))
    )
    return (
        parsed.where("document IS NOT NULL")
        .select("*", "document.*")
        .drop(json_col, "document")
    )


def append_by_kind(
    documents: DataFrame,
    json_col: str,
    store: Store,
    kinds: Sequence[str] = FEED_KINDS,
    partition_by: Sequence[str] = (),
) -> None:
    """Parse each document once and append it to its feed kind's table or the quarantine table.

    `documents` must contain `json_col` and a `feed_kind` column, which is null for unknown feeds.
    """
    feed_kind = F.col("feed_kind")
    typed_cols = {
        kind: F.when(
            feed_kind == kind, as_document(documents, json_col, document_schema(kind))
        )
        for kind in kinds
    }
    is_unparsed = reduce(and_, map(F.isnull, kinds))
    reason = F.when(feed_kind.isNull(), "unknown_feed").when(is_unparsed, "bad_json")
    sample = F.when(is_unparsed, diagnostic_sample(F.col(json_col).cast("string")))
    meta_cols = documents.drop(json_col, "feed_kind").columns
    parsed = evaluate_once(documents, **typed_cols).withColumns(
        {"reason": reason, "sample": sample}
    )
    with cached(parsed.drop(json_col)) as df:
        tables = {
            kind: df.dropna(subset=kind).select(*meta_cols, f"{kind}.*")
            for kind in kinds
        }
        rejected = df.dropna(subset="reason").select(*meta_cols, "reason", "sample")
        store.commit(
            *(
                append(table, table_df.hint("rebalance", *partition_by), partition_by)
                for table, table_df in (tables | {REJECTED_DOCUMENTS: rejected}).items()
            )
        )


def load_typed_tables(envelopes: DataFrame, feeds: DataFrame, store: Store) -> None:
    """Route envelopes using the feed registry and append those not already loaded or quarantined.

    The header timestamp becomes `version`, so the tables can be used as snapshot tables. They are
    partitioned by day, and the duplicate check only scans the times covered by the incoming batch.
    """
    batch = deduplicate_by_key(
        envelopes.select(*PUBLICATION_KEY, "payload"), PUBLICATION_KEY
    )
    if REJECTED_DOCUMENTS in store:
        key_dfs = (
            store.read(table).select(*PUBLICATION_KEY, "update_day")
            for table in _TABLES
        )
        stored_keys = prefilter_by_batch_time(
            reduce(DataFrame.union, key_dfs), envelopes
        )
        batch = anti_join_stored(batch, stored_keys, PUBLICATION_KEY)
    versioned = batch.select(
        "*", F.unix_seconds("update_ts").alias("version"), update_day()
    )
    routed = versioned.join(filter_feeds_by_kind(feeds, *FEED_KINDS), "data_id", "left")
    append_by_kind(routed, "payload", store, partition_by=["update_day"])


def type_new_envelopes(
    spark: SparkSession, store: str, target: str, feeds: DataFrame
) -> None:
    """Incrementally load the bronze table in `store` into the typed tables at `target`."""
    bronze_store = Store(spark, store)
    typed_store = Store(spark, target)
    checkpoint_key = f"last commit read from {bronze_store.root}"
    envelopes = bronze_store.read(
        BRONZE, after=typed_store.notes.get(checkpoint_key, 0)
    )
    typed_store.notes[checkpoint_key] = bronze_store.commits
    load_typed_tables(envelopes, feeds, typed_store)


def describe_documents(store: Store) -> DataFrame:
    """Union the typed tables, replacing `entity` with `feed_kind` and entity and detail counts.

    `detail_count` depends on the feed kind: it counts vehicles with a position, stops with a
    sequence number, or alert targets.
    """

    def summarize_table(kind: str) -> DataFrame:
        summary_cols = {
            "feed_kind": F.lit(kind),
            "entity_count": list_length("entity"),
            "detail_count": array_sum(F.col("entity"), _DETAIL_COUNT_EXPRS[kind]),
        }
        return store.read(kind).withColumns(summary_cols).drop("entity")

    return reduce(
        DataFrame.unionByName,
        (summarize_table(kind) for kind in FEED_KINDS if kind in store),
    )


def bronze_to_typed_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the recorded envelopes into three typed tables and report how each was routed."""
    store = Store.scratch(spark, "typed")
    envelopes = read_table(spark, data_dir, "bronze_envelopes")
    load_typed_tables(envelopes, read_table(spark, data_dir, "feeds"), store)
    key_cols = ("data_id", "blob_id", "update_ts")
    typed = describe_documents(store).select(
        *key_cols,
        F.col("feed_kind").alias("target"),
        F.col("header.gtfsRealtimeVersion").alias("gtfs_version"),
        "header.incrementality",
        "entity_count",
        "detail_count",
    )
    rejected = store.read(REJECTED_DOCUMENTS).select(
        *key_cols, F.col("reason").alias("target")
    )
    return typed.unionByName(rejected, allowMissingColumns=True)
