"""Detect schema drift by comparing observed payload fields with the declared schemas."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapflow.functions.documents import as_payload
from snapflow.operators.rows import deduplicate_by_key, evaluate_once
from snapflow.plans.ingest.bronze import PUBLICATION_KEY
from snapflow.schemas import FEED_KINDS, document_layout, json_leaves
from snapflow.session import materialize
from snapflow.sources.recordings import read_table

# Keys that an earlier collector added to each payload. They aren't part of the feed.
_COLLECTOR_KEYS = ("blob_id", "data_id")
_OBJECT = "map<string,variant>"
_LIST = "array<variant>"
# One pass flattens enough levels for all declared fields. Deeper documents need additional passes.
_OPENED_PER_PASS = (_LIST, _OBJECT) * 5


def build_field_inventory(envelopes: DataFrame) -> DataFrame:
    """Return counts, first/last seen times and a `declared` flag per feed, JSON path and type."""
    deduplicated = deduplicate_by_key(
        envelopes.select(*PUBLICATION_KEY, "payload"), PUBLICATION_KEY
    )
    root_fields = F.explode(F.try_variant_get("document", "$", _OBJECT)).alias(
        "json_path", "value"
    )
    root_values = (
        evaluate_once(deduplicated, document=as_payload(deduplicated, "payload"))
        .select(*PUBLICATION_KEY, root_fields, F.lit(1).alias("leaves"))
        .where(~F.col("json_path").isin(*_COLLECTOR_KEYS))
    )
    pass_results = [_count_values(root_values)]
    while not (nested := pass_results[-1].where("container IS NOT NULL")).isEmpty():
        pass_results.append(
            _count_values(nested.withColumn("value", F.parse_json("container")))
        )

    declared_fields = [
        " ".join(leaf) for leaf in json_leaves(document_layout(*FEED_KINDS))
    ]
    return (
        reduce(DataFrame.union, pass_results)
        .where("container IS NULL")
        .groupBy("data_id", "json_path", "json_type")
        .agg(
            F.concat_ws(" ", "json_path", "json_type")
            .isin(declared_fields)
            .alias("declared"),
            F.sum("leaves").alias("occurrences"),
            F.count_distinct("blob_id", "update_ts").alias("envelopes"),
            F.min("update_ts").alias("first_seen"),
            F.max("update_ts").alias("last_seen"),
        )
    )


def _count_values(values: DataFrame) -> DataFrame:
    """Run one flattening pass and count scalars and remaining containers per envelope and path."""
    value_type = F.col("kind")
    json_type = F.when(
        value_type.isin("STRING", "BOOLEAN"), F.lower(value_type)
    ).otherwise("number")
    container_json = F.when(value_type.endswith(">"), F.to_json("value"))
    value_counts = (
        evaluate_once(
            reduce(_open, _OPENED_PER_PASS, values), kind=F.schema_of_variant("value")
        )
        .where(value_type != "VOID")
        .withColumns({"json_type": json_type, "container": container_json})
        .groupBy(*PUBLICATION_KEY, "json_path", "json_type", "container")
        .agg(F.sum("leaves").alias("leaves"))
    )
    return materialize(value_counts, "json-values")


def _open(values: DataFrame, container: str) -> DataFrame:
    """Explode values of type `container` by one level, leaving other values unchanged."""
    members = F.col("members")
    if container == _OBJECT:
        exploded = F.explode_outer(members)
        path_suffix = F.concat(F.lit("."), "name")
    else:
        exploded = F.posexplode_outer(members)
        path_suffix = F.lit("[]")
    return (
        values.withColumn("members", F.try_variant_get("value", "$", container))
        .select("*", exploded.alias("name", "member"))
        .select(
            *PUBLICATION_KEY,
            F.nvl2(members, F.concat("json_path", path_suffix), "json_path").alias(
                "json_path"
            ),
            F.nvl2(members, "member", "value").alias("value"),
            "leaves",
        )
    )


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields in recorded payloads, showing which the declared schemas would drop."""
    return build_field_inventory(read_table(spark, data_dir, "bronze_envelopes"))
