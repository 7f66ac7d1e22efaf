"""Catalog views that make a store's tables queryable with plain SQL.

Spark caches a catalog table's file listing until the reading session refreshes it. A view over a
path is resolved on every query, so each table is exposed as a view over its last commit's folders.
"""

from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql.types import StringType, StructType


def sql_text(text: str) -> str:
    """Escape and quote `text` as a Spark SQL string literal."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def create_view(
    spark: SparkSession,
    name: str,
    query: str,
    comment: str,
    column_comments: Mapping[str, str],
    temporary: bool = False,
) -> None:
    """Create or replace a view with the given view comment and column comments."""
    columns_ddl = ", ".join(
        (
            f"`{col}` COMMENT {sql_text(column_comments[col])}"
            if col in column_comments
            else f"`{col}`"
        )
        for col in spark.sql(query).columns
    )
    kind = "TEMPORARY VIEW" if temporary else "VIEW"
    spark.sql(
        f"CREATE OR REPLACE {kind} {name} ({columns_ddl}) COMMENT {sql_text(comment)} AS {query}"
    )


def alter_view_query(spark: SparkSession, name: str, query: str) -> None:
    """Atomically replace a view's query, creating the view if it does not exist."""
    command = "ALTER" if spark.catalog.tableExists(name) else "CREATE"
    spark.sql(f"{command} VIEW {name} AS {query}")


def build_folder_scan_sql(
    spark: SparkSession,
    base_path: str,
    folders: Sequence[str],
    schema: StructType,
    partition_by: Sequence[str],
    merge_schemas: bool,
) -> str:
    """Build a query that scans `folders` under `base_path`, filling missing columns with null."""
    root, _, table = base_path.rpartition("/")
    # A slash in each glob alternative makes Hadoop look up the folders without listing the parent.
    alternatives = ",".join(f"{table}/{folder}" for folder in folders)
    options = f"basePath = {sql_text(base_path)}, mergeSchema = {merge_schemas}"
    from_clause = (
        f"FROM parquet.`{root.replace('`', '``')}/{{{alternatives}}}` WITH ({options})"
    )
    try:
        existing_columns = (
            spark.sql(f"SELECT * {from_clause}").columns if folders else []
        )
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        existing_columns = []

    def build_column_expr(name: str) -> str:
        if name not in existing_columns:
            return f"CAST(NULL AS {schema[name].dataType.simpleString()})"
        if name not in partition_by:
            return f"`{name}`"
        if schema[name].dataType != StringType():
            return f"CAST(`{name}` AS {schema[name].dataType.simpleString()})"
        # Parse the value from the path, since partition type inference would read the id 007 as 7.
        encoded = f"regexp_extract(_metadata.file_path, '.*/{name}=([^/]*)', 1)"
        decoded = f"url_decode(url_decode(replace({encoded}, '+', '%252B')))"
        return f"replace({decoded}, '__HIVE_DEFAULT_PARTITION__')"

    select_list = ", ".join(
        f"{build_column_expr(name)} AS `{name}`" for name in schema.names
    )
    return f"SELECT {select_list} {from_clause if existing_columns else 'WHERE false'}"
