"""Article extraction from web pages using per-host wrapper induction."""

from collections.abc import Iterable, Iterator
from functools import lru_cache, reduce
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapflow.llm.main_text import extract_main_text
from snapflow.llm.markup import parse_page
from snapflow.llm.memory import apply_low_memory_settings
from snapflow.llm.text import to_valid_utf8, url_host
from snapflow.llm.wrappers import Node, dumps, generalise, loads
from snapflow.operators.rows import force_shuffle_join
from snapflow.session import materialize

MAX_BROADCAST_BYTES = 32 << 20

_WRAPPER_SCHEMA = "host STRING, wrapper STRING"
_SALTS = 64

Batches = Iterator[pa.RecordBatch]


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Return a table with a `wrapper` for each `host`, generalised from all of that host's pages.

    Each task aligns the pages that it reads, and only the wrappers are shuffled. They are merged in
    two stages, the first salted, so that a skewed host does not cause a straggler task. Nothing is
    pruned, so a wrapper grows with the number of distinct page elements on its host.
    """
    apply_low_memory_settings(pages.sparkSession)
    pages_with_host = pages.select(
        _host().alias("host"), to_valid_utf8("html").alias("html")
    )
    wrappers = pages_with_host.where("host != ''").mapInArrow(
        _infer_partial_wrappers, _WRAPPER_SCHEMA
    )
    for keys in (["host", F.pmod(F.xxhash64("wrapper"), _SALTS)], ["host"]):
        sorted_wrappers = wrappers.repartition(*keys).sortWithinPartitions(
            "host", "wrapper"
        )
        wrappers = sorted_wrappers.mapInArrow(_merge_partial_wrappers, _WRAPPER_SCHEMA)
    return materialize(wrappers, "wrappers")


def extract_articles(pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Return `page_id`, `url` and the main `text` for each row of `pages`, regardless of its id.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and comments are
    removed. HTML entities are decoded, whitespace in a block is collapsed, and blocks are joined
    by an empty line. Null or empty `html`, or a page without an article, gives an empty string.
    A page whose host is missing or has no wrapper is extracted using only its own markup.

    Wrappers are broadcast up to `MAX_BROADCAST_BYTES`; beyond that, they are co-partitioned with
    the pages. A wrapper can be far larger than a page, so neither strategy copies it into each row.
    """
    apply_low_memory_settings(pages.sparkSession)
    (total_bytes,) = wrappers.agg(
        F.sum(F.octet_length("host") + F.octet_length("wrapper"))
    ).first()
    can_broadcast = (total_bytes or 0) <= MAX_BROADCAST_BYTES
    wrappers_by_host = (
        dict(wrappers.select("host", "wrapper").collect()) if can_broadcast else {}
    )
    broadcast_wrappers = pages.sparkSession.sparkContext.broadcast(wrappers_by_host)

    def extract_partition(batches: Batches) -> Batches:
        load_wrapper = lru_cache(maxsize=256 if can_broadcast else 1)(
            lambda wrapper: wrapper and loads(wrapper)
        )
        current_host = current_wrapper = None
        for batch in batches:
            texts = []
            for host, wrapper, html in _values([batch], "host", "wrapper", "html"):
                if host != current_host:
                    current_host = host
                    current_wrapper = load_wrapper(
                        wrapper or broadcast_wrappers.value.get(host)
                    )
                if wrapper is None:
                    texts.append(extract_main_text(parse_page(html), current_wrapper))
            page_keys = batch.select(["page_id", "url"]).filter(
                batch["wrapper"].is_null()
            )
            yield page_keys.append_column("text", pa.array(texts, "string"))

    utf8_pages = pages.select("page_id", "url", to_valid_utf8("html").alias("html"))
    pages_with_host = utf8_pages.withColumns(
        {"host": _host(), "wrapper": F.lit(None).cast("string")}
    )
    extraction_input = (
        pages_with_host
        if can_broadcast
        else _colocate_with_wrappers(pages_with_host, wrappers)
    )
    return extraction_input.mapInArrow(
        extract_partition, utf8_pages.withColumnRenamed("html", "text").schema
    )


def _colocate_with_wrappers(pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Partition pages by salted host, sorting each host's wrapper row before its pages."""
    salted_pages = pages.withColumn(
        "salt", F.pmod(F.xxhash64("page_id", "url"), _SALTS)
    )
    partition_keys = salted_pages.select("host", "salt").distinct()
    salted_wrappers = partition_keys.join(
        force_shuffle_join(wrappers.select("host", "wrapper")), "host"
    )
    colocated = salted_pages.unionByName(
        salted_wrappers, allowMissingColumns=True
    ).repartition("host", "salt")
    return colocated.sortWithinPartitions("host", F.isnull("wrapper"))


def _host() -> Column:
    return url_host(to_valid_utf8("url"))


def _infer_partial_wrappers(batches: Batches) -> Batches:
    for batch in batches:
        pages = _values([batch.sort_by("host")], "host", "html")
        yield from _merge_trees_by_host(
            (host, parse_page(html).tree) for host, html in pages
        )


def _merge_partial_wrappers(batches: Batches) -> Batches:
    return _merge_trees_by_host(
        (host, loads(text)) for host, text in _values(batches, "host", "wrapper")
    )


def _merge_trees_by_host(sorted_trees: Iterable[tuple[str, Node]]) -> Batches:
    def merge_and_serialize(trees: Iterator[Node]) -> str:
        return dumps(reduce(generalise, trees))

    host_groups = groupby(sorted_trees, itemgetter(0))
    wrappers = (
        {"host": host, "wrapper": merge_and_serialize(map(itemgetter(1), rows))}
        for host, rows in host_groups
    )
    return (pa.RecordBatch.from_pylist(list(rows)) for rows in batched(wrappers, 256))


def _values(batches: Iterable[pa.RecordBatch], *columns: str) -> Iterator[list]:
    """Yield the given columns as Python values, one row at a time."""
    for batch in batches:
        for row in zip(*batch.select(columns).columns):
            yield [value.as_py() for value in row]
