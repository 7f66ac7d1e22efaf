import pytest

from snapflow.sources.store import append, upsert
from snapflow.sources.views import sql_text
from tests.builders import values
from tests.failures import crash_at_commit


@pytest.mark.parametrize(
    "text", ["", "it's", "a\\'b\\", "${spark.app.name}", "é\n🚌%_"]
)
def test_sql_string_literals_round_trip(spark, text):
    assert values(spark.sql(f"SELECT {sql_text(text)}")) == [(text,)]


def test_catalog_view_reflects_latest_commit(spark, store):
    schema = "key INT, value STRING, is_open BOOLEAN"

    def make_append(*rows):
        return append("t", spark.createDataFrame(rows, schema))

    def make_upsert(*rows):
        return upsert(
            "t", spark.createDataFrame(rows, f"{schema}, is_deleted BOOLEAN"), ["key"]
        )

    other_session = spark.newSession()
    store.commit(make_append())
    store.name_table("t", "named_rows", "Some rows.", {"key": "It's the key."})
    writes = [
        make_append((1, "a", False), (None, "b", False), (3, "c", True)),
        make_upsert((1, "x", False, True), (None, "d", True, False)),
        make_append((4, "e", True)),
    ]
    for write in writes:
        assert values(other_session.table("named_rows")) == values(store.read("t"))
        store.commit(write)
    with crash_at_commit(store.commits + 1):
        store.commit(make_append((5, "never", False)))
    assert (
        values(other_session.table("named_rows"))
        == values(store.read("t"))
        == [(4, "e")]
    )
    assert (
        other_session.catalog.listColumns("named_rows")[0].description
        == "It's the key."
    )


@pytest.mark.parametrize("ids", [["007", "08"], ["", "a b+c", "100%/é=1"]])
def test_catalog_view_preserves_partition_values(spark, store, ids):
    store.commit(
        append("t", spark.createDataFrame(enumerate(ids), "n INT, id STRING"), ["id"])
    )
    store.name_table("t", "rows_by_id", "Some rows.")
    assert values(spark.table("rows_by_id")) == list(enumerate(ids))
