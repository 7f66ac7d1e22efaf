"""Schema drift tests. All payloads, including malformed ones, are synthetic."""

from functools import reduce

from snapflow.plans.quality import drift
from snapflow.session import materialize
from tests.builders import make_envelope, make_dataframe, values


def test_finds_leaf_fields_at_any_depth_without_python_udfs(spark, monkeypatch, capsys):
    def explain_and_materialize(df, label):
        df.explain()
        return materialize(df, label)

    monkeypatch.setattr(drift, "materialize", explain_and_materialize)
    nested_payload = reduce(
        lambda acc, _: {"a": [acc]}, range(15), [1, 2.5, None, True, {}]
    )
    payloads = [
        nested_payload,
        nested_payload | {"blob_id": "x", "b": {"blob_id": "y"}},
        "[1]",
        '{"cut": 1',
    ]
    rows = [make_envelope(str(i), i, payload) for i, payload in enumerate(payloads)]
    inventory_df = drift.build_field_inventory(
        make_dataframe(spark, "bronze_envelopes", rows * 2)
    )
    path = ".".join(["a[]"] * 15) + "[]"
    assert values(
        inventory_df, "json_path", "json_type", "occurrences", "envelopes"
    ) == [
        (path, "boolean", 2, 2),
        (path, "number", 4, 2),
        ("b.blob_id", "string", 1, 1),
    ]
    assert "Python" not in capsys.readouterr().out
