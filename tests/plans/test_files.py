"""File load and export tests. All files and envelopes, including malformed ones, are synthetic."""

import json

from snapflow.plans.ingest.files import export_envelopes, load_next_snapshots
from snapflow.sources.landing import LandingFolder
from tests.builders import (
    document,
    make_envelope,
    feed,
    make_dataframe,
    write_landing_file,
    values,
    vehicle,
)


def test_next_snapshot_is_lowest_version_after_cursor(spark, tmp_path):
    for version in (0, 100, 30, 60):
        write_landing_file(
            tmp_path, f"f/{version}.json", document(version, [vehicle(f"at {version}")])
        )
    write_landing_file(tmp_path, "draft/5.json.tmp", document(5, []))
    write_landing_file(tmp_path, "cut/5.json", '{"header"')
    feeds_df = make_dataframe(
        spark, "feeds", [feed(name) for name in ("f", "draft", "cut", "idle")]
    )
    cursors_df = make_dataframe(
        spark, "feed_cursors", [{"data_id": "f", "latest_version": 0}]
    )
    snapshots_df = load_next_snapshots(
        LandingFolder(spark, tmp_path), cursors_df, feeds_df
    )
    vehicle_ids_col = "vehicle_positions.entity.vehicle.vehicle.id"
    assert values(
        snapshots_df, "data_id", "next_version", "status", vehicle_ids_col
    ) == [
        ("cut", 5, "unreadable", None),
        ("draft", 5, "unreadable", None),
        ("f", 30, "loaded", ["at 30"]),
        ("idle", None, "none", None),
    ]


def test_export_preserves_all_fields_and_is_idempotent(spark, tmp_path):
    payload = document(60, [vehicle("é")]) | {"undeclared": [1]}
    rows = [
        make_envelope("A", 60, {}),
        make_envelope("B", 60.5, payload),
        make_envelope("C", 60, '{"cut'),
    ]
    for _ in range(2):
        envelopes_df = make_dataframe(spark, "bronze_envelopes", rows * 2)
        manifest_df = export_envelopes(envelopes_df, LandingFolder(spark, tmp_path))
        assert values(manifest_df, "relative_path", "blob_id", "superseded") == [
            ("f/60.json", "B", 1)
        ]
        assert [path.name for path in (tmp_path / "f").iterdir()] == ["60.json"]
        assert json.loads((tmp_path / "f/60.json").read_text()) == payload
