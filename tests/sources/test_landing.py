from snapflow.sources.landing import LandingFolder, parse_file_paths
from snapflow.sources.store import Store, append
from snapflow.streaming.runner import write_stream_to_store
from tests.builders import write_landing_file, values

FILES_SCHEMA = "folder string, file_name string, file_text string"
EDGE_CASE_FEED_IDS = [
    "",
    "..",
    "a/../../b",
    "100% a+b",
    "süd:1*",
    "_hidden",
    ".dotted",
    "day=1",
]


def test_listing_includes_hidden_empty_and_non_snapshot_files(spark, tmp_path):
    for name in (
        "0.json",
        "07.json",
        "2147483648.json",
        "5.json.bak",
        ".5.json",
        "_done",
    ):
        write_landing_file(tmp_path, f"f/{name}", "")
    files_df = parse_file_paths(LandingFolder(spark, tmp_path).files())
    assert values(files_df, "data_id", "file_name", "version", "status") == [
        ("f", ".5.json", None, "bad_file_name"),
        ("f", "0.json", 0, "snapshot"),
        ("f", "07.json", 7, "sibling"),
        ("f", "2147483648.json", 2**31, "snapshot"),
        ("f", "5.json.bak", 5, "sibling"),
        ("f", "_done", None, "bad_file_name"),
    ]


def test_listing_is_empty_for_missing_folder(spark, tmp_path):
    assert LandingFolder(spark, tmp_path / "absent").files().isEmpty()


def test_load_opens_only_selected_files(spark, tmp_path):
    write_landing_file(tmp_path, "f/1.json", "wanted é")
    write_landing_file(tmp_path, "f/2.json", "not wanted")
    folder = LandingFolder(spark, tmp_path, prefix="")
    files_df = folder.files()
    (tmp_path / "f/2.json").unlink()
    selected_df = files_df.where("file_path = 'f/1.json'")
    assert values(folder.load(selected_df), "file_text") == [("wanted é",)]


def test_feed_ids_round_trip_without_path_traversal(spark, tmp_path):
    root = tmp_path / "outer" / "landing"
    target = str(tmp_path / "store")
    folder = LandingFolder(spark, root, prefix="")
    files = [(feed_id, "1.json", f"of {feed_id}") for feed_id in EDGE_CASE_FEED_IDS]
    folder.write(spark.createDataFrame(files, FILES_SCHEMA))
    assert {path.parent.parent for path in tmp_path.rglob("*") if path.is_file()} == {
        root
    }

    expected = sorted(
        (f"{feed_id}/1.json", f"of {feed_id}") for feed_id in EDGE_CASE_FEED_IDS
    )
    assert values(folder.load(folder.files()), "file_path", "file_text") == expected
    write_stream_to_store(
        folder.stream(),
        target,
        lambda batch_df, store: store.commit(append("t", batch_df)),
        True,
    )
    assert values(Store(spark, target).read("t"), "file_path", "file_text") == expected


def test_write_overwrites_only_changed_files(spark, tmp_path):
    folder = LandingFolder(spark, tmp_path)
    folder.write(
        spark.createDataFrame(
            [("f", "1.json", "one"), ("f", "2.json", "two")], FILES_SCHEMA
        )
    )
    original_mtime_ns = (tmp_path / "f/1.json").stat().st_mtime_ns
    folder.write(
        spark.createDataFrame(
            [("f", "1.json", "one"), ("f", "2.json", "TWO")], FILES_SCHEMA
        )
    )
    assert (tmp_path / "f/1.json").stat().st_mtime_ns == original_mtime_ns
    assert sorted(path.read_text() for path in (tmp_path / "f").iterdir()) == [
        "TWO",
        "one",
    ]
