from casegraph.plans.sheriff.loads import image_folder_to_csv
from casegraph.sources.images import read_files
from tests.support.tables import collect_sorted


def test_exports_image_folder_to_csv(spark, store, tmp_path):
    folder = tmp_path / "my files" / "mugshots"
    (folder / "old").mkdir(parents=True)
    for name in ("7.jpg", "7 b%20.side.png", "8.JPG", "9.txt", "old/1.jpg"):
        (folder / name).write_bytes(b"\xff\x00")
    images_df = image_folder_to_csv(spark, str(folder.parent), store.folder.location)
    assert collect_sorted(images_df) == [
        ("mugshots/7 b%20.side.png", "7 b%20", "/wA="),
        ("mugshots/7.jpg", "7", "/wA="),
    ]
    exported_df = spark.read.csv(store.snapshot().export_path("mugshots"), header=True)
    assert exported_df.columns == ["XREF", "mugshot"] and collect_sorted(
        exported_df
    ) == [("7", "/wA="), ("7 b%20", "/wA=")]


def test_reads_empty_and_hidden_files(spark, tmp_path):
    contents = {
        ".3.jpg": b"c",
        "1.jpg": b"a",
        "2.jpg": b"",
        "_4.jpg": b"d",
        "_old/5.gz": b"e",
    }
    (tmp_path / "mugshots" / "_old").mkdir(parents=True)
    for name, content in contents.items():
        (tmp_path / "mugshots" / name).write_bytes(content)
    expected_files = [
        (f"mugshots/{name}", content) for name, content in contents.items()
    ]
    assert (
        collect_sorted(read_files(spark, str(tmp_path), "mugshots")) == expected_files
    )
    assert collect_sorted(
        image_folder_to_csv(spark, str(tmp_path)), "xref", "mugshot"
    ) == [("1", "YQ=="), ("2", ""), ("3", "Yw=="), ("_4", "ZA==")]
