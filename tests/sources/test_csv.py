import csv
import gzip
import io
import random

import pytest

from casegraph.operators.rejects import accepted, rejected
from casegraph.plans.open_data.arrests import state_arrests_load
from casegraph.plans.open_data.places import airport_files_load
from casegraph.plans.quality import folders
from casegraph.sources.csv_files import read_raw_csv, read_written_csv, write_csv
from casegraph.sources.csv_records import assemble_records, split_record
from casegraph.sources.feeds import HEADERS, read_feed
from casegraph.sources.schemas import TABLES
from casegraph.sources.tables import read_table
from tests.support.tables import physical_plan, evaluate_column_function, collect_sorted


def generate_edge_case_rows(seed, count):
    rng = random.Random(seed)
    alphabet = ["a", " ", '"', ",", "\\", "\n", "\r", "\r\n", "\t", "#", "é"]
    return [
        ["".join(rng.choices(alphabet, k=rng.randrange(5))) for _ in range(3)]
        for _ in range(count)
    ]


def to_csv_record(fields):
    buffer = io.StringIO()
    csv.writer(buffer).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


def test_split_record_returns_original_fields(spark):
    records = {
        to_csv_record(fields): fields
        for fields in [
            *generate_edge_case_rows(1, 500),
            ['""' * 100_000, "x" * 100_000],
        ]
    }
    assert evaluate_column_function(spark, split_record, records) == records


def test_split_record_returns_null_for_invalid_quoting(spark):
    invalid_records = dict.fromkeys(
        ['"open', 'a"b', '"a"b', "a\nb", ' "a"', '"a""', "a\r"]
    )
    assert (
        evaluate_column_function(spark, split_record, invalid_records)
        == invalid_records
    )


def test_csv_round_trip_preserves_fields(spark, tmp_path):
    rows = sorted(map(tuple, generate_edge_case_rows(2, 500)))
    write_csv(spark.createDataFrame(rows, ["a", "b", "c"]), str(tmp_path / "out"))
    assert (
        collect_sorted(
            read_written_csv(spark, str(tmp_path / "out"), ["a", "b", "c"]).fillna("")
        )
        == rows
    )


def test_malformed_records_are_rejected_with_file_line_and_reason(spark, source):
    source.feed("photo_index", "1,a", "2", '3,"cut', "")
    records_df = read_feed(spark, source.path, "photo_index")
    assert collect_sorted(accepted(records_df), "Image_ID", "Index_ID") == [("1", "a")]
    assert collect_sorted(
        rejected(records_df),
        "reject.source",
        "reject.source_row",
        "reject.reason",
        "reject.text",
    ) == [
        ("photo_index.csv", "3", "wrong_width", "2"),
        ("photo_index.csv", "4", "bad_quoting", '3,"cut'),
        ("photo_index.csv", "5", "wrong_width", ""),
    ]
    assert "EqualTo(feed,photo_index)" in physical_plan(records_df)


def test_reads_feed_from_folder_with_extra_columns(spark, source):
    folder = source.folder / "photo_index"
    folder.mkdir()
    (folder / "2017.csv").write_bytes(
        b'Index_ID,x,Image_ID\r\nc,,3\r\nshort\r\n,,"4"\r\n'
    )
    (folder / "2016.csv").write_bytes(b'Index_ID,x,Image_ID\n"a\n""b""",,1\n')
    records_df = read_feed(spark, source.path, "photo_index")
    ordered_rows = [
        row[1:]
        for row in collect_sorted(
            accepted(records_df), "record_id", "file_name", "Image_ID", "Index_ID"
        )
    ]
    assert ordered_rows == [
        ("2016.csv", "1", 'a\n"b"'),
        ("2017.csv", "3", "c"),
        ("2017.csv", "4", ""),
    ]
    assert collect_sorted(
        rejected(records_df), "reject.source_row", "reject.reason"
    ) == [("3", "wrong_width")]
    with pytest.raises(ValueError, match="lacks the columns"):
        read_raw_csv(spark, str(folder), ["image_id"])


def test_reads_table_from_csv_folder(spark, tmp_path):
    columns = TABLES["police_arrests"].names[1:]
    (tmp_path / "police_arrests").mkdir()
    (tmp_path / "police_arrests" / "q1.csv").write_text(
        ",".join(columns) + "\n2017-04-01,Elm" + "," * (len(columns) - 2)
    )
    df = read_table(spark, str(tmp_path), "police_arrests")
    assert df.schema.simpleString() == TABLES["police_arrests"].simpleString()
    assert collect_sorted(df, "row_id", "agency") == [(2, "Elm")]


def test_loads_airports_from_file_by_exact_header_names(spark, tmp_path):
    (tmp_path / "airports.csv").write_text(
        HEADERS["airports"] + '\n1,"Elm ""Field""",Elm,Za,\\N,QELM,1.5,-2,\\N\n'
    )
    airports_df = airport_files_load(spark, str(tmp_path / "airports.csv"))
    assert collect_sorted(airports_df) == [
        ("1", 'Elm "Field"', "Elm", "Za", "\\N", "QELM", 1.5, -2.0, None)
    ]


def test_unterminated_quote_quarantines_only_the_truncated_record(
    spark, store, tmp_path
):
    valid_records = [f'{index},"Field, {index}",Elm,Za,,,1,2,3' for index in range(101)]
    (tmp_path / "airports.csv").write_text(
        "\n".join(
            [HEADERS["airports"], valid_records[0], '7,"Cut Fie', *valid_records[1:]]
        )
    )
    assert (
        airport_files_load(
            spark, str(tmp_path / "airports.csv"), store.folder.location
        ).count()
        == 101
    )
    assert collect_sorted(
        store.quarantine("airports"), "source", "source_row", "reason", "text"
    ) == [("airports.csv", "3", "bad_quoting", '7,"Cut Fie')]


def test_parallel_read_assembles_records_across_splits_and_pages(spark, tmp_path):
    records = [
        to_csv_record([str(index), *fields])
        for index, fields in enumerate(generate_edge_case_rows(3, 3000))
    ]
    records[100:3000:97] = ['cut,"off'] * len(records[100:3000:97])
    (tmp_path / "large.csv").write_bytes("\r\n".join(["n,a,b,c", *records]).encode())
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    text_df = session.read.text(str(tmp_path), lineSep="\n")
    lines_df = text_df.selectExpr(
        "'f' AS file_name", "_metadata.file_block_start AS split", "value AS line"
    )
    assert lines_df.select("split").distinct().count() > 5
    assembled = collect_sorted(
        assemble_records(lines_df, 4, page_runs=20), "record_id", "record_text"
    )
    assert [text for _, text in assembled] == ["n,a,b,c", *records]
    assert rejected(read_raw_csv(session, str(tmp_path))).count() == records.count(
        'cut,"off'
    )


def test_read_fails_on_malformed_row_in_strict_mode_or_header_mismatch(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x,y\n1,2\n\n3\n")
    with pytest.raises(Exception, match="wrong_width"):
        read_raw_csv(spark, str(tmp_path), strict=True).collect()
    (tmp_path / "b.csv").write_text("y,x\n1,2\n")
    with pytest.raises(Exception, match="does not have the header"):
        read_raw_csv(spark, str(tmp_path)).collect()


def test_surrogate_ids_are_stable_after_moving_folder_and_adding_earlier_files(
    spark, tmp_path
):
    def write_files_and_load_ids(folder, *file_names):
        (folder / "state_arrests").mkdir(parents=True)
        for file_name in file_names:
            (folder / "state_arrests" / file_name).write_text(
                HEADERS["state_arrests"] + "\n1990,Elm,,,,,," * 2
            )
        return set(collect_sorted(state_arrests_load(spark, str(folder)), "guid"))

    before = write_files_and_load_ids(tmp_path / "old", "b.csv")
    after = write_files_and_load_ids(
        tmp_path / "new place" / "deeper", "a.csv", "b.csv"
    )
    assert len(before) == 2 and len(after) == 4 and before < after


def test_declared_headers_match_sample_feeds(spark, sample_tables):
    headers_df = read_table(spark, sample_tables, "export_records").filter(
        "line_no = 1"
    )
    assert collect_sorted(
        headers_df.select("feed", "record_text").distinct()
    ) == sorted(HEADERS.items())


def test_no_rows_are_lost_when_splits_change_between_read_and_action(spark, tmp_path):
    (tmp_path / "large.csv").write_text(
        "n,text\n" + "".join(f"{index},{'x' * 20}\n" for index in range(100_000))
    )
    session = spark.newSession()
    session.conf.set("spark.sql.leafNodeDefaultParallelism", "4")
    df = read_raw_csv(session, str(tmp_path), strict=True)
    session.conf.set("spark.sql.leafNodeDefaultParallelism", "3")
    assert tuple(df.selectExpr("count(*)", "count_if(record_id = n + 2)").first()) == (
        100_000,
        100_000,
    )


def test_loads_records_of_any_length_and_width_intact_with_line_numbers(
    spark, store, tmp_path
):
    (folder := tmp_path / "files").mkdir()
    long_field = "\n".join(["looks,sound"] * 12_000)
    parseable_rows = [
        ["a", "b"],
        ["1", long_field],
        ["too", "\n", "wide,\nx"],
        [],
        ["2", " \\"],
    ]
    (folder / "sound.csv").write_text(
        "\ufeff" + "".join(to_csv_record(fields) + "\n" for fields in parseable_rows)
    )
    (folder / "cut.csv").write_bytes(
        f'a,b\r\n0,"cut\r\n1,"{long_field}"\r\n2,x'.encode()
    )
    # Ambiguous quoting: each data line could either open or close a multiline record.
    (folder / "quotes.csv.gz").write_bytes(gzip.compress(b"a\n" + b'"\n' * 5))
    (folder / "empty.csv").touch()
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "32k")
    assert collect_sorted(
        folders.csv_folder_load(session, str(folder), store.folder.location)
    ) == [
        ("cut.csv", 2, 2, None, False),
        ("cut.csv", 3, 3, ["1", long_field], True),
        ("cut.csv", 4, 12_003, ["2", "x"], True),
        ("quotes.csv.gz", 2, 2, ["\n"], True),
        ("quotes.csv.gz", 3, 4, ["\n"], True),
        ("quotes.csv.gz", 4, 6, None, False),
        ("sound.csv", 2, 2, parseable_rows[1], True),
        ("sound.csv", 3, 12_002, parseable_rows[2], False),
        ("sound.csv", 4, 12_005, [""], False),
        ("sound.csv", 5, 12_006, parseable_rows[4], True),
    ]
    assert collect_sorted(
        store.quarantine("csv_folder"), "source", "source_row", "reason"
    ) == [
        ("cut.csv", "2", "bad_quoting"),
        ("quotes.csv.gz", "6", "bad_quoting"),
        ("sound.csv", "12002", "wrong_width"),
        ("sound.csv", "12005", "wrong_width"),
    ]


@pytest.mark.parametrize("kept", ["record_no != 2", "record_no != 3", "false"])
def test_missing_line_fails_reconciliation(spark, store, tmp_path, monkeypatch, kept):
    (tmp_path / "a.csv").write_text("x,y\nfirst,record\nsecond,record\n")
    original_read = folders.read_csv_records
    monkeypatch.setattr(
        folders, "read_csv_records", lambda *args: original_read(*args).filter(kept)
    )
    with pytest.raises(folders.LineReconciliationError):
        folders.csv_folder_load(spark, str(tmp_path / "a.csv"), store.folder.location)
    assert store.snapshot().number == 0
