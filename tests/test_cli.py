import json

import pytest

from casegraph.cli import main
from casegraph.plans.jail.mappings import booking_mapping
from casegraph.plans.registry import JOBS
from casegraph.sources.feeds import HEADERS
from casegraph.sources.tables import read_table
from tests.support.tables import collect_sorted


def test_list_prints_all_jobs(capsys):
    main(["list"])
    output = capsys.readouterr().out
    assert all(name in output for name in JOBS)


def test_check_fails_when_new_version_leaves_dangling_edges(source, store, capsys):
    source.table("jail_charges", [{"charge_id": "c", "jail_id": "never booked"}])
    store_args = ["--store", store.folder.location]
    main(["run", "jail_charges_graph", "--source", source.path, *store_args])
    main(["check", *store_args])
    store.replace(
        "bookings",
        booking_mapping().apply(read_table(store.spark, source.path, "jail_bookings")),
    )
    with pytest.raises(SystemExit, match="appears_in: 1 edge"):
        main(["check", *store_args])

    capsys.readouterr()
    main(["history", *store_args])
    assert [line.split("\t")[::2] for line in capsys.readouterr().out.splitlines()] == [
        ["2", "bookings"],
        ["1", "charges"],
    ]


def test_stream_ingests_available_files(store, tmp_path):
    (tmp_path / "custody").mkdir()
    (tmp_path / "custody" / "a.csv").write_text(
        HEADERS["custody"] + "\n1,9,,,,,,,,,,\n"
    )
    main(
        [
            "stream",
            "custody",
            "--source",
            str(tmp_path),
            "--store",
            store.folder.location,
        ]
    )
    assert collect_sorted(store.read("custody_bookings"), "custody_id") == [("9",)]


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (
            ["sheriff_records_run", "loads=parking"],
            "usage: loads=gangs,cad,jail,mugshots",
        ),
        (["trial_sample", "size=3"], "no option size"),
        (["trial_sample", "seed=many"], "cannot read 'many'"),
        (["trial_sample", "--seed=1"], "unrecognized arguments"),
        (["no_such_job"], "invalid choice"),
    ],
)
def test_invalid_arguments_print_usage_error(source, store, capsys, arguments, message):
    with pytest.raises(SystemExit):
        main(
            [
                "run",
                arguments[0],
                "--source",
                source.path,
                "--store",
                store.folder.location,
                *arguments[1:],
            ]
        )
    assert message in capsys.readouterr().err
