"""Load the prosecutor's referral feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, isnull

from casegraph.functions.dates import short_us_date
from casegraph.functions.identifiers import build_surrogate_guid
from casegraph.functions.names import split_with_suffixed_surname
from casegraph.operators.records import RecordMapping, last, unique_rows
from casegraph.operators.rejects import append_rejects, unparsable
from casegraph.sources.csv_records import position_in_file
from casegraph.sources.feeds import read_feed
from casegraph.store import Store


def prosecutor_cases_load(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load referrals as cases, defendants and the edges between them, keeping rows with invalid dates.

    Defendants have no natural key, so each row becomes one defendant with a surrogate key. Returns the
    defendants; cases and edges are derived from them to avoid a second scan of the source files.
    """
    referral_date = short_us_date("Ref Date")
    name = split_with_suffixed_surname("Defendant Name")
    referral_columns = {
        "case_number": "DA Case #",
        "status": "DA Case Status",
        "agency": "Ref Agency",
        "court_case": "Court Case #",
        "sex": "Defendant Gender",
        "referral_date": referral_date,
        "birth_date": short_us_date("Defendant DOB"),
        "bad_date": isnotnull("Ref Date") & isnull(referral_date),
        "surname": name.surname,
        "given": name.given,
        "middle": name.middle_text,
    }
    records = append_rejects(
        read_feed(spark, source_dir, "prosecutor"),
        [unparsable("prosecutor", "record_id", "Ref Date", referral_date)],
    )
    defendant_key = {
        "defendant_id": build_surrogate_guid(
            "da_defendants", "file_name", position_in_file()
        )
    }
    case_values = {
        name: last(name) for name in ("status", "agency", "court_case", "referral_date")
    }
    case_mapping = RecordMapping(
        "da_cases", {"case_number": "case_number"}, case_values, source="prosecutor"
    )
    edge_key = {"defendant_id": "defendant_id", "case_number": "case_number"}

    store = Store(spark, store_dir)
    with store.load("prosecutor") as load:
        load.replace(
            unique_rows(records, "da_defendants", defendant_key, referral_columns)
        )
        defendants = load.preview().read("da_defendants")
        load.replace(case_mapping.apply(defendants))
        load.replace(
            unique_rows(
                defendants.filter("case_number IS NOT NULL"),
                "da_defendant_in",
                edge_key,
                {},
            )
        )
    return defendants
