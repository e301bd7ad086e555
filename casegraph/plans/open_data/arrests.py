"""Load published arrest and theft records."""

from pyspark.sql import DataFrame, SparkSession

from casegraph.functions.addresses import trailing_coordinates
from casegraph.functions.dates import military_time, partial_moment, us_date
from casegraph.functions.identifiers import build_surrogate_guid
from casegraph.functions.numbers import whole_number
from casegraph.operators.records import RecordMapping, every, last, unique_rows
from casegraph.plans.steps import replace_from_feed
from casegraph.sources.csv_records import position_in_file
from casegraph.sources.feeds import FEED_COLUMNS, read_feed
from casegraph.store import Store


def state_arrests_load(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load decades of anonymous state arrests. Identical rows are separate arrests, so each gets a surrogate key."""
    key = {
        "guid": build_surrogate_guid("state_arrests", "file_name", position_in_file())
    }
    values = {name: name for name in FEED_COLUMNS["state_arrests"]} | {
        "year": whole_number("year", "smallint")
    }
    store = Store(spark, store_dir)
    records = read_feed(spark, source_dir, "state_arrests")
    store.replace("state_arrests", unique_rows(records, "state_arrests", key, values))
    return store.read("state_arrests")


def stolen_vehicles_load(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load stolen-vehicle reports keyed by case, extracting coordinates from the multiline location field.

    Missing coordinates are stored as a null point and returned as 0, 0 with ``located`` set to false.
    """
    details = {
        "offense_code": last("OFFENSE CODE"),
        "description": last("OFFENSE DESCRIPTION"),
        "report_date": last("REPORT DATE"),
        "occ_date": last("OCC DATE"),
        "address": last("LOCATION"),
        "day_of_week": last(whole_number("DAY OF WEEK")),
    }
    point = {"point": last(trailing_coordinates("LOCATION"))}
    mapping = RecordMapping("stolen_vehicles", {"case_id": "CASE"}, details | point)
    return replace_from_feed(Store(spark, store_dir), source_dir, mapping).selectExpr(
        "case_id",
        *details,
        "ifnull(point.latitude, 0D) AS latitude",
        "ifnull(point.longitude, 0D) AS longitude",
        "point IS NOT NULL AS located",
    )


def shelter_arrests_load(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load arrests near a shelter keyed by person, building each timestamp from a date and an unpadded time."""
    values = {
        "last_name": last("last name"),
        "first_name": last("first name"),
        "birth_date": last(us_date("dob")),
        "cases": every("case"),
        "moments": every(
            partial_moment(us_date("occ year"), military_time("time occ"))
        ),
        "age_codes": every("3-adult,103-juv"),
        "locations": every("location"),
        "offenses": every("ncic des"),
    }
    mapping = RecordMapping("shelter_arrests", {"person_id": "person id no"}, values)
    return replace_from_feed(Store(spark, store_dir), source_dir, mapping)
