"""Trace arrests through court and prosecutor records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from casegraph.folders import materialize
from casegraph.operators.cleaning import clean_cells
from casegraph.operators.joins import count_reachable, skew_safe_join, union_all
from casegraph.sources.feeds import read_valid_records
from casegraph.sources.tables import read_table


def arrest_to_court_trace(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each police arrest's court case count, referral count, dispositions and furthest stage reached."""

    def materialize_feed(feed: str, *columns: str) -> DataFrame:
        return materialize(
            clean_cells(read_valid_records(spark, source_dir, feed))
            .selectExpr(*columns)
            .distinct()
        )

    police = clean_cells(read_table(spark, source_dir, "police_arrests")).dropna(
        subset=["agency", "arrest_number"]
    )
    arrests = police.selectExpr(
        "struct(agency, arrest_number) AS arrest", "true AS is_known"
    )
    arrest_key = (
        "struct(Agency AS agency, ArrestorCitationNumber AS arrest_number) AS arrest"
    )
    court = materialize_feed(
        "court_cases", arrest_key, "`Case` AS court_case", "ATN"
    ).filter("arrest.agency IS NOT NULL AND arrest.arrest_number IS NOT NULL")
    prosecutions = materialize_feed(
        "prosecutor", "`Court Case #` AS court_case", "`DA Case #` AS referral"
    ).dropna()
    charges = (
        clean_cells(read_valid_records(spark, source_dir, "court_charges"))
        .select("ATN", "Dispo")
        .dropna()
        .distinct()
    )

    cases = court.select("arrest", "court_case").dropna().distinct()
    referrals = count_reachable(cases, prosecutions, "referrals")
    dispositions = skew_safe_join(
        court.select("arrest", "ATN").distinct(), charges, "ATN"
    )

    summary = (
        union_all([arrests, cases, referrals, dispositions])
        .groupBy("arrest")
        .agg(
            expr("any(is_known) AS is_known"),
            expr("count(court_case) AS cases"),
            expr("ifnull(max(referrals), 0) AS referrals"),
            expr("sort_array(collect_set(Dispo)) AS dispositions"),
        )
    )
    stage = "CASE WHEN size(dispositions) > 0 THEN 'disposed' WHEN cases > 0 THEN 'filed' ELSE 'arrest_only' END"
    return summary.filter("is_known").selectExpr(
        "arrest.*", "cases", "referrals", "dispositions", f"{stage} AS stage"
    )
