"""Header definitions, parsing and readers for agency CSV feeds.

Deliveries normally land in the ``export_records`` table, one row of raw text per record. Feeds are
read as ``record_id, file_name, <one string column per header field>, reject``. Malformed records stay
in the DataFrame with ``reject`` populated, so a load can quarantine them in the same pass.
"""

import csv

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from casegraph.folders import Folder
from casegraph.functions.text import quoted
from casegraph.operators.rejects import REJECT_COLUMN, accepted
from casegraph.sources.csv_files import read_raw_csv
from casegraph.sources.csv_records import parse_records
from casegraph.sources.tables import read_table

# The header line of each feed, exactly as the source agency writes it, including misspellings.
HEADERS = {
    "addresses": "NUMBER,STREET,UNIT,CITY,POSTCODE",
    "airports": "Airport ID, Name, City, Country, IATA, ICAO, Latitude, Longitude, Altitude",
    "arrest_log": (
        "Name,DOB,sex_race,Height- Weight,Case Number,bookingnum,Charge,type_charge,arr_date,Time,"
        "arrest_incident_addresses"
    ),
    "cad": "XREF,EventNumber,RelatedXREFs,LocationAddress,LocationAptNo,PlaceName,HowReceived,FinalCallType",
    "city_jail": "Name,Date of Birth,Date Booked,Date Released",
    "city_police": (
        "Subject Type,Jacket #,FirstName,LastName,Sex,Race,Ethnicty,DOB,Arrest #,Date,Time,Description,"
        "Address,ArrestType,IBM,Weapons"
    ),
    "county_roster": "Jail ID,Name,Date of Birth,Date Booked,Date Released,Statute No,Charge Desc",
    "court_cases": "Case,ATN,Defendant Name,Gender,Race,DOB,Agency,ArrestorCitationNumber",
    "court_charges": "ATN,Incident Date,Referral Date,Description,Severity,Plea,Dispo,Charge Status",
    "custody": (
        "XREF,CustodyID,Event Number,Booking Code,Booking Date Time,Charge Sequence,Arrest Charge,"
        "Top Charge Descrition,Release Code,Docket,Violation Count,Release Date Time"
    ),
    "gangs": (
        "xref,Name_Sur,Name_Given,Name_Middle,Sex,Race,Birth_Date,Gang_Code,Gang_Name,Birth_City,Birth_State,"
        "Address_StreetNumber,Address_StreetName,Address_StreetSuffix,Address_StreetUnit,Address_City,"
        "Address_State,Address_Zip,hasActiveFelonyWarrant"
    ),
    "incident_log": (
        "Case # Off. Seq.,Rpt. Date Rpt. Time Rpt. Day,OLrep-time,From Date From Time From Day,OLstart-time,"
        "To Date To Time To Day,OLend-time,Class,Case Status,Location,Beat Sector Neighborhood,comments"
    ),
    "intake": (
        "insno_a,f_name,m_name,l_name,ssno,eyes,hair,dt_ob,race,addr,city,state,zip,dockno,bail,maj_off,"
        "rel_type,dt_asg,dt_rel"
    ),
    "justice": (
        "SubjectIdentification,FirstName,LastName,Sex,BirthDate,IncidentID,IncidentDate,IncidentStreet,"
        "ChargeID,OffenseLocalText,ChargeLevel,ArrestNumber,ArrestDate,ArrestCategory,BookingID,AgeAtBooking,"
        "CaseID,ConvictionResults,SentenceTermDays,ArrestingOfficerBadgeID,ArrOfficerLastName,"
        "TranspOfficerBadgeID,TranspOfficerLastName,ReleaseOfficerBadgeID,RelOfficerLastName"
    ),
    "people": "uuid,first_name,last_name,dob,ssn,sex,race",
    "photo_index": "Image_ID,Index_ID",
    "photo_list": "Image_ID,ExtractFilePath",
    "prosecutor": (
        "DA Case #,DA Case Status,Ref Agency,Court Case #,Ref Date,Defendant Name,Defendant DOB,"
        "Defendant Gender,Defendant's Age at Incident"
    ),
    "service_calls": "CALL FOR SERVICE,NAME,DOB,PERSON TYPE,ADDRESS,TYPE OF CALL,CLEARED BY",
    "shelter_arrests": (
        'case,occ year,time occ,"3-adult,103-juv",last name,first name,person id no,dob,location,ncic des'
    ),
    "sheriff_arrests": (
        "nmmain,first,middle,last,sex,race,ethnic,birthd,arstnum,bookdt,dispos,classif,judstat,arsttyp"
    ),
    "state_arrests": "year,county,gender,race,age,offense_level,offense_code,disposition",
    "stolen_vehicles": "CASE,OFFENSE CODE,OFFENSE DESCRIPTION,REPORT DATE,OCC DATE,DAY OF WEEK,LOCATION",
    "town_arrests": (
        "casenum,ibrcode,reporteddate,SSN,lastname,firstname,DOB,Sex,race,StreetNum,StreetName,City,State,"
        "TypeOfArrest"
    ),
    "town_offenses": (
        "casenum,ibrcode,reporteddate,SSN,lastname,firstname,DOB,sex,race,StreetNum,StreetName,City,State,"
        "PersonType"
    ),
}
FEED_COLUMNS = {feed: next(csv.reader([header])) for feed, header in HEADERS.items()}


def parse_feed(records_df: DataFrame, feed: str) -> DataFrame:
    """Parse the raw records of one feed into columns, skipping header rows."""
    return parse_records(
        records_df.filter((col("feed") == feed) & (col("line_no") > 1)),
        FEED_COLUMNS[feed],
    )


def read_feed_files(
    spark: SparkSession, paths: str | list[str], feed: str
) -> DataFrame:
    """Read a feed directly from CSV files, which must contain at least the feed's columns."""
    columns = FEED_COLUMNS[feed]
    select_exprs = (f"ifnull({name}, '') AS {name}" for name in map(quoted, columns))
    return read_raw_csv(spark, paths, columns).selectExpr(
        "record_id", "file_name", *select_exprs, REJECT_COLUMN
    )


def read_feed(spark: SparkSession, source: str, feed: str) -> DataFrame:
    """Read a feed from the CSV files in ``<source>/<feed>/``, falling back to ``export_records``."""
    folder = Folder(spark, source)
    if folder.exists(feed):
        return read_feed_files(spark, folder.path(feed), feed)
    return parse_feed(read_table(spark, source, "export_records"), feed)


def read_valid_records(spark: SparkSession, source: str, feed: str) -> DataFrame:
    """Read a feed, dropping malformed records."""
    return accepted(read_feed(spark, source, feed))
