"""Schemas of the agency source tables. The first column of each table is its row identifier."""

from collections.abc import Sequence

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

OFFICER_ROLES = ("arrest", "search", "release", "transport")


def _fields(names: str, data_type: DataType = StringType()) -> list[StructField]:
    return [StructField(name, data_type) for name in names.split()]


def _extract_fields(key_column: str) -> list[StructField]:
    """Return the leading fields of every dispatch extract: ID, row version and snapshot timestamp."""
    return _fields(f"{key_column} upsize_ts", LongType()) + _fields(
        "snapshot_at", TimestampType()
    )


TABLES = {
    "dispatch_calls": StructType(
        _extract_fields("dis_id")
        + _fields("parentdis_id", LongType())
        + _fields("cfs_datetime alertedtime", TimestampNTZType())
        + _fields(
            "dis_no callforserviceid case_number howreported type_id type_class priority clearedby dis_ori"
        )
        + _fields("cfs_fire cfs_ems", BooleanType())
        + _fields("operator_name assignedofficerid assigned_officer")
        + _fields("zone_id", LongType())
        + _fields(
            "dis_zone subzone laddress laddress_apt lcity lstate lzip place_name latitude longitude lphone"
        )
    ),
    "dispatch_units": StructType(
        _extract_fields("dispatch_type_id")
        + _fields("dis_id", LongType())
        + _fields("officerid unit_name type_id")
        + _fields("tripnumber", IntegerType())
        + _fields("case_num disposition type_priority")
        + _fields("timercvd timedisp timeenroute timearr timecomp", TimestampNTZType())
    ),
    "dispatch_persons": StructType(
        _extract_fields("person_row_id")
        + _fields("dis_id", LongType())
        + _fields(
            "officerid badgenumber oname dob ssn mni_no osex orace ethnicity eyes hair height weight age juv"
        )
        + _fields(
            "person_type oaddress oaddress_apt ocity ostate ozip ophone cellphone"
        )
        + _fields("make model lic lis vin color vehyear liy transfervehicle osq")
    ),
    "dispatch_staff": StructType(
        _fields("systemuserid officerid employeeid firstname lastname title ori")
    ),
    "jail_bookings": StructType(
        _fields("row_id", LongType())
        + _fields(
            "jail_id mni_no jname dob alias_name sex race oheight oweight oeyes ohair"
        )
        + _fields("jailrecordid arrest_no arrest_agency reasoncode how_rel")
        + _fields(
            "arrest_date date_in date_out est_rel_date caution held_at released_to balance remarks"
        )
        + _fields(
            " ".join(
                f"{role}_officer_id {role}_badge {role}_officer"
                for role in OFFICER_ROLES
            )
        )
    ),
    "jail_charges": StructType(
        _fields("row_id", LongType())
        + _fields("charge_id jail_id how_rel arresting_agency exp_release_date")
        + _fields("charge court ncic bond bond_met notes start_date release_date")
        + _fields("off_date state_statute local_statute severity reasonheld warr_no")
        + _fields("sentencedays tsrvddays gtdays concurrent probation entrydate")
    ),
    "police_arrests": StructType(
        _fields("row_id", LongType())
        + _fields("export_date", DateType())
        + _fields(
            "agency arrest_number suspect_id firstname lastname gender race ethnicity dateofbirth"
        )
        + _fields(
            "arrestdate incidentdate offense statute badge arresttype incident_address"
        )
    ),
    "health_visits": StructType(
        _fields("row_id", LongType())
        + _fields(
            "visit_id subject_id firstname lastname sex race ethnicity birthdate address"
        )
        + _fields(
            "visitdate lastused drugtype drugroute seizure chestpain npi medication age provider"
        )
        + _fields("visitreason symptoms drugpresent temperature bloodpressure")
    ),
    "address_points": StructType(
        _fields("point_id", LongType())
        + _fields("house_number street city postcode formatted_address")
        + _fields("latitude longitude", DoubleType())
    ),
    "photo_files": StructType(
        _fields("file_path")
        + _fields("modified_at", TimestampType())
        + _fields("file_bytes", BinaryType())
    ),
    "catalog_entries": StructType(
        _fields("entry_id", LongType())
        + _fields("module_name entry_kind entry_name refers_to datatype")
        + _fields("pii", BooleanType())
        + _fields("analyzer")
        + _fields("members", ArrayType(StructType(_fields("fqn title source_column"))))
        + _fields("key_fqns src dst", ArrayType(StringType()))
        + _fields("bidirectional", BooleanType())
        + _fields("contacts", ArrayType(StringType()))
    ),
    "export_records": StructType(
        _fields("record_id", LongType())
        + _fields("feed file_name")
        + _fields("line_no", LongType())
        + _fields("delivered_at", TimestampType())
        + _fields("record_text")
    ),
    "name_searches": StructType(
        _fields("search_id", LongType())
        + _fields("searched_at", TimestampType())
        + _fields("search_text")
    ),
}


def span(columns: Sequence[str], first: str, last: str) -> list[str]:
    """Return the columns from ``first`` to ``last``, inclusive."""
    return list(columns[columns.index(first) : columns.index(last) + 1])
