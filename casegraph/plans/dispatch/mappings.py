"""Mappings from the four dispatch tables to a single graph.

The mappings write to shared sets: ``calls`` keyed by call id, ``people`` and ``personnel`` by officer id, and
``addresses`` by the standard address id.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    isnotnull,
    lit,
    to_date,
    when,
)

from casegraph.functions.addresses import Address
from casegraph.functions.codes import decode, says_true
from casegraph.functions.dates import database_date, time_text, weekday_name
from casegraph.functions.identifiers import (
    badge_number,
    normalize_employee_id,
    is_active_employee,
    partial_id,
    phone_number,
)
from casegraph.functions.names import Name, is_organisation, split_either_order
from casegraph.functions.numbers import decimal_number, whole_number, year_number
from casegraph.functions.text import column
from casegraph.operators.graph import Edge, Entity, GraphMapping
from casegraph.plans.dispatch.fields import (
    VEHICLE_KEY,
    call_address,
    home_address,
    is_person_row,
    has_vehicle_identifier,
)
from casegraph.sources.schemas import TABLES, span

# Maps the person_type code to the party's role in a call.
PARTY_ROLES = {
    "0": "Victim",
    "1": "Witness",
    "2": "Suspect",
    "3": "Reported By",
    "4": "Other",
    "5": "Passenger",
    "6": "Driver",
    "7": "Driver Secured",
    "8": "Passenger Secured",
    "9": "Secured Person",
}

_CALL_COLUMNS = TABLES["dispatch_calls"].names
_UNIT_COLUMNS = TABLES["dispatch_units"].names
_PERSON_COLUMNS = TABLES["dispatch_persons"].names


def _name_parts(name: Name) -> dict[str, Column]:
    return {"given": name.given, "middle": name.middle, "surname": name.surname}


def _address_parts(address: Address) -> dict[str, Column]:
    return {
        "street": address.street,
        "intersection": address.intersection,
        "city": address.city,
    }


def _coordinate_text(name: str) -> Column:
    """Return the original text if it is numeric, otherwise null. Keeping it as text avoids losing precision."""
    return when(isnotnull(decimal_number(name)), column(name))


def party_id() -> Column:
    """Return a party's officer id, falling back to its row id."""
    return coalesce("officerid", col("person_row_id").cast("string"))


def staff_mapping() -> GraphMapping:
    """Map each login to a person, linking logins that share an officer id to the same personnel record."""
    status = decode(
        is_active_employee("employeeid"), {True: "active", False: "inactive"}
    )
    personnel = Entity(
        "personnel",
        "officerid",
        columns=["title", "ori"],
        derived={"employeeid": normalize_employee_id("employeeid"), "status": status},
    )
    person = Entity(
        "people",
        "systemuserid",
        derived={
            "given": split_either_order("firstname").given,
            "surname": split_either_order("lastname").surname,
        },
    )
    return GraphMapping(
        "dispatch_staff", [personnel, person, Edge("works_as", person, personnel)]
    )


def call_mapping() -> GraphMapping:
    """Map each call with its zone, address, caller contact, assigned officer and operator."""
    received_date = to_date("cfs_datetime")
    call = Entity(
        "calls",
        "dis_id",
        columns=span(_CALL_COLUMNS, "dis_no", "cfs_ems"),
        derived={"received": received_date, "weekday": weekday_name(received_date)},
    )
    zone = Entity("zones", "zone_id", columns=["dis_zone", "subzone"])
    location = call_address()
    address = Entity(
        "addresses",
        location.id,
        columns=["place_name"],
        parsed={"latitude": _coordinate_text, "longitude": _coordinate_text},
        derived=_address_parts(location),
    )
    contact = Entity(
        "call_contacts", "dis_id", derived={"phone": phone_number("lphone")}
    )

    name = split_either_order("assigned_officer")
    officer = Entity(
        "people",
        "assignedofficerid",
        derived={"given": name.given, "surname": name.surname},
    )
    officer_personnel = Entity(
        "personnel",
        "assignedofficerid",
        derived={"title": lit("Officer"), "badge": badge_number("assigned_officer")},
    )
    operator = Entity(
        "people",
        "operator_name",
        derived=_name_parts(split_either_order("operator_name")),
    )
    operator_personnel = Entity(
        "personnel", "operator_name", derived={"title": lit("Operator")}
    )

    entities = [
        call,
        zone,
        address,
        contact,
        officer,
        officer_personnel,
        operator,
        operator_personnel,
    ]
    edges = [
        Edge("occurred_at", call, address),
        Edge("zoned_within", call, zone),
        Edge("contact_given", contact, call),
        Edge("received_by", call, operator),
        Edge("appears_in", officer, call),
        Edge("appears_in", operator, call),
        Edge("works_as", officer, officer_personnel),
        Edge("works_as", operator, operator_personnel),
    ]
    return GraphMapping("dispatch_calls", entities + edges)


def unit_mapping() -> GraphMapping:
    """Map each assignment to a vehicle or an officer based on the unit name, and add its times to the call."""
    times = {
        name: time_text(name) for name in span(_UNIT_COLUMNS, "timedisp", "timecomp")
    }
    call = Entity(
        "calls",
        "dis_id",
        columns=["dispatch_type_id", *span(_UNIT_COLUMNS, "type_id", "disposition")],
        parsed={"type_priority": whole_number},
        derived=times,
    )

    is_vehicle = is_organisation("unit_name")
    unit_id = array_join(
        array("unit_name", times["timedisp"], times["timecomp"]), " ", "null"
    )
    unit = Entity("units", unit_id, columns=["unit_name"], when=is_vehicle)

    is_officer = ~is_vehicle
    person = Entity(
        "people",
        "officerid",
        derived=_name_parts(split_either_order("unit_name")),
        when=is_officer,
    )
    personnel = Entity(
        "personnel",
        "officerid",
        derived={"badge": badge_number("unit_name")},
        when=is_officer,
    )

    edges = [
        Edge("unit_in", unit, call, derived=times),
        Edge("works_as", person, personnel),
        Edge("appears_in", person, call),
    ]
    return GraphMapping("dispatch_units", [call, unit, person, personnel, *edges])


def person_mapping() -> GraphMapping:
    """Map each party's address and contact and, if the party is a person, their role and age in the call."""
    call = Entity("calls", "dis_id", columns=["osq"])
    home = home_address()
    address = Entity("addresses", home.id, derived=_address_parts(home))
    contact = Entity(
        "person_contacts",
        "person_row_id",
        derived={"phone": array("ophone", "cellphone")},
    )

    is_person = is_person_row()
    person_id = party_id()
    person = Entity(
        "people",
        person_id,
        columns=span(_PERSON_COLUMNS, "ssn", "weight"),
        parsed={"dob": database_date, "height": whole_number, "weight": whole_number},
        derived=_name_parts(split_either_order("oname")),
        when=is_person,
    )
    personnel = Entity(
        "personnel", person_id, derived={"badge": "badgenumber"}, when=is_person
    )

    edge_properties = {
        "juv": says_true("juv"),
        "role": decode("person_type", PARTY_ROLES),
    }
    edges = [
        Edge("address_in", address, call),
        Edge("works_as", person, personnel),
        Edge("contacted_at", person, contact),
        Edge(
            "appears_in",
            person,
            call,
            parsed={"age": whole_number},
            derived=edge_properties,
        ),
    ]
    return GraphMapping(
        "dispatch_persons", [call, address, contact, person, personnel, *edges]
    )


def vehicle_mapping() -> GraphMapping:
    """Map party rows that have a vehicle identifier to vehicles keyed by make, model and plate."""
    is_vehicle = has_vehicle_identifier()
    vehicle = Entity(
        "vehicles",
        partial_id("", *VEHICLE_KEY, missing="null"),
        columns=span(_PERSON_COLUMNS, "make", "color"),
        parsed={
            "vehyear": year_number,
            "liy": year_number,
            "transfervehicle": says_true,
        },
        when=is_vehicle,
    )
    call = Entity("calls", "dis_id", when=is_vehicle)
    return GraphMapping(
        "dispatch_persons", [vehicle, call, Edge("involved_in", vehicle, call)]
    )


def party_mapping() -> GraphMapping:
    """Combine the person and vehicle mappings so that all four kinds of party row are mapped in one scan."""
    return GraphMapping(
        "dispatch_persons", [*person_mapping().members, *vehicle_mapping().members]
    )
