"""Graph mappings for the sheriff's cleaned exports. All of them populate the ``people`` set, keyed by xref."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, isnotnull, lit

from casegraph.functions.addresses import street_parts
from casegraph.functions.codes import decode
from casegraph.functions.dates import iso_text, parse_timestamp, to_utc_ntz
from casegraph.functions.identifiers import build_composite_id, partial_id
from casegraph.operators.graph import Edge, Entity, GraphMapping
from casegraph.plans.sheriff.cleaning import CLEAN_COLUMNS
from casegraph.sources.schemas import span

# Lookup for the one-character code indicating how a call was received.
HOW_RECEIVED = {
    "9": "E911 SYSTEM",
    "A": "ALARM COMPANY",
    "D": "OFFICER REQUEST",
    "O": "OUTSIDE AGENCY",
    "Q": "RECURRING CALL",
    "S": "SERVICE CENTER / STATION HOUSE",
    "T": "TELEPHONE",
    "V": "VEHICLE",
}

# Id-only sets that track which sources contain a person, since the merged people set does not keep that lineage.
MEMBERSHIP_ROSTER = "membership_roll"
MUGSHOT_ROSTER = "mugshot_roll"


def cad_mapping() -> GraphMapping:
    """Build the mapping for a call, its location, its subject and an optional related person."""
    subject = Entity("people", "xref")
    related = Entity("people", "related_xref", when=isnotnull("related_xref"))
    call = Entity(
        "calls",
        "event_number",
        columns=["call_type"],
        parsed={"how_received": lambda cell: decode(cell, HOW_RECEIVED)},
    )
    street = street_parts("address")
    parts = {
        "street_number": street.number,
        "street_name": street.name,
        "street_suffix": street.suffix,
        "apt": "apt",
    }
    location = Entity(
        "locations",
        partial_id("|", *parts.values()),
        columns=["place_name"],
        derived=parts,
    )
    edges = [
        Edge("subject_in", subject, call, bidirectional=True),
        Edge("related_to", related, call, bidirectional=True),
        Edge("occurred_at", call, location),
    ]
    return GraphMapping("cad", [subject, related, call, location, *edges])


def _format_custody_timestamp(cell: str) -> Column:
    return concat(
        iso_text(to_utc_ntz(parse_timestamp(cell, "M/d/yy H:mm"))), lit(".000")
    )


def custody_mapping() -> GraphMapping:
    """Build the mapping for a person, their booking and one charge, keyed by charge code and release time."""
    person = Entity("people", "xref")
    booking = Entity(
        "bookings",
        "custody_id",
        columns=["event_number", "booking_code"],
        parsed={"booked": _format_custody_timestamp},
    )
    charge = Entity(
        "charges",
        build_composite_id("|", "arrest_charge", _format_custody_timestamp("released")),
        columns=span(CLEAN_COLUMNS["custody"], "charge_sequence", "violation_count"),
        parsed={"released": _format_custody_timestamp},
    )
    edges = [
        Edge("was_booked", person, booking),
        Edge("charge_in", charge, booking, bidirectional=True),
    ]
    return GraphMapping("custody", [person, booking, charge, *edges])


def member_mapping() -> GraphMapping:
    """Build the mapping for only the people in the membership export and their roster entries."""
    person = Entity(
        "people", "xref", columns=span(CLEAN_COLUMNS["gangs"], "name_sur", "birth_date")
    )
    return GraphMapping(
        "gangs", [person, Entity(MEMBERSHIP_ROSTER, "xref", when=isnotnull("xref"))]
    )


def gang_mapping() -> GraphMapping:
    """Build the mapping for a member and their gang, home, birthplace and warrant status."""

    def build_place_entity(
        set_name: str, first_column: str, last_column: str
    ) -> Entity:
        columns = span(CLEAN_COLUMNS["gangs"], first_column, last_column)
        return Entity(set_name, partial_id("|", *columns), columns=columns)

    person, roster_entry = member_mapping().members
    gang = Entity("gangs", "gang_code", columns=["gang_name"])
    warrant = Entity("warrants", "hasactivefelonywarrant")
    birthplace = build_place_entity("birthplaces", "birth_city", "birth_state")
    home = build_place_entity("homes", "address_streetnumber", "address_zip")
    edges = [
        Edge("member_of", person, gang),
        Edge("has_member", gang, person),
        Edge("lived_in", person, home, bidirectional=True),
        Edge("born_in", person, birthplace),
        Edge("has_warrant", person, warrant),
    ]
    return GraphMapping(
        "gangs", [person, roster_entry, gang, warrant, birthplace, home, *edges]
    )


def mugshot_mapping() -> GraphMapping:
    """Build the mapping that adds an image digest as a property of a person."""
    return GraphMapping(
        "mugshots",
        [Entity("people", "xref", columns=["mugshot"]), Entity(MUGSHOT_ROSTER, "xref")],
    )
