"""Graph mappings for jail booking and charge rows. Both write to the ``bookings`` entity set."""

from pyspark.sql import Column
from pyspark.sql.functions import lit

from casegraph.functions.dates import parse_date, us_date
from casegraph.functions.names import Name, split_surname_first
from casegraph.functions.text import any_non_blank
from casegraph.operators.graph import Edge, Entity, GraphMapping
from casegraph.sources.schemas import OFFICER_ROLES, TABLES, span

_BOOKING_COLUMNS = TABLES["jail_bookings"].names
_CHARGE_COLUMNS = TABLES["jail_charges"].names


def _name(cell: str) -> Name:
    """Parse a surname-first jail name. A single character after the comma is treated as a typo, not a given name."""
    return split_surname_first(cell, min_length=2)


def _parse_charge_date(cell: str) -> Column:
    return parse_date(cell, "dd-MMM-yy")


def _officer(role: str) -> Entity:
    """Build the officer entity for a role. An entirely blank role, common for transport, is not an error."""
    id_col = f"{role}_officer_id"
    badge_col = f"{role}_badge"
    name_col = f"{role}_officer"
    name = _name(name_col)
    return Entity(
        "officers",
        id_col,
        derived={
            "role": lit(role.capitalize()),
            "badge": badge_col,
            "surname": name.surname,
            "given": name.given,
        },
        when=any_non_blank(id_col, badge_col, name_col),
    )


def booking_mapping() -> GraphMapping:
    """Map a booking row to its subject, booking, jail record and the officers in four roles."""
    name = _name("jname")
    subject = Entity(
        "subjects",
        "mni_no",
        columns=span(_BOOKING_COLUMNS, "dob", "ohair"),
        parsed={"dob": us_date},
        derived={
            "surname": name.surname,
            "given": name.given,
            "middle": name.first_middle,
        },
    )
    booking = Entity(
        "bookings",
        "jail_id",
        columns=span(_BOOKING_COLUMNS, "jailrecordid", "how_rel"),
        parsed=dict.fromkeys(
            span(_BOOKING_COLUMNS, "arrest_date", "est_rel_date"), us_date
        ),
    )
    record = Entity(
        "records", "jailrecordid", columns=span(_BOOKING_COLUMNS, "caution", "remarks")
    )
    officers = [_officer(role) for role in OFFICER_ROLES]
    edges = [
        *(Edge("interacted_with", subject, officer) for officer in officers),
        Edge("booked_in", subject, booking),
        Edge("details_of", record, booking),
    ]
    return GraphMapping("jail_bookings", [subject, booking, record, *officers, *edges])


def charge_mapping() -> GraphMapping:
    """Map a charge row to its charge, offence and sentence, plus extra properties of the referenced booking."""

    def build_charge_entity(set_name: str, first_col: str, last_col: str) -> Entity:
        columns = span(_CHARGE_COLUMNS, first_col, last_col)
        date_parsers = {
            name: _parse_charge_date for name in columns if name.endswith("date")
        }
        return Entity(set_name, "charge_id", columns=columns, parsed=date_parsers)

    booking = Entity(
        "bookings",
        "jail_id",
        columns=["how_rel"],
        parsed={"est_rel_date": ("exp_release_date", _parse_charge_date)},
        derived={"arrest_agency": "arresting_agency"},
    )
    charge = build_charge_entity("charges", "charge", "release_date")
    offense = build_charge_entity("offenses", "off_date", "warr_no")
    sentence = build_charge_entity("sentences", "sentencedays", "entrydate")
    edges = [
        Edge("appears_in", charge, booking),
        Edge("results_in", offense, charge),
        Edge("leads_to", charge, sentence),
    ]
    return GraphMapping("jail_charges", [booking, charge, offense, sentence, *edges])
