"""Test each graph job against hand-computed expected facts. All records are synthetic."""

from collections import Counter

import pytest

from casegraph.plans.registry import JOBS


def entity(set_name, entity_id, properties=None, target=None, **kwargs):
    """Build the expected fact rows for an entity. Pass a list for a multi-valued property."""
    normalized = {
        name: v if isinstance(v, list) else [v]
        for name, v in {**(properties or {}), **kwargs}.items()
    }
    pairs = [
        (None, None),
        *((name, value) for name, values in normalized.items() for value in values),
    ]
    return [(set_name, entity_id, target, *pair) for pair in pairs]


def edge(set_name, source, target, **properties):
    return entity(set_name, source, properties, target)


@pytest.fixture
def assert_facts(spark, source):
    def assert_job_facts(job, *fact_lists):
        actual = Counter(map(tuple, JOBS[job](spark, source.path).collect()))
        expected = Counter(sum(fact_lists, []))
        assert (list(actual - expected), list(expected - actual)) == ([], [])

    return assert_job_facts


def test_jail_bookings(source, assert_facts):
    officers = {
        "arrest_officer_id": "o",
        "arrest_officer": "LEE,A",
        "search_officer_id": "o",
        "search_badge": "12",
    }
    bookings = [
        {
            "mni_no": "m",
            "jail_id": "b",
            "jname": "DOE, JO K L",
            "dob": "2/30/1980",
            "date_in": "1/2/2017",
            **officers,
        },
        {
            "mni_no": " ",
            "jail_id": "c",
            "jailrecordid": "r",
            "remarks": "calm",
            "release_officer": "NO, ID",
        },
    ]
    source.table("jail_bookings", bookings)
    assert_facts(
        "jail_bookings_graph",
        entity("subjects", "m", surname="DOE", given="JO", middle="K"),
        entity("bookings", "b", date_in="2017-01-02"),
        entity("bookings", "c", jailrecordid="r"),
        entity("records", "r", remarks="calm"),
        entity("officers", "o", role=["Arrest", "Search"], surname="LEE", badge="12"),
        edge("interacted_with", "m", "o"),
        edge("booked_in", "m", "b"),
        edge("details_of", "r", "c"),
    )


def test_jail_charges(source, assert_facts):
    charges = [
        {
            "charge_id": "c",
            "jail_id": "b",
            "charge": "THEFT",
            "exp_release_date": "02-jAN-29",
            "off_date": "2-Jan-17",
        },
        {"charge_id": "c", "charge": "FRAUD", "entrydate": "02-Jan-30"},
        {"charge_id": "", "jail_id": "b", "arresting_agency": "ELM", "charge": "lost"},
    ]
    source.table("jail_charges", charges)
    assert_facts(
        "jail_charges_graph",
        entity("bookings", "b", est_rel_date="2029-01-02", arrest_agency="ELM"),
        entity("charges", "c", charge=["THEFT", "FRAUD"]),
        entity("offenses", "c"),
        entity("sentences", "c", entrydate="1930-01-02"),
        edge("appears_in", "c", "b")
        + edge("results_in", "c", "c")
        + edge("leads_to", "c", "c"),
    )


def test_jail_intake_ignores_unknown_codes_and_blank_addresses(source, assert_facts):
    source.feed(
        "intake",
        "1,,,,,,,1/2/30,HSP,1 A St,,ZA,,d,,,,  /  /  ,",
        "2,,,,,,,,HISPANIC,, ,,,,,,,,",
    )
    assert_facts(
        "jail_intake_graph",
        entity("suspects", "1", dt_ob="1930-01-02", sex="M", ethnicity="hispanic"),
        entity("suspects", "2", sex="M"),
        entity("addresses", "1 A St null, ZA null", addr="1 A St", state="ZA"),
        entity("bookings", "d"),
        edge("booked_in", "1", "d"),
        edge("lives_at", "1", "1 A St null, ZA null"),
    )


def test_sheriff_calls(source, assert_facts):
    source.feed("cad", '1,e,"2, ,1",12 OAK ST [rear],4,Shop,9,', ",f,,,,lost,Z,NOISE")
    address = {
        "street_number": "12",
        "street_name": "OAK ST",
        "street_suffix": "ST",
        "apt": "4",
    }
    assert_facts(
        "cad_calls_graph",
        entity("people", "1") + entity("people", "2"),
        entity("calls", "e", how_received="E911 SYSTEM"),
        entity("calls", "f", call_type="NOISE"),
        entity("locations", "12|OAK ST|ST|4", address, place_name="rear], Shop"),
        edge("subject_in", "1", "e")
        + edge("related_to", "1", "e")
        + edge("related_to", "2", "e"),
        edge("occurred_at", "e", "12|OAK ST|ST|4"),
    )


def test_sheriff_custody(source, assert_facts):
    source.feed(
        "custody",
        "1,9,,,1/2/17 3:04,1,PC   1,,,,,1/3/17 0:00",
        ",8,,,1/2/17,,PC 2,,,,,",
    )
    released = "2017-01-03T00:00:00.000"
    assert_facts(
        "custody_graph",
        entity("people", "1"),
        entity("bookings", "9", booked="2017-01-02T03:04:00.000"),
        entity("bookings", "8"),
        entity(
            "charges",
            f"PC 1|{released}",
            charge_sequence="1",
            arrest_charge="PC 1",
            released=released,
        ),
        edge("was_booked", "1", "9"),
        edge("charge_in", f"PC 1|{released}", "9"),
    )


def test_gang_members(source, assert_facts):
    source.feed(
        "gangs",
        "1,NULL,Jo,,NULL,,,g,Oaks,NULL,ZA,12,,,,Elm,,,N",
        "2,,,,,,,NULL,lost,NULL,NULL,,,,,,,,",
    )
    assert_facts(
        "gang_members_graph",
        entity("people", "1", name_sur="NULL", name_given="Jo"),
        entity("people", "2"),
        entity("gangs", "g", gang_name="Oaks"),
        entity("warrants", "N"),
        entity("birthplaces", "|ZA", birth_state="ZA"),
        entity("homes", "12||||Elm||", address_streetnumber="12", address_city="Elm"),
        edge("member_of", "1", "g")
        + edge("has_member", "g", "1")
        + edge("has_warrant", "1", "N"),
        edge("lived_in", "1", "12||||Elm||") + edge("born_in", "1", "|ZA"),
    )


def test_police_arrests(source, assert_facts):
    arrest = {"agency": "ELM", "arrest_number": "1", "suspect_id": "1"}
    arrests = [
        {
            **arrest,
            "offense": "A",
            "arrestdate": "7/1/17 20:05",
            "incidentdate": "7/1/17",
            "dateofbirth": "1/2/45",
        },
        {**arrest, "offense": "B"},
        {"agency": "OAK", "arrest_number": "1"},
        {**arrest, "agency": " "},
    ]
    source.table("police_arrests", arrests)
    assert_facts(
        "police_arrests_graph",
        entity("suspects", "ELM-1", dateofbirth="1945-01-02"),
        entity(
            "arrests", "ELM-1", offense=["A", "B"], arrestdate="2017-07-02 02:05:00"
        ),
        entity("arrests", "OAK-1"),
        edge("arrested_in", "ELM-1", "ELM-1"),
    )


def test_city_suspects(source, assert_facts):
    source.feed(
        "city_police",
        "Suspect,1,Jo,,,,,1/2/1980,5,1/2/17,12:05:00 am,,,,,",
        " Suspect,2,,,,,,,6,,,,,,,",
    )
    assert_facts(
        "city_suspects_graph",
        entity("suspects", "Madison-1", FirstName="Jo", DOB="1980-01-02"),
        entity("arrests", "Madison-5", arrested="2017-01-02 06:05:00"),
        edge("arrested_in", "Madison-1", "Madison-5"),
    )


def test_arrest_log_ignores_unknown_codes(source, assert_facts):
    source.feed(
        "arrest_log",
        "\"DOE JR, JO K\",1980/1/2,MALE - HISPANIC,5'11'' - 180 LBS.,1,7,THEFT,,2017/3/12,2:30,A St|B St",
        '"ROE, AL",soon,FEMALE - HSP,,,,,,,,',
        '"POE, NO",,,,,,,,,,',
    )
    name = {
        "given": "JO",
        "middle": "K",
        "surname": "DOE",
        "suffixes": "JR",
        "DOB": "1980-01-02",
    }
    measurements = {"height_in": "71", "weight_lb": "180"}
    arrest = {
        "bookingnum": "7",
        "Charge": "THEFT",
        "arrest_address": "A St",
        "arrested": "2017-03-12 07:30:00",
    }
    assert_facts(
        "arrest_log_graph",
        entity(
            "suspects",
            "DOE JR, JO K 1980/1/2",
            name | measurements,
            sex="M",
            ethnicity="hispanic",
        ),
        entity("suspects", "ROE, AL soon", given="AL", surname="ROE", sex="F"),
        entity("addresses", "B St"),
        entity("incidents", "LPD-1", incident_address="B St"),
        entity("offenses", "LPD-7", Charge="THEFT"),
        edge("occurred_at", "LPD-1", "B St"),
        edge("arrested_in", "DOE JR, JO K 1980/1/2", "LPD-1", **arrest),
    )


def test_town_police_creates_address_when_all_address_fields_are_blank(
    source, assert_facts
):
    source.feed("town_arrests", "17-1-AR,,20170102,5,,,19801301,,I,,,,,T")
    source.feed("town_offenses", "17-1-OF,,,5,,,,,U,1,,Elm,,Victim")
    addresses = ("null null null, null", "1 null Elm, null")
    assert_facts(
        "town_police_graph",
        entity(
            "incidents",
            "17-1",
            casenum=["17-1-AR", "17-1-OF"],
            reporteddate="2017-01-02",
        ),
        entity("addresses", addresses[0]),
        entity("addresses", addresses[1], City="Elm"),
        entity("arrestees", "5", race="asian", persontype="Arrestee"),
        entity("involved", "5", persontype="Victim"),
        *(edge("occurred_at", "17-1", address) for address in addresses),
        edge("appears_in", "5", "17-1") + edge("involved_in", "5", "17-1"),
        edge("arrested_in", "5", "17-1", casenum="17-1-AR", TypeOfArrest="T"),
    )


def test_court_cases(source, assert_facts):
    source.feed("court_cases", "c,a,A B C,M,W,1/2/80,,", "d,,A B C,,W,1/2/80,,")
    source.feed("court_charges", "a,1/2/17,never,THEFT,,,,", "b,,,,,,,")
    person_id = "QSBCIEM=|TQ==|Vw==|MS8yLzgw"
    assert_facts(
        "court_cases_graph",
        entity(
            "defendants",
            person_id,
            Gender="M",
            Race="W",
            DOB="1980-01-02",
            given="A",
            middle="B",
            surname="C",
        ),
        entity("cases", "c", ATN="a") + entity("cases", "d"),
        entity("charges", "a", {"Incident Date": "2017-01-02"}, Description="THEFT")
        + entity("charges", "b"),
        edge("person_in", person_id, "c")
        + edge("charge_in", "a", "c")
        + edge("charged_with", "a", person_id),
    )


def test_justice_star(source, assert_facts):
    source.feed("justice", "1,,,,1/2/1980,1,,,1,,,1,,,1,,1,,30.9,7,LEE,7,LEA,,lost")
    edge_sets = ("arrested_in", "charged_with", "in_incident", "in_booking", "in_case")
    assert_facts(
        "justice_star_graph",
        entity("suspects", "1", BirthDate="1980-01-02"),
        entity("incidents", "1") + entity("charges", "1") + entity("bookings", "1"),
        entity("arrests", "1", ArrestingOfficerBadgeID="7", TranspOfficerBadgeID="7"),
        entity("cases", "1", SentenceTermDays="30"),
        entity("officers", "7", surname=["LEE", "LEA"]),
        *(edge(edge_set, "1", "1") for edge_set in edge_sets),
        edge("arrested_by", "1", "7") + edge("transported_by", "1", "7"),
    )


def test_health_visits(source, assert_facts):
    visits = [
        {
            "subject_id": "p",
            "visit_id": "v",
            "birthdate": "1980-13-01",
            "visitdate": "2017-01-02",
            "provider": "Lee",
        },
        {"subject_id": "p", "firstname": "Jo", "symptoms": "lost"},
        {"visit_id": "v", "temperature": "98,6", "age": "NA"},
    ]
    source.table("health_visits", visits)
    assert_facts(
        "health_visits_graph",
        entity("patients", "PERSON-p", firstname="Jo"),
        entity("admissions", "v", visitdate="2017-01-02", provider="Lee", age="NA"),
        entity(
            "assessments",
            "ASSESSMENT-v",
            visitdate="2017-01-02",
            provider="Lee",
            temperature="98,6",
        ),
        edge("appears_in", "PERSON-p", "v")
        + edge("visited_in", "PERSON-p", "ASSESSMENT-v"),
    )
