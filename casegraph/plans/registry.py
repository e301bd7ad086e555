"""Registry of all batch jobs, keyed by their CLI name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from casegraph.plans.courts import cases, justice, prosecutor, trace
from casegraph.plans.dispatch import (
    call_map,
    calls,
    county,
    fields,
    history,
    locations,
    organisations,
    timers,
)
from casegraph.plans.health import assessments, visits
from casegraph.plans.health import exports as health_exports
from casegraph.plans.jail import encounters, intake, photos
from casegraph.plans.jail import loads as jail_loads
from casegraph.plans.jail import tables as jail_tables
from casegraph.plans.linking import (
    health_jail,
    learned,
    name_index,
    names,
    people,
    person_index,
    timeline,
    unlabelled,
)
from casegraph.plans.metadata import catalogs, declared_loads, shared_loads, typed_loads
from casegraph.plans.open_data import arrests, places, rosters
from casegraph.plans.police import exports as police_exports
from casegraph.plans.police import logs, races, suspects, town
from casegraph.plans.quality import deliveries, folders, references, run_metrics
from casegraph.plans.quality import loads as load_checks
from casegraph.plans.sheriff import cleaning, connections
from casegraph.plans.sheriff import loads as sheriff_loads

Job = Callable[..., DataFrame]

JOBS_BY_AREA: dict[str, list[Job]] = {
    "jail": [
        jail_loads.county_jail_run,
        jail_loads.jail_bookings_graph,
        jail_loads.jail_charges_graph,
        jail_loads.jail_graph_integrity,
        encounters.officer_encounters_load,
        photos.jail_photos_attach,
        photos.photo_index_audit,
        intake.jail_intake_graph,
        jail_tables.officer_role_merge,
        jail_tables.date_columns_standardize,
        jail_tables.trial_sample,
    ],
    "sheriff": [
        sheriff_loads.sheriff_records_run,
        sheriff_loads.gang_members_graph,
        sheriff_loads.cad_calls_graph,
        sheriff_loads.custody_graph,
        sheriff_loads.image_folder_to_csv,
        sheriff_loads.mugshots_upsert,
        cleaning.cad_export_clean,
        cleaning.cad_related_expand,
        cleaning.custody_export_clean,
        cleaning.gang_export_clean,
        cleaning.street_address_parts,
        connections.graph_shortest_paths,
    ],
    "police": [
        police_exports.police_arrests_graph,
        police_exports.arrest_exports_upsert,
        police_exports.arrest_set_versions,
        police_exports.composite_entity_ids,
        suspects.city_suspects_graph,
        suspects.sheriff_arrests_load,
        logs.police_logs_run,
        logs.arrest_log_graph,
        logs.arrestee_fields_parse,
        logs.charge_text_parse,
        logs.incident_log_upsert,
        town.town_police_graph,
        races.race_codes_decode,
    ],
    "courts": [
        cases.court_cases_graph,
        cases.court_charges_upsert,
        prosecutor.prosecutor_cases_load,
        justice.justice_star_graph,
        trace.arrest_to_court_trace,
    ],
    "health": [
        visits.health_visits_graph,
        assessments.user_function_mapping,
        health_exports.catalog_conform,
        health_exports.pii_redact,
    ],
    "open data": [
        arrests.state_arrests_load,
        arrests.stolen_vehicles_load,
        arrests.shelter_arrests_load,
        rosters.service_calls_load,
        rosters.city_jail_load,
        rosters.city_jail_rows_load,
        rosters.county_roster_load,
        rosters.people_registry_load,
        places.airports_load,
        places.airport_files_load,
        places.address_geocode,
        places.address_interpolate,
    ],
    "quality": [
        deliveries.csv_feed_validation,
        deliveries.source_scaffold_profile,
        deliveries.candidate_keys_discover,
        references.shared_keys_discover,
        folders.csv_folder_load,
        run_metrics.load_run_metrics,
        load_checks.load_reconciliation_report,
        load_checks.approx_key_profile,
        load_checks.dangling_edges,
    ],
    "catalogue": [
        catalogs.catalog_load,
        catalogs.catalog_ensure,
        catalogs.catalog_merge,
        catalogs.mapping_validate,
        declared_loads.catalog_driven_load,
        declared_loads.typed_entity_table,
        shared_loads.shared_catalog_run,
        typed_loads.checked_datatypes_load,
    ],
    "linking": [
        health_jail.link_health_jail_exact,
        health_jail.link_health_jail_fuzzy,
        unlabelled.link_health_jail_unlabelled,
        people.person_identity_clusters,
        people.master_person_index,
        person_index.person_index_incremental,
        person_index.person_index_update,
        timeline.person_contact_timeline,
        learned.link_dispatch_jail_learned,
        names.link_names_approx,
        names.phonetic_name_index,
        names.sound_alike_search,
        name_index.metaphone_name_index,
        name_index.logged_name_searches,
    ],
}
JOBS = {job.__name__: job for jobs in JOBS_BY_AREA.values() for job in jobs}
