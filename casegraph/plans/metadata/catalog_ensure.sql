WITH written AS (
    SELECT entry_id, module_name, 'property' AS kind, unnest(members).fqn AS name, [datatype] AS parts
    FROM catalog_entries WHERE entry_kind = 'properties'
    UNION ALL
    SELECT entry_id, module_name, entry_kind, entry_name, if(entry_kind = 'entity_set', [refers_to], key_fqns)
    FROM catalog_entries WHERE entry_kind IN ('entity_type', 'association_type', 'entity_set')
), declared AS (
    SELECT DISTINCT entry_id, module_name, kind, lower(trimmed(name)) AS name,
           coalesce(array_to_string([lower(trimmed(p)) FOR p IN parts IF p IS NOT NULL], ','), '') AS definition
    FROM written WHERE trimmed(name) <> ''
), compared AS (
    SELECT *, first(entry_id) OVER rivals AS stored_entry_id, first(definition) OVER rivals AS stored_definition
    FROM declared
    WINDOW rivals AS (PARTITION BY kind, name ORDER BY module_name <> 'installed', entry_id)
)
SELECT entry_id, name, kind, definition, stored_entry_id, stored_definition,
       CASE WHEN entry_id = stored_entry_id THEN 'created' WHEN definition = stored_definition THEN 'exists'
            ELSE 'conflict' END AS action
FROM compared WHERE module_name <> 'installed'
