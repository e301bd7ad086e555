-- uses: named_entries, resolved_mappings
WITH used AS (SELECT *, unnest(fqns) AS fqn FROM resolved_mappings),
declared AS (SELECT module_name, unnest(fqns) AS fqn FROM named_entries WHERE entry_kind = 'properties'),
ends AS (
    SELECT entry_id, module_name, 'bad_src' AS problem, unnest(src) AS name, type_src AS allowed FROM resolved_mappings
    UNION ALL SELECT entry_id, module_name, 'bad_dst', unnest(dst), type_dst FROM resolved_mappings
)
SELECT entry_id, 'undeclared_property' AS problem, fqn AS detail, module_name
FROM used ANTI JOIN declared USING (module_name, fqn)
UNION SELECT entry_id, 'unknown_alias', name, module_name
FROM ends ANTI JOIN resolved_mappings USING (module_name, name)
UNION SELECT entry_id, 'unknown_set', refers_to, module_name FROM resolved_mappings WHERE type_name IS NULL
UNION
SELECT entry_id, 'unknown_type', type_name, module_name FROM resolved_mappings
WHERE type_name IS NOT NULL AND type_fqns IS NULL
UNION SELECT entry_id, 'not_in_type', fqn, module_name FROM used WHERE NOT list_contains(type_fqns, fqn)
UNION
SELECT entry_id, 'unmapped_key', part, module_name FROM (SELECT *, unnest(type_key) AS part FROM resolved_mappings)
WHERE NOT list_contains(fqns, part)
UNION
SELECT e.entry_id, problem, name, module_name FROM ends AS e JOIN resolved_mappings AS a USING (module_name, name)
WHERE a.owns_alias AND a.type_fqns IS NOT NULL AND NOT list_contains(allowed, a.type_name)
