-- uses: named_entries
-- Each mapping with its set's type_name and that type's lists, which are null where they are not declared.
WITH sets AS (
    SELECT DISTINCT ON (module_name, name) * FROM named_entries WHERE entry_kind = 'entity_set' ORDER BY entry_id
), types AS (
    SELECT DISTINCT ON (module_name, name) * FROM named_entries
    WHERE entry_kind IN ('entity_type', 'association_type') ORDER BY entry_id
)
SELECT m.*, s.refers_to AS type_name, t.fqns AS type_fqns, t.key_fqns AS type_key, t.src AS type_src, t.dst AS type_dst,
       m.entry_id = min(m.entry_id) OVER (PARTITION BY m.module_name, m.name) AS owns_alias
FROM named_entries AS m
LEFT JOIN sets AS s ON s.module_name = m.module_name AND s.name = m.refers_to
LEFT JOIN types AS t ON t.module_name = m.module_name AND t.name = s.refers_to
WHERE m.entry_kind = 'mapping'
