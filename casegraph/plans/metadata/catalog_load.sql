WITH lists AS (
    SELECT *, unnest(['member', 'key', 'src', 'dst', 'contact', 'type']) AS relation,
           unnest([[m.fqn FOR m IN members], key_fqns, src, dst, contacts, list_distinct([refers_to])]) AS items
    FROM catalog_entries WHERE entry_kind <> 'mapping'
), listed AS (
    SELECT *, generate_subscripts(items, 1)::INTEGER AS position, unnest(items) AS written,
           entry_kind = 'properties' AND relation = 'member' AS is_property
    FROM lists
)
SELECT
    entry_id, relation, position, module_name, entry_kind,
    lower(cleaned(entry_name)) AS owner,
    lower(cleaned(written)) AS item,
    CASE WHEN is_property THEN members[position].title END AS title,
    CASE WHEN is_property THEN datatype END AS datatype,
    CASE WHEN is_property THEN coalesce(pii, false) END AS pii,
    CASE WHEN is_property THEN coalesce(analyzer, 'STANDARD') END AS analyzer
FROM listed
