-- uses: named_entries
WITH disputed AS (
    SELECT fqn FROM (SELECT unnest(fqns) AS fqn, datatype FROM named_entries WHERE entry_kind = 'properties')
    GROUP BY fqn HAVING count(DISTINCT nullif(datatype, '')) > 1
), types AS (
    SELECT entry_id, module_name, entry_kind, name, [f FOR f IN fqns IF f <> ''] AS fqns,
           [s FOR s IN src IF s <> ''] AS src, [d FOR d IN dst IF d <> ''] AS dst,
               [k FOR k IN key_fqns IF k <> ''] AS own_key
    FROM named_entries WHERE entry_kind IN ('entity_type', 'association_type') AND name <> ''
), merged AS (
    SELECT entry_kind, name, count(DISTINCT module_name) AS modules,
           list_sort(list_distinct(flatten(list(fqns)))) AS properties,
           list_sort(list_distinct(flatten(list(src)))) AS src,
           list_sort(list_distinct(flatten(list(dst)))) AS dst,
           first(own_key ORDER BY entry_id) AS key_fqns,
           count(DISTINCT own_key) > 1 AS key_conflict
    FROM types GROUP BY entry_kind, name
)
SELECT *, coalesce((SELECT list(fqn ORDER BY fqn) FROM disputed WHERE list_contains(properties, fqn)),
    []) AS datatype_conflicts
FROM merged
