-- The catalogue's entries with every name trimmed and in lower case, '' for null and [] for a null list.
SELECT
    entry_id, module_name, entry_kind, pii,
    lower(trimmed(datatype)) AS datatype,
    lower(trimmed(coalesce(entry_name, ''))) AS name,
    lower(trimmed(coalesce(refers_to, ''))) AS refers_to,
    coalesce([lower(trimmed(coalesce(m.fqn, ''))) FOR m IN members], []) AS fqns,
    coalesce([lower(trimmed(coalesce(m.source_column, ''))) FOR m IN members], []) AS columns_read,
    coalesce([lower(trimmed(coalesce(k, ''))) FOR k IN key_fqns], []) AS key_fqns,
    coalesce([lower(trimmed(coalesce(s, ''))) FOR s IN src], []) AS src,
    coalesce([lower(trimmed(coalesce(d, ''))) FOR d IN dst], []) AS dst
FROM catalog_entries
