-- uses: named_entries, catalog_ensure
WITH ranked AS (
    SELECT named_entries.*, row_number() OVER (ORDER BY named_entries.module_name <> 'installed', entry_id) AS place,
           coalesce([lower(trimmed(k)) FOR k IN written.key_fqns IF k IS NOT NULL], []) AS type_key
    FROM named_entries JOIN catalog_entries AS written USING (entry_id)
), sets AS (
    SELECT name, arg_min(refers_to, place) AS type_name FROM ranked
    WHERE entry_kind = 'entity_set' AND name <> '' GROUP BY name
), types AS (
    SELECT name, arg_min(type_key, place) AS type_key FROM ranked
    WHERE entry_kind IN ('entity_type', 'association_type') AND name <> '' GROUP BY name
), properties AS (
    SELECT property, arg_min(coalesce(datatype, ''), place) AS datatype
    FROM (SELECT unnest(fqns) AS property, datatype, place FROM ranked WHERE entry_kind = 'properties')
    GROUP BY property
), source_rows AS (
    SELECT 1 AS table_no, row_id, to_json(t)::MAP(VARCHAR, VARCHAR) AS cells FROM jail_bookings AS t
    UNION ALL SELECT 2, row_id, to_json(t)::MAP(VARCHAR, VARCHAR) FROM jail_charges AS t
    UNION ALL SELECT 3, row_id, to_json(t)::MAP(VARCHAR, VARCHAR) FROM police_arrests AS t
    UNION ALL SELECT 4, row_id, to_json(t)::MAP(VARCHAR, VARCHAR) FROM health_visits AS t
), layouts AS (
    SELECT 1 AS table_no, list(column_name) AS header FROM (DESCRIBE jail_bookings)
    UNION ALL SELECT 2, list(column_name) FROM (DESCRIBE jail_charges)
    UNION ALL SELECT 3, list(column_name) FROM (DESCRIBE police_arrests)
    UNION ALL SELECT 4, list(column_name) FROM (DESCRIBE health_visits)
), modules AS (
    SELECT module_name, flatten(list(columns_read)) AS wanted FROM named_entries
    WHERE entry_kind = 'mapping' GROUP BY module_name
), module_tables AS (
    SELECT DISTINCT ON (module_name) module_name, table_no, header FROM modules, layouts
    ORDER BY len(list_intersect(wanted, header)) DESC, table_no
), mappings AS (
    SELECT m.*, table_no, type_name, type_key, type_key IS NOT NULL AND list_has_all(header, columns_read) AS declared,
           m.entry_id = min(m.entry_id) OVER (PARTITION BY module_name, m.name) AS owns_alias
    FROM named_entries AS m JOIN module_tables USING (module_name)
    LEFT JOIN sets ON sets.name = m.refers_to LEFT JOIN types ON types.name = type_name
    WHERE entry_kind = 'mapping'
), entities AS (
    FROM (SELECT *, [columns_read[list_position(fqns, nullif(k, ''))] FOR k IN type_key] AS key_cells FROM mappings)
    WHERE declared AND len(src) = 0 AND len(key_cells) > 0 AND list_count(key_cells) = len(key_cells)
), usable AS (
    SELECT entry_id, table_no, fqns, columns_read, key_cells, []::VARCHAR[] AS target_cells FROM entities
    UNION ALL
    SELECT e.entry_id, e.table_no, e.fqns, e.columns_read, s.key_cells, t.key_cells
    FROM mappings AS e
    JOIN entities AS s ON s.module_name = e.module_name AND s.name = nullif(e.src[1], '') AND s.owns_alias
    JOIN entities AS t ON t.module_name = e.module_name AND t.name = nullif(e.dst[1], '') AND t.owns_alias
    WHERE e.declared
), made AS (
    SELECT entry_id, array_to_string(own, '|') AS id, array_to_string(other, '|') AS target, fqns, held
    FROM (SELECT entry_id, fqns, [cleaned(cells[c]) FOR c IN key_cells] AS own,
                 [cleaned(cells[c]) FOR c IN target_cells] AS other, [cleaned(cells[c]) FOR c IN columns_read] AS held
          FROM usable JOIN source_rows USING (table_no))
    WHERE list_count(own) = len(own) AND list_count(other) = len(other)
), misfits AS (
    SELECT DISTINCT entry_id, id, target, property, written
    FROM (SELECT entry_id, id, target, unnest(fqns) AS property, unnest(held) AS written FROM made)
    JOIN properties USING (property)
    WHERE written IS NOT NULL AND property <> '' AND CASE datatype
        WHEN 'int16' THEN try_cast(integer_text(written) AS SMALLINT) IS NULL
        WHEN 'int32' THEN try_cast(integer_text(written) AS INTEGER) IS NULL
        WHEN 'int64' THEN try_cast(integer_text(written) AS BIGINT) IS NULL
        WHEN 'double' THEN decimal_of(written) IS NULL
        WHEN 'boolean' THEN flag_of(written) IS NULL
        WHEN 'date' THEN iso_date(written) IS NULL
        WHEN 'guid' THEN guid_of(written) IS NULL
        ELSE false END
), conflicts AS (
    SELECT module_name, list(catalog_ensure.name) AS disputed FROM catalog_ensure JOIN named_entries USING (entry_id)
    WHERE action = 'conflict' GROUP BY module_name
)
SELECT
    entry_id,
    nullif(refers_to, '') AS set_name,
    entry_id IN (SELECT entry_id FROM usable) AS loaded,
    list_sort(list_intersect([refers_to, coalesce(type_name, '')] || fqns, coalesce(disputed, []))) AS clashes,
    (SELECT count(DISTINCT (id, target)) FROM made WHERE made.entry_id = m.entry_id) AS items,
    (SELECT min(id) FROM made WHERE made.entry_id = m.entry_id) AS first_id,
    (SELECT count(*) FROM misfits WHERE misfits.entry_id = m.entry_id) AS rejected
FROM mappings AS m LEFT JOIN conflicts USING (module_name)
