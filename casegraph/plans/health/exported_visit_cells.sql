-- uses: mapped_visit_cells
-- The cells that pii_redact exports, each with the text that a token must stand for.
SELECT row_id, source_column, bool_or(coalesce(pii, true)) AS personal, written
FROM mapped_visit_cells WHERE written <> '' GROUP BY ALL
