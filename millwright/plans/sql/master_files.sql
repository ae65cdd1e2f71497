-- The master files with their records, which are null unless the body is one JSON array of objects.
WITH parsed AS (
    SELECT file_id, site, delivered_at, file_name, CASE WHEN json_valid(body) THEN body::JSON END AS document,
           regexp_replace(body, '"([^"\\]|\\.)*"', '""', 'g') AS outside_strings
    FROM metadata_files
    WHERE file_name IN ('location.json', 'sku.json', 'tag.json')
),
arrays AS (
    -- DuckDB also accepts trailing commas, NaN and infinities, which are not JSON.
    SELECT *, CASE WHEN json_type(document) = 'ARRAY' AND NOT regexp_matches(outside_strings, '(?i),\s*[\]}]|nan|inf')
                   THEN json_extract(document, '$[*]') END AS elements
    FROM parsed
)
SELECT file_id, site, delivered_at, file_name,
       CASE WHEN len([e FOR e IN elements IF json_type(e) IS DISTINCT FROM 'OBJECT']) = 0 THEN elements END AS records
FROM arrays
