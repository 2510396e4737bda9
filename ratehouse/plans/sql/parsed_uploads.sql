-- Each upload with its JSON type, which is null unless the payload is strict JSON. DuckDB also
-- takes trailing commas, NaN and Infinity, so the text outside strings is searched for those.
SELECT *,
       CASE WHEN json_valid(payload) AND NOT regexp_matches(
                regexp_replace(payload, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf')
            THEN json_type(payload) END AS json_kind
FROM raw_files
