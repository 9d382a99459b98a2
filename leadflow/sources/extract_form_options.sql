WITH sel AS (
    SELECT page_id, unnest(regexp_extract_all(html, '(?is)<select\b[^>]*\bname\s*=\s*["'']clinic_choice["''][^>]*>(.*?)</select\s*>', 1)) AS body
    FROM form_pages
),
opts AS (
    SELECT page_id, list_filter(flatten(list(regexp_extract_all(body, '(?is)<option\b[^>]*?\bvalue\s*=\s*"([^"]*)"', 1))),
                                lambda v: NOT regexp_full_match(v, '\s*')) AS vals
    FROM sel GROUP BY page_id
)
SELECT page_id, CAST(unnest(range(0, len(vals))) AS INTEGER) AS position, unnest(vals) AS label FROM opts
