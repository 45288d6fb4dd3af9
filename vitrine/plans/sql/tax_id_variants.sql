-- Tax ids written in several forms, grouped by their digits.
WITH pages AS (
    SELECT DISTINCT fetch_id, batch_start, batch_end, page_no, fetched_at, body FROM order_pages
), valid AS (
    SELECT *, json_extract(body, '$.data[*]') AS d FROM pages WHERE json_valid(body)
), o AS (
    SELECT unnest(d) AS o FROM valid
), lines AS (
    SELECT json_extract_string(o, '$.customer.data.cpf') AS cpf,
           unnest(json_extract(o, '$.spreadsheet.data[*]')) AS line
    FROM o WHERE json_extract_string(o, '$.status.data.name') = 'paid'
), vals AS (
    SELECT cpf, 1 AS is_line, NULL::BIGINT AS id FROM lines WHERE cpf IS NOT NULL
    UNION ALL
    SELECT cpf, 0, id FROM warehouse_customers WHERE cpf IS NOT NULL
), d AS (
    SELECT *, regexp_replace(cpf, '[^0-9]', '', 'g') AS digits FROM vals
)
SELECT digits, list_sort(list_distinct(list(cpf))) AS variants, sum(is_line)::BIGINT AS line_count,
       coalesce(list_sort(list_distinct(list(id) FILTER (WHERE id IS NOT NULL))), []::BIGINT[]) AS stored_ids
FROM d WHERE digits <> ''
GROUP BY digits
HAVING count(DISTINCT cpf) >= 2
