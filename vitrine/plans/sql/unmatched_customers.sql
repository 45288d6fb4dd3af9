-- Tax ids on paid order lines that match no stored customer exactly, with line counts.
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
)
SELECT l.cpf, count(*) AS line_count
FROM lines l LEFT JOIN warehouse_customers c ON l.cpf = c.cpf
WHERE c.id IS NULL
GROUP BY l.cpf
