-- One row per order of each distinct landed page whose body is valid JSON.
WITH pages AS (
    SELECT DISTINCT fetch_id, batch_start, batch_end, page_no, fetched_at, body FROM order_pages
), valid AS (
    SELECT *, json_extract(body, '$.data[*]') AS d FROM pages WHERE json_valid(body)
), o AS (
    SELECT fetch_id, page_no, batch_start, batch_end, fetched_at,
           unnest(d) AS o, generate_subscripts(d, 1) - 1 AS order_pos
    FROM valid
)
SELECT fetch_id, page_no, CAST(order_pos AS INTEGER) AS order_pos, batch_start, batch_end, fetched_at,
       CASE WHEN json_type(o, '$.number') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract_string(o, '$.number') AS BIGINT) END AS number,
       json_extract_string(o, '$.created_at.date') AS created_at,
       json_extract_string(o, '$.status.data.name') AS status,
       CAST(coalesce(json_array_length(o, '$.spreadsheet.data'), 0) AS INTEGER) AS line_count
FROM o
