-- Orders whose creation date (read as UTC) falls outside their page's window, or is unreadable.
WITH pages AS (
    SELECT DISTINCT fetch_id, batch_start, batch_end, page_no, fetched_at, body FROM order_pages
), valid AS (
    SELECT *, json_extract(body, '$.data[*]') AS d FROM pages WHERE json_valid(body)
), o AS (
    SELECT fetch_id, page_no, batch_start, batch_end,
           unnest(d) AS o, generate_subscripts(d, 1) - 1 AS order_pos
    FROM valid
), t AS (
    SELECT *, json_extract_string(o, '$.created_at.date') AS created_at,
           CAST(try_strptime(json_extract_string(o, '$.created_at.date'),
                             ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) AS DATE) AS d
    FROM o
)
SELECT fetch_id, page_no, CAST(order_pos AS INTEGER) AS order_pos,
       CASE WHEN json_type(o, '$.number') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract_string(o, '$.number') AS BIGINT) END AS number,
       created_at, batch_start, batch_end
FROM t
WHERE d IS NULL OR d < batch_start OR d > batch_end
