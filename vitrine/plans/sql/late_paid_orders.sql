-- Paid orders of a window carried by some fetch but not by the window's first fetch.
WITH pages AS (
    SELECT DISTINCT fetch_id, batch_start, batch_end, page_no, fetched_at, body FROM order_pages
), fetch_time AS (
    SELECT batch_start, batch_end, fetch_id, min(fetched_at) AS fetch_at FROM pages GROUP BY ALL
), first_fetch AS (
    SELECT batch_start, batch_end, arg_min(fetch_id, (fetch_at, fetch_id)) AS first_id,
           min(fetch_at) AS first_at
    FROM fetch_time GROUP BY ALL
), valid AS (
    SELECT *, json_extract(body, '$.data[*]') AS d FROM pages WHERE json_valid(body)
), o AS (
    SELECT fetch_id, batch_start, batch_end, fetched_at, unnest(d) AS o FROM valid
), paid AS (
    SELECT fetch_id, batch_start, batch_end, fetched_at,
           TRY_CAST(json_extract_string(o, '$.number') AS BIGINT) AS number
    FROM o
    WHERE json_extract_string(o, '$.status.data.name') = 'paid'
      AND json_type(o, '$.number') IN ('BIGINT', 'UBIGINT')
)
SELECT p.number AS order_id, p.batch_start, p.batch_end, min(p.fetched_at) AS first_seen_at,
       any_value(f.first_at) AS window_first_fetch_at
FROM paid p JOIN first_fetch f USING (batch_start, batch_end)
GROUP BY p.number, p.batch_start, p.batch_end
HAVING NOT bool_or(p.fetch_id = f.first_id)
