-- One row per line item of every order of every distinct valid page.
WITH pages AS (
    SELECT DISTINCT fetch_id, batch_start, batch_end, page_no, fetched_at, body FROM order_pages
), valid AS (
    SELECT *, json_extract(body, '$.data[*]') AS d FROM pages WHERE json_valid(body)
), o AS (
    SELECT fetch_id, page_no, unnest(d) AS o, generate_subscripts(d, 1) - 1 AS order_pos FROM valid
), l AS (
    SELECT fetch_id, page_no, order_pos,
           CASE WHEN json_type(o, '$.number') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract_string(o, '$.number') AS BIGINT) END AS order_id,
           json_extract(o, '$.spreadsheet.data[*]') AS ls
    FROM o
), x AS (
    SELECT fetch_id, page_no, order_pos, order_id, unnest(ls) AS line,
           generate_subscripts(ls, 1) - 1 AS line_pos
    FROM l
)
SELECT fetch_id, page_no, CAST(order_pos AS INTEGER) AS order_pos, CAST(line_pos AS INTEGER) AS line_pos,
       order_id,
       json_extract_string(line, '$.sku') AS kit_sku,
       json_extract_string(line, '$.product') AS kit_name,
       CASE WHEN json_type(line, '$.quantity') IN ('BIGINT', 'UBIGINT', 'VARCHAR')
                 AND regexp_full_match(json_extract_string(line, '$.quantity'), '-?[0-9]+')
            THEN TRY_CAST(json_extract_string(line, '$.quantity') AS INTEGER) END AS quantity
FROM x
