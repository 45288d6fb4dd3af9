-- Distinct SKUs by the cell rule: strip, drop blanks, split at commas,
-- keep pieces over two characters, drop one leading digit.
WITH catalog AS (
    SELECT sku_dos_componentes AS c FROM kit_sheet
    UNION ALL
    SELECT '1 ' || sku FROM product_sheet
    WHERE sku IS NOT NULL AND sku <> '' AND descricao IS NOT NULL AND descricao <> ''
), stripped AS (
    SELECT regexp_replace(c,
        '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$',
        '', 'g') AS c
    FROM catalog WHERE c IS NOT NULL
), pieces AS (
    SELECT unnest(string_split(replace(c, ' ', ''), ',')) AS p FROM stripped
)
SELECT DISTINCT regexp_replace(p, '^[0-9]', '') AS sku FROM pieces WHERE length(p) > 2
