-- Kit-tab rows (rank 1) and complete products as one-unit kits (rank 2).
SELECT 1 AS sheet_rank, row_no, sku, descricao AS name, sku_dos_componentes AS kit_composition
FROM kit_sheet
UNION ALL
SELECT 2, row_no, sku, descricao, '1 ' || sku
FROM product_sheet
WHERE sku IS NOT NULL AND sku <> '' AND descricao IS NOT NULL AND descricao <> ''
