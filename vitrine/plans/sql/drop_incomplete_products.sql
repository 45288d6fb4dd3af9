-- Product-tab rows with a non-empty SKU and name, values unchanged.
SELECT row_no, sku, descricao AS name
FROM product_sheet
WHERE sku IS NOT NULL AND sku <> '' AND descricao IS NOT NULL AND descricao <> ''
