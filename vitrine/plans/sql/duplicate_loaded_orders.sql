-- Stored lines equal to another line in every column but id; the smallest id is the original.
WITH g AS (
    SELECT *, min(id) OVER (PARTITION BY order_id, order_date, customer_id, status, payment_method,
        kit_sku, quantity, total_value, total_product, total_shipment, coupom_code, coupom_value,
        delivery_state, utm_source, utm_medium, utm_campaign, transaction_installments,
        transaction_value) AS duplicate_of_id
    FROM warehouse_lines
)
SELECT id, order_id, duplicate_of_id FROM g WHERE id <> duplicate_of_id
