-- Shipment rows dated 2024-06-01 to 2024-06-30 inclusive.
SELECT * FROM shipments
WHERE CAST(date_generated AS DATE) BETWEEN DATE '2024-06-01' AND DATE '2024-06-30'
