-- Six typed fields per shipment row.
SELECT bol, company, mode, cleaned_carrier, charge, total_weight FROM shipments
