-- The invoice lines that cleaning drops, unchanged and with their reason.
SELECT * EXCLUDE (ts, units, unit_price)
FROM line_readings
WHERE reason IS NOT NULL
