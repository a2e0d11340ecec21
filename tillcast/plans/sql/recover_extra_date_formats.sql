-- The date texts outside the standard forms, read as unpadded, date-only or fractional times.
SELECT invoicedate,
    CASE
        WHEN regexp_full_match(invoicedate, '\d\d?/\d\d?/\d{4}( \d\d?:\d\d(:\d\d)?)?')
            THEN try_strptime(invoicedate, ['%m/%d/%Y %H:%M:%S', '%m/%d/%Y %H:%M', '%m/%d/%Y'])
        WHEN regexp_full_match(
            invoicedate, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?)?'
        ) THEN try_cast(invoicedate AS TIMESTAMP)
    END AS ts,
    count(*) AS line_count
FROM rejected_lines
WHERE reason = 'no_date' AND invoicedate IS NOT NULL
GROUP BY invoicedate
