-- Every invoice line with its time and numbers read, and the reason, if any, to reject it.
WITH readings AS (
    SELECT *,
        CASE
            WHEN regexp_full_match(invoicedate, '\d\d/\d\d/\d{4} \d\d:\d\d(:\d\d)?')
                THEN try_strptime(invoicedate, ['%m/%d/%Y %H:%M:%S', '%m/%d/%Y %H:%M'])
            WHEN regexp_full_match(invoicedate, '\d{4}-\d\d-\d\d[ Tt]\d\d:\d\d:\d\d')
                THEN try_strptime(translate(invoicedate, 'Tt', '  '), '%Y-%m-%d %H:%M:%S')
        END AS ts,
        '(?i)^ *([+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?) *$' AS number_pattern,
        try_cast(regexp_extract(quantity, number_pattern, 1) AS DECIMAL(38, 18)) AS stated_units,
        coalesce(try_cast(trunc(stated_units) AS BIGINT), 0) AS units,
        coalesce(try_cast(regexp_extract(unitprice, number_pattern, 1) AS DECIMAL(18, 4)), 0)
            AS unit_price
    FROM invoice_lines
)
SELECT * EXCLUDE (number_pattern, stated_units),
    CASE
        WHEN ts IS NULL THEN 'no_date'
        WHEN units = 0 THEN 'zero_quantity'
        WHEN unit_price < 0 THEN 'negative_price'
    END AS reason
FROM readings
