-- Uploaded growth predictions with their probability text read as a number.
WITH pieces AS (
    SELECT *,
        CASE
            WHEN contains(probability, '[') AND contains(probability, ',')
                THEN string_split(trim(probability, '[]'), ',')[-1]
            ELSE probability
        END AS piece
    FROM growth_uploads
)
SELECT upload_id, store_id, sales_date AS date,
    try_cast(regexp_extract(
        piece, '(?i)^\s*([+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|inf|infinity))\s*$', 1
    ) AS DOUBLE) AS prob_growth,
    prediction
FROM pieces
