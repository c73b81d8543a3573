WITH observations AS (
    SELECT DISTINCT
        *,
        regexp_extract(if(json_valid(order_json), order_json, 'null') ->> 'confidenza', '^ *([-+.0-9eE]+) *$', 1)
            AS stated
    FROM silver_validation
    WHERE validation_status IN ('VALID', 'WARNING', 'INVALID')
), levels AS (
    SELECT
        TRY_CAST(stated AS DECIMAL(3, 2)) AS confidence, count(*) AS order_count,
        count(*) FILTER (validation_status = 'VALID') AS valid_count
    FROM observations
    WHERE TRY_CAST(stated AS DOUBLE) BETWEEN 0 AND 1
    GROUP BY 1
), pools AS (
    SELECT a.confidence AS low, b.confidence AS high, sum(m.valid_count) / sum(m.order_count) AS rate
    FROM levels a JOIN levels m ON m.confidence >= a.confidence JOIN levels b ON b.confidence >= m.confidence
    GROUP BY 1, 2
), fitted AS (
    SELECT confidence, min(rate) AS calibrated_probability
    FROM (
        SELECT confidence, high, max(rate) AS rate
        FROM levels JOIN pools ON confidence BETWEEN low AND high
        GROUP BY confidence, high)
    GROUP BY confidence
)
SELECT *, (SELECT arg_max(rate, high) FROM pools WHERE low = levels.confidence) AS valid_rate_from_here
FROM levels JOIN fitted USING (confidence)
