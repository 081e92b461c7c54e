WITH scored AS (
    SELECT TARGET AS label, 1 - EXT_SOURCE_2 AS score
    FROM application
    WHERE TARGET IN (0, 1) AND EXT_SOURCE_2 IS NOT NULL AND NOT isnan(EXT_SOURCE_2)
), candidates AS (
    SELECT DISTINCT score AS threshold FROM scored
    UNION ALL
    SELECT NULL
), counted AS (
    SELECT threshold,
           count(*) FILTER (label = 0 AND NOT coalesce(score >= threshold, FALSE)) AS tn,
           count(*) FILTER (label = 0 AND coalesce(score >= threshold, FALSE)) AS fp,
           count(*) FILTER (label = 1 AND NOT coalesce(score >= threshold, FALSE)) AS fn,
           count(*) FILTER (label = 1 AND coalesce(score >= threshold, FALSE)) AS tp,
           count(*) AS n,
           count(*) FILTER (label = 1 AND score <= 0.5) AS fn_half,
           count(*) FILTER (label = 0 AND score > 0.5) AS fp_half
    FROM candidates CROSS JOIN scored
    GROUP BY threshold
)
SELECT threshold, tn, fp, fn, tp,
       (0.9 * fn + 0.1 * fp) / n AS cost_per_row,
       (0.9 * fn_half + 0.1 * fp_half) / n AS cost_per_row_at_half
FROM counted
ORDER BY 9 * fn + fp, threshold DESC NULLS FIRST
LIMIT 1
