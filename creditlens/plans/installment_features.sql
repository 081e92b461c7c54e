-- One row per client: how late and how completely it pays its instalments.
-- Sums of only missing values are 0; a +-inf ratio makes max, mean and sum
-- infinite (NaN, from +inf and -inf together, is missing) and variance missing.
WITH clean AS (
    SELECT
        SK_ID_CURR,
        CASE WHEN isnan(NUM_INSTALMENT_VERSION) THEN NULL ELSE NUM_INSTALMENT_VERSION END AS version,
        CASE WHEN isnan(AMT_INSTALMENT) THEN NULL ELSE AMT_INSTALMENT END AS inst,
        CASE WHEN isnan(AMT_PAYMENT) THEN NULL ELSE AMT_PAYMENT END AS paid,
        DAYS_INSTALMENT,
        DAYS_ENTRY_PAYMENT
    FROM installments_payments
    WHERE SK_ID_CURR IS NOT NULL
),
rows AS (
    SELECT
        SK_ID_CURR,
        version,
        inst,
        paid,
        DAYS_ENTRY_PAYMENT::DOUBLE AS entry_day,
        CASE
            WHEN inst IS NULL OR paid IS NULL THEN NULL
            WHEN inst = 0 AND paid = 0 THEN NULL
            WHEN inst = 0 AND paid > 0 THEN 'inf'::DOUBLE
            WHEN inst = 0 AND paid < 0 THEN '-inf'::DOUBLE
            ELSE paid / inst
        END AS perc,
        inst - paid AS diff,
        COALESCE(GREATEST(DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT, 0), 0)::DOUBLE AS dpd,
        COALESCE(GREATEST(DAYS_INSTALMENT - DAYS_ENTRY_PAYMENT, 0), 0)::DOUBLE AS dbd
    FROM clean
),
agg AS (
    SELECT
        SK_ID_CURR,
        COUNT(DISTINCT version) AS nunique,
        MAX(dpd) AS dpd_max, AVG(dpd) AS dpd_mean, SUM(dpd) AS dpd_sum,
        MAX(dbd) AS dbd_max, AVG(dbd) AS dbd_mean, SUM(dbd) AS dbd_sum,
        MAX(perc) AS perc_max, AVG(perc) AS perc_mean, SUM(perc) AS perc_sum,
        COUNT(*) FILTER (WHERE isinf(perc)) AS perc_inf,
        VAR_SAMP(perc) FILTER (WHERE NOT isinf(perc)) AS perc_var,
        MAX(diff) AS diff_max, AVG(diff) AS diff_mean, SUM(diff) AS diff_sum, VAR_SAMP(diff) AS diff_var,
        MAX(inst) AS inst_max, AVG(inst) AS inst_mean, SUM(inst) AS inst_sum,
        MIN(paid) AS paid_min, MAX(paid) AS paid_max, AVG(paid) AS paid_mean, SUM(paid) AS paid_sum,
        MAX(entry_day) AS entry_max, AVG(entry_day) AS entry_mean, SUM(entry_day) AS entry_sum,
        COUNT(*) AS n
    FROM rows
    GROUP BY SK_ID_CURR
)
SELECT
    SK_ID_CURR,
    nunique::BIGINT AS INSTAL_NUM_INSTALMENT_VERSION_NUNIQUE,
    dpd_max AS INSTAL_DPD_MAX,
    dpd_mean AS INSTAL_DPD_MEAN,
    COALESCE(dpd_sum, 0) AS INSTAL_DPD_SUM,
    dbd_max AS INSTAL_DBD_MAX,
    dbd_mean AS INSTAL_DBD_MEAN,
    COALESCE(dbd_sum, 0) AS INSTAL_DBD_SUM,
    perc_max AS INSTAL_PAYMENT_PERC_MAX,
    CASE WHEN isnan(perc_mean) THEN NULL ELSE perc_mean END AS INSTAL_PAYMENT_PERC_MEAN,
    CASE WHEN isnan(perc_sum) THEN NULL ELSE COALESCE(perc_sum, 0) END AS INSTAL_PAYMENT_PERC_SUM,
    CASE WHEN perc_inf > 0 THEN NULL ELSE perc_var END AS INSTAL_PAYMENT_PERC_VAR,
    diff_max AS INSTAL_PAYMENT_DIFF_MAX,
    diff_mean AS INSTAL_PAYMENT_DIFF_MEAN,
    COALESCE(diff_sum, 0) AS INSTAL_PAYMENT_DIFF_SUM,
    diff_var AS INSTAL_PAYMENT_DIFF_VAR,
    inst_max AS INSTAL_AMT_INSTALMENT_MAX,
    inst_mean AS INSTAL_AMT_INSTALMENT_MEAN,
    COALESCE(inst_sum, 0) AS INSTAL_AMT_INSTALMENT_SUM,
    paid_min AS INSTAL_AMT_PAYMENT_MIN,
    paid_max AS INSTAL_AMT_PAYMENT_MAX,
    paid_mean AS INSTAL_AMT_PAYMENT_MEAN,
    COALESCE(paid_sum, 0) AS INSTAL_AMT_PAYMENT_SUM,
    entry_max AS INSTAL_DAYS_ENTRY_PAYMENT_MAX,
    entry_mean AS INSTAL_DAYS_ENTRY_PAYMENT_MEAN,
    COALESCE(entry_sum, 0) AS INSTAL_DAYS_ENTRY_PAYMENT_SUM,
    n::BIGINT AS INSTAL_COUNT
FROM agg
