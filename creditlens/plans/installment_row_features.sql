-- Per instalment row, all columns kept: share paid, amount short, days late
-- and days early added. NaN counts as missing; x/0 is +-inf and 0/0 is
-- missing; a missing payment day gives 0 days late and 0 days early.
WITH clean AS (
    SELECT
        SK_ID_PREV,
        SK_ID_CURR,
        CASE WHEN isnan(NUM_INSTALMENT_VERSION) THEN NULL ELSE NUM_INSTALMENT_VERSION END AS NUM_INSTALMENT_VERSION,
        NUM_INSTALMENT_NUMBER,
        DAYS_INSTALMENT,
        DAYS_ENTRY_PAYMENT,
        CASE WHEN isnan(AMT_INSTALMENT) THEN NULL ELSE AMT_INSTALMENT END AS AMT_INSTALMENT,
        CASE WHEN isnan(AMT_PAYMENT) THEN NULL ELSE AMT_PAYMENT END AS AMT_PAYMENT
    FROM installments_payments
)
SELECT
    *,
    CASE
        WHEN AMT_INSTALMENT IS NULL OR AMT_PAYMENT IS NULL THEN NULL
        WHEN AMT_INSTALMENT = 0 AND AMT_PAYMENT = 0 THEN NULL
        WHEN AMT_INSTALMENT = 0 AND AMT_PAYMENT > 0 THEN 'inf'::DOUBLE
        WHEN AMT_INSTALMENT = 0 AND AMT_PAYMENT < 0 THEN '-inf'::DOUBLE
        ELSE AMT_PAYMENT / AMT_INSTALMENT
    END AS PAYMENT_PERC,
    AMT_INSTALMENT - AMT_PAYMENT AS PAYMENT_DIFF,
    COALESCE(GREATEST(DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT, 0), 0)::BIGINT AS DPD,
    COALESCE(GREATEST(DAYS_INSTALMENT - DAYS_ENTRY_PAYMENT, 0), 0)::BIGINT AS DBD
FROM clean
