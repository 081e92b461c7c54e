WITH rows AS (
    SELECT DISTINCT * FROM installments_payments
), marked AS (
    SELECT *, CASE WHEN isnan(AMT_INSTALMENT) THEN NULL ELSE AMT_INSTALMENT END AS due,
           CASE WHEN isnan(AMT_PAYMENT) OR DAYS_ENTRY_PAYMENT IS NULL THEN NULL ELSE AMT_PAYMENT END AS amount
    FROM rows
), totals AS (
    SELECT SK_ID_PREV, NUM_INSTALMENT_NUMBER, DAYS_INSTALMENT, max(due) AS amount_due,
           count(amount) AS payments, coalesce(sum(amount), 0) AS amount_paid
    FROM marked
    GROUP BY ALL
), days AS (
    SELECT DISTINCT SK_ID_PREV, NUM_INSTALMENT_NUMBER, DAYS_INSTALMENT, DAYS_ENTRY_PAYMENT AS day
    FROM marked
    WHERE amount IS NOT NULL
), reached AS (
    SELECT d.SK_ID_PREV, d.NUM_INSTALMENT_NUMBER, d.DAYS_INSTALMENT, d.day, sum(m.amount) AS so_far
    FROM days d
    JOIN marked m USING (SK_ID_PREV, NUM_INSTALMENT_NUMBER, DAYS_INSTALMENT)
    WHERE m.DAYS_ENTRY_PAYMENT <= d.day
    GROUP BY ALL
), settled AS (
    SELECT SK_ID_PREV, NUM_INSTALMENT_NUMBER, DAYS_INSTALMENT, min(day) AS settled_day
    FROM reached
    JOIN totals USING (SK_ID_PREV, NUM_INSTALMENT_NUMBER, DAYS_INSTALMENT)
    WHERE amount_due - so_far < 0.005
    GROUP BY ALL
)
SELECT SK_ID_PREV, NUM_INSTALMENT_NUMBER, DAYS_INSTALMENT, amount_due, payments, amount_paid, settled_day,
       CASE WHEN settled_day IS NOT NULL THEN greatest(settled_day - DAYS_INSTALMENT, 0) END AS days_late
FROM totals
LEFT JOIN settled USING (SK_ID_PREV, NUM_INSTALMENT_NUMBER, DAYS_INSTALMENT)
