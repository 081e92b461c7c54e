WITH pos AS (
    SELECT SK_ID_CURR, MONTHS_BALANCE, count(DISTINCT SK_ID_PREV) AS pos_loans, max(SK_DPD) AS dpd
    FROM pos_cash_balance
    GROUP BY ALL
), card AS (
    SELECT SK_ID_CURR, MONTHS_BALANCE, count(DISTINCT SK_ID_PREV) AS cards, max(SK_DPD) AS dpd,
           sum(AMT_BALANCE) FILTER (NOT isnan(AMT_BALANCE)) AS card_balance, sum(AMT_CREDIT_LIMIT_ACTUAL) AS card_limit
    FROM (SELECT DISTINCT * FROM credit_card_balance)
    GROUP BY ALL
), external AS (
    SELECT SK_ID_CURR, MONTHS_BALANCE, count(DISTINCT SK_ID_BUREAU) AS bureau_loans,
           count(DISTINCT SK_ID_BUREAU) FILTER (STATUS IN ('1', '2', '3', '4', '5')) AS late_bureau_loans
    FROM bureau_balance
    JOIN (SELECT DISTINCT SK_ID_BUREAU, SK_ID_CURR FROM bureau) USING (SK_ID_BUREAU)
    GROUP BY ALL
), recorded AS (
    SELECT SK_ID_CURR, MONTHS_BALANCE FROM pos
    UNION ALL SELECT SK_ID_CURR, MONTHS_BALANCE FROM card
    UNION ALL SELECT SK_ID_CURR, MONTHS_BALANCE FROM external
), months AS (
    SELECT SK_ID_CURR, unnest(range(min(MONTHS_BALANCE), max(MONTHS_BALANCE) + 1)) AS MONTHS_BALANCE
    FROM recorded
    WHERE SK_ID_CURR IN (SELECT SK_ID_CURR FROM application)
    GROUP BY SK_ID_CURR
)
SELECT SK_ID_CURR, MONTHS_BALANCE, coalesce(pos_loans, 0) AS pos_loans, coalesce(cards, 0) AS cards,
       coalesce(bureau_loans, 0) AS bureau_loans, coalesce(late_bureau_loans, 0) AS late_bureau_loans,
       greatest(pos.dpd, card.dpd) AS dpd_max, coalesce(card_balance, 0) AS card_balance, coalesce(card_limit, 0) AS card_limit
FROM months
LEFT JOIN pos USING (SK_ID_CURR, MONTHS_BALANCE)
LEFT JOIN card USING (SK_ID_CURR, MONTHS_BALANCE)
LEFT JOIN external USING (SK_ID_CURR, MONTHS_BALANCE)
