SELECT 'bureau' AS child_table, 'SK_ID_CURR' AS key_column, count(*) AS child_rows,
       count(*) FILTER (SK_ID_CURR IS NULL) AS null_rows,
       count(*) FILTER (SK_ID_CURR NOT IN (SELECT SK_ID_CURR FROM application WHERE SK_ID_CURR IS NOT NULL)) AS orphan_rows,
       count(DISTINCT SK_ID_CURR) FILTER (SK_ID_CURR NOT IN (SELECT SK_ID_CURR FROM application WHERE SK_ID_CURR IS NOT NULL)) AS orphan_keys,
       (SELECT count(DISTINCT SK_ID_CURR) FROM application WHERE SK_ID_CURR NOT IN (SELECT SK_ID_CURR FROM bureau WHERE SK_ID_CURR IS NOT NULL)) AS childless_parents,
       NULL AS client_conflicts
FROM bureau
UNION ALL
SELECT 'previous_application' AS child_table, 'SK_ID_CURR' AS key_column, count(*) AS child_rows,
       count(*) FILTER (SK_ID_CURR IS NULL) AS null_rows,
       count(*) FILTER (SK_ID_CURR NOT IN (SELECT SK_ID_CURR FROM application WHERE SK_ID_CURR IS NOT NULL)) AS orphan_rows,
       count(DISTINCT SK_ID_CURR) FILTER (SK_ID_CURR NOT IN (SELECT SK_ID_CURR FROM application WHERE SK_ID_CURR IS NOT NULL)) AS orphan_keys,
       (SELECT count(DISTINCT SK_ID_CURR) FROM application WHERE SK_ID_CURR NOT IN (SELECT SK_ID_CURR FROM previous_application WHERE SK_ID_CURR IS NOT NULL)) AS childless_parents,
       NULL AS client_conflicts
FROM previous_application
UNION ALL
SELECT 'pos_cash_balance' AS child_table, 'SK_ID_CURR' AS key_column, count(*) AS child_rows,
       count(*) FILTER (SK_ID_CURR IS NULL) AS null_rows,
       count(*) FILTER (SK_ID_CURR NOT IN (SELECT SK_ID_CURR FROM application WHERE SK_ID_CURR IS NOT NULL)) AS orphan_rows,
       count(DISTINCT SK_ID_CURR) FILTER (SK_ID_CURR NOT IN (SELECT SK_ID_CURR FROM application WHERE SK_ID_CURR IS NOT NULL)) AS orphan_keys,
       (SELECT count(DISTINCT SK_ID_CURR) FROM application WHERE SK_ID_CURR NOT IN (SELECT SK_ID_CURR FROM pos_cash_balance WHERE SK_ID_CURR IS NOT NULL)) AS childless_parents,
       NULL AS client_conflicts
FROM pos_cash_balance
UNION ALL
SELECT 'installments_payments' AS child_table, 'SK_ID_CURR' AS key_column, count(*) AS child_rows,
       count(*) FILTER (SK_ID_CURR IS NULL) AS null_rows,
       count(*) FILTER (SK_ID_CURR NOT IN (SELECT SK_ID_CURR FROM application WHERE SK_ID_CURR IS NOT NULL)) AS orphan_rows,
       count(DISTINCT SK_ID_CURR) FILTER (SK_ID_CURR NOT IN (SELECT SK_ID_CURR FROM application WHERE SK_ID_CURR IS NOT NULL)) AS orphan_keys,
       (SELECT count(DISTINCT SK_ID_CURR) FROM application WHERE SK_ID_CURR NOT IN (SELECT SK_ID_CURR FROM installments_payments WHERE SK_ID_CURR IS NOT NULL)) AS childless_parents,
       NULL AS client_conflicts
FROM installments_payments
UNION ALL
SELECT 'credit_card_balance' AS child_table, 'SK_ID_CURR' AS key_column, count(*) AS child_rows,
       count(*) FILTER (SK_ID_CURR IS NULL) AS null_rows,
       count(*) FILTER (SK_ID_CURR NOT IN (SELECT SK_ID_CURR FROM application WHERE SK_ID_CURR IS NOT NULL)) AS orphan_rows,
       count(DISTINCT SK_ID_CURR) FILTER (SK_ID_CURR NOT IN (SELECT SK_ID_CURR FROM application WHERE SK_ID_CURR IS NOT NULL)) AS orphan_keys,
       (SELECT count(DISTINCT SK_ID_CURR) FROM application WHERE SK_ID_CURR NOT IN (SELECT SK_ID_CURR FROM credit_card_balance WHERE SK_ID_CURR IS NOT NULL)) AS childless_parents,
       NULL AS client_conflicts
FROM credit_card_balance
UNION ALL
SELECT 'pos_cash_balance' AS child_table, 'SK_ID_PREV' AS key_column, count(*) AS child_rows,
       count(*) FILTER (SK_ID_PREV IS NULL) AS null_rows,
       count(*) FILTER (SK_ID_PREV NOT IN (SELECT SK_ID_PREV FROM previous_application WHERE SK_ID_PREV IS NOT NULL)) AS orphan_rows,
       count(DISTINCT SK_ID_PREV) FILTER (SK_ID_PREV NOT IN (SELECT SK_ID_PREV FROM previous_application WHERE SK_ID_PREV IS NOT NULL)) AS orphan_keys,
       (SELECT count(DISTINCT SK_ID_PREV) FROM previous_application WHERE SK_ID_PREV NOT IN (SELECT SK_ID_PREV FROM pos_cash_balance WHERE SK_ID_PREV IS NOT NULL)) AS childless_parents,
       (SELECT count(*) FROM pos_cash_balance c WHERE c.SK_ID_CURR IS NOT NULL AND c.SK_ID_PREV IN (SELECT SK_ID_PREV FROM previous_application WHERE SK_ID_CURR IS NOT NULL)
            AND NOT EXISTS (SELECT 1 FROM previous_application p WHERE p.SK_ID_PREV = c.SK_ID_PREV AND p.SK_ID_CURR = c.SK_ID_CURR)) AS client_conflicts
FROM pos_cash_balance
UNION ALL
SELECT 'installments_payments' AS child_table, 'SK_ID_PREV' AS key_column, count(*) AS child_rows,
       count(*) FILTER (SK_ID_PREV IS NULL) AS null_rows,
       count(*) FILTER (SK_ID_PREV NOT IN (SELECT SK_ID_PREV FROM previous_application WHERE SK_ID_PREV IS NOT NULL)) AS orphan_rows,
       count(DISTINCT SK_ID_PREV) FILTER (SK_ID_PREV NOT IN (SELECT SK_ID_PREV FROM previous_application WHERE SK_ID_PREV IS NOT NULL)) AS orphan_keys,
       (SELECT count(DISTINCT SK_ID_PREV) FROM previous_application WHERE SK_ID_PREV NOT IN (SELECT SK_ID_PREV FROM installments_payments WHERE SK_ID_PREV IS NOT NULL)) AS childless_parents,
       (SELECT count(*) FROM installments_payments c WHERE c.SK_ID_CURR IS NOT NULL AND c.SK_ID_PREV IN (SELECT SK_ID_PREV FROM previous_application WHERE SK_ID_CURR IS NOT NULL)
            AND NOT EXISTS (SELECT 1 FROM previous_application p WHERE p.SK_ID_PREV = c.SK_ID_PREV AND p.SK_ID_CURR = c.SK_ID_CURR)) AS client_conflicts
FROM installments_payments
UNION ALL
SELECT 'credit_card_balance' AS child_table, 'SK_ID_PREV' AS key_column, count(*) AS child_rows,
       count(*) FILTER (SK_ID_PREV IS NULL) AS null_rows,
       count(*) FILTER (SK_ID_PREV NOT IN (SELECT SK_ID_PREV FROM previous_application WHERE SK_ID_PREV IS NOT NULL)) AS orphan_rows,
       count(DISTINCT SK_ID_PREV) FILTER (SK_ID_PREV NOT IN (SELECT SK_ID_PREV FROM previous_application WHERE SK_ID_PREV IS NOT NULL)) AS orphan_keys,
       (SELECT count(DISTINCT SK_ID_PREV) FROM previous_application WHERE SK_ID_PREV NOT IN (SELECT SK_ID_PREV FROM credit_card_balance WHERE SK_ID_PREV IS NOT NULL)) AS childless_parents,
       (SELECT count(*) FROM credit_card_balance c WHERE c.SK_ID_CURR IS NOT NULL AND c.SK_ID_PREV IN (SELECT SK_ID_PREV FROM previous_application WHERE SK_ID_CURR IS NOT NULL)
            AND NOT EXISTS (SELECT 1 FROM previous_application p WHERE p.SK_ID_PREV = c.SK_ID_PREV AND p.SK_ID_CURR = c.SK_ID_CURR)) AS client_conflicts
FROM credit_card_balance
UNION ALL
SELECT 'bureau_balance' AS child_table, 'SK_ID_BUREAU' AS key_column, count(*) AS child_rows,
       count(*) FILTER (SK_ID_BUREAU IS NULL) AS null_rows,
       count(*) FILTER (SK_ID_BUREAU NOT IN (SELECT SK_ID_BUREAU FROM bureau WHERE SK_ID_BUREAU IS NOT NULL)) AS orphan_rows,
       count(DISTINCT SK_ID_BUREAU) FILTER (SK_ID_BUREAU NOT IN (SELECT SK_ID_BUREAU FROM bureau WHERE SK_ID_BUREAU IS NOT NULL)) AS orphan_keys,
       (SELECT count(DISTINCT SK_ID_BUREAU) FROM bureau WHERE SK_ID_BUREAU NOT IN (SELECT SK_ID_BUREAU FROM bureau_balance WHERE SK_ID_BUREAU IS NOT NULL)) AS childless_parents,
       NULL AS client_conflicts
FROM bureau_balance
