WITH long AS (
    UNPIVOT (SELECT * FROM application WHERE TARGET IN (0, 1))
    ON NAME_CONTRACT_TYPE, CODE_GENDER, FLAG_OWN_CAR, NAME_INCOME_TYPE, NAME_EDUCATION_TYPE,
       NAME_FAMILY_STATUS, OCCUPATION_TYPE, ORGANIZATION_TYPE
    INTO NAME column_name VALUE "value"
), filled AS (
    SELECT column_name, "value", TARGET FROM long
    UNION ALL
    SELECT 'OCCUPATION_TYPE', NULL, TARGET FROM application WHERE TARGET IN (0, 1) AND OCCUPATION_TYPE IS NULL
)
SELECT column_name, "value", count(*) AS clients,
       count(*) FILTER (TARGET = 1) AS defaults,
       count(*) FILTER (TARGET = 1) / count(*) AS default_rate
FROM filled
GROUP BY column_name, "value"
