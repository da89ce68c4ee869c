"""DuckDB reference SQL for the salary queries."""

NUMBER_PATTERN = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"

_PAY_PERIODS_PER_YEAR = (
    "CASE salary_type WHEN 'Monthly' THEN 12 WHEN 'Weekly' THEN 52 ELSE 1 END"
)

_ANNUAL_SALARY_CTES = f"""
stripped AS (SELECT *, replace(salary, ',', '') AS digits FROM survey_responses),
annual AS (
    SELECT respondent, nullif(country, '') AS country, try_cast(digits AS DOUBLE) AS amount,
           amount * {_PAY_PERIODS_PER_YEAR} AS annual_salary,
           (try_cast(digits AS DECIMAL(27, 9)) * 1000000000)::HUGEINT * {_PAY_PERIODS_PER_YEAR} AS billionths
    FROM stripped
    WHERE digits <> '0' AND regexp_full_match(digits, '{NUMBER_PATTERN}') AND abs(try_cast(digits AS DOUBLE)) < 1e15
)"""

SALARY_COUNTS = """
WITH kept AS (SELECT nullif(country, '') AS label FROM survey_responses WHERE salary NOT IN ('', 'NA', '0'))
SELECT 1::BIGINT AS row_no, 'Total' AS label, count(*) AS respondents FROM kept
UNION ALL
SELECT 1 + row_number() OVER (ORDER BY label NULLS FIRST), label, count(*) FROM kept GROUP BY label
"""

SALARY_COUNT_LINES = f"""
SELECT row_no - 1 AS line_id, concat('"', replace(label, '"', '""'), '","', respondents, '"') AS line
FROM ({SALARY_COUNTS})
"""

ANNUAL_SALARIES = f"WITH {_ANNUAL_SALARY_CTES} SELECT respondent, country, amount, annual_salary FROM annual"

SALARY_STATS = f"""
WITH {_ANNUAL_SALARY_CTES}
SELECT country, count(*) AS respondents,
       trunc(min(annual_salary))::BIGINT AS min_salary, trunc(max(annual_salary))::BIGINT AS max_salary,
       sign(sum(billionths)) * ((abs(sum(billionths)) + 5000000 * count(*)) // (10000000 * count(*))) / 100
           AS mean_salary
FROM annual GROUP BY country
"""

NUMBERED_SALARY_STATS = f"""
SELECT country, row_number() OVER (ORDER BY country NULLS FIRST) AS row_no, * EXCLUDE (country) FROM ({SALARY_STATS})
"""

SALARY_TYPE_COUNTS = f"""
SELECT salary_type, count(*) AS responses, count(*) FILTER (salary NOT IN ('', 'NA', '0')) AS with_salary,
       {_PAY_PERIODS_PER_YEAR} AS multiplier
FROM (SELECT nullif(salary_type, '') AS salary_type, salary FROM survey_responses)
GROUP BY salary_type
"""
