"""DuckDB reference SQL for the load queries."""

from sparkmine.plans.salaries_sql import NUMBER_PATTERN

_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",][^,]*|)'

PARSED_RESPONSE_LINES = f"""
WITH split AS (
    SELECT *, CASE WHEN regexp_full_match(line || ',', '(?:{_CSV_FIELD_PATTERN},)+') THEN
        [if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
         FOR field IN regexp_extract_all(line || ',', '{_CSV_FIELD_PATTERN},', 1)] END AS fields
    FROM survey_lines
),
headers AS (
    SELECT file_name, line AS header, fields AS names FROM split
    QUALIFY line_id = min(line_id) OVER (PARTITION BY file_name)
)
SELECT line_id, file_name,
       CASE WHEN line = header THEN 'header' WHEN line = '' THEN 'blank'
            WHEN len(fields) = len(names) THEN 'ok' ELSE 'malformed' END AS status,
       CASE status WHEN 'ok' THEN nullif(fields[list_position(names, 'Country')], '') END AS country,
       CASE status WHEN 'ok' THEN nullif(fields[list_position(names, 'Salary')], '') END AS salary,
       CASE status WHEN 'ok' THEN nullif(fields[list_position(names, 'SalaryType')], '') END AS salary_type
FROM split JOIN headers USING (file_name)
"""

PARSED_RATING_LINES = f"""
WITH split AS (
    SELECT *, string_split(line, ',') AS fields, arg_min(line, line_id) OVER (PARTITION BY file_name) AS header,
           CASE WHEN regexp_full_match(fields[3], '{NUMBER_PATTERN}') THEN try_cast(fields[3] AS DOUBLE) END AS number
    FROM rating_lines
)
SELECT line_id, file_name,
       CASE WHEN line = header THEN 'header'
            WHEN len(fields) < 3 OR fields[1] = '' OR fields[2] = '' THEN 'bad_fields'
            WHEN number BETWEEN 1 AND 5 THEN 'ok' ELSE 'bad_stars' END AS status,
       CASE status WHEN 'ok' THEN fields[1] END AS user_id,
       CASE status WHEN 'ok' THEN fields[2] END AS business_id,
       CASE status WHEN 'ok' THEN number END AS stars
FROM split
"""

BASKET_LOAD_SUMMARY = """
WITH split AS (
    SELECT file_name, split_part(line, ',', 1) AS basket_id, split_part(line, ',', 2) AS item,
           basket_id <> '' AND item <> '' AS ok
    FROM basket_lines
)
SELECT file_name, count(*) FILTER (ok) AS loaded, count(*) FILTER (NOT ok) AS rejected,
       count(DISTINCT basket_id) FILTER (ok) AS baskets, count(DISTINCT item) FILTER (ok) AS distinct_items,
       count(DISTINCT (basket_id, item)) FILTER (ok) AS distinct_pairs
FROM split GROUP BY file_name
"""

NUMBERED_CORPUS_LINES = r"""
SELECT row_number() OVER (ORDER BY doc_id) - 1 AS line_index, regexp_replace(text, '[\r\n]', ' ', 'g') AS text
FROM review_texts WHERE text IS NOT NULL
"""
