"""DuckDB reference queries for the feed reports."""

# Every nonblank line of every CSV file, split into fields; line 1 is the header.
CSV_LINES = r"""
SELECT file_id, delivery, line_no, line_text,
       [if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
           FOR field IN regexp_extract_all(',' || line_text, ',((?:"[^"]*"?|[^",])*)', 1)] AS fields
FROM (
    SELECT file_id, delivery, unnest(lines) AS line_text, generate_subscripts(lines, 1) AS line_no
    FROM (
        SELECT *, [line FOR line IN regexp_split_to_array(body, '\r?\n') IF regexp_matches(line, '[^ \t]')] AS lines
        FROM csv_files
    )
)
"""

# Every nonblank JSON line; record is null unless the line is a single valid JSON object.
JSON_RECORDS = r"""
SELECT *, CASE WHEN json_valid(line_text) AND regexp_matches(line_text, '^\s*\{') THEN line_text END AS record
FROM json_lines WHERE regexp_matches(line_text, '[^ \t]')
"""

MALFORMED_LINES = f"""
WITH counted AS (
    SELECT *, len(fields) - first_value(len(fields)) OVER (PARTITION BY file_id ORDER BY line_no) AS surplus
    FROM ({CSV_LINES})
)
SELECT 'csv' AS source_format, file_id, if(surplus < 0, 'too_few_fields', 'too_many_fields') AS problem, line_text
FROM counted WHERE surplus != 0
UNION ALL
SELECT 'json', file_id, 'not_an_object', line_text FROM ({JSON_RECORDS}) WHERE record IS NULL
"""

INVOICE_COLUMN_HISTORY = f"""
WITH headers AS (
    SELECT delivery, [lower(field) FOR field IN fields] AS names FROM ({CSV_LINES}) WHERE line_no = 1
), firsts AS (
    SELECT column_name, min(delivery) AS since
    FROM (SELECT delivery, unnest(names) AS column_name FROM headers) GROUP BY 1
)
SELECT delivery, column_name, delivery = since AS is_new,
       count(*) FILTER (list_contains(names, column_name)) AS files_with,
       count(*) FILTER (NOT list_contains(names, column_name)) AS files_without
FROM (SELECT DISTINCT delivery FROM csv_files) JOIN firsts ON since <= delivery LEFT JOIN headers USING (delivery)
GROUP BY 1, 2, 3
"""
