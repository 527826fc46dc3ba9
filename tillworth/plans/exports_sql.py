"""DuckDB SQL equivalents of the ``exports`` jobs. A single regex matches all seven fields of a record."""

HEADER_COLUMNS = (
    "['custKey', 'dtKey', 'SKU', 'productDesc', 'orderType', 'tnsCount', 'gross']"
)

PARSED_LINES = rf"""
WITH headed AS (
    SELECT *, first(raw_text) OVER in_file AS header, row_number() OVER in_file = 1 AS is_header,
           CASE header WHEN array_to_string({HEADER_COLUMNS}, chr(9)) THEN chr(9)
                       WHEN array_to_string({HEADER_COLUMNS}, ',') THEN ',' END AS mark,
           replace('("(?:[^"]|"")*"|[^"~][^~]*|)~', '~', mark) AS field
    FROM export_lines WINDOW in_file AS (PARTITION BY file_name ORDER BY line_no)),
split AS (
    SELECT *, list_transform(
                  regexp_extract_all(raw_text || mark, field, 1),
                  lambda f: nullif(nullif(CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END, ''), 'NA')
              ) AS fields
    FROM headed)
SELECT *, CASE WHEN raw_text = '' THEN 'empty'
               WHEN mark IS NULL THEN 'unknown_header'
               WHEN is_header THEN 'header'
               WHEN raw_text = header THEN 'repeated_header'
               WHEN NOT regexp_full_match(raw_text || mark, '(?:' || field || ')+') THEN 'bad_quoting'
               WHEN NOT regexp_full_match(raw_text || mark, repeat(field, 7)) THEN 'field_count'
               WHEN NOT (regexp_full_match(fields[1], '-?[0-9]{{1,18}}')
                         AND regexp_full_match(fields[2], '-?[0-9]{{1,9}}')
                         AND regexp_full_match(fields[6], '-?[0-9]{{1,18}}')
                         AND regexp_full_match(fields[7], '-?[0-9]{{1,16}}(\.[0-9][0-9]?)?')) THEN 'bad_number'
               ELSE 'loaded' END AS outcome
FROM split"""

LOADED_RECORDS = f"""
SELECT file_name, line_no, fields[1]::BIGINT AS cust_key, fields[2]::INT AS dt_key, fields[3] AS sku,
       fields[4] AS product_desc, fields[5] AS order_type, fields[6]::BIGINT AS tns_count,
       fields[7]::DECIMAL(18,2) AS gross, mark
FROM (SELECT * REPLACE (CASE WHEN outcome = 'loaded' THEN fields END AS fields) FROM ({PARSED_LINES}))
WHERE outcome = 'loaded'"""

TAB_RECORDS = f"SELECT * EXCLUDE (mark) FROM ({LOADED_RECORDS}) WHERE mark = chr(9)"
COMMA_RECORDS = f"SELECT * EXCLUDE (mark) FROM ({LOADED_RECORDS}) WHERE mark = ','"

REJECTED_LINES = f"""
SELECT file_name, line_no, outcome AS reason, raw_text
FROM ({PARSED_LINES}) WHERE outcome NOT IN ('loaded', 'header', 'empty')"""

PREVIEW = """
WITH placed AS (
    SELECT *, first(raw_text) OVER in_file AS header, row_number() OVER in_file AS place
    FROM export_lines WINDOW in_file AS (PARTITION BY file_name ORDER BY line_no))
SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY line_no)::INT AS record_no, line_no,
       CASE WHEN contains(header, chr(9)) THEN 'tab' WHEN contains(header, ',') THEN 'comma' ELSE 'unknown' END
           AS delimiter,
       raw_text
FROM placed WHERE place > 1 AND raw_text <> '' QUALIFY record_no <= 10"""

TRIAL_RECORDS = f"""
SELECT file_name, record_no, outcome, loaded.* EXCLUDE (file_name, line_no, mark)
FROM ({PREVIEW}) JOIN ({PARSED_LINES}) USING (file_name, line_no)
LEFT JOIN ({LOADED_RECORDS}) loaded USING (file_name, line_no)"""

COLUMN_TYPES = rf"""
WITH cells AS (
    SELECT file_name, outcome IN ('loaded', 'bad_number') AS is_record, unnest({HEADER_COLUMNS}) AS column_name,
           unnest(CASE WHEN is_record THEN fields END) AS cell
    FROM ({PARSED_LINES}) WHERE mark IS NOT NULL)
SELECT file_name, column_name,
       CASE WHEN count(cell) = 0 THEN 'empty'
            WHEN bool_and(regexp_full_match(cell, '-?(0|[1-9][0-9]*)')) THEN 'integer'
            WHEN bool_and(regexp_full_match(cell, '-?(0|[1-9][0-9]*)(\.[0-9]+)?')) THEN 'decimal'
            ELSE 'text' END AS inferred_type,
       count(cell) AS n_present, count(*) FILTER (is_record AND cell IS NULL) AS n_missing
FROM cells GROUP BY file_name, column_name"""

LOAD_LEDGER = f"""
SELECT file_name, CASE WHEN count(mark) > 0 THEN 'loaded' ELSE 'refused' END AS status, count(*) AS n_lines,
       count(*) FILTER (outcome = 'loaded') AS n_loaded,
       count(*) FILTER (outcome NOT IN ('loaded', 'header', 'empty')) AS n_rejected,
       coalesce(sum(CASE WHEN outcome = 'loaded' THEN fields[7] END::DECIMAL(18,2)), 0)::DECIMAL(28,2) AS gross
FROM ({PARSED_LINES}) GROUP BY file_name"""
