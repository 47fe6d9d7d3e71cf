"""DuckDB reference queries for the ``deliveries`` reports."""

from skillatlas.queries.inputs_sql import CLEAN_CTE, clean_records_sql
from skillatlas.schemas import RECORD_COLUMNS

_CELL_PATTERN = '"(?:[^"]|"")*"|[^",]*'
_FIELD_EXPRS = ", ".join(
    f"nullif(cells[list_position(header, '{column}')], '') AS {column}"
    for column in RECORD_COLUMNS
)

_FILES_CTE = f"""
numbered AS (
    SELECT *, line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header,
        CASE WHEN is_header AND starts_with(line_text, chr(65279))
            THEN line_text[2:] ELSE line_text END || ',' AS closed
    FROM skill_csv_lines
), split AS (
    SELECT *, CASE WHEN regexp_full_match(closed, '(?:(?:{_CELL_PATTERN}),)+') THEN
        [CASE WHEN starts_with(cell, '"') THEN replace(cell[2:-2], '""', '"') ELSE cell END
         FOR cell IN regexp_extract_all(closed, '({_CELL_PATTERN}),', 1)]
    END AS cells
    FROM numbered
), headers AS (
    SELECT file_name, coalesce(cells, []) AS header,
        [wanted FOR wanted IN {list(RECORD_COLUMNS)} IF NOT list_contains(header, wanted)]
            AS missing
    FROM split WHERE is_header
), records AS (
    SELECT file_name, line_no, line_text, cells, missing, {_FIELD_EXPRS}
    FROM split JOIN headers USING (file_name)
    WHERE NOT is_header AND trim(line_text, ' ') <> ''
)"""

DELIVERED_RECORDS = f"""
WITH {_FILES_CTE}
SELECT file_name, line_no, {", ".join(RECORD_COLUMNS)}, cells IS NULL AS is_malformed
FROM records"""

FORMAT_CHECK = f"""
WITH {_FILES_CTE}
SELECT file_name, count(line_no) AS n_records, header AS header_columns,
    headers.missing AS missing_columns, arg_min(line_text, line_no) AS sample_record,
    count(line_no) FILTER (cells IS NULL) AS malformed_records,
    count(*) FILTER (len(cells) < len(header)) AS short_records,
    count(*) FILTER (len(cells) > len(header)) AS long_records,
    len(headers.missing) = 0 AND malformed_records = 0 AS is_valid
FROM headers LEFT JOIN records USING (file_name)
GROUP BY file_name, header, headers.missing"""

INFERRED_TYPES = rf"""
WITH {_FILES_CTE},
header_cells AS (
    SELECT file_name, generate_subscripts(header, 1)::INTEGER AS column_no,
        unnest(header) AS column_name
    FROM headers
), cell_values AS (
    SELECT header_cells.*, line_no, nullif(cells[column_no], '') AS cell
    FROM header_cells LEFT JOIN (SELECT * FROM records WHERE cells IS NOT NULL) USING (file_name)
)
SELECT file_name, column_no, column_name,
    CASE WHEN bool_and(regexp_full_match(trim(cell, ' '), '[+-]?[0-9]{{1,18}}')) THEN 'bigint'
        WHEN bool_and(regexp_full_match(
            trim(cell, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) THEN 'double'
        ELSE 'string' END AS inferred_type,
    count(cell) AS n_values, count(line_no) - count(cell) AS n_missing
FROM cell_values GROUP BY file_name, column_no, column_name"""

TABLE_AFTER_DELIVERY = f"""
WITH {CLEAN_CTE}, {_FILES_CTE},
accepted AS (
    SELECT * FROM records
    WHERE len(missing) = 0 AND cells IS NOT NULL
        AND [{", ".join(RECORD_COLUMNS)}] IS DISTINCT FROM {list(RECORD_COLUMNS)}
), incoming AS ({clean_records_sql("accepted")})
SELECT *, 'kept' AS outcome FROM clean ANTI JOIN incoming USING (employee_id, skill)
UNION ALL SELECT *, 'replaced' FROM incoming SEMI JOIN clean USING (employee_id, skill)
UNION ALL SELECT *, 'inserted' FROM incoming ANTI JOIN clean USING (employee_id, skill)"""
