"""DuckDB reference SQL for the file ingestion and export queries."""

from riskloom.queries.shared_sql import format_each, strip_whitespace
from riskloom.schema import ROLES, SHEET_TRANSACTION_SCHEMA, TRANSACTION_SCHEMA

_FIELD = '(?:"(?:[^"]|"")*"|[^,"][^,]*|)'
_DECIMAL = r"-?[0-9]+(\.[0-9]+)?"

_CSV_FIELDS = f"""
    SELECT file_id, line, regexp_full_match(line, '{_FIELD}(?:,{_FIELD}){{15}}') AS fits,
        {", ".join(f"fields[{position}] AS {name}" for position, name in enumerate(TRANSACTION_SCHEMA, 1))}
    FROM (
        SELECT file_id, line, [
            nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(',' || line, ',({_FIELD})', 1)] AS fields
        FROM (SELECT file_id, unnest(regexp_split_to_array(body, '\\r?\\n')[2:]) AS line FROM csv_files)
        WHERE line != '')"""

_BAD_NUMBER = f"WHEN NOT regexp_full_match({{0}}, '{_DECIMAL}') THEN '{{0}} is not a valid double'"

CSV_LINES = f"""
    SELECT * EXCLUDE (fits) REPLACE (
            {format_each("try_cast({0} AS DOUBLE) AS {0}", ROLES.numbers)},
            try_cast(fraud_result AS INT) AS fraud_result),
        CASE WHEN NOT fits THEN 'the line does not have 16 fields' {format_each(_BAD_NUMBER, ROLES.numbers, " ")}
            WHEN NOT regexp_full_match(fraud_result, '-?[0-9]+') THEN 'fraud_result is not a valid int' END AS reason
    FROM ({_CSV_FIELDS})"""

READ_CSV_FILES = (
    f"SELECT * EXCLUDE (line, reason) FROM ({CSV_LINES}) WHERE reason IS NULL"
)

BAD_CSV_LINES = f"""
    SELECT file_id, file_name, line, reason
    FROM ({CSV_LINES}) JOIN csv_files USING (file_id) WHERE reason IS NOT NULL"""

INFER_CSV_TYPES = f"""
    WITH fields AS (
        UNPIVOT (SELECT * EXCLUDE (line, fits) FROM ({_CSV_FIELDS}) WHERE fits)
        ON COLUMNS(* EXCLUDE (file_id)) INTO NAME column_name VALUE field
    ), per_file AS (
        SELECT file_id, column_name, count(field) AS value_count, max(CASE
            WHEN field IS NULL THEN 1
            WHEN regexp_full_match(field, '-?[0-9]+') THEN 2
            WHEN regexp_full_match(field, '{_DECIMAL}') THEN 3 ELSE 4 END) AS width
        FROM (SELECT file_id, unnest({list(TRANSACTION_SCHEMA)}) AS column_name FROM csv_files WHERE body IS NOT NULL)
        LEFT JOIN fields USING (file_id, column_name)
        GROUP BY ALL)
    SELECT file_id, column_name, value_count,
        ['empty', 'bigint', 'double', 'string'][width] AS file_type,
        ['empty', 'bigint', 'double', 'string'][max(width) OVER (PARTITION BY column_name)] AS table_type
    FROM per_file"""

READ_CONLL_FILES = f"""
    WITH lines AS (
        SELECT file_id, generate_subscripts(parts, 1) AS line_no, {strip_whitespace("unnest(parts)")} AS line
        FROM (SELECT file_id, string_split(body, chr(10)) AS parts FROM conll_files)
    ), marked AS (
        SELECT *, string_split(line, chr(9)) AS fields,
            count(*) FILTER (line = '') OVER (PARTITION BY file_id ORDER BY line_no) AS gaps
        FROM lines)
    SELECT file_id, (row_number() OVER (PARTITION BY file_id ORDER BY gaps))::INT AS sentence_no,
        list(fields[1] ORDER BY line_no) AS tokens, list(fields[2] ORDER BY line_no) AS token_labels
    FROM marked
    WHERE line != '' AND file_id NOT IN (SELECT file_id FROM marked WHERE line != '' AND len(fields) != 2)
    GROUP BY file_id, gaps"""

_TEXT_COLUMNS = [
    name for name, dtype in SHEET_TRANSACTION_SCHEMA.items() if dtype == "string"
]

EXPORT_CSV = f"""SELECT * REPLACE ({format_each("nullif({0}, '') AS {0}", _TEXT_COLUMNS)}) FROM raw_transactions"""

EXPORT_JSON_LINES = "SELECT * FROM raw_transactions"

EXPORT_CONLL = """
    SELECT note_id, least(len(tokens), len(token_labels))::INT AS line_count,
        concat(list_aggregate([
            concat(tokens[place], chr(9), token_labels[place], chr(10))
            FOR place IN range(1, least(len(tokens), len(token_labels)) + 1)], 'string_agg', ''), chr(10)) AS block
    FROM tagged_notes WHERE tokens IS NOT NULL"""
