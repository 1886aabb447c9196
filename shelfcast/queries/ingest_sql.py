"""DuckDB statements for the queries in ``ingest``."""

from shelfcast.functions.csv_fields import MISSING_TOKENS
from shelfcast.plans.retail import COLUMN_TYPES
from shelfcast.queries.common_sql import parse_finite_number

_FIELD_PATTERN = '("([^"]|"")*"|[^",]*)'
_MISSING_TOKENS_SQL = ", ".join(f"'{token}'" for token in MISSING_TOKENS)

CLASSIFIED_LINES_CTES = f"""
parsed AS (
    SELECT *, line_id = min(line_id) OVER (PARTITION BY file_name) AS is_header,
        CASE WHEN line = '' THEN []
            WHEN regexp_full_match(line, '{_FIELD_PATTERN}(,{_FIELD_PATTERN})*') THEN
                [if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f)
                 FOR f IN regexp_extract_all(',' || line, ',{_FIELD_PATTERN}', 1)] END AS fields
    FROM csv_lines),
headers AS (
    SELECT file_name, coalesce(fields, []) AS header, [lower(f) FOR f IN coalesce(fields, [])] AS names,
        list_has_all(names, ['item_identifier', 'outlet_identifier']) AS accepted
    FROM parsed WHERE is_header),
classified AS (
    SELECT *, CASE WHEN is_header THEN 'header' WHEN line = '' THEN 'empty' WHEN fields IS NULL THEN 'bad_quote'
        WHEN len(fields) > len(header) THEN 'long' WHEN len(fields) < len(header) THEN 'short'
        ELSE 'full' END AS class
    FROM parsed JOIN headers USING (file_name)),
good AS (SELECT * FROM classified WHERE accepted AND class IN ('short', 'full'))"""


def _trim_padding(expr: str) -> str:
    return f"trim({expr}, ' ' || chr(9))"


def _parse_integer(expr: str) -> str:
    trimmed = _trim_padding(expr)
    return f"CASE WHEN regexp_full_match({trimmed}, '[+-]?[0-9]+') THEN try_cast({trimmed} AS BIGINT) END"


def _cast_column(name: str, data_type: str) -> str:
    field_expr = f"fields[list_position(names, '{name}')]"
    casts_by_type = {
        "string": f"CASE WHEN {field_expr} NOT IN ({_MISSING_TOKENS_SQL}) THEN {field_expr} END",
        "double": parse_finite_number(_trim_padding(field_expr)),
        "bigint": _parse_integer(field_expr),
    }
    return f"{casts_by_type[data_type]} AS {name}"


CSV_SCAN = f"""
WITH {CLASSIFIED_LINES_CTES}
SELECT line_id, file_name, if(starts_with(file_name, 'train'), 'train', 'test') AS split_name,
    {', '.join(_cast_column(name, data_type) for name, data_type in COLUMN_TYPES.items())}
FROM good"""

CSV_REJECTS = f"""
WITH {CLASSIFIED_LINES_CTES}
SELECT line_id, file_name, line,
    CASE WHEN NOT accepted THEN 'file lacks ' || array_to_string(
            [c FOR c IN ['item_identifier', 'outlet_identifier'] IF NOT list_contains(names, c)], ', ')
        WHEN class = 'bad_quote' THEN 'invalid quoting' ELSE 'more fields than the header' END AS reason
FROM classified WHERE NOT accepted OR class IN ('bad_quote', 'long')"""

CSV_FILE_AUDIT = f"""
WITH {CLASSIFIED_LINES_CTES}
SELECT file_name,
    coalesce(array_to_string([c FOR c IN {sorted(COLUMN_TYPES)} IF NOT list_contains(names, c)
        AND (c <> 'item_outlet_sales' OR starts_with(file_name, 'train'))], ','), '') AS missing_columns,
    accepted,
    count(*) FILTER (class = 'empty') AS empty_lines, count(*) FILTER (class = 'bad_quote') AS bad_quote_lines,
    count(*) FILTER (class = 'long') AS long_lines, count(*) FILTER (class = 'short') AS short_lines,
    count(*) FILTER (class = 'full') AS full_lines
FROM classified GROUP BY file_name, names, accepted"""

CSV_SCHEMA_INFERENCE = f"""
WITH {CLASSIFIED_LINES_CTES},
cells AS (
    SELECT file_name, i::INT AS position, header[i] AS column_name,
        CASE WHEN fields[i] NOT IN ({_MISSING_TOKENS_SQL}) THEN fields[i] END AS v
    FROM (SELECT *, unnest(range(1, len(header) + 1)) AS i FROM good))
SELECT file_name, position, column_name,
    CASE WHEN count({_parse_integer('v')}) = count(*) THEN 'bigint'
        WHEN count({parse_finite_number(_trim_padding('v'))}) = count(v) THEN 'double' ELSE 'string' END AS inferred_type,
    count(*) - count(v) AS missing_values
FROM cells GROUP BY file_name, position, column_name"""

CLEAN_TABLE_SINK = (
    f"SELECT row_id, {', '.join(f'if(isnan({name}), NULL, {name}) AS {name}' for name in COLUMN_TYPES)}"
    " FROM model_train"
)
