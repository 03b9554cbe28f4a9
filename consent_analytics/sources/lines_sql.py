"""Reference SQL (DuckDB dialect) for parsing delivered JSON lines.

``DELIVERED_SQL`` defines ``line_rows``: every line of accepted files
(``*.json`` directly inside ``datehour=<value>``) with its class (blank,
object, array of objects or malformed), and ``delivered``: the parsed raw
rows with file_path, line_no and element.
"""

LINE_CLASSES_SQL = """
line_files AS (
  SELECT file_path, line_no, line, arrived_at,
         CASE WHEN contains(file_path, '/') THEN regexp_extract(file_path, '([^/]*)/[^/]*$', 1) END AS folder,
         regexp_extract(file_path, '([^/]*)$', 1) AS file_name
  FROM event_lines
),
line_rows AS (
  SELECT *,
         coalesce(length(folder) - length(replace(folder, '=', '')) = 1, false) AS valid,
         CASE WHEN coalesce(length(folder) - length(replace(folder, '=', '')) = 1, false)
              THEN split_part(folder, '=', 1) END AS partition_name,
         CASE WHEN coalesce(length(folder) - length(replace(folder, '=', '')) = 1, false)
              THEN split_part(folder, '=', 2) END AS partition_value,
         ends_with(file_name, '.json') AS is_json,
         CASE
           WHEN regexp_full_match(line, '[ \\t\\n\\r\\f\\v]*') THEN 'blank'
           WHEN NOT json_valid(line) THEN 'malformed'
           WHEN json_type(line::JSON) = 'OBJECT' THEN 'object'
           WHEN json_type(line::JSON) = 'ARRAY'
                AND coalesce(list_bool_and(list_transform(json_extract(line::JSON, '$[*]'), lambda x: json_type(x) = 'OBJECT')), true)
             THEN 'array'
           ELSE 'malformed'
         END AS kind
  FROM line_files
),
accepted_lines AS (
  SELECT *, partition_value AS hour FROM line_rows
  WHERE valid AND partition_name = 'datehour' AND is_json
)"""

DELIVERED_SQL = (
    LINE_CLASSES_SQL
    + """,
line_elements AS (
  SELECT file_path, line_no, 0 AS element, line::JSON AS e, hour FROM accepted_lines WHERE kind = 'object'
  UNION ALL
  SELECT file_path, line_no, CAST(i - 1 AS INTEGER), json_extract(line::JSON, '$[' || (i - 1) || ']'), hour
  FROM (SELECT *, unnest(range(1, CAST(json_array_length(line::JSON) AS BIGINT) + 1)) AS i
        FROM accepted_lines WHERE kind = 'array')
  UNION ALL
  SELECT file_path, line_no, 0, NULL, hour FROM accepted_lines WHERE kind = 'malformed'
),
delivered AS (
  SELECT file_path, line_no, element,
         json_extract_string(e, '$.id') AS id,
         json_extract_string(e, '$.datetime') AS datetime,
         json_extract_string(e, '$.type') AS type,
         json_extract_string(e, '$.domain') AS domain,
         CASE WHEN json_type(e, '$.user') = 'OBJECT' THEN struct_pack(
           id := json_extract_string(e, '$.user.id'),
           country := json_extract_string(e, '$.user.country'),
           token := json_extract_string(e, '$.user.token')) END AS "user",
         hour AS datehour
  FROM line_elements
)"""
)

JSON_LINE_PARSE_SQL = "WITH" + DELIVERED_SQL + "\nSELECT * FROM delivered"

MALFORMED_LINE_COUNTS_SQL = (
    "WITH"
    + DELIVERED_SQL
    + """
SELECT a.hour AS datehour, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE kind = 'blank') AS BIGINT) AS blank_lines,
       CAST(count(*) FILTER (WHERE kind = 'malformed') AS BIGINT) AS malformed_lines,
       CAST(sum(CASE kind WHEN 'blank' THEN 0 WHEN 'malformed' THEN 1 WHEN 'object' THEN 1
                ELSE json_array_length(line::JSON) END) AS BIGINT) AS rows
FROM accepted_lines a GROUP BY a.hour
"""
)

LANDING_FILE_INVENTORY_SQL = (
    "WITH"
    + LINE_CLASSES_SQL
    + """
SELECT file_path,
       any_value(CASE WHEN valid AND partition_name = 'datehour' THEN partition_value END) AS datehour,
       bool_and(valid AND is_json) AS accepted,
       CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE kind = 'blank') AS BIGINT) AS blank_lines,
       CAST(count(*) FILTER (WHERE kind = 'malformed') AS BIGINT) AS malformed_lines,
       CAST(sum(CASE kind WHEN 'blank' THEN 0 WHEN 'malformed' THEN 1 WHEN 'object' THEN 1
                ELSE json_array_length(line::JSON) END) AS BIGINT) AS rows,
       min(arrived_at) AS arrived_at
FROM line_rows GROUP BY file_path
"""
)
