WITH lines AS (
  SELECT file_name, line_no, line FROM extract_lines WHERE line_no <> 1 AND line <> ''
), tok AS (
  SELECT *, regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,"]*)', 1) AS toks FROM lines
), f AS (
  SELECT *, array_to_string(toks, ',') = line AS intact,
         list_transform(toks, lambda t: CASE WHEN t LIKE '"%' THEN replace(t[2:-2], '""', '"')
                                        WHEN t IN ('', 'NULL', 'null') THEN NULL ELSE t END) AS v
  FROM tok
), typed AS (
  SELECT *,
    CASE WHEN regexp_matches(v[1], '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)$')
         THEN TRY_CAST(v[1] AS TIMESTAMPTZ) END AS c1,
    CASE WHEN regexp_matches(v[6], '^[+-]?\d+$') THEN TRY_CAST(v[6] AS INTEGER) END AS c6,
    CASE WHEN regexp_matches(v[7], '^[+-]?\d+$') THEN TRY_CAST(v[7] AS INTEGER) END AS c7,
    CASE WHEN regexp_matches(v[11], '^[+-]?\d+$') THEN TRY_CAST(v[11] AS INTEGER) END AS c11,
    CASE WHEN regexp_matches(v[12], '^[+-]?(\d+(\.\d*)?|\.\d+)$') THEN TRY_CAST(v[12] AS DOUBLE) END AS c12,
    CASE WHEN regexp_matches(v[15], '^\d{4}-\d{2}-\d{2}$') THEN TRY_CAST(v[15] AS DATE) END AS c15,
    CASE WHEN regexp_matches(v[16], '^[+-]?\d+$') THEN TRY_CAST(v[16] AS INTEGER) END AS c16
  FROM f
), checked AS (
  SELECT *,
    CASE WHEN NOT intact OR len(toks) <> 16 THEN 'field_count'
         WHEN (v[1] IS NOT NULL AND c1 IS NULL) OR (v[6] IS NOT NULL AND c6 IS NULL)
           OR (v[7] IS NOT NULL AND c7 IS NULL) OR (v[11] IS NOT NULL AND c11 IS NULL)
           OR (v[12] IS NOT NULL AND c12 IS NULL) OR (v[15] IS NOT NULL AND c15 IS NULL)
           OR (v[16] IS NOT NULL AND c16 IS NULL) THEN 'bad_value'
    END AS reason
  FROM typed
)
SELECT file_name, line_no, line, reason FROM checked WHERE reason IS NOT NULL
