"""DuckDB SQL fragments shared by the reference SQL of several queries."""

# Browser family of an agent in DuckDB: a line terminator anywhere keeps the agent's text
# (Java's '.' does not match \n, \r, U+0085, U+2028, U+2029); otherwise Opera, Chrome,
# Firefox are tested in that order; other agents stay unchanged and NULL stays NULL.
BROWSER_FAMILY_SQL = (
    "CASE WHEN {a} IS NULL THEN NULL "
    "WHEN regexp_matches({a}, '[\\n\\r\\x{{85}}\\x{{2028}}\\x{{2029}}]') THEN {a} "
    "WHEN contains({a}, 'Opera') THEN 'Opera' "
    "WHEN contains({a}, 'Chrome') THEN 'Chrome' "
    "WHEN contains({a}, 'Firefox') THEN 'Firefox' "
    "ELSE {a} END"
)


def browser_family_sql(agent: str) -> str:
    return BROWSER_FAMILY_SQL.format(a=agent)


# Strict validity of a JSON request payload in DuckDB (value is a BLOB column).
JSON_VALID_SQL = (
    "(value IS NOT NULL AND octet_length(value) > 0 AND json_valid(decode(value)) "
    "AND json_type(decode(value)) = 'OBJECT' "
    "AND json_type(decode(value), '$.uuid') = 'VARCHAR' "
    "AND json_type(decode(value), '$.origin') = 'VARCHAR' "
    "AND json_type(decode(value), '$.ip') = 'VARCHAR' "
    "AND json_type(decode(value), '$.timestamp') IN ('BIGINT', 'UBIGINT') "
    "AND json_type(decode(value), '$.latitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
    "AND json_type(decode(value), '$.longitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
    "AND json_type(decode(value), '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
    "AND coalesce(json_type(decode(value), '$.userAgent'), 'NULL') IN ('VARCHAR', 'NULL'))"
)

# Typed fields of a valid JSON payload in DuckDB.
JSON_FIELDS_SQL = (
    "json_extract_string(decode(value), '$.uuid') AS uuid, "
    "json_extract_string(decode(value), '$.origin') AS origin, "
    "json_extract_string(decode(value), '$.ip') AS ip, "
    "json_extract_string(decode(value), '$.userAgent') AS user_agent, "
    "CAST(json_extract(decode(value), '$.timestamp') AS BIGINT) AS timestamp, "
    "CAST(json_extract(decode(value), '$.latitude') AS DOUBLE) AS latitude, "
    "CAST(json_extract(decode(value), '$.longitude') AS DOUBLE) AS longitude, "
    "CAST(json_extract(decode(value), '$.price') AS DOUBLE) AS price"
)
