"""SQL (DuckDB dialect) stating what the data-quality report returns, used by the tests."""


def _report(table: str, keys: list[str], domain: str) -> str:
    k = ", ".join(keys)
    null_key = " OR ".join(f"{c} IS NULL" for c in keys)
    return f"""
SELECT '{table}' AS table_name, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE {null_key}) AS BIGINT) AS null_keys,
       CAST((SELECT count(*) FROM (SELECT {k} FROM {table} WHERE NOT ({null_key})
              GROUP BY {k} HAVING count(*) > 1)) AS BIGINT) AS repeated_keys,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT {k} FROM {table} WHERE NOT ({null_key})))
            - count(*) FILTER (WHERE {null_key}) AS BIGINT) AS extra_rows,
       CAST((SELECT count(*) FROM (SELECT {k} FROM (SELECT DISTINCT * FROM {table})
              WHERE NOT ({null_key}) GROUP BY {k} HAVING count(*) > 1)) AS BIGINT) AS conflicting_keys,
       CAST(count(*) FILTER (WHERE {domain}) AS BIGINT) AS out_of_domain
FROM {table}
"""


RAW_KEY_VIOLATIONS = " UNION ALL ".join([
    _report("actor_films", ["actorid", "filmid"], "false"),
    _report("player_seasons", ["player_name", "season"], "false"),
    _report("teams", ["team_id"], "false"),
    _report("games", ["game_id"], "game_status_text NOT IN ('Final', 'PPD')"),
    _report("game_details", ["game_id", "team_id", "player_id"],
            "start_position IS NOT NULL AND start_position NOT IN ('F', 'G', 'C')"),
    _report("devices", ["device_id"], "device_type NOT IN ('Other', 'Phone', 'Tablet', 'Spider')"),
])
