"""Declared schemas of the raw tables.

Reading with a declared schema keeps every load typed the same way whatever
the files say, and lets the scan prune columns without inferring anything.
"""

from pyspark.sql import types as T

ACTOR_FILMS = T.StructType(
    [
        T.StructField("actor", T.StringType()),
        T.StructField("actorid", T.StringType()),
        T.StructField("film", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("votes", T.IntegerType()),
        T.StructField("rating", T.FloatType()),
        T.StructField("filmid", T.StringType()),
    ]
)

PLAYER_SEASONS = T.StructType(
    [
        T.StructField("player_name", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("height", T.StringType()),
        T.StructField("college", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("draft_year", T.StringType()),
        T.StructField("draft_number", T.StringType()),
        T.StructField("gp", T.IntegerType()),
        T.StructField("pts", T.FloatType()),
        T.StructField("reb", T.FloatType()),
        T.StructField("ast", T.FloatType()),
        T.StructField("season", T.IntegerType()),
    ]
)

TEAMS = T.StructType(
    [
        T.StructField("team_id", T.LongType()),
        T.StructField("abbreviation", T.StringType()),
        T.StructField("nickname", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("arena", T.StringType()),
        T.StructField("yearfounded", T.IntegerType()),
    ]
)

GAMES = T.StructType(
    [
        T.StructField("game_id", T.LongType()),
        T.StructField("game_date_est", T.DateType()),
        T.StructField("game_status_text", T.StringType()),
        T.StructField("home_team_id", T.LongType()),
        T.StructField("visitor_team_id", T.LongType()),
        T.StructField("season", T.IntegerType()),
        T.StructField("pts_home", T.IntegerType()),
        T.StructField("pts_away", T.IntegerType()),
        T.StructField("home_team_wins", T.IntegerType()),
    ]
)

_STAT_INTS = ["fgm", "fga", "fg3m", "fg3a", "ftm", "fta", "oreb", "dreb", "reb",
              "ast", "stl", "blk", "TO", "pf", "pts", "plus_minus"]

GAME_DETAILS = T.StructType(
    [
        T.StructField("game_id", T.LongType()),
        T.StructField("team_id", T.LongType()),
        T.StructField("team_abbreviation", T.StringType()),
        T.StructField("team_city", T.StringType()),
        T.StructField("player_id", T.LongType()),
        T.StructField("player_name", T.StringType()),
        T.StructField("nickname", T.StringType()),
        T.StructField("start_position", T.StringType()),
        T.StructField("comment", T.StringType()),
        T.StructField("min", T.StringType()),
        T.StructField("fgm", T.IntegerType()),
        T.StructField("fga", T.IntegerType()),
        T.StructField("fg_pct", T.DoubleType()),
        T.StructField("fg3m", T.IntegerType()),
        T.StructField("fg3a", T.IntegerType()),
        T.StructField("fg3_pct", T.DoubleType()),
        T.StructField("ftm", T.IntegerType()),
        T.StructField("fta", T.IntegerType()),
        T.StructField("ft_pct", T.DoubleType()),
        T.StructField("oreb", T.IntegerType()),
        T.StructField("dreb", T.IntegerType()),
        T.StructField("reb", T.IntegerType()),
        T.StructField("ast", T.IntegerType()),
        T.StructField("stl", T.IntegerType()),
        T.StructField("blk", T.IntegerType()),
        T.StructField("TO", T.IntegerType()),
        T.StructField("pf", T.IntegerType()),
        T.StructField("pts", T.IntegerType()),
        T.StructField("plus_minus", T.IntegerType()),
    ]
)

DEVICES = T.StructType(
    [
        T.StructField("device_id", T.LongType()),
        T.StructField("browser_type", T.StringType()),
        T.StructField("browser_version_major", T.IntegerType()),
        T.StructField("os_type", T.StringType()),
        T.StructField("device_type", T.StringType()),
    ]
)

WEB_EVENTS = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("referrer", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("device_id", T.LongType()),
        T.StructField("host", T.StringType()),
        T.StructField("event_time", T.TimestampNTZType()),
    ]
)

RAW_SCHEMAS = {
    "actor_films": ACTOR_FILMS,
    "player_seasons": PLAYER_SEASONS,
    "teams": TEAMS,
    "games": GAMES,
    "league_games": GAMES,
    "game_details": GAME_DETAILS,
    "devices": DEVICES,
    "web_events": WEB_EVENTS,
    "web_events_next": WEB_EVENTS,
}

# Natural keys of the raw tables: rows equal on these are copies of one another.
RAW_KEYS = {
    "actor_films": ["actorid", "filmid"],
    "player_seasons": ["player_name", "season"],
    "teams": ["team_id"],
    "games": ["game_id"],
    "game_details": ["game_id", "team_id", "player_id"],
    "devices": ["device_id"],
}

MEASURES = _STAT_INTS
