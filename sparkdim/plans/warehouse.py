"""The whole warehouse in one run, each table checked against its declaration."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkdim.operators.graph import EDGE_KEY, VERTEX_KEY
from sparkdim.operators.scd import scd2_backfill
from sparkdim.plans import actors, games, graph, players, web
from sparkdim.plans.common import Warehouse
from sparkdim.sources.checked import write_checked
from sparkdim.sources.schemas import MEASURES
from sparkdim.sources.store import read_table


STRING, INT, LONG, FLOAT, BOOLEAN, DATE = (T.StringType(), T.IntegerType(), T.LongType(), T.FloatType(), T.BooleanType(),
                                           T.DateType())
LONGS = T.ArrayType(LONG)


def _struct(**columns: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(name, kind) for name, kind in columns.items()])


#: Columns, key and partition column of each stored table.
TABLES: dict[str, tuple[T.StructType, list[str], str | None]] = {
    "actors": (actors.ACTORS_SCHEMA, ["actorid", "current_year"], "current_year"),
    "actors_history_scd": (
        _struct(actorid=STRING, actor=STRING, quality_class=STRING, is_active=BOOLEAN, start_date=INT,
                end_date=INT, current_year=INT), ["actorid", "start_date", "current_year"], "current_year"),
    "players": (players.PLAYERS_SCHEMA, ["player_name", "current_season"], "current_season"),
    "players_scd": (
        _struct(player_name=STRING, scoring_class=STRING, is_active=BOOLEAN, start_season=INT, end_season=INT,
                current_season=INT), ["player_name", "start_season", "current_season"], "current_season"),
    "fact_game_details": (
        _struct(game_id=LONG, dim_game_date=DATE, dim_season=INT, dim_team_id=LONG, dim_player_id=LONG,
                dim_player_name=STRING, dim_start_position=STRING, dim_is_playing_at_home=BOOLEAN,
                dim_did_not_play=BOOLEAN, dim_did_not_dress=BOOLEAN, dim_not_with_team=BOOLEAN, m_minutes=FLOAT,
                **{games.MEASURE_NAMES[m]: INT for m in MEASURES}), games.FACT_KEYS, "dim_season"),
    "deduped": (_struct(user_id=LONG, browser_type=STRING, event_date=DATE, num_events=LONG),
                ["user_id", "browser_type", "event_date"], "event_date"),
    "user_devices_cumulated": (web.USER_DATES, ["user_id", "browser_type", "date"], "date"),
    "host_cumulated": (web.HOST_DATES, ["host", "date"], "date"),
    "host_activity_reduced": (
        _struct(month=DATE, host=STRING, hit_array=LONGS, unique_visitors=LONGS),
        ["month", "host"], "month"),
    "vertices": (_struct(identifier=STRING, type=STRING, properties=STRING), VERTEX_KEY, "type"),
    "edges": (_struct(subject_identifier=STRING, subject_type=STRING, object_identifier=STRING, object_type=STRING,
                      edge_type=STRING, properties=STRING), EDGE_KEY, "edge_type"),
}


def read_stored(spark: SparkSession, wh: Warehouse, name: str) -> DataFrame:
    """A stored table with its declared columns; partition values get their types back."""
    rows = read_table(spark, wh.path(name))
    return rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in TABLES[name][0].fields])


def builders(spark: SparkSession, source_dir: str, wh: Warehouse) -> dict[str, Callable[[], DataFrame]]:
    """How the rows of each table are made, in an order in which histories find their snapshots stored."""
    def history(snapshots: str, key: str, tracked: list[str], period: str, as_of: int, **names) -> DataFrame:
        return scd2_backfill(read_stored(spark, wh, snapshots), [key], tracked, period, as_of, **names)

    return {
        "actors": lambda: actors.actors_snapshots(actors.credits(spark, source_dir)),
        "actors_history_scd": lambda: history("actors", "actorid", ["quality_class", "is_active"], "current_year",
                                              actors.SCD_AS_OF, carry=["actor"]),
        "players": lambda: players.players_snapshots(players.seasons(spark, source_dir)),
        "players_scd": lambda: history("players", "player_name", ["scoring_class", "is_active"], "current_season",
                                       players.SCD_AS_OF, start="start_season", end="end_season", as_of_col="current_season"),
        "fact_game_details": lambda: games.fact(spark, source_dir),
        "deduped": lambda: web.user_device_days(spark, source_dir),
        "user_devices_cumulated": lambda: web.user_device_snapshots(read_stored(spark, wh, "deduped")),
        "host_cumulated": lambda: web.host_snapshots(web.host_days(web.hits(spark, source_dir))),
        "host_activity_reduced": lambda: web.month_arrays(spark, source_dir),
        "vertices": lambda: graph.all_vertices(spark, source_dir),
        "edges": lambda: graph.all_edges(spark, source_dir),
    }


def warehouse_load(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Build, check and store all tables; return each column's type, rows and NULLs as stored.

    A table whose columns, types or keys don't fit its declaration stops the
    run before it is stored.
    """
    wh = Warehouse(spark, "warehouse", warehouse)
    for name, make in builders(spark, source_dir, wh).items():
        schema, keys, partition = TABLES[name]
        write_checked(make().select(*schema.names), wh.path(name), name, schema, keys, partition)
    found = []
    for name, (schema, _, _) in TABLES.items():
        rows = read_stored(spark, wh, name)
        nulls = rows.agg(F.count(F.lit(1)).alias("n_rows"), *[F.count_if(F.col(c).isNull()).alias(f"n_{i}")
                                                              for i, c in enumerate(rows.columns)])
        columns = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
                                     F.col("n_rows"), F.col(f"n_{i}").alias("n_nulls")) for i, f in enumerate(rows.schema.fields)])
        found.append(nulls.select(F.lit(name).alias("table_name"), F.inline(columns)))
    return reduce(DataFrame.unionByName, found)
