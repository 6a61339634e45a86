"""Helpers for the tests: comparing frames and building small raw tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
from pyspark.sql import DataFrame, SparkSession

from matchlake.schemas import raw_schema

RAW_TABLES = ["competitions", "match_records", "lineup_sheets", "match_events"]


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    return v


def _sort_value(x):
    if isinstance(x, float):
        return "%.5g" % x
    if isinstance(x, tuple):
        return tuple(_sort_value(y) for y in x)
    return str(x)


def _key(row):
    return tuple((x is None, _sort_value(x)) for x in row)


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def same_rows(left: list[tuple], right: list[tuple], rel: float = 1e-9) -> bool:
    """Equal row lists, floats equal within ``rel`` relative error."""
    return len(left) == len(right) and all(_close(a, b, rel) for a, b in zip(left, right))


def rows_of(df: DataFrame, columns: list[str] | None = None) -> list[tuple]:
    columns = columns or df.columns
    return sorted((tuple(_norm(r[c]) for c in columns) for r in df.collect()), key=_key)


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str, columns: list[str]) -> list[tuple]:
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    return sorted(
        (tuple(_norm(dict(zip(names, r))[c]) for c in columns) for r in res.fetchall()), key=_key
    )


def duck_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the raw tables of ``folder`` as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def ref(i, name=None):
    return {"id": i, "name": name}


def event(eid, match_file, team, player, type_id, type_name, *, minute=0, second=0, period=1,
          location=None, duration=1.0, possession_team=None, counterpress=None, index=0,
          file_modified=None, **kinds):
    """One raw event row; keyword ``kinds`` give kind-specific structs (pass, shot, ...)."""
    row = {
        "file_name": match_file,
        "file_modified": file_modified or dt.datetime(2021, 1, 1, tzinfo=dt.timezone.utc),
        "id": eid, "index": index, "period": period, "timestamp": "00:00:00.000",
        "minute": minute, "second": second, "type": ref(type_id, type_name), "possession": 1,
        "possession_team": ref(possession_team if possession_team is not None else team),
        "play_pattern": ref(1, "Regular Play"), "team": ref(team),
        "player": ref(player) if player is not None else None,
        "location": location, "duration": duration, "related_events": [],
        "under_pressure": None, "counterpress": counterpress, "off_camera": None,
    }
    for k in ["pass", "carry", "shot", "duel", "goalkeeper", "foul_committed", "dribble",
              "interception", "block", "clearance", "foul_won"]:
        row[k] = kinds.get(k)
    return row


def frame(spark: SparkSession, family: str, rows: list[dict]) -> DataFrame:
    """A raw family frame from plain dictionaries, with the declared schema."""
    schema = raw_schema(family)
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)
