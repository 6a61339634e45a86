"""Readers for the four raw football families.

Raw data arrives as one multi-line JSON array per file: ``competitions.json``,
``matches/<competition>/<season>.json``, ``lineups/<match>.json`` and
``events/<match>.json``. It is usually landed once as Parquet with two
provenance columns, ``file_name`` (the path below the raw root) and
``file_modified``; both layouts read into the same declared schema here.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.functions.columns import match_id_from_file_name
from matchlake.schemas import RAW_TABLE, raw_schema

# Where each family's JSON files sit below the raw root.
JSON_GLOBS = {
    "competitions": "competitions.json",
    "matches": "matches/*/*.json",
    "lineups": "lineups/*.json",
    "events": "events/*.json",
}
_FAMILY_DIR = {"matches": "matches", "lineups": "lineups", "events": "events"}


def read_landed(spark: SparkSession, root: str, family: str) -> DataFrame:
    """Read a family landed as Parquet at ``<root>/<table>.parquet`` with its declared schema."""
    return read_landed_path(spark, f"{root}/{RAW_TABLE[family]}.parquet", family)


def read_landed_path(spark: SparkSession, path: str, family: str) -> DataFrame:
    """Read one landed Parquet table of a family with its declared schema."""
    return spark.read.schema(raw_schema(family)).parquet(path)


def read_competitions(spark: SparkSession, root: str) -> DataFrame:
    return read_landed(spark, root, "competitions")


def read_matches(spark: SparkSession, root: str) -> DataFrame:
    return read_landed(spark, root, "matches")


def read_lineups(spark: SparkSession, root: str) -> DataFrame:
    return read_landed(spark, root, "lineups")


def read_events(spark: SparkSession, root: str) -> DataFrame:
    return read_landed(spark, root, "events")


def read_raw_json(
    spark: SparkSession,
    root: str,
    family: str,
    files: Iterable[str] | None = None,
    mode: str = "FAILFAST",
    xg_field: str = "xg",
) -> DataFrame:
    """Read a family's multi-line JSON files with its declared schema.

    ``files`` restricts the scan to named files below ``root`` (for example
    ``["events/15946.json"]``). ``file_name`` is the path below the family's
    parent directory, taken from the scan's own file metadata before any
    shuffle, and ``file_modified`` the file's modification time. The default
    FAILFAST mode stops on a malformed file rather than loading it as an
    all-NULL row. ``xg_field`` is the provider's name for a shot's expected
    goals; the column is called ``shot.xg`` whatever the files call it.
    """
    reader = spark.read.schema(raw_schema(family, with_file_columns=False, xg_field=xg_field))
    reader = reader.option("multiLine", True).option("mode", mode)
    paths = [f"{root}/{f}" for f in files] if files is not None else [f"{root}/{JSON_GLOBS[family]}"]
    df = reader.json(paths)
    data_cols = list(df.columns)
    if family == "events":
        df = df.withColumn("shot", F.col("shot").cast(raw_schema(family)["shot"].dataType))
    if family == "competitions":
        return df
    return df.select(
        raw_file_name(F.col("_metadata.file_path"), family).alias("file_name"),
        F.col("_metadata.file_modification_time").alias("file_modified"),
        *data_cols,
    )


def raw_file_name(file_path: Column, family: str) -> Column:
    """A raw file's name as stored: its path from the family's folder on
    (``events/15946.json``, ``matches/11/4.json``). Spark reports paths with
    spaces and some other characters escaped as in a URL; names are stored as they are."""
    depth = "[^/]+/[^/]+" if family == "matches" else "[^/]+"
    escaped = F.regexp_extract(file_path, rf"({_FAMILY_DIR[family]}/{depth})$", 1)
    return F.url_decode(F.replace(escaped, F.lit("+"), F.lit("%2B")))


def with_match_id(raw: DataFrame) -> DataFrame:
    """Add ``match_id`` read from the digits before '.json' in ``file_name``."""
    return raw.withColumn("match_id", match_id_from_file_name(F.col("file_name")))


def event_files_for_matches(match_ids: Iterable[int]) -> list[str]:
    """Names of the event files of the given matches, for ``read_raw_json(files=...)``."""
    return [f"events/{int(m)}.json" for m in match_ids]


def lineup_files_for_matches(match_ids: Iterable[int]) -> list[str]:
    """Names of the lineup files of the given matches."""
    return [f"lineups/{int(m)}.json" for m in match_ids]
