"""Audit of raw event and lineup files: size, readable match id, known match, delay."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.functions.columns import match_id_from_file_name, strict_date


def _file_stats(raw: DataFrame, family: str, id_col: str | None) -> DataFrame:
    """Per file: rows, distinct whole rows, distinct ids and latest modification time.

    A 256-bit digest stands for each whole row, so the nested rows themselves
    are not shuffled. Repeats collapse before the per-file totals.
    """
    digest = F.sha2(F.to_json(F.struct(*raw.columns)), 256).alias("_row")
    keys = ["file_name", "file_modified", *([id_col] if id_col else [])]
    whole = raw.select(*keys, digest).groupBy(*keys, "_row").agg(F.count(F.lit(1)).alias("_n"))
    distinct_ids = F.count_distinct(id_col) if id_col else F.lit(None).cast("bigint")
    per_file = whole.groupBy("file_name").agg(
        F.sum("_n").alias("rows"),
        F.count(F.lit(1)).alias("_distinct_rows"),
        distinct_ids.alias("distinct_ids"),
        F.max("file_modified").alias("file_modified"),
    )
    return per_file.select(
        F.lit(family).alias("family"),
        "file_name",
        match_id_from_file_name(F.col("file_name")).alias("match_id"),
        "rows",
        F.col("distinct_ids").cast("bigint").alias("distinct_ids"),
        (F.col("rows") - F.col("_distinct_rows")).alias("repeated_rows"),
        "file_modified",
    )


def raw_file_audit(events: DataFrame, lineups: DataFrame, matches: DataFrame) -> DataFrame:
    """Audit raw event and lineup files.

    One row per family and file: match id read from the name (NULL when the
    name holds none), rows, distinct event ids (events only), repeated whole
    rows, latest modification time, whether the match is known, and whole
    days from the match date to the file's arrival.
    """
    files = _file_stats(events, "events", "id").unionByName(_file_stats(lineups, "lineups", None))
    known = matches.where(F.col("match_id").isNotNull()).groupBy("match_id").agg(
        F.min(strict_date(F.col("match_date"))).alias("_date")
    ).withColumn("_known", F.lit(True))
    out = files.join(known, "match_id", "left")
    delay = F.floor(
        (F.unix_seconds(F.col("file_modified")) - F.unix_date(F.col("_date")) * 86400) / 86400
    ).cast("bigint")
    return out.select(
        "family", "file_name", "match_id", "rows", "distinct_ids", "repeated_rows", "file_modified",
        F.coalesce(F.col("_known"), F.lit(False)).alias("known_match"),
        delay.alias("days_late"),
    )
