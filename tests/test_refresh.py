"""Stored tables follow the raw files, also within one session. All rows are made up for the tests."""

from pyspark.sql import functions as F
from matchlake.plans import jobs


def test_a_second_load_reads_the_new_files(spark, data_dir, scratch_dir):
    names = ["competitions", "match_records", "lineup_sheets", "match_events"]
    tables = {name: spark.read.parquet(f"{data_dir}/sf0.01/{name}.parquet") for name in names}

    def land(share: int) -> None:
        for name, table in tables.items():
            part = table.where(F.pmod(F.crc32("file_name"), F.lit(2)) < share) if name != "competitions" else table
            part.write.mode("overwrite").parquet(f"{scratch_dir}/{name}.parquet")

    def count(name: str) -> int:
        return getattr(jobs, name)(spark, scratch_dir).count()

    land(2)
    jobs.star_schema_load(spark, scratch_dir)
    before = count("dim_player"), count("dim_event_type")
    land(1)
    loaded = {row.table_name: row.row_count for row in jobs.star_schema_load(spark, scratch_dir).collect()}
    after = count("dim_player"), count("dim_event_type")
    assert (loaded["dim_player"], loaded["dim_event_type"]) == after and after[0] < before[0]
    assert jobs.warehouse(spark).read(spark, "dim_player").count() == after[0]
