"""Raw multi-line JSON files read into the same star schema as in-memory rows."""

from __future__ import annotations

import json
import os

from matchlake.plans.tables import Tables
from matchlake.sources.raw import read_raw_json
from tests.fixtures_worked import worked_events, worked_lineups, worked_match_record, worked_tables
from tests.helpers import rows_of, same_rows


def _strip(row: dict) -> dict:
    return {k: v for k, v in row.items() if k not in ("file_name", "file_modified")}


def _write(path: str, rows: list[dict]) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        json.dump(rows, fh, indent=2)


def test_json_files_give_the_same_tables(spark, scratch_dir):
    # the made-up worked match, written out in the provider's file layout
    _write(f"{scratch_dir}/competitions.json", [{
        "competition_id": 1, "season_id": 1, "country_name": "Nowhere", "competition_name": "League",
        "competition_gender": "male", "competition_youth": False, "competition_international": False,
        "season_name": "2020/2021"}])
    _write(f"{scratch_dir}/matches/1/1.json", [_strip(worked_match_record())])
    _write(f"{scratch_dir}/lineups/1.json", [_strip(r) for r in worked_lineups()])
    _write(f"{scratch_dir}/events/1.json", [_strip(r) for r in worked_events()])
    from_json = Tables.from_json(spark, scratch_dir)
    names = {r.file_name for r in from_json.events.select("file_name").distinct().collect()}
    assert names == {"events/1.json"}
    in_memory = worked_tables(spark)
    for name in ["fact_events", "fact_lineups", "dim_match", "dim_team", "player_match_stats",
                 "team_match_stats", "passing_network"]:
        assert same_rows(rows_of(getattr(from_json, name)), rows_of(getattr(in_memory, name))), name


def test_file_names_are_read_as_they_are(spark, scratch_dir):
    names = {f"events/{name}.json" for name in ("1", "1 (1)", "50%20+é", "a#b")}  # made-up names of repeated downloads
    for name in names:
        _write(f"{scratch_dir}/{name}", [{"id": name}])
    found = read_raw_json(spark, scratch_dir, "events").select("file_name", "id").collect()
    assert {row.file_name for row in found} == names and all(row.file_name == row.id for row in found)


def test_reading_named_event_files_only(spark, scratch_dir):
    from matchlake.operators import star
    from matchlake.plans.builds import read_event_files

    # two made-up matches, of which only one is asked for
    rows = [_strip(r) for r in worked_events()]
    _write(f"{scratch_dir}/events/1.json", rows)
    _write(f"{scratch_dir}/events/2.json", rows[:3])
    types = worked_tables(spark).dim_event_type
    got = read_event_files(spark, scratch_dir, [1], types)
    assert {r.match_id for r in got.select("match_id").distinct().collect()} == {1}
    assert got.count() == len(rows)
    assert set(got.columns) == set(star.FACT_EVENTS_COLUMNS)


def test_expected_goals_under_the_providers_name(spark, scratch_dir):
    # the made-up worked match again, with a shot's xg under another name
    rows = [_strip(r) for r in worked_events()]
    for row in rows:
        if row["shot"]:
            row["shot"] = {("provider_xg" if k == "xg" else k): v for k, v in row["shot"].items()}
    _write(f"{scratch_dir}/events/1.json", rows)
    events = read_raw_json(spark, scratch_dir, "events", xg_field="provider_xg")
    want = worked_tables(spark).events
    assert same_rows(rows_of(events.select("id", "shot.xg")), rows_of(want.select("id", "shot.xg")))
    assert events.where("shot.xg is not null").count() > 0
