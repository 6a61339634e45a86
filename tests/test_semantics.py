"""Edge semantics of the column helpers and star-schema builders, on small made-up rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from matchlake.functions.columns import match_id_from_file_name, position_group, season_label, strict_date
from matchlake.functions.frames import keep_smallest
from matchlake.operators import star
from tests.fixtures_worked import worked_match_record
from tests.helpers import event, frame, ref


def test_match_id_from_file_name(spark):
    names = ["events/15946.json", "events/15946 (1).json", "lineups/7.json", "events/abc.json",
             "events/99999999999999999999999.json", None]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r[0] for r in df.select(match_id_from_file_name(F.col("n"))).collect()]
    assert got == [15946, None, 7, None, None, None]


def test_strict_date_and_season(spark):
    texts = ["2021-07-31", "2021-08-01", "2021-2-3", "2021-02-30", None, "2019-12-31"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(strict_date(F.col("t")).alias("d"))
    out = df.select("d", season_label(F.col("d")).alias("s")).collect()
    assert [r.d for r in out] == [dt.date(2021, 7, 31), dt.date(2021, 8, 1), None, None, None,
                                  dt.date(2019, 12, 31)]
    assert [r.s for r in out] == ["2020/2021", "2021/2022", None, None, None, "2019/2020"]


def test_position_groups(spark):
    df = spark.range(0, 27).select(F.col("id").alias("p"))
    groups = {r.p: r.g for r in df.select("p", position_group(F.col("p")).alias("g")).collect()}
    assert groups[1] == "Goalkeeper" and groups[8] == "Defender" and groups[17] == "Forward"
    assert groups[16] == groups[18] == "Midfielder" and groups[25] == "Forward"
    assert groups[0] == groups[26] == "Unknown"


def test_keep_smallest_is_order_independent(spark):
    # made-up candidates: one id with two spellings and a NULL name
    rows = [(1, "b", True), (1, None, False), (1, "a", None), (2, "x", True), (2, "x", False), (None, "z", True)]
    df = spark.createDataFrame(rows, "k bigint, s string, b boolean")
    expected = sorted(keep_smallest(df, ["k"], ["s", "b"]).collect(), key=str)
    shuffled = sorted(keep_smallest(df.repartition(7), ["k"], ["s", "b"]).collect(), key=str)
    assert expected == shuffled
    best = {r.k: (r.s, r.b) for r in expected}
    assert best == {1: (None, False), 2: ("x", False), None: ("z", True)}


def test_managers_null_empty_and_two_long(spark):
    base = worked_match_record()
    two = dict(base, match_id=2)
    two["home_team"] = dict(base["home_team"], managers=[
        {"id": 7, "name": "First", "nickname": None, "dob": "bad", "country": None},
        {"id": 8, "name": "Second", "nickname": None, "dob": "1980-05-05", "country": ref(1, "C")}])
    none = dict(base, match_id=3)
    none["home_team"] = dict(base["home_team"], managers=None)
    none["away_team"] = dict(base["away_team"], managers=[])
    matches = frame(spark, "matches", [base, two, none])
    dm = {r.match_id: r for r in star.dim_match(matches).collect()}
    assert dm[2].home_manager_id == 7 and dm[3].home_manager_id is None and dm[3].away_manager_id is None
    managers = {r.manager_id: r for r in star.dim_manager(matches).collect()}
    assert set(managers) == {101, 102, 7, 8}
    assert managers[7].manager_dob is None and managers[8].manager_dob == dt.date(1980, 5, 5)
    assert star.dim_referee(matches).count() == 0


def test_event_type_spellings_and_fouls(spark):
    f = "events/5.json"
    rows = [
        event("a", f, 1, 1, 42, "Ball Receipt*"),
        event("b", f, 1, 1, 42, "Ball Receipt"),
        event("c", f, 1, 1, 22, "Foul Committed", foul_committed={"type": None, "card": None}),
        event("d", f, 1, 1, 21, "Foul Won", foul_won={"defensive": None}),
        event("e", f, 1, 1, 30, "Pass", **{"pass": {"type": ref(65, "Kick Off"), "length": None, "angle": None,
                                                  "height": None, "outcome": None, "recipient": None,
                                                  "end_location": None}}),
    ]
    events = frame(spark, "events", rows)
    types = star.dim_event_type(events)
    got = {(r.source_type_id, r.source_subtype_id): (r.event_type_name, r.event_type_sk) for r in types.collect()}
    assert got[(42, None)] == ("Ball Receipt", 3)
    assert sorted(v[1] for v in got.values()) == [0, 1, 2, 3]
    facts = {r.event_id: r for r in star.fact_events(events, types).collect()}
    assert facts["c"].foul_type is None and facts["d"].foul_type == "Foul Won"
    assert facts["e"].end_location_x is None
    assert facts["a"].event_type_sk == facts["b"].event_type_sk == 3
    assert len(facts) == 5
