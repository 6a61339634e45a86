"""A small made-up match with results worked out by hand.

Match 1 on 2020-08-01: team 1 beats team 2 at home, 1-0. Player 11 makes four
passes to player 12 (the first is delivered twice, the last fails); player 12
carries and scores; player 21 dribbles and counterpresses; one stoppage has no
player. All names and ids are made up for the test.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from matchlake.plans.tables import Tables
from tests.helpers import event, frame, ref

FILE = "events/1.json"
WHEN = dt.datetime(2020, 8, 2, 12, 0, tzinfo=dt.timezone.utc)


def pass_(end_x, recipient=12, outcome=None):
    return {"type": None, "length": 10.0, "angle": 0.0, "height": ref(1, "Ground Pass"),
            "outcome": ref(9, outcome) if outcome else None, "recipient": ref(recipient),
            "end_location": [float(end_x), 40.0]}


def worked_events():
    rows = [
        event("e1", FILE, 1, 11, 30, "Pass", location=[20.0, 40.0], **{"pass": pass_(31)}),
        event("e1", FILE, 1, 11, 30, "Pass", location=[20.0, 40.0], **{"pass": pass_(31)}),
        event("e2", FILE, 1, 11, 30, "Pass", location=[30.0, 40.0], **{"pass": pass_(40)}),
        event("e3", FILE, 1, 11, 30, "Pass", location=[40.0, 40.0], **{"pass": pass_(35)}),
        event("e4", FILE, 1, 11, 30, "Pass", location=[50.0, 20.0],
              **{"pass": pass_(90, outcome="Incomplete")}),
        event("e5", FILE, 1, 12, 43, "Carry", location=[60.0, 40.0], duration=1.5,
              carry={"end_location": [75.0, 40.0]}),
        event("e6", FILE, 1, 12, 16, "Shot", location=[108.0, 40.0], duration=0.5,
              shot={"type": ref(87, "Open Play"), "xg": 0.25, "outcome": ref(97, "Goal"),
                    "technique": None, "body_part": None, "end_location": [120.0, 40.0, 1.0]}),
        event("e7", FILE, 2, 21, 14, "Dribble", location=[50.0, 50.0], duration=0.0,
              dribble={"outcome": ref(8, "Complete")}),
        event("e8", FILE, 2, 21, 17, "Pressure", location=[40.0, 30.0], duration=1.5,
              possession_team=1, counterpress=True),
        event("e9", FILE, 2, None, 99, "Stoppage", duration=2.5),
    ]
    for i, r in enumerate(rows):
        r["index"] = i
        r["file_modified"] = WHEN
    return rows


def worked_match_record():
    def side(prefix, team_id, manager_id):
        return {f"{prefix}_team_id": team_id, f"{prefix}_team_name": f"Team {team_id}",
                f"{prefix}_team_gender": "male", f"{prefix}_team_group": None,
                "country": ref(1, "Nowhere"),
                "managers": [{"id": manager_id, "name": f"Coach {manager_id}", "nickname": None,
                              "dob": "1970-01-01", "country": ref(1, "Nowhere")}]}

    return {
        "file_name": "matches/1/1.json", "file_modified": WHEN, "match_id": 1,
        "match_date": "2020-08-01", "kick_off": "15:00:00.000",
        "competition": {"competition_id": 1, "country_name": "Nowhere", "competition_name": "League"},
        "season": {"season_id": 1, "season_name": "2020/2021"},
        "home_team": side("home", 1, 101), "away_team": side("away", 2, 102),
        "home_score": 1, "away_score": 0, "match_status": "available", "match_week": 1,
        "competition_stage": ref(1, "Regular Season"),
        "stadium": {"id": 5, "name": "Ground", "country": ref(1, "Nowhere")},
        "referee": None,
    }


def worked_lineups():
    def player(pid, pos):
        return {"player_id": pid, "player_name": f"Player {pid}", "player_nickname": None,
                "jersey_number": pid, "country": None,
                "positions": [{"position_id": pos, "position": f"Position {pos}", "from": "00:00",
                               "to": None, "start_reason": "Starting XI", "end_reason": None}]}

    return [
        {"file_name": "lineups/1.json", "file_modified": WHEN, "team_id": 1, "team_name": "Team 1",
         "lineup": [player(11, 10), player(12, 23)]},
        {"file_name": "lineups/1.json", "file_modified": WHEN, "team_id": 2, "team_name": "Team 2",
         "lineup": [player(21, 15)]},
    ]


def worked_tables(spark: SparkSession) -> Tables:
    competitions = frame(spark, "competitions", [{
        "competition_id": 1, "season_id": 1, "country_name": "Nowhere", "competition_name": "League",
        "competition_gender": "male", "competition_youth": False, "competition_international": False,
        "season_name": "2020/2021", "match_updated": None}])
    return Tables(
        spark,
        competitions=competitions,
        matches=frame(spark, "matches", [worked_match_record()]),
        lineups=frame(spark, "lineups", worked_lineups()),
        events=frame(spark, "events", worked_events()),
    )
