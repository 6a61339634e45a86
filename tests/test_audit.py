"""The raw-file audit on a small made-up table."""

from __future__ import annotations

import datetime as dt

from matchlake.operators import audit
from tests.helpers import event, frame


def test_audit_counts_rows_ids_and_repeats(spark):
    arrived = dt.datetime(2021, 1, 3, 12, tzinfo=dt.timezone.utc)
    first = event("a", "events/7.json", 1, 1, 30, "Pass", file_modified=arrived)
    rows = [first, first, first | {"minute": 5}, event("b", "events/x.json", 1, None, 30, "Pass")]
    matches = frame(spark, "matches", [{"match_id": 7, "match_date": "2021-01-01"}])
    found = audit.raw_file_audit(frame(spark, "events", rows), frame(spark, "lineups", []), matches)
    got = {r.file_name: (r.match_id, r.rows, r.distinct_ids, r.repeated_rows, r.known_match, r.days_late) for r in found.collect()}
    assert got == {"events/7.json": (7, 3, 1, 1, True, 2), "events/x.json": (None, 1, 1, 0, False, None)}
