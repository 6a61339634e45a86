"""Sources and sinks: raw readers, table writers and typed loads."""

from matchlake.sources.raw import (
    event_files_for_matches,
    lineup_files_for_matches,
    read_competitions,
    read_events,
    read_landed,
    read_landed_path,
    read_lineups,
    read_matches,
    read_raw_json,
    with_match_id,
)
from matchlake.sources.sinks import (
    TableStore,
    conform_to,
    materialize_view,
    publish_upper_case,
)

__all__ = [
    "TableStore",
    "conform_to",
    "event_files_for_matches",
    "lineup_files_for_matches",
    "materialize_view",
    "publish_upper_case",
    "read_competitions",
    "read_events",
    "read_landed",
    "read_landed_path",
    "read_lineups",
    "read_matches",
    "read_raw_json",
    "with_match_id",
]
