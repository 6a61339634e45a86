"""Column-level helpers shared by the operators."""

from matchlake.functions.columns import (
    first_non_null,
    match_id_from_file_name,
    position_group,
    round_half_up,
    safe_ratio,
    season_label,
    similarity_score,
    strict_date,
)
from matchlake.functions.frames import keep_smallest

__all__ = [
    "first_non_null",
    "keep_smallest",
    "match_id_from_file_name",
    "position_group",
    "round_half_up",
    "safe_ratio",
    "season_label",
    "similarity_score",
    "strict_date",
]
