"""DataFrame -> DataFrame operators the reports are built from."""

from edrlens.operators.aggregate import (
    collect_members,
    distinct_records,
    records_and_tonnage_by,
    sum_by,
    tonnage_and_hits_by,
    tonnage_by,
)
from edrlens.operators.enrich import (
    DEDUPE_LOOKUP,
    DEDUPE_RECORDS,
    classify_content,
    gateway_map,
)
from edrlens.operators.joins import (
    broadcast_if_bounded,
    join_gateway,
    join_mime_lookup,
    row_count_at_most,
    with_mime_type,
)
from edrlens.operators.rows import keep_matching, parse_timestamps
from edrlens.operators.topn import (
    join_rankings,
    top_n_members,
    top_n_members_fused,
    top_n_members_stacked,
)
from edrlens.operators.window import dense_rank_by, percent_of_group, with_percent_of_group

__all__ = [
    "DEDUPE_LOOKUP",
    "DEDUPE_RECORDS",
    "broadcast_if_bounded",
    "classify_content",
    "collect_members",
    "dense_rank_by",
    "distinct_records",
    "gateway_map",
    "join_gateway",
    "join_mime_lookup",
    "join_rankings",
    "keep_matching",
    "parse_timestamps",
    "percent_of_group",
    "records_and_tonnage_by",
    "row_count_at_most",
    "sum_by",
    "tonnage_and_hits_by",
    "tonnage_by",
    "top_n_members",
    "top_n_members_fused",
    "top_n_members_stacked",
    "with_mime_type",
    "with_percent_of_group",
]
