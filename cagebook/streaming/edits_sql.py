"""DuckDB reference queries for the final results of the streaming roster edit jobs."""

from cagebook.plans.merges_sql import APPLY_ROSTER_EDITS
from cagebook.plans.shared_sql import STATUS, as_date

_IS_DEAD = (
    f"({as_date('dod')} IS NOT NULL OR regexp_matches({STATUS}, 'sperm|f.d.|mia.'))"
)

STREAM_ROSTER_UPSERT = """
SELECT row_id, edit_id AS last_edit_id, deleted, tag, cage, sex, genotype, dob, dod, lineage,
    count(DISTINCT edit_id) OVER (PARTITION BY row_id) AS edits
FROM roster_edits
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY edited_at DESC, edit_id DESC) = 1"""

STREAM_DAILY_MARKS = f"""
SELECT CAST(make_timestamp(epoch_us(edited_at)) AS DATE) AS edit_day, CASE
        WHEN deleted THEN 'deleted'
        WHEN {_IS_DEAD} THEN 'dead'
        WHEN contains({STATUS}, 'transfer') THEN 'transfer'
        WHEN starts_with({STATUS}, 'disp') THEN 'surplus'
        WHEN contains({STATUS}, 'breeder') THEN 'breeder'
        ELSE 'other' END AS kind,
    count(*) AS edits,
    count(*) FILTER (epoch_us(synced_at) - epoch_us(edited_at) > 3600000000) AS late_edits
FROM (SELECT DISTINCT * FROM roster_edits) GROUP BY edit_day, kind"""

STREAM_CAGE_SURPLUS = f"""
SELECT cage, count(*) AS cage_size, count(*) FILTER (starts_with({STATUS}, 'disp')) AS disp_count,
    disp_count / cage_size AS disp_fraction
FROM ({APPLY_ROSTER_EDITS}) WHERE cage IS NOT NULL AND NOT {_IS_DEAD} GROUP BY cage"""
