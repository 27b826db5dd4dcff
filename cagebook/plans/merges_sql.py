"""DuckDB SQL equivalents of the merge jobs."""

from cagebook.plans.plates_sql import WITH_SAMPLES
from cagebook.plans.shared_sql import clean_tag

APPLY_ROSTER_EDITS = """
WITH winners AS (
    SELECT * FROM roster_edits
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY edited_at DESC, edit_id DESC) = 1
)
SELECT *, CAST(NULL AS BIGINT) AS last_edit_id FROM roster ANTI JOIN winners USING (row_id)
UNION ALL
SELECT w.row_id, w.tag, w.cage, ear, w.sex, color, name, w.genotype, w.dob, w.dod, father, mother,
    w.lineage, genotyping_library, plate, notes, notebook_info, edit_id
FROM winners w LEFT JOIN roster USING (row_id) WHERE NOT deleted"""

MERGE_PLATE_ROWS = f"""{WITH_SAMPLES}, winners AS (
    SELECT *, {clean_tag("tag")} AS tag_clean FROM samples WHERE tag_clean IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY tag_clean)
), lines AS (
    SELECT *, {clean_tag("tag")} AS tag_clean FROM roster
)
SELECT r.row_id AS roster_row_id, w.row_id AS sample_row_id,
    if(coalesce(w.plate, r.plate) IS DISTINCT FROM r.plate
        OR (r.genotype IS NULL AND w.genotype IS NOT NULL), 'updated', 'unchanged') AS action,
    r.tag, r.cage, r.sex, coalesce(r.genotype, w.genotype) AS genotype, r.lineage,
    coalesce(w.plate, r.plate) AS plate
FROM lines r LEFT JOIN winners w USING (tag_clean)
UNION ALL
SELECT NULL, row_id, 'inserted', tag, cage, sex, genotype, lineage, plate
FROM winners ANTI JOIN lines USING (tag_clean)"""

ROSTER_HISTORY = """
WITH lines AS (
    SELECT *, false AS deleted FROM roster
    UNION ALL BY NAME (
        SELECT * FROM roster_edits
        QUALIFY row_number() OVER (PARTITION BY row_id, edited_at ORDER BY edit_id DESC) = 1
    )
), changes AS (
    SELECT *, if(deleted, NULL, [tag, cage, sex, genotype, dob, dod, lineage]) AS state FROM lines
    QUALIFY state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY row_id ORDER BY edited_at NULLS FIRST)
)
SELECT row_id, count(state) OVER in_time AS version_no, tag, cage, sex, genotype, dob, dod, lineage,
    edited_at AS valid_from, lead(edited_at) OVER in_time AS valid_to
FROM changes WINDOW in_time AS (PARTITION BY row_id ORDER BY edited_at NULLS FIRST)
QUALIFY NOT deleted"""
