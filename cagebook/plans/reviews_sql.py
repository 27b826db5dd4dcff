"""DuckDB SQL equivalents of the review jobs."""

from cagebook.plans.shared_sql import WITH_ROSTER, canonical

_LINEAGE_OR_NA = "coalesce(lineage, 'NA')"


def _build_occupancy_query(
    dead_predicate: str, rooms: list[str], lineage_expr: str
) -> str:
    return f"""{WITH_ROSTER}, kept AS (
    SELECT cage, status, {lineage_expr} AS name,
        list_filter({rooms}, lambda code: regexp_matches(cage, code, 'i'))[1] AS place
    FROM animals WHERE NOT ({dead_predicate})
)
SELECT ['lineage', 'room', NULL, 'colony'][grouping(place, name) + 1] AS level,
    coalesce(place, '*') AS room, coalesce(name, '*') AS lineage, count(*) AS animals,
    count(*) FILTER (starts_with(status, 'disp')) AS surplus, count(DISTINCT cage) AS cages,
    cages >= 200 AS needs_reorg
FROM kept WHERE place IS NOT NULL GROUP BY ROLLUP (place, name)"""


CUSTOM_REVIEW = _build_occupancy_query(
    "is_dead", ["NRB", "HAT", "HOP"], canonical(_LINEAGE_OR_NA)
)

COLONY_REVIEW = _build_occupancy_query(
    "is_dead OR regexp_matches(status, 'euthan|fd')",
    ["NRB", "HAT", "HOP", "AA"],
    f"""CASE
        WHEN contains(lower(lineage), 'pb3') THEN '1763PB#3'
        WHEN contains(lower(lineage), 'pb21') THEN 'PB#21'
        WHEN contains(lower(lineage), 'pb7') THEN '1763PB#7'
        WHEN contains(lower(lineage), 'pbf') THEN '1853PBF#1'
        ELSE {_LINEAGE_OR_NA} END""",
)

CULL_PLAN = f"""{WITH_ROSTER}, fates AS (
    SELECT cage, sex, starts_with(status, 'disp') AS is_surplus, is_surplus AND NOT coalesce(
        tag_clean IN (SELECT tag FROM slots WHERE regexp_matches(source_file, 'compositions[12]'))
        OR tag IN (SELECT tag FROM asked), false) AS goes
    FROM live
), cages AS (
    SELECT cage, count(*) FILTER (goes) AS culled,
        count(*) FILTER (is_surplus AND NOT goes) AS spared, count(*) - culled AS remaining,
        CASE WHEN culled = 0 THEN 'keep' WHEN remaining = 0 THEN 'close'
            WHEN count(*) FILTER (NOT goes AND sex = 'F') = remaining THEN 'merge'
            ELSE 'thin' END AS action
    FROM fates GROUP BY cage HAVING bool_or(is_surplus)
)
SELECT *, if(action IN ('close', 'merge'), row_number() OVER (
    PARTITION BY action IN ('close', 'merge') ORDER BY remaining, culled DESC, cage
), NULL) AS priority
FROM cages"""
