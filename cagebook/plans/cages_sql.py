"""DuckDB SQL equivalents of the cage reports."""

from cagebook.plans.shared_sql import QUOTED_EAR, WITH_ROSTER, listed

DESCRIPTION_AGGREGATES = f"""{listed("tag")} AS tags, {listed("color")} AS colors, {listed(QUOTED_EAR)} AS ears,
    {listed("lineage")} AS lineages"""

CAGE_SUMMARY = f"""{WITH_ROSTER}
SELECT cage, cage_size, disp_count, disp_fraction, {listed("sex")} AS sexes,
    {listed("status")} AS statuses, {DESCRIPTION_AGGREGATES}, {listed("birth_date")} AS birth_dates
FROM live GROUP BY cage, cage_size, disp_count, disp_fraction"""

FEMALE_CONSOLIDATION = f"""{WITH_ROSTER}
SELECT cage, status, count(*) AS group_size, cage_size, disp_fraction, {DESCRIPTION_AGGREGATES}
FROM live WHERE sex = 'F' AND disp_fraction > 0 AND disp_fraction < 1
GROUP BY cage, status, cage_size, disp_fraction"""

EUTHANASIA_SHEET = f"""{WITH_ROSTER}
SELECT cage, status, {listed("tag")} AS tags, {listed("lineage")} AS lineages
FROM live GROUP BY cage, status"""

SURPLUS_REPORT = f"""{WITH_ROSTER}
SELECT row_id, row_number() OVER (ORDER BY disp_fraction DESC, cage DESC, row_id) AS rank_no,
    tag, cage, sex, status, cage_size, disp_fraction
FROM live WHERE 5 * disp_count >= cage_size"""

BREEDER_CAGES = f"""{WITH_ROSTER}
SELECT cage, disp_fraction, {listed("sex")} AS sexes, {DESCRIPTION_AGGREGATES}
FROM live WHERE status = 'breeder' GROUP BY cage, disp_fraction"""

CAGE_CONTENTS_BY_SEX = f"""{WITH_ROSTER}
SELECT cage, sex, count(*) AS animals, {listed("color")} AS colors, {listed("status")} AS statuses,
    {listed("lineage")} AS lineages
FROM live WHERE sex IS NOT NULL GROUP BY cage, sex"""

STATUS_CROSSTAB = f"""{WITH_ROSTER}
SELECT cage,
    nullif(count(*) FILTER (status = '-'), 0) AS unmarked,
    nullif(count(*) FILTER (status = 'dispensible'), 0) AS dispensible,
    nullif(count(*) FILTER (status = 'disp'), 0) AS disp,
    nullif(count(*) FILTER (status = 'breeder'), 0) AS breeder,
    nullif(count(*) FILTER (status = 'hold'), 0) AS hold,
    nullif(count(*) FILTER (status = 'experimental'), 0) AS experimental,
    nullif(count(*) FILTER (status = 'requested euthanasia'), 0) AS requested_euthanasia,
    nullif(count(*) FILTER (status NOT IN ('-', 'dispensible', 'disp', 'breeder', 'hold',
        'experimental', 'requested euthanasia')), 0) AS other
FROM live GROUP BY cage"""

SOLO_HOUSED_MALES = f"""{WITH_ROSTER}
SELECT row_id, tag, cage, lineage, status
FROM live WHERE cage_size = 1 AND sex = 'M' AND lineage IN ('1763PB#7', '1763PB#3')"""

CONSECUTIVE_TAGS = f"""{WITH_ROSTER}, numbered AS (
    SELECT cage, row_id,
        if(regexp_full_match(tag_clean, '[0-9]{{1,18}}'), TRY_CAST(tag_clean AS BIGINT), NULL) AS n
    FROM live
), steps AS (
    SELECT cage, row_number() OVER lines = 1 OR coalesce(n - lag(n) OVER lines = 1, false) AS fits
    FROM numbered WINDOW lines AS (PARTITION BY cage ORDER BY row_id)
)
SELECT cage, count(*) AS animals, bool_and(fits) AS consecutive FROM steps GROUP BY cage"""
