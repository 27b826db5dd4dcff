"""DuckDB reference queries for the search jobs."""

from cagebook.plans.shared_sql import WITH_ROSTER

TAG_SEARCH = f"""{WITH_ROSTER}
SELECT request_id, row_id, tag, cage, sex, lineage FROM asked JOIN roster USING (tag)"""

CAGEMATES = f"""{WITH_ROSTER}, flagged AS (
    SELECT *, coalesce(tag IN (SELECT tag FROM asked), false) AS requested FROM live
)
SELECT row_id, requested, tag, cage, ear, sex, color, dob, lineage
FROM flagged QUALIFY bool_or(requested) OVER (PARTITION BY cage)"""

AGE_WINDOW_COUNTS = f"""{WITH_ROSTER}, bounded AS (
    SELECT request_id, coalesce(lineage_text, '') AS in_lineage, coalesce(sex_text, '') AS in_sex,
        on_date - if(oldest_weeks BETWEEN 0 AND 1000,
            TRY_CAST(floor(7 * oldest_weeks) AS INT), NULL) AS earliest_birth,
        on_date - if(youngest_weeks BETWEEN 0 AND 1000,
            TRY_CAST(ceil(7 * youngest_weeks) AS INT), NULL) AS latest_birth
    FROM age_requests
)
SELECT request_id, earliest_birth, latest_birth,
    count(*) FILTER (contains(lineage, in_lineage) AND contains(sex, in_sex)) AS animals
FROM bounded LEFT JOIN animals ON birth_date BETWEEN earliest_birth AND latest_birth
GROUP BY request_id, earliest_birth, latest_birth"""

TEXT_SEARCH = """
SELECT 'cages' AS search_name, row_id, tag, cage AS cell
FROM roster WHERE regexp_matches(cage, '1036|1037')
UNION ALL SELECT 'notes', row_id, tag, notes FROM roster WHERE contains(lower(notes), 'prolapse')
UNION ALL SELECT 'crosses', row_id, tag, dod
FROM roster WHERE regexp_matches(lower(dod), 'cross|putative')
UNION ALL SELECT 'away', row_id, tag, cage
FROM roster WHERE cage IS NULL OR contains(cage, 'HOP')"""

COHORT_FLAGS = f"""{WITH_ROSTER}, flags AS (
    SELECT row_id,
        contains(lineage, 'Cas9 x') AS experimental,
        contains(lineage, 'PB#') AS pb,
        contains(lineage, 'ins') AS ins,
        contains(lineage, 'fCas9') AS fcas9,
        fcas9 AND contains(lineage, 'hCD2') AS hcd2,
        fcas9 AND contains(lower(lineage), 'syn') AS syn,
        lower(sex) = 'f' AS female,
        lower(sex) = 'm' AS male,
        birth_date > DATE '2020-04-01' AS not_ancient,
        birth_date < DATE '2020-10-20' AS not_new,
        status = 'breeder' AS breeder,
        status = 'requested euthanasia' AS euth_requested,
        contains(status, 'fd') AS found_dead,
        NOT euth_requested AND NOT found_dead AS working,
        regexp_matches(status, 'tier1_confirmed|breed') AS tier1,
        contains(status, 'hold') AND sex = 'F' AS held_female,
        regexp_matches(status, 'experimental|~breeder') OR contains(lineage, 'Exp')
            AS in_experiment,
        regexp_matches(status, 'confirmed|xcas9|transferred|tier1|breeder-may20') AS allocated,
        regexp_matches(status, 'pbf|pb3') AND contains(status, 'tier1') AS tier1_lines,
        regexp_matches(status, 'fd|breeder-may|experimental') AS unavailable
    FROM live
)
SELECT row_id, coalesce(COLUMNS(* EXCLUDE (row_id)), false) FROM flags"""

SELECT_COHORT = f"""{WITH_ROSTER}
SELECT row_id, tag, ear, sex, color, dob, lineage, status
FROM live WHERE contains(lineage, 'ins') AND birth_date < DATE '2020-10-20'"""

HELD_FEMALES = f"""{WITH_ROSTER}
SELECT row_id, tag, cage, ear, sex, color, dob, lineage, plate, status, genotype, father, mother
FROM live WHERE contains(status, 'hold') AND sex = 'F'"""

FREEZER_SAMPLES = """
SELECT row_id, row_number() OVER (ORDER BY tag, row_id) AS rank_no, tag, cage, lineage,
    notebook_info
FROM roster
WHERE tag IS NOT NULL AND lineage IS DISTINCT FROM 'J024858-Cas9'
    AND NOT regexp_matches(coalesce(notebook_info, ''), '^(T|Plate)')"""

AGE_WINDOW_ANIMALS = f"""{WITH_ROSTER}
SELECT window_name, row_id, tag, cage, ear, sex, color, birth_date, day - birth_date AS age_days,
    genotype, lineage
FROM animals, (VALUES
    ('young_females', DATE '2019-09-16', 1, 4, '', 'F'),
    ('all_young', DATE '2019-10-04', 0, 10, '', ''),
    ('main_males', DATE '2021-12-15', 6.5, 13, 'PB#[37]|ins21', '^[Mm]')
) AS windows(window_name, day, youngest, oldest, lineages, sexes)
WHERE age_days BETWEEN 7 * youngest AND 7 * oldest
    AND regexp_matches(lineage, lineages) AND regexp_matches(sex, sexes)"""
