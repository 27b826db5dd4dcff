"""DuckDB SQL equivalents of the roster jobs."""

from cagebook.plans.shared_sql import (
    CAGE_METRICS,
    IS_BLANK,
    QUOTED_EAR,
    WITH_ROSTER,
    canonical,
    clean_tag,
    tag_label,
    trim,
)

CLEAN_ROSTER = f"""{WITH_ROSTER}, filled AS (
    SELECT * REPLACE (
        coalesce(sex, 'temp') AS sex,
        coalesce(cage, 'not included yet') AS cage,
        coalesce(lineage, 'NA') AS lineage)
    FROM animals WHERE NOT {IS_BLANK}
), counted AS (
    SELECT *, {CAGE_METRICS} FROM filled
)
SELECT row_id, tag, tag_clean, cage, {QUOTED_EAR} AS ear, sex, lineage, status, birth_date,
    death_date, plate_id, position, disp_count, cage_size, disp_fraction
FROM counted WHERE NOT contains(status, 'transfer')"""

LIVE_ROSTER = f"""{WITH_ROSTER}
SELECT row_id, tag, tag_clean, cage, {QUOTED_EAR} AS ear, sex, lineage, status, birth_date,
    plate_id, position, disp_count, cage_size, disp_fraction
FROM live"""

COLONY_STATS = f"""{WITH_ROSTER},
loaded AS (SELECT * FROM animals WHERE NOT {IS_BLANK}),
alive AS (SELECT * FROM loaded WHERE NOT is_dead),
on_site AS (SELECT * FROM alive WHERE NOT contains(status, 'transfer')),
facility AS (SELECT * FROM on_site WHERE regexp_matches(cage, '(?i)NRB|HAT|HOP')),
stages (stage, animals, cages) AS (
    SELECT 'loaded', count(*), count(DISTINCT [cage]) FROM loaded
    UNION ALL SELECT 'alive', count(*), count(DISTINCT [cage]) FROM alive
    UNION ALL SELECT 'on_site', count(*), count(DISTINCT [cage]) FROM on_site
    UNION ALL SELECT 'facility', count(*), count(DISTINCT [cage]) FROM facility
)
SELECT *, cages >= 200 AS needs_reorg FROM stages"""

NORMALIZE_TAGS = f"""{WITH_ROSTER}
SELECT row_id, tag, tag_clean, tag IS NOT NULL AND tag_clean IS NULL AS tag_invalid,
    {tag_label("tag")} AS tag_label
FROM animals"""

PARSE_ROSTER_DATES = f"""{WITH_ROSTER}
SELECT row_id, birth_date, dob IS NOT NULL AND birth_date IS NULL AS dob_invalid, death_date, status
FROM animals"""

PARSE_PLATE_POSITIONS = f"""{WITH_ROSTER}
SELECT row_id, plate_id, well_row, well_col, position,
    plate IS NOT NULL AND well_row IS NULL AS plate_invalid
FROM animals"""

ROSTER_WITH_ARCHIVE = f"{WITH_ROSTER} SELECT * FROM both_tabs"

LINEAGE_SPELLINGS = f"""{WITH_ROSTER}
SELECT row_number() OVER (ORDER BY min(row_id)) - 1 AS spelling_no, lineage,
    {canonical("lineage")} AS canonical, count(*) AS animals
FROM live GROUP BY lineage"""

SIMILAR_LINEAGES = f"""
WITH spellings AS (
    SELECT lineage, lower({trim("lineage")}) AS text, count(*) AS animals
    FROM roster WHERE lineage IS NOT NULL GROUP BY lineage
), pairs AS (
    SELECT rare.lineage, rare.animals, rare.text AS a, common.text AS b,
        common.lineage AS suggestion, common.animals AS suggestion_animals
    FROM spellings rare JOIN spellings common ON common.animals >= 10 * rare.animals
)
SELECT lineage, animals, suggestion, suggestion_animals
FROM pairs
WHERE a = b OR list_bool_or(list_transform(range(length(a) + 1), lambda n:
    left(a, n) = left(b, n)
    AND (a[n + 2:] = b[n + 2:] OR a[n + 1:] = b[n + 2:] OR a[n + 2:] = b[n + 1:])))
QUALIFY row_number() OVER (PARTITION BY lineage ORDER BY suggestion_animals DESC, suggestion) = 1"""

COLUMN_FILL_COUNTS = f"""{WITH_ROSTER}
SELECT lineage, count(*) AS animals, count(tag) AS n_tag, count(ear) AS n_ear, count(sex) AS n_sex,
    count(color) AS n_color, count(name) AS n_name, count(genotype) AS n_genotype,
    count(dob) AS n_dob, count(dod) AS n_dod, count(father) AS n_father, count(mother) AS n_mother,
    count(genotyping_library) AS n_genotyping_library, count(plate) AS n_plate,
    count(notes) AS n_notes, count(notebook_info) AS n_notebook_info
FROM live WHERE lineage IS NOT NULL GROUP BY lineage"""

VALIDATE_ROSTER = f"""{WITH_ROSTER}, lines AS (
    SELECT *, count(tag_clean) OVER (PARTITION BY tag_clean) AS namesakes
    FROM animals WHERE NOT {IS_BLANK} AND tag IS DISTINCT FROM 'Tag'
), pieces AS (
    SELECT row_id, tag_clean, unnest(string_split(father, '/')) AS piece FROM lines
    UNION ALL SELECT row_id, tag_clean, unnest(string_split(mother, '/')) FROM lines
), parents AS (
    SELECT row_id, tag_clean, {clean_tag("piece")} AS parent FROM pieces WHERE parent IS NOT NULL
)
SELECT row_id, 'blank' AS problem FROM animals WHERE {IS_BLANK}
UNION SELECT row_id, 'header' FROM animals WHERE tag = 'Tag'
UNION SELECT row_id, 'no_tag' FROM lines WHERE tag_clean IS NULL
UNION SELECT row_id, 'repeated_tag' FROM lines WHERE namesakes > 1
UNION SELECT row_id, 'no_cage' FROM lines WHERE cage IS NULL
UNION SELECT row_id, 'bad_sex' FROM lines WHERE sex IS NULL OR sex NOT IN ('F', 'M')
UNION SELECT row_id, 'bad_dob' FROM lines WHERE dob IS NOT NULL AND birth_date IS NULL
UNION SELECT row_id, 'death_before_birth' FROM lines WHERE death_date < birth_date
UNION SELECT row_id, 'own_parent' FROM parents WHERE parent = tag_clean
UNION SELECT row_id, 'unknown_parent' FROM parents
    ANTI JOIN records ON records.tag_clean = parents.parent"""
