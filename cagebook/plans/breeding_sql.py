"""DuckDB SQL equivalents of the breeding jobs."""

from cagebook.plans.shared_sql import (
    DECIMAL_PATTERN,
    QUOTED_EAR,
    WITH_ROSTER,
    clean_tag,
    listed,
    trim,
)

_PLAN_PATH_PATTERN = "'^Breedings/([^/-]+)-([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{6})[/_]'"
_FIRST_CHOICE_JOIN = (
    "slots ON slots.tag = tag_clean AND contains(source_file, 'compositions1')"
)
_YOUNG_NON_BREEDER = """birth_date > DATE '2020-04-01'
    AND NOT regexp_matches(status, 'tier1_confirmed|breed')"""

BREEDER_LIST = rf"""
WITH files AS (
    SELECT path, regexp_split_to_array(content, '\r?\n') AS lines,
        string_split(lines[1], chr(9)) AS header,
        list_filter(lines[2:], lambda line: line <> '') AS matings,
        regexp_extract(path, {_PLAN_PATH_PATTERN}, 2) AS written
    FROM breeding_files WHERE list_contains(header, 'Male')
), matings AS (
    SELECT path, header, written, unnest(range(1, len(matings) + 1)) AS mating_no,
        string_split(unnest(matings), chr(9)) AS cells
    FROM files
), roles AS (
    SELECT *, unnest(['Male', 'Female1', 'Female2']) AS title FROM matings
)
SELECT path, mating_no, lower(title) AS role,
    nullif(trim(cells[list_position(header, title)], 't'), '') AS tag,
    nullif(regexp_extract(path, {_PLAN_PATH_PATTERN}, 1), '') AS plan_lineage,
    CAST(if(length(written) = 6, try_strptime('20' || written, '%Y%m%d'),
        try_strptime(written, '%Y-%m-%d')) AS DATE) AS plan_date,
    CASE WHEN contains(path, 'compositions1') THEN 1 WHEN contains(path, 'compositions2') THEN 2
    END AS tier
FROM roles"""

AUDIT_BREEDING_FILES = f"""{WITH_ROSTER}
SELECT path, mating_no, role, row_id, planned.tag, plan_lineage, plan_date, cage, sex, lineage,
    status, row_id IS NOT NULL AS in_roster
FROM ({BREEDER_LIST}) planned LEFT JOIN live ON tag_clean = planned.tag
WHERE planned.tag IS NOT NULL"""

BREEDER_TIERS = f"""{WITH_ROSTER}
SELECT 1 AS tier, tag FROM slots WHERE tag IS NOT NULL AND contains(source_file, 'compositions1')
UNION SELECT 2, tag FROM slots WHERE tag IS NOT NULL AND contains(source_file, 'compositions2')"""

EMPTY_PLAN_SLOTS = (
    f"{WITH_ROSTER} SELECT row_id, source_file, role FROM slots WHERE tag IS NULL"
)

PLANNED_BREEDERS = f"""{WITH_ROSTER}
SELECT row_id, tag, cage, ear, sex, color, dob, lineage, plate, status
FROM live SEMI JOIN {_FIRST_CHOICE_JOIN}"""

MISSING_BREEDERS = f"""{WITH_ROSTER}
SELECT DISTINCT tag FROM slots ANTI JOIN live ON tag_clean = slots.tag WHERE tag IS NOT NULL"""

BREEDER_MARKING_CHECK = f"""{WITH_ROSTER}
SELECT source_file, count(DISTINCT slots.tag) AS tags,
    count(DISTINCT slots.tag) FILTER (live.row_id IS NULL) AS missing,
    count(DISTINCT status) + least(missing, 1) AS statuses, statuses = 1 AS all_same,
    if(all_same AND missing = 0, min(status), NULL) AS only_status
FROM slots LEFT JOIN live ON tag_clean = slots.tag WHERE slots.tag IS NOT NULL
GROUP BY source_file"""

FIRST_CHOICE_CAGES = f"""{WITH_ROSTER}
SELECT cage, cage_size, {listed("tag")} AS tags, {listed(QUOTED_EAR)} AS ears,
    {listed("color")} AS colors, {listed("lineage")} AS lineages, {listed("sex")} AS sexes
FROM live WHERE regexp_matches(status, 'pbf|pb3') AND contains(status, 'tier1')
GROUP BY cage, cage_size"""

RANK_BREEDER_CANDIDATES = f"""{WITH_ROSTER}
SELECT row_id, row_number() OVER (ORDER BY hgrna_early_mid DESC NULLS LAST, row_id) AS rank_no,
    tag, cage, lineage, birth_date, status, hgrna_early_mid, hgrna_active
FROM live ANTI JOIN {_FIRST_CHOICE_JOIN}
WHERE lower(sex) = 'm' AND contains(lineage, 'PB#') AND {_YOUNG_NON_BREEDER}"""

UNALLOCATED_MALES = f"""{WITH_ROSTER}
SELECT row_id, row_number() OVER (ORDER BY hgrna_active DESC, row_id) AS rank_no,
    tag, cage, lineage, status, e_num, i_num, s_num, hgrna_total, hgrna_active
FROM live
WHERE lower(sex) = 'm' AND contains(lineage, 'PB#') AND status <> 'requested euthanasia'
    AND NOT regexp_matches(status, 'confirmed|xcas9|transferred|tier1|breeder-may20')"""

UNPLANNED_MALES = f"""{WITH_ROSTER}
SELECT row_id,
    row_number() OVER (ORDER BY e_num NULLS LAST, i_num NULLS LAST, s_num NULLS LAST, row_id)
        AS rank_no,
    tag, cage, sex, lineage, e_num, i_num, s_num
FROM live ANTI JOIN slots ON slots.tag = tag_clean
WHERE contains(lineage, 'PB#') AND lower(sex) IS DISTINCT FROM 'f'
    AND status <> 'requested euthanasia'
    AND NOT regexp_matches(status, 'fd|breeder-may|experimental')"""

RANK_BY_MUTATION_SCORE = f"""{WITH_ROSTER}, scored AS (
    SELECT *, {trim("split_part(genotype, ':', 2)")} AS piece,
        if(regexp_full_match(piece, {DECIMAL_PATTERN}), TRY_CAST(piece AS DOUBLE), NULL) AS mutation_score
    FROM live ANTI JOIN {_FIRST_CHOICE_JOIN}
    WHERE contains(lineage, 'Cas9 x') AND {_YOUNG_NON_BREEDER}
)
SELECT row_id, row_number() OVER (ORDER BY mutation_score DESC NULLS LAST, row_id) AS rank_no,
    tag, cage, sex, genotype, status, mutation_score
FROM scored"""

PARENTS_OF_LINEAGE = f"""{WITH_ROSTER}, named AS (
    SELECT unnest(list_concat(string_split(father, '/'), string_split(mother, '/'))) AS piece
    FROM animals WHERE contains(lineage, 'fCas9')
)
SELECT row_id, tag, cage, sex, genotype, lineage, plate
FROM animals WHERE tag_clean IN (SELECT {clean_tag("piece")} FROM named)"""

BREEDING_OUTCOMES = f"""{WITH_ROSTER}, sired AS (
    SELECT tag_clean, birth_date, mother, unnest(string_split(father, '/')) AS sire FROM records
), born AS (
    SELECT *, unnest(string_split(mother, '/')) AS dam FROM sired
), offspring AS (
    SELECT males.row_id, tag_clean, birth_date
    FROM slots males JOIN slots females USING (row_id)
    JOIN born ON {clean_tag("sire")} = males.tag AND {clean_tag("dam")} = females.tag
    WHERE males.role = 'male' AND females.role <> 'male'
)
SELECT row_id, count(DISTINCT tag_clean) AS pups, count(DISTINCT birth_date) AS litters,
    min(birth_date) AS first_birth
FROM breeding_plans LEFT JOIN offspring USING (row_id) GROUP BY row_id"""

NOTE_PARTNERS = f"""{WITH_ROSTER}, mentions AS (
    SELECT DISTINCT row_id, cage,
        unnest(regexp_extract_all(notes, '(?i)bred with t?([0-9]+)', 1)) AS partner_tag
    FROM roster
), partners AS (
    SELECT * FROM animals QUALIFY row_id = min(row_id) OVER (PARTITION BY tag_clean)
)
SELECT mentions.row_id, partner_tag, partners.row_id AS partner_row_id,
    coalesce(mentions.cage = partners.cage, false) AS same_cage
FROM mentions LEFT JOIN partners ON tag_clean = partner_tag"""
