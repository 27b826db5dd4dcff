"""DuckDB SQL fragments shared by the ``*_sql`` modules, written for readability over speed."""

from cagebook.schemas import ROSTER_COLUMNS

DECIMAL_PATTERN = "'[+-]?[0-9]+([.][0-9]+)?'"


def trim(expr: str) -> str:
    return (
        rf"regexp_replace({expr}, '^[\t-\r\x85\p{{Z}}]+|[\t-\r\x85\p{{Z}}]+$', '', 'g')"
    )


def as_date(expr: str) -> str:
    trimmed = trim(expr)
    return rf"""CAST(CASE
        WHEN contains({trimmed}, '0000') THEN NULL
        WHEN regexp_full_match({trimmed}, '\d{{4}}-\d\d?-\d\d?') THEN try_strptime({trimmed}, '%Y-%m-%d')
        WHEN regexp_full_match({trimmed}, '\d{{4}}/\d\d?/\d\d?') THEN try_strptime({trimmed}, '%Y/%m/%d')
        WHEN regexp_full_match({trimmed}, '\d\d?/\d\d?/(\d\d|\d{{4}})')
            THEN try_strptime(regexp_replace({trimmed}, '/(\d\d)$', '/20\1'), '%m/%d/%Y')
    END AS DATE)"""


def clean_tag(expr: str) -> str:
    return f"""CASE WHEN regexp_full_match({trim(expr)}, {DECIMAL_PATTERN}) THEN {trim(expr)}
        ELSE nullif(regexp_replace({expr}, '[^0-9]', '', 'g'), '') END"""


def tag_label(expr: str) -> str:
    return f"if(regexp_full_match({trim(expr)}, {DECIMAL_PATTERN}), 't' || {trim(expr)}, {expr})"


def listed(expr: str, order: str = "row_id", null_as: str = "-") -> str:
    """Build an aggregate that joins the distinct values with ``|`` in first-seen order."""
    values = f"list(coalesce(CAST({expr} AS VARCHAR), '{null_as}') ORDER BY {order})"
    deduplicated = (
        "list_filter(seen, lambda item, place: list_position(seen, item) = place)"
    )
    return f"array_to_string(list_transform([{values}], lambda seen: {deduplicated})[1], '|')"


def canonical(lineage: str) -> str:
    return f"""CASE
        WHEN contains(lower({lineage}), 'ins') THEN '1685ins21#2'
        WHEN contains(lower({lineage}), 'pb3') THEN '1763PB#3'
        WHEN contains(lower({lineage}), 'pb7') THEN '1763PB#7'
        WHEN contains(lower({lineage}), 'pbf') THEN '1853PBF#1'
        ELSE {lineage} END"""


def _parse_count(expr: str) -> str:
    return f"if(regexp_full_match({expr}, '[0-9]{{1,9}}'), TRY_CAST({expr} AS BIGINT), NULL)"


def _extract_well_part(group: int) -> str:
    after_dash = "if(contains(plate, '-'), plate[strpos(plate, '-') + 1:], NULL)"
    return (
        f"nullif(regexp_extract({after_dash}, '([a-zA-Z]+)([^a-zA-Z]+)', {group}), '')"
    )


STATUS = f"coalesce(lower({trim('dod')}), '-')"
IS_BLANK = f"coalesce({', '.join(ROSTER_COLUMNS)}) IS NULL"
QUOTED_EAR = "'''' || ear"
CAGE_METRICS = """
    count(*) FILTER (starts_with(status, 'disp')) OVER (PARTITION BY cage) AS disp_count,
    count(*) OVER (PARTITION BY cage) AS cage_size,
    disp_count / cage_size AS disp_fraction"""

# Shared CTEs: records (parsed rows from both tabs), animals (the live tab), live (its living
# animals with cage metrics), slots (tags in breeding plans) and asked (tags in requests).
WITH_ROSTER = f"""
WITH RECURSIVE both_tabs AS (
    SELECT 'live' AS origin, * FROM roster
    UNION ALL BY NAME SELECT 'archive' AS origin, * FROM roster_archive
), cut AS (
    SELECT * EXCLUDE (well_row, well_col),
        regexp_split_to_array(genotype, '[A-Za-z0-9_],') AS pieces
    FROM both_tabs
), records AS (
    SELECT *,
        {clean_tag("tag")} AS tag_clean,
        {STATUS} AS status,
        {as_date("dob")} AS birth_date,
        {as_date("dod")} AS death_date,
        death_date IS NOT NULL OR regexp_matches(status, 'sperm|f.d.|mia.') AS is_dead,
        split_part(plate, '-', 1) AS plate_id,
        {_extract_well_part(1)} AS well_row,
        {_extract_well_part(2)} AS well_col,
        well_row || ltrim(well_col, '0') AS "position",
        {_parse_count(trim("pieces[1]"))} AS e_num,
        {_parse_count(trim("pieces[2]"))} AS i_num,
        {_parse_count(trim("pieces[3]"))} AS s_num,
        {_parse_count("regexp_extract(pieces[4], '[0-9]+')")} AS ina_num,
        coalesce(e_num, 0) + coalesce(i_num, 0) + coalesce(s_num, 0) AS hgrna_active,
        hgrna_active + coalesce(ina_num, 0) AS hgrna_total,
        e_num + i_num AS hgrna_early_mid,
        split_part(genotype, ',', 1) AS allele,
        if(contains(genotype, ','), genotype[strpos(genotype, ',') + 1:], NULL) AS transgene
    FROM cut
), animals AS (
    SELECT * FROM records WHERE origin = 'live'
), live AS (
    SELECT *, {CAGE_METRICS} FROM animals WHERE cage IS NOT NULL AND NOT is_dead
), slots AS (
    SELECT row_id, source_file, role, nullif(trim(cell, 't'), '') AS tag
    FROM breeding_plans UNPIVOT INCLUDE NULLS (cell FOR role IN (male, female1, female2))
), asked AS (
    SELECT DISTINCT request_id, unnest(regexp_extract_all(message, '[0-9]+')) AS tag
    FROM tag_requests
)"""
