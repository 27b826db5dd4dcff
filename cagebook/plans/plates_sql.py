"""DuckDB SQL equivalents of the plate jobs that do not require workbook decoding."""

from cagebook.plans.shared_sql import WITH_ROSTER, clean_tag, tag_label, trim
from cagebook.schemas import PLATE_COLUMNS, COLUMN_PRESETS

_WELL_COLUMNS = range(1, 13)

# Defines the CTEs `samples` (cleaned sample rows) and `wells` (plates padded to all 96 wells).
WITH_SAMPLES = f"""
WITH padded AS (
    SELECT * REPLACE (
        if(length(well_col) < 2, lpad(well_col, 2, '0'), well_col) AS well_col,
        coalesce(lineage, strain, '--') AS lineage),
        string_split(lower(parents), 'x') AS pieces
    FROM plate_samples WHERE coalesce({", ".join(PLATE_COLUMNS)}) IS NOT NULL
), samples AS (
    SELECT *, nullif({trim("pieces[1]")}, '') AS father, nullif({trim("pieces[2]")}, '') AS mother,
        coalesce(len(pieces) <> 2, false) AS parents_invalid, {tag_label("tag")} AS tag_label,
        plate_id || '-' || well_row || well_col AS plate,
        coalesce(tag || chr(10), '') || lineage AS info
    FROM padded
), plates AS (
    SELECT source_file, min(plate_id) AS least_id, unnest(range(96)) AS n
    FROM plate_samples GROUP BY source_file
), grid AS (
    SELECT *, 'ABCDEFGH'[n % 8 + 1] AS well_row, printf('%02d', n // 8 + 1) AS well_col FROM plates
), wells AS (
    SELECT *, '' AS genotyping_library, n IS NULL AS off_grid,
        count(n) OVER (PARTITION BY source_file, n) > 1 AS duplicate_well
    FROM grid FULL JOIN samples USING (source_file, well_row, well_col)
)"""

CLEAN_PLATE_SHEETS = f"""{WITH_SAMPLES}
SELECT row_id, source_file, plate_id, well_row, well_col, lineage, father, mother, parents_invalid,
    tag_label, plate, info
FROM samples"""

PLATE_SAMPLE_LIST = f"""{WITH_SAMPLES}
SELECT source_file, well_row, well_col, row_id, if(row_id IS NULL, least_id, plate_id) AS plate_id,
    tag_label, lineage, off_grid, duplicate_well
FROM wells"""

_LABEL_COLUMNS = ", ".join(
    f"coalesce(arg_min(info, row_id) FILTER (well_col = '{n:02}'), 'empty') AS c{n:02}"
    for n in _WELL_COLUMNS
)
PLATE_LAYOUT = f"""{WITH_SAMPLES}
SELECT source_file, well_row, {_LABEL_COLUMNS}
FROM wells WHERE NOT off_grid GROUP BY source_file, well_row"""

_ROSTER_COLUMN_EXPRS = ", ".join(
    f"coalesce({column}, '') AS {column}" for column in COLUMN_PRESETS["master"]
)
PLATE_ROSTER_ROWS = f"""{WITH_SAMPLES}
SELECT source_file, well_row, well_col, row_id, {_ROSTER_COLUMN_EXPRS} FROM wells"""

ASSIGN_WELLS = f"""{WITH_ROSTER}, untested AS (
    SELECT *, row_number() OVER (ORDER BY row_id) - 1 AS n
    FROM live WHERE genotype IS NULL AND contains(lineage, 'ins21')
), wells AS (
    SELECT unnest(range((count(*) + 95) // 96 * 96)) AS n FROM untested
)
SELECT n // 96 + 1 AS plate_no, 'ABCDEFGH'[n % 8 + 1] AS well_row,
    printf('%02d', n % 96 // 8 + 1) AS well_col, row_id, tag, cage, lineage
FROM wells LEFT JOIN untested USING (n)"""

_LOCATION_COLUMNS = ", ".join(
    f"first({column} ORDER BY row_id) FILTER (position = well_row || '{n}') AS {column}_{n:02}"
    for column in ("tag", "plate")
    for n in _WELL_COLUMNS
)
UNGENOTYPED_PLATE_MAP = f"""{WITH_ROSTER}
SELECT plate_id, well_row, {_LOCATION_COLUMNS}
FROM live WHERE genotype IS NULL AND contains(lineage, 'ins21')
    AND regexp_full_match(position, '[A-H]([1-9]|1[0-2])')
GROUP BY plate_id, well_row"""

PLATE_PICK_LIST = f"""{WITH_ROSTER}
SELECT row_id, plate_id, row_number() OVER (PARTITION BY plate_id ORDER BY well_row,
        if(regexp_full_match(well_col, '[0-9]{{1,9}}'), TRY_CAST(well_col AS INT), NULL) NULLS LAST,
        row_id) AS pick_no,
    well_row, well_col, 't' || tag AS tag_label, lineage
FROM animals WHERE well_row IS NOT NULL"""

RECONCILE_PLATES = f"""{WITH_ROSTER}, sampled AS (
    SELECT *, {clean_tag("tag")} AS tag_clean FROM plate_samples WHERE tag_clean IS NOT NULL
)
SELECT s.row_id, s.tag_clean, count(a.row_id) AS roster_rows, CASE
    WHEN roster_rows = 0 THEN 'not_in_roster'
    WHEN bool_or(a.plate_id = s.plate_id AND a.position = s.well_row || ltrim(s.well_col, '0'))
        THEN 'agrees'
    WHEN count(a.plate) = 0 THEN 'unrecorded'
    ELSE 'differs' END AS verdict
FROM sampled s LEFT JOIN animals a USING (tag_clean) GROUP BY s.row_id, s.tag_clean"""

RESEQUENCING_LIST = f"""{WITH_ROSTER}
SELECT row_id, row_number() OVER (ORDER BY tag NULLS LAST, row_id) AS rank_no, tag, lineage, plate,
    plate_id, well_row, well_col
FROM animals WHERE regexp_matches(plate, 'T[0-9]+(1|2|3)-')"""
