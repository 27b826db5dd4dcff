"""DuckDB SQL equivalents of the export jobs that do not require file parsing."""

SOURCE_FRESHNESS = """
WITH files (source, path, micros, size_bytes) AS (
    SELECT 'roster_exports', path, epoch_us(modified_at), strlen(content) FROM roster_exports
    UNION ALL
    SELECT 'breeding_files', path, epoch_us(modified_at), strlen(content) FROM breeding_files
    UNION ALL
    SELECT 'plate_workbooks', path, epoch_us(modified_at), octet_length(content)
    FROM plate_workbooks
)
SELECT source, path, strftime(make_timestamp(micros), '%Y-%m-%d %H:%M:%S') AS modified_utc,
    size_bytes, max(micros) OVER (PARTITION BY source) - micros <= 3600000000 AS fresh
FROM files"""

SHEET_TABS = """
WITH named AS (
    SELECT *, '/([^/]*) - ([^/]*)[.][ct]sv$' AS form FROM roster_exports
)
SELECT if(regexp_matches(path, form), regexp_extract(path, form, 1), NULL) AS sheet,
    if(regexp_matches(path, form), regexp_extract(path, form, 2), NULL) AS tab,
    count(*) AS versions, last(path ORDER BY modified_at, path) AS newest_path
FROM named GROUP BY sheet, tab"""
