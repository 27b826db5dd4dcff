"""DuckDB SQL equivalents of the exact (non-approximate) census jobs."""

from cagebook.plans.shared_sql import WITH_ROSTER, canonical

_TOTAL = "CAST(sum(count(*)) OVER (PARTITION BY lineage, sex) AS BIGINT) AS total"

MONTHLY_CENSUS = f"""{WITH_ROSTER}
SELECT lineage, sex, last_day(birth_date) AS month_end, count(*) AS animals, {_TOTAL}
FROM live WHERE birth_date > DATE '2021-08-01' AND lineage IS NOT NULL AND sex IS NOT NULL
GROUP BY lineage, sex, month_end"""

QUARTERLY_CENSUS = f"""{WITH_ROSTER}, renamed AS (
    SELECT {canonical("lineage")} AS lineage, sex,
        last_day(make_date(year(birth_date), 3 * quarter(birth_date), 1)) AS quarter_end
    FROM live WHERE birth_date IS NOT NULL AND lineage IS NOT NULL AND sex IS NOT NULL
)
SELECT lineage, sex, quarter_end, count(*) AS animals, {_TOTAL}
FROM renamed GROUP BY lineage, sex, quarter_end"""

COLONY_SIZE_BY_MONTH = f"""{WITH_ROSTER}, months AS (
    SELECT lineage, cage, death_date, last_day(unnest(generate_series(
        date_trunc('month', birth_date), DATE '2021-11-01', INTERVAL 1 MONTH))) AS month_end
    FROM records WHERE lineage IS NOT NULL AND NOT regexp_matches(status, 'sperm|f.d.|mia.')
)
SELECT lineage, month_end, count(*) AS animals, count(DISTINCT cage) AS cages
FROM months WHERE death_date IS NULL OR death_date > month_end GROUP BY lineage, month_end"""
