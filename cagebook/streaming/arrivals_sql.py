"""DuckDB reference query for the final result of the streaming breeder alerts job."""

from cagebook.plans.breeding_sql import AUDIT_BREEDING_FILES

STREAM_BREEDER_ALERTS = f"""
SELECT path, mating_no, role, tag, CASE
    WHEN NOT bool_or(in_roster) THEN 'missing'
    WHEN count(*) FILTER (lower(sex) = if(role = 'male', 'm', 'f')) = 0 THEN 'wrong_sex'
    WHEN NOT bool_or(regexp_matches(status, 'tier1_confirmed|breed')) THEN 'unmarked' END AS alert
FROM ({AUDIT_BREEDING_FILES}) GROUP BY path, mating_no, role, tag HAVING alert IS NOT NULL"""
