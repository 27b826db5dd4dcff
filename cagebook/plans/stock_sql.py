"""DuckDB reference queries for the stock reports."""

from cagebook.plans.shared_sql import WITH_ROSTER, listed

_BIRTH_RANGE = "min(birth_date) AS first_birth, max(birth_date) AS last_birth"
_YOUNG_FEMALES = """live WHERE sex = 'F' AND lineage IS NOT NULL
    AND birth_date > DATE '2021-06-01' AND NOT contains(status, 'breeder')"""

AVAILABLE_STOCK = f"""{WITH_ROSTER}
SELECT lineage, count(tag) AS tagged, {_BIRTH_RANGE},
    {listed("status", "birth_date DESC, row_id")} AS statuses
FROM {_YOUNG_FEMALES} GROUP BY lineage"""

SURPLUS_STOCK = f"""{WITH_ROSTER}
SELECT status, lineage, count(DISTINCT cage) AS cages, count(tag) AS tagged, {_BIRTH_RANGE}
FROM {_YOUNG_FEMALES} AND contains(status, 'disp') GROUP BY status, lineage"""

LINEAGE_SEX_COUNTS = f"""{WITH_ROSTER}
SELECT sex, count(*) AS animals
FROM live WHERE contains(lineage, 'PB#7') AND sex IS NOT NULL GROUP BY sex"""

STATUS_INVENTORY = f"""{WITH_ROSTER}
SELECT lineage, status, count(*) AS animals, count(DISTINCT cage) AS cages,
    count(DISTINCT tag) AS tags, {listed("sex")} AS sexes
FROM live WHERE lineage IS NOT NULL GROUP BY lineage, status"""

UNKNOWN_FATE = f"""{WITH_ROSTER}
SELECT lineage, cage, count(birth_date) AS dated, {_BIRTH_RANGE}, max(sex) AS max_sex,
    {listed("name")} AS names
FROM animals WHERE dod IS NULL AND lineage IS NOT NULL AND cage IS NOT NULL
GROUP BY lineage, cage"""

_DONOR_NON_NULL_COUNTS = ", ".join(
    f"count(DISTINCT donor) FILTER ({column} IS NOT NULL) AS n_{column}"
    for column in ("tag", "genotype", "dob", "father", "mother", "plate")
)
FROZEN_SPERM_STOCK = f"""{WITH_ROSTER}
SELECT lineage, count(DISTINCT donor) AS animals, {_DONOR_NON_NULL_COUNTS}
FROM (SELECT *, coalesce(tag_clean, origin || row_id) AS donor FROM records)
WHERE contains(status, 'sperm') GROUP BY lineage"""
