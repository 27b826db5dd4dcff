"""DuckDB reference queries for the shipment jobs."""

from cagebook.plans.shared_sql import WITH_ROSTER


def _age_predicate(sex: str, on_date: str, min_days: int, max_days: int) -> str:
    return f"(contains(sex, '{sex}') AND DATE '{on_date}' - birth_date BETWEEN {min_days} AND {max_days})"


SHIPMENT_BY_AGE = f"""{WITH_ROSTER}, members AS (
    SELECT 'male' AS cohort, * FROM animals WHERE {_age_predicate("M", "2019-09-16", 56, 91)}
    UNION ALL SELECT 'female', * FROM animals WHERE {_age_predicate("F", "2019-09-16", 46, 63)}
)
SELECT cohort, row_id,
    row_number() OVER (PARTITION BY cohort ORDER BY lineage, genotype NULLS LAST, row_id)
        AS rank_no,
    tag, cage, ear, sex, color, genotype, birth_date, lineage
FROM members WHERE contains(lineage, 'PB#')"""

SHIPMENT_CANDIDATES = f"""{WITH_ROSTER}, flagged AS (
    SELECT row_id, tag, cage, sex, lineage, color, ear,
        coalesce(suffix(status, 'site-b') AND regexp_matches(lineage, 'fCas|PBF'), false) AS marked,
        coalesce(tag IN (SELECT tag FROM asked), false) AS requested
    FROM live
)
SELECT * FROM flagged WHERE (marked OR requested) AND NOT contains(cage, 'HOP')"""

SHIPMENT_SUMMARY = f"""{WITH_ROSTER}, counted AS (
    SELECT DISTINCT cage, sex, count(*) OVER (PARTITION BY cage, sex) AS animals,
        count(*) OVER (PARTITION BY cage) AS cage_animals,
        count(*) OVER (PARTITION BY sex) AS sex_animals,
        count(DISTINCT cage) OVER (PARTITION BY sex) AS sex_cages
    FROM live WHERE suffix(status, 'site-b')
)
SELECT * FROM counted WHERE sex IS NOT NULL"""

COHORT_AGE_SUMMARY = f"""{WITH_ROSTER}, members AS (
    SELECT * FROM animals WHERE {_age_predicate("F", "2019-12-01", 0, 196)}
    UNION ALL SELECT * FROM animals WHERE {_age_predicate("M", "2019-12-01", 0, 280)}
)
SELECT lineage, status, sex, count(*) AS animals, min(birth_date) AS first_birth,
    max(birth_date) AS last_birth
FROM members
WHERE lineage IS NOT NULL AND death_date IS NULL AND NOT regexp_matches(status, 'sperm|f.d.')
GROUP BY lineage, status, sex"""

MOVEMENT_SUMMARY = f"""{WITH_ROSTER}
SELECT lineage, sex, status, count(tag) AS tagged,
    arg_min(birth_date, row_id) AS first_listed_birth,
    arg_max(birth_date, row_id) AS last_listed_birth
FROM animals
WHERE sex IS NOT NULL AND contains(lineage, 'PB#') AND ({_age_predicate("M", "2019-09-16", 56, 91)}
    OR {_age_predicate("F", "2019-09-16", 7, 28)} OR regexp_matches(status, 'site-b|site-c'))
GROUP BY lineage, sex, status"""

TRANSFER_MANIFEST = f"""{WITH_ROSTER}
SELECT status, count(DISTINCT cage) AS cages, count(DISTINCT tag) AS tags,
    count(DISTINCT lineage) AS lineages
FROM live WHERE regexp_matches(status, 'site-c|site-d') GROUP BY status"""

TRANSFER_GENOTYPES = f"""{WITH_ROSTER}
SELECT row_id, tag, genotype, hgrna_total, hgrna_active
FROM live WHERE contains(status, 'site-d')"""
