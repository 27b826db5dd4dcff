"""DuckDB SQL equivalents of the genotype reports."""

from cagebook.plans.shared_sql import WITH_ROSTER, listed

SPLIT_GENOTYPE_COUNTS = f"""{WITH_ROSTER}
SELECT row_id, e_num, i_num, s_num, ina_num, hgrna_total, hgrna_active, hgrna_early_mid,
    genotype IS NOT NULL AND (len(pieces) <> 4 OR e_num + i_num + s_num + ina_num IS NULL)
        AS genotype_invalid
FROM animals"""

GENOTYPE_MAXIMA = f"""{WITH_ROSTER}
SELECT lineage, max(e_num) AS max_e, max(i_num) AS max_i, max(s_num) AS max_s,
    max(ina_num) AS max_ina, max(hgrna_total) AS max_total, max(hgrna_active) AS max_active
FROM live WHERE lineage IS NOT NULL GROUP BY lineage HAVING count(i_num) > 0"""

GENOTYPE_SHARES = f"""{WITH_ROSTER}, counted AS (
    SELECT * FROM live WHERE coalesce(e_num, i_num, s_num) IS NOT NULL
)
SELECT row_id, kind, amount, hgrna_active, amount / nullif(hgrna_active, 0) AS share
FROM counted UNPIVOT INCLUDE NULLS (amount FOR kind IN (e_num, i_num, s_num))"""

GENOTYPE_HISTOGRAM = f"""
WITH ranged AS (
    SELECT *, min(hgrna_active) OVER () AS low, max(hgrna_active) OVER () - low AS span
    FROM ({GENOTYPE_SHARES}) WHERE amount IS NOT NULL
), binned AS (
    SELECT *, CAST(if(span = 0, 0, least(10 * (hgrna_active - low) // span, 9)) AS INT) AS bin_no
    FROM ranged
)
SELECT bin_no, kind, low + bin_no * span / 10 AS bin_low,
    low + (bin_no + 1) * span / 10 AS bin_high, count(*) AS animals,
    CAST(sum(amount) AS BIGINT) AS weight
FROM binned GROUP BY bin_no, kind, low, span"""

TOP_EARLY_COUNTS = f"""{WITH_ROSTER}
SELECT row_number() OVER (ORDER BY e_num DESC NULLS LAST, row_id) AS rank_no, row_id, tag,
    e_num, i_num, s_num, hgrna_active
FROM live WHERE lineage = 'PB#21' QUALIFY rank_no <= 10"""

TOP_SURPLUS_PER_LINEAGE = f"""{WITH_ROSTER}, eligible AS (
    SELECT *, unnest(['#3', '#7', 'ins21', '-Cas9', 'PBF']) AS pattern
    FROM live WHERE disp_count = cage_size
)
SELECT pattern,
    row_number() OVER (PARTITION BY pattern ORDER BY hgrna_active DESC, row_id) AS rank_no,
    row_id, tag, cage, lineage, hgrna_active
FROM eligible WHERE contains(lineage, pattern) QUALIFY rank_no <= 5"""

TRANSGENE_NEGATIVE_SAMPLES = f"""{WITH_ROSTER}
SELECT row_number() OVER (ORDER BY allele, transgene, row_id) AS rank_no, row_id, tag, cage,
    lineage, allele, transgene
FROM live WHERE contains(lineage, 'fCas9') AND contains(transgene, '-') AND disp_count = cage_size
QUALIFY rank_no <= 10"""

GENOTYPE_SUMMARY = f"""{WITH_ROSTER}
SELECT coalesce(sex, '-') AS sex, status, coalesce(allele, '-') AS allele,
    coalesce(transgene, '-') AS transgene, count(*) AS animals, count(DISTINCT tag) AS tags,
    count(DISTINCT cage) AS cages, min(birth_date) AS first_birth, max(birth_date) AS last_birth
FROM live WHERE contains(lineage, 'fCas9') GROUP BY ALL"""

GENOTYPING_BACKLOG = f"""{WITH_ROSTER}
SELECT coalesce(lineage, 'x') AS lineage, cage, count(*) AS animals,
    {listed("tag", null_as="x")} AS tags, {listed("name", null_as="x")} AS names
FROM live WHERE genotype IS NULL AND status <> 'dispensible' GROUP BY 1, 2"""
