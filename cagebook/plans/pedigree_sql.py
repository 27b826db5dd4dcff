"""DuckDB SQL equivalents of the pedigree jobs that can be expressed as a transitive closure."""

from cagebook.plans.shared_sql import WITH_ROSTER, clean_tag, trim

# Defines the CTEs `tagged` (records with a valid tag), `links` (child-parent edges) and `lines`
# (every animal-ancestor pair with its shortest path length). An animal is its own ancestor only if
# it is on a cycle.
_WITH_PEDIGREE = f"""{WITH_ROSTER}, tagged AS (
    SELECT * FROM records WHERE tag_clean IS NOT NULL
), named AS (
    SELECT tag_clean AS child,
        unnest(list_concat(string_split(father, '/'), string_split(mother, '/'))) AS piece
    FROM tagged
), links AS MATERIALIZED (
    SELECT DISTINCT child, {clean_tag("piece")} AS parent FROM named
    WHERE parent <> child AND parent IN (SELECT tag_clean FROM tagged)
), lines (animal, ancestor, steps) USING KEY (animal, ancestor) AS (
    SELECT child, parent, CAST(1 AS BIGINT) FROM links
    UNION ALL
    SELECT DISTINCT lines.animal, parent, lines.steps + 1
    FROM lines JOIN links ON child = lines.ancestor
    ANTI JOIN recurring.lines known ON known.animal = lines.animal AND known.ancestor = parent
)"""

PEDIGREE_GENERATIONS = f"""{_WITH_PEDIGREE}, spoiled AS MATERIALIZED (
    SELECT animal FROM lines WHERE ancestor IN (SELECT animal FROM lines WHERE animal = ancestor)
), depths (animal, depth) AS (
    SELECT tag_clean, CAST(0 AS BIGINT) FROM tagged ANTI JOIN links ON child = tag_clean
    UNION
    SELECT child, depth + 1 FROM depths JOIN links ON parent = depths.animal
    WHERE child NOT IN (SELECT animal FROM spoiled)
)
SELECT tag_clean, (SELECT count(*) FROM links WHERE child = tag_clean) AS parents,
    (SELECT max(depth) FROM depths WHERE animal = tag_clean) AS generation
FROM (SELECT DISTINCT tag_clean FROM tagged)"""

BREEDER_ANCESTRY = f"""{_WITH_PEDIGREE}, breeders AS (
    SELECT DISTINCT tag_clean FROM tagged WHERE origin = 'live' AND status = 'breeder'
)
SELECT tag_clean, count(ancestor) AS ancestors,
    count(ancestor) FILTER (ancestor NOT IN (SELECT child FROM links)) AS founders,
    coalesce(max(steps), 0) AS depth
FROM breeders LEFT JOIN lines ON animal = tag_clean AND ancestor <> animal GROUP BY tag_clean"""

PROLAPSE_DESCENDANTS = f"""{_WITH_PEDIGREE}, affected AS (
    SELECT DISTINCT tag_clean FROM tagged WHERE contains(lower(notes), 'prolapse')
), routes AS (
    SELECT tag_clean, CAST(0 AS BIGINT) AS steps_away, tag_clean AS nearest FROM affected
    UNION ALL SELECT animal, steps, ancestor FROM lines JOIN affected ON ancestor = tag_clean
)
SELECT * FROM routes
QUALIFY row_number() OVER (PARTITION BY tag_clean ORDER BY steps_away, nearest) = 1"""

CHECK_INHERITANCE = f"""{WITH_ROSTER}, tested AS (
    SELECT *, list_position(['+/+', 'f/+', 'f/f'], {trim("allele")}) - 1 AS copies FROM records
), described AS (
    SELECT * FROM tested
    QUALIFY row_number() OVER (PARTITION BY tag_clean ORDER BY origin DESC, row_id) = 1
), candidates AS (
    SELECT DISTINCT row_id AS child, side, {clean_tag("piece")} AS tag_clean
    FROM animals UNPIVOT (cell FOR side IN (father, mother)),
        unnest(string_split(cell, '/')) AS named(piece)
), sides AS (
    SELECT child, side, if(count(copies) = count(*), avg(copies) / 2, NULL) AS chance,
        count(*) FILTER (contains(genotype, 'cre-')) = count(*) AS lacks
    FROM candidates LEFT JOIN described USING (tag_clean)
    WHERE tag_clean IS NOT NULL GROUP BY child, side
)
SELECT row_id, copies, (1 - a.chance) * (1 - b.chance) AS p0,
    a.chance * (1 - b.chance) + b.chance * (1 - a.chance) AS p1, a.chance * b.chance AS p2,
    CASE WHEN p0 IS NULL THEN 'parents_unknown' WHEN copies IS NULL THEN 'untested'
        WHEN [p0, p1, p2][copies + 1] = 0 THEN 'allele_conflict'
        WHEN contains(genotype, 'cre+') AND a.lacks AND b.lacks THEN 'transgene_conflict'
        ELSE 'consistent' END AS verdict
FROM tested
LEFT JOIN sides a ON a.child = row_id AND a.side = 'father'
LEFT JOIN sides b ON b.child = row_id AND b.side = 'mother'
WHERE origin = 'live' AND contains(lineage, 'fCas9')"""
