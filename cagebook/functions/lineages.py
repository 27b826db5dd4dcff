"""Canonical lineage names."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lower, when

from cagebook.functions.text import ColumnOrName, as_column

# Lineage aliases mapped to their canonical names. Rules are applied in this order.
LINEAGE_RULES = {
    "ins": "1685ins21#2",
    "pb3": "1763PB#3",
    "pb7": "1763PB#7",
    "pbf": "1853PBF#1",
}


def canonical_lineage(
    lineage: ColumnOrName, rules: Mapping[str, str] = LINEAGE_RULES
) -> Column:
    """Replace a lineage containing an alias (case-insensitive) with its canonical name.

    Each rule applies to the output of the previous rules. After the first match that output is a
    constant, so the rest of the chain is resolved on the driver and Spark gets a flat expression.
    """
    resolved: dict[str, str] = {}
    for alias, canonical in zip(map(str.lower, rules), rules.values()):
        resolved = {
            key: canonical if alias in name.lower() else name
            for key, name in resolved.items()
        }
        resolved.setdefault(alias, canonical)
    lowercased = lower(lineage)
    branches = [
        when(lowercased.contains(alias), name) for alias, name in resolved.items()
    ]
    return coalesce(*branches, as_column(lineage))
