"""Input file freshness checks and change detection between versions of a sheet."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    min_by,
    octet_length,
    struct,
    unix_micros,
    when,
)

from cagebook.functions.dates import to_utc_wall_time
from cagebook.functions.status import status_of
from cagebook.functions.tags import clean_tag
from cagebook.operators.joins import skew_join, union_by_name
from cagebook.operators.ranking import add_row_numbers
from cagebook.sinks.scratch import materialize


def check_freshness(files: DataFrame, tolerance: timedelta) -> DataFrame:
    """Return each file's timestamp, size, and whether it is within ``tolerance`` of the latest."""
    modified_micros = unix_micros("modified_at")
    latest_micros = files.select(F.max(modified_micros)).scalar()
    return files.select(
        "path",
        to_utc_wall_time("modified_at").cast("string").alias("modified_utc"),
        octet_length("content").cast("bigint").alias("size_bytes"),
        (
            latest_micros - modified_micros <= tolerance // timedelta(microseconds=1)
        ).alias("fresh"),
    )


def get_latest_versions(files: DataFrame) -> DataFrame:
    """Return each sheet's ``versions`` count and its latest file's ``path`` and ``modified_at``.

    Rows that already have a ``versions`` count, such as a previous result, contribute that count.
    """
    version_count = (
        coalesce("versions", lit(1)) if "versions" in files.columns else lit(1)
    )
    latest_file = F.max(struct("modified_at", "path")).alias("newest")
    return (
        files.groupBy("sheet")
        .agg(F.sum(version_count).alias("versions"), latest_file)
        .select("sheet", "versions", "newest.*")
    )


def diff_versions(files: DataFrame, records: DataFrame) -> DataFrame:
    """Return the animals added, removed or changed between consecutive versions of each sheet.

    Files without records are skipped. Tags are deduplicated per file, keeping the first record.
    """
    state = struct("cage", status_of("dod").alias("status"))
    states_df = materialize(
        records.groupBy("path", clean_tag("tag").alias("tag_clean")).agg(
            min_by(state, "record_no").alias("state")
        )
    )
    pairs_df = _pair_consecutive_versions(
        files.join(states_df.select("path").distinct(), "path", "semi")
    )
    old, new = col("old"), col("new")
    change_type = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    return (
        skew_join(states_df.dropna(subset=["tag_clean"]), pairs_df, ["path"])
        .groupBy("later_path", "tag_clean", "sheet")
        .agg(
            F.max(when(col("path") != col("later_path"), col("state"))).alias("old"),
            F.max(when(col("path") == col("later_path"), col("state"))).alias("new"),
        )
        .filter(~old.eqNullSafe(new))
        .select(
            col("later_path").alias("path"),
            "tag_clean",
            "sheet",
            change_type.alias("change"),
            old["cage"].alias("old_cage"),
            new["cage"].alias("new_cage"),
            old["status"].alias("old_status"),
            new["status"].alias("new_status"),
        )
    )


def _pair_consecutive_versions(files: DataFrame) -> DataFrame:
    """Return one row per ``path`` in each consecutive pair of a sheet's files, keyed by ``later_path``."""
    order = ["sheet", "modified_at", "path"]
    numbered_df = add_row_numbers(files.select(*order), order, "number")
    next_version_df = numbered_df.select(
        "sheet", (col("number") - 1).alias("number"), col("path").alias("later_path")
    )
    pairs_df = numbered_df.join(next_version_df, ["sheet", "number"]).select(
        "sheet", "later_path", "path"
    )
    return union_by_name(pairs_df, pairs_df.withColumn("path", col("later_path")))
