"""Write matings as breeding-plan files that ``sources.plan_files`` can read."""

from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    ceil,
    col,
    collect_list,
    concat,
    format_string,
    lit,
    regexp_replace,
    sort_array,
    struct,
    xxhash64,
)

from cagebook import filesystem
from cagebook.schemas import PLAN_HEADERS, ROLES
from cagebook.sources.files import PLAN_FILES
from cagebook.task_files import write_file

MATINGS_PER_FILE = 10_000


def write_plan_files(matings_df: DataFrame, output_dir: str, plan_date: date) -> None:
    """Write ``Breedings/<lineage>-<date>/cage_compositions<tier>_r<n>_<hash>.txt`` files.

    Paths are relative to ``output_dir``. A dash delimits the lineage in the path, so dashes and
    characters unsafe in file names are replaced with underscores. The hash prevents collisions
    between lineages with the same sanitized name.
    """
    filesystem.make_directory(matings_df.sparkSession, output_dir)
    target_dir = filesystem.qualify_path(matings_df.sparkSession, output_dir)

    def write_batch(paths: pa.Array, contents: pa.Array) -> pa.Array:
        for path, content in zip(paths.to_pylist(), contents.to_pylist()):
            write_file(target_dir, path, content.encode())
        return paths

    path = format_string(
        f"{PLAN_FILES.root}/%.50s-{plan_date}/cage_compositions%d_r%d_%x.txt",
        regexp_replace("lineage", r"[^\p{L}\p{N}#+ ]|\A\z", "_"),
        "tier",
        ceil(col("mating_no") / MATINGS_PER_FILE),
        xxhash64("lineage"),
    )
    line = concat(array_join(array(*ROLES), "\t", ""), lit("\n")).alias("line")
    lines = array_join(sort_array(collect_list(struct("mating_no", line)))["line"], "")
    content = concat(lit("\t".join(PLAN_HEADERS.values()) + "\n"), lines)
    files_df = matings_df.groupBy(path.alias("path")).agg(content.alias("content"))
    written_df = files_df.select(arrow_udf(write_batch, "string")("path", "content"))
    written_df.write.format("noop").mode("append").save()
