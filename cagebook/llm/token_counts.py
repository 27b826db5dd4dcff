"""Incrementally maintained token totals by source, language and tokenizer version.

Each batch tokenizes only its own documents. Their new counts are added to the totals, and the
stored counts of the documents that it updates or deletes are subtracted.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode_outer,
    grouping,
    lit,
    map_from_arrays,
    octet_length,
    struct,
    to_json,
)

from cagebook.llm import documents
from cagebook.llm.pieces import PieceTokenizer
from cagebook.operators.joins import union_by_name
from cagebook.sinks.scratch import materialize, release_materialized
from cagebook.sinks.stored import VersionedTable
from cagebook.streaming.runner import create_empty_df

# Maps each tokenizer version to a function that counts the tokens in a text column.
Tokenizers = Mapping[str, Callable[[Column], Column]]

GROUP = ["source", "lang", "tokenizer"]
MEASURE_COLUMNS = ["n_docs", "n_bytes", "n_tokens"]

_COUNTS_SCHEMA = "source string, lang string, tokenizer string, n_docs bigint, n_bytes bigint, n_tokens bigint"


def build_default_tokenizers(
    spark: SparkSession, model_path: str | None = None
) -> Tokenizers:
    """Return a word counter and a SentencePiece token counter versioned by its model digest."""
    piece_tokenizer = PieceTokenizer(spark, model_path)
    return {
        "words@1": documents.word_count,
        f"pieces@{piece_tokenizer.version}": piece_tokenizer.count,
    }


def count_tokens(docs: DataFrame, tokenizers: Tokenizers) -> DataFrame:
    """Return ``key_id``, ``GROUP`` and ``MEASURE_COLUMNS`` per input row and tokenizer version.

    Null text is treated as empty, and long text is not truncated. Other columns are ignored.
    """
    text, (key_id, _) = documents.text(), documents.key()
    counts = array(*(count_fn(text).cast("bigint") for count_fn in tokenizers.values()))
    counted = docs.select(
        key_id,
        col("source").cast("string").alias("source"),
        col("lang").cast("string").alias("lang"),
        lit(1).cast("bigint").alias("n_docs"),
        octet_length(text).cast("bigint").alias("n_bytes"),
        map_from_arrays(lit(list(tokenizers)), counts).alias("counts"),
    )
    # explode_outer avoids the inferred filter on empty maps, which would tokenize a second time.
    by_version = counted.select(
        "*", explode_outer("counts").alias("tokenizer", "n_tokens")
    )
    return by_version.select("key_id", *GROUP, *MEASURE_COLUMNS)


class TokenCountStore:
    """Stores per-document token counts and their totals. Supports only one writer at a time.

    A null source or language is grouped like any other value. Rows that share an id are all
    counted, and are updated and deleted together. A row with a null id is keyed by its text.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._counts = VersionedTable(spark, f"{folder}/counts", ["key_id"])
        self._totals = VersionedTable(spark, f"{folder}/totals", ["group_key"])

    def commit(
        self,
        batch_id: int,
        counts: DataFrame | None = None,
        deleted: DataFrame | None = None,
    ) -> bool:
        """Apply a batch idempotently, returning False if it was already committed.

        ``counts``, from ``count_tokens``, replaces all stored counts of its documents. Counts for
        each ``doc_id`` in ``deleted`` are removed; a document in both is upserted. Unknown ids and
        empty inputs are no-ops. Batch ids must increase, as they do in ``foreachBatch``.

        The totals are written last, and that write is the commit point. A batch that fails earlier
        must be retried before any other, and restarts from the state before its first attempt.
        """
        if batch_id <= (committed_version := self._totals.newest_version()):
            return False
        if (started_version := self._counts.newest_version()) not in (
            committed_version,
            batch_id,
        ):
            raise ValueError(
                f"batch {started_version} was interrupted, and must be sent again first"
            )

        upserts = materialize(
            counts or create_empty_df(self._spark, f"key_id bigint, {_COUNTS_SCHEMA}")
        )
        deleted_keys = upserts.select("key_id").limit(0)
        if deleted is not None:
            deleted_keys = deleted.select(
                col("doc_id").cast("bigint").alias("key_id")
            ).dropna()
        deltas = [upserts]
        if committed_version >= 0:
            stored = self._counts.lookup(
                union_by_name(upserts.select("key_id"), deleted_keys), batch_id
            )
            deltas.append(
                stored.withColumns({name: -col(name) for name in MEASURE_COLUMNS})
            )
        totals = net_deltas = materialize(_aggregate_deltas(union_by_name(*deltas)))
        if committed_version >= 0:
            totals = _aggregate_deltas(
                union_by_name(net_deltas, self._totals.lookup(net_deltas))
            )

        is_empty = col("n_docs") == 0
        self._counts.replace(upserts, deleted_keys, batch_id)
        self._totals.replace(
            totals.filter(~is_empty), totals.filter(is_empty), batch_id
        )
        release_materialized(upserts, net_deltas)
        return True

    def totals(self) -> DataFrame:
        """Return ``GROUP`` and ``MEASURE_COLUMNS`` for non-empty groups as of the last commit."""
        if not self._totals.exists():
            return create_empty_df(self._spark, _COUNTS_SCHEMA)
        return self._totals.read().drop("group_key")

    def rollup(self) -> DataFrame:
        """Return totals per tokenizer version, with ``all_sources`` and ``all_langs`` subtotals."""
        grouping_sets = [
            GROUP,
            ["source", "tokenizer"],
            ["lang", "tokenizer"],
            ["tokenizer"],
        ]
        flags = [
            (grouping(name) == 1).alias(f"all_{name}s") for name in ("source", "lang")
        ]
        return (
            self.totals()
            .groupingSets(grouping_sets, *GROUP)
            .agg(*flags, *_sum_measures())
        )


def _sum_measures() -> list[Column]:
    return [F.sum(name).alias(name) for name in MEASURE_COLUMNS]


def _aggregate_deltas(deltas: DataFrame) -> DataFrame:
    return deltas.groupBy(GROUP).agg(
        *_sum_measures(), to_json(struct(*GROUP)).alias("group_key")
    )
