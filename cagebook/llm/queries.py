"""Jobs that each run one operator with production settings on the tables in a directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_min,
    bool_or,
    col,
    concat_ws,
    greatest,
    lower,
    lpad,
    regexp_extract,
    sha2,
    size,
    sort_array,
    transform,
)

from cagebook.llm import documents
from cagebook.llm.licenses import scan_licenses
from cagebook.llm.line_dedup import dedup_lines
from cagebook.llm.mixing import MixConfig, plan_mix
from cagebook.llm.pieces import PieceTokenizer
from cagebook.llm.quality import evaluate_quality
from cagebook.llm.simhash import find_near_duplicates
from cagebook.llm.tables import read_table
from cagebook.llm.top_k import quantize, top_inner_products
from cagebook.llm.url_filter import (
    ALLOW,
    BLOCK,
    SiteRule,
    classify_urls,
    mine_rules,
    extract_path,
)
from cagebook.operators.joins import skew_join

TRAINING_MIX = MixConfig(weights=(3, 1, 2), volume=1.5, max_epochs=2)
SITE_RULES = (
    SiteRule(BLOCK, "net", "/"),
    SiteRule(ALLOW, "example.net", "/en/"),
    SiteRule(BLOCK, "example.com", "/de/"),
    SiteRule(ALLOW, "org", "/fr/"),
)


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's text metrics and perplexity, and whether it passes the filter."""
    return evaluate_quality(read_table(spark, source, "documents"))


def license_notices(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's confirmed license families, their spans, and unconfirmed families."""
    confirmed = F.filter("licenses", lambda notice: notice["confirmed"])
    unconfirmed = F.filter("licenses", lambda notice: ~notice["confirmed"])

    def format_families(notices: Column) -> Column:
        return array_join(sort_array(array_distinct(notices["family"])), ",")

    return scan_licenses(read_table(spark, source, "documents")).select(
        "doc_id",
        size(confirmed).cast("bigint").alias("n_notices"),
        format_families(confirmed).alias("families"),
        _format_spans(confirmed, "family").alias("spans"),
        F.round(array_min(confirmed["probability"]), 3).alias("min_probability"),
        format_families(unconfirmed).alias("unconfirmed_families"),
    )


def deduplicated_lines(spark: SparkSession, source: str) -> DataFrame:
    """Remove lines that are near duplicates of an earlier line in the corpus from each document."""
    return dedup_lines(read_table(spark, source, "documents"))


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Return the words allocated to the training mix per document, and its source's target."""
    allocations = plan_mix(read_table(spark, source, "documents"), TRAINING_MIX).shares
    return allocations.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Allow or block each page by the site rules, falling back to rules mined from ``labels``.

    Labels apply to documents, so pages are joined to them on the document id at the end of the URL
    path. A page is a bad example if any label marks its document as toxic or low quality.
    """
    pages = read_table(spark, source, "pages")
    doc_id = regexp_extract(
        extract_path("url"), r"/([0-9]+)(?:/|\.html)?\z", 1
    ).try_cast("bigint")
    is_bad = bool_or(greatest(col("quality") == 0, col("toxic") == 1))
    labels = (
        read_table(spark, source, "labels")
        .groupBy("doc_id")
        .agg(is_bad.alias("is_bad"))
    )
    labeled_urls = skew_join(
        pages.select("url", doc_id.alias("doc_id")), labels, ["doc_id"]
    )
    return classify_urls(pages, mine_rules(labeled_urls), SITE_RULES)


def simhash_components(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id among its near duplicates."""
    components = find_near_duplicates(read_table(spark, source, "documents"))
    return components.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def nearest_vectors(
    spark: SparkSession, source: str, *, k: int = 10, query_every: int = 100
) -> DataFrame:
    """Return the top ``k`` neighbors by inner product for ids divisible by ``query_every``."""
    vectors = read_table(spark, source, "embeddings").select(
        "vec_id", quantize("embedding").alias("vector")
    )
    return top_inner_products(
        vectors.filter(col("vec_id") % query_every == 0), vectors, k
    )


def piece_digests(
    spark: SparkSession, source: str, *, model_path: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its ids and decoded text."""
    tokenized = PieceTokenizer(spark, model_path).round_trip(documents.text())
    return (
        read_table(spark, source, "documents")
        .select("doc_id", tokenized.alias("coded"))
        .select(
            "doc_id",
            size("coded.ids").cast("bigint").alias("n_tokens"),
            "coded.ids_sha256",
            sha2("coded.decoded", 256).alias("decoded_sha256"),
        )
    )


def _format_spans(spans: Column, label: str) -> Column:
    """Format spans as comma-separated ``label:start:end`` entries."""
    formatted = transform(
        spans, lambda s: concat_ws(":", s[label], s["start"], s["end"])
    )
    return array_join(formatted, ",")
