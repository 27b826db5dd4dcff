"""Tests for the language model against the reference, and quality verdicts against labels."""

import random
from itertools import product
from string import ascii_lowercase

import pytest

from cagebook.llm.ngram_model import train_ngram_model, compute_perplexities
from cagebook.llm.quality import (
    METRIC_COLUMNS,
    QualityThresholds,
    drop_low_quality,
    evaluate_quality,
)
from cagebook.llm.queries import quality_verdicts
from tests.helpers import bag, collect_dicts
from tests.llm import by_hand
from tests.llm.helpers import (
    EDGE_CASE_DOCS,
    to_operator_input,
    generate_text,
    make_near_duplicates,
    doc,
    documents,
    write_tables,
)

ORDER = 4
TRAINING_TEXTS = {
    "en": [generate_text(1, 900), generate_text(2, 300), "", "é\x00é"],
    None: ["abab abba", None],
}


@pytest.fixture(scope="module")
def model(spark, tmp_path_factory):
    rows = [
        doc(1, text, lang) for lang, texts in TRAINING_TEXTS.items() for text in texts
    ]
    path = str(tmp_path_factory.mktemp("model") / "shards")
    train_ngram_model(documents(spark, rows), ORDER).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def judged(spark, corpus, tmp_path_factory) -> tuple[list[dict], list[dict]]:
    """Return the input rows of a test corpus and their quality verdicts."""
    rng = random.Random(0)
    # Synthetic low-quality documents: random letters, and a single repeated syllable.
    low_quality = [
        doc(
            8000,
            " ".join("".join(rng.choices(ascii_lowercase, k=6)) for _ in range(300)),
        ),
        doc(8001, " ".join("tion" * n for n in range(1, 60))),
    ]
    rows = corpus["documents"] + low_quality + EDGE_CASE_DOCS
    input_dir = write_tables(tmp_path_factory.mktemp("quality"), documents=rows)
    return rows, collect_dicts(quality_verdicts(spark, input_dir))


def test_reference_probabilities_sum_to_one():
    probability = by_hand.fit_kneser_ney(TRAINING_TEXTS["en"], ORDER)
    for context in (b" th", b"xth", b"\xfe\xfe\xfe", b"???"):
        assert sum(
            probability(context + bytes([n])) for n in range(255)
        ) == pytest.approx(1)


def test_shards_are_sorted_hash_arrays(model):
    for shard in collect_dicts(model):
        assert shard["keys"] == sorted(set(shard["keys"]))
        assert len(shard["weights"]) == len(shard["keys"]) > 1000


@pytest.mark.parametrize(
    "head_entries", [10**6, 800, 0], ids=["whole", "part", "no head"]
)
def test_perplexities_match_reference_for_any_broadcast_size(
    spark, model, head_entries
):
    texts = [generate_text(1, 900), generate_text(9, 50), "unseen \u00ff! abab", None]
    rows = [
        doc(n, *case)
        for n, case in enumerate(product(texts, ("en", None, "never seen")))
    ]
    actual = collect_dicts(
        compute_perplexities(documents(spark, rows + rows[:2]), model, head_entries)
    )
    expected = [
        by_hand.log_perplexity(
            by_hand.fit_kneser_ney(TRAINING_TEXTS.get(row["lang"], []), ORDER),
            row["text"],
            ORDER,
        )
        for row in rows
    ]
    sorted_rows = sorted(actual, key=lambda row: row["key_id"])
    assert [row["log_perplexity"] for row in sorted_rows] == pytest.approx(
        expected, abs=1e-5
    )


def test_metrics_match_reference_for_every_row(judged):
    rows, verdicts = judged
    actual = bag(
        [row[name] for name in ("doc_id", *METRIC_COLUMNS, "base_failed")]
        for row in verdicts
    )
    assert actual == bag((row["doc_id"], *by_hand.figures(row["text"])) for row in rows)
    assert not any(row["kept"] for row in verdicts if row["base_failed"])


def test_rejects_perplexity_above_max_and_below_min(judged):
    verdicts_by_id = {row["doc_id"]: row for row in judged[1]}
    gibberish = verdicts_by_id[8000]
    repetitive = verdicts_by_id[8001]
    assert gibberish["perplexity"] > gibberish["max_perplexity"]
    assert repetitive["perplexity"] < repetitive["min_perplexity"]
    assert not any(row["kept"] or row["base_failed"] for row in (gibberish, repetitive))


def test_verdicts_agree_with_held_out_labels(judged, corpus):
    labels = {label["doc_id"]: label["quality"] == 1 for label in corpus["labels"]}
    scored = [
        row for row in judged[1] if row["doc_id"] in labels and not row["base_failed"]
    ]
    assert all(row["kept"] for row in scored if labels[row["doc_id"]])
    low_quality_kept = [row["kept"] for row in scored if not labels[row["doc_id"]]]
    assert sum(low_quality_kept) < len(low_quality_kept) / 2


def filter_docs_by_quality(corpus, quality: int) -> list[dict]:
    """Return the documents with this quality label that pass the word-level heuristics."""
    ids = {label["doc_id"] for label in corpus["labels"] if label["quality"] == quality}
    rows = (row for row in corpus["documents"] if row["doc_id"] in ids)
    return [row for row in rows if not by_hand.figures(row["text"])[-1]]


def test_perplexity_bounds_are_stable_when_a_third_of_a_language_is_duplicates(
    spark, corpus
):
    rows = corpus["documents"]
    clean_model = train_ngram_model(documents(spark, filter_docs_by_quality(corpus, 1)))
    verdicts = collect_dicts(
        evaluate_quality(documents(spark, rows), model=clean_model)
    )
    baseline_by_id = {row["doc_id"]: row for row in verdicts}
    copies = []
    for lang in ("en", "es"):
        clean = [
            row for row in filter_docs_by_quality(corpus, 1) if row["lang"] == lang
        ]
        lowest_perplexity_doc = min(
            clean, key=lambda row: baseline_by_id[row["doc_id"]]["perplexity"]
        )
        copies += [lowest_perplexity_doc] * (
            sum(row["lang"] == lang for row in rows) // 2
        )
    copies = [row | {"doc_id": 10_000 + n} for n, row in enumerate(copies)]
    result_df = evaluate_quality(documents(spark, rows + copies), model=clean_model)
    assert bag(collect_dicts(result_df.filter("doc_id < 10000"))) == bag(verdicts)


@pytest.mark.parametrize("changed_words", [0, 3], ids=["exact", "near"])
def test_keeps_large_duplicate_clusters_and_still_rejects_low_quality(
    spark, corpus, judged, changed_words
):
    clean, copies = filter_docs_by_quality(corpus, 1), []
    for lang, ids in {"en": range(10_000, 10_500), "es": range(20_000, 20_200)}.items():
        lang_rows = (row for row in clean if row["lang"] == lang)
        copies += make_near_duplicates(
            min(lang_rows, key=lambda r: abs(r["n_chars"] - 1500)), ids, changed_words
        )
    verdicts = collect_dicts(evaluate_quality(documents(spark, judged[0] + copies)))
    kept_ids, baseline_kept_ids = (
        {r["doc_id"] for r in rows if r["kept"]} for rows in (verdicts, judged[1])
    )
    assert {row["doc_id"] for row in clean + copies} <= kept_ids
    low_quality_ids = {row["doc_id"] for row in filter_docs_by_quality(corpus, 0)}
    assert low_quality_ids - kept_ids == low_quality_ids - baseline_kept_ids != set()


@pytest.mark.parametrize("symbols", ["~^{}[]`;", "•§¶†‡│«»"], ids=["ascii", "beyond"])
def test_rejects_low_quality_regardless_of_symbol_set(spark, corpus, symbols):
    # Synthetic low-quality documents: those in the corpus, with their symbols replaced by others.
    translation = str.maketrans("#*$%&|<>", symbols)
    rows = [
        row | {"text": row["text"].translate(translation)}
        for row in corpus["documents"]
    ]
    kept_by_id = {
        row["doc_id"]: row["kept"]
        for row in collect_dicts(evaluate_quality(documents(spark, rows)))
    }
    assert all(kept_by_id[row["doc_id"]] for row in filter_docs_by_quality(corpus, 1))
    low_quality_kept = [
        kept_by_id[row["doc_id"]] for row in filter_docs_by_quality(corpus, 0)
    ]
    assert sum(low_quality_kept) < len(low_quality_kept) / 2


def test_drop_low_quality_preserves_columns_and_duplicate_rows(spark, model):
    at_repetition_limit = doc(1, "a b c d e a b c d e " + generate_text(9, 40))
    rows = [
        at_repetition_limit,
        doc(2, "a b c d e a b c d e " + generate_text(9, 39)),
        *EDGE_CASE_DOCS,
    ]
    filtered_df = drop_low_quality(
        documents(spark, rows), QualityThresholds(min_spread=10), model
    )
    expected = [row for row in rows if not by_hand.figures(row["text"])[-1]]
    assert bag(filtered_df) == bag(to_operator_input(expected))
    assert [row["doc_id"] for row in expected[:2]] == [1, 9004]


def test_empty_input_returns_no_verdicts(spark):
    assert evaluate_quality(documents(spark, [])).count() == 0
