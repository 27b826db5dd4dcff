"""Test incrementally maintained token totals against a full recomputation."""

from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from cagebook.llm.documents import word_count
from cagebook.llm.token_counts import (
    TokenCountStore,
    count_tokens,
    build_default_tokenizers,
)
from cagebook.sinks.stored import VersionedTable
from tests.helpers import bag
from tests.llm import by_hand
from tests.llm.helpers import EDGE_CASE_DOCS, doc, documents

WORD_TOKENIZERS = {"words@1": by_hand.words}


def compute_expected_counts(rows: list[dict], tokenizers: dict = WORD_TOKENIZERS):
    groups = defaultdict(list)
    for row in rows:
        for version, tokenize in tokenizers.items():
            text = row["text"] or ""
            counts = (1, len(text.encode()), len(tokenize(text)))
            groups[row["source"], row["lang"], version].append(counts)
    return bag((*key, *map(sum, zip(*counts))) for key, counts in groups.items())


def run_token_count(spark, rows, version: str = "words@1"):
    return count_tokens(documents(spark, rows), {version: word_count})


@pytest.fixture
def ledger(spark, tmp_path) -> TokenCountStore:
    return TokenCountStore(spark, str(tmp_path))


def test_edge_case_docs_are_counted_for_every_tokenizer_version(spark, ledger, library):
    tokenizers = build_default_tokenizers(spark)
    ledger.commit(0, count_tokens(documents(spark, EDGE_CASE_DOCS), tokenizers))
    reference_tokenizers = [
        by_hand.words,
        lambda text: library.encode(text, add_bos=True, add_eos=True),
    ]
    assert bag(ledger.totals()) == compute_expected_counts(
        EDGE_CASE_DOCS, dict(zip(tokenizers, reference_tokenizers))
    )
    grand_totals_df = ledger.rollup().filter(col("all_sources") & col("all_langs"))
    assert bag(grand_totals_df.select("tokenizer", "n_docs")) == bag(
        (v, len(EDGE_CASE_DOCS)) for v in tokenizers
    )


def test_totals_reflect_inserts_updates_and_deletes(spark, ledger):
    unchanged_doc = doc(1, "a b")
    duplicate_doc = doc(4, "twice", source="gone")
    initial_docs = [
        unchanged_doc,
        doc(2, "c", None, None),
        doc(3, "d e f"),
        duplicate_doc,
        duplicate_doc,
        doc(6, "old"),
    ]
    assert ledger.commit(3, run_token_count(spark, initial_docs))
    upserted_docs = [doc(2, "c c c", None, None), doc(3, "d", lang="fr"), doc(5, "new")]
    deletes_df = documents(
        spark, [duplicate_doc, duplicate_doc, doc(5, ""), doc(404, ""), doc(None, "")]
    )
    assert ledger.commit(7, run_token_count(spark, upserted_docs), deletes_df)
    assert ledger.commit(8, run_token_count(spark, initial_docs[-1:], "words@2"))
    expected = compute_expected_counts(
        [unchanged_doc, *upserted_docs]
    ) + compute_expected_counts(initial_docs[-1:], {"words@2": by_hand.words})
    assert bag(ledger.totals()) == expected

    assert not ledger.commit(8, run_token_count(spark, initial_docs))
    assert not ledger.commit(3, run_token_count(spark, initial_docs))
    assert bag(ledger.totals()) == expected


def test_interrupted_batch_is_counted_exactly_once_on_retry(spark, ledger, monkeypatch):
    before = [doc(1, "a"), doc(2, "b")]
    after = [doc(1, "a a a"), doc(2, "b")]
    ledger.commit(0, run_token_count(spark, before))
    original_replace = VersionedTable.replace

    def crash_after_writing(*args):
        original_replace(*args)
        raise OSError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
        patch.setattr(VersionedTable, "replace", crash_after_writing)
        ledger.commit(1, run_token_count(spark, after[:1]))
    assert bag(ledger.totals()) == compute_expected_counts(before)
    with pytest.raises(ValueError, match="batch 1 was interrupted"):
        ledger.commit(2)
    assert ledger.commit(1, run_token_count(spark, after[:1]))
    assert bag(ledger.totals()) == compute_expected_counts(after)


def test_empty_batches_produce_empty_totals(spark, ledger):
    assert ledger.totals().count() == 0
    assert ledger.commit(0, run_token_count(spark, [])) and ledger.commit(1)
    assert ledger.totals().count() == 0
