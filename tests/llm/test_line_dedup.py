"""Tests for line deduplication against a brute-force pairwise comparison."""

import random
from fractions import Fraction

import pytest

from cagebook.llm.line_dedup import dedup_lines, drop_duplicate_lines
from cagebook.llm.queries import deduplicated_lines
from tests.helpers import bag, collect_dicts
from tests.llm import by_hand
from tests.llm.helpers import (
    EDGE_CASE_DOCS,
    to_operator_input,
    doc,
    documents,
    write_tables,
)


def generate_near_duplicate_texts() -> list[str]:
    """Generate small-vocabulary lines plus clusters of longer ones near the similarity threshold."""
    rng = random.Random(1)
    lines = [rng.choices("abcdefghijklmn", k=rng.randint(0, 12)) for _ in range(900)]
    for length, max_edits in ((10, 3), (40, 6), (400, 70)):
        for _ in range(150):
            line = [f"{length}:{n}" for n in range(length)]
            for _ in range(rng.randint(1, max_edits)):
                line[rng.randrange(length)] = str(rng.randrange(5 * length))
            lines.append(line)
    rng.shuffle(lines)
    return ["\n".join(map(" ".join, lines[n : n + 5])) for n in range(0, len(lines), 5)]


@pytest.mark.parametrize(
    ("threshold", "options"),
    [("0.8", {}), ("0.8", {"block_rows": 16, "counter_bits": 6}), ("0.55", {})],
    ids=["default", "hot lists in tiles", "low threshold"],
)
def test_removes_exactly_the_lines_matching_an_earlier_line(spark, threshold, options):
    texts = generate_near_duplicate_texts()
    docs_df = documents(
        spark, [doc(n, text) for n, text in enumerate(texts)]
    ).repartition(3)
    actual = collect_dicts(
        dedup_lines(docs_df, float(threshold), **options).sort("doc_id")
    )
    assert [row["text"] for row in actual] == by_hand.dedup_lines(
        texts, Fraction(threshold)
    )


def test_finds_match_among_many_false_positive_candidates(spark):
    # All words have similar frequencies, and the lines are too long for sketches to distinguish.
    rng = random.Random(2)
    words = [f"w{n}" for n in range(1000)]
    lines = [rng.sample(words, 800) for _ in range(150)]
    texts = [" ".join(line) for line in [*lines, lines[-1][1:]]]
    result_df = dedup_lines(
        documents(spark, [doc(n, text) for n, text in enumerate(texts)])
    )
    assert bag(result_df.filter("n_removed > 0").select("doc_id")) == bag([(150,)])


def test_job_matches_reference_on_corpus_with_edge_cases(spark, corpus, tmp_path):
    rows = corpus["documents"] + EDGE_CASE_DOCS
    distinct = list(dict.fromkeys((row["doc_id"], row["text"]) for row in rows))
    expected_texts = dict(
        zip(distinct, by_hand.dedup_lines([text for _, text in distinct]))
    )
    actual = collect_dicts(
        deduplicated_lines(spark, write_tables(tmp_path, documents=rows))
    )
    assert bag((row["doc_id"], row["text"]) for row in actual) == bag(
        (row["doc_id"], expected_texts[row["doc_id"], row["text"]]) for row in rows
    )
    counts = {row["doc_id"]: (row["n_lines"], row["n_removed"]) for row in actual}
    assert [counts[n] for n in (9000, 9002, 9005, 9006)] == [
        (1, 0),
        (3, 0),
        (3, 0),
        (3, 3),
    ]


def test_drop_duplicate_lines_preserves_columns_and_drops_emptied_rows(spark):
    original = "a b c d"
    at_threshold = "d c b a e"
    transitive_match = "a b c d e f"
    unchanged = [
        doc(1, original),
        doc(1, original),
        doc(4, None),
        doc(5, " \n"),
        doc(6, "a b c x"),
    ]
    rows = [
        *unchanged,
        doc(2, f"new\n{at_threshold}\n\nnew"),
        doc(3, f"{transitive_match}\n"),
        doc(None, original),
    ]
    deduplicated_df = drop_duplicate_lines(documents(spark, rows))
    assert bag(deduplicated_df) == bag(to_operator_input([*unchanged, doc(2, "new\n")]))


def test_empty_input_returns_no_rows_and_zero_threshold_raises(spark):
    assert collect_dicts(dedup_lines(documents(spark, []))) == []
    with pytest.raises(ValueError, match="threshold"):
        dedup_lines(documents(spark, []), 0)
