"""End-to-end tests that each pipeline stage processes the previous stage's output."""

from collections import Counter

import corpus_pipeline
from cagebook.llm.mixing import plan_mix
from cagebook.llm.queries import TRAINING_MIX
from tests.helpers import bag, collect_dicts
from tests.llm import by_hand
from tests.llm.helpers import (
    EDGE_CASE_DOCS,
    to_operator_input,
    make_near_duplicates,
    doc,
    documents,
    write_tables,
)


def test_each_stage_processes_previous_stage_output(
    spark, corpus, library, tmp_path, monkeypatch
):
    clean_ids = {label["doc_id"] for label in corpus["labels"] if label["quality"] == 1}
    clean = [row for row in corpus["documents"] if row["doc_id"] in clean_ids]
    original = max(clean, key=lambda row: row["text"].count("\n"))
    # The copy with its lines joined matches no line of the original, so only SimHash detects it.
    texts = {8000: original["text"], 8001: original["text"].replace("\n", " ")}
    copies = [doc(doc_id, text, original["lang"]) for doc_id, text in texts.items()]
    rows = corpus["documents"] + copies + EDGE_CASE_DOCS

    stage_inputs = []

    def capture_input(stage):
        return lambda spark, docs, directory: stage_inputs.append(
            collect_dicts(docs)
        ) or stage(spark, docs, directory)

    stages = [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    encoded = collect_dicts(
        corpus_pipeline.run(spark, write_tables(tmp_path, documents=rows))
    )

    raw, filtered, line_deduped, doc_deduped, mixed = stage_inputs
    assert all(docs[0].keys() == raw[0].keys() for docs in stage_inputs)
    passing = [row for row in clean if not by_hand.figures(row["text"])[-1]]
    assert bag(to_operator_input(passing + copies)) <= bag(filtered) < bag(raw)
    line_deduped_ids, doc_deduped_ids = (
        {row["doc_id"] for row in docs} for docs in (line_deduped, doc_deduped)
    )
    assert 8000 not in line_deduped_ids and 8001 in line_deduped_ids
    assert bag(doc_deduped) < bag(
        line_deduped
    ) and line_deduped_ids - doc_deduped_ids == {8001}
    assert set(Counter((row["doc_id"], row["text"]) for row in mixed).values()) == {
        1,
        2,
    }
    shares = collect_dicts(plan_mix(documents(spark, doc_deduped), TRAINING_MIX).shares)
    words_before_mix = sum(len(by_hand.words(row["text"])) for row in doc_deduped)
    assert abs(sum(share["taken"] for share in shares) - 1.5 * words_before_mix) < 15
    assert bag(mixed).keys() <= bag(doc_deduped).keys()
    assert bag(
        (row["doc_id"], len(by_hand.words(row["text"]))) for row in mixed
    ) == bag(
        (share["doc_id"], share["size"])
        for share in shares
        for _ in range(int(share["taken"] / share["size"] + 0.5))
    )
    assert bag((row["doc_id"], *row["ids"]) for row in encoded) == bag(
        (row["doc_id"], *library.encode(row["text"], add_bos=True, add_eos=True))
        for row in mixed
    )


def test_encodes_only_one_document_from_large_duplicate_cluster(
    spark, corpus, tmp_path
):
    clean_ids = {label["doc_id"] for label in corpus["labels"] if label["quality"] == 1}
    rows = [
        row | {"source": "web"}
        for row in corpus["documents"]
        if row["doc_id"] in clean_ids
    ]
    original = min(rows, key=lambda row: abs(row["n_chars"] - 1500))
    copies = make_near_duplicates(original, range(10_000, 10_300))
    encoded = collect_dicts(
        corpus_pipeline.run(spark, write_tables(tmp_path, documents=rows + copies))
    )
    cluster_ids = {row["doc_id"] for row in [original, *copies]}
    assert cluster_ids & {row["doc_id"] for row in encoded} == {original["doc_id"]}


def test_encode_stage_handles_nulls(spark, tmp_path):
    input_dir = write_tables(tmp_path, documents=[doc(None, None, None, None)] * 2)
    encoded_df = corpus_pipeline.encode(spark, spark.read.parquet(input_dir), input_dir)
    assert encoded_df.collect() == [(None, None, None, 2, [1, 2], True)] * 2


def test_pipeline_handles_empty_input(spark, tmp_path):
    assert (
        collect_dicts(corpus_pipeline.run(spark, write_tables(tmp_path, documents=[])))
        == []
    )
