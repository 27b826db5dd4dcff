"""Tests for the license classifier, including on held-out notices."""

import re

import pytest

from cagebook.llm.license_templates import TEMPLATES
from cagebook.llm.licenses import scan_licenses, train_classifier
from cagebook.llm.queries import license_notices
from tests.helpers import bag, collect_dicts, executed_plans
from tests.llm.helpers import (
    EDGE_CASE_DOCS,
    generate_text,
    doc,
    documents,
    write_tables,
)

# Synthetic notices; none of them is a training template.
HELD_OUT_NOTICES = {
    "# Copyright 2019 Ann Onymous. Licensed under the Apache License, Version 2.0": "apache",
    "This project is released under the MIT license, see LICENSE.txt for details.": "mit",
    "// SPDX-License-Identifier: BSD-3-Clause (see the top folder)": "bsd",
    "Our code is licensed under the GNU General Public License, version 2 or later.": "gpl",
    "The library is available under the GNU Lesser General Public License only.": "lgpl",
    "The server is distributed under the terms of the GNU Affero General Public License": "agpl",
    "Photos are licensed under CC BY 4.0 unless noted.": "cc-by",
    "Photos are licensed under CC BY-NC 4.0 unless noted.": "cc-by-nc",
    "Text is available under the CC BY-SA 3.0; additional terms may apply.": "cc-by-sa",
    "(c) 2020 Example Ltd. ALL RIGHTS RESERVED": "proprietary",
    "These fonts are licensed under the Mozilla Public License 2.0": "mpl",
    f"{generate_text(1, 80, 80)} released under the MIT License {generate_text(2, 80, 80)}": "mit",
}
NON_LICENSE_TEXTS = [
    "The cat was under the table, and the public was not amused.",
    "My fishing license ran out in the spring of that year.",
    "Apache helicopters were distributed to the army.",
    "Human rights are for all of us.",
    "Released under the Frobnitz License.",
    "Professor Smith of MIT is the author of this work.",
]
WRAPPED_NOTICES = {
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:""",
    "bsd": """ * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions
 * are met:
 * 1. Redistributions of source code must retain the above copyright
 *    notice, this list of conditions and the following disclaimer.""",
}


@pytest.fixture(scope="module")
def model(spark, corpus):
    return train_classifier(documents(spark, corpus["documents"] + EDGE_CASE_DOCS))


def collect_licenses(spark, model, texts, **options) -> list[list[dict]]:
    docs_df = documents(spark, [doc(n, text) for n, text in enumerate(texts)])
    return [
        row["licenses"]
        for row in collect_dicts(
            scan_licenses(docs_df, model, **options).sort("doc_id")
        )
    ]


def confirmed(notices: list[dict]) -> list[str]:
    return [notice["family"] for notice in notices if notice["confirmed"]]


def test_classifies_held_out_notices(spark, model):
    results = collect_licenses(spark, model, HELD_OUT_NOTICES)
    assert [confirmed(notices) for notices in results] == [
        [family] for family in HELD_OUT_NOTICES.values()
    ]


def test_classifies_every_template_as_its_own_family(spark, model):
    families = {text: family for family, texts in TEMPLATES.items() for text in texts}
    results = collect_licenses(spark, model, families)
    assert [confirmed(notices) for notices in results] == [
        [family] for family in families.values()
    ]


def test_keyword_mentions_and_unknown_licenses_are_not_confirmed(spark, model):
    results = collect_licenses(spark, model, NON_LICENSE_TEXTS)
    assert not any(map(confirmed, results))
    assert sum(map(bool, results)) <= 2


def test_prediction_with_low_template_similarity_is_not_confirmed(spark, model):
    ((notice,),) = collect_licenses(
        spark, model, ["Apache License, Version 2.0, January 2004"]
    )
    assert (notice["family"], notice["confirmed"]) == ("apache", False)
    assert 0.5 < notice["probability"] <= 1 and notice["similarity"] < 0.8


def test_spans_use_code_point_offsets_and_cover_wrapped_paragraphs(spark, model):
    notice = " * Licensed under the\n * Apache License, Version 2.0"
    text = f"\U0001f600 {generate_text(3, 30_000)}\n\n{notice}\n\nAll rights reserved."
    (spans,) = collect_licenses(spark, model, [text], separator="\n\n")
    assert [text[span["start"] : span["end"]] for span in spans] == [
        notice,
        "All rights reserved.",
    ]


def test_scan_is_single_pass_without_shuffle_or_udfs(spark, model):
    with executed_plans(spark) as plans:
        scan_licenses(
            spark.range(9).selectExpr("id doc_id", "hex(id) text"), model
        ).collect()
    assert len(plans) == 1 and not re.search("Exchange|Python|UDF", plans[0])


def test_job_finds_exactly_the_notices_in_corpus(spark, corpus, tmp_path):
    family_by_keyword = {
        "Apache": "apache",
        "BY-NC": "cc-by-nc",
        "GNU": "gpl",
        "MIT L": "mit",
    }
    family_by_keyword |= {"rights reserved": "proprietary"}
    rows = corpus["documents"] + EDGE_CASE_DOCS
    result_df = license_notices(spark, write_tables(tmp_path, documents=rows))
    assert bag(result_df.select("doc_id", "families")) == bag(
        (
            row["doc_id"],
            ",".join(
                family
                for keyword, family in family_by_keyword.items()
                if keyword in (row["text"] or "")
            ),
        )
        for row in rows
    )


def test_job_confirms_hard_wrapped_notices_once(spark, corpus, tmp_path):
    cases = [[notice] for notice in WRAPPED_NOTICES.items()]
    cases.append(
        [("proprietary", "All rights reserved."), ("bsd", WRAPPED_NOTICES["bsd"])]
    )
    cases.append(
        [
            ("mit", "SPDX-License-Identifier: MIT"),
            ("proprietary", "All rights reserved."),
        ]
    )
    rows, expected = [], []
    for doc_id, notices in enumerate(cases, start=8000):
        text = "\n".join(
            [
                generate_text(doc_id, 50),
                "",
                *(body for _, body in notices),
                "",
                generate_text(1, 9),
            ]
        )
        spans = (
            f"{family}:{text.index(body)}:{text.index(body) + len(body)}"
            for family, body in notices
        )
        rows.append(doc(doc_id, text))
        expected.append((len(notices), ",".join(spans), ""))
    result_df = license_notices(
        spark, write_tables(tmp_path, documents=corpus["documents"] + rows)
    )
    result_df = result_df.filter("doc_id >= 8000").sort("doc_id")
    assert (
        result_df.select("n_notices", "spans", "unconfirmed_families").collect()
        == expected
    )


def test_empty_input_returns_no_notices(spark):
    assert collect_dicts(scan_licenses(documents(spark, []))) == []
