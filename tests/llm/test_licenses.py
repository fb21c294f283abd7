"""Tests for license detection. The notices and prose defined here are synthetic."""

import re

import pytest

from tests.llm.corpus import make_documents_df, edge_case_rows, prose
from tests.support.builders import read_table_rows
from tests.support.comparison import assert_same_rows
from tremorlake.llm.corpus import read_corpus
from tremorlake.llm.licenses import (
    BLANK_LINE,
    classify_document_licenses,
    find_notices,
    fit_license_model,
)

# Texts that do not appear among the templates, mapped to their expected license class.
UNSEEN_NOTICES = {
    "This project is released under the MIT license, see the LICENSE file.": "MIT",
    "// SPDX-License-Identifier: Apache-2.0": "Apache",
    "# Distributed under the terms of the GNU General Public License v2": "GPL",
    "The library is licensed under the GNU Lesser General Public License.": "LGPL",
    "Text is available under the Creative Commons Attribution-ShareAlike License;": "CC-BY-SA",
    "Photo by A. Person, licensed under CC BY 4.0": "CC-BY",
    "THIS WORK IS LICENSED UNDER CC BY-NC 4.0!": "CC-BY-NC",
    "© 1999 Some Company. All Rights Reserved.": "proprietary",
    f"{prose(80, 1)} Licensed under the Mozilla Public License, v. 2.0. {prose(80, 2)}": "MPL",
    "This work is licensed under the Grobnik Community License.": "unknown",
    "Released under the Vorpal Source Licence, revision 9.": "unknown",
    "My sister teaches physics at MIT.": "none",
    "The prisoners were released under heavy guard.": "none",
    "You need a license to fish in this lake.": "none",
}


@pytest.fixture(scope="module")
def model(spark, data_dir):
    return fit_license_model(read_corpus(spark, data_dir))


def test_classifies_unseen_notices_by_family_or_as_unknown(spark, model):
    licenses_df = classify_document_licenses(
        make_documents_df(spark, enumerate(UNSEEN_NOTICES)), model
    )
    assert (
        dict(
            zip(UNSEEN_NOTICES, (row.license for row in sorted(licenses_df.collect())))
        )
        == UNSEEN_NOTICES
    )


def test_detects_corpus_notices_without_python_udfs(spark, data_dir, model, capsys):
    keywords = {
        "MIT L": "MIT",
        "Apache L": "Apache",
        "GNU G": "GPL",
        "BY-NC": "CC-BY-NC",
    }
    keywords["rights reserved"] = "proprietary"
    expected = [
        (
            row["doc_id"],
            sorted(
                family for keyword, family in keywords.items() if keyword in row["text"]
            ),
        )
        for row in read_table_rows(data_dir, "documents")
    ]
    licenses_df = classify_document_licenses(read_corpus(spark, data_dir), model)
    assert_same_rows(licenses_df.select("doc_id", "licenses"), expected)
    licenses_df.explain()
    assert not re.search("Python|Arrow|Pandas|RDD|NestedLoop", capsys.readouterr().out)


def test_prediction_below_template_similarity_threshold_is_unknown(spark, model):
    documents = make_documents_df(
        spark, [(1, "It was released by us under an MIT License")]
    )
    [notice] = find_notices(documents, model, least_similarity=1).collect()
    assert (notice.predicted, notice.license) == ("MIT", "unknown")


def test_hard_wrapped_header_is_one_paragraph(spark, model):
    header = """import os

    # Redistribution and use in source and
    # binary forms, with or without
    # modification, are permitted provided
    # that the following conditions are met:"""
    documents = make_documents_df(spark, [(1, header)])
    [notice] = find_notices(documents, model, separator=BLANK_LINE).collect()
    assert (notice.paragraph_no, notice.license, notice.similarity) == (1, "BSD", 1)


def test_handles_edge_case_rows(spark, model):
    two_notices = (
        f"All rights reserved.\n\n{prose(70_000, 1)}\r\nReleased under the MIT License."
    )
    rows = [*edge_case_rows(), (1, two_notices), *[(2, "All rights reserved.")] * 2]
    licenses_df = classify_document_licenses(make_documents_df(spark, rows), model)
    expected = [(doc_id, 0, []) for doc_id in dict(edge_case_rows())]
    expected += [(1, 2, ["MIT", "proprietary"]), (2, 2, ["proprietary"])]
    assert_same_rows(licenses_df.select("doc_id", "n_notices", "licenses"), expected)


def test_fits_model_on_empty_corpus(spark):
    empty_df = make_documents_df(spark, [])
    assert (
        classify_document_licenses(empty_df, fit_license_model(empty_df)).collect()
        == []
    )
