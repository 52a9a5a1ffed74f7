"""Tests for license detection across formatting variants. Holders and years are fictitious."""

import hashlib
import re
import textwrap

import pytest

from martwright.llm.license_catalogue import bundled_licenses, read_licenses
from martwright.llm.licenses import scan_licenses
from martwright.llm.queries import document_licenses, read_table
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    index_by_id,
    documents,
    make_prose,
)
from tests.support import make_df

EMPTY_DIGEST = hashlib.sha256(b"").hexdigest()


@pytest.fixture(scope="module")
def known(spark):
    return bundled_licenses(spark)


def test_matching_ignores_formatting_but_rejects_modified_terms(spark, known):
    longest_text_by_id = dict(sorted(known.collect(), key=lambda row: len(row.text)))
    mit = longest_text_by_id["MIT"].split("\n\n", 2)[2]
    bsd = longest_text_by_id["BSD-3-Clause"].split("\n\n", 2)[2]
    comment_block = textwrap.indent(textwrap.fill(mit, 31), " * ")
    spelling_variant = mit.replace("sublicense", "sub-licence").replace(
        " and this", " & this"
    )
    cases = [
        (f"Copyright © 2031 Ann Example\r\n\r\n{mit.upper()}", "MIT", ["MIT"]),
        (f"/* (c) 1999-2031 Example Ltd.\n{comment_block}\n */", "MIT", ["MIT"]),
        (f"MIT Licence\n{spelling_variant}".replace('"', "”"), "MIT", ["MIT"]),
        (
            f"Copyright 2031 Bo\nAll rights reserved.\n{bsd.replace('HOLDER OR', 'OWNER OR')}",
            "BSD-3-Clause",
            ["BSD-3-Clause"],
        ),
        (mit.replace("free of charge", "for a fee"), None, []),
        (f"{mit}\nNot for commercial use.", None, []),
        (f"{LONG_TEXT}\n# SPDX-License-Identifier: ISC", None, ["ISC"]),
        (
            f"{make_prose(1, 9)}\n\nReleased under\nCC BY-SA 4.0\n\nAll rights reserved!",
            None,
            ["CC-BY-SA-4.0", "LicenseRef-All-Rights-Reserved"],
        ),
        ("It was never released under the MIT License.", None, []),
    ]
    results = index_by_id(
        scan_licenses(documents(spark, enumerate(text for text, *_ in cases)), known)
    )
    assert [results[n][2:] for n in range(len(cases))] == [case[1:] for case in cases]
    assert results[0].digest == results[1].digest != results[4].digest


def test_handles_edge_cases_ties_and_empty_inputs(spark):
    entries = [
        ("B", "12 34"),
        *[("A", "12, 34!")] * 2,
        ("C", None),
        (None, make_prose(7, 80)),
    ]
    catalogue = make_df(spark, entries, "license_id string, text string")
    df = documents(spark, EDGE_CASE_ROWS)
    results = scan_licenses(df, catalogue).collect()
    assert len(results) == len(set(EDGE_CASE_ROWS))
    assert {row.doc_id for row in results if row.digest == EMPTY_DIGEST} == {1, 2, 3}
    assert [(row.doc_id, *row[2:]) for row in results if row.license_ids] == [
        (4, "A", ["A", "B"])
    ]
    assert scan_licenses(df.limit(0), catalogue).isEmpty()
    assert (
        scan_licenses(df.where("doc_id = 4"), catalogue.limit(0)).first().license_ids
        == []
    )


def test_read_licenses_uses_file_name_as_id(spark, tmp_path):
    (tmp_path / "Own-1.0.txt").write_text("Do as\nyou like.")
    assert read_licenses(spark, str(tmp_path)).collect() == [
        ("Own-1.0", "Do as\nyou like.")
    ]


def test_detects_notices_in_sample_documents_without_python_udfs(
    spark, small_dir, capsys
):
    scanned_df = document_licenses(spark, small_dir)
    scanned_df.explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and not re.search(
        "Python|Arrow|Pandas|RDD", plan
    )

    results = index_by_id(scanned_df)
    for row in read_table(spark, small_dir, "documents").collect():
        has_notice = "Released under the MIT License." in row.text.splitlines()
        assert ("MIT" in results[row.doc_id].license_ids) == has_notice
    assert any(row.license_ids for row in results.values())
