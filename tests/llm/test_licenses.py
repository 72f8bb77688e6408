"""Tests for license scanning. All copyright holders are fictional."""

import textwrap
from importlib.resources import files

from flowlens.llm import jobs
from flowlens.llm.license_catalog import build_license_catalog, known_licenses
from flowlens.llm.license_scan import scan_licenses
from tests.llm.brute_force import sha256
from tests.llm.samples import DOCUMENT_SCHEMA, prose, read_pairs
from tests.support import assert_rows_equal

CATALOG_SCHEMA = "license string, terms string, text string"
NOTICES = {
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
}


def read_license_text(name: str) -> str:
    return (files("flowlens.llm") / "license_texts" / f"{name}.txt").read_text()


def collect_license_matches(frame, texts: list[str], catalog_df=None) -> list[tuple]:
    matches_df = scan_licenses(frame(enumerate(texts), DOCUMENT_SCHEMA), catalog_df)
    return [row[2:] for row in matches_df.orderBy("doc_id").collect()]


def test_license_scan_job_finds_notices_on_standalone_lines(
    corpus, without_python_workers
):
    expected = [
        (
            doc_id,
            ",".join(
                sorted(
                    {
                        NOTICES[line]
                        for line in (text or "").split("\n")
                        if line in NOTICES
                    }
                )
            ),
        )
        for doc_id, text in read_pairs(corpus[1])
    ]
    assert_rows_equal(jobs.license_scan(*corpus).select("doc_id", "licenses"), expected)


def test_matching_ignores_formatting_but_not_wording_changes(frame):
    mit = read_license_text("MIT")
    bsd = read_license_text("BSD-3-Clause")
    british_mit = (
        mit.replace("sublicense", "sub-\nlicence")
        .replace('"', "“")
        .replace(" and ", " & ")
    )
    bulleted_bsd = (
        bsd.replace("1.", "*")
        .replace("2.", "(b)")
        .replace("3.", "(c)")
        .replace("HOLDER OR", "OWNER\nOR")
    )
    texts = [
        f"The MIT License (MIT)\r\n\r\nCopyright (c) 2019 Ada Example\r\n© Example Ltd\r\n\r\n{british_mit.upper()}",
        textwrap.indent(
            f"Copyright 2001-2004, Example Inc.\nAll rights reserved.\n\n{bulleted_bsd}",
            " * ",
        ),
        textwrap.fill(read_license_text("ISC"), 12),
        mit.replace("is hereby granted", "is hereby not granted"),
        mit[: len(mit) // 2],
    ]
    expected_matches = [
        (name, [name], "permissive") for name in ("MIT", "BSD-3-Clause", "ISC")
    ]
    assert collect_license_matches(frame, texts) == [
        *expected_matches,
        (None, [], None),
        (None, [], None),
    ]


def test_finds_embedded_headers_and_reports_strictest_terms(frame):
    header = (
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
        "Public Licence as published by the Free Software Foundation; either version 2 of the License, or (at your "
        "option) any later version."
    )
    texts = [
        f"{textwrap.indent(textwrap.fill(header), '# ')}\n#\nprint(1)\n// SPDX-License-Identifier: MIT",
        f"{prose(20, 1)}\nAll rights reserved!",
        "It was never released under the MIT License.",
    ]
    assert collect_license_matches(frame, texts) == [
        (None, ["GPL-2.0", "MIT"], "copyleft"),
        (None, ["LicenseRef-All-Rights-Reserved"], "proprietary"),
        (None, [], None),
    ]


def test_custom_catalog_allows_duplicates_and_nulls(frame):
    entries = [
        ("A", "permissive", "Use it."),
        ("B", "restricted", "USE IT"),
        ("C", "copyleft", None),
        (None, None, "x"),
    ]
    catalog_df = build_license_catalog(frame(entries, CATALOG_SCHEMA))
    assert collect_license_matches(frame, ["use, it", "", "x"], catalog_df) == [
        ("B", ["B"], "restricted"),
        *[(None, [], None)] * 2,
    ]
    assert collect_license_matches(frame, ["use, it"], catalog_df.limit(0)) == [
        (None, [], None)
    ]


def test_known_license_digests_are_unique(spark):
    assert (
        known_licenses(spark)
        .distinct()
        .groupBy("digest")
        .count()
        .filter("count > 1")
        .isEmpty()
    )


def test_normalization_is_compatible_with_stored_digests(frame):
    text = "Copyright (C) <year>\n 1. This Licence & the copyright\ncopyright owner: https://example.org, v2.0"
    digest = (
        build_license_catalog(frame([("A", "permissive", text)], CATALOG_SCHEMA))
        .first()
        .digest
    )
    assert digest == sha256(
        "thislicenseandthecopyrightcopyrightholderhttpexampleorgv20"
    )
