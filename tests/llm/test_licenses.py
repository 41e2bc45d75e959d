"""Licence detection tests on synthetic notices that quote the public licence texts."""

from __future__ import annotations

import pyarrow.parquet as pq

from curbside.llm.licenses import scan_licenses
from curbside.llm.queries import license_report
from tests.llm.made_up import column, documents

BSD_GRANT = """ * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:\n"""
BSD_SOURCE_CLAUSE = (
    " * 1. Redistributions of source code must retain the above copyright notice.\n"
)
BSD_BINARY_CLAUSE = " * 2. Redistributions in binary form must reproduce the above\n * copyright notice.\n"
BSD_ENDORSEMENT_CLAUSE = " * 3. No names may be used to endorse or promote products derived from this software\n"
BSD_ENDORSEMENT_CLAUSE += " * without specific prior written permission.\n"
MIT = "Permission is hereby granted, free of charge, to any person\nobtaining a copy of this. "
MIT_NOTICE = "The above copyright notice and this permission notice shall be included in all copies. "
WARRANTY_DISCLAIMER = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.'
GPL = """# You can redistribute it under the terms of the GNU General Public License as published by
# the Free Software Foundation; either version 2 of the License, or (at your option)
# any later version."""

CASES = {
    BSD_GRANT + BSD_SOURCE_CLAUSE + BSD_BINARY_CLAUSE: (["BSD-2-Clause"], "permissive"),
    BSD_GRANT
    + BSD_SOURCE_CLAUSE
    + BSD_BINARY_CLAUSE
    + BSD_ENDORSEMENT_CLAUSE: (["BSD-3-Clause"], "permissive"),
    "License. " + BSD_GRANT + BSD_BINARY_CLAUSE + BSD_SOURCE_CLAUSE: ([], "unknown"),
    MIT + MIT_NOTICE + WARRANTY_DISCLAIMER: (["MIT"], "permissive"),
    MIT + WARRANTY_DISCLAIMER: (["MIT-0"], "permissive"),
    GPL: (["GPL-2.0-or-later"], "copyleft"),
    "SPDX-License-Identifier: LGPL-2.1-only": (["LGPL-2.1-only"], "copyleft"),
    "Available under AGPLv3 or later.": (["AGPL-3.0-or-later"], "copyleft"),
    "It is subject to the terms of the Mozilla Public License, v. 2.0.": (
        ["MPL-2.0"],
        "copyleft",
    ),
    "Licenced under a Creative Commons Attribution-ShareAlike 3.0 licence": (
        ["CC-BY-SA-3.0"],
        "copyleft",
    ),
    "code under the MIT license\ntext under CC BY-NC-ND 4.0\nunder MIT again": (
        ["MIT", "CC-BY-NC-ND-4.0"],
        "restricted",
    ),
    "Shared under CC0.": (["CC0-1.0"], "public_domain"),
    "© Nobody. ALL RIGHTS RESERVED": (["LicenseRef-All-Rights-Reserved"], "reserved"),
    "This is not released under the MIT License.": ([], "unknown"),
    "The bridge is under the MIT campus.": ([], "none"),
    "filler " * 200_000 + "Released under the MIT License.": (["MIT"], "permissive"),
    None: ([], "none"),
}


def test_detects_licenses_and_categories(spark):
    rows = sorted(scan_licenses(documents(spark, list(CASES))).drop("text").collect())
    assert [(row.licenses, row.license_category) for row in rows] == list(
        CASES.values()
    )
    assert rows[0].license_sentences == ["bsd_grant", "bsd_source", "bsd_binary"]


def test_report_matches_substring_search_on_sample(spark, sample_dir):
    license_by_phrase = {
        "mit license": "MIT",
        "apache license": "Apache-2.0",
        "general public license": "GPL-3.0-only",
        "cc by-nc 4.0": "CC-BY-NC-4.0",
        "all rights reserved": "LicenseRef-All-Rights-Reserved",
    }
    texts = (
        pq.read_table(f"{sample_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    expected = [
        [name for phrase, name in license_by_phrase.items() if phrase in text.lower()]
        for text in texts
    ]
    assert (
        any(expected)
        and column(license_report(spark, sample_dir), "licenses") == expected
    )
