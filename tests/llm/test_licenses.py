"""Tests that licences are identified by sentence order and that passing mentions are not matched."""

from __future__ import annotations

import re

from cardsift.llm import queries
from cardsift.llm.licenses import scan_licenses
from tests.comparing import get_physical_plan
from tests.llm.corpus import documents, read_table_rows

# Abridged BSD licence clauses, formatted as the header comment of a synthetic source file.
BSD_HEADER = """/* Copyright (c) 2001 Example Inc. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice.
 * 2. Redistributions in binary form must reproduce the above copyright
 *    notice in the documentation.
"""
NO_ENDORSEMENT_CLAUSE = " * 3. No name may be used to endorse or promote products derived from this software.\n"
EXTRA_CLAUSE = " * 3. The software must not be run on a Tuesday.\n"
WARRANTY_DISCLAIMER = ' * THIS SOFTWARE IS PROVIDED BY THE AUTHORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES ARE DISCLAIMED.\n'

# Outline of the full GPL text, including the clause that mentions the AGPL and the sample notice.
GPL_TEXT = """GNU GENERAL PUBLIC LICENSE
Version 3, 29 June 2007

Everyone is permitted to copy and distribute verbatim copies of this license document. Many terms follow.
You may combine it with a work licensed under version 3 of the GNU Affero General Public License.
It is safest to attach them to the start of each source file to most effectively state the exclusion of warranty.
You can modify it under the terms of the GNU General Public License, version 3, or any later version.
This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY.
"""

CASES = [
    (BSD_HEADER + WARRANTY_DISCLAIMER, ["BSD-2-Clause"], "permissive"),
    (
        BSD_HEADER + NO_ENDORSEMENT_CLAUSE + WARRANTY_DISCLAIMER,
        ["BSD-3-Clause"],
        "permissive",
    ),
    (
        BSD_HEADER + EXTRA_CLAUSE + WARRANTY_DISCLAIMER,
        ["LicenseRef-All-Rights-Reserved"],
        "reserved",
    ),
    (WARRANTY_DISCLAIMER + NO_ENDORSEMENT_CLAUSE, [], "unknown"),
    (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of it, on these conditions:\n\n"
        "The above copyright notice and this permission notice shall be included in all copies.\n"
        'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.',
        ["MIT"],
        "permissive",
    ),
    (
        "# You can redistribute it and/or modify it under the terms of the GNU Lesser General Public\n"
        "# Licence as published by the Free Software Foundation; either version 2.1, or any later version.",
        ["LGPL-2.1-or-later"],
        "copyleft",
    ),
    (GPL_TEXT, ["GPL-3.0-only"], "copyleft"),
    (
        GPL_TEXT + "The server is released under the AGPLv3.",
        ["AGPL-3.0-only", "GPL-3.0-only"],
        "copyleft",
    ),
    (
        "Available under the GNU Free Documentation License, Version 1.3 or later.",
        ["GFDL-1.3-or-later"],
        "copyleft",
    ),
    (
        "The contents of this file are subject to the Mozilla Public License Version 1.1. You may obtain a copy of "
        "the License at the usual place. Portions are Copyright (C) 2001 Example. All Rights Reserved.",
        ["MPL-1.1"],
        "copyleft",
    ),
    (
        "PSF hereby grants Licensee a nonexclusive, royalty-free, world-wide license to reproduce, analyze, test and "
        'use it, provided that "Copyright (c) 2001 PSF; All Rights Reserved" is retained.',
        ["Python-2.0"],
        "permissive",
    ),
    ("Released under the GPLv2.", ["GPL-2.0-only"], "copyleft"),
    (
        "// SPDX-License-Identifier: AGPL-3.0-or-later",
        ["AGPL-3.0-or-later"],
        "copyleft",
    ),
    (
        "This form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ["MPL-2.0"],
        "copyleft",
    ),
    (
        "Licensed under the MIT License or the Apache License 2.0.",
        ["Apache-2.0", "MIT"],
        "permissive",
    ),
    (
        "Available under a Creative Commons Attribution-ShareAlike 4.0 License.",
        ["CC-BY-SA-4.0"],
        "copyleft",
    ),
    (
        "License: MIT\n\nPhotos are licensed under CC BY-NC-ND 3.0",
        ["CC-BY-NC-ND-3.0", "MIT"],
        "restricted",
    ),
    (
        "This text is in the public domain.",
        ["LicenseRef-Public-Domain"],
        "public-domain",
    ),
    ("This is not licensed under the MIT License.", [], "unknown"),
    ("Er fuhr mit dem Rad zum MIT, 3.0 km weit.", [], "none"),
    (
        "Filler words here. " * 20_000 + "Released under CC0.",
        ["CC0-1.0"],
        "public-domain",
    ),
    ("", [], "none"),
    (None, [], "none"),
]


def test_detects_licenses_and_strictest_category(spark):
    rows = sorted(
        scan_licenses(documents(spark, [text for text, *_ in CASES]))
        .drop("text")
        .collect()
    )
    assert [(row.licenses, row.license_category) for row in rows] == [
        case[1:] for case in CASES
    ]
    assert rows[0].unmatched_ids == ["COPYRIGHT", "RIGHTS_RESERVED"]
    assert rows[2].sentence_ids[2:] == [
        "BSD_PERMISSION",
        "BSD_SOURCE",
        "BSD_BINARY",
        "UNKNOWN",
        "BSD_NO_WARRANTY",
    ]


def test_finds_corpus_notices_without_python_udf_or_shuffle(spark, odd_corpus):
    notices = {
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
        "All rights reserved.": "LicenseRef-All-Rights-Reserved",
        "Released under the MIT License.": "MIT",
    }
    expected = [
        (
            doc["doc_id"],
            ",".join(
                name
                for notice, name in notices.items()
                if notice in (doc["text"] or "")
            ),
        )
        for doc in read_table_rows(odd_corpus, "documents")
    ]
    scanned_df = queries.license_scan(spark, odd_corpus)
    assert [(row.doc_id, row.licenses) for row in scanned_df.collect()] == expected
    assert any(names for _, names in expected)
    plan_nodes = set(
        re.findall(r"^\(\d+\) (\w+)", get_physical_plan(scanned_df), re.MULTILINE)
    )
    assert {"Scan"} < plan_nodes <= {"Scan", "ColumnarToRow", "Project"}
