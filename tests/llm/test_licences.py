"""Test licence detection on standard and modified notices. All copyright holders are fictional."""

import re

from tests.llm.support import documents, make_edge_case_rows, prose, make_document_rows
from tests.support.rows import values
from tickloom.llm.licences import scan_licences

BSD_TEMPLATE = """/*
 * Copyright (c) 2019 Example Works, Inc. and contributors.
 * All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright
 *    notice, this list of conditions and the following disclaimer.
 * 2. Redistributions in binary form must reproduce the above copyright
 *    notice, this list of conditions and the following disclaimer.
 * {}
 *
 * THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS "AS IS" AND ANY WARRANTIES ARE
 * DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER BE LIABLE FOR ANY DAMAGES.
 */"""
NO_ENDORSEMENT_CLAUSE = """3. Neither the name of the holder nor the names of its contributors may be used to
 *    endorse or promote products derived from this software without specific prior written permission."""
MIT = [
    "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software to deal in it.",
    "The above copyright notice and this permission notice shall be included in all\ncopies of the Software.",
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.',
]
GNU_TEMPLATE = """# This program is free software; you can redistribute it and/or modify
# it under the terms of the GNU {} Public License as published by
# the Free Software Foundation; either version {} of the License, or
# (at your option) any later version.
#
# This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY."""
APACHE = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS."""

# Each case is (text, licences, category, needs_review).
CASES = [
    (BSD_TEMPLATE.format(""), ["BSD-2-Clause"], "permissive", False),
    (BSD_TEMPLATE.format(NO_ENDORSEMENT_CLAUSE), ["BSD-3-Clause"], "permissive", False),
    (
        BSD_TEMPLATE.format("3. No licence is given on Sundays."),
        ["LicenseRef-All-Rights-Reserved"],
        "proprietary",
        True,
    ),
    ("\n\n".join(MIT), ["MIT"], "permissive", False),
    ("\n\n".join(MIT[::-1]), [], "none", True),
    ("\n\n".join(MIT[::2]), [], "none", True),
    (
        " ".join([*MIT[:2], "The Software shall be used on weekdays only.", MIT[2]]),
        [],
        "none",
        True,
    ),
    (GNU_TEMPLATE.format("General", 2), ["GPL-2.0-or-later"], "copyleft", False),
    (
        GNU_TEMPLATE.format("Lesser General", 2.1),
        ["LGPL-2.1-or-later"],
        "copyleft",
        False,
    ),
    (APACHE, ["Apache-2.0"], "permissive", False),
    (
        "This work is licensed under the GNU General Public License, version 3.",
        ["GPL-3.0-only"],
        "copyleft",
        False,
    ),
    ("Released under the AGPLv3", ["AGPL-3.0-only"], "copyleft", False),
    (
        f"{prose(1)}\nno stop here\nLicensed under CC BY-NC 4.0.\n{prose(2)}",
        ["CC-BY-NC-4.0"],
        "restricted",
        False,
    ),
    (
        "Available under a Creative Commons Attribution-ShareAlike 3.0 licence",
        ["CC-BY-SA-3.0"],
        "copyleft",
        False,
    ),
    (
        "Published under CC BY 4.0. RELEASED  UNDER THE MIT LICENCE!",
        ["CC-BY-4.0", "MIT"],
        "permissive",
        False,
    ),
    (
        "Released under the MIT License. " * 3 + "Licensed under GPL v2.",
        ["MIT", "GPL-2.0-only"],
        "copyleft",
        False,
    ),
    ("This is not licensed under the MIT License.", [], "none", True),
    (
        "Copyright 2020 Example Works\nAll rights reserved",
        ["LicenseRef-All-Rights-Reserved"],
        "proprietary",
        False,
    ),
    (
        "This text is in the public domain.",
        ["LicenseRef-Public-Domain"],
        "public_domain",
        False,
    ),
    (
        "// SPDX-License-Identifier: LGPL-3.0-or-later\nint x;",
        ["LGPL-3.0-or-later"],
        "copyleft",
        False,
    ),
    ("Distributed under MIT.", ["MIT"], "permissive", False),
    ("She studied at MIT and reserved a table.", [], "none", False),
]


def test_detects_licence_only_when_all_sentences_match_in_order(spark):
    scanned_df = scan_licences(
        documents(spark, make_document_rows(case[0] for case in CASES))
    )
    assert values(scanned_df, "licences", "category", "needs_review", by="doc_id") == [
        case[1:] for case in CASES
    ]
    assert values(scanned_df.where("doc_id = 4"), "sentences") == [
        ["AS-IS", "MIT-NOTICE", "MIT-GRANT"]
    ]


def test_finds_all_pattern_matches_in_unpunctuated_lines(spark):
    # The notices and copyright holders are fictional.
    copyright_header = "Copyright 2019 Example Works\nAll rights reserved\nCopyright 2020 Sample Labs\nAll rights reserved"
    cases = [
        (
            "Licensed under CC BY 4.0\nLicensed under CC BY-NC 4.0",
            ["CC-BY-4.0", "CC-BY-NC-4.0"],
            "restricted",
            False,
        ),
        (
            "Licensed under GPL v2 or later\nReleased under MIT\nLicensed under GPL v3 or later",
            ["GPL-2.0-or-later", "MIT", "GPL-3.0-or-later"],
            "copyleft",
            False,
        ),
        (f"{copyright_header}\nReleased under MIT", ["MIT"], "permissive", False),
    ]
    scanned_df = scan_licences(
        documents(spark, make_document_rows(case[0] for case in cases))
    )
    assert values(scanned_df, "licences", "category", "needs_review", by="doc_id") == [
        case[1:] for case in cases
    ]


def test_finds_no_licence_in_edge_cases_and_detects_notice_at_end_of_long_text(spark):
    rows = make_edge_case_rows() + make_document_rows(
        [f"{prose(0, 60_000)} {'-' * 200_000} Released under the MIT License."], 100
    )
    categories = values(scan_licences(documents(spark, rows)), "category", by="doc_id")
    assert categories == ["none"] * len(make_edge_case_rows()) + ["permissive"]


def test_handles_empty_input_and_uses_no_python_udfs(spark, capsys):
    assert scan_licences(documents(spark, [])).isEmpty()
    scan_licences(documents(spark, make_edge_case_rows())).explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)
