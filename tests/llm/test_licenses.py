"""Tests for license detection. The notices are synthetic, based on the wording of public licenses."""

import random
import re

import pytest

from tests.helpers import to_records, values
from tests.llm.corpus import make_conflicting_columns, documents, generate_prose, stored
from yieldloom.llm.license_catalog import (
    LICENSE_KEYWORDS,
    NAMED_LICENSES,
    RULES,
    STANDARD_SENTENCES,
)
from yieldloom.llm.licenses import scan_licenses
from yieldloom.llm.queries import license_scan


def make_license_notice(*sentence_ids):
    return " ".join(
        f"{STANDARD_SENTENCES.get(sentence_id, ['Something else'])[0]} and so on."
        for sentence_id in sentence_ids
    )


BSD = ("bsd-grant", "?", "bsd-source", "?", "bsd-binary")
GNU_HEADER = """/* Copyright (C) 2020 A. Person
 * You can redistribute it under the terms of the GNU Lesser General
 * Public License as published by the Free Software Foundation; either
 * version 2.1 of the License, or any later version. */"""
FULL_TEXT_OPENING = """      GNU LESSER GENERAL PUBLIC LICENSE
          Version 3, 29 June 2007

 Copyright (C) 2007 A Foundation, Inc. <https://foundation.example/>
 Everyone is permitted to copy and distribute verbatim copies
 of this license document, but changing it is not allowed."""
CASES = [
    (None, []),
    ("", []),
    ("She studied at MIT and has a driving licence.", []),
    ("This isn't released under the MIT License.", []),
    (
        "The files have not been placed in the public domain. All rights reserved.",
        ["all-rights-reserved"],
    ),
    ("This code may not be distributed under the MIT License.", []),
    (
        "No part of it may be copied, changed, or\nreleased under the terms of the GPL.",
        [],
    ),
    (
        "Is this licensed under MIT? Use under the terms of the MIT License is not allowed.",
        [],
    ),
    ("It is not released under the GPL, but licensed under MIT, not BSD.", ["MIT"]),
    (
        "# Do not edit this file\n# Licensed under the Apache License, Version 2.0; you may not use",
        ["Apache-2.0"],
    ),
    ("Unless otherwise noted, text is available under CC BY-SA 4.0.", ["CC-BY-SA-4.0"]),
    ("Photo: A. Person, CC BY-NC 4.0", ["CC-BY-NC-4.0"]),
    ("This project is MIT licensed.", ["MIT"]),
    ("MIT licensed the patent to a firm. They compared CC BY 4.0 with others.", []),
    ("SPDX-License-Identifier: MIT AND GPL-2.0-only", ["GPL-2.0", "MIT"]),
    ("<!-- SPDX-License-Identifier: MIT-0-->", ["MIT-0"]),
    (
        "/* SPDX-License-Identifier: (GPL-2.0+ WITH Linux-syscall-note) OR MIT */",
        ["MIT", "GPL-2.0"],
    ),
    ("SPDX-License-Identifier: MIT-Modern-Variant", ["unknown"]),
    (
        "Dual licensed under the GPL version 2 or later, or the MIT license.",
        ["MIT", "GPL-2.0"],
    ),
    ("Licensed under mitigating circumstances.", []),
    ("junk%%%\nRELEASED   UNDER THE MIT LICENCE", ["MIT"]),
    ("# SPDX-License-Identifier: Apache-2.0", ["Apache-2.0"]),
    ("License: GPLv3", ["GPL-3.0"]),
    ("Available under the Mozilla Public License, v. 2.0.", ["MPL-2.0"]),
    (
        "Shared under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 License.",
        ["CC-BY-NC-SA-4.0"],
    ),
    (GNU_HEADER, ["LGPL-2.1"]),
    (FULL_TEXT_OPENING, ["LGPL-3.0"]),
    ("They wrote about the GNU General Public License Version 3, 29 June 2007.", []),
    (
        "Photo by A. Person (https://creativecommons.org/licenses/by-nc-sa/2.5/deed.en)",
        ["CC-BY-NC-SA-2.5"],
    ),
    ("See http://creativecommons.org/licenses/by/4.0/", ["CC-BY-4.0"]),
    (
        "https://creativecommons.org/publicdomain/zero/1.0/ https://opensource.org/licenses/MIT",
        ["MIT", "CC0-1.0"],
    ),
    (
        "Terms: www.apache.org/licenses/LICENSE-2.0, www.gnu.org/licenses/agpl-3.0.html",
        ["AGPL-3.0", "Apache-2.0"],
    ),
    (
        "A list is at https://creativecommons.org/licenses/ and https://www.gnu.org/licenses/.",
        [],
    ),
    (
        "Licensed under MIT. Licensed under MIT. Images are licensed under CC BY-NC 4.0.",
        ["CC-BY-NC-4.0", "MIT"],
    ),
    (
        make_license_notice("reservation", *BSD, "bsd-endorsement", "as-is"),
        ["BSD-3-Clause", "all-rights-reserved"],
    ),
    (make_license_notice(*BSD, "as-is"), ["BSD-2-Clause"]),
    (make_license_notice("mit-grant", "?", "?", "?", "mit-notice", "as-is"), ["MIT"]),
    (make_license_notice("mit-grant", "?", "?", "?", "?", "mit-notice"), []),
    (make_license_notice("mit-notice", "mit-grant"), []),
    (generate_prose(1, 200_000) + "\nAll rights reserved.", ["all-rights-reserved"]),
]


@pytest.fixture(scope="module")
def scanned(spark):
    texts = [text for text, _ in CASES]
    extra_columns = make_conflicting_columns(
        len(texts), "license", "licenses", "license_sentences", "place"
    )
    return to_records(
        scan_licenses(documents(spark, texts, [None] * len(texts), **extra_columns))
    )


@pytest.mark.parametrize("number", range(len(CASES)))
def test_detects_expected_licenses(scanned, number):
    row, expected = scanned[number], CASES[number][1]
    assert (row["licenses"], row["license"], row["place"]) == (
        expected,
        next(iter(expected), None),
        "mine",
    )


def test_every_rule_and_license_name_can_be_matched(spark):
    cases = [
        (make_license_notice(*rule.sentences), *rule[:2])
        for rule in RULES
        if rule.sentences[0] in STANDARD_SENTENCES
    ]
    for base_id, category, names, versions in NAMED_LICENSES:
        variants = [(version, f"{base_id}-{version}") for version in versions] + [
            ("", base_id)
        ]
        cases += [
            (f"Licensed under {name} {version}.", license_id, category)
            for name in names
            for version, license_id in variants
        ]
    result_df = scan_licenses(documents(spark, [text for text, *_ in cases] * 2))
    assert values(result_df, "text", "license", "license_category") == sorted(cases * 2)
    assert all(
        re.search("|".join(LICENSE_KEYWORDS), sentence.lower())
        for sentences in STANDARD_SENTENCES.values()
        for sentence in sentences
    )


def test_random_notices_match_reference(spark):
    rng = random.Random(1)
    # Ordered from most to least restrictive.
    license_names = {
        "CC-BY-NC-4.0": "a Creative Commons Attribution-NonCommercial 4.0 International License",
        "GPL-3.0": "the GNU GPL v3",
        "MPL-2.0": "the Mozilla Public Licence 2.0",
        "Apache-2.0": "the Apache License, Version 2.0",
        "MIT": "the MIT licence",
    }
    is_grant_by_verb = {
        "is": True,
        "is hereby": True,
        "has always been": True,
        "isn't": False,
        "was never": False,
    }
    is_grant_by_verb |= {
        "must not, in any form, be": False,
        "can no longer be": False,
        "would be": False,
    }

    def generate_spdx_expression(depth):
        """Return a random SPDX expression, its effective license and all licenses it references."""
        if not depth or rng.random() < 0.3:
            license_id = rng.choice(list(license_names))
            return (
                license_id + rng.choice(["", "+", " WITH Some-exception-1.0"]),
                license_id,
                {license_id},
            )
        options = [
            [generate_spdx_expression(depth - 1) for _ in range(rng.randint(1, 2))]
            for _ in range(rng.randint(1, 2))
        ]
        strictest = (
            min((term[1] for term in option), key=list(license_names).index)
            for option in options
        )
        text = " OR ".join(
            " AND ".join(term[0] for term in option) for option in options
        )
        license_ids = {
            license_id
            for option in options
            for term in option
            for license_id in term[2]
        }
        return f"({text})", max(strictest, key=list(license_names).index), license_ids

    def generate_sentence():
        if rng.random() < 0.3:
            text, *license_info = generate_spdx_expression(3)
            return f"\n// SPDX-License-Identifier: {text}\n\n", *license_info
        license_id = rng.choice(list(license_names))
        verb = rng.choice(list(is_grant_by_verb))
        grant_phrase = rng.choice(
            ["published under", "made available under", "offered\nunder the terms of"]
        )
        return (
            f"Our {generate_prose(rng.random(), 1)[:-1]} {verb} {grant_phrase} {license_names[license_id]}.",
            *((license_id, {license_id}) * is_grant_by_verb[verb]),
        )

    expected = []
    for sentences in (
        [generate_sentence() for _ in range(rng.randint(1, 3))] for _ in range(400)
    ):
        grants = [sentence for sentence in sentences if len(sentence) > 1]
        effective_license = min(
            (grant[1] for grant in grants), key=list(license_names).index, default=None
        )
        expected.append(
            (
                " ".join(sentence[0] for sentence in sentences),
                effective_license,
                {license_id for grant in grants for license_id in grant[2]},
            )
        )
    rows = to_records(scan_licenses(documents(spark, [text for text, *_ in expected])))
    assert [
        (row["text"], row["license"], set(row["licenses"])) for row in rows
    ] == expected


def test_empty_input_returns_no_rows(spark):
    assert to_records(scan_licenses(documents(spark, []))) == []


def test_sample_scan_runs_in_jvm_without_shuffle(spark, sample_dir, capsys):
    license_by_marker = {
        "GNU General Public License, version 3": "GPL-3.0",
        "MIT License": "MIT",
        "CC BY-NC 4.0": "CC-BY-NC-4.0",
        "Apache License, Version 2.0": "Apache-2.0",
        "All rights reserved": "all-rights-reserved",
    }
    result_df = license_scan(spark, sample_dir)
    expected = {
        row["doc_id"]: {
            license_by_marker[m] for m in license_by_marker if m in row["text"]
        }
        for row in stored(sample_dir, "documents")
    }
    assert {
        row["doc_id"]: set(row["licenses"]) for row in to_records(result_df)
    } == expected
    result_df.explain()
    assert not re.search("Python|Arrow|Pandas|Exchange", capsys.readouterr().out)
