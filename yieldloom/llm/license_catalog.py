"""Catalog of known license sentences, and rules that identify a license from their order."""

import re
from typing import NamedTuple

CATEGORIES = RESTRICTED, COPYLEFT, PERMISSIVE, PUBLIC_DOMAIN = (
    "restricted",
    "copyleft",
    "permissive",
    "public_domain",
)

# Regex replacements applied in order to a lowercased sentence. They behave the same in Java and Python.
NORMALIZATION_RULES = (
    (r"licenc", "licens"),
    (r"\blicense:", " licensed under "),
    (
        r"(?:^|[,(/|])\s*(?=cc(?:0|[ -]by)(?:[ -](?:nc|nd|sa))*[\s0-9.)-]*$)",
        " licensed under ",
    ),
    (r"^(?=[^?]*\?\W*$)", "whether "),
    (r";|\bhowever\b|\band(?= (?:is|are)\b)", " but "),
    (r"n['’]t\b", " not"),
    (r"(?<=[0-9])\.0\b|(?<=gpl)v(?=[0-9])|\bv(?=[0-9])", " "),
    (r"[^a-z0-9]+", " "),
    (r"\b(?:if not|not only|not otherwise|no (?:warranty|charge|cost)) ", ""),
    (r"\b(?:the|a|an|gnu|version|v) ", ""),
    (
        r"\b(?:released|distributed|published|provided|offered|shared|available) under\b",
        "licensed under",
    ),
    (r"\b(?:licensed )?under terms (?:and conditions )?of\b", "licensed under"),
    (r"\b(?:lesser|library) (?:general public license|gpl)\b", "lgpl"),
    (r"\baffero (?:general public license|gpl)\b", "agpl"),
    (r"\bgeneral public license\b", "gpl"),
    (r" as published by free software foundation(?: but)?(?: either)?", ""),
    (r"\bcreative commons\b", "cc"),
    (r"\battribution\b", "by"),
    (r"\bnon ?commercial\b", "nc"),
    (r"\bshare ?alike\b", "sa"),
    (r"\bno ?deriv(?:s|atives|ative works)\b", "nd"),
    (r" license (?=[0-9])", " "),
)

# Every variant of a known sentence contains one of these keywords, so text without any can be skipped.
LICENSE_KEYWORDS = (
    "licen",
    "under",
    "rights",
    "permission",
    "redistribut",
    "software",
    "domain",
    "cc[ -]by",
    "cc0",
)
# These words mark the rest of a clause as negated, hypothetical or historical.
NEGATION_WORDS = "not no never neither nor none nothing cannot if whether would formerly previously".split()
CLAUSE_END = "but"

# Distinctive phrases from the standard texts and notices of common licenses, keyed by sentence ID.
STANDARD_SENTENCES = {
    "mit-grant": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy",
    ),
    "mit-notice": (
        "The above copyright notice and this permission notice shall be included",
    ),
    "boost-grant": (
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy",
    ),
    "isc-grant": (
        "distribute this software for any purpose with or without fee is hereby granted, provided that the above",
    ),
    "bsd-grant": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
    ),
    "bsd-source": (
        "Redistributions of source code must retain the above copyright notice",
    ),
    "bsd-binary": (
        "Redistributions in binary form must reproduce the above copyright notice",
    ),
    "bsd-advertising": (
        "All advertising materials mentioning features or use of this software must display",
    ),
    "bsd-endorsement": (
        "used to endorse or promote products derived from this software",
    ),
    "zlib-grant": (
        "Permission is granted to anyone to use this software for any purpose, including commercial",
    ),
    "zlib-origin": ("The origin of this software must not be misrepresented",),
    "unlicense-release": (
        "This is free and unencumbered software released into the public domain",
    ),
    "unlicense-grant": (
        "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software",
    ),
    "agpl-3-title": ("GNU Affero General Public License Version 3, 19 November 2007",),
    "gpl-2-title": ("GNU General Public License Version 2, June 1991",),
    "gpl-3-title": ("GNU General Public License Version 3, 29 June 2007",),
    "lgpl-2.1-title": ("GNU Lesser General Public License Version 2.1, February 1999",),
    "lgpl-3-title": ("GNU Lesser General Public License Version 3, 29 June 2007",),
    "verbatim-copies": (
        "Everyone is permitted to copy and distribute verbatim copies of this license document",
    ),
    "apache-title": ("Apache License Version 2.0, January 2004",),
    "mpl-notice": (
        "This Source Code Form is subject to the terms of the Mozilla Public License",
    ),
    "as-is": (
        'software is provided "as is"',
        "software is provided by the copyright holders and contributors",
    ),
    "dedication": (
        "released into the public domain",
        "dedicated to the public domain",
        "placed in the public domain",
        "this work is in the public domain",
    ),
    "reservation": ("All rights reserved",),
}


class Rule(NamedTuple):
    """Identifies ``license`` when ``sentences`` occur in order, with no other known sentence between them."""

    license: str
    category: str
    sentences: tuple[str, ...]


# Licenses that a single sentence can grant by name: base SPDX ID, category, aliases and published versions.
NAMED_LICENSES = (
    *(
        (f"CC-BY{suffix}", category, (f"CC BY{suffix}",), ("2.0", "2.5", "3.0", "4.0"))
        for category, suffixes in (
            (RESTRICTED, ("-NC-ND", "-NC-SA", "-NC", "-ND")),
            (COPYLEFT, ("-SA",)),
        )
        for suffix in suffixes
    ),
    ("AGPL", COPYLEFT, ("AGPL",), ("3.0",)),
    ("GPL", COPYLEFT, ("GPL",), ("2.0", "3.0")),
    ("LGPL", COPYLEFT, ("LGPL",), ("2.0", "2.1", "3.0")),
    (
        "GFDL",
        COPYLEFT,
        ("GFDL", "Free Documentation", "Free Documentation License"),
        ("1.2", "1.3"),
    ),
    ("MPL", COPYLEFT, ("MPL", "Mozilla Public License"), ("1.1", "2.0")),
    ("EPL", COPYLEFT, ("EPL", "Eclipse Public License"), ("1.0", "2.0")),
    ("CC-BY", PERMISSIVE, ("CC BY",), ("2.0", "2.5", "3.0", "4.0")),
    ("Apache", PERMISSIVE, ("Apache", "Apache Software License"), ("1.1", "2.0")),
    ("BSD-4-Clause", PERMISSIVE, ("BSD 4-Clause", "4-Clause BSD"), ()),
    ("BSD-3-Clause", PERMISSIVE, ("BSD 3-Clause", "3-Clause BSD", "New BSD"), ()),
    (
        "BSD-2-Clause",
        PERMISSIVE,
        ("BSD 2-Clause", "2-Clause BSD", "Simplified BSD"),
        (),
    ),
    ("BSD", PERMISSIVE, ("BSD",), ()),
    ("MIT", PERMISSIVE, ("MIT",), ()),
    ("ISC", PERMISSIVE, ("ISC",), ()),
    ("Zlib", PERMISSIVE, ("zlib",), ()),
    ("BSL-1.0", PERMISSIVE, ("Boost Software", "BSL-1.0"), ()),
    ("MIT-0", PERMISSIVE, ("MIT-0",), ()),
    ("0BSD", PERMISSIVE, ("0BSD", "Zero-Clause BSD"), ()),
    ("Unlicense", PUBLIC_DOMAIN, ("Unlicense",), ()),
    (
        "CC0-1.0",
        PUBLIC_DOMAIN,
        ("CC0", "Creative Commons Zero", "Creative Commons CC0"),
        (),
    ),
)

# License URL templates, keyed by SPDX ID prefix. Linking to one counts as granting the license by name.
LICENSE_URLS = {
    "CC-BY": "creativecommons.org/licenses/{name}/{version}",
    "CC0": "creativecommons.org/publicdomain/zero",
    "Apache": "apache.org/licenses/LICENSE-{version}",
    **dict.fromkeys(("AGPL", "GPL", "LGPL"), "gnu.org/licenses/{name}-{version}"),
    **dict.fromkeys(
        ("BSD", "EPL", "ISC", "MIT", "MPL", "Zlib"),
        "opensource.org/licenses/{name}-{version}",
    ),
}


def normalize_sentence(sentence: str) -> str:
    """Normalize a sentence for catalog lookup."""
    sentence = sentence.lower()
    for pattern, replacement in NORMALIZATION_RULES:
        sentence = re.sub(pattern, replacement, sentence)
    return sentence.strip()


class LicenseVersion(NamedTuple):
    """A specific version of a named license, or its unversioned form."""

    license: str
    category: str
    names: list[str]
    addresses: list[str]


def _build_license_version(
    base_id: str, category: str, aliases: tuple[str, ...], version: str
) -> LicenseVersion:
    templates = (
        template
        for prefix, template in LICENSE_URLS.items()
        if base_id.startswith(prefix)
    )
    urls = [
        normalize_sentence(
            template.format(name=base_id.removeprefix("CC-"), version=version)
        )
        for template in templates
    ]
    normalized_names = [
        normalize_sentence(f"under {name} {version}").removeprefix("under ")
        for name in aliases
    ]
    return LicenseVersion(
        f"{base_id}-{version}" if version else base_id, category, normalized_names, urls
    )


# Ordered from most to least restrictive. The first entry is the fallback for unlisted SPDX IDs.
LICENSE_VERSIONS = [
    LicenseVersion("unknown", RESTRICTED, [], []),
    *(
        _build_license_version(*fields, version)
        for *fields, versions in NAMED_LICENSES
        for version in (*versions, "")
    ),
]
SENTENCE_IDS = {
    normalize_sentence(phrase): name
    for name, phrases in STANDARD_SENTENCES.items()
    for phrase in phrases
} | {
    url: f"grant:{version.license}"
    for version in LICENSE_VERSIONS
    for url in version.addresses
}

_GRANTING_RULES = (
    *(
        Rule(name, category, (f"grant:{name}",))
        for name, category, *_ in LICENSE_VERSIONS
    ),
    Rule("AGPL-3.0", COPYLEFT, ("agpl-3-title", "verbatim-copies")),
    Rule("GPL-2.0", COPYLEFT, ("gpl-2-title", "verbatim-copies")),
    Rule("GPL-3.0", COPYLEFT, ("gpl-3-title", "verbatim-copies")),
    Rule("LGPL-2.1", COPYLEFT, ("lgpl-2.1-title", "verbatim-copies")),
    Rule("LGPL-3.0", COPYLEFT, ("lgpl-3-title", "verbatim-copies")),
    Rule("MPL-2.0", COPYLEFT, ("mpl-notice",)),
    Rule("Apache-2.0", PERMISSIVE, ("apache-title",)),
    Rule(
        "BSD-4-Clause",
        PERMISSIVE,
        ("bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-endorsement"),
    ),
    Rule(
        "BSD-3-Clause",
        PERMISSIVE,
        ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorsement"),
    ),
    Rule(
        "BSD-2-Clause", PERMISSIVE, ("bsd-grant", "bsd-source", "bsd-binary", "as-is")
    ),
    Rule("MIT", PERMISSIVE, ("mit-grant", "mit-notice")),
    Rule("MIT-0", PERMISSIVE, ("mit-grant", "as-is")),
    Rule("ISC", PERMISSIVE, ("isc-grant", "as-is")),
    Rule("Zlib", PERMISSIVE, ("zlib-grant", "zlib-origin")),
    Rule("BSL-1.0", PERMISSIVE, ("boost-grant", "as-is")),
    Rule("Unlicense", PUBLIC_DOMAIN, ("unlicense-release", "unlicense-grant")),
    Rule("public-domain", PUBLIC_DOMAIN, ("dedication",)),
)
# Rules in priority order: granted licenses, most restrictive first, then licenses named alongside a sentence's
# governing license. A bare "All rights reserved" comes last, since many license texts begin with it.
RULES = (
    *sorted(_GRANTING_RULES, key=lambda rule: CATEGORIES.index(rule.category)),
    *(
        Rule(name, category, (f"also:{name}",))
        for name, category, *_ in LICENSE_VERSIONS
    ),
    Rule("all-rights-reserved", RESTRICTED, ("reservation",)),
)
