"""Sentence patterns for licence notices, and rules that map sentence sequences to licences."""

from typing import NamedTuple

# A sentence is treated as legal text only if it matches one of these keywords.
KEYWORD_PATTERNS = (
    "licen[cs]",
    "copyright",
    "rights",
    "permission",
    "warrant",
    "redistribut",
    r"public\W+domain",
    r"creative\W+commons",
    r"advertising\W+materials",
    r"software\W+(?:shall|may|must)",
    r"under\W+(?:the\W+terms\W+of\W+)?(?:(?:the|an?)\W+)?(?:[al]?gpl|(?:cc0?|gnu|mit|mpl|apache|bsd|[234]\W+clause)\b)",
)

_GRANT = (
    "(?:(?:licensed|released|distributed|available|published|provided) (?:to you )?"
    "under (?:the terms of )?(?:the |an? )?|spdx license identifier )"
)
_GNU = "(?:gnu )?(?:(a)ffero |(l)esser |(l)ibrary )?general public license"
_GNU_VERSION = "(?:as published by the free software foundation )?(?:either )?(?:version |v ?)(2.1|[123])(?:.0)?"
_CC_VERSION = "(?:license )?([1-4].[05])"

# (sentence id, regex) pairs, matched against normalised sentences: lowercased, "licence" spelled "license",
# and punctuation other than decimal points replaced with spaces. $1 refers to the first capture group.
SENTENCE_PATTERNS = (
    ("COPYRIGHT", "copyright (?:c )?[0-9]{4}"),
    ("ADDRESS", "^https?"),
    ("ALL-RIGHTS", "all rights reserved"),
    (
        "PUBLIC-DOMAIN",
        "(?:is|are|released|placed|dedicated) (?:in|into|to) the public domain",
    ),
    (
        "UNLICENSE",
        "this is free and unencumbered software released into the public domain",
    ),
    ("SHORT-MIT", f"{_GRANT}mit(?: license)?"),
    ("SHORT-ISC", f"{_GRANT}isc license"),
    ("SHORT-BSD-$1$2", f"{_GRANT}(?:bsd ([234]) clause|([234]) clause bsd)"),
    ("APACHE", f"{_GRANT}apache (?:license )?(?:version |v ?)?2(?:.0)?"),
    (
        "APACHE-COMPLY",
        "you may not use this file except in compliance with the license",
    ),
    ("APACHE-COPY", "you may obtain a copy of the license at"),
    (
        "APACHE-AS-IS",
        "software distributed under the license is distributed on an as is basis",
    ),
    ("APACHE-SEE", "see the license for the specific language governing permissions"),
    (
        "MPL",
        f"(?:subject to the terms of the |{_GRANT})(?:mozilla public license|mpl) (?:version |v ?)?2.0",
    ),
    (
        "$1$2$3GPL-$4",
        f"(?:{_GRANT}|modify it under the terms of the ){_GNU} {_GNU_VERSION}",
    ),
    ("$1GPL-$2", f"{_GRANT}(?:gnu )?([al]?)gpl ?(?:version |v ?)?(2.1|[123])(?:.0)?"),
    ("OR-LATER", "or (?:at your option )?(?:any )?later"),
    (
        "GNU-USEFUL",
        "is distributed in the hope that it will be useful but without any warranty",
    ),
    ("GNU-SEE", f"see the {_GNU} for more details"),
    ("GNU-COPY", f"you should have received a copy of the {_GNU}"),
    (
        "MIT-GRANT",
        "permission is hereby granted free of charge to any person obtaining a copy of this software",
    ),
    (
        "MIT-NOTICE",
        "the above copyright notice and this permission notice shall be included in all copies",
    ),
    (
        "ISC-GRANT",
        "permission to use copy modify and (?:or )?distribute this software for any purpose",
    ),
    ("AS-IS", "the software is provided as is"),
    ("NO-LIABILITY", "in no event shall the"),
    (
        "BSD-GRANT",
        "redistribution and use in source and binary forms with or without modification are permitted",
    ),
    (
        "BSD-SOURCE",
        "redistributions of source code must retain the above copyright notice",
    ),
    (
        "BSD-BINARY",
        "redistributions in binary form must reproduce the above copyright notice",
    ),
    (
        "BSD-ADVERTISE",
        "all advertising materials mentioning features or use of this software",
    ),
    (
        "BSD-ENDORSE",
        "be used to endorse or promote products derived from this software",
    ),
    ("BSD-AS-IS", "this software is provided by .{1,200}? as is"),
    ("CC0", f"{_GRANT}(?:cc0|creative commons (?:zero|cc0))"),
    (
        "CC-BY$1$2-$3",
        f"{_GRANT}(?:cc|creative commons) by( nc)?( sa| nd)? {_CC_VERSION}",
    ),
    (
        "CC-BY$1$2$3$4$5$6-$7",
        f"{_GRANT}creative commons attribution(?:( n)on ?(c)ommercial)?"
        f"(?:( s)hare ?(a)like|( n)o ?(d)eriv(?:ative)?s)? {_CC_VERSION}",
    ),
)

# Ordered from least to most restrictive. A document gets the most restrictive category among its licences.
CATEGORIES = ("public_domain", "permissive", "copyleft", "restricted", "proprietary")


class LicenceRule(NamedTuple):
    """Maps a regex over sentence ids, each followed by a space, to a licence."""

    licence: str
    category: str
    sequence: str


# "All rights reserved" directly before a grant is boilerplate in that notice and may repeat for each copyright holder.
_HEAD = "(?:ALL-RIGHTS (?:COPYRIGHT (?:ALL-RIGHTS )?+)*+)?"
_GNU_TAIL = "(?:GNU-USEFUL )?(?:GNU-SEE )?(?:GNU-COPY )?"
_BSD = "BSD-GRANT BSD-SOURCE BSD-BINARY "

# In order of precedence: each rule consumes the sentences it matches, so later rules skip them. Names follow SPDX.
RULES = (
    LicenceRule(
        "BSD-4-Clause",
        "permissive",
        f"{_HEAD}{_BSD}BSD-ADVERTISE BSD-ENDORSE BSD-AS-IS ",
    ),
    LicenceRule("BSD-3-Clause", "permissive", f"{_HEAD}{_BSD}BSD-ENDORSE BSD-AS-IS "),
    LicenceRule("BSD-2-Clause", "permissive", f"{_HEAD}{_BSD}BSD-AS-IS "),
    LicenceRule("BSD-$1-Clause", "permissive", f"{_HEAD}SHORT-BSD-([234]) "),
    LicenceRule(
        "MIT", "permissive", f"{_HEAD}(?:MIT-GRANT MIT-NOTICE AS-IS |SHORT-MIT )"
    ),
    LicenceRule("ISC", "permissive", f"{_HEAD}(?:ISC-GRANT AS-IS |SHORT-ISC )"),
    LicenceRule(
        "Apache-2.0",
        "permissive",
        f"{_HEAD}APACHE (?:APACHE-COMPLY )?(?:APACHE-COPY )?(?:ADDRESS )?(?:APACHE-AS-IS )?(?:APACHE-SEE )?",
    ),
    LicenceRule("MPL-2.0", "copyleft", f"{_HEAD}MPL "),
    LicenceRule(
        "LGPL-2.1-or-later", "copyleft", f"{_HEAD}LGPL-2.1 OR-LATER {_GNU_TAIL}"
    ),
    LicenceRule("LGPL-2.1-only", "copyleft", f"{_HEAD}LGPL-2.1 {_GNU_TAIL}"),
    LicenceRule(
        "$1.0-or-later", "copyleft", f"{_HEAD}([AL]?GPL-[123]) OR-LATER {_GNU_TAIL}"
    ),
    LicenceRule("$1.0-only", "copyleft", f"{_HEAD}([AL]?GPL-[123]) {_GNU_TAIL}"),
    LicenceRule("$1", "restricted", f"{_HEAD}(CC-BY-N[CD]\\S+) "),
    LicenceRule("$1", "copyleft", f"{_HEAD}(CC-BY-SA\\S+) "),
    LicenceRule("$1", "permissive", f"{_HEAD}(CC-BY\\S+) "),
    LicenceRule("CC0-1.0", "public_domain", "CC0 "),
    LicenceRule("Unlicense", "public_domain", "UNLICENSE PUBLIC-DOMAIN "),
    LicenceRule("LicenseRef-Public-Domain", "public_domain", "PUBLIC-DOMAIN "),
    LicenceRule("LicenseRef-All-Rights-Reserved", "proprietary", "ALL-RIGHTS "),
)

# Sentences that neither grant nor restrict anything, so they do not need to match a rule.
NEUTRAL_SENTENCE_IDS = ("COPYRIGHT", "ADDRESS", "NO-LIABILITY")
