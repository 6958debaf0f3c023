"""Licence detection rules: equivalent phrases, sentence patterns, and the sequences that identify each licence.

The patterns match sentences from public licence texts and their standard notices after normalisation: lowercasing,
replacing punctuation with single spaces, and applying ``EQUIVALENT_PHRASES``. Licences are named by SPDX id.
"""

from __future__ import annotations

from dataclasses import dataclass

# Ordered from least to most restrictive.
CATEGORIES = ("public-domain", "permissive", "copyleft", "restricted", "reserved")

# Prefilter: only sentences containing one of these keywords are scanned.
LEGAL_WORDS = (
    "licen",
    "copyright",
    "rights reserved",
    "permi",
    "warrant",
    "distribut",
    "software",
    "public domain",
    "creative commons",
    "endorse",
    "gpl",
    "cc by",
    "cc-by",
    "cc0",
    "released under",
)

EQUIVALENT_PHRASES = (
    (r"licenc", "licens"),
    (r"\b(?:gnu )?affero (?:general public license|gpl)", "agpl"),
    (r"\b(?:gnu )?(?:lesser|library) (?:general public license|gpl)", "lgpl"),
    (r"\b(?:gnu )?general public license", "gpl"),
    (r"\b(?:gnu )?free documentation license", "gfdl"),
    (r"\bmozilla public license", "mpl"),
    (r"\beclipse public license", "epl"),
    (r"\bcreative commons\b", "cc"),
    (r"\bcc attribution\b", "cc by"),
    (r"\bnon ?commercial\b", "nc"),
    (r"\bshare ?alike\b", "sa"),
    (r"\bno ?deriv(?:s|atives|ative works)\b", "nd"),
    (r"gplv?(?=\d)", "gpl v"),
    (r"\b(?:version|ver|v) (?=\d)", "v"),
)

_GRANT_PATTERN = (
    r"(?:\b(?<!not )(?<!never )(?<!no longer )(?:(?:licensed|released|distributed|published|provided|available|"
    r"modify it) under|(?:governed|covered) by|subject to the terms of|file (?:is|are) subject to|"
    r"spdx license identifier|modify this document under) (?:\S+ ){0,12}?|^license )"
)
_VERSION_PATTERN = r"(?: (?:(?:\S+ ){0,9}?v|license )?(\d)(?:\.(\d))?\b)?"

# (sentence identifier, regex) pairs. $1, $2 and $3 in an identifier are replaced with the capture groups.
SENTENCE_PATTERNS = (
    ("COPYRIGHT", r"\bcopyright (?:c )?\d{4}"),
    ("RIGHTS_RESERVED", r"\ball rights reserved"),
    ("MIT_NOTICE", _GRANT_PATTERN + r"(?:mit|expat)\b"),
    (
        "MIT_PERMISSION",
        r"permission is hereby granted free of charge to any person obtaining a copy",
    ),
    (
        "MIT_KEEP_NOTICE",
        r"copyright notice and this permission notice (?:\S+ ){0,5}shall be included in all copies",
    ),
    ("NO_WARRANTY", r"software is provided as is without warranty of any kind"),
    (
        "BSD_NOTICE:$1$2",
        _GRANT_PATTERN + r"(?:([234]) clause bsd|bsd(?: ([234]) clause)?)\b",
    ),
    (
        "BSD_PERMISSION",
        r"redistribution and use in source and binary forms with or without modification are permitted",
    ),
    (
        "BSD_SOURCE",
        r"redistributions of source code must retain the (?:above )?copyright notice",
    ),
    (
        "BSD_BINARY",
        r"redistributions in binary form must reproduce the (?:above )?copyright notice",
    ),
    (
        "BSD_ADVERTISING",
        r"all advertising materials mentioning features or use of this software must display",
    ),
    (
        "BSD_NO_ENDORSEMENT",
        r"be used to endorse or promote products derived from this software",
    ),
    (
        "BSD_NO_WARRANTY",
        r"this software is provided by (?:\S+ ){1,12}as is and any express(?:ed)? or implied",
    ),
    ("ISC_NOTICE", _GRANT_PATTERN + r"isc\b"),
    (
        "ISC_PERMISSION",
        r"permission to use copy modify and (?:or )?distribute this software for any purpose with or",
    ),
    (
        "ISC_KEEP_NOTICE",
        r"provided that the above copyright notice and this permission notice appear in all copies",
    ),
    (
        "ISC_NO_WARRANTY",
        r"software is provided as is and (?:\S+ ){1,6}disclaims? all warranties",
    ),
    (
        "HPND_PERMISSION",
        r"and distribute this software and its documentation for any purpose and without fee",
    ),
    (
        "PYTHON_GRANT",
        r"grants licensee a non ?exclusive royalty free world wide license to reproduce analyze test",
    ),
    (
        "ARTISTIC_PREAMBLE",
        r"copyright holder maintains some (?:semblance of )?artistic control",
    ),
    (
        "ZLIB_PERMISSION",
        r"permission is granted to anyone to use this software for any purpose including commercial",
    ),
    ("ZLIB_ORIGIN", r"the origin of this software must not be misrepresented"),
    ("APACHE_NOTICE:$1.$2", _GRANT_PATTERN + r"apache\b" + _VERSION_PATTERN),
    ("APACHE_TITLE", r"\bapache license v2\.0 january 2004"),
    ("APACHE_TERMS", r"terms and conditions for use reproduction and distribution"),
    ("APACHE_OBTAIN", r"you may obtain a copy of the license at"),
    (
        "APACHE_NO_WARRANTY",
        r"distributed on an as is basis without warranties or conditions of any kind",
    ),
    (
        "APACHE_SEE_LICENSE",
        r"see the license for the specific language governing permissions",
    ),
    ("GNU_NOTICE:$1:$2.$3", _GRANT_PATTERN + r"([al]?gpl|gfdl)\b" + _VERSION_PATTERN),
    (
        "GNU_TITLE:$1:$2.$3",
        r"\b([al]?gpl|gfdl) v(\d)(?:\.(\d))? (?:\d+ )?(?:february|june|november) \d{4}",
    ),
    ("LATER_VERSION", r"\bany later version|(?<=\d )or (?:later|newer)\b"),
    (
        "GNU_VERBATIM",
        r"everyone is permitted to copy and distribute verbatim copies of this license document",
    ),
    ("GNU_HOW_TO_APPLY", r"safest to attach them to the start of each source file"),
    (
        "GNU_NO_WARRANTY",
        r"distributed in the hope that it will be useful but without any warranty",
    ),
    ("GNU_SEE_LICENSE", r"see the [al]?gpl for more details"),
    ("GNU_COPY_RECEIVED", r"you should have received a copy of the [al]?gpl"),
    (
        "PUBLIC_LICENSE_NOTICE:$1:$2.$3",
        _GRANT_PATTERN + r"([me]pl)\b" + _VERSION_PATTERN,
    ),
    (
        "CC_NOTICE:BY$1:$2.$3",
        _GRANT_PATTERN + r"cc by((?: nc)?(?: sa| nd)?)\b" + _VERSION_PATTERN,
    ),
    ("CC0_NOTICE", _GRANT_PATTERN + r"cc(?:0| zero)\b"),
    (
        "UNLICENSE",
        r"free and unencumbered software released into|"
        + _GRANT_PATTERN
        + r"unlicense\b",
    ),
    (
        "PUBLIC_DOMAIN",
        r"\b(?<!not )(?:is in|released into|placed in|dedicated to) the public domain",
    ),
)


@dataclass(frozen=True)
class LicenseRule:
    """A licence and the regex that detects it in a space-separated sequence of sentence identifiers."""

    license: str
    category: str
    sequence: str


_BSD = "BSD_PERMISSION BSD_SOURCE BSD_BINARY"
_GNU_TAIL = "(?: GNU_NO_WARRANTY)?(?: GNU_SEE_LICENSE)?(?: GNU_COPY_RECEIVED)?"
_GNU_HEAD = r"GNU_TITLE:(\w+):(\d\.\d)(?: COPYRIGHT)?(?: TEXT)? GNU_VERBATIM"
# A full GNU licence text mentions related licences and ends with a sample notice; neither counts as a grant.
_GNU_TERMS = r"(?: UNKNOWN| TEXT| COPYRIGHT| LATER_VERSION| GNU_NOTICE:\S+)*+"
_GNU_BODY = f"{_GNU_TERMS} GNU_HOW_TO_APPLY{_GNU_TERMS} GNU_NO_WARRANTY{_GNU_TAIL}"
_MOZILLA_TAIL = "(?: APACHE_OBTAIN(?: UNKNOWN| TEXT| COPYRIGHT){0,8} RIGHTS_RESERVED)?"
_APACHE_TAIL = (
    "(?: APACHE_OBTAIN(?: UNKNOWN)?)?(?: APACHE_NO_WARRANTY)?(?: APACHE_SEE_LICENSE)?"
)

# Each rule consumes the sentences it matches, so more specific rules must come first.
RULES = (
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        f"{_BSD} BSD_ADVERTISING(?: UNKNOWN)? BSD_NO_ENDORSEMENT BSD_NO_WARRANTY",
    ),
    LicenseRule(
        "BSD-3-Clause", "permissive", f"{_BSD} BSD_NO_ENDORSEMENT BSD_NO_WARRANTY"
    ),
    LicenseRule("BSD-2-Clause", "permissive", f"{_BSD} BSD_NO_WARRANTY"),
    LicenseRule("BSD-$1-Clause", "permissive", r"BSD_NOTICE:(\d)"),
    LicenseRule("LicenseRef-BSD", "permissive", "BSD_NOTICE:"),
    LicenseRule(
        "MIT", "permissive", "MIT_PERMISSION MIT_KEEP_NOTICE NO_WARRANTY|MIT_NOTICE"
    ),
    LicenseRule("MIT-0", "permissive", "MIT_PERMISSION NO_WARRANTY"),
    LicenseRule(
        "ISC", "permissive", "ISC_PERMISSION ISC_KEEP_NOTICE ISC_NO_WARRANTY|ISC_NOTICE"
    ),
    LicenseRule("0BSD", "permissive", "ISC_PERMISSION ISC_NO_WARRANTY"),
    LicenseRule("HPND", "permissive", "HPND_PERMISSION"),
    LicenseRule(
        "Python-2.0", "permissive", "PYTHON_GRANT(?: COPYRIGHT)?(?: RIGHTS_RESERVED)?"
    ),
    LicenseRule("LicenseRef-Artistic", "copyleft", "ARTISTIC_PREAMBLE"),
    LicenseRule("Zlib", "permissive", "ZLIB_PERMISSION ZLIB_ORIGIN"),
    LicenseRule("Apache-2.0", "permissive", "APACHE_TITLE APACHE_TERMS"),
    LicenseRule("Apache-$1", "permissive", rf"APACHE_NOTICE:(\d\.\d){_APACHE_TAIL}"),
    LicenseRule("LicenseRef-Apache", "permissive", f"APACHE_NOTICE:{_APACHE_TAIL}"),
    LicenseRule("$1-$2-only", "copyleft", f"{_GNU_HEAD}(?:{_GNU_BODY})?"),
    LicenseRule(
        "$1-$2-or-later",
        "copyleft",
        rf"GNU_NOTICE:(\w+):(\d\.\d) LATER_VERSION{_GNU_TAIL}",
    ),
    LicenseRule("$1-$2-only", "copyleft", rf"GNU_NOTICE:(\w+):(\d\.\d){_GNU_TAIL}"),
    LicenseRule("LicenseRef-$1", "copyleft", rf"GNU_NOTICE:(\w+):{_GNU_TAIL}"),
    LicenseRule(
        "$1-$2", "copyleft", rf"PUBLIC_LICENSE_NOTICE:(\w+):(\d\.\d){_MOZILLA_TAIL}"
    ),
    LicenseRule("LicenseRef-$1", "copyleft", r"PUBLIC_LICENSE_NOTICE:(\w+):"),
    *(
        LicenseRule(name, category, rf"CC_NOTICE:({terms}):{version}")
        for terms, category in (
            ("BY-N[A-Z-]+", "restricted"),
            ("BY-SA", "copyleft"),
            ("BY", "permissive"),
        )
        for name, version in (("CC-$1-$2", r"(\d\.\d)"), ("LicenseRef-CC-$1", ""))
    ),
    LicenseRule("CC0-1.0", "public-domain", "CC0_NOTICE"),
    LicenseRule("Unlicense", "public-domain", "UNLICENSE(?: PUBLIC_DOMAIN)?"),
    LicenseRule("LicenseRef-Public-Domain", "public-domain", "PUBLIC_DOMAIN"),
    # Ignore "all rights reserved" directly before a licence, which earlier rules have replaced with a <...> marker.
    LicenseRule("LicenseRef-All-Rights-Reserved", "reserved", "RIGHTS_RESERVED(?! <)"),
)
