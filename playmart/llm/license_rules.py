"""Regex rules for detecting licenses and rights statements.

Patterns are Java regular expressions matched case-insensitively against normalized text: words
joined by single spaces, with ASCII punctuation removed. For example, "Apache-2.0" is matched by
`apache 2 0`. Patterns match whole words only.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple


class Rule(NamedTuple):
    """A license detection rule.

    The space-separated `keywords` act as a prefilter: `pattern` only runs on texts containing one
    of them, so every match must include a keyword. `priority` is the match confidence (1 to 100).
    """

    label: str
    keywords: str
    pattern: str
    priority: int


_LICENSE = "licen[sc]e"
_LICENSED = "(?:licen[sc]ed|released|distributed|published|available|provided)"
_UNDER = f"{_LICENSED} under (?:the terms of )?(?:the |an? )?"
_OR_LATER = (
    "(?: of the license)? or (?:at your option )?(?:any )?(?:later|newer)(?: version)?"
)


def _gap_pattern(max_words: int) -> str:
    """Build a pattern for up to `max_words` arbitrary words, such as a copyright holder's name."""
    return f"(?:[^ ]+ ){{0,{max_words}}}?"


def _version_pattern(version: str) -> str:
    """Build a pattern for a version: "2.0" matches "v2" and "version 2.0", but not "2.1"."""
    major, _, minor = version.partition(".")
    minor_pattern = f" {minor}" if minor.strip("0") else "(?: 0|(?! [1-9](?: |$)))"
    return f"(?: version | ver | v | v| |v){major}{minor_pattern}"


# Excerpts from license texts and standard notices: (label, keywords, pattern).
_LICENSE_TEXTS = (
    (
        "mit",
        "hereby",
        "permission is hereby granted free of charge to any person obtaining a copy",
    ),
    (
        "mit",
        "substantial",
        "shall be included in all copies or substantial portions of the software",
    ),
    (
        "x11",
        "consortium",
        "the name of the x consortium shall not be used in advertising",
    ),
    (
        "isc",
        "hereby",
        "for any purpose with or without fee is hereby granted provided that the above",
    ),
    (
        "0bsd",
        "hereby",
        "for any purpose with or without fee is hereby granted the software is provided",
    ),
    (
        "hpnd",
        "hereby",
        "its documentation for any purpose and without fee is hereby granted",
    ),
    (
        "bsd",
        "redistribution",
        "redistribution and use in source and binary forms with or without modification",
    ),
    (
        "bsd-3-clause",
        "endorse",
        f"neither the names? of {_gap_pattern(12)}may be used to endorse or promote",
    ),
    (
        "bsd-4-clause",
        "advertising",
        "all advertising materials mentioning features or use of this software",
    ),
    (
        "bsd-3-clause-clear",
        "patent",
        "no express or implied licenses to any party s patent rights are granted",
    ),
    ("apache-2", "apache", f"{_UNDER}apache {_LICENSE}{_version_pattern('2')}"),
    (
        "apache-2",
        "asf",
        "licensed to the apache software foundation asf under one or more contributor",
    ),
    (
        "apache-1.1",
        "apache",
        "products derived from this software may not be called apache",
    ),
    (
        "gpl",
        "copyleft",
        "the gnu general public license is a free copyleft license for software",
    ),
    ("gpl", "gnu", "you should have received a copy of the gnu general public license"),
    (
        "lgpl",
        "gnu",
        "you should have received a copy of the gnu (?:lesser|library) general public license",
    ),
    (
        "agpl",
        "affero",
        "you should have received a copy of the gnu affero general public license",
    ),
    ("gfdl", "invariant", "with no invariant sections (?:with )?no front cover texts"),
    ("mpl-2", "mpl", "if a copy of the mpl was not distributed with this file"),
    (
        "mpl-2",
        "incompatible",
        "this source code form is incompatible with secondary licenses",
    ),
    (
        "epl",
        "eclipse",
        "the accompanying program is provided under the terms of this eclipse public license",
    ),
    (
        "cddl",
        "cddl",
        "when distributing covered code include this cddl header in each file",
    ),
    (
        "eupl",
        "eupl",
        "approved by the european commission subsequent versions of the eupl",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    ("zlib", "plainly", "altered source versions must be plainly marked as such"),
    (
        "bsl-1",
        "hereby",
        "permission is hereby granted free of charge to any person or organization obtaining",
    ),
    (
        "unlicense",
        "unencumbered",
        "this is free and unencumbered software released into the public domain",
    ),
    ("cc0", "waived", "waived all copyright and related or neighbou?ring rights"),
    (
        "cc0",
        "dedicated",
        "dedicated all copyright and related and neighbou?ring rights",
    ),
    ("ofl", "font", "neither the font software nor any of its individual components"),
    ("artistic", "perl", "under the same terms as perl itself"),
    ("ruby", "ruby", "under the same terms as ruby(?: itself)?"),
    (
        "openssl",
        "openssl",
        "this product includes software developed by the openssl project",
    ),
    ("php", "php", "this product includes php software freely available from"),
    (
        "psf",
        "python",
        "this license agreement is between the python software foundation",
    ),
    (
        "postgresql",
        "hereby",
        "without fee and without a written agreement is hereby granted",
    ),
    ("ncsa", "restriction", "to deal with the software without restriction"),
    ("json", "evil", "the software shall be used for good not evil"),
    ("beerware", "beer", "you can buy me a beer in return"),
    ("sqlite-blessing", "blessing", "in place of a legal notice here is a blessing"),
    (
        "fsfap",
        "royalty",
        "are permitted in any medium without royalty provided the copyright notice",
    ),
    ("fsful", "unlimited", "gives unlimited permission to copy (?:and or )?distribute"),
    ("ms-pl", "governs", "this license governs use of the accompanying software"),
    ("lppl", "lppl", "this work has the lppl maintenance status"),
    ("ijg", "jpeg", "based in part on the work of the independent jpeg group"),
    ("unicode", "unicode", "obtaining a copy of the unicode data files"),
    ("commons-clause", "sell", "does not grant to you the right to sell the software"),
    (
        "elastic-2",
        "hosted",
        "you may not provide the software to third parties as a hosted or managed service",
    ),
    (
        "ogl-uk",
        "sector",
        f"contains public sector information licensed under the open government {_LICENSE}",
    ),
    (
        "apache-2",
        "notice",
        "see the notice file distributed with this work for additional information",
    ),
    ("apache-2", "appendix", "appendix how to apply the apache license to your work"),
    (
        "gpl-2",
        "freedom",
        "the licenses for most software are designed to take away your freedom",
    ),
    (
        "gpl-3",
        "freedom",
        "most software and other practical works are designed to take away your freedom",
    ),
    (
        "lgpl-3",
        "incorporates",
        "incorporates the terms and conditions of version 3 of the gnu general public",
    ),
    (
        "agpl-3",
        "cooperation",
        "ensure cooperation with the community in the case of network server software",
    ),
    (
        "gfdl",
        "textbook",
        "the purpose of this license is to make a manual textbook or other",
    ),
    ("mpl-1.1", "developer", "the initial developer of the original code is"),
    (
        "epl-2",
        "secondary",
        "may also be made available under the following secondary licenses",
    ),
    (
        "artistic-1",
        "semblance",
        "maintains some semblance of artistic control over the development",
    ),
    (
        "artistic-2",
        "artistic",
        "maintains some artistic control over the development of that package",
    ),
    (
        "bsd-2-clause-views",
        "conclusions",
        "the views and conclusions contained in the software and documentation are those",
    ),
    (
        "bsd-4-clause",
        "berkeley",
        "includes software developed by the university of california berkeley",
    ),
    (
        "cecill",
        "cecill",
        "this software is governed by the cecill (?:b |c )?license under french law",
    ),
    (
        "mulan-psl-2",
        "mulan",
        "according to the terms and conditions of the mulan psl v2",
    ),
    ("libpng", "png", "the png reference library is supplied as is"),
    (
        "openssl",
        "cryptographic",
        "this product includes cryptographic software written by",
    ),
    (
        "tcl",
        "license",
        "no written agreement license or royalty fee is required for any of the authorized uses",
    ),
    ("vim", "charityware", "vim is charityware"),
    ("ofl", "font", "with reserved font names?"),
    (
        "bitstream-vera",
        "fonts",
        "obtaining a copy of the fonts accompanying this license",
    ),
    (
        "fair",
        "instrument",
        "usage of the works is permitted provided that this instrument is retained",
    ),
    (
        "blue-oak",
        "everyone",
        "this license gives everyone as much permission to work with this software as possible",
    ),
    ("upl-1", "lrgrwrks", "listed in the lrgrwrks txt file"),
    ("busl-1.1", "production", "make non production use of the licensed work"),
    (
        "sspl-1",
        "service",
        "you must make the service source code available via network download",
    ),
    (
        "classpath-exception",
        "modules",
        "give you permission to link this library with independent modules",
    ),
    (
        "autoconf-exception",
        "autoconf",
        "contains a configuration script generated by autoconf you may include it",
    ),
    (
        "bison-exception",
        "bison",
        "a larger work that contains part or all of the bison parser skeleton",
    ),
    (
        "font-exception",
        "font",
        "if you create a document which uses this font and embed this font",
    ),
    (
        "creative-commons",
        "corporation",
        "creative commons corporation (?:creative commons )?is not a law firm",
    ),
    (
        "cc-by",
        "unrestricted",
        "permits unrestricted use distribution and reproduction in any medium provided the original",
    ),
    (
        "odbl",
        "contents",
        "rights in individual contents of the database are licensed under the database contents license",
    ),
    (
        "public-domain",
        "restrictions",
        "identified as being free of known restrictions under copyright law",
    ),
    (
        "us-government-work",
        "government",
        "work of the (?:u s|us|united states) (?:federal )?government (?:and )?is not subject to copyright",
    ),
    (
        "proprietary",
        "intended",
        "is intended (?:solely|only) for the use of the (?:individual|addressee|named recipient)",
    ),
    ("proprietary", "secrets", f"contains {_gap_pattern(4)}trade secrets of"),
    (
        "proprietary",
        "unauthorized unauthorised",
        f"unauthori[sz]ed (?:copying|reproduction|distribution|use) {_gap_pattern(8)}is (?:strictly )?prohibited",
    ),
    (
        "proprietary",
        "reproduced",
        f"no part of this {_gap_pattern(3)}may be reproduced",
    ),
    (
        "proprietary",
        "rewritten",
        "may not be published broadcast rewritten or redistributed",
    ),
    (
        "no-ai-training",
        "train training",
        f"(?:may|must|shall) not be used (?:to train|for training|for the training of) {_gap_pattern(2)}(?:ai|artificial intelligence|machine learning|language models?)",
    ),
    (
        "no-ai-training",
        "mining",
        f"rights (?:are reserved including those )?for text and data mining(?: {_gap_pattern(8)}reserved)?",
    ),
)

# URLs where licenses are published.
_LICENSE_URLS = (
    ("mit", "opensource", "opensource org licenses? mit(?: license)?"),
    ("mit", "mit", "mit license org"),
    ("isc", "opensource", "opensource org licenses? isc"),
    ("bsd-2-clause", "opensource", "opensource org licenses? bsd 2 clause"),
    ("bsd-3-clause", "opensource", "opensource org licenses? bsd 3 clause"),
    ("apache-2", "apache", "apache org licenses license 2 0"),
    ("gpl", "gnu", "gnu org (?:licenses|copyleft) gpl(?! [0-9])"),
    ("lgpl", "gnu", "gnu org (?:licenses lgpl|copyleft lesser)(?! [0-9])"),
    ("agpl", "gnu", "gnu org licenses agpl(?! [0-9])"),
    ("gfdl", "gnu", "gnu org (?:licenses|copyleft) fdl"),
    ("mpl-2", "mozilla", "mozilla org (?:en us )?mpl 2 0"),
    ("epl-1", "eclipse", "eclipse org legal epl v10"),
    ("epl-2", "eclipse", "eclipse org legal epl (?:2 0|v20)"),
    ("bsl-1", "boost", "boost org license 1 0"),
    ("ofl", "sil", "scripts sil org ofl"),
    ("unlicense", "unlicense", "unlicense org"),
    ("wtfpl", "wtfpl", "wtfpl net"),
    ("cc0", "creativecommons", "creativecommons org publicdomain zero(?: 1 0)?"),
    (
        "public-domain",
        "creativecommons",
        "creativecommons org publicdomain mark(?: 1 0)?",
    ),
    ("zlib", "zlib", "zlib net zlib license"),
    ("artistic-2", "perlfoundation", "perlfoundation org artistic license (?:2 0|20)"),
    ("psf", "python", "docs python org (?:3 )?license"),
    ("php", "php", "php net license"),
    ("lppl", "lppl", "latex project org lppl"),
    ("cecill", "cecill", "cecill info"),
    (
        "ogl-uk",
        "nationalarchives",
        "nationalarchives gov uk doc open government licence",
    ),
    ("odbl", "opendatacommons", "opendatacommons org licenses odbl"),
    ("odc-by", "opendatacommons", "opendatacommons org licenses by"),
    ("pddl", "opendatacommons", "opendatacommons org licenses pddl"),
)

# Licenses identified by name alone, without a version.
_LICENSE_NAMES = (
    ("mit", "mit expat", f"(?:mit|expat) (?:style )?{_LICENSE}d?"),
    (
        "mit",
        "mit",
        f"(?:{_UNDER}|{_LICENSE} (?:identifier )?)mit(?! 0| no attribution)(?: {_LICENSE})?",
    ),
    (
        "mit-0",
        "mit",
        f"mit no attribution|mit 0 {_LICENSE}|{_LICENSE} (?:identifier )?mit 0",
    ),
    ("x11", "x11", f"x11 {_LICENSE}"),
    ("isc", "isc", f"isc {_LICENSE}|{_LICENSE} (?:identifier )?isc"),
    ("0bsd", "0bsd bsd", "0bsd|bsd zero clause|zero clause bsd"),
    (
        "bsd-2-clause",
        "bsd",
        f"(?:bsd 2 clause|(?:2 clause|two clause|simplified) bsd)(?: {_LICENSE})?",
    ),
    ("bsd-2-clause", "freebsd", f"freebsd {_LICENSE}"),
    (
        "bsd-3-clause",
        "bsd",
        f"(?:bsd 3 clause|(?:3 clause|three clause|new|modified|revised) bsd)(?: {_LICENSE})?",
    ),
    ("bsd-3-clause-clear", "bsd", f"bsd 3 clause clear|clear bsd {_LICENSE}"),
    (
        "bsd-4-clause",
        "bsd",
        f"(?:bsd 4 clause|(?:4 clause|four clause|original) bsd)(?: {_LICENSE})?",
    ),
    ("zlib", "zlib", f"zlib (?:libpng )?{_LICENSE}|{_LICENSE} identifier zlib"),
    ("libpng", "libpng", f"libpng {_LICENSE}"),
    ("curl", "curl", f"curl {_LICENSE}"),
    ("openssl", "openssl ssleay", f"(?:openssl|ssleay) {_LICENSE}"),
    ("postgresql", "postgresql", f"postgresql {_LICENSE}"),
    ("ncsa", "ncsa", f"ncsa (?:open source )?{_LICENSE}"),
    ("ruby", "ruby", f"ruby {_LICENSE}"),
    ("vim", "vim", f"vim {_LICENSE}"),
    ("sleepycat", "sleepycat", f"sleepycat (?:public )?{_LICENSE}"),
    (
        "w3c",
        "w3c",
        f"w3c (?:software )?(?:and document |document )?(?:notice and )?{_LICENSE}",
    ),
    ("unicode", "unicode", f"unicode (?:inc )?{_LICENSE}"),
    ("icu", "icu", f"icu {_LICENSE}"),
    ("ftl", "freetype", f"freetype (?:project )?{_LICENSE}"),
    ("imagemagick", "imagemagick", f"imagemagick {_LICENSE}"),
    ("hpnd", "disclaimer", "historical permission notice and disclaimer"),
    ("ms-pl", "microsoft", f"microsoft public {_LICENSE}"),
    ("ms-rl", "microsoft", f"microsoft reciprocal {_LICENSE}"),
    ("unlicense", "unlicense", f"(?:the|{_LICENSE}(?: identifier)?) unlicense"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("beerware", "beerware beer", f"beerware|beer ware {_LICENSE}"),
    ("blue-oak", "blueoak oak", f"blueoak 1 0 0|blue oak model {_LICENSE}"),
    ("hippocratic", "hippocratic", f"hippocratic {_LICENSE}"),
    ("commons-clause", "commons", "commons clause"),
    ("polyform-noncommercial", "polyform", "polyform non ?commercial"),
    ("polyform-shield", "polyform", "polyform shield"),
    ("polyform-small-business", "polyform", "polyform small business"),
    ("openrail", "openrail rail", f"openrail(?: m)?|open rail m(?: {_LICENSE})?"),
    ("cc0", "cc0 commons", "cc0(?: 1 0)?(?: universal)?|creative commons zero"),
    ("odc-by", "odc commons", "odc by|open data commons attribution"),
    ("pddl", "pddl dedication", f"odc pddl|public domain dedication and {_LICENSE}"),
    (
        "cdla-permissive",
        "permissive",
        f"(?:cdla|community data {_LICENSE} agreement) permissive",
    ),
    (
        "cdla-sharing",
        "sharing",
        f"(?:cdla|community data {_LICENSE} agreement) sharing",
    ),
    ("ogl-canada", "canada", f"open government {_LICENSE} canada"),
    ("etalab", "ouverte etalab", f"licence ouverte|etalab open {_LICENSE}"),
    ("dl-de", "datenlizenz", "datenlizenz deutschland"),
    ("free-art", "art", f"free art {_LICENSE}|licence art libre"),
    ("nlod", "norwegian", f"norwegian {_LICENSE} for open government data"),
    ("iodl", "italian", f"italian open data {_LICENSE}"),
    ("open-parliament", "parliament", f"open parliament {_LICENSE}"),
    ("open-publication", "publication", f"open publication {_LICENSE}"),
    ("open-game", "game gaming", f"open gam(?:e|ing) {_LICENSE}"),
    ("cern-ohl", "cern", f"cern (?:ohl|open hardware {_LICENSE})"),
    ("nasa", "nasa", "nasa open source agreement"),
    ("openldap", "openldap", f"openldap public {_LICENSE}"),
    ("npl", "netscape", f"netscape public {_LICENSE}"),
    ("cpal", "attribution", f"common public attribution {_LICENSE}"),
    ("rpl", "reciprocal", f"reciprocal public {_LICENSE}"),
    ("fsl", "functional", f"functional source {_LICENSE}"),
    ("classpath-exception", "classpath", "classpath exception"),
    ("llvm-exception", "llvm", "llvm exceptions?"),
    ("gcc-exception", "gcc", "gcc runtime library exception"),
)

# Versioned licenses: (label, keywords, full name, short name, versions).
_VERSIONED_LICENSES = (
    ("apache", "apache", f"apache (?:software )?{_LICENSE}", "apache", "1 1.1 2"),
    ("mpl", "mozilla mpl", f"mozilla public {_LICENSE}", "mpl", "1 1.1 2"),
    ("epl", "eclipse epl", f"eclipse public {_LICENSE}", "epl", "1 2"),
    (
        "cddl",
        "distribution cddl",
        f"common development and distribution {_LICENSE}",
        "cddl",
        "1 1.1",
    ),
    ("cpl", "common cpl", f"common public {_LICENSE}", "cpl", "1"),
    ("eupl", "european eupl", f"european union public {_LICENSE}", "eupl", "1 1.1 1.2"),
    ("artistic", "artistic", f"artistic {_LICENSE}", "artistic", "1 2"),
    ("afl", "academic afl", f"academic free {_LICENSE}", "afl", "2 2.1 3"),
    ("osl", "software osl", f"open software {_LICENSE}", "osl", "2 2.1 3"),
    ("ecl", "educational ecl", f"educational community {_LICENSE}", "ecl", "1 2"),
    ("bsl", "boost bsl", f"boost software {_LICENSE}", "bsl", "1"),
    ("busl", "business busl", f"business source {_LICENSE}", "busl", "1.1"),
    ("sspl", "server sspl", f"server side public {_LICENSE}", "sspl", "1"),
    ("elastic", "elastic", f"elastic {_LICENSE}", "elastic", "2"),
    ("ofl", "font ofl", f"(?:sil )?open font {_LICENSE}", "ofl", "1 1.1"),
    ("psf", "python psf", f"python software foundation {_LICENSE}", "psf", "2"),
    ("php", "php", f"php {_LICENSE}", "identifier php", "3.01"),
    ("lppl", "latex lppl", f"latex project public {_LICENSE}", "lppl", "1.2 1.3 1.3c"),
    ("zpl", "zope zpl", f"zope public {_LICENSE}", "zpl", "2 2.1"),
    ("upl", "permissive upl", f"universal permissive {_LICENSE}", "upl", "1"),
    ("apsl", "apple apsl", f"apple public source {_LICENSE}", "apsl", "2"),
    ("cecill", "cecill", f"cecill (?:free software )?{_LICENSE}", "cecill", "2 2.1"),
    (
        "mulan-psl",
        "mulan mulanpsl",
        f"mulan (?:psl|permissive software {_LICENSE})",
        "mulanpsl",
        "1 2",
    ),
    ("odbl", "database odbl", f"open database {_LICENSE}", "odbl", "1"),
    ("ogl-uk", "government ogl", f"open government {_LICENSE}", "ogl uk", "2 3"),
)

# GNU licenses, which also have "or later" variants: (label, keyword, name, versions).
_GNU_LICENSES = (
    ("gpl", "general", f"general public {_LICENSE}", "1 2 3"),
    ("lgpl", "general", f"(?:lesser|library) general public {_LICENSE}", "2 2.1 3"),
    ("agpl", "affero", f"affero (?:general public {_LICENSE}|gpl)", "1 3"),
    ("gfdl", "documentation", f"free documentation {_LICENSE}", "1.1 1.2 1.3"),
)

# Creative Commons conditions, their valid combinations, and license versions.
_CC_CONDITIONS = {
    "by": "attribution",
    "nc": "non ?commercial",
    "sa": "share ?alike",
    "nd": "no ?deriv(?:ative works|atives|s)",
}
_CC_CONDITION_SETS = ("by", "by sa", "by nd", "by nc", "by nc sa", "by nc nd")
_CC_VERSIONS = ("1", "2", "2.5", "3", "4")

# Rights statements that do not name a specific license.
_STATEMENTS = (
    ("all-rights-reserved", "reserved", "all rights (?:are )?reserved"),
    ("all-rights-reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("all-rights-reserved", "droits", "tous droits r[eéÉ]serv[eéÉ]s"),
    (
        "all-rights-reserved",
        "reservados",
        "todos (?:los derechos|os direitos) reservados",
    ),
    ("all-rights-reserved", "riservati", "tutti i diritti (?:sono )?riservati"),
    ("all-rights-reserved", "voorbehouden", "alle rechten voorbehouden"),
    ("all-rights-reserved", "wszelkie", "wszelkie prawa zastrze[zżŻ]one"),
    ("all-rights-reserved", "forbeholdes", "alle rettigheder forbeholdes"),
    ("all-rights-reserved", "oikeudet", "kaikki oikeudet pid[äÄ]tet[äÄ][äÄ]n"),
    (
        "proprietary",
        "nachdruck",
        f"nachdruck {_gap_pattern(4)}(?:verboten|nur mit genehmigung)",
    ),
    ("proprietary", "interdite", f"reproduction {_gap_pattern(6)}interdite"),
    ("proprietary", "prohibida", "prohibida (?:la|su) reproducci[oóÓ]n"),
    ("some-rights-reserved", "reserved", "some rights reserved"),
    (
        "proprietary",
        "proprietary",
        "proprietary and confidential|confidential and proprietary",
    ),
    ("proprietary", "agreement", f"end user {_LICENSE} agreement"),
    (
        "non-commercial",
        "commercial noncommercial",
        "for (?:personal (?:and |or )?)?non ?commercial (?:use|purposes) only",
    ),
    (
        "non-commercial",
        "commercial",
        "not for commercial use|commercial use is (?:prohibited|not permitted)",
    ),
    ("research-only", "research", "for (?:academic )?research (?:use|purposes) only"),
    (
        "public-domain",
        "domain",
        "(?:released|placed|dedicated|is|are) (?:into|in|to) the public domain",
    ),
    ("bsd", "bsd", f"bsd (?:style |like )?{_LICENSE}d?"),
    ("creative-commons", "commons", f"creative commons {_LICENSE}"),
)

_WORDING = 95
_ADDRESS = 90
_VERSION = 85
_NAME = 75
_FAMILY = 60
_STATEMENT = 40


def _versioned_rules() -> Iterator[Rule]:
    for label, keywords, full_name, short_name, versions in _VERSIONED_LICENSES:
        yield Rule(label, keywords, full_name, _FAMILY)
        for version in versions.split():
            # A short name followed by a single digit is ambiguous, so require the minor version.
            full_version = (
                version.replace(".", " ") if "." in version else f"{version} 0"
            )
            pattern = (
                f"{full_name}{_version_pattern(version)}|{short_name} v?{full_version}"
            )
            yield Rule(f"{label}-{version}", keywords, pattern, _VERSION)


def _gnu_rules() -> Iterator[Rule]:
    publisher = "(?: as published by the free software foundation)?(?: either)?"
    for label, keyword, name, versions in _GNU_LICENSES:
        family_pattern = (
            f"(?:gnu )?{name}|(?:gnu |{_UNDER}){label}|{label} {_LICENSE}d?"
        )
        yield Rule(label, f"{keyword} {label}", family_pattern, _FAMILY)
        for version in versions.split():
            keywords = f"{keyword} {label} {label}v{version[0]}"
            pattern = (
                f"(?:gnu )?(?:{name}{publisher}|{label}){_version_pattern(version)}"
            )
            yield Rule(f"{label}-{version}", keywords, pattern, _VERSION)
            yield Rule(
                f"{label}-{version}-or-later", keywords, pattern + _OR_LATER, _VERSION
            )


def _creative_commons_rules() -> Iterator[Rule]:
    for short_name in _CC_CONDITION_SETS:
        label = f"cc {short_name}".replace(" ", "-")
        full_name = " ".join(
            _CC_CONDITIONS[condition] for condition in short_name.split()
        )
        pattern = f"(?:(?:cc|creative commons) (?:{short_name}|{full_name})|creativecommons org licenses {short_name})"
        keywords = "cc commons creativecommons"
        yield Rule(label, keywords, pattern, _NAME)
        for version in _CC_VERSIONS:
            yield Rule(
                f"{label}-{version}",
                keywords,
                pattern + _version_pattern(version),
                _VERSION,
            )


RULES: tuple[Rule, ...] = (
    *(Rule(*signature, _WORDING) for signature in _LICENSE_TEXTS),
    *(Rule(*signature, _ADDRESS) for signature in _LICENSE_URLS),
    *_versioned_rules(),
    *_gnu_rules(),
    *_creative_commons_rules(),
    *(Rule(*signature, _NAME) for signature in _LICENSE_NAMES),
    *(Rule(*signature, _STATEMENT) for signature in _STATEMENTS),
)
