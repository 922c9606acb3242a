"""Regex rules that match license names, URLs and license text.

Patterns match whole case-folded words joined by single spaces, so "GPL-3.0" is normalized to
``gpl 3 0``. Labels are lowercase SPDX identifiers where one exists.
"""

from typing import NamedTuple


class Rule(NamedTuple):
    """A license pattern and its space-separated prefilter keywords.

    Every match must contain at least one keyword. Detections of a pinned rule are never suppressed.
    """

    label: str
    priority: int
    keywords: str
    pattern: str
    pinned: bool = False


# Priorities, from least to most specific: a phrase suggesting license terms, a license family, a
# license name, a variant of that name, and the license's own text or URL.
HINT = 30
FAMILY = 50
NAME = 70
VARIANT = 85
WORDING = 100
TOP_PRIORITY = WORDING

LICENSE_WORD = "licen[cs]e"
V = "(?:version |ver |v ?)?"
GAP = "(?: [^ ]+){0,12}?"
GPL = f"(?:gnu )?general public {LICENSE_WORD}"
LGPL = f"(?:gnu )?(?:lesser|library) general public {LICENSE_WORD}"
AGPL = f"(?:gnu )?affero general public {LICENSE_WORD}"
GFDL = f"(?:gnu )?free documentation {LICENSE_WORD}"
FSF = "as published by the free software foundation"
LATER = "or (?:at your option )?(?:any )?later"
CC = "creative commons attribution"
NC = "non ?commercial"
SA = "share ?alike"
ND = "no ?deriv(?:s|atives|ative works)"
CC_SITE = "creativecommons org licenses"
OSI_SITE = "opensource org licenses?"

PINNED_RULES = (
    Rule("cc-by", FAMILY, "cc", "cc by", pinned=True),
    Rule("gpl", FAMILY, "general", "general public license", pinned=True),
    Rule("reserved", FAMILY, "reserved", "all rights reserved", pinned=True),
)

_GNU_RULES = (
    Rule("gpl", FAMILY, "general", GPL),
    Rule("gpl", FAMILY, "gpl", f"gnu gpl|under (?:the )?gpl|gpl {LICENSE_WORD}d?"),
    Rule("gpl", FAMILY, "gpl", "gnu org (?:licenses|copyleft) gpl"),
    Rule("gpl-1.0", NAME, "general", f"{GPL} {V}1"),
    Rule("gpl-1.0", NAME, "gpl gplv1", f"gpl {V}1|gplv1"),
    Rule("gpl-2.0", NAME, "general", f"{GPL} {V}2"),
    Rule("gpl-2.0", NAME, "gpl gpl2 gplv2", f"gpl {V}2|gplv?2"),
    Rule("gpl-2.0", NAME, "general", f"version 2 of the {GPL}"),
    Rule("gpl-2.0", VARIANT, "general", f"{GPL} {FSF} version 2"),
    Rule(
        "gpl-2.0-or-later", VARIANT, "gpl gplv2", f"(?:gpl {V}2|gplv2)(?: 0)? {LATER}"
    ),
    Rule("gpl-2.0-or-later", VARIANT, "general", f"{GPL} {V}2(?: 0)? {LATER}"),
    Rule("gpl-2.0-or-later", WORDING, "general", f"{GPL} {FSF} either version 2"),
    Rule("gpl-3.0", NAME, "general", f"{GPL} {V}3"),
    Rule("gpl-3.0", NAME, "gpl gpl3 gplv3", f"gpl {V}3|gplv?3"),
    Rule("gpl-3.0", NAME, "general", f"version 3 of the {GPL}"),
    Rule("gpl-3.0", VARIANT, "general", f"{GPL} {FSF} version 3"),
    Rule(
        "gpl-3.0",
        WORDING,
        "copyleft",
        f"the {GPL} is a free copyleft license for software",
    ),
    Rule(
        "gpl-3.0-or-later", VARIANT, "gpl gplv3", f"(?:gpl {V}3|gplv3)(?: 0)? {LATER}"
    ),
    Rule("gpl-3.0-or-later", VARIANT, "general", f"{GPL} {V}3(?: 0)? {LATER}"),
    Rule("gpl-3.0-or-later", WORDING, "general", f"{GPL} {FSF} either version 3"),
    Rule("lgpl", FAMILY, "lesser library", LGPL),
    Rule("lgpl", FAMILY, "lgpl", "lgpl"),
    Rule("lgpl-2.0", NAME, "lesser library", f"{LGPL} {V}2"),
    Rule("lgpl-2.0", NAME, "lgpl lgplv2", f"lgpl {V}2|lgplv2"),
    Rule(
        "lgpl-2.0-or-later", WORDING, "lesser library", f"{LGPL} {FSF} either version 2"
    ),
    Rule("lgpl-2.1", NAME, "lesser library", f"{LGPL} {V}2 1"),
    Rule("lgpl-2.1", NAME, "lgpl lgplv2", f"(?:lgpl {V}2|lgplv2) 1"),
    Rule("lgpl-2.1", VARIANT, "lesser library", f"{LGPL} {FSF} version 2 1"),
    Rule(
        "lgpl-2.1-or-later", VARIANT, "lgpl lgplv2", f"(?:lgpl {V}2|lgplv2) 1 {LATER}"
    ),
    Rule(
        "lgpl-2.1-or-later",
        WORDING,
        "lesser library",
        f"{LGPL} {FSF} either version 2 1",
    ),
    Rule("lgpl-3.0", NAME, "lesser library", f"{LGPL} {V}3"),
    Rule("lgpl-3.0", NAME, "lgpl lgplv3", f"lgpl {V}3|lgplv3"),
    Rule("lgpl-3.0", VARIANT, "lesser library", f"{LGPL} {FSF} version 3"),
    Rule(
        "lgpl-3.0-or-later",
        VARIANT,
        "lgpl lgplv3",
        f"(?:lgpl {V}3|lgplv3)(?: 0)? {LATER}",
    ),
    Rule("lgpl-3.0-or-later", VARIANT, "lesser library", f"{LGPL} {V}3(?: 0)? {LATER}"),
    Rule(
        "lgpl-3.0-or-later", WORDING, "lesser library", f"{LGPL} {FSF} either version 3"
    ),
    Rule("agpl", FAMILY, "affero", AGPL),
    Rule("agpl", FAMILY, "agpl", "agpl"),
    Rule("agpl-1.0", NAME, "affero agpl", f"(?:{AGPL}|agpl) {V}1"),
    Rule("agpl-3.0", NAME, "affero", f"{AGPL} {V}3"),
    Rule("agpl-3.0", NAME, "agpl agplv3", f"agpl {V}3|agplv3"),
    Rule("agpl-3.0", VARIANT, "affero", f"{AGPL} {FSF} version 3"),
    Rule(
        "agpl-3.0-or-later",
        VARIANT,
        "agpl agplv3",
        f"(?:agpl {V}3|agplv3)(?: 0)? {LATER}",
    ),
    Rule("agpl-3.0-or-later", VARIANT, "affero", f"{AGPL} {V}3(?: 0)? {LATER}"),
    Rule("agpl-3.0-or-later", WORDING, "affero", f"{AGPL} {FSF} either version 3"),
    Rule("gfdl", FAMILY, "documentation", GFDL),
    Rule("gfdl", FAMILY, "gfdl fdl", "gfdl|gnu fdl"),
    Rule("gfdl", HINT, "invariant", "with no invariant sections"),
    Rule("gfdl-1.1", NAME, "documentation gfdl", f"(?:{GFDL}|gfdl) {V}1 1"),
    Rule("gfdl-1.2", NAME, "documentation gfdl", f"(?:{GFDL}|gfdl) {V}1 2"),
    Rule("gfdl-1.3", NAME, "documentation gfdl", f"(?:{GFDL}|gfdl) {V}1 3"),
    Rule("classpath-exception", NAME, "classpath", "classpath exception"),
    Rule("gcc-exception", NAME, "gcc", "gcc runtime library exception"),
    Rule(
        "fsfap",
        WORDING,
        "royalty",
        "are permitted in any medium without royalty provided",
    ),
    Rule(
        "fsful", WORDING, "unlimited", "foundation gives unlimited permission to copy"
    ),
)

_CREATIVE_COMMONS_RULES = (
    Rule("cc", HINT, "commons", f"creative commons {LICENSE_WORD}"),
    Rule("cc", HINT, "reserved", "some rights reserved"),
    Rule("cc-by", FAMILY, "commons", CC),
    Rule("cc-by", FAMILY, "namensnennung", "creative commons namensnennung"),
    Rule(
        "cc-by",
        FAMILY,
        "commons",
        "creative commons (?:paternité|reconocimiento|atribución)",
    ),
    Rule("cc-by", WORDING, "creativecommons", f"{CC_SITE} by"),
    Rule("cc-by-2.0", NAME, "cc commons", f"(?:cc by|{CC}) {V}2 0"),
    Rule("cc-by-2.5", NAME, "cc commons", f"(?:cc by|{CC}) {V}2 5"),
    Rule("cc-by-3.0", NAME, "cc commons", f"(?:cc by|{CC}) {V}3 0"),
    Rule("cc-by-4.0", NAME, "cc commons", f"(?:cc by|{CC}) {V}4 0"),
    Rule("cc-by-sa", NAME, "cc", "cc by sa"),
    Rule("cc-by-sa", NAME, "attribution", f"(?:{CC}|attribution) {SA}"),
    Rule(
        "cc-by-sa",
        NAME,
        "weitergabe",
        "namensnennung weitergabe unter gleichen bedingungen",
    ),
    Rule("cc-by-sa", NAME, "partage", "attribution partage dans les mêmes conditions"),
    Rule("cc-by-sa", NAME, "atribución", "atribución compartir ?igual"),
    Rule("cc-by-sa", WORDING, "creativecommons", f"{CC_SITE} by sa"),
    Rule("cc-by-nd", NAME, "cc", "cc by nd"),
    Rule("cc-by-nd", NAME, "attribution", f"(?:{CC}|attribution) {ND}"),
    Rule("cc-by-nd", NAME, "namensnennung", "namensnennung keine bearbeitung(?:en)?"),
    Rule("cc-by-nd", WORDING, "creativecommons", f"{CC_SITE} by nd"),
    Rule("cc-by-nc", NAME, "cc", "cc by nc"),
    Rule("cc-by-nc", NAME, "attribution", f"(?:{CC}|attribution) {NC}"),
    Rule("cc-by-nc", NAME, "namensnennung", "namensnennung nicht ?kommerziell"),
    Rule("cc-by-nc", NAME, "commerciale", "attribution pas d utilisation commerciale"),
    Rule("cc-by-nc", NAME, "atribución", "atribución no ?comercial"),
    Rule("cc-by-nc", WORDING, "creativecommons", f"{CC_SITE} by nc"),
    Rule("cc-by-nc-sa", VARIANT, "cc", "cc by nc sa"),
    Rule("cc-by-nc-sa", VARIANT, "attribution", f"(?:{CC}|attribution) {NC} {SA}"),
    Rule("cc-by-nc-sa", WORDING, "creativecommons", f"{CC_SITE} by nc sa"),
    Rule("cc-by-nc-nd", VARIANT, "cc", "cc by nc nd"),
    Rule("cc-by-nc-nd", VARIANT, "attribution", f"(?:{CC}|attribution) {NC} {ND}"),
    Rule("cc-by-nc-nd", WORDING, "creativecommons", f"{CC_SITE} by nc nd"),
)

_PUBLIC_DOMAIN_RULES = (
    Rule("cc0-1.0", NAME, "cc0", "cc0"),
    Rule("cc0-1.0", NAME, "zero", "(?:cc|creative commons) zero"),
    Rule("cc0-1.0", WORDING, "publicdomain", "creativecommons org publicdomain zero"),
    Rule(
        "cc0-1.0",
        WORDING,
        "waived",
        "has waived all copyright and related or neighboring",
    ),
    Rule(
        "public-domain",
        FAMILY,
        "domain",
        "(?:released|placed) in(?:to)? the public domain",
    ),
    Rule("public-domain", FAMILY, "dedicated", "dedicated to the public domain"),
    Rule(
        "public-domain",
        FAMILY,
        "domain",
        "(?:work|file|code|text) is in the public domain",
    ),
    Rule("public-domain", NAME, "mark", "public domain mark"),
    Rule(
        "public-domain",
        WORDING,
        "publicdomain",
        "creativecommons org publicdomain mark",
    ),
    Rule("public-domain", HINT, "reserved", "no rights reserved"),
    Rule("public-domain", HINT, "restrictions", "no known copyright restrictions"),
    Rule("public-domain", HINT, "gemeinfrei", "(?:werk|text|datei) ist gemeinfrei"),
    Rule(
        "us-government",
        NAME,
        "government",
        "work of the (?:united states|u s) government",
    ),
    Rule(
        "unlicense",
        NAME,
        "unlicense",
        "the unlicense|unlicense org|identifier unlicense",
    ),
    Rule(
        "unlicense",
        WORDING,
        "unencumbered",
        "free and unencumbered software released into",
    ),
    Rule("wtfpl", NAME, "wtfpl", "wtfpl"),
    Rule(
        "blessing", WORDING, "blessing", "in place of a legal notice here is a blessing"
    ),
    Rule("beerware", NAME, "beer beerware", f"beer ?ware {LICENSE_WORD}"),
    Rule("beerware", WORDING, "beer", "you can buy me a beer in return"),
)

_PERMISSIVE_RULES = (
    Rule("mit", NAME, "mit", f"mit {LICENSE_WORD}d?"),
    Rule(
        "mit",
        NAME,
        "mit",
        f"{LICENSE_WORD}(?: identifier)? mit|{LICENSE_WORD}d under (?:the )?mit",
    ),
    Rule("mit", NAME, "expat", f"expat {LICENSE_WORD}"),
    Rule("mit", WORDING, "opensource", f"{OSI_SITE} mit"),
    Rule(
        "mit",
        WORDING,
        "hereby",
        "permission is hereby granted free of charge to any person",
    ),
    Rule("mit-0", VARIANT, "attribution", "mit no attribution"),
    Rule("mit-0", VARIANT, "identifier", "identifier mit 0"),
    Rule("x11", NAME, "x11", f"x11 {LICENSE_WORD}"),
    Rule(
        "x11", WORDING, "consortium", "the name of the x consortium shall not be used"
    ),
    Rule("apache", FAMILY, "apache", f"apache (?:software )?{LICENSE_WORD}d?"),
    Rule("apache", FAMILY, "asf", "licensed to the apache software foundation asf"),
    Rule("apache-1.0", NAME, "apache", f"apache (?:software )?{LICENSE_WORD} {V}1 0"),
    Rule("apache-1.1", NAME, "apache", f"apache (?:software )?{LICENSE_WORD} {V}1 1"),
    Rule("apache-2.0", NAME, "apache", f"apache (?:software )?{LICENSE_WORD} {V}2"),
    Rule("apache-2.0", NAME, "apache", f"apache {V}2(?: 0)? {LICENSE_WORD}d?"),
    Rule(
        "apache-2.0", NAME, "apache", f"(?:identifier|{LICENSE_WORD}|under) apache {V}2"
    ),
    Rule("apache-2.0", WORDING, "apache", "apache org licenses license 2 0"),
    Rule("llvm-exception", NAME, "llvm", "llvm exceptions?"),
    Rule("bsd", FAMILY, "bsd", f"bsd (?:style |like )?{LICENSE_WORD}d?"),
    Rule(
        "bsd",
        NAME,
        "redistribution",
        "redistribution and use in source and binary forms",
    ),
    Rule("0bsd", NAME, "0bsd", "0bsd"),
    Rule("0bsd", NAME, "bsd", "bsd zero clause|zero clause bsd"),
    Rule("bsd-1-clause", NAME, "bsd", "bsd 1 clause|(?:1|one) clause bsd"),
    Rule("bsd-2-clause", NAME, "bsd", "bsd 2 clause|(?:2|two) clause bsd"),
    Rule(
        "bsd-2-clause",
        NAME,
        "bsd freebsd",
        f"(?:simplified bsd|freebsd) {LICENSE_WORD}",
    ),
    Rule("bsd-2-clause-patent", VARIANT, "bsd", "bsd 2 clause (?:plus )?patent"),
    Rule("bsd-3-clause", NAME, "bsd", "bsd 3 clause|(?:3|three) clause bsd"),
    Rule("bsd-3-clause", NAME, "bsd", f"(?:new|modified|revised) bsd {LICENSE_WORD}"),
    Rule(
        "bsd-3-clause",
        WORDING,
        "endorse",
        f"neither the name{GAP} may be used to endorse",
    ),
    Rule(
        "bsd-3-clause-clear",
        VARIANT,
        "bsd",
        f"bsd 3 clause clear|clear bsd {LICENSE_WORD}",
    ),
    Rule(
        "bsd-4-clause",
        NAME,
        "bsd",
        f"bsd 4 clause|(?:4|four) clause bsd|original bsd {LICENSE_WORD}",
    ),
    Rule(
        "bsd-4-clause",
        WORDING,
        "advertising",
        "all advertising materials mentioning features",
    ),
    Rule("isc", NAME, "isc", f"isc {LICENSE_WORD}|identifier isc"),
    Rule(
        "isc",
        WORDING,
        "fee",
        "distribute this software for any purpose with or without fee",
    ),
    Rule("zlib", NAME, "zlib", f"zlib (?:libpng )?{LICENSE_WORD}|identifier zlib"),
    Rule(
        "zlib",
        WORDING,
        "misrepresented",
        "origin of this software must not be misrepresented",
    ),
    Rule(
        "libpng", NAME, "libpng png", f"(?:libpng|png reference library) {LICENSE_WORD}"
    ),
    Rule("bsl-1.0", NAME, "boost", f"boost software {LICENSE_WORD}"),
    Rule("bsl-1.0", NAME, "bsl", "bsl 1 0"),
    Rule("bsl-1.0", WORDING, "boost", "boost org license 1 0"),
    Rule("psf-2.0", NAME, "python", f"python software foundation {LICENSE_WORD}"),
    Rule("psf-2.0", NAME, "psf", f"psf (?:{LICENSE_WORD}|2 0)"),
    Rule(
        "php-3.01",
        NAME,
        "php",
        f"php {LICENSE_WORD} {V}3 01|version 3 01 of the php {LICENSE_WORD}",
    ),
    Rule("ruby", NAME, "ruby", f"ruby (?:s )?{LICENSE_WORD}|same terms as ruby"),
    Rule("postgresql", NAME, "postgresql", f"postgresql {LICENSE_WORD}"),
    Rule("openssl", NAME, "openssl", f"openssl {LICENSE_WORD}"),
    Rule(
        "openssl",
        WORDING,
        "openssl",
        "includes software developed by the openssl project",
    ),
    Rule("curl", NAME, "curl", f"curl {LICENSE_WORD}|identifier curl"),
    Rule("ncsa", NAME, "ncsa", f"ncsa open source {LICENSE_WORD}"),
    Rule("icu", NAME, "icu", f"icu {LICENSE_WORD}"),
    Rule("unicode", NAME, "unicode", f"unicode (?:inc )?{LICENSE_WORD}"),
    Rule(
        "w3c",
        NAME,
        "w3c",
        f"w3c (?:software|document)(?: notice and| and document)? {LICENSE_WORD}",
    ),
    Rule(
        "upl-1.0",
        NAME,
        "permissive upl",
        f"universal permissive {LICENSE_WORD}|upl 1 0",
    ),
    Rule("afl", FAMILY, "academic", f"academic free {LICENSE_WORD}"),
    Rule(
        "afl-2.1", NAME, "academic afl", f"(?:academic free {LICENSE_WORD}|afl) {V}2 1"
    ),
    Rule(
        "afl-3.0", NAME, "academic afl", f"(?:academic free {LICENSE_WORD}|afl) {V}3 0"
    ),
    Rule(
        "artistic",
        FAMILY,
        "artistic",
        f"(?:under|terms of) the (?:perl )?artistic {LICENSE_WORD}",
    ),
    Rule("artistic", FAMILY, "perl", "same terms as perl (?:5 )?itself"),
    Rule("artistic-1.0", NAME, "artistic", f"artistic (?:{LICENSE_WORD} )?{V}1 0"),
    Rule("artistic-2.0", NAME, "artistic", f"artistic (?:{LICENSE_WORD} )?{V}2 0"),
    Rule(
        "ecl-2.0",
        NAME,
        "educational ecl",
        f"educational community {LICENSE_WORD}|ecl 2 0",
    ),
    Rule(
        "blueoak-1.0.0",
        NAME,
        "oak blueoak",
        f"blue oak model {LICENSE_WORD}|blueoak 1 0 0",
    ),
    Rule(
        "mulanpsl",
        NAME,
        "mulan mulanpsl",
        f"mulan ?psl|mulan permissive software {LICENSE_WORD}",
    ),
    Rule("hpnd", NAME, "historical", "historical permission notice and disclaimer"),
    Rule("json", WORDING, "evil", "the software shall be used for good not evil"),
    Rule("zpl", NAME, "zope", f"zope public {LICENSE_WORD}"),
    Rule("oldap", NAME, "openldap", f"openldap public {LICENSE_WORD}"),
    Rule("ftl", NAME, "freetype", f"freetype (?:project )?{LICENSE_WORD}"),
    Rule("ijg", NAME, "jpeg", f"independent jpeg group (?:s )?{LICENSE_WORD}"),
    Rule("imagemagick", NAME, "imagemagick", f"imagemagick {LICENSE_WORD}"),
    Rule("tcl", NAME, "tcl", f"tcl (?:tk )?{LICENSE_WORD}"),
    Rule("vim", NAME, "vim", f"vim {LICENSE_WORD}"),
    Rule("efl-2.0", NAME, "eiffel", f"eiffel forum {LICENSE_WORD}"),
    Rule(
        "ms-pl",
        NAME,
        "microsoft ms",
        f"microsoft public {LICENSE_WORD}|identifier ms pl",
    ),
)

_RECIPROCAL_RULES = (
    Rule("mpl", FAMILY, "mozilla", f"mozilla public {LICENSE_WORD}"),
    Rule(
        "mpl-1.0", NAME, "mozilla mpl", f"(?:mozilla public {LICENSE_WORD}|mpl) {V}1 0"
    ),
    Rule(
        "mpl-1.1", NAME, "mozilla mpl", f"(?:mozilla public {LICENSE_WORD}|mpl) {V}1 1"
    ),
    Rule("mpl-2.0", NAME, "mozilla mpl", f"(?:mozilla public {LICENSE_WORD}|mpl) {V}2"),
    Rule("mpl-2.0", WORDING, "mozilla", "mozilla org mpl 2 0"),
    Rule(
        "mpl-2.0",
        WORDING,
        "mpl",
        "if a copy of the mpl was not distributed with this file",
    ),
    Rule("npl", NAME, "netscape", f"netscape public {LICENSE_WORD}"),
    Rule("epl", FAMILY, "eclipse", f"eclipse public {LICENSE_WORD}"),
    Rule(
        "epl-1.0", NAME, "eclipse epl", f"(?:eclipse public {LICENSE_WORD}|epl) {V}1 0"
    ),
    Rule("epl-1.0", WORDING, "eclipse", "eclipse org legal epl v10"),
    Rule(
        "epl-2.0", NAME, "eclipse epl", f"(?:eclipse public {LICENSE_WORD}|epl) {V}2 0"
    ),
    Rule("edl-1.0", NAME, "eclipse", f"eclipse distribution {LICENSE_WORD}"),
    Rule("cpl-1.0", NAME, "common", f"common public {LICENSE_WORD}"),
    Rule(
        "cpal-1.0",
        NAME,
        "attribution cpal",
        f"common public attribution {LICENSE_WORD}|cpal 1 0",
    ),
    Rule("ipl-1.0", NAME, "ibm", f"ibm public {LICENSE_WORD}"),
    Rule(
        "cddl",
        FAMILY,
        "distribution",
        f"common development and distribution {LICENSE_WORD}",
    ),
    Rule("cddl", FAMILY, "cddl", "cddl"),
    Rule("cddl-1.0", NAME, "cddl", f"cddl {V}1 0"),
    Rule("cddl-1.1", NAME, "cddl", f"cddl {V}1 1"),
    Rule("eupl", FAMILY, "european eupl", f"european union public {LICENSE_WORD}|eupl"),
    Rule(
        "eupl-1.1",
        NAME,
        "european eupl",
        f"(?:european union public {LICENSE_WORD}|eupl) {V}1 1",
    ),
    Rule(
        "eupl-1.2",
        NAME,
        "european eupl",
        f"(?:european union public {LICENSE_WORD}|eupl) {V}1 2",
    ),
    Rule("cecill", FAMILY, "cecill", "cecill"),
    Rule("cecill-2.1", NAME, "cecill", f"cecill {V}2 1"),
    Rule("cecill-b", NAME, "cecill", "cecill b"),
    Rule("cecill-c", NAME, "cecill", "cecill c"),
    Rule("osl", FAMILY, "software", f"open software {LICENSE_WORD}"),
    Rule(
        "osl-3.0", NAME, "software osl", f"(?:open software {LICENSE_WORD}|osl) {V}3 0"
    ),
    Rule(
        "ms-rl",
        NAME,
        "reciprocal ms",
        f"microsoft reciprocal {LICENSE_WORD}|identifier ms rl",
    ),
    Rule("rpl", NAME, "reciprocal", f"reciprocal public {LICENSE_WORD}"),
    Rule(
        "apsl",
        NAME,
        "apple apsl",
        f"apple public source {LICENSE_WORD}|apsl [12] [0-2]",
    ),
    Rule("spl-1.0", NAME, "sun", f"sun public {LICENSE_WORD}"),
    Rule("sissl", NAME, "sun", f"sun industry standards source {LICENSE_WORD}"),
    Rule("qpl-1.0", NAME, "q qpl", f"q public {LICENSE_WORD}|qpl 1 0"),
    Rule("lppl", NAME, "latex lppl", f"latex project public {LICENSE_WORD}|lppl"),
    Rule("erlpl-1.1", NAME, "erlang", f"erlang public {LICENSE_WORD}"),
    Rule("nasa-1.3", NAME, "nasa", "nasa open source agreement"),
    Rule("sleepycat", NAME, "sleepycat", f"sleepycat {LICENSE_WORD}"),
    Rule("cern-ohl", NAME, "cern", f"cern (?:ohl|open hardware {LICENSE_WORD})"),
)

_DATA_AND_CONTENT_RULES = (
    Rule("odbl-1.0", NAME, "odbl", "odbl"),
    Rule("odbl-1.0", NAME, "database", f"open database {LICENSE_WORD}"),
    Rule(
        "odc-by-1.0",
        NAME,
        "odc commons",
        f"odc by|open data commons attribution {LICENSE_WORD}",
    ),
    Rule(
        "pddl-1.0",
        NAME,
        "dedication pddl",
        f"public domain dedication and {LICENSE_WORD}|pddl 1 0",
    ),
    Rule("dbcl-1.0", NAME, "database", f"database contents {LICENSE_WORD}"),
    Rule("cdla", FAMILY, "community", f"community data {LICENSE_WORD} agreement"),
    Rule(
        "cdla-permissive",
        NAME,
        "permissive",
        f"(?:cdla|data {LICENSE_WORD} agreement) permissive",
    ),
    Rule(
        "cdla-sharing",
        NAME,
        "sharing",
        f"(?:cdla|data {LICENSE_WORD} agreement) sharing",
    ),
    Rule("c-uda-1.0", NAME, "computational", "computational use of data agreement"),
    Rule("ogl", FAMILY, "government", f"open government {LICENSE_WORD}"),
    Rule(
        "ogl-uk-3.0",
        NAME,
        "government ogl",
        f"(?:open government {LICENSE_WORD}|ogl uk) {V}3 0",
    ),
    Rule("ogl-canada", NAME, "canada", f"open government {LICENSE_WORD} canada"),
    Rule("opl-uk", NAME, "parliament", f"open parliament {LICENSE_WORD}"),
    Rule("etalab", NAME, "ouverte etalab", "licence ouverte|etalab 2 0"),
    Rule(
        "dl-de", NAME, "datenlizenz dl", "datenlizenz deutschland|dl de (?:by|zero) 2 0"
    ),
    Rule(
        "nlod", NAME, "norwegian", f"norwegian {LICENSE_WORD} for open government data"
    ),
    Rule("iodl", NAME, "italian", f"italian open data {LICENSE_WORD}"),
    Rule("ofl", NAME, "font ofl", f"open font {LICENSE_WORD}|ofl 1 [01]"),
    Rule("ubuntu-font", NAME, "ubuntu", f"ubuntu font {LICENSE_WORD}"),
    Rule("lal", NAME, "art", f"free art {LICENSE_WORD}|licence art libre"),
    Rule("opubl", NAME, "publication", f"open publication {LICENSE_WORD}"),
    Rule("open-game", NAME, "game", f"open game {LICENSE_WORD}"),
    Rule("gutenberg", NAME, "gutenberg", f"project gutenberg (?:tm )?{LICENSE_WORD}"),
    Rule("crown-copyright", FAMILY, "crown", "crown copyright"),
)

_RESTRICTED_RULES = (
    Rule("sspl-1.0", NAME, "server sspl", f"server side public {LICENSE_WORD}|sspl"),
    Rule("busl-1.1", NAME, "business busl", f"business source {LICENSE_WORD}|busl 1 1"),
    Rule("elastic-2.0", NAME, "elastic", f"elastic {LICENSE_WORD}"),
    Rule("fsl", NAME, "functional", f"functional source {LICENSE_WORD}"),
    Rule("commons-clause", NAME, "clause", "commons clause"),
    Rule("polyform-noncommercial", NAME, "polyform", f"polyform {NC}"),
    Rule("polyform-shield", NAME, "polyform", "polyform shield"),
    Rule("polyform-small-business", NAME, "polyform", "polyform small business"),
    Rule("hippocratic", NAME, "hippocratic", f"hippocratic {LICENSE_WORD}"),
    Rule("openrail", NAME, "rail openrail", f"open ?rail (?:m|{LICENSE_WORD})"),
    Rule("reserved", FAMILY, "vorbehalten", "alle rechte vorbehalten"),
    Rule("reserved", FAMILY, "droits", "tous droits r(?:é|e)serv(?:é|e)s"),
    Rule("reserved", FAMILY, "derechos", "todos los derechos reservados"),
    Rule("reserved", FAMILY, "direitos", "todos os direitos reservados"),
    Rule("reserved", FAMILY, "riservati", "tutti i diritti (?:sono )?riservati"),
    Rule("reserved", FAMILY, "voorbehouden", "alle rechten voorbehouden"),
    Rule("reserved", FAMILY, "wszelkie", "wszelkie prawa zastrzeżone"),
    Rule("reserved", FAMILY, "vyhrazena", "všechna práva vyhrazena"),
    Rule("proprietary", FAMILY, "proprietary", "proprietary and confidential"),
    Rule("proprietary", FAMILY, "proprietary", "confidential and proprietary"),
    Rule("proprietary", FAMILY, "agreement", f"end user {LICENSE_WORD} agreement"),
    Rule("proprietary", FAMILY, "sold", f"is {LICENSE_WORD}d not sold"),
    Rule("no-copying", FAMILY, "reproduced", f"no part of this{GAP} may be reproduced"),
    Rule("no-copying", FAMILY, "copying", f"unauthori[sz]ed copying{GAP} prohibited"),
    Rule("no-copying", FAMILY, "rewritten", "may not be published broadcast rewritten"),
    Rule("no-copying", HINT, "redistribution", "not for redistribution"),
    Rule(
        "non-commercial",
        HINT,
        "commercial noncommercial",
        f"{NC} (?:use|purposes) only",
    ),
    Rule("non-commercial", HINT, "personal", "for personal use only"),
    Rule(
        "research-only",
        HINT,
        "research",
        "for (?:academic )?research (?:use|purposes) only",
    ),
    Rule(
        "no-training", FAMILY, "train", "not be used to train (?:ai|artificial|machine)"
    ),
    Rule(
        "no-training",
        FAMILY,
        "mining",
        "text and data mining (?:is prohibited|reserved)",
    ),
)

RULES = (
    *PINNED_RULES,
    *_GNU_RULES,
    *_CREATIVE_COMMONS_RULES,
    *_PUBLIC_DOMAIN_RULES,
    *_PERMISSIVE_RULES,
    *_RECIPROCAL_RULES,
    *_DATA_AND_CONTENT_RULES,
    *_RESTRICTED_RULES,
)
