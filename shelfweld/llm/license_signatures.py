"""Signatures used by the ``licenses`` module to detect licenses.

Patterns are matched on word boundaries against normalized text: A-Z is lowercased and each run of ASCII punctuation
and whitespace is replaced by one space, so ``GPL-2.0+`` becomes ``gpl 2 0``. Every match contains the signature's
keyword, so the pattern only needs to run on texts with that keyword. Labels follow SPDX identifiers, in lowercase.
"""

from __future__ import annotations

from enum import IntEnum
from typing import NamedTuple


class MatchKind(IntEnum):
    """Match types in ascending priority. ``DECOY`` marks a known false positive and suppresses overlapping matches."""

    MENTION = 1
    NAME = 2
    ADDRESS = 3
    NOTICE = 4
    DECOY = 5


class Signature(NamedTuple):
    kind: MatchKind
    label: str
    keyword: str
    pattern: str


# Confidence that the text is covered by the license, by match kind.
CONFIDENCE = {
    MatchKind.MENTION: 0.5,
    MatchKind.NAME: 0.7,
    MatchKind.ADDRESS: 0.8,
    MatchKind.NOTICE: 0.95,
}

# Phrases that are always reported under their label, regardless of overlapping matches.
BASE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

LICENSE = "licen[cs]e"
VERSION_PREFIX = "(?:version |ver |v ?)?"
LICENSED_UNDER = "(?:licen[cs]ed|released|distributed|published|available|provided) under (?:the terms of )?(?:the |an? )?"
BY_FSF = "as published by the free software foundation"
OR_LATER = "or (?:at your option )?(?:any )?later(?: version)?"
GPL = f"(?:gnu )?general public {LICENSE}"
LGPL = f"(?:gnu )?(?:lesser|library) general public {LICENSE}"
AGPL = f"(?:gnu )?affero general public {LICENSE}"
GFDL = f"(?:gnu )?free documentation {LICENSE}"
CC_BY = "creative commons attribution"
NC = "non ?commercial"
SA = "share ?alike"
ND = "no ?deriv(?:atives|ative works|s)"
CC_SITE = "creativecommons org licenses"
OSI_SITE = "opensource org licenses?"
SPDX = "spdx license identifier"

# Each entry is a (label, keyword, pattern) tuple.
_MENTIONS = [
    ("afl", "academic free", f"academic free {LICENSE}"),
    ("agpl", "affero", AGPL),
    ("agpl", "agpl", "(?:gnu )?agpl"),
    ("apache", "apache", f"apache (?:software )?{LICENSE}"),
    ("apsl", "apple public", f"apple public source {LICENSE}"),
    ("artistic", "artistic licen", f"perl artistic {LICENSE}"),
    ("bsd", "bsd", f"bsd (?:style |like )?{LICENSE}d?"),
    ("cc", "creative commons", f"creative commons(?: {LICENSE})?"),
    ("cc-by", "creative commons", CC_BY),
    ("cc-by", "cc by", f"cc by {LICENSE}d?"),
    ("cc-by-nc", "cc by nc", "cc by nc"),
    ("cc-by-nc", "creative commons", f"{CC_BY} {NC}"),
    ("cc-by-nc-nd", "cc by nc nd", "cc by nc nd"),
    ("cc-by-nc-nd", "creative commons", f"{CC_BY} {NC} {ND}"),
    ("cc-by-nc-sa", "cc by nc sa", "cc by nc sa"),
    ("cc-by-nc-sa", "creative commons", f"{CC_BY} {NC} {SA}"),
    ("cc-by-nd", "cc by nd", "cc by nd"),
    ("cc-by-nd", "creative commons", f"{CC_BY} {ND}"),
    ("cc-by-sa", "cc by sa", "cc by sa"),
    ("cc-by-sa", "creative commons", f"{CC_BY} {SA}"),
    ("cddl", "common development", f"common development and distribution {LICENSE}"),
    ("cecill", "cecill", f"{LICENSE} cecill|cecill {LICENSE}"),
    ("cern-ohl", "cern", f"cern (?:ohl|open hardware {LICENSE})"),
    ("epl", "eclipse public", f"eclipse public {LICENSE}"),
    ("eula", "end user licen", f"end user {LICENSE} agreement"),
    ("eupl", "european union public", f"european union public {LICENSE}"),
    ("gfdl", "free documentation", GFDL),
    ("gfdl", "gfdl", "gfdl"),
    ("gpl", "general public", GPL),
    ("gpl", "gpl", f"gnu gpl|gpl {LICENSE}d?"),
    ("lgpl", "general public", LGPL),
    ("lgpl", "lgpl", "(?:gnu )?lgpl"),
    ("lppl", "latex project", f"latex project public {LICENSE}"),
    ("mit", "mit licen", f"mit {LICENSE}d?"),
    ("mit", "mit style", f"mit style {LICENSE}"),
    ("mpl", "mozilla public", f"mozilla public {LICENSE}"),
    ("ofl", "open font", f"(?:sil )?open font {LICENSE}"),
    ("ogl", "open government", f"open government {LICENSE}"),
    ("osl", "open software", f"open software {LICENSE}"),
]

_NAMES = [
    ("0bsd", "bsd", "0bsd|zero clause bsd|bsd zero clause"),
    ("afl-2.1", "academic free", f"academic free {LICENSE} {VERSION_PREFIX}2 1"),
    (
        "afl-3.0",
        "academic free",
        f"academic free {LICENSE} (?:afl )?{VERSION_PREFIX}3 0",
    ),
    ("agpl-3.0", "affero", f"{AGPL} (?:agpl )?{VERSION_PREFIX}3(?: 0)?"),
    ("agpl-3.0", "agpl", f"(?:gnu )?agpl ?{VERSION_PREFIX}3(?: 0)?"),
    (
        "agpl-3.0-or-later",
        "agpl",
        f"(?:gnu )?agpl ?{VERSION_PREFIX}3(?: 0)? {OR_LATER}",
    ),
    ("apache-1.1", "apache", f"apache (?:software )?{LICENSE} {VERSION_PREFIX}1 1"),
    (
        "apache-2.0",
        "apache",
        f"apache (?:software )?{LICENSE} {VERSION_PREFIX}2(?: 0)?",
    ),
    ("apache-2.0", "apache", f"apache {VERSION_PREFIX}2(?: 0)? {LICENSE}d?"),
    ("apsl-2.0", "apple public", f"apple public source {LICENSE} {VERSION_PREFIX}2 0"),
    ("artistic-1.0", "artistic licen", f"artistic {LICENSE} {VERSION_PREFIX}1 0"),
    ("artistic-2.0", "artistic licen", f"artistic {LICENSE} {VERSION_PREFIX}2 0"),
    ("beerware", "ware licen", f"beer ?ware {LICENSE}"),
    ("blueoak-1.0.0", "blue oak", f"blue oak model {LICENSE}"),
    ("bsd-2-clause", "bsd", "bsd (?:2|two) clause|(?:2|two) clause bsd"),
    ("bsd-2-clause", "bsd licen", f"(?:simplified |free)bsd {LICENSE}"),
    ("bsd-3-clause", "bsd", "bsd (?:3|three) clause|(?:3|three) clause bsd"),
    ("bsd-3-clause", "bsd licen", f"(?:new|modified|revised) bsd {LICENSE}"),
    ("bsd-3-clause-clear", "bsd", f"bsd 3 clause clear|clear bsd {LICENSE}"),
    (
        "bsd-4-clause",
        "bsd",
        f"bsd (?:4|four) clause|(?:4|four) clause bsd|original bsd {LICENSE}",
    ),
    ("bsl-1.0", "boost software", f"boost software {LICENSE}(?: {VERSION_PREFIX}1 0)?"),
    (
        "busl-1.1",
        "business source",
        f"business source {LICENSE}(?: {VERSION_PREFIX}1 1)?",
    ),
    ("cc-by-2.0", "cc by", "cc by 2 0"),
    ("cc-by-2.5", "cc by", "cc by 2 5"),
    ("cc-by-3.0", "cc by", "cc by 3 0"),
    ("cc-by-3.0", "creative commons", f"{CC_BY} (?:{LICENSE} )?3 0"),
    ("cc-by-4.0", "cc by", "cc by 4 0"),
    ("cc-by-4.0", "creative commons", f"{CC_BY} (?:{LICENSE} )?4 0"),
    ("cc-by-4.0", "namensnennung", "namensnennung 4 0 international"),
    (
        "cc-by-4.0",
        "4 0 internacional",
        "(?:atribución|reconocimiento) 4 0 internacional",
    ),
    ("cc-by-nc-2.0", "cc by nc", "cc by nc 2 0"),
    ("cc-by-nc-3.0", "cc by nc", "cc by nc 3 0"),
    ("cc-by-nc-3.0", "creative commons", f"{CC_BY} {NC} 3 0"),
    ("cc-by-nc-4.0", "cc by nc", "cc by nc 4 0"),
    ("cc-by-nc-4.0", "creative commons", f"{CC_BY} {NC} 4 0"),
    ("cc-by-nc-4.0", "namensnennung", "namensnennung nicht ?kommerziell 4 0"),
    (
        "cc-by-nc-4.0",
        "utilisation commerciale",
        "attribution pas d[ ’]utilisation commerciale 4 0",
    ),
    ("cc-by-nc-nd-3.0", "cc by nc nd", "cc by nc nd 3 0"),
    ("cc-by-nc-nd-3.0", "creative commons", f"{CC_BY} {NC} {ND} 3 0"),
    ("cc-by-nc-nd-4.0", "cc by nc nd", "cc by nc nd 4 0"),
    ("cc-by-nc-nd-4.0", "creative commons", f"{CC_BY} {NC} {ND} 4 0"),
    ("cc-by-nc-sa-3.0", "cc by nc sa", "cc by nc sa 3 0"),
    ("cc-by-nc-sa-3.0", "creative commons", f"{CC_BY} {NC} {SA} 3 0"),
    ("cc-by-nc-sa-4.0", "cc by nc sa", "cc by nc sa 4 0"),
    ("cc-by-nc-sa-4.0", "creative commons", f"{CC_BY} {NC} {SA} 4 0"),
    ("cc-by-nd-3.0", "cc by nd", "cc by nd 3 0"),
    ("cc-by-nd-3.0", "creative commons", f"{CC_BY} {ND} 3 0"),
    ("cc-by-nd-4.0", "cc by nd", "cc by nd 4 0"),
    ("cc-by-nd-4.0", "creative commons", f"{CC_BY} {ND} 4 0"),
    ("cc-by-sa-2.0", "cc by sa", "cc by sa 2 0"),
    ("cc-by-sa-2.5", "cc by sa", "cc by sa 2 5"),
    ("cc-by-sa-3.0", "cc by sa", "cc by sa 3 0"),
    ("cc-by-sa-3.0", "creative commons", f"{CC_BY} {SA} (?:{LICENSE} )?3 0"),
    ("cc-by-sa-4.0", "cc by sa", "cc by sa 4 0"),
    ("cc-by-sa-4.0", "creative commons", f"{CC_BY} {SA} (?:{LICENSE} )?4 0"),
    (
        "cc-by-sa-4.0",
        "namensnennung",
        "namensnennung weitergabe unter gleichen bedingungen 4 0",
    ),
    (
        "cc-by-sa-4.0",
        "mêmes conditions",
        "attribution partage dans les mêmes conditions 4 0",
    ),
    ("cc-by-sa-4.0", "igual 4 0", "(?:atribución|reconocimiento) compartir ?igual 4 0"),
    ("cc0-1.0", "cc0", f"cc0 (?:1 0|{LICENSE}d?|public domain)"),
    ("cc0-1.0", "creative commons", "creative commons (?:zero|cc0)"),
    ("cddl-1.0", "cddl", f"cddl {VERSION_PREFIX}1 0"),
    ("cddl-1.1", "cddl", f"cddl {VERSION_PREFIX}1 1"),
    (
        "cdla-permissive",
        "community data",
        f"community data {LICENSE} agreement permissive",
    ),
    ("cdla-sharing", "community data", f"community data {LICENSE} agreement sharing"),
    ("cecill-2.1", "cecill", f"cecill {VERSION_PREFIX}2 1"),
    ("cecill-b", "cecill", "cecill b"),
    ("cecill-c", "cecill", "cecill c"),
    ("cpal-1.0", "common public", f"common public attribution {LICENSE}"),
    ("cpl-1.0", "common public", f"common public {LICENSE}(?: {VERSION_PREFIX}1 0)?"),
    (
        "dl-de-by-2.0",
        "datenlizenz",
        f"datenlizenz deutschland namensnennung {VERSION_PREFIX}2 0",
    ),
    (
        "dl-de-zero-2.0",
        "datenlizenz",
        f"datenlizenz deutschland zero {VERSION_PREFIX}2 0",
    ),
    (
        "ecl-2.0",
        "educational community",
        f"educational community {LICENSE} {VERSION_PREFIX}2 0",
    ),
    ("elastic-2.0", "elastic licen", f"elastic {LICENSE} {VERSION_PREFIX}2(?: 0)?"),
    (
        "epl-1.0",
        "eclipse public",
        f"eclipse public {LICENSE} (?:epl )?{VERSION_PREFIX}1 0",
    ),
    (
        "epl-2.0",
        "eclipse public",
        f"eclipse public {LICENSE} (?:epl )?{VERSION_PREFIX}2 0",
    ),
    (
        "etalab-2.0",
        "licence ouverte",
        f"licence ouverte (?:open licence |etalab )?{VERSION_PREFIX}2 0",
    ),
    ("eupl-1.1", "eupl", f"eupl {VERSION_PREFIX}1 1"),
    ("eupl-1.2", "eupl", f"eupl {VERSION_PREFIX}1 2"),
    ("ftl", "freetype", f"freetype (?:project )?{LICENSE}"),
    ("gfdl-1.2", "free documentation", f"{GFDL} {VERSION_PREFIX}1 2"),
    ("gfdl-1.3", "free documentation", f"{GFDL} {VERSION_PREFIX}1 3"),
    ("gpl-1.0", "general public", f"{GPL} (?:gpl )?{VERSION_PREFIX}1(?: 0)?"),
    ("gpl-2.0", "general public", f"{GPL} (?:gpl )?{VERSION_PREFIX}2(?: 0)?"),
    ("gpl-2.0", "gpl", f"(?:gnu )?gpl ?{VERSION_PREFIX}2(?: 0)?"),
    (
        "gpl-2.0-or-later",
        "general public",
        f"{GPL} {VERSION_PREFIX}2(?: 0)? {OR_LATER}",
    ),
    ("gpl-2.0-or-later", "gpl", f"(?:gnu )?gpl ?{VERSION_PREFIX}2(?: 0)? {OR_LATER}"),
    ("gpl-3.0", "general public", f"{GPL} (?:gpl )?{VERSION_PREFIX}3(?: 0)?"),
    ("gpl-3.0", "gpl", f"(?:gnu )?gpl ?{VERSION_PREFIX}3(?: 0)?"),
    (
        "gpl-3.0-or-later",
        "general public",
        f"{GPL} {VERSION_PREFIX}3(?: 0)? {OR_LATER}",
    ),
    ("gpl-3.0-or-later", "gpl", f"(?:gnu )?gpl ?{VERSION_PREFIX}3(?: 0)? {OR_LATER}"),
    ("hippocratic", "hippocratic licen", f"hippocratic {LICENSE}"),
    ("ipl-1.0", "ibm public", f"ibm public {LICENSE}"),
    ("isc", "isc licen", f"isc {LICENSE}d?"),
    ("lal", "art li", f"licence art libre|free art {LICENSE}"),
    ("lgpl-2.0", "general public", f"{LGPL} (?:lgpl )?{VERSION_PREFIX}2(?: 0)?"),
    ("lgpl-2.1", "general public", f"{LGPL} (?:lgpl )?{VERSION_PREFIX}2 1"),
    ("lgpl-2.1", "lgpl", f"(?:gnu )?lgpl ?{VERSION_PREFIX}2 1"),
    ("lgpl-2.1-or-later", "lgpl", f"(?:gnu )?lgpl ?{VERSION_PREFIX}2 1 {OR_LATER}"),
    ("lgpl-3.0", "general public", f"{LGPL} (?:lgpl )?{VERSION_PREFIX}3(?: 0)?"),
    ("lgpl-3.0", "lgpl", f"(?:gnu )?lgpl ?{VERSION_PREFIX}3(?: 0)?"),
    (
        "lgpl-3.0-or-later",
        "general public",
        f"{LGPL} {VERSION_PREFIX}3(?: 0)? {OR_LATER}",
    ),
    (
        "lgpl-3.0-or-later",
        "lgpl",
        f"(?:gnu )?lgpl ?{VERSION_PREFIX}3(?: 0)? {OR_LATER}",
    ),
    (
        "lppl-1.3c",
        "latex project",
        f"latex project public {LICENSE} (?:either )?{VERSION_PREFIX}1 3c",
    ),
    ("mit", "expat licen", f"expat {LICENSE}"),
    ("mit-0", "mit no attribution", "mit no attribution"),
    (
        "mpl-1.1",
        "mozilla public",
        f"mozilla public {LICENSE} (?:mpl )?{VERSION_PREFIX}1 1",
    ),
    (
        "mpl-2.0",
        "mozilla public",
        f"mozilla public {LICENSE} (?:mpl )?{VERSION_PREFIX}2(?: 0)?",
    ),
    ("mpl-2.0", "mpl 2 0", "mpl 2 0"),
    ("ms-pl", "microsoft public", f"microsoft public {LICENSE}"),
    ("ms-rl", "microsoft reciprocal", f"microsoft reciprocal {LICENSE}"),
    (
        "mulanpsl-2.0",
        "mulan",
        f"mulan ?(?:psl|permissive software {LICENSE}) {VERSION_PREFIX}2",
    ),
    ("nasa-1.3", "nasa open source", "nasa open source agreement"),
    ("ncsa", "ncsa", f"ncsa open source {LICENSE}"),
    ("npl", "netscape public", f"netscape public {LICENSE}"),
    ("odbl-1.0", "odbl", "odbl"),
    ("odbl-1.0", "open database", f"open database {LICENSE}"),
    ("odc-by-1.0", "open data commons", f"open data commons attribution {LICENSE}"),
    (
        "ofl-1.1",
        "open font",
        f"(?:sil )?open font {LICENSE} (?:ofl )?{VERSION_PREFIX}1 1",
    ),
    ("ogl-canada-2.0", "open government", f"open government {LICENSE} canada"),
    (
        "ogl-uk-3.0",
        "open government",
        f"open government {LICENSE} {VERSION_PREFIX}3(?: 0)?",
    ),
    ("oldap", "openldap", f"openldap public {LICENSE}"),
    ("openrail", "rail", f"(?:creativeml |bigscience )?open ?rail(?: m)? {LICENSE}"),
    ("openssl", "openssl licen", f"openssl {LICENSE}"),
    ("opubl-1.0", "open publication", f"open publication {LICENSE}"),
    ("pddl-1.0", "domain dedication", f"public domain dedication and {LICENSE}"),
    (
        "php-3.01",
        "php licen",
        f"php {LICENSE} {VERSION_PREFIX}3 01|version 3 01 of the php {LICENSE}",
    ),
    ("polyform-noncommercial-1.0.0", "polyform", f"polyform {NC}"),
    ("polyform-small-business-1.0.0", "polyform", "polyform small business"),
    ("postgresql", "postgresql licen", f"postgresql {LICENSE}"),
    ("psf-2.0", "python software", f"python software foundation {LICENSE}"),
    ("qpl-1.0", "q public", f"q public {LICENSE}"),
    ("ruby", "ruby licen", f"ruby {LICENSE}"),
    ("sleepycat", "sleepycat", f"sleepycat (?:public )?{LICENSE}"),
    ("spl-1.0", "sun public", f"sun public {LICENSE}"),
    ("sspl-1.0", "server side public", f"server side public {LICENSE}"),
    ("unicode", "unicode", f"unicode (?:inc )?{LICENSE} (?:agreement|v3)"),
    ("unlicense", "unlicense", "the unlicense"),
    ("upl-1.0", "universal permissive", f"universal permissive {LICENSE}"),
    ("vim", "vim licen", f"vim {LICENSE}"),
    (
        "w3c",
        "w3c software",
        f"w3c software (?:and document )?(?:notice and )?{LICENSE}",
    ),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("x11", "x11 licen", f"x11 {LICENSE}"),
    ("zlib", "zlib", f"zlib (?:libpng )?{LICENSE}"),
    ("zpl-2.1", "zope public", f"zope public {LICENSE} (?:zpl )?{VERSION_PREFIX}2 1"),
]

_ADDRESSES = [
    ("agpl-3.0", "gnu org", "gnu org licenses agpl(?: 3 0)?"),
    ("apache-2.0", "apache org", "apache org licenses license 2 0"),
    ("bsd-2-clause", "opensource org", f"{OSI_SITE} bsd 2 clause"),
    ("bsd-3-clause", "opensource org", f"{OSI_SITE} bsd 3 clause"),
    ("bsl-1.0", "boost org", "boost org license 1 0 txt"),
    ("cc-by-3.0", "creativecommons", f"{CC_SITE} by 3 0"),
    ("cc-by-4.0", "creativecommons", f"{CC_SITE} by 4 0"),
    ("cc-by-nc-3.0", "creativecommons", f"{CC_SITE} by nc 3 0"),
    ("cc-by-nc-4.0", "creativecommons", f"{CC_SITE} by nc 4 0"),
    ("cc-by-nc-nd-3.0", "creativecommons", f"{CC_SITE} by nc nd 3 0"),
    ("cc-by-nc-nd-4.0", "creativecommons", f"{CC_SITE} by nc nd 4 0"),
    ("cc-by-nc-sa-3.0", "creativecommons", f"{CC_SITE} by nc sa 3 0"),
    ("cc-by-nc-sa-4.0", "creativecommons", f"{CC_SITE} by nc sa 4 0"),
    ("cc-by-nd-3.0", "creativecommons", f"{CC_SITE} by nd 3 0"),
    ("cc-by-nd-4.0", "creativecommons", f"{CC_SITE} by nd 4 0"),
    ("cc-by-sa-3.0", "creativecommons", f"{CC_SITE} by sa 3 0"),
    ("cc-by-sa-4.0", "creativecommons", f"{CC_SITE} by sa 4 0"),
    ("cc0-1.0", "creativecommons", "creativecommons org publicdomain zero 1 0"),
    ("epl-1.0", "eclipse org", "eclipse org legal epl v10"),
    ("epl-2.0", "eclipse org", "eclipse org legal epl (?:2 0|v20)"),
    ("gfdl", "gnu org", "gnu org (?:licenses|copyleft) fdl"),
    ("gpl-2.0", "gnu org", "gnu org licenses (?:old licenses )?gpl 2 0"),
    ("gpl-3.0", "gnu org", "gnu org licenses gpl 3 0"),
    ("isc", "opensource org", f"{OSI_SITE} isc"),
    ("lgpl-2.1", "gnu org", "gnu org licenses (?:old licenses )?lgpl 2 1"),
    ("lgpl-3.0", "gnu org", "gnu org licenses lgpl 3 0"),
    ("mit", "opensource org", f"{OSI_SITE} mit"),
    ("mpl-2.0", "mozilla org", "mozilla org (?:en us )?mpl 2 0"),
    ("odbl-1.0", "opendatacommons", "opendatacommons org licenses odbl"),
    ("ofl", "sil org", "scripts sil org ofl"),
    ("public-domain", "creativecommons", "creativecommons org publicdomain mark 1 0"),
    ("unlicense", "unlicense org", "unlicense org"),
]

_NOTICES = [
    (
        "agpl-3.0-or-later",
        "affero",
        f"{AGPL} (?:{BY_FSF} either )?version 3 (?:of the license )?{OR_LATER}",
    ),
    ("all-rights-reserved", "rights reserved", "all rights reserved"),
    ("all-rights-reserved", "rechte vorbehalten", "alle rechte vorbehalten"),
    ("all-rights-reserved", "tous droits", "tous droits r[eéÉ]serv[eéÉ]s"),
    (
        "all-rights-reserved",
        "los derechos",
        "todos los derechos reservados|reservados todos los derechos",
    ),
    ("all-rights-reserved", "i diritti", "tutti i diritti (?:sono )?riservati"),
    ("all-rights-reserved", "os direitos", "todos os direitos reservados"),
    ("all-rights-reserved", "rechten voorbehouden", "alle rechten voorbehouden"),
    (
        "apache-2.0",
        "apache",
        f"{LICENSED_UNDER}apache (?:{LICENSE} )?{VERSION_PREFIX}2(?: 0)?",
    ),
    (
        "apache-2.0",
        "apache",
        "licensed to the apache software foundation asf under one or more contributor",
    ),
    ("apache-2.0", "spdx", f"{SPDX} apache 2 0"),
    ("beerware", "buy me a beer", "you can buy me a beer in return"),
    (
        "bsd",
        "binary forms",
        "redistribution and use in source and binary forms with or without modification",
    ),
    ("bsd-2-clause", "spdx", f"{SPDX} bsd 2 clause"),
    (
        "bsd-3-clause",
        "endorse or promote",
        r"neither the names? of (?:\S+ ){1,20}?may be used to endorse or promote",
    ),
    ("bsd-3-clause", "spdx", f"{SPDX} bsd 3 clause(?! clear)"),
    (
        "bsd-4-clause",
        "advertising materials",
        "all advertising materials mentioning features or use of this software",
    ),
    (
        "bsl-1.0",
        "person or organization",
        "free of charge to any person or organization obtaining a copy",
    ),
    ("cc-by-4.0", "cc by", f"{LICENSED_UNDER}cc by 4 0"),
    ("cc-by-nc-4.0", "cc by nc", f"{LICENSED_UNDER}cc by nc 4 0"),
    ("cc-by-sa-4.0", "cc by sa", f"{LICENSED_UNDER}cc by sa 4 0"),
    (
        "cc0-1.0",
        "waived all copyright",
        "waived all copyright and related or neighbou?ring rights",
    ),
    ("cc0-1.0", "spdx", f"{SPDX} cc0 1 0"),
    (
        "fsfap",
        "without royalty",
        "are permitted in any medium without royalty provided the copyright notice",
    ),
    ("gfdl", "invariant sections", "with no invariant sections no front cover texts"),
    (
        "gpl-2.0",
        "free software foundation",
        f"gnu general public {LICENSE} version 2 (?:only )?{BY_FSF}",
    ),
    ("gpl-2.0", "spdx", f"{SPDX} gpl 2 0(?: only)?"),
    (
        "gpl-2.0-or-later",
        "either version 2",
        f"{GPL} {BY_FSF} either version 2 (?:of the license )?{OR_LATER}",
    ),
    ("gpl-2.0-or-later", "spdx", f"{SPDX} gpl 2 0 or later"),
    (
        "gpl-3.0",
        "general public",
        f"{LICENSED_UNDER}{GPL} {VERSION_PREFIX}3(?!(?: 0)? {OR_LATER})",
    ),
    ("gpl-3.0", "spdx", f"{SPDX} gpl 3 0(?: only)?"),
    (
        "gpl-3.0-or-later",
        "either version 3",
        f"{GPL} {BY_FSF} either version 3 (?:of the license )?{OR_LATER}",
    ),
    ("gpl-3.0-or-later", "spdx", f"{SPDX} gpl 3 0 or later"),
    (
        "isc",
        "without fee",
        "for any purpose with or without fee is hereby granted provided that the above",
    ),
    ("isc", "spdx", f"{SPDX} isc"),
    ("json", "good not evil", "the software shall be used for good not evil"),
    (
        "lgpl-2.0-or-later",
        "either version 2",
        f"{LGPL} {BY_FSF} either version 2 (?:of the license )?{OR_LATER}",
    ),
    (
        "lgpl-2.1-or-later",
        "either version 2",
        f"{LGPL} {BY_FSF} either version 2 1 (?:of the license )?{OR_LATER}",
    ),
    (
        "lgpl-3.0-or-later",
        "either version 3",
        f"{LGPL} {BY_FSF} either version 3 (?:of the license )?{OR_LATER}",
    ),
    ("mit", "mit licen", f"{LICENSED_UNDER}mit {LICENSE}"),
    (
        "mit",
        "person obtaining",
        "permission is hereby granted free of charge to any person obtaining a copy of this",
    ),
    (
        "mit",
        "substantial portions",
        "this permission notice shall be included in all copies or substantial portions",
    ),
    ("mit", "spdx", f"{SPDX} mit(?! 0 )"),
    (
        "mpl-2.0",
        "source code form",
        "this source code form is subject to the terms of the mozilla public license",
    ),
    ("mpl-2.0", "spdx", f"{SPDX} mpl 2 0"),
    (
        "no-ai-training",
        "be used",
        "(?:may|must) not be used (?:to train|for training) (?:ai|machine learning)",
    ),
    (
        "no-ai-training",
        "data mining",
        "rights (?:including )?(?:those )?for text and data mining",
    ),
    (
        "no-redistribution",
        "no part of this",
        r"no part of this \S+ may be (?:reproduced|copied|transmitted)",
    ),
    (
        "no-redistribution",
        "broadcast rewritten",
        "may not be published broadcast rewritten or redistributed",
    ),
    (
        "non-commercial",
        "commercial",
        f"for (?:personal (?:and )?)?{NC} (?:use|purposes) only",
    ),
    (
        "proprietary",
        "confidential",
        "proprietary and confidential|confidential and proprietary",
    ),
    (
        "proprietary",
        "copying of this",
        r"unauthori[sz]ed copying of this \S+ (?:via any medium )?is strictly",
    ),
    (
        "public-domain",
        "public domain",
        "(?:released|placed|dedicated) (?:in|into|to) the public domain",
    ),
    (
        "public-domain",
        "public domain",
        "this (?:work|file|text|code|image) is in the public domain",
    ),
    (
        "unlicense",
        "unencumbered",
        "free and unencumbered software released into the public domain",
    ),
    ("unlicense", "spdx", f"{SPDX} unlicense"),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
]

_DECOYS = [
    (
        "denial",
        "ed under",
        r"(?:not|never|no longer) (?:licen[cs]ed|released|distributed) under (?:the |an? )?\S+",
    ),
    ("comparison", "compatible with", r"(?:in)?compatible with (?:the )?\S+"),
    ("comparison", "gpl compatible", "a?l?gpl compatible"),
    (
        "organization",
        "creative commons",
        "creative commons (?:corporation|community|global network|summit)",
    ),
]

SIGNATURES = tuple(
    Signature(kind, *entry)
    for kind, entries in zip(
        MatchKind, (_MENTIONS, _NAMES, _ADDRESSES, _NOTICES, _DECOYS), strict=True
    )
    for entry in entries
)
