"""Rules that recognise licenses in text.

The rules read text reduced to lower-case words with single spaces, so "Apache
License, Version 2.0" is "apache license version 2 0". A license is known by
its names and abbreviations, by its SPDX identifier, and by sentences of its own
text. The forms below turn each name and identifier into several rules.
"""

from __future__ import annotations

import re

#: What may stand between the name of a GNU license and its version.
VERSION = r"(?:as published by the free software foundation (?:either )?)?(?:version |v )?"
#: The same for abbreviations: "gplv3", "gpl 3".
SHORT_VERSION = r"(?: version | v | v|v| )?"

#: Label, a word (or its beginning) that every alternative of the pattern contains, and the pattern of the name. Longer names stand
#: before shorter ones that they contain.
LICENSES = [
    ("apache-2.0", "apache", r"apache (?:software )?(?:license )?(?:version |v )?(?:2 0|2|v2)(?: license)?"),
    ("apache-1.1", "apache", r"apache (?:software )?(?:license )?(?:version |v )?1 1"),
    ("apache", "apache", r"apache (?:software )?license"),
    ("mit-0", "mit", r"mit no attribution(?: license)?"),
    ("mit", "mit", r"mit license"),
    ("mit", "expat", r"expat license"),
    ("mit", "x11", r"(?:mit )?x11 license"),
    ("agpl-3.0", "affero", rf"(?:gnu )?affero general public license {VERSION}(?:3|v3)(?: 0)?"),
    ("agpl", "affero", r"(?:gnu )?affero general public license"),
    ("lgpl-3.0", "lesser", rf"(?:gnu )?lesser general public license {VERSION}(?:3|v3)(?: 0)?"),
    ("lgpl-2.1", "lesser", rf"(?:gnu )?lesser general public license {VERSION}(?:2 1|v2 1)"),
    ("lgpl", "lesser", r"(?:gnu )?lesser general public license"),
    ("lgpl-2.0", "library", rf"(?:gnu )?library general public license {VERSION}(?:2|v2)(?: 0)?"),
    ("lgpl", "library", r"(?:gnu )?library general public license"),
    ("gpl-3.0", "general", rf"(?:gnu )?general public license {VERSION}(?:3|v3)(?: 0)?"),
    ("gpl-2.0", "general", rf"(?:gnu )?general public license {VERSION}(?:2|v2)(?: 0)?"),
    ("gpl", "general", r"(?:gnu )?general public license"),
    ("agpl-3.0", "agpl", rf"(?:gnu )?agpl{SHORT_VERSION}3(?: 0)?"),
    ("agpl", "agpl", r"(?:gnu )?agpl"),
    ("lgpl-3.0", "lgpl", rf"(?:gnu )?lgpl{SHORT_VERSION}3(?: 0)?"),
    ("lgpl-2.1", "lgpl", rf"(?:gnu )?lgpl{SHORT_VERSION}2 1"),
    ("lgpl-2.0", "lgpl", rf"(?:gnu )?lgpl{SHORT_VERSION}2(?: 0)?"),
    ("lgpl", "lgpl", r"(?:gnu )?lgpl"),
    ("gpl-3.0", "gpl", rf"(?:gnu )?gpl{SHORT_VERSION}3(?: 0)?"),
    ("gpl-2.0", "gpl", rf"(?:gnu )?gpl{SHORT_VERSION}2(?: 0)?"),
    ("gpl", "gpl", r"(?:gnu )?gpl"),
    ("mpl-2.0", "mpl", rf"mpl{SHORT_VERSION}2(?: 0)?"),
    ("gfdl", "documentation", r"(?:gnu )?free documentation license"),
    ("gfdl", "gfdl", r"(?:gnu )?gfdl"),
    ("bsd-4-clause", "bsd", r"(?:4|four) clause bsd(?: license)?|bsd (?:4|four) clause(?: license)?"),
    ("bsd-3-clause", "bsd", r"(?:3|three) clause bsd(?: license)?|bsd (?:3|three) clause(?: license)?|(?:new|modified|revised) bsd license"),
    ("bsd-2-clause", "bsd", r"(?:2|two) clause bsd(?: license)?|bsd (?:2|two) clause(?: license)?|(?:simplified|freebsd) bsd license"),
    ("0bsd", "bsd", r"(?:zero|0) clause bsd(?: license)?|bsd zero clause(?: license)?"),
    ("bsd", "bsd", r"bsd (?:style )?license"),
    ("mpl-2.0", "mozilla", r"mozilla public license (?:version |v )?2(?: 0)?"),
    ("mpl-1.1", "mozilla", r"mozilla public license (?:version |v )?1 1"),
    ("mpl", "mozilla", r"mozilla public license"),
    ("epl-2.0", "eclipse", r"eclipse public license (?:version |v )?2(?: 0)?"),
    ("epl-1.0", "eclipse", r"eclipse public license (?:version |v )?1(?: 0)?"),
    ("epl", "eclipse", r"eclipse public license"),
    ("cddl", "distribution", r"common development and distribution license"),
    ("cpl-1.0", "common", r"common public license"),
    ("eupl", "european", r"european union public licen[cs]e"),
    ("isc", "isc", r"isc license"),
    ("zlib", "zlib", r"zlib(?: libpng)? license"),
    ("bsl-1.0", "boost", r"boost software license"),
    ("busl-1.1", "business", r"business source license"),
    ("sspl-1.0", "server", r"server side public license"),
    ("elastic-2.0", "elastic", r"elastic license"),
    ("artistic-2.0", "artistic", r"artistic license (?:version |v )?2(?: 0)?"),
    ("artistic", "artistic", r"artistic license"),
    ("unlicense", "unlicense", r"(?:the )?unlicense"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("psf-2.0", "python", r"python software foundation license"),
    ("psf-2.0", "psf", r"psf license"),
    ("php", "php", r"php license"),
    ("ruby", "ruby", r"ruby license"),
    ("openssl", "openssl", r"openssl license"),
    ("postgresql", "postgresql", r"postgresql license"),
    ("ofl-1.1", "font", r"(?:sil )?open font license"),
    ("odbl-1.0", "database", r"open database license"),
    ("odc-by", "data", r"open data commons attribution license"),
    ("ncsa", "illinois", r"university of illinois ncsa open source license"),
    ("afl-3.0", "academic", r"academic free license"),
    ("osl-3.0", "open", r"open software license"),
    ("ms-pl", "microsoft", r"microsoft public license"),
    ("ms-rl", "microsoft", r"microsoft reciprocal license"),
    ("vim", "vim", r"vim license"),
    ("cc0-1.0", "cc0", r"cc0(?: 1 0)?(?: universal)?"),
    ("cc-by-nc-nd", "cc", r"cc (?:by|attribution) (?:nc|non ?commercial) (?:nd|no ?deriv\w*)(?: [1-4] \d)?"),
    ("cc-by-nc-nd", "commons", r"creative commons (?:by|attribution) (?:nc|non ?commercial) (?:nd|no ?deriv\w*)(?: [1-4] \d)?"),
    ("cc-by-nc-sa", "cc", r"cc (?:by|attribution) (?:nc|non ?commercial) (?:sa|share ?alike)(?: [1-4] \d)?"),
    ("cc-by-nc-sa", "commons", r"creative commons (?:by|attribution) (?:nc|non ?commercial) (?:sa|share ?alike)(?: [1-4] \d)?"),
    ("cc-by-nc", "cc", r"cc (?:by|attribution) (?:nc|non ?commercial)(?: [1-4] \d)?"),
    ("cc-by-nc", "commons", r"creative commons (?:by|attribution) (?:nc|non ?commercial)(?: [1-4] \d)?"),
    ("cc-by-nd", "cc", r"cc (?:by|attribution) (?:nd|no ?deriv\w*)(?: [1-4] \d)?"),
    ("cc-by-nd", "commons", r"creative commons (?:by|attribution) (?:nd|no ?deriv\w*)(?: [1-4] \d)?"),
    ("cc-by-sa", "cc", r"cc (?:by|attribution) (?:sa|share ?alike)(?: [1-4] \d)?"),
    ("cc-by-sa", "commons", r"creative commons (?:by|attribution) (?:sa|share ?alike)(?: [1-4] \d)?"),
    ("cc-by", "cc", r"cc (?:by|attribution)(?: [1-4] \d)?"),
    ("cc-by", "commons", r"creative commons (?:by|attribution)(?: [1-4] \d)?"),
    ("public-domain", "domain", r"(?:in|into|to) the public domain"),
    ("proprietary", "proprietary", r"proprietary and confidential"),
    ("all-rights-reserved", "reserved", r"all rights reserved"),
]

#: Label, a word that the sentence contains, and a sentence that the license's own text has.
SENTENCES = [
    ("mit-0", "hereby", r"permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so the software is provided"),
    ("ncsa", "hereby", r"permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal with the software"),
    ("ofl-1.1", "hereby", r"permission is hereby granted free of charge to any person obtaining a copy of the font software"),
    ("bsl-1.0", "hereby", r"permission is hereby granted free of charge to any person or organization obtaining a copy"),
    ("mit", "hereby", r"permission is hereby granted free of charge"),
    ("0bsd", "hereby", r"permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted the software is provided"),
    ("isc", "hereby", r"permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted"),
    ("postgresql", "hereby", r"permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted"),
    ("bsd", "redistribution", r"redistribution and use in source and binary forms"),
    ("bsd-3-clause", "endorse", r"names of (?:its|the) contributors may (?:not )?be used to endorse or promote products"),
    ("bsd-4-clause", "acknowledgement", r"all advertising materials mentioning features or use of this software must display the following acknowledgement"),
    ("apache-2.0", "reproduction", r"terms and conditions for use reproduction and distribution"),
    ("gpl-3.0", "copyleft", r"the gnu general public license is a free copyleft license for software and other kinds of works"),
    ("agpl-3.0", "copyleft", r"the gnu affero general public license is a free copyleft license for software and other kinds of works"),
    ("gpl-2.0", "guarantee", r"the gnu general public license is intended to guarantee your freedom to share and change free software"),
    ("unlicense", "unencumbered", r"this is free and unencumbered software released into the public domain"),
    ("zlib", "liable", r"in no event will the authors be held liable for any damages arising from the use of this software"),
    ("wtfpl", "want", r"do what the fuck you want to public license"),
]

#: SPDX identifiers. Their label is the identifier without "only" and "or later".
IDENTIFIERS = """
0BSD AAL AFL-1.1 AFL-1.2 AFL-2.0 AFL-2.1 AFL-3.0 AGPL-1.0-only AGPL-1.0-or-later AGPL-3.0 AGPL-3.0-only
AGPL-3.0-or-later AMPAS APAFML APL-1.0 APSL-1.0 APSL-1.1 APSL-1.2 APSL-2.0 Abstyles Adobe-2006 Adobe-Glyph Afmparse
Aladdin Apache-1.0 Apache-1.1 Apache-2.0 Artistic-1.0 Artistic-1.0-Perl Artistic-1.0-cl8 Artistic-2.0 BSD-1-Clause
BSD-2-Clause BSD-2-Clause-Patent BSD-2-Clause-Views BSD-3-Clause BSD-3-Clause-Attribution BSD-3-Clause-Clear
BSD-3-Clause-LBNL BSD-3-Clause-Modification BSD-3-Clause-Open-MPI BSD-4-Clause BSD-4-Clause-UC BSD-Protection
BSD-Source-Code BSL-1.0 BUSL-1.1 Beerware BitTorrent-1.0 BitTorrent-1.1 BlueOak-1.0.0 Borceux CAL-1.0 CATOSL-1.1
CC0-1.0 CC-PDDC CDDL-1.0 CDDL-1.1 CDLA-Permissive-1.0
CDLA-Permissive-2.0 CDLA-Sharing-1.0 CECILL-1.0 CECILL-1.1 CECILL-2.0 CECILL-2.1 CECILL-B CECILL-C CERN-OHL-1.1
CERN-OHL-1.2 CERN-OHL-P-2.0 CERN-OHL-S-2.0 CERN-OHL-W-2.0 CNRI-Jython CNRI-Python CPAL-1.0 CPL-1.0 CPOL-1.02
CUA-OPL-1.0 ClArtistic Condor-1.1 Crossword Cube D-FSL-1.0 DOC DSDP ECL-1.0 ECL-2.0 EFL-1.0 EFL-2.0 EPL-1.0 EPL-2.0
EUDatagrid EUPL-1.0 EUPL-1.1 EUPL-1.2 Elastic-2.0 Entessa ErlPL-1.1 FSFAP FSFUL FSFULLR FTL Fair Frameworx-1.0
FreeImage GFDL-1.1-only GFDL-1.1-or-later GFDL-1.2-only GFDL-1.2-or-later GFDL-1.3-only GFDL-1.3-or-later GL2PS
GPL-1.0-only GPL-1.0-or-later GPL-2.0 GPL-2.0-only GPL-2.0-or-later GPL-3.0 GPL-3.0-only GPL-3.0-or-later Giftware
Glide Glulxe HPND HPND-sell-variant HaskellReport Hippocratic-2.1 ICU IJG IPA IPL-1.0 ISC ImageMagick Imlib2 Info-ZIP
Intel Interbase-1.0 JPNIC JSON JasPer-2.0 LAL-1.2 LAL-1.3 LGPL-2.0-only LGPL-2.0-or-later LGPL-2.1 LGPL-2.1-only
LGPL-2.1-or-later LGPL-3.0 LGPL-3.0-only LGPL-3.0-or-later LGPLLR LPL-1.0 LPL-1.02 LPPL-1.0 LPPL-1.1 LPPL-1.2
LPPL-1.3a LPPL-1.3c Latex2e Leptonica LiLiQ-P-1.1 LiLiQ-R-1.1 LiLiQ-Rplus-1.1 Libpng Linux-OpenIB MIT MIT-0 MIT-CMU
MIT-Modern-Variant MIT-advertising MIT-enna MIT-feh MITNFA MPL-1.0 MPL-1.1 MPL-2.0 MPL-2.0-no-copyleft-exception MS-PL
MS-RL MTLL MirOS Motosoto MulanPSL-1.0 MulanPSL-2.0 Multics NASA-1.3 NCSA NGPL NLOD-1.0 NLOD-2.0 NOSL NPL-1.0 NPL-1.1
NPOSL-3.0 NTP Naumen Net-SNMP NetCDF Nokia OCLC-2.0 ODC-By-1.0 ODbL-1.0 OFL-1.0 OFL-1.1 OGL-UK-1.0 OGL-UK-2.0
OGL-UK-3.0 OGTSL OLDAP-2.8 OPL-1.0 OSET-PL-2.1 OSL-1.0 OSL-1.1 OSL-2.0 OSL-2.1 OSL-3.0 OpenSSL PDDL-1.0 PHP-3.0
PHP-3.01 PSF-2.0 Parity-6.0.0 Parity-7.0.0 PolyForm-Noncommercial-1.0.0 PolyForm-Small-Business-1.0.0 PostgreSQL
Python-2.0 QPL-1.0 Qhull RHeCos-1.1 RPL-1.1 RPL-1.5 RPSL-1.0 RSCPL Ruby SGI-B-1.0 SGI-B-1.1 SGI-B-2.0 SISSL SISSL-1.2
SMLNJ SNIA SPL-1.0 SSPL-1.0 SimPL-2.0 Sleepycat TCL TCP-wrappers TMate TOSL UPL-1.0 Unicode-DFS-2015 Unicode-DFS-2016
Unicode-TOU Unlicense VOSTROM VSL-1.0 Vim W3C W3C-19980720 W3C-20150513 WTFPL Watcom-1.0 X11 XFree86-1.1 Xerox Xnet
YPL-1.0 YPL-1.1 ZPL-1.1 ZPL-2.0 ZPL-2.1 Zed Zend-2.0 Zimbra-1.3 Zimbra-1.4 Zlib blessing bzip2-1.0.6 curl eGenix
libtiff mpich2 zlib-acknowledgement
""".split()

#: Short names that are words of their own elsewhere: they count where a license is stated.
SHORT = [("mit", "mit"), ("bsd", "bsd"), ("isc", "isc"), ("apache", "apache"), ("zlib", "zlib")]

#: Priority (1 wins), confidence, and the pattern around a license's name.
FORMS = [
    (1, 1.0, r"(?:licensed|released|distributed|available|published|provided) (?:\w+ )?under (?:the )?(?:terms of )?(?:the )?(?:{name})"),
    (1, 1.0, r"(?:subject to|governed by|covered by) (?:the )?(?:terms of )?(?:the )?(?:{name})"),
    (1, 1.0, r"spdx license identifier (?:{name})"),
    (2, 0.7, r"(?:license|licence) (?:is )?(?:the )?(?:{name})"),
    (3, 0.5, r"(?:{name})"),
]

#: The same around an identifier with a version, or a short name. The second finds the further
#: licenses of an SPDX expression such as "MIT OR Zlib".
STATED = [
    (1, 1.0, FORMS[0][2]),
    (1, 1.0, r"{name}(?<=spdx license identifier [a-z0-9 ]{{1,100}} (?:or|and) {name})"),
    (2, 0.7, r"(?:license|licence) (?:is (?:the )?|the )?{name}"),
    (3, 0.5, r"{name} licensed"),
]

#: "License mit" is also German for "license with". The license is meant after a colon or another
#: such sign, or below a heading; the mark is then put behind the text, where no pattern matches.
MIT_STATED = r"licen[cs]e\W{0,6}(?:[:=|>]|\n\s*\n)\W{0,6}mit\b"
MIT_MARK = "license: mit"

#: Identifiers with a version count without "SPDX", too: "License: EPL-2.0".
VERSIONED = [i for i in IDENTIFIERS if re.search(r"-\d", i)]

#: Every match holds one of these words or phrases; a text without them matches no rule.
GATE_PHRASES = ["under mit", "the mit", "mit-0"]
GATES = ["license", "licence", "licensed", "unlicense", "apache", "attribution", "bsd", "cc", "cc0", "commons",
         "domain", "wtfpl", "proprietary", "reserved", "hereby", "redistribution", "endorse",
         "acknowledgement", "reproduction", "liable", "gfdl", "mpl", "mpl2", "mplv2",
         *[f"{name}{version}" for name in ("gpl", "lgpl", "agpl") for version in ("", "2", "3", "v", "v2", "v3")],
         *sorted({i.lower().split("-")[0] for i in VERSIONED} - {"mit"})]


def rules() -> list[tuple[int, int, str, str, str, str, float]]:
    """Every rule: number, priority, label, group, keyword, pattern, confidence.

    A text that lacks the group's words matches no rule of the group, one that
    lacks the keyword does not match the rule.
    """
    found = []

    def add(priority: int, confidence: float, label: str, group: str, keyword: str, pattern: str) -> None:
        found.append((len(found), priority, label, group, keyword, f"(?<= ){pattern}(?= )", confidence))

    for priority, confidence, form in FORMS:
        for label, keyword, name in LICENSES:
            add(priority, confidence, label, f" {keyword}", f" {keyword}", form.format(name=name))
    for label, keyword, sentence in SENTENCES:
        add(1, 1.0, label, f" {keyword} ", f" {keyword} ", sentence)
    stated = list(SHORT)
    for identifier in IDENTIFIERS:
        name = re.sub(r"[-.]", " ", identifier.lower())
        label = re.sub("-(only|or-later)$", "", identifier.lower())
        add(1, 1.0, label, " spdx license identifier ", f" identifier {name} ", f"spdx license identifier {name}")
        if identifier in VERSIONED:
            stated.append((name, label))
    for name, label in stated:
        for priority, confidence, form in STATED:
            pattern, group = form.format(name=name), f" {name.split()[0]} "
            if name == "mit" and priority == 2:
                add(priority, confidence, label, group, MIT_MARK, "(?:license|licence) mit")
                pattern = "(?:license|licence) (?:is (?:the )?|the )mit"
            add(priority, confidence, label, group, f" {name} ", pattern)
    return found
