"""Signatures for detecting licenses by SPDX identifier, URL, license text or name.

Patterns match whole words in text normalised to lower-case words separated by single spaces, so
``Apache-2.0`` becomes ``apache 2 0``. Within a priority level, earlier rules take precedence.
"""

import re
from dataclasses import dataclass
from enum import IntEnum


class Priority(IntEnum):
    """How reliably a match identifies a license."""

    FAMILY = 1
    NAME = 2
    WORDING = 3
    REFERENCE = 4


# Probability that a text matched at this priority is covered by the license, or is the license.
CONFIDENCE_BY_PRIORITY = {
    Priority.FAMILY: 0.6,
    Priority.NAME: 0.85,
    Priority.WORDING: 0.95,
    Priority.REFERENCE: 0.99,
}


@dataclass(frozen=True)
class Signature:
    label: str
    priority: Priority
    pattern: str

    @property
    def keyword(self) -> str:
        """The longest literal word that every match contains."""
        simplified = self.pattern
        while "(" in simplified:
            # Drop optional groups that include their own space, as the adjacent words stay whole.
            simplified = re.sub(
                r"\(\?: [^()|]*\)\?|(?<![^ ])\(\?:[^()|]* \)\?", "", simplified
            )
            simplified = re.sub(r"\([^()]*\)", "?", simplified, count=1)
        return max(re.findall(r"(?<![^ ])[a-z0-9]+(?![^ ])", simplified), key=len)


_PATTERN_MACROS = {
    "LICENSE": "licen[cs]e",
    "VERSION": "(?:version |ver |v |v)?",
    "GPL": "general public licen[cs]e",
    "FSF": "as published by the free software foundation (?:either )?version",
    "SPDX": "spdx license identifier",
    "OSI": "opensource org licenses?",
    "GNU": "gnu org licenses (?:old licenses )?",
    "CC": "creativecommons org",
    "ATTRIBUTION": "creative commons attribution",
    "NONCOMMERCIAL": "(?:non commercial|noncommercial)",
    "NODERIVATIVES": "(?:no derivative works|no derivatives|noderivatives|no derivs|noderivs)",
    "SHAREALIKE": "(?:share alike|sharealike)",
}

_REFERENCE_PATTERNS = """
0bsd            SPDX 0bsd
afl-3.0         SPDX afl 3 0
agpl-3.0        SPDX agpl 3 0
apache-1.1      SPDX apache 1 1
apache-2.0      SPDX apache 2 0
artistic-2.0    SPDX artistic 2 0
blueoak-1.0.0   SPDX blueoak 1 0 0
bsd-2-clause    SPDX bsd 2 clause
bsd-3-clause    SPDX bsd 3 clause
bsd-4-clause    SPDX bsd 4 clause
bsl-1.0         SPDX bsl 1 0
busl-1.1        SPDX busl 1 1
cc0-1.0         SPDX cc0 1 0
cddl            SPDX cddl 1 [01]
epl-1.0         SPDX epl 1 0
epl-2.0         SPDX epl 2 0
eupl            SPDX eupl 1 [012]
gfdl            SPDX gfdl 1 [123]
gpl-2.0         SPDX gpl 2 0
gpl-3.0         SPDX gpl 3 0
isc             SPDX isc
lgpl-2.0        SPDX lgpl 2 0
lgpl-2.1        SPDX lgpl 2 1
lgpl-3.0        SPDX lgpl 3 0
mit-0           SPDX mit 0
mit             SPDX mit
mpl-1.1         SPDX mpl 1 1
mpl-2.0         SPDX mpl 2 0
ms-pl           SPDX ms pl
ncsa            SPDX ncsa
ofl             SPDX ofl 1 [01]
postgresql      SPDX postgresql
python-2.0      SPDX (?:python|psf) 2 0
unlicense       SPDX unlicense
upl-1.0         SPDX upl 1 0
zlib            SPDX zlib
agpl-3.0        GNUagpl(?: 3 0)?
gfdl            GNUfdl(?: 1 [123])?
gpl-2.0         GNUgpl 2 0
gpl-3.0         GNUgpl 3 0
lgpl-2.1        GNUlgpl 2 1
lgpl-3.0        GNUlgpl 3 0
apache-2.0      apache org licenses license 2 0
apache-2.0      OSI apache 2 0
bsd-2-clause    OSI bsd 2 clause
bsd-3-clause    OSI bsd 3 clause
isc             OSI isc
mit             OSI mit(?: license)?
zlib            OSI zlib
artistic-2.0    perlfoundation org artistic license (?:2 0|20)
bsl-1.0         boost org license 1 0 txt
cc-by-nc-nd     CC licenses by nc nd
cc-by-nc-sa     CC licenses by nc sa
cc-by-nc        CC licenses by nc
cc-by-nd        CC licenses by nd
cc-by-sa        CC licenses by sa
cc-by           CC licenses by
cc0-1.0         CC publicdomain zero
public-domain   CC publicdomain mark
epl-1.0         eclipse org legal epl v10
epl-2.0         eclipse org legal epl (?:2 0|v20)
lppl            latex project org lppl
mpl-2.0         mozilla org (?:en us )?mpl 2 0
odbl            opendatacommons org licenses odbl
odc-by          opendatacommons org licenses by
ofl             scripts sil org ofl
ogl             nationalarchives gov uk doc open government licence
pddl            opendatacommons org licenses pddl
php             php net license 3 01?
unlicense       unlicense org
wtfpl           wtfpl net
"""

_LICENSE_TEXT_PATTERNS = """
0bsd            distribute this software for any purpose with or without fee is hereby granted the software is provided
isc             distribute this software for any purpose with or without fee is hereby granted provided that
agpl-3.0        affero GPL FSF 3
agpl-3.0        specifically designed to ensure cooperation with the community in the case of network server software
apache-1.1      the end user documentation included with the redistribution if any must include the following acknowledge?ment
apache-2.0      licensed to the apache software foundation asf under one or more contributor license agreements
apache-2.0      terms and conditions for use reproduction and distribution as defined by sections 1 through 9
artistic-1.0    the intent of this document is to state the conditions under which a package may be copied
artistic-2.0    this license establishes the terms under which a given free software package may be copied
beerware        you think this stuff is worth it you can buy me a beer in return
blueoak-1.0.0   this license gives everyone as much permission to work with this software as possible
bsd             redistribution and use in source and binary forms with or without modification are permitted
bsd-2-clause    other materials provided with the distribution this software is provided
bsd-3-clause    be used to endorse or promote products derived from this software without specific prior written permission
bsd-4-clause    all advertising materials mentioning features or use of this software must display
bsl-1.0         free of charge to any person or organization obtaining a copy of the software and accompanying documentation
busl-1.1        effective on the change date or the fourth anniversary of the first publicly available distribution
cc0-1.0         (?:has|have) (?:waived|dedicated) all copyright and related (?:or|and) neighbou?ring rights
cddl            when distributing covered code include this cddl header in each file
cecill          governed by the cecill(?: [bc])? license under french law
elastic-2.0     you may not provide the software to third parties as a hosted or managed service
epl             the accompanying program is provided under the terms of this eclipse public license
eupl            as soon they will be approved by the european commission subsequent versions of the eupl
fsfap           are permitted in any medium without royalty provided the copyright notice and this notice are preserved
gfdl            with no invariant sections (?:with )?no front cover texts and (?:with )?no back cover texts
gpl-1.0         gnu GPL FSF 1
gpl-2.0         gnu GPL FSF 2
gpl-2.0         intended to guarantee your freedom to share and change free software
gpl-3.0         gnu GPL FSF 3
gpl-3.0         gnu GPL is a free copyleft license for software and other kinds of works
hpnd            both that copyright notice and this permission notice appear in supporting documentation
json            the software shall be used for good not evil
lgpl-2.0        (?:library|lesser) GPL FSF 2 of
lgpl-2.1        lesser GPL FSF 2 1
lgpl-3.0        lesser GPL FSF 3
lppl            this work has the lppl maintenance status
mit             permission is hereby granted free of charge to any person obtaining a copy
mit             this permission notice shall be included in all copies or substantial portions of the software
mpl-1.1         the initial developer of the original code is
mpl-2.0         if a copy of the mpl was not distributed with this file
ms-pl           this license governs use of the accompanying software if you use the software you accept this license
ncsa            to deal with the software without restriction
ofl             neither the font software nor any of its individual components
openssl         software developed by the openssl project for use in the openssl toolkit
php             this product includes php software freely available from
postgresql      for any purpose without fee and without a written agreement is hereby granted
proprietary     unauthori[sz]ed (?:copying|reproduction|distribution) of this (?:file|software|document|work)
proprietary     no part of this (?:publication|book|document|work|website) may be reproduced
proprietary     (?:is|contains) (?:the )?confidential and proprietary information of
proprietary     may not be published broadcast rewritten or redistributed
python-2.0      this license agreement is between the python software foundation
sspl-1.0        if you make the functionality of the program or a modified version available to third parties as a service
unlicense       free and unencumbered software released into the public domain
upl-1.0         any piece of software and or hardware listed in the lrgrwrks txt file
zlib            altered source versions must be plainly marked as such
zlib            the origin of this software must not be misrepresented
"""

_NAME_PATTERNS = """
0bsd            (?:zero clause bsd|bsd zero clause) license
afl-3.0         academic free LICENSE(?: afl)? VERSION3(?: 0)?
agpl-3.0        affero GPL(?: agpl)? VERSION3(?: 0)?
agpl-3.0        agpl VERSION3(?: 0)?
agpl-3.0        agplv3
apache-1.1      apache(?: software)? LICENSE VERSION1 1
apache-2.0      apache(?: software)? LICENSE VERSION2(?: 0)?
apache-2.0      apache VERSION2(?: 0)? LICENSEd?
artistic-1.0    artistic LICENSE VERSION1 0
artistic-2.0    artistic LICENSE VERSION2(?: 0)?
blueoak-1.0.0   blue oak model LICENSE
bsd-2-clause    bsd (?:2|two) clause(?: LICENSE)?
bsd-2-clause    (?:2|two) clause bsd(?: LICENSE)?
bsd-2-clause    simplified bsd LICENSE
bsd-2-clause    freebsd LICENSE
bsd-3-clause    bsd (?:3|three) clause(?: LICENSE)?
bsd-3-clause    (?:3|three) clause bsd(?: LICENSE)?
bsd-3-clause    (?:new|modified|revised) bsd LICENSE
bsd-4-clause    bsd (?:4|four) clause(?: LICENSE)?
bsd-4-clause    (?:4 clause|four clause|original) bsd LICENSE
bsl-1.0         boost software LICENSE
busl-1.1        business source LICENSE
cc-by-nc-nd     cc by nc nd
cc-by-nc-sa     cc by nc sa
cc-by-nc        cc by nc
cc-by-nd        cc by nd
cc-by-sa        cc by sa
cc-by           cc by (?:[1-4] [05]|LICENSE)
cc-by-nc-nd     ATTRIBUTION NONCOMMERCIAL NODERIVATIVES
cc-by-nc-sa     ATTRIBUTION NONCOMMERCIAL SHAREALIKE
cc-by-nc        ATTRIBUTION NONCOMMERCIAL
cc-by-nd        ATTRIBUTION NODERIVATIVES
cc-by-sa        ATTRIBUTION SHAREALIKE
cc-by           ATTRIBUTION
cc-by-nc        namensnennung nicht kommerziell
cc-by-sa        namensnennung weitergabe unter gleichen bedingungen
cc-by-nc        (?:creative commons )?attribution pas d utilisation commerciale
cc-by-nc        (?:reconocimiento|atribuci.n) nocomercial
cc-by-sa        (?:reconocimiento|atribuci.n) compartirigual
cc0-1.0         cc0 (?:1 0|LICENSE|public domain)
cc0-1.0         creative commons (?:zero|cc0)
cddl            common development and distribution LICENSE
cdla            community data LICENSE agreement
cecill          cecill(?: [bc])?(?: free software)? LICENSE
cern-ohl        cern open hardware LICENSE
commons-clause  commons clause LICENSE condition
cpal-1.0        common public attribution LICENSE
cpl-1.0         common public LICENSE
ecl-2.0         educational community LICENSE
elastic-2.0     elastic LICENSE VERSION2(?: 0)?
epl-1.0         eclipse public LICENSE VERSION1 0
epl-2.0         eclipse public LICENSE VERSION2(?: 0)?
etalab          licence ouverte
eupl            european union public LICENSE
eupl            eupl VERSION1 [012]
free-art        licence art libre
gfdl            gnu free documentation LICENSE
gpl-1.0         GPL(?: gpl)? VERSION1(?: 0)?
gpl-2.0         GPL(?: gpl)? VERSION2(?: 0)?
gpl-2.0         version 2 of the gnu GPL
gpl-2.0         gpl VERSION2(?: 0)?
gpl-2.0         gplv2
gpl-3.0         GPL(?: gpl)? VERSION3(?: 0)?
gpl-3.0         version 3 of the gnu GPL
gpl-3.0         gpl VERSION3(?: 0)?
gpl-3.0         gplv3
hippocratic     hippocratic LICENSE
ipl-1.0         ibm public LICENSE
isc             isc LICENSE
lgpl-2.0        library GPL VERSION2(?: 0)?
lgpl-2.1        lesser GPL(?: lgpl)? VERSION2 1
lgpl-2.1        lgpl VERSION2 1
lgpl-2.1        lgplv2 1
lgpl-3.0        lesser GPL(?: lgpl)? VERSION3(?: 0)?
lgpl-3.0        lgpl VERSION3(?: 0)?
lgpl-3.0        lgplv3
lppl            latex project public LICENSE
mit-0           mit no attribution
mit             (?:released|LICENSEd|distributed|available) under (?:the terms of )?(?:the )?mit(?: LICENSE)?
mit             expat LICENSE
ms-pl           microsoft public LICENSE
ms-rl           microsoft reciprocal LICENSE
mpl-1.1         mozilla public LICENSE VERSION1 1
mpl-2.0         mozilla public LICENSE VERSION2(?: 0)?
mpl-2.0         mpl VERSION2 0
mulanpsl-2.0    mulan (?:psl|permissive software LICENSE)
ncsa            ncsa open source LICENSE
odbl            open database LICENSE
odc-by          open data commons attribution LICENSE
ofl             open font LICENSE
ogl             open government LICENSE
openldap        openldap public LICENSE
openrail        (?:creativeml|bigscience) openrail
osl             open software LICENSE VERSION[123]
pddl            public domain dedication and LICENSE
polyform        polyform (?:noncommercial|shield|strict|perimeter|small business) LICENSE
postgresql      postgresql LICENSE
python-2.0      python software foundation LICENSE
sleepycat       sleepycat LICENSE
sspl-1.0        server side public LICENSE
unlicense       the unlicense
upl-1.0         universal permissive LICENSE
w3c             w3c (?:software|document)(?: and document)?(?: notice and)? LICENSE
wtfpl           wtfpl
x11             x11 LICENSE
zlib            zlib(?: libpng)? LICENSE
zpl             zope public LICENSE
"""

_FAMILY_PATTERNS = """
agpl            affero (?:GPL|gpl)
apache          apache (?:software LICENSE|licence|licensed)
bsd             bsd(?: style)? LICENSEd?
cc              creative commons (?:LICENSEs?|lizenz)
cc              (?:licence|licencia) creative commons
epl             eclipse public LICENSE
gpl             general public licence
gpl             gnu gpl
gpl             gpl LICENSEd?
lgpl            (?:lesser|library)(?: gnu)? GPL
lgpl            gnu lgpl
mit             mit (?:licence|licensed|style LICENSE)
mpl             mozilla public LICENSE
proprietary     all rights reserved
proprietary     alle rechte vorbehalten
proprietary     tous droits r.serv.s
proprietary     todos los derechos reservados
proprietary     end user LICENSE agreement
public-domain   (?:released|dedicated|placed) (?:in|into|to) the public domain
"""


def _parse_signatures(priority: Priority, table: str) -> list[Signature]:
    macro_regex = re.compile("|".join(_PATTERN_MACROS))
    rows = (line.split(maxsplit=1) for line in table.strip().splitlines())
    return [
        Signature(
            label,
            priority,
            macro_regex.sub(lambda match: _PATTERN_MACROS[match[0]], pattern),
        )
        for label, pattern in rows
    ]


# These three phrases are always counted, even when they occur inside a more specific match.
BASE_SIGNATURES = (
    Signature("mit", Priority.FAMILY, "mit license"),
    Signature("apache", Priority.FAMILY, "apache license"),
    Signature("gpl", Priority.FAMILY, "general public license"),
)
SIGNATURES = (
    *BASE_SIGNATURES,
    *_parse_signatures(Priority.REFERENCE, _REFERENCE_PATTERNS),
    *_parse_signatures(Priority.WORDING, _LICENSE_TEXT_PATTERNS),
    *_parse_signatures(Priority.NAME, _NAME_PATTERNS),
    *_parse_signatures(Priority.FAMILY, _FAMILY_PATTERNS),
)
