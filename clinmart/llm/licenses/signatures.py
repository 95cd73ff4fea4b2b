"""Hand-written signatures for software, content, data and model licenses.

Each pattern is a regular expression over a text's words, lowercased and joined by single spaces, so
"Apache-2.0" is normalized to `apache 2 0`. A pattern must match whole words, and its keyword must
appear as a word in every match. Selective keywords keep the scan fast.
"""

from enum import IntEnum
from typing import NamedTuple


class Priority(IntEnum):
    """Evidence types. When two detections overlap, the higher priority takes precedence."""

    HINT = 1
    NAME = 2
    NOTICE = 3
    WORDING = 4
    DENIAL = 5


class Signature(NamedTuple):
    """A license detection rule. A rule without a label only suppresses overlapping detections."""

    label: str | None
    priority: Priority
    keyword: str
    pattern: str


def _parse_signatures(priority: Priority, table: str) -> tuple[Signature, ...]:
    """Parse one rule per line as label, keyword and pattern. `<v>` expands to an optional version prefix."""
    lines = (line.split(maxsplit=2) for line in table.strip().splitlines())
    return tuple(
        Signature(
            None if label == "-" else label,
            priority,
            keyword,
            pattern.replace("<v>", "(?:version |ver |v ?)?"),
        )
        for label, keyword, pattern in lines
    )


# The three literal phrases counted in every report.
BASE_SIGNATURES = (
    Signature("mit", Priority.NOTICE, "license", "under the mit license"),
    Signature("apache-2", Priority.NAME, "apache", "apache license version 2"),
    Signature("cc-by-nc", Priority.NAME, "nc", "cc by nc"),
)

# Excerpts from the license texts.
_WORDING_RULES = r"""
mit           hereby           permission is hereby granted free of charge to any person obtaining a copy
mit           substantial      this permission notice shall be included in all copies or substantial portions
isc           hereby           permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted
bsd           redistribution   redistribution and use in source and binary forms with or without modification are permitted
bsd           redistributions  redistributions of source code must retain the above copyright notice
bsd-3-clause  endorse          neither the names? of (?:\S+ ){1,14}may be used to endorse or promote products
bsd-4-clause  advertising      all advertising materials mentioning features or use of this software
apache-2      apache           apache license version 2 0 the license you may not use this file except in compliance
apache-2      apache           apache license version 2 0 january 2004
gpl           guarantee        general public license is intended to guarantee your freedom to share and change
agpl-3        cooperation      specifically designed to ensure cooperation with the community in the case of network server software
mpl-2         mozilla          this source code form is subject to the terms of the mozilla public license <v>2 0
mpl-2         mpl              if a copy of the mpl was not distributed with this file
unlicense     unencumbered     this is free and unencumbered software released into the public domain
zlib          misrepresented   the origin of this software must not be misrepresented
boost-1       organization     free of charge to any person or organization obtaining a copy of the software
postgresql    agreement        for any purpose without fee and without a written agreement is hereby granted
ofl-1.1       font             neither the font software nor any of its individual components
beerware      beer             if we meet some day and you think this stuff is worth it you can buy me a beer
json          evil             the software shall be used for good not evil
cc0           waived           has waived all copyright and related or neighbou?ring rights
gfdl          invariant        with no invariant sections no front cover texts and no back cover texts
fsfap         royalty          copying and distribution of this file with or without modification are permitted in any medium without royalty
proprietary   reproduced       no part of this (?:publication|book|work|document|website) may be reproduced
"""

# Notices and URLs that declare a work's license.
_NOTICE_RULES = r"""
mit            mit              (?:licen[sc]ed|released|distributed|available|published) under (?:the terms of )?(?:the |an )?mit licen[sc]e
mit            opensource       opensource org licenses? mit
mit            spdx             spdx license identifier mit
mit-0          spdx             spdx license identifier mit 0
isc            spdx             spdx license identifier isc
zlib           spdx             spdx license identifier zlib
postgresql     spdx             spdx license identifier postgresql
ncsa           spdx             spdx license identifier ncsa
apache-2       spdx             spdx license identifier apache 2 0
apache-2       apache           apache org licenses license 2 0
apache-2       apache           (?:licen[sc]ed|released|distributed) under (?:the )?apache (?:software )?(?:licen[sc]e )?<v>2(?: 0)?
apache-2       asf              licensed to the apache software foundation asf under one or more contributor license agreements
gpl-2          foundation       gnu general public licen[sc]e as published by the free software foundation (?:either )?version 2
gpl-3          foundation       gnu general public licen[sc]e as published by the free software foundation (?:either )?version 3
lgpl-2         foundation       gnu library general public licen[sc]e as published by the free software foundation (?:either )?version 2
lgpl-2.1       foundation       gnu lesser general public licen[sc]e as published by the free software foundation (?:either )?version 2 1
lgpl-3         foundation       gnu lesser general public licen[sc]e as published by the free software foundation (?:either )?version 3
agpl-3         foundation       gnu affero general public licen[sc]e as published by the free software foundation (?:either )?version 3
gpl-2          gnu              (?:licen[sc]ed|released|distributed) under the gnu general public licen[sc]e <v>2
gpl-3          gnu              (?:licen[sc]ed|released|distributed) under the gnu general public licen[sc]e <v>3
gpl-2          gnu              gnu org licenses (?:old licenses )?gpl 2 0
gpl-3          gnu              gnu org licenses gpl 3 0
lgpl-2.1       gnu              gnu org licenses (?:old licenses )?lgpl 2 1
lgpl-3         gnu              gnu org licenses lgpl 3 0
agpl-3         gnu              gnu org licenses agpl(?: 3 0)?
gfdl           gnu              gnu org (?:licenses|copyleft) fdl
bsd            governed         governed by a bsd style licen[sc]e
mpl-2          mozilla          mozilla org mpl 2 0
epl-1          eclipse          eclipse org legal epl v10
epl-2          eclipse          eclipse org legal epl (?:2 0|v20)
boost-1        boost            boost org license 1 0 txt
unlicense      unlicense        unlicense org
ofl-1.1        sil              scripts sil org ofl
artistic-1     perl             under the same terms as perl itself
cc-by          creativecommons  creativecommons org licenses by \d \d
cc-by-sa       creativecommons  creativecommons org licenses by sa
cc-by-nd       creativecommons  creativecommons org licenses by nd
cc-by-nc       creativecommons  creativecommons org licenses by nc
cc-by-nc-sa    creativecommons  creativecommons org licenses by nc sa
cc-by-nc-nd    creativecommons  creativecommons org licenses by nc nd
cc0            creativecommons  creativecommons org publicdomain zero
public-domain  creativecommons  creativecommons org publicdomain mark
public-domain  domain           (?:released|placed|dedicated) (?:in|into|to) the public domain
public-domain  domain           this (?:work|file|code|text|image|software) is in the public domain
odbl           opendatacommons  opendatacommons org licenses odbl
odc-by         opendatacommons  opendatacommons org licenses by
pddl           opendatacommons  opendatacommons org licenses pddl
ogl            sector           contains public sector information licen[sc]ed under the open government licen[sc]e
proprietary    confidential     proprietary and confidential|confidential and proprietary
proprietary    prohibited       unauthori[sz]ed (?:copying|reproduction|distribution|use) (?:\S+ ){0,8}is (?:strictly )?prohibited
proprietary    permission       not be (?:copied|reproduced|redistributed) (?:\S+ ){0,8}without (?:the )?(?:prior |express )*written permission
non-commercial only             for (?:personal (?:and )?)?non ?commercial (?:use|purposes) only
research-only  research         for (?:academic |non ?commercial )?research (?:use|purposes) only
no-ai-training train            (?:may|must|shall) not be used to train (?:ai|artificial intelligence|machine learning|language models)
no-ai-training mining           text and data mining (?:\S+ ){0,6}(?:is|are) (?:expressly )?(?:reserved|prohibited)
"""

# License names and abbreviations.
_NAME_RULES = r"""
mit            mit              mit (?:x11 |expat )?licen[sc]ed?
mit            expat            expat licen[sc]e
mit-0          attribution      mit no attribution
x11            x11              x11 licen[sc]e
isc            isc              isc licen[sc]ed?
0bsd           0bsd             0bsd
0bsd           bsd              (?:zero clause bsd|bsd zero clause)(?: licen[sc]e)?
bsd            bsd              bsd (?:style |like )?licen[sc]ed?
bsd-2-clause   bsd              (?:bsd (?:2|two) clause|(?:2|two) clause bsd|simplified bsd)(?: licen[sc]e)?
bsd-2-clause   freebsd          freebsd licen[sc]e
bsd-3-clause   bsd              (?:bsd (?:3|three) clause|(?:3|three) clause bsd)(?: licen[sc]e)?
bsd-3-clause   bsd              (?:new|modified|revised) bsd licen[sc]e
bsd-4-clause   bsd              (?:bsd (?:4|four) clause|(?:4|four) clause bsd)(?: licen[sc]e)?
apache         apache           apache (?:software )?licen[sc]e
apache-1.1     apache           apache (?:software )?licen[sc]e <v>1 1
apache-2       apache           apache (?:software )?licen[sc]e <v>2(?: 0)?
apache-2       apache           apache <v>2(?: 0)? licen[sc]ed?
apache-2       asl              asl <v>2 0
gpl            general          (?:gnu )?general public licen[sc]e
gpl            gpl              gnu gpl|gpl licen[sc]ed?
gpl-1          general          (?:gnu )?general public licen[sc]e <v>1
gpl-2          general          (?:gnu )?general public licen[sc]e (?:gpl )?<v>2
gpl-2          general          version 2 of the gnu general public licen[sc]e
gpl-2          gpl              (?:gnu )?gpl <v>2
gpl-2          gplv2            gplv2
gpl-3          general          (?:gnu )?general public licen[sc]e (?:gpl )?<v>3
gpl-3          general          version 3 of the gnu general public licen[sc]e
gpl-3          gpl              (?:gnu )?gpl <v>3
gpl-3          gplv3            gplv3
lgpl           general          (?:gnu )?(?:lesser|library) general public licen[sc]e
lgpl           lgpl             lgpl
lgpl-2         library          (?:gnu )?library general public licen[sc]e <v>2
lgpl-2         lgpl             lgpl <v>2
lgpl-2.1       lesser           (?:gnu )?lesser general public licen[sc]e (?:lgpl )?<v>2 1
lgpl-2.1       lgpl             lgpl <v>2 1
lgpl-2.1       lgplv2           lgplv2 1
lgpl-3         lesser           (?:gnu )?lesser general public licen[sc]e (?:lgpl )?<v>3
lgpl-3         lgpl             lgpl <v>3
lgpl-3         lgplv3           lgplv3
agpl           affero           (?:gnu )?affero (?:general public licen[sc]e|gpl)
agpl           agpl             agpl
agpl-3         affero           (?:gnu )?affero (?:general public licen[sc]e|gpl) (?:agpl )?<v>3
agpl-3         agpl             agpl <v>3
agpl-3         agplv3           agplv3
gfdl           documentation    gnu free documentation licen[sc]e
gfdl           gfdl             gfdl
mpl            mozilla          mozilla public licen[sc]e
mpl-1.1        mozilla          mozilla public licen[sc]e <v>1 1
mpl-1.1        mpl              mpl <v>1 1
mpl-2          mozilla          mozilla public licen[sc]e <v>2
mpl-2          mpl              mpl <v>2 0
epl            eclipse          eclipse public licen[sc]e
epl-1          eclipse          eclipse public licen[sc]e <v>1
epl-1          epl              epl <v>1 0
epl-2          eclipse          eclipse public licen[sc]e <v>2
epl-2          epl              epl <v>2 0
bsd-3-clause   eclipse          eclipse distribution licen[sc]e
cddl           distribution     common development and distribution licen[sc]e
cddl           cddl             cddl
cpl-1          common           common public licen[sc]e
cpal-1         attribution      common public attribution licen[sc]e
ipl-1          ibm              ibm public licen[sc]e
eupl           european         european union public licen[sc]e
eupl           eupl             eupl
cecill         cecill           cecill
cecill-b       cecill           cecill b
cecill-c       cecill           cecill c
osl-3          software         open software licen[sc]e <v>3
afl-3          academic         academic free licen[sc]e
ecl-2          educational      educational community licen[sc]e
artistic-1     artistic         artistic licen[sc]e <v>1 0
artistic-2     artistic         artistic (?:licen[sc]e )?<v>2 0
boost-1        boost            boost software licen[sc]e
boost-1        bsl              bsl 1 0
zlib           zlib             zlib (?:libpng )?licen[sc]e
libpng         libpng           libpng licen[sc]e
openssl        openssl          openssl licen[sc]e
curl           curl             curl licen[sc]e
postgresql     postgresql       postgresql licen[sc]e
psf-2          python           python software foundation licen[sc]e
psf-2          psf              psf (?:licen[sc]e|2 0)
php-3          php              php licen[sc]e
ruby           ruby             ruby licen[sc]e
vim            vim              vim licen[sc]e
zpl            zope             zope public licen[sc]e
ncsa           ncsa             ncsa open source licen[sc]e
w3c            w3c              w3c (?:software|document) (?:and document )?(?:notice and )?licen[sc]e
unicode        unicode          unicode (?:inc )?licen[sc]e
upl-1          permissive       universal permissive licen[sc]e
ms-pl          microsoft        microsoft public licen[sc]e
ms-rl          reciprocal       microsoft reciprocal licen[sc]e
apsl           apple            apple public source licen[sc]e
npl            netscape         netscape public licen[sc]e
qpl            q                q public licen[sc]e
lppl           latex            latex project public licen[sc]e
lppl           lppl             lppl
nasa-1.3       nasa             nasa open source agreement
sleepycat      sleepycat        sleepycat (?:public )?licen[sc]e
mulanpsl-2     mulan            mulan (?:psl|permissive software licen[sc]e)
blueoak-1      oak              blue oak model licen[sc]e
unlicense      unlicense        unlicense
wtfpl          wtfpl            wtfpl
beerware       beerware         beerware
ofl-1.1        font             (?:sil )?open font licen[sc]e
ofl-1.1        ofl              ofl 1 1
ufl-1          ubuntu           ubuntu font licen[sc]e
cern-ohl       cern             cern (?:ohl|open hardware licen[sc]e)
sspl-1         server           server side public licen[sc]e
sspl-1         sspl             sspl
busl-1.1       business         business source licen[sc]e
busl-1.1       busl             busl 1 1
elastic-2      elastic          elastic licen[sc]e <v>2
fsl            functional       functional source licen[sc]e
commons-clause clause           commons clause licen[sc]e condition
polyform       polyform         polyform (?:noncommercial|strict|shield|perimeter|small business|free trial)
hippocratic    hippocratic      hippocratic licen[sc]e
cc-by          cc               cc by \d \d|cc by licen[sc]e
cc-by          creative         creative commons attribution
cc-by          namensnennung    creative commons namensnennung
cc-by          reconocimiento   creative commons reconocimiento
cc-by-sa       cc               cc by sa
cc-by-sa       creative         creative commons attribution share ?alike
cc-by-sa       weitergabe       (?:creative commons )?namensnennung weitergabe unter gleichen bedingungen
cc-by-sa       partage          (?:creative commons )?attribution partage dans les mêmes conditions
cc-by-nd       cc               cc by nd
cc-by-nd       creative         creative commons attribution no ?deriv(?:s|atives|ative works)
cc-by-nc       creative         creative commons attribution non ?commercial
cc-by-nc       kommerziell      (?:creative commons )?namensnennung nicht kommerziell
cc-by-nc       commerciale      (?:creative commons )?attribution pas d[ ’]utilisation commerciale
cc-by-nc       nocomercial      (?:creative commons )?(?:reconocimiento|atribución) nocomercial
cc-by-nc-sa    cc               cc by nc sa
cc-by-nc-sa    creative         creative commons attribution non ?commercial share ?alike
cc-by-nc-nd    cc               cc by nc nd
cc-by-nc-nd    creative         creative commons attribution non ?commercial no ?deriv(?:s|atives|ative works)
cc0            cc0              cc0
cc0            creative         creative commons (?:zero|public domain dedication)
lal            libre            licence art libre
odbl           database         open database licen[sc]e
odbl           odbl             odbl
odc-by         commons          open data commons attribution licen[sc]e
odc-by         odc              odc by
pddl           dedication       public domain dedication (?:and )?licen[sc]e
cdla-permissive cdla            cdla permissive
cdla-permissive community       community data licen[sc]e agreement permissive
cdla-sharing   cdla             cdla sharing
cdla-sharing   community        community data licen[sc]e agreement sharing
ogl            government       open government licen[sc]e
etalab-2       ouverte          licence ouverte
dl-de          datenlizenz      datenlizenz deutschland
openrail       openrail         openrail
openrail       rail             open rail m
rail           responsible      responsible ai licen[sc]e
eula           agreement        end user licen[sc]e agreement
"""

# Rights claims that do not name a specific license.
_HINT_RULES = r"""
all-rights-reserved  reserved     all rights reserved
all-rights-reserved  vorbehalten  alle rechte vorbehalten
all-rights-reserved  réservés     tous droits réservés
all-rights-reserved  reservados   todos (?:los derechos|os direitos) reservados
all-rights-reserved  riservati    tutti i diritti (?:sono )?riservati
all-rights-reserved  voorbehouden alle rechten voorbehouden
creative-commons     reserved     some rights reserved
creative-commons     creative     creative commons
copyright            copyright    copyright (?:c |© ?)?(?:19|20)\d\d
copyright            ©            (?:copyright )?© (?:19|20)\d\d
copyright            crown        crown copyright
copyright            geschützt    urheberrechtlich geschützt
dual-licensed        dual         dual licen[sc]ed?
"""

# Phrases indicating that the mentioned license does not apply.
_NEGATION_RULES = r"""
-  under         (?:not|never|no longer) (?:licen[sc]ed|released|distributed|available) under (?:the terms of )?(?:the |an? )?\S+
-  incompatible  incompatible with (?:the )?\S+
-  compatible    compatible with (?:the )?\S+
-  domain        not (?:yet )?(?:been )?(?:released |placed )?(?:in|into) the public domain
"""

SIGNATURES = (
    *BASE_SIGNATURES,
    *_parse_signatures(Priority.DENIAL, _NEGATION_RULES),
    *_parse_signatures(Priority.WORDING, _WORDING_RULES),
    *_parse_signatures(Priority.NOTICE, _NOTICE_RULES),
    *_parse_signatures(Priority.NAME, _NAME_RULES),
    *_parse_signatures(Priority.HINT, _HINT_RULES),
)
