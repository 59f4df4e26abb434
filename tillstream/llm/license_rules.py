"""Detection rules for licenses and rights notices.

Each pattern is a Java regular expression that matches whole words in normalised text: lower-case words separated by
single spaces, so "Apache-2.0" becomes "apache 2 0". The keyword is a word that every match contains. It is used as a
prefilter, so the pattern only runs on texts that contain it. Labels are lower-case SPDX identifiers where one applies.

The tables are listed in priority order. Each line holds a label, a keyword and a pattern.
"""

from typing import NamedTuple


class LicenseRule(NamedTuple):
    """A license detection rule. A rule without a `label` only suppresses the detections within its match."""

    label: str | None
    keyword: str
    pattern: str
    confidence: float


_PATTERN_MACROS = {
    "LICENSE": "licen[cs]e",
    "GRANTED": "(licen[cs]ed|released|distributed|published|available)",
    "VERSION": "(version |ver |v ?)?",
    "ANY_LATER": "or (at your option )?(any )?later( version)?",
    "SPDX": "spdx license identifier",
    "CC_URL": "creativecommons org licenses",
    "CC_BY": "creative commons attribution",
    "NON_COMMERCIAL": "non ?commercial",
    "SHARE_ALIKE": "share ?alike",
    "NO_DERIVATIVES": "no ?deriv(s|atives|ative works)",
}

_NEGATIONS = """
-  under       (not|never|no longer) GRANTED under( [^ ]{1,20}){1,6}? LICENSE( VERSION[1-4]( [01])?)?
-  under       (not|never|no longer) GRANTED under (the )?(gnu )?([al]?gpl(v[23])?|cc0|cc by( nc)?( sa| nd)?( [1-4] 0)?)
-  domain      (not|never|no longer) (yet )?in the public domain
-  incompatible  incompatible with( [^ ]{1,20}){1,6}? LICENSE( VERSION[1-4]( [01])?)?
"""

_SPDX_TAGS = """
0bsd               spdx  SPDX 0bsd
afl-3.0            spdx  SPDX afl 3 0
agpl-3.0-or-later  spdx  SPDX agpl 3 0 or later
agpl-3.0           spdx  SPDX agpl 3 0( only)?
apache-1.1         spdx  SPDX apache 1 1
apache-2.0         spdx  SPDX apache 2 0
artistic-2.0       spdx  SPDX artistic 2 0
bsd-2-clause       spdx  SPDX bsd 2 clause
bsd-3-clause       spdx  SPDX bsd 3 clause
bsd-4-clause       spdx  SPDX bsd 4 clause
bsl-1.0            spdx  SPDX bsl 1 0
busl-1.1           spdx  SPDX busl 1 1
cc0-1.0            spdx  SPDX cc0 1 0
cddl-1.0           spdx  SPDX cddl 1 0
curl               spdx  SPDX curl
ecl-2.0            spdx  SPDX ecl 2 0
epl-1.0            spdx  SPDX epl 1 0
epl-2.0            spdx  SPDX epl 2 0
eupl-1.2           spdx  SPDX eupl 1 2
gpl-2.0-or-later   spdx  SPDX gpl 2 0 or later
gpl-2.0            spdx  SPDX gpl 2 0( only)?
gpl-3.0-or-later   spdx  SPDX gpl 3 0 or later
gpl-3.0            spdx  SPDX gpl 3 0( only)?
isc                spdx  SPDX isc
lgpl-2.1-or-later  spdx  SPDX lgpl 2 1 or later
lgpl-2.1           spdx  SPDX lgpl 2 1( only)?
lgpl-3.0-or-later  spdx  SPDX lgpl 3 0 or later
lgpl-3.0           spdx  SPDX lgpl 3 0( only)?
mit-0              spdx  SPDX mit 0
mit                spdx  SPDX mit
mpl-2.0            spdx  SPDX mpl 2 0
ms-pl              spdx  SPDX ms pl
ncsa               spdx  SPDX ncsa
ofl-1.1            spdx  SPDX ofl 1 1
postgresql         spdx  SPDX postgresql
python-2.0         spdx  SPDX (python|psf) 2 0
unlicense          spdx  SPDX unlicense
upl-1.0            spdx  SPDX upl 1 0
x11                spdx  SPDX x11
zlib               spdx  SPDX zlib
"""

_LICENSE_TEXTS = """
agpl-3.0       network         if you modify the program your modified version must prominently offer all users \
interacting with it remotely through a computer network
apache-2.0     asf             licensed to the apache software foundation asf under one or more contributor
apache-2.0     reproduction    terms and conditions for use reproduction and distribution
artistic-1.0   semblance       maintains some semblance of artistic control
beerware       beer            you think this stuff is worth it you can buy me a beer
blessing       blessing        in place of a legal notice here is a blessing
bsd            redistribution  redistribution and use in source and binary forms( with or without modification)?
bsd-3-clause   endorse         neither the names? of( [^ ]{1,30}){1,14}? may be used to endorse or promote
bsd-4-clause   advertising     all advertising materials mentioning features or use of this software
bsl-1.0        organization    permission is hereby granted free of charge to any person or organization
cc0-1.0        waived          has waived all copyright and related or neighbou?ring rights
fsfap          royalty         are permitted in any medium without royalty provided the copyright notice
gfdl           invariant       with no invariant sections (with )?no front cover texts
gpl-2.0-or-later   either      either version 2 of the LICENSE ANY_LATER
gpl-3.0-or-later   either      gnu general public LICENSE as published by the free software foundation either \
version 3( of the LICENSE)? ANY_LATER
lgpl-2.1-or-later  either      either version 2 1 of the LICENSE ANY_LATER
lgpl-3.0-or-later  either      lesser general public LICENSE as published by the free software foundation either \
version 3( of the LICENSE)? ANY_LATER
agpl-3.0-or-later  either      affero general public LICENSE as published by the free software foundation either \
version 3( of the LICENSE)? ANY_LATER
hpnd           fee             this software and its documentation for any purpose and without fee is hereby granted
isc            fee             distribute this software for any purpose with or without fee is hereby granted
json           evil            the software shall be used for good not evil
mit            hereby          permission is hereby granted free of charge to any person( obtaining a copy)?
mpl-2.0        mpl             if a copy of the mpl was not distributed with this file
openssl        openssl         includes software developed by the openssl project
postgresql     fee             without fee and without a written agreement is hereby granted
unlicense      unencumbered    free and unencumbered software released into the public domain
zlib           misrepresented  the origin of this software must not be misrepresented
"""

_LICENSE_URLS = """
agpl-3.0      gnu              gnu org licenses agpl( 3 0)?
apache-1.1    apache           apache org licenses license 1 1
apache-2.0    apache           (apache org licenses license|opensource org licenses? apache) 2 0
bsd-2-clause  opensource       opensource org licenses? bsd 2 clause
bsd-3-clause  opensource       opensource org licenses? bsd 3 clause
bsl-1.0       boost            boost org license 1 0 txt
cc-by            creativecommons  CC_URL by
cc-by-3.0        creativecommons  CC_URL by 3 0
cc-by-4.0        creativecommons  CC_URL by 4 0
cc-by-nc         creativecommons  CC_URL by nc
cc-by-nc-4.0     creativecommons  CC_URL by nc 4 0
cc-by-nc-nd      creativecommons  CC_URL by nc nd
cc-by-nc-nd-4.0  creativecommons  CC_URL by nc nd 4 0
cc-by-nc-sa      creativecommons  CC_URL by nc sa
cc-by-nc-sa-4.0  creativecommons  CC_URL by nc sa 4 0
cc-by-nd         creativecommons  CC_URL by nd
cc-by-nd-4.0     creativecommons  CC_URL by nd 4 0
cc-by-sa         creativecommons  CC_URL by sa
cc-by-sa-3.0     creativecommons  CC_URL by sa 3 0
cc-by-sa-4.0     creativecommons  CC_URL by sa 4 0
cc0-1.0          creativecommons  creativecommons org publicdomain zero( 1 0)?
public-domain    creativecommons  creativecommons org publicdomain mark( 1 0)?
epl-1.0       eclipse          eclipse org legal epl v10
epl-2.0       eclipse          eclipse org legal epl (2 0|v20)
gfdl          gnu              gnu org (licenses|copyleft) fdl
gpl           gnu              gnu org (licenses|copyleft) gpl
gpl-2.0       gnu              gnu org licenses (old licenses )?gpl 2 0
gpl-3.0       gnu              gnu org licenses gpl 3 0
isc           opensource       opensource org licenses? isc
lgpl          gnu              gnu org (licenses lgpl|copyleft lesser)
lgpl-2.1      gnu              gnu org licenses (old licenses )?lgpl 2 1
lgpl-3.0      gnu              gnu org licenses lgpl 3 0
mit           mit              (opensource org|choosealicense com) licenses? mit
mpl-2.0       mozilla          mozilla org (en us )?mpl 2 0
odbl-1.0      opendatacommons  opendatacommons org licenses odbl
odc-by-1.0    opendatacommons  opendatacommons org licenses by
ofl-1.1       sil              scripts sil org ofl
pddl-1.0      opendatacommons  opendatacommons org licenses pddl
unlicense     unlicense        unlicense org
"""

_VERSIONED_NAMES = """
afl-3.0            academic    academic free LICENSE (afl )?VERSION3( 0)?
agpl-3.0           affero      (gnu )?affero general public LICENSE (agpl )?VERSION3( 0)?
agpl-3.0           agpl        (gnu )?agpl VERSION3( 0)?
agpl-3.0           agplv3      (gnu )?agplv3
apache-1.1         apache      apache (software )?LICENSE VERSION1 1
apache-2.0         apache      apache (software )?LICENSE VERSION2( 0)?
apache-2.0         apache      apache VERSION2( 0)? LICENSEd?|under apache VERSION2 0
apache-2.0         apache      (licence|licencia) apache (versi[oó]n )?2 0|apache lizenz (version )?2 0
apsl-2.0           apple       apple public source LICENSE VERSION2( 0)?
artistic-2.0       artistic    artistic LICENSE VERSION2( 0)?
cc-by-2.0          cc          cc by 2 0
cc-by-3.0          cc          cc by 3 0
cc-by-4.0          cc          cc by 4 0
cc-by-nc-3.0       cc          cc by nc 3 0
cc-by-nc-4.0       cc          cc by nc 4 0
cc-by-nc-nd-3.0    cc          cc by nc nd 3 0
cc-by-nc-nd-4.0    cc          cc by nc nd 4 0
cc-by-nc-sa-3.0    cc          cc by nc sa 3 0
cc-by-nc-sa-4.0    cc          cc by nc sa 4 0
cc-by-nd-3.0       cc          cc by nd 3 0
cc-by-nd-4.0       cc          cc by nd 4 0
cc-by-sa-2.0       cc          cc by sa 2 0
cc-by-sa-2.5       cc          cc by sa 2 5
cc-by-sa-3.0       cc          cc by sa 3 0
cc-by-sa-4.0       cc          cc by sa 4 0
cc-by-3.0          commons     CC_BY (LICENSE )?3 0
cc-by-4.0          commons     CC_BY (LICENSE )?4 0
cc-by-nc-4.0       commons     CC_BY NON_COMMERCIAL 4 0
cc-by-nc-nd-4.0    commons     CC_BY NON_COMMERCIAL NO_DERIVATIVES 4 0
cc-by-nc-sa-4.0    commons     CC_BY NON_COMMERCIAL SHARE_ALIKE 4 0
cc-by-nd-4.0       commons     CC_BY NO_DERIVATIVES 4 0
cc-by-sa-3.0       commons     CC_BY SHARE_ALIKE (LICENSE )?3 0
cc-by-sa-4.0       commons     CC_BY SHARE_ALIKE (LICENSE )?4 0
cddl-1.0           cddl        cddl VERSION1 0
cddl-1.1           cddl        cddl VERSION1 1
cecill-2.1         cecill      cecill (LICENSE )?VERSION2 1
dl-de-by-2.0       datenlizenz  datenlizenz deutschland (– )?namensnennung (– )?VERSION2 0
dl-de-zero-2.0     datenlizenz  datenlizenz deutschland (– )?zero (– )?VERSION2 0
ecl-2.0            educational  educational community LICENSE VERSION2( 0)?
elastic-2.0        elastic     elastic LICENSE VERSION2( 0)?
epl-1.0            eclipse     eclipse public LICENSE VERSION1 0
epl-2.0            eclipse     eclipse public LICENSE VERSION2( 0)?
etalab-2.0         ouverte     licence ouverte (open licence |etalab )?VERSION2 0
eupl-1.1           eupl        eupl VERSION1 1
eupl-1.2           eupl        eupl VERSION1 2
gfdl-1.2           documentation  (gnu )?free documentation LICENSE VERSION1 2
gfdl-1.3           documentation  (gnu )?free documentation LICENSE VERSION1 3
gpl-2.0-or-later   later       (gnu general public LICENSE VERSION2|(gnu )?gpl VERSION2|gplv2)( 0)? ANY_LATER
gpl-3.0-or-later   later       (gnu general public LICENSE VERSION3|(gnu )?gpl VERSION3|gplv3)( 0)? ANY_LATER
gpl-2.0            gnu         gnu general public LICENSE (gpl )?VERSION2( 0)?
gpl-2.0            gnu         version 2 of the gnu general public LICENSE
gpl-2.0            gpl         (gnu )?gpl VERSION2( 0)?
gpl-2.0            gplv2       (gnu )?gplv2
gpl-3.0            gnu         gnu general public LICENSE (gpl )?VERSION3( 0)?
gpl-3.0            gnu         version 3 of the gnu general public LICENSE
gpl-3.0            gpl         (gnu )?gpl VERSION3( 0)?
gpl-3.0            gplv3       (gnu )?gplv3
lgpl-2.0           library     (gnu )?library general public LICENSE( VERSION2( 0)?)?
lgpl-2.1           lesser      (gnu )?lesser general public LICENSE (lgpl )?VERSION2 1
lgpl-2.1           lgpl        (gnu )?lgpl VERSION2 1
lgpl-2.1           lgplv2      (gnu )?lgplv2 1
lgpl-3.0           lesser      (gnu )?lesser general public LICENSE (lgpl )?VERSION3( 0)?
lgpl-3.0           lgpl        (gnu )?lgpl VERSION3( 0)?
lgpl-3.0           lgplv3      (gnu )?lgplv3
mpl-1.1            mozilla     mozilla public LICENSE VERSION1 1
mpl-2.0            mozilla     mozilla public LICENSE VERSION2( 0)?
mpl-2.0            mpl         mpl VERSION2 0
mulanpsl-2.0       mulan       mulan (psl|permissive software LICENSE) VERSION2
ofl-1.1            font        (sil )?open font LICENSE VERSION1 1
ogl-uk-3.0         government  open government LICENSE VERSION3( 0)?
osl-3.0            software    open software LICENSE (osl )?VERSION3( 0)?
php-3.01           php         php LICENSE VERSION3 01|version 3 01 of the php LICENSE
zpl-2.1            zope        zope public LICENSE (zpl )?VERSION2 1
"""

_NAMES = """
0bsd           bsd          (zero clause bsd|bsd zero clause)( LICENSE)?
agpl           affero       (gnu )?affero (general public LICENSE|gpl)
apache         apache       apache (software )?LICENSE
artistic       perl         under the same terms as perl itself
blueoak-1.0.0  oak          blue oak model LICENSE
bsd-2-clause   bsd          ((2|two) clause bsd|bsd (2|two) clause|simplified bsd)( LICENSE)?
bsd-3-clause   bsd          ((3|three) clause bsd|bsd (3|three) clause)( LICENSE)?|(new|revised|modified) bsd LICENSE
bsd-4-clause   bsd          ((4|four) clause bsd|bsd (4|four) clause)( LICENSE)?|original bsd LICENSE
bsd            bsd          bsd (style )?LICENSEd?
bsl-1.0        boost        boost software LICENSE
busl-1.1       business     business source LICENSE
cc-by          cc           cc by
cc-by-nc       cc           cc by nc
cc-by-nc-nd    cc           cc by nc nd
cc-by-nc-sa    cc           cc by nc sa
cc-by-nd       cc           cc by nd
cc-by-sa       cc           cc by sa
cc-by          commons      CC_BY|creative commons (namensnennung|paternité|atribución|reconocimiento)
cc-by-nc       commons      CC_BY (NON_COMMERCIAL|pas d[ ’]utilisation commerciale)
cc-by-nc       commons      creative commons (namensnennung nicht ?kommerziell|atribución no ?comercial)
cc-by-nc-nd    commons      CC_BY NON_COMMERCIAL NO_DERIVATIVES
cc-by-nc-sa    commons      CC_BY NON_COMMERCIAL SHARE_ALIKE
cc-by-nd       commons      CC_BY (NO_DERIVATIVES|pas de modification)
cc-by-sa       commons      CC_BY (SHARE_ALIKE|partage dans les mêmes conditions)
cc-by-sa       commons      creative commons (namensnennung weitergabe unter gleichen|atribución compartir ?igual)
cc0-1.0        cc0          cc0( 1 0)?( universal)?( public domain dedication)?
cc0-1.0        commons      creative commons zero
cddl           development  common development and distribution LICENSE
cdla-permissive  permissive  (cdla|community data LICENSE agreement) permissive
cdla-sharing   sharing      (cdla|community data LICENSE agreement) sharing
cecill         cecill       licence cecill|cecill( b| c)? LICENSE
cpl-1.0        common       common public LICENSE
epl            eclipse      eclipse public LICENSE
eupl           european     european union public LICENSE
gfdl           documentation  gnu free documentation LICENSE
gpl            gnu          gnu (general public LICENSE|public LICENSE|gpl)
gpl            gpl          gpl LICENSEd?
gpl            gnu          (licence publique générale|licencia pública general( de)?) gnu
isc            isc          isc LICENSEd?
lgpl           lesser       (gnu )?lesser (general public LICENSE|gpl)
lgpl           lgpl         gnu lgpl|lgpl LICENSEd?
lppl           latex        latex project public LICENSE
mit-0          mit          mit (no attribution|0 LICENSE)
mit            mit          mit (style |x11 |expat )?LICENSEd?|GRANTED under (the )?mit
mit            mit          (licence|licencia) mit|unter der mit lizenz
mpl            mozilla      mozilla public LICENSE
ms-pl          microsoft    microsoft public LICENSE
ms-rl          microsoft    microsoft reciprocal LICENSE
ncsa           ncsa         ncsa (open source )?LICENSE
odbl-1.0       database     open database LICENSE
odbl-1.0       odbl         odbl
odc-by-1.0     commons      open data commons attribution LICENSE
ofl            font         (sil )?open font LICENSE
ogl            government   open government LICENSE
openrail       openrail     openrail( m)?
openrail       responsible  (open )?responsible ai LICENSE
pddl-1.0       dedication   public domain dedication and LICENSE
polyform-noncommercial  polyform  polyform NON_COMMERCIAL
postgresql     postgresql   postgresql LICENSE
python-2.0     python       python software foundation LICENSE
sspl-1.0       server       server side public LICENSE
unlicense      unlicense    the unlicense
upl-1.0        permissive   universal permissive LICENSE
w3c            w3c          w3c (software|document|software and document)( notice and)? LICENSE
wtfpl          wtfpl        wtfpl
zlib           zlib         zlib (libpng )?LICENSE
"""

_NOTICES = """
all-rights-reserved  reserved      all rights (are )?reserved
all-rights-reserved  vorbehalten   alle rechte vorbehalten
all-rights-reserved  réservés      tous droits réservés
all-rights-reserved  reservados    todos (los derechos|os direitos) reservados|reservados todos los derechos
all-rights-reserved  riservati     tutti i diritti (sono )?riservati
all-rights-reserved  voorbehouden  alle rechten voorbehouden
no-ai-training       train         (may|must|shall) not be used to train (ai|artificial intelligence|machine learning)
no-ai-training       mining        reserved including (those )?for text and data mining
no-redistribution    reproduced    (may|must|shall) not be (copied |published )?(or )?reproduced
no-redistribution    prohibited    unauthori[sz]ed (copying|reproduction|distribution)( [^ ]{1,20}){0,8}? prohibited
non-commercial       only          for (personal (and )?)?NON_COMMERCIAL (use|purposes) only
proprietary          proprietary   proprietary and confidential|confidential and proprietary
proprietary          agreement     end user LICENSE agreement
public-domain        domain        (in|into|to) the public domain
public-domain        gemeinfrei    ist gemeinfrei
public-domain        domaine       dans le domaine public
public-domain        dominio       (de|en el) dominio público
research-only        research      for (academic |NON_COMMERCIAL )?research (use|purposes) only
"""


def _parse_rules(table: str, confidence: float) -> list[LicenseRule]:
    for macro, expansion in _PATTERN_MACROS.items():
        table = table.replace(macro, expansion)
    rows = (line.split(maxsplit=2) for line in table.strip().splitlines())
    return [
        LicenseRule(None if label == "-" else label, keyword, pattern, confidence)
        for label, keyword, pattern in rows
    ]


RULES = [
    *_parse_rules(_NEGATIONS, 0.0),
    *_parse_rules(_SPDX_TAGS, 1.0),
    *_parse_rules(_LICENSE_TEXTS, 0.95),
    *_parse_rules(_LICENSE_URLS, 0.9),
    *_parse_rules(_VERSIONED_NAMES, 0.85),
    *_parse_rules(_NAMES, 0.7),
    *_parse_rules(_NOTICES, 0.5),
]
