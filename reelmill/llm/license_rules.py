"""Signature rules for license detection.

Each line holds a label, a keyword and a regular expression. The expression is matched against the
text's lowercased words joined by single spaces, so "CC BY-NC 4.0" is normalized to "cc by nc 4 0". A
match must consist of whole words and include the keyword. `<2>` matches the common spellings of
version 2, `<2 1>` matches those of version 2.1, and "license" also matches "licence".
"""

# Sentences from the body of a license.
LICENSE_TEXT_RULES = r"""
mit            hereby          permission is hereby granted free of charge to any person obtaining a copy of this
mit            substantial     this permission notice shall be included in all copies or substantial portions
x11            consortium      the name of the x consortium shall not be used in advertising
bsl-1          organization    free of charge to any person or organization obtaining a copy of the software
ncsa           deal            to deal with the software without restriction
isc            fee             for any purpose with or without fee is hereby granted provided that the above
0bsd           fee             for any purpose with or without fee is hereby granted the software is provided
bsd            redistribution  redistribution and use in source and binary forms with or without modification
bsd            redistributions redistributions in binary form must reproduce the above copyright notice
bsd-3-clause   endorse         (?:may|shall) (?:not )?be used to endorse or promote products derived from this software
bsd-4-clause   advertising     all advertising materials mentioning features or use of this software
apache-1.1     apache          this product includes software developed by the apache software foundation
apache-2       reproduction    terms and conditions for use reproduction and distribution
gpl-2          freedom         the licenses for most software are designed to take away your freedom
gpl-3          copyleft        gnu general public license is a free copyleft license for software
agpl-3         cooperation     ensure cooperation with the community in the case of network server software
lgpl-2.1       designated      applies to some specially designated software packages typically libraries
lgpl-3         incorporates    lesser general public license incorporates the terms and conditions of version 3
gfdl           invariant       with no invariant sections (?:with )?no front cover texts
mpl-2          mpl             if a copy of the mpl was not distributed with this file
epl            accompanying    the accompanying program is provided under the terms of this eclipse public license
cddl           cddl            include this cddl header in each file
zlib           misrepresented  the origin of this software must not be misrepresented
unlicense      unencumbered    this is free and unencumbered software released into the public domain
wtfpl          fuck            do what the fuck you want to(?: public license)?
beerware       beer            you can buy me a beer in return
json           evil            the software shall be used for good not evil
artistic       perl            under the same terms as (?:the )?perl(?: 5)?(?: programming language system)? itself
ruby           ruby            under the same terms as ruby(?: itself)?
postgresql     written         without fee and without a written agreement is hereby granted
hpnd           supporting      and this permission notice appear in supporting documentation
ofl            font            neither the font software nor any of its individual components
openssl        openssl         software developed by the openssl project
php            php             this product includes php(?: software)? freely available
ijg            jpeg            based in part on the work of the independent jpeg group
fsfap          royalty         are permitted in any medium without royalty provided the copyright notice
fsful          unlimited       gives unlimited permission to copy (?:and or )?distribute
blessing       blessing        in place of a legal notice here is a blessing
fair           instrument      usage of the works is permitted provided that this instrument is retained
cc0            waived          has waived all copyright and related or neighbou?ring rights
cc0            affirmer        affirmer hereby overtly fully permanently irrevocably and unconditionally waives
pdm            restrictions    identified as being free of known restrictions under copyright law
commons-clause sell            the license does not grant to you the right to sell the software
gutenberg      ebook           this ebook is for the use of anyone anywhere
ogl-uk         sector          contains public sector information licensed under
"""

# URLs at which a license is published.
URL_RULES = r"""
mit            opensource      opensource org licenses? mit
mit            org             mit license org
bsd-2-clause   opensource      opensource org licenses? bsd 2 clause
bsd-3-clause   opensource      opensource org licenses? bsd 3 clause
isc            opensource      opensource org licenses? isc
apache-2       apache          apache org licenses license 2 0
gpl-2          gnu             gnu org licenses (?:old licenses )?gpl 2 0
gpl-3          gnu             gnu org licenses gpl 3 0
lgpl-2.1       gnu             gnu org licenses (?:old licenses )?lgpl 2 1
lgpl-3         gnu             gnu org licenses lgpl 3 0
agpl-3         gnu             gnu org licenses agpl(?: 3 0)?
gfdl           gnu             gnu org (?:licenses|copyleft) fdl
mpl-2          mozilla         mozilla org (?:en us )?mpl 2 0
epl-1          eclipse         eclipse org legal epl v10
epl-2          eclipse         eclipse org legal epl (?:2 0|v20)
bsl-1          boost           boost org license 1 0 txt
unlicense      unlicense       unlicense org
ofl            sil             scripts sil org ofl
cc-by          creativecommons creativecommons org licenses by \d \d
cc-by-sa       creativecommons creativecommons org licenses by sa
cc-by-nd       creativecommons creativecommons org licenses by nd
cc-by-nc       creativecommons creativecommons org licenses by nc
cc-by-nc-sa    creativecommons creativecommons org licenses by nc sa
cc-by-nc-nd    creativecommons creativecommons org licenses by (?:nc nd|nd nc)
cc0            creativecommons creativecommons org publicdomain zero
pdm            creativecommons creativecommons org publicdomain mark
odbl           opendatacommons opendatacommons org licenses odbl
odc-by         opendatacommons opendatacommons org licenses by
pddl           opendatacommons opendatacommons org licenses pddl
ogl-uk         gov             nationalarchives gov uk doc open government license
"""

# Names that identify a specific license.
NAME_RULES = r"""
mit            mit             (?:the )?mit (?:style |open source )?licensed?
mit            mit             license (?:identifier )?mit|(?:licensed|released|distributed) under mit
mit            expat           expat license
mit-0          mit             (?:license (?:identifier )?)?mit (?:0|no attribution)(?: license)?
x11            x11             (?:mit )?x11 license
isc            isc             isc license|license (?:identifier )?isc
0bsd           0bsd            0bsd
0bsd           zero            (?:bsd zero clause|zero clause bsd)(?: license)?
bsd-2-clause   bsd             (?:bsd (?:2|two) clause|(?:2|two) clause bsd|simplified bsd)(?: license)?
bsd-2-clause   freebsd         freebsd license
bsd-3-clause   bsd             (?:bsd (?:3|three) clause|(?:3|three) clause bsd)(?: license)?
bsd-3-clause   bsd             (?:new|modified|revised) bsd license
bsd-4-clause   bsd             (?:bsd (?:4|four) clause|(?:4|four) clause bsd)(?: license)?|original bsd license
bsd-clear      clear           clear bsd license|bsd 3 clause clear
apache-1.1     apache          apache (?:software )?(?:license )?<1 1>
apache-2       apache          apache (?:software )?license <2>|apache <2> licensed?|apache 2 0(?! \d)
apache-2       asl             asl 2 0
gpl-1          general         (?:gnu )?general public license <1>
gpl-2          general         (?:gnu )?general public license (?:gpl )?<2>
gpl-2          foundation      general public license as published by the free software foundation (?:either )?<2>
gpl-2          gpl             (?:gnu )?gpl <2>
gpl-2          gplv2           (?:gnu )?gplv2
gpl-3          general         (?:gnu )?general public license (?:gpl )?<3>
gpl-3          foundation      general public license as published by the free software foundation (?:either )?<3>
gpl-3          gpl             (?:gnu )?gpl <3>
gpl-3          gplv3           (?:gnu )?gplv3
lgpl-2         library         (?:gnu )?library general public license (?:as published (?:\S+ ){5,6})?<2>
lgpl-2.1       lesser          (?:gnu )?lesser general public license (?:lgpl |as published (?:\S+ ){5,6})?<2 1>
lgpl-2.1       lgpl            (?:gnu )?lgpl <2 1>
lgpl-2.1       lgplv2          (?:gnu )?lgplv2 1
lgpl-3         lesser          (?:gnu )?lesser general public license (?:lgpl |as published (?:\S+ ){5,6})?<3>
lgpl-3         lgpl            (?:gnu )?lgpl <3>
lgpl-3         lgplv3          (?:gnu )?lgplv3
agpl-3         affero          (?:gnu )?affero general public license (?:agpl |as published (?:\S+ ){5,6})?<3>
agpl-3         agpl            (?:gnu )?agpl <3>
agpl-3         agplv3          (?:gnu )?agplv3
gfdl-1.2       documentation   gnu free documentation license <1 2>
gfdl-1.3       documentation   gnu free documentation license <1 3>
mpl-1.1        mozilla         mozilla public license <1 1>
mpl-1.1        mpl             mpl <1 1>
mpl-2          mozilla         mozilla public license <2>
mpl-2          mpl             mpl <2>
npl            netscape        netscape public license
epl-1          eclipse         eclipse public license <1>
epl-1          epl             epl 1 0
epl-2          eclipse         eclipse public license <2>
epl-2          epl             epl 2 0
edl            eclipse         eclipse distribution license
cpl            common          common public license
cpal           attribution     common public attribution license
cddl           development     common development and distribution license
cddl           cddl            cddl (?:<1 1>|<1>|license)
eupl           european        european union public license
eupl           eupl            eupl (?:<1 1>|<1 2>)|under the eupl
cecill         cecill          cecill (?:free software )?(?:license|<2 1>|<2>)
cecill-b       cecill          cecill b
cecill-c       cecill          cecill c
artistic-1     artistic        artistic license <1>|artistic 1 0
artistic-2     artistic        artistic license <2>|artistic 2 0
afl            academic        academic free license
osl            software        open software license
ecl-2          educational     educational community license
bsl-1          boost           boost software license
bsl-1          bsl             bsl 1 0
zlib           zlib            zlib (?:libpng )?license|license identifier zlib
libpng         libpng          libpng license
unlicense      unlicense       (?:the|identifier) unlicense
wtfpl          wtfpl           wtfpl
beerware       beer            beer ware license
psf-2          python          python software foundation license
psf-2          psf             psf (?:license|2 0)
php            php             php license
ruby           ruby            ruby(?: s)? license
postgresql     postgresql      postgresql license
openssl        openssl         openssl license
openldap       openldap        openldap public license
ncsa           ncsa            ncsa open source license
ms-pl          microsoft       microsoft public license
ms-rl          microsoft       microsoft reciprocal license
apsl           apple           apple public source license
ipl            ibm             ibm public license
spl            sun             sun public license
sissl          sun             sun industry standards source license
qpl            q               q public license
rpl            reciprocal      reciprocal public license
lppl           latex           latex project public license
lpl            lucent          lucent public license
zpl            zope            zope public license
nasa           nasa            nasa open source agreement
upl            permissive      universal permissive license
mulan          mulan           mulan (?:permissive software license|psl)
blueoak        oak             blue oak model license
sleepycat      sleepycat       sleepycat (?:public )?license
vim            vim             vim license
w3c            w3c             w3c (?:software|document) (?:and document )?(?:notice and )?license
unicode        unicode         unicode (?:inc )?license
ftl            freetype        freetype (?:project )?license
ofl            font            (?:sil )?open font license
cern-ohl       cern            cern (?:open hardware license|ohl)
busl           business        business source license
sspl           server          server side public license
elastic        elastic         elastic license
fsl            functional      functional source license
polyform       polyform        polyform (?:noncommercial|shield|strict|perimeter|small business)
commons-clause commons         commons clause
hippocratic    hippocratic     hippocratic license
openrail       rail            open rail m|responsible ai license rail
openrail       openrail        openrail
cc-by          cc              cc by \d \d|under (?:a |the )?cc by|cc by license
cc-by          attribution     creative commons attribution
cc-by          namensnennung   creative commons namensnennung
cc-by          reconocimiento  creative commons reconocimiento
cc-by-sa       cc              (?:under (?:a |the )?)?cc by sa
cc-by-sa       attribution     (?:creative commons )?attribution share ?alike
cc-by-sa       namensnennung   (?:creative commons )?namensnennung weitergabe unter gleichen bedingungen
cc-by-sa       partage         (?:creative commons )?attribution partage dans les m\S+mes conditions
cc-by-nd       cc              (?:under (?:a |the )?)?cc by nd
cc-by-nd       attribution     (?:creative commons )?attribution no ?deriv(?:s|atives|ative works)
cc-by-nc       cc              (?:under (?:a |the )?)?cc by nc
cc-by-nc       attribution     (?:creative commons )?attribution non ?commercial
cc-by-nc       namensnennung   (?:creative commons )?namensnennung nicht ?kommerziell
cc-by-nc       commerciale     (?:creative commons )?attribution pas d\S* ?utilisation commerciale
cc-by-nc       reconocimiento  (?:creative commons )?reconocimiento no ?comercial
cc-by-nc-sa    cc              (?:under (?:a |the )?)?cc by nc sa
cc-by-nc-sa    attribution     (?:creative commons )?attribution non ?commercial share ?alike
cc-by-nc-nd    cc              (?:under (?:a |the )?)?cc by nc nd
cc-by-nc-nd    attribution     (?:creative commons )?attribution non ?commercial no ?deriv(?:s|atives|ative works)
cc0            cc0             cc0(?: 1 0)?(?: universal)?(?: public domain dedication)?
cc0            zero            creative commons zero
pdm            mark            public domain mark
odbl           database        open database license
odbl           odbl            odbl
odc-by         commons         open data commons attribution license
pddl           dedication      public domain dedication and license
cdla           community       community data license agreement
ogl-uk         government      open government license
ogl-canada     canada          open government license canada
etalab         ouverte         license ouverte
dl-de          datenlizenz     datenlizenz deutschland
fal            art             free art license|license art libre
opl            publication     open publication license
"""

# License families, and rights notices that do not name a license.
NOTICE_RULES = r"""
gpl            general         (?:gnu )?general public license
gpl            gpl             gnu gpl|under (?:the )?gpl|gpl licensed?
lgpl           general         (?:gnu )?(?:lesser|library) general public license
lgpl           lgpl            (?:gnu )?lgpl
agpl           affero          (?:gnu )?affero general public license
gfdl           documentation   gnu free documentation license
apache         apache          apache (?:software )?license
bsd            bsd             bsd (?:style |like )?licensed?
mpl            mozilla         mozilla public license
epl            eclipse         eclipse public license
artistic       artistic        (?:under|of) the artistic license
cc             creative        creative commons (?:public )?(?:license|lizenz)|licen(?:ce|cia) creative commons
public-domain  domain          (?:in|into|to) the public domain
public-domain  gemeinfrei      ist gemeinfrei
public-domain  domaine         dans le domaine public
public-domain  dominio         (?:de|en el) dominio p\S+blico
us-government  government      work of the (?:united states|u s) (?:federal )?government
proprietary    reserved        all rights reserved
proprietary    vorbehalten     alle rechte vorbehalten
proprietary    droits          tous droits r\S+serv\S+s
proprietary    derechos        todos los derechos reservados
proprietary    diritti         tutti i diritti riservati
proprietary    direitos        todos os direitos reservados
proprietary    voorbehouden    alle rechten voorbehouden
proprietary    confidential    proprietary and confidential|confidential and proprietary
proprietary    reproduced      no part of this \S+ may be reproduced
proprietary    prohibited      unauthori[sz]ed (?:copying|reproduction|distribution) (?:\S+ ){1,9}prohibited
eula           agreement       end user license agreement
non-commercial only            for (?:personal (?:and )?)?non ?commercial (?:use|purposes) only
research-only  research        for (?:academic )?research (?:use|purposes) only
no-ai-training train           (?:may|must|shall) not be used to train (?:ai|artificial intelligence|machine learning)
no-ai-training mining          text and data mining (?:rights )?(?:is|are) (?:reserved|prohibited)
"""

# Rule tables in descending priority, each with the confidence assigned to its detections.
CONFIDENCE_TIERS = (
    (LICENSE_TEXT_RULES, 0.99),
    (URL_RULES, 0.95),
    (NAME_RULES, 0.9),
    (NOTICE_RULES, 0.6),
)

# Phrases that are always reported, regardless of overlapping matches.
PINNED_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
