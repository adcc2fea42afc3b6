"""Hand-written signatures for detecting licenses and other terms of use.

Each line has a label, a keyword and a regular expression. The expression matches whole words in
normalized text, which is lowercased with punctuation collapsed to single spaces, so "GPL-2.0+"
becomes ``gpl 2 0``. The keyword must appear as a word in every match. ``~`` expands to an optional
version prefix, and ``license`` also matches ``licence``.
"""

# Plain names of the three most common licenses. Always reported, regardless of other matches.
BASE_PHRASES = """
mit                 mit           mit license
apache              apache        apache license
gpl                 general       general public license
"""

# Phrases that indicate terms of use without naming a license.
HINTS = r"""
proprietary         reserved      all rights (?:are )?reserved
proprietary         vorbehalten   alle rechte vorbehalten
proprietary         droits        tous (?:les )?droits (?:sont )?réservés
proprietary         derechos      todos los derechos reservados
proprietary         direitos      todos os direitos reservados
proprietary         diritti       tutti i diritti (?:sono )?riservati
proprietary         voorbehouden  alle rechten voorbehouden
proprietary         confidential  proprietary and confidential|confidential and proprietary
proprietary         prohibited    unauthori[sz]ed (?:copying|reproduction) (?:\S+ ){0,9}prohibited
proprietary         reproduced    no part of this \S+ may be reproduced
proprietary         rewritten     may not be published broadcast rewritten or redistributed
proprietary         agreement     end user license agreement
non-commercial      commercial    for non commercial (?:use|purposes) only
non-commercial      noncommercial for noncommercial (?:use|purposes) only
non-commercial      commercial    not for commercial use|commercial use is prohibited
non-commercial      personal      for personal use only
research-only       research      for (?:academic )?research (?:use|purposes) only
no-training         train         may not be used to train (?:\S+ ){0,3}(?:models|systems)
no-training         mining        text and data mining (?:is prohibited|rights are reserved)
public-domain       domain        (?:released|placed|dedicated) (?:in|into|to) the public domain
public-domain       domain        this (?:work|file|code|text|software) is in the public domain
public-domain       restrictions  no known copyright restrictions
public-domain       disclaims     the author disclaims copyright to this source code
us-government       government    work of the (?:united states|u s) (?:federal )?government
creative-commons    commons       creative commons license|license creative commons
creative-commons    reserved      some rights reserved
"""

# License families, named without a version or variant.
FAMILIES = r"""
afl                 academic      academic free license
agpl                affero        (?:gnu )?affero (?:general public license|gpl)
agpl                agpl          (?:gnu|under the) agpl|agpl license
apache              apache        apache (?:software )?license
apsl                apple         apple public source license
artistic            artistic      (?:perl|under the) artistic license
bsd                 bsd           bsd (?:style )?licensed?
cc-by               attribution   creative commons attribution(?! non| no ?deriv| share)
cc-by               cc            cc by
cc-by-nc            attribution   attribution non ?commercial
cc-by-nc            cc            cc by nc
cc-by-nc-nd         attribution   attribution non ?commercial no ?deriv(?:s|atives|ative works)
cc-by-nc-nd         cc            cc by nc nd
cc-by-nc-sa         attribution   attribution non ?commercial share ?alike
cc-by-nc-sa         cc            cc by nc sa
cc-by-nd            attribution   attribution no ?deriv(?:s|atives|ative works)
cc-by-nd            cc            cc by nd
cc-by-sa            attribution   attribution share ?alike
cc-by-sa            cc            cc by sa
cddl                distribution  common development and distribution license
cdla                community     community data license agreement
cecill              cecill        cecill license|license cecill
cern-ohl            cern          cern (?:open hardware license|ohl)
ecl                 educational   educational community license
epl                 eclipse       eclipse public license
eupl                european      european union public license
gfdl                documentation (?:gnu )?free documentation license
gpl                 gnu           gnu (?:general )?public license|gnu gpl
gpl                 gpl           under the gpl|gpl licensed?
lgpl                lesser        (?:gnu )?lesser (?:general public license|gpl)
lgpl                library       (?:gnu )?library general public license
lgpl                lgpl          (?:gnu|under the) lgpl|lgpl license
lppl                latex         latex project public license
mit                 mit           mit (?:style |x11 )?licensed?|licensed under (?:the )?mit
mit                 expat         expat license
mpl                 mozilla       mozilla public license
mulan               mulan         mulan permissive software license
ofl                 font          (?:sil )?open font license
ogl                 government    open government license
osl                 software      open software license
rail                responsible   responsible ai license
zpl                 zope          zope public license
"""

# Specific licenses, matched by name or short identifier.
LICENSE_NAMES = r"""
0bsd                0bsd          0bsd
0bsd                bsd           zero clause bsd(?: license)?|bsd zero clause(?: license)?
afl-2.1             academic      academic free license ~2 1
afl-3.0             academic      academic free license ~3(?: 0)?
afl-3.0             afl           afl ~3 0
agpl-3.0            affero        (?:gnu )?affero general public license ~3(?: 0)?
agpl-3.0            agpl          agpl ~3(?: 0)?
agpl-3.0            agplv3        agplv3
apache-1.0          apache        apache (?:software )?license ~1 0
apache-1.1          apache        apache (?:software )?license ~1 1
apache-2.0          apache        apache (?:software )?license ~2(?: 0)?
apache-2.0          apache        apache ~2(?: 0)? licensed?|(?:identifier|license|under) apache 2 0
apsl-2.0            apple         apple public source license ~2(?: 0)?
artistic-1.0        artistic      artistic (?:license )?~1 0
artistic-2.0        artistic      artistic (?:license )?~2 0
beerware            ware          beer ware license
beerware            beerware      beerware
blueoak-1.0.0       oak           blue oak model license
bsd-2-clause        bsd           bsd (?:2|two) clause|(?:2|two) clause bsd
bsd-2-clause        simplified    simplified bsd license
bsd-2-clause        freebsd       freebsd license
bsd-3-clause        bsd           bsd (?:3|three) clause|(?:3|three) clause bsd
bsd-3-clause        bsd           (?:new|modified|revised) bsd license
bsd-3-clause-clear  clear         clear bsd license|bsd 3 clause clear
bsd-4-clause        bsd           bsd (?:4|four) clause|(?:4|four) clause bsd|original bsd license
bsl-1.0             boost         boost software license
bsl-1.0             bsl           bsl 1 0
busl-1.1            business      business source license
busl-1.1            busl          busl 1 1
cc-by-2.0           cc            cc by 2 0
cc-by-2.5           cc            cc by 2 5
cc-by-3.0           cc            cc by 3 0
cc-by-3.0           attribution   commons attribution (?:license )?3 0
cc-by-4.0           cc            cc by 4 0
cc-by-4.0           attribution   commons attribution (?:license )?4 0
cc-by-nc-3.0        cc            cc by nc 3 0
cc-by-nc-3.0        attribution   attribution non ?commercial 3 0
cc-by-nc-4.0        cc            cc by nc 4 0
cc-by-nc-4.0        attribution   attribution non ?commercial 4 0
cc-by-nc-nd-3.0     cc            cc by nc nd 3 0
cc-by-nc-nd-3.0     attribution   attribution non ?commercial no ?derivs 3 0
cc-by-nc-nd-4.0     cc            cc by nc nd 4 0
cc-by-nc-nd-4.0     attribution   attribution non ?commercial no ?derivatives 4 0
cc-by-nc-sa-3.0     cc            cc by nc sa 3 0
cc-by-nc-sa-3.0     attribution   attribution non ?commercial share ?alike 3 0
cc-by-nc-sa-4.0     cc            cc by nc sa 4 0
cc-by-nc-sa-4.0     attribution   attribution non ?commercial share ?alike 4 0
cc-by-nd-3.0        cc            cc by nd 3 0
cc-by-nd-3.0        attribution   attribution no ?derivs 3 0
cc-by-nd-4.0        cc            cc by nd 4 0
cc-by-nd-4.0        attribution   attribution no ?derivatives 4 0
cc-by-sa-2.0        cc            cc by sa 2 0
cc-by-sa-2.5        cc            cc by sa 2 5
cc-by-sa-3.0        cc            cc by sa 3 0
cc-by-sa-3.0        attribution   attribution share ?alike (?:license )?3 0
cc-by-sa-4.0        cc            cc by sa 4 0
cc-by-sa-4.0        attribution   attribution share ?alike (?:license )?4 0
cc0-1.0             cc0           cc0(?: 1 0)?
cc0-1.0             zero          creative commons zero|cc zero
cddl-1.0            cddl          cddl ~1 0
cddl-1.1            cddl          cddl ~1 1
cdla-permissive     permissive    (?:cdla|data license agreement) permissive
cdla-sharing        sharing       (?:cdla|data license agreement) sharing
cecill-2.1          cecill        cecill (?:license )?~2 1
cecill-b            cecill        cecill b
cecill-c            cecill        cecill c
cpal-1.0            attribution   common public attribution license
cpl-1.0             common        common public license
cpol-1.02           project       code project open license
dl-de-by-2.0        datenlizenz   datenlizenz deutschland (?:\S+ )?namensnennung
ecl-2.0             educational   educational community license ~2(?: 0)?
edl-1.0             eclipse       eclipse distribution license
efl-2.0             eiffel        eiffel forum license ~2
elastic-2.0         elastic       elastic license ~2(?: 0)?
epl-1.0             eclipse       eclipse public license ~1 0
epl-1.0             epl           epl ~1 0
epl-2.0             eclipse       eclipse public license ~2 0
epl-2.0             epl           epl ~2 0
etalab-2.0          ouverte       license ouverte ~2 0
eupl-1.1            eupl          eupl ~1 1
eupl-1.2            eupl          eupl ~1 2
eupl-1.2            european      european union public license ~1 2
fal                 art           free art license|license art libre
ftl                 freetype      freetype (?:project )?license
gfdl-1.2            documentation free documentation license ~1 2
gfdl-1.3            documentation free documentation license ~1 3
gfdl-1.3            gfdl          gfdl ~1 3
gpl-1.0             general       (?:gnu|the) general public license ~1(?: 0)?
gpl-2.0             general       (?:gnu|the) general public license ~2(?: 0)?
gpl-2.0             gpl           gpl ~2(?: 0)?
gpl-2.0             gplv2         gplv2
gpl-3.0             general       (?:gnu|the) general public license ~3(?: 0)?
gpl-3.0             gpl           gpl ~3(?: 0)?
gpl-3.0             gplv3         gplv3
gutenberg           gutenberg     project gutenberg (?:tm )?license
hippocratic         hippocratic   hippocratic license
hpnd                historical    historical permission notice and disclaimer
ipl-1.0             ibm           ibm public license
isc                 isc           isc licensed?|identifier isc
lgpl-2.0            library       library general public license ~2(?: 0)?
lgpl-2.0            lgpl          lgpl ~2 0
lgpl-2.1            lesser        lesser (?:general public license|gpl) ~2 1
lgpl-2.1            lgpl          lgpl ~2 1
lgpl-2.1            lgplv2        lgplv2 1
lgpl-3.0            lesser        lesser (?:general public license|gpl) ~3(?: 0)?
lgpl-3.0            lgpl          lgpl ~3(?: 0)?
lgpl-3.0            lgplv3        lgplv3
lppl-1.3c           lppl          lppl ~1 3c
mit                 spdx          spdx license identifier mit(?! 0)
mit-0               mit           mit no attribution(?: license)?|identifier mit 0
mpl-1.1             mozilla       mozilla public license ~1 1
mpl-1.1             mpl           mpl ~1 1
mpl-2.0             mozilla       mozilla public license ~2(?: 0)?
mpl-2.0             mpl           mpl ~2 0
ms-pl               microsoft     microsoft public license
ms-rl               microsoft     microsoft reciprocal license
ncsa                ncsa          ncsa open source license
odbl-1.0            database      open database license
odbl-1.0            odbl          odbl
odc-by-1.0          attribution   open data commons attribution license
odc-by-1.0          odc           odc by
ofl-1.1             font          open font license ~1 1
ofl-1.1             ofl           ofl ~1 1
ogl-uk-3.0          government    open government license ~3(?: 0)?
openldap            openldap      openldap public license
openrail            openrail      openrail(?: m)?
openssl             openssl       openssl license
osl-3.0             software      open software license ~3(?: 0)?
pddl-1.0            dedication    public domain dedication and license
pdm-1.0             mark          public domain mark
php-3.01            php           php license ~3 01
polyform-nc         polyform      polyform noncommercial
postgresql          postgresql    postgresql license
psf-2.0             python        python software foundation license
qpl-1.0             q             q public license
ruby                ruby          ruby license|same terms as ruby
sleepycat           sleepycat     sleepycat (?:public )?license
sspl-1.0            server        server side public license
unicode             unicode       unicode license
unlicense           unlicense     (?:the|identifier) unlicense
upl-1.0             universal     universal permissive license
vim                 vim           vim license
w3c                 w3c           w3c (?:software |document |and |notice )+license
wtfpl               wtfpl         wtfpl
x11                 x11           the x11 license
zlib                zlib          zlib (?:libpng )?license
zpl-2.1             zope          zope public license (?:zpl )?~2 1
"""

# URLs where licenses are published.
LICENSE_URLS = r"""
agpl-3.0            agpl          gnu org licenses agpl(?: 3 0)?
apache-2.0          apache        apache org licenses license 2 0
bsl-1.0             boost         boost org license 1 0
cc-by               licenses      creativecommons org licenses by \d \d
cc-by-nc            licenses      creativecommons org licenses by nc \d \d
cc-by-nc-nd         licenses      creativecommons org licenses by nc nd \d \d
cc-by-nc-sa         licenses      creativecommons org licenses by nc sa \d \d
cc-by-nd            licenses      creativecommons org licenses by nd \d \d
cc-by-sa            licenses      creativecommons org licenses by sa \d \d
cc0-1.0             publicdomain  creativecommons org publicdomain zero 1 0
epl-1.0             eclipse       eclipse org legal epl v10
mit                 opensource    opensource org licenses? mit(?: license)?
pdm-1.0             publicdomain  creativecommons org publicdomain mark 1 0
unlicense           unlicense     unlicense org
"""

# Excerpts from license texts or their standard notices.
LICENSE_TEXTS = r"""
agpl-3.0            affero        gnu affero general public license as published (?:\S+ ){1,7}~3
apache-2.0          asf           licensed to the apache software foundation asf under one or more
artistic            perl          under the same terms as perl itself
beerware            beer          you can buy me a beer in return
bsd                 binary        redistribution and use in source and binary forms
bsd-3-clause        endorse       may be used to endorse or promote products derived from this
bsd-4-clause        advertising   all advertising materials mentioning features or use of this
bsl-1.0             organization  to any person or organization obtaining a copy of the software
gfdl                invariant     with no invariant sections no front cover texts
gpl-2.0             published     gnu general public license as published (?:\S+ ){1,7}~2
gpl-3.0             published     gnu general public license as published (?:\S+ ){1,7}~3
isc                 fee           distribute this software for any purpose with or without fee
json                evil          the software shall be used for good not evil
lgpl-2.0            library       gnu library general public license as published (?:\S+ ){1,7}~2
lgpl-2.1            lesser        gnu lesser general public license as published (?:\S+ ){1,7}~2 1
lgpl-3.0            lesser        gnu lesser general public license as published (?:\S+ ){1,7}~3
mit                 hereby        is hereby granted free of charge to any person obtaining
mpl-2.0             mpl           if a copy of the mpl was not distributed with this file
unlicense           unencumbered  free and unencumbered software released into the public domain
zlib                origin        the origin of this software must not be misrepresented
"""

# Ordered from weakest to strongest evidence. A table's index is its priority.
TABLES_BY_PRIORITY = (
    BASE_PHRASES,
    HINTS,
    FAMILIES,
    LICENSE_NAMES,
    LICENSE_URLS,
    LICENSE_TEXTS,
)
