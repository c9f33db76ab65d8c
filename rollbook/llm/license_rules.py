"""Detection rules for licenses and rights statements.

Each pattern is a regular expression over normalised text: lower-case words separated by single
spaces, with no punctuation, so "GPL-2.0+" becomes `gpl 2 0`. Patterns must match whole words. A
rule's keyword must appear in every match and acts as a prefilter: the pattern runs only on texts
that contain it, so rarer keywords are better.

Rules are listed in descending priority. Negations take precedence over all other rules, and
explicit identifiers take precedence over license names.
"""

from __future__ import annotations

from typing import NamedTuple


class Rule(NamedTuple):
    """A detection rule. Unlabelled rules report nothing and only suppress matches they cover."""

    label: str | None
    keyword: str
    pattern: str
    confidence: float


# Angle-bracket macros that are expanded in the patterns below.
_PATTERN_MACROS = {
    "<license>": "licen[cs]e",
    "<v>": "(version |v |v)?",
    "<gnu>": "(gnu )?",
    "<granted>": "(licen[cs]ed|released|distributed|published|available|provided) under( the)?",
    "<later>": "or (at your option )?(any )?(later|newer)( version)?",
    "<spdx>": "spdx license identifier",
    "<cc>": "creative commons attribution",
    "<nc>": "non ?commercial",
    "<sa>": "share ?alike",
    "<nd>": "no ?deriv(s|atives|ative works)",
    "<words>": "([^ ]+ ){0,6}?",
}

# Each line holds a label, a keyword and a pattern.
_NEGATION_RULES = """
-  not     not <granted> <gnu>(lesser |affero )?general public <license>( <v>[123]( [01])?)?
-  not     not <granted> <gnu>[al]?gpl(v[23])?( <v>[123]( [01])?)?
-  not     not <granted> (mit|bsd|isc|apache|mozilla public|eclipse public) <license>
-  not     not <granted> (a )?creative commons
-  not     not (in|part of) the public domain
-  longer  no longer <granted> <words><license>
-  domain  public domain names?( system| servers?)?
"""

_SPDX_RULES = """
0bsd         spdx  <spdx> 0bsd
afl          spdx  <spdx> afl [123] [012]
agpl-3.0     spdx  <spdx> agpl 3 0( only| or later)?
apache-1.1   spdx  <spdx> apache 1 1
apache-2.0   spdx  <spdx> apache 2 0
artistic     spdx  <spdx> artistic [12] 0
blueoak      spdx  <spdx> blueoak 1 0 0
boost        spdx  <spdx> bsl 1 0
bsd-2-clause spdx  <spdx> bsd 2 clause( patent| views)?
bsd-3-clause spdx  <spdx> bsd 3 clause( clear)?
bsd-4-clause spdx  <spdx> bsd 4 clause
busl         spdx  <spdx> busl 1 1
cc0          spdx  <spdx> cc0 1 0
cddl         spdx  <spdx> cddl 1 [01]
epl-1.0      spdx  <spdx> epl 1 0
epl-2.0      spdx  <spdx> epl 2 0
eupl         spdx  <spdx> eupl 1 [012]
gfdl         spdx  <spdx> gfdl 1 [123]
gpl-2.0      spdx  <spdx> gpl 2 0( only)?
gpl-2.0+     spdx  <spdx> gpl 2 0 or later
gpl-3.0      spdx  <spdx> gpl 3 0( only)?
gpl-3.0+     spdx  <spdx> gpl 3 0 or later
isc          spdx  <spdx> isc
lgpl-2.0     spdx  <spdx> lgpl 2 0( only| or later)?
lgpl-2.1     spdx  <spdx> lgpl 2 1( only| or later)?
lgpl-3.0     spdx  <spdx> lgpl 3 0( only| or later)?
mit          spdx  <spdx> mit
mit-0        spdx  <spdx> mit 0
mpl-1.1      spdx  <spdx> mpl 1 1
mpl-2.0      spdx  <spdx> mpl 2 0
ms-pl        spdx  <spdx> ms pl
ncsa         spdx  <spdx> ncsa
ofl          spdx  <spdx> ofl 1 [01]
postgresql   spdx  <spdx> postgresql
python       spdx  <spdx> (python|psf) 2 0
unlicense    spdx  <spdx> unlicense
upl          spdx  <spdx> upl 1 0
zlib         spdx  <spdx> zlib
"""

_URL_RULES = """
agpl-3.0     agpl             gnu org licenses agpl( 3 0)?
apache-2.0   apache           apache org licenses license 2 0
boost        boost            boost org license 1 0
bsd-2-clause opensource       opensource org licenses? bsd 2 clause
bsd-3-clause opensource       opensource org licenses? bsd 3 clause
cc-by        creativecommons  creativecommons org licenses by
cc-by-nc     creativecommons  creativecommons org licenses by nc
cc-by-nc-nd  creativecommons  creativecommons org licenses by nc nd
cc-by-nc-sa  creativecommons  creativecommons org licenses by nc sa
cc-by-nd     creativecommons  creativecommons org licenses by nd
cc-by-sa     creativecommons  creativecommons org licenses by sa
cc0          creativecommons  creativecommons org publicdomain zero
epl-1.0      eclipse          eclipse org legal epl v10
epl-2.0      eclipse          eclipse org legal epl (2 0|v20)
gfdl         fdl              gnu org (licenses|copyleft) fdl
gpl          gnu              gnu org (licenses|copyleft) gpl
gpl-2.0      gnu              gnu org licenses (old licenses )?gpl 2 0
gpl-3.0      gnu              gnu org licenses gpl 3 0
isc          opensource       opensource org licenses? isc
lgpl         lgpl             gnu org licenses (old licenses )?lgpl
lgpl-2.1     lgpl             gnu org licenses (old licenses )?lgpl 2 1
lgpl-3.0     lgpl             gnu org licenses lgpl 3 0
mit          opensource       opensource org licenses? mit
mpl-2.0      mozilla          mozilla org mpl 2 0
odbl         opendatacommons  opendatacommons org licenses odbl
odc-by       opendatacommons  opendatacommons org licenses by
ofl          sil              scripts sil org ofl
pddl         opendatacommons  opendatacommons org licenses pddl
public-domain creativecommons creativecommons org publicdomain mark
unlicense    unlicense        unlicense org
"""

_LICENSE_TEXT_RULES = """
0bsd         hereby          with or without fee is hereby granted the software is provided as is
apache-2.0   asf             licensed to the apache software foundation asf under one or more
beerware     beer            you can buy me a beer in return
boost        organization    to any person or organization obtaining a copy of the software
bsd          redistribution  redistribution and use in source and binary forms
bsd-3-clause endorse         be used to endorse or promote products derived from this software
bsd-4-clause advertising     all advertising materials mentioning features or use of this software
cc0          waived          has waived all copyright and related or neighbou?ring rights
gfdl         invariant       with no invariant sections no front cover texts
isc          hereby          for any purpose with or without fee is hereby granted provided that
json         evil            the software shall be used for good not evil
mit          hereby          permission is hereby granted free of charge to any person obtaining
mpl-2.0      mpl             if a copy of the mpl was not distributed with this file
openssl      openssl         includes software developed by the openssl project
php          php             this product includes php software
postgresql   agreement       without fee and without a written agreement is hereby granted
unlicense    unencumbered    free and unencumbered software released into the public domain
zlib         misrepresented  the origin of this software must not be misrepresented
fsf-permissive royalty       permitted in any medium without royalty provided the copyright notice
"""

_VERSION_RULES = """
agpl-3.0     affero     <gnu>affero general public <license> <v>3( 0)?
agpl-3.0     affero     affero general public <license> as published by <words>version 3
agpl-3.0     agpl       agpl <v>3( 0)?
agpl-3.0     agplv3     agplv3
apache-1.1   apache     apache (software )?<license> <v>1 1
apache-2.0   apache     apache (software )?<license> <v>2( 0)?
apache-2.0   apache     apache <v>2( 0)? (<license>|licen[cs]ed)
apache-2.0   apache     <granted> apache <v>2( 0)?
artistic     artistic   artistic <license> <v>[12] 0
cc-by        cc         cc by [1-4] [05]
cc-by        commons    <cc>
cc-by-nc     cc         cc by nc( [1-4] [05])?
cc-by-nc     commons    <cc> <nc>
cc-by-nc-nd  cc         cc by nc nd( [1-4] [05])?
cc-by-nc-nd  commons    <cc> <nc> <nd>
cc-by-nc-sa  cc         cc by nc sa( [1-4] [05])?
cc-by-nc-sa  commons    <cc> <nc> <sa>
cc-by-nd     cc         cc by nd( [1-4] [05])?
cc-by-nd     commons    <cc> <nd>
cc-by-sa     cc         cc by sa( [1-4] [05])?
cc-by-sa     commons    <cc> <sa>
cc0          cc0        cc0( 1 0)?( universal)?( public domain dedication)?
cc0          commons    creative commons zero
cddl         cddl       cddl <v>1 [01]
epl-1.0      eclipse    eclipse public <license> <v>1 0
epl-1.0      epl        epl <v>1 0
epl-2.0      eclipse    eclipse public <license> <v>2 0
epl-2.0      epl        epl <v>2 0
eupl         eupl       eupl <v>1 [012]
gfdl         gfdl       gfdl <v>1 [123]
gpl-1.0      general    <gnu>general public <license> <v>1( 0)?
gpl-2.0      general    <gnu>general public <license> <v>2( 0)?
gpl-2.0      general    version 2 of the <gnu>general public <license>
gpl-2.0      gpl        gpl <v>2( 0)?
gpl-2.0      gplv2      gplv2
gpl-2.0+     general    <gnu>general public <license> <v>2( 0)? <later>
gpl-2.0+     general    gnu general public <license> as published by <words>2 of the license <later>
gpl-2.0+     gpl        gpl <v>2( 0)? <later>
gpl-2.0+     gplv2      gplv2 <later>
gpl-3.0      general    <gnu>general public <license> <v>3( 0)?
gpl-3.0      general    version 3 of the <gnu>general public <license>
gpl-3.0      gpl        gpl <v>3( 0)?
gpl-3.0      gplv3      gplv3
gpl-3.0+     general    <gnu>general public <license> <v>3( 0)? <later>
gpl-3.0+     general    gnu general public <license> as published by <words>3 of the license <later>
gpl-3.0+     gpl        gpl <v>3( 0)? <later>
gpl-3.0+     gplv3      gplv3 <later>
lgpl-2.0     library    <gnu>library general public <license>( <v>2( 0)?)?
lgpl-2.1     lesser     <gnu>lesser general public <license> <v>2 1
lgpl-2.1     lesser     lesser general public <license> as published by <words>version 2 1
lgpl-2.1     lgpl       lgpl <v>2 1
lgpl-2.1     lgplv2     lgplv2 1
lgpl-3.0     lesser     <gnu>lesser general public <license> <v>3( 0)?
lgpl-3.0     lesser     lesser general public <license> as published by <words>version 3
lgpl-3.0     lgpl       lgpl <v>3( 0)?
lgpl-3.0     lgplv3     lgplv3
mpl-1.1      mozilla    mozilla public <license> <v>1 1
mpl-1.1      mpl        mpl <v>1 1
mpl-2.0      mozilla    mozilla public <license> <v>2( 0)?
mpl-2.0      mpl        mpl <v>2( 0)?
"""

_NAME_RULES = """
0bsd         bsd          (zero clause bsd|bsd zero clause)( <license>)?
afl          academic     academic free <license>
agpl         affero       <gnu>affero (general public <license>|gpl)
agpl         agpl         (gnu|<granted>) agpl
apache       apache       apache (software )?<license>
artistic     artistic     (perl artistic|<granted> artistic) <license>
artistic     perl         under the same terms as perl( 5)? itself
beerware     beerware     beerware( <license>)?
blueoak      oak          blue oak model <license>
boost        boost        boost software <license>
bsd          bsd          bsd (style |like )?(<license>|licen[cs]ed)
bsd-2-clause bsd          (bsd (2|two) clause|(2|two) clause bsd)( <license>)?
bsd-2-clause simplified   simplified bsd <license>
bsd-2-clause freebsd      freebsd <license>
bsd-3-clause bsd          (bsd (3|three) clause|(3|three) clause bsd)( <license>)?
bsd-3-clause bsd          (new|modified|revised) bsd <license>
bsd-4-clause bsd          (bsd (4|four) clause|(4|four) clause bsd|original bsd) <license>
busl         business     business source <license>
cddl         development  common development and distribution <license>
cdla         community    community data <license> agreement
cecill       cecill       cecill( [bc])?( <license>)?
commons-clause commons    commons clause( <license> condition)?
cpal         attribution  common public attribution <license>
cpl          common       common public <license>
creative-commons commons  creative commons <license>
ecl          educational  educational community <license>
edl          eclipse      eclipse distribution <license>
elastic      elastic      elastic <license>( 2 0)?
epl          eclipse      eclipse public <license>
eupl         european     european union public <license>
gfdl         gnu          gnu free documentation <license>
gpl          general      <gnu>general public <license>
gpl          gpl          (gnu|<granted>) gpl
gpl          gpl          gpl (<license>|licen[cs]ed)
ipl          ibm          ibm public <license>
isc          isc          isc <license>
lgpl         lesser       <gnu>lesser (general public <license>|gpl)
lgpl         lgpl         (gnu|<granted>) lgpl
lppl         latex        latex project public <license>
mit          mit          mit (style )?(<license>|licen[cs]ed)
mit          mit          <granted> mit
mit          expat        expat <license>
mit-0        mit          mit no attribution( <license>)?
mpl          mozilla      mozilla public <license>
ms-pl        microsoft    microsoft public <license>
ms-rl        microsoft    microsoft reciprocal <license>
mulan        mulan        mulan (permissive software <license>|psl)
ncsa         ncsa         ncsa open source <license>
odbl         database     open database <license>
odbl         odbl         odbl
odc-by       commons      open data commons attribution <license>
ofl          font         (sil )?open font <license>
ogl          government   open government <license>
openssl      openssl      openssl <license>
osl          software     open software <license>
pddl         dedication   public domain dedication and <license>
php          php          php <license>
polyform     polyform     polyform (noncommercial|shield|strict|small business|free trial)
postgresql   postgresql   postgresql <license>
python       python       python software foundation <license>
ruby         ruby         ruby (s )?<license>
sleepycat    sleepycat    sleepycat (public )?<license>
sspl         server       server side public <license>
unicode      unicode      unicode (inc )?<license>( agreement)?
unlicense    unlicense    the unlicense
upl          permissive   universal permissive <license>
vim          vim          vim <license>
w3c          w3c          w3c (software|document)( and document)?( notice and)? <license>
wtfpl        wtfpl        wtfpl
x11          x11          (mit )?x11 <license>
zlib         zlib         zlib (libpng )?<license>
zpl          zope         zope public <license>
"""

_TRANSLATED_NAME_RULES = """
apache    lizenz         apache lizenz
apache    apache         (licence|licencia|licenza|licença) apache
cc-by     namensnennung  creative commons namensnennung
cc-by     commons        creative commons (atribución|reconocimiento|paternité|attribuzione)
cc-by-nc  namensnennung  (creative commons )?namensnennung nicht ?kommerziell
cc-by-nc  commerciale    (creative commons )?attribution pas d utilisation commerciale
cc-by-nc  nocomercial    (creative commons )?(atribución|reconocimiento) nocomercial
cc-by-sa  namensnennung  (creative commons )?namensnennung weitergabe unter gleichen bedingungen
cc-by-sa  partage        (creative commons )?attribution partage dans les mêmes conditions
cc-by-sa  compartirigual (creative commons )?(atribución|reconocimiento) compartirigual
gpl       publique       licence publique générale gnu
gpl       pública        licencia pública general (de )?gnu
mit       lizenz         unter der mit lizenz
mit       mit            (licence|licencia|licenza|licença) mit
"""

_RIGHTS_STATEMENT_RULES = """
all-rights-reserved reserved      all rights reserved
all-rights-reserved vorbehalten   alle rechte vorbehalten
all-rights-reserved droits        tous droits r[ée]serv[ée]s
all-rights-reserved derechos      todos los derechos reservados
all-rights-reserved diritti       tutti i diritti (sono )?riservati
all-rights-reserved direitos      todos os direitos reservados
all-rights-reserved voorbehouden  alle rechten voorbehouden
copyright           copyright     copyright (c |© )?(19|20)[0-9]{2}
copyright           ©             © (19|20)[0-9]{2}
no-mining           mining        (text and )?data mining <words>(prohibited|not permitted)
no-mining           train         (may|must) not be used to train <words>models?
no-redistribution   reproduced    no part of this <words>may be reproduced
no-redistribution   redistributed (may|must) not be <words>redistributed
no-redistribution   copying       unauthori[sz]ed copying <words>(strictly )?prohibited
non-commercial      only          for (personal )?<nc> (use|purposes) only
non-commercial      commercial    not for commercial use
non-commercial      research      for (academic )?research (use|purposes) only
proprietary         proprietary   proprietary and confidential|confidential and proprietary
proprietary         agreement     end user <license> agreement
public-domain       domain        (released|placed|dedicated) (in|into|to) the public domain
public-domain       domain        is in the public domain
"""


def _rules(table: str, confidence: float) -> list[Rule]:
    for macro, expansion in _PATTERN_MACROS.items():
        table = table.replace(macro, expansion)
    lines = (line.split(maxsplit=2) for line in table.strip().splitlines())
    return [
        Rule(None if label == "-" else label, *rest, confidence)
        for label, *rest in lines
    ]


RULES = (
    *_rules(_NEGATION_RULES, 0.0),
    *_rules(_SPDX_RULES, 1.0),
    *_rules(_URL_RULES, 0.95),
    *_rules(_LICENSE_TEXT_RULES, 0.95),
    *_rules(_VERSION_RULES, 0.9),
    *_rules(_NAME_RULES, 0.8),
    *_rules(_TRANSLATED_NAME_RULES, 0.7),
    *_rules(_RIGHTS_STATEMENT_RULES, 0.6),
)
