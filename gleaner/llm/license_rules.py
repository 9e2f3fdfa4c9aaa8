"""Signatures of software and content licences, strongest kind first.

One rule a line: a keyword that every match contains, the kind, the label, and a
regular expression over lower-case words with one space between them ("GPL-3.0"
reads "gpl 3 0"). Among rules of one kind the earlier line has priority.
"""

# Kinds by falling priority, with the confidence that a match gives.
KINDS = {"tag": 1.0, "text": 0.95, "notice": 0.9, "name": 0.6}

RULES = r"""
identifier   tag     apache-2.0       spdx licen[cs]e identifier apache 2 0
identifier   tag     apache-1.1       spdx licen[cs]e identifier apache 1 1
identifier   tag     mit-0            spdx licen[cs]e identifier mit 0
identifier   tag     mit              spdx licen[cs]e identifier mit
identifier   tag     bsd-2-clause     spdx licen[cs]e identifier bsd 2 clause
identifier   tag     bsd-3-clause     spdx licen[cs]e identifier bsd 3 clause
identifier   tag     bsd-4-clause     spdx licen[cs]e identifier bsd 4 clause
identifier   tag     0bsd             spdx licen[cs]e identifier 0bsd
identifier   tag     isc              spdx licen[cs]e identifier isc
identifier   tag     zlib             spdx licen[cs]e identifier zlib
identifier   tag     agpl-3.0         spdx licen[cs]e identifier agpl 3 0(?: only| or later)?
identifier   tag     lgpl-2.0         spdx licen[cs]e identifier lgpl 2 0(?: only| or later)?
identifier   tag     lgpl-2.1         spdx licen[cs]e identifier lgpl 2 1(?: only| or later)?
identifier   tag     lgpl-3.0         spdx licen[cs]e identifier lgpl 3 0(?: only| or later)?
identifier   tag     gpl-1.0          spdx licen[cs]e identifier gpl 1 0(?: only| or later)?
identifier   tag     gpl-2.0          spdx licen[cs]e identifier gpl 2 0(?: only| or later)?
identifier   tag     gpl-3.0          spdx licen[cs]e identifier gpl 3 0(?: only| or later)?
identifier   tag     gfdl-1.3         spdx licen[cs]e identifier gfdl 1 3(?: only| or later)?
identifier   tag     mpl-1.1          spdx licen[cs]e identifier mpl 1 1
identifier   tag     mpl-2.0          spdx licen[cs]e identifier mpl 2 0
identifier   tag     epl-1.0          spdx licen[cs]e identifier epl 1 0
identifier   tag     epl-2.0          spdx licen[cs]e identifier epl 2 0
identifier   tag     cddl-1.0         spdx licen[cs]e identifier cddl 1 0
identifier   tag     eupl-1.2         spdx licen[cs]e identifier eupl 1 2
identifier   tag     bsl-1.0          spdx licen[cs]e identifier bsl 1 0
identifier   tag     unlicense        spdx licen[cs]e identifier unlicense
identifier   tag     wtfpl            spdx licen[cs]e identifier wtfpl
identifier   tag     cc0-1.0          spdx licen[cs]e identifier cc0 1 0
identifier   tag     cc-by-4.0        spdx licen[cs]e identifier cc by 4 0
identifier   tag     cc-by-sa-4.0     spdx licen[cs]e identifier cc by sa 4 0
identifier   tag     cc-by-nc-4.0     spdx licen[cs]e identifier cc by nc 4 0
identifier   tag     artistic-2.0     spdx licen[cs]e identifier artistic 2 0
identifier   tag     python-2.0       spdx licen[cs]e identifier (?:python|psf) 2 0
identifier   tag     ofl-1.1          spdx licen[cs]e identifier ofl 1 1
merchantability text mit              the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability
sublicense   text    mit              to use copy modify merge publish distribute sublicense and or sell copies of the software
persons      text    mit              to permit persons to whom the software is furnished to do so
substantial  text    mit              the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software
redistributions text bsd-2-clause     redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer
redistributions text bsd-2-clause     redistributions in binary form must reproduce the above copyright notice
endorse      text    bsd-3-clause     neither the names? of \S+(?: \S+){0,12} may be used to endorse or promote products derived from this software
advertising  text    bsd-4-clause     all advertising materials mentioning features or use of this software must display the following acknowledge?ment
permission   text    isc              permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
misrepresented text  zlib             the origin of this software must not be misrepresented
plainly      text    zlib             altered source versions must be plainly marked as such
irrevocable  text    apache-2.0       perpetual worldwide non exclusive no charge royalty free irrevocable copyright licen[cs]e
compliance   text    apache-2.0       you may not use this file except in compliance with the licen[cs]e
governing    text    apache-2.0       see the licen[cs]e for the specific language governing permissions and limitations under the licen[cs]e
verbatim     text    gpl              everyone is permitted to copy and distribute verbatim copies of this licen[cs]e document
redistribute text    gpl-2.0          you can redistribute it and or modify it under the terms of the gnu general public licen[cs]e as published by the free software foundation either version 2
redistribute text    gpl-3.0          you can redistribute it and or modify it under the terms of the gnu general public licen[cs]e as published by the free software foundation either version 3
redistribute text    lgpl-2.1         you can redistribute it and or modify it under the terms of the gnu lesser general public licen[cs]e as published by the free software foundation either version 2 1
redistribute text    lgpl-3.0         you can redistribute it and or modify it under the terms of the gnu lesser general public licen[cs]e as published by the free software foundation either version 3
redistribute text    agpl-3.0         you can redistribute it and or modify it under the terms of the gnu affero general public licen[cs]e as published by the free software foundation either version 3
mozilla      text    mpl-2.0          this source code form is subject to the terms of the mozilla public licen[cs]e v(?:ersion)? 2 0
obtain       text    mpl-2.0          if a copy of the mpl was not distributed with this file you can obtain one at
eclipse      text    epl-2.0          this program and the accompanying materials are made available under the terms of the eclipse public licen[cs]e (?:v(?:ersion)? )?2 0
eclipse      text    epl-1.0          this program and the accompanying materials are made available under the terms of the eclipse public licen[cs]e (?:v(?:ersion)? )?1 0
unencumbered text    unlicense        this is free and unencumbered software released into the public domain
boost        text    bsl-1.0          distributed under the boost software licen[cs]e version 1 0
fuck         text    wtfpl            do what the fuck you want to public licen[cs]e
waived       text    cc0-1.0          has waived all copyright and related or neighbou?ring rights
font         text    ofl-1.1          this font software is licen[cs]ed under the sil open font licen[cs]e version 1 1
invariant    text    gfdl             with no invariant sections no front cover texts and no back cover texts
remix        text    cc-by-sa         if you remix transform or build upon the material you must distribute your contributions under the same licen[cs]e
credit       text    cc-by            you must give appropriate credit provide a link to the licen[cs]e and indicate if changes were made
beerware     text    beerware         the beerware licen[cs]e revision 42
apache       notice  apache-2.0       (?:licen[cs]ed|released|distributed|available|published|provided) under (?:the )?(?:terms of the )?apache(?: software)? licen[cs]e(?: v(?:ersion)?)? v?2(?: 0)?
apache       notice  apache-1.1       (?:licen[cs]ed|released|distributed|available|published|provided) under (?:the )?(?:terms of the )?apache(?: software)? licen[cs]e(?: v(?:ersion)?)? 1 1
apache       notice  apache-2.0       (?:licen[cs]ed|released|distributed|available) under apache 2(?: 0)?
mit          notice  mit              (?:licen[cs]ed|released|distributed|available|published|provided) under (?:the )?(?:terms of the )?(?:x11 )?mit(?: x11)?(?: licen[cs]e)?
mit          notice  mit              subject to the terms of the mit licen[cs]e
mit          notice  mit              licen[cs]e mit
bsd          notice  bsd-2-clause     (?:licen[cs]ed|released|distributed|available|published|provided) under (?:the )?(?:terms of the )?(?:simplified|freebsd|2 clause|two clause) bsd(?: style)? licen[cs]e
bsd          notice  bsd-3-clause     (?:licen[cs]ed|released|distributed|available|published|provided) under (?:the )?(?:terms of the )?(?:new|revised|modified|3 clause|three clause) bsd(?: style)? licen[cs]e
bsd          notice  bsd-4-clause     (?:licen[cs]ed|released|distributed|available|published|provided) under (?:the )?(?:terms of the )?(?:original|old|4 clause|four clause) bsd(?: style)? licen[cs]e
bsd          notice  bsd              (?:licen[cs]ed|released|distributed|available|published|provided) under (?:an? |the )?(?:terms of the )?bsd(?: style)?(?: licen[cs]e)?
affero       notice  agpl-3.0         (?:licen[cs]ed|released|distributed|available|published|provided) under (?:the )?(?:terms of the )?(?:gnu )?affero general public licen[cs]e(?: as published by the free software foundation)?(?:(?: version| v)? v?3(?: 0)?)?
lesser       notice  lgpl-2.1         (?:licen[cs]ed|released|distributed|available|published|provided) under (?:the )?(?:terms of the )?(?:gnu )?lesser general public licen[cs]e v(?:ersion)? 2 1
lesser       notice  lgpl-3.0         (?:licen[cs]ed|released|distributed|available|published|provided) under (?:the )?(?:terms of the )?(?:gnu )?lesser general public licen[cs]e v(?:ersion)? 3(?: 0)?
lesser       notice  lgpl             (?:licen[cs]ed|released|distributed|available|published|provided) under (?:the )?(?:terms of the )?(?:gnu )?lesser general public licen[cs]e
library      notice  lgpl-2.0         (?:licen[cs]ed|released|distributed|available|published|provided) under (?:the )?(?:terms of the )?(?:gnu )?library general public licen[cs]e(?: v(?:ersion)? 2(?: 0)?)?
public       notice  gpl-3.0          (?:licen[cs]ed|released|distributed|available|published|provided) under (?:the )?(?:terms of the )?(?:gnu )?general public licen[cs]e (?:v(?:ersion)? )?v?3(?: 0)?(?: or (?:any )?later(?: version)?)?
public       notice  gpl-2.0          (?:licen[cs]ed|released|distributed|available|published|provided) under (?:the )?(?:terms of the )?(?:gnu )?general public licen[cs]e (?:v(?:ersion)? )?v?2(?: 0)?(?: or (?:any )?later(?: version)?)?
public       notice  gpl-1.0          (?:licen[cs]ed|released|distributed|available|published|provided) under (?:the )?(?:terms of the )?(?:gnu )?general public licen[cs]e (?:v(?:ersion)? )?v?1(?: 0)?(?: or (?:any )?later(?: version)?)?
public       notice  gpl              (?:licen[cs]ed|released|distributed|available|published|provided) under (?:the )?(?:terms of the )?(?:gnu )?general public licen[cs]e
agpl         notice  agpl-3.0         (?:licen[cs]ed|released|distributed|available) under (?:the )?(?:gnu )?agpl(?: v?3(?: 0)?)?
agplv3       notice  agpl-3.0         (?:licen[cs]ed|released|distributed|available) under (?:the )?(?:gnu )?agplv3
lgpl         notice  lgpl-2.1         (?:licen[cs]ed|released|distributed|available) under (?:the )?(?:gnu )?lgpl v?2 1
lgpl         notice  lgpl-3.0         (?:licen[cs]ed|released|distributed|available) under (?:the )?(?:gnu )?lgpl v?3(?: 0)?
lgpl         notice  lgpl             (?:licen[cs]ed|released|distributed|available) under (?:the )?(?:gnu )?lgpl
gpl          notice  gpl-3.0          (?:licen[cs]ed|released|distributed|available) under (?:the )?(?:gnu )?gpl(?: version)? v?3(?: 0)?
gpl          notice  gpl-2.0          (?:licen[cs]ed|released|distributed|available) under (?:the )?(?:gnu )?gpl(?: version)? v?2(?: 0)?
gpl          notice  gpl              (?:licen[cs]ed|released|distributed|available) under (?:the )?(?:gnu )?gpl
gplv3        notice  gpl-3.0          (?:licen[cs]ed|released|distributed|available) under (?:the )?(?:gnu )?gplv3
gplv2        notice  gpl-2.0          (?:licen[cs]ed|released|distributed|available) under (?:the )?(?:gnu )?gplv2
gfdl         notice  gfdl             (?:licen[cs]ed|released|distributed|available) under (?:the )?(?:gnu )?gfdl(?: 1 [123])?
documentation notice gfdl             (?:licen[cs]ed|released|distributed|available|published) under (?:the )?(?:terms of the )?gnu free documentation licen[cs]e(?: version 1 [123])?
mozilla      notice  mpl-2.0          (?:licen[cs]ed|released|distributed|available|published) under (?:the )?(?:terms of the )?mozilla public licen[cs]e(?: v(?:ersion)?)? 2(?: 0)?
mozilla      notice  mpl-1.1          (?:licen[cs]ed|released|distributed|available|published) under (?:the )?(?:terms of the )?mozilla public licen[cs]e(?: v(?:ersion)?)? 1 1
eclipse      notice  epl-2.0          (?:licen[cs]ed|released|distributed|available|published) under (?:the )?(?:terms of the )?eclipse public licen[cs]e(?: v(?:ersion)?)? 2(?: 0)?
eclipse      notice  epl-1.0          (?:licen[cs]ed|released|distributed|available|published) under (?:the )?(?:terms of the )?eclipse public licen[cs]e(?: v(?:ersion)?)? 1(?: 0)?
isc          notice  isc              (?:licen[cs]ed|released|distributed|available|published) under (?:the )?(?:terms of the )?isc(?: licen[cs]e)?
boost        notice  bsl-1.0          (?:licen[cs]ed|released|available|published) under (?:the )?(?:terms of the )?boost(?: software)? licen[cs]e(?: version 1 0| 1 0)?
artistic     notice  artistic-2.0     (?:licen[cs]ed|released|distributed|available) under (?:the )?(?:terms of the )?(?:perl )?artistic licen[cs]e(?: version)? 2(?: 0)?
perl         notice  perl             (?:under the same terms|same licen[cs]e) as perl(?: itself)?
cc0          notice  cc0-1.0          (?:licen[cs]ed|released|dedicated|available|published) under (?:the )?(?:creative commons )?cc0(?: 1 0)?
cc           notice  cc-by-nc-nd-4.0  (?:licen[cs]ed|released|distributed|available|published) under (?:an? |the )?cc by nc nd 4 0
cc           notice  cc-by-nc-nd      (?:licen[cs]ed|released|distributed|available|published) under (?:an? |the )?cc by nc nd(?: [123] [05])?
cc           notice  cc-by-nc-sa-4.0  (?:licen[cs]ed|released|distributed|available|published) under (?:an? |the )?cc by nc sa 4 0
cc           notice  cc-by-nc-sa      (?:licen[cs]ed|released|distributed|available|published) under (?:an? |the )?cc by nc sa(?: [123] [05])?
cc           notice  cc-by-nc-4.0     (?:licen[cs]ed|released|distributed|available|published) under (?:an? |the )?cc by nc 4 0
cc           notice  cc-by-nc         (?:licen[cs]ed|released|distributed|available|published) under (?:an? |the )?cc by nc(?: [123] [05])?
cc           notice  cc-by-nd-4.0     (?:licen[cs]ed|released|distributed|available|published) under (?:an? |the )?cc by nd 4 0
cc           notice  cc-by-nd         (?:licen[cs]ed|released|distributed|available|published) under (?:an? |the )?cc by nd(?: [123] [05])?
cc           notice  cc-by-sa-4.0     (?:licen[cs]ed|released|distributed|available|published) under (?:an? |the )?cc by sa 4 0
cc           notice  cc-by-sa         (?:licen[cs]ed|released|distributed|available|published) under (?:an? |the )?cc by sa(?: [123] [05])?
cc           notice  cc-by-4.0        (?:licen[cs]ed|released|distributed|available|published) under (?:an? |the )?cc by 4 0
creative     notice  cc-by-nc-nd      (?:licen[cs]ed|released|distributed|available|published) under (?:an? |the )?creative commons attribution non(?: commercial|commercial) no(?: deriv|deriv)(?:ative)?s?(?: [1234] [05])?
creative     notice  cc-by-nc-sa      (?:licen[cs]ed|released|distributed|available|published) under (?:an? |the )?creative commons attribution non(?: commercial|commercial) share(?: alike|alike)(?: [1234] [05])?
creative     notice  cc-by-nc         (?:licen[cs]ed|released|distributed|available|published) under (?:an? |the )?creative commons attribution non(?: commercial|commercial)(?: [1234] [05])?
creative     notice  cc-by-nd         (?:licen[cs]ed|released|distributed|available|published) under (?:an? |the )?creative commons attribution no(?: deriv|deriv)(?:ative)?s?(?: [1234] [05])?
creative     notice  cc-by-sa         (?:licen[cs]ed|released|distributed|available|published) under (?:an? |the )?creative commons attribution share(?: alike|alike)(?: [1234] [05])?
creative     notice  cc-by            (?:licen[cs]ed|released|distributed|available|published) under (?:an? |the )?creative commons attribution(?: [1234] [05])?
domain       notice  public-domain    (?:released|placed|dedicated|put|is|are) (?:in|to|into) the public domain
proprietary  notice  proprietary      (?:this|the) (?:software|document|material|work|file) is (?:confidential and )?proprietary
permission   notice  proprietary      (?:may not be|no part of this (?:work|publication|document) may be) (?:reproduced|copied|distributed)(?: \S+){0,12} without(?: the)?(?: prior)?(?: express)?(?: written)? permission
prohibited   notice  proprietary      unauthori[sz]ed (?:copying|reproduction|use|distribution)(?: \S+){0,8} is (?:strictly )?prohibited
apache       name    apache-2.0       apache(?: software)? licen[cs]e(?: v(?:ersion)?)? 2(?: 0)?
apache       name    apache-1.1       apache(?: software)? licen[cs]e(?: v(?:ersion)?)? 1 1
apache       name    apache           apache(?: software)? licen[cs]e
mit          name    mit-0            mit no attribution
mit          name    mit              (?:x11 )?mit(?: x11)? licen[cs]e
expat        name    mit              expat licen[cs]e
bsd          name    bsd-2-clause     (?:simplified|freebsd|2 clause|two clause) bsd(?: style)? licen[cs]e
bsd          name    bsd-2-clause     bsd 2 clause(?: licen[cs]e)?
bsd          name    bsd-3-clause     (?:new|revised|modified|3 clause|three clause) bsd(?: style)? licen[cs]e
bsd          name    bsd-3-clause     bsd 3 clause(?: licen[cs]e)?
bsd          name    bsd-4-clause     (?:original|old|4 clause|four clause) bsd(?: style)? licen[cs]e
bsd          name    bsd              bsd(?: style)? licen[cs]e
0bsd         name    0bsd             0bsd
isc          name    isc              isc licen[cs]e
zlib         name    zlib             zlib(?: libpng)? licen[cs]e
affero       name    agpl-3.0         affero general public licen[cs]e(?: v(?:ersion)?)? 3(?: 0)?
affero       name    agpl             affero general public licen[cs]e
lesser       name    lgpl-2.1         lesser general public licen[cs]e(?: v(?:ersion)?)? 2 1
lesser       name    lgpl-3.0         lesser general public licen[cs]e(?: v(?:ersion)?)? 3(?: 0)?
lesser       name    lgpl             lesser general public licen[cs]e
library      name    lgpl-2.0         library general public licen[cs]e
public       name    gpl-3.0          (?:gnu )?general public licen[cs]e (?:v(?:ersion)? )?v?3(?: 0)?(?: or (?:any )?later(?: version)?)?
public       name    gpl-2.0          (?:gnu )?general public licen[cs]e (?:v(?:ersion)? )?v?2(?: 0)?(?: or (?:any )?later(?: version)?)?
public       name    gpl-1.0          (?:gnu )?general public licen[cs]e (?:v(?:ersion)? )?v?1(?: 0)?(?: or (?:any )?later(?: version)?)?
public       name    gpl              gnu general public licen[cs]e
agpl         name    agpl             (?:gnu )?agpl(?: v?3(?: 0)?)?
agplv3       name    agpl-3.0         agplv3
lgpl         name    lgpl-2.1         (?:gnu )?lgpl v?2 1
lgpl         name    lgpl-3.0         (?:gnu )?lgpl v?3(?: 0)?
lgpl         name    lgpl             (?:gnu )?lgpl
lgplv3       name    lgpl-3.0         lgplv3
gpl          name    gpl-3.0          (?:gnu )?gpl(?: version)? v?3(?: 0)?
gpl          name    gpl-2.0          (?:gnu )?gpl(?: version)? v?2(?: 0)?
gpl          name    gpl              gnu gpl
gplv3        name    gpl-3.0          gplv3
gplv2        name    gpl-2.0          gplv2
documentation name   gfdl             gnu free documentation licen[cs]e
mozilla      name    mpl-2.0          mozilla public licen[cs]e(?: v(?:ersion)?)? 2(?: 0)?
mozilla      name    mpl-1.1          mozilla public licen[cs]e(?: v(?:ersion)?)? 1 1
mozilla      name    mpl              mozilla public licen[cs]e
eclipse      name    epl-2.0          eclipse public licen[cs]e(?: v(?:ersion)?)? 2(?: 0)?
eclipse      name    epl-1.0          eclipse public licen[cs]e(?: v(?:ersion)?)? 1(?: 0)?
eclipse      name    epl              eclipse public licen[cs]e
common       name    cddl-1.0         common development and distribution licen[cs]e(?: version 1 0)?
common       name    cpl-1.0          common public licen[cs]e(?: version 1 0)?
european     name    eupl-1.2         european union public licen[cs]e(?: v(?:ersion)? 1 2)?
boost        name    bsl-1.0          boost software licen[cs]e
business     name    busl-1.1         business source licen[cs]e(?: 1 1)?
server       name    sspl-1.0         server side public licen[cs]e(?: version 1)?
elastic      name    elastic-2.0      elastic licen[cs]e(?: v(?:ersion)?)? 2(?: 0)?
artistic     name    artistic-2.0     artistic licen[cs]e(?: version)? 2(?: 0)?
artistic     name    artistic         artistic licen[cs]e
python       name    python-2.0       python software foundation licen[cs]e(?: version 2)?
php          name    php-3.01         php licen[cs]e(?: version)? 3 01
ruby         name    ruby             ruby licen[cs]e
unlicense    name    unlicense        the unlicense
wtfpl        name    wtfpl            wtfpl
sil          name    ofl-1.1          sil open font licen[cs]e(?: version)?(?: 1 1)?
open         name    odbl-1.0         open (?:data commons open )?database licen[cs]e(?: v?1 0)?
open         name    odc-by-1.0       open data commons attribution licen[cs]e(?: v?1 0)?
open         name    ogl-3.0          open government licen[cs]e(?: v(?:ersion)?)?(?: v?3(?: 0)?)?
cc0          name    cc0-1.0          (?:creative commons )?cc0(?: 1 0)?(?: universal)?
cc           name    cc-by-nc-nd      cc by nc nd(?: [1234] [05])?
cc           name    cc-by-nc-sa      cc by nc sa(?: [1234] [05])?
cc           name    cc-by-nc         cc by nc(?: [1234] [05])?
cc           name    cc-by-nd         cc by nd(?: [1234] [05])?
cc           name    cc-by-sa         cc by sa(?: [1234] [05])?
cc           name    cc-by-4.0        cc by 4 0
creative     name    cc-by-nc-nd      creative commons attribution non(?: commercial|commercial) no(?: deriv|deriv)(?:ative)?s?
creative     name    cc-by-nc-sa      creative commons attribution non(?: commercial|commercial) share(?: alike|alike)
creative     name    cc-by-nc         creative commons attribution non(?: commercial|commercial)
creative     name    cc-by-nd         creative commons attribution no(?: deriv|deriv)(?:ative)?s?
creative     name    cc-by-sa         creative commons attribution share(?: alike|alike)
creative     name    cc-by            creative commons attribution
creative     name    creative-commons creative commons(?: licen[cs]e)?
domain       name    public-domain    public domain dedication
"""
