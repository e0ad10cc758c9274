"""License detection rules, ordered from the most to the least specific category.

Each line holds a label and a regex that is matched against normalized text: lowercase words joined
by single spaces, so "v2.0" becomes "v2 0". Angle brackets mark the rule's prefilter keyword (or
alternative keywords); the rule is only evaluated on texts that contain one. The label "-" marks an
exclusion rule, which yields no label and only suppresses the matches it contains.
"""

from __future__ import annotations

from typing import NamedTuple


class Rule(NamedTuple):
    """A detection rule with a priority from 0 to 100. Pinned rules are never suppressed."""

    label: str | None
    pattern: str
    priority: int
    pinned: bool = False


# Macros expanded in the patterns below.
_PATTERN_MACROS = {
    "LICENSE": "licen[sc]e",
    "VERSION": "(?:version |ver |v ?)?",
    "OR_LATER": "or (?:at your option )?(?:any )?(?:later|newer|higher)(?: version)?",
    "BY_FSF": "as published by the free software foundation(?: either)?",
    "ATTRIBUTION": "(?:creative commons|cc) <attribution>",
    "NON_COMMERCIAL": "non ?commercial",
    "SHARE_ALIKE": "share ?alike",
    "NO_DERIVATIVES": "no ?deriv(?:s|atives|ative works)",
    "WORD": "[^ ]+",
}

# The three pinned phrases, which are always reported regardless of context.
_BASE_PHRASES = """
mit                 under the <mit> license
apache-2            <apache> license version 2
cc-by-nc            cc by <nc>
"""

# Negations, and phrases that resemble a license name but mean something else.
_FALSE_POSITIVES = """
-   (?:not|never|no longer) <licensed|released|distributed|available> under(?: WORD){1,6}? LICENSE(?: VERSION[0-9](?: [0-9])?)?
-   (?:not|never|no longer) <licensed|released|distributed|available> under (?:the )?(?:gnu )?[al]?gpl(?: ?VERSION[0-9](?: [0-9])?)?
-   (?:not|never|no longer) (?:in|part of) the public <domain>
-   public <domain> (?:name|names|registry)
-   <incompatible> with the(?: WORD){1,4}? LICENSE(?: VERSION[0-9](?: [0-9])?)?
-   (?:take|takes|taken|taking|took|some|poetic or) <artistic> LICENSE
"""

# Excerpts from license texts and standard notices.
_LICENSE_TEXTS = """
mit                 permission is <hereby> granted free of charge to any person obtaining a copy of this software
mit                 the above copyright notice and this permission notice shall be included in all copies or <substantial> portions
isc                 permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is <hereby> granted provided that
0bsd                for any purpose with or without fee is <hereby> granted the software is provided as is
x11                 the name of the x <consortium> shall not be used in advertising
ncsa                to <deal> with the software without restriction
bsd                 <redistribution> and use in source and binary forms with or without modification are permitted
bsd-3-clause        neither the name of(?: WORD){1,20}? may be used to <endorse> or promote products
bsd-4-clause        all <advertising> materials mentioning features or use of this software must display
apache-2            you may not use this file except in <compliance> with the LICENSE you may obtain a copy of the LICENSE at https? www apache org
apache-2            licensed to the <apache> software foundation asf under one or more contributor LICENSE agreements
apache-1.1          this product includes software developed by the <apache> (?:software foundation|group)
gpl-2-or-later      <gnu> general public LICENSE BY_FSF version 2(?: of the LICENSE)? OR_LATER
gpl-3-or-later      <gnu> general public LICENSE BY_FSF version 3(?: of the LICENSE)? OR_LATER
gpl-2               <gnu> general public LICENSE BY_FSF version 2
gpl-3               <gnu> general public LICENSE BY_FSF version 3
lgpl-2-or-later     <gnu> library general public LICENSE BY_FSF version 2(?: of the LICENSE)? OR_LATER
lgpl-2.1-or-later   <gnu> lesser general public LICENSE BY_FSF version 2 1(?: of the LICENSE)? OR_LATER
lgpl-3-or-later     <gnu> lesser general public LICENSE BY_FSF version 3(?: of the LICENSE)? OR_LATER
agpl-3-or-later     gnu <affero> general public LICENSE BY_FSF version 3(?: of the LICENSE)? OR_LATER
gfdl                with no <invariant> sections (?:with )?no front cover texts and (?:with )?no back cover texts
mpl-2               this source code form is subject to the terms of the <mozilla> public LICENSE v 2 0
bsl-1               permission is <hereby> granted free of charge to any person or organization obtaining a copy
zlib                the origin of this software must not be <misrepresented>
unlicense           this is free and <unencumbered> software released into the public domain
cc0-1               has <waived> all copyright and related or neighbou?ring rights
ofl-1.1             this font software is licensed under the <sil> open font LICENSE version 1 1
postgresql          for any purpose without fee and without a written agreement is <hereby> granted
beerware            you can buy me a <beer> in return
json                the software shall be used for good not <evil>
fsfap               are permitted in any medium without <royalty> provided the copyright notice and this notice are preserved
artistic-or-gpl     under the same terms as <perl>(?: 5)? itself
proprietary         <unauthorized|unauthorised> copying of this file via any medium is strictly prohibited
proprietary         no part of this (?:book|document|publication|website|work) may be <reproduced>
"""

# License URLs and SPDX-License-Identifier tags.
_LICENSE_URLS = """
mit                 <opensource> org licenses? mit
mit                 <spdx> LICENSE identifier mit(?! 0)
isc                 <spdx> LICENSE identifier isc
zlib                <spdx> LICENSE identifier zlib
apache-2            <apache> org licenses LICENSE 2 0
gpl-2               <gnu> org licenses (?:old licenses )?gpl 2 0
gpl-3               <gnu> org licenses gpl 3 0
lgpl-2.1            <gnu> org licenses (?:old licenses )?lgpl 2 1
lgpl-3              <gnu> org licenses lgpl 3 0
agpl-3              <gnu> org licenses agpl(?: 3 0)?
gfdl                <gnu> org (?:licenses|copyleft) fdl
mpl-2               <mozilla> org (?:en us )?mpl 2 0
epl-1               <eclipse> org legal epl v10
epl-2               <eclipse> org legal epl (?:2 0|v20)
bsl-1               <boost> org LICENSE 1 0
ofl-1.1             scripts <sil> org ofl
unlicense           <unlicense> org
odbl-1              <opendatacommons> org licenses odbl
odc-by-1            <opendatacommons> org licenses by
pddl-1              <opendatacommons> org licenses pddl
cc0-1               <creativecommons> org publicdomain zero
public-domain       <creativecommons> org publicdomain mark
cc-by               <creativecommons> org licenses by [1-4] [05]
cc-by-sa            <creativecommons> org licenses by sa
cc-by-nd            <creativecommons> org licenses by nd
cc-by-nc            <creativecommons> org licenses by nc
cc-by-nc-sa         <creativecommons> org licenses by nc sa
cc-by-nc-nd         <creativecommons> org licenses by nc nd
"""

# License names with a version or variant.
_VERSIONED_NAMES = """
apache-1            <apache> (?:software )?LICENSE VERSION1 0
apache-1.1          <apache> (?:software )?(?:LICENSE )?VERSION1 1
apache-2            <apache> (?:software )?LICENSE VERSION2(?: 0)?
apache-2            <apache> VERSION2 0(?: LICENSE)?
gpl-1               (?:gnu )?<general> public LICENSE VERSION1
gpl-2               (?:gnu )?<general> public LICENSE VERSION2
gpl-3               (?:gnu )?<general> public LICENSE VERSION3
gpl-2               version 2 of the <gnu> general public LICENSE
gpl-3               version 3 of the <gnu> general public LICENSE
gpl-2-or-later      (?:gnu )?<general> public LICENSE VERSION2(?: 0)? OR_LATER
gpl-3-or-later      (?:gnu )?<general> public LICENSE VERSION3(?: 0)? OR_LATER
gpl-2               (?:gnu )?<gpl> VERSION2
gpl-3               (?:gnu )?<gpl> VERSION3
gpl-2               <gplv2|gpl2>
gpl-3               <gplv3|gpl3>
gpl-2-or-later      (?:gnu )?<gpl> VERSION2(?: 0)? OR_LATER
gpl-3-or-later      (?:gnu )?<gpl> VERSION3(?: 0)? OR_LATER
gpl-2-or-later      <gplv2|gpl2> OR_LATER
gpl-3-or-later      <gplv3|gpl3> OR_LATER
lgpl-2              (?:gnu )?<lesser|library> general public LICENSE VERSION2
lgpl-2-or-later     (?:gnu )?<lesser|library> general public LICENSE VERSION2(?: 0)? OR_LATER
lgpl-2.1            (?:gnu )?<lesser> general public LICENSE VERSION2 1
lgpl-2.1-or-later   (?:gnu )?<lesser> general public LICENSE VERSION2 1 OR_LATER
lgpl-3              (?:gnu )?<lesser> general public LICENSE VERSION3
lgpl-3-or-later     (?:gnu )?<lesser> general public LICENSE VERSION3(?: 0)? OR_LATER
lgpl-2              (?:gnu )?<lgpl> VERSION2
lgpl-2.1            (?:gnu )?<lgpl> VERSION2 1
lgpl-2.1            <lgplv2|lgpl2> 1
lgpl-2.1-or-later   (?:gnu )?<lgpl> VERSION2 1 OR_LATER
lgpl-3              (?:gnu )?<lgpl> VERSION3
lgpl-3              <lgplv3|lgpl3>
lgpl-3-or-later     (?:gnu )?<lgpl> VERSION3(?: 0)? OR_LATER
agpl-1              <affero> general public LICENSE VERSION1
agpl-3              (?:gnu )?<affero> general public LICENSE VERSION3
agpl-3-or-later     (?:gnu )?<affero> general public LICENSE VERSION3(?: 0)? OR_LATER
agpl-3              (?:gnu )?<agpl> VERSION3
agpl-3              <agplv3|agpl3>
agpl-3-or-later     (?:gnu )?<agpl> VERSION3(?: 0)? OR_LATER
gfdl-1.2            (?:gnu )?free <documentation> LICENSE VERSION1 2
gfdl-1.3            (?:gnu )?free <documentation> LICENSE VERSION1 3
gfdl-1.3            <gfdl> VERSION1 3
mpl-1.1             <mozilla> public LICENSE VERSION1 1
mpl-2               <mozilla> public LICENSE VERSION2
mpl-1.1             <mpl> VERSION1 1
mpl-2               <mpl> VERSION2
epl-1               <eclipse> public LICENSE VERSION1
epl-2               <eclipse> public LICENSE VERSION2
epl-1               <epl> VERSION1 0
epl-2               <epl> VERSION2 0
cddl-1              <cddl> VERSION1 0
cddl-1.1            <cddl> VERSION1 1
eupl-1.1            <eupl> VERSION1 1
eupl-1.2            <eupl> VERSION1 2
eupl-1.2            <european> union public LICENSE VERSION1 2
bsd-2-clause        <bsd> (?:2|two) clause(?: simplified)?(?: LICENSE)?
bsd-2-clause        (?:2 clause|two clause|simplified) <bsd>(?: LICENSE)?
bsd-2-clause        <freebsd> LICENSE
bsd-3-clause        <bsd> (?:3|three) clause(?: new or revised)?(?: LICENSE)?
bsd-3-clause        (?:3 clause|three clause|new|modified|revised) <bsd> LICENSE
bsd-3-clause-clear  <bsd> 3 clause clear
bsd-4-clause        <bsd> (?:4|four) clause(?: LICENSE)?
bsd-4-clause        (?:4 clause|four clause|original) <bsd> LICENSE
0bsd                <0bsd>
0bsd                zero clause <bsd>(?: LICENSE)?
mit-0               <mit> (?:0|no attribution)(?: LICENSE)?
artistic-1          <artistic> (?:LICENSE )?VERSION1 0
artistic-2          <artistic> (?:LICENSE )?VERSION2 0
afl-3               <academic> free LICENSE VERSION3
osl-3               open <software> LICENSE VERSION3
ecl-2               <educational> community LICENSE VERSION2
bsl-1               <boost> software LICENSE(?: VERSION1 0)?
ofl-1.1             (?:sil )?open <font> LICENSE VERSION1 1
ofl-1.1             <ofl> VERSION1 1
lppl-1.3            <latex> project public LICENSE VERSION1 3[abc]?
php-3               <php> LICENSE VERSION3
cecill-2            <cecill> VERSION2
cecill-b            <cecill> b
cecill-c            <cecill> c
zpl-2               <zope> public LICENSE VERSION2
apsl-2              <apple> public source LICENSE VERSION2
mulanpsl-2          <mulan> (?:psl|permissive software LICENSE) VERSION2
blueoak-1           blue <oak> model LICENSE(?: VERSION1)?
busl-1.1            <business> source LICENSE(?: VERSION1 1)?
elastic-2           <elastic> LICENSE VERSION2
cc0-1               <cc0>(?: 1 0)?(?: universal)?(?: public domain dedication)?
cc0-1               (?:creative commons|cc) <zero>
cc-by-2             <cc> by 2 0
cc-by-2.5           <cc> by 2 5
cc-by-3             <cc> by 3 0
cc-by-4             <cc> by 4 0
cc-by-sa-2          <cc> by sa 2 0
cc-by-sa-2.5        <cc> by sa 2 5
cc-by-sa-3          <cc> by sa 3 0
cc-by-sa-4          <cc> by sa 4 0
cc-by-nd-3          <cc> by nd 3 0
cc-by-nd-4          <cc> by nd 4 0
cc-by-nc-3          <cc> by nc 3 0
cc-by-nc-4          <cc> by nc 4 0
cc-by-nc-sa-3       <cc> by nc sa 3 0
cc-by-nc-sa-4       <cc> by nc sa 4 0
cc-by-nc-nd-3       <cc> by nc nd 3 0
cc-by-nc-nd-4       <cc> by nc nd 4 0
cc-by-3             ATTRIBUTION (?:LICENSE )?3 0
cc-by-4             ATTRIBUTION (?:LICENSE )?4 0
cc-by-sa-3          ATTRIBUTION SHARE_ALIKE (?:LICENSE )?3 0
cc-by-sa-4          ATTRIBUTION SHARE_ALIKE (?:LICENSE )?4 0
cc-by-nd-4          ATTRIBUTION NO_DERIVATIVES (?:LICENSE )?4 0
cc-by-nc-3          ATTRIBUTION NON_COMMERCIAL (?:LICENSE )?3 0
cc-by-nc-4          ATTRIBUTION NON_COMMERCIAL (?:LICENSE )?4 0
cc-by-nc-sa-3       ATTRIBUTION NON_COMMERCIAL SHARE_ALIKE (?:LICENSE )?3 0
cc-by-nc-sa-4       ATTRIBUTION NON_COMMERCIAL SHARE_ALIKE (?:LICENSE )?4 0
cc-by-nc-nd-3       ATTRIBUTION NON_COMMERCIAL NO_DERIVATIVES (?:LICENSE )?3 0
cc-by-nc-nd-4       ATTRIBUTION NON_COMMERCIAL NO_DERIVATIVES (?:LICENSE )?4 0
ogl-uk-3            open <government> LICENSE VERSION3
cdla-permissive     (?:cdla|community data LICENSE agreement) <permissive>
cdla-sharing        (?:cdla|community data LICENSE agreement) <sharing>
etalab-2            LICENSE <ouverte>(?: open LICENSE)? VERSION2
dl-de-by-2          <datenlizenz> deutschland namensnennung VERSION2
"""

# License names without a version.
_LICENSE_NAMES = """
mit                 <mit|expat> (?:style )?licen[sc]ed?
mit                 (?:licensed|released|distributed|available) under (?:the )?<mit>
mit                 (?:LICENSE|licencia|licenza) <mit>
mit                 mit <lizenz> (?:veröffentlicht|lizenziert)
isc                 <isc> LICENSE
x11                 <x11> LICENSE
zlib                <zlib>(?: libpng)? LICENSE
bsd                 <bsd> (?:style |like )?licen[sc]ed?
apache              <apache> (?:software )?licen[sc]ed?
gpl                 (?:gnu )?<general> public LICENSE
gpl                 gnu <gpl>
gpl                 under (?:the )?<gpl>(?! VERSION[0-9])
gpl                 <gpl> licen[sc]ed?
gpl                 LICENSE <publique> générale gnu
gpl                 <licencia> pública general (?:de )?gnu
lgpl                (?:gnu )?<lesser|library> general public LICENSE
lgpl                (?:gnu )?<lgpl>
agpl                (?:gnu )?<affero> (?:general public LICENSE|gpl)
agpl                (?:gnu )?<agpl>
gfdl                (?:gnu )?free <documentation> LICENSE
gfdl                <gfdl>
mpl                 <mozilla> public LICENSE
epl                 <eclipse> public LICENSE
edl                 <eclipse> distribution LICENSE
cddl                common development and <distribution> LICENSE
cpl                 <common> public LICENSE
cpal                common public <attribution> LICENSE
eupl                <european> union public LICENSE
ms-pl               <microsoft> public LICENSE
ms-rl               microsoft <reciprocal> LICENSE
ncsa                (?:university of illinois )?<ncsa> open source LICENSE
psf                 <python> software foundation LICENSE
postgresql          <postgresql> LICENSE
openssl             <openssl> LICENSE
ruby                <ruby> (?:s )?LICENSE
vim                 <vim> LICENSE
w3c                 <w3c> (?:software|document)(?: and document| notice and)? LICENSE
unicode             <unicode> (?:data files and software )?LICENSE
upl                 universal <permissive> LICENSE
artistic            <artistic> LICENSE
afl                 <academic> free LICENSE
ofl                 (?:sil )?open <font> LICENSE
lppl                <latex> project public LICENSE
cecill              <cecill>
wtfpl               <wtfpl>
unlicense           the <unlicense>
sspl                <server> side public LICENSE
commons-clause      <commons> clause
polyform            <polyform> (?:noncommercial|shield|strict|perimeter|small business|free trial)
hippocratic         <hippocratic> LICENSE
openrail            <openrail>
openrail            <responsible> ai LICENSE
odbl-1              open <database> LICENSE
odbl-1              <odbl>
odc-by-1            open data commons <attribution> LICENSE
pddl-1              public domain <dedication> and LICENSE
ogl                 open <government> LICENSE
free-art            free <art> LICENSE
free-art            LICENSE art <libre>
cc-by               <cc> by(?! the| an?| mistake| default)
cc-by-sa            <cc> by sa
cc-by-nd            <cc> by nd
cc-by-nc-sa         <cc> by nc sa
cc-by-nc-nd         <cc> by nc nd
cc-by               ATTRIBUTION
cc-by-sa            ATTRIBUTION SHARE_ALIKE
cc-by-nd            ATTRIBUTION NO_DERIVATIVES
cc-by-nc            ATTRIBUTION NON_COMMERCIAL
cc-by-nc-sa         ATTRIBUTION NON_COMMERCIAL SHARE_ALIKE
cc-by-nc-nd         ATTRIBUTION NON_COMMERCIAL NO_DERIVATIVES
cc-by               creative commons <namensnennung|reconocimiento|atribución|paternité>
cc-by-sa            creative commons <namensnennung> weitergabe unter gleichen bedingungen
cc-by-nc            creative commons <namensnennung> (?:nicht ?kommerziell|keine kommerzielle nutzung)
cc-by-nc            creative commons <reconocimiento|atribución> no ?comercial
cc-by-nc            creative commons (?:attribution|paternité) pas d utilisation <commerciale>
"""

# Rights statements that do not name a specific license.
_RIGHTS_STATEMENTS = """
all-rights-reserved all rights <reserved>
all-rights-reserved alle rechte <vorbehalten>
all-rights-reserved tous droits <réservés|reserves>
all-rights-reserved todos los derechos <reservados>
all-rights-reserved todos os direitos <reservados>
all-rights-reserved tutti i diritti <riservati>
all-rights-reserved alle rechten <voorbehouden>
creative-commons    some rights <reserved>
creative-commons    creative <commons>
public-domain       (?:in|into|to) the public <domain>
public-domain       no rights <reserved>
public-domain       no known <copyright> restrictions
public-domain       <gemeinfrei>
proprietary         <proprietary> and confidential
proprietary         confidential and <proprietary>
proprietary         end user LICENSE <agreement>
non-commercial      for (?:personal (?:and |or )?)?non <commercial> (?:use|purposes) only
non-commercial      for (?:personal (?:and |or )?)?<noncommercial> (?:use|purposes) only
non-commercial      not for <commercial> use
research-only       for (?:academic |scientific )?<research> (?:use|purposes) only
no-redistribution   may not be (?:published broadcast rewritten or |copied or )?<redistributed>
no-ai-training      (?:may|must|shall) not be used (?:to|for) <train|training> (?:of )?(?:ai|artificial intelligence|machine learning)
no-ai-training      text and data <mining> (?:rights )?(?:are |is )?(?:reserved|prohibited)
"""


def _rules(table: str, priority: int, pinned: bool = False) -> list[Rule]:
    for macro, expansion in _PATTERN_MACROS.items():
        table = table.replace(macro, expansion)
    rows = (line.split(maxsplit=1) for line in table.strip().splitlines())
    return [
        Rule(None if label == "-" else label, regex, priority, pinned)
        for label, regex in rows
    ]


RULES = (
    *_rules(_BASE_PHRASES, 80, pinned=True),
    *_rules(_FALSE_POSITIVES, 100),
    *_rules(_LICENSE_TEXTS, 95),
    *_rules(_LICENSE_URLS, 90),
    *_rules(_VERSIONED_NAMES, 85),
    *_rules(_LICENSE_NAMES, 70),
    *_rules(_RIGHTS_STATEMENTS, 50),
)
