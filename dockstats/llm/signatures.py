"""Signatures for license detection.

Each table line has a label and a regular expression. Patterns match text normalised to lowercase
words separated by single spaces, so "GPL-2.0" becomes `gpl 2 0`. `@` marks a keyword: every match
must contain at least one keyword as a whole word. `license` also matches `licence`, and `V` expands
to an optional "version" or "v". Labels are lowercase SPDX identifiers, or the license family name
if the text does not specify a version.
"""

import re
from collections.abc import Iterator, Mapping
from typing import NamedTuple

PHRASE = "phrase"


class Signature(NamedTuple):
    label: str | None
    kind: str
    priority: int
    confidence: float
    keywords: tuple[str, ...]
    pattern: str


def parse_signatures(
    kind: str, priority: int, confidence: float, table: str
) -> Iterator[Signature]:
    """Parse a signature table like those below. Entries labelled `-` only suppress other matches."""
    for line in table.strip().splitlines():
        raw_label, raw_pattern = line.split(maxsplit=1)
        marked_keywords = re.findall(r"@(\w+)", raw_pattern)
        if not marked_keywords:
            raise ValueError(f"no keyword is marked in {line!r}")
        keywords = {
            *marked_keywords,
            *(word.replace("license", "licence") for word in marked_keywords),
        }
        pattern = raw_pattern.replace("@", "").replace("license", "licen[sc]e")
        pattern = pattern.replace("V", "(version |v ?)?")
        label = None if raw_label == "-" else raw_label
        yield Signature(
            label, kind, priority, confidence, tuple(sorted(keywords)), pattern
        )


def build_phrase_signatures(labels_by_phrase: Mapping[str, str]) -> list[Signature]:
    """Build lowest-priority signatures from a mapping of lowercase phrases to labels."""
    return [
        Signature(label, PHRASE, 0, 0.5, (max(phrase.split(), key=len),), phrase)
        for phrase, label in labels_by_phrase.items()
    ]


# Statements that a license does not apply. These overlap the license name and suppress its match.
_DENIALS = """
-  (not|never|no longer) (@licensed|@released|@distributed|@available|@published) under (the |an? )?[^ ]+
-  not @covered by (the |an? )?[^ ]+
-  (@incompatible|not @compatible) with (the )?[^ ]+
-  not in the public @domain
"""

# Machine-readable SPDX tags.
_TAGS = """
0bsd           @spdx license identifier 0bsd
afl-3.0        @spdx license identifier afl 3 0
agpl-3.0       @spdx license identifier agpl 3 0( only| or later)?
apache-1.1     @spdx license identifier apache 1 1
apache-2.0     @spdx license identifier apache 2 0
artistic-2.0   @spdx license identifier artistic 2 0
bsd-2-clause   @spdx license identifier bsd 2 clause
bsd-3-clause   @spdx license identifier bsd 3 clause
bsd-4-clause   @spdx license identifier bsd 4 clause
bsl-1.0        @spdx license identifier bsl 1 0
busl-1.1       @spdx license identifier busl 1 1
cc-by          @spdx license identifier cc by [1-4] [05]
cc-by-sa       @spdx license identifier cc by sa [1-4] [05]
cc0-1.0        @spdx license identifier cc0 1 0
cddl-1.0       @spdx license identifier cddl 1 0
epl-1.0        @spdx license identifier epl 1 0
epl-2.0        @spdx license identifier epl 2 0
eupl-1.2       @spdx license identifier eupl 1 2
gfdl-1.3       @spdx license identifier gfdl 1 3( only| or later)?
gpl-2.0        @spdx license identifier gpl 2 0( only| or later)?
gpl-3.0        @spdx license identifier gpl 3 0( only| or later)?
isc            @spdx license identifier isc
lgpl-2.1       @spdx license identifier lgpl 2 1( only| or later)?
lgpl-3.0       @spdx license identifier lgpl 3 0( only| or later)?
mit            @spdx license identifier mit
mit-0          @spdx license identifier mit 0
mpl-2.0        @spdx license identifier mpl 2 0
ofl-1.1        @spdx license identifier ofl 1 1
unlicense      @spdx license identifier unlicense
zlib           @spdx license identifier zlib
"""

# Excerpts from license texts and their standard notices.
_WORDINGS = """
agpl-3.0       gnu @affero general public license as published by the free software foundation (either )?version 3
agpl-3.0       remote network @interaction use with the gnu general public license
apache-2.0     licensed under the @apache license version 2 0 the license
apache-2.0     licensed to the @apache software foundation asf under one or more contributor license agreements
apache-2.0     @apache license version 2 0 january 2004
apache-1.1     this product includes software developed by the @apache software foundation
artistic-1.0   maintains some @semblance of artistic control over the development of the package
artistic-1.0   under the same terms as @perl itself
beerware       you can buy me a @beer in return
bsd            @redistribution and use in source and binary forms with or without modification are permitted
bsd-3-clause   neither the names? of( [^ ]+){1,12} may be used to @endorse or promote products
bsd-4-clause   all @advertising materials mentioning features or use of this software must display
bsl-1.0        permission is @hereby granted free of charge to any person or organization obtaining a copy
cc0-1.0        has @waived all copyright and related or neighbou?ring rights
cddl-1.0       subject to the terms of the common development and @distribution license
epl-1.0        made available under the terms of the @eclipse public license V1 0
epl-2.0        made available under the terms of the @eclipse public license V2 0
eupl           as soon they will be approved by the european commission subsequent versions of the @eupl
gfdl           with no @invariant sections (with )?no front cover texts and (with )?no back cover texts
gpl-2.0        @gnu general public license as published by the free software foundation (either )?version 2
gpl-2.0        @gnu general public license version 2 june 1991
gpl-3.0        @gnu general public license as published by the free software foundation (either )?version 3
gpl-3.0        @gnu general public license version 3 29 june 2007
isc            distribute this software for any purpose with or without fee is @hereby granted
json           the software @shall be used for good not evil
lgpl-2.0       @gnu library general public license as published by the free software foundation (either )?version 2
lgpl-2.1       @gnu lesser general public license as published by the free software foundation (either )?version 2 1
lgpl-3.0       @gnu lesser general public license as published by the free software foundation (either )?version 3
mit            permission is @hereby granted free of charge to any person obtaining a copy of this software
mit            shall be included in all copies or @substantial portions of the software
mpl-1.1        the contents of this file are subject to the @mozilla public license version 1 1
mpl-2.0        this source code form is subject to the terms of the @mozilla public license V2 0
ncsa           to deal with the software without @restriction
ofl-1.1        this @font software is licensed under the sil open font license version 1 1
openssl        software developed by the @openssl project for use in the openssl toolkit
postgresql     for any purpose without fee and without a written agreement is @hereby granted
proprietary    @unauthorized copying of this file via any medium is strictly prohibited
proprietary    no part of this (publication|book|document|work|website) may be @reproduced
proprietary    may not be (@reproduced|@republished|@redistributed)( [^ ]+){0,12} without( the)?( express| prior)? written (permission|consent)
unlicense      this is free and @unencumbered software released into the public domain
zlib           altered source versions must be @plainly marked as such
"""

# Official license URLs.
_LINKS = """
agpl-3.0       @gnu org licenses agpl( 3 0)?
apache-2.0     @apache org licenses license 2 0
apache-2.0     @opensource org licenses? apache 2 0
artistic-2.0   @opensource org licenses? artistic 2 0
bsd-2-clause   @opensource org licenses? bsd 2 clause
bsd-3-clause   @opensource org licenses? bsd 3 clause
bsl-1.0        @boost org license 1 0
cc-by          @creativecommons org licenses by
cc-by-nc       @creativecommons org licenses by nc
cc-by-nc-nd    @creativecommons org licenses by nc nd
cc-by-nc-sa    @creativecommons org licenses by nc sa
cc-by-nd       @creativecommons org licenses by nd
cc-by-sa       @creativecommons org licenses by sa
cc0-1.0        @creativecommons org publicdomain zero
epl-1.0        @eclipse org legal epl v10
epl-2.0        @eclipse org legal epl (2 0|v20)
gfdl           @gnu org (licenses|copyleft) fdl
gpl            @gnu org (licenses|copyleft) gpl
gpl-2.0        @gnu org licenses (old licenses )?gpl 2 0
gpl-3.0        @gnu org licenses gpl 3 0
isc            @opensource org licenses? isc
lgpl           @gnu org (licenses lgpl|copyleft lesser)
lgpl-2.1       @gnu org licenses (old licenses )?lgpl 2 1
lgpl-3.0       @gnu org licenses lgpl 3 0
mit            @opensource org licenses? mit( license)?
mpl-2.0        @mozilla org (en us )?mpl 2 0
odbl-1.0       @opendatacommons org licenses odbl
odc-by-1.0     @opendatacommons org licenses by
ofl-1.1        scripts @sil org ofl
ogl-uk         @nationalarchives gov uk doc open government license
pddl-1.0       @opendatacommons org licenses pddl
public-domain  @creativecommons org publicdomain mark
unlicense      @unlicense org
wtfpl          @wtfpl net
"""

# License names that specify a version or variant.
_FULL_NAMES = """
afl-2.1        (@academic free license|@afl) V2 1
afl-3.0        (@academic free license|@afl) V3 0
agpl-1.0       (@affero general public license|@agpl) V1( 0)?
agpl-3.0       (gnu )?((@affero (general public license|gpl)|@agpl) V3( 0)?|@agplv3)
apache-1.0     @apache (software )?license V1 0
apache-1.1     @apache (software )?license V1 1
apache-2.0     @apache (software )?license V2( 0)?
apache-2.0     @apache V2( 0)? licensed?|license @apache V2( 0)?
apsl-2.0       (@apple public source license|@apsl) V2 0
artistic-1.0   @artistic license V1 0
artistic-2.0   @artistic license V2 0
0bsd           (zero|0) clause @bsd( license)?|@bsd zero clause( license)?|@0bsd
bsd-2-clause   ((2|two) clause|simplified) @bsd( license)?|@bsd (2|two) clause( license)?|@freebsd license
bsd-3-clause   (3|three) clause @bsd( license)?|@bsd (3|three) clause( license)?|(new|modified|revised) @bsd license
bsd-4-clause   (4|four) clause @bsd( license)?|@bsd (4|four) clause( license)?|original @bsd license
bsl-1.0        @boost software license( V1 0)?
busl-1.1       (@business source license|@busl) V1 1
cc-by          @cc by ([1-4] [05]|license)|creative @commons attribution
cc-by-nc       @cc by nc|(creative commons )?@attribution non ?commercial
cc-by-nc-nd    @cc by nc nd|(creative commons )?@attribution non ?commercial no ?deriv(s|atives|ative works)
cc-by-nc-sa    @cc by nc sa|(creative commons )?@attribution non ?commercial share ?alike
cc-by-nd       @cc by nd|(creative commons )?@attribution no ?deriv(s|atives|ative works)
cc-by-sa       @cc by sa|(creative commons )?@attribution share ?alike
cc-by          creative @commons (namensnennung|atribución|reconocimiento|paternité|attribuzione)
cc-by-nc       (creative commons )?(@namensnennung nicht ?kommerziell|(@atribución|@reconocimiento) no ?comercial)
cc-by-nc       (creative commons )?@attribution pas d[ ’]utilisation commerciale
cc-by-sa       (creative commons )?@namensnennung weitergabe unter gleichen bedingungen
cc-by-sa       (creative commons )?(@attribution partage dans les mêmes conditions|(@atribución|@reconocimiento) compartir ?igual)
cc0-1.0        @cc0( 1 0)?( universal)?( public domain dedication)?|creative @commons zero
cddl-1.0       (common development and @distribution license|@cddl) V1 0
cddl-1.1       (common development and @distribution license|@cddl) V1 1
cdla-permissive  (@community data license agreement|@cdla) permissive
cdla-sharing   (@community data license agreement|@cdla) sharing
cecill-2.1     @cecill (license )?V2 1
cecill-b       @cecill b
cecill-c       @cecill c
cpal-1.0       (common public @attribution license|@cpal) V1 0
cpl-1.0        (@common public license|@cpl) V1 0
ecl-2.0        (@educational community license|@ecl) V2 0
elastic-2.0    @elastic license V2( 0)?
epl-1.0        (@eclipse public license|@epl) V1 0
epl-2.0        (@eclipse public license|@epl) V2 0
eupl-1.1       (@european union public license|@eupl) V1 1
eupl-1.2       (@european union public license|@eupl) V1 2
gfdl-1.1       (gnu )?(free @documentation license|@gfdl|@fdl) V1 1
gfdl-1.2       (gnu )?(free @documentation license|@gfdl|@fdl) V1 2
gfdl-1.3       (gnu )?(free @documentation license|@gfdl|@fdl) V1 3
gpl-1.0        (gnu )?(general public @license|@gpl) V1( 0)?
gpl-2.0        (gnu )?((general public @license|@gpl) V2( 0)?|@gplv2|@gpl2)
gpl-2.0        version 2 of the @gnu (general public license|gpl)
gpl-3.0        (gnu )?((general public @license|@gpl) V3( 0)?|@gplv3|@gpl3)
gpl-3.0        version 3 of the @gnu (general public license|gpl)
ipl-1.0        @ibm public license V1 0
lgpl-2.0       (gnu )?((library|lesser) (general public @license|@gpl)|@lgpl) V2( 0)?
lgpl-2.1       (gnu )?((@lesser (general public license|gpl)|@lgpl) V2|@lgplv2) 1
lgpl-3.0       (gnu )?((@lesser (general public license|gpl)|@lgpl) V3( 0)?|@lgplv3)
lppl-1.3c      (@latex project public license|@lppl) V1 3c?
mit-0          mit no @attribution( license)?
mpl-1.0        (@mozilla public license|@mpl) V1 0
mpl-1.1        (@mozilla public license|@mpl) V1 1
mpl-2.0        (@mozilla public license|@mpl) V2( 0)?
mulanpsl-2.0   @mulan (permissive software license|psl) V2
odbl-1.0       (open @database license|@odbl) V1 0
ofl-1.1        ((sil )?open @font license|@ofl) V1 1
osl-2.1        (open software @license|@osl) V2 1
osl-3.0        (open software @license|@osl) V3 0
psf-2.0        (@python software foundation|@psf) license V2( 0)?
sspl-1.0       (server side public @license|@sspl) V1( 0)?
upl-1.0        (universal @permissive license|@upl) V1 0
zpl-2.1        (@zope public license|@zpl) V2 1
"""

# Unversioned license names and "all rights reserved" notices.
_NAMES = """
afl            @academic free license
agpl           (gnu )?(@affero (general public license|gpl)|@agpl)
apache         @apache (software )?licensed?
artistic       (perl|under the) @artistic license
beerware       @beerware|@beer ware license
blueoak        blue @oak model license
bsd            @bsd (style )?licensed?
cc             creative @commons( license)?
cddl           common development and @distribution license|@cddl
cecill         @cecill( license)?
epl            @eclipse public license
etalab         licence @ouverte
eupl           @european union public license|@eupl
gfdl           (gnu )?free @documentation license|@gfdl
gpl            (gnu )?(general public @license|@gpl)
isc            @isc license
lgpl           (gnu )?((lesser|library) (general public @license|@gpl)|@lgpl)
lppl           @latex project public license
mit            (mit|expat|x11) (style )?@license|mit @licensed|@license mit
mpl            @mozilla public license
ms-pl          @microsoft public license
ms-rl          @microsoft reciprocal license
ncsa           @ncsa open source license
odbl           open @database license|@odbl
odc-by         open data @commons attribution license
ofl            (sil )?open @font license
ogl            open @government license
openrail       (creativeml |bigscience )?@openrail( m)?|responsible ai @license
openssl        @openssl license
pddl           public domain @dedication and license
polyform       @polyform (noncommercial|shield|strict|small business) license
postgresql     @postgresql license
psf            @python software foundation license
public-domain  (in|into|to) the public @domain|public @domain mark|@gemeinfrei
unlicense      the @unlicense
vim            @vim license
w3c            @w3c (software|document) (notice and )?license
wtfpl          @wtfpl
zlib           @zlib (libpng )?license
proprietary    end user license @agreement|@proprietary and confidential
all-rights-reserved  all rights @reserved
all-rights-reserved  alle rechte @vorbehalten
all-rights-reserved  tous @droits r[ée]serv[ée]s
all-rights-reserved  todos (los derechos|os direitos) @reservados
all-rights-reserved  tutti i diritti @riservati
all-rights-reserved  alle rechten @voorbehouden
"""

SIGNATURES = (
    *parse_signatures("denial", 6, 0.0, _DENIALS),
    *parse_signatures("tag", 5, 1.0, _TAGS),
    *parse_signatures("wording", 4, 0.95, _WORDINGS),
    *parse_signatures("link", 3, 0.9, _LINKS),
    *parse_signatures("full name", 2, 0.8, _FULL_NAMES),
    *parse_signatures("name", 1, 0.6, _NAMES),
)
