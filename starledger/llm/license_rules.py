"""License detection rules, ordered from highest to lowest priority.

A pattern is a regular expression over lowercase words joined by single spaces, so "Version 2.0" is normalised to
"version 2 0". Exactly one word, marked with ``#``, is its keyword: the rule is evaluated only where that word occurs,
on a window of ``CONTEXT_WORDS`` words on either side. Prefer the pattern's rarest word as the keyword.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

CONTEXT_WORDS = 24


@dataclass(frozen=True)
class LicenseRule:
    """A rule that maps matches of ``pattern`` to the license ``label``, with a ``priority`` from 1 to 100."""

    label: str
    pattern: str
    priority: int

    def __post_init__(self):
        if (
            self.pattern.count("#") != 1
            or not re.fullmatch(r"[^\s,]+", self.label)
            or not 0 < self.priority <= 100
        ):
            raise ValueError(
                f"A rule needs one #keyword, a label without spaces and a priority up to 100: {self}"
            )

    @property
    def keyword(self) -> str:
        return re.search(r"#(\w+)", self.pattern)[1]

    @property
    def regex(self) -> str:
        """The pattern, anchored at word boundaries."""
        return f"(?<![^ ])(?:{self.pattern})(?![^ ])"


def _build_rules(
    priority: int, *label_patterns: tuple[str, str]
) -> tuple[LicenseRule, ...]:
    return tuple(
        LicenseRule(label, pattern, priority) for label, pattern in label_patterns
    )


_LICENSE = "licen[cs]e"
_VERSION_PREFIX = "(?:version |ver |v ?)?"
_GPL = f"general public {_LICENSE}"
_FSF = "as published by the free software foundation (?:either )?version"
_OR_LATER = (
    f"(?: 0)?(?: of the {_LICENSE})? or (?:at your option )?(?:any )?later(?: version)?"
)
_NC = "non ?commercial"
_ND = "no ?deriv(?:s|atives|ative works)"
_SA = "share ?alike"
_CC_VERSION = "[1-4] [05]"
_SPDX = f"#spdx {_LICENSE} identifier"
_CC_URL = "#creativecommons org licenses"
_OSI_URL = "#opensource org licenses?"
_GNU_URL = "#gnu org (?:licenses|copyleft) (?:old licenses )?"

# Machine-readable SPDX tags.
_SPDX_TAG_RULES = _build_rules(
    100,
    ("0bsd", f"{_SPDX} 0bsd"),
    ("afl-3", f"{_SPDX} afl 3 0"),
    ("agpl-3", f"{_SPDX} agpl 3 0(?: only| or later)?"),
    ("apache-1.1", f"{_SPDX} apache 1 1"),
    ("apache-2", f"{_SPDX} apache 2 0"),
    ("artistic-2", f"{_SPDX} artistic 2 0"),
    ("boost-1", f"{_SPDX} bsl 1 0"),
    ("bsd-2-clause", f"{_SPDX} bsd 2 clause"),
    ("bsd-3-clause", f"{_SPDX} bsd 3 clause"),
    ("bsd-4-clause", f"{_SPDX} bsd 4 clause"),
    ("busl-1.1", f"{_SPDX} busl 1 1"),
    ("cc-by", f"{_SPDX} cc by {_CC_VERSION}"),
    ("cc-by-nc", f"{_SPDX} cc by nc {_CC_VERSION}"),
    ("cc-by-nc-nd", f"{_SPDX} cc by nc nd {_CC_VERSION}"),
    ("cc-by-nc-sa", f"{_SPDX} cc by nc sa {_CC_VERSION}"),
    ("cc-by-nd", f"{_SPDX} cc by nd {_CC_VERSION}"),
    ("cc-by-sa", f"{_SPDX} cc by sa {_CC_VERSION}"),
    ("cc0", f"{_SPDX} cc0 1 0"),
    ("cddl", f"{_SPDX} cddl 1 [01]"),
    ("epl-1", f"{_SPDX} epl 1 0"),
    ("epl-2", f"{_SPDX} epl 2 0"),
    ("eupl", f"{_SPDX} eupl 1 [012]"),
    ("gfdl", f"{_SPDX} gfdl 1 [123](?: only| or later)?"),
    ("gpl-2", f"{_SPDX} gpl 2 0(?: only)?"),
    ("gpl-2-or-later", f"{_SPDX} gpl 2 0 or later"),
    ("gpl-3", f"{_SPDX} gpl 3 0(?: only)?"),
    ("gpl-3-or-later", f"{_SPDX} gpl 3 0 or later"),
    ("isc", f"{_SPDX} isc"),
    ("lgpl-2", f"{_SPDX} lgpl 2 0(?: only| or later)?"),
    ("lgpl-2.1", f"{_SPDX} lgpl 2 1(?: only| or later)?"),
    ("lgpl-3", f"{_SPDX} lgpl 3 0(?: only| or later)?"),
    ("mit", f"{_SPDX} mit"),
    ("mit-0", f"{_SPDX} mit 0"),
    ("mpl-1.1", f"{_SPDX} mpl 1 1"),
    ("mpl-2", f"{_SPDX} mpl 2 0"),
    ("ms-pl", f"{_SPDX} ms pl"),
    ("ncsa", f"{_SPDX} ncsa"),
    ("odbl", f"{_SPDX} odbl 1 0"),
    ("ofl", f"{_SPDX} ofl 1 [01]"),
    ("postgresql", f"{_SPDX} postgresql"),
    ("psf", f"{_SPDX} (?:psf|python) 2 0"),
    ("unlicense", f"{_SPDX} unlicense"),
    ("upl-1", f"{_SPDX} upl 1 0"),
    ("zlib", f"{_SPDX} zlib"),
)

# Phrases from license texts and their standard notices.
_LICENSE_TEXT_RULES = _build_rules(
    95,
    ("0bsd", "for any purpose with or without fee is #hereby granted"),
    ("agpl-3", f"gnu #affero {_GPL} {_FSF} 3(?:{_OR_LATER})?"),
    (
        "apache-2",
        f"#apache {_LICENSE} version 2 0 the {_LICENSE} you may not use this file except in compliance",
    ),
    (
        "apache-2",
        "licensed to the #apache software foundation asf under one or more contributor",
    ),
    ("beerware", "you can buy me a #beer in return"),
    (
        "boost-1",
        "permission is #hereby granted free of charge to any person or organization obtaining a copy",
    ),
    (
        "bsd",
        "#redistribution and use in source and binary forms with or without modification are permitted",
    ),
    (
        "bsd-3-clause",
        "be used to #endorse or promote products derived from this software",
    ),
    (
        "bsd-4-clause",
        "all advertising materials #mentioning features or use of this software",
    ),
    ("cc0", "has #waived all copyright and related or neighbou?ring rights"),
    ("gfdl", "with no #invariant sections no front cover texts"),
    ("gpl-2", f"#gnu {_GPL} {_FSF} 2"),
    ("gpl-2-or-later", f"#gnu {_GPL} {_FSF} 2{_OR_LATER}"),
    ("gpl-3", f"#gnu {_GPL} {_FSF} 3"),
    ("gpl-3-or-later", f"#gnu {_GPL} {_FSF} 3{_OR_LATER}"),
    ("hpnd", "its documentation for any purpose and without fee is #hereby granted"),
    (
        "isc",
        "for any purpose with or without fee is #hereby granted provided that the above copyright notice",
    ),
    ("json", "the software shall be used for good not #evil"),
    ("lgpl-2", f"#gnu library {_GPL} {_FSF} 2(?:{_OR_LATER})?"),
    ("lgpl-2.1", f"gnu #lesser {_GPL} {_FSF} 2 1(?:{_OR_LATER})?"),
    ("lgpl-3", f"gnu #lesser {_GPL} {_FSF} 3(?:{_OR_LATER})?"),
    (
        "mit",
        "permission is #hereby granted free of charge to any person obtaining a copy of this software",
    ),
    (
        "mpl-1.1",
        f"the contents of this file are subject to the #mozilla public {_LICENSE} {_VERSION_PREFIX}1 1",
    ),
    (
        "mpl-2",
        f"this source code form is subject to the terms of the #mozilla public {_LICENSE} {_VERSION_PREFIX}2 0",
    ),
    (
        "openssl",
        "software developed by the #openssl project for use in the openssl toolkit",
    ),
    ("postgresql", "without fee and without a written agreement is #hereby granted"),
    ("sqlite-blessing", "in place of a legal notice here is a #blessing"),
    (
        "unlicense",
        "this is free and #unencumbered software released into the public domain",
    ),
    ("zlib", "the origin of this software must not be #misrepresented"),
)

# URLs of the license texts.
_URL_RULES = _build_rules(
    90,
    ("agpl-3", f"{_GNU_URL}agpl(?: 3 0)?"),
    ("apache-2", "#apache org licenses license 2 0"),
    ("apache-2", f"{_OSI_URL} apache 2 0"),
    ("boost-1", "#boost org license 1 0"),
    ("bsd-2-clause", f"{_OSI_URL} bsd 2 clause"),
    ("bsd-3-clause", f"{_OSI_URL} bsd 3 clause"),
    ("cc-by", f"{_CC_URL} by {_CC_VERSION}"),
    ("cc-by-nc", f"{_CC_URL} by nc {_CC_VERSION}"),
    ("cc-by-nc-nd", f"{_CC_URL} by (?:nc nd|nd nc) {_CC_VERSION}"),
    ("cc-by-nc-sa", f"{_CC_URL} by nc sa {_CC_VERSION}"),
    ("cc-by-nd", f"{_CC_URL} by nd {_CC_VERSION}"),
    ("cc-by-sa", f"{_CC_URL} by sa {_CC_VERSION}"),
    ("cc0", "#creativecommons org publicdomain zero 1 0"),
    ("epl-1", "#eclipse org legal epl v10"),
    ("epl-2", "#eclipse org legal epl (?:2 0|v20)"),
    ("gfdl", f"{_GNU_URL}fdl"),
    ("gpl", f"{_GNU_URL}gpl"),
    ("gpl-2", f"{_GNU_URL}gpl 2 0"),
    ("gpl-3", f"{_GNU_URL}gpl 3 0"),
    ("isc", f"{_OSI_URL} isc"),
    ("lgpl", f"{_GNU_URL}(?:lgpl|lesser)"),
    ("lgpl-2.1", f"{_GNU_URL}lgpl 2 1"),
    ("lgpl-3", f"{_GNU_URL}lgpl 3 0"),
    ("mit", f"{_OSI_URL} mit(?: license)?"),
    ("mpl-2", "#mozilla org (?:en us )?mpl 2 0"),
    ("odbl", "#opendatacommons org licenses odbl"),
    ("odc-by", "#opendatacommons org licenses by"),
    ("ofl", "scripts #sil org ofl"),
    ("ogl-uk", "#nationalarchives gov uk doc open government licence"),
    ("pddl", "#opendatacommons org licenses pddl"),
    ("public-domain", "#creativecommons org publicdomain mark 1 0"),
    ("unlicense", "#unlicense org"),
    ("wtfpl", "#wtfpl net"),
)

# The three most common license grant phrases in free text.
GRANT_RULES = _build_rules(
    85,
    ("mit", "under the #mit license"),
    ("apache-2", "#apache license version 2"),
    ("cc-by-nc", "#cc by nc"),
)

# License names that identify a specific version or variant.
_FULL_NAME_RULES = _build_rules(
    80,
    ("afl-3", f"#academic free {_LICENSE} {_VERSION_PREFIX}3(?: 0)?"),
    ("agpl-3", f"(?:gnu )?#affero (?:{_GPL}|gpl) {_VERSION_PREFIX}3(?: 0)?"),
    ("apache-1.1", f"#apache (?:software )?{_LICENSE} {_VERSION_PREFIX}1 1"),
    ("apache-2", f"#apache (?:software )?{_LICENSE} {_VERSION_PREFIX}2(?: 0)?"),
    ("apache-2", f"#apache {_VERSION_PREFIX}2(?: 0)? {_LICENSE}d?"),
    ("apsl", f"#apple public source {_LICENSE}"),
    ("artistic-1", f"#artistic {_LICENSE} {_VERSION_PREFIX}1(?: 0)?"),
    ("artistic-2", f"#artistic {_LICENSE} {_VERSION_PREFIX}2(?: 0)?"),
    ("blueoak-1", f"blue #oak model {_LICENSE}"),
    ("boost-1", f"#boost software {_LICENSE}(?: {_VERSION_PREFIX}1 0)?"),
    ("bsd-2-clause", f"(?:simplified|(?:2|two) clause) #bsd(?: {_LICENSE})?"),
    ("bsd-2-clause", f"#bsd (?:2|two) clause(?: simplified)?(?: {_LICENSE})?"),
    ("bsd-2-clause", f"#freebsd {_LICENSE}"),
    ("bsd-3-clause", f"(?:new|modified|revised|(?:3|three) clause) #bsd {_LICENSE}"),
    ("bsd-3-clause", f"#bsd (?:3|three) clause(?: new or revised)?(?: {_LICENSE})?"),
    ("bsd-3-clause-clear", f"#bsd 3 clause clear(?: {_LICENSE})?"),
    ("bsd-4-clause", f"(?:original|old|(?:4|four) clause) #bsd {_LICENSE}"),
    ("0bsd", f"#bsd zero clause(?: {_LICENSE})?"),
    ("busl-1.1", "business source #license(?: 1 1)?"),
    ("cc-by", "creative #commons attribution"),
    (
        "cc-by",
        "creative #commons (?:namensnennung|paternité|atribución|reconocimiento)",
    ),
    ("cc-by-nc", f"creative #commons attribution {_NC}"),
    ("cc-by-nc", "creative #commons namensnennung nicht ?kommerziell"),
    ("cc-by-nc", "creative #commons attribution pas d.utilisation commerciale"),
    ("cc-by-nc", "creative #commons (?:atribución|reconocimiento) no ?comercial"),
    ("cc-by-nc-nd", f"creative #commons attribution {_NC} {_ND}"),
    ("cc-by-nc-nd", f"#cc by nc nd(?: {_CC_VERSION})?"),
    ("cc-by-nc-sa", f"creative #commons attribution {_NC} {_SA}"),
    ("cc-by-nc-sa", f"#cc by nc sa(?: {_CC_VERSION})?"),
    ("cc-by-nd", f"creative #commons attribution {_ND}"),
    ("cc-by-nd", f"#cc by nd(?: {_CC_VERSION})?"),
    ("cc-by-sa", f"creative #commons attribution {_SA}"),
    (
        "cc-by-sa",
        "creative #commons namensnennung weitergabe unter gleichen bedingungen",
    ),
    ("cc-by-sa", "creative #commons attribution partage dans les mêmes conditions"),
    ("cc-by-sa", "creative #commons (?:atribución|reconocimiento) compartir ?igual"),
    ("cc-by-sa", f"#cc by sa(?: {_CC_VERSION})?"),
    ("cc-by", f"#cc by (?:{_CC_VERSION}|{_LICENSE})"),
    ("cc0", "creative #commons (?:zero|cc0|public domain dedication)"),
    ("cc0", "#cc0 1 0(?: universal)?(?: public domain dedication)?"),
    ("cddl", "common development and distribution #license"),
    ("cdla-permissive", "community data #license agreement permissive"),
    ("cdla-sharing", "community data #license agreement sharing"),
    ("cecill", f"{_LICENSE} #cecill(?: [bc])?"),
    ("cpal", "common public attribution #license"),
    ("cpl", "common public #license"),
    ("dl-de", "#datenlizenz deutschland"),
    ("ecl-2", "educational community #license"),
    ("elastic-2", f"#elastic {_LICENSE} {_VERSION_PREFIX}2(?: 0)?"),
    ("epl-1", f"#eclipse public {_LICENSE} {_VERSION_PREFIX}1(?: 0)?"),
    ("epl-2", f"#eclipse public {_LICENSE} {_VERSION_PREFIX}2(?: 0)?"),
    ("erlang", f"#erlang public {_LICENSE}"),
    ("etalab", "licence #ouverte(?: etalab)?"),
    ("eupl", "european union public #licence"),
    ("eupl", "european union public #license"),
    ("free-art", "free art #license"),
    ("free-art", "#licence art libre"),
    ("gfdl", f"#gnu free documentation {_LICENSE}(?: {_VERSION_PREFIX}1 [123])?"),
    ("gpl-1", f"#gnu (?:{_GPL}|gpl) {_VERSION_PREFIX}1(?: 0)?"),
    ("gpl-2", f"#gnu (?:{_GPL}|gpl) {_VERSION_PREFIX}2(?: 0)?"),
    ("gpl-2-or-later", f"#gnu (?:{_GPL}|gpl) {_VERSION_PREFIX}2{_OR_LATER}"),
    ("gpl-3", f"#gnu (?:{_GPL}|gpl) {_VERSION_PREFIX}3(?: 0)?"),
    ("gpl-3-or-later", f"#gnu (?:{_GPL}|gpl) {_VERSION_PREFIX}3{_OR_LATER}"),
    ("ibm-pl", f"#ibm public {_LICENSE}"),
    ("isc", f"#isc {_LICENSE}d?"),
    ("lgpl-2", f"#gnu library {_GPL}(?: {_VERSION_PREFIX}2(?: 0)?)?"),
    ("lgpl-2.1", f"(?:gnu )?#lesser (?:{_GPL}|gpl) {_VERSION_PREFIX}2 1"),
    ("lgpl-3", f"(?:gnu )?#lesser (?:{_GPL}|gpl) {_VERSION_PREFIX}3(?: 0)?"),
    ("libpng", f"#libpng {_LICENSE}"),
    ("lppl", f"#latex project public {_LICENSE}"),
    ("mit", f"#mit (?:x11 |expat )?{_LICENSE}d?"),
    ("mit", f"#expat {_LICENSE}"),
    ("mit", "(?:sous licence|bajo (?:la )?licencia) #mit"),
    ("mit", "unter der mit #lizenz"),
    ("mit-0", "#mit no attribution"),
    ("mpl-1.1", f"#mozilla public {_LICENSE} {_VERSION_PREFIX}1 1"),
    ("mpl-2", f"#mozilla public {_LICENSE} {_VERSION_PREFIX}2(?: 0)?"),
    ("ms-pl", f"#microsoft public {_LICENSE}"),
    ("ms-rl", f"#microsoft reciprocal {_LICENSE}"),
    ("mulan-psl", f"#mulan (?:psl|permissive software {_LICENSE})"),
    ("nasa-osa", "#nasa open source agreement"),
    ("ncsa", f"university of illinois #ncsa open source {_LICENSE}"),
    ("odbl", "open database #license"),
    ("odc-by", f"open data #commons attribution {_LICENSE}"),
    ("ofl", f"(?:sil )?open #font {_LICENSE}"),
    ("ogl-canada", "open government #licence canada"),
    ("ogl-uk", f"open government #licence(?: {_VERSION_PREFIX}[123] 0)?"),
    ("openldap", f"#openldap public {_LICENSE}"),
    ("openrail", "(?:creativeml|bigscience|bigcode) #openrail(?: m)?"),
    ("openssl", f"#openssl {_LICENSE}"),
    ("osl", "open software #license"),
    ("pddl", f"public domain #dedication and {_LICENSE}"),
    ("php", f"#php {_LICENSE} {_VERSION_PREFIX}3 01?"),
    (
        "polyform",
        f"#polyform (?:noncommercial|shield|strict|small business) {_LICENSE}",
    ),
    ("postgresql", f"#postgresql {_LICENSE}"),
    ("psf", f"#python software foundation {_LICENSE}"),
    ("qpl", "q public #license"),
    ("ruby", f"under the #ruby {_LICENSE}"),
    ("sleepycat", f"#sleepycat {_LICENSE}"),
    ("sspl", "server side public #license"),
    ("unicode", f"#unicode (?:inc )?{_LICENSE}(?: agreement)?"),
    ("upl-1", f"universal #permissive {_LICENSE}"),
    ("vim", f"#vim {_LICENSE}"),
    ("w3c", f"#w3c (?:software )?(?:and )?(?:document )?(?:notice and )?{_LICENSE}"),
    ("x11", f"#x11 {_LICENSE}"),
    ("zlib", f"#zlib (?:libpng )?{_LICENSE}"),
    ("zpl", f"#zope public {_LICENSE}"),
)

# Abbreviations and unversioned license names.
_SHORT_NAME_RULES = _build_rules(
    60,
    ("agpl", f"(?:gnu )?#affero (?:{_GPL}|gpl)"),
    ("agpl-3", f"#agpl {_VERSION_PREFIX}3(?: 0)?"),
    ("agpl-3", "#agplv3"),
    ("apache", f"#apache (?:software )?{_LICENSE}"),
    ("artistic", f"(?:under the|perl) #artistic {_LICENSE}"),
    ("artistic", "under the same terms as #perl itself"),
    ("beerware", "#beerware"),
    ("bsd", f"#bsd (?:style )?{_LICENSE}d?"),
    ("cc0", "#cc0"),
    ("cddl", f"#cddl {_VERSION_PREFIX}1 [01]"),
    ("creative-commons", f"creative #commons (?:{_LICENSE}|lizenz)"),
    ("epl", f"#eclipse public {_LICENSE}"),
    ("epl-1", f"#epl {_VERSION_PREFIX}1 0"),
    ("epl-2", f"#epl {_VERSION_PREFIX}2 0"),
    ("eupl", "#eupl"),
    ("gfdl", "#gfdl"),
    ("gpl", f"#gnu (?:{_GPL}|gpl)"),
    ("gpl", "under the #gpl"),
    ("gpl-2", f"(?:under the )?#gpl {_VERSION_PREFIX}2(?: 0)?"),
    ("gpl-2", "#gplv2"),
    ("gpl-2-or-later", "#gplv2 or later"),
    ("gpl-3", f"(?:under the )?#gpl {_VERSION_PREFIX}3(?: 0)?"),
    ("gpl-3", "#gplv3"),
    ("gpl-3-or-later", "#gplv3 or later"),
    ("lgpl", f"(?:gnu )?#lesser (?:{_GPL}|gpl)"),
    ("lgpl", "#lgpl"),
    ("lgpl-2.1", f"#lgpl {_VERSION_PREFIX}2 1"),
    ("lgpl-2.1", "#lgplv2 1"),
    ("lgpl-3", f"#lgpl {_VERSION_PREFIX}3(?: 0)?"),
    ("lgpl-3", "#lgplv3"),
    ("mpl", f"#mozilla public {_LICENSE}"),
    ("mpl-1.1", f"#mpl {_VERSION_PREFIX}1 1"),
    ("mpl-2", f"#mpl {_VERSION_PREFIX}2(?: 0)?"),
    ("odbl", "#odbl"),
    ("ofl", f"#ofl {_VERSION_PREFIX}1 1"),
    ("sspl", "#sspl"),
    ("unlicense", "the #unlicense"),
    ("wtfpl", "#wtfpl"),
)

# Statements that reserve or waive rights without naming a license.
_RIGHTS_RESERVED_RULES = _build_rules(
    40,
    ("all-rights-reserved", "all rights #reserved"),
    ("all-rights-reserved", "alle rechte #vorbehalten"),
    ("all-rights-reserved", "tous #droits r[eé]serv[eé]s"),
    ("all-rights-reserved", "todos los derechos #reservados"),
    ("all-rights-reserved", "todos os direitos #reservados"),
    ("all-rights-reserved", "tutti i diritti #riservati"),
    ("all-rights-reserved", "alle rechten #voorbehouden"),
    ("no-ai-training", "(?:may|must) not be used (?:for training|to train) #ai"),
    (
        "no-ai-training",
        "rights (?:are )?#reserved including (?:those )?for text and data mining",
    ),
    (
        "no-redistribution",
        "(?:may|must) not be (?:published broadcast rewritten or |copied or )?#redistributed",
    ),
    (
        "no-redistribution",
        "no part of this (?:publication|book|work|document) may be #reproduced",
    ),
    (
        "non-commercial",
        "for (?:personal (?:and )?)?non #commercial (?:use|purposes) only",
    ),
    ("non-commercial", "not for #commercial use"),
    ("proprietary", "#proprietary and confidential"),
    ("proprietary", "confidential and #proprietary"),
    (
        "proprietary",
        "#unauthorized copying of this (?:file|software)(?: via any medium)? is strictly prohibited",
    ),
    ("proprietary", "end user #license agreement"),
    (
        "public-domain",
        "(?:released|placed|dedicated) (?:in|into|to) the public #domain",
    ),
    ("public-domain", "this (?:work|file|text|image) is in the public #domain"),
    ("public-domain", "dieses werk ist #gemeinfrei"),
)

RULES = (
    _SPDX_TAG_RULES
    + _LICENSE_TEXT_RULES
    + _URL_RULES
    + GRANT_RULES
    + _FULL_NAME_RULES
    + _SHORT_NAME_RULES
    + _RIGHTS_RESERVED_RULES
)
