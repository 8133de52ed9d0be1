"""Licence detection signatures for licence text, names and short identifiers.

A signature is a regular expression over normalised text (lowercase words separated by single spaces), so "GPL-2.0+"
becomes "gpl 2 0". It must start with a literal word, or a group of literal words, which are its keywords. Labels follow
lowercase SPDX identifiers. If two signatures of the same evidence type match the same span, the earlier one wins.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from enum import Enum


class EvidenceType(Enum):
    """Signature types, each with a priority and a match confidence."""

    DENIAL = (6, 0.0)
    WORDING = (5, 1.0)
    VERSION = (4, 0.95)
    NAME = (3, 0.85)
    ABBREVIATION = (2, 0.5)
    HINT = (1, 0.3)

    def __init__(self, priority: int, confidence: float):
        self.priority = priority
        self.confidence = confidence


@dataclass(frozen=True)
class Signature:
    """A detection rule. A signature without a `label` is not reported and only suppresses overlapping matches."""

    label: str | None
    evidence: EvidenceType
    pattern: str

    def __post_init__(self):
        if not all(keyword.isalnum() for keyword in self.keywords):
            raise ValueError(f"A signature must start with plain words: {self.pattern}")

    @property
    def keywords(self) -> list[str]:
        """The words that a match can start with."""
        prefix_match = re.match(r"(\([^()]*\)|[^ (]*)(?=$| |\(+ )", self.pattern)
        return prefix_match[0].strip("()").split("|") if prefix_match else [""]

    @property
    def required_word(self) -> str:
        """The longest word after the keyword that every match must contain, or an empty string if there is none."""
        outside_groups, n_replaced = self.pattern, True
        while n_replaced:
            outside_groups, n_replaced = re.subn(
                r"\([^()]*\)(\?|\{[\d,]+})?", " # ", outside_groups
            )
        return max(
            (word for word in outside_groups.split()[1:] if word.isalnum()),
            key=len,
            default="",
        )


_LICENSE_PATTERN = "licen[cs]e"
_VERSION_PREFIX_PATTERN = "( version | ver | v | v| )"


def _word_gap_pattern(max_words: int) -> str:
    return rf"( \S+){{0,{max_words}}}"


_NEGATION_PATTERNS = (
    f"not (licen[cs]ed|released|distributed|available|covered) (under|by)( the| a| any)?{_word_gap_pattern(2)}",
    "not( in| part of) the public domain",
    f"incompatible with the{_word_gap_pattern(2)} (gpl|{_LICENSE_PATTERN})",
)

_LICENSE_TEXT_PATTERNS = (
    (
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software",
    ),
    (
        "mit",
        "permission notice shall be included in all copies or substantial portions of the software",
    ),
    (
        "bsl-1.0",
        "permission is hereby granted free of charge to any person or organi[sz]ation obtaining a copy",
    ),
    (
        "ofl-1.1",
        "permission is hereby granted free of charge to any person obtaining a copy of the font software",
    ),
    (
        "unicode",
        "permission is hereby granted free of charge to any person obtaining a copy of( the unicode)? data",
    ),
    (
        "isc",
        f"permission to use copy modify and( or)? distribute this software{_word_gap_pattern(7)} is hereby granted provided",
    ),
    (
        "0bsd",
        f"permission to use copy modify and or distribute this software{_word_gap_pattern(7)} is hereby granted the",
    ),
    (
        "hpnd",
        "permission to use copy modify( and)? distribute( and sell)? this software and its documentation",
    ),
    (
        "postgresql",
        f"permission to use copy modify and distribute this software{_word_gap_pattern(9)} without a written",
    ),
    (
        "bsd",
        "redistribution and use in source and binary forms with or without modification are permitted",
    ),
    (
        "bsd-2-clause",
        "redistributions in binary form must reproduce the above copyright notice",
    ),
    (
        "bsd-3-clause",
        f"neither the name of{_word_gap_pattern(8)} nor the names of (its|their) contributors may be used",
    ),
    (
        "bsd-4-clause",
        "advertising materials mentioning features or use of this software must display",
    ),
    (
        "apache-2.0",
        f"except in compliance with the {_LICENSE_PATTERN} you may obtain a copy of the {_LICENSE_PATTERN} at",
    ),
    (
        "apache-2.0",
        f"contributor {_LICENSE_PATTERN} agreements see the notice file distributed with this work",
    ),
    ("apache-1.1", "includes software developed by the apache software foundation"),
    (
        "gpl-3.0",
        f"gnu general public {_LICENSE_PATTERN} is a free copyleft {_LICENSE_PATTERN} for software and other kinds of works",
    ),
    (
        "agpl-3.0",
        "cooperation with the community in the case of network server software",
    ),
    ("gfdl", "invariant sections no front cover texts and no back cover texts"),
    ("mpl-2.0", "mpl was not distributed with this file you can obtain one at"),
    (
        "epl",
        f"accompanying program is provided under the terms of this eclipse public {_LICENSE_PATTERN}",
    ),
    ("cddl", "cddl header (start|end|in each file)"),
    (
        "zlib",
        "altered source versions must be plainly marked as such and must not be misrepresented",
    ),
    ("unlicense", "unencumbered software released into the public domain"),
    ("cc0-1.0", "waived all copyright and related or neighbou?ring rights"),
    (
        "cc0-1.0",
        f"dedicated all copyright and related and neighbou?ring rights{_word_gap_pattern(5)} public domain",
    ),
    ("openssl", "developed by the openssl project for use in the openssl toolkit"),
    ("json", "software shall be used for good not evil"),
    ("beerware", "stuff is worth it you can buy (me|us) a beer in return"),
    (
        "fsfap",
        "copying and distribution of this file with or without modification are permitted in any medium",
    ),
    ("fsful", "unlimited permission to copy( and or)? distribute( and modify)? it"),
    ("artistic", "(redistribute|modify) it under the same terms as perl( 5)? itself"),
    ("ruby", "(redistribute|modify) it under the same terms as ruby( itself)?"),
    (
        "blessing",
        "disclaims copyright to this source code in place of a legal notice here is a blessing",
    ),
    ("commons-clause", f"commons clause {_LICENSE_PATTERN} condition"),
    ("us-government", "united states government and is not subject to copyright"),
    (
        "proprietary",
        "(unauthorized|unauthorised) (copying|reproduction|distribution)"
        + f"{_word_gap_pattern(10)} prohibited",
    ),
    (
        "proprietary",
        f"reproduced{_word_gap_pattern(24)} without( the)?( prior| express)?( written) (permission|consent)",
    ),
    (
        "no-ai-training",
        f"(prohibited|forbidden) (to use|from using){_word_gap_pattern(5)} (to train|for training) (ai|machine)",
    ),
    (
        "no-ai-training",
        f"reserved including{_word_gap_pattern(3)} text and data mining",
    ),
)

# Licence families as (label, name patterns, versions).
_FAMILIES = (
    (
        "apache",
        (f"apache( software)? {_LICENSE_PATTERN}", "apache org licenses license"),
        ("1.0", "1.1", "2.0"),
    ),
    (
        "mpl",
        (f"mozilla public {_LICENSE_PATTERN}", "mozilla org mpl"),
        ("1.0", "1.1", "2.0"),
    ),
    (
        "epl",
        (f"eclipse public {_LICENSE_PATTERN}", "eclipse org legal epl"),
        ("1.0", "2.0"),
    ),
    (
        "cddl",
        (f"common development and distribution {_LICENSE_PATTERN}",),
        ("1.0", "1.1"),
    ),
    ("eupl", (f"european union public {_LICENSE_PATTERN}",), ("1.0", "1.1", "1.2")),
    ("artistic", (f"artistic {_LICENSE_PATTERN}",), ("1.0", "2.0")),
    ("afl", (f"academic free {_LICENSE_PATTERN}",), ("2.0", "2.1", "3.0")),
    ("osl", (f"open software {_LICENSE_PATTERN}",), ("2.0", "2.1", "3.0")),
    (
        "ofl",
        (f"sil open font {_LICENSE_PATTERN}", f"open font {_LICENSE_PATTERN}"),
        ("1.0", "1.1"),
    ),
    ("lppl", (f"latex project public {_LICENSE_PATTERN}",), ("1.2", "1.3")),
    ("ecl", (f"educational community {_LICENSE_PATTERN}",), ("1.0", "2.0")),
    ("apsl", (f"apple public source {_LICENSE_PATTERN}",), ("1.2", "2.0")),
    ("zpl", (f"zope public {_LICENSE_PATTERN}",), ("2.0", "2.1")),
    ("cecill", (f"cecill( free software)? {_LICENSE_PATTERN}",), ("2.0", "2.1")),
    ("ogl-uk", (f"open government {_LICENSE_PATTERN}",), ("1.0", "2.0", "3.0")),
    ("cpl", (f"common public {_LICENSE_PATTERN}",), ("1.0",)),
    ("bsl", (f"boost software {_LICENSE_PATTERN}",), ("1.0",)),
    ("busl", (f"business source {_LICENSE_PATTERN}",), ("1.1",)),
    ("sspl", (f"server side public {_LICENSE_PATTERN}",), ("1.0",)),
    ("elastic", (f"elastic {_LICENSE_PATTERN}",), ("2.0",)),
    ("upl", (f"universal permissive {_LICENSE_PATTERN}",), ("1.0",)),
    ("odbl", (f"open( data commons open)? database {_LICENSE_PATTERN}",), ("1.0",)),
    (
        "mulanpsl",
        (f"mulan (psl|permissive software {_LICENSE_PATTERN})",),
        ("1.0", "2.0"),
    ),
)

# GNU licence families, in the same format. Their notices may also allow any later version.
_GNU_FAMILIES = (
    (
        "agpl",
        (
            f"gnu affero general public {_LICENSE_PATTERN}",
            f"affero general public {_LICENSE_PATTERN}",
        ),
        ("1.0", "3.0"),
    ),
    (
        "lgpl",
        (
            f"gnu (lesser|library) general public {_LICENSE_PATTERN}",
            f"(lesser|library) general public {_LICENSE_PATTERN}",
        ),
        ("2.0", "2.1", "3.0"),
    ),
    (
        "gpl",
        (
            f"gnu( general)? public {_LICENSE_PATTERN}",
            f"general public {_LICENSE_PATTERN}",
            "gnu gpl",
        ),
        ("1.0", "2.0", "3.0"),
    ),
    ("gfdl", (f"gnu free documentation {_LICENSE_PATTERN}",), ("1.1", "1.2", "1.3")),
)

# Creative Commons licence conditions, mapped from abbreviation to long-form pattern.
_NON_COMMERCIAL = " non ?commercial"
_SHARE_ALIKE = " share ?alike"
_NO_DERIVATIVES = " no ?deriv(s|atives|ative works)"
_CC_CONDITIONS = {
    "by": "",
    "by sa": _SHARE_ALIKE,
    "by nd": _NO_DERIVATIVES,
    "by nc": _NON_COMMERCIAL,
    "by nc sa": _NON_COMMERCIAL + _SHARE_ALIKE,
    "by nc nd": _NON_COMMERCIAL + _NO_DERIVATIVES,
}
_CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")

_NAME_PATTERNS = (
    ("mit", f"(mit|expat)( style| x11)? {_LICENSE_PATTERN}d?"),
    ("mit", "spdx license identifier mit"),
    ("mit", "opensource org licenses? mit"),
    ("mit", "(licence|licencia|lizenz) mit(?= (copyright|voir|ver|siehe)|$)"),
    ("mit-0", "mit no attribution"),
    ("mit-0", "spdx license identifier mit 0"),
    ("bsd-2-clause", "bsd (2|two) clause"),
    ("bsd-2-clause", "(2|two) clause bsd"),
    ("bsd-2-clause", f"(simplified|freebsd)( bsd)? {_LICENSE_PATTERN}"),
    ("bsd-3-clause", "bsd (3|three) clause"),
    ("bsd-3-clause", f"(3|three) clause bsd( {_LICENSE_PATTERN})?"),
    ("bsd-3-clause", f"(new|modified|revised) bsd {_LICENSE_PATTERN}"),
    ("bsd-4-clause", "bsd (4|four) clause"),
    ("bsd-4-clause", f"original bsd {_LICENSE_PATTERN}"),
    ("0bsd", f"zero clause bsd( {_LICENSE_PATTERN})?"),
    ("0bsd", "bsd zero clause"),
    ("bsd", f"bsd( style| like)? {_LICENSE_PATTERN}d?"),
    ("isc", f"isc {_LICENSE_PATTERN}d?"),
    ("isc", "spdx license identifier isc"),
    ("zlib", f"zlib( libpng)? {_LICENSE_PATTERN}"),
    ("zlib", "spdx license identifier zlib"),
    ("x11", f"x11 {_LICENSE_PATTERN}"),
    ("ncsa", f"ncsa open source {_LICENSE_PATTERN}"),
    ("postgresql", f"postgresql {_LICENSE_PATTERN}"),
    ("openssl", f"(openssl|ssleay) {_LICENSE_PATTERN}"),
    ("psf", f"python software foundation {_LICENSE_PATTERN}"),
    ("psf", f"psf {_LICENSE_PATTERN}"),
    ("php", f"php {_LICENSE_PATTERN}"),
    ("ruby", f"ruby {_LICENSE_PATTERN}"),
    ("vim", f"vim {_LICENSE_PATTERN}"),
    ("curl", f"curl {_LICENSE_PATTERN}"),
    ("unicode", f"unicode( inc)? {_LICENSE_PATTERN}"),
    (
        "w3c",
        f"w3c (software|document)( and document)?( notice and)? {_LICENSE_PATTERN}",
    ),
    ("ms-pl", f"microsoft (public|permissive) {_LICENSE_PATTERN}"),
    ("ms-rl", f"microsoft reciprocal {_LICENSE_PATTERN}"),
    ("npl", f"netscape public {_LICENSE_PATTERN}"),
    ("ipl", f"ibm public {_LICENSE_PATTERN}"),
    ("edl", f"eclipse distribution {_LICENSE_PATTERN}"),
    ("cpal", f"common public attribution {_LICENSE_PATTERN}"),
    ("cpol", f"code project open {_LICENSE_PATTERN}"),
    ("nasa", "nasa open source agreement"),
    ("blueoak", f"blue oak model {_LICENSE_PATTERN}"),
    ("cern-ohl", f"cern (ohl|open hardware {_LICENSE_PATTERN})"),
    ("polyform", "polyform (noncommercial|small business|shield|strict|perimeter)"),
    (
        "openrail",
        f"(creativeml|bigscience|bigcode) open ?rail( m)?( {_LICENSE_PATTERN})?",
    ),
    ("cdla", f"community data {_LICENSE_PATTERN} agreement"),
    ("odc-by", f"open data commons attribution {_LICENSE_PATTERN}"),
    ("pddl", f"public domain dedication and {_LICENSE_PATTERN}"),
    ("lal", f"free art {_LICENSE_PATTERN}"),
    ("lal", "licence art libre"),
    ("etalab", "licence ouverte"),
    ("dl-de", "datenlizenz deutschland"),
    ("gpl", "licence publique g[ée]n[ée]rale gnu"),
    ("gpl", "licencia p[úu]blica general( de)? gnu"),
    ("cc-by", "creative commons (namensnennung|paternité|reconocimiento|atribución)"),
    ("cc0-1.0", "cc0( 1 0)?( universal)?( public domain dedication)?"),
    ("cc0-1.0", "creative commons (zero|cc0)"),
    ("cc0-1.0", "creativecommons org publicdomain zero"),
    ("public-domain", "creativecommons org publicdomain mark"),
    ("public-domain", "(released|placed|dedicated|put) (in|into|to) the public domain"),
    ("unlicense", "unlicense( org)?"),
    ("wtfpl", "wtfpl"),
    ("beerware", f"beer ware {_LICENSE_PATTERN}"),
    ("classpath-exception", "classpath exception"),
    ("llvm-exception", "llvm exceptions?"),
    ("gcc-exception", "gcc runtime library exception"),
    ("proprietary", f"end user {_LICENSE_PATTERN} agreement"),
    ("proprietary", "(proprietary|confidential) and (confidential|proprietary)"),
    ("all-rights-reserved", "all rights reserved"),
    ("all-rights-reserved", "alle rechte vorbehalten"),
    ("all-rights-reserved", "tous( les)? droits r[ée]serv[ée]s"),
    ("all-rights-reserved", "todos (los derechos|os direitos) reservados"),
    ("all-rights-reserved", "tutti i diritti riservati"),
    ("all-rights-reserved", "minden jog fenntartva"),
)

_ABBREVIATIONS = (
    "agpl",
    "lgpl",
    "gpl",
    "gfdl",
    "cddl",
    "eupl",
    "lppl",
    "sspl",
    "odbl",
    "pddl",
    "0bsd",
    "beerware",
)

# Hints extend over the next few words so that a licence named there overlaps and suppresses the hint.
_HINT_PATTERNS = (
    ("unknown", f"(licensed|licenced) under( the terms of)?{_word_gap_pattern(3)}"),
    ("unknown", f"spdx license identifier{_word_gap_pattern(1)}"),
    ("unknown", "some rights reserved"),
    ("creative-commons", f"creative commons{_word_gap_pattern(2)}"),
    ("public-domain", "public domain"),
)


def _version_pattern(version: str) -> str:
    """Build the regex for a normalised version. A trailing .0 may be omitted unless another minor version follows."""
    major, minor = version.split(".")
    return rf"{major}( 0|(?! \d( |$)))" if minor == "0" else f"{major} {minor}[a-c]?"


def _build_family_signatures(
    label: str, names: tuple[str, ...], versions: tuple[str, ...]
) -> Iterator[Signature]:
    for version in versions:
        version_regex = _version_pattern(version)
        name_patterns = [
            f"{name}( as published by the free software foundation)?( either)?"
            for name in names
        ]
        patterns = [
            f"{name}{_VERSION_PREFIX_PATTERN}{version_regex}"
            for name in (*name_patterns, label.replace("-", " "))
        ]
        yield from (
            Signature(f"{label}-{version}", EvidenceType.VERSION, pattern)
            for pattern in patterns
        )
    yield from (Signature(label, EvidenceType.NAME, name) for name in names)


def _build_gnu_signatures(
    label: str, names: tuple[str, ...], versions: tuple[str, ...]
) -> Iterator[Signature]:
    compact_signatures = (
        Signature(
            f"{label}-{v}", EvidenceType.VERSION, f"{label}v{_version_pattern(v)}"
        )
        for v in versions
    )
    for signature in (
        *_build_family_signatures(label, names, versions),
        *compact_signatures,
    ):
        if signature.evidence is EvidenceType.VERSION:
            or_later_pattern = f"{signature.pattern}( of the {_LICENSE_PATTERN})? or( at your option)?( any)? (later|newer|higher)"
            yield Signature(
                f"{signature.label}-or-later", EvidenceType.VERSION, or_later_pattern
            )
        yield signature


def _build_cc_signatures(
    abbreviation: str, conditions_pattern: str
) -> Iterator[Signature]:
    label = "cc-" + abbreviation.replace(" ", "-")
    full_name_pattern = (
        f"creative commons (attribution{conditions_pattern}|{abbreviation})"
    )
    for name in (
        f"cc {abbreviation}",
        full_name_pattern,
        f"creativecommons org licenses {abbreviation}",
    ):
        yield from (
            Signature(
                f"{label}-{v}",
                EvidenceType.VERSION,
                f"{name}{_VERSION_PREFIX_PATTERN}{_version_pattern(v)}",
            )
            for v in _CC_VERSIONS
        )
        yield Signature(label, EvidenceType.NAME, name)


SIGNATURES = (
    *(Signature(None, EvidenceType.DENIAL, pattern) for pattern in _NEGATION_PATTERNS),
    *(
        Signature(label, EvidenceType.WORDING, pattern)
        for label, pattern in _LICENSE_TEXT_PATTERNS
    ),
    *(
        signature
        for family in _GNU_FAMILIES
        for signature in _build_gnu_signatures(*family)
    ),
    *(
        signature
        for family in _FAMILIES
        for signature in _build_family_signatures(*family)
    ),
    *(
        signature
        for conditions in _CC_CONDITIONS.items()
        for signature in _build_cc_signatures(*conditions)
    ),
    *(
        Signature(label, EvidenceType.NAME, pattern)
        for label, pattern in _NAME_PATTERNS
    ),
    *(Signature(label, EvidenceType.ABBREVIATION, label) for label in _ABBREVIATIONS),
    *(
        Signature(label, EvidenceType.HINT, pattern)
        for label, pattern in _HINT_PATTERNS
    ),
)
