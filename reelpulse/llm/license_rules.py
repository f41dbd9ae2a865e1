"""Signature rules for license notices, over texts reduced to lower-case words with single spaces."""

from __future__ import annotations

from dataclasses import dataclass

# Each license: its label, patterns of its name, and its identifier as words
# (punctuation is gone from the texts, so "GPL-2.0+" reads "gpl 2 0").
LICENSES = [
    ("mit", r"mit license|mit x11 license|expat license|x11 license", "mit"),
    ("mit-0", r"mit no attribution license|mit 0 license", "mit 0"),
    ("apache-1.1", r"apache( software)? license( version| v)? 1 1", "apache 1 1"),
    ("apache-2.0", r"apache( software)? license( version| v)? ?2( 0)?|apache 2( 0)? license", "apache 2 0"),
    ("gpl-1.0", r"(gnu )?(general public license|gpl)( version| v)? ?1( 0)?", "gpl 1 0"),
    ("gpl-2.0", r"(gnu )?(general public license|gpl)( version| v)? ?2( 0)?", "gpl 2 0"),
    ("gpl-3.0", r"(gnu )?(general public license|gpl)( version| v)? ?3( 0)?", "gpl 3 0"),
    ("lgpl-2.0", r"(gnu )?(library|lesser) general public license( version| v)? 2( 0)?", "lgpl 2 0"),
    ("lgpl-2.1", r"(gnu )?lesser general public license( version| v)? 2 1", "lgpl 2 1"),
    ("lgpl-3.0", r"(gnu )?lesser general public license( version| v)? 3( 0)?", "lgpl 3 0"),
    ("agpl-3.0", r"(gnu )?(affero general public license|agpl)( version| v)? ?3( 0)?", "agpl 3 0"),
    ("gfdl-1.3", r"(gnu )?free documentation license( version| v)? 1 3", "gfdl 1 3"),
    ("gfdl", r"(gnu )?free documentation license", "gfdl 1 2"),
    ("bsd-0-clause", r"(zero|0) clause bsd( license)?|bsd (zero|0) clause( license)?", "0bsd"),
    ("bsd-1-clause", r"(one|1) clause bsd( license)?|bsd (one|1) clause( license)?", "bsd 1 clause"),
    ("bsd-2-clause", r"(two|2) clause bsd( license)?|bsd (two|2) clause( license)?|(simplified|freebsd) bsd license|freebsd license", "bsd 2 clause"),
    ("bsd-3-clause", r"(three|3) clause bsd( license)?|bsd (three|3) clause( license)?|(new|revised|modified) bsd license", "bsd 3 clause"),
    ("bsd-4-clause", r"(four|4) clause bsd( license)?|bsd (four|4) clause( license)?|original bsd license", "bsd 4 clause"),
    ("bsd", r"bsd license|bsd style license", "bsd"),
    ("isc", r"isc license", "isc"),
    ("zlib", r"zlib license|zlib libpng license", "zlib"),
    ("libpng", r"libpng license", "libpng"),
    ("boost-1.0", r"boost software license( version)?( 1 0)?", "bsl 1 0"),
    ("business-source-1.1", r"business source license( version)?( 1 1)?", "busl 1 1"),
    ("mpl-1.0", r"mozilla public license( version| v)? 1 0|mpl 1 0", "mpl 1 0"),
    ("mpl-1.1", r"mozilla public license( version| v)? 1 1|mpl 1 1", "mpl 1 1"),
    ("mpl-2.0", r"mozilla public license( version| v)? 2( 0)?|mpl 2 0", "mpl 2 0"),
    ("epl-1.0", r"eclipse public license( version| v)? 1( 0)?", "epl 1 0"),
    ("epl-2.0", r"eclipse public license( version| v)? 2( 0)?", "epl 2 0"),
    ("edl-1.0", r"eclipse distribution license( version| v)? 1( 0)?", "edl 1 0"),
    ("cddl-1.0", r"common development and distribution license( version| v)?( 1 0)?", "cddl 1 0"),
    ("cddl-1.1", r"common development and distribution license( version| v)? 1 1", "cddl 1 1"),
    ("cpl-1.0", r"common public license( version)?( 1 0)?", "cpl 1 0"),
    ("ipl-1.0", r"ibm public license( version)?( 1 0)?", "ipl 1 0"),
    ("eupl-1.1", r"european union public licen[cs]e( version| v)? 1 1", "eupl 1 1"),
    ("eupl-1.2", r"european union public licen[cs]e( version| v)? 1 2", "eupl 1 2"),
    ("artistic-1.0", r"artistic license( version)?( 1 0)?", "artistic 1 0"),
    ("artistic-2.0", r"artistic license( version)? 2( 0)?", "artistic 2 0"),
    ("psf-2.0", r"(python software foundation|psf) license( version)?( 2)?", "psf 2 0"),
    ("python-2.0", r"python license( version)?( 2 0)?", "python 2 0"),
    ("php-3.01", r"php license( version)?( 3 01)?", "php 3 01"),
    ("ruby", r"ruby license", "ruby"),
    ("openssl", r"openssl license", "openssl"),
    ("curl", r"curl license", "curl"),
    ("unlicense", r"unlicense license", "unlicense"),
    ("wtfpl", r"do what the fuck you want to public license|wtfpl license", "wtfpl"),
    ("ofl-1.1", r"(sil )?open font license( version)?( 1 1)?", "ofl 1 1"),
    ("afl-3.0", r"academic free license( version| v)?( 3 0)?", "afl 3 0"),
    ("osl-3.0", r"open software license( version| v)?( 3 0)?", "osl 3 0"),
    ("ecl-2.0", r"educational community license( version)?( 2 0)?", "ecl 2 0"),
    ("ncsa", r"(university of illinois )?ncsa( open source)? license", "ncsa"),
    ("upl-1.0", r"universal permissive license( version)?( 1 0)?", "upl 1 0"),
    ("postgresql", r"postgresql license", "postgresql"),
    ("ms-pl", r"microsoft public license", "ms pl"),
    ("ms-rl", r"microsoft reciprocal license", "ms rl"),
    ("apsl-2.0", r"apple public source license( version)?( 2 0)?", "apsl 2 0"),
    ("qpl-1.0", r"q public license( version)?( 1 0)?", "qpl 1 0"),
    ("sspl-1.0", r"server side public license( version)?( 1)?", "sspl 1 0"),
    ("elastic-2.0", r"elastic license( version)?( 2 0)?", "elastic 2 0"),
    ("cecill-2.1", r"cecill( free software)? license( agreement)?( version 2 1)?", "cecill 2 1"),
    ("mulan-psl-2.0", r"mulan permissive software license( version| v)?( 2)?", "mulanpsl 2 0"),
    ("bluoak-1.0.0", r"blue oak model license( version)?( 1 0 0)?", "blueoak 1 0 0"),
    ("odbl-1.0", r"open (data commons open )?database license( version| v)?( 1 0)?", "odbl 1 0"),
    ("odc-by-1.0", r"open data commons attribution license( version| v)?( 1 0)?", "odc by 1 0"),
    ("pddl-1.0", r"public domain dedication and license( version)?( 1 0)?", "pddl 1 0"),
    ("cdla-permissive-2.0", r"community data license agreement permissive( version)?( 2 0)?", "cdla permissive 2 0"),
    ("openrail-m", r"(creativeml )?open ?rail( m)? license", "openrail m"),
    ("apache", r"apache( software)? license", "apache"),
    ("gpl", r"(gnu )?(general public license|gpl license)", "gpl"),
    ("lgpl", r"(gnu )?(library|lesser) general public license", "lgpl"),
    ("agpl", r"(gnu )?affero general public license", "agpl"),
    ("mpl", r"mozilla public license", "mpl"),
    ("epl", r"eclipse public license", "epl"),
]

# Creative Commons licenses: the code, and the name that it stands for.
CREATIVE_COMMONS = {
    "by": "attribution",
    "by sa": "attribution share ?alike",
    "by nd": "attribution no ?deriv(ative)?s",
    "by nc": "attribution non ?commercial",
    "by nc sa": "attribution non ?commercial share ?alike",
    "by nc nd": "attribution non ?commercial no ?deriv(ative)?s",
}
CREATIVE_COMMONS_VERSIONS = ("1 0", "2 0", "2 5", "3 0", "4 0")

# Sentences that only stand in the text of one license.
SENTENCES = [
    ("mit", r"permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("isc", r"permission to use copy modify and or distribute this software for any purpose with or without fee"),
    ("bsd-2-clause", r"redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd-3-clause", r"neither the name of [^ ]+( [^ ]+){0,8} nor the names of its contributors may be used"),
    ("apache-2.0", r"unless required by applicable law or agreed to in writing software distributed under the license"),
    ("gpl", r"you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("lgpl", r"you can redistribute it and or modify it under the terms of the gnu lesser general public license"),
    ("zlib", r"this software is provided as is without any express or implied warranty in no event will the authors"),
    ("unlicense", r"this is free and unencumbered software released into the public domain"),
    ("mpl-2.0", r"this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("cc0-1.0", r"to the extent possible under law [^ ]+( [^ ]+){0,6} (has|have) waived all copyright"),
    ("public-domain", r"(released|placed|dedicated) (in|in|to|into) the public domain"),
    ("all-rights-reserved", r"copyright( c)? [0-9]{4}( [^ ]+){1,8} all rights reserved"),
    ("all-rights-reserved", r"all rights reserved"),
]

# Phrases whose every occurrence is reported whatever else is found around it.
PHRASES = [("mit", "mit license"), ("apache", "apache license"), ("gpl", "general public license")]

# Priorities; the smaller number wins.
TAG, NOTICE, NAME, HINT = range(4)
CONFIDENCE = {TAG: 1.0, NOTICE: 0.95, NAME: 0.8, HINT: 0.5}


@dataclass(frozen=True)
class Rule:
    """``pattern`` must match from a word in ``anchors`` on, in a text that has the word or phrase ``keyword`` there."""

    label: str
    priority: int
    anchors: tuple[str, ...]
    keyword: str
    pattern: str


def _alternatives(pattern: str) -> list[str]:
    """``pattern`` cut at the bars outside of its groups."""
    parts, depth = [""], 0
    for c in pattern:
        depth += (c == "(") - (c == ")")
        if c == "|" and not depth:
            parts.append("")
        else:
            parts[-1] += c
    return parts


def _first_words(pattern: str) -> tuple[str, ...]:
    """The words that a match of ``pattern`` can begin with; its leading groups hold plain words."""
    if not pattern.startswith("("):
        word = pattern.split(" ")[0].split("(")[0]
        return (word,)
    end, depth = 0, 0
    for end, c in enumerate(pattern):
        depth += (c == "(") - (c == ")")
        if not depth:
            break
    words = tuple(w for part in _alternatives(pattern[1:end]) for w in _first_words(part))
    return words + (_first_words(pattern[end + 2 :]) if pattern[end + 1 : end + 2] == "?" else ())


def _keyword(pattern: str) -> str:
    """The longest plain word outside of the groups of ``pattern``, or "" if there is none."""
    plain, depth = "", 0
    for i, c in enumerate(pattern):
        depth += c in "(["
        plain += " " if depth or c == "?" or pattern[i + 1 : i + 2] == "?" else c
        depth -= c in ")]"
    return max(plain.split(), key=len, default="")


def build_rules() -> list[Rule]:
    """All rules in order: of two that match at one word, the first is taken."""
    names = [(label, name) for label, names, _ in LICENSES for name in _alternatives(names)]
    codes = [(label, code) for label, _, code in LICENSES] + [("cc0-1.0", "cc0 1 0"), ("cc0-1.0", "cc0")]
    for code, name in reversed(CREATIVE_COMMONS.items()):
        for version in reversed(CREATIVE_COMMONS_VERSIONS):
            label = f"cc-{code.replace(' ', '-')}-{version.replace(' ', '.')}"
            codes.append((label, f"cc {code} {version}"))
            names.append((label, f"cc {code} {version}"))
            names.append((label, f"creativecommons org licenses {code} {version}"))
            names.append((label, f"creative commons {name}( international| unported)?( license)?( version)? {version}"))
    names += [("cc0-1.0", "creative commons zero"), ("cc0-1.0", "cc0( 1 0)?"), ("cc", "creative commons license")]
    codes.sort(key=lambda x: -len(x[1]))
    rules = [Rule(label, TAG, ("spdx",), code.split(" ")[0], f"spdx license identifier {code}") for label, code in codes]
    rules += [Rule(label, NOTICE, _first_words(s), _keyword(s), s) for label, s in SENTENCES]
    for label, name in sorted(names, key=lambda x: x[0] in {"mit", "apache", "gpl", "lgpl", "agpl", "mpl", "epl", "bsd", "gfdl", "cc"}):
        under = f"(licensed|released|distributed|available) under (the )?(terms of the )?{name}"
        rules.append(Rule(label, NOTICE, _first_words(under), _keyword(name), under))
        rules.append(Rule(label, NAME, _first_words(name), _keyword(name), name))
    return rules + [Rule("other-license", HINT, ("licensed",), "under", "licensed under (the )?[^ ]+( [^ ]+){0,3} license")]
