"""Signature rules for licence notices, over lower-case terms with single spaces.

Every licence below gives rules for the ways in which it is named: an SPDX
tag, a declaration ("License: MIT"), a grant ("licensed under the ..."), a
reference ("see the ...") and a plain mention.  Wordings that need no name follow as single rules.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Rule:
    """A smaller ``priority`` wins where two detections cover the same words."""

    priority: int
    label: str
    keyword: str
    pattern: str
    relevance: float
    kind: str


# A text without any of these is not looked at.  Each rule's pattern needs one of them.
GATES = ["licen", " cc ", "reserved", "copyright", "public domain", "spdx", "permission is", "permission to use",
         "redistribution", "warranty", "copyleft", "gpl", "creativecommons", " bsd "]

# Plain phrases, each counted at every place where its words follow each other.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# label, key word, SPDX identifier in terms, name in terms
LICENSES = [
    ("apache-1.1", "apache", "apache 1 1", "apache(?: software)? licen[cs]e(?: version| v)? ?1 1"),
    ("apache-2.0", "apache", "apache 2 0", "apache(?: software)? licen[cs]e(?: version| v)? ?2(?: 0)?"),
    ("mit", "mit", "mit", "mit licen[cs]e"),
    ("mit-0", "mit no attribution", "mit 0", "mit no attribution licen[cs]e"),
    ("x11", "x11", "x11", "x11 licen[cs]e"),
    ("isc", "isc", "isc", "isc licen[cs]e"),
    ("bsd-2-clause", "bsd", "bsd 2 clause", "(?:simplified bsd|bsd 2 clause|2 clause bsd|freebsd) licen[cs]e"),
    ("bsd-3-clause", "bsd", "bsd 3 clause", "(?:new bsd|modified bsd|bsd 3 clause|3 clause bsd) licen[cs]e"),
    ("bsd-4-clause", "bsd", "bsd 4 clause", "(?:original bsd|bsd 4 clause|4 clause bsd) licen[cs]e"),
    ("0bsd", "zero clause bsd", "0bsd", "zero clause bsd licen[cs]e"),
    ("gpl-1.0", "general public", "gpl 1 0(?: only| or later)?", "gnu general public licen[cs]e(?: version| v)? ?1(?: 0)?"),
    ("gpl-2.0", "general public", "gpl 2 0(?: only| or later)?", "gnu general public licen[cs]e(?: version| v)? ?2(?: 0)?"),
    ("gpl-3.0", "general public", "gpl 3 0(?: only| or later)?", "gnu general public licen[cs]e(?: version| v)? ?3(?: 0)?"),
    ("lgpl-2.1", "lesser general public", "lgpl 2 1(?: only| or later)?",
     "gnu lesser general public licen[cs]e(?: version| v)? ?2 1"),
    ("lgpl-3.0", "lesser general public", "lgpl 3 0(?: only| or later)?",
     "gnu lesser general public licen[cs]e(?: version| v)? ?3(?: 0)?"),
    ("agpl-3.0", "affero", "agpl 3 0(?: only| or later)?", "gnu affero general public licen[cs]e(?: version| v)? ?3(?: 0)?"),
    ("gfdl-1.3", "free documentation", "gfdl 1 3(?: only| or later)?",
     "gnu free documentation licen[cs]e(?: version| v)? ?1 3"),
    ("mpl-1.1", "mozilla", "mpl 1 1", "mozilla public licen[cs]e(?: version| v)? ?1 1"),
    ("mpl-2.0", "mozilla", "mpl 2 0", "mozilla public licen[cs]e(?: version| v)? ?2(?: 0)?"),
    ("epl-1.0", "eclipse", "epl 1 0", "eclipse public licen[cs]e(?: version| v)? ?1(?: 0)?"),
    ("epl-2.0", "eclipse", "epl 2 0", "eclipse public licen[cs]e(?: version| v)? ?2(?: 0)?"),
    ("edl-1.0", "eclipse distribution", "edl 1 0", "eclipse distribution licen[cs]e(?: version| v)? ?1(?: 0)?"),
    ("cddl-1.0", "common development", "cddl 1 0", "common development and distribution licen[cs]e"),
    ("cpl-1.0", "common public", "cpl 1 0", "common public licen[cs]e"),
    ("eupl-1.2", "european union", "eupl 1 2", "european union public licen[cs]e"),
    ("osl-3.0", "open software", "osl 3 0", "open software licen[cs]e"),
    ("afl-3.0", "academic free", "afl 3 0", "academic free licen[cs]e"),
    ("artistic-1.0", "artistic", "artistic 1 0", "artistic licen[cs]e(?: version| v)? ?1(?: 0)?"),
    ("artistic-2.0", "artistic", "artistic 2 0", "artistic licen[cs]e(?: version| v)? ?2(?: 0)?"),
    ("bsl-1.0", "boost", "bsl 1 0", "boost software licen[cs]e"),
    ("bsl-1.1", "business source", "busl 1 1", "business source licen[cs]e"),
    ("zlib", "zlib", "zlib", "zlib(?: libpng)? licen[cs]e"),
    ("libpng", "libpng", "libpng 2 0", "libpng licen[cs]e"),
    ("unlicense", "unlicense", "unlicense", "unlicense licen[cs]e"),
    ("wtfpl", "wtfpl", "wtfpl", "wtfpl licen[cs]e"),
    ("postgresql", "postgresql", "postgresql", "postgresql licen[cs]e"),
    ("python-2.0", "python", "python 2 0", "python software foundation licen[cs]e"),
    ("php-3.01", "php", "php 3 01", "php licen[cs]e"),
    ("ruby", "ruby", "ruby", "ruby licen[cs]e"),
    ("ncsa", "ncsa", "ncsa", "university of illinois ncsa open source licen[cs]e"),
    ("ms-pl", "microsoft", "ms pl", "microsoft public licen[cs]e"),
    ("ms-rl", "microsoft", "ms rl", "microsoft reciprocal licen[cs]e"),
    ("ofl-1.1", "open font", "ofl 1 1", "(?:sil )?open font licen[cs]e"),
    ("odbl-1.0", "open database", "odbl 1 0", "open database licen[cs]e"),
    ("odc-by-1.0", "open data commons", "odc by 1 0", "open data commons attribution licen[cs]e"),
    ("upl-1.0", "universal permissive", "upl 1 0", "universal permissive licen[cs]e"),
    ("ecl-2.0", "educational community", "ecl 2 0", "educational community licen[cs]e"),
    ("mulan-psl-2.0", "mulan", "mulanpsl 2 0", "mulan permissive software licen[cs]e"),
    ("sspl-1.0", "server side", "sspl 1 0", "server side public licen[cs]e"),
    ("elastic-2.0", "elastic", "elastic 2 0", "elastic licen[cs]e"),
    ("vim", "vim", "vim", "vim licen[cs]e"),
    ("openssl", "openssl", "openssl", "openssl licen[cs]e"),
    ("w3c", "w3c", "w3c", "w3c software(?: notice)?(?: and)? licen[cs]e"),
    ("cecill-2.1", "cecill", "cecill 2 1", "cecill(?: free software)? licen[cs]e"),
    ("openrail-m", "openrail", "openrail m", "openrail m? ?licen[cs]e"),
    ("cc0-1.0", "cc0", "cc0 1 0", "cc0(?: 1 0)?(?: universal)?(?: public domain dedication)? licen[cs]e"),
    ("cc-by-4.0", "cc by", "cc by 4 0", "cc by 4 0"),
    ("cc-by-3.0", "cc by", "cc by 3 0", "cc by 3 0"),
    ("cc-by-sa-4.0", "cc by sa", "cc by sa 4 0", "cc by sa 4 0"),
    ("cc-by-sa-3.0", "cc by sa", "cc by sa 3 0", "cc by sa 3 0"),
    ("cc-by-nd-4.0", "cc by nd", "cc by nd 4 0", "cc by nd 4 0"),
    ("cc-by-nc-4.0", "cc by nc", "cc by nc 4 0", "cc by nc 4 0"),
    ("cc-by-nc-sa-4.0", "cc by nc sa", "cc by nc sa 4 0", "cc by nc sa 4 0"),
    ("cc-by-nc-nd-4.0", "cc by nc nd", "cc by nc nd 4 0", "cc by nc nd 4 0"),
]

# Ways to name a licence: kind, priority, relevance and the terms around the name.
FORMS = [
    ("tag", 1, 1.0, "spdx licen[cs]e identifier {spdx}"),
    ("declared", 2, 0.9, "licen[cs]ed?(?: under)?(?: the)? {spdx}"),
    # The second of two, which must not hide the first: "dual licensed under MIT or Apache-2.0".
    ("choice", 3, 0.9, "licen[cs]ed under(?: \\S+){{1,4}} or {spdx}"),
    ("grant", 2, 0.95, "(?:licen[cs]ed|released|distributed|available|published|provided) under(?: the)?(?: terms of)?(?: the)? {name}"),
    ("reference", 3, 0.8, "(?:see|subject to|terms of|conditions of|copy of)(?: the)? {name}"),
    ("mention", 4, 0.6, "{name}"),
]

# Wordings of licence texts and notices: label, key word, relevance, pattern.
WORDINGS = [
    ("mit", "free of charge", 0.9, "permission is hereby granted free of charge to any person obtaining a copy"),
    ("isc", "permission to use", 0.9,
     "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"
     "(?: provided that the above copyright notice)?"),
    ("bsd-family", "redistribution and use", 0.9,
     "redistribution and use in source and binary forms with or without modification are permitted"),
    ("gpl-family", "free software", 0.8, "copyleft free software|free software under the gpl"),
    ("gpl-family", "gpl", 0.6, "gpl(?: v ?[123])?"),
    ("gpl-2.0", "gpl", 0.7, "gplv2|gpl 2 0|gnu gpl 2"),
    ("gpl-3.0", "gpl", 0.7, "gplv3|gpl 3 0|gnu gpl 3"),
    ("gpl-2.0", "either version 2", 0.95, "gnu general public license as published by the free software foundation either version 2"),
    ("gpl-3.0", "either version 3", 0.95, "gnu general public license as published by the free software foundation either version 3"),
    ("bsd-2-clause", "bsd 2 clause", 0.7, "bsd 2 clause"),
    ("bsd-3-clause", "bsd 3 clause", 0.7, "bsd 3 clause"),
    ("public-domain", "public domain", 0.8, "(?:released into|dedicated to|placed in) the public domain"),
    ("public-domain", "public domain", 0.5, "public domain"),
    ("proprietary", "confidential", 0.7, "confidential and proprietary (?:information )?all rights reserved"),
    ("proprietary", "permission", 0.7,
     "(?:may not be|no part of this \\S+ may be) (?:reproduced|copied|distributed)(?: \\S+){0,12} permission of the copyright (?:holder|owner)"),
    ("copyright-notice", "copyright", 0.5, "copyright(?: c)?(?: \\d{4})+(?: \\S+){1,4}"),
    ("no-warranty", "warranty", 0.4, "(?:provided )?as is without warranty of any kind"),
    ("creative-commons", "creativecommons", 0.9, "creativecommons org licen[cs]es \\S+(?: \\d \\d)?"),
    ("creative-commons", "creative commons", 0.7, "creative commons(?: attribution)?(?: \\S+){0,4} licen[cs]e"),
    ("unknown", "licen", 0.3, "(?:licen[cs]ed|released) under(?: the)?(?: \\S+){1,3} licen[cs]e"),
]


def all_rules() -> list[Rule]:
    """The phrases, every licence in every form, and the wordings."""
    rules = [Rule(9, label, words, words, 0.5, "phrase") for words, label in PHRASES.items()]
    for label, keyword, spdx, name in LICENSES:
        for kind, priority, relevance, around in FORMS:
            # A short identifier is only telling beside the word for a tag.
            word = {"tag": "spdx", "declared": spdx.split()[0], "choice": f"or {spdx.split()[0]}"}.get(kind, keyword)
            rules.append(Rule(priority, label, word,
                              around.format(spdx=spdx, name=name), relevance, kind))
    return rules + [Rule(5, label, keyword, pattern, relevance, "wording") for label, keyword, relevance, pattern in WORDINGS]
