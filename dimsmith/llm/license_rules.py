"""Signature rules for software and content licences.

Patterns match lower-case text in which every run of white space is one space, or one line feed if it holds any.
Names are written as they occur in headers and notices; the other rules
quote wording that is peculiar to one licence. Rule order in this file has no meaning: priorities decide.
"""

from __future__ import annotations

from typing import NamedTuple


class Rule(NamedTuple):
    label: str
    keyword: str  # stands in every text that the pattern can match
    pattern: str
    priority: int
    score: float


#: Short label, the licence's public identifier, a word its name always holds, and its name. A space also
#: matches a line feed, so a name may be broken over lines.
LICENSES = [
    ("0bsd", "0bsd", "bsd", r"(?:bsd zero[- ]clause|zero[- ]clause bsd|0bsd)(?: licen[sc]e)?"),
    ("afl-3.0", "afl-3.0", "academic free", r"academic free licen[sc]e(?:,? v(?:ersion)?\.? ?3(?:\.0)?)?"),
    ("agpl-3.0", "agpl-3.0", "affero", r"(?:gnu )?affero general public licen[sc]e(?:,? v(?:ersion)?\.? ?3)?"),
    ("apache-1.1", "apache-1.1", "apache", r"apache (?:software )?licen[sc]e,? v(?:ersion)?\.? ?1\.1"),
    ("apache-2.0", "apache-2.0", "apache", r"apache(?: software)? licen[sc]e,? ?(?:v(?:ersion)?\.? ?)?2(?:\.0)?"),
    ("apsl-2.0", "apsl-2.0", "apple public", r"apple public source licen[sc]e(?:,? v(?:ersion)?\.? ?2(?:\.0)?)?"),
    ("artistic-1.0", "artistic-1.0", "artistic", r"artistic licen[sc]e,? (?:v(?:ersion)?\.? ?)?1(?:\.0)?"),
    ("artistic-2.0", "artistic-2.0", "artistic", r"artistic licen[sc]e,? (?:v(?:ersion)?\.? ?)?2(?:\.0)?"),
    ("beerware", "beerware", "beer", r"(?:the )?beer-?ware licen[sc]e"),
    ("blueoak-1.0.0", "blueoak-1.0.0", "blue oak", r"blue oak model licen[sc]e"),
    ("bsd-2-clause", "bsd-2-clause", "bsd", r"(?:bsd 2[- ]clause|2[- ]clause bsd|simplified bsd|freebsd)(?: licen[sc]e)?"),
    ("bsd-3-clause", "bsd-3-clause", "bsd", r"(?:bsd 3[- ]clause|3[- ]clause bsd|new bsd|modified bsd|revised bsd)(?: licen[sc]e)?"),
    ("bsd-4-clause", "bsd-4-clause", "bsd", r"(?:bsd 4[- ]clause|4[- ]clause bsd|original bsd)(?: licen[sc]e)?"),
    ("bsl-1.0", "bsl-1.0", "boost", r"boost software licen[sc]e(?:,? ?-? ?v(?:ersion)?\.? ?1\.0)?"),
    ("busl-1.1", "busl-1.1", "business source", r"business source licen[sc]e(?:,? ?v?(?:ersion)?\.? ?1\.1)?"),
    ("bzip2-1.0.6", "bzip2-1.0.6", "bzip2", r"bzip2 (?:and libbzip2 )?licen[sc]e"),
    ("cc-by-2.0", "cc-by-2.0", "attribution 2.0", r"(?:creative commons )?attribution 2\.0(?: generic| licen[sc]e)"),
    ("cc-by-3.0", "cc-by-3.0", "attribution 3.0", r"(?:creative commons )?attribution 3\.0(?: unported| licen[sc]e)"),
    ("cc-by-4.0", "cc-by-4.0", "attribution 4.0", r"(?:creative commons )?attribution 4\.0(?: international| licen[sc]e)"),
    ("cc-by-nc-4.0", "cc-by-nc-4.0", "noncommercial 4.0", r"attribution-noncommercial 4\.0"),
    ("cc-by-nc-nd-4.0", "cc-by-nc-nd-4.0", "noderivatives 4.0", r"attribution-noncommercial-noderivatives 4\.0"),
    ("cc-by-nc-sa-4.0", "cc-by-nc-sa-4.0", "sharealike 4.0", r"attribution-noncommercial-sharealike 4\.0"),
    ("cc-by-nd-4.0", "cc-by-nd-4.0", "noderivatives 4.0", r"attribution-noderivatives 4\.0"),
    ("cc-by-sa-3.0", "cc-by-sa-3.0", "sharealike 3.0", r"attribution-sharealike 3\.0"),
    ("cc-by-sa-4.0", "cc-by-sa-4.0", "sharealike 4.0", r"attribution-sharealike 4\.0"),
    ("cc0-1.0", "cc0-1.0", "cc0", r"cc0(?: 1\.0)?(?: universal| public domain dedication)?"),
    ("cddl-1.0", "cddl-1.0", "common development", r"common development and distribution licen[sc]e"),
    ("cecill-2.1", "cecill-2.1", "cecill", r"cecill(?:-[bc])?(?: free software)? licen[sc]e"),
    ("cpal-1.0", "cpal-1.0", "common public attribution", r"common public attribution licen[sc]e"),
    ("cpl-1.0", "cpl-1.0", "common public", r"common public licen[sc]e"),
    ("curl", "curl", "curl", r"curl licen[sc]e"),
    ("ecl-2.0", "ecl-2.0", "educational", r"educational community licen[sc]e"),
    ("elastic-2.0", "elastic-2.0", "elastic", r"elastic licen[sc]e(?: 2\.0| v2)?"),
    ("epl-1.0", "epl-1.0", "eclipse", r"eclipse public licen[sc]e,? ?-? ?v(?:ersion)?\.? ?1(?:\.0)?"),
    ("epl-2.0", "epl-2.0", "eclipse", r"eclipse public licen[sc]e,? ?-? ?v(?:ersion)?\.? ?2(?:\.0)?"),
    ("eupl-1.2", "eupl-1.2", "european union", r"european union public licen[sc]e"),
    ("gfdl-1.3", "gfdl-1.3", "documentation", r"gnu free documentation licen[sc]e"),
    ("gpl-1.0", "gpl-1.0", "general public", r"(?:gnu )?general public licen[sc]e,? v(?:ersion)?\.? ?1"),
    ("gpl-2.0", "gpl-2.0", "general public", r"(?:gnu )?general public licen[sc]e,? v(?:ersion)?\.? ?2"),
    ("gpl-3.0", "gpl-3.0", "general public", r"(?:gnu )?general public licen[sc]e,? v(?:ersion)?\.? ?3"),
    ("hpnd", "hpnd", "historical permission", r"historical permission notice and disclaimer"),
    ("ijg", "ijg", "jpeg", r"independent jpeg group(?:'s)? (?:software )?licen[sc]e"),
    ("imagemagick", "imagemagick", "imagemagick", r"imagemagick licen[sc]e"),
    ("ipl-1.0", "ipl-1.0", "ibm public", r"ibm public licen[sc]e"),
    ("isc", "isc", "isc", r"isc licen[sc]e"),
    ("json", "json", "json", r"json licen[sc]e"),
    ("lgpl-2.0", "lgpl-2.0", "library general", r"(?:gnu )?library general public licen[sc]e"),
    ("lgpl-2.1", "lgpl-2.1", "lesser general", r"(?:gnu )?lesser general public licen[sc]e,? v(?:ersion)?\.? ?2\.1"),
    ("lgpl-3.0", "lgpl-3.0", "lesser general", r"(?:gnu )?lesser general public licen[sc]e,? v(?:ersion)?\.? ?3"),
    ("libpng-2.0", "libpng-2.0", "libpng", r"(?:lib)?png (?:reference library )?licen[sc]e"),
    ("lppl-1.3c", "lppl-1.3c", "latex project", r"latex project public licen[sc]e"),
    ("mit", "mit", "mit", r"(?:mit|expat|x11) licen[sc]e"),
    ("mit-0", "mit-0", "mit", r"mit(?:-0| no attribution)(?: licen[sc]e)?"),
    ("mpl-1.1", "mpl-1.1", "mozilla", r"mozilla public licen[sc]e,? v(?:ersion)?\.? ?1\.1"),
    ("mpl-2.0", "mpl-2.0", "mozilla", r"mozilla public licen[sc]e,? (?:v(?:ersion)?\.? ?)?2(?:\.0)?"),
    ("ms-pl", "ms-pl", "microsoft public", r"microsoft public licen[sc]e"),
    ("ms-rl", "ms-rl", "microsoft reciprocal", r"microsoft reciprocal licen[sc]e"),
    ("mulanpsl-2.0", "mulanpsl-2.0", "mulan", r"mulan (?:psl|permissive software licen[sc]e)(?:,? ?v2)?"),
    ("ncsa", "ncsa", "ncsa", r"(?:university of illinois/)?ncsa open source licen[sc]e"),
    ("npl-1.1", "npl-1.1", "netscape", r"netscape public licen[sc]e"),
    ("odbl-1.0", "odbl-1.0", "open database", r"open database licen[sc]e"),
    ("odc-by-1.0", "odc-by-1.0", "open data commons", r"open data commons attribution licen[sc]e"),
    ("ofl-1.1", "ofl-1.1", "font", r"(?:sil )?open font licen[sc]e"),
    ("openssl", "openssl", "openssl", r"openssl licen[sc]e"),
    ("osl-3.0", "osl-3.0", "open software", r"open software licen[sc]e"),
    ("pddl-1.0", "pddl-1.0", "public domain", r"public domain dedication and licen[sc]e"),
    ("php-3.01", "php-3.01", "php", r"php licen[sc]e"),
    ("postgresql", "postgresql", "postgresql", r"postgresql licen[sc]e"),
    ("psf-2.0", "psf-2.0", "python software", r"python software foundation licen[sc]e"),
    ("qpl-1.0", "qpl-1.0", "q public", r"q public licen[sc]e"),
    ("rpl-1.5", "rpl-1.5", "reciprocal public", r"reciprocal public licen[sc]e"),
    ("ruby", "ruby", "ruby", r"ruby licen[sc]e"),
    ("sleepycat", "sleepycat", "sleepycat", r"sleepycat licen[sc]e"),
    ("sspl-1.0", "sspl-1.0", "server side", r"server side public licen[sc]e"),
    ("tcl", "tcl", "tcl", r"tcl/tk licen[sc]e"),
    ("unicode-3.0", "unicode-3.0", "unicode", r"unicode (?:inc\. )?licen[sc]e(?: agreement)?"),
    ("unlicense", "unlicense", "unlicense", r"(?:the )?unlicense"),
    ("upl-1.0", "upl-1.0", "universal permissive", r"universal permissive licen[sc]e"),
    ("vim", "vim", "vim", r"vim licen[sc]e"),
    ("w3c", "w3c", "w3c", r"w3c(?: software notice and)? licen[sc]e"),
    ("wtfpl", "wtfpl", "wtfpl", r"wtfpl"),
    ("zlib", "zlib", "zlib", r"zlib(?:/libpng)? licen[sc]e"),
    ("zpl-2.1", "zpl-2.1", "zope", r"zope public licen[sc]e"),
]

#: Label, a phrase that the wording holds, and the wording. A space also matches a line feed.
WORDINGS = [
    ("mit", "free of charge", r"permission is hereby granted, free of charge, to any person obtaining a copy"),
    ("mit", "copies or substantial", r"shall be included in all copies or substantial portions of the software"),
    ("isc", "with or without fee", r"permission to use, copy, modify, and(?:/or)? distribute this software for any purpose with or without fee"),
    ("bsd-3-clause", "endorse or promote", r"may be used to endorse or promote products derived from this software"),
    ("bsd-2-clause", "redistributions of source", r"redistributions of source code must retain the above copyright notice"),
    ("bsd-2-clause", "redistributions in binary", r"redistributions in binary form must reproduce the above copyright notice"),
    ("bsd-4-clause", "advertising materials", r"all advertising materials mentioning features or use of this software must display"),
    ("apache-2.0", "limitations under the license", r"see the license for the specific language governing permissions and limitations under the license"),
    ("apache-2.0", "apache.org/licenses", r"apache\.org/licenses/license-2\.0"),
    ("gpl-2.0", "either version 2", r"either version 2 of the license, or"),
    ("gpl-3.0", "either version 3", r"either version 3 of the license, or"),
    ("gpl", "free software foundation", r"as published by the free software foundation"),
    ("gpl", "gnu.org/licenses", r"gnu\.org/licenses"),
    ("mpl-2.0", "source code form is subject", r"this source code form is subject to the terms of the mozilla public license"),
    ("epl-2.0", "eclipse.org/legal", r"eclipse\.org/legal/epl-2\.0"),
    ("epl-1.0", "eclipse.org/legal", r"eclipse\.org/legal/epl-v10"),
    ("bsl-1.0", "boost.org", r"boost\.org/license_1_0\.txt"),
    ("unlicense", "free and unencumbered", r"this is free and unencumbered software released into the public domain"),
    ("wtfpl", "do what the fuck", r"do what the fuck you want to public license"),
    ("zlib", "altered source versions", r"altered source versions must be plainly marked as such"),
    ("json", "for good, not evil", r"the software shall be used for good, not evil"),
    ("public-domain", "public domain", r"(?:released|dedicated|placed) (?:in)?to the public domain"),
    ("cc-by-4.0", "creativecommons.org", r"creativecommons\.org/licenses/by/4\.0"),
    ("cc-by-sa-4.0", "creativecommons.org", r"creativecommons\.org/licenses/by-sa/4\.0"),
    ("cc-by-nc-4.0", "creativecommons.org", r"creativecommons\.org/licenses/by-nc/4\.0"),
    ("cc-by-nd-4.0", "creativecommons.org", r"creativecommons\.org/licenses/by-nd/4\.0"),
    ("cc0-1.0", "creativecommons.org", r"creativecommons\.org/publicdomain/zero/1\.0"),
    ("cc-by-4.0", "cc by 4.0", r"cc by 4\.0"),
    ("cc-by-sa-4.0", "cc by-sa 4.0", r"cc by-sa 4\.0"),
    ("cc-by-nc-4.0", "cc by-nc 4.0", r"cc by-nc 4\.0"),
    ("cc-by-nd-4.0", "cc by-nd 4.0", r"cc by-nd 4\.0"),
    ("cc-by-nc-sa-4.0", "cc by-nc-sa 4.0", r"cc by-nc-sa 4\.0"),
    ("proprietary", "all rights reserved", r"all rights reserved"),
    ("proprietary", "confidential", r"proprietary and confidential"),
    ("proprietary", "unauthorized copying", r"unauthorized copying of this (?:file|software)[^.]{0,60}is strictly prohibited"),
]


#: A number that opens a list item on the next line is no version of the name before it.
_NO_ITEM = r"(?!\d+[.)]\s)"


def _any_space(name: str) -> str:
    """The pattern with every space, also an optional one, matching a line feed too."""
    return (name.replace(r"\.? ?", r"\.?\s?").replace("[- ]", r"[-\s]")
            .replace(" ", r"(?:[^\S\n]|\s" + _NO_ITEM + ")"))


def signature_rules() -> list[Rule]:
    """All rules: for each licence its identifier tag, a grant by name and the bare name; then the wordings.

    A tag outranks wording, wording a grant, and a grant a bare name.
    """
    rules = []
    for label, tag, keyword, name in LICENSES:
        rules.append(Rule(label, "spdx-license-identifier", r"spdx-license-identifier:\s*\(?" + tag.replace(".", r"\.") +
                          r"(?:-only|-or-later)?(?![\w.-])", 4, 1.0))
        grant = r"(?:licen[sc]ed|released|distributed|available) under (?:the )?(?:terms of (?:the )?)?"
        rules.append(Rule(label, keyword, _any_space(grant + name), 2, 0.9))
        rules.append(Rule(label, keyword, _any_space(name), 1, 0.7))
    rules += [Rule(label, phrase, text.replace(" ", r"\s"), 3, 0.95 if label != "proprietary" else 0.5)
              for label, phrase, text in WORDINGS]
    return rules
