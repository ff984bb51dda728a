"""Licence notices in texts, found by ordered signature rules.

Every licence below yields several signature rules: a grant ("licensed under
the ..."), an identifier line, a web address and a plain mention. A rule only
runs on texts that hold one of its licence's keywords as a word. Rules are ordered:
where one detection lies within the span of another that ranks higher, it is
suppressed, so "GNU Lesser General Public License" does not also report the
plain GPL. Base phrases are always counted, whatever the rules decide.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from wayside.llm.texts import map_texts, words

#: Phrases counted in every text, with the labels they give.
BASE_PHRASES = {b"cc by": "cc-by", b"general public license": "gpl", b"all rights reserved": "reserved"}

#: Licences, the more specific before the more general: label | keywords | name as a pattern over
#: lower-case words | identifier | address. A blank field has no rule of that form. Every text that the name
#: matches holds one of the keywords.
LICENSES = r"""
agpl-3.0 | affero | (?:gnu )?affero general public licen[sc]e(?: (?:version|v) ?3)? | agpl 3 0 | gnu org licenses agpl
agpl | agpl agplv3 agpl3 | agpl(?:v?3)? | agpl | gnu org licenses agpl 3 0
lgpl-2.1 | lesser | (?:gnu )?lesser general public licen[sc]e (?:version |v)?2 1 | lgpl 2 1 | gnu org licenses old licenses lgpl 2 1
lgpl-3.0 | lesser | (?:gnu )?lesser general public licen[sc]e (?:version |v)?3 | lgpl 3 0 | gnu org licenses lgpl 3
lgpl | lesser | (?:gnu )?lesser general public licen[sc]e | lgpl | gnu org licenses lgpl
lgpl-2.0 | library | (?:gnu )?library general public licen[sc]e | lgpl 2 0 | gnu org licenses old licenses lgpl 2 0
lgpl | lgpl lgplv2 lgplv3 lgpl2 lgpl3 | lgpl(?:v?[23](?: [01])?)? | lgpl | opensource org licenses lgpl
gpl-2.0 | gnu | gnu (?:general public licen[sc]e|gpl) ?(?:version |v)?2 | gpl 2 0 | gnu org licenses old licenses gpl 2 0
gpl-3.0 | gnu | gnu (?:general public licen[sc]e|gpl) ?(?:version |v)?3 | gpl 3 0 | gnu org licenses gpl 3
gpl | gnu | gnu (?:general public licen[sc]e|gpl) | gpl | gnu org licenses gpl
gpl | gpl gplv2 gplv3 gpl2 gpl3 | gpl(?:v?[23])? | gpl | opensource org licenses gpl
gfdl | documentation | (?:gnu )?free documentation licen[sc]e | gfdl 1 3 | gnu org licenses fdl
apache-2.0 | apache | apache(?: software)? licen[sc]e(?: version)? 2(?: 0)? | apache 2 0 | apache org licenses license 2 0
apache-1.1 | apache | apache(?: software)? licen[sc]e(?: version)? 1 1 | apache 1 1 | apache org licenses license 1 1
apache | apache | apache(?: software)? licen[sc]e | apache | apache org licenses
mit-0 | mit | mit no attribution(?: licen[sc]e)? | mit 0 | opensource org licenses mit 0
mit | mit | mit licen[sc]e | mit | opensource org licenses mit
mit | warranty | the software is provided as is without warranty of any kind | | opensource org license mit
bsd-2-clause | bsd | (?:2 clause|simplified|freebsd) bsd(?: licen[sc]e)? | bsd 2 clause | opensource org licenses bsd 2 clause
bsd-3-clause | bsd | (?:3 clause|new|modified|revised) bsd(?: licen[sc]e)? | bsd 3 clause | opensource org licenses bsd 3 clause
bsd-4-clause | bsd | (?:4 clause|original) bsd(?: licen[sc]e)? | bsd 4 clause | spdx org licenses bsd 4 clause
bsd | bsd | bsd(?: style)? licen[sc]e | bsd | opensource org licenses bsd
isc | isc | isc licen[sc]e | isc | opensource org licenses isc
mpl-1.1 | mozilla | mozilla public licen[sc]e(?: version)? 1 1 | mpl 1 1 | mozilla org mpl 1 1
mpl-2.0 | mozilla | mozilla public licen[sc]e(?: version)? 2(?: 0)? | mpl 2 0 | mozilla org mpl 2 0
mpl | mozilla | mozilla public licen[sc]e | mpl | mozilla org mpl
epl-1.0 | eclipse | eclipse public licen[sc]e(?: version| v)? 1(?: 0)? | epl 1 0 | eclipse org legal epl v10
epl-2.0 | eclipse | eclipse public licen[sc]e(?: version| v)? 2(?: 0)? | epl 2 0 | eclipse org legal epl 2 0
epl | eclipse | eclipse public licen[sc]e | epl | eclipse org legal epl
edl | eclipse | eclipse distribution licen[sc]e | edl 1 0 | eclipse org org documents edl
cddl | cddl | cddl(?: 1 [01])? | cddl 1 0 | opensource org licenses cddl
cddl | distribution | common development and distribution licen[sc]e | cddl 1 1 | oracle com licenses cddl
cpl | common | common public licen[sc]e | cpl 1 0 | opensource org licenses cpl
eupl | european | european union public licen[sc]e | eupl 1 2 | joinup ec europa eu eupl
artistic | artistic | (?:perl )?artistic licen[sc]e(?: 2(?: 0)?)? | artistic 2 0 | opensource org licenses artistic
boost | boost | boost software licen[sc]e(?: version)?(?: 1 0)? | bsl 1 0 | boost org license 1 0
busl | business | business source licen[sc]e(?: 1 1)? | busl 1 1 | mariadb com bsl11
elastic | elastic | elastic licen[sc]e(?: 2 0)? | elastic 2 0 | elastic co licensing elastic license
sspl | server | server side public licen[sc]e | sspl 1 0 | mongodb com licensing server side public license
unlicense | unlicense | (?:the )?unlicense | unlicense | unlicense org
wtfpl | wtfpl | wtfpl | wtfpl | wtfpl net
zlib | zlib | zlib(?: libpng)? licen[sc]e | zlib | opensource org licenses zlib
postgresql | postgresql | postgresql licen[sc]e | postgresql | opensource org licenses postgresql
python | python | python software foundation licen[sc]e | psf 2 0 | docs python org license
php | php | php licen[sc]e | php 3 01 | php net license
ruby | ruby | ruby licen[sc]e | ruby | ruby lang org license
ofl | font | (?:sil )?open font licen[sc]e(?: 1 1)? | ofl 1 1 | scripts sil org ofl
odbl | database | open database licen[sc]e | odbl 1 0 | opendatacommons org licenses odbl
odc-by | commons | open data commons attribution licen[sc]e | odc by 1 0 | opendatacommons org licenses by
pddl | dedication | public domain dedication and licen[sc]e | pddl 1 0 | opendatacommons org licenses pddl
ogl | government | open government licen[sc]e | ogl uk 3 0 | nationalarchives gov uk doc open government licence
cc0 | cc0 | cc0(?: 1 0)? | cc0 1 0 | creativecommons org publicdomain zero
cc-by-nc-nd | cc | cc by nc nd(?: [1-4] [05])? | cc by nc nd 4 0 | creativecommons org licenses by nc nd
cc-by-nc-sa | cc | cc by nc sa(?: [1-4] [05])? | cc by nc sa 4 0 | creativecommons org licenses by nc sa
cc-by-nc | cc | cc by nc(?: [1-4] [05])? | cc by nc 4 0 | creativecommons org licenses by nc
cc-by-nd | cc | cc by nd(?: [1-4] [05])? | cc by nd 4 0 | creativecommons org licenses by nd
cc-by-sa | cc | cc by sa(?: [1-4] [05])? | cc by sa 4 0 | creativecommons org licenses by sa
cc-by | cc | cc by(?: [1-4] [05])? | cc by 4 0 | creativecommons org licenses by
cc-by-nc-nd | creative | creative commons attribution non ?commercial no ?deriv(?:ative)?s | |
cc-by-nc-sa | creative | creative commons attribution non ?commercial share ?alike | |
cc-by-nc | creative | creative commons attribution non ?commercial | |
cc-by-nd | creative | creative commons attribution no ?deriv(?:ative)?s | |
cc-by-sa | creative | creative commons attribution share ?alike | |
cc-by | creative | creative commons attribution | |
creative-commons | creative | creative commons(?: licen[sc]e)? | |
public-domain | domain | (?:in|into|to) the public domain | |
proprietary | proprietary | proprietary and confidential | |
proprietary | unauthorized | unauthorized (?:copying|use|reproduction|distribution) | |
reserved | reserved | (?:copyright (?:[^ ]+ ){0,12})?all rights reserved | |
reserved | droits | tous droits réservés | |
reserved | rechte | alle rechte vorbehalten | |
reserved | derechos | todos los derechos reservados | |
"""

GRANT = (r"(?:licen[sc]ed|released|distributed|available|published) under (?:the )?(?:terms of )?(?:the )?"
         r"(?:conditions of )?(?:the )?(?:an? )?")
#: How sure a detection of each form is: a grant or an identifier settles it, a bare mention may be about the licence.
FORM_SCORES = {"grant": 1.0, "identifier": 1.0, "address": 0.9, "mention": 0.6}


class Rule(NamedTuple):
    rank: int
    label: str
    form: str
    pattern: re.Pattern[bytes]


def rules() -> dict[bytes, list[Rule]]:
    """Signature rules by each keyword that lets them run; a lower rank wins."""
    found = defaultdict(list)
    table = [[field.strip() for field in re.split(r" \|(?= |$)", line)] for line in LICENSES.strip().splitlines()]
    rank = 0
    for form in FORM_SCORES:
        for label, keywords, name, identifier, address in table:
            gates, body = {
                "grant": (keywords, GRANT + f"(?:{name})"),
                "identifier": ("spdx", identifier and f"spdx license identifier {identifier}(?: (?:only|or later))?"),
                "address": (address.partition(" ")[0], address),
                "mention": (keywords, name),
            }[form]
            if body:
                rule = Rule(rank, label, form, re.compile(f"(?<= ){body}(?= )".encode()))
                for gate in gates.encode().split():
                    found[gate].append(rule)
                rank += 1
    return dict(found)


def unsuppressed(found: list[tuple[int, int, Rule]]) -> list[tuple[int, int, Rule]]:
    """Detections ``(start, end, rule)`` that lie within no detection of a rule that ranks higher."""
    kept, open_spans = [], []
    for start, end, rule in sorted(found, key=lambda d: (d[0], -d[1], d[2].rank)):
        open_spans = [(e, rank) for e, rank in open_spans if e > start]
        if not any(e >= end and rank < rule.rank for e, rank in open_spans):
            kept.append((start, end, rule))
        open_spans.append((end, rule.rank))
    return kept


def scan(text: bytes, gated: dict[bytes, list[Rule]]) -> tuple[int, int, int | None, int | None, str, str, float]:
    """Words, base phrase places with their first and last word, base labels, all labels and a score."""
    tokens = words(text)
    line = b" " + b" ".join(tokens) + b" "
    places, base = [], set()
    for phrase, label in BASE_PHRASES.items():
        at = line.find(b" " + phrase + b" ")
        while at >= 0:
            places.append(at)
            base.add(label)
            at = line.find(b" " + phrase + b" ", at + 1)
    let_in = {rule.rank: rule for keyword in gated.keys() & set(tokens) for rule in gated[keyword]}
    found = [(m.start(), m.end(), rule) for rule in let_in.values() for m in rule.pattern.finditer(line)]
    kept = unsuppressed(found)
    labels = base | {rule.label for _, _, rule in kept}
    score = max([FORM_SCORES[rule.form] for _, _, rule in kept] + [0.5 if base else 0.0])
    first, last = (line.count(b" ", 0, at) for at in (min(places), max(places))) if places else (None, None)
    return len(tokens), len(places), first, last, ",".join(sorted(base)), ",".join(sorted(labels)), score


def license_scan(docs: DataFrame) -> DataFrame:
    """Licence labels of every whole text of ``docs(doc_id, text)``.

    ``n_base, first_word, last_word, base_labels`` tell of the base phrases
    (word positions from 0, NULL without a place), ``labels`` adds what the
    signature rules found, and ``score`` (0 to 1) is the surest finding. A
    NULL text counts as empty and has no labels; repeated rows give repeated
    results; other columns are ignored.
    """
    def start() -> Callable[[bytes], tuple]:
        gated = rules()
        return lambda text: scan(text, gated)

    return map_texts(docs, start, "n_words long, n_base long, first_word long, last_word long, "
                                  "base_labels string, labels string, score double")
