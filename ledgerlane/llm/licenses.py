"""Licences named in texts, by ordered signature rules.

Each licence has patterns for a grant ("released under ..."), a tag and its bare name.
A rule is tried only on texts that hold its keyword. Of overlapping detections the
longer one stays, and among crossing ones that of the stronger rule. All steps are
DataFrame expressions on the row, without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlane.llm.spans import places

#: Phrases that always count, with their labels.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
#: Label, keyword and name of each licence. Texts are lower-cased words with single blanks, so 2.0 reads "2 0".
LICENSES = """
mit | mit | mit
mit-0 | attribution | mit no attribution
apache-1.1 | apache | apache(?: software)?(?: license)?(?: version)? 1 1
apache-2 | apache | apache(?: software)?(?: license)?(?: version)? 2(?: 0)?
gpl-1 | gnu | gnu general public license(?: as published by the free software foundation)? (?:version |v)1
gpl-2 | gnu | gnu general public license(?: as published by the free software foundation)? (?:version |v)2
gpl-3 | gnu | gnu general public license(?: as published by the free software foundation)? (?:version |v)3
gpl-2 | gpl | (?:gnu )?gpl (?:version |v)?2(?: 0)?
gpl-3 | gpl | (?:gnu )?gpl (?:version |v)?3(?: 0)?
gpl-2 | gplv2 | (?:gnu )?gplv2
gpl-3 | gplv3 | (?:gnu )?gplv3
lgpl-2 | lesser | gnu lesser general public license (?:version |v)2(?: 0)?
lgpl-2.1 | lesser | gnu lesser general public license (?:version |v)2 1
lgpl-3 | lesser | gnu lesser general public license (?:version |v)3(?: 0)?
lgpl-2 | library | gnu library general public license(?: (?:version |v)2)?
lgpl-2.1 | lgpl | (?:gnu )?lgpl (?:version |v)?2 1
lgpl-3 | lgpl | (?:gnu )?lgpl (?:version |v)?3(?: 0)?
agpl-3 | affero | gnu affero general public license(?: (?:version |v)3)?
agpl-3 | agpl | (?:gnu )?agpl(?: (?:version |v)?3(?: 0)?)?
gfdl | documentation | gnu free documentation license(?: (?:version |v)1 [123])?
bsd-0 | 0bsd | 0bsd
bsd-1 | bsd | (?:bsd 1 clause|1 clause bsd|one clause bsd)
bsd-2 | bsd | (?:bsd 2 clause|2 clause bsd|two clause bsd|simplified bsd)
bsd-2 | freebsd | freebsd
bsd-3 | bsd | (?:bsd 3 clause|3 clause bsd|three clause bsd|new bsd|modified bsd|revised bsd)
bsd-4 | bsd | (?:bsd 4 clause|4 clause bsd|four clause bsd|original bsd)
isc | isc | isc
mpl-1.0 | mozilla | mozilla public license(?: version)? 1 0
mpl-1.1 | mozilla | mozilla public license(?: version)? 1 1
mpl-2 | mozilla | mozilla public license(?: version)? 2(?: 0)?
mpl-2 | mpl | mpl 2(?: 0)?
epl-1 | eclipse | eclipse public license(?: version| v)? 1(?: 0)?
epl-2 | eclipse | eclipse public license(?: version| v)? 2(?: 0)?
edl-1 | eclipse | eclipse distribution license(?: version| v)? 1(?: 0)?
cddl-1.0 | cddl | cddl(?: version)? 1 0
cddl-1.1 | cddl | cddl(?: version)? 1 1
cddl-1.0 | distribution | common development and distribution license(?: version 1 0)?
cpl-1 | common | common public license(?: version)? 1 0
ipl-1 | ibm | ibm public license(?: version)? 1 0
eupl-1.1 | european | european union public licen[cs]e(?: version| v)? 1 1
eupl-1.2 | european | european union public licen[cs]e(?: version| v)? 1 2
eupl-1.2 | eupl | eupl 1 2
bsl-1 | boost | boost software license(?: version 1 0)?
zlib | zlib | zlib(?: libpng)?
libpng | libpng | libpng
artistic-1 | artistic | artistic license 1 0
artistic-2 | artistic | artistic license 2 0
unlicense | unlicense | (?:the )?unlicense
wtfpl | wtfpl | wtfpl
python-2 | python | python software foundation license(?: version 2)?
php-3 | php | php license(?: version)? 3 0[01]?
ruby | ruby | ruby
postgresql | postgresql | postgresql
openssl | openssl | openssl
curl | curl | curl
ncsa | ncsa | (?:university of illinois )?ncsa(?: open source)?
ms-pl | microsoft | microsoft public license
ms-rl | microsoft | microsoft reciprocal license
afl-3 | academic | academic free license(?: version| v)? 3(?: 0)?
osl-3 | open | open software license(?: version| v)? 3(?: 0)?
ofl-1.1 | sil | sil open font license(?: version 1 1)?
odbl | database | open(?: data commons open)? database license
odc-by | commons | open data commons attribution license
pddl | dedication | public domain dedication and license
cc0 | cc0 | (?:creative commons )?cc0(?: 1 0)?(?: universal)?
cc-by | cc | cc by(?: [1234] 0)?
cc-by-sa | cc | cc by sa(?: [1234] 0)?
cc-by-nd | cc | cc by nd(?: [1234] 0)?
cc-by-nc | cc | cc by nc(?: [1234] 0)?
cc-by-nc-sa | cc | cc by nc sa(?: [1234] 0)?
cc-by-nc-nd | cc | cc by nc nd(?: [1234] 0)?
cc-by | creative | creative commons attribution(?: [1234] 0)?(?: international)?
cc-by-sa | creative | creative commons attribution share ?alike(?: [1234] 0)?(?: international)?
cc-by-nd | creative | creative commons attribution no ?deriv(?:ative)?s(?: [1234] 0)?(?: international)?
cc-by-nc | creative | creative commons attribution non ?commercial(?: [1234] 0)?(?: international)?
cc-by-nc-sa | creative | creative commons attribution non ?commercial share ?alike(?: [1234] 0)?(?: international)?
cc-by-nc-nd | creative | creative commons attribution non ?commercial no ?deriv(?:ative)?s(?: [1234] 0)?(?: international)?
openrail | openrail | (?:creativeml |bigscience )?openrail(?: m)?
openrail | rail | (?:creativeml |bigscience )?open rail(?: m)?
"""
#: Label, keyword and pattern of sentences from the licences themselves, of file headers and titles.
SIGNATURES = """
mit | obtaining | permission is hereby granted free of charge to any person obtaining a copy of this software
bsd | redistribution | redistribution and use in source and binary forms with or without modification are permitted
bsd-3 | endorse | nor the names of (?:its|the) contributors may be used to endorse or promote products
isc | fee | permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted
gpl-2 | gnu | gnu general public license as published by the free software foundation either version 2
gpl-3 | gnu | gnu general public license as published by the free software foundation either version 3
gpl-1 | gnu | gnu general public license version 1
gpl-2 | gnu | gnu general public license version 2
gpl-3 | gnu | gnu general public license version 3
lgpl-2.1 | lesser | gnu lesser general public license version 2 1
lgpl-3 | lesser | gnu lesser general public license version 3
agpl-3 | affero | gnu affero general public license version 3
mpl-2 | mozilla | mozilla public license(?: version| v)? 2 0
epl-2 | eclipse | eclipse public license(?: version| v)? 2 0
"""
#: Everyday words: their licences are only found in "under the ... license" or in a tag.
EVERYDAY = ("ruby", "curl")
#: Priority (0 is strongest), certainty, and pattern around a licence's name.
FORMS = [
    (1, 0.95, r"spdx license identifier {}(?: only| or later)?"),
    (2, 0.9, r"(?:licen[cs]ed|released|distributed|published|available|provided|covered) under (?:the )?(?:terms of the )?{}(?: licen[cs]e)?(?: version [0-9]+(?: 0)?)?"),
    (3, 0.7, r"{} licen[cs]e(?: version [0-9]+(?: 0)?)?"),
]
DETECTION = "struct<start: int, back: int, priority: int, label: string, certainty: double, word: int>"


def rules() -> list[tuple[str, str, str, int, float]]:
    """(label, keyword, pattern, priority, certainty) of every rule, strongest first."""
    found = [(label, phrase.split()[-2], phrase, 0, 1.0) for phrase, label in PHRASES.items()]
    for line in LICENSES.strip().splitlines():
        label, keyword, name = line.split(" | ")
        found += [(label, keyword, form.format(f"(?:{name})"), priority, certainty) for priority, certainty, form in FORMS if priority < 3 or label not in EVERYDAY]
    for line in SIGNATURES.strip().splitlines():
        label, keyword, pattern = line.split(" | ")
        found.append((label, keyword, pattern, 2, 0.9))
    found.append(("all-rights-reserved", "reserved", "all rights reserved", 3, 0.5))
    return sorted(found, key=lambda rule: rule[3])


def _resolved(detections: Column) -> Column:
    """Drop contained detections, and the weaker one of two that cross.

    Ordered by start and falling length, a detection can only lie in or cross the one
    kept last.
    """

    def step(kept: Column, new: Column) -> Column:
        last = F.try_element_at(kept, F.lit(-1))
        apart = last.isNull() | (new["start"] >= -last["back"])
        inside = new["back"] >= last["back"]
        stronger = new["priority"] < last["priority"]
        added = F.concat(kept, F.array(new))
        replaced = F.concat(F.slice(kept, 1, F.greatest(F.size(kept) - 1, F.lit(0))), F.array(new))
        return F.when(apart, added).when(~inside & stronger, replaced).otherwise(kept)

    return F.aggregate(F.array_sort(detections), F.array().cast(f"array<{DETECTION}>"), step)


def license_mentions(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id, ``n_words``, ``phrases``, ``detections``.

    Words are runs of letters, digits and all characters beyond ASCII, A-Z lower-cased.
    ``phrases`` holds ``label`` and ``word`` (position from 0) of every place of PHRASES.
    ``detections`` holds the resolved matches of all rules: ``start`` and ``end`` in the
    words joined by blanks, ``label``, ``certainty``. A null text counts as empty; other
    columns are ignored.
    """
    separators = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
    joined = F.concat(F.lit(" "), F.trim(F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), separators, " ")), F.lit(" "))
    rows = docs.select(F.col(id_col), joined.alias("given"))
    spaces = F.length("given") - F.length(F.replace("given", F.lit(" "), F.lit("")))
    n_words = F.when(F.col("given") == "  ", 0).otherwise(spaces - 1).cast("long")

    every = rules()
    keywords = sorted({keyword for _, keyword, *_ in every})
    held = F.rlike("given", F.lit(rf"(?i) (?:{'|'.join(keywords)}) "))
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    rows = rows.select(id_col, n_words.alias("n_words"), F.when(held, F.translate("given", letters, letters.lower())).alias("words"))
    present = F.array_intersect(F.split("words", " "), F.array(*map(F.lit, keywords)))
    rows = rows.select(id_col, "n_words", "words", F.coalesce(present, F.array().cast("array<string>")).alias("present"))

    def bounded(pattern: str) -> Column:
        return F.lit(f"(?<= )(?:{pattern})(?= )")

    fields = ("label", "keyword", "pattern", "priority", "certainty")
    table = F.array(*[F.struct(*[(bounded(x) if name == "pattern" else F.lit(x)).alias(name) for name, x in zip(fields, rule)]) for rule in every])
    tried = F.filter(table, lambda rule: F.array_contains("present", rule["keyword"]))

    def detected(rule: Column) -> Column:
        return F.transform(
            places(F.col("words"), rule["pattern"], " "),
            lambda s: F.struct(
                s["start"].alias("start"), (-s["end"]).alias("back"), rule["priority"].alias("priority"), rule["label"].alias("label"), rule["certainty"].alias("certainty"), (s["before"] - 1).alias("word")
            ),
        )

    found = F.when(F.size("present") > 0, F.flatten(F.transform(tried, detected))).otherwise(F.array().cast(f"array<{DETECTION}>"))
    rows = rows.select(id_col, "n_words", "words", found.alias("found"))
    phrases = F.transform(F.filter("found", lambda d: d["priority"] == 0), lambda d: F.struct(d["label"].alias("label"), d["word"].cast("long").alias("word")))
    kept = F.transform(_resolved(F.col("found")), lambda d: F.struct(d["start"].alias("start"), (-d["back"]).alias("end"), d["label"].alias("label"), d["certainty"].alias("certainty")))
    return rows.select(id_col, "n_words", phrases.alias("phrases"), kept.alias("detections"))
