"""Find licence statements and licence texts with ordered signature rules.

Some rules know the telling sentences of the licences themselves, so a licence text is
found without its title.  The others know the names of licences and the words around them.

A text is reduced to its lower-case words.  A keyword gate picks the few documents
that can hold a statement; there every rule whose keyword occurs is matched.  Rules
are ordered: a detection that lies inside another one is suppressed, and of two
equal ones the earlier rule wins.  Besides, plain mentions of four common licences
are counted with their word positions.

A null or empty text has no words and no detections.  Repeated rows are scanned
one by one; all columns other than doc_id and text are ignored.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.llm.corpus import read_documents
from tastemap.llm.license_sentences import SENTENCES_OF
from tastemap.llm.text_columns import lower_ascii, match_spans

#: Phrases whose mentions are always counted, and their labels.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

#: Licence id, a keyword that every form of its name holds, and its name as a pattern over words.
LICENSES = [
    ("gpl-1.0", "gnu general", "gnu general public license(?: version| v)? 1(?: 0)?"),
    ("gpl-2.0", "gnu general", "gnu general public license(?: version| v)? 2(?: 0)?"),
    ("gpl-3.0", "gnu general", "gnu general public license(?: version| v)? 3(?: 0)?"),
    ("lgpl-2.0", "library general", "gnu library general public license(?: version| v)? 2(?: 0)?"),
    ("lgpl-2.1", "lesser general", "gnu lesser general public license(?: version| v)? 2 1"),
    ("lgpl-3.0", "lesser general", "gnu lesser general public license(?: version| v)? 3(?: 0)?"),
    ("agpl-3.0", "affero", "gnu affero general public license(?: version| v)? 3(?: 0)?"),
    ("gfdl-1.3", "free documentation", "gnu free documentation license(?: version| v)? 1 3"),
    ("apache-1.1", "apache", "apache(?: software)? license(?: version| v)? 1 1"),
    ("apache-2.0", "apache", "apache(?: software)? license(?: version| v)? 2(?: 0)?"),
    ("mit", "mit", "mit license"),
    ("mit", "expat", "expat license"),
    ("bsd-2-clause", "bsd", "(?:2 clause|simplified|freebsd) bsd license|bsd 2 clause(?: license)?"),
    ("bsd-3-clause", "bsd", "(?:3 clause|new|revised|modified) bsd license|bsd 3 clause(?: license)?"),
    ("bsd-4-clause", "bsd", "(?:4 clause|original) bsd license|bsd 4 clause(?: license)?"),
    ("isc", "isc", "isc license"),
    ("zlib", "zlib", "zlib(?: libpng)? license"),
    ("mpl-1.1", "mozilla", "mozilla public license(?: version| v)? 1 1"),
    ("mpl-2.0", "mozilla", "mozilla public license(?: version| v)? 2(?: 0)?"),
    ("epl-1.0", "eclipse", "eclipse public license(?: version| v)? 1(?: 0)?"),
    ("epl-2.0", "eclipse", "eclipse public license(?: version| v)? 2(?: 0)?"),
    ("cddl-1.0", "common development", "common development and distribution license(?: version| v)?(?: 1(?: 0)?)?"),
    ("eupl-1.2", "european union", "european union public licen[cs]e(?: version| v)?(?: 1 2)?"),
    ("artistic-1.0", "artistic", "artistic license(?: version| v)? 1(?: 0)?"),
    ("artistic-2.0", "artistic", "artistic license(?: version| v)? 2(?: 0)?"),
    ("bsl-1.0", "boost", "boost software license(?: version| v)?(?: 1(?: 0)?)?"),
    ("unlicense", "unlicense", "(?:the )?unlicense"),
    ("wtfpl", "wtfpl", "wtfpl(?: license)?"),
    ("postgresql", "postgresql", "postgresql license"),
    ("python-2.0", "python", "python(?: software foundation)? license(?: version| v)?(?: 2(?: 0)?)?"),
    ("php-3.01", "php", "php license(?: version| v)?(?: 3 01)?"),
    ("ofl-1.1", "open font", "(?:sil )?open font license(?: version| v)?(?: 1 1)?"),
    ("odbl-1.0", "open database", "open database license(?: version| v)?(?: 1(?: 0)?)?"),
    ("cc0-1.0", "cc0", "cc0(?: 1 0)?(?: universal)?"),
    ("cc-by-3.0", "cc by", "cc by 3 0"),
    ("cc-by-4.0", "cc by", "cc by 4 0"),
    ("cc-by-sa-3.0", "cc by sa", "cc by sa 3 0"),
    ("cc-by-sa-4.0", "cc by sa", "cc by sa 4 0"),
    ("cc-by-nc-3.0", "cc by nc", "cc by nc 3 0"),
    ("cc-by-nc-4.0", "cc by nc", "cc by nc 4 0"),
    ("cc-by-nd-4.0", "cc by nd", "cc by nd 4 0"),
    ("cc-by-nc-sa-4.0", "cc by nc sa", "cc by nc sa 4 0"),
    ("cc-by-nc-nd-4.0", "cc by nc nd", "cc by nc nd 4 0"),
]

#: Forms of a statement, most telling first: confidence, and the pattern around a name.
FORMS = [
    (1.0, "(?:licensed|released|distributed|published|available|provided)(?: [a-z]+)? under(?: the)?(?: terms of)?(?: the)?(?: {name})"),
    (0.95, "(?:subject to|governed by|covered by|as per)(?: the)?(?: terms of)?(?: the)?(?: {name})"),
    (0.95, "spdx license identifier {id}"),
    (0.9, "license (?:{name})"),
    (0.8, "(?:{name})"),
]

_BSD = "redistributions? and use in source and binary forms(?: with or without modification)?(?: (?:are|is) permitted)?"
_GAP = "(?: [^ ]+){0,160}?"
_NAMES = "(?:neither the names? of|the names? of (?:the|its) (?:author|contributors?) may not be used to endorse)"
_FSF = "general public license as published by the free software foundation(?: either)?(?: version)?"

#: Telling sentences of licence texts, the fullest first: licence id, a phrase that each match holds, and the pattern.
#: A text without a pattern is searched as it is.
SENTENCES = [
    ("bsd-4-clause", "all advertising materials mentioning", _BSD + _GAP + " all advertising materials mentioning features or use of this software(?:" + _GAP + " " + _NAMES + ")?"),
    ("bsd-3-clause", "source and binary forms", _BSD + _GAP + " " + _NAMES),
    ("bsd-2-clause", "source and binary forms", _BSD),
    ("mit", "permission is hereby granted free of charge", "permission is hereby granted free of charge(?: to any person obtaining a copy of this software(?: and associated documentation files)?+)?+(?! to any person| the software to deal with)"),
    ("mit", "to deal in the software without restriction", None),
    ("ncsa", "to deal with the software without restriction", None),
    ("bsl-1.0", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software", None),
    ("ofl-1.1", "permission is hereby granted free of charge to any person obtaining a copy of the font software", None),
    ("ofl-1.1", "neither the font software nor any of its individual components", None),
    ("isc", "with or without fee is hereby granted provided that", "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted provided that"),
    ("0bsd", "with or without fee is hereby granted the software", "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted the software"),
    ("postgresql", "without fee and without a written agreement is hereby granted", "permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted"),
    ("zlib", "permission is granted to anyone to use this software for any purpose including commercial applications", None),
    ("zlib", "altered source versions must be plainly marked as such", None),
    ("apache-2.0", "each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable", None),
    ("apache-2.0", "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis", None),
    ("apache-1.1", "this product includes software developed by the apache software foundation", "(?:" + _BSD + _GAP + " )?this product includes software developed by the apache software foundation"),
    ("gpl-1.0", "general public license as published by", "gnu " + _FSF + " 1"),
    ("gpl-2.0", "general public license as published by", "gnu " + _FSF + " 2"),
    ("gpl-3.0", "general public license as published by", "gnu " + _FSF + " 3"),
    ("lgpl-2.0", "library general public license as published by", "gnu library " + _FSF + " 2"),
    ("lgpl-2.1", "lesser general public license as published by", "gnu lesser " + _FSF + " 2 1"),
    ("lgpl-3.0", "lesser general public license as published by", "gnu lesser " + _FSF + " 3"),
    ("agpl-3.0", "affero general public license as published by", "gnu affero " + _FSF + " 3"),
    ("gpl-2.0", "the licenses for most software are designed to take away your freedom to share and change it by contrast the gnu general public license is intended to guarantee your freedom to share and change free software", None),
    ("gpl-3.0", "the gnu general public license is a free copyleft license for software and other kinds of works", None),
    ("agpl-3.0", "the gnu affero general public license is a free copyleft license for software and other kinds of works", None),
    ("lgpl-2.0", "this license the library general public license applies to some specially designated", None),
    ("lgpl-2.1", "this license the lesser general public license applies to some specially designated", None),
    ("lgpl-3.0", "this version of the gnu lesser general public license incorporates the terms and conditions of version 3", None),
    ("gfdl-1.3", "the purpose of this license is to make a manual textbook or other functional and useful document free", None),
    ("mpl-1.1", "the initial developer hereby grants you a world wide royalty free non exclusive license", None),
    ("mpl-2.0", "if a copy of the mpl was not distributed with this file", None),
    ("mpl-2.0", "covered software is provided under this license on an as is basis", None),
    ("epl-2.0", "secondary license means either the gnu general public license version 2 0 or any later versions", None),
    ("cddl-1.0", "covered software means a the original software or b modifications", None),
    ("eupl-1.2", "this european union public licence the eupl applies to the work", None),
    ("artistic-1.0", "the copyright holder maintains some semblance of artistic control over the development of the package", None),
    ("artistic-2.0", "the copyright holder maintains some artistic control over the development of that package", None),
    ("unlicense", "this is free and unencumbered software released into the public domain", None),
    ("wtfpl", "do what the fuck you want to", None),
    ("python-2.0", "psf hereby grants licensee a nonexclusive royalty free world wide license", None),
    ("php-3.01", "this product includes php software freely available from", "(?:" + _BSD + _GAP + " )?this product includes php software freely available from"),
    ("odbl-1.0", "open database license odbl is a license agreement intended to allow users to freely share modify and use this database", None),
    ("cc0-1.0", "affirmer hereby overtly fully permanently irrevocably and unconditionally waives", None),
    ("cc-by-3.0", "creative commons attribution 3 0", None),
    ("cc-by-4.0", "creative commons attribution 4 0", None),
    ("cc-by-sa-3.0", "creative commons attribution share", "creative commons attribution share ?alike 3 0"),
    ("cc-by-sa-4.0", "creative commons attribution share", "creative commons attribution share ?alike 4 0"),
    ("cc-by-nc-3.0", "creative commons attribution non", "creative commons attribution non ?commercial 3 0"),
    ("cc-by-nc-4.0", "creative commons attribution non", "creative commons attribution non ?commercial 4 0"),
    ("cc-by-nd-4.0", "creative commons attribution no", "creative commons attribution no ?deriv(?:ative)?s 4 0"),
    ("cc-by-nc-sa-4.0", "creative commons attribution non", "creative commons attribution non ?commercial share ?alike 4 0"),
    ("cc-by-nc-nd-4.0", "creative commons attribution non", "creative commons attribution non ?commercial no ?deriv(?:ative)?s 4 0"),
]
SENTENCES += [(label, sentence, None) for label, sentences in SENTENCES_OF.items() for sentence in sentences]

#: Word parts that lead to many rules, so that few searches decide whether a text is scanned.
_SHARED_PARTS = ("licen", "software", "permission", "copyright", "binary forms", "creative commons")
_WORD = "[0-9a-z\\x{80}-\\x{10FFFF}]+"
_ANY_CASE_WORD = "[0-9A-Za-z\\x{80}-\\x{10FFFF}]+"
_SPANS = "array<struct<start:int,end:int,rank:int,label:string,confidence:double>>"


def signature_rules() -> list[tuple[int, str, str, float, str]]:
    """Every rule in order: (rank, label, keyword, confidence, pattern over a text of single-spaced words)."""
    rules = [
        (rank, label, phrase, 1.0, f"(?<= ){pattern or phrase}(?= )") for rank, (label, phrase, pattern) in enumerate(SENTENCES)
    ]
    for confidence, form in FORMS:
        for label, keyword, name in LICENSES:
            words = label.replace("-", " ").replace(".", " ")
            keyword_used = "spdx" if "{id}" in form else keyword
            pattern = "(?<= )" + form.format(name=name, id=words) + "(?= )"
            rules.append((len(rules), label, keyword_used, confidence, pattern))
    return rules


def _always_says_license(name: str) -> bool:
    """Whether each form of a name holds "licen" outside its optional parts."""
    while (shorter := re.sub(r"\(\?:[^()]*\)\?", "", name)) != name:
        name = shorter
    return all("licen" in form for form in re.sub(r"\(\?:[^()]*\)", "", name).split("|"))


def scan_gate() -> str:
    """A pattern that occurs in every text in which some rule can match."""
    phrases = ["spdx", *PHRASES, *[phrase for _, phrase, _ in SENTENCES]]
    phrases += ["licen" if _always_says_license(name) else keyword for _, keyword, name in LICENSES]
    parts = {next((part for part in _SHARED_PARTS if part in phrase), phrase) for phrase in phrases}
    needed = sorted(p for p in parts if not any(q != p and q in p for q in parts))
    return "(?i)" + "|".join(needed).replace(" ", "[^0-9A-Za-z\\x{80}-\\x{10FFFF}]+")


def _detections(words: Column) -> Column:
    """All rule matches in a text of single-spaced words, in order of their place."""
    names = ("rank", "label", "keyword", "confidence", "pattern")
    stated = json.dumps([dict(zip(names, rule)) for rule in signature_rules()])
    rules = F.from_json(F.lit(stated), "array<struct<rank:int,label:string,keyword:string,confidence:double,pattern:string>>")
    possible = F.filter(rules, lambda r: F.contains(words, r["keyword"]))
    found = F.transform(possible, lambda r: F.transform(match_spans(words, r["pattern"]), lambda m: F.struct(
        m["start"].alias("start"), (-m["end"]).alias("neg_end"), r["rank"].alias("rank"), r["label"].alias("label"), r["confidence"].alias("confidence")
    )))
    return F.sort_array(F.flatten(found))


def _unsuppressed(ordered: Column) -> Column:
    """Drop detections that lie inside an earlier one of the order (start, longest first, rule rank)."""
    start = F.struct(F.lit(-1).alias("reach"), F.array().cast(_SPANS).alias("kept"))

    def step(state: Column, d: Column) -> Column:
        end = -d["neg_end"]
        span = F.struct(d["start"].alias("start"), end.alias("end"), d["rank"].alias("rank"), d["label"].alias("label"), d["confidence"].alias("confidence"))
        return F.when(end <= state["reach"], state).otherwise(
            F.struct(end.alias("reach"), F.concat(state["kept"], F.array(span)).alias("kept"))
        )

    return F.aggregate(ordered, start, step, lambda s: s["kept"])


def _n_words(text: Column) -> Column:
    """Words of a piece of single-spaced text that ends or begins with a space."""
    return (F.char_length(text) - F.char_length(F.replace(text, F.lit(" "), F.lit("")))).cast("long")


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Per document: word count, phrase mentions with first and last word, and the rule detections.

    `detections` holds start and end in the text of single-spaced lower-case words,
    the rule's rank, its label and its confidence.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.select(
        "doc_id", F.regexp_count("text", F.lit(_ANY_CASE_WORD)).cast("long").alias("n_words"),
        F.when(F.col("text").rlike(scan_gate()), F.concat(
            F.lit(" "), F.array_join(F.regexp_extract_all(lower_ascii(F.col("text")), F.lit(_WORD), F.lit(0)), " "), F.lit(" ")
        )).alias("words"),
    )
    mention = " (?=(?:" + "|".join(PHRASES) + ") )"
    rows = rows.withColumn("pieces", F.when(F.col("words").isNotNull(), F.split("words", mention, -1)))
    rows = rows.withColumn("ordered", F.when(F.col("words").isNotNull(), _detections(F.col("words"))))
    found = F.size("pieces") > 1
    said = F.array_compact(F.array(*[F.when(F.contains("words", F.lit(f" {p} ")), F.lit(label)) for p, label in PHRASES.items()]))
    return rows.select(
        "doc_id", "n_words",
        F.coalesce(F.size("pieces").cast("long") - 1, F.lit(0).cast("long")).alias("n_mentions"),
        F.when(found, _n_words(F.get("pieces", F.lit(0)))).alias("first_word"),
        F.when(found, F.col("n_words") - _n_words(F.element_at("pieces", -1))).alias("last_word"),
        F.coalesce(F.array_sort(said), F.array().cast("array<string>")).alias("mentioned"),
        F.coalesce(_unsuppressed(F.col("ordered")), F.array().cast(_SPANS)).alias("detections"),
    )


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences named in every document; the score is the strongest detection's confidence, 0.5 for a bare mention."""
    found = scan_licenses(read_documents(spark, tables_dir))
    labels = F.array_sort(F.array_union("mentioned", F.transform("detections", lambda d: d["label"])))
    bare = F.when(F.size("mentioned") > 0, 0.5).otherwise(0.0)
    return found.select(
        "doc_id", "n_words", F.col("n_mentions").alias("n_base"), "first_word", "last_word",
        F.array_join("mentioned", ",").alias("base_labels"), F.array_join(labels, ",").alias("labels"),
        F.greatest(bare, F.array_max(F.transform("detections", lambda d: d["confidence"]))).alias("score"),
    )
