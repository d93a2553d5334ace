"""Recognises licences in documents by their sentences.

Each sentence of a text is normalised and looked up among known sentences of
licence texts and notices, and among statements that name a licence, such as
"This project is licensed under the MIT License". The identifiers found, in text order, are matched
against ordered rules: a licence is recognised when the sentences of one of its
rules follow each other, with none of another licence between them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Sentences by identifier, normalised: lower case, words and version numbers only.
SENTENCES = {
    "apache-notice": ["licensed under the apache license version 2.0", "licensed under the apache license version 2.0 the license",
                      "this project is licensed under the apache license 2.0", "released under the apache license version 2.0"],
    "apache-use": ["you may not use this file except in compliance with the license"],
    "apache-title": ["apache license version 2.0 january 2004"],
    "mit-notice": ["released under the mit license", "licensed under the mit license", "this project is licensed under the mit license",
                   "distributed under the mit license"],
    "mit-grant": ["permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation"
                  " files the software to deal in the software without restriction including without limitation the rights to use copy modify"
                  " merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is"
                  " furnished to do so subject to the following conditions"],
    "mit-keep": ["the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software"],
    "gpl3-notice": ["this work is licensed under the gnu general public license version 3", "licensed under the gnu general public license version 3",
                    "this program is licensed under the gnu general public license version 3", "gnu general public license version 3 29 june 2007"],
    "gpl-share": ["this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as"
                  " published by the free software foundation either version 3 of the license or at your option any later version"],
    "gpl2-share": ["this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as"
                   " published by the free software foundation either version 2 of the license or at your option any later version"],
    "cc-by-nc-notice": ["licensed under cc by nc 4.0", "this work is licensed under cc by nc 4.0",
                        "this work is licensed under a creative commons attribution noncommercial 4.0 international license"],
    "cc-by-notice": ["licensed under cc by 4.0", "this work is licensed under cc by 4.0",
                     "this work is licensed under a creative commons attribution 4.0 international license"],
    "cc-by-sa-notice": ["licensed under cc by sa 4.0", "this work is licensed under cc by sa 4.0",
                        "this work is licensed under a creative commons attribution sharealike 4.0 international license"],
    "bsd-grant": ["redistribution and use in source and binary forms with or without modification are permitted provided that the following"
                  " conditions are met"],
    "bsd-source": ["redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer"],
    "bsd-binary": ["redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer"
                   " in the documentation and or other materials provided with the distribution"],
    "bsd-endorse": ["neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products"
                    " derived from this software without specific prior written permission"],
    "mpl-notice": ["this source code form is subject to the terms of the mozilla public license v 2.0"],
    "lgpl21-share": [f"this {work} is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license"
                     " as published by the free software foundation either version 2.1 of the license or at your option any later version"
                     for work in ("library", "program")],
    "lgpl3-share": [f"this {work} is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license"
                    " as published by the free software foundation either version 3 of the license or at your option any later version"
                    for work in ("library", "program")],
    "agpl3-share": ["this program is free software you can redistribute it and or modify it under the terms of the gnu affero general public license"
                    " as published by the free software foundation either version 3 of the license or at your option any later version"],
    "isc-grant": [f"permission to use copy modify {also} distribute this software for any purpose with or without fee is hereby granted provided"
                  " that the above copyright notice and this permission notice appear in all copies" for also in ("and", "and or")],
    "unlicense-grant": ["this is free and unencumbered software released into the public domain"],
    "reserved": ["all rights reserved"],
}

#: Names that statements give licences, normalised; their SPDX identifiers are names too.
NAMES = {
    "MIT": ["mit license", "mit licence"],
    "Apache-2.0": ["apache license version 2.0", "apache license 2.0", "apache license v2.0", "apache 2.0 license"],
    "BSD-2-Clause": ["bsd 2 clause license", "2 clause bsd license", "simplified bsd license"],
    "BSD-3-Clause": ["bsd 3 clause license", "3 clause bsd license", "new bsd license", "modified bsd license"],
    "ISC": ["isc license"],
    "GPL-2.0-only": ["gnu general public license version 2", "gnu general public license v2.0", "gplv2", "gpl v2", "gpl 2.0"],
    "GPL-2.0-or-later": ["gnu general public license version 2 or later", "gplv2 or later"],
    "GPL-3.0-only": ["gnu general public license version 3", "gnu general public license v3.0", "gplv3", "gpl v3", "gpl 3.0"],
    "GPL-3.0-or-later": ["gnu general public license version 3 or later", "gplv3 or later"],
    "LGPL-2.1-only": ["gnu lesser general public license version 2.1", "gnu lesser general public license v2.1", "lgplv2.1", "lgpl 2.1"],
    "LGPL-2.1-or-later": ["gnu lesser general public license version 2.1 or later"],
    "LGPL-3.0-only": ["gnu lesser general public license version 3", "gnu lesser general public license v3.0", "lgplv3", "lgpl 3.0"],
    "LGPL-3.0-or-later": ["gnu lesser general public license version 3 or later"],
    "AGPL-3.0-only": ["gnu affero general public license version 3", "gnu affero general public license v3.0", "agplv3", "agpl 3.0"],
    "AGPL-3.0-or-later": ["gnu affero general public license version 3 or later"],
    "MPL-2.0": ["mozilla public license version 2.0", "mozilla public license 2.0", "mozilla public license v2.0"],
    "EPL-2.0": ["eclipse public license version 2.0", "eclipse public license 2.0", "eclipse public license v2.0", "eclipse public license v 2.0"],
    "CC0-1.0": ["cc0", "cc0 1.0 universal"],
    "Unlicense": ["the unlicense"],
    "CC-BY-3.0": [], "CC-BY-4.0": [], "CC-BY-SA-3.0": [], "CC-BY-SA-4.0": [], "CC-BY-NC-4.0": [],
}
#: What comes before the name in a statement, and words that may go on after it.
SUBJECT = "(?:(?:this|the|all) (?:[a-z]+ ){1,5}(?:is|are) |it is |(?:source )?code (?:is )?)?"
VERB = "(?:dual )?(?:licensed|released|distributed|published|available|made available|provided)"
STATED = f"(?:{SUBJECT}{VERB} under|(?:docs|documentation) (?:(?:is|are) )?(?:{VERB} )?under) (?:the )?(?:terms of )?(?:the )?|spdx license identifier "
FOLLOWING = "see|https?|docs|documentation|refer|read|check|for details|which|copyright|c|by"

#: Ordered sentence identifiers of each licence. Where several rules fit at one place, the first listed counts.
RULES = [
    ("Apache-2.0", ["apache-notice", "apache-use"]), ("Apache-2.0", ["apache-notice"]), ("Apache-2.0", ["apache-title"]),
    ("MIT", ["mit-grant", "mit-keep"]), ("MIT", ["mit-notice"]), ("GPL-3.0-or-later", ["gpl-share"]), ("GPL-3.0-only", ["gpl3-notice"]),
    ("GPL-2.0-or-later", ["gpl2-share"]), ("CC-BY-NC-4.0", ["cc-by-nc-notice"]), ("CC-BY-4.0", ["cc-by-notice"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-notice"]), ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]), ("MPL-2.0", ["mpl-notice"]), ("LGPL-2.1-or-later", ["lgpl21-share"]),
    ("LGPL-3.0-or-later", ["lgpl3-share"]), ("AGPL-3.0-or-later", ["agpl3-share"]), ("ISC", ["isc-grant"]), ("Unlicense", ["unlicense-grant"]),
    ("all-rights-reserved", ["reserved"]), *[(name, [f"states-{name}"]) for name in NAMES],
]

#: A sentence can end at . ! ? ; or : before white space, at an empty line, and at a line break before a capital, an address or a list sign.
SENTENCE_END = r"(?<=[.!?;:])\s+|\n\s*\n|\r?\n(?=\s*(?:[\p{Lu}*#/-]|https?:))"
#: Stands where a sentence can end.
CUT = "\x01"


def normalized_sentence(sentence: Column) -> Column:
    """Lower case with single spaces; signs go, but for points inside numbers; so do list and comment signs at the start."""
    words = F.regexp_replace(F.lower(sentence), r"(?<!\d)\.|\.(?!\d)|[^\p{L}\p{N}.\x01]+", " ")
    return F.trim(F.regexp_replace(words, r"\s+", " "))


def find_licenses(documents: DataFrame) -> DataFrame:
    """Adds ``sentences`` (identifiers of the known sentences, in text order) and
    ``licenses`` (recognised licences, each once, in order of appearance).

    Every sentence of the whole text is looked up. A known one may have places
    inside where others end: colons, comment signs, and line breaks before
    capitals, which depend on how the text is wrapped. Null and empty texts have
    none. The work is a projection: rows neither move nor multiply, so
    repeated rows and large sources cost what any others do.
    """
    named = {text: f"states-{name}" for name, texts in NAMES.items() for text in [name.lower().replace("-", " "), *texts]}
    known = {text: name for name, texts in SENTENCES.items() for text in texts}
    identifiers = F.create_map(*[F.lit(x) for pair in {**named, **known}.items() for x in pair])
    # Only texts that can have a known sentence are normalised: each has one of these words.
    marks = r"(?i)licen[sc]e|permi[st]|copyright|redistribut|free\s+software|endorse|rights|unencumbered|under\s+(?:the\s+)?(?:cc|a?l?gpl|apache|mit|isc)"
    lines = F.regexp_replace("text", r"SPDX-License-Identifier:[^\r\n]*", f"$0{CUT}")  # such a tag ends with its line
    cut = F.concat(F.lit(CUT), normalized_sentence(F.regexp_replace(lines, SENTENCE_END, CUT)), F.lit(CUT))

    def any_of(texts: dict[str, str]) -> str:
        return "|".join(text.replace(".", r"\.") for text in sorted(texts, key=len, reverse=True))
    stated = f"(?:{STATED})(?:{any_of(named)})(?: (?:or|and) (?:the )?(?:{any_of(named)}))*(?= ?{CUT}| (?:{FOLLOWING})[ {CUT}])"
    sentence = f"(?:{any_of(known)})(?= ?{CUT})|{stated}".replace(f" ?{CUT}", "<end>").replace(f"[ {CUT}]", "<gap>")
    sentence = sentence.replace(" ", f"[ {CUT}]+").replace("<end>", f" ?{CUT}").replace("<gap>", f"[ {CUT}]")
    matches = F.regexp_extract_all(cut, F.lit(f"(?:{CUT} ?| (?=doc))({sentence})"), F.lit(1))

    def identifiers_of(match: Column) -> Column:
        text = F.regexp_replace(match, f"[ {CUT}]+", " ")
        names = F.regexp_extract_all(F.regexp_replace(text, f"^(?:{STATED})", ""), F.lit(rf"\b({any_of(named)})(?= |$)"), F.lit(1))
        return F.when(F.try_element_at(identifiers, text).isNotNull(), F.array(F.try_element_at(identifiers, text))).otherwise(
            F.transform(names, lambda name: F.try_element_at(identifiers, name)))
    found = F.when(F.col("text").rlike(marks), F.flatten(F.transform(matches, identifiers_of))).otherwise(F.array().cast("array<string>"))
    line = F.concat(F.lit(" "), F.array_join("sentences", "  "), F.lit(" "))
    rules = "|".join("(" + "  ".join(ids) + ")" for _, ids in RULES)
    names = F.create_map(*[F.lit(x) for name, ids in RULES for x in ("  ".join(ids), name)])
    matched = F.regexp_extract_all(line, F.lit(rf" ({rules.replace('(', '(?:')}) "), F.lit(1))
    return (documents.drop("sentences", "licenses").withColumn("sentences", found)
            .withColumn("licenses", F.array_distinct(F.transform(matched, lambda m: F.element_at(names, m)))))


def licensed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The licences stated in every document."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    return find_licenses(documents).select("doc_id", F.array_join("licenses", ",").alias("licenses"),
                                           F.array_join("sentences", ",").alias("sentences"))
