"""Licence recognition by sentences.

Texts are split into sentences. Each is normalised (lower case, letters and
digits only) and looked up among known licence sentences, which gives its
identifier. The identifiers of a text, in order, are matched against rules: a rule
is a sequence of identifiers and the licence that it stands for. Rules are tried
in order, and sentences that one has used are not available to later ones, so
the three-clause licence comes before the two-clause one.

Covered are the usual notices, file headers and full texts of these licences:
MIT, ISC, 0BSD, BSD with two and three clauses, Zlib, Apache 2.0, BSL 1.0, GPL 2
and 3, LGPL 2, 2.1 and 3, AGPL 3, MPL 1.1 and 2.0, EPL 1.0 and 2.0, the Unlicense,
CC0 1.0 and the six Creative Commons licences 4.0; also "All rights reserved."
Other licences, and notices in other words, are not found.

All of it is one projection of built-in expressions: nothing is shuffled. A licence
that a text names more than once is listed once. Equal texts have equal results, and
rows with the same id are judged each on their own.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Sentences of public licences and of the notices that refer to them, by identifier. Each is one sentence as
#: SENTENCE_END splits them, so a notice with a colon or semicolon inside has several.
SENTENCES = {
    "mit-notice": "Released under the MIT License.",
    "mit-notice-2": "Licensed under the MIT License.",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                 "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
                 "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
                 "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
                 "following conditions:",
    "mit-condition": "The above copyright notice and this permission notice shall be included in all copies or substantial "
                     "portions of the Software.",
    "apache-2-notice": "Licensed under the Apache License, Version 2.0.",
    "apache-2-header": "Licensed under the Apache License, Version 2.0 (the \"License\");",
    "apache-2-comply": "you may not use this file except in compliance with the License.",
    "gpl-3-notice": "This work is licensed under the GNU General Public License, version 3.",
    "gpl-terms": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
                 "the Free Software Foundation;",
    "gpl-3-or-later": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published "
                      "by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "version-2-or-later": "either version 2 of the License, or (at your option) any later version.",
    "version-3-or-later": "either version 3 of the License, or (at your option) any later version.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
                 "that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
                  "following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
                  "the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-names": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
                 "promote products derived from this software without specific prior written permission.",
    "gpl-2-terms": "you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 as "
                   "published by the Free Software Foundation.",
    "version-2-only": "version 2 of the License.",
    "version-3-only": "version 3 of the License.",
    "version-2.1-or-later": "either version 2.1 of the License, or (at your option) any later version.",
    "gpl-2-title": "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
    "gpl-3-title": "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "lgpl-terms": "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published "
                  "by the Free Software Foundation;",
    "lgpl-3-or-later": "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as "
                       "published by the Free Software Foundation, either version 3 of the License, or (at your option) any "
                       "later version.",
    "lgpl-2-terms": "you can redistribute it and/or modify it under the terms of the GNU Library General Public License as "
                    "published by the Free Software Foundation;",
    "lgpl-2-title": "GNU LIBRARY GENERAL PUBLIC LICENSE Version 2, June 1991",
    "lgpl-2.1-title": "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999",
    "lgpl-3-title": "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "agpl-terms": "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published "
                  "by the Free Software Foundation;",
    "agpl-3-or-later": "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as "
                       "published by the Free Software Foundation, either version 3 of the License, or (at your option) any "
                       "later version.",
    "agpl-3-title": "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007",
    "apache-2-title": "Apache License Version 2.0, January 2004",
    "apache-2-title-address": "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    "mpl-2-header": "This Source Code Form is subject to the terms of the Mozilla Public License, v.",
    "mpl-2-title": "Mozilla Public License Version 2.0",
    "mpl-1.1-header": "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\");",
    "epl-1-title": "Eclipse Public License - v 1.0",
    "epl-1-header": "This program and the accompanying materials are made available under the terms of the Eclipse Public License "
                    "v1.0 which accompanies this distribution, and is available at http://www.eclipse.org/legal/epl-v10.html",
    "epl-2-title": "Eclipse Public License - v 2.0",
    "epl-2-header": "This program and the accompanying materials are made available under the terms of the Eclipse Public License "
                    "2.0 which is available at https://www.eclipse.org/legal/epl-2.0/",
    "bsl-1-title": "Boost Software License - Version 1.0 - August 17th, 2003",
    "bsl-1-header": "Distributed under the Boost Software License, Version 1.0.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
                 "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "isc-grant-2": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby "
                   "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "0bsd-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
                  "granted.",
    "zlib-grant": "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to "
                  "alter it and redistribute it freely, subject to the following restrictions:",
    "unlicense": "This is free and unencumbered software released into the public domain.",
    "cc0-title": "CC0 1.0 Universal",
    "cc0-waiver": "To the extent possible under law, the person who associated CC0 with this work has waived all copyright and "
                  "related or neighboring rights to this work.",
    "cc0-received": "You should have received a copy of the CC0 Public Domain Dedication along with this software.",
    "all-rights": "All rights reserved.",
}
#: Sentences that name a party are known by how they end.
ENDINGS = {
    "bsd-names": "be used to endorse or promote products derived from this software without specific prior written permission.",
}
#: The Creative Commons licences 4.0, by the letters of their short names.
CREATIVE_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
                    "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
                    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
for letters, title in CREATIVE_COMMONS.items():
    SENTENCES |= {
        f"cc-{letters.lower()}-4-notice": f"Licensed under CC {letters} 4.0.",
        f"cc-{letters.lower()}-4-work": f"This work is licensed under a Creative Commons {title} 4.0 International License.",
        f"cc-{letters.lower()}-4-work-2": f"This work is licensed under CC {letters} 4.0.",
        f"cc-{letters.lower()}-4-title": f"Creative Commons {title} 4.0 International Public License",
    }

#: Sequences of sentences, and the licence (SPDX identifier) that each stands for. The first that fits goes first.
RULES = [
    (["mit-grant", "mit-condition"], "MIT"),
    (["mit-notice"], "MIT"),
    (["mit-notice-2"], "MIT"),
    (["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"], "BSD-3-Clause"),
    (["bsd-grant", "bsd-source", "bsd-binary"], "BSD-2-Clause"),
    (["apache-2-header", "apache-2-comply"], "Apache-2.0"),
    (["apache-2-header"], "Apache-2.0"),
    (["apache-2-notice"], "Apache-2.0"),
    (["apache-2-title"], "Apache-2.0"),
    (["apache-2-title-address"], "Apache-2.0"),
    # The full texts of these end with the notice for new programs, which says nothing about the text's own licence.
    (["gpl-3-title", "gpl-3-or-later"], "GPL-3.0-only"),
    (["gpl-2-title", "gpl-terms", "version-2-or-later"], "GPL-2.0-only"),
    (["lgpl-2-title", "lgpl-2-terms", "version-2-or-later"], "LGPL-2.0-only"),
    (["lgpl-2.1-title", "lgpl-terms", "version-2.1-or-later"], "LGPL-2.1-only"),
    (["agpl-3-title", "agpl-3-or-later"], "AGPL-3.0-only"),
    (["gpl-3-title"], "GPL-3.0-only"),
    (["gpl-2-title"], "GPL-2.0-only"),
    (["lgpl-2-title"], "LGPL-2.0-only"),
    (["lgpl-2.1-title"], "LGPL-2.1-only"),
    (["lgpl-3-title"], "LGPL-3.0-only"),
    (["agpl-3-title"], "AGPL-3.0-only"),
    (["gpl-3-or-later"], "GPL-3.0-or-later"),
    (["gpl-terms", "version-3-or-later"], "GPL-3.0-or-later"),
    (["gpl-terms", "version-2-or-later"], "GPL-2.0-or-later"),
    (["gpl-terms", "version-3-only"], "GPL-3.0-only"),
    (["gpl-terms", "version-2-only"], "GPL-2.0-only"),
    (["gpl-2-terms"], "GPL-2.0-only"),
    (["gpl-3-notice"], "GPL-3.0-only"),
    (["lgpl-3-or-later"], "LGPL-3.0-or-later"),
    (["lgpl-terms", "version-3-or-later"], "LGPL-3.0-or-later"),
    (["lgpl-terms", "version-2.1-or-later"], "LGPL-2.1-or-later"),
    (["lgpl-terms", "version-2-or-later"], "LGPL-2.0-or-later"),
    (["lgpl-2-terms", "version-2-or-later"], "LGPL-2.0-or-later"),
    (["agpl-3-or-later"], "AGPL-3.0-or-later"),
    (["agpl-terms", "version-3-or-later"], "AGPL-3.0-or-later"),
    (["mpl-2-header"], "MPL-2.0"),
    (["mpl-2-title"], "MPL-2.0"),
    (["mpl-1.1-header"], "MPL-1.1"),
    (["epl-1-title"], "EPL-1.0"),
    (["epl-1-header"], "EPL-1.0"),
    (["epl-2-title"], "EPL-2.0"),
    (["epl-2-header"], "EPL-2.0"),
    (["bsl-1-title"], "BSL-1.0"),
    (["bsl-1-header"], "BSL-1.0"),
    (["isc-grant"], "ISC"),
    (["isc-grant-2"], "ISC"),
    (["0bsd-grant"], "0BSD"),
    (["zlib-grant"], "Zlib"),
    (["unlicense"], "Unlicense"),
    (["cc0-title"], "CC0-1.0"),
    (["cc0-waiver"], "CC0-1.0"),
    (["cc0-received"], "CC0-1.0"),
    *[([f"cc-{letters.lower()}-4-{kind}"], f"CC-{letters}-4.0")
      for letters in CREATIVE_COMMONS for kind in ("notice", "work", "work-2", "title")],
    (["all-rights"], "LicenseRef-all-rights-reserved"),
]

#: A sentence ends with its mark and white space, or with an empty line.
SENTENCE_END = r"(?<=[.!?:;])\s+|\n\s*\n"
#: List marks before a sentence, such as "1." or "*", are sentences of their own or vanish here.
NOT_WORD = "[^a-z0-9]+"


def normalised(sentence: str) -> str:
    return re.sub(NOT_WORD, " ", sentence.lower()).strip()


def sentence_ids(text: Column) -> Column:
    """Identifiers of the known sentences of a text, in order.

    A line of its own counts as a sentence too where the text around it has no
    marks: sentences with line ends that are not known are looked up by line.
    """
    known = F.create_map(*[F.lit(x) for name, s in SENTENCES.items() for x in (normalised(s), name)])

    def named(sentence: Column) -> Column:
        plain = F.trim(F.regexp_replace(F.lower(sentence), NOT_WORD, " "))
        return F.coalesce(F.try_element_at(known, plain), *[
            F.when(F.endswith(plain, F.lit(normalised(end))), name) for name, end in ENDINGS.items()])

    def by_line(sentence: Column) -> Column:
        return F.when(named(sentence).isNotNull() | ~sentence.contains("\n"), F.array(named(sentence))).otherwise(
            F.transform(F.split(sentence, "\n"), named))

    return F.array_compact(F.flatten(F.transform(F.split(F.coalesce(text, F.lit("")), SENTENCE_END), by_line)))


def matched(ids: Column) -> Column:
    """Licences whose sequences are in `ids`, in the order of the rules."""
    rules = F.array(*[F.struct(F.lit("".join(f"<{i}>" for i in own)).alias("ids"), F.lit(name).alias("name")) for own, name in RULES])
    start = F.struct(F.concat(F.lit("<"), F.array_join(ids, "><"), F.lit(">")).alias("left"), F.array().cast("array<string>").alias("found"))

    def step(state: Column, rule: Column) -> Column:
        return F.when(F.contains(state["left"], rule["ids"]), F.struct(
            F.replace(state["left"], rule["ids"], F.lit("|")).alias("left"),
            F.array_append(state["found"], rule["name"]).alias("found"))).otherwise(state)

    return F.array_distinct(F.aggregate(rules, start, step)["found"])


def licensed(documents: DataFrame) -> DataFrame:
    """Known sentences and licences of each row of `documents` (doc_id, text); a null text has none."""
    found = documents.select("doc_id", sentence_ids(F.col("text")).alias("sentences"))
    return found.select("doc_id", "sentences", F.when(F.size("sentences") > 0, matched(F.col("sentences")))
                        .otherwise(F.array().cast("array<string>")).alias("licenses"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that each document names or carries."""
    return licensed(spark.read.parquet(f"{folder}/documents.parquet"))
