from cohortkit.llm import license_rules as rules
from tests.llm import odd_rows


def found(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    return [r.licenses for r in rules.licensed(rows).orderBy("doc_id").collect()]


def test_sequences_of_sentences_name_the_licence(spark):
    say = rules.SENTENCES
    bsd = [say["bsd-grant"], "\n\n1. ", say["bsd-source"], "\n2. ", say["bsd-binary"].replace(" ", "\n  ")]
    assert found(spark, [
        "Some prose. Released under the MIT\nLicense. More prose.",
        "a line without a mark\nLicensed under the Apache License, Version 2.0.\nanother line",
        " ".join(bsd), " ".join([*bsd, "\n3. ", say["bsd-names"]]), say["mit-grant"], say["mit-grant"] + " " + say["mit-condition"],
        say["cc-by-nc-4-notice"] + " " + say["gpl-3-notice"] + " " + say["gpl-3-notice"],
        "The MIT License was released under pressure.", None, "",
    ]) == [["MIT"], ["Apache-2.0"], ["BSD-2-Clause"], ["BSD-3-Clause"], [], ["MIT"], ["GPL-3.0-only", "CC-BY-NC-4.0"], [], [], []]


def test_every_rule_is_found_from_its_own_text(spark):
    texts = ["\n\n".join(rules.SENTENCES[i] for i in own) for own, _ in rules.RULES]
    assert found(spark, texts) == [[name] for _, name in rules.RULES]


def test_file_headers_of_the_gpl(spark):
    header = ("# Copyright (C) 2020 The Authors\n#\n# {} is free software{} you can redistribute it and/or modify\n# it under the terms "
              "of the GNU General Public License as published by\n# the Free Software Foundation{} either version {} of the License, or\n"
              "# (at your option) any later version.\n#\n# It is distributed in the hope that it will be useful.\n")
    assert found(spark, [header.format("This program", ":", ",", 3), header.format("This program", ";", ";", 2), header.format("Tool", ";", ";", 3)]) \
        == [["GPL-3.0-or-later"], ["GPL-2.0-or-later"], ["GPL-3.0-or-later"]]


def test_notices_of_other_common_licences(spark):
    gnu = ("This library is free software{} you can redistribute it and/or\nmodify it under the terms of the GNU {} General Public\n"
           "License as published by the Free Software Foundation{} either\nversion {} of the License, or (at your option) any later version.\n")
    assert found(spark, [
        gnu.format(";", "Lesser", ";", 2.1), gnu.format(":", "Affero", ",", 3),
        "/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the MPL was not distributed "
        "with this\n * file, You can obtain one at https://mozilla.org/MPL/2.0/. */",
        "ISC License\n\nPermission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, "
        "provided that the above\ncopyright notice and this permission notice appear in all copies.\n",
        "Creative Commons Legal Code\n\nCC0 1.0 Universal\n\n    CREATIVE COMMONS CORPORATION IS NOT A LAW FIRM",
        "This is free and unencumbered software released into the public domain.\n\nAnyone is free to copy",
        "                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n\n Copyright\n\n" + gnu.format(":", "", ",", 3),
    ]) == [["LGPL-2.1-or-later"], ["AGPL-3.0-or-later"], ["MPL-2.0"], ["ISC"], ["CC0-1.0"], ["Unlicense"], ["GPL-3.0-only"]]


def test_every_licence_line_of_the_documents_is_found(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    named = {r.doc_id for r in documents.where("text rlike '(Licensed|Released|licensed) under'").select("doc_id").collect()}
    rows = rules.licensed(documents).collect()
    assert named and {r.doc_id for r in rows if set(r.licenses) - {"LicenseRef-all-rights-reserved"}} == named
    assert len(rows) == documents.count()


def test_odd_rows(spark):
    docs = odd_rows.documents(spark)
    assert rules.licensed(docs).count() == docs.count()
    assert rules.licensed(odd_rows.empty(spark)).count() == 0


def test_the_third_bsd_condition_names_any_party(spark):
    say = rules.SENTENCES
    bsd = " ".join([say["bsd-grant"], say["bsd-source"], say["bsd-binary"]])
    ends = "may be used to endorse or promote products derived from\n   this software without specific prior written permission."
    assert found(spark, [f"{bsd} {third} {ends} THIS SOFTWARE IS PROVIDED AS IS." for third in (
        "Neither the name of the University nor the names of its contributors",
        "Neither the name of Example Inc. nor the names of its\n   contributors",
        "3. The names of the authors")]) == [["BSD-3-Clause"]] * 3
