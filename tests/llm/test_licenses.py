import textwrap

import pytest

from panelcast.llm import licenses as l

MIT = """MIT License

Copyright (c) 2020 A. Person

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.
"""
BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
 * Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
 * Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution."""
GPL3 = """    This program is free software: you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation, either version 3 of the License, or
    (at your option) any later version.

    This program is distributed in the hope that it will be useful,"""
GPL2 = """This program is free software; you can redistribute it and/or
modify it under the terms of the GNU General Public License
as published by the Free Software Foundation; either version 2
of the License, or (at your option) any later version."""
MPL = """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/."""
APACHE = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at"""
APACHE_TITLE = """
                                 Apache License
                           Version 2.0, January 2004
                        http://www.apache.org/licenses/

   TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION"""
GPL3_TITLE = """                    GNU GENERAL PUBLIC LICENSE
                       Version 3, 29 June 2007

 Copyright (C) 2007 Free Software Foundation, Inc. <https://fsf.org/>"""
BSD3 = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.

3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission."""
CASES = [
    ("Some words\nLicensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"]),
    ("a. This work is licensed under the GNU General Public License, version 3. b", ["GPL-3.0-only"]),
    ("LICENSED UNDER THE APACHE LICENSE, VERSION 2.0.\nReleased under the MIT License. Released under the MIT License.", ["Apache-2.0", "MIT"]),
    (MIT, ["MIT"]), (BSD, ["BSD-2-Clause"]), ("word " * 100_000 + ". Licensed under CC BY 4.0.", ["CC-BY-4.0"]),
    ("They licensed under pressure. No rights, no permission.", []), ("", []), (None, []),
]


def test_licences_by_their_sentences(spark):
    df = spark.createDataFrame([(i, t, "x") for i, (t, _) in enumerate(CASES)], "doc_id long, text string, sentences string")
    got = {r.doc_id: r.licenses for r in l.find_licenses(df).collect()}
    assert [got[i] for i in range(len(CASES))] == [names for _, names in CASES]


def test_original_notices_also_in_comments_and_wrapped_anew(spark):
    notices = [(GPL3, "GPL-3.0-or-later"), (GPL2, "GPL-2.0-or-later"), (MPL, "MPL-2.0"), (APACHE, "Apache-2.0"), (APACHE_TITLE, "Apache-2.0"),
               (GPL3_TITLE, "GPL-3.0-only"), (MIT, "MIT"), (BSD, "BSD-2-Clause"), (BSD3, "BSD-3-Clause")]
    rows = [(name, "\n".join(sign + line for line in text.split("\n"))) for text, name in notices for sign in ("", " * ", "# ", "// ", "-- ")]
    rows += [(name, "\n\n".join(textwrap.fill(part, width) for part in text.split("\n\n"))) for text, name in notices
             if text not in (APACHE_TITLE, GPL3_TITLE) for width in (30, 50, 65, 100)]
    got = l.find_licenses(spark.createDataFrame(rows, "name string, text string")).collect()
    assert [(r.name, r.text) for r in got if r.licenses != [r.name]] == []


LGPL = """This library is free software; you can redistribute it and/or
modify it under the terms of the GNU Lesser General Public
License as published by the Free Software Foundation; either
version 2.1 of the License, or (at your option) any later version."""
ISC = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies."""
STATEMENTS = [
    ("// SPDX-License-Identifier: MIT\nint main() {", ["MIT"]), ("# SPDX-License-Identifier: GPL-3.0-or-later", ["GPL-3.0-or-later"]),
    ("/* SPDX-License-Identifier: Apache-2.0 OR MIT */\nx", ["Apache-2.0", "MIT"]),
    ("Licensed under the MIT License and the Apache License, Version 2.0.", ["MIT", "Apache-2.0"]), ("# SPDX-License-Identifier: MIT-0", []),
    ("## License\n\nThis project is licensed under the MIT License - see the LICENSE file for details.", ["MIT"]),
    ("Licensed under the MIT license (http://opensource.org/licenses/MIT)", ["MIT"]),
    ("This file is licensed under the Apache License, Version 2.0.", ["Apache-2.0"]), (LGPL, ["LGPL-2.1-or-later"]), (ISC, ["ISC"]),
    ("Code released under the MIT License, docs under CC BY 3.0.", ["MIT", "CC-BY-3.0"]),
    ("This program and the accompanying materials are made available under the terms of the Eclipse Public License v2.0", ["EPL-2.0"]),
    ("This is free and unencumbered software released into the public domain.", ["Unlicense"]),
    ("This project is not licensed under the MIT License.", []), ("This file is licensed under the MIT License of no one.", []),
    ("We read about SPDX-License-Identifier: it names licences.", []),
]


def test_statements_that_name_a_licence(spark):
    made = [(f"Intro. {subject}{verb} under the {name.title()}{tail}", [licence]) for licence, names in l.NAMES.items() for name in names
            if not name.startswith("the ")
            for subject, verb, tail in (("This project is ", "licensed", "."), ("", "Released", " (see LICENSE).\nMore"), ("The source code is ", "available", "\n\nNext"))]
    cases = STATEMENTS + made
    got = l.find_licenses(spark.createDataFrame([(i, t) for i, (t, _) in enumerate(cases)], "i int, text string")).collect()
    assert [(cases[r.i], r.licenses) for r in got if r.licenses != cases[r.i][1]] == []


def test_an_empty_table_has_no_licences(spark):
    assert l.find_licenses(spark.createDataFrame([], "text string")).collect() == []


@pytest.mark.parametrize("name", list(l.SENTENCES))
def test_sentences_are_stored_normalised_and_looked_up(spark, name):
    df = spark.createDataFrame([(t,) for t in l.SENTENCES[name]], "text string")
    assert all(r.n == r.text for r in df.select("text", l.normalized_sentence(df.text).alias("n")).collect())
    assert all(r.sentences == [name] for r in l.find_licenses(df).collect())
