import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from geomarts.llm.licenses import TEMPLATES, TemplateVectors, scan_licenses, standard_texts

ROWS = [
    (1, "repo/LICENSE", "Apache License\nVersion 2.0, January 2004\nApache License Version 2.0, January 2004"),
    (2, "repo/src/a.py", "# Released under the MIT license\nmit der die das"),
    (3, "repo/src/b.py", "nothing to see"),
    (4, "repo/src/deep/er/c.py", None),
    (5, "repo/vendor/COPYING.txt", "GNU General Public License, Version 3"),
    (6, "repo/vendor/x/y.c", "und mit dem the under version 3 of"),
    (7, "repo/vendor.c", ""),
    (8, "other/z.c", "license"),
    (9, None, "x"),
    (10, "top.txt", "y"),
    (None, "repo/src/b.py", "nothing to see"),
    (11, "other/w.c", "word " * 50_000 + "\n/* All rights reserved. */\n" + "more " * 50_000),
]


def test_notices_and_nearest_license_file(spark):
    files = spark.createDataFrame(ROWS, "doc_id bigint, path string, text string").selectExpr("*", "1 AS license")
    got = {(r.doc_id, r.path): (r.license, r.origin, r.inherited_from) for r in scan_licenses(files).collect()}
    assert got == {
        (1, "repo/LICENSE"): ("Apache-2.0", "notice", None),
        (2, "repo/src/a.py"): ("MIT", "notice", None),
        (3, "repo/src/b.py"): ("Apache-2.0", "inherited", "repo"),
        (4, "repo/src/deep/er/c.py"): ("Apache-2.0", "inherited", "repo"),
        (5, "repo/vendor/COPYING.txt"): ("GPL-3.0", "notice", None),
        (6, "repo/vendor/x/y.c"): ("GPL-3.0", "inherited", "repo/vendor"),
        (7, "repo/vendor.c"): ("Apache-2.0", "inherited", "repo"),
        (8, "other/z.c"): (None, None, None),
        (9, None): (None, None, None),
        (10, "top.txt"): (None, None, None),
        (None, "repo/src/b.py"): ("Apache-2.0", "inherited", "repo"),
        (11, "other/w.c"): ("Proprietary", "notice", None),
    }
    assert scan_licenses(files.limit(0)).count() == 0


GPL_3_HEADER = """#!/usr/bin/env python
# Tool that counts words
# Copyright (C) 2020 Jane Doe
#
# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.
#
# This program is distributed in the hope that it will be useful,
# but WITHOUT ANY WARRANTY; without even the implied warranty of
# MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
# GNU General Public License for more details.

import sys
"""
FOUNDATION_HEADER = """/*
 * Licensed to the Apache Software Foundation (ASF) under one or more
 * contributor license agreements.  See the NOTICE file distributed with
 * this work for additional information regarding copyright ownership.
 * The ASF licenses this file to You under the Apache License, Version 2.0
 * (the "License"); you may not use this file except in compliance with
 * the License.  You may obtain a copy of the License at
 *
 *    http://www.apache.org/licenses/LICENSE-2.0
 */
package a;
"""


def test_headers_and_whole_license_texts(spark):
    texts = {name: text for name, text in standard_texts() if len(text) > 600}
    rows = [(name, f"{name}/LICENSE", f"Copyright (c) 2020 Jane Doe\nAll rights reserved.\n\n{text}") for name, text in texts.items()]
    rows += [(name, f"{name}/below.txt", "no notice") for name in texts]
    rows += [
        ("GPL-3.0", "a.py", GPL_3_HEADER),
        ("GPL-3.0", "plain.txt", "Some words first.\n\n" + GPL_3_HEADER.replace("# ", "").replace("#\n", "\n")),
        ("Apache-2.0", "a.java", FOUNDATION_HEADER),
        ("Apache-2.0", "b.c", "// SPDX-License-Identifier: Apache-2.0\nint main;"),
        ("GPL-2.0", "c.c", "/* All rights reserved. */\n/* SPDX-License-Identifier: GPL-2.0-or-later */"),
        ("GPL-2.0", "d/COPYING", "        GNU GENERAL PUBLIC LICENSE\n           Version 2, June 1991\n"),
        ("LGPL-3.0", "e/COPYING", "     GNU LESSER GENERAL PUBLIC LICENSE\n         Version 3, 29 June 2007\n"),
        ("BSD-2-Clause", "f.c", "/*\n * " + texts["BSD-2-Clause"].replace("\n", "\n * ") + "*/\nint x;"),
    ]
    files = spark.createDataFrame(rows, "doc_id string, path string, text string")
    wrong = [(r.doc_id, r.path, r.license, r.similarity) for r in scan_licenses(files).collect() if r.license != r.doc_id]
    assert not wrong


def test_line_similarity_equals_brute_force(spark):
    rnd = random.Random(3)
    terms = [re.findall(r"[a-z0-9]+", text.lower()) for _, text in TEMPLATES]
    weight = {t: 1 + math.log(len(terms) / sum(t in own for own in terms)) for own in terms for t in own}
    vectors = [{t: n * weight[t] for t, n in Counter(own).items()} for own in terms]
    known = sorted(weight)
    lines = [" ".join(rnd.choices([*known, "other", "words"], k=rnd.randrange(1, 30))) for _ in range(60)]
    # A long line costs its length.
    lines += [" ".join(["license", *(f"word{i}" for i in range(100_000))]), *(text for _, text in TEMPLATES)]

    def cosine(line, vector):
        own = {t: n * weight.get(t, 1 + math.log(len(terms))) for t, n in Counter(line.lower().split()).items()}
        return sum(own.get(t, 0) * w for t, w in vector.items()) / math.hypot(*own.values()) / math.hypot(*vector.values())

    scanned = TemplateVectors(TEMPLATES, 0.7)
    rows = spark.createDataFrame(list(enumerate(lines[:61])), "id int, text string")
    found = rows.select("id", F.explode(scanned.best_matches("text")).alias("best")).collect()
    assert len(found) > 30
    for row in found:
        assert -row.best.distance == pytest.approx(max(cosine(lines[row.id], v) for v in vectors), rel=1e-9)
