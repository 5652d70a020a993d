"""Licences of files, from their own notices or the nearest licence file above them."""

from __future__ import annotations

import json
import math
import re
from importlib import resources

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geomarts.session import checkpoint_root

LEAST_SIMILARITY = 0.7

# SPDX identifiers and the wording of usual notices and of the licences' own openings.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "To the extent possible under law, the author has dedicated this work to the public domain. CC0 1.0"),
    ("Proprietary", "All rights reserved."),
]

_GNU = [
    ("GPL-2.0", "General Public License", "2", "June 1991"),
    ("GPL-3.0", "General Public License", "3", "29 June 2007"),
    ("LGPL-2.0", "Library General Public License", "2", "June 1991"),
    ("LGPL-2.1", "Lesser General Public License", "2.1", "February 1999"),
    ("LGPL-3.0", "Lesser General Public License", "3", "29 June 2007"),
    ("AGPL-3.0", "Affero General Public License", "3", "19 November 2007"),
]
_GNU_TERMS = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {1} as published "
    "by the Free Software Foundation, either version {2} of the License, or (at your option) any later version."
)
_GNU_REST = (
    " This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied "
    "warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {1} for more details. You should have "
    "received a copy of the GNU {1} along with this program. If not, see <https://www.gnu.org/licenses/>."
)
_APACHE_TERMS = (
    'the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. '
    "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"
)
_APACHE_REST = (
    ' Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an '
    '"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the '
    "specific language governing permissions and limitations under the License."
)
_APACHE_FOUNDATION = (
    "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements. See the NOTICE file "
    "distributed with this work for additional information regarding copyright ownership. The ASF licenses this file to you under "
)

# Standard file headers, whole and by paragraph, and the titles of licences that share their wording.
HEADERS = [
    *((gnu[0], f"GNU {gnu[1]} Version {gnu[2]}, {gnu[3]}") for gnu in _GNU),
    *((gnu[0], _GNU_TERMS.format(*gnu)) for gnu in _GNU),
    *((gnu[0], (_GNU_TERMS + _GNU_REST).format(*gnu)) for gnu in _GNU),
    ("Apache-2.0", "Licensed under " + _APACHE_TERMS),
    ("Apache-2.0", "Licensed under " + _APACHE_TERMS + _APACHE_REST),
    ("Apache-2.0", _APACHE_FOUNDATION + _APACHE_TERMS),
    ("Apache-2.0", _APACHE_FOUNDATION + _APACHE_TERMS + _APACHE_REST),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0 International Public License"),
    ("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0 International Public License"),
    ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International Public License"),
]

_TERM = "[a-z0-9]+"
# The comment that a file opens with, in the usual comment styles.
_HEADER = (
    r"(?is)^\s*+(?:(?:#|//|--|;|%|\x22(?!\x22{2})|dnl\b|rem\b|<\?)[^\n]*+\s*+|/\*.*?\*/\s*+|<!--.*?-->\s*+|\(\*.*?\*\)\s*+"
    r"|\x22{3}.*?\x22{3}\s*+|\x27{3}.*?\x27{3}\s*+)*+"
)
_BLANK_LINE = r"\n[^\p{L}\p{N}\n]*\n"
_SPDX = r"(?i)SPDX-License-Identifier:[ \t(]*([a-z0-9][a-z0-9.-]*)"
# Any of these stands in every paragraph that grants or names a licence.
_LEGAL = r"(?i)licen[sc]|copyright|permi|redistribut|warrant|rights|public domain"
LICENSE_FILE = r"(?i)(^|/)(licen[sc]e|copying|unlicense)[^/]*$"


def standard_texts() -> list[tuple[str, str]]:
    """Identifiers with the standard headers and the full licence texts."""
    files = sorted(resources.files("geomarts.llm").joinpath("license_texts").iterdir(), key=lambda file: file.name)
    return HEADERS + [(file.name.removesuffix(".txt"), file.read_text("utf-8")) for file in files if file.name.endswith(".txt")]


def scan_licenses(
    files: DataFrame,
    templates: list[tuple[str, str]] | None = None,
    least: float = LEAST_SIMILARITY,
    texts: list[tuple[str, str]] | None = None,
) -> DataFrame:
    """The licence that applies to each file of a tree.

    Texts are compared by the cosine of their TF-IDF vectors (weights from the templates; other terms weigh
    as much as the rarest).  The widest part of a file that reaches ``least`` names its licence, by the most similar template:

    1. the whole of a licence file, or the comment that another file opens with, against ``texts`` (``standard_texts``);
    2. each paragraph that speaks of rights, against the same;
    3. the first SPDX line, by its first identifier, without ``-only`` or ``-or-later``;
    4. each line, against the one-line ``templates``, for notices inside long texts.

    Files without a licence of their own inherit
    from the nearest directory above them that holds a licence file (LICENSE, COPYING, ...).

    ``files`` has doc_id, path (with ``/``) and text.  Output, one row per row: doc_id, path, license, similarity,
    origin (``notice``, ``inherited`` or NULL), inherited_from (directory).  Ties go to the first identifier and path in
    alphabetical order.  Empty and NULL texts have no notice; a NULL path inherits nothing; other columns are ignored.

    Most lines are never split into terms: a line can reach ``least`` only if it has one of a template's
    telling terms, and a pattern search finds those.  Inheritance joins distinct directories, not files, so a
    directory with a third of the files is one row until the last join.
    """
    checkpoint_root(files.sparkSession)
    vectors = TemplateVectors(templates or TEMPLATES, least)
    notices = F.filter(vectors.best_matches("text"), lambda x: -x["distance"] >= least)
    parts = files.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        "path",
        _directory("path").alias("directory"),
        F.coalesce(_spdx(), F.array_min(notices)).alias("line"),
        _blocks().alias("blocks"),
    ).checkpoint()
    named = _named_blocks(parts, TemplateVectors(texts or standard_texts(), least), least)
    scanned = parts.drop("blocks").join(named, "row", "left")
    scanned = scanned.select("doc_id", "path", "directory", F.coalesce("block", "line").alias("best")).checkpoint()

    holders = scanned.where(F.col("path").rlike(LICENSE_FILE) & F.col("best").isNotNull())
    holders = holders.groupBy("directory").agg(F.min(F.struct("path", "best.license")).alias("holder"))
    holders = holders.select(F.col("directory").alias("above"), F.col("holder.license").alias("inherited"))
    needing = scanned.where("best IS NULL AND directory IS NOT NULL").select("directory").distinct()
    steps = F.expr(
        "transform(sequence(0, size(split(directory, '/'))), n -> array_join(slice(split(directory, '/'), 1, n), '/'))"
    )
    chain = needing.select("directory", F.explode(F.array_distinct(steps)).alias("above"))
    nearest = chain.join(holders, "above").groupBy("directory").agg(
        F.max(F.struct(F.length("above").alias("depth"), "above", "inherited")).alias("nearest")
    )
    nearest = nearest.select("directory", "nearest.above", "nearest.inherited").checkpoint()
    joined = scanned.join(nearest, "directory", "left")
    noticed = F.col("best").isNotNull()
    return joined.select(
        "doc_id",
        "path",
        F.coalesce("best.license", "inherited").alias("license"),
        (-F.col("best.distance")).alias("similarity"),
        F.when(noticed, "notice").when(F.col("inherited").isNotNull(), "inherited").alias("origin"),
        F.when(~noticed, F.col("above")).alias("inherited_from"),
    )


def _directory(path: str) -> Column:
    """The path up to its last slash; the empty string is the root."""
    return F.when(F.col(path).contains("/"), F.regexp_replace(path, "/[^/]*$", "")).when(F.col(path).isNotNull(), "")


def _spdx() -> Column:
    """The licence that an SPDX line names, as (distance, license)."""
    name = F.regexp_replace(F.regexp_extract("text", _SPDX, 1), r"(?i)(-only|-or-later)?\.?$", "")
    return F.when(F.length(name) > 0, F.struct(F.lit(-1.0).alias("distance"), name.alias("license")))


def _blocks() -> Column:
    """The parts of a text that are compared as a whole, with their rank: 0 for the licence file or header, 1 for paragraphs."""
    whole = F.when(F.col("path").rlike(LICENSE_FILE), F.col("text")).otherwise(F.regexp_extract("text", _HEADER, 0))
    paragraphs = F.filter(F.split("text", _BLANK_LINE), lambda part: part.rlike(_LEGAL))
    ranked = F.transform(paragraphs, lambda part: F.struct(F.lit(1).alias("rank"), part.alias("part")))
    blocks = F.concat(F.array(F.struct(F.lit(0).alias("rank"), whole.alias("part"))), ranked)
    return F.when(F.col("text").rlike(_LEGAL), blocks)


def _named_blocks(parts: DataFrame, vectors: TemplateVectors, least: float) -> DataFrame:
    """For each row with a block that reaches ``least``: the widest block's distance and licence.

    Terms are counted in rows of their own, so a long licence text costs its length and no task holds a crowd.
    """
    blocks = parts.select("row", F.posexplode("blocks").alias("at", "block"))
    terms = F.explode(F.regexp_extract_all(F.lower("block.part"), F.lit(f"({_TERM})"), F.lit(1)))
    counts = blocks.select("row", "at", "block.rank", terms.alias("term")).groupBy("row", "at", "rank", "term").count()
    weighted = counts.join(F.broadcast(vectors.table(parts)), "term", "left")
    weight = F.col("count") * F.coalesce("weight", F.lit(vectors.rarest))
    products = [F.sum(weight * F.col("shares")[i]).alias(f"p{i}") for i in range(len(vectors.names))]
    sums = weighted.groupBy("row", "at", "rank").agg(F.sqrt(F.sum(weight * weight)).alias("norm"), *products)
    options = [
        F.struct((-F.coalesce(f"p{i}", F.lit(0.0)) / F.col("norm")).alias("distance"), F.lit(name).alias("license"))
        for i, name in enumerate(vectors.names)
    ]
    best = sums.select("row", "rank", F.array_min(F.array(*options)).alias("block")).where(F.col("block.distance") <= -least)
    return best.groupBy("row").agg(F.min(F.struct("rank", "block")).alias("best")).select("row", "best.block")


class TemplateVectors:
    """The TF-IDF vectors of the templates, and the expression that compares a text's lines with them."""

    def __init__(self, templates: list[tuple[str, str]], least: float):
        terms = [re.findall(_TERM, text.lower()) for _, text in templates]
        self.names = [name for name, _ in templates]
        spread = {t: sum(t in other for other in terms) for own in terms for t in own}
        self.weights = {t: 1 + math.log(len(terms) / n) for t, n in spread.items()}
        self.rarest = 1 + math.log(len(terms))
        self.vectors = [{t: own.count(t) * self.weights[t] for t in own} for own in terms]
        telling = sorted({t for vector in self.vectors for t in _telling(vector, least)})
        self.pattern = r"\b(" + "|".join(telling) + r")\b"

    def best_matches(self, text: str) -> Column:
        """For each line that can match, the most similar template as (distance, license); distance is the negative cosine."""
        lines = F.filter(F.split(text, "\n"), lambda line: F.lower(line).rlike(self.pattern))
        terms = F.transform(lines, lambda line: F.sort_array(F.regexp_extract_all(F.lower(line), F.lit(f"({_TERM})"), F.lit(1))))
        vectors = F.transform(F.transform(terms, _with_starts), self._vector)
        return F.transform(F.transform(vectors, _with_norm), self._best)

    def table(self, like: DataFrame) -> DataFrame:
        """One row per term: its weight, and its share in the unit vector of each template."""
        norms = [math.sqrt(sum(w * w for w in vector.values())) for vector in self.vectors]
        rows = [
            {"term": t, "weight": w, "shares": [vector.get(t, 0.0) / n for vector, n in zip(self.vectors, norms, strict=True)]}
            for t, w in self.weights.items()
        ]
        parsed = F.from_json(F.lit(json.dumps(rows)), "array<struct<term:string,weight:double,shares:array<double>>>")
        return like.sparkSession.range(1).select(F.inline(parsed))

    def _vector(self, line: Column) -> Column:
        """Each term's weight times its number in the line; equal terms stand together, so a long line costs its length."""
        weights = F.create_map(*(F.lit(x) for pair in self.weights.items() for x in pair))

        def entry(start: Column, i: Column) -> Column:
            term = F.get(line["terms"], start)
            times = F.coalesce(F.get(line["starts"], i + 1), F.size(line["terms"])) - start
            return F.struct(term, times * F.coalesce(weights[term], F.lit(self.rarest)))

        return F.map_from_entries(F.transform(line["starts"], entry))

    def _best(self, line: Column) -> Column:
        options = []
        for name, vector in zip(self.names, self.vectors, strict=True):
            length = math.sqrt(sum(w * w for w in vector.values()))
            product = sum((F.coalesce(line["vector"][t], F.lit(0.0)) * w for t, w in vector.items()), F.lit(0.0))
            options.append(F.struct((-product / (line["norm"] * length)).alias("distance"), F.lit(name).alias("license")))
        return F.array_min(F.array(*options))


def _with_starts(terms: Column) -> Column:
    """Ordered terms and the places where another one begins."""
    places = F.transform(terms, lambda term, i: F.when(~term.eqNullSafe(F.get(terms, i - 1)), i))
    return F.struct(terms.alias("terms"), F.filter(places, lambda place: place.isNotNull()).alias("starts"))


def _with_norm(vector: Column) -> Column:
    squares = F.aggregate(F.map_values(vector), F.lit(0.0), lambda total, w: total + w * w)
    return F.struct(vector.alias("vector"), F.sqrt(squares).alias("norm"))


def _telling(row: dict[str, float], least: float) -> list[str]:
    """Terms of which a line must have one to reach ``least``: the rest together weigh too little.

    Short words, which are common in prose, go to the rest first.
    """
    limit, rest = least**2 * sum(w * w for w in row.values()), 0.0
    ordered = sorted(row, key=lambda t: (len(t), t))
    for i, term in enumerate(ordered):
        rest += row[term] ** 2
        if rest >= limit:
            return ordered[i:]
    return []
