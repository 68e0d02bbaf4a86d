"""Licence scan: notices matched to templates, then inherited down the directory tree.

Each line of a text, alone and with the line after it, is compared with short notices, and each block of lines and the
whole text with standard headers and full licence texts, by the cosine of their sparse TF-IDF vectors; document
frequencies of all words come from the whole corpus. A file without a notice of its own takes
the licence of the nearest directory above it that holds a licence file.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candela.llm.shared import cut_lineage, new_shared_folder, text_slices, whole_text

#: Licence identifiers and the short notices and titles that state them.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", "MIT License"),
    ("ISC", "ISC License"),
    ("BSD-2-Clause", "BSD 2-Clause License"),
    ("BSD-3-Clause", "BSD 3-Clause License"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("LGPL-2.1", "GNU Lesser General Public License Version 2.1, February 1999"),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("CC-BY-4.0", "Attribution 4.0 International"),
    ("CC-BY-NC-4.0", "Attribution-NonCommercial 4.0 International"),
    ("CC-BY-SA-4.0", "Attribution-ShareAlike 4.0 International"),
]
APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
License."""
APACHE_COPY = """You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"""
APACHE_REST = """Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""
GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0} as published by
the Free Software Foundation, either version {1} of the License, or (at your option) any later version."""
GNU_REST = """This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0} for more details. You should have
received a copy of the GNU {0} along with this program. If not, see <https://www.gnu.org/licenses/>."""
GNU_KINDS = [
    ("GPL-2.0", "General Public License", "2"),
    ("GPL-3.0", "General Public License", "3"),
    ("AGPL-3.0", "Affero General Public License", "3"),
    ("LGPL-2.1", "Lesser General Public License", "2.1"),
    ("LGPL-3.0", "Lesser General Public License", "3"),
]
#: Standard file headers, whole and as far as they name the licence.
HEADERS = [
    ("Apache-2.0", APACHE),
    ("Apache-2.0", f"{APACHE} {APACHE_COPY}"),
    ("Apache-2.0", f"{APACHE} {APACHE_COPY} {APACHE_REST}"),
    *((name, GNU.format(*kind)) for name, *kind in GNU_KINDS),
    *((name, f"{GNU} {GNU_REST}".format(*kind)) for name, *kind in GNU_KINDS),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
    distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
    documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
    to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
    whom the Software is furnished to do so, subject to the following conditions:"""),
]
TEXTS = Path(__file__).with_name("licence_texts")
LEAST_COSINE = 0.8
LICENCE_FILE = r"(?i)^(licen[sc]e|copying|unlicense)([.-].*)?$"
#: A task passes its word counts on when it holds so many different words.
HELD_WORDS = 500_000
COMMENT = re.compile(r"\s*(?:/?\*|//|#|--|;|%|<!--)")
WORD = re.compile(r"[a-z0-9]+(?:[.-][a-z0-9]+)*")


def words(text: str) -> list[str]:
    return WORD.findall(text.lower())


def long_notices() -> list[tuple[str, str]]:
    """Standard headers and full licence texts."""
    return HEADERS + [(path.stem, path.read_text(encoding="utf-8")) for path in sorted(TEXTS.glob("*.txt"))]


def document_frequencies(docs: DataFrame) -> DataFrame:
    """The number of documents that hold each term; the empty term stands for all documents."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()

        def counts() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(held), pa.string()), pa.array(list(held.values()), pa.int64())], ["term", "n"])

        for batch in batches:
            for _, texts in text_slices(batch):
                for text in texts:
                    held.update(set(words(text)))
                held[""] += len(texts)
                if len(held) > HELD_WORDS:
                    yield counts()
                    held.clear()
        yield counts()

    path = new_shared_folder(docs.sparkSession, "document-frequencies")
    docs.select("text").mapInArrow(count, "term string, n long").groupBy("term").agg(F.sum("n").alias("n")).write.option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.parquet(path)


class Matcher:
    """Compares passages with notices as far as the notices' own words allow.

    The other words of a passage only add to its length, so they don't change which notice is nearest.
    """

    def __init__(self, notices: list[tuple[str, str]], idf: dict[str, float]):
        self.names, self.idf = [name for name, _ in notices], idf
        counts = [Counter(words(notice)) for _, notice in notices]
        self.place = {t: i for i, t in enumerate(self.idf)}
        self.notices = np.array([[c[t] * w for t, w in self.idf.items()] for c in counts])
        self.notices /= np.linalg.norm(self.notices, axis=1, keepdims=True)
        self.telling = set().union(*map(self.needed, self.notices))

    def needed(self, notice: np.ndarray) -> set[str]:
        """The heaviest terms of a notice; without one of them a passage can't reach LEAST_COSINE."""
        terms = list(self.idf)
        order = np.argsort(notice, kind="stable")
        return {terms[i] for i in order[np.cumsum(notice[order] ** 2) >= LEAST_COSINE**2]}

    def nearest(self, passage: list[str]) -> tuple[str, float, float, dict[str, int]] | None:
        """The nearest notice's licence, its product with the passage, the squared length of the passage's known words,
        and its other words; None if the passage is too far from all notices even if those words are in all documents."""
        if self.telling.isdisjoint(passage):
            return None
        counts = Counter(passage)
        known = [t for t in counts if t in self.idf]
        weights = np.array([counts[t] * self.idf[t] for t in known])
        products = self.notices[:, [self.place[t] for t in known]] @ weights
        first, length = int(np.argmax(products >= products.max() * (1 - 1e-12))), float(weights @ weights)
        others = {t: n for t, n in counts.items() if t not in self.idf}
        if products[first] < LEAST_COSINE * math.sqrt(length + sum(n * n for n in others.values())):
            return None
        return self.names[first], float(products[first]), length, others


def best(text: str, short: Matcher, long: Matcher) -> tuple[str | None, float, list[dict]]:
    """The nearest licence and its cosine among passages of known words, and the passages that may be nearer."""
    nearest, waiting = (None, 0.0), []
    lines = text.split("\n")
    spoken = [words(line) for line in lines]
    found = [*map(short.nearest, passages(spoken)), *map(long.nearest, blocks(lines, spoken))]
    for name, product, length, others in filter(None, found):
        if others:
            waiting.append({"name": name, "product": product, "length": length, "others": list(others.items())})
        elif product / math.sqrt(length) > nearest[1] + 1e-12:
            nearest = name, product / math.sqrt(length)
    return *nearest, [w for w in waiting if w["product"] > nearest[1] * math.sqrt(w["length"] + sum(n * n for _, n in w["others"]))]


def passages(spoken: list[list[str]]) -> Iterator[list[str]]:
    """Each line with words, alone and with the next such line."""
    spoken = [line for line in spoken if line]
    for line, after in zip(spoken, [*spoken[1:], []]):
        yield line
        if after:
            yield line + after


def blocks(lines: list[str], spoken: list[list[str]]) -> Iterator[list[str]]:
    """The whole text, its runs of comment lines or of other lines between blank ones, and their paragraphs."""
    whole = [w for line in spoken for w in line]
    yield whole
    for _, run in groupby(range(len(lines)), lambda i: bool(lines[i].strip()) and 1 + bool(COMMENT.match(lines[i]))):
        run = [spoken[i] for i in run]
        block = [w for line in run for w in line]
        if block and len(block) < len(whole):
            yield block
        paragraphs = [[w for line in part for w in line] for some, part in groupby(run, bool) if some]
        if len(paragraphs) > 1:
            yield from paragraphs


def folder(path: Column) -> Column:
    """The path without its last part; empty at the top."""
    return F.regexp_replace(path, "/?[^/]*$", "")


def scan_licences(files: DataFrame, notices: list[tuple[str, str]] = NOTICES, texts: list[tuple[str, str]] | None = None) -> DataFrame:
    """Each file (doc_id, path, text) with its licence: doc_id, path, own, cosine, licence, declared_in.

    ``own`` is the licence of the file's own notice and ``cosine`` its nearness, null and 0 without one. ``licence`` is
    the own one or else that of the nearest directory, the file's own first, with a licence file that has a notice; of
    several there the nearest notice counts, then the first path. ``declared_in`` is the directory it came from, null
    for the file's own. ``notices`` are compared with lines, ``texts`` (by default ``long_notices()``) with blocks and
    whole texts. A null text counts as empty; a null path lies in no directory. Repeated rows are scanned each.
    """
    long = long_notices() if texts is None else texts
    known = {t for _, n in notices + long for t in words(n)}
    frequencies = document_frequencies(files)
    terms = files.sparkSession.createDataFrame([(t,) for t in ["", *known]], "term string")
    held = {r[0]: r[1] for r in frequencies.join(F.broadcast(terms), "term").select("term", "n").collect()}
    size = held.pop("", 0)
    idf = {t: math.log((size + 1) / (held.get(t, 0) + 1)) + 1 for t in sorted(known)}

    def match(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matchers = Matcher(notices, idf), Matcher(long, idf)
        kind = pa.list_(pa.struct([("name", pa.string()), ("product", pa.float64()), ("length", pa.float64()), ("others", pa.map_(pa.string(), pa.int64()))]))
        for batch in batches:
            for rows, texts in text_slices(batch):
                own, cosine, waiting = zip(*(best(t, *matchers) for t in texts))
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), rows.column("path"), pa.array(own, pa.string()), pa.array(cosine, pa.float64()), pa.array(waiting, kind)], ["doc_id", "path", "own", "cosine", "waiting"])

    rows = files.select(F.col("doc_id").cast("bigint").alias("doc_id"), "path", whole_text().alias("text"))
    matched = rows.mapInArrow(match, "doc_id long, path string, own string, cosine double, waiting array<struct<name string, product double, length double, others map<string,long>>>")
    matched = cut_lineage(matched.withColumn("row", F.monotonically_increasing_id()))

    # Passages with words outside the notices get their cosine once those words' frequencies are joined.
    waiting = matched.select("row", F.posexplode("waiting").alias("nth", "at")).select("row", "nth", "at.name", "at.product", "at.length", F.explode("at.others").alias("term", "times"))
    weight = F.col("times") * (F.log((size + 1) / (F.col("n") + 1)) + 1)
    lengths = waiting.join(frequencies, "term").groupBy("row", "nth", "name", "product", "length").agg(F.sum(weight * weight).alias("more"))
    nearer = lengths.select("row", "nth", "name", (F.col("product") / F.sqrt(F.col("length") + F.col("more"))).alias("near")).where(F.col("near") >= LEAST_COSINE)
    nearer = nearer.groupBy("row").agg(F.min(F.struct(-F.col("near"), "nth", "name", "near")).alias("first")).select("row", "first.name", "first.near")
    better = F.coalesce(F.col("near") > F.col("cosine"), F.lit(False))
    scanned = matched.join(nearer, "row", "left").select("doc_id", "path", F.when(better, F.col("name")).otherwise(F.col("own")).alias("own"), F.when(better, F.col("near")).otherwise(F.col("cosine")).alias("cosine"))
    scanned = cut_lineage(scanned.withColumn("folder", folder(F.col("path"))))

    declared = scanned.where(F.col("own").isNotNull() & F.regexp_extract("path", "[^/]*$", 0).rlike(LICENCE_FILE))
    declared = declared.groupBy(F.col("folder").alias("above")).agg(F.min(F.struct(-F.col("cosine"), "path", "own")).alias("first")).select("above", F.col("first.own").alias("inherited"))
    # Directories, not files, are joined with all that lie above them.
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    folders = scanned.where("folder is not null").select("folder").distinct().select("folder", F.explode(F.array_distinct(above)).alias("above"))
    nearest = folders.join(declared, "above").groupBy("folder").agg(F.max(F.struct(F.length("above"), "above", "inherited")).alias("at"))
    joined = scanned.join(nearest, "folder", "left")
    return joined.select("doc_id", "path", "own", "cosine", F.coalesce("own", "at.inherited").alias("licence"), F.when(F.col("own").isNull(), F.col("at.above")).alias("declared_in"))
