"""Licence scan: notices matched to templates by TF-IDF cosine, then inherited down directories.

Notices are whole licence files and their lines, and the paragraphs and lines of
any file that speak of licensing.  Lines are compared with short statements;
whole files and paragraphs also with file headers and full licence texts.
Notices and templates become sparse term vectors, compared by a join on terms.
A file without a licence of its own takes that of the licence file in its
nearest ancestor directory.
"""

from __future__ import annotations

import re
from importlib.resources import files as package_files

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.llm.common import saved

SIMILARITY = 0.5
LICENCE_FILE = r"(?i)^(un)?licen[cs]e|^copying|^notice"
NOTICE_LINE = r"(?i)licen[cs]|copyright|spdx|rights reserved|public domain|permission is hereby|redistribution and use"
# Said beside many licences, so it counts only where no licence is found.
RESERVED = "All-Rights-Reserved"
# What each licence's notices say.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "SPDX-License-Identifier: GPL-3.0"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "This library is licensed under the GNU Lesser General Public License, version 3."),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met"),
    ("MPL-2.0", "This file is subject to the terms of the Mozilla Public License, version 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0."),
    (RESERVED, "All rights reserved."),
]
GNU_HEADER = (
    "This {0} is free software; you can redistribute it and/or modify it under the terms of the GNU {1} as published by "
    "the Free Software Foundation; either version {2} of the License, or (at your option) any later version.")
GNU_WARRANTY = (
    " This {0} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied "
    "warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {1} for more details.")
# What source files say at their top.
HEADERS = [(licence, header.format(*words)) for licence, *words in [
    ("GPL-2.0", "program", "General Public License", "2"),
    ("GPL-3.0", "program", "General Public License", "3"),
    ("LGPL-2.1", "library", "Lesser General Public License", "2.1"),
    ("LGPL-3.0", "library", "Lesser General Public License", "3"),
    ("AGPL-3.0", "program", "Affero General Public License", "3"),
] for header in (GNU_HEADER, GNU_HEADER + GNU_WARRANTY)] + [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
                   "software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR "
                   "CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing "
                   "permissions and limitations under the License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
                "was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
]


def full_texts() -> list[tuple[str, str]]:
    """Name and full text of each licence kept with this package, and of AGPL-3.0.

    AGPL-3.0 is nearly GPL-3.0 under its own name, so its text is made from that one.
    """
    folder = package_files("storepulse.llm") / "licence_texts"
    texts = {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in folder.iterdir()}
    texts["AGPL-3.0"] = re.sub("(?i)(gnu)(?= general public)", r"\1 Affero", texts["GPL-3.0"])
    return sorted(texts.items())


def terms(text: Column) -> Column:
    """Lower-case words and numbers, and each pair of neighbours, so that word order counts."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    ahead = F.slice(words, F.lit(2), F.greatest(F.size(words) - 1, F.lit(0)))
    pairs = F.zip_with(F.slice(words, F.lit(1), F.greatest(F.size(words) - 1, F.lit(0))), ahead,
                       lambda a, b: F.concat_ws(" ", a, b))
    return F.concat(words, pairs)


def parent(path: Column) -> Column:
    """The directory of a path, without its last slash; empty at the top."""
    return F.regexp_replace(path, r"/?[^/]*$", "")


def best_templates(notices: DataFrame, templates: list[tuple[str, str]], similarity: float) -> DataFrame:
    """(notice, licence, similarity): the most similar template's licence for each notice (notice, n, text).

    Weights are one plus the logarithm of the term frequency, so that the common
    words of long texts do not decide, times inverse document frequency over all
    notices, each counted ``n`` times.  Each term that no template has adds one to
    a notice's squared length, as a term that every notice holds.
    """
    spark = notices.sparkSession
    known = spark.createDataFrame([(i, name, text) for i, (name, text) in enumerate(templates)],
                                  "template int, licence string, template_text string")
    known = known.select("template", "licence", F.explode(terms(F.col("template_text"))).alias("term"))
    known = known.groupBy("template", "licence", "term").agg((1 + F.log(F.count("*"))).alias("template_tf"))
    # Only terms that some template has leave their notice's row; the others count there.
    worded = notices.select("notice", "n", terms(F.col("text")).alias("terms"))
    vocabulary = F.broadcast(known.select("term").distinct())
    said = saved(worded.select("notice", "n", F.size("terms").alias("terms_in_all"), F.explode("terms").alias("term"))
                 .join(vocabulary, "term").groupBy("notice", "term")
                 .agg(F.first("n").alias("n"), F.first("terms_in_all").alias("terms_in_all"), F.count("*").alias("tf")))
    total = notices.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("total"))
    # As many rows as templates have terms.
    idf = (known.select("term").distinct().join(said.groupBy("term").agg(F.sum("n").alias("df")), "term", "left")
           .join(F.broadcast(total)).select("term", (F.log((1 + F.col("total")) / (1 + F.coalesce("df", F.lit(0)))) + 1).alias("idf")))
    idf = saved(idf)
    damped = 1 + F.log("tf")
    size = said.join(F.broadcast(idf), "term").groupBy("notice").agg(F.sqrt(
        F.sum(F.pow(damped * F.col("idf"), 2)) + F.first("terms_in_all") - F.sum("tf")).alias("size"))
    weighted = known.join(idf, "term").withColumn("weight", F.col("template_tf") * F.col("idf"))
    template_size = weighted.groupBy("template").agg(F.sqrt(F.sum(F.pow("weight", F.lit(2)))).alias("template_size"))
    weighted = weighted.join(template_size, "template").select(
        "term", "licence", "template", (F.col("weight") * F.col("idf") / F.col("template_size")).alias("weight"))
    dots = (said.join(F.broadcast(weighted), "term").groupBy("notice", "template", "licence")
            .agg(F.sum(damped * F.col("weight")).alias("dot")))
    cosine = dots.join(size, "notice").withColumn("similarity", F.col("dot") / F.col("size"))
    best = F.max(F.struct(F.round("similarity", 9).alias("similarity"), (-F.col("template")).alias("first"), "licence"))
    return cosine.groupBy("notice").agg(best.alias("best")).select(
        "notice", "best.licence", "best.similarity").filter(F.col("similarity") >= similarity)


def scan(files: DataFrame, id_col: str = "doc_id", path_col: str = "path", text_col: str = "text",
         templates: list[tuple[str, str]] = TEMPLATES, similarity: float = SIMILARITY) -> DataFrame:
    """The licence of every file: id, path, licence, similarity, found ('own', 'inherited' or 'none'), licence_dir.

    A licence file is first judged as a whole.  Where that finds nothing, and in
    other files, the most similar paragraph or line counts, then the first
    licence by name; so do several licence files of one directory.  A bare "all
    rights reserved" yields to any licence.  A null text has no notice; a null
    path has no directory and inherits nothing.  Repeated rows are judged each,
    and an empty table gives no rows.
    """
    path, text = F.col(path_col), F.coalesce(F.col(text_col), F.lit(""))
    is_licence = F.coalesce(F.regexp_extract(path, r"[^/]*$", 0).rlike(LICENCE_FILE), F.lit(False))

    def notices_of(kind: str, texts: Column) -> Column:
        return F.transform(texts, lambda x: F.struct(F.lit(kind).alias("kind"), x.alias("text")))

    lines = F.filter(F.split(text, "\n"), lambda x: (is_licence & (F.trim(x) != "")) | x.rlike(NOTICE_LINE))
    # A paragraph of one line is among the lines.
    paragraphs = F.filter(F.split(text, r"\n\s*\n"), lambda x: F.trim(x).contains("\n") & x.rlike(NOTICE_LINE))
    whole = F.filter(F.array(text), lambda x: is_licence & (F.trim(x) != ""))
    said = F.concat(notices_of("whole", whole), notices_of("paragraph", paragraphs), notices_of("line", lines))
    rows = files.select(F.col(id_col).alias("id"), path.alias("path"), is_licence.alias("is_licence"),
                        F.when(is_licence | text.rlike(NOTICE_LINE), said).alias("said"))
    rows = saved(rows.withColumn("row", F.monotonically_increasing_id()))

    # Equal notices are compared once, however many files hold them.
    held = rows.select("row", "path", "is_licence", F.explode("said").alias("said")).select(
        "row", "path", "is_licence", "said.*").withColumn("key", F.unhex(F.sha2("text", 256)))
    notices = saved(held.groupBy("key", (F.col("kind") == "line").alias("is_line"))
                    .agg(F.first("text").alias("text"), F.count("*").alias("n"))
                    .withColumn("notice", F.monotonically_increasing_id()))
    matched = best_templates(notices.filter("is_line"), templates, similarity).unionByName(
        best_templates(notices.filter("not is_line"), templates + HEADERS + full_texts(), similarity))
    matched = matched.join(notices.select("notice", "key", "is_line"), "notice").drop("notice")
    order = F.struct((F.col("licence") == RESERVED).alias("reserved"), (F.col("kind") != "whole").alias("part"),
                     (-F.col("similarity")).alias("order"), "licence")
    own = saved(held.withColumn("is_line", F.col("kind") == "line").join(matched, ["key", "is_line"])
                .groupBy("row", "path", "is_licence").agg(F.min(order).alias("best"))
                .select("row", "path", "is_licence", "best", "best.licence", (-F.col("best.order")).alias("similarity")))

    # One row for each directory and licence; files join their directory's answer.
    granted = (own.filter("is_licence").groupBy(parent(F.col("path")).alias("licence_dir")).agg(F.min("best").alias("best"))
               .select("licence_dir", F.col("best.licence").alias("given"), (-F.col("best.order")).alias("given_similarity")))
    steps = F.split(F.col("dir"), "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.array_join(F.slice(steps, F.lit(1), n), "/"))
    nearest = F.max_by(F.struct("licence_dir", "given", "given_similarity"), F.length("licence_dir")).alias("nearest")
    inherited = (rows.filter("path is not null").select(parent(F.col("path")).alias("dir")).distinct()
                 .select("dir", F.explode(F.array_distinct(above)).alias("licence_dir"))
                 .join(granted, "licence_dir").groupBy("dir").agg(nearest).select("dir", "nearest.*"))
    out = (rows.select("id", "path", "row", parent(F.col("path")).alias("dir"))
           .join(own.select("row", "licence", "similarity"), "row", "left").join(inherited, "dir", "left"))
    has = F.col("licence").isNotNull()
    return out.select(
        F.col("id").alias(id_col), "path", F.coalesce("licence", "given").alias("licence"),
        F.when(has, F.col("similarity")).otherwise(F.col("given_similarity")).alias("similarity"),
        F.when(has, "own").when(F.col("given").isNotNull(), "inherited").otherwise("none").alias("found"),
        F.when(~has, F.col("licence_dir")).alias("licence_dir"))
