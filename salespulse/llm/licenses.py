"""Finding the licence of each file in a tree of files.

Whole licence files, and the comment blocks, paragraphs and lines that speak of licences, are compared with known texts,
headers and notices by the cosine of their TF-IDF vectors. A file without a notice of its own inherits the licence file of the nearest directory above it.
"""

from __future__ import annotations

from importlib.resources import files as package_files

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salespulse.llm.common import stored

#: Licences by SPDX identifier, and notices that stand for them.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license"),
    ("BSD-3-Clause", "SPDX-License-Identifier: BSD-3-Clause"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "SPDX-License-Identifier: GPL-3.0-or-later"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("Proprietary", "All rights reserved. No part of this work may be reproduced without permission"),
    *(
        (f"CC-{short}-4.0", f"Creative Commons {name} 4.0 International Public License")
        for short, name in {
            "BY": "Attribution",
            "BY-NC": "Attribution-NonCommercial",
            "BY-SA": "Attribution-ShareAlike",
            "BY-ND": "Attribution-NoDerivatives",
            "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
            "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
        }.items()
    ),
    ("Proprietary", "All rights reserved."),
]
#: The last notice also stands beside licences that grant rights, so it counts only in files without another.
RESERVED = len(NOTICES) - 1
#: The years and holder before a reservation are no part of the notice: all from the first mark of copyright on that has
#: no line end or word of a grant after it. The atomic group keeps the search linear on lines with many such marks.
RESERVATION = "all rights reserved"
HOLDER = r"(?is)^((?>.*(?:licen[sc]|released|permi|\n))?+.*?)(?:copyright|\(c\)|©).*$"

CUE = r"(?i)licen[sc]e|\bspdx\b|copyright|all rights reserved|permission is hereby|redistribution and use"
LICENSE_FILE = r"(?i)(^|/)(licen[sc]e|copying)([.-][^/]*)?$"


#: What starts a line of comment, in languages that mark each line.
MARK = r"[ \t]*(?:#|//|--|;|%)"
#: Sizes of the parts of a file that are compared.
LINE, PARAGRAPH, BLOCK, WHOLE = range(4)


def known_texts() -> list[tuple[int, str, str, bool]]:
    """Number, licence and text of all that files are compared with, and whether it is a whole licence.

    Of a header of several paragraphs the first, which names the licence, also stands alone.
    """
    read = lambda folder: {x.name.removesuffix(".txt"): x.read_text("utf-8") for x in sorted((package_files("salespulse.llm") / folder).iterdir(), key=lambda x: x.name)}
    headers, texts = read("license_headers"), read("license_texts")
    # the two texts differ in little but the name
    texts["AGPL-3.0"] = texts["GPL-3.0"].replace("GNU General", "GNU Affero General").replace("GNU GENERAL", "GNU AFFERO GENERAL")
    known = [(*x, False) for x in NOTICES]
    known += [(name, part, False) for name, text in headers.items() for part in dict.fromkeys([text, text.split("\n\n")[0]])]
    known += [(name, text, True) for name, text in texts.items()]
    return [(i, *x) for i, x in enumerate(known)]


def _words(text: str) -> F.Column:
    return F.expr(rf"regexp_extract_all(lower({text}), r'[\p{{L}}\p{{N}}]++(?:[.-][\p{{L}}\p{{N}}]++)*+', 0)")


def notice_parts(files: DataFrame) -> DataFrame:
    """``path, size, line, notice``: the parts of each file that speak of licences, and the line where each starts.

    A block is a comment, or what stands between comments. Lines without letters or digits part its paragraphs. A part
    that is no more than one of a smaller size is left out.
    """
    text = F.regexp_replace("text", r"(?md)^([^\p{L}\p{N}\n]*\n)", "$1\v")
    text = F.regexp_replace(text, rf"(?md)^(\x0B*{MARK}[^\n]*\n)(?!\x0B*{MARK})", "$1\f")
    text = F.regexp_replace(text, rf"(?md)^((?![\x0B\f]*{MARK})[^\n]*\n)(?=\x0B*{MARK})", "$1\f")
    text = F.regexp_replace(text, r"(?md)^(?=[\x0B\f \t]*(?:/\*|<!--))|(?<=\*/\n|-->\n)", "\f")
    # Each line ends with its number, so that parts know where they start. Comments beside code are lines of their own.
    number = lambda i: F.concat(F.lit("\x01"), i.cast("string"))
    beside = r"(?<=[^\s\x0B\f])(?=/\*)|(?<=\*/)(?=[^\n]*\S)"
    lines = F.transform(F.split(text, "\n"), lambda x, i: F.concat(F.regexp_replace(x, F.lit(beside), F.concat(number(i), F.lit("\x0E"))), number(i)))
    numbered = files.where(F.col("text").rlike(CUE)).select("path", F.array_join(lines, "\n").alias("text"))
    parts = lambda size, cut: F.transform(F.split("text", cut), lambda x: F.struct(F.lit(size).alias("size"), x.alias("notice")))
    whole = F.when(F.col("path").rlike(LICENSE_FILE), parts(WHOLE, r"\z")).otherwise(F.array())
    rows = numbered.select("path", F.explode(F.concat(whole, parts(BLOCK, "\f"), parts(PARAGRAPH, "[\f\x0B]"), parts(LINE, "[\n\x0E]"))).alias("part"))
    rows = rows.select("path", "part.*").where(F.col("notice").rlike(CUE))
    written = F.filter(F.split("notice", "\n"), lambda x: x.rlike(r"^[^\x01]*[\p{L}\p{N}]"))
    more = F.when(F.col("size") == PARAGRAPH, F.size(written) > 1)
    more = more.when(F.col("size") == BLOCK, F.col("notice").rlike(r"\x0B[^\x01]*[\p{L}\p{N}]")).otherwise(True)
    line = F.regexp_extract("notice", "\x01([0-9]+)", 1).cast("int").alias("line")
    return rows.where(more).select("path", "size", line, F.regexp_replace("notice", "\x01[0-9]+\x0E?", "").alias("notice"))


def scan_notices(files: DataFrame, least: float = 0.6) -> DataFrame:
    """``path, license, cosine, notice_line``: the notice in each file that is most like a known one, if any is.

    ``files`` has ``path, text``. Document frequencies are those of all lines that speak of licences. Larger parts of a
    file count before smaller ones, as they tell licences apart that share sentences, and of equal cosines the first line
    counts. A bare reservation of all rights counts if there is no other notice.
    """
    part = ["path", "size", "line"]
    pieces = F.split("notice", f"(?i){RESERVATION}")
    before = F.transform(F.slice(pieces, 1, F.size(pieces) - 1), lambda x: F.regexp_replace(x, HOLDER, "$1"))
    notice = F.array_join(F.concat(before, F.slice(pieces, -1, 1)), RESERVATION)
    parts = notice_parts(files).withColumn("notice", notice)
    parts = stored(parts.select(*part, _words("notice").alias("words")), "license-parts")
    lines = parts.where(F.col("size") == LINE)
    terms = parts.select(*part, F.explode("words").alias("word")).groupBy(*part, "word").agg(F.count("*").alias("n"))
    seen = lines.select(F.explode(F.array_distinct("words")).alias("word")).groupBy("word").agg(F.count("*").alias("lines"))
    rarity = (F.log((F.lit(lines.count()) + 2) / (F.coalesce("lines", F.lit(0)) + 1)) + 1).alias("rarity")

    known = files.sparkSession.createDataFrame(known_texts(), "notice int, license string, text string, whole boolean")
    known = known.select("notice", "license", "whole", F.explode(_words("text")).alias("word")).groupBy("notice", "license", "whole", "word").agg(F.count("*").alias("n"))
    known = stored(known.join(seen, "word", "left").select("notice", "license", "whole", "word", (F.col("n") * rarity).alias("weight")).coalesce(1), "license-notices")
    norms = known.groupBy("notice").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"))
    known = known.join(F.broadcast(norms), "notice").select("notice", "license", "whole", "word", (F.col("weight") / F.col("norm")).alias("share"))

    terms = terms.join(seen, "word", "left").select(*part, "word", (F.col("n") * rarity).alias("weight"))
    products = terms.join(F.broadcast(known), "word").where(f"NOT whole OR size = {WHOLE}").groupBy(*part, "notice", "license")
    products = products.agg(F.sum(F.col("weight") * F.col("share")).alias("dot"))
    norms = terms.groupBy(*part).agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"))
    scored = products.join(norms, part).withColumn("cosine", F.round(F.col("dot") / F.col("norm"), 9))
    best = F.max(F.struct((F.col("notice") != RESERVED).alias("grants"), "size", "cosine", (-F.col("line")).alias("above"), (-F.col("notice")).alias("first"), "license"))
    # long texts are alike by their common words alone
    enough = F.when(F.col("size") == LINE, F.lit(least)).otherwise(F.greatest(F.lit(least), F.lit(0.85)))
    found = scored.where(F.col("cosine") >= enough).groupBy("path").agg(best.alias("best"))
    return found.select("path", "best.license", "best.cosine", (-F.col("best.above")).alias("notice_line"))


def scan_licenses(files: DataFrame, least: float = 0.6) -> DataFrame:
    """``path, license, origin, cosine, license_path`` for each path.

    ``origin`` is ``own`` for a notice in the file, ``inherited`` for the licence file ``license_path`` of the nearest
    directory above, and ``none``. Of several licence files in a directory the one most like a known notice counts, then
    the first by name. Rows that repeat a path are one file; a null path is left out, a null text has no notice.
    """
    files = files.where("path IS NOT NULL").select("path", "text")
    found = stored(scan_notices(files, least), "license-found")
    parts = F.split("path", "/")
    folder = lambda depth: F.array_join(F.slice(parts, 1, depth), "/")
    paths = files.select("path").distinct().join(found.drop("notice_line"), "path", "left")
    best = F.max(F.struct("cosine", "license")).alias("best")
    holders = found.where(F.col("path").rlike(LICENSE_FILE)).select(folder(F.size(parts) - 1).alias("folder"), "path", "license", "cosine")
    top = holders.groupBy("folder").agg(best)
    holders = holders.join(top.withColumnRenamed("folder", "_f"), (F.col("folder") == F.col("_f")) & (F.struct("cosine", "license") == F.col("best")))
    holders = stored(holders.groupBy("folder").agg(F.min("path").alias("license_path"), F.first("license").alias("folder_license")), "license-folders")
    above = paths.where("license IS NULL").select("path", F.explode(F.sequence(F.lit(0), F.size(parts) - 1)).alias("depth"), parts.alias("parts"))
    above = above.select("path", "depth", F.expr("array_join(slice(parts, 1, depth), '/')").alias("folder")).join(holders, "folder")
    above = above.groupBy("path").agg(F.max(F.struct("depth", "folder_license", "license_path")).alias("above"))
    origin = F.when(F.col("license").isNotNull(), "own").when(F.col("above").isNotNull(), "inherited").otherwise("none")
    return paths.join(above, "path", "left").select(
        "path", F.coalesce("license", "above.folder_license").alias("license"), origin.alias("origin"), "cosine", "above.license_path"
    )
