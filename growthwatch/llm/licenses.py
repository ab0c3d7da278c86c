"""Licences of pages: notices matched to templates, and inherited from the nearest directory that has one."""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from growthwatch.session import shared_dir

# Notices, standard headers and opening sentences of licence files, by SPDX identifier.
TEMPLATES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        "This project is licensed under the Apache License 2.0",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
    ],
    "MIT": [
        "Released under the MIT License",
        "Licensed under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the Software), to deal in the Software without restriction, "
        "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
        "subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    ],
    "BSD-2-Clause": ["Licensed under the BSD 2-Clause License"],
    "BSD-3-Clause": [
        "Licensed under the BSD 3-Clause License",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    ],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "CC0-1.0": ["Dedicated to the public domain under CC0 1.0", "To the extent possible under law, the author has waived all copyright and related rights to this work"],
}
# Families of licences with the same wording: identifiers with the names that go into it.
GNU = {"GPL-3.0": ("General", 3), "GPL-2.0": ("General", 2), "LGPL-3.0": ("Lesser General", 3), "AGPL-3.0": ("Affero General", 3)}
GNU_WORDINGS = [
    "This work is licensed under the GNU {} Public License, version {}",
    "under the terms of the GNU {} Public License as published by the Free Software Foundation, either version {} of the License",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by the Free Software Foundation, either version {} of the License, "
    "or (at your option) any later version.",
]
CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
TEMPLATES |= {name: [wording.format(*names) for wording in GNU_WORDINGS] for name, names in GNU.items()}
TEMPLATES |= {f"CC-{short}-4.0": [f"Licensed under CC {short} 4.0", f"This work is licensed under a Creative Commons {name} 4.0 International License"] for short, name in CREATIVE_COMMONS.items()}
# The text that both BSD licences open with; the third clause tells them apart.
TEMPLATES["BSD-2-Clause"] += ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"]
TEMPLATES["BSD-3-Clause"] += TEMPLATES["BSD-2-Clause"][-1:]
# Words that tell licences of a family apart, besides version numbers. A notice must have those of its template and no others.
MARKS = ["lesser", "library", "affero", "nc", "sa", "nd", "noncommercial", "sharealike", "noderivatives", "noderivs"]
# Least cosine between a sentence and a template.
SIMILARITY = 0.7
# Names of files that state the licence of their directory.
FILE_NAME = r"(?i)^(un)?licen[cs]e|^copying|^copyright"
# Only sentences with one of these words are compared.
CUE = r"(?i)licen[cs]e|permission|public domain|redistribut|copyright"

# Sentences end at these: two line breaks, the edges of a comment and any tag but those within a line.
INLINE = "a|abbr|acronym|b|bdi|bdo|big|br|cite|code|data|del|dfn|em|font|i|img|ins|kbd|label|mark|nobr|q|s|samp|small|span|strike|strong|sub|sup|time|tt|u|var|wbr"
BREAK = rf"(?i)\n[ \t\r]*\n|(?:<br\b[^>]*>\s*){{2,}}|<!--|-->|<(?!/?(?:{INLINE})\b)[^>]*>"
END = "\u2029"


def sentences(html: Column) -> Column:
    """Sentences of a page and its comments, on one line each; the "v." of a version ends none, and a numbered list starts a new one."""
    text = F.regexp_replace(F.regexp_replace(html, BREAK, END), r"<[^>]*>|\s+", " ")
    return F.transform(F.split(text, rf"(?<=[.!?])(?<!\b[vV]\.) +|(?<=:) +(?=\d+[.)] )|{END}"), lambda s: F.trim(F.regexp_replace(s, " +", " ")))


def terms(text: Column) -> Column:
    """Lower-case words; version numbers stay whole."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}.]+|\.(?!\p{N})"), lambda word: word != "")


def marks(words: Column) -> Column:
    """The version numbers and other words that tell licences apart: "v2.0" and "2" are the same."""
    plain = F.transform(words, lambda word: F.regexp_replace(word, r"^v(?=\d)|(?<=\d)(\.0)+$", ""))
    return F.array_sort(F.array_distinct(F.filter(plain, lambda word: word.rlike(r"^\d{1,2}(\.\d+)*$") | word.isin(MARKS))))


def scan_licenses(pages: DataFrame) -> DataFrame:
    """The licence of each page (page_id, url, html).

    Every sentence of a page is compared with the templates by TF-IDF cosine;
    the best match of SIMILARITY or more is the page's own licence. A sentence
    that names another version or variant than a template does not match it,
    so a licence without a template gives none. A
    page whose title is a notice, or whose file name says so, states the
    licence of its directory. Pages without an own notice inherit from the
    nearest directory above them.

    Returns one row per page: page_id, url, license, score, origin (header,
    directory, or null where there is none) and directory (where an inherited
    licence is stated). A null html has no notice, and a null url no
    directory. Of equal scores the licence with more matching sentences wins, then
    the first identifier. Rows that repeat a
    page are scanned and returned each.
    """
    shared_dir(pages.sparkSession)
    templates = pages.sparkSession.createDataFrame([(name, text) for name, texts in TEMPLATES.items() for text in texts], "license string, template string")
    templates = templates.withColumn("words", F.array_distinct(terms(F.col("template"))))
    vocabulary = sorted({word for row in templates.select("words").collect() for word in row.words})

    address = F.regexp_replace(F.regexp_replace("url", r"^[a-zA-Z]+://(www\.)?", ""), r"[?#].*$", "")
    parts = F.filter(F.split(address, "/"), lambda part: part != "")
    keyed = pages.select(F.monotonically_increasing_id().alias("row"), "page_id", "url", "html", parts.alias("parts"))

    # A word weighs by the share of pages that hold it; words outside the
    # templates weigh as much as the rarest word in them.
    total = pages.count()
    held = keyed.select(F.explode(F.array_intersect(terms(F.col("html")), F.array(*map(F.lit, vocabulary)))).alias("word"))
    frequency = {row.word: row["count"] for row in held.groupBy("word").count().collect()}
    weights = {word: log(1 + (1 + total) / (1 + frequency.get(word, 0))) ** 2 for word in vocabulary}
    weight = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair])
    square = lambda word: F.coalesce(F.try_element_at(weight, word), F.lit(max(weights.values())))
    length = F.sqrt(F.aggregate("words", F.lit(0.0), lambda total, word: total + square(word)))

    title = F.trim(F.regexp_replace(F.regexp_extract("html", r"(?is)<title[^>]*>(.*?)</title>", 1), r"\s+", " "))
    cued = F.array_distinct(F.filter(sentences(F.col("html")), lambda s: s.rlike(CUE)))
    found = keyed.select("row", title.alias("title"), F.explode(cued).alias("sentence"))
    found = found.withColumn("words", F.array_distinct(terms(F.col("sentence")))).withColumns({"length": length, "marks": marks(F.col("words"))})
    notices = templates.withColumn("template_length", length).select("license", "template", "template_length", marks(F.col("words")).alias("template_marks"), F.explode("words").alias("word"))
    common = found.select("row", "title", "sentence", "length", "marks", F.explode("words").alias("word")).join(F.broadcast(notices), "word").where("marks = template_marks")
    cosine = F.sum(square(F.col("word"))) / F.first("length") / F.first("template_length")
    scored = common.groupBy("row", "sentence", "license", "template").agg(cosine.alias("score"), F.first(F.col("title") == F.col("sentence")).alias("titled"))
    scored = scored.where(F.col("score") >= SIMILARITY)
    by_license = scored.groupBy("row", "license").agg(F.max("score").alias("score"), F.count_distinct("sentence").alias("sentences"), F.max("titled").alias("titled"))
    rank = F.struct((-F.round("score", 9)).alias("score"), (-F.col("sentences")).alias("sentences"), "license")
    own = by_license.groupBy("row").agg(F.min(rank).alias("own"), F.max("titled").alias("titled"))

    folder = F.when(F.size("parts") > 1, F.slice("parts", 1, F.size("parts") - 1)).otherwise(F.col("parts"))
    known = keyed.withColumn("folder", folder).join(own, "row", "left").drop("html").checkpoint()
    states = F.col("titled") | F.element_at("parts", -1).rlike(FILE_NAME)
    stated = known.where("size(parts) > 0 and own is not null").where(states).groupBy(F.col("folder").alias("above")).agg(F.min("own").alias("stated"))
    folders = known.where("own is null and size(folder) > 0").select("folder").distinct()
    above = folders.select("folder", F.explode(F.transform(F.sequence(F.lit(1), F.size("folder")), lambda n: F.slice("folder", 1, n))).alias("above"))
    inherited = above.join(stated, "above").groupBy("folder").agg(F.max_by(F.struct("above", "stated"), F.size("above")).alias("nearest"))
    origin = F.when(F.col("own").isNotNull(), "header").when(F.col("nearest").isNotNull(), "directory")
    result = known.join(inherited, "folder", "left").withColumns({"origin": origin, "best": F.coalesce("own", "nearest.stated")})
    directory = F.when(F.col("own").isNull(), F.array_join("nearest.above", "/"))
    return result.select("page_id", "url", F.col("best.license").alias("license"), (-F.col("best.score")).alias("score"), "origin", directory.alias("directory"))
