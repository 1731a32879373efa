"""Find the licence of every file from its own notice or from the nearest licensed directory.

An SPDX identifier names the licence by itself.  Otherwise notices are compared with templates by TF-IDF
cosine.  Wherever a file shares three words in a row with a template, the two are lined up there and the
template is compared with as many words as it has, so line breaks and comment marks inside a notice do
not matter.  Lines that speak of a licence are also compared on their own, for notices in other words.

A licence file (LICENSE, COPYING, UNLICENSE, also with an ending) licenses its directory.  Files without
a notice of their own take the licence of the nearest such ancestor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.llm.tables import settled

#: How licences are called in notices.
NAMES = (
    ("Apache-2.0", "the Apache License, Version 2.0"),
    ("MIT", "the MIT License"),
    ("GPL", "the GNU General Public License"),
    ("LGPL", "the GNU Lesser General Public License"),
    ("LGPL", "the GNU Library General Public License"),
    ("AGPL", "the GNU Affero General Public License"),
    ("BSD", "the BSD License"),
    ("BSD", "a BSD-style license"),
    ("MPL-2.0", "the Mozilla Public License, v. 2.0"),
    ("CC-BY", "CC BY 4.0"),
    ("CC-BY", "the Creative Commons Attribution 4.0 International License"),
    ("CC-BY-SA", "CC BY-SA 4.0"),
    ("CC-BY-SA", "the Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("CC-BY-NC", "CC BY-NC 4.0"),
    ("CC-BY-NC", "the Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("CC0", "CC0 1.0 Universal"),
    ("Unlicense", "the Unlicense"),
    ("ISC", "the ISC License"),
    ("Artistic", "the Artistic License"),
    ("GFDL", "the GNU Free Documentation License"),
    ("MPL-1.1", "the Mozilla Public License, Version 1.1"),
    ("EPL", "the Eclipse Public License"),
)
#: Every name stands in each of these, so that the words around it, which all licences share, weigh next to nothing.
PHRASES = ("Released under {}", "Licensed under {}", "This work is licensed under {}", "under the terms of {}", "Use of this source code is governed by {}")
FREE_SOFTWARE = ("This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by the "
                 "Free Software Foundation; either version {} of the License, or (at your option) any later version.")
#: Standard notices of source files, and how the licences themselves begin.
NOTICES = (
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. '
                   "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
            '(the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, '
            "distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
            "following conditions: The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."),
    ("GPL", FREE_SOFTWARE.format("program", "General Public License", "2")),
    ("GPL", FREE_SOFTWARE.format("program", "General Public License", "3")),
    ("GPL", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("GPL", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("LGPL", FREE_SOFTWARE.format("library", "Library General Public License", "2")),
    ("LGPL", FREE_SOFTWARE.format("library", "Lesser General Public License", "2.1")),
    ("LGPL", FREE_SOFTWARE.format("program", "Lesser General Public License", "3")),
    ("LGPL", "GNU LIBRARY GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("LGPL", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"),
    ("LGPL", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("AGPL", FREE_SOFTWARE.format("program", "Affero General Public License", "3")),
    ("AGPL", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
            "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, "
                "You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("MPL-2.0", "Mozilla Public License Version 2.0 1. Definitions"),
    ("MPL-1.1", "MOZILLA PUBLIC LICENSE Version 1.1 1. Definitions"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above "
            "copyright notice and this permission notice appear in all copies."),
    ("Artistic", "This library is free software; you can redistribute it and/or modify it under the same terms as Perl itself."),
    ("GFDL", "GNU Free Documentation License Version 1.3, 3 November 2008"),
    ("CC-BY", "Creative Commons Attribution 4.0 International Public License"),
    ("CC-BY-SA", "Creative Commons Attribution-ShareAlike 4.0 International Public License"),
    ("CC-BY-NC", "Creative Commons Attribution-NonCommercial 4.0 International Public License"),
    ("CC0", "CC0 1.0 Universal public domain dedication"),
    ("CC0", "Creative Commons Legal Code CC0 1.0 Universal"),
    ("Unlicense", "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, compile, sell, or "
                  "distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means."),
)
TEMPLATES = (*((key, phrase.format(name)) for key, name in NAMES for phrase in PHRASES), *NOTICES)
CUE = r"(?i)licen[sc]e|copyright|redistribut|permission is hereby|public domain|spdx"
SPDX_ID = r"\(*[A-Za-z0-9](?:[A-Za-z0-9.-]*[A-Za-z0-9+])?\)*"
SPDX = rf"(?i)SPDX-License-Identifier:[ \t]*({SPDX_ID}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{SPDX_ID})*)"
#: Licences that are told apart by family and not by version.
SPDX_FAMILY = r"\b([AL]?GPL|BSD|CC0|CC-BY(?:-NC|-SA|-ND)*)-\d[A-Za-z0-9.+-]*"
LICENSE_FILE = r"(?i)(^|/)(un)?(licen[sc]e|copying)([-._][^/]*)?$"


def tokens(text: Column) -> Column:
    """Lower-cased words and version numbers."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}]+|\d+(\.\d+)*"), F.lit(0))


def template_weights(spark: SparkSession, templates=TEMPLATES) -> DataFrame:
    """``template, license, token, weight, idf``: unit TF-IDF vectors of the templates.

    All templates of a licence count as one document, so a word weighs the more the fewer licences use it.
    """
    rows = spark.createDataFrame([(i, *t) for i, t in enumerate(templates)], "template int, license string, text string")
    tf = rows.select("template", "license", F.explode(tokens(F.col("text"))).alias("token")).groupBy("template", "license", "token").agg(F.count("*").alias("tf"))
    idf = tf.groupBy("token").agg(F.log(F.lit(len({t[0] for t in templates}) + 1.0) / F.count_distinct("license")).alias("idf"))
    tf = tf.join(idf, "token").withColumn("w", F.col("tf") * F.col("idf"))
    norm = tf.groupBy("template").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("norm"))
    return tf.join(norm, "template").select("template", "license", "token", "idf", (F.col("w") / F.col("norm")).alias("weight"))


def lined_up(files: DataFrame, templates=TEMPLATES) -> DataFrame:
    """``path, only, words``: the words of ``files(path, text)`` that stand where template ``only`` would.

    A template is laid over a file wherever both have the same three words in a row.
    """
    def triples(words: Column) -> Column:
        places = F.when(F.size(words) >= 3, F.sequence(F.lit(0), F.size(words) - 3)).otherwise(F.array().cast("array<int>"))
        return F.transform(places, lambda i: F.struct(i.alias("at"), F.concat_ws(" ", F.slice(words, i + 1, F.lit(3))).alias("triple")))

    rows = files.sparkSession.createDataFrame([(i, t[1]) for i, t in enumerate(templates)], "only int, text string")
    seeds = rows.withColumn("_words", tokens(F.col("text"))).select("only", F.size("_words").alias("length"), F.inline(triples(F.col("_words"))))
    seeds = seeds.withColumnRenamed("at", "offset")
    known = sorted({r.triple for r in seeds.select("triple").collect()})
    found = files.withColumn("_words", tokens(F.col("text"))).select(
        "path", "_words", F.inline(F.filter(triples(F.col("_words")), lambda t: t.triple.isin(known))))
    start = F.col("at") - F.col("offset")
    return found.join(F.broadcast(seeds), "triple").select(
        "path", "only", F.slice("_words", F.greatest(start, F.lit(0)) + 1, F.col("length") + F.least(start, F.lit(0))).alias("words")).distinct()


def own_licenses(files: DataFrame, at_least: float = 0.5) -> DataFrame:
    """``path, license, score`` of the files with an SPDX identifier or a notice close enough to a template.

    An identifier has score 1 and goes before all notices; an expression of several is kept as it is.  Else
    the best match of a path counts, at equal scores the one with more words, then the alphabetically
    first licence.
    """
    weights = settled(template_weights(files.sparkSession))
    files = files.where(F.col("text").rlike(CUE))
    lines = F.array_distinct(F.filter(F.split("text", r"\r\n|\r|\n"), lambda x: x.rlike(CUE)))
    alone = files.select("path", F.explode(lines).alias("line")).select("path", F.lit(None).cast("int").alias("only"), tokens(F.col("line")).alias("words"))
    parts = alone.distinct().union(lined_up(files)).withColumn("part", F.xxhash64("only", "words"))
    tf = (parts.select("path", "part", "only", F.size("words").alias("length"), F.explode("words").alias("token"))
          .groupBy("path", "part", "only", "length", "token").agg(F.count("*").alias("tf")))
    # A word that no template holds says nothing for or against one, but counts for the length.
    rare = F.lit(weights.agg(F.max("idf")).first()[0] or 1.0)
    idf = weights.select("token", "idf").distinct()
    tf = tf.join(F.broadcast(idf), "token", "left").withColumn("w", F.col("tf") * F.coalesce("idf", rare))
    tf = tf.withColumn("norm", F.sqrt(F.sum(F.col("w") * F.col("w")).over(Window.partitionBy("path", "part"))))
    fits = (tf["token"] == weights["token"]) & (tf["only"].isNull() | (tf["only"] == weights["template"]))
    scored = (tf.join(F.broadcast(weights), fits).groupBy("path", "part", "length", "norm", "template", "license")
              .agg(F.sum(F.col("w") * F.col("weight")).alias("dot"))
              .withColumn("score", F.round(F.col("dot") / F.col("norm"), 6)).where(F.col("score") >= at_least))
    named = files.select("path", F.regexp_extract("text", SPDX, 1).alias("id")).where("id <> ''").select(
        "path", F.lit(0).alias("rank"), F.lit(1.0).alias("score"), F.lit(0).alias("length"), F.regexp_replace("id", SPDX_FAMILY, "$1").alias("license"))
    every = named.union(scored.select("path", F.lit(1), "score", "length", "license"))
    best = every.groupBy("path").agg(F.min(F.struct("rank", -F.col("score"), -F.col("length"), "license", "score")).alias("best"))
    return best.select("path", "best.license", "best.score")


def ancestors(path: Column) -> Column:
    """The directories that hold a path, from the root ('') down, as (depth, directory)."""
    parts = F.split(path, "/")
    return F.transform(F.sequence(F.lit(0), F.size(parts) - 1), lambda i: F.struct(
        i.alias("depth"), F.array_join(F.slice(parts, F.lit(1), i), "/").alias("directory")))


def scan_licenses(files: DataFrame, at_least: float = 0.5) -> DataFrame:
    """``path, license, score, found_in`` for every distinct path of ``files(path, text)``.

    ``found_in`` is ``file`` for an own notice, else the directory that the licence comes from ('' is the
    root); without any licence all three are null.  Null texts have no notice, and rows without a path
    are left out.  Rows with the same path count as one file.  If a directory has several licence files,
    the best match counts.  Other columns are ignored.
    """
    files = files.where("path is not null").select("path", F.coalesce("text", F.lit("")).alias("text"))
    own = settled(own_licenses(files, at_least))
    directory = F.regexp_replace("path", r"/?[^/]*$", "")
    granted = (own.where(F.col("path").rlike(LICENSE_FILE)).groupBy(directory.alias("directory"))
               .agg(F.min(F.struct(-F.col("score"), "license", "score")).alias("g")).select("directory", F.struct("g.license", "g.score").alias("g")))
    rest = files.select("path").distinct().join(own, "path", "left")
    above = (rest.where("license is null").select("path", F.inline(ancestors(F.col("path")))).join(granted, "directory")
             .groupBy("path").agg(F.max(F.struct("depth", "directory", "g")).alias("nearest")))
    return rest.join(above, "path", "left").select(
        "path", F.coalesce("license", "nearest.g.license").alias("license"), F.coalesce("score", "nearest.g.score").alias("score"),
        F.when(F.col("license").isNotNull(), "file").otherwise(F.col("nearest.directory")).alias("found_in"))
