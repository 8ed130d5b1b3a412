"""Licences of files, from notices in their text or from the nearest licence file above them.

Lines and paragraphs that speak of a licence, in file headers and in licence files, are
compared with templates by the cosine of their TF-IDF vectors.  A file without a notice of
its own inherits the licence of the nearest directory on its path that has a licence file.
"""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.session import stored

# Titles, grants and header notices of common licences, as published with them.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
                   "with the License. You may obtain a copy of the License at"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            'documentation files (the "Software"), to deal in the Software without restriction, including without limitation the '
            "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
            "persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
                "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("GPL-2.0", "This program is licensed under the GNU General Public License, version 2"),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public "
                "License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3"),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license"),
    ("BSD-3-Clause", "BSD 3-Clause License"),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
                     "products derived from this software without specific prior written permission."),
    ("BSD-2-Clause", "BSD 2-Clause License"),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
                     "the following conditions are met:"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
)

EXTENDED = ("BSD-2-Clause",)
"""Licences whose words also stand in stricter ones; any other licence in the same file counts instead."""

NOTICE = r"(?i)licen[cs]e|permission is hereby granted|redistribution and use in source|neither the name of"
BLANK = r"\n[^\p{L}\p{N}\n]*(?=\n)"
"""Empty lines and those with comment marks only; they part paragraphs."""

LICENSE_FILE = r"(?i)^(licen[cs]e|copying|unlicense)(\.[a-z]+)?$"
MIN_COSINE = 0.7
TERM = r"[a-z0-9]+(?:\.[0-9]+)*"


def template_weights(templates=TEMPLATES) -> tuple[list[tuple], float]:
    """``(term, license, template, weight, idf)`` of unit vectors, and the squared weight of a term that no template has."""
    terms = [Counter(re.findall(TERM, text.lower())) for _, text in templates]
    spread = Counter(t for counts in terms for t in counts)
    idf = {t: 1 + math.log(len(templates) / n) for t, n in spread.items()}
    rows = []
    for k, counts in enumerate(terms):
        norm = math.sqrt(sum((n * idf[t]) ** 2 for t, n in counts.items()))
        rows += [(t, templates[k][0], k, n * idf[t] / norm, idf[t]) for t, n in counts.items()]
    return rows, (1 + math.log(len(templates))) ** 2


def notices(files: DataFrame, templates=TEMPLATES) -> DataFrame:
    """``(line, license, cosine)`` of each different line or paragraph that speaks of a licence and resembles a template."""
    rows, unknown = template_weights(templates)
    weights = F.broadcast(files.sparkSession.createDataFrame(
        rows, "term string, license string, template int, weight double, idf double"))
    # Terms carry a digest of their line, not the line, which may be very long.
    lines = files.select(F.explode(_notices()).alias("line")).distinct().withColumn("id", F.md5("line"))
    terms = (lines.select("id", F.explode(F.regexp_extract_all(F.lower("line"), F.lit(TERM), F.lit(0))).alias("term"))
             .groupBy("id", "term").count())
    idf = F.broadcast(weights.select("term", "idf").distinct())
    sized = terms.join(idf, "term", "left").withColumn(
        "value", F.col("count") * F.coalesce("idf", F.lit(math.sqrt(unknown)))).drop("idf")
    norms = sized.groupBy("id").agg(F.sqrt(F.sum(F.col("value") ** 2)).alias("norm"))
    dots = sized.join(weights, "term").groupBy("id", "template", "license").agg(
        F.sum(F.col("value") * F.col("weight")).alias("dot"))
    best = F.max(F.struct((F.col("dot") / F.col("norm")).alias("cosine"), (-F.col("template")).alias("first"), "license"))
    similar = dots.join(norms, "id").groupBy("id").agg(best.alias("best")).where(F.col("best.cosine") >= MIN_COSINE)
    return lines.join(similar, "id").select("line", "best.license", "best.cosine")


def _notices():
    """Lines and paragraphs of ``text`` that speak of a licence, each once; none for null."""
    speaks = lambda part: F.regexp_like(part, F.lit(NOTICE))
    paragraphs = F.split(F.regexp_replace("text", BLANK, "\n\0"), "\\x00", -1)
    return F.when(speaks(F.col("text")), F.array_distinct(F.transform(F.filter(
        F.concat(F.split("text", "\n", -1), paragraphs), speaks), lambda part: F.btrim(part, F.lit(" \t\r\n")))))


def file_licenses(files: DataFrame, templates=TEMPLATES) -> DataFrame:
    """``doc_id``, ``path``, ``license``, ``cosine`` and ``inherited_from`` of every row of ``files``.

    ``files`` has ``doc_id``, ``path`` (separated by ``/``) and ``text``; further columns are ignored.  The notice with the
    highest cosine decides, then the alphabet.  ``inherited_from`` names the directory whose licence file a file
    without a notice of its own takes its licence from; the licence is null if that file names none that is known.  A file without either, also one with a null
    path or text, has a null licence.  Rows with the same ``doc_id`` and ``path`` are taken as one file and
    get the same result.
    """
    key = ["doc_id", "path"]
    scored = stored(notices(files, templates))
    own = (files.select(*key, F.explode(_notices()).alias("line")).join(scored, "line")
           .groupBy(*key).agg(F.max_by(
               F.struct("license", "cosine"), F.struct(~F.col("license").isin(*EXTENDED), "cosine", "license")).alias("own")))
    own = stored(own.select(F.col("doc_id").alias("own_id"), F.col("path").alias("own_path"), "own"))
    directory = F.regexp_replace("path", r"/?[^/]*$", "")
    granted = (files.where(F.regexp_like(F.element_at(F.split("path", "/"), -1), F.lit(LICENSE_FILE))).select(*key)
               .join(own, files["doc_id"].eqNullSafe(own["own_id"]) & (files["path"] == own["own_path"]), "left")
               .groupBy(directory.alias("above"))
               .agg(F.max_by("own.license", F.struct("own.cosine", "own.license")).alias("granted")))
    parts = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda k: F.array_join(F.slice(parts, 1, k), "/"))
    inherited = stored(
        files.where("path is not null").select(directory.alias("directory")).distinct()
        .select("directory", F.explode(F.array_distinct(above)).alias("above")).join(granted, "above")
        .groupBy("directory").agg(F.max_by(F.struct("above", "granted"), F.length("above")).alias("nearest")))
    rows = files.select(*key, directory.alias("own_directory"))
    return (rows.join(own, rows["doc_id"].eqNullSafe(own["own_id"]) & rows["path"].eqNullSafe(own["own_path"]), "left")
            .join(inherited, F.col("own_directory") == F.col("directory"), "left")
            .select(*key, F.coalesce("own.license", "nearest.granted").alias("license"), "own.cosine",
                    F.when(F.col("own").isNull(), F.col("nearest.above")).alias("inherited_from")))
