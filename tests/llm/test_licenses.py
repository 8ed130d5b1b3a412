"""Licences of a made-up source tree, and cosines against a plain calculation."""

import math
import re
from collections import Counter

from carelake.llm import licenses as L

SCHEMA = "doc_id long, path string, text string"
GPL_HEADER = """#!/usr/bin/env python
# Copyright (C) 2020 Some Body
#
# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.
#
# This program is distributed in the hope that it will be useful,
# but WITHOUT ANY WARRANTY.

import os
"""
APACHE_HEADER = """/*
 * Copyright 2021 Some Body
 *
 * Licensed under the Apache License, Version 2.0 (the "License");
 * you may not use this file except in compliance with the License.
 * You may obtain a copy of the License at
 *
 *     http://www.apache.org/licenses/LICENSE-2.0
 */
int main;"""
BSD = """Copyright (c) 2019, Some Body

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice.
"""
BSD_3 = BSD + """
3. Neither the name of Some Body nor the names of its contributors may be used
   to endorse or promote products derived from this software without specific
   prior written permission.
"""
MIT = "\n\n".join(text for name, text in L.TEMPLATES if name == "MIT" and "Software" in text)


def result(spark, rows):
    table = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as license", "2 as own_path", "3 as above")
    return {r["doc_id"]: (r["license"], r["inherited_from"]) for r in L.file_licenses(table).collect()}


def test_headers_licence_files_and_inheritance(spark):
    rows = [(1, "a/LICENSE", f"MIT License\n\nCopyright (c) 2020\n\n{MIT}"), (2, "a/x.py", "import os"), (3, "a/gpl.py", GPL_HEADER),
            (4, "a/b/LICENSE", "                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n\n Copyright"),
            (5, "a/b/c/y.py", "x = 1"), (6, "a/c/COPYING", "You may read this on Sundays only."), (7, "a/c/d/z.py", ""),
            (8, "apache.c", APACHE_HEADER), (9, "bsd2/LICENSE.txt", BSD), (10, "bsd3/LICENSE.txt", BSD_3), (11, "bsd3/k.c", None),
            (12, None, "MIT License"), (13, "free.py", "no word about it"), (14, "a/long.txt", "word " * 200_000 + "license"),
            (2, "a/x.py", "import os"), (None, "a/n.py", "x")]
    assert result(spark, rows) == {
        1: ("MIT", None), 2: ("MIT", "a"), 3: ("GPL-3.0", None), 4: ("GPL-3.0", None), 5: ("GPL-3.0", "a/b"), 6: (None, "a/c"),
        7: (None, "a/c"), 8: ("Apache-2.0", None), 9: ("BSD-2-Clause", None), 10: ("BSD-3-Clause", None), 11: ("BSD-3-Clause", "bsd3"),
        12: ("MIT", None), 13: (None, None), 14: ("MIT", "a"), None: ("MIT", "a")}
    assert result(spark, []) == {}


def test_cosines_equal_a_plain_calculation(spark):
    texts = [text for _, text in L.TEMPLATES]
    terms = lambda text: Counter(re.findall(L.TERM, text.lower()))
    held = Counter(t for text in texts for t in terms(text))
    idf = lambda t: 1 + math.log(len(texts) / held.get(t, 1))

    def cosine(a, b):
        a, b = ({t: n * idf(t) for t, n in terms(x).items()} for x in (a, b))
        size = lambda v: math.sqrt(sum(x * x for x in v.values()))
        return sum(x * b.get(t, 0) for t, x in a.items()) / size(a) / size(b)

    lines = ["Released under the MIT license, as is", "The license is the GNU General Public License version 2 or 3", "license " * 9, *texts]
    rows = spark.createDataFrame([(i, "p", text) for i, text in enumerate(lines)], SCHEMA)
    found = {r["line"]: r["cosine"] for r in L.notices(rows).collect()}
    expected = {line: max(cosine(line, t) for t in texts) for line in map(str.strip, lines)}
    expected = {line: c for line, c in expected.items() if c >= L.MIN_COSINE}
    assert found.keys() == expected.keys() and all(abs(found[k] - c) < 1e-9 for k, c in expected.items())
