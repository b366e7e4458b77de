"""Licence texts and notices in documents: MinHash bands retrieve templates, shingles verify them.

Windows of two blocks of word shingles, each a block after the last, cover a document. A
template is cut into pieces as long as a block, so some window holds each piece whole. A
window's bands are its least shingle hashes. The least hash of the piece is one of
them unless all bands go to other shingles of the window, which are at most as many: a
piece is missed once in 2**BANDS times, and a text of several pieces hardly ever.
A notice shorter than a block is looked up in windows of one shingle, which never miss.

A retrieved template counts if the document holds 80 % of its distinct shingles. The GNU
licences differ by a word or two, so of these only the ones that the document holds most of count. Texts split
into letters, digits and non-ASCII characters, without regard to case. Null, empty and
shorter texts have no licences. Each row is handled by itself, by built-in expressions.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.tables import let, read

SHINGLE = 5
BLOCK = 16
BANDS = 8
MIN_CONTAINED = 0.8
#: Short and long name, version and date of the GNU licences.
GNU_LICENSES = (
    ("GPL", "General", "2.0", "June 1991"),
    ("GPL", "General", "3.0", "29 June 2007"),
    ("LGPL", "Lesser General", "2.1", "February 1999"),
    ("LGPL", "Lesser General", "3.0", "29 June 2007"),
    ("AGPL", "Affero General", "3.0", "19 November 2007"),
)
#: Usual notices and the wording that marks a licence's full text.
TEMPLATES = {
    "MIT": (
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
        "(the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, "
        "merge, publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0.",),
    **{
        f"{short}-{version}": (
            f"This work is licensed under the GNU {name} Public License, version {version.removesuffix('.0')}.",
            f"GNU {name} Public License Version {version.removesuffix('.0')}, {date}",
            f"you can redistribute it and/or modify it under the terms of the GNU {name} Public License as published by the Free Software "
            f"Foundation, either version {version.removesuffix('.0')} of the License, or (at your option) any later version",
        )
        for short, name, version, date in GNU_LICENSES
    },
    "BSD": ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    "CC-BY-4.0": ("Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License.",),
    "CC-BY-SA-4.0": ("Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",),
    "ISC": ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",),
    "EPL-2.0": ("made available under the terms of the Eclipse Public License 2.0", "made available under the terms of the Eclipse Public License v2.0"),
    "BSL-1.0": ("Distributed under the Boost Software License, Version 1.0.",),
    "Zlib": (
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages "
        "arising from the use of this software.",
    ),
    "CC0-1.0": ("has waived all copyright and related or neighboring rights to this work",),
    "Unlicense": ("This is free and unencumbered software released into the public domain.",),
}


def shingles(text: Column) -> Column:
    """Hashes of all runs of five words, in place order."""
    words = F.array_remove(F.split(F.lower(text), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")
    return let(
        words,
        lambda w: F.transform(
            F.slice(w, 1, F.greatest(F.size(w) - (SHINGLE - 1), F.lit(0))),
            lambda x, i: F.xxhash64(x, *(F.get(w, i + k) for k in range(1, SHINGLE))),
        ),
    )


def _least(found: Column) -> Column:
    """The MinHashes of a set: its ``BANDS`` least shingle hashes."""
    return F.slice(F.sort_array(found), 1, BANDS)


def _pieces(found: Column, size: int) -> Column:
    """Runs of ``size`` shingles, one from the start of each whole block."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(found) - BLOCK + 1, F.lit(1)), F.lit(BLOCK))
    return F.transform(starts, lambda i: F.slice(found, i, F.lit(size)))


def _templates(spark: SparkSession, templates: Mapping[str, Iterable[str]]) -> Column:
    """All templates as one constant: name, shingles, and the keys that retrieve them."""
    rows = spark.createDataFrame([(name, text) for name, texts in templates.items() for text in texts], "name string, text string")
    first_of_each = lambda s: F.transform(_pieces(s, BLOCK), F.array_min)
    keys = let(F.col("shingles"), lambda s: F.when(F.size(s) < BLOCK, _least(s)).otherwise(first_of_each(s)))
    found = rows.select("name", F.array_distinct(shingles(F.col("text"))).alias("shingles")).where(F.size("shingles") > 0)
    longs = lambda values: F.array(*(F.lit(int(x)).cast("long") for x in values))
    return F.array(
        *(
            F.struct(F.lit(r["name"]).alias("license"), longs(r["shingles"]).alias("shingles"), longs(set(r["keys"])).alias("keys"))
            for r in found.withColumn("keys", keys).collect()
        )
    )


def scan(docs: DataFrame, templates: Mapping[str, Iterable[str]] = TEMPLATES, text: str = "text", licenses: str = "licenses") -> DataFrame:
    """All of ``docs`` with the licences that each names or holds, and how much of the template is there.

    ``licenses`` replaces a column of that name.
    """
    known = _templates(docs.sparkSession, templates)
    short = lambda t: F.size(t["shingles"]) < BLOCK
    notices = F.flatten(F.transform(F.filter(known, short), lambda t: t["keys"]))
    texts = F.flatten(F.transform(F.filter(known, lambda t: ~short(t)), lambda t: t["keys"]))
    contained = lambda t, found: F.size(F.array_intersect(t["shingles"], found)) / F.size(t["shingles"])

    def verified(found: Column, hits: Column) -> Column:
        near = F.filter(known, lambda t: F.arrays_overlap(t["keys"], hits))
        measured = F.transform(near, lambda t: F.struct(t["license"].alias("license"), contained(t, found).alias("contained")))
        is_gnu = lambda x: F.contains(x["license"], F.lit("GPL-"))
        most = lambda xs: F.array_max(F.transform(F.filter(xs, is_gnu), lambda x: x["contained"]))
        return let(measured, lambda xs: F.filter(xs, lambda x: (x["contained"] >= MIN_CONTAINED) & (~is_gnu(x) | (x["contained"] == most(xs)))))

    def retrieved(found: Column) -> Column:
        windows = F.flatten(F.transform(_pieces(found, 2 * BLOCK), _least))
        hits = F.array_union(F.array_intersect(found, notices), F.array_intersect(windows, texts))
        return let(hits, lambda x: F.when(F.size(x) > 0, verified(found, x)).otherwise(F.array().cast("array<struct<license:string,contained:double>>")))

    return docs.withColumn(licenses, let(shingles(F.coalesce(F.col(text), F.lit(""))), retrieved))


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licences found in each document."""
    found = scan(read(spark, sf_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.size("licenses").cast("long").alias("n_licenses"), "licenses")
