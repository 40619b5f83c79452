"""Find licence texts and statements in documents.

Known licence texts are templates.  Documents are cut into overlapping windows
about twice as long as a template; MinHash bands retrieve the templates a
window may hold, and the share of the template's five-word shingles that the
window really contains decides.  With 32 bands of one value each, a window that
holds 80% of a template shares a band with it in at least 99.8% of cases.
Some licences differ in a version number or a clause only.  Where such rivals
match the same words, the one that explains more of them is reported.
Everything is expressed in Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.llm.tables import read_documents, stored

SHINGLE_WORDS = 5
BANDS = 32
MIN_CONTAINMENT = 0.8

_BSD_2 = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions "
          "are met: {}Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
          "{}Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
          "documentation and/or other materials provided with the distribution.")
_BSD_3 = _BSD_2 + (" {}Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived "
                   "from this software without specific prior written permission.")
_GNU_LICENSES = (
    ("GPL-1.0", "General Public License", "1"), ("GPL-2.0", "General Public License", "2"), ("GPL-3.0", "General Public License", "3"),
    ("LGPL-2.0", "Library General Public License", "2"), ("LGPL-2.1", "Lesser General Public License", "2.1"),
    ("LGPL-3.0", "Lesser General Public License", "3"), ("AGPL-3.0", "Affero General Public License", "3"),
)
# What follows "This program", "This library" or a name.
_GNU_GRANTS = (
    "licensed under the GNU {name}, version {version}",
    "is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published by the Free Software Foundation, "
    "either version {version} of the License, or (at your option) any later version.",
    "is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published by the Free Software Foundation, "
    "version {version} of the License.",
    "is free software: you can redistribute it and/or modify it under the terms of the GNU {name} version {version} as published by the Free "
    "Software Foundation.",
)
_CC_LICENSES = (
    ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)
_CC_VERSIONS = (("3.0", "Unported"), ("4.0", "International"))

# Licence identifiers with the public wordings that announce or grant them.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with "
     "the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law "
     "or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR "
     "CONDITIONS OF ANY KIND, either express or implied."),
    ("BSD-2-Clause", _BSD_2.format("", "")),
    ("BSD-2-Clause", _BSD_2.format("1. ", "2. ")),
    ("BSD-3-Clause", _BSD_3.format("", "", "")),
    ("BSD-3-Clause", _BSD_3.format("1. ", "2. ", "3. ")),
    *((f"CC-{short}-{version}", f"Licensed under CC {short} {version}") for short, _ in _CC_LICENSES for version, _ in _CC_VERSIONS),
    *((f"CC-{short}-{version}", f"licensed under a Creative Commons {name} {version} {area} License")
      for short, name in _CC_LICENSES for version, area in _CC_VERSIONS),
    ("CC0-1.0", "Licensed under CC0 1.0"),
    ("CC0-1.0", "Creative Commons CC0 1.0 Universal"),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights to"),
    *((license, grant.format(name=name, version=version)) for license, name, version in _GNU_LICENSES for grant in _GNU_GRANTS),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
     "provided that the above copyright notice and this permission notice appear in all copies."),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
     "files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, "
     "merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished "
     "to do so, subject to the following conditions: The above copyright notice and this permission notice shall be included in all "
     "copies or substantial portions of the Software."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
     "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("Unlicense", "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as a "
     "compiled binary, for any purpose, commercial or non-commercial, and by any means."),
)


def _with(value: Column, use) -> Column:
    """``use(value)``, with the value computed once however often ``use`` reads it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def shingle_hashes(text: Column) -> Column:
    """Hashes of all five-word shingles in order; words are runs of letters and digits in lower case."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")

    def hashes(words: Column) -> Column:
        last = F.size(words) - SHINGLE_WORDS + 1
        return F.when(last >= 1, F.transform(F.sequence(F.lit(1), last), lambda i: F.xxhash64(F.slice(words, i, SHINGLE_WORDS)))).otherwise(
            F.array().cast("array<bigint>"))

    return _with(words, hashes)


def _bands(hashes: Column) -> Column:
    """The smallest value of a set of hashes under each of ``BANDS`` hash functions."""
    def smallest(hashes: Column):
        return lambda seed: F.array_min(F.transform(hashes, lambda h: F.xxhash64(seed, h)))

    return _with(hashes, lambda own: F.transform(F.sequence(F.lit(1), F.lit(BANDS)), smallest(own)))


def _span(shingles: Column) -> Column:
    """Windows move by the power of two that a template's shingles fit in, and are twice as long."""
    return F.pow(F.lit(2), F.ceil(F.log2(shingles))).cast("int")


def license_templates(spark: SparkSession, templates=TEMPLATES) -> DataFrame:
    """One row per template: ``template``, ``license``, its shingle hashes ``grams`` and the ``span`` of its windows."""
    rows = spark.createDataFrame([(i, name, text) for i, (name, text) in enumerate(templates)], "template int, license string, text string")
    rows = rows.select("template", "license", F.array_distinct(shingle_hashes(F.col("text"))).alias("grams")).where(F.size("grams") > 0)
    return rows.withColumn("span", _span(F.size("grams")))


def _rivals(fixed: list, min_containment: float) -> dict[int, list[list[int]]]:
    """Per template, the shingles of other licences' templates that hold enough of it to match the same words."""
    sets = {r["template"]: set(r["grams"]) for r in fixed}
    return {
        r["template"]: [o["grams"] for o in fixed if o["license"] != r["license"]
                        and len(sets[r["template"]] & sets[o["template"]]) >= min_containment * len(r["grams"])]
        for r in fixed
    }


def _outdone(nearby: Column, grams: Column, rivals: Column, min_containment: float) -> Column:
    """Whether a rival also matches ``nearby`` and explains all words that the template does, and more.

    If neither explains more, the larger share decides; with equal shares the
    words, such as a version no template has, tell neither, and both are outdone.
    """
    def by(own: Column):
        def beats(rival: Column) -> Column:
            theirs = F.array_intersect(nearby, rival)
            share = F.size(theirs) / F.size(rival)
            more = F.size(F.array_except(theirs, grams)) > 0
            return (share >= min_containment) & (F.size(F.array_except(own, rival)) == 0) & (more | (share >= F.size(own) / F.size(grams)))

        return beats

    return (F.size(rivals) > 0) & _with(F.array_intersect(nearby, grams), lambda own: F.exists(rivals, by(own)))


def find_licenses(docs: DataFrame, templates: DataFrame | None = None, min_containment: float = MIN_CONTAINMENT,
                  doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document and licence found in it.

    Columns: the document's id, ``license``, ``containment`` (the largest share
    of a template's shingles in one window) and ``first_word``, where the first
    such window starts.  Documents without a licence, with a null text or fewer
    than five words give no row; repeated rows are reported once.  Words that
    match several licences count for the one that explains most of them.

    A band value can only be shared where a shingle is, so documents without
    any shingle of a template are left out before windows are cut.
    """
    known = license_templates(docs.sparkSession) if templates is None else templates
    fixed = known.select("template", "license", "grams", "span").collect()  # the templates, a fixed list
    if not fixed:
        return docs.select(F.col(doc_id).alias("doc_id"), F.lit("").alias("license"), F.lit(0.0).alias("containment"), F.lit(0).alias("first_word")).limit(0)
    grams = F.array(*[F.lit(g) for g in sorted({g for r in fixed for g in r["grams"]})])
    rivals = _rivals(fixed, min_containment)
    # How far a rival can reach beyond a window of each span.
    margins = {s: max((len(g) for r in fixed if r["span"] == s for g in rivals[r["template"]]), default=0) for s in {r["span"] for r in fixed}}
    spans = F.array(*[F.struct(F.lit(s).alias("span"), F.lit(m).alias("margin")) for s, m in sorted(margins.items())])
    related = stored(docs.select(F.col(doc_id).alias("doc_id"), shingle_hashes(F.col(text)).alias("hashes")).where(F.arrays_overlap("hashes", grams)))
    starts = F.sequence(F.lit(0), F.size("hashes") - 1, F.col("span"))
    before = F.least("first_word", "margin")
    windows = (
        related.select("*", F.inline(spans)).withColumn("first_word", F.explode(starts))
        .withColumn("window", F.slice("hashes", F.col("first_word") + 1, F.col("span") * 2))
        .where(F.arrays_overlap("window", grams))
        .withColumn("nearby", F.slice("hashes", F.col("first_word") - before + 1, before + F.col("span") * 2 + F.col("margin"))).drop("hashes")
    )
    banded = windows.select("*", F.posexplode(_bands(F.col("window"))).alias("band", "value"))
    rival_rows = docs.sparkSession.createDataFrame(list(rivals.items()), "template int, rivals array<array<bigint>>")
    of_templates = known.join(rival_rows, "template").select(
        "template", "license", "grams", "rivals", "span", F.posexplode(_bands(F.col("grams"))).alias("band", "value"))
    retrieved = banded.join(F.broadcast(of_templates), ["span", "band", "value"])
    share = F.size(F.array_intersect("window", "grams")) / F.size("grams")
    matching = retrieved.withColumn("containment", share).where(F.col("containment") >= min_containment)
    return (
        matching.where(~_outdone(F.col("nearby"), F.col("grams"), F.col("rivals"), min_containment))
        .groupBy("doc_id", "license").agg(F.max("containment").alias("containment"), F.min("first_word").alias("first_word"))
    )


def documents_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences named or granted in all documents."""
    return find_licenses(read_documents(spark, tables_dir))
