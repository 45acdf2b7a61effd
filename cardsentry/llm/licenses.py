"""Licence scans: which licence a file names itself, or inherits from a directory above it.

Lines with a marker word are compared with short licence notices by the cosine
of their TF-IDF weights. Full licence texts and standard file headers are
compared in the same way, as runs of words from a known opening on, so line
breaks and comment signs don't matter. SPDX tags and licences granted by name
inside a longer sentence count too. A file that is nothing but such texts is a
licence file and speaks for its directory; a file without a notice of its own
takes the licence of the nearest directory above that has one. Spark's own
functions do all of it.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.llm.common import written

LEAST_COSINE = 0.6
LEAST_TEXT_COSINE = 0.85
LICENSE_FILE_SHARE = 0.8
#: A line can only match a notice if it has one of these words; every notice has.
MARKERS = r"(?i)licen[sc]e|licensed|copyright|rights reserved|public domain"
NOTICES = {
    "MIT": "Released under the MIT License",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2",
    "LGPL-3.0": "Licensed under the GNU Lesser General Public License, version 3",
    "AGPL-3.0": "Licensed under the GNU Affero General Public License, version 3",
    "BSD-3-Clause": "Licensed under the BSD 3-Clause License",
    "MPL-2.0": "Subject to the terms of the Mozilla Public License, version 2.0",
    "CC-BY-4.0": "Licensed under Creative Commons CC BY 4.0",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC0-1.0": "Released into the public domain under CC0 1.0",
    "Proprietary": "All rights reserved",
}
TEXTS = Path(__file__).parent / "license_texts"
#: Licence, file of its text, and the words that open it. Licences of one family differ in their titles and a few paragraphs only.
FULL_TEXTS = (
    ("MIT", "MIT", "permission is hereby granted free of charge"),
    ("BSD-2-Clause", "BSD-2-Clause", "redistribution and use in source and binary forms"),
    ("BSD-3-Clause", "BSD-3-Clause", "redistribution and use in source and binary forms"),
    ("ISC", "ISC", "permission to use copy modify and"),
    ("Unlicense", "Unlicense", "this is free and unencumbered software"),
    ("Apache-2.0", "Apache-2.0", "apache license version 2.0 january 2004"),
    ("GPL-2.0", "GPL-2", "gnu general public license version 2 june 1991"),
    ("GPL-3.0", "GPL-3", "gnu general public license version 3 29 june 2007"),
    ("AGPL-3.0", "GPL-3", "gnu affero general public license version 3 19 november 2007"),
    ("LGPL-2.1", "LGPL-2.1", "gnu lesser general public license version 2.1 february 1999"),
    ("LGPL-3.0", "LGPL-3", "gnu lesser general public license version 3 29 june 2007"),
    ("MPL-2.0", "MPL-2.0", "mozilla public license version 2.0 1 definitions"),
    ("CC0-1.0", "CC0-1.0", "cc0 1.0 universal"),
    *((f"CC-{short}-4.0", "CC-BY-SA-4.0", f"{title} 4.0 international creative commons corporation") for short, title in (
        ("BY", "attribution"), ("BY-SA", "attribution-sharealike"), ("BY-NC", "attribution-noncommercial"), ("BY-ND", "attribution-noderivatives"),
        ("BY-NC-SA", "attribution-noncommercial-sharealike"), ("BY-NC-ND", "attribution-noncommercial-noderivatives"),
    )),
)
_GNU = "free software you can redistribute it and or modify it under the terms of the gnu {} as published by the free software foundation either version {} of the license or at your option any later version"
#: Licence, opening words and text of the standard headers of source files.
HEADERS = (
    *((name, "free software you can redistribute it", _GNU.format(title, version)) for name, title, version in (
        ("GPL-2.0", "general public license", "2"), ("GPL-3.0", "general public license", "3"), ("AGPL-3.0", "affero general public license", "3"),
        ("LGPL-2.0", "library general public license", "2"), ("LGPL-2.1", "lesser general public license", "2.1"), ("LGPL-3.0", "lesser general public license", "3"),
    )),
    ("Apache-2.0", "licensed under the apache license version 2.0 the license", "licensed under the apache license version 2.0 the license you may not use this file except in compliance with the license"),
    ("MPL-2.0", "this source code form is subject to the terms", "this source code form is subject to the terms of the mozilla public license v 2.0"),
)
SPDX = r"SPDX-License-Identifier:[ \t]*(\(*[A-Za-z0-9][A-Za-z0-9.+\-]*(?:\)* +(?:AND|OR|WITH) +\(*[A-Za-z0-9][A-Za-z0-9.+\-]*)*\)*)"
#: What comes before the name of a licence that is granted within a sentence.
GRANT = r"\b(?:licen[sc]ed|released|distributed|available|provided|published|shared|offered) (?:\S+ ){0,4}?under (?:the |an? )?(?:terms (?:and conditions )?of (?:the )?)?"
_V = r"(?: license)?(?: version| v)? ?v?"
NAMES = {
    "MIT": r"mit licen[sc]e",
    "Apache-2.0": rf"apache{_V}2(?:\.0)?",
    "GPL-3.0": rf"(?:gnu )?(?:gpl|general public){_V}3(?:\.0)?",
    "GPL-2.0": rf"(?:gnu )?(?:gpl|general public){_V}2(?:\.0)?",
    "LGPL-3.0": rf"(?:gnu )?(?:lgpl|lesser general public){_V}3(?:\.0)?",
    "LGPL-2.1": rf"(?:gnu )?(?:lgpl|lesser general public){_V}2\.1",
    "AGPL-3.0": rf"(?:gnu )?(?:agpl|affero general public){_V}3(?:\.0)?",
    "BSD-3-Clause": r"(?:bsd 3-clause|3-clause bsd|new bsd|modified bsd)",
    "BSD-2-Clause": r"(?:bsd 2-clause|2-clause bsd|simplified bsd)",
    "MPL-2.0": rf"(?:mpl|mozilla public){_V}2(?:\.0)?",
    **{f"CC-{kind.upper()}-4.0": rf"(?:creative commons )?cc[ \-]{kind}[ \-]4\.0" for kind in ("by", "by-sa", "by-nc", "by-nd", "by-nc-sa", "by-nc-nd")},
    "CC0-1.0": r"(?:creative commons )?cc0",
}


def _terms(line: Column) -> Column:
    """Lower-case words and version numbers; a full stop or dash at the end isn't part of them."""
    return F.filter(F.transform(F.split(F.lower(line), r"[^a-z0-9.\-]+"), lambda w: F.regexp_replace(w, r"^[.\-]+|[.\-]+$", "")), lambda w: w != "")


def notice_scores(lines: DataFrame) -> DataFrame:
    """(line, license, cosine) for every distinct ``line`` close enough to a notice; the best one each.

    Document frequencies count all distinct lines given and the notices.
    """
    spark = lines.sparkSession
    notices = spark.createDataFrame([(k, v) for k, v in NOTICES.items()], "license string, line string")
    texts = lines.select("line").distinct()
    counted = lambda df, *key: df.select(*key, F.explode(_terms(F.col("line"))).alias("term")).groupBy(*key, "term").agg(F.count("*").alias("tf"))
    own, known = counted(texts, "line"), counted(notices, "license")
    n = texts.count() + len(NOTICES)
    frequency = own.select("term").union(known.select("term")).groupBy("term").agg(F.count("*").alias("df"))
    weight = F.col("tf") * (F.log(F.lit(n + 1) / (F.col("df") + 1)) + 1)
    own = own.join(frequency, "term").withColumn("w", weight)
    known = known.join(frequency, "term").select("license", "term", weight.alias("v"))
    size = lambda df, key, w: df.groupBy(key).agg(F.sqrt(F.sum(F.col(w) * F.col(w))).alias(f"size_{w}"))
    dots = own.join(F.broadcast(known), "term").groupBy("line", "license").agg(F.sum(F.col("w") * F.col("v")).alias("dot"))
    scored = dots.join(size(own, "line", "w"), "line").join(F.broadcast(size(known, "license", "v")), "license")
    scored = scored.select("line", "license", (F.col("dot") / F.col("size_w") / F.col("size_v")).alias("cosine")).where(F.col("cosine") >= LEAST_COSINE)
    return scored.groupBy("line").agg(F.max_by("license", F.struct("cosine", "license")).alias("license"), F.max("cosine").alias("cosine"))


#: Everything between words, but not a single full stop or dash inside one.
_BETWEEN_WORDS = r"(?![.\-][a-z0-9])[^a-z0-9]+|^[.\-]"


def _templates() -> list[tuple[str, str, Counter]]:
    """(license, opening words, word counts from there on) of all full texts and headers."""
    texts = []
    for name, file, opening in FULL_TEXTS:
        words = re.sub(_BETWEEN_WORDS, " ", (TEXTS / f"{file}.txt").read_text().lower()).strip()
        own = next(o for _, f, o in FULL_TEXTS if f == file and o in words)
        texts.append((name, opening, words[words.index(own) :]))
    return [(name, opening, Counter(text.split(" "))) for name, opening, text in (*texts, *HEADERS)]


def passage_scores(passages: DataFrame) -> DataFrame:
    """(passage, license, cosine, n_words) for every distinct ``passage`` close enough to a full text or header; the best one each.

    ``n_words`` counts the words of a full text; it is 0 for a header.
    """
    spark = passages.sparkSession
    templates = _templates()
    frequency = Counter(term for *_, counts in templates for term in counts)
    idf = lambda df: math.log((len(templates) + 1) / (df + 1)) + 1
    heads, terms = [], []
    for k, (name, opening, counts) in enumerate(templates):
        weights = {term: n * idf(frequency[term]) for term, n in counts.items()}
        heads.append((k, name, opening, counts.total(), math.sqrt(sum(v * v for v in weights.values()))))
        terms += [(k, term, v) for term, v in weights.items()]
    heads = spark.createDataFrame(heads, "k int, license string, opening string, n int, size double")
    terms = spark.createDataFrame(terms, "k int, term string, v double")
    rarity = spark.createDataFrame([(term, idf(df)) for term, df in frequency.items()], "term string, idf double")
    pairs = passages.select("passage", "opening").distinct().join(F.broadcast(heads), "opening")
    words = pairs.select("passage", "k", F.explode(F.slice(F.split("passage", " "), 1, F.col("n"))).alias("term")).groupBy("passage", "k", "term").agg(F.count("*").alias("tf"))
    words = words.join(F.broadcast(rarity), "term", "left").join(F.broadcast(terms), ["k", "term"], "left")
    w = F.col("tf") * F.coalesce("idf", F.lit(idf(0)))
    scored = words.groupBy("passage", "k").agg(F.sum(w * F.col("v")).alias("dot"), F.sqrt(F.sum(w * w)).alias("own"), F.sum("tf").alias("n_words")).join(F.broadcast(heads), "k")
    # A header speaks for its own file only, even if nothing else is in it.
    scored = scored.withColumn("n_words", F.when(F.col("k") < len(FULL_TEXTS), F.col("n_words")).otherwise(0))
    scored = scored.withColumn("cosine", F.col("dot") / F.col("own") / F.col("size")).where(F.col("cosine") >= LEAST_TEXT_COSINE)
    best = F.max_by(F.struct("license", "cosine", "n_words"), F.struct("cosine", "license"))
    return scored.groupBy("passage").agg(best.alias("best")).select("passage", "best.*")


def _named(marked: DataFrame) -> DataFrame:
    """(path, license, cosine, rank, share) of the full texts, headers, SPDX tags and grants in ``marked``; ``share`` is the part of the file that full texts make up."""
    words = marked.select("path", "text", F.trim(F.regexp_replace(F.lower("text"), _BETWEEN_WORDS, " ")).alias("words"))
    openings = "|".join(re.escape(o) for o in sorted({o for *_, o in FULL_TEXTS} | {o for _, o, _ in HEADERS}, key=len, reverse=True))
    passages = words.select("path", F.size(F.split("words", " ")).alias("total"), F.explode(F.split("words", rf"(?:^| )(?=(?:{openings})(?: |$))")).alias("passage"))
    passages = passages.withColumn("opening", F.regexp_extract("passage", rf"^({openings})(?: |$)", 1)).where("opening != ''")
    texts = passages.join(passage_scores(passages), "passage").select("path", "license", "cosine", F.lit(2).alias("rank"), (F.col("n_words") / F.col("total")).alias("share"))
    tags = words.select("path", F.explode(F.regexp_extract_all("text", F.lit(SPDX), F.lit(1))).alias("license"), F.lit(1.0).alias("cosine"), F.lit(3).alias("rank"), F.lit(0.0).alias("share"))
    granted = F.array_compact(F.array(*(F.when(F.col("words").rlike(rf"{GRANT}{name}(?![\w.\-])"), F.lit(k)) for k, name in NAMES.items())))
    grants = words.where(F.col("words").rlike(GRANT)).select("path", F.explode(granted).alias("license"), F.lit(1.0).alias("cosine"), F.lit(1).alias("rank"), F.lit(0.0).alias("share"))
    return texts.unionByName(tags).unionByName(grants)


def scan(files: DataFrame) -> DataFrame:
    """All rows of ``path`` with ``license``, ``cosine`` and ``origin`` ('own', 'inherited' or null).

    Needs ``path`` (folders split by '/') and ``text``. Null and empty texts
    have no notice but inherit. Rows that repeat a path share its best match.
    """
    marked = written(files.where(F.col("text").rlike(MARKERS)).select("path", F.length("text").alias("chars"), "text"), "license-candidates")
    found = F.filter(F.split("text", "\n"), lambda line: line.rlike(MARKERS))
    lines = marked.select("path", "chars", F.explode(found).alias("line"))
    # 'All rights reserved' also stands above texts that grant rights, so it counts last.
    rank = F.when(F.col("license") == "Proprietary", 0).otherwise(1)
    notices = lines.join(notice_scores(lines), "line").select("path", "license", "cosine", rank.alias("rank"), ((F.length("line") + 1) / F.col("chars")).alias("share"))
    best = F.struct("rank", "cosine", "license")
    by_rank = notices.unionByName(_named(marked)).groupBy("path", F.greatest("rank", F.lit(1)).alias("kind")).agg(F.max(best).alias("best"), F.sum("share").alias("share"))
    own = by_rank.groupBy("path").agg(F.max("best").alias("best"), (F.max("share") >= LICENSE_FILE_SHARE).alias("is_license_file")).select("path", "best.license", "best.cosine", "is_license_file")
    folder = F.regexp_replace("path", "/?[^/]*$", "")
    folders = own.where("is_license_file").groupBy(folder.alias("folder")).agg(
        F.max_by("license", F.struct("cosine", "license")).alias("folder_license"), F.max("cosine").alias("folder_cosine")
    )
    above = F.split(folder, "/")
    above = F.transform(F.sequence(F.lit(1), F.size(above)), lambda depth: F.struct(depth.alias("depth"), F.array_join(F.slice(above, 1, depth), "/").alias("folder")))
    # Ancestors are joined once for each folder, not for each file.
    nearest = files.select(folder.alias("own_folder"), F.explode(above).alias("a")).distinct().select("own_folder", "a.*").join(folders, "folder").groupBy("own_folder").agg(
        F.max_by("folder_license", "depth").alias("folder_license"), F.max_by("folder_cosine", "depth").alias("folder_cosine")
    )
    joined = files.select("path", folder.alias("own_folder")).join(own, "path", "left").join(nearest, "own_folder", "left")
    return joined.select(
        "path",
        F.coalesce("license", "folder_license").alias("license"),
        F.when(F.col("license").isNotNull(), F.col("cosine")).otherwise(F.col("folder_cosine")).alias("cosine"),
        F.when(F.col("license").isNotNull(), "own").when(F.col("folder_license").isNotNull(), "inherited").alias("origin"),
    )


def scan_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """The licence of every document, filed under its source as folder and its id as name."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    path = F.concat_ws("/", F.coalesce("source", F.lit("unknown")), F.coalesce(F.col("doc_id").cast("string"), F.lit("unknown")))
    found = scan(docs.select(path.alias("path"), "text"))
    return found.select(F.expr("try_cast(substring_index(path, '/', -1) AS bigint)").alias("doc_id"), "path", "license", "cosine", "origin")
