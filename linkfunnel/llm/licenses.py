"""License statements in texts, retrieved by MinHash over text windows and verified exactly.

The templates are the usual ways to state a license and the passages of its
full text. A text's 5-word shingles are cut into overlapping windows about as
long as a template. Windows and templates that share the smallest of any of
BANDS hashes meet; a window at half a template's similarity meets it with a
chance over 99.99 %. What meets is verified: the share of the template's
shingles in the text around the window decides.
"""

from __future__ import annotations

import re
from collections import Counter
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

WIDTH = 5
BANDS = 16
OVERLAP = 0.8
# Words of a passage, which then has 32 shingles.
PASSAGE = 36
TEXTS = Path(__file__).parent / "license_texts"
# What texts call each license, by SPDX identifier where there is one.
NAMES = {
    "AGPL-3.0": ["GNU Affero General Public License v3.0", "GNU AGPLv3 license", "AGPL-3.0"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 license", "Apache-2.0"],
    "Artistic-2.0": ["Artistic License 2.0", "Artistic-2.0"],
    "BSD": ["BSD license"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-clause BSD license", "Simplified BSD License", "BSD-2-Clause"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-clause BSD license", "New BSD License", "BSD-3-Clause"],
    "BSL-1.0": ["Boost Software License, Version 1.0", "Boost Software License 1.0", "BSL-1.0"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-NC-ND-4.0": ["CC BY-NC-ND 4.0", "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License"],
    "CC-BY-NC-SA-4.0": ["CC BY-NC-SA 4.0", "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"],
    "CC-BY-ND-4.0": ["CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal"],
    "EPL-1.0": ["Eclipse Public License v1.0", "Eclipse Public License 1.0", "EPL-1.0"],
    "EPL-2.0": ["Eclipse Public License v2.0", "Eclipse Public License 2.0", "EPL-2.0"],
    "GFDL-1.3": ["GNU Free Documentation License, Version 1.3", "GFDL-1.3"],
    "GPL": ["GNU General Public License", "GNU GPL license"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU General Public License v2.0", "GPLv2 license", "GPL-2.0"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU General Public License v3.0", "GPLv3 license", "GPL-3.0"],
    "ISC": ["ISC License", "ISC"],
    "LGPL": ["GNU Lesser General Public License"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1", "GNU Lesser General Public License v2.1", "LGPL-2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "GNU Lesser General Public License v3.0", "LGPL-3.0"],
    "MIT": ["MIT License", "MIT"],
    "MPL-1.1": ["Mozilla Public License, version 1.1", "Mozilla Public License 1.1", "MPL-1.1"],
    "MPL-2.0": ["Mozilla Public License, v. 2.0", "Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "MPL-2.0"],
    "Unlicense": ["Unlicense license", "Unlicense"],
    "Zlib": ["zlib License", "Zlib"],
}
PHRASES = [
    "licensed under {}",
    "licensed under a {}",
    "licensed under the {}",
    "released under the {}",
    "distributed under the {}",
    "available under the {}",
    "under the terms of the {}",
    "subject to the terms of the {}",
    "SPDX-License-Identifier: {}",
]
# The notice that the GNU licenses ask for, with name and version.
GNU_NOTICE = "under the terms of the GNU {} as published by the Free Software Foundation, either version {} of the License"
GNU_NAMES = {
    "AGPL-3.0": ("Affero General Public License", "3"),
    "GPL-2.0": ("General Public License", "2"),
    "GPL-3.0": ("General Public License", "3"),
    "LGPL-2.1": ("Lesser General Public License", "2.1"),
    "LGPL-3.0": ("Lesser General Public License", "3"),
}
# First sentences that are often quoted without the rest.
OPENINGS = {
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted",
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
    " documentation files",
}
# A passage or statement counts only if these words are in so many of its shingles that no near copy can lack them all.
LEGAL_WORDS = {
    "commons", "copyright", "disclaimer", "hereby", "liable", "license", "licensed", "licensee", "licenses", "licensor",
    "merchantability", "redistribution", "redistributions", "spdx", "sublicense", "warranties", "warranty",
}


def template_words(text: str) -> list[str]:
    return re.sub(r"[^a-z0-9]+", " ", text.lower().replace("identifier:", "identifier is")).split()


def text_words(text: Column) -> Column:
    """The words of a text as ``template_words`` gives them; one-word SPDX lines thereby have five words."""
    named = F.replace(F.lower(text), F.lit("identifier:"), F.lit("identifier is"))
    return F.split(F.trim(F.regexp_replace(named, "[^a-z0-9]+", " ")), " ")


def runs(words: list[str]) -> list[tuple[str, ...]]:
    return [tuple(words[i : i + WIDTH]) for i in range(max(1, len(words) - WIDTH + 1))]


def is_legal(parts: list[tuple[str, ...]]) -> bool:
    return sum(LEGAL_WORDS.isdisjoint(run) for run in parts) < OVERLAP * len(parts)


def passages(texts: dict[str, str]) -> dict[str, list[str]]:
    """Full license texts cut into passages, without those that are mostly in another license too."""
    words = {name: template_words(text) for name, text in texts.items()}
    holders = Counter(run for found in words.values() for run in set(runs(found)))
    chosen: dict[str, list[str]] = {}
    for name, found in words.items():
        for i in range(0, len(found) - PASSAGE + 1, PASSAGE):
            part = runs(found[i : i + PASSAGE])
            own = sum(holders[run] == 1 for run in part)
            if 2 * own > len(part) and is_legal(part):
                chosen.setdefault(name, []).append(" ".join(found[i : i + PASSAGE]))
    return chosen


def standard_templates() -> dict[str, list[str]]:
    """Statements, notices and passages of the common licenses."""
    found = passages({path.stem: path.read_text() for path in sorted(TEXTS.glob("*.txt"))})
    for license, names in NAMES.items():
        stated = [template_words(phrase.format(name)) for phrase in PHRASES for name in names]
        found.setdefault(license, []).extend(" ".join(words) for words in stated if len(words) >= WIDTH and is_legal(runs(words)))
    for license, (name, version) in GNU_NAMES.items():
        found[license].append(GNU_NOTICE.format(name, version))
    for license, sentence in OPENINGS.items():
        found[license].append(sentence)
    return found


def anchors(templates: dict[str, list[str]], overlap: float) -> list[str]:
    """Words of which every text that holds ``overlap`` of a template's shingles has at least one."""
    chosen = set(LEGAL_WORDS)
    for text in (text for texts in templates.values() for text in texts):
        words = template_words(text)
        parts = [set(run) for run in runs(words)]
        # Long words are rarer in other texts.
        for word in sorted(set(words), key=lambda w: (w not in chosen, -len(w), w)):
            if sum(not part & chosen for part in parts) < overlap * len(parts):
                break
            chosen.add(word)
    return sorted(chosen)


def shingle_array(words: Column) -> Column:
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - WIDTH + 1, F.lit(1)))
    return F.transform(starts, lambda i: F.xxhash64(F.array_join(F.slice(words, i, WIDTH), " ")))


def smallest(shingles: Column) -> Column:
    """The smallest hash of the shingles in each band."""
    return F.array(*(F.array_min(F.transform(shingles, lambda h: F.xxhash64(h, F.lit(b)))) for b in range(BANDS)))


def scan(docs: DataFrame, templates: dict[str, list[str]] | None = None, overlap: float = OVERLAP) -> DataFrame:
    """Find the licenses that each text states.

    ``templates`` maps a license to ways of stating it, five words long or
    more; by default those of the common licenses. Returns one row per document
    and license: the largest share of a template found, and the word position
    of the first place (the colon of an SPDX line counts as a word). Where
    several licenses fit one place, as versions do, the best and longest fit
    counts. Of an SPDX expression only the first license is read. Null and
    empty texts match nothing; rows with equal ``doc_id`` are reported once per
    license; other columns are ignored.
    """
    spark = docs.sparkSession
    templates = standard_templates() if templates is None else templates
    rows = []
    for name, texts in templates.items():
        for words in map(template_words, texts):
            rows.append((name, " ".join(words), 1 << (len(runs(words)) - 1).bit_length()))
    known = spark.createDataFrame(rows, "license string, template string, length int")
    known = known.withColumn("wanted", shingle_array(F.split("template", " ")))
    keys = known.select("license", "wanted", "length", F.posexplode(smallest(F.col("wanted"))).alias("band", "low"))

    named = anchors(templates, overlap)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where(F.col("text").rlike("(?i)" + "|".join(named)))
    texts = texts.select("doc_id", text_words(F.col("text")).alias("words")).withColumn("shingles", shingle_array(F.col("words")))
    lengths = F.explode(F.array(*map(F.lit, sorted({length for _, _, length in rows}))))
    places = texts.withColumn("length", lengths)
    stride = F.greatest(F.floor(F.col("length") / 4), F.lit(1)).cast("int")
    starts = F.sequence(F.lit(1), F.size("shingles"), stride)
    # Only windows around an anchor can hold a template.
    has_anchor = lambda i: F.arrays_overlap(F.slice("words", i, F.col("length") + WIDTH - 1), F.array(*map(F.lit, named)))
    places = places.withColumn("start", F.explode(F.filter(starts, has_anchor)))
    margin = F.greatest(F.col("start") - F.col("length"), F.lit(1))
    places = places.select(
        "doc_id",
        "length",
        margin.alias("margin"),
        F.slice("shingles", margin, 3 * F.col("length")).alias("around"),
        F.posexplode(smallest(F.slice("shingles", F.col("start"), F.col("length")))).alias("band", "low"),
    )
    # The templates are a constant list of about a thousand.
    met = places.join(F.broadcast(keys), ["length", "band", "low"])
    common = F.array_intersect("around", "wanted")
    size = F.size(F.array_distinct("wanted"))
    first = F.col("margin") + F.array_position("around", F.get("common", F.lit(0))) - 1
    found = met.withColumn("common", common).select("doc_id", "license", first.alias("start"), (F.size("common") / size).alias("share"), size.alias("size"))
    found = found.where(F.col("share") >= overlap)
    best = F.rank().over(Window.partitionBy("doc_id", "start").orderBy(F.desc("share"), F.desc("size")))
    found = found.withColumn("best", best).where("best = 1")
    return found.groupBy("doc_id", "license").agg(F.max("share").alias("share"), F.min("start").alias("first_word"))
