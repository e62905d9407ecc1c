"""Search of texts for licence notices, whole or slightly changed.

A window of text that holds a notice shares most shingles with it. Shingles of
no notice can't help a window match, so they are dropped by a join with the
notices' own shingles before anything is shuffled. Overlapping windows over the
rest get MinHash bands, bands retrieve notices, and the exact share of the
notice's shingles in the window decides. Notices of a single shingle are looked
up as they are.
"""

from __future__ import annotations

from functools import reduce
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.storage import stored

SHINGLE = 5
#: A window and a notice of similarity s share a band with probability 1 - (1 - s ** ROWS) ** BANDS: over 0.9999 from 0.4 on.
BANDS, ROWS = 64, 2
#: Shingles of notices that tasks hold in memory at a time. More are searched for in several passes.
MOST_SHINGLES = 2_000_000

# Marks inside the identifier of an SPDX tag. They are replaced by a letter that no identifier has.
_IN_IDENTIFIER = r"(?<=spdx-license-identifier:\s{0,9}[a-z0-9.+-]{1,60})(?:[.-](?=[a-z0-9])|\+)"

#: Short notices that name a licence, by its identifier in the SPDX list.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "MIT": "Released under the MIT License",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "GPL-3.0-only": "This work is licensed under the GNU General Public License, version 3",
    "GPL-2.0-or-later": "under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "BSD-3-Clause": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
}


#: Other usual wordings and the headers of source files.
WORDINGS = [
    ("LicenseRef-All-Rights-Reserved", "All rights reserved"),
    ("MIT", "under the MIT License"),
    ("MIT", "under the terms of the MIT License"),
    ("MIT", "The MIT License (MIT)"),
    ("MIT", "MIT License Copyright"),
    ("ISC", "under the ISC License"),
    ("ISC", "ISC License Copyright"),
    ("Apache-2.0", "under the Apache License 2.0"),
    ("Apache-2.0", "under the Apache License, Version 2.0"),
    ("Apache-2.0", "under the Apache 2.0 License"),
    ("BSD-2-Clause", "under the BSD 2-Clause License"),
    ("BSD-2-Clause", "under the 2-Clause BSD License"),
    ("BSD-3-Clause", "under the BSD 3-Clause License"),
    ("BSD-3-Clause", "under the 3-Clause BSD License"),
    ("MPL-2.0", "under the Mozilla Public License 2.0"),
    ("MPL-2.0", "under the Mozilla Public License, Version 2.0"),
    ("LicenseRef-Public-Domain", "released into the public domain"),
    ("LicenseRef-Public-Domain", "placed in the public domain"),
    ("CC0-1.0", "CC0 1.0 Universal"),
    *((f"{short}-{version}.0-{which}", f"{start}{name} {tail}") for short, name in (("GPL", "GNU General Public License"), ("LGPL", "GNU Lesser General Public License"), ("AGPL", "GNU Affero General Public License")) for version in (2, 3) if (short, version) not in {("LGPL", 2), ("AGPL", 2)} for which, start, tail in (("or-later", "under the terms of the ", f"as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version"), ("only", "", f"version {version}"), ("only", "", f"v{version}.0"))),
    *((f"{short}-{version}-or-later", f"{name} {number} {tail}") for short, name, versions in (("GPL", "GNU General Public License", ("2.0", "3.0")), ("LGPL", "GNU Lesser General Public License", ("2.1", "3.0")), ("AGPL", "GNU Affero General Public License", ("3.0",))) for version in versions for number in (f"version {version.removesuffix('.0')}", f"v{version}") for tail in ("or later", "or any later version", "or (at your option) any later version")),
    ("LGPL-2.1-or-later", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version"),
    ("LGPL-2.1-only", "GNU Lesser General Public License, version 2.1"),
    *((f"CC-{short}-{version}", f"Creative Commons {name} {version} {where}") for short, name in (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"), ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")) for version, where in (("4.0", "International"), ("3.0", "Unported"))),
    *((f"CC-{kind}-{version}", f"under {the}CC {kind} {version}") for kind in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND") for version in ("4.0", "3.0") for the in ("", "a ", "the ")),
]


def notices(spark: SparkSession) -> DataFrame:
    """``NOTICES``, ``WORDINGS``, the texts in ``licence_texts`` and the SPDX tag of each licence, as ``license_id`` and ``text``."""
    texts = [(f.name.removesuffix(".txt"), f.read_text(encoding="utf-8")) for f in files("shelfwise.llm").joinpath("licence_texts").iterdir() if f.name.endswith(".txt")]
    known = [*NOTICES.items(), *WORDINGS, *texts]
    tags = [(name, f"SPDX-License-Identifier: {name}") for name in sorted({name for name, _ in known}) if not name.startswith("LicenseRef-")]
    return spark.createDataFrame([*known, *tags], "license_id string, text string")


def find_licenses(docs: DataFrame, templates: DataFrame, percent: int = 80) -> DataFrame:
    """The licence notices in each text: at least ``percent`` % of a notice's shingles within one window.

    ``docs`` needs ``doc_id`` and ``text``, ``templates`` needs ``license_id``
    and ``text``; a licence may have several. Words are runs of letters and
    digits, in lower case; a shingle is five of them, or the whole of a shorter
    notice. Returns a row for each document and licence found: ``doc_id``,
    ``license_id``, ``contained`` (the largest share found, 0 to 1) and
    ``first_word`` (where the first window's match begins, from 0).

    Licences share many sentences. If all that a text has of one notice also
    belongs to a larger match of another, only the larger is returned.

    Null texts hold nothing, and templates without words are never found. Rows
    that repeat both id and text give one result.
    """
    runs = templates.select("license_id", F.xxhash64("text").alias("key"), F.inline(_shingles("text", list(range(1, SHINGLE + 1)))))
    by_length = runs.groupBy("license_id", "key", "length").agg(F.sort_array(F.collect_set("shingle")).alias("shingles"))
    known = stored(by_length.groupBy("license_id", "key").agg(F.max(F.struct("length", "shingles")).alias("longest")).select("license_id", "longest.*"), "licence-shingles")
    lengths = sorted(r.length for r in known.select("length").distinct().collect())
    # windows of twice a notice's size, rounded up to a power of two, half overlapping; a single shingle needs no window
    span = F.when(F.size("shingles") == 1, 1).otherwise(F.pow(2, F.ceil(F.log2(F.size("shingles") * 1.25)))).cast("long")
    known = stored(known.select("license_id", "shingles", span.alias("span"), F.xxhash64("license_id", "shingles").alias("notice_id")), "licence-notices")
    wanted = known.select("span", F.explode("shingles").alias("shingle")).distinct()
    passes = -(-wanted.count() // MOST_SHINGLES) or 1

    each = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("key"), F.inline(_shingles("text", lengths)))
    parts = [each.join(F.broadcast(wanted.where(F.pmod("shingle", F.lit(passes)) == k)), "shingle") for k in range(passes)]
    met = parts[0] if passes == 1 else reduce(DataFrame.union, (stored(part, "licence-passes") for part in parts))
    block = F.floor(F.col("at") / F.col("span"))
    windows = met.select("doc_id", "key", "span", "at", "shingle", F.explode(F.when(F.col("span") == 1, F.array(block)).otherwise(F.array(block - 1, block))).alias("window"))
    windows = stored(windows.groupBy("doc_id", "key", "span", "window").agg(F.collect_set("shingle").alias("shingles"), F.min("at").alias("at")), "licence-windows")

    def keys(rows: DataFrame) -> DataFrame:
        return rows.select("*", F.explode(F.when(F.col("span") == 1, F.col("shingles")).otherwise(_bands("shingles"))).alias("band"))

    retrieved = keys(windows).join(keys(known).select("span", "band", "notice_id"), ["span", "band"]).drop("span", "band")
    compared = retrieved.join(known.select("notice_id", "license_id", F.col("shingles").alias("notice")), "notice_id")
    compared = compared.select("doc_id", "key", "notice_id", "license_id", "at", F.array_intersect("shingles", "notice").alias("matched"), F.size("notice").alias("size"))
    found = compared.where(F.size("matched") * 100 >= percent * F.col("size"))
    best = found.groupBy("doc_id", "key", "notice_id", "license_id").agg(F.max_by(F.struct("matched", (F.size("matched") / F.col("size")).alias("contained")), F.size("matched")).alias("best"), F.min("at").alias("at"))
    each = best.groupBy("doc_id", "key").agg(F.collect_list(F.struct("license_id", "at", "best.*")).alias("all"))

    def within_larger(own: Column) -> Column:
        return F.exists("all", lambda x: (x["license_id"] != own["license_id"]) & (F.size(x["matched"]) > F.size(own["matched"])) & (F.size(F.array_except(own["matched"], x["matched"])) == 0))

    kept = each.select("doc_id", "key", F.inline(F.filter("all", lambda own: ~within_larger(own))))
    return kept.groupBy("doc_id", "key", "license_id").agg(F.max("contained").alias("contained"), F.min("at").cast("long").alias("first_word")).drop("key")


def _words(text: str) -> Column:
    lower = F.lower(F.coalesce(text, F.lit("")))
    # The identifier in an SPDX tag is one word, so that no other one starts alike.
    whole = F.when(F.contains(lower, F.lit("spdx-license-identifier")), F.regexp_replace(lower, _IN_IDENTIFIER, "ǀ")).otherwise(lower)
    return F.filter(F.split(whole, r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _shingles(text: str, lengths: list[int]) -> Column:
    """All runs of so many words: ``length``, ``at`` (the first word's place) and ``shingle`` (a hash)."""

    def runs(words: Column, length: int) -> Column:
        starts = F.slice(words, 1, F.greatest(F.size(words) - length + 1, F.lit(0)))
        return F.transform(starts, lambda first, i: F.struct(F.lit(length).alias("length"), i.alias("at"), F.xxhash64(first, *(F.get(words, i + k) for k in range(1, length))).alias("shingle")))

    if not lengths:
        return F.array().cast("array<struct<length: int, at: int, shingle: bigint>>")
    return F.flatten(F.transform(F.array(_words(text)), lambda words: F.concat(*(runs(words, length) for length in lengths))))


def _bands(shingles: str) -> Column:
    """A key for each band: its number and the smallest hashes of its rows."""

    def smallest(seed: Column) -> Column:
        return F.array_min(F.transform(shingles, lambda s: F.xxhash64(s, seed)))

    return F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda band: F.xxhash64(band, *(smallest(band * ROWS + r) for r in range(ROWS))))
