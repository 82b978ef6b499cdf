"""Finding license notices in texts.

Texts are cut into overlapping windows of words. Bands of MinHash values retrieve
the templates that a window may hold, and the exact share of the template's
shingles in the window confirms them. Only built-in functions are used.

The shortest notice has two shingles of a window's fifteen, so one band of a single
value meets with probability 2/15 and one of ``BANDS`` bands with more than 0.9999;
neighbouring windows give further chances.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parlance.llm.columns import let

WINDOW, STEP, BANDS = 16, 8, 72
PART = 9  # words that lie whole in some window wherever they stand
# Word pairs that tell versions and kinds of a license apart.
TELLING = r"[0-9]|^gnu |^attribution |^by "

# What tells a license from others in its notices, headers and full text, by SPDX identifier.
NOTICES = {
    "AGPL-3.0-only": ("GNU Affero General Public License, version 3", "GNU Affero General Public License v3",
                      "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007", "SPDX-License-Identifier: AGPL-3.0"),
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0.", "Apache License, Version 2.0", "Apache License 2.0",
                   "Apache License Version 2.0, January 2004", "www.apache.org/licenses/LICENSE-2.0", "SPDX-License-Identifier: Apache-2.0"),
    "BSD-2-Clause": ("BSD 2-Clause License", "Simplified BSD License", "SPDX-License-Identifier: BSD-2-Clause"),
    "BSD-3-Clause": ("BSD 3-Clause License", "New BSD License", "SPDX-License-Identifier: BSD-3-Clause",
                     "used to endorse or promote products derived from this"),
    "LicenseRef-BSD": ("under the BSD License", "BSD-style license", "Redistribution and use in source and binary forms, with"),
    **{f"CC-{kind.upper()}-{v}": (f"CC {kind} {v}", f"Creative Commons {name} {v}", f"creativecommons.org/licenses/{kind}/{v}")
       for v in ("2.0", "2.5", "3.0", "4.0") for kind, name in {
           "by": "Attribution", "by-sa": "Attribution-ShareAlike", "by-nd": "Attribution-NoDerivatives",
           "by-nc": "Attribution-NonCommercial", "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
           "by-nc-nd": "Attribution-NonCommercial-NoDerivatives"}.items()},
    "CC0-1.0": ("CC0 1.0", "creativecommons.org/publicdomain/zero/1.0"),
    "GPL-2.0-only": ("GNU General Public License, version 2", "GNU General Public License v2", "GNU GPL version 2", "the GNU GPLv2",
                     "GNU GENERAL PUBLIC LICENSE Version 2, June 1991", "SPDX-License-Identifier: GPL-2.0"),
    "GPL-3.0-only": ("GNU General Public License, version 3", "GNU General Public License v3", "GNU GPL version 3", "the GNU GPLv3",
                     "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007", "SPDX-License-Identifier: GPL-3.0"),
    "LicenseRef-GPL": ("terms of the GNU General Public License as published",),
    "LGPL-2.1-only": ("GNU Lesser General Public License, version 2.1", "SPDX-License-Identifier: LGPL-2.1"),
    "LGPL-3.0-only": ("GNU Lesser General Public License, version 3", "SPDX-License-Identifier: LGPL-3.0"),
    "LicenseRef-LGPL": ("terms of the GNU Lesser General Public License as published",),
    "LicenseRef-All-Rights-Reserved": ("All rights reserved.",),
    "MIT": ("Released under the MIT License.", "under the MIT License", "The MIT License", "MIT License Copyright", "SPDX-License-Identifier: MIT",
            "free of charge, to any person obtaining a copy"),
    "MPL-2.0": ("Mozilla Public License, version 2.0", "Mozilla Public License, v. 2.0", "Mozilla Public License 2.0",
                "SPDX-License-Identifier: MPL-2.0"),
}


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0)


def _pairs(ws: Column) -> Column:
    """Neighbouring words and their hash; the word itself if it is alone."""
    return F.transform(F.sequence(F.lit(0), F.greatest(F.size(ws) - 2, F.lit(0))), lambda i: F.struct(
        F.concat_ws(" ", F.get(ws, i), F.get(ws, i + 1)).alias("words"),
        F.xxhash64(F.get(ws, i), F.get(ws, i + 1)).alias("hash")))


def _shingles(ws: Column) -> Column:
    """Distinct hashes of neighbouring word pairs; of the word itself if it is alone."""
    pairs = F.transform(F.sequence(F.lit(0), F.greatest(F.size(ws) - 2, F.lit(0))),
                        lambda i: F.xxhash64(F.get(ws, i), F.get(ws, i + 1)))
    return F.array_distinct(pairs)


def _bands(shingles: Column) -> Column:
    """Each band's number and its smallest shingle under the band's own hash."""
    return F.transform(F.sequence(F.lit(1), F.lit(BANDS)), lambda b: F.struct(
        b.alias("band"), F.array_min(F.transform(shingles, lambda s: F.xxhash64(s, b))).alias("value")))


def scan_licenses(docs: DataFrame, notices: Mapping[str, Sequence[str]] = NOTICES, least: float = 0.8,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per text and license in it: id, license, share (of the notice's shingles), windows.

    ``least`` is the smallest share that counts. Word pairs that tell versions
    and kinds apart must all be there. Notices of up to nine words lie whole in some
    window; longer ones are split into parts, each found by itself, and the best part
    counts. Null and empty texts give no rows; rows with the same
    id and text are one.
    """
    spark = docs.sparkSession
    parts = [(name, " ".join(ws[i:i + PART])) for name, wordings in notices.items() for notice in wordings
             for ws in [re.findall(r"[^\W_]+", notice.lower())] for i in range(0, max(len(ws) - 4, 1) if len(ws) > PART else 1, 5)]
    rows = [F.struct(F.lit(name).alias("license"), F.lit(text).alias("notice")) for name, text in parts]
    templates = (spark.range(1).select(F.inline(F.array(*rows)))
                 .select("license", _words(F.col("notice")).alias("ws"))
                 .select("license", let(F.col("ws"), _shingles).alias("wanted"), F.filter(let(F.col("ws"), _pairs), lambda p: (
                     p["words"].rlike(TELLING))).getField("hash").alias("exact")))
    retrieved = templates.select("license", "wanted", "exact", F.inline(let(F.col("wanted"), _bands)))
    # Up to five words must all be there; longer notices may lack one, so the two longest are asked for.
    rare = sorted({w for _, text in parts for ws in [text.split()]
                   for w in sorted(ws, key=len, reverse=True)[:1 if len(ws) <= 5 else 2]})
    maybe = F.lower(docs[text_col]).rlike(rf"(?<![\p{{L}}\p{{N}}])(?:{'|'.join(rare)})(?![\p{{L}}\p{{N}}])")
    found = docs.where(maybe).select(docs[id_col].alias("id"), _words(docs[text_col]).alias("ws"))
    # Only windows with such a word can hold a notice; each word lies in two windows.
    marked = F.filter(F.transform("ws", lambda w, i: F.when(w.isin(rare), F.floor(i / STEP))), lambda block: block.isNotNull())
    blocks = F.array_distinct(F.concat(marked, F.transform(marked, lambda block: F.greatest(block - 1, F.lit(0).cast("long")))))
    starts = F.transform(blocks, lambda block: (block * STEP + 1).cast("int"))
    windows = (found.select("id", F.explode(F.transform(starts, lambda i: F.struct(
        i.alias("at"), F.slice("ws", i, WINDOW).alias("ws")))).alias("w"))
        .select("id", "w.at", let(F.col("w.ws"), _shingles).alias("held")))
    met = (windows.select("id", "at", "held", F.inline(let(F.col("held"), _bands)))
           .join(F.broadcast(retrieved), ["band", "value"]))
    share = F.size(F.array_intersect("wanted", "held")) / F.size("wanted")
    whole = F.size(F.array_except("exact", "held")) == 0
    return (met.withColumn("share", share).where((F.col("share") >= least) & whole)
            .groupBy(F.col("id").alias(id_col), "license")
            .agg(F.max("share").alias("share"), F.count_distinct("at").alias("windows")))
