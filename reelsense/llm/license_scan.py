"""Licence scan: canonical texts looked up by digest.

A text is brought to a canonical form that wording aside does not matter for a
licence: lower case, no punctuation, no copyright lines, one spelling where
British and American English differ, single spaces.  Its digest is joined with
those of known licence texts.  Whole documents are looked up and so is every
line of them, because licence notices mostly stand on a line of their own.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsense.llm.text import once, text_or_empty
from reelsense.sources.tables import read_table

# Names under which licences are cited, by SPDX identifier.
LICENSE_NAMES = {
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache-2.0"),
    "MIT": ("MIT License", "MIT"),
    "BSD-2-Clause": ("BSD 2-Clause License", "BSD-2-Clause", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "BSD-3-Clause", "New BSD License"),
    "GPL-2.0": ("GNU General Public License, version 2", "GNU GPL v2", "GPLv2", "GPL-2.0"),
    "GPL-3.0": ("GNU General Public License, version 3", "GNU GPL v3", "GPLv3", "GPL-3.0"),
    "LGPL-2.1": ("GNU Lesser General Public License, version 2.1", "LGPLv2.1", "LGPL-2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License, version 3", "LGPLv3", "LGPL-3.0"),
    "AGPL-3.0": ("GNU Affero General Public License, version 3", "AGPLv3", "AGPL-3.0"),
    "MPL-2.0": ("Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "MPL-2.0"),
    "CC0-1.0": ("CC0 1.0", "CC0 1.0 Universal", "CC0"),
    "CC-BY-4.0": ("CC BY 4.0", "Creative Commons Attribution 4.0 International License"),
    "CC-BY-SA-4.0": ("CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"),
    "CC-BY-NC-4.0": ("CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"),
    "CC-BY-ND-4.0": ("CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0 International License"),
    "CC-BY-NC-SA-4.0": ("CC BY-NC-SA 4.0",
                        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"),
    "CC-BY-NC-ND-4.0": ("CC BY-NC-ND 4.0",
                        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License"),
}

# How a notice begins; each also occurs with "the" before the name and after "this work is" and the like.
NOTICE_OPENINGS = ("licensed under", "released under", "distributed under", "available under", "published under",
                   "SPDX-License-Identifier:")
NOTICE_SUBJECTS = ("", "this work is", "this file is", "this software is", "this text is", "this document is")

ISC_TEXT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN
AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""

MIT_TEXT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

# Where the terms begin in the texts of the folder ``licenses``; what stands before is a title that copies may lack.
TERMS_BEGIN = {"Apache-2.0": "TERMS AND CONDITIONS FOR USE", "GPL-2.0": "Everyone is permitted",
               "GPL-3.0": "Everyone is permitted", "LGPL-2.1": "Everyone is permitted", "LGPL-3.0": "Everyone is permitted",
               "MPL-2.0": "1. Definitions", "CC0-1.0": "Statement of Purpose", "BSD-2-Clause": "Redistribution and use",
               "BSD-3-Clause": "Redistribution and use", "CC-BY-SA-4.0": "Creative Commons Attribution-ShareAlike 4.0"}
TERMS_END = "END OF TERMS AND CONDITIONS"  # instructions for use may follow

# Lines of the usual file headers that name a licence and its version.
HEADER_LINES = [("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License")'),
                ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
                               "except in compliance with the License."),
                ("MPL-2.0", "License, v. 2.0. If a copy of the MPL was not distributed with this"),
                ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.")]

# After "copyright" or "(c)" at the start of a line, these show that a sentence of the licence goes on there.
PROSE = "holders?|owners?|notices?|licen[cs]es?|laws?|statements?|interests?|rights?|and|or|on|in|is|to|you|if|a|the software"

# Spellings and words that mean the same in licence texts.
SAME_SPELLING = {"licence": "license", "non commercial": "noncommercial", "non infringement": "noninfringement",
                 "sub license": "sublicense", "share alike": "sharealike", "no derivatives": "noderivatives"}


def _full_texts() -> list[tuple[str, str]]:
    """Full licence texts as they are found: with and without a title and instructions for use."""
    found = [(spdx, f"{title}\n{text}") for spdx, text in (("MIT", MIT_TEXT), ("ISC", ISC_TEXT))
             for title in ("", f"{spdx} License", f"The {spdx} License", f"{spdx} License ({spdx})", f"The {spdx} License ({spdx})")]
    for spdx, begin in TERMS_BEGIN.items():
        text = (files("reelsense.llm") / "licenses" / f"{spdx}.txt").read_text("utf-8")
        terms = text[text.index(begin):]
        titled = [text, terms, *(f"{name}\n{terms}" for name in LICENSE_NAMES[spdx])]
        found += [(spdx, t) for t in titled]
        if TERMS_END in text:
            found += [(spdx, t[:t.index(TERMS_END)] + end) for t in titled for end in ("", TERMS_END)]
    return found


def known_license_texts() -> list[tuple[str, str]]:
    """(SPDX identifier, text) of full texts, header lines and every notice made from the openings and names."""
    notices = [(spdx, f"{subject} {opening} {article} {name}")
               for spdx, names in LICENSE_NAMES.items() for name in names for subject in NOTICE_SUBJECTS
               for opening in NOTICE_OPENINGS for article in ("", "the")]
    return [*_full_texts(), *HEADER_LINES, *notices]


def canonical_lines(text: Column) -> Column:
    """The text in canonical form, line breaks kept: lower case, words only, no copyright lines."""
    lower = F.lower(text)
    own = f"(?m)^[^\\p{{L}}\\p{{N}}\\n]*(copyright\\b|\\(c\\)|©)(?! +({PROSE})\\b)[^\\n]*$" + "|^[^\\p{L}\\p{N}\\n]*all rights reserved[^\\n]*$"
    marked = F.contains(lower, F.lit("copyright")) | F.contains(lower, F.lit("(c)")) | F.contains(
        lower, F.lit("©")) | F.contains(lower, F.lit("all rights reserved"))
    words = F.regexp_replace(F.when(marked, F.regexp_replace(lower, own, "")).otherwise(lower),
                             "[^\\p{L}\\p{N}\\n]+", " ")
    for other, usual in SAME_SPELLING.items():
        words = F.replace(words, F.lit(other), F.lit(usual))
    return words


def scan_licenses(docs: DataFrame, known: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence texts found in documents: ``doc_id, license, part, line``.

    ``known`` has ``license, text``.  ``part`` is ``document`` if the whole text is
    the licence (``line`` is null) and ``line`` if that line (from 1) is.  Null and
    empty texts match nothing, repeated rows give repeated results.  Only
    canonical texts as long as a known one can match, so only those are hashed
    and joined; the known texts are a short list and the smaller side of the join.
    """
    spark = docs.sparkSession
    whole = lambda lines: F.trim(F.regexp_replace(lines, "\\s+", " "))
    digests = (known.select("license", whole(canonical_lines(F.col("text"))).alias("canonical"))
               .where("canonical != ''").select("license", F.length("canonical").alias("length"),
                                                F.sha2("canonical", 256).alias("digest")).distinct())
    lengths = [row["length"] for row in digests.select("length").distinct().collect()]
    if not lengths:
        return spark.createDataFrame([], "doc_id long, license string, part string, line int")

    texts = once(docs.select(F.col(id_col).alias("doc_id"), text_or_empty(text_col).alias("text")),
                 canonical=canonical_lines(F.col("text")))
    one = lambda part, line, text: F.struct(F.lit(part).alias("part"), line.cast("int").alias("line"),
                                            text.alias("text"))
    lines = F.filter(F.transform(F.split("canonical", "\n"), lambda t, i: one("line", i + 1, F.trim(t))),
                     lambda p: F.length(p["text"]).isin(lengths))
    # The whole text differs from its only line in nothing but the name of the part.
    parts = texts.select("doc_id", F.inline(F.concat(
        F.array(one("document", F.lit(None), whole(F.col("canonical")))), lines)))
    found = parts.where(F.length("text").isin(lengths)).select(
        "doc_id", "part", "line", F.sha2("text", 256).alias("digest"))
    return found.join(digests, "digest").select("doc_id", "license", "part", "line")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence texts and notices in all documents."""
    known = spark.createDataFrame(known_license_texts(), "license string, text string")
    return scan_licenses(read_table(spark, data_dir, "documents"), known)
