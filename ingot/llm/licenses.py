"""Finds licence texts and notices by digest: texts that say the same in other spelling have the same digest.

What is looked up are entire texts: a whole document, each of its paragraphs, over which a notice may be wrapped, and each
line.  The full texts of common licences are in the folder ``license_texts``.
"""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Titles that copies of a full text may have, where it has none of its own.
_TITLES = {
    "MIT": ["MIT License", "The MIT License", "The MIT License (MIT)"],
    "ISC": ["ISC License", "The ISC License", "ISC License (ISC)"],
    "BSD-2-Clause": ["BSD 2-Clause License", "The BSD 2-Clause License", "Simplified BSD License", "BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "The BSD 3-Clause License", "New BSD License", "BSD License"],
    "0BSD": ["BSD Zero Clause License", "Zero-Clause BSD"],
    "Zlib": ["zlib License", "The zlib License"],
}


def _full_texts() -> list[tuple[str, str]]:
    """Every full text by its identifier: with each title, without what follows the terms, and without numbers of list items."""
    found = []
    for path in sorted((Path(__file__).parent / "license_texts").glob("*.txt")):
        text, end = path.read_text(encoding="utf-8"), "END OF TERMS AND CONDITIONS"
        terms = text.partition(end)[0]
        copies = {text, terms, terms + end if terms != text else text}
        for copy in sorted(copies | {re.sub(r"(?m)^\s*\d\.\s", "", copy) for copy in copies}):
            found += [(path.stem, f"{title}\n\n{copy}") for title in ["", *_TITLES.get(path.stem, [])]]
    return found


#: Licence texts and notices by SPDX identifier.
KNOWN = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\");"),
    ("Apache-2.0", "Released under the Apache License, Version 2.0."),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "Licensed under GPL v3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", "Licensed under the GNU General Public License, version 2."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC0-1.0", "Released under CC0 1.0."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
            "files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, "
            "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the "
            "Software is furnished to do so, subject to the following conditions:"),
    *_full_texts(),
]

#: Lines that name an owner, which differ from copy to copy.  A licence's own sentences may begin a line alike, depending on
#: where they are wrapped.
_OWNER_LINES = (r"(?m)^[ \t#*/;-]*(?:copyright:?[ \t]+(?!(?:notices?|licen[cs]es?|laws?|holders?|owners?|ownership|interest|statement|"
                r"disclaimer|resulting|treaty|including|permission|doctrines|are|if|the (?:library|software)|and|or|on|in|is|as|to|for)\b)\S"
                r"|\(c\)(?! (?:you|under)\b)|©|all rights reserved).*$")

#: Equivalent spellings, applied in order to text in lower case without punctuation.
_SPELLINGS = [(r"\blicence", "license"), (r"\blicensed under the terms of\b", "licensed under"), (r"\b(?:version|v) ?(\d)", "$1"),
              (r"\b(\d+) 0\b", "$1"), (r"\bnon commercial\b", "noncommercial"), (r"\bgpl\b", "gnu general public license"),
              (r"\bhttps\b", "http"), (r"\b(?:51 franklin|59 temple|675 mass)\b.{1,60}? usa\b", ""),
              (r"\bneither the names? of .{1,100}? contributors\b", "neither the name of the owner nor the names of its contributors"),
              (r"\b(?:copyright (?:holder|owner)s?|regents|authors?) (and|or) contributors\b", "owner $1 contributors")]


def _plain_lines(text: Column) -> Column:
    """The text's lines without case, punctuation and owners; all those together are the whole text, joined by spaces."""
    return F.transform(F.split(text, "\n"), lambda line: F.trim(F.regexp_replace(F.regexp_replace(F.lower(line), _OWNER_LINES, ""), r"[^\p{L}\p{N}]+", " ")))


def _joined(lines: Column) -> Column:
    return F.array_join(F.filter(lines, lambda line: line != ""), " ")


def _settled(text: Column) -> Column:
    same = text
    for spelling, replacement in _SPELLINGS:
        same = F.regexp_replace(same, spelling, replacement)
    return F.when(F.rlike(text, F.lit("|".join(f"(?:{spelling})" for spelling, _ in _SPELLINGS))), F.trim(same)).otherwise(text)


def _first_word(text: Column) -> Column:
    return F.substring_index(text, " ", 1)


def find_licenses(docs: DataFrame, known: list[tuple[str, str]] = KNOWN) -> DataFrame:
    """Licences of ``docs(doc_id, text)``: one row for each document and licence found in it.

    ``whole`` tells whether the document is nothing but the licence text; ``n_lines`` counts the lines that are, and is 0
    where the text goes over several.
    Documents without a known licence, and null or empty texts, have no row.
    """
    spark = docs.sparkSession
    # A constant list, so small enough to send to every task.
    texts = spark.createDataFrame(known, "license string, text string").select("license", _settled(_joined(_plain_lines(F.col("text")))).alias("text"))
    longest, starts = texts.agg(F.max(F.length("text")), F.collect_set(_first_word(F.col("text")))).first()
    digests = texts.select("license", F.sha2("text", 256).alias("digest")).distinct()

    def digest(unit: Column) -> Column:
        # Spelling is settled only in what begins like a licence; no spelling is longer than the part looked at, and none
        # takes half of a licence away.
        likely = (F.length(unit) <= 2 * (longest or 0)) & _first_word(_settled(F.substring(unit, 1, 200))).isin(starts)
        return F.when(likely, F.sha2(_settled(unit), 256))

    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), _plain_lines(F.col("text").cast("string")).alias("lines"))
    # Lines without a word lie between paragraphs.  A paragraph of one line is looked up as a line.
    paragraphs = F.filter(F.transform(F.split(F.array_join("lines", "\n"), "\n\n+"), lambda part: F.btrim(part, F.lit("\n"))), lambda part: F.contains(part, F.lit("\n")))
    longer = F.concat(F.array(_joined(F.col("lines"))), F.transform(paragraphs, lambda part: F.translate(part, "\n", " ")))
    units = docs.select("doc_id", F.size("lines").alias("n"), F.concat("lines", longer).alias("units"))
    units = units.select("doc_id", "n", F.posexplode("units").alias("place", "unit")).where("unit != ''").select("doc_id", "n", "place", digest(F.col("unit")).alias("digest"))
    found = units.join(F.broadcast(digests), "digest")
    in_line = F.col("place") < F.col("n")
    return found.groupBy("doc_id", "license").agg(F.bool_or(F.col("place") == F.col("n")).alias("whole"), F.count(F.when(in_line, 1)).alias("n_lines"))
