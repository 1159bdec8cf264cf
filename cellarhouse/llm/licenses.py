"""Licence scanning by canonical digest.

A text is brought to a canonical form (case, punctuation, copyright lines and
equivalent spellings no longer matter), digested, and joined with the digests
of known licence texts. Each line is looked up as well, so that a licence
statement inside a longer document is found. The texts are in ``license_texts``.
"""

from __future__ import annotations

import re
from importlib.resources import files
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarhouse.llm.common import documents, join_small, saved

# Spellings that mean the same in a licence.
SAME_WORDS = {
    "licence": "license", "licences": "licenses", "licenced": "licensed", "sub license": "sublicense",
    "non commercial": "noncommercial", "organisation": "organization", "per cent": "percent",
    "merchantibility": "merchantability", "copyright owner": "copyright holder", "favour": "favor",
    "whilst": "while", "wilful": "willful", "gpl": "general public license", "v2": "version 2", "v3": "version 3",
}

# Statements by which a document declares its licence.
STATEMENTS = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Released under CC0 1.0."),
    # Lines of the usual notices in file headers.
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License");'),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'),
    ("MPL-2.0", "License, v. 2.0. If a copy of the MPL was not distributed with this"),
    ("GPL-2.0", "it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or"),
    ("GPL-3.0", "it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or"),
    ("LGPL-3.0", "it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or"),
    ("AGPL-3.0", "it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or"),
    ("LGPL-2.1", "License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."),
]

# Licence texts and the lines that may stand before them, in this order; each may
# be missing. A number says how many such lines the text itself begins with.
FULL_TEXTS: dict[str, int | list[list[str]]] = {
    "Apache-2.0": 3, "GPL-2.0": 2, "GPL-3.0": 2, "LGPL-2.1": 2, "LGPL-3.0": 2, "MPL-1.1": 2, "MPL-2.0": 1, "CC0-1.0": 2, "CC-BY-SA-4.0": 1,
    "MIT": [["MIT License", "The MIT License", "The MIT License (MIT)"], ["All rights reserved."]],
    "ISC": [["ISC License", "The ISC License", "ISC License (ISC)"], ["All rights reserved."]],
    "BSD-2-Clause": [["BSD 2-Clause License", "The 2-Clause BSD License", "BSD License"], ["All rights reserved."]],
    "BSD-3-Clause": [["BSD 3-Clause License", "The 3-Clause BSD License", "BSD License", "New BSD License"], ["All rights reserved."]],
    "Unlicense": [["The Unlicense", "Unlicense"]],
}
# Many copies of a licence stop here, before the advice on how to apply it.
END_OF_TERMS = "END OF TERMS AND CONDITIONS"


def canonical_lines(text: Column) -> Column:
    """The lines of a text in canonical form, without copyright and empty lines."""
    words = F.regexp_replace(F.lower(text), r"(?m)^[\W_&&[^\n]]*(copyright\b|\(c\)|©)[^\n]*(\d{4}|\(c\)|©|all rights reserved)[^\n]*$", "")
    words = F.regexp_replace(F.replace(words, F.lit("&"), F.lit(" and ")), r"[^\p{L}\p{N}\n]+", " ")
    plain = F.filter(F.transform(F.split(words, "\n"), lambda line: F.trim(line)), lambda line: line != "")
    return F.transform(plain, _same_spelling)


def _same_spelling(line: Column) -> Column:
    """Rewrite equivalent spellings, in lines that may speak of a licence."""
    out = F.concat(F.lit(" "), line, F.lit(" "))
    for spelling, usual in SAME_WORDS.items():
        out = F.replace(out, F.lit(f" {spelling} "), F.lit(f" {usual} "))
    return F.when(line.rlike("licen[cs]|copyright|permi|warrant|redistrib|gpl|software|liab"), F.trim(out)).otherwise(line)


def _digest(line: Column) -> Column:
    return F.sha2(line, 256)


def _whole(lines: Column) -> Column:
    """All lines as one, with spellings made the same across line ends as well."""
    return _same_spelling(F.concat_ws(" ", lines))


def _statements(lines: Column) -> Column:
    """The lines that could be a statement, and those that go on in the next one."""
    single = F.filter(lines, lambda s: s.rlike("licen[cs]|cc0|permission|warrant"))
    pairs = F.transform(lines, lambda s, i: F.when(s.rlike("public license as published by$|^license as published by the free software foundation either$"),
                                                   F.concat_ws(" ", F.slice(lines, i + 1, 2))))
    return F.concat(single, F.filter(pairs, lambda s: s.isNotNull()))


def _forms(name: str) -> list[str]:
    """A licence's text with and without its title lines, list numbers and appendix."""
    text, titles = files(__package__).joinpath("license_texts", f"{name}.txt").read_text("utf-8"), FULL_TEXTS[name]
    if isinstance(titles, int):
        lines = [line for line in text.splitlines() if any(map(str.isalnum, line))]
        whole = ["\n".join(lines[start:]) for start in range(titles + 1)]
    else:
        bodies = {text, re.sub(r"(?m)^\d\. ", "* ", text)}
        whole = ["\n".join([*filter(None, heads), body]) for *heads, body in product(*[["", *t] for t in titles], bodies)]
    terms = [form.partition(END_OF_TERMS) for form in whole if END_OF_TERMS in form]
    return whole + [before for before, _, _ in terms] + [before + end for before, end, _ in terms]


def known_licenses(spark: SparkSession) -> DataFrame:
    """The built-in ``license, text`` table."""
    whole = [(name, form) for name in FULL_TEXTS for form in _forms(name)]
    named = sorted({name for name, _ in STATEMENTS} | set(FULL_TEXTS))
    tags = [(name, f"SPDX-License-Identifier: {name}{end}") for name in named for end in ("", "-only", "-or-later") if not end or "GPL" in name]
    return spark.createDataFrame(STATEMENTS + tags + whole, "license string, text string")


def scan_licenses(docs: DataFrame, key: str, text: str, known: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``key``, the whole text's ``digest``, the ``license``
    it is word for word (or null), and ``stated``, the sorted licences that its
    lines state.

    ``known`` holds ``license, text``; texts that are the same in canonical form
    should name one licence (else the first by name is reported). A null text
    has a null digest, an empty one that of the empty text; neither matches.
    """
    digests = saved(known.select("license", canonical_lines(F.col("text")).alias("lines"))
                    .filter(F.size("lines") > 0)
                    .groupBy(_digest(_whole(F.col("lines"))).alias("digest")).agg(F.min("license").alias("license")), "licenses")
    lines = docs.select(F.col(key).alias("key"), canonical_lines(F.col(text)).alias("lines"))
    # Only lines that could be a statement are kept; the rest count in the whole text's digest.
    scanned = saved(lines.select("key", F.when(F.col("lines").isNotNull(), _digest(_whole(F.col("lines")))).alias("digest"),
                                 F.array_distinct(F.transform(_statements(F.col("lines")), _digest)).alias("lines")), "digests")
    stated = saved(join_small(scanned.select("key", F.explode("lines").alias("digest")), digests, ["digest"])
                   .groupBy("key").agg(F.array_sort(F.collect_set("license")).alias("stated")), "stated")
    whole = join_small(scanned.select("key", "digest"), digests, ["digest"], "left", row_bytes=256)
    return (join_small(whole, stated, ["key"], "left", row_bytes=64 + 32 * F.size("stated"))
            .select(F.col("key").alias(key), "digest", "license",
                    F.coalesce("stated", F.expr("cast(array() as array<string>)")).alias("stated")))


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """The licences that each document is or states."""
    return scan_licenses(documents(spark, source_dir), "doc_id", "text", known_licenses(spark))
