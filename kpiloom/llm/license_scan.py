"""Find licence texts and notices by the digests of their canonical forms.

Case, punctuation, copyright lines and equivalent spellings don't change a licence, so they are
normalized away. What is left is the same for every copy, and whole texts, paragraphs and lines
are looked up by digest in one hash join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Names under which notices mention a licence, by SPDX identifier.
NAMES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"],
    "MIT": ["MIT License"],
    "ISC": ["ISC License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU GPL v2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU GPL v3"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "GNU LGPL v3"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "GNU AGPL v3"],
    "CC0-1.0": ["CC0 1.0"],
} | {
    f"CC-{kind}-{version}": [f"CC {kind} {version}", f"Creative Commons {kind} {version}"]
    for kind in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
    for version in ("3.0", "4.0")
}
SUBJECTS = ["", "This work is ", "This project is ", "This software is ", "This file is ", "This document is "]
VERBS = ["licensed under", "released under", "distributed under", "available under", "published under"]

_GRANT = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
_NO_WARRANTY = (
    'THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL'
    " IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,"
    " INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN"
    " ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF"
    " THIS SOFTWARE."
)
#: Full texts of short licences.
TEXTS = {
    "0BSD": f"{_GRANT}. {_NO_WARRANTY}",
    "ISC": f"{_GRANT}, provided that the above copyright notice and this permission notice appear in all copies. {_NO_WARRANTY}",
    "MIT": (
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated'
        ' documentation files (the "Software"), to deal in the Software without restriction, including without limitation the'
        " rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit"
        " persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and"
        " this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS"
        ' PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF'
        " MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT"
        " HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,"
        " ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."
    ),
    "LicenseRef-all-rights-reserved": "All rights reserved.",
}
#: Spellings that licence texts use alike, after case and punctuation are gone.
EQUIVALENT = {
    "licence": "license",
    " sub license": " sublicense",
    " non infringement": " noninfringement",
    " and or ": " or ",
    " v2": " version 2",
    " v3": " version 3",
}


def known_licenses() -> list[tuple[str, str]]:
    """``(license, text)`` of full texts and of the notices that follow from names, subjects and verbs."""
    notices = [
        (license, f"{subject}{verb} {article}{name}")
        for license, names in NAMES.items()
        for name in names
        for subject in SUBJECTS
        for verb in VERBS
        for article in ("", "the ", "a ")
    ]
    tags = [(license, f"SPDX-License-Identifier: {license}") for license in [*NAMES, *TEXTS]]
    return [*TEXTS.items(), *notices, *tags]


def canonical(text: Column) -> Column:
    """Normal form of a licence text: what copies of one licence have in common."""
    text = F.regexp_replace(text, r"(?im)^[\W_]*(copyright|\(c\)|©)[^\n]*[0-9]{4}[^\n]*$", " ")
    text = F.concat(F.lit(" "), F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    for spelling, usual in EQUIVALENT.items():
        text = F.replace(text, F.lit(spelling), F.lit(usual))
    return F.trim(text)


def scan_licenses(docs: DataFrame, licenses: DataFrame | None = None) -> DataFrame:
    """Look up ``docs(doc_id, text)`` in ``licenses(license, text)``, by default the known ones.

    Returns one row for each document and licence found: ``doc_id``, ``license``, ``scope``
    (``text`` if the whole text is the licence, else ``part``) and ``n_found``. Null, empty and
    blank texts hold no licence. Rows with the same ``doc_id`` are counted together.
    """
    if licenses is None:
        licenses = docs.sparkSession.createDataFrame(known_licenses(), "license string, text string")
    digest = F.sha2(F.col("form").cast("binary"), 256).alias("digest")
    known = licenses.select("license", canonical(F.col("text")).alias("form")).where("form != ''").select("license", digest).distinct()
    parts = F.array_distinct(F.concat(F.array("text"), F.split("text", r"\n\s*\n"), F.split("text", r"\n")))
    units = docs.where("text is not null").select("doc_id", F.posexplode(parts).alias("part", "unit"))
    found = units.select("doc_id", "part", canonical(F.col("unit")).alias("form")).where("form != ''").select("doc_id", "part", digest)
    return (
        found.join(known, "digest")
        .groupBy("doc_id", "license")
        .agg(F.when(F.min("part") == 0, "text").otherwise("part").alias("scope"), F.count("*").alias("n_found"))
    )


def scan_licenses_job(spark: SparkSession, tables: str) -> DataFrame:
    """Licences in the whole ``documents`` table of folder ``tables``."""
    return scan_licenses(spark.read.parquet(f"{tables}/documents.parquet"))
