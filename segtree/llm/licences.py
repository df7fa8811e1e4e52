"""Finds licence texts and licence notices by the digest of their canonical form.

The canonical form is lower case, without punctuation, copyright statements or
title, and with one spelling for words that are written in several ways. It does
not depend on where lines wrap. Whole documents, and each of their lines, are
hash-joined to the digests of known texts. Only column functions are used.
"""

from __future__ import annotations

import re
from itertools import accumulate
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TEXTS = Path(__file__).parent / "licence_texts"

# Names by which one-line notices call a licence, after words such as "licensed under the".
GNU = {"GPL": "GNU General Public License", "LGPL": "GNU Lesser General Public License", "AGPL": "GNU Affero General Public License", "GFDL": "GNU Free Documentation License"}
GNU_VERSIONS = {"GPL": "1.0 2.0 3.0", "LGPL": "2.1 3.0", "AGPL": "3.0", "GFDL": "1.2 1.3"}
NAMES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache-2.0 License", "Apache 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License", "BSD-2-Clause"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License", "BSD-3-Clause"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal", "Creative Commons Zero v1.0 Universal"],
    "ISC": ["ISC License", "ISC"],
    "MIT": ["MIT License", "MIT"],
    "MPL-1.1": ["Mozilla Public License, Version 1.1", "Mozilla Public License 1.1", "Mozilla Public License, v. 1.1", "MPL 1.1"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0", "Mozilla Public License, v. 2.0", "MPL 2.0"],
    "Zlib": ["zlib License", "zlib"],
} | {
    f"{short}-{version}": [
        name + number
        for n in {version, version.removesuffix(".0")}
        for name, number in [(GNU[short], f" version {n}"), (GNU[short], f" v{n}"), (GNU[short], f" {n}"), (short, f" {n}"), (short, f"v{n}"), (f"GNU {short}", f" {n}"), (f"GNU {short}", f" v{n}")]
    ]
    for short, versions in GNU_VERSIONS.items()
    for version in versions.split()
}

# Spellings that mean the same, and the one that stands for them.
SPELLINGS = {
    "licence": "license",
    "sub license": "sublicense",
    "non infringement": "noninfringement",
    "organisation": "organization",
    "acknowledgement": "acknowledgment",
    "copyright owner": "copyright holder",
    "merchantibility": "merchantability",
    "https": "http",
}

# Statements that are left out wherever they stand and wrap; a space means any white space and punctuation.
STATEMENTS = [
    r"copyright (c )?(year|yyyy|19xx|19yy) (your name|name of (author|copyright owner))",
    r"copyright c[\d\W_]+free software foundation inc( https? fsf org)?",
    r"(copyright c )?all rights reserved",
    r"(51 franklin|59 temple|675 mass)\b[^;]{1,70}?\busa",
]
COPYRIGHT_LINE = r"^(c )?copyright (c|year|yyyy|by|copyright holders?|(19|20)\d\d)\b|^c (19|20)\d\d\b|^copyright( \w+){0,4} (19|20)\d\d$|^(c )?copyright( c)?$"
TITLE_LINE = r"^(the )?\w+( \d clause)? license( \w+)?$"
NOTICE = r"^(this \w+ is )?(dual )?(licensed|released|distributed|published|provided|(made )?available) under (the )?(terms of )?(the )?|^spdx license identifier "
LATER = r"( only| or later| or (at your option )?any later version)$"
# Names of holders stand between these words.
HOLDERS = r"\b(neither the names? of|provided by|in no event shall) .{1,100}? (nor the names|as is|be liable)\b"


def _spelled(plain: Column) -> Column:
    for spelling, chosen in SPELLINGS.items():
        plain = F.replace(plain, F.lit(spelling), F.lit(chosen))
    return plain


def canonical_lines(text: Column) -> Column:
    """The lines of a text in canonical form, without empty and copyright lines and a title at the top."""
    statements = r"\b(" + "|".join(STATEMENTS).replace(" ", r"[\W_]+") + r")\b"
    signed = F.replace(F.lower(text), F.lit("\u00a9"), F.lit(" (c) "))
    plain = _spelled(F.regexp_replace(F.regexp_replace(signed, statements, " "), r"[^\p{L}\p{N}\n]+", " "))
    lines = F.filter(F.transform(F.split(plain, "\n"), lambda line: F.trim(line)), lambda line: (line != "") & ~line.rlike(COPYRIGHT_LINE))
    return F.when(F.get(lines, F.lit(0)).rlike(TITLE_LINE), F.slice(lines, 2, F.size(lines))).otherwise(lines)


def _notice(line: Column) -> Column:
    """A canonical text, with one wording for what opens and ends a notice."""
    return F.when(line.rlike(NOTICE), F.regexp_replace(F.regexp_replace(line, NOTICE, "licensed under "), LATER, "")).otherwise(line)


def joined(lines: Column) -> Column:
    """Canonical lines as one text, in which names of holders and spellings no longer depend on line ends."""
    whole = F.regexp_replace(_spelled(F.array_join(lines, " ")), HOLDERS, "$1 $2")
    return _notice(F.regexp_replace(whole, r"^(the )?(\w+)( \d clause)? license( \2)? ", ""))


def digest(canonical: Column) -> Column:
    return F.sha2(canonical, 256)


def known_digests(texts: DataFrame) -> DataFrame:
    """(licence, digest) of a table of licence texts and notices (licence, text)."""
    canonical = joined(canonical_lines(F.col("text")))
    return texts.select("licence", canonical.alias("text")).where("text != ''").select("licence", digest(F.col("text")).alias("digest")).distinct()


def common_texts(spark: SparkSession) -> DataFrame:
    """(licence, text) of the licences and notices that come with the library."""
    rows = [(name, f"Licensed under {words}") for name, names in NAMES.items() for words in [name, *names]]
    for path in sorted(TEXTS.glob("*.txt")):
        # Many copies end before the advice on how to apply the licence, or have bullets for numbers.
        for text in accumulate(re.split(r"(?=END OF TERMS AND)|(?<=TERMS AND CONDITIONS\n)(?=\n)|(?=ADDENDUM: How)", path.read_text())):
            rows += [(path.stem, text), (path.stem, re.sub(r"(?m)^\s*\d\. ", "", text))]
    return spark.createDataFrame(rows, "licence string, text string")


def scan(docs: DataFrame, known: DataFrame) -> DataFrame:
    """(doc_id, line, licence) for every document, and every line of one, that is a known text.

    `known` has licence and digest. `line` counts the canonical lines from 1 and
    is 0 where the document as a whole is the licence. Null and empty texts match nothing. A
    document that is one line of a known notice matches twice, as a document
    and by its line. Repeated rows give repeated results.
    """
    lines = docs.select("doc_id", canonical_lines(F.col("text")).alias("lines")).where("size(lines) > 0")
    parts = F.concat(F.array(joined(F.col("lines"))), F.transform("lines", _notice))
    found = lines.select("doc_id", F.posexplode(parts).alias("line", "part")).select("doc_id", "line", digest(F.col("part")).alias("digest"))
    return found.join(known, "digest").select("doc_id", "line", "licence")
