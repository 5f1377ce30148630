"""Find documents that are a known licence, whatever its layout, from Spark SQL functions only.

A whole text is brought to a canonical form: lower case, without copyright lines and punctuation,
with one spelling for equivalent words. Its digest is then joined to those of the known licences,
each with and without its title and its appendix.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

LICENCE_FOLDER = Path(__file__).parent / "licence_texts"

# Lines that name a holder, not those where a sentence about copyright happens to break.
COPYRIGHT_LINES = (r"(?m)^[^\p{L}\p{N}\n(\[©]*(?:(?:portions )?copyright[ :]*(?:\(c\)|©|\d{4}|[\[<{](?:yyyy|year))|(?:\(c\)|©) *\d{4})[^\n]*$"
                   r"|^[^\p{L}\p{N}\n]*all rights reserved\W*$")
# Spellings that licence texts use for the same word.
EQUIVALENT = {
    "organisation": "organization", "organisations": "organizations", "authorised": "authorized",
    "recognised": "recognized", "favour": "favor", "behaviour": "behavior", "fulfil": "fulfill",
    "judgement": "judgment", "merchantibility": "merchantability", "noninfringement": "non infringement",
    "https": "http", "copyright owner": "copyright holder", "copyright owners": "copyright holders",
}
# Titles that stand above licences besides their own name. Those of one licence that begin alike go from long to short.
TITLES = {
    "Apache-2.0": ["Apache License Version 2.0, January 2004 http://www.apache.org/licenses/", "Apache License Version 2.0, January 2004",
                   "Apache License Version 2.0"],
    "Artistic-1.0-Perl": ["The Artistic License", "Artistic License"],
    "Artistic-2.0": ["The Artistic License 2.0", "Artistic License 2.0"],
    "BSD-2-Clause": ["The 2-Clause BSD License", 'BSD 2-Clause "Simplified" License', "Simplified BSD License", "The Simplified BSD License",
                     "FreeBSD License", "BSD License", "The BSD License"],
    "BSD-3-Clause": ["The 3-Clause BSD License", 'BSD 3-Clause "New" or "Revised" License', "New BSD License", "The New BSD License",
                     "Revised BSD License", "Modified BSD License", "BSD License", "The BSD License"],
    "BSL-1.0": ["Boost Software License - Version 1.0 - August 17th, 2003", "Boost Software License 1.0"],
    "CC-BY-4.0": ["Attribution 4.0 International", "Creative Commons Attribution 4.0 International"],
    "CC-BY-SA-4.0": ["Attribution-ShareAlike 4.0 International", "Creative Commons Attribution-ShareAlike 4.0 International"],
    "CC0-1.0": ["Creative Commons Legal Code CC0 1.0 Universal", "CC0 1.0 Universal"],
    "GFDL-1.2": ["GNU Free Documentation License Version 1.2, November 2002"],
    "GFDL-1.3": ["GNU Free Documentation License Version 1.3, 3 November 2008"],
    "GPL-1.0": ["GNU General Public License Version 1, February 1989"],
    "GPL-2.0": ["GNU General Public License Version 2, June 1991"],
    "GPL-3.0": ["GNU General Public License Version 3, 29 June 2007"],
    "ISC": ["ISC License (ISC)", "The ISC License (ISC)"],
    "LGPL-2.0": ["GNU Library General Public License Version 2, June 1991"],
    "LGPL-2.1": ["GNU Lesser General Public License Version 2.1, February 1999"],
    "LGPL-3.0": ["GNU Lesser General Public License Version 3, 29 June 2007"],
    "MIT": ["The MIT License (MIT)", "MIT License (MIT)", "The MIT License (Expat)", "Expat License",
            "This software is released under the MIT license"],
    "MPL-1.1": ["Mozilla Public License Version 1.1"],
    "MPL-2.0": ["Mozilla Public License Version 2.0"],
    "OFL-1.1": ["SIL Open Font License Version 1.1 - 26 February 2007",
                *("This Font Software is licensed under the SIL Open Font License, Version 1.1. This license is copied below, and is also "
                  f"available with a FAQ at: {site} SIL Open Font License Version 1.1 - 26 February 2007"
                  for site in ("http://scripts.sil.org/OFL", "https://openfontlicense.org"))],
    "Unicode-3.0": ["Unicode License v3"],
    "Unlicense": ["The Unlicense"],
    "Zlib": ["The zlib/libpng License", "zlib/libpng License"],
}
# Where the parts begin, in canonical form, that many copies of a licence leave out up to the end.
APPENDICES = [
    " (?:appendix |addendum )?how to (?:apply the apache license to your work|apply these terms to your new|use this license for your documents) ",
    " end of terms and conditions ",
    " creative commons is not a party to its public licenses ",
    " exhibit a (?:source code form license notice|mozilla public license) ",
    " exhibit b incompatible with secondary licenses notice ",
]


def canonical(text: Column) -> Column:
    """The words of a text in canonical form, with one space between them; null counts as empty."""
    text = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), "\r\n?", "\n")
    text = F.regexp_replace(text, COPYRIGHT_LINES, " ")
    text = F.replace(text, F.lit("licenc"), F.lit("licens"))  # also in sublicence, licencee, ...
    text = F.concat(F.lit(" "), F.regexp_replace(text, r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    for spelling, standard in EQUIVALENT.items():
        text = F.replace(text, F.lit(f" {spelling} "), F.lit(f" {standard} "))
    return F.btrim(text)


def digest(text: Column) -> Column:
    return F.sha2(canonical(text), 256)


def known_licences(spark: SparkSession, further: DataFrame | None = None) -> DataFrame:
    """The licence texts that come with the library, and ``further`` ones: ``licence_id``, ``licence_text``."""
    rows = [(p.stem, p.read_text(encoding="utf-8")) for p in sorted(LICENCE_FOLDER.glob("*.txt"))]
    known = spark.createDataFrame(rows, "licence_id string, licence_text string")
    return known if further is None else known.unionByName(further.select(*known.columns))


def known_forms(licences: DataFrame) -> DataFrame:
    """Every canonical text that counts as a licence: ``licence_id``, ``form``.

    A licence is known under its name, its other titles and none, each with and without its appendix.
    """
    name, text = F.col("licence_id"), canonical(F.col("licence_text"))
    other = F.create_map(*(F.lit(x) if isinstance(x, str) else F.array(*map(F.lit, x)) for pair in TITLES.items() for x in pair))
    titles = F.concat(F.coalesce(F.try_element_at(other, name), F.array().cast("array<string>")),
                      F.array(F.concat(F.lit("The "), name, F.lit(" License")), F.concat(name, F.lit(" License")), name))
    cut = F.array(text, *(F.regexp_replace(text, f"{start}.*$", "") for start in APPENDICES),
                  F.regexp_replace(text, "(?<= end of terms and conditions) .*$", ""))
    texts = licences.select(name, F.transform(titles, canonical).alias("titles"), F.explode(F.array_distinct(cut)).alias("text")).where("text != ''")
    own = F.coalesce(F.get(F.filter("titles", lambda title: F.startswith(F.col("text"), F.concat(title, F.lit(" ")))), F.lit(0)), F.lit(""))
    texts = texts.withColumn("body", F.btrim(F.substr("text", F.char_length(own) + 1)))
    return texts.select(name, F.explode(F.array_distinct(F.concat(
        F.array("text", "body"), F.transform("titles", lambda title: F.concat(title, F.lit(" "), F.col("body")))))).alias("form"))


def find_licences(docs: DataFrame, licences: DataFrame) -> DataFrame:
    """Add ``licence_id`` to documents: the licence that a whole ``text`` is, else null.

    Null and empty texts are no licence. Of licences with an equal form (see ``known_forms``) the
    first by name counts. Repeated rows are matched alike; a column named ``licence_id`` is replaced.
    """
    known = known_forms(licences).groupBy(F.sha2("form", 256).alias("digest")).agg(F.min("licence_id").alias("licence_id"))
    rows = docs.drop("licence_id").select(digest(F.col("text")).alias("digest"), F.struct("*").alias("doc"))
    return rows.join(known, "digest", "left").select("doc.*", "licence_id")
