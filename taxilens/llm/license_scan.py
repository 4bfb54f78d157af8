"""Licence scan: sentences become identifiers, and ordered rules match identifier sequences."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxilens.llm.text import whole


# What may stand between the parts of a grant. The bounds keep the search linear in the length of a text.
GAP, NEAR = ".{0,300}", ".{0,60}"


def gnu(version: str, name: str, short: str) -> str:
    """Pattern of a grant under a version of a GNU licence; without a version, under any."""
    if not version:
        return rf"under (the )?(terms of the )?(gnu {name}|(gnu )?{short}\b)"
    return rf"\bunder {GAP}version {version} of the gnu {name}|\bunder {GAP}(gnu {name}|\b{short})({NEAR} version | ?v ?| ){version}\b"


GPL = ("general public license", "gpl")
LGPL = ("(lesser|library) general public license", "lgpl")
AGPL = ("affero general public license", "agpl")
CREATIVE_COMMONS = (
    ("BY", "By", "by", "attribution"),
    ("BY-SA", "BySa", "by sa", "attribution share ?alike"),
    ("BY-ND", "ByNd", "by nd", "attribution no ?deriv(ative)?s"),
    ("BY-NC", "ByNc", "by nc", "attribution non ?commercial"),
    ("BY-NC-SA", "ByNcSa", "by nc sa", "attribution non ?commercial share ?alike"),
    ("BY-NC-ND", "ByNcNd", "by nc nd", "attribution non ?commercial no ?deriv(ative)?s"),
)
# Identifier and the pattern a normalised sentence has to match; the first fitting one counts.
SENTENCES = (
    ("apache2", r"licensed under the apache license,? version 2( 0)?"),
    ("apacheCopy", r"you may obtain a copy of the license at"),
    ("apacheAsIs", r"software distributed under the license is distributed on an as is basis"),
    ("agpl3", gnu("3", *AGPL)),
    ("agpl", gnu("", *AGPL)),
    ("lgpl3", gnu("3", *LGPL)),
    ("lgpl21", gnu("2 1", *LGPL)),
    ("lgpl2", gnu("2", *LGPL)),
    ("lgpl", gnu("", *LGPL)),
    ("gpl3", gnu("3", *GPL)),
    ("gpl2", gnu("2", *GPL)),
    ("gplFree", gnu("", *GPL)),
    ("mpl2", rf"\b(under|subject to) {GAP}(mozilla public license,? (version |v ?)?|\bmpl ?v? ?)2\b"),
    ("mpl11", rf"\b(under|subject to) {GAP}(mozilla public license,? (version |v ?)?|\bmpl ?v? ?)1 1\b"),
    ("mitName", r"(released|licensed|distributed) under the (terms of the )?mit license"),
    ("mitGrant", r"permission is hereby granted,? free of charge,? to any person obtaining a copy"),
    ("mitNotice", r"the above copyright notice and this permission notice shall be included"),
    ("asIs", r"the software is provided as is,? without warranty of any kind"),
    ("bsdGrant", r"redistribution and use in source and binary forms,? with or without modification"),
    ("bsdSource", r"redistributions of source code must retain the above copyright notice"),
    ("bsdBinary", r"redistributions in binary form must reproduce the above copyright notice"),
    ("bsdNames", rf"neither the name of {GAP} may be used to endorse"),
    *[(f"cc{name}{version}", rf"\bunder (an? |the )?(cc {short}|creative commons {long})( license)?,?( version)? {version}\b")
      for _, name, short, long in CREATIVE_COMMONS for version in (4, 3)],
    ("spdx", r"spdx license identifier"),
    ("allRights", r"all rights reserved"),
)
# Licence and a pattern over `,id,id,` sequences; earlier rules take their sentences first.
RULES = (
    ("$1", ",spdx=([^,]+)(?=,)"),
    ("Apache-2.0", ",apache2(,apacheCopy)?(,apacheAsIs)?(?=,)"),
    ("AGPL-3.0", ",agpl3(?=,)"),
    ("AGPL", ",agpl(?=,)"),
    ("LGPL-3.0", ",(lgpl,)?lgpl3(?=,)"),
    ("LGPL-2.1", ",(lgpl,)?lgpl21(?=,)"),
    ("LGPL-2.0", ",(lgpl,)?lgpl2(?=,)"),
    ("LGPL", ",lgpl(?=,)"),
    ("GPL-3.0", ",(gplFree,)?gpl3(?=,)"),
    ("GPL-2.0", ",(gplFree,)?gpl2(?=,)"),
    ("GPL", ",gplFree(?=,)"),
    ("MPL-2.0", ",mpl2(?=,)"),
    ("MPL-1.1", ",mpl11(?=,)"),
    ("MIT", ",mitGrant(,mitNotice)?(,asIs)?(?=,)"),
    ("MIT", ",mitName(?=,)"),
    # The BSD texts themselves begin with this sentence.
    ("BSD-3-Clause", "(,allRights)?,bsdGrant,bsdSource,bsdBinary,bsdNames(,asIs)?(?=,)"),
    ("BSD-2-Clause", "(,allRights)?,bsdGrant,bsdSource,bsdBinary(,asIs)?(?=,)"),
    *[(f"CC-{label}-{version}.0", f",cc{name}{version}(?=,)") for label, name, _, _ in CREATIVE_COMMONS for version in (4, 3)],
    ("all-rights-reserved", ",allRights(?=,)"),
)
# Found in every sentence that a pattern above fits.
HINT = r"(?i)licen[sc]e|redistribut|permission|\bas[^a-z0-9,]+is\b|endorse|reserved|gpl|\bmpl|commons|\bcc[^a-z0-9,]+by"
# An SPDX line and its licence expression.
_NAME = r"\(*[A-Za-z0-9](?:[A-Za-z0-9.:-]*[A-Za-z0-9])?\+?\)*"
SPDX = rf"(?i:SPDX-License-Identifier):[ \t]*({_NAME}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{_NAME})*)"
SPDX_MARK = "SPDX-License-Identifier="


def normalise(sentence: Column) -> Column:
    """Lower case, with every run of characters other than letters, digits and commas as one space; none before a comma."""
    return F.trim(F.regexp_replace(F.regexp_replace(F.lower(sentence), r"[^a-z0-9,]+", " "), " ,", ","))


def scan(df: DataFrame, text: str = "text") -> DataFrame:
    """Adds `_sentence_ids`, the known sentences in order, and `_licenses`, one entry per
    matched rule in text order; sentences no rule takes appear as `unknown:id`.

    A null or empty text has neither. A sentence ends at a full stop before white space,
    or at a line end that an empty line follows; licence texts wrap their lines. An SPDX tag
    with its expression is a sentence of its own, with the identifier `spdx=expression`.
    """
    t = whole(text)
    # Only text near a hint is split and normalised; ordinary sentences never match a pattern.
    marked = F.regexp_replace(t, SPDX, f"\n\n{SPDX_MARK}$1\n\n")
    sentences = F.when(t.rlike(HINT), F.filter(F.split(marked, r"(?<!\b[vV])[.;:!?](?=\s|$)|\n\s*\n"), lambda s: s.rlike(HINT))) \
        .otherwise(F.array().cast("array<string>"))

    def identify(s: Column) -> Column:
        return F.when(s.startswith(SPDX_MARK), F.concat(F.lit("spdx="), F.substring(s, F.lit(len(SPDX_MARK) + 1), F.length(s)))) \
            .otherwise(F.coalesce(*[F.when(s.rlike(p), name) for name, p in SENTENCES]))

    plain = F.transform(sentences, lambda s: F.when(s.startswith(SPDX_MARK), s).otherwise(normalise(s)))
    ids = F.filter(F.transform(plain, identify), lambda x: x.isNotNull())
    df = df.withColumn("_sentence_ids", ids)
    line = F.concat(F.lit(","), F.array_join("_sentence_ids", ","), F.lit(","))
    for name, pattern in RULES:
        line = F.regexp_replace(line, pattern, f",={name}")
    left = F.filter(F.split(line, ","), lambda x: x != "")
    return df.withColumn("_licenses", F.transform(left, lambda x: F.when(x.startswith("="), F.substring(x, F.lit(2), F.length(x)))
                                                  .otherwise(F.concat(F.lit("unknown:"), x))))


def license_scan(spark, data_dir: str) -> DataFrame:
    """Every document with its licence sentences and licences."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return scan(docs).select("doc_id", F.col("_sentence_ids").alias("sentence_ids"), F.col("_licenses").alias("licenses"))
