"""License scan: find known license texts inside documents, in built-in expressions only.

Overlapping windows of a document's word shingles retrieve templates through MinHash, and the exact
share of a template's shingles in the window confirms them; short notices must be there whole, and headers
that differ in a name or version must hold their own.  Window lengths double, and windows of 2n
shingles start every n, so each template lies whole in a window less than four times its length.  With
40 hashes that each retrieve on their own, a template of which MATCH is present is missed with a
probability under one in a thousand.

Only windows that hold one of the templates' telling words are hashed.  Those words are picked so that
they touch more shingles of every template than a match may lack; a text without them cannot match.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SHINGLE_WORDS = 3
HASHES = 40
# Share of a template's shingles that must be present.
MATCH = 0.8

_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as
published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.
This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty
of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for more details."""

# Published license texts and headers.
TEMPLATES = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless
required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS"
BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language
governing permissions and limitations under the License.""",
    "GPL-2.0": _GNU.format(name="General Public License", version="2"),
    "GPL-3.0": _GNU.format(name="General Public License", version="3"),
    "LGPL-2.1": _GNU.format(name="Lesser General Public License", version="2.1"),
    "LGPL-3.0": _GNU.format(name="Lesser General Public License", version="3"),
    "AGPL-3.0": _GNU.format(name="Affero General Public License", version="3"),
    "BSD": """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this
list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "Unlicense": """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any
purpose, commercial or non-commercial, and by any means.""",
    "CC0-1.0": """To the extent possible under law, the author has waived all copyright and related or neighboring rights to
this work.""",
    "BSL-1.0": """Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and
accompanying documentation covered by this license (the "Software") to use, reproduce, display, distribute, execute, and
transmit the Software, and to prepare derivative works of the Software, and to permit third-parties to whom the Software is
furnished to do so.""",
    "Zlib": """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held
liable for any damages arising from the use of this software. Permission is granted to anyone to use this software for any
purpose, including commercial applications, and to alter it and redistribute it freely.""",
}

# Passages that only the full terms of a license hold, published texts word for word; GFDL stands for any version.
TERMS = {
    "Apache-2.0": """"License" shall mean the terms and conditions for use, reproduction, and distribution as defined by Sections 1
through 9 of this document. "Licensor" shall mean the copyright owner or entity authorized by the copyright owner that is granting
the License. "Legal Entity" shall mean the union of the acting entity and all other entities that control, are controlled by, or are
under common control with that entity.""",
    "Artistic": """The intent of this document is to state the conditions under which a Package may be copied, such that the Copyright
Holder maintains some semblance of artistic control over the development of the package""",
    "GFDL": """The purpose of this License is to make a manual, textbook, or other functional and useful document "free" in the sense of
freedom: to assure everyone the effective freedom to copy and redistribute it, with or without modifying it, either commercially or
noncommercially.""",
    "GFDL-1.3": """"Massive Multiauthor Collaboration Site" (or "MMC Site") means any World Wide Web server that publishes copyrightable
works and also provides prominent facilities for anybody to edit those works.""",
    "GPL-1.0": """The license agreements of most software companies try to keep users at the mercy of those companies. By contrast, our
General Public License is intended to guarantee your freedom to share and change free software""",
    "GPL-2.0": """The licenses for most software are designed to take away your freedom to share and change it. By contrast, the GNU
General Public License is intended to guarantee your freedom to share and change free software--to make sure the software is free for
all its users. This General Public License applies to most of the Free Software Foundation's software""",
    "GPL-3.0": """The licenses for most software and other practical works are designed to take away your freedom to share and change the
works. By contrast, the GNU General Public License is intended to guarantee your freedom to share and change all versions of a
program--to make sure it remains free software for all its users.""",
    "LGPL-2.0": """This license, the Library General Public License, applies to some specially designated Free Software Foundation
software, and to any other libraries whose authors decide to use it. You can use it for your libraries, too.""",
    "LGPL-2.1": """This license, the Lesser General Public License, applies to some specially designated software packages--typically
libraries--of the Free Software Foundation and other authors who decide to use it.""",
    "LGPL-3.0": """This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3 of the GNU
General Public License, supplemented by the additional permissions listed below.""",
    "MPL-1.1": """"Commercial Use" means distribution or otherwise making the Covered Code available to a third party. 1.1. "Contributor"
means each entity that creates or contributes to the creation of Modifications.""",
    "MPL-2.0": """means each individual or legal entity that creates, contributes to the creation of, or owns Covered Software. 1.2.
"Contributor Version" means the combination of the Contributions of others (if any) used by a Contributor and that particular
Contributor's Contribution.""",
    "CC0-1.0": """The laws of most jurisdictions throughout the world automatically confer exclusive Copyright and Related Rights (defined
below) upon the creator and subsequent owner(s) (each and all, an "owner") of an original work of authorship""",
}

# Runs of SHINGLE_WORDS words, one of each group of which tells a header from its relatives.
_VERSION_2 = ("either version 2", "version 2 of", "foundation version 2", "license version 2")
_VERSION_3 = ("either version 3", "version 3 of", "foundation version 3", "license version 3")
DECISIVE = {
    "GPL-2.0": [("gnu general public",), _VERSION_2],
    "GPL-3.0": [("gnu general public",), _VERSION_3],
    "LGPL-2.1": [("gnu lesser general",), ("version 2 1",)],
    "LGPL-3.0": [("gnu lesser general",), _VERSION_3],
    "AGPL-3.0": [("gnu affero general",), _VERSION_3],
}

# The same for full terms: the preamble of older LGPL versions is nearly that of the GPL.
DECISIVE_TERMS = {"GPL-2.0": [("applies to most",)]}

# What licenses are called in notices, by SPDX identifier; GPL, LGPL and BSD stand for any version.
NAMES = {
    "MIT": ["MIT", "MIT License", "Expat License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache 2.0", "Apache Version 2.0", "Apache Software License 2.0",
                   "Apache Software License, Version 2.0"],
    "GPL": ["GNU General Public License", "GNU GPL", "GPL"],
    "GPL-2.0": ["GNU General Public License version 2", "GNU General Public License v2", "GNU GPL version 2", "GNU GPL v2", "GNU GPLv2", "GPL version 2",
                "GPL v2", "GPLv2", "GPL-2.0"],
    "GPL-3.0": ["GNU General Public License version 3", "GNU General Public License v3", "GNU GPL version 3", "GNU GPL v3", "GNU GPLv3", "GPL version 3",
                "GPL v3", "GPLv3", "GPL-3.0"],
    "LGPL": ["GNU Lesser General Public License", "GNU LGPL", "LGPL"],
    "LGPL-2.1": ["GNU Lesser General Public License version 2.1", "GNU Lesser General Public License v2.1", "LGPL version 2.1", "LGPL v2.1", "LGPLv2.1", "LGPL-2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License version 3", "GNU Lesser General Public License v3", "LGPL version 3", "LGPL v3", "LGPLv3", "LGPL-3.0"],
    "AGPL-3.0": ["GNU Affero General Public License", "GNU AGPL", "AGPL version 3", "AGPL v3", "AGPLv3", "AGPL-3.0"],
    "BSD": ["BSD License", "BSD-style license", "BSD"],
    "BSD-2-Clause": ["BSD 2-Clause", "2-Clause BSD", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause", "3-Clause BSD", "New BSD License", "Modified BSD License"],
    "ISC": ["ISC", "ISC License"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "Mozilla Public License, v. 2.0", "Mozilla Public License v2.0", "MPL 2.0", "MPL v2.0"],
    "EPL-2.0": ["Eclipse Public License 2.0", "Eclipse Public License v2.0", "Eclipse Public License v. 2.0", "Eclipse Public License, version 2.0", "EPL 2.0"],
    "BSL-1.0": ["Boost Software License", "BSL 1.0"],
    "Zlib": ["zlib License", "zlib/libpng License"],
    "Unlicense": ["Unlicense"],
    "CC0-1.0": ["CC0", "CC0 1.0", "Creative Commons Zero", "Creative Commons CC0"],
} | {
    f"CC-{code.upper()}-{version}": [f"CC {code} {version}", f"Creative Commons {title} {version}", f"Creative Commons {title} License {version}"]
    for version in ("3.0", "4.0") for code, title in {
        "by": "Attribution", "by-sa": "Attribution-ShareAlike", "by-nd": "Attribution-NoDerivatives", "by-nc": "Attribution-NonCommercial",
        "by-nc-sa": "Attribution-NonCommercial-ShareAlike", "by-nc-nd": "Attribution-NonCommercial-NoDerivatives"}.items()
}
# What stands before the name in a notice.
LEADS = ["licensed under", "released under", "distributed under", "available under", "SPDX-License-Identifier:"]
# These are enough where the name cannot be an institution's.
SHORT_LEADS = ["under the", "under a", "under", "terms of the"]
INSTITUTIONS = {"MIT", "ISC", "BSD"}
# Too frequent in other text to look for.
FREQUENT = {"a", "available", "by", "distributed", "including", "of", "released", "terms", "the", "to", "under", "version"}


def notices() -> dict[str, list[str]]:
    """Customary wordings by license, each of SHINGLE_WORDS words at least and none within another of its license."""
    found = {}
    for license, names in NAMES.items():
        texts = {" ".join(_words(f"{lead} {name}")) for name in names for lead in LEADS + SHORT_LEADS * (name not in INSTITUTIONS)}
        texts |= {f"creativecommons org licenses {' '.join(_words(license)[1:])}"} if license.startswith("CC-") else set()
        texts = {t for t in texts if len(t.split()) >= SHINGLE_WORDS}
        found[f"{license} notice"] = sorted(t for t in texts if not any(f" {o} " in f" {t} " for o in texts - {t}))
    return found


def _words(text: str) -> list[str]:
    return re.findall(r"[a-z0-9]+", text.lower().replace("licence", "license"))


def _phrases(text: str) -> list[str]:
    """All runs of SHINGLE_WORDS words; a shorter text is one run."""
    words = _words(text)
    return [" ".join(words[i:i + SHINGLE_WORDS]) for i in range(max(1, len(words) - SHINGLE_WORDS + 1))]


def telling_words(texts: list[str], match: float = MATCH) -> list[str]:
    """Words that together touch more than 1 - match of the shingles of every template.

    Long words are preferred, as they are rare in other text; FREQUENT ones come last.
    """
    picked: set[str] = set()
    for text in texts:
        windows = [set(p.split()) for p in _phrases(text)]
        for word in sorted(set(_words(text)), key=lambda w: (w not in picked, w in FREQUENT, -len(w), w)):
            if sum(bool(w & picked) for w in windows) > (1 - match) * len(windows):
                break
            picked.add(word)
    return sorted(picked)


def _shingles(words: Column) -> Column:
    """64-bit hashes of all runs of SHINGLE_WORDS words; a shorter text is one shingle."""
    last = F.greatest(F.size(words) - SHINGLE_WORDS, F.lit(0))
    return F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(F.slice(words, i + 1, SHINGLE_WORDS)))


def _text_words(text: str = "text") -> Column:
    return F.regexp_extract_all(F.replace(F.lower(F.col(text)), F.lit("licence"), F.lit("license")), F.lit("([a-z0-9]+)"), F.lit(1))


def _scramble(salt: int) -> Callable[[Column], Column]:
    return lambda value: F.xxhash64(value, F.lit(salt))


def _least(window: str) -> Column:
    """The MinHash values of a window: its smallest shingle after each of HASHES fixed scramblings."""
    return F.array(*[F.array_min(F.transform(window, _scramble(k))) for k in range(HASHES)])


def find_licenses(docs: DataFrame, templates: dict[str, str] | None = None) -> DataFrame:
    """Licenses in the documents (doc_id, text): doc_id, license, share (of the template's shingles), n_windows.

    One row for each document and license found; documents without one, null and empty texts give none.
    Rows that share a doc_id are reported together.  Without `templates`, TEMPLATES, TERMS and notices() are sought.
    """
    spark = docs.sparkSession
    sought = [(name, text, DECISIVE.get(name, []) if templates is None else []) for name, text in (templates or TEMPLATES).items()]
    if templates is None:
        sought += [(name, text, DECISIVE_TERMS.get(name, [])) for name, text in TERMS.items()]
        sought += [(name, text, [(p,) for p in _phrases(text)]) for name, texts in notices().items() for text in texts]
    # A template's place in a text is as long as all its shingles, repeated ones included.
    rows = [(name, sorted(set(_phrases(text))), [list(g) for g in needed], 1 << (len(_phrases(text)) - 1).bit_length())
            for name, text, needed in sought]
    hashed = lambda phrase: F.xxhash64(F.split(phrase, " "))
    known = (spark.createDataFrame(rows, "license string, template array<string>, needed array<array<string>>, length int")
             .select("license", F.transform("template", hashed).alias("template"),
                     F.transform("needed", lambda g: F.transform(g, hashed)).alias("needed"), "length"))
    lengths = sorted({r[-1] for r in rows})
    telling = sorted({*telling_words([t for _, t, needed in sought if len(needed) < len(_phrases(t))]),
                      *telling_words([t for _, t, needed in sought if len(needed) == len(_phrases(t))], match=1)})

    pattern = "|".join(telling).replace("license", "licen[cs]e")
    texts = docs.where(F.col("text").rlike(f"(?i)(?<![a-z0-9])(?:{pattern})(?![a-z0-9])"))
    words = texts.select("doc_id", _text_words().alias("words"))
    places = F.filter(F.transform("words", lambda w, i: F.when(w.isin(telling), i)), lambda i: i.isNotNull())
    starts = F.array_distinct(F.flatten(F.transform(F.col("places"), lambda p: F.array(
        F.greatest(F.floor(p / F.col("length")) - 1, F.lit(0)), F.floor(p / F.col("length")),
        F.greatest(F.floor((p - SHINGLE_WORDS + 1) / F.col("length")) - 1, F.lit(0))))))
    windows = (words.withColumn("places", places).withColumn("shingles", _shingles(F.col("words"))).drop("words")
               .withColumn("length", F.explode(F.array(*map(F.lit, lengths))))
               .withColumn("at", F.explode(starts))
               .select("doc_id", "length", "at", F.slice("shingles", (F.col("at") * F.col("length") + 1).cast("int"), 2 * F.col("length")).alias("window"))
               .where(F.size("window") > 0))
    marks = F.posexplode(_least("window")).alias("i", "least")
    wanted = known.select("license", "template", "needed", "length", F.posexplode(_least("template")).alias("i", "least"))
    found = windows.select("doc_id", "length", "at", "window", marks).join(F.broadcast(wanted), ["length", "i", "least"])
    share = F.size(F.array_intersect("template", "window")) / F.size("template")
    whole = F.forall("needed", lambda group: F.arrays_overlap(group, F.col("window")))
    return (found.where(whole).select("doc_id", "license", "length", "at", share.alias("share")).where(F.col("share") >= MATCH)
            .groupBy("doc_id", "license").agg(F.max("share").alias("share"), F.countDistinct("length", "at").alias("n_windows")))


def run_license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Known licenses in all documents."""
    return find_licenses(spark.read.parquet(f"{folder}/documents.parquet"))
