"""Licence scan of a file tree.

A file, its paragraphs and its lines are compared with licence texts and usual
notices by the cosine of TF-IDF vectors. Terms weigh by how few of the known
licences have them, so what is found in a file doesn't depend on the others,
even if all carry the same notice. The best match is the file's own licence. What a file named
like a licence says also holds for its directory, and files without a notice
inherit from the nearest directory above them that has a licence. Inheritance
joins directories, not files, so a large directory is looked up once.
"""

from __future__ import annotations

import math
import pkgutil
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructType

from stratolake.llm.frames import unused_names

#: Notices by SPDX identifier.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License."),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    (
        "Apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License. "
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to "
        "in writing, software distributed under the License is distributed on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, "
        "either express or implied. See the License for the specific language governing permissions and limitations under the License.",
    ),
    ("MIT", "Released under the MIT License"),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
        "(the Software), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do "
        "so, subject to the following conditions:",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided "
        "that the above copyright notice and this permission notice appear in all copies.",
    ),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with "
        "this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
]
#: The usual header of the GNU licences: name in the SPDX list, name in the text, version, date.
GNU = [
    ("GPL-2.0", "General Public License", "2", "June 1991"),
    ("GPL-3.0", "General Public License", "3", "29 June 2007"),
    ("LGPL-2.1", "Lesser General Public License", "2.1", "February 1999"),
    ("LGPL-3.0", "Lesser General Public License", "3", "29 June 2007"),
    ("AGPL-3.0", "Affero General Public License", "3", "19 November 2007"),
]
GNU_HEADER = [
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0} as published by "
    "the Free Software Foundation, either version {1} of the License, or (at your option) any later version.",
    "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of "
    "MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0} for more details.",
    "You should have received a copy of the GNU {0} along with this program. If not, see <https://www.gnu.org/licenses/>.",
]
for _spdx, _name, _version, _date in GNU:
    _header = [part.format(_name, _version) for part in GNU_HEADER]
    NOTICES += [(_spdx, _header[0]), (_spdx, " ".join(_header)), (_spdx, f"GNU {_name} Version {_version}, {_date}")]
    NOTICES += [(_spdx, f"This work is licensed under the GNU {_name}, version {_version}")]
#: Licences whose full texts are in the folder ``licences``.
FULL = [
    "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "CC0-1.0", "GPL-1.0", "GPL-2.0", "GPL-3.0", "ISC",
    "LGPL-2.1", "LGPL-3.0", "MIT", "MPL-1.1", "MPL-2.0",
]
#: A tag states the licence itself, also one without a notice here.
_ID = r"\(*[A-Za-z0-9](?:[A-Za-z0-9.:-]*[A-Za-z0-9])?\+?\)*"
_TAG = re.compile(rf"(?i:SPDX-License-Identifier):[ \t]*({_ID}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{_ID})*)")
LEAST_SIMILARITY = 0.7
#: From here on a passage is a full licence text, whatever single notices it holds.
FULL_SIMILARITY = 0.9
#: A passage is compared if it has one of these terms; every notice has.
TELLING = frozenset("license licensed licence licenced licenses permission permitted redistribution copyright spdx cc cc0".split())
LICENCE_FILE = "(?i)(^|/)(licen[cs]e|copying|notice)[^/]*$"
_TERM = re.compile(r"[a-z0-9]+(?:\.[0-9]+)*")


def terms(passage: str) -> list[str]:
    return _TERM.findall(passage.lower())


def full_texts() -> list[tuple[str, str]]:
    """The licence texts; that of the AGPL is made from the GPL's, from which it differs in name and few sentences."""
    texts = {name: pkgutil.get_data(__package__, f"licences/{name}.txt").decode() for name in FULL}
    affero = re.sub("(?i)GNU General Public", "GNU Affero General Public", texts["GPL-3.0"]).replace("29 June", "19 November")
    return [*texts.items(), ("AGPL-3.0", affero)]


class Matcher:
    """Finds the notice that a passage of a text is most like."""

    def __init__(self):
        notices = NOTICES + full_texts()
        self.names = [name for name, _ in notices]
        counts = [Counter(terms(notice)) for _, notice in notices]
        having: dict[str, set[str]] = {}
        for name, count in zip(self.names, counts):
            for term in count:
                having.setdefault(term, set()).add(name)
        licences = len(set(self.names))
        self.at = {t: i for i, t in enumerate(having)}
        self.weight = np.array([math.log(1 + licences / len(names)) for names in having.values()])
        self.unknown = math.log(1 + licences)
        self.notices = np.zeros((len(having), len(notices)))
        for i, count in enumerate(counts):
            self.notices[[self.at[t] for t in count], i] = list(count.values())
        self.notices *= self.weight[:, None]
        self.notices /= np.linalg.norm(self.notices, axis=0)

    def closest(self, found: list[str], first: int = 0) -> tuple[str | None, float]:
        """The licence of the most similar notice from the first on, if it is similar enough."""
        counts = Counter(found)
        known = [t for t in counts if t in self.at]
        at = [self.at[t] for t in known]
        vector = np.array([counts[t] for t in known]) * self.weight[at]
        others = sum(n * n for t, n in counts.items() if t not in self.at) * self.unknown**2
        cosines = vector @ self.notices[at, first:] / math.sqrt(vector @ vector + others)
        best = int(np.argmax(cosines))
        return (self.names[first + best], float(cosines[best])) if cosines[best] >= LEAST_SIMILARITY else (None, 0.0)

    def best(self, text: str | None) -> tuple[str | None, float]:
        """A tag counts first, then a full licence text, then the most similar notice; of equals the first."""
        text = text or ""
        if TELLING.isdisjoint(terms(text)):
            return None, 0.0
        if tag := _TAG.search(text):
            return tag[1], 1.0
        parts = [*re.split(r"\n\s*\n", text), text]
        for passages, first, least in ((parts, len(NOTICES), FULL_SIMILARITY), ([*text.split("\n"), *parts], 0, LEAST_SIMILARITY)):
            best = (None, 0.0)
            for passage in dict.fromkeys(passages):
                found = terms(passage)
                if not TELLING.isdisjoint(found):
                    closest = self.closest(found, first)
                    if closest[1] > best[1] + 1e-9:
                        best = closest
            if best[1] >= least:
                return best
        return None, 0.0


def parent(path: Column) -> Column:
    """The directory of a path; empty at the top, null above it."""
    return F.when(path != "", F.regexp_extract(path, "^(?s:(.*))/[^/]*$", 1))


def scan(files: DataFrame, path: str = "path", text: str = "text") -> DataFrame:
    """The files without their texts, with ``licence``, ``similarity``, ``licence_from``.

    ``licence_from`` is the file itself or the directory that the licence is
    inherited from; all three are null where none is found. Of several licence
    files in a directory the most similar to its notice counts, then the first
    by name. Null and empty texts have no notice of their own; a null path
    inherits nothing. Repeated rows are judged alike, and empty tables give no
    rows. Columns named as the results are replaced, all others are kept.
    """
    results = ["licence", "similarity", "licence_from"]
    rest = [c for c in files.columns if c not in (text, *results)]
    schema = StructType([files.schema[c] for c in rest]).add("licence", StringType()).add("similarity", DoubleType())

    def matched(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher()
        for batch in batches:
            found = [matcher.best(t.as_py()) for t in batch.column(text)]
            columns = [pa.array([n for n, _ in found], pa.string()), pa.array([s if n else None for n, s in found], pa.float64())]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in rest), *columns], [*rest, "licence", "similarity"])

    folder, nearest = unused_names(files, "folder", "nearest")
    own = files.select(*rest, text).mapInArrow(matched, schema).withColumn(folder, parent(F.col(path))).checkpoint()
    licensed = (
        own.where(F.col(path).rlike(LICENCE_FILE) & F.col("licence").isNotNull())
        .select(F.col(folder).alias("above"), F.struct("similarity", F.col(path).alias("path"), "licence").alias("found"))
        .groupBy("above").agg(F.max("found").alias("found"))
    )
    parts = F.split("folder", "/")
    prefixes = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    inherited = (
        own.select(F.col(folder).alias("folder")).where("folder is not null").distinct()
        .withColumn("above", F.explode(F.array_distinct(prefixes)))
        .join(licensed, "above")
        .groupBy(F.col("folder").alias(folder))
        .agg(F.max(F.struct(F.length("above").alias("length"), "above", "found")).alias(nearest))
    )
    above = F.col(nearest)
    return own.join(inherited, folder, "left").select(
        *rest,
        F.coalesce("licence", above["found"]["licence"]).alias("licence"),
        F.coalesce("similarity", above["found"]["similarity"]).alias("similarity"),
        F.when(F.col("licence").isNotNull(), F.col(path)).otherwise(above["above"]).alias("licence_from"),
    )
