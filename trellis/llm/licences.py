"""Licence notices in documents, found by conditional compression.

Text that repeats a licence notice compresses to little when the notice is given as a
dictionary. Blocks of text that mention licensing terms are compressed once alone and once with
each template as a raw Zstandard dictionary. The templates that save anything are then compared
with the block word by word, and a licence counts only if nearly all of its notice's words stand there.
Where several notices claim the same words, the one whose template saved most has them.
"""

from __future__ import annotations

import re
from collections import defaultdict
from difflib import SequenceMatcher

import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
       "the following conditions are met")
BSD_CLAUSES = ("Redistributions of source code must retain the above copyright notice, this list of conditions and the "
               "following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list "
               "of conditions and the following disclaimer in the documentation and/or other materials provided with the "
               "distribution.")
GNU = [("GPL", "General Public", "2.0", "2"), ("GPL", "General Public", "3.0", "3"),
       ("LGPL", "Library General Public", "2.0", "2"), ("LGPL", "Lesser General Public", "2.1", "2.1"),
       ("LGPL", "Lesser General Public", "3.0", "3"),
       ("AGPL", "Affero General Public", "3.0", "3")]
CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
# Public licence notices by SPDX identifier; a licence may have several usual wordings.
TEMPLATES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at"],
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction"],
    "BSD": [BSD],  # no clause follows that tells which
    "BSD-2-Clause": [f"{BSD}: {BSD_CLAUSES} This software is provided by the copyright holders and contributors \"as is\""],
    "BSD-3-Clause": [f"{BSD}: {BSD_CLAUSES} Neither the name of the copyright holder nor the names of its contributors "
                     "may be used to endorse or promote products derived from this software"],
    **{f"{name}-{version}-only": [f"This work is licensed under the GNU {title} License, version {number}."]
       for name, title, version, number in GNU},
    **{f"{name}-{version}-or-later": [
        f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {title} "
        f"License as published by the Free Software Foundation, either version {number} of the License, or (at your "
        "option) any later version."] for name, title, version, number in GNU},
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    **{f"CC-{short}-4.0": [
        f"Licensed under CC {short} 4.0.",
        f"This work is licensed under a Creative Commons {title} 4.0 International License."]
       for short, title in CREATIVE_COMMONS.items()},
}
# How people name a licence in a sentence of their own.
NAMES = {"MIT": ["licensed under the MIT License"], "ISC": ["licensed under the ISC License"], "Apache-2.0": ["Apache License 2.0", "Apache License, Version 2.0"],
         "BSD-2-Clause": ["BSD 2-Clause License"], "BSD-3-Clause": ["BSD 3-Clause License"],
         "MPL-2.0": ["Mozilla Public License 2.0"],
         **{f"{name}-{version}": [f"GNU {title} License v{version}", f"GNU {title} License v{number}"]
            for name, title, version, number in GNU},
         **{f"CC-{short}-{version}": [f"licensed under CC {short} {version}"] for short in CREATIVE_COMMONS for version in ("3.0", "4.0")}}
for _name, _texts in NAMES.items():
    TEMPLATES[_name] = [*TEMPLATES.get(_name, []), *_texts]
for _name in list(TEMPLATES):
    TEMPLATES[_name] = [*TEMPLATES[_name], f"SPDX-License-Identifier: {_name}"]
# Notices are sought around these words.
CUE = re.compile(r"licen[cs]e|redistribut|permission is hereby|hereby granted|\bCC[ -]BY", re.IGNORECASE)
WORD = re.compile(r"[A-Za-z0-9.+-]*[A-Za-z0-9]")
# Words that tell licences apart: none of a notice's may be missing, and no variant's may be added.
VARIANT = r"lesser|affero|nc|nd|sa|noncommercial|noderivatives|noderivs|sharealike"
TELLING = re.compile(rf"v?[0-9][0-9.]*|apache|mit|mozilla|gnu|library|later|neither|by-.*|attribution.*|{VARIANT}")
VARIANT = re.compile(VARIANT)
FOUND = "array<struct<licence:string,start:int,end:int,saved:double,missing:int,changed:int>>"
BLOCK = 1000  # characters around a cue that are looked at together


class LicenceScanner:
    """Compressors for the templates; made once per task."""

    def __init__(self, templates: dict[str, list[str]], most_missing: float):
        self.most_missing = most_missing
        self.templates = [(name, WORD.findall(text.lower()), self._compressor(text))
                          for name, texts in templates.items() for text in texts]
        self.plain = self._compressor(None)

    @staticmethod
    def _compressor(text: str | None) -> zstandard.ZstdCompressor:
        given = text and zstandard.ZstdCompressionDict(text.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        return zstandard.ZstdCompressor(level=19, dict_data=given or None, write_content_size=False,
                                        write_checksum=False, write_dict_id=False)

    def blocks(self, text: str) -> list[tuple[int, int]]:
        """(start, end) of the stretches around cues; overlapping ones are one."""
        found: list[tuple[int, int]] = []
        for cue in CUE.finditer(text):
            start, end = max(0, cue.start() - BLOCK // 2), min(len(text), cue.end() + BLOCK // 2)
            if found and start <= found[-1][1] and end - found[-1][0] <= 4 * BLOCK:
                found[-1] = found[-1][0], end
            else:
                found.append((start, end))
        return found

    def scan(self, text: str | None) -> list[tuple]:
        """(licence, start, end, saved, missing, changed) of each notice, in order of start."""
        found = {}
        for start, end in self.blocks(text or ""):
            block = text[start:end]
            data = block.encode("utf-8", "surrogatepass")
            alone = len(self.plain.compress(data))
            words = [(m.group().lower(), m.start(), m.end()) for m in WORD.finditer(block)]
            places = defaultdict(list)
            for i, (word, _, _) in enumerate(words):
                places[word].append(i)
            for name, wanted, compressor in self.templates:
                gain = alone - len(compressor.compress(data))
                if gain <= 0:
                    continue
                for at, to, missing, changed in self._notices(wanted, [w for w, _, _ in words], places):
                    place = start + words[at][1], start + words[to - 1][2]
                    rank = (-gain, missing + changed - len(wanted), name)
                    if place not in found or rank < found[place][0]:
                        found[place] = rank, (name, *place, gain / alone, missing, changed)
        best: list[tuple] = []
        for (start, end), (rank, notice) in sorted(found.items(), key=lambda f: (f[1][0], f[0])):
            if all(end <= other[1] or other[2] <= start for other in best):
                best.append(notice)
        return sorted(best, key=lambda notice: notice[1:3])

    def _notices(self, wanted: list[str], words: list[str], places: dict[str, list[int]]):
        """(first word, end, missing, changed) where the words stand almost as in the template.

        Of any words of the template that are more than may be missing, each notice has at least
        one, so it is enough to look around the rarest of them.
        """
        slack = 2 + len(wanted) // 20
        rarest = sorted(range(len(wanted)), key=lambda i: len(places.get(wanted[i], ())))
        anchors = rarest[:int(self.most_missing * len(wanted)) + 1]
        for first in sorted({max(0, at - i - slack) for i in anchors for at in places.get(wanted[i], ())}):
            there = words[first:first + len(wanted) + 2 * slack]
            same = [m for m in SequenceMatcher(None, wanted, there, autojunk=False).get_matching_blocks() if m.size]
            missing = len(wanted) - sum(m.size for m in same)
            if same and missing <= self.most_missing * len(wanted):
                begin, end = same[0].b, same[-1].b + same[-1].size
                lost = set(range(len(wanted))).difference(*(range(m.a, m.a + m.size) for m in same))
                others = set(range(begin, end)).difference(*(range(m.b, m.b + m.size) for m in same))
                if any(TELLING.fullmatch(wanted[i]) for i in lost) or any(VARIANT.fullmatch(there[i]) for i in others):
                    continue
                yield first + begin, first + end, missing, end - begin - sum(m.size for m in same)


def find_licences(docs: DataFrame, templates: dict[str, list[str]] = TEMPLATES, most_missing: float = 0.1) -> DataFrame:
    """`docs` with `licences`, an array of the licence notices in `text` in order of place.

    Each has the licence, start and end in characters from 0, the share of the block's compressed
    size that the template saved, how many words of the notice are missing and how many others stand
    between them. Up to `most_missing` of a notice's words may be missing, but none that tells licences apart.
    Texts are read whole. Null and empty texts have no notice, repeated rows give the same again, and a column named licences is replaced.
    """
    @F.pandas_udf(FOUND)
    def scan(texts: pd.Series) -> pd.Series:
        scanner = LicenceScanner(templates, most_missing)
        names = ("licence", "start", "end", "saved", "missing", "changed")
        return pd.Series([[dict(zip(names, notice)) for notice in scanner.scan(text)] for text in texts], dtype=object)

    return docs.withColumn("licences", scan(F.col("text").cast("string")))
