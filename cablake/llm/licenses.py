"""Finds licence notices in documents, also slightly changed ones.

Words are compared without punctuation, so comment marks at the start of lines,
quotes and full stops make no difference.  Every template is a set of shingles
of five words.  Overlapping windows of a
template's size that hold at least one of its shingles get a MinHash
signature; bands of the signature retrieve templates of that size.  A window
that overlaps a match by half in Jaccard similarity is retrieved with a
probability above 0.99.  The match itself is exact: at least four fifths of
the template's shingles must stand in the text around the window.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cablake.llm.text import SPACE, mix, slices, split_words, text_buffer

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
BANDS, ROWS = 16, 2
MATCH = pa.struct([("license", pa.string()), ("start_word", pa.int64()), ("containment", pa.float64())])
MATCH_TYPE = "array<struct<license: string, start_word: long, containment: double>>"

# ASCII punctuation becomes white space.
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[[i for i in range(33, 127) if not chr(i).isalnum()]] = 32

# Names of licences and the notices by which texts declare them.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0'),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("BSL-1.0", 'Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license (the "Software") to use, reproduce, display, distribute, execute, and transmit the Software, and to prepare derivative works of the Software, and to permit third-parties to whom the Software is furnished to do so, all subject to the following:'),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("MIT", "Released under the MIT License."),
    ("MIT", 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:'),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("PostgreSQL", "Permission to use, copy, modify, and distribute this software and its documentation for any purpose, without fee, and without a written agreement is hereby granted, provided that the above copyright notice and this paragraph and the following two paragraphs appear in all copies."),
    ("Unlicense", "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means."),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software. Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:"),
]


def without_punctuation(buffer: np.ndarray) -> np.ndarray:
    """UTF-8 text with spaces for ASCII punctuation, typographic quotes,
    dashes and bullets (U+2000 to U+203F) and no-break spaces."""
    plain = _PLAIN[buffer]
    wide = np.flatnonzero((buffer[:-2] == 0xE2) & (buffer[1:-1] == 0x80))
    plain[wide] = plain[wide + 1] = plain[wide + 2] = 32
    narrow = np.flatnonzero((buffer[:-1] == 0xC2) & (buffer[1:] == 0xA0))
    plain[narrow] = plain[narrow + 1] = 32
    return plain


def word_number(text: np.ndarray, at: int) -> int:
    """Which word of ``text``, counted between white space, holds byte ``at``."""
    gap = np.concatenate([[True], SPACE[text[:at + 1]]])
    return int((~gap[1:] & gap[:-1]).sum()) - 1


def band_keys(windows: np.ndarray) -> np.ndarray:
    """Keys of every row of shingle hashes, one per band of its MinHash signature."""
    seeds = np.random.default_rng(21).integers(0, 2**63, BANDS * ROWS).astype(np.uint64)
    least = np.stack([mix(windows ^ seed).min(1) for seed in seeds], axis=1).reshape(-1, BANDS, ROWS)
    key = np.arange(BANDS, dtype=np.uint64) + np.zeros((len(windows), 1), np.uint64)
    for row in range(ROWS):
        key = mix(key * np.uint64(31) + least[:, :, row])
    return key


class TemplateIndex:
    """Templates by size, with the keys that retrieve them."""

    def __init__(self, templates: Sequence[tuple[str, str]], containment: float = MIN_CONTAINMENT) -> None:
        self.names, self.containment = [name for name, _ in templates], containment
        self.shingles, self.sizes = [], {}
        for i, (_, text) in enumerate(templates):
            buffer, offsets = text_buffer(pa.array([text]))
            words = split_words(without_punctuation(buffer), offsets)
            own = words.shingles(SHINGLE_WORDS)[0]
            self.shingles.append(np.unique(own))
            if len(own):
                self.sizes.setdefault(len(own), []).append((i, band_keys(own[None])[0]))
        self.known = np.unique(np.concatenate([np.zeros(0, np.uint64), *self.shingles]))

    def column(self, text: Column) -> Column:
        """The matches of a text column."""
        index = self

        @F.arrow_udf(MATCH_TYPE)
        def license_notices(column: pa.Array) -> pa.Array:
            return index.matches(column)

        return license_notices(text)

    def matches(self, column: pa.Array) -> pa.Array:
        """Matches of every text, one per licence: the most complete, then the earliest."""
        buffer, offsets = text_buffer(column)
        rows: dict[tuple[int, str], tuple[float, int]] = {}
        for a, b in slices(offsets):
            for doc, template, start, share in self._matches(buffer[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]):
                key = a + doc, self.names[template]
                rows[key] = max(rows.get(key, (0.0, 0)), (share, -start))
        out: list[list[dict]] = [[] for _ in range(len(column))]
        for (doc, name), (share, start) in sorted(rows.items()):
            out[doc].append({"license": name, "start_word": -start, "containment": share})
        return pa.array(out, pa.list_(MATCH))

    def _matches(self, buffer: np.ndarray, offsets: np.ndarray) -> list[tuple[int, int, int, float]]:
        words, out = split_words(without_punctuation(buffer), offsets), []
        hashes, whole = words.shingles(SHINGLE_WORDS)
        mask = np.zeros(1 << 16, bool)
        mask[(self.known >> np.uint64(48)).astype(np.int64)] = True
        seeds = np.flatnonzero(mask[(hashes >> np.uint64(48)).astype(np.int64)] & whole)
        seeds = seeds[np.isin(hashes[seeds], self.known)]
        first = words.first[words.doc[seeds]]
        last = words.first[words.doc[seeds] + 1] - SHINGLE_WORDS
        for size, templates in self.sizes.items() if len(seeds) else ():
            # Windows start at every fourth of their size; those around a seed, within its document.
            step = max(size // 4, 1)
            nearest = (seeds - first) // step
            starts = (nearest[:, None] - np.arange(-(-size // step) + 1)) * step + first[:, None]
            starts = np.clip(starts, first[:, None], np.maximum(last[:, None] - size + 1, first[:, None]))
            starts = np.unique(starts)
            end = words.first[words.doc[starts] + 1] - SHINGLE_WORDS
            for at in range(0, len(starts), 4096):
                start, stop = starts[at:at + 4096], end[at:at + 4096]
                keys = band_keys(hashes[np.minimum(start[:, None] + np.arange(size), stop[:, None])])
                for template, wanted in templates:
                    for i in np.flatnonzero((keys == wanted).any(1)):
                        low = max(start[i] - step, words.first[words.doc[start[i]]])
                        around = hashes[low:min(start[i] + size + step, stop[i] + 1)]
                        own = np.isin(around, self.shingles[template])
                        share = len(np.unique(around[own])) / len(self.shingles[template])
                        if share >= self.containment:
                            doc = int(words.doc[start[i]])
                            at = words.start[low + np.argmax(own)] - offsets[doc]
                            out.append((doc, template, word_number(buffer[offsets[doc]:offsets[doc + 1]], at), share))
        return out


def find_licenses(documents: DataFrame, templates: Sequence[tuple[str, str]] = TEMPLATES,
                  containment: float = MIN_CONTAINMENT) -> DataFrame:
    """``(doc_id, license, start_word, containment)`` for every document row
    and licence whose notice it holds.  ``start_word`` counts words between
    white space, from 0.

    Documents without a notice, with a NULL text or with fewer than five words
    are absent, templates of fewer than five words match nothing, a NULL
    ``doc_id`` stays NULL, and extra columns are ignored.
    """
    found = documents.select("doc_id", F.explode(TemplateIndex(templates, containment).column(F.col("text"))).alias("match"))
    return found.select("doc_id", "match.*")
