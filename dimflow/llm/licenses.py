"""License notices in documents.

Overlapping windows of a text are compared with license templates by MinHash.
Every band is one minimum, and there are enough bands that a window which
shares a fourth of its shingles with a template misses it once in a million.
Whatever is retrieved is then verified: the share of the template's shingles
that stand together in the text is counted exactly.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.llm.wordhash import shingle_hashes, word_hashes, words_of
from dimflow.session import read_table

#: Opening sentences of common license notices.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
           "that the following conditions are met",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0",
    "GPL": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
           "General Public License as published by the Free Software Foundation",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
           "hereby granted",
    "MIT": "Released under the MIT License",
    "MIT-text": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                "associated documentation files",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
}


def _wordings() -> list[tuple[str, str]]:
    """Other usual wordings, as (license, text): names with their versions, in notices and above license bodies."""
    out = [("Apache-2.0", f"Apache License {v}") for v in ("2.0", "Version 2.0", "v2.0")]
    out += [("MPL-2.0", f"Mozilla Public License {v}") for v in ("2.0", "Version 2.0", "v. 2.0", "v2.0")]
    out += [(name, f"under the {name} License") for name in ("MIT", "BSD", "ISC")]
    out += [("MIT", "The MIT License (MIT)"), ("CC0-1.0", "CC0 1.0 Universal")]
    for short, kind, versions in (("GPL", "", ("2", "3")), ("LGPL", "Lesser ", ("2.1", "3")), ("AGPL", "Affero ", ("3",))):
        full = f"{kind}General Public License"
        header = f"is free software: you can redistribute it and/or modify it under the terms of the GNU {full} as published by the Free Software Foundation"
        if kind:
            out.append((short, header))
        for v in versions:
            name = f"{short}-{v if '.' in v else v + '.0'}"
            out += [(name, text) for text in (
                f"{full} version {v}", f"{full} v{v}", f"{full} {v}", f"under the {short} v{v}", f"under the {short} version {v}",
                *(f"{verb} under the {short}v{v}" for verb in ("licensed", "released", "distributed")),
                f"{header}, either version {v} of the License", f"{header}, version {v} of the License")]
    words = {"BY": "Attribution", "NC": "NonCommercial", "SA": "ShareAlike", "ND": "NoDerivatives"}
    for kind in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND"):
        full = "-".join(words[k] for k in kind.split("-"))
        for v in ("2.0", "2.5", "3.0", "4.0"):
            out += [(f"CC-{kind}-{v}", f"CC {kind} {v}"), (f"CC-{kind}-{v}", f"Creative Commons {full} {v}")]
    return out


WORDINGS = _wordings()

SHINGLE, CONTAINED = 4, 0.8

#: Shingles in a window, which starts every half window; bands of one minimum each.
WINDOW, BANDS = 4, 48

#: Odd factors: each orders all 64-bit hashes in a way of its own.
FACTORS = np.random.default_rng(1).integers(0, 1 << 63, (BANDS, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)

#: Shingles that are compared at once, a multiple of half a window.
STRETCH = 8192


@lru_cache(maxsize=4)
def _index(templates: tuple[tuple[str, str], ...]) -> tuple[list[np.ndarray], list[np.ndarray], np.ndarray, np.ndarray]:
    """Shingles of each template, those with a number, its minima (template, band), and for each band which low 16 bits occur."""
    shingles = [shingle_hashes(word_hashes(text), SHINGLE) for _, text in templates]
    numbered = []
    for (_, text), known in zip(templates, shingles):
        words = words_of(text.lower())
        numbered.append(known[[any(c.isdigit() for w in words[i:i + SHINGLE] for c in w) for i in range(len(known))]])
    minima = np.array([(s * FACTORS).min(axis=1) for s in shingles])
    seen = np.zeros((BANDS, 1 << 16), dtype=bool)
    for band in range(BANDS):
        seen[band, minima[:, band] & np.uint64(0xFFFF)] = True
    return shingles, numbered, minima, seen


def find_licenses(text: str | None, templates: tuple[tuple[str, str], ...]) -> list[tuple[str, int, int, float]]:
    """(license, first word, end word, share of the template's shingles) of every notice in a text.

    Numbers must be the template's own, so one version is never taken for
    another. Where several templates fit, the one with most shingles there counts.
    """
    shingles = shingle_hashes(word_hashes(text), SHINGLE)
    if not shingles.size:
        return []
    known, numbered, minima, seen = _index(templates)
    half = WINDOW // 2
    retrieved: set[tuple[int, int]] = set()
    for begin in range(0, len(shingles), STRETCH):
        some = shingles[begin:begin + STRETCH + half]  # the last window reaches into the next stretch
        least = np.minimum.reduceat(some * FACTORS, np.arange(0, len(some), half), axis=1)
        least[:, :-1] = np.minimum(least[:, :-1], least[:, 1:])
        for band, at in np.argwhere(seen[np.arange(BANDS)[:, None], least & np.uint64(0xFFFF)]):
            retrieved.update((int(t), begin // half + int(at)) for t in np.flatnonzero(minima[:, band] == least[band, at]))
    found = {}
    for t, at in sorted(retrieved):
        size = len(known[t])
        low = max(0, at * half - size)
        held = np.flatnonzero(np.isin(shingles[low:at * half + WINDOW + size], known[t])) + low
        # The stretch of a template's length that holds most of its shingles, the first of equals.
        inside = [len(np.unique(shingles[held[(held >= a) & (held < a + size)]])) for a in held]
        if inside and max(inside) >= CONTAINED * size:
            first = int(held[int(np.argmax(inside))])
            last = int(held[held < first + size].max())
            if np.isin(numbered[t], shingles[first:last + 1]).all():
                found[t, first] = (max(inside), (templates[t][0], first, last + SHINGLE, max(inside) / size))
    best: list[tuple[str, int, int, float]] = []
    for _, notice in sorted(found.values(), key=lambda f: (-f[0], -f[1][3], f[1])):
        if all(notice[2] <= first or end <= notice[1] for _, first, end, _ in best):
            best.append(notice)
    return sorted(best, key=lambda f: f[1:3] + f[:1])


def license_notices(text: Column, templates: dict[str, str] | None = None) -> Column:
    """Notices in a text column: ``array<struct<license, first_word, end_word, contained>>``.

    Without ``templates`` all usual wordings are known. Template texts need four words or more. NULL and empty texts have none.
    """
    known = tuple(sorted(templates.items() if templates else [*TEMPLATES.items(), *WORDINGS]))

    @F.pandas_udf("array<struct<license: string, first_word: bigint, end_word: bigint, contained: double>>")
    def find(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: find_licenses(t, known))

    return find(text)


def licensed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the license notices it holds, in the order of the text."""
    found = read_table(spark, tables_dir, "documents").select("doc_id", license_notices(F.col("text")).alias("notices"))
    return found.select("doc_id", F.array_sort(F.array_distinct("notices.license")).alias("licenses"), "notices")
