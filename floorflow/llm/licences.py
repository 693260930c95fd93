"""Find licence notices in documents and name their family.

Each line, and each line with those after it that a wrapped notice could reach, is a
paragraph.  Paragraphs are classified by softmax regression over hashed one- and two-word
grams.  The classifier learns from edited copies of known notices, from notices
of invented licences, which form the unknown class, and from a bounded number of ordinary
paragraphs.  Its scores are calibrated on examples it didn't learn from, and a notice
counts only if the paragraph also holds most words of a known or general notice in their
order.
"""

from __future__ import annotations

from collections.abc import Iterator
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorflow.llm import words

#: Common notices of each licence family.
NOTICES = {
    "apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
    ],
    "mit": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ],
    "gpl-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License, version 3.",
    ],
    "gpl-2.0": ["This work is licensed under the GNU General Public License, version 2."],
    "lgpl": ["This library is licensed under the GNU Lesser General Public License."],
    "agpl-3.0": ["This work is licensed under the GNU Affero General Public License, version 3."],
    "bsd": [
        "Released under the BSD License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    ],
    "mpl-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "cc-by-sa": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "cc-by": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "cc0": ["Dedicated to the public domain under CC0 1.0."],
    "reserved": ["Copyright. All rights reserved."],
}
#: What notices of any licence have in common; braces stand for its name and version.
GENERAL_NOTICES = [
    "Licensed under the {} License.",
    "Released under the {} Public License, version {}.",
    "This work is licensed under {}.",
    "Distributed under the terms of the {} licence.",
]
UNKNOWN, PROSE = "unknown", "none"
#: Words of the longest notice, so as many may follow the line in which one starts.
MOST_WORDS = max(len(notice.split()) for notices in NOTICES.values() for notice in notices)
CLASSES = [*NOTICES, UNKNOWN, PROSE]
FEATURE_BITS = 16
COPIES = 60
MAX_PROSE_DOCUMENTS = 400
EPOCHS, STEP = 6, 0.5
LEAST_CHANCE, LEAST_COMMON = 0.5, 0.7


def _grams(hashes: np.ndarray) -> np.ndarray:
    """Cells of the single words and pairs; the first cell is in every text and holds the bias."""
    both = np.concatenate([[np.uint64(0)], hashes, words.window_hashes(hashes, 2)])
    return (both >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)


def _hashes(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), np.uint8)
    return words.hash_words(data, np.array([0, len(data)]), words.WORDS_ONLY)[0]


def _notice_examples(random: np.random.Generator) -> list[tuple[np.ndarray, int]]:
    """Notices with words dropped or doubled and others around them, and invented licences."""
    made_up = lambda: "".join(random.choice(list("abcdefghilmnoprstuv"), random.integers(3, 9)))
    examples = []
    for family, notices in NOTICES.items():
        for notice in notices:
            for copy in range(COPIES):
                text = [w for w in notice.split() if copy == 0 or random.random() > 0.05]
                text = [made_up() for _ in range(random.integers(0, 4) * (copy > 0))] + text
                examples.append((_hashes(" ".join(text)), CLASSES.index(family)))
    for copy in range(COPIES * 6):
        examples.append((_hashes(GENERAL_NOTICES[copy % len(GENERAL_NOTICES)].format(made_up().title(), random.integers(1, 9))), CLASSES.index(UNKNOWN)))
    return examples


def _chances(weights: np.ndarray, grams: np.ndarray, heat: float = 1.0) -> np.ndarray:
    scores = weights[grams].sum(axis=0) / np.sqrt(max(1, len(grams))) / heat
    powers = np.exp(scores - scores.max())
    return powers / powers.sum()


def train_notices(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> tuple[np.ndarray, float]:
    """Weights per gram and class, and the temperature that calibrates the chances.

    Ordinary paragraphs come from at most ``MAX_PROSE_DOCUMENTS`` documents, those with the
    least id hashes; paragraphs that mention licences or copyright are left out.
    """
    random = np.random.default_rng(8)
    examples = _notice_examples(random)
    sample = documents.select(F.substring(text_column, 1, 20_000).alias("text"), F.xxhash64(id_column).alias("at")).orderBy("at").limit(MAX_PROSE_DOCUMENTS)
    lines = sample.select(F.explode(F.split("text", "\n")).alias("line")).where("not line rlike '(?i)licen[cs]e|copyright|permission|rights|CC0|CC BY'")
    examples += [(_hashes(r["line"][:2000]), CLASSES.index(PROSE)) for r in lines.limit(20 * MAX_PROSE_DOCUMENTS).collect()]
    examples = [(_grams(h), label) for h, label in examples if len(h)]
    random.shuffle(examples)
    held, learned = examples[::5], [e for i, e in enumerate(examples) if i % 5]
    weights = np.zeros((1 << FEATURE_BITS, len(CLASSES)), np.float32)
    for _ in range(EPOCHS):
        for grams, label in learned:
            slope = _chances(weights, grams)
            slope[label] -= 1
            np.subtract.at(weights, grams, (STEP / np.sqrt(len(grams)) * slope).astype(np.float32))
    loss = lambda heat: -sum(np.log(max(1e-9, _chances(weights, g, heat)[label])) for g, label in held)
    return weights, min((0.25, 0.5, 0.75, 1.0, 1.5, 2.0, 3.0), key=loss)


def _common(paragraph: str, notices: list[str]) -> float:
    """The greatest share of a notice's words that the paragraph has in the same order."""
    split = lambda text: "".join(c if c.isalnum() else " " for c in text.lower()).split()
    own, best = split(paragraph), 0.0
    for notice in notices:
        wanted = split(notice)
        same = SequenceMatcher(None, own, wanted, autojunk=False).get_matching_blocks()
        best = max(best, sum(b.size for b in same) / len(wanted))
    return best


def _wrapped(bounds: np.ndarray, first: np.ndarray, filled: np.ndarray, row_bytes: np.ndarray) -> np.ndarray:
    """For each line with words, the last one that a notice starting in it can reach.

    Lines are numbered within ``filled``.  Notices don't cross blank lines or a text's end.
    """
    new = np.isin(bounds[filled], row_bytes)
    new[1:] |= np.diff(filled) > 1
    block = np.cumsum(new)
    ends = first[filled + 1]
    return np.minimum(np.searchsorted(ends, ends + MOST_WORDS), np.searchsorted(block, block, side="right") - 1)


def _family(text: str, chances: np.ndarray) -> tuple[str, float, float] | None:
    """Family, its chance and the share of a notice found, if the text holds a notice."""
    best = int(np.argmax(chances[: CLASSES.index(PROSE)]))
    family, common = CLASSES[best], _common(text, NOTICES.get(CLASSES[best], GENERAL_NOTICES))
    if family != UNKNOWN and (chances[best] < LEAST_CHANCE or common < LEAST_COMMON):
        family, common = UNKNOWN, _common(text, GENERAL_NOTICES)
    return (family, float(chances[best]), common) if common >= LEAST_COMMON else None


def _trimmed(lines: list[str], family: str, common: float) -> tuple[int, int]:
    """The fewest of the lines, from and to, that hold as much of a notice."""
    start, end = 0, len(lines)
    enough = lambda: _common("\n".join(lines[start:end]), NOTICES.get(family, GENERAL_NOTICES)) >= common
    while start < end and enough():
        end -= 1
    end += 1
    while start < end and enough():
        start += 1
    return start - 1, end


def find_licences(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """All licence notices: ``id_column, paragraph, family, chance, common, notice``.

    ``paragraph`` is the number of its first line from 0, ``common`` the share of the closest known
    notice found in it, and ``notice`` the paragraph itself.  A notice whose family isn't
    sure or not confirmed has the family ``unknown``.  Every line is in one notice at most,
    rather of a known family than unknown.  Null and empty texts have none.
    """
    weights, heat = train_notices(documents, id_column, text_column)
    shared = documents.sparkSession.sparkContext.broadcast((weights, heat))
    prose = CLASSES.index(PROSE)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, heat = shared.value
        for batch in batches:
            for piece in words.pieces(batch.column(1), words.WORDS_ONLY):
                breaks = np.flatnonzero(piece.bytes == 0x0A)
                bounds = np.unique(np.concatenate([piece.row_bytes, breaks]))
                first = np.searchsorted(piece.starts, bounds)
                if not len(piece.hashes):
                    continue
                single = (piece.hashes >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
                double = np.zeros(len(single), np.int64)
                double[:-1] = (words.window_hashes(piece.hashes, 2) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
                scores = weights[single]
                pairs = weights[double]
                filled = np.flatnonzero(np.diff(first))
                starts, ends = first[filled], first[filled + 1]
                summed = np.concatenate([np.zeros((1, len(CLASSES))), np.cumsum(scores + pairs, axis=0, dtype=np.float64)])

                def rate(last: np.ndarray) -> np.ndarray:
                    """Chances of the paragraphs from each line to its last one."""
                    end = ends[last]
                    totals = summed[end] - summed[starts] - pairs[end - 1] + weights[0]  # no pair crosses a paragraph's end
                    totals = totals / np.sqrt(2 * (end - starts))[:, None] / heat
                    chances = np.exp(totals - totals.max(axis=1, keepdims=True))
                    return chances / chances.sum(axis=1, keepdims=True)

                lines, last = np.arange(len(filled)), _wrapped(bounds, first, filled, piece.row_bytes)
                text = lambda k: piece.bytes[bounds[filled[k]] : bounds[filled[k] + 1]].tobytes().decode().strip("\n")
                hits = []
                for wrapped, to in ((False, lines), (True, last)):
                    chances = rate(to)
                    for k in np.flatnonzero((chances[:, prose] < 1 - LEAST_CHANCE) & ((to > lines) | (not wrapped))):
                        own = [text(at) for at in range(k, to[k] + 1)]
                        if hit := _family("\n".join(own), chances[k]):
                            start, end = _trimmed(own, hit[0], hit[2]) if wrapped else (0, 1)
                            hits.append((hit[0] == UNKNOWN, wrapped, -hit[2], end - start, int(k) + start, *hit, "\n".join(own[start:end])))
                found, taken = [], set()
                for *_, size, k, family, chance, common, notice in sorted(hits):
                    if taken.isdisjoint(range(k, k + size)):
                        taken.update(range(k, k + size))
                        start = bounds[filled[k]]
                        row = int(np.searchsorted(piece.row_bytes, start, side="right")) - 1
                        number = int(np.searchsorted(breaks, start, side="right") - np.searchsorted(breaks, piece.row_bytes[row]))
                        found.append((piece.first_row + row, number, family, chance, common, notice))
                if found:
                    rows, *columns = zip(*found)
                    kinds = [pa.int64(), pa.string(), pa.float64(), pa.float64(), pa.string()]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(rows)), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                        ["id", "paragraph", "family", "chance", "common", "notice"],
                    )

    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    found = texts.mapInArrow(scan, "id long, paragraph long, family string, chance double, common double, notice string")
    return found.withColumnRenamed("id", id_column)
