"""Corpus operators against brute-force versions, exact round trips and held-out labels.

All texts here are made up for the tests.
"""

import itertools
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from floorflow.llm import chat, queries, tokens
from floorflow.llm.components import connected_components
from floorflow.llm.decontamination import drop_leaking, find_leaks
from floorflow.llm.fingerprints import fingerprint, likeness
from floorflow.llm.language_model import score_against_wanted
from floorflow.llm.licences import find_licences
from floorflow.llm.lines import without_repeated_lines
from floorflow.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from floorflow.llm.packing import pack_pieces, plan_packing, token_pieces
from floorflow.llm.quality import score_quality, train_quality
from floorflow.llm.token_store import TokenStore, read_documents, write_store
from floorflow.sources.tables import new_work_dir

TEXTS = "doc_id long, text string"


def words(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdeiou", k=draw.randint(2, 7))) for _ in range(n)]


@pytest.fixture(scope="module")
def documents(spark):
    """Odd rows, exact copies, near copies and unrelated texts."""
    rows = [(1, None), (2, ""), (3, " \n\t"), (4, "Two words"), (5, "two  WORDS"), (None, "two words")]
    for group in range(12):
        base = words(group, 60 + 40 * group)
        for copy in range(5):
            changed = list(base)
            for k in range(copy * (1 + group // 4)):
                changed[(k * 37 + copy) % len(changed)] = f"x{group}y{copy}z{k}"
            rows.append((100 * group + copy + 10, " ".join(changed)))
    rows += [(5000, " ".join(words(99, 60_000))), (5001, rows[10][1]), (5001, rows[10][1])]
    return spark.createDataFrame(rows, TEXTS).repartition(3).cache()


def test_components_of_a_long_chain_and_a_hub(spark):
    links = [(k, k + 1) for k in range(100, 140)] + [(7, k) for k in range(200, 260)] + [(3, 3), (None, 4), (139, 140)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {tuple(r) for r in found} == {(k, 100) for k in range(100, 141)} | {(k, 7) for k in [7, *range(200, 260)]}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_duplicates_equal_brute_force(documents):
    sets = {}
    for doc_id, text in documents.where("doc_id is not null").collect():
        own = re.findall("[^\x20\x09-\x0d]+", (text or "").lower())
        sets[doc_id] = {tuple(own[k : k + 5]) for k in range(max(1, len(own) - 4))} if own else set()
    component = {d: d for d in sets}
    for _ in sets:
        for a, b in itertools.combinations(sets, 2):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                component[a] = component[b] = min(component[a], component[b])
    rows = near_duplicate_groups(documents).collect()
    assert len(rows) == documents.count()
    for r in rows:
        if r.doc_id is None:
            assert r.kept and r.component_id is None
        else:
            assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), component[r.doc_id], component[r.doc_id] == r.doc_id)
    assert len(set(component.values())) < len(sets) - 15
    extra = documents.withColumn("component_id", F.lit("own"))
    assert drop_near_duplicates(extra).columns == extra.columns


def test_repeated_lines_keep_the_first_occurrence(spark):
    long = " ".join(words(5, 200))
    nearly = long.replace(long.split()[100], "changed")
    rows = [(1, "One, two three four five!\nshort line"), (2, "short line\none two THREE four five\nother words that stay here"), (3, None), (4, ""), (5, long), (6, nearly)]
    found = {r.doc_id: (r.text, r.n_removed) for r in without_repeated_lines(spark.createDataFrame(rows, TEXTS)).collect()}
    assert found[1] == (rows[0][1], 0)
    assert found[2] == ("short line\nother words that stay here", 1)
    assert found[3] == (None, 0) and found[4] == ("", 0) and found[5] == (long, 0)
    assert without_repeated_lines(spark.createDataFrame([], TEXTS)).count() == 0


def test_copies_leave_no_stubs(spark):
    text = "Title.\none, two three (four) five\n\n\nEnd of it."
    rows = [(1, text), (2, text), (3, "one two three four five\n\n \n"), (4, "Only. Four words\nhere"), (5, "one two three four five\nsix - seven eight, nine ten"), (6, None)]
    docs = spark.createDataFrame(rows, TEXTS).withColumn("n_chars", F.length("text").cast("long"))
    found = {r.doc_id: r.text for r in corpus_pipeline.drop_repeated_lines(spark, docs, "").collect()}
    assert found == {1: text, 4: rows[3][1], 5: "six - seven eight, nine ten", 6: None}


def edits(one: list[str], other: list[str]) -> int:
    row = list(range(len(other) + 1))
    for i, a in enumerate(one, 1):
        last, row[0] = row[0], i
        for j, b in enumerate(other, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (a != b))
    return row[-1]


def test_edited_lines_are_found(spark):
    """Pairs with as many edits as are allowed, found by plain edit distance of words."""
    draw, rows, near = random.Random(3), [], set()
    for k in range(2000):
        line = words(1000 + k, draw.randint(7, 50))
        rows.append((2 * k, " ".join(line)))
        first = list(line)
        for _ in range(len(line) * 15 // 100):
            at = draw.randrange(len(line))
            line[at : at + draw.randint(0, 1)] = draw.choice([[], [f"new{draw.randrange(10**9)}"], [draw.choice(first)]])
        rows.append((2 * k + 1, " ".join(line)))
        if edits(first, line) <= max(len(first), len(line)) * 15 // 100:
            near.add(2 * k + 1)
    found = {r.doc_id for r in without_repeated_lines(spark.createDataFrame(rows, TEXTS)).where("n_removed > 0").collect()}
    assert len(near) > 1800 and found <= near
    assert len(found) >= 0.93 * len(near)


def test_leaks_with_other_numbers_and_names(spark):
    item = "A train leaves Paris at 9 km and Anna waits for 15 minutes before the train from Paris arrives there again"
    other = "So a train leaves Rome at 12 km and Maria waits for 8 minutes before the train from Rome arrives there again."
    mixed = other.replace("from Rome", "from Berlin").replace("Maria", "Rome")
    docs = spark.createDataFrame([(1, "Before. " + item), (2, other), (3, mixed), (4, None), (5, " ".join(words(1, 300)))], TEXTS)
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "too short")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_leaks(docs, benchmark).collect()}
    assert found == {(1, 7), (2, 7)}
    assert {r.doc_id for r in drop_leaking(docs, benchmark).collect()} == {3, 4, 5}
    assert find_leaks(docs, benchmark.limit(0)).count() == 0


def test_leaks_with_other_names_at_the_start_of_sentences(spark):
    short, long = "Anna buys 12 apples for 3 euros.", "Anna has 5 apples. Tom has 3 apples. Ben has 2 pears. How many do they have?"
    other = long.replace("Anna", "Maria Lopez").replace("Tom", "Mr. Smith").replace("Ben", "Eva").replace("5", "7")
    docs = spark.createDataFrame([(1, "So it is. Maria buys 15 apples for 4 euros."), (2, other), (4, "He buys many apples for 4 euros.")], TEXTS)
    benchmark = spark.createDataFrame([(7, short), (8, long)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.covered for r in find_leaks(docs, benchmark).collect()}
    assert found.keys() == {(1, 7), (2, 8)} and found[2, 8] == 1


def test_fingerprints_stay_alike_under_edits(spark):
    text, unrelated = " ".join(words(1, 800)), " ".join(words(2, 800))
    rows = spark.createDataFrame([(text, text), (text, text[:4000] + unrelated[4000:]), (text, unrelated), (None, ""), ("a", "b")], "a string, b string")
    same, edited, other, empty, short = (r[0] for r in rows.select(likeness(fingerprint("a"), fingerprint("b"))).collect())
    assert same == empty == 1.0 and 0 <= other < edited < 1 and 0 <= short <= 1


def test_fingerprints_of_short_texts(spark):
    rows = spark.createDataFrame([("the cat", "big dog"), ("Of.", "In."), ("a", "b"), ("the cat sat on the mat", "the cat sat on a mat"), ("é", "é"), ("", None)], "a string, b string")
    cat, of, one, edited, same, none = (r[0] for r in rows.select(likeness(fingerprint("a"), fingerprint("b"))).collect())
    assert max(cat, one) <= 0.5 < of < edited < 1 and same == none == 1


def test_packing_places_every_piece_once(spark, documents):
    exact = Tokenizer.from_file(tokens.default_vocabulary())
    pieces = token_pieces(documents)
    packed = pack_pieces(pieces).collect()
    for doc_id, text in documents.where("doc_id != 5001").collect():
        own = sorted((r for r in packed if r.doc_id == doc_id), key=lambda r: r.piece)
        ids = np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist()
        assert ids == [*exact.encode(text or "", add_special_tokens=False).ids, 1]
    sequences = {}
    for r in packed:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        places.sort()
        assert places[0][0] == 0 and all(a + n == b for (a, n), (b, _) in itertools.pairwise(places))
        assert sum(places[-1]) <= 4096
    assert pack_pieces(pieces.limit(0)).count() == 0


def test_packing_plan_of_cut_up_sequences():
    """Pieces of 500 full sequences fit into 500 again; the plan needs hardly more."""
    draw = random.Random(4)
    counts = np.zeros(1001, np.int64)
    for _ in range(500):
        cuts = [0, *sorted(draw.sample(range(1, 1000), draw.randint(1, 4))), 1000]
        np.add.at(counts, np.diff(cuts), 1)
    assert 500 <= plan_packing(counts, 1000)[:, 3].max() + 1 <= 505


def test_token_store_round_trip(spark, documents):
    path = new_work_dir(spark, "tokens")
    write_store(documents, path)
    exact = Tokenizer.from_file(tokens.default_vocabulary())
    wanted = [(d, [*exact.encode(t or "", add_special_tokens=False).ids, 2]) for d, t in documents.collect()]
    store = TokenStore(path)
    assert all(store.get(d).tolist() == ids for d, ids in wanted)
    assert store.get(5001, 1) is not None and store.get(5001, 2) is None and store.get(123_456) is None
    start = 0
    for r in sorted(read_documents(spark, path, documents).collect(), key=lambda r: r.start):
        assert r.start == start
        assert zlib.crc32(r.ids) in {zlib.crc32(np.array(ids, "<u4").tobytes()) for d, ids in wanted if d == r.doc_id}
        start += len(r.ids) // 4
    assert start == sum(len(ids) for _, ids in wanted)


def test_chat_takes_the_best_branch_and_reads_back(spark):
    fake = r"<|im_end|> <\|im_start|> \ <\\| <|"
    rows = [(1, 1, None, "user", fake, 0.0), (1, 2, 1, "assistant", "worse", 0.1), (1, 3, 1, "assistant", fake, 0.9), (1, 4, 3, None, None, None), (2, 1, 9, "assistant", "é", 1.0)]
    messages = spark.createDataFrame(rows, "tree long, message long, parent long, role string, text string, score double")
    loss = F.expr("transform(loss_spans, s -> substring(formatted, int(s.start) + 1, int(s.length)))")
    found = {r.tree: r for r in chat.format_conversations(messages).select("tree", chat.parse_turns(F.col("formatted")).alias("turns"), loss.alias("loss")).collect()}
    assert [tuple(t) for t in found[1].turns] == [("user", fake), ("assistant", fake), ("", "")]
    assert len(found[1].loss) == 1 and found[2].loss == ["é"]
    assert chat.format_conversations(messages, paths_per_tree=5).where("tree = 1").count() == 2


def test_roles_with_line_breaks(spark):
    roles = ["a\nb", "\\n", "\\\n\\\\", "\n\n<|im_end|>\n", "<\\|", ""]
    rows = [(k, 1, None, role, "text\nof it", 0.0) for k, role in enumerate(roles)]
    messages = spark.createDataFrame(rows, "tree long, message long, parent long, role string, text string, score double")
    found = {r.tree: [tuple(t) for t in r.turns] for r in chat.format_conversations(messages).select("tree", chat.parse_turns(F.col("formatted")).alias("turns")).collect()}
    assert found == {k: [(role, "text\nof it")] for k, role in enumerate(roles)}
    assert chat.format_conversations(messages.limit(0)).count() == 0


def test_quality_on_held_out_labels(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    scores = queries.document_quality(spark, folder).where("held_out")
    labelled = scores.join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("quality is not null").collect()
    assert np.mean([r.predicted == r.quality for r in labelled]) > 0.95


def test_quality_without_labels_or_text(spark, documents):
    weights = train_quality(documents, spark.createDataFrame([], "doc_id long, quality int"))
    assert {r.score for r in score_quality(documents, weights).collect()} == {0.5}


def test_language_model_prefers_wanted_texts(spark):
    rows = [(k, " ".join(words(k % 2, 50)[k % 7 :])) for k in range(40)] + [(100, None)]
    docs = spark.createDataFrame(rows, TEXTS)
    scores = {r.doc_id: r.score for r in score_against_wanted(docs, docs.where("doc_id % 4 = 0").select("doc_id")).collect()}
    assert max(scores[k] for k in range(0, 40, 2)) < min(scores[k] for k in range(1, 40, 2)) and scores[100] == 0


def test_language_model_counts_every_word_and_pair_by_itself(spark):
    texts = {k: words(k, 3000) for k in range(60)} | {60: [], 61: ["new"]}
    rows = [(k, " ".join(t)) for k, t in texts.items()]
    docs = spark.createDataFrame([*rows, rows[5], (None, None)], TEXTS)
    found = score_against_wanted(docs, docs.where("doc_id < 20").select("doc_id")).collect()
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.n_words) for r in found) == sorted([(-1, 0), (5, 3000), *((k, len(t)) for k, t in texts.items())])
    losses = {}
    for name, known in (("target_loss", [*range(20), 5]), ("background_loss", [*texts, 5])):
        single = Counter(w for k in known for w in texts[k])
        double = Counter(p for k in known for p in itertools.pairwise(texts[k]))
        everything = single.total() + 0.1 * len({w for t in texts.values() for w in t})
        first = {texts[k][0] for k in known if texts[k]}
        for k in (5, 30, 61):
            chances = [float(texts[k][0] in first), *(double[a, b] / max(1, single[a]) for a, b in itertools.pairwise(texts[k]))]
            losses[k, name] = np.mean([-np.log(0.5 * c + 0.5 * (single[w] + 0.1) / everything) for c, w in zip(chances, texts[k])])
    for r in found:
        for name in ("target_loss", "background_loss"):
            assert r[name] == pytest.approx(losses.get((r.doc_id, name), r[name]))


def test_licence_families(spark):
    rows = [(1, "some words\nLicensed under the Apache License, Version 2.0."), (2, "Released under the MIT License."), (3, None), (4, "")]
    rows += [(k, " ".join(words(k, 80))) for k in range(10, 60)]
    found = {(r.doc_id, r.paragraph, r.family) for r in find_licences(spark.createDataFrame(rows, TEXTS)).collect()}
    assert found == {(1, 1, "apache-2.0"), (2, 0, "mit")}


def test_licences_in_wrapped_lines(spark):
    mit = """MIT License\n\nCopyright (c) 2020 Some Body\n
Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software."""
    bsd = """BSD 3-Clause License\n
Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:\n
1. Redistributions of source code must retain the above copyright notice."""
    split = "Permission is hereby granted, free of charge, to any person obtaining a copy\n\nof this software and associated documentation files"
    prose = [" ".join(words(k, 12)) for k in range(200, 204)]
    within = "\n".join([*prose[:2], *bsd.split("\n")[2:4], *prose[2:]])
    rows = [(1, mit), (2, bsd), (3, split), (4, within), *((k, " ".join(words(k, 80))) for k in range(10, 60))]
    found = {(r.doc_id, r.paragraph, r.family, r.notice.count("\n")) for r in find_licences(spark.createDataFrame(rows, TEXTS)).collect()}
    assert found == {(1, 4, "mit", 1), (2, 2, "bsd", 1), (4, 2, "bsd", 1)}


def test_language_model_without_texts(spark):
    docs = spark.createDataFrame([(1, None), (1, None), (2, ""), (3, " \n\t")], TEXTS)
    found = score_against_wanted(docs, docs.select("doc_id")).collect()
    assert sorted(tuple(r) for r in found) == [(k, 0, 0.0, 0.0, 0.0) for k in (1, 1, 2, 3)]
    assert score_against_wanted(docs.limit(0), docs.select("doc_id")).count() == 0
