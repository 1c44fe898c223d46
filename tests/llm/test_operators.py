"""Each operator against a plain version of the same result, on small tables with odd rows."""

import hashlib
import itertools
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from shoplens.llm import boosting, decontamination, interpolation, language, lines, packing, passages, quality, simhash
from shoplens.llm.components import connected_components

#: Made-up texts: prose, near copies, repeats, blanks, other scripts, and no text at all.
WORDS = "the quick brown fox jumps over a lazy dog while seven pale wizards brew strong tea near old stone walls".split()


def prose(seed: int, n: int) -> str:
    return " ".join(WORDS[(seed * 7 + i * i * (seed % 5 + 1) + i // 3) % len(WORDS)] + str((seed * i) % 11) for i in range(n))


@pytest.fixture(scope="session")
def texts():
    shared = prose(3, 60)
    return {
        1: prose(1, 120), 2: prose(1, 120), 3: prose(1, 119) + " end", 4: shared, 5: prose(5, 30) + "\n" + shared + " " + prose(6, 40),
        6: "", 7: None, 8: " \t\n", 9: "Ünïcode wörds 你好   x", 10: "one", 11: "one two", 12: "ONE two",
        13: "a a a a a a a a\n\na a a a\nb\nb", 14: prose(9, 3000), 15: "# 1 | 2 & <b>", 16: prose(3, 49), 17: "12 34 !!",
    }


@pytest.fixture(scope="session")
def documents(spark, texts):
    rows = [(i, t, None, "made up", f"note {i}", i) for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, component_id string, n_chars long"
                                 ).repartition(3)


@pytest.fixture(scope="session")
def no_documents(documents):
    return documents.where("false")


SPACE = re.compile(r"[^\x20\x09-\x0D]+")


def words_of(text):
    return SPACE.findall(text or "")


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def rows_by_id(df):
    return {r.doc_id: r for r in df.collect()}


def groups(links, nodes):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_components_of_chains_and_stars(spark):
    rng = np.random.default_rng(1)
    links = [(i, i + 1) for i in range(20)] + [(100, x) for x in range(101, 130)] + [(5, 5)] + [
        tuple(map(int, x)) for x in rng.integers(200, 400, (150, 2))]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = groups(links, {x for link in links for x in link})
    assert got == {n: c for n, c in want.items() if n != c}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def fingerprint(text):
    words = words_of(lower(text))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def test_near_duplicates_match_all_pairs(documents, no_documents, texts):
    want = {i: fingerprint(t) for i, t in texts.items()}
    root = groups([(a, b) for a, b in itertools.combinations(texts, 2) if (want[a] ^ want[b]).bit_count() <= 2], texts)
    got = rows_by_id(simhash.near_duplicates(documents))
    assert {i: r.fingerprint % (1 << 64) for i, r in got.items()} == want
    assert {i: r.component_id for i, r in got.items()} == root
    assert simhash.near_duplicates(no_documents).count() == 0
    kept = simhash.one_per_group(documents)
    assert kept.columns == documents.columns and {r.doc_id for r in kept.collect()} == set(root.values())


def test_shards_hold_every_close_pair():
    rng = np.random.default_rng(2)
    centres = rng.integers(0, 1 << 63, 400, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (400, 8), dtype=np.uint64)
    values = np.unique(np.concatenate([centres, (centres[:, None] ^ flips).ravel()]))
    pairs = {(a, b) for a, b in zip(*np.nonzero(np.bitwise_count(values[:, None] ^ values) <= 2), strict=True) if a < b}
    tree = simhash.fit_tree(values[::3], 100, 2)
    rows, shards = simhash.shards_of(values, tree, 2)
    found = set()
    for shard in np.unique(shards):
        part = rows[shards == shard]
        a, b = simhash.search_shard(values[part], 2)
        found |= {tuple(sorted(x)) for x in zip(part[a], part[b], strict=True)}
    assert found == pairs


def test_shards_stay_near_their_size():
    values = np.random.default_rng(3).integers(0, 1 << 63, 200_000, dtype=np.uint64)
    tree = simhash.fit_tree(values[::50], 64, 2)
    _, shards = simhash.shards_of(values, tree, 2)
    assert np.bincount(shards).max() < 2 * 64 * 50


def test_repeated_passages_match_window_search(documents, no_documents, texts):
    split = {i: words_of(t) for i, t in texts.items()}
    first = {}
    for i in sorted(split):
        for at in range(len(split[i]) - 49):
            first.setdefault(tuple(split[i][at:at + 50]), i)
    got = rows_by_id(passages.remove_repeats(documents))
    for i, words in split.items():
        gone = {at + k for at in range(len(words) - 49) if first[tuple(words[at:at + 50])] < i for k in range(50)}
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        assert (got[i].n_words, got[i].n_removed) == (len(words), len(gone)), i
        assert got[i].kept_sha256 == hashlib.sha256(kept.encode()).hexdigest(), i
    assert got[2].n_removed == 120 and got[5].n_removed == 60
    assert passages.remove_repeats(no_documents).count() == 0


def test_language_model_counts_and_base_score(documents, no_documents, texts):
    learn = {i for i in texts if i % 3}
    tokens = {i: [*words_of(lower(t)), None] for i, t in texts.items()}
    counts = Counter(x for i in learn for x in tokens[i])
    n, v = sum(counts.values()), len(counts)
    got = rows_by_id(interpolation.score_documents(documents, "doc_id % 3 != 0"))
    for i, own in tokens.items():
        r = got[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (i not in learn, len(own), sum(counts[x] > 0 for x in own), n)
        assert math.isclose(r.base_score, sum(math.log10((counts[x] + 1) / (n + v + 1)) for x in own), rel_tol=1e-9)
        assert r.score < 0 and math.isfinite(r.score)
    assert interpolation.score_documents(no_documents, "true").count() == 0


def test_interpolation_weights_prefer_what_predicts():
    import pandas as pd
    table = pd.DataFrame({"context": [3, 3], "after": [20, 18], "alone": [4, 6], "n": [90, 10]})
    weights = interpolation.fit_weights(table)
    assert weights[3].argmax() == 0 and np.allclose(weights.sum(1), 1) and weights[0, 0] == 0


def test_language_of_known_texts(spark, documents, no_documents):
    # Made-up sentences in two languages.
    en, de = "the cat and the dog walk in the old town with their friends", "der Hund und die Katze gehen durch die alte Stadt nach Hause"
    labelled = spark.createDataFrame([(i, f"{en} {i}", "en") for i in range(30)] + [(i + 50, f"{de} {i}", "de") for i in range(20)]
                                     + [(90, None, "en"), (91, "x", None)], "doc_id long, text string, lang string")
    model = language.fit_languages(labelled)
    assert list(model) == ["en", "de"]
    asked = spark.createDataFrame([(1, "The dog and the friends walk with the cat"), (2, "DIE KATZE GEHT DURCH DIE ALTE STADT"),
                                   (3, None), (4, "12 !"), (5, "")], "doc_id long, text string")
    got = rows_by_id(language.identify(asked, model))
    assert [got[i].lang_pred for i in range(1, 6)] == ["en", "de", "und", "und", "und"]
    assert all(0 <= r.score <= 1 for r in got.values()) and got[3].accepted is False
    assert language.identify(no_documents, model).count() == 0


def test_quality_counts_match_plain_counting(spark, documents, no_documents, texts):
    labels = spark.createDataFrame([(i, int(i % 4 > 0), 0) for i in texts] + [(99, None, None)], "doc_id long, quality int, toxic int")
    model = quality.fit_quality(documents, labels)
    got = rows_by_id(quality.judge(documents, model))
    for i, text in texts.items():
        words, line_list = words_of(text), [x for x in (text or "").split("\n") if words_of(x)]
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        often = Counter(windows)
        covered = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(3)}
        want = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""),
                len(line_list) - len(set(line_list)), len(covered))
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, i
        assert r.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert not (r.base_failed and r.kept)
    assert quality.judge(no_documents, model).count() == 0


def test_boosted_trees_keep_their_directions():
    rng = np.random.default_rng(3)
    x = rng.uniform(size=(2000, 3))
    y = (x[:, 0] - x[:, 1] + 0.2 * rng.normal(size=2000) > 0).astype(float)
    trees = boosting.fit(x, y, [1, -1, 0])
    assert ((trees.probability(x) > 0.5) == y).mean() > 0.85
    for column, direction in ((0, 1), (1, -1)):
        grid = np.repeat(x[:50], 40, axis=0)
        grid[:, column] = np.tile(np.linspace(0, 1, 40), 50)
        assert (np.diff(trees.probability(grid).reshape(50, 40), axis=1) * direction >= -1e-12).all()


def test_passages_with_edits_are_found(spark, no_documents):
    item = "A passage of the benchmark that should not be part of any training text, however it was copied."
    edited = item.replace("benchmark", "bench mark").replace("training", "trainig").upper()
    filler = "Plain words of another text that has nothing to do with it. " * 5
    docs = spark.createDataFrame([(1, filler + item + filler), (2, filler + edited), (3, filler), (4, None), (5, ""), (6, item[:50]),
                                  (7, "the the the " * 900)], "doc_id long, text string")
    bench = spark.createDataFrame([(7, item), (8, None), (9, "short")], "item_id long, text string")
    got = sorted((r.doc_id, r.item_id, r.edits) for r in decontamination.find_passages(docs, bench).collect())
    assert got == [(1, 7, 0), (2, 7, 2)]
    assert decontamination.find_passages(no_documents, bench).count() == 0
    assert decontamination.find_passages(docs, bench.where("false")).count() == 0


def test_passages_of_every_length_have_their_edit_budget(spark):
    rng = random.Random(4)
    items, docs = [], []
    for length in (1, 3, 4, 15, 24, 25, 30, 60, 80, 81, 94, 95, 130):
        item = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=length))
        items.append((length, item))
        budget = length // 10 if length >= decontamination.WHOLE_WORDS_BELOW else 0
        for more in (0, 1):
            copy = list(item)
            for place in rng.sample(range(length), min(length, budget + more)):
                copy[place] = "#"
            docs.append((10 * length + more, f"12 34 {''.join(copy)}, 56"))
    docs.append((9999, "0" + "".join(items[3][1]) + "9"))
    found = decontamination.find_passages(spark.createDataFrame(docs, "doc_id long, text string"),
                                          spark.createDataFrame(items, "item_id long, text string"))
    # Single letters also occur among the other words' marks only as parts of words, so each item is found in its own copy.
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(10 * length, length) for length, _ in items]


def test_repeated_passages_of_odd_rows(spark):
    # Made-up texts; rows share an id, repeat, or have none.
    words = lambda a, b: " ".join(f"w{i}" for i in range(a, b))
    rows = [(5, words(0, 80), "x"), (5, words(0, 80), "x"), (5, words(20, 90), "x"), (7, words(0, 60), None), (None, words(30, 90), "x"), (None, None, "x"), (5, "w", "x")]
    found = passages.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string, place string")).collect()
    assert sorted(((r.doc_id or 0), r.n_words, r.n_removed) for r in found) == [
        (0, 0, 0), (0, 60, 60), (5, 1, 0), (5, 70, 0), (5, 80, 0), (5, 80, 0), (7, 60, 60)]


def test_similar_lines_keep_the_first(spark, no_documents):
    line = "All rights reserved by the owner of this little web site, which was last changed on Monday morning."
    docs = spark.createDataFrame([(1, f"first text\n{line}\n\nmore"), (2, f"{line.replace('Monday', 'Sunday')}\nsecond text\n\n"),
                                  (3, f"{line}\n{line}"), (4, None), (5, ""), (6, "third text")], "doc_id long, text string")
    got = rows_by_id(lines.deduplicate_lines(docs).select("row.*", "text", "n_removed"))
    assert got[1].text == f"first text\n{line}\n\nmore" and got[2].text == "second text\n\n"
    assert (got[3].text, got[3].n_removed) == ("", 2) and got[4].text is None and got[5].text == "" and got[6].n_removed == 0
    assert lines.deduplicate_lines(no_documents).count() == 0


def test_line_dedup_of_odd_rows(spark):
    # Made-up lines; the extra columns have names that the operator uses itself.
    a, b, c = (f"this {x} line is long enough to have shingles of its own {x * 9}" for x in "abc")
    rows = [(None, f"{a}\n{b}", 1, "x"), (1, a, 2, "x"), (1, a, 3, "x"), (1, c, 4, None), (2, f"{c}\n{a}", 5, "x"), (None, None, 6, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, place int, line_key string")
    got = {r.place: (r.doc_id, r.text, r.n_removed) for r in lines.deduplicate_lines(docs).select("row.*", "text", "n_removed").collect()}
    assert got == {1: (None, b, 1), 2: (1, a, 0), 3: (1, a, 0), 4: (1, c, 0), 5: (2, "", 2), 6: (None, None, 0)}


def test_similarities_equal_those_of_sets():
    rng = random.Random(8)
    texts = ["", "x", "Äb", *("".join(rng.choices("abÄ ", k=rng.randrange(40))) for _ in range(300))]
    first, second = texts, [texts[rng.randrange(len(texts))] if rng.random() < .5 else t[:-2] + "q" for t in texts]
    sets = [[{t.lower()[i:i + lines.SHINGLE] for i in range(max(1, len(t) - lines.SHINGLE + 1))} for t in side] for side in (first, second)]
    assert lines.similarities(first, second).tolist() == [len(x & y) / len(x | y) for x, y in zip(*sets, strict=True)]


def test_first_pipeline_stages_keep_rows_with_odd_ids(spark, monkeypatch):
    good, bad = " ".join(f"word{i}" for i in range(80)), "too short"
    docs = spark.createDataFrame([(None, good, "en", "a", 1, "x"), (1, good + " more", "en", "a", 1, "x"), (1, bad, "en", "a", 1, "x"),
                                  (1, good + " more", "en", "a", 1, "x")],
                                 "doc_id long, text string, lang string, source string, n_chars int, left string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    monkeypatch.setattr(corpus_pipeline, "read_table", lambda *_: labels)
    kept = corpus_pipeline.keep_good_quality(spark, docs, "")
    assert sorted(r.text for r in kept.collect()) == [good, good + " more", good + " more"] and kept.columns == docs.columns
    left = corpus_pipeline.drop_repeated_lines(spark, docs.where("text != 'too short'"), "")
    assert [(r.doc_id, r.text, r.n_chars) for r in left.collect()] == [(1, good + " more", len(good) + 5)] * 2
    assert left.columns == docs.columns


def test_packed_pieces_restore_every_document(documents, no_documents, texts):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    got = packing.pack(packing.token_pieces(documents, path, 1, capacity=256), capacity=256).toPandas()
    for i, text in texts.items():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        mine = got[got.doc_id == i].sort_values("piece")
        assert b"".join(mine.ids) == ids.tobytes(), i
        assert mine.start.tolist() == list(range(0, len(ids), 256)) and (mine.length[:-1] == 256).all()
    for _, rows in got.sort_values("offset").groupby("sequence_id"):
        assert rows.offset.tolist() == [0, *np.cumsum(rows.length)[:-1]] and rows.length.sum() <= 256
    assert packing.pack(packing.token_pieces(no_documents, path, 1)).count() == 0


@pytest.mark.parametrize("seed", range(5))
def test_plan_places_every_piece_in_few_sequences(seed):
    rng = np.random.default_rng(seed)
    lengths = np.minimum(rng.lognormal(4, 1, 3000).astype(int) + 1, 512)
    plan = packing.plan_sequences(np.bincount(lengths, minlength=513), 512)
    used = Counter()
    for length, count, sequence in zip(plan.length, plan.count, plan.sequence, strict=True):
        for k in range(count):
            used[sequence + k] += length
    assert np.array_equal(np.bincount(plan.length, plan.count, 513), np.bincount(lengths, minlength=513))
    assert max(used.values()) <= 512 and len(used) <= math.ceil(lengths.sum() / 512) * 1.01 + 1


def test_lines_meet_their_neighbours_across_batches(spark):
    # Made-up lines from one template, so that many share a band.
    rng = random.Random(5)
    texts = sorted({"the parcel of order " + " ".join(rng.choices(WORDS, k=4)) + " has left the warehouse today" for _ in range(400)})
    signed = lines.signed_lines(lines.with_places(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    bands = defaultdict(set)
    for row in signed.collect():
        for band in row.bands:
            bands[band].add(row.line_key)
    small = [sorted(keys) for keys in bands.values() if 2 < len(keys) <= lines.NEIGHBOURS + 1]
    copies = signed.union(signed).union(signed)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "5")
    try:
        pairs = {tuple(r) for r in lines.candidate_pairs(lines.band_neighbours(copies)).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(small) > 10 and all(pair in pairs for keys in small for pair in itertools.combinations(keys, 2))
    assert all(any({a, b} <= keys for keys in bands.values()) for a, b in pairs)


def test_no_similar_lines_of_a_band_stay_apart(spark, monkeypatch):
    # Made-up lines from one template: many share a band, but only some of them are similar.
    monkeypatch.setattr(lines, "BLOCK_LINES", 40)
    rng = random.Random(5)
    words = ["amber", "birch", "cedar", "delta", "ember", "fjord", "grove", "heron"]
    texts = sorted({"the parcel of order " + " ".join(rng.choices(words, k=7)) + " has left the warehouse today"
                    for _ in range(3000)})
    docs = lines.with_places(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    signed = lines.signed_lines(docs).collect()
    key_of = {r.place: r.line_key for r in signed}
    component = dict(lines.similar_groups(docs, lines.signed_lines(docs), 0.8).collect())
    shingles = [{t[i:i + lines.SHINGLE] for i in range(len(t) - lines.SHINGLE + 1)} for t in texts]
    bands = defaultdict(list)
    for row in signed:
        for band in row.bands:
            bands[band].append(row.place)
    links = 0
    for members in bands.values():
        for a, b in itertools.combinations(members, 2):
            if len(shingles[a] & shingles[b]) >= 0.8 * len(shingles[a] | shingles[b]):
                links += 1
                assert component.get(key_of[a], key_of[a]) == component.get(key_of[b], key_of[b])
    assert links > 100


def test_blocks_find_all_similar_lines():
    # Made-up lines of few letters, so that many are similar; some are shorter than a shingle.
    rng = random.Random(6)
    base = "".join(rng.choices("abÄé ", k=90))
    texts = ["ab", "AB", "b", *(base[:rng.randrange(60, 90)] + "".join(rng.choices("ab", k=rng.randrange(12))) for _ in range(80))]
    sets = [{t.lower()[i:i + lines.SHINGLE] for i in range(max(1, len(t) - lines.SHINGLE + 1))} for t in texts]
    blocks = np.arange(len(texts)) % 2 + 3
    for split in (blocks, blocks * 0):
        want = {(a, b) for a in range(len(texts)) for b in range(len(texts)) if a != b and split[a] == split.min() and split[b] == split.max()
                and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])}
        assert set(zip(*(x.tolist() for x in lines.similar_blocks(texts, split, 0.8)), strict=True)) == want


def test_pipeline_ends_with_the_tokens_of_every_document(spark, documents, texts):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    # Made-up second document with the id of another one.
    again = documents.where("doc_id = 10").withColumn("text", F.lit("another text"))
    got = corpus_pipeline.pack_sequences(spark, documents.union(again), "").toPandas().sort_values(["doc_id", "piece"])
    for i, text in texts.items():
        want = [np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1], "<u4").tobytes()
                for t in ([text, "another text"] if i == 10 else [text])]
        mine = got[got.doc_id == i].ids
        assert sorted(map(bytes, mine)) == sorted(want) if i == 10 else b"".join(mine) == want[0], i
    assert (got.ids.map(len) == 4 * got.length).all()
