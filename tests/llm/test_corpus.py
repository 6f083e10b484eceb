"""Corpus preparation on small tables, against brute force, round trips and held-out accuracy.

All texts are made up for the tests; odd rows (null, empty, repeated, very long) are part of them.
"""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from spokeline.llm import (compression_classifier, decontaminate, katz, language_crf, mixing, paragraphs, quality_rules,
                           rans, repeated_text, simhash, token_files)
from spokeline.sources.outputs import run_folder

RNG = random.Random(5)
VOCABULARY = ["".join(RNG.choices("aeioulnrst", k=RNG.randint(2, 7))) for _ in range(400)]


def prose(n):
    return " ".join(RNG.choices(VOCABULARY, k=n))


PASSAGE, NEAR = prose(90), prose(120).split()
TEXTS = [None, "", " \n\t ", "one", "É é   ß", PASSAGE, PASSAGE, f"{prose(30)}\n{PASSAGE} {prose(20)}", prose(6000),
         " ".join(NEAR), " ".join([*NEAR[:60], "changed", *NEAR[61:]]), "ab " * 400] + [prose(RNG.randint(1, 150)) for _ in range(40)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", "hot" if i % 3 else None, 7) for i, t in enumerate(TEXTS)]
    # Columns named like results must not get in the way.
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_words int").repartition(3)


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_winnowing_finds_every_shared_span(spark, docs):
    items = [(1, PASSAGE[20:300]), (2, "one"), (3, None), (3, prose(20)), (None, TEXTS[8][100:300])]
    table = spark.createDataFrame(items, "item_id long, text string")
    spans = defaultdict(set)
    for item, text in items:
        words = decontaminate.words_of((text or "").encode())
        n = min(13, len(words))
        for i in range(len(words) - n + 1 if n else 0):
            spans[tuple(words[i:i + n])].add(item)
    for block in (1 << 20, 300):  # one pass and several
        found = by_id(decontaminate.find_passages(docs, table, block_bytes=block))
        assert len(found) == len(TEXTS)
        for i, text in enumerate(TEXTS):
            words, hit, names = decontaminate.words_of((text or "").encode()), set(), set()
            for n in {len(s) for s in spans}:
                for k in range(len(words) - n + 1):
                    if own := spans.get(tuple(words[k:k + n])):
                        hit |= set(range(k, k + n))
                        names |= {str(x) for x in own if x is not None}
            assert found[i].n_words == len(words)
            assert {k for h in found[i]["hits"] for k in range(h.start, h.end)} == hit
            assert found[i]["items"] == sorted(names)


def test_coding_round_trip():
    values = np.random.default_rng(1).zipf(1.3, 50_000).clip(max=40_000).astype(np.uint32)
    for n in (0, 1, 63, 50_000):
        made = token_files.code_stretch(values[:n])
        assert np.array_equal(token_files.decode_stretch(made["symbols"], made["frequencies"], made["blocks"]), values[:n])
    made["blocks"][0]["crc32"] ^= 1
    with pytest.raises(ValueError):
        token_files.decode_stretch(made["symbols"], made["frequencies"], made["blocks"])
    assert rans.frequencies(np.array([10**12, 1, 0])).sum() == 1 << rans.SCALE


def test_token_files_hold_the_tokenizers_ids(spark, docs):
    from tokenizers import Tokenizer

    path, folder = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), run_folder(spark, "test-tokens")
    token_files.write_tokens(docs, folder, path, 2)
    found, at, plain = by_id(token_files.read_tokens(spark, folder)), 0, Tokenizer.from_file(path)
    for i, text in enumerate(TEXTS):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        assert (found[i].start, found[i].n_tokens) == (at, len(ids))
        assert np.frombuffer(found[i].ids, "<u4").tolist() == ids
        at += len(ids)


def test_repeated_strings_are_removed_exactly(docs):
    bodies = [(t or "").encode() for t in TEXTS]
    counts = Counter(b[i:i + 400] for b in bodies for i in range(len(b) - 399))
    found = by_id(repeated_text.remove_repeats(docs))
    for i, body in enumerate(bodies):
        gone = {k for p in range(len(body) - 399) if counts[body[p:p + 400]] > 1 for k in range(p, p + 400)}
        assert found[i].kept == bytes(b for k, b in enumerate(body) if k not in gone)


def test_texts_are_shuffled_once_to_remove_repeats(spark, docs, capsys):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        found = repeated_text.remove_repeats(docs)
        found.collect()
        found.explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    plan = capsys.readouterr().out.split("Initial Plan")[0]
    assert plan.count("ReusedExchange") == 1


def test_backoff_matches_a_direct_computation(spark):
    train = ["a b a b c", "a c b", "b a", "a b", "c c a b", None, ""]
    held = ["a unseen b", "c b c", "new new", None]
    end, start, spare = "</s>", "<s>", katz.SPARE

    def tokens(text):
        return [*(text or "").split(), end]

    words = Counter(w for t in train for w in tokens(t))
    pairs = Counter(p for t in train for p in zip([start, *tokens(t)], tokens(t), strict=False))
    ratios, pair_ratios = (katz.discounts(Counter(c.values())) for c in (words, pairs))

    def less(n, r):
        return n * (r[n] if n <= katz.DISCOUNTED else 1)

    size = sum(words.values())
    alone = {w: less(n, ratios) / (size + spare) for w, n in words.items()}
    alone[None] = 1 - sum(alone.values())  # any unseen word

    def chance(word, history):
        total = sum(n for (h, _), n in pairs.items() if h == history) + spare
        seen = {w: less(n, pair_ratios) / total for (h, w), n in pairs.items() if h == history}
        if word in seen:
            return seen[word]
        return (1 - sum(seen.values())) / (1 - sum(alone[w] for w in seen)) * alone[word]

    for history in (start, "a", "b", "c"):
        assert abs(sum(chance(w, history) for w in alone) - 1) < 1e-12
    rows = [(i, t, i < len(train)) for i, t in enumerate([*train, *held])]
    found = by_id(katz.score_texts(spark.createDataFrame(rows, "doc_id long, text string, learn boolean"), "learn"))
    for i, text, _ in rows:
        own = tokens(text)
        histories = [start, *[w if w in words else "other" for w in own]]
        known = [w if w in words else None for w in own]
        expected = sum(np.log10(chance(w, h)) for w, h in zip(known, histories, strict=False))
        assert abs(found[i].score - expected) < 1e-9


def test_rare_words_keep_their_own_histories(spark):
    # More words than the most frequent ones, all alike, so all texts must be equally likely.
    pairs = spark.range(30_000).select(F.col("id").alias("doc_id"), F.expr("concat('a', id, ' b', id)").alias("text"))
    scored = katz.score_texts(pairs.withColumn("learn", F.lit(True)), "learn")
    low, high, n = scored.agg(F.min("score"), F.max("score"), F.count("*")).first()
    assert n == 30_000 and high - low < 1e-9


def test_a_chunk_sends_each_word_pair_once(spark):
    table = spark.createDataFrame([(1, "a b " * 5000, True)], "doc_id long, text string, learn boolean")
    words = katz.Words(katz.word_counts(table, "text"))
    rows = katz.chunk_pairs(table, "doc_id", "text", "learn", words, 3).where("bucket >= 0").collect()
    assert sum(len(r.word) for r in rows) == 8 * 4  # start-a, a-b, b-a and b-end


def test_pairs_of_frequent_words_take_little_room(spark):
    text = " ".join(f"w{i * j % 997}" for i in range(1, 60) for j in range(1, 200))
    table = spark.createDataFrame([(1, text, True)], "doc_id long, text string, learn boolean")
    words = katz.Words(katz.word_counts(table, "text"))
    rows = katz.chunk_pairs(table, "doc_id", "text", "learn", words, 2).where("bucket >= 0").collect()
    pairs = sum(len(r.word) // 8 for r in rows)
    assert pairs > 5000 and sum(len(r.history) + len(r.rare) + len(r.n) for r in rows) < 4 * pairs
    for values in (np.arange(300, dtype=np.uint32) * 999, np.empty(0, np.int64)):
        assert np.array_equal(katz.unpacked(katz.packed(values), values.dtype), values)


def test_simhash_components_match_brute_force(docs):
    prints = [simhash.fingerprint((t or "").encode(), 3) for t in TEXTS]
    group = list(range(len(TEXTS)))
    for _ in TEXTS:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 3) for p in prints]
    found = by_id(simhash.near_duplicates(docs))
    assert [found[i].component_id for i in range(len(TEXTS))] == group


def test_fingerprints_are_linked_through_the_index(spark):
    rng = np.random.default_rng(8)
    prints = rng.integers(0, 1 << 64, 300, dtype=np.uint64)
    for _ in range(3):  # chains of near fingerprints, and one value with many neighbours
        flips = np.uint64(1) << rng.integers(0, 64, (2, 150), dtype=np.uint64)
        prints = np.r_[prints, prints[-150:] ^ flips[0] ^ flips[1], prints[0] ^ flips[0]]
    prints = np.unique(prints)
    near = np.bitwise_count(prints[:, None] ^ prints) <= 3
    group = np.arange(len(prints))
    for _ in prints:
        group, before = np.where(near, group, len(prints)).min(1), group
        if (group == before).all():
            break
    index = simhash.GrayIndex(prints)
    query, node = index.search(prints, 3)
    assert sorted(zip(prints[query], index.prints[node], strict=True)) == sorted(
        (prints[i], prints[j]) for i, j in np.argwhere(near))
    table = spark.createDataFrame([(int(p),) for p in prints.view(np.int64)], "fingerprint long")
    for rows in (4096, 100, 10):  # one index, several, and groups that are split again
        links = np.array([tuple(r) for r in simhash.linked_fingerprints(spark, table, 3, rows).collect()]).view(np.uint64)
        a, b = np.searchsorted(prints, links.T)
        assert near[a, b].all()
        root = np.arange(len(prints))
        while True:
            before = root.copy()
            np.minimum.at(root, a, before[b])
            np.minimum.at(root, b, before[a])
            if (root == before).all():
                break
        assert (root == group).all()


def test_one_row_of_each_group_of_copies_stays(spark):
    a, b, c = (prose(100) for _ in range(3))
    rows = [(1, a), (1, a), (None, b), (None, b), (3, c), (3, a), (None, a)]
    left = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(map(tuple, left.collect()), key=str) == sorted([(1, a), (None, b), (3, c)], key=str)


def test_shared_passages_are_found(docs):
    found = by_id(paragraphs.shared_passages(docs))
    assert set(found) == set(range(len(TEXTS)))
    assert found[9].passages and found[10].passages
    assert all(found[i].class_id == 5 for i in (5, 6, 7))
    assert found[5].n_removed == 0 and found[6].n_removed > 0
    assert all(found[i].class_id == i and not found[i].passages for i in (0, 1, 2, 3, 4, 8, 11))


def test_short_lines_are_shared_too(spark):
    notice = prose(12)
    texts = [f"{prose(40)}\n{notice}", f"{notice}\n{prose(30)}", f"{prose(30)}\nthe end", f"the end\n{prose(40)}", prose(30)]
    found = by_id(paragraphs.shared_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [found[i].class_id for i in range(5)] == [0, 0, 2, 2, 4]
    assert [found[i].n_removed for i in range(5)] == [0, 1, 0, 1, 0]


def test_every_word_of_a_shared_passage_is_found(spark):
    texts, places = [], []
    for n in range(40, 101, 3):
        passage = prose(n)
        for _ in range(3 if n % 2 else 2):
            before = RNG.randint(0, 60)
            places.append((n, before))
            texts.append(f"{prose(before)} {passage} {prose(RNG.randint(30, 60))}")
    found = by_id(paragraphs.shared_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)))
    seen = set()
    for i, (n, before) in enumerate(places):
        inside = set(range(before, before + n))
        shared, removed = ({w for p in found[i].passages if p.removed or not only for w in range(p.start, p.end)}
                           for only in (False, True))
        assert inside <= shared and len(shared - inside) < 6  # words beside it may be equal by chance
        assert inside <= removed if n in seen else not inside & removed
        seen.add(n)


def test_words_beside_a_passage_stay_once(spark):
    passage, tail = prose(60), prose(10)
    texts = [f"{passage} {prose(50)}", f"{passage} {tail} {prose(50)}", f"{passage} {tail} {prose(50)}"]
    found = by_id(paragraphs.shared_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    removed = [{w for p in found[i].passages if p.removed for w in range(p.start, p.end)} for i in range(3)]
    assert not removed[0] and set(range(60)) <= removed[1] and 65 not in removed[1] and set(range(70)) <= removed[2]


def test_no_similar_line_stays_apart(spark):
    base, lines = prose(80).split(), []
    for i in range(90):  # variants of one line, many of them just too different from each other
        lines.append(" ".join(w if RNG.random() > 0.01 * (i % 4) else prose(1) for w in base))
    table = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    units = paragraphs.find_units(table, "doc_id", "text").where("bands is not null").cache()
    links = [tuple(r) for r in paragraphs.similar_lines(table, units, "doc_id", "text").collect()]
    known = {r.unit: r for r in units.collect()}
    grams = {u: {tuple(w[k:k + 5]) for k in range(len(w) - 4)} for u, r in known.items() for w in [lines[r.doc_id].split()]}

    def alike(a, b):
        return len(grams[a] & grams[b]) >= 0.8 * len(grams[a] | grams[b])

    root = {u: u for u in known}
    assert links and all(alike(a, b) for a, b in links)
    for a, b in links * len(known):
        root[a] = root[b] = min(root[a], root[b])
    for a in known:
        for b in known:
            if alike(a, b) and any(x == y for x, y in zip(known[a].bands, known[b].bands)):
                assert root[a] == root[b]


def test_quality_rules(docs):
    found = by_id(quality_rules.judge(docs, docs.where("doc_id > 11").select("doc_id")))
    for i, text in enumerate(TEXTS):
        words = [w for w in (text or "").replace("\n", " ").replace("\t", " ").split(" ") if w]
        assert (found[i].n_words, found[i].word_chars) == (len(words), sum(map(len, words)))
    assert found[11].n_repeat_words == 400 and found[11].base_failed and not found[0].kept
    assert sum(found[i].kept for i in range(12, len(TEXTS))) >= 0.9 * sum(not found[i].base_failed for i in range(12, len(TEXTS)))


def test_the_likelihood_ratio_reads_whole_words(spark):
    # Both kinds of text end alike in every word.
    rows = [(i, ("stone flower " if i % 2 else "crane shower ") * 50) for i in range(40)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = by_id(quality_rules.judge(table, table.where("doc_id % 2 = 1").select("doc_id")))
    assert all(found[i].log_ratio > found[i - 1].log_ratio + 0.1 for i in range(1, 40, 2))


def test_mixture_has_the_target_weights(spark):
    rows = spark.range(6000).select(F.col("id").alias("doc_id"), F.lit("text").alias("text"),
                                    F.when(F.col("id") < 5000, "big").otherwise("small").alias("source"))
    mixed = mixing.mix(rows, {"big": 1, "small": 3})
    sizes = {r[0]: r[1] for r in mixed.groupBy("source").count().collect()}
    assert abs(sizes["big"] - 1500) < 150 and abs(sizes["small"] - 4500) < 270
    assert mixed.select("doc_id", "copy").distinct().count() == mixed.count()
    assert mixing.mix(rows.limit(0)).count() == 0


def test_classifiers_on_held_out_text():
    # Invented words of two kinds: one with vowels, one without.
    def made(letters, n):
        return [" ".join("".join(RNG.choices(letters, k=5)) for _ in range(40)).encode() for _ in range(n)]

    good, bad = made("aeioulnrst", 60), made("qxzwkvbpdg", 60)
    model = compression_classifier.fit([(1, t) for t in good[:40]] + [(0, t) for t in bad[:40]])
    assert all(model.score(t) > 0.5 for t in good[40:]) and all(model.score(t) < 0.5 for t in bad[40:])
    assert 0 <= model.score(b"") <= 1
    field = language_crf.fit([("x", t) for t in good[:40]] + [("y", t) for t in bad[:40]])
    assert field.predict([*good[40:], *bad[40:], b"", b"12 !"])[0] == ["x"] * 20 + ["y"] * 20 + ["und"] * 2


def test_dictionaries_learn_from_all_parts_of_all_texts():
    # Only later texts have the phrase, and only near their end.
    phrase = "a phrase of the later texts"
    texts = [f"{prose(200)} {phrase if i >= 500 else ''} {prose(5)}".encode() for i in range(1000)]
    assert phrase.encode() in compression_classifier._dictionary(texts)


def test_forward_backward_matches_all_paths():
    rng = np.random.default_rng(0)
    scores, turns = rng.normal(size=(4, 2)), rng.normal(size=(2, 2))
    expected = np.zeros((4, 2))
    for path in np.ndindex(2, 2, 2, 2):
        weight = np.exp(sum(scores[t, y] for t, y in enumerate(path)) + sum(turns[a, b] for a, b in zip(path, path[1:], strict=False)))
        expected[np.arange(4), path] += weight
    got = language_crf.marginals(scores, np.array([4, 0]), turns)
    assert np.allclose(got, expected / expected.sum(1, keepdims=True))


def test_empty_tables(docs):
    none = docs.limit(0)
    assert simhash.near_duplicates(none).count() == 0
    assert repeated_text.remove_repeats(none).count() == 0
    assert paragraphs.shared_passages(none).count() == 0
    assert quality_rules.judge(none, none.select("doc_id")).count() == 0
    assert katz.score_texts(none.withColumn("learn", F.lit(True)), "learn").count() == 0


def test_transition_gradient_is_the_derivative_of_the_likelihood():
    rng = np.random.default_rng(4)
    scores, turns, lengths = rng.normal(size=(7, 3)), rng.normal(size=(3, 3)), np.array([4, 0, 3])
    labels = rng.integers(0, 3, 7)

    def likelihood(turns):
        total = 0.0
        for low, high in ((0, 4), (4, 7)):
            weights = {path: sum(scores[low + t, y] for t, y in enumerate(path)) + sum(turns[a, b] for a, b in zip(path, path[1:]))
                       for path in np.ndindex(*[3] * (high - low))}
            total += weights[tuple(labels[low:high])] - np.log(np.exp(list(weights.values())).sum())
        return total

    got = language_crf.transition_gradient(scores, labels, lengths, turns)
    for i, j in np.ndindex(3, 3):
        step = np.zeros((3, 3))
        step[i, j] = 1e-5
        assert abs((likelihood(turns + step) - likelihood(turns - step)) / 2e-5 - got[i, j]) < 1e-6


def test_training_words_come_from_all_parts():
    words = language_crf.sampled_words(" ".join(map(str, range(10_000))))
    assert len(words) == language_crf.WORDS_EACH and words[0] == "0" and words[-1] == "9999"


def test_columns_may_have_any_name(spark):
    rows = [(i, prose(60), "a", 1, 2, 3, 4, 5) for i in range(30)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, rate int, spots int, words int, row int, more int")
    assert repeated_text.remove_repeats(table).where("spots = 2 and more = 5").count() == 30
    mixed = mixing.mix(table, epochs=3)
    assert mixed.columns == [*table.columns, "copy"] and mixed.count() == mixed.where("rate = 1 and more = 5").count() > 40
    assert quality_rules.judge(table, table).where("words = 3").count() == 30


def test_classes_of_documents_are_connected(spark):
    # Each document shares one line with the next; a row without an id has all lines.
    lines = [prose(30) for _ in range(5)]
    rows = [(i + 1, f"{lines[i]}\n{lines[i + 1]}") for i in range(4)] + [(None, "\n".join(lines)), (9, prose(40)), (9, prose(40))]
    found = by_id(paragraphs.shared_passages(spark.createDataFrame(rows, "doc_id long, text string")))
    assert {i: found[i].class_id for i in found} == {1: 1, 2: 1, 3: 1, 4: 1, None: None, 9: 9}
    assert found[1].passages and found[None].passages and not found[9].passages
