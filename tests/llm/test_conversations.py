"""Prefix trees, chats and aligned tokens on small tables, against brute force and round trips.

All conversations and texts are made up for the tests.
"""

import json
import os
import random
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from spokeline.llm import chat_format, prefix_tree, queries, token_alignment

MARKS = "<|im_end|>\n<|im_start|>assistant <\\|im_end|> <|newline|> <"


def test_every_digest_has_its_own_slot():
    for n in (0, 1, 2, 3, 5000):
        digests = np.random.default_rng(n).integers(0, 2**64 - 1, (n, 2), dtype=np.uint64)
        table = prefix_tree.NodeSlots(digests)
        assert sorted(table.find(digests).tolist()) == list(range(n))
        if n:
            with pytest.raises(KeyError):
                table.find(digests ^ np.uint64(1))


def brute_force_tree(convs):
    members, below = defaultdict(list), defaultdict(list)
    for conv in sorted(convs):
        for depth in range(len(convs[conv]) + 1):
            members[tuple(convs[conv][:depth])].append(conv)
    for node in members:
        if node:
            below[node[:-1]].append(node)
    leaves, saved, out = {}, {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[b] for b in below[node]) or 1
        saved[node] = sum(saved[b] for b in below[node]) + ((len(members[node]) - 1) * len(node[-1][1]) if node else 0)
        ends = ",".join(str(c) for c in members[node] if len(convs[c]) == len(node))
        out[members[node][0], len(node)] = (
            members[node[:-1]][0] if node else None, len(members[node]), len(below[node]), leaves[node], saved[node],
            sha256(ends.encode()).hexdigest())
    return out


def test_prefix_tree_equals_brute_force(spark):
    rng, rows, convs = random.Random(3), [], {}
    for conv in [*range(200), 10**12, -7]:
        # A third are copies of one conversation, and many share their first turns.
        turns = [("system", "a"), ("user", "bé"), (None, None)] if rng.random() < 1 / 3 else [
            (rng.choice(["user", "assistant"]), rng.choice(["", "x", "yy", "\U0001f600"])) for _ in range(rng.randint(1, 6))]
        # The first turn may lack its number; the repeated turns are turns of their own.
        rows += [(conv, i or None, r, t, "node", 5) for i, (r, t) in enumerate(turns)]
        convs[conv] = [(r or "", t or "") for r, t in turns]
    rows += [(None, 0, "user", "no conversation", "node", 5)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, node string, depth int")
    convs[500] = convs[501] = []
    ids = spark.createDataFrame([(500,), (501,), (3,), (None,)], "conv_id long")
    found = prefix_tree.prefix_tree(turns.repartition(5), ids).collect()
    assert {tuple(r[:2]): tuple(r[2:]) for r in found} == brute_force_tree(convs)
    assert len(found) == len(brute_force_tree(convs))
    assert prefix_tree.prefix_tree(turns.limit(0)).count() == 0


def test_long_conversations_and_equal_turn_numbers(spark):
    rows = [(c, i // 2, "user", f"{i}") for c in (1, 2) for i in range(3000)]
    found = prefix_tree.prefix_tree(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert found.agg(F.count("*"), F.max("depth"), F.min("n_convs")).first()[:] == (3001, 3000, 2)


def test_layouts_give_the_same_turns():
    turns = [("system", "s"), ("user", "u"), ("assistant", MARKS)]
    same = [{"system": "s", "prompt": "u", "response": MARKS, "id": {"x": [1]}},
            {"system": "s", "instruction": "u", "output": MARKS},
            {"messages": [{"role": r, "content": t, "weight": 1} for r, t in turns]},
            {"conversations": [{"from": {"user": "human", "assistant": "gpt"}.get(r, r), "value": t} for r, t in turns]}]
    for record in same:
        assert chat_format.canonical_turns(json.dumps(record).encode())[1] == turns
    with_input = {"instruction": "u", "input": "more", "output": None}
    assert chat_format.canonical_turns(json.dumps(with_input).encode()) == ("instruction", [("user", "u\n\nmore")])
    assert chat_format.canonical_turns(b'{"messages": []}') == ("messages", [])
    for unknown in (b"", b"no json", b"3", b'{"question": "?"}', b'{"prompt": "p", "messages": []}', b'{"messages": [1]}'):
        assert chat_format.canonical_turns(unknown) == (None, [])


def test_chats_round_trip(spark):
    texts = ["", MARKS, "<\\\\|", "<|", "\\|<|<|", "plain\n\n", "long " * 50_000, "\U0001f600<|im_end|>"]
    records = [(i, json.dumps({"messages": [{"role": r, "content": t} for r in ("user", "assistant", MARKS, "")]}), "mine")
               for i, t in enumerate(texts)] + [(98, None, "mine"), (99, "{}", None), (99, "{}", None)]
    table = spark.createDataFrame(records, "conv_id long, record string, chat string")
    read = chat_format.read_chats(chat_format.format_chats(table)).collect()
    assert len(read) == len(records)
    for row in read:
        if row.conv_id < 98:
            text = texts[row.conv_id]
            assert [tuple(t) for t in row.turns] == [(r, text) for r in ("user", "assistant", MARKS, "")]
            assert row.learned_text == text and row.layout == "messages"
        else:
            assert (row.layout, row.chat, row.turns, row.learned_text) == (None, "", [], "")
    digests = {r.conv_id: r for r in queries.formatted_chats(table).collect()}
    expected = "".join(f"{r}\n{MARKS}\n" for r in ("user", "assistant", MARKS, ""))
    assert digests[1].turns_sha256 == sha256(expected.encode()).hexdigest()
    assert (digests[1].n_turns, digests[1].loss_chars, digests[1].loss_sha256) == (4, len(MARKS), sha256(MARKS.encode()).hexdigest())
    assert chat_format.format_chats(table.limit(0)).count() == 0


def test_common_ends_equal_the_intersection():
    rng = random.Random(1)
    for _ in range(2000):
        n = rng.randint(1, 80)
        a = sorted({*rng.choices(range(n), k=rng.randint(0, n)), n})
        b = sorted({*a} - {*rng.choices(a, k=3)} | {n}) if rng.random() < 0.5 else sorted({*rng.choices(range(n), k=n // 2), n})
        both = sorted({*a} & {*b})
        left, right = token_alignment.common_ends(a, b)
        assert left.tolist() == [a.index(x) + 1 for x in both] and right.tolist() == [b.index(x) + 1 for x in both]


PATHS = [os.path.join(os.environ.get("TOKENIZER_DIR", ""), f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def test_aligned_tokens_equal_brute_force(spark):
    import sentencepiece
    from tokenizers import Tokenizer

    a, b = Tokenizer.from_file(PATHS[0]), sentencepiece.SentencePieceProcessor(model_file=PATHS[1])
    a.encode_special_tokens = True
    texts = [None, "", " ", "The tokenizer's words, aligned.", "The tokenizer's words, aligned.", "<|endoftext|> and <s>",
             "Été  à\tla\n\n mer ", "▁ is changed", "漢字 \U0001f600\x00", "mot " * 3000, "\n" * 30 + "x"]
    rows = [(i, t, [1], 3) for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, links array<int>, n_a int").repartition(3)
    aligned = token_alignment.align_tokens(table, *PATHS)
    scored = {r.doc_id: r for r in token_alignment.score_links(aligned, token_alignment.link_counts(aligned)).collect()}
    tokens = token_alignment.ByteTokenizer(PATHS[0]).tokens, token_alignment.PieceTokenizer(PATHS[1]).tokens
    links, groups = defaultdict(int), {}
    for i, text in enumerate(texts):
        ids = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        if text == "▁ is changed":
            ids = [], []
        ends = [np.cumsum([len(t[x]) for x in own]).tolist() for t, own in zip(tokens, ids)]
        cuts = sorted({*ends[0]} & {*ends[1]})
        groups[i] = [[[x for x, e in zip(own, end) if low < e <= high] for own, end in zip(ids, ends)]
                     for low, high in zip([0, *cuts], cuts)]
        for x, y in groups[i]:
            links[x[-1], y[-1]] += 1
        assert (scored[i].n_a, scored[i].n_b) == (len(ids[0]), len(ids[1]))
        assert scored[i].groups == ";".join("|".join(",".join(map(str, s)) for s in g) for g in groups[i])
    best = {y: max(n for (_, z), n in links.items() if z == y) for _, y in links}
    for i, own in groups.items():
        counts = [(links[x[-1], y[-1]], best[y[-1]]) for x, y in own]
        assert (scored[i].n_best, scored[i].count_sum) == (sum(n == top for n, top in counts), sum(n for n, _ in counts))


def test_alignment_of_no_rows_and_of_unbroken_texts(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    aligned = token_alignment.align_tokens(empty, *PATHS)
    assert token_alignment.score_links(aligned, token_alignment.link_counts(aligned)).count() == 0
    # The fast encoder's pattern engine gives up on white space of this length.
    assert token_alignment.align_text(b"\n" * 1_200_000 + b"x", *PATHS)[0] > 500_000
    text = " ".join(["words  and", "more\n so"] * 2000)
    parts = list(token_alignment.stretches(text, 1000))
    assert len(parts) > 10 and " ".join(parts) == text
