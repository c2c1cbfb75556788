"""Spelling variants, the conversation trie and toxicity, against plain Python versions on invented rows."""

import hashlib
import random
from collections import Counter, defaultdict

from velomart.llm import conversation_trie, spelling, toxicity


def near(a, b):
    """Whether one inserted, deleted or replaced letter turns one word into the other."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_spelling_variants(spark, monkeypatch):
    """The words are made up of few letters, so many are near each other, also across tiles of a large block."""
    monkeypatch.setattr(spelling, "SLAB", 24)
    rng = random.Random(5)
    words = ["".join(rng.choice("aBbé") for _ in range(rng.choice((6, 7, 8, 9)))) for _ in range(400)]
    words += [w for w in words for _ in range(rng.choice((0, 1, 12, 200)))] + ["x" * 3000, "x" * 3001] * 3
    words += ["q" * 8] * 2 + ["q" * 9] * 20 + ["q" * 10] * 200
    text = ["1".join(words[i::7]) for i in range(7)] + [None, "", "short"]
    docs = spark.createDataFrame([(t, "own") for t in text], "text string, word string")
    rows = spelling.group_variants(spelling.letter_runs(docs)).collect()

    n = {w: k for w, k in Counter("".join(c.lower() if c < "é" else c for c in w) for w in words).items() if k > 1 and len(w) > 6}
    form = {}
    for word in n:
        others = sorted((-n[w], w) for w in n if near(w, word))
        form[word] = (len(others), others[0][1] if others and -others[0][0] >= 10 * n[word] else None)
    expected = set()
    for word, (count, best) in form.items():
        root = word
        while form[root][1]:
            root = form[root][1]
        expected.add((word, best, root, n[word], count, n.get(best)))
    assert len(rows) == len(expected) and {tuple(r) for r in rows} == expected
    assert any(best and root != best for _, best, root, *_ in expected)
    assert spelling.group_variants(spelling.letter_runs(docs.limit(0))).count() == 0


def expected_trie(conversations):
    members, ends, size = defaultdict(list), defaultdict(list), {(): 0}
    for conv in sorted(conversations):
        node = ()
        members[node].append(conv)
        for turn in conversations[conv]:
            size[node + (turn,)] = len(turn[1].encode())
            node += (turn,)
            members[node].append(conv)
        ends[node].append(conv)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node in sorted(members, key=len, reverse=True):
        leaves[node] += not children[node]
        saved[node] += (len(members[node]) - 1) * size[node]
        if node:
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
    return {(members[n][0], len(n), members[n[:-1]][0] if n else None, len(members[n]), children[n], leaves[n], saved[n],
             hashlib.sha256(",".join(map(str, ends[n])).encode()).hexdigest()) for n in members}


def test_conversation_trie(spark):
    """Made-up conversations with few different turns, copies, repeated rows, and a very long one cut over several shards."""
    rng = random.Random(2)
    turns = [("user", "hi"), ("user", ""), ("bot", "é"), ("", "hi")]
    conversations = {c: [rng.choice(turns) for _ in range(rng.randrange(1, 6))] for c in range(-3, 90)}
    conversations |= {c: conversations[1][:] for c in range(200_000, 200_040)}
    conversations[7] = conversations[1] + [rng.choice(turns) for _ in range(300)]
    rows = [(c, i or None, role or None, text or None, "own") for c, own in conversations.items() for i, (role, text) in enumerate(own)]
    rows += [(None, 1, "user", "no conversation", "own")]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string").repartition(3)
    ids = spark.createDataFrame([(500,), (501,), (1,)], "conv_id long")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        found = conversation_trie.conversation_trie(table, ids, held=4).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    expected = expected_trie(conversations | {500: [], 501: []})
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected
    assert conversation_trie.conversation_trie(table.limit(0)).count() == 0


def test_queue_spills_in_order(scratch):
    rng = random.Random(1)
    queue, items = conversation_trie.SpillingQueue(f"{scratch}/queue", 2, held=5), [(rng.randrange(9), i) for i in range(60)]
    for item in items:
        queue.push(item)
    assert queue.runs and queue.first() == min(items)
    assert [queue.pop() for _ in items] == sorted(items) and not queue


def test_toxic_documents(spark):
    """Made-up texts; the insults are harmless stand-ins, joined to endings in a second language."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("aeioubdfg") for _ in range(rng.randrange(2, 8)))
    common = [word() for _ in range(300)]
    rows = []
    for i in range(900):
        sentences = [[rng.choice(common) for _ in range(rng.randrange(3, 12))] for _ in range(rng.randrange(1, 30))]
        toxic = i % 6 == 0
        if toxic:
            rng.choice(sentences).insert(1, rng.choice(["ninkum", "Troll", "zwölfx" + word()]))
        rows.append((i, ". ".join(" ".join(s) for s in sentences) + ".", int(toxic)))
    odd = [(1000, None, None), (1001, "", 1), (1002, "?!\n 12", 0), (1003, "good " * 200_000, 0), (None, "troll", 1)]
    table = spark.createDataFrame(rows + odd, "doc_id long, text string, toxic int")
    docs, labels = table.select("doc_id", "text", table["toxic"].alias("n_sentences")), table.select("doc_id", "toxic")
    model = toxicity.train(docs.where("doc_id % 4 <> 2"), labels.where("doc_id % 4 <> 2"))
    found = {r["doc_id"]: r for r in toxicity.score_toxicity(docs.where("doc_id IS NOT NULL"), model).collect()}
    assert len(found) == len(rows) + len(odd) - 1
    held_out = [r for r in rows if r[0] % 4 == 2]
    assert sum((found[i]["toxicity"] >= 0.3) == bool(y) for i, _, y in held_out) >= 0.97 * len(held_out)
    for i, text, toxic in held_out:
        for span in found[i]["toxic_sentences"]:
            sentence = text[span["start"]:span["stop"]]
            assert text.count(sentence) and "." not in sentence
            assert not toxic or any(w in sentence.lower() for w in ("ninkum", "troll", "zwölfx"))
    assert [found[i]["toxicity"] for i in (1000, 1001, 1002)] == [0, 0, 0]
    assert found[1003]["n_sentences"] == 1 and found[1003]["toxicity"] < 0.3
    assert toxicity.score_toxicity(docs.limit(0), toxicity.train(docs, labels.limit(0)), keep_text=False).count() == 0
