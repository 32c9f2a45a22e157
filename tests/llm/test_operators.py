"""The corpus operators against brute force, round trips and held-out rows.

All texts, credentials and personal data here are made up for the tests.
"""

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from markloom.llm import decontaminate, language, language_model, packing, personal_data, repeats, secrets, simhash, topk, toxicity
from markloom.llm.components import connected_components
from markloom.llm.subwords import WordSubwords
from markloom.llm.word_tree import collect_tree, count_nodes

SCHEMA = "doc_id long, text string, lang string, row string, fp string, bucket string, words string"
ODD = [(None, "no id at all"), (900, None), (901, ""), (902, " \t\n"), (903, "x" * 30_000), (904, "tie tie"), (904, "tie tie"), (905, "é́ ΣΑΣ 日本 \0 |")]


def words(rng, n, stems="ba co di fu ge ha jo ku li mo ne pa".split()):
    return " ".join("".join(rng.choices(stems, k=rng.randint(1, 3))) for _ in range(n))


def table(spark, rows):
    """Rows (doc_id, text[, lang]) with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(*r, *[None] * (3 - len(r)), "r", "f", "b", "w") for r in rows], SCHEMA)


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(3)
    rows = [(i, words(rng, rng.choice([1, 2, 3, 40, 300, 3000]))) for i in range(60)]
    rows += [(100 + i, rows[i][1]) for i in range(0, 60, 6)]
    return rows + ODD


def test_operators_return_every_odd_row_and_accept_empty_tables(spark, docs):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    jobs = [
        secrets.secrets_digest, personal_data.personal_data_digest, simhash.near_duplicate_groups,
        lambda d: toxicity.toxicity_scores(d, labels), language.identified_languages, language_model.language_model_scores,
    ]
    full, empty = table(spark, ODD), table(spark, [])
    for job in jobs:
        ids = Counter(r["doc_id"] for r in job(full).collect())
        assert ids == Counter(r[0] for r in ODD)
        assert job(empty).count() == 0
    assert packing.packed_sequences(empty).count() == 0
    assert personal_data.redact_personal_data(full).columns == full.columns


def test_simhash_groups_match_all_pairs(spark, docs):
    def brute(text):
        w = (text or "").encode().lower().split()
        shingles = [b" ".join(w[i:i + 3]) for i in range(len(w) - 2)] or ([b" ".join(w)] if w else [])
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    got = {r["doc_id"]: r for r in simhash.near_duplicate_groups(table(spark, docs)).collect()}
    prints = {i: brute(t) for i, t in docs if i is not None}
    label = {i: i for i in prints}
    while True:
        new = {i: min(label[j] for j in prints if bin(prints[i] ^ prints[j]).count("1") <= 2) for i in prints}
        if new == label:
            break
        label = new
    assert {i: (int(got[i]["fingerprint"], 16), got[i]["component_id"]) for i in prints} == {i: (prints[i], label[i]) for i in prints}


@pytest.mark.parametrize("crowded", [0, 3, 10_000])
@pytest.mark.parametrize("bits", [0, 1, 2, 3])
def test_linked_fingerprints_find_every_pair(spark, crowded, bits):
    rng = random.Random(5)
    values = {rng.getrandbits(64) for _ in range(20)}
    for v in list(values):
        values |= {v ^ sum(1 << b for b in rng.sample(range(64), k)) for k in (1, 2, 3)}
    signed = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    if bits == 3 and crowded < 10_000:
        signed = signed[:12]
    found = simhash.linked_fingerprints(spark.createDataFrame([(v,) for v in signed], "fp long"), bits, crowded)
    near = {(a, b) for a in signed for b in signed if a < b and bin((a ^ b) & (1 << 64) - 1).count("1") <= bits}
    assert {(r["a"], r["b"]) for r in found.collect()} == near


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(50)] + [(100, 101)], "a long, b long")
    got = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert got == {**{i: 0 for i in range(51)}, 100: 100, 101: 100}


def test_subwords_equal_the_tokenizer_library():
    from tokenizers import Tokenizer

    path = packing.default_tokenizer()
    texts = ["Don't  stop it's", "<|endoftext|> a<|startoftext|>b", "12½ 'S''s ''sa", "日本語 é a ́b", "a\0b \0", "", "İ ß ẞ ª µ", "x_y-z!! $$ 'll'd\n\ta"]
    library = Tokenizer.from_file(path)
    for batch in (texts, ["a\0b", "plain", "\0"]):
        ids, bounds = WordSubwords(path).encode(pa.array(batch))
        assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [library.encode(t, add_special_tokens=False).ids for t in batch]


def test_packing_holds_every_id_once_in_gapless_sequences(spark, docs):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(packing.default_tokenizer())
    pieces = packing.pack(table(spark, docs), packing.default_tokenizer(), window=256).collect()
    by_doc, by_sequence = {}, {}
    for p in pieces:
        by_doc.setdefault(p["doc_id"], []).append(p)
        by_sequence.setdefault(p["sequence_id"], []).append(p)
    for i, text in docs:
        ids = library.encode(text or "", add_special_tokens=False).ids + [1]
        copies = sum(d[0] == i for d in docs)
        own = sorted(by_doc[i], key=lambda p: p["start"])
        if copies == 1:
            assert np.concatenate([np.frombuffer(p["ids"], "<u2") for p in own]).tolist() == ids
        assert sum(p["length"] for p in own) == copies * len(ids)
    short = 0
    for own in by_sequence.values():
        own.sort(key=lambda p: p["offset"])
        ends = np.cumsum([p["length"] for p in own])
        assert [p["offset"] for p in own] == [0, *ends[:-1]] and ends[-1] <= 256
        short += ends[-1] < 256
    assert short <= 1
    row = packing.with_checksums(packing.pack(table(spark, [(1, "a b")]), packing.default_tokenizer())).first()
    assert row["ids_crc32"] == zlib.crc32(np.array(library.encode("a b", add_special_tokens=False).ids + [1], "<u4"))


def test_decontamination_finds_changed_copies_only(spark):
    rng = random.Random(8)
    items = [(i, words(rng, 30)) for i in range(6)] + [(6, "unheard of"), (7, None)]
    changed = items[0][1].split()
    changed[5] = changed[21] = "other"
    gone = items[1][1].split()
    gone[::4] = ["other"] * len(gone[::4])
    rows = [
        (1, words(rng, 20) + " " + " ".join(changed) + " " + words(rng, 9)), (2, " ".join(gone)), (3, items[2][1].upper()),
        (4, " ".join(items[3][1].split()[4:19])), (5, words(rng, 400)), (6, " ".join(items[4][1].split()[:12])), *ODD,
    ]
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = {(r["doc_id"], r["item_id"], r["start_word"], r["n_words"], r["n_equal"]) for r in decontaminate.leaked_passages(table(spark, rows), bench).collect()}
    assert got == {(1, 0, 20, 30, 28), (3, 2, 0, 30, 30), (4, 3, 0, 15, 15)}
    assert decontaminate.leaked_passages(table(spark, []), bench).count() == 0
    assert decontaminate.leaked_passages(table(spark, rows), bench.limit(0)).count() == 0


def test_seeds_cover_every_pair_of_changes():
    stretch = range(decontaminate.STRETCH)
    for a in stretch:
        for b in stretch:
            assert any(not {a, b} & {o + x for x in seed} for seed in decontaminate.SEEDS for o in range(len(stretch) - seed[-1]))


@pytest.mark.parametrize("block", [64, 3])
def test_top_k_matches_brute_force(spark, block):
    rng = np.random.default_rng(4)
    vectors = [(i, [float(x) for x in rng.integers(-3, 4, 8) / 8]) for i in range(300)]
    vectors += [(300 + i, vectors[0][1]) for i in range(40)]
    odd = [(400, None), (401, [1.0, None] * 4), (402, [float("nan")] * 8), (403, [float("inf")] * 8), (None, [1.0] * 8), (404, [1.0]), (0, vectors[0][1])]
    df = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>")
    got = {}
    for r in topk.top_k(df, F.col("vec_id") % 20 == 0, k=5, block=block).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    x = {i: np.floor(64 * np.array(v + [0.0] * (8 - len(v)))).astype(int) for i, v in [*vectors, odd[5]]}
    want = {
        q: sorted(((i, int(x[q] @ x[i])) for i in x if i != q), key=lambda p: (-p[1], p[0]))[:5] for q in x if q % 20 == 0
    }
    assert got == want
    more = df.select("*", *[F.lit("x").alias(c) for c in ("id", "block", "part", "score")])
    assert topk.top_k(more, F.col("vec_id") == 20, k=5, block=block).count() == 5
    assert topk.top_k(df.limit(0), F.col("vec_id") == 20, k=5, block=block).count() == 0
    big = np.array([[2**40, 1]])
    assert topk.tile_top(big, np.array([1]), np.array([[2**20, 3], [2**20, 2]]), np.array([2, 3]), 1)[2].tolist() == [2**60 + 3]


def test_base_spans_equal_plain_patterns():
    text = (
        "password = 'abcdef1' Token:\"xyz\" api-key=ABCDEFGH secret=short AKIA" + "A1" * 9 + " AKIAZZ " + "0af" * 9 + " a.b@c.de ..@x.y "
        "1.2.3.4.5.6.7.8 300.1.1.1, 4111 1111-1111 1111 +1 (625) 555-7196 +12 3"
    )
    assign = [m.span() for m in re.finditer(r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", text) if len(m[2]) > 5]
    found = secrets.spans_of(text)
    assert [s[1:] for s in found if s[0] == "assign"] == assign
    assert [text[s:e] for k, s, e in found if k in ("access", "hex")] == ["AKIA" + "A1" * 9, "0af" * 9]
    got = [(k, text[s:e]) for k, s, e in personal_data.candidates(text) if k in personal_data.BASE_KINDS]
    assert got == [
        ("email", "a.b@c.de"), ("email", "..@x.y"), ("ip", "1.2.3.4"), ("ip", "5.6.7.8"), ("card", "4111 1111-1111 1111"), ("phone", "+1 (625) 555-7196"),
    ]


def test_secrets_follow_constants():
    text = 'x = "Zq9fK2mmP0s7"\npassword = x\nconst authToken = "abc" + "DEF123xyz";\nurl = "http://a.b/c"\nDB_PWD=hunter2hunter\n'
    assert [text[s:e] for k, s, e in secrets.spans_of(text) if k == "literal"] == ["Zq9fK2mmP0s7", "abc", "DEF123xyz", "hunter2hunter"]


def test_secrets_of_several_words_and_parts():
    # Made-up keys and passphrases.
    literals = lambda text: [text[s:e] for k, s, e in secrets.spans_of(text) if k == "literal"]
    key = "-----BEGIN PRIVATE KEY-----\\n" + "MIIEvQ+/" * 8 + "\\n-----END PRIVATE KEY-----\\n"
    assert literals(f'{{"type": "x", "private_key": "{key}"}}') == [key]
    block = key.replace("\\n", "\n").strip()
    assert literals(f"some file\n{block}\nmore") == [block]
    assert literals('passphrase = "correct horse battery staple"') == ["correct horse battery staple"]
    assert literals('password = "correct horse battery staple"') == [" horse battery staple"]
    assert literals('title = "correct horse battery staple"\npassword = "your password here"') == []
    parts = [f"p{i}Zq" for i in range(80)]
    assert literals("x = " + " + ".join(f'"{p}"' for p in parts) + "\ny = x + x\ndb_pwd = y\n") == parts


def test_weak_supervision_keeps_agreeing_candidates():
    counts = {("email", (1, 0, 0, 1, 0, 0)): 50, ("ip", (1, 0, 0, 0, 0, -1)): 5, ("local_phone", (0, 0, 0, 1, 0, 0)): 20, ("bad_card", (0, -1, 0, 0, 0, -1)): 30}
    model = personal_data.estimate(counts)
    assert model.keeps("local_phone", (0, 0, 0, 1, 0, 0)) and not model.keeps("bad_card", (0, -1, 0, 0, 0, -1))
    assert personal_data.redact("mail a@b.c now", [("email", 5, 10)]) == "mail [email] now"


def test_toxicity_learns_folded_terms_and_exceptions(spark):
    rng = random.Random(6)
    rows, labels = [], []
    for i in range(400):
        toxic = i % 4 == 0
        text = words(rng, 40)
        term = rng.choice(["grobnik", "gr0bnik", "GRОBNIK"]) if toxic else "grobnik pie" if i % 40 == 1 else ""
        rows.append((i, f"{text} {term} {words(rng, 5)}"))
        labels.append((i, int(toxic)))
    scored = toxicity.toxicity_scores(table(spark, rows), spark.createDataFrame(labels, "doc_id long, toxic int")).collect()
    held = [r for r in scored if r["held_out"]]
    assert len(held) > 50
    assert sum(r["predicted"] == (r["doc_id"] % 4 == 0) for r in held) >= 0.97 * len(held)


@pytest.mark.parametrize("fit_rows", [60, 4000])
def test_toxicity_scores_do_not_depend_on_the_sample_size(spark, fit_rows):
    rng = random.Random(12)
    # A tenth is toxic, half of that without any sign of it.
    rows = [(i, words(rng, 20) + (" grobnik" if i % 20 == 0 else "")) for i in range(1200)]
    labels = spark.createDataFrame([(i, int(i % 10 == 0)) for i, _ in rows], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(table(spark, rows), labels, fit_rows)
    plain, marked = (r["score"] for r in toxicity.score_toxicity(table(spark, [(1, "ba co"), (2, rows[0][1])]), model).orderBy("doc_id").collect())
    assert 0.02 < plain < 0.1 and marked > 0.9


@pytest.mark.parametrize("text", [
    "“grobnik”", "a—grobnik…", "ｇｒｏｂｎｉｋ", "𝐠𝐫𝐨𝐛𝐧𝐢𝐤", "gro\u200bb\u00adnik", "g\u0336r\u0336obnik", "GRÖBNÍK", "(gr0bn1k)", "🙂grobnik🙂",
])
def test_toxic_words_are_met_in_any_writing(text):
    assert " grobnik " in toxicity.fold(text)


def test_languages_of_held_out_rows(spark):
    rng = random.Random(7)
    stems = {"aa": "ka le mi no pu".split(), "bb": "sta gre fli dro cku".split()}
    rows = [(i, words(rng, 30, stems[k]), k) for i, k in enumerate(["aa", "bb"] * 100)] + [(500, "123 !?", "aa"), (501, None, "bb"), (502, "½ ² Ⅷ_", "aa")]
    got = {r["doc_id"]: r for r in language.identified_languages(table(spark, rows)).collect()}
    assert all(got[i]["lang_pred"] == k for i, _, k in rows[:200])
    assert got[500]["lang_pred"] == got[501]["lang_pred"] == got[502]["lang_pred"] == "und"


def test_code_lengths_follow_the_escapes():
    model = language.build_model({"aa": {b"\n\n\na": 1, b"\n\nab": 1}})
    # One symbol of one, seen once: n / (n + d) = 1 / 2 for each of the two bytes.
    assert model.code_lengths(["ab"])[0, 0] == pytest.approx(2.0)


def test_code_lengths_equal_a_walk_through_the_contexts():
    rng = random.Random(21)
    learned = {k: [words(rng, 12, stems) for _ in range(20)] for k, stems in {"aa": ["ka", "lé", "мi"], "bb": ["sta", "gre"]}.items()}
    counts = {
        k: Counter(raw[i:i + 4] for raw in (b"\n\n\n" + t.encode() for t in texts) for i in range(len(raw) - 3)) for k, texts in learned.items()
    }

    def bits(k, gram):
        spent = 0.0
        for order in (3, 2, 1, 0):
            after = Counter()
            for g, n in counts[k].items():
                if g[3 - order:3] == gram[3 - order:3]:
                    after[g[3]] += n
            total = sum(after.values()) + len(after)
            if gram[3] in after:
                return spent - np.log2(after[gram[3]] / total)
            if after:
                spent -= np.log2(len(after) / total)
        return spent + 8

    texts = ["kalé stax", "zzz", "gregre ka", "é"]
    want = [[sum(bits(k, raw[i:i + 4]) for i in range(len(raw) - 3)) for k in sorted(counts)] for raw in (b"\n\n\n" + t.encode() for t in texts)]
    assert np.allclose(language.build_model(counts).code_lengths(texts), want, atol=1e-3)


def test_language_model_scores(spark, docs):
    rows = [(i, t) for i, t in docs if i is not None]
    got = {r["doc_id"]: r for r in language_model.language_model_scores(table(spark, rows), frequent=20).collect()}
    train = [t for i, t in rows if zlib.crc32(str(i).encode()) % 7 != 2]
    split = lambda t: (t or "").encode().lower().split() + [None]
    counts = Counter(w for t in train for w in split(t))
    n, v = sum(counts.values()), len(counts)
    for i, t in rows:
        tokens = split(t)
        assert (got[i]["n_tokens"], got[i]["n_known"], got[i]["train_tokens"]) == (len(tokens), sum(w in counts for w in tokens), n)
        assert got[i]["base_score"] == pytest.approx(sum(np.log10((counts[w] + 1) / (n + v + 1)) for w in tokens))
        assert got[i]["score"] < 0


@pytest.mark.parametrize("limit", [0, 40, 1_000_000])
def test_language_model_scores_equal_a_walk_through_the_words(spark, docs, limit):
    rows = [(i, t) for i, t in docs if i is not None and len(t or "") < 5000]
    tokenizer = packing.default_tokenizer()
    got = {(r["doc_id"], r["n_tokens"]): r["score"] for r in language_model.language_model_scores(table(spark, rows), table_nodes=limit).collect()}
    train = table(spark, [(i, t) for i, t in rows if zlib.crc32(str(i).encode()) % 7 != 2]).select("doc_id", "text")
    counted = language_model.count_words(train)
    model = language_model.fit_model(train, count_nodes(counted, tokenizer), train.count(), tokenizer)
    coder = WordSubwords(tokenizer)
    spell = lambda word: coder.encode(pa.array([word]))[0].tolist()
    passing, ending = Counter(), Counter()
    for r in counted.collect():
        ids = spell(r["word"])
        passing.update({tuple(ids[:k + 1]): r["n"] for k in range(len(ids))})
        ending[tuple(ids)] += r["n"]
    attention, stops, prior = model.attention, model.tree.stops, 5
    for i, t in rows:
        words_of = [spell(w.decode()) for w in (t or "").encode().lower().split()]
        ids = np.array([i for w in words_of for i in w], "<u4")
        of = attention.class_logs(ids, np.array([0, len(ids)]), coder.size - 2, coder.size - 1)
        total, at = of[-1] + attention.opening[coder.size - 1], 0
        for word in words_of:
            for k, x in enumerate(word):
                path = tuple(word[:k])
                if k:
                    p = (1 - stops[word[k - 1]]) * np.exp(of[at] + attention.inner[x])
                    total += np.log((passing[(*path, x)] + prior * p) / (passing[path] + prior))
                else:
                    total += of[at] + attention.opening[x]
                at += 1
            total += np.log((ending[tuple(word)] + prior * stops[word[-1]]) / (passing[tuple(word)] + prior))
        assert got[i, len(words_of) + 1] == pytest.approx(total / np.log(10))


@pytest.mark.parametrize("share", [1_000, language_model.SHARE])
def test_language_model_learns_from_every_text(spark, share):
    tokenizer = packing.default_tokenizer()
    coder = WordSubwords(tokenizer)
    # Made-up words, most of them in one text only.
    texts = table(spark, [(i, f"{np.base_repr(i * 7919 + 10**6, 36)} and") for i in range(3000)])
    words = language_model.count_words(texts)
    model = language_model.fit_model(texts, count_nodes(words, tokenizer), 3000, tokenizer, share=share)
    ids = np.unique(coder.encode(pa.array([r["text"] for r in texts.collect()]))[0])
    untrained = language_model.named_weights(language_model.initial_weights(coder.size))["embed"]
    assert (model.attention.weights["embed"][ids] != untrained[ids]).any(1).all()


def test_ways_to_continue_a_word_add_up_to_one(spark):
    coder = WordSubwords(packing.default_tokenizer())
    counted = spark.createDataFrame([("xqzv", 5), ("xqzvk", 2), ("xqj", 1), ("q", 7)], "word string, n long")
    tree = collect_tree(count_nodes(counted, packing.default_tokenizer()), np.full(coder.size, 0.25))
    known, _ = coder.encode_distinct(pa.array(["xqzv"]))
    assert len(known) > 1
    for size in range(1, len(known) + 1):
        every = np.arange(coder.size)
        ids = np.hstack([np.tile(known[:size], (coder.size, 1)), every[:, None]]).ravel()
        next_ids = {k: v[size::size + 1] for k, v in tree.expect(ids, np.full(coder.size, size + 1)).items()}
        here = tree.expect(known[:size], np.array([size]))
        passing = here["passing"][-1] + 5
        onward = (next_ids["passing"] + next_ids["spelled"] / coder.size) / passing
        assert onward.sum() + np.exp(here["fixed"][-1]) == pytest.approx(1)


def test_windows_score_each_place_once():
    sizes = [0, 1, 15, 16, 17, 100]
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    ids = np.arange(bounds[-1])
    context, targets, text = language_model._windows(ids, bounds, 998, 999)
    for i, n in enumerate(sizes):
        own = targets[text == i]
        assert own[own >= 0].tolist() == [*range(bounds[i], bounds[i] + n), 999]
    first = context[text == 5]
    assert first[1, 8:].tolist() == list(range(bounds[5] + 15, bounds[5] + 31))


@pytest.mark.parametrize("crowded, part", [(1, 1 << 20), (3, 97), (repeats.CROWDED, 1 << 20), (repeats.CROWDED, 97)])
def test_repeated_bytes_are_removed(spark, monkeypatch, crowded, part):
    monkeypatch.setattr(repeats, "PART_BYTES", part)
    rng = random.Random(9)
    length = repeats.LENGTH
    passage, other = words(rng, 80), words(rng, 60)
    texts = [
        passage, words(rng, 30) + passage[20:] + words(rng, 30), passage[:150] + "#" + passage[151:], other + "é" + other, "ab" * 400, "z" * 450,
        words(rng, 300), passage[5:5 + length], passage[7:6 + length], "", None, "ab" * 150 + "c", other[3:], "q" * length,
    ]
    # A line too short to count, in different surroundings.
    texts += [words(rng, 40) + other[:180] + words(rng, 40) for _ in range(9)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(50, words(rng, 70)), (51, "short")] * 2
    raws = [(t or "").encode() for _, t in rows]
    starts = Counter(r[j:j + length] for r in raws for j in range(len(r) - length + 1))
    want = Counter()
    for (i, _), r in zip(rows, raws):
        gone = np.zeros(len(r), dtype=bool)
        for j in range(len(r) - length + 1):
            gone[j:j + length] |= starts[r[j:j + length]] > 1
        spans = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        want[(i, len(r), int(gone.sum()), spans, bytes(np.frombuffer(r, np.uint8)[~gone]))] += 1
    got = Counter((r[0], r[1], r[2], r[3], bytes(r[4])) for r in repeats.without_repeats(table(spark, rows), crowded=crowded).collect())
    assert got == want
    assert repeats.without_repeats(table(spark, [])).count() == 0


def test_pipeline_keeps_clean_documents(spark, sf0001):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    pieces = corpus_pipeline.run(spark, sf0001)
    total = spark.read.parquet(os.path.join(sf0001, "documents.parquet")).count()
    assert 0.5 * total < pieces.select("doc_id").distinct().count() < total


def test_filtering_stages_keep_odd_rows_and_clashing_columns(spark, scratch_dir):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    spark.createDataFrame([(901, 0), (902, 1), (903, 0), (905, 0)], "doc_id long, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([(1, None)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    full = table(spark, ODD).withColumn("toxic", F.lit("x"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, full, scratch_dir)
        assert kept.columns == full.columns
        ids = {r["doc_id"] for r in kept.collect()}
        assert None in ids and {903, 904, 905} <= ids, name
