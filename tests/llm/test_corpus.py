"""Corpus operators on small texts, against brute force, exact round trips and held-out rows."""

import collections
import hashlib
import os
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerloom.llm import chat, language_model, neighbours, packing, pieces, quality_rules, ranking, similarity, toxicity, warc
from ledgerloom.llm.queries import tokenizer_file

WORDS = "red green blue stone river cloud light paper house garden music winter summer bread table".split()
SCHEMA = "doc_id long, text string, score string, tokens string, h string"


def sentence(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


@pytest.fixture(scope="module")
def docs(spark):
    """Null, empty, blank, odd, repeated and long texts, with columns named like results."""
    texts = [None, "", " \t\n", "one", "a  b\n\n c d \U0001f600", sentence(1, 90), sentence(1, 90), sentence(2, 5000)]
    texts += [sentence(i, 60) for i in range(3, 30)]
    rows = [(i, t, "x", "y", "z") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[5]], SCHEMA)


def test_statistics_match_brute_force(docs):
    got = quality_rules.apply_quality_rules(docs, docs.where("doc_id > 4")).collect()
    assert len(got) == docs.count()
    for r in got:
        w = re.findall("[^\x20\x09-\x0d]+", r.text or "")
        runs = list(zip(w, w[1:], w[2:]))
        seen = collections.Counter(runs)
        inside = {i + k for i, x in enumerate(runs) if seen[x] > 1 for k in range(3)}
        lines = [x for x in (r.text or "").split("\n") if x.strip(" \t\n\v\f\r")]
        want = (len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(inside))
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (len(w) < 50 or 100 * len(inside) > 50 * len(w))


def test_rules_on_an_empty_table(docs):
    assert quality_rules.apply_quality_rules(docs.limit(0), docs.limit(0)).collect() == []


def test_packing_covers_every_token_once(docs):
    from tokenizers import Tokenizer

    content = tokenizer_file("byte_bpe_50k.json").decode()
    library = Tokenizer.from_str(content)
    rows = packing.pack_sequences(docs.coalesce(2), content, length=64).collect()
    by_doc, by_sequence = collections.defaultdict(list), collections.defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    for r in docs.where("doc_id != 5").collect():
        own = sorted(by_doc[r.doc_id], key=lambda p: p.start)
        ids = library.encode(r.text or "", add_special_tokens=False).ids + [0]
        assert b"".join(p.ids for p in own) == np.array(ids, "<u4").tobytes()
        assert [p.start for p in own] == np.cumsum([0, *[p.length for p in own]])[:-1].tolist()
    for own in by_sequence.values():
        own.sort(key=lambda p: p.offset)
        assert [p.offset for p in own] == np.cumsum([0, *[p.length for p in own]])[:-1].tolist()
    lengths = [sum(p.length for p in own) for own in by_sequence.values()]
    assert max(lengths) <= 64 and sum(n < 64 for n in lengths) <= 2


def test_pieces_equal_the_library(docs):
    from sentencepiece import SentencePieceProcessor

    model = tokenizer_file("piece_bpe_32k.model")
    library = SentencePieceProcessor(model_proto=model)
    for r in pieces.decode_pieces(pieces.encode_pieces(docs, model), model).collect():
        assert r.pieces == library.encode(r.text or "")
        assert r.decoded == (r.text or "")


def test_chat_windows_return_every_turn_and_mask_repeats(spark):
    # Made-up chat turns, some imitating the template's marks.
    turns = [("system", "be <brief>"), ("user", r"\s </turn> <turn user>"), ("assistant", "\\l ok > <")]
    turns += [(("user", "assistant")[i % 2], f"{i} " + "word " * (i * 7)) for i in range(12)]
    rows = [(1, i, r, t) for i, (r, t) in enumerate(turns)] + [(2, 0, None, None), (2, 0, None, None)]
    windows = chat.format_chat(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), budget=150, history_tokens=60)
    assert windows.where("conv_id = 1").count() > 2
    assert windows.where("conv_id = 1 and window > 0 and not startswith(text, '<turn system>')").count() == 0
    back = {r.conv_id: r for r in chat.read_back(windows).collect()}
    assert back[1].turns_text == "".join(f"{r}\n{t}\n" for r, t in turns)
    assert back[1].loss_text == "".join(t for r, t in turns if r == "assistant")
    assert (back[2].n_turns, back[2].turns_text) == (2, "\n\n\n\n")


def test_very_long_conversations_are_formatted(spark):
    # Made up: one conversation of 100,000 turns.
    talk = spark.range(100_000).select(
        F.lit(1).alias("conv_id"), F.col("id").alias("turn"), F.when(F.col("id") % 2 == 0, "user").otherwise("assistant").alias("role"),
        F.concat(F.lit("some words of turn "), F.col("id"), F.repeat(F.lit(" and more"), 40)).alias("text"),
    )
    windows = chat.format_chat(talk)
    assert windows.agg(F.max(F.char_length("text"))).first()[0] < 10_000
    back = chat.read_back(windows).select("n_turns", F.char_length("turns_text").alias("chars"), F.char_length("loss_text").alias("loss")).first()
    said = talk.agg(F.sum(F.char_length("role") + F.char_length("text") + 2), F.sum(F.when(F.col("role") == "assistant", F.char_length("text")))).first()
    assert tuple(back) == (100_000, *said)


def test_near_duplicates_match_brute_force(spark):
    rng, texts = np.random.default_rng(0), [None, "", "one two", "One  TWO", "x"]
    for base in range(6):
        text = [f"w{base}_{i}" for i in range(120)]
        for _ in range(12):
            own = list(text)
            for i in rng.choice(120, rng.integers(0, 6), replace=False):
                own[i] = f"new{rng.integers(1000)}"
            texts.append(" ".join(own))
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append(set(zip(w, w[1:], w[2:], w[3:])) if len(w) > 3 else {tuple(w)} - {()})
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    got = similarity.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(s), group[i]) for i, s in enumerate(sets)}


def test_many_edited_copies_are_compared_with_their_original_only(spark, monkeypatch):
    # Copies edited at some of the same places: each is near the original, which comes last, and far from the others.
    rng, text, pairs, store = np.random.default_rng(1), [f"w{i}" for i in range(1500)], [], similarity._stored
    texts = [" ".join(text)] * 61
    for copy in range(60):
        own = list(text)
        for i in rng.choice(np.arange(5, 1500, 10), 26, replace=False):
            own[i] = f"new{i}"
        texts[copy] = " ".join(own)

    def stored(df, name):
        df = store(df, name)
        pairs.append(df.count() if name == "pairs" else 0)
        return df

    monkeypatch.setattr(similarity, "_stored", stored)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.component_id for r in similarity.near_duplicates(docs).collect()} == {0}
    assert sum(pairs) <= 3 * 60


def test_lists_are_made_without_moving_whole_sets(spark, monkeypatch, capsys):
    text, plans, store = sentence(3, 300), [], similarity._stored

    def stored(df, name):
        if name == "open_lists":
            df.explain("extended")
            plans.append(capsys.readouterr().out.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0])
        return store(df, name)

    monkeypatch.setattr(similarity, "_stored", stored)
    docs = spark.createDataFrame([(1, text), (2, text + " end"), (3, text + " other end")], "doc_id long, text string")
    assert {r.component_id for r in similarity.near_duplicates(docs).collect()} == {1}
    assert len(plans) == similarity.HUB_ROUNDS + 1
    # A projection that hands on the column itself would send it through the joins.
    assert not [plan for plan in plans if re.search(r"Project \[(.*, )?tokens#\d+[,\]]", plan)]


def test_one_row_of_each_group_stays(spark):
    near = sentence(3, 200)
    rows = [(7, near), (5, near + " end"), (5, near + " end"), (None, near), (8, sentence(4, 90)), (8, sentence(4, 90))]
    rows += [(None, sentence(5, 90)), (None, sentence(5, 90)), (9, sentence(6, 90)), (10, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted(map(tuple, got), key=str) == sorted([rows[i] for i in (1, 4, 6, 8, 9)], key=str)


def test_filtering_stages_keep_the_documents_own_columns(spark, scratch):
    # Made-up insults in a quarter of the texts, and bad texts full of symbols.
    rows = [(i, sentence(i, 60) + (" vile scumbag" if i % 4 == 0 else "") + (" ### $$$" * 30 if i % 4 == 1 else ""), f"own {i}") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, Score string")
    labels = spark.createDataFrame([(i, int(i % 4 != 1), int(i % 4 == 0)) for i in range(400)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{scratch}/labels.parquet")
    for stage, gone in ((corpus_pipeline.drop_toxic, 0), (corpus_pipeline.drop_poor, 1)):
        left = stage(spark, docs, scratch).collect()
        assert all(r.Score == f"own {r.doc_id}" and r.text == rows[r.doc_id][1] for r in left)
        bad = sum(r.doc_id % 4 == gone for r in left)
        assert bad <= 5 and len(left) - bad >= 290


def test_archive_round_trip(spark, scratch):
    html = [None, "", "short", "short", "é" * 600, "é" * 600, "é" * 600, "<p>other</p>" * 200]
    rows = [(i, f"http://example.com/{i}" if i else None, h) for i, h in enumerate(html)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    files = []
    for name in ("a", "b"):
        manifest = warc.write_warc(pages, os.path.join(scratch, name), file_bytes=300).collect()
        files.append(sorted((os.path.basename(f.path), open(f.path, "rb").read()) for f in manifest))
    assert files[0] == files[1]
    got = {r.page_id: r for r in warc.read_warc(spark, os.path.join(scratch, "a")).collect()}
    for i, _, h in rows:
        payload = (h or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert got[i].refers_to == (6 if i in (4, 5) else None)
        assert got[i].payload == (None if i in (4, 5) else payload)


def test_ranking_learns_from_pairs():
    x = np.random.default_rng(0).normal(size=(400, 3))
    better = (x @ [1.0, -2.0, 0.0] > -1).astype(int)
    model = ranking.fit_pairs(x, better)
    assert ((x @ model.weights > model.cut) == better).mean() > 0.97
    assert not ranking.fit_pairs(x, np.ones(400)).weights.any()


def test_ranking_compares_all_pairs():
    """The weights are where the loss over every pair of a good and a bad row is smallest."""
    x = np.random.default_rng(1).normal(size=(300, 2))
    better = (x[:, 0] + np.random.default_rng(2).normal(size=300) > 0).astype(int)
    d = (x[better == 1][:, None] - x[better == 0][None]).reshape(-1, 2)
    w = ranking.fit_pairs(x, better).weights
    gradient = -(d / (1 + np.exp(d @ w))[:, None]).mean(0) + 1e-3 * w
    assert np.abs(gradient).max() < 1e-3


def test_ranking_learns_from_every_labelled_row(spark, monkeypatch):
    # Made-up texts: the good ones are long, and every row counts, however many there are.
    docs = spark.range(24_000).selectExpr("id as doc_id", "repeat('word ', int(id % 40)) as text")
    labels = docs.selectExpr("doc_id", "int(doc_id % 40 >= 30) as better")
    rows, fit = [], ranking._fit
    monkeypatch.setattr(ranking, "_fit", lambda parts, n: rows.extend(parts(lambda x, better: len(x))) or fit(parts, n))
    scored = ranking.score_quality(docs, ranking.fit_ranking(docs, labels))
    assert sum(rows) == 24_000
    assert scored.where("predicted != int(doc_id % 40 >= 30)").count() == 0


def test_neighbours_recall_and_ties(spark):
    x = np.random.default_rng(0).normal(size=(600, 16))
    x[300:330] = x[0]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    rows += [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (None, [1.0] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.nearest(table, table.where("vec_id % 20 = 0"), k=5).collect()
    found, hits = collections.defaultdict(list), 0
    for r in sorted(got, key=lambda r: r["rank"]):
        found[r.query_id].append(r.vec_id)
    for i in range(0, 600, 20):
        scores = (x * x[i]).sum(1)
        scores[i] = -np.inf
        hits += len(set(np.lexsort((np.arange(600), -scores))[:5].tolist()) & set(found[i]))
    assert set(found) == set(range(0, 600, 20)) and hits >= 0.9 * 5 * 30
    assert found[0] == [300, 301, 302, 303, 304]


def test_toxicity_network(spark):
    # Made-up insults in otherwise neutral texts.
    texts = [sentence(i, 50) + (" vile scumbag" if i % 4 == 0 else "") for i in range(400)]
    labels = np.array([i % 4 == 0 for i in range(400)])
    net = toxicity.train(texts[:300], labels[:300])
    scores = toxicity.score_texts(net, toxicity.Reader(net.vectors), texts[300:])
    assert ((scores >= 0.7) == labels[300:]).mean() > 0.95
    rows = spark.createDataFrame([(1, None, 5), (2, "", 5), (3, sentence(1, 9000) + " vile scumbag", 5)], "doc_id long, text string, score int")
    got = {r.doc_id: r.predicted for r in toxicity.score_toxicity(rows, net).collect()}
    assert got == {1: 0, 2: 0, 3: 1}


def test_toxicity_is_seen_anywhere_in_text_without_blanks():
    # Made-up insults glued into runs of letters, behind the first 30.
    def glued(i: int) -> str:
        words = sentence(i, 30).split()
        return "".join([*words[:8], *["vilescumbag"] * (i % 4 == 0), *words[8:]])

    texts, labels = [glued(i) for i in range(400)], np.array([i % 4 == 0 for i in range(400)])
    net = toxicity.train(texts[:300], labels[:300])
    scores = toxicity.score_texts(net, toxicity.Reader(net.vectors), texts[300:])
    assert ((scores >= 0.7) == labels[300:]).mean() > 0.95


def test_long_runs_of_letters_are_read_whole():
    letters = "".join(chr(0x4E00 + i) for i in range(75))
    for n in range(1, 76):
        parts = toxicity.split_words(f"Ab {letters[:n]} c")[1:-1]
        assert max(map(len, parts)) <= 20 and (n > 20 or parts == [letters[:n]])
        # Whatever has up to 11 letters lies whole in one of the parts.
        assert all(any(letters[i : min(i + 11, n)] in p for p in parts) for i in range(n))


def test_gradients_match_differences():
    rng = np.random.default_rng(0)
    net = toxicity.Network.fresh(np.zeros((2, toxicity.WIDTH), np.float32))
    net.weights = {k: v.astype(float) for k, v in net.weights.items()}
    x, mask, y = rng.normal(size=(6, 5, toxicity.WIDTH)), np.ones((6, 5)), np.array([0, 1, 0, 1, 1.0])
    mask[4:, 2] = 0
    _, grads, _ = toxicity.gradients(net, x, mask, y)
    for name, weight in net.weights.items():
        at = (0,) * weight.ndim
        losses = []
        for step in (1e-2, -2e-2):
            weight[at] += step
            losses.append(toxicity.gradients(net, x, mask, y)[0])
        weight[at] += 1e-2
        assert abs((losses[0] - losses[1]) / 2e-2 - grads[name][at]) < 1e-3, name


def backoff_model(texts):
    """Katz's model of word pairs in plain Python: p(word), q(word after word), and the share of new words."""
    tokens = [["</s>", *re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()), "</s>"] for t in texts]
    single = collections.Counter(w for t in tokens for w in t[1:])
    pairs = collections.Counter(p for t in tokens for p in zip(t, t[1:]))
    total = sum(single.values())
    factors, pair_factors = (language_model.discounts(collections.Counter(c.values())) for c in (single, pairs))
    new = max(sum(c == 1 for c in single.values()), 1) / (total + 1)
    p = {w: c * factors.get(c, 1) for w, c in single.items()}
    p = {w: c / sum(p.values()) * (1 - new) for w, c in p.items()}
    q = collections.defaultdict(dict)
    for (h, w), c in pairs.items():
        q[h][w] = c * pair_factors.get(c, 1) / (single[h] + 1)
    return single, p, q, new


@pytest.mark.parametrize("numbers", [[600, 200, 100, 60, 90, 30], [600, 200, 100, 60, 50, 30], [9, 0, 1], [0, 0, 0, 2, 5, 9], [3, 1], []])
def test_every_corpus_is_discounted(numbers):
    # The first has more types of count 5 than of count 4; others have gaps or few rare types.
    factors = language_model.discounts(dict(enumerate(numbers, 1)))
    assert list(factors) == [1, 2, 3, 4, 5]
    assert 0 < factors[1] < factors[2] < factors[3] < factors[4] < factors[5] < 1


@pytest.mark.parametrize("rare", [0, 600])
def test_backoff_model_matches_plain_python(spark, rare):
    # Rare words, fewer and fewer of them met once, twice and so on, give the model counts to discount.
    odd = [f"red r{r}n{i}" for r in range(1, 9) for i in range(rare // (r * r + r)) for _ in range(r)]
    rows = [(i, " ".join([sentence(i, 40), *odd[i::200]]), i % 10 == 0) for i in range(200)]
    rows += [(200, None, True), (201, "unheard Words", True), (202, "", False), (None, "red", None), rows[5], rows[5]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean").repartition(3)
    single, p, q, new = backoff_model([t for _, t, held in rows if held is False])
    weight = {h: (1 - sum(after.values())) / (1 - sum(p[w] for w in after)) for h, after in q.items()}
    assert abs(sum(p.values()) + new - 1) < 1e-9
    for h, after in q.items():  # what may follow a word has probability one together
        rest = new + sum(v for w, v in p.items() if w not in after)
        assert abs(sum(after.values()) + weight[h] * rest - 1) < 1e-9

    got = language_model.score_texts(docs).collect()
    assert sorted(str(r.doc_id) for r in got) == sorted(str(r[0]) for r in rows)
    texts, total = {i: t for i, t, _ in rows}, sum(single.values())
    for r in got:
        tokens = ["</s>", *(texts[r.doc_id] or "").lower().split(), "</s>"]
        assert (r.n_tokens, r.train_tokens) == (len(tokens) - 1, total)
        assert r.n_known == sum(w in single for w in tokens[1:])
        base = sum(np.log10((single[w] + 0.1) / (total + 0.1 * (len(single) + 1))) for w in tokens[1:])
        score = sum(np.log10(q.get(h, {}).get(w) or weight.get(h, 1) * p.get(w, new)) for h, w in zip(tokens, tokens[1:]))
        assert abs(r.base_score - base) < 1e-6 and abs(r.score - score) < 1e-6


def test_language_model_without_training_texts(spark):
    schema = "doc_id long, text string, held_out boolean"
    assert language_model.score_texts(spark.createDataFrame([], schema)).count() == 0
    row = language_model.score_texts(spark.createDataFrame([(1, "a b", True)], schema)).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.score) == (3, 0, 0, 0.0)


def test_fold_of_an_id(spark):
    from ledgerloom.llm.text import id_remainder

    got = spark.range(50).select("id", id_remainder("id", 5).alias("r")).collect()
    assert all(r.r == zlib.crc32(str(r.id).encode()) % 5 for r in got)
    assert spark.range(1).select(id_remainder(F.lit(None), 5)).first()[0] == 0
