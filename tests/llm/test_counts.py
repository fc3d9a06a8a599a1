"""Whitening, source divergence and token counts against plain Python on small tables."""

import collections
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from ledgerloom.llm import divergence, pieces, token_counts, tokens, whitening
from ledgerloom.llm.queries import tokenizer_file


def test_products_of_integers_are_exact():
    rng = np.random.default_rng(0)
    for top in (1, 1200, 1 << 45):
        values = rng.integers(0, top, (150, 5), endpoint=True)
        exact = values.astype(object)
        assert (whitening.product_sums(values) == exact.T @ exact).all()


def test_whitening_matches_plain_integers(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(500, 10)) @ rng.normal(size=(10, 10)) * 0.3
    rows = [(i, v.tolist(), "x") for i, v in enumerate(x)]
    rows += [rows[0], (None, x[3].tolist(), "x")]
    odd = [(900, None, "x"), (901, [None] * 10, "x"), (902, [float("nan")] * 10, "x"), (903, [float("inf")] * 10, "x"), (904, [], "x"), (905, [1.0] * 3, "x")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, Whitened string").repartition(4)
    model = whitening.fit_whitening(table)
    got = whitening.whiten(table, model)
    assert model.n == len(rows) and whitening.identity_error(got, 8) < 1e-9

    whole = np.floor(1024 * np.array([r[1] for r in rows])).astype(np.int64)
    variances = np.sort(np.linalg.eigvalsh(np.cov(whole.T, bias=True)))[::-1]
    assert np.allclose(model.variances, variances[:8], rtol=1e-9) and np.isclose(model.total, variances.sum())
    n, sums = len(whole), [int(s) for s in whole.sum(0)]
    want = collections.Counter((r[0], sum((n * int(v) - s) ** 2 for v, s in zip(w, sums))) for r, w in zip(rows, whole))
    found = got.collect()
    assert collections.Counter((r.vec_id, int(r.deviation)) for r in found) == want


def test_whitening_without_variance_or_vectors(spark):
    schema = "vec_id long, embedding array<double>"
    assert whitening.fit_whitening(spark.createDataFrame([(1, None)], schema)) is None
    same = spark.createDataFrame([(1, [0.5, 0.5]), (2, [0.5, 0.5])], schema)
    model = whitening.fit_whitening(same)
    assert [tuple(r.whitened) for r in whitening.whiten(same, model).collect()] == [(None, None)] * 2
    assert whitening.identity_error(whitening.whiten(same, model), 2) == 0


def plain_divergence(rows):
    """The same report by counting every term of every pair."""
    docs, count = collections.defaultdict(collections.Counter), collections.defaultdict(collections.Counter)
    for lang, source, text in rows:
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        docs[lang or ""].update(set(found))
        count[lang or "", source or ""].update(found)
    out = set()
    for (lang, source), own in count.items():
        kept = [t for t, n in docs[lang].items() if n >= 10]

        def shares(c):
            total = sum(c[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (c[t] + 2) // total for t in kept}

        p, parts = shares(own), {"pair": [], "term": []}
        for (other_lang, other), c in count.items():
            if other_lang == lang and other != source:
                q = shares(c)
                parts["pair"].append((-sum((p[t] - q[t]) ** 2 // (p[t] + q[t]) for t in kept), other.encode()))
        q = shares(sum((c for (of, _), c in count.items() if of == lang), collections.Counter()))
        parts["term"] = [(-((p[t] - q[t]) ** 2 // (p[t] + q[t])), t.encode()) for t in kept if own[t] and p[t] > q[t]]
        for part, found in parts.items():
            for rank, (value, item) in enumerate(sorted(found)[: 10 if part == "term" else None], 1):
                out.add((lang, source, part, item.decode(), -value, rank))
    return out


@pytest.mark.parametrize("block, tile", [(4096, 64), (8, 2)])
def test_divergence_matches_plain_counts(spark, block, tile):
    rng = np.random.default_rng(0)
    words = [f"Word{chr(97 + i)}é" for i in range(26)] + ["ÀB", "über", "x"]
    rows = []
    for i in range(300):
        source = f"s{i % 5}"
        weight = np.arange(1, len(words) + 1.0) ** (i % 5 - 2)
        rows.append(("en" if i % 3 else None, source, " ".join(rng.choice(words, 30, p=weight / weight.sum()))))
    rows += [("en", None, None), ("en", "empty", " 12 _ "), ("tiny", "a", "one two"), ("tiny", "b", None), ("en", "s1", "x " * 50_000), rows[0]]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, source string, text string, Value int").repartition(3)
    got = divergence.source_divergence(docs, block=block, tile=tile).collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == plain_divergence(rows)
    assert divergence.source_divergence(docs.limit(0)).count() == 0


ODD_TEXTS = [
    "a  b   c\t d \n\n e\n f  ", "  x", "x  ", "x \n", "<|endoftext|> a<|endoftext|>b", "\0 a b", "", " ", "\n\n", "a\n\nb", "a \n b",
    "don't 's it's. 3.5, x.,", "a  b 　c\x1c d \x1c", "a \x85b", "tail\n", "é. ü, 漢字. ².", " \n\n  x\r\n y", None, "word " * 30_000,
]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_token_counts_equal_the_library_and_are_kept(spark, scratch, monkeypatch, name):
    content, cache = tokenizer_file(name), f"{scratch}/cache"
    if name.endswith("json"):
        from tokenizers import Tokenizer

        library = Tokenizer.from_str(content.decode())
        count = lambda text: len(library.encode(text, add_special_tokens=False))
    else:
        from sentencepiece import SentencePieceProcessor

        count = SentencePieceProcessor(model_proto=content).encode
        count = lambda text, encode=count: len(encode(text))
    rows = [(i, t, 0) for i, t in enumerate(ODD_TEXTS)] + [(1, "Good  Day", 0), (1, "good day", 0), (None, "good day", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int").repartition(3)
    want = sorted((str(i), len((t or "").encode()), count(t or "")) for i, t, _ in rows)
    for _ in range(2):
        got = token_counts.count_tokens(docs, content, cache).collect()
        assert sorted((str(r[0]), r.n_bytes, r.n_tokens) for r in got) == want
    stored = spark.read.parquet(cache)
    assert stored.count() == stored.select("content").distinct().count() <= len({t or "" for _, t, _ in rows})
    assert token_counts.count_tokens(docs.limit(0), content, f"{scratch}/none").count() == 0


def test_fragments_give_the_ids_of_whole_texts():
    import pyarrow as pa

    coder = tokens.FragmentCoder(tokenizer_file("byte_bpe_50k.json").decode())
    ids, sizes = coder.encode(pa.array(ODD_TEXTS))
    want = [coder.tokenizer.encode(t or "", add_special_tokens=False).ids for t in ODD_TEXTS]
    assert sizes.tolist() == list(map(len, want)) and ids.tolist() == [i for own in want for i in own]
    assert coder.count(pa.array(ODD_TEXTS)).tolist() == sizes.tolist()
    assert tokens.slices(pa.array(["aa", None, "a" * 9, "b"]), 4) == [(0, 2), (2, 2)]


def test_lookup_takes_little_memory_besides_its_result():
    coder = tokens.FragmentCoder(tokenizer_file("byte_bpe_50k.json").decode())
    # Made up: words of many tokens, so that ids outweigh what is kept per word.
    words = pa.array([" q7zx9wk4vj2hq8" * 1000, " 3fxz8qk1vw6jp0" * 1000])
    want = [coder.tokenizer.encode(t, add_special_tokens=False).ids for t in words.to_pylist()]
    coder.encode(words)
    texts = pa.concat_arrays([words] * 100)
    tracemalloc.start()
    ids, sizes = coder.encode(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert ids.tolist() == (want[0] + want[1]) * 100 and len(sizes) == 200
    assert peak < 4 * ids.nbytes


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_full_memory_of_fragments_keeps_those_met_again(monkeypatch, name):
    content = tokenizer_file(name)
    coder = tokens.FragmentCoder(content.decode()) if name.endswith("json") else pieces.PieceCoder(content)
    texts = [pa.array([f"always here {' '.join(f'rare{n}x{i}' for i in range(50))}", None]) for n in range(12)]
    want = [[x.tolist() for x in coder.encode(t)] for t in texts]
    monkeypatch.setattr(tokens, "MAX_KNOWN", 180)
    coder._forget()
    for text, ids in zip(texts, want):
        assert [x.tolist() for x in coder.encode(text)] == ids
        assert len(coder.known) <= 180
        assert any("always" in known for known in coder.known.to_pylist())
    learned, learn = [], coder._learn
    monkeypatch.setattr(coder, "_learn", lambda new: learned.extend(new.to_pylist()) or learn(new))
    for n in range(12, 20):
        coder.encode(pa.array([f"always here {' '.join(f'rare{n}x{i}' for i in range(50))}"]))
    assert len(learned) == 8 * 50 and not any("always" in new for new in learned)
