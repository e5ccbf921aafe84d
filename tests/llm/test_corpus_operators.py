"""The corpus operators against plain versions of themselves, on small rows built here, odd ones included."""

from __future__ import annotations

import collections
import functools
import itertools
import math
import os
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterlake.llm.exact_search import ImpactIndex, search_exact
from meterlake.llm.merge_dropout import decode_pieces, encode_pieces, merge_vocabulary
from meterlake.llm.near_duplicates import near_duplicates
from meterlake.llm.near_search import search_near
from meterlake.llm.packing import pack_documents
from meterlake.llm.parts import mix
from meterlake.llm.quality import fit_quality, score_quality
from meterlake.llm.repeats import remove_repeats
from meterlake.llm.token_counts import count_tokens, deal_frequent
from meterlake.llm.token_store import compress, expand, read_range, read_tokens, write_tokens
from meterlake.llm.url_filter import judge_urls
from meterlake.workspace import new_run_dir

WORDS = "sun moon river stone quick brown fox jumps over lazy dog tree house cloud été don't naïve 42".split()
SCHEMA = "doc_id long, text string, source string, n_words string, token_ids string, quality_score string"


def _texts() -> list[str | None]:
    """Invented texts: prose, copies, near copies, shared passages, repeated words, signs, and empty, blank and long ones."""
    rng = np.random.default_rng(1)
    prose = lambda n: " ".join(rng.choice(WORDS, n))
    passage, base = prose(60), prose(300).split()
    near = base[:150] + ["changed"] + base[151:]
    return [prose(80), None, "", " \n\t ", "one", " ".join(base), " ".join(near), " ".join(base), prose(30) + "\n" + passage + " " + prose(30),
            passage + ".", "go " * 400, "中文 🎉 <|endoftext|> a b▁c  ### !!", "x" * 3000, prose(4000), prose(25) + " " + prose(25), "ONE"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, ["a", "b", None][i % 3], "kept", None, "kept") for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _ids(name: str, end: list[int]) -> list[np.ndarray]:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(_tokenizer(name))
    return [np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + end, np.uint32) for t in _texts()]


def _words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_token_counts(docs, empty):
    got = {r["doc_id"]: r for r in count_tokens(docs, _tokenizer("byte_bpe_50k.json")).collect()}
    assert [got[i]["n_tokens"] for i in range(len(got))] == [len(x) for x in _ids("byte_bpe_50k.json", [])]
    assert [got[i]["n_bytes"] for i in range(len(got))] == [len((t or "").encode()) for t in _texts()]
    assert count_tokens(empty, _tokenizer("byte_bpe_50k.json")).count() == 0


def test_sizes_of_documents_are_dealt_over_all_buckets(spark, monkeypatch):
    made, frame = [], type(spark.range(1))
    plain = frame.mapInArrow
    monkeypatch.setattr(frame, "mapInArrow", lambda *a, **b: made.append(plain(*a, **b)) or made[-1])
    monkeypatch.setattr("meterlake.llm.token_counts.bucket_count", lambda docs: 4)
    table = spark.range(200).selectExpr("id as doc_id", "'river stone' as text")
    got = count_tokens(table, _tokenizer("byte_bpe_50k.json"))
    assert {r["bucket"] for r in made[0].where("pieces is null").select("bucket").collect()} == {0, 1, 2, 3}
    assert got.where("n_bytes = 11 and n_tokens = 2").count() == 200


def test_packing_keeps_every_token_once(docs, empty):
    pieces = pack_documents(docs, _tokenizer("word_bpe_49k.json"), window=256, longest=16).toPandas()
    for doc, ids in enumerate(_ids("word_bpe_49k.json", [2])):
        at = 0
        for p in pieces[pieces.doc_id == doc].sort_values("start").itertuples():
            assert (p.start, p.doc_tokens, p.ids_crc32) == (at, len(ids), zlib.crc32(ids[at : at + p.length].tobytes()))
            at += p.length
        assert at == len(ids)
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert (own.offset == own.length.cumsum() - own.length).all() and own.length.sum() <= 256
    assert pieces.sequence_id.nunique() == -(-pieces.length.sum() // 256)
    assert pack_documents(empty, _tokenizer("word_bpe_49k.json")).count() == 0


def test_sequences_keep_to_the_shares(spark):
    words = [" ".join(["word"] * (50 + 37 * i % 400)) for i in range(900)]
    source = lambda i: "half" if i % 2 else f"s{i % 10}"
    docs = spark.createDataFrame([(i, t, source(i)) for i, t in enumerate(words)], "doc_id long, text string, source string")
    pieces = pack_documents(docs, _tokenizer("word_bpe_49k.json")).toPandas()
    pieces["source"] = pieces.doc_id.map(source)
    total = pieces.groupby("source").length.sum() / pieces.length.sum()
    for _, own in pieces.groupby("sequence_id"):
        if own.length.sum() == 4096:
            assert (own.groupby("source").length.sum().reindex(total.index, fill_value=0) / 4096 - total).abs().max() < 0.1


def test_token_store_round_trip(spark, docs, empty):
    path = new_run_dir(spark, "tokens")
    write_tokens(docs, path, _tokenizer("word_bpe_49k.json"))
    ids, start = _ids("word_bpe_49k.json", [1]), 0
    for row, own in zip(read_tokens(spark, path).orderBy("doc_id").collect(), ids, strict=True):
        assert (row["start"], row["ids"]) == (start, own.tolist())
        start += len(own)
    assert read_range(spark, path, 100, 900).tolist() == np.concatenate(ids)[100:900].tolist()
    path = new_run_dir(spark, "tokens")
    write_tokens(empty, path, _tokenizer("word_bpe_49k.json"))
    assert read_tokens(spark, path).count() == 0


@pytest.mark.parametrize("ids", [[], [5], [7] * 9, list(range(50)) * 40])
def test_pair_grammar_expands_to_its_ids(ids):
    ids = np.array(ids, np.uint32)
    grammar = compress(ids, least=2)
    assert expand(grammar).tolist() == ids.tolist() and expand(grammar, 3, 8).tolist() == ids[3:8].tolist()


def test_pair_grammar_goes_on_until_no_rule_pays():
    rng = np.random.default_rng(3)
    passage = rng.integers(0, 40_000, 512)
    ids = np.concatenate([part for _ in range(64) for part in (passage, rng.integers(0, 40_000, 3))])
    grammar = compress(ids)
    assert grammar["size"].max() > 256 and len(grammar["symbols"]) < 64 * 3 + 64 * 8
    assert expand(grammar).tolist() == ids.tolist()


def test_merge_dropout_matches_the_library_and_loses_nothing(docs, empty):
    import sentencepiece

    model = _tokenizer("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    plain = {r["doc_id"]: r["token_ids"] for r in encode_pieces(docs, model, dropout=0.0).collect()}
    assert all(plain[i] == library.encode(t or "") for i, t in enumerate(_texts()) if "▁" not in (t or ""))
    varied = [{r["doc_id"]: r for r in decode_pieces(encode_pieces(docs, model, seed=s), model).collect()} for s in (1, 1, 2)]
    assert all(r["decoded"] == (t or "") for v in varied for r, t in zip((v[i] for i in range(len(v))), _texts()))
    ids = [[v[i]["token_ids"] for i in range(len(v))] for v in varied]
    assert ids[0] == ids[1] != ids[2]
    assert encode_pieces(empty, model).count() == 0


def test_merge_dropout_cuts_each_occurrence_on_its_own(spark):
    model, word = _tokenizer("piece_bpe_32k.model"), " international"
    table = spark.createDataFrame([(i, (word * 400)[1:]) for i in range(20)], "doc_id long, text string").coalesce(1)
    rows = [r["token_ids"] for r in encode_pieces(table, model).collect()]
    assert len(set(map(tuple, rows))) == 20
    vocabulary = merge_vocabulary(model)
    pieces, cuts, own = {i: p for p, i in vocabulary.piece.items()}, [], []
    for i in rows[0]:
        if pieces[i].startswith("▁") and own:
            cuts.append(tuple(own))
            own = []
        own.append(i)
    assert len(set(cuts)) > 8
    symbols = [vocabulary.piece[c] for c in word.replace(" ", "▁")]
    keys = mix(mix(mix(np.zeros(1, np.uint64)), 0), np.arange(400) * len(word))
    assert rows[0] == [x for k in keys for x in vocabulary.merge_one(symbols, int(k), 0.1)]


def test_repeats_go_where_they_stand_again(docs, empty):
    got, seen = {r["doc_id"]: r for r in remove_repeats(docs).collect()}, set()
    for doc, text in enumerate(_texts()):
        words = _words(text)
        gone = [False] * len(words)
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            if window in seen:
                gone[i : i + 20] = [True] * 20
            seen.add(window)
        kept = " ".join(w for w, g in zip(words, gone) if not g) if any(gone) else text
        assert (got[doc]["n_words"], got[doc]["n_removed"], got[doc]["text"]) == (len(words), sum(gone), kept)
    assert remove_repeats(empty).count() == 0


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates(docs, empty, size):
    sets = []
    for text in _texts():
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in _words(text)]
        sets.append({tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    root = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            common = len(sets[a] & sets[b])
            if common and 100 * common >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    got = {r["doc_id"]: r for r in near_duplicates(docs, size).collect()}
    assert [(got[i]["component_id"], got[i]["n_shingles"], got[i]["kept"]) for i in range(len(got))] == [
        (r, len(s), r == i) for i, (r, s) in enumerate(zip(root, sets))]
    if size == 2:
        assert near_duplicates(empty, size).count() == 0


@pytest.mark.parametrize("drift", [0, 1])
def test_large_groups_of_near_copies_are_sent_a_few_times(spark, monkeypatch, drift):
    rng, words = np.random.default_rng(4), [f"w{i}" for i in range(100)]
    texts = []
    for i in range(240):  # copies with a word of their own, or a chain in which each text changes a word of the last one
        own = words if drift else list(words)
        own[rng.integers(100)] = f"own{i}"
        texts.append(" ".join(own))
    order = rng.permutation(len(texts)).tolist()
    sets, root = [set(texts[i].split()) for i in order], list(range(len(texts)))
    for a in range(len(sets)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    sent, grouped = [], type(spark.range(1).groupBy("id"))
    plain = grouped.applyInArrow
    monkeypatch.setattr(grouped, "applyInArrow", lambda self, *a: sent.append(self._df.count()) or plain(self, *a))
    monkeypatch.setattr("meterlake.llm.near_duplicates.BLOCK", 10)
    got = {r["doc_id"]: r["component_id"] for r in near_duplicates(spark.createDataFrame([(i, texts[k]) for i, k in enumerate(order)], "doc_id long, text string"), 1).collect()}
    assert [got[i] for i in range(len(root))] == root
    assert drift or sum(sent) < 3 * len(texts)


def test_quality_learns_from_labels(spark, docs):
    rng = np.random.default_rng(2)
    rows = [(i, " ".join(w + "###" * (i % 4 == 0) for w in rng.choice(WORDS, 60)), int(i % 4 > 0)) for i in range(240)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    net = fit_quality(table.select("doc_id", "text"), table.where("doc_id < 160"), steps=150)
    held_out = score_quality(table.where("doc_id >= 160"), net).toPandas()
    assert ((held_out.quality_score >= 0.7) == (held_out.quality == 1)).mean() > 0.95
    scores = score_quality(docs, net).toPandas()
    assert len(scores) == len(_texts()) and scores.quality_score.between(0, 1).all()
    assert score_quality(docs, fit_quality(docs, table.limit(0))).where("quality_score = 1").count() == len(_texts())


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(size=6).tolist()) for i in range(300)] + [(300 + i, [1.0, 0.5, 0.0, 0.0, 0.0, 0.0]) for i in range(20)]
    odd = [(400, None), (401, []), (402, [1.0, None] * 3), (403, [float("nan")] * 6), (404, [0.0] * 6), (None, [1.0] * 6)]
    return spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")


def test_searches(vectors):
    rows = {r["vec_id"]: np.array(r["embedding"]) for r in vectors.where("vec_id < 400 or vec_id = 404").collect()}
    exact = search_exact(vectors, vectors.where("vec_id % 50 = 0"), k=5).toPandas().sort_values("rank")
    for query, own in exact.groupby("query_id"):
        score = {i: int(np.floor(1024 * rows[query]) @ np.floor(1024 * x)) for i, x in rows.items() if i != query}
        assert list(zip(own.vec_id, own.score)) == sorted(score.items(), key=lambda x: (-x[1], x[0]))[:5]
    assert exact.query_id.nunique() == 7
    del rows[404]
    near, hits = search_near(vectors, vectors.where("vec_id % 10 = 0"), k=10).toPandas(), 0
    for query, own in near.groupby("query_id"):
        score = {i: float(rows[query] @ x) for i, x in rows.items() if i != query}
        hits += len(set(own.vec_id) & set(sorted(score, key=lambda i: (-score[i], i))[:10]))
        assert np.allclose(own.score, [score[i] for i in own.vec_id])
    assert hits >= 0.9 * len(near) == 0.9 * 320
    assert search_near(vectors.limit(0), vectors.where("vec_id < 3")).count() == search_exact(vectors.limit(0), vectors).count() == 0


def test_url_rules_come_first(spark):
    urls = [None, "no scheme", "http://Shop.Example.com/en/1", "https://a.org?q=://b.com/", "http://com", "http://xcom/", "http://a.com/x", "http://b.com/x"]
    pages = spark.createDataFrame([(i, u, None) for i, u in enumerate(urls)], "page_id long, url string, html string")
    got = {r["page_id"]: r for r in judge_urls(pages, {"com/": "allow", "example.com/en/": "block"}).collect()}
    assert [(got[i]["host"], got[i]["path"]) for i in range(6)] == [
        ("", ""), ("", ""), ("shop.example.com", "/en/1"), ("a.org", ""), ("com", ""), ("xcom", "/")]
    assert (got[2]["rule"], got[2]["verdict"]) == ("example.com/en/", "block") and got[4]["rule"] is None is got[5]["rule"]
    assert (got[6]["rule"], got[6]["verdict"]) == ("com/", "allow") and got[0]["verdict"] == "allow"
    assert judge_urls(pages.limit(0), {"com/": "allow"}).count() == 0
    assert {r["verdict"] for r in judge_urls(pages, {}).collect()} == {"allow"}


def test_urls_without_rule_are_judged_by_the_words_in_their_names(spark):
    """Made-up sites: names join two words in an order that no decided site has."""
    bad, good = ("casino", "bonus", "slots", "jackpot", "betting"), ("river", "garden", "school", "museum", "incomprehensibilitiesandmore")
    rows = []
    for words, rule in ((bad, "blocked.test"), (good, "allowed.test")):
        for i, j in itertools.combinations(range(5), 2):
            title = f"<title>{words[i]} {words[j]} site</title>"
            rows += [(rule, f"http://{words[i]}{words[j]}.{rule}/a/{i}", title), ("", f"http://{words[j]}{words[i]}.site/a/{j}", title)]
    truth = ["block" if i < len(rows) // 2 else "allow" for i in range(len(rows))]
    judge = lambda rows: [r["verdict"] for r in judge_urls(
        spark.createDataFrame([(i, url, html) for i, (_, url, html) in enumerate(rows)], "page_id long, url string, html string"),
        {"blocked.test/": "block", "allowed.test/": "allow"}).orderBy("page_id").collect()]

    count = collections.Counter(w for _, _, html in rows for w in re.findall(r"\w+", html[7:-8]))
    total = sum(count.values())

    @functools.cache
    def split(name):
        """The likeliest of all splits: its score and words."""
        score = lambda w: math.log(count[w] / total) if w in count else -math.log(total) - 5 if len(w) == 1 else -math.inf
        return max(((score(name[:n]) + split(name[n:])[0], [name[:n], *split(name[n:])[1]]) for n in range(1, len(name) + 1)), default=(0.0, []))

    tokens = [[w for name in re.split(r"[.]", url[7:].split("/")[0]) for w in split(name)[1]] + ["a", "0"] for _, url, _ in rows]
    seen = {rule: collections.Counter(w for (r, _, _), own in zip(rows, tokens) if r == rule for w in own) for rule in ("blocked.test", "allowed.test")}
    size = len(seen["blocked.test"] | seen["allowed.test"])
    chance = lambda w, rule: math.log((seen[rule][w] + 1) / (sum(seen[rule].values()) + size))
    known = seen["blocked.test"] | seen["allowed.test"]
    plain = ["block" if sum(chance(w, "blocked.test") - chance(w, "allowed.test") for w in own if w in known) > 0 else "allow" for own in tokens]
    assert judge(rows) == [truth[i] if rule else plain[i] for i, (rule, _, _) in enumerate(rows)] == truth

    # With titles that hold whole names only, nothing is split, and sites that no rule decides can't be told apart.
    whole = [(rule, url, f"<title>{url[7:].split('.')[0]}</title>") for rule, url, _ in rows]
    assert sum(a != b for a, b in zip(judge(whole), truth)) >= 10


def test_impact_index_rules_out_most_rows():
    rng = np.random.default_rng(3)
    rows = rng.normal(size=(6000, 64))
    rows = np.floor(1024 * rows / np.linalg.norm(rows, axis=1)[:, None]).astype(np.int64)
    index = ImpactIndex(rows, np.arange(6000))
    left = [len(index.candidates(rows[i], i, 10)) for i in range(20)]
    assert max(left) < 600
    for i in range(20):
        scores = rows @ rows[i]
        best = sorted((j for j in range(6000) if j != i), key=lambda j: (-scores[j], j))[:10]
        assert index.search(rows[i], i, 10)[0].tolist() == best


def test_frequent_pieces_are_dealt_over_buckets():
    rng = np.random.default_rng(4)
    piece = np.concatenate([np.zeros(3000, np.int64), rng.integers(1, 5000, 20000)])  # the first one stands in every text
    owner = np.concatenate([np.arange(3000), rng.integers(0, 3000, 20000)])
    home = rng.integers(0, 100, 5000)
    size = np.bincount(deal_frequent(home, piece, owner, 100), minlength=100)
    assert size.sum() == 23000 and size.max() < 3 * size.mean() and size[home[0]] < 3000
