"""The corpus operators against brute force, on small invented texts with odd rows."""

import json
import os
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from gridlabels.llm import decontaminate, fingerprints, jobs, languages, mixing, quality, repeats, shards, similar, tokens, urls
from gridlabels.operators.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, key string, id string"


def corpus(seed=1, n=60):
    """Made-up documents: random words, copies, edited copies, shared passages, null, empty and long texts."""
    r = random.Random(seed)
    vocabulary = ["".join(r.choices("abcdeé", k=r.randint(1, 5))) for _ in range(400)]
    words = lambda k: r.choices(vocabulary, k=k)
    passage = words(30)
    texts = [" ".join(words(r.randint(0, 120))) for _ in range(n)]
    texts += [texts[3], texts[3], texts[5] + "\n", " ".join(words(10) + passage + words(4)), " ".join(passage * 3), None, None, "", " \t\n", "one", "one two"]
    edited = texts[7].split()
    texts += [" ".join([*edited[:-1], "new"]), " ".join(words(6000) + passage)]
    return [(i, t, "xx", "s", "clash", "clash") for i, t in enumerate(texts)] + [(None, texts[3], None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), SCHEMA).repartition(5).cache()


def test_repeated_passages_match_brute_force(spark, docs):
    found = {r.doc_id: r for r in repeats.remove_repeated_passages(docs, 20).collect()}
    seen = set()
    rows = sorted(corpus(), key=lambda r: (r[0] is None, r[0]))
    assert len(found) == len(rows)
    for doc_id, text, *_ in rows:
        words = (text or "").split()
        gone = set()
        for i in range(len(words) - 19):
            window = tuple(words[i:i + 20])
            if window in seen:
                gone.update(range(i, i + 20))
            seen.add(window)
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        assert (found[doc_id].n_words, found[doc_id].n_removed, found[doc_id].kept_text) == (len(words), len(gone), kept)


def test_similar_documents_match_brute_force(spark, docs, monkeypatch):
    monkeypatch.setattr(similar, "BLOCK_ROWS", 2)
    found = {r.doc_id: r for r in similar.similar_documents(docs).collect()}
    sets = {}
    for doc_id, text, *_ in corpus():
        words = (text or "").split()
        sets[doc_id] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    linked = {a: {b for b in sets if b != a and sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])} for a in sets}
    for a in sets:
        assert found[a].n_links == len(linked[a])
        for b in linked[a]:
            assert found[a].class_id == found[b].class_id
    assert found[3].class_id == 3 and found[None].class_id == 3


@pytest.mark.parametrize("items", [
    [(1, " ".join("abcdefghijkl")), (2, "one TWO"), (3, None), (4, ""), (None, "x-y z q")], [],
])
def test_benchmark_passages_match_brute_force(spark, items):
    texts = ["q a b c d e f g h i j z", "A.B,C d e f g h i j k l a b", "one two one", "x y z q", "a b c", None, "", "é one é two"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in decontaminate.find_benchmark_passages(docs, spark.createDataFrame(items, "item_id long, text string")).collect()}
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
    windows = defaultdict(set)
    for item, text in items:
        words = split(text)
        n = min(10, len(words))
        for i in range(len(words) - n + 1 if n else 0):
            windows[tuple(words[i:i + n])] |= {str(item)} - {"None"}
    for i, text in enumerate(texts):
        words, hit, ids = split(text), set(), set()
        for at in range(len(words)):
            for window, names in windows.items():
                if tuple(words[at:at + len(window)]) == window:
                    hit |= set(range(at, at + len(window)))
                    ids |= names
        assert (found[i].n_words, found[i].hit_words, found[i]["items"]) == (len(words), sorted(hit), sorted(ids))


def test_a_long_text_with_a_recurring_passage(spark):
    passage = " ".join(f"w{i}" for i in range(12))
    text = " ".join(f"{passage} x{i} y{i % 7}" for i in range(36_000))
    docs = spark.createDataFrame([(1, text), (1, "another text of the same id " + passage)], "doc_id long, text string")
    found = decontaminate.find_benchmark_passages(docs, spark.createDataFrame([(1, passage)], "item_id long, text string"))
    counts = {r.n_words: r.n_hit for r in found.selectExpr("n_words", "size(hit_words) as n_hit").collect()}
    assert counts == {14 * 36_000: 12 * 36_000, 18: 12}


def test_tokens_come_back_in_order(spark, docs, tmp_path):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    written = tokens.write_tokens(docs, str(tmp_path), file)
    rows = tokens.read_tokens(spark, str(tmp_path)).orderBy("start").collect()
    expected = sorted(corpus(), key=lambda r: (r[0] is not None, r[0]))
    plain, start = Tokenizer.from_file(file), 0
    for row, (doc_id, text, *_) in zip(rows, expected, strict=True):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row.doc_id, row.start, np.frombuffer(row.ids, "<u4").tolist()) == (doc_id, start, ids)
        start += len(ids)
    assert json.loads((tmp_path / "manifest.json").read_text())["dictionary_sha256"] == written.dictionary_sha256


def test_words_are_encoded_like_whole_texts():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        encoder, plain = tokens._Encoder(file.read()), Tokenizer.from_file(path)
    odd = ["", " a", "a ", "it's 'll x' y's.", "a  b", "\0a \0b", "日本 x,\n\ny", "Ünï 12a ½ µm", "a.\nB'\n'C !!", "<|endoftext|> a", "a <|endoftext|> b", "x<|endoftext|>.y\n<|endoftext|>", "a\tb  c",
           "a\u00a0b, c", "«». x", "été. ².", "x\n.y\n, z", "a b\x1c c", "a\rb", "\n"]
    for text in odd + odd:
        assert encoder.encode(text) == np.array(plain.encode(text, add_special_tokens=False).ids, "<u2").tobytes()


def test_fingerprints_follow_what_texts_share(spark):
    r = random.Random(3)
    a, b = ("".join(r.choices("abcdefgh ", k=4000)) for _ in range(2))
    rows = [(1, a, a), (2, a, b), (3, a, a[:2000] + b[:2000]), (4, None, ""), (5, "ab", "ab"), (6, "ab", "cd")]
    found = {x.n: x for x in fingerprints.fingerprint_texts(spark.createDataFrame(rows, "n int, x string, y string"),
                                                            {"x": "fx", "y": "fy"}, {"like": ("x", "y")}).collect()}
    assert found[1].like == found[4].like == found[5].like == 1 and found[1].fx == found[1].fy == found[2].fx
    assert found[2].like < 0.1 and found[6].like < 0.1 and 0.3 < found[3].like < 0.7
    assert fingerprints.likeness(found[3].fx, found[3].fy) == found[3].like


def test_shards_are_even_and_maps_are_kept(spark, docs, tmp_path):
    rows = shards.assign_shards(docs, 4, map_folder=str(tmp_path)).collect()
    sizes, slots = defaultdict(int), defaultdict(list)
    for r in rows:
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and len(rows) == len(corpus())
    plan = shards.load_map(spark, str(tmp_path), 1)
    assert {r.shard for r in rows if plan[r.virtual_slot] != r.shard} == set()
    assert shards.assign_shards(docs, 4, map_folder=str(tmp_path)).exceptAll(spark.createDataFrame(rows)).isEmpty()
    assert shards.latest_version(spark, str(tmp_path)) == 1
    moved = shards.assign_shards(docs, 5, map_folder=str(tmp_path)).collect()
    edited = shards.load_map(spark, str(tmp_path), shards.latest_version(spark, str(tmp_path)))
    assert shards.latest_version(spark, str(tmp_path)) == 2 and {r.shard for r in moved if edited[r.virtual_slot] != r.shard} == set()
    assert {new for old, new in zip(plan, edited, strict=True) if old != new} >= {4} and sum(a != b for a, b in zip(plan, edited)) < len(plan) / 3
    slot_bytes = {s: 100 for s in range(64)}
    even = shards.plan_slots(slot_bytes, 4, 64)
    grown = shards.rebalance(even, slot_bytes, 5)
    assert {new for old, new in zip(even, grown, strict=True) if old != new} == {4}
    assert max(grown.count(s) for s in range(5)) - min(grown.count(s) for s in range(5)) <= 1


def test_longest_rule_decides_urls(spark):
    rules = [urls.Rule("allow", "com", "/"), urls.Rule("block", "a.com", "/x/")]
    pages = ["HTTP://W.A.com/x/1?q", "http://a.com/y", "http://ba.com/x/1", None, "no address", "http://a.com", "http://b.org/x/1"]
    found = {r.page_id: r for r in urls.judge_urls(spark.createDataFrame(list(enumerate(pages)), "page_id int, url string"), rules).collect()}
    assert [found[i].rule for i in range(7)] == ["a.com/x/", "com/", "com/", None, None, None, None]
    assert (found[0].host, found[0].path, found[0].verdict, found[3].host, found[5].path) == ("w.a.com", "/x/1", "block", "", "")
    assert all(r.verdict in ("allow", "block") for r in found.values())


def test_sections_are_judged_alike_on_all_hosts(spark):
    rules = [urls.Rule("allow", "a.com", "/"), urls.Rule("block", "a.com", "/s3/"), urls.Rule("block", "a.com", "/s4/x/")]
    pages = [f"http://a.com/s{i}/{part}/{k}" for i in range(15) for part in "xy" for k in range(20)]
    asked = {"http://b.org/s3/x/new": "block", "http://b.org/s3/other": "block", "http://b.org/s4/x/new": "block", "http://b.org/s4/y/new": "allow",
             "http://b.org/s5/x/new": "allow", "http://b.org/unknown/x": "allow"}
    many = [f"http://c.org/s{i}/x/{k}" for i in (3, 5) for k in range(50)]
    rows = spark.createDataFrame(list(enumerate([*pages, *asked, *many])), "page_id int, url string")
    found = {r.page_id: r for r in urls.judge_urls(rows, rules).collect()}
    assert {url: found[len(pages) + i].verdict for i, url in enumerate(asked)} == asked
    assert [found[len(pages) + len(asked) + i].verdict for i in range(100)] == ["block"] * 50 + ["allow"] * 50
    assert found[len(pages)].template == found[len(pages) + 1].template == "/s3/*"


def plain_shares(held, weights, budget, epochs, depth=1):
    """The same budget shared out node by node."""
    groups = defaultdict(dict)
    for path, count in held.items():
        groups[path[:depth]][path] = count
    room = {node: epochs * sum(inside.values()) for node, inside in groups.items()}
    given, left, waiting = dict.fromkeys(groups, 0), budget, {n for n in groups if weights.get(n, 1) > 0 and room[n]}
    while waiting:
        share = {n: left * weights.get(n, 1) / sum(weights.get(m, 1) for m in waiting) for n in waiting}
        full = {n for n in waiting if share[n] >= room[n]}
        given |= {n: room[n] for n in full} if full else share
        left -= sum(room[n] for n in full)
        waiting = waiting - full if full else set()
    out = {}
    for node, inside in groups.items():
        out |= {node: given[node]} if node in inside else plain_shares(inside, weights, given[node], epochs, depth + 1)
    return out


def test_short_sources_pass_their_share_to_siblings(spark):
    r = random.Random(4)
    for epochs, share in ((1, 0.3), (1, 0.9), (3, 2.5), (2, 5)):
        held = {(a, b, c): r.choice([0, 5, 5, 40, 1000, 20000]) for a in "ab" for b in "abcde" for c in "abcdef" if r.random() < 0.8}
        weights = {("a",): 3, ("b", "a"): 0, ("a", "b"): 0.5, ("a", "c"): 7, ("a", "a", "a"): 2.5, ("x",): 9}
        leaves = spark.createDataFrame([(*path, n) for path, n in held.items()], "a string, b string, c string, tokens long")
        found = {(x.a, x.b, x.c): x.given for x in mixing.share_budget(leaves, ["a", "b", "c"], weights, share, epochs).collect()}
        assert found == pytest.approx(plain_shares(held, weights, share * sum(held.values()), epochs))


def test_mixture_of_very_many_sources(spark):
    docs = spark.range(250_000).selectExpr("id AS doc_id", "if(id % 2 = 0, 'w w', 'w') AS text", "string(id) AS source")
    found = mixing.mix_sources(docs, ["source"], {}, 0.9)
    assert found.groupBy("n_tokens").sum("copies").orderBy("n_tokens").collect() == [(1, 125_000), (2, 125_000)]


def test_mixture_holds_the_budget(spark):
    rows = [(i, "w " * 10, "xx", "a" if i % 3 else None) for i in range(3000)]
    found = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"), ["lang", "source"],
                               {("xx", ""): 3.0}, 0.5, epochs=2).groupBy("source").agg({"copies": "sum"}).collect()
    assert {r[0]: r[1] for r in found} == {"": 1125, "a": 375}


def test_each_epoch_has_its_own_order(spark):
    rows = spark.createDataFrame([(i, "w " * 10) for i in range(400)], "doc_id long, text string").selectExpr("*", "'s' as source")
    cut = [{r.doc_id for r in mixing.mix_sources(rows, ["source"], {}, share, epochs=3).collect() if r.copies == most}
           for share, most in ((0.5, 1), (1.5, 2))]
    assert [len(x) for x in cut] == [200, 200] and 60 < len(cut[0] & cut[1]) < 140


def test_mixture_counts_the_tokens_that_are_written(spark, tmp_path):
    texts = [*corpus(), (1000, "日本語" * 500, "ja", "s", None, None)]
    spark.createDataFrame(texts, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER))
    found = {r.doc_id: r.n_tokens for r in jobs.mix_documents(spark, str(tmp_path)).collect()}
    assert found == {doc_id: len(plain.encode(text or "", add_special_tokens=False).ids) for doc_id, text, *_ in texts}


def test_stages_drop_rows_without_or_with_repeated_ids(spark, tmp_path):
    r = random.Random(9)
    words = lambda k: " ".join("".join(r.choices("abcdefgh", k=5)) for _ in range(k))
    copied, leaked = words(40), words(12)
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    stage = lambda keep, rows: sorted(((x.doc_id, x.text) for x in keep(spark, spark.createDataFrame(
        [(i, text, "en", "s") for i, text in rows], "doc_id long, text string, lang string, source string"), str(tmp_path)).collect()), key=repr)
    other = words(40)
    assert stage(jobs.keep_one_of_each, [(None, copied), (5, copied), (3, copied), (3, copied), (3, other), (None, None)]) == [(3, copied), (3, other), (None, None)]
    assert stage(jobs.keep_unleaked, [(None, "x " + leaked), (2, leaked), (2, other), (None, other)]) == [(2, other), (None, other)]
    texts = [words(20) for _ in range(100)]
    assert 80 <= len(stage(jobs.keep_mixture, [(None if i % 2 else 7, text) for i, text in enumerate(texts)])) <= 95


def test_languages_and_quality_learn(spark):
    r = random.Random(5)
    rows = []
    for i in range(400):
        letters = "aeioust" if i % 2 else "zkwprą"
        text = " ".join("".join(r.choices(letters, k=5)) for _ in range(30))
        rows.append((i, text if i % 5 else text.upper() + " ### !!! ###" * 9, letters[:2], i % 5 > 0))
    docs = spark.createDataFrame([*rows, (998, None, "ae", None), (999, "12 !", None, None)], "doc_id long, text string, lang string, good boolean")
    model = languages.fit_languages(docs.where("doc_id < 200 or doc_id > 900"), centroids=2)
    found = {x.doc_id: x for x in languages.identify_languages(docs, model).collect()}
    assert sum(found[i].lang_pred == lang for i, _, lang, _ in rows[200:]) >= 195
    assert found[998].lang_pred == found[999].lang_pred == "und"

    labels = docs.selectExpr("doc_id", "cast(good as int) quality")
    scores = {x.doc_id: x.score for x in quality.score_quality(docs, quality.fit_quality(docs, labels.where("doc_id < 200"))).collect()}
    assert sum((scores[i] >= 0.5) == good for i, _, _, good in rows[200:]) >= 195 and 0 <= scores[998] <= 1


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r.node: r.root for r in connected_components(edges).collect()}
    assert found == {**{i: 1 for i in range(2, 41)}, 101: 100}


def test_empty_tables_give_empty_results(spark, tmp_path):
    none = spark.createDataFrame([], SCHEMA)
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokens.write_tokens(none, str(tmp_path), file)
    model = quality.fit_quality(none, spark.createDataFrame([], "doc_id long, quality int"))
    results = [repeats.remove_repeated_passages(none), similar.similar_documents(none), shards.assign_shards(none),
               decontaminate.find_benchmark_passages(none, spark.createDataFrame([], "item_id long, text string")),
               tokens.read_tokens(spark, str(tmp_path)), languages.identify_languages(none, languages.fit_languages(none)),
               mixing.mix_sources(none, ["lang"], {}, 0.5), urls.judge_urls(spark.createDataFrame([], "page_id long, url string"), []),
               quality.score_quality(none, model)]
    assert [r.count() for r in results] == [0] * len(results)


def test_a_broken_build_goes_on_after_its_last_whole_stage(spark, tmp_path, monkeypatch):
    r = random.Random(2)
    good, bad = (lambda: " ".join("".join(r.choices("abcdefgh", k=r.randint(2, 8))) for _ in range(60)) + "."), (lambda: "$$$ ### 1 " * r.randint(5, 30))
    texts = [good() if i % 3 else bad() for i in range(90)]
    texts[1] = texts[2] = texts[4]
    spark.createDataFrame([(i, t, "en", "s") for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(90)], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([("x", " ".join(texts[5].split()[:15]))], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    done, stages = [], corpus_pipeline.STAGES

    def noted(name, stage, fails):
        def work(*given):
            done.append(name)
            if fails:
                raise RuntimeError("lost")
            return stage(*given)
        return name, work

    monkeypatch.setattr(corpus_pipeline, "STAGES", [noted(*s, fails=i == 2) for i, s in enumerate(stages)])
    with pytest.raises(RuntimeError):
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "build"))
    monkeypatch.setattr(corpus_pipeline, "STAGES", [noted(*s, fails=False) for s in stages])
    kept = {x.doc_id for x in corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "build")).collect()}
    assert done == [name for name, _ in stages[:3]] + [name for name, _ in stages[2:]]
    clean = {i for i in range(90) if i % 3} - {2, 4, 5}
    assert kept <= clean and len(kept) >= 0.8 * len(clean)
