"""Quality rules, ranked search and token alignment against brute force, on small invented texts with odd rows."""

import math
import os
import random
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from gridlabels.llm import alignment, jobs, rules, search

SCHEMA = "doc_id long, text string, lang string, row long, item string, score string, stratum string"
SPACE = r"[\x20\x09-\x0D]+"


def rows(texts, lang="xx"):
    """Documents with columns whose names clash with those that the operators use inside."""
    return [(i, text, lang, 1, "clash", "clash", "clash") for i, text in texts]


def invented(seed, n=80):
    """Made-up texts: random words with marks and line ends, repeats, null, empty, odd and long ones."""
    r = random.Random(seed)
    words = ["".join(r.choices("abcdeéß", k=r.randint(1, 5))) + r.choice(["", "", "", ".", ",", "#", "\n", "!!"]) for _ in range(300)]
    texts = [" ".join(r.choices(words, k=r.randint(0, 90))) for _ in range(n)]
    texts += [None, "", " ", "\n\n", "a", "a b", "A a a a a a", "one\none\n\none two\none", texts[1], texts[1], " ".join(r.choices(words, k=9000)), "z" * 5000]
    return texts


def split(text, pattern=SPACE):
    return [w for w in re.split(pattern, text or "") if w]


def test_counts_of_texts(spark):
    texts = invented(1)
    found = {r.doc_id: r for r in rules.count_texts(spark.createDataFrame(rows(enumerate(texts)), SCHEMA), ["doc_id", "row"]).collect()}
    for i, text in enumerate(texts):
        words, lines = split(text), [line for line in (text or "").split("\n") if split(line)]
        runs = defaultdict(list)
        for at in range(len(words) - 2):
            runs[tuple(words[at:at + 3])].append(at)
        repeated = {at + k for places in runs.values() if len(places) > 1 for at in places for k in range(3)}
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))
        assert tuple(found[i][c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == expected


def test_binomial_probabilities_are_exact(spark):
    cases = [(0, 1), (0, 200), (3, 200), (9, 1000), (19, 1000), (20, 1000), (0, 0), (150, 9000)]
    found = spark.createDataFrame(cases, "k long, n long").select("k", "n", rules.at_most(F.col("k"), F.col("n"), 0.02).alias("p")).collect()
    share = Fraction(1, 50)
    for r in found:
        exact = float(sum(math.comb(r.n, i) * share**i * (1 - share)**(r.n - i) for i in range(r.k + 1))) if r.k < r.n * 0.02 else 1
        assert r.p == pytest.approx(exact, rel=1e-9)


def test_rules_reject_junk_and_keep_good_texts(spark):
    r = random.Random(4)
    word = lambda: "".join(r.choices("abcdefgh", k=r.randint(2, 6)))
    texts, labels = [], []
    for i in range(6000):
        bad = i % 5 == 0
        texts.append(" ".join(word() + ("###" if bad and k % 2 else "") for k in range(60)))
        labels.append((i, int(not bad)))
    docs = rows(enumerate(texts)) + rows([(9001, texts[0]), (9002, texts[1])], "few") + rows([(None, texts[0]), (7, texts[0]), (8, None)], None)
    judged = rules.apply_rules(spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(labels + [(9001, 0), (9001, 1), (9002, 1), (None, 1)], "doc_id long, quality int"),
                               "n_words < 50").collect()
    assert len(judged) == len(docs)
    main = [x for x in judged if x.stratum == "xx"]
    good, bad = ([x.kept for x in main if (x.doc_id % 5 == 0) == wanted] for wanted in (False, True))
    assert sum(good) >= 0.98 * len(good) and sum(bad) == 0
    assert all(x.kept != x.base_failed for x in judged if x.stratum != "xx")


def test_cutoffs_without_proof_reject_nothing(spark):
    docs = spark.createDataFrame(rows((i, "w # " * 60) for i in range(40)), SCHEMA)
    for labels in ([(i, i % 2) for i in range(40)], []):
        judged = rules.apply_rules(docs, spark.createDataFrame(labels, "doc_id long, quality int"), "n_words < 50").collect()
        assert len(judged) == 40 and all(x.kept for x in judged)


def best_documents(texts, items, k):
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counted = [(i, Counter(term.findall((text or "").translate(lower)))) for i, text in texts]
    n_docs, n_terms = sum(1 for _, c in counted if c), sum(sum(c.values()) for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    found = []
    for item, text in items:
        scores = []
        for i, c in counted:
            n = sum(c.values())
            if n:
                m = 75 + 25 * n * n_docs // n_terms
                score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                            for t in term.findall((text or "").translate(lower)) if c[t])
                if score > 0:
                    scores.append((-score, i is None, i or 0))
        found += [(item, rank, None if none else i, -score) for rank, (score, none, i) in enumerate(sorted(scores)[:k], 1)]
    return found


@pytest.mark.parametrize(("block", "bundle", "terms"), [(4096, 256, 10**6), (16, 2, 60)])
def test_search_matches_brute_force(spark, monkeypatch, block, bundle, terms):
    monkeypatch.setattr(search, "BLOCK_ROWS", block)
    monkeypatch.setattr(search, "BUNDLE_ITEMS", bundle)
    monkeypatch.setattr(search, "MAX_TERMS", terms)
    texts = [*enumerate(invented(2)), (5, "abc same id"), (None, invented(2)[3])]
    items = [(1, invented(2)[3]), (2, invented(2)[9]), (2, "a B b b É é"), (3, None), (4, "..."), (None, "ab cd"), (5, "unknownterm"), (6, "a")]
    found = search.rank_documents(spark.createDataFrame(rows(texts), SCHEMA), spark.createDataFrame([(i, t, 0) for i, t in items], "item_id long, text string, rank int"), k=7)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert Counter(map(tuple, found.collect())) == Counter(best_documents(texts, items, 7))


def token_groups(text, a, b):
    """Ids of both tokenizers, cut wherever both have a token end."""
    full = " " + text
    hidden = {c: i for i, c in alignment._byte_characters().items()}
    a_ids, b_ids = a.encode(full, add_special_tokens=False).ids, b.encode(text)
    a_bytes = [bytes(hidden[c] for c in a.id_to_token(i)) for i in a_ids]
    b_bytes = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in b_ids]
    if not text or b"".join(a_bytes) != full.encode() or b"".join(b_bytes) != full.encode():
        return []
    a_ends, b_ends = list(accumulate(map(len, a_bytes))), list(accumulate(map(len, b_bytes)))
    groups, low = [], 0
    for cut in sorted({*a_ends} & {*b_ends}):
        groups.append(([i for i, end in zip(a_ids, a_ends) if low < end <= cut], [i for i, end in zip(b_ids, b_ends) if low < end <= cut]))
        low = cut
    return groups


@pytest.mark.parametrize("frequent", [1, 10**6])
def test_alignment_matches_brute_force(spark, frequent):
    odd = ["日本 語🎉 x", "a  b", "  lead", "trail  ", "a\tb\r\nc\n\n d", "① ﬁne é", "a▁b", "<|endoftext|> <s> it's 'll I'm.", "a b 　c", "x\0y z",
           "Word.\nNext, (one) \"two\"!\n- 3.14%", "...\n...", "don't.Stop e.g. U.S.A www.a.com/x_y", "é.\nÉ!", " a \x1c b", "👩‍👩‍👧 ok"]
    texts = [*invented(3, 30), *odd]
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (jobs.TOKENIZER, jobs.PIECES)]
    aligned = alignment.align_tokens(spark.createDataFrame(rows(enumerate(texts)), SCHEMA).repartition(3), *files)
    found = {r.doc_id: r for r in alignment.count_links(aligned, max_frequent=frequent).collect()}
    a, b = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    groups = [token_groups(text or "", a, b) for text in texts]
    links = [[(i, j) for x, y in g for i in x for j in y] for g in groups]
    counts, most = Counter(pair for own in links for pair in set(own)), defaultdict(int)
    for (i, _), n in counts.items():
        most[i] = max(most[i], n)
    assert len(found) == len(texts)
    for k, (g, own) in enumerate(zip(groups, links, strict=True)):
        expected = (sum(len(x) for x, _ in g), sum(len(y) for _, y in g), len(g), len(own), sum(counts[p] == most[p[0]] for p in own), sum(counts[p] for p in own),
                    ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in g))
        assert tuple(found[k][c] for c in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups")) == expected, texts[k]


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (jobs.TOKENIZER, jobs.PIECES)]
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert alignment.count_links(alignment.align_tokens(none, *files)).count() == 0
    assert search.rank_documents(none, items).count() == search.rank_documents(none, items.where("false")).count() == 0
    assert search.rank_documents(spark.createDataFrame(rows([(1, "a")]), SCHEMA), items.where("false")).count() == 0
    assert rules.apply_rules(none, spark.createDataFrame([], "doc_id long, quality int"), "n_words < 50").count() == 0
