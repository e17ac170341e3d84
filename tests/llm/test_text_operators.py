"""The text operators against plain versions, on small tables with odd rows."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from drivelake.llm import jobs, ngram_join
from drivelake.llm.byte_pairs import Encoder, encode_documents
from drivelake.llm.compression_quality import fit_compression_model, score_quality
from drivelake.llm.divergence import distance, judge_texts
from drivelake.llm.language import fit_language_model, identify_language
from drivelake.llm.ngram_join import ngram_components, one_of_each_component
from drivelake.llm.packing import WORDS, pack_documents, read_ranks
from drivelake.llm.sharding import communication_matrix, shuffle_to_shards
from drivelake.llm.surrogates import KINDS, STARTS, assign_surrogates, replace_personal_data

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
LINE = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi "


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Null ids, texts and languages, repeated rows and ids, empty and very long texts."""
    long = " ".join(f"w{i}" for i in range(60_000))
    texts = [(1, LINE * 2), (2, LINE * 2), (2, LINE * 2), (3, LINE * 2 + "rho"), (None, LINE * 2),
             (4, None), (5, ""), (6, " \n\t "), (7, "two words"), (8, "Two WORDS"), (9, long),
             (10, long + " end"), (11, "naïve Ünïcode ß text 日本"), (3, "another text, same id"),
             (12, "x" * 3000)]
    return spark.createDataFrame([(i, t, None if i == 1 else "en", "s", 1) for i, t in texts],
                                 SCHEMA).cache()


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def ids_and_texts(df):
    return Counter((r.doc_id, r.text) for r in df.collect())


def shingles(text, n):
    words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    if len(words) < n:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)}


def brute_components(rows, n, percent):
    sets = [shingles(r.text, n) for r in rows]
    group, links = list(range(len(rows))), Counter()
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= percent * len(a | b):
                links[i] += 1
                links[j] += 1
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = defaultdict(list)
    for g, r in zip(group, rows):
        least[g].append(r.doc_id)
    return Counter((r.doc_id, len(s), min((x for x in least[g] if x is not None), default=None),
                    links[i]) for i, (r, s, g) in enumerate(zip(rows, sets, group)))


@pytest.mark.parametrize("block", [2000, 3])
def test_components_match_all_pairs(spark, odd_docs, block):
    random = np.random.default_rng(4)
    base = [f"v{i}" for i in range(120)]
    near = []  # copies of one text with up to a fifth of the words changed
    for i in range(25):
        text = list(base)
        for at in random.integers(0, 120, random.integers(0, 8)):
            text[at] = f"n{random.integers(1000)}"
        near.append((100 + i, " ".join(text), "en", "s", 1))
    docs = odd_docs.unionByName(spark.createDataFrame(near, SCHEMA))
    found = ngram_components(docs, n=4, percent=85, block=block)
    got = Counter((r.doc_id, r.n_shingles, r.component_id, r.n_links) for r in found.collect())
    assert got == brute_components(docs.collect(), 4, 85)


def test_paths_are_left_when_no_set_can_link(monkeypatch):
    random = np.random.default_rng(8)
    counted = []
    count = ngram_join.holders_of
    monkeypatch.setattr(ngram_join, "holders_of",
                        lambda edge, *rest: counted.append(len(edge)) or count(edge, *rest))

    def links(sets, sides=None):
        return {frozenset((i, int(j))) for i, others in ngram_join.tree_links(sets, 80, sides)
                for j in others}

    # no two of these sets link, though each n-gram is in half of them
    half = [np.flatnonzero(random.random(2000) < 0.5).astype(np.uint64) for _ in range(40)]
    assert links(half) == set()
    assert 0 < sum(counted) < sum(map(len, half)) / 2
    # nested, near and distant sets of many sizes
    sets = {tuple(sorted(set(range(random.integers(1, 60))) ^ set(random.integers(0, 70, k).tolist())))
            for k in range(8) for _ in range(40)} - {()}
    sides = random.integers(0, 2, len(sets))
    pairs = {frozenset((i, j)): sides[i] != sides[j] for i, a in enumerate(sets)
             for j, b in enumerate(sets) if i < j
             and 100 * len({*a} & {*b}) >= 80 * len({*a} | {*b})}
    arrays = [np.array(x, np.uint64) for x in sets]
    assert links(arrays) == set(pairs)
    assert links(arrays, sides) == {pair for pair, across in pairs.items() if across}


def test_one_document_of_each_component_stays(odd_docs, no_docs):
    kept = one_of_each_component(odd_docs, n=4, percent=85)
    assert kept.columns == odd_docs.columns
    texts = sorted((r.text or "")[:20] for r in kept.collect())
    # null, empty, blank; one each of the alpha, "two words" and long texts; three others
    assert len(texts) == 9
    assert one_of_each_component(no_docs).count() == 0


def test_judged_texts(odd_docs, no_docs):
    rows = judge_texts(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    for r in rows:
        words = WORD.findall(r.text or "")
        runs = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        inside = {j for i in range(len(words) - 4) if runs[tuple(words[i:i + 5])] > 1
                  for j in range(i, i + 5)}
        lines = [x for x in (r.text or "").split("\n") if WORD.search(x)]
        assert (r.n_words, r.word_chars, r.n_repeat_words, r.n_symbols, r.n_dup_lines) == (
            len(words), sum(map(len, words)), len(inside), len(re.findall(r"[#*$%&|<>]", r.text or "")),
            len(lines) - len(set(lines)))
        assert r.base_failed == (len(words) < 10 or 100 * len(inside) > 20 * len(words))
        assert not (r.base_failed and r.kept)
    assert judge_texts(no_docs).count() == 0


def test_distance_equals_the_definition():
    random = np.random.default_rng(1)
    found, reference = random.integers(0, 4, (20, 6)), random.dirichlet(np.ones(6), 3)
    entropy = lambda p: -sum(x * np.log2(x) for x in p if x > 0)
    for row, out in zip(found, distance(found, reference)):
        p = row / max(row.sum(), 1)
        for q, value in zip(reference, out):
            if row.sum():
                assert value ** 2 == pytest.approx(entropy((p + q) / 2) - (entropy(p) + entropy(q)) / 2)


def test_every_language_is_judged(spark):
    random = np.random.default_rng(6)

    def text(words):
        return " ".join(random.choice(words.split(), 80))

    common = "the of and to in is that for it with as was house river walking morning"
    small = "og jeg det at en til er som på de med han av ikke der så var meg seg men"
    strange = "".join(map(chr, range(0x61, 0x7B)))
    junk = lambda: " ".join("".join(random.choice([*strange], 6)) for _ in range(80))  # no common word
    numbers = "7391 8220 9174 0385 6612 4408 1957 2263"
    rows = ([("en", text(common)) for _ in range(3000)] + [("no", text(small)) for _ in range(25)]
            + [("da", text(small.upper())) for _ in range(5)] + [("el", text("και το να είναι της που με"))] * 3
            + [("en", text(numbers)), ("da", text(numbers)), ("no", junk()), (None, junk())])
    docs = spark.createDataFrame([(i, t, x, "s", 1) for i, (x, t) in enumerate(rows)], SCHEMA)
    found = judge_texts(docs).where("not base_failed").collect()
    assert {(r.lang, r.common_distance is None) for r in found if r.kept} >= {
        ("en", False), ("no", False), ("da", True)}
    assert sorted(r.doc_id for r in found if not r.kept) == list(range(len(rows) - 4, len(rows)))


def test_ranks_encode_like_the_library(odd_docs, no_docs):
    import tiktoken
    data = jobs.vocabulary("byte_bpe_multi_50k.tiktoken")
    ranks = read_ranks(data)
    library = tiktoken.Encoding("t", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
    texts = [r.text or "" for r in odd_docs.collect()] + ["aaaaaaa" * n for n in range(1, 90)]
    encoder = Encoder(ranks)
    for text, ids in zip(texts, encoder.encode(texts)):
        assert ids.tolist() == library.encode_ordinary(text)
        assert encoder.decode(ids.tolist()) == text.encode()
    assert encode_documents(odd_docs, data).count() == odd_docs.count()
    assert encode_documents(no_docs, data).count() == 0


def test_packing_keeps_every_id(odd_docs, no_docs):
    from tokenizers import Tokenizer
    data = jobs.vocabulary("byte_bpe_50k.tiktoken")
    pieces = pack_documents(odd_docs.where("doc_id not in (2, 3)"), data, capacity=64).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = {r.doc_id: r.text or "" for r in odd_docs.collect()}
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append((p.start, np.frombuffer(p.ids, "<u4").tolist()))
        by_sequence[p.sequence_id].append((p.offset, p.length))
    for doc, parts in by_doc.items():
        ids = [i for _, part in sorted(parts) for i in part]
        assert ids == tokenizer.encode(texts[doc], add_special_tokens=False).ids + [1]
    for parts in by_sequence.values():
        ends = np.cumsum([0] + [n for _, n in sorted(parts)])
        assert [at for at, _ in sorted(parts)] == ends[:-1].tolist() and ends[-1] <= 64
    assert sum(p.length for p in pieces) > 64 * (len(by_sequence) - 9)
    assert pack_documents(no_docs, data).count() == 0


def test_shards_are_exact_and_uniform(spark, odd_docs, no_docs):
    clashing = odd_docs.withColumn("shard", F.lit("own")).withColumn("row", F.lit(1))
    rows = shuffle_to_shards(clashing, 4).collect()
    assert ids_and_texts(odd_docs) == Counter((r.doc_id, r.text) for r in rows)
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert sorted(map(len, slots.values())) == [3, 4, 4, 4]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert shuffle_to_shards(no_docs, 4).count() == 0
    # over many draws every shard gets its share of a partition, with the right spread
    first = np.array([communication_matrix([30, 70, 20], 3, seed)[0] for seed in range(4000)])
    assert np.all(first.sum(1) == 30) and np.allclose(first.mean(0), 10, atol=0.15)
    assert np.allclose(first.var(0), 30 * (1 / 3) * (2 / 3) * 90 / 119, rtol=0.1)


def test_surrogates(spark, no_docs):
    # made-up people, numbers and secrets
    texts = [
        "Write to Anna.Hill@corp.example.org or anna.hill@corp.example.org.",
        "Call +1 (564) 555-4526 or +1 564 555 4526, Mrs Jane Miller. Mrs. Jane Miller knows.",
        'token = "0641917ea4e9feb9cda83477b57ac265" 4315 7260 9571 2222 at 57.14.248.132',
        "Госпожа Анна Петрова и Herr Max Weber", "version 1.2 of 12 items, 3-4 pages", None, ""]
    docs = spark.createDataFrame([(i, t, "en", "s", 1) for i, t in enumerate(texts)], SCHEMA)
    out = {r.doc_id: r.text for r in replace_personal_data(docs.unionByName(docs), "k").collect()}
    assert [out[i] for i in (4, 5, 6)] == texts[4:]
    first, second = re.findall(r"\S+@\S+\.org", out[0])
    assert first == second and "hill" not in first.lower()
    a, b = re.search(r"Call (.*) or (.*), Mrs", out[1]).groups()
    assert re.sub(r"\D", "", a) == re.sub(r"\D", "", b) and re.fullmatch(r"\+1 \(\d{3}\) \d{3}-\d{4}", a)
    names = re.findall(r"Mrs\.? (\w+ \w+)", out[1])
    assert names[0] == names[1] and "Miller" not in out[1]
    card = [int(c) for c in re.search(r"(?:\d{4} ){4}", out[2])[0] if c != " "]
    assert (sum(card[1::2]) + sum(d * 2 % 10 + d // 5 for d in card[::2])) % 10 == 0
    assert re.search(r'token = "[0-9a-f]{32}"', out[2]) and "57.14.248.132" not in out[2]
    assert re.fullmatch(r"Госпожа [А-Яа-я]+ [А-Яа-я]+ и Herr [A-Z]\w+ [A-Z]\w+", out[3])
    assert replace_personal_data(no_docs, "k").count() == 0


def test_secrets_in_any_case_length_and_characters(spark):
    # made-up secrets; what stands between the bars must go
    texts = [
        'TOKEN = "|9233A8ECF7C5B09F|"!!', "export API_KEY=|q7|; run", "Password: |swordfish|.",
        "password='|pa$$ w0rd!|'", '{"db_password": "|ключ\\"9|", "port": "x"}', "Secret: |ab12cd|, ok",
        'passwd=|a"b,c;d|', '<a href="?token=|k3y|">link</a>', "Token := |#%!x|"]
    prose = ["The secret: practice every day.", "Each token: a word.", "tokens = many", "Token::new()",
             'password = ""']
    plain = [t.replace("|", "") for t in texts] + prose
    docs = spark.createDataFrame([(i, t, "en", "s", 1) for i, t in enumerate(plain)], SCHEMA)
    out = {r.doc_id: r.text for r in replace_personal_data(docs, "k").collect()}
    for i, text in enumerate(texts):
        before, secret, after = text.split("|")
        assert out[i].startswith(before) and out[i].endswith(after)
        assert secret not in out[i] and len(out[i]) >= len(plain[i])
    assert re.search('"[0-9A-F]{16}"', out[0])
    assert [out[len(texts) + i] for i in range(len(prose))] == prose


def test_every_kind_is_searched_for_in_order():
    assert [kind for kinds in STARTS.values() for kind in kinds] == list(KINDS)


def test_surrogates_stay_distinct(spark):
    # made-up entities: every number of a small space, people, near-equal secrets
    rows = [("phone", f"{i:03d}") for i in range(1000)] + [("ssn", f"12345{i:04d}") for i in range(900)]
    rows += [("card", f"4315726095712{i:03d}") for i in range(1000)]
    rows += [("latin female", f"Name {i}") for i in range(900)] + [("ip", f"10.0.{i}.7") for i in range(256)]
    rows += [("secret", a + b) for a in "abcxyz019!?" for b in "klm789$%&"]
    rows += [("email", f"a{i}@b{i % 7}.org") for i in range(700)]
    out = assign_surrogates(spark.createDataFrame(rows + rows[:50], "kind string, entity string"), "k")
    by_kind = defaultdict(dict)
    for r in out.collect():
        assert r.surrogate != r.entity or r.kind in ("ip", "card")
        by_kind[r.kind][r.entity] = r.surrogate
    assert sum(map(len, by_kind.values())) == len(rows)
    for surrogates in by_kind.values():
        assert len(set(surrogates.values())) == len(surrogates)
    luhn = lambda n: sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10))
                         for i, d in enumerate(reversed(n))) % 10
    assert all((luhn(a) == 0) == (luhn(b) == 0) for a, b in by_kind["card"].items())


def test_people_who_draw_one_name_are_told_apart(spark, monkeypatch):
    from drivelake.llm import surrogates
    names = [surrogates._person(F.lit("latin male"), F.lit(5), F.lit(n)) for n in (1, 2, 81, 6402)]
    assert len(set(spark.range(1).select(*[n.alias(str(i)) for i, n in enumerate(names)]).first())) == 4


def test_mentions_of_a_person_agree(spark):
    # made-up people
    texts = ["Mrs Jane Miller came. Jane Miller left. Mrs Miller knows. Miller's dog, Millerton.",
             "Dr. Jane Miller met Mr Tom Miller; Mr Miller and Frau Dr. Eva Braun agreed.",
             "filed 20230115, 1999 2000 2001 and 1998-1999", "Κα. Mrs Ελένη Παπά", "Mr Miller" * 20_000]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)],
                                 "doc_id int, text string, lang string")
    out = {r.doc_id: r.text for r in replace_personal_data(docs, "k").collect()}
    full, family = re.match(r"Mrs (\w+ (\w+)) came", out[0]).groups()
    assert out[0] == f"Mrs {full} came. {full} left. Mrs {family} knows. {family}'s dog, Millerton."
    jane, tom, sir, eva = re.match(r"Dr\. \w+ (\w+) met Mr \w+ (\w+); Mr (\w+) and Frau Dr\. \w+ (\w+) agreed\.",
                                   out[1]).groups()
    assert tom == sir and len({jane, tom, eva, "Miller", "Braun"}) == 5
    assert out[2] == texts[2]
    assert re.fullmatch(r"Κα\. Mrs [\u0370-\u03ff]+ [\u0370-\u03ff]+", out[3])
    assert "MillerMr" in texts[4] and len(out) == 5


def test_learned_models_on_held_out_documents(spark, sf001, odd_docs, no_docs):
    labels = {r.doc_id: r.quality for r in jobs.table(spark, sf001, "labels").collect()}
    scored = [(r.predicted, labels[r.doc_id]) for r in jobs.compression_quality(
        spark, sf001).collect() if r.held_out and labels.get(r.doc_id) is not None]
    assert np.mean([a == b for a, b in scored]) > 0.9
    langs = {r.doc_id: r.lang for r in jobs.table(spark, sf001, "documents").collect()}
    found = [r.lang_pred == langs[r.doc_id] for r in jobs.document_languages(
        spark, sf001).collect() if r.held_out]
    assert np.mean(found) > 0.97
    none = fit_language_model(no_docs, 10)
    assert {r.lang_pred for r in identify_language(odd_docs, none).collect()} == {"und"}
    model = fit_compression_model(no_docs, no_docs.withColumn("quality", F.lit(1)))
    assert {r.score for r in score_quality(odd_docs, model).collect()} == {0.5}


def test_models_learn_from_whole_texts(spark):
    # made-up texts that differ only after a long common opening
    random = np.random.default_rng(9)

    def text(words, n):
        return " ".join(random.choice(words.split(), n))

    rows = [(text(LINE, 4000) + text(late, 9000), i % 2, str(i % 2)) for i in range(80)
            for late in ["river house morning window" if i % 2 else "click buy cheap winner"]]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)],
                                 "doc_id bigint, text string, quality int, lang string")
    scored = score_quality(docs, fit_compression_model(docs, docs)).collect()
    assert np.mean([(r.score > 0.5) == r.quality for r in scored]) > 0.95
    found = identify_language(docs, fit_language_model(docs)).collect()
    assert np.mean([r.lang_pred == r.lang for r in found]) > 0.95


def test_quality_model_shuffles_no_text_and_repeats(spark, sf001):
    docs, labels = (jobs.table(spark, sf001, name) for name in ("documents", "labels"))
    first = fit_compression_model(docs, labels, per_class=300)
    again = fit_compression_model(docs.repartition(7), labels.repartition(3), per_class=300)
    assert first.good == again.good and first.bad == again.bad
    assert np.allclose(first.weights, again.weights)


def test_every_language_is_learned(spark):
    # made-up languages of two letters each
    pairs = [chr(0x4E00 + 2 * i) + chr(0x4E01 + 2 * i) for i in range(230)]
    rows = [(pair * 40, f"l{i}") for i, pair in enumerate(pairs) for _ in range(1 if i % 2 else 9)]
    docs = spark.createDataFrame(rows, "text string, lang string")
    model = fit_language_model(docs)
    assert set(model.languages) == {lang for _, lang in rows}
    assert model.probabilities([b"a text"]).shape == (1, 230)
