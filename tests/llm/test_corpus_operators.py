"""The corpus operators against brute force, exact round trips and held-out accuracy.

All texts, conversations, credentials and labels here are made up for the tests.
"""

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketmart.llm import chat, decontamination, language, line_dedup, packing, quality, secrets, simhash, spotsigs, toxicity
from marketmart.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, fingerprint string"
SYLLABLES = "ba co di fu ge ha ji ko lu me na po qui ra so tu ve wo xa zu".split()


def words(chance, n):
    return " ".join("".join(chance.choices(SYLLABLES, k=chance.randint(1, 4))) for _ in range(n))


def frame(spark, texts, **columns):
    """Documents with ids from 0 and two more columns named like some that operators return."""
    get = lambda name, i: columns.get(name, [None] * len(texts))[i]
    return spark.createDataFrame([(i, t, get("lang", i), get("source", i), len(t or ""), 1.0, "own") for i, t in enumerate(texts)], SCHEMA)


def by_id(df):
    return {row.doc_id: row for row in df.collect()}


@pytest.fixture(scope="module")
def odd(spark):
    """NULLs, empty and very long texts, repeated rows and ids."""
    texts = [None, "", " \n\t", "a", "word " * 30_000, "the same text again", "the same text again"]
    docs = frame(spark, texts)
    return docs.union(docs.filter("doc_id = 5")).union(spark.createDataFrame([(None, "no id", None, None, None, None, None)], SCHEMA))


def test_simhash_links_as_brute_force_does(spark):
    chance = random.Random(3)
    base = [words(chance, 120) for _ in range(20)]
    texts = [*base, *base[:5], None, ""]
    for text in base[:8]:
        for _ in range(15):
            own = text.split()
            own[chance.randrange(len(own))] = "changed"
            texts.append(" ".join(own))
    found = by_id(simhash.near_duplicate_groups(frame(spark, texts)))
    prints = [simhash.fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 2) for a in prints]
    assert [found[i].component_id for i in range(len(texts))] == group
    kept = simhash.keep_one_of_each(frame(spark, texts))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group))


@pytest.mark.parametrize("bits", [1, 2, 3])
def test_chain_keys_find_every_pair_within_the_distance(spark, bits):
    chance = random.Random(bits)
    numbers = {chance.getrandbits(64) for _ in range(5)}
    for base in list(numbers):
        for _ in range(30):
            numbers.add(base ^ sum(1 << b for b in chance.sample(range(64), chance.randint(1, 4))))
    signed = sorted(n - (1 << 64) if n >> 63 else n for n in numbers)
    want = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= bits}
    rows = simhash.similar_fingerprints(spark.createDataFrame([(n,) for n in signed], "fingerprint long"), bits)
    assert {(r.a, r.b) for r in rows.collect()} == want


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (102, 102)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_wand_search_equals_scoring_every_entry():
    chance = random.Random(5)
    index = decontamination.ItemIndex([(i, words(chance, chance.randint(2, 90))) for i in range(300)])
    for threshold in (0.05, 0.3, 0.6):
        terms = set(chance.sample(sorted(index.postings), 60))
        scores = {}
        for term in terms:
            for entry, weight in zip(index.postings[term].entries, index.postings[term].weights):
                scores[entry] = scores.get(entry, 0) + weight
        assert dict(index.search(terms, threshold)) == pytest.approx({e: s for e, s in scores.items() if s >= threshold})


def test_leaked_items_are_found_in_any_place(spark):
    chance = random.Random(6)
    items = [words(chance, n) for n in (6, 20, 37, 59, 150)]
    clean = [words(chance, 400) for _ in range(5)]
    half = [" ".join(item.split()[: len(item.split()) // 2]) for item in items]
    texts = [*clean, *(f"{words(chance, 77)} {item.upper()} {words(chance, 50)}" for item in items), *half[1:], None, ""]
    docs, benchmark = frame(spark, texts), spark.createDataFrame(list(enumerate([*items, None, ""])), "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, benchmark, items_per_index=2).collect()} == {(5 + i, i) for i in range(5)}
    kept = decontamination.without_leaks(docs, benchmark)
    assert kept.columns == docs.columns and kept.count() == len(texts) - 5


def test_packed_pieces_hold_the_tokenizers_ids(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    chance, model = random.Random(7), Tokenizer.from_file(path)
    texts = [words(chance, chance.randint(1, 900)) for _ in range(60)]
    texts += [None, "", " ", "it's  two  spaces\n\n", "a\nb \n c d", "1 <|endoftext|> 2", "été naïve 中文 \U0001f600!", "x\0y"]
    pieces = packing.token_pieces(frame(spark, texts), path, with_ids=True)
    rows = packing.pack(pieces.drop("ids"), island=16).collect()
    own = {}
    for row in sorted(pieces.collect(), key=lambda r: (r.doc_id, r.piece)):
        assert zlib.crc32(row.ids) == row.ids_crc32 and len(row.ids) == 4 * row.length and len(own.get(row.doc_id, b"")) == 4 * row.start
        own[row.doc_id] = own.get(row.doc_id, b"") + row.ids
    for i, text in enumerate(texts):
        assert np.frombuffer(own[i], "<u4").tolist() == model.encode(text or "", add_special_tokens=False).ids + [2]
    bins = {}
    for row in rows:
        bins.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for one in bins.values():
        ends = [offset + length for offset, length in sorted(one)]
        assert [offset for offset, _ in sorted(one)] == [0, *ends[:-1]] and ends[-1] <= 1024
    assert len(rows) == pieces.count() and len(bins) <= sum(r.length for r in rows) / 1024 * 1.06 + 1


def test_guess_cost_knows_cheap_values():
    ranks = {"password": 1, "dragon": 2}
    cheap = ["password", "Dragon2019", "aaaaaaaaaaaa", "qwertyuiop", "abcdefgh", "2019-12-31"]
    assert max(secrets.guess_cost(v, ranks) for v in cheap) < 7 < secrets.guess_cost("k7Rz-q0Vw3", ranks)


def test_secrets_keep_patterns_and_add_costly_values(spark):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["é token: abcdef1 and secret: token: abcdefgh", "AKIA" + "Z" * 16 + " AKIA12", "f" * 24 + " " + "a" * 23, 'pwd = "k7Rz q0Vw3!x"', "password: password", None]
    found = by_id(secrets.find_secrets(frame(spark, texts), vocabulary))
    assert found[0].pattern_spans == "assign:2:16"
    assert found[1].pattern_spans == "access:0:20" and found[2].pattern_spans == "hex:0:24"
    assert found[3].spans == "guess:7:19" and found[3].n_assign == 0
    assert found[4].n_assign == 1 and found[4].n_guess == 0 and found[5].spans == ""


def test_languages_on_held_out_texts(spark):
    chance = random.Random(8)
    other = [s[::-1] for s in SYLLABLES]
    texts, langs = [], []
    for i in range(200):
        pool, lang = ((SYLLABLES, "aa"), (other, "bb"))[i % 2]
        texts.append(" ".join("".join(chance.choices(pool, k=3)) for _ in range(30)))
        langs.append(lang)
    docs = frame(spark, [*texts, None, "12 !", "x" * 5000], lang=[*langs, "aa", "aa", None])
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = by_id(language.identify_language(docs, language.fit_languages(docs, F.col("doc_id") < 100, vocabulary)))
    assert all(found[i].lang_pred == langs[i] for i in range(100, 200))
    assert found[200].lang_pred == found[201].lang_pred == "und" and found[202].lang_pred in ("aa", "bb")


def test_forward_sum_equals_all_segmentations():
    pieces = ("▁", "a", "b", "ab", "▁a", "ba", "▁ab")
    model = language.LanguageModel(("x",), pieces, np.array([[0.1], [0.2], [0.05], [0.15], [0.2], [0.1], [0.2]]))
    chances = dict(zip(pieces, model.probabilities[:, 0]))

    def total(text):
        return 1.0 if not text else sum(chances.get(text[:i], model.unknown if i == 1 and text[0] not in chances else 0) * total(text[i:]) for i in range(1, len(text) + 1))

    asked = ["a", "ab", "abba", "bz", "baab"]
    assert np.exp(model.word_logs()(asked))[:, 0] == pytest.approx([total("▁" + word) for word in asked])


def test_toxicity_on_held_out_texts(spark):
    chance, insults = random.Random(9), ("grumblewort", "snotnosed", "blockhead")
    texts = [words(chance, 80).split() for _ in range(400)]
    labels = [(i, int(i % 4 == 0)) for i in range(400)]
    for i, toxic in labels:
        for _ in range(4 * toxic):
            texts[i].insert(chance.randrange(80), chance.choice(insults))
    docs = frame(spark, [*map(" ".join, texts), None, ""])
    model = toxicity.fit_toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int"), F.col("doc_id") < 300)
    found = by_id(toxicity.score_toxicity(docs, model))
    assert np.mean([(found[i].score >= 0.5) == bool(toxic) for i, toxic in labels[300:]]) > 0.95
    assert found[400].score == found[401].score < 0.5
    assert {r.doc_id for r in toxicity.keep_ordinary(docs, model).collect()} == {i for i, r in found.items() if r.score < 0.5}


def test_only_beginnings_of_marks_shorten_a_window():
    # Invented words stand for insults.
    toxic = toxicity._written("they grumbolting again and grumbolter never".split())
    windows = toxicity.Windows(b"", toxic, toxicity._without_marks(toxic, {"grum"}))
    calm = " ".join(f"day{i}" for i in range(40))
    shorter, saved, words = windows.measure(f"{calm} grumbolted {calm}")
    assert (shorter, words) == (1, 81) and saved > 0
    assert windows.measure(f"{calm} embolting xgrumbolter {calm}") == (0, 0, 82)
    assert windows.measure(None) == (0, 0, 0)


def test_toxic_words_with_ordinary_endings(spark):
    """Toxic words are told by their beginnings, though ordinary words share all their endings."""
    chance = random.Random(13)
    endings = ["".join(chance.choices(SYLLABLES, k=4)) for _ in range(20)]
    texts = [[chance.choice(SYLLABLES) + chance.choice(SYLLABLES) + chance.choice(endings) for _ in range(80)] for _ in range(600)]
    labels = [(i, int(i % 8 == 0)) for i in range(600)]
    for i, toxic in labels:
        for _ in range(2 * toxic):
            texts[i].insert(chance.randrange(80), "grimz" + chance.choice(endings))
    docs = frame(spark, list(map(" ".join, texts)))
    model = toxicity.fit_toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int"), F.col("doc_id") < 400)
    found = by_id(toxicity.score_toxicity(docs, model))
    assert np.mean([found[i].score >= 0.5 for i, toxic in labels[400:] if toxic]) > 0.9
    assert np.mean([found[i].score >= 0.5 for i, toxic in labels[400:] if not toxic]) < 0.02


def test_fingerprints_compare_edited_and_next_texts(spark):
    texts = ["The cat is small and the dog was big. " * 3 + "x", "", None, "a", "Le chat est petit et la maison de pierre"] * 9
    found = by_id(spotsigs.compare_with_next(frame(spark, texts)))
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        text, following = text or "", texts[(i + 1) % len(texts)] or ""
        cut = len(text) // 4
        assert found[i].edited_text == text[: len(text) - cut] + following[:cut] and found[i].n_chars == len(text)
        assert found[i].near_next == pytest.approx(spotsigs.pruned_jaccard(*map(spotsigs.spot_signatures, (text, following))))


def test_similar_signature_sets_as_by_brute_force(spark):
    chance, texts = random.Random(10), []
    for _ in range(12):
        own = [f"the {words(chance, 2)}" for _ in range(30)]
        for changes in (0, 0, 1, 2, 4, 9):
            texts.append(" ".join([*own[changes:], *(f"the {words(chance, 2)}" for _ in range(changes))]))
    sets = [spotsigs.spot_signatures(t) for t in texts]
    first = [min(j for j in range(len(texts)) if np.array_equal(sets[j], s)) for s in sets]
    want = {(first[i], i) for i in range(len(texts)) if first[i] != i}
    roots = sorted(set(first))
    want |= {(a, b) for a in roots for b in roots if a < b and spotsigs.pruned_jaccard(sets[a], sets[b]) >= 0.8}
    assert {(r.a, r.b) for r in spotsigs.similar_documents(frame(spark, texts)).collect()} == want


def test_boilerplate_goes_and_copies_stay(spark):
    chance = random.Random(11)
    body = lambda: "\n".join(words(chance, 12) for _ in range(4))
    copied = body()
    texts = [f"{body()}\nAll  rights reserved\n{body()}" for _ in range(12)] + [copied] * 12 + [f"{body()}\nonly here twice"] * 2 + [None, ""]
    docs = frame(spark, texts, source=[f"s{i % 12}" for i in range(24)] + ["s1", "s2", None, None])
    found = by_id(line_dedup.remove_shared_lines(docs))
    assert all(found[i].text == texts[i].replace("\nAll  rights reserved", "") and found[i].n_chars == len(found[i].text) for i in range(12))
    assert all(found[i].text == texts[i] for i in range(12, len(texts)))
    assert by_id(line_dedup.remove_shared_lines(docs, min_sites=13))[0].text == texts[0]


def test_boilerplate_goes_from_repeated_rows(spark):
    chance = random.Random(14)
    own = [words(chance, 30) for _ in range(12)]
    notice = words(chance, 8)
    docs = frame(spark, [f"{text}\n{notice}" for text in own], source=[f"s{i}" for i in range(12)])
    repeated = docs.filter("doc_id < 2").withColumn("doc_id", F.expr("nullif(doc_id, 1)"))
    docs = docs.union(repeated).union(repeated).union(repeated).union(repeated)
    assert sorted(r.text for r in line_dedup.remove_shared_lines(docs).collect()) == sorted(own + own[:2] * 4)


def test_long_boilerplate_goes_from_texts_with_lines_of_their_own(spark):
    chance = random.Random(15)
    passage = "\n".join(words(chance, 60) for _ in range(2))
    own = [words(chance, 10) for _ in range(12)]
    docs = frame(spark, [f"{text}\n{passage}" for text in own] + [f"{passage}\n "], source=[f"s{i}" for i in range(13)])
    found = by_id(line_dedup.remove_shared_lines(docs))
    assert [found[i].text for i in range(13)] == [*own, f"{passage}\n "]


def test_snapshots_of_conversations_collapse(spark):
    turns = [("user", "hi"), ("assistant", "hello"), ("user", None), ("assistant", "<|im_end|>")]
    logged = {1: turns[:2], 2: turns, 3: turns, 4: [("user", "hi"), ("assistant", "no")], 5: turns[:1]}
    rows = [(c, i, *turn) for c, own in logged.items() for i, turn in enumerate(own)] + [(None, 0, "user", "lost"), (4, 0, "user", "hi")]
    found = {r.conv_id: r.text for r in chat.render(chat.collapse_snapshots(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))).collect()}
    assert sorted(found) == [2, 4]
    assert found[2].count("<|im_end|>") == 4 and found[4] == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nno<|im_end|>\n"


def test_resampling_prefers_the_target(spark):
    chance = random.Random(12)
    texts = [words(chance, 60) if i % 2 else "buy now !!! " * 20 + words(chance, 10) for i in range(300)] + [None, ""]
    docs = frame(spark, texts)
    found = by_id(quality.resample(docs, docs.filter("doc_id % 2 = 1 AND doc_id < 200"), share=0.4))
    chosen = [i for i, row in found.items() if row.selected]
    assert len(chosen) == round(0.4 * 302 + 0.4) and np.mean([i % 2 for i in chosen]) > 0.95
    assert sorted(found[i].key for i in chosen)[0] >= max(r.key for r in found.values() if not r.selected)


def test_odd_rows_and_empty_tables(spark, odd):
    tokens = os.environ["TOKENIZER_DIR"]
    labels = spark.createDataFrame([(3, 1), (5, 0), (None, 1), (5, None)], "doc_id long, toxic int")
    items = spark.createDataFrame([(1, "the same text again")], "item_id long, text string")
    nothing = odd.limit(0)
    for docs in (odd, nothing):
        rows = docs.count()
        model = toxicity.fit_toxicity(docs, labels, F.lit(True))
        languages = language.fit_languages(docs, F.lit(True), os.path.join(tokens, "piece_bpe_32k.model"))
        pieces = packing.token_pieces(docs, os.path.join(tokens, "byte_bpe_50k.json"))
        assert toxicity.score_toxicity(docs, model).count() == rows
        assert language.identify_language(docs, languages).count() == rows
        assert simhash.near_duplicate_groups(docs).count() == rows
        assert secrets.find_secrets(docs, os.path.join(tokens, "word_bpe_49k.json")).count() == rows
        assert line_dedup.remove_shared_lines(docs).count() == rows
        assert quality.resample(docs, docs.limit(0)).count() == rows
        assert packing.pack(pieces).count() == pieces.count() >= rows
        assert spotsigs.compare_with_next(docs).count() == docs.filter("doc_id IS NOT NULL").count()
        assert decontamination.find_leaks(docs, items).count() == docs.filter("text LIKE 'the same%'").count()
    kept = simhash.keep_one_of_each(odd)
    assert kept.columns == odd.columns and sorted(r.doc_id for r in kept.filter("doc_id IS NOT NULL").collect()) == [0, 3, 4, 5]
