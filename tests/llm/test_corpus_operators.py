"""The corpus operators on small rows made up for the tests, odd ones included."""

import json
import math
import random
import re
from itertools import combinations

import pyarrow as pa
import pyarrow.compute
import pytest
from pyspark.sql import functions as F

from quarry.llm import bpe, decontamination, fingerprints, language, language_model, ngram_join, quality, surrogates, toxicity, url_rules

WORDS = [f"w{i}" for i in range(400)]
LONG = " ".join(f"x{i}" for i in range(30_000))


def texts_frame(spark, texts):
    """Texts under ascending ids, with a column whose name an operator might use."""
    rows = [(i, t, "kept") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, score string")


def words_of(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowered)


def test_rules_take_the_longest_match(spark):
    urls = ["http://A.example.com/en/x", "http://www.example.com/en/", "http://example.com", "x://b.net/es/q?/", None, "no scheme", "http://net/fr/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string").withColumn("rule", F.lit("old"))
    rules = spark.createDataFrame(url_rules.RULES, "verdict string, host string, path string")
    got = {r.page_id: (r.rule, r.verdict) for r in url_rules.judged_urls(pages, rules).collect()}
    assert got == {0: ("example.com/en/", "block"), 1: ("www.example.com/en/", "allow"), 2: (None, "allow"), 3: ("net/es/", "block"),
                   4: (None, "allow"), 5: (None, "allow"), 6: ("net/fr/", "block")}
    assert url_rules.judged_urls(pages.limit(0), rules).count() == 0


def all_pairs_components(texts):
    """The shingle set of each text, and its component by comparing all pairs."""
    sets = []
    for text in texts:
        w = words_of(text)
        sets.append({tuple(w[i: i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(texts)))
    for i, j in combinations(root[:], 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
            a, b = sorted((root[i], root[j]))
            root = [a if r == b else r for r in root]
    return sets, root


def test_texts_on_one_template_are_told_apart(spark):
    dice = random.Random(5)
    texts = []
    for size, changes in ((66, 1), (100, 2), (200, 3), (300, 5), (390, 6)):
        for _ in range(40):
            own = WORDS[:size]
            for place in dice.sample(range(size), changes):
                own[place] = f"own{dice.randrange(10**6)}"
            texts.append(" ".join(own))
    sets, root = all_pairs_components(texts)
    assert 5 < len(set(root)) < len(root) - 5
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_documents(texts_frame(spark, texts)).collect()}
    assert got == {i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_components_equal_all_pairs(spark):
    texts = [None, "", "a b", "A b", "b a", "one two three four five", LONG, LONG + " end"]
    for n in (8, 20, 60, 200):
        base = WORDS[:n]
        texts += [" ".join(base[:k] + ["new"] + base[k + 1:]) for k in range(0, n, max(n // 12, 1))]
    sets, root = all_pairs_components(texts)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_documents(texts_frame(spark, texts)).collect()}
    assert got == {i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_rows_without_id_are_counted_but_not_linked(spark):
    docs = spark.createDataFrame([(None, "a b c"), (3, "a b c"), (5, "a b c"), (5, "a b c")], "doc_id bigint, text string")
    got = sorted(map(tuple, ngram_join.similar_documents(docs).collect()), key=str)
    assert got == [(3, 1, 3), (5, 1, 3), (5, 1, 3), (None, 1, None)]


def test_tokens_equal_the_library():
    tokenizers = pytest.importorskip("tokenizers")
    text = bpe.read_vocabulary()
    other, own = tokenizers.Tokenizer.from_str(text), bpe.Tokenizer(text)
    for odd in ["", " ", "It's ΣΑΣ aaaaaaa\n\nÉ\u0085b", "<|startoftext|>x<|endoftext|>", "中文 🙂🙂", "y" * 500, "a,b;c 1234"]:
        expected = other.encode(odd, add_special_tokens=False)
        ids = own.encode(odd)
        assert ids == b"".join(i.to_bytes(4, "little") for i in expected.ids)
        assert own.decode(ids) == other.decode(expected.ids, skip_special_tokens=False)
    assert json.loads(text)["model"]["end_of_word_suffix"] == own.end


def test_language_of_mixed_words():
    texts = ["the house and the garden are near the river", "das haus und der garten sind nahe am fluss"] * 40
    model = language.train_language(texts, ["en", "de"] * 40)
    found, score = model.predictions(pa.array(["the river and the house", "der fluss und das haus", "12 !", None, ""]))
    assert found == ["en", "de", "und", "und", "und"] and score[0] > 0.5 and score[2] == 0
    words, _ = model.word_languages(pa.array(["the garden and the river near the house das haus und der garten sind am fluss"]))
    labels = [model.languages[i] for i in words.argmax(1)]
    assert labels[0] == "en" and labels[-1] == "de"


def test_toxicity_sees_through_lookalikes():
    clean = [f"a calm text number {i} about the sea" for i in range(60)]
    lexicon = toxicity.learned_lexicon([x for c in clean for x in (c, c + " you idiot")], [0, 1] * 60)
    score = lambda text: lexicon.score(toxicity.weight_rate(text, lexicon.automaton()))
    assert score("you 1d10t of the sea") == score("you іdiot of the sea") > 0.7 > score("a calm sea") == score("")


def test_quality_learns_repetition():
    good = [" ".join(WORDS[i: i + 40]) for i in range(100)]
    bad = [" ".join(w for w in WORDS[i: i + 4] for _ in range(10)) for i in range(100)]
    model = quality.train_quality(good[:80] + bad[:80], [1] * 80 + [0] * 80)
    scores = model.scores(pa.array(good[80:] + bad[80:] + ["", None]))
    assert scores[:20].min() > 0.5 > scores[20:40].max() and all(0 <= s <= 1 for s in scores)


def test_surrogates_keep_kind_and_identity(spark):
    # The people, numbers and addresses are made up for the test.
    texts = ["Mail Ann.Lee@example.com, ann.lee@example.com or call +1 (017) 555-7713.", "Mr. John Smith met Mrs Smith at 10.20.30.40", None, "", "no data, 3.14"]
    got = {r.doc_id: r for r in surrogates.with_surrogates(texts_frame(spark, texts), "key").collect()}
    mails = re.findall(r"\S+@[\w.]+\w", got[0].text)
    assert mails[0] == mails[1] != "ann.lee@example.com" and re.search(r"\+\d \(\d{3}\) \d{3}-\d{4}\.", got[0].text)
    names = re.fullmatch(r"Mr\. (\w+) (\w+) met Mrs (\w+) at \d+\.\d+\.\d+\.\d+", got[1].text)
    assert names[2] == names[3] != "Smith" and names[1] != "John"
    assert [got[i].text for i in (2, 3, 4)] == texts[2:] and got[0].score == "kept"


@pytest.mark.parametrize("before, secret", [
    # The secrets are made up for the test.
    ("API_KEY=", "abcdefghijklmnop"), ("Password: ", "qwertyuiopasdf"), ("see ", "AKIA" + "MADEUPFORTESTING"), ("see ", "0123456789ABCDEF" * 2),
])
def test_secrets_are_found_in_either_case(spark, before, secret):
    text = surrogates.with_surrogates(texts_frame(spark, [before + secret]), "key").first().text
    assert text.startswith(before) and len(text) == len(before + secret) and secret not in text


def test_surrogates_never_run_out(spark, monkeypatch):
    monkeypatch.setattr(surrogates, "SYLLABLES", ["ba", "do"])
    # The names and addresses are made up for the test.
    people = [("surname", f"Name{chr(97 + i % 26)}{chr(97 + i // 26)}") for i in range(100)]
    people += [("email", f"{a}@{b}.de") for a in "abcdefghijklmnopqrstuvwxyz" for b in "abcdefghijklmnopqrstuvwxyz"]
    found = spark.createDataFrame(people, "kind string, known string")
    new = {(r.kind, r.surrogate) for r in surrogates.distinct_surrogates(found, "key").collect()}
    assert len(new) == len(people) and not new & set(people)


def test_names_are_replaced_wherever_they_stand(spark):
    # The people are made up for the test.
    texts = ["Mr. John Smith came. Later Smith left and John Smith called. Dr. Anna Berg agreed. Berg's ApiKey=abcdefghijklmnop",
             "Anna Berg met Dr. Lee. Lee Smith, Mrs Lee Berg", "The Smith of the village"]
    got = [r.text for r in surrogates.with_surrogates(texts_frame(spark, texts), "key").orderBy("doc_id").collect()]
    first = re.fullmatch(r"Mr\. (\w+n) (\w+) came\. Later (\w+) left and (\w+) (\w+) called\. Dr\. (\w+na) (\w+) agreed\. (\w+)'s ApiKey=([a-z]{16})", got[0])
    john, smith, again, john_again, third, anna, berg, bergs, secret = first.groups()
    assert smith == again == third != "Smith" and john == john_again != "John" and berg == bergs != "Berg" and secret != "abcdefghijklmnop"
    assert got[1].startswith(f"{anna} {berg} met Dr. ") and not re.search("Anna|Berg|Lee", got[1]) and got[2] == texts[2]


def test_surrogates_leave_odd_rows_and_columns_alone(spark):
    # The address is made up for the test.
    rows = [(1, "mail a.b@example.com", "d", 1), (1, "mail a.b@example.com", "d", 1), (None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, digest string, new int")
    got = surrogates.with_surrogates(docs, "key")
    assert got.columns == docs.columns and surrogates.with_surrogates(docs.limit(0), "key").count() == 0
    found = sorted(map(tuple, got.collect()), key=str)
    assert found[0] == found[1] and found[0][2:] == ("d", 1) and found[0][1] != rows[0][1] and found[2] == (None,) * 4


def test_fingerprints_and_edits(spark):
    texts = [" ".join(WORDS), None, "", "a b", LONG]
    got = {r.doc_id: r for r in fingerprints.edit_sensitivity(texts_frame(spark, texts)).collect()}
    assert len(got) == 5 and got[0].near_edited > 0.6 and got[0].near_next == 0 and got[1].fingerprint == got[2].fingerprint == ""
    assert fingerprints.edit_sensitivity(texts_frame(spark, [])).count() == 0
    half = [fingerprints.as_text(h) for h in fingerprints.fingerprint_hashes(pa.array(["a b c d e f", "a b c d e f"]))]
    assert fingerprints.merged(half) == half[0]


def test_short_edited_texts_stay_alike():
    texts = [[f"{i}-{w}" for w in WORDS[:n]] for i in range(50) for n in (16, 30, 60)]
    old, new = (fingerprints.fingerprint_hashes(pa.array(map(" ".join, x))) for x in (texts, [t[: len(t) * 3 // 4] + ["new"] for t in texts]))
    assert sum(fingerprints.containment(a, b) == 0 for a, b in zip(old, new)) <= 1


@pytest.mark.parametrize("texts, held_out", [
    (["a b a", "b C", None, "z z z", "a b a"], [3]),
    (["a b a", "a b a", "c", "c", "c"], []),
    (["a b a", "a b a", "c", "c", "c"], [0, 3]),
    (["a b", "x " * 70_000, "a x", "b"], []),
])
def test_base_scores_are_exact(spark, texts, held_out):
    docs = texts_frame(spark, texts).coalesce(1).withColumn("learned", ~F.col("doc_id").isin(held_out))
    tokens = [words_of(t) + [""] for t in texts]
    learned = [w for i, ws in enumerate(tokens) if i not in held_out for w in ws]
    found = language_model.scored_texts(docs, "learned").collect()
    assert len(found) == len(texts)
    for r in found:
        own = tokens[r.doc_id]
        expected = sum(math.log10((learned.count(w) + 1) / (len(learned) + len(set(learned)) + 1)) for w in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in learned for w in own), len(learned))
        assert math.isclose(r.base_score, expected, rel_tol=1e-9) and r.score < 0


def test_counting_gives_one_row_for_each_part():
    texts = pa.RecordBatch.from_pydict({"text": [f"w{i} w{i + 1} w" for i in range(50)], "learned": [True] * 50})
    counted = pa.Table.from_batches(language_model._count_blocks(3)(iter([texts])))
    parts = [language_model._part_model(3)(counted.filter(pa.compute.equal(counted["part"], p))) for p in range(3)]
    assert [p.num_rows for p in parts] == [1, 1, 1]
    assert sum(p["total"][0].as_py() for p in parts) == 200 and sum(p["known"][0].as_py() for p in parts) == 53


def test_base_scores_do_not_depend_on_the_blocks(spark, monkeypatch):
    texts = [" ".join(WORDS[i: i + 60]) for i in range(0, 400, 40)] + ["w1 w0 unseen", None]
    docs = texts_frame(spark, texts).withColumn("learned", F.col("doc_id") < 10)
    base = lambda: {r.doc_id: (r.n_known, r.base_score) for r in language_model.scored_texts(docs, "learned").collect()}
    whole = base()
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 100)
    monkeypatch.setattr(language_model, "HELD_TOKENS", 50)
    assert base() == whole and whole[10][0] == 3


def test_language_model_keeps_every_ngram(spark, monkeypatch):
    texts = [" ".join(WORDS[i: i + 40]) for i in range(0, 400, 40)] + ["w1 w0", None]
    docs = texts_frame(spark, texts).withColumn("learned", F.lit(True))
    whole = {r.doc_id: r.score for r in language_model.scored_texts(docs, "learned").collect()}
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 100)
    monkeypatch.setattr(language_model, "HELD_TOKENS", 50)
    assert {r.doc_id: r.score for r in language_model.scored_texts(docs, "learned").collect()} == whole
    size = sum(map(len, map(set, map(words_of, texts)))) + len(texts) + 411
    # Each word follows its predecessor in the only or in one of two places.
    assert whole[1] > 38 * math.log10(0.8 * 2 / size + 0.2) + 3 * math.log10(0.8 * 2 / size + 0.2 / 12)


def test_reordered_benchmark_passages_are_found(spark):
    item = WORDS[:30]
    texts = [" ".join(["before", *item[15:], "between", *item[:15]]), " ".join(item[:10]), " ".join(WORDS[50:]), None, ""]
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, None)], "item_id bigint, text string")
    got = {r.doc_id: r.matches for r in decontamination.with_benchmark_matches(texts_frame(spark, texts), benchmark).collect()}
    assert [m.item_id for m in got[0]] == [7] and not any(got[i] for i in range(1, 5))
