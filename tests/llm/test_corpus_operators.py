"""The corpus operators against brute force and exact round trips. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellfeed.llm import dart_minhash, fm_index, kd_sharding, lattice_lm, multiset_hash, packing, pieces, ppm_language, style_tree, toxic_segments, viterbi_counts

DOCS = "doc_id long, text string, lang string, Score string"
ODD = [(None, "a text without an id", "en", "x"), (1, None, "en", "x"), (2, "", None, "x"), (3, "same words here", "en", "x"),
       (4, "same words here", "en", "x"), (4, "same words here", "en", "x"), (5, "größe – 名前 😀!", "de", "x"), (6, "word " * 3000, "en", "x")]


def words(rng: random.Random, n: int, kinds: int = 300) -> list[str]:
    return [f"w{rng.randrange(kinds)}" for _ in range(n)]


@pytest.fixture(scope="module")
def odd_docs(spark):
    return spark.createDataFrame(ODD, DOCS)


def test_sequences_hold_every_token_once(spark, odd_docs):
    rows = packing.pack_documents(odd_docs.where("doc_id is not null").dropDuplicates(["doc_id"])).collect()
    with open(packing.os.environ["TOKENIZER_DIR"] + "/byte_bpe_50k.tiktoken", "rb") as ranks:
        encoding = packing.load_encoding(ranks.read())
    texts = {i: t for i, t, _, _ in ODD}
    for doc in {r["doc_id"] for r in rows}:
        pieces = sorted((r for r in rows if r["doc_id"] == doc), key=lambda r: r["start"])
        ids = np.concatenate([np.frombuffer(r["ids"], "<u4") for r in pieces])
        assert encoding.decode(ids[:-1].tolist()) == (texts[doc] or "") and ids[-1] == 1
        assert [r["start"] for r in pieces] == [sum(p["length"] for p in pieces[:k]) for k in range(len(pieces))]
    assert all(r["length"] & (r["length"] - 1) == 0 and r["length"] <= 2048 for r in rows)
    assert len({r["sequence_id"] for r in rows}) == len(rows)


def test_token_ids_match_the_tokenizer_file():
    from tokenizers import Tokenizer
    folder = packing.os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    with open(f"{folder}/byte_bpe_50k.tiktoken", "rb") as ranks:
        encoding = packing.load_encoding(ranks.read())
    for text in ["a  b\n\n c\t", "l'été 12½ ²", "名前😀 x", " ", "don't  "]:
        assert encoding.encode_ordinary(text) == tokenizer.encode(text, add_special_tokens=False).ids


def test_long_white_space_and_added_tokens_are_packed(spark):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(packing.os.environ["TOKENIZER_DIR"] + "/byte_bpe_50k.json")
    texts = [" " * 1_000_800 + "a", "one<|endoftext|>two", "b" + "\n" * 9_999 + "c"]
    rows = packing.pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for doc, text in enumerate(texts):
        pieces = sorted((r for r in rows if r["doc_id"] == doc), key=lambda r: r["start"])
        ids = np.concatenate([np.frombuffer(r["ids"], "<u4") for r in pieces]).tolist()
        assert ids == [*tokenizer.encode(text, add_special_tokens=False).ids, 1]


@pytest.mark.parametrize("block_bytes", [8 << 20, 200])
def test_contamination_matches_brute_force(spark, block_bytes):
    rng = random.Random(3)
    items = [(str(i), " ".join(words(rng, n, 12))) for i, n in enumerate([30, 12, 10, 4, 1, 0])] + [(None, "zz yy xx ww vv uu tt ss rr qq pp")]
    docs = [(i, " ".join(words(rng, rng.randrange(60), 12)) + "; É. " + (rng.choice(items)[1] or "").upper()) for i in range(60)] + [(99, None), (100, "")]
    found = fm_index.find_contamination(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id string, text string"),
                                         block_bytes=block_bytes).collect()
    split = lambda t: fm_index.WORD.findall((t or "").encode().lower())
    windows = [(i, w[k:k + 10]) for i, t in items for w in [split(t)] if w for k in range(max(1, len(w) - 9))]
    for row in found:
        text, hit, ids = split(row["text"]), set(), set()
        for item, window in windows:
            for at in range(len(text) - len(window) + 1):
                if text[at:at + len(window)] == window:
                    hit.update(range(at, at + len(window)))
                    ids.add(item)
        assert (row["n_words"], row["n_hit"], row["item_ids"]) == (len(text), len(hit), sorted(ids - {None}))
        assert sum(len(split(row["text"][s["start"]:s["start"] + s["length"]])) for s in row["spans"]) == len(hit)


def test_a_test_set_of_any_size_is_searched(spark):
    items = spark.range(150_000).selectExpr("id AS item_id", "concat('question ', id, ' of many') AS text")
    docs = spark.createDataFrame([(1, "Question 7 of many, question 149999 of many."), (2, "question 150000 of many")], "doc_id long, text string")
    found = fm_index.find_contamination(docs, items, block_bytes=4 << 20).orderBy("doc_id").collect()
    assert [(r["n_hit"], r["item_ids"]) for r in found] == [(8, ["149999", "7"]), (0, [])]


def test_spans_are_cut(spark):
    row = spark.createDataFrame([("über alles hier", [(5, 5)]), ("ganz", [])], "text string, spans array<struct<start:int,length:int>>")
    assert [r[0] for r in row.select(fm_index.without_spans("text", "spans")).collect()] == ["über \n hier", "ganz"]


def test_fingerprints_ignore_order_and_show_edits(spark, odd_docs):
    docs = spark.createDataFrame([(1, "b one.\na two."), (2, "a two.\n\nb one."), (3, "a two.\nb one!")], "doc_id long, text string")
    prints = [r["fingerprint"] for r in multiset_hash.with_fingerprint(docs).orderBy("doc_id").collect()]
    assert prints[0] == prints[1] != prints[2]
    texts = [(i, f"{i}: " + ". ".join(words(random.Random(i), 40))) for i in range(50)]
    rows = multiset_hash.compare_with_edits(spark.createDataFrame(texts, "doc_id long, text string").repartition(5)).collect()
    for r in rows:
        text, after, half = texts[r["doc_id"]][1], texts[(r["doc_id"] + 1) % 50][1], r["n_chars"] // 2
        assert r["edited_text"] == text[:len(text) - half] + after[:half]
    assert np.mean([r["near_edited"] for r in rows]) > 0.3 > np.mean([r["near_next"] for r in rows])
    assert multiset_hash.compare_with_edits(odd_docs).count() == len(ODD)


def test_near_duplicates_match_brute_force(spark, odd_docs):
    rng = random.Random(5)
    texts = []
    for _ in range(25):
        base = words(rng, rng.randrange(8, 200), 5000)
        for _ in range(rng.randrange(1, 5)):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = f"new{rng.randrange(10**6)}"
            texts.append(" ".join(copy))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["class_id"] for r in dart_minhash.near_duplicates(docs).collect()}
    sets = [dart_minhash.elements(t.encode(), dart_minhash.WordHashes()) for t in texts]
    root = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if dart_minhash.weighted_jaccard(sets[i], sets[j]) >= 0.8:
                low, high = sorted((root[i], root[j]))
                root = [low if x == high else x for x in root]
    assert got == dict(enumerate(root))
    odd = dart_minhash.near_duplicates(odd_docs).collect()
    assert len(odd) == len(ODD) and {r["class_id"] for r in odd if r["doc_id"] in (3, 4)} == {3}
    assert dart_minhash.one_of_each_class(odd_docs).count() == 6


def test_pairs_at_the_least_similarity_are_linked(spark):
    """Each made-up pair shares eight of ten shingles, and its signatures agree in few places that follow each other."""
    pairs = [353, 1632, 2995, 3940, 4068, 7451, 8556, 9313, 10457, 11403]
    texts = [(i, " ".join([f"p{i}w{k}" for k in range(12)] + [last])) for i in pairs for last in (f"p{i}w12", "end")]
    found = dart_minhash.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert len(found) == 20 and {r["class_size"] for r in found} == {2}


def test_copies_unlike_each_other_join_through_their_original(spark):
    """Copies at 0.86 of one text are at 0.74 of each other, so that text alone links them."""
    rng = random.Random(5)
    original = [f"o{k}" for k in range(400)]
    texts = [" ".join(f"x{i}_{k}" if k in changed else w for k, w in enumerate(original))
             for i in range(60) for changed in [set(range(rng.randrange(8, 60), 390, 60))]]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, " ".join(original)])], "doc_id long, text string")
    assert {r["class_size"] for r in dart_minhash.near_duplicates(docs).collect()} == {61}


def test_shards_are_even_and_numbered(spark, odd_docs):
    rng = random.Random(7)
    docs = spark.createDataFrame([(i, "x" * rng.randrange(2000)) for i in range(2000)] + [(i, "hot text " * 30) for i in range(2000, 3000)], "doc_id long, text string")
    rows = kd_sharding.shard_documents(docs, 7).toPandas()
    sizes = rows.groupby("shard")["size"].sum()
    assert len(rows) == 3000 and len(sizes) == 7 and sizes.max() < 1.1 * sizes.min()
    assert all(sorted(g) == list(range(len(g))) for _, g in rows.groupby("shard")["slot"])
    assert kd_sharding.shard_documents(odd_docs, 3).count() == len(ODD) and kd_sharding.shard_documents(odd_docs.limit(0), 3).count() == 0


def test_token_counts_match_the_unigram_tokenizer(spark, odd_docs):
    from tokenizers import Tokenizer
    from tokenizers.models import Unigram
    vocabulary = pieces.load_vocabulary()
    table = [("<unk>", 0.0), *[(f"<0x{k:02X}>", s) for k, s in enumerate(vocabulary.byte_scores)], *zip(vocabulary.pieces, vocabulary.scores)]
    tokenizer = Tokenizer(Unigram(table, unk_id=0, byte_fallback=True))
    for row in viterbi_counts.count_tokens(odd_docs, vocabulary).collect():
        text = row["text"]
        assert row["n_tokens"] == (len(tokenizer.encode("▁" + text.replace(" ", "▁")).ids) if text else 0)


def test_token_counts_match_the_tokenizer_model(spark, odd_docs):
    model = pieces.load_model()
    texts = odd_docs.select("text").union(spark.createDataFrame([("government",), ("  The  governments'\n\tinternational 名前 ",)], "text string"))
    found = [(r["text"], r["n_tokens"]) for r in viterbi_counts.count_tokens(texts).collect()]
    assert found == [(t, len(model.encode(t or ""))) for t, _ in found] and ("government", 1) in found


def test_lattice_sums_all_segmentations(spark, odd_docs):
    vocabulary = lattice_lm.load_vocabulary()
    weights = lattice_lm.first_weights(vocabulary).tolist()
    number = {p: k for k, p in enumerate(vocabulary.pieces)}

    def total(rest: str) -> float:
        return 1.0 if not rest else sum(np.exp(weights[number[rest[:k]]]) * total(rest[k:]) for k in range(1, len(rest) + 1) if rest[:k] in number)

    for word in ["the", "ration", "nation"]:
        assert np.isclose(np.exp(lattice_lm.forward(lattice_lm.lattice(word, vocabulary, weights))[-1]), total("▁" + word))
    rows = lattice_lm.lattice_scores(odd_docs, F.col("doc_id") != 3, kind_column="lang").collect()
    assert len(rows) == len(ODD) and all(np.isfinite(r["score"]) and r["score"] < 0 for r in rows)
    assert lattice_lm.lattice_scores(odd_docs, F.lit(False)).count() == len(ODD)


def test_languages(spark, odd_docs):
    rng = random.Random(1)
    spoken = {"aa": "ka lo mi tu".split(), "bb": "sch rei ung ver".split()}
    docs = spark.createDataFrame([(i, " ".join("".join(rng.choices(spoken[x], k=3)) for _ in range(20)), x) for i in range(80) for x in [rng.choice("ab") * 2]], "doc_id long, text string, lang string")
    found = ppm_language.identify_language(docs, docs.where("doc_id < 40")).collect()
    assert all(r["lang_pred"] == r["lang"] and 0 <= r["score"] <= 1 for r in found)
    odd = ppm_language.identify_language(odd_docs, docs).collect()
    assert [r["lang_pred"] for r in odd if not r["text"]] == ["und", "und"] and len(odd) == len(ODD)
    assert ppm_language.identify_language(odd_docs, docs.limit(0)).where("lang_pred != 'und'").count() == 0


def test_segments_match_the_definition():
    rng = np.random.default_rng(2)
    for _ in range(200):
        scores = rng.integers(-4, 5, rng.integers(1, 12)).astype(float)

        def split(low: int, high: int) -> list:
            best = max(((scores[a:b].sum(), a - b, -a, a, b) for a in range(low, high) for b in range(a + 1, high + 1)), default=(0,))
            if best[0] <= 0:
                return []
            a, b = best[3:]
            return [*split(low, a), (a, b, best[0]), *split(b, high)]

        assert sum(s for _, _, s in toxic_segments.maximal_segments(scores)) == sum(s for _, _, s in split(0, len(scores)))


def test_toxicity_is_learned(spark, odd_docs):
    rng = random.Random(4)
    rows = [(i, " ".join(words(rng, 60) + ["badword", "worseword"] * (i % 4 == 0)), int(i % 4 == 0)) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    labels = docs.where("doc_id < 300").select("doc_id", "toxic")
    found = toxic_segments.score_toxicity(docs.drop("toxic"), docs, labels).collect()
    assert all(r["predicted"] == int(r["doc_id"] % 4 == 0) for r in found)
    assert toxic_segments.score_toxicity(odd_docs, docs, labels).where("predicted = 0").count() == len(ODD)
    assert toxic_segments.score_toxicity(odd_docs, docs, labels.limit(0)).count() == len(ODD)


def test_page_text(spark):
    page = """<html><head><title>T</title></head><body><nav><a>menu</a></nav><article><h1>A &amp; B</h1><p>one  <b>two<br><p>three
 <script>x="</p>"</script>four<div class="comments"><p>me too</p></div></article><footer>end</footer></body></html>"""
    plain = [(i, "http://h.example/", f"<body><div><p>Same notice on all pages</p></div><section><p>Own text {i}</p></section></body>") for i in range(2, 12)]
    pages = spark.createDataFrame([(1, "http://a.example/x", page), *plain, (20, None, None), (21, "::", "")], "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in style_tree.extract_text(pages).collect()}
    assert found == {1: "A & B\none two\nthree four", **{i: f"Own text {i}" for i in range(2, 12)}, 20: "", 21: ""}


@pytest.mark.parametrize("page, text", [
    ('<body class="has-sidebar"><nav>menu</nav><article>Text</article><div class="sidebar">more</div></body>', "Text"),
    ('<body class="sticky-header"><form id="page"><div class="no-sidebar"><main><p>Text</main></div><footer>end</footer></form></body>', "Text"),
    ('<main><div class="with-sidebar"><article>Text<div class="share">send</div></article><aside>more</aside></div></main>', "Text"),
    ('<article>Text</article><div class="related"><article>Teaser</article></div>', "Text"),
    ('<body class="no-sidebar"><form><nav>menu</nav><div>Text</div></form></body>', "Text"),
    ("<body><nav>menu</nav></body>", ""),
])
def test_names_never_drop_what_holds_the_article(page, text):
    assert style_tree.main_text(page, set()) == text


def test_importance_decides_beside_an_article(spark):
    pages = [(i, "http://h.example/", f"<body><div>Same on all pages</div><section>Summary {i}</section><article>Text {i}</article></body>") for i in range(10)]
    found = style_tree.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert all(r["text"] == f"Summary {r['page_id']}\nText {r['page_id']}" for r in found)


def test_ids_as_text_split_the_same_everywhere(spark):
    from cellfeed.llm.common import id_bucket
    assert [r[0] for r in spark.range(20).select(id_bucket("id", 7)).collect()] == [zlib.crc32(str(i).encode()) % 7 for i in range(20)]


def test_texts_unlike_the_centres_of_their_bucket_are_linked(spark, monkeypatch):
    monkeypatch.setattr(dart_minhash, "BLOCK_TEXTS", 6)
    # Made-up texts: ten pairs that are alike, all in one bucket, and no text like one of another pair.
    texts = [" ".join(f"w{pair}x{i}" for i in range(60)) + end for pair in range(10) for end in ("", " end")]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    signed = docs.select(F.md5("text").alias("text_key"), F.array(F.lit(7).cast("long")).alias("bands"))
    keys = {hashlib.md5(t.encode()).hexdigest(): t.split()[0] for t in texts}
    found = {frozenset((r.text_key, r.centre)) for r in dart_minhash.similar_links(docs, signed, "text", 0.8).collect()}
    assert len(found) == 10 and all(len({keys[k] for k in link}) == 1 for link in found)


def test_a_large_class_meets_other_texts_but_not_itself(spark, monkeypatch):
    monkeypatch.setattr(dart_minhash, "BLOCK_TEXTS", 10)
    # Made-up keys: one class of 600 texts and 25 texts of their own, all in two buckets.
    roots = {f"k{i}": "k0" if i < 600 else f"k{i}" for i in range(625)}
    members = spark.createDataFrame([(band, key, root) for band in (1, 2) for key, root in roots.items()], "band long, text_key string, root string")
    cells = {}
    for r in dart_minhash.blocks_to_compare(members).collect():
        cells.setdefault((r.band, r.low, r.high), set()).add(r.text_key)
    met = {(a, b) for keys in cells.values() for a in keys if roots[a] == a != "k0" for b in keys}
    assert met >= {(f"k{i}", key) for i in range(600, 625) for key in roots}
    assert len({band for band, _, _ in cells}) == 1 and sum(map(len, cells.values())) < 4000 and max(map(len, cells.values())) < 50
