"""Corpus operators on small tables with odd rows, against brute force or exact round trips.

All texts, keys and insults here are made up for the tests.
"""

import hashlib
import math
import os
import random
import re
import time
import zlib
from array import array

import numpy as np
import pytest

from rentlens.llm import (decontamination, html_text, licenses, near_duplicates, packing, secrets, sharding,
                          token_files, tokens, toxicity, vector_search)
from rentlens.llm.numbering import number_within

DOCS = "doc_id long, text string, lang string, source string, n_chars long, pos int, term string, shard int"
WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau".split()


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(WORDS) for _ in range(n))


PASSAGE = prose(99, 25)
TEXTS = [None, "", "   ", "!!!", "one", prose(1, 40) + " " + PASSAGE.upper() + " " + prose(2, 30), prose(3, 60),
         prose(3, 60), prose(3, 59) + " changed", "for " * 3000, prose(4, 20000), "Été À l'œuvre, 𝒳 “quoted” naïve it's 42"]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows, with extra columns whose names operators also use inside."""
    return spark.createDataFrame([(i, t, None, "s", None, 1, "x", 2) for i, t in enumerate(TEXTS)], DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def vocabulary(name="word_bpe_49k.json"):
    return tokens.tokenizer_file(None, name)


def test_contamination_equals_brute_force(spark, docs):
    items = [(1, PASSAGE), (2, PASSAGE), (3, "one"), (4, None), (5, " ".join(PASSAGE.split()[:9])), (None, "for"), (6, prose(8, 12))]
    got = {r.doc_id: r for r in decontamination.contamination(docs, spark.createDataFrame(items, "item_id long, text string")).collect()}

    def split(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    for i, text in enumerate(TEXTS):
        words, hit, found = split(text), set(), set()
        for item, passage in items:
            w = split(passage)
            for phrase in (w[s:s + 10] for s in range(max(1, len(w) - 9)) if w):
                for at in range(len(words) - len(phrase) + 1):
                    if words[at:at + len(phrase)] == phrase:
                        hit.update(range(at, at + len(phrase)))
                        found |= {str(item)} - {"None"}
        assert (got[i].n_words, got[i].n_hit, got[i]["items"]) == (len(words), len(hit), sorted(found))


def test_words_of_a_phrase_close_together(spark, docs):
    phrase = PASSAGE.split()[:4]
    phrases = spark.createDataFrame([(phrase[::-1],), (["one", "missing"],)], "phrase array<string>")
    anchored = decontamination.with_anchors(docs, phrases)
    postings = decontamination.index_postings(docs, anchored.select("term"), 5)
    assert {r.doc_id for r in decontamination.near_matches(postings, anchored, 6).collect()} == {5}


def test_empty_tables(spark, docs, empty):
    items = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.contamination(empty, items).count() == 0
    assert decontamination.contamination(docs, items).filter("contaminated").count() == 0
    assert near_duplicates.near_duplicate_classes(empty).count() == 0
    assert packing.pack(packing.token_counts(empty, vocabulary())).count() == 0
    assert licenses.scan(empty).count() == 0
    assert secrets.scan(empty, vocabulary("byte_bpe_50k.tiktoken")).count() == 0


def test_near_duplicates_and_copies(docs):
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert got == {0: 0, 1: 0, 2: 2, 3: 3, 4: 4, 5: 5, 6: 6, 7: 6, 8: 6, 9: 9, 10: 10, 11: 11}


def linked_classes(texts):
    """Classes by comparing every two texts."""
    bags = {i: {tuple(words[k:k + 5]) for k in range(len(words) - 4)} for i, words in ((i, t.split()) for i, t in texts.items())}
    classes = {i: i for i in texts}
    for a in texts:
        for b in range(a):
            if classes[a] != classes[b] and len(bags[a] & bags[b]) >= 0.8 * len(bags[a] | bags[b]):
                old, new = max(classes[a], classes[b]), min(classes[a], classes[b])
                classes = {i: new if c == old else c for i, c in classes.items()}
    return classes


def test_large_group_of_unequal_copies_equals_brute_force(spark):
    """Every copy changes other words of one text; copies with many changes are like no other."""
    draw, origin = random.Random(5), prose(50, 150).split()
    texts = {i: " ".join(f"changed{i}" if draw.random() < i % 12 / 200 else word for word in origin) for i in range(240)}
    classes = linked_classes(texts)
    found = near_duplicates.near_duplicate_classes(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    assert 1 < len(set(classes.values())) < 240
    assert {r["doc_id"]: r["class_id"] for r in found.collect()} == classes


def test_variants_of_variants_equal_brute_force(spark):
    """Texts far from the centre of their group are linked through the changes that they share."""
    draw, origin = random.Random(6), prose(51, 120).split()
    texts = {}
    for branch in range(8):
        start = [f"branch{branch}" if draw.random() < branch / 100 else word for word in origin]
        for i in range(branch, 160, 8):
            texts[i] = " ".join(f"changed{i}" if draw.random() < i % 5 / 200 else word for word in start)
    classes = linked_classes(texts)
    found = near_duplicates.near_duplicate_classes(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    assert 1 < len(set(classes.values())) < 160
    assert {r["doc_id"]: r["class_id"] for r in found.collect()} == classes


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(5)
    for most in (1, 7, 300):
        shingle, a = rng.integers(0, 1 << 62, 80).astype(np.uint64), rng.integers(1, most + 1, 80)
        b = np.where(rng.random(80) < 0.7, a, rng.integers(1, most + 1, 80))
        rows = near_duplicates.signatures(np.tile(shingle, 2), np.repeat([0, 1], 80), np.concatenate((a, b)), 2, 4096)
        assert abs((rows[0] == rows[1]).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.04


def test_token_file_round_trip(spark, docs, tmp_path):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(vocabulary())
    token_files.write_token_file(docs, str(tmp_path / "file"), vocabulary(), end_id=2)
    got, start = {r.doc_id: r for r in token_files.read_documents(spark, str(tmp_path / "file")).collect()}, 0
    for i, text in enumerate(TEXTS):
        ids = whole.encode(text or "", add_special_tokens=False).ids + [2]
        assert (got[i].start, got[i].n_tokens, got[i].ids_crc32) == (start, len(ids), zlib.crc32(array("I", ids).tobytes()))
        start += len(ids)


def test_block_decodes_from_a_checkpoint_and_detects_damage():
    ids = (np.random.default_rng(0).zipf(1.3, 600_000) % 5000).astype(np.uint32)
    codec = token_files.Codec(token_files.scaled_frequencies(np.bincount(ids)))
    block, per_mark = codec.encode(ids), token_files.CHECKPOINT_STEPS * token_files.LANES
    assert (codec.decode(block) == ids).all() and len(block) < 2 * len(ids)
    assert (codec.decode(block, first=1, last=2) == ids[per_mark:2 * per_mark]).all()
    with pytest.raises(ValueError):
        codec.decode(block[:-4] + bytes([block[-4] ^ 1]) + block[-3:])


def test_vector_search_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(size=8).round(2).tolist()) for i in range(300)]
    rows += [(i, rows[7][1]) for i in range(300, 340)]  # more copies than places in a result
    rows += [(400, None), (401, [None] * 8), (402, [float("nan")] * 8), (403, [float("inf")] * 8)]
    vectors = vector_search.scaled(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), 1024)
    whole = {i: np.floor(1024 * np.array(v, np.float32).astype(float)).astype(int) for i, v in rows[:340]}
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in vector_search.top_k(vectors, vectors.filter("vec_id % 20 = 7 or vec_id = 320"), 5).collect()}
    for q in [i for i in whole if i % 20 == 7 or i == 320]:
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        assert [got[q, n + 1] for n in range(5)] == [(i, -s) for s, i in best]


def test_vector_search_with_components_of_any_size(spark):
    rng = np.random.default_rng(4)
    rows = [(i, (rng.normal(size=4) * 10.0 ** rng.integers(-2, 38)).astype(np.float32).tolist()) for i in range(120)]
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in rows}
    vectors = vector_search.scaled(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), 1024)
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in vector_search.top_k(vectors, vectors.filter("vec_id < 30"), 3).collect()}
    for q in range(30):
        scores = {i: sum(a * b for a, b in zip(whole[q], v)) for i, v in whole.items() if i != q}
        best = sorted(scores, key=lambda i: (-scores[i], i))[:3]
        assert [got[q, n + 1] for n in range(3)] == [(i, max(-1 << 63, min((1 << 63) - 1, scores[i]))) for i in best]


def test_sortable_bytes_keep_the_order_of_numbers():
    numbers = sorted({s * (1 << n) + d for n in range(0, 300, 7) for s in (-1, 1) for d in (-1, 0, 1)})
    assert sorted(numbers, key=vector_search.sortable) == numbers


def test_shards_keep_all_columns_and_move_whole_rows_once(spark, tmp_path):
    table = spark.createDataFrame([(i, f"text {i}", i, i, None) for i in range(50)],
                                  "doc_id long, text string, part int, place int, _slice string")
    table.write.parquet(str(tmp_path / "rows"))
    dealt = sharding.shuffle_into_shards(spark.read.parquet(str(tmp_path / "rows")), ["doc_id"], 4)
    assert dealt.columns == [*table.columns, "shard", "slot"] and dict(dealt.dtypes)["slot"] == "bigint"
    assert sorted(tuple(r)[:5] for r in dealt.collect()) == sorted(map(tuple, table.collect()))
    nodes = dealt._jdf.queryExecution().sparkPlan().toString()
    assert "BroadcastHashJoin" in nodes


def test_numbers_have_no_gaps_whatever_the_slices(spark):
    df = spark.range(1000).selectExpr("id", "id % 3 AS g").unionByName(spark.createDataFrame([(5, 2)], "id long, g long"))
    for rows in (10, 1_000_000):
        got = number_within(df, ["g"], ["id"], "n", slice_rows=rows).collect()
        for g in range(3):
            numbers = sorted(r.n for r in got if r.g == g)
            assert numbers == list(range(len(numbers)))
        assert len(got) == 1001


def test_shards_are_equal_and_complete(spark, docs, tmp_path):
    docs.write.parquet(str(tmp_path / "docs"))
    table = spark.read.parquet(str(tmp_path / "docs"))
    got = sharding.shuffle_into_shards(table, ["doc_id"], 5).collect()
    assert sorted(r.doc_id for r in got) == list(range(len(TEXTS)))
    sizes = [sorted(r.slot for r in got if r.shard == s) for s in range(5)]
    assert all(s == list(range(len(s))) for s in sizes) and {len(s) for s in sizes} == {2, 3}


def test_shards_are_complete_when_files_are_cut_anew(spark, tmp_path, monkeypatch):
    """Other file splits after the count, as when the number of executors changes."""
    spark.range(600).repartition(6).write.parquet(str(tmp_path / "rows"))
    deal, setting = sharding.communication_matrix, "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)

    def deal_later(*args):
        spark.conf.set(setting, "300")
        return deal(*args)

    monkeypatch.setattr(sharding, "communication_matrix", deal_later)
    try:
        got = sharding.shuffle_into_shards(spark.read.parquet(str(tmp_path / "rows")), ["id"], 5).collect()
    finally:
        spark.conf.set(setting, before)
    assert sorted(r.id for r in got) == list(range(600))
    assert all(sorted(r.slot for r in got if r.shard == s) == list(range(120)) for s in range(5))


def test_hypergeometric_draws_follow_their_law():
    rng = random.Random(1)
    draws = [sharding.hypergeometric(rng, 30, 70, 20) for _ in range(20_000)]
    assert abs(np.mean(draws) - 6) < 0.05 and abs(np.var(draws) - 20 * 0.3 * 0.7 * 80 / 99) < 0.15
    assert sharding.hypergeometric(rng, 0, 5, 3) == 0 and sharding.hypergeometric(rng, 5, 0, 3) == 3


def test_packing_keeps_budget_and_all_texts(docs):
    rows = packing.pack(packing.token_counts(docs, vocabulary()), buckets=4, batch_tokens=500).collect()
    batches = {}
    for r in rows:
        assert r.n_tokens <= r.padded_tokens
        batches.setdefault((r.bucket, r.batch), []).append(r)
    assert len(rows) == len(TEXTS)
    assert all(len(b) == 1 or sum(r.padded_tokens for r in b) <= 500 for b in batches.values())


def test_secret_forms_and_random_strings():
    encoding = secrets.load_encoding(vocabulary("byte_bpe_50k.tiktoken"))
    key = "q7Zx9Kp2Lw8Rt4Vn6Bm3Yc5Hd1"
    text = f'é api_key = "abc123" token=a AKIA{"Z9" * 9} {hashlib.md5(b"x").hexdigest()} see {key} and build_2024_final-release_notes'
    found = [(secrets.KINDS[k], text[a:b]) for a, k, b in secrets.find_spans(text, encoding)]
    assert found == [("assign", 'api_key = "abc123'), ("access", "AKIA" + "Z9" * 9), ("hex", hashlib.md5(b"x").hexdigest()), ("random", key)]
    assert key not in secrets.redact(text, secrets.find_spans(text, encoding))


@pytest.mark.parametrize("key", ["qZxKpwLRtVnBmYcHdJfG", "q7Zx9Kp2Lw8R", "xqzkvjwpbhtgzmxkwqjd", "XQZKVJWPBHTGZMXKWQJD"])
def test_random_keys_without_digits_or_of_few_characters(key):
    """The keys are made up for the test."""
    encoding = secrets.load_encoding(vocabulary("byte_bpe_50k.tiktoken"))
    assert secrets.redact(f"see {key} here", secrets.find_spans(f"see {key} here", encoding)) == "see [REDACTED] here"


def test_long_words_names_and_times_are_no_secrets():
    encoding = secrets.load_encoding(vocabulary("byte_bpe_50k.tiktoken"))
    text = ("Rechtsschutzversicherungsgesellschaften internationalization INTERNATIONALIZATION parseHTTPServerResponse "
            "2024-01-15T10:30:00Z 20240115T103000Z counterrevolutionaries " + "word" * 50 + "!")
    assert secrets.find_spans(text, encoding) == []


def test_base_spans_and_many_ids_in_one_text():
    """All values are made up for the test; none is a real credential."""
    encoding = secrets.load_encoding(vocabulary("byte_bpe_50k.tiktoken"))
    draw = random.Random(2)
    pieces = ["token=", "API-key: ", "api_key='", "Password : ", "abc", "abcdef12", "AKIA", "Z9" * 8, "0f" * 12, " ", "é", "\n", "=", "."]
    for _ in range(300):
        text = "".join(draw.choices(pieces, k=12))
        wanted = [("assign", m.start(), m.end()) for m in re.finditer(
            r"""(?i:password|passwd|secret|token|api_?key)["']?[ ]*[:=][ ]*["']?([A-Za-z0-9+/_.=-]+)""", text) if len(m[1]) >= 6]
        wanted += [("access", m.start(), m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        wanted += [("hex", m.start(), m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        found = [(secrets.KINDS[k], a, b) for a, k, b in secrets.find_spans(text, encoding) if secrets.KINDS[k] != "random"]
        assert sorted(found) == sorted(wanted)
    started = time.monotonic()
    assert len(secrets.find_spans(" ".join(f"{n:024x}" for n in range(100_000)), encoding)) == 100_000
    assert time.monotonic() - started < 10


def test_remembered_words_stay_within_their_memory(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_BYTES", 30_000)
    encoder, fresh = tokens.WordPieceEncoder(vocabulary()), tokens.WordPieceEncoder(vocabulary())
    texts = [prose(n, 50) for n in range(40)] + ["x" * 5000]
    ids = [encoder.encode(t) for t in texts]
    assert len(encoder.words) + len(encoder.words.earlier) < 150 and max(map(len, encoder.words)) < 500
    assert [fresh.encode(t) for t in reversed(texts)] == ids[::-1]


def test_a_word_is_remembered_once_whatever_surrounds_it():
    encoder = tokens.WordPieceEncoder(vocabulary())
    text = "pear, Pear. (pear) PEAR! pear7pear ÉTÉ;été"
    ids = np.frombuffer(encoder.encode(text), "<u4").tolist()
    assert ids == encoder.words.whole.encode(text, add_special_tokens=False).ids
    assert sorted(encoder.words) == sorted(["pear", "été", "7", *",.()!;"])


def test_disguised_insults_are_restored(spark):
    clean = [prose(n, 30) for n in range(150)]
    toxic = [f"{prose(1000 + n, 9)} grumbot {prose(2000 + n, 9)} snivler {prose(3000 + n, 5)}" for n in range(50)]
    table = spark.createDataFrame(list(enumerate(clean + toxic)) + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(n, int(n >= 150)) for n in range(200)] + [(900, 0), (5000, 1)], "doc_id long, toxic int")
    scorer = toxicity.train(table, labels)
    for word in ("grumbot", "gr0mbot".replace("0", "u"), "grumb0t", "$nivler", "GRUMBOT", "gruuuumbot", "s n i v l e r", "g.r.u.m.b.o.t"):
        assert scorer.score(f"{prose(7, 5)} {word} {prose(8, 5)}") >= toxicity.REJECTED, word
    assert max(map(scorer.score, ["", *(prose(n, 40) for n in range(5000, 5050))])) < 0.3
    assert toxicity.score(table, scorer).count() == 202


def test_disguises_at_the_end_of_long_and_of_short_words():
    restorer = toxicity.Restorer(np.zeros((toxicity.LETTERS,) * 3))
    for token in ("grumbo+", "grumbo+!", "grumb" + "0" * 30 + "t", "g.r.u.m.b.o.+", "grumb0t" + "ab1c" * 5000):
        assert any(w.startswith("grumbot") for w in restorer.words_in(token)), token
    assert restorer.spaced_words("you z o g", {"you", "z", "o", "g"}) == ["zog"]


def test_license_notices_with_small_changes():
    notices = [licenses.Notice(name, text, 0.8) for name, text in licenses.NOTICES]
    text = f"{PASSAGE}\nLicensed under the\n Apache License, version 2.0. {PASSAGE} Released under the MIT License. Released under the MIT License."
    assert [f[0] for f in licenses.find_licenses(text, notices)] == ["Apache-2.0", "MIT", "MIT"]
    long = licenses.NOTICES[8][1].replace("Software", "Program").replace("free of charge", "free")
    assert [f[0] for f in licenses.find_licenses(long, notices)] == ["MIT"]
    assert licenses.find_licenses("a license to read " + PASSAGE, notices) == []


@pytest.mark.parametrize("html, text", [
    ("", ""),
    ("<html><head><title>t</title><script>var a='<p>';</script></head><body><nav><a href=x>Home</a></nav>"
     "<article><h1>A &amp; B</h1><p><b>First\n line<br>next<p>x</article><footer>end</footer>", "A & B\n\nFirst line next\n\nx"),
    ("<main><p>Kept text.</p><div class='comments'><p>A reader says much about this and that.</p></div>"
     "<form><p>Name</p></form><!-- <p>no</p> --><p>More.</main><aside>Ad</aside>", "Kept text.\n\nMore."),
])
def test_main_text_of_pages(html, text):
    assert html_text.main_text(html, html_text.trained_tree()) == text


ARTICLE = ("<h1>A made-up title</h1><p>This is the first paragraph of a text with enough words to count.</p>"
           "<p>And a second one follows it, again long enough.</p>")


@pytest.mark.parametrize("page", [
    "<script>for(i=0;i<n;i++){if(a<b)x()}</script><article>%s</article>",
    "<script><!-- x</script><article>%s</article>",
    "<datalist><option value=1></datalist><article>%s</article>",
    "<div><select><option>1<option>2</div><article>%s</article>",
    "<form action=x><input><article>%s</article></form>",
    "<form action=x>%s</form>",
    "<div class='has-sidebar'>%s</div>",
    "<div class='page header-fixed'>%s</div>",
    "<div class=sidebar><p>About us</p></div><article>%s</article><div class=comments><article><p>A reader says much.</p></article></div>",
])
def test_articles_in_wrappers_and_after_odd_markup(page):
    assert html_text.main_text(page % ARTICLE, html_text.trained_tree()) == "\n\n".join(
        re.sub("<[^>]*>", "\n", ARTICLE).replace("\n\n", "\n").strip().split("\n"))


@pytest.mark.parametrize("part", ["<a b", "<a b=\"", "<div>", "<textarea>", "<!--", "<select>", "<a '\">", "<"])
def test_broken_markup_is_read_in_linear_time(part):
    started = time.monotonic()
    html_text.text_blocks(part * 20_000 + ">")
    assert time.monotonic() - started < 2


FOLDER_TYPES = {
    decontamination.contaminated_documents: "doc_id bigint, n_words bigint, n_hit bigint, n_items bigint, items_sha256 string, contaminated boolean",
    vector_search.nearest_vectors: "query_id bigint, rank int, vec_id bigint, score bigint",
    html_text.extracted_pages: "page_id bigint, url string, text string, n_chars bigint",
    toxicity.scored_documents: "doc_id bigint, held_out boolean, score double, predicted int",
    token_files.tokenized_documents: "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint",
    secrets.scanned_documents: "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string",
    sharding.shard_documents: "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint, grown_shard int",
}


@pytest.mark.parametrize("job", FOLDER_TYPES, ids=lambda job: job.__name__)
def test_columns_and_types_of_whole_tables(spark, job):
    found = job(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    columns = FOLDER_TYPES[job].split(", ")
    assert [" ".join(c) for c in found.dtypes][:len(columns)] == columns and found.count() > 0


def test_pipeline_keeps_clean_documents(spark, docs):
    import corpus_pipeline

    assert [name for name, _ in corpus_pipeline.STAGES] == ["toxicity", "near_duplicates", "decontamination", "secrets", "packing"]
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    kept = {r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, folder).collect()}
    assert kept == {0, 2, 3, 4, 5, 6, 9, 10, 11}
    assert corpus_pipeline.redact_secrets(spark, docs.drop("pos", "term", "shard"), folder).collect()[6].text == TEXTS[6]
