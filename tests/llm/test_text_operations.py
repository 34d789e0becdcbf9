"""The text operations on small tables with odd rows, against brute force, libraries or exact results."""

import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from barsmith.llm import (compression_quality, host_quality, language_bloom, line_dedup, near_duplicates,
                          piece_encoding, token_files, toxicity_neighbours, vector_packing, vector_search)
from barsmith.llm.byte_tokens import ByteTokenizer, default_tokenizer
from barsmith.llm.shared import read
from barsmith.sources.tables import new_table_path

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau phi".split()
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, score double, `_rank` int"


def invented(seed: int, words: int) -> str:
    """Made-up text."""
    return " ".join(np.random.default_rng(seed).choice(WORDS, words))


ODD_TEXTS = [None, "", " ", "\n\n", "a", "a  b ", "  a", "x\n y\t z  ", "'s don't 12 ½!! é漢字 \U0001F600", "<s> <|endoftext|> a<|endoftext|> b<|endoftext|><|endoftext|>c <|endoftext",
             "▁a ▁", invented(1, 40), invented(1, 40), invented(2, 60_000), "a b c " * 500]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i if i != 3 else None, t, None, None if i % 4 == 0 else "site", None, 1.0, 2) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame([*rows, rows[-1]], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_byte_ids_equal_the_library():
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(default_tokenizer())
    ids, at = ByteTokenizer(default_tokenizer()).encode(pa.array(ODD_TEXTS))
    for i, text in enumerate(ODD_TEXTS):
        assert ids[at[i]:at[i + 1]].tolist() == library.encode(text or "", add_special_tokens=False).ids


def test_pieces_equal_the_library_and_spans_tile_the_text():
    encoder = piece_encoding.PieceEncoder(default_tokenizer(piece_encoding.FILE_NAME))
    ids, starts, ends, at = encoder.encode_with_spans(pa.array(ODD_TEXTS))
    for i, text in enumerate(ODD_TEXTS):
        here = slice(at[i], at[i + 1])
        assert ids[here].tolist() == encoder.library.encode(text or "", add_bos=True, add_eos=True)
        source = (text or "").encode()
        assert b"".join(source[a:b] for a, b in zip(starts[here], ends[here])) == source


def test_compiled_character_map_normalises_like_the_library():
    from sentencepiece import SentencePieceNormalizer, sentencepiece_model_pb2

    library, model = SentencePieceNormalizer(rule_name="nmt_nfkc"), sentencepiece_model_pb2.ModelProto()
    model.ParseFromString(library.serialized_model_proto())
    spec = model.normalizer_spec
    own = piece_encoding.Normaliser(piece_encoding.read_character_map(spec.precompiled_charsmap),
                                    spec.add_dummy_prefix, spec.remove_extra_whitespaces)
    for text in ["ｈｅｌｌｏ  ①㌔", " ½ ﬁ é ", "", "　", "한국어 ａ\tb"]:
        assert own.normalise(text)[0].replace("▁", " ") == library.normalize(text).replace("▁", " ")


def test_token_files_round_trip(spark, odd, empty):
    path = new_table_path(spark, "test_tokens")
    token_files.write_token_files(odd, path, default_tokenizer())
    rows = token_files.read_token_files(spark, path).orderBy("start").collect()
    assert len(rows) == odd.count() and rows[0].doc_id is None
    assert [r.start for r in rows] == np.cumsum([0, *(r.n_tokens for r in rows)])[:-1].tolist()
    assert all(r.token_ids[-1] == 2 and len(r.token_ids) == r.n_tokens for r in rows)
    path = new_table_path(spark, "test_tokens")
    token_files.write_token_files(empty, path, default_tokenizer())
    assert token_files.read_token_files(spark, path).count() == 0


def test_packing_keeps_limits_and_every_id(spark, odd, empty):
    examples = [(i, np.random.default_rng(i).integers(0, 9999, n).tolist(), p)
                for i, (n, p) in enumerate([(5000, 100), (0, 0), (1, 0), (700, 650), *[(30, 10)] * 200, (300, 0)])]
    limits = vector_packing.Limits(tokens=1024, segments=16, loss_tokens=600)
    df = spark.createDataFrame(examples, "doc_id bigint, token_ids array<int>, prompt_tokens int")
    pieces = vector_packing.pack_examples(df, limits).toPandas().sort_values(["doc_id", "start"])
    for i, ids, _ in examples:
        assert [x for part in pieces[pieces.doc_id == i].ids for x in part] == ids
    prompts = pieces.doc_id.map({i: p for i, _, p in examples})
    loss = (pieces.start + pieces.length - np.maximum(pieces.start, prompts)).clip(lower=0)
    by = pieces.assign(loss=loss).groupby("sequence_id")
    assert by.length.sum().max() <= 1024 and by.size().max() <= 16 and by.loss.sum().max() <= 600
    assert vector_packing.pack_documents(odd, default_tokenizer()).agg(F.sum("length")).first()[0] > 60_000
    assert vector_packing.pack_documents(empty, default_tokenizer()).count() == 0


def test_short_documents_fill_their_sequences(spark):
    short = spark.range(5000).select(F.col("id").alias("doc_id"), F.lit("one two three four five six seven eight nine").alias("text"))
    sizes = vector_packing.pack_documents(short.coalesce(1), default_tokenizer()).groupBy("sequence_id").agg(
        F.sum("length").alias("n")).collect()
    space = sum(r.n if r.n & (r.n - 1) == 0 else 2048 for r in sizes)
    assert sum(r.n for r in sizes) == 50_000 and 50_000 / space >= 0.95


def shingles(text, n=5):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def test_near_duplicates_match_brute_force(spark, odd, empty):
    texts = {}
    for group in range(12):
        words = invented(group, 120).split()
        for copy in range(5):
            changed = list(words)
            for place in np.random.default_rng(100 * group + copy).integers(0, 120, copy):
                changed[place] = f"new{copy}"
            texts[100 * group + copy] = " ".join(changed)
    parent = {i: i for i in texts}
    find = lambda i: i if parent[i] == i else find(parent[i])
    sets = {i: shingles(t) for i, t in texts.items()}
    for i in texts:
        for j in texts:
            if i < j and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                parent[b] = a
    found = near_duplicates.near_duplicate_components(spark.createDataFrame(list(texts.items()), "doc_id bigint, text string"))
    assert {r.doc_id: r.component_id for r in found.collect()} == {i: find(i) for i in texts}
    rows = near_duplicates.near_duplicate_components(odd).collect()
    assert len(rows) == odd.count()
    by_id = {r.doc_id: r for r in rows}
    assert by_id[12].component_id == 11 and by_id[0].component_id == 0 and by_id[None].component_id is None
    assert near_duplicates.near_duplicate_components(empty).count() == 0


def test_crowded_buckets_compare_all_similar_texts(spark):
    texts = {}
    for i in range(100):
        words = [f"w{i}x{j}" for j in range(200)]
        texts[2 * i] = " ".join(words)
        texts[2 * i + 1] = " ".join(words[:182] + [f"new{j}" for j in range(18)])
    documents = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    nodes = near_duplicates.signatures(documents, 5).withColumnRenamed("doc_id", "id")
    keys = nodes.select(F.lit(1).cast("bigint").alias("key"), "id", "n_shingles", F.lit(1).alias("central"))
    keys = keys.withColumn("component", F.col("id"))
    found = near_duplicates.remaining_links(documents, keys, keys.select("id", "component").limit(0), nodes, 5, 80)
    assert {tuple(sorted(r)) for r in found.collect()} == {(2 * i, 2 * i + 1) for i in range(100)}


def test_site_lines(spark, odd, empty):
    pages = [(i, f"Menu\nown {i}\n{'rare' if i < 4 else 'x' + str(i)}", "a") for i in range(300)]
    pages += [(1000 + i, "Menu\n only here", "b") for i in range(3)]
    rows = {r.doc_id: r for r in line_dedup.drop_boilerplate(
        spark.createDataFrame(pages, "doc_id bigint, text string, source string")).collect()}
    assert rows[0].text == "own 0\nrare" and rows[0].n_lines_dropped == 1
    assert rows[1000].text == "Menu\n only here"
    out = line_dedup.drop_boilerplate(odd)
    assert out.columns == [*odd.columns, "n_lines_dropped"] and out.count() == odd.count()
    assert line_dedup.drop_boilerplate(empty).count() == 0


def test_copies_of_a_page_keep_their_lines(spark):
    copied = "Menu\nfirst line of the copied text\nits second line"
    pages = [(i, copied if i % 3 == 0 else f"Menu\nown {i}", f"site{i % 2}") for i in range(300)]
    rows = line_dedup.drop_boilerplate(spark.createDataFrame(pages, "doc_id bigint, text string, source string")).collect()
    assert {r.text for r in rows if r.doc_id % 3 == 0} == {copied.removeprefix("Menu\n")}
    assert all(r.text == f"own {r.doc_id}" for r in rows if r.doc_id % 3)


def test_more_languages_than_bits_in_a_word(spark):
    # Made-up languages, each with words of its own.
    words = {f"l{n}": ["".join(np.random.default_rng([n, w]).choice(list("abcdefghijklmnop"), 7)) for w in range(20)] for n in range(70)}
    rows = [(10 * n + i, " ".join(np.random.default_rng(i).permutation(own)), lang)
            for n, (lang, own) in enumerate(words.items()) for i in range(10)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    found = language_bloom.identify_languages(documents, language_bloom.learn_languages(documents), "found")
    assert found.filter("found != lang").count() == 0


def test_long_lines_need_fewer_pages(spark):
    passage, notice = invented(1, 60), "Released under the terms of the Example License, version 3."
    shared = [invented(10 + i, 30) for i in range(6)]
    pages = [(i, f"{invented(1000 + i, 40)}\n{'seldom' if i < 6 else i}", "a") for i in range(600)]
    pages += [(1000 + i, f"{invented(3000 + i, 80)}\n{passage}\n{notice}", "a") for i in range(4)]
    # Near copies: the same lines but for a short last one.
    pages += [(2000 + i, "\n".join([*shared, f"copy {i}"]), "a") for i in range(8)]
    rows = line_dedup.drop_boilerplate(spark.createDataFrame(pages, "doc_id bigint, text string, source string")).collect()
    assert {r.doc_id: r.n_lines_dropped for r in rows if r.n_lines_dropped} == {1000 + i: 2 for i in range(4)}


def test_a_quotation_on_few_pages_of_a_large_site_stays(spark):
    quotation = invented(1, 30)
    pages = [(i, f"{invented(100 + i, 12)}\n{quotation if i < 3 else i}", "a") for i in range(5000)]
    rows = line_dedup.drop_boilerplate(spark.createDataFrame(pages, "doc_id bigint, text string, source string"))
    assert rows.filter("n_lines_dropped > 0").count() == 0


def test_equal_hosts_are_all_kept_and_bad_ones_rejected(spark):
    # Made-up verdicts: every host fails at the same rate of 20 %, one of them holding a third of all rows.
    failed = np.random.default_rng(3).random(30_000) < 0.2
    rows = [(f"host{i // 4}" if i < 20_000 else "large", bool(f)) for i, f in enumerate(failed)]
    equal = host_quality.host_verdicts(spark.createDataFrame(rows, "host string, failed boolean"))
    assert equal.filter("NOT host_kept").count() == 0
    # Half of the hosts fail at 5 %, half at 95 %.
    rows = [(f"host{h}", bool(f)) for h in range(200)
            for f in np.random.default_rng(h).random(20) < (0.05 if h % 2 else 0.95)]
    for row in host_quality.host_verdicts(spark.createDataFrame(rows, "host string, failed boolean")).collect():
        assert row.host_kept == (int(row.host[4:]) % 2 == 1)


def test_repeated_words_and_host_verdicts(spark, odd, empty):
    def covered(text):
        words, at, places = re.findall(r"[^\x20\x09-\x0D]+", text or ""), {}, set()
        for i in range(len(words) - 7):
            at.setdefault(tuple(words[i:i + 8]), []).append(i)
        for starts in at.values():
            if len(starts) > 1:
                places.update(p for s in starts for p in range(s, s + 8))
        return len(places)

    got = {r.doc_id: r for r in host_quality.judge_documents(odd).collect()}
    for i, text in enumerate(ODD_TEXTS):
        if i != 3:
            assert got[i].n_repeat_words == covered(text)
    rows = [(i, invented(i, 50) if i % 10 == 0 else "short", "bad") for i in range(200)]
    rows += [(1000 + i, invented(i, 50), f"good{i % 4}") for i in range(200)] + [(5000, invented(7, 50), "new"), (5001, "short", "new")]
    kept = {r.doc_id: r.kept for r in host_quality.judge_documents(
        spark.createDataFrame(rows, "doc_id bigint, text string, source string")).collect()}
    assert not kept[0] and kept[1000] and kept[5000] and not kept[5001]
    assert host_quality.judge_documents(empty).count() == 0


def test_neighbours_match_brute_force(spark):
    vectors = np.random.default_rng(5).normal(size=(400, 12)).astype(np.float32)
    vectors[7] = vectors[9]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(900, None), (901, [0.0] * 12), (902, [float("nan")] * 12), (903, [None] * 12), (904, []), (905, [1.0, 2.0])]
    df = spark.createDataFrame(rows, "id bigint, vector array<float>")
    found = {}
    for r in vector_search.nearest_neighbours(df, F.col("id") % 5 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.neighbour_id)
    exact = vectors.astype(float)
    for q in range(0, 400, 5):
        distance = np.sqrt(((exact - exact[q]) ** 2).sum(1))
        assert found[q] == [i for _, i in sorted(zip(distance.tolist(), range(400))) if i != q][:10]
    assert found.keys() == set(range(0, 400, 5))
    assert vector_search.nearest_neighbours(df.limit(0), F.col("id") % 5 == 0).count() == 0


def test_index_finds_the_exact_nearest_examples():
    texts = [invented(i, 6 + i % 9) for i in range(300)] + ["", invented(5, 11), "unknown"]
    terms = {w: i for i, w in enumerate(WORDS)}
    weights = np.linspace(1, 3, len(WORDS))
    index = toxicity_neighbours.NeighbourIndex.build(terms, weights, texts, np.zeros(len(texts)), np.arange(len(texts)))
    plain = np.array([[(1 + np.log(t.split().count(w))) * weights[terms[w]] if w in t.split() else 0 for w in WORDS]
                      for t in texts])
    plain /= np.maximum(np.linalg.norm(plain, axis=1, keepdims=True), 1e-12)
    for query in range(40):
        used = np.flatnonzero(plain[query])
        numbers, cosines = index.nearest(used, plain[query, used], 15)
        assert np.allclose(cosines, np.sort(plain @ plain[query])[::-1][:15])
        assert np.allclose(plain[index.example_ids[numbers]] @ plain[query], cosines)


def test_every_term_of_the_examples_is_indexed():
    texts, toxic = ["one word", "another word", "third thing"], np.array([1, 0, 0])
    assert toxicity_neighbours.term_weights(texts, toxic).keys() == {
        "one", "word", "another", "anot*", "third", "thir*", "thing", "thin*"}


@pytest.mark.parametrize("name", ["quality", "toxic", "language"])
def test_held_out_accuracy_and_odd_rows(spark, tables_in, odd, empty, name):
    tables = tables_in("sf0.01")
    documents, labels = read(spark, tables, "documents"), read(spark, tables, "labels")
    if name == "language":
        filters = language_bloom.learn_languages(documents)
        score = lambda df: language_bloom.identify_languages(df, filters, "found", "score")
        rows = score(documents).collect()
        right = [r.found == r.lang for r in rows if zlib.crc32(str(r.doc_id).encode()) % 4 == 2]
        assert np.mean(right) > 0.97
        assert {r.doc_id: r.found for r in score(odd).collect()}[0] == "und"
    else:
        module = {"quality": compression_quality, "toxic": toxicity_neighbours}[name]
        learn = {"quality": "learn_quality", "toxic": "learn_toxicity"}[name]
        apply = {"quality": "score_quality", "toxic": "score_toxicity"}[name]
        model = getattr(module, learn)(documents, labels)
        score = lambda df: getattr(module, apply)(df, model, "score")
        rows = [r for r in score(documents).join(labels, "doc_id").collect() if zlib.crc32(str(r.doc_id).encode()) % 4 == 2]
        positive = [r.score for r in rows if r[name] == 1]
        negative = [r.score for r in rows if r[name] == 0]
        assert np.mean([(p > n) + (p == n) / 2 for p in positive for n in negative]) > 0.8
        unlabelled = getattr(module, learn)(documents, labels.limit(0))
        assert 0 <= getattr(module, apply)(odd, unlabelled, "score").agg(F.max("score")).first()[0] <= 1
    assert score(odd).count() == odd.count() and 0 <= score(odd).agg(F.min("score")).first()[0]
    assert score(empty).count() == 0
