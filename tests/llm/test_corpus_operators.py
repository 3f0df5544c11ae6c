"""The corpus operators against brute force, exact round trips and held-out accuracy.

All texts in ``ODD`` and the toxic words are made up for these tests.
"""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter

import duckdb
import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from parcela.llm import exact_dedup, language, licences, mixing, neighbours, packing, quality, queries, simhash, token_store, toxicity
from parcela.llm.common import settle
from parcela.llm.components import smallest_reachable
from parcela.llm.tokens import TextEncoder

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, Size int, rate string"
LONG = " ".join(f"word{k % 97} number{k % 89}." for k in range(9000))
ODD = [
    (1, None, "en", "a"), (2, "", "en", "a"), (3, " \t\n", None, None), (4, LONG, "en", "b"), (5, LONG, "en", "b"),
    (6, LONG + " end", "en", "b"), (7, "One two three four.", "en", "b"), (7, "One two three four.", "en", "b"),
    (None, "One two three four.", "en", None), (None, None, None, None), (8, "one TWO three four.", "en", "é"),
    (9, "Straße É, <|endoftext|> it's  日本 \x1c x\r\ny ", None, "b"), (10, "Under the MIT License. CC BY-NC", "en", "c"),
]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, t, lang, s, None, "x", 1, "r") for i, t, lang, s in ODD]
    return settle(spark.createDataFrame(rows, SCHEMA).repartition(3), "odd-documents")


@pytest.fixture(scope="module")
def docs(spark, data_dir):
    return spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))


@pytest.mark.parametrize("name, end", [("word_bpe_49k.json", 1), ("byte_bpe_50k.json", 2)])
def test_encoder_equals_the_tokenizer(name, end):
    path = queries.tokenizer_path(name)
    own, plain = TextEncoder(path), Tokenizer.from_file(path)
    plain.encode_special_tokens = True
    texts = [t or "" for _, t, *_ in ODD] + [" a", "a ", "a\n b", "a\t\n b", "é́ ́a", "ΑΣ ΑΣ.", "we'll, I'd", "x\0 y", "a\n\nb", "µ ª × 12.5"]
    for text in texts * 2:
        assert np.frombuffer(own.encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_best_fit_keeps_every_capacity(rule):
    lengths = np.random.default_rng(1).integers(1, 78, 700)
    bins, offsets = packing.best_fit(lengths, np.array([100, 4, 6000.0]), rule)
    for k in range(bins.max() + 1):
        inside = np.flatnonzero(bins == k)
        inside = inside[np.argsort(offsets[inside])]
        assert (lengths[inside] ** 2).sum() <= 6000
        assert lengths[inside].sum() <= 100 and len(inside) <= 4
        assert offsets[inside].tolist() == np.cumsum([0, *lengths[inside][:-1]]).tolist()


def test_pieces_too_costly_are_refused():
    with pytest.raises(ValueError):
        packing.best_fit(np.array([80]), np.array([100, 4, 6000.0]))


def test_packing_round_trip(odd):
    path = queries.tokenizer_path("word_bpe_49k.json")
    packed = settle(packing.pack(packing.tokenized_pieces(odd, path, 1, 512, with_ids=True), 512), "packed")
    rows = packed.toPandas()
    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = True
    tokens = [np.array(plain.encode(t or "", add_special_tokens=False).ids + [1], "<u4") for _, t, *_ in ODD]
    want = Counter(zlib.crc32(ids[at : at + 512].tobytes()) for ids in tokens for at in range(0, len(ids), 512))
    assert Counter(rows["ids_crc32"]) == want
    assert len(packing.sequences(packed).where(F.size("token_ids") > 512).take(1)) == 0
    assert packing.sequences(packed).agg(F.sum(F.size("token_ids"))).first()[0] == rows["length"].sum()
    assert rows["sequence_id"].nunique() <= -(-rows["length"].sum() // 512) + 3


def test_exact_groups_match_sql(docs, odd):
    for frame in (docs, odd.where("doc_id IS NOT NULL")):
        documents = frame.select("doc_id", "text").toPandas()
        want = duckdb.sql(exact_dedup.DUPLICATE_GROUPS_SQL).fetchall()
        assert documents is not None and sorted(map(tuple, exact_dedup.duplicate_groups(frame).collect())) == sorted(want)


def test_one_row_of_each_text_stays(odd):
    left = exact_dedup.drop_duplicates(odd)
    assert left.columns == odd.columns
    assert Counter(r["text"] or "" for r in left.collect()) == Counter({t or "" for _, t, *_ in ODD})


def _fingerprint(text: str | None) -> str:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return f"{sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)):016x}"


def test_near_duplicates_match_brute_force(docs, odd):
    for frame in (docs, odd):
        texts = {r["doc_id"]: r["text"] for r in frame.collect() if r["doc_id"] is not None}
        found = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash.near_duplicates(frame).collect()}
        prints = {i: _fingerprint(t) for i, t in texts.items()}
        roots = {i: i for i in texts}
        ids, bits = sorted(texts), np.array([int(prints[i], 16) for i in sorted(texts)], "u8")
        for _ in range(20):
            for k, i in enumerate(ids):
                near = [ids[j] for j in np.flatnonzero(np.bitwise_count(bits ^ bits[k]) <= 3)]
                low = min(roots[j] for j in near)
                for j in near:
                    roots[j] = low
        assert {i: found[i] for i in ids} == {i: (prints[i], roots[i]) for i in ids}


def test_bit_sliced_comparison_and_tiles(spark, monkeypatch):
    rng = np.random.default_rng(3)
    base = rng.integers(0, 2**63, 40).astype("u8")
    prints = np.unique(np.concatenate([base, *[base ^ np.uint64((1 << a) | (1 << b)) for a, b in rng.integers(0, 63, (6, 2)).tolist()]]))
    labels = np.arange(len(prints))
    simhash.near_pairs(prints, 3, labels)
    for k, one in enumerate(prints):
        assert (labels[np.bitwise_count(prints ^ one) <= 3] == labels[k]).all()
    # A tiny tile size makes every post crowded; the components stay the same.
    monkeypatch.setattr(simhash, "TILE", 2)
    frame = spark.createDataFrame([(int(p.view("i8")), k) for k, p in enumerate(prints)], "bits long, node long")
    found = {r["node"]: r["root"] for r in smallest_reachable(simhash.near_links(frame)).collect()}
    assert [found.get(k, k) for k in range(len(prints))] == labels.tolist()


def test_mix_meets_targets(docs, odd):
    rows = mixing.mixing_plan(docs).toPandas()
    assert (rows["taken"] <= 3 * rows["size"]).all()
    for _, source in rows.groupby("source"):
        assert abs(source["taken"].sum() - source["target"].iloc[0]) <= 0.05 * source["target"].iloc[0]
    assert rows.groupby("source")["target"].first().sum() == pytest.approx(rows["size"].sum())
    first, again = (sorted(map(str, mixing.mix(odd).collect())) for _ in range(2))
    assert first == again and mixing.mix(odd).columns == odd.columns


def test_targets_stop_at_the_limit(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 500), ("c", 490), (None, 0)], "source string, size long")
    found = {r["source"]: r["target"] for r in mixing.source_targets(sizes).collect()}
    assert found == {"a": 30.0, "b": pytest.approx(970 * 2 / 3), "c": pytest.approx(970 / 3), None: 0.0}


def test_token_store_round_trip(odd):
    path, folder = queries.tokenizer_path("byte_bpe_50k.json"), corpus_pipeline.settle(odd, "x").inputFiles()[0].rsplit("/", 1)[0] + "-shards"
    catalog = token_store.write_store(odd, folder, path, 2, shard_documents=4)
    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = True
    start = 0
    rows = sorted(token_store.read_store(catalog).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in rows] == sorted((i for i, *_ in ODD), key=lambda i: (i is not None, i))
    texts = {i: t for i, t, *_ in ODD if i is not None}
    for row in rows:
        assert row["start"] == start
        start += row["n_tokens"]
        if row["doc_id"] is not None:
            ids = plain.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids + [2]
            assert (row["n_tokens"], row["ids_crc32"]) == (len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
    shard = token_store.Shard(catalog.where("doc_id = 10").first()["file"])
    assert shard.places(np.array([10, 123456789]))[1] == -1
    assert shard.ids(int(shard.places(np.array([10]))[0]))[-1] == 2


def test_perfect_hash_is_minimal():
    keys = np.random.default_rng(5).choice(10**12, 5000, replace=False)
    table = token_store.PerfectHash.build(keys)
    assert sorted(table.slots(keys)) == list(range(5000))


def test_neighbours(spark, data_dir):
    table = spark.read.parquet(os.path.join(data_dir, "sf0.1", "embeddings.parquet"))
    extra = [(20_000_001, None), (20_000_020, [0.0] * 64), (20_000_040, [float("nan")] * 64), (20_000_060, [None] * 64)]
    rows = table.select("vec_id", "embedding").union(spark.createDataFrame(extra, "vec_id long, embedding array<float>"))
    rows = rows.union(table.where("vec_id = 40").select(F.explode(F.sequence(F.lit(30_000_001), F.lit(30_000_030))), "embedding"))
    found = neighbours.nearest(rows, rows.where("vec_id % 20 = 0"), 20).toPandas()
    all_rows = rows.where("vec_id NOT BETWEEN 20000000 AND 20000099").toPandas()
    ids, matrix = all_rows["vec_id"].to_numpy(), np.vstack(all_rows["embedding"]).astype("f8")
    hits = 0
    for query, mine in found.groupby("query_id"):
        scores = matrix @ matrix[ids == query][0]
        order = [k for k in np.lexsort((ids, -scores.round(12))) if ids[k] != query][:20]
        hits += len(set(ids[order]) & set(mine["vec_id"]))
        assert mine.sort_values("rank")["score"].is_monotonic_decreasing and len(mine) == 20
    assert hits >= 0.9 * len(found)
    assert found[found["query_id"] == 40].sort_values("rank")["vec_id"].tolist() == list(range(30_000_001, 30_000_021))


def test_long_vectors_are_found(spark):
    rng = np.random.default_rng(8)
    for spread in (0.3, 1.0):
        matrix = rng.normal(size=(3000, 64)) * np.exp(rng.normal(0, spread, 3000))[:, None]
        rows = spark.createDataFrame(list(enumerate(matrix.tolist())), "vec_id long, embedding array<double>")
        found = neighbours.nearest(rows, rows.where("vec_id % 50 = 0"), 20).toPandas()
        products = matrix @ matrix[::50].T
        np.fill_diagonal(products[::50], -np.inf)
        wanted = {(50 * k, i) for k in range(60) for i in np.argsort(-products[:, k])[:20].tolist()}
        assert len(wanted & set(zip(found["query_id"], found["vec_id"]))) >= 0.9 * len(wanted)


def test_vectors_of_any_number_of_components_are_found(spark):
    rng = np.random.default_rng(9)
    few, many = rng.normal(size=(300, 8)), rng.normal(size=(4000, 384))
    rows = [(i, v.tolist()) for first, matrix in ((0, many), (10_000, few)) for i, v in enumerate(matrix, first)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(frame, frame.where("vec_id % 50 = 0"), 20).toPandas()
    for first, matrix in ((0, many), (10_000, few)):
        products = matrix @ matrix[::50].T
        np.fill_diagonal(products[::50], -np.inf)
        wanted = {(first + 50 * k, first + i) for k in range(products.shape[1]) for i in np.argsort(-products[:, k])[:20].tolist()}
        assert len(wanted & set(zip(found["query_id"], found["vec_id"]))) >= 0.95 * len(wanted)


def test_vectors_in_all_blocks_are_found(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_VECTORS", 300)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 20)
    matrix = np.random.default_rng(10).normal(size=(2000, 16))
    frame = spark.createDataFrame(list(enumerate(matrix.tolist())), "vec_id long, embedding array<double>")
    found = neighbours.nearest(frame, frame.where("vec_id % 20 = 0"), 20).toPandas()
    products = matrix @ matrix[::20].T
    np.fill_diagonal(products[::20], -np.inf)
    wanted = {(20 * k, i) for k in range(100) for i in np.argsort(-products[:, k])[:20].tolist()}
    assert len(found) == len(wanted) and len(wanted & set(zip(found["query_id"], found["vec_id"]))) >= 0.95 * len(wanted)


def test_licence_phrases_match_brute_force(docs, odd):
    scanner = licences.LicenceScanner()
    texts = [r["text"] or "" for r in docs.union(odd.select(docs.columns)).collect()] + ["under the under the mit license cc by nc cc by nc", "apache license version 2 0"]
    for text in texts:
        words = licences.words_of(text)
        want = sorted((k, k + len(p.split()), label) for p, label in licences.PHRASES.items() for k in range(len(words)) if words[k : k + len(p.split())] == p.split())
        assert sorted(scanner.scan(text)["phrases"]) == want


def test_matching_statistics_match_brute_force():
    templates = [("x", "a b c a b d"), ("y", "b c b c a"), ("z", "d a b")]
    scanner, rng = licences.LicenceScanner(templates, {}), np.random.default_rng(2)
    runs = {tuple(w[i:j]) for _, t in templates for w in [t.split()] for i in range(len(w)) for j in range(i + 1, len(w) + 1)}
    for _ in range(200):
        words = list(rng.choice(list("abcdq"), 12))
        want = {k: max(n for n in range(1, k + 2) if tuple(words[k + 1 - n : k + 1]) in runs) for k in range(12) if words[k] != "q"}
        assert {place: length for place, _, length in scanner.statistics(words)} == want


def test_licence_templates_are_covered():
    scanner = licences.LicenceScanner()
    for label, text in licences.TEMPLATES:
        assert label in {span[2] for span in scanner.scan("Some words before. " + text + " And after.")["spans"]}
    assert scanner.scan("the license of this work is under the table")["spans"] == []


def _licences(text: str) -> set[str]:
    return {span[2] for span in licences.LicenceScanner().scan("Some words before. " + text + " And after.")["spans"]}


def test_only_the_named_licence_labels_a_notice():
    work, program = "This work is licensed under a Creative Commons {} License.", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by the Free Software Foundation."
    assert _licences(work.format("Attribution-NonCommercial 4.0 International")) == {"cc-by-nc"}
    assert _licences(work.format("Attribution-NoDerivs 3.0 Unported")) == {"cc-by-nd"}
    assert _licences(work.format("Attribution 4.0 International")) == {"cc-by"}
    assert [_licences(program.format(name)) for name in ("General", "Affero General", "Lesser General")] == [{"gpl"}, {"agpl"}, {"lgpl"}]


def test_a_phrase_inside_a_notice_keeps_its_label():
    scanner = licences.LicenceScanner()
    assert scanner.scan("Licensed under CC BY-NC-ND 4.0.")["labels"] == ["cc-by-nc", "cc-by-nc-nd"]
    assert scanner.scan("Use it under the MIT License")["labels"] == ["mit"]


def test_licence_texts_and_their_parts_are_found():
    scanner = licences.LicenceScanner()
    for label, text in licences.licence_texts():
        assert [span[2] for span in scanner.scan(text)["spans"]] == [label]
        # A part that licences share is labelled with all of them.
        words = text.split()
        assert label in {span[2] for span in scanner.scan(" ".join(words[len(words) // 2 :][:60]))["spans"]}
        # A few words changed here and there do not hide the text.
        changed = " ".join("changed" if k % 40 == 39 else word for k, word in enumerate(words))
        assert {span[2] for span in scanner.scan(changed)["spans"]} == {label}


def test_toxicity_finds_documents_and_sentences(spark, odd):
    rng = np.random.default_rng(4)
    clean = ["river", "stone", "cloud", "garden", "window", "paper"]
    rows = []
    for k in range(400):
        sentences = [" ".join(rng.choice(clean, 5)) + "." for _ in range(6)]
        if k % 4 == 0:
            sentences[k % 6] = f"You {['grobble', 'snarkwit'][k % 8 // 4]} stone."
        rows.append((k, " ".join(sentences), int(k % 4 == 0)))
    table = settle(spark.createDataFrame(rows, "doc_id long, text string, toxic int"), "made-up")
    model = toxicity.train(table, table.where("doc_id < 300"))
    for row in toxicity.score_documents(table, model).where("doc_id >= 300").collect():
        assert row["predicted"] == int(row["doc_id"] % 4 == 0)
        assert all("grobble" in s["text"] or "snarkwit" in s["text"] for s in row["sentences"])
        assert len(row["sentences"]) == row["predicted"]
    assert toxicity.drop_toxic(odd, model).count() == len(ODD)
    assert toxicity.score_documents(odd, toxicity.train(odd, table.limit(0))).where("predicted = 1").count() == 0


def test_held_out_accuracy(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    labels = spark.read.parquet(os.path.join(root, "labels.parquet"))
    right = lambda found, label: found.where("held_out").join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0]
    assert right(queries.toxic_documents(spark, root), "toxic") > 0.95
    assert right(queries.document_quality(spark, root), "quality") > 0.97
    docs = spark.read.parquet(os.path.join(root, "documents.parquet")).select("doc_id", "lang")
    found = queries.document_languages(spark, root).where("held_out").join(docs, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_a_rare_language_is_accepted(spark):
    # Made-up texts: few common words, and seven texts of many signs that each need more nats.
    rng = np.random.default_rng(6)
    rows = [(k, " ".join(rng.choice(["river", "stone", "cloud", "garden"], 20)), "en") for k in range(2000)]
    rows += [(k, "".join(map(chr, rng.integers(0x4E00, 0x4E80, 60))), "zh") for k in range(2000, 2007)]
    table = settle(spark.createDataFrame(rows, "doc_id long, text string, lang string"), "rare-language")
    model = language.train(table)
    found = language.identify(table, model).toPandas()
    rare = found[found["doc_id"] >= 2000]
    assert set(rare["lang_pred"]) == {"zh"} and rare["accepted"].all()
    assert 0.98 < found["accepted"].mean()
    odd_one = spark.createDataFrame([(1, "qxzj wvkq zzxq jjqw")], "doc_id long, text string")
    assert not language.identify(odd_one, model).first()["accepted"]


def test_classifiers_without_labels(odd):
    none = odd.select("doc_id", F.lit(1).alias("quality")).limit(0)
    assert {r["score"] for r in quality.score_documents(odd, quality.train(odd, none)).collect()} == {0.5}
    model = language.train(odd.limit(0))
    assert {r["lang_pred"] for r in language.identify(odd, model).collect()} == {"und"}
    known = {r["doc_id"]: r["lang_pred"] for r in language.identify(odd, language.train(odd)).collect()}
    assert (known[1], known[2], known[3], known[7]) == ("und", "und", "und", "en")


def test_empty_tables(spark, odd, tmp_path_factory):
    nothing = odd.limit(0)
    path = queries.tokenizer_path("byte_bpe_50k.json")
    folder = str(tmp_path_factory.mktemp("shards"))
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    for frame in (
        queries.pack_texts(nothing), exact_dedup.drop_duplicates(nothing), simhash.drop_near_duplicates(nothing), mixing.mix(nothing),
        mixing.mixing_plan(nothing), licences.scan_licences(nothing), neighbours.nearest(vectors, vectors, 3),
        token_store.read_store(token_store.write_store(nothing, folder, path, 2)),
    ):
        assert frame.count() == 0


def test_stages_take_odd_rows_and_keep_the_columns(spark, odd, data_dir):
    frame = odd
    for name, stage in corpus_pipeline.STAGES:
        frame = settle(stage(spark, frame, os.path.join(data_dir, "sf0.001")), name.replace(" ", "-"))
        assert name == corpus_pipeline.STAGES[-1][0] or frame.columns == odd.columns
    # Of the long texts 4, 5 and 6, the equal ones leave 5 and the near ones 5 again.
    assert {4, 5, 6} & {r["doc_id"] for r in frame.collect()} == {5}
