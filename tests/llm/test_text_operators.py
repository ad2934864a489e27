"""The text operators against brute force, on small rows made up for the tests."""

import os
import pickle
import random
import re
import zlib
from collections import Counter
from importlib import resources

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesward.llm import language_model, quality
from salesward.llm.coder import decode, encode
from salesward.llm.decontamination import _prepare, find_benchmark_items
from salesward.llm.embedding_copies import near_embeddings
from salesward.llm.graph import connected_components
from salesward.llm.language_model import score_texts
from salesward.llm.licenses import find_licenses
from salesward.llm.mixing import mix_sources
from salesward.llm.near_copies import _tiles, near_copies
from salesward.llm.personal_data import find_personal_data, span_list
from salesward.llm.quality import score_quality, train_quality
from salesward.llm.token_counts import count_tokens
from salesward.llm.token_files import read_token_files, token_folder, write_token_files

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", " \n", "x", "Some words, said twice.", "Some words, said twice.", "é 日本 🙂 \x00", "a" * 30_000, "to be " * 9_000]


def prose(seed: int, count: int, words: int = 4000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(words)}" for _ in range(count))


def documents(spark, texts, sources=None):
    """Documents with extra columns whose names the operators use themselves."""
    rows = [(i, t, sources[i] if sources else "s", 1, "n") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, part int, label string")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_token_counts_equal_the_library(spark):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=tokenizer("piece_bpe_32k.model"))
    rng = random.Random(1)
    texts = ODD + ["".join(rng.choice("abceh nts▁  é日\n.0🙂AB") for _ in range(rng.randrange(900))) for _ in range(300)]
    runs = ["a", "é", "日", "▁", "\n", "=" * 700, *[" " * n for n in (1, 17, 511, 512, 900)]]
    texts += ["".join(rng.choice(runs) for _ in range(60)) for _ in range(40)]
    texts += [" " * 1_000_000, "=" * 300_000, "xyz" * 100_000, "".join(chr(rng.randrange(0x4E00, 0x5200)) for _ in range(300_000))]
    got = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in count_tokens(documents(spark, texts), tokenizer("piece_bpe_32k.model")).collect()}
    tokens = [len(library.encode(t or "")) for t in texts]
    assert got == {i: (len((t or "").encode()), n, n > 4096) for i, (t, n) in enumerate(zip(texts, tokens))}


@pytest.mark.parametrize("count", [0, 1, 1500, 40_000])
def test_coder_round_trip(count):
    ids = np.random.default_rng(count).zipf(1.3, count) % 60_000
    data, sizes, checks = encode(ids)
    assert (decode(data, sizes, checks, count) == ids).all()
    if count > 1:
        with pytest.raises(ValueError):
            decode(data, sizes, checks + 1, count)


def test_token_files_return_the_ids(spark):
    from tokenizers import Tokenizer

    library, path = Tokenizer.from_file(tokenizer("byte_bpe_50k.json")), token_folder(spark)
    texts = ODD + ["It's <|endoftext|> 'll", "12²  x\t\n y_z"]
    write_token_files(documents(spark, texts), path, tokenizer("byte_bpe_50k.json"))
    rows, start = sorted(read_token_files(spark, path).collect()), 0
    for row, text in zip(rows, texts, strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert (row.start, row.ids, row.ids_crc32) == (start, ids, zlib.crc32(np.array(ids, "<u4")))
        start += len(ids)


def test_components(spark):
    rng = random.Random(2)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(160)] + [(i, i + 1) for i in range(500, 530)] + [(None, 3)]
    got = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    label = {n: n for e in edges if None not in e for n in e}
    for _ in label:
        for a, b in edges[:-1]:
            label[a] = label[b] = min(label[a], label[b])
    assert {n: got.get(n, n) for n in label} == label


def test_near_copies_equal_all_pairs(spark):
    rng, texts = random.Random(3), list(ODD)
    for seed, size in enumerate([9, 14, 40, 70, 200, 600] * 3):
        words = prose(seed, size).split()
        for _ in range(5):
            changed = list(words)
            for _ in range(rng.randrange(1 + size // 60)):
                changed[rng.randrange(size)] = "new"
            texts.append(" ".join(changed[: size - rng.randrange(2)]))
    words = [WORD.findall((t or "").lower()) for t in texts]
    sets = [{tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set() for w in words]
    label = list(range(len(texts)))
    for _ in range(5):
        for i, a in enumerate(sets):
            for j in range(i):
                if a and 100 * len(a & sets[j]) >= 85 * len(a | sets[j]):
                    label[i] = label[j] = min(label[i], label[j])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies(documents(spark, texts), 0.85).collect()}
    assert got == {i: (len(s), label[i]) for i, s in enumerate(sets)}


@pytest.mark.parametrize(("others", "most"), [(15, 2), (130, 12)])
def test_large_groups_of_candidates_are_dealt_out(spark, others, most):
    """All rows of different labels meet in a small group; the many of one label are not repeated for each other."""
    rows = [("g", 400, i, 0 if i >= others else i + 1) for i in range(400)] + [("h", 2, 1, 1), ("h", 2, 2, 2)]
    groups = spark.createDataFrame([(zlib.crc32(g.encode()), n, i, label) for g, n, i, label in rows], "group_key long, n long, doc_id long, label long")
    tiles = {}
    for r in _tiles(groups, 40).collect():
        tiles.setdefault(r.group_key, []).append((r.doc_id, r.label))
    met = {(a, b) for members in tiles.values() for a, x in members for b, y in members if x != y}
    assert met == {(a, b) for a in range(400) for b in range(400) if a != b and min(a, b) < others}
    assert max(map(len, tiles.values())) < 80 and sum(map(len, tiles.values())) < most * len(rows)


def test_near_embeddings_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr("salesward.llm.embedding_copies.GROUP_ROWS", 20)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(30, 32))
    vectors = np.concatenate([centres, centres[:10].repeat(8, 0) + rng.normal(size=(80, 32)) * 0.1, centres[:1].repeat(60, 0)])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 32), (902, [float("nan")] * 32), (903, []), (904, [None] * 32)]
    rows += [(910, [1.0, 2.0]), (911, [1.0, 2.1]), (912, [-2.0, 1.0]), (913, [3.0]), (914, [1.0, 2.0])]
    found = near_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    got = {r.vec_id: r.n_links for r in found}
    assert len(found) == len(rows) and [(got[r.vec_id], r.component_id) for r in sorted(found)[-5:]] == [(2, 910), (2, 910), (0, 912), (0, 913), (2, 910)]
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    links = (unit @ unit.T >= 0.95).sum(1) - 1
    assert all(got[i] == 0 for i in range(900, 905))
    assert sum(got[i] for i in range(len(vectors))) >= 0.98 * links.sum() and all(got[i] <= n for i, n in enumerate(links))


def test_prepared_benchmark_is_about_as_small_as_its_text():
    """Every task gets a copy of it."""
    items = [(i, prose(i, 40)) for i in range(100)]
    assert len(pickle.dumps(_prepare(items))) < 10 * sum(len(text) for _, text in items)


def test_benchmark_items_are_found(spark):
    items = [prose(100 + i, 15 + 3 * i) for i in range(8)] + ["two words", "", None]
    changed = items[7].split()
    changed[1] = "other"
    texts = ODD + [prose(50, 300), f"{prose(51, 80)} {items[2].upper()} {prose(52, 10)}", " ".join(changed), "two words", f"{prose(53, 9)} two words"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in find_benchmark_items(documents(spark, texts), benchmark).collect()}
    assert got == {(len(ODD) + 1, 2), (len(ODD) + 2, 7), (len(ODD) + 3, 8)}


def test_mix_reaches_its_targets(spark):
    texts, sources = ODD + [prose(i, 20 + i % 50) for i in range(900)], [None] * len(ODD) + [f"s{i * i % 3}" for i in range(900)]
    frame = documents(spark, texts, sources)
    rows = mix_sources(frame).collect()
    assert sorted(rows, key=lambda r: r.doc_id) == sorted(mix_sources(frame.repartition(7)).collect(), key=lambda r: r.doc_id)
    total = sum(len(WORD.findall(t or "")) for t in texts)
    targets = {r.source: (r.target, r.source_size) for r in rows}
    assert abs(sum(t for t, _ in targets.values()) - 1.5 * total) < 1e-6 * total
    for source, (target, size) in targets.items():
        taken = sum(r.copies * r.size for r in rows if r.source == source)
        assert target <= 2 * size and abs(taken - target) <= max(r.size for r in rows if r.source == source)


def test_mixed_rows_with_null_and_repeated_ids_count_one_by_one(spark):
    from corpus_pipeline import mix_to_weights

    rows = [(None if i % 2 else i % 4, prose(i, 10 + i), "s") for i in range(40)]
    mixed = mix_to_weights(spark, spark.createDataFrame(rows, "doc_id long, text string, source string"), "").collect()
    copies = Counter(r.text for r in mixed)
    assert set(copies) == {text for _, text, _ in rows} and set(copies.values()) == {1, 2}


def test_quality_on_held_out_texts(spark):
    texts = [prose(i, 150) if i % 2 else " ".join(w.upper() + "!!" for w in prose(i, 150).split()) for i in range(240)] + ODD
    frame = documents(spark, texts)
    labels = spark.createDataFrame([(i, i % 2) for i in range(160)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in score_quality(frame, train_quality(frame, labels)).collect()}
    assert len(scores) == len(texts) and all(0 <= s <= 1 for s in scores.values())
    assert sum((scores[i] >= 0.5) == i % 2 for i in range(160, 240)) >= 76
    assert {r.score for r in score_quality(frame, train_quality(frame, labels.limit(0))).collect()} == {0.5}


def test_quality_filters_stand_at_every_byte(spark):
    filters = np.zeros((quality.WIDTH, 256, quality.FILTERS), np.float32)
    for k, byte in enumerate(b"filter"):
        filters[k, byte] = 1
    hidden, out = np.ones((quality.FILTERS, quality.HIDDEN)) / 100, np.append(np.ones(quality.HIDDEN) / 100, 0)
    model = quality.QualityModel(filters, hidden, np.zeros(quality.HIDDEN), out, np.array([1.0, 0, 0]))
    even, odd, without = (r.score for r in score_quality(documents(spark, ["filter", ".filter", "......"]), model).orderBy("doc_id").collect())
    assert even == odd > without


def test_language_model_counts(spark):
    texts = ODD + [prose(i % 40, 60, 300) for i in range(120)]
    scored = {r.doc_id: r for r in score_texts(documents(spark, texts), F.col("doc_id") % 4 != 1).collect()}
    tokens = [[*WORD.findall((t or "").lower()), "\n"] for t in texts]
    counts: dict = {}
    for i, words in enumerate(tokens):
        for w in words if i % 4 != 1 else []:
            counts[w] = counts.get(w, 0) + 1
    total = sum(counts.values())
    for i, words in enumerate(tokens):
        base = sum(np.log10((counts.get(w, 0) + 1) / (total + len(counts) + 1)) for w in words)
        assert (scored[i].n_tokens, scored[i].n_known, scored[i].train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert abs(scored[i].base_score - base) < 1e-6 * max(1, -base)
    assert sum(r.score for r in scored.values()) > sum(r.base_score for r in scored.values())


def test_language_model_knows_pairs_that_occur_once(spark):
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(words), " ".join(words[100:200]), " ".join(words[199:99:-1])]
    _, seen, unseen = (r.score for r in score_texts(documents(spark, texts), F.col("doc_id") == 0).orderBy("doc_id").collect())
    assert seen > unseen + 50


@pytest.mark.parametrize("frequent", [400_000, 20])
def test_language_model_scores_words_by_their_own_counts(spark, monkeypatch, frequent):
    monkeypatch.setattr(language_model, "FREQUENT_WORDS", frequent)
    rng = random.Random(5)
    texts = [" ".join(f"w{int(rng.paretovariate(0.6)) % 3000}" for _ in range(300)) for _ in range(40)]
    tokens = [["", *t.split(), ""] for t in texts]
    words, pairs = Counter(w for t in tokens[:20] for w in t[1:]), Counter(p for t in tokens[:20] for p in zip(t, t[1:]))
    middle = lambda n: (3 * 2 ** (n.bit_length() - 1) - 1) / 2 if n else 0
    mass = sum(middle(n) for n in words.values()) + len(words) + 1
    for row in score_texts(documents(spark, texts), F.col("doc_id") < 20).collect():
        text = tokens[row.doc_id]
        score = sum(np.log10((middle(pairs[a, b]) + 50 * (middle(words[b]) + 1) / mass) / (middle(words[a]) + 50)) for a, b in zip(text, text[1:]))
        assert abs(row.score - score) < 0.02 * -score


def test_language_model_in_passes_scores_each_row_alone(spark, monkeypatch):
    texts = [prose(i % 7, 50 + i, 300) for i in range(20)]
    frame = spark.createDataFrame([(None if i % 3 else i % 2, t) for i, t in enumerate(texts)], "doc_id long, text string")
    scores = lambda: sorted((r.n_tokens, round(r.score, 6)) for r in score_texts(frame, F.length("text") % 2 == 0).collect())
    once = scores()
    monkeypatch.setattr(language_model, "PASS_BYTES", 800)
    assert scores() == once and len(once) == len(texts)


def test_personal_data(spark):
    """Addresses and numbers are made up or published test numbers."""
    texts = ODD + ["é a@b.org, card 4111 1111 1111 1111 or 4111 1111 1111 1112", "1.2.3.4 and 1.2.3.256 +1 (312) 555-4510", "GB82 WEST 1234 5698 7654 32", "1 " * 30_000, "a@b.c_d@e.f"]
    found = find_personal_data(documents(spark, texts))
    got = {r.doc_id: r.spans for r in found.select("doc_id", span_list(found.found).alias("spans")).collect()}
    assert [got[i] for i in range(len(ODD), len(texts))] == ["email:2:9,card:16:35", "ip:0:7,phone:22:39", "iban:0:27", "", "email:0:5,email:5:11"]
    assert not any(got[i] for i in range(len(ODD)))


def test_personal_data_equals_plain_patterns(spark):
    """Random signs, made up so that many of them form addresses and numbers, and one very long list of addresses."""
    rng = random.Random(6)
    parts = ["1", "22", "4111 1111 1111 1111", "5500-0000-0000-0004", "10.0.0.7", ".", "-", " ", " ", "(", "+1", "+44 20 ", "a", "b_c", "@", "@x.org", "é", "🙂", "300.1.1.1"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(1, 120))) for _ in range(150)]
    luhn = lambda digits: sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m, digits: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m, digits: all(int(part) <= 255 for part in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m, digits: 16 <= len(digits) <= 19 and luhn(digits)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m, digits: 8 <= len(digits) <= 15),
    }

    def plain(text: str) -> list[str]:
        found = [(kind, m) for kind, (pattern, fits) in kinds.items() for m in re.finditer(pattern, text) if fits(m[0], re.sub("[^0-9]", "", m[0]))]
        return [f"{kind}:{m.start()}:{m.end()}" for kind, m in found]

    count = 100_000
    found = find_personal_data(documents(spark, [*texts, "10.0.0.7 " * count]))
    *got, long = (r.spans.split(",") for r in found.orderBy("doc_id").select(span_list(found.found).alias("spans")).collect())
    assert [[s for s in spans if s.split(":")[0] in kinds] for spans in got] == [plain(t) for t in texts]
    assert long == [f"ip:{9 * i}:{9 * i + 8}" for i in range(count)]


def test_account_numbers_end_where_their_country_says(spark):
    """The account number is a published example."""
    number = "GB82 WEST 1234 5698 7654 32"
    plain = number.replace(" ", "")
    texts = {
        f"{number} Please pay": "iban:0:27",
        f"é🙂 {number} BIC": "iban:3:30",
        f"{number} 14 days, {plain} OR {number}": "iban:0:27,iban:37:59,iban:63:90",
        f"NO12 345 {number}": "iban:9:36",
        f"x{plain} {plain}1 {plain}": "iban:48:70",
    }
    found = find_personal_data(documents(spark, list(texts)))
    assert [r.spans for r in found.orderBy("doc_id").select(span_list(found.found).alias("spans")).collect()] == list(texts.values())


def test_licenses(spark):
    texts = ODD + ["Released under the terms of the MIT License.", "No apache; license. General  Public-License", "Licensed under CC BY-NC 4.0.", "mit", "license"]
    got = {r.doc_id: (r.n_phrases, r.first_word, r.last_word, r.labels, r.score) for r in find_licenses(documents(spark, texts)).collect()}
    n = len(ODD)
    assert got[n] == (1, 6, 6, ["mit", "mit-notice"], 1.0)
    assert got[n + 1] == (2, 1, 3, ["apache", "gpl"], 0.5)
    assert got[n + 2] == (0, None, None, ["cc-by-notice"], 1.0)
    assert all(got[i][0] == 0 for i in [*range(n), n + 3, n + 4])


def test_licenses_need_their_whole_wording(spark):
    folder = resources.files("salesward.llm").joinpath("license_texts")
    whole = {f.name.removesuffix(".txt"): re.sub(r"\[[^]]*\]", "", f.read_text("utf-8")).replace("{", "Acme {") for f in folder.iterdir()}
    assert {"mit-text", "apache-2.0-text", "gpl-3.0-text", "mpl-2.0-text", "bsd-2-clause-text", "bsd-3-clause-text", "isc-text"} <= set(whole)
    texts, expected = [], []
    for label, text in whole.items():
        words = re.sub(r"\{\d+\}", "", text).split()
        middle, late = len(words) // 2, len(words) * 9 // 10
        texts += [" ".join(w) for w in (["Copyright", *words, "end"], words[:middle] + words[middle + 12 :], [*words[:late], "altered", *words[late:]], words[:-3])]
        expected += [(label, True), (label, False), (label, False), (label, False)]
    found = find_licenses(documents(spark, texts)).orderBy("doc_id").collect()
    assert [(label, label in row.labels) for (label, _), row in zip(expected, found, strict=True)] == expected


def test_pipeline_stages_take_empty_and_odd_tables(spark, scratch):
    import corpus_pipeline

    benchmark = spark.createDataFrame([(1, prose(7, 30))], "item_id long, text string")
    for name, texts in {"odd": ODD + [prose(7, 30), prose(8, 30)], "empty": []}.items():
        folder = f"{scratch}/{name}"
        documents(spark, texts).write.parquet(f"{folder}/documents.parquet")
        spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
        benchmark.write.parquet(f"{folder}/benchmark.parquet")
        found = corpus_pipeline.run(spark, folder).collect()
        assert bool(found) == bool(texts) and len(ODD) not in {r.doc_id for r in found}
