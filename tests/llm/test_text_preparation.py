"""Text preparation on small made-up documents, compared with plain versions of each job."""

import hashlib
import io
import os
import re
import textwrap
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from marketlab.llm import fingerprints, licenses, near_duplicates, packing, piece_codec, \
    quality_classifier, quality_rules, token_counts, toxicity, training_order
from marketlab.llm.labelled import auc, labelled_sample
from marketlab.operators.components import connected_components

PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, score string, component string, id int"

PLAIN = " ".join(f"word{i % 41} and{i % 7}" for i in range(60))
TEXTS = ["", None, " ", "a", "The cat sat.", "  two  spaces  ", "tabs\tand\nlines\n\n", "▁mark ▁▁ <s> </s> <0x41>",
         "日本語 é é́ 😀 ﬁ", "it's 12'S <|endoftext|> x\x1cy\x85z", " " * 37 + "x" + " " * 33, "no" * 3000, PLAIN, PLAIN,
         PLAIN + " more", "Released under the MIT License.\nunder the mit license under the MIT License", "\x00\n#*$ |"]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, a repeated row, a null id, and columns named like those of results."""
    rows = [(i, t, "s", "c", 1) for i, t in enumerate(TEXTS)] + [(3, "a", "s", "c", 1), (None, "no id", "s", "c", 1)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(frame):
    return {r.doc_id: r for r in frame.collect()}


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_token_counts_and_codec_match_the_library(docs, empty):
    import sentencepiece
    library = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    counts, digests = by_id(token_counts.token_counts(docs, PIECES, limit=5)), by_id(piece_codec.codec_digests(docs, PIECES))
    encoded = piece_codec.encode_documents(docs, PIECES)
    ids, texts = by_id(encoded), by_id(piece_codec.decode_documents(encoded, PIECES))
    for i, text in enumerate(TEXTS):
        want = library.encode(text or "", add_bos=True, add_eos=True)
        assert np.frombuffer(ids[i].ids, "<u4").tolist() == want
        assert texts[i].text == library.decode(want)
        assert (counts[i].n_bytes, counts[i].n_tokens) == (len((text or "").encode()), len(want) - 2)
        assert counts[i].over_limit == (len(want) - 2 > 5)
        assert digests[i].ids_sha256 == hashlib.sha256(np.array(want, "<u4").tobytes()).hexdigest()
        assert digests[i].decoded_sha256 == hashlib.sha256(library.decode(want).encode()).hexdigest()
    assert token_counts.token_counts(docs, PIECES).count() == len(TEXTS) + 2
    assert token_counts.token_counts(empty, PIECES).count() == piece_codec.codec_digests(empty, PIECES).count() == 0


def test_packing_is_gapless_and_holds_every_id(docs, empty):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(WORDS)
    packed = packing.pack_documents(docs, WORDS, length=64).toPandas()
    for i, text in enumerate(TEXTS):
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        own = packed[packed.doc_id == i].drop_duplicates(["piece"]).sort_values("piece")
        assert own.start.tolist() == list(range(0, len(want), 64))
        assert own.ids_crc32.tolist() == [zlib.crc32(np.array(want[a:a + 64], "<u4")) for a in own.start]
    for _, sequence in packed.groupby("sequence_id"):
        sequence = sequence.sort_values("offset")
        assert sequence.offset.tolist() == (sequence.length.cumsum() - sequence.length).tolist()
        assert sequence.length.sum() <= 64
    assert packed.sequence_id.nunique() <= -(-packed.length.sum() // 64) + 1
    assert packing.pack_documents(empty, WORDS).count() == 0


def test_packing_rounds_merge_what_tasks_left_open(spark):
    pieces = spark.range(0, 400, 1, 40).select(F.col("id").alias("doc_id"), F.lit(0).alias("piece"), F.lit(0).cast("long").alias(
        "start"), F.when(F.col("id") % 2 == 0, 30).otherwise(34).cast("long").alias("length"), F.lit(1).cast("long").alias("ids_crc32"))
    packed = packing.pack(pieces, length=64, items_per_task=50)
    assert packed.count() == 400 and packed.select("sequence_id").distinct().count() <= 205


def test_no_two_packed_sequences_fit_together(spark):
    # Most pieces are over half a sequence, so that the open sequences never fit into one task.
    pieces = spark.range(0, 600, 1, 12).select(
        F.col("id").alias("doc_id"), F.lit(0).alias("piece"), F.lit(0).cast("long").alias("start"),
        F.when(F.col("id") % 50 == 0, 20).otherwise(40 + F.col("id") % 7).cast("long").alias("length"),
        F.lit(1).cast("long").alias("ids_crc32"))
    packed = packing.pack(pieces, length=64, items_per_task=20, fan_in=2)
    fills = sorted(r.fill for r in packed.groupBy("sequence_id").agg(F.sum("length").alias("fill")).collect())
    assert packed.count() == packed.select("doc_id").distinct().count() == 600
    assert fills[0] + fills[1] > 64 and fills[-1] <= 64


def test_license_places_and_notices(docs, empty):
    found = by_id(licenses.scan_licenses(docs))
    for i, text in enumerate(TEXTS):
        said = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        places = [k for p in licenses.PHRASES for k in range(len(said)) if said[k:k + len(p.split())] == p.split()]
        assert (found[i].n_words, found[i].n_base) == (len(said), len(places))
        assert (found[i].first_word, found[i].last_word) == (min(places, default=None), max(places, default=None))
    assert (found[15].labels, found[15].score, found[12].labels, found[12].score) == ("mit", 1.0, "", 0.0)
    assert licenses.scan_licenses(empty).count() == 0


def test_notice_join_equals_comparing_all_pairs(spark):
    notices = [("x", "alpha beta gamma delta epsilon"), ("y", "beta gamma zeta"), ("z", "eta")]
    random = np.random.default_rng(1)
    names = "alpha beta gamma delta epsilon zeta eta other more".split()
    texts = ["\n".join(" ".join(random.choice(names, random.integers(0, 9))) for _ in range(2)) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = by_id(licenses.scan_licenses(docs, phrases=licenses.PHRASES, notices=notices, threshold=0.6))
    for i, text in enumerate(texts):
        said = text.split()
        want = {label for label, notice in notices for k in range(len(said)) if len(
            set(said[k:k + len(notice.split())]) & set(notice.split())) >= 0.6 * len(notice.split())}
        assert found[i].labels == ",".join(sorted(want))


def test_notices_wrapped_over_lines_are_found(spark):
    rows = [(i, "Some code.\n" * 30 + "# " + "\n# ".join(textwrap.wrap(notice, width, break_long_words=False)) + "\nmore\n" * 9, label)
            for i, (width, (label, notice)) in enumerate((w, n) for w in (12, 40, 70) for n in licenses.NOTICES)]
    scattered = "all of it\nwith some rights\nand a table reserved"
    rows += [(len(rows), scattered, ""), (len(rows) + 1, scattered.replace("\n", " "), "")]
    found = by_id(licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string, label string")))
    for i, _, label in rows:
        assert label in found[i].labels.split(",") and found[i].score == (1.0 if label else 0.0)


def test_licenses_without_phrases_or_notices(spark, docs):
    found = by_id(licenses.scan_licenses(docs, phrases={}))
    assert (found[15].n_base, found[15].first_word, found[15].base_labels, found[15].labels) == (0, None, "", "mit")
    assert by_id(licenses.scan_licenses(docs, notices=[]))[15].labels == "mit"
    assert {r.labels for r in licenses.scan_licenses(docs, phrases={}, notices=[]).collect()} == {""}


def test_fingerprints_recover_all_differing_passages(docs, empty):
    rows = docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    found = by_id(fingerprints.fingerprint_edits(rows, bucket_rows=4))

    def passages(text):
        return set(re.findall(r"[^\n]{1,120}", text))

    def likeness(a, b):
        a, b = passages(a), passages(b)
        return 1 - len(a ^ b) / (len(a) + len(b)) if a or b else 1.0

    for i, text in enumerate(TEXTS):
        text, following = text or "", TEXTS[(i + 1) % len(TEXTS)] or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        assert found[i].n_chars == len(text)
        assert found[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert found[i].near_edited == pytest.approx(likeness(text, edited))
        assert found[i].near_next == pytest.approx(likeness(text, following))
    assert found[12].fingerprint == found[13].fingerprint != found[14].fingerprint
    assert fingerprints.fingerprint_edits(empty).count() == 0
    assert fingerprints.fingerprint_edits(docs).count() == len(TEXTS) + 2


def test_near_duplicates_equal_comparing_all_pairs(spark, docs, empty):
    random = np.random.default_rng(4)
    texts = []
    for _ in range(12):
        base = [f"w{x}" for x in random.integers(0, 10_000, 80)]
        for _ in range(12):
            copy = list(base)
            for k in random.integers(0, 80, random.integers(0, 4)):
                copy[k] = "changed"
            texts.append(" ".join(copy))
    texts += TEXTS
    sets = [{tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if (w := words((t or "").translate(LOWER))) else set()
            for t in texts]
    component = list(range(len(texts)))
    for _ in range(len(texts)):
        before = list(component)
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    component[i] = min(component[i], component[j])
        if component == before:
            break
    found = by_id(near_duplicates.near_duplicates(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)))
    assert [found[i].component_id for i in range(len(texts))] == component
    assert [found[i].n_shingles for i in range(len(texts))] == list(map(len, sets))
    one = near_duplicates.one_of_each_group(docs)
    assert one.columns == docs.columns and one.where("doc_id = 3").count() == 1
    assert one.where("doc_id in (12, 13, 14)").count() == 1
    assert near_duplicates.one_of_each_group(empty).count() == 0


def test_near_duplicates_do_not_depend_on_partitions(spark):
    base = [f"w{k}" for k in range(80)]
    texts = [" ".join(base), " ".join([*base[:-1], "changed"]), "something else that stands alone"]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for parts in (1, 250):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            found = by_id(near_duplicates.near_duplicates(
                spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
            assert [found[i].component_id for i in range(3)] == [0, 0, 2]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_any_two_sets_of_a_large_region_meet_in_one_cell(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "WHOLE", 4)
    sets = spark.range(40).select("id", F.lit(bytes(4 * 128)).alias("signature"))
    rows = near_duplicates._dealt(sets, near_duplicates.CROWDED._replace(orders=1)).collect()
    cells = {}
    for r in rows:
        cells.setdefault(r.cell, []).append((r.id, r.side))
    met = Counter((a, b) for cell in cells.values() for a, x in cell for b, y in cell if a < b and (x != y or x < 0))
    assert len(cells) > 1 and met == Counter((a, b) for a in range(40) for b in range(a + 1, 40))


def test_components_of_a_long_chain(spark):
    chain = spark.range(60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = connected_components(chain.union(spark.sql("select 100L, 100L")))
    assert found.count() == 61 and found.where("component != 0").count() == 0


def test_statistics_match_plain_counts():
    random = np.random.default_rng(2)
    parts = ["a", "b ", " ", "\n", "é", "|", "\x85", "a b a b ", "\r", "日"]
    texts = ["".join(random.choice(parts, random.integers(0, 30))) for _ in range(500)] + [t or "" for t in TEXTS]
    counts, _ = quality_rules.statistics([t.encode() for t in texts])
    for text, got in zip(texts, counts.tolist(), strict=True):
        w = words(text)
        phrases = Counter(zip(w, w[1:], w[2:], strict=False))
        again = {k + s for k in range(len(w) - 2) if phrases[tuple(w[k:k + 3])] > 1 for s in range(3)}
        lines = [x for x in text.split("\n") if words(x)]
        assert got == [len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again)]


def test_trees_keep_the_direction_of_a_feature():
    random = np.random.default_rng(3)
    x = random.random((2000, 2))
    trees = quality_rules.boost(x, (np.sin(9 * x[:, 0]) + x[:, 1] > 0.5).astype(int), [-1, 0])
    grid = np.stack([np.tile(np.linspace(0, 1, 50), 20), np.repeat(np.linspace(0, 1, 20), 50)], axis=1)
    assert (np.diff(trees(grid).reshape(20, 50), axis=1) <= 1e-12).all()


def test_models_separate_held_out_texts():
    # Made-up texts: shouted ones are of low quality, and only two rude words together are toxic.
    random = np.random.default_rng(6)
    vocabulary = np.array([f"term{i}" for i in range(300)])
    texts, good, toxic = [], [], []
    for i in range(1600):
        text = list(random.choice(vocabulary, 30))
        rude = i % 3
        text[:rude] = random.choice(["oaf", "dolt", "boor", "lout"], rude)
        shout = i % 4 == 0
        texts.append(" ".join(w.upper() + "!!" if shout else w for w in text))
        good.append(int(not shout))
        toxic.append(int(rude == 2))
    texts, good, toxic = pa.array(texts), np.array(good), np.array(toxic)
    for module, labels in ((quality_classifier, good), (toxicity, toxic)):
        model = module.train(texts[:1200], labels[:1200])
        assert auc(module.score_texts(texts[1200:], model), labels[1200:]) > 0.95
        scores = module.score_texts(pa.array(["", None]), model)
        assert ((scores >= 0) & (scores <= 1)).all()


def test_toxicity_learns_terms_that_only_matter_together():
    """Made-up texts: an insult or a group alone is harmless as often as not, and both together are toxic."""
    random = np.random.default_rng(4)
    texts, labels = [], []
    for _ in range(3000):
        insult, group = random.integers(0, 2, 2)
        words = [f"plain{random.integers(0, 300)}" for _ in range(30)] + ["scoundrel"] * insult + ["villagers"] * group
        texts.append(" ".join(random.permutation(words)))
        labels.append(int(insult == group))
    texts, labels = pa.array(texts), np.array(labels)
    model = toxicity.train(texts.slice(0, 2000), labels[:2000])
    assert auc(toxicity.score_texts(texts.slice(2000), model), labels[2000:]) > 0.95
    with np.load(io.BytesIO(model)) as parts:
        linear = dict(parts) | {"v": np.zeros_like(parts["v"])}
    without_pairs = io.BytesIO()
    np.savez(without_pairs, **linear)
    assert auc(toxicity.score_texts(texts.slice(2000), without_pairs.getvalue()), labels[2000:]) < 0.9


def test_training_order_is_a_permutation_and_shards_hold_the_ids(spark, docs, empty):
    for size in (1, 2, 3, 100, 1025):
        slots = training_order.permute(np.arange(size), size, 9)
        assert sorted(slots) == list(range(size))
        assert training_order.permute(slots, size, 9, backwards=True).tolist() == list(range(size))
    written = training_order.write_training_order(docs, PIECES, length=32, shard_sequences=10)
    index = written.index.orderBy("slot").collect()
    files = spark.read.format("binaryFile").load(f"{written.folder}/part-*").orderBy("path").collect()
    records = np.concatenate([training_order.read_records(bytes(f.content), 32) for f in files])
    assert [r.slot for r in index] == list(range(len(records))) and len(files) == -(-len(records) // 10)
    ids = piece_codec.encode_documents(docs, PIECES).collect()
    kept = np.concatenate([records[r.slot][:r.n_tokens] for r in index])
    assert Counter(kept.tolist()) == Counter(np.concatenate([np.frombuffer(r.ids, "<u4") for r in ids]).tolist())
    assert training_order.write_training_order(empty, PIECES).index.count() == 0


def test_pipeline_packs_one_of_each_group_of_good_documents(spark, docs, tmp_path):
    bad = " ".join(["SHOUT!!"] * 60)
    rows = [(100 + i, bad + f" X{i}!!" if i % 2 else f"{PLAIN} end{i} of{i * i} it{i}", "s", "c", 1) for i in range(60)]
    every = docs.union(spark.createDataFrame(rows, SCHEMA))
    every.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(r[0], 1 - r[0] % 2, 0) for r in rows] + [(None, None, None)], "doc_id long, quality int, toxic int") \
        .write.parquet(f"{tmp_path}/labels.parquet")
    kept = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert 12 in kept and not kept & {13, 14} and not any(i > 100 and i % 2 for i in kept if i)
    assert labelled_sample(every, spark.read.parquet(f"{tmp_path}/labels.parquet"), "quality").count() == 60
