"""Tokens, packing, archives, scores and verdicts on small tables."""

import base64
import gzip
import hashlib
import io
import json
import math
import os
import random
import re
import zipfile
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reviewlens.llm import bpe, language, lm_score, packing, quality, warc
from reviewlens.sources.storage import run_folder
from tests.llm.corpus import SPACE, documents, odd_texts


def test_byte_level_bpe_matches_tiktoken(spark):
    ranks = bpe.read_rank_file()
    known = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    expected = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=known, special_tokens={}
    )
    ids = documents(spark).select("text", bpe.encode_text(F.col("text"), ranks).alias("ids"))
    for r in ids.withColumn("decoded", bpe.decode_tokens(F.col("ids"), ranks)).collect():
        assert r["ids"] == expected.encode_ordinary(r["text"] or "")
        assert bytes(r["decoded"]).decode() == (r["text"] or "")


def test_packing_places_every_token_once(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = packing.pack_documents(documents(spark), max_tokens=256).collect()
    pieces = {}
    for i, text in enumerate(odd_texts()):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece, start in enumerate(range(0, len(ids), 256)):
            part = np.array(ids[start : start + 256], "<u4")
            pieces[i, piece] = (start, len(part), zlib.crc32(part.tobytes()))
    assert {(r["doc_id"], r["piece"]): (r["start"], r["length"], r["ids_crc32"]) for r in rows} == pieces
    taken = sorted((r["sequence_id"], r["offset"], r["length"]) for r in rows)
    for (s, offset, length), (t, following, _) in zip(taken, taken[1:]):
        assert following == (offset + length if s == t else 0)
    assert max(offset + length for _, offset, length in taken) <= 256


def test_plan_fills_gaps_exactly():
    available = np.bincount([60, 40, 50, 30, 20, 70, 10, 10, 10], minlength=101)
    plan = packing.plan_sequences(available, 100)
    assert len(set(plan[:, 2].tolist())) == 3


def test_archives_round_trip(spark):
    long_page = "<p>made up</p>" * 100
    pages = [(1, "http://a", long_page), (2, "http://b", long_page), (3, None, None), (4, "u", "é"), (5, "u", "é")]
    folder = run_folder(spark, "archive-test")
    written = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder)
    rows = {r["page_id"]: r for r in warc.read_archives(written).collect()}
    assert rows[1]["record_type"] == "revisit" and rows[1]["refers_to"] == 2 and rows[1]["payload"] is None
    for i, _, html in pages:
        raw = (html or "").encode()
        assert rows[i]["payload_bytes"] == len(raw)
        assert rows[i]["payload_digest"] == hashlib.sha1(raw).hexdigest()
        assert i == 1 or bytes(rows[i]["payload"]) == raw


def test_archives_of_other_programs(spark, tmp_folder):
    """Two files of records, of which only one is in the index."""

    def packed(kind, payload, digest="sha1:" + "A" * 32):
        http = b"HTTP/1.1 200 OK\r\nServer: made up\r\n\r\n" + payload
        head = f"WARC/1.0\r\nWARC-Type: {kind}\r\nwarc-record-id: <urn:uuid:1-2>\r\nWARC-Payload-Digest: {digest}\r\n"
        return gzip.compress(f"{head}Content-Length: {len(http)}\r\n\r\n".encode() + http + b"\r\n\r\n")

    first = [packed("warcinfo", b""), packed("response", b"one"), packed("revisit", b"")]
    second = [packed("response", os.urandom(200_000)), packed("response", b"two")]
    places = [{"filename": "a.warc.gz", "offset": str(sum(map(len, first[:i]))), "length": str(len(r))} for i, r in enumerate(first)]
    index = "".join(f"com,example)/ 2020 {json.dumps(p)}\n" for p in places)
    with zipfile.ZipFile(f"{tmp_folder}/other.zip", "w") as z:
        z.writestr("archive/a.warc.gz", b"".join(first))
        z.writestr("archive/b.warc.gz", b"".join(second))
        z.writestr("indexes/index.cdx.gz", gzip.compress(index.encode()))
        z.writestr("datapackage.json", "{}", zipfile.ZIP_DEFLATED)
    rows = warc.read_archives(spark.createDataFrame([(f"{tmp_folder}/other.zip",)], "path string")).collect()
    assert sorted((r["record_type"], r["payload_bytes"]) for r in rows) == [
        ("response", 3), ("response", 3), ("response", 200_000), ("revisit", None),
    ]
    assert {bytes(r["payload"]) for r in rows if r["payload_bytes"] == 3} == {b"one", b"two"}
    assert [r["payload_digest"] for r in rows if r["record_type"] == "revisit"] == ["0" * 40]


def test_zip64_directory():
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w") as z:
        for i in range(66_000):
            z.writestr(str(i), b"")
        z.writestr("last", b"found")
    file = pa.BufferReader(packed.getvalue())
    start, size = warc.member_range(file, warc.members(file)["last"])
    assert packed.getvalue()[start : start + size] == b"found"


def many_rare_words():
    """Made-up texts of so many words that one seen a few times is a tiny share of them."""
    rng = random.Random(3)
    return [" ".join(f"w{int(rng.paretovariate(0.4)) % 10**6}" for _ in range(3000)) for _ in range(100)]


def test_equal_pairs_of_words_are_side_by_side():
    texts = ["one two three", "three one two", "one two", "two three one two"]
    batch = pa.RecordBatch.from_arrays([pa.array([1, 3, 7, 9]), pa.array(texts)], ["id", "text"])
    (pairs,) = lm_score._pairs(iter([batch]), np.empty(0, np.int64))
    keys = list(zip(*(pairs.column(c).to_pylist() for c in ("place", "other", "id"))))
    assert keys == sorted(keys) and len({k[:2] for k in keys}) < len(keys)


@pytest.mark.parametrize("made", [odd_texts, many_rare_words])
def test_backoff_scores(spark, made):
    texts = {i: re.findall(SPACE, t) for i, t in enumerate(made()) if t and re.search(SPACE, t)}
    texts = {i: ["<start>", *w] for i, w in texts.items()}
    single = Counter(w for words in texts.values() for w in words)
    pairs = Counter(p for words in texts.values() for p in zip(words, words[1:]))
    total = sum(single.values()) - single["<start>"]

    def score(pair, own):
        if pairs[pair] > own:
            return math.log((pairs[pair] - own) / single[pair[0]])
        return math.log(0.4 * single[pair[1]] / total)

    rows = {r["doc_id"]: r["log_score"] for r in lm_score.backoff_scores(documents(spark, made())).collect()}
    assert rows.keys() == texts.keys()
    for i, words in texts.items():
        own = Counter(zip(words, words[1:]))
        assert math.isclose(rows[i], sum(n * score(pair, n) for pair, n in own.items()), rel_tol=1e-9)


def test_character_models_sum_to_one():
    gram, count = np.unique(language.grams(["abab ba", "aab"])[0], return_counts=True)
    models = language.fit_models({"x": (gram, count), "y": (gram[:3], count[:3])})
    context = gram[0] & ~np.uint64(0xFFFF)
    total = np.exp(models.log_probabilities(context | np.arange(65536, dtype=np.uint64))).sum(0)
    assert np.allclose(total, 1, atol=1e-6)


def plain_probability(counts, gram):
    """Interpolated Kneser-Ney, straight from its definition; ``counts`` has a table for each order."""
    if not gram:
        return 2.0**-16
    after = {g: n for g, n in counts[len(gram)].items() if g[:-1] == gram[:-1]}
    lower = plain_probability(counts, gram[1:])
    if not after:
        return lower
    own = max(after.get(gram, 0) - language.DISCOUNT, 0)
    return (own + language.DISCOUNT * len(after) * lower) / sum(after.values())


def test_character_models_match_their_definition():
    corpus = {"x": ["abab ba", "aab cab"], "y": ["bcb", "cc ab"]}
    counts = {n: np.unique(language.grams(t)[0], return_counts=True) for n, t in corpus.items()}
    seen = ["abab", "ab b", "zzab", "cabz", "cca", "q"]
    found = np.exp(language.fit_models(counts).log_probabilities(language.grams(seen)[0]))
    row = 0
    for text in seen:
        text = "   " + text
        for end in range(4, len(text) + 1):
            for column, name in enumerate(("x", "y")):
                tables = {4: Counter(p[i : i + 4] for t in corpus[name] for p in ["   " + t] for i in range(len(t)))}
                for order in (3, 2, 1):
                    tables[order] = Counter(g[1:] for g in tables[order + 1])
                assert math.isclose(found[row, column], plain_probability(tables, text[end - 4 : end]), rel_tol=1e-9)
            row += 1
    assert row == len(found)


def test_languages_without_anything_to_learn(spark):
    unlabelled = documents(spark).select("text", F.lit(None).cast("string").alias("language"))
    for table in (unlabelled, unlabelled.limit(0)):
        identifier = language.learn_languages(table)
        rows = unlabelled.select(identifier.predict(F.col("text")).alias("found")).collect()
        assert {(r["found"]["language"], r["found"]["score"]) for r in rows} == {(language.UNDETERMINED, 0.0)}
        assert unlabelled.limit(0).select(identifier.predict(F.col("text"))).collect() == []


def test_copies_do_not_fill_the_sample(spark):
    rows = [("ab ba " * 5, "x")] * 2000 + [("cd dc " * 5, "x"), ("ef fe " * 5, "y")]
    identifier = language.learn_languages(spark.createDataFrame(rows, "text string, language string"))
    found = spark.createDataFrame([("cd dc",), ("ef",)], "text string").select(identifier.predict(F.col("text")).alias("f"))
    assert [r["f"]["language"] for r in found.collect()] == ["x", "y"]


def test_empty_tables(spark):
    none = documents(spark).limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    ranks = bpe.read_rank_file()
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    for result in (
        lm_score.backoff_scores(none),
        packing.pack_documents(none),
        quality.judge_quality(none, labels),
        none.select(bpe.decode_tokens(bpe.encode_text(F.col("text"), ranks), ranks)),
        warc.read_archives(warc.write_archives(pages, run_folder(spark, "archive-test"))),
    ):
        assert result.collect() == []


def test_languages_on_held_out_texts(spark, sf001):
    rows = language.languages_job(spark, sf001).join(
        spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang"), "doc_id"
    )
    right = rows.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97


def test_certified_cutoffs_hold():
    assert math.isclose(quality.binomial_tail(1, 3, 0.5), 0.5)
    good, bad = np.zeros(11, int), np.zeros(11, int)
    good[[1, 6]], bad[[5, 9]] = [990, 10], [20, 80]
    assert quality.certified_cutoff(good, bad, 0.05, 0.01) == 5
    assert quality.certified_cutoff(good // 100, bad, 0.05, 0.01) is None


def test_quality_measures_and_verdicts(spark, sf001):
    labels = spark.createDataFrame([(3, None), (None, 1)], "doc_id long, quality int")
    rows = quality.judge_quality(documents(spark), labels).collect()
    for r in rows:
        words = re.findall(SPACE, r["text"] or "")
        assert r["measures"]["n_words"] == len(words)
        assert r["measures"]["word_chars"] == sum(map(len, words))
        assert r["measures"]["n_symbols"] == len(re.findall("[#*$%&|<>]", r["text"] or ""))
        lines = [line for line in (r["text"] or "").split("\n") if re.search(SPACE, line)]
        assert r["measures"]["n_dup_lines"] == len(lines) - len(set(lines))
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        times = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
        assert r["measures"]["n_repeat_words"] == len(repeated)
        assert r["base_failed"] == (len(words) < 50 or 2 * len(repeated) > len(words))
        assert r["kept"] == (not r["base_failed"])
    judged = quality.quality_verdicts_job(spark, sf001).join(
        spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id"
    )
    shares = {r["quality"]: r["kept"] for r in judged.where("NOT base_failed OR quality = 0").groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert shares[1] > 0.95 and shares[0] < 0.2
