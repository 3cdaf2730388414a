"""Secrets, quality statistics, language and boilerplate lines against plain versions."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import language, linededup, quality, queries, secrets
from tests.conftest import data_dir
from tests.llm.conftest import prose

_ASSIGN = re.compile(
    r"""((?:[pP][aA][sS][sS][wW][oO][rR][dD])|(?:[pP][aA][sS][sS][wW][dD])|(?:[sS][eE][cC][rR][eE][tT])|"""
    r"""(?:[tT][oO][kK][eE][nN])|(?:[aA][pP][iI]_?[kK][eE][yY]))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)


def _base_spans(text: str) -> list[tuple[int, int, int]]:
    spans = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(spans)


def _secret_texts() -> list[str | None]:
    """Texts with credentials made up for the test."""
    rng = random.Random(5)
    parts = ["password", "Token", "api_key", "APIKEY", "ſecret", "secret", '"', "'", " ", "  ", ":", "=", "abc", "é🙂"]
    parts += ["AKIA" + "Q7" * 8, "AKIA12", "deadbeef" * 3, "deadbeef" * 2, "hunter22", "\n", "AKIAAKIA" + "Z" * 14]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(1, 12))) for _ in range(600)]
    return texts + [None, "", "token: " + "aB3" * 12, "key " + "xY9" * 10, "token=hunter22 " * 2000]


def test_secret_spans_equal_plain_search(spark):
    texts = _secret_texts()
    docs = spark.createDataFrame([(i, t, f"s{i % 7}") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    docs = docs.unionByName(docs.filter("doc_id < 5"))
    rows = secrets.find_secrets(docs).collect()
    assert len(rows) == len(texts) + 5
    for row in rows:
        base = [(s["start"], s["kind"], s["end"]) for s in row["secrets"] if s["kind"] < 3]
        assert base == _base_spans(texts[row["doc_id"]] or ""), texts[row["doc_id"]]


def test_copied_examples_stay_and_live_secrets_are_masked(spark):
    # Credentials made up for the test.
    copied, own = "AKIA" + "EXAMPLE7" * 2, "AKIA" + "PRIVATE9" * 2
    rows = [(i, f"é use {copied} here", f"owner{i}") for i in range(4)]
    rows += [(9, f"token = {own}, {own} and {copied}", "owner1"), (10, None, None), (11, "clean", "owner1")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    masked = {r["doc_id"]: r["text"] for r in secrets.mask_secrets(secrets.find_secrets(docs)).collect()}
    assert masked[0] == rows[0][1]
    assert masked[9] == f"token = {secrets.MASK}, {secrets.MASK} and {copied}"
    assert masked[10] is None and masked[11] == "clean"


def test_examples_of_one_hot_source_are_not_live(spark):
    # Credentials made up for the test.
    example, opaque, own = "AKIA" + "EXAMPLE7" * 2, "aB3x" * 8, "AKIA" + "PRIVATE9" * 2
    rows = [(i, f"page {i} shows {example} and {opaque}", "hot") for i in range(50)]
    rows += [(i, f"copied page with {own}", "hot") for i in range(50, 100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r["doc_id"]: [(s["kind"], s["live"]) for s in r["secrets"]] for r in secrets.find_secrets(docs).collect()}
    assert found == {i: [(1, i >= 50)] for i in range(100)}


def test_words_and_code_are_not_live(spark):
    # Credentials made up for the test.
    texts = ["password = required and token: settings.token", "password = hunter2x", "secret: " + "AKIA" + "ABCDEFGHIJKLMNOP"]
    rows = [(i, t, "one", "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, secrets string")
    found = secrets.find_secrets(docs)
    assert {r["doc_id"]: [s["live"] for s in r["secrets"]] for r in found.collect()} == {0: [False] * 2, 1: [True], 2: [False, True]}
    masked = {r["doc_id"]: r["text"] for r in secrets.mask_secrets(found).collect()}
    assert masked == {0: texts[0], 1: f"password = {secrets.MASK}", 2: f"secret: {secrets.MASK}"}


def test_opaque_strings_count_only_for_one_owner(spark):
    # Credentials made up for the test.
    rows = [(i, "see " + "aB3x" * 8, f"owner{i}") for i in range(4)] + [(7, "see " + "zQ8w" * 8, "owner1")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kinds = {r["doc_id"]: [s["kind"] for s in r["secrets"]] for r in secrets.find_secrets(docs).collect()}
    assert kinds == {0: [], 1: [], 2: [], 3: [], 7: [3]}


def test_secrets_of_odd_rows(odd_docs, no_docs, odd_texts):
    found = secrets.find_secrets(odd_docs)
    assert found.columns == [*odd_docs.columns, "secrets"] and found.count() == len(odd_texts)
    assert secrets.mask_secrets(secrets.find_secrets(no_docs)).count() == 0


def test_counts_per_kind(spark, tmp_path):
    # Credentials made up for the test.
    access, digest = "AKIA" + "Q7" * 8, "deadbeef" * 3
    texts = [f"{access} {access} {digest}", f"{digest} token=hunter22 {digest} {digest}", "token=hunter22", None]
    docs = spark.createDataFrame([(i, t, "one") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.document_secrets(spark, str(tmp_path)).collect()
    counts = {r["doc_id"]: (r["n_assign"], r["n_access"], r["n_hex"]) for r in found}
    assert counts == {0: (0, 2, 1), 1: (1, 0, 3), 2: (1, 0, 0), 3: (0, 0, 0)}


def test_span_digest(spark):
    spans = "array<struct<start:long,kind:int,end:long>>"
    row = spark.sql(f"SELECT from_json('[{{\"start\":3,\"kind\":0,\"end\":9}},{{\"start\":5,\"kind\":2,\"end\":8}}]', '{spans}') s")
    text = row.select(secrets.span_text(F.col("s")).alias("t")).first()["t"]
    assert text == "assign:3:9,hex:5:8"


def _plain_statistics(text: str) -> tuple[int, ...]:
    word = re.compile(r"[^\x20\x09-\x0D]+")
    words = word.findall(text)
    windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    met, again = set(), 0
    for line in text.split("\n"):
        again += bool(word.search(line)) and line in met
        met.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(covered)


def test_statistics_equal_plain_version(spark, odd_texts):
    rng = random.Random(2)
    parts = ["a", "b", "é", "a b c", "\n", "\n\n", " ", "\t", "#", "x y\n", " ", "\x1c"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 40))) for _ in range(500)] + odd_texts
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r["doc_id"]: r for r in quality.score_quality(docs, None).collect()}
    for i, text in enumerate(texts):
        want = _plain_statistics(text or "")
        assert tuple(rows[i][s] for s in quality.STATISTICS) == want, text
        failed = want[0] < 50 or 100 * want[4] > 50 * want[0]
        assert rows[i]["base_failed"] == failed and rows[i]["kept"] == (not failed)


def test_quality_reads_the_text_inside_a_whole_row(spark, odd_texts):
    texts = ["one two three four five " * 3 + " ".join(map(str, range(60))), None, *odd_texts]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    whole = quality.score_quality(docs.select(F.struct("*").alias("row")), None, columns=("row",), text_in="row")
    apart = quality.score_quality(docs, None, columns=("doc_id", "text"))
    assert sorted(whole.select("row.*", *quality.STATISTICS, "kept").collect(), key=lambda r: r["doc_id"]) == sorted(
        apart.select("doc_id", "text", *quality.STATISTICS, "kept").collect(), key=lambda r: r["doc_id"]
    )


def test_quality_model_is_right_on_unseen_labels(spark):
    folder = data_dir("sf0.01")
    docs, labels = spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet")
    unseen = F.pmod("doc_id", F.lit(3)) == 0
    model = quality.train(*quality.labelled_sample(docs.filter(~unseen), labels, 3000, 20_000))
    rows = quality.score_quality(docs.filter(unseen), model).join(labels, on="doc_id").collect()
    right = np.mean([(r["probability"] >= 0.5) == (r["quality"] == 1) for r in rows])
    assert len(rows) > 80 and right > 0.95
    good = [r["kept"] for r in rows if r["quality"] == 1 and not r["base_failed"]]
    assert np.mean(good) > 0.98


def test_quality_without_two_labels(spark, no_docs):
    assert quality.train([], []) is None and quality.train(["a", "b"], [1, 1]) is None
    assert quality.score_quality(no_docs, None).count() == 0


def test_language_is_right_on_held_out_documents(spark):
    folder = data_dir("sf0.01")
    predicted = queries.document_languages(spark, folder)
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang", F.length("text").alias("n"))
    rows = predicted.filter("held_out").join(truth, on="doc_id").filter("lang IS NOT NULL").collect()
    assert len(rows) > 150
    assert np.mean([r["lang_pred"] == r["lang"] for r in rows]) > 0.97
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_rare_languages_are_sampled(spark):
    rows = [(i, prose(i, 5), "rare" if i % 500 == 0 else "common") for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    drawn = language.training_sample(docs, F.lit(True), 40, 1000)[1]
    assert drawn.count("rare") == 4 and drawn.count("common") == 20


def test_language_of_odd_rows(odd_docs, odd_texts, no_docs):
    model = language.train([prose(1, 200), "это просто текст " * 30], ["en", "ru"])
    rows = {r["doc_id"]: r for r in language.predict_language(odd_docs, model).collect()}
    for i, text in enumerate(odd_texts):
        assert (rows[i]["lang_pred"] == "und") == (not any(c.isalpha() for c in text or ""))
    assert language.predict_language(no_docs, model).count() == 0
    assert {r["lang_pred"] for r in language.predict_language(odd_docs, None).collect()} == {"und"}


def _plain_line_dedup(rows, ratio: float, least: int) -> dict[int, str | None]:
    pages, counts = Counter(), defaultdict(Counter)
    for text, host in {(text, host) for _, text, host in rows}:
        pages[host] += 1
        counts[host].update({x.strip(" ") for x in (text or "").split("\n")} - {""})
    out = {}
    for i, text, host in rows:
        drop = {x for x, n in counts[host].items() if n >= least and n > ratio * pages[host]} if host else set()
        out[i] = text if text is None else "\n".join(x for x in text.split("\n") if x.strip(" ") not in drop)
    return out


def test_line_dedup_equals_plain_version(spark):
    rng = random.Random(4)
    pool = ["", " ", "menu", " menu", "footer é", *[f"line {k}" for k in range(400)]]
    weights = [20, 5, 30, 5, 20, *[1] * 400]
    rows = [
        (i, None if i % 50 == 0 else "\n".join(rng.choices(pool, weights, k=rng.randint(0, 9))), rng.choice("aaab") if i % 9 else None)
        for i in range(600)
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = linededup.drop_boilerplate(docs, ratio=0.05, min_pages=5).collect()
    want = _plain_line_dedup(rows, 0.05, 5)
    assert {r["doc_id"]: r["text"] for r in got} == want
    assert any(r["dropped_lines"] for r in got)
    for r in got:
        before = rows[r["doc_id"]][1]
        if before is not None and want[r["doc_id"]]:
            assert r["dropped_lines"] == before.count("\n") - r["text"].count("\n")


def test_copies_of_a_page_keep_their_lines(spark):
    rows = [(i, f"menu\nfirst {i}\nsecond {i}", "a") for i in range(180)]
    rows += [(i, "menu\ncopied page\n\nwith lines of its own", "a") for i in range(180, 200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r["doc_id"]: r["text"] for r in linededup.drop_boilerplate(docs).collect()}
    assert got == {i: text.removeprefix("menu\n") for i, text, _ in rows}


def test_line_dedup_of_odd_rows(odd_docs, odd_texts, no_docs):
    got = linededup.drop_boilerplate(odd_docs)
    assert got.columns == [*odd_docs.columns, "dropped_lines"]
    assert {r["doc_id"]: r["text"] for r in got.collect()} == dict(enumerate(odd_texts))
    assert linededup.drop_boilerplate(no_docs).count() == 0


def test_empty_digest_is_that_of_no_text(spark):
    row = queries.document_secrets(spark, data_dir("sf0.001")).filter("spans = ''").first()
    assert row["base_sha256"] == hashlib.sha256(b"").hexdigest()
