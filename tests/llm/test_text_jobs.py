"""The text jobs on small invented documents, odd rows included."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ferry.llm import personal_data, pseudo_likelihood
from ferry.llm.balanced_mix import fly, mix_sources
from ferry.llm.decontamination import benchmark_matches
from ferry.llm.language import identify_languages
from ferry.llm.near_duplicates import near_duplicate_groups
from ferry.llm.nearest_vectors import nearest_vectors
from ferry.llm.personal_data import find_personal_data, ruled_spans
from ferry.llm.pseudo_likelihood import BUCKETS, GAP, learn_network, score_documents
from ferry.llm.repeated_lines import remove_repeated_lines
from ferry.llm.repeated_passages import remove_repeated_passages
from ferry.llm.repeated_strings import remove_repeated_strings
from ferry.llm.texts import word_hashes

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key long, kept boolean"


@pytest.fixture(scope="module")
def docs(spark):
    """Random words, with copies, a near copy, a null id, null and empty texts and clashing column names."""
    rng = np.random.default_rng(2)
    texts = [" ".join(f"w{n}" for n in rng.integers(0, 5000, 60)) for _ in range(12)]
    texts += [texts[0], texts[1] + " more", None, "", " \n ", "one", "x" * 200_000]
    rows = [(i, t, "en", f"s{i % 3}" if i % 4 else None, None, 0, None) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], (None, texts[2], None, None, None, None, None)], SCHEMA).cache()


JOBS = [mix_sources, near_duplicate_groups, find_personal_data, remove_repeated_lines, remove_repeated_passages,
        remove_repeated_strings, lambda d: identify_languages(d, d), lambda d: score_documents(d, learn_network(d)),
        lambda d: benchmark_matches(d, d.selectExpr("doc_id AS item_id", "text").where("doc_id = 5"))]


@pytest.mark.parametrize("number", range(len(JOBS)))
def test_every_row_has_a_result_and_no_row_is_fine(docs, number):
    assert JOBS[number](docs).count() == docs.count()
    assert JOBS[number](docs.limit(0)).count() == 0


def test_near_copies_form_a_group(docs):
    found = {r.doc_id: r for r in near_duplicate_groups(docs).collect() if r.doc_id is not None}
    assert (found[12].component_id, found[13].component_id) == (0, 1)
    assert (found[14].n_shingles, found[15].component_id, found[17].n_shingles) == (0, 15, 1)


def test_rare_words_are_less_likely_than_frequent_ones_of_their_bucket(spark):
    # Invented words; the rare one falls into the bucket of the frequent one.
    names = [f"w{i}" for i in range(5000)]
    data = np.frombuffer("".join(names).encode(), np.uint8)
    ends = np.cumsum([len(n) for n in names])
    buckets = word_hashes(data, np.concatenate(([0], ends[:-1])), ends) % np.uint64(BUCKETS)
    frequent, rare = (names[i] for i in np.flatnonzero(buckets == buckets[0])[:2])
    texts = [f"a b {frequent} c d"] * 200 + [f"a b {rare} c d", "a b c d"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    learned = learn_network(docs)
    found = {r.doc_id: r.log_likelihood for r in score_documents(docs, learned).collect()}
    assert found[0] - found[200] == pytest.approx(np.log(200))
    # A word that the corpus lacks counts as one that it has once.
    new = next(names[i] for i in np.flatnonzero(buckets == buckets[0])[2:])
    other = spark.createDataFrame([(1, f"a b {new} c d")], docs.schema)
    assert score_documents(other, learned).first().log_likelihood == pytest.approx(found[200])


def test_each_pass_hides_every_word_once(monkeypatch):
    rng = np.random.default_rng(8)
    padded = np.concatenate([[GAP, GAP, *rng.integers(0, BUCKETS, 3000)] for _ in range(3)] + [[GAP, GAP]])
    step, hidden = pseudo_likelihood._step, []

    def noted(net, near, words, slopes=None):
        hidden.extend(words)
        return step(net, near, words, slopes)

    monkeypatch.setattr(pseudo_likelihood, "_step", noted)
    pseudo_likelihood.train(pseudo_likelihood.new_network(), [padded.astype(np.int16)], 0)
    assert sorted(hidden) == sorted(padded[padded != GAP])


def test_passages_and_lines(spark):
    words = [f"w{i}" for i in range(50)]
    docs = spark.createDataFrame([(1, "a " + " ".join(words)), (2, " ".join(words) + " b"), (3, "a b")],
                                 "doc_id long, text string")
    kept = {r.doc_id: r.kept_text for r in remove_repeated_passages(docs).collect()}
    assert kept == {1: "a", 2: "b", 3: "a b"}
    line = " ".join(words[:12])
    docs = spark.createDataFrame([(1, f"x\n{line}\ny"), (2, f"{line}\nz"), (3, None)], "doc_id long, text string")
    assert {r.doc_id: r.text for r in remove_repeated_lines(docs).collect()} == {1: f"x\n{line}\ny", 2: "z", 3: None}


def test_flight_keeps_words_and_documents():
    rng = np.random.default_rng(1)
    sizes = np.sort(rng.integers(1, 1000, 300))[::-1]
    taken = fly(np.full(300, 0.3), sizes, rng)
    assert ((taken > 0) & (taken < 1)).sum() <= 1
    assert abs(taken @ sizes - 0.3 * sizes.sum()) < 1e-6 * sizes.sum()
    assert abs(taken.sum() - 90) < 3


def test_nearest_vectors_against_all_products(spark):
    rng = np.random.default_rng(4)
    vectors = rng.integers(-3, 4, (400, 5))
    vectors[100:250] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000, None), (None, [1, 2, 3, 4, 5])]
    table = spark.createDataFrame(rows, "id long, vector array<long>")
    found = {(r.query_id, r["rank"], r.id, r.score) for r in nearest_vectors(table, table.where("id % 50 = 0"), 7).collect()}
    expected = set()
    for q in range(0, 400, 50):
        scores = vectors @ vectors[q]
        best = [i for i in np.lexsort((np.arange(400), -scores)) if i != q][:7]
        expected |= {(q, rank, int(i), int(scores[i])) for rank, i in enumerate(best, 1)}
    assert found == expected


def test_ruled_spans_match_plain_patterns():
    # Invented fragments, joined at random.
    rng = np.random.default_rng(6)
    parts = ["a", "@", ".", "1", "23", "-", "+", "b.c", "@x.y", " ", "4111111111111111", "(", "255"]
    for _ in range(3000):
        text = "".join(rng.choice(parts, 9))
        mails = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        addresses = [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+){3}", text)
                     if all(int(x) < 256 for x in m.group().split("."))]
        assert [s for s in ruled_spans(text) if s[0] in ("email", "ip")] == mails + addresses


def test_pipeline_keeps_clean_documents(spark, sf0001):
    docs = corpus_pipeline.documents(spark, sf0001)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf0001)
        assert kept.columns == docs.columns, name
        assert kept.count() > 0.8 * docs.count(), name
    assert "copies" in corpus_pipeline.mixed(spark, docs, sf0001).columns


def test_pipeline_tells_rows_with_null_shared_or_repeated_ids(spark, sf0001):
    # Invented documents of random words.
    rng = np.random.default_rng(9)
    texts = [" ".join(f"w{n}" for n in rng.integers(0, 5000, 40)) for _ in range(5)]
    ids = [None, None, 7, 7, 8]
    columns = corpus_pipeline.documents(spark, sf0001).limit(0)
    rows = spark.createDataFrame([(i, t) for i, t in zip(ids, texts)] + [(8, texts[4])] * 3 + [(9, texts[4] + " end")],
                                 "doc_id long, text string").withColumns({"lang": F.lit("en"), "source": F.lit("web")})
    docs = columns.unionByName(rows, allowMissingColumns=True)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf0001).cache()
        assert {(r.doc_id, r.text) for r in docs.collect()} >= set(zip(ids, texts)), name
    assert sorted(r.text for r in docs.collect()) == sorted(texts)


def test_mix_takes_repeated_rows_as_often_as_all_of_them(spark):
    # Invented documents.
    rows = [(i % 10, f"some words {i % 10}", "web") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = corpus_pipeline.mixed(spark, docs, "").collect()
    assert len(found) == len({r.doc_id for r in found})
    assert abs(sum(3 * r.copies for r in found) - found[0].target) <= 3


def test_short_benchmark_items_drop_no_document(spark, monkeypatch):
    # Invented documents and benchmark items.
    long = "one two three four five six seven eight nine ten"
    docs = spark.createDataFrame([(1, "yes it is"), (2, f"so {long} more")], "doc_id long, text string")
    items = [("a", "yes"), ("b", long)]
    for some, clean in ((items, {1}), (items[:1], {1, 2})):
        benchmark = spark.createDataFrame(some, "item_id string, text string")
        monkeypatch.setattr(corpus_pipeline, "read_table", lambda *_, table=benchmark: table)
        assert {r.doc_id for r in corpus_pipeline.without_benchmark(spark, docs, "").collect()} == clean
        assert benchmark_matches(docs, benchmark).where("doc_id = 1 AND size(hits) = 1").count() == 1


def test_copied_stretches_are_learned_from_once(spark, monkeypatch):
    # Invented addresses; one document is copied many times.
    texts = ["write to a@example.com today"] * 50 + [f"write to b{i}@example.com today" for i in range(5)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    learn, seen = personal_data.learn_field, []
    monkeypatch.setattr(personal_data, "learn_field", lambda found: seen.extend(found) or learn(found))
    find_personal_data(docs, training_stretches=6)
    assert len(seen) == len(set(seen)) == 6


def test_slopes_add_up_over_repeated_neighbours():
    rng = np.random.default_rng(1)
    net = {k: v.astype(np.float64) for k, v in pseudo_likelihood.new_network().items()}
    near, words, slopes = rng.integers(0, 5, (200, 4)), rng.integers(0, BUCKETS, 200), {}
    pseudo_likelihood._step(net, near, words, slopes)
    for side, word, number in [(0, 0, 0), (1, 4, 31), (3, 2, 7)]:
        losses = []
        for change in (1e-4, -1e-4):
            other = {**net, "words": net["words"].copy()}
            other["words"][side, word, number] += change
            losses.append(-pseudo_likelihood._step(other, near, words).sum())
        assert slopes["words"][side, word, number] == pytest.approx((losses[0] - losses[1]) / 2e-4, rel=1e-3, abs=1e-5)
    assert not slopes["words"][:, 5:].any()
