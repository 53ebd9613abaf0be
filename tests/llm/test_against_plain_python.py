"""Whole jobs over small made-up tables, odd rows included, held against plain Python on every row."""

import random
import re
from collections import Counter
from hashlib import sha256

import pytest

from ferry.llm.decontamination import documents_against_benchmark
from ferry.llm.near_duplicates import near_duplicate_documents
from ferry.llm.repeated_passages import documents_without_repeated_passages

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
ALPHANUMERIC = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _lower(text):
    return re.sub("[A-Z]", lambda m: m.group().lower(), text or "")


def _digest(text):
    return sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder with ``documents`` and ``benchmark``, and both as lists."""
    rng = random.Random(11)

    def words(n):
        return [rng.choice("abcdefgé") + str(rng.randrange(300)) for _ in range(n)]

    passage, texts = words(60), []
    for _ in range(40):
        text = words(rng.randrange(1, 120))
        texts.append(" ".join(text))
        near = text[:]
        near[rng.randrange(len(near))] = "changed"
        texts += [" ".join(near), " ".join(text).upper()] if rng.random() < 0.4 else []
    texts += [" ".join(words(20) + passage[i:] + words(5)) for i in range(0, 40, 8)]
    texts += [None, "", " \n", "one", "One", "one two", texts[0], " ".join(["again"] * 80), "x" * 50_000, "\t".join(passage)]
    items = [" ".join(passage[5:17]), "one", "", None, "!?", " ".join(words(12)), texts[3], "again " * 12, "é1, B2"]
    root = str(tmp_path_factory.mktemp("tables"))
    docs, items = list(enumerate(texts)), [(f"item-{i}", text) for i, text in enumerate(items)]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{root}/benchmark.parquet")
    return root, docs, items


def test_near_duplicates(spark, tables):
    root, docs, _ = tables
    sets = {}
    for i, text in docs:
        words = SPACED.findall(_lower(text))
        sets[i] = {tuple(words[k:k + 4]) for k in range(max(1, len(words) - 3))} if words else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    found = near_duplicate_documents(spark, root).select("doc_id", "n_shingles", "component_id", "kept").collect()
    assert sorted(map(tuple, found)) == [(i, len(sets[i]), group[i], group[i] == i) for i in sorted(sets)]


def test_benchmark_passages(spark, tables):
    root, docs, items = tables
    windows = {}
    for item, text in items:
        words = ALPHANUMERIC.findall(_lower(text))
        for k in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[k:k + 10]), set()).add(item)
    want = []
    for i, text in docs:
        words, hit, met = ALPHANUMERIC.findall(_lower(text)), set(), set()
        for window, owners in windows.items():
            for k in range(len(words) - len(window) + 1):
                if tuple(words[k:k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    met |= owners
        want.append((i, len(words), len(hit), len(met), _digest(",".join(sorted(met))), bool(hit)))
    found = documents_against_benchmark(spark, root).select(
        "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated").collect()
    assert sorted(map(tuple, found)) == want


def test_repeated_passages(spark, tables):
    root, docs, _ = tables
    words = {i: SPACED.findall(text or "") for i, text in docs}
    windows = {i: [tuple(w[k:k + 35]) for k in range(len(w) - 34)] for i, w in words.items()}
    times = Counter(window for some in windows.values() for window in some)
    want = []
    for i, mine in words.items():
        gone = {k + j for k, window in enumerate(windows[i]) if times[window] > 1 for j in range(35)}
        kept = " ".join(w for k, w in enumerate(mine) if k not in gone)
        want.append((i, len(mine), len(gone), _digest(kept)))
    found = documents_without_repeated_passages(spark, root).select("doc_id", "n_words", "n_removed", "kept_sha256").collect()
    assert sorted(map(tuple, found)) == want
