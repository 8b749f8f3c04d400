"""Duplicate detection against brute force on small rows, odd ones included."""

import hashlib
import random
import time
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
import xxhash

from starloom.llm.embedding_dedup import embedding_duplicates
from starloom.llm.exact_dedup import chunk_ends, exact_duplicates
from starloom.llm.line_dedup import PARTS, similar_lines
from starloom.llm.simhash import BKTrees, fingerprint, simhash_duplicates
from starloom.llm.suffix_dedup import SuffixIndex, remove_repeats
from starloom.llm.tables import connected_components
from starloom.sources.warehouse import state_root

DOCS = "doc_id long, text string, chunks string, row int"


def prose(seed: int, words: int) -> str:
    """Made-up words, enough of them rare to tell texts apart."""
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdeé", k=pick.randint(1, 6))) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    long = prose(1, 9000)
    near = prose(2, 300).split()
    found = [None, "", "", " \n\t ", "one", "one", "One", long, long, long[:-1] + "x", prose(3, 80), "a" * 3000]
    found += [" ".join(near[:n] + ["changed"] + near[n + 1 :]) for n in (5, 100, 299)] + [" ".join(near)] * 3
    return found + [prose(9, 40) + "\n" + prose(4, 150) + f"\n{n}" for n in range(4)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts under shuffled ids, with columns named like those the operators make."""
    rows = [(7 * n % 101, t, "x", n) for n, t in enumerate(texts)] + [(None, "no id", None, None)]
    return spark.createDataFrame([*rows, rows[4]], DOCS)


def components(ids, linked):
    """Smallest id reachable from each, by brute force."""
    label = {i: i for i in ids}
    for _ in ids:
        for a in ids:
            for b in ids:
                if linked(a, b):
                    label[a] = min(label[a], label[b])
    return label


def test_exact_duplicates_match_equal_texts(docs):
    rows = docs.collect()
    size = Counter(r.text or "" for r in rows)
    largest = {}
    for r in rows:
        largest[r.text or ""] = max(largest.get(r.text or "", -1), -1 if r.doc_id is None else r.doc_id)
    found = exact_duplicates(docs).collect()
    digest = {hashlib.sha256(t.encode()).hexdigest(): t for t in size}
    assert len(found) == len(rows)
    for r in found:
        text = digest[r.text_sha256]
        assert r.group_size == size[text]
        if r.doc_id is not None:
            assert r.keep_id == largest[text] and r.kept == (r.doc_id == largest[text])


def test_chunks_cover_a_text_and_follow_its_content():
    data = prose(5, 20000).encode()
    ends = chunk_ends(data)
    assert ends[-1] == len(data) and all(a < b for a, b in zip(ends, ends[1:]))
    moved = {e - 3 for e in chunk_ends(b"xyz" + data)}
    assert len(moved & set(ends)) > len(ends) // 2


def test_fingerprint_follows_its_definition():
    for text in ("", " \t", "one Two", "É a B\x0bc d a B c", prose(6, 500)):
        words = text.encode().lower().split()
        shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        assert fingerprint(text) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_bk_trees_find_every_pair_in_the_radius():
    pick = np.random.default_rng(3)
    base = pick.integers(0, 2**63, 40, dtype=np.uint64)
    flips = np.uint64(1) << pick.integers(0, 64, 400, dtype=np.uint64)
    values = np.unique(base[pick.integers(0, 40, 400)] ^ flips)
    buckets = np.sort(pick.integers(0, 3, len(values)))
    found = {(int(a), int(b)) for q, n in BKTrees(buckets, values).within(2) for a, b in zip(q, n)}
    for i, value in enumerate(values):
        for j in np.flatnonzero((np.bitwise_count(values ^ value) <= 2) & (buckets == buckets[i])):
            assert i == j or (i, int(j)) in found or (int(j), i) in found


def test_simhash_components(docs):
    found = simhash_duplicates(docs).collect()
    prints = {r.doc_id: fingerprint(r.text) for r in docs.collect() if r.doc_id is not None}
    want = components(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    assert len(found) == docs.count()
    for r in found:
        if r.doc_id is not None:
            assert (r.fingerprint, r.component_id) == (f"{prints[r.doc_id]:016x}", want[r.doc_id])


def test_embedding_links(spark):
    pick = np.random.default_rng(1)
    base = pick.standard_normal((12, 8))
    vectors = [[float(x) for x in base[n % 12] + 0.25 * pick.standard_normal(8)] for n in range(150)]
    vectors += [vectors[3], [2 * x for x in vectors[3]], vectors[0][:7]]
    odd = [None, [], [0.0] * 8, [None] + [1.0] * 7, [float("nan")] * 8, [float("inf")] * 8]
    table = spark.createDataFrame([*enumerate(vectors + odd)], "vec_id long, embedding array<double>")

    def linked(a, b):
        x, y = vectors[a], vectors[b]
        return len(x) == len(y) and np.dot(x, y) >= 0.9 * np.linalg.norm(x) * np.linalg.norm(y)

    ids = range(len(vectors))
    want = components(ids, linked)
    found = {r.vec_id: r for r in embedding_duplicates(table, recall=0.999999).collect()}
    assert len(found) == len(vectors + odd)
    for i in found:
        links = sum(linked(i, j) for j in ids if j != i) if i in want else 0
        assert (found[i].n_links, found[i].component_id) == (links, want.get(i, i))
        assert found[i].kept == (found[i].component_id == i)


def test_repeats_are_removed_bytewise(docs):
    span, starts = 60, Counter()
    rows = [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    for _, data in rows:
        starts.update(data[i : i + span] for i in range(len(data) - span + 1))
    want = Counter()
    for doc_id, data in rows:
        gone = np.zeros(len(data) + 1, int)
        for i in range(len(data) - span + 1):
            if starts[data[i : i + span]] > 1:
                gone[i] += 1
                gone[i + span] -= 1
        gone = np.cumsum(gone)[:-1] > 0
        kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
        want[doc_id, len(data), int(gone.sum()), int((np.diff([0, *gone]) == 1).sum()), kept] += 1
    for options in ({"batches": 1}, {"batches": 4}, {"crowd": 1}):
        found = remove_repeats(docs, span=span, keep_text=True, **options).collect()
        assert Counter((r[0], r[1], r[2], r[3], bytes(r.kept)) for r in found) == want


def test_no_task_indexes_a_passage_that_many_documents_share(spark, monkeypatch):
    passage, most = prose(20, 60)[:150], []
    rows = [(n, prose(100 + n, 40) + passage + prose(900 + n, 40)) for n in range(100)]
    docs, add = spark.createDataFrame(rows, "doc_id long, text string"), SuffixIndex.add

    def watched(self, batch):
        most.extend(r["count"] for r in batch.groupBy("anchor").count().collect())
        return add(self, batch)

    monkeypatch.setattr(SuffixIndex, "add", watched)
    found = remove_repeats(docs, span=140, batches=1, keep_text=True, crowd=20).collect()
    assert max(most, default=0) <= 20 and len(found) == 100
    assert all(passage.encode() not in r.kept and r.n_removed >= len(passage.encode()) for r in found)


def test_similar_lines(spark):
    line = "alpha beta gamma delta epsilon zeta eta theta iota kappa".split()
    texts = ["\n".join([" ".join(line), "", "solo"]), " ".join([*line[:9], "lambda"]), " ".join(line[::-1]) + "\nnew"]
    texts += [None, "", " ".join(line[:7]), "solo\t\nsolo again and again"]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").withColumnRenamed("text", "body")
    found = {r.doc_id: r.kept_text for r in similar_lines(docs, text_col="body").collect()}
    want = {0: texts[0], 1: "", 2: "new", 3: "", 4: "", 5: texts[5], 6: "solo again and again"}
    assert found == want


@pytest.mark.parametrize("similarity", [0.5, 0.75, 0.8, 1.0])
def test_similar_lines_match_brute_force(spark, similarity):
    pick = random.Random(8)
    lines = [pick.sample(range(60), pick.randint(1, 24)) for _ in range(40)]
    for _ in range(160):  # made-up edits of earlier lines
        line = [w for w in pick.choice(lines) if pick.random() > 0.07]
        lines.append(line + pick.sample(range(60, 90), pick.randint(0, 2)) or [1])
    pick.shuffle(lines)
    sets = [frozenset(line) for line in lines]

    def linked(a, b):
        return len(a & b) >= similarity * len(a | b) - 1e-9

    texts = [" ".join(f"w{w}" for w in line) for line in lines]
    rows = [(n, "\n".join(texts[4 * n : 4 * n + 4])) for n in range(50)]
    found = {r.doc_id: r for r in similar_lines(spark.createDataFrame(rows, "doc_id long, text string"), similarity).collect()}
    for n, _ in rows:
        places = range(4 * n, 4 * n + 4)
        kept = [texts[p] for p in places if not any(linked(sets[p], s) for s in sets[:p])]
        assert found[n].kept_text == "\n".join(kept)
        assert found[n].n_links == sum(linked(sets[p], s) for p in places for s in set(sets) - {sets[p]})


def test_similar_lines_leave_no_shuffle_files_of_earlier_steps(spark):
    def shuffled():
        disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
        files = disk.getAllFiles()
        return {name for name in (files.apply(i).getName() for i in range(files.size())) if name.startswith("shuffle_")}

    docs = spark.createDataFrame([(n, prose(n // 2, 30)) for n in range(40)], "doc_id long, text string")
    before = shuffled()
    result = similar_lines(docs)
    for _ in range(50):
        if not shuffled() - before:
            break
        time.sleep(0.1)
    assert not shuffled() - before
    assert result.where("n_removed = 1").count() == 20


def test_similar_lines_store_no_row_for_each_link(spark):
    def stored():
        return set(Path(state_root(spark), "starloom/llm").glob("line-links-*"))

    line = prose(5, 40)
    docs = spark.createDataFrame([(n, f"{line} edit{n}") for n in range(30)], "doc_id long, text string")
    before = stored()
    assert {r.n_links for r in similar_lines(docs).collect()} == {29}
    links = spark.read.parquet(*map(str, stored() - before))
    assert links.groupBy("set").count().count() == 30
    assert links.count() <= 30 * PARTS


def test_components_of_a_long_path_and_a_star(spark):
    path = [(i, i + 1) for i in range(100, 160)]
    star = [(5, i) for i in range(6, 90)] + [(7, 7)]
    links = spark.createDataFrame([(b, a) for a, b in path] + star, "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {i: 100 for i in range(101, 161)} | {i: 5 for i in range(6, 90)}


def test_empty_tables(spark):
    empty = spark.createDataFrame([], DOCS)
    for operator in (exact_duplicates, simhash_duplicates, remove_repeats, similar_lines):
        assert operator(empty).count() == 0
    assert embedding_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
