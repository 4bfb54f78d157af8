"""Tokenizer alignment, centroid clustering and line removal against brute force. All texts and vectors
are made up for the tests."""

from __future__ import annotations

import bisect
import collections
import hashlib
import math
import os

import numpy as np
import pytest

from taxilens.llm import centroids, line_dedup, token_alignment

TEXTS = [None, "", " ", "one", "the cat sat on the mat", "the cat sat", "the cat sat", " two  spaces\n\nand\tlines ", "漢字 🙂🙂 Ünïcode's ß",
         "a▁b is not spelled", "<|endoftext|> <s> are plain text", "x" * 3000 + "1" * 2000, "====----==== 12345.678 foo_bar", "é   \x00."]


def _paths() -> list[str]:
    return [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in (token_alignment.BYTE_FILE, token_alignment.PIECE_FILE)]


def _groups(texts) -> list[list[tuple[list[int], list[int]]]]:
    """Groups of each text from one call of each tokenizer library and a plain search of common ends."""
    import sentencepiece
    from tokenizers import Tokenizer

    a, b = Tokenizer.from_file(_paths()[0]), sentencepiece.SentencePieceProcessor(model_file=_paths()[1])
    a.encode_special_tokens = True
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(c): c for c in plain} | {chr(256 + i): c for i, c in enumerate(c for c in range(256) if c not in plain)}
    out = []
    for t in texts:
        x, y = (a.encode(" " + t, add_special_tokens=False).ids, b.encode(t)) if t else ([], [])
        xs = [bytes(byte[c] for c in a.id_to_token(i)) for i in x]
        ys = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in y]
        groups = []
        if t and b"".join(xs) == (" " + t).encode() == b"".join(ys):
            x_end, y_end = (np.cumsum([len(v) for v in s]).tolist() for s in (xs, ys))
            ends = sorted({*x_end} & {*y_end})
            groups = [([], []) for _ in ends]
            for side, ids, stops in ((0, x, x_end), (1, y, y_end)):
                for i, e in zip(ids, stops, strict=True):
                    groups[bisect.bisect_left(ends, e)][side].append(i)
        out.append(groups)
    return out


def test_alignment_equals_plain_search(spark):
    df = spark.createDataFrame([(i, t, i * 2, "mine") for i, t in enumerate(TEXTS)], "doc_id long, text string, pairs int, groups string").repartition(3)
    rows = {r.doc_id: r for r in token_alignment.align(df, *_paths()).collect()}
    expected = _groups(TEXTS)
    size = 32_000
    for i, groups in enumerate(expected):
        got, links = rows[i].alignment, collections.Counter(x * size + y for a, b in groups for x in a for y in b)
        assert rows[i].pairs == i * 2 and rows[i].groups == "mine" and rows[i].text == TEXTS[i]
        assert (got.n_a, got.n_b, got.n_groups) == (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups))
        assert got.groups == ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        assert dict(zip(got.pairs, got.times)) == links and got.n_links == sum(links.values())
    assert rows[9].alignment.n_a == 0 and rows[10].alignment.n_a > 0


def test_link_scores_equal_plain_counts(spark):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "doc_id long, text string")
    aligned = token_alignment.align(df, *_paths()).select("doc_id", "alignment.pairs", "alignment.times")
    got = {r.doc_id: (r.n_best, r.count_sum) for r in token_alignment.score_links(aligned, 32_000).collect()}
    links = [[(x, y) for a, b in g for x in a for y in b] for g in _groups(TEXTS)]
    count = collections.Counter(p for doc in links for p in set(doc))
    top = collections.defaultdict(int)
    for (a, _), n in count.items():
        top[a] = max(top[a], n)
    assert got == {i: (sum(count[p] == top[p[0]] for p in doc), sum(count[p] for p in doc)) for i, doc in enumerate(links)}
    assert token_alignment.score_links(aligned.limit(0), 32_000).count() == 0


def test_sparse_product_equals_dense():
    rng = np.random.default_rng(2)
    a, b = rng.integers(0, 3, (7, 5)), rng.integers(0, 3, (5, 9))
    sparse = lambda m: token_alignment.merged(*np.nonzero(m), m[np.nonzero(m)], len(m))
    start, columns, values = token_alignment.product(sparse(a), sparse(b))
    dense = np.zeros((7, 9), dtype=int)
    dense[np.repeat(np.arange(7), np.diff(start)), columns] = values
    assert (dense == a @ b).all()


def test_hilbert_neighbours_touch():
    grid = np.stack(np.meshgrid(*[np.arange(4)] * 3), axis=-1).reshape(-1, 3)
    path = grid[centroids.hilbert_index(grid, 2).argsort()]
    assert (abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("scale", [1.0, 40_000.0])
def test_clusters_equal_brute_force(spark, scale):
    rng = np.random.default_rng(4)
    rows = [(i, (rng.normal(i % 3, 0.3, 4) * scale).tolist()) for i in range(300)] + [(7, [0.5] * 4)] * 50
    odd = [(900, None), (901, [1.0]), (902, [1.0, None, 1.0, 1.0]), (903, [math.nan] * 4), (904, [math.inf] * 4), (905, [1e9] * 4), (None, [1.0] * 4)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").repartition(5)
    found = centroids.cluster(df, k=5, rounds=4, dims=4)
    kept = rows + odd[-1:]
    x = np.array([[math.floor(v * 1024) for v in r[1]] for r in kept])
    name = lambda r: hashlib.sha256(f"3:{'' if r[0] is None else r[0]}".encode()).hexdigest()
    c = x[sorted(range(len(kept)), key=lambda j: (name(kept[j]), x[j].tolist()))[:5]]
    far = lambda: ((x[:, None] - c[None]) ** 2).sum(axis=2)
    for _ in range(4):
        to = far().argmin(axis=1)
        c = np.array([x[to == k].sum(axis=0) // (to == k).sum() if (to == k).any() else c[k] for k in range(len(c))])
    assert (found.centroids == c).all()
    key = lambda r: (r[0] is None, r[0] or 0, *r[1:])
    expected = [(r[0], int(k), int(d)) for r, k, d in zip(kept, far().argmin(axis=1), far().min(axis=1), strict=True)]
    assert sorted(map(tuple, found.vectors.collect()), key=key) == sorted(expected, key=key)


def test_no_vectors_give_no_clusters(spark):
    found = centroids.cluster(spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>"))
    assert len(found.centroids) == 0 and found.vectors.count() == 0


def test_common_lines_go_and_others_stay(spark):
    texts = ["Menu\nfirst text\n\n menu \x0b", "MENU\r\nsecond", "menu", "other\n", None, "", "ÄMENU\nmenu", "ämenu\n" + "long line\n" * 20_000 + "Menu"]
    df = spark.createDataFrame([(None, t, "h", 1, "row") for t in texts + texts[:1]], "doc_id long, text string, h string, line int, row string")
    got = sorted((r.text or "", r.lines.n_lines, r.lines.n_dropped, r.lines.kept, r.h, r.line, r.row) for r in line_dedup.drop_common_lines(df, min_docs=5).collect())

    def keys(t):
        return [x.strip(line_dedup.WHITE).translate({c: c + 32 for c in range(65, 91)}) for x in (t or "").split("\n")]
    rows = texts + texts[:1]
    seen = collections.Counter(k for t in rows for k in set(keys(t)) - {""})
    expected = []
    for t in rows:
        kept = [x for x, k in zip((t or "").split("\n"), keys(t), strict=True) if seen[k] < 5]
        expected.append((t or "", len(keys(t)), len(keys(t)) - len(kept), "\n".join(kept), "h", 1, "row"))
    assert got == sorted(expected) and seen["menu"] == 6
    assert line_dedup.drop_common_lines(df.limit(0)).count() == 0


def test_common_lines_match_sql(spark, data_root):
    import duckdb

    data = os.path.join(data_root, "sf0.01")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{data}/documents.parquet')")
    assert sorted(map(tuple, line_dedup.common_lines(spark, data).collect())) == sorted(con.execute(line_dedup.COMMON_LINES_SQL).fetchall())
