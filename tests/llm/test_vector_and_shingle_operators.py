"""Whitening, vector codes and the shingle join against plain models, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re

import numpy as np
import pytest

from tillwise.llm import shingle_join, vector_codes, whitening

SCHEMA = "vec_id long, embedding array<float>, label int, x string, n int"


def vectors(n: int, dimensions: int) -> list[list[float]]:
    pick = np.random.default_rng(3)
    centres = pick.standard_normal((4, dimensions))
    return [(centres[i % 4] + pick.standard_normal(dimensions) * (0.5 + (np.arange(dimensions) % 5) / 5)).astype(np.float32).tolist()
            for i in range(n)]


@pytest.fixture(scope="module")
def embedded(spark):
    good = vectors(300, 12)
    good += good[:40] + [good[0]] * 30  # repeated rows
    odd = [None, [], [None] * 12, [math.nan] + [0.0] * 11, [0.5] * 11 + [math.inf], [0.5] * 5]
    rows = [(i, v, None if i % 5 == 0 else i % 3, "x", i) for i, v in enumerate(good + odd)] + [(None, good[5], 1, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(4), good + [good[5]]


def test_whitening_equals_a_dense_decomposition(embedded):
    df, good = embedded
    found = whitening.whiten(df).toPandas()
    x = np.floor(np.array(good, dtype=float) * 1024).astype(int) + 100_000
    n = len(x)
    centred = (x - x.mean(axis=0))
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    values, directions = values[::-1][:8], directions[:, ::-1][:, :8]
    assert len(found) == n * 8 and (found.n == n).all() and (found.identity_error < 1e-9).all()
    expected = centred @ directions / np.sqrt(values)
    own = found[found.id.notna()].pivot(index="id", columns="component", values="whitened").to_numpy()
    assert np.allclose(np.abs(own), np.abs(expected[:-1]), atol=1e-8)
    assert np.allclose(found.groupby("component").explained.first(), values / np.trace(centred.T @ centred / n))
    deviation = {i: sum((n * int(a) - int(s)) ** 2 for a, s in zip(row, x.sum(axis=0))) for i, row in enumerate(x[:-1])}
    assert all(deviation[r.id] == r.deviation for r in found[found.id.notna()].itertuples())


def test_whitening_of_equal_vectors_or_none_has_no_rows(embedded):
    df, _ = embedded
    assert whitening.whiten(df.where("false")).count() == 0
    assert whitening.whiten(df.where("vec_id in (0, 340, 341)")).count() == 0


@pytest.mark.parametrize("dimensions", [3, 20, 150])
def test_eigenpairs_of_close_values(dimensions):
    turn = np.linalg.qr(np.random.default_rng(dimensions).standard_normal((dimensions, dimensions)))[0]
    full = (turn * np.linspace(1, 1.5, dimensions)) @ turn.T
    values, directions = whitening.leading_eigenpairs(lambda block: full @ block, dimensions, 8)
    assert np.allclose(values, np.linspace(1, 1.5, dimensions)[::-1][:8], rtol=0, atol=1e-13)
    assert np.abs(full @ directions - directions * values).max() < 1e-13


def plain_codes(x: np.ndarray, parts: int, entries: int, rounds: int):
    books, codes, errors = [], [], 0
    for own in np.array_split(x, parts, axis=1):
        book = own[:entries].copy()
        for step in range(rounds + 1):
            distance = np.square(own[:, None] - book).sum(axis=2)
            code = distance.argmin(axis=1)
            for e in range(len(book)) if step < rounds else ():
                if (code == e).any():
                    book[e] = own[code == e].sum(axis=0) // (code == e).sum()
        books.append(book), codes.append(code)
        errors = errors + distance.min(axis=1)
    return books, np.column_stack(codes), errors


def test_codes_equal_comparing_every_part_with_every_entry(embedded):
    df, good = embedded
    found = vector_codes.quantise(df, parts=5, block_rows=90).toPandas()
    books, codes, errors = plain_codes(np.floor(np.array(good, dtype=float) * 4096).astype(int), 5, 16, 6)
    digest = hashlib.sha256(",".join(str(v) for book in books for v in book.ravel()).encode()).hexdigest()
    assert len(found) == len(good) and set(found.codebooks_sha256) == {digest}
    labels = [None if i % 5 == 0 else i % 3 for i in range(len(good) - 1)] + [1]
    for r in found.itertuples():
        i = len(good) - 1 if math.isnan(r.id) else int(r.id)
        assert (r.code, r.error) == (bytes(codes[i].tolist()).hex(), errors[i])
        assert r.label_error == sum(e for e, label in zip(errors, labels) if label == labels[i])


def test_codes_of_few_vectors_and_of_none(embedded):
    df, _ = embedded
    assert vector_codes.quantise(df.where("false")).count() == 0
    few = vector_codes.quantise(df.where("vec_id < 3")).collect()
    assert len(few) == 3 and all(r.error == 0 for r in few)


def test_trees_agree_with_full_comparison_whatever_the_points():
    pick = np.random.default_rng(5)
    for n, width, spread in ((1, 3, 9), (200, 2, 3), (900, 4, 1000), (900, 1, 50)):
        points = pick.integers(-spread, spread, (n, width))
        entries = np.vstack([points[:5], points[:2], pick.integers(-spread, spread, (4, width))])
        distance = np.square(points[:, None] - entries).sum(axis=2)
        code, error = vector_codes.assign(tree := vector_codes.build_tree(points), entries)
        assert (code == distance.argmin(axis=1)).all() and (error == distance.min(axis=1)).all()
        sums = vector_codes.sums_by_entry(tree, entries)
        assert all((sums[e, :-1] == points[code == e].sum(axis=0)).all() and sums[e, -1] == (code == e).sum() for e in range(len(entries)))


def family(seed: int, n: int, edits: int, length: int = 120) -> list[str]:
    """Texts with one template, each with some words of its own."""
    pick = random.Random(seed)
    base = [f"w{pick.randrange(400)}" for _ in range(length)]
    texts = []
    for i in range(n):
        own = list(base)
        for _ in range(edits):
            own[pick.randrange(length)] = f"own{seed}.{i}.{pick.randrange(9)}"
        texts.append(" ".join(own))
    return texts


def test_shingle_links_equal_comparing_all_pairs(spark):
    texts = [None, "", " \n ", "one", "ONE", "one two", "a a a a a a a a", "a a a a a", "é ü 日本 x y z", "É ü 日本 x y z"]
    texts += family(1, 40, 2) + family(2, 40, 3) + family(3, 30, 4) + family(4, 3, 1, 4000) + family(5, 1, 0) * 25
    texts += [family(6, 1, 0)[0] + " tail" * i for i in range(12)]
    rows = [(i, t, "x", i) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, key string, n int").repartition(4)
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    component = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b) and component[i] != component[j]:
                low, high = sorted((component[i], component[j]))
                component = [low if c == high else c for c in component]
    found = {r.id: (r.n_shingles, r.component_id) for r in shingle_join.linked_texts(df).collect()}
    assert found == {i: (len(s), component[i]) for i, s in enumerate(sets)}
    assert 20 < len(set(component)) < len(texts) - 40
    assert shingle_join.linked_texts(df.where("false")).count() == 0
