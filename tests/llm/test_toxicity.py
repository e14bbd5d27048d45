"""The toxicity network: gradients, windows and held-out texts, which are made up for the tests."""

import numpy as np
import pytest

from loglens.llm import toxicity as T

MILD = [a + b for a in ("ka", "mo", "li", "su", "ñe") for b in ("ter", "nal", "vis", "dor", "日本")]
HARSH = ["grawl", "snirk", "vrotten"]


def made_up(seed, n, harsh=0):
    rng = np.random.default_rng(seed)
    words = rng.choice(MILD, n).tolist()
    for i in rng.integers(0, n, harsh):
        words[i] = str(rng.choice(HARSH)) + ("" if seed % 3 else str(rng.choice(MILD)))
    return " ".join(words)


def rows(first, n):
    return [(made_up(i, 30 + i % 200, 3 if i % 4 == 0 else 0), int(i % 4 == 0)) for i in range(first, first + n)]


def test_gradients_equal_differences():
    network = T.Network({b"kater": 1, b"monal": 2})
    network.weights = {k: v.astype(np.float64) for k, v in network.weights.items()}
    ids = {}
    windows = np.concatenate([w for text in (made_up(1, 60), made_up(2, 9)) for w in T.cut_windows(text, ids)])
    parts = network.inputs(list(ids))
    slope = np.linspace(-1, 1, len(windows))

    def loss():
        return float(network.forward(network.gates(network.vectors(*parts)), windows)[0] @ slope)

    vectors = network.vectors(*parts)
    grown = network.backward(parts, vectors, network.forward(network.gates(vectors), windows)[1], slope)
    for name, weights in network.weights.items():
        spot = np.unravel_index(np.argmax(np.abs(grown[name])), weights.shape)
        before = weights[spot]
        weights[spot] = before + 0.01
        up = loss()
        weights[spot] = before - 0.01
        assert (up - loss()) / 0.02 == pytest.approx(grown[name][spot], rel=0.02), name
        weights[spot] = before


def test_windows_cover_a_text_once_or_twice(monkeypatch):
    for n in (0, 1, 24, 47, 48, 49, 72, 73, 500):
        for piece in (1 << 18, 50):
            monkeypatch.setattr(T, "PIECE", piece)
            ids = {}
            text = " ".join(f"w{'abcdefghij'[i // 100]}{'abcdefghij'[i // 10 % 10]}{'abcdefghij'[i % 10]}" for i in range(n))
            found = [w for w in T.cut_windows(text, ids)]
            windows = np.concatenate(found) if found else np.zeros((0, T.WINDOW), int)
            assert [w[0] for w in windows] == [1 + i * T.STEP for i in range(len(windows))]
            assert set(windows.ravel().tolist()) - {0} == set(range(1, n + 1))


def test_held_out_texts(spark):
    network = T.fit_network(rows(0, 400))
    held = rows(1000, 200)
    buried = made_up(5, 30_000) + " grawl snirk vrotten " + made_up(7, 30_000)
    odd = [None, "", " 12 !", "日本語テキスト" * 500, buried, made_up(5, 60_000)]
    docs = spark.createDataFrame([(i, True, t, "x") for i, t in enumerate([t for t, _ in held] + odd)], "doc_id long, held_out boolean, text string, score string")
    found = {r.doc_id: r for r in T.score_texts(docs, network).collect()}
    assert np.mean([found[i].predicted == label for i, (_, label) in enumerate(held)]) > 0.97
    assert [found[len(held) + i].score for i in range(3)] == [0, 0, 0]
    assert found[len(held) + 4].predicted == 1 and found[len(held) + 5].predicted == 0
    assert T.score_texts(docs.where("false"), network).count() == 0


def test_without_labels(spark):
    docs = spark.createDataFrame([(1, False, "a word")], "doc_id long, held_out boolean, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert T.fit_network(T.labelled_sample(docs, labels)) is None
    assert [tuple(r) for r in T.score_texts(docs, None).collect()] == [(1, False, 0.0, 0)]
