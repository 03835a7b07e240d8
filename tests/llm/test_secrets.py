"""Secret scans. All credentials here are made up for the tests."""

import random
from itertools import product

import numpy as np
import pytest

from eventlens.llm import secrets
from tests.llm.test_corpus_tools import ODD, frame, prose

TEXTS = [(i, prose(i, 20 + i % 80) + "\n" + prose(i + 1000, 30)) for i in range(400)]


@pytest.fixture(scope="module")
def tagger(spark):
    return secrets.train_tagger(frame(spark, TEXTS + ODD))


def test_pattern_spans():
    key, digest = "AKIA" + "Q7" * 8, "0af3" * 6
    text = f"é API_KEY = 'abc.12' token=short PassWord:\"secret=xyz123\" {key} {key[:19]} {digest} {digest[:23]} paſſword: abcdef"
    found = [(kind, text[start:end], text[at:end]) for kind, start, end, at in secrets.pattern_spans(text)]
    assert found == [
        ("assign", "API_KEY = 'abc.12", "abc.12"), ("assign", 'PassWord:"secret=xyz123', "secret=xyz123"),
        ("access", key, key), ("hex", digest, digest)]


def test_secrets_put_into_new_texts_are_found(tagger):
    pick, hit, put, wrong = random.Random(5), 0, 0, 0
    for i in range(300):
        value = secrets.made_up_secret(pick)
        before, after = prose(5000 + i, 25) + " ", " " + prose(6000 + i, 25)
        lead, tail = pick.choice(secrets.SECRET_PLACES[:-1]).split("{}")
        text = before + lead + value + tail + after
        start = len(before + lead)
        spans = tagger.spans([text])[0]
        put += 1
        hit += any(a < start + len(value) and b > start for a, b in spans)
        wrong += sum(b <= start or a >= start + len(value) for a, b in spans)
    assert hit >= 0.9 * put and wrong <= 0.05 * put


def test_best_tags_match_all_ways_tried(tagger):
    text = "key = Zk38fhQ2 or\nid 7\nnot x9-Q2jd8Fk2lsP0s"
    raw = text.encode() + b"\n"
    tokens = secrets.tokenize(raw, np.zeros(1, int))
    found, scores = tagger.tags(tokens), tagger.weights[tokens.features].sum(axis=1)
    assert [raw[a:b].decode() for a, b in zip(tokens.start, tokens.end)] == text.replace("-", " ").replace("=", "").split()
    for line in set(tokens.line):
        at = np.flatnonzero(tokens.line == line)
        best = max(product(range(3), repeat=len(at)), key=lambda way: sum(scores[at, way]) + sum(
            tagger.moves[a, b] for a, b in zip(way, way[1:])))
        assert tuple(found[at]) == best


def test_spans_do_not_depend_on_the_texts_around(tagger):
    texts = ["", "ü password is Zk38fhQ2mm", "\n\n", "token", "a b " * 50, "passphrase 'Zk3$8fhQ2mm' ü", "x"]
    assert tagger.spans(texts) == [tagger.spans([t])[0] for t in texts]


def test_odd_rows_and_pattern_spans_stay(spark, tagger):
    rows = [*ODD, (7, 'so password = "Zk38fhQ2mm4" ends')]
    docs = frame(spark, rows)
    found = docs.select("doc_id", secrets.find_secrets(docs.text, tagger).alias("spans")).collect()
    assert len(found) == len(rows)
    spans = {r.doc_id: [tuple(s) for s in r.spans] for r in found}
    assert spans[1] == spans[2] == spans[3] == [] and spans[7] == [("assign", 3, 26)]
    empty = frame(spark, [])
    assert secrets.train_tagger(empty).spans(["password is Zk38fhQ2mm"]) == [[]]
