"""The secret query against a plain restatement of its fixed patterns."""

import hashlib
import re

from eventlens.llm import queries

PLAIN = {
    "assign": r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""",
    "access": r"(AKIA[A-Z0-9]+)",
    "hex": r"([0-9a-f]+)",
}
SHORTEST = {"assign": 6, "access": 20, "hex": 24}


def test_pattern_spans_of_every_document(spark, odd_dir):
    documents = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect()
    expected = []
    for doc_id, text in documents:
        spans = [(m.start(), k, f"{kind}:{m.start()}:{m.end()}") for k, (kind, pattern) in enumerate(PLAIN.items())
                 for m in re.finditer(pattern, text or "") if len(m.group(1)) >= SHORTEST[kind]]
        listed = [s for _, _, s in sorted(spans)]
        expected.append((doc_id, *(sum(s.startswith(kind) for s in listed) for kind in PLAIN),
                         hashlib.sha256(",".join(listed).encode()).hexdigest()))
    found = queries.document_secrets(spark, odd_dir).collect()
    assert sorted((tuple(r)[:5] for r in found), key=repr) == sorted(expected, key=repr)
    assert sum(e[1] for e in expected) > 0 and all("assign" in r.spans for r in found if r.n_assign)
