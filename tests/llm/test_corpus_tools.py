"""Corpus operators against brute-force versions and exact round trips, on small made-up rows."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from eventlens.llm import (
    fingerprints,
    jaccard_join,
    language_id,
    line_dedup,
    nearest,
    piece_codec,
    quality,
    source_mix,
    surrogates,
)

SCHEMA = "doc_id bigint, text string, source string, score double, id bigint"


def frame(spark, texts, **more):
    """Documents with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, None, 1.0, 7) for i, t in texts], SCHEMA)


def prose(seed, words):
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefgh", k=pick.randint(2, 6))) for _ in range(words))


ODD = [(1, None), (2, ""), (3, " \n "), (None, "a b c"), (4, "a b c"), (4, "a b c"), (5, prose(5, 30_000))]


def brute_classes(rows, width, percent):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()

    sets = [shingles(t) for _, t in rows]
    least = [i for i, _ in rows]
    changed = True
    while changed:
        changed = False
        for a in range(len(rows)):
            for b in range(len(rows)):
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and least[b] < least[a]:
                    least[a], changed = least[b], True
    return sorted((i, len(s), c) for (i, _), s, c in zip(rows, sets, least, strict=True))


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_near_duplicates_match_brute_force(spark, width, percent):
    pick, rows = random.Random(1), []
    for i in range(160):
        words = prose(i % 6, 60).split()
        for _ in range(pick.randint(0, 5)):
            words[pick.randrange(len(words))] = pick.choice(["x", "y", str(i)])
        rows.append((i, " ".join(words[:pick.choice([2, 55, 60, 60, 60])])))
    rows += [(900, None), (901, "")]
    found = jaccard_join.near_duplicates(frame(spark, rows), width=width, percent=percent)
    assert sorted(map(tuple, found.collect())) == brute_classes(rows, width, percent)


def test_near_duplicates_take_few_shuffles(spark):
    # every shuffle leaves files of each task on disk, however few rows there are
    words = prose(3, 120).split()
    rows = [(i, " ".join(words[i:i + 60])) for i in range(40)]
    new_shuffle = spark.sparkContext._jsc.sc().newShuffleId
    first = new_shuffle()
    found = jaccard_join.near_duplicates(frame(spark, rows)).collect()
    assert new_shuffle() - first < 60
    assert {r.component_id for r in found} == {0}


def joined_rows(found):
    """Rows that the joins of a query's plan put out."""
    found.collect()
    plans, rows = [found._jdf.queryExecution().executedPlan()], 0
    while plans:
        plan = plans.pop()
        name = plan.nodeName()
        if name == "AdaptiveSparkPlan":
            plans.append(plan.executedPlan())
        elif name.endswith("QueryStage"):
            plans.append(plan.plan())
        elif name.endswith("Join"):
            rows += plan.metrics().apply("numOutputRows").value()
        children = plan.children()
        plans += [children.apply(i) for i in range(children.size())]
    return rows


def test_long_texts_are_not_paired_once_per_common_shingle(spark):
    # made-up copies with so many edits that hardly any two link, though they share hundreds of shingles
    pick, original, rows = random.Random(2), prose(4, 2000).split(), []
    for i in range(12):
        rows.append((i, " ".join(w if pick.random() < 0.975 else str(pick.random()) for w in original)))
    docs = frame(spark, rows)
    regions = jaccard_join._signatures(docs, "doc_id", "text", 5, 80)
    prefixes = jaccard_join._rare_prefixes(regions, regions.drop("id", "version", "region"))
    unlinked = spark.createDataFrame([], "node bigint, component bigint")
    pairs = jaccard_join._pairs_between_classes(jaccard_join._mixed_buckets(prefixes, unlinked), 80)
    assert pairs.count() == 66
    assert joined_rows(pairs) < 3 * 66
    assert sorted(map(tuple, jaccard_join.near_duplicates(docs).collect())) == brute_classes(rows, 5, 80)


def test_one_document_of_each_class_is_kept(spark):
    kept = jaccard_join.keep_one_per_class(frame(spark, ODD + [(6, "a  B c")]))
    assert kept.columns == ["doc_id", "text", "source", "score", "id"]
    assert sorted((r.doc_id or 0, len(r.text or "")) for r in kept.collect()) == [
        (0, 5), (1, 0), (2, 0), (3, 3), (5, len(ODD[-1][1]))]


def test_repeated_lines_go_and_first_copies_stay(spark):
    long, short = "a line that stands in many texts", "end"
    rows = [(1, f"{long}\none of its own\n{short}"), (2, f"new words in this text\n{long}\n{short}"),
            (3, f"{short}\nnothing else is repeated"), (4, long), (5, f"{long}\n{long}\n\nlast")]
    kept = {r.doc_id: (r.text, r.n) for r in line_dedup.drop_repeated_lines(
        frame(spark, rows), removed_col="n").collect()}
    assert kept == {1: (rows[0][1], 0), 2: ("new words in this text\nend", 1), 3: (rows[2][1], 0), 4: ("", 1), 5: ("\nlast", 2)}


def brute_kept_lines(texts, min_chars):
    """Lines left in each text when every run of ``min_chars`` characters that stands earlier is deleted."""
    seen, out = {}, []
    for doc, text in enumerate(texts):
        lines, gone = text.split("\n"), set()
        for start in range(len(lines)):
            for stop in range(start + 1, len(lines) + 1):
                run = tuple(lines[start:stop])
                if sum(map(len, run)) >= min_chars:
                    first, end = seen.setdefault(run, (doc, stop))
                    if first < doc or end <= start:
                        gone.update(range(start, stop))
        out.append([line for i, line in enumerate(lines) if i not in gone])
    return out


def test_only_runs_that_stood_together_before_are_deleted(spark):
    # made-up texts of short stock lines, some with a passage of an earlier text
    pick = random.Random(4)
    stock = [prose(1000 + i, pick.choice([1, 1, 2, 6])) for i in range(60)]
    texts = []
    for i in range(60):
        lines = pick.choices(stock, k=25)
        if i % 3 == 2:
            lines[5:5] = texts[i - 2].split("\n")[8:8 + pick.randint(2, 9)]
        texts.append("\n".join(lines))
    texts.append("\n".join(["ten digits"] * 5))
    kept = line_dedup.drop_repeated_lines(frame(spark, list(enumerate(texts)))).orderBy("doc_id").collect()
    assert [r.text for r in kept] == ["\n".join(lines) for lines in brute_kept_lines(texts, line_dedup.MIN_CHARS)]


def test_copies_with_blank_lines_become_empty(spark):
    text = "\n".join(["", prose(1, 9), "", " ", prose(2, 9), ""])
    kept = line_dedup.drop_repeated_lines(frame(spark, [(1, text), (2, text)]), removed_col="n").orderBy("doc_id").collect()
    assert [(r.text, r.n) for r in kept] == [(text, 0), ("", 6)]


def test_fingerprints_add_up_and_ignore_order(spark):
    rows = spark.createDataFrame([("a b c\nd e f", "d e f\na b c", "a b c", "d e f")], "x string, y string, p string, q string")
    print_of = {c: fingerprints.text_fingerprint(F.col(c)) for c in rows.columns}
    got = rows.select(
        (print_of["x"] == print_of["y"]).alias("order"), (print_of["x"] == print_of["p"]).alias("part"),
        (fingerprints.add_fingerprints(print_of["p"], print_of["q"]) == print_of["x"]).alias("sum"),
        (fingerprints.subtract_fingerprints(print_of["x"], print_of["q"]) == print_of["p"]).alias("rest")).first()
    assert tuple(got) == (True, False, True, True)


def test_exact_numbers_are_sums_of_digest_parts(spark):
    text = "one two\n\nGrüße, 世界\none two"
    found = frame(spark, [(1, text)]).select(fingerprints.text_fingerprint(F.col("text")).alias("f")).first().f
    digests = [hashlib.sha512(p.encode()).hexdigest() for p in text.split("\n")]
    assert found[:fingerprints.EXACT] == [
        sum(int(d[i:i + 8], 16) for d in digests) % 2 ** 32 for i in range(0, 128, 8)]


def test_piece_ids_equal_the_library_and_decode_exactly():
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], piece_codec.MODEL_FILE)
    library, codec = sentencepiece.SentencePieceProcessor(model_file=path), piece_codec.PieceCodec(piece_codec.read_pieces(path))
    for text in ["", " ", "  two  spaces ", "line\nends\r\n", "Grüße, 世界 😀", "<s>", "a" * 5000, "ab" * 3000, prose(3, 3000)]:
        ids = codec.encode(text).tolist()
        assert ids == library.encode(text)
        assert codec.decode(ids) == text or not text


def test_short_words_take_few_steps():
    codec = piece_codec.PieceCodec(piece_codec.read_pieces())
    pick, steps = random.Random(5), []
    known = codec._fits

    def counted(before, piece):
        steps.append(piece)
        return known(before, piece)

    codec._fits = counted
    syllables = ["tion", "er", "the", "ing", "ou", "ß", "heit", "é", "\n", "世", "x", "."]
    words = [piece_codec.SPACE + "".join(pick.choices(syllables, k=pick.randint(1, 6))) for _ in range(2000)]
    plain = [codec.search(word) for word in words]
    searched = len(steps)
    codec.neighbours.clear()
    assert [list(codec.search_word(word)) for word in words] == plain
    assert len(steps) - searched < searched
    codec.neighbours.clear()
    steps.clear()
    codec.encode("".join(words).replace(piece_codec.SPACE, " ")[1:])
    assert len(steps) < searched


def test_texts_are_encoded_and_decoded_in_one_step(spark, monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], piece_codec.MODEL_FILE)
    pieces = piece_codec.read_pieces(path)
    monkeypatch.setattr(piece_codec, "PORTION_IDS", 3)
    rows = [*ODD, (7, "x" * 5000), (8, "words in a row " * 20)]
    found = piece_codec.encode_rows(frame(spark, rows), pieces, decode=True)
    codec = piece_codec.PieceCodec(pieces)
    assert sorted(((r.row.doc_id, r.row.id, r.ids, r.decoded) for r in found.collect()), key=repr) == sorted(
        ((i, 7, None if t is None else codec.encode(t).tolist(), t) for i, t in rows), key=repr)
    assert max(map(len, codec.words)) <= piece_codec.LONGEST_REMEMBERED


def test_other_kinds_of_models_are_refused(monkeypatch):
    import sentencepiece

    # models of other kinds score pieces by their logarithmic chance, not by rank
    monkeypatch.setattr(sentencepiece.SentencePieceProcessor, "get_score", lambda model, i: -1.5)
    with pytest.raises(ValueError, match="merged pairs"):
        piece_codec.read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], piece_codec.MODEL_FILE))


@pytest.mark.parametrize("weights", [
    {"a": 5, "b": 3, "c": 1.5, None: 0.5}, {i: 1 if i else 9.5 for i in range(20)}, {i: 1 if i else 600 for i in range(1200)}])
def test_sources_stay_within_a_block_of_their_share(spark, weights):
    # as many rows as fill 6,000 places, and a few more
    total, places = sum(weights.values()), 6000
    rows = spark.createDataFrame([(s, int(w / total * places) + 3) for s, w in weights.items()], "source string, n int")
    docs = rows.select("source", F.explode(F.sequence(F.lit(1), "n")).alias("doc_id"))
    mixed = source_mix.mix_sources(docs, {s if s is None else str(s): w for s, w in weights.items()}, block_rows=1)
    filled = mixed.where(F.col("position") < places).orderBy("position").collect()
    assert [r.position for r in filled] == list(range(places))
    order = np.array([str(r.source) for r in filled])
    for source, weight in list(weights.items())[:20]:
        assert abs(np.cumsum(order == str(source)) - np.arange(1, places + 1) * weight / total).max() < 1


def test_no_random_mix_is_a_block_off_its_weights():
    pick = random.Random(8)
    for _ in range(200):
        weights = {i: pick.random() ** pick.choice([1, 4, 12]) + 1e-9 for i in range(pick.randint(1, 40))}
        parts = source_mix.whole_parts(weights)
        cycle = sum(parts.values())
        assert cycle <= source_mix.CYCLE and min(parts.values()) > 0
        sources, blocks = source_mix.block_places(list(parts.values()), 3000)
        length = len(sources)
        for number, source in enumerate(parts):
            taken = np.cumsum(sources == number)
            assert blocks[sources == number].tolist() == list(range(taken[-1]))
            assert abs(taken - np.arange(1, length + 1) * parts[source] / cycle).max() < 1
            assert abs(parts[source] / cycle - weights[source] / sum(weights.values())) < 1e-4


def test_cycles_follow_each_other_without_a_gap(spark):
    docs = spark.range(900).selectExpr("id doc_id", "if(id % 3 = 0, 'a', 'b') source", "'old' Position")
    mixed = source_mix.mix_sources(docs, {"a": 1, "b": 2}, block_rows=2).orderBy("position").collect()
    assert mixed[0].asDict().keys() == {"doc_id", "source", "position"}
    assert [r.position for r in mixed] == list(range(900))
    assert all(sorted(r.source for r in mixed[i:i + 6]) == list("aabbbb") for i in range(0, 900, 6))


def test_mixing_keeps_every_row(spark):
    rows = [(i % 90, "t", s, 1.0, 7) for i in range(100) for s in ("a", "b", None)]
    mixed = source_mix.mix_sources(spark.createDataFrame(rows, SCHEMA), {"a": 2, "b": 1}).orderBy("position").collect()
    assert len(mixed) == 300 and len({r.position for r in mixed}) == 300
    assert [r.source for r in mixed[-100:]] == [None] * 100


def test_nearest_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((3000, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16)]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    found = nearest.nearest_neighbours(df, df.where("vec_id % 100 = 0"), k=5).collect()
    hits = 0
    for q in range(0, 3000, 100):
        scores = vectors @ vectors[q]
        scores[q] = -np.inf
        hits += len({r.vec_id for r in found if r.query_id == q} & set(np.argsort(-scores)[:5].tolist()))
    assert len(found) == 150 and hits >= 0.9 * 150


def neighbours_by_whole_strings(ids, rows, query_ids, queries, k, longest, trees, share, seed=7):
    """What the forest leads to, from strings of full length for all vectors."""
    size = rows.shape[1] + 1
    spots = nearest._raised(rows, longest), np.hstack([queries / np.linalg.norm(queries, axis=1)[:, None], np.zeros((len(queries), 1))])
    own, asked = (np.array([[nearest._symbols(x, r) for r in nearest._rotations(size, trees, nearest.SYMBOLS, at, seed)]
                            for at in range(nearest.SYMBOLS)]) for x in spots)
    for q, query in enumerate(queries):
        shared = np.logical_and.accumulate(own == asked[:, :, q, None])
        least = max(share * len(rows), nearest.LEAST_CANDIDATES, 4 * k)
        seen = next((s.any(axis=0) for s in shared[::-1] if s.sum() >= least), np.full(len(rows), True))
        met = (seen & (ids != query_ids[q])).nonzero()[0]
        scores = (rows[met] * query).sum(axis=1)
        best = np.lexsort((ids[met], -scores))[:k]
        yield int(query_ids[q]), ids[met][best].tolist(), scores[best].tolist()


def test_strings_are_written_only_as_far_as_queries_descend(monkeypatch):
    rng = np.random.default_rng(3)
    rows = rng.standard_normal((3000, 8))
    rows[:200] = rows[0] + rng.standard_normal((200, 8)) / 50  # one dense group
    rows[200:230] = rows[200]                                  # equal vectors
    ids, asked = rng.permutation(3000), np.arange(0, 3000, 40)
    args = ids, rows, ids[asked], rows[asked], 5, np.linalg.norm(rows, axis=1).max(), 16, 0.1
    monkeypatch.setattr(nearest, "LEAST_CANDIDATES", 100)
    expected, written, symbols = list(neighbours_by_whole_strings(*args)), [], nearest._symbols
    monkeypatch.setattr(nearest, "_symbols", lambda unit, rotation: written.append(len(unit)) or symbols(unit, rotation))
    assert [(q, i.tolist(), s.tolist()) for q, i, s in nearest.search_shard(*args)] == expected
    assert 16 * 3075 < sum(written) < 3 * 16 * 3075


def test_phrases_equal_a_direct_search():
    pick = random.Random(2)
    for _ in range(500):
        sample, text = ("".join(pick.choices(letters, k=pick.randint(0, 30))) for letters in ("abc", "abcde"))
        phrases, at = 0, 0
        while at < len(text):
            length = 1
            while at + length < len(text) and text[at:at + length + 1] in sample:
                length += 1
            phrases, at = phrases + 1, at + length
        assert language_id.count_phrases(text, language_id.suffix_automaton(sample)) == phrases


def test_texts_parsed_together_have_the_same_phrases(monkeypatch):
    pick = random.Random(3)
    samples = ["".join(pick.choices(letters, k=size)) for letters, size in (("abc", 400), ("bcdé世", 300), ("a", 1), ("xyz", 0))]
    texts = ["".join(pick.choices("abcdé世?", k=pick.randint(0, 80))) for _ in range(300)]
    starts = [language_id.suffix_automaton(sample) for sample in samples]
    expected = [[language_id.count_phrases(text, start) for start in starts] for text in texts]
    one_by_one, count = [], language_id.count_phrases
    monkeypatch.setattr(language_id, "count_phrases", lambda text, start: one_by_one.append(text) or count(text, start))
    assert language_id.PhraseCounter(samples).count(texts).tolist() == expected
    assert len(one_by_one) == language_id.ALONE * len(samples)


def test_samples_are_whole_texts_within_a_budget(spark):
    rows = [(i, prose(i, 30), "x") for i in range(50)] + [(99, prose(99, 900), "x"), (100, prose(100, 900), "long only")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    samples = language_id.language_samples(docs, chars=1000)
    assert set(samples["x"].split("\n")) < {t for _, t, _ in rows[:50]} and 600 < len(samples["x"]) < 1020
    assert samples["long only"] == rows[-1][1]


def test_languages_are_told_apart(spark):
    # made-up languages with letters of their own
    rows = [(i, prose(i, 20).translate(str.maketrans("abcd", letters)), lang)
            for i in range(60) for lang, letters in (("x", "abcd"), ("y", "wxyz"))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    samples = language_id.language_samples(docs.where("doc_id < 40"))
    found = docs.where("doc_id >= 40").withColumn("got", language_id.identify_language(F.col("text"), samples))
    assert found.where("got.lang = lang").count() >= 38
    odd = frame(spark, [(1, None), (2, "12 !")]).select(language_id.identify_language(F.col("text"), samples).alias("g"))
    assert [r.g.lang for r in odd.collect()] == ["und", "und"]


def test_languages_are_learnt_behind_a_common_header(spark):
    # made-up languages; all texts of one open with the same words of the other
    other = str.maketrans("abcdefgh", "stuvwxyz")
    header = prose(0, 90).translate(other)
    rows = [(i, f"{header} {prose(i, 400)}", "x") for i in range(1, 41)] + [(i, prose(i, 90).translate(other), "y") for i in range(41, 81)]
    samples = language_id.language_samples(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
    plain = frame(spark, [(i, prose(i, 30)) for i in range(100, 120)])
    found = plain.select(language_id.identify_language(F.col("text"), samples).alias("got"))
    assert {r.got.lang for r in found.collect()} == {"x"} and len(set(samples["x"]) & set("abcdefgh")) == 8


def test_quality_trees_learn_and_score_empty_texts(spark):
    texts = [(i, prose(i, 50) if i % 2 else "&&& $$$ " * 30 + str(i)) for i in range(200)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(150)] + [(None, 1), (3, None)], "doc_id bigint, quality int")
    docs = frame(spark, texts + [(None, None), (999, "")])
    model = quality.train_quality_model(docs, labels)
    scored = docs.select("doc_id", quality.quality_score(F.col("text"), model).alias("s")).collect()
    assert all((r.s >= 0.5) == bool(r.doc_id % 2) for r in scored if r.doc_id and 150 <= r.doc_id < 200)
    assert all(0 <= r.s <= 1 for r in scored)


def test_surrogates_keep_format_and_coreference(spark):
    # invented people, numbers and secrets
    text = "Mrs. Anna Smith <a.b@mail.example.com> or A.B@mail.example.com, 4041 8949 7460 8795, password=e3b3ed3cc8, v3.0"
    new = surrogates.replace_personal_data(frame(spark, [(1, text), (2, None), (3, "")]), "key").orderBy("doc_id").collect()
    first = re.fullmatch(r"Mrs\. (\w+ \w+) <(\S+)> or (\S+), (\d{4} \d{4} \d{4} \d{4}), password=([0-9a-f]{10}), v3\.0", new[0].text)
    assert first and first[2] == first[3] and first[1].split()[0] in surrogates.GIVEN["latin f"]
    assert not any(part in new[0].text for part in ("Smith", "a.b@", "8949 7460", "e3b3ed3cc8"))
    assert [r.text for r in new[1:]] == [None, ""]


def test_people_keep_their_names_apart_and_in_common(spark, monkeypatch):
    # invented people, more of them than there are first surrogates
    monkeypatch.setattr(surrogates, "GIVEN", {group: ["Solo"] for group in surrogates.GIVEN})
    monkeypatch.setattr(surrogates, "SYLLABLES", {"latin": ["ba", "do"] * 8, "cyrillic": ["ба", "до"] * 8})
    people = [(given, family) for given in ("John", "Jack", "Jim") for family in ("Smith", "Jones", *(f"Q{c}x" for c in "abcdefghijklmnopqrst"))]
    rows = [(i, f"Mr {given} {family} and Mr. {family}") for i, (given, family) in enumerate(people)]
    new = [re.fullmatch(r"Mr (\w+) (\w+) and Mr\. (\w+)", r.text)
           for r in surrogates.replace_personal_data(frame(spark, rows), "key").orderBy("doc_id").collect()]
    assert all(m[2] == m[3] for m in new)
    assert len({(old, m[2]) for (_, old), m in zip(people, new, strict=True)}) == len({m[2] for m in new}) == 22
    assert len({(old, m[1]) for (old, _), m in zip(people, new, strict=True)}) == len({m[1] for m in new}) == 3


def test_account_numbers_and_passwords_in_addresses_are_replaced(spark):
    # an invented account and login
    text = "pay to DE89 3704 0044 0532 0130 00, see https://ann:hunter2x@db.example.org/a"
    new = surrogates.replace_personal_data(frame(spark, [(1, text)]), "key").first().text
    found = re.fullmatch(r"pay to DE(\d\d(?: \d{4}){4} \d\d), see https://ann:(\w{8})@db\.example\.org/a", new)
    assert found and found[1] != "89 3704 0044 0532 0130 00" and found[2] != "hunter2x"


def test_passwords_in_addresses_are_found_after_a_user_of_any_usual_length(spark):
    # invented logins; the last three are none
    texts = ["s3://a:pw@h", f"x://{'u' * 64}:pw@h", "ftp://é.b:1-2@h", f"x://{'u' * 65}:pw@h", "x:pw@h", "x://:pw@h"]
    found = frame(spark, list(enumerate(texts))).select(F.regexp_extract_all("text", F.lit(surrogates.ANY), 0).alias("found"))
    assert [r.found for r in found.collect()] == [["pw"], ["pw"], ["1-2"], [], [], []]


def test_secrets_of_symbols_get_surrogates_too(spark):
    # invented secrets; one is masked already
    rows = [(1, "password=**********"), (2, "token: --a--------"), (3, "password=**********")]
    new = [r.text for r in surrogates.replace_personal_data(frame(spark, rows), "key").orderBy("doc_id").collect()]
    assert re.fullmatch(r"password=[a-z]{10}", new[0]) and new[2] == new[0]
    assert re.fullmatch(r"token: [a-z]{11}", new[1])


# invented secrets in the spellings of code and settings
@pytest.mark.parametrize(("lead", "secret", "rest"), [
    ('{"password": "', "correcthorse", '"}'), ("DB_PASSWORD=", "correcthorse", ""), ("secret_key: ", "correcthorse", "."),
    ("aws_secret_access_key = ", "aB3/dE6+hI9kL2nO5qR8tU1wX4zA7cD0fG3iJ6m", "\n"), ("password: ", "abc1234", ", then"),
    ("clientSecret='", "k3y5", "'"), ("--api-key=", "correcthorse", " run"), ('"password" : "', "correct horse", '", "a": "b"')])
def test_secrets_are_found_in_usual_spellings(spark, lead, secret, rest):
    new = surrogates.replace_personal_data(frame(spark, [(1, lead + secret + rest)]), "key").first().text
    assert new.startswith(lead) and new.endswith(rest) and secret not in new
    assert len(new) == len(lead + rest) + max(8, len(secret))


def test_words_like_keys_stay(spark):
    text = "The secretary: Margaret agreed. tokenizer: sentencepiece, a secret, and the password is long: see below"
    assert surrogates.replace_personal_data(frame(spark, [(1, text)]), "key").first().text == text


def test_only_texts_with_entities_are_joined(spark):
    # invented addresses; a document can come twice and without an id
    rows = [(1, "to a.b@mail.example.com"), (1, "to a.b@mail.example.com"), (None, "a.b@mail.example.com"), (1, "plain"), (None, None), (2, "")]
    new = surrogates.replace_personal_data(frame(spark, rows), "key", count_col="n")
    edited, rest = (new._jdf.queryExecution().optimizedPlan().children().apply(i).toString() for i in range(2))
    assert "Join" in edited and "Join" not in rest
    assert new.columns == [*frame(spark, []).columns, "n"]
    address = new.where("doc_id is null and n = 1").first().text
    assert sorted(((r.doc_id, r.text, r.n) for r in new.collect()), key=repr) == sorted(
        [(i, text and text.replace("a.b@mail.example.com", address), int("@" in (text or ""))) for i, text in rows], key=repr)


def test_pipeline_keeps_clean_documents(spark, sf0001):
    out = corpus_pipeline.run(spark, sf0001)
    assert {"doc_id", "ids"} <= set(out.columns)
    assert 100 < out.count() <= spark.read.parquet(f"{sf0001}/documents.parquet").count()


def test_encoded_documents_can_be_sorted_as_mixed(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    mixed = [r.doc_id for r in corpus_pipeline.mix_sources(spark, docs, sf0001).collect()]
    encoded = corpus_pipeline.encode(spark, docs.repartition(7), sf0001)
    assert [r.doc_id for r in encoded.orderBy("position").collect()] == mixed
