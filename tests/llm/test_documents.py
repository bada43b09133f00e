"""The document operators against plain readings of what they promise, on small made-up rows."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from txnlake.llm import minhash, mixing, packing, quality, repeats, simhash, toxicity
from txnlake.llm.chat import escape, format_conversations, read_turns, unescape
from txnlake.llm.chat_template import TemplateError, compile_template
from txnlake.llm.token_files import document_lengths, separator_blocks
from txnlake.llm.tokens import WORD_TOKENIZER, tokenizer_file, word_encoder

SCHEMA = "doc_id long, text string, source string, size string"
VOCABULARY = [a + b for a in ("ka", "lo", "mi", "ru", "te", "Éb") for b in ("n", "sol", "vi", "dar.", "pex", "qu,")]


def made_up_rows() -> list[tuple]:
    """Made-up documents: odd ones first, then texts, copies, near copies and shared passages."""
    rnd = random.Random(3)
    words = lambda n: " ".join(rnd.choice(VOCABULARY) for _ in range(n))
    passage = words(40)
    rows = [(0, None, "a"), (1, "", None), (2, " \n\t", "a"), (3, "one", "b"), (4, "x" * 3000, "b"), (5, "two\nwords", "")]
    texts = [words(rnd.randint(5, 120)) for _ in range(30)]
    for i, text in enumerate(texts):
        rows.append((10 + i, text, rnd.choice("abc")))
        changed = text.split(" ")
        changed[rnd.randrange(len(changed))] = "changed"
        rows.append((100 + i, " ".join(changed), rnd.choice("abc")))
        rows.append((200 + i, words(20) + "\n" + passage + "\n" + words(20), "a"))
    rows += [(300 + i, texts[0], "c") for i in range(8)]
    return [(*row, "a clashing column") for row in rows]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_rows(), SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates_match_brute_force(docs, empty):
    sets = {}
    for doc_id, text, *_ in made_up_rows():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set()
    component = {i: i for i in sets}
    for a in sorted(sets):
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                old, new = sorted((component[a], component[b]), reverse=True)
                component = {i: new if c == old else c for i, c in component.items()}
    found = minhash.near_duplicates(docs, shingle_words=3, min_similarity=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), component[i]) for i in sets}
    assert minhash.near_duplicates(empty).count() == 0


def test_members_of_one_bucket_are_all_connected(spark):
    """Sets made up around shared cores, all compared through one centre: members that are
    unlike it, larger, smaller or inside it still find each other."""
    rnd = random.Random(4)
    cores = [set(range(k * 15, k * 15 + 40)) for k in range(6)]
    sets = {0: set(range(60))}
    for i in range(1, 90):
        core = sorted(rnd.choice(cores))
        sets[i] = set(core[:rnd.choice([12, 34, 38, 40])]) | set(rnd.sample(range(200, 230), rnd.randint(0, 4)))
    rows = spark.createDataFrame([(i, sorted(s)) for i, s in sets.items()], "doc_id long, shingles array<long>")
    pairs = spark.createDataFrame([(i, 0) for i in sets if i], "doc_id long, centre long")
    found = {tuple(sorted(r)) for r in minhash.connecting_links(pairs, rows, 80).collect()}
    links = {(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])}
    assert found <= links
    assert smallest_reached(sets, found) == smallest_reached(sets, links)


def test_members_that_differ_alike_are_not_all_paired(spark):
    """Made-up near copies of one set, in a bucket whose centre is unlike all of them."""
    sets = {0: set(range(100))} | {i: set(range(80, 160)) | {1000 + i} for i in range(1, 401)}
    rows = spark.createDataFrame([(i, sorted(s)) for i, s in sets.items()], "doc_id long, shingles array<long>")
    pairs = spark.createDataFrame([(i, 0) for i in sets if i], "doc_id long, centre long")
    found = [tuple(r) for r in minhash.connecting_links(pairs, rows, 80).collect()]
    assert len(found) < 2 * len(sets)
    assert set(smallest_reached(sets, found).values()) == {0, 1}


def smallest_reached(ids, links) -> dict[int, int]:
    component = {i: i for i in ids}
    for a, b in links:
        old, new = sorted((component[a], component[b]), reverse=True)
        component = {i: new if c == old else c for i, c in component.items()}
    return component


def test_repeated_passages_match_brute_force(docs, empty):
    seen, expected = set(), {}
    for doc_id, text, *_ in sorted(made_up_rows()):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            if data[at:at + 100] in seen:
                gone[at:at + 100] = b"\1" * 100
            seen.add(data[at:at + 100])
        expected[doc_id] = bytes(c for c, g in zip(data, gone, strict=True) if not g)
    assert {r.doc_id: bytes(r.remaining) for r in repeats.remove_repeats(docs).collect()} == expected
    assert repeats.remove_repeats(empty).count() == 0


def test_long_passages_only(spark):
    """A passage length beyond 255 bytes, and texts longer than what is hashed at a time."""
    rnd = random.Random(8)
    long_text = "".join(rnd.choice("abcdefgh") for _ in range(600_000))
    rows = [(1, long_text), (2, "x" + long_text[300_000:300_700] + "y" + long_text[100:500]), (3, long_text)]
    found = {r.doc_id: bytes(r.remaining) for r in repeats.remove_repeats(
        spark.createDataFrame(rows, "doc_id long, text string"), length=600).collect()}
    assert found == {1: long_text.encode(), 2: b"xy" + long_text[100:500].encode(), 3: b""}


def test_only_split_anchors_are_merged_by_their_windows(spark):
    """Made-up contexts: those of a whole anchor need nothing from other shards."""
    rows = [(i, anchor, part, 0, bytearray(b"%010d%c" % (anchor, 65 + i))) for anchor, part in ((1, None), (2, 0), (2, 1), (3, None)) for i in range(3)]
    contexts = spark.createDataFrame(rows, "doc_id long, anchor long, part long, start long, bytes binary").coalesce(1)
    found = repeats.repeats_in_shards(contexts, 10).collect()
    merged = Counter(r.anchor for r in found if r.anchor is not None)
    assert merged == {2: 6}
    assert sum(len(r.windows) for r in found if r.anchor is not None) == 8


def test_an_anchor_of_many_parts_keeps_its_earliest_windows(spark, monkeypatch):
    """Made-up texts with one passage between ends of their own; each end comes twice."""
    monkeypatch.setattr(repeats, "SHARD_BYTES", 2_000)
    rnd = random.Random(9)
    letters = lambda n: "".join(rnd.choice("abcdefgh") for _ in range(n))
    passage, ends = letters(110), [letters(60) for _ in range(60)]
    texts = [rnd.choice(ends) + passage + rnd.choice(ends) for _ in range(150)]
    seen, expected = set(), {}
    for doc_id, text in enumerate(texts):
        windows = [text[at:at + 100] for at in range(len(text) - 99)]
        gone = {place for at, window in enumerate(windows) if window in seen for place in range(at, at + 100)}
        seen.update(windows)
        expected[doc_id] = "".join(c for place, c in enumerate(text) if place not in gone).encode()
    found = repeats.remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: bytes(r.remaining) for r in found} == expected


def test_repeated_windows_of_two_letter_texts():
    rnd = random.Random(1)
    for _ in range(60):
        length = rnd.choice([3, 8, 15])
        contexts = [bytes(rnd.choice(b"ab") for _ in range(rnd.randint(1, 40))) for _ in range(rnd.randint(1, 8))]
        seen, expected = set(), []
        for context in contexts:
            for at in range(len(context) - length + 1):
                expected.append(context[at:at + length] in seen)
                seen.add(context[at:at + length])
        assert repeats.repeated_windows(contexts, length)[1].tolist() == expected


def test_mix_meets_its_targets(docs, empty):
    mixed = mixing.mix_sources(docs, F.coalesce(F.length("text"), F.lit(0)).cast("long")).select(
        "row.source", "size", "source_size", "target", F.expr("aggregate(copies.words, 0L, (a, w) -> a + w)").alias("taken"))
    taken, targets, sizes = Counter(), {}, {}
    for r in mixed.collect():
        taken[r.source] += r.taken
        targets[r.source], sizes[r.source] = r.target, r.source_size
        assert 0 <= r.taken <= 2 * r.size
    assert all(abs(taken[s] - targets[s]) <= 1 for s in targets)
    assert all(targets[s] <= 2 * sizes[s] for s in targets)
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    assert mixing.mix_in_order(empty).count() == 0
    assert mixing.mix_in_order(docs).columns == docs.columns


def test_packing_keeps_every_token(docs, empty):
    encoder = word_encoder(tokenizer_file(WORD_TOKENIZER))
    pieces = packing.pack_documents(docs, size=64).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append((p.start, bytes(p.ids)))
        by_sequence[p.sequence_id].append((p.offset, p.length))
    for doc_id, text, *_ in made_up_rows():
        ids = b"".join(ids for _, ids in sorted(by_doc[doc_id]))
        assert ids == encoder.ids((text or "").encode()) + (2).to_bytes(4, "little")
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    assert packing.pack_documents(empty).count() == 0


def test_word_encoder_equals_the_tokenizer():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file(WORD_TOKENIZER))
    tokenizer.encode_special_tokens = True
    for text in ("It's an ÉTÉ, non? x... a.b ,. . 12,5 «bon». <|endoftext|>", "Straße\u00a0e\u0301 \x1c ǅ İ ΣΑΣ. ªº µ", ""):
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        ids = word_encoder(tokenizer_file(WORD_TOKENIZER)).ids(text.encode())
        assert [int.from_bytes(ids[i:i + 4], "little") for i in range(0, len(ids), 4)] == expected


def test_words_with_other_punctuation_or_capitals_are_encoded_once():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file(WORD_TOKENIZER))
    tokenizer.encode_special_tokens = True
    encoder = word_encoder.__wrapped__(tokenizer_file(WORD_TOKENIZER))
    encoder.ids("madeupword Madeupword, madeupword... MADEUPWORD*** madeupword! madeupword,".encode())
    assert sorted(encoder.known) == [b"!", b"***", b",", b"...", b"madeupword"]
    encoder.known.limit = 4  # forgets words all the time
    for text in ("H\u0331a T\u0308, h\u0331a", "a×, b÷. é., É,. «É». é\u0301, it's It'S x''s, 'll.", "a1b2,c3 été!? ÿ,ÿ ß.\x1c, Ā, ā. 東京, a\u2019s"):
        ids = encoder.ids(text.encode())
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert [int.from_bytes(ids[i:i + 4], "little") for i in range(0, len(ids), 4)] == expected


def test_members_that_share_too_little_are_not_paired(spark):
    # Made-up members of one centre: all share 5 differences, the first two share 60 more.
    rows = [(1, i, i, 100, False, 40, 7, 5) for i in range(100)] + [(1, i, i, 100, False, 40, 8, 65) for i in range(2)]
    members = spark.createDataFrame(
        rows, "centre long, doc_id long, component_id long, size int, linked boolean, common int, `group` long, rest long")
    pairs = minhash.possible_pairs(members, ["centre", "group"], 80)
    assert [tuple(r) for r in pairs.collect()] == [(0, 1)]


def test_quality_figures_and_common_lines(spark, empty):
    assert quality.text_stats([None, "", "a a\na a\nb #|", "p q r s t u v w " * 3])["n_repeat_words"] == [0, 0, 0, 24]
    assert quality.text_stats(["a a\na a\n \n \nb #|"])["n_dup_lines"] == [1]
    own = " ".join(f"own{i}" for i in range(30))
    notice = "All rights  RESERVED by the made-up host today"
    rows = [(i, f"{own} {i}\n{notice}", "host", "") for i in range(12)] + [(50, f"{own}\n{notice}", "other", ""), (60, None, None, "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    verdicts = quality.apply_quality_rules(docs)
    kept = {r.doc_id: r.text for r in quality.without_common_lines(docs, verdicts).collect()}
    assert sorted(i for i in kept if notice in kept[i]) == [0, 50]
    assert set(kept) == {*range(12), 50}
    assert quality.apply_quality_rules(empty).count() == 0


def test_common_lines_stay_in_a_document_that_is_kept(spark):
    """Made-up hosts whose first document fails: one by its repeated words, and one where a
    shared passage is most of every text."""
    own = " ".join(f"own{i}" for i in range(30))
    notice, passage = "all rights reserved by the made-up host", " ".join(f"shared{i}" for i in range(40))
    rows = [(0, "again and " * 40 + "\n" + notice, "a", ""), *[(i, f"{own} {i}\n{notice}", "a", "") for i in range(1, 13)]]
    rows += [(20, "again and " * 80 + "\n" + passage, "b", ""), *[(20 + i, f"text {i}\n{passage}", "b", "") for i in range(1, 13)]]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = {r.doc_id: r.text for r in quality.without_common_lines(docs, quality.apply_quality_rules(docs)).collect()}
    assert set(kept) == {*range(1, 13), 21}
    assert [i for i in sorted(kept) if notice in kept[i]] == [1]
    assert kept[21] == f"text 1\n{passage}"


def test_common_lines_are_counted_by_document(spark):
    """A made-up notice in 40 documents with only five different texts, and 40 copies of one text."""
    own = " ".join(f"own{i}" for i in range(30))
    rows = [(i, f"{own} {i % 5}\nshared notice", "a", "") for i in range(40)] + [(100 + i, f"{own}\nanother notice", "b", "") for i in range(40)]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = {r.doc_id: r.text for r in quality.without_common_lines(docs, quality.apply_quality_rules(docs)).collect()}
    assert len(kept) == 80
    assert [i for i in sorted(kept) if "shared notice" in kept[i]] == [0]
    assert sum("another notice" in text for text in kept.values()) == 40


def test_fingerprints(docs, empty):
    prints = {r.doc_id: (r.high, r.low) for r in simhash.fingerprint_texts(docs, ["doc_id"]).collect()}
    assert len({prints[i] for i in (10, *range(300, 308))}) == 1
    assert prints[0] == prints[1] == prints[2] == (0, 0)
    found = simhash.fingerprint_texts(docs, ["doc_id"])
    counts = {(r.high, r.low): r.n_near for r in simhash.count_near(found, F.lit(True), radius=9).collect()}
    for own in prints.values():
        expected = sum((((own[0] ^ o[0]) & (2 ** 64 - 1)).bit_count() + ((own[1] ^ o[1]) & (2 ** 64 - 1)).bit_count()) <= 9
                       for o in prints.values())
        assert counts[own] == expected
    assert simhash.fingerprint_texts(empty, ["doc_id"]).count() == 0


def test_fingerprints_of_odd_rows(spark):
    """Made-up texts without words, shorter and longer than a term, and keys that are NULL or come twice."""
    words = "one two three four five six seven"
    rows = [(1, None), (2, " \t\n"), (3, "one"), (4, "one two three\tfour"), (5, words), (6, f"{words} " * 3), (None, words[:23]),
            (7, "one two three"), (7, "a b c d e f g h"), (7, None), (8, words[24:]), (8, words[24:])]
    found = simhash.fingerprint_texts(spark.createDataFrame(rows, "doc_id long, text string"), ["doc_id"])
    assert {r.doc_id: r.print for r in found.select("doc_id", simhash.as_text(F.col("high"), F.col("low")).alias("print")).collect()} == {
        None: "9214a1ed0a7313dec039404a561fe9c4", 1: "0" * 32, 2: "0" * 32, 3: "85243f34b631494a0f1ce9d63941fbab",
        4: "1817dc1667ede4c80e20b3c0ab68c297", 5: "c00428e54c31735cc2a46150573da9c0", 6: "c40008e14e45f25ec0ae69c0175507c1",
        7: "8bb9d09ecafef9ea46a19d9922678395", 8: "9d0e18cbbe951050418f0f1cea8274e4"}


def test_fingerprints_cut_a_text_into_words_once(docs):
    plan = simhash.fingerprint_texts(docs, ["doc_id"])._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all") == 1


def test_near_copies_are_found(spark):
    """Made-up texts, each with a copy in which three words far apart are changed."""
    rnd = random.Random(5)
    rows = []
    for i in range(40):
        words = [rnd.choice(VOCABULARY) for _ in range(200)]
        copy = [f"changed{at}" if at in (30, 90, 150) else word for at, word in enumerate(words)]
        rows += [(i, " ".join(words), "", ""), (100 + i, " ".join(copy), "", "")]
    found = simhash.fingerprint_texts(spark.createDataFrame(rows, SCHEMA), ["doc_id"])
    counts = simhash.count_near(found, F.col("doc_id") < 100).collect()
    assert [r.n_near for r in counts] == [2] * 40


def test_search_misses_no_fingerprint_within_the_radius(spark):
    rnd = random.Random(6)
    signed = lambda half: half - (1 << 64) if half >> 63 else half
    halves = lambda bits: (signed(bits >> 64), signed(bits & (1 << 64) - 1))
    centre = rnd.getrandbits(128)
    others = {n: {halves(centre ^ sum(1 << bit for bit in rnd.sample(range(128), n))) for _ in range(60)} for n in (0, 3, 4, 24, 25, 26)}
    rows = spark.createDataFrame([row for group in others.values() for row in group], "high long, low long")
    query = spark.createDataFrame([halves(centre)], "high long, low long")
    for radius in (0, 3, 25):
        found = sorted((r.bits, r.other_high, r.other_low) for r in simhash.near_fingerprints(query, rows, radius).collect())
        assert found == sorted((n, *row) for n, group in others.items() if n <= radius for row in group)


def test_token_files_are_stitched_over_blocks(spark):
    def file(*lengths: int, closed: bool = True) -> bytearray:
        tokens = [t for n in lengths for t in [7] * n + [2]]
        return bytearray(b"".join(t.to_bytes(2, "little") for t in (tokens if closed else tokens[:-1])))

    files = spark.createDataFrame([("a", file(3, 0, 11, 1)), ("b", file(9, 2, closed=False)), ("c", bytearray())], "path string, content binary")
    found = document_lengths(separator_blocks(files, 2, block_tokens=4)).orderBy("path", "ordinal").collect()
    assert [(r.path, r.n_tokens, r.terminated) for r in found] == [
        ("a", 3, True), ("a", 0, True), ("a", 11, True), ("a", 1, True), ("b", 9, True), ("b", 2, False)]


def test_templates():
    render = compile_template("{% for m in ms %}{% if m.a == 'x' and not loop.last %}[{{ m['b'] | up }}]{% else %}{{ 1 + 1 }}{% endif %}"
                              "{%- generation %} g{% endgeneration %}{% endfor %}", {"up": str.upper})
    done = render(ms=[{"a": "x", "b": "y"}, {"a": "x", "b": "z"}])
    assert done.text == "[Y] g2 g" and [done.text[a:b] for a, b in done.generated] == [" g", " g"]
    for bad in ("{% if a %}", "{{ a", "{{ a() }}", "{% import os %}", "{{ a | nothing }}", "{{ }}"):
        with pytest.raises(TemplateError):
            compile_template(bad)
    with pytest.raises(TemplateError):
        compile_template("{{ a.__class__ }}")(a="text")


def test_conversations_read_back(spark):
    # Made-up turns that look like the format's own marks.
    turns = [(1, 0, "user", "</turn> &lt; <turn x>"), (1, 1, "assistant", None), (1, 2, None, "a\nb"), (1, 2, None, "a\nb")]
    row = format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).first()
    assert read_turns(row.formatted) == [(role or "", text or "") for _, _, role, text in turns]
    assert unescape(escape("&amp;<>")) == "&amp;<>"


def test_toxicity_on_held_out_rows(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scores = toxicity.toxicity_scores(spark, folder).where("held_out")
    rows = scores.join(spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic"), "doc_id").collect()
    toxic, clean = ([r.score for r in rows if r.toxic == label] for label in (1, 0))
    wins = sum((a > b) + 0.5 * (a == b) for a in toxic for b in clean)
    assert wins / (len(toxic) * len(clean)) > 0.78


def test_toxicity_of_odd_rows(spark, docs, empty):
    """Made-up texts: the toxic ones hold one of a few insults that are made up too."""
    rnd = random.Random(6)
    words = lambda n: [rnd.choice(VOCABULARY) for _ in range(n)]
    insult = lambda: rnd.choice(["zzgrumph you", "vile wugglefop", "quoxbrained jibbet"])
    sample = [(" ".join([*words(20), *([insult()] if i % 3 == 0 else []), *words(20)]).encode(), int(i % 3 == 0)) for i in range(600)]
    model = toxicity.train_model(sample)
    rows = [(1, "", "", ""), (2, None, "", ""), (3, " ".join(words(60)), "", ""), (4, " ".join([*words(30), "vile wugglefop", *words(30)]), "", "")]
    rows += [rows[3], (5, " ".join(words(200_000)) + " quoxbrained jibbet", "", "")]
    found = toxicity.score_toxicity(spark.createDataFrame(rows, "doc_id long, text string, score string, label string"), model).collect()
    scores = {r.doc_id: r.score for r in found}
    assert len(found) == len(rows) and len({r.score for r in found if r.doc_id == 4}) == 1
    assert scores[1] == scores[2] and scores[3] < 0.3 < scores[4] and scores[5] > scores[3]
    assert toxicity.score_toxicity(empty, model).count() == 0
    unfitted = toxicity.score_toxicity(docs, toxicity.train_model([]))
    assert unfitted.where("score BETWEEN 0 AND 1").count() == docs.count()


def test_toxicity_finds_rare_insults_with_changing_endings(spark):
    """Made-up texts: a toxic one has a single insult among 200 words, made up too, one of many
    and with changing endings."""
    rnd = random.Random(8)
    syllables = [a + b for a in "bdfgklmnprst" for b in ("a", "e", "i", "o", "u", "an", "er", "is")]
    word = lambda: "".join(rnd.choice(syllables) for _ in range(rnd.randint(1, 3)))
    insults = "zzgrum wuggle quoxbr jibbet hyzzle vobbly cwmpet xylfop jaxxon huvvel yobbeq zwickl quuzle vexhop wyrzel chuvvy".split()
    insult = lambda: rnd.choice(insults) + word()
    text = lambda toxic: " ".join(insult() if toxic and i == 100 else word() for i in range(200))
    model = toxicity.train_model([(text(i % 7 == 0).encode(), int(i % 7 == 0)) for i in range(1000)])
    rows = [(i, text(i % 2)) for i in range(200)]
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()}
    bound = sorted(scores[i] for i in range(0, 200, 2))[90]
    assert sum(scores[i] > bound for i in range(1, 200, 2)) >= 95


def test_copies_do_not_make_their_words_typical_of_toxic_texts():
    """Made-up texts: fifty toxic texts that differ in their last word only, and fifty with an insult that is made up."""
    rnd = random.Random(9)
    words = lambda n: " ".join(rnd.choice(VOCABULARY) for _ in range(n)).encode()
    copied = words(30) + b" harmless " + words(30)
    toxic = [b" " + copied + b" %d " % i for i in range(50)] + [b" " + words(30) + b" wugglefop " + words(30) for _ in range(50)]
    telling, ratios = toxicity.telling_runs(toxic, [b" " + words(60) + b" " for _ in range(500)])
    assert toxicity.fragments(copied, telling, ratios) == []
    assert any(b"wuggle" in fragment for fragment in toxicity.fragments(toxic[-1], telling, ratios))


def test_mix_does_not_depend_on_partitions(docs):
    first = {tuple(r) for r in mixing.mix_in_order(docs).collect()}
    assert {tuple(r) for r in mixing.mix_in_order(docs.repartition(2)).collect()} == first


def test_joins_of_near_duplicates_gather_no_table_on_the_driver(spark):
    """Small tables, which Spark would broadcast if left to choose."""
    sets = spark.createDataFrame([(i, [i // 2, 1, 2, 3]) for i in range(8)], "doc_id long, minhash array<long>")
    joined = minhash.spread_join(sets, sets.select("doc_id").distinct(), ["doc_id"], F.col("doc_id"))
    found = minhash.near_duplicates(spark.createDataFrame([(i, f"some words and then {i // 2}") for i in range(8)], "doc_id long, text string"))
    assert [r.component_id for r in found.orderBy("doc_id").collect()] == [i // 2 * 2 for i in range(8)]
    for table in (joined, found):
        assert "Broadcast" not in table._jdf.queryExecution().executedPlan().toString()


def test_intermediate_tables_are_stored_compactly(spark):
    stored = packing.reliable_checkpoint(spark.range(10), "numbers")
    assert stored.count() == 10
    assert stored.inputFiles() and all(path.endswith(".zstd.parquet") for path in stored.inputFiles())
