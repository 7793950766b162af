"""Text operators against brute-force versions on small rows."""

import collections
import json
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from candlelake.llm import (decontamination, language_mix, line_dedup, packing, pii, quality, simhash,
                            substring_dedup, token_counts, token_files)
from candlelake.llm.components import connected
from candlelake.llm.encoding import WordEncoder, tokenizer_file
from tests.llm.conftest import ODD_TEXTS

SPACED = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed, n=120, vocabulary=400):
    """Made-up sentences."""
    rng = random.Random(seed)
    words = ["".join(rng.choice("aeioulnrst") for _ in range(rng.randint(2, 8))) for _ in range(vocabulary)]
    out = [rng.choice(words) for _ in range(n)]
    return " ".join(w.capitalize() if k % 9 == 0 else w + "." if k % 9 == 8 else w for k, w in enumerate(out))


@pytest.fixture(scope="session")
def definition():
    with open(tokenizer_file(), encoding="utf-8") as f:
        return f.read()


# Quality rules

def expected_counts(text):
    text = text or ""
    w = SPACED.findall(text)
    windows = list(zip(w, w[1:], w[2:]))
    often = collections.Counter(windows)
    inside = {k + j for k, x in enumerate(windows) if often[x] > 1 for j in range(3)}
    lines = [line for line in text.split("\n") if SPACED.search(line)]
    return (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside),
            len(w) < 50 or 100 * len(inside) > 50 * len(w))


def test_quality_counts_match_brute_force(make_docs):
    texts = [*ODD_TEXTS, *[prose(k, 30 + 20 * k, 20 + 30 * k) for k in range(8)], "a b c a b c d a b", "# a\n# a\n<b>"]
    rows = quality.judge(make_docs(texts)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        v = row["verdict"]
        got = (v["n_words"], v["word_chars"], v["n_symbols"], v["n_dup_lines"], v["n_repeat_words"], v["base_failed"])
        assert got == expected_counts(texts[row["doc_id"]]), row["doc_id"]


def test_quality_cutoffs_follow_the_group(make_docs):
    clean = [(k, prose(k)) for k in range(40)]
    marked = [(100 + k, re.sub(" ", " ### ", prose(200 + k))) for k in range(3)]
    rules = quality.Rules(min_group=10)
    kept = {r["doc_id"] for r in quality.keep_good(make_docs(clean + marked), rules).collect()}
    assert kept == {k for k, _ in clean}
    # where most documents look like this, it is no reason to reject one
    usual = make_docs([(k, re.sub(" ", " ### ", prose(k))) for k in range(40)], lang="xx")
    assert quality.keep_good(usual, rules).count() == 40


def test_quality_cutoffs_are_learned_where_symbols_are_rare(make_docs):
    clean = [(k, prose(k)) for k in range(40)] + [(50, prose(50) + " # 5 $")]
    # made-up junk: about 8 % of its characters are symbols
    junk = [(100 + k, re.sub(r"(\S+ \S+) ", r"\1 | ", prose(200 + k))) for k in range(3)]
    assert all(0.05 < t.count("|") / len(t) < 0.1 for _, t in junk)
    kept = {r["doc_id"] for r in quality.keep_good(make_docs(clean + junk), quality.Rules(min_group=10)).collect()}
    assert kept == {k for k, _ in clean}
    # hardly any spread to learn from: a language that is mostly one text loses none of the others
    copies = make_docs([prose(1)] * 40 + [prose(k) for k in range(2, 6)])
    assert quality.keep_good(copies, quality.Rules(min_group=10)).count() == 44


def test_quality_of_no_rows(make_docs):
    empty = make_docs([])
    assert quality.keep_good(empty).columns == empty.columns and quality.judge(empty).count() == 0


# Encoding, token files, packing

def test_encoder_equals_the_library(definition):
    encoder = WordEncoder(definition, max_words=50)
    rng = random.Random(3)
    signs = [*"abcXYZéÉñßµªİıΣςσ'’s ll\n\t\x1c\x85  ,.!?&$#12½²Ⅷ́e̊中文\U0001F600", "'s", "'re", "<|endoftext|>", "<|ENDOFTEXT|>", " "]
    for _ in range(300):
        texts = ["".join(rng.choices(signs, k=rng.randint(0, 40))) for _ in range(5)] + [None]
        for text, ids in zip(texts, encoder.encode(pa.array(texts, pa.string()))):
            whole = encoder.tokenizer.encode(text or "", add_special_tokens=False).ids
            assert np.frombuffer(ids, "<u4").tolist() == whole, text


def test_token_files_round_trip(spark, make_docs, workdir, definition):
    texts = [*ODD_TEXTS, *[prose(k) for k in range(20)]]
    token_files.write_tokens(make_docs(texts), workdir, shard_ids=700)
    encoder = WordEncoder(definition)
    want, start = {}, 0
    for k, text in enumerate(texts):
        ids = encoder.encode(pa.array([text], pa.string()))[0] + (2).to_bytes(4, "little")
        want[k] = (start, len(ids) // 4, zlib.crc32(ids))
        start += len(ids) // 4
    got = {r["doc_id"]: (r["start"], r["n_tokens"], r["ids_crc32"]) for r in token_files.token_offsets(spark, workdir).collect()}
    assert got == want
    assert spark.read.format("binaryFile").load(workdir).count() > 3


def test_token_files_of_no_rows(spark, make_docs, workdir):
    token_files.write_tokens(make_docs([]), workdir)
    assert token_files.token_offsets(spark, workdir).count() == 0


def test_packing_is_gapless_and_whole(make_docs, definition):
    texts = [*ODD_TEXTS, *[prose(k, 40 * k) for k in range(1, 40)]]
    rows = packing.pack_documents(make_docs(texts), size=256).collect()
    pieces, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append((r["piece"], r["start"], r["length"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    encoder = WordEncoder(definition)
    for k, text in enumerate(texts):
        n = len(encoder.encode(pa.array([text], pa.string()))[0]) // 4 + 1
        assert sorted(pieces[k]) == [(p, at, min(256, n - at)) for p, at in enumerate(range(0, n, 256))]
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 256
    assert len(sequences) <= 1.1 * sum(r["length"] for r in rows) / 256 + 1


def test_bins_close_the_fullest_first():
    bins = packing.OpenBins(10, 2)
    assert [bins.place(n) for n in (6, 7, 8, 4, 2)] == [(0, 0), (1, 0), (2, 0), (0, 6), (2, 8)]


def plain_count(word, inner, ends):
    """Tokens of a greedy search: the longest that fits, where only some may end a word."""
    at = n = 0
    while at < len(word):
        fits = [k for k in range(at + 1, len(word) + 1) if word[at:k] in (ends if k == len(word) else inner)]
        if not fits:
            return 1
        at, n = max(fits), n + 1
    return n


def test_longest_match_counts_equal_a_plain_search():
    rng = random.Random(5)
    inner = {tuple(rng.choices(range(3), k=rng.randint(1, 5))) for _ in range(25)} | {(0,), (1,), (2,)}
    ends = {*rng.sample(sorted(inner), 8), (0,), (1,)}
    match = token_counts.LongestMatch(sorted(inner | {(*t[:-1], token_counts.LAST + t[-1]) for t in ends}))
    for _ in range(2000):
        word = tuple(rng.choices(range(3), k=rng.randint(1, 12)))
        assert match.count(word) == plain_count(word, inner, ends), word


def test_counts_of_all_words_equal_a_plain_search_in_the_vocabulary(spark, sf0001, definition):
    suffix, sign = json.loads(definition)["model"]["end_of_word_suffix"], token_counts.byte_of_sign()
    inner, ends = set(), set()
    for token in json.loads(definition)["model"]["vocab"]:
        body = token.removesuffix(suffix)
        if body and all(c in sign for c in body):
            (ends if token.endswith(suffix) else inner).add(bytes(sign[c] for c in body))
    match = token_counts.matcher(definition)
    texts = [r["text"] for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("text").collect()]
    words = {w for t in texts if t for w in token_counts.PIECE.findall(t.lower())} | {"für"}
    wrong = [w for w in words if match.count(w.encode()) != plain_count(w.encode(), inner, ends)]
    assert len(words) > 1000 and not wrong and match.count("für".encode()) > 1


def test_token_counts_of_odd_texts(make_docs):
    rows = {r["doc_id"]: r["n_tokens"] for r in token_counts.with_token_counts(make_docs([*ODD_TEXTS, "The the 12"])).collect()}
    assert rows[0] == rows[1] == rows[2] == 0 and rows[len(ODD_TEXTS)] == 4
    assert token_counts.with_token_counts(make_docs([])).count() == 0


# Near duplicates

def plain_fingerprint(text):
    w = SPACED.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    parts = [" ".join(w[k:k + 3]) for k in range(max(1, len(w) - 2))] if w else []
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_match_brute_force(make_docs):
    texts = [*ODD_TEXTS]
    for k in range(12):
        text = prose(k, 300)
        texts += [text, text, text.replace(text.split()[5], "new"), text + " end", text.upper()]
    prints = [plain_fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 3) for i in range(len(texts))]
    rows = simhash.near_groups(make_docs(texts)).collect()
    assert {r["doc_id"]: (r["print"] % 2**64, r["component_id"]) for r in rows} == dict(enumerate(zip(prints, group)))
    assert {r["doc_id"] for r in simhash.keep_one(make_docs(texts)).collect()} == set(group)
    assert simhash.near_groups(make_docs([])).count() == 0


def test_documents_without_an_id_are_kept_once(make_docs):
    a, b, c = (prose(k, 300) for k in range(3))
    rows = [(None, a), (None, a), (None, b), (None, c), (7, c), (8, prose(4, 300))]
    kept = simhash.keep_one(make_docs(rows)).collect()
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept) == sorted([(0, a), (0, b), (7, c), (8, prose(4, 300))])


def test_texts_that_share_an_id_are_told_apart(make_docs):
    a, b = ("\n".join(prose(10 * k + j, 60) for j in range(4)) for k in (1, 2))
    docs = make_docs([(1, a), (5, a), (5, b), (7, b)])
    rows = lambda df: sorted((r["doc_id"], r["text"]) for r in df.collect())
    assert rows(line_dedup.keep_new_lines(docs)) == rows(simhash.keep_one(docs)) == [(1, a), (5, b)]
    assert rows(substring_dedup.without_passages(docs)) == sorted([(1, a), (5, a), (5, b), (7, b)])


def test_short_benchmark_items_drop_no_documents(spark, make_docs):
    passage = prose(8, 12)
    benchmark = spark.createDataFrame([("a", "the"), ("b", "of it"), ("c", passage)], "item_id string, text string")
    docs = make_docs(["the cat of it was the one of it", f"so {passage} then", None])
    assert {r["doc_id"] for r in decontamination.keep_clean(docs, benchmark).collect()} == {0, 2}


@pytest.mark.parametrize("shared", [1, 3, 4, 6])
def test_near_pairs_lose_none(spark, shared):
    rng = random.Random(1)
    values = set()
    for _ in range(40):
        base = rng.getrandbits(64)
        values |= {base} | {base ^ sum(1 << b for b in rng.sample(range(64), d)) for d in (1, 2, 3, 3, 4, 5, 6)}
    signed = sorted(v - (v >> 63 << 64) for v in values)
    want = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) % 2**64).bit_count() <= 3}
    prints = spark.createDataFrame([(v,) for v in signed], "print long")
    got = [tuple(r) for r in simhash.near_pairs(prints, shared=shared).collect()]
    assert len(got) == len(set(got)) and set(got) == want


def test_cells_stay_small_as_the_corpus_grows():
    for n in (1, 10 ** 6, 10 ** 9, 10 ** 12):
        blocks = simhash.shared_blocks(n, 3)
        assert n * (3 / 8) ** (32 * blocks / (blocks + 3)) <= 16 and (blocks == 3 or n > 10 ** 6)
    assert simhash.shared_blocks(10 ** 30, 3) == 29  # no cell can fix more


def test_components_of_chains_and_stars(spark):
    pairs = [(k, k + 1) for k in range(60)] + [(100, k) for k in range(101, 140)] + [(200, 201), (200, 201)]
    labels = {r["node"]: r["label"] for r in connected(spark.createDataFrame(pairs, "a long, b long")).collect()}
    for low, high in ((0, 61), (100, 140), (200, 202)):
        assert len({labels[k] for k in range(low, high)}) == 1
    assert len(set(labels.values())) == 3 and len(labels) == 61 + 40 + 2


# Benchmark passages

def test_benchmark_leaks_match_brute_force(spark, make_docs):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in text or ""))

    items = [(str(k), prose(500 + k, 5 + 4 * k)) for k in range(8)] + [("n", None), ("e", "..."), ("b", "same line")]
    texts = [*ODD_TEXTS, *[prose(k) for k in range(5)], *[f"{prose(k)} {t.upper()} {prose(k)}" for k, (_, t) in enumerate(items) if t],
             " ".join(items[7][1].split()[3:14])]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    for part_chars in (10**9, 300):
        rows = decontamination.scan(make_docs(texts), benchmark, part_chars=part_chars).collect()
        assert len(rows) == len(texts)
        for row in rows:
            w, hit, found = words(texts[row["doc_id"]]), set(), set()
            for item, text in items:
                x = words(text)
                n = min(10, len(x))
                for window in {tuple(x[k:k + n]) for k in range(len(x) - n + 1)} if n else ():
                    at = [k for k in range(len(w) - n + 1) if tuple(w[k:k + n]) == window]
                    hit |= {k + j for k in at for j in range(n)}
                    found |= {item} if at else set()
            assert (row["leaks"]["n_words"], row["leaks"]["n_hit"], row["leaks"]["items"]) == (len(w), len(hit), sorted(found))
    cut = decontamination.cut_passages(make_docs(["One two. " + items[5][1] + " Three."]), benchmark).first()
    assert words(cut["text"]) == ["one", "two", "three"] and cut["n_chars"] == len(cut["text"])
    assert decontamination.keep_clean(make_docs([]), benchmark).count() == 0


# Repeated lines and passages

def test_shared_line_chunks_are_cut_once(make_docs):
    shared = "\n".join(prose(900 + k, 12) for k in range(12))
    own = ["\n".join(prose(50 * d + k, 12) for k in range(1, 4)) for d in range(4)]
    texts = [own[0] + "\n" + shared, own[1], own[2] + "\n" + shared + "\n" + own[3], *ODD_TEXTS]
    rows = {r["doc_id"]: r for r in line_dedup.without_repeats(make_docs(texts)).collect()}
    assert len(rows) == len(texts)
    assert rows[0]["text"] == texts[0] and rows[1]["text"] == texts[1]
    left = rows[2]["text"].split("\n")
    assert set(own[2].split("\n")) | set(own[3].split("\n")) <= set(left)
    assert sum(line in left for line in shared.split("\n")) <= 5
    for cut in rows[2]["removed"]:
        assert texts[2][cut["start"]:cut["end"]].rstrip("\n") in texts[0] and cut["kept_in"] == 0
    assert line_dedup.keep_new_lines(make_docs([])).count() == 0


def test_copies_of_several_lines_leave_no_scraps(make_docs):
    originals = ["\n".join(prose(100 * d + k, 12) for k in range(2 + d)) for d in range(20)]
    docs = make_docs(originals + [t + "\n" * (k % 3) for k, t in enumerate(originals)])
    assert {r["doc_id"] for r in line_dedup.keep_new_lines(docs).collect()} == set(range(20))


def test_passages_inside_lines_are_found(make_docs):
    passage = prose(77, 60)
    texts = [prose(1), f"{prose(2)} {passage} {prose(3)}", prose(4), f"{prose(5)[:-1]} {passage} {prose(6)}", *ODD_TEXTS]
    rows = [r for r in substring_dedup.repeated_passages(make_docs(texts)).collect() if r["doc_id"] < 4]
    assert [(r["doc_id"], r["kept_in"]) for r in rows] == [(3, 1)]
    assert texts[3][rows[0]["start"]:rows[0]["end"]].strip() == passage
    left = {r["doc_id"]: r["text"] for r in substring_dedup.without_passages(make_docs(texts)).collect()}
    assert passage not in left[3] and passage in left[1] and len(left) == len(texts)


def test_passages_are_found_to_the_word_in_any_script(make_docs):
    words = lambda seed, n, first="а": [  # made-up words
        "".join(chr(ord(first) + rng.randrange(24)) for _ in range(5)) for rng in [random.Random(seed)] for _ in range(n)]
    texts, places = [], {}
    for k, first in enumerate("aаαA" * 8):
        passage = words(100 + k, 40 + k % 3, first)
        texts.append(" ".join(words(200 + k, 30, first) + passage + words(300 + k, 30, first)))
        before = " ".join(words(400 + k, 7 * k, first))
        places[1000 + k] = (len(before) + (k > 0), len(before) + (k > 0) + len(" ".join(passage)), len(passage), k)
        texts.append((1000 + k, f"{before} {' '.join(passage)} {' '.join(words(500 + k, 20, first))}".lstrip()))
    docs = [(k // 2, t) if isinstance(t, str) else t for k, t in enumerate(texts)]
    found = {r["doc_id"]: (r["start"], r["end"], r["n_words"], r["kept_in"])
             for r in substring_dedup.repeated_passages(make_docs(docs)).collect()}
    assert found == places


def test_known_words_in_another_order_are_no_passage(make_docs):
    known = [f"Слово{k}" for k in range(60)]
    texts = [" ".join(known), " ".join(random.Random(1).sample(known, 60)), " ".join(known[:39]), "word " * 500,
             "\n " + " ".join(known).upper() + " "]
    rows = substring_dedup.repeated_passages(make_docs(texts)).collect()
    assert [(r["doc_id"], r["start"], r["n_words"]) for r in sorted(rows)] == [(3, 200, 460), (4, 2, 60)]


# Languages

def test_languages_of_held_out_and_mixed_texts(spark, make_docs):
    letters = {"aa": "abcdefgh", "bb": "ghijklmn", "cc": "nopqrstuv"}

    def text(lang, seed, n=200):
        rng = random.Random(f"{lang}{seed}")
        return " ".join("".join(rng.choices(letters[lang], k=rng.randint(2, 7))) for _ in range(n))

    rows = [(text(lang, k), lang) for lang in letters for k in range(30)] + [(None, "aa"), ("x", None)]
    model = language_mix.train(spark.createDataFrame(rows, "text string, lang string"))
    tests = [(lang, text(lang, 1000 + k, 40)) for lang in letters for k in range(20)]
    found = {r["doc_id"]: r["language"] for r in language_mix.identify(make_docs([t for _, t in tests]), model).collect()}
    assert all(found[k]["lang"] == lang for k, (lang, _) in enumerate(tests))
    mixed = language_mix.mixture(model, text("aa", 5, 300) + " " + text("cc", 5, 100))
    assert set(mixed) == {"aa", "cc"} and 0.6 < mixed["aa"] < 0.85
    odd = language_mix.identify(make_docs(ODD_TEXTS), model).collect()
    assert odd[0]["language"]["lang"] == odd[1]["language"]["lang"] == "und" and len(odd) == len(ODD_TEXTS)


def test_copies_are_learned_from_one_by_one(make_docs):
    for text in "abc":
        likelihood = language_mix.train(make_docs([text] * 1000), per_language=100).likelihood
        used = (likelihood.max() / likelihood.min() - 1) / 2  # each text has one trigram, and each count starts at a half
        assert 50 < used < 150


def test_accuracy_on_held_out_documents(spark, sf001):
    truth = {r["doc_id"]: r["lang"] for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang").collect()}
    rows = [r for r in language_mix.document_languages(spark, sf001).collect() if r["held_out"] and truth[r["doc_id"]]]
    assert len(rows) > 100 and sum(r["lang_pred"] == truth[r["doc_id"]] for r in rows) >= 0.95 * len(rows)


# Personal data

def plain_spans(text):
    def luhn(d):
        return sum(int(x) if k % 2 == 0 else sum(divmod(2 * int(x), 10)) for k, x in enumerate(reversed(d))) % 10 == 0

    n = lambda s: sum(c in "0123456789" for c in s)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(x) <= 255 for x in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 16 <= n(s) <= 19 and luhn(re.sub("[^0-9]", "", s))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 8 <= n(s) <= 15)}
    return [f"{k}:{m.start()}:{m.end()}" for k, (p, ok) in kinds.items() for m in re.finditer(p, text) if ok(m[0])]


def test_base_spans_match_the_plain_patterns():
    rng = random.Random(9)
    # made up for the test; 4111... is a well-known test number
    parts = ["a@b.cc", "_d@e.ff", "x.y+z@mail.example.org", "@", ".", "1.2.3.4", "300.1.1.1", ".5.6.7.8", "4111 1111 1111 1111", "4111-1111-1111-1112",
             "+1 (743) 555-3824", "+", "12", " ", "-", "é", "a", "0001.2.3.4"]
    base = {"email", "ip", "card", "phone"}
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 9)))
        got = [f"{s['kind']}:{s['start']}:{s['end']}" for s in pii.personal_data(text) if s["kind"] in base]
        assert got == plain_spans(text), text


def test_checksums_and_context(make_docs):
    # made up for the test; the account is the published example of its format
    text = "Account GB82 WEST 1234 5698 7654 32, not GB82 WEST 1234 5698 7654 33. Order 123-45-6789 of many more words in between, so far from here. SSN 123-45-6789."
    spans = pii.personal_data(text)
    assert [(s["kind"], text[s["start"]:s["end"]]) for s in spans] == [("iban", "GB82 WEST 1234 5698 7654 32"), ("ssn", "123-45-6789")]
    assert spans[1]["start"] > 100
    rows = pii.with_personal_data(make_docs(ODD_TEXTS)).collect()
    assert len(rows) == len(ODD_TEXTS) and rows[0]["personal"] == []


def test_accounts_end_where_their_check_digits_fit():
    # published examples of the format, in made-up sentences
    for account in ("ES91 2100 0418 4502 0005 1332", "GB82 WEST 1234 5698 7654 32", "BE68 5390 0754 7034"):
        for text in (f"{account} BIC", f"{account} 12", f"{account} CODE 1234 AB", f"REF AB12 3456 {account}.", account.replace(" ", "") + " BIC"):
            found = [text[s["start"]:s["end"]].replace(" ", "") for s in pii.personal_data(text) if s["kind"] == "iban"]
            assert found == [account.replace(" ", "")], text
