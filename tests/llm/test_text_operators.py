"""Each text operator against a plain version that looks at one text, window or pair at a time."""

import base64
import gc
import math
import os
import random
import re
import time
import weakref
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import tiktoken
from pyspark.sql import functions as F

from bondlens.llm import byte_bpe, decontamination, licenses, line_dedup, near_dedup, quality_rules, queries, substring_dedup, token_counts
from bondlens.llm.sampling import held_out

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def sorted_rows(rows):
    return sorted(rows, key=repr)


@pytest.mark.parametrize("share", [substring_dedup.SHARE, 2])
def test_substrings_that_start_earlier_are_removed(docs, made, no_docs, monkeypatch, share):
    monkeypatch.setattr(substring_dedup, "SHARE", share)  # 2: every core that occurs three times is dealt to several tasks
    monkeypatch.setattr(substring_dedup, "OFTEN", 2)
    seen, want = set(), set()
    for i, t in sorted(set(made), key=lambda r: (r[0] is not None, r[0] or 0)):
        data = (t or "").encode()
        gone = np.zeros(len(data), dtype=bool)
        for k in range(len(data) - 99):
            piece = data[k : k + 100]
            gone[k : k + 100] |= piece in seen
            seen.add(piece)
        spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
        want.add((i, len(data), int(gone.sum()), spans, np.frombuffer(data, np.uint8)[~gone].tobytes()))
    got = [(r[0], r[1], r[2], r[3], bytes(r[4])) for r in substring_dedup.remove_repeats(docs).collect()]
    assert len(got) == len(made) and set(got) == want
    assert substring_dedup.remove_repeats(no_docs).count() == 0


def test_a_sentence_quoted_everywhere_does_not_meet_in_one_task(spark):
    quote = "this sentence is made up for the test and is quoted all over the place"
    around = lambda i: " ".join(str(i * k) for k in range(1001, 1013))
    texts = [(i, f"{around(i)} {quote} {around(-i)}") for i in range(1, 40)] + [(50, f"{around(7)[-40:]} {quote} end")]
    got = substring_dedup.remove_repeats(spark.createDataFrame(texts, "doc_id long, text string"))
    again = len(f"{around(7)[-40:]} {quote} ")
    assert {r.doc_id: r.n_removed for r in got.collect() if r.n_removed} == {50: again}
    assert "REPARTITION_BY_COL" not in got._jdf.queryExecution().toString()  # no Python code gets all rows of a key


def near_copies(rows, similarity):
    """Every pair of shingle sets compared: (id, size of the set, smallest id reachable, is it the own one)."""

    def shingles(text):
        w = re.findall(rb"[^\x20\t-\r]+", (text or "").encode().lower())
        return {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()

    sets = [shingles(t) for _, t in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= similarity * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    out = []
    for (i, _), s, g in zip(rows, sets, group):
        least = min((d for (d, _), h in zip(rows, group) if h == g and d is not None), default=None)
        out.append((i, len(s), least, i == least))
    return out


@pytest.mark.parametrize("similarity", [80, 85])
def test_near_copies_fall_into_one_group(docs, made, no_docs, similarity):
    got = near_dedup.near_duplicate_groups(docs, similarity)
    assert got.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    assert sorted_rows(map(tuple, got.collect())) == sorted_rows(near_copies(made, similarity))
    if similarity == 80:
        assert near_dedup.near_duplicate_groups(no_docs).count() == 0


def test_pages_of_one_template_are_compared_only_with_their_copies(spark):
    chance = random.Random(3)
    word = lambda: str(chance.randrange(10**6))
    template = [word() for _ in range(200)]
    pages = [[*template[:80], *(word() for _ in range(30)), *template[110:]] for _ in range(250)]
    table = lambda texts: spark.createDataFrame([(k, " ".join(t)) for k, t in texts], "node long, text string")
    assert near_dedup.kin(table(enumerate(pages)), 85).count() == 0

    for page in pages[:150]:  # copies with 0 to 14 words of the end replaced, some too many to be alike
        changed = chance.randrange(15)
        pages.append([*page[: 200 - 3 * changed], *(w if k % 3 else word() for k, w in enumerate(page[200 - 3 * changed :]))])
    rows = [(k, " ".join(p)) for k, p in enumerate(pages)]
    want = near_copies(rows, 85)
    assert 250 < sum(kept for *_, kept in want) < 400
    got = near_dedup.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), 85)
    assert sorted(map(tuple, got.collect())) == want


def test_repeated_passages_of_lines_stay_where_they_come_first(docs, made, no_docs):
    seen, want = set(), set()
    for i, t in sorted(set(made), key=lambda r: (r[0] is not None, r[0] or 0)):
        lines = t.split("\n") if t is not None else []
        gone = set()
        for k in range(max(1, len(lines) - 2)):
            window = tuple(lines[k : k + 3])
            if "".join(window).strip(" \t\r"):
                if window in seen:
                    gone |= set(range(k, k + len(window)))
                seen.add(window)
        left = None if t is None else "\n".join(s for k, s in enumerate(lines) if k not in gone)
        want.add((i, left, len(lines), len(gone)))
    got = line_dedup.dedup_lines(docs)
    assert set(docs.columns) < set(got.columns)
    got = [tuple(r) for r in got.select("doc_id", "text", "n_lines", "n_removed").collect()]
    assert len(got) == len(made) and set(got) == want
    assert line_dedup.dedup_lines(no_docs).count() == 0


def test_short_texts_that_repeat_an_earlier_one_are_emptied(spark):
    texts = [(1, "one line"), (2, "two\nlines"), (3, "one line"), (4, "two\nlines"), (5, "lines"), (6, " \n"), (7, " \n"), (8, "one line\ntwo\nlines")]
    got = line_dedup.dedup_lines(spark.createDataFrame(texts, "doc_id long, text string")).where("n_removed > 0")
    assert sorted(map(tuple, got.collect())) == [(3, "", 1, 1), (4, "", 2, 2)]


@pytest.mark.parametrize("block_bytes", [decontamination.BLOCK_BYTES, 400])
def test_benchmark_passages_are_found_word_by_word(spark, docs, made, no_docs, monkeypatch, block_bytes):
    alive, compile_passages = [], decontamination.compile_passages

    def watched(*args):
        gc.collect()
        assert not any(p() for p in alive)  # one block is gone before the next is made
        compiled = compile_passages(*args)
        alive.extend(map(weakref.ref, compiled))
        return compiled

    monkeypatch.setattr(decontamination, "compile_passages", watched)
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    source = dict(made)
    items = [("b", " ".join(source[24].split()[5:30])), ("a", "ONE, two!"), ("c", "日本語"), ("d", None), ("e", "..."), ("f", "not in here"),
             ("g", source[51][3000:3400]), ("g", source[51][3000:3400]), (None, "o'clock"), ("h", "same line here " * 4)]
    want = []
    for i, t in made:
        w, hit, names = words(t), set(), set()
        for name, text in items:
            v = words(text)
            for window in {tuple(v[k : k + 10]) for k in range(max(1, len(v) - 9))} if v else ():
                for k in range(len(w) - len(window) + 1):
                    if tuple(w[k : k + len(window)]) == window:
                        hit |= set(range(k, k + len(window)))
                        names |= {name} - {None}
        want.append((i, len(w), sorted(hit), sorted(names)))
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    got = decontamination.find_passages(docs, benchmark).select("doc_id", "n_words", "hit_words", "items")
    assert sorted_rows(map(tuple, got.collect())) == sorted_rows(want)
    assert sum(bool(r[2]) for r in want) >= 5
    assert decontamination.find_passages(no_docs, benchmark).count() == 0
    assert decontamination.find_passages(docs, benchmark.limit(0)).where("size(hit_words) > 0").count() == 0


def test_piece_counts_equal_the_tokenizer(docs, made, no_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    tokenizer = sentencepiece.SentencePieceProcessor(model_file=path)
    want = []
    for i, t in made:
        n = len(tokenizer.encode(t or ""))
        want.append((i, len((t or "").encode()), n, n > 4096))
    got = token_counts.count_tokens(docs, path)
    assert sorted_rows(map(tuple, got.select("doc_id", "n_bytes", "n_tokens", "over_limit").collect())) == sorted_rows(want)
    assert token_counts.count_tokens(no_docs, path).count() == 0


def test_byte_bpe_equals_the_tokenizer_and_decodes(docs, made, no_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as f:
        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    tokenizer = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
    want = [(i, tokenizer.encode_ordinary(t or ""), (t or "").encode()) for i, t in made]
    ranks = byte_bpe.read_ranks(path)
    both = byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks)
    got = [(r.doc_id, np.frombuffer(r.ids, "<u4").tolist(), bytes(r.decoded)) for r in both.collect()]
    assert sorted_rows(got) == sorted_rows(want)
    assert byte_bpe.encode(no_docs, ranks).count() == 0


def test_quality_rules_count_and_judge(docs, made, no_docs):
    want = []
    for i, t in made:
        t = t or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", t)
        often = Counter(tuple(w[k : k + 8]) for k in range(len(w) - 7))
        repeated = {k + j for k in range(len(w) - 7) if often[tuple(w[k : k + 8])] > 1 for j in range(8)}
        lines = [s for s in t.split("\n") if re.search(r"[^\x20\x09-\x0D]", s)]
        want.append((i, len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t)), len(lines) - len(set(lines)), len(repeated),
                     len(w) < 20 or 100 * len(repeated) > 30 * len(w)))
    counts = quality_rules.gram_counts(docs)
    assert not quality_rules.gram_counts(no_docs).any()
    ratios = quality_rules.log_ratios(quality_rules.gram_counts(docs.where("doc_id < 30")), counts)
    got = quality_rules.judge(docs, ratios).collect()
    columns = ("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert sorted_rows(tuple(r[c] for c in columns) for r in got) == sorted_rows(want)
    assert all(r.kept == (not r.base_failed and r.log_ratio >= -0.4) for r in got)


def test_all_good_documents_are_the_trusted_target(spark, tmp_path, monkeypatch):
    docs = spark.range(30_000).selectExpr("id doc_id", "'good' text", "1 quality")  # one n-gram each
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    docs.write.parquet(f"{tmp_path}/labels.parquet")
    seen, log_ratios = [], quality_rules.log_ratios
    monkeypatch.setattr(quality_rules, "log_ratios", lambda target, raw: seen.append(target.sum()) or log_ratios(target, raw))
    queries.quality_verdicts(spark, str(tmp_path))
    assert seen == [docs.where(~held_out()).count()]


def test_licences_are_known_in_any_dress(spark, docs, no_docs):
    known = licenses.known_licenses(spark)
    texts = {r.license: r.text for r in known.collect()}
    odd = [(1, texts["MIT"].upper().replace("\n", "\n\n  ")), (2, "Copyright (c) 1999 Some Body\n" + texts["ISC"]), (3, texts["MIT"] + " Not quite."),
           (4, None), (5, "?!"), (5, "?!")]
    got = licenses.find_licenses(spark.createDataFrame(odd, "doc_id long, text string"), known)
    assert sorted_rows((r.doc_id, r.license) for r in got.collect()) == [(1, "MIT"), (2, "ISC"), (3, None), (4, None), (5, None), (5, None)]
    assert {"Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0"} < set(texts)
    heads = ["Copyright Jane Doe 2020", "Copyright The Example Authors", "Copyright (c) 2021 somebody"]  # made-up holders
    dressed = [(name, f"{head}\n{change(t)}") for name, t in texts.items() for head in heads
               for change in (str, str.upper, lambda t: t.replace(", ", ",\n"), lambda t: re.sub(r"(?i) (?=copyright)", "\n", t))]
    got = licenses.find_licenses(spark.createDataFrame(dressed, "name string, text string"), known)
    assert {(r.name, r.license) for r in got.collect()} == {(name, name) for name in texts}
    assert licenses.find_licenses(docs, known).where("license is not null").count() == 0
    assert licenses.find_licenses(no_docs, known).count() == 0


def test_long_blanks_after_a_copyright_mark_take_no_time(spark):
    texts = [(1, "copyright (c)" + " " * 1_000_000 + "x"), (2, "copyright (c)" + " \n\t" * 300_000), (3, "copyright (c) " + "1" * 1_000_000)]
    texts = spark.createDataFrame(texts, "doc_id long, text string").persist()
    texts.count()
    began = time.monotonic()
    assert texts.select(licenses.canonical(F.col("text")).alias("t")).where("t = 'x'").count() <= 1
    assert time.monotonic() - began < 3  # the pattern once took minutes for a tenth of this


def test_columns_of_any_name_survive(spark, docs, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 400)
    names = [under + c for c in ("digest", "doc", "marks", "key", "marked", "more_items") for under in ("", "_")]
    wide = docs.select("doc_id", "text", *[F.lit(k).alias(c) for k, c in enumerate(names)])
    items = docs.where("doc_id in (27, 36)").select(F.col("doc_id").cast("string").alias("item_id"), "text")
    for got in (licenses.find_licenses(wide, licenses.known_licenses(spark)), line_dedup.dedup_lines(wide), decontamination.find_passages(wide, items)):
        rows = got.select(names).distinct().collect()
        assert [tuple(r) for r in rows] == [tuple(range(len(names)))]


def test_the_verdict_follows_a_plain_likelihood_ratio(docs, made):
    """The same multinomials over 4-byte strings, counted one by one."""
    bucket = lambda g: (int.from_bytes(g, "big") * 2654435761 % 2**32) >> 18
    counts = lambda texts: Counter(bucket(t[k : k + 4]) for t in texts for k in range(len(t) - 3))
    data = [(i, (t or "").encode()) for i, t in made]
    raw, target = counts(t for _, t in data), counts(t for i, t in data if i is not None and i < 30)
    n_raw, n_target = sum(raw.values()) + 2**14, sum(target.values())
    weight = max(n_target / 1000, 1)
    base = lambda b: (raw[b] + 1) / n_raw
    ratio = lambda b: math.log((target[b] + weight * base(b)) / (n_target + weight) / base(b))
    want = {(i, t): sum(ratio(bucket(t[k : k + 4])) for k in range(len(t) - 3)) / max(len(t) - 3, 1) for i, t in data}
    ratios = quality_rules.log_ratios(quality_rules.gram_counts(docs.where("doc_id < 30")), quality_rules.gram_counts(docs))
    got = quality_rules.judge(docs, ratios, threshold=-0.1).collect()
    assert len(got) == len(made)
    for r in got:
        value = want[r.doc_id, (r.text or "").encode()]
        assert r.log_ratio == pytest.approx(value, abs=1e-9) and r.kept == (not r.base_failed and value >= -0.1)


def test_spliced_chunks_count_like_one_text(made):
    """Small chunks, so that every text is spliced many times, some at widened overlaps."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    plain = sentencepiece.SentencePieceProcessor(model_proto=model)
    texts = [t for _, t in made if t] + ["x" * 300, " " * 200, "日本語のテキスト" * 40, "🙂" * 90, "a  b " * 80, "\n".join("line" * 3 for _ in range(40))]
    for chunk, overlap in ((40, 4), (64, 16), (300, 30)):
        counter = token_counts.Counter(model, huge=chunk, chunk=chunk, overlap=overlap)
        assert counter.count(texts) == [len(plain.encode(t)) for t in texts]
