"""Periodic runs, filter interaction and SimHash components against brute-force versions, on
texts made up here."""

from __future__ import annotations

import random
import re
from itertools import permutations

import pytest
import xxhash

from reviewmart.llm import filter_audit, periodic_runs, simhash

DOCS = "doc_id long, text string, lang string, id string, runs string"


def documents(spark, texts):
    """Rows with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(n, text, "en", "x", None) for n, text in enumerate(texts)], DOCS)


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


# Periodic runs -----------------------------------------------------------------------


def brute_runs(words, min_length=6, min_periods=4):
    found = []
    for period in range(1, len(words) // min_periods + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            stretch = words[start:end]
            smaller = any(stretch[q:] == stretch[:-q] for q in range(1, period))
            if end - start >= max(min_length, min_periods * period) and not smaller:
                found.append((start, end - start, period))
            start = end - period + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def looping_texts(rng):
    texts = [None, "", " \n", "one", "a " * 5, "a " * 6, "a b c d e f", "x " * 3 + "a b " * 9]
    for _ in range(150):
        words = [rng.choice("abc") for _ in range(rng.randrange(40))]
        for _ in range(rng.randrange(4)):
            at, loop = rng.randrange(len(words) + 1), [rng.choice("abcd") for _ in range(rng.randrange(1, 9))]
            words[at:at] = (loop * rng.randrange(2, 9))[:rng.randrange(1, 60)]
        texts.append(" ".join(words))
    return texts


def test_runs_equal_brute_force(spark):
    texts = looping_texts(random.Random(3))
    rows = {r.doc_id: r for r in periodic_runs.periodic_runs(documents(spark, texts)).collect()}
    assert len(rows) == len(texts)
    for n, text in enumerate(texts):
        words = split(text)
        runs = brute_runs(words)
        assert [tuple(r) for r in rows[n].runs] == runs, text
        repeats = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert rows[n].collapsed == " ".join(w for i, w in enumerate(words) if i not in repeats)
        assert rows[n].n_words == len(words)
    assert any(len(r.runs) > 2 for r in rows.values())


def test_long_loop_and_empty_table(spark):
    sentence = " ".join(f"w{n}" for n in range(1000))
    docs = documents(spark, [" ".join(["start", *[sentence] * 30, "end"])])
    (row,) = periodic_runs.periodic_runs(docs).collect()
    assert [tuple(r) for r in row.runs] == [(1, 30_000, 1000)]
    assert row.collapsed == f"start {sentence} end"
    assert periodic_runs.run_summaries(docs.limit(0)).count() == 0


def test_summary_takes_the_run_with_most_periods(spark):
    rows = periodic_runs.run_summaries(documents(spark, ["x a a a a a a y b c b c b c b c b c b c b", "no runs"])).collect()
    best, none = sorted(rows, key=lambda r: r.doc_id)
    assert (best.n_runs, best.start, best.length, best.period, best.exponent_milli) == (2, 8, 13, 2, 6500)
    assert (none.n_runs, none.start, none.length, none.period, none.exponent_milli) == (0, None, None, None, None)


# SimHash ------------------------------------------------------------------------------


def brute_fingerprint(text):
    words = split(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[n:n + 3]) for n in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def brute_components(prints, radius):
    component = list(range(len(prints)))
    for a in range(len(prints)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= radius and component[a] != component[b]:
                old, new = max(component[a], component[b]), min(component[a], component[b])
                component = [new if c == old else c for c in component]
    return component


def test_simhash_equals_brute_force(spark):
    rng = random.Random(8)
    texts = [None, "", " ", "Émile ÉTÉ", "one", "one Two", "ONE two", "one two three"]
    for _ in range(8):
        words = [f"w{rng.randrange(3000)}" for _ in range(rng.randrange(100, 500))]
        for _ in range(10):
            copy = list(words)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    prints = [brute_fingerprint(t) for t in texts]
    component = brute_components(prints, 3)
    assert 10 < len(set(component)) < 60 < len(set(prints))
    rows = simhash.simhash_components(documents(spark, texts)).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in rows} == {
        n: (f"{prints[n]:016x}", component[n]) for n in range(len(texts))}
    assert simhash.simhash_components(documents(spark, texts).limit(0)).count() == 0


def test_close_fingerprints_in_many_tiles(spark, monkeypatch):
    """Clusters of fingerprints a few bits apart, in tiles of five."""
    monkeypatch.setattr(simhash, "TILE", 5)
    rng, prints = random.Random(9), []
    for centre in [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(6))]:
        for _ in range(40):
            prints.append(centre)
            for _ in range(rng.randrange(7)):
                prints[-1] ^= 1 << rng.randrange(64)
    prints = list(dict.fromkeys(prints))
    component = brute_components(prints, 3)
    signed = [(n, p - (p >> 63 << 64)) for n, p in enumerate(prints)]
    links = simhash.close_links(spark.createDataFrame(signed, "id long, print long"), 3).collect()
    joined = list(range(len(prints)))
    for a, b in links:
        old, new = max(joined[a], joined[b]), min(joined[a], joined[b])
        joined = [new if c == old else c for c in joined]
    assert joined == component


# Filters ------------------------------------------------------------------------------


def brute_effects(rows, labels):
    """``rows`` holds ``(doc_id, text, part)``."""
    first, failing, effects = {}, {}, {}
    for number, text, _ in rows:
        first[text or ""] = min(number, first.get(text or "", number))
    for number, text, part in rows:
        text, words = text or "", split(text)
        failing[number] = {letter for letter, fails in {
            "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search("[#$%&*|]", text)),
            "E": first[text] < number}.items() if fails}
    for part in {part or "" for *_, part in rows}:
        docs = [number for number, _, own in rows if (own or "") == part]
        removed_by = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = set(docs)
            for step, letter in enumerate(order, 1):
                fails = {n for n in docs if letter in failing[n]}
                gone = fails & left
                redundant, left = len(fails - left), left - gone
                removed_by[letter] += len(gone)
                effects[part, "".join(order), step] = [
                    len(left), len(gone), redundant, sum(failing[n] == {letter} for n in docs),
                    sum(labels.get(n, (0, 0))[0] == 1 for n in gone), sum(labels.get(n, (0, 0))[1] == 1 for n in gone)]
        for (own, order, step), values in effects.items():
            if own == part:
                values.append(removed_by[order[step - 1]])
    return effects


@pytest.mark.parametrize("files_per_batch", [1, 100])
def test_filter_effects_equal_brute_force(spark, tmp_path, files_per_batch):
    """Later files bring smaller ids of texts that earlier ones had, with other parts and labels."""
    rng = random.Random(4)
    plain = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(rng.randrange(90, 130))) for _ in range(12)]
    texts = [None, "", "short", "A LOUD TEXT", *plain, plain[0].upper(), "again " * 150, plain[1] + " 100%"]
    rows = [(n, rng.choice(texts), rng.choice(["en", "de", None])) for n in range(240)]
    labels = {n: (rng.choice([0, 1, None]), rng.choice([0, 1, None])) for n in range(0, 240, 2)}
    folder, work_dir = str(tmp_path / "documents.parquet"), str(tmp_path / "work")
    table = spark.createDataFrame([(*n, *rates) for n, rates in zip([(n,) for n in labels], labels.values())], "doc_id long, quality int, toxic int")

    def write(part):
        spark.createDataFrame(part, "doc_id long, text string, lang string").coalesce(1).write.mode("append").parquet(folder)

    def effects():
        found = filter_audit.audit_filters(spark, folder, table, work_dir=work_dir, files_per_batch=files_per_batch)
        return {(r.part, r.filter_order, r.step): list(r)[3:] for r in found.collect()}

    for start in (160, 80):  # larger ids first
        write(rows[start:start + 80])
    assert effects() == brute_effects(rows[80:], labels)
    write(rows[:80])
    assert effects() == brute_effects(rows, labels)


def test_filters_without_documents(spark, tmp_path):
    path = str(tmp_path / "documents.parquet")
    spark.createDataFrame([], "doc_id long, text string, lang string").write.parquet(path)
    assert filter_audit.audit_filters(spark, path, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0
