"""Operators that compare documents with each other or with lists."""

from __future__ import annotations

import datetime as dt
import random
import re
from itertools import combinations

import pytest
import xxhash

from hitparade.llm import decontamination, line_dedup, simhash, url_lists


def slow_fingerprint(text: str | None) -> int:
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def classes(prints: dict) -> dict:
    """The smallest id reachable over fingerprints within two bits, by comparing all pairs."""
    head = {i: i for i in prints}
    changed = True
    links = [(a, b) for a, b in combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 2]
    while changed:
        changed = False
        for a, b in links:
            low = min(head[a], head[b])
            changed |= head[a] != head[b]
            head[a] = head[b] = low
    return head


def test_simhash_classes(spark, documents, odd_docs):
    docs = documents.select("doc_id", "text").union(
        odd_docs.dropna(subset=["doc_id"]).selectExpr("doc_id + 100000", "text"))
    prints = {r["doc_id"]: slow_fingerprint(r["text"]) for r in docs.collect()}
    heads = classes(prints)
    got = simhash.near_duplicate_classes(docs).collect()
    assert {(r["doc_id"], r["fingerprint"] % 2**64, r["component_id"]) for r in got} == {
        (i, prints[i], heads[i]) for i in prints}
    assert len(got) == docs.count()
    kept = simhash.drop_near_duplicates(docs).select("doc_id").distinct().collect()
    assert {r[0] for r in kept} == set(heads.values())


def test_close_fingerprints_are_all_found(spark):
    base = [0x0123456789ABCDEF, 0xFFFF0000FFFF0000, 7]
    values = {b ^ (1 << i) ^ (1 << j) for b in base for i in range(0, 64, 5) for j in range(0, 64, 7)}
    signed = [v - 2**64 if v >> 63 else v for v in values]
    got = simhash.close_pairs(spark.createDataFrame([(v,) for v in signed], "fingerprint long")).collect()
    expected = {tuple(sorted(p)) for p in combinations(signed, 2) if ((p[0] ^ p[1]) % 2**64).bit_count() <= 2}
    assert {tuple(sorted(r)) for r in got} == expected and len(got) == len(expected)


def test_simhash_odd_rows(odd_docs, no_docs):
    assert simhash.near_duplicate_classes(odd_docs).count() == odd_docs.count()
    assert simhash.near_duplicate_classes(no_docs).count() == 0
    assert simhash.drop_near_duplicates(odd_docs).columns == odd_docs.columns


def distance(a: list, b: list) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_lines_go_when_an_earlier_one_is_within_one_word(spark):
    import random
    rng = random.Random(4)
    lines = [[rng.choice("abc") for _ in range(rng.randint(4, 8))] for _ in range(260)]
    lines += [["the", "Cat", "sat", "on", "it"], ["THE", "cat", "sat", "on", "it"]]
    rows = [(d, "\n".join(" ".join(x) for x in lines[d * 4 : d * 4 + 4]), "kept") for d in range(len(lines) // 4 + 1)]
    order = [(d, n, line.lower().split()) for d, text, _ in rows for n, line in enumerate(text.split("\n"))]
    stay = {x[:2] for i, x in enumerate(order) if not any(
        x[2] == y[2] or min(len(x[2]), len(y[2])) >= 5 and distance(x[2], y[2]) <= 1 for y in order[:i])}
    expected = {}
    for d, text, _ in rows:
        numbered = list(enumerate(text.split("\n")))
        left = [line for n, line in numbered if (d, n) in stay or not line.strip()]
        if any((d, n) in stay for n, _ in numbered) or len(left) == len(numbered):
            expected[d] = "\n".join(left)
    docs = spark.createDataFrame(rows, "doc_id long, text string, doc string")
    got = line_dedup.drop_repeated_lines(docs).collect()
    assert {r["doc_id"]: r["text"] for r in got} == expected and {r["doc"] for r in got} == {"kept"}


def test_short_lines_go_only_if_they_repeat(spark):
    rows = [(1, "All rights reserved.\n\none two three four five six\n版权所有"), (2, "all rights  reserved.\nAll rights waived.\n版权所有"),
            (3, "one two three four five six\nonly here"), (4, "One two three four five six\n\nonly here"), (5, " \n")]
    got = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["text"] for r in got} == {1: rows[0][1], 2: "All rights waived.", 3: "only here", 5: " \n"}


def test_line_dedup_odd_rows(odd_docs, no_docs):
    got = line_dedup.drop_repeated_lines(odd_docs)
    assert got.columns == odd_docs.columns and line_dedup.drop_repeated_lines(no_docs).count() == 0
    assert sorted(r["doc_id"] if r["doc_id"] is not None else -1 for r in got.collect()) == sorted([-1, *range(14), 7])


def test_leaks_with_replaced_words(spark, odd_docs, no_docs):
    item = [f"q{i}" for i in range(30)]
    chatter = [f"z{i}" for i in range(50)]

    def with_passage(words: list) -> str:
        return " ".join([*chatter[:20], *words, *chatter[20:]])

    rows = [(1, with_passage(item)), (2, with_passage(item[5:20]).upper()), (3, with_passage(item[:11])), (4, " ".join(chatter)),
            (5, with_passage(["no" if i % 2 else w for i, w in enumerate(item)])), (6, "a short, exact item of nine words it is - here"), (7, None)]
    rows += [(100 + n, with_passage(["no" if i in gone else w for i, w in enumerate(item[:15])]))
             for n, gone in enumerate(combinations(range(15), 3))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame(
        [(1, " ".join(item)), (2, " ".join(item)), (3, "Short exact item of nine words it is here"), (4, None), (5, "of nine words")],
        "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]) for r in decontamination.find_leaks(docs, benchmark, block_words=31).collect()}
    leaks = [1, 2, 3, *range(100, 100 + 455)]
    assert got == {(d, i) for d in leaks for i in (1, 2)} - {(3, 1), (3, 2)} | {(6, 3), (6, 5)}
    assert {r["doc_id"] for r in decontamination.drop_leaks(docs, benchmark).collect()} == {3, 4, 5, 7}
    assert decontamination.find_leaks(odd_docs, benchmark).count() == 0
    assert decontamination.drop_leaks(odd_docs, benchmark).count() == odd_docs.count()
    assert decontamination.find_leaks(no_docs, benchmark).count() == 0
    assert decontamination.find_leaks(docs, benchmark.limit(0)).count() == 0


def test_short_items_drop_no_documents(spark):
    docs = spark.createDataFrame([(1, "the cat and the dog"), (2, "a short exact item of nine words it is"), (3, None)],
                                 "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "the"), (2, "Short, exact item of nine words it is!")], "item_id long, text string")
    assert {r["doc_id"] for r in decontamination.find_leaks(docs, benchmark).collect()} == {1, 2}
    assert {r["doc_id"] for r in decontamination.drop_leaks(docs, benchmark).collect()} == {1, 3}


def test_leaks_match_a_search_of_every_alignment(spark):
    rng = random.Random(4)
    items = [[f"w{rng.randrange(40)}" for _ in range(n)] for n in (2, 4, 6, 9, 14, 15, 22, 40)]
    docs = []
    for doc_id in range(150):
        words = [f"w{rng.randrange(40)}" for _ in range(rng.choice([0, 5, 40, 600]))]
        item = rng.choice(items)
        start = rng.randrange(len(item))
        passage = [w if rng.random() > 0.12 else "other" for w in item[start : start + 15] if len(item) > 15 or not start]
        at = rng.randint(0, len(words))
        docs.append((doc_id, [*words[:at], *passage, *words[at:]]))
    expected = {}
    for doc_id, words in docs:
        for item_id, item in enumerate(items):
            width = min(15, len(item))
            best = max((sum(a == b for a, b in zip(words[i : i + width], item[k : k + width]))
                        for i in range(len(words) - width + 1) for k in range(len(item) - width + 1)), default=0)
            if 100 * best >= 80 * width:
                expected[doc_id, item_id] = best
    found = decontamination.find_leaks(
        spark.createDataFrame([(i, " ".join(w)) for i, w in docs], "doc_id long, text string"),
        spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"]): r["matched_words"] for r in found.collect()} == expected


def test_texts_are_split_once_and_long_ones_in_pieces(spark):
    filler = " ".join(f"f{i}" for i in range(40_000))
    passage = " ".join(f"q{i}" for i in range(20))
    docs = spark.createDataFrame([(1, f"{filler} {passage} {filler}"), (2, filler)], "doc_id long, text string")
    found = decontamination.find_leaks(docs, spark.createDataFrame([(1, passage)], "item_id long, text string"))
    assert [tuple(r) for r in found.collect()] == [(1, 1, 15)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") == 1


def test_short_items_are_found(spark):
    item = [f"q{i}" for i in range(14)]
    around = ["z1", "z2", "z3"]
    rows, items, expected = [], [], set()
    for length in (1, 4, 5, 8, 10, 14):
        items.append((length, " ".join(f"{w}of{length}" for w in item[:length])))
        for n_gone in range(4):
            for gone in combinations(range(length), n_gone):
                words = ["no" if i in gone else f"{w}of{length}" for i, w in enumerate(item[:length])]
                if 5 * n_gone <= length:
                    expected.add((len(rows), length))
                rows.append((len(rows), " ".join([*around, *words, *around])))
    items.append((100, "水的沸点是多少度？"))
    expected.add((len(rows), 100))
    rows.append((len(rows), "问题：水的沸点是多少度？请回答。"))
    got = decontamination.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"),
                                     spark.createDataFrame(items, "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in got.collect()} == expected


def test_captures_see_the_list_of_their_day(spark):
    def day(n: int) -> dt.date:
        return dt.date(2024, 1, n)

    entries = [("Bad.example", "spam", day(5), True), ("bad.example", "spam", day(9), False), ("bad.example", "spam", day(12), True),
               ("a.bad.example", "malware", day(6), True), ("x.example", "spam", day(3), True), ("x.example", "spam", day(3), False),
               (None, "spam", day(1), True)]
    urls = [(1, "http://bad.example/x", day(4)), (2, "https://u:p@A.BAD.example.:80?q", day(5)), (3, "http://a.bad.example", day(6)),
            (4, "http://bad.example", day(9)), (5, "http://www.bad.example/", day(20)), (6, "http://notbad.example", day(6)),
            (7, "http://x.example#f", day(3)), (8, None, day(6)), (9, "bad.example", day(6)), (10, "http://bad.example", None),
            (5, "http://www.bad.example/", day(20))]
    captures = spark.createDataFrame(urls, "page_id long, url string, fetched_on date")
    listed = spark.createDataFrame(entries, "domain string, category string, entry_date date, listed boolean")
    got = url_lists.check_captures(captures, listed).collect()
    assert {(r["page_id"], r["domain"], r["listed_since"]) for r in got if r["blocked"]} == {
        (2, "bad.example", day(5)), (3, "a.bad.example", day(6)), (5, "bad.example", day(12)), (7, "x.example", day(3))}
    assert len(got) == len(urls)
    assert not any(r["blocked"] for r in url_lists.check_captures(captures, listed.limit(0)).collect())
    assert url_lists.check_captures(captures.limit(0), listed).count() == 0


@pytest.mark.parametrize("sent_intervals", [500_000, 0])
def test_captures_match_a_search_of_the_whole_list(spark, sent_intervals):
    rng = random.Random(6)
    domains = ["com", "a.com", "b.com", "x.a.com", "y.x.a.com", "org"]
    days = [dt.date(2024, 1, 1) + dt.timedelta(n) for n in range(20)]
    entries = [(rng.choice(domains[1:]), rng.choice(["spam", "adult"]), rng.choice(days), rng.random() < 0.6, "x") for _ in range(60)]
    urls = [(n, f"https://{rng.choice(domains)}/{n}", rng.choice(days), n) for n in range(300)]
    got = url_lists.check_captures(
        spark.createDataFrame(urls, "page_id long, url string, fetched_on date, domain int"),
        spark.createDataFrame(entries, "domain string, category string, entry_date date, listed boolean, host string"), sent_intervals)

    def active(host: str, day: dt.date) -> tuple:
        found = []
        for domain, category in {e[:2] for e in entries}:
            events = {}
            for *_, when, listed, _ in (e for e in entries if e[:2] == (domain, category) and e[2] <= day):
                events[when] = events.get(when, False) or listed
            if events and events[max(events)] and f".{host}".endswith(f".{domain}"):
                found.append((-len(domain), category, domain, max(events)))
        return (True, min(found)[2], min(found)[1], min(found)[3]) if found else (False, None, None, None)

    expected = {n: active(url.split("/")[2], day) for n, url, day, _ in urls}
    assert {r["page_id"]: tuple(r)[3:] for r in got.collect()} == expected
