"""Licences, secrets, classifiers, search and archives against expected rows, brute force and round trips."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import zstandard

from ledgerline.llm import contamination, credentials, licenses, mixing, nearest, quality, simhash, toxicity, warc
from ledgerline.llm.storage import held_out


def test_license_phrases_and_notices(spark):
    texts = [
        "Use it under the MIT License, under the\nmit license.", "GNU Lesser General Public License v2.1", "CC-BY-NC", None, "",
        "SPDX-License-Identifier: Apache-2.0", "a license to kill", "Released under the MIT license. " * 3000,
    ]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, words int")
    got = {r["doc_id"]: r for r in licenses.scanned(docs).collect()}
    assert [tuple(p) for p in got[0]["phrases"]] == [("mit", 2, 2, 6)] and got[0]["n_words"] == 10
    assert [n["label"] for n in got[1]["notices"]] == ["lgpl-2.1"]
    assert [tuple(p) for p in got[2]["phrases"]] == [("cc-by-nc", 1, 0, 0)]
    assert [n["label"] for n in got[5]["notices"]] == ["apache-2"]
    assert all(got[i]["phrases"] == [] == got[i]["notices"] for i in (3, 4, 6))
    assert tuple(got[7]["phrases"][0]) == ("mit", 3000, 1, 14996)


def test_notices_without_the_word_license_are_found(spark):
    texts = {
        "SPDX-License-Identifier: 0BSD": "bsd-0", "See https://mozilla.org/MPL/2.0/ for terms.": "mpl-2",
        "Distributed under the BSD 3-Clause terms.": "bsd-3", "Released under CeCILL-B.": "cecill", "the new BSD": "bsd-3",
        "Weights: OpenRAIL": "openrail", "as in FreeBSD": "bsd-2", "Text is CC BY-SA 4.0": "cc-by-sa", "Data: CC0": "cc0", "proprietary\nand confidential": "proprietary",
        "Creative Commons Zero": "cc0", "a limit to what the library discussed": None,
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: [n["label"] for n in r["notices"]] for r in licenses.scanned(docs).collect()}
    assert got == {i: [label] if label else [] for i, label in enumerate(texts.values())}


def test_every_license_rule_is_gated_by_its_own_keyword():
    assert len(licenses.signature_rules()) > 200
    for label, keyword, pattern, certainty in licenses.signature_rules():
        assert label and keyword and "'" not in pattern and 0 < certainty <= 1


def test_secrets_by_form_and_by_novelty(spark):
    # All keys are made up for this test.
    key = "q7Zt9KpX2mVb4LrW8sNd"
    texts = [
        "é password = hunter22; Secret:'abc'", "AKIA" + "Q" * 16 + " AKIAQ", "0123456789abcdef01234567",
        f"the session key is {key} today", "the session key is getElementByIdgetElementById1", None, "", "plain words " * 100_000,
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: [tuple(s) for s in r["secrets"]] for r in credentials.secrets(docs).collect()}
    assert got == {0: [(2, "assign", 21)], 1: [(0, "access", 20)], 2: [(0, "hex", 24)], 3: [(19, "novel", 39)], 4: [], 5: [], 6: [], 7: []}
    clean = {r["doc_id"]: r["text"] for r in credentials.secrets(docs, redact="[x]").collect()}
    assert clean[0] == "é [x]; Secret:'abc'" and clean[3] == "the session key is [x] today" and clean[5] is None


def test_novel_values_are_found_with_and_without_spaces_around_equals():
    # All keys are made up for this test.
    key = "q7Zt9KpX2mVb4LrW8sNdH3cYfJ6gTeRa5uQwBx1M"
    compressor = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(
        credentials.IDENTIFIERS.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT))
    for name in ("AWS_SECRET_ACCESS_KEY", "PRIVATE_KEY", "export PRIVATE_KEY"):
        for equals in ("=", " = ", '="'):
            for value in (key, key[:20], key[:22] + "=="):
                start = len(name + equals)
                want = [(start, 3, start + len(value))] if equals == "=" or len(name) < 40 else []
                assert credentials.found(f"{name}{equals}{value}\n", compressor) == want
    assert credentials.found("PRIVATE_KEY=getElementByIdgetElementByIdgetElementById1", compressor) == []
    assert credentials.found(f"the key is {key[:12]}={key[12:24]}", compressor) == [(11, 3, 36)]


def test_overlapping_spans_are_redacted_as_one():
    assert credentials.redacted("ab token=12345678 cd", [(3, 0, 17), (9, 2, 17)], "*") == "ab * cd"
    assert credentials.found(None, zstandard.ZstdCompressor()) == []


def _texts(draw: random.Random, n: int, length: int = 80) -> list[str]:
    return [" ".join("".join(draw.choices("aeioulmnrst", k=draw.randrange(2, 9))) for _ in range(length)) for _ in range(n)]


def test_quality_from_good_and_unlabelled_text(spark):
    draw = random.Random(4)
    good = _texts(draw, 300)
    bad = [t.upper().replace(" ", "!! ") for t in _texts(draw, 60)] + [f"{t[:5]} " * 80 for t in _texts(draw, 60)]
    rows = [(i, t) for i, t in enumerate(good + bad)] + [(9000, None), (9001, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 300)) for i in range(420)] + [(None, 1), (1, None)], "doc_id long, quality int")
    described = quality.described(docs)
    got = quality.scored(described, quality.learned(described, labels)).where(held_out()).collect()
    right = [(r["score"] >= 0.7) == (r["doc_id"] < 300) for r in got if r["doc_id"] < 420]
    assert np.mean(right) > 0.95 and len(right) > 50
    unlabelled = quality.learned(described, labels.limit(0))
    assert quality.scored(described, unlabelled).where("score BETWEEN 0 AND 1").count() == len(rows)


def test_toxicity_from_single_words_in_long_texts(spark):
    draw = random.Random(5)
    insults = ["wretchling", "wretchlord", "vilemonger"]  # made up for this test
    texts = _texts(draw, 1200)
    toxic = [i % 4 == 0 for i in range(1200)]
    texts = [f"{t[:200]} {draw.choice(insults)} {t[200:]}" if bad else t for t, bad in zip(texts, toxic)]
    docs = spark.createDataFrame([*enumerate(texts), (9000, None), (9001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(bad)) for i, bad in enumerate(toxic)], "doc_id long, toxic int")
    got = toxicity.scored(docs, toxicity.learned(docs, labels)).collect()
    right = [(r["score"] >= 0.3) == toxic[r["doc_id"]] for r in got if r["doc_id"] < 1200]
    assert np.mean(right) > 0.95 and all(r["score"] < 0.3 for r in got if r["doc_id"] >= 9000)
    assert toxicity.scored(docs, toxicity.learned(docs, labels.where("toxic = 0"))).where("score >= 0.3").count() == 0


def test_toxicity_learns_from_long_texts_and_from_every_task(spark):
    words = [f"word{i}" for i in range(300)]
    draw = random.Random(6)

    def text(i: int) -> str:
        long = draw.choices(words, k=5200 if i % 4 == 0 else 200)
        return " ".join([*long, "vilemonger", *long[:50]] if i % 4 == 0 else long)  # an insult made up for this test

    docs = spark.createDataFrame([(i, text(i)) for i in range(400)], "doc_id long, text string")
    labels = spark.range(400).selectExpr("id AS doc_id", "int(id % 4 = 0) AS toxic")
    short = spark.createDataFrame([(0, "word1 vilemonger word2"), (1, "word1 word3 word2")], "doc_id long, text string")
    got = {r["doc_id"]: r["score"] for r in toxicity.scored(short, toxicity.learned(docs, labels)).collect()}
    assert got[0] >= 0.3 > got[1]
    known = docs.join(labels, "doc_id").selectExpr("toxic AS label", "text").repartition(4)
    merged = toxicity.untrained()
    for number in range(4):
        merged = toxicity.improved(known, merged, (1.0, 1.0), 2, number)
    found = toxicity.thresholds(known, toxicity.model_of(merged), 20)
    calls = [toxicity.model_of(merged).margin(toxicity.encoded(t)[0]) >= found[None] for t in ("word1 vilemonger", "word1 word2")]
    assert calls == [True, False]


def test_nearest_matches_all_inner_products(spark):
    draw = np.random.default_rng(6)
    vectors = [(i, draw.integers(-5, 6, 12).tolist()) for i in range(300)] + [(400, [1, 2]), (401, [3, 4])]
    odd = [(500, None), (None, [1] * 12), (501, [None] + [1] * 11)]
    rows = spark.createDataFrame(vectors + odd, "id long, vector array<long>")
    queries = rows.where("id % 40 = 0 OR id IS NULL")
    want = []
    for q, x in vectors:
        if q % 40 == 0:
            scores = sorted((-int(np.dot(x, y)), i) for i, y in vectors if i != q and len(x) == len(y))[:5]
            want += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores)]
    assert sorted(map(tuple, nearest.nearest(queries, rows, 5, block_rows=64).collect())) == sorted(want)
    assert nearest.nearest(queries, rows.limit(0)).count() == 0


def test_archives_round_trip(spark, tmp_path):
    long_page = "<p>é</p>" * 300
    rows = [(1, "http://a/", long_page), (2, "http://b/\r\nX: y", long_page), (3, None, "short"), (4, "http://d/", "short"), (5, "u", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    index = warc.written(warc.with_revisits(pages), f"file://{tmp_path}/archives")
    got = {r["page_id"]: r for r in warc.read(index).collect()}
    for page, url, html in rows:
        payload = (html or "").encode()
        assert (got[page]["url"], got[page]["payload_bytes"]) == (url, len(payload))
        assert got[page]["payload_digest"] == hashlib.sha1(payload).hexdigest()
        assert got[page]["payload"] == (None if page == 1 else payload)
    assert [(got[i]["record_type"], got[i]["refers_to"]) for i in (1, 2, 3)] == [("revisit", 2), ("response", None), ("response", None)]
    assert warc.read(index.where("page_id = 3")).count() == 1
    assert warc.written(warc.with_revisits(pages.limit(0)), f"file://{tmp_path}/none").count() == 0


def _labels(spark, texts: list[str]) -> list[list[str]]:
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = sorted(licenses.scanned(docs).collect(), key=lambda r: r["doc_id"])
    return [sorted({n["label"] for n in r["notices"]}) for r in rows]


def test_every_version_of_a_license_gets_its_own_label(spark):
    want = {
        "GNU Lesser General Public License version 2": "lgpl-2", "GNU Lesser General Public License v2.1": "lgpl-2.1",
        "GNU Lesser General Public License version 3": "lgpl-3", "GNU Lesser General Public License, version 7": "lgpl",
        "GNU Library General Public License": "lgpl-2", "GNU General Public License v1": "gpl-1", "General Public License version 2.0": "gpl-2",
        "GNU General Public License, Version 3": "gpl-3", "GNU General Public License v4": "gpl", "GNU General Public License": "gpl",
        "Affero General Public License, version 1": "agpl-1", "GNU Affero General Public License v3.0": "agpl-3",
        "GNU Affero General Public License version 9": "agpl", "Mozilla Public License 1.0": "mpl-1", "Mozilla Public License 1.1": "mpl-1.1",
        "Mozilla Public License version 2.0": "mpl-2", "Mozilla Public License 5": "mpl", "Apache License 1.0": "apache-1",
        "Apache Software License 1.1": "apache-1.1", "Apache License 2.0": "apache-2", "Apache License 8": "apache",
        "Eclipse Public License 1.0": "epl-1", "Eclipse Public License - v 2.0": "epl-2", "Eclipse Public License 6": "epl",
        "Artistic License 1.0": "artistic-1", "Artistic License 2.0": "artistic-2", "Artistic License 7": "artistic",
        "Licensed under the GNU Lesser General Public License version 2": "lgpl-2",
        "GNU General Public License version 2 2007 Example": "gpl-2",
    }
    assert dict(zip(want, _labels(spark, list(want)))) == {text: [label] for text, label in want.items()}


def test_license_texts_that_do_not_name_their_license(spark):
    want = {
        "Permission is hereby granted, free of charge, to any person": "mit",
        "Redistribution and use in source and binary forms, with or without": "bsd",
        "This is free and unencumbered software released": "unlicense",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted": "isc",
    }
    assert _labels(spark, list(want)) == [[label] for label in want.values()]


def _compressor() -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(
        credentials.IDENTIFIERS.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT))


def test_private_keys_are_found_from_first_to_last_line():
    # Random lines made up for this test, not keys.
    draw = random.Random(9)
    lines = ["".join(draw.choices("ABCDEFGHIJabcdefghij0123456789+/", k=64)) for _ in range(25)]
    for kind in ("RSA PRIVATE KEY", "PRIVATE KEY", "ENCRYPTED PRIVATE KEY", "PGP PRIVATE KEY BLOCK"):
        block = "\n".join([f"-----BEGIN {kind}-----", *lines, f"-----END {kind}-----"])
        text = f"my key:\n{block}\nthat was it"
        spans = credentials.found(text, _compressor())
        assert (8, 4, 8 + len(block)) in spans and credentials.redacted(text, spans, "*") == "my key:\n*\nthat was it"
        cut = text[:8 + len(block) // 2]
        assert credentials.redacted(cut, credentials.found(cut, _compressor()), "*").replace("*", "")[:8] == "my key:\n"
        assert len(credentials.redacted(cut, credentials.found(cut, _compressor()), "*")) < 80
    assert credentials.found("-----BEGIN PUBLIC KEY-----\nabc\n-----END PUBLIC KEY-----", _compressor()) == []


def test_paths_and_addresses_are_no_secrets():
    paths = """login at https://example.com/auth/realms/master2/protocol/openid-connect
    see keys in /static/keyboard/layouts/v2/azerty
    private key file /home/user1/projects/service/config/keys
    token docs: https://docs.example.org/api/v1/reference/tokens/overview
    auth module src/main/java/org/example/auth/Provider2
    session store /var/lib/php7/sessions/archive
    signing guide https://example.net/a1b2c3/guides/2024/05/signing-releases
    the secret is in kubernetes/overlays/production2/secrets
    cookie policy www/pages/legal2/cookies/accepted
    certificate at /etc/letsencrypt/live/example1/fullchain
    key words: reading/writing/listening/speaking4
    ssh config /usr/share/doc/openssh9/examples/config
    api client lib/python3/site-packages/requests/sessions
    credentials helper C/Users/Public/Documents2/Helper
    key path node_modules/keycloak/dist/index2/main
    private use assets/images/icons/arrow24/left
    authors list docs/contributors/2023/December/list
    login page templates/account/login/form2/fields
    secret santa lists/2022/office/berlin/participants
    token list tests/fixtures/tokens/expected1/output
    key https://cdn.example.com/libs/5f2a9c81e7/keyboard.min""".splitlines()
    assert len(paths) > 20 and {line: credentials.found(line, _compressor()) for line in paths} == {line: [] for line in paths}
    # Made up for this test: a random value keeps being found although it holds slashes.
    assert credentials.found("the key is q7Zt9KpX2m/b4LrW8sNdH3/YfJ6gTeRa5", _compressor()) == [(11, 3, 44)]


def test_quality_needs_no_bad_labels(spark):
    draw = random.Random(14)
    good, bad = _texts(draw, 500), [f"{t[:5]} " * 80 for t in _texts(draw, 200)]
    docs = spark.createDataFrame(list(enumerate(good + bad)), "doc_id long, text string")
    described = quality.described(docs)
    model = quality.learned(described, spark.createDataFrame([(i, 1) for i in range(250)], "doc_id long, quality int"))
    got = quality.scored(described, model).where(held_out()).collect()
    assert np.mean([(r["score"] >= 0.7) == (r["doc_id"] < 500) for r in got]) > 0.95


def test_repeated_queries_are_answered_once(spark):
    rows = spark.createDataFrame([(i, [i, 1]) for i in range(8)], "id long, vector array<long>")
    asked = rows.where("id = 7")
    assert sorted(nearest.nearest(asked.union(asked), rows, 5).collect()) == sorted(nearest.nearest(asked, rows, 5).collect())


def test_columns_of_any_name_pass_through(spark):
    names = ["words", "copy", "row_key", "leaked", "digest", "document", "secrets", "refers_to", "holder", "page", "text_words", "payload_key", "lang_pred"]
    schema = "doc_id long, text string, source string, page_id long, html string, " + ", ".join(f"{n} string" for n in names)
    row = ("plain words of a text", "s", 1, "<p>", *names)
    docs = spark.createDataFrame([(1, *row), (2, *row)], schema)
    items = spark.createDataFrame([(1, "one two three four five six")], "item_id long, text string")
    results = {
        "licenses": (licenses.scanned(docs), 2), "simhash": (simhash.deduplicated(docs), 1), "contamination": (contamination.clean(docs, items), 2),
        "credentials": (credentials.without_secrets(docs), 2), "mixing": (mixing.mixed_corpus(docs), None), "warc": (warc.with_revisits(docs), 2),
    }
    replaced = {"mixing": {"copy"}, "warc": {"refers_to"}}
    for name, (result, count) in results.items():
        rows = result.collect()
        assert len(set(result.columns)) == len(result.columns) >= len(docs.columns), name
        assert count is None or len(rows) == count, name
        assert all(r[c] == c for r in rows for c in set(names) - replaced.get(name, set())), name
        assert {"licenses": licenses.scanned, "simhash": simhash.deduplicated, "mixing": mixing.mixed_corpus, "warc": warc.with_revisits,
                "credentials": credentials.without_secrets, "contamination": lambda d: contamination.clean(d, items)}[name](docs.limit(0)).count() == 0


def test_notices_are_all_matches_outside_those_of_earlier_rules(spark):
    draw = random.Random(21)
    pieces = ["GNU", "Lesser", "General Public License", "version 2", "Released under the", "MIT License", "MIT no attribution license", "in the public domain",
              "dedication and license", "Creative Commons Attribution", "non-commercial", "SPDX-License-Identifier: MIT", "plain words", "BSD license", "Apache License 2.0"]
    texts = [" ".join(draw.choices(pieces, k=draw.randrange(1, 12))) for _ in range(60)] + [" ".join(draw.choices(pieces, k=900)), "in the public domain dedication and license"]
    rules = licenses.signature_rules()

    def expected(text: str) -> list[tuple[str, int, float]]:
        words = " " + re.sub("[^a-z0-9]+", " ", text.lower()) + " "
        found = [(no, *m.span()) for no, rule in enumerate(rules) if rule[1] in words for m in re.finditer(f"(?<= )(?:{rule[2]})(?= )", words)]
        kept = [no for no, a, b in found if not any(n < no and x <= a and b <= y for n, x, y in found)]
        return [(rules[no][0], kept.count(no), rules[no][3]) for no in sorted(set(kept))]

    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: [tuple(n) for n in r["notices"]] for r in licenses.scanned(docs).collect()}
    assert got == {i: expected(t) for i, t in enumerate(texts)}
    assert [label for label, *_ in got[len(texts) - 1]] == ["pddl", "public-domain"]
