import math
import re

from climgrid.llm.license_scan import PHRASES, TEMPLATES, license_labels, scan_licenses


def words(text):
    return re.findall(r"[0-9a-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(doc_id, text, share=0.8):
    """Try every phrase and every template at every word."""
    own = words(text)
    places = [(k, label) for phrase, label in PHRASES.items() for k in range(len(own)) if own[k:k + len(phrase.split())] == phrase.split()]
    notices = []
    for label, notice in TEMPLATES:
        wanted, span = set(words(notice)), math.ceil(1.5 * len(words(notice)))
        marks = wanted & set(label.split("-"))
        for other, fewer in TEMPLATES:
            if other != label and set(words(fewer)) <= wanted:
                marks |= wanted - set(words(fewer))
        for k in range(len(own)):
            near = own[k:k + span]
            held = wanted & set(near)
            if near[0] in wanted and marks <= held and len(held) >= share * len(wanted) - 1e-9:
                end = max(near.index(w) for w in held)
                if near[0] not in near[1:end + 1]:
                    notices.append((len(held) / len(wanted), len(held), label, k, k + end))
    found = {}
    for part, held, label, begin, end in notices:
        if not any((p, h) > (part, held) and x != label and a <= end and b >= begin for p, h, x, a, b in notices):
            found[label] = max(part, found.get(label, 0))
    at, base = [k for k, _ in places], {x for _, x in places}
    return (doc_id, len(own), len(at), min(at, default=None), max(at, default=None), ",".join(sorted(base)),
            ",".join(sorted(base | set(found))), 1.0 if at else round(max(found.values(), default=0), 9))


def rounded(rows):
    return {(*r[:-1], round(r[-1], 9)) for r in map(tuple, rows)}


def test_scan_equals_brute_force_on_odd_texts(spark):
    texts = [None, "", "...", "CC BY-NC cc by nc", "x Under the\nMIT license, under the mit licenses", "cc by nc4 éCC BY NC",
             "This work is licensed under the GNU General Public License, version 2 or 3.", "License the GNU; public: version",
             "Ünder the mit license K", "permission is hereby granted free of charge to any person with a copy of this software",
             "word " * 5000 + "under the mit license"] + [notice for _, notice in TEMPLATES]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    templates = spark.createDataFrame([*TEMPLATES, (None, "a b"), ("x", None)], "label string, text string")
    assert rounded(scan_licenses(docs, templates).collect()) == {brute_force(k, t) for k, t in enumerate(texts)}
    assert scan_licenses(docs, templates.limit(0)).count() == len(texts)
    assert scan_licenses(docs.limit(0), templates).count() == 0


def test_notices_get_the_license_they_state(spark):
    gpl, mit = "This work is licensed under the GNU General Public License, version", "Released under the MIT License."
    expected = {
        f"{gpl} 3.": "gpl-3", f"{gpl} 2.": "gpl-2", "Licensed under CC BY 4.0": "cc-by", "Released under the Apache License": "",
        "This work is licensed under a Creative Commons Attribution 4.0 International License": "cc-by",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License": "cc-by-sa",
        f"{gpl} 3. Licensed under the Apache License, Version 2.0": "apache-2,gpl-3",
        "the license of this work, " * 30 + "version 3 of the general public": "",
        **{"word " * n + gpl + " 3": "gpl-3" for n in range(40, 120, 7)}, "x " * 70 + mit: "mit"}
    docs = spark.createDataFrame(list(enumerate(expected)), "doc_id long, text string")
    got = {r.id: r.labels for r in scan_licenses(docs, spark.createDataFrame(TEMPLATES, "label string, text string")).collect()}
    assert {text: got[k] for k, text in enumerate(expected)} == expected


def test_usual_headers_of_common_licenses(spark):
    header = ("This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU {}General Public License as "
              "published by\nthe Free Software Foundation, either version 3 of the License, or\n(at your option) any later version.")
    isc = ("Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided "
           "that the above\ncopyright notice and this permission notice appear in all copies.")
    named = "This work is licensed under the GNU {} General Public License, version 3."
    expected = {header.format(""): "gpl-3", header.format("Lesser "): "lgpl-3", header.format("Affero "): "agpl-3", isc: "isc",
                named.format("Lesser"): "lgpl-3", named.format("Affero"): "agpl-3"}
    docs = spark.createDataFrame(list(enumerate(expected)), "doc_id long, text string")
    got = {r.id: r.labels for r in scan_licenses(docs, spark.createDataFrame(TEMPLATES, "label string, text string")).collect()}
    assert {text: got[k] for k, text in enumerate(expected)} == expected


def test_notices_wrapped_over_lines_are_found(spark):
    texts = ["Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that",
             "This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = scan_licenses(docs, spark.createDataFrame(TEMPLATES, "label string, text string")).collect()
    assert {r.id: r.labels for r in got} == {0: "bsd", 1: "mpl-2"}


def test_whole_table_equals_brute_force(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").collect()
    assert rounded(license_labels(spark, folder).collect()) == {brute_force(r.doc_id, r.text) for r in docs}
