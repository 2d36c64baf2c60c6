"""Which licence detections are kept, on short notices made up for these tests."""

import re

from address_engine.llm import licenses
from address_engine.llm.license_rules import all_rules

TEXTS = {
    "Copyright 2020 Acme. MIT License": {"copyright-notice", "mit"},
    "Released under the permissive MIT license": {"unknown", "mit"},
    "License: MIT": {"mit"},
    "BSD-3-Clause": {"bsd-3-clause"},
    "GPLv3": {"gpl-3.0"},
    "Dual licensed under MIT or Apache-2.0": {"mit", "apache-2.0"},
    "You can redistribute it under the terms of the GNU General Public License as published by the Free Software Foundation, "
    "either version 3 of the License": {"gpl-3.0"},
    "SPDX-License-Identifier: Apache-2.0": {"apache-2.0"},
}


def plain(text):
    """Detections of all rules, hidden by one of the same or a better priority around them."""
    norm = " " + " ".join(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())) + " "
    found = []
    for r in all_rules():
        for m in re.finditer(f"(?<= )(?:{r.pattern})(?= )", norm):
            first = norm[: m.start()].count(" ") - 1
            found.append((first, -(first + m[0].count(" ")), r.priority, r.label, r.kind))
    found.sort()
    return [(f, -last, label, kind, any(x[1] <= last and x[2] <= p for x in found[:k]))
            for k, (f, last, p, label, kind) in enumerate(found)]


def test_kept_detections(spark):
    docs = spark.createDataFrame([(t, " ".join([t, *TEXTS]) if k == 0 else t) for k, t in enumerate(TEXTS)], "doc_id string, text string")
    texts = {r.doc_id: r.text for r in docs.collect()}
    for r in licenses.scan_licenses(docs).collect():
        assert [(d.first, d.last, d.label, d.kind, d.suppressed) for d in r.detections] == plain(texts[r.doc_id])
    alone = spark.createDataFrame([(t, t) for t in TEXTS], "doc_id string, text string")
    for r in licenses.scan_licenses(alone).collect():
        assert {d.label for d in r.detections if not d.suppressed and d.kind != "phrase"} == TEXTS[r.doc_id], r.doc_id
