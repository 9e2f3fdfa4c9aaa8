"""Licence marks against a plain scan of the same rules."""

import re

from gleaner.llm import license_scan
from gleaner.llm.license_rules import KINDS, RULES
from tests.oracle import rows_of

COLUMNS = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
LOWER = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})


def plain(doc_id, text):
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").translate(LOWER))
    base = []
    for phrase, label in license_scan.PHRASES.items():
        parts = phrase.split()
        base += [(i, label) for i in range(len(words)) if words[i : i + len(parts)] == parts]
    joined, found = " ".join(words), []
    for place, line in enumerate(RULES.strip().splitlines()):
        keyword, kind, label, pattern = line.split(maxsplit=3)
        for match in re.finditer(f"(?<![^ ])(?:{pattern})(?![^ ])", joined):
            found.append((joined[: match.start()].count(" "), joined[: match.end()].count(" "), list(KINDS).index(kind), place, label))

    def hidden(a):
        return any(
            b is not a and b[0] <= a[0] and b[1] >= a[1] and b[2] <= a[2] and (b[:2] != a[:2] or b[2:4] < a[2:4]) for b in found
        )

    left = [a for a in found if not hidden(a)]
    labels = {label for _, label in base}
    score = max([list(KINDS.values())[a[2]] for a in left] + [0.5 if base else 0.0])
    starts = [i for i, _ in base]
    return (
        doc_id, len(words), len(base), min(starts, default=None), max(starts, default=None),
        ",".join(sorted(labels)), ",".join(sorted(labels | {a[4] for a in left})), score,
    )


def test_whole_table(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    got = license_scan.document_licenses(spark, sf_dir).select(COLUMNS)
    assert rows_of(got.collect()) == rows_of([plain(*r) for r in docs.collect()])


# Made-up texts around real licence names.
TEXTS = [
    None, "", " ", "Licensed under the GNU Lesser General Public License, version 2.1.", "GPL", "gnu gpl v2 and GPLv3",
    "All rights reserved. all  rights-reserved; all right reserved", "cc by cc by-nc 4.0", "CC-BY-SA 4.0 é CC BY",
    "SPDX-License-Identifier: GPL-3.0-or-later", "general public license " * 3000, "x" * 300_000, "the MIT License, the mit license",
    "Licensed under the Apache License, Version 2.0 (the License)", "7:mit 8:license", "MIT", "Lİcense mit licenſe",
    "mozilla public license eclipse public license 2.0 creative commons attribution-noncommercial",
]


def test_odd_texts(spark):
    rows = [(i, t) for i, t in enumerate(TEXTS)] + [(None, TEXTS[3]), (3, TEXTS[3])]
    docs = spark.createDataFrame([(*r, "kept", 1) for r in rows], "doc_id long, text string, `a.b` string, _words int")
    out = license_scan.scan_licenses(docs)
    assert rows_of(out.select(COLUMNS).collect()) == rows_of([plain(*r) for r in rows])
    assert out.where("`a.b` = 'kept'").count() == len(rows)
    assert license_scan.scan_licenses(docs.limit(0)).count() == 0


def test_keywords_stand_in_their_patterns():
    for line in RULES.strip().splitlines():
        keyword, _, _, pattern = line.split(maxsplit=3)
        assert re.search(f"(?<![a-z0-9]){keyword}(?![a-z0-9])", pattern), line
