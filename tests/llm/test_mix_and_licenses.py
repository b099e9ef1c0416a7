"""Source mix, licence scan and the pipeline's stages on made-up documents."""

import random
import textwrap
import tracemalloc
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from claimlake.llm.jobs import repeating_weights
from claimlake.llm.license_scan import scan_licenses, weigh
from claimlake.llm.source_mix import fit_budget, mix_sources
from tests.llm.texts import ODD, docs, sentence


def test_budget_is_met_exactly_where_it_can_be():
    rng = random.Random(2)
    for _ in range(200):
        sizes = sorted(rng.sample(range(0, 60), 8))
        counts = [rng.randint(1, 9) for _ in sizes]
        whole = [s for s, c in zip(sizes, counts) for _ in range(c)]
        budget = sum(rng.sample(whole, rng.randint(0, len(whole))))
        taken = fit_budget(sizes, counts, budget)
        assert all(0 <= t <= c for t, c in zip(taken, counts))
        assert budget - 60 < sum(s * t for s, t in zip(sizes, taken)) <= budget
    assert fit_budget([3, 5], [10, 10], 41) in ([2, 7], [7, 4])


def test_budget_of_many_lengths_needs_little_memory():
    rng = random.Random(4)
    few = [rng.randint(1, 3) for _ in range(25_000)]
    many = [rng.randint(1, 900) for _ in range(25_000)]
    tracemalloc.start()
    for sizes, counts in ((range(1, 25_001), few), (range(1, 25_001), many), (range(2, 50_002, 2), few), (range(30_000, 55_000), few)):
        budget = sum(s * c for s, c in zip(sizes, counts)) // 2 | 1
        taken = fit_budget(list(sizes), counts, budget)
        assert all(0 <= t <= c for t, c in zip(taken, counts))
        assert 0 <= budget - sum(s * t for s, t in zip(sizes, taken)) <= (sizes[0] if sizes[0] > 2 else 1)
    assert tracemalloc.get_traced_memory()[1] < 200e6
    tracemalloc.stop()


def test_sources_meet_their_targets(spark):
    rng = random.Random(3)
    table = docs(spark, [(i, sentence(i, rng.randint(1, 60))) for i in range(900)], "a")
    for k, (source, n) in enumerate((("b", 50), (None, 200), ("c", 300))):
        table = table.unionByName(docs(spark, [(1000 * (k + 1) + i, sentence(i, rng.randint(1, 60))) for i in range(n)], source))
    rows = mix_sources(table, repeating_weights(table)).collect()
    size, taken, target = Counter(), Counter(), {}
    for r in rows:
        size[r.source] += r["size"]
        taken[r.source] += r["size"] * r.copies
        target[r.source] = r.target
        assert 0 <= r.copies <= 2
    assert sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    assert all(target[s] <= 2 * size[s] + 1e-6 and abs(taken[s] - target[s]) <= 1 for s in size)
    assert sorted(r.doc_id for r in rows) == sorted(r.doc_id for r in table.collect())


def test_mix_of_odd_rows(spark):
    table = docs(spark, ODD)
    assert mix_sources(table, repeating_weights(table)).count() == len(ODD)
    assert mix_sources(table.limit(0), repeating_weights(table.limit(0))).count() == 0


def test_licences_in_paragraphs(spark):
    notice = "Licensed under the Apache License, Version 2.0"
    texts = [f"{sentence(1)}\n{notice}.\n{sentence(2)}", f"{sentence(3, 3000)} released under the mit license {sentence(4, 3000)}",
             "We talked about the license of the driver under the bridge.", "All rights reserved.\nLicensed under CC BY-NC 3.0", *ODD]
    texts += [sentence(i) for i in range(10, 200)]
    got = {r.doc_id: r.licenses for r in scan_licenses(docs(spark, texts)).collect()}
    assert [got[i] for i in range(4)] == [["Apache-2.0"], ["MIT"], [], ["All-Rights-Reserved", "CC-BY-NC"]]
    assert not any(got[i] for i in range(4, len(texts)))
    assert scan_licenses(docs(spark, [])).count() == 0


def test_licences_wrapped_over_lines(spark):
    gpl = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published "
           "by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.")
    bsd = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions "
           "are met:")
    texts = [textwrap.fill(gpl, 72), textwrap.fill(bsd, 76), f"{sentence(1)}\n{textwrap.indent(textwrap.fill(gpl, 40), ' * ')}\n{sentence(2)}",
             f"All rights reserved.\n\n{textwrap.fill(bsd, 60)}", "Licensed under the MIT License\nLicensed under CC BY 4.0"]
    texts += [sentence(i) for i in range(10, 200)]
    got = {r.doc_id: r for r in scan_licenses(docs(spark, texts)).collect()}
    assert [got[i].licenses for i in range(5)] == [["GPL"], ["BSD"], ["GPL"], ["All-Rights-Reserved", "BSD"], ["CC-BY", "MIT"]]
    assert [(n.family, n.likeness) for n in got[0].notices] == [("GPL", 1.0)]
    assert not any(got[i].licenses for i in range(5, len(texts)))


def test_licences_that_extend_others(spark):
    affero = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License "
              "as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.")
    isc = ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that "
           "the above copyright notice and this permission notice appear in all copies.")
    expected = {
        "Licensed under CC BY-ND 4.0": ["CC-BY-ND"], "Licensed under CC BY-NC 4.0": ["CC-BY-NC"], "Licensed under CC0 1.0": ["CC0"], "Licensed under CC BY 4.0.": ["CC-BY"], "Licensed under CC BY-NC-SA 4.0": ["CC-BY-NC-SA"],
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.": ["CC-BY-NC-SA"],
        "This work is licensed under a Creative Commons Attribution 4.0 International License.": ["CC-BY"],
        "This work is licensed under a Creative Commons Attribution-NonCommercial 3.0 Unported License.": ["CC-BY-NC"],
        textwrap.fill(affero, 72): ["AGPL"], affero.replace("Affero", "Lesser"): ["LGPL"], affero.replace("Affero ", ""): ["GPL"], textwrap.fill(isc, 76): ["ISC"],
        "SPDX-License-Identifier: MIT": ["MIT"], "// SPDX-License-Identifier: Apache-2.0": ["Apache-2.0"], "# SPDX-License-Identifier: GPL-3.0-or-later": ["GPL"],
        "SPDX-License-Identifier: BSD-3-Clause": ["BSD"], "SPDX-License-Identifier: CC-BY-SA-4.0": ["CC-BY-SA"], "SPDX-License-Identifier: Zlib": [],
    }
    found = scan_licenses(docs(spark, [*expected, *(sentence(i) for i in range(10, 200))])).collect()
    got = {r.doc_id: r.licenses for r in found}
    assert {text: got[i] for i, text in enumerate(expected)} == expected
    assert not any(got[i] for i in range(len(expected), len(got)))


def test_sample_keeps_its_size_among_like_paragraphs(spark):
    like = spark.range(200_000).selectExpr("id div 10 doc_id", "cast(id % 10 as int) paragraph", "0 part", "array('of the') grams")
    for table in like, like.where("doc_id < 2000"):
        got = [(r.grams, r.n, r.weight) for r in weigh(table, 4000).collect()]
        assert got == [(["of the"], table.count(), pytest.approx(4000))]


def test_stages_hand_on_documents(spark):
    good = [sentence(i, 120) for i in range(60)]
    table = docs(spark, [*good, good[0], " ".join(["SHOUT!!"] * 90), None])
    kept = corpus_pipeline.drop_by_rules(spark, table, "")
    assert kept.columns == table.columns
    assert kept.where("text like 'SHOUT%'").count() == 0 and kept.count() == 62
    single = corpus_pipeline.drop_near_duplicates(spark, kept, "")
    assert sorted(r.doc_id for r in single.collect()) == [*range(60), 62]
    mixed = corpus_pipeline.mix(spark, single, "")
    assert mixed.columns == table.columns
    assert corpus_pipeline.encode(spark, mixed, "").count() == mixed.count() > 60


def test_one_of_repeated_rows_stays(spark):
    copies = [(5, sentence(1)), (5, sentence(1)), (7, sentence(1)), (8, sentence(2)), (9, None), (9, None)]
    single = corpus_pipeline.drop_near_duplicates(spark, docs(spark, copies), "")
    assert sorted(r.doc_id for r in single.collect()) == [5, 8, 9, 9]


def test_stages_keep_and_drop_rows_without_id(spark):
    clean = [(None, sentence(i, 120)) for i in range(40)]
    table = docs(spark, [*clean, clean[0], (None, " ".join(["SHOUT!!"] * 90)), (None, None), (3, "")]).withColumn("copies", F.lit("own"))
    texts = lambda d: sorted(r.text or "" for r in d.collect())
    for stage in corpus_pipeline.drop_low_quality, corpus_pipeline.drop_by_rules:
        kept = stage(spark, table, "")
        assert kept.columns == table.columns
        assert texts(kept) == sorted(["", "", clean[0][1], *(t for _, t in clean)])
    single = corpus_pipeline.drop_near_duplicates(spark, kept, "")
    assert texts(single) == sorted(["", "", *(t for _, t in clean)])
    mixed = corpus_pipeline.mix(spark, single, "")
    assert mixed.columns == table.columns and {r.copies for r in mixed.collect()} == {"own"}
    assert len(texts(mixed)) > 50 and set(texts(mixed)) >= {t for _, t in clean}
