"""Notices that the classifier was not trained on are found; other text is left alone."""

from __future__ import annotations

import random

from strata.llm.licences import find_licences, learn

#: Wordings made up for the test, with the family each declares.
UNSEEN = {
    "Licensed under the Apache License, Version 2.0!": "apache",
    "all of it is Released under The MIT License": "mit",
    "This document is licensed under the GNU General Public License, version 3, see below.": "gpl",
    "licensed under CC BY-NC 4.0": "cc-by-nc",
    "Licensed under CC BY-SA 3.0.": "cc-by-sa",
    "Licensed under the Mozilla Public License, version 2.0": "mpl",
}


def test_notices(spark):
    rng = random.Random(9)
    vocabulary = ["the", "of", "under", "version", "public", "work", "stone", "river", "release", "general", "is", "this", "free", "green"]

    def prose(n):
        return " ".join(rng.choice(vocabulary) for _ in range(n))

    rows = [(i, prose(40) + "\n" + prose(300)) for i in range(60)]
    rows += [(100 + i, f"{prose(20)}.\n{line}\n{prose(9)}") for i, line in enumerate(UNSEEN)]
    rows += [(200 + i, f"{prose(95)} {line} {prose(200)}") for i, line in enumerate(UNSEEN)]
    rows += [(300, None), (301, ""), (302, "\n\n"), (303, "You need a licence to fish under the bridge.")]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "doc_id bigint, text string, family string")
    got = [(r.doc_id, r.family) for r in find_licences(frame, learn(frame)).collect()]
    families = [*UNSEEN.values()]
    short = [(100 + i, f) for i, f in enumerate(families)]
    assert [g for g in sorted(got) if g[0] < 200] == short
    assert {g[0] for g in got if g[0] >= 300} == set()
    hidden = [(200 + i, f) for i, f in enumerate(families)]
    assert len(set(got) & set(hidden)) >= 5 and not {g for g in got if g[0] >= 200} - set(hidden)


def test_several_notices_in_one_line(spark):
    filler = "stone river green " * 40
    rows = [
        (1, "Released under the MIT License. Licensed under the Apache License, Version 2.0."),
        (2, f"Released under the MIT License. {filler} Released under the MIT License. Licensed under CC BY-SA 4.0."),
    ]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = sorted((r.doc_id, r.word, r.family) for r in find_licences(frame, learn(frame)).collect())
    assert got == [(1, 0, "mit"), (1, 5, "apache"), (2, 0, "mit"), (2, 125, "mit"), (2, 130, "cc-by-sa")]


#: The opening sentences of the licences, as files usually wrap them.
WRAPPED = {
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction""",
    "bsd": """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions
are met:""",
    "gpl": """ * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or""",
}


def test_notices_over_several_lines(spark):
    rows = [(i, f"Some tool\n\n{text}\n\nstone river") for i, text in enumerate(WRAPPED.values())]
    rows += [(10, "Released under\n\nthe MIT License")]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = {r.doc_id: (r.family, r.notice) for r in find_licences(frame, learn(frame)).collect()}
    assert {i: f for i, (f, _) in got.items()} == dict(enumerate(WRAPPED))
    assert got[1][1] == WRAPPED["bsd"].rstrip(":")


def test_empty_table(spark):
    frame = spark.createDataFrame([], "doc_id bigint, text string")
    assert find_licences(frame, learn(frame)).count() == 0
