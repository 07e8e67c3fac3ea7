"""Stages of the corpus pipeline on small made-up documents."""

from __future__ import annotations

import corpus_pipeline


def test_lightly_edited_copies_are_near_duplicates(spark):
    words = [f"w{i}" for i in range(100)]
    # 86 of 106 five-word sequences agree (81%), and 92 of 104 three-word ones (88%).
    edited = [*words[:30], "x", *words[31:60], "y", *words[61:]]
    rows = [(1, " ".join(words)), (2, " ".join(edited)), (3, " ".join(reversed(words)))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()) == [1, 3]


def test_near_copies_leave_one_whole_document(spark):
    # Made-up words without digits: one document of twenty long lines, and six copies with one other line each.
    word = lambda n: "".join(chr(97 + n // 26**k % 26) for k in range(4))
    lines = [" ".join(word(20 * i + j) for j in range(20)) for i in range(20)]
    changed = lambda k: [line if i != k else " ".join(word(9000 + 20 * k + j) for j in range(20)) for i, line in enumerate(lines)]
    rows = [(0, "\n".join(lines)), *((k, "\n".join(changed(k))) for k in range(1, 7))]
    # A line that others share is still dropped from a document of its own.
    rows.append((7, "\n".join([lines[3], *(" ".join(word(20000 + 20 * i + j) for j in range(20)) for i in range(5))])))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for stage in (corpus_pipeline.drop_template_lines, corpus_pipeline.drop_near_duplicates):
        docs = stage(spark, docs, "")
    found = {r.doc_id: r.text for r in docs.collect()}
    assert found == {0: rows[0][1], 7: rows[7][1].split("\n", 1)[1]}
