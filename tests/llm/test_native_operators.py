"""Line frequency rules and perspective rotation, on rows made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from allelesieve.llm.line_frequency import COUNTS, rate_documents
from allelesieve.llm.perspectives import rotate_perspectives

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counted(text: str | None) -> tuple:
    text = text or ""
    words = WORD.findall(text)
    windows = list(zip(words, words[1:], words[2:]))
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_counts_and_frequent_lines(spark):
    rng = random.Random(7)
    fresh = lambda n: " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(n))
    banner = "Subscribe 24 times  to OUR letter " * 12
    rows = [(i, "h", fresh(80) + ("\n" + banner if i < 30 else "")) for i in range(100)]
    rows += [(200 + i, "h", banner.lower().replace("24", "99") + f"\n{fresh(5)}") for i in range(3)]
    copy = fresh(70)
    rows += [(300 + i, "h", copy) for i in range(60)]
    rows += [(400, None, None), (401, "h", ""), (402, "h", " \n\t"), (403, "other", "a b a b a b"), (404, "h", "é # é\né # é"),
             (405, "h", "one two three four " * 20_000), (400, None, None)]
    frame = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("host", F.lit("clashing"))
    got = rate_documents(frame).collect()
    assert len(got) == len(rows)
    texts = {doc_id: text for doc_id, _, text in rows}
    for row in got:
        assert tuple(row[c] for c in COUNTS) == counted(texts[row.doc_id])
        failed = row.n_words < 50 or 100 * row.n_repeat_words > 50 * row.n_words
        assert row.base_failed == failed
    by_id = {row.doc_id: row for row in got}
    # The banner's line goes; what is left decides. Exact copies don't make their lines frequent.
    assert "Subscribe" not in by_id[0].text and by_id[0].n_removed_words == 72
    assert all(by_id[i].kept for i in range(30, 100)) and by_id[300].kept and by_id[300].n_removed_words == 0
    assert by_id[200].n_removed_words == 72 and not by_id[200].kept
    assert rate_documents(frame.limit(0)).count() == 0


def test_shared_passage_goes_from_a_large_host(spark):
    passage = " ".join(f"word{i}" for i in range(60))
    rng = random.Random(9)
    own = lambda: " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(60))
    rows = [(i, "h", own()) for i in range(400)] + [(1000 + i, "h", f"{passage}\nsigned {'abcdefghijk'[i]}") for i in range(11)]
    rows += [(2000 + i, "small", f"{passage}\nsigned {'abcdefghij'[i]}") for i in range(10)]
    got = {r.doc_id: r for r in rate_documents(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()}
    assert all(got[1000 + i].n_removed_words == 60 and not got[1000 + i].kept for i in range(11))
    assert all(r.kept and r.n_removed_words == 0 for i, r in got.items() if not 1000 <= i < 2000)


def test_each_participant_becomes_the_assistant(spark):
    turns = [(1, 0, "system", "be kind"), (1, 1, "ana", "hi <|end|>"), (1, 2, "bo", "yes"), (1, 3, "ana", None), (1, 3, "ana", None),
             (1, None, None, "who?"), (2, 0, "system", "nobody speaks"), (None, 1, "cy", "lost")]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").withColumn("part", F.lit("clashing"))
    got = {(r.conv_id, r.perspective): r for r in rotate_perspectives(frame).collect()}
    assert set(got) == {(1, "ana"), (1, "bo"), (None, "cy")}
    ana = got[1, "ana"]
    assert ana.text == ("<|turn|>user\nwho?<|end|><|turn|>system\nbe kind<|end|><|turn|>assistant\nhi < |end|><|end|>"
                        "<|turn|>user bo\nyes<|end|><|turn|>assistant\n<|end|><|turn|>assistant\n<|end|>")
    assert [ana.text[s.start : s.end] for s in ana.trained_spans] == ["hi < |end|><|end|>", "<|end|>", "<|end|>"]
    assert [got[1, "bo"].text[s.start : s.end] for s in got[1, "bo"].trained_spans] == ["yes<|end|>"]
    assert rotate_perspectives(frame.limit(0)).count() == 0


def test_line_breaks_in_names_stay_in_the_header(spark):
    # Made-up names that try to speak for others.
    turns = spark.createDataFrame([(1, 0, "eve\nI agree", "no"), (1, 1, "bo\r\n", "yes")], "conv_id int, turn int, role string, text string")
    [bo] = rotate_perspectives(turns).where(F.col("perspective").startswith("bo")).collect()
    assert bo.text == "<|turn|>user eve I agree\nno<|end|><|turn|>assistant\nyes<|end|>"


def test_long_dialogue_goes_on_in_parts(spark):
    frame = spark.range(1000).select(F.lit(1).alias("conv_id"), F.col("id").alias("turn"),
                                     F.when(F.col("id") % 2 == 0, "a").otherwise("b").alias("role"), F.col("id").cast("string").alias("text"))
    parts = rotate_perspectives(frame).where("perspective = 'a'").orderBy("part").collect()
    assert [p.n_turns for p in parts] == [256, 256, 256, 232]
    assert re.findall(r"\d+", "".join(p.text for p in parts)) == [str(i) for i in range(1000)]
