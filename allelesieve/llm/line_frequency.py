"""Quality rules on repetition: inside a document, and of lines across the documents of a host.

All of it is built-in column functions. A document's own counts come from its
row alone; only hashes of its lines are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from allelesieve.runtime import reliable_checkpoint

_SPACE = r"[\x20\x09-\x0D]"
_NOT_SPACE = r"[^\x20\x09-\x0D]"
_SYMBOL = r"[#*$%&|<>]"
MIN_WORDS = 50
LINE_TEXTS = 10
LEAST_LEFT = 0.3
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Compute ``value`` once and pass it to ``body``, which may use it many times."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """How many words lie in three-word windows that occur at least twice among ``words``.

    Hashes of the windows are sorted with their places, so that equal windows
    are neighbours. Texts whose windows all differ are spared that.
    """
    hashes = F.slice(F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2))),
                     1, F.greatest(F.size(words) - 2, F.lit(0)))

    def covered(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = _let(placed, lambda s: F.filter(s, lambda w, k: F.coalesce(w["h"] == F.get(s, k - 1)["h"], F.lit(False))
                                                | F.coalesce(w["h"] == F.get(s, k + 1)["h"], F.lit(False))))
        return F.size(F.array_distinct(F.flatten(F.transform(again, lambda w: F.array(w["i"], w["i"] + 1, w["i"] + 2)))))

    return _let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))


def text_counts(text: Column) -> Column:
    """A struct of counts of each whole text; all are 0 for null.

    ``n_words``: words between ASCII white space. ``word_chars``: their code
    points. ``n_symbols``: characters used as markup. ``n_dup_lines``: lines
    with a word that equal an earlier line. ``n_repeat_words``: words in
    three-word windows found twice or more.
    """
    whole = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(whole, f"{_SPACE}+"), lambda w: w != "")
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(_NOT_SPACE))
    by_words = _let(words, lambda w: F.struct(
        F.size(w).alias("n"), F.length(F.array_join(w, "")).alias("chars"), _repeated_words(w).alias("repeated")))
    return _let(F.struct(by_words.alias("w"), _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).alias("d")),
                lambda c: F.struct(c["w"]["n"].cast("long").alias("n_words"), c["w"]["chars"].cast("long").alias("word_chars"),
                                   F.regexp_count(whole, F.lit(_SYMBOL)).cast("long").alias("n_symbols"),
                                   c["d"].cast("long").alias("n_dup_lines"),
                                   c["w"]["repeated"].cast("long").alias("n_repeat_words")))


def line_key(line: Column) -> Column:
    """Hash of a line without regard to case, digits and the amount of white space."""
    return F.xxhash64(F.trim(F.regexp_replace(F.regexp_replace(F.lower(line), r"\d", "0"), f"{_SPACE}+", " ")))


def frequent_lines(documents: DataFrame, least: int = LINE_TEXTS, text: str = "text", host: str = "source") -> DataFrame:
    """For each text with such lines, the keys of its lines that too many texts of its host hold.

    A line is above the limit when more than ``least`` different texts of the
    host hold it, however many texts the host has. Exact copies of a document
    count once: they are no reason to remove its lines. Rows: ``host``,
    ``text_key``, ``line_keys`` and ``frequent_words`` (words in those lines, repeats included).
    """
    texts = documents.where(F.col(text).isNotNull()).select(
        F.coalesce(F.col(host), F.lit("")).alias("host"), F.xxhash64(text).alias("text_key"), F.col(text).alias("text"))
    said = texts.select("host", "text_key", F.explode(F.filter(F.split("text", "\n"), lambda x: x.rlike(_NOT_SPACE))).alias("line"))
    said = said.select("host", "text_key", line_key(F.col("line")).alias("line_key"),
                       (F.regexp_count("line", F.lit(f"{_NOT_SPACE}+"))).alias("n_words"))
    # The sum over a text's copies is divided by their number below.
    once = reliable_checkpoint(said.groupBy("host", "line_key", "text_key").agg(F.sum("n_words").alias("n_words")), "lines")
    hosts = texts.groupBy("host", "text_key").agg(F.count("*").alias("copies"))
    above = once.groupBy("host", "line_key").agg(F.count("*").alias("holders")).where(F.col("holders") > least).drop("holders")
    held = once.join(above, ["host", "line_key"]).groupBy("host", "text_key").agg(
        F.collect_list("line_key").alias("line_keys"), F.sum("n_words").alias("n_words"))
    return held.join(hosts, ["host", "text_key"]).select(
        "host", "text_key", "line_keys", (F.col("n_words") / F.col("copies")).cast("long").alias("frequent_words"))


def rate_documents(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", host: str = "source") -> DataFrame:
    """Remove each host's frequent lines and say which documents are worth keeping.

    Returns for each input row ``doc_id``, ``text`` without the lines above the
    limit, the counts of ``text_counts`` on the whole text, ``n_removed_words``,
    ``base_failed`` (under 50 words, or over half of them repeated) and ``kept``:
    not ``base_failed``, and at least three tenths of the words are left. A
    null text has no words and fails; a null host counts as one host.
    """
    # A generator keeps the planner from copying the counts' expression to each place that reads one of them.
    rated = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"),
                             F.coalesce(F.col(host), F.lit("")).alias("host"), F.xxhash64(text).alias("text_key"))
    rated = rated.select("*", F.inline(F.array(text_counts(F.col("text")))))
    joined = rated.join(frequent_lines(documents, text=text, host=host), ["host", "text_key"], "left")
    removed = F.coalesce("frequent_words", F.lit(0)).cast("long")
    rest = F.array_join(F.filter(F.split("text", "\n"), lambda x: ~F.array_contains("line_keys", line_key(x))), "\n")
    whole = F.col("n_words")
    failed = (whole < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * whole)
    return joined.select("doc_id", F.when(F.col("line_keys").isNull(), F.col("text")).otherwise(rest).alias("text"),
                         *COUNTS, removed.alias("n_removed_words"), failed.alias("base_failed"),
                         (~failed & (whole - removed >= LEAST_LEFT * whole)).alias("kept"))
