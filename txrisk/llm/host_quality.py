"""Quality rules for web text, judged per document and per host.

Each document is measured and tested against simple rules. The share of failing
documents of a host, shrunk towards the typical host by a beta prior fitted to all
hosts, then decides how far the host is trusted: a host of which most documents fail
loses its remaining ones too, unless it is so small that its failures may be chance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .columns import has_word, let, words
from .storage import stored

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_SYMBOL_PERCENT = 10
MAX_DUP_LINE_PERCENT = 50
MEAN_WORD_CHARS = (3, 10)
MAX_HOST_FAILURES = 0.5
SYMBOLS = "#*$%&|<>"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _repeat_words(tokens: Column) -> Column:
    """How many words lie in a three-word window that occurs at least twice in the text.

    Windows are sorted as numbers holding a hash in the upper bits and the position in
    the lower ones, so that equal windows become neighbours: linear memory and n log n
    time for texts of any length. Where neighbours' hashes agree, the words decide.
    """
    def repeated(w: Column, at: Column) -> Column:
        windows = F.sort_array(F.transform(at, lambda p: F.struct(
            F.concat_ws(" ", F.get(w, p), F.get(w, p + 1), F.get(w, p + 2)).alias("words"), p.alias("at"))))
        return let(windows, lambda x: F.sort_array(F.transform(F.filter(x, lambda own, i: (
            own["words"].eqNullSafe(F.get(x, i - 1)["words"]) | own["words"].eqNullSafe(F.get(x, i + 1)["words"]))),
            lambda own: own["at"])))

    def count(w: Column) -> Column:
        span = F.pow(F.lit(2.0), F.ceil(F.log2(F.size(w).cast("double")))).cast("long")
        return let(span, lambda span: let(
            F.sort_array(F.transform(F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.xxhash64(
                F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)).bitwiseAND(-span).bitwiseOR(i.cast("long")))),
            lambda keys: let(repeated(w, F.transform(F.filter(keys, lambda key, i: (
                (key.bitwiseAND(-span) == F.get(keys, i - 1).bitwiseAND(-span))
                | (key.bitwiseAND(-span) == F.get(keys, i + 1).bitwiseAND(-span)))),
                lambda key: key.bitwiseAND(span - 1).cast("int"))),
                lambda at: F.aggregate(F.transform(at, lambda p, i: F.least(
                    F.lit(3), F.coalesce(F.get(at, i + 1) - p, F.lit(3))).cast("long")), F.lit(0).cast("long"),
                    lambda total, n: total + n))))

    return F.when(F.size(tokens) >= 4, count(tokens)).otherwise(F.lit(0).cast("long"))


def measure(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source``, ``n_lines`` and the five measures of each text, a null text having none.

    ``n_words``; ``word_chars``, the characters in them; ``n_symbols``, the characters
    among ``#*$%&|<>``; ``n_dup_lines``, lines with a word that equal an earlier line;
    ``n_repeat_words``, words in three-word windows found twice or more in the text.
    ``n_lines`` counts the lines with a word.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), has_word)
    return docs.select("doc_id", "source", let(words(F.col("text")), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        _repeat_words(w).alias("n_repeat_words"))).alias("w"),
        F.regexp_count(text, F.lit(f"[{SYMBOLS}]")).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.struct(
            F.size(x).cast("long").alias("n_lines"),
            (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))).alias("x"),
    ).select("doc_id", "source", "x.n_lines", "w.n_words", "w.word_chars", "n_symbols", "x.n_dup_lines", "w.n_repeat_words")


def _is_junk() -> Column:
    """Whether a measured text shows junk, however long it is; a text without words does."""
    shortest, longest = MEAN_WORD_CHARS
    return ((F.col("n_words") == 0)
            | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
            | (100 * F.col("n_symbols") > MAX_SYMBOL_PERCENT * F.col("n_words"))
            | (100 * F.col("n_dup_lines") > MAX_DUP_LINE_PERCENT * F.col("n_lines"))
            | ~F.col("word_chars").between(shortest * F.col("n_words"), longest * F.col("n_words")))


def host_failure_rates(judged: DataFrame) -> DataFrame:
    """``source``, ``n_docs``, ``n_failed`` and ``failure_rate`` of each host, shrunk.

    The prior is a beta distribution with the mean and variance (beyond what chance
    alone gives) of all hosts' rates; where the hosts do not differ it has the weight of
    1,000 documents. The rate is the posterior mean.
    """
    hosts = judged.where("source is not null").groupBy("source").agg(
        F.count("*").alias("n_docs"), F.count_if(F.col("base_failed") | F.col("is_junk")).alias("n_failed"))
    rate = F.col("n_failed") / F.col("n_docs")
    spread = hosts.agg((F.sum("n_failed") / F.sum("n_docs")).alias("mean"), F.var_pop(rate).alias("var"),
                       F.avg(1 / F.col("n_docs")).alias("chance"))
    between = F.col("var") - F.col("mean") * (1 - F.col("mean")) * F.col("chance")
    weight = F.when(between > 0, F.least(F.lit(1000.0), F.greatest(
        F.lit(1.0), F.col("mean") * (1 - F.col("mean")) / between - 1))).otherwise(1000.0)
    prior = spread.select("mean", weight.alias("weight"))
    return hosts.join(F.broadcast(prior)).select("source", "n_docs", "n_failed", (
        (F.col("n_failed") + F.col("mean") * F.col("weight")) / (F.col("n_docs") + F.col("weight"))).alias("failure_rate"))


def judge_by_host(spark: SparkSession, docs: DataFrame, max_host_failures: float = MAX_HOST_FAILURES) -> DataFrame:
    """One row per document: its measures, ``base_failed``, the host's ``failure_rate`` and ``kept``.

    Needs ``doc_id``, ``text`` and ``source`` (the host); other columns are ignored.
    ``base_failed`` marks fewer than 50 words or over half of the words in repeated
    windows. A text is junk if over half of its words lie in repeated windows, its
    symbols exceed a tenth of its words, over half of its lines repeat earlier ones, or
    its words have fewer than 3 or more than 10 characters on average. Both kinds of
    failure count for the host.

    Neither kind is kept. Other texts are kept if their host's shrunk failure rate is at
    most ``max_host_failures``. Documents without a host are judged alone. Null and empty
    texts fail. Repeated rows are judged and returned each.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    judged = stored(spark, measure(docs).withColumns({"base_failed": failed, "is_junk": _is_junk()}), "text-measures")
    hosts = host_failure_rates(judged).select("source", "failure_rate")
    trusted = F.coalesce(F.col("failure_rate") <= max_host_failures, F.lit(True))
    return judged.join(hosts, "source", "left").select(
        "doc_id", *MEASURES, "base_failed", (~F.col("base_failed") & ~F.col("is_junk") & trusted).alias("kept"), "source",
        "failure_rate")
