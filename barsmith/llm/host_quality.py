"""Quality rules for texts, and verdicts on the hosts they come from.

Each text is measured and held against simple rules. The failures are then added up for each host. A
raw failure rate says little for a host with few texts, so rates are drawn towards the usual rate by a
beta prior fitted to all hosts. A host whose shrunken rate is above a bound is rejected with all its
texts. Everything runs as DataFrame functions; the measurements of one text stay in its own row.

Defined results: a null text has no words and fails for being short, like an empty one. Texts without
a host form one host of their own. Repeated rows are measured and counted like any others.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.shared import read, staged

LEAST_WORDS = 20
MOST_REPEATED = 30  # per cent of the words that may lie in repeated windows
WINDOW = 8
LARGEST_WEIGHT = 1e6  # texts that the prior weighs where hosts don't differ
MOST_FAILURES = 0.5  # shrunken failure rate up to which a host is accepted

_SPACES = r"[\x20\x09-\x0D]+"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column, window: int = WINDOW) -> Column:
    """Number of words that lie in a run of ``window`` words found at least twice in the array.

    Runs are compared by 64-bit hashes. Sorting them brings equal runs together, so the work grows
    with n log n even for very long and very repetitive texts.
    """
    def covered(starts: Column) -> Column:
        # Each run covers its words up to the start of the next run.
        return F.aggregate(
            F.transform(starts, lambda s, i: F.least(F.lit(window), F.coalesce(F.get(starts, i + 1) - s, F.lit(window)))),
            F.lit(0), lambda total, n: total + n)

    def repeated(runs: Column) -> Column:
        same = lambda run, other: F.coalesce(run["hash"] == other["hash"], F.lit(False))
        return F.sort_array(F.transform(
            F.filter(runs, lambda run, i: same(run, F.get(runs, i - 1)) | same(run, F.get(runs, i + 1))),
            lambda run: run["start"]))

    def count(hashes: Column) -> Column:
        runs = F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("start")))
        return (F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0)
                .otherwise(_let(F.sort_array(runs), lambda r: _let(repeated(r), covered))))

    def hashes(word_hashes: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(word_hashes) - (window - 1)),
                           lambda i: F.xxhash64(F.slice(word_hashes, i, window)))

    return F.when(F.size(words) <= window, 0).otherwise(
        _let(F.transform(words, lambda w: F.xxhash64(w)), lambda h: _let(hashes(h), count)))


def measure(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``host`` and the measurements of each text; expects doc_id, host and text."""
    text = F.coalesce("text", F.lit(""))
    found = documents.select("doc_id", "host", text.alias("text")).select(
        "doc_id", "host", "text", F.filter(F.split("text", _SPACES), lambda w: w != "").alias("words"))
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return found.select(
        "doc_id", "host", F.size("words").cast("bigint").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines"),
        repeated_words(F.col("words")).cast("bigint").alias("n_repeat_words"))


def fit_prior(hosts: DataFrame) -> tuple[float, float]:
    """Mean of the hosts' true failure rates, and how many texts the prior weighs.

    Hosts' rates differ by chance even where their true rates are equal. What they differ beyond that
    gives the correlation of two texts of one host, whose inverse less one is the prior's weight. At
    first each text counts the same; then a host counts by what its rate tells, so that one large host
    doesn't decide alone.
    """
    correlation = 0.0
    for _ in range(3):
        w = F.col("n") / (1 + correlation * (F.col("n") - 1))
        rate = F.col("failures") / F.col("n")
        sums = {"w": w, "w2": w * w, "wn": w / F.col("n"), "w2n": w * w / F.col("n"), "wp": w * rate, "wp2": w * rate * rate}
        s = hosts.agg(*[F.sum(c).alias(name) for name, c in sums.items()]).first()
        if not s["w"]:
            return 0.0, LARGEST_WEIGHT
        mean = s["wp"] / s["w"]
        spread = mean * (1 - mean)
        all_of_it, by_chance = s["w"] - s["w2"] / s["w"], s["wn"] - s["w2n"] / s["w"]
        if spread <= 0 or all_of_it - by_chance <= 1e-9 * s["w"]:
            return mean, LARGEST_WEIGHT
        found = ((s["wp2"] - s["w"] * mean * mean) / spread - by_chance) / (all_of_it - by_chance)
        correlation = min(0.5, max(1 / (LARGEST_WEIGHT + 1), found))
    return mean, 1 / correlation - 1


def host_verdicts(documents: DataFrame, most_failures: float = MOST_FAILURES) -> DataFrame:
    """``host``, ``failure_rate`` (shrunken) and ``host_kept`` from rows of host and ``failed``."""
    hosts = staged(documents.groupBy("host").agg(F.count("*").alias("n"), F.count_if("failed").alias("failures")), "hosts")
    mean, weight = fit_prior(hosts)
    shrunken = (F.col("failures") + weight * mean) / (F.col("n") + weight)
    return hosts.select("host", shrunken.alias("failure_rate"), (shrunken <= most_failures).alias("host_kept"))


def judge_documents(documents: DataFrame, host_col: str = "source") -> DataFrame:
    """Measurements, rule failures and the final verdict for each document.

    The measurements are written out once, since both the hosts' totals and the result need them.
    """
    rows = documents.select("doc_id", F.coalesce(F.col(host_col).cast("string"), F.lit("")).alias("host"), "text")
    measured = staged(measure(rows), "text_measurements").withColumn(
        "base_failed", (F.col("n_words") < LEAST_WORDS)
        | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words")))
    verdicts = host_verdicts(measured.select("host", F.col("base_failed").alias("failed")))
    return (measured.join(verdicts, "host")
            .withColumn("kept", ~F.col("base_failed") & F.col("host_kept")))


def document_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on every document, with its source as host."""
    return judge_documents(read(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "failure_rate")
