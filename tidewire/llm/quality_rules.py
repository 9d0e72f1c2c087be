"""Quality rules whose cutoffs carry a guarantee on the good documents they reject.

Each rule is a share between 0 and 1 that is high in poor text. The cutoffs of
all rules tighten together, in fixed proportion, so one number sets them all. It
is chosen on labelled documents, separately for each stratum (the language, say):
from the most lenient cutoffs on, stricter ones are tested in a fixed order, and
the last ones hold for which an exact binomial test shows that the share of good
documents rejected by any rule stays under the permitted risk. Testing in a fixed
order needs no correction for the number of cutoffs; that for the number of strata
is Bonferroni's. So with the given confidence, no stratum loses more than `risk`
of its good documents to these rules. A stratum with too few labels to show this
(under 108 good ones, for four strata at the default risk) has no cutoffs, and
keeps its documents.

Everything runs as Spark SQL functions; only counts by stratum and cutoff (201 at
most for each stratum) reach the session.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.llm.columns import blank_words, let, total, written
from tidewire.tables import read_table

WINDOW = 5
STEPS = 200  # cutoffs are multiples of 1/STEPS
RULES = {  # shares that are high in poor text; null where there is nothing to count
    "symbols": "try_divide(n_symbols, word_chars)",
    "repeated_lines": "try_divide(n_dup_lines, n_lines)",
    "repeated_words": "try_divide(n_repeat_words, n_words)",
    "not_lower_case": "1 - try_divide(n_lower, word_chars)",
}
# The rules' cutoffs stand to each other as the limits in common use for web text:
# 0.1 for symbols, 0.3 for repeated lines, 0.15 for repeated runs of 5 words, 0.2 for words without letters.
PROPORTIONS = {"symbols": 1.0, "repeated_lines": 3.0, "repeated_words": 1.5, "not_lower_case": 2.0}


def _repeated_words(words: Column) -> Column:
    """Number of words that lie in a window of WINDOW words found twice or more in the text."""
    def covered(windows: Column) -> Column:
        # Equal windows are neighbours once sorted; their places, sorted again, show how far each adds words.
        by_hash = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        places = let(by_hash, lambda s: F.sort_array(F.transform(
            F.filter(s, lambda x, j: F.coalesce(F.get(s, j - 1)["h"] == x["h"], F.lit(False))
                     | F.coalesce(F.get(s, j + 1)["h"] == x["h"], F.lit(False))), lambda x: x["i"])))
        return let(places, lambda p: total(F.transform(
            p, lambda at, j: F.least(F.lit(WINDOW), F.coalesce(F.get(p, j + 1) - at, F.lit(WINDOW))).cast("long"))))

    windows = F.transform(F.slice(words, 1, F.greatest(F.size(words) - (WINDOW - 1), F.lit(0))),
                          lambda _, i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)]))
    return let(windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(
        F.lit(0).cast("long")))


def measure(text: Column) -> Column:
    """Counts over the whole text as a struct; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    n_symbols = (F.size(F.split(text, r"[#*$%&|<>]")) - 1).cast("long")
    n_lower = (F.length(text) - F.length(F.regexp_replace(text, r"\p{Ll}+", ""))).cast("long")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    per_line = let(lines, lambda x: F.struct(
        F.size(x).cast("long").alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup")))
    return let(blank_words(text), lambda w: let(per_line, lambda x: F.struct(
        F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        n_symbols.alias("n_symbols"), x["n_dup"].alias("n_dup_lines"), _repeated_words(w).alias("n_repeat_words"),
        x["n_lines"].alias("n_lines"), n_lower.alias("n_lower"))))


def binomial_at_most(k: int, n: int, p: float) -> float:
    """P(X <= k) for X successes in n trials of probability p, summed exactly term by term."""
    log = lambda i: (math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1)
                     + i * math.log(p) + (n - i) * math.log1p(-p))
    return min(1.0, math.fsum(math.exp(log(i)) for i in range(k + 1)))


def choose_cutoff(good: dict[int, int], n_good: int, risk: float, error: float) -> float | None:
    """The strictest cutoff reached in the fixed order; `good` counts good documents by step of their value."""
    rejected, passed = 0, None
    for step in range(STEPS, -1, -1):  # rejects values above step / STEPS
        if binomial_at_most(rejected, n_good, risk) > error:
            break
        passed = step / STEPS
        rejected += good.get(step, 0)
    return passed


def learn_cutoffs(measured: DataFrame, labels: DataFrame, stratum: str, risk: float = 0.04,
                  error: float = 0.05) -> dict[str, float]:
    """The joint cutoff of each stratum, from labels (doc_id, quality: 1 good, 0 poor).

    Documents with conflicting labels count as good; unlabelled ones are not used.
    """
    known = labels.where(F.col("quality").isNotNull()).groupBy("doc_id").agg(F.max("quality").alias("quality"))
    # Documents that the fixed rules reject already are not these rules' losses.
    counts = measured.where(~F.col("base_failed")).join(known.where("quality = 1"), "doc_id").groupBy(
        F.col(stratum).alias("stratum"), "step").count().collect()
    by_stratum: dict = defaultdict(dict)
    for r in counts:
        by_stratum[r["stratum"]][r["step"]] = r["count"]
    cutoffs = {name: choose_cutoff(good, sum(good.values()), risk, error / len(by_stratum))
               for name, good in by_stratum.items()}
    return {name: cutoff for name, cutoff in cutoffs.items() if cutoff is not None}


def judge(docs: DataFrame, labels: DataFrame, stratum: str = "lang", risk: float = 0.04,
          carry: tuple[str, ...] = ()) -> DataFrame:
    """A row for each document with its counts, `base_failed` and the verdict `kept`.

    A document fails outright with under 10 words, or with over a fifth of its
    words in repeated windows; the others are kept unless a rule's value exceeds
    its cutoff in their stratum. Null texts have no words and fail. Rows without a
    stratum form one of their own; repeated rows are judged alike. Columns named in
    `carry` are handed on, others are not read. An empty table gives no rows.
    """
    measured = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                           F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum"),
                           *carry, measure(F.col("text")).alias("m")).select("doc_id", "stratum", *carry, "m.*")
    highest = F.greatest(*[F.coalesce(F.expr(share) / PROPORTIONS[name], F.lit(0.0)) for name, share in RULES.items()])
    measured = written(measured.withColumns({
        "step": F.ceil(highest * STEPS).cast("int"),  # the strictest joint cutoff that all rules pass
        "base_failed": F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words")}), "text-measures")
    failed = F.lit(False)
    for name, cutoff in learn_cutoffs(measured, labels, "stratum", risk).items():
        failed = failed | ((F.col("stratum") == name) & (F.col("step") > round(cutoff * STEPS)))
    return measured.withColumn("kept", ~F.col("base_failed") & ~failed)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict for every document, with cutoffs learned for each language."""
    judged = judge(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept")
