r"""Personal data and credentials in texts, found by rules and by weak supervision.

E-mail addresses, IP addresses, card and phone numbers are found by pattern and
check (Luhn, number of digits, size of parts), and always count.

Credentials have no such pattern, and a card or phone number that stands next to
other digits is lost to those checks. Every long run of letters and digits, and
everything grouped like a card or phone number, is therefore a candidate, and
three labelers vote on it, as on all other matches: its format,
a list of words that announce private values, and the characters around it. Any
of them may abstain. Expectation-maximisation over the counts of equal votes
estimates how reliable each labeler is and how probable it is that a match is
private. These probabilities train the final classifier (naive Bayes over the
shape and neighbourhood of a match), which decides on the candidates.

Everything runs as Spark SQL functions. The session only sees counts by votes
(at most 27 for each kind) and by feature value (a fixed number).
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewire.llm.columns import let, written
from tidewire.tables import read_table

KINDS = ("email", "ip", "card", "phone", "secret", "card_number", "phone_number")

# The look-behinds keep a search from starting again inside a run that has failed
# already, and possessive quantifiers from trying shorter runs; neither changes a match.
_LOCAL = "[A-Za-z0-9._%+-]"
PATTERNS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){15,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "secret": r"(?<![A-Za-z0-9])(?=[A-Za-z]*+[0-9])(?=[0-9]*+[A-Za-z])[A-Za-z0-9]{16,}+",
    "card_number": r"(?<![0-9])[0-9]{4}(?:[\x20-]?[0-9]{4}){3}(?![0-9])",
    "phone_number": r"\+[0-9]{1,3}[\x20.-]?\(?[0-9]{2,4}\)?[\x20.-]?[0-9]{3,4}[\x20.-]?[0-9]{4}(?![0-9])",
}
_PART = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

# Words that announce a private value when they stand shortly before it.
CUES = ("password", "passwd", "token", "secret", "key", "login", "email", "mail", "phone", "tel", "call", "card", "ip")

VOTERS = ("format_vote", "cue_vote", "context_vote")
FEATURES = (*VOTERS, "kind", "length_step", "letters", "before_char", "after_char")


def may_match(text: Column) -> Column:
    """Whether any pattern matches; plain searches come first where a pattern needs a certain character."""
    tests = [text.rlike(PATTERNS[k]) for k in ("ip", "card", "secret")]
    tests += [text.contains("@") & text.rlike(PATTERNS["email"]), text.contains("+") & text.rlike(PATTERNS["phone"])]
    return F.coalesce(reduce(lambda a, b: a | b, tests), F.lit(False))


def matches(text: Column) -> Column:
    """All matches as structs: kind, characters since the last match of the kind, and what stands around."""
    def of_kind(kind: str) -> Column:
        gaps = F.split(text, PATTERNS[kind])
        found = F.regexp_extract_all(text, F.lit(PATTERNS[kind]), F.lit(0))
        return let(gaps, lambda g: F.transform(found, lambda m, i: F.struct(
            F.lit(kind).alias("kind"), i.alias("i"), F.length(F.get(g, i)).cast("long").alias("gap"),
            F.right(F.get(g, i), F.lit(24)).alias("before"), m.alias("match"),
            F.substring(F.get(g, i + 1), 1, 1).alias("after"))))

    none = F.array().cast("array<struct<kind:string,i:int,gap:bigint,before:string,match:string,after:string>>")
    return F.when(may_match(text), F.concat(*[of_kind(k) for k in KINDS])).otherwise(none)


def _valid(kind: Column, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    return (F.when(kind == "email", True)
            .when(kind == "ip", match.rlike(rf"^(?:{_PART}\.){{3}}{_PART}$"))
            .when(kind == "card", F.length(digits).between(16, 19) & F.call_function("luhn_check", digits))
            .when(kind == "phone", F.length(digits).between(8, 15)))


def _with_votes(found: DataFrame) -> DataFrame:
    """Adds place, rule's verdict, votes (1 private, 0 not, -1 abstains) and features."""
    so_far = Window.partitionBy("row", "kind").orderBy("i")
    length = F.length("match")
    known_format = (F.when(F.col("kind") == "phone_number", True)
                    .when(F.col("kind") == "card_number",
                          F.call_function("luhn_check", F.regexp_replace("match", "[^0-9]", "")))
                    .when(F.col("match").rlike("^(?:[0-9a-f]{18,}|[A-Z]{4}[A-Z0-9]{16})$"), True))
    cue = F.lower("before").rlike(rf"(?:^|[^a-z])(?:{'|'.join(CUES)})[^a-z0-9]*$")
    last = F.right("before", F.lit(1))
    char_class = lambda c: (F.when(c == "", "edge").when(c.rlike(r"\s"), "blank").when(c.rlike(r"\p{L}"), "letter")
                            .when(c.rlike("[0-9]"), "digit").when(c.rlike("[=:\"']"), "assigns").otherwise("other"))
    vote = lambda yes, no: F.when(yes, 1).when(no, 0).otherwise(-1)
    never = F.lit(False)
    return found.withColumns({
        "end": F.sum(F.col("gap") + length).over(so_far), "valid": _valid(F.col("kind"), F.col("match")),
    }).withColumns({
        "start": F.col("end") - length,
        "format_vote": F.coalesce(F.coalesce("valid", known_format).cast("int"), F.lit(-1)),
        "cue_vote": vote(cue, never),
        "context_vote": vote(F.col("before").rlike("[=:]\\s*[\"']?$"), F.col("before").rlike(r"[0-9]\s*[|,;]?\s*$")),
        "length_step": F.least(F.floor(length / 4), F.lit(16)).cast("string"),
        "letters": F.when(F.col("match").rlike("^[0-9a-f]+$"), "hex").when(F.col("match").rlike("^[0-9A-Z]+$"), "upper")
        .when(F.col("match").rlike("^[0-9a-z]+$"), "lower").otherwise("mixed"),
        "before_char": char_class(last), "after_char": char_class(F.col("after"))})


def estimate(votes: dict[tuple, int], rounds: int = 50) -> dict[tuple, float]:
    """Probability that a match is private, by expectation-maximisation.

    Keys are a rule's verdict (None where no rule decides) and the three votes;
    values count the matches. Verdicts stand, and anchor the rest. Each labeler has
    its own chance of every vote for private and for other matches. The start is the
    majority of the votes, a half without any.
    """
    private = {v: float(v[0]) if v[0] is not None else (1 + v.count(1)) / (2 + v.count(1) + v.count(0))
               for v in votes}
    for _ in range(rounds):
        share = {v: (1 - p, p) for v, p in private.items()}
        sums = [sum(n * share[v][y] for v, n in votes.items()) for y in (0, 1)]
        chance = {(y, k, x): (sum(n * share[v][y] for v, n in votes.items() if v[k] == x) + 0.1) / (sums[y] + 0.3)
                  for y in (0, 1) for k in range(1, len(VOTERS) + 1) for x in (-1, 0, 1)}
        for v in votes:
            if v[0] is None:
                odds = [(sums[y] + 1) * math.prod(chance[y, k, v[k]] for k in range(1, len(v))) for y in (0, 1)]
                private[v] = odds[1] / (odds[0] + odds[1])
    return private


def _score(found: DataFrame) -> Column | None:
    """Log odds that a match is private, as an expression over its features; None without matches."""
    counted = found.groupBy("valid", *FEATURES).count().collect()
    if not counted:
        return None
    votes: dict = {}
    for r in counted:
        key = r["valid"], *(r[v] for v in VOTERS)
        votes[key] = votes.get(key, 0) + r["count"]
    private = estimate(votes)
    sums, by_value = [0.0, 0.0], {f: {} for f in FEATURES}
    for r in counted:
        p = private[r["valid"], *(r[v] for v in VOTERS)]
        for y, weight in enumerate((r["count"] * (1 - p), r["count"] * p)):
            sums[y] += weight
            for f in FEATURES:
                by_value[f].setdefault(r[f], [0.0, 0.0])[y] += weight
    score = F.lit(math.log((sums[1] + 1) / (sums[0] + 1)))
    for f, values in by_value.items():
        weights = {x: math.log((n[1] + 0.5) / (sums[1] + 1)) - math.log((n[0] + 0.5) / (sums[0] + 1))
                   for x, n in values.items()}
        table = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair])
        score = score + F.coalesce(F.element_at(table, F.col(f)), F.lit(0.0))
    return score


def spans(read: DataFrame) -> DataFrame:
    """(row, kind, start, end, base) of all personal data, from a table of (row, matches)."""
    found = _with_votes(read.select("row", F.inline("matches")))
    score = _score(found)
    added = F.lit(False) if score is None else F.col("valid").isNull() & (F.col("format_vote") != 0) & (score > 0)
    chosen = found.withColumn("base", F.coalesce("valid", F.lit(False))).where(F.col("base") | added)
    # What a rule has found needs no second span.
    before = Window.partitionBy("row").orderBy("start", F.desc("base"), "kind").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    ruled = F.coalesce(F.max(F.when(F.col("base"), F.col("end"))).over(before), F.lit(0))
    return chosen.withColumn("ruled", ruled).where(F.col("base") | (F.col("ruled") <= F.col("start"))).select(
        "row", "kind", "start", "end", "base")


def find(docs: DataFrame) -> DataFrame:
    """A row for each document: number of spans of each kind, and the places of all.

    Places are code points, the end exclusive, written as `kind:start:end` in the
    order of KINDS and then of place. `base_spans` has those found by rule alone.
    Null texts count as empty; repeated rows are searched each by itself.
    """
    read = written(docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
                               matches(F.coalesce("text", F.lit(""))).alias("matches")), "private-matches")
    place = F.struct(F.array_position(F.array(*[F.lit(k) for k in KINDS]), F.col("kind")).alias("order"), "start",
                     F.concat_ws(":", "kind", "start", "end").alias("place"))
    joined = lambda only: F.array_join(F.transform(F.sort_array(F.collect_list(F.when(only, place))),
                                                   lambda s: s["place"]), ",")
    by_row = spans(read.where(F.size("matches") > 0)).groupBy("row").agg(
        joined(F.col("base")).alias("base_spans"), joined(F.lit(True)).alias("spans"),
        *[F.count_if(F.col("kind") == k).alias(f"n_{k}") for k in KINDS])
    return read.select("row", "doc_id").join(by_row, "row", "left").select(
        "doc_id", *[F.coalesce(f"n_{k}", F.lit(0)).alias(f"n_{k}") for k in KINDS],
        *[F.coalesce(c, F.lit("")).alias(c) for c in ("base_spans", "spans")])


def redact(docs: DataFrame) -> DataFrame:
    """The documents with every span replaced by its kind, as in `[email]`; `n_chars` follows the text.

    Documents without personal data pass unchanged and are not shuffled. All
    columns stay as they are; null texts stay null.
    """
    names = docs.columns
    hit = written(docs.where(may_match(F.col("text"))).select(
        F.monotonically_increasing_id().alias("row"), F.struct(*[docs[c] for c in names]).alias("doc"),
        matches(F.col("text")).alias("matches")), "private-documents")
    by_row = spans(hit).groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "end", "kind"))).alias("spans"))
    text = F.col("doc.text")
    start = F.struct(F.lit("").alias("out"), F.lit(0).cast("long").alias("at"))

    def cut(done: Column, span: Column) -> Column:
        between = F.substring(text, (done["at"] + 1).cast("int"), (span["start"] - done["at"]).cast("int"))
        return F.when(span["start"] >= done["at"], F.struct(
            F.concat(done["out"], between, F.lit("["), F.split(span["kind"], "_")[0], F.lit("]")).alias("out"), span["end"].alias("at"))
        ).otherwise(F.struct(done["out"].alias("out"), F.greatest(done["at"], span["end"]).alias("at")))

    done = F.aggregate(F.coalesce("spans", F.array().cast("array<struct<start:bigint,end:bigint,kind:string>>")),
                       start, cut, lambda d: F.concat(d["out"], F.substring(text, (d["at"] + 1).cast("int"),
                                                                           F.length(text))))
    changed = hit.join(by_row, "row", "left").withColumn("new", done).select(*[
        F.col("new").alias(c) if c == "text" else F.length("new").cast(docs.schema[c].dataType).alias(c)
        if c == "n_chars" else F.col(f"doc.`{c}`").alias(c) for c in names])
    return docs.where(~may_match(F.col("text"))).unionByName(changed)


def document_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document, with a hash over what the rules found."""
    return find(read_table(spark, root, "documents")).select(
        "doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2("base_spans", 256).alias("base_sha256"), "spans",
        "n_secret")
