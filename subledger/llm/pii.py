"""Personal data in texts, with DataFrame functions only.

E-mail addresses, IP addresses, payment cards and international phone
numbers follow fixed patterns and checks. Further spans come from loose
candidates: numbers written like phone or identity numbers, long tokens of
mixed characters, and spelled-out e-mail addresses. Regex, gazetteer and
context labellers vote on each candidate; expectation-maximisation over the
counts of vote patterns says how likely each pattern is personal data, and
those probabilities train a naive Bayes classifier over the candidate's form
and surroundings, which decides. Pattern counts and classifier weights are
tables of fixed size; the documents are read once and never shuffled.

Positions count code points from 0, ends are exclusive. Patterns use
possessive repeats and start only where a run of their characters starts, and
matches are placed in blocks, so the time follows the length of a text and the
number of its matches.

Defined results: a null text has no spans; equal texts have equal spans.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subledger.llm.weak_labels import fit_votes
from subledger.sources.interim import materialize

PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}+",
    "card": r"[0-9](?:[ -]?[0-9]){12,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# A character that a text must hold for the pattern to be tried.
NEEDED = {"email": "@", "phone": "+"}
LOOSE = {
    "spelled_email": r"(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?: ?(?:\.|[\[(]dot[\])]) ?[\w-]++)++",
    "number": r"(?<![\w+.-])\(?[0-9]{2,4}+[) -][ (]?[0-9]{2,4}+(?:[ -][0-9]{2,6}+)++(?![\w-])",
    "token": r"(?<![\w/+-])(?=[A-Za-z_/+-]*+[0-9])[\w/+-]{20,}+",
}
BEFORE = 24  # characters of context before a candidate
BLOCK = 128  # states that are gathered at a time
CHUNK = 1024  # code points
# Words that announce personal data or secrets, and words that announce other numbers.
ANNOUNCE = "tel|phone|mobile|call|fax|cell|ssn|passport|iban|account|token|key|secret|password|passwd|auth|mail|contact"
OTHERWISE = "version|page|isbn|issn|order|item|chapter|section|line|figure|table|no|nr|year|edition"

_LUHN = """length({d}) between 13 and 19 and aggregate(sequence(1, length({d})), 0, (s, i) -> s +
    element_at(if(i % 2 = 0, array(0, 2, 4, 6, 8, 1, 3, 5, 7, 9), array(0, 1, 2, 3, 4, 5, 6, 7, 8, 9)),
               cast(substring({d}, -i, 1) as int) + 1)) % 10 = 0"""
_VALID = {
    "email": "true",
    "ip": r"m.found rlike '^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])([.]0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$'",
    "card": _LUHN.format(d="translate(left(m.found, 40), ' -', '')"),  # 40 characters hold more than 19 digits
    "phone": "length(regexp_replace(m.found, '[^0-9]', '')) between 9 and 15",
}


def _running(items: Column, first: Column, step: Callable[[Column, Column], Column]) -> Column:
    """The state after each of the items. An append copies what it appends
    to, so states are gathered in blocks of ``BLOCK``."""
    def block(items: Column, done: Column, at: Column) -> Column:
        begin = F.struct(done["state"].alias("state"), F.array_repeat(first, F.lit(0)).alias("out"))

        def one(d: Column, item: Column) -> Column:
            return F.transform(F.array(step(d["state"], item)), lambda new: F.struct(
                new.alias("state"), F.concat(d["out"], F.array(new)).alias("out")))[0]

        return F.transform(F.array(F.aggregate(F.slice(items, at, BLOCK), begin, one)), lambda part: F.struct(
            part["state"].alias("state"), F.concat(done["out"], F.array(part["out"])).alias("out")))[0]

    none = F.struct(first.alias("state"), F.array_repeat(F.array_repeat(first, F.lit(0)), F.lit(0)).alias("out"))
    # An array of one binds the items, which would be computed for each block.
    return F.transform(F.array(items), lambda items: F.when(F.size(items) > 0, F.flatten(F.aggregate(
        F.sequence(F.lit(1), F.greatest(F.size(items), F.lit(1)), F.lit(BLOCK)), none, lambda done, at: block(items, done, at), lambda done: done["out"]
    ))).otherwise(F.array_repeat(first, F.lit(0))))[0]


def _spans(kind: str, pattern: str) -> Column:
    """Matches of a pattern in ``text`` as (kind, start, end, found), in order."""
    between, found = F.split("text", pattern, -1), F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
    empty = F.expr("array_repeat(struct('' as kind, 0 as start, 0 as end, '' as found), 0)")
    pairs = F.filter(F.arrays_zip(between.alias("gap"), found.alias("found")), lambda p: p["found"].isNotNull())

    def placed(pairs: Column) -> Column:
        ends = _running(pairs, F.lit(0), lambda at, p: at + F.length(p["gap"]) + F.length(p["found"]))
        return F.zip_with(pairs, ends, lambda p, end: F.struct(
            F.lit(kind).alias("kind"), (end - F.length(p["found"])).alias("start"), end.alias("end"), p["found"].alias("found")))

    there = F.contains("text", F.lit(NEEDED[kind])) if kind in NEEDED else F.expr("true")
    return F.when(there & F.col("text").rlike(pattern), F.transform(F.array(pairs), placed)[0]).otherwise(empty)


def _with_text(use: Callable[[Column], Column], needed: Column) -> Column:
    """``use`` of the text in pieces of ``CHUNK`` code points, cut once for each
    row and only where ``needed``. Finding a place in a text takes time in
    proportion to its distance from the beginning."""
    cut = F.when(needed, F.regexp_extract_all("text", F.lit(f"(?s).{{1,{CHUNK}}}"), F.lit(0)))
    return F.transform(F.array(cut), use)[0]


def _part(chunks: Column, start: Column, end: Column) -> Column:
    """The text from ``start`` to ``end``."""
    low, high = F.floor(start / CHUNK).cast("int"), F.floor((end - 1) / CHUNK).cast("int")
    return F.when(end > start, F.array_join(F.slice(chunks, low + 1, F.greatest(high - low + 1, F.lit(0))), "").substr(
        start - low * CHUNK + 1, end - start)).otherwise("")


def base_spans(documents: DataFrame) -> DataFrame:
    """The rows with ``base``: spans of the four fixed kinds, in the order of
    ``PATTERNS`` and then by start."""
    named = documents.select("*", *[_spans(k, p).alias(f"__{k}") for k, p in PATTERNS.items()])
    valid = [F.expr(f"filter(__{k}, m -> {_VALID[k]})") for k in PATTERNS]
    return named.withColumn("base", F.concat(*valid)).drop(*[f"__{k}" for k in PATTERNS])


def _with_candidates(spans: DataFrame) -> DataFrame:
    """The rows with ``loose``: loose spans that overlap none of ``base``, with
    the text before and after."""
    def named(found: Column, loose: bool) -> Column:
        return F.transform(found, lambda c: F.struct(
            c["start"].alias("start"), c["end"].alias("end"), F.lit(loose).alias("loose"), c["kind"].alias("kind"), c["found"].alias("found")))

    loose = F.concat(*[_spans(k, p) for k, p in LOOSE.items()])
    both = spans.withColumn("__loose", loose).withColumn("__all", F.when(
        F.size("__loose") > 0, F.array_sort(F.concat(named(F.col("base"), False), named(F.col("__loose"), True)))).otherwise(named(F.col("__loose"), True)))
    # How far the fixed spans up to here reach, and where the next one begins.
    reach = _running(F.col("__all"), F.lit(0), lambda at, c: F.when(c["loose"], at).otherwise(F.greatest(at, c["end"])))
    ahead = _running(F.reverse("__all"), F.lit(2 ** 31 - 1), lambda at, c: F.when(c["loose"], at).otherwise(c["start"]))
    free = F.filter(F.arrays_zip(F.col("__all").alias("c"), reach.alias("reach"), F.reverse(ahead).alias("ahead")), lambda x: (
        x["c"]["loose"] & (x["reach"] <= x["c"]["start"]) & (x["ahead"] >= x["c"]["end"])))
    return both.withColumn("__free", free).withColumn(
        "loose", _with_text(lambda chunks: F.transform("__free", lambda x: F.struct(
            *[x["c"][n].alias(n) for n in ("kind", "start", "end", "found")],
            F.lower(_part(chunks, F.greatest(x["c"]["start"] - BEFORE, F.lit(0)), x["c"]["start"])).alias("before"),
            _part(chunks, x["c"]["end"], x["c"]["end"] + 1).alias("after"))), F.size("__free") > 0)).drop("__loose", "__all", "__free")


# Votes of the labellers on a candidate c: 1 personal data, 0 other, -1 abstain.
VOTES = (
    "case when c.kind = 'spelled_email' then 1 when c.kind = 'number' then "
    "if(length(regexp_replace(c.found, '[^0-9]', '')) between 9 and 12, 1, 0) else "
    "if(c.found rlike '^([0-9a-f]{32,}|AKIA[0-9A-Z]{16}|gh[a-z]_[0-9A-Za-z]{30,})$', 1, -1) end",
    f"case when c.before rlike '(^|[^a-z])({ANNOUNCE})[^a-z]{{0,6}}$' then 1 "
    f"when c.before rlike '(^|[^a-z])({OTHERWISE})[^a-z]{{0,3}}$' then 0 else -1 end",
    "case when c.before rlike '[=:][ \"'']*$' then 1 when c.before rlike '[0-9|][ ]?$' then 0 else -1 end",
    "case when c.found rlike '[/]|--|__' then 0 when c.found rlike '[0-9][a-zA-Z]+[0-9]' or c.found like '(%' then 1 else -1 end",
)
# What the classifier sees of a candidate.
FEATURES = (
    "concat('k:', c.kind)", "concat(c.kind, ' length:', least(int(length(c.found) / 4), 12))",
    "concat(c.kind, ' digits:', int(8 * length(regexp_replace(c.found, '[^0-9]', '')) / length(c.found)))",
    "concat('word:', pmod(hash(regexp_extract(c.before, '([a-z]+)[^a-z]*$', 1)), 128))",
    "concat('lead:', if(regexp_extract(c.before, '(.) ?$', 1) rlike '[a-z0-9]', 'w', string(regexp_extract(c.before, '(.) ?$', 1) rlike '[=:\"(]')))",
    "concat('next:', string(c.after rlike '[\"'').,;]'))",
)


def _text_key() -> Column:
    """Names a text; equal texts have equal spans."""
    return F.struct(F.xxhash64("text").alias("hash"), F.coalesce(F.length("text"), F.lit(-1)).alias("length")).alias("text_key")


def find_personal_data(documents: DataFrame, floor: float = 0.5) -> DataFrame:
    """doc_id, ``text_key``, ``base`` and ``more`` for every row: the spans of
    the fixed kinds, and those that the classifier adds, each (kind, start, end)."""
    found = materialize(
        _with_candidates(base_spans(documents.select("doc_id", "text"))).select("doc_id", _text_key(), "base", F.expr(
            f"transform(loose, c -> struct(c.kind, c.start, c.end, array({', '.join(VOTES)}) as votes, array({', '.join(FEATURES)}) as features))"
        ).alias("loose")), "pii-spans")
    each = found.select(F.explode("loose").alias("c")).select("c.votes", "c.features")
    truth = fit_votes({tuple(r.votes): r.n for r in each.groupBy("votes").agg(F.count(F.lit(1)).alias("n")).collect()})
    span = "struct(c.kind, c.start, c.end)"
    base = F.expr(f"transform(base, c -> {span})").alias("base")
    if not truth:
        return found.select("doc_id", "text_key", base, F.expr(f"transform(loose, c -> {span})").alias("more"))
    labels = documents.sparkSession.createDataFrame([(list(v), p) for v, p in truth.items()], "votes array<int>, p double")
    seen = (each.join(F.broadcast(labels), "votes").select(F.explode("features").alias("feature"), "p")
            .groupBy("feature").agg(F.sum("p").alias("yes"), F.sum(1 - F.col("p")).alias("no")))
    every = Window.partitionBy(F.lit(1))
    # Both sides start with one candidate; a few hundred features at most.
    weights = seen.withColumn("sides", F.struct(F.sum("yes").over(every).alias("yes"), F.sum("no").over(every).alias("no"))).select(
        "feature", F.expr(f"ln((yes + 1) / (sides.yes / {len(FEATURES)} + 2)) - ln((no + 1) / (sides.no / {len(FEATURES)} + 2))").alias("weight"),
        F.expr("ln((sides.yes + 1) / (sides.no + 1))").alias("prior"))
    table = weights.agg(F.map_from_entries(F.collect_list(F.struct("feature", "weight"))).alias("weights"), F.first("prior").alias("prior"))
    score = "aggregate(c.features, prior, (s, f) -> s + coalesce(weights[f], 0D))"
    return found.crossJoin(F.broadcast(table)).select("doc_id", "text_key", base, F.expr(
        f"transform(filter(loose, c -> 1 / (1 + exp(-{score})) >= {floor}), c -> {span})").alias("more"))


def redact(documents: DataFrame) -> DataFrame:
    """The documents with every span replaced by its kind in brackets; other
    columns stay."""
    spans = find_personal_data(documents).select(
        "text_key", F.array_sort(F.transform(F.concat("base", "more"), lambda s: F.struct(s["start"], s["end"], s["kind"]))).alias("__spans"))
    spans = spans.where("size(__spans) > 0").dropDuplicates(["text_key"])
    # Overlapping spans become one, named after the first. ``__reach`` is where the spans up to each one end.
    spans = spans.withColumn("__reach", _running(F.col("__spans"), F.lit(0), lambda at, x: F.greatest(at, x["end"])))

    def pieces(chunks: Column) -> Column:
        def piece(x: Column, i: Column) -> Column:
            at = F.when(i > 0, F.get("__reach", i - 1)).otherwise(0)
            return F.when(x["start"] < at, "").otherwise(F.concat(_part(chunks, at, x["start"]), F.lit("["), F.upper(x["kind"]), F.lit("]")))
        return F.transform("__spans", piece)

    text = F.concat(F.array_join(_with_text(pieces, F.lit(True)), ""), F.col("text").substr(F.element_at("__reach", -1) + 1, F.length("text")))
    spans = spans.withColumnRenamed("text_key", "__text_key")
    return (documents.withColumn("__text_key", _text_key()).join(spans, "__text_key", "left")
            .withColumn("text", F.when(F.col("__spans").isNull(), F.col("text")).otherwise(text)).select(documents.columns))
