"""Finding secrets by pattern and by character Markov models, with built-in functions only.

Three patterns find assignments of passwords and tokens, access keys and long
hexadecimal runs.  Two first-order Markov models, one of random strings and one
of ordinary identifiers, then judge every other long token: the sum of its
characters' log-likelihood ratios tells a random string from a name.  Both
models are counted over all documents: what the patterns find is the random
sample, other long tokens are the ordinary one unless digits stand between
their letters, as in keys that no pattern knows.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What the patterns find, in the order in which spans at one place are listed.
PATTERNS = {
    "assign": r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
}
#: Shortest value of an assignment.
LEAST_VALUE = 6
#: Tokens that the models judge, and those that they are counted on.  The look-behind keeps the search from
#: trying a token again from each of its characters.
TOKEN = "(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
SAMPLE_TOKEN = "(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{14,}"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
SIZE = len(ALPHABET)
SPAN = "array<struct<start:int,kind:int,end:int>>"


def may_assign(text: Column) -> Column:
    """Whether a text can hold an assignment, by plain searches that cost much less than the pattern."""
    low = F.lower(text)
    words = [low.contains(word) for word in ("passw", "secret", "token", "apikey", "api_key")]
    return (text.contains("=") | text.contains(":")) & reduce(Column.__or__, words)


def matches(text: Column, pattern: str, kind: int, value_group: int = 0, least_value: int = 1) -> Column:
    """Spans of the successive matches of ``pattern``, from the lengths of matches and of what is between.

    Matches whose ``value_group`` is shorter than ``least_value`` are left out;
    they still take up their place.
    """
    between, found = F.split(text, pattern), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(value_group)) if value_group else found
    lengths = F.arrays_zip(F.transform(between, F.length).alias("gap"), F.transform(found, F.length).alias("size"),
                           F.transform(values, F.length).alias("value"))

    def add(state: Column, x: Column) -> Column:
        begin = state["at"] + x["gap"]
        end = begin + F.coalesce(x["size"], F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(kind).alias("kind"), end.alias("end"))
        fine = x["size"].isNotNull() & (x["value"] >= least_value)
        return F.struct(end.alias("at"),
                        F.when(fine, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    def width(block: Column) -> Column:
        return F.aggregate(block, F.lit(0), lambda total, x: total + x["gap"] + F.coalesce(x["size"], F.lit(0)))

    def spans_of(blocks: Column, widths: Column) -> Column:
        before = lambda i: F.aggregate(F.slice(widths, F.lit(1), i), F.lit(0), lambda total, x: total + x)
        return F.flatten(F.transform(blocks, lambda block, i: F.aggregate(
            block, F.struct(before(i).alias("at"), F.array().cast(SPAN).alias("spans")), add)["spans"]))

    return with_value(in_blocks(lengths), lambda blocks: with_value(
        F.transform(blocks, width), lambda widths: spans_of(blocks, widths)))


def in_blocks(values: Column) -> Column:
    """An array cut into blocks, as many as a block has members.

    What looks at whole blocks first, or lets lists grow within a block only,
    takes little time in texts with very many matches.
    """
    def cut(whole: Column) -> Column:
        side = F.ceil(F.sqrt(F.size(whole))).cast("int")
        return F.transform(F.sequence(F.lit(0), F.greatest(side, F.lit(1)) - 1), lambda i: F.slice(whole, i * side + 1, side))

    return with_value(values, cut)


def with_value(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def pattern_spans(text: Column, tokens: Column) -> Column:
    """Spans of all patterns, by start and then by kind.

    Access keys and hexadecimal runs stand within the long ``tokens`` of a
    text, so texts without such a token are not searched for them.
    """
    assign, access, run = PATTERNS.values()
    none = F.array().cast(SPAN)
    return F.array_sort(F.concat(
        F.when(may_assign(text), matches(text, assign, 0, 2, LEAST_VALUE)).otherwise(none),
        F.when(F.exists(tokens, lambda t: t.rlike(access)), matches(text, access, 1)).otherwise(none),
        F.when(F.exists(tokens, lambda t: t.rlike(run)), matches(text, run, 2)).otherwise(none)))


def character_pairs(token: Column) -> Column:
    """Each pair of adjacent characters of a token as one number below SIZE squared."""
    codes = F.transform(F.split(token, ""), lambda c: F.position(c, F.lit(ALPHABET)) - 1)
    return F.zip_with(codes, F.slice(codes, 2, F.length(token)),
                      lambda left, right: left * SIZE + right)


def sample_tokens(docs: DataFrame) -> DataFrame:
    """``token, is_secret``: what the patterns find in the texts, and other long tokens that read like names."""
    assign, access, run = PATTERNS.values()
    values = F.when(may_assign(F.col("text")), F.filter(
        F.regexp_extract_all("text", F.lit(assign), F.lit(2)), lambda v: F.length(v) >= LEAST_VALUE))
    found = docs.select(F.regexp_extract_all("text", F.lit(SAMPLE_TOKEN), F.lit(0)).alias("tokens"),
                        F.coalesce(values, F.array().cast("array<string>")).alias("values"))
    sample = lambda token, is_secret: F.struct(token.alias("token"), is_secret.alias("is_secret"))
    secret = lambda t: t.rlike(f"{access}|{run}")
    apart = F.filter("tokens", lambda t: secret(t) | ~(t.rlike("[A-Za-z][0-9]+[A-Za-z]") | F.exists(
        "values", lambda v: F.contains(t, v))))
    return found.select(F.explode(F.concat(
        F.transform(apart, lambda t: sample(t, secret(t))),
        F.transform("values", lambda v: sample(v, F.lit(True))))).alias("sample")).select("sample.*")


def pair_ratios(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio, random against ordinary, of each character given the one before.

    ``samples`` has a ``token`` and whether it ``is_secret``.  The counts are
    SIZE squared at most, whatever the samples' number.  Half of the random
    model is uniform, since random strings may use letters that the sample's
    do not; without samples all ratios are 0.
    """
    counted = (samples.select("is_secret", F.explode(character_pairs(F.col("token"))).alias("pair"))
               .where(F.col("pair").between(0, SIZE * SIZE - 1))
               .groupBy("pair").agg(F.count_if("is_secret").alias("random"),
                                    F.count_if(~F.col("is_secret")).alias("ordinary")))
    counts = [[0, 0] for _ in range(SIZE * SIZE)]
    for row in counted.collect():
        counts[row["pair"]] = [row["random"], row["ordinary"]]
    # after a character that ordinary tokens rarely hold, the next one has its overall share in them
    overall = [sum(counts[pair][1] for pair in range(second, SIZE * SIZE, SIZE)) + 1 for second in range(SIZE)]
    ratios: list[float] = []
    for first in range(0, SIZE * SIZE, SIZE):
        random, ordinary = (list(column) for column in zip(*counts[first:first + SIZE]))
        for a, b, share in zip(random, ordinary, overall):
            likely = 0.5 * (a + 1) / (sum(random) + SIZE) + 0.5 / SIZE
            ratios.append(math.log(likely * (sum(ordinary) + SIZE) / (b + SIZE * share / sum(overall))))
    return ratios


def likelihood_ratio(token: Column, ratios: list[float]) -> Column:
    """The log-likelihood ratio of a token's characters after its first."""
    table = F.split(F.lit(",".join(map(repr, ratios))), ",").cast("array<double>")  # one literal, folded once
    return F.aggregate(F.filter(character_pairs(token), lambda pair: pair.isNotNull()), F.lit(0.0),
                       lambda total, pair: total + F.get(table, pair))


def find_secrets(docs: DataFrame, ratios: list[float] | None = None, least_ratio: float = 10.0,
                 keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Columns ``keep``, the ``text`` and its ``base`` and ``added`` spans.

    ``base`` holds what the patterns find, ``added`` the tokens outside of it
    whose log-likelihood ratio is ``least_ratio`` or more, as structs of start,
    kind and end in code points.  NULL texts count as empty and have no spans;
    repeated rows give repeated rows.  ``ratios`` default to those of the
    documents themselves.
    """
    texts = docs.select(*keep, F.coalesce("text", F.lit("")).alias("text"))
    if ratios is None:
        ratios = pair_ratios(sample_tokens(texts))
    spans = (texts.withColumn("tokens", F.regexp_extract_all("text", F.lit(TOKEN), F.lit(0)))
             .withColumn("base", pattern_spans(F.col("text"), F.col("tokens")))
             .withColumn("places", F.when(F.size("tokens") > 0, matches(F.col("text"), TOKEN, len(PATTERNS)))))
    judged = F.transform(F.arrays_zip(F.col("places").alias("span"), F.col("tokens").alias("token")), lambda x: F.struct(
        x["span"].alias("span"), likelihood_ratio(x["token"], ratios).alias("ratio")))
    overlap = lambda one, other: (one["start"] < other["end"]) & (other["start"] < one["end"])
    apart = lambda span, blocks: ~F.exists(blocks, lambda block: overlap(block, span) & F.exists(
        block["spans"], lambda b: overlap(b, span)))
    random = F.transform(F.filter(judged, lambda x: x["ratio"] >= least_ratio), lambda x: x["span"])
    added = F.when(F.size("tokens") > 0, with_value(F.transform(in_blocks(F.col("base")), lambda block: F.struct(
        F.array_min(block)["start"].alias("start"), last_end(block).alias("end"), block.alias("spans"))),
        lambda blocks: F.filter(random, lambda span: apart(span, blocks))))
    return spans.select(*keep, "text", "base", F.coalesce(added, F.array().cast(SPAN)).alias("added"))


def last_end(spans: Column) -> Column:
    return F.array_max(F.transform(spans, lambda span: span["end"]))


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = F.array(*[F.lit(name) for name in (*PATTERNS, "random")])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document the number of spans of each pattern, a digest of them, and all spans as text."""
    found = find_secrets(docs)
    def number(kind: int) -> Column:
        return F.size(F.filter("base", lambda span: span["kind"] == kind)).cast("long")

    counts = [number(kind).alias(f"n_{name}") for kind, name in enumerate(PATTERNS)]
    return found.select("doc_id", *counts, F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
                        listed(F.array_sort(F.concat("base", "added"))).alias("spans"))


def redact_secrets(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """The documents with every span replaced by ``mask``; overlapping spans become one.

    ``n_chars``, if there, follows the text; all other columns stay.
    """
    found = find_secrets(docs.select(F.struct("*").alias("row"), "text"), keep=("row",))

    def masked_block(block: Column, done: Column) -> Column:
        """The text from place ``done`` to the block's last span, masked."""
        def cut(piece: Column) -> Column:
            def add(state: Column, span: Column) -> Column:
                gap = span["start"] - state["at"]
                text = F.when(gap >= 0, F.concat(state["text"], F.substring(piece, state["at"] - done + 1, gap), F.lit(mask)))
                return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                                F.coalesce(text, state["text"]).alias("text"))
            return F.aggregate(block, F.struct(done.alias("at"), F.lit("").alias("text")), add)["text"]
        return with_value(F.substring("text", done + 1, F.coalesce(last_end(block), done) - done), cut)

    def masked_text(blocks: Column, ends: Column) -> Column:
        before = lambda i: F.coalesce(F.array_max(F.slice(ends, F.lit(1), i)), F.lit(0))
        return F.concat(F.array_join(F.transform(blocks, lambda block, i: with_value(
            before(i), lambda done: masked_block(block, done))), ""),
            F.substring("text", F.array_max(ends) + 1, F.length("text")))

    masked = with_value(in_blocks(F.array_sort(F.concat("base", "added"))), lambda blocks: with_value(
        F.transform(blocks, last_end), lambda ends: masked_text(blocks, ends)))
    clean = F.when(F.size("base") + F.size("added") > 0, masked).otherwise(F.col("text"))
    redacted = found.select("row", clean.alias("text"))
    new = {"text": F.col("text"), "n_chars": F.length("text")}
    return redacted.select(*[new.get(field.name, F.col("row")[field.name]).cast(field.dataType).alias(field.name)
                             for field in docs.schema])
