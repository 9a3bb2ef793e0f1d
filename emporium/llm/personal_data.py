r"""Find personal data by fixed formats, then by the contexts it appears in.

Formats find e-mail addresses, IP addresses, card and phone numbers.  What has
no fixed format is found by bootstrapping: every value that looks like an
identifier (six characters or more, one a digit) is an instance, and the word and
punctuation before it, such as `token = "`, is a pattern.  Known identifiers are
the seeds.  Patterns score by the share of their distinct instances that are
believed, instances by their best pattern, in turns; a pattern that ends up
confident marks all its instances as personal data, seen before or not.

Everything is a Spark expression: texts are read once, and the graph of patterns
and instances is aggregated as a table.

Nulls and odd input: a null text is empty; repeated rows are searched one by
one; very long texts are searched whole, by expressions that never backtrack
over what they have read; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.llm.storage import settled

KINDS = ("email", "ip", "card", "phone", "secret")
# Same matches as local@domain(.part)+: a match can only begin where a run of its characters or the last match ends.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9]++(?:[ -][0-9]++)*+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
_IP_PART = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]?|(?<=0))"
VALUE = r"""(?<![^\s="':;,<>()\[\]{}])(?=[^\s="':;,<>()\[\]{}]{6})[^\s="':;,<>()\[\]{}0-9]*+[0-9][^\s="':;,<>()\[\]{}]*+"""
# A label may hold digits; it counts as a whole, never as the end of an identifier.
PATTERN = r"(?<![\p{L}0-9])[0-9]*+\p{L}[\p{L}0-9]*+[^\p{L}\s]*+\s*+[^\p{L}\s]*+\s*+[^\p{L}\s]*+$"
SECRET_SEED = r"^(?=.*[a-f])(?=.*[0-9])[0-9a-f]{16,64}$"
CONTEXT = 48
BLOCK = 128
PIECE = 4096
_SPAN = "array<struct<start:int,end:int,value:string,before:string>>"


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)` with `value` worked out once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _running(numbers: Column, add: Callable[[Column, Column], Column]) -> Column:
    """For each number, it and all before it added up.

    An aggregate copies its state at every step, so no state holds a list: whole
    blocks are added up first, and each number adds those before it in its block.
    """

    def added(some: Column) -> Column:
        return F.aggregate(some, F.lit(0), add)

    def spread(numbers: Column, before: Column) -> Column:
        def until(n: Column, i: Column) -> Column:
            block = F.floor(i / BLOCK).cast("int")
            return add(F.get(before, block), added(F.slice(numbers, block * BLOCK + 1, i % BLOCK + 1)))

        return F.transform(numbers, until)

    def before_each(blocks: Column) -> Column:
        return F.transform(blocks, lambda _, i: added(F.slice(blocks, 1, i)))

    return _bound(numbers, lambda numbers: _bound(
        _bound(F.transform(_blocks(numbers, BLOCK), added), before_each), lambda before: spread(numbers, before)
    ))


def _blocks(items: Column, size: int) -> Column:
    last = F.floor(F.greatest(F.size(items) - 1, F.lit(0)) / size).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda b: F.slice(items, b * size + 1, size))


def located(text: Column, expression: str, with_context: bool = False) -> Column:
    """Every match with its start and end (characters from 0).

    `before` is the text right before it, earlier matches included, if wanted;
    matches must then have six characters or more.
    """
    steps = F.filter(
        F.zip_with(
            F.split(text, expression, -1),
            F.regexp_extract_all(text, F.lit(expression), F.lit(0)),
            lambda gap, value: F.struct(
                (F.length(gap) + F.length(value)).alias("length"),
                value.alias("value"),
                F.right(gap, F.lit(CONTEXT)).alias("gap"),
            ),
        ),
        lambda s: s["value"].isNotNull(),
    )

    def spans(steps: Column, ends: Column) -> Column:
        def span(s: Column, i: Column) -> Column:
            end = F.get(ends, i)
            earlier = F.slice(steps, F.greatest(i - CONTEXT // 6 + 1, F.lit(1)), F.least(i, F.lit(CONTEXT // 6)))
            context = F.concat(F.array_join(F.transform(earlier, lambda e: F.concat(e["gap"], e["value"])), ""), s["gap"])
            return F.struct(
                (end - F.length(s["value"])).alias("start"), end.alias("end"), s["value"].alias("value"),
                (F.right(context, F.lit(CONTEXT)) if with_context else F.lit("")).alias("before"),
            )

        return F.transform(steps, span)

    return _bound(steps, lambda steps: _bound(
        _running(F.transform(steps, lambda s: s["length"]), lambda x, y: x + y), lambda ends: spans(steps, ends)
    ))


def with_base_kinds(values: Column, base: Column) -> Column:
    """Each value with the kind of the first base span it overlaps, null for none.

    A block of neighbouring values looks only at the base spans around it, which
    are taken from those around a larger block.
    """

    def overlaps(b: Column, start: Column, end: Column) -> Column:
        return (b["start"] < end) & (b["end"] > start)

    def marked(block: Column, near: Column) -> Column:
        return F.transform(block, lambda v: F.struct(
            *(v[n].alias(n) for n in ("start", "end", "value", "before")),
            F.get(F.filter(near, lambda b: overlaps(b, v["start"], v["end"])), F.lit(0))["kind"].alias("base_kind"),
        ))

    def around(block: Column, base: Column) -> Column:
        start, end = F.get(block, F.lit(0))["start"], F.get(block, F.size(block) - 1)["end"]
        return _bound(F.struct(start.alias("start"), end.alias("end")), lambda r: F.filter(
            base, lambda b: overlaps(b, r["start"], r["end"])
        ))

    def by_block(values: Column, base: Column, size: int, use: Callable[[Column, Column], Column]) -> Column:
        return F.flatten(F.transform(
            _blocks(values, size), lambda block: _bound(around(block, base), lambda near: use(block, near))
        ))

    return by_block(values, base, 32 * BLOCK, lambda some, near: by_block(some, near, BLOCK, marked))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid_card(s: Column) -> Column:
    digits = _digits(s["value"])
    return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)


def _base_spans(text: Column, with_digit: Column) -> Column:
    none = F.array().cast(_SPAN)
    found = {
        "email": F.when(F.contains(text, F.lit("@")), located(text, EMAIL)),
        "ip": F.when(
            with_digit & F.contains(text, F.lit(".")),
            F.filter(located(text, IP), lambda s: s["value"].rlike(rf"^{_IP_PART}(?:\.{_IP_PART}){{3}}$")),
        ),
        "card": F.when(with_digit, F.filter(located(text, CARD), _valid_card)),
        "phone": F.when(
            F.contains(text, F.lit("+")),
            F.filter(located(text, PHONE), lambda s: F.length(_digits(s["value"])).between(10, 15)),
        ),
    }
    return F.sort_array(F.concat(*(_ranked(F.coalesce(spans, none), kind) for kind, spans in found.items())))


def _ranked(spans: Column, kind: str) -> Column:
    rank = KINDS.index(kind)
    return F.transform(
        spans,
        lambda s: F.struct(
            s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), F.lit(kind).alias("kind")
        ),
    )


def confident_patterns(
    instances: DataFrame, rounds: int = 3, min_confidence: float = 0.8, min_instances: int = 5
) -> DataFrame:
    """(pattern, kind, confidence) of the patterns that mark personal data.

    `instances` has (pattern, value, kind), kind being null for values that no
    format knows.  A pattern needs `min_instances` distinct values; its score
    counts one more, unbelieved, so that few instances prove little.
    """
    edges = settled(
        instances.groupBy("pattern", "value").agg(F.min("kind").alias("kind"))
        .withColumn("belief", F.when(F.col("kind").isNotNull(), 1.0).otherwise(0.0))
    )
    scored = None
    for _ in range(rounds):
        believed = edges if scored is None else (
            edges.join(scored.select("pattern", "confidence"), "pattern", "left")
            .groupBy("value")
            .agg(F.max(F.coalesce("confidence", F.lit(0.0))).alias("best"))
            .join(edges, "value")
            .withColumn("belief", F.greatest("belief", "best"))
        )
        scored = settled(
            believed.groupBy("pattern")
            .agg(
                (F.sum("belief") / (F.count("*") + 1)).alias("confidence"),
                F.count("*").alias("n"),
                F.mode("kind").alias("kind"),
            )
            .where((F.col("n") >= min_instances) & (F.col("confidence") >= min_confidence / 2))
        )
    return scored.where(F.col("confidence") >= min_confidence).select("pattern", "kind", "confidence")


def find_personal_data(documents: DataFrame) -> DataFrame:
    """doc_id, `text_key` (XXH64 of the text), `base` spans (found by format) and all `spans` of every document.

    A span is (start, rank, end, kind), counting characters from 0, end
    exclusive; spans are ordered by start, then as in `KINDS`.  Spans that only
    their context gave away never overlap one found by format.
    """
    text = F.coalesce("text", F.lit(""))
    with_digit = text.rlike("[0-9]")
    read = (
        documents.select("doc_id", text.alias("text"), with_digit.alias("with_digit"))
        .select(
            "doc_id",
            F.xxhash64("text").alias("text_key"),
            _base_spans(F.col("text"), F.col("with_digit")).alias("base"),
            F.when(F.col("with_digit"), located(F.col("text"), VALUE, with_context=True)).alias("values"),
        )
        .withColumn("values", with_base_kinds(F.col("values"), F.col("base")))
        .withColumn("row", F.monotonically_increasing_id())
    )
    read = settled(read)
    candidates = read.select("row", F.explode("values").alias("v")).select(
        "row",
        F.col("v.start").alias("start"),
        F.col("v.end").alias("end"),
        F.col("v.value").alias("value"),
        F.lower(F.regexp_extract("v.before", PATTERN, 0)).alias("pattern"),
        F.col("v.base_kind").alias("base_kind"),
    ).where("pattern != ''")
    kind = F.coalesce("base_kind", F.when(F.col("value").rlike(SECRET_SEED), F.lit("secret")))
    patterns = confident_patterns(candidates.select("pattern", "value", kind.alias("kind")))
    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int") - 1
    discovered = (
        candidates.where("base_kind IS NULL")
        .join(patterns, "pattern")
        .groupBy("row")
        .agg(F.collect_list(F.struct("start", rank.alias("rank"), "end", "kind")).alias("more"))
    )
    every = F.when(F.col("more").isNull(), F.col("base")).otherwise(F.sort_array(F.concat("base", "more")))
    return read.join(discovered, "row", "left").select("doc_id", "text_key", "base", every.alias("spans"))


def span_count(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def spans_text(spans: str) -> Column:
    """`kind:start:end` of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redacted(text: Column, spans: Column) -> Column:
    """`text` with each run of spans replaced by its first kind in capitals, such as [EMAIL]."""


    def cut(pieces: Column, reached: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            """Characters from `start` to `end`, taken from the pieces they lie in."""
            first = F.floor(start / PIECE).cast("int")
            some = F.slice(pieces, first + 1, F.floor(end / PIECE).cast("int") - first + 1)
            return F.substring(F.array_join(some, ""), start - first * PIECE + 1, end - start)

        def replaced(s: Column, i: Column) -> Column:
            at = F.coalesce(F.get(reached, i - 1), F.lit(0))
            name = F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]"))
            return F.when(s["start"] >= at, F.concat(between(at, s["start"]), name)).otherwise("")

        rest = between(F.get(reached, F.size(reached) - 1), F.length(text))
        return F.concat(F.array_join(F.transform(spans, replaced), ""), rest)

    pieces = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0))
    reached = _running(F.transform(spans, lambda s: s["end"]), lambda x, y: F.greatest(x, y))
    hidden = _bound(pieces, lambda pieces: _bound(reached, lambda reached: cut(pieces, reached)))
    return F.when(F.size(spans) > 0, hidden).otherwise(text)
