"""Finding credentials in text, also those that only their parts give away.

Three kinds of secrets stand on their own: assignments to a secret-like name,
cloud access identifiers and long hexadecimal strings.  Others look like ordinary
text: a random-looking string or a service address.  They are reported only when
complementary parts of one credential lie close together.  For that, parts become
rows, and an interval join links those that share a scope.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.session import materialize

ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Kind, pattern, group that must be long enough, its least length.
STRONG = (("assign", ASSIGNMENT, 2, 6), ("access", "AKIA[A-Z0-9]{16,}", 0, 20), ("hex", "[0-9a-f]{24,}", 0, 24))
#: Parts that count only beside others: 40 characters of base64, a service's address, and
#: the name and the 24 characters with which a program signs in for its users.
WEAK = (
    ("key", "(?<![A-Za-z0-9/+])[A-Za-z0-9/+]{40}(?![A-Za-z0-9/+=])", 0, 40),
    ("endpoint", r"""https?://[^\s"'<>]+""", 0, 10),
    ("client", r"[0-9]{6,}-[a-z0-9]{32}\.apps\.googleusercontent\.com", 0, 40),
    ("client_secret", "(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{24}(?![A-Za-z0-9_-])", 0, 24),
)
#: Identifiers with the secrets that go with them, and a text that all of them hold.
SERVICES = (("access", ("key", "assign"), "AKIA"), ("client", ("client_secret", "assign"), ".apps.googleusercontent.com"))
KINDS = [kind for kind, *_ in (*STRONG, *WEAK)]
#: Parts of one credential start within so many characters of each other.
SCOPE = 256
SPAN_TYPE = "array<struct<start:int,rank:int,stop:int>>"


#: Entries that a running total is built up from at a time.
_BLOCK = 256
#: Characters of a text that are looked through at a time.
_CHARACTERS = 4096


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """The values combined from the first up to each, for whole numbers from 0.

    Lists grow by copying, so they are built in blocks: first what each block comes to,
    then the entries within it.
    """

    def grow(block: Column, first: Column) -> Column:
        start = F.struct(first.alias("last"), F.array().cast("array<int>").alias("all"))
        step = lambda state, value: _once(combine(state["last"], value), lambda new: F.struct(new.alias("last"), F.concat(state["all"], F.array(new)).alias("all")))
        return F.aggregate(block, start, step, lambda state: state["all"])

    def by_block(values: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(values) - 1) / _BLOCK).cast("int")), lambda i: F.slice(values, i * _BLOCK + 1, F.lit(_BLOCK)))
        return _once(blocks, lambda blocks: _once(
            F.concat(F.array(F.lit(0)), grow(F.transform(blocks, lambda block: F.aggregate(block, F.lit(0), combine)), F.lit(0))),
            lambda before: F.flatten(F.transform(blocks, lambda block, i: grow(block, F.get(before, i)))),
        ))

    return _once(values, lambda values: F.when(F.size(values) > 0, by_block(values)).otherwise(values))


def _spans(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """Spans of the matches whose ``group`` has ``least`` characters or more.

    The texts between matches and the matches themselves add up to the positions.
    """
    regex = F.lit(pattern)
    lengths = lambda texts: F.transform(texts, lambda part: F.length(part))
    sizes = lengths(F.regexp_extract_all(text, regex, 0))
    counted = lengths(F.regexp_extract_all(text, regex, group)) if group else sizes
    rank = F.lit(KINDS.index(kind)).alias("rank")

    def place(sizes: Column) -> Column:
        # What follows the last match is of no use.
        gaps = F.slice(lengths(F.split(text, pattern, -1)), F.lit(1), F.size(sizes))
        ends = _running(F.zip_with(gaps, sizes, lambda gap, size: gap + size), lambda total, size: total + size)
        parts = F.arrays_zip(ends.alias("stop"), sizes.alias("size"), (counted if group else sizes).alias("counted"))
        return F.transform(F.filter(parts, lambda p: p.counted >= least), lambda p: F.struct((p.stop - p["size"]).alias("start"), rank, p.stop.alias("stop")))

    return F.when(F.rlike(text, regex), _once(sizes, place).cast(SPAN_TYPE)).otherwise(F.array().cast(SPAN_TYPE))


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of all spans, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["rank"]), s.start, s.stop)), ",")


def _linked_parts(found: DataFrame) -> DataFrame:
    """Weak candidates per document (id, ``linked``) that complete a credential.

    An identifier and a secret of one service count beside each other; an endpoint
    counts beside an identifier that also has a secret in its scope.
    """
    rank = KINDS.index
    parts = found.where(F.size("weak") > 0).select("doc_id", F.explode(F.concat("strong", "weak")).alias("part")).select("doc_id", "part.*")
    parts = parts.where(F.col("rank") != rank("hex")).distinct()
    identifies = F.col("rank").isin([rank(name) for name, *_ in SERVICES])
    # Each part lies in one cell of the text; an identifier also looks into the cells beside its own.
    cells = parts.withColumn("cell", F.floor(F.col("start") / SCOPE))
    identifiers = parts.where(identifies).select(
        "doc_id", F.struct("start", "rank", "stop").alias("identifier"), F.explode(F.transform(F.array(F.lit(-1), F.lit(0), F.lit(1)), lambda d: F.floor(F.col("start") / SCOPE) + d)).alias("cell")
    )
    near = identifiers.join(cells.where(~identifies), ["doc_id", "cell"]).where(F.abs(F.col("start") - F.col("identifier.start")) <= SCOPE)
    fits = F.lit(False)
    for name, with_it, _ in SERVICES:
        fits |= (F.col("identifier.rank") == rank(name)) & F.col("rank").isin([rank(kind) for kind in with_it])
    secrets = near.where(fits)
    complete = secrets.select("doc_id", "identifier").distinct()
    endpoints = near.where(F.col("rank") == rank("endpoint")).join(complete, ["doc_id", "identifier"], "left_semi")
    span = F.struct("start", "rank", "stop").alias("span")
    linked = secrets.select("doc_id", span).unionByName(endpoints.select("doc_id", span)).unionByName(complete.select("doc_id", F.col("identifier").alias("span")))
    return linked.where(F.col("span.rank") >= len(STRONG)).groupBy("doc_id").agg(F.collect_set("span").alias("linked"))


def find_secrets(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``strong`` spans and all ``spans``.

    A span is (start, rank, stop): characters from 0, the end left out, and the
    kind's place in ``KINDS``.  Both lists are ordered by start, then kind.

    A null text counts as empty.  Rows that share an id share the parts that are
    linked across them; their strong spans are their own.  Other columns are left out.
    """
    texts = documents.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    text = F.col("text")
    strong = F.array_sort(F.concat(*[_spans(text, *kind) for kind in STRONG]))
    # Without an identifier nothing can be linked.
    identified = functools.reduce(operator.or_, [F.contains(text, F.lit(sign)) for *_, sign in SERVICES])
    weak = F.when(identified, F.concat(*[_spans(text, *kind) for kind in WEAK])).otherwise(F.array().cast(SPAN_TYPE))
    # Written down, so that the texts are read once.
    scanned = materialize(texts.select("doc_id", strong.alias("strong"), weak.alias("weak")), "secret-spans")
    found = scanned.join(_linked_parts(scanned), "doc_id", "left")
    spans = F.array_sort(F.concat("strong", F.coalesce("linked", F.array().cast(SPAN_TYPE))))
    return found.select(F.col("doc_id").alias(id_column), "strong", spans.alias("spans"))


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with every span replaced by ``mark``; spans that overlap become one.

    Spans come ordered by start, as ``find_secrets`` returns them.
    """

    def between(blocks: Column, start: Column, stop: Column) -> Column:
        # To find a character, a text is read from its beginning; blocks keep that short.
        first, last = F.floor(start / _CHARACTERS).cast("int"), F.floor(stop / _CHARACTERS).cast("int")
        at = start % _CHARACTERS + 1
        block = lambda i: F.coalesce(F.get(blocks, i), F.lit(""))
        apart = F.concat(F.substring(block(first), at, F.lit(_CHARACTERS)), F.array_join(F.slice(blocks, first + 2, F.greatest(last - first - 1, F.lit(0))), ""), F.substring(block(last), F.lit(1), stop % _CHARACTERS))
        return F.when(first == last, F.substring(block(first), at, stop - start)).otherwise(apart)

    def cut(blocks: Column, reached: Column) -> Column:
        # ``reached`` is how far the spans before each one go.
        pieces = F.transform(spans, lambda span, i: _once(F.get(reached, i), lambda at: F.when(span.start >= at, F.concat(between(blocks, at, span.start), F.lit(mark))).otherwise("")))
        return F.concat(F.array_join(pieces, ""), between(blocks, F.element_at(reached, -1), F.length(text)))

    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_CHARACTERS}}}"), F.lit(0))
    reached = F.concat(F.array(F.lit(0)), _running(F.transform(spans, lambda span: span.stop), lambda most, stop: F.greatest(most, stop)))
    return F.when(F.size(spans) > 0, _once(blocks, lambda blocks: _once(reached, lambda reached: cut(blocks, reached)))).otherwise(text)
