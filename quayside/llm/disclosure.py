"""Find and remove personal data, and words that give it away, with Spark's own functions.

E-mail addresses, IP addresses, card numbers and phone numbers are found by
pattern. Each one is a protected entity. Words that stand beside it again and
again can identify it even after it is removed: the corpus tells how much of an
entity's information (minus the logarithm of its frequency) a word gives away,
by their pointwise mutual information. Words above one share are generalised,
above a higher one removed, wherever they occur.

Everything here is DataFrame functions; no text passes through Python.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.tables import stored

_LOCAL = "[A-Za-z0-9._%+-]"
#: Kinds of personal data in order, with their patterns. Possessive quantifiers and the check of what stands
#: before a match change no match, but keep matching linear in texts with endless digits or letters.
PATTERNS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
WORD = r"[\p{L}\p{N}]+"
#: Characters on each side of an entity in which words count as standing beside it.
BESIDE = 100
#: Different surroundings in which a word must stand beside an entity before it can reveal it.
SURROUNDINGS = 3
#: Shares of an entity's information from which a word is generalised, and from which it is removed.
GENERALISED, REMOVED = 0.9, 0.97
#: Tasks over which copies of one text are dealt.
PARTS = 16


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether a number's check digit is right: every second digit from the right counts twice, less nine above nine."""
    def worth(digit: Column, i: Column) -> Column:
        d = digit.cast("int")
        return F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d)

    digits = F.regexp_extract_all(F.reverse(_digits(value)), F.lit("[0-9]"), F.lit(0))
    return F.aggregate(F.transform(digits, worth), F.lit(0), lambda total, d: total + d) % 10 == 0


VALID: dict[str, Callable[[Column], Column]] = {
    "email": lambda v: v.isNotNull(),
    "ip": lambda v: v.rlike(r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})(?:\.|$)){4}$"),
    "card": lambda v: F.when(F.length(_digits(v)).between(14, 19), _luhn(v)).otherwise(False),
    "phone": lambda v: F.length(_digits(v)).between(10, 15),
}


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, where value is computed once, however often ``use`` reads it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def sums_before(numbers: Column, block: int = 256) -> Column:
    """For each number of an array the sum of those before it.

    Sums are built block by block, because appending to one long array takes
    quadratic time.
    """
    def running(some: Column) -> Column:
        return F.aggregate(some, F.array(F.lit(0)), lambda sums, x: F.array_append(sums, F.element_at(sums, -1) + x))

    def cut(all_of_them: Column) -> Column:
        first = F.sequence(F.lit(1), F.greatest(F.size(all_of_them), F.lit(1)), F.lit(block))
        return F.transform(first, lambda at: running(F.slice(all_of_them, at, block)))

    def joined(blocks: Column) -> Column:
        before = F.slice(running(F.transform(blocks, lambda b: F.element_at(b, -1))), 1, F.size(blocks))
        return F.flatten(F.zip_with(blocks, before, lambda sums, more: F.transform(
            F.slice(sums, 1, F.size(sums) - 1), lambda s: s + more)))

    return _with(_with(numbers, cut), joined)


def _pieces(text: Column, pattern: str) -> Column:
    """A text as pieces of other text (gap), each but the last with the match that follows it (value)."""
    return F.zip_with(F.split(text, pattern), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                      lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))


def _spans(df: DataFrame, text: Column, pattern: str, valid: Callable[[Column], Column], name: str) -> DataFrame:
    """Add a column of all valid matches (start, end, value), in characters from 0, the end excluded."""
    sized = F.transform(_pieces(text, pattern), lambda p: F.struct(
        F.length(p["gap"]).alias("gap"), F.coalesce(F.length(p["value"]), F.lit(0)).alias("size"), p["value"].alias("value")))
    df = df.withColumn(name, sized)
    before = sums_before(F.transform(F.col(name), lambda p: p["gap"] + p["size"]))
    placed = F.zip_with(F.col(name), before, lambda p, b: F.struct(
        (b + p["gap"]).alias("start"), (b + p["gap"] + p["size"]).alias("end"), p["value"].alias("value")))
    return df.withColumn(name, F.filter(placed, lambda m: m["value"].isNotNull() & valid(m["value"])))


def _replaced(text: Column, pattern: str, by: Callable[[Column], Column]) -> Column:
    return F.array_join(F.transform(_pieces(text, pattern), lambda p: F.concat(p["gap"], F.coalesce(by(p["value"]), F.lit("")))), "")


def _without(text: Column, kind: str) -> Column:
    return _replaced(text, PATTERNS[kind], lambda v: F.when(VALID[kind](v), F.lit(f"<{kind}>")).otherwise(v))


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))


def _surroundings(texts: DataFrame, kind: str) -> DataFrame:
    """(entity, around) for every valid match of a kind: its value and the whole words close to it."""
    value = F.col("value")
    near = F.zip_with("pieces", F.slice(F.col("pieces.gap"), 2, F.size("pieces")), lambda piece, after: F.struct(
        piece["gap"].alias("before"), piece["value"].alias("value"), after.alias("after")))
    found = (texts.select(_pieces(F.col("text"), PATTERNS[kind]).alias("pieces")).where(F.size("pieces") > 1)
             .select(F.inline(near)).where(value.isNotNull()).where(VALID[kind](value)))
    left = F.regexp_replace(F.right("before", F.lit(BESIDE)), F.when(F.length("before") > BESIDE, f"^{WORD}").otherwise("^$"), F.lit(""))
    right = F.regexp_replace(F.left("after", F.lit(BESIDE)), F.when(F.length("after") > BESIDE, f"{WORD}$").otherwise("^$"), F.lit(""))
    entity = F.lower(value) if kind in ("email", "ip") else _digits(value)
    return found.select(F.concat(F.lit(f"{kind} "), entity).alias("entity"), F.concat_ws(" ", left, right).alias("around"))


def revealing_terms(texts: DataFrame) -> DataFrame:
    """(term, disclosed) for words that give away at least ``GENERALISED`` of some entity's information.

    Expects a column ``text``. Entities are counted by value, whatever the
    case or the characters between digits. Repeated texts show a surrounding
    once only, so copies alone make no word revealing.
    """
    found = reduce(DataFrame.union, [_surroundings(texts, kind) for kind in PATTERNS])
    around = stored(found.groupBy("entity", "around").agg(F.count("*").alias("n")), "surroundings")
    entities = around.groupBy("entity").agg(F.sum("n").alias("of_entity"))
    together = (around.select("entity", "n", F.explode(F.array_distinct(_words(F.col("around")))).alias("term"))
                .groupBy("entity", "term").agg(F.sum("n").alias("both"), F.count("*").alias("surroundings"))
                .where(F.col("surroundings") >= SURROUNDINGS))
    together = stored(together.join(entities, "entity"), "terms_beside_entities")
    words = texts.select(F.explode(_words(F.col("text"))).alias("term"))
    counted = words.groupBy("term").agg(F.count("*").alias("of_term"))
    total = F.lit(texts.agg(F.sum(F.size(_words(F.col("text"))))).first()[0] or 0)
    share = (F.log(F.col("both") * total / F.col("of_term") / F.col("of_entity")) / F.log(total / F.col("of_entity")))
    return (together.join(counted, "term").groupBy("term").agg(F.max(share).alias("disclosed")).where(F.col("disclosed") >= GENERALISED))


def sanitised(docs: DataFrame) -> DataFrame:
    """Every row of (doc_id, text) with the private spans of its whole text, and the text without them.

    Returns doc_id; email, ip, card and phone: arrays of (start, end, value)
    with places in characters; term: the same for revealing words outside of
    those; and clean_text, where personal data is replaced by its kind in angle
    brackets, and revealing words by ``<word>`` or ``<number>`` or by nothing.
    A null text counts as empty and has no spans. Repeated rows, and rows
    without a doc_id, each come back as they are; other columns are ignored.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = docs.select("text")
    terms = stored(revealing_terms(texts), "revealing_terms")
    # Texts that share a hash share their revealing words, which does no harm: only words that a text has are replaced.
    key = F.xxhash64("text")
    held = (texts.select(key.alias("of_text"), F.explode(F.array_distinct(_words(F.col("text")))).alias("term")).join(terms, "term")
            .groupBy("of_text").agg(F.map_from_entries(F.collect_set(F.struct("term", "disclosed"))).alias("terms"))
            .withColumn("of_part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1)))))
    # Copies of a text can be a large share of all rows, so each text's rows are dealt over several tasks.
    part = F.pmod(F.xxhash64("doc_id"), F.lit(PARTS))
    out = docs.hint("merge").join(held, (key == F.col("of_text")) & (part == F.col("of_part")), "left").drop("of_text", "of_part")
    text = F.col("text")
    for kind, pattern in PATTERNS.items():
        out = _spans(out, text, pattern, VALID[kind], kind)
    out = _spans(out, F.when(F.col("terms").isNotNull(), text).otherwise(""), WORD, lambda w: F.map_contains_key("terms", F.lower(w)), "term")
    base = F.concat(*(F.transform(kind, lambda m: F.struct(m["start"], m["end"])) for kind in PATTERNS))
    out = out.withColumn("base", base).withColumn("term", F.filter(
        "term", lambda m: ~F.exists("base", lambda b: (b["start"] <= m["start"]) & (m["end"] <= b["end"]))))
    clean = text
    for kind in PATTERNS:
        out = out.withColumn("clean_text", _without(clean, kind))
        clean = F.col("clean_text")

    def general(word: Column) -> Column:
        told = F.element_at("terms", F.lower(word))
        return (F.when(told.isNull(), word).when(told >= REMOVED, F.lit(""))
                .when(word.rlike("^[0-9]+$"), F.lit("<number>")).otherwise(F.lit("<word>")))

    clean = F.when(F.col("terms").isNull(), clean).otherwise(_replaced(clean, WORD, general))
    return out.select("doc_id", *PATTERNS, "term", clean.alias("clean_text"))
